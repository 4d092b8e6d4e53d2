"""DuckDB reference SQL for the core load queries."""

from tierlake.functions.cells import positional_names
from tierlake.plans.inputs_sql import (
    DELIVERY,
    GOLD,
    inferred_type,
    lines_with_cells,
    records,
    text_cells,
    typed_cells,
)
from tierlake.schemas import CLAIM_SCHEMA

RAW_TO_SILVER = f"SELECT * EXCLUDE (load_year, file_id, line_no) FROM {DELIVERY}"

SILVER_TO_GOLD = f"SELECT * EXCLUDE (load_year) FROM {GOLD} WHERE load_year = 2018"

LAND_TO_RAW = f"""
SELECT * REPLACE (
    date_trunc('millisecond', updated_at) AS updated_at,
    nullif(trim(airport_ref, ' ' || chr(9)), '') AS airport_ref,
    nullif(trim(case_ref, ' ' || chr(9)), '') AS case_ref,
    nullif(trim(note, ' ' || chr(9)), '') AS note,
    nullif(trim(spare, ' ' || chr(9)), '') AS spare)
FROM (SELECT {typed_cells(CLAIM_SCHEMA)} FROM {records("landing_lines")})
"""

UNTYPED_TO_SILVER = f"SELECT {text_cells(positional_names(7))} FROM {records('enrolment_lines', headed=False)}"

LAKE_REFRESH = f"""
SELECT origin, count(*) AS n_rows, count(DISTINCT flight_id) AS n_flights,
       sum(dep_delay)::BIGINT AS total_dep_delay, min(fl_date) AS first_date, max(fl_date) AS last_date
FROM {DELIVERY}
GROUP BY origin
"""

GOLD_PUBLISH_ALL_YEARS = f"""
WITH places AS (
    SELECT load_year, file_id, lower(name) AS column_name, min(place) AS place
    FROM (SELECT *, unnest(cells) AS name, generate_subscripts(cells, 1) AS place
          FROM {lines_with_cells("flight_lines")} WHERE line_no = 1)
    WHERE name IS NOT NULL GROUP BY ALL),
delivered AS {records("flight_lines")},
filled AS (
    SELECT load_year, column_name, cells[place] AS cell FROM delivered JOIN places USING (load_year, file_id)
    WHERE cell IS NOT NULL),
silver AS (
    SELECT DISTINCT load_year, column_name, coalesce(found, 'string') AS silver_type
    FROM places LEFT JOIN (SELECT load_year, column_name, {inferred_type()} AS found FROM filled GROUP BY ALL)
    USING (load_year, column_name)),
gold AS (
    SELECT column_name, CASE
        WHEN count(DISTINCT silver_type) = 1 THEN min(silver_type)
        WHEN bool_and(silver_type IN ('int', 'bigint') OR silver_type LIKE 'decimal%')
            THEN arg_max(silver_type, (length(silver_type), silver_type))
        WHEN bool_and(silver_type IN ('int', 'double')) THEN 'double' ELSE 'string' END AS gold_type
    FROM silver GROUP BY ALL),
counts AS (
    SELECT load_year, column_name, count(*) AS n_values, count(DISTINCT CASE silver_type
        WHEN 'string' THEN cell WHEN 'date' THEN cell WHEN 'boolean' THEN lower(cell)
        WHEN 'timestamp' THEN cell::TIMESTAMP::VARCHAR WHEN 'double' THEN (cell::DOUBLE + 0.0)::VARCHAR
        ELSE cell::HUGEINT::VARCHAR END) AS n_distinct
    FROM filled JOIN silver USING (load_year, column_name) GROUP BY ALL),
wanted AS (SELECT *, unnest((SELECT list(DISTINCT load_year) FROM silver)) AS load_year FROM gold)
SELECT load_year, column_name, silver_type, gold_type, coalesce(n_rows, 0) AS n_rows,
       coalesce(n_values, 0) AS n_values, coalesce(n_distinct, 0) AS n_distinct
FROM wanted LEFT JOIN silver USING (load_year, column_name) LEFT JOIN counts USING (load_year, column_name)
     LEFT JOIN (SELECT load_year, count(*) AS n_rows FROM delivered GROUP BY ALL) USING (load_year)
"""
