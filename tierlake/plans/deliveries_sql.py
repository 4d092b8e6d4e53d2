"""DuckDB reference SQL for the delivery validation and load queries."""

from tierlake.plans.inputs_sql import (
    DELIVERY,
    DELIVERY_LINES,
    DELIVERY_RECORDS,
    cell_matches_type,
    try_cast_cell,
    inferred_type,
    lines_with_cells,
    records,
    typed_cells,
)
from tierlake.schemas import (
    ENROLMENT_SCHEMA,
    FLIGHT_REPORT_SCHEMA,
    FLIGHT_REPORT_MERGED_SCHEMA,
)


def _inferred_schema_sql(dataset: str, lines_table: str) -> str:
    return f"""(
    WITH header AS (
        SELECT unnest(cells) AS name, generate_subscripts(cells, 1) - 1 AS ordinal
        FROM (SELECT cells FROM {lines_with_cells(lines_table)}
              WHERE line_no = 1 AND trim(line, ' ') <> '' ORDER BY file_id LIMIT 1)),
    types AS (
        SELECT ordinal, {inferred_type()} AS data_type
        FROM (SELECT unnest(cells) AS cell, generate_subscripts(cells, 1) - 1 AS ordinal FROM {records(lines_table)})
        WHERE cell IS NOT NULL
        GROUP BY ordinal)
    SELECT '{dataset}' AS dataset, ordinal::INTEGER AS ordinal,
           CASE WHEN name IS NULL THEN '_c' || ordinal
                WHEN count(*) OVER (PARTITION BY lower(name)) > 1 THEN name || ordinal
                ELSE name END AS column_name,
           coalesce(data_type, 'string') AS data_type, true AS nullable
    FROM header LEFT JOIN types USING (ordinal))"""


_HEADERS = f"""(
    SELECT file_id, list_transform(cells, lambda c: lower(c)) AS untrimmed,
           list_transform(cells, lambda c: nullif(lower(trim(c, ' ')), '')) AS names
    FROM {lines_with_cells("flight_lines")}
    WHERE line_no = 1)"""

_FIRST_TYPE_MISMATCH = " ".join(
    f"WHEN cells[{n}] IS NOT NULL AND ({try_cast_cell(f'cells[{n}]', f.dataType.simpleString())}) IS NULL THEN '{f.name}'"
    for n, f in enumerate(FLIGHT_REPORT_SCHEMA, 1)
)

_CELLS_BY_NAME = ", ".join(
    f"cells[list_position(untrimmed, '{f.name}')] AS {f.name}"
    for f in FLIGHT_REPORT_MERGED_SCHEMA
)
_TYPED_CELLS_BY_NAME = ", ".join(
    f"{try_cast_cell(f.name, f.dataType.simpleString())} AS {f.name}"
    for f in FLIGHT_REPORT_MERGED_SCHEMA
)

SCHEMA_REPORT = f"""
{_inferred_schema_sql("flights", DELIVERY_LINES)} UNION ALL {_inferred_schema_sql("landing", "landing_lines")}
"""

RAW_FILE_REPORT = f"""
WITH marked AS (
    SELECT *, trim(line, ' ') = '' AS is_blank, line_no > 1 AND NOT is_blank AS is_record,
           max(len(cells)) FILTER (line_no = 1 AND trim(line, ' ') <> '') OVER (PARTITION BY file_id) AS width
    FROM {lines_with_cells("flight_lines")})
SELECT file_id, count(*) AS n_lines, count(*) FILTER (is_blank) AS n_blank, count(*) FILTER (is_record) AS n_records,
       width::INTEGER AS n_columns,
       CASE WHEN width IS NOT NULL THEN count(*) FILTER (is_record AND len(cells) < width) END AS n_short,
       CASE WHEN width IS NOT NULL THEN count(*) FILTER (is_record AND len(cells) > width) END AS n_long,
       n_records - count(DISTINCT line) FILTER (is_record) AS n_repeated,
       max(length(line))::INTEGER AS longest_line
FROM marked
GROUP BY file_id, width
"""

HEADER_DRIFT_REPORT = f"""
WITH named AS (
    SELECT *, unnest(list_distinct(names || expected)) AS column_name
    FROM (SELECT *, {FLIGHT_REPORT_SCHEMA.names} AS expected FROM {_HEADERS})),
placed AS (
    SELECT file_id, column_name, list_position(expected, column_name) - 1 AS expected_ordinal,
           list_position(names, column_name) - 1 AS found_ordinal
    FROM named)
SELECT file_id, column_name,
       CASE WHEN found_ordinal IS NULL THEN 'missing' WHEN expected_ordinal IS NULL THEN 'added'
            ELSE 'moved' END AS drift,
       expected_ordinal, found_ordinal
FROM placed
WHERE expected_ordinal IS DISTINCT FROM found_ordinal
"""

RAW_CELL_TYPE_CENSUS = f"""
SELECT column_name,
       CASE WHEN cell IS NULL THEN 'empty'
            WHEN {cell_matches_type("bigint")} THEN 'bigint'
            WHEN {cell_matches_type("double")} THEN 'double'
            WHEN {cell_matches_type("date")} THEN 'date'
            WHEN {cell_matches_type("timestamp_ntz")} THEN 'timestamp'
            WHEN {cell_matches_type("boolean")} THEN 'boolean'
            ELSE 'text' END AS kind,
       count(*) AS n_cells, min(cell) AS example
FROM (SELECT unnest({FLIGHT_REPORT_SCHEMA.names}) AS column_name, unnest(cells[:23]) AS cell FROM {DELIVERY_RECORDS})
GROUP BY ALL
"""

DELIVERY_DIFF = f"""
WITH matched AS (
    SELECT flight_id, EXISTS (
        SELECT 1 FROM flights s
        WHERE s.flight_id = d.flight_id
          AND s.fl_date IS NOT DISTINCT FROM d.fl_date
          AND nullif(s.carrier, '') IS NOT DISTINCT FROM d.carrier
          AND nullif(s.origin, '') IS NOT DISTINCT FROM d.origin
          AND nullif(s.dest, '') IS NOT DISTINCT FROM d.dest
          AND s.dep_delay IS NOT DISTINCT FROM d.dep_delay
          AND s.arr_delay IS NOT DISTINCT FROM d.arr_delay
          AND s.cancelled IS NOT DISTINCT FROM d.cancelled) AS is_stored
    FROM {DELIVERY} d
    WHERE flight_id IS NOT NULL),
held AS (SELECT flight_id, count(*) AS n FROM flights GROUP BY flight_id)
SELECT flight_id, CASE WHEN n IS NULL THEN 'new' WHEN bool_and(is_stored) THEN 'unchanged' ELSE 'changed' END AS status,
       count(*) AS n_delivered, coalesce(n, 0) AS n_stored
FROM matched LEFT JOIN held USING (flight_id)
GROUP BY flight_id, n
"""

VALIDATED_LOAD = f"""
SELECT file_id, line,
       CASE WHEN len(cells) < 23 THEN 'too_few_cells' WHEN len(cells) > 23 THEN 'too_many_cells'
            WHEN misfit IS NOT NULL THEN 'bad_value' WHEN missing IS NOT NULL THEN 'missing_key' END AS reason,
       CASE WHEN len(cells) = 23 THEN coalesce(misfit, missing) END AS column_name
FROM (
    SELECT *, CASE {_FIRST_TYPE_MISMATCH} END AS misfit,
           CASE WHEN cells[1] IS NULL THEN 'flight_id' WHEN cells[6] IS NULL THEN 'origin' END AS missing
    FROM {DELIVERY_RECORDS})
WHERE reason IS NOT NULL
"""

MULTI_YEAR_BACKFILL = f"""
SELECT {_TYPED_CELLS_BY_NAME}, load_year
FROM (SELECT {_CELLS_BY_NAME}, load_year FROM {records("flight_lines")} LEFT JOIN {_HEADERS} USING (file_id))
"""

INCREMENTAL_FILE_LOAD = """
WITH files AS (
    SELECT file_id, count(*) FILTER (line_no > 1 AND trim(line, ' ') <> '') AS n_records,
           min(file_id) OVER (PARTITION BY list(line ORDER BY line_no)) AS original
    FROM flight_lines
    GROUP BY file_id)
SELECT file_id, CASE WHEN original = file_id THEN 'loaded' ELSE 'copy' END AS status,
       nullif(original, file_id) AS copy_of, CASE WHEN original = file_id THEN n_records ELSE 0 END AS rows_loaded
FROM files
"""

DELIVERY_UPSERT = f"""
WITH latest AS (
    SELECT * EXCLUDE (file_id, line_no) FROM {DELIVERY}
    WHERE flight_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY file_id DESC, line_no DESC) = 1)
SELECT * FROM flights ANTI JOIN latest USING (flight_id)
UNION ALL
SELECT * FROM latest
"""

ENROLMENT_TYPED_LOAD = f"""
SELECT * EXCLUDE (file_id, line_no)
FROM (SELECT {typed_cells(ENROLMENT_SCHEMA)}, file_id, line_no FROM {records("enrolment_lines", headed=False)})
WHERE student_id IS NOT NULL AND school_code IS NOT NULL AND school_year IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY student_id, school_year ORDER BY enrolled_on DESC NULLS LAST, file_id DESC, line_no DESC) = 1
"""
