"""DuckDB reference queries for the exact counts and profiling statistics."""

from pyspark.sql.types import NumericType, StringType, StructField

from tierlake.plans.inputs_sql import GOLD, try_cast_cell, unpivot_columns
from tierlake.schemas import (
    FLIGHT_CODE_COLUMNS,
    FLIGHT_DURATION_COLUMNS,
    FLIGHT_REPORT_SCHEMA,
    FLIGHTS_SCHEMA,
    TEXT,
)


def _column_statistics_sql(table: str, by: str = "", without: str = "") -> str:
    def build_field_sql(field: StructField) -> str:
        name = field.name
        is_string = field.dataType == TEXT
        numeric_expr = (
            try_cast_cell(f"trim({name}, ' ')", "double")
            if is_string
            else f"{name}::DOUBLE"
        )
        numeric_minmax_expr, string_minmax_expr = (
            ("NULL::DOUBLE", name) if is_string else (numeric_expr, "NULL::VARCHAR")
        )
        return f"""
        SELECT {by} '{name}' AS column_name, count({name}) AS n_values, avg(x) AS mean,
               CASE WHEN count(x) < 2 THEN NULL
                    WHEN bool_and(isfinite(x)) THEN stddev_samp(x - least_x) FILTER (isfinite(x - least_x))
                    ELSE 'NaN'::DOUBLE END AS stddev,
               min({numeric_minmax_expr}) AS min_number, max({numeric_minmax_expr}) AS max_number,
               min({string_minmax_expr}) AS min_text, max({string_minmax_expr}) AS max_text
        FROM (SELECT *, {numeric_expr} AS x, min(x) OVER (PARTITION BY {by} true) AS least_x FROM {table})
        GROUP BY {by} ()"""

    profiled_fields = [
        f
        for f in FLIGHTS_SCHEMA
        if isinstance(f.dataType, (NumericType, StringType)) and f.name != without
    ]
    return " UNION ALL ".join(map(build_field_sql, profiled_fields))


def _completeness_sql(field: StructField) -> str:
    is_blank = f"trim({field.name}, ' ') = ''" if field.dataType == TEXT else "false"
    return f"""
    SELECT load_year, '{field.name}' AS column_name, count(*) AS n_rows, count(*) - count({field.name}) AS n_null,
           count(*) FILTER ({is_blank}) AS n_blank, count(DISTINCT {field.name}) AS n_distinct
    FROM flights
    GROUP BY load_year"""


def _correlation_sql(column_a: str, column_b: str) -> str:
    return f"""
    SELECT '{column_a}' AS column_a, '{column_b}' AS column_b, count(*) AS n_rows,
           CASE WHEN min({column_a}) < max({column_a}) AND min({column_b}) < max({column_b}) THEN corr({column_a}, {column_b}) END AS correlation
    FROM flights
    WHERE isfinite({column_a}::DOUBLE) AND isfinite({column_b}::DOUBLE)"""


_MEASURES = [*FLIGHT_DURATION_COLUMNS, "miles"]

ROW_COUNT = """
SELECT 'flights' AS dataset, count(*) AS n_rows FROM flights
UNION ALL SELECT 'flight_lines', count(*) FROM flight_lines WHERE line_no > 1 AND trim(line, ' ') <> ''
UNION ALL SELECT 'landing_lines', count(*) FROM landing_lines WHERE line_no > 1 AND trim(line, ' ') <> ''
UNION ALL SELECT 'enrolment_lines', count(*) FROM enrolment_lines WHERE trim(line, ' ') <> ''
"""

DESCRIBE_COLUMNS = _column_statistics_sql("flights")

PARTITION_PROFILE = _column_statistics_sql(
    "(SELECT * FROM flights WHERE origin = 'ABR')", without="origin"
)

PROFILE_ALL_PARTITIONS = _column_statistics_sql(GOLD, by="origin,", without="origin")

COLUMN_COMPLETENESS = " UNION ALL ".join(map(_completeness_sql, FLIGHT_REPORT_SCHEMA))

COLUMN_CORRELATIONS = " UNION ALL ".join(
    _correlation_sql(a, b) for a in _MEASURES for b in _MEASURES if a < b
)

FREQUENT_VALUES = f"""
SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value)::INTEGER AS place,
       value AS text_value, count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS row_share
FROM {unpivot_columns([*FLIGHT_CODE_COLUMNS, "remark"])}
WHERE value IS NOT NULL
GROUP BY column_name, value
QUALIFY place <= 10
"""

COLUMN_HISTOGRAMS = f"""
SELECT *, sum(n_rows) OVER (PARTITION BY column_name ORDER BY bin_start)
          / sum(n_rows) OVER (PARTITION BY column_name) AS cumulative_share
FROM (SELECT column_name, (floor(value / 15) * 15)::BIGINT AS bin_start, count(*) AS n_rows
      FROM {unpivot_columns(FLIGHT_DURATION_COLUMNS)}
      WHERE value IS NOT NULL
      GROUP BY ALL)
"""

PARTITION_KEY_SKEW = f"""
SELECT column_name, count(*) AS n_partitions, min(n) AS min_rows,
       list_sort(list(n))[(count(*) + 1) // 2] AS median_rows,
       max(n) AS max_rows, max(n) / sum(n) AS max_share, coalesce(max(n) FILTER (value IS NULL), 0) AS null_rows
FROM (SELECT column_name, value, count(*) AS n
      FROM {unpivot_columns(["origin", "dest", "carrier", "tail_num", "fl_date"], "nullif({name}::VARCHAR, '')")}
      GROUP BY ALL)
GROUP BY column_name
"""

YEAR_DRIFT = f"""
WITH measured AS {unpivot_columns(FLIGHT_DURATION_COLUMNS, keep="load_year")},
totals AS (SELECT load_year, column_name, count(value) AS n, avg(value) AS mean FROM measured GROUP BY ALL),
paired AS (
    SELECT load_year, column_name, value, 1 AS own, 0 AS earlier FROM measured WHERE value IS NOT NULL
    UNION ALL
    SELECT load_year + 1, column_name, value, 0, 1 FROM measured WHERE value IS NOT NULL),
steps AS (
    SELECT load_year, column_name, sum(own) OVER w AS own, sum(earlier) OVER w AS earlier
    FROM paired
    WINDOW w AS (PARTITION BY load_year, column_name ORDER BY value))
SELECT t.load_year, t.column_name, t.n AS n_values, p.n AS n_previous, t.mean, p.mean AS previous_mean,
       max(abs(s.own / nullif(t.n, 0) - s.earlier / nullif(p.n, 0))) AS max_gap
FROM totals t
JOIN totals p ON p.load_year = t.load_year - 1 AND p.column_name = t.column_name
LEFT JOIN steps s ON s.load_year = t.load_year AND s.column_name = t.column_name
GROUP BY ALL
"""

COVERAGE_GAPS = """
SELECT origin, fl_date + 1 AS gap_start, lead(fl_date) OVER (PARTITION BY origin ORDER BY fl_date) - 1 AS gap_end,
       (gap_end - fl_date)::INTEGER AS n_days
FROM (SELECT DISTINCT origin, fl_date FROM flights WHERE origin <> '' AND fl_date IS NOT NULL)
QUALIFY n_days > 0
"""
