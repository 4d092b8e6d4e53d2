"""Expected results of the silver and gold maintenance jobs, in DuckDB SQL."""

from tierlake.plans.inputs_sql import DELIVERY, GOLD, LATEST_CHANGES
from tierlake.schemas import UPDATABLE_COLUMNS, FLIGHT_CODE_COLUMNS, FLIGHTS_SCHEMA


def normalize_code(code: str) -> str:
    """Return a SQL expression that trims spaces from a code and uppercases its ASCII letters."""
    return f"translate(trim({code}, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"


_STANDARDIZED_CODES = {
    name: f"nullif({normalize_code(f'f.{name}')}, '')" for name in FLIGHT_CODE_COLUMNS
}
_STANDARDIZED_CODES["remark"] = "CASE WHEN trim(f.remark, ' ') <> '' THEN f.remark END"

SILVER_KEEP_LATEST = f"""
SELECT *, count(*) OVER (PARTITION BY flight_id) AS n_reports
FROM flights
WHERE flight_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY flight_id
    ORDER BY {", ".join(f"{name} DESC NULLS LAST" for name in ["reported_at", *FLIGHTS_SCHEMA.names])}) = 1
"""

SILVER_STANDARDIZE = f"""
SELECT * REPLACE ({", ".join(f"{expr} AS {name}" for name, expr in _STANDARDIZED_CODES.items())}),
       {" OR ".join(f"(f.{name} IS DISTINCT FROM {expr})" for name, expr in _STANDARDIZED_CODES.items())} AS was_changed
FROM flights f
"""

FLIGHT_CHANGE_HISTORY = f"""
WITH kept AS (
    SELECT *, op = 'D' AS is_delete, ({", ".join(UPDATABLE_COLUMNS)}) AS stated
    FROM flight_changes
    QUALIFY row_number() OVER (PARTITION BY flight_id, changed_at ORDER BY change_id DESC) = 1),
boundaries AS (
    SELECT * FROM kept
    WINDOW w AS (PARTITION BY flight_id ORDER BY changed_at)
    QUALIFY is_delete OR lag(is_delete, 1, true) OVER w OR lag(stated) OVER w IS DISTINCT FROM stated)
SELECT flight_id, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY flight_id ORDER BY changed_at) AS valid_to,
       valid_to IS NULL AS is_current, change_id, {", ".join(UPDATABLE_COLUMNS)}
FROM boundaries
QUALIFY NOT is_delete
"""

QUALITY_GATE = """
WITH judged AS (
    SELECT load_year,
           [flight_id IS NULL,
            flight_id IS NOT NULL AND count(*) OVER (PARTITION BY load_year, flight_id) > 1,
            NOT EXISTS (SELECT 1 FROM airports WHERE airport_code = origin),
            NOT EXISTS (SELECT 1 FROM airports WHERE airport_code = dest),
            sched_arr <= sched_dep,
            air_time <= 0] AS failures
    FROM flights),
report AS (
    SELECT load_year, rule_name, count(*) AS n_rows, count(*) FILTER (fails) AS n_failed,
           n_failed * 20 <= n_rows AS rule_passed
    FROM (SELECT load_year, unnest(failures) AS fails,
                 unnest(['id_present', 'id_unique', 'origin_known', 'dest_known', 'times_ordered',
                         'air_time_positive']) AS rule_name
          FROM judged)
    GROUP BY load_year, rule_name)
SELECT *, bool_and(rule_passed) OVER (PARTITION BY load_year) AS year_passed FROM report
"""

GOLD_REPLACE_PARTITIONS = f"""
SELECT load_year, origin, count(*) AS n_rows, sum(arr_delay)::BIGINT AS total_arr_delay, reloaded
FROM (SELECT load_year, origin, arr_delay, false AS reloaded FROM {GOLD}
      UNION ALL
      SELECT load_year, origin, arr_delay, true FROM {DELIVERY})
GROUP BY load_year, origin, reloaded
QUALIFY reloaded = bool_or(reloaded) OVER (PARTITION BY load_year, origin)
"""

_CORRECTED_COLUMNS = ", ".join(
    f"CASE WHEN c.op IS NULL THEN f.{name} ELSE c.{name} END AS {name}"
    for name in UPDATABLE_COLUMNS
)

GOLD_MERGE_CHANGES = f"""
SELECT * REPLACE (nullif(origin, '') AS origin)
FROM (SELECT f.* REPLACE ({_CORRECTED_COLUMNS})
      FROM flights f LEFT JOIN {LATEST_CHANGES} c ON f.flight_id = c.flight_id
      WHERE c.op IS DISTINCT FROM 'D'
      UNION ALL BY NAME
      SELECT flight_id, {", ".join(UPDATABLE_COLUMNS)}
      FROM {LATEST_CHANGES} ANTI JOIN flights USING (flight_id)
      WHERE op <> 'D')
"""

GOLD_APPEND_LATE_ROWS = f"""
SELECT origin, date_trunc('month', fl_date)::DATE AS month_start, count(*) AS n_rows, count(dep_delay) AS n_delays,
       avg(dep_delay) AS mean_dep_delay, max(dep_delay) AS max_dep_delay, count(DISTINCT load_year) AS n_loads
FROM {GOLD}
GROUP BY ALL
"""

GOLD_REKEY_EXTRACT = """
SELECT * REPLACE (nullif(carrier, '') AS carrier), strftime(fl_date, '%Y-%m') AS fl_month
FROM flights
WHERE fl_date BETWEEN DATE '2017-11-15' AND DATE '2018-02-14'
"""

GOLD_RETENTION = f"""
SELECT origin, count(*) FILTER (kept) AS n_kept, count(*) FILTER (NOT kept) AS n_archived,
       min(fl_date) FILTER (kept) AS first_kept_date
FROM (SELECT *, fl_date IS NULL OR fl_date >= DATE '2017-07-01' AS kept FROM {GOLD})
GROUP BY origin
"""

GOLD_ATOMIC_PUBLISH = """
SELECT release, action, count(f.load_year) AS n_rows, sum(dep_delay)::BIGINT AS total_dep_delay,
       min(fl_date) AS first_date, max(fl_date) AS last_date
FROM (VALUES (1, 'publish', 2017), (2, 'publish', 2018), (3, 'roll_back', 2017)) r(release, action, shown)
LEFT JOIN flights f ON f.load_year = r.shown
GROUP BY release, action
"""
