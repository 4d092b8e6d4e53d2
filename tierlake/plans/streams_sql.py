"""DuckDB reference queries for the streaming sinks after all available input has been processed."""

from tierlake.plans.inputs_sql import DELIVERY, GOLD, LATEST_CHANGES, unpivot_columns
from tierlake.schemas import UPDATABLE_COLUMNS, FLIGHT_DURATION_COLUMNS

STREAM_RAW_TO_SILVER = f"SELECT * EXCLUDE (load_year, line_no) FROM {DELIVERY}"

STREAM_SILVER_TO_GOLD = f"SELECT DISTINCT * FROM {GOLD}"

STREAM_APPLY_CHANGES = f"""
SELECT flight_id, change_id, changed_at, {", ".join(UPDATABLE_COLUMNS)} FROM {LATEST_CHANGES} WHERE op <> 'D'
"""

STREAM_HOURLY_DELAYS = """
SELECT origin, date_trunc('hour', sched_dep) AS hour_start, count(*) AS n_flights,
       count(*) FILTER (cancelled) AS n_cancelled, count(*) FILTER (dep_delay >= 15) AS n_delayed,
       avg(dep_delay) AS mean_dep_delay
FROM flights
WHERE origin IS NOT NULL AND sched_dep IS NOT NULL
GROUP BY ALL
"""

STREAM_RUNNING_PROFILE = f"""
SELECT origin, column_name, count(value) AS n_values, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS min_number, max(value) AS max_number
FROM {unpivot_columns(FLIGHT_DURATION_COLUMNS, keep="origin", table=GOLD)}
GROUP BY ALL
"""

STREAM_REPORTING_LAG = """
SELECT carrier, reported_at::DATE AS report_date, count(*) AS n_reports,
       count(*) FILTER (reported_at > sched_arr + INTERVAL 24 HOURS) AS n_over_day,
       count(*) FILTER (reported_at > sched_arr + INTERVAL 168 HOURS) AS n_over_week,
       floor(max(epoch_us(reported_at) - epoch_us(sched_arr)) / 60000000)::BIGINT AS max_lag_minutes
FROM flights
WHERE reported_at IS NOT NULL AND sched_arr IS NOT NULL
GROUP BY ALL
"""

STREAM_DISRUPTION_EPISODES = """
WITH disrupted AS (
    SELECT *, sched_dep > lag(sched_dep) OVER (PARTITION BY origin ORDER BY sched_dep) + INTERVAL 120 MINUTES AS opens
    FROM flights
    WHERE origin IS NOT NULL AND sched_dep IS NOT NULL AND (cancelled OR dep_delay >= 60))
SELECT origin, min(sched_dep) AS first_dep, max(sched_dep) AS last_dep, count(*) AS n_rows,
       count(*) FILTER (cancelled) AS n_cancelled
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY origin ORDER BY sched_dep) AS episode FROM disrupted)
GROUP BY origin, episode
"""
