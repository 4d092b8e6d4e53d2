"""DuckDB reference queries for the business reports."""

from tierlake.plans.inputs_sql import records, typed_cells
from tierlake.plans.upkeep_sql import normalize_code
from tierlake.schemas import ENROLMENT_SCHEMA

_FLIGHT_EDGES = "(SELECT * FROM flights WHERE origin <> dest AND origin <> '' AND dest <> '' AND cancelled IS NOT TRUE)"

FLIGHTS_ENRICHED = f"""
SELECT flight_id, fl_date, f.carrier, origin, dest, arr_delay,
       (SELECT arg_max(carrier_name, valid_from) FROM carriers c
        WHERE c.carrier = {normalize_code("f.carrier")} AND valid_from <= fl_date) AS carrier_name,
       o.airport_name AS origin_name, o.area AS origin_area, d.airport_name AS dest_name,
       timezone(z.name, timezone('UTC', sched_dep)) AS local_dep
FROM flights f
LEFT JOIN airports o ON o.airport_code = {normalize_code("origin")}
LEFT JOIN airports d ON d.airport_code = {normalize_code("dest")}
LEFT JOIN pg_timezone_names() z ON z.name = o.time_zone
"""

ORIGIN_DAILY_PERFORMANCE = """
SELECT origin, fl_date, count(*) AS n_flights, count(*) FILTER (cancelled) AS n_cancelled,
       count(*) FILTER (diverted) AS n_diverted, count(*) FILTER (arr_delay >= 15) AS n_late,
       n_late / nullif(count(arr_delay), 0) AS late_share,
       avg(dep_delay) AS mean_dep_delay, max(dep_delay) AS max_dep_delay
FROM flights
GROUP BY origin, fl_date
"""

SCHOOL_ENROLMENT_GOLD = f"""
WITH attended AS (
    SELECT DISTINCT student_id, school_code, school_year
    FROM (SELECT {typed_cells(ENROLMENT_SCHEMA)} FROM {records("enrolment_lines", headed=False)})
    WHERE student_id IS NOT NULL AND school_code IS NOT NULL AND school_year IS NOT NULL),
traced AS (
    SELECT *, (SELECT bool_or(b.school_code = a.school_code) FROM attended b
               WHERE b.student_id = a.student_id AND b.school_year = a.school_year::BIGINT - 1) AS same_school
    FROM attended a)
SELECT school_code, school_year, count(*) AS n_students, count(*) FILTER (same_school) AS n_stayed,
       count(*) FILTER (NOT same_school) AS n_transferred, count(*) FILTER (same_school IS NULL) AS n_new
FROM traced
GROUP BY school_code, school_year
"""

CARRIER_MONTHLY_RANKING = """
SELECT *, rank() OVER (PARTITION BY month_start ORDER BY on_time_share DESC)::INTEGER AS place
FROM (SELECT date_trunc('month', fl_date)::DATE AS month_start, carrier, count(*) AS n_flights,
             count(*) FILTER (arr_delay < 15 AND cancelled IS NOT TRUE) AS n_on_time,
             n_on_time / n_flights AS on_time_share
      FROM flights
      WHERE fl_date IS NOT NULL AND carrier <> ''
      GROUP BY month_start, carrier)
"""

ROUTE_DELAY_PERCENTILES = """
SELECT origin, dest, n AS n_flights,
       delays[(n * 50 + 99) // 100] AS p50, delays[(n * 90 + 99) // 100] AS p90, delays[(n * 99 + 99) // 100] AS p99
FROM (SELECT origin, dest, count(*) AS n, list(arr_delay ORDER BY arr_delay) AS delays
      FROM flights
      WHERE origin IS NOT NULL AND dest IS NOT NULL AND arr_delay IS NOT NULL
      GROUP BY origin, dest)
"""

DELAY_CAUSE_ROLLUP = """
SELECT *, CASE nullif(greatest(carrier_minutes, weather_minutes, traffic_minutes, late_aircraft_minutes, 0), 0)
               WHEN carrier_minutes THEN 'carrier' WHEN weather_minutes THEN 'weather'
               WHEN traffic_minutes THEN 'traffic' WHEN late_aircraft_minutes THEN 'late_aircraft' END AS main_cause
FROM (SELECT ['carrier_origin', 'carrier', 'origin', 'total'][grouping(carrier, origin) + 1] AS grain,
             carrier, origin, count(*) AS n_flights,
             coalesce(sum(carrier_delay), 0)::BIGINT AS carrier_minutes,
             coalesce(sum(weather_delay), 0)::BIGINT AS weather_minutes,
             coalesce(sum(traffic_delay), 0)::BIGINT AS traffic_minutes,
             coalesce(sum(late_aircraft_delay), 0)::BIGINT AS late_aircraft_minutes
      FROM flights
      GROUP BY CUBE (carrier, origin))
"""

ROUTE_YEAR_OVER_YEAR = """
SELECT origin, dest, count(*) FILTER (year(fl_date) = 2017) AS n_2017, count(*) FILTER (year(fl_date) = 2018) AS n_2018,
       avg(arr_delay) FILTER (year(fl_date) = 2017) AS mean_delay_2017,
       avg(arr_delay) FILTER (year(fl_date) = 2018) AS mean_delay_2018,
       CASE WHEN n_2017 = 0 THEN 'opened' WHEN n_2018 = 0 THEN 'dropped' ELSE 'kept' END AS status
FROM flights
WHERE origin IS NOT NULL AND dest IS NOT NULL AND year(fl_date) IN (2017, 2018)
GROUP BY origin, dest
"""

ORIGIN_ROLLING_DELAY = """
SELECT DISTINCT origin, fl_date, count(*) OVER short AS n_7d, avg(dep_delay) OVER short AS mean_7d,
       count(*) OVER long AS n_28d, avg(dep_delay) OVER long AS mean_28d
FROM flights
WHERE origin IS NOT NULL AND fl_date IS NOT NULL AND dep_delay IS NOT NULL
WINDOW short AS (PARTITION BY origin ORDER BY fl_date RANGE INTERVAL 6 DAYS PRECEDING),
       long AS (PARTITION BY origin ORDER BY fl_date RANGE INTERVAL 27 DAYS PRECEDING)
"""

WORST_DELAYS_PER_ORIGIN = """
SELECT origin, row_number() OVER (PARTITION BY origin ORDER BY max(dep_delay) DESC, flight_id)::INTEGER AS place,
       flight_id, max(dep_delay) AS dep_delay
FROM flights
WHERE origin IS NOT NULL AND flight_id IS NOT NULL AND dep_delay IS NOT NULL
GROUP BY origin, flight_id
QUALIFY place <= 10
"""

AIRCRAFT_DELAY_CHAINS = """
WITH legs AS (
    SELECT tail_num, sched_dep, max(origin) AS origin, max(dest) AS dest,
           max(dep_delay) AS dep_delay, max(arr_delay) AS arr_delay
    FROM flights
    WHERE tail_num IS NOT NULL AND sched_dep IS NOT NULL AND cancelled IS NOT TRUE
    GROUP BY tail_num, sched_dep),
linked AS (
    SELECT *, (lag(arr_delay) OVER w >= 15 AND dep_delay >= 15 AND origin = lag(dest) OVER w
               AND sched_dep <= lag(sched_dep) OVER w + INTERVAL 12 HOURS) IS TRUE AS inherited
    FROM legs
    WINDOW w AS (PARTITION BY tail_num ORDER BY sched_dep)),
numbered AS (SELECT *, count(*) FILTER (NOT inherited) OVER (PARTITION BY tail_num ORDER BY sched_dep) AS n FROM linked)
SELECT tail_num, min(sched_dep) AS first_dep, max(origin) FILTER (NOT inherited) AS first_origin, count(*) AS n_legs,
       (sum(dep_delay) FILTER (inherited))::BIGINT AS passed_minutes
FROM numbered
GROUP BY tail_num, n
HAVING count(*) > 1
"""

TAXI_QUEUE_PEAKS = """
WITH departures AS (
    SELECT origin, sched_dep + to_minutes(dep_delay) AS starts, starts + to_minutes(taxi_out) AS ends
    FROM (SELECT DISTINCT flight_id, origin, sched_dep, dep_delay, taxi_out FROM flights)
    WHERE COLUMNS(*) IS NOT NULL AND taxi_out > 0),
queues AS (
    SELECT origin, moment, step, sum(step) OVER (PARTITION BY origin ORDER BY moment)::BIGINT AS queue
    FROM (SELECT origin, unnest([starts, ends]) AS moment, unnest([1, -1]) AS step FROM departures))
SELECT origin, moment::DATE AS dep_date, count(*) AS n_departures, max(queue) AS peak_queue,
       first(moment ORDER BY queue DESC, moment) AS peak_at
FROM queues
WHERE step = 1
GROUP BY origin, dep_date
"""

APPROX_FREQUENT_ROUTES = """
SELECT origin, dest, count(*) AS approx_flights
FROM flights
WHERE origin IS NOT NULL AND dest IS NOT NULL
GROUP BY origin, dest
QUALIFY count(*) * 500 >= sum(count(*)) OVER ()
"""

_RANK_ITERATIONS = ", ".join(f"""
rank_{n + 1} AS MATERIALIZED (
    SELECT a.airport, 0.85 * coalesce(sum(s.score * r.part), 0)
           + (SELECT (0.15 + 0.85 * coalesce(sum(score) FILTER (airport NOT IN (SELECT origin FROM routes)), 0))
              / count(*) FROM rank_{n}) AS score
    FROM rank_{n} a LEFT JOIN routes r ON r.dest = a.airport LEFT JOIN rank_{n} s ON s.airport = r.origin
    GROUP BY a.airport)""" for n in range(20))

AIRPORT_RANK = f"""
WITH routes AS MATERIALIZED (
    SELECT origin, dest, count(*) / sum(count(*)) OVER (PARTITION BY origin) AS part
    FROM {_FLIGHT_EDGES} GROUP BY origin, dest),
rank_0 AS MATERIALIZED (
    SELECT airport, 1 / count(*) OVER () AS score FROM (SELECT DISTINCT unnest([origin, dest]) AS airport FROM routes)),
{_RANK_ITERATIONS}
SELECT * FROM rank_20
"""

FEWEST_LEGS = f"""
WITH RECURSIVE routes AS (
    SELECT DISTINCT year(fl_date)::INTEGER AS fl_year, origin, dest FROM {_FLIGHT_EDGES} WHERE fl_date IS NOT NULL),
paths(fl_year, origin, dest, n_legs) USING KEY (fl_year, origin, dest) AS (
    SELECT *, 1 FROM routes
    UNION ALL
    SELECT DISTINCT p.fl_year, p.origin, r.dest, p.n_legs + 1
    FROM paths p JOIN routes r ON r.fl_year = p.fl_year AND r.origin = p.dest AND r.dest <> p.origin
    WHERE NOT EXISTS (
        SELECT 1 FROM recurring.paths k WHERE k.fl_year = p.fl_year AND k.origin = p.origin AND k.dest = r.dest))
SELECT * FROM paths
"""

EARLIEST_ARRIVAL = f"""
WITH RECURSIVE timetable AS (
    SELECT origin, dest, sched_dep, sched_arr FROM {_FLIGHT_EDGES}
    WHERE sched_arr > sched_dep AND sched_dep >= TIMESTAMP '2018-01-01'),
reached(airport, arrival_at) USING KEY (airport) AS (
    SELECT dest, min(sched_arr) FROM timetable WHERE origin = 'ABR' GROUP BY dest
    UNION ALL
    SELECT t.dest, min(t.sched_arr)
    FROM reached r
    JOIN timetable t ON t.origin = r.airport AND t.sched_dep >= r.arrival_at + INTERVAL 45 MINUTES
    LEFT JOIN recurring.reached k ON k.airport = t.dest
    WHERE k.arrival_at IS NULL OR t.sched_arr < k.arrival_at
    GROUP BY t.dest)
SELECT * FROM reached WHERE airport <> 'ABR'
"""
