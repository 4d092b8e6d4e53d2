"""DuckDB reference queries for the read and write operations."""

from tierlake.functions.cells import positional_names
from tierlake.plans.inputs_sql import (
    DELIVERY_RECORDS,
    GOLD,
    records,
    text_cells,
    typed_cells,
)
from tierlake.schemas import CLAIM_SCHEMA, FLIGHT_REPORT_SCHEMA

CSV_SCAN_INFERRED = (
    f"SELECT {typed_cells(CLAIM_SCHEMA)} FROM {records('landing_lines')}"
)

CSV_SCAN_STRINGS = (
    f"SELECT {text_cells(FLIGHT_REPORT_SCHEMA.names)} FROM {DELIVERY_RECORDS}"
)

CSV_SCAN_HEADERLESS = f"SELECT {text_cells(positional_names(11))} FROM {records('landing_lines', headed=False)}"

PARQUET_SCAN = "SELECT * FROM flights"

PARTITIONED_SCAN = f"SELECT * EXCLUDE (origin), origin FROM {GOLD}"

PARTITION_SLICE_SCAN = "SELECT * EXCLUDE (origin) FROM flights WHERE origin = 'ABR'"

CSV_EXPORT = """
SELECT * REPLACE (
    date_trunc('millisecond', changed_at) AS changed_at,
    nullif(trim(op, ' ' || chr(9)), '') AS op,
    nullif(trim(carrier, ' ' || chr(9)), '') AS carrier,
    nullif(trim(origin, ' ' || chr(9)), '') AS origin,
    nullif(trim(dest, ' ' || chr(9)), '') AS dest)
FROM flight_changes
"""

CSV_EXPORT_LOSSLESS = "SELECT * FROM flights"

PARQUET_OVERWRITE = "SELECT * EXCLUDE (load_year) FROM flights WHERE load_year = 2018"

PARTITIONED_OVERWRITE = f"""
SELECT origin, count(*) AS n_rows, min(fl_date) AS first_date, max(fl_date) AS last_date
FROM {GOLD}
WHERE load_year = 2018
GROUP BY origin
"""

LAKE_ZONE_IO = """
SELECT unnest(['raw', 'silver', 'gold']) AS zone, load_year, count(*) AS n_rows,
       sum(dep_delay)::BIGINT AS total_dep_delay, sum(length(remark))::BIGINT AS total_remark_length
FROM flights
GROUP BY load_year
"""
