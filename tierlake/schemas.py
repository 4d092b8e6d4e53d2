"""Schema definitions for the lake's datasets."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of the schema, overriding the types of existing columns and appending new ones."""
    return build_schema(
        **{**{field.name: field.dataType for field in schema}, **columns}
    )


# A flight report as received from the source. Timestamps are UTC; delays and durations are in minutes.
FLIGHT_REPORT_SCHEMA = build_schema(
    flight_id=BIGINT,
    fl_date=DATE,
    carrier=TEXT,
    fl_num=INT,
    tail_num=TEXT,
    origin=TEXT,
    dest=TEXT,
    sched_dep=TIMESTAMP,
    sched_arr=TIMESTAMP,
    dep_delay=INT,
    taxi_out=INT,
    air_time=INT,
    arr_delay=INT,
    cancelled=BOOLEAN,
    cancel_code=TEXT,
    diverted=BOOLEAN,
    miles=DOUBLE,
    carrier_delay=INT,
    weather_delay=INT,
    traffic_delay=INT,
    late_aircraft_delay=INT,
    reported_at=TIMESTAMP,
    remark=TEXT,
)
FLIGHTS_SCHEMA = extend_schema(FLIGHT_REPORT_SCHEMA, load_year=INT)

# Merged schema for all years: later files add a gate column and use fractional minutes for delays.
FLIGHT_REPORT_MERGED_SCHEMA = extend_schema(
    FLIGHT_REPORT_SCHEMA, dep_delay=DOUBLE, arr_delay=DOUBLE, gate=TEXT
)

FLIGHT_CODE_COLUMNS = ("carrier", "tail_num", "origin", "dest", "cancel_code")
FLIGHT_DURATION_COLUMNS = ("dep_delay", "taxi_out", "air_time", "arr_delay")

# Flight columns that a change record overwrites.
UPDATABLE_COLUMNS = (
    "fl_date",
    "carrier",
    "origin",
    "dest",
    "dep_delay",
    "arr_delay",
    "cancelled",
)
FLIGHT_CHANGES_SCHEMA = build_schema(
    change_id=BIGINT,
    flight_id=BIGINT,
    op=TEXT,
    changed_at=TIMESTAMP,
    **{name: FLIGHT_REPORT_SCHEMA[name].dataType for name in UPDATABLE_COLUMNS},
)

AIRPORTS_SCHEMA = build_schema(
    airport_code=TEXT, airport_name=TEXT, area=TEXT, time_zone=TEXT
)
CARRIERS_SCHEMA = build_schema(carrier=TEXT, valid_from=DATE, carrier_name=TEXT)

# A passenger's claim for delay compensation.
CLAIM_SCHEMA = build_schema(
    claim_id=BIGINT,
    desk=INT,
    voucher_no=DecimalType(21, 0),
    amount_paid=DOUBLE,
    approved=BOOLEAN,
    filed_on=DATE,
    updated_at=TIMESTAMP,
    airport_ref=TEXT,
    case_ref=TEXT,
    note=TEXT,
    spare=TEXT,
)

ENROLMENT_SCHEMA = build_schema(
    student_id=BIGINT,
    school_code=TEXT,
    school_year=INT,
    grade=INT,
    shift=TEXT,
    enrolled_on=DATE,
    student_name=TEXT,
)

# Text files as a table with one row per line; line_no is 1-based.
LINES_SCHEMA = build_schema(file_id=BIGINT, line_no=BIGINT, line=TEXT)
