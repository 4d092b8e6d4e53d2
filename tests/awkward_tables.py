"""Small synthetic input tables that cover edge cases.

Values are drawn from low-cardinality domains, so ties, duplicates, nulls and boundary values are common.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tierlake.schemas import UPDATABLE_COLUMNS, FLIGHT_REPORT_SCHEMA, FLIGHTS_SCHEMA
from tierlake.sources.tables import TABLE_SCHEMAS, table_path

AIRPORT_CODES = (
    ["ABR"] * 5
    + ["HUB"] * 8
    + ["abr", " ABR", "ABR ", "", None, "007", "7", "N/A", "Q=Z", "Q%2F", "é*{a}", " "]
)
CARRIERS = ["AA", "AA", "aa ", "BB", "007", "1e3", "ß", "", None]
DELAYS = [None, -16, -15, -1, 0, 14, 15, 15, 16, 59, 60, 60, 61, 1500]
TEXT_VALUES = [
    None,
    None,
    "",
    " ",
    " padded\t",
    "a,b",
    'say "hi", twice',
    "12",
    " -1.5e2 ",
    "NaN",
    "12D",
    "ǅ😀",
    "￮",
    "#",
]
REMARKS = [
    *TEXT_VALUES,
    "\\N",
    "\\",
    "%0A",
    "two\nlines",
    "cr\r",
    "crlf\r\n",
    '"',
    '""',
    "nul\0",
    "1e999",
    "x" * 30_000,
]

# Dates near a month end, a year end, the retention cutoff, the extract's date bounds and both DST transitions.
DAYS = [
    (2017, 6, 30),
    (2017, 11, 4),
    (2017, 11, 14),
    (2017, 12, 31),
    (2018, 2, 14),
    (2018, 3, 11),
    (2018, 11, 30),
]

# Deliberately malformed values, most of which a lenient cast would accept.
MALFORMED_VALUES = ["NA", "412D", " 7", "7 ", "1_0", "yes"]
MALFORMED_VALUES += [
    "2018-02-30",
    "2018-1-5",
    "2018-01-01T10:00:00",
    "2018-01-01 24:00:00",
]


def write_tables(output_dir: Path, rows_by_table: Mapping[str, Sequence[dict]]) -> str:
    """Write all input tables as Parquet; tables missing from ``rows_by_table`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        table = pa.Table.from_pylist(
            list(rows_by_table.get(name, [])), to_arrow_schema(schema)
        )
        pq.write_table(table, table_path(str(output_dir), name))
    return str(output_dir)


def generate_edge_case_rows(seed: int = 0) -> dict[str, list[dict]]:
    rng = Random(seed)
    flights = [_random_flight(rng) for _ in range(700)]
    flights += (
        rng.choices(flights, k=60)
        + [{"load_year": 2018}] * 2
        + [{"load_year": 2019}, {"load_year": 2021}]
    )
    flights += [
        {**_random_flight(rng), "dep_delay": extreme, "arr_delay": extreme}
        for extreme in (10**8, -(10**8))
    ]
    flights += [
        {**_random_flight(rng), "air_time": extreme, "carrier_delay": extreme}
        for extreme in (2**31 - 1, -(2**31))
    ]
    changes = [_change(rng, change_id) for change_id in rng.sample(range(1000), 400)]
    return {
        "flights": flights,
        "flight_changes": changes + rng.choices(changes, k=30),
        "flight_lines": _generate_flight_lines(rng, flights),
        "landing_lines": _generate_landing_lines(rng),
        "enrolment_lines": _generate_enrolment_lines(rng),
        "airports": [
            dict(
                airport_code=code,
                airport_name=f"{code} Field",
                area=area,
                time_zone=zone,
            )
            for code, area, zone in [
                ("ABR", "north", "America/Chicago"),
                ("HUB", None, "Pacific/Marquesas"),
                ("007", "south", "Nowhere/Land"),
                ("7", "south", None),
                ("N/A", "east", "EST"),
                ("abr", "lower", "UTC"),
            ]
        ],
        "carriers": [
            dict(carrier="AA", valid_from=date(2017, 7, 1), carrier_name="First Name"),
            dict(carrier="AA", valid_from=date(2018, 1, 1), carrier_name="Second Name"),
            dict(
                carrier="SS",
                valid_from=date(2000, 1, 1),
                carrier_name="Not The Sharp S",
            ),
        ],
    }


def _random_timestamp(rng: Random) -> datetime:
    return datetime(*rng.choice(DAYS)) + timedelta(minutes=30 * rng.randrange(72))


def _random_flight(rng: Random) -> dict:
    departure = _random_timestamp(rng) + timedelta(
        microseconds=rng.choice([0, 0, 0, 1])
    )
    arrival = departure + timedelta(minutes=rng.choice([-5, 0, 15, 45, 75]))
    reporting_lag = timedelta(
        hours=rng.choice([-1, 0, 24, 168]), microseconds=rng.choice([-1, 0, 1])
    )
    flight = dict(
        flight_id=rng.choice([1, rng.randrange(150), rng.randrange(150)]),
        fl_date=departure.date(),
        carrier=rng.choice(CARRIERS),
        fl_num=7,
        tail_num=rng.choice(["T1", "T1", "T2", " t1", ""]),
        origin=rng.choice(AIRPORT_CODES),
        dest=rng.choice([*AIRPORT_CODES, "END"]),
        sched_dep=departure,
        sched_arr=arrival,
        taxi_out=rng.choice([-1, 0, 15, 30, 45, 3000]),
        cancelled=rng.random() < 0.15,
        cancel_code=rng.choice([None, "a", "B", " "]),
        diverted=rng.random() < 0.1,
        miles=rng.choice(
            [0.0, -0.0, 0.1 + 0.2, 1e-7, 1234.5] * 20 + [float("nan"), float("inf")]
        ),
        reported_at=rng.choice([arrival + reporting_lag, datetime(2019, 1, 1)]),
        remark=rng.choice(REMARKS),
        **{
            name: rng.choice(DELAYS)
            for name in FLIGHTS_SCHEMA.names
            if name.endswith("_delay") or name == "air_time"
        },
    )
    with_nulls = {name: value for name, value in flight.items() if rng.random() > 0.04}
    return with_nulls | {"load_year": rng.choice([2017, 2018])}


def _change(rng: Random, change_id: int) -> dict:
    template = _random_flight(Random(rng.randrange(4)))
    return {name: template.get(name) for name in UPDATABLE_COLUMNS} | dict(
        change_id=change_id,
        flight_id=rng.choice([1, rng.randrange(120, 170)]),
        op=rng.choice("IUUUDDd"),
        changed_at=_random_timestamp(rng),
        origin=rng.choice(["HUB", "HUB", "HUB", "NEW", "", None]),
    )


def _random_csv_line(rng: Random, values: Sequence) -> str:
    """Format values as a CSV line that is occasionally blank or has too few or too many fields."""
    fields = ["" if value is None else str(value) for value in values]
    fields = [
        (
            '"' + f.replace('"', '\\"') + '"'
            if "," in f or '"' in f or rng.random() < 0.05
            else f
        )
        for f in fields
    ]
    malformed_rows = [
        fields[:3],
        [*fields, ""],
        [*fields, "x"],
        [""],
        ["  "],
        [""] * len(fields),
    ]
    return ",".join(rng.choice([fields] * 20 + malformed_rows))


def _number_lines(
    file_id: int, lines: Sequence[str], first: int = 1, **extra_columns
) -> list[dict]:
    return [
        dict(file_id=file_id, line_no=line_no, line=line, **extra_columns)
        for line_no, line in enumerate(lines, first)
    ]


def _generate_flight_lines(rng: Random, existing_flights: Sequence[dict]) -> list[dict]:
    column_names = FLIGHT_REPORT_SCHEMA.names

    def generate_csv(header: Sequence[str], n_records: int) -> list[str]:
        lines = []
        for _ in range(n_records):
            existing = rng.choice(existing_flights)
            new = {**_random_flight(rng), "flight_id": rng.randrange(100, 300)}
            flight = rng.choice([existing, new])
            flight = {**flight, "remark": rng.choice(TEXT_VALUES), "gate": "G1"}
            if rng.random() < 0.2:
                flight[rng.choice(["flight_id", "fl_num", "sched_arr", "diverted"])] = (
                    rng.choice(MALFORMED_VALUES)
                )
            lines.append(
                _random_csv_line(
                    rng, [flight.get(name.strip(' "').lower()) for name in header]
                )
            )
        return [",".join(header), *lines, *lines[:2]]

    standard_header = [name.upper() for name in column_names]
    file_a = generate_csv(standard_header, 150) + ["\t", ",".join(standard_header)]
    file_b = generate_csv(standard_header, 80)
    reordered_header = ["Gate", "", '" Dest "', *reversed(column_names), '"x,y"']
    files = {
        1: (
            2017,
            generate_csv([name for name in standard_header if name != "TAIL_NUM"], 30),
        ),
        2: (2018, file_a),
        3: (2018, file_b),
        4: (2018, file_b),
        5: (2018, generate_csv(standard_header, 0)),
        6: (2018, [*file_b[:-2], file_b[-1], file_b[-2]]),
        7: (2018, file_a),
        8: (2018, generate_csv(standard_header, 0)),
        9: (2019, generate_csv(reordered_header, 30)),
        10: (2019, ["", "1,2"]),
        11: (2019, file_b),
    }
    rows = [
        row
        for file_id, (year, lines) in files.items()
        for row in _number_lines(file_id, lines, load_year=year)
    ]
    rows += _number_lines(12, ["", "1,2"], first=2, load_year=2019)
    rng.shuffle(rows)
    return rows


def _generate_landing_lines(rng: Random) -> list[dict]:
    def generate_claim_line() -> str:
        filed_at = _random_timestamp(rng) + timedelta(
            microseconds=rng.choice([0, 999, 123_999])
        )
        payment_fields = [
            rng.choice(["12.50", "250", "1.5e3", "-0.001", None]),
            rng.choice(["true", "FALSE", None]),
        ]
        text_fields = [
            rng.choice(["ABR", " x "]),
            rng.choice(["007", "12", "12a"]),
            rng.choice(TEXT_VALUES),
            None,
        ]
        ids = [
            rng.choice([5, 2**31]),
            rng.choice(["007", "+12", None]),
            rng.choice([10**20 + 1, 3]),
        ]
        return _random_csv_line(
            rng, [*ids, *payment_fields, filed_at.date(), filed_at, *text_fields]
        )

    header = "claim_id,desk,voucher no,amount.paid,approved,filed_on,updated`at,ref,REF,note,"
    return [
        row
        for file_id in (1, 2)
        for row in _number_lines(
            file_id, [header, *(generate_claim_line() for _ in range(60))]
        )
    ]


def _generate_enrolment_lines(rng: Random) -> list[dict]:
    def generate_line() -> str:
        student_id = rng.choice([1, "?", None, *[rng.randrange(60)] * 5])
        year = rng.choice([2015, 2016, 2016, 2017, 2019, "17/18", 2**31 - 1])
        enrolled_on = rng.choice(["2016-01-31", "2016-02-01", "31/01/2018", None])
        school = rng.choice(["001", "01", "002", None])
        grade = rng.choice([3, "3º"])
        return _random_csv_line(
            rng,
            [
                student_id,
                school,
                year,
                grade,
                " Morning",
                enrolled_on,
                rng.choice(TEXT_VALUES),
            ],
        )

    return [
        row
        for file_id in (1, 2)
        for row in _number_lines(
            file_id, ["1,001", *(generate_line() for _ in range(200))]
        )
    ]
