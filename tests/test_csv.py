import gzip
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from tests.building import create_lines_df, session_settings, table, write_file
from tests.comparing import assert_rows_equal, rows_of
from tierlake.functions.cells import column_names
from tierlake.operators.column_types import conform_to_schema, infer_schema
from tierlake.sources.csv import (
    read_csv,
    read_lossless_csv,
    write_csv,
    write_lossless_csv,
)
from tierlake.sources.lines import open_lines, filter_record_lines, write_records

INFERRED_TYPES = [
    (["1", "007", "+5", "-2147483648", "0000000000000000000000012", None], "int"),
    (["1", "2147483648"], "bigint"),
    (["-9223372036854775808"], "bigint"),
    (["1", "9223372036854775808"], "decimal(19,0)"),
    (["-" + "9" * 38], "decimal(38,0)"),
    (["9" * 39], "double"),
    (["1", "1.5", "1.5e3", "-2E-2"], "double"),
    (["true", "FALSE", "True"], "boolean"),
    (["2018-01-01", "2016-02-29"], "date"),
    (["2018-03-11 02:30:00", "2018-01-01 10:00:00.123456"], "timestamp_ntz"),
    ([None], "string"),
    ([None, "5"], "int"),
    (["9" * 20, "1" * 22], "decimal(22,0)"),
    (["1.5", "1."], "string"),
    (["2018-01-31", "2018-11-31"], "string"),
    (["2018-01-01 10:00:00", "2018-02-30 10:00:00"], "string"),
    *[
        (["1", bad_value], "string")
        for bad_value in ["412D", " 7", "7\n", "NaN", "1e999", "0x1F", "true", "٣", "-"]
    ],
    *[
        (["2018-01-01", bad_value], "string")
        for bad_value in ["2018-02-29", "2018-1-1", "0000-01-01", "2018-01-01 10:00:00"]
    ],
    *[
        ([bad_value], "string")
        for bad_value in [
            "10:30",
            "2018-01-01 24:00:00",
            "2018-01-01 10:00:00.1234567",
            "yes",
        ]
    ],
]


@pytest.mark.parametrize("n_leading", [1, 600])
def test_infer_schema_picks_narrowest_compatible_type(spark, n_leading):
    """Leading rows repeat each column's first value; every other value gets its own, otherwise null, row."""
    rows = [[values[0] for values, _ in INFERRED_TYPES]] * n_leading
    for col_index, (values, _) in enumerate(INFERRED_TYPES):
        rows += [
            [value if n == col_index else None for n in range(len(INFERRED_TYPES))]
            for value in values[1:]
        ]
    inferred_schema = infer_schema(
        table(
            spark, ", ".join(f"c{n} string" for n in range(len(INFERRED_TYPES))), rows
        )
    )
    actual = [
        (values, field.dataType.simpleString())
        for (values, _), field in zip(INFERRED_TYPES, inferred_schema)
    ]
    assert actual == INFERRED_TYPES


def test_read_csv_pads_or_truncates_ragged_rows_and_skips_blank_lines(spark, tmp_path):
    path = write_file(
        tmp_path / "in.csv", "a,b,c", "2,y", "", "  ", "3,z,4,5", '4,"q,\\"r\\"",""'
    )
    assert_rows_equal(
        read_csv(spark, path), [(2, "y", None), (3, "z", 4), (4, 'q,"r"', None)]
    )


def test_read_csv_handles_duplicate_empty_and_special_character_headers(
    spark, tmp_path
):
    header = 'a,a,A,b c,x.y,,"p,q",t`k'
    df = read_csv(spark, write_file(tmp_path / "in.csv", header, "1,2,3,4,5,6,7,8"))
    assert (
        df.columns
        == column_names(header)
        == ["a0", "a1", "A2", "b c", "x.y", "_c5", "p,q", "t`k"]
    )
    assert_rows_equal(df, [range(1, 9)])


def test_read_csv_without_header_or_inference_reads_all_lines_as_strings(
    spark, tmp_path
):
    path = write_file(tmp_path / "in.csv", "id", "007,x")
    assert_rows_equal(
        read_csv(spark, path, header=False, infer=False, width=1), [("id",), ("007",)]
    )
    wide_df = read_csv(spark, path, header=False, infer=False)
    assert wide_df.columns == ["_c0", "_c1"]
    assert_rows_equal(wide_df, [("id", None), ("007", "x")])


def test_read_csv_maps_columns_by_per_file_header(spark, tmp_path):
    write_file(tmp_path / "9.csv", "", "ORIGIN,DEST", "ABR,ATL")
    write_file(tmp_path / "10.csv", "dest,gate,origin", "JFK,7,ORD", "LAX")
    inferred_df = read_csv(spark, str(tmp_path))
    assert inferred_df.columns == ["ORIGIN", "DEST", "gate"]
    assert_rows_equal(
        inferred_df, [("ABR", "ATL", None), ("ORD", "JFK", 7), (None, "LAX", None)]
    )
    explicit_schema_df = read_csv(
        spark, str(tmp_path), schema=StructType.fromDDL("gate bigint, origin string")
    )
    assert_rows_equal(explicit_schema_df, [(None, "ABR"), (7, "ORD"), (None, None)])
    with pytest.raises(ValueError, match="headers .* differ"):
        read_csv(spark, str(tmp_path), schema=StructType.fromDDL("a string, b string"))


@pytest.mark.parametrize("n_copies, runs_jobs", [(1, False), (10, True)])
def test_read_csv_detects_common_header_for_few_and_many_files(
    spark, tmp_path, n_copies, runs_jobs
):
    contents = {
        "marked 100%.csv": "\ufeffnº,b\r\n1,x\r\n".encode(),
        "padded.csv": "\n \t\nnº,b\n2,y".encode(),
        "packed.csv.gz": gzip.compress("nº,b\n3,z\n".encode()),
        "blank.csv": b"\n",
        "empty.csv": b"",
    }
    for name, content in contents.items():
        for copy_index in range(n_copies):
            (tmp_path / f"{copy_index} {name}").write_bytes(content)
    tracker = spark.sparkContext.statusTracker()
    job_ids_before = set(tracker.getJobIdsForGroup())
    df = read_csv(spark, str(tmp_path), infer=False)
    assert bool(set(tracker.getJobIdsForGroup()) - job_ids_before) == runs_jobs
    assert df.columns == ["nº", "b"]
    assert_rows_equal(df, [("1", "x"), ("2", "y"), ("3", "z")] * n_copies)


@pytest.mark.parametrize("declared", [None, "at timestamp_ntz, note string"])
def test_iso_timestamps_are_parsed_and_converted_to_utc_when_enabled(
    spark, tmp_path, declared
):
    timestamps = {
        "2018-01-01T10:00:00.000Z": datetime(2018, 1, 1, 10),
        "2018-03-11T02:30:00": datetime(2018, 3, 11, 2, 30),
        "2018-01-01T23:00:00.000001-03:30": datetime(2018, 1, 2, 2, 30, 0, 1),
        "2018-01-01T00:15:00+0530": datetime(2017, 12, 31, 18, 45),
        "2018-01-01 10:00:01": datetime(2018, 1, 1, 10, 0, 1),
    }
    path = write_file(
        tmp_path / "in.csv",
        "at,note",
        *[f"{text},{text}" for text in timestamps],
        ",2018-02-30T00:00:00Z",
    )
    df = read_csv(
        spark, path, schema=declared and StructType.fromDDL(declared), iso_times=True
    )
    assert_rows_equal(
        df, [*zip(timestamps.values(), timestamps), (None, "2018-02-30T00:00:00Z")]
    )
    assert dict(read_csv(spark, path).dtypes)["at"] == "string"


def test_inferred_iso_timestamps_are_parsed_without_regex_revalidation(spark, tmp_path):
    path = write_file(
        tmp_path / "in.csv",
        "at",
        "2018-01-01T10:00:00.5-00:30",
        "2016-02-29T23:59:59-1900",
    )
    df = read_csv(spark, path, iso_times=True)
    assert_rows_equal(
        df,
        [
            (datetime(2018, 1, 1, 10, 30, 0, 500_000),),
            (datetime(2016, 3, 1, 18, 59, 59),),
        ],
    )
    plan = df._jdf.queryExecution().optimizedPlan().toString().lower()
    assert "regexp" not in plan and "rlike" not in plan


@pytest.mark.parametrize(
    "misfit",
    [
        "2018-02-30T00:00:00Z",
        "2018-01-01T24:00:00",
        "2018-01-01T10:00:00+5",
        "9999-12-31T23:00:00-03:00",
    ],
)
def test_invalid_iso_timestamp_in_last_row_keeps_column_as_string(
    spark, tmp_path, misfit
):
    values = [*["2018-01-01T10:00:00Z"] * 600, misfit]
    df = read_csv(spark, write_file(tmp_path / "in.csv", "at", *values), iso_times=True)
    assert_rows_equal(df, [(value,) for value in values])


def test_precision_loss_from_double_inference_is_logged(spark, tmp_path, caplog):
    path = write_file(
        tmp_path / "in.csv", "id,delay", "1.5,1.5", *["1,2"] * 600, f"{2**53 + 1},3"
    )
    assert read_csv(spark, path).where("delay = 3").first().id == 2**53
    assert (
        "id is inferred as double, which rounds its 16-digit" in caplog.text
        and "delay" not in caplog.text
    )


def test_keep_text_columns_are_read_as_strings(spark, tmp_path):
    path = write_file(tmp_path / "in.csv", "ORIGIN,N", "007,007")
    assert_rows_equal(read_csv(spark, path, keep_text=["origin"]), [("007", 7)])
    assert_rows_equal(
        read_csv(spark, path, keep_text=["origin", "n"]), [("007", "007")]
    )


def test_explicit_schema_converts_invalid_values_to_null(spark, tmp_path):
    path = write_file(tmp_path / "in.csv", "X,Y", "1,2018-01-31", "1.5,2018-02-31")
    assert_rows_equal(
        read_csv(spark, path, schema=StructType.fromDDL("n int, day date")),
        [(1, date(2018, 1, 31)), (None, None)],
    )


def test_conform_to_schema_casts_columns_by_position(spark):
    source_df = table(
        spark,
        "a double, b bigint, c date, d int",
        [(12.0, 5, date(2018, 1, 1), 7), (12.5, 2**31, None, None)],
    )
    target_schema = StructType.fromDDL(
        "w int, x int, y timestamp_ntz, z string, missing boolean"
    )
    assert_rows_equal(
        conform_to_schema(source_df, target_schema),
        [(12, 5, None, "7", None), (None,) * 5],
    )


def test_plain_export_reformats_values_and_never_overwrites(spark, tmp_path):
    path = str(tmp_path / "out")
    df = table(
        spark,
        "text string, at timestamp_ntz",
        [(" a ", datetime(2018, 1, 1, 0, 0, 0, 123999)), ("", None)],
    )
    assert write_csv(df, path) == 2
    assert_rows_equal(
        read_csv(spark, path, header=False),
        [("a", datetime(2018, 1, 1, 0, 0, 0, 123000)), (None, None)],
    )
    for write in (write_csv, write_lossless_csv):
        with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
            write(df, path)


_TEXT_STRATEGY = (
    st.none()
    | st.text(" \t\r\n\0,\"'\\N%0A25#\ufeffé😀", max_size=6)
    | st.text(max_size=4)
)
_ROW_STRATEGY = st.tuples(
    _TEXT_STRATEGY,
    _TEXT_STRATEGY,
    st.none() | st.floats(),
    st.none() | st.datetimes(),
    st.none() | st.dates(),
)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(rows=st.lists(_ROW_STRATEGY, min_size=40, max_size=60))
def test_lossless_csv_round_trip(spark, tmp_path_factory, rows):
    path = str(tmp_path_factory.mktemp("export") / "out")
    df = table(
        spark, "a string, `b.c` string, x double, at timestamp_ntz, day date", rows
    ).coalesce(1)
    write_lossless_csv(df, path)
    restored_df = read_lossless_csv(spark, path, df.schema)
    assert sorted(map(repr, rows_of(restored_df))) == sorted(map(repr, rows_of(df)))
    (part_file,) = Path(path).glob("*.csv")
    assert len(part_file.read_bytes().splitlines()) == 1 + len(rows)


@pytest.mark.parametrize(
    "columns, values",
    [
        ("only string", [None, "", " ", "\t", "\\N", "only"]),
        ("amount decimal(30,8)", [Decimal("0.00000001"), Decimal("1" * 22), None]),
        (
            "instant timestamp",
            [datetime(2017, 11, 5, hour, 30, 0, 1, timezone.utc) for hour in (5, 6)],
        ),
    ],
)
def test_lossless_csv_round_trip_with_single_column(spark, tmp_path, columns, values):
    df = table(spark, columns, [[value] for value in values])
    write_lossless_csv(df, str(tmp_path / "out"))
    assert_rows_equal(read_lossless_csv(spark, str(tmp_path / "out"), df.schema), df)


def test_nested_columns_cannot_be_exported(spark, tmp_path):
    with pytest.raises(AnalysisException):
        write_csv(table(spark, "xs array<int>", [([1],)]), str(tmp_path / "out"))


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    texts = ["" if n % 7 == 0 else f"line {n}" for n in range(1, 400)]
    large_path = write_file(tmp_path / "load_year=2018" / "large.csv", *texts)
    small_path = write_file(tmp_path / "load_year=2019" / "small.csv", "only")
    small_splits = session_settings(spark, {"spark.sql.files.maxPartitionBytes": 300})
    with small_splits, open_lines(spark, str(tmp_path)) as lines_df:
        expected = [
            (f"file:{large_path}", n, text, 2018) for n, text in enumerate(texts, 1)
        ]
        assert_rows_equal(
            lines_df.select("file_id", "line_no", "line", "load_year"),
            [*expected, (f"file:{small_path}", 1, "only", 2019)],
        )
    with open_lines(
        spark,
        str(tmp_path),
        skip=table(spark, "file_id string", [(f"file:{large_path}",)]),
    ) as lines_df:
        assert_rows_equal(lines_df.select("line"), [("only",)])


@pytest.mark.parametrize("tasks", [1, 3])
def test_write_records_adds_header_to_every_part_file(spark, tmp_path, tasks):
    lines_df = create_lines_df(
        spark, {1: ["a,b", *[f"{n},x" for n in range(20)], "\t", " "]}
    )
    write_records(
        filter_record_lines(lines_df).repartition(tasks), str(tmp_path / "raw"), "a,b"
    )
    assert [
        part_file.read_text().splitlines()[0]
        for part_file in (tmp_path / "raw").glob("part-*")
    ] == ["a,b"] * tasks
    assert read_csv(spark, str(tmp_path / "raw"), infer=False).count() == 21
