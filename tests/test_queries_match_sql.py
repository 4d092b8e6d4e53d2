"""Compare every query expressible in SQL with its reference SQL, run by DuckDB on the same tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.comparing import assert_matches_sql
from tierlake.plans.catalog import named_queries

QUERIES = named_queries()


def _get_reference_sql(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if _get_reference_sql(name)]

# These queries return rows, or must read back their own output, even when the input is empty.
SENSITIVE_TO_EMPTY_INPUT = [
    "airport_rank",
    "column_correlations",
    "delay_cause_rollup",
    "delivery_upsert",
    "gold_append_late_rows",
    "gold_publish_all_years",
    "gold_retention",
    "incremental_file_load",
    "lake_refresh",
    "land_to_raw",
    "multi_year_backfill",
    "partition_profile",
    "row_count",
    "stream_disruption_episodes",
]

CASES = [
    (name, tables)
    for tables in ("awkward_tables", "small_tables")
    for name in QUERIES_WITH_SQL
]
CASES += [(name, "empty_tables") for name in SENSITIVE_TO_EMPTY_INPUT]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected cases concurrently in separate sessions, since one small query leaves most cores idle."""

    def compare(name: str, tables_dir: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark.newSession(), tables_dir),
            _get_reference_sql(name),
            tables_dir,
        )

    selected = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, tables): pool.submit(compare, name, request.getfixturevalue(tables))
        for name, tables in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference_sql(comparisons, case):
    comparisons[case].result()
