"""Run one corpus query: ``python -m tierlake.llm QUERY TABLES_DIR OUTPUT``."""

import argparse

from tierlake import build_session
from tierlake.llm import queries

QUERIES = [
    queries.benchmark_contamination,
    queries.exact_duplicates,
    queries.language_predictions,
    queries.line_chunk_dedup,
    queries.passage_dedup,
    queries.personal_data_surrogates,
    queries.quality_scores,
    queries.simhash_components,
    queries.source_mix,
]


def main() -> None:
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="tierlake.llm",
        description="Run a corpus query on a folder of tables and write its result to a new Parquet folder.",
        epilog="\n".join(
            f"{name:26}{query.__doc__}" for name, query in queries_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("query", choices=queries_by_name, metavar="query")
    parser.add_argument("tables_dir")
    parser.add_argument("output")
    args = parser.parse_args()
    with build_session(f"tierlake {args.query}") as spark:
        queries_by_name[args.query](spark, args.tables_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
