"""Run a corpus query: `python -m searoom.llm <query> --tables <folder> --save-as <new folder>`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from searoom.llm import queries
from searoom.session import (
    SHUFFLE_PARTITIONS_KEY,
    session_builder,
    get_shuffle_partitions,
)

FILE_WRITING_QUERIES = (
    queries.shuffled_shards,
    queries.stored_token_ids,
    queries.packed_sequences,
)
QUERIES = {
    query.__name__: query
    for query in (
        queries.toxicity_scores,
        queries.quality_scores,
        queries.exact_duplicates,
        queries.near_duplicates,
        queries.rendered_conversations,
        queries.dropout_segmentations,
        queries.nearest_neighbours,
        *FILE_WRITING_QUERIES,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named on the command line and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="searoom.llm", description="Prepare a text corpus."
    )
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument(
        "--tables", required=True, help="the folder that holds the input tables"
    )
    parser.add_argument(
        "--save-as", required=True, help="a new folder for the query's rows"
    )
    parser.add_argument(
        "--output", help="a new folder for shards, token files or sequences"
    )
    args = parser.parse_args(argv)
    query = QUERIES[args.query]
    if bool(args.output) != (query in FILE_WRITING_QUERIES):
        parser.error(f"{args.query} {'takes no' if args.output else 'needs'} --output")

    spark = session_builder().getOrCreate()
    spark.conf.set(SHUFFLE_PARTITIONS_KEY, get_shuffle_partitions(spark))
    options = {"output_dir": args.output} if args.output else {}
    query(spark, args.tables, **options).write.parquet(args.save_as)


if __name__ == "__main__":
    main()
