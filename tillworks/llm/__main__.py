"""Run one corpus query from the command line and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillworks.llm import queries
from tillworks.session import build_session

QUERIES = (
    queries.quality_grades,
    queries.toxicity_scores,
    queries.language_model_scores,
    queries.exact_duplicates,
    queries.near_duplicates,
    queries.repeated_substrings,
    queries.embedding_neighbours,
    queries.chat_transcripts,
    queries.source_mix,
    queries.packed_pieces,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the query selected by the subcommand and write its result as Parquet."""
    parser = argparse.ArgumentParser("tillworks.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        description = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            query.__name__, help=description.replace("%", "%%"), description=description
        )
        subparser.add_argument(
            "--data-dir", required=True, help="the folder of <table>.parquet to read"
        )
        subparser.add_argument(
            "--result-dir", required=True, help="a new folder for the result"
        )
        subparser.add_argument(
            "--master", help="where to run; leave it out under spark-submit"
        )
        subparser.set_defaults(query=query)
    options = parser.parse_args(argv)
    options.query(
        spark or build_session(options.master), options.data_dir
    ).write.parquet(options.result_dir)


if __name__ == "__main__":
    main()
