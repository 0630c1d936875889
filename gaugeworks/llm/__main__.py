"""Command-line interface for the corpus queries: `python -m gaugeworks.llm`."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from gaugeworks.llm import queries
from gaugeworks.session import build_session

_JOBS = {
    "urls": queries.url_verdicts,
    "quality": queries.quality_scores,
    "toxicity": queries.toxicity_scores,
    "licenses": queries.license_findings,
    "near-duplicates": queries.near_duplicate_documents,
    "similar-vectors": queries.near_duplicate_embeddings,
    "passages": queries.repeated_passage_removal,
    "leaks": queries.benchmark_contamination,
    "mix": queries.source_mix,
    "shards": queries.document_shards,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a corpus query on a directory of Parquet tables and write its result as Parquet."""
    parser = argparse.ArgumentParser(prog="gaugeworks.llm", description=main.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, query in _JOBS.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__.splitlines()[0].replace("%", "%%")
        )
        subparser.add_argument(
            "data_dir", help="folder of <table>.parquet files or folders"
        )
        subparser.add_argument("output", help="new folder for the result")
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit names one"
        )
        subparser.set_defaults(query=query)
    arguments = parser.parse_args(argv)
    arguments.query(
        spark or build_session(arguments.master), arguments.data_dir
    ).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
