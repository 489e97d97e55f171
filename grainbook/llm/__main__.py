"""Run one corpus operator on the documents of a source folder."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from grainbook.llm import queries
from grainbook.session import build_session
from grainbook.sources.scratch import temporary_results

REPORTS = (
    queries.likelihood_ratio_quality,
    queries.perplexity_quality,
    queries.trigram_scores,
    queries.boilerplate_removal,
    queries.repeated_span_removal,
    queries.near_duplicate_components,
    queries.document_fingerprints,
    queries.source_mix,
    queries.packed_pieces,
    queries.token_matrix_segments,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="grainbook.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        subparser = subparsers.add_parser(report.__name__, help=inspect.getdoc(report))
        subparser.set_defaults(report=report)
        subparser.add_argument(
            "source", help="folder of the documents and labels tables"
        )
        subparser.add_argument(
            "--output",
            help="new folder for the result as Parquet (default: print its first rows)",
        )
        if "target" in inspect.signature(report).parameters:
            subparser.add_argument(
                "--target",
                help="new folder for the files (default: a trial run in scratch space)",
            )
    args = vars(parser.parse_args(argv))
    report = args.pop("report")
    output_path = args.pop("output")
    spark = SparkSession.getActiveSession() or build_session()
    with temporary_results(spark):
        result_df = report(spark, **args)
        if output_path:
            result_df.write.parquet(output_path)
        else:
            result_df.show(truncate=60)


if __name__ == "__main__":
    main()
