"""Run one corpus job from the command line: ``python -m stayscope.llm <job> <data> <out>``."""

import argparse
from collections.abc import Sequence

from stayscope.llm import queries
from stayscope.session import build_session

JOBS = (
    queries.personal_data,
    queries.language_id,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.exact_duplicates,
    queries.near_duplicates,
    queries.fingerprint_classes,
    queries.repeated_passages,
    queries.source_mix,
    queries.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job on the documents in a directory and write the result as Parquet."""
    parser = argparse.ArgumentParser(
        "python -m stayscope.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "data",
            help="the folder of documents.parquet and, for the classifiers, labels.parquet",
        )
        subparser.add_argument("out", help="a new folder for the result")
        subparser.set_defaults(job=job)
    options = parser.parse_args(argv)
    options.job(build_session(), options.data).write.parquet(options.out)


if __name__ == "__main__":
    main()
