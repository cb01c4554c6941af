"""Run the nightly job: read two JSON Lines dumps and write three CSV reports."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from bizhours.errors import InvalidInputError
from bizhours.plans.nightly import run_nightly


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job and return the exit code: 1 if strict mode finds an invalid record, else 0."""
    parser = argparse.ArgumentParser(prog="bizhours", description=__doc__)
    parser.add_argument(
        "--businesses", required=True, help="business dump: file, folder or glob"
    )
    parser.add_argument(
        "--reviews", required=True, help="review dump: file, folder or glob"
    )
    parser.add_argument(
        "--percentiles", required=True, help="folder for the weekly-hours report"
    )
    parser.add_argument(
        "--open-late", required=True, help="folder for the open-late report"
    )
    parser.add_argument(
        "--coolest", required=True, help="folder for the coolest-business report"
    )
    parser.add_argument(
        "--rejects", help="folder for unusable lines (<percentiles>-rejected)"
    )
    parser.add_argument(
        "--manifest", help="names the current files (<percentiles>-manifest.json)"
    )
    parser.add_argument(
        "--single-file", action="store_true", help="write one file per report"
    )
    parser.add_argument(
        "--strict", action="store_true", help="stop at an invalid record"
    )
    args = parser.parse_args(argv)

    try:
        run_nightly(
            SparkSession.builder.getOrCreate(),
            args.businesses,
            args.reviews,
            args.percentiles,
            args.open_late,
            args.coolest,
            rejects_path=args.rejects,
            manifest_path=args.manifest,
            strict=args.strict,
            single_file=args.single_file,
        )
    except InvalidInputError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("bizhours").setLevel(logging.INFO)
    sys.exit(main())
