"""Run the registry job from the command line.

    python -m mergeline --patients P --identifiers I --addresses A --optouts O \\
        --output OUT [--as-of 2025-01-01] [--identifier-system URI] [--optout-url URI] \\
        [--follow-chains] [--master local[8]]

Prints the stage counts as JSON lines once the documents are published.
Under spark-submit the cluster settings come from the submission; ``--master``
is only for running without it.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from mergeline.plans.registry import ExtractPaths, RegistrySettings, run_registry
from mergeline.session import apply_recommended_conf


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="mergeline", description="Publish one FHIR Patient document per person.")
    for feed in ("patients", "identifiers", "addresses", "optouts"):
        parser.add_argument(f"--{feed}", required=True, help=f"folder or file of the {feed} extract (CSV)")
    parser.add_argument("--output", required=True, help="folder to publish the NDJSON documents to")
    parser.add_argument("--as-of", default=None, help="day to judge record expiry against (default: today)")
    parser.add_argument("--identifier-system", default=None, help="system URI of the patient identifiers")
    parser.add_argument("--optout-url", default=None, help="URL of the research opt-out extension")
    parser.add_argument("--follow-chains", action="store_true", help="resolve retired ids to the end of their chain")
    parser.add_argument("--master", default=None, help="Spark master when not run under spark-submit")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    builder = SparkSession.builder.appName("mergeline-registry")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    apply_recommended_conf(spark)
    options = {"as_of": args.as_of, "follow_chains": args.follow_chains}
    if args.identifier_system:
        options["identifier_system"] = args.identifier_system
    if args.optout_url:
        options["optout_url"] = args.optout_url
    counts = run_registry(
        spark,
        ExtractPaths(args.patients, args.identifiers, args.addresses, args.optouts),
        args.output,
        RegistrySettings(**options),
    )
    for stage, n in counts:
        print(json.dumps({"stage": stage, "n_rows": n}))
    return 0


if __name__ == "__main__":
    sys.exit(main())
