"""Command line: ``python -m gazette <step> ...`` runs one step of the build.

    split       --supply DIR --tables DIR [--force]
    flatfile    --tables DIR --out DIR [--chunks N] [--chunks-per-job K] [--force]
    build       --supply DIR --tables DIR --out DIR [--chunks N] [--force]
    update      --tables DIR --changes DIR --new-tables DIR --flatfile DIR
    stats       --flatfile DIR
    lookup      --flatfile DIR --uprn U

Spark settings (master, memory, ``spark.checkpoint.dir``) come from
``spark-submit`` or the environment, as for any Spark application.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from gazette.operators.properties import PREFERRED_CLASS_SCHEME


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="gazette", description="Address variant flat table on Spark")
    sub = p.add_subparsers(dest="step", required=True)
    s = sub.add_parser("split", help="split a supply folder into record tables")
    s.add_argument("--supply", required=True)
    s.add_argument("--tables", required=True)
    s.add_argument("--force", action="store_true")
    f = sub.add_parser("flatfile", help="build the flat table from record tables")
    f.add_argument("--tables", required=True)
    f.add_argument("--out", required=True)
    f.add_argument("--chunks", type=int, default=1)
    f.add_argument("--chunks-per-job", type=int, default=None)
    f.add_argument("--force", action="store_true")
    b = sub.add_parser("build", help="split and build in one run")
    source = b.add_mutually_exclusive_group(required=True)
    source.add_argument("--supply", help="folder of .csv files")
    source.add_argument("--archives", help="folder of zip archives")
    b.add_argument("--tables", required=True)
    b.add_argument("--out", required=True)
    b.add_argument("--chunks", type=int, default=1)
    b.add_argument("--force", action="store_true")
    u = sub.add_parser("update", help="apply a folder of change-only supplies to a finished flat table")
    u.add_argument("--tables", required=True, help="record tables that the flat table was built from")
    u.add_argument("--changes", required=True, help="folder of .csv files")
    u.add_argument("--new-tables", required=True, help="where the current record tables go, for the next update")
    u.add_argument("--flatfile", required=True)
    for step in (f, b, u):
        step.add_argument("--class-scheme", default=PREFERRED_CLASS_SCHEME, help="scheme whose codes are preferred")
    st = sub.add_parser("stats", help="variants per property of a finished flat table")
    st.add_argument("--flatfile", required=True)
    lk = sub.add_parser("lookup", help="all variants of one property")
    lk.add_argument("--flatfile", required=True)
    lk.add_argument("--uprn", type=int, required=True)
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"gazette-{args.step}").getOrCreate()
    from gazette.operators import flatfile as FF
    from gazette.operators import reports as R
    from gazette.plans import build as B
    from gazette.plans import full_build as FB
    from gazette.plans import split as SP
    from gazette.plans.workspace import new_run_folder, staging
    from gazette.sources.tables import read_record_tables

    if args.step == "split":
        report = SP.split_supply_folder(spark, args.supply, args.tables, args.force)
        print(json.dumps(report, indent=2))
    elif args.step == "flatfile":
        flat = FF.address_flatfile(read_record_tables(spark, args.tables), args.class_scheme, keep=staging(spark))
        state = B.write_flatfile(spark, flat, args.out, args.chunks, args.force, args.chunks_per_job)
        print(json.dumps(state))
    elif args.step == "build":
        build = FB.build_from_archives if args.archives else FB.build_from_supply_folder
        build(
            spark, args.archives or args.supply, args.tables, args.out, args.chunks, args.force,
            preferred_scheme=args.class_scheme,
        )
        print(json.dumps(B.build_state(spark, args.out)))
    elif args.step == "update":
        changes = new_run_folder(spark, "change_tables")
        SP.split_supply_folder(spark, args.changes, changes)
        FB.update_from_changes(spark, args.tables, changes, args.new_tables, args.flatfile, args.class_scheme)
        print(json.dumps(B.build_state(spark, args.flatfile)))
    elif args.step == "stats":
        R.flatfile_statistics(B.read_flatfile(spark, args.flatfile)).show(truncate=False)
    elif args.step == "lookup":
        R.uprn_variants(B.lookup_rows(spark, args.flatfile, args.uprn), args.uprn).show(
            truncate=False
        )


if __name__ == "__main__":
    main()
