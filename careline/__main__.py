"""Run a batch job from the command line.

    python -m careline feature_extraction_job --tables /data/icu --out /data/derived
    spark-submit --py-files careline.zip careline/__main__.py chart_hourly_job \
        --tables hdfs:///raw/icu --out hdfs:///derived/run-1

The Spark session comes from the environment (``spark-submit`` settings or a
local default) with ``careline.session.RECOMMENDED_SETTINGS`` applied.  Each
job stores its tables under ``--out``.
"""

from __future__ import annotations

import argparse
import logging

from careline.plans import jobs
from careline.session import session_builder
from careline.sources.tables import Tables

JOBS = {
    "chart_hourly_job": jobs.chart_hourly_job,
    "lab_hourly_job": jobs.lab_hourly_job,
    "vasopressor_csv_job": jobs.vasopressor_csv_job,
    "cohort_job": jobs.cohort_job,
    "feature_extraction_job": jobs.feature_extraction_job,
    "derived_tables_build": jobs.derived_tables_build,
    "features_from_derived_tables": jobs.features_from_derived_tables,
    "cohort_hourly_panel": jobs.cohort_hourly_panel,
    "cohort_treatment_forecast": jobs.cohort_treatment_forecast,
    "cohort_mortality_risk": jobs.cohort_mortality_risk,
}


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, build the session and run one job."""
    parser = argparse.ArgumentParser(prog="careline", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--tables", required=True,
                        help="folder holding <name>.parquet raw tables (stored derived tables "
                             "for features_from_derived_tables)")
    parser.add_argument("--out", required=True, help="folder for the job's stored tables")
    parser.add_argument("--format", default="parquet", help="file format of the raw tables")
    parser.add_argument("--pattern", default="{name}.{fmt}",
                        help='table location under --tables, e.g. "{name}" for folders')
    parser.add_argument("--mode", default=None, help="save mode of the stored tables")
    parser.add_argument("--rules", default=None,
                        help="plausibility rule file (CSV with header, or Parquet)")
    parser.add_argument("--min-age", type=int, default=None)
    parser.add_argument("--visit", type=int, default=None)
    parser.add_argument("--min-icu-hours", type=int, default=None)
    parser.add_argument("--max-icu-hours", type=int, default=None)
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = session_builder(f"careline-{args.job}").getOrCreate()
    kwargs = {"mode": args.mode} if args.mode else {}
    if args.job == "features_from_derived_tables":
        if not args.rules:
            parser.error("features_from_derived_tables needs --rules")
        kwargs = {"rules": args.rules, **({"csv_mode": args.mode} if args.mode else {})}
    elif args.rules and args.job in ("chart_hourly_job", "feature_extraction_job"):
        kwargs["rules_path"] = args.rules
    if args.job in ("cohort_job", "feature_extraction_job", "features_from_derived_tables"):
        for name in ("min_age", "visit", "min_icu_hours", "max_icu_hours"):
            if getattr(args, name) is not None:
                kwargs[name] = getattr(args, name)
    source = args.tables
    if args.job != "features_from_derived_tables":
        source = Tables(spark, args.tables, args.format, pattern=args.pattern)
    result = JOBS[args.job](spark, source, args.out, **kwargs)
    print(f"{args.job}: {result.count()} rows stored under {args.out}")


if __name__ == "__main__":
    main()
