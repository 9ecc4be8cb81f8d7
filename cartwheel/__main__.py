"""Run one job over a folder of Parquet tables and write its result.

    python -m cartwheel revenue.revenue_by_day /data/shop /out/revenue_by_day [--format parquet]

The job is ``cartwheel.plans.<module>.<name>_job``.  The session comes from the launcher
(``spark-submit`` settings); the recommended settings are applied where the launcher set none.
"""

from __future__ import annotations

import argparse
import importlib

from cartwheel.session import RECOMMENDED_CONF


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m cartwheel", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.name of a job in cartwheel.plans, e.g. revenue.revenue_by_day")
    parser.add_argument("folder", help="folder holding one <table>.parquet per table")
    parser.add_argument("output", help="where to write the result")
    parser.add_argument("--format", default="parquet", help="output format (parquet, orc, json, csv)")
    parser.add_argument("--mode", default="errorifexists", help="save mode if the output exists")
    args = parser.parse_args(argv)

    module, name = args.job.rsplit(".", 1)
    job = getattr(importlib.import_module(f"cartwheel.plans.{module}"), f"{name}_job")

    from pyspark.sql import SparkSession
    builder = SparkSession.builder.appName(f"cartwheel {args.job}")
    spark = builder.getOrCreate()
    launcher = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_CONF.items():
        if key.startswith("spark.sql.") and not launcher.contains(key):
            spark.conf.set(key, value)
    job(spark, args.folder).write.format(args.format).mode(args.mode).save(args.output)


if __name__ == "__main__":
    main()
