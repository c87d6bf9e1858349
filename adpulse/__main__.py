"""Run one job from the command line (locally or through ``spark-submit``).

    python -m adpulse dashboard.ad_sentiment_alignment /data/tables --show 20
    spark-submit --py-files adpulse.zip adpulse/__main__.py posts.post_enrich_batch /data/tables

The job is named as ``<module>.<function>`` of ``adpulse.plans`` (for example
``posts.post_enrich_batch``, ``geo.location_resolve``, ``streams.post_enrich_incremental``).
Its result is shown, or written as Parquet with ``--out``.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="adpulse", description="Run one adpulse job.")
    parser.add_argument("job", help="<module>.<function> of adpulse.plans, e.g. dashboard.ad_sentiment_alignment")
    parser.add_argument("tables_dir", help="folder holding the input tables (one Parquet file each)")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--out", help="write the result as Parquet to this folder instead of printing it")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"adpulse.plans.{module_name}"), function_name)
    spark = SparkSession.builder.appName(f"adpulse {args.job}").getOrCreate()
    result = job(spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
