"""Run one job over a folder of tables and write its result.

    python -m audience_pulse reports.relative_activity_report /data/tables /data/out/relative_activity
    spark-submit --py-files audience_pulse.zip -m audience_pulse quality.sample_gaps_job IN OUT

The job is ``<module>.<function>`` under ``audience_pulse.plans``; the result
is written as Parquet (or ``--format json``/``csv``), replacing ``OUT``.
"""

from __future__ import annotations

import argparse
import importlib

from audience_pulse.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="audience_pulse", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function under audience_pulse.plans")
    parser.add_argument("tables_dir", help="folder holding the tables")
    parser.add_argument("out", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"audience_pulse.plans.{module_name}"), function_name)
    spark = build_session(f"audience_pulse {args.job}", master=args.master)
    result = job(spark, args.tables_dir)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.format(args.format).save(args.out)


if __name__ == "__main__":
    main()
