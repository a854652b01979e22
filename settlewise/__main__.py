"""Run one job from the command line and write its result.

    spark-submit --py-files settlewise.zip settlewise/__main__.py risk_jobs.risk_publish /data/tables /data/out
    python -m settlewise pipeline_jobs.future_regen /data/tables /data/out/future --format parquet

The job is named as ``<module>.<function>`` inside ``settlewise.jobs``; it receives the
session and the tables folder. The result is written to the output path (parquet by
default), replacing what was there only when ``--overwrite`` is given.
"""

from __future__ import annotations

import argparse
import importlib
import logging

from settlewise.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="settlewise")
    parser.add_argument("job", help="job as <module>.<function>, e.g. risk_jobs.risk_publish")
    parser.add_argument("tables_dir", help="folder holding the <name>.parquet tables")
    parser.add_argument("output", help="where to write the result")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--overwrite", action="store_true")
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    module, _, func = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"settlewise.jobs.{module}"), func)
    spark = build_session(f"settlewise-{func}", shuffle_partitions=args.shuffle_partitions)
    result = job(spark, args.tables_dir)
    result.write.mode("overwrite" if args.overwrite else "errorifexists").format(args.format).save(args.output)


if __name__ == "__main__":
    main()
