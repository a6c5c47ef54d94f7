"""Run one job: ``python -m sparkworks JOB DATA_DIR [--out FOLDER] [--show N] [--master URL]``.

Without ``--out`` the first rows are printed; with it the result is written as
Parquet. On a cluster, ship the package with ``--py-files`` and have ``spark-submit``
run a script that calls ``sparkworks.__main__.main``, or call the job functions from
your own application with your own session.
"""

from __future__ import annotations

import argparse

from sparkworks.jobs import JOBS
from sparkworks.session import build_session


def run(spark, job: str, data_dir: str, out: str | None = None, show: int = 20) -> None:
    """Run ``job`` over ``data_dir``; write Parquet to ``out`` or print ``show`` rows."""
    result = JOBS[job](spark, data_dir)
    if out:
        result.write.mode("overwrite").parquet(out)
    else:
        result.show(show, truncate=80)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sparkworks", description="Run a named job over a folder of tables.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    spark = build_session(args.master, f"sparkworks-{args.job}")
    try:
        run(spark, args.job, args.data_dir, args.out, args.show)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
