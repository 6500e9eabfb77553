"""Run one job by name and write its result as Parquet.

    python -m orgscope run <job> <tables_dir> <output_path>
    python -m orgscope list

Submit the same way with spark-submit on a cluster; the session comes from the
environment, with the web UI off, and ``spark.checkpoint.dir`` should name a shared folder.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from orgscope.plans import jobs


def job_names() -> list[str]:
    return sorted(
        n for n in dir(jobs)
        if not n.startswith("_") and callable(getattr(jobs, n)) and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__
    )


def main(argv: list[str]) -> int:
    if len(argv) == 1 and argv[0] == "list":
        print("\n".join(job_names()))
        return 0
    if len(argv) != 4 or argv[0] != "run" or argv[1] not in job_names():
        print(__doc__, file=sys.stderr)
        return 2
    _, name, tables_dir, output = argv
    spark = SparkSession.builder.appName(f"orgscope-{name}").config("spark.ui.enabled", "false").getOrCreate()
    getattr(jobs, name)(spark, tables_dir).write.mode("errorifexists").parquet(output)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
