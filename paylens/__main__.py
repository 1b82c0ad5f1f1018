"""Run one job: ``spark-submit -m paylens JOB DATA_DIR [OUTPUT]`` or ``python -m paylens ...``.

The result is written as Parquet to OUTPUT (replacing it) or, without OUTPUT, its first rows
are printed. Session settings come from the launcher (``spark-submit --conf ...``).

With ``--workspace FOLDER`` the job's tables, models and stream state go to that shared folder, where
later runs find, extend or replace them. Its tables are named in the catalog database ``--database``,
so the session needs a catalog that lasts, such as a Hive metastore.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from paylens.jobs import JOBS
from paylens.workspace import Workspace


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="paylens", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder with one <table>.parquet dataset per table")
    parser.add_argument("output", nargs="?", help="where to write the result as Parquet")
    parser.add_argument("--workspace", help="shared folder that keeps the job's tables, models and stream state")
    parser.add_argument("--database", default="paylens", help="catalog database of the workspace's tables")
    parser.add_argument("--model", help="saved model to apply instead of fitting one")
    args = parser.parse_args(argv)
    job, options = JOBS[args.job], {}
    accepted = inspect.signature(job).parameters
    for option, parameter in (("workspace", "workspace"), ("model", "model_path")):
        if getattr(args, option) and parameter not in accepted:
            parser.error(f"{args.job} takes no --{option}")
    spark = SparkSession.builder.appName(f"paylens-{args.job}").getOrCreate()
    if args.workspace:
        options["workspace"] = Workspace.lasting(spark, args.workspace, args.database)
    if args.model:
        options["model_path"] = args.model
    result = job(spark, args.data_dir, **options)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
