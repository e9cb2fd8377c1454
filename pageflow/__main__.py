"""Run one job from the command line and store its result as Parquet.

    python -m pageflow observations.clean_observations /data/weather /warehouse/weather_clean

The job is named by its module under ``pageflow.plans`` (or ``streaming.jobs``) and function;
it reads its input tables from the data folder. The session comes from
``SparkSession.builder.getOrCreate()``, so cluster settings are taken from the environment
(``spark-submit`` options or ``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(name: str):
    """The job function for ``module.function`` under ``pageflow.plans`` (or a full path
    ``streaming.jobs.function``)."""
    module, _, func = name.rpartition(".")
    if not module:
        raise ValueError(f"expected module.function, got {name!r}")
    package = "pageflow." + module if module.startswith("streaming") else "pageflow.plans." + module
    fn = getattr(importlib.import_module(package), func, None)
    if not callable(fn):
        raise ValueError(f"no job {func!r} in {package}")
    return fn


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m pageflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function, for example observations.clean_observations")
    parser.add_argument("data_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("output", help="Parquet folder for the result (replaced)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"pageflow {args.job}").getOrCreate()
    result = resolve(args.job)(spark, args.data_dir)
    result.write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
