"""Where jobs put the files they write.

Jobs never pick a machine-local temporary folder. Output tables go under the session's
warehouse directory; lineage cuts and streaming checkpoints go under ``spark.checkpoint.dir``,
the shared folder a cluster names for that purpose. Both are read from the session. When no
checkpoint folder is configured (a local test session), one is set below the warehouse.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _strip_slash(path: str) -> str:
    return path[:-1] if path.endswith("/") else path


def warehouse_dir(spark: SparkSession) -> str:
    return _strip_slash(spark.conf.get("spark.sql.warehouse.dir"))


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, configuring one below the warehouse if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return _strip_slash(current)
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        configured = warehouse_dir(spark) + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return _strip_slash(sc.getCheckpointDir() or configured)


def new_run_dir(spark: SparkSession, job: str, root: str | None = None) -> str:
    """A fresh folder for one run of a job, so concurrent runs never share files."""
    base = _strip_slash(root) if root else warehouse_dir(spark) + "/pageflow"
    return f"{base}/{job}/run-{uuid.uuid4().hex[:12]}"


def new_checkpoint_dir(spark: SparkSession, job: str) -> str:
    """A fresh streaming checkpoint location inside the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def cut_lineage(df, tasks_per_core: int | None = None):
    """Materialise ``df`` into the shared checkpoint folder and return the re-read frame.

    Used where a job would otherwise recompute an expensive or side-effecting stage.
    Reliable checkpoints survive executor loss; local checkpoints would not.

    ``tasks_per_core`` joins partitions until there are no more than so many for each core. Each
    partition costs every later shuffle some files of its own, however few rows it holds.
    """
    checkpoint_dir(df.sparkSession)
    if tasks_per_core:
        df = df.coalesce(tasks_per_core * df.sparkSession.sparkContext.defaultParallelism)
    return df.checkpoint(eager=True)
