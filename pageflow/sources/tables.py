"""Reading the stored input tables.

Every table is a Parquet dataset named ``<name>.parquet`` inside a data folder. Reads are
lazy, so Catalyst prunes columns and pushes filters into the scan of each job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "stations",
    "fetch_targets",
    "weather_pages",
    "catalog_pages",
    "site_pages",
    "raw_observations",
    "weather_archive",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` from ``data_dir`` as a DataFrame."""
    return spark.read.parquet(table_path(data_dir, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether something is stored at ``path``, wherever Spark's file systems keep it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def finished_numbers(spark: SparkSession, path: str, column: str) -> list[int]:
    """The values of ``<path>/<column>=<number>`` whose folders Spark has written to the end."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{column}=*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in found or [])


# Share of the cluster's cores below which a scan is spread before per-row work. Parsing
# a page costs milliseconds per row, far more than shuffling it, so pages are spread
# whenever the scan leaves cores idle; typing text costs about as much as shuffling it, so
# text is spread only when the scan would use a small fraction of the cores.
PAGE_WORK = 1.0
TEXT_WORK = 0.25


def spread(df: DataFrame, min_share: float = TEXT_WORK) -> DataFrame:
    """Give CPU-heavy row work enough tasks when the scan yields too few.

    A scan yields one task per file split or row group, so a small table stored as a single
    row group is read by one task. When the scan has fewer partitions than ``min_share``
    times the cluster's default parallelism, the rows are spread round-robin over all cores
    first; otherwise the scan is left as it is, so large inputs (with many splits) are
    never shuffled for this.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        parts = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access (Spark Connect) keep the scan's split
        return df
    return df.repartition(cores) if parts < max(1, cores * min_share) else df


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The table ``name`` read as a stream of Parquet files.

    A file stream watches a folder. ``name`` may be a folder of landing files
    (``<name>.parquet/part-*.parquet``) or a single file; a single file is streamed by watching
    its parent folder with a file-name filter, so the stored table is used as it is.
    """
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))
