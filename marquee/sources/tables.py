"""Reading the input tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Tables with a declared schema are read with it, so column pruning and filter
pushdown reach the Parquet scan and schema drift fails at read time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.sources.schemas import DECLARED


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, declared: bool = True) -> DataFrame:
    """One input table; ``declared=False`` takes the schema stored in the files."""
    reader = spark.read
    if declared and name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(data_dir, name))


def scan_parquet(spark: SparkSession, paths: list[str] | str, columns: list[str] | None = None) -> DataFrame:
    """Reads one or more Parquet datasets, keeping only ``columns`` when given."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    df = spark.read.parquet(*paths)
    return df.select(*columns) if columns else df


def read_table_stream(spark: SparkSession, source: str, name: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table as a stream of its Parquet files, with the declared schema of ``name``.

    ``source`` is a folder of Parquet files, or a single Parquet file, whose
    folder is then watched for files of that name only.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.exists(path) and not fs.getFileStatus(path).isDirectory():
        return reader.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())
    return reader.parquet(source)
