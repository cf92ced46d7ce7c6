"""Keyed tables maintained by streaming aggregations, with restart safety.

A streaming aggregation in ``update`` mode keeps the running value of every
key in Spark's state store and emits, per micro-batch, the full current row
of each key the batch touched. Each batch's rows are appended to the table
folder as one Parquet folder tagged with the batch id; the table is read as
the row of the latest batch per key (an upsert by key, merged on read).

Restarts: the checkpoint holds source offsets and the state store, so a
restarted query resumes after the last committed batch. A batch replayed
after a crash either finds its folder already committed (and skips it) or
writes it again; since rows are full values per key, not increments, a
repeated batch never double counts.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH_COLUMN = "_batch_id"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _committed_batches(spark: SparkSession, table_dir: str) -> set[int]:
    root, fs = _fs(spark, table_dir)
    if not fs.exists(root):
        return set()
    done = set()
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("b") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            done.add(int(name[1:].split("-")[0]))
    return done


def changelog_writer(table_dir: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function appending each batch's rows under ``table_dir``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id in _committed_batches(spark, table_dir):
            return
        target = f"{table_dir.rstrip('/')}/b{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")).write.mode("errorifexists").parquet(target)

    return write


def run_to_completion(stream: DataFrame, table_dir: str, checkpoint_dir: str, output_mode: str = "update") -> None:
    """Processes everything the source holds now, in micro-batches, and stops."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(changelog_writer(table_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def latest_rows(spark: SparkSession, table_dir: str, keys: Sequence[str], schema: StructType) -> DataFrame:
    """The current table: per key, the row written by the latest batch (NULL keys are keys too)."""
    values = [f.name for f in schema.fields if f.name not in keys]
    if not _committed_batches(spark, table_dir):
        return spark.createDataFrame([], schema)
    log_schema = StructType([*schema.fields, StructField(BATCH_COLUMN, LongType())])
    log = spark.read.schema(log_schema).parquet(f"{table_dir.rstrip('/')}/b*")
    picked = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v"))
    return picked.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values]).select(*schema.fieldNames())
