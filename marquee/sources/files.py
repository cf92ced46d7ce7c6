"""File sources and sinks: delimited text, JSON, Parquet layers and named report files."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, FractionalType, StructField, StructType

from marquee.session import work_path


def scan_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | None = None,
    sep: str = ",",
    header: bool = True,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Delimited text with a declared schema (inference only when no schema is given)."""
    reader = spark.read.option("sep", sep).option("header", header).option("encoding", encoding)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def locale_number(text: Column, decimal: str = ",", thousands: str = ".") -> Column:
    """A number written with the given marks; text that is none becomes NULL."""
    plain = F.regexp_replace(F.trim(text), re.escape(thousands), "") if thousands else F.trim(text)
    return F.regexp_replace(plain, re.escape(decimal), ".").try_cast("double")


def scan_csv_locale(
    spark: SparkSession,
    path: str | list[str],
    decimal_columns: list[str],
    sep: str = ";",
    encoding: str = "ISO-8859-1",
    decimal: str = ",",
    thousands: str = ".",
) -> DataFrame:
    """Delimited text in a legacy encoding with decimal commas.

    Every column is read as text, so codes keep their leading zeros; the
    ``decimal_columns`` are then parsed as numbers, dropping thousands
    separators and reading ``decimal`` as the decimal point (bad text
    becomes NULL).
    """
    df = spark.read.option("sep", sep).option("header", True).option("encoding", encoding).csv(path)
    out = []
    for c in df.columns:
        if c in decimal_columns:
            out.append(locale_number(F.col(c), decimal, thousands).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def trim_report_rows(df: DataFrame, file: str, row_no: str, header_col: str, key_col: str) -> DataFrame:
    """Keeps the table body of each exported sheet.

    Per ``file``, rows up to and including the first row with ``header_col``
    set are the banner and header; the body ends before the next row whose
    ``key_col`` is NULL (the totals and notes below the table). Bounds are
    grouped per file and joined back, so one huge sheet is not a single task.
    """
    header = df.where(F.col(header_col).isNotNull()).groupBy(file).agg(F.min(row_no).alias("_head"))
    marked = df.join(header, file)
    ends = marked.where(F.col(key_col).isNull() & (F.col(row_no) > F.col("_head"))).groupBy(file).agg(F.min(row_no).alias("_end"))
    body = marked.join(ends, file, "left").where(
        (F.col(row_no) > F.col("_head")) & (F.col("_end").isNull() | (F.col(row_no) < F.col("_end")))
    )
    return body.drop("_head", "_end")


def scan_report_sheets(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    sep: str = ";",
    encoding: str = "ISO-8859-1",
    decimal: str = ",",
    thousands: str = ".",
    date_format: str = "dd/MM/yyyy",
) -> DataFrame:
    """Rows of report sheets that an office program exported as text, without their banners and footers.

    A sheet's table begins below the line that names the columns of ``schema``
    and ends at the first line whose first column is empty. Lines carry their
    place in the file (start of the split, then number within it), so a sheet of
    any size is read in parallel. Places are stored once before lines are
    compared by them. Dates and decimals follow the given local forms; text that
    does not fit its column becomes NULL. Columns that the folder names hold,
    such as ``year=2020``, are kept.
    """
    names = [f.name for f in schema.fields]
    raw = spark.read.text(folder)
    line = F.decode(F.col("value").cast("binary"), encoding)
    cells = F.from_csv(line, F.lit(", ".join(f"`{n}` string" for n in names)), {"sep": sep, "mode": "PERMISSIVE"})
    place = F.struct(F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("line"))
    kept = [c for c in raw.columns if c != "value"]
    placed = raw.select(*kept, F.col("_metadata.file_path").alias("_file"), place.alias("_place"), cells.alias("_cells"))
    is_header = F.when((F.col(f"_cells.{names[0]}") == names[0]) & (F.col(f"_cells.{names[-1]}") == names[-1]), True)
    placed = placed.select(*kept, "_file", "_place", is_header.alias("_header"), F.col(f"_cells.{names[0]}").alias("_key"), "_cells")
    placed = write_lines(placed, work_path(spark, "report-sheets", fresh=True))
    body = trim_report_rows(placed, "_file", "_place", "_header", "_key")

    def typed(field: StructField) -> Column:
        text = F.col(f"_cells.{field.name}")
        if isinstance(field.dataType, DateType):
            return F.try_to_timestamp(text, F.lit(date_format)).cast("date").alias(field.name)
        if isinstance(field.dataType, FractionalType):
            return locale_number(text, decimal, thousands).cast(field.dataType).alias(field.name)
        return F.trim(text).try_cast(field.dataType).alias(field.name)

    return body.select(*kept, *[typed(f) for f in schema.fields])


def write_lines(df: DataFrame, path: str) -> DataFrame:
    """Stores ``df`` in a new folder and reads it back, so generated line numbers stay as they are."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def catalog_table(spark: SparkSession, name: str, df: DataFrame | None = None, mode: str = "errorifexists") -> DataFrame:
    """Reads a table of the session catalog by name, writing ``df`` to it first when given."""
    if df is not None:
        df.write.mode(mode).saveAsTable(name)
    return spark.table(name)


def materialize_distinct(spark: SparkSession, name: str, query: DataFrame) -> DataFrame:
    """Creates catalog table ``name`` from the distinct rows of ``query`` (it must not exist yet)."""
    return catalog_table(spark, name, query.distinct())


def sql_view(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Registers ``df`` as a temporary view so SQL text can join it into the same plan."""
    df.createOrReplaceTempView(name)
    return spark.table(name)


def scan_json(spark: SparkSession, path: str | list[str], schema: StructType | None = None, multiline: bool = False) -> DataFrame:
    """JSON records, one per line or one document per file."""
    reader = spark.read.option("multiLine", multiline)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def sink_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Writes a layer table in parallel, optionally partitioned for pruning."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def sink_csv(df: DataFrame, path: str, sep: str = ",", header: bool = True, mode: str = "errorifexists") -> None:
    """Writes delimited text in parallel."""
    df.write.mode(mode).option("sep", sep).option("header", header).csv(path)


def publish_single_file(df: DataFrame, folder: str, name: str, sep: str = ",") -> str:
    """Publishes a small report as one delimited file ``folder/name``.

    The report is written by one task into a fresh staging folder next to the
    target and the single part file is renamed into place; an existing target
    is an error, never overwritten. Only for results whose size is bounded
    (reports, not fact tables).
    """
    spark = df.sparkSession
    staging = f"{folder.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"
    df.coalesce(1).write.mode("errorifexists").option("sep", sep).option("header", True).csv(staging)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    staging_path = jvm.org.apache.hadoop.fs.Path(staging)
    fs = staging_path.getFileSystem(conf)
    part = [s.getPath() for s in fs.listStatus(staging_path) if s.getPath().getName().startswith("part-")][0]
    target = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}")
    if fs.exists(target):
        raise FileExistsError(target.toString())
    fs.rename(part, target)
    fs.delete(staging_path, True)
    return target.toString()
