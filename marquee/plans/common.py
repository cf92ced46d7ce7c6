"""Shared business rules of the ticket-sales data: scopes, keys and measures."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import upper_trim
from marquee.session import work_path
from marquee.sources.tables import read_table

# Line kinds that carry tickets: plain products, visit passes and package components.
TICKET_KINDS = ("SINGLE_ENTRY", "PRODUCT_COMPOSITION", "SIMPLE_PRODUCT")
# Operation types summed together in every sales measure.
SALE_TYPES = ("SALE", "REFUND")
# Product code of the cancellation insurance sold with tickets.
INSURANCE_CODE = "INS_CANCEL"
# Line kinds holding order-level service and delivery fees.
FEE_KINDS = ("DELIVERY_OVERHEADS", "ORDER_OVERHEADS")
# Product families whose sessions are real events that can carry a fee share.
EVENT_FAMILIES = ("Evento", "Competición", "Pase de visita")
# Product-name words marking test, suite and parking products.
NON_EVENT_WORDS = ("PRUEBA", "SUITE", "PARQUEADERO")


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ticket_lines")


def is_ticket_scope(sale_only: bool = False) -> Column:
    """Sale or refund ticket lines, cancellation insurance excluded."""
    types = ("SALE",) if sale_only else SALE_TYPES
    return (
        F.col("t_operation_type").isin(*types)
        & F.col("t_operation_kind").isin(*TICKET_KINDS)
        & (F.col("product_code") != INSURANCE_CODE)
    )


def ticket_scope(df: DataFrame, sale_only: bool = False) -> DataFrame:
    return df.where(is_ticket_scope(sale_only))


def paid_tickets() -> Column:
    """Paid tickets of a group: tickets minus complimentary tickets."""
    return (F.sum("net_sold_t_qty") - F.sum("net_sold_c_qty")).cast("long")


def channel() -> Column:
    return upper_trim("sales_channel")


def id_long(c: str) -> Column:
    """Ids stored upstream as whole-number doubles, as bigint."""
    return F.col(c).cast("decimal(38,0)").cast("long")


def latest_capacity_units(capacity: DataFrame) -> DataFrame:
    """Capacity per seating unit from its latest revision (ties: larger capacity); may be NULL."""
    units = capacity.select(
        id_long("t_product_id").alias("product_id"),
        id_long("t_performance_id").alias("performance_id"),
        upper_trim("logical_seat_category").alias("seat_category"),
        "capacity",
        "updated_at",
    )
    return units.groupBy("product_id", "performance_id", "seat_category").agg(
        F.max_by("capacity", F.struct("updated_at", "capacity")).alias("capacity")
    )


def dataset_tag(data_dir: str) -> str:
    """Short stable tag of an input folder, so outputs of different inputs never mix."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]


def output_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """A new folder for one run of a job's output table over one input folder.

    Every run writes to its own folder, so a run never replaces or deletes the
    output of an earlier one; keeping or expiring old runs is left to the
    storage's retention rules.
    """
    return work_path(spark, f"tables/{name}/{dataset_tag(data_dir)}", fresh=True)


def write_and_reload(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Writes ``df`` as Parquet into a new folder and returns the written table.

    Reading the written files back cuts the lineage, so later steps and task
    retries start from shared storage instead of recomputing the plan. The schema
    is given, so a table without rows or partitions reads back as well.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def published_name(data_dir: str, name: str) -> str:
    """Catalog name under which the current version of a job's table is read."""
    return f"{name}_{dataset_tag(data_dir)}"


def publish_table(df: DataFrame, data_dir: str, name: str, schema: str | None = None) -> DataFrame:
    """Writes a job's table and makes it the current version under ``published_name``.

    The name is a catalog view over the files of the latest run, switched once
    they are complete: readers see the old version or the new one, never a mix.
    It stands in ``schema``, which is created if absent, or else in the current one.
    """
    path = output_path(df.sparkSession, data_dir, name)
    stored = write_and_reload(df, path)
    view = published_name(data_dir, name)
    if schema:
        df.sparkSession.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
        view = f"{schema}.{view}"
    df.sparkSession.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.`{path}`")
    return stored
