"""Importing sheets that people keep by hand: exported order reports and the master sheet of lookup lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StructField, StructType

from marquee.operators.relational import split_side_by_side
from marquee.plans.common import publish_table
from marquee.sources.files import scan_report_sheets

ORDER_SHEET = StructType([
    StructField("o_orderkey", LongType()), StructField("o_custkey", LongType()), StructField("order_date", DateType()), StructField("total_price", DoubleType()),
])


def order_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Orders of all yearly report sheets below ``folder``, which holds one folder ``sheet_year=<year>`` per sheet."""
    rows = scan_report_sheets(spark, folder, ORDER_SHEET)
    return rows.select(*ORDER_SHEET.names, F.col("sheet_year").cast("int").alias("sheet_year"))


def lookup_dimensions(sheet: DataFrame, lists: dict[str, tuple[str, str]], tag: str) -> DataFrame:
    """Writes each list of a master sheet as a dimension table of its own and returns them stacked.

    ``lists`` names the two columns of each list; ``tag`` tells the tables of
    different sheets apart in the catalog.
    """
    tables = [publish_table(df, tag, f"dimension_{name}").select(F.lit(name).alias("dimension"), "key", "value") for name, df in split_side_by_side(sheet, lists).items()]
    stacked = tables[0]
    for table in tables[1:]:
        stacked = stacked.unionByName(table)
    return stacked
