"""Audit of the references between the warehouse's tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import upper_trim
from marquee.plans.common import id_long
from marquee.plans.webhooks import webhook_orders
from marquee.sources.tables import read_table


def link_counts(link: str, source: DataFrame, target: DataFrame) -> DataFrame:
    """How many rows of ``source`` point to a row of ``target``, to none, or have no full key.

    Both hold only the columns of the key, in the same order. Rows are counted per
    key before the join, so neither a frequent key nor repeats in ``target`` matter.
    """
    keys = source.columns
    target = target.toDF(*keys).distinct().withColumn("_found", F.lit(True))
    blank = reduce(Column.__or__, [F.col(c).isNull() for c in keys])
    counts = source.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).withColumn("_blank", blank)
    rows = lambda condition, name: F.coalesce(F.sum(F.when(condition, F.col("_n"))), F.lit(0)).alias(name)
    found, lost = F.col("_found").isNotNull(), F.col("_found").isNull() & ~F.col("_blank")
    return counts.join(target, keys, "left").agg(
        F.lit(link).alias("link"), rows(F.lit(True), "total_rows"), rows(F.col("_blank"), "null_rows"),
        rows(found, "matched_rows"), rows(lost, "orphan_rows"), F.count(F.when(lost, 1)).alias("orphan_keys"),
    )


def warehouse_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reference between two tables, the rows that match, that lack a key and that point to a missing record."""
    sales, capacity, contacts, payments, card, bank, towns, aliases = (
        read_table(spark, data_dir, t)
        for t in ("ticket_lines", "event_capacity", "contacts", "payments", "card_gateway", "bank_gateway", "towns", "place_aliases")
    )
    unit = [id_long("t_product_id").alias("product_id"), id_long("t_performance_id").alias("performance_id"), upper_trim("logical_seat_category").alias("seat_category")]
    orders = sales.select("file_number")
    references = card.select(F.trim("merchant_reference_number")).union(bank.select(F.trim("comer_id")))
    links = [
        link_counts("line_contact", sales.select("t_order_contact_id"), contacts.select("t_contact_id")),
        link_counts("line_capacity", sales.select(*unit), capacity.select(*unit)),
        link_counts("payment_order", payments.select("file_number"), orders),
        link_counts("payment_gateway", payments.select(F.trim("identifier").alias("identifier")), references),
        link_counts("webhook_order", webhook_orders(spark, data_dir).select("order_id"), orders),
        link_counts("alias_town", aliases.select("town"), towns.select("town")),
    ]
    return reduce(DataFrame.unionByName, links)


# The links but that of the webhooks, whose orders have to be parsed out of their payloads first.
TABLE_LINKS_SQL = """
WITH pairs AS (
  SELECT 'line_contact' AS link, CAST(t_order_contact_id AS VARCHAR) AS key, t_order_contact_id IN (SELECT t_contact_id FROM contacts) AS found FROM ticket_lines
  UNION ALL
  SELECT 'line_capacity', unit, unit IN (SELECT t_product_id || '|' || t_performance_id || '|' || upper(trim(logical_seat_category)) FROM event_capacity)
  FROM (SELECT t_product_id || '|' || t_performance_id || '|' || upper(trim(logical_seat_category)) AS unit FROM ticket_lines)
  UNION ALL
  SELECT 'payment_order', CAST(file_number AS VARCHAR), file_number IN (SELECT file_number FROM ticket_lines) FROM payments
  UNION ALL
  SELECT 'payment_gateway', trim(identifier), trim(identifier) IN (SELECT trim(merchant_reference_number) FROM card_gateway UNION SELECT trim(comer_id) FROM bank_gateway)
  FROM payments
  UNION ALL
  SELECT 'alias_town', town, town IN (SELECT town FROM towns) FROM place_aliases
)
SELECT link, count(*) AS total_rows, count(*) FILTER (key IS NULL) AS null_rows, count(*) FILTER (key IS NOT NULL AND found) AS matched_rows,
       count(*) FILTER (key IS NOT NULL AND NOT found) AS orphan_rows, count(DISTINCT key) FILTER (key IS NOT NULL AND NOT found) AS orphan_keys
FROM pairs GROUP BY link
"""
