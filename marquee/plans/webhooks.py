"""Order webhooks: payload parsing, leaf flattening, and a streaming order-state table.

Payloads are JSON text, an object or an array of objects, and arrive dirty:
redeliveries repeat a webhook id, heartbeats carry no order, some text is
truncated or empty, and some deliveries arrive days late. Parsing stays in
Spark's JSON functions; only the schema-free flattening of arbitrary
payloads runs Python, batched per partition.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from marquee.functions.arrays import once
from marquee.plans.common import dataset_tag
from marquee.session import work_path
from marquee.sources.tables import read_table, read_table_stream, table_path
from marquee.streaming.upserts import latest_rows, run_to_completion

# The fields read from the chosen payload element; scalars as text, cast afterwards.
ORDER_ELEMENT = (
    "struct<orderDetailsData: struct<orderId: string, orderState: string, contactReference: string, "
    "operationDatas: array<struct<amount: string>>>>"
)
ORDER_STATE_SCHEMA = StructType(
    [
        StructField("order_id", LongType()),
        StructField("order_state", StringType()),
        StructField("contact_reference", StringType()),
        StructField("deliveries", LongType()),
        StructField("first_seen", TimestampNTZType()),
        StructField("last_seen", TimestampNTZType()),
    ]
)


def webhooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_webhooks")


def is_json(text: Column) -> Column:
    """Whether the whole text is one JSON value.

    Spark's parser stops after the first value. Read as the first element of an
    array that ends in a known mark, a text with more behind the value fails.
    """
    mark = F.xxhash64(text).cast("string")
    parts = F.from_json(F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]")), "array<string>")
    return F.coalesce((F.size(parts) == 2) & (F.get(parts, 1) == mark), F.lit(False))


def order_element(trama: Column) -> Column:
    """The payload element carrying order details, as JSON text (NULL if none or invalid JSON).

    An object is its own candidate; an array offers its elements in order.
    The first candidate with an ``orderDetailsData`` member is chosen.
    """

    def chosen(t: Column) -> Column:
        candidates = F.when(t.startswith("{"), F.when(F.json_object_keys(t).isNotNull(), F.array(t))).when(
            t.startswith("["), F.from_json(t, "array<string>")
        )
        with_order = F.filter(candidates, lambda e: F.coalesce(F.array_contains(F.json_object_keys(e), "orderDetailsData"), F.lit(False)))
        return F.try_element_at(with_order, F.lit(1))

    return once(F.btrim(trama, F.lit(" \t\r\n")), lambda t: once(F.when(is_json(t), t), chosen))


def parse_order(trama: Column) -> Column:
    """Order id, state, contact reference, operation count and amount total of a payload, as one struct."""

    def fields(element: Column) -> Column:
        return once(F.from_json(element, ORDER_ELEMENT)["orderDetailsData"], lambda details: F.struct(
            details["orderId"].try_cast("decimal(38,0)").cast("long").alias("order_id"),
            F.upper(F.trim(details["orderState"])).alias("order_state"),
            details["contactReference"].alias("contact_reference"),
            F.when(element.isNotNull(), F.coalesce(F.size(details["operationDatas"]), F.lit(0))).cast("int").alias("n_operations"),
            total(details["operationDatas"]).alias("total_amount"),
        ))

    def total(operations: Column) -> Column:
        amounts = F.filter(F.transform(operations, lambda o: o["amount"].try_cast("double")), lambda a: a.isNotNull())
        return F.when(F.size(amounts) > 0, F.aggregate(amounts, F.lit(0.0), lambda acc, a: acc + a))

    return once(order_element(trama), fields)


def webhook_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per webhook id with the order fields of its payload (NULLs when it has no order)."""
    df = webhooks(spark, data_dir).dropDuplicates(["webhook_id"])
    parsed = df.select("webhook_id", "received_at", parse_order(F.col("trama")).alias("_order")).select("webhook_id", "received_at", "_order.*")
    # size() of a missing array is -1 in Spark's legacy mode and NULL otherwise; both mean none.
    return parsed.withColumn("n_operations", F.when(F.col("n_operations") < 0, 0).otherwise(F.col("n_operations")))


# ------------------------------------------------------------------ flatten

_FLAT = StructType([StructField("webhook_id", LongType()), StructField("path", StringType()), StructField("value", StringType())])


def _no_constants(name: str) -> None:
    raise ValueError(f"not JSON: {name}")


def json_leaves(text: str | None) -> list[tuple[str, str | None]]:
    """(path, value) of every leaf of a JSON text; numbers keep their written form; invalid text has none."""
    if text is None:
        return []
    try:
        doc = json.loads(text, parse_float=str, parse_int=str, parse_constant=_no_constants)
    except (ValueError, RecursionError):
        return []
    out: list[tuple[str, str | None]] = []
    stack: list[tuple[str | None, object]] = [(None, doc)]
    while stack:
        path, node = stack.pop()
        if isinstance(node, dict):
            items = [(k if path is None else f"{path}_{k}", v) for k, v in node.items()]
            stack.extend(reversed(items))
        elif isinstance(node, list):
            items = [(str(i) if path is None else f"{path}_{i}", v) for i, v in enumerate(node)]
            stack.extend(reversed(items))
        else:
            value = None if node is None else ("true" if node is True else "false" if node is False else str(node))
            out.append((path or "", value))
    return out


def _flatten_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        ids, paths, values = [], [], []
        for wid, text in zip(pdf["webhook_id"], pdf["trama"]):
            for path, value in json_leaves(text):
                ids.append(wid)
                paths.append(path)
                values.append(value)
        yield pd.DataFrame({"webhook_id": pd.array(ids, dtype="int64"), "path": paths, "value": values})


def webhook_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per leaf of every distinct webhook payload, under its underscore-joined path."""
    df = webhooks(spark, data_dir).dropDuplicates(["webhook_id"]).select("webhook_id", "trama")
    return df.mapInPandas(_flatten_batches, _FLAT)


# ------------------------------------------------------------------ stream


def order_state_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming order-state aggregation over webhook files under ``source``.

    Redeliveries are dropped by webhook id (state keyed by id, spread over
    partitions); the latest state per order is the one with the greatest
    (received_at, webhook_id), so arrival order never matters.
    """
    raw = read_table_stream(spark, source, "order_webhooks", max_files_per_trigger)
    parsed = raw.dropDuplicates(["webhook_id"]).select("webhook_id", "received_at", parse_order(F.col("trama")).alias("_order"))
    parsed = parsed.select("webhook_id", "received_at", "_order.*")
    return (
        parsed.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.max_by(F.struct("order_state", "contact_reference"), F.struct("received_at", "webhook_id")).alias("_latest"),
            F.count(F.lit(1)).alias("deliveries"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
        .select(
            "order_id", "_latest.order_state", "_latest.contact_reference", "deliveries", "first_seen", "last_seen"
        )
    )


def run_order_state(spark: SparkSession, source: str, run_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Runs (or resumes) the order-state stream over ``source`` and returns the order-state table."""
    table_dir, checkpoint = f"{run_dir}/table", f"{run_dir}/checkpoint"
    run_to_completion(order_state_stream(spark, source, max_files_per_trigger), table_dir, checkpoint)
    return latest_rows(spark, table_dir, ["order_id"], ORDER_STATE_SCHEMA)


def webhook_order_state_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Order-state table after streaming the whole webhook table; ``run_dir`` resumes an earlier run."""
    run_dir = run_dir or work_path(spark, f"streams/order_state/{dataset_tag(data_dir)}", fresh=True)
    return run_order_state(spark, table_path(data_dir, "order_webhooks"), run_dir)
