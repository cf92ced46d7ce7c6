"""Declared schemas of the raw input tables.

Jobs read raw inputs with these schemas instead of inferring them, so a
changed upstream file fails loudly and Parquet only decodes declared columns.
Timestamps are zone-less (``timestamp_ntz``); ids stored as floats upstream
stay ``double`` here and are cast where keys are built.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, D, I, L, T, B = StringType(), DoubleType(), IntegerType(), LongType(), TimestampNTZType(), BooleanType()

TICKET_LINES = _schema(
    ("file_number", L), ("t_order_contact_id", L), ("t_product_id", D), ("t_performance_id", D),
    ("product", S), ("product_code", S), ("product_family", S), ("topic", S), ("sub_topic", S),
    ("t_operation_type", S), ("t_operation_kind", S), ("logical_seat_category", S), ("site", S),
    ("town", S), ("sales_channel", S), ("reference_date", T), ("product_date_time", T),
    ("net_sold_t_qty", I), ("net_sold_c_qty", I), ("unit_amt_itx", D), ("net_sold_tkt_amt_itx", D),
    ("charge_amt_itx", D), ("charge_amt_etx", D), ("insured_amt_itx", D), ("insured_amt_etx", D),
)

EVENT_CAPACITY = _schema(
    ("t_product_id", D), ("t_performance_id", D), ("logical_seat_category", S), ("capacity", D), ("updated_at", T),
)

CONTACTS = _schema(
    ("t_contact_id", L), ("firstname", S), ("lastname", S), ("birthdate", S), ("email", S), ("gender", S),
    ("address_salutation", S), ("main_addr_line1", S), ("main_addr_town", S), ("main_addr_geo_zone", S),
    ("main_addr_country", S),
)

PAYMENTS = _schema(
    ("file_number", L), ("identifier", S), ("payment_method", S), ("payment_amt_itx", D), ("reference_date", T),
)

CARD_GATEWAY = _schema(
    ("merchant_reference_number", S), ("card_type", S), ("bin_issuer", S), ("overall_reason_code", I),
    ("request_time", T),
)

BANK_GATEWAY = _schema(("comer_id", S), ("banco_originador", S), ("transaction_time", T))

SEAT_MOVEMENTS = _schema(("site", S), ("logical_seat_category", S), ("physical_area", S), ("movement_time", T))

ORDER_WEBHOOKS = _schema(("webhook_id", L), ("received_at", T), ("trama", S))

MONEY_TRANSFERS = _schema(
    ("step", I), ("type", S), ("amount", D), ("name_orig", S), ("oldbalance_org", D), ("newbalance_orig", D),
    ("name_dest", S), ("oldbalance_dest", D), ("newbalance_dest", D), ("is_fraud", I), ("is_flagged_fraud", I),
)

CHURN_ACCOUNTS = _schema(
    ("account_id", L), ("state", S), ("account_length", I), ("area_code", I), ("international_plan", S),
    ("voice_mail_plan", S), ("number_vmail_messages", I),
    ("total_day_minutes", D), ("total_day_calls", I), ("total_day_charge", D),
    ("total_eve_minutes", D), ("total_eve_calls", I), ("total_eve_charge", D),
    ("total_night_minutes", D), ("total_night_calls", I), ("total_night_charge", D),
    ("total_intl_minutes", D), ("total_intl_calls", I), ("total_intl_charge", D),
    ("customer_service_calls", I), ("churn", S),
)

TOWNS = _schema(("town_code", S), ("town", S), ("department", S), ("region", S), ("is_capital", B), ("country", S))

PLACE_ALIASES = _schema(("kind", S), ("alias", S), ("town", S))

CUSTOMER = _schema(("c_custkey", L), ("c_name", S), ("c_nationkey", I), ("c_acctbal", D), ("c_mktsegment", S))
ORDERS = _schema(
    ("o_orderkey", L), ("o_custkey", L), ("o_orderstatus", S), ("o_totalprice", D), ("o_orderdate", T),
    ("o_orderpriority", S),
)
LINEITEM = _schema(
    ("l_orderkey", L), ("l_partkey", L), ("l_suppkey", L), ("l_linenumber", I), ("l_quantity", D),
    ("l_extendedprice", D), ("l_discount", D), ("l_tax", D), ("l_returnflag", S), ("l_linestatus", S),
    ("l_shipdate", T),
)
PART = _schema(("p_partkey", L), ("p_name", S), ("p_brand", S), ("p_type", S), ("p_size", I), ("p_retailprice", D))
SUPPLIER = _schema(("s_suppkey", L), ("s_name", S), ("s_nationkey", I), ("s_acctbal", D))
NATION = _schema(("n_nationkey", I), ("n_name", S), ("n_regionkey", I))
REGION = _schema(("r_regionkey", I), ("r_name", S))
EVENTS = _schema(("event_id", L), ("ts", T), ("user_id", L), ("event_type", S), ("value", D), ("props", S))
EMBEDDINGS = _schema(("vec_id", L), ("embedding", ArrayType(FloatType())), ("label", I))

IMAGE_FEATURES = _schema(("image_id", L), ("features", ArrayType(FloatType())), ("label", I))

DECLARED: dict[str, StructType] = {
    "ticket_lines": TICKET_LINES,
    "event_capacity": EVENT_CAPACITY,
    "contacts": CONTACTS,
    "payments": PAYMENTS,
    "card_gateway": CARD_GATEWAY,
    "bank_gateway": BANK_GATEWAY,
    "seat_movements": SEAT_MOVEMENTS,
    "order_webhooks": ORDER_WEBHOOKS,
    "money_transfers": MONEY_TRANSFERS,
    "churn_accounts": CHURN_ACCOUNTS,
    "towns": TOWNS,
    "place_aliases": PLACE_ALIASES,
    "customer": CUSTOMER,
    "orders": ORDERS,
    "lineitem": LINEITEM,
    "part": PART,
    "supplier": SUPPLIER,
    "nation": NATION,
    "region": REGION,
    "events": EVENTS,
    "embeddings": EMBEDDINGS,
    "image_features": IMAGE_FEATURES,
}
