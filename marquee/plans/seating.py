"""Seating-zone lookup derived from seat inventory movements.

A seat category and its physical area are classified into a zone by ordered
keyword rules; anything no rule names is general admission. Within
a venue, a category that lands in more than one zone (its areas disagree)
is reclassified from the category name alone, so the lookup maps every
(venue, category) to exactly one zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import classify_keywords, upper_trim
from marquee.sources.tables import read_table

# Zones from the most special seats to the plainest; the first zone with a word in
# "CATEGORY|area" wins. Spanish names follow how venues label their seats.
ZONE_RULES = [
    ("SUITES", ["SUITE"]),
    ("BOXES", ["PALCO", "BOX"]),
    ("VIP", ["VIP"]),
    ("PREFERRED", ["PREFERENCIAL"]),
    ("BALCONY", ["BALCON"]),
    ("STALLS", ["PLATEA", "LUNETA"]),
    ("FIELD", ["CAMPO", "GRAMILLA"]),
    ("STANDS", ["GRADERIA", "TRIBUNA", "ORIENTAL", "OCCIDENTAL"]),
]
# Zone of text no rule matches.
DEFAULT_ZONE = "GENERAL"


def zone_of(text) -> F.Column:
    return classify_keywords(F.upper(text), ZONE_RULES, default=DEFAULT_ZONE)


def zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One zone per (site, seat category), with ``reclassified`` marking categories decided by name alone.

    The movements are reduced to distinct (site, category, area) first, so
    the classification and the ambiguity check run on the small distinct
    set, not on every movement.
    """
    moves = read_table(spark, data_dir, "seat_movements")
    keys = moves.select("site", upper_trim("logical_seat_category").alias("seat_category"), "physical_area").distinct()
    zoned = keys.select(
        "site", "seat_category", zone_of(F.concat_ws("|", "seat_category", "physical_area")).alias("zone")
    ).distinct()
    per_category = zoned.groupBy("site", "seat_category").agg(F.count(F.lit(1)).alias("zones"), F.min("zone").alias("only_zone"))
    return per_category.select(
        "site", "seat_category",
        F.when(F.col("zones") > 1, zone_of(F.col("seat_category"))).otherwise(F.col("only_zone")).alias("zone"),
        (F.col("zones") > 1).alias("reclassified"),
    )
