"""Mixing document sources to target weights by Pareto order sampling.

Every source gets a target size in words. All its documents are taken whole as
often as the target allows; the rest is drawn: documents are ranked by random
odds divided by their inclusion odds, and the first ones whose words fill the
rest are taken once more. The draw depends only on the ids and the seed.

The place where a source's draw ends is found from sums per slice of the
ranking, and then within one slice, so no task sees a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.plans.common import write_and_reload
from marquee.session import work_path
from marquee.sources.tables import read_table

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
RANK_SLICES = 4096
# A document of so many words has the odds of its source.
COMMON_WORDS = 256.0


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Target words of each source, from one row (``source``, ``source_size``) per source.

    Sources in code-point order, NULL last, take the weights in turn and share
    the total by weight. A target stops at ``most`` times the source's size;
    what is above goes to the others by weight.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights)))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1)
    ratio = F.col("cap") / F.col("weight")
    before = Window.orderBy(ratio, F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight_left = F.col("all_weight") - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    capped = (
        sizes.withColumns({"weight": weight, "cap": F.col("source_size") * F.lit(float(most))})
        .withColumns({"total": F.sum("source_size").over(everything).cast("double"), "all_weight": F.sum("weight").over(everything)})
        .withColumn("full", F.col("cap") * weight_left <= F.col("weight") * left)
    )
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    filled = F.coalesce(F.sum(F.when(F.col("full"), F.col("cap"))).over(everything), F.lit(0.0))
    shared = F.col("weight") * (F.col("total") - filled) / open_weight
    return capped.select("source", "source_size", F.when(F.col("full"), F.col("cap")).otherwise(shared).alias("target"))


def length_odds(size: Column) -> Column:
    """Odds of a document within its source: long ones are favoured, by the square root of their words."""
    return F.sqrt((size + 1) / F.lit(COMMON_WORDS))


def _rank(share: Column, odds: Column, seed: int) -> Column:
    """Rank in (0, 1): random odds over inclusion odds, drawn from the document's id."""
    u = (F.pmod(F.xxhash64(F.col("_mix_id"), F.lit(seed)), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
    q = u / (1 - u) * (1 - share) / (share * odds)
    return F.when(share > 0, q / (1 + q)).otherwise(F.lit(1.0))


def mixture_plan(sized: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0, seed: int = 17) -> DataFrame:
    """One row per source: its size, target, whole copies of each document, and where its draw ends.

    ``sized`` has ``doc_id``, ``source`` and ``size``; ``length_odds`` of the
    size raise or lower a document's chance within its source.
    """
    spark, odds = sized.sparkSession, length_odds(F.col("size"))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    whole = F.floor(copies + 1e-9)
    sources = source_targets(sizes, weights, most).withColumns({"whole": whole, "share": F.greatest(copies - whole, F.lit(0.0))})
    path = work_path(spark, "mixture", fresh=True)
    sources = write_and_reload(sources.withColumn("rest", F.col("share") * F.col("source_size")), f"{path}/targets")

    ranked = sized.withColumn("_mix_id", F.col("doc_id")).alias("d").join(sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
    ranked = ranked.where("share > 0").select("s.source", "rest", "size", _rank(F.col("share"), odds, seed).alias("rank"))
    sliced = ranked.withColumn("slice", F.floor(F.col("rank") * RANK_SLICES))
    running = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = sliced.groupBy("source", "rest", "slice").agg(F.sum("size").alias("words")).withColumn("until", F.sum("words").over(running))
    ends = ends.where("until >= rest AND until - words < rest").select(F.col("source").alias("end_source"), F.col("slice").alias("end_slice"), (F.col("until") - F.col("words")).alias("before"))
    last = sliced.join(ends, F.col("source").eqNullSafe(F.col("end_source")) & (F.col("slice") == F.col("end_slice")))
    within = Window.partitionBy("source").orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = last.groupBy("source", "rest", "before", "slice", "rank").agg(F.sum("size").alias("words"))
    last = last.withColumn("middle", F.col("before") + F.sum("words").over(within) - F.col("words") / 2)
    start = F.col("slice") / F.lit(float(RANK_SLICES))
    cuts = last.groupBy(F.col("source").alias("cut_source"), "slice").agg(F.max(F.when(F.col("middle") <= F.col("rest"), F.col("rank"))).alias("cut"))
    cuts = cuts.select("cut_source", F.coalesce("cut", start - 1e-15).alias("cut"))
    plan = sources.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left").drop("cut_source", "rest")
    return write_and_reload(plan, f"{path}/plan")


def with_copies(docs: DataFrame, plan: DataFrame, size: Column | None = None, out: str = "copies", seed: int = 17) -> DataFrame:
    """``docs`` with the number of times the mixture takes each; other columns stay as they are.

    ``size`` is the number of words of a document (default: the column ``size``).
    """
    size = F.col("size") if size is None else size
    of = plan.select(*[F.col(c).alias(f"_mix_{c}") for c in ("source", "whole", "share", "cut")])
    joined = docs.withColumn("_mix_id", F.col("doc_id")).join(of, docs["source"].eqNullSafe(of["_mix_source"]))
    drawn = F.coalesce(_rank(F.col("_mix_share"), length_odds(size), seed) <= F.col("_mix_cut"), F.lit(False))
    return joined.withColumn(out, F.col("_mix_whole").cast("long") + drawn.cast("long")).drop("_mix_id", *of.columns)


def sized_documents(docs: DataFrame) -> DataFrame:
    """Id, source and number of words of each document, written once for the passes that plan a mixture."""
    path = work_path(docs.sparkSession, "mixture-sizes", fresh=True)
    return write_and_reload(docs.select("doc_id", "source", word_count().alias("size")), path)


def mix_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """The mixed corpus: each document repeated as often as the mixture takes it, with the columns of ``docs``.

    Needs ``doc_id``, ``source`` and ``text``. A NULL source is a source of its
    own. Documents without words weigh nothing and follow their source's draw.
    Rows that repeat an id are drawn together. An empty table gives an empty one.
    """
    plan = mixture_plan(sized_documents(docs), weights, most)
    taken = with_copies(docs, plan, word_count(), out="_mix_copies")
    each = F.explode(F.array_repeat(F.lit(0), F.col("_mix_copies").cast("int")))
    return taken.where("_mix_copies > 0").withColumn("_mix_copy", each).select(*[F.col(f"`{c}`") for c in docs.columns])


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mixture of all sources takes."""
    sized = sized_documents(read_table(spark, data_dir, "documents"))
    plan = mixture_plan(sized)
    sources = plan.select(F.col("source").alias("plan_source"), "source_size", "target")
    out = with_copies(sized, plan).join(sources, F.col("source").eqNullSafe(F.col("plan_source")))
    return out.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
