"""From raw documents to token files for training, in five stages.

Each stage works on what the one before it kept and is written before the next
one starts, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.llm.decontamination import without_benchmark
from marquee.llm.mixing import mix_documents
from marquee.llm.quality import keep_good
from marquee.llm.shingle_join import one_per_group
from marquee.llm.token_records import tokenized
from marquee.plans.common import write_and_reload
from marquee.session import work_path
from marquee.sources.tables import read_table


def reject_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that a ranking learned from the labels finds poor."""
    return keep_good(docs, read_table(spark, data_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves one document of each group of near copies."""
    return one_per_group(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a question of the benchmark."""
    return without_benchmark(docs, read_table(spark, data_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats and draws documents until the sources meet their target weights."""
    return mix_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Writes token records and returns what the files hold."""
    return tokenized(docs)


STAGES = [
    ("quality classifier", reject_poor),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_texts),
    ("mixing sources to target weights", mix_to_weights),
    ("token-ID output", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    folder = work_path(spark, "corpus-pipeline", fresh=True)
    for number, (_, stage) in enumerate(STAGES):
        docs = write_and_reload(stage(spark, docs, data_dir), f"{folder}/{number}")
    return docs
