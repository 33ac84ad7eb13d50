"""A training corpus from raw documents, in five stages.

Each stage is a function of (spark, docs, tables_dir) that returns the documents
it keeps with their columns unchanged; the last one adds the shard.  Stages are
written as Parquet in between, so a lost executor costs a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm import decontaminate, language_id, mixing, sharding, simhash
from starwright.sources.workspace import materialize


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents in no language: null texts and those without a letter."""
    model = language_id.train(docs)
    # The identifier answers per id; ids of rejected texts are few, so they are what is joined.
    rejected = materialize(language_id.identify(docs, model).where(F.col("lang_pred") == language_id.UNKNOWN).select("doc_id").distinct(), "no-language")
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return simhash.keep_one_per_group(docs, shingle_words=3, distance=3).select(*docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    return decontaminate.drop_leaking(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet")).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or leaves out documents, short ones rather than long, until every source has its target share of words."""
    return mixing.mix_sources(docs, preference=mixing.by_length())


def sharded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Adds the shard of each document: eight contiguous ones of nearly equal bytes."""
    return sharding.with_shard(docs, shards=8)


STAGES = [
    ("language", known_language),
    ("near-duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("mixing", mixed_sources),
    ("sharding", sharded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the stored documents, each written and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
