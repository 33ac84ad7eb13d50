"""The text operators over the stored tables, one function of (spark, tables_dir) each.

They read whole tables with the parameters used in production and return ids
and figures; the operators themselves return texts and can be used alone.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm import decontaminate, html_text, language_id, line_dedup, mixing, neighbours, sharding, simhash, substring_dedup, token_alignment, toxicity, url_rules, whitening

URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]
HELD_OUT_SHARE = 4


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def held_out() -> Column:
    """A quarter of the documents, by a checksum of their id, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_SHARE == 2, F.lit(False))


def repeated_line_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many lines repeat a chunk of an earlier document, and a digest of the rest."""
    kept = line_dedup.drop_repeated_chunks(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_removed", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest rows by inner product of every twentieth embedding."""
    return neighbours.nearest(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in training documents."""
    return decontaminate.find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to crawl each page: stated host rules first, rules mined from labelled pages otherwise.

    A page serves the document whose number is in its path, and is bad if that
    document is labelled toxic or of low quality.
    """
    pages = _table(spark, tables_dir, "pages")
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    labels = _table(spark, tables_dir, "labels").select(F.col("doc_id").cast("string").alias("number"), bad.alias("bad"))
    numbered = pages.select("url", F.regexp_extract(url_rules.path_of(F.col("url")), r"/(\d+)", 1).alias("number"))
    return url_rules.judge_urls(pages, numbered.join(labels, "number"), URL_RULES)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words lie in 20-word passages seen earlier, and a digest of the rest."""
    kept = substring_dedup.drop_repeated_passages(_table(spark, tables_dir, "documents"), width=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, from a model that has not seen the held-out quarter."""
    docs = _table(spark, tables_dir, "documents")
    model = language_id.train(docs.where(~held_out()))
    return language_id.identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_table(spark, tables_dir, "documents"), shingle_words=3, distance=3)


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight contiguous shards of nearly equal bytes."""
    placed = sharding.shard_by_bytes(_table(spark, tables_dir, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document go into a mix with weighted sources that prefers long documents."""
    return mixing.mix_report(_table(spark, tables_dir, "documents"), preference=mixing.by_length())


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    text = html_text.extract_main_text(_table(spark, tables_dir, "pages"))
    return text.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def token_alignments(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies match in every document; their files lie in TOKENIZER_DIR unless a folder is given."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    paths = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    aligned = token_alignment.align(_table(spark, tables_dir, "documents"), *paths)
    digest = F.when(F.col("n_a") == 0, "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the four leading components of all different embeddings, one row per component."""
    white = whitening.whiten(_table(spark, tables_dir, "embeddings"), components=4)
    each = white.select("*", F.posexplode("whitened").alias("at", "value"))
    share = F.element_at("explained", F.col("at") + 1)
    return each.select("vec_id", (F.col("at") + 1).alias("component"), "n", F.col("deviation").cast("long").alias("deviation"), F.col("value").alias("whitened"), share.alias("explained"), "identity_error")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic every document is, from a model that has not seen the labels of the held-out fifth."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = toxicity.train(docs, labels.where(~held_out))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return toxicity.score_documents(docs, model).select("doc_id", held_out.alias("held_out"), "score", predicted)
