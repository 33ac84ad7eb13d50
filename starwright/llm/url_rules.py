"""URL filtering by stated host rules and by mined token combinations.

Stated rules are (verdict, host/path) pairs.  A rule fits its host and all
subdomains if the URL's path starts with the rule's path; the longest fitting
rule decides.

URLs no rule covers are judged by association rules.  Labelled URLs become
baskets of tokens (host labels, path words, query keys) plus a ``bad`` item
where the label says so; Spark's FP-growth finds the combinations, and those
that imply ``bad`` with enough support and confidence are kept.  Each kept
combination is filed in an inverted index under its rarest token, so a URL is
compared only with combinations it has a token of.  Matching runs once per
distinct token set, not per URL.

Defined cases: a null URL, or one without ``://``, has an empty host and path,
fits nothing and is allowed; without labelled or bad URLs nothing is mined and
everything uncovered is allowed; repeated rows are judged alike; an empty table
gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.columns import ascii_lower
from starwright.operators.joins import join_small
from starwright.sources.workspace import materialize

PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
BAD = "bad"


def host_of(url: Column) -> Column:
    return ascii_lower(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def url_tokens(url: Column) -> Column:
    """Distinct tokens that say where a URL leads: host labels, path words and query keys, no numbers."""
    words = lambda kind, text, split: F.transform(F.filter(F.split(text, split), lambda w: w.rlike(r"\D")), lambda w: F.concat(F.lit(kind), w))
    keys = F.transform(F.regexp_extract_all(F.coalesce(url, F.lit("")), F.lit(r"[?&]([^=&#]+)"), F.lit(1)), lambda w: F.concat(F.lit("query:"), w))
    return F.array_sort(F.array_distinct(F.concat(words("host:", host_of(url), r"\."), words("path:", path_of(url), r"[/.]"), keys)))


def stated_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """(rule, verdict) of the longest fitting rule, or null."""
    fits = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        name, slash, rest = rule.partition("/")
        match = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        fits = F.when(match, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fits)
    return fits


def mine_rules(labelled: DataFrame, min_support: float = 0.001, min_confidence: float = 0.6, min_urls: int = 10) -> DataFrame:
    """Token combinations that imply a bad URL: (tokens, confidence, support).

    ``labelled`` has ``tokens`` and a boolean ``bad``.  A rule rests on at least
    ``min_urls`` labelled URLs, whatever share of all that is.
    """
    baskets = labelled.where(F.col("bad").isNotNull()).select(F.when(F.col("bad"), F.array_append("tokens", F.lit(BAD))).otherwise(F.col("tokens")).alias("items"))
    known = baskets.count()
    if known < min_urls:
        return labelled.sparkSession.createDataFrame([], "tokens array<string>, confidence double, support double")
    model = FPGrowth(itemsCol="items", minSupport=max(min_support, min_urls / known), minConfidence=min_confidence).fit(baskets)
    implied = model.associationRules.where(F.col("consequent")[0] == BAD)
    return implied.select(F.col("antecedent").alias("tokens"), "confidence", "support")


def match_rules(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """Highest confidence among the rules whose tokens a set has; sets that match none are left out.

    ``token_sets`` has distinct ``tokens``.
    """
    frequency = token_sets.select(F.explode("tokens").alias("token")).groupBy("token").count()
    numbered = materialize(rules.select(F.col("tokens").alias("needed"), "confidence"), "url-rules")
    spread = numbered.select("needed", "confidence", F.explode("needed").alias("token"))
    rarest = spread.join(frequency, "token").groupBy("needed", "confidence").agg(F.min(F.struct("count", "token"))["token"].alias("token"), F.count(F.lit(1)).alias("found"))
    index = materialize(rarest.where(F.col("found") == F.size("needed")).drop("found"), "url-rule-index")
    hits = join_small(token_sets.select("tokens", F.explode("tokens").alias("token")), index, ["token"])
    whole = hits.where(F.size(F.array_except("needed", "tokens")) == 0)
    return whole.groupBy("tokens").agg(F.max("confidence").alias("confidence"))


def judge_urls(pages: DataFrame, labels: DataFrame, rules: Sequence[tuple[str, str]], min_support: float = 0.001, min_confidence: float = 0.6) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict, confidence (of the mined rule that blocks it).

    ``labels`` has ``url`` and a boolean ``bad``.
    """
    url = F.col("url")
    judged = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), url_tokens(url).alias("tokens"))
    judged = materialize(judged, "urls")
    mined = mine_rules(labels.select(url_tokens(url).alias("tokens"), "bad"), min_support, min_confidence)
    matched = materialize(match_rules(judged.select("tokens").distinct(), mined), "url-matches")
    stated = stated_rule(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("confidence").isNotNull(), F.lit("block")).otherwise(F.lit("allow"))
    joined = join_small(judged, matched, ["tokens"], "left").withColumn("stated", stated)
    return joined.select("page_id", "host", "path", F.col("stated.rule").alias("rule"), F.coalesce("stated.verdict", learned).alias("verdict"), "confidence")
