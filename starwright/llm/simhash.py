"""SimHash fingerprints and near-duplicate groups within a few differing bits.

A text's fingerprint has a bit set if more than half of its word shingles'
XXH64 hashes have it.  Fingerprints that differ in at most ``distance`` bits
are linked, and linked fingerprints form groups.

Links are found by the general pigeonhole principle.  The 64 bits are divided
into parts, correlated bits together; part i gets a threshold t_i so that the
t_i + 1 add up to distance + 1, and then every linked pair differs in at most
t_i bits of some part i.  Thresholds (-1: the part is not searched) come from
a dynamic programme over the number of index rows and candidate pairs each
choice is estimated to cost, from bit statistics over all fingerprints.  Two
fingerprints within t bits in a part agree on it once the right t bits are
masked, so each mask is one exact-match probe, and candidates are verified by
counting differing bits.

Equal fingerprints are one row throughout, so exact copies cost nothing.
Where very many different fingerprints share a probe key, they are linked
without comparing pairs: two are within three bits exactly if some midpoint is
within one bit of the first and two of the second, so each fingerprint names
its midpoints and those that meet are tied to one of them.

Defined cases: a null text or one without words has fingerprint zero and is
linked like any other; a text shorter than a shingle is one shingle; rows with
a null doc_id form no group of their own id (component null if alone); repeated
rows share a component; an empty table gives an empty result; other columns
are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.operators.graph import connected_components
from starwright.operators.joins import join_small
from starwright.sources.workspace import materialize

BITS = 64
#: Above so many different fingerprints under one key, midpoints (2,081 rows each) cost less than pairs.
CROWDED = 4096


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The signed 64-bit fingerprint of a UTF-8 text."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], 42) for a, b in zip(starts.tolist(), ends[width - 1 :].tolist())])
    n = len(hashes) // 8
    # Bit counts of up to 255 hashes fit in bytes, eight to a 64-bit sum.
    blocks = np.zeros((-(-n // 255) * 255, 8), np.uint8)
    blocks[:n] = np.frombuffer(hashes, np.uint8).reshape(n, 8)
    sums = np.unpackbits(blocks, axis=1).view(np.uint64).reshape(-1, 255, 8).sum(axis=1)
    counts = sums.view(np.uint8).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n).view(">i8")[0])


def with_fingerprint(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id and fingerprint of every document."""

    def batches(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield pd.DataFrame({"doc_id": part["doc_id"], "fingerprint": np.array([fingerprint(t, shingle_words) for t in part["text"]], np.int64)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInPandas(batches, f"doc_id {kind}, fingerprint long")


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how many have bits i and j both set, over all of them."""

    def counted(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, n = np.zeros((BITS, BITS)), 0
        for part in parts:
            raw = part["fingerprint"].to_numpy(np.int64).astype(">i8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(raw, axis=1)[:, ::-1].astype(np.float32)
            total, n = total + bits.T @ bits, n + len(part)
        yield pd.DataFrame({"cell": np.arange(BITS * BITS + 1), "n": np.append(total.ravel(), n).astype(np.int64)})

    cells = prints.select("fingerprint").mapInPandas(counted, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    flat = np.zeros(BITS * BITS + 1)
    for cell, n in cells:  # 4,097 numbers, however many fingerprints there are
        flat[cell] = n
    return int(flat[-1]), flat[:-1].reshape(BITS, BITS)


def correlated_parts(n: int, together: np.ndarray, parts: int) -> list[list[int]]:
    """The bits in ``parts`` groups of nearly equal size, each grown from its most correlated bits."""
    p = np.diag(together) / max(n, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-12))
    alike = np.abs(together / max(n, 1) - np.outer(p, p)) / np.outer(spread, spread)
    np.fill_diagonal(alike, 0)
    left, groups = list(range(BITS)), []
    for k in range(parts):
        size = BITS // parts + (k < BITS % parts)
        group = [max(left, key=lambda b: alike[b, left].sum())]
        left.remove(group[0])
        while len(group) < size:
            group.append(max(left, key=lambda b: alike[b, group].sum()))
            left.remove(group[-1])
        groups.append(sorted(group))
    return groups


@dataclass(frozen=True)
class Plan:
    parts: list[list[int]]
    thresholds: list[int]
    cost: float

    def masks(self) -> list[int]:
        """The bits each probe compares: a part without any t of its bits."""
        from itertools import combinations

        out = []
        for bits, t in zip(self.parts, self.thresholds):
            if t >= 0:
                out += [sum(1 << b for b in bits if b not in gone) for gone in combinations(bits, t)]
        return out


def allocate(n: int, together: np.ndarray, distance: int = 3) -> Plan:
    """The cheapest division of the bits and thresholds for ``n`` fingerprints.

    The chance that two fingerprints agree on a bit comes from how often it is
    set; that they agree on all but t bits of a part is the coefficient of x^t
    in the product of (agree_j + x).  A part with threshold t costs an index
    row per fingerprint and mask, and its expected candidate pairs.
    """
    n = max(n, 1)  # an empty table must not make every division look free
    p = np.diag(together) / n
    agree = p * p + (1 - p) * (1 - p)
    best = None
    for m in range(1, distance + 2):
        parts = correlated_parts(n, together, m)
        cheapest: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for bits in parts:
            chances = np.array([1.0])
            for b in bits:
                chances = np.convolve(chances, [agree[b], 1.0])
            cost = {0: 0.0} | {t + 1: comb(len(bits), t) * n + n * n / 2 * chances[t] for t in range(distance + 1)}
            options: dict[int, tuple[float, list[int]]] = {}
            for spent, (so_far, chosen) in cheapest.items():
                for more, price in cost.items():
                    if spent + more <= distance + 1 and so_far + price < options.get(spent + more, (np.inf,))[0]:
                        options[spent + more] = (so_far + price, [*chosen, more - 1])
            cheapest = options
        total, thresholds = cheapest[distance + 1]
        if best is None or total < best.cost:
            best = Plan(parts, thresholds, total)
    return best


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _midpoint_links(crowded: DataFrame, distance: int) -> DataFrame:
    """Links among fingerprints that share crowded keys, without comparing pairs."""
    if distance != 3:
        raise ValueError("crowded keys are only linked at a distance of three bits")
    bit = lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), i)
    flips = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.transform(F.sequence(i, F.lit(63)), lambda j: F.struct((i == j).alias("near"), bit(i).bitwiseOR(bit(j)).alias("flip")))))
    all_flips = F.concat(F.array(F.struct(F.lit(True).alias("near"), F.lit(0).cast("long").alias("flip"))), flips)
    named = crowded.select("fingerprint", F.explode(all_flips).alias("m")).select("fingerprint", "m.near", F.col("fingerprint").bitwiseXOR(F.col("m.flip")).alias("midpoint"))
    centre = named.where("near").groupBy("midpoint").agg(F.min("fingerprint").alias("dst"))
    return named.join(centre, "midpoint").where("fingerprint != dst").select(F.col("fingerprint").alias("src"), "dst").distinct()


def near_links(prints: DataFrame, distance: int = 3, crowded: int = CROWDED) -> DataFrame:
    """Links (src, dst) that connect all fingerprints within ``distance`` bits.

    ``prints`` has distinct fingerprints.  Under keys shared by at most
    ``crowded`` of them every link is returned; above, enough to connect them.
    """
    masks = allocate(*bit_statistics(prints), distance).masks()
    probe = lambda k, mask: F.struct(F.lit(k).alias("probe"), F.col("fingerprint").bitwiseAND(F.lit(_signed(mask))).alias("key"))
    keyed = prints.select("fingerprint", F.explode(F.array(*[probe(k, m) for k, m in enumerate(masks)])).alias("p")).select("fingerprint", "p.*")
    sizes = keyed.groupBy("probe", "key").count().where("count > 1")
    full = materialize(sizes.where(F.col("count") > crowded), "crowded-keys")
    a = keyed
    if not full.isEmpty():
        packed = materialize(keyed.join(full, ["probe", "key"], "left_semi").select("fingerprint").distinct(), "crowded-fingerprints")
        a = keyed.join(full, ["probe", "key"], "left_anti")
    b = a.withColumnRenamed("fingerprint", "other")
    differ = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other")))
    pairs = a.join(b, (a["probe"] == b["probe"]) & (a["key"] == b["key"]) & (a["fingerprint"] < b["other"]) & (differ <= distance))
    links = pairs.select(F.col("fingerprint").alias("src"), F.col("other").alias("dst")).distinct()
    return links if full.isEmpty() else links.unionByName(_midpoint_links(packed, distance)).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id (smallest doc_id reachable)."""
    prints = materialize(with_fingerprint(docs, shingle_words), "fingerprints")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    links = near_links(distinct.select("fingerprint"), distance)
    groups = connected_components(distinct.select(F.col("fingerprint").alias("node")), links)
    labelled = distinct.join(groups, distinct["fingerprint"] == groups["node"])
    first = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_print = labelled.join(first, "component").select("fingerprint", "component_id")
    return prints.join(by_print, "fingerprint").select("doc_id", _hex(F.col("fingerprint")).alias("fingerprint"), "component_id")


def _hex(value: Column) -> Column:
    return F.lower(F.lpad(F.hex(value), 16, "0"))


#: Ids of dropped documents that are sent to every task, about 20 bytes each; beyond that the documents are shuffled once.
DROPPED_IDS = 2_000_000


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id, all columns unchanged.

    Rows without a doc_id cannot be told apart and all stay.  Of rows that repeat
    both id and text one stays.
    """
    groups = near_duplicate_groups(docs.where(F.col("doc_id").isNotNull()), shingle_words, distance)
    chosen = F.count_if(F.col("doc_id") == F.col("component_id"))
    # Most documents stay, so the ids to drop are the small side; rows repeating an id are settled apart.
    changed = materialize(groups.groupBy("doc_id").agg(chosen.alias("chosen")).where("chosen != 1"), "changed-documents")
    kept = join_small(docs, changed.select("doc_id"), ["doc_id"], "left_anti", max_rows=DROPPED_IDS)
    repeated = changed.where("chosen > 1").select("doc_id")
    if not repeated.isEmpty():
        kept = kept.unionByName(join_small(docs, repeated, ["doc_id"], "left_semi", max_rows=DROPPED_IDS).dropDuplicates(["doc_id", "text"]))
    return kept.select(*docs.columns)
