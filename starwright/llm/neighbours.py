"""Nearest neighbours by inner product with a block matrix join.

Vectors are packed into blocks with an int8 copy of each: its components
rounded to 127 steps of the largest one.  Queries and candidates are dealt into
a grid: a task holds the query blocks of its row and lets the candidate blocks of
its column pass by.  The product of two blocks' int8 matrices estimates
all their inner products at once, and the lengths of the rounding errors
bound how far off each estimate can be.  Only pairs that can still be among a
query's nearest are computed again in double precision.  A task keeps the best
so far of every query it holds, and the tasks' lists are merged by rank.
The result is exact.

Defined cases: vectors that are null, empty, zero or hold null or non-finite
components take no part, nor do rows with a null id; ties go to the smaller id;
rows repeating an id are separate candidates but never neighbours of their own
id; with fewer candidates than asked for all are returned; empty tables give an
empty result; other columns are ignored.  All vectors have the same length.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from starwright.sources.workspace import materialize

QUERY_BLOCK, CANDIDATE_BLOCK = 512, 2048
#: Query blocks that one task holds at a time, at most.
BLOCKS_HELD = 32
#: Pairs whose exact products are computed at a time.
PAIRS_AT_ONCE = 1 << 16


def usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _blocks(vectors: DataFrame, size: int, number: type[np.floating]) -> DataFrame:
    """Stored blocks of up to ``size`` vectors: number, ids and components as bytes."""

    def packed(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for at in range(0, len(part), size):
                some = part.iloc[at : at + size]
                yield pd.DataFrame({"ids": [some["id"].to_numpy(np.int64).tobytes()], "vectors": [np.stack(some["vector"]).astype(number).tobytes()]})

    stored = materialize(vectors.mapInPandas(packed, "ids binary, vectors binary"), "vector-blocks")
    return stored.withColumn("block", F.monotonically_increasing_id())


class _Side:
    """A block's vectors with their int8 form, its scale, and the lengths that bound its error."""

    def __init__(self, ids: bytes, vectors: bytes, number: type[np.floating]):
        self.ids = np.frombuffer(ids, np.int64)
        self.stored = np.frombuffer(vectors, number).reshape(len(self.ids), -1)
        exact = self.stored.astype(np.float64)
        self.scale = np.abs(exact).max(axis=1) / 127
        codes = np.rint(exact / self.scale[:, None])
        rounded = codes * self.scale[:, None]
        self.length = np.linalg.norm(rounded, axis=1)
        self.error = np.linalg.norm(exact - rounded, axis=1)
        # Sums of products of int8 codes stay below 2**24, and so exact in single precision, up to 1,040 components.
        self.codes = codes.astype(np.float32 if codes.shape[1] <= 1040 else np.float64)


class _Best:
    """The nearest found so far of every query of a block, as one list sorted by query and rank."""

    def __init__(self, block: int, side: _Side, k: int):
        self.block, self.side, self.k = block, side, k
        self.row, self.score, self.id = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
        self.floor = np.full(len(side.ids), -np.inf)  # what a candidate must reach: the last score of a full list

    def meet(self, c: _Side) -> None:
        q, k = self.side, self.k
        estimate = (q.codes @ c.codes.T) * q.scale[:, None] * c.scale
        slack = q.length[:, None] * c.error + q.error[:, None] * (c.length + c.error)
        slack += 1e-12 * (q.length[:, None] * c.length + slack)
        own = q.ids[:, None] == c.ids
        floor = self.floor
        if len(c.ids) >= k and np.isneginf(floor).any():
            low = np.where(own, -np.inf, estimate - slack)
            floor = np.maximum(floor, np.partition(low, -k, axis=1)[:, -k])
        rows, near = np.nonzero((estimate + slack >= floor[:, None]) & ~own)
        for at in range(0, len(rows), PAIRS_AT_ONCE):
            row, other = rows[at : at + PAIRS_AT_ONCE], near[at : at + PAIRS_AT_ONCE]
            exact = (c.stored[other].astype(np.float64) * q.stored[row]).sum(axis=1)
            self._merge(row, exact, c.ids[other])

    def _merge(self, row: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        row, score, ids = np.append(self.row, row), np.append(self.score, score), np.append(self.id, ids)
        order = np.lexsort((ids, -score, row))
        row = row[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        kept = order[rank < self.k]
        self.floor[row[rank == self.k - 1]] = score[order[rank == self.k - 1]]
        self.row, self.score, self.id = row[rank < self.k], score[kept], ids[kept]

    def found(self) -> pd.DataFrame:
        return pd.DataFrame({"q_block": self.block, "q_row": self.row.astype(np.int32), "query_id": self.side.ids[self.row], "vec_id": self.id, "score": self.score})


def _grid(queries: int, candidates: int, tasks: int) -> tuple[int, int]:
    """Into how many parts to deal the blocks of queries and of candidates, so that each pair of parts is a task.

    Queries go to every part of the candidates and the reverse, so the smaller side is the one to copy more often.
    """
    across = min(candidates, max(1, round(sqrt(tasks * candidates / queries))))
    down = min(queries, max(ceil(tasks / across), ceil(queries / BLOCKS_HELD)))
    return down, across


def nearest(vectors: DataFrame, queries: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows of every row for which ``queries`` holds: query_id, rank, vec_id, score."""
    known = vectors.where(F.col(id_col).isNotNull() & usable(F.col(vector_col)))
    # Vectors stored in single precision travel in it, which loses nothing.
    single = isinstance(vectors.schema[vector_col].dataType.elementType, FloatType)
    kind, number = ("array<float>", np.float32) if single else ("array<double>", np.float64)
    pick = [F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast(kind).alias("vector")]
    candidates = _blocks(known.select(*pick), CANDIDATE_BLOCK, number)
    asked = _blocks(known.where(queries).select(*pick), QUERY_BLOCK, number)
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    down, across = _grid(max(1, asked.count()), max(1, candidates.count()), tasks)

    def dealt(blocks: DataFrame, parts: int) -> Column:
        return F.pmod(F.xxhash64("block"), F.lit(parts)).cast("int")

    every_row, every_column = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (down, across))
    asked = asked.select("*", F.lit(False).alias("candidate"), dealt(asked, down).alias("row"), every_column.alias("column"))
    candidates = candidates.select("*", F.lit(True).alias("candidate"), dealt(candidates, across).alias("column"), every_row.alias("row"))
    # Each task gets its queries first and then meets the candidates as they come, so it holds no more than the queries.
    cell = F.col("row") * across + F.col("column")
    tiles = asked.unionByName(candidates).repartitionById(down * across, cell.cast("int")).sortWithinPartitions("candidate")

    def search(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: list[_Best] = []
        for part in parts:
            for block in part.itertuples(index=False):
                side = _Side(block.ids, block.vectors, number)
                if not block.candidate:
                    best.append(_Best(block.block, side, k))
                    continue
                for some in best:
                    some.meet(side)
        for some in best:
            yield some.found()

    found = tiles.select("candidate", "block", "ids", "vectors").mapInPandas(search, "q_block long, q_row int, query_id long, vec_id long, score double")
    order = Window.partitionBy("q_block", "q_row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
