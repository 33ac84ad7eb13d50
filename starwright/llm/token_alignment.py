"""Which tokens of one tokenizer stand for which tokens of another.

Every text is encoded twice: by a byte-level BPE of the ``tokenizers`` library (A)
and by a ``sentencepiece`` model with byte fallback (B).  Both report the span of
each token.  These spans are coarse, as a token that ends inside a character gets
all of it (A) or nothing (B), so such ends are moved to the byte at which the
token's own bytes end.  Where tokens of A and B end at the same byte, a text is cut
into groups, the smallest pieces that both encode on their own.  Two tokens are
linked where their bytes overlap, and how often two ids are linked in the whole
corpus tells which id of A serves best for an id of B.

Both tokenizers start a token at a lone space between other characters.  A text is
therefore the sequence of its space-separated pieces.  Texts are encoded in blocks,
each different piece of a block once, and stored as the piece numbers of each
document with a dictionary of pieces and their tokens.  A block is one compressed
value, which Spark passes on without taking its arrays apart.  If a vocabulary joins
words (``joins_words``), texts are encoded whole.

Defined cases: a text is read with a space before it, as B reads it anyway; texts
that are null or empty, or that a tokenizer does not give back byte for byte, have
no tokens, zeros and an empty ``groups``; names of special tokens are plain text;
repeated rows count each time and get equal results; an empty table gives an
empty result; columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import ctypes
import math
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starwright.sources.workspace import materialize

#: Links of two ids whose counts are sent to every task at a time, 17 bytes each.
LINKS_AT_ONCE = 4_000_000
#: Characters in a block, unless one text is longer.
BLOCK_SIZE = 8 << 20

#: A link of two ids is kept as one number, A's id above B's.
_A_SHIFT = 32
_SUMS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
_LONE_SPACE = re.compile(r"(?<=[^\s▁]) (?=[^\s▁])")
_BARE = re.compile(r"[^\s▁](.*[^\s▁])?\Z", re.DOTALL)


def _byte_of_symbol() -> dict[str, int]:
    """The byte behind each character that byte-level vocabularies spell bytes with.

    Printable Latin-1 characters stand for themselves, other bytes for U+0100 onwards.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(rest)}


class TokenizerPair:
    """Both tokenizers with the bytes of every token."""

    def __init__(self, byte_bpe: str, piece_model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(byte_bpe)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        symbols = _byte_of_symbol()
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, n in self.a.get_vocab().items():
            self.a_bytes[n] = bytes(symbols[c] for c in token) if all(c in symbols for c in token) else token.encode()
        pieces = [self.b.id_to_piece(n) for n in range(len(self.b))]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(n) else p.replace("▁", " ").encode() for n, p in enumerate(pieces)]
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in side]) for side in (self.a_bytes, self.b_bytes))
        self.joins_words = any(re.search(r"\S ", x.decode("utf-8", "replace")) for x in self.a_bytes + self.b_bytes)
        # Each id as it stands in the text form of groups, before another one and at the end of its side.
        a, b = range(len(self.a_bytes)), range(len(self.b_bytes))
        self.words = [f"{n}," for n in a] + [f"{n}|" for n in a] + [f"{n}," for n in b] + [f"{n};" for n in b]
        self.word_sizes = np.array([len(w) for w in self.words])

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """Ids and end bytes of A's and B's tokens in space+text; None if the bytes of a side differ from it."""
        encoded = self.a.encode(" " + text, add_special_tokens=False)
        mapped = self.b.encode(text, return_type="offset_mapping", num_threads=1)
        data = (" " + text).encode()
        if b"".join(map(self.a_bytes.__getitem__, encoded.ids)) != data or b"".join(map(self.b_bytes.__getitem__, mapped["ids"])) != data:
            return None
        # Spans count characters.
        if len(data) == len(text) + 1:
            byte_at = np.arange(len(data) + 1)
        else:
            points = np.frombuffer((" " + text).encode("utf-32-le"), np.uint32)
            byte_at = np.concatenate([[0], np.cumsum(1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF))])
        a_ids, b_ids = np.array(encoded.ids, np.int64), np.array(mapped["ids"], np.int64)
        # A token of A that ends inside a character shares it with the next token.
        starts, ends = _spans(encoded.offsets)
        a_ends = _refined(byte_at[ends], np.append(starts[1:] < ends[:-1], False), self.a_sizes[a_ids])
        # B does not count the space in front, and only the last byte token of a character has a span.
        starts, ends = _spans(mapped["offsets"])
        b_ends = _refined(byte_at[ends + 1], starts == ends, self.b_sizes[b_ids])
        return a_ids, a_ends, b_ids, b_ends

    def align(self, pieces: list[str]) -> list[tuple]:
        """The pieces' numbers of A's and B's tokens, groups and links, sizes of their text forms, whether they are
        lost, then all links and text forms.  In one part, or in several if a piece is not given back byte for byte."""
        coded = self.encode(" ".join(pieces))
        if coded is None and len(pieces) > 1:
            half = len(pieces) // 2
            return self.align(pieces[:half]) + self.align(pieces[half:])
        if coded is None:
            nothing = np.zeros(1, np.int64)
            return [(nothing, nothing, nothing, nothing, nothing, nothing + 1, nothing[:0], "")]
        a_ids, a_ends, b_ids, b_ends = coded
        a_last, b_last = np.isin(a_ends, b_ends), np.isin(b_ends, a_ends)
        overlaps = np.union1d(a_ends, b_ends)
        links = (a_ids[np.searchsorted(a_ends, overlaps)] << _A_SHIFT) + b_ids[np.searchsorted(b_ends, overlaps)]
        # Tokens in the order of the text form: group by group, A's before B's.
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        words = np.empty(len(a_ids) + len(b_ids), np.int64)
        words[np.arange(len(a_ids)) + np.searchsorted(b_group, a_group)] = a_ids + a_last * len(self.a_bytes)
        words[np.arange(len(b_ids)) + np.searchsorted(a_group, b_group, "right")] = b_ids + b_last * len(self.b_bytes) + 2 * len(self.a_bytes)
        ends = np.cumsum([1 + len(p.encode()) for p in pieces])
        upto = [np.searchsorted(x, ends, "right") for x in (a_ends, b_ends, a_ends[a_last], overlaps)]
        sizes = np.cumsum(self.word_sizes[words])[upto[0] + upto[1] - 1]
        counts = [np.diff(x, prepend=0) for x in (*upto, sizes)]
        return [(*counts, np.zeros(len(pieces), np.int64), links, "".join(map(self.words.__getitem__, words.tolist())))]

    def align_all(self, pieces: list[str], at_once: int = 1 << 15) -> list[tuple]:
        """Any number of pieces, some at a time; see ``align``."""
        # Where a piece has white space at an end, its neighbours in a joined text could change its tokens.
        alone = np.array([self.joins_words or not _BARE.match(p) for p in pieces], bool)
        part = np.cumsum([len(p) + 1 for p in pieces]) // at_once
        cut = alone[1:] | alone[:-1] | (np.diff(part) > 0)
        ends = np.append(np.flatnonzero(cut) + 1, len(pieces)).tolist()
        return [x for start, end in zip([0, *ends], ends) for x in self.align(pieces[start:end])]


def _spans(offsets: list[tuple[int, int]]) -> np.ndarray:
    """Starts and ends."""
    return np.fromiter(chain.from_iterable(offsets), np.int64, 2 * len(offsets)).reshape(-1, 2).T


def _refined(coarse: np.ndarray, inside: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """End bytes of tokens: the coarse ones, and for tokens ending inside a character the bytes they add to the end before."""
    total = np.cumsum(sizes)
    last = np.maximum.accumulate(np.where(inside, -1, np.arange(len(coarse))))
    before = np.where(last < 0, 0, coarse[last] - total[last])
    return np.where(inside, before + total, coarse)


_PIECE = ["n_a", "n_b", "n_groups", "n_links"]
_BLOCK = ["doc_id", "n_pieces", "pieces", *_PIECE, "links", "groups"]


def _run_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums over consecutive runs of the given sizes."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


def _block(pair: TokenizerPair, ids: pa.Array, texts: list[str | None]) -> list[pa.Array]:
    """The documents' ids and piece numbers, and the dictionary of pieces."""
    number: defaultdict[str, int] = defaultdict()
    number.default_factory = number.__len__  # pieces are numbered as they come
    orders = []
    for text in texts:
        pieces = [] if not text else [text] if pair.joins_words else _LONE_SPACE.split(text)
        orders.append(np.fromiter(map(number.__getitem__, pieces), np.int32, len(pieces)))
    sizes, order = np.array([len(o) for o in orders], np.int64), np.concatenate([np.zeros(0, np.int32), *orders])
    if not number:
        columns, links, groups = np.zeros((6, 0), np.int64), np.zeros(0, np.int64), ""
    else:
        *columns, links, groups = zip(*pair.align_all(list(number)))
        columns, links, groups = [np.concatenate(c) for c in columns], np.concatenate(links), "".join(groups)
    *counts, text_sizes, lost = columns
    # A text with a piece that is not given back byte for byte has no tokens.
    whole = _run_sums(lost[order], sizes) == 0
    order, sizes = order[np.repeat(whole, sizes)], np.where(whole, sizes, 0)
    offsets = np.concatenate([[0], np.cumsum(text_sizes)]).astype(np.int32)
    texts = pa.StringArray.from_buffers(len(text_sizes), pa.py_buffer(offsets), pa.py_buffer(groups.encode()))
    return [ids, *(pa.array(x.astype(np.int32)) for x in (sizes, order, *counts)), pa.array(links), texts]


def encode(docs: DataFrame, byte_bpe_path: str, piece_model_path: str) -> DataFrame:
    """All documents encoded by both tokenizers, stored in blocks (see the module)."""
    with open(byte_bpe_path, encoding="utf-8") as file:
        byte_bpe = file.read()
    with open(piece_model_path, "rb") as file:
        piece_model = file.read()
    def blocks(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = TokenizerPair(byte_bpe, piece_model)
        for part in parts:
            ends = np.cumsum(pc.fill_null(pc.utf8_length(part["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
            start = 0
            while start < len(ends):
                before = ends[start - 1] if start else 0
                end = max(start + 1, int(np.searchsorted(ends, before + BLOCK_SIZE, "right")))
                columns = _block(pair, part["doc_id"][start:end], part["text"][start:end].to_pylist())
                yield pa.RecordBatch.from_pydict({"data": pa.array([_packed(columns)], pa.binary())})
                start = end
                del columns
                _give_back()
        del pair
        _give_back()  # later stages run in the same worker processes

    stored = materialize(docs.select("doc_id", "text").mapInArrow(blocks, "data binary"), "token-blocks")
    return stored.withColumn("block", F.monotonically_increasing_id())


def _give_back() -> None:
    """Returns freed memory to the system, which C's allocator otherwise keeps for a worker's next tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def _packed(columns: list[pa.Array]) -> bytes:
    """A block's columns, which differ in length, as one value in Arrow's compressed form."""
    lists = [pa.LargeListArray.from_arrays(pa.array([0, len(c)], pa.int64()), c) for c in columns]
    batch = pa.RecordBatch.from_arrays(lists, names=_BLOCK)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpacked(data: pa.BinaryScalar, names: list[str]) -> list[pa.Array]:
    """The named columns of a block."""
    options = pa.ipc.IpcReadOptions(included_fields=[_BLOCK.index(n) for n in names], use_threads=False)
    batch = pa.ipc.open_stream(data.as_buffer(), options=options).read_next_batch()
    return [batch[n][0].values for n in names]


def count_links(encoded: DataFrame) -> DataFrame:
    """How often two ids are linked in all documents: a_id, b_id, n, and ``best``.

    ``best`` marks the ids of A that an id of B is linked to most often.
    """

    def counted(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for data in part["data"]:
                pieces, n_links, links = (x.to_numpy() for x in _unpacked(data, ["pieces", "n_links", "links"]))
                times = np.repeat(np.bincount(pieces, minlength=len(n_links)), n_links)
                link, where = np.unique(links, return_inverse=True)
                yield pa.RecordBatch.from_pydict({"link": link, "n": np.bincount(where, times, len(link)).astype(np.int64)})

    parts = encoded.select("data").mapInArrow(counted, "link long, n long")
    ids = [F.shiftright("link", _A_SHIFT).alias("a_id"), F.col("link").bitwiseAND((1 << _A_SHIFT) - 1).alias("b_id")]
    total = parts.groupBy("link").agg(F.sum("n").alias("n")).select(*ids, "n")
    # A window holds the ids of A that one id of B is linked to, at most A's vocabulary.
    return total.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy("b_id")))


def _documents(encoded: DataFrame, kind: str, counts: DataFrame) -> DataFrame:
    """A row per document, whose id is of the given type.  ``n_best`` and ``count_sum`` cover the links in ``counts``, which is sent to every task."""
    link = F.shiftleft("a_id", _A_SHIFT) + F.col("b_id")
    table = counts.select(link.alias("link"), "n", "best").sort("link").toArrow()
    # An entry that no link has keeps the lookup simple where there are no counts.
    columns = [np.append(none, table[c].to_numpy()) for c, none in (("link", -1), ("n", 0), ("best", False))]
    shared = encoded.sparkSession.sparkContext.broadcast(columns)

    ddl = f"block long, place long, doc_id {kind}, {', '.join(c + ' long' for c in _SUMS)}, groups string"
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def documents(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = shared.value
        for part in parts:
            for row in range(len(part)):
                ids, texts, *numbers = _unpacked(part["data"][row], ["doc_id", "groups", "pieces", "n_pieces", "links", *_PIECE])
                pieces, n_pieces, links, *of_piece = (x.to_numpy() for x in numbers)
                n_links = of_piece[-1]
                at = np.searchsorted(known, links)
                at[at == len(known)] = 0
                hit = known[at] == links
                of_piece += [_run_sums(best[at] & hit, n_links), _run_sums(n[at] * hit, n_links)]
                ends = np.cumsum(n_pieces)
                for start in range(0, len(ends), 500):  # the text forms are several times as long as the texts
                    some = slice(start, start + 500)
                    first, last = ends[start] - n_pieces[start], ends[some][-1]
                    mine = pieces[first:last]
                    offsets = np.append(first, ends[some]) - first
                    groups = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), texts.take(pa.array(mine))), "")
                    columns = [np.full(len(groups), part["block"][row].as_py()), start + np.arange(len(groups)), ids[some]]
                    columns += [_run_sums(x[mine], n_pieces[some]) for x in of_piece] + [pc.utf8_rtrim(groups, ";")]
                    yield pa.RecordBatch.from_arrays([pa.array(c).cast(field.type) for c, field in zip(columns, schema)], schema=schema)
                _give_back()

    return encoded.mapInArrow(documents, ddl)


def align(docs: DataFrame, byte_bpe_path: str, piece_model_path: str, links_at_once: int = LINKS_AT_ONCE) -> DataFrame:
    """One row per document: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``: ids of A, then ids of B, group by group.
    ``n_best`` counts the links of an id of B to an id of A that it is linked to most
    in all documents; ``count_sum`` adds up the counts of all links.

    Counts are looked up ``links_at_once`` at a time.  Natural text with large
    vocabularies has more links than that; each further portion is one more pass
    over the stored blocks, whose sums are added by document.
    """
    encoded = encode(docs, byte_bpe_path, piece_model_path)
    links = materialize(count_links(encoded), "token-links")
    portions = max(1, math.ceil(links.count() / links_at_once))
    passes = [_documents(encoded, docs.schema["doc_id"].dataType.simpleString(), links.where(F.pmod(F.xxhash64("a_id", "b_id"), F.lit(portions)) == k)) for k in range(portions)]
    result = passes[0]
    if portions > 1:
        more = reduce(DataFrame.union, [p.select("block", "place", "n_best", "count_sum") for p in passes[1:]])
        more = more.groupBy("block", "place").agg(F.sum("n_best").alias("more_best"), F.sum("count_sum").alias("more_sum"))
        result = result.join(more, ["block", "place"])
        result = result.withColumns({"n_best": F.col("n_best") + F.col("more_best"), "count_sum": F.col("count_sum") + F.col("more_sum")})
    return result.select("doc_id", *_SUMS, "groups")
