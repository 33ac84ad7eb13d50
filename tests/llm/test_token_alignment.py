"""Token alignment against a plain reading of the decoded tokens.  All texts are made up."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from starwright.llm import token_alignment

BYTE_BPE, PIECE_MODEL = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
TEXTS = [
    "The quick brown fox can't jump over 12,345 lazy dogs.",
    "naïve café — “quoted”… ½ ﬁn é",
    "漢字かな交じり文 and 한국어 😀👩‍👩‍👧 mixed",
    "  leading, trailing  ",
    "tabs\tand\r\n\r\n  new lines \n end\n",
    "one\n two  three   four 　 five six  ",
    "<|endoftext|> <s> </s> <unk> <0x41>",
    "a\u0000b \u0007 ퟿\U000e0001",
    "a ▁ b ▁c d▁ e",
    "▁",
    " ",
    "\n",
    "",
    None,
    "x" * 3000,
    "0123456789 " * 400,
]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    alphabet = "abcdefgh  \n\t.,'é漢😀 "
    mixed = ["".join(rng.choices(alphabet, k=rng.randint(1, 200))) for _ in range(80)]
    return [(n, t, "unused") for n, t in enumerate(TEXTS + mixed + TEXTS[:3])] + [(None, TEXTS[0], "unused"), (0, TEXTS[0], "unused")]


def _tokens(a, b, a_bytes, text):
    """Ids with end bytes on both sides from the tokens' own bytes, encoding the text whole."""
    if not text:
        return None
    want = (" " + text).encode()
    sides = []
    for ids, spell in ((a.encode(" " + text, add_special_tokens=False).ids, a_bytes.__getitem__), (b.encode(text), None)):
        spell = spell or (lambda n: bytes([int(b.id_to_piece(n)[3:5], 16)]) if b.is_byte(n) else b.id_to_piece(n).replace("▁", " ").encode())
        joined, ends = b"", []
        for n in ids:
            joined += spell(n)
            ends.append(len(joined))
        if joined != want:
            return None
        sides.append(list(zip(ids, ends)))
    return sides


def _expected(rows):
    a = Tokenizer.from_file(BYTE_BPE)
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=PIECE_MODEL)
    symbols = token_alignment._byte_of_symbol()
    a_bytes = {n: bytes(symbols[c] for c in t) if all(c in symbols for c in t) else t.encode() for t, n in a.get_vocab().items()}
    out, links = [], []
    for doc_id, text, _ in rows:
        sides = _tokens(a, b, a_bytes, text)
        if sides is None:
            out.append([doc_id, 0, 0, 0, ""])
            links.append([])
            continue
        left, right = sides
        cuts = sorted({e for _, e in left} & {e for _, e in right})
        groups = []
        for start, end in zip([0, *cuts], cuts):
            groups.append("|".join(",".join(str(n) for n, e in side if start < e <= end) for side in (left, right)))
        out.append([doc_id, len(left), len(right), len(cuts), ";".join(groups)])
        starts = lambda side: [0] + [e for _, e in side]
        links.append([(x, y) for (x, xe), xs in zip(left, starts(left)) for (y, ye), ys in zip(right, starts(right)) if xs < ye and ys < xe])
    count = Counter(link for some in links for link in some)
    best = {}
    for (_, y), n in count.items():
        best[y] = max(best.get(y, 0), n)
    return [(*row[:4], len(some), sum(count[k] == best[k[1]] for k in some), sum(count[k] for k in some), row[4]) for row, some in zip(out, links)]


@pytest.mark.parametrize("links_at_once", [token_alignment.LINKS_AT_ONCE, 200])
def test_alignment_matches_decoded_tokens(spark, rows, links_at_once):
    docs = spark.createDataFrame(rows, "doc_id long, text string, block string").repartition(3)
    got = [tuple(r) for r in token_alignment.align(docs, BYTE_BPE, PIECE_MODEL, links_at_once=links_at_once).collect()]
    key = lambda r: (r[0] is None, r[0] or 0, r[1:])
    assert sorted(got, key=key) == sorted(_expected(rows), key=key)
    assert sum(r[1] > 0 for r in got) > 80


def test_no_documents(spark):
    for rows in ([], [(1, None), (2, "")]):
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        assert [tuple(r) for r in token_alignment.align(docs, BYTE_BPE, PIECE_MODEL).sort("doc_id").collect()] == [(n, 0, 0, 0, 0, 0, 0, "") for n, _ in rows]
