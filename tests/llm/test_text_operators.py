"""Text operators against brute force, held-out accuracy and defined odd cases.  All texts are made up."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from starwright.llm import decontaminate, html_text, language_id, line_dedup, mixing, neighbours, queries, sharding, simhash, substring_dedup, url_rules
from starwright.llm.labelled_pages import LABELLED_PAGES

DOCS = "doc_id long, text string, lang string, source string, slot int, hash string"


def _words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus():
    """Made-up documents with copies, near copies, shared passages, odd white space, nulls and one long text."""
    rng = random.Random(5)
    shared, lines = _words(rng, 60), "\n".join(_words(rng, 6) for _ in range(30))
    texts = [_words(rng, rng.randint(1, 150)) for _ in range(60)]
    texts += [texts[3], texts[3], texts[5] + " more", f"{_words(rng, 9)} {shared} {_words(rng, 7)}", f"{shared}\t\n {_words(rng, 30)}"]
    texts += [f"{_words(rng, 5)}\n{lines}\n{_words(rng, 5)}", f"{lines}\n{_words(rng, 4)}", "a " * 90, "", None, "  \n ", "Ünï çödé", _words(rng, 20_000), shared]
    return [(n, t, None if n % 7 == 0 else "xy"[n % 2], None if n % 5 == 0 else f"s{n % 3}", n, "x") for n, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return spark.createDataFrame(corpus, DOCS).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_repeated_passages_match_brute_force(docs, corpus):
    seen, want = {}, {}
    for n, text, *_ in corpus:
        words = (text or "").split()
        keep = [True] * len(words)
        for at in range(len(words) - 19):
            if seen.setdefault(tuple(words[at : at + 20]), (n, at)) != (n, at):
                keep[at : at + 20] = [False] * 20
        want[n] = (" ".join(w for w, k in zip(words, keep) if k), len(words), keep.count(False))
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in substring_dedup.drop_repeated_passages(docs).collect()}
    assert got == want


def test_line_chunks_keep_first_occurrence_only(docs, corpus):
    got = {r.doc_id: r for r in line_dedup.drop_repeated_chunks(docs).collect()}
    texts = {n: t for n, t, *_ in corpus}
    assert got.keys() == texts.keys()
    shrunk = {n for n, r in got.items() if r.n_removed}
    assert 66 in shrunk and 65 not in shrunk
    for n, r in got.items():
        if n not in shrunk:
            assert r.text == texts[n]
        else:
            lines = texts[n].split("\n")
            assert r.n_lines == len(lines) and len(r.text.split("\n") if r.text else []) == len(lines) - r.n_removed
            # What was removed stands in an earlier document, and nothing else was lost.
            gone = Counter(lines) - Counter(r.text.split("\n"))
            assert all(any(line in (texts[m] or "") for m in range(n)) for line in gone)


def test_short_shared_runs_are_removed_between_unlike_lines(spark):
    """Made-up texts: shared runs of one to eight lines, some with blank lines, each between lines of its own."""
    rng = random.Random(8)
    runs = [[_words(rng, 5) for _ in range(n)] for n in (1, 2, 2, 3, 3, 4, 5, 6, 8) for _ in range(4)]
    runs += [[_words(rng, 5), "", _words(rng, 5)], ["", _words(rng, 5), "", ""]]
    own = lambda: [_words(rng, 5) for _ in range(rng.randint(1, 3))]
    texts = [[*own(), *run, *own(), *rng.choice(runs), *own()] for _ in range(3) for run in runs]
    seen, want = {}, {}
    for n, lines in enumerate(texts):
        worded = [i for i, line in enumerate(lines) if line.strip()]
        gone = set()
        for a, b in zip(worded, worded[1:]):
            if seen.setdefault(tuple(lines[a : b + 1]), (n, a)) != (n, a):
                gone.update(range(a, b + 1))
        want[n] = ("\n".join(line for i, line in enumerate(lines) if i not in gone), len(lines), len(gone))
    made = spark.createDataFrame([(n, "\n".join(lines)) for n, lines in enumerate(texts)], "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in line_dedup.drop_repeated_chunks(made).collect()}
    assert got == want
    # Every run of two lines or more is gone from its second and third text.
    assert all(run[0] not in got[n][0] for k, run in enumerate(runs[4:-2], 4) for n in (k + len(runs), k + 2 * len(runs)))


def test_fingerprints_and_groups_match_brute_force(docs, corpus):
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    for n, text, *_ in corpus:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        assert got[n][0] == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    for n, (mine, group) in got.items():
        reach, todo = {n}, [n]
        while todo:
            at = todo.pop()
            new = {m for m, (other, _) in got.items() if (got[at][0] ^ other).bit_count() <= 3} - reach
            reach |= new
            todo += new
        assert group == min(reach)


def test_one_document_of_each_group_stays(spark):
    # Made-up rows: copies, a repeated row, one id with two texts, and rows without an id.
    rows = [(1, "one two three four"), (2, "one two three four"), (3, "five six seven"), (3, "five six seven"), (3, "eight nine ten"), (None, "lone text here"), (None, "five six seven")]
    table = spark.createDataFrame([(i, t, n, "x") for n, (i, t) in enumerate(rows)], "doc_id long, text string, count int, fingerprint string")
    kept = simhash.keep_one_per_group(table)
    assert kept.columns == table.columns
    assert sorted(((r.doc_id or 0, r.text) for r in kept.collect())) == sorted((i or 0, t) for i, t in {*rows[:1], *rows[2:]})


def test_crowded_keys_link_the_same_fingerprints(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(-(2**62), 2**62, 4)
    prints = sorted({int(c) ^ sum(1 << int(b) for b in rng.choice(62, rng.integers(0, 4), replace=False)) for c in centres for _ in range(12)})
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")

    def groups(links):
        owner = {p: p for p in prints}
        for _ in prints:
            for a, b in links:
                owner[a] = owner[b] = min(owner[a], owner[b])
        return owner

    want = [(a, b) for a in prints for b in prints if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3]
    assert sorted(map(tuple, simhash.near_links(df).collect())) == sorted(want)
    crowded = [tuple(r) for r in simhash.near_links(df, crowded=3).collect()]
    assert all(((a ^ b) & (2**64 - 1)).bit_count() <= 3 for a, b in crowded) and groups(crowded) == groups(want)


def test_thresholds_cover_every_pair_and_follow_size():
    together = np.full((64, 64), 250.0) + np.diag(np.full(64, 250.0))
    small, large = simhash.allocate(1000, together), simhash.allocate(10**9, together * 10**6)
    for plan in (small, large):
        assert sorted(b for part in plan.parts for b in part) == list(range(64))
        assert sum(t + 1 for t in plan.thresholds) == 4
    assert len(large.masks()) > len(small.masks())


def test_nearest_vectors_are_exact(spark):
    rng = np.random.default_rng(2)
    rows = [(n, v.tolist(), n) for n, v in enumerate(rng.standard_normal((300, 8)))]
    rows += [(300 + n, rows[0][1], 0) for n in range(40)] + [(400, None, 0), (401, [0.0] * 8, 0), (402, [float("nan")] * 8, 0), (403, [None] + [1.0] * 7, 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int").repartition(4)
    got = defaultdict(list)
    for r in neighbours.nearest(df, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    known = {n: np.array(v) for n, v, _ in rows if n < 400}
    assert got.keys() == {n for n in known if n % 20 == 0}
    for q, found in got.items():
        assert found == sorted((n for n in known if n != q), key=lambda n: (-(known[n] * known[q]).sum(), n))[:20]
    assert neighbours.nearest(df.where("vec_id < 0"), F.lit(True)).count() == 0
    assert neighbours.nearest(df.where("vec_id < 3"), F.lit(True)).count() == 6


def test_nearest_vectors_send_no_copies_through_the_driver(spark):
    # Made-up vectors; equal ones make ties, and 3,000 rows make several blocks on both sides.
    rows = [(n, np.random.default_rng(n % 1500).standard_normal(6).tolist()) for n in range(3000)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    near = neighbours.nearest(df, F.col("vec_id") % 2 == 0, k=5)
    assert "Broadcast" not in near._jdf.queryExecution().toString()
    vectors = np.array([v for _, v in rows], np.float32).astype(float)
    found = defaultdict(list)
    for r in near.orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    assert len(found) == 1500
    for q in range(0, 3000, 100):
        scores = (vectors * vectors[q]).sum(axis=1)
        assert found[q] == [(n, scores[n]) for n in sorted((n for n in range(3000) if n != q), key=lambda n: (-scores[n], n))[:5]]


def test_benchmark_items_are_found_whole_or_nearly(spark):
    rng = random.Random(9)
    items = [(n, f"{_words(rng, 25)}? {_words(rng, 6)}.", "x") for n in range(150)] + [(150, None, "x"), (151, "", "x")]
    near = items[7][1].split()
    near[2] = "changed"
    texts = [_words(rng, 400) for _ in range(20)] + [f"{_words(rng, 300)} {items[4][1].upper()} {_words(rng, 90)}", " ".join(near), " ".join(items[9][1].split()[:14]), None, ""]
    docs = spark.createDataFrame([(n, t, 0.5) for n, t in enumerate(texts)], "doc_id long, text string, score double")
    bench = spark.createDataFrame(items, "item_id long, text string, doc_id string")
    for per_pass in (50_000, 60):
        found = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, bench, items_per_pass=per_pass).collect()}
        assert found == {(20, 4), (21, 7)}
    assert sorted(r.doc_id for r in decontaminate.drop_leaking(docs, bench).collect()) == [*range(20), 22, 23, 24]
    assert decontaminate.find_leaks(docs, bench.limit(0)).count() == 0


def test_index_search_equals_full_scoring():
    rng = random.Random(4)
    words = [_words(rng, 1) for _ in range(60)]
    entries = [(n, np.zeros(1), np.zeros(1), {zlib.crc32(w.encode()): rng.random() for w in rng.sample(words, 12)}) for n in range(300)]
    index = decontaminate.ItemIndex(entries)
    for _ in range(20):
        terms = rng.sample(range(len(index.terms)), 25)
        picked = {int(index.terms[t]) for t in terms}
        scores = {n: sum(w for t, w in e[3].items() if t in picked) / sum(e[3].values()) for n, e in enumerate(entries)}
        assert dict(index.search(terms, 0.6)) == pytest.approx({n: s for n, s in scores.items() if s >= 0.6})


def test_language_model_learns_and_rejects(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.train(docs.where(~held_out))
    told = language_id.identify(docs.where(held_out), model).join(docs, "doc_id").where("lang is not null and lang_pred != 'und' and length(text) > 100")
    right, all_rows = told.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count(F.lit(1))).first()
    assert right / all_rows > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 + 34"), (4, "x")], "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in language_id.identify(odd, model).collect()}
    assert [got[n] for n in (1, 2, 3)] == ["und"] * 3 and got[4] in model.languages
    assert language_id.train(odd.withColumn("lang", F.lit(None).cast("string"))) is None


def test_shards_are_contiguous_balanced_and_agree(docs, corpus, nothing):
    rows = sorted((r for r in sharding.shard_by_bytes(docs).collect()), key=lambda r: r.doc_id)
    assert [r.size for r in rows] == [len((t or "").encode()) + 1 for _, t, *_ in corpus]
    assert [r.text_crc32 for r in rows] == [zlib.crc32((t or "").encode()) for _, t, *_ in corpus]
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    for shard in {r.shard for r in rows}:
        assert [r.slot for r in rows if r.shard == shard] == list(range(sum(r.shard == shard for r in rows)))
    with_column = sharding.with_shard(docs)
    assert {r.doc_id: r.shard for r in with_column.collect()} == {r.doc_id: r.shard for r in rows}
    assert with_column.columns == [*docs.columns, "shard"]
    assert sharding.shard_by_bytes(nothing).count() == 0 and sharding.with_shard(nothing).count() == 0


def test_source_targets_share_the_excess(spark):
    sizes = {"a": 100, "b": 1000, "c": 4000, None: 50, "d": 0}
    df = spark.createDataFrame(list(sizes.items()), "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(df).collect()}
    weights = dict(zip(sorted((s for s in sizes if s), key=str) + [None], [5, 2, 1, 5, 2]))
    left, want = 1.5 * sum(sizes.values()), {}
    while True:
        open_sources = [s for s in sizes if s not in want]
        level = (left - sum(want.values())) / sum(weights[s] for s in open_sources)
        over = [s for s in open_sources if level * weights[s] > 2 * sizes[s]]
        want |= {s: 2.0 * sizes[s] for s in over}
        if not over:
            break
    assert got == pytest.approx(want | {s: level * weights[s] for s in sizes if s not in want})


def test_mix_meets_targets_and_copies_documents(spark, nothing):
    rng = random.Random(1)
    rows = [(n, _words(rng, rng.randint(0, 30)), None, None if n % 9 == 0 else f"s{n % 4}", 0, "") for n in range(2000)]
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    report = {r.doc_id: r for r in mixing.mix_report(docs).collect()}
    taken, target = Counter(), {}
    for n, text, _, source, *_ in rows:
        assert report[n].size == len(text.split()) and report[n].taken <= 2 * report[n].size
        taken[source] += report[n].taken
        target[source] = report[n].target
    assert all(abs(taken[s] - target[s]) <= 30 for s in target)
    copies = Counter(r.doc_id for r in mixing.mix_sources(docs).collect())
    assert all(copies[n] * r.size == r.taken for n, r in report.items())
    assert mixing.mix_report(nothing).count() == 0 and mixing.mix_sources(nothing).count() == 0


def test_mix_prefers_long_documents(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "source", F.octet_length("text").alias("bytes"))
    taken = queries.source_mix(spark, medium).where("size > 0").join(docs, "doc_id").withColumn("copies", F.col("taken") / F.col("size"))
    taken = taken.withColumn("more", F.col("copies") - F.floor(F.col("target") / F.col("source_size")))
    open_sources = taken.where("target % source_size != 0")
    short, long = (open_sources.where(c).agg(F.avg("more")).first()[0] for c in ("bytes < 1000", "bytes > 4000"))
    assert long > short + 0.15


def test_url_rules(spark):
    urls = ["https://A.Example.org/es/1?x", "http://example.org/en/12", "http://example.org/en/2", "http://notexample.com/de/1", "http://com.net/de/1", "nowhere", None, "http://x.com#/de/"]
    pages = spark.createDataFrame([(n, u, "p") for n, u in enumerate(urls)], "page_id long, url string, path string")
    rules = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("block", "com/de/")]
    spam = [(f"http://{'pills' if n % 2 else 'shop'}.net/p/{n}", bool(n % 2)) for n in range(100)]
    labels = spark.createDataFrame(spam, "url string, bad boolean")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, labels, rules).collect()}
    assert got[0] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert [got[n][2] for n in range(1, 8)] == ["example.org/en/1", "org/", "com/de/", None, None, None, None]
    assert got[5][:2] == got[6][:2] == ("", "") and got[7][:2] == ("x.com", "") and got[6][3] == "allow"
    more = spark.createDataFrame([(1, "https://pills.net/p/777"), (2, "https://shop.net/p/777")], "page_id long, url string")
    assert {r.page_id: r.verdict for r in url_rules.judge_urls(more, labels, rules).collect()} == {1: "block", 2: "allow"}
    assert {r.verdict for r in url_rules.judge_urls(more, labels.limit(0), rules).collect()} == {"allow"}


def test_page_texts(spark):
    weights = html_text.trained_weights()
    for page in LABELLED_PAGES:
        nodes, blocks = html_text.read_page(page)
        labels = []
        for n in nodes:
            labels.append(n.main if n.main is not None else n.parent >= 0 and labels[n.parent])
        assert html_text.main_text(page, weights) == "\n\n".join(t for n, t in blocks if labels[n])
    page = "<nav><a href='/'>Home</a></nav><article><h1>A &amp; B</h1><p>one<br>two <b>th</b>ree<p>x &lt; y<script>var t='</p>';</script></article><footer>f</footer><p cut"
    pages = spark.createDataFrame([(1, None, page), (2, "u", None), (3, "u", "")], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.extract_main_text(pages).collect()}
    assert got == {1: "A & B\n\none two three\n\nx < y", 2: "", 3: ""}


def test_messages_give_exact_marginals():
    rng = random.Random(8)
    parents = [-1, 0, 0, 1, 1, 2]
    scores, pair = [rng.uniform(-2, 2) for _ in parents], tuple(rng.uniform(-1, 1) for _ in range(4))
    total, on = 0.0, [0.0] * len(parents)
    for labels in np.ndindex(*[2] * len(parents)):
        weight = np.exp(sum(s for s, x in zip(scores, labels) if x) + sum(pair[2 * labels[p] + labels[k]] for k, p in enumerate(parents) if k))
        total += weight
        on = [a + weight * x for a, x in zip(on, labels)]
    odds, _ = html_text.marginals(parents, scores, pair)
    assert [1 / (1 + np.exp(-o)) for o in odds] == pytest.approx([a / total for a in on])


def test_empty_tables(nothing):
    for operator in (line_dedup.drop_repeated_chunks, substring_dedup.drop_repeated_passages, simhash.near_duplicate_groups, simhash.keep_one_per_group):
        assert operator(nothing).count() == 0
    assert language_id.identify(nothing, language_id.train(nothing)).count() == 0
