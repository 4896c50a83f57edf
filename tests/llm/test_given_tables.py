"""Corpus queries over whole test tables against brute-force versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from reelframe.llm import decontaminate, near_copies, neighbours, passages, warc


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def texts(spark, sf001):
    return {r.doc_id: words_of(r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()}


def windows(words: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, min(1, len(words))))]


def test_near_copy_classes(spark, sf001, texts):
    sets = {i: set(windows(w, 5)) for i, w in texts.items()}
    holders, pairs = defaultdict(list), Counter()
    for i in sorted(sets):
        for s in sets[i]:
            for j in holders[s]:
                pairs[j, i] += 1
            holders[s].append(i)
    root, links = {i: i for i in sets}, Counter()

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for (i, j), both in pairs.items():
        if both >= 0.8 * (len(sets[i]) + len(sets[j]) - both) - 1e-9:
            links.update([i, j])
            low, high = sorted((find(i), find(j)))
            root[high] = low
    found = {r.doc_id: (r.class_id, r.n_links) for r in near_copies.near_copy_classes(spark, sf001).collect()}
    assert found == {i: (find(i), links[i]) for i in sets}


def test_unrelated_texts_share_no_group(spark):
    # Any two of these made-up texts have half of their words in common, far less than the threshold.
    shared = " ".join(f"b{i}" for i in range(60))
    docs = spark.createDataFrame([(i, shared + "".join(f" x{i}_{j}" for j in range(56))) for i in range(2000)], "doc_id long, text string")
    sets = near_copies.shingle_sets(docs, "doc_id").select("set_id", "minhashes")
    met, _ = near_copies._meeting_sets(sets, near_copies.RECALL)
    assert near_copies.components(met, "groups").groupBy("root").count().where("count > 20").count() == 0


def test_many_near_copies_have_few_links(spark):
    # Made-up texts that differ in their last words only, in one large and several small groups.
    group = lambda i: 0 if i < 600 else i // 12
    rows = [(i, " ".join(f"g{group(i)}_{k}" for k in range(200)) + f" x{i} y{i}") for i in range(1200)]
    sets = near_copies.shingle_sets(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id").select("set_id", "minhashes")
    met, _ = near_copies._meeting_sets(sets, near_copies.RECALL)
    assert met.distinct().count() <= 4 * len(rows)
    assert near_copies.components(met, "groups").select("root").distinct().count() == len({group(i) for i in range(1200)})


def test_a_large_group_is_split_once_and_loses_no_link(spark, monkeypatch):
    # Made-up texts: copies of one text with one to six words changed, some of them far from all others.
    draw = random.Random(3)
    texts = []
    for i in range(400):
        changed = set(draw.sample(range(100), draw.randint(1, 6)))
        texts.append([f"x{i}y{k}" if k in changed else f"w{k}" for k in range(100)])
    split, rows = near_copies._split, []
    monkeypatch.setattr(near_copies, "_split", lambda nodes: (rows.append(nodes.count()), split(nodes))[1])
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: (r.class_id, r.n_links) for r in near_copies.near_copies(docs, "doc_id").collect()}

    sets = [set(windows(t, 5)) for t in texts]
    near = [[j for j, b in enumerate(sets) if j != i and len(a & b) >= 0.8 * len(a | b) - 1e-9] for i, a in enumerate(sets)]
    root = list(range(len(sets)))
    while (low := [min([root[i], *(root[j] for j in near[i])]) for i in range(len(sets))]) != root:
        root = low
    assert found == {i: (root[i], len(near[i])) for i in range(len(sets))}
    assert sum(rows[1:]) < len(texts)


def test_similar_sets_share_one_hub(spark):
    # A large group of sets that met in many places, each time around another one of them.
    met = [(i, hub) for i in range(500) for hub in {i, *(i * k % 97 for k in range(40))}] + [(1000, 1000), (1001, 1000)]
    links = near_copies._fewer_links(spark.createDataFrame(met, "id long, hub long"))
    assert links.count() <= 700
    assert {(r.id, r.root) for r in near_copies.components(links, "hubs").collect()} == {(i, 0) for i in range(500)} | {(1000, 1000), (1001, 1000)}


def test_a_common_passage_is_settled_where_it_lies():
    # One suffix of a thousand documents fills a whole range: only the first document depends on other ranges.
    keys, docs = np.zeros(1000, np.int64), np.arange(1000)
    shared, first = passages._shared_runs(keys, docs)
    everywhere = np.ones(1000, bool)
    assert passages._undecided(shared, first, docs, everywhere, everywhere).sum() == 1


def test_repeated_passages(spark, sf001, texts):
    holders = defaultdict(set)
    for i, words in texts.items():
        for w in windows(words, 50) if len(words) >= 50 else []:
            holders[w].add(i)
    want = {}
    for i, words in texts.items():
        hit = {k for at, w in enumerate(windows(words, 50)) if len(words) >= 50 and len(holders[w]) > 1 for k in range(at, at + 50)}
        later = {k for at, w in enumerate(windows(words, 50)) if len(words) >= 50 and min(holders[w]) < i for k in range(at, at + 50)}
        want[i] = (len(hit), len(later))
    assert {r.doc_id: (r.n_repeated, r.n_removable) for r in passages.repeated_passages(spark, sf001).collect()} == want


def test_contamination_report(spark, sf001, texts):
    items = defaultdict(set)
    for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect():
        for w in windows(words_of(r.text), 13):
            items[w].add(str(r.item_id))
    lengths = {len(w) for w in items}
    want = {}
    for i, words in texts.items():
        met = [(at, n, items[w]) for n in lengths for at in range(len(words) - n + 1) if (w := tuple(words[at : at + n])) in items]
        hit = {k for at, n, _ in met for k in range(at, at + n)}
        named = sorted(set().union(*(m[2] for m in met)))
        want[i] = (len(words), len(hit), len(named), hashlib.sha256(",".join(named).encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(words))
    found = decontaminate.contamination_report(spark, sf001).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in found} == want


@pytest.mark.parametrize("table", ["sf0.01", "sf0.1"])
def test_nearest_vectors_are_found(spark, data_root, table):
    rows = spark.read.parquet(f"{data_root}/{table}/embeddings.parquet").select("vec_id", "embedding").collect()
    ids, vectors = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    want = set()
    for at in np.flatnonzero(ids % 50 == 0):
        score = vectors @ vectors[at]
        score[at] = -2
        want |= {(ids[at], ids[j]) for j in np.lexsort((ids, -score))[:5]}
    found = {(r.query_id, r.vec_id) for r in neighbours.nearest_embeddings(spark, f"{data_root}/{table}").collect()}
    assert len(want & found) >= 0.9 * len(want)


def test_archived_pages(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet").collect()
    digest = {p.page_id: hashlib.sha256((p.html or "").encode()).hexdigest() for p in pages}
    first: dict[str, int] = {}
    for p in pages:
        if len((p.html or "").encode()) >= 100:
            first[digest[p.page_id]] = min(first.get(digest[p.page_id], p.page_id), p.page_id)
    again = {i: first[d] for i, d in digest.items() if first.get(d, i) != i}
    found = {r.page_id: tuple(r)[1:] for r in warc.archived_pages(spark, sf001).collect()}
    assert found == {p.page_id: (len((p.html or "").encode()), digest[p.page_id], "revisit" if p.page_id in again else "response", again.get(p.page_id)) for p in pages}
