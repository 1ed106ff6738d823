"""N-gram groups and benchmark passages against brute force, on small made-up texts."""

import random
import re
import weakref

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickpulse.llm import ngram_join
from clickpulse.llm.components import connected_components
from clickpulse.llm.decontamination import PassageAutomaton, benchmark_overlap, remove_benchmark_passages
from clickpulse.llm.ngram_join import find_links, ngram_jaccard_join


def ngrams(text, n):
    words = (text or "").encode().lower().split()
    size = min(n, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()


def groups(docs, n, percent):
    sets = [(i, ngrams(t, n)) for i, t in docs]
    label = {i: i for i, _ in docs}
    for i, a in sets:
        for j, b in sets:
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((label[i], label[j]))
                label = {k: low if v == high else v for k, v in label.items()}
    return {i: (len(s), label[i]) for i, s in sets}


@pytest.fixture(scope="module")
def near_copies():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    docs = [None, "", " \n", "one two", "One  TWO", "x"]
    for _ in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([4, 30, 120]))]
        for _ in range(rng.randint(1, 12)):
            words = list(base)
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            docs.append(" ".join(words))
    return list(enumerate(docs + docs[-5:]))


@pytest.mark.parametrize("block_ngrams", [1_000_000, 300])
def test_groups_equal_brute_force(spark, near_copies, block_ngrams):
    docs = spark.createDataFrame(near_copies, "doc_id long, text string")
    found = ngram_jaccard_join(docs, 4, 85, block_ngrams).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups(near_copies, 4, 85)


def test_searches_of_a_shared_passage_are_bounded(spark, monkeypatch):
    rng = random.Random(9)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    passage, docs = words(60), []
    for _ in range(60):  # pairs of near copies, all with the same passage
        own = words(40)
        docs += [" ".join(passage + own), " ".join(passage + own[:-1] + words(1))]
    docs = list(enumerate(docs + [" ".join(passage + words(40)) for _ in range(60)]))
    held = []

    def searched(members, percent, search=ngram_join._searched):
        sizes = members.groupBy("family", "block").agg(F.sum(F.length("grams") / 8).alias("ngrams"))
        held.extend(r.ngrams for r in sizes.collect())
        return search(members, percent)

    monkeypatch.setattr(ngram_join, "_searched", searched)
    found = ngram_jaccard_join(spark.createDataFrame(docs, "doc_id long, text string"), 4, 85, 2000).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups(docs, 4, 85)
    assert max(held) < 3 * 2000 < sum(len(ngrams(t, 4)) for _, t in docs) / 2


def test_join_of_odd_tables(spark):
    schema = "doc_id long, text string, component string, node int"
    assert ngram_jaccard_join(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b", "c", 1), (1, "a b", "c", 1), (1, "a b", "c", 1), (2, None, None, None)]
    found = ngram_jaccard_join(spark.createDataFrame(rows, schema)).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in found) == [("1", "1"), ("1", "1"), ("2", "2"), ("None", "None")]


def test_links_reach_over_shared_sets():
    sets = [np.arange(low, low + 100, dtype=np.uint64) for low in (0, 7, 14, 21, 500)]
    group = find_links(sets, 85)
    assert len({*group[:4].tolist()}) == 1 and group[4] != group[0]


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 99), (7, 7), (None, 3), (100, 99)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {tuple(r) for r in found} == {(i, 0) for i in range(1, 41)} | {(100, 99)}


def passages(docs, items, window):
    words = lambda t: re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").encode().lower())
    known = {}
    for name, text in items:
        item = words(text)
        size = min(window, len(item))
        for i in range(len(item) - size + 1 if item else 0):
            known.setdefault(tuple(item[i : i + size]), set()).add(str(name))
    out = {}
    for doc, text in docs:
        there, hit, names = words(text), set(), set()
        for size in {len(k) for k in known}:
            for i in range(len(there) - size + 1):
                if tuple(there[i : i + size]) in known:
                    hit.update(range(i, i + size))
                    names |= known[tuple(there[i : i + size])]
        out[doc] = (len(there), len(hit), sorted(names))
    return out


@pytest.mark.parametrize("chars", [1_000_000, 60])
def test_overlap_equals_brute_force(spark, chars):
    rng = random.Random(1)
    text = lambda n: " ".join(rng.choice("a b, C é".split()) for _ in range(n))
    docs = [(i, text(rng.randint(0, 50))) for i in range(150)] + [(200, None)]
    items = [(i, text(rng.choice([0, 2, 5, 9, 30]))) for i in range(12)] + [(3, "a c a c")]
    marked = benchmark_overlap(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), 4, chars
    )
    found = {r.doc_id: (r.n_words, sum(s.end - s.first for s in r.spans), r["items"]) for r in marked.collect()}
    assert found == passages(docs, items, 4)


def test_one_automaton_is_held_at_a_time(spark, monkeypatch):
    alive, held, build = weakref.WeakSet(), [], PassageAutomaton.__init__

    def counted(self, *args):
        alive.add(self)
        held.append(len(alive))
        build(self, *args)

    monkeypatch.setattr(PassageAutomaton, "__init__", counted)
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    items = spark.createDataFrame([(i, f"{w} x y z") for i, w in enumerate(["a b c", "d e f", "g h i", "k l m"])], "item_id long, text string")
    row = benchmark_overlap(docs, items, 3, 10).first()
    assert (row.n_words, [(s.first, s.end) for s in row.spans], row["items"]) == (6, [(0, 6)], ["0", "1"])
    assert len(held) > 2 and max(held) == 1


def test_passages_are_cut_and_copies_dropped(spark):
    docs = [(1, "é One two, three four! five six é", 7), (2, None, 7), (3, "two three four", 7), (4, "", 7)]
    items = spark.createDataFrame([("x", "TWO three four"), (None, None)], "item_id string, text string")
    left = remove_benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string, items int"), items, 3)
    assert [tuple(r) for r in left.orderBy("doc_id").collect()] == [(1, "é One ! five six é", 7), (2, None, 7), (4, "", 7)]
