"""Fingerprints, and the search for near ones against a comparison of all pairs."""

import numpy as np
import pyarrow as pa
import pytest

from clickpulse.llm import simhash
from clickpulse.llm.simhash import RADIUS, near_duplicate_classes, with_fingerprints


def brute_force(prints):
    """Smallest id that near fingerprints lead to, for rows (id, two halves)."""
    label = {i: i for i, _ in prints}
    for i, a in prints:
        for j, b in prints:
            if sum(((x ^ y) & (2**64 - 1)).bit_count() for x, y in zip(a, b)) <= RADIUS:
                low, high = sorted((label[i], label[j]))
                label = {k: low if v == high else v for k, v in label.items()}
    return label


@pytest.fixture(scope="module")
def prints():
    rng = np.random.default_rng(2)
    rows = []
    for _ in range(12):
        base = rng.integers(-(2**63), 2**63, 2)
        for flips in rng.integers(0, 16, rng.choice([1, 3, 15])):
            bits = np.unpackbits(base.view(np.uint8))
            bits[rng.choice(128, flips, replace=False)] ^= 1
            rows.append(np.packbits(bits).view(np.int64).tolist())
    rows += rows[:5]  # exact copies
    return [(int(i), r) for i, r in zip(rng.permutation(len(rows)), rows)]


@pytest.mark.parametrize("part, sample", [(2, 1), (simhash.PART, simhash.SAMPLE)])
def test_classes_equal_those_of_all_pairs(spark, prints, monkeypatch, part, sample):
    monkeypatch.setattr(simhash, "PART", part)
    monkeypatch.setattr(simhash, "SAMPLE", sample)
    rows = spark.createDataFrame(prints, "doc_id long, fingerprint array<long>")
    found = {r.doc_id: r.component_id for r in near_duplicate_classes(rows).collect()}
    want = brute_force(prints)
    assert found == want and 12 <= len(set(want.values())) < len(want)


def test_texts(spark):
    words = [f"word{i}" for i in range(400)]
    texts = [
        None, "", " \n", " ".join(words), " ".join(words).upper(), " ".join(words[:390] + ["other"] * 10),
        " ".join(f"else{i}" for i in range(400)), "long " * 1_000_000 + "end",
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    rows = with_fingerprints(docs, {"text": "print"}, ["doc_id", "fingerprint"])
    assert rows.columns == ["doc_id", "fingerprint", "print"]
    found = {r.doc_id: np.array(r.print) for r in rows.collect()}
    bits = {i: int(np.bitwise_count((found[3] ^ found[i]).view(np.uint64)).sum()) for i in found}
    assert len(found) == len(texts) and all((found[i] == 0).all() for i in range(3))
    assert bits[4] == 0 and 0 < bits[5] < 20 and 40 < bits[6] < 90


def test_no_fingerprints(spark):
    assert near_duplicate_classes(spark.createDataFrame([], "doc_id long, fingerprint array<long>")).isEmpty()


def test_a_fingerprint_is_sent_once_for_each_table(spark, prints, monkeypatch):
    monkeypatch.setattr(simhash, "_links", lambda batches: (pa.record_batch({"a": b.column("entry"), "b": b.column("node")}) for b in batches))
    rows = spark.createDataFrame(prints, "node long, fingerprint array<long>")
    assert simhash.near_fingerprints(rows).count() == len(prints) * (len(simhash.BLOCKS) - 1)
