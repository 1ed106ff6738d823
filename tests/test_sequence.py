"""Dense per-file positions, slices and replay ranges against brute force."""

import itertools
import random

from pyspark.sql import functions as F

from clickpulse.operators.sequence import (
    file_row_counts,
    file_slice,
    overlapping_ranges,
    replay_ranges,
    rows_of_ranges,
    with_file_seq,
)


def _rows(n=40, seed=7):
    rnd = random.Random(seed)
    files = ["a.csv", "b.csv", "c.csv"]
    lines = rnd.sample(range(1000), n)
    return [(ln, rnd.choice(files)) for ln in lines]


def test_seq_is_dense_per_file_with_tiny_blocks(spark):
    data = _rows()
    df = spark.createDataFrame(data, "line_no long, source_file string")
    got = {r.line_no: r.seq for r in with_file_seq(df, block_rows=3).collect()}
    for f in {f for _, f in data}:
        ordered = sorted(ln for ln, g in data if g == f)
        assert [got[ln] for ln in ordered] == list(range(len(ordered)))


def _ten(spark):
    df = spark.createDataFrame([(i * 10, "f") for i in range(10)], "line_no long, source_file string")
    return with_file_seq(df, block_rows=4)


def test_slices(spark):
    ten = _ten(spark)

    def seqs(skip, limit):
        return sorted(r.seq for r in file_slice(ten, skip, limit).collect())

    assert seqs(3, 4) == [3, 4, 5, 6]
    assert seqs(8, 4) == [8, 9]
    assert seqs(0, 0) == list(range(10)) and seqs(0, None) == list(range(10))
    assert seqs(20, None) == []
    assert sorted(seqs(0, 4) + seqs(4, 4) + seqs(8, 4)) == list(range(10))


RUNS = [
    (0, "f", 3, 4, None),
    (1, "f", 8, 4, None),
    (2, "f", 0, 0, None),
    (3, "f", 20, None, None),
    (4, "g", 0, 5, None),
    (5, "f", 5, 3, None),
    (6, "f", 10, 1, None),
    (7, "f", 7, 1, None),
]


def _ranges(spark):
    runs = spark.createDataFrame(RUNS, "run_id long, source_file string, skip_rows long, limit_rows long, key_field string")
    rows = spark.createDataFrame([(i * 10, "f") for i in range(10)], "line_no long, source_file string")
    return rows, replay_ranges(runs, file_row_counts(rows))


def test_replay_ranges(spark):
    _, ranges = _ranges(spark)
    got = {r.run_id: (r.rows_sent, r.first_seq, r.last_seq, r.resume_at) for r in ranges.collect()}
    assert got[0] == (4, 3, 6, 7)
    assert got[1] == (2, 8, 9, 10)
    assert got[2] == (10, 0, 9, 10)
    assert got[3] == (0, None, None, 20)
    assert got[4] == (0, None, None, 0)
    assert got[6] == (0, None, None, 10)


def test_rows_stay_in_line_order_when_they_meet_ranges(spark):
    df = spark.createDataFrame([(f"f{i % 2}", i) for i in reversed(range(200))], "source_file string, line_no long").repartition(5)
    ranges = spark.createDataFrame(
        [(1, "f0", 99, 0, 99), (2, "f0", 50, 30, 79), (3, "f1", 1, 99, 99)],
        "run_id long, source_file string, rows_sent long, first_seq long, last_seq long",
    )
    sent = rows_of_ranges(with_file_seq(df, block_rows=8, in_order=True), ranges, block_rows=8).select("run_id", "line_no", "seq")
    found = [tuple(r) for r in sent.collect()]
    assert [line for _, line, _ in found] == sorted(line for _, line, _ in found)
    assert sorted(found) == [(1, 2 * s, s) for s in range(100)] + [(2, 2 * s, s) for s in range(30, 80)] + [(3, 199, 99)]
    plan = sent._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("rangepartitioning") == 1 and "SortMergeJoin" not in plan


def test_rows_of_ranges_match_brute_force(spark):
    rows, ranges = _ranges(spark)
    seq = with_file_seq(rows, block_rows=3)
    got = sorted((r.run_id, r.seq) for r in rows_of_ranges(seq, ranges, block_rows=3).collect())
    expected = []
    for r in ranges.collect():
        if r.rows_sent:
            expected += [(r.run_id, s) for s in range(r.first_seq, r.last_seq + 1)]
    assert got == sorted(expected)


def test_overlaps_match_brute_force(spark):
    rnd = random.Random(3)
    runs = [(i, rnd.choice(["f", "g"]), rnd.randrange(0, 30), rnd.choice([None, 0, 1, 3, 7, 12]), None) for i in range(25)]
    runs_df = spark.createDataFrame(runs, "run_id long, source_file string, skip_rows long, limit_rows long, key_field string")
    rows = spark.createDataFrame([(i, "f") for i in range(25)] + [(100 + i, "g") for i in range(18)], "line_no long, source_file string")
    ranges = replay_ranges(runs_df, file_row_counts(rows))
    got = sorted(tuple(r) for r in overlapping_ranges(ranges).collect())
    spans = {r.run_id: (r.source_file, r.first_seq, r.last_seq) for r in ranges.collect() if r.rows_sent}
    expected = []
    for a, b in itertools.combinations(sorted(spans), 2):
        fa, la, ha = spans[a]
        fb, lb, hb = spans[b]
        shared = min(ha, hb) - max(la, lb) + 1
        if fa == fb and shared > 0:
            expected.append((a, b, shared))
    assert got == sorted(expected)
    assert expected  # the random runs do overlap
