"""Join documents whose word n-gram sets have a high Jaccard similarity.

Two documents link when their sets of word n-grams overlap by at least
``percent`` per cent of their union; the result names the group that a
document reaches over such links. Three steps find every link without
comparing all pairs:

1. Equal sets fall together by digest, so exact copies cost one comparison.
2. Min-hash bands put the rest into families; documents of two families share
   no band. A pair at 85 % similarity misses all 40 bands of five hashes with a
   probability below 1e-10.
3. Inside a family a T-occurrence search finds the links exactly. The inverted
   lists of a document's n-grams are divided: the short ones are merged with a
   heap, which must meet every partner at least once, and the long ones are
   probed by binary search for the candidates so found.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.components import connected_components, stored
from clickpulse.llm.words import WHITE_SPACE, hashed_words, mix, slices, small_batches
from clickpulse.sources.tables import table_path

BANDS, BAND_HASHES = 40, 5

# N-grams in the documents of one search; a larger family is searched in several blocks.
BLOCK_NGRAMS = 1_000_000

# About so many documents are in every block of a large family, which ties the blocks' groups together.
PIVOTS = 16

# Slots of the filter that keeps documents without a possible partner out of the second pass.
FILTER_SLOTS = 1 << 22

_rng = np.random.default_rng(7)
_PLACE = _rng.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MULTIPLY = _rng.integers(1, 2**31, BANDS * BAND_HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_FLIP = _rng.integers(1, 2**32, BANDS * BAND_HASHES, dtype=np.uint32)


def ngram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Each text's sorted distinct word n-gram hashes; a shorter text is one n-gram, one without words has none."""
    words, at = hashed_words(texts, WHITE_SPACE)
    out = []
    for low, high in zip(at[:-1].tolist(), at[1:].tolist()):
        size = min(n, high - low)
        if not size:
            out.append(words[:0])
            continue
        count = high - low - size + 1
        sums = np.full(count, size, dtype=np.uint64)
        for k in range(size):
            sums += words[low + k : low + k + count] * _PLACE[k]
        out.append(np.unique(mix(sums)))
    return out


def _band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """Min-hash band keys, one row of BANDS for every non-empty set."""
    flat = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    keys = np.zeros((BANDS, len(sets)), dtype=np.uint64)
    for i in range(BANDS * BAND_HASHES):
        least = np.minimum.reduceat((flat ^ _FLIP[i]) * _MULTIPLY[i], starts)
        keys[i // BAND_HASHES] = mix(keys[i // BAND_HASHES] + least + np.uint64(i // BAND_HASHES + 1))
    return keys.T


def _signatures(docs: DataFrame, n: int) -> DataFrame:
    """Per row of (doc_id, text): set size, digest of the set, its first half as a node number, and band keys."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = ngram_sets(batch.column("text"), n)
            digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
            sizes = np.array([len(s) for s in sets], dtype=np.int64)
            full = [s for s in sets if len(s)]
            keys = _band_keys(full).reshape(-1).view(np.int64) if full else np.zeros(0, np.int64)
            ends = np.concatenate([[0], np.cumsum((sizes > 0) * BANDS)]).astype(np.int32)
            yield pa.record_batch(
                [
                    batch.column("doc_id"),
                    pa.array(sizes),
                    pa.array(digests, pa.binary()),
                    pa.array(np.frombuffer(b"".join(digests), dtype=np.int64)[::2]),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(keys)),
                ],
                ["doc_id", "n_shingles", "digest", "node", "bands"],
            )

    return docs.mapInArrow(sign, "doc_id long, n_shingles long, digest binary, node long, bands array<long>")


def find_links(sets: list[np.ndarray], percent: int, queries: np.ndarray | None = None) -> np.ndarray:
    """Group number of every set, where sets link at a Jaccard similarity of ``percent`` or more.

    ``queries`` marks the sets to search for; all, by default. Sets that are
    already in one group need no comparison, so when all are searched for,
    those in the group of the most central set are passed over.
    """
    grams = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    firsts = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    lasts = np.append(firsts[1:], len(grams))
    distinct, lengths = grams[firsts], lasts - firsts
    sizes = np.array([len(s) for s in sets])
    lists = [np.searchsorted(distinct, s) for s in sets]
    group = np.arange(len(sets))
    wanted = np.arange(len(sets)) if queries is None else np.flatnonzero(queries)
    whole = len(wanted) == len(sets)
    central = max(wanted.tolist(), key=lambda q: int(lengths[lists[q]].sum()), default=0)
    for q in [central, *wanted.tolist()]:
        if whole and q != central and group[q] == group[central]:
            continue
        size = sizes[q]
        least = -(-percent * size // 100)  # overlap with any partner
        by_length = lists[q][np.argsort(lengths[lists[q]], kind="stable")]
        short, long = by_length[: size - least + 1], by_length[size - least + 1 :]
        counts: dict[int, int] = {}
        for doc in heapq.merge(*(owner[firsts[i] : lasts[i]].tolist() for i in short)):
            counts[doc] = counts.get(doc, 0) + 1
        found = np.fromiter(counts, dtype=np.int64, count=len(counts))
        overlap = np.fromiter(counts.values(), dtype=np.int64, count=len(counts))
        # 100 * overlap >= percent * union, solved for the overlap
        needed = -(-percent * (size + sizes[found]) // (100 + percent))
        left = len(long)
        keep = (group[found] != group[q]) & (overlap + left >= needed)
        found, overlap, needed = found[keep], overlap[keep], needed[keep]
        for i in long:
            if not len(found):
                break
            docs = owner[firsts[i] : lasts[i]]
            at = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
            overlap = overlap + (docs[at] == found)
            left -= 1
            if left % 16 == 0:
                keep = overlap + left >= needed
                found, overlap, needed = found[keep], overlap[keep], needed[keep]
        linked = np.unique(group[found[overlap >= needed]])
        if len(linked):
            group[np.isin(group, linked)] = group[q]
    return group


def _searched(members: DataFrame, percent: int) -> DataFrame:
    """Run ``find_links`` on every (family, block) of rows (family, block, doc_id, query, grams).

    Returns ``a`` and ``b``: a document and the smallest one of its group in the block.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows = None, []

        def links() -> Iterator[pa.RecordBatch]:
            if len(rows) > 1:
                group = find_links([r[1] for r in rows], percent, np.array([r[2] for r in rows]))
                ids = np.array([r[0] for r in rows])
                order = np.lexsort((ids, group))
                first = np.concatenate([[True], group[order][1:] != group[order][:-1]])
                least = ids[order][first][np.cumsum(first) - 1]
                yield pa.record_batch([pa.array(ids[order]), pa.array(least)], ["a", "b"])

        for batch in batches:
            for family, block, doc, query, grams in zip(*(c.to_pylist() for c in batch.columns)):
                if (family, block) != key:
                    yield from links()
                    key, rows = (family, block), []
                rows.append((doc, np.frombuffer(grams, dtype=np.uint64), query))
        yield from links()

    dealt = members.repartition("family", "block").sortWithinPartitions("family", "block", "doc_id")
    return dealt.select("family", "block", "doc_id", "query", "grams").mapInArrow(search, "a long, b long").where("a != b")


def _family_sets(docs: DataFrame, members: DataFrame, n: int) -> DataFrame:
    """``members`` with the n-gram set of each document, made again from its text."""
    slot = F.pmod("doc_id", F.lit(FILTER_SLOTS))
    bits = (
        members.select(slot.alias("slot"))
        .groupBy(F.floor(F.col("slot") / 32).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(slot % 32 as int)))").alias("bits"))
        .collect()  # at most FILTER_SLOTS / 32 rows
    )
    table = np.zeros(FILTER_SLOTS // 32, dtype=np.uint32)
    for row in bits:
        table[row.word] = row.bits
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False) % FILTER_SLOTS
            chosen = batch.filter(pa.array((shared.value[ids // 32] >> (ids % 32).astype(np.uint32)) & 1 == 1))
            sets = ngram_sets(chosen.column("text"), n)
            yield pa.record_batch([chosen.column("doc_id"), pa.array([s.tobytes() for s in sets], pa.binary())], ["doc_id", "grams"])

    return docs.where("doc_id is not null").mapInArrow(rebuild, "doc_id long, grams binary").join(members, "doc_id")


def _sized(members: DataFrame) -> DataFrame:
    """Rows (doc_id, node, family, n) of families of two or more documents, with their family's ``ngrams`` and ``documents``."""
    sizes = members.groupBy("family").agg(F.sum("n").alias("ngrams"), F.count("n").alias("documents"))
    return members.join(sizes.where("documents > 1"), "family")


def _with_partners(docs: DataFrame, members: DataFrame, n: int, percent: int, block_ngrams: int) -> DataFrame:
    """``members`` without those documents of large families that cannot link with any other.

    Documents that share only a passage can form a very large family. Most of
    their n-grams occur in no other document, which rules a link out before
    any two documents are compared.
    """
    large = members.where(F.col("ngrams") > block_ngrams)
    if large.isEmpty():
        return members

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for grams in batch.column("grams"):
                raw = grams.as_py()
                node = np.frombuffer(hashlib.blake2b(raw, digest_size=16).digest(), dtype=np.int64)[0]
                values = np.frombuffer(raw, dtype=np.int64)
                yield pa.record_batch([pa.array(values), pa.array(np.full(len(values), node))], ["gram", "node"])

    grams = _family_sets(docs, large, n).select("grams").mapInArrow(spread, "gram long, node long")
    single = grams.groupBy("gram").agg(F.count("node").alias("times"), F.min("node").alias("node")).where("times = 1")
    alone = single.groupBy("node").agg(F.count("gram").alias("alone"))
    # A partner holds at least ``percent`` per cent of a document's n-grams.
    without = alone.join(large, "node").where(100 * F.col("alone") > (100 - percent) * F.col("n")).select("node")
    left = members.join(without, "node", "left_anti").select("doc_id", "node", "family", "n")
    return stored(_sized(left), "members")


def _linked(sets: DataFrame, members: DataFrame, percent: int, block_ngrams: int) -> DataFrame:
    """Edges that connect the documents of each family as their links do.

    A family of more n-grams than ``block_ngrams`` is searched block by block.
    All its blocks hold the same few pivots, which join most of the groups of
    the blocks. The documents that are left outside the family's largest group
    are dealt into parts of the same size, and each part is searched for in
    every block, so that no search holds more than a part and a block.
    """
    blocks = F.ceil(F.col("ngrams") / block_ngrams).cast("long")
    first = sets.withColumn("block", F.pmod(F.xxhash64("doc_id"), blocks)).withColumn("query", F.lit(True))
    large = members.where(blocks > 1)
    if large.isEmpty():
        return _searched(first, percent)
    pivots = (
        first.where(blocks > 1)
        .where(F.pmod(F.xxhash64("doc_id", F.lit("pivot")), F.col("documents")) < PIVOTS)
        .withColumn("home", F.col("block"))
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .where("block != home")
        .drop("home")
    )
    found = stored(_searched(first.unionByName(pivots), percent), "links")
    groups = connected_components(found).withColumnRenamed("node", "doc_id")
    grouped = large.join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    counts = grouped.groupBy("family", "component").agg(F.count("n").alias("count"), F.sum("n").alias("held"))
    # One row for each large family, of which there are few.
    rest = counts.groupBy("family").agg(
        F.max_by("component", F.struct("count", "component")).alias("largest"),
        F.ceil((F.sum("held") - F.max_by("held", F.struct("count", "component"))) / block_ngrams).cast("long").alias("parts"),
    )
    part = F.when(F.col("component") != F.col("largest"), F.pmod(F.xxhash64("doc_id", F.lit("part")), F.col("parts")))
    # Search number part * blocks + block: a block's documents are in it for every part, those of a part for every block.
    place = lambda part, block, query: F.struct((part * blocks + block).alias("block"), query.alias("query"))
    upto = lambda count: F.sequence(F.lit(0).cast("long"), count - 1)
    as_target = F.transform(upto(F.col("parts")), lambda p: place(p, F.col("block"), F.coalesce(p == F.col("part"), F.lit(False))))
    elsewhere = F.transform(F.filter(upto(blocks), lambda b: b != F.col("block")), lambda b: place(F.col("part"), b, F.lit(True)))
    again = (
        first.where(blocks > 1)
        .join(groups, "doc_id", "left")
        .withColumn("component", F.coalesce("component", "doc_id"))
        .join(F.broadcast(rest.where("parts > 0")), "family")
        .withColumn("part", part)
        .withColumn("place", F.explode(F.when(F.col("part").isNull(), as_target).otherwise(F.concat(as_target, elsewhere))))
        .select("family", "place.block", "doc_id", "place.query", "grams")
    )
    return found.union(_searched(again, percent))


def ngram_jaccard_join(
    docs: DataFrame, ngram: int = 5, percent: int = 80, block_ngrams: int = BLOCK_NGRAMS
) -> DataFrame:
    """Group documents over links between similar word n-gram sets.

    ``docs`` has an integer ``doc_id`` and a ``text``; other columns are left
    aside. Words are separated by ASCII white space and compared without
    regard to the case of A-Z. Returns, for every row, ``doc_id``,
    ``n_shingles`` (distinct n-grams) and ``component_id``, the smallest
    doc_id that its links reach, itself included.

    A text of fewer words than ``ngram`` is one n-gram. A null text or one
    without words has no n-grams and links with nothing. A row without a
    doc_id is returned with a null component. Rows that repeat a doc_id count
    as one document with several texts.
    """
    small_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = stored(_signatures(docs, ngram), "signatures")
    usable = signed.where("n_shingles > 0 and doc_id is not null")
    bands = usable.select("node", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    near = bands.join(shared, "band").where("node != low").select(F.col("node").alias("a"), F.col("low").alias("b"))
    families = connected_components(near).withColumnRenamed("component", "family")
    families = families.union(families.select("family", "family").distinct())
    originals = usable.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.min("node").alias("node"), F.min("n_shingles").alias("n")
    )
    in_family = originals.join(families, "node").select(F.col("original").alias("doc_id"), "node", "family", "n")
    members = _with_partners(docs, stored(_sized(in_family), "members"), ngram, percent, block_ngrams)
    links = connected_components(_linked(_family_sets(docs, members, ngram), members, percent, block_ngrams))
    return (
        signed.join(originals.select("digest", "original"), "digest", "left")
        .join(links.withColumnRenamed("node", "original"), "original", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("n_shingles") == 0, F.col("doc_id"))
            .when(F.col("doc_id").isNotNull(), F.coalesce("component", "original"))
            .alias("component_id"),
        )
    )


def near_copies_by_ngram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose four-word sets overlap by at least 85 per cent."""
    return ngram_jaccard_join(spark.read.parquet(table_path(data_dir, "documents")), ngram=4, percent=85)
