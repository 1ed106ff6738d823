"""Mix sources to target weights by Sainte-Lague apportionment.

The mix is cut into blocks of equally many words. Sources win blocks by the
highest quotients of their targets, then the shards of a source share its
blocks in the same way, so every shard has a whole number of blocks to give.
A shard lays its documents out in a seeded order and gives its first blocks,
going round again where it owes more than it holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.llm.components import stored
from clickpulse.sources.tables import table_path

WORD = r"[^\x20\x09-\x0D]+"

# Words of a block. Blocks are smaller where that would leave a source with fewer than MIN_BLOCKS.
BLOCK_WORDS = 64
MIN_BLOCKS = 32

# Words of a source in one shard, which bounds what a task sorts.
SHARD_WORDS = 1 << 18

MAX_REPEATS = 3


def apportion(cells: DataFrame, group: list[str], weight: str, seats: Column) -> DataFrame:
    """Add ``seats``: whole seats for every cell in proportion to ``weight``, by highest quotients.

    ``seats`` is the number to give away in each group. Rounding each exact
    share is a Sainte-Lague result for some number of seats; the quotients
    weight / (2 * seats + 1) then tell who wins or gives back the rest.
    """
    whole = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    total, n = F.sum(weight).over(whole), F.count(F.lit(1)).over(whole)
    share = F.when(total > 0, F.col(weight) / total).otherwise(0.0)
    rounded = (
        cells.withColumn("_house", seats.cast("long"))
        .withColumn("_share", share)
        .withColumn("_given", F.floor(F.col("_share") * F.col("_house") + 0.5))
        .withColumn("_rest", F.col("_house") - F.sum("_given").over(whole))
        # No cell can move by more seats than this before the rest is settled.
        .withColumn("_moves", F.ceil(F.col("_share") * (F.abs("_rest") + n)) + 1)
    )
    step = F.explode(F.expr("sequence(1, cast(if(_rest = 0, 1, _moves) as int))"))
    up = F.col("_share") / (2 * (F.col("_given") + F.col("_step")) - 1)
    back = -F.col("_share") / (2 * (F.col("_given") - F.col("_step")) + 1)
    keys = [c for c in cells.columns]
    order = Window.partitionBy(*(group or [F.lit(0)])).orderBy(F.col("_quotient").desc_nulls_last(), *keys)
    ranked = (
        rounded.withColumn("_step", step)
        .withColumn("_quotient", F.when(F.col("_rest") > 0, up).when(F.col("_given") >= F.col("_step"), back))
        .withColumn("_won", (F.row_number().over(order) <= F.abs("_rest")).cast("long") * F.signum("_rest"))
    )
    return ranked.groupBy(*keys).agg((F.first("_given") + F.sum("_won")).cast("long").alias("seats"))


def source_targets(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to rows (source, source_size, weight): words to take of each source.

    All targets together are the size of all sources. They follow the weights,
    but stop at ``max_repeats`` times the source's size; what is over goes to
    the others by weight. That is a common level of words per weight, found by
    filling the sources in the order in which they reach their limit.
    """
    limit = F.col("source_size") * max_repeats
    everything = Window.partitionBy(F.lit(0))  # one row per source
    filled = everything.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    level = left / F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing))
    return (
        sources.withColumn("_level", level)
        # The right level is that of the first source that stays within its limit; later ones are lower.
        .withColumn("_level", F.max(F.when(F.col("_level") * F.col("weight") <= limit, F.col("_level"))).over(everything))
        .withColumn("target", F.least(F.col("_level") * F.col("weight"), limit.cast("double")))
        .drop("_level")
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (1, 2, 3),
    seed: int = 0,
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """Decide how many words a mix takes of every document.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. Sources weigh
    ``weights`` in turn, in code point order with null last, and share as many
    words as all documents have. Returns, for every row, ``doc_id``,
    ``source``, ``size`` (words, separated by ASCII white space), ``source_size``,
    ``target`` (words wanted of the source) and ``taken``: whole rounds of the
    document first, then its first words. A null or empty text has no words
    and none are taken. Rows that repeat a doc_id count as documents of their
    own. The same rows and seed give the same mix.
    """
    sized = stored(
        docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
        "sizes",
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last()))
    weight = F.get(F.array(*[F.lit(w) for w in weights]), (turn - 1) % len(weights))
    everything = Window.partitionBy(F.lit(0))  # one row per source
    smallest = F.min(F.when(F.col("target") > 0, F.col("target"))).over(everything)
    block = F.greatest(F.lit(1), F.least(F.lit(block_words), F.floor(smallest / MIN_BLOCKS)))
    targets = source_targets(totals.withColumn("weight", weight)).withColumn("block", block)
    all_blocks = F.round(F.sum("target").over(everything) / F.col("block"))
    quotas = stored(apportion(targets, [], "target", all_blocks).withColumnRenamed("seats", "source_blocks"), "quotas")
    shards = F.greatest(F.ceil(F.col("source_size") / shard_words), F.lit(1))
    placed = sized.join(quotas, sized["source"].eqNullSafe(quotas["source"])).drop(quotas["source"])
    placed = placed.withColumn("shard", F.pmod(F.xxhash64("doc_id", F.lit(seed)), shards))
    cells = placed.groupBy("source", "shard", "source_blocks", "block").agg(F.sum("size").alias("shard_size"))
    cells = apportion(cells, ["source"], "shard_size", F.col("source_blocks")).select(
        F.col("source").alias("of"), F.col("shard").alias("in"), "shard_size", (F.col("seats") * F.col("block")).alias("owed")
    )
    order = Window.partitionBy("source", "shard").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size")
    before = F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    laid = placed.withColumn("before", before).join(
        cells, F.col("source").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("in"))
    )
    owed = F.least("owed", F.col("shard_size") * MAX_REPEATS)
    rounds = F.when(F.col("shard_size") > 0, F.floor(owed / F.col("shard_size"))).otherwise(0)
    rest = F.greatest(F.lit(0), F.least(F.col("size"), owed - rounds * F.col("shard_size") - F.col("before")))
    return laid.select("doc_id", "source", "size", "source_size", "target", (rounds * F.col("size") + rest).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself, with the columns of ``docs``: a row for every round that takes a document whole, and one for its cut part.

    See ``mix_sources`` for the mix and its options.
    """
    row = F.monotonically_increasing_id()
    numbered = stored(docs.withColumn("_row", row), "numbered")
    plan = mix_sources(numbered.select(F.col("_row").alias("doc_id"), "text", "source"), **options)
    plan = plan.where("taken > 0").select(F.col("doc_id").alias("_row"), F.col("size").alias("_size"), F.col("taken").alias("_taken"))
    repeats = F.expr("sequence(0L, div(_taken - 1, _size))")
    parts = numbered.join(plan, "_row").withColumn("_round", F.explode(repeats))
    words = F.least("_size", F.col("_taken") - F.col("_round") * F.col("_size")).cast("int")
    head = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0)), F.lit(1), words), "")
    text = F.when(words < F.col("_size"), head).otherwise(F.col("text"))
    return parts.select(*[text.alias(c) if c == "text" else F.col(c) for c in docs.columns])


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix with weights 1, 2, 3 in turn takes of every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")
