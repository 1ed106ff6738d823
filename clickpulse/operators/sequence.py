"""Dense row positions per file, file slices and replay ranges.

A window over a whole file would put the file in one task, and one export file
can hold a large share of all rows. Positions are therefore computed in
bounded blocks: rows are counted per (file, block), the counts become block
offsets by a running sum over that small table, and each row's position is its
block offset plus its rank inside the block. Every window partition holds at
most one block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per block when positions are derived from a unique line number.
DEFAULT_BLOCK_ROWS = 1 << 16


def with_file_seq(
    df: DataFrame,
    file_col: str = "source_file",
    order_col: str = "line_no",
    block: Column | None = None,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    seq_col: str = "seq",
    in_order: bool = False,
) -> DataFrame:
    """Add ``seq``: the number of rows of the same file with a smaller ``order_col``.

    ``block`` must be constant-or-rising with ``order_col`` inside a file; by
    default it is ``order_col // block_rows``, which bounds a block to
    ``block_rows`` rows when ``order_col`` is unique.

    ``in_order`` returns the rows in ``order_col`` order over all partitions,
    still with one shuffle of them. It needs blocks that rise with
    ``order_col`` over all files and are few enough for every worker to hold
    their counts, as those of line numbers are.
    """
    blk = block if block is not None else F.floor(F.col(order_col) / F.lit(block_rows))
    keyed = df.withColumn("_blk", blk)
    counts = keyed.groupBy(file_col, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(file_col).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        file_col, "_blk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")
    )
    if in_order:
        # Ranges of blocks also keep each block in one task, so the window needs no other shuffle.
        keyed, offsets = keyed.repartitionByRange("_blk"), F.broadcast(offsets)
    in_block = Window.partitionBy(file_col, "_blk").orderBy(order_col)
    ranked = keyed.withColumn("_rk", F.row_number().over(in_block))
    numbered = (
        ranked.join(offsets, [file_col, "_blk"], "inner")
        .withColumn(seq_col, (F.col("_off") + F.col("_rk") - 1).cast("long"))
        .drop("_blk", "_rk", "_off")
    )
    return numbered.sortWithinPartitions(order_col) if in_order else numbered


def file_row_counts(df: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Rows per file (a partial-then-final aggregate; a hot file is no problem)."""
    return df.groupBy(file_col).agg(F.count(F.lit(1)).alias("file_rows"))


def slice_bounds(skip: Column, limit: Column) -> tuple[Column, Column]:
    """[start, end) of a slice; a null or zero limit means no end."""
    end = F.when(limit.isNull() | (limit == 0), F.lit(None).cast("long")).otherwise(skip + limit)
    return skip, end


def file_slice(df_with_seq: DataFrame, skip: int = 0, limit: int | None = None) -> DataFrame:
    """Rows with ``skip <= seq < skip + limit`` (no upper bound when limit is 0 or None)."""
    cond = F.col("seq") >= F.lit(skip)
    if limit:
        cond = cond & (F.col("seq") < F.lit(skip + limit))
    return df_with_seq.filter(cond)


def replay_ranges(runs: DataFrame, file_counts: DataFrame) -> DataFrame:
    """Per replay request, the dense seq range it sends.

    ``rows_sent`` follows from the file's row count alone: the slice of a file
    with dense positions 0..n-1 holds ``clamp(n - skip, 0, limit)`` rows, so no
    event row needs to be touched.
    """
    joined = runs.join(file_counts, "source_file", "left")
    n = F.coalesce(F.col("file_rows"), F.lit(0))
    available = F.greatest(n - F.col("skip_rows"), F.lit(0))
    no_limit = F.col("limit_rows").isNull() | (F.col("limit_rows") == 0)
    sent = F.when(no_limit, available).otherwise(F.least(available, F.col("limit_rows")))
    return joined.withColumn("rows_sent", sent.cast("long")).select(
        "run_id",
        "source_file",
        "skip_rows",
        "limit_rows",
        *[c for c in runs.columns if c not in ("run_id", "source_file", "skip_rows", "limit_rows")],
        "rows_sent",
        F.when(F.col("rows_sent") > 0, F.col("skip_rows")).alias("first_seq"),
        F.when(F.col("rows_sent") > 0, F.col("skip_rows") + F.col("rows_sent") - 1).alias("last_seq"),
        (F.col("skip_rows") + F.col("rows_sent")).alias("resume_at"),
    )


def rows_of_ranges(
    rows_with_seq: DataFrame,
    ranges: DataFrame,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Join rows to every replay range that covers them.

    Each range is expanded to the seq blocks it touches and joined on
    (file, block). These are far fewer than the rows that the ranges cover, so
    every worker holds them, and the rows stay where they are, in their order.
    """
    b = F.lit(block_rows)
    spans = ranges.filter(F.col("rows_sent") > 0).withColumn(
        "_blk",
        F.explode(
            F.sequence(
                F.floor(F.col("first_seq") / b).cast("long"),
                F.floor(F.col("last_seq") / b).cast("long"),
            )
        ),
    )
    keyed = rows_with_seq.withColumn("_blk", F.floor(F.col("seq") / b).cast("long"))
    return (
        keyed.join(F.broadcast(spans), ["source_file", "_blk"], "inner")
        .filter((F.col("seq") >= F.col("first_seq")) & (F.col("seq") <= F.col("last_seq")))
        .drop("_blk")
    )


def overlapping_ranges(ranges: DataFrame) -> DataFrame:
    """Unordered pairs of ranges on one file that share at least one position.

    An output-sensitive sweep: ranges are ordered by start within a file, and a
    range's partners are the later-starting ranges whose start lies before its
    end. Their count comes from a running count over the merged start and end
    points, so only overlapping pairs are ever produced.
    """
    sent = ranges.filter(F.col("rows_sent") > 0).select(
        "run_id",
        "source_file",
        F.col("first_seq").alias("lo"),
        (F.col("last_seq") + 1).alias("hi"),
    )
    by_start = Window.partitionBy("source_file").orderBy("lo", "run_id")
    ordered = sent.withColumn("pos", F.row_number().over(by_start))
    # Point events: a start at lo (kind 1) and an end at hi (kind 0). At equal
    # values ends sort first, so a range ending where another starts does not
    # count it (ranges are half open).
    points = ordered.select(
        "source_file", "run_id", "pos", F.col("lo").alias("at"), F.lit(1).alias("kind")
    ).unionByName(
        ordered.select("source_file", "run_id", "pos", F.col("hi").alias("at"), F.lit(0).alias("kind"))
    )
    sweep = Window.partitionBy("source_file").orderBy("at", "kind", "pos").rowsBetween(
        Window.unboundedPreceding, 0
    )
    reach = (
        points.withColumn("starts_before", F.sum("kind").over(sweep))
        .filter(F.col("kind") == 0)
        .select("source_file", "pos", F.col("starts_before").alias("last_pos"))
    )
    a = ordered.join(reach, ["source_file", "pos"]).filter(F.col("last_pos") > F.col("pos"))
    candidates = a.select(
        "source_file",
        F.col("run_id").alias("id_a"),
        F.col("hi").alias("hi_a"),
        F.explode(F.sequence(F.col("pos") + 1, F.col("last_pos"))).alias("pos"),
    )
    b = ordered.select("source_file", "pos", F.col("run_id").alias("id_b"), F.col("lo").alias("lo_b"), F.col("hi").alias("hi_b"))
    pairs = candidates.join(b, ["source_file", "pos"])
    return pairs.select(
        F.least("id_a", "id_b").alias("run_a"),
        F.greatest("id_a", "id_b").alias("run_b"),
        (F.least("hi_a", "hi_b") - F.col("lo_b")).cast("long").alias("overlap_rows"),
    )
