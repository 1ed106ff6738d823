"""Products that shoppers look at together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Products of one session that a task pairs with all others of it.
BLOCK_PRODUCTS = 256

# Pairs that a task counts, on average.
TASK_PAIRS = 1 << 20


def viewed_together(views: DataFrame, k: int = 10, block: int = BLOCK_PRODUCTS) -> DataFrame:
    """For every product the ``k`` products seen in most of the same sessions, ties to the smaller id.

    ``views`` has ``user_session`` and ``product_id``; rows without either
    count for nothing, and repeated views of a session count once. A session
    of many products is cut into blocks, and each block is paired with the
    whole session, so that no task makes all pairs of a long session. Pairs
    are added up before they are shuffled, by as many tasks as their number
    asks for: sessions are small beside their pairs, so their own size would
    give too few.
    """
    seen = views.select("user_session", "product_id").dropna().distinct()
    products = seen.groupBy("user_session").agg(F.count("product_id").alias("products"))
    tasks = int((products.agg(F.sum(F.col("products") * F.col("products"))).first()[0] or 0) // TASK_PAIRS) + 1
    sized = seen.join(products.select("user_session", F.ceil(F.col("products") / block).alias("blocks")), "user_session")
    own = sized.select("user_session", "product_id", F.pmod(F.xxhash64("product_id"), "blocks").alias("block"))
    others = sized.select(
        "user_session", F.col("product_id").alias("also_viewed_id"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    )
    key = ["user_session", "block"]
    pairs = own.repartition(tasks, *key).join(others.repartition(tasks, *key), key).where("product_id != also_viewed_id")
    counts = pairs.groupBy("product_id", "also_viewed_id").agg(F.count(F.lit(1)).alias("sessions"))
    order = Window.partitionBy("product_id").orderBy(F.desc("sessions"), "also_viewed_id")
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("product_id", "rank", "also_viewed_id", "sessions")
