"""Joins with a table of keys of which some may be very frequent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with more than one in HELD_KEYS of all rows is held by every worker: there are fewer than that.
HELD_KEYS = 1 << 18


def join_by_key(rows: DataFrame, table: DataFrame, key: list[str], count: str, held: int = HELD_KEYS) -> DataFrame:
    """Inner join of ``rows`` with ``table``, which has each ``key`` once and in ``count`` at least its number of rows.

    Frequent keys are broadcast, fewer than ``held`` whatever the size of the
    tables. The others are shuffled, and none of them brings one task more than
    one in ``held`` of all rows. Both tables are read twice, so they should be stored.
    """
    many = (table.agg(F.sum(count)).first()[0] or 0) / held
    often, seldom = table.where(F.col(count) > many), table.where(F.col(count) <= many)
    rest = rows.join(F.broadcast(often.select(key)), key, "left_anti")
    return rows.join(F.broadcast(often), key).unionByName(rest.join(seldom, key))
