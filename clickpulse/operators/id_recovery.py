"""Integer ids that were written as floats on their way to the topic."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from clickpulse.functions.codec import parse_object
from clickpulse.operators.events import decode_records, valid_events
from clickpulse.session import work_dir

ID_FIELDS = ["product_id", "category_id", "user_id"]

#: From here on a double no longer holds every integer.
EXACT = 2.0**53


def _any(conditions: list[Column]) -> Column:
    return reduce(or_, conditions)


def float_written(value: Column) -> Column:
    """Per id field, the double of a JSON number that has a fraction or an exponent, else null."""
    text = value.cast("string")
    numbers = parse_object(text, StructType([StructField(n, DoubleType()) for n in ID_FIELDS]))  # null for quoted text
    spelled = parse_object(text, StructType([StructField(n, StringType()) for n in ID_FIELDS]))
    return F.struct(*[F.when(spelled[n].rlike("[.eE]"), numbers[n]).alias(n) for n in ID_FIELDS])


def known_large_ids(events: DataFrame) -> DataFrame:
    """``field``, ``nearest`` and ``known_id``: the doubles from 2^53 on that only one integer id of the events is nearest to."""
    ids = events.select(F.inline(F.array(*[F.struct(F.lit(n).alias("field"), F.col(n).alias("id")) for n in ID_FIELDS])))
    large = ids.where((F.col("id") >= int(EXACT)) | (F.col("id") <= -int(EXACT)))
    found = large.groupBy("field", F.col("id").cast("double").alias("nearest")).agg(F.min("id").alias("known_id"), F.max("id").alias("_last"))
    return found.where(F.col("known_id") == F.col("_last")).drop("_last")


def recover_ids(records: DataFrame) -> DataFrame:
    """Valid topic records with an id written as a float, and their three ids as integers.

    A whole value below 2^53 is that integer. Larger ones may have lost digits:
    they become the integer id that other valid records hold in the same field
    and whose nearest double is the value, or null if none or several fit. Ids
    written as integers stay; anything else is null. Re-sent copies each have a row.
    """
    valid = valid_events(decode_records(records, ["partition", "offset", "value"]))
    missing = valid.where(_any([F.col(n).isNull() for n in ID_FIELDS]))
    # In a generator, so that the values are parsed once.
    floats = missing.select("partition", "offset", *ID_FIELDS, F.inline(F.array(F.struct(float_written(F.col("value")).alias("_float")))))
    rows = floats.where(_any([F.col("_float")[n].isNotNull() for n in ID_FIELDS]))
    # Written once for the three lookups, which would each decode the topic again.
    spark = records.sparkSession
    path = work_dir(spark, "known-ids")
    known_large_ids(valid).write.parquet(path)
    known = spark.read.schema("field string, nearest double, known_id long").parquet(path)
    for name in ID_FIELDS:
        value = F.col("_float")[name]
        # Rows with nothing to look up get keys with a fraction, which match no id, instead of all sharing one.
        sought = F.when(F.abs(value) >= EXACT, value).otherwise(F.pmod(F.xxhash64("partition", "offset"), F.lit(2**40)) + 0.5)
        ids = known.where(F.col("field") == name).select(F.col("nearest").alias("_nearest"), F.col("known_id").alias("_known"))
        small = F.when((F.abs(value) < EXACT) & (value == F.rint(value)), value).cast("long")
        rows = (
            rows.withColumn("_sought", sought)
            .join(ids, F.col("_sought") == F.col("_nearest"), "left")
            .withColumn(name, F.coalesce(name, small, "_known"))
            .drop("_sought", "_nearest", "_known")
        )
    return rows.select("partition", "offset", *ID_FIELDS)
