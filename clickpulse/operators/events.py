"""Event cleaning, decoding and validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.codec import decode_value, encode_key, encode_value
from clickpulse.functions.times import parse_event_time
from clickpulse.schemas import EVENT_COLUMNS


def normalize_missing(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Turn NaN into null in floating-point columns so every row serialises to
    valid JSON. Integer ids stay 64-bit integers; no row is dropped."""
    floating = {"double", "float"}
    targets = columns or [n for n, t in df.dtypes if t in floating]
    return df.select(
        *[
            F.nanvl(F.col(n), F.lit(None).cast("double")).alias(n) if n in targets else F.col(n)
            for n in df.columns
        ]
    )


def decode_records(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Topic records (binary ``value``) to typed event rows with the nine fields.

    The value is parsed once: ``inline(array(struct))`` flattens the parsed
    struct in a generator, so later filters cannot duplicate the JSON parse
    into each field reference. No record is dropped.
    """
    keep = keep if keep is not None else ["partition", "offset"]
    return records.select(*keep, F.inline(F.array(decode_value("value"))))


def with_event_ts(df: DataFrame) -> DataFrame:
    return df.withColumn("event_ts", parse_event_time("event_time"))


def is_valid() -> Column:
    """Whether a row has a type and an ``event_ts``."""
    return F.col("event_type").isNotNull() & F.col("event_ts").isNotNull()


def valid_events(events: DataFrame) -> DataFrame:
    """Keep rows with a non-null type and a parsable event time, adding ``event_ts``.

    Types are kept exactly: case, spaces and script matter, and empty text is
    a type of its own.
    """
    return with_event_ts(events).filter(is_valid())


def curated_events(raw: DataFrame) -> DataFrame:
    """The curated lane's rows: valid export rows, NaN prices null, with
    ``event_ts`` and its UTC ``event_date``. Repeated lines are kept."""
    rows = valid_events(normalize_missing(raw, ["price"]))
    return rows.withColumn("event_date", F.to_date("event_ts"))


def encode_events(df: DataFrame, key_field=None, keep: list[str] | None = None) -> DataFrame:
    """Event rows to message ``key`` and JSON ``value`` text.

    NaN prices are written as null; ``key_field`` is a field name or a column
    of names (see ``functions.codec.encode_key``).
    """
    keep = keep if keep is not None else ["line_no"]
    clean = normalize_missing(df, ["price"])
    return clean.select(*keep, encode_key(key_field).alias("key"), encode_value(*EVENT_COLUMNS).alias("value"))
