"""JSON codec between event rows and topic messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from clickpulse.schemas import EVENT_COLUMNS, EVENT_SCHEMA


# A number that stands as the value of a text field, as JSON spells numbers.
_NUMBER_AS_TEXT = (
    r'(?<!\\)"(' + "|".join(f.name for f in EVENT_SCHEMA if isinstance(f.dataType, StringType)) + r')"(\s*:\s*)'
    r"(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)(?=\s*[,}])"
)


def parse_object(text: Column, schema: StructType) -> Column:
    """The text as a struct of ``schema``, or null unless all of it is one JSON object.

    Fields are matched by exact name; a field of the wrong JSON type is null
    while the others are kept.
    """
    # The parser stops after the first complete value and ignores what follows. So the object is read from an array
    # whose last element repeats a hash of the text: only a text that is one value leaves that element in its place.
    mark = F.xxhash64(text).cast("string")
    marked = F.concat(F.lit("["), text, F.lit(',{"_mark":"'), mark, F.lit('"}]'))
    elements = F.from_json(marked, ArrayType(StructType([*schema.fields, StructField("_mark", StringType())])), {"allowSingleQuotes": "false"})

    def whole(found: Column) -> Column:
        event = F.get(found, F.lit(0))
        fields = F.struct(*[event[name].alias(name) for name in schema.names])
        return F.when((F.size(found) == 2) & event.isNotNull() & (F.get(found, F.lit(1))["_mark"] == mark), fields)

    # Lambda arguments hold the parsed value, so the text is parsed once however often they are used.
    return F.get(F.transform(F.array(elements), whole), F.lit(0))


def decode_value(value: Column | str) -> Column:
    """Message bytes to the nine-field event struct.

    Fields are matched by exact name; a field of the wrong JSON type is null
    while the others are kept; anything that is not one JSON object yields
    null. A number in a text field reads as it is spelled. A bare NaN number is
    accepted for the price, quoted text is not.
    """
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    event = parse_object(F.regexp_replace(text, _NUMBER_AS_TEXT, '"$1"$2"$3"'), EVENT_SCHEMA)

    def checked_price(event: Column) -> Column:
        price = event["price"]
        number = F.when(F.isnan(price), F.when(text.rlike(r'"price"\s*:\s*NaN'), price)).when(F.abs(price) != float("inf"), price)
        return event.withField("price", number)

    return F.get(F.transform(F.array(event), checked_price), F.lit(0))


def is_json_object(text: Column | str) -> Column:
    """True when the text is one valid JSON object (white space around it allowed,
    a bare NaN number accepted)."""
    return decode_value(text).isNotNull()


def encode_value(*cols: str) -> Column:
    """The nine event fields as one JSON object, nulls written as null."""
    names = list(cols) or EVENT_COLUMNS
    return F.to_json(F.struct(*[F.col(n) for n in names]), {"ignoreNullFields": "false"})


def encode_key(key_field: Column | str | None) -> Column:
    """Message key: the text of the named event field.

    ``key_field`` may be a literal column name or a column holding names per row.
    A null name means ``user_id``; a name that is not exactly one of the nine
    event fields gives a null key.
    """
    if key_field is None:
        key_field = F.lit("user_id")
    elif isinstance(key_field, str):
        key_field = F.lit(key_field)
    name = F.coalesce(key_field, F.lit("user_id"))
    expr = None
    for field in EVENT_COLUMNS:
        branch = F.col(field).cast("string")
        expr = F.when(name == field, branch) if expr is None else expr.when(name == field, branch)
    return expr
