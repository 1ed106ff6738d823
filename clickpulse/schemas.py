"""Fixed schemas. Nothing in the library infers a schema from data."""

from pyspark.sql import types as T

# The nine fields of one shop event, in wire order.
EVENT_FIELDS = [
    ("event_time", T.StringType()),
    ("event_type", T.StringType()),
    ("product_id", T.LongType()),
    ("category_id", T.LongType()),
    ("category_code", T.StringType()),
    ("brand", T.StringType()),
    ("price", T.DoubleType()),
    ("user_id", T.LongType()),
    ("user_session", T.StringType()),
]
EVENT_COLUMNS = [name for name, _ in EVENT_FIELDS]
EVENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EVENT_FIELDS])

# The CSV export as stored: position columns plus the nine event fields.
RAW_EVENTS_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType(), True), T.StructField("source_file", T.StringType(), True)]
    + list(EVENT_SCHEMA.fields)
)

# The curated zone: valid export rows with their instant and its UTC date.
CURATED_SCHEMA = T.StructType(
    list(RAW_EVENTS_SCHEMA.fields)
    + [T.StructField("event_ts", T.TimestampType(), True), T.StructField("event_date", T.DateType(), True)]
)

# Records of the message topic, as a Kafka-style source delivers them.
TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])

# One KPI row on the wire: ISO 8601 window bounds as text.
KPI_SCHEMA = T.StructType([
    T.StructField("window_start", T.StringType(), True),
    T.StructField("window_end", T.StringType(), True),
    T.StructField("event_type", T.StringType(), True),
    T.StructField("event_count", T.LongType(), True),
])

# The KPI changelog: each line is a KPI row plus its version columns.
CHANGELOG_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType(), True), T.StructField("batch_id", T.LongType(), True)]
    + list(KPI_SCHEMA.fields)
)

OUTPUT_FILES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), True),
    T.StructField("dataset", T.StringType(), True),
    T.StructField("modification_time", T.TimestampType(), True),
    T.StructField("length", T.LongType(), True),
])

WATCHED_OUTPUTS_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType(), True),
    T.StructField("stale_after_minutes", T.IntegerType(), True),
    T.StructField("owner_team", T.StringType(), True),
])

REPLAY_RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType(), True),
    T.StructField("source_file", T.StringType(), True),
    T.StructField("skip_rows", T.LongType(), True),
    T.StructField("limit_rows", T.LongType(), True),
    T.StructField("key_field", T.StringType(), True),
    T.StructField("started_at", T.TimestampType(), True),
])

# The curated zone as batch runs left it.
CURATED_STORED_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType(), True),
    T.StructField("source_file", T.StringType(), True),
    T.StructField("event_type", T.StringType(), True),
    T.StructField("price", T.DoubleType(), True),
    T.StructField("event_date", T.DateType(), True),
])

TABLE_SCHEMAS = {
    "curated_events": CURATED_STORED_SCHEMA,
    "raw_events": RAW_EVENTS_SCHEMA,
    "topic_messages": TOPIC_SCHEMA,
    "kpi_changelog": CHANGELOG_SCHEMA,
    "output_files": OUTPUT_FILES_SCHEMA,
    "watched_outputs": WATCHED_OUTPUTS_SCHEMA,
    "replay_runs": REPLAY_RUNS_SCHEMA,
}
