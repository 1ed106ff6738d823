"""clickpulse: shop clickstream KPIs on Apache Spark.

Events arrive as a CSV export or as keyed JSON messages on a topic. They are
decoded with a fixed schema, validated, and counted per event type in
event-time windows. The same DataFrame functions serve batch jobs and
Structured Streaming queries. Counts land in a restart-safe changelog that
feeds the dashboard views (totals, shares, time series, running totals, most
recent rows); a curated Parquet lane, replay of export slices into the
topic, topic and changelog audits, an output freshness audit and shopper
behaviour jobs (crawler scores, volume forecasts, segments, purchase intent)
complete the picture.

Layout:
    schemas      fixed schemas of every input and output
    functions    column expressions (time parsing, JSON codec, labels)
    sources      readers and writers (tables, CSV, topic, changelog, HTTP)
    operators    DataFrame -> DataFrame transformations
    streaming    Structured Streaming jobs built from the operators
    plans        end-to-end jobs that take (spark, data_dir)
"""

__version__ = "0.1.0"
