"""The CSV export reader: fixed schema, empty cells null, file order kept."""

import os

from clickpulse.schemas import EVENT_COLUMNS, RAW_EVENTS_SCHEMA
from clickpulse.sources.csv_export import read_event_csv, read_numbered_csv, write_event_csv

HEADER = "event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session"


def _write(folder, name, rows):
    path = os.path.join(folder, name)
    with open(path, "w") as handle:
        handle.write(HEADER + "\n")
        for r in rows:
            handle.write(r + "\n")
    return path


def test_reads_in_file_order_with_dense_positions(spark, scratch):
    # Made-up export lines; the first file is long enough to span several splits.
    first = [
        f"2025-02-01 00:{i // 60:02d}:{i % 60:02d} UTC,view,{1000 + i},2187463000231000700,a.b,brand{i % 7},1.5,{510000000 + i % 9},s{i % 13}"
        for i in range(3000)
    ]
    second = [
        "2025-02-02 10:00:00 UTC,cart,7,2187463000231000701,,,NaN,5,",
        ",,,,,,,,",
        "2025-02-02 10:00:01 UTC,purchase,8,9007199254740993,x,ñandú,2.25,6,s",
    ]
    a = _write(scratch, "a.csv", first)
    b = _write(scratch, "b.csv", second)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        df = read_event_csv(spark, [a, b])
        rows = df.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in rows:
        by_file.setdefault(os.path.basename(r.source_file), []).append(r)
    got_a = sorted(by_file["a.csv"], key=lambda r: r.seq)
    assert [r.seq for r in got_a] == list(range(3000))
    assert [r.product_id for r in got_a] == [1000 + i for i in range(3000)]
    got_b = sorted(by_file["b.csv"], key=lambda r: r.seq)
    assert [r.seq for r in got_b] == [0, 1, 2]
    assert got_b[0].category_code is None and got_b[0].brand is None and got_b[0].user_session is None
    assert got_b[0].price != got_b[0].price  # NaN is kept as read
    assert all(getattr(got_b[1], c) is None for c in HEADER.split(","))
    assert got_b[2].category_id == 9007199254740993 and got_b[2].brand == "ñandú"


def test_quoted_fields_keep_quotes_commas_and_line_breaks(spark, scratch):
    # Made-up line with a brand that needs quoting.
    path = _write(scratch, "q.csv", ['2025-02-01 00:00:00 UTC,view,1,2,a.b,"the ""big"" one, ltd",1.5,6,s'])
    row = read_event_csv(spark, path).first()
    assert (row.brand, row.price, row.user_id) == ('the "big" one, ltd', 1.5, 6)
    path = _write(scratch, "m.csv", ['2025-02-01 00:00:00 UTC,view,1,2,a.b,"two\nlines",1.5,6,s'])
    rows = read_event_csv(spark, path, multi_line=True).collect()
    assert [(r.brand, r.user_id) for r in rows] == [("two\nlines", 6)]


def test_written_events_are_read_back_unchanged(spark, scratch):
    # Made-up text that CSV files often lose.
    texts = ["", None, " x ", 'q"u,o', "two\nlines", "a\r\nb", '""', "\\", '\\"', " ", "#c", "\t", "NaN"]
    events = [(i, "f", t, t, 2**60 + i, None, t, t, 0.1 * i, None, t) for i, t in enumerate(texts)] + [(99, "f", *[None] * 9)]
    df = spark.createDataFrame(events, RAW_EVENTS_SCHEMA)
    write_event_csv(df, f"{scratch}/numbered")
    back = read_numbered_csv(spark, f"{scratch}/numbered").select("line_no", *EVENT_COLUMNS)
    assert sorted(map(tuple, back.collect())) == [(e[0], *e[2:]) for e in events]
    write_event_csv(df.drop("line_no").coalesce(1), f"{scratch}/plain")
    plain = read_event_csv(spark, f"{scratch}/plain", multi_line=True).orderBy("line_no").select(*EVENT_COLUMNS)
    assert [tuple(r) for r in plain.collect()] == [e[2:] for e in events]
