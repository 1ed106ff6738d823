"""Ids written as floats become integers again only where that is certain."""

from pyspark.sql import functions as F

from clickpulse.operators.id_recovery import recover_ids


def test_ids_are_recovered_only_when_certain(spark):
    # Made-up records: category ids around 2^61, where neighbouring doubles lie 512 apart.
    big = 2**61
    cases = [
        (f'"category_id": {big + 3}, "product_id": 1', None),  # known, and alone near its double
        (f'"category_id": {big + 1024}, "user_id": 2', None),
        (f'"category_id": {big + 1025}, "user_id": 2', None),  # both near one double
        (f'"category_id": {float(big)!r}, "product_id": 5.0, "user_id": 7', (5, big + 3, 7)),
        (f'"category_id": {float(big + 1024)!r}, "product_id": "6.0", "user_id": 7.5', (None, None, None)),
        (f'"category_id": {float(big * 2 - 4096)!r}, "product_id": 1e3, "user_id": null', (1000, None, None)),
        (f'"product_id": {float(big)!r}, "category_id": 4', (None, 4, None)),  # known in another field only
        ('"product_id": 99999999999999999999, "user_id": 3', None),  # an integer, if too long
        ('"product_id": "5.0"', None),
        ('"extra": {"user_id": 5.0}', None),
        ('"user_id": -3.0', (None, None, -3)),
    ]
    values = [f'{{"event_type": "view", "event_time": "2025-02-01", {fields}}}' for fields, _ in cases]
    values += ['{"event_type": "view", "event_time": "junk", "user_id": 5.0}', "<broken>", None]
    records = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "partition int, offset long, value string")
    found = {r.offset: (r.product_id, r.category_id, r.user_id) for r in recover_ids(records.withColumn("value", F.col("value").cast("binary"))).collect()}
    assert found == {i: ids for i, (_, ids) in enumerate(cases) if ids}
