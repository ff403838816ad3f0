"""The watermark inside a micro-batch is exact and computed by several tasks."""

import random

import pytest
from pyspark.sql import functions as F

from rillet.operators.scan import job
from rillet.streaming.windows import feed_watermark


@pytest.mark.parametrize("carried", [None, 400])
def test_watermark_of_a_batch_is_spread_over_tasks(spark, carried):
    rng = random.Random(3)
    rows = [(seq, None if seq % 50 == 0 else seq + rng.randint(-90, 90)) for seq in range(1000)]
    settings = {"rillet.scan.rowsPerBucket": "100", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        with job():
            batch = spark.createDataFrame(rng.sample(rows, len(rows)), "seq long, event_ms long")
            found = feed_watermark(batch, carried, 30).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    most, expected = carried, {}
    for seq, event in rows:
        expected[seq] = None if most is None else most - 30
        most = max((x for x in (most, event) if x is not None), default=None)
    assert {r.seq: r.watermark for r in found} == expected and len(found) == len(rows)
    assert len({r.task for r in found}) > 1
