"""A hot key and facts without a key are shared out among tasks when a join cannot broadcast."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerops.operators.joins import attach_by_key

SETTINGS = {  # small enough to matter for the rows of this test
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4KB",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def no_broadcast(spark):
    before = {key: spark.conf.get(key, None) for key in SETTINGS}
    for key, value in SETTINGS.items():
        spark.conf.set(key, value)
    yield spark
    for key, value in before.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def test_no_task_gets_a_large_share(no_broadcast):
    spark, n = no_broadcast, 60_000
    facts = spark.range(n, numPartitions=40).select("id", F.expr("""
        case when id % 3 = 0 then 'hot' when id % 3 = 1 then null else concat('k', id % 2000) end""").alias("key"),
        F.sha2(F.col("id").cast("string"), 256).alias("payload"))  # rows of one size, however they compress
    per_key = facts.where("key is not null").groupBy("key").agg(F.count("*").alias("n"))
    joined = attach_by_key(facts, per_key, "key").withColumn("task", F.spark_partition_id())
    rows = joined.collect()
    counts = Counter(r.key for r in rows)
    assert len(rows) == n and all(r.n == (None if r.key is None else counts[r.key]) for r in rows)
    per_task = sorted(Counter(r.task for r in rows).values())
    assert per_task[-1] <= 2 * per_task[len(per_task) // 2]
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "skew=true" in plan
