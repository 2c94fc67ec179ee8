"""Join building blocks that stay balanced when one key is hot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def full_outer_on_key(one_side: DataFrame, many_side: DataFrame, key: str) -> DataFrame:
    """Full outer equi-join of a side with unique keys to a side that may repeat them.

    Every pair of matching rows, plus the unmatched rows of either side with
    the other side's columns NULL; NULL keys never match, and ``key`` holds
    the value of whichever side is present.

    Both inputs are meant to be aggregates already (one row per key on one
    side, a bounded number per key on the other), so no key can be hot here:
    a plain sort-merge full outer join reads each side once, and the side that
    arrives hash-partitioned on ``key`` from its own aggregation is not
    shuffled again.
    """
    return one_side.join(many_side, on=key, how="full")


def attach_by_key(facts: DataFrame, per_key: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join a table with one row per key onto fact rows; by default every fact row stays.

    Adaptive execution splits the facts of a hot key over several tasks, provided
    that both sides are shuffled for this very join. The second join column sees to that where
    ``per_key`` comes from an aggregation by the same key. For facts without a key it is a hash of
    the row, which deals them over all tasks. When ``per_key`` is small, it is
    broadcast after being measured and the facts are not shuffled at all. All
    columns of ``facts`` are read for the hash, so select what is needed before.
    """
    of_key = F.xxhash64(key)
    dealt = F.when(F.col(key).isNull(), F.xxhash64(*facts.columns)).otherwise(of_key)
    return facts.withColumn("_dealt", dealt).join(per_key.withColumn("_dealt", of_key), on=[key, "_dealt"], how=how) \
        .drop("_dealt")
