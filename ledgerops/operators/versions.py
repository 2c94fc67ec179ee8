"""Reducing versioned extracts to their current state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_version(df: DataFrame, key: str, version_col: str) -> DataFrame:
    """Keep, per ``key``, the row with the greatest ``version_col``.

    Written as ``max_by`` aggregations rather than a ``row_number`` window so
    that Spark combines versions map-side before the shuffle: a key holding a
    large share of all rows collapses to one row per input partition instead of
    landing whole in one task. Each column gets its own ``max_by``: rows tied
    on the version are identical copies, so the columns always come from the
    same version, and Catalyst drops the aggregates of columns no consumer
    reads -- the Parquet scan then reads only the columns a report needs.
    Rows without a key or a version cannot be placed and are left out.
    """
    cols = df.columns
    version = F.col(version_col)
    aggs = [F.max(version).alias(c) if c == version_col else F.max_by(F.col(c), version).alias(c)
            for c in cols if c != key]
    return (df.filter(F.col(key).isNotNull() & version.isNotNull())
              .groupBy(key)
              .agg(*aggs)
              .select(*cols))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once (verbatim redeliveries collapse).

    A hash aggregation over all columns; duplicates are removed map-side first.
    """
    return df.dropDuplicates()

