"""Near-duplicate vectors: Euclidean p-stable hashing, then exact cosines.

Each vector is scaled to length 1 and projected on random normal directions;
every projection is cut into steps of a fixed width. Ten steps together name a
bucket in one table, and near vectors share one in some of the tables: at
cosine 0.9 a pair is missed about once in 40, at 0.95 less than once in 10,000.
All vectors of a bucket are compared exactly, in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerops.llm.common import join_groups, stored
from ledgerops.llm.graphs import bucket_blocks, components, map_cells

TABLES, PROJECTIONS, STEP_WIDTH = 24, 10, 2.0
MIN_COSINE = 0.9


def hash_vectors(vectors: np.ndarray, seed: int = 9) -> np.ndarray:
    """Bucket of each unit vector in every table, as int64."""
    draw = np.random.default_rng([seed, vectors.shape[1]])
    directions = draw.standard_normal((vectors.shape[1], TABLES * PROJECTIONS))
    steps = np.floor(vectors @ directions / STEP_WIDTH + draw.random(TABLES * PROJECTIONS)).astype(np.int64)
    weights = draw.integers(1, 1 << 62, PROJECTIONS) * 2 + 1
    return (steps.reshape(len(vectors), TABLES, PROJECTIONS) * weights).sum(axis=2)


def _usable(rows: DataFrame) -> DataFrame:
    """One row per distinct vector that can be compared: ``id``, ``n``, ``least`` and ``vector``."""
    numbers = rows.where("vector is not null and size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) "
                         "and abs(x) < double('infinity')) and exists(vector, x -> x <> 0)")
    return numbers.groupBy("id").agg(F.count("*").alias("n"), F.min("vec_id").alias("least"), F.first("vector").alias("vector"))


def _hashed(classes: DataFrame) -> DataFrame:
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(batch["vector"].offsets.to_numpy())
            for length in np.unique(lengths):  # vectors of different length are never compared
                part = batch.filter(pa.array(lengths == length))
                if not len(part):
                    continue
                values = part["vector"].flatten().to_numpy().reshape(len(part), -1)
                values = values / np.abs(values).max(axis=1, keepdims=True)
                buckets = hash_vectors(values / np.linalg.norm(values, axis=1, keepdims=True)) + int(length)
                yield pa.RecordBatch.from_arrays([part["id"], pa.array([*buckets])], ["id", "buckets"])

    return classes.select("id", "vector").mapInArrow(hashed, "id long, buckets array<long>")


def _compare(least: float):
    def compare(cell: dict[str, np.ndarray]) -> tuple[np.ndarray, ...] | None:
        """For each member the vectors it is linked with that no earlier table brought together, and one link per connection."""
        ids, side, buckets, weight = cell["id"], cell["side"], cell["buckets"], cell["n"]
        vectors = [*cell["vector"]] if cell["vector"].ndim == 1 else cell["vector"]
        vectors = np.asarray(vectors, float)
        vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        near = vectors @ vectors.T >= least
        if side[0]:
            near &= side[:, None] != side
        first, second = np.nonzero(np.tril(near, -1))
        table = cell["slot"][0]
        new = np.ones(len(first), bool)
        for earlier in range(table):
            new &= buckets[first, earlier] != buckets[second, earlier]
        first, second = first[new], second[new]
        if not len(first):
            return None
        links = np.bincount(first, weight[second], len(ids)) + np.bincount(second, weight[first], len(ids))
        # Following the least linked member from every member connects what the pairs connect.
        root = np.arange(len(ids))
        while True:
            lower = root.copy()
            np.minimum.at(lower, first, root[second])
            np.minimum.at(lower, second, root[first])
            if (lower == root).all():
                break
            root = lower
        told = np.flatnonzero((links > 0) | (root != np.arange(len(ids))))
        return ids[told], ids[root[told]], links[told].astype(np.int64)
    return compare


def near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    ``vectors`` has ``vec_id`` and ``embedding``. ``n_links`` counts the other
    rows found with a cosine of at least ``min_cosine``, ``component_id`` is
    the least ``vec_id`` that links lead to and ``kept`` whether it is the
    row's own. Equal vectors are compared once and count each. Vectors that are
    NULL, empty, zero or hold a NULL or non-finite number are linked with
    nothing. A NULL ``vec_id`` names a component only if all its members are
    NULL.
    """
    vector = F.col("embedding").cast("array<double>")
    rows = stored(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))
                  .withColumn("id", F.xxhash64(F.transform("vector", lambda x: x + F.lit(0.0)))), "vectors")  # -0.0 becomes 0.0
    classes = stored(_usable(rows), "vector_classes")
    hashed = stored(_hashed(classes), "vector_buckets")
    keyed = hashed.select("id", F.posexplode("buckets").alias("slot", "value"))
    members = bucket_blocks(keyed.select("id", "slot", F.xxhash64("slot", "value").alias("bucket")))
    members = members.join(hashed, "id").join(classes.select("id", "n", "vector"), "id")
    found = stored(map_cells(members, _compare(min_cosine), "id long, near long, links long"), "vector_links")

    parts = components(found.select(F.col("id").alias("a"), F.col("near").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = (classes.join(links, "id", "left").join(parts, "id", "left")
             .select("id", "least", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("root", "id").alias("root")))
    names = known.groupBy("root").agg(F.min("least").alias("component_id"))
    known = stored(join_groups(known.where("n_links > 0"), names, ["root"]).select("id", "n_links", "component_id"), "vector_components")
    named = join_groups(rows.select("vec_id", "id"), known, ["id"], "left")
    component = F.coalesce("component_id", "vec_id")
    return named.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                        component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))
