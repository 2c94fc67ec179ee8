"""Comparing the members of many buckets, and joining links to components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerops.llm.common import join_groups, stored

#: Members of a bucket that are compared in one go; larger buckets are compared block by block.
BLOCK_MEMBERS = 1024


def bucket_blocks(keyed: DataFrame, block: int = BLOCK_MEMBERS) -> DataFrame:
    """Deal buckets into groups of at most two blocks so that any two members of a bucket meet in one.

    ``keyed`` has ``id`` and ``bucket`` (long). Adds ``cell`` (the group) and
    ``side``: 0 in a group of one block, else 1 or 2,
    where only members of different sides are to be compared. Buckets with one
    member are left out.
    """
    sizes = keyed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    sizes = sizes.select("bucket", F.ceil(F.col("n") / block).cast("int").alias("blocks"))
    members = join_groups(keyed, sizes, ["bucket"]).withColumns({
        "own": F.expr("cast(pmod(xxhash64(id), blocks) as int)"), "other": F.explode(F.expr("sequence(0, blocks - 1)"))})
    return members.select(*keyed.columns, F.expr("xxhash64(bucket, least(own, other), greatest(own, other))").alias("cell"),
                          F.expr("case when own = other then 0 when own < other then 1 else 2 end").alias("side"))


def _arrays(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Columns as arrays; a list column, whose lists are equally long, has two dimensions."""
    return {name: column.flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
            if pa.types.is_list(column.type) else column.to_numpy(zero_copy_only=False)
            for name, column in zip(batch.schema.names, batch.columns)}


def _even(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch where the lists of a column change their length."""
    change = np.zeros(max(len(batch) - 1, 0), bool)
    for column in batch.columns:
        if pa.types.is_list(column.type):
            change |= np.diff(column.offsets.to_numpy(), 2) != 0
    cuts = [0, *(np.flatnonzero(change) + 1).tolist(), len(batch)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def map_cells(members: DataFrame, compare: Callable[[dict[str, np.ndarray]], tuple[np.ndarray, ...] | None], schema: str) -> DataFrame:
    """Call ``compare`` with the columns of one ``cell`` after the other; it returns columns of ``schema`` or None.

    The lists of a column are equally long within a cell; cells may differ.
    """
    names = [field.strip().split()[0] for field in schema.split(",")]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: dict[str, np.ndarray] | None = None
        for batch in (part for whole in batches for part in _even(whole)):
            rows = _arrays(batch)
            if rest is not None and any(rest[name].shape[1:] != values.shape[1:] for name, values in rows.items()):
                if (last := compare(rest)) is not None:  # lists of another length are another cell's
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in last], names)
                rest = None
            if rest is not None:
                rows = {name: np.concatenate([rest[name], values]) for name, values in rows.items()}
            cells = rows["cell"]
            cuts = [0, *(np.flatnonzero(cells[1:] != cells[:-1]) + 1).tolist()]
            found = [compare({name: values[start:end] for name, values in rows.items()}) for start, end in zip(cuts, cuts[1:])]
            rest = {name: values[cuts[-1] :] for name, values in rows.items()}  # may go on in the next batch
            if found := [f for f in found if f is not None]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names)
        if rest is not None and (last := compare(rest)) is not None:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in last], names)

    return members.repartition("cell").sortWithinPartitions("cell").mapInArrow(walk, schema)


def components(links: DataFrame) -> DataFrame:
    """The connected component of every node that ``links`` (``a``, ``b``) name, as ``id`` and ``root``.

    Each pass lets every node follow its first neighbour in a random order and
    then joins nodes with the ones they follow, which leaves a fraction of the
    nodes; passes end when no link is left. All members of a component get the
    same ``root``, one of them.
    """
    links = stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct(), "links")
    levels: list[DataFrame] = []
    while not links.isEmpty():
        order = len(levels)
        both = links.select(F.col("a").alias("id"), F.col("b").alias("near")).union(links.select("b", "a"))
        follows = both.groupBy("id").agg(F.min(F.struct(F.xxhash64("near", F.lit(order)).alias("rank"), "near")).alias("first"))
        levels.append(stored(follows.select("id", F.when(F.col("first.rank") < F.xxhash64("id", F.lit(order)), F.col("first.near"))
                                            .otherwise(F.col("id")).alias("root")), "followed"))
        ends = join_groups(links, levels[-1].select(F.col("id").alias("a"), F.col("root").alias("root_a")), ["a"])
        ends = join_groups(ends, levels[-1].select(F.col("id").alias("b"), F.col("root").alias("root_b")), ["b"])
        links = stored(ends.select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b"))
                       .where("a <> b").distinct(), "links")
    if not levels:
        return links.select(F.col("a").alias("id"), F.col("b").alias("root"))
    found = levels.pop()
    while levels:
        above = found.select(F.col("id").alias("root"), F.col("root").alias("top"))
        found = join_groups(levels.pop(), above, ["root"], "left").select("id", F.coalesce("top", "root").alias("root"))
    return stored(found, "components")
