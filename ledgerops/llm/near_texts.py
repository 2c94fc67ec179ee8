"""Near-duplicate texts: MinHash signatures joined by Hamming distance, links confirmed on full shingle sets.

A signature has 32 symbols of 32 bits. Two texts of similarity 0.75 differ in
8 symbols on average. The symbols are split into 8 chunks of 4; two signatures
that differ in at most 15 symbols agree in some chunk up to one symbol, so
every way to leave one symbol out of a chunk gives a bucket key, and all pairs
within that distance meet in a bucket. Pairs beyond it meet by chance in nearly
all cases too; a pair of similarity 0.75 is missed about once in 50,000.

Texts with equal shingle sets form a class, and only classes are compared.
First each member of a bucket is checked against its nearest predecessor, and
what that links becomes one component. Only pairs across components are left to
check. They are all checked, within the buckets, so that a text travels once
for all its partners and no list of pairs is ever written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerops.llm.common import free_name, join_groups, stored
from ledgerops.llm.graphs import bucket_blocks, components, map_cells
from ledgerops.llm.shingles import common_counts, mix64, shingle_set, similarity_at_least

SYMBOLS, CHUNK = 32, 4
MIN_SIMILARITY_PERCENT = 75
#: Signatures that differ in more symbols are not checked: four standard deviations beyond the mean at similarity 0.75.
MAX_DIFFERENT = 18

_MULTIPLIERS = np.random.default_rng(20).integers(1, 1 << 63, (SYMBOLS, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Upper half of the least hash under each of 32 functions."""
    least = np.full(SYMBOLS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 1 << 14):
        least = np.minimum(least, mix64(shingles[None, at : at + (1 << 14)] * _MULTIPLIERS).min(axis=1))
    return (least >> np.uint64(32)).astype(np.uint32).view(np.int32)


def sign_texts(docs: DataFrame) -> DataFrame:
    """Each row's ``doc_id``, ``text_hash``, ``n_shingles``, ``text_class`` (one per distinct shingle set, NULL if empty) and ``signature``."""
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, classes, signatures = [], [], []
            for text in batch["text"]:
                shingles = shingle_set(text)
                sizes.append(len(shingles))
                full = len(shingles) > 0
                classes.append(int(mix64(mix64(shingles).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0]) if full else None)
                signatures.append(signature(shingles) if full else None)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "text_hash": batch["text_hash"], "n_shingles": sizes,
                                "text_class": pd.array(classes, "Int64"), "signature": signatures})

    return docs.select(docs["doc_id"].cast("long"), "text", F.xxhash64("text").alias("text_hash")).mapInPandas(
        sign, "doc_id long, text_hash long, n_shingles long, text_class long, signature array<int>")


def _bucket_keys(classes: DataFrame) -> DataFrame:
    keys = [F.xxhash64(F.lit(chunk + left_out), *[F.get("signature", F.lit(chunk + k)) for k in range(CHUNK) if k != left_out])
            for chunk in range(0, SYMBOLS, CHUNK) for left_out in range(CHUNK)]
    return classes.select("id", F.posexplode(F.array(*keys)).alias("slot", "bucket"))


def _near(cell: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Which members of a cell are within MAX_DIFFERENT symbols and of another ``part``: a matrix below its diagonal, and the distances."""
    part, side = cell["part"], cell["side"]
    different = np.zeros((len(part), len(part)), np.int8)
    for symbol in cell["signature"].T:
        different += symbol[:, None] != symbol
    near = (different <= MAX_DIFFERENT) & (part[:, None] != part)
    if side[0]:
        near &= side[:, None] != side
    return np.tril(near, -1), different


def _nearest(cell: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray] | None:
    """Each member with the nearest one before it."""
    ids = cell["id"]
    near, different = _near(cell)
    first = np.flatnonzero(near.any(axis=1))
    second = np.where(near[first], different[first], SYMBOLS + 1).argmin(axis=1)
    return (np.maximum(ids[first], ids[second]), np.minimum(ids[first], ids[second])) if len(first) else None


def _unchecked(cell: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All near pairs of a cell that share no earlier bucket, so that each pair counts in one cell only."""
    if (cell["part"] == cell["part"][0]).all():
        return np.empty(0, int), np.empty(0, int)
    first, second = np.nonzero(_near(cell)[0])
    same = (cell["signature"][first] == cell["signature"][second]).reshape(-1, SYMBOLS // CHUNK, CHUNK)
    shared = same.sum(axis=2, keepdims=True) - same == CHUNK - 1  # by chunk and symbol left out, as the slots run
    own = shared.reshape(-1, SYMBOLS).argmax(axis=1) == cell["slot"][first]
    return first[own], second[own]


def _with_unchecked(cell: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray] | None:
    """Members that stand in such a pair."""
    chosen = np.unique(np.concatenate(_unchecked(cell)))
    return (cell["cell"][chosen], cell["id"][chosen]) if len(chosen) else None


def _links_across(percent: int):
    def check(cell: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray] | None:
        """Links between parts; one for each two parts that no others connect."""
        first, second = _unchecked(cell)
        if not len(first):
            return None
        sets = [np.frombuffer(s, np.uint64) for s in cell["shingles"]]
        common, size = common_counts(sets, first, second), np.array([len(s) for s in sets])
        linked = 100 * common >= percent * (size[first] + size[second] - common)
        ids, part, above, found = cell["id"], cell["part"].tolist(), {}, []

        def top(p: int) -> int:
            while p in above:
                p = above[p]
            return p

        for i, j in zip(first[linked].tolist(), second[linked].tolist()):
            if (a := top(part[i])) != (b := top(part[j])):
                above[a] = b
                found.append((i, j))
        return tuple(ids[list(side)] for side in zip(*found)) if found else None
    return check


def _texts(docs: DataFrame, signed: DataFrame, wanted: DataFrame) -> DataFrame:
    """One text of each wanted class, as ``id`` and ``text``."""
    chosen = (signed.where("text_class is not null").groupBy(F.col("text_class").alias("id"))
              .agg(F.min(F.struct("doc_id", "text_hash")).alias("row")).join(wanted, "id")
              .select("id", F.col("row.doc_id").alias("of_doc"), F.col("row.text_hash").alias("of_hash")))
    plain = docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    found = plain.join(chosen, (plain["text_hash"] == chosen["of_hash"]) & plain["doc_id"].eqNullSafe(chosen["of_doc"]))
    return stored(found.select("id", "text").dropDuplicates(["id"]), "near_texts")


def _shingles(texts: DataFrame) -> DataFrame:
    """The full shingle set of each text, as bytes."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "shingles": [shingle_set(t).tobytes() for t in batch["text"]]})

    return texts.mapInPandas(cut, "id long, shingles binary")


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Those pairs whose full shingle sets are similar enough."""
    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, shingles = None, None
        for batch in batches:
            keep = []
            for a, text_a, text_b in zip(batch["a"].tolist(), batch["text_a"], batch["text_b"]):
                if a != last:
                    last, shingles = a, shingle_set(text_a)
                keep.append(similarity_at_least(shingles, shingle_set(text_b), percent))
            yield batch.loc[keep, ["a", "b"]]

    sided = stored(pairs, "near_pairs").join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    sided = sided.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    return stored(sided.select("a", "b", "text_a", "text_b").mapInPandas(check, "a long, b long"), "near_links")


def near_duplicates(docs: DataFrame, percent: int = MIN_SIMILARITY_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id``, ``kept``, ``text_group`` and ``text_hash`` for every row of ``docs``.

    Texts are linked if 100 * intersection >= percent * union of their 5-word
    shingle sets. ``component_id`` is the least ``doc_id`` that links lead to,
    ``kept`` whether it is the row's own. A text without words is linked with
    nothing. Repeated rows are linked like any equal texts. A NULL ``doc_id``
    can belong to a component but names one only if all its members are NULL.
    ``text_group`` tells components apart even where a ``doc_id`` is repeated.
    """
    signed = stored(sign_texts(docs), "text_signatures")
    classes = stored(signed.where("text_class is not null").groupBy(F.col("text_class").alias("id")).agg(
        F.count("*").alias("n"), F.min("doc_id").alias("least"), F.first("signature").alias("signature")), "text_classes")

    members = bucket_blocks(_bucket_keys(classes)).join(classes.select("id", "signature"), "id")
    members = stored(members, "text_buckets")
    texts = _texts(docs, signed, members.select("id").distinct())
    nearest = map_cells(members.withColumn("part", F.col("id")), _nearest, "a long, b long").distinct()
    links = _confirmed(nearest, texts, percent)
    across = members.join(components(links), "id", "left").withColumn("part", F.coalesce("root", "id")).drop("root")
    across = stored(across, "text_parts")
    left = stored(map_cells(across, _with_unchecked, "cell long, id long"), "texts_left")
    across = across.join(left, ["cell", "id"]).join(_shingles(texts.join(left.select("id").distinct(), "id")), "id")
    links = links.union(map_cells(across, _links_across(percent), "a long, b long"))
    parts = components(links)

    # Only texts that share a class or a component need to be told whose they are.
    shared = classes.join(parts, "id", "left").where("n > 1 or root is not null").select("id", "least", F.coalesce("root", "id").alias("root"))
    names = shared.groupBy("root").agg(F.min("least").alias("component_id"))
    shared = stored(join_groups(shared, names, ["root"]).select(F.col("id").alias("text_class"), "component_id", "root"), "text_components")
    named = join_groups(signed.select("doc_id", "n_shingles", "text_class", "text_hash"), shared, ["text_class"], "left")
    component = F.coalesce("component_id", "doc_id")
    return named.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"),
                        F.coalesce("root", "text_class").alias("text_group"), "text_hash")


def one_of_each(docs: DataFrame, percent: int = MIN_SIMILARITY_PERCENT) -> DataFrame:
    """``docs`` with one row of each group of near-duplicate texts: that of the least ``doc_id``.

    If several texts of a group carry that ``doc_id``, one of them stays; equal
    rows count as one. A text that shares its ``doc_id`` with a dropped one is
    not dropped for it.
    """
    judged = near_duplicates(docs, percent).where("kept")
    chosen = judged.groupBy("text_group", F.col("component_id").alias("of_doc")).agg(F.min("text_hash").alias("of_hash"))
    name = free_name(docs, "text_hash")
    hashed = docs.withColumn(name, F.xxhash64("text"))
    same = (hashed[name] == chosen["of_hash"]) & hashed["doc_id"].eqNullSafe(chosen["of_doc"])
    return hashed.join(chosen, same, "left_semi").dropDuplicates(["doc_id", name]).select(*docs.columns)
