"""Rearranging documents so that a model learns to fill in a missing middle.

A text is seen as units: a word with the white space ahead of it, and white
space at the very end. Two cuts between units part it into prefix, middle and
suffix, which are written in another order behind markers. To find the cuts, a
Fenwick tree over fixed blocks of the UTF-8 text keeps how many units end and
how many code points begin in them; a binary descent leads to the block of a
cut, and only that block is searched for the cut itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Mark the parts in the output; a text that holds one of them stays as it is.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Documents in a hundred that are rearranged, and those of them that begin with their suffix.
REARRANGED, SUFFIX_FIRST = 50, 80

BLOCK_BYTES = 4096
#: Blocks whose bytes are looked at together while counting, which bounds the memory for very long texts.
_STRIPE = 256

ADDED = (T.StructType().add("n_units", "long").add("form", "string").add("prefix_chars", "long")
         .add("middle_chars", "long").add("output", "string"))


def unit_ends(data: np.ndarray, start: int, stop: int) -> np.ndarray:
    """For each byte from ``start`` to ``stop``: is it the last one of a unit?"""
    seen = data[start:stop + 1]
    space = (seen == 0x20) | (seen - np.uint8(0x09) < 5)
    ends = ~space[:stop - start]
    ends[:len(space) - 1] &= space[1:]
    if stop == len(data):
        ends[-1] = True
    return ends


def code_points(data: np.ndarray) -> np.ndarray:
    """For each byte: does a code point begin with it?"""
    return data & 0xC0 != 0x80


class UnitTree:
    """Units and code points of a UTF-8 text, in a Fenwick tree over its blocks."""

    def __init__(self, text: bytes, block: int = BLOCK_BYTES):
        self.data, self.block = np.frombuffer(text, np.uint8), block
        size = len(self.data)
        self.tree = np.zeros((-(-size // block) + 1, 2), np.int64)
        for start in range(0, size, _STRIPE * block):
            stop = min(size, start + _STRIPE * block)
            edges = np.arange(0, stop - start, block)
            filled = self.tree[start // block + 1:][:len(edges)]
            filled[:, 0] = np.add.reduceat(unit_ends(self.data, start, stop), edges, dtype=np.int64)
            filled[:, 1] = np.add.reduceat(code_points(self.data[start:stop]), edges, dtype=np.int64)
        step = 1
        while 2 * step < len(self.tree):
            wider = self.tree[2 * step::2 * step]
            wider += self.tree[step::2 * step][:len(wider)]
            step *= 2

    def n_units(self) -> int:
        total, at = 0, len(self.tree) - 1
        while at:
            total += int(self.tree[at, 0])
            at &= at - 1
        return total

    def end_of(self, units: int) -> tuple[int, int]:
        """Bytes and code points that the first ``units`` units take."""
        if units == 0:
            return 0, 0
        at, points, left = 0, 0, units
        for step in (1 << bit for bit in reversed(range(len(self.tree).bit_length()))):
            if at + step < len(self.tree) and self.tree[at + step, 0] < left:
                at += step
                left -= int(self.tree[at, 0])
                points += int(self.tree[at, 1])
        start = at * self.block
        ends = np.flatnonzero(unit_ends(self.data, start, min(len(self.data), start + self.block)))
        cut = start + int(ends[left - 1]) + 1
        return cut, points + int(np.count_nonzero(code_points(self.data[start:cut])))


def rearrange(text: bytes, draws: list[int]) -> tuple[int, str, int | None, int | None, bytes]:
    """Units, form, code points of prefix and middle, and the output for one text.

    ``draws`` are four random numbers: two for the cuts, one for whether to
    rearrange the text and one for which part comes first.
    """
    tree = UnitTree(text)
    n = tree.n_units()
    marks = [mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE)]
    if not text or draws[2] % 100 >= REARRANGED or any(mark in text for mark in marks):
        return n, "plain", None, None, text
    (first, before), (second, until) = map(tree.end_of, sorted(draw % (n + 1) for draw in draws[:2]))
    prefix, suffix = marks[0] + text[:first], marks[1] + text[second:]
    middle = marks[2] + text[first:second]
    if draws[3] % 100 < SUFFIX_FIRST:
        return n, "spm", before, until - before, suffix + prefix + middle
    return n, "psm", before, until - before, prefix + suffix + middle


def seeded_draws(seed: int, doc_id: int | None) -> list[int]:
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[at:at + 4], "big") for at in (0, 4, 8, 12)]


def fill_in_middle(docs: DataFrame, seed: int = 42) -> DataFrame:
    """Replace ``text`` by ``output``, the whole text in its drawn form.

    ``form`` is plain (unchanged), psm (prefix, suffix, middle) or spm
    (suffix, prefix, middle). ``n_units`` counts the text's units;
    ``prefix_chars`` and ``middle_chars`` are code points, NULL for plain ones.
    Other columns stay; one named like an added column is replaced.

    The draw depends on the seed and ``doc_id`` alone, so repeated rows come
    out alike; a NULL ``doc_id`` is one more id. A NULL or empty text gives an
    empty plain output, and an empty table an empty result. Texts are
    worked on where they are read, each by itself.
    """
    kept = [c for c in docs.columns if c != "text" and c not in ADDED.names]
    rows = docs.select(*kept, "text")

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            found = [rearrange(text or b"", seeded_draws(seed, doc_id))
                     for text, doc_id in zip(texts, batch.column("doc_id").to_pylist())]
            *figures, outputs = zip(*found) if found else [()] * 5
            types = (pa.int64(), pa.string(), pa.int64(), pa.int64())
            added = [pa.array(values, kind) for values, kind in zip(figures, types)]
            added.append(pa.array(outputs, pa.binary()).cast(pa.string()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *added], [*kept, *ADDED.names])

    return rows.mapInArrow(transform, T.StructType([*rows.select(*kept).schema, *ADDED]))


def restored_text(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)))
    in_order = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    return (F.when(form == "psm", F.concat(*[parts[i] for i in in_order["psm"]]))
            .when(form == "spm", F.concat(*[parts[i] for i in in_order["spm"]])).otherwise(output))
