"""Packing documents into training sequences by order-preserving dynamic programming.

The documents of a partition form one stream of ids. A sequence is a window of
the stream; a cut may fall at a document's end for nothing, at a sentence's end
for a small penalty and elsewhere for a larger one. The cuts with the least sum
of padding and penalties are found in one pass: with f(j) the least cost of
ending a window at j, f(j) = penalty(j) + size - j + min over i of (f(i) + i),
and the minimum over the last ``size`` positions is kept in a monotone queue.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ledgerops.llm.tokens import text_encoder

SEQUENCE_TOKENS = 4096
#: What a cut costs, in tokens of padding.
SENTENCE_CUT, INNER_CUT = 4, 64
#: Cuts inside a sentence are tried at multiples of this many tokens.
INNER_STEP = 64
#: Tokens gathered before cuts are fixed; the last window stays open for what follows.
GATHERED_TOKENS = 1 << 20


def best_cuts(ends: np.ndarray, penalties: np.ndarray, size: int) -> list[int]:
    """Window ends from the given positions (ascending, the last one forced) with the least cost.

    Consecutive positions, the first one counted from 0, must not lie more
    than ``size`` apart.
    """
    queue: deque[tuple[int, int, int]] = deque([(0, 0, -1)])  # (f(i) + i, i, index), values ascending
    came_from: list[int] = []
    for index, (at, penalty) in enumerate(zip(ends.tolist(), penalties.tolist())):
        while queue[0][1] < at - size:
            queue.popleft()
        least, _, before = queue[0]
        came_from.append(before)
        value = least + penalty + size  # f(at) + at
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, at, index))
    cuts, index = [], len(came_from) - 1
    while index >= 0:
        cuts.append(int(ends[index]))
        index = came_from[index]
    return cuts[::-1]


def cut_rest(length: int, size: int) -> list[int]:
    """Lengths of the sequences for the end of a stream; one of a power of two needs no padding."""
    if length & (length - 1) == 0:
        return [length]
    power = 1 << (length.bit_length() - 1)
    parts = [power, *cut_rest(length - power, size)]
    last = parts[-1]
    cost = INNER_CUT * (len(parts) - 1) + (size - last if last & (last - 1) else 0)
    return parts if cost < size - length else [length]


class _Stream:
    """Gathers the ids of documents and hands out pieces of finished sequences."""

    def __init__(self, size: int, sentence_end: np.ndarray, first_sequence: int):
        self.size, self.sentence_end, self.sequence = size, sentence_end, first_sequence
        self.docs: deque[tuple[int | None, np.ndarray, int]] = deque()  # id, ids, how many are handed out
        self.gathered = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.docs.append((doc_id, ids, 0))
        self.gathered += len(ids)

    def _cuts(self) -> list[int]:
        ids = np.concatenate([ids[done:] for _, ids, done in self.docs])
        penalty = np.full(len(ids) + 1, -1)
        penalty[INNER_STEP::INNER_STEP] = INNER_CUT
        penalty[1:][self.sentence_end[ids]] = SENTENCE_CUT
        penalty[np.cumsum([len(ids) - done for _, ids, done in self.docs])] = 0
        penalty[0] = -1
        ends = np.flatnonzero(penalty >= 0)
        return best_cuts(ends, penalty[ends], self.size)

    def finished(self, last: bool) -> Iterator[tuple]:
        """Rows (doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset)."""
        if not self.docs:
            return
        cuts = self._cuts()
        before = cuts[-2] if len(cuts) > 1 else 0
        lengths = np.diff([0, *cuts[:-1]]).tolist()
        if last:
            lengths += cut_rest(cuts[-1] - before, self.size)
        for length in lengths:
            offset = 0
            while offset < length:
                doc_id, ids, done = self.docs[0]
                take = min(len(ids) - done, length - offset)
                yield doc_id, done, take, zlib.crc32(ids[done : done + take].tobytes()), len(ids), self.sequence, offset
                offset += take
                if done + take == len(ids):
                    self.docs.popleft()
                else:
                    self.docs[0] = (doc_id, ids, done + take)
            self.gathered -= length
            self.sequence += 1


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack every ``text`` into sequences of at most ``size`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (its document's ids before
    it), ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit
    integers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    Documents keep the table's order within a partition, and each partition
    ends its last sequence. Only that one may be short: it is padded unless its
    length is a power of two. A NULL or empty text has the end id alone; a NULL
    ``doc_id`` and repeated rows are packed like others. No shuffle.
    """
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    names = [part.split()[0] for part in schema.split(", ")]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(tokenizer_path)
        vocabulary = encoder.tokenizer.get_vocab(with_added_tokens=True)
        sentence_end = np.zeros(max(max(vocabulary.values()), end_id) + 1, bool)
        sentence_end[[i for piece, i in vocabulary.items() if piece.removesuffix("</w>")[-1:] in (".", "!", "?")]] = True
        stream = _Stream(size, sentence_end, TaskContext.get().partitionId() << 40)
        frame = lambda rows: pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"].tolist()):
                stream.add(None if pd.isna(doc_id) else int(doc_id), encoder.encode(text, end_id))
                if stream.gathered >= GATHERED_TOKENS:
                    yield frame([*stream.finished(last=False)])
        if rows := [*stream.finished(last=True)]:
            yield frame(rows)

    return docs.select(docs["doc_id"].cast("long"), "text").mapInPandas(pack, schema)
