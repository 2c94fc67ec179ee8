"""Counting word pieces with a linear longest-match automaton.

Greedy longest-match tokenization usually goes back after each piece. Here the
vocabulary is a trie in which every node knows where matching goes on when the
next character does not fit (its failure link) and how many pieces are complete
by then. One pass over a word gives its number of pieces; none is ever built.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

CONTINUATION = "##"
#: Runs of word characters, and every other visible character by itself.
_PARTS = re.compile(r"\w+|[^\w\s]")
_KEPT_WORDS = 1_500_000
_ROOT, _INNER = 0, 1


class _Counts(dict):
    """Pieces by word; an unknown word is matched when it is first asked for."""

    def __init__(self, pieces):
        self.pieces = pieces

    def __missing__(self, word: str) -> int:
        self[word] = count = sum(map(self.pieces, _PARTS.findall(word)))
        return count


class PieceCounter:
    """Numbers of pieces by longest match first; a piece inside a word is written with ## ahead."""

    def __init__(self, vocabulary: Iterable[str]):
        self.next: dict[tuple[int, str], int] = {}
        ends, parents = {}, [(0, ""), (0, "")]
        for piece in vocabulary:
            inner = piece.startswith(CONTINUATION) and piece != CONTINUATION
            node = _INNER if inner else _ROOT
            for c in piece.removeprefix(CONTINUATION) if inner else piece:
                if (node, c) not in self.next:
                    self.next[node, c] = len(parents)
                    parents.append((node, c))
                node = self.next[node, c]
            ends[node] = True
        n = len(parents)
        self.fail: list[int | None] = [None] * n
        self.popped = [0] * n
        depth = [0] * n
        for node in range(2, n):
            depth[node] = depth[parents[node][0]] + 1
        for node in sorted(range(2, n), key=depth.__getitem__):
            parent, c = parents[node]
            if node in ends:
                self.fail[node], self.popped[node] = _INNER, 1
                continue
            at, popped = self.fail[parent], self.popped[parent]
            while at is not None and (at, c) not in self.next:
                popped += self.popped[at]
                at = self.fail[at]
            if at is not None:
                self.fail[node], self.popped[node] = self.next[at, c], popped
        self.known = _Counts(self.pieces)

    def pieces(self, part: str) -> int:
        """Pieces of one word without white space; 1 (the unknown token) if it cannot be split."""
        node, count = _ROOT, 0
        for c in part:
            while (step := self.next.get((node, c))) is None:
                count += self.popped[node]
                node = self.fail[node]
                if node is None:
                    return 1
            node = step
        while node != _INNER:
            count += self.popped[node]
            node = self.fail[node]
            if node is None:
                return 1
        return count

    def count(self, text: str) -> int:
        """Pieces of a whole text; each distinct word is matched once."""
        if len(self.known) > _KEPT_WORDS:
            self.known.clear()
        return sum(map(self.known.__getitem__, text.split()))


def word_piece_vocabulary(model_path: str) -> list[str]:
    """The pieces of a sentencepiece model in ## notation, without control and byte pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return [p.removeprefix("▁") if p.startswith("▁") else CONTINUATION + p for p in pieces if p != "▁"]


def count_pieces(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Add ``n_pieces``, the number of word pieces of each whole ``text`` (0 if NULL or empty).

    A column of the same name is replaced. The vocabulary goes to every task;
    texts are counted where they are read.
    """
    columns = [c for c in docs.columns if c != "n_pieces"]
    chosen = docs.select(*columns)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = PieceCounter(vocabulary)
        for batch in batches:
            yield batch.assign(n_pieces=[counter.count(t) if t else 0 for t in batch["text"]])

    return chosen.mapInPandas(count, T.StructType([*chosen.schema, T.StructField("n_pieces", T.LongType())]))
