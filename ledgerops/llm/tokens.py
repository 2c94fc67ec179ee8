"""Encoding whole texts with a tokenizers file, each distinct word once."""

from __future__ import annotations

import os
import re
from functools import cache

import numpy as np

#: Cuts between words, where no token of a tokenizer that splits at white space can span.
_CUT = re.compile(r"(?<=\S)(?=[ \n]\S)")
_LONG_GAP = re.compile(r"\s\s\s")
#: Encoded words that a process keeps at most; then it starts afresh.
_KEPT_WORDS = 1_500_000


class _Words(dict):
    """Ids by word, as bytes; an unknown word is encoded when it is first asked for."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids


class TextEncoder:
    """Gives the ids that ``Tokenizer.encode`` gives without adding special tokens.

    A text is cut before the last space or line break ahead of each word; the
    pieces are encoded once and their ids joined. This holds for tokenizers
    whose pre-tokenizer leaves the last white space of a gap to the next word
    or to itself, as the usual byte-level and word-end ones do.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.words = _Words(self.tokenizer)

    def encode(self, text: str | None, end_id: int) -> np.ndarray:
        """Ids of the text and ``end_id`` behind them, as uint32; a NULL text is empty."""
        end = np.uint32(end_id).tobytes()
        if not text:
            return np.frombuffer(end, "<u4")
        if any(name in text for name in self.special):  # white space ahead of these joins differently
            return np.array([*self.tokenizer.encode(text, add_special_tokens=False).ids, end_id], "<u4")
        if "\0" in text or text[-1].isspace() or _LONG_GAP.search(text):
            pieces = _CUT.split(text)
        else:
            pieces = text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")
        if len(self.words) > _KEPT_WORDS:
            self.words.clear()
        return np.frombuffer(b"".join([*map(self.words.__getitem__, pieces), end]), "<u4")


@cache
def text_encoder(path: str) -> TextEncoder:
    """One encoder per process and file, so that tasks share what is already encoded."""
    return TextEncoder(path)
