"""Texts encoded word by word give the ids of one plain call. All texts are made up for this test."""

import json
import os
import random

import pytest
from tokenizers import Tokenizer

from ledgerops.llm.tokens import TextEncoder


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_names_of_special_tokens_in_a_text(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    with open(path) as file:
        special = [token["content"] for token in json.load(file)["added_tokens"]]
    plain, encoder, draw = Tokenizer.from_file(path), TextEncoder(path), random.Random(1)
    pieces = [*special[:20], *special[:3] * 3, "word", "Two", "é", " ", " ", "\n", "  ", "\t", "<|", "|>", "end", ".", "1,000"]
    for _ in range(3_000):
        text = "".join(draw.choices(pieces, k=draw.randrange(1, 12)))
        assert encoder.encode(text, 2).tolist() == [*plain.encode(text, add_special_tokens=False).ids, 2], repr(text)
