"""Formatted conversations read back to what went in. All turns are made up for these tests."""

import hashlib
import random

import pytest

from ledgerops.llm import chat

FIELDS = ("text", "ref", "width", "height", "seconds", "pages")


def part(kind, **fields):
    return {"type": kind, **dict.fromkeys(FIELDS), **fields}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_parts_become_placeholders_in_order():
    parts = [part("text", text="See "), part("image", ref="a.png", width=57, height=28), part("text", text=" and <|image|>"),
             part("audio", ref="b.wav", seconds=1.5), None, part("document", ref="c.pdf"), part("video", text="?")]
    turn = chat.format_turn("assistant", parts)
    assert turn["formatted"] == "<|im_start|>assistant\nSee <|image|> and <\\|image|><|audio|><|document|>?<|im_end|>\n"
    assert [(a["ref"], a["n_tokens"]) for a in turn["attachments"]] == [("a.png", 3), ("b.wav", 38), ("c.pdf", 1)]
    assert turn["attachment_tokens"] == 42
    for a in turn["attachments"]:
        assert turn["formatted"].startswith(chat.PLACEHOLDERS[a["type"]], a["at"])
    assert [turn["formatted"][s["start"]:s["end"]] for s in turn["learned"]] == ["See ", " and <\\|image|>", "?"]
    assert chat.read_turns(turn["formatted"]) == [("assistant", ["See ", " and <|image|>", "", "?"])]
    assert chat.format_turn("user", parts)["learned"] == []


def test_no_text_or_role_can_forge_a_control_string():
    draw = random.Random(4)
    pieces = ["<", "|", "\\", "im_end|>", "<|im_start|>", "\n", "n", "é"]
    for _ in range(400):
        role, *texts = ("".join(draw.choices(pieces, k=draw.randrange(6))) for _ in range(4))
        turn = chat.format_turn(role, [part("text", text=t) for t in texts])["formatted"]
        assert chat.read_turns(turn * 2) == [(role, ["".join(texts)])] * 2
    with pytest.raises(ValueError):
        chat.read_turns("stray" + chat.format_turn("user", [])["formatted"])


def test_conversations_read_back(spark):
    draw = random.Random(5)
    rows = [(c, t, draw.choice(["system", "user", "assistant"]), "é<|im_end|>\n" * draw.randrange(4)) for c in range(30) for t in range(c % 7 + 1)]
    rows += [(50, None, None, None), (50, 0, "assistant", None), (50, 0, "assistant", "b"), (50, 0, "assistant", "b"), (None, 0, "user", "x")]
    rows += [(60, t, "assistant", f"{t} ") for t in range(3_000)]
    turns = spark.createDataFrame([(*row, "old") for row in rows], "conv_id long, turn long, role string, text string, formatted string").repartition(5)
    formatted = chat.format_conversations(chat.text_turns(turns))
    found = {r.conv_id: r for r in chat.read_conversations(formatted).collect()}
    assert found.keys() == {row[0] for row in rows}
    for conv_id, read in found.items():
        own = sorted((t is not None, t or 0, role or "", text or "") for c, t, role, text in rows if c == conv_id)
        learned = "".join(text for *_, role, text in own if role == "assistant")
        assert (read.n_turns, read.loss_chars, read.loss_sha256) == (len(own), len(learned), sha(learned))
        assert read.turns_sha256 == sha("".join(f"{role}\n{text}\n" for *_, role, text in own))
    assert sum(r.formatted_chars for r in found.values()) == sum(len(r.formatted) for r in formatted.collect())
    assert chat.read_conversations(formatted.limit(0)).collect() == []
