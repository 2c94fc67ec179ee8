"""Formatting conversations whose turns hold text, images, audio and documents.

A visitor walks the typed parts of a turn and flattens them into one string:
text is kept, any other part becomes a placeholder, and what it refers to is
recorded with the number of tokens that the model will put in its place. Turns
are marked by control strings. All of these begin with ``<|``; where a text
holds that itself, a backslash is set between the two characters, and taken
out on reading, so no text can open or close a turn.

Every turn is formatted by itself, so a conversation may have any number of them;
in order, their strings are the conversation.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The parts of a turn; each type uses the fields that concern it.
PARTS = "array<struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>>"
_FORMATTED = ("formatted string, learned array<struct<start:long,end:long>>, "
              "attachments array<struct<type:string,ref:string,at:long,n_tokens:long>>, attachment_tokens long")
_READ = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

START, END = "<|im_start|>", "<|im_end|>"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
#: Roles whose text a model learns to write.
LEARNED_ROLES = ("assistant",)

_OPENING, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")
_TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + "\n", re.DOTALL)
_PLACEHOLDER = re.compile("|".join(map(re.escape, PLACEHOLDERS.values())))


class Expansion(NamedTuple):
    """How many tokens stand for an attachment in the model's input; one of unknown size counts as one token."""

    image_patch: int = 28
    audio_tokens_a_second: float = 25.0
    tokens_a_page: int = 768

    def image(self, part: dict[str, Any]) -> float:
        return math.ceil((part["width"] or 0) / self.image_patch) * math.ceil((part["height"] or 0) / self.image_patch)

    def audio(self, part: dict[str, Any]) -> float:
        return (part["seconds"] or 0) * self.audio_tokens_a_second

    def document(self, part: dict[str, Any]) -> float:
        return (part["pages"] or 0) * self.tokens_a_page


def escape(text: str) -> str:
    """The text without control strings."""
    return _OPENING.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def _role_line(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role_of(line: str) -> str:
    return re.sub(r"\\(.)", lambda found: "\n" if found[1] == "n" else found[1], unescape(line))


class PartVisitor:
    """Flattens the parts it visits, one after the other, behind an opening string."""

    def __init__(self, opening: str, expansion: Expansion):
        self.expansion = expansion
        self.pieces, self.length = [opening], len(opening)
        self.texts: list[tuple[int, int]] = []
        self.attachments: list[dict[str, Any]] = []
        self._run: list[str] = []
        self._visits = {"text": self.visit_text, "image": self.visit_attachment, "audio": self.visit_attachment,
                        "document": self.visit_attachment}

    def visit(self, part: dict[str, Any] | None) -> None:
        """A part of an unknown type counts as text; one that is NULL says nothing."""
        if part is not None:
            self._visits.get(part["type"], self.visit_text)(part)

    def visit_text(self, part: dict[str, Any]) -> None:
        self._run.append(part["text"] or "")

    def visit_attachment(self, part: dict[str, Any]) -> None:
        self._end_text()
        n_tokens = max(1, math.ceil(getattr(self.expansion, part["type"])(part)))
        self.attachments.append({"type": part["type"], "ref": part["ref"], "at": self.length, "n_tokens": n_tokens})
        self._append(PLACEHOLDERS[part["type"]])

    def _append(self, piece: str) -> None:
        self.pieces.append(piece)
        self.length += len(piece)

    def _end_text(self) -> None:
        """Texts in a row are escaped as one, as they may form a control string together."""
        if text := escape("".join(self._run)):
            self.texts.append((self.length, self.length + len(text)))
            self._append(text)
        self._run.clear()

    def finish(self, closing: str) -> str:
        self._end_text()
        self._append(closing)
        return "".join(self.pieces)


def format_turn(role: str | None, parts: list[dict[str, Any] | None] | None,
                expansion: Expansion = Expansion()) -> dict[str, Any]:
    """One turn as a string, with its learned spans and attachments (positions in code points)."""
    visitor = PartVisitor(f"{START}{_role_line(role or '')}\n", expansion)
    for part in parts or ():
        visitor.visit(part)
    formatted = visitor.finish(END + "\n")
    learned = visitor.texts if role in LEARNED_ROLES else []
    return {"formatted": formatted, "learned": [{"start": a, "end": b} for a, b in learned],
            "attachments": visitor.attachments, "attachment_tokens": sum(a["n_tokens"] for a in visitor.attachments)}


def read_turns(formatted: str) -> list[tuple[str, list[str]]]:
    """Role and texts of every turn in a formatted string; placeholders stand between the texts."""
    turns, at = [], 0
    for turn in _TURN.finditer(formatted):
        if turn.start() != at:
            break
        turns.append((_role_of(turn[1]), [unescape(text) for text in _PLACEHOLDER.split(turn[2])]))
        at = turn.end()
    if at != len(formatted):
        raise ValueError(f"no turn begins at character {at}")
    return turns


def text_turns(turns: DataFrame) -> DataFrame:
    """Give turns of plain ``text`` the typed parts that :func:`format_conversations` takes."""
    return turns.select("conv_id", "turn", "role", F.array(F.struct(
        F.lit("text"), "text", *[F.lit(None)] * 5)).cast(PARTS).alias("parts"))


def format_conversations(turns: DataFrame, expansion: Expansion = Expansion()) -> DataFrame:
    """Format each turn (``conv_id``, ``turn``, ``role``, ``parts``) of all conversations.

    Returns per turn ``conv_id``, ``turn``, ``formatted``; ``learned``, the
    spans that a model learns to write; ``attachments`` in order, each with its
    type, ``ref``, the position ``at`` of its placeholder and ``n_tokens``; and their sum ``attachment_tokens``.

    A NULL role or text is empty, a turn without parts has no text. Repeated
    rows are turns of their own. Columns beside the four are left out. An empty
    table gives an empty result.
    """
    rows = turns.select("conv_id", "turn", "role", "parts")
    schema = T.StructType([rows.schema["conv_id"], rows.schema["turn"], *T.StructType.fromDDL(_FORMATTED)])

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(schema)
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": row["conv_id"], "turn": row["turn"], **format_turn(row["role"], row["parts"], expansion)}
                 for row in batch.to_pylist()], arrow)

    return rows.mapInArrow(transform, schema)


class _Reading:
    """What is read of one conversation so far."""

    def __init__(self, conv_id: Any):
        self.conv_id, self.n_turns, self.learned_chars, self.chars = conv_id, 0, 0, 0
        self.turns, self.learned = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, spans: list[dict[str, int]]) -> None:
        for role, texts in read_turns(formatted):
            self.n_turns += 1
            self.turns.update(f"{role}\n{''.join(texts)}\n".encode())
        for span in spans:
            text = unescape(formatted[span["start"]:span["end"]])
            self.learned_chars += len(text)
            self.learned.update(text.encode())
        self.chars += len(formatted)

    def row(self) -> dict[str, Any]:
        return {"conv_id": self.conv_id, "n_turns": self.n_turns, "turns_sha256": self.turns.hexdigest(),
                "loss_chars": self.learned_chars, "loss_sha256": self.learned.hexdigest(), "formatted_chars": self.chars}


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Per conversation, what its formatted turns hold when they are read back.

    Digests of all roles and texts, and of all text that a model learns to write.
    Turns follow one another by ``turn`` (NULL first), equal ones by their string. They are
    streamed through the digests, so a conversation of any length takes
    little memory; its turns do pass through one task, as a digest needs them in order.
    """
    columns = ["conv_id", "turn", "formatted"]
    ordered = formatted.select(*columns, "learned").repartition("conv_id").sortWithinPartitions(*columns)
    schema = T.StructType([ordered.schema["conv_id"], *T.StructType.fromDDL(_READ)])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow, reading = to_arrow_schema(schema), None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if reading is None or reading.conv_id != row["conv_id"]:
                    done += [reading.row()] if reading else []
                    reading = _Reading(row["conv_id"])
                reading.add(row["formatted"], row["learned"])
            yield pa.RecordBatch.from_pylist(done, arrow)
        if reading:
            yield pa.RecordBatch.from_pylist([reading.row()], arrow)

    return ordered.mapInArrow(digest, schema)
