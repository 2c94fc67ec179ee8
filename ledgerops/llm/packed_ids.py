"""Token ids in files of fixed-width packed bits.

Every id takes as many bits as the largest id of the vocabulary needs. A file
holds blocks of ids, then an index: the byte offset of each block, and for each
document its id, its first token and whether its id is NULL. A reader unpacks
any range of ids with numpy after one seek.

Layout: blocks | offsets, doc_ids, starts (int64 each), null flags (uint8) |
footer of five int64: number of blocks, of documents and of ids, bits per id,
ids per block.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ledgerops.llm.tokens import text_encoder

BLOCK_IDS = 1 << 16


def pack(ids: np.ndarray, bits: int) -> bytes:
    """The lowest ``bits`` bits of each id, one after the other, filled up to a whole byte."""
    return np.packbits(np.unpackbits(ids.astype(">u4").view(np.uint8)).reshape(-1, 32)[:, 32 - bits :]).tobytes()


def unpack(data: bytes, lead: int, count: int, bits: int) -> np.ndarray:
    """``count`` ids of packed ``data`` after its first ``lead`` bits."""
    wide = np.zeros((count, 32), np.uint8)
    wide[:, 32 - bits :] = np.unpackbits(np.frombuffer(data, np.uint8), count=lead + count * bits)[lead:].reshape(count, bits)
    return np.packbits(wide).view(">u4").astype("<u4")


class PackedWriter:
    """Writes one file; :meth:`close` puts it in place whole, replacing what an earlier attempt left."""

    def __init__(self, path: str, bits: int):
        self.store, self.path = fs.FileSystem.from_uri(path)
        self.part = f"{self.path}.{uuid.uuid4().hex}.part"
        self.out, self.bits = self.store.open_output_stream(self.part), bits
        self.offsets, self.docs, self.starts, self.nulls = [], [], [], []
        self.waiting, self.n_waiting, self.n_ids = [], 0, 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.docs.append(0 if doc_id is None else doc_id)
        self.nulls.append(doc_id is None)
        self.starts.append(self.n_ids)
        self.n_ids += len(ids)
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= BLOCK_IDS:
            self._write(self.n_waiting // BLOCK_IDS * BLOCK_IDS)

    def _write(self, count: int) -> None:
        ids = np.concatenate(self.waiting)
        for at in range(0, count, BLOCK_IDS):
            self.offsets.append(self.out.tell())
            self.out.write(pack(ids[at : min(at + BLOCK_IDS, count)], self.bits))
        self.waiting, self.n_waiting = [ids[count:]], len(ids) - count

    def close(self) -> None:
        if self.n_waiting:
            self._write(self.n_waiting)
        for numbers in (self.offsets, self.docs, self.starts):
            self.out.write(np.array(numbers, "<i8").tobytes())
        self.out.write(np.array(self.nulls, np.uint8).tobytes())
        self.out.write(np.array([len(self.offsets), len(self.docs), self.n_ids, self.bits, BLOCK_IDS], "<i8").tobytes())
        self.out.close()
        self.store.move(self.part, self.path)


class PackedReader:
    """Random access to the ids of one file."""

    def __init__(self, path: str):
        store, inner = fs.FileSystem.from_uri(path)
        self.file = store.open_input_file(inner)
        size = self.file.size()
        n_blocks, n_docs, self.n_ids, self.bits, self.block_ids = np.frombuffer(self.file.read_at(40, size - 40), "<i8").tolist()
        length = 8 * n_blocks + 17 * n_docs
        index = self.file.read_at(length, size - 40 - length)
        self.offsets = np.frombuffer(index, "<i8", n_blocks)
        self.docs = np.frombuffer(index, "<i8", n_docs, 8 * n_blocks)
        self.starts = np.append(np.frombuffer(index, "<i8", n_docs, 8 * (n_blocks + n_docs)), self.n_ids)
        self.nulls = np.frombuffer(index, np.uint8, n_docs, 8 * n_blocks + 16 * n_docs).astype(bool)

    def read(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from position ``start``."""
        parts = []
        while count:
            block, at = divmod(start, self.block_ids)
            take, skip = min(count, self.block_ids - at), at * self.bits // 8
            data = self.file.read_at(((at + take) * self.bits + 7) // 8 - skip, int(self.offsets[block]) + skip)
            parts.append(unpack(data, at * self.bits - skip * 8, take, self.bits))
            start, count = start + take, count - take
        return np.concatenate(parts) if parts else np.empty(0, "<u4")


def write_packed(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> list[tuple[str, int, int]]:
    """Encode every ``text`` and write the ids into ``folder`` in ascending ``doc_id`` order.

    Returns (path, documents, ids) per file, in order; each file is one range
    of ``doc_id``. A NULL or empty text has the end id alone, a NULL
    ``doc_id`` comes first, equal ones follow each other. An empty table may
    give no file. ``folder`` must be one that all executors reach.
    """
    from tokenizers import Tokenizer

    vocabulary = Tokenizer.from_file(tokenizer_path).get_vocab_size(with_added_tokens=True)
    bits = max(vocabulary - 1, end_id, 1).bit_length()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, number = text_encoder(tokenizer_path), TaskContext.get().partitionId()
        path, writer = f"{folder}/{number:08d}.ids", None
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"].tolist()):
                writer = writer or PackedWriter(path, bits)
                writer.add(None if pd.isna(doc_id) else int(doc_id), encoder.encode(text, end_id))
        if writer:
            writer.close()
            yield pd.DataFrame({"path": [path], "docs": [len(writer.docs)], "ids": [writer.n_ids]})

    store, inner = fs.FileSystem.from_uri(folder)
    store.create_dir(inner)
    # A text that ties on doc_id is ordered by itself, so that a repeated attempt writes the same file.
    ordered = docs.select(docs["doc_id"].cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return sorted(tuple(r) for r in ordered.mapInPandas(write, "path string, docs long, ids long").collect())


def read_packed(spark, files: list[tuple[str, int, int]]) -> DataFrame:
    """Read files of :func:`write_packed` back.

    One row per document: ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens`` and ``ids_crc32``, the CRC-32 of its ids as little-endian
    32-bit integers. Each task reads one file after the other, a document at a
    time.
    """
    before = np.cumsum([0, *(n for _, _, n in files)]).tolist()
    listed = spark.createDataFrame([(path, start) for (path, _, _), start in zip(files, before)], "path string, start long")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, base in zip(batch["path"], batch["start"]):
                file = PackedReader(path)
                starts, lengths = file.starts[:-1], np.diff(file.starts)
                sums = [zlib.crc32(file.read(start, n).tobytes()) for start, n in zip(starts.tolist(), lengths.tolist())]
                yield pd.DataFrame({
                    "doc_id": pd.Series(file.docs, dtype="Int64").mask(file.nulls), "start": starts + base,
                    "n_tokens": lengths, "ids_crc32": np.array(sums, "i8")})

    return listed.repartition(max(1, len(files))).mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
