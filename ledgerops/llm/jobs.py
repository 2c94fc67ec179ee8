"""One entry point per corpus query: ``job(spark, tables_dir) -> DataFrame``.

``tables_dir`` holds ``documents.parquet`` (doc_id, text, lang, source),
``pages.parquet`` (page_id, url, html) and ``embeddings.parquet`` (vec_id,
embedding). Tokenizer files are looked up in the folder that the environment
variable TOKENIZER_DIR names, unless a folder is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerops.llm import fill_middle, mixing, near_texts, near_vectors, packed_ids, packing, page_text, quality, secrets, urls, wordpiece
from ledgerops.sources.tables import job_folder

#: Ends every document in token files and packed sequences.
END_ID = 2


def _table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet").select(*columns)


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page."""
    return page_text.extract_main_text(_table(spark, tables_dir, "pages", "page_id", "url", "html"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    docs = _table(spark, tables_dir, "documents", "doc_id", "source", "text")
    return mixing.plan_mix(mixing.sized(docs).drop("text")).select("doc_id", "size", "source_size", "target", "taken")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds credentials."""
    found = secrets.scan_secrets(_table(spark, tables_dir, "documents", "doc_id", "text"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_guess")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to crawl or keep, judged by URL alone."""
    return urls.filter_urls(_table(spark, tables_dir, "pages", "page_id", "url")).select("page_id", "host", "path", "rule", "verdict", "url_score")


def packed_token_ids(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes all documents as packed token ids and reports per document what the files hold."""
    docs = _table(spark, tables_dir, "documents", "doc_id", "text")
    files = packed_ids.write_packed(docs, job_folder(spark, "packed_ids"), _tokenizer("byte_bpe_50k.json", tokenizer_dir), END_ID)
    return packed_ids.read_packed(spark, files)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is good enough to keep."""
    docs = _table(spark, tables_dir, "documents", "doc_id", "text", "lang", "source")
    judged = quality.judge_quality(quality.text_statistics(docs).drop("text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def near_duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share most of their word shingles."""
    return near_texts.near_duplicates(_table(spark, tables_dir, "documents", "doc_id", "text"))


def word_piece_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of word pieces of every document."""
    vocabulary = wordpiece.word_piece_vocabulary(_tokenizer("piece_bpe_32k.model", tokenizer_dir))
    return wordpiece.count_pieces(_table(spark, tables_dir, "documents", "doc_id", "text"), vocabulary).select("doc_id", "n_pieces")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings that point almost the same way."""
    return near_vectors.near_vectors(_table(spark, tables_dir, "embeddings", "vec_id", "embedding"))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    docs = _table(spark, tables_dir, "documents", "doc_id", "text")
    return packing.pack_documents(docs, _tokenizer("word_bpe_49k.json", tokenizer_dir), END_ID)


def middles_to_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are rearranged for filling in their middle, with digests of the output and of the text rebuilt from it."""
    made = fill_middle.fill_in_middle(_table(spark, tables_dir, "documents", "doc_id", "text"))
    restored = fill_middle.restored_text(F.col("output"), F.col("form"))
    return made.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))
