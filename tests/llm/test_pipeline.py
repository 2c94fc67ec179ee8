"""The corpus pipeline from end to end."""

import pytest

import corpus_pipeline
from tests.conftest import data_dir


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_kept_documents_are_packed_whole(spark, tables):
    pieces = corpus_pipeline.run(spark, data_dir(tables)).collect()
    known = {r.doc_id for r in spark.read.parquet(data_dir(tables) + "/documents.parquet").select("doc_id").collect()}
    assert pieces and {p.doc_id for p in pieces} <= known
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in sequences.values():
        ends = [0, *(offset + length for offset, length in sorted(parts))]
        assert [offset for offset, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 4096


def test_each_stage_takes_what_the_one_before_returns(spark):
    docs = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, "").columns == docs.columns, name
        assert stage(spark, docs.limit(0), "").collect() == []
