"""Odd input of the corpus operators: columns with names they use themselves, endless words and values. All rows are made up for these tests."""

import time

import numpy as np
import pytest

from ledgerops.llm import near_texts, quality, secrets, shingles, urls

TEXT = " ".join(f"word{i} and more" for i in range(60))


def test_columns_with_names_of_working_columns_stay(spark):
    names = ("n", "N_", "centre", "x0", "row", "number", "text_measures", "text_hash", "text_hash_", "of_hash", "of_doc", "of_lang", "url_key", "of_url_key",
             "join_salt", "of_join_salt", "component_id", "half", "gram")
    rows = [(i, TEXT + f" {i}" * i, "en", "a", f"http://a.example.org/{i}", *[f"{name}{i}" for name in names]) for i in range(4)]
    table = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", "url", *names])
    expected = {row[0]: row for row in rows}
    for result, ids in ((quality.judge_quality(quality.text_statistics(table)), {0, 1, 2, 3}), (near_texts.one_of_each(table), {0}),
                        (urls.filter_urls(table), {0, 1, 2, 3}), (urls.filter_urls(table, rules=(("block", "org", "/1"),)), {0, 1, 2, 3})):
        found = {tuple(r) for r in result.select(*table.columns).collect()}
        assert found == {expected[i] for i in ids}


def test_a_word_of_any_length_is_one_word(monkeypatch):
    texts = [f"a b {'Long' * n} c d e" for n in (1, 40, 64, 300)] + ["x" * 500, "x" * 500 + " y", "B " * 400, " " * 300 + "z" * 256]
    whole = [shingles.shingle_set(text) for text in texts]
    assert [len(s) for s in whole] == [2, 2, 2, 2, 1, 1, 1, 1]
    monkeypatch.setattr(shingles, "_SEGMENT", 64)
    for text, expected in zip(texts, whole):
        assert (shingles.shingle_set(text) == expected).all()
    assert np.unique(np.concatenate(whole)).size == 12


@pytest.mark.parametrize("piece", ["login:", "pass", "token=a;", "login: ", "login中", "pwd:aaaaaaaa"])
def test_secret_scan_takes_linear_time(piece):
    started = time.process_time()
    secrets.find_secrets(piece * 60_000)
    assert time.process_time() - started < 10


def test_symbols_within_a_value_make_it_no_prose():
    text = "pwd Pa$$word! and login: https://www.example.com/signin?next=home"
    assert [text[start:end] for _, start, end in secrets.find_secrets(text)] == ["Pa$$word"]
