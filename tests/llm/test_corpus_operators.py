"""Corpus operators against plain computations on small rows built here.

All texts, URLs and credentials are made up for these tests.
"""

import os
import random
import re
import zlib

import numpy as np
import pytest

from ledgerops.llm import mixing, near_texts, near_vectors, packed_ids, packing, page_text, quality, secrets, urls, wordpiece
from ledgerops.llm.shingles import shingle_set

WORDS = "the of and water stone river cloud green bright under over walks runs sleeps house tree wind slow north".split()
DOCS = "doc_id long, text string, lang string, source string, size string, kept string, text_hash string"


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sentence(draw, n):
    return " ".join(draw.choice(WORDS) + draw.choice(["", "s", "ly", "ing", str(draw.randrange(50))]) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    found = [sentence(draw, draw.randrange(60, 200)) for _ in range(40)]
    base = found[0].split()
    found += [" ".join(base[:-k]) for k in range(1, 12)]  # a chain of near copies
    return [*found, found[3], found[3].upper(), None, "", "one two", "One  two", " \n", "x" * 300_000, "a  b\n\n\n c\t", "é ́x \x1c!",
            "from one end of", "\fforty\vtwo rff\f"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, ["a", "b", None][i % 3], "old", "old", "old") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], (None, texts[7], None, None, None, None, None)], DOCS).repartition(3)


def test_every_operator_takes_an_empty_table(spark):
    empty = spark.createDataFrame([], DOCS)
    pages = spark.createDataFrame([], "page_id long, url string, html string, host string")
    for result in (mixing.plan_mix(mixing.sized(empty)), secrets.scan_secrets(empty), quality.judge_quality(quality.text_statistics(empty)),
                   near_texts.near_duplicates(empty), near_texts.one_of_each(empty), wordpiece.count_pieces(empty, ["a"]),
                   packing.pack_documents(empty, tokenizer("word_bpe_49k.json"), 2), urls.filter_urls(pages), page_text.extract_main_text(pages),
                   near_vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))):
        assert result.collect() == []


def test_mix_takes_each_sources_target_and_text_parts_add_up(docs, texts):
    mixed = mixing.plan_mix(mixing.sized(docs), block_words=4)
    rows = mixed.collect()
    count = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    assert all(r.size == count(r.text) and r.taken <= 3 * r.size for r in rows)
    for source in ("a", "b", None):
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 4
    assert abs(sum({r.source: r.target for r in rows}.values()) - sum(r.size for r in rows)) < 1e-6
    parts = mixing.materialise_mix(mixed).collect()
    assert sum(count(r.text) for r in parts) == sum(r.taken for r in rows)
    known = {word for t in texts for word in re.findall(r"[^\x20\x09-\x0D]+", t or "")}
    assert all(known.issuperset(re.findall(r"[^\x20\x09-\x0D]+", r.text)) for r in parts)
    assert {(r.doc_id, r.taken) for r in rows} == {(r.doc_id, r.taken) for r in mixing.plan_mix(mixing.sized(docs), block_words=4).collect()}


def test_a_tiny_source_gets_its_target(spark):
    rows = [(1, "a", "w " * 20), (2, "b", "w " * 30), (3, "c", "w " * 5_000), (4, "d", "w")]
    mixed = mixing.plan_mix(mixing.sized(spark.createDataFrame(rows, "doc_id long, source string, text string"))).collect()
    assert {r.source: r.taken for r in mixed if r.source != "c"} == {"a": 60, "b": 90, "d": 3}
    assert sum(r.taken for r in mixed) == 5_051


def test_apportionment_equals_handing_out_seats_singly():
    draw = np.random.default_rng(3)
    for _ in range(30):
        votes, seats = draw.integers(0, 50, 7).astype(float), int(draw.integers(0, 40))
        expected = np.zeros(7, int)
        for _ in range(seats if votes.sum() else 0):
            expected[(votes / (2 * expected + 1)).argmax()] += 1
        assert mixing.apportion(votes, seats).tolist() == expected.tolist()
    assert mixing.share_out([10, 10, 100], [1, 10, 1]) == pytest.approx([30, 30, 60])


def test_secrets():
    hex_run = "0123456789abcdef" * 2
    text = f'é Password = "hunter2x" token: ab AKIA{"B" * 16} {hex_run} login is kX9mQ2vLp77, secret management'
    found = {kind: text[start:end] for kind, start, end in secrets.find_secrets(text)}
    assert found == {"assign": 'Password = "hunter2x', "access": "AKIA" + "B" * 16, "hex": hex_run, "guess": "kX9mQ2vLp77"}
    assert secrets.guess_cost("letmein2024") < secrets.guess_cost("qwertyuiop1!") + 5 < secrets.guess_cost("xK9$mQ2vLp")
    assert secrets.guess_cost("") == 0


@pytest.mark.parametrize("text", ["login password is {}", "secret passphrase: {}", "login credentials: {}", "auth login bearer {}"])
def test_value_behind_several_credential_words(text):
    value = "kX9mQ2vLp77"  # made up for this test
    start = text.index("{")
    assert secrets.find_secrets(text.format(value)) == [("guess", start, start + len(value))]


def test_secrets_without_digits_but_no_prose():
    # All values are made up for this test.
    for text, value in (("pwd=kqzxvwjrtplm", "kqzxvwjrtplm"), ("auth: KQZXVWJRTPLM", "KQZXVWJRTPLM"), ("pwd=!$%&/()=?*#+", "!$%&/()=?*#+"),
                        ("passphrase: correct-horse-battery-staple", "correct-horse-battery-staple")):
        assert [text[start:end] for _, start, end in secrets.find_secrets(text)] == [value]
    for text in ("secret management", "a token well-known to all", "auth state-of-the-art", "login: https://www.example.com/signin", "login пожалуйста", "token 是一种用于身份验证的数据"):
        assert secrets.find_secrets(text) == []


def test_redaction_leaves_other_columns(spark):
    row = spark.createDataFrame([(1, "token=abcdef123 rest"), (2, None)], "doc_id long, text string")
    assert [tuple(r) for r in secrets.redact_secrets(row).orderBy("doc_id").collect()] == [(1, "[ASSIGN] rest"), (2, None)]


def test_url_rules_and_scores(spark):
    good = [f"https://{w}.example.com/en/{i}" for i, w in enumerate(WORDS)]
    bad = [f"http://casino-win{i}.example.com/en/{i}" for i in range(20)]
    odd = [None, "no scheme", "http://A.NET", "http://a.Net/x", "http://b.example.net/en/1?q", "https://x.org/fr/#a", "http://c.example.com/de/", "http://" + "a" * 50_000]
    rows = urls.filter_urls(spark.createDataFrame(list(enumerate(good + bad + odd)), "page_id long, url string")).orderBy("page_id").collect()
    assert [r.verdict for r in rows[:len(good)]] == ["allow"] * len(good)
    assert [r.verdict for r in rows[len(good) : len(good) + 20]] == ["block"] * 20
    assert [(r.host[:13], r.path, r.rule) for r in rows[-8:]] == [
        ("", "", None), ("", "", None), ("a.net", "", None), ("a.net", "/x", "net/"), ("b.example.net", "/en/1", "example.net/en/"),
        ("x.org", "/fr/", "org/fr/"), ("c.example.com", "/de/", "example.com/de/"), ("a" * 13, "", None)]


def test_url_scores_look_back_five_characters(spark):
    # Both kinds of path hold the same runs of three characters; they differ in whether the ends of a part are equal.
    draw = random.Random(3)
    path = lambda equal: "/".join(a + "bcde" + (a if equal else {"x": "y", "y": "x"}[a]) for a in draw.choices("xy", k=12))
    good = [f"http://a.example.org/{path(True)}" for _ in range(300)]
    bad = [f"http://casino.example.org/{path(False)}" for _ in range(300)]
    alike = [f"http://a.example.org/{path(False)}" for _ in range(10)]  # looks rejected, but no rule or term says so
    rows = urls.filter_urls(spark.createDataFrame(list(enumerate(good + bad + alike)), "page_id long, url string"), rules=()).orderBy("page_id").collect()
    assert min(r.url_score for r in rows[:300]) > max(r.url_score for r in rows[600:])


def test_many_different_urls_are_not_collected_on_the_driver(spark, monkeypatch):
    draw = random.Random(5)
    word = lambda: "".join(draw.choices("abcdefghijklmnop", k=12))
    table = spark.createDataFrame([(i, f"http://{draw.choice(['casino', 'news'])}.example.org/{word()}") for i in range(3000)], "page_id long, url string")
    expected = urls.filter_urls(table).orderBy("page_id").collect()  # few enough runs of characters to send them to every task
    monkeypatch.setattr(urls, "BROADCAST_GRAMS", 1000)
    spark.conf.set("spark.sql.maxBroadcastTableSize", "2MB")
    try:
        assert urls.filter_urls(table).orderBy("page_id").collect() == expected
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")


def test_packed_ids_read_back_what_the_tokenizer_gives(spark, docs, scratch):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    files = packed_ids.write_packed(docs, f"file://{scratch}/ids", tokenizer("byte_bpe_50k.json"), 2)
    rows = packed_ids.read_packed(spark, files).orderBy("start").collect()
    expected = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    start = 0
    for row, doc in zip(rows, expected, strict=True):
        ids = np.array([*plain.encode(doc.text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(row) == (doc.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_bit_packing_round_trip(scratch, bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 150_001).astype("<u4")
    writer = packed_ids.PackedWriter(f"file://{scratch}/x.ids", bits)
    writer.add(1, ids[:70_000])
    writer.add(None, ids[70_000:])
    writer.close()
    reader = packed_ids.PackedReader(f"file://{scratch}/x.ids")
    for start, count in ((0, 150_001), (65_535, 3), (7, 0), (131_071, 18_930)):
        assert (reader.read(start, count) == ids[start : start + count]).all()


def test_quality_statistics_and_outliers(spark, docs):
    for row in quality.text_statistics(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(words) < 500 else set()
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
    draw = random.Random(1)
    rows = [(i, sentence(draw, 90), "en", "a") for i in range(300)] + [(999, "% ".join(sentence(draw, 90).split()), "en", "a")]
    judged = quality.judge_quality(quality.text_statistics(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")))
    assert [r.doc_id for r in judged.where("not kept").collect()] == [999]


def test_near_texts_equal_brute_force(docs):
    rows = docs.select("doc_id", "text").collect()
    sets = [set(shingle_set(r.text).tolist()) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None), default=None) for g in group}
    expected = sorted((str(r.doc_id), len(s), least[g]) for r, s, g in zip(rows, sets, group))
    assert sorted((str(r.doc_id), r.n_shingles, r.component_id) for r in near_texts.near_duplicates(docs).collect()) == expected
    assert near_texts.one_of_each(docs).where("text is not null").count() == len({g for g, r in zip(group, rows) if r.text is not None})


def test_near_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    base = draw.standard_normal((60, 16))
    vectors = np.concatenate([base, base[:30] + 0.05 * draw.standard_normal((30, 16)), base[:5] * 3]).astype("f4").tolist()
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, []]
    rows = near_vectors.near_vectors(spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<float>")).orderBy("vec_id").collect()
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    assert [r.n_links for r in rows] == [*(near.sum(axis=1) - 1), 0, 0, 0, 0, 0]
    assert [r.component_id for r in rows] == [*near.argmax(axis=1), 95, 96, 97, 98, 99]


def test_near_vectors_of_several_lengths(spark):
    draw = np.random.default_rng(8)
    vectors = [(draw.standard_normal(size) * np.ones((2, 1)) + 0.01 * draw.standard_normal((2, size))).tolist() for size in (8, 16, 24) * 20]
    rows = [(2 * i + k, v) for i, pair in enumerate(vectors) for k, v in enumerate(pair)]
    found = near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    linked = {r.vec_id: r.component_id for r in found if r.n_links}
    assert linked.keys() == {i for i, _ in rows} and all(linked[i] == linked[i + 1] for i in range(0, len(rows), 2))


def test_word_pieces_equal_going_back_after_each_piece():
    draw = random.Random(4)
    for _ in range(50):
        vocabulary = {draw.choice(["", "##"]) + "".join(draw.choices("abc", k=draw.randrange(1, 5))) for _ in range(12)}
        counter = wordpiece.PieceCounter(vocabulary)
        for _ in range(50):
            word, at, count = "".join(draw.choices("abc", k=draw.randrange(1, 12))), 0, 0
            while at < len(word):
                fits = [end for end in range(at + 1, len(word) + 1) if ("##" if at else "") + word[at:end] in vocabulary]
                if not fits:
                    count = 1
                    break
                at, count = fits[-1], count + 1
            assert counter.pieces(word) == count


def test_packing_places_every_id_once(docs):
    rows = packing.pack_documents(docs, tokenizer("word_bpe_49k.json"), 2, size=256).collect()
    sequences, pieces = {}, {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, set()).add((r.start, r.length, r.doc_tokens))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    assert all(sum(length for _, length, _ in p) == next(iter(p))[2] for p in pieces.values())
    assert {r.doc_id for r in rows} == {r.doc_id for r in docs.collect()}


def test_best_cuts_have_the_least_cost():
    draw = random.Random(6)
    for _ in range(100):
        ends = np.cumsum([draw.randrange(1, 8) for _ in range(9)])
        penalties = np.array([draw.randrange(6) for _ in ends])
        cost = lambda cuts: sum(10 - (b - a) for a, b in zip([0, *cuts], cuts)) + sum(penalties[ends.tolist().index(c)] for c in cuts)
        every = [[int(e) for k, e in enumerate(ends) if mask >> k & 1 or k == 8] for mask in range(256)]
        assert cost(packing.best_cuts(ends, penalties, 10)) == min(cost(c) for c in every if all(b - a <= 10 for a, b in zip([0, *c], c)))


def test_main_text_without_template_and_noise(spark):
    page = lambda i: (f'<html><head><title>t</title><style>p{{}}</style></head><body><div class="top"><p>Our site</p></div><nav><ul><li><a href="/">Home {i}</a></ul></nav>'
                      f'<div id="text"><h2>Title {i}</h2><p>First &amp; <b>bold</b>\n {i}<p>Second<script>var a="</p>"</script> part {i}</div>'
                      f'<form><p>Search</p></form><div class="comments"><p>Nice {i}</p></div><footer>&copy; {i}</footer>')
    rows = [(i, "http://a.example.org/", page(i)) for i in range(8)] + [(90, None, None), (91, "x", ""), (92, "http://b.example.org", "a < b &lt; c")]
    found = {r.page_id: r.text for r in page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Title {i}\nFirst & bold {i}\nSecond part {i}" for i in range(8)} | {90: "", 91: "", 92: "a < b < c"}


def test_main_text_of_a_page_that_leaves_out_the_end_of_its_head(spark):
    html = "<html><head><meta charset=utf-8><title>Not this</title><style>p{}</style><body><p>The article"
    row = page_text.extract_main_text(spark.createDataFrame([(1, "http://a.example.org/", html)], "page_id long, url string, html string")).first()
    assert row.text == "The article"
