"""Rearranged documents against a plain computation on whole strings."""

import random
import re

import numpy as np

from ledgerops.llm import fill_middle

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
ODD = [None, "", " ", " \n\t", "word", " word ", "é́ ü x  ", "a <P> b", "<S><M>", "x y z", "日本 語\v\f\rtext", "<", "a <P", "S> b", "y" * 300_000]


def made_up_text(draw, length):
    return "".join(draw.choices("ab é語😀 \n\t", k=length))


def test_cuts_are_found_in_blocks_of_any_size():
    draw = random.Random(1)
    for _ in range(60):
        text = made_up_text(draw, draw.randrange(200))
        ends = [0, *(unit.end() for unit in UNIT.finditer(text))]
        for block in (1, 2, 3, 7, 64):
            tree = fill_middle.UnitTree(text.encode(), block)
            assert tree.n_units() == len(ends) - 1
            assert [tree.end_of(k) for k in range(len(ends))] == [(len(text[:end].encode()), end) for end in ends]


def test_many_stripes_of_blocks():
    text = made_up_text(random.Random(2), 5_000)
    tree = fill_middle.UnitTree(text.encode(), 4)  # a stripe of blocks is a kilobyte here
    units = [unit.end() for unit in UNIT.finditer(text)]
    assert tree.n_units() == len(units)
    assert all(tree.end_of(k + 1)[1] == units[k] for k in range(0, len(units), 97))
    assert tree.tree.dtype == np.int64


def test_outputs_hold_the_parts_and_give_the_text_back(spark):
    draw = random.Random(3)
    texts = ODD + [made_up_text(draw, draw.randrange(1, 400)) for _ in range(150)]
    rows = [(i, text, "kept", "replaced") for i, text in enumerate(texts)] + [(None, "no id here", "kept", ""), (5, texts[5], "kept", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, form string").repartition(3)
    made = fill_middle.fill_in_middle(docs)
    assert made.columns == ["doc_id", "lang", "n_units", "form", "prefix_chars", "middle_chars", "output"]
    found = made.withColumn("restored", fill_middle.restored_text(made["output"], made["form"])).collect()
    assert len(found) == len(rows)
    forms = set()
    for row in found:
        text = "no id here" if row.doc_id is None else texts[row.doc_id] or ""
        forms.add(row.form)
        assert (row.restored, row.lang, row.n_units) == (text, "kept", len(UNIT.findall(text)))
        if row.form == "plain":
            assert (row.output, row.prefix_chars, row.middle_chars) == (text, None, None)
            continue
        cut, until = row.prefix_chars, row.prefix_chars + row.middle_chars
        assert {cut, until} <= {0, *(unit.end() for unit in UNIT.finditer(text))}
        prefix, middle, suffix = "<P>" + text[:cut], "<M>" + text[cut:until], "<S>" + text[until:]
        assert row.output == (prefix + suffix + middle if row.form == "psm" else suffix + prefix + middle)
    assert forms == {"plain", "psm", "spm"}
    assert fill_middle.fill_in_middle(docs.limit(0)).collect() == []
