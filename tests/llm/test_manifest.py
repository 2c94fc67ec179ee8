"""Proofs of the manifest against a tree built node by node."""

import hashlib

from ledgerops.llm import manifest

DOCS = "doc_id long, source string, lang string, n_chars long, text string, copied_text string, root string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The root of a list of digests, and per digest the siblings on each level."""
    under, siblings = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        parents, groups = [], []
        for at in range(0, len(nodes), 16):
            run = nodes[at:at + 16]
            for place, leaves in enumerate(under[at:at + 16]):
                for leaf in leaves:
                    siblings[leaf].append(("".join(run[:place]), "".join(run[place + 1:])))
            parents.append(sha(*run))
            groups.append([leaf for leaves in under[at:at + 16] for leaf in leaves])
        nodes, under = parents, groups
    return nodes[0], siblings


def check(spark, rows):
    """Audit rows (doc_id, source, text, copied text) and compare each with the plain tree."""
    docs = spark.createDataFrame([(i, s, "en", None, t, c, "old") for i, s, t, c in rows], DOCS).repartition(5)
    field = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    leaf = lambda i, s, t: sha(field(i), field(s), field("en"), "-", field(t))
    trees = {}
    for i, s, t, c in rows:
        trees.setdefault(s, []).append((i is not None, i or 0, leaf(i, s, t), leaf(i, s, c)))
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    built = {s: plain_tree([digest for *_, digest, _ in sorted(trees[s])]) for s in names}
    root, above = plain_tree([built[s][0] for s in names])
    expected = []
    for s, upper in zip(names, above):
        for (known, i, digest, copied), own in zip(sorted(trees[s]), built[s][1]):
            for before, after in own + upper:
                copied = sha(before, copied, after)
            proof = sha(*(before + after for before, after in own + upper))
            expected.append((str(i if known else None), digest, built[s][0], root, proof, copied, copied == root))
    found = [(str(r.doc_id), *r[1:]) for r in manifest.audit_copy(docs).collect()]
    assert sorted(found) == sorted(expected)


def test_proofs_of_small_sources_and_odd_rows(spark):
    rows = [(i, s, f"{s} {i}", f"{s} {i}" if i % 3 else "changed") for s, n in (("b", 1), ("é", 16), ("a", 17), ("-", 260), ("", 2), ("1:a", 3)) for i in range(n)]
    rows += [(7, None, None, None), (8, None, None, ""), (None, None, "", None), (9, None, "x" * 200_000, "x" * 200_000), *[(5, "a", "a 5", "a 5")] * 20]
    check(spark, rows)


def test_a_source_of_several_blocks(spark):
    check(spark, [(i, "large", str(i), str(i) if i % 7 else "changed") for i in range(manifest.BLOCK + 1)] + [(0, "small", "", "")])


def test_a_single_document_is_its_own_root(spark):
    check(spark, [(3, "a", "text", "text")])
    assert manifest.audit_copy(spark.createDataFrame([], DOCS)).collect() == []
