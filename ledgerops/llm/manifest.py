"""A manifest of hashes that proves what a dataset held.

Every document is a leaf. Per source, leaves are hashed together sixteen at a
time until one digest is left, and the sources' digests likewise give the root.
Anyone who knows the root can check one document with its proof: the siblings
on the way up, about fifteen digests a level.

The tree is stored in aligned blocks of consecutive nodes. A block keeps each
of its levels as one hex string, all digests behind one another, so that a
parent is the hash of a substring of fixed width, and a node's siblings are what lies
beside it in that substring. The topmost digests of the blocks are the nodes of the
next table of blocks, until one block holds the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerops.llm.common import stored

FANOUT = 16
DIGEST_CHARS = 64
RUN_CHARS = FANOUT * DIGEST_CHARS
#: Levels that a block hashes, and the nodes it begins with.
LEVELS = 3
BLOCK = FANOUT ** LEVELS

#: What a leaf covers, in this order.
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_SIBLINGS = "array<struct<before:string,after:string>>"
_NODE = ["member", "digest", "siblings"]


def field(value: Column) -> Column:
    """A value as it is hashed: ``-`` if NULL, else its bytes in UTF-8, a colon and the value."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(*values: Column) -> Column:
    return F.sha2(F.concat(*map(field, values)), 256)


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """Add ``at``, the position of each node in its ``tree`` by ``order``, and ``size``, the nodes of the tree.

    Sorted ranges are stored with running row numbers; how many nodes of a tree
    lie in earlier ranges is added. So no tree passes through one task, and
    equal nodes are dealt out too.
    """
    keys = ["tree", *order, "copy"]
    placed = stored(nodes.withColumn("copy", F.monotonically_increasing_id()).repartitionByRange(*keys)
                    .sortWithinPartitions(*keys).drop("copy").withColumn("row", F.monotonically_increasing_id())
                    .withColumn("range", F.shiftright("row", 33)), "manifest_order")
    ranges = placed.groupBy("tree", "range").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = "coalesce(sum(n) over (partition by tree order by range rows between unbounded preceding and 1 preceding), 0)"
    ranges = ranges.selectExpr("tree", "range", f"{earlier} - first as shift", "sum(n) over (partition by tree) as size")
    return placed.join(ranges, ["tree", "range"]).withColumn("at", F.col("row") + F.col("shift"))


def _parents(level: str) -> str:
    runs = f"sequence(0, (length({level}) - 1) div {RUN_CHARS})"
    return f"array_join(transform({runs}, i -> sha2(substring({level}, i * {RUN_CHARS} + 1, {RUN_CHARS}), 256)), '')"


def _blocks(nodes: DataFrame) -> DataFrame:
    """Gather nodes (``tree``, ``at``, ``size``, ``member``, ``digest``) in blocks and hash them as far as these go.

    ``level_0`` holds the nodes, ``level_1`` their parents and so on; a level
    above the top of the tree is NULL.
    """
    blocks = nodes.groupBy("tree", F.expr(f"at div {BLOCK}").alias("block"), "size").agg(
        F.array_sort(F.collect_list(F.struct("at", "member", "digest"))).alias("nodes"))
    blocks = blocks.select("tree", "block", "size", F.col("nodes.member").alias("members"),
                           F.array_join("nodes.digest", "").alias("level_0"))
    for k in range(LEVELS):
        blocks = blocks.withColumn(f"level_{k + 1}", F.expr(f"if(size > {FANOUT ** k}, {_parents(f'level_{k}')}, null)"))
    return blocks.withColumn("top", F.coalesce(*[f"level_{k}" for k in reversed(range(LEVELS + 1))]))


def grow(nodes: DataFrame) -> list[DataFrame]:
    """Store the blocks of all trees, from the leaves up to the table where every tree has one block."""
    tables = []
    while True:
        tables.append(stored(_blocks(nodes), "manifest_blocks"))
        if (tables[-1].agg(F.max("size")).first()[0] or 0) <= BLOCK:
            return tables
        nodes = tables[-1].selectExpr("tree", "block as at", f"ceil(size / {BLOCK}) as size", "cast(null as string) as member", "top as digest")


def _flanks(run: str, place: str) -> str:
    return (f"struct(substring({run}, 1, {place} * {DIGEST_CHARS}) as before, "
            f"substring({run}, ({place} + 1) * {DIGEST_CHARS} + 1) as after)")


def _nodes_of(blocks: DataFrame, *kept: str) -> DataFrame:
    """The nodes of blocks with their ``siblings`` from the lowest level up; ``above`` holds those of the block's top."""
    upper = [f"if(level_{k + 1} is null, null, "
             + _flanks(f"substring(level_{k}, (r div {FANOUT ** k}) * {RUN_CHARS} + 1, {RUN_CHARS})",
                       f"(r div {FANOUT ** (k - 1)} % {FANOUT})") + ")" for k in range(1, LEVELS)]
    runs = (f"transform(sequence(0, (size(members) - 1) div {FANOUT}), r -> struct(r, slice(members, r * {FANOUT} + 1, {FANOUT}) as members, "
            f"substring(level_0, r * {RUN_CHARS} + 1, {RUN_CHARS}) as digests, filter(array({', '.join(upper)}), s -> s is not null) as upper))")
    runs = blocks.select("tree", "block", "above", *kept, (F.col("size") > 1).alias("hashed"), F.explode(F.expr(runs)).alias("run"))
    nodes = runs.select("tree", "block", "above", *kept, "hashed", "run", F.posexplode("run.members").alias("place", "member"))
    own = f"if(hashed, array({_flanks('run.digests', 'place')}), array())"
    return nodes.selectExpr("tree", f"block * {BLOCK} + run.r * {FANOUT} + place as at", *kept, "member",
                            f"substring(run.digests, place * {DIGEST_CHARS} + 1, {DIGEST_CHARS}) as digest",
                            f"concat({own}, run.upper, above) as siblings")


def descend(tables: list[DataFrame], tops: DataFrame, *kept: str) -> DataFrame:
    """The leaves of all trees with their siblings; ``tops`` holds per ``tree`` the siblings ``above`` it.

    From the top table down, each block gets what lies above it. A join key
    has at most one block's nodes, however large the tree.
    """
    above = tops.select("tree", F.lit(0).cast("long").alias("block"), "above", *kept)
    for table in reversed(tables):
        nodes = _nodes_of(table.join(above, ["tree", "block"]), *kept)
        above = nodes.select("tree", F.col("at").alias("block"), F.col("siblings").alias("above"), *kept)
    return nodes


def prove(leaves: DataFrame) -> DataFrame:
    """Hash ``leaves`` (``source``, ``doc_id``, ``digest``, ``member``) into one root, and give each its proof.

    Returns per leaf ``member`` (any value that it carries along), ``digest``,
    ``siblings``, ``subroot`` (its source's) and ``root``. Leaves of a source
    ascend by ``doc_id``, equal ones by digest; sources ascend in UTF-8 order; NULL comes first in both.
    """
    by_source = grow(_numbered(leaves.withColumn("tree", field(F.col("source"))), "doc_id", "digest")
                     .select("tree", "at", "size", "member", "digest"))
    # The source's name without its length gives its place among the sources.
    subroots = by_source[-1].selectExpr("'' as tree", "tree as member", "top as digest",
                                        "if(tree = '-', null, substring(tree, instr(tree, ':') + 1)) as source")
    forest = grow(_numbered(subroots, "source").select("tree", "at", "size", "member", "digest"))
    root = forest[-1].select("tree", F.array().cast(_SIBLINGS).alias("above"), F.col("top").alias("root"))
    sources = descend(forest, root, "root").select(
        F.col("member").alias("tree"), F.col("siblings").alias("above"), F.col("digest").alias("subroot"), "root")
    return descend(by_source, sources, "subroot", "root").select(*_NODE, "subroot", "root")


def folded(digest: Column, siblings: Column) -> Column:
    """The root that a leaf leads to with these siblings."""
    return F.aggregate(siblings, digest, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def proof_digest(siblings: Column) -> Column:
    """One digest for all siblings, in order from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def audit_copy(docs: DataFrame, copied_text: str = "copied_text") -> DataFrame:
    """Check the texts in a copy of a dataset against the dataset's own manifest.

    ``docs`` has the columns of ``LEAF_COLUMNS`` and, under ``copied_text``, each
    text as the copy holds it. Returns per row ``doc_id``; ``leaf``,
    ``subroot``, ``root`` and ``proof_sha256`` of the dataset; ``folded_root``,
    which the copied document and the original siblings lead to; and ``verified``, whether that is the root.

    NULL is a value of its own in every column. Repeated rows are leaves of
    their own. Other columns are left out. An empty table gives an empty result.
    Texts are hashed where they are read; only digests are shuffled.
    """
    original = [F.col(c) for c in LEAF_COLUMNS]
    copied = [F.col(copied_text if c == "text" else c) for c in LEAF_COLUMNS]
    leaves = stored(docs.select("source", "doc_id", leaf_digest(*original).alias("digest"),
                                F.struct("doc_id", leaf_digest(*copied).alias("copied")).alias("member")), "manifest_leaves")
    proved = prove(leaves).withColumn("folded_root", folded(F.col("member.copied"), F.col("siblings")))
    return proved.select("member.doc_id", F.col("digest").alias("leaf"), "subroot", "root",
                         proof_digest(F.col("siblings")).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
