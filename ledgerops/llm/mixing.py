"""Mixing sources to target weights by Sainte-Lague apportionment.

A mix as large as the corpus itself is dealt out in blocks of equally many
words. Every source has a weight; its target is its weighted share, capped at
``max_passes`` times its own size. A source's documents are spread over shards
of bounded size by a seeded hash, and the blocks are apportioned to the shards
by the highest quotients target / (2 * blocks so far + 1), which gives each
shard a whole number of blocks. A shard is read as a ring of its documents in
seeded order: full passes take every document once, and the remaining blocks
are the consecutive ones from a seeded starting block.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerops.llm.common import stored, word_count

#: Words in a block, the unit that is apportioned.
BLOCK_WORDS = 64
#: Words that a shard holds at least, if its source has as many.
SHARD_WORDS = 500_000
#: Shards over all sources stay near this number, however large the corpus.
MAX_SHARDS = 100_000
MAX_PASSES = 3
WEIGHT_CYCLE = (1, 2, 3)

#: Tables of figures per source or shard are sent to every task up to this many rows (some 10 MB), and joined by key beyond.
BROADCAST_ROWS = 100_000

_SOURCES = "mix_source string, source_size long, target double, mix_shards int"
_SHARDS = "quota_source string, quota_shard int, mix_width long, mix_passes int, mix_from long, mix_rest long"


def share_out(sizes: list[int], weights: list[float], max_passes: int = MAX_PASSES) -> list[float]:
    """Targets that add up to all sizes, in proportion to the weights.

    A target stops at ``max_passes`` times its size; the excess is shared
    again by weight until no target is above.
    """
    size, weight = np.array(sizes, float), np.array(weights, float)
    cap, target = size * max_passes, np.zeros(len(size))
    open_, left = np.ones(len(size), bool), float(size.sum())
    while open_.any():
        share = left * weight / weight[open_].sum()
        above = open_ & (share > cap)
        if not above.any():
            target[open_] = share[open_]
            break
        target[above] = cap[above]
        left -= cap[above].sum()
        open_ &= ~above
    return target.tolist()


def apportion(votes: np.ndarray, seats: int) -> np.ndarray:
    """Sainte-Lague: ``seats`` go one by one to the highest votes / (2 * seats so far + 1).

    Found by bisecting the divisor instead of handing out seats singly; the
    earlier party wins a tie.
    """
    votes = np.asarray(votes, float)
    if seats <= 0 or votes.sum() <= 0:
        return np.zeros(len(votes), np.int64)
    given = lambda divisor: np.floor(votes / divisor + 0.5).astype(np.int64)
    low, high = votes.sum() / (seats + len(votes)) / 2, votes.max() * 2.001
    for _ in range(200):
        middle = (low + high) / 2
        if middle in (low, high):
            break
        low, high = (middle, high) if given(middle).sum() >= seats else (low, middle)
    result = given(low)
    while (extra := int(result.sum() - seats)) > 0:
        last = np.where(result > 0, votes / np.maximum(2 * result - 1, 1), np.inf)
        result[np.lexsort((-np.arange(len(votes)), last))[:extra]] -= 1
    return result


def _figures(spark, rows: list[tuple], schema: str) -> DataFrame:
    """A small table, marked to be sent to every task if its counted rows are few; then texts needn't be shuffled to meet it."""
    table = spark.createDataFrame(rows, schema)
    return F.broadcast(table) if len(rows) <= BROADCAST_ROWS else table


def sized(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Add ``size`` (words of ``text``; 0 if NULL) and ``mix_order``, a seeded random order."""
    return docs.withColumns({
        "size": word_count(F.col("text")),
        "mix_order": F.xxhash64(F.lit(seed), F.coalesce("text", F.lit("")), *(["doc_id"] if "doc_id" in docs.columns else []))})


def plan_mix(docs: DataFrame, seed: int = 1, block_words: int = BLOCK_WORDS,
             weight_cycle: tuple[float, ...] = WEIGHT_CYCLE, max_passes: int = MAX_PASSES) -> DataFrame:
    """Add how much of each document the mix takes.

    ``docs`` has ``source`` and what :func:`sized` adds. Sources in code-point
    order, NULL last, get the weights of ``weight_cycle`` in turn. Added
    columns (existing ones of the same name are replaced): ``source_size``,
    ``target`` (the source's), ``taken`` (words taken, repeats counted),
    ``passes`` (how often the whole document is taken), and ``taken_from`` and
    ``taken_words``, the part taken once more: its first word and length; a
    part that runs over the document's end continues at its first word.

    A document of size 0 is never taken. Repeated rows count each. An empty
    table gives an empty result. Only figures per source and shard reach the
    driver. The result is the same on every run.
    """
    added = ["source_size", "target", "taken", "passes", "taken_from", "taken_words"]
    spark, columns = docs.sparkSession, [c for c in docs.columns if c not in (*added, "mix_order")]
    rows = stored(docs.select(*columns, "mix_order"), "mix_sizes")

    found = {r[0]: r[1] for r in rows.groupBy("source").agg(F.sum("size")).collect()}
    names = sorted(found, key=lambda s: (s is None, s or ""))
    sizes = [found[s] for s in names]
    targets = share_out(sizes, [weight_cycle[i % len(weight_cycle)] for i in range(len(names))], max_passes)
    shard_words = max(SHARD_WORDS, sum(sizes) // MAX_SHARDS)
    sources = _figures(spark, [(s, n, t, math.ceil(n / shard_words) or 1) for s, n, t in zip(names, sizes, targets)], _SOURCES)
    placed = (rows.join(sources, rows["source"].eqNullSafe(sources["mix_source"]))
              .withColumn("mix_shard", F.expr("cast(pmod(mix_order, mix_shards) as int)")))

    shards = sorted(placed.groupBy("source", "mix_shard").agg(F.sum("size")).collect(),
                    key=lambda r: (r[0] is None, r[0] or "", r[1]))
    of_source = dict(zip(names, zip(sizes, targets)))
    votes = np.array([of_source[s][1] * n / max(1, of_source[s][0]) for s, _, n in shards])
    blocks = apportion(votes, round(sum(targets) / block_words))
    quotas, draw = [], np.random.default_rng(seed)
    for (source, shard, width), count in zip(shards, blocks.tolist()):
        size, target = of_source[source]
        if size <= shard_words:  # the source is one shard: its last block is as long as its target asks for
            words = min(round(target), max_passes * width)
        else:
            words = min(count, max_passes * width // block_words) * block_words
        start = int(draw.integers(0, width // block_words + 1)) * block_words
        quotas.append((source, shard, width, words // max(1, width), start % max(1, width), words % max(1, width)))
    quotas = _figures(spark, quotas, _SHARDS)

    ring = "partition by source, mix_shard order by mix_order, size rows between unbounded preceding and current row"
    placed = placed.withColumn("mix_at", F.expr(f"sum(size) over ({ring}) - size"))
    joined = placed.join(quotas, placed["source"].eqNullSafe(quotas["quota_source"])
                         & (placed["mix_shard"] == quotas["quota_shard"]))
    # The ring's extra part is [from, from + rest); what runs over the end starts again at 0.
    ahead = "greatest(0, least(mix_at + size, mix_from + mix_rest) - greatest(mix_at, mix_from))"
    around = "greatest(0, least(mix_at + size, mix_from + mix_rest - mix_width) - mix_at)"
    result = joined.withColumns({
        "passes": F.col("mix_passes"),
        "taken_from": F.expr(f"if({ahead} > 0, greatest(mix_from - mix_at, 0), 0)"),
        "taken_words": F.expr(f"{ahead} + {around}")})
    result = result.withColumn("taken", F.expr("passes * size + taken_words"))
    return result.select(*columns, *added)


def materialise_mix(mixed: DataFrame) -> DataFrame:
    """The mix itself: one row per full pass of a document and one for its partly taken words.

    Takes what :func:`plan_mix` returns for documents with ``text``. Parts keep the white space between
    their words; a part that runs over the document's end is put together from
    its last and first words.
    """
    # Cut before each word; white space ahead of the first word would be a piece of its own.
    pieces = (r"split(trim(leading ' \t\n\u000B\u000C\r' from text), "
              r"'(?<=[\\x20\\x09-\\x0D])(?=[^\\x20\\x09-\\x0D])')")
    first = "least(taken_words, size - taken_from)"
    part = (f"transform(array({pieces}), p -> concat(array_join(slice(p, cast(taken_from + 1 as int), cast({first} as int)), ''), "
            f"if(taken_words > {first}, concat(' ', array_join(slice(p, 1, cast(taken_words - {first} as int)), '')), '')))[0]")
    # Copy 0 is the part, the others are whole; all come from one reading of the planned rows.
    copies = mixed.withColumns({"mix_whole": F.expr("cast(passes + if(taken_words = size, 1, 0) as int)"),
                                "mix_part": F.expr("taken_words > 0 and taken_words < size")})
    copies = copies.where("size > 0 and (mix_whole > 0 or mix_part)").withColumn(
        "mix_copy", F.explode(F.expr("sequence(if(mix_part, 0, 1), mix_whole)")))
    return copies.withColumn("text", F.expr(f"if(mix_copy = 0, {part}, text)")).select(*mixed.columns)
