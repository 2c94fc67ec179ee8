"""URL filtering by rules and by a character language-model ratio.

Rules name a host and a path prefix and decide for the host and its
subdomains; the longest one wins. URLs without a rule are judged by two
variable-order Markov models over characters, one of accepted and one of
rejected URLs: the log-likelihood difference per character is compared with a
threshold calibrated on the same labelled URLs.

Everything is built-in expressions. Contexts of up to five characters are
counted over all URLs, so the models grow with what the URLs hold. Long contexts
would remember a URL together with its label; therefore the URLs are dealt into
two halves, and each is scored by what the other half holds.

Tables that grow with the URLs are joined by sorting (the ``merge`` hints).
Spark judges a table by the size of its files, which are many times smaller than
its rows in memory, and would collect millions of rows on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerops.llm.common import free_name, join_groups, stored

#: (verdict, host, path prefix)
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
#: Host words of advertising and gambling sites; URLs with one are rejected examples beside those that a rule blocks.
SEED_TERMS = ("casino", "pills", "bets", "spam", "viagra", "porn")

#: ^ starts a URL, $ ends it, 0 stands for any digit, * for any other character.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0/.-_?=&#%:*^$"
_N = len(ALPHABET)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Characters that the longest context holds.
CONTEXT = 5
#: Weight of the shorter context's estimate, in observations.
_BACKOFF = 2.0
#: Log-likelihoods are added as whole numbers of this many per unit, so that their order does not matter.
_UNITS = 1_000_000
#: Steps per unit in which scores are counted for the calibration.
_STEPS = 100
#: The models are sent to every task up to this many rows (some 10 MB), and joined by key beyond.
BROADCAST_GRAMS = 100_000


def url_host(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z in lower case; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ? or #; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits, NULL if none does."""
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        text = F.when(fits, F.lit(rule_host + rule_path)).otherwise(text)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    return text, verdict


def _symbols(url: Column) -> Column:
    """The URL without its scheme as numbers of ALPHABET, CONTEXT starts ahead and an end behind."""
    plain = F.translate(F.regexp_replace(F.coalesce(url, F.lit("")), r"^[^/?#]*://", ""), _UPPER + "123456789", _LOWER + "0" * 9)
    plain = F.regexp_replace(plain, r"[^a-z0/.\-_?=&#%:]", "*")
    return F.transform(F.split(F.concat(F.lit("^" * CONTEXT), plain, F.lit("$")), ""),
                       lambda c: F.instr(F.lit(ALPHABET), c) - 1)


def _grams(symbols: Column) -> Column:
    """Each symbol with the CONTEXT ones before it as one number, whose last digit to the base _N is the symbol."""
    def at(s: Column, i: Column) -> Column:
        gram = F.get(s, i - CONTEXT).cast("long")
        for back in range(CONTEXT - 1, -1, -1):
            gram = gram * _N + F.get(s, i - back)
        return gram

    here = lambda s: F.transform(F.sequence(F.lit(CONTEXT), F.size(s) - 1), lambda i: at(s, i))
    return F.get(F.transform(F.array(symbols), here), F.lit(0))  # so that the symbols are worked out once


def _gram_weights(grams: DataFrame) -> DataFrame:
    """log P(c | context, accepted) - log P(c | context, rejected) of each ``gram``, as ``weights`` for either half.

    ``grams`` has ``gram``, ``half``, ``accepted`` and ``n``. An estimate leans on
    the next shorter context's, down to single characters.
    """
    models = {f"{label}{half}": (F.col("accepted") == (label == "accepted")) & (F.col("half") != half)
              for half in (0, 1) for label in ("accepted", "rejected")}
    counts = stored(grams.groupBy("gram").agg(*[F.sum(F.when(own, F.col("n")).otherwise(0)).alias(m) for m, own in models.items()]), "url_grams")
    shorter = None
    for length in range(1, CONTEXT + 2):
        level = counts.groupBy((F.col("gram") % _N**length).alias("gram")).agg(*[F.sum(m).alias(m) for m in models])
        context = Window.partitionBy(F.expr(f"gram div {_N}"))  # _N rows at most
        level = level.withColumns({f"all_{m}": F.sum(m).over(context) for m in models})
        if shorter is None:
            estimate = {f"p_{m}": (F.col(m) + 1) / (F.col(f"all_{m}") + _N) for m in models}
        else:
            level = level.join(shorter.hint("merge"), F.col("gram") % _N ** (length - 1) == F.col("end"))
            estimate = {f"p_{m}": (F.col(m) + _BACKOFF * F.col(f"q_{m}")) / (F.col(f"all_{m}") + _BACKOFF) for m in models}
        level = level.select("gram", *[p.alias(name) for name, p in estimate.items()])
        shorter = level.select(F.col("gram").alias("end"), *[F.col(f"p_{m}").alias(f"q_{m}") for m in models])
    ratio = [F.round(F.log(F.col(f"p_accepted{half}") / F.col(f"p_rejected{half}")) * _UNITS).cast("long") for half in (0, 1)]
    return stored(level.select("gram", F.array(*ratio).alias("weights")), "url_gram_weights")


def _threshold(accepted: dict[int, int], rejected: dict[int, int]) -> float:
    """The score with the least sum of the two error rates; halfway between scores that are equally good."""
    all_accepted, all_rejected = sum(accepted.values()), sum(rejected.values())
    steps = sorted({*accepted, *rejected})
    lost, passed, errors = 0, all_rejected, []
    for step in steps:  # URLs under the step are blocked
        errors.append((round(lost / all_accepted + passed / all_rejected, 9), step))
        lost += accepted.get(step, 0)
        passed -= rejected.get(step, 0)
    best = [step for error, step in errors if error == min(errors)[0]]
    below = max((s for s in steps if s < best[0]), default=best[0])
    return (best[-1] + below) / 2 / _STEPS if len(best) == 1 else (best[0] + best[-1]) / 2 / _STEPS


def filter_urls(pages: DataFrame, rules=RULES, seed_terms=SEED_TERMS) -> DataFrame:
    """Judge the ``url`` of every row; adds ``host``, ``path``, ``rule``, ``verdict`` and ``url_score``.

    Rejected examples are URLs that a rule blocks and those without a rule
    whose host holds a seed term; all others serve as accepted ones. Where
    either kind is missing there is nothing to compare and URLs without a
    rule are allowed. A NULL
    URL or one without :// has an empty host and path and is scored as it
    stands. Columns that exist under an added name are replaced.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    rule, decided = matching_rule(F.col("host"), F.col("path"), rules)
    judged = pages.withColumns({"host": host, "path": path}).withColumns({"rule": rule, "verdict": decided})
    seeded = F.col("host").rlike("|".join(seed_terms)) if seed_terms else F.lit(False)
    label = F.coalesce(F.col("verdict") == "allow", ~seeded)
    key = F.xxhash64(F.coalesce("url", F.lit("")))
    urls = judged.groupBy(F.coalesce("url", F.lit("")).alias("url"), label.alias("accepted")).agg(F.count("*").alias("n"))
    urls = stored(urls.select(key.alias("url_key"), F.pmod(key, F.lit(2)).cast("int").alias("half"), "accepted", "n",
                              _grams(_symbols(F.col("url"))).alias("grams")), "url_examples")
    if urls.select("accepted").distinct().count() < 2:
        return judged.withColumns({"verdict": F.coalesce("verdict", F.lit("allow")), "url_score": F.lit(0.0)})

    grams = urls.select("url_key", "half", "accepted", "n", F.explode("grams").alias("gram"))
    weights = _gram_weights(grams)
    few = weights.count() <= BROADCAST_GRAMS
    weighed = grams.join(F.broadcast(weights), "gram") if few else join_groups(grams, weights.hint("merge"), ["gram"])
    score = F.sum(F.get("weights", F.col("half"))) / F.count("*") / _UNITS
    scores = stored(weighed.groupBy("url_key", "accepted", "n").agg(score.alias("url_score")), "url_scores")

    steps: dict[bool, dict[int, int]] = {True: {}, False: {}}
    counted = scores.groupBy("accepted", F.round(F.col("url_score") * _STEPS).cast("int").alias("step")).agg(F.sum("n").alias("n"))
    for accepted, step, n in counted.collect():  # scores lie within 40 of 0
        steps[accepted][step] = n
    least = _threshold(steps[True], steps[False])
    judged, name = judged.drop("url_score"), free_name(judged, "url_key")
    scores = scores.select(F.col("url_key").alias(name), "url_score").hint("merge")
    judged = join_groups(judged.withColumn(name, key), scores, [name]).drop(name)
    return judged.withColumn("verdict", F.coalesce("verdict", F.when(F.col("url_score") >= least, "allow").otherwise("block")))
