"""Quality rules: text statistics and robust multivariate outliers.

Each text gets a vector of statistics. Per language and source, a minimum
covariance determinant (MCD) estimate describes the bulk of the vectors:
starting from medians and spreads, the half of the rows nearest to the current
centre gives the next mean and covariance, a few times over. Texts far from
the bulk by Mahalanobis distance are rejected.

Rows are only touched by built-in expressions and grouped aggregates; a group
of any size is summed up map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerops.llm.common import free_name, join_groups, stored

MIN_WORDS = 50
#: Largest share of words in repeated 3-word windows, in percent.
MAX_REPEATED_PERCENT = 50

#: Transformed statistics and the least standard deviation each is taken to have, so that
#: groups whose texts nearly all agree in one do not reject a slight difference.
FEATURES = {
    "word_length": ("ln(word_chars / n_words)", 0.06),
    "symbols": ("sqrt(n_symbols / word_chars)", 0.06),
    "repeated_lines": ("sqrt(n_dup_lines / n_words)", 0.06),
    "repeated_words": ("sqrt(n_repeat_words / n_words)", 0.12),
}
#: Squared distance beyond which a text is rejected. With four normal features one in 30,000 exceeds 26.
MAX_DISTANCE = 26.0
#: Groups with fewer texts are judged by the estimate of their language.
MIN_GROUP = 100
#: Times the estimate is refined.
STEPS = 3
#: The nearer half of a four-dimensional normal sample has this share of the full variance.
_HALF_VARIANCE = 0.42
#: Words in repeated windows: windows as hashes with their positions, sorted so that equal ones
#: are neighbours; then each repeated window adds the words that the one before it did not cover.
_MEASURE = r"""
transform(array(split(trim(both ' \t\n\u000B\u000C\r' from text), '[\\x20\\x09-\\x0D]+')), words -> named_struct(
  'n_words', if(words[0] = '' and size(words) = 1, 0, size(words)),
  'word_chars', char_length(array_join(words, '')),
  'n_repeat_words', if(size(words) < 4, 0,
    transform(array(transform(sequence(0, size(words) - 3), i -> xxhash64(words[i], words[i + 1], words[i + 2]))), grams ->
      if(size(array_distinct(grams)) = size(grams), 0,
        transform(array(sort_array(transform(grams, (gram, at) -> named_struct('gram', gram, 'at', at)))), found ->
          aggregate(
            sort_array(transform(
              filter(found, (x, i) -> get(found, i - 1).gram = x.gram or get(found, i + 1).gram = x.gram), x -> x.at)),
            named_struct('last', -3, 'covered', 0),
            (seen, at) -> named_struct('last', at, 'covered', seen.covered + least(3, at - seen.last)),
            seen -> seen.covered))[0]))[0])))[0]
"""
_LINES = r"filter(split(text, '\n'), line -> line rlike '[^\\x20\\x09-\\x0D]')"


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add the statistics of ``text``, all long; a NULL text counts as empty.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, how
    many of ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an
    earlier line; ``n_repeat_words``, words in 3-word windows that occur more
    than once in the text. Columns of the same name are replaced.
    """
    whole = F.coalesce("text", F.lit(""))
    measures = free_name(docs, "text_measures")
    found = docs.withColumn(measures, F.expr(_MEASURE.replace("from text", "from coalesce(text, '')")))
    lines = F.transform(F.array(F.expr(_LINES)), lambda x: F.size(x) - F.size(F.array_distinct(x)))
    found = found.withColumns({
        **{name: F.col(measures)[name].cast("long") for name in ("n_words", "word_chars", "n_repeat_words")},
        "n_symbols": F.regexp_count(whole, F.lit("[#*$%&|<>]")).cast("long"),
        "n_dup_lines": F.coalesce(F.get(lines, F.lit(0)), F.lit(0)).cast("long")})
    return found.drop(measures)


def _pairs() -> list[tuple[int, int]]:
    return [(i, j) for i in range(len(FEATURES)) for j in range(i + 1)]


def _distance(centre: str) -> str:
    """SQL of the squared Mahalanobis distance of x0, x1, ... by the Cholesky factor in the struct ``centre``."""
    solved: list[str] = []
    for i in range(len(FEATURES)):
        less = "".join(f" - {centre}.l{i}{j} * ({z})" for j, z in enumerate(solved))
        solved.append(f"(x{i} - {centre}.m{i}{less}) / {centre}.l{i}{i}")
    return " + ".join(f"pow({z}, 2)" for z in solved)


def _factored(estimates: DataFrame, keys: list[str]) -> DataFrame:
    """Means m_i and covariances c_ij as a struct with the covariance's Cholesky factor l_ij."""
    floors = [floor for _, floor in FEATURES.values()]
    for i, j in _pairs():
        rest = f"c{i}{j}" + "".join(f" - l{i}{k} * l{j}{k}" for k in range(j))
        estimates = estimates.withColumn(f"l{i}{j}", F.expr(
            f"sqrt(greatest({rest} + {floors[i] ** 2}, {floors[i] ** 2}))" if i == j else f"({rest}) / l{j}{j}"))
    parts = [f"m{i}" for i in range(len(FEATURES))] + [f"l{i}{j}" for i, j in _pairs()]
    return estimates.select(*keys, "n", F.struct(*parts).alias("centre"))


def mcd_estimates(vectors: DataFrame, keys: list[str], steps: int = STEPS) -> DataFrame:
    """Robust centre and covariance of x0, x1, ... per group.

    Returns the keys, ``n`` (rows of the group) and ``centre``. The result has
    one row per group.
    """
    d = range(len(FEATURES))
    spread = lambda i: f"pow((percentile_approx(x{i}, 0.75, 1000) - percentile_approx(x{i}, 0.25, 1000)) / 1.349, 2)"
    first = vectors.groupBy(*keys).agg(
        F.count("*").alias("n"), *[F.expr(f"percentile_approx(x{i}, 0.5, 1000)").alias(f"m{i}") for i in d],
        *[F.expr(spread(i) if i == j else "0D").alias(f"c{i}{j}") for i, j in _pairs()])
    estimates = _factored(first, keys)
    for _ in range(steps):
        near = stored(join_groups(vectors, estimates, keys).withColumn("distance", F.expr(_distance("centre"))).drop("centre", "n"),
                      "quality_distances")
        # The half nearest to the centre: rows up to the group's median distance.
        middle = near.groupBy(*keys).agg(F.count("*").alias("n"), F.expr("percentile_approx(distance, 0.5, 10000)").alias("centre"))
        half = join_groups(near, middle, keys).where("distance <= centre")
        sums = half.groupBy(*keys).agg(
            F.max("n").alias("n"), *[F.avg(f"x{i}").alias(f"m{i}") for i in d],
            *[F.expr(f"covar_pop(x{i}, x{j}) / {_HALF_VARIANCE}").alias(f"c{i}{j}") for i, j in _pairs()])
        estimates = _factored(sums, keys)
    return stored(estimates, "quality_estimates")


def judge_quality(docs: DataFrame, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """Add ``base_failed``, ``distance`` and ``kept`` to each row.

    ``docs`` has what :func:`text_statistics` adds, ``lang`` and ``source``
    (NULL is a group like any other). ``base_failed`` holds for texts under 50 words or with more than
    half of their words in repeated windows; they are not kept and do not
    take part in the estimates. Others are kept unless their squared distance
    from the bulk of their language and source exceeds ``max_distance``.
    Repeated rows count each; an empty table gives an empty result. Columns that
    exist under an added name are replaced.
    """
    columns = [c for c in docs.columns if c not in ("base_failed", "distance", "kept")]
    measured = docs.withColumn(
        "base_failed", F.expr(f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"))
    # The row itself travels as one column, so that its names meet none of the estimate's.
    vectors = measured.select(
        F.struct(*columns).alias("row"), F.monotonically_increasing_id().alias("number"), "lang", "source", "base_failed",
        *[F.when(~F.col("base_failed"), F.expr(x)).alias(f"x{i}") for i, (x, _) in enumerate(FEATURES.values())])
    vectors = stored(vectors, "quality_statistics")

    usable = vectors.where("not base_failed").select("lang", "source", *[f"x{i}" for i in range(len(FEATURES))])
    by_language = mcd_estimates(usable, ["lang"])
    by_source = mcd_estimates(usable, ["lang", "source"])
    language = by_language.select(F.col("lang").alias("of_lang"), F.col("centre").alias("wide"))
    chosen = (by_source.join(language, by_source["lang"].eqNullSafe(language["of_lang"]))
              .withColumn("centre", F.when(F.col("n") >= MIN_GROUP, F.col("centre")).otherwise(F.col("wide"))).drop("of_lang", "wide"))
    judged = join_groups(vectors, chosen, ["lang", "source"], "left").withColumn("distance", F.expr(_distance("centre")))
    judged = judged.withColumn("kept", F.expr(f"not base_failed and coalesce(distance, 0) <= {max_distance}"))
    return judged.select("row.*", "base_failed", "distance", "kept")
