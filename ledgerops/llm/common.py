"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerops.sources.tables import job_folder

#: A word is a run of characters other than space, tab, \n, \v, \f and \r.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` into a fresh folder of the cluster's shared checkpoint folder and read it back.

    What follows starts from the stored rows: nothing above is computed
    twice, and a lost executor costs a read instead of a recomputation.
    """
    path = job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


#: A group's row is repeated this often for a join with its members, which spreads a large group over tasks.
SALTS = 16


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Bring each row what ``groups`` holds for its keys (one row per group; NULL is a key like any other).

    The rows of one group are dealt over ``SALTS`` join keys by their content,
    so that a group with a large share of the rows is not one task's work. The
    columns of ``rows`` stay as they are, whatever their names.
    """
    plain = [F.col(c) for c, kind in rows.dtypes if kind in ("bigint", "int", "double", "string", "boolean")]
    salt = free_name(rows, "join_salt")
    salted = rows.withColumn(salt, F.pmod(F.xxhash64(*plain), F.lit(SALTS)).cast("int"))
    repeated = groups.select(*[F.col(c).alias(f"of_{c}") for c in groups.columns],
                             F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("of_join_salt"))
    same = salted[salt] == repeated["of_join_salt"]
    for k in keys:
        same = same & salted[k].eqNullSafe(repeated[f"of_{k}"])
    return salted.join(repeated, same, how).select(*[salted[c] for c in rows.columns],
                                                   *[repeated[f"of_{c}"].alias(c) for c in groups.columns if c not in keys])
