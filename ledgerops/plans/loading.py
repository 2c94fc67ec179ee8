"""Loading the raw extracts into validated tables.

Each load reads an extract with its explicit schema, quarantines rows that
cannot be placed (a row failing the schema, or missing its key or export
time), reduces the rest -- current version per key for orders and
consultations, distinct rows for invoice events -- and publishes the result
as a new run, alongside the quarantined rows and a one-row report of rows
read, quarantined and written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerops.operators.versions import distinct_rows, latest_version
from ledgerops.sources.schemas import SCHEMAS, VERSION_COLUMN, VERSION_KEYS
from ledgerops.sources.tables import new_run_id, publish, write_counted

CORRUPT_COLUMN = "_corrupt_record"
REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("run_id", T.StringType(), False),
    T.StructField("rows_read", T.LongType(), False),
    T.StructField("rows_quarantined", T.LongType(), False),
    T.StructField("rows_written", T.LongType(), False),
])


def read_with_rejects(spark: SparkSession, path: str, entity: str, fmt: str) -> DataFrame:
    """Typed read keeping a ``_corrupt_record`` column for text formats.

    CSV and JSON rows that do not parse into the schema keep their raw text
    there (PERMISSIVE mode); Parquet is typed per file, so a file of the wrong
    type fails the read instead.
    """
    schema = SCHEMAS[entity]
    if fmt in ("csv", "json"):
        with_corrupt = T.StructType(schema.fields + [T.StructField(CORRUPT_COLUMN, T.StringType(), True)])
        reader = spark.read.schema(with_corrupt).option("mode", "PERMISSIVE") \
            .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
        if fmt == "csv":
            reader = reader.option("header", "true")
        return reader.format(fmt).load(path)
    return spark.read.schema(schema).format(fmt).load(path) \
        .withColumn(CORRUPT_COLUMN, F.lit(None).cast("string"))


def rejected(entity: str) -> F.Column:
    """Rows that cannot be placed: unparsable, or lacking a key or export time."""
    required = [VERSION_COLUMN] + ([VERSION_KEYS[entity]] if entity in VERSION_KEYS else [])
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])
    return F.col(CORRUPT_COLUMN).isNotNull() | missing


def reduce_extract(rows: DataFrame, entity: str) -> DataFrame:
    if entity in VERSION_KEYS:
        return latest_version(rows, VERSION_KEYS[entity], VERSION_COLUMN)
    return distinct_rows(rows)


def load_extract(spark: SparkSession, source_path: str, entity: str, target_root: str,
                 fmt: str = "parquet") -> DataFrame:
    """Validate and load one extract; returns the written table.

    The table, the quarantined rows and the report are written into a new
    run folder ``<target_root>/runs/<run_id>/`` and published together, so
    the previous load stays the visible one until this one is complete.
    """
    columns = SCHEMAS[entity].fieldNames()
    raw = read_with_rejects(spark, source_path, entity, fmt)
    bad = rejected(entity)
    obs = Observation()
    observed = raw.observe(obs, F.count(F.lit(1)).alias("read"), F.count_if(bad).alias("quarantined"))
    run_id = new_run_id()
    run = f"{target_root.rstrip('/')}/runs/{run_id}"
    written = write_counted(reduce_extract(observed.where(~bad).select(*columns), entity), f"{run}/table")
    metrics = obs.get
    quarantine = raw.where(bad)
    quarantine.write.parquet(f"{run}/quarantine")
    report = spark.createDataFrame(
        [(entity, run_id, int(metrics["read"]), int(metrics["quarantined"]), written)], REPORT_SCHEMA)
    report.coalesce(1).write.parquet(f"{run}/report")
    publish(spark, target_root.rstrip("/"), run_id)
    return spark.read.parquet(f"{run}/table")


def load_report(spark: SparkSession, target_root: str) -> DataFrame:
    """Reports of every load run under ``target_root``."""
    return spark.read.schema(REPORT_SCHEMA).parquet(f"{target_root.rstrip('/')}/runs/*/report")
