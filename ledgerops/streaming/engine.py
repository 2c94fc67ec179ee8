"""Shared streaming machinery: landing-folder sources and totals kept by streaming aggregations.

State lives in Spark's own state store. A monitor is a streaming aggregation
in complete mode; each micro-batch writes the monitor's current result under
its batch id, so results can be read while the stream runs and a replayed
micro-batch replaces what it wrote before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerops.sources.schemas import SCHEMAS

#: Files that one micro-batch takes in at most, so that a backlog is worked off in bounded steps.
MAX_FILES_PER_TRIGGER = 1000

_BATCH, _MARKER, _SLOT = "_batch_id", "_is_marker", "_slot"


def read_extract_stream(spark: SparkSession, path: str, entity: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream an extract from a landing path (a folder or a file glob) with its schema."""
    return spark.readStream.schema(SCHEMAS[entity]) \
        .option("maxFilesPerTrigger", max_files_per_trigger or MAX_FILES_PER_TRIGGER).parquet(path)


def table_glob(tables_dir: str, name: str) -> str:
    """Stream source pattern for ``<name>.parquet`` (a file or a folder of files)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet*"


def newest_versions(versions: DataFrame, key: str) -> DataFrame:
    """Streaming aggregation that keeps the newest exported version of every key."""
    row = F.struct(*[c for c in versions.columns if c != key])
    return versions.groupBy(key).agg(F.max_by(row, "exported_at").alias("_row")).select(key, "_row.*")


def run_totals(state: DataFrame, store: str, summarise: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run a streaming aggregation over all available input and return its current summary.

    ``summarise`` turns the whole aggregated state into the monitor's result,
    which every micro-batch writes under ``<store>/totals``. Two folders take
    turns, so the previous result stays readable while the next is written.
    """
    store = store.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        result = summarise(batch).withColumn(_MARKER, F.lit(False))
        # The marker tells an empty result from none.
        marker = batch.sparkSession.range(1).select(F.lit(True).alias(_MARKER))
        result.unionByName(marker, allowMissingColumns=True).withColumn(_BATCH, F.lit(batch_id)) \
            .write.mode("overwrite").parquet(f"{store}/totals/{_SLOT}={batch_id % 2}")

    query = (state.writeStream.outputMode("complete")
             .option("checkpointLocation", f"{store}/checkpoint")
             .foreachBatch(write)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return current_totals(state.sparkSession, store)


def current_totals(spark: SparkSession, store: str) -> DataFrame:
    """The result that the last finished micro-batch of a monitor wrote."""
    written = spark.read.parquet(f"{store.rstrip('/')}/totals")
    last = written.agg(F.max(_BATCH)).first()[0]
    return written.where((F.col(_BATCH) == last) & ~F.col(_MARKER)).drop(_BATCH, _MARKER, _SLOT)
