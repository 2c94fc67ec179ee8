"""Writing tables: whole-table replacement and published runs.

A Parquet overwrite deletes before it writes, so a reader can see a
half-written table. Jobs here never overwrite in place: every run writes to
a new run folder, and only after all of its tables are complete does it
append a one-row *publication* record naming the run. Readers follow the
newest publication, so they switch from one complete run to the next.

Paths may be any Hadoop-compatible URI (HDFS, object stores, local); all IO
goes through Spark readers and writers.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PUBLICATIONS = "_published"
PUBLICATION_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType(), False),
    T.StructField("published_at", T.TimestampNTZType(), False),
])


def shared_work_dir(spark: SparkSession) -> str:
    """The folder this library writes to when no location is given.

    It is the cluster's shared checkpoint folder (``spark.checkpoint.dir``,
    or the one set with ``setCheckpointDir``). Only when neither is set, one
    is chosen under the session's warehouse folder and registered, so that
    ``DataFrame.checkpoint`` works too.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    sc.setCheckpointDir(f"{warehouse.rstrip('/')}/_ledgerops_checkpoints")
    return sc.getCheckpointDir().rstrip("/")


def new_run_id() -> str:
    """Sortable, unique run id: UTC time plus a random suffix."""
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def job_folder(spark: SparkSession, job_name: str) -> str:
    """A fresh folder for one run of a job under the shared work folder."""
    return f"{shared_work_dir(spark)}/ledgerops/{job_name}/{new_run_id()}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` into a fresh folder under the shared work folder and read it back.

    For results that one job reads several times: what follows starts from the stored rows.
    """
    path = job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_counted(df: DataFrame, path: str, mode: str = "errorifexists",
                  partition_by: list[str] | None = None, **options) -> int:
    """Write ``df`` as Parquet and return its row count, measured during the write."""
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.parquet(path)
    return int(obs.get["rows"])


def publish(spark: SparkSession, root: str, run_id: str) -> None:
    """Make ``run_id`` the run readers of ``root`` see (an atomic, append-only record)."""
    record = spark.createDataFrame([(run_id, _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None))],
                                   PUBLICATION_SCHEMA)
    record.coalesce(1).write.mode("append").parquet(f"{root}/{PUBLICATIONS}")


def published_run(spark: SparkSession, root: str) -> str | None:
    """The newest published run id of ``root``, or None before the first publication."""
    try:
        pubs = spark.read.schema(PUBLICATION_SCHEMA).parquet(f"{root}/{PUBLICATIONS}")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    row = pubs.orderBy(F.col("published_at").desc(), F.col("run_id").desc()).select("run_id").first()
    return row.run_id if row else None


def read_published(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one table of the newest published run of ``root``."""
    run_id = published_run(spark, root)
    if run_id is None:
        raise FileNotFoundError(f"nothing published under {root}")
    return spark.read.parquet(f"{root}/runs/{run_id}/{table}")


def replace_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> tuple[str, dict[str, int]]:
    """Write each table of a new run under ``root`` and publish the run.

    Returns the run id and the row count of each table (measured while
    writing). Earlier runs stay readable until the new one is published; they
    are never deleted here.
    """
    run_id = new_run_id()
    counts = {name: write_counted(df, f"{root}/runs/{run_id}/{name}") for name, df in tables.items()}
    publish(spark, root, run_id)
    return run_id, counts


def scan_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a table by name: from the newest published run under ``location`` when it
    has one (model tables), else the extract ``<location>/<name>.parquet``."""
    if published_run(spark, location.rstrip("/")) is not None:
        return read_published(spark, location.rstrip("/"), name)
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")
