"""A restartable store that applies extract batches one day at a time.

Layout under the store folder::

    inbox/<run_id>/                  what a run found new, as daily batches, clustered by date
    commits/<run_id>.<date>          a mark for each applied batch of a run
    snapshots/<run_id>/              compacted table as of a commit
    snapshot_commits/<run_id>.json   which snapshot is newest, and which batches it holds

A run stages only rows that the stored table does not hold yet: versions newer
than the stored one of their key, or events never seen. So rows that arrive
late for a day already applied still count, and delivering an extract again
changes nothing. Once a run's batches are staged, they are committed one by one in
date order; after a stop at any point the next run goes on behind the last commit.

The stored table is the newest snapshot merged with what runs applied since. A
new snapshot is written when enough runs have gathered, which bounds what
a read has to merge.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerops.operators.intervals import latest_per_period
from ledgerops.operators.versions import distinct_rows, latest_version
from ledgerops.sources.commit_log import CommitLog
from ledgerops.sources.tables import new_run_id

BATCH_COLUMN = "batch_date"


class BatchStore:
    def __init__(self, spark: SparkSession, root: str, key: str | None, version_col: str = "exported_at",
                 compact_runs: int = 8):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.version_col = version_col
        self.compact_runs = compact_runs
        self._log = CommitLog(spark, self.root)

    def commits(self) -> list[dict]:
        """One record per run that applied batches: ``path`` of its rows and their ``dates``."""
        dates: dict[str, list[str]] = {}
        for name in self._log.marks("commits"):
            run_id, day = name.rsplit(".", 1)
            dates.setdefault(run_id, []).append(day)
        return [{"path": f"{self.root}/inbox/{run_id}", "dates": sorted(days)} for run_id, days in sorted(dates.items())]

    def committed_dates(self) -> set[_dt.date]:
        return {_dt.date.fromisoformat(day) for record in self.commits() for day in record["dates"]}

    def latest_snapshot(self) -> dict | None:
        return max(self._log.read("snapshot_commits"), key=lambda r: r["run_id"], default=None)

    def _pending(self) -> tuple[dict | None, list[dict]]:
        """The newest snapshot and the runs it does not hold."""
        snapshot = self.latest_snapshot()
        held = set(snapshot["paths"]) if snapshot else set()
        return snapshot, [r for r in self.commits() if r["path"] not in held]

    def _unseen(self, rows: DataFrame) -> DataFrame:
        """Rows that would change the stored table."""
        if not self.commits():
            return rows
        stored = self.current()
        if self.key is None:
            return distinct_rows(rows).subtract(stored.select(*rows.columns))
        known = stored.select(F.col(self.key).alias("_key"), F.col(self.version_col).alias("_version"))
        older = (F.col(self.key) == F.col("_key")) & (F.col(self.version_col) <= F.col("_version"))
        return rows.join(known, older, "left_anti")

    def stage(self, rows: DataFrame) -> tuple[str, list[_dt.date]]:
        """Write what is new in an extract as daily batches, each reduced within itself.

        Rows are grouped by (batch date, key) -- or by every column for unkeyed
        events -- so repeats collapse map-side before anything is written.
        """
        day = F.to_date(F.col(self.version_col))
        new = self._unseen(rows.where(F.col(self.version_col).isNotNull()))
        if self.key is None:
            reduced = distinct_rows(new).withColumn(BATCH_COLUMN, day)
        else:
            reduced = latest_per_period(new, self.key, day, self.version_col).withColumnRenamed("_period", BATCH_COLUMN)
        inbox = f"{self.root}/inbox/{new_run_id()}"
        # Days stay clustered for row-group pruning, and a day holding a large
        # share of all rows is split by key ranges across several tasks.
        order = [BATCH_COLUMN] + ([self.key] if self.key else [])
        reduced.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(inbox)
        days = self.spark.read.schema(reduced.schema).parquet(inbox).select(BATCH_COLUMN).distinct().collect()
        return inbox, sorted(r[0] for r in days)

    def apply_batches(self, inbox: str, days: list[_dt.date]) -> None:
        """Commit the staged batches of these days, one after the other."""
        for day in days:
            self._log.mark("commits", f"{inbox.rsplit('/', 1)[-1]}.{day}")

    def apply(self, rows: DataFrame, stop_after: int | None = None) -> int:
        """Apply what ``rows`` holds beyond the stored table, day by day.

        ``stop_after`` ends the run after that many batches (an orderly stop);
        the next call goes on from there. Returns the number of batches this
        call applied.
        """
        inbox, dates = self.stage(rows)
        chosen = dates[:stop_after]
        if chosen:
            self.apply_batches(inbox, chosen)
            if len(self._pending()[1]) >= self.compact_runs:
                self.compact()
        return len(chosen)

    def _batch_rows(self, record: dict) -> DataFrame:
        """Rows that a run applied; its days are the first ones of what it staged."""
        last = F.lit(max(record["dates"])).cast("date")
        return self.spark.read.parquet(record["path"]).where(F.col(BATCH_COLUMN) <= last).drop(BATCH_COLUMN)

    def current(self) -> DataFrame:
        """The stored table: newest version per key, or every stored event once."""
        snapshot, pending = self._pending()
        parts = ([self.spark.read.parquet(snapshot["path"])] if snapshot else []) + [self._batch_rows(r) for r in pending]
        if not parts:
            raise FileNotFoundError(f"nothing committed under {self.root}")
        merged = parts[0]
        for part in parts[1:]:
            merged = merged.unionByName(part)
        if not pending:
            return merged
        return distinct_rows(merged) if self.key is None else latest_version(merged, self.key, self.version_col)

    def compact(self) -> None:
        """Write the current table as a new snapshot and record it."""
        run_id = new_run_id()
        path, held = f"{self.root}/snapshots/{run_id}", sorted(r["path"] for r in self.commits())
        self.current().write.parquet(path)
        self._log.write("snapshot_commits", f"{run_id}.json", {"run_id": run_id, "path": path, "paths": held})
