"""Stored tables with all-or-nothing changes.

A ``FactStore`` keeps the tables of one warehouse folder:

* ``file_ledger`` - one row per loaded file;
* ``harvest_lines``, ``movement_lines``, ``forecast_lines`` - the facts;
* ``rejects`` - rows and sheets of loaded files that could not be loaded;
* ``unreadable_files`` - accepted files whose decoding failed (not loaded);
* ``ingest_results`` - per-file row counts of each run;
* ``recovered_rows`` - rejected rows that a later run could load; they leave ``rejects``;
* ``replaced_files`` - files whose earlier lines a corrected upload replaced; readers skip those lines;
* ``reload_results`` - per corrected upload, the lines it removed and added;
* ``seen_files`` - every file found in a landing folder, with its status;
* ``farm_figures`` - each farm's latest figures per day and product, from which the next table is summed;
* ``daily_reports`` - the daily product report of every day, kept current by the ingest stream.

Each change writes Parquet files to folders of its own, partitioned by
``report_date``.  Its last step writes the next snapshot, ``_snapshots/<number>``: one
file that lists all visible data files.  Readers open just the files that the newest
snapshot lists, so they see a change whole or not at all, and a change that stops
halfway leaves files nobody reads.  Appending, compacting, replacing and undoing all
work this way.  Tables written before the store existed (``base_dir``) are read as they
are, underneath the stored rows, until compaction takes them in.

One writer works at a time, which the ingest and stream jobs guarantee by running one
batch after another.  A second one fails on the snapshot's number.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cropbook import templates as T
from cropbook.functions.names import stamp_to_date
from cropbook.operators.report import REPORT_MEASURES
from cropbook.sources.tables import read_table

LEDGER = "file_ledger"
SNAPSHOTS = "_snapshots"
FACT_TABLES = ("harvest_lines", "movement_lines", "forecast_lines")
STORED_INPUT_TABLES = (LEDGER, *FACT_TABLES)


def _columns(kind: str, *names: str) -> str:
    return ", ".join(f"{name} {kind}" for name in names)


_LINE = _columns("string", "row_id", "file_id", "stamp", "farm", "product_code")
_REJECT = "path string, file_name string, stamp string, sheet_name string, row_no int, reason string"

#: Columns of each table, in the order they are written.
TABLE_COLUMNS = {
    "harvest_lines": f"{_LINE}, {_columns('string', 'sheet', 'plot', 'harvest_date', 'picker')}, "
                     "harvest_kg decimal(18,3), residue_kg decimal(18,3), production_order_no string, "
                     "area decimal(18,3)",
    "movement_lines": f"{_LINE}, sheet_no int, {_columns('decimal(18,3)', *T.MOVEMENT_QTY_COLUMNS)}, "
                      f"{_columns('string', *T.MOVEMENT_TEXT_COLUMNS)}",
    "forecast_lines": f"{_LINE}, {_columns('string', 'sheet', 'product_name', 'category_name')}, "
                      f"{_columns('decimal(18,3)', *T.FORECAST_QTY_COLUMNS)}",
    "rejects": _REJECT,
    "unreadable_files": _REJECT,
    "ingest_results": f"{_columns('string', 'path', 'file_name', 'stamp', 'farm', 'file_id')}, "
                      f"{_columns('bigint', 'harvest_rows', 'movement_rows', 'forecast_rows', 'rejected_rows')}",
    "recovered_rows": "path string, sheet_name string, row_no int, stamp string, product_code string, "
                      "table_name string",
    "replaced_files": "file_id string, name_key string, stamp string",
    "reload_results": f"{_columns('string', 'path', 'stamp')}, " + _columns(
        "bigint", *[f"{change}_{kind}_rows" for change in ("removed", "added")
                    for kind in ("harvest", "movement", "forecast")]),
    "seen_files": "path string, modified_at timestamp, size_bytes bigint, stamp string, status string, "
                  "sheet_rows bigint",
    "farm_figures": f"{_columns('string', 'report_day', 'farm', 'product_code')}, "
                    f"{_columns('decimal(38,3)', *REPORT_MEASURES)}",
    "daily_reports": f"seq int, {_columns('string', 'product_code', 'product_name', 'category_name')}, "
                     f"{_columns('decimal(38,3)', *REPORT_MEASURES)}",
    LEDGER: _columns("string", "file_id", "stamp", "farm", "file_name"),
}


def hadoop_path(spark: SparkSession, path: str):
    """A path and its file system, for files and folders in any store Spark reads."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = hadoop_path(spark, path)
    return fs.exists(hpath)


class DataFile(NamedTuple):
    """One visible file: its table, the change that wrote it, its day (null if its stamps name none) and its path."""
    table: str
    batch: str
    day: str | None
    path: str


class Snapshot(NamedTuple):
    """What readers see after a change; ``taken_in`` names the older tables that the files now include."""
    number: int = 0
    files: tuple[DataFile, ...] = ()
    taken_in: tuple[str, ...] = ()


class FactStore:
    """The tables of one warehouse folder, on top of the older tables of ``base_dir``.

    A folder that doesn't exist yet is a new store.  One that holds tables but no
    snapshot is damaged: reading it raises an error, because an empty ledger
    would load every file again.
    """

    def __init__(self, spark: SparkSession, root: str, base_dir: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_dir = base_dir

    def location(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _snapshot_path(self, number: int) -> str:
        return f"{self.location(SNAPSHOTS)}/{number}"

    def snapshot(self) -> Snapshot:
        """The newest snapshot.  Numbers have no gaps, so few look-ups find it among very many."""
        exists = lambda number: path_exists(self.spark, self._snapshot_path(number))
        low, high = 0, 1
        while exists(high):
            low, high = high, 2 * high
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if exists(middle) else (low, middle)
        if low:
            path, fs = hadoop_path(self.spark, self._snapshot_path(low))
            stream = fs.open(path)
            try:
                found = json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
            finally:
                stream.close()
            return Snapshot(low, tuple(DataFile(*f) for f in found["files"]), tuple(found["taken_in"]))
        if any(path_exists(self.spark, self.location(name)) for name in TABLE_COLUMNS) \
                and not path_exists(self.spark, self.location(SNAPSHOTS)):
            raise FileNotFoundError(f"{self.root} holds tables but no {SNAPSHOTS} folder that tells which files count")
        return Snapshot()

    def _publish(self, snapshot: Snapshot) -> None:
        """Write the snapshot beside its place, then move it there in one step."""
        path, fs = hadoop_path(self.spark, self._snapshot_path(snapshot.number))
        draft, _ = hadoop_path(self.spark, f"{self.location(SNAPSHOTS)}/_{snapshot.number}-{uuid.uuid4().hex}")
        stream = fs.create(draft, False)
        stream.write(bytearray(json.dumps({"files": snapshot.files, "taken_in": snapshot.taken_in}).encode()))
        stream.close()
        if fs.exists(path) or not fs.rename(draft, path):
            raise RuntimeError(f"another writer has published snapshot {snapshot.number} of {self.root}")

    def _schema(self, name: str) -> str:
        return f"{TABLE_COLUMNS[name]}, run_id string, batch_id string, report_date date"

    def stored_rows(self, name: str, files: Iterable[DataFile] | None = None) -> DataFrame:
        """Rows of the given files, or of every file ever written, with ``run_id``, ``batch_id`` and ``report_date``."""
        paths = [self.location(name)] if files is None else [f"{self.root}/{f.path}" for f in files]
        if not paths or files is None and not path_exists(self.spark, paths[0]):
            return self.spark.createDataFrame([], self._schema(name))
        return self.spark.read.schema(self._schema(name)).option("basePath", self.location(name)).parquet(*paths)

    def batch(self, name: str, run_id: str) -> DataFrame:
        """The visible rows that one run appended."""
        files = [f for f in self.snapshot().files if f.table == name]
        files = [f for f in files if f.batch == run_id] or files
        return self.stored_rows(name, files).where(F.col("run_id") == run_id).drop("run_id", "batch_id", "report_date")

    def read_base(self, name: str) -> DataFrame:
        """The table as it was before the store's first run."""
        if self.base_dir is None or name not in STORED_INPUT_TABLES:
            return self.spark.createDataFrame([], TABLE_COLUMNS[name])
        return read_table(self.spark, self.base_dir, name)

    def read(self, name: str, days: list[str] | None = None) -> DataFrame:
        """Visible rows of a table.

        ``days`` (``yyyyMMdd``) keeps the rows of these report days only: files
        of other days aren't opened, and older tables are filtered by stamp.
        """
        return self._visible(self.snapshot(), name, days).drop("run_id", "batch_id", "report_date")

    def _visible(self, snapshot: Snapshot, name: str, days: list[str] | None = None) -> DataFrame:
        files = [f for f in snapshot.files if f.table == name]
        if days is not None:
            dates = [dt.datetime.strptime(day, "%Y%m%d").date() for day in days]
            files = [f for f in files if f.day in {str(date) for date in dates}]
        rows = self.stored_rows(name, files)
        if days is not None:
            rows = rows.where(F.col("report_date").isin(dates))
        if name == "rejects":
            rows = rows.join(self._visible(snapshot, "recovered_rows", days).select("path", "sheet_name", "row_no"),
                             ["path", "sheet_name", "row_no"], "left_anti").select(*rows.columns)
        if self.base_dir is not None and name in STORED_INPUT_TABLES and name not in snapshot.taken_in:
            base = self.read_base(name)
            if days is not None:
                base = base.where(F.col("stamp").between(min(days, default=""), max(days, default="") + "~")
                                  & F.col("stamp").substr(1, 8).isin(days))
            columns = [*base.columns, "run_id", "batch_id", "report_date"]
            base = base.withColumns({"run_id": F.lit(""), "batch_id": F.lit(""), "report_date": stamp_to_date("stamp")})
            rows = base.unionByName(rows, allowMissingColumns=True).select(*columns)
            files = [DataFile(name, "", None, ""), *files]
        return self._without_replaced(snapshot, name, rows, files)

    def _without_replaced(self, snapshot: Snapshot, name: str, rows: DataFrame, files: list[DataFile]) -> DataFrame:
        """Drop lines and rejects of files that were replaced after they had been written."""
        replaced = [f for f in snapshot.files if f.table == "replaced_files" and f.batch > min(
            (g.batch for g in files), default=f.batch)]
        if not replaced or name not in (*FACT_TABLES, "rejects"):
            return rows
        key, column = ("name_key", F.lower("file_name")) if name == "rejects" else ("file_id", F.col("file_id"))
        newest = self.stored_rows("replaced_files", replaced).groupBy(F.col(key).alias("_replaced")).agg(
            F.max("batch_id").alias("_since"))
        return rows.join(newest, (column == F.col("_replaced")) & (F.col("batch_id") < F.col("_since")), "left_anti")

    def read_newest(self, name: str, *keys: str) -> DataFrame:
        """Of a table's rows with the same keys, the one that was written last."""
        rows = self._visible(self.snapshot(), name)
        columns = [c for c in rows.columns if c not in ("run_id", "batch_id", "report_date")]
        newest = rows.groupBy(*[F.col(key).alias(f"_{key}") for key in keys]).agg(
            F.max_by(F.struct(*columns), "batch_id").alias("_newest"))
        return newest.select("_newest.*")

    def count(self, name: str) -> int:
        return self.read(name).count()

    def _new_batch(self, snapshot: Snapshot) -> str:
        """A name for the next change's folders; names sort in the order of the changes."""
        folder, fs = hadoop_path(self.spark, self.location(SNAPSHOTS))
        fs.mkdirs(folder)
        return f"{snapshot.number + 1:012d}-{uuid.uuid4().hex}"

    def append_batch(self, tables: dict[str, DataFrame], stop_before_publishing: bool = False) -> str:
        """Append one run's rows, then publish them all with the next snapshot; returns the run's id.

        Every frame needs a ``stamp`` column; it gives the ``report_date``
        partition.  ``stop_before_publishing`` stops after the tables, as a crash
        would (used to check that such a run stays invisible).
        """
        snapshot = self.snapshot()
        batch = self._new_batch(snapshot)
        for name in TABLE_COLUMNS:
            if name in tables:
                self._write(name, tables[name].withColumn("run_id", F.lit(batch)), batch)
        if stop_before_publishing:
            raise RuntimeError(f"stopped before publishing batch {batch}")
        self._publish(Snapshot(snapshot.number + 1, snapshot.files + self._written(batch), snapshot.taken_in))
        return batch

    def _write(self, name: str, df: DataFrame, batch: str) -> None:
        if "report_date" not in df.columns or "stamp" in df.columns:
            df = df.withColumn("report_date", stamp_to_date("stamp"))
        # Few files per day: small days share a task, and a large day is split.
        df.drop("batch_id").hint(
            "rebalance", F.col("report_date")).write.partitionBy("report_date").parquet(
            f"{self.location(name)}/batch_id={batch}")

    def _written(self, batch: str) -> tuple[DataFile, ...]:
        """The data files that a change wrote."""
        pattern, fs = hadoop_path(self.spark, f"{self.root}/*/batch_id={batch}/report_date=*/*.parquet")
        found = []
        for status in fs.globStatus(pattern) or []:
            table, _, day, file = status.getPath().toString().split("/")[-4:]
            day_value = day.removeprefix("report_date=")
            found.append(DataFile(table, batch, None if day_value.startswith("__") else day_value,
                                  f"{table}/batch_id={batch}/{day}/{file}"))
        return tuple(found)

    def _swap(self, snapshot: Snapshot, batch: str, old: Iterable[DataFile], taken_in: Iterable[str] = ()) -> None:
        """Publish a change's files in place of ``old`` ones."""
        old = set(old)
        self._publish(Snapshot(snapshot.number + 1, tuple(f for f in snapshot.files if f not in old) + self._written(batch),
                               tuple(sorted({*snapshot.taken_in, *taken_in}))))

    def compact(self, tables: tuple[str, ...] = FACT_TABLES) -> None:
        """Rewrite fact tables in few files per report day, without copies of retried appends and replaced lines.

        Lines with different row ids all stay.  Only days that several changes wrote are
        rewritten; an older table below is taken in whole the first time.  Readers see the
        old files or the new ones, and every job reads the new ones from then on.
        """
        snapshot = self.snapshot()
        batch, old, taken_in = self._new_batch(snapshot), [], []
        for name in tables:
            files = [f for f in snapshot.files if f.table == name]
            if self.base_dir is not None and name not in snapshot.taken_in:
                taken_in.append(name)
            else:
                batches: dict[str | None, set[str]] = {}
                for f in files:
                    batches.setdefault(f.day, set()).add(f.batch)
                files = [f for f in files if len(batches[f.day]) > 1]
            if files or name in taken_in:
                chosen = Snapshot(files=(*files, *[f for f in snapshot.files if f.table == "replaced_files"]),
                                  taken_in=snapshot.taken_in)
                self._write(name, self._visible(chosen, name).dropDuplicates(["row_id"]), batch)
                old += files
        if old or taken_in:
            self._swap(snapshot, batch, old, taken_in)

    def undo(self, run_id: str) -> None:
        """Take everything that one run appended out of all tables, as one change.

        Files that only the run wrote leave the snapshot; files that compaction merged are
        rewritten without its rows.  Its workbooks leave the ledger, so a later run loads them again.
        """
        snapshot = self.snapshot()
        old = [f for f in snapshot.files if f.batch == run_id]
        batch = self._new_batch(snapshot)
        for name in FACT_TABLES:
            merged = [f for f in snapshot.files if f.table == name and f.batch > run_id]
            rows = self.stored_rows(name, merged)
            days = {str(r.day) if r.day else None for r in rows.where(F.col("run_id") == run_id).select(
                F.col("report_date").alias("day")).distinct().collect()}
            merged = [f for f in merged if f.day in days]
            if merged:
                self._write(name, self.stored_rows(name, merged).where(F.col("run_id") != run_id), batch)
                old += merged
        # Figures summed from the run's lines no longer hold.
        days = {f.day for f in old if f.table in FACT_TABLES}
        old += [f for f in snapshot.files if f.table == "farm_figures" and f.day in days]
        if old:
            self._swap(snapshot, batch, old)

    def replace_days(self, name: str, rows: DataFrame, days: list[str] | None = None) -> None:
        """Put ``rows``, which have a ``report_date``, in place of a table's days (``yyyyMMdd``), or of all.

        Readers see a day's old rows or its new ones; a day without new rows becomes empty.
        """
        snapshot = self.snapshot()
        batch = self._new_batch(snapshot)
        self._write(name, rows, batch)
        dates = days and {str(dt.datetime.strptime(day, "%Y%m%d").date()) for day in days}
        self._swap(snapshot, batch, [f for f in snapshot.files if f.table == name and (days is None or f.day in dates)])

    def days_up_to_date(self, name: str, run_id: str) -> set[str]:
        """Days (``yyyyMMdd``) whose rows in a table derived from the facts lack at most one run's lines."""
        files = self.snapshot().files
        written = {f.day: f.batch for f in files if f.table == name and f.day}
        changed = {f.day for f in files if f.table in (*FACT_TABLES, "replaced_files") and f.batch != run_id
                   and f.batch > written.get(f.day, "")}
        return {day.replace("-", "") for day in written.keys() - changed}

    def read_dated(self, name: str) -> DataFrame:
        """Visible rows with their ``report_date``."""
        return self._visible(self.snapshot(), name).drop("run_id", "batch_id")


class VersionedTable:
    """A table replaced as a whole: readers see the old or the new version, never a mix.

    Each version is written to its own folder; only after the write succeeds
    is an empty marker ``_committed/<version>`` created.  Readers take the
    greatest committed version.  Version names start with the time in
    nanoseconds, so they sort in write order.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def current_version(self) -> str | None:
        hpath, fs = hadoop_path(self.spark, f"{self.root}/_committed")
        if not fs.exists(hpath):
            return None
        names = sorted(str(st.getPath().getName()) for st in fs.listStatus(hpath))
        return names[-1] if names else None

    def publish(self, df: DataFrame, partition: str | None = None) -> str:
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition is not None:
            writer = writer.partitionBy(partition)
        writer.parquet(f"{self.root}/version={version}")
        hpath, fs = hadoop_path(self.spark, f"{self.root}/_committed/{version}")
        fs.create(hpath, False).close()
        return version

    def read(self, schema: StructType | None = None) -> DataFrame | None:
        """The current version, if there is one; ``schema`` settles the type of a partition column."""
        version = self.current_version()
        if version is None:
            return None
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(f"{self.root}/version={version}")
