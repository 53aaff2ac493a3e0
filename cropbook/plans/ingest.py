"""Ingest: landing files and their decoded rows into the ledger, facts and rejects.

``IngestRun`` builds every DataFrame of one run lazily from six inputs:
the landing listing, the decoded sheet rows, the ledger and the three
catalogues.  Only the files that will be loaded are parsed, all sheets of all
template versions in one pass (``cropbook.operators.sheets``).  ``write``
appends the run to a ``FactStore``, which publishes it as a whole; ``results`` gives one row of
counts per loaded file.  Rerunning after the write finds every name in the
ledger and loads nothing.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropbook import templates as T
from cropbook.functions.cells import cell, trim_text
from cropbook.functions.ids import make_file_id
from cropbook.operators import admission as A
from cropbook.operators import history as H
from cropbook.operators import sheets as S
from cropbook.operators.catalog import broadcast_if_small
from cropbook.operators.partitioning import SHEET_ROW_KEYS, needs_spreading, spread
from cropbook.plans.store import FactStore
from cropbook.session import store_rows

HARVEST_STORED = ("row_id", "file_id", "stamp", "farm", "product_code", "sheet", "plot",
                  "harvest_date", "picker", "harvest_kg", "residue_kg", "production_order_no",
                  "area")
MOVEMENT_STORED = (("row_id", "file_id", "stamp", "farm", "product_code", "sheet_no")
                   + T.MOVEMENT_QTY_COLUMNS + T.MOVEMENT_TEXT_COLUMNS)
FORECAST_STORED = (("row_id", "file_id", "stamp", "farm", "product_code", "sheet",
                    "product_name", "category_name") + T.FORECAST_QTY_COLUMNS)
LEDGER_STORED = ("file_id", "stamp", "farm", "file_name")
REJECT_COLUMNS = ("path", "file_name", "stamp", "sheet_name", "row_no", "reason")
RELOAD_COLUMNS = ("path", "stamp", "removed_harvest_rows", "removed_movement_rows", "removed_forecast_rows",
                  "added_harvest_rows", "added_movement_rows", "added_forecast_rows")
RESULT_COLUMNS = ("path", "file_name", "stamp", "farm", "file_id", "harvest_rows",
                  "movement_rows", "forecast_rows", "rejected_rows")


def _columns(df: DataFrame, wanted) -> list:
    have = set(df.columns)
    return [F.col(c) if c in have else F.lit(None).alias(c) for c in wanted]


@dataclass
class IngestRun:
    files: DataFrame
    sheet_rows: DataFrame
    ledger: DataFrame
    products: DataFrame
    commercial_products: DataFrame
    categories: DataFrame
    templates: tuple = T.DEFAULT_TEMPLATES
    require_documents: bool = False
    compat: bool = False
    spread_rows: bool = False
    _persisted: list = field(default_factory=list)

    @cached_property
    def classified(self) -> DataFrame:
        return A.classify_files(self.files, self.ledger)

    @cached_property
    def to_load(self) -> DataFrame:
        """One row per file this run loads."""
        return A.select_files_to_load(self.classified, self.sheet_rows)

    @cached_property
    def rows_to_load(self) -> DataFrame:
        """Sheet rows of the files this run loads.

        With ``spread_rows`` (``sheet_rows`` being a plain table scan), rows
        that arrive in fewer partitions than there are cores are hash-spread
        before parsing, which is CPU-heavy.
        """
        rows = self.sheet_rows.join(self.to_load.select("path"), "path", "left_semi")
        if self.spread_rows and needs_spreading(self.sheet_rows):
            rows = spread(rows, *SHEET_ROW_KEYS)
        return rows

    @cached_property
    def parsed(self) -> DataFrame:
        """Typed rows that pass the load tests, and all rows of sheets too narrow for their layout.

        Rows that fail are dropped before their columns are typed, which is most of the parsing work.
        """
        parsed = S.parse_sheet_rows(self.rows_to_load, self.templates, self.require_documents, compat=self.compat)
        return parsed.where(~F.col("width_ok") | F.col("code_ok") & F.col("keep_ok"))

    @cached_property
    def lookup(self) -> DataFrame:
        """One row per catalogue code: which catalogues hold it, and its names."""
        return S.product_lookup(self.products, self.commercial_products, self.categories)

    @cached_property
    def checked(self) -> DataFrame:
        return S.check_catalogues(self.parsed.where("width_ok"), self.lookup)

    @cached_property
    def facts(self) -> DataFrame:
        return self.checked.where(F.col("known"))

    @cached_property
    def unreadable(self) -> DataFrame:
        """Accepted files whose decoding failed: one 'unreadable' reject each."""
        accepted = self.classified.where(F.col("status") == A.ACCEPTED)
        return (accepted.join(A.decode_errors(self.sheet_rows), "path", "left_semi")
                .select("path", "file_name", "stamp", F.lit(None).cast("string").alias("sheet_name"),
                        F.lit(None).cast("int").alias("row_no"), F.lit("unreadable").alias("reason")))

    @cached_property
    def load_rejects(self) -> DataFrame:
        """Rejects of the loaded files: unknown products and too-narrow sheets."""
        unknown = (self.checked.where(~F.col("known"))
                   .select("path", "file_name", "stamp", "sheet_name", "row_no",
                           F.lit("unknown product").alias("reason")))
        narrow = S.narrow_sheets(self.parsed).select(*REJECT_COLUMNS)
        return unknown.unionByName(narrow)

    @cached_property
    def rejects(self) -> DataFrame:
        return self.load_rejects.unionByName(self.unreadable)

    def harvest_lines(self) -> DataFrame:
        h = self.facts.where(F.col("target") == T.HARVEST)
        date_text = F.coalesce(F.col("harvest_date_text"),
                               F.date_format("harvest_date", "yyyy-MM-dd"))
        return h.withColumn("sheet", F.col("file_name")).withColumn(
            "harvest_date", date_text).select(*HARVEST_STORED)

    def movement_lines(self) -> DataFrame:
        return self.facts.where(F.col("target") == T.MOVEMENTS).select(*_columns(self.facts, MOVEMENT_STORED))

    def forecast_lines(self) -> DataFrame:
        f = self.facts.where(F.col("target") == T.FORECAST).withColumn(
            "sheet", F.lit(T.FORECAST_SHEET_TAG))
        return f.select(*_columns(f, FORECAST_STORED))

    def ledger_rows(self) -> DataFrame:
        return self.to_load.withColumn("file_id", make_file_id("file_name")).select(*LEDGER_STORED)

    def results(self) -> DataFrame:
        """Per loaded file: the fact rows it adds to each table and its rejects."""
        per_file = (self.facts.groupBy("path")
                    .agg(F.count(F.when(F.col("target") == T.HARVEST, 1)).alias("harvest_rows"),
                         F.count(F.when(F.col("target") == T.MOVEMENTS, 1)).alias("movement_rows"),
                         F.count(F.when(F.col("target") == T.FORECAST, 1)).alias("forecast_rows")))
        rejected = self.load_rejects.groupBy("path").agg(F.count(F.lit(1)).alias("rejected_rows"))
        counts = ["harvest_rows", "movement_rows", "forecast_rows", "rejected_rows"]
        return (self.to_load.withColumn("file_id", make_file_id("file_name"))
                .join(per_file, "path", "left").join(rejected, "path", "left")
                .select("path", "file_name", "stamp", "farm", "file_id",
                        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]))

    def persist(self) -> "IngestRun":
        """Keep the parsed rows between the several writes of one run.

        Persisted blocks lost with an executor are recomputed from the inputs,
        which gives the same rows: ids and parses are deterministic.  The cells and
        test results, which no stored table holds, aren't kept.
        """
        self.parsed = self.parsed.drop("cells", "error", "keep_sum", "code_ok", "keep_ok")
        for df in (self.to_load, self.parsed, self.lookup):
            df.persist(StorageLevel.MEMORY_AND_DISK)
            self._persisted.append(df)
        return self

    def unpersist(self) -> None:
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()

    def write(self, store: FactStore, stop_before_publishing: bool = False,
              more: dict[str, DataFrame] | None = None) -> str:
        """Append this run, with ``more`` tables, to the store and publish it; returns the batch id."""
        self.persist()
        try:
            return store.append_batch({
                "harvest_lines": self.harvest_lines(),
                "movement_lines": self.movement_lines(),
                "forecast_lines": self.forecast_lines(),
                "rejects": self.load_rejects.select(*REJECT_COLUMNS),
                "unreadable_files": self.unreadable.select(*REJECT_COLUMNS),
                "ingest_results": self.results(),
                "file_ledger": self.ledger_rows(),
                **(more or {}),
            }, stop_before_publishing)
        finally:
            self.unpersist()


def run_from_store(store: FactStore, files: DataFrame, sheet_rows: DataFrame, products: DataFrame,
                   commercial_products: DataFrame, categories: DataFrame, **kw) -> IngestRun:
    """An ingest run checked against the store's visible ledger."""
    return IngestRun(files, sheet_rows, store.read("file_ledger"), products, commercial_products, categories, **kw)


def retry_rejected_rows(store: FactStore, files: DataFrame, sheet_rows: DataFrame, products: DataFrame,
                        commercial_products: DataFrame, categories: DataFrame, **kw) -> str:
    """Load stored rejects whose product has since entered the catalogue; returns the batch id.

    The ledger keeps their files from being loaded again, so only the rejected rows are
    parsed, with the ids they would have had at first.  The lines and the note that takes
    the rows out of the rejects are published together: a repeated run finds nothing left.
    """
    rejects = store.read("rejects").where(F.col("reason") == "unknown product")
    rows = sheet_rows.join(rejects.select("path", "sheet_name", "row_no"), ["path", "sheet_name", "row_no"],
                           "left_semi")
    run = run_from_store(store, files, rows, products, commercial_products, categories, **kw)
    run.to_load = rejects.select("path").distinct()
    table = F.when(F.col("target") == T.HARVEST, "harvest_lines").when(
        F.col("target") == T.MOVEMENTS, "movement_lines").otherwise("forecast_lines")
    run.persist()
    try:
        return store.append_batch({
            "harvest_lines": run.harvest_lines(),
            "movement_lines": run.movement_lines(),
            "forecast_lines": run.forecast_lines(),
            "recovered_rows": run.facts.select("path", "sheet_name", "row_no", "stamp", "product_code",
                                               table.alias("table_name")),
        })
    finally:
        run.unpersist()


def replace_corrected_files(store: FactStore, files: DataFrame, sheet_rows: DataFrame, products: DataFrame,
                            commercial_products: DataFrame, categories: DataFrame,
                            stop_before_publishing: bool = False, **kw) -> str:
    """Replace the stored lines of workbooks that were corrected and uploaded again; returns the batch id.

    The ledger keeps a name from being loaded twice, so an ingest skips such uploads.  Here the
    newest upload of each name takes the place of the lines, and the rejects, stored for that name;
    one that yields no line replaces nothing.  New lines carry the id of the file's ledger row.
    ``replaced_files`` is published together with them, so readers see a file's old lines or
    its new ones.  ``reload_results`` tells how many lines each upload removed and added.
    """
    run = run_from_store(store, files, sheet_rows, products, commercial_products, categories, **kw)
    run.to_load = A.select_corrected_files(run.classified, sheet_rows)
    run.persist()
    try:
        counts = {"harvest": "harvest_rows", "movement": "movement_rows", "forecast": "forecast_rows"}
        added = run.results().withColumn("name_key", F.lower("file_name")).where(
            " + ".join(counts.values()) + " > 0").select(
            "path", "stamp", "name_key", F.col("file_id").alias("own_id"),
            *[F.col(c).alias(f"added_{c}") for c in counts.values()])
        ledger = store.read("file_ledger").select(F.lower("file_name").alias("name_key"), "file_id")
        loaded = store_rows(added.join(ledger, "name_key").groupBy(*added.columns).agg(
            F.min("file_id").alias("file_id"), F.collect_set("file_id").alias("file_ids")), "corrected-files")
        replaced = loaded.select("path", "name_key", "stamp", F.explode("file_ids").alias("file_id"))
        results = loaded
        for name, column in counts.items():
            removed = (store.read(f"{name}_lines").join(replaced.select("path", "file_id"), "file_id")
                       .groupBy("path").agg(F.count(F.lit(1)).alias(f"removed_{column}")))
            results = results.join(removed, "path", "left").fillna(0, f"removed_{column}")

        ids = loaded.select(F.col("own_id").alias("file_id"), F.col("file_id").alias("_ledger_id"))

        def under_ledger_id(lines: DataFrame) -> DataFrame:
            return lines.join(ids, "file_id").withColumn("file_id", F.col("_ledger_id")).select(*lines.columns)

        return store.append_batch({
            "harvest_lines": under_ledger_id(run.harvest_lines()),
            "movement_lines": under_ledger_id(run.movement_lines()),
            "forecast_lines": under_ledger_id(run.forecast_lines()),
            "rejects": run.load_rejects.select(*REJECT_COLUMNS).join(loaded.select("path"), "path", "left_semi"),
            "replaced_files": replaced.select("file_id", "name_key", "stamp"),
            "reload_results": results.select(*RELOAD_COLUMNS),
        }, stop_before_publishing)
    finally:
        run.unpersist()


# --- jobs over a folder of tables -------------------------------------------------------------

def _run(spark, tables_dir: str, store: FactStore | None = None, **kw) -> IngestRun:
    from cropbook.sources.tables import Tables
    t = Tables(spark, tables_dir)
    kw.setdefault("spread_rows", True)
    if store is None:
        return IngestRun(t.landing_files, t.sheet_cells, t.file_ledger, t.products,
                         t.commercial_products, t.categories, **kw)
    return run_from_store(store, t.landing_files, t.sheet_cells, t.products,
                          t.commercial_products, t.categories, **kw)


def _store(spark, tables_dir: str, warehouse: str | None) -> FactStore:
    from cropbook.session import fresh_work_dir
    return FactStore(spark, warehouse or fresh_work_dir(spark, "warehouse"), base_dir=tables_dir)


def ingest_workbooks(spark, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load every new, well-named, readable landing workbook once.

    Appends ledger, harvest, movement, forecast, reject and result rows to
    the warehouse (a fresh folder under the checkpoint root by default, on top
    of the stored tables of ``tables_dir``) and returns the per-file counts read
    back from it.
    """
    store = _store(spark, tables_dir, warehouse)
    batch = _run(spark, tables_dir, store).write(store)
    return store.batch("ingest_results", batch).select(*RESULT_COLUMNS)


def build_file_ledger(spark, tables_dir: str) -> DataFrame:
    """The ledger rows an ingest of the landing folder would add."""
    return _run(spark, tables_dir).ledger_rows()


def validate_workbooks_dry_run(spark, tables_dir: str) -> DataFrame:
    """Per landing file: the status and counts an ingest would give; writes nothing."""
    run = _run(spark, tables_dir)
    status = A.dry_run_status(run.classified, run.sheet_rows).select("path", "status")
    counts = run.results().select("path", "harvest_rows", "movement_rows", "forecast_rows",
                                  "rejected_rows")
    cols = ["harvest_rows", "movement_rows", "forecast_rows", "rejected_rows"]
    return (status.join(counts, "path", "left")
            .select("path", "status",
                    *[F.when(F.col("status") == A.ACCEPTED, F.coalesce(F.col(c), F.lit(0)))
                      .otherwise(F.lit(0)).cast("bigint").alias(c) for c in cols]))


def collect_rejects(spark, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Every sheet row or sheet an ingest could not load, and every unreadable
    accepted file, with a reason, as stored beside the loaded tables."""
    store = _store(spark, tables_dir, warehouse)
    batch = _run(spark, tables_dir, store).write(store)
    rows = store.batch("rejects", batch).unionByName(store.batch("unreadable_files", batch))
    return rows.select("path", "sheet_name", "row_no", "reason")


def reload_corrected_workbooks(spark, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Replace the stored lines of corrected workbooks; per upload, the lines it removed and added."""
    from cropbook.sources.tables import Tables
    store, t = _store(spark, tables_dir, warehouse), Tables(spark, tables_dir)
    batch = replace_corrected_files(store, t.landing_files, t.sheet_cells, t.products, t.commercial_products,
                                    t.categories)
    return store.batch("reload_results", batch).select(*RELOAD_COLUMNS)


def suggest_product_codes(spark, tables_dir: str) -> DataFrame:
    """A valid product code for each line an ingest would reject for its code, by the product name typed beside it."""
    run = _run(spark, tables_dir)
    typed = trim_text(cell("cells", F.col("code_pos") + 1))
    lines = store_rows(run.checked.where(~F.col("known")).select(
        "path", "sheet_name", "row_no", "catalogue", F.when(typed != "", typed).alias("typed_name")), "unknown-products")
    return S.suggest_product_codes(lines, run.products, run.lookup)


def historical_import_differences(spark, tables_dir: str) -> DataFrame:
    """Quantities of the files an ingest would load that the historical importer would have stored differently."""
    run = _run(spark, tables_dir)
    run.to_load = run.to_load.where(F.col("stamp") >= T.TEMPLATE_V3.from_stamp)
    return H.historical_import_differences(run.rows_to_load, run.lookup)


def report_revisions(spark, tables_dir: str) -> DataFrame:
    """How each day's product report changed from one upload date to the next.

    Starts from the stored tables and adds the files an ingest would load on the UTC date
    of their upload.  Stored lines are read only for the days that these files report on.
    """
    from cropbook.sources.tables import Tables
    t, run = Tables(spark, tables_dir), _run(spark, tables_dir)
    run.to_load = store_rows(run.to_load, "files-to-load")
    run.facts = store_rows(run.facts.drop("cells", "error"), "new-lines")
    upload_date = F.date_from_unix_date(F.floor(F.unix_seconds("modified_at") / 86400).cast("int"))
    uploads = broadcast_if_small(run.to_load.select(make_file_id("file_name").alias("file_id"),
                                                    upload_date.alias("upload_date")))
    days = broadcast_if_small(run.to_load.select(F.col("stamp").substr(1, 8).alias("day")).distinct())

    def with_uploads(stored: DataFrame, new: DataFrame) -> DataFrame:
        before = stored.join(days, F.col("stamp").substr(1, 8) == F.col("day"), "left_semi")
        return before.withColumn("upload_date", F.lit(None).cast("date")).unionByName(
            new.join(uploads, "file_id"), allowMissingColumns=True)

    return H.report_revisions(with_uploads(t.harvest_lines, run.harvest_lines()),
                              with_uploads(t.movement_lines, run.movement_lines()),
                              with_uploads(t.forecast_lines, run.forecast_lines()), t.products, t.categories)


SINK_TABLES = ("file_ledger", "harvest_lines", "movement_lines", "forecast_lines", "rejects")


def sink_append_tables(spark, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Append one ingest run and report each stored table's rows before and after."""
    store = _store(spark, tables_dir, warehouse)
    before = {name: store.count(name) for name in SINK_TABLES}
    batch = _run(spark, tables_dir, store).write(store)
    rows = []
    for name in SINK_TABLES:
        added = store.batch(name, batch).count()
        rows.append((name, before[name], added, store.count(name)))
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_added bigint, "
                                       "rows_after bigint")


def undo_run(store: FactStore, run_id: str) -> DataFrame:
    """Take one ingest run back out of the stored tables; each table's rows before and after, and those removed."""
    before = {name: (store.count(name), store.batch(name, run_id).count()) for name in SINK_TABLES}
    store.undo(run_id)
    rows = [(name, *before[name], store.count(name)) for name in SINK_TABLES]
    return store.spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_removed bigint, "
                                             "rows_after bigint")


def publish_batch(spark, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Show that a run is visible completely or not at all.

    A first attempt stops after writing all its tables, before it publishes them;
    a retry then runs to the end.  One row per table: visible rows before, after
    the failed attempt, and after the retry, plus the rows the failed attempt
    left on storage where no reader sees them.
    """
    store = _store(spark, tables_dir, warehouse)
    tables = SINK_TABLES + ("ingest_results",)
    before = {name: store.count(name) for name in tables}
    failed = new_id = None
    try:
        failed = _run(spark, tables_dir, store).write(store, stop_before_publishing=True)
    except RuntimeError as stop:
        failed = str(stop).rsplit(" ", 1)[-1]
    after_failure = {name: store.count(name) for name in tables}
    new_id = _run(spark, tables_dir, store).write(store)
    after_retry = {name: store.count(name) for name in tables}
    orphans = {}
    for name in tables:
        orphans[name] = store.stored_rows(name).where(F.col("run_id") == failed).count()
    rows = [(name, failed, new_id, before[name], after_failure[name], after_retry[name], orphans[name])
            for name in tables]
    return spark.createDataFrame(rows, "table_name string, failed_batch string, published_batch string, "
                                       "rows_before bigint, rows_after_failed_run bigint, "
                                       "rows_after_retry bigint, unpublished_rows bigint")

