from pyspark.sql import functions as F

from cropbook.plans import ingest as I
from cropbook.plans import loading_sql as S
from cropbook.plans import report as P
from cropbook.plans import report_sql as RS
from cropbook.plans.store import FactStore
from cropbook.sources.tables import Tables
from tests.helpers import assert_same

COUNTS = ["path", "file_name", "stamp", "farm", "harvest_rows", "movement_rows", "forecast_rows",
          "rejected_rows"]


def test_ingest_counts_match_reference_sql(spark, sf001, tmp_path):
    got = I.ingest_workbooks(spark, sf001, warehouse=str(tmp_path / "wh"))
    assert got.where(F.col("file_id").isNull()).count() == 0
    assert got.select("file_id").distinct().count() == got.count()
    assert_same(got.select(*COUNTS), sf001, S.INGEST_COUNTS_SQL)


def test_dry_run_matches_reference_sql_and_writes_nothing(spark, sf001):
    assert_same(I.validate_workbooks_dry_run(spark, sf001), sf001, S.VALIDATE_WORKBOOKS_DRY_RUN_SQL)


def test_ledger_rows_match_reference_sql(spark, sf001):
    got = I.build_file_ledger(spark, sf001)
    assert_same(got.select("stamp", "farm", "file_name"), sf001, S.BUILD_FILE_LEDGER_SQL)


def test_rejects_match_reference_sql(spark, sf001, tmp_path):
    got = I.collect_rejects(spark, sf001, warehouse=str(tmp_path / "wh"))
    assert_same(got, sf001, S.COLLECT_REJECTS_SQL)


def test_second_ingest_loads_nothing(spark, sf001, tmp_path):
    wh = str(tmp_path / "wh")
    first = I.ingest_workbooks(spark, sf001, warehouse=wh)
    assert first.count() > 0
    store = FactStore(spark, wh, base_dir=sf001)
    counts = {n: store.count(n) for n in ("file_ledger", "harvest_lines", "movement_lines")}
    second = I.ingest_workbooks(spark, sf001, warehouse=wh)
    assert second.count() == 0
    assert counts == {n: store.count(n) for n in counts}


def test_failed_run_stays_invisible_and_retry_loads_once(spark, sf001, tmp_path):
    out = I.publish_batch(spark, sf001, warehouse=str(tmp_path / "wh")).collect()
    by_table = {r.table_name: r for r in out}
    for r in out:
        assert r.rows_after_failed_run == r.rows_before
    assert by_table["file_ledger"].rows_after_retry > by_table["file_ledger"].rows_before
    assert by_table["harvest_lines"].unpublished_rows > 0
    loaded = by_table["file_ledger"].rows_after_retry - by_table["file_ledger"].rows_before
    assert by_table["ingest_results"].rows_after_retry == loaded


def test_sink_counts_add_up(spark, sf001, tmp_path):
    wh = str(tmp_path / "wh")
    sink = {r.table_name: r for r in I.sink_append_tables(spark, sf001, warehouse=wh).collect()}
    store = FactStore(spark, wh, base_dir=sf001)
    results = store.read("ingest_results").agg(
        F.count(F.lit(1)).alias("files"), F.sum("harvest_rows").alias("h"),
        F.sum("movement_rows").alias("m"), F.sum("forecast_rows").alias("f"),
        F.sum("rejected_rows").alias("r")).first()
    t = Tables(spark, sf001)
    assert sink["file_ledger"].rows_before == t.file_ledger.count()
    assert sink["file_ledger"].rows_added == results.files
    assert sink["harvest_lines"].rows_added == results.h
    assert sink["movement_lines"].rows_added == results.m
    assert sink["forecast_lines"].rows_added == results.f
    assert sink["rejects"].rows_added == results.r
    for r in sink.values():
        assert r.rows_after == r.rows_before + r.rows_added


def test_report_over_store_after_ingest(spark, sf001, tmp_path):
    """The report reads base and appended lines alike."""
    wh = str(tmp_path / "wh")
    I.ingest_workbooks(spark, sf001, warehouse=wh)
    store = FactStore(spark, wh, base_dir=sf001)
    from cropbook.operators import report as R
    rows = R.daily_report(store.read("harvest_lines"), store.read("movement_lines"),
                          store.read("forecast_lines"), Tables(spark, sf001).products,
                          Tables(spark, sf001).categories)
    assert rows.count() >= P.daily_product_report(spark, sf001).count()


def test_rebuild_daily_reports_matches_reference_sql(spark, sf001, tmp_path):
    got = P.rebuild_daily_reports(spark, sf001, output=str(tmp_path / "reports"))
    assert_same(got, sf001, RS.REBUILD_DAILY_REPORTS_SQL)


def test_ingest_with_ids_matches_reference_sql(spark, sf001, tmp_path):
    got = I.ingest_workbooks(spark, sf001, warehouse=str(tmp_path / "wh"))
    assert_same(got, sf001, S.INGEST_WORKBOOKS_SQL)


def test_full_ledger_rows_match_reference_sql(spark, sf001):
    assert_same(I.build_file_ledger(spark, sf001), sf001, S.BUILD_FILE_LEDGER_FULL_SQL)


def test_sink_matches_reference_sql(spark, sf001, tmp_path):
    got = I.sink_append_tables(spark, sf001, warehouse=str(tmp_path / "wh"))
    assert_same(got, sf001, S.SINK_APPEND_TABLES_SQL)
