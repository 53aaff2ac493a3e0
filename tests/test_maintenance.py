import pytest

from cropbook.plans import maintenance as M
from cropbook.plans import maintenance_sql as S
from tests.helpers import assert_same

CASES = [
    ("backfill_harvest_date", M.backfill_harvest_date, S.BACKFILL_HARVEST_DATE_SQL),
    ("find_retried_appends", M.find_retried_appends, S.FIND_RETRIED_APPENDS_SQL),
    ("compact_stored_facts", M.compact_stored_facts, S.COMPACT_STORED_FACTS_SQL),
    ("farm_submission_timeline", M.farm_submission_timeline, S.FARM_SUBMISSION_TIMELINE_SQL),
    ("late_upload_report", M.late_upload_report, S.LATE_UPLOAD_REPORT_SQL),
    ("forecast_accuracy", M.forecast_accuracy, S.FORECAST_ACCURACY_SQL),
    ("transfer_reconciliation", M.transfer_reconciliation, S.TRANSFER_RECONCILIATION_SQL),
    ("stock_carryover_check", M.stock_carryover_check, S.STOCK_CARRYOVER_CHECK_SQL),
    ("sheet_total_mismatch", M.sheet_total_mismatch, S.SHEET_TOTAL_MISMATCH_SQL),
    ("cross_sheet_check", M.cross_sheet_check, S.CROSS_SHEET_CHECK_SQL),
    ("monthly_farm_harvest", M.monthly_farm_harvest, S.MONTHLY_FARM_HARVEST_SQL),
    ("missing_submissions", M.missing_submissions, S.MISSING_SUBMISSIONS_SQL),
    ("product_stock_trend", M.product_stock_trend, S.PRODUCT_STOCK_TREND_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_maintenance_jobs_match_reference_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_maintenance_jobs_on_odd_tables(spark, odd, name, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_backfill_twice_equals_once(spark, sf001, tmp_path):
    from cropbook.operators.checks import backfill_harvest_date
    from cropbook.sources.tables import Tables
    harvest = Tables(spark, sf001).harvest_lines
    once = backfill_harvest_date(harvest)
    twice = backfill_harvest_date(once)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_backfill_publishes_a_whole_new_version(spark, sf001, tmp_path):
    from cropbook.plans.store import VersionedTable
    out = str(tmp_path / "harvest")
    first = M.backfill_harvest_date(spark, sf001, output=out)
    n = first.count()
    table = VersionedTable(spark, out)
    v1 = table.current_version()
    M.backfill_harvest_date(spark, sf001, output=out)
    assert table.current_version() > v1
    assert table.read().count() == n


def test_compacting_again_changes_nothing(spark, odd, tmp_path):
    out = str(tmp_path / "facts")
    first = M.compact_stored_facts(spark, odd, out)
    assert not first.where("rows_before > rows_after").isEmpty()
    again = M.compact_stored_facts(spark, odd, out)
    assert again.where("rows_before != rows_after").isEmpty()
    assert sorted(r.rows_after for r in again.collect()) == sorted(r.rows_after for r in first.collect())
