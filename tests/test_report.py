import pytest

from cropbook.plans import report as P
from cropbook.plans import report_sql as S
from tests.helpers import assert_same

CASES = [
    ("daily_product_report", P.daily_product_report, S.DAILY_PRODUCT_REPORT_SQL),
    ("daily_report_totals", P.daily_report_totals, S.DAILY_REPORT_TOTALS_SQL),
    ("count_report_pages", P.count_report_pages, S.COUNT_REPORT_PAGES_SQL),
    ("paginate_report", P.paginate_report, S.PAGINATE_REPORT_SQL),
    ("distinct_report_rows", P.distinct_report_rows, S.DISTINCT_REPORT_ROWS_SQL),
    ("number_report_rows", P.number_report_rows, S.NUMBER_REPORT_ROWS_SQL),
    ("format_quantity", P.format_report_quantities, S.FORMAT_QUANTITY_SQL),
    ("left_join_measures", P.left_join_measures, S.LEFT_JOIN_MEASURES_SQL),
    ("zero_if_null", P.zero_if_null, S.ZERO_IF_NULL_SQL),
    ("filter_reportable_products", P.filter_reportable_products, S.FILTER_REPORTABLE_PRODUCTS_SQL),
    ("sum_harvest_per_submission", P.sum_harvest_per_submission, S.SUM_HARVEST_PER_SUBMISSION_SQL),
    ("latest_per_farm_product", P.latest_per_farm_product, S.LATEST_PER_FARM_PRODUCT_SQL),
    ("sum_harvest_by_product", P.sum_harvest_by_product, S.SUM_HARVEST_BY_PRODUCT_SQL),
    ("sum_stock_by_product", P.sum_stock_by_product, S.SUM_STOCK_BY_PRODUCT_SQL),
    ("build_submission_summary", P.build_submission_summary, S.SUBMISSION_SUMMARY_SQL),
    ("filter_day", P.filter_day, S.FILTER_DAY_SQL),
    ("filter_farm", P.filter_farm, S.FILTER_FARM_SQL),
    ("filter_category", P.filter_category, S.FILTER_CATEGORY_SQL),
    ("join_product_categories", P.join_product_categories_job, S.JOIN_PRODUCT_CATEGORIES_SQL),
    ("all_daily_reports", P.all_daily_reports, S.REBUILD_DAILY_REPORTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_jobs_match_reference_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,job,sql", CASES[:3], ids=[c[0] for c in CASES[:3]])
def test_report_jobs_on_odd_tables(spark, odd, name, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_sorted_report_is_in_code_order(spark, sf001):
    rows = P.sort_report(spark, sf001).collect()
    codes = [r.product_code for r in rows]
    assert codes == sorted(codes)
    assert [r.seq for r in rows] == list(range(1, len(rows) + 1))
    assert len(rows) > 10
