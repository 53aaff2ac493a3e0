import pytest

from cropbook.plans import loading as L
from cropbook.plans import loading_sql as S
from tests.helpers import assert_same

CASES = [
    ("scan_workbook_files", L.scan_workbook_files, S.SCAN_WORKBOOK_FILES_SQL),
    ("classify_files", L.classify_files, S.CLASSIFY_FILES_SQL),
    ("filter_current_month", L.filter_current_month, S.FILTER_CURRENT_MONTH_SQL),
    ("anti_join_loaded_files", L.anti_join_loaded_files, S.ANTI_JOIN_LOADED_FILES_SQL),
    ("parse_file_stamp", L.parse_file_stamp, S.PARSE_FILE_STAMP_SQL),
    ("parse_farm", L.parse_farm, S.PARSE_FARM_SQL),
    ("is_valid_stamp", L.is_valid_stamp, S.IS_VALID_STAMP_SQL),
    ("stamp_to_date", L.stamp_to_date, S.STAMP_TO_DATE_SQL),
    ("select_sheet", L.select_sheet, S.SELECT_SHEET_SQL),
    ("project_by_template", L.project_by_template, S.PROJECT_BY_TEMPLATE_SQL),
    ("extract_product_code", L.extract_product_code, S.EXTRACT_PRODUCT_CODE_SQL),
    ("filter_header_rows", L.filter_header_rows, S.FILTER_HEADER_ROWS_SQL),
    ("filter_numeric_code", L.filter_numeric_code, S.FILTER_NUMERIC_CODE_SQL),
    ("parse_quantity", L.parse_quantity, S.PARSE_QUANTITY_SQL),
    ("parse_quantity_compat", L.parse_quantity_compat, S.PARSE_QUANTITY_COMPAT_SQL),
    ("normalize_cells", L.normalize_cells, S.NORMALIZE_CELLS_SQL),
    ("trim_text", L.trim_text, S.TRIM_TEXT_SQL),
    ("attach_lineage", L.attach_lineage, S.ATTACH_LINEAGE_SQL),
    ("filter_active_rows", L.filter_active_rows, S.FILTER_ACTIVE_ROWS_SQL),
    ("semi_join_products", L.semi_join_products, S.SEMI_JOIN_PRODUCTS_SQL),
    ("semi_join_commercial_products", L.semi_join_commercial_products, S.SEMI_JOIN_COMMERCIAL_PRODUCTS_SQL),
    ("lookup_product_names", L.lookup_product_names, S.LOOKUP_PRODUCT_NAMES_SQL),
    ("load_forecast_compat", L.load_forecast_compat, S.LOAD_FORECAST_COMPAT_SQL),
    ("derive_closing_stock", L.derive_closing_stock, S.DERIVE_CLOSING_STOCK_SQL),
    ("filter_required_document", L.filter_required_document, S.FILTER_REQUIRED_DOCUMENT_SQL),
    ("union_movements", L.union_movements, S.UNION_MOVEMENTS_SQL),
    ("isolate_sheet_errors", L.isolate_sheet_errors, S.ISOLATE_SHEET_ERRORS_SQL),
    ("load_legacy_templates", L.load_legacy_templates, S.LOAD_LEGACY_TEMPLATES_SQL),
] + [(name, getattr(L, name), sql) for name, sql in S.LOADER_SQL.items()]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_loading_jobs_match_reference_sql(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", ["classify_files", "load_harvest", "load_premium_stock",
                                  "load_forecast", "union_movements"])
def test_loading_jobs_on_odd_tables(spark, odd, name):
    job, sql = next((j, s) for n, j, s in CASES if n == name)
    assert_same(job(spark, odd), odd, sql)


def test_row_ids_are_stable_and_distinct(spark, sf001):
    first = L.make_row_id(spark, sf001)
    second = L.make_row_id(spark, sf001)
    n = first.count()
    assert first.select("row_id").distinct().count() == n
    assert first.select("path", "sheet_name", "row_no").distinct().count() == n
    joined = first.join(second, ["path", "sheet_name", "row_no"])
    assert joined.where(first.row_id != second.row_id).count() == 0
    assert joined.count() == n
