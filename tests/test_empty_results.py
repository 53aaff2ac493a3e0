"""Jobs on inputs that give them nothing to load or report."""

from cropbook.plans import ingest, report
from cropbook.plans.store import FactStore
from cropbook.sources.tables import Tables


def test_rejects_without_a_damaged_file(spark, sf0001):
    assert ingest.collect_rejects(spark, sf0001).columns == ["path", "sheet_name", "row_no", "reason"]


def test_ingest_with_nothing_to_load(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    store = FactStore(spark, str(tmp_path / "warehouse"), base_dir=sf0001)
    batch = ingest.run_from_store(store, t.landing_files.limit(0), t.sheet_cells, t.products,
                                  t.commercial_products, t.categories).write(store)
    assert store.batch("ingest_results", batch).isEmpty()


def test_a_day_of_dashes_gives_one_row_per_product(spark, sf0001):
    rows = report.left_join_measures(spark, sf0001, "----")
    assert rows.count() == rows.select("product_code").distinct().count()


def test_only_sheets_that_are_too_narrow_are_reported(spark, odd):
    """A row without cells doesn't make its sheet narrow; its other rows tell the width."""
    from cropbook.plans import loading
    assert loading.isolate_sheet_errors(spark, odd).where("reason = 'too narrow'").count() == 14
