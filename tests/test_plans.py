"""Physical-plan checks: pushed filters, pruned columns, broadcast catalogues, no Python."""

from cropbook.plans import loading as L
from cropbook.plans import report as P


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted") and \
        df._jdf.queryExecution().explainString(
            df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_report_pushes_day_filter_and_prunes_columns(spark, sf001):
    text = _formatted(P.daily_product_report(spark, sf001))
    assert "PushedFilters: [IsNotNull(stamp), GreaterThanOrEqual(stamp,2016041500), LessThanOrEqual(stamp,2016041524)" in text
    harvest_scan = [line for line in text.splitlines() if "ReadSchema" in line and "harvest_kg" in line]
    assert harvest_scan and "production_order_no" not in harvest_scan[0]


def test_report_uses_broadcast_for_catalogue(spark, sf001):
    text = _formatted(P.daily_product_report(spark, sf001))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_no_python_outside_decoding(spark, sf001):
    for df in (P.daily_product_report(spark, sf001), L.load_harvest(spark, sf001),
               L.union_movements(spark, sf001), L.anti_join_loaded_files_compat(spark, sf001)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_sheet_layouts_join_by_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in _formatted(L.load_harvest(spark, sf001))
