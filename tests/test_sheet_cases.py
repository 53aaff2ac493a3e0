"""Sheet loading on one hand-built current-template workbook with hand-worked results."""

from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cropbook import templates as T
from cropbook.plans.ingest import IngestRun

PATH = "file:/landing/20160415/drop-1/北京农场2016041521每日采收表.xls"
WIDTH = {1: 11, 2: 7, 3: 5, 4: 9, 5: 8, 6: 8, 7: 8, 8: 5, 9: 11, 10: 7, 11: 6, 12: 7, 13: 6, 14: 9}
ROWS = [  # (sheet, {position: text})
    (1, {1: "品名代码"}),
    (1, {1: "1001.0", 4: " A1 ", 5: "42000.0", 7: "10.5678"}),
    (1, {1: "1002", 4: "B2"}),
    (1, {1: "1002", 10: "3.0"}),
    (1, {1: "9999", 7: "5.0"}),
    (2, {0: "1001", 3: "1.0", 4: "2.0", 6: "99.0"}),
    (3, {0: "1001", 3: "5.0", 4: "-5.0"}),
    (4, {0: "1001", 3: "10.0", 4: "5.0", 5: "2.0", 6: "4.0", 7: "1.0", 8: "999.0"}),
    (4, {0: "1002", 3: "1.0", 6: "4.0"}),
    (4, {0: "1003", 6: "4.0"}),
    (5, {1: "1001", 5: "0.5", 6: "上海"}),
    (6, {0: "1001", 3: "10.0", 7: "999.0"}),
    (7, {1: "1001", 5: "0.5", 6: "上海"}),
    (8, {0: "1001", 3: "1.0"}),
    (9, {1: "1001", 10: "SO-1"}),
    (10, {1: "1001", 4: "2.0", 5: "a,b", 6: "T1"}),
    (11, {0: "1002", 5: "3.0"}),
    (12, {1: "2001", 4: "3.0"}),
    (13, {1: "1001", 5: "SO-2"}),
    (14, {0: "1003", 8: "30.0"}),
    (14, {0: "9999"}),
    (14, {0: "9998", 3: "1.0"}),
]


@pytest.fixture(scope="module")
def run(spark):
    counters = {}
    rows = []
    for sheet, cells in ROWS:
        n = counters.get(sheet, 0)
        counters[sheet] = n + 1
        rows.append((PATH, T.SHEET_NAMES[sheet - 1], n,
                     [cells.get(i, "") for i in range(WIDTH[sheet])], None))
    sheet_rows = spark.createDataFrame(rows, "path string, sheet_name string, row_no int, "
                                             "cells array<string>, error string")
    files = spark.createDataFrame([(PATH, None, 1)], "path string, modified_at timestamp, size_bytes bigint")
    ledger = spark.createDataFrame([("x", "2016022312", "北京", "北京农场2016022312每日采收表.xls")],
                                   "file_id string, stamp string, farm string, file_name string")
    products = spark.createDataFrame([("1001", "胡萝卜", 1), ("1002", "菠菜", 2), ("1003", "番茄", 3),
                                      ("1004", "生菜", 2), ("1005", "黄瓜", 3)],
                                     "product_code string, product_name string, category_id int")
    commercial = spark.createDataFrame([("1001",), ("1003",), ("2001",)], "product_code string")
    categories = spark.createDataFrame([(1, "根茎类"), (2, "叶菜"), (3, "果菜")],
                                       "category_id int, category_name string")
    return IngestRun(files, sheet_rows, ledger, products, commercial, categories)


def _facts(run, sheet):
    return run.facts.where(F.col("sheet_no") == sheet).orderBy("row_no").collect()


def test_only_rows_that_pass_are_typed_and_kept(run):
    wanted = run.checked.count() + 1  # And the one row of the sheet that is too narrow.
    assert run.parsed.count() == wanted < len(ROWS)
    kept = replace(run, _persisted=[]).persist()
    assert kept.parsed.count() == wanted and "cells" not in kept.parsed.columns
    kept.unpersist()


def test_harvest_rows(run):
    rows = _facts(run, 1)
    assert [(r.product_code, r.plot, str(r.harvest_date), r.harvest_kg, r.area) for r in rows] == [
        ("1001", "A1", "2016-04-15", Decimal("10.567"), Decimal("0.000")),
        ("1002", "B2", "2016-04-15", Decimal("0.000"), Decimal("0.000"))]


def test_movement_rows(run):
    assert [r.processed_kg for r in _facts(run, 2)] == [Decimal("99.000")]
    assert _facts(run, 3) == []
    assert [(r.product_code, r.closing_kg) for r in _facts(run, 4)] == [
        ("1001", Decimal("12.000")), ("1002", Decimal("-3.000"))]
    for sheet in (5, 7):
        assert [(r.transfer_loss_kg, r.origin) for r in _facts(run, sheet)] == [(Decimal("0.500"), "上海")]
    assert [r.closing_kg for r in _facts(run, 6)] == [Decimal("999.000")]
    assert _facts(run, 8) == []
    assert [r.sales_order_no for r in _facts(run, 9)] == ["SO-1"]
    assert [(r.destination, r.transfer_no) for r in _facts(run, 10)] == [("a,b", "T1")]
    assert _facts(run, 11) == []
    assert [r.product_code for r in _facts(run, 12)] == ["2001"]
    assert _facts(run, 13) == []


def test_forecast_rows(run):
    rows = _facts(run, 14)
    assert [(r.product_code, r.product_name, r.category_name, r.month1_kg) for r in rows] == [
        ("1003", "番茄", "果菜", Decimal("30.000"))]


def test_rejects_and_counts(run):
    rejects = sorted((r.sheet_name, r.row_no, r.reason) for r in run.load_rejects.collect())
    assert rejects == sorted([
        (T.SHEET_NAMES[0], 4, "unknown product"),
        (T.SHEET_NAMES[7], None, "too narrow"),
        (T.SHEET_NAMES[10], 0, "unknown product"),
        (T.SHEET_NAMES[13], 2, "unknown product"),
    ])
    (res,) = run.results().collect()
    assert (res.stamp, res.farm, res.harvest_rows, res.movement_rows, res.forecast_rows,
            res.rejected_rows) == ("2016041521", "北京", 2, 9, 1, 4)


V1_PATH = "file:/landing/20150315/drop-1/北京农场2015031508每日采收表.xls"
V1_WIDTH = {1: 10, 2: 7, 5: 6, 11: 6, 14: 15}
V1_ROWS = [
    (1, {1: "1001.0", 5: " A1 ", 6: "3月15日", 7: " 张三 ", 8: "12.5"}),
    (2, {0: "品名代码", 3: "5.0"}),
    (5, {1: "1001", 4: "2.0", 5: "上海"}),
    (11, {0: "1002", 5: "3.0"}),
    (14, {0: "1003", 3: "1.0", 14: "2.0"}),
]


def _run_for(spark, run, path, width, rows, **kw):
    counters, out = {}, []
    for sheet, cells in rows:
        n = counters.get(sheet, 0)
        counters[sheet] = n + 1
        out.append((path, T.SHEET_NAMES[sheet - 1], n, [cells.get(i, "") for i in range(width[sheet])], None))
    sheet_rows = spark.createDataFrame(out, "path string, sheet_name string, row_no int, "
                                            "cells array<string>, error string")
    files = spark.createDataFrame([(path, None, 1)], "path string, modified_at timestamp, size_bytes bigint")
    return IngestRun(files, sheet_rows, run.ledger, run.products, run.commercial_products,
                     run.categories, **kw)


def test_first_form_template(spark, run):
    v1 = _run_for(spark, run, V1_PATH, V1_WIDTH, V1_ROWS, templates=(T.TEMPLATE_V1,))
    facts = {r.sheet_no: r for r in v1.facts.collect()}
    assert (facts[1].plot, facts[1].harvest_date_text, facts[1].picker, facts[1].harvest_kg) == (
        "A1", "3月15日", "张三", Decimal("12.500"))
    assert (facts[5].transfer_in_kg, facts[5].origin) == (Decimal("2.000"), "上海")
    assert facts[11].product_code == "1002"
    assert (facts[14].day1_kg, facts[14].month3_kg) == (Decimal("1.000"), Decimal("2.000"))
    rejects = [(r.sheet_name, r.reason) for r in v1.load_rejects.collect()]
    assert rejects == [(T.SHEET_NAMES[1], "unknown product")]


def test_compat_switch_reproduces_historical_parsing(spark, run):
    rows = [(10, {1: "1001", 4: "2.0", 5: "a,b", 6: "T1"}), (2, {0: "1001", 3: "12345"})]
    width = {10: 7, 2: 7}
    compat = _run_for(spark, run, PATH, width, rows, compat=True)
    facts = {r.sheet_no: r for r in compat.facts.collect()}
    assert (facts[10].destination, facts[10].transfer_no) == ("a", "b")
    assert facts[2].premium1_kg == Decimal("123.000")
    plain = {r.sheet_no: r for r in _run_for(spark, run, PATH, width, rows).facts.collect()}
    assert (plain[10].destination, plain[2].premium1_kg) == ("a,b", Decimal("12345.000"))


def test_a_number_before_a_line_break_is_no_quantity(spark):
    from cropbook.functions import cells as C
    df = spark.createDataFrame([("12\n",), ("12",)], "t string")
    got = df.select(C.parse_quantity("t").alias("q"), C.is_numeric_code("t").alias("n"),
                    F.expr(C.quantity_sql("t")).alias("s")).collect()
    assert [(int(r.q), r.n, int(r.s)) for r in got] == [(0, False, 0), (12, True, 12)]


def test_a_category_without_a_name_still_counts(spark):
    from cropbook.operators.sheets import product_lookup
    products = spark.createDataFrame([("1001", "kale", 1), ("1002", "leek", 9)],
                                     "product_code string, product_name string, category_id int")
    categories = spark.createDataFrame([(1, None)], "category_id int, category_name string")
    named = {r.product_code: r.named for r in
             product_lookup(products, products.select("product_code").limit(0), categories).collect()}
    assert named == {"1001": True, "1002": False}
