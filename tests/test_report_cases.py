"""The daily report on small hand-built lines with hand-worked results."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cropbook.operators import report as R

D = Decimal

HARVEST = [  # farm, stamp, code, harvest_kg
    ("北京", "2016041508", "1001", "10"), ("北京", "2016041521", "1001", "4"),
    ("北京", "2016041521", "1001", "3.5"), ("上海", "2016041512", "1001", "2"),
    ("北京", "2016041508", "1002", "6"), ("上海", "2016041524", "1002", "1"),
    ("北京", "2016041521", "1003", "9"), ("北京", "2016041521", "1005", "0"),
    ("北京", "2016041608", "1001", "99"),
]
SUMMARY = [  # farm, stamp, code, premium stock, premium out, commercial stock, commercial out, forecast
    ("北京", "2016041508", "1001", "50", "50", "50", "50", "50"),
    ("北京", "2016041521", "1001", "5", "1", "2", "0", "8"),
    ("上海", "2016041512", "1001", "1", "0", "0", "0.5", "2"),
    ("北京", "2016041508", "1002", "3", "0", "0", "0", "0"),
    ("北京", "2016041521", "1004", "7", "0", "0", "0", "0"),
    ("北京", "2016041521", "1005", "0", "0", "0", "0", "0"),
]
PRODUCTS = [("1001", "胡萝卜", 1), ("1002", "菠菜", 2), ("1003", "番茄", 3), ("1004", "生菜", 2),
            ("1005", "黄瓜", 3)]
CATEGORIES = [(1, "根茎类"), (2, "叶菜"), (3, "果菜")]


@pytest.fixture(scope="module")
def inputs(spark):
    harvest = spark.createDataFrame(
        [(f"h{i}", f, s, c, D(k)) for i, (f, s, c, k) in enumerate(HARVEST)],
        "row_id string, farm string, stamp string, product_code string, harvest_kg decimal(18,3)")
    # A retried append: the same row id stored twice counts once.
    harvest = harvest.unionByName(harvest.where("row_id = 'h1'"))
    rows = []
    for i, (f, s, c, ps, po, cs, co, fc) in enumerate(SUMMARY):
        rows += [(f"m{i}a", f, s, c, 4, D(ps), None), (f"m{i}b", f, s, c, 8, None, D(po)),
                 (f"m{i}c", f, s, c, 6, D(cs), None), (f"m{i}d", f, s, c, 11, None, D(co))]
    movements = spark.createDataFrame(
        rows, "row_id string, farm string, stamp string, product_code string, sheet_no int, "
              "closing_kg decimal(18,3), out_kg decimal(18,3)").withColumn(
        "processed_kg", F.lit(None).cast("decimal(18,3)"))
    forecast = spark.createDataFrame(
        [(f"f{i}", f, s, c, D(fc)) for i, (f, s, c, *_, fc) in enumerate(SUMMARY)],
        "row_id string, farm string, stamp string, product_code string, day1_kg decimal(18,3)")
    products = spark.createDataFrame(PRODUCTS, "product_code string, product_name string, category_id int")
    categories = spark.createDataFrame(CATEGORIES, "category_id int, category_name string")
    return harvest, movements, forecast, products, categories


def _report(inputs, **kw):
    kw.setdefault("day", "2016-04-15")
    rows = R.daily_report(*inputs, **kw).orderBy("product_code").collect()
    return {r.product_code: tuple(float(getattr(r, m)) for m in R.REPORT_MEASURES) for r in rows}, rows


@pytest.mark.parametrize("kw,expected", [
    ({}, {"1001": (9.5, 6, 1, 2, 0.5, 10), "1002": (7, 3, 0, 0, 0, 0)}),
    ({"farm_code": 9}, {"1001": (9.5, 6, 1, 2, 0.5, 10), "1002": (7, 3, 0, 0, 0, 0)}),
    ({"farm_code": 2}, {"1001": (2, 1, 0, 0, 0.5, 2)}),
    ({"category_code": 2}, {"1002": (7, 3, 0, 0, 0, 0)}),
    ({"category_code": 3}, {}),
    ({"require_both": False}, {"1001": (9.5, 6, 1, 2, 0.5, 10), "1002": (7, 3, 0, 0, 0, 0),
                               "1003": (9, 0, 0, 0, 0, 0), "1004": (0, 7, 0, 0, 0, 0)}),
])
def test_report_cases(spark, inputs, kw, expected):
    got, rows = _report(inputs, **kw)
    assert got == expected
    assert [r.seq for r in rows] == list(range(1, len(rows) + 1))


def test_totals_pages_and_empty_report(spark, inputs):
    rows = R.daily_report(*inputs, day="2016-04-15")
    totals = R.report_totals(rows).first()
    assert [float(totals[m]) for m in R.REPORT_MEASURES] == [16.5, 9, 1, 2, 0.5, 10]
    empty = R.daily_report(*inputs, day="2016-04-15", category_code=3)
    assert all(v is None for v in R.report_totals(empty).first())
    assert tuple(R.count_pages(empty).first()) == (0, 0)


def test_paging_of_23_rows(spark):
    df = spark.range(1, 24).selectExpr("cast(id as int) as seq", "format_string('%04d', id) as product_code")
    assert tuple(R.count_pages(df).first()) == (23, 3)
    assert [r.seq for r in R.paginate(df, 3).orderBy("seq").collect()] == [21, 22, 23]
    assert R.paginate(df, 4).count() == 0
    page1 = sorted(r.seq for r in R.paginate(df, 1).collect())
    assert sorted(r.seq for r in R.paginate(df, 0).collect()) == page1
    assert sorted(r.seq for r in R.paginate(df, -1).collect()) == page1
    pages = [r.seq for p in range(1, 4) for r in R.paginate(df, p).orderBy("seq").collect()]
    assert pages == list(range(1, 24))


def test_day_of_only_dashes_takes_latest_over_all_stamps(spark, inputs):
    got, _ = _report(inputs, day="--")
    assert got["1001"][0] == 99 + 2
