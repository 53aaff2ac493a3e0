from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from cropbook import templates as T
from cropbook.operators import history as H
from cropbook.operators import report as R
from cropbook.operators import sheets as S
from cropbook.plans import ingest as I
from cropbook.sources.tables import Tables

MEASURES = list(R.REPORT_MEASURES)


def _edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            previous, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, previous + (x != y))
    return row[-1]


def test_suggested_codes_are_the_nearest_names(spark, sf0001, odd):
    for tables in (sf0001, odd):
        t = Tables(spark, tables)
        cells = {(r.path, r.sheet_name, r.row_no): r.cells for r in t.sheet_cells.collect()}
        rejects = {tuple(r)[:3] for r in I.collect_rejects(spark, tables).where("reason = 'unknown product'").collect()}
        named = {r.category_id for r in t.categories.collect()}
        commercial = {r.product_code for r in t.commercial_products.collect()}
        products = [(r.product_code, (r.product_name or "").strip(" \t\n\r\x0b\x0c"), r.category_id)
                    for r in t.products.collect()]
        got = I.suggest_product_codes(spark, tables).collect()
        assert {tuple(r)[:3] for r in got} == rejects and len(got) >= len(rejects) > 0
        nearest = {}
        for r in got:
            sheet = T.SHEET_NAMES.index(r.sheet_name) + 1
            row = cells[tuple(r)[:3]]
            place = (2 if sheet in (1, 5, 7, 9, 10, 12, 13) else 1)
            typed = (row[place].strip(" \t\n\r\x0b\x0c") if len(row) > place else "") or None
            stamp = r.path.rsplit("/", 1)[-1].split("每")[0][-10:]
            group = 0 if sheet < 11 or stamp < "2016040100" else 1 if sheet < 14 else 2
            if typed and (typed, group) not in nearest:
                nearest[typed, group] = min(
                    ((_edit_distance(typed, name), code) for code, name, category in products
                     if name and len(name) * len(typed) < 10**7
                     and (group == 0 or (code in commercial if group == 1 else category in named))), default=(None, None))
            assert (r.typed_name, (r.distance, r.suggested_code)) == (typed, nearest.get((typed, group), (None, None)))


def test_both_importers_read_made_up_rows(spark):
    """Cells and file names are made up for this test."""
    products = spark.createDataFrame([("1001", "a", 1), ("1002", "b", None)],
                                     "product_code string, product_name string, category_id int")
    lookup = S.product_lookup(products, products, spark.createDataFrame([(1, "x")], "category_id int, category_name string"))
    book = "file:/in/A2016040500每日采收表.xls"
    other = "file:/in/B2016040500每日采收表.xls"
    processed, forecast = T.SHEET_NAMES[2], T.SHEET_NAMES[13]
    rows = spark.createDataFrame([
        (book, processed, 0, ["1001", "a", "", "2.5", "1.25"]),   # read alike
        (book, processed, 1, ["1001", "a", "", "12345", "7"]),    # cut after three characters
        (book, processed, 2, ["1001", "a,b", "", "3", "4.0"]),    # the comma moves the quantities
        (book, processed, 3, ["9001", "a", "", "12345", "7"]),    # neither side knows the product
        (other, processed, 0, ["1001", "a,b", "3", "4"]),         # too narrow, whatever the comma adds
        (book, forecast, 0, ["1001", "a", "", "1.0", "0", "0", "0", "0", "0"]),
        (book, forecast, 1, ["1002", "b", "", "0", "0", "0", "0", "0", "0"]),   # no category: spoils the sheet
        (other, forecast, 0, ["1001", "a", "", "1.0", "0", "0", "0", "0", "0"]),
    ], "path string, sheet_name string, row_no int, cells array<string>")
    got = {(r.path, r.sheet_no, r.row_no, r.measure): (r.current_value, r.historical_value)
           for r in H.historical_import_differences(rows, lookup).collect()}
    kg = Decimal
    assert got == {
        (book, 3, 1, "processed_kg"): (kg(12345), kg(123)),
        (book, 3, 2, "processed_kg"): (kg(3), kg(0)), (book, 3, 2, "residue_kg"): (kg(4), kg(3)),
        (book, 14, 0, "day1_kg"): (kg(1), None),
        **{(book, 14, 0, m): (kg(0), None) for m in ("day2_kg", "day3_kg", "day4_kg", "day5_kg", "month1_kg")},
    }


def _states(spark, t, run, upload_date, until):
    """The reports of all days, computed anew from the lines there were at the end of a date."""
    ids = run.ledger_rows().join(run.to_load.select("file_name", upload_date.alias("at")), "file_name").where(
        F.col("at") <= until).select("file_id")
    lines = [t[name].unionByName(new.join(ids, "file_id", "left_semi").withColumn("harvest_date", F.lit(None))
                                 if name == "harvest_lines" else new.join(ids, "file_id", "left_semi"))
             for name, new in (("harvest_lines", run.harvest_lines()), ("movement_lines", run.movement_lines()),
                               ("forecast_lines", run.forecast_lines()))]
    rows = R.daily_report(*lines, t.products, t.categories, every_day=True)
    return {(r.report_day, r.product_code): tuple(r[m] for m in MEASURES) for r in rows.collect()}


def test_revisions_are_the_differences_between_rebuilt_reports(spark, sf0001, sf001):
    for tables, most_dates in ((sf0001, 9), (sf001, 3)):
        t, run = Tables(spark, tables), I._run(spark, tables)
        run.persist()
        upload_date = F.to_date("modified_at")
        dates = sorted(r[0] for r in run.to_load.select(upload_date).distinct().collect())
        got = {(r.report_date.strftime("%Y%m%d"), r.product_code, r.upload_date): tuple(r[m] for m in MEASURES)
               for r in I.report_revisions(spark, tables).collect()}
        before, expected = _states(spark, t, run, upload_date, date(1970, 1, 1)), {}
        checked = dates[:most_dates]
        for day in checked:
            after = _states(spark, t, run, upload_date, day)
            expected |= {(*key, day): after.get(key, (None,) * 6) for key in before.keys() | after.keys()
                         if before.get(key) != after.get(key)}
            before = after
        assert expected and {k: v for k, v in got.items() if k[2] <= checked[-1]} == expected
        final = _states(spark, t, run, upload_date, dates[-1])
        last = {key[:2]: got[key] for key in sorted(got)}
        assert {key: final.get(key, (None,) * 6) for key in last} == last
        run.unpersist()
