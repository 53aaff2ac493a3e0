"""Checks over stored facts: copies, late uploads, reconciliations and roll-ups.

All are joins and aggregations on keys of the facts (row id, farm, product,
day, transfer number); none pairs rows within a group, and every aggregate
is partially aggregated before its shuffle, so a hot key costs one partial
row per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropbook.functions import names
from cropbook.operators import report as R
from cropbook.operators.catalog import broadcast_if_small, join_product_categories

SUM = "decimal(38,3)"


def _z(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0))


def _sum(expr: F.Column, alias: str) -> F.Column:
    return F.coalesce(F.sum(expr), F.lit(0)).cast(SUM).alias(alias)


def backfill_harvest_date(harvest: DataFrame) -> DataFrame:
    """Every stored harvest line with ``harvest_date`` set to its stamp's date."""
    cols = [names.stamp_to_date("stamp").alias("harvest_date") if c == "harvest_date" else F.col(c)
            for c in harvest.columns]
    return harvest.select(*cols)


def find_retried_appends(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table, the row ids stored more than once and their number of copies."""
    parts = [df.groupBy("row_id").agg(F.count(F.lit(1)).alias("copies"))
             .where(F.col("copies") > 1)
             .select(F.lit(name).alias("table_name"), "row_id", "copies")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def farm_submission_timeline(ledger: DataFrame) -> DataFrame:
    """Per farm and report day: submissions and the first and last stamps."""
    return (ledger.select("farm", "stamp", names.stamp_to_date("stamp").alias("report_date"))
            .where(F.col("report_date").isNotNull())
            .groupBy("farm", "report_date")
            .agg(F.count(F.lit(1)).alias("submissions"), F.min("stamp").alias("first_stamp"),
                 F.max("stamp").alias("last_stamp")))


def late_uploads(files: DataFrame, min_hours: int = 24) -> DataFrame:
    """Files that arrived ``min_hours`` or more after the hour their stamp names (UTC)."""
    df = files.select("path", "modified_at",
                      names.parse_file_stamp(names.file_name_of("path")).alias("stamp"))
    df = df.where(names.is_valid_stamp("stamp"))
    late = F.floor((F.unix_seconds("modified_at") - names.stamp_epoch_seconds("stamp")) / 3600)
    return (df.select("path", "stamp", "modified_at", late.cast("bigint").alias("late_hours"))
            .where(F.col("late_hours") >= min_hours))


def forecast_accuracy(forecast: DataFrame, harvest: DataFrame) -> DataFrame:
    """Tomorrow's forecast of each farm and product against the next day's harvest."""
    per_sub = (forecast.groupBy("farm", "stamp", "product_code")
               .agg(F.sum("day1_kg").cast(SUM).alias("forecast_kg")))
    day = F.col("stamp").substr(1, 8)
    latest_fc = (per_sub.withColumn("_day", day)
                 .groupBy("farm", "product_code", "_day")
                 .agg(F.max(F.struct("stamp", "forecast_kg")).alias("_l"))
                 .select("farm", "product_code",
                         F.date_add(names.stamp_to_date("_day"), 1).alias("target_date"),
                         F.col("_l.forecast_kg").alias("forecast_kg"))
                 .where(F.col("target_date").isNotNull()))
    actual = (R.latest_per_farm_product(R.sum_harvest_per_submission(harvest), ("harvest_kg",))
              .select("farm", "product_code", names.stamp_to_date(R.DAY).alias("target_date"),
                      F.col("harvest_kg").alias("actual_kg"))
              .where(F.col("target_date").isNotNull()))
    return (latest_fc.join(actual, ["farm", "product_code", "target_date"], "inner")
            .select("farm", "product_code", "target_date", "forecast_kg",
                    F.col("actual_kg").cast(SUM).alias("actual_kg"),
                    (F.col("actual_kg") - F.col("forecast_kg")).cast(SUM).alias("error_kg")))


def transfer_reconciliation(movements: DataFrame) -> DataFrame:
    """Per transfer number: sent, received and lost in transit, and the gap."""
    lines = R.count_once(movements.where(F.col("sheet_no").isin(5, 7, 10, 12))
                         .select("row_id", "sheet_no", "transfer_no", "transfer_in_kg",
                                 "transfer_loss_kg", "transfer_out_kg"))
    lines = lines.where(F.col("transfer_no").isNotNull() & (F.col("transfer_no") != ""))
    sent = F.col("sheet_no").isin(10, 12)
    received = F.col("sheet_no").isin(5, 7)
    sums = (lines.groupBy("transfer_no")
            .agg(_sum(F.when(sent, _z("transfer_out_kg")), "sent_kg"),
                 _sum(F.when(received, _z("transfer_in_kg")), "received_kg"),
                 _sum(F.when(received, _z("transfer_loss_kg")), "loss_kg")))
    return sums.withColumn("gap_kg", (F.col("sent_kg") - F.col("received_kg")
                                      - F.col("loss_kg")).cast(SUM))


def stock_carryover(movements: DataFrame) -> DataFrame:
    """Opening stock of each day against the previous day's closing stock.

    Per farm, product, stock sheet and day the latest submission counts; the
    day before is matched by an equi-join on (farm, product, sheet, date).
    """
    lines = R.count_once(movements.where(F.col("sheet_no").isin(4, 6))
                         .select("row_id", "farm", "stamp", "product_code", "sheet_no",
                                 "opening_kg", "closing_kg"))
    per_sub = (lines.groupBy("farm", "stamp", "product_code", "sheet_no")
               .agg(_sum(_z("opening_kg"), "opening_kg"), _sum(_z("closing_kg"), "closing_kg")))
    latest = (per_sub.withColumn("report_date", names.stamp_to_date("stamp"))
              .where(F.col("report_date").isNotNull())
              .groupBy("farm", "product_code", "sheet_no", "report_date")
              .agg(F.max(F.struct("stamp", "opening_kg", "closing_kg")).alias("_l"))
              .select("farm", "product_code", "sheet_no", "report_date", "_l.opening_kg",
                      "_l.closing_kg"))
    previous = latest.select("farm", "product_code", "sheet_no",
                             F.date_add("report_date", 1).alias("report_date"),
                             F.col("closing_kg").alias("previous_closing_kg"))
    return (latest.join(previous, ["farm", "product_code", "sheet_no", "report_date"], "inner")
            .select("farm", "product_code", "sheet_no", "report_date", "previous_closing_kg",
                    "opening_kg",
                    (F.col("opening_kg") - F.col("previous_closing_kg")).cast(SUM).alias("diff_kg")))


# Sheet number -> (parts, typed total) of the sheets that carry their own total.
SHEET_TOTALS = {
    2: (("premium1_kg", "premium2_kg", "premium3_kg"), "processed_kg"),
    8: (("picked_out_kg", "group_out_kg", "transfer_out_kg"), "out_kg"),
    11: (("direct_out_kg", "transfer_out_kg"), "out_kg"),
}


def sheet_total_mismatch(movements: DataFrame) -> DataFrame:
    """Stored lines whose typed total differs from the sum of its parts."""
    needed = sorted({c for cols, tot in SHEET_TOTALS.values() for c in (*cols, tot)})
    lines = R.count_once(movements.where(F.col("sheet_no").isin(*SHEET_TOTALS))
                         .select("row_id", "sheet_no", "farm", "stamp", "product_code", *needed))
    parts = None
    total = None
    for sheet, (cols, tot) in SHEET_TOTALS.items():
        cond = F.col("sheet_no") == sheet
        p = reduce(lambda a, b: a + b, [_z(c) for c in cols])
        parts = F.when(cond, p) if parts is None else parts.when(cond, p)
        total = F.when(cond, _z(tot)) if total is None else total.when(cond, _z(tot))
    df = lines.select("row_id", "sheet_no", "farm", "stamp", "product_code",
                      parts.cast(SUM).alias("parts_kg"), total.cast(SUM).alias("total_kg"))
    return (df.where(F.col("parts_kg") != F.col("total_kg"))
            .withColumn("diff_kg", (F.col("total_kg") - F.col("parts_kg")).cast(SUM)))


# Check -> the two places, (sheet number, summed columns), that report the same kilograms.
SHEET_PAIRS = {
    "premium processed": ((2, ("processed_kg",)), (4, ("local_in_kg",))),
    "commercial processed": ((3, ("processed_kg",)), (6, ("local_in_kg",))),
    "premium received": ((5, ("transfer_in_kg",)), (4, ("transfer_in_kg",))),
    "commercial received": ((7, ("transfer_in_kg",)), (6, ("transfer_in_kg",))),
    "premium out": ((8, ("out_kg",)), (4, ("out_kg",))),
    "commercial out": ((11, ("out_kg",)), (6, ("out_kg",))),
    "group sales": ((9, ("vip_kg", "catering_kg", "gift_kg")), (8, ("group_out_kg",))),
    "premium sent": ((10, ("transfer_out_kg",)), (8, ("transfer_out_kg",))),
    "commercial sent": ((12, ("transfer_out_kg",)), (11, ("transfer_out_kg",))),
    "direct sales": ((13, ("direct_out_kg",)), (11, ("direct_out_kg",))),
}


def cross_sheet_check(movements: DataFrame) -> DataFrame:
    """Submissions whose sheets report the same kilograms differently.

    All sides of all checks are conditional sums of one aggregation per farm, stamp and
    product, so the lines are shuffled once whatever the number of checks.
    """
    columns = sorted({c for sides in SHEET_PAIRS.values() for _, cols in sides for c in cols})
    lines = R.count_once(movements.select("row_id", "farm", "stamp", F.rtrim("product_code").alias("product_code"),
                                          "sheet_no", *columns))

    def side(sheet: int, cols: tuple[str, ...]) -> F.Column:
        return F.when(F.col("sheet_no") == sheet, reduce(lambda a, b: a + b, [_z(c) for c in cols]))

    sides = {f"{place}_{i}": side(*pair[place]) for i, pair in enumerate(SHEET_PAIRS.values()) for place in (0, 1)}
    sums = lines.groupBy("farm", "stamp", "product_code").agg(*[_sum(expr, name) for name, expr in sides.items()])
    checks = F.explode(F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.col(f"0_{i}").alias("first_kg"), F.col(f"1_{i}").alias("second_kg"))
        for i, name in enumerate(SHEET_PAIRS)])).alias("c")
    return (sums.select("farm", "stamp", "product_code", checks).select("farm", "stamp", "product_code", "c.*")
            .where(F.col("first_kg") != F.col("second_kg"))
            .withColumn("diff_kg", (F.col("first_kg") - F.col("second_kg")).cast(SUM)))


def monthly_farm_harvest(harvest: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Each day's latest harvest per farm and product, summed per farm, month and category."""
    latest = R.latest_per_farm_product(R.sum_harvest_per_submission(harvest), ("harvest_kg",))
    dated = latest.withColumn("_date", names.stamp_to_date(R.DAY)).where(F.col("_date").isNotNull())
    dim = broadcast_if_small(join_product_categories(products, categories)
                             .select("product_code", "category_name"))
    return (dated.join(dim, "product_code", "inner")
            .groupBy("farm", F.date_format("_date", "yyyy-MM").alias("month"), "category_name")
            .agg(F.sum("harvest_kg").cast(SUM).alias("harvest_kg")))


def missing_submissions(ledger: DataFrame) -> DataFrame:
    """Farms that submitted on one day but not on the next, up to the last day on record.

    One row per (farm, report_date) where the farm has ledger rows on the day
    before ``report_date`` and none on it; ``last_stamp`` is the farm's last
    stamp of the day before.  The last day on record is one scalar.
    """
    days = (ledger.select("farm", "stamp", names.stamp_to_date("stamp").alias("report_date"))
            .where(F.col("report_date").isNotNull())
            .groupBy("farm", "report_date").agg(F.max("stamp").alias("last_stamp")))
    last_day = F.broadcast(days.agg(F.max("report_date").alias("last_day")))
    next_days = days.select("farm", F.date_add("report_date", 1).alias("report_date"), "last_stamp")
    return (next_days.join(last_day, F.col("report_date") <= F.col("last_day")).drop("last_day")
            .join(days.select("farm", "report_date"), ["farm", "report_date"], "left_anti"))


def product_stock_trend(movements: DataFrame, forecast: DataFrame) -> DataFrame:
    """Per product and day: premium and commercial closing stock of every farm's latest
    summary, summed over farms, with the change from the product's previous report day.

    The window runs per product over its days, after aggregation, so each
    partition holds one row per day.
    """
    from pyspark.sql import Window

    stock = R.summary_side(R.build_submission_summary(movements, forecast))
    dated = (stock.withColumn("report_date", names.stamp_to_date(R.DAY))
             .where(F.col("report_date").isNotNull())
             .select("report_date", "product_code", "premium_stock_kg", "commercial_stock_kg"))
    w = Window.partitionBy("product_code").orderBy("report_date")
    return dated.select(
        "report_date", "product_code", "premium_stock_kg", "commercial_stock_kg",
        (F.col("premium_stock_kg") - F.lag("premium_stock_kg").over(w)).cast(SUM)
        .alias("premium_stock_change_kg"),
        (F.col("commercial_stock_kg") - F.lag("commercial_stock_kg").over(w)).cast(SUM)
        .alias("commercial_stock_change_kg"))
