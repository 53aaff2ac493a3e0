"""Daily product report: latest figures per farm and product, summed over farms.

Every operator here works for one day or for all days at once: the day is a
column (``report_day``, the stamp's first 8 characters), so the one-day report
and the rebuild of every day's report are the same plan with or without a
day filter.  Aggregations are hash aggregates with map-side partial
aggregation, so a farm or product holding a large share of the lines does not
land in one task; the latest stamp per farm and product is a ``max`` of a
(stamp, values) struct for the same reason.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropbook.functions.names import day_bounds, stamp_to_date
from cropbook.operators.catalog import broadcast_if_small, join_product_categories
from cropbook.templates import CATEGORY_CODES, FARM_CODES

SUM_TYPE = "decimal(38,3)"
DAY = "report_day"

# The six measures shown by the report, in display order.
REPORT_MEASURES = ("harvest_kg", "premium_stock_kg", "premium_out_kg", "commercial_stock_kg",
                   "commercial_out_kg", "forecast_kg")
# The seven measures of the per-submission summary, in stored order.
SUMMARY_MEASURES = ("premium_processed_kg", "commercial_processed_kg", "premium_stock_kg",
                    "premium_out_kg", "commercial_stock_kg", "commercial_out_kg", "forecast_kg")
# Summary measure -> (movement sheet number, movement column).
SUMMARY_SOURCES = {
    "premium_processed_kg": (2, "processed_kg"),
    "commercial_processed_kg": (3, "processed_kg"),
    "premium_stock_kg": (4, "closing_kg"),
    "premium_out_kg": (8, "out_kg"),
    "commercial_stock_kg": (6, "closing_kg"),
    "commercial_out_kg": (11, "out_kg"),
}
SUMMARY_SHEETS = (2, 3, 4, 6, 8, 11)


def count_once(df: DataFrame) -> DataFrame:
    """Stored rows sharing a row id are copies of one retried append: keep one.

    Copies are identical rows, so removing repeated rows of the projected
    columns (which include ``row_id``) keeps exactly one per row id; as a
    hash aggregate on all columns it is partially applied before its shuffle
    and spreads evenly.
    """
    return df.distinct()


def filter_day(df: DataFrame, day: str | None) -> DataFrame:
    """Rows whose stamp lies, as text, between day||'00' and day||'24' inclusive.

    Dashes in ``day`` are removed first; None or a day of only dashes keeps
    every row.  The predicate reaches the Parquet scan as a range filter.
    """
    bounds = day_bounds(day) if day is not None else None
    if bounds is None:
        return df
    lo, hi = bounds
    return df.where(F.col("stamp").between(lo, hi))


def farm_for_code(code: int | None) -> str | None:
    """Farm name of a farm code 1-8; any other code means all farms (None)."""
    if code is not None and 1 <= int(code) <= len(FARM_CODES):
        return FARM_CODES[int(code) - 1]
    return None


def category_for_code(code: int | None) -> str | None:
    """Category name of a category code 1-3; any other code means all (None)."""
    if code is not None and 1 <= int(code) <= len(CATEGORY_CODES):
        return CATEGORY_CODES[int(code) - 1]
    return None


def filter_farm(df: DataFrame, farm_code: int | None) -> DataFrame:
    farm = farm_for_code(farm_code)
    return df if farm is None else df.where(F.col("farm") == farm)


def filter_category(dim: DataFrame, category_code: int | None) -> DataFrame:
    name = category_for_code(category_code)
    return dim if name is None else dim.where(F.col("category_name") == name)


def with_report_day(df: DataFrame) -> DataFrame:
    """Add the day key: the stamp's first 8 characters, for stamps whose last
    two characters lie between '00' and '24' as text (the report's day range)."""
    day = F.col("stamp").substr(1, 8)
    rest = F.col("stamp").substr(F.lit(9), F.length("stamp"))
    return df.withColumn(DAY, F.when((F.length("stamp") >= 10) & rest.between("00", "24"), day))


def sum_harvest_per_submission(harvest: DataFrame) -> DataFrame:
    """Harvest per farm, stamp and product code with trailing spaces removed."""
    return (count_once(harvest.select("row_id", "farm", "stamp", "product_code", "harvest_kg"))
            .withColumn("product_code", F.rtrim("product_code"))
            .groupBy("farm", "stamp", "product_code")
            .agg(F.sum("harvest_kg").cast(SUM_TYPE).alias("harvest_kg")))


def latest_per_farm_product(per_submission: DataFrame, measures: tuple[str, ...],
                            by_day: bool = True) -> DataFrame:
    """Per (day, farm, product) the row with the greatest stamp.

    The day comes first: a newer stamp of another day never replaces this
    day's figure.  Ties on the stamp (possible only for caller-supplied input)
    go to the greatest values, so the result is deterministic.
    """
    keyed = with_report_day(per_submission) if by_day else per_submission
    keys = ([DAY] if by_day else []) + ["farm", "product_code"]
    if by_day:
        keyed = keyed.where(F.col(DAY).isNotNull())
    latest = (keyed.groupBy(*keys)
              .agg(F.max(F.struct("stamp", *measures)).alias("_latest")))
    return latest.select(*keys, "_latest.stamp", *[F.col(f"_latest.{m}").alias(m) for m in measures])


def sum_by_product(latest: DataFrame, measures: tuple[str, ...], by_day: bool = True) -> DataFrame:
    keys = ([DAY] if by_day else []) + ["product_code"]
    return latest.groupBy(*keys).agg(*[F.sum(m).cast(SUM_TYPE).alias(m) for m in measures])


def build_submission_summary(movements: DataFrame, forecast: DataFrame) -> DataFrame:
    """Per farm, stamp and product: processing, closing stock, outbound and forecast.

    Movement lines of sheets 2, 3, 4, 6, 8 and 11 and every forecast line are
    put side by side and summed per key; absent sheets and nulls count 0.
    Movement copies sharing a row id count once (forecast row ids are unique).
    """
    zero = F.lit(0).cast("decimal(18,3)")
    mv = count_once(movements.where(F.col("sheet_no").isin(*SUMMARY_SHEETS))
                    .select("row_id", "farm", "stamp", "product_code", "sheet_no",
                            "processed_kg", "closing_kg", "out_kg"))
    mv_cols = [F.when(F.col("sheet_no") == sheet, F.coalesce(F.col(col), zero)).otherwise(zero).alias(m)
               for m, (sheet, col) in SUMMARY_SOURCES.items()]
    mv = mv.select("farm", "stamp", "product_code", *mv_cols, zero.alias("forecast_kg"))
    fc = forecast.select("farm", "stamp", "product_code",
                         *[zero.alias(m) for m in SUMMARY_SOURCES],
                         F.coalesce(F.col("day1_kg"), zero).alias("forecast_kg"))
    return (mv.unionByName(fc)
            .groupBy("farm", "stamp", "product_code")
            .agg(*[F.sum(m).cast(SUM_TYPE).alias(m) for m in SUMMARY_MEASURES]))


def harvest_side(harvest: DataFrame, by_day: bool = True) -> DataFrame:
    """(day,) product -> harvest_kg: each farm's latest harvest, summed over farms."""
    latest = latest_per_farm_product(sum_harvest_per_submission(harvest), ("harvest_kg",), by_day)
    return sum_by_product(latest, ("harvest_kg",), by_day)


def summary_side(summary: DataFrame, by_day: bool = True) -> DataFrame:
    """(day,) product -> the seven summary measures of each farm's latest summary."""
    latest = latest_per_farm_product(summary, SUMMARY_MEASURES, by_day)
    return sum_by_product(latest, SUMMARY_MEASURES, by_day)


def farm_figures(harvest: DataFrame, movements: DataFrame, forecast: DataFrame) -> DataFrame:
    """The latest figures of every day, farm and product: the parts that a day's report sums over farms.

    One row holds the harvest and another the remaining measures, each with nulls for the other's.
    """
    latest = latest_per_farm_product(sum_harvest_per_submission(harvest), ("harvest_kg",)).unionByName(
        latest_per_farm_product(build_submission_summary(movements, forecast), REPORT_MEASURES[1:]),
        allowMissingColumns=True)
    return latest.select(DAY, "farm", "product_code", *REPORT_MEASURES)


def reports_from_figures(figures: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Numbered report rows of every day from its ``farm_figures``.

    A product without harvest or without the other measures has a null sum there and is dropped.
    """
    names = broadcast_if_small(join_product_categories(products, categories).drop("category_id"))
    rows = sum_by_product(figures, REPORT_MEASURES).join(names, "product_code", "inner")
    return number_report_rows(filter_reportable_products(rows))


def left_join_measures(dim: DataFrame, harvest_sums: DataFrame, stock_sums: DataFrame) -> DataFrame:
    """Each categorised product beside its harvest and summary measures (null if none)."""
    stock = stock_sums.select("product_code", *REPORT_MEASURES[1:])
    return (dim.select("product_code", "product_name", "category_name")
            .join(harvest_sums.select("product_code", "harvest_kg"), "product_code", "left")
            .join(stock, "product_code", "left"))


def zero_measures(df: DataFrame) -> DataFrame:
    return df.select(*[F.coalesce(F.col(c), F.lit(0)).cast(SUM_TYPE).alias(c) if c in REPORT_MEASURES
                       else F.col(c) for c in df.columns])


def filter_reportable_products(df: DataFrame, require_both: bool = True) -> DataFrame:
    """Products whose six measures add up above 0.

    With ``require_both`` a product missing either side is dropped (its sum is
    null); otherwise missing measures count 0 and are returned as 0.
    """
    total = reduce(lambda a, b: a + b, [F.col(m) for m in REPORT_MEASURES])
    if require_both:
        return df.where(F.coalesce(total > 0, F.lit(False)))
    zeroed = zero_measures(df)
    total = reduce(lambda a, b: a + b, [F.col(m) for m in REPORT_MEASURES])
    return zeroed.where(total > 0)


def report_rows(harvest_sums: DataFrame, stock_sums: DataFrame, dim: DataFrame,
                require_both: bool = True, by_day: bool = True) -> DataFrame:
    """Unnumbered report rows: measures per (day,) product joined to the catalogue.

    Products with neither side never reach the report (their sum is 0), so
    the two sides are full-outer joined per (day, product) first and the
    catalogue is joined after; with ``require_both`` the join is inner.
    """
    keys = ([DAY] if by_day else []) + ["product_code"]
    stock = stock_sums.select(*keys, *REPORT_MEASURES[1:])
    measures = harvest_sums.select(*keys, "harvest_kg").join(
        stock, keys, "inner" if require_both else "full_outer")
    names = broadcast_if_small(dim.select("product_code", "product_name", "category_name"))
    joined = measures.join(names, "product_code", "inner")
    rows = filter_reportable_products(joined, require_both)
    return rows.select(*keys, "product_name", "category_name",
                       *[F.col(m).cast(SUM_TYPE).alias(m) for m in REPORT_MEASURES])


def number_report_rows(rows: DataFrame, by_day: bool = True) -> DataFrame:
    """``seq`` from 1 in ascending product code (text) order, per day.

    A day's report has at most one row per catalogue product, so each
    window partition is bounded by the catalogue, not by the facts.
    """
    w = (Window.partitionBy(DAY) if by_day else Window.partitionBy()).orderBy("product_code")
    return rows.withColumn("seq", F.row_number().over(w))


def distinct_report_rows(rows: DataFrame) -> DataFrame:
    return rows.distinct()


def paginate(numbered: DataFrame, page: int | None = 1, size: int = 10) -> DataFrame:
    """One page of ``size`` rows by ``seq``; a missing, zero or negative page is 1."""
    page = page if page and page > 0 else 1
    lo = size * (page - 1) + 1
    return numbered.where(F.col("seq").between(lo, size * page))


def count_pages(rows: DataFrame, size: int = 10) -> DataFrame:
    """One row: the report's row count and the pages of ``size`` rows they fill."""
    n = F.count(F.lit(1))
    return rows.agg(n.cast("bigint").alias("row_count"),
                    F.ceil(n / F.lit(size)).cast("bigint").alias("pages"))


def report_totals(rows: DataFrame) -> DataFrame:
    """One row of the six measures summed over all rows; nulls when there are none."""
    return rows.agg(*[F.sum(m).cast(SUM_TYPE).alias(m) for m in REPORT_MEASURES])


def report_date_of_day(day_key: Column | str = DAY) -> Column:
    return stamp_to_date(F.col(day_key) if isinstance(day_key, str) else day_key)


def daily_report(harvest: DataFrame, movements: DataFrame, forecast: DataFrame,
                 products: DataFrame, categories: DataFrame, day: str | None = "2016-04-15",
                 farm_code: int | None = 0, category_code: int | None = 0,
                 require_both: bool = True, every_day: bool = False) -> DataFrame:
    """Numbered report rows of one day, or of every day with ``every_day``.

    The farm and day filters are applied to the stored lines before any
    aggregation, so they reach the Parquet scans.  A day of only dashes
    disables the day filter: the latest figures are then taken over all
    stamps, as one report.  With ``every_day`` there is no day filter and
    each day gets its own report, keyed by ``report_day``.
    """
    by_day = every_day or (day is not None and day_bounds(day) is not None)

    def restrict(df):
        return filter_farm(df if every_day else filter_day(df, day), farm_code)

    harvest_sums = harvest_side(restrict(harvest), by_day)
    summary = build_submission_summary(restrict(movements), restrict(forecast))
    stock_sums = summary_side(summary, by_day)
    dim = filter_category(join_product_categories(products, categories), category_code)
    rows = report_rows(harvest_sums, stock_sums, dim, require_both, by_day)
    return number_report_rows(rows, by_day)
