"""Daily product report jobs: the report, its totals, paging and the stages behind it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropbook.functions.report import format_quantity
from cropbook.operators import report as R
from cropbook.operators.catalog import join_product_categories
from cropbook.sources.tables import Tables

DEFAULT_DAY = "2016-04-15"
REPORT_COLUMNS = ("seq", "product_code", "product_name", "category_name") + R.REPORT_MEASURES


def _report(t: Tables, day, farm_code, category_code, require_both) -> DataFrame:
    return R.daily_report(t.harvest_lines, t.movement_lines, t.forecast_lines, t.products,
                          t.categories, day, farm_code, category_code, require_both)


def daily_product_report(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY,
                         farm_code: int = 0, category_code: int = 0,
                         require_both: bool = True) -> DataFrame:
    """For one day: each farm's latest harvest and stock per product, summed over
    farms, joined to the categorised catalogue and numbered by product code."""
    return _report(Tables(spark, tables_dir), day, farm_code, category_code,
                   require_both).select(*REPORT_COLUMNS)


def sort_report(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY,
                farm_code: int = 0, category_code: int = 0, require_both: bool = True) -> DataFrame:
    """The daily report in ascending product-code order."""
    return daily_product_report(spark, tables_dir, day, farm_code, category_code,
                                require_both).orderBy("product_code")


def daily_report_totals(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY,
                        farm_code: int = 0, category_code: int = 0,
                        require_both: bool = True) -> DataFrame:
    """One row: the six measures summed over every row of the report."""
    return R.report_totals(daily_product_report(spark, tables_dir, day, farm_code,
                                                category_code, require_both))


def count_report_pages(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY,
                       farm_code: int = 0, category_code: int = 0, require_both: bool = True,
                       size: int = 10) -> DataFrame:
    """One row: the report's row count and its number of pages of ``size`` rows."""
    return R.count_pages(daily_product_report(spark, tables_dir, day, farm_code, category_code,
                                              require_both), size)


def paginate_report(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY,
                    farm_code: int = 0, category_code: int = 0, require_both: bool = True,
                    page: int = 1, size: int = 10) -> DataFrame:
    """One page of the report; serial numbers continue across pages."""
    return R.paginate(daily_product_report(spark, tables_dir, day, farm_code, category_code,
                                           require_both), page, size).orderBy("seq")


def distinct_report_rows(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY,
                         farm_code: int = 0, category_code: int = 0,
                         require_both: bool = True) -> DataFrame:
    """The report's distinct rows without the serial number."""
    rows = daily_product_report(spark, tables_dir, day, farm_code, category_code, require_both)
    return R.distinct_report_rows(rows.drop("seq"))


def number_report_rows(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY,
                       farm_code: int = 0, category_code: int = 0,
                       require_both: bool = True) -> DataFrame:
    """Serial number per product code of the report."""
    return daily_product_report(spark, tables_dir, day, farm_code, category_code,
                                require_both).select("product_code", "seq")


def format_report_quantities(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY,
                             farm_code: int = 0, category_code: int = 0,
                             require_both: bool = True) -> DataFrame:
    """The report's measures printed with three decimals and no digit grouping."""
    rows = daily_product_report(spark, tables_dir, day, farm_code, category_code, require_both)
    return rows.select("product_code", *[format_quantity(m).alias(m) for m in R.REPORT_MEASURES])


def _is_one_day(day: str | None) -> bool:
    """False for a day of only dashes, which stands for all stamps as one report."""
    return day is not None and R.day_bounds(day) is not None


def _day_measures(t: Tables, day: str):
    harvest = R.harvest_side(R.filter_day(t.harvest_lines, day), _is_one_day(day)).drop(R.DAY)
    summary = R.build_submission_summary(R.filter_day(t.movement_lines, day),
                                         R.filter_day(t.forecast_lines, day))
    stock = R.summary_side(summary, _is_one_day(day)).drop(R.DAY)
    return harvest, stock


def left_join_measures(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Every categorised product beside its day's harvest and summary measures."""
    t = Tables(spark, tables_dir)
    harvest, stock = _day_measures(t, day)
    dim = join_product_categories(t.products, t.categories)
    return R.left_join_measures(dim, harvest, stock).select(
        "product_code", "product_name", "category_name", *R.REPORT_MEASURES)


def zero_if_null(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """The day's measures per categorised product with missing values shown as 0."""
    df = left_join_measures(spark, tables_dir, day).select("product_code", *R.REPORT_MEASURES)
    return R.zero_measures(df)


def filter_reportable_products(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY,
                               require_both: bool = True) -> DataFrame:
    """Categorised products whose six day measures add up above 0."""
    df = left_join_measures(spark, tables_dir, day).select("product_code", *R.REPORT_MEASURES)
    return R.filter_reportable_products(df, require_both)


def sum_harvest_per_submission(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored harvest per farm, stamp and trimmed product code, over all stamps."""
    return R.sum_harvest_per_submission(Tables(spark, tables_dir).harvest_lines)


def latest_per_farm_product(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Each farm's newest harvest figure per product within one day."""
    per_sub = R.sum_harvest_per_submission(R.filter_day(Tables(spark, tables_dir).harvest_lines, day))
    return R.latest_per_farm_product(per_sub, ("harvest_kg",), _is_one_day(day)).select(
        "farm", "product_code", "stamp", "harvest_kg")


def sum_harvest_by_product(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Every farm's latest harvest of the day, summed per product."""
    t = Tables(spark, tables_dir)
    return R.harvest_side(R.filter_day(t.harvest_lines, day), _is_one_day(day)).select("product_code", "harvest_kg")


def build_submission_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per farm, stamp and product: processing, closing stock, outbound and forecast."""
    t = Tables(spark, tables_dir)
    return R.build_submission_summary(t.movement_lines, t.forecast_lines)


def sum_stock_by_product(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Every farm's latest summary of the day, the seven measures summed per product."""
    t = Tables(spark, tables_dir)
    _, stock = _day_measures(t, day)
    return stock.select("product_code", *R.SUMMARY_MEASURES)


def filter_day(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Stored harvest lines of one report day (hour 24 included), once per row id."""
    df = R.filter_day(Tables(spark, tables_dir).harvest_lines, day)
    return R.count_once(df.select("row_id", "stamp"))


def filter_farm(spark: SparkSession, tables_dir: str, farm_code: int = 1) -> DataFrame:
    """Stored harvest lines of the farm a code names (all farms for other codes)."""
    df = R.filter_farm(Tables(spark, tables_dir).harvest_lines, farm_code)
    return R.count_once(df.select("row_id", "farm"))


def filter_category(spark: SparkSession, tables_dir: str, category_code: int = 2) -> DataFrame:
    """Categorised products of the category a code names (all for other codes)."""
    t = Tables(spark, tables_dir)
    dim = join_product_categories(t.products, t.categories)
    return R.filter_category(dim, category_code).select("product_code", "category_name")


def join_product_categories_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with their category names; products without a known category drop out."""
    t = Tables(spark, tables_dir)
    return join_product_categories(t.products, t.categories)


def all_daily_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored day's report with default filters, keyed by ``report_date``."""
    t = Tables(spark, tables_dir)
    rows = R.daily_report(t.harvest_lines, t.movement_lines, t.forecast_lines, t.products,
                          t.categories, every_day=True)
    rows = rows.withColumn("report_date", R.report_date_of_day(R.DAY))
    return rows.where(F.col("report_date").isNotNull()).select("report_date", *REPORT_COLUMNS)


def rebuild_daily_reports(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Recompute every stored day's report and store it partitioned by ``report_date``.

    Written with dynamic partition overwrite, so rerunning replaces exactly
    the days it computes.  Returns the stored reports read back.
    """
    from cropbook.session import fresh_work_dir

    output = output or fresh_work_dir(spark, "daily-reports")
    reports = all_daily_reports(spark, tables_dir)
    (reports.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("report_date").parquet(output))
    stored = spark.read.schema(reports.schema).parquet(output)
    return stored.select("report_date", *REPORT_COLUMNS)
