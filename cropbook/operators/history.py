"""What earlier loads and earlier uploads made of the same workbooks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cropbook import templates as T
from cropbook.functions.names import stamp_to_date
from cropbook.operators import report as R
from cropbook.operators import sheets as S
from cropbook.operators.catalog import broadcast_if_small, join_product_categories
from cropbook.session import store_rows

SUM = R.SUM_TYPE
ROW = ("path", "sheet_name", "row_no")


def historical_import_differences(sheet_rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Quantities that today's loaders and the historical importer read differently from the same rows.

    The historical importer split cells at every comma, sliced quantities as text and dropped a file's
    whole forecast for one unknown code.  ``sheet_rows`` holds rows of workbooks in the current
    template; ``lookup`` comes from ``product_lookup``.  Each row carries what the first parse
    made of it into the second, so the two results meet without a shuffle.  A quantity is null
    where that side doesn't load the row.
    """
    template = (T.TEMPLATE_V3,)
    measures = sorted({name for sheet in T.TEMPLATE_V3.sheets for name in sheet.columns()
                       if name.endswith("_kg") or name == "area"})

    def load(rows: DataFrame, loads: str, side: str, compat: bool) -> DataFrame:
        """Add ``side``, the measures of each row that passes the test ``loads`` and the catalogue check."""
        checked = S.check_catalogues(S.parse_sheet_rows(rows, template, compat=compat), lookup)
        quantities = F.struct(*measures)
        unknown = (F.col("sheet_no") == 14) & F.col("code_ok") & ~F.coalesce("named", F.lit(False))
        return checked.select(*rows.columns, "sheet_no", "width_ok", unknown.alias("unknown_forecast"),
                              F.when(F.expr(loads) & F.col("known"), quantities).alias(side))

    tests = "width_ok AND code_ok AND keep_ok"
    current = load(sheet_rows.select(*ROW, "cells"), tests, "current", compat=False)
    # A comma can make a sheet that is too narrow look wide enough: its width is judged once, as it is.
    wide = current.where("width_ok").select(*ROW, "cells", "current")
    both = store_rows(load(wide, tests, "historical", compat=True)
                      .where("current IS NOT NULL OR historical IS NOT NULL OR unknown_forecast")
                      .select("path", "sheet_no", "row_no", "current", "historical", "unknown_forecast"), "both-loads")
    spoiled = both.where("unknown_forecast").select("path", F.lit(14).alias("sheet_no"), F.lit(True).alias("spoiled"))
    judged = both.join(spoiled.distinct(), ["path", "sheet_no"], "left").withColumn(
        "historical", F.when(F.col("spoiled").isNull(), F.col("historical")))
    compared = F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"current.{m}").alias("current_value"),
                 F.col(f"historical.{m}").alias("historical_value")) for m in measures])).alias("m")
    return (judged.select("path", "sheet_no", "row_no", compared).select("path", "sheet_no", "row_no", "m.*")
            .where(~F.col("current_value").eqNullSafe(F.col("historical_value"))))


def _changes_by_upload(figures: DataFrame, measures: tuple[str, ...]) -> DataFrame:
    """How much each upload date changed a day's product sums: ``figures`` are sums per submission and upload date.

    A farm's figure on a day is that of its greatest stamp so far; lines that reach a submission
    later add to it.  Each farm's changes are found on their own, so a farm or product with many lines is
    one row per submission and upload date here.  ``farms`` counts farms that appear for the first time.
    """
    store = [R.DAY, "farm", "product_code"]
    so_far = lambda keys: Window.partitionBy(*keys).orderBy("upload_date").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    grown = (R.with_report_day(figures).where(F.col(R.DAY).isNotNull())
             .withColumns({m: F.sum(m).over(so_far([*store, "stamp"])) for m in measures}))
    newest = grown.withColumn("newest", F.max(F.struct("stamp", "upload_date", *measures)).over(so_far(store)))
    states = newest.groupBy(*store, "upload_date").agg(F.first("newest").alias("newest"))
    in_order = Window.partitionBy(*store).orderBy("upload_date")
    before = F.lag("newest").over(in_order)
    return states.select(
        R.DAY, "product_code", "upload_date", before.isNull().cast("int").alias("farms"),
        *[(F.col(f"newest.{m}") - F.coalesce(before[m], F.lit(0))).cast(SUM).alias(m) for m in measures]).groupBy(
        R.DAY, "product_code", "upload_date").agg(
        F.sum("farms").alias("farms"), *[F.sum(m).cast(SUM).alias(m) for m in measures])


def report_revisions(harvest: DataFrame, movements: DataFrame, forecast: DataFrame, products: DataFrame,
                     categories: DataFrame) -> DataFrame:
    """How each day's product report changed from one upload date to the next.

    All lines carry ``upload_date``; null marks lines stored before the first upload, whose report
    is where the changes start.  The reports aren't computed anew for each upload date: running
    sums of what each upload changed give every state.  A product that left the report has null measures.
    """
    def by_upload(summed, *tables: DataFrame) -> DataFrame:
        """Sums per submission and upload date, the date travelling in the stamp through the report's own sums."""
        tagged = [t.withColumn("stamp", F.struct("stamp", "upload_date")) for t in tables]
        return summed(*tagged).withColumns({"upload_date": F.col("stamp.upload_date"), "stamp": F.col("stamp.stamp")})

    grown = _changes_by_upload(by_upload(R.sum_harvest_per_submission, harvest), ("harvest_kg",))
    moved = _changes_by_upload(by_upload(R.build_submission_summary, movements, forecast), R.REPORT_MEASURES[1:])
    changes = (grown.withColumnRenamed("farms", "growers")
               .unionByName(moved.withColumnRenamed("farms", "movers"), allowMissingColumns=True)
               .groupBy(R.DAY, "product_code", "upload_date")
               .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("growers", "movers", *R.REPORT_MEASURES)]))
    product_day = Window.partitionBy(R.DAY, "product_code").orderBy("upload_date")
    states = changes.withColumns({c: F.sum(c).over(product_day.rowsBetween(Window.unboundedPreceding, 0))
                                  for c in ("growers", "movers", *R.REPORT_MEASURES)})
    total = reduce(lambda a, b: a + b, [F.col(m) for m in R.REPORT_MEASURES])
    reported = (F.col("growers") > 0) & (F.col("movers") > 0) & (total > 0)
    shown = states.withColumn("shown", F.when(reported, F.struct(
        *[F.col(m).cast(SUM).alias(m) for m in R.REPORT_MEASURES])))
    catalogue = broadcast_if_small(join_product_categories(products, categories).select("product_code"))
    return (shown.withColumn("before", F.lag("shown").over(product_day))
            .where(F.col("upload_date").isNotNull() & ~F.col("shown").eqNullSafe(F.col("before")))
            .join(catalogue, "product_code", "left_semi")
            .withColumn("report_date", stamp_to_date(R.DAY)).where(F.col("report_date").isNotNull())
            .select("report_date", "product_code", "upload_date", "shown.*"))
