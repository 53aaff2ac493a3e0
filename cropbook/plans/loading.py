"""Jobs over the landing listing and the decoded workbook rows.

``landing_files`` is the listing of the landing folder (path, modified_at,
size_bytes) and ``sheet_cells`` the decoded rows of those files (path,
sheet_name, row_no, cells, error); ``file_ledger`` names the files loaded
before.  These jobs answer admission questions, expose each step of the sheet
loaders, and load each sheet without writing anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropbook import templates as T
from cropbook.functions import cells as C
from cropbook.functions import ids, names
from cropbook.operators import admission as A
from cropbook.operators import catalog
from cropbook.operators import sheets as S
from cropbook.operators.partitioning import SHEET_ROW_KEYS, spread_for_cpu
from cropbook.sources.tables import Tables

HARVEST_SHEET = T.SHEET_NAMES[0]
FORECAST_SHEET = T.SHEET_NAMES[13]


# --- listing and file names ---

def scan_workbook_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed landing file with its bare name, time and size."""
    return A.list_landing(Tables(spark, tables_dir).landing_files)


def classify_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One admission status per landing file."""
    t = Tables(spark, tables_dir)
    return A.classify_files(t.landing_files, t.file_ledger).select("path", "file_name", "status")


def filter_current_month(spark: SparkSession, tables_dir: str, as_of: str = "2016-04-15") -> DataFrame:
    """Landing files listed in the calendar month of ``as_of``, any year."""
    return A.filter_current_month(Tables(spark, tables_dir).landing_files, as_of).select(
        "path", "modified_at")


def anti_join_loaded_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files whose name, ignoring case, is not in the ledger."""
    t = Tables(spark, tables_dir)
    return A.anti_join_loaded_files(t.landing_files, t.file_ledger)


def anti_join_loaded_files_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files not loaded by the historical test: the name as a
    case-insensitive regular expression matching inside a ledger name."""
    t = Tables(spark, tables_dir)
    return A.anti_join_loaded_files_compat(t.landing_files, t.file_ledger)


def parse_file_stamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10-character stamp before the first '每' of each landing file name."""
    files = Tables(spark, tables_dir).landing_files.select("path")
    return files.select("path", names.file_name_of("path").alias("file_name")).withColumn(
        "stamp", names.parse_file_stamp("file_name"))


def parse_farm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The farm name of each landing file that has a stamp."""
    df = parse_file_stamp(spark, tables_dir).where(F.col("stamp").isNotNull())
    return df.select("path", names.parse_farm("file_name").alias("farm"))


def is_valid_stamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each landing file's stamp is a real date and hour 00-23."""
    df = parse_file_stamp(spark, tables_dir)
    return df.select("path", "stamp", names.is_valid_stamp("stamp").alias("valid"))


def stamp_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report date of every distinct stamp of the ledger and the landing names."""
    t = Tables(spark, tables_dir)
    landing = parse_file_stamp(spark, tables_dir).select("stamp").where(F.col("stamp").isNotNull())
    stamps = t.file_ledger.select("stamp").unionByName(landing).distinct()
    return stamps.select("stamp", names.stamp_to_date("stamp").alias("report_date"))


# --- decoded rows ---

def select_sheet(spark: SparkSession, tables_dir: str, sheet_name: str = HARVEST_SHEET) -> DataFrame:
    """Rows of one exactly named sheet from every decoded workbook."""
    rows = Tables(spark, tables_dir).sheet_cells
    return rows.where(F.col("sheet_name") == sheet_name).select("path", "row_no", "cells")


def project_by_template(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw texts of the harvest sheet's cells by the current layout's positions."""
    rows = select_sheet(spark, tables_dir, HARVEST_SHEET)
    layout = T.TEMPLATE_V3.sheet(1)
    pos = {f.name: f.pos for f in layout.fields}
    cols = [("code_cell", layout.code_pos), ("plot_cell", pos["plot"]), ("date_cell", 5),
            ("picker_cell", pos["picker"]), ("harvest_cell", pos["harvest_kg"]),
            ("residue_cell", pos["residue_kg"]), ("order_cell", pos["production_order_no"]),
            ("area_cell", pos["area"])]
    return rows.select("path", "row_no", *[C.cell("cells", p).alias(n) for n, p in cols])


def _known_sheet_rows(t: Tables) -> DataFrame:
    rows = t.sheet_cells.where(F.col("sheet_name").isin(*T.SHEET_NAMES))
    return rows.withColumn("sheet_no", S.sheet_no_of("sheet_name"))


def _code_pos() -> F.Column:
    expr = None
    for s in T.TEMPLATE_V3.sheets:
        cond = F.col("sheet_no") == s.sheet_no
        expr = F.when(cond, F.lit(s.code_pos)) if expr is None else expr.when(cond, F.lit(s.code_pos))
    return expr


def extract_product_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First four characters of each known-sheet row's code cell."""
    rows = _known_sheet_rows(Tables(spark, tables_dir))
    return rows.select("path", "sheet_name", "row_no",
                       C.extract_product_code(C.cell("cells", _code_pos())).alias("product_code"))


def filter_header_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of sheets 1-13 whose code is not empty and holds no '品'."""
    df = extract_product_code(spark, tables_dir).where(F.col("sheet_name") != FORECAST_SHEET)
    return df.where(~C.is_header_code("product_code"))


def filter_numeric_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast-sheet rows whose four-character code reads as an integer."""
    rows = select_sheet(spark, tables_dir, FORECAST_SHEET)
    df = rows.select("path", "row_no", C.extract_product_code(C.cell("cells", 0)).alias("product_code"))
    return df.where(C.is_numeric_code("product_code"))


def parse_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct cell text and its quantity in kilograms."""
    texts = (Tables(spark, tables_dir).sheet_cells
             .select(F.explode("cells").alias("cell_text")).distinct())
    return texts.select("cell_text", C.parse_quantity("cell_text").alias("value"))


def parse_quantity_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct cell text and its quantity by the historical text slicing."""
    texts = (Tables(spark, tables_dir).sheet_cells
             .select(F.explode("cells").alias("cell_text")).distinct())
    return texts.select("cell_text", C.parse_quantity_compat("cell_text").alias("value"))


def normalize_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded rows re-split on every comma, as the historical loader did."""
    rows = Tables(spark, tables_dir).sheet_cells.where(F.col("cells").isNotNull())
    return rows.select("path", "sheet_name", "row_no", C.normalize_cells("cells").alias("cells"))


def trim_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plot and picker cells of the harvest sheet without surrounding ASCII white space."""
    rows = select_sheet(spark, tables_dir, HARVEST_SHEET).where(F.size("cells") >= 7)
    return rows.select("path", "row_no", C.trim_text(C.cell("cells", 4)).alias("plot"),
                       C.trim_text(C.cell("cells", 6)).alias("picker"))


def make_row_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stable id for every decoded sheet row."""
    rows = Tables(spark, tables_dir).sheet_cells.where(F.col("sheet_name").isNotNull())
    return rows.select("path", "sheet_name", "row_no",
                       ids.make_row_id("path", "sheet_name", "row_no").alias("row_id"))


# --- files the loaders read ---

def _classified(t: Tables) -> DataFrame:
    return A.classify_files(t.landing_files, t.file_ledger)


def _readable_well_named(t: Tables) -> DataFrame:
    return A.well_named(_classified(t)).join(A.decode_errors(t.sheet_cells), "path", "left_anti")


def _rows_of(t: Tables, files: DataFrame) -> DataFrame:
    rows = spread_for_cpu(t.sheet_cells, *SHEET_ROW_KEYS)
    return rows.join(files.select("path"), "path", "left_semi")


def attach_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded rows of well-named files with file name, stamp, farm and sheet number."""
    t = Tables(spark, tables_dir)
    rows = _rows_of(t, A.well_named(_classified(t))).where(F.col("sheet_name").isNotNull())
    return S.with_lineage(rows).select("path", "sheet_name", "row_no", "file_name", "stamp",
                                       "farm", "sheet_no")


def _parsed(t: Tables, require_documents: bool = False) -> DataFrame:
    return S.parse_sheet_rows(_rows_of(t, _readable_well_named(t)),
                              require_documents=require_documents)


def _checked(t: Tables, require_documents: bool = False) -> DataFrame:
    parsed = _parsed(t, require_documents)
    candidates = parsed.where(F.col("width_ok") & F.col("code_ok") & F.col("keep_ok"))
    lookup = S.product_lookup(t.products, t.commercial_products, t.categories)
    return S.check_catalogues(candidates, lookup)


def filter_active_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-template rows passing the code test whose keep sum is above 0."""
    parsed = _parsed(Tables(spark, tables_dir))
    return (parsed.where((F.col("version") == T.TEMPLATE_V3.version) & F.col("code_ok")
                         & F.col("keep_ok"))
            .select("path", "sheet_name", "row_no"))


def _active_with_code(t: Tables, sheets: tuple[int, ...]) -> DataFrame:
    parsed = _parsed(t)
    return parsed.where((F.col("version") == T.TEMPLATE_V3.version) & F.col("code_ok")
                        & F.col("keep_ok") & F.col("sheet_no").isin(*sheets)).select(
        "path", "sheet_name", "row_no", "product_code")


def semi_join_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active rows of sheets 1-10 whose code is in the product catalogue."""
    t = Tables(spark, tables_dir)
    return catalog.semi_join_codes(_active_with_code(t, tuple(range(1, 11))), t.products)


def semi_join_commercial_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active rows of sheets 11-13 whose code is in the commercial catalogue."""
    t = Tables(spark, tables_dir)
    return catalog.semi_join_codes(_active_with_code(t, (11, 12, 13)), t.commercial_products)


def lookup_product_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product and category names of every numeric forecast code, flagged when unmatched."""
    t = Tables(spark, tables_dir)
    codes = filter_numeric_code(spark, tables_dir).select("product_code").distinct()
    return catalog.lookup_product_names(codes, t.products, t.categories).select(
        "product_code", "product_name", "category_name", "matched")


def _loader(sheet_no: int, version: str = "v3"):
    with_sheet_no = sheet_no not in (1, 14)

    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        checked = _checked(Tables(spark, tables_dir))
        return S.loader_output(checked, sheet_no, version, with_sheet_no=with_sheet_no)

    layout = next(t for t in T.DEFAULT_TEMPLATES if t.version == version).sheet(sheet_no)
    job.__name__ = f"load_sheet_{sheet_no}_{version}"
    job.__doc__ = f"Typed, catalogue-checked rows of sheet {layout.name} ({version} layout)."
    return job


load_harvest = _loader(1)
load_premium_processing = _loader(2)
load_commercial_processing = _loader(3)
load_premium_stock = _loader(4)
load_premium_transfer_in = _loader(5)
load_commercial_stock = _loader(6)
load_commercial_transfer_in = _loader(7)
load_premium_outbound = _loader(8)
load_premium_group_sales = _loader(9)
load_premium_transfer_out = _loader(10)
load_commercial_outbound = _loader(11)
load_commercial_transfer_out = _loader(12)
load_commercial_sales = _loader(13)
load_forecast = _loader(14)
load_weekly_forecast = _loader(14, "v2")


def load_forecast_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forecast load in which one numeric code without a categorised catalogue
    entry discards that file's whole forecast sheet."""
    t = Tables(spark, tables_dir)
    loaded = load_forecast(spark, tables_dir)
    parsed = _parsed(t)
    named = catalog.named_products(t.products, t.categories).select("product_code")
    numeric = parsed.where((F.col("version") == "v3") & (F.col("sheet_no") == 14) & F.col("code_ok"))
    spoiled = numeric.join(catalog.broadcast_if_small(named), "product_code", "left_anti").select("path")
    return loaded.join(spoiled.distinct(), "path", "left_anti")


def derive_closing_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Premium closing stock from its parts beside the closing figure typed in the sheet."""
    checked = _checked(Tables(spark, tables_dir))
    rows = checked.where((F.col("version") == "v3") & (F.col("sheet_no") == 4) & F.col("known"))
    return rows.select("path", "row_no", "closing_kg",
                       C.parse_quantity(C.cell("cells", 8)).alias("typed_closing_kg"))


def filter_required_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfer and sales lines that carry a document number."""
    checked = _checked(Tables(spark, tables_dir))
    rows = checked.where((F.col("version") == "v3") & F.col("known")
                         & F.col("sheet_no").isin(5, 7, 10, 12, 13))
    doc = F.when(F.col("sheet_no") == 13, F.col("sales_order_no")).otherwise(F.col("transfer_no"))
    return (rows.select("path", "sheet_no", "row_no", doc.alias("document_no"))
            .where(F.length("document_no") > 0))


def union_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve movement sheet loads as one sparse table tagged by sheet number."""
    checked = _checked(Tables(spark, tables_dir))
    rows = checked.where((F.col("version") == "v3") & F.col("known") & F.col("sheet_no").between(2, 13))
    return rows.select("path", "row_no", "sheet_no", "file_name", "stamp", "farm", "product_code",
                       *T.MOVEMENT_QTY_COLUMNS, *T.MOVEMENT_TEXT_COLUMNS)


def isolate_sheet_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unreadable well-named workbooks and known sheets too narrow for their layout."""
    t = Tables(spark, tables_dir)
    files = A.well_named(_classified(t))
    unreadable = (files.join(A.decode_errors(t.sheet_cells), "path", "left_semi")
                  .select("path", F.lit(None).cast("string").alias("sheet_name"),
                          F.lit("unreadable").alias("reason")))
    narrow = S.narrow_sheets(S.parse_sheet_rows(_rows_of(t, files))).select("path", "sheet_name", "reason")
    return unreadable.unionByName(narrow)


def load_legacy_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per older-layout file: rows loaded to each table and its rejects."""
    t = Tables(spark, tables_dir)
    files = _readable_well_named(t).where(F.col("stamp") < T.TEMPLATE_V3.from_stamp)
    parsed = S.parse_sheet_rows(_rows_of(t, files))
    candidates = parsed.where(F.col("width_ok") & F.col("code_ok") & F.col("keep_ok"))
    lookup = S.product_lookup(t.products, t.commercial_products, t.categories)
    checked = S.check_catalogues(candidates, lookup)
    per_file = (checked.groupBy("path")
                .agg(F.count(F.when(F.col("known") & (F.col("target") == T.HARVEST), 1)).alias("harvest_rows"),
                     F.count(F.when(F.col("known") & (F.col("target") == T.MOVEMENTS), 1)).alias("movement_rows"),
                     F.count(F.when(F.col("known") & (F.col("target") == T.FORECAST), 1)).alias("forecast_rows"),
                     F.count(F.when(~F.col("known"), 1)).alias("unknown_rows")))
    narrow = S.narrow_sheets(parsed).groupBy("path").agg(F.count(F.lit(1)).alias("narrow_sheets"))
    counts = ["harvest_rows", "movement_rows", "forecast_rows"]
    return (files.select("path").join(per_file, "path", "left").join(narrow, "path", "left")
            .select("path", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
                    (F.coalesce(F.col("unknown_rows"), F.lit(0))
                     + F.coalesce(F.col("narrow_sheets"), F.lit(0))).cast("bigint").alias("rejected_rows")))
