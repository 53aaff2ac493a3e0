"""Sheet layouts of the daily report workbook, as data.

A workbook holds up to 14 sheets found by exact name.  Each layout says where
the product code sits, how wide the sheet must be, which cells become which
typed columns, which quantities decide whether a row carries data (the keep
sum) and which catalogue the code is checked against.  The loaders in
``cropbook.operators.sheets`` compile these layouts into column expressions,
so a new form version is a new ``Template`` value, not new code.

Positions are 0-based cell indexes.  Kinds:

* ``qty``: kilograms parsed by ``parse_quantity`` (blank or bad text is 0);
* ``text``: the cell text unchanged;
* ``trimmed``: the cell text with ASCII white space stripped at both ends;
* ``stamp_date``: not a cell; the report date taken from the file's stamp.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Farm codes 1-8 of the daily report's farm filter, in code order.
FARM_CODES = ("北京", "上海", "广州", "成都", "惠州", "扬州", "云南", "山东")

# Category codes 1-3 of the daily report's category filter, in code order.
CATEGORY_CODES = ("根茎类", "叶菜", "果菜")

# Exact sheet names of the form, in form order: sheet number n is entry n.
SHEET_NAMES = (
    "表2.1毛菜采摘表",
    "表2.2精品菜加工表",
    "表2.3商品菜加工表",
    "表2.4精品菜总库存表",
    "表2.4.1精品菜调拨入库表",
    "表2.5商品菜总库存表",
    "表2.5.1商品菜调拨入库表",
    "表2.6精品菜出库表",
    "表2.6.1精品菜团购出库表",
    "表2.6.2精品菜调拨出库表",
    "表2.7商品菜出库表",
    "表2.7.1商品菜调拨出库表",
    "表2.7.2当日商品菜出库表",
    "表2.8预计出菜表",
)

# Text that marks a daily harvest report in a file name, and its extension.
REPORT_MARKER = "每日采收表"
REPORT_EXTENSION = "xls"
# Character that follows the 10-character stamp in a file name.
STAMP_END = "每"
# Word removed from the text before the stamp to give the farm name.
FARM_SUFFIX = "农场"
# Value of the ``sheet`` column of stored forecast lines.
FORECAST_SHEET_TAG = "预计出菜表"

PRODUCTS = "products"
COMMERCIAL_PRODUCTS = "commercial_products"
NAMED_PRODUCTS = "named_products"

HARVEST = "harvest"
MOVEMENTS = "movements"
FORECAST = "forecast"


@dataclass(frozen=True)
class Field:
    name: str
    kind: str
    pos: int | None = None


@dataclass(frozen=True)
class SheetLayout:
    """One sheet of one template version."""

    sheet_no: int
    code_pos: int
    width: int
    fields: tuple[Field, ...]
    keep_columns: tuple[str, ...]
    catalogue: str
    target: str
    keep_bytes: tuple[int, ...] = ()
    code_rule: str = "header"
    derived: tuple[tuple[str, tuple[tuple[str, int], ...]], ...] = ()
    document_field: str | None = None
    document_required: bool = False

    @property
    def name(self) -> str:
        return SHEET_NAMES[self.sheet_no - 1]

    def columns(self) -> list[str]:
        return [f.name for f in self.fields] + [name for name, _ in self.derived]


@dataclass(frozen=True)
class Template:
    """A template version applies to stamps from ``from_stamp`` (inclusive)."""

    version: str
    from_stamp: str
    sheets: tuple[SheetLayout, ...] = field(default=())

    def sheet(self, sheet_no: int) -> SheetLayout | None:
        for s in self.sheets:
            if s.sheet_no == sheet_no:
                return s
        return None


def _q(name: str, pos: int) -> Field:
    return Field(name, "qty", pos)


def _t(name: str, pos: int) -> Field:
    return Field(name, "text", pos)


_CLOSING_FROM_PARTS = (
    ("closing_kg", (("opening_kg", 1), ("local_in_kg", 1), ("transfer_in_kg", 1),
                    ("out_kg", -1), ("expired_kg", -1))),
)

_V3_SHEETS = (
    SheetLayout(1, 1, 10,
                (Field("plot", "trimmed", 4), Field("harvest_date", "stamp_date"),
                 Field("picker", "trimmed", 6), _q("harvest_kg", 7), _q("residue_kg", 8),
                 _t("production_order_no", 9), _q("area", 10)),
                ("harvest_kg", "residue_kg"), PRODUCTS, HARVEST, keep_bytes=(4, 9)),
    SheetLayout(2, 0, 7,
                (_q("premium1_kg", 3), _q("premium2_kg", 4), _q("premium3_kg", 5),
                 _q("processed_kg", 6)),
                ("premium1_kg", "premium2_kg", "premium3_kg", "processed_kg"),
                PRODUCTS, MOVEMENTS),
    SheetLayout(3, 0, 5, (_q("processed_kg", 3), _q("residue_kg", 4)),
                ("processed_kg", "residue_kg"), PRODUCTS, MOVEMENTS),
    SheetLayout(4, 0, 9,
                (_q("opening_kg", 3), _q("local_in_kg", 4), _q("transfer_in_kg", 5),
                 _q("out_kg", 6), _q("expired_kg", 7)),
                ("opening_kg", "local_in_kg", "transfer_in_kg", "out_kg", "expired_kg",
                 "closing_kg"),
                PRODUCTS, MOVEMENTS, derived=_CLOSING_FROM_PARTS),
    SheetLayout(5, 1, 8,
                (_q("transfer_in_kg", 4), _q("transfer_loss_kg", 5), _t("origin", 6),
                 _t("transfer_no", 7)),
                ("transfer_in_kg", "transfer_loss_kg"), PRODUCTS, MOVEMENTS,
                document_field="transfer_no"),
    SheetLayout(6, 0, 8,
                (_q("opening_kg", 3), _q("local_in_kg", 4), _q("transfer_in_kg", 5),
                 _q("out_kg", 6), _q("closing_kg", 7)),
                ("opening_kg", "local_in_kg", "transfer_in_kg", "out_kg", "closing_kg"),
                PRODUCTS, MOVEMENTS),
    SheetLayout(7, 1, 8,
                (_q("transfer_in_kg", 4), _q("transfer_loss_kg", 5), _t("origin", 6),
                 _t("transfer_no", 7)),
                ("transfer_in_kg", "transfer_loss_kg"), PRODUCTS, MOVEMENTS,
                document_field="transfer_no"),
    SheetLayout(8, 0, 7,
                (_q("picked_out_kg", 3), _q("group_out_kg", 4), _q("transfer_out_kg", 5),
                 _q("out_kg", 6)),
                ("picked_out_kg", "group_out_kg", "transfer_out_kg", "out_kg"),
                PRODUCTS, MOVEMENTS),
    SheetLayout(9, 1, 11,
                (_q("vip_kg", 4), _t("vip_buyer", 5), _q("catering_kg", 6),
                 _t("catering_buyer", 7), _q("gift_kg", 8), _t("gift_buyer", 9),
                 _t("sales_order_no", 10)),
                ("vip_kg", "catering_kg", "gift_kg"), PRODUCTS, MOVEMENTS, keep_bytes=(10,)),
    SheetLayout(10, 1, 7,
                (_q("transfer_out_kg", 4), _t("destination", 5), _t("transfer_no", 6)),
                ("transfer_out_kg",), PRODUCTS, MOVEMENTS, document_field="transfer_no"),
    SheetLayout(11, 0, 6,
                (_q("direct_out_kg", 3), _q("transfer_out_kg", 4), _q("out_kg", 5)),
                ("direct_out_kg", "transfer_out_kg", "out_kg"), COMMERCIAL_PRODUCTS, MOVEMENTS),
    SheetLayout(12, 1, 7,
                (_q("transfer_out_kg", 4), _t("destination", 5), _t("transfer_no", 6)),
                ("transfer_out_kg",), COMMERCIAL_PRODUCTS, MOVEMENTS,
                document_field="transfer_no"),
    SheetLayout(13, 1, 6, (_q("direct_out_kg", 4), _t("sales_order_no", 5)),
                ("direct_out_kg",), COMMERCIAL_PRODUCTS, MOVEMENTS,
                document_field="sales_order_no"),
    SheetLayout(14, 0, 1,
                (_q("day1_kg", 3), _q("day2_kg", 4), _q("day3_kg", 5), _q("day4_kg", 6),
                 _q("day5_kg", 7), _q("month1_kg", 8)),
                ("day1_kg", "day2_kg", "day3_kg", "day4_kg", "day5_kg", "month1_kg"),
                NAMED_PRODUCTS, FORECAST, code_rule="numeric"),
)

# Current form: stamps from 2016-04-01 00h on.
TEMPLATE_V3 = Template("v3", "2016040100", _V3_SHEETS)


def _v2_sheet(s: SheetLayout) -> SheetLayout:
    if s.sheet_no == 1:
        return SheetLayout(1, 1, 10,
                           (Field("plot", "trimmed", 4), Field("harvest_date_text", "trimmed", 5),
                            Field("picker", "trimmed", 6), _q("harvest_kg", 7),
                            _q("residue_kg", 8), _t("production_order_no", 9)),
                           ("harvest_kg", "residue_kg"), PRODUCTS, HARVEST, keep_bytes=(4, 9))
    if s.sheet_no == 4:
        return SheetLayout(4, 0, 8,
                           (_q("opening_kg", 3), _q("local_in_kg", 4), _q("transfer_in_kg", 5),
                            _q("out_kg", 6), _q("closing_kg", 7)),
                           ("opening_kg", "local_in_kg", "transfer_in_kg", "out_kg", "closing_kg"),
                           PRODUCTS, MOVEMENTS)
    if s.sheet_no in (5, 7):
        return SheetLayout(s.sheet_no, 1, 7,
                           (_q("transfer_in_kg", 4), _t("origin", 5), _t("transfer_no", 6)),
                           ("transfer_in_kg",), PRODUCTS, MOVEMENTS,
                           document_field="transfer_no", document_required=s.sheet_no == 7)
    if s.sheet_no in (11, 12, 13):
        return SheetLayout(s.sheet_no, s.code_pos, s.width, s.fields, s.keep_columns, PRODUCTS,
                           MOVEMENTS, document_field=s.document_field)
    if s.sheet_no == 14:
        weekly = ("day1_kg", "mon_kg", "tue_kg", "wed_kg", "thu_kg", "fri_kg", "sat_kg",
                  "sun_kg", "week_kg", "month1_kg", "month2_kg", "month3_kg")
        return SheetLayout(14, 0, 15, tuple(_q(n, 3 + i) for i, n in enumerate(weekly)),
                           weekly, PRODUCTS, FORECAST, code_rule="numeric")
    return s


# Older form with a weekly forecast: stamps before 2016-04-01.
TEMPLATE_V2 = Template("v2", "", tuple(_v2_sheet(s) for s in _V3_SHEETS))

# Templates in force, newest first; a file uses the first whose from_stamp it reaches.
DEFAULT_TEMPLATES = (TEMPLATE_V3, TEMPLATE_V2)

# Every fact column a movement sheet can fill, in stored order.
MOVEMENT_QTY_COLUMNS = (
    "premium1_kg", "premium2_kg", "premium3_kg", "processed_kg", "residue_kg", "opening_kg",
    "local_in_kg", "transfer_in_kg", "out_kg", "expired_kg", "closing_kg", "transfer_loss_kg",
    "picked_out_kg", "group_out_kg", "transfer_out_kg", "direct_out_kg", "vip_kg",
    "catering_kg", "gift_kg",
)
MOVEMENT_TEXT_COLUMNS = (
    "origin", "destination", "transfer_no", "sales_order_no", "vip_buyer", "catering_buyer",
    "gift_buyer",
)
FORECAST_QTY_COLUMNS = (
    "day1_kg", "day2_kg", "day3_kg", "day4_kg", "day5_kg", "mon_kg", "tue_kg", "wed_kg",
    "thu_kg", "fri_kg", "sat_kg", "sun_kg", "week_kg", "month1_kg", "month2_kg", "month3_kg",
)
HARVEST_COLUMNS = (
    "plot", "harvest_date", "harvest_date_text", "picker", "harvest_kg", "residue_kg",
    "production_order_no", "area",
)


def _v1_sheet(s: SheetLayout) -> SheetLayout | None:
    """The first form: 13 sheets; sheets 2-12 skip only rows with an empty code."""
    if s.sheet_no == 13:
        return None
    if s.sheet_no == 1:
        return SheetLayout(1, 1, 10,
                           (Field("plot", "trimmed", 5), Field("harvest_date_text", "trimmed", 6),
                            Field("picker", "trimmed", 7), _q("harvest_kg", 8), _q("residue_kg", 9)),
                           ("harvest_kg", "residue_kg"), PRODUCTS, HARVEST)
    if s.sheet_no == 14:
        return TEMPLATE_V2.sheet(14)
    if s.sheet_no in (5, 7):
        layout = SheetLayout(s.sheet_no, 1, 6, (_q("transfer_in_kg", 4), _t("origin", 5)),
                             ("transfer_in_kg",), PRODUCTS, MOVEMENTS)
    elif s.sheet_no == 9:
        layout = SheetLayout(9, 1, 10,
                             (_q("vip_kg", 4), _t("vip_buyer", 5), _q("catering_kg", 6),
                              _t("catering_buyer", 7), _q("gift_kg", 8), _t("gift_buyer", 9)),
                             ("vip_kg", "catering_kg", "gift_kg"), PRODUCTS, MOVEMENTS)
    elif s.sheet_no in (10, 12):
        layout = SheetLayout(s.sheet_no, 1, 6, (_q("transfer_out_kg", 4), _t("destination", 5)),
                             ("transfer_out_kg",), PRODUCTS, MOVEMENTS)
    else:
        layout = TEMPLATE_V2.sheet(s.sheet_no)
    return SheetLayout(layout.sheet_no, layout.code_pos, layout.width, layout.fields,
                       layout.keep_columns, PRODUCTS, layout.target, layout.keep_bytes,
                       "nonempty", layout.derived, None, False)


# The first form (13 sheets, weekly forecast).  Files carry no version mark, so callers pass ``(TEMPLATE_V1,)`` for workbooks they know are v1.
TEMPLATE_V1 = Template("v1", "", tuple(x for x in (_v1_sheet(s) for s in _V3_SHEETS) if x))
