"""Reference SQL (DuckDB dialect) for the listing, decoding and loader jobs.

The sheet layouts are restated here as plain SQL expressions over the
1-based ``cells`` lists, independently of ``cropbook.templates``, so the
tests compare two separate statements of the same rules.
"""

from __future__ import annotations

_NAME = "regexp_extract(path, '[^/]*$')"
_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"


def _stamp(n: str) -> str:
    return f"CASE WHEN instr({n}, '每') > 10 THEN substr({n}, instr({n}, '每') - 10, 10) END"


def _farm(n: str) -> str:
    return f"CASE WHEN instr({n}, '每') > 10 THEN replace(substr({n}, 1, instr({n}, '每') - 11), '农场', '') END"


def _valid(s: str) -> str:
    return (f"coalesce(regexp_full_match({s}, '[0-9]{{10}}') "
            f"AND try_strptime({s}, '%Y%m%d%H') IS NOT NULL, false)")


def _date(s: str) -> str:
    d = f"substr({s}, 1, 8)"
    return f"CASE WHEN regexp_full_match({d}, '[0-9]{{8}}') THEN CAST(try_strptime({d}, '%Y%m%d') AS DATE) END"


def qty(s: str) -> str:
    """Cell text to kilograms truncated at 3 decimals; bad text 0."""
    t = f"trim({s})"
    plain = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'"
    expo = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
    cut = rf"regexp_extract({t}, '^([+-]?[0-9]*\.?[0-9]{{0,3}})', 1)"
    wide = f"TRY_CAST({t} AS DECIMAL(38,20))"
    from_exp = (f"TRY_CAST(CAST(CAST(trunc({wide} * 1000) AS HUGEINT) AS DECIMAL(38,0)) "
                f"* CAST(0.001 AS DECIMAL(4,3)) AS DECIMAL(18,3))")
    return (f"coalesce(CASE WHEN regexp_full_match({t}, {plain}) THEN TRY_CAST({cut} AS DECIMAL(18,3)) "
            f"WHEN regexp_full_match({t}, {expo}) THEN {from_exp} END, CAST(0 AS DECIMAL(18,3)))")


def qty_compat(s: str) -> str:
    piece = f"trim(substr({s}, 1, instr(trim({s}), '.') + 3))"
    expo = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
    return (f"coalesce(CASE WHEN regexp_full_match({piece}, {expo}) "
            f"THEN TRY_CAST(TRY_CAST({piece} AS DECIMAL(38,20)) AS DECIMAL(18,3)) END, "
            f"CAST(0 AS DECIMAL(18,3)))")


def _trimmed(s: str) -> str:
    return f"trim({s}, {_WS})"


def _bytes(s: str) -> str:
    return f"coalesce(octet_length(encode({s})), 0)"


CLASSIFIED_SQL = f"""
SELECT path, file_name, modified_at, {_stamp('file_name')} AS stamp, {_farm('file_name')} AS farm,
  CASE WHEN NOT suffix(file_name, 'xls') THEN 'wrong extension'
       WHEN NOT contains(file_name, '每日采收表') THEN 'wrong report type'
       WHEN NOT {_valid(_stamp('file_name'))} THEN 'bad stamp'
       WHEN lower(file_name) IN (SELECT lower(file_name) FROM file_ledger WHERE file_name IS NOT NULL)
         THEN 'already loaded'
       ELSE 'accepted' END AS status
FROM (SELECT path, {_NAME} AS file_name, modified_at FROM landing_files)
"""

SCAN_WORKBOOK_FILES_SQL = f"SELECT path, {_NAME} AS file_name, modified_at, size_bytes FROM landing_files"

CLASSIFY_FILES_SQL = f"SELECT path, file_name, status FROM ({CLASSIFIED_SQL})"

FILTER_CURRENT_MONTH_SQL = """
SELECT path, modified_at FROM landing_files
WHERE month(timezone('UTC', modified_at)) = 4
"""

ANTI_JOIN_LOADED_FILES_SQL = f"""
SELECT path, {_NAME} AS file_name FROM landing_files
WHERE lower({_NAME}) NOT IN (SELECT lower(file_name) FROM file_ledger WHERE file_name IS NOT NULL)
"""

PARSE_FILE_STAMP_SQL = f"""
SELECT path, file_name, {_stamp('file_name')} AS stamp
FROM (SELECT path, {_NAME} AS file_name FROM landing_files)
"""

PARSE_FARM_SQL = f"""
SELECT path, {_farm('file_name')} AS farm
FROM (SELECT path, {_NAME} AS file_name FROM landing_files) WHERE {_stamp('file_name')} IS NOT NULL
"""

IS_VALID_STAMP_SQL = f"SELECT path, stamp, {_valid('stamp')} AS valid FROM ({PARSE_FILE_STAMP_SQL})"

STAMP_TO_DATE_SQL = f"""
SELECT stamp, {_date('stamp')} AS report_date FROM (
  SELECT stamp FROM file_ledger UNION
  SELECT stamp FROM ({PARSE_FILE_STAMP_SQL}) WHERE stamp IS NOT NULL)
"""

SELECT_SHEET_SQL = "SELECT path, row_no, cells FROM sheet_cells WHERE sheet_name = '表2.1毛菜采摘表'"

PROJECT_BY_TEMPLATE_SQL = """
SELECT path, row_no, cells[2] AS code_cell, cells[5] AS plot_cell, cells[6] AS date_cell,
       cells[7] AS picker_cell, cells[8] AS harvest_cell, cells[9] AS residue_cell,
       cells[10] AS order_cell, cells[11] AS area_cell
FROM sheet_cells WHERE sheet_name = '表2.1毛菜采摘表'
"""

# Sheet number, exact name and 1-based position of the code cell.
SHEETS = [
    (1, "表2.1毛菜采摘表", 2), (2, "表2.2精品菜加工表", 1), (3, "表2.3商品菜加工表", 1),
    (4, "表2.4精品菜总库存表", 1), (5, "表2.4.1精品菜调拨入库表", 2), (6, "表2.5商品菜总库存表", 1),
    (7, "表2.5.1商品菜调拨入库表", 2), (8, "表2.6精品菜出库表", 1), (9, "表2.6.1精品菜团购出库表", 2),
    (10, "表2.6.2精品菜调拨出库表", 2), (11, "表2.7商品菜出库表", 1), (12, "表2.7.1商品菜调拨出库表", 2),
    (13, "表2.7.2当日商品菜出库表", 2), (14, "表2.8预计出菜表", 1),
]
_SHEET_NO = "CASE sheet_name " + " ".join(f"WHEN '{n}' THEN {i}" for i, n, _ in SHEETS) + " END"
_CODE = "substr(CASE sheet_name " + " ".join(f"WHEN '{n}' THEN cells[{p}]" for _, n, p in SHEETS) + " END, 1, 4)"
_KNOWN = "sheet_name IN (" + ", ".join(f"'{n}'" for _, n, _ in SHEETS) + ")"

EXTRACT_PRODUCT_CODE_SQL = f"SELECT path, sheet_name, row_no, {_CODE} AS product_code FROM sheet_cells WHERE {_KNOWN}"

_HEADER_OK = "(product_code IS NOT NULL AND product_code <> '' AND NOT contains(product_code, '品'))"
_NUMERIC_OK = "coalesce(regexp_full_match(trim(product_code), '[+-]?[0-9]+'), false)"

FILTER_HEADER_ROWS_SQL = f"""
SELECT * FROM ({EXTRACT_PRODUCT_CODE_SQL}) WHERE sheet_name <> '表2.8预计出菜表' AND {_HEADER_OK}
"""

FILTER_NUMERIC_CODE_SQL = f"""
SELECT path, row_no, product_code FROM (
  SELECT path, row_no, substr(cells[1], 1, 4) AS product_code FROM sheet_cells
  WHERE sheet_name = '表2.8预计出菜表') WHERE {_NUMERIC_OK}
"""

PARSE_QUANTITY_SQL = f"SELECT cell_text, {qty('cell_text')} AS value FROM (SELECT DISTINCT unnest(cells) AS cell_text FROM sheet_cells)"
PARSE_QUANTITY_COMPAT_SQL = f"SELECT cell_text, {qty_compat('cell_text')} AS value FROM (SELECT DISTINCT unnest(cells) AS cell_text FROM sheet_cells)"

NORMALIZE_CELLS_SQL = """
SELECT path, sheet_name, row_no, string_split(array_to_string(cells, ','), ',') AS cells
FROM sheet_cells WHERE cells IS NOT NULL
"""

TRIM_TEXT_SQL = f"""
SELECT path, row_no, {_trimmed('cells[5]')} AS plot, {_trimmed('cells[7]')} AS picker
FROM sheet_cells WHERE sheet_name = '表2.1毛菜采摘表' AND len(cells) >= 7
"""

_WELL_NAMED = f"SELECT * FROM ({CLASSIFIED_SQL}) WHERE status IN ('already loaded', 'accepted')"
_READABLE = f"""
SELECT * FROM ({_WELL_NAMED})
WHERE path NOT IN (SELECT path FROM sheet_cells WHERE error IS NOT NULL)
"""

ATTACH_LINEAGE_SQL = f"""
SELECT r.path, r.sheet_name, r.row_no, f.file_name, f.stamp, f.farm, {_SHEET_NO} AS sheet_no
FROM sheet_cells r JOIN ({_WELL_NAMED}) f ON r.path = f.path WHERE r.sheet_name IS NOT NULL
"""


def _cell(pos0: int) -> str:
    return f"cells[{pos0 + 1}]"


# Current layouts: sheet -> (width, code cell, fields, keep quantities, keep byte cells,
# catalogue).  Fields: (column, kind, 0-based cell); kinds q = quantity, t = text,
# w = trimmed text, d = the stamp's date, c = closing from its parts.
V3 = {
    1: (10, 1, [("plot", "w", 4), ("harvest_date", "d", None), ("picker", "w", 6),
                ("harvest_kg", "q", 7), ("residue_kg", "q", 8), ("production_order_no", "t", 9),
                ("area", "q", 10)], ["harvest_kg", "residue_kg"], [4, 9], "products"),
    2: (7, 0, [("premium1_kg", "q", 3), ("premium2_kg", "q", 4), ("premium3_kg", "q", 5),
               ("processed_kg", "q", 6)], ["premium1_kg", "premium2_kg", "premium3_kg", "processed_kg"], [], "products"),
    3: (5, 0, [("processed_kg", "q", 3), ("residue_kg", "q", 4)], ["processed_kg", "residue_kg"], [], "products"),
    4: (9, 0, [("opening_kg", "q", 3), ("local_in_kg", "q", 4), ("transfer_in_kg", "q", 5),
               ("out_kg", "q", 6), ("expired_kg", "q", 7), ("closing_kg", "c", None)],
        ["opening_kg", "local_in_kg", "transfer_in_kg", "opening_kg", "local_in_kg", "transfer_in_kg"], [], "products"),
    5: (8, 1, [("transfer_in_kg", "q", 4), ("transfer_loss_kg", "q", 5), ("origin", "t", 6),
               ("transfer_no", "t", 7)], ["transfer_in_kg", "transfer_loss_kg"], [], "products"),
    6: (8, 0, [("opening_kg", "q", 3), ("local_in_kg", "q", 4), ("transfer_in_kg", "q", 5),
               ("out_kg", "q", 6), ("closing_kg", "q", 7)],
        ["opening_kg", "local_in_kg", "transfer_in_kg", "out_kg", "closing_kg"], [], "products"),
    7: (8, 1, [("transfer_in_kg", "q", 4), ("transfer_loss_kg", "q", 5), ("origin", "t", 6),
               ("transfer_no", "t", 7)], ["transfer_in_kg", "transfer_loss_kg"], [], "products"),
    8: (7, 0, [("picked_out_kg", "q", 3), ("group_out_kg", "q", 4), ("transfer_out_kg", "q", 5),
               ("out_kg", "q", 6)], ["picked_out_kg", "group_out_kg", "transfer_out_kg", "out_kg"], [], "products"),
    9: (11, 1, [("vip_kg", "q", 4), ("vip_buyer", "t", 5), ("catering_kg", "q", 6),
                ("catering_buyer", "t", 7), ("gift_kg", "q", 8), ("gift_buyer", "t", 9),
                ("sales_order_no", "t", 10)], ["vip_kg", "catering_kg", "gift_kg"], [10], "products"),
    10: (7, 1, [("transfer_out_kg", "q", 4), ("destination", "t", 5), ("transfer_no", "t", 6)],
         ["transfer_out_kg"], [], "products"),
    11: (6, 0, [("direct_out_kg", "q", 3), ("transfer_out_kg", "q", 4), ("out_kg", "q", 5)],
         ["direct_out_kg", "transfer_out_kg", "out_kg"], [], "commercial_products"),
    12: (7, 1, [("transfer_out_kg", "q", 4), ("destination", "t", 5), ("transfer_no", "t", 6)],
         ["transfer_out_kg"], [], "commercial_products"),
    13: (6, 1, [("direct_out_kg", "q", 4), ("sales_order_no", "t", 5)], ["direct_out_kg"], [],
         "commercial_products"),
    14: (1, 0, [("day1_kg", "q", 3), ("day2_kg", "q", 4), ("day3_kg", "q", 5), ("day4_kg", "q", 6),
                ("day5_kg", "q", 7), ("month1_kg", "q", 8)],
         ["day1_kg", "day2_kg", "day3_kg", "day4_kg", "day5_kg", "month1_kg"], [], "named"),
}

_WEEKLY = ["day1_kg", "mon_kg", "tue_kg", "wed_kg", "thu_kg", "fri_kg", "sat_kg", "sun_kg",
           "week_kg", "month1_kg", "month2_kg", "month3_kg"]

# Older layouts: only the sheets that differ from the current ones.
V2 = {
    1: (10, 1, [("plot", "w", 4), ("harvest_date_text", "w", 5), ("picker", "w", 6),
                ("harvest_kg", "q", 7), ("residue_kg", "q", 8), ("production_order_no", "t", 9)],
        ["harvest_kg", "residue_kg"], [4, 9], "products"),
    4: (8, 0, [("opening_kg", "q", 3), ("local_in_kg", "q", 4), ("transfer_in_kg", "q", 5),
               ("out_kg", "q", 6), ("closing_kg", "q", 7)],
        ["opening_kg", "local_in_kg", "transfer_in_kg", "out_kg", "closing_kg"], [], "products"),
    5: (7, 1, [("transfer_in_kg", "q", 4), ("origin", "t", 5), ("transfer_no", "t", 6)],
        ["transfer_in_kg"], [], "products"),
    7: (7, 1, [("transfer_in_kg", "q", 4), ("origin", "t", 5), ("transfer_no", "t", 6)],
        ["transfer_in_kg"], [], "products"),
    11: (6, 0, V3[11][2], V3[11][3], [], "products"),
    12: (7, 1, V3[12][2], V3[12][3], [], "products"),
    13: (6, 1, V3[13][2], V3[13][3], [], "products"),
    14: (15, 0, [(n, "q", 3 + i) for i, n in enumerate(_WEEKLY)], _WEEKLY, [], "products"),
}


def _layout(version: str, sheet: int):
    if version == "v2":
        return V2.get(sheet, V3[sheet])
    return V3[sheet]


def _field_sql(name: str, kind: str, pos) -> str:
    if kind == "q":
        return f"{qty(_cell(pos))} AS {name}"
    if kind == "t":
        return f"{_cell(pos)} AS {name}"
    if kind == "w":
        return f"{_trimmed(_cell(pos))} AS {name}"
    if kind == "d":
        return f"{_date('f.stamp')} AS {name}"
    raise ValueError(kind)


def parsed_sheet_sql(version: str, sheet: int, files_sql: str = _READABLE) -> str:
    """Typed rows of one sheet and layout with its test flags, before any catalogue check."""
    width, code_pos, fields, keep, byte_cells, _ = _layout(version, sheet)
    name = SHEETS[sheet - 1][1]
    cols = [_field_sql(n, k, p) for n, k, p in fields if k != "c"]
    stamp_cond = "f.stamp >= '2016040100'" if version == "v3" else "f.stamp < '2016040100'"
    inner = f"""
      SELECT r.path, r.row_no, r.sheet_name, r.cells, f.file_name, f.stamp, f.farm,
             substr({_cell(code_pos)}, 1, 4) AS product_code, {sheet} AS sheet_no,
             len(r.cells) >= {width} AS width_ok, {", ".join(cols)}
      FROM sheet_cells r JOIN ({files_sql}) f ON r.path = f.path
      WHERE r.sheet_name = '{name}' AND {stamp_cond}"""
    derived = ""
    if any(k == "c" for _, k, _ in fields):
        derived = (", CAST(opening_kg + local_in_kg + transfer_in_kg - out_kg - expired_kg "
                   "AS DECIMAL(18,3)) AS closing_kg")
    keep_terms = keep + [_bytes(_cell(p)) for p in byte_cells]
    code_ok = _NUMERIC_OK if sheet == 14 else _HEADER_OK
    doc_ok = ""
    if version == "v2" and sheet == 7:
        doc_ok = " AND coalesce(length(transfer_no) > 0, false)"
    return f"""
    SELECT *, {code_ok} AS code_ok, ({" + ".join(keep_terms)}) > 0{doc_ok} AS keep_ok
    FROM (SELECT *{derived} FROM ({inner}))"""


def _catalogue_sql(catalogue: str) -> str:
    if catalogue == "named":
        return ("SELECT p.product_code, p.product_name, c.category_name FROM products p "
                "JOIN categories c ON p.category_id = c.category_id")
    return f"SELECT product_code FROM {catalogue}"


def loader_sql(version: str, sheet: int, columns: list[str]) -> str:
    """Rows of one sheet that pass width, code and keep tests and the catalogue check."""
    catalogue = _layout(version, sheet)[5]
    base = f"SELECT * FROM ({parsed_sheet_sql(version, sheet)}) WHERE width_ok AND code_ok AND keep_ok"
    if catalogue == "named":
        return f"""
        SELECT {", ".join(columns)} FROM ({base}) x
        JOIN ({_catalogue_sql("named")}) n USING (product_code)"""
    return f"""
    SELECT {", ".join(columns)} FROM ({base}) x
    WHERE product_code IN ({_catalogue_sql(catalogue)})"""


def _columns(version: str, sheet: int, with_sheet_no: bool) -> list[str]:
    cols = ["path", "row_no", "file_name", "stamp", "farm", "product_code"]
    if with_sheet_no:
        cols.append("sheet_no")
    if _layout(version, sheet)[5] == "named":
        cols += ["product_name", "category_name"]
    return cols + [n for n, _, _ in _layout(version, sheet)[2]]


LOADER_SQL = {
    "load_harvest": loader_sql("v3", 1, _columns("v3", 1, False)),
    "load_premium_processing": loader_sql("v3", 2, _columns("v3", 2, True)),
    "load_commercial_processing": loader_sql("v3", 3, _columns("v3", 3, True)),
    "load_premium_stock": loader_sql("v3", 4, _columns("v3", 4, True)),
    "load_premium_transfer_in": loader_sql("v3", 5, _columns("v3", 5, True)),
    "load_commercial_stock": loader_sql("v3", 6, _columns("v3", 6, True)),
    "load_commercial_transfer_in": loader_sql("v3", 7, _columns("v3", 7, True)),
    "load_premium_outbound": loader_sql("v3", 8, _columns("v3", 8, True)),
    "load_premium_group_sales": loader_sql("v3", 9, _columns("v3", 9, True)),
    "load_premium_transfer_out": loader_sql("v3", 10, _columns("v3", 10, True)),
    "load_commercial_outbound": loader_sql("v3", 11, _columns("v3", 11, True)),
    "load_commercial_transfer_out": loader_sql("v3", 12, _columns("v3", 12, True)),
    "load_commercial_sales": loader_sql("v3", 13, _columns("v3", 13, True)),
    "load_forecast": loader_sql("v3", 14, _columns("v3", 14, False)),
    "load_weekly_forecast": loader_sql("v2", 14, _columns("v2", 14, False)),
}

FILTER_ACTIVE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT path, sheet_name, row_no FROM ({parsed_sheet_sql('v3', s)}) WHERE code_ok AND keep_ok"
    for s in range(1, 15))


def _active_coded(sheets) -> str:
    return " UNION ALL ".join(
        f"SELECT path, sheet_name, row_no, product_code FROM ({parsed_sheet_sql('v3', s)}) "
        f"WHERE code_ok AND keep_ok" for s in sheets)


SEMI_JOIN_PRODUCTS_SQL = f"""
SELECT * FROM ({_active_coded(range(1, 11))})
WHERE product_code IN (SELECT product_code FROM products)
"""

SEMI_JOIN_COMMERCIAL_PRODUCTS_SQL = f"""
SELECT * FROM ({_active_coded((11, 12, 13))})
WHERE product_code IN (SELECT product_code FROM commercial_products)
"""

LOOKUP_PRODUCT_NAMES_SQL = f"""
SELECT c.product_code, n.product_name, n.category_name, n.product_code IS NOT NULL AS matched
FROM (SELECT DISTINCT product_code FROM ({FILTER_NUMERIC_CODE_SQL})) c
LEFT JOIN ({_catalogue_sql("named")}) n ON n.product_code = c.product_code
"""

LOAD_FORECAST_COMPAT_SQL = f"""
SELECT * FROM ({LOADER_SQL["load_forecast"]}) l
WHERE l.path NOT IN (
  SELECT path FROM ({parsed_sheet_sql('v3', 14)})
  WHERE code_ok AND product_code NOT IN (SELECT product_code FROM ({_catalogue_sql("named")})))
"""

DERIVE_CLOSING_STOCK_SQL = f"""
SELECT path, row_no, closing_kg, {qty('cells[9]')} AS typed_closing_kg FROM (
  SELECT * FROM ({parsed_sheet_sql('v3', 4)}) WHERE width_ok AND code_ok AND keep_ok
  AND product_code IN (SELECT product_code FROM products))
"""

FILTER_REQUIRED_DOCUMENT_SQL = " UNION ALL ".join(
    f"SELECT path, sheet_no, row_no, {doc} AS document_no FROM ({LOADER_SQL[name]}) WHERE length({doc}) > 0"
    for name, doc in [("load_premium_transfer_in", "transfer_no"),
                      ("load_commercial_transfer_in", "transfer_no"),
                      ("load_premium_transfer_out", "transfer_no"),
                      ("load_commercial_transfer_out", "transfer_no"),
                      ("load_commercial_sales", "sales_order_no")])

_MOVEMENT_QTY = ["premium1_kg", "premium2_kg", "premium3_kg", "processed_kg", "residue_kg",
                 "opening_kg", "local_in_kg", "transfer_in_kg", "out_kg", "expired_kg", "closing_kg",
                 "transfer_loss_kg", "picked_out_kg", "group_out_kg", "transfer_out_kg",
                 "direct_out_kg", "vip_kg", "catering_kg", "gift_kg"]
_MOVEMENT_TEXT = ["origin", "destination", "transfer_no", "sales_order_no", "vip_buyer",
                  "catering_buyer", "gift_buyer"]


def _sparse(version: str, sheet: int, wanted: list[str], types: dict[str, str]) -> str:
    have = {n for n, _, _ in _layout(version, sheet)[2]}
    cols = [c if c in have else f"CAST(NULL AS {types.get(c, 'DECIMAL(18,3)')}) AS {c}" for c in wanted]
    return ", ".join(cols)


_TEXT_TYPES = {c: "VARCHAR" for c in _MOVEMENT_TEXT}

UNION_MOVEMENTS_SQL = " UNION ALL ".join(
    f"SELECT path, row_no, sheet_no, file_name, stamp, farm, product_code, "
    f"{_sparse('v3', s, _MOVEMENT_QTY + _MOVEMENT_TEXT, _TEXT_TYPES)} "
    f"FROM ({loader_sql('v3', s, ['*'])})"
    for s in range(2, 14))


def _narrow_sql(files_sql: str) -> str:
    parts = []
    for version in ("v3", "v2"):
        for s in range(1, 15):
            width = _layout(version, s)[0]
            cond = "f.stamp >= '2016040100'" if version == "v3" else "f.stamp < '2016040100'"
            parts.append(f"""
            SELECT DISTINCT r.path, r.sheet_name FROM sheet_cells r JOIN ({files_sql}) f ON r.path = f.path
            WHERE r.sheet_name = '{SHEETS[s - 1][1]}' AND {cond} AND len(r.cells) < {width}""")
    return " UNION ALL ".join(parts)


ISOLATE_SHEET_ERRORS_SQL = f"""
SELECT path, CAST(NULL AS VARCHAR) AS sheet_name, 'unreadable' AS reason FROM ({_WELL_NAMED})
WHERE path IN (SELECT path FROM sheet_cells WHERE error IS NOT NULL)
UNION ALL
SELECT path, sheet_name, 'too narrow' AS reason FROM ({_narrow_sql(_WELL_NAMED)})
"""


def _counts_sql(files_sql: str, versions=("v3", "v2")) -> str:
    """Per file: loaded harvest, movement and forecast rows and rejects."""
    parts = []
    for version in versions:
        for s in range(1, 15):
            catalogue = _layout(version, s)[5]
            table = "h" if s == 1 else ("f" if s == 14 else "m")
            cat = _catalogue_sql(catalogue)
            parts.append(f"""
            SELECT path, '{table}' AS t, product_code IN (SELECT product_code FROM ({cat})) AS known
            FROM ({parsed_sheet_sql(version, s, files_sql)}) WHERE width_ok AND code_ok AND keep_ok""")
    facts = " UNION ALL ".join(parts)
    return f"""
    WITH facts AS ({facts}), narrow AS ({_narrow_sql(files_sql)})
    SELECT l.path,
      CAST((SELECT count(*) FROM facts x WHERE x.path = l.path AND known AND t = 'h') AS BIGINT) AS harvest_rows,
      CAST((SELECT count(*) FROM facts x WHERE x.path = l.path AND known AND t = 'm') AS BIGINT) AS movement_rows,
      CAST((SELECT count(*) FROM facts x WHERE x.path = l.path AND known AND t = 'f') AS BIGINT) AS forecast_rows,
      CAST((SELECT count(*) FROM facts x WHERE x.path = l.path AND NOT known)
         + (SELECT count(*) FROM narrow n WHERE n.path = l.path) AS BIGINT) AS rejected_rows
    FROM ({files_sql}) l"""


LOAD_LEGACY_TEMPLATES_SQL = _counts_sql(f"SELECT * FROM ({_READABLE}) WHERE stamp < '2016040100'", ("v2",))

# Files an ingest loads: accepted, readable, the earliest of their name.
FILES_TO_LOAD_SQL = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY lower(file_name) ORDER BY modified_at, path) AS k
  FROM ({CLASSIFIED_SQL})
  WHERE status = 'accepted' AND path NOT IN (SELECT path FROM sheet_cells WHERE error IS NOT NULL))
WHERE k = 1
"""

INGEST_COUNTS_SQL = f"""
SELECT l.path, l.file_name, l.stamp, l.farm, c.harvest_rows, c.movement_rows, c.forecast_rows,
       c.rejected_rows
FROM ({FILES_TO_LOAD_SQL}) l JOIN ({_counts_sql(FILES_TO_LOAD_SQL)}) c ON c.path = l.path
"""

BUILD_FILE_LEDGER_SQL = f"SELECT stamp, farm, file_name FROM ({FILES_TO_LOAD_SQL})"

VALIDATE_WORKBOOKS_DRY_RUN_SQL = f"""
SELECT c.path,
  CASE WHEN c.status <> 'accepted' THEN c.status
       WHEN c.path IN (SELECT path FROM sheet_cells WHERE error IS NOT NULL) THEN 'unreadable'
       WHEN n.path IS NOT NULL THEN 'accepted' ELSE 'duplicate name' END AS status,
  coalesce(n.harvest_rows, 0)::BIGINT AS harvest_rows, coalesce(n.movement_rows, 0)::BIGINT AS movement_rows,
  coalesce(n.forecast_rows, 0)::BIGINT AS forecast_rows, coalesce(n.rejected_rows, 0)::BIGINT AS rejected_rows
FROM ({CLASSIFIED_SQL}) c LEFT JOIN ({INGEST_COUNTS_SQL}) n ON n.path = c.path
"""

COLLECT_REJECTS_SQL = f"""
WITH loaded AS ({FILES_TO_LOAD_SQL})
SELECT path, CAST(NULL AS VARCHAR) AS sheet_name, CAST(NULL AS INTEGER) AS row_no, 'unreadable' AS reason
FROM ({CLASSIFIED_SQL}) WHERE status = 'accepted'
  AND path IN (SELECT path FROM sheet_cells WHERE error IS NOT NULL)
UNION ALL
SELECT path, sheet_name, CAST(NULL AS INTEGER), 'too narrow' FROM ({_narrow_sql(FILES_TO_LOAD_SQL)})
UNION ALL
""" + " UNION ALL ".join(
    f"""SELECT path, sheet_name, row_no, 'unknown product' FROM ({parsed_sheet_sql(v, s, FILES_TO_LOAD_SQL)})
    WHERE width_ok AND code_ok AND keep_ok
      AND product_code NOT IN (SELECT product_code FROM ({_catalogue_sql(_layout(v, s)[5])}))"""
    for v in ("v3", "v2") for s in range(1, 15))


def _file_id(name: str) -> str:
    h = f"sha256(CAST(to_json(['file', {name}]) AS VARCHAR))"
    return (f"substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-' || substr({h}, 13, 4) || '-' "
            f"|| substr({h}, 17, 4) || '-' || substr({h}, 21, 12)")


INGEST_WORKBOOKS_SQL = f"""
SELECT path, file_name, stamp, farm, {_file_id('file_name')} AS file_id, harvest_rows, movement_rows,
       forecast_rows, rejected_rows
FROM ({INGEST_COUNTS_SQL})
"""

BUILD_FILE_LEDGER_FULL_SQL = f"""
SELECT {_file_id('file_name')} AS file_id, stamp, farm, file_name FROM ({FILES_TO_LOAD_SQL})
"""

SINK_APPEND_TABLES_SQL = f"""
WITH c AS ({INGEST_COUNTS_SQL}),
t AS (
  SELECT 'file_ledger' AS table_name, (SELECT count(*) FROM file_ledger) AS rows_before,
         (SELECT count(*) FROM c) AS rows_added
  UNION ALL SELECT 'harvest_lines', (SELECT count(*) FROM harvest_lines), (SELECT sum(harvest_rows) FROM c)
  UNION ALL SELECT 'movement_lines', (SELECT count(*) FROM movement_lines), (SELECT sum(movement_rows) FROM c)
  UNION ALL SELECT 'forecast_lines', (SELECT count(*) FROM forecast_lines), (SELECT sum(forecast_rows) FROM c)
  UNION ALL SELECT 'rejects', 0, (SELECT sum(rejected_rows) FROM c)
)
SELECT table_name, CAST(rows_before AS BIGINT) AS rows_before, CAST(rows_added AS BIGINT) AS rows_added,
       CAST(rows_before + rows_added AS BIGINT) AS rows_after
FROM t
"""
