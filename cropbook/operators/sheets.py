"""Sheet rows to typed facts, driven by the layouts in ``cropbook.templates``.

All sheets of all template versions are loaded in one pass: each layout
becomes one branch of a CASE expression per output column, so the decoded
rows are scanned once, every quantity is parsed once, and the catalogue
check is a single join against one small look-up table.  The per-sheet
loaders are filters of this one result.

Input ``sheet_rows`` has the decoded-workbook schema
``path, sheet_name, row_no, cells ARRAY<STRING>, error``.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropbook import templates as T
from cropbook.functions import cells as C
from cropbook.functions import ids, names
from cropbook.operators.catalog import broadcast_if_small

QTY_TYPE = "decimal(18,3)"


def sheet_no_of(sheet_name: Column | str) -> Column:
    """Sheet number 1-14 from the exact sheet name; null for other sheets."""
    sheet_name = F.col(sheet_name) if isinstance(sheet_name, str) else sheet_name
    expr = None
    for i, name in enumerate(T.SHEET_NAMES, start=1):
        expr = F.when(sheet_name == name, F.lit(i)) if expr is None else expr.when(sheet_name == name, F.lit(i))
    return expr


def version_of(stamp: Column | str, templates: tuple[T.Template, ...] = T.DEFAULT_TEMPLATES) -> Column:
    """Template version of a stamp: the first template whose start it reaches."""
    stamp = F.col(stamp) if isinstance(stamp, str) else stamp
    ordered = sorted(templates, key=lambda t: t.from_stamp, reverse=True)
    expr = None
    for t in ordered:
        cond = stamp >= F.lit(t.from_stamp)
        expr = F.when(cond, F.lit(t.version)) if expr is None else expr.when(cond, F.lit(t.version))
    return expr


def _layouts(templates: tuple[T.Template, ...]) -> Iterable[tuple[T.Template, T.SheetLayout]]:
    for t in templates:
        for s in t.sheets:
            yield t, s


def _field_kinds(templates) -> dict[str, str]:
    """Kind of every output column; a column has one kind in every layout."""
    kinds: dict[str, str] = {}
    for _, s in _layouts(templates):
        for f in s.fields:
            if kinds.setdefault(f.name, f.kind) != f.kind:
                raise ValueError(f"column {f.name} has two kinds")
        for name, _ in s.derived:
            kinds.setdefault(name, "qty")
    return kinds


def _keep_terms(s: T.SheetLayout) -> list[tuple[int, int]]:
    """The keep sum as (cell position, weight) pairs, derived columns expanded.

    For the current premium stock sheet the six kept values reduce to twice
    the opening, local and transfer-in cells: out and expiry cancel.
    """
    positions = {f.name: f.pos for f in s.fields if f.kind == "qty"}
    derived = dict(s.derived)
    weights: dict[int, int] = {}
    for name in s.keep_columns:
        terms = derived.get(name, ((name, 1),))
        for col, sign in terms:
            weights[positions[col]] = weights.get(positions[col], 0) + sign
    return sorted((p, w) for p, w in weights.items() if w != 0)


def _keep_slots(templates) -> int:
    return max(len(_keep_terms(s)) for _, s in _layouts(templates))


def layout_table(spark, templates: tuple[T.Template, ...] = T.DEFAULT_TEMPLATES,
                 require_documents: bool = False) -> DataFrame:
    """The templates as a small table, one row per (version, sheet_no).

    For each output column ``c`` it holds ``pos_c`` (its cell, null if the
    layout lacks it) and ``has_c``; it also holds the code cell, width,
    catalogue, target table and code rule, the keep sum as weighted cell
    positions (``keep_pos_i``, ``keep_w_i``), up to two text cells whose byte
    lengths count in the keep sum, whether closing stock is derived and which
    document number must be non-empty.
    """
    kinds = _field_kinds(templates)
    slots = _keep_slots(templates)
    rows = []
    for t, s in _layouts(templates):
        positions = {f.name: f.pos for f in s.fields}
        keep = _keep_terms(s)
        row = {"version": t.version, "sheet_no": s.sheet_no, "code_pos": s.code_pos,
               "width": s.width, "catalogue": s.catalogue, "target": s.target,
               "code_rule": s.code_rule,
               "bytes_pos_1": s.keep_bytes[0] if len(s.keep_bytes) > 0 else None,
               "bytes_pos_2": s.keep_bytes[1] if len(s.keep_bytes) > 1 else None,
               "derive_closing": any(name == "closing_kg" for name, _ in s.derived),
               "document_field": (s.document_field
                                  if s.document_field and (s.document_required or require_documents)
                                  else None)}
        for i in range(slots):
            row[f"keep_pos_{i}"] = keep[i][0] if i < len(keep) else None
            row[f"keep_w_{i}"] = keep[i][1] if i < len(keep) else None
        for name, kind in kinds.items():
            row[f"pos_{name}"] = positions.get(name) if kind != "stamp_date" else None
            row[f"has_{name}"] = name in positions or any(name == d for d, _ in s.derived)
        rows.append(row)
    fields = [("version", "string"), ("sheet_no", "int"), ("code_pos", "int"), ("width", "int"),
              ("catalogue", "string"), ("target", "string"), ("code_rule", "string"),
              ("bytes_pos_1", "int"), ("bytes_pos_2", "int"), ("derive_closing", "boolean"),
              ("document_field", "string")]
    for i in range(slots):
        fields += [(f"keep_pos_{i}", "int"), (f"keep_w_{i}", "int")]
    for name in kinds:
        fields += [(f"pos_{name}", "int"), (f"has_{name}", "boolean")]
    values = ", ".join("(" + ", ".join(_sql_literal(r[n], ty) for n, ty in fields) + ")" for r in rows)
    names_sql = ", ".join(n for n, _ in fields)
    return spark.sql(f"SELECT * FROM VALUES {values} AS layouts({names_sql})")


def _sql_literal(value, ty: str) -> str:
    if value is None:
        return f"CAST(NULL AS {ty})"
    if ty == "string":
        return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
    if ty == "boolean":
        return "true" if value else "false"
    return f"CAST({int(value)} AS {ty})"


_ASCII_SPACE_SQL = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"


def _column_expr(name: str, kind: str, compat: bool = False) -> Column:
    """One typed output column as a single SQL expression (cheap to construct)."""
    value = f"get(cells, pos_{name})"
    if kind == "qty":
        body = C.quantity_compat_sql(value) if compat else C.quantity_sql(value)
    elif kind == "text":
        body = value
    elif kind == "trimmed":
        body = f"btrim({value}, {_ASCII_SPACE_SQL})"
    elif kind == "stamp_date":
        return F.when(F.col(f"has_{name}"), names.stamp_to_date("stamp"))
    else:
        raise ValueError(f"unknown field kind {kind}")
    return F.expr(f"CASE WHEN has_{name} THEN {body} END")


def with_lineage(rows: DataFrame, templates: tuple[T.Template, ...] = T.DEFAULT_TEMPLATES) -> DataFrame:
    """Add file name, stamp, farm, file id, template version, sheet number and row id."""
    named = rows.select("*", names.file_name_of("path").alias("file_name"))
    stamped = named.select("*", names.parse_file_stamp(F.col("file_name")).alias("stamp"),
                           names.parse_farm(F.col("file_name")).alias("farm"),
                           ids.make_file_id(F.col("file_name")).alias("file_id"),
                           sheet_no_of("sheet_name").alias("sheet_no"),
                           ids.make_row_id("path", "sheet_name", "row_no").alias("row_id"))
    return stamped.select("*", version_of("stamp", templates).alias("version"))


def parse_sheet_rows(rows: DataFrame, templates: tuple[T.Template, ...] = T.DEFAULT_TEMPLATES,
                     require_documents: bool = False, tests_only: bool = False,
                     compat: bool = False) -> DataFrame:
    """Typed rows of every known sheet, with the load tests as flags.

    The layout table is broadcast (one row per layout) and joined on
    (version, sheet_no); each output column is then one expression reading
    the cell its layout names.  Adds ``product_code`` (first four characters
    of the code cell), ``width_ok``, ``code_ok`` (header rule for sheets 1-13,
    numeric rule for the forecast), ``keep_sum`` and ``keep_ok`` (weighted sum
    of the layout's keep cells above 0 and, where asked, a non-empty document
    number), ``catalogue``, ``target`` and one column per layout field.
    Unknown sheets and decode-error rows are dropped.

    The keep sum is computed from the cells themselves, not from the typed
    columns, so a later filter on it stays a small expression for the
    optimizer.

    ``compat`` reproduces the historical loader: cells are re-split on every
    comma and quantities are read by the historical text slicing.
    """
    kinds = _field_kinds(templates)
    slots = _keep_slots(templates)
    layouts = F.broadcast(layout_table(rows.sparkSession, templates, require_documents))
    known = rows.where(F.col("sheet_name").isin(*T.SHEET_NAMES))
    if compat:
        known = known.withColumn("cells", C.normalize_cells("cells"))
    qsql = C.quantity_compat_sql if compat else C.quantity_sql
    lineage = with_lineage(known, templates)
    joined = lineage.join(layouts, ["version", "sheet_no"], "inner")
    code = C.extract_product_code(C.cell("cells", F.col("code_pos")))
    keep_terms = [F.expr(f"CASE WHEN keep_pos_{i} IS NOT NULL THEN "
                         f"{qsql(f'get(cells, keep_pos_{i})')} * keep_w_{i} ELSE 0 END")
                  for i in range(slots)]
    keep_terms += [C.utf8_length(C.cell("cells", F.col("bytes_pos_1"))),
                   C.utf8_length(C.cell("cells", F.col("bytes_pos_2")))]
    keep_sum = reduce(lambda a, b: a + b, keep_terms).cast("decimal(38,3)")
    docs = [n for n in ("transfer_no", "sales_order_no") if n in kinds]
    document = None
    for n in docs:
        cell_n = C.cell("cells", F.col(f"pos_{n}"))
        document = (F.when(F.col("document_field") == n, cell_n) if document is None
                    else document.when(F.col("document_field") == n, cell_n))
    document_ok = (F.col("document_field").isNull()
                   | F.coalesce(F.length(document) > 0, F.lit(False))) if docs else F.lit(True)
    code_ok = (F.when(F.col("code_rule") == "numeric", C.is_numeric_code(code))
               .when(F.col("code_rule") == "nonempty", F.coalesce(code != "", F.lit(False)))
               .otherwise(~C.is_header_code(code)))
    tested = joined.select(
        *lineage.columns, "code_pos", "width", "catalogue", "target", "derive_closing",
        *[F.col(f"pos_{n}") for n in kinds], *[F.col(f"has_{n}") for n in kinds],
        code.alias("product_code"),
        (F.col("cells").isNull() | (F.size("cells") >= F.col("width"))).alias("width_ok"),
        code_ok.alias("code_ok"),
        keep_sum.alias("keep_sum"), document_ok.alias("document_ok"))
    tested = tested.withColumn(
        "keep_ok", F.coalesce(F.col("keep_sum") > 0, F.lit(False)) & F.col("document_ok")).drop("document_ok")
    if tests_only:
        return tested.drop(*[f"pos_{n}" for n in kinds], *[f"has_{n}" for n in kinds])
    return typed_columns(tested, templates, compat)


def typed_columns(tested: DataFrame, templates: tuple[T.Template, ...] = T.DEFAULT_TEMPLATES,
                  compat: bool = False) -> DataFrame:
    """Add one typed column per layout field to rows from ``parse_sheet_rows``."""
    kinds = _field_kinds(templates)
    base = [c for c in tested.columns if not c.startswith(("pos_", "has_"))]
    projected = tested.select(*base, *[_column_expr(n, k, compat).cast(_TYPES[k]).alias(n)
                                       for n, k in kinds.items()])
    if any(name == "closing_kg" for _, s in _layouts(templates) for name, _ in s.derived):
        parts = (F.col("opening_kg") + F.col("local_in_kg") + F.col("transfer_in_kg")
                 - F.col("out_kg") - F.col("expired_kg"))
        projected = projected.withColumn(
            "closing_kg", F.when(F.col("derive_closing"), F.coalesce(parts.try_cast(QTY_TYPE), F.lit(0).cast(QTY_TYPE)))
            .otherwise(F.col("closing_kg")))
    return projected.drop("derive_closing")


_TYPES = {"qty": QTY_TYPE, "text": "string", "trimmed": "string", "stamp_date": "date"}


def product_lookup(products: DataFrame, commercial_products: DataFrame,
                   categories: DataFrame) -> DataFrame:
    """One row per code of either catalogue: which catalogues hold it and its names.

    ``named`` is true when the code is a product whose category exists; the
    names come from that entry (the first by code if a catalogue repeats one).
    """
    cats = (categories.select("category_id", "category_name", F.lit(True).alias("has_category"))
            .dropDuplicates(["category_id"]))
    prods = (products.select("product_code", "product_name", "category_id")
             .where(F.col("product_code").isNotNull())
             .dropDuplicates(["product_code"])
             .join(broadcast_if_small(cats), "category_id", "left")
             .select("product_code", F.lit(True).alias("in_products"),
                     F.col("has_category").isNotNull().alias("named"),
                     F.when(F.col("has_category"), F.col("product_name")).alias("product_name"),
                     "category_name"))
    comm = (commercial_products.select("product_code").where(F.col("product_code").isNotNull())
            .distinct().withColumn("in_commercial", F.lit(True)))
    return (prods.join(comm, "product_code", "full_outer")
            .select("product_code",
                    F.coalesce("in_products", F.lit(False)).alias("in_products"),
                    F.coalesce("in_commercial", F.lit(False)).alias("in_commercial"),
                    F.coalesce("named", F.lit(False)).alias("named"),
                    "product_name", "category_name"))


def _in_catalogue() -> Column:
    """Whether a ``product_lookup`` row is in the catalogue that ``catalogue`` names."""
    return (F.when(F.col("catalogue") == T.PRODUCTS, F.col("in_products"))
            .when(F.col("catalogue") == T.COMMERCIAL_PRODUCTS, F.col("in_commercial"))
            .when(F.col("catalogue") == T.NAMED_PRODUCTS, F.col("named")))


def check_catalogues(candidates: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``known``: the code is in the catalogue its layout checks."""
    joined = candidates.join(broadcast_if_small(lookup), "product_code", "left")
    return joined.withColumn("known", F.coalesce(_in_catalogue(), F.lit(False)))


def suggest_product_codes(lines: DataFrame, products: DataFrame, lookup: DataFrame) -> DataFrame:
    """For lines with an unknown code, the code whose product name is nearest to the name typed beside it.

    ``lines`` has the ``catalogue`` its layout checks and ``typed_name``.  Nearest means the fewest
    characters to insert, delete or replace; ties go to the smallest code.  Each different name is compared
    once with the catalogue's names, however many lines it was typed in, and only the
    nearest of each task's share is shuffled.
    """
    name = C.trim_text("product_name")
    candidates = (products.select("product_code", name.alias("candidate_name")).where(F.col("candidate_name") != "")
                  .join(broadcast_if_small(lookup.drop("product_name")), "product_code")
                  .withColumn("catalogue", F.explode(F.array(*[
                      F.lit(c) for c in (T.PRODUCTS, T.COMMERCIAL_PRODUCTS, T.NAMED_PRODUCTS)])))
                  .where(_in_catalogue())
                  .select("catalogue", "product_code", "candidate_name"))
    nearest = (lines.select("catalogue", "typed_name").where(F.col("typed_name").isNotNull()).distinct()
               .join(broadcast_if_small(candidates), "catalogue")
               .groupBy("catalogue", "typed_name")
               .agg(F.min(F.struct(F.levenshtein("typed_name", "candidate_name").alias("distance"),
                                   F.col("product_code").alias("suggested_code"))).alias("nearest")))
    return (lines.join(nearest, ["catalogue", "typed_name"], "left")
            .select("path", "sheet_name", "row_no", "typed_name", "nearest.suggested_code", "nearest.distance"))


def narrow_sheets(parsed: DataFrame) -> DataFrame:
    """One row per (file, known sheet) too narrow for its layout."""
    return (parsed.where(~F.col("width_ok"))
            .groupBy("path", "sheet_name")
            .agg(F.first("file_name").alias("file_name"), F.first("stamp").alias("stamp"),
                 F.first("sheet_no").alias("sheet_no"))
            .withColumn("row_no", F.lit(None).cast("int"))
            .withColumn("reason", F.lit("too narrow")))


def loader_output(loaded: DataFrame, sheet_no: int, version: str = "v3",
                  templates: tuple[T.Template, ...] = T.DEFAULT_TEMPLATES,
                  with_sheet_no: bool = True) -> DataFrame:
    """The facts of one sheet of one version, with that layout's columns only."""
    layout = next(t for t in templates if t.version == version).sheet(sheet_no)
    cols = ["path", "row_no", "file_name", "stamp", "farm", "product_code"]
    if with_sheet_no:
        cols.append("sheet_no")
    if layout.target == T.FORECAST and layout.catalogue == T.NAMED_PRODUCTS:
        cols += ["product_name", "category_name"]
    cols += layout.columns()
    return (loaded.where((F.col("version") == version) & (F.col("sheet_no") == sheet_no)
                         & F.col("known"))
            .select(*cols))
