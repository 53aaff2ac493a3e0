"""Cell functions: product codes, quantities and text clean-up."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space stripped from plot and picker cells.
ASCII_SPACE = " \t\n\r\x0b\x0c"

# A plain decimal number with an optional exponent: sign, digits, point, digits.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# The same without an exponent; such text is truncated by cutting digits.
PLAIN_NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"

QTY = "decimal(18,3)"
WIDE = "decimal(38,20)"


def _try_cast(c: Column, to: str) -> Column:
    return c.try_cast(to)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cell(cells: Column | str, pos: int) -> Column:
    """The text at a 0-based position; null when the row is too short."""
    return F.get(_col(cells), pos)


def extract_product_code(code_cell: Column | str) -> Column:
    """The first four characters of the code cell, untrimmed."""
    return F.substring(_col(code_cell), 1, 4)


def is_header_code(code: Column | str) -> Column:
    """True for codes that mark header, title or blank rows: null, '' or holding '品'."""
    code = _col(code)
    return F.coalesce((code == "") | code.contains("品"), F.lit(True))


def is_numeric_code(code: Column | str) -> Column:
    """True when the code, without surrounding spaces, is a signed ASCII integer."""
    return F.coalesce(F.trim(_col(code)).rlike(r"^[+-]?[0-9]+\z"), F.lit(False))


def parse_quantity(text: Column | str) -> Column:
    """Kilograms truncated toward zero at 3 decimals; blank or bad text is 0.

    Plain numbers are cut after the third decimal as text, which is exact for
    any length.  Numbers with an exponent are read as wide decimals and then
    truncated.  Values beyond 15 integer digits do not fit and give 0.
    """
    s = F.trim(_col(text))
    plain = F.regexp_extract(s, r"^([+-]?[0-9]*\.?[0-9]{0,3})", 1)
    wide = _try_cast(s, WIDE)
    from_exponent = wide - (wide % F.lit(0.001).cast("decimal(4,3)"))
    value = (F.when(s.rlike(PLAIN_NUMBER_PATTERN), _try_cast(plain, QTY))
             .when(s.rlike(NUMBER_PATTERN), _try_cast(from_exponent, QTY)))
    return F.coalesce(value, F.lit(0).cast(QTY))


def quantity_sql(arg: str) -> str:
    """``parse_quantity`` as Spark SQL text over the SQL expression ``arg``.

    Used where many quantity columns are built at once: one parsed SQL
    expression per column is much cheaper to construct than a tree of
    column calls.  ``parse_quantity`` gives the same values.
    """
    t = f"trim({arg})"
    plain = PLAIN_NUMBER_PATTERN.replace("\\", "\\\\")
    number = NUMBER_PATTERN.replace("\\", "\\\\")
    wide = f"try_cast({t} AS {WIDE})"
    cut = f"regexp_extract({t}, '^([+-]?[0-9]*\\\\.?[0-9]{{0,3}})', 1)"
    return (f"coalesce(CASE WHEN {t} RLIKE '{plain}' THEN try_cast({cut} AS {QTY}) "
            f"WHEN {t} RLIKE '{number}' THEN try_cast({wide} - ({wide} % CAST(0.001 AS DECIMAL(4,3))) "
            f"AS {QTY}) END, CAST(0 AS {QTY}))")


def quantity_compat_sql(arg: str) -> str:
    """``parse_quantity_compat`` as Spark SQL text over the SQL expression ``arg``."""
    number = NUMBER_PATTERN.replace("\\", "\\\\")
    piece = f"trim(substr({arg}, 1, instr(trim({arg}), '.') + 3))"
    return (f"coalesce(CASE WHEN {piece} RLIKE '{number}' THEN try_cast(try_cast({piece} AS {WIDE}) "
            f"AS {QTY}) END, CAST(0 AS {QTY}))")


def parse_quantity_compat(text: Column | str) -> Column:
    """The historical parse: keep the first d + 3 characters, d being the 1-based
    position of the first '.' in the trimmed text (0 without one), and read that
    piece as a number with 3 decimals; anything unreadable is 0."""
    raw = _col(text)
    dot = F.instr(F.trim(raw), ".")
    piece = F.trim(raw.substr(F.lit(1), dot + 3))
    value = F.when(piece.rlike(NUMBER_PATTERN), _try_cast(_try_cast(piece, WIDE), QTY))
    return F.coalesce(value, F.lit(0).cast(QTY))


def utf8_length(text: Column | str) -> Column:
    """UTF-8 byte length of a text cell, 0 when missing."""
    return F.coalesce(F.octet_length(_col(text)), F.lit(0))


def trim_text(text: Column | str) -> Column:
    """Strip ASCII white space (space, tab, LF, CR, VT, FF) from both ends."""
    return F.btrim(_col(text), F.lit(ASCII_SPACE))


def normalize_cells(cells: Column | str) -> Column:
    """The historical comma re-split: join cells with ',' and split on every ','."""
    return F.split(F.array_join(_col(cells), ","), ",", -1)
