"""Scalar column expressions; all are native Spark expressions."""

from cropbook.functions.cells import (cell, extract_product_code, is_header_code, is_numeric_code,
                                      normalize_cells, parse_quantity, parse_quantity_compat,
                                      trim_text, utf8_length)
from cropbook.functions.ids import make_file_id, make_row_id
from cropbook.functions.names import (day_bounds, file_name_of, is_valid_stamp, parse_farm,
                                      parse_file_stamp, stamp_epoch_seconds, stamp_to_date)
from cropbook.functions.report import format_quantity, zero_if_null

__all__ = [
    "cell", "extract_product_code", "is_header_code", "is_numeric_code", "normalize_cells",
    "parse_quantity", "parse_quantity_compat", "trim_text", "utf8_length", "make_file_id",
    "make_row_id", "day_bounds", "file_name_of", "is_valid_stamp", "parse_farm",
    "parse_file_stamp", "stamp_epoch_seconds", "stamp_to_date", "format_quantity",
    "zero_if_null",
]
