"""Deterministic identifiers for files and fact rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _uuid_shape(hex_digest: Column) -> Column:
    return F.concat_ws("-", hex_digest.substr(1, 8), hex_digest.substr(9, 4),
                       hex_digest.substr(13, 4), hex_digest.substr(17, 4),
                       hex_digest.substr(21, 12))


def make_row_id(*cols: Column | str) -> Column:
    """A 128-bit id shaped like a UUID that depends only on the given values.

    The values are encoded as a JSON array before hashing, so ('a/b', 'c') and
    ('a', 'b/c') never share an id; retries of the same row get the same id.
    """
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    return _uuid_shape(F.sha2(F.to_json(F.array(*[p.cast("string") for p in parts])), 256))


def make_file_id(file_name: Column | str) -> Column:
    """File id of a loaded file, deterministic for its name."""
    return make_row_id(F.lit("file"), file_name)
