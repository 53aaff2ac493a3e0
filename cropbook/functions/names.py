"""File-name functions: stamp, farm and report date of a submission."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cropbook.templates import FARM_SUFFIX, STAMP_END


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name_of(path: Column | str) -> Column:
    """The bare file name: the text after the last '/' of a path, unchanged."""
    return F.substring_index(_col(path), "/", -1)


def _stamp_end(name: Column) -> Column:
    return F.instr(name, STAMP_END)


def parse_file_stamp(name: Column | str) -> Column:
    """The 10 characters just before the first '每'; null without 10 of them."""
    name = _col(name)
    pos = _stamp_end(name)
    return F.when(pos > 10, name.substr(pos - 10, F.lit(10)))


def parse_farm(name: Column | str) -> Column:
    """The text before the stamp with every '农场' removed (null without a stamp)."""
    name = _col(name)
    pos = _stamp_end(name)
    return F.when(pos > 10, F.replace(name.substr(F.lit(1), pos - 11), F.lit(FARM_SUFFIX), F.lit("")))


def is_valid_stamp(stamp: Column | str) -> Column:
    """True for 10 ASCII digits yyyyMMddHH naming a real date and an hour 00-23."""
    stamp = _col(stamp)
    ok = stamp.rlike("^[0-9]{10}$") & F.try_to_timestamp(stamp, F.lit("yyyyMMddHH")).isNotNull()
    return F.coalesce(ok, F.lit(False))


def stamp_to_date(stamp: Column | str) -> Column:
    """The date of a stamp's first 8 characters (yyyyMMdd); hour 24 keeps its day."""
    day = _col(stamp).substr(1, 8)
    return F.when(day.rlike("^[0-9]{8}$"), F.try_to_date(day, "yyyyMMdd"))


def stamp_epoch_seconds(stamp: Column | str) -> Column:
    """Seconds since 1970 of the stamp read as a UTC date and hour (time-zone free)."""
    stamp = _col(stamp)
    return (F.unix_date(stamp_to_date(stamp)).cast("bigint") * 86400
            + stamp.substr(9, 2).cast("int") * 3600)


def day_bounds(day: str) -> tuple[str, str] | None:
    """Text bounds of one report day on the stamp, hour 24 included.

    Dashes are removed first; a day made only of dashes gives None (no filter).
    """
    digits = (day or "").replace("-", "")
    if not digits:
        return None
    return digits + "00", digits + "24"
