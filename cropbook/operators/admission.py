"""Which landing files get loaded: name tests, the ledger check and de-duplication.

Input ``files`` is a landing listing with at least ``path`` (and
``modified_at`` where arrival order matters); ``ledger`` has ``file_name``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropbook.functions import names
from cropbook.operators.catalog import broadcast_if_small
from cropbook.operators.partitioning import spread
from cropbook.templates import REPORT_EXTENSION, REPORT_MARKER

ACCEPTED = "accepted"
ALREADY_LOADED = "already loaded"
WELL_NAMED = (ALREADY_LOADED, ACCEPTED)


def list_landing(files: DataFrame) -> DataFrame:
    """The listing with the bare file name: ``path, file_name, modified_at, size_bytes``."""
    return files.select("path", names.file_name_of("path").alias("file_name"),
                        "modified_at", "size_bytes")


def loaded_names(ledger: DataFrame, candidates: DataFrame | None = None) -> DataFrame:
    """Distinct lower-cased names of loaded files.

    With ``candidates`` (a frame with ``_name_key``, the names of one run's
    landing files), only ledger names among them are kept: the ledger grows
    with every run, so it is filtered by a semi join against the run's names
    (broadcast when their estimated size is small) before anything is
    de-duplicated or shuffled.
    """
    names_ = (ledger.select(F.lower("file_name").alias("_name_key"))
              .where(F.col("_name_key").isNotNull()))
    if candidates is not None:
        keys = candidates.select("_name_key").where(F.col("_name_key").isNotNull()).distinct()
        names_ = names_.join(broadcast_if_small(keys), "_name_key", "left_semi")
    return names_.distinct()


def classify_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """One admission status per landing file; the first failing test wins.

    'wrong extension' (name not ending in lower-case 'xls'), 'wrong report
    type' (no '每日采收表'), 'bad stamp', 'already loaded' (name equal to a
    ledger name ignoring case), else 'accepted'.  Adds file_name, stamp, farm.
    """
    keyed = (files
             .withColumn("file_name", names.file_name_of("path"))
             .withColumn("_name_key", F.lower("file_name")))
    seen = loaded_names(ledger, keyed).withColumn("_loaded", F.lit(True))
    name = F.col("file_name")
    stamp = F.col("stamp")
    status = (F.when(~name.endswith(REPORT_EXTENSION), F.lit("wrong extension"))
              .when(~name.contains(REPORT_MARKER), F.lit("wrong report type"))
              .when(~names.is_valid_stamp(stamp), F.lit("bad stamp"))
              .when(F.col("_loaded"), F.lit(ALREADY_LOADED))
              .otherwise(F.lit(ACCEPTED)))
    return (keyed
            .withColumn("stamp", names.parse_file_stamp(F.col("file_name")))
            .withColumn("farm", names.parse_farm(F.col("file_name")))
            .join(seen, "_name_key", "left")
            .withColumn("status", status)
            .drop("_name_key", "_loaded"))


def well_named(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("status").isin(*WELL_NAMED))


def anti_join_loaded_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Landing files whose name differs, ignoring case, from every ledger name."""
    keyed = (files.select("path", names.file_name_of("path").alias("file_name"))
             .withColumn("_name_key", F.lower("file_name")))
    return (keyed.join(loaded_names(ledger, keyed), "_name_key", "left_anti")
            .drop("_name_key"))


def filter_current_month(files: DataFrame, as_of: str) -> DataFrame:
    """Files whose ``modified_at`` month (UTC) is the month of ``as_of``, in any year."""
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds("modified_at") / 86400).cast("int"))
    return files.where(F.month(utc_day) == F.month(F.to_date(F.lit(as_of))))


def decode_errors(sheet_rows: DataFrame) -> DataFrame:
    """Paths whose decoding failed (they carry an error row)."""
    return sheet_rows.where(F.col("error").isNotNull()).select("path").distinct()


def select_files_to_load(classified: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Accepted, readable files; of several sharing a name (ignoring case), the earliest.

    Earliest is by ``modified_at`` then ``path``.  The choice is a ``min_by``
    aggregate, so a name shared by very many files is reduced map-side.
    """
    readable = (classified.where(F.col("status") == ACCEPTED)
                .join(decode_errors(sheet_rows), "path", "left_anti"))
    cols = readable.columns
    first = (readable.groupBy(F.lower("file_name").alias("_name_key"))
             .agg(F.min_by(F.struct(*cols), F.struct("modified_at", "path")).alias("_first")))
    return first.select("_first.*")


def select_corrected_files(classified: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Readable files whose name was loaded before; of several sharing a name (ignoring case), the newest."""
    readable = (classified.where(F.col("status") == ALREADY_LOADED)
                .join(decode_errors(sheet_rows), "path", "left_anti"))
    newest = (readable.groupBy(F.lower("file_name").alias("_name_key"))
              .agg(F.max_by(F.struct(*readable.columns), F.struct("modified_at", "path")).alias("_newest")))
    return newest.select("_newest.*")


def dry_run_status(classified: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Admission status as an ingest would decide it, per landing file.

    Accepted files with a decode error become 'unreadable'; accepted readable
    files beaten by an earlier file of the same name become 'duplicate name'.
    """
    chosen = select_files_to_load(classified, sheet_rows).select("path", F.lit(True).alias("_chosen"))
    errors = decode_errors(sheet_rows).withColumn("_error", F.lit(True))
    status = (F.when(F.col("status") != ACCEPTED, F.col("status"))
              .when(F.col("_error"), F.lit("unreadable"))
              .when(F.col("_chosen"), F.lit(ACCEPTED))
              .otherwise(F.lit("duplicate name")))
    return (classified.join(errors, "path", "left").join(chosen, "path", "left")
            .withColumn("status", status).drop("_error", "_chosen"))


# --- Historical ledger test: the new name as a case-insensitive regular expression ---

# Lengths of the literal fragments used to find candidate ledger names.  The longest holds a stamp and part of
# a farm's name, so that few names share one however long the ledger gets.
GRAMS = (16, 8, 4, 2, 1)
# The parts of an expression: brackets, escapes, repetition counts, literal braces and single characters.
_PARTS = r"(?s)(\[\^?\]?[^\]]*\]|\\.|\{\d+(?:,\d*)?\}|\{(?!\d)|.)"
_REPEAT = r"(?:[*+?]|\{\d+(?:,\d*)?\})"
# Repetitions of nothing or of repetitions, and empty branches, aren't POSIX expressions.
_INVALID = rf"(?:^|[(|]|{_REPEAT}){_REPEAT}|(?:^|[(|])\||\|(?:\)|$)"


def _posix_parts(name: Column) -> tuple[Column, Column]:
    """A POSIX expression as a Java one, and the same with brackets and escapes as wildcards."""
    parts = F.regexp_extract_all(name, F.lit(_PARTS), F.lit(1))

    def to_java(part: Column) -> Column:
        # Only POSIX takes '{' before other characters than digits, and '\\' or '[' in brackets, literally.
        inner = F.regexp_replace(part.substr(F.lit(2), F.length(part)), r"[\\\[&]", r"\\$0")
        escaped = part.substr(2, 1)
        return (F.when(part == "{", F.lit("\\{"))
                .when(part == "$", F.lit("\\z"))
                .when(part.startswith("[") & (F.length(part) > 1), F.concat(F.lit("["), inner))
                .when(part.startswith("\\") & escaped.rlike("[A-Za-z0-9]"), escaped)
                .otherwise(part))

    def to_wildcard(part: Column) -> Column:
        return F.when(part.rlike(r"(?s)^[\[\\].") & (F.length(part) > 1), F.lit(".")).otherwise(part)

    return F.array_join(F.transform(parts, to_java), ""), F.array_join(F.transform(parts, to_wildcard), "")


def _literal_runs(plain: Column) -> Column:
    """Texts that every match of an expression must contain; none where it has branches or repeated groups."""
    once = F.regexp_replace(plain, r"(?s).(?:[*?]|\{\d+(?:,\d*)?\})|\+", ".")
    # A character repeated at least once stays, what follows it starts a new run.
    once = F.regexp_replace(once, r"[()]", "")
    runs = F.filter(F.split(F.lower(once), r"[.^$]", -1), lambda run: F.length(run) > 0)
    return F.when(plain.rlike(r"\||\)(?:[*?]|\{\d)"), F.array().cast("array<string>")).otherwise(runs)


def _grams(text: Column, size: Column | int) -> Column:
    """All substrings of a length (empty when the text is shorter)."""
    size = F.lit(size) if isinstance(size, int) else size
    return F.when(F.length(text) >= size,
                  F.transform(F.sequence(F.lit(1), F.length(text) - size + 1),
                              lambda i: text.substr(i, size))).otherwise(F.array().cast("array<string>"))


def anti_join_loaded_files_compat(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Landing files whose name, read as a case-insensitive POSIX regular expression, matches inside no
    ledger name.  A name that is not a valid expression counts as not loaded.

    A match must contain the literal texts of the expression.  So each name is joined
    only with the ledger names that share its rarest literal fragment, of the greatest length in ``GRAMS``, and
    each candidate is confirmed with the expression itself.  Only a name without any
    literal character that must occur is confirmed against every ledger name.

    Fragments take far more room than the files they come from, by which the planner would judge
    them small enough to broadcast.  So these joins are merge joins.
    """
    named = files.select("path", names.file_name_of("path").alias("file_name"))
    cand = spread(named.select("file_name").where("file_name is not null"), "file_name").distinct()
    java, plain = _posix_parts(F.col("file_name"))
    cand = cand.withColumns({"_java": F.concat(F.lit("(?ius)"), java), "_plain": plain})
    valid = F.expr("try_reflect('java.util.regex.Pattern', 'compile', _java)").isNotNull()
    cand = cand.where(valid & ~F.col("_plain").rlike(_INVALID)).withColumn("_runs", _literal_runs(F.col("_plain")))
    longest = F.coalesce(F.array_max(F.transform("_runs", lambda run: F.length(run))), F.lit(0))
    size = F.coalesce(*[F.when(longest >= gram, gram) for gram in GRAMS], F.lit(0))
    cand = cand.select("file_name", "_java", "_runs", size.alias("_size"))

    # At most one more than there are GRAMS.
    sizes = [row[0] for row in cand.select("_size").distinct().collect()]
    if not sizes:
        return named
    fragments = [_grams(F.col("_lower"), size) if size else F.array(F.lit("")) for size in sizes]
    ledger_names = ledger.select(F.col("file_name").alias("ledger_name")).where("ledger_name is not null")
    ledger_grams = spread(ledger_names, "ledger_name").distinct().withColumn("_lower", F.lower("ledger_name")).select(
        "ledger_name", F.explode(F.array_distinct(F.flatten(F.array(*fragments)))).alias("gram"))
    gram_counts = ledger_grams.groupBy("gram").agg(F.count(F.lit(1)).alias("gram_count"))
    own = F.when(F.col("_size") == 0, F.array(F.lit(""))).otherwise(
        F.flatten(F.transform("_runs", lambda run: _grams(run, F.col("_size")))))
    name_grams = cand.select("file_name", "_java", F.explode(F.array_distinct(own)).alias("gram"))
    # A fragment that no ledger name holds rules the name out, whatever its other fragments.
    rarest = (name_grams.join(gram_counts.hint("merge"), "gram", "left")
              .groupBy("file_name", "_java")
              .agg(F.min_by("gram", F.struct(F.coalesce("gram_count", F.lit(0)), F.col("gram"))).alias("gram")))
    found = (F.col("name.gram") == F.col("ledger.gram")) & F.expr("ledger_name rlike _java")
    loaded = rarest.alias("name").join(ledger_grams.alias("ledger").hint("merge"), found, "left_semi")
    return named.join(loaded.select("file_name").hint("merge"), "file_name", "left_anti").select("path", "file_name")
