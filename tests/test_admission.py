import re

import pytest
from pyspark.sql import functions as F

from cropbook.operators import admission as A
from cropbook.plans import loading as L
from cropbook.sources.tables import Tables


def brute_force_compat(landing_names, ledger_names):
    """Names not loaded: the name as a case-insensitive regex matches inside no ledger name."""
    kept = set()
    for name in landing_names:
        try:
            pattern = re.compile(name, re.IGNORECASE)
        except re.error:
            kept.add(name)
            continue
        if not any(pattern.search(led) for led in ledger_names):
            kept.add(name)
    return kept


def test_compat_matches_brute_force_on_tables(spark, sf001):
    t = Tables(spark, sf001)
    got = {r.file_name for r in L.anti_join_loaded_files_compat(spark, sf001).collect()}
    landing = [r.path.rsplit("/", 1)[-1] for r in t.landing_files.select("path").collect()]
    ledger = [r.file_name for r in t.file_ledger.select("file_name").collect()]
    assert got == brute_force_compat(landing, ledger)


# Made-up names for the test: ledger names and landing names that exercise regex meaning.
LEDGER = ["北京农场2016022312每日采收表.xls", "上海农场2016041508每日采收表(1).xls",
          "ABC农场2016041500每日采收表.xls", "短.xls"]
LANDING = [
    "北京农场2016022312每日采收表.xls",        # exact
    "京农场2016022312每日采收表.xls",          # suffix of a ledger name
    "上海农场2016041508每日采收表(1).xls",     # '(1)' matches '1', not '(1)'
    "上海农场2016041508每日采收表1.xls",       # so this matches the name above
    "abc农场2016041500每日采收表.XLS",         # case-insensitive
    "~$北京农场2016022312每日采收表.xls",      # '$' before text never matches
    "^北京农场2016022312",                     # anchored prefix
    "每日采收表.xls$",                          # anchored suffix
    "北京农场2016[02]22312每日采收表.xls",    # character class
    "北京农场2016022312每日采收表.xls(",      # invalid expression: not loaded
    "短.xls",                                  # shorter than an index fragment
    "a.b",                                     # short, no match
    "新农场2016050108每日采收表.xls",          # new
]


def test_compat_matches_brute_force_on_odd_names(spark):
    files = spark.createDataFrame([(f"file:/landing/d/{n}",) for n in LANDING], "path string")
    ledger = spark.createDataFrame([(n,) for n in LEDGER], "file_name string")
    got = {r.file_name for r in A.anti_join_loaded_files_compat(files, ledger).collect()}
    assert got == brute_force_compat(LANDING, LEDGER)
    assert "上海农场2016041508每日采收表(1).xls" in got
    assert "京农场2016022312每日采收表.xls" not in got


def test_compat_reads_names_as_posix_expressions(spark):
    # Made-up names, and whether a POSIX expression like them occurs in a ledger name.
    ledger = ["a{b}每日采收表.xls", "x12y每日采收表.xls", "tab.xls", "ab12", "d5", "aab\\c"]
    loaded = {"a{b}每日采收表.xls": True, "x[0-9]+y": True, "x[0-9]{2}y每日": True, "x[0-9]{3}y": False, "(?:tab)": False,
              "tab*?": False, "*tab": False, "tab|": False, "(zz|ta)b": True, "(zz)*tab": True, "tab$": False, "ab12$": True,
              "\\d5": True, "\\d1": False, "[\\]c": True, "q?tab": True, "t{0,1}ab.x": True, "...": True, "(a)(b)12": True,
              "a+b\\\\c": True, "{": True, "12}": False, "[z": False}
    files = spark.createDataFrame([(f"file:/landing/d/{n}",) for n in loaded], "path string")
    got = {r.file_name for r in A.anti_join_loaded_files_compat(
        files, spark.createDataFrame([(n,) for n in ledger], "file_name string")).collect()}
    assert got == {name for name, found in loaded.items() if not found}


def test_compat_broadcasts_no_fragments(spark, tmp_path):
    # Fragments of a long ledger outgrow the driver, though its file looks small enough to broadcast.
    spark.createDataFrame([(f"file:/landing/d/{n}",) for n in LANDING], "path string").write.parquet(f"{tmp_path}/files")
    spark.createDataFrame([(n,) for n in LEDGER], "file_name string").write.parquet(f"{tmp_path}/ledger")
    left = A.anti_join_loaded_files_compat(spark.read.parquet(f"{tmp_path}/files"), spark.read.parquet(f"{tmp_path}/ledger"))
    assert {r.file_name for r in left.collect()} == brute_force_compat(LANDING, LEDGER)
    assert "Broadcast" not in left._jdf.queryExecution().executedPlan().toString()


def test_exact_anti_join_ignores_case_only(spark):
    files = spark.createDataFrame([(f"file:/landing/d/{n}",) for n in LANDING], "path string")
    ledger = spark.createDataFrame([(n,) for n in LEDGER], "file_name string")
    got = {r.file_name for r in A.anti_join_loaded_files(files, ledger).collect()}
    assert "京农场2016022312每日采收表.xls" in got
    assert "abc农场2016041500每日采收表.XLS" not in got
    assert "北京农场2016022312每日采收表.xls" not in got


@pytest.mark.parametrize("name,status", [
    ("长沙农场2016041521每日采收表.xls", "accepted"),
    ("哈尔滨农场2016041508每日采收表.xls", "accepted"),
    ("北京2016041508每日采收表.xls", "accepted"),
    ("北京农场2016022312每日采收表.xls", "already loaded"),
    ("京农场2016022312每日采收表.xls", "accepted"),
    ("上海农场2016011324每日采收表.xls", "bad stamp"),
    ("北京农场2016023012每日采收表.xls", "bad stamp"),
    ("北京农场2016041508周报.xls", "wrong report type"),
    ("北京农场2016041508每日采收表.xlsx", "wrong extension"),
    ("北京农场2016041508每日采收表.XLS", "wrong extension"),
    ("北京农场２０１６０４１５０８每日采收表.xls", "bad stamp"),
])
def test_classify_file_names(spark, name, status):
    files = spark.createDataFrame([(f"file:/landing/x/{name}",)], "path string")
    ledger = spark.createDataFrame([("北京农场2016022312每日采收表.xls",)], "file_name string")
    row = A.classify_files(files, ledger).first()
    assert row.status == status


def test_farm_and_stamp_from_names(spark):
    from cropbook.functions import names
    df = spark.createDataFrame([("哈尔滨农场2016041508每日采收表.xls",), ("北京2016041508每日采收表.xls",),
                                ("短每",), ("no marker.xls",)], "n string")
    rows = df.select(names.parse_file_stamp("n").alias("s"), names.parse_farm("n").alias("f"),
                     names.stamp_to_date(F.lit("2016011324")).alias("d")).collect()
    assert [(r.s, r.f) for r in rows] == [("2016041508", "哈尔滨"), ("2016041508", "北京"),
                                          (None, None), (None, None)]
    assert str(rows[0].d) == "2016-01-13"
