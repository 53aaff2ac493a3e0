"""Replacing, compacting and undoing stored rows: what readers see before, after and in between."""

import pytest
from pyspark.sql import functions as F

from cropbook.plans import ingest
from cropbook.plans.store import FACT_TABLES, FactStore
from cropbook.sources.tables import Tables


def inputs(spark, folder):
    t = Tables(spark, folder)
    return t.landing_files, t.sheet_cells, t.products, t.commercial_products, t.categories


def rows_of(store, name, *columns):
    rows = store.read(name)
    return sorted(map(str, rows.select(*(columns or rows.columns)).collect()))


def test_corrected_workbooks_take_the_place_of_their_old_lines(spark, odd, tmp_path):
    store = FactStore(spark, str(tmp_path / "warehouse"), base_dir=odd)
    files, cells, *catalogues = inputs(spark, odd)
    before = {name: rows_of(store, name) for name in FACT_TABLES}
    with pytest.raises(RuntimeError):
        ingest.replace_corrected_files(store, files, cells, *catalogues, stop_before_publishing=True)
    assert {name: rows_of(store, name) for name in FACT_TABLES} == before

    got = ingest.reload_corrected_workbooks(spark, odd, store.root).collect()
    assert got and all(r.added_harvest_rows + r.added_movement_rows + r.added_forecast_rows > 0 for r in got)
    name_of = lambda path: path.rsplit("/", 1)[1].lower()
    names = {name_of(r.path): r for r in got}
    assert len(names) == len(got)
    ledger = {r.file_id: r.file_name.lower() for r in store.read("file_ledger").collect()}
    for name, kind in zip(FACT_TABLES, ("harvest", "movement", "forecast")):
        old = Tables(spark, odd)[name].collect()
        now = store.read(name).collect()
        new = store.batch(name, max(f.batch for f in store.snapshot().files)).collect()
        kept = [r for r in old if ledger.get(r.file_id) not in names]
        assert sorted(map(str, now)) == sorted(map(str, [*kept, *new]))
        for key, result in names.items():
            assert result[f"removed_{kind}_rows"] == sum(ledger.get(r.file_id) == key for r in old)
            assert result[f"added_{kind}_rows"] == sum(ledger[r.file_id] == key for r in new)

    after, rejects = {name: rows_of(store, name) for name in FACT_TABLES}, rows_of(store, "rejects")
    again = ingest.reload_corrected_workbooks(spark, odd, store.root).collect()
    assert len(again) == len(got)
    assert all(r[f"removed_{kind}_rows"] == r[f"added_{kind}_rows"] for r in again for kind in ("harvest", "movement", "forecast"))
    assert {name: rows_of(store, name) for name in FACT_TABLES} == after and rows_of(store, "rejects") == rejects

    store.compact()
    assert {name: rows_of(store, name) for name in FACT_TABLES} == {n: sorted(set(rows)) for n, rows in after.items()}


def test_an_undone_run_can_be_loaded_again_also_after_compaction(spark, odd, tmp_path):
    store = FactStore(spark, str(tmp_path / "warehouse"), base_dir=odd)
    files, cells, *catalogues = inputs(spark, odd)
    early = files.where(F.col("modified_at") < "2016-04-16")
    tables = (*FACT_TABLES, "file_ledger", "rejects")
    first = ingest.run_from_store(store, early, cells, *catalogues).write(store)
    ingest.run_from_store(store, files, cells, *catalogues).write(store)
    whole = {name: rows_of(store, name) for name in tables}

    undone = {r.table_name: r for r in ingest.undo_run(store, first).collect()}
    assert undone["file_ledger"].rows_removed > 0
    assert all(r.rows_after == r.rows_before - r.rows_removed for r in undone.values())
    assert all(r.rows_removed == 0 for r in ingest.undo_run(store, first).collect())
    again = ingest.run_from_store(store, files, cells, *catalogues).write(store)
    assert store.batch("file_ledger", again).count() == undone["file_ledger"].rows_removed
    assert {name: rows_of(store, name) for name in tables} == whole

    store.compact()
    opened = [f for name in FACT_TABLES for f in store.read(name).inputFiles()]
    assert opened and not any(f"batch_id={again}" in f for f in opened)
    compacted = {name: set(whole[name]) for name in FACT_TABLES}
    assert {name: set(rows_of(store, name)) for name in FACT_TABLES} == compacted
    lines = {name: store.batch(name, again).count() for name in FACT_TABLES}
    undone = {r.table_name: r for r in ingest.undo_run(store, again).collect()}
    assert {name: undone[name].rows_removed for name in FACT_TABLES} == lines and sum(lines.values())
    assert all(r.rows_after == r.rows_before - r.rows_removed for r in undone.values())
    ingest.run_from_store(store, files, cells, *catalogues).write(store)
    assert {name: set(rows_of(store, name)) for name in FACT_TABLES} == compacted
