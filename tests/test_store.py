"""What readers see of a warehouse when runs stop halfway, and which files a report opens."""

import os

import pytest
from cropbook.plans import ingest
from cropbook.plans.store import SNAPSHOTS, TABLE_COLUMNS, FactStore


@pytest.fixture(scope="module")
def loaded(spark, sf0001, tmp_path_factory):
    """A warehouse after one finished run."""
    root = str(tmp_path_factory.mktemp("store") / "warehouse")
    ingest.ingest_workbooks(spark, sf0001, warehouse=root)
    return FactStore(spark, root, base_dir=sf0001)


def _counts(store):
    return {name: store.count(name) for name in TABLE_COLUMNS}


def test_a_run_stopped_after_its_ledger_is_loaded_once_by_the_next(spark, sf0001, loaded, tmp_path):
    root = str(tmp_path / "warehouse")
    store = FactStore(spark, root, base_dir=sf0001)
    before = _counts(store)
    with pytest.raises(RuntimeError):
        ingest._run(spark, sf0001, store).write(store, stop_before_publishing=True)
    assert os.listdir(store.location("file_ledger"))
    assert _counts(store) == before
    ingest.ingest_workbooks(spark, sf0001, warehouse=root)
    assert _counts(store) == _counts(loaded)


def test_tables_without_a_snapshot_are_no_empty_ledger(spark, sf0001, loaded, tmp_path):
    root = tmp_path / "warehouse"
    root.mkdir()
    os.symlink(loaded.location("file_ledger"), root / "file_ledger")
    with pytest.raises(FileNotFoundError, match=SNAPSHOTS):
        FactStore(spark, str(root), base_dir=sf0001).read("file_ledger")


def test_few_files_per_table_and_day(loaded):
    files = [(f.table, f.day) for f in loaded.snapshot().files]
    assert {"harvest_lines", "movement_lines", "forecast_lines"} < {table for table, _ in files}
    assert max(map(files.count, files)) <= 2


def test_unreadable_files_stay_listed_by_a_run_that_loads_nothing(spark, odd, tmp_path):
    root = str(tmp_path / "warehouse")

    def unreadable():
        return sorted(r.path for r in ingest.collect_rejects(spark, odd, warehouse=root)
                      .where("reason = 'unreadable'").collect())

    first = unreadable()
    assert first
    assert unreadable() == first
