import pytest

from curbflow import cli
from curbflow.maintenance import compaction
from curbflow.sources import versions
from curbflow.sources.store import Store, Table
from tests.stops import SimulatedCrash
from tests.support import collect_tuples

NUMBERS = Table("numbers", partition_by=("part",))


def numbers(spark, *rows):
    return spark.createDataFrame(list(rows), "part int, value string")


def read_stored_rows(spark, path):
    return set(collect_tuples(Store(spark, path).read(NUMBERS)))


@pytest.fixture
def store(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.replace(NUMBERS, numbers(spark, (1, "a"), (-2, "b"), (None, "c")))
    store.publish()
    return store


def test_changes_are_invisible_until_committed(spark, tmp_path, store):
    before = read_stored_rows(spark, tmp_path)
    store.append(NUMBERS, numbers(spark, (1, "d")))
    assert read_stored_rows(spark, tmp_path) == before
    store.publish()
    assert read_stored_rows(spark, tmp_path) == {*before, (1, "d")}


def test_partition_overwrite_can_drop_a_partition_and_preserves_others(
    spark, tmp_path, store
):
    unchanged_files = store.read(NUMBERS, [(-2,)]).inputFiles()
    store.replace(NUMBERS, numbers(spark, (1, "new")), [(1,), (None,)])
    store.publish()
    assert read_stored_rows(spark, tmp_path) == {(1, "new"), (-2, "b")}
    assert store.read(NUMBERS, [(-2,)]).inputFiles() == unchanged_files
    assert store.partitions(NUMBERS) == {(1,), (-2,)}
    superseded = store.superseded_folders()
    assert len(superseded) == 2
    assert not any(
        old in file for old in superseded for file in store.read(NUMBERS).inputFiles()
    )


def test_failed_transaction_is_rolled_back(spark, tmp_path, store):
    before = read_stored_rows(spark, tmp_path)
    with pytest.raises(SimulatedCrash), store.transaction():
        store.append(NUMBERS, numbers(spark, (1, "abandoned")))
        raise SimulatedCrash
    with store.transaction():
        store.append(NUMBERS, numbers(spark, (1, "kept")))
    assert read_stored_rows(spark, tmp_path) == {*before, (1, "kept")}


def test_reads_have_snapshot_isolation(spark, store):
    snapshot = store.read(NUMBERS)
    store.replace(NUMBERS, numbers(spark))
    store.publish()
    assert (snapshot.count(), store.read(NUMBERS).count()) == (3, 0)
    assert store.read(NUMBERS).schema == snapshot.schema


def test_stale_writer_cannot_commit(spark, tmp_path, store):
    Store(spark, tmp_path).publish()
    with pytest.raises(FileExistsError):
        store.publish()


def test_reading_unknown_table_raises(store):
    with pytest.raises(FileNotFoundError, match="other"):
        store.read(Table("other"))


def test_latest_version_lookup_spans_directories_and_ignores_drafts(
    spark, tmp_path, store
):
    for version in (999, 1000, 2_000_001):
        versions.commit_version(
            store.folder, {"version": version, "batch_id": None, "tables": {}}
        )
    store.folder.create_text(
        f"{versions.version_path(3_000_000)}.draft", "half written"
    )
    assert Store(spark, tmp_path).version == 2_000_001


@pytest.mark.parametrize(
    "table", [NUMBERS, Table("numbers")], ids=["partitioned", "plain"]
)
def test_small_appends_are_compacted(spark, tmp_path, monkeypatch, table):
    monkeypatch.setattr(compaction, "MOST_SMALL_FOLDERS", 3)
    store = Store(spark, tmp_path)
    rows = [(None, letter) for letter in "abcdd"]
    for row in rows:
        with store.transaction():
            compaction.append_with_compaction(
                store, table, numbers(spark, row).coalesce(1)
            )
    store.append(table, numbers(spark))
    assert len(store.folders(table)) == 3
    cli.main(["compact", str(tmp_path)])
    compacted = Store(spark, tmp_path).read(table)
    assert (
        len(compacted.inputFiles()) == 1 and sorted(collect_tuples(compacted)) == rows
    )


def test_compaction_that_loses_rows_is_not_committed(
    spark, tmp_path, monkeypatch, store
):
    with store.transaction():
        store.append(NUMBERS, numbers(spark, (1, "d")))
    before = read_stored_rows(spark, tmp_path)
    write = store.replace_folders
    monkeypatch.setattr(
        store, "replace_folders", lambda table, df, old: write(table, df.limit(1), old)
    )
    with pytest.raises(RuntimeError, match="do not hold"):
        compaction.compact(store, NUMBERS)
    store.discard_superseded()
    assert read_stored_rows(spark, tmp_path) == before
