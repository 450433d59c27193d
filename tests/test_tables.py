"""Tests for table storage: load validation across backends, the catalog, and keyed upserts."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from roomtally.errors import MissingInputError, RowCountError
from roomtally.sources.keyed import DELETED_COLUMN, KeyedTable, partition_by_id_range
from roomtally.sources.tables import Namespace, Warehouse, get_table_sizes
from tests.comparison import collect_sorted_tuples
from tests.rows import history, make_dirty_bookings, table
from tests.shuffles import make_wide_bookings_df


@pytest.fixture
def namespace(spark, tmp_path):
    return Namespace.create(spark, tmp_path.name.lower(), str(tmp_path / "namespace"))


@pytest.fixture(params=["warehouse", "namespace", "database"])
def store(request):
    return request.getfixturevalue(request.param)


def _make_notes_df(spark, *rows):
    return table(spark, "row_id long, note string", rows)


def test_load_rejects_append_schema_mismatch_and_unknown_strategy(spark, warehouse):
    warehouse.load("notes", _make_notes_df(spark, (1, "a")))
    with pytest.raises(ValueError, match="columns note are not on both sides"):
        warehouse.load("notes", _make_notes_df(spark, (2, "b")).drop("note"), "append")
    with pytest.raises(ValueError, match="strategy"):
        warehouse.load("notes", _make_notes_df(spark), "merge")


def test_load_raises_on_row_count_mismatch(spark, tmp_path):
    class LossyWarehouse(Warehouse):
        def _write(self, table_name, df, mode):
            return super()._write(table_name, df.filter("row_id > 1"), mode) + 1

    with pytest.raises(
        RowCountError, match="holds 1 rows, but 0 were there and 2 were sent"
    ):
        LossyWarehouse(spark, tmp_path).load(
            "notes", _make_notes_df(spark, (1, "a"), (2, "b"))
        )


def test_warehouse_drop_deletes_managed_files_and_archives_external_files(
    spark, warehouse
):
    warehouse.load("plain", _make_notes_df(spark, (1, "a")))
    warehouse.keyed("merged").create_if_missing(
        _make_notes_df(spark), ["row_id"], partition_by_id_range("row_id")
    )
    _make_notes_df(spark, (2, "b")).write.parquet(warehouse.path("foreign"))
    for table_name in ["plain", "merged", "foreign"] * 2:
        warehouse.drop(table_name)
    assert warehouse.table_names() == []
    (archived_dir,) = Path(warehouse.location).iterdir()
    assert archived_dir.name.startswith("_retired-foreign") and any(
        archived_dir.glob("part-*")
    )


def test_put_batch_is_idempotent_and_archives_previous_run_files(spark, warehouse):
    _make_notes_df(spark, (1, "a")).write.parquet(
        f"{warehouse.path('notes')}/stream_batch=1"
    )
    for batch_id in (1, 2, 2):
        warehouse.put_batch("notes", _make_notes_df(spark, (batch_id, "b")), batch_id)
    assert collect_sorted_tuples(warehouse.read("notes")) == [(1, "b"), (2, "b")]
    (archived_dir,) = Path(warehouse.path("notes")).glob("_*")
    assert any(archived_dir.glob("part-*"))


def test_read_rejects_partially_written_table(spark, warehouse):
    warehouse.load("notes", _make_notes_df(spark, (1, "a")))
    Path(warehouse.path("notes"), "_SUCCESS").unlink()
    Path(warehouse.path("notes"), "_temporary").mkdir()
    with pytest.raises(MissingInputError, match="never completed"):
        warehouse.read("notes")


def test_catalog_excludes_views_and_deletes_data_on_drop(spark, namespace, tmp_path):
    namespace.replace_all(
        {"kept": _make_notes_df(spark, (1, "a")), "dropped": _make_notes_df(spark)}
    )
    _make_notes_df(spark).createOrReplaceTempView("only_a_view")
    assert collect_sorted_tuples(get_table_sizes(namespace)) == [
        ("dropped", 0, 2),
        ("kept", 1, 2),
    ]
    namespace.drop("dropped")
    namespace.drop("dropped")
    assert namespace.table_names() == ["kept"]
    assert [path.name for path in (tmp_path / "namespace").iterdir()] == ["kept"]


@pytest.fixture
def keyed(spark, tmp_path):
    notes_table = KeyedTable(spark, str(tmp_path / "notes"), kept_versions=5)
    notes_table.create_if_missing(
        _make_notes_df(spark, (1, "a"), (2, "b")),
        ["row_id"],
        partition_by_id_range("row_id", 2),
    )
    return notes_table


def test_upserts_and_deletes_across_partitions_match_expected_snapshots(spark, keyed):
    snapshots = [{1: "a", 2: "b"}]
    for delta in [
        {2: "B", 3: "c"},
        {1: None},
        {1: "again", 3: None},
        {4: "d", 9: None},
    ]:
        keyed.upsert(
            _make_notes_df(spark, *delta.items()), delete_when=F.col("note").isNull()
        )
        snapshots.append(
            {key: note for key, note in (snapshots[-1] | delta).items() if note}
        )
    assert [
        dict(keyed.read(as_of=version).collect()) for version in range(5)
    ] == snapshots
    changed_rows = collect_sorted_tuples(
        keyed.written_since(1), "row_id", DELETED_COLUMN
    )
    assert changed_rows == [(1, False), (3, True), (4, False), (9, True)]


def test_upserts_and_deletes_apply_to_any_file_size_and_compact_small_files(
    spark, tmp_path
):
    initial_df = make_wide_bookings_df(spark, 6_000).selectExpr(
        "row_id", "country AS note"
    )
    notes_table = KeyedTable(spark, str(tmp_path / "notes"))
    notes_table.create_if_missing(
        initial_df, ["row_id"], partition_by_id_range("row_id")
    )
    expected = dict(initial_df.collect())
    for delta in [
        {1: "a", 2: None, 7_000: "b"},
        {1: None, 2: "c", 6_000: "d"},
        {7_000: "e"},
    ]:
        notes_table.upsert(
            _make_notes_df(spark, *delta.items()), delete_when=F.col("note").isNull()
        )
        expected = {key: note for key, note in (expected | delta).items() if note}
        assert collect_sorted_tuples(notes_table.read()) == sorted(expected.items())
        assert len(notes_table.read().inputFiles()) <= 3


def test_single_task_writes_more_partitions_than_open_file_limit(spark, tmp_path):
    ids_table = KeyedTable(spark, str(tmp_path / "ids"))
    ids_table.create_if_missing(spark.range(200, numPartitions=1), ["id"], "id % 50")
    assert collect_sorted_tuples(ids_table.read()) == [(n,) for n in range(200)]


def test_upsert_skips_retried_version_and_rejects_stale_version(spark, keyed):
    keyed.upsert(_make_notes_df(spark, (1, "first")), version=5)
    keyed.upsert(_make_notes_df(spark, (1, "retried")), version=5)
    with pytest.raises(ValueError, match="at version 5"):
        keyed.upsert(_make_notes_df(spark, (1, "stale")), version=4)
    assert collect_sorted_tuples(keyed.read()) == [(1, "first"), (2, "b")]


def test_uncommitted_write_is_ignored(spark, keyed):
    keyed.upsert(_make_notes_df(spark, (1, "stopped")))
    max(Path(keyed.path).glob("version-*/manifest.json")).unlink()
    assert collect_sorted_tuples(keyed.read()) == [(1, "a"), (2, "b")]
    keyed.upsert(_make_notes_df(spark, (2, "next")))
    assert collect_sorted_tuples(keyed.read()) == [(1, "a"), (2, "next")]


def test_repeated_upserts_use_partition_pruning_and_expire_old_versions(
    spark, tmp_path
):
    notes_table = KeyedTable(spark, str(tmp_path / "notes"))
    initial_rows = [(row_id, "old") for row_id in range(40)]
    notes_table.create_if_missing(
        _make_notes_df(spark, *initial_rows),
        ["row_id"],
        partition_by_id_range("row_id", 10),
    )

    # Corrupt the other partitions so that any attempt to read them fails.
    file_backups = {
        path: path.read_bytes() for path in tmp_path.glob("*/*/rows/*=[012]/part-*")
    }
    for path in file_backups:
        path.write_bytes(b"not parquet")
    for step in range(50):
        notes_table.upsert(_make_notes_df(spark, (39, f"edit {step}")))
    assert notes_table.read(near=_make_notes_df(spark, (31, None))).count() == 10
    for path, content in file_backups.items():
        assert path.read_bytes() == b"not parquet"
        path.write_bytes(content)

    assert len(file_backups) >= 3 and collect_sorted_tuples(notes_table.read()) == [
        *initial_rows[:39],
        (39, "edit 49"),
    ]
    assert len(list(tmp_path.glob("*/version-*"))) == 1 + notes_table.kept_versions
    with pytest.raises(MissingInputError, match="does not keep version 47"):
        notes_table.read(as_of=47)


def test_keep_from_retains_versions_for_lagging_consumer(spark, keyed):
    keyed.kept_versions = 1
    for step in range(3):
        keyed.upsert(_make_notes_df(spark, (step, "new")), keep_from=1)
    assert collect_sorted_tuples(keyed.read(as_of=1)) == [
        (0, "new"),
        (1, "a"),
        (2, "b"),
    ]
    assert collect_sorted_tuples(keyed.written_since(1), "row_id") == [(1,), (2,)]
