import random
import shutil
from datetime import datetime, timedelta, timezone
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.rows import to_multiset, make_df
from timbreline.schemas import INSTRUMENTS, PROGRESS, STAGING, TRENDS
from timbreline.sources import scratch
from timbreline.sources.store import KeyViolationError, Store

HARP, OBOE = ("harp", "h", 1), ("oboe", None, 2)


def test_create_tables_preserves_existing_rows(spark, store):
    store.instruments.insert(make_df(spark, INSTRUMENTS, [HARP]))
    reopened = Store(spark, store.root)
    reopened.create_tables()
    assert reopened.instruments.read().collect() == [HARP]


def test_clear_preserves_schema(spark, store):
    store.instruments.insert(make_df(spark, INSTRUMENTS, [HARP]))
    store.instruments.clear()
    assert store.instruments.read().isEmpty()
    assert store.instruments.read().schema == INSTRUMENTS.schema


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Store(spark, str(tmp_path)).trends.read()


def test_insert_defaults_omitted_columns_and_preserves_explicit_nulls(spark, store):
    store.progress.insert(spark.sql("SELECT 'harp' AS instrument_name"))
    store.progress.insert(make_df(spark, PROGRESS, [("oboe", None, None, None, None)]))
    harp, oboe = sorted(store.progress.read().collect())
    assert harp[:4] == ("harp", 0, 0, False)
    assert abs(
        harp.last_updated.replace(tzinfo=timezone.utc) - datetime.now(timezone.utc)
    ) < timedelta(minutes=10)
    assert oboe == ("oboe", None, None, None, None)


@pytest.mark.parametrize("rows", [[(None, "x", 3)], [OBOE, OBOE], [OBOE, HARP]])
def test_insert_rejects_null_duplicate_and_existing_keys(spark, store, rows):
    store.instruments.insert(make_df(spark, INSTRUMENTS, [HARP]))
    with pytest.raises(KeyViolationError):
        store.instruments.insert(make_df(spark, INSTRUMENTS, rows))
    assert store.instruments.read().collect() == [HARP]


def test_failed_replace_preserves_existing_rows(spark, store):
    store.instruments.replace(make_df(spark, INSTRUMENTS, [HARP]))
    failing_df = make_df(spark, INSTRUMENTS, [OBOE]).withColumn(
        "instrument_uuid", F.raise_error("lost")
    )
    with pytest.raises(PySparkException):
        store.instruments.replace(failing_df)
    assert store.instruments.read().collect() == [HARP] and not store.unused_folders()


def _list_table_files(table):
    return {
        path
        for path in Path(table.folder).rglob("*")
        if path.suffix in (".parquet", ".json")
    }


def test_keep_superseded_gives_readers_snapshot_isolation(spark, store):
    store = Store(spark, store.root, keep_superseded=True)
    store.instruments.replace(make_df(spark, INSTRUMENTS, [HARP]))
    old_version_df = store.instruments.read()
    store.instruments.replace(make_df(spark, INSTRUMENTS, [OBOE]))
    assert (old_version_df.collect(), store.instruments.read().collect()) == (
        [HARP],
        [OBOE],
    )


def test_repeated_upserts_leave_no_read_time_joins_or_orphan_files(
    spark, store, capsys
):
    table, rng = store.instruments, random.Random(0)
    expected = {f"n{index}": 0 for index in range(6, 100)}
    table.append(make_df(spark, INSTRUMENTS, [(name, None, 0) for name in expected]))
    for batch_id in range(1, 11):
        upsert_key = f"n{rng.randrange(12)}"
        table.upsert(
            make_df(spark, INSTRUMENTS, [(upsert_key, None, batch_id)]),
            label=f"turn {batch_id}",
        )
        expected[upsert_key] = batch_id
    assert to_multiset(table.read().drop("instrument_uuid")) == to_multiset(
        expected.items()
    )
    table.read().explain()
    assert "Join" not in capsys.readouterr().out
    assert (
        len(_list_table_files(table)) == len(table.read().inputFiles()) + 1
        and not store.unused_folders()
    )


def test_swap_preserves_other_partitions_and_deletes_superseded_files(spark, store):
    table = store.instruments
    partition_col = F.col("instrument_name")
    table.swap((), make_df(spark, INSTRUMENTS, [HARP, OBOE]), partition_col)
    oboe_files = table.read(["oboe"]).inputFiles()
    table.swap(
        ["harp"], make_df(spark, INSTRUMENTS, [("harp", "new", 1)]), partition_col
    )
    assert to_multiset(table.read(partition_as="home")) == to_multiset(
        [("harp", "new", 1, "harp"), (*OBOE, "oboe")]
    )
    assert (
        table.read(["oboe"]).inputFiles() == oboe_files
        and len(_list_table_files(table)) == 3
    )
    table.clear()
    assert [path.name for path in Path(table.folder).iterdir()] == ["_versions"]


def test_unused_folders_from_previous_run_are_listed_but_not_deleted(
    spark, store, tmp_path
):
    old_folder = store.instruments.replace(make_df(spark, INSTRUMENTS, [HARP])).name
    copied_store = Store(
        spark, str(shutil.copytree(store.root, tmp_path / "inherited"))
    )
    files_before = _list_table_files(copied_store.instruments)
    copied_store.instruments.replace(make_df(spark, INSTRUMENTS, [OBOE]))
    assert files_before < _list_table_files(copied_store.instruments)
    assert copied_store.unused_folders() == [
        f"{copied_store.instruments.folder}/{old_folder}"
    ]


@pytest.mark.parametrize("copies", [2, 200])
def test_upsert_replaces_all_fact_rows_for_instrument(strained_spark, store, copies):
    spark = strained_spark
    store = Store(strained_spark, store.root)
    old = ("harp", "A", 1990, "US")
    other = ("oboe", "A", 1990, "US")
    new = ("harp", "B", 1991, "GB")
    store.trends.insert(make_df(spark, TRENDS, [old, old, other]))
    store.trends.upsert(make_df(spark, TRENDS, [new] * copies))
    assert to_multiset(store.trends.read()) == to_multiset([other] + [new] * copies)


def test_labelled_write_is_idempotent(spark, store):
    store.instruments.append(make_df(spark, INSTRUMENTS, [HARP]), label="batch 1")
    retry_result = store.instruments.append(
        make_df(spark, INSTRUMENTS, [OBOE]), label="batch 1"
    )
    assert retry_result is None and store.instruments.read().collect() == [HARP]


def test_working_copy_does_not_modify_snapshot(odd_data):
    mtimes_before = {
        path: path.stat().st_mtime_ns for path in Path(odd_data.folder).iterdir()
    }
    working_copy = Store.working_copy(odd_data, STAGING)
    assert working_copy.staging.read().count() == odd_data.staging.count()
    working_copy.staging.clear()
    assert {
        path: path.stat().st_mtime_ns for path in Path(odd_data.folder).iterdir()
    } == mtimes_before


def test_scratch_folder_is_under_checkpoint_folder(spark):
    assert scratch.make_scratch_folder(spark, "test").startswith(
        scratch.get_checkpoint_folder(spark)
    )


def test_cluster_without_checkpoint_folder_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_FOLDER_SETTING):
        scratch.get_checkpoint_folder(cluster_session)
