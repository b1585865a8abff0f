"""Tests for store commits, the writer lease and scratch space."""

import os
import time
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest

from earnmark.session import (
    CHECKPOINT_SETTING,
    checkpoint,
    scratch_space,
    get_shared_folder,
)
from earnmark.sources.filesystem import Folder
from earnmark.sources.lease import CLAIMS_DIR, StoreBusyError, lease
from earnmark.sources.store import Store, open_tables, create_working_copy
from tests.support import to_multiset


def test_staged_rows_are_not_visible_until_committed(spark, store):
    snapshot_df = store.write("numbers", spark.range(2))
    staged = store.stage("numbers", spark.range(5))
    assert Store(spark, store.root).read("numbers").count() == 2

    store.commit({"numbers": staged}, {"note": "five"})
    reopened = Store(spark, store.root)
    assert (reopened.read("numbers").count(), reopened.mark("note")) == (5, "five")
    assert snapshot_df.count() == 2


def test_commit_from_stale_snapshot_is_rejected(spark, store):
    stale_store = Store(spark, store.root)
    store.commit({}, {"winner": "first"})
    with pytest.raises(StoreBusyError):
        stale_store.commit({}, {"winner": "second"})
    assert Store(spark, store.root).mark("winner") == "first"


def test_store_lease_is_exclusive_and_reentrant(spark, store):
    other_store = Store(spark, store.root)
    with store.exclusive(), store.exclusive():
        store.commit({}, {"seen": True})
        with pytest.raises(StoreBusyError), other_store.exclusive():
            pass
    with other_store.exclusive():
        assert other_store.mark("seen")


def test_stale_lease_expires_and_active_lease_is_renewed(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    stale_lease_file = tmp_path / CLAIMS_DIR / "killed"
    stale_lease_file.parent.mkdir()
    stale_lease_file.touch()
    os.utime(stale_lease_file, (0, time.time() - 60))
    with lease(folder, expiry=2):
        time.sleep(2.5)
        with pytest.raises(StoreBusyError), lease(folder, expiry=2):
            pass


def test_failed_renewal_is_retried_and_expired_lease_blocks_commits(
    spark, store, monkeypatch
):
    monkeypatch.setattr("earnmark.sources.store.lease", partial(lease, expiry=2))
    write_text, failures = Folder.write_text, []

    def flaky_write(folder, name, text):
        if name.startswith(CLAIMS_DIR) and failures:
            raise failures.pop()
        write_text(folder, name, text)

    monkeypatch.setattr(Folder, "write_text", flaky_write)
    with store.exclusive():
        failures.append(OSError("briefly unreachable"))
        time.sleep(2)
        store.commit({}, {"survived": True})
        failures += [OSError("unreachable")] * 100
        time.sleep(2)
        with pytest.raises(StoreBusyError, match="could not renew"):
            store.commit({}, {"survived": False})
    assert Store(spark, store.root).mark("survived")


def test_reclaim_deletes_only_superseded_writes_from_current_run(spark, store):
    Store(spark, store.root).write("numbers", spark.range(1))
    store.write("numbers", spark.range(2))
    replaced_bytes = store.bytes_of(store.table("numbers").folders)
    store.write("numbers", spark.range(3))
    uncommitted = store.stage("numbers", spark.range(4))

    assert store.reclaim() == {"numbers": replaced_bytes} and not store.reclaim()
    assert (store.read("numbers").count(), uncommitted.read(spark).count()) == (3, 4)
    assert len(store.obsolete_folders()) == 2


def test_append_keeps_folder_count_bounded(spark, store, monkeypatch):
    monkeypatch.setattr("earnmark.sources.store.MAX_APPENDED_FOLDERS", 3)
    store.write("numbers", spark.range(8, 1000))
    (largest_folder,) = store.table("numbers").folders
    for number in range(8):
        staged = store.stage("numbers", spark.range(number, number + 1))
        store.commit({"numbers": store.appended("numbers", staged)})
        assert len(store.table("numbers").folders) <= 3
    assert largest_folder in store.table("numbers").folders
    assert to_multiset(store.read("numbers")) == to_multiset(zip(range(1000)))


def test_create_missing_preserves_existing_tables(spark, store):
    store.write("raw_deals", spark.range(3))
    store.create_missing()
    assert store.read("raw_deals").count() == 3


def test_obsolete_folders_are_listed_but_not_removed(spark, store):
    df = spark.range(2).selectExpr("id", "id AS part")
    replaced = store.stage("numbers", df)
    partitioned = store.stage("numbers", df, partition_by="part")
    store.commit({"numbers": partitioned.only(["1"])})
    assert set(store.obsolete_folders()) == {
        *replaced.folders,
        *partitioned.only(["0"]).folders,
    }
    assert replaced.read(spark).count() == 2


def test_working_copy_does_not_modify_source(spark, store):
    store.write("raw_deals", spark.range(3))
    working_copy = create_working_copy(open_tables(spark, store.root))
    assert working_copy.read("raw_deals").count() == 3
    working_copy.write("raw_deals", spark.range(1))
    assert Store(spark, store.root).read("raw_deals").count() == 3


def test_checkpoints_use_shared_folder_and_scratch_space_is_cleaned_up(spark):
    with scratch_space(spark) as scratch_dir:
        df = checkpoint(spark.range(2), scratch_dir)
        assert to_multiset(df) == to_multiset([(0,), (1,)])
        assert scratch_dir.startswith(Folder(spark, get_shared_folder(spark)).path)
    assert not Path(scratch_dir.removeprefix("file:")).exists()


def test_cluster_requires_configured_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={CHECKPOINT_SETTING: "hdfs:///shared"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
