"""Tests for the table store: atomic runs, row versioning and backups."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pileon.errors import MissingTableError, StoreConflictError
from pileon.schemas import TIMELINE_POSTS
from pileon.sources import timeline_cache
from pileon.sources.store import Store
from pileon.sources.tables import Tables
from pileon.streaming.runner import read_latest_rows
from tests.comparing import assert_rows
from tests.conftest import stop_at_publish
from tests.rows import RUN_TIME, make_df, pulled


def make_key_value_df(spark, *rows: tuple[int, int]):
    return spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(str, rows))} AS pairs(k, v)"
    ).coalesce(1)


def test_landing_tables_are_conformed_to_declared_schema(spark, tmp_path):
    row = pulled(
        1,
        fetched_at=RUN_TIME.replace(tzinfo=None),
        reply_to_status_id=2,
        note="not declared",
    )
    pq.write_table(pa.Table.from_pylist([row]), tmp_path / "timeline_posts.parquet")
    timeline_df = Tables(spark, tmp_path)["timeline_posts"]
    assert timeline_df.schema == TIMELINE_POSTS
    assert_rows(
        timeline_df.select("fetched_at", "quoted_status_id"), [(RUN_TIME, None)]
    )


def test_interrupted_run_commits_nothing(spark, store):
    with store.run():
        store.replace("a", make_key_value_df(spark, (1, 1)))
    with stop_at_publish(), store.run("job", 1):
        store.append("a", make_key_value_df(spark, (2, 2)))
        with store.run():
            store.replace("b", make_key_value_df(spark, (3, 3)))
    for reader in (store, Store(spark, store.root)):
        assert_rows(reader.read("a"), [(1, 1)])
        assert not reader.has("b")
        assert not reader.finished("job", 1)


def test_reopened_store_finds_latest_run(spark, store):
    for position in range(1, 11):
        with store.run("job", position):
            pass
        reopened_store = Store(spark, store.root)
        assert reopened_store.finished("job", position)
        assert not reopened_store.finished("job", position + 1)


def test_concurrent_writer_raises_conflict(spark, store):
    other_store = Store(spark, store.root)
    with store.run("first", 1):
        pass
    with pytest.raises(StoreConflictError), other_store.run("second", 1):
        pass
    assert other_store.finished("first", 1)


def test_writes_require_active_run_and_reads_require_existing_table(store):
    with pytest.raises(RuntimeError):
        store.forget("a")
    with pytest.raises(MissingTableError):
        store.read("a")


def test_backups_expire_but_stay_on_disk(spark, store):
    folders = []
    for day in range(4):
        with store.run():
            store.back_up("a", f"day{day}", keep=2)
            store.replace("a", make_key_value_df(spark, (day, day)))
        folders += store.folders("a")
    assert store.backups("a") == ["a-day2", "a-day3"]
    assert store.expired_folders() == folders[:1]
    assert all(Path(folder.removeprefix("file:")).is_dir() for folder in folders)
    with pytest.raises(StoreConflictError), store.run():
        store.back_up("a", "day3")
    with store.run():
        store.restore("a", "a-day2")
    assert_rows(store.read("a"), [(1, 1)])


def test_held_backup_is_exempt_from_retention_and_restores_related_state(spark, store):
    with store.run("job", 1):
        store.replace("a", make_key_value_df(spark, (1, 1)))
        store.replace("view", make_key_value_df(spark, (1, 1)))
    with store.run("job", 2):
        held_backup = store.back_up("a", "held", held=True, along=["view*", "job"])
        store.replace("view", make_key_value_df(spark, (2, 2)))
        store.replace("view-too", make_key_value_df(spark, (2, 2)))
        store.back_up("a", "one", keep=1)
        store.back_up("a", "two", keep=1)
    assert (store.backups("a"), store.expired_folders()) == ([held_backup, "a-two"], [])
    with store.run():
        store.restore("a", held_backup)
        store.back_up("a", "three", keep=1)
    assert_rows(store.read("view"), [(1, 1)])
    assert (store.has("view-too"), store.finished("job", 2), store.backups("a")) == (
        False,
        False,
        ["a-three"],
    )


def test_restore_excludes_later_runs_and_is_reversible(spark, store):
    def back_up_and_append(value: int, backup: str) -> None:
        with store.run():
            store.back_up("a", backup)
            for name in ("a", "a_neighbour"):
                store.append(name, make_key_value_df(spark, (value, value)))

    def restore_and_get_keys(backup: str) -> list[int]:
        with store.run():
            store.restore("a", backup)
        return sorted(row.k for row in Store(spark, store.root).read("a").collect())

    back_up_and_append(1, "before-1")
    back_up_and_append(2, "before-2")
    back_up_and_append(3, "before-3")
    assert restore_and_get_keys("a-before-2") == [1]
    back_up_and_append(4, "before-4")
    back_up_and_append(5, "before-5")
    assert restore_and_get_keys("a-before-3") == [1, 2]
    assert restore_and_get_keys("a-before-5") == [1, 4]
    assert store.read("a_neighbour").count() == 5
    assert len(store.expired_folders()) == 2


def test_folder_with_referenced_partition_is_not_expired(spark, store):
    df = make_key_value_df(spark, (1, 1), (2, 2))
    with store.run():
        store.attach(
            "b", store.partition(store.stage("a", df, "k"), "k", 2), df.drop("k").schema
        )
    assert_rows(store.read("b"), [(2,)])
    assert (
        Store(spark, store.root.replace("file:/", "file:///") + "/").expired_folders()
        == []
    )


def test_reads_latest_row_version_across_and_within_runs(spark, store):
    expected = {3: 9, 4: 9, 5: 9}
    with store.run():
        store.replace("a", make_key_value_df(spark, *expected.items()))
    for writes in (
        [[(1, 1), (2, 1), (3, 1)]],
        [[(1, 2), (2, 0)], [(2, 3), (4, 0)], [(2, 1)]],
        [[(3, 0), (1, 4)]],
    ):
        with store.run():
            for changes in writes:
                store.append("a", make_key_value_df(spark, *changes))
                expected.update(changes)
        assert_rows(read_latest_rows(store, "a", "k"), list(expected.items()))


def test_timeline_cache_is_replaced_and_backed_up_per_account(
    spark, store, monkeypatch
):
    def get_cached_ids(screen_name: str, backup: bool = False) -> list[int]:
        return sorted(
            row.status_id
            for row in timeline_cache.read_cache(
                store, screen_name, backup=backup
            ).collect()
        )

    monkeypatch.setattr(timeline_cache, "MAX_LOADS", 2)
    for num_buckets, posts in enumerate(
        [[pulled(1), pulled(2, "Ann")], [pulled(3), pulled(4)], [pulled(5)]], 2
    ):
        timeline_cache.replace_caches(
            store, make_df(spark, "timeline_posts", posts), RUN_TIME, num_buckets
        )
    assert (get_cached_ids("ann"), get_cached_ids("ann", backup=True)) == ([5], [3, 4])
    assert (
        get_cached_ids("Ann"),
        get_cached_ids("Ann", backup=True),
        get_cached_ids("nobody"),
    ) == ([2], [], [])
    assert store.read(timeline_cache.POSTS).count() == 4
