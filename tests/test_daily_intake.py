"""Test incremental ingestion of timeline and page files across consecutive runs, including late and duplicate data."""

import random
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pileon.operators.id_ranges import ALL_IDS, IdRanges
from pileon.plans import counters, repair
from pileon.plans.consolidation import consolidate
from pileon.plans.scoring import score_accounts, score_timeline
from pileon.plans.stored_log import (
    LAST_SCRAPE,
    LOG,
    create_log,
    read_log,
    restore_log,
    rewrite_log,
    init_from_landed_table,
    get_or_build_view,
)
from pileon.queries import scoring_sql
from pileon.queries.trial import DEFAULT_SETTINGS
from pileon.sources.store import Store
from pileon.sources.tables import Tables
from tests.awkward import generate_edge_case_tables
from tests.comparing import assert_matches_sql, assert_rows, data_dir, to_tuples
from tests.conftest import stop_at_publish
from tests.rows import account, ago, make_arrow_table, make_df, logged, page, pulled


@pytest.fixture
def score_day(spark, tmp_path, store, deliver):
    """Return a function that scores the delivered data at a given day offset. The watermark for `ann` starts at 10."""
    deliver("accounts", account(1, "ann"))
    with store.run():
        store.replace(LOG, make_df(spark, LOG, [logged(10)]))

    def run_daily_job(
        day: int, direction: str = "since", **overrides
    ) -> dict[int, int]:
        settings = replace(DEFAULT_SETTINGS, run_time=ago(-24 * day), **overrides)
        added_df = score_accounts(Tables(spark, tmp_path), store, settings, direction)
        return dict(added_df.select("status_id", "reply_count").collect())

    return run_daily_job


def get_fetch_counts(store) -> list[tuple[int, int]]:
    return [
        (load.n_fetches, load.n_failed) for load in counters.get_load_history(store)
    ]


@given(st.sets(st.integers(-20, 20)), st.sets(st.integers(-20, 20)), st.integers(1, 5))
def test_id_ranges_behave_like_sets(left_ids, right_ids, max_ranges):
    def to_set(ranges: IdRanges) -> set[int]:
        return {n for low, high in ranges.bounds for n in range(low, high + 1)}

    left, right = (IdRanges(zip(ids, ids)) for ids in (left_ids, right_ids))
    assert (to_set(left | right), to_set(left - right)) == (
        left_ids | right_ids,
        left_ids - right_ids,
    )
    assert (
        to_set(left.widened(max_ranges)) >= left_ids
        and len(left.widened(max_ranges).bounds) <= max_ranges
    )
    assert to_set(left.buckets(2)) == {n >> 2 for n in left_ids}
    assert not left - ALL_IDS and (ALL_IDS - left | left).bounds == [
        (-(2**63), 2**63 - 1)
    ]


@pytest.mark.parametrize(
    "published", [False, True], ids=["before the marker", "after the marker"]
)
def test_loads_count_each_fetch_once_despite_failures_and_duplicates(
    spark, tmp_path, store, deliver, published
):
    def load() -> None:
        counters.update_counters(Tables(spark, tmp_path), store, DEFAULT_SETTINGS)

    deliver("post_pages", page(1, 5), page(1, 5), page(2, 6), page(2**60, 7))
    load()
    deliver(
        "post_pages",
        page(1, 5),
        page(1, 4, fetched_at=ago(90)),
        page(2, html=None, fetched_at=ago(0)),
    )
    with stop_at_publish(published=published):
        load()
    load()
    load()
    assert get_fetch_counts(store) == [(3, 0), (3, 1)]
    expected = [
        (1, "ann", ago(1), 5, 1, 2, 0),
        (2, "ann", ago(0), -42, 2, 2, 1),
        (2**60, "ann", ago(1), 7, 1, 1, 0),
    ]
    assert_rows(counters.read_latest_counters(store), expected)
    assert "html" not in store.read(counters.READINGS).columns
    consolidate(store, counters.READINGS)
    assert_rows(counters.read_latest_counters(store), expected)


def test_overwritten_file_is_reingested(spark, tmp_path, store):
    for pages in ([page(1, 5)], [page(1, 5), page(1, 9, fetched_at=ago(0))]):
        pq.write_table(
            make_arrow_table("post_pages", pages), tmp_path / "post_pages.parquet"
        )
        counters.update_counters(Tables(spark, tmp_path), store, DEFAULT_SETTINGS)
    assert_rows(
        counters.read_latest_counters(store).select("reply_count", "n_fetches"),
        [(9, 2)],
    )


def test_ingests_partitioned_files_with_special_characters_in_names(
    spark, tmp_path, store
):
    for status_id, name in enumerate(["ann", "bo"]):
        (
            partition_dir := tmp_path / "post_pages.parquet" / f"screen_name={name}"
        ).mkdir(parents=True)
        table = make_arrow_table("post_pages", [page(status_id)]).drop_columns(
            "screen_name"
        )
        pq.write_table(table, partition_dir / "a b [1]{2}%20*.parquet")
        counters.update_counters(Tables(spark, tmp_path), store, DEFAULT_SETTINGS)
    assert_rows(
        counters.read_latest_counters(store).select("screen_name", "load_no"),
        [("ann", 1), ("bo", 2)],
    )


def test_scoring_from_preloaded_counters_matches_sql_without_reloading_pages(
    spark, store
):
    tables = Tables(spark, data_dir("sf0.01"))
    init_from_landed_table(store, tables)
    counters.update_counters(
        tables, store, replace(DEFAULT_SETTINGS, id_bucket_bits=58)
    )
    added_df = score_accounts(tables, store, DEFAULT_SETTINGS).drop(
        "log_seq", "status_id_post", "text_post", "timestamp_post"
    )
    assert_matches_sql(
        added_df, scoring_sql.POSTS_SCORED_SINCE_MARKS, data_dir("sf0.01")
    )
    assert len(counters.get_load_history(store)) == 1


def test_late_pages_and_refetches_are_scored_and_parsed_once(store, deliver, score_day):
    deliver(
        "timeline_posts",
        pulled(20),
        pulled(30),
        pulled(40),
        pulled(50, created_at=ago(1)),
    )
    deliver(
        "post_pages", page(5), page(20, 1), page(25, 7), page(30, "no"), page(50, 2)
    )
    assert score_day(0) == {20: 1}
    deliver(
        "post_pages", page(30, 3, fetched_at=ago(0)), page(40, 4, fetched_at=ago(99))
    )
    deliver("post_pages", page(50, 9, fetched_at=ago(2)))
    deliver("timeline_posts", pulled(25, fetched_at=ago(99)))
    assert score_day(1) == {25: 7, 30: 3, 40: 4, 50: 2}
    assert score_day(2) == {}
    assert get_fetch_counts(store) == [(3, 1), (4, 0)]


def test_scores_existing_posts_of_newly_enabled_account(deliver, score_day):
    deliver("timeline_posts", pulled(3, "bo"), pulled(20))
    deliver("post_pages", page(3, 8), page(20, 1))
    assert score_day(0) == {20: 1}
    deliver("accounts", account(2, "bo"))
    assert score_day(1) == {3: 8}


def test_late_fetch_under_old_screen_name_is_not_scored(deliver, score_day):
    deliver("accounts", account(2, "was_ann"))
    deliver("timeline_posts", pulled(9))
    deliver("post_pages", page(9))
    assert score_day(0) == {}
    deliver("timeline_posts", pulled(9, "was_ann", fetched_at=ago(99)))
    assert score_day(1) == {}


def test_posts_are_reprocessed_when_repair_lowers_watermark(store, deliver, score_day):
    deliver("timeline_posts", pulled(9), pulled(20))
    deliver("post_pages", page(9, 8), page(20, 1))
    assert score_day(0) == {20: 1}
    repair.sort_by_account(store, DEFAULT_SETTINGS)
    assert score_day(1) == {}
    rewrite_log(store, read_log(store).where("status_id = 10"))
    assert score_day(2) == {20: 1}
    rewrite_log(store, read_log(store).limit(0))
    assert score_day(3) == {9: 8, 20: 1}


def test_initial_load_uses_older_posts_when_latest_change_screen_name(
    deliver, score_day
):
    deliver("timeline_posts", *(pulled(n, "bo") for n in range(1, 7)))
    deliver("post_pages", *(page(n, n) for n in range(1, 7)))
    assert score_day(0, first_load_posts=2) == {}
    deliver("timeline_posts", *(pulled(n, "now_bo", fetched_at=ago(0)) for n in (5, 6)))
    deliver("accounts", account(2, "bo"))
    assert score_day(1, first_load_posts=2) == {3: 3, 4: 4}


def test_backfill_scores_posts_older_than_initial_load(deliver, score_day):
    deliver("accounts", account(2, "bo"))
    deliver(
        "timeline_posts",
        *(pulled(n, "bo", created_at=ago(99 - n)) for n in range(1, 7)),
    )
    deliver("post_pages", *(page(n, n) for n in range(1, 7)))
    assert score_day(0, "until", first_load_posts=2) == {5: 5, 6: 6}
    assert score_day(1, "until", first_load_posts=2, skip_logged_posts=True) == {
        1: 1,
        2: 2,
        3: 3,
        4: 4,
    }


def test_score_timeline_is_idempotent_and_can_append_only_new_posts(spark, store):
    create_log(store)
    pages_df = make_df(spark, "post_pages", [page(1), page(2)])
    skip_logged_settings = replace(DEFAULT_SETTINGS, skip_logged_posts=True)
    for ids, settings in (
        ([1], DEFAULT_SETTINGS),
        ([1, 1], DEFAULT_SETTINGS),
        ([1, 2], skip_logged_settings),
    ):
        score_timeline(
            make_df(spark, "timeline_posts", list(map(pulled, ids))),
            pages_df,
            store,
            settings,
        )
    assert_rows(read_log(store).select("status_id"), [(1,), (2,)])


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("direction", ["since", "until"])
def test_incremental_scoring_matches_scoring_from_fresh_store(
    spark, tmp_path, store, deliver, direction
):
    source_rows = generate_edge_case_tables(seed=2)
    tables = Tables(spark, tmp_path)
    deliver("accounts", *source_rows["accounts"])
    with store.run():
        store.replace(
            LOG, make_df(spark, LOG, random.Random(0).sample(source_rows[LOG], 12))
        )
    posts = sorted(
        source_rows["timeline_posts"],
        key=lambda post: post["status_id"] * random.Random(str(post)).random(),
    )
    for day, batch_size in enumerate([len(posts) // 3 + 1] * 3):
        deliver("timeline_posts", *posts[day * batch_size :][:batch_size])
        deliver("post_pages", *source_rows["post_pages"][day::3])
        settings = replace(
            DEFAULT_SETTINGS, run_time=ago(48 - 24 * day), first_load_posts=3
        )
        with (fresh_store := Store(spark, tmp_path / f"fresh-{day}")).run():
            fresh_store.replace(LOG, read_log(store))
        expected = to_tuples(
            score_accounts(tables, fresh_store, settings, direction)
            .drop("log_seq")
            .toArrow()
        )
        assert_rows(
            score_accounts(tables, store, settings, direction).drop("log_seq"), expected
        )
        assert expected


@pytest.mark.usefixtures("as_if_large")
def test_pages_between_sparse_post_ids_are_parsed_on_demand(
    spark, tmp_path, store, deliver, score_day
):
    ids = range(20, 2020, 10)
    deliver("timeline_posts", *map(pulled, ids), pulled(15, "bo"), pulled(25, "cy"))
    deliver("post_pages", page(15, "no"), *(page(n, n) for n in range(16, 2011)))
    deliver("accounts", account(2, "bo"))
    assert score_day(0) == {n: n for n in ids}
    deliver(
        "post_pages", page(15, 1, fetched_at=ago(0)), page(25, 2, fetched_at=ago(0))
    )
    deliver("accounts", account(3, "cy"))
    assert score_day(1) == {15: 1, 25: 2}
    counters.update_counters(Tables(spark, tmp_path), store, DEFAULT_SETTINGS)
    assert get_fetch_counts(store) == [(201, 1), (3, 0), (1998 - 204, 0)]


def test_rerun_picks_up_late_files_and_changed_initial_load_size(
    store, deliver, score_day
):
    def restore_and_rerun(first_load_posts: int) -> list[int]:
        restore_log(store, store.backups(LOG)[0])
        return sorted(score_day(0, first_load_posts=first_load_posts))

    deliver("accounts", account(2, "bo"))
    deliver("timeline_posts", pulled(1, "bo"), pulled(2, "bo"), pulled(20))
    deliver("post_pages", *map(page, (1, 2, 20, 30)))
    get_or_build_view(store, LAST_SCRAPE)
    assert sorted(score_day(0, first_load_posts=1)) == restore_and_rerun(1) == [2, 20]
    assert restore_and_rerun(2) == [1, 2, 20]
    deliver("timeline_posts", pulled(30))
    assert restore_and_rerun(2) == [1, 2, 20, 30]
