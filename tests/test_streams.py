"""Tests for the streaming jobs across micro-batches, failures and restarts."""

from dataclasses import replace

import pytest

from pileon.plans.consolidation import consolidate
from pileon.plans.stored_log import LOG, read_log
from pileon.queries.trial import DEFAULT_SETTINGS
from pileon.sources.store import Store
from pileon.sources.tables import Tables
from pileon.streaming import marks, maturity, outcomes, replies, scoring
from pileon.streaming.replay import replay
from tests.comparing import assert_rows, data_dir
from tests.conftest import stop_at_publish
from tests.rows import (
    RUN_TIME,
    account,
    ago,
    announced_row,
    found,
    make_df,
    logged,
    page,
    pulled,
    update,
)


def test_replay_produces_multiple_micro_batches(spark, store):
    query = marks.start_account_marks_stream(
        replay(Tables(spark, data_dir("sf0.001")), LOG, "log_seq"), store
    )
    assert len([batch for batch in query.recentProgress if batch.numInputRows]) == 3


def test_replay_reads_multi_file_table_in_place(spark, store, tmp_path):
    make_df(spark, LOG, [logged(n) for n in range(30)]).repartition(6).write.parquet(
        str(tmp_path / f"{LOG}.parquet")
    )
    query = marks.start_account_marks_stream(
        replay(Tables(spark, tmp_path), LOG, "log_seq"), store
    )
    assert [
        str(tmp_path) in batch.sources[0].description for batch in query.recentProgress
    ] == [True] * 3
    assert_rows(marks.account_marks(store), [("ann", 30, 30, 0, 29, None)])


@pytest.mark.parametrize(
    "published", [False, True], ids=["before the write", "after the write"]
)
def test_reply_counts_recover_after_failure(spark, store, deliver, published):
    replies.start_reply_counts_stream(
        deliver("search_posts", found(1, 9), found(1, 9), found(2, 9)), store
    )
    with stop_at_publish(published=published):
        refetched = found(2, 9, fetched_at=RUN_TIME, created_at=ago(900))
        replies.start_reply_counts_stream(
            deliver("search_posts", refetched, found(3, 9)), store
        )
    resumed_store = Store(spark, store.root)
    consolidate(resumed_store, replies.REPLY_COUNTS)
    replies.start_reply_counts_stream(
        deliver("search_posts", found(3, 9), found(4, 8)), resumed_store
    )
    assert_rows(
        replies.reply_counts(resumed_store),
        [(9, 3, ago(900), ago(30)), (8, 1, ago(30), ago(30))],
    )


def test_running_stream_updates_hourly_counts_with_late_replies(spark, store, deliver):
    def make_reply(status_id: int, hours_ago: int) -> dict:
        return found(
            status_id, 9, reply_to_screen_name="ann", created_at=ago(hours_ago)
        )

    accounts_df = make_df(spark, "accounts", [account(1, "ann"), account(2, "ann")])
    replies.start_hourly_replies_stream(
        deliver("search_posts", make_reply(1, 500), make_reply(2, 0)),
        accounts_df,
        store,
    )
    late_stream = deliver("search_posts", make_reply(1, 500), make_reply(3, 500))
    query = replies.start_hourly_replies_stream(
        late_stream, accounts_df, store, every="1 second"
    )
    query.processAllAvailable()
    query.stop()
    assert_rows(
        replies.hourly_replies(store),
        [("ann", ago(500, minutes=1), 2), ("ann", ago(minutes=1), 1)],
    )


def test_hourly_counts_retain_state_when_no_accounts_are_tracked(spark, store, deliver):
    def process_batch(tracked_accounts: list[dict], *status_ids: int):
        rows = [
            found(n, 9, reply_to_screen_name="bo" if n > 9 else "ann")
            for n in status_ids
        ]
        return replies.start_hourly_replies_stream(
            deliver("search_posts", *rows),
            make_df(spark, "accounts", tracked_accounts),
            store,
        )

    process_batch([], 7)
    assert replies.hourly_replies(store).isEmpty()
    process_batch([account(1, "ann")], 1, 10)
    process_batch([], 8)
    query = process_batch([account(1, "ann")], 1, 2, 11)
    assert_rows(replies.hourly_replies(store).drop("hour_start"), [("ann", 2)])
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2


def test_account_marks_are_idempotent_on_batch_retry(spark, store, deliver):
    marks.start_account_marks_stream(
        deliver(LOG, logged(2), logged(9, created_at=None)), store
    )
    with stop_at_publish(published=True):
        marks.start_account_marks_stream(deliver(LOG, announced_row(1)), store)
    marks.start_account_marks_stream(deliver(LOG, logged(3)), store)
    assert_rows(marks.account_marks(store), [("ann", 4, 3, 1, 3, 1)])


def test_later_fetches_update_and_retract_scores(spark, store, deliver):
    log_df = make_df(spark, LOG, [logged(3)])

    def process_and_assert(
        posts: list[dict],
        pages: list[dict],
        expected_scores: list[tuple],
        expected_latest_id: int,
    ) -> None:
        scoring.start_scoring_stream(
            deliver("timeline_posts", *posts),
            deliver("post_pages", *pages),
            log_df,
            store,
            DEFAULT_SETTINGS,
        )
        assert_rows(
            scoring.scored_posts(store).select("status_id", "ratio"), expected_scores
        )
        assert_rows(
            store.read(scoring.NEWEST_SCORED).select("status_id"),
            [(expected_latest_id,)],
        )

    process_and_assert(
        [pulled(1), pulled(3)],
        [page(1, 4), page(2, 8), page(3)],
        [(1, 1.0)],
        expected_latest_id=1,
    )
    process_and_assert(
        [pulled(2), pulled(1, favorite_count=7, fetched_at=RUN_TIME)],
        [],
        [(1, 0.5), (2, 2.0)],
        expected_latest_id=2,
    )
    process_and_assert(
        [],
        [page(2, fetched_at=RUN_TIME, html=None), page(1, 99, fetched_at=ago(9))],
        [(1, 0.5)],
        expected_latest_id=1,
    )


def test_score_is_withheld_until_post_matures(spark, store, deliver):
    posts = deliver("timeline_posts", pulled(1, created_at=ago(11)))
    pages = deliver("post_pages", page(1))
    scoring.start_scoring_stream(
        posts, pages, make_df(spark, LOG, []), store, DEFAULT_SETTINGS
    )
    readers = (
        scoring.young_posts,
        scoring.scored_posts,
        lambda store: store.read(scoring.NEWEST_SCORED),
    )
    assert [read(store).count() for read in readers] == [1, 0, 0]
    scoring.release_matured_posts(store, replace(DEFAULT_SETTINGS, run_time=ago(-1)))
    assert [read(store).count() for read in readers] == [0, 1, 1]


def test_pending_posts_survive_restart_and_are_released_exactly_once(
    spark, store, deliver
):
    def make_post(
        status_id: int,
        created_hours_ago: int,
        fetched_hours_ago: int,
        favorite_count: int,
    ) -> dict:
        return pulled(
            status_id,
            created_at=ago(created_hours_ago),
            fetched_at=ago(fetched_hours_ago),
            favorite_count=favorite_count,
        )

    def process_batch(*posts: dict) -> None:
        maturity.start_maturity_stream(
            deliver("timeline_posts", *posts), store, DEFAULT_SETTINGS
        )

    def read_schedule():
        return maturity.get_release_schedule(store).select(
            "status_id", "due_at", "released", "favorite_count"
        )

    process_batch(make_post(1, 40, 39, 1), make_post(2, 30, 24, 1))
    assert_rows(read_schedule(), [(1, ago(24), False, 1), (2, RUN_TIME, False, 1)])
    with stop_at_publish():
        process_batch(make_post(1, 40, 24, 2), make_post(1, 40, 23, 3))
    process_batch(
        make_post(1, 40, 5, 4),
        make_post(2, 30, 5, 5),
        make_post(3, 900, 4, 6),
        make_post(4, 3, 2, 7),
    )
    assert_rows(store.read(maturity.RELEASED_POSTS).select("status_id"), [(1,)])
    maturity.release_due_posts(store, DEFAULT_SETTINGS)
    assert_rows(
        read_schedule(),
        [
            (1, ago(24), True, 2),
            (2, RUN_TIME, True, 5),
            (3, RUN_TIME, True, 6),
            (4, ago(-24), False, 7),
        ],
    )


def test_out_of_order_update_does_not_overwrite_newer_update(spark, store, deliver):
    with store.run():
        store.replace(LOG, make_df(spark, LOG, [logged(1), logged(2)]))
    newer_update = update(5, 1, text_post="new")
    failed_update = update(6, 1, posted=0, status_id_post="-42")
    with stop_at_publish(published=True):
        outcomes.start_outcomes_stream(
            deliver("outcome_updates", newer_update, failed_update), store
        )
    consolidate(store, LOG)
    with store.run():
        store.append(LOG, make_df(spark, LOG, []))
    older_update = update(4, 1, posted=1, text_post="old")
    outcomes.start_outcomes_stream(
        deliver("outcome_updates", older_update, failed_update, update(7, 9)), store
    )
    merged_df = read_log(store).select(
        "log_seq", "posted", "text_post", "last_update_seq"
    )
    assert_rows(merged_df, [(1, 1, "new", 5), (2, 0, None, None)])
    assert_rows(
        outcomes.updates_set_aside(store).select("update_seq", "reason"),
        [(6, "failed"), (7, "unmatched")],
    )
