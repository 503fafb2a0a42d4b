"""Tests for job side effects: validation, reports, backups, views and restart behavior."""

import logging
from dataclasses import replace
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from pileon.config import ActionFlags
from pileon.errors import (
    DataCheckError,
    MissingColumnsError,
    MissingTableError,
    SettingsError,
    StoreConflictError,
)
from pileon.plans import lookups, posting, repair, scoring
from pileon.plans.catch_up import catch_up
from pileon.plans.consolidation import consolidate
from pileon.plans.daily import redo_day, run_day
from pileon.plans.profiling import profile_log
from pileon.plans.stored_log import (
    FIRST_SCRAPE,
    LAST_POST,
    LAST_SCRAPE,
    LOG,
    LOG_CHANGES,
    VIEWS,
    build_view,
    change_log_rows,
    create_log,
    read_log,
    restore_log,
    snapshot_log,
    init_from_landed_table,
    get_or_build_view,
)
from pileon.queries import analysis_sql
from pileon.queries.posting import restore_and_redo_day
from pileon.queries.trial import DEFAULT_SETTINGS
from pileon.sources.store import Store
from pileon.sources.tables import Tables
from pileon.sources.timeline_cache import read_caches
from tests.comparing import assert_matches_sql, assert_rows, data_dir, to_tuples
from tests.conftest import stop_at_publish
from tests.rows import (
    RUN_TIME,
    account,
    ago,
    announced_row,
    make_df,
    write_landing_tables,
    logged,
    page,
    profile,
    pulled,
    update,
)

NEXT_DAY_SETTINGS = replace(DEFAULT_SETTINGS, run_time=RUN_TIME + timedelta(days=1))


@pytest.fixture
def set_up(spark, tmp_path, store):
    def init_tables(**rows_by_table: list[dict]) -> Tables:
        tables = Tables(spark, write_landing_tables(tmp_path, **rows_by_table))
        init_from_landed_table(store, tables)
        return tables

    return init_tables


@pytest.fixture
def to_score(set_up):
    """`ann` has 22 open posts and three new ones: one scorable, one below the maturity age and one without a page."""
    return set_up(
        accounts=[account(1, "ann"), account(2, "bo"), account(3, "cy", toscrape=0)],
        profiles=[profile("ann")],
        score_log=[logged(n) for n in range(10, 32)],
        timeline_posts=[
            *(
                pulled(status_id, created_at=ago(9000 - status_id))
                for status_id in (5, 10)
            ),
            pulled(40),
            pulled(41),
            pulled(42, created_at=ago(11)),
            pulled(50, "bo"),
            pulled(60, "cy"),
        ],
        post_pages=[page(5), page(10), page(40, 8), page(42), page(50, "no"), page(60)],
    )


@pytest.fixture
def to_post(set_up):
    """`ann` and `bo` are eligible, and `bo` was posted about an hour ago. Rows 3 and 103 have their highest ratios."""
    log_seqs = (*range(23), *range(100, 123))
    log_rows = [
        logged(n, "ann" if n < 100 else "bo", ratio=2.0 if n % 100 == 3 else 0.5)
        for n in log_seqs
    ]
    return set_up(
        accounts=[account(1, "ann"), account(2, "bo")],
        profiles=[profile("ann"), profile("bo")],
        score_log=[
            *log_rows,
            announced_row(200, "bo", timestamp_post=ago(1), status_id_post="7"),
        ],
    )


def ids(df, column: str = "status_id") -> list:
    return sorted(row[0] for row in df.select(column).collect())


def assert_views_are_current(store, view_names=VIEWS) -> None:
    for name in view_names:
        assert_rows(
            store.read(name), to_tuples(build_view(name, read_log(store)).toArrow())
        )


def get_backup_row_counts(store) -> list[int]:
    return [
        read_log(store.at_backup(LOG, backup)).count() for backup in store.backups(LOG)
    ]


def test_scoring_appends_reports_backs_up_and_advances_watermarks(to_score, store):
    [new_row] = scoring.score_accounts(
        to_score, store, replace(DEFAULT_SETTINGS, cache_timelines=True)
    ).collect()
    assert (new_row.status_id, new_row.ratio, new_row.text_post) == (40, 2.0, None)
    assert new_row.log_seq > 31
    assert_rows(
        store.read(scoring.UNSCORED_REPORT), [("ann", 2, 1, False), ("bo", 1, 1, True)]
    )
    assert ids(read_caches(store)) == [40, 41, 50]

    assert ids(scoring.score_accounts(to_score, store, NEXT_DAY_SETTINGS)) == [42]
    assert store.backups(LOG) == ["score_log-scrape-2024-03-02_05-01-00"]
    assert (get_backup_row_counts(store), read_log(store).count()) == ([23], 24)
    assert_views_are_current(store, [LAST_SCRAPE])


def test_backfill_for_selected_accounts_can_skip_logged_posts(to_score, store):
    settings = replace(DEFAULT_SETTINGS, skip_logged_posts=True)
    assert ids(
        scoring.score_accounts(to_score, store, settings, "until", ["ann", "cy"])
    ) == [5, 60]
    assert ids(store.read(FIRST_SCRAPE)) == [5, 60]
    with pytest.raises(SettingsError):
        scoring.score_accounts(to_score, store, DEFAULT_SETTINGS, names="ann")


def test_score_timeline_accepts_extra_columns_and_wider_types(to_score, store):
    timeline_df = to_score["timeline_posts"].where("screen_name = 'cy'")
    timeline_df = timeline_df.selectExpr(
        "* EXCEPT (favorite_count)", "7L AS favorite_count", "1 AS `not for us`"
    )
    scoring.score_timeline(timeline_df, to_score["post_pages"], store, DEFAULT_SETTINGS)
    assert_rows(
        store.read(LAST_SCRAPE).select("screen_name", "favorite_count"),
        [("ann", 8), ("cy", 7)],
    )


def test_score_timeline_is_idempotent_per_timeline(to_score, store):
    loads = [
        ("cy", DEFAULT_SETTINGS, [60]),
        ("ann", DEFAULT_SETTINGS, [5, 10, 40]),
        ("cy", DEFAULT_SETTINGS, [60]),
        ("cy", NEXT_DAY_SETTINGS, [60]),
    ]
    for name, settings, expected_ids in loads:
        timeline_df = to_score["timeline_posts"].where(f"screen_name = '{name}'")
        assert (
            ids(
                scoring.score_timeline(
                    timeline_df, to_score["post_pages"], store, settings
                )
            )
            == expected_ids
        )
    assert read_log(store).count() == 22 + 4


def test_rerun_after_restoring_backup_reproduces_log(to_score, store):
    scoring.score_accounts(to_score, store, DEFAULT_SETTINGS)
    first_run_rows = to_tuples(read_log(store).toArrow())
    restore_log(store, store.backups(LOG)[0])
    assert read_log(store).count() == 22
    assert ids(scoring.score_accounts(to_score, store, DEFAULT_SETTINGS)) == [40]
    assert_rows(read_log(store), first_run_rows)


@pytest.mark.parametrize(
    ("mistake", "unrecorded"),
    [
        ({"maturity_hours": 0}, []),
        ({"maturity_hours": 40, "min_dated_posts": 22}, [31, 31]),
    ],
)
def test_redo_day_does_not_plan_duplicate_actions(
    spark, tmp_path, to_score, store, mistake, unrecorded
):
    settings = replace(
        DEFAULT_SETTINGS,
        data_dir=str(tmp_path / "landed"),
        store_dir=store.root,
        report_names=True,
    )
    backup = snapshot_log(store, "morning", held=True)
    run_day(spark, replace(settings, **mistake))
    with pytest.raises(MissingTableError):
        redo_day(spark, settings, "no such backup")
    with stop_at_publish(3):
        redo_day(spark, settings, backup)
    assert_rows(redo_day(spark, settings, backup), [("ann", 23, 1, 23, 1, 40, 40)])
    store.refresh()
    assert ids(store.read(posting.ACTIONS)) == [*unrecorded, 40, 40]
    assert ids(store.read(posting.UNRECORDED_ACTIONS)) == unrecorded
    assert [
        ids(store.read(name), "screen_name")
        for name in (scoring.NEW_NAMES, scoring.IDLE_NAMES)
    ] == [["bo"], []]
    assert len(store.backups(LOG)) == 1


def test_redo_day_matches_hand_computed_results(spark, tmp_path):
    recent = {"created_at": ago(1)}
    landing_dir = write_landing_tables(
        tmp_path,
        accounts=[account(n, name) for n, name in enumerate(["ann", "bo", "cy", "di"])],
        profiles=[profile("ann"), profile("bo"), profile("cy")],
        score_log=[
            logged(n, ["ann", "bo", "cy"][n // 23], ratio=2.0 if n % 23 == 3 else 0.5)
            for n in range(68)
        ],
        timeline_posts=[
            pulled(90, **recent),
            pulled(91, "bo"),
            pulled(92, "cy", **recent),
            pulled(93, "di", **recent),
        ],
        post_pages=[page(90, 40), page(91, 4), page(92, 40), page(93, 4)],
    )
    # In the first run only, immature posts outrank ann's row 3 and take cy from 22 open posts to 23.
    # bo's row 26 is selected in both runs.
    expected = [
        ("ann", 1, 90, 23, 0, 23, 1, 3, 22, 4),
        ("bo", 1, 26, 24, 1, 24, 1, 26, 91, 2),
        ("cy", 1, 92, 22, 0, 0, 0, None, 67, 2),
        ("di", 1, None, 0, 0, 0, 0, None, None, 0),
    ]
    assert_rows(restore_and_redo_day(spark, landing_dir), expected)


def test_jobs_fail_on_missing_table_or_column(spark, tmp_path, store):
    landing_dir = write_landing_tables(tmp_path)
    for job in (
        scoring.score_accounts,
        posting.post_about_accounts,
        posting.resend_missing,
    ):
        with pytest.raises(MissingTableError, match="create one explicitly"):
            job(Tables(spark, landing_dir), store, DEFAULT_SETTINGS)
    create_log(store)
    with pytest.raises(StoreConflictError):
        create_log(store)
    path = f"{landing_dir}/timeline_posts.parquet"
    pq.write_table(
        pq.read_table(path).drop_columns(["favorite_count", "quoted_user_id"]), path
    )
    with pytest.raises(MissingColumnsError, match="favorite_count$"):
        scoring.score_accounts(Tables(spark, landing_dir), store, DEFAULT_SETTINGS)
    with pytest.raises(MissingColumnsError, match="favorite_count$"):
        scoring.score_timeline(
            spark.read.parquet(path),
            Tables(spark, landing_dir)["post_pages"],
            store,
            DEFAULT_SETTINGS,
        )
    with pytest.raises(MissingTableError):
        scoring.score_accounts(
            Tables(spark, tmp_path / "nowhere"), store, DEFAULT_SETTINGS
        )


@pytest.mark.parametrize(
    ("view", "job"),
    [(LAST_SCRAPE, scoring.score_accounts), (LAST_POST, posting.post_about_accounts)],
)
def test_job_fails_on_duplicate_account_in_view(spark, to_score, store, view, job):
    with store.run():
        store.replace(view, make_df(spark, "score_log", [logged(10), logged(11)]))
    version = store.last_run
    with pytest.raises(DataCheckError, match=view):
        job(to_score, store, DEFAULT_SETTINGS)
    assert Store(spark, store.root).last_run == version


def test_daily_run_recovers_from_interruption_at_each_step(
    spark, tmp_path, to_score, store
):
    settings = replace(
        DEFAULT_SETTINGS, data_dir=str(tmp_path / "landed"), store_dir=store.root
    )
    for interrupted_step, expected_count in ((1, 22), (2, 23)):
        with stop_at_publish(interrupted_step):
            run_day(spark, settings)
        assert (
            read_log(Store(spark, store.root)).where("considered = 0").count()
            == expected_count
        )
    for _ in range(2):
        assert_rows(run_day(spark, settings), [("ann", 23, 1, 23, 1, 40, 40)])
    final_store = Store(spark, store.root)
    assert_rows(
        final_store.read(posting.ACTIONS).select("action", "status_id"),
        [("favorite", 40), ("reply", 40)],
    )
    assert_rows(final_store.read(LAST_POST).select("status_id", "posted"), [(40, 1)])
    assert_views_are_current(final_store, [LAST_SCRAPE])
    assert final_store.backups(LOG) == ["score_log-post-2024-03-01_05-01-00"]


def test_dry_run_does_not_modify_log_or_plan_actions(to_post, store):
    folders_before = store.folders(LOG)
    drafts_df = posting.post_about_accounts(
        to_post, store, replace(DEFAULT_SETTINGS, send=False)
    )
    assert_rows(
        drafts_df.select("log_seq", "status_id_post"), [(3, "-42"), (103, "-42")]
    )
    assert (store.folders(LOG), store.backups(LOG), store.has(posting.ACTIONS)) == (
        folders_before,
        [],
        False,
    )


def test_cooldown_and_validation_rules_can_be_enforced(to_post, store):
    with pytest.raises(DataCheckError, match="post_id_filled"):
        posting.post_about_accounts(
            to_post, store, replace(DEFAULT_SETTINGS, stop_on_violations=True)
        )
    assert ids(
        posting.post_about_accounts(
            to_post, store, replace(DEFAULT_SETTINGS, enforce_cooldown=True)
        )
    ) == [3]
    assert ids(store.read(posting.VIOLATIONS)) == [200]


def test_account_rows_stay_open_when_message_is_too_long(to_post, store):
    settings = replace(
        DEFAULT_SETTINGS, switches=ActionFlags(quote=True), max_message_length=162
    )
    posting.post_about_accounts(to_post, store, settings)
    actions_df = store.read(posting.ACTIONS).selectExpr(
        "screen_name", "action", "error", "right(message, 14)"
    )
    expected = [
        ("ann", "none", "too_long", None),
        ("bo", "favorite", None, None),
        ("bo", "quote", None, "/bo/status/103"),
    ]
    assert_rows(actions_df, expected)
    assert ids(read_log(store).where("considered = 0")) == list(range(23))


def test_catch_up_resumes_after_last_completed_run(spark, set_up, store):
    tables = set_up(
        score_log=[logged(1)],
        timeline_posts=[
            pulled(n, created_at=ago(100 - n), fetched_at=ago(60)) for n in (2, 3, 4, 5)
        ],
        post_pages=[
            page(3, fetched_at=ago(50)),
            page(2, fetched_at=ago(30)),
            page(4, fetched_at=ago(30)),
            page(5),
        ],
    )
    run_times = [ago(48), ago(24), RUN_TIME]
    get_or_build_view(store, LAST_SCRAPE)
    # The page load and the first missed run commit before the interruption.
    with stop_at_publish(3):
        catch_up(tables, store, DEFAULT_SETTINGS, run_times)
    assert (ids(read_log(store)), ids(store.read(LAST_SCRAPE))) == ([1, 3], [3])
    for _ in range(2):
        assert_rows(
            catch_up(tables, store, DEFAULT_SETTINGS, run_times).select(
                "status_id", "run_at"
            ),
            list(zip([3, 4, 5], run_times)),
        )
    assert [row.status_id for row in read_log(store).orderBy("log_seq").collect()] == [
        1,
        3,
        4,
        5,
    ]
    assert ids(store.read(LAST_SCRAPE)) == [5]


def test_resync_reports_unused_announcements_and_is_idempotent(set_up, store):
    def make_announcement(status_id: int, quoted_status_id: int) -> dict:
        quote_fields = {
            "quoted_status_id": quoted_status_id,
            "quoted_user_id": 1,
            "quoted_screen_name": "ann",
        }
        return pulled(
            status_id, "bot", text=f"Congratulations {status_id}", **quote_fields
        )

    announcements = [
        make_announcement(70, 1),
        make_announcement(71, 1),
        make_announcement(72, 9),
    ]
    own_posts_df = set_up(score_log=[logged(1), logged(2)], own_posts=announcements)[
        "own_posts"
    ]
    with pytest.raises(DataCheckError):
        repair.resync_with_own_posts(
            own_posts_df,
            store,
            replace(DEFAULT_SETTINGS, stop_on_unused_announcements=True),
        )
    assert read_log(store).where("posted = 1").isEmpty()
    for settings in (DEFAULT_SETTINGS, NEXT_DAY_SETTINGS):
        repaired_df = repair.resync_with_own_posts(own_posts_df, store, settings)
        assert_rows(
            repaired_df.select("log_seq", "posted", "status_id_post"),
            [(1, 1, "71"), (2, 0, "")],
        )
    unused_df = store.read(repair.UNUSED_ANNOUNCEMENTS).select("status_id", "reason")
    assert_rows(unused_df, [(70, "superseded"), (72, "not_logged")])
    assert len(store.backups(LOG)) == 2


def test_merge_reports_reverted_accounts_and_unmatched_updates(set_up, store):
    updates_df = set_up(
        score_log=[logged(1), logged(2), logged(3, "bo")],
        outcome_updates=[
            update(1, 1, posted=1, text_post="hi"),
            update(2, 9, posted=1),
            update(3, 3, "bo", posted=1),
            update(4, 8, "bo", status_id_post="-42"),
        ],
    )["outcome_updates"]
    assert_rows(
        repair.merge_updates(updates_df, store, DEFAULT_SETTINGS).select(
            "log_seq", "posted"
        ),
        [(1, 1), (2, 0), (3, 0)],
    )
    assert ids(store.read(repair.REVERTED_ACCOUNTS), "screen_name") == ["bo"]
    assert (ids(store.read(repair.UNMATCHED_UPDATES)), ids(store.read(LAST_POST))) == (
        [9],
        [1],
    )
    assert "n_updates" not in read_log(store).columns
    assert_rows(
        repair.merge_updates(
            updates_df, store, DEFAULT_SETTINGS, matched_only=True
        ).select("log_seq", "posted"),
        [(1, 1)],
    )


def test_views_are_refreshed_when_message_is_cleared(set_up, store):
    new_message_update = update(3, 4, "cy", text_post="hi")
    updates_df = set_up(
        score_log=[
            announced_row(1),
            announced_row(2),
            announced_row(3, "bo"),
            logged(4, "cy"),
            announced_row(5, "di"),
        ],
        outcome_updates=[
            update(1, 2, text_post=""),
            update(2, 3, "bo", text_post=""),
            new_message_update,
        ],
    )["outcome_updates"]
    for name in VIEWS:
        get_or_build_view(store, name)
    repair.merge_updates(updates_df, store, DEFAULT_SETTINGS)
    assert ids(store.read(LAST_POST)) == [1, 4, 5]
    assert_views_are_current(store)


def test_renamed_account_histories_are_merged_unless_new_name_conflicts(set_up, store):
    users = [(1, "old"), (1, "ann"), (2, "was"), (2, "bo"), (3, "bo")]
    set_up(
        score_log=[
            logged(n, name, user_id=user_id) for n, (user_id, name) in enumerate(users)
        ]
    )
    get_or_build_view(store, FIRST_SCRAPE)
    merged_df = repair.merge_renamed(store, DEFAULT_SETTINGS).where(
        "outcome <> 'unchanged'"
    )
    expected = [("ann", "old", "renamed"), ("was", "was", "conflict")]
    assert_rows(merged_df.select("screen_name", "logged_name", "outcome"), expected)
    assert_rows(store.read(repair.NAME_CONFLICTS), [(2, "was", 1)])
    assert_views_are_current(store)
    assert (
        repair.merge_renamed(store, DEFAULT_SETTINGS)
        .where("outcome = 'renamed'")
        .isEmpty()
    )


@pytest.mark.parametrize(
    "rows", [[logged(9)], [logged(1), logged(1)], [logged(1, status_id=2)]]
)
def test_log_update_rejects_new_duplicate_or_changed_keys(spark, set_up, store, rows):
    set_up(score_log=[logged(1), logged(2)])
    with pytest.raises(DataCheckError):
        change_log_rows(store, make_df(spark, LOG, rows), read_log(store))
    assert ids(read_log(store)) == [1, 2]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "rows", [[logged(9)], [logged(1), logged(1)], [logged(1, status_id=2)]]
)
def test_large_log_update_rejects_new_duplicate_or_changed_keys(
    spark, set_up, store, rows
):
    set_up(score_log=[logged(1), logged(2)])
    with pytest.raises(DataCheckError, match="^1 changed row"):
        change_log_rows(store, make_df(spark, LOG, [*rows, logged(2)]), read_log(store))
    assert not store.has(LOG_CHANGES)


def test_log_consolidation_preserves_updates_from_multiple_runs(spark, set_up, store):
    set_up(score_log=[logged(1), logged(2), logged(3)])
    for changes in (
        [logged(1, text_post="a"), logged(2, text_post="b")],
        [logged(1, text_post="c")],
    ):
        change_log_rows(store, make_df(spark, LOG, changes), read_log(store))
    expected = [(1, "c"), (2, "b"), (3, None)]
    assert_rows(read_log(store).select("log_seq", "text_post"), expected)
    consolidate(store, LOG)
    assert (
        len(store.folders(LOG)),
        store.has(LOG_CHANGES),
        len(store.expired_folders()),
    ) == (1, False, 2)
    assert_rows(read_log(store).select("log_seq", "text_post"), expected)


def test_resend_plans_missing_actions_only_once(set_up, store):
    def make_bot_post(status_id: int, **overrides) -> dict:
        return pulled(status_id, "bot", **overrides)

    texts = {4: " ", 5: "", 6: "😀" * 281, 7: "😀" * 280}
    log_rows = [
        announced_row(1),
        announced_row(2),
        announced_row(3, status_id=4),
        logged(8),
    ]
    reply_with_quote = make_bot_post(70, reply_to_status_id=1, quoted_status_id=1)
    tables = set_up(
        score_log=log_rows
        + [announced_row(n, text_post=text) for n, text in texts.items()],
        own_posts=[
            *(reply_with_quote, reply_with_quote),
            *(
                make_bot_post(71, reply_to_status_id=2),
                make_bot_post(72, quoted_status_id=2),
            ),
            make_bot_post(73, quoted_status_id=4, is_retweet=True),
        ],
        own_favorites=[pulled(n, favorited_by="bot") for n in (1, 1, 4, 5, 6, 7, 8)],
    )
    with stop_at_publish():
        posting.resend_missing(tables, store, DEFAULT_SETTINGS)
    for settings in (DEFAULT_SETTINGS, NEXT_DAY_SETTINGS):
        states_df = posting.resend_missing(tables, store, settings)
    assert_rows(
        states_df.where("sent_status_id IS NOT NULL").select(
            "n_found", "sent_status_id"
        ),
        [(1, 70), (2, 72)],
    )
    resends_df = store.read(posting.RESENDS).select(
        "status_id", "action", "message", "planned_at"
    )
    assert_rows(
        resends_df,
        [
            (2, "favorite", None, RUN_TIME),
            (4, "reply", " ", RUN_TIME),
            (7, "reply", texts[7], RUN_TIME),
        ],
    )
    problems_df = store.read(posting.DELIVERY_PROBLEMS).select("status_id", "state")
    assert_rows(problems_df, [(2, "repeated"), (5, "no_text"), (6, "too_long")])
    assert_rows(read_log(store), to_tuples(tables[LOG].toArrow()))


def test_sort_by_account_creates_snapshot_and_never_overwrites_it(set_up, store):
    set_up(score_log=[logged(5, "bo"), logged(7, created_at=None), logged(9)])
    with stop_at_publish():
        repair.sort_by_account(store, DEFAULT_SETTINGS)
    assert ids(read_log(store), "log_seq") == [5, 7, 9]
    repair.sort_by_account(store, DEFAULT_SETTINGS)
    assert_rows(
        read_log(store).select("log_seq", "text"),
        [(1, "post 9"), (2, "post 7"), (3, "post 5")],
    )
    assert ids(
        read_log(store.at_backup(LOG, "score_log-2024-03-01_05-01-00")), "log_seq"
    ) == [5, 7, 9]
    with pytest.raises(StoreConflictError):
        repair.sort_by_account(store, DEFAULT_SETTINGS)


def test_deduplication_respects_time_unit_and_ignored_columns(set_up, store):
    shared_fields = {"status_id": 1, "created_at": RUN_TIME, "text": "same"}
    set_up(
        score_log=[
            logged(n, **shared_fields, timestamp_scrape=ago(n), reply_count=n // 3)
            for n in (1, 2, 3)
        ]
    )
    assert ids(repair.deduplicate_by_period(store, DEFAULT_SETTINGS), "log_seq") == [
        1,
        2,
        3,
    ]
    assert ids(
        repair.deduplicate_by_period(store, DEFAULT_SETTINGS, "day"), "log_seq"
    ) == [1, 3]
    assert ids(
        repair.deduplicate_by_period(store, DEFAULT_SETTINGS, "day", ignore="count$"),
        "log_seq",
    ) == [1]
    assert get_backup_row_counts(store) == [3, 3, 2]


def test_lookup_rebuild_warns_on_fewer_rows_and_backs_up_old_table(
    spark, tmp_path, store, caplog
):
    old_tones = [{"tone": tone} for tone in "abc"]
    tables = Tables(
        spark,
        write_landing_tables(
            tmp_path, accounts=[account(1, "ann", user_tone="fun")], tones=old_tones
        ),
    )
    with caplog.at_level(logging.WARNING):
        assert_rows(
            lookups.rebuild_tone_table(tables, store, DEFAULT_SETTINGS),
            [("fun", "positive"), (None, None)],
        )
    assert "3 rows against 2" in caplog.text
    assert store.at_backup("tones", *store.backups("tones")).read("tones").count() == 3


def test_lookup_rebuild_works_without_existing_table(spark, tmp_path, store):
    make_df(spark, "accounts", [account(1, "ann")]).write.parquet(
        str(tmp_path / "accounts.parquet")
    )
    assert_rows(
        lookups.rebuild_tone_table(Tables(spark, tmp_path), store, DEFAULT_SETTINGS),
        [(None, None)],
    )
    assert store.backups("tones") == []


def test_profile_log_stores_side_outputs(spark, store):
    landing_dir = data_dir("sf0.01")
    tables = Tables(spark, landing_dir)
    profile_log(tables[LOG], tables["profiles"], store, DEFAULT_SETTINGS)
    reference_sql = {
        "rows_per_account": f"SELECT screen_name, n_rows FROM ({analysis_sql.POSTS_PER_ACCOUNT})",
        "overall_threshold_shares": f"""SELECT reached, n_rows, row_share FROM ({analysis_sql.THRESHOLD_SHARES})
                                        WHERE metric = 'den' AND threshold_bp = 1""",
        "account_threshold_shares": f"""SELECT * EXCLUDE (category, user_tone, audience_tone)
                                        FROM ({analysis_sql.ACCOUNT_THRESHOLD_SHARES})""",
        "ratioed_accounts": analysis_sql.RATIOED_ACCOUNTS,
        "metric_histograms": analysis_sql.METRIC_LOG_HISTOGRAMS,
        "cadence_line": analysis_sql.CADENCE_RATIO_LINE,
    }
    for name, sql in reference_sql.items():
        assert_matches_sql(store.read(name), sql, landing_dir)
