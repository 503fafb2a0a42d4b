"""Small test cases with hand-computed results, to catch bugs shared by a query and its SQL equivalent."""

from datetime import date

from pileon.queries import analysis, posting, replies, upkeep
from tests.comparing import assert_rows
from tests.rows import (
    INF,
    NAN,
    RUN_TIME,
    account,
    ago,
    announced_row,
    found,
    write_landing_tables,
    logged,
    profile,
    pulled,
)


def test_duplicate_favorites_keep_max_of_each_count(spark, tmp_path):
    counts = [(1, 81, 23), (1, 126, 22), (1, None, None), (2, None, 4)]
    favorites = [
        pulled(n, favorited_by="bot", favorite_count=likes, retweet_count=retweets)
        for n, likes, retweets in counts
    ]
    latest_df = posting.latest_favorites(
        spark, write_landing_tables(tmp_path, own_favorites=favorites)
    )
    assert_rows(
        latest_df.select("place", "favorite_count", "retweet_count"),
        [(1, None, 4), (2, 126, 23)],
    )


def test_mention_search_matches_whole_words_or_replies_in_latest_fetch(spark, tmp_path):
    search_posts = [
        found(10, text="@ann, but not after the first pulled post"),
        found(11, text="#ANN's take, ann!"),
        found(12, text="ann_fan and joann"),
        found(13, 1, text=None, reply_to_screen_name="Ann"),
        found(14, text="ann", is_retweet=True),
        found(15, text="ann", fetched_at=ago(9)),
        found(15, text="edited away"),
        *[found(16, 1, text="é@ann bo cy", reply_to_screen_name="ann")] * 2,
    ]
    accounts = [
        account(1, "ann"),
        account(2, "ann"),
        account(3, "bo"),
        account(4, "cy", toscrape=0),
    ]
    landing_dir = write_landing_tables(
        tmp_path,
        accounts=accounts,
        timeline_posts=[pulled(10), pulled(1, "cy")],
        search_posts=search_posts,
    )
    expected = [
        ("ann", 11, False, True),
        ("ann", 13, True, False),
        ("ann", 16, True, True),
    ]
    assert_rows(replies.mention_search(spark, landing_dir).drop("created_at"), expected)


def test_rebuilt_decisions_carry_forward_non_candidate_rows(spark, tmp_path):
    no_engagement = {"favorite_count": 0, "retweet_count": None, "ratio": INF}
    log = [
        *(logged(n, timestamp_scrape=ago(72), **no_engagement) for n in range(20)),
        logged(20, timestamp_scrape=ago(72), ratio=3.0),
        *(logged(n, timestamp_scrape=ago(48)) for n in (21, 22)),
        *(logged(n, timestamp_scrape=ago(24)) for n in (23, 24)),
        logged(25, timestamp_scrape=RUN_TIME, ratio=NAN),
        logged(26, timestamp_scrape=None, ratio=9.0),
    ]
    decisions_df = posting.rebuild_post_decisions(
        spark, write_landing_tables(tmp_path, score_log=log, profiles=[profile("ann")])
    )
    expected = [
        ("ann", date(2024, 2, 28), 20, 20, 3.0, 23, 3),
        ("ann", date(2024, 3, 1), 24, 24, 0.5, 23, 3),
    ]
    assert_rows(decisions_df, expected)


def test_verdicts_compare_against_other_posts_and_latest_announcement(spark, tmp_path):
    announced_rows = [
        announced_row(1, ratio=1.0),
        announced_row(2, ratio=2.0, timestamp_post=RUN_TIME),
        announced_row(3, ratio=4.0),
    ]
    new_rows = [
        logged(10 + n, ratio=ratio)
        for n, ratio in enumerate([None, 0.25, 1.0, 2.0, 4.5])
    ]
    log = [
        *announced_rows,
        *new_rows,
        logged(20, status_id=3, ratio=3.0),
        logged(21, "bo"),
    ]
    verdicts_df = posting.record_verdicts(
        spark, write_landing_tables(tmp_path, score_log=log)
    )
    expected_new = [
        (10 + n, 3, 4.0, 2.0, verdict)
        for n, verdict in enumerate(["PRAISE", "LOW", "LOWER", "HIGHER", "HIGH"])
    ]
    expected = [*expected_new, (20, 2, 2.0, 2.0, "HIGH"), (21, 0, None, None, "FIRST")]
    assert_rows(
        verdicts_df.select(
            "log_seq", "n_past", "past_high", "previous_ratio", "verdict"
        ),
        expected,
    )


def test_each_eligibility_check_rejects_its_boundary_case(spark, tmp_path):
    post_counts = {
        "off": 23,
        "none": 0,
        "nine": 9,
        "undated": 22,
        "faceless": 23,
        "famous": 23,
        "ann": 23,
    }
    log = [
        logged(100 * idx + n, name)
        for idx, name in enumerate(post_counts)
        for n in range(post_counts[name])
    ]
    landing_dir = write_landing_tables(
        tmp_path,
        accounts=[
            account(0, "off", topost=0),
            *(account(line, name) for line, name in enumerate(post_counts, 1)),
        ],
        profiles=[profile("famous", 100_001), profile("ann", 100_000)],
        score_log=[*log, logged(999, "undated", created_at=None)],
    )
    expected = [
        ("off", 23, 23, 0, "switched_off"),
        ("none", 0, 0, 0, "not_in_log"),
        ("nine", 9, 9, 0, "under_10"),
        ("undated", 23, 22, 0, "under_23"),
        ("faceless", 23, 23, 0, "no_profile"),
        ("famous", 23, 23, 0, "low_engagement"),
        ("ann", 23, 23, 23, "eligible"),
    ]
    assert_rows(posting.eligibility_report(spark, landing_dir), expected)


def test_maturity_curve_lag_boundaries_are_inclusive(spark, tmp_path):
    parent_posts = [
        pulled(1, created_at=ago(100)),
        pulled(2, created_at=ago(72)),
        pulled(3, created_at=ago(71)),
    ]
    reply_specs = [
        (10, 1, 101),
        (11, 1, 97),
        (11, 1, 97),
        (12, 2, 59),
        (13, 2, 1),
        (14, 3, 70),
    ]
    search_posts = [
        found(status_id, parent_id, created_at=ago(hours))
        for status_id, parent_id, hours in reply_specs
    ]
    curve_df = replies.reply_maturity_curve(
        spark,
        write_landing_tables(
            tmp_path, timeline_posts=parent_posts, search_posts=search_posts
        ),
    )
    expected_mid = [(lag, 2, 0.5, 1, 0.5) for lag in (3, 6, 12)]
    expected_late = [(lag, 3, 0.75, 1, 0.5) for lag in (24, 48)]
    assert_rows(curve_df, [(1, 1, 0.25, 0, 0.0), *expected_mid, *expected_late])


def test_mood_summary_aggregates_latest_score_per_post(spark, tmp_path):
    tones = [("ann", "debate"), ("bo", "mockery"), ("cy", "Fun"), ("ann", "fun")]
    accounts = [
        account(line, name, category1="tv", audience_tone=tone)
        for line, (name, tone) in enumerate(tones)
    ]
    log = [
        logged(1, reply_count=999),
        logged(2, status_id=1, reply_count=10, ratio=1.0),
        logged(3, ratio=INF),
        logged(4, "bo", ratio=2.0),
        logged(5, "bo", reply_count=None, ratio=NAN),
        logged(6, "cy", favorite_count=0, retweet_count=0),
        logged(7, "unlisted"),
    ]
    summary_df = analysis.mood_ratio_summary(
        spark, write_landing_tables(tmp_path, accounts=accounts, score_log=log)
    )
    assert_rows(
        summary_df,
        [("tv", "negative", 2, 4, 0.5, 1.0, 0.5), ("tv", None, 1, 1, None, 0.5, 0.0)],
    )


def test_daily_leaders_are_top_ten_accounts_with_one_post_each(spark, tmp_path):
    names = list("abcdefghijk")
    log = [logged(n, name, created_at=RUN_TIME) for n, name in enumerate(names)]
    log += [
        logged(20, "c", created_at=RUN_TIME, ratio=2.0),
        logged(21, "famous", created_at=RUN_TIME, ratio=9.0),
    ]
    log += [logged(22, "k", created_at=ago(6))]
    landing_dir = write_landing_tables(
        tmp_path,
        score_log=log,
        profiles=[*map(profile, names), profile("famous", 10**6)],
    )
    expected_today = [
        (date(2024, 3, 1), rank, status_id)
        for rank, status_id in enumerate([20, 0, 1, 3, 4, 5, 6, 7, 8, 9], 1)
    ]
    leaders_df = analysis.daily_ratio_leaders(spark, landing_dir).select(
        "post_date", "place", "status_id"
    )
    assert_rows(leaders_df, [*expected_today, (date(2024, 2, 29), 1, 22)])


def test_dedup_keeps_all_rows_tied_for_max_replies(spark, tmp_path):
    reply_counts = [(1, 3), (1, 7), (1, 7), (2, -42), (2, None), (3, -42)]
    log = [
        logged(n, f"name{n}", status_id=status_id, reply_count=count)
        for n, (status_id, count) in enumerate(reply_counts)
    ]
    deduplicated_df = upkeep.dedup_log_max_replies(
        spark, write_landing_tables(tmp_path, score_log=log)
    )
    assert_rows(
        deduplicated_df.select("log_seq", "reply_count"),
        [(1, 7), (2, 7), (4, 0), (5, -42)],
    )


def test_rebuilt_profile_uses_user_last_seen_with_screen_name(spark, tmp_path):
    lookup_specs = [
        (1, "ann", 9),
        (1, "moved_on", 1),
        (2, "ANN", 5),
        (3, "Ann", 5),
        (4, "ann", 6),
        (5, "bo", 1),
        (6, "cy", 1),
    ]
    lookups = [
        profile(name, user_id, user_id=user_id, looked_up_at=ago(hours))
        for user_id, name, hours in lookup_specs
    ]
    accounts = [
        account(1, "ann"),
        account(2, "aNN"),
        account(3, "bo "),
        account(4, "cy", toscrape=0),
    ]
    landing_dir = write_landing_tables(
        tmp_path, accounts=accounts, user_lookups=lookups, profiles=[profile("bo ")]
    )
    assert_rows(
        upkeep.rebuild_profiles(spark, landing_dir), [("Ann", 3, None, None, None, "")]
    )


def test_share_on_bin_boundary_falls_in_lower_bin(spark, tmp_path):
    log = [logged(n, favorite_count=int(n < 3), retweet_count=0) for n in range(20)]
    log += [logged(20, "bo"), logged(21, "cy")]
    accounts = [
        account(1, "ann", category1="Politics", user_tone="fun"),
        account(2, "ann", category1="politics"),
    ]
    landing_dir = write_landing_tables(
        tmp_path,
        accounts=accounts,
        score_log=log,
        profiles=[profile("ann"), profile("bo", 0)],
    )
    expected_ann = [
        ("category", "non-politics", 1, 1),
        ("user_tone", "fun", 1, 1),
        ("audience_tone", None, 1, 1),
    ]
    expected_bo = [(facet, None, 10, 1) for facet, *_ in expected_ann]
    assert_rows(
        analysis.threshold_share_histograms(spark, landing_dir),
        expected_ann + expected_bo,
    )


def test_each_unused_announcement_gets_first_matching_reason(spark, tmp_path):
    def make_announcement(
        status_id: int,
        quoted_status_id: int | None,
        quoted_screen_name: str | None = "ann",
    ) -> dict:
        quote_fields = {
            "quoted_status_id": quoted_status_id,
            "quoted_user_id": 1,
            "quoted_screen_name": quoted_screen_name,
        }
        return pulled(status_id, "bot", text="Congratulations!", **quote_fields)

    own_posts = [
        make_announcement(10, None),
        make_announcement(11, 9),
        make_announcement(12, 1, None),
        make_announcement(13, 2),
        make_announcement(14, 2),
        make_announcement(15, 1),
    ]
    log = [logged(1, text=None), logged(2, text=None)]
    unused_df = upkeep.unused_announcements(
        spark,
        write_landing_tables(
            tmp_path,
            score_log=log,
            own_posts=[*own_posts, *own_posts, make_announcement(16, 1)],
        ),
    )
    reasons = [
        "no_quote",
        "not_logged",
        "author_mismatch",
        "repeated_text",
        "repeated_text",
        "superseded",
    ]
    assert_rows(unused_df.select("status_id", "reason"), list(enumerate(reasons, 10)))
