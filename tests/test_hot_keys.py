"""Test that operators stay exact under data skew (a third of rows share a key) and spread the hot key across tasks."""

import random
from bisect import bisect
from collections import Counter
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql.functions import desc

from pileon.operators import joins, threads
from pileon.operators.joins import can_broadcast, find_hot_keys, join_lookup
from pileon.operators.ordering import (
    number_rows,
    rank_in_groups,
    with_nearest_positions,
)
from pileon.operators.picking import (
    get_top_row_per_group,
    prefilter_top_candidates,
    get_latest_version,
    get_top_n_per_group,
)
from pileon.operators.threads import compute_thread_sizes
from pileon.sources.tables import Tables
from tests.comparing import assert_rows, data_dir, to_tuples
from tests.conftest import session_options
from tests.rows import found, make_df, pulled

pytestmark = pytest.mark.usefixtures("as_if_large")

NUM_ROWS = 9000
SKEWED_ROWS = [(n, 0 if n % 3 == 0 else n % 1000, n * 7 % 5) for n in range(NUM_ROWS)]


@pytest.fixture
def skewed(spark):
    with session_options(spark, {"spark.sql.shuffle.partitions": "16"}):
        yield spark.createDataFrame(
            pa.table(list(zip(*SKEWED_ROWS)), ["id", "key", "value"])
        )


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_partition_size(df) -> int:
    return max(
        Counter(
            df.selectExpr("*", "spark_partition_id() AS task")
            .toArrow()["task"]
            .to_pylist()
        ).values()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join_with_less_skew(spark, skewed, how):
    lookup_df = spark.range(1 if how == "left_anti" else 0, 700).selectExpr(
        "id AS key", "explode(array(1, 2)) AS extra"
    )
    joined_df = join_lookup(skewed, lookup_df, "key", how, spread_by="id")
    plain_df = skewed.join(lookup_df, "key", how)
    assert_rows(joined_df, to_tuples(plain_df.toArrow()))
    assert get_max_partition_size(joined_df) < get_max_partition_size(plain_df) / 2


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_bloom_filter_false_positives_do_not_change_join_result(
    spark, skewed, how, monkeypatch
):
    monkeypatch.setattr(joins, "_SIEVE_WORDS", 2)
    lookup_df = spark.range(0, 1000, 10).selectExpr("id AS key", "-id AS extra")
    assert (
        skewed.join(lookup_df, "key").count()
        < joins.bloom_filter_rows(skewed, lookup_df, ["key"]).count()
        < NUM_ROWS
    )
    joined_df = join_lookup(
        skewed, lookup_df, "key", how, spread_by="id", few_match=True
    )
    assert_rows(joined_df, to_tuples(skewed.join(lookup_df, "key", how).toArrow()))


def test_small_lookup_from_large_table_is_broadcast_once_size_is_known(spark):
    log_df = Tables(spark, data_dir("sf0.01"))["score_log"]
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "50KB"}):
        joined_df = join_lookup(
            log_df,
            log_df.groupBy("screen_name").count(),
            "screen_name",
            spread_by="log_seq",
        )
        assert "BroadcastHashJoin" in get_executed_plan(joined_df)
        assert "hashpartitioning" not in get_executed_plan(joined_df)


def test_only_hot_key_gets_salt_buckets(skewed):
    assert find_hot_keys(skewed, "key") == {0: 22}


def test_lookup_is_broadcast_only_within_threshold(spark):
    profiles_df = Tables(spark, data_dir("sf0.01"))["profiles"]
    for threshold, expected in (("1MB", True), ("1KB", False), ("-1", False)):
        with session_options(
            spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}
        ):
            assert can_broadcast(profiles_df.select("screen_name")) is expected


def test_row_numbers_are_contiguous_across_partitions(skewed):
    numbered_df = number_rows(skewed, ["key", desc("id")], "place")
    sorted_rows = sorted(SKEWED_ROWS, key=lambda row: (row[1], -row[0]))
    assert_rows(
        numbered_df,
        [(*row, row_number) for row_number, row in enumerate(sorted_rows, 1)],
    )
    assert len(numbered_df.inputFiles()) == 16


def test_group_ranks_continue_across_partitions(skewed):
    sizes, ranks = Counter(), {}
    for n, key, _ in sorted(SKEWED_ROWS, key=lambda row: (row[2], row[0])):
        sizes[key] += 1
        ranks[n] = sizes[key]
    null_key_df = skewed.selectExpr("id", "nullif(key, 0) AS key", "value")
    ranked_df = rank_in_groups(
        null_key_df, ["key"], ["value", "id"], rank="rank", size="size"
    )
    assert_rows(
        ranked_df.drop("key", "value"),
        [(n, ranks[n], sizes[key]) for n, key, _ in SKEWED_ROWS],
    )
    assert get_max_partition_size(ranked_df) < NUM_ROWS / 4


def test_nearest_positions_are_found_across_blocks_without_reference_rows(skewed):
    positions = {
        key: [n for n, row_key, _ in SKEWED_ROWS if row_key == key and n % 2001 < 300]
        for key in range(1000)
    }
    expected = [
        (n, *[None, *positions[key], None][bisect(positions[key], n) :][:2])
        for n, key, _ in SKEWED_ROWS
        if n not in positions[key]
    ]
    actual_df = with_nearest_positions(
        skewed.where("id % 2001 >= 300"), skewed.where("id % 2001 < 300"), "key", "id"
    )
    assert_rows(actual_df.select("id", "below", "above"), expected)


@pytest.mark.parametrize("n", [3, 1500])
def test_top_n_avoids_sorting_whole_group_in_one_task(skewed, n):
    counts, expected = Counter(), []
    for row in SKEWED_ROWS:
        counts[row[1]] += 1
        expected += [(*row, counts[row[1]])] if counts[row[1]] <= n else []
    top_df = get_top_n_per_group(skewed, ["key"], ["id"], n)
    assert (f"row_number(), {n}, Partial" if n == 3 else "_block") in get_executed_plan(
        top_df
    )
    assert_rows(top_df, expected)


@pytest.mark.parametrize("ranking", ["struct(value, ~id)", "struct(~value, ~id)"])
def test_prefilter_preserves_top_row_with_ties_and_nulls(skewed, ranking):
    df = skewed.selectExpr(
        "id", "nullif(key, 1) AS key", "if(key = 2, NULL, nullif(id % 7, 3)) AS value"
    )
    candidates_df = prefilter_top_candidates(df, ["key"], ranking)
    assert candidates_df.count() < NUM_ROWS / 3
    assert_rows(
        get_top_row_per_group(candidates_df, ["key"], ranking),
        to_tuples(get_top_row_per_group(df, ["key"], ranking).toArrow()),
    )


def test_latest_version_supports_column_pruning(spark):
    posts_df = get_latest_version(
        Tables(spark, data_dir("sf0.01"))["timeline_posts"]
    ).select("favorite_count")
    assert (
        "ReadSchema: struct<status_id:bigint,fetched_at:timestamp,favorite_count:int>"
        in get_executed_plan(posts_df)
    )


def test_thread_sizes_handle_deep_wide_and_cyclic_threads(spark):
    chain = [
        found(1000 + depth, 999 + depth, user_id=depth % 2) for depth in range(1, 41)
    ]
    fan_out = [found(5000 + n, 2) for n in range(500)]
    rootless_cycle = [found(70, 71), found(71, 70), found(72, 70)]
    orphans = [found(80, 999_999), found(81, 80)]
    cycle_through_roots = [found(3, 91), found(90, 3), found(4, 90), found(91, 4)]
    search_rows = chain + fan_out + rootless_cycle + orphans + cycle_through_roots
    random.Random(0).shuffle(search_rows)
    roots_df = make_df(
        spark, "timeline_posts", [pulled(status_id) for status_id in (1000, 2, 3, 4, 5)]
    )
    sizes_df = compute_thread_sizes(
        roots_df, make_df(spark, "search_posts", search_rows)
    ).drop("screen_name")
    assert_rows(
        sizes_df,
        [
            (1000, 1, 40, 2, 40),
            (2, 500, 500, 500, 1),
            (3, 1, 3, 3, 3),
            (4, 1, 3, 3, 3),
            (5, 0, 0, 0, 0),
        ],
    )


def test_chain_of_nested_roots_converges_in_few_iterations(spark):
    roots_df = make_df(spark, "timeline_posts", [pulled(n) for n in range(200)])
    search_df = make_df(
        spark, "search_posts", [found(n, n - 1, user_id=n % 7) for n in range(1, 201)]
    )
    with patch.object(
        threads, "materialize_counting", wraps=threads.materialize_counting
    ) as materialize_spy:
        sizes_df = compute_thread_sizes(roots_df, search_df).drop("screen_name")
    assert_rows(
        sizes_df, [(n, 1, 200 - n, min(200 - n, 7), 200 - n) for n in range(200)]
    )
    assert materialize_spy.call_count <= 10
