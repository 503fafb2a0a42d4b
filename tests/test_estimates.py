"""Test approximate aggregates, curve fits and models against brute-force references and held-out data."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from pileon.analysis.audience import estimate_distinct_repliers
from pileon.analysis.cadence import fit_loess, fit_linear_regression
from pileon.analysis.distributions import (
    compute_log_histograms,
    estimate_ratio_quantiles,
    estimate_time_density,
)
from pileon.models.audience_tone import TONES, classify_tones
from pileon.models.reply_counts import estimate_replies
from pileon.queries import analysis, analysis_sql, replies, replies_sql
from pileon.sources.tables import Tables
from tests.comparing import (
    assert_matches_sql,
    assert_rows,
    data_dir,
    to_tuples,
    run_sql,
)
from tests.rows import (
    INF,
    NAN,
    RUN_TIME,
    account,
    ago,
    found,
    make_df,
    logged,
    read_landing_table,
)


def test_quantile_rank_error_is_within_one_percent(spark):
    rng = random.Random(0)
    sizes = {f"n{size}": size for size in (1, 2, 3, 7, 100, 1001, 120_000)}
    rows = [
        (name, round(rng.lognormvariate(0, 2), 2))
        for name, size in sizes.items()
        for _ in range(size)
    ]
    ratios = defaultdict(list)
    for name, ratio in sorted(rows):
        ratios[name].append(ratio)
    rows += [
        (name, invalid_ratio)
        for name in ("n3", "only_odd")
        for invalid_ratio in (None, NAN, INF, -INF)
    ]
    log_df = spark.createDataFrame(pa.table(list(zip(*rows)), ["screen_name", "ratio"]))
    quantiles = estimate_ratio_quantiles(log_df, [25, 50, 75, 90, 99]).collect()
    assert len(quantiles) == 5 * len(sizes)
    for name, pct, n, ratio in quantiles:
        assert n == sizes[name]
        assert (
            ratio
            in ratios[name][
                max((pct - 1) * n // 100 - 1, 0) : math.ceil((pct + 1) * n / 100)
            ]
        )


def test_distinct_repliers_are_exact_at_low_cardinality(spark, awkward_dir):
    for folder in (data_dir("sf0.01"), awkward_dir):
        assert_matches_sql(
            replies.approx_distinct_repliers(spark, folder),
            replies_sql.EXACT_DISTINCT_REPLIERS,
            folder,
        )


def test_high_cardinality_estimate_is_accurate_regardless_of_order_and_duplicates(
    spark,
):
    search_df = spark.range(300_000).selectExpr(
        "id % 200000 AS user_id",
        "timestamp_seconds(if(id < 150000, 0, 3000000)) AS created_at",
        "'ann' AS reply_to_screen_name",
        "false AS is_retweet",
    )
    accounts_df = make_df(spark, "accounts", [account(1, "ann"), account(2, "ann")])
    counts, counts_with_duplicates = (
        dict(
            estimate_distinct_repliers(df, accounts_df)
            .select("period_label", "n_repliers")
            .collect()
        )
        for df in (
            search_df.coalesce(1),
            search_df.unionByName(search_df).repartition(7),
        )
    )
    assert (
        counts
        == counts_with_duplicates
        == pytest.approx(
            {"1970-01": 150_000, "1970-02": 150_000, "all": 200_000}, rel=0.03
        )
    )


def _assert_matches_exact_density(density_df, times: list) -> None:
    hours = np.array([(time - RUN_TIME).total_seconds() / 3600 for time in times])
    stddev, (q1, q3) = hours.std(ddof=1), np.percentile(hours, [25, 75])
    bandwidth = 0.9 * (min(stddev, (q3 - q1) / 1.34) or stddev) * len(hours) ** -0.2
    grid = np.linspace(hours.min(), hours.max(), 512)
    expected = (
        np.exp(-(((grid[:, None] - hours) / bandwidth) ** 2) / 2).mean(axis=1)
        / bandwidth
        / math.sqrt(2 * math.pi)
    )
    point_numbers, positions, density = np.array(sorted(density_df.collect())).T
    assert list(point_numbers) == list(range(1, 513))
    assert positions == pytest.approx(grid - grid[0], abs=1e-9)
    assert density.min() >= 0
    assert np.abs(density - expected).max() <= 0.001 * expected.max()


@pytest.mark.parametrize(
    "hours",
    [
        [0, 1],
        [0, 1, 5, 6, 6, 50],
        [3] * 20 + [0, 9],
        [n / 900 for n in range(900)] + [-50_000, 80_000],
    ],
    ids=["two times", "interpolated quartiles", "equal quartiles", "far outliers"],
)
def test_density_matches_exact_kde(spark, hours):
    posts = [found(n, created_at=ago(hour)) for n, hour in enumerate(hours)]
    _assert_matches_exact_density(
        estimate_time_density(make_df(spark, "search_posts", posts)),
        [ago(hour) for hour in hours],
    )


def test_density_matches_exact_kde_on_shared_data(spark):
    fetches = sorted(
        read_landing_table(data_dir("sf0.01"), "search_posts"),
        key=lambda row: row["fetched_at"],
    )
    posts = {row["status_id"]: row for row in fetches}.values()
    times = [post["created_at"] for post in posts if not post["is_retweet"]]
    _assert_matches_exact_density(
        replies.search_time_density(spark, data_dir("sf0.01")), times
    )


def test_density_is_empty_for_single_distinct_timestamp(spark):
    assert estimate_time_density(
        make_df(spark, "search_posts", [found(1), found(2)])
    ).isEmpty()


def _make_interval_ratio_df(spark, points: list[tuple[float, float]]):
    return spark.createDataFrame(
        pa.table(list(zip(*points)), ["hour_between", "ratio"])
    )


def _reference_loess(points: list[tuple[float, float]]) -> list[tuple]:
    xs = [Fraction(round(x * 10), 10) for x, _ in points]
    ys = np.array([y for _, y in points])
    curve = []
    for index in range(80):
        x0 = min(xs) + (max(xs) - min(xs)) * index / 79
        radius = sorted(abs(x - x0) for x in xs)[len(xs) * 3 // 4 - 1]
        weights = np.array(
            [
                (
                    float((1 - (abs(x - x0) / radius) ** 3) ** 3)
                    if abs(x - x0) < radius
                    else 0
                )
                for x in xs
            ]
        )
        can_fit = len({x for x, weight in zip(xs, weights) if weight}) >= 3
        fitted = (
            float(
                np.polyfit([float(x - x0) for x in xs], ys, 2, w=np.sqrt(weights))[-1]
            )
            if can_fit
            else None
        )
        curve.append((index + 1, float(x0), fitted))
    return curve


@pytest.mark.parametrize("at_one_pace", [0, 30, 300])
def test_loess_matches_weighted_least_squares(spark, at_one_pace):
    rng = random.Random(at_one_pace)
    points = [(rng.randrange(240) / 10, rng.random()) for _ in range(15)]
    points += [(7.9, rng.random()) for _ in range(at_one_pace)]
    assert_rows(
        fit_loess(_make_interval_ratio_df(spark, points)), _reference_loess(points)
    )


def test_loess_matches_reference_on_shared_data(spark):
    points = to_tuples(run_sql(analysis_sql.LARGE_BUSY_ACCOUNTS, data_dir("sf0.1")))
    assert_rows(
        analysis.cadence_ratio_smooth(spark, data_dir("sf0.1")),
        _reference_loess(points),
    )


def test_fits_are_undefined_with_too_few_distinct_intervals(spark):
    constant_ratio_df = _make_interval_ratio_df(
        spark, [(float(x), 0.1) for x in range(9)]
    )
    assert fit_loess(constant_ratio_df).isEmpty()
    assert_rows(fit_linear_regression(constant_ratio_df), [(9, 0.0, 0.1, None)])
    assert_rows(
        fit_linear_regression(
            _make_interval_ratio_df(spark, [(0.1, 0.2), (0.1, 0.4)] * 3)
        ),
        [(6, None, None, None)],
    )


def test_value_on_bin_edge_falls_in_upper_bin(spark):
    def compute_bins(values: list[float]):
        metrics_df = spark.createDataFrame(
            pa.table({"metric": ["m"] * len(values), "metric_value": values})
        )
        return compute_log_histograms(metrics_df).select(
            "bin_no", "bin_low", "n_accounts"
        )

    expected = [(n, 3.0**n, 2 if n == 10 else 1) for n in range(1, 11)]
    assert_rows(
        compute_bins([3.0**n for n in range(1, 12)] + [0.0, -1.0, None]), expected
    )
    assert_rows(compute_bins([5.0, 5.0]), [(1, 5.0, 2)])


def test_reply_estimates_beat_the_baseline_on_held_out_posts(spark):
    folder = data_dir("sf0.01")
    latest_rows = {
        row["status_id"]: row
        for row in sorted(
            read_landing_table(folder, "score_log"), key=lambda row: row["log_seq"]
        )
    }
    counts = {status_id: row["reply_count"] for status_id, row in latest_rows.items()}
    labels = {
        status_id: math.log1p(count)
        for status_id, count in counts.items()
        if count is not None and count >= 0
    }
    test_labels = {
        status_id: y for status_id, y in labels.items() if status_id % 5 == 0
    }
    train_mean = np.mean(
        [y for status_id, y in labels.items() if status_id not in test_labels]
    )
    tables = Tables(spark, folder)
    result = estimate_replies(tables["score_log"], tables["profiles"])
    predictions = {row.status_id: row for row in result.rows.collect()}
    expected_splits = dict.fromkeys(
        counts.keys() - labels.keys(), "missing"
    ) | dict.fromkeys(test_labels, "test")
    assert {
        status_id: row.split_name for status_id, row in predictions.items()
    } == expected_splits
    residuals = [
        math.log1p(predictions[status_id].predicted_replies) - y
        for status_id, y in test_labels.items()
    ]
    rmse = math.sqrt(np.mean(np.square(residuals)))
    baseline_rmse = math.sqrt(
        np.mean([(train_mean - y) ** 2 for y in test_labels.values()])
    )
    assert (result.n_test, result.test_score, result.baseline_score) == pytest.approx(
        (len(test_labels), rmse, baseline_rmse)
    )
    assert rmse <= 0.35 * baseline_rmse


def test_reply_estimates_use_every_predictive_word(spark):
    # Generate 1,000 synthetic words; every second word is associated with a high reply count.
    words = [
        "".join(chr(ord("a") + int(digit)) for digit in f"{number:03d}")
        for number in range(1000)
    ]
    log_rows = [
        logged(
            n, created_at=RUN_TIME, text=words[n // 30], reply_count=400 * (n // 30 % 2)
        )
        for n in range(30_000)
    ]
    predictions = estimate_replies(
        make_df(spark, "score_log", log_rows), make_df(spark, "profiles", [])
    ).rows.collect()
    assert all(
        (
            row.predicted_replies > 60
            if row.status_id // 30 % 2
            else row.predicted_replies < 6
        )
        for row in predictions
    )


def test_reply_estimates_are_finite_and_deterministic_without_label_leakage(
    spark, awkward_dir
):
    tables = Tables(spark, awkward_dir)
    masked_df = tables["score_log"].selectExpr(
        "* EXCEPT (ratio, reply_count)",
        "if(status_id % 5 = 0 AND reply_count >= 0, 7, reply_count) AS reply_count",
    )
    predictions, masked_predictions = (
        sorted(estimate_replies(log_df, tables["profiles"]).rows.collect())
        for log_df in (tables["score_log"], masked_df.repartition(3))
    )
    assert predictions == masked_predictions
    assert all(0 <= row.predicted_replies < INF for row in predictions)


def test_tone_predictions_beat_the_baseline_on_held_out_accounts(spark):
    folder = data_dir("sf0.1")
    account_rows = sorted(
        read_landing_table(folder, "accounts"), key=lambda row: -row["line_no"]
    )
    accounts = {
        row["screen_name"]: row
        for row in account_rows
        if row["screen_name"] is not None
    }
    labels = {
        name: row["audience_tone"]
        for name, row in accounts.items()
        if row["audience_tone"] in TONES
    }
    test_accounts = {name for name in labels if accounts[name]["line_no"] % 5 == 0}
    [(majority_class, _)] = Counter(
        labels[name] for name in labels.keys() - test_accounts
    ).most_common(1)
    tables = Tables(spark, folder)
    result = classify_tones(
        tables["accounts"], tables["search_posts"], tables["score_log"]
    )
    predictions = {row.screen_name: row for row in result.rows.collect()}
    expected_splits = dict.fromkeys(
        accounts.keys() - labels.keys(), "unlabelled"
    ) | dict.fromkeys(test_accounts, "test")
    assert {
        name: row.split_name for name, row in predictions.items()
    } == expected_splits
    accuracy = np.mean(
        [predictions[name].predicted_tone == labels[name] for name in test_accounts]
    )
    baseline = np.mean([majority_class == labels[name] for name in test_accounts])
    assert (result.n_test, result.test_score, result.baseline_score) == pytest.approx(
        (len(test_accounts), accuracy, baseline)
    )
    assert accuracy >= baseline + 0.5


def test_tone_predictions_are_deterministic_without_label_leakage(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    mask_expr = f"if(line_no % 5 = 0 AND audience_tone IN {TONES}, 'positive', audience_tone) AS audience_tone"
    masked_df = tables["accounts"].selectExpr("* EXCEPT (audience_tone)", mask_expr)
    predictions, masked_predictions = (
        sorted(
            classify_tones(
                accounts_df, tables["search_posts"], tables["score_log"]
            ).rows.collect()
        )
        for accounts_df in (tables["accounts"], masked_df.repartition(3))
    )
    assert predictions == masked_predictions
    assert {row.predicted_tone for row in predictions} <= set(TONES)
