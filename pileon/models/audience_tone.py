"""Predict the audience tone of unlabelled accounts.

A naive Bayes classifier uses three kinds of feature: the words in replies to the account, the bucketed ratios of its
posts, and its category. A feature seen n times has weight ln(1 + n), so high-volume accounts do not dominate.
"""

from __future__ import annotations

import logging
import math
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pileon.functions.engagement import APPROVALS
from pileon.functions.sql import exprs, literal
from pileon.functions.text import is_one_of, extract_text_tokens
from pileon.models import Predictions, stable_sum
from pileon.operators.accounts import deduplicate_accounts
from pileon.operators.joins import join_lookup, sample_for_skew
from pileon.operators.picking import get_latest_version
from pileon.session import run_in_parallel, materialize

logger = logging.getLogger(__name__)

TONES = ("neutral", "debate", "supportive", "fun", "positive", "mockery", "negative")

_SMOOTHING = 2.0
_MIN_ENGAGEMENT = 20


def _get_labelled_accounts(accounts: DataFrame) -> DataFrame:
    split_expr = f"if({is_one_of('audience_tone', TONES)}, if(line_no % 5 = 0, 'test', 'train'), 'unlabelled')"
    deduplicated = deduplicate_accounts(accounts, "audience_tone", "category1")
    return deduplicated.selectExpr(
        "screen_name",
        "category1",
        "audience_tone AS tone",
        f"{split_expr} AS split_name",
    )


def _extract_features(
    labelled: DataFrame, search: DataFrame, log: DataFrame
) -> DataFrame:
    """Return one row per listed account and feature, with its `weight`. `tone` is null outside the training split."""
    words = (
        get_latest_version(search)
        .where("NOT is_retweet AND reply_to_screen_name IS NOT NULL")
        .selectExpr(
            "reply_to_screen_name AS screen_name",
            "'word' AS kind",
            f"explode({extract_text_tokens('text')}) AS clue",
        )
    )
    ratio_buckets = log.where(
        f"reply_count >= 0 AND {APPROVALS} >= {_MIN_ENGAGEMENT}"
    ).selectExpr(
        "screen_name",
        "'ratio' AS kind",
        f"string(floor(log2((reply_count + 0.5D) / {APPROVALS}))) AS clue",
    )
    categories = labelled.selectExpr(
        "screen_name", "'category' AS kind", "coalesce(category1, '') AS clue"
    )
    features = (
        words.unionByName(ratio_buckets)
        .unionByName(categories)
        .groupBy("screen_name", "kind", "clue")
        .agg(expr("ln(1 + count(*)) AS weight"))
        .selectExpr("screen_name", "kind", "concat(kind, ':', clue) AS clue", "weight")
    )
    labels = labelled.selectExpr(
        "screen_name", "if(split_name = 'train', tone, NULL) AS tone"
    )
    reply_targets = search.selectExpr("reply_to_screen_name AS screen_name")
    return join_lookup(
        features,
        labels,
        "screen_name",
        spread_by="clue",
        sample=sample_for_skew(reply_targets),
    )


def _compute_feature_log_ratios(training: DataFrame) -> DataFrame:
    """Compute the smoothed log ratio of observed to expected weight for each feature and tone."""
    totals = training.groupBy("kind", "tone").agg(expr(stable_sum("weight"))).collect()
    kind_totals = Counter()
    for kind, _, weight in sorted(totals):
        kind_totals[kind] += weight

    def log_ratio_expr(tone: str) -> str:
        shares = [
            f"if(kind = '{kind}', {literal(w / kind_totals[kind])}, 0)"
            for kind, t, w in totals
            if t == tone
        ]
        observed = stable_sum(f"if(tone = '{tone}', weight, 0)")
        expected = f"{stable_sum('weight')} * ({' + '.join(shares) or 0})"
        return f"ln(({observed} + {_SMOOTHING}) / ({expected} + {_SMOOTHING})) AS for_{tone}"

    return (
        training.groupBy("kind", "clue")
        .agg(*exprs(*map(log_ratio_expr, TONES)))
        .drop("kind")
    )


def classify_tones(
    accounts: DataFrame, search: DataFrame, log: DataFrame
) -> Predictions:
    """Predict the tone of `unlabelled` accounts and of held-out ones (`test`: line numbers divisible by 5).

    The metric is accuracy; the baseline always predicts the most frequent training label.
    """
    labelled = _get_labelled_accounts(accounts)
    features, label_counts = run_in_parallel(
        accounts.sparkSession,
        lambda: materialize(_extract_features(labelled, search, log)),
        lambda: Counter(
            dict(
                labelled.where("split_name = 'train'").groupBy("tone").count().collect()
            )
        ),
    )
    log_ratios = _compute_feature_log_ratios(features.where("tone IS NOT NULL"))
    tone_scores = (
        join_lookup(
            features.where("tone IS NULL"), log_ratios, "clue", spread_by="screen_name"
        )
        .groupBy("screen_name")
        .agg(
            *exprs(
                *(
                    f"{stable_sum(f'weight * for_{tone}')} AS for_{tone}"
                    for tone in TONES
                )
            )
        )
    )
    log_odds = ", ".join(
        f"struct(coalesce(for_{tone}, 0) + {literal(math.log(label_counts[tone] + 0.5))} AS odds, '{tone}' AS tone)"
        for tone in TONES
    )
    predictions = materialize(
        labelled.where("split_name <> 'train'")
        .join(tone_scores, "screen_name", "left")
        .selectExpr(
            "screen_name",
            "split_name",
            f"greatest({log_odds}).tone AS predicted_tone",
            "tone",
        )
    )
    accuracies = (
        f"avg(int(tone = {pred}))"
        for pred in (
            "predicted_tone",
            literal(max(TONES, key=label_counts.__getitem__)),
        )
    )
    metrics = (
        predictions.where("split_name = 'test'")
        .selectExpr("count(*)", *accuracies)
        .first()
    )
    logger.info(
        "Audience tones: on %s test accounts the accuracy is %s, against %s for the baseline.",
        *metrics,
    )
    return Predictions(predictions.drop("tone"), *metrics)
