"""Estimate the reply count of posts whose page could not be read.

ln(1 + replies) is modelled as the sum of three components, each fitted to the residuals of the others: a ridge
regression on engagement and follower counts, a per-account effect, and per-word effects.
"""

from __future__ import annotations

import logging
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pileon.functions.sql import assign, exprs, literal
from pileon.functions.text import extract_text_tokens
from pileon.models import Predictions, stable_sum
from pileon.operators.accounts import with_followers
from pileon.operators.joins import join_lookup, sample_for_skew
from pileon.operators.log import get_latest_scores
from pileon.session import materialize

logger = logging.getLogger(__name__)

_RIDGE_PENALTY = 1.0
_ACCOUNT_PRIOR_POSTS = 0.5
_WORD_PRIOR_POSTS = 20
_MIN_WORD_EVIDENCE = 3.0

_IS_TRAINING = "split_name = 'train'"


def _log1p_expr(count: str) -> str:
    return f"ln(1D + greatest({count}, 0))"


_LOG_ENGAGEMENT = _log1p_expr(
    "coalesce(favorite_count, 0L) + coalesce(retweet_count, 0L)"
)
_FEATURES = [
    "1D",
    _log1p_expr("favorite_count"),
    _log1p_expr("retweet_count"),
    _LOG_ENGAGEMENT,
    f"pow({_LOG_ENGAGEMENT}, 2)",
    _log1p_expr("followers_count"),
    "double(favorite_count IS NULL)",
    f"double(favorite_count IS NULL) * {_log1p_expr('retweet_count')}",
    "double(retweet_count IS NULL)",
    "double(coalesce(followers_count, 0) = 0)",
]


def _build_examples(log: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return one row per post, with its split, its features `x0`, `x1`, ..., its words and the target `y`."""
    has_label = "reply_count >= 0"
    return with_followers(
        get_latest_scores(log), profiles, sample=sample_for_skew(log)
    ).selectExpr(
        "status_id",
        "screen_name",
        f"if({has_label}, if(status_id % 5 = 0, 'test', 'train'), 'missing') AS split_name",
        f"if({has_label}, ln(1D + reply_count), NULL) AS y",
        f"{extract_text_tokens('text')} AS words",
        *(f"{feature} AS x{index}" for index, feature in enumerate(_FEATURES)),
    )


def _fit_regression(training: DataFrame) -> tuple[str, float]:
    """Return the fitted ridge regression as SQL, and the mean of `y`. Only the Gram matrix is sent to the driver."""
    terms = [*(f"x{index}" for index in range(len(_FEATURES))), "y"]
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    sums = training.selectExpr(
        *(f"sum({terms[i]} * {terms[j]})" for i, j in pairs)
    ).first()
    gram = np.zeros((len(terms), len(terms)))
    for (i, j), total in zip(pairs, sums):
        gram[i, j] = gram[j, i] = total or 0
    weights = np.linalg.solve(
        gram[:-1, :-1] + _RIDGE_PENALTY * np.eye(len(_FEATURES)), gram[:-1, -1]
    )
    fit_expr = " + ".join(
        f"{literal(round(float(weight), 6))} * {term}"
        for weight, term in zip(weights, terms)
    )
    return fit_expr, float(gram[0, -1] / max(gram[0, 0], 1))


def _with_account_effects(posts: DataFrame) -> DataFrame:
    """Add each account's smoothed mean training residual to `fit`. Unseen accounts are not adjusted."""
    effects = (
        posts.where(_IS_TRAINING)
        .groupBy("screen_name")
        .agg(
            expr(
                f"{stable_sum('y - fit')} / (count(*) + {_ACCOUNT_PRIOR_POSTS}) AS effect"
            )
        )
    )
    joined = join_lookup(posts, effects, "screen_name", "left", spread_by="status_id")
    return assign(joined, fit="fit + coalesce(effect, 0)").drop("effect")


def _fit_word_effects(training: DataFrame) -> DataFrame:
    """Estimate the `effect` of each `word` from the residuals, keeping only effects distinguishable from noise."""
    return (
        training.selectExpr("y - fit AS error", "explode(words) AS word")
        .groupBy("word")
        .agg(
            *exprs(
                f"{stable_sum('error')} / (count(*) + {_WORD_PRIOR_POSTS}) AS effect",
                "count(*) AS n",
            )
        )
        .where(f"abs(effect) * sqrt(n) >= {_MIN_WORD_EVIDENCE}")
        .drop("n")
    )


def _with_word_effects(posts: DataFrame, effects: DataFrame) -> DataFrame:
    """Add the effects of each post's words to `fit`. Words without an effect are not shuffled."""
    words = posts.selectExpr("status_id", "explode(words) AS word")
    matched_words = join_lookup(
        words, effects, "word", spread_by="status_id", few_match=True
    )
    post_effects = materialize(
        matched_words.groupBy("status_id").agg(
            expr(f"{stable_sum('effect')} AS effect")
        )
    )
    return assign(
        posts.join(post_effects, "status_id", "left"), fit="fit + coalesce(effect, 0)"
    ).drop("effect")


def estimate_replies(log: DataFrame, profiles: DataFrame) -> Predictions:
    """Predict reply counts for posts without one (`missing`) and for held-out posts (`test`: IDs divisible by 5).

    The metric is the RMSE of ln(1 + replies); the baseline always predicts the training mean.
    """
    posts = materialize(_build_examples(log, profiles))
    fit_expr, mean = _fit_regression(posts.where(_IS_TRAINING))
    base_predictions = assign(posts, fit=fit_expr)
    word_effects = _fit_word_effects(
        _with_account_effects(base_predictions).where(_IS_TRAINING)
    )
    fitted = _with_account_effects(
        _with_word_effects(base_predictions, word_effects)
    ).where(f"NOT {_IS_TRAINING}")
    clipped_fit = "least(greatest(fit, 0), ln(2147483648)) AS fit"
    fitted = materialize(
        fitted.selectExpr("status_id", "screen_name", "split_name", "y", clipped_fit)
    )
    rmse_exprs = (f"sqrt(avg(pow(y - {pred}, 2)))" for pred in ("fit", literal(mean)))
    metrics = fitted.selectExpr("count(y)", *rmse_exprs).first()
    logger.info(
        "Reply counts: on %s test posts the error is %s, against %s for the baseline.",
        *metrics,
    )
    predictions = fitted.selectExpr(
        "status_id", "screen_name", "split_name", "expm1(fit) AS predicted_replies"
    )
    return Predictions(predictions, *metrics)
