"""Classify URLs by the likelihood ratio of two character n-gram models, using only built-in Spark functions.

One model is trained on accepted URLs and the other on rejected URLs. Each uses interpolated Witten-Bell smoothing and
prunes rare contexts, so the effective order varies by position. A URL's score is its log-likelihood ratio per
character, which is calibrated to a probability on held-out URLs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    exp,
    explode,
    lit,
    log,
    lower,
    map_from_entries,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from pileon.functions.sql import exprs
from pileon.llm.frames import struct_excluding, or_empty, uniform, workspace
from pileon.llm.url_rules import (
    ALLOW,
    BLOCK,
    UrlRule,
    extract_host,
    find_matching_rule,
    extract_path,
)
from pileon.operators.joins import join_lookup
from pileon.session import materialize

_BEGIN, _END = "\x02", "\x03"
_CLASSES = ("accepted", "rejected")
_MAX_FREQUENT_NGRAMS = 2**16
# Sum log-ratios as fixed-point integers so that scores do not depend on summation order.
_FIXED_POINT_SCALE = 10**6


def _url_key(url: Column | str) -> Column:
    return xxhash64(or_empty(url)).alias("url_key")


def _explode_ngrams(url: Column | str, order: int) -> Column:
    """Explode a URL into n-grams of length `order`, one ending at each character and one at the end marker."""
    padded = concat(lit(_BEGIN * (order - 1)), lower(or_empty(url)), lit(_END))
    return explode(
        regexp_extract_all(padded, lit(rf"(?s)\G(?=(.{{{order}}}))."), 1)
    ).alias("gram")


def _expand_contexts(ngrams: DataFrame, order: int) -> DataFrame:
    """Expand each n-gram into one row per `context` length, along with its last `character`."""
    exploded = ngrams.selectExpr("*", f"explode(sequence(0, {order - 1})) AS length")
    return exploded.selectExpr(
        "*",
        f"substr(gram, {order} - length, length) AS context",
        "right(gram, 1) AS character",
    )


@dataclass(frozen=True)
class UrlModel:
    """Character n-gram URL classifier. `contexts` has one row per context, with next-character counts per class."""

    contexts: DataFrame
    order: int
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls,
        labelled_urls: DataFrame,
        order: int = 6,
        min_count: int = 3,
        held_out: float = 0.2,
    ) -> UrlModel:
        """Fit a model on the distinct pairs of `url` and the boolean label `accepted`, ignoring unlabelled rows.

        The `held_out` fraction is used for calibration. If it has too few examples of either class, the model uses the
        uncalibrated score.
        """
        urls = (
            labelled_urls.where("accepted IS NOT NULL")
            .select("url", "accepted")
            .distinct()
        )
        is_held_out = uniform("url") < held_out
        ngrams = urls.where(~is_held_out).select(
            _explode_ngrams("url", order), "accepted"
        )
        class_counts = exprs(
            "count_if(accepted) AS accepted", "count_if(NOT accepted) AS rejected"
        )
        ngrams = ngrams.groupBy("gram").agg(*class_counts)
        class_sums = [F.sum(label).alias(label) for label in _CLASSES]
        counts = (
            _expand_contexts(ngrams, order)
            .groupBy("context", "character")
            .agg(*class_sums)
        )

        def collect_next_char_counts(label: str) -> Column:
            char_counts = map_from_entries(
                collect_list(when(col(label) > 0, struct("character", label)))
            )
            total = F.sum(label)
            return when(
                total >= min_count,
                struct(char_counts.alias("seen"), total.alias("total")),
            ).alias(label)

        contexts = counts.groupBy("context").agg(
            *map(collect_next_char_counts, _CLASSES)
        )
        model = cls(
            materialize(contexts.where("accepted IS NOT NULL OR rejected IS NOT NULL")),
            order,
        )
        return model._calibrated(urls.where(is_held_out))

    def _calibrated(self, labelled_urls: DataFrame) -> UrlModel:
        """Calibrate the log-odds as linear in the score, assuming Gaussian scores with equal variance in each class."""
        scored_urls = labelled_urls.select(_url_key("url"), "accepted").join(
            self.scores(labelled_urls), "url_key"
        )
        moments = scored_urls.groupBy("accepted").agg(
            *exprs("count(*) AS n", "avg(score) AS mean", "var_pop(score) AS var")
        )
        if (
            len(class_stats := sorted(moments.where("n > 1").collect())) < 2
            or class_stats[1].mean <= class_stats[0].mean
        ):
            return self
        rejected, accepted = class_stats
        slope = (accepted.mean - rejected.mean) / max(
            (accepted.n * accepted.var + rejected.n * rejected.var)
            / (accepted.n + rejected.n),
            1e-4,
        )
        intercept = (
            math.log(accepted.n / rejected.n)
            - slope * (accepted.mean + rejected.mean) / 2
        )
        return replace(self, slope=round(slope, 6), intercept=round(intercept, 6))

    def scores(self, urls: DataFrame) -> DataFrame:
        """Return the `score` and acceptance `probability` of each distinct `url`, keyed by its hash `url_key`."""
        ngrams = (
            urls.select(or_empty("url").alias("url"))
            .distinct()
            .select(_url_key("url"), _explode_ngrams("url", self.order))
        )
        log_ratios = self._log_ratios(ngrams)
        # Broadcast frequent n-grams to avoid join skew. At most `_MAX_FREQUENT_NGRAMS` can reach this threshold.
        frequent_ngrams = broadcast(
            log_ratios.where(
                col("n") * _MAX_FREQUENT_NGRAMS
                >= log_ratios.select(F.sum("n")).scalar()
            )
        )
        scored_ngrams = ngrams.join(frequent_ngrams, "gram").unionByName(
            ngrams.join(frequent_ngrams, "gram", "left_anti").join(log_ratios, "gram")
        )
        scored_urls = scored_ngrams.groupBy("url_key").agg(
            (F.sum("log_ratio") / F.count("*") / _FIXED_POINT_SCALE).alias("score")
        )
        return scored_urls.withColumn(
            "probability", 1 / (1 + exp(-self.intercept - self.slope * col("score")))
        )

    def _log_ratios(self, ngrams: DataFrame) -> DataFrame:
        """Compute the log-likelihood ratio once per distinct n-gram, interpolating from a uniform base distribution."""
        ngram_contexts = _expand_contexts(
            materialize(ngrams.groupBy("gram").agg(F.count("*").alias("n"))), self.order
        )
        context_counts = join_lookup(
            ngram_contexts, self.contexts, "context", "left", spread_by="gram"
        )

        def build_context_stats(label: str) -> Column:
            char_counts = col(label)["seen"]
            total = col(label)["total"]
            count = coalesce(char_counts[col("character")], lit(0))
            return struct(
                count.alias("count"),
                size(char_counts).alias("kinds"),
                total.alias("total"),
            ).alias(label)

        def interpolate(lower_order_prob: Column, stats: Column) -> Column:
            return coalesce(
                (stats["count"] + stats["kinds"] * lower_order_prob)
                / (stats["total"] + stats["kinds"]),
                lower_order_prob,
            )

        stats_by_order = sort_array(
            collect_list(struct("length", *map(build_context_stats, _CLASSES)))
        )
        accepted_prob, rejected_prob = (
            aggregate(stats_by_order[label], lit(1 / 256), interpolate)
            for label in _CLASSES
        )
        log_ratio = F.round(
            log(accepted_prob / rejected_prob) * _FIXED_POINT_SCALE
        ).cast("long")
        return materialize(
            context_counts.groupBy("gram", "n").agg(log_ratio.alias("log_ratio"))
        )


def classify_urls(
    pages: DataFrame,
    rules: Iterable[UrlRule],
    model: UrlModel | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each row's `url`, adding or replacing the host, path, rule, verdict, score and probability columns.

    A matching rule takes precedence. Other URLs are allowed if their probability is at least `threshold`. If no model
    is given, one is fitted on the URLs that match a rule; if none match, every probability is 0.5. Null URLs are
    treated as empty strings, and duplicate rows are preserved.
    """
    added_columns = ["host", "path", "rule", "verdict", "score", "probability"]
    url_parts = [extract_host("url").alias("host"), extract_path("url").alias("path")]
    parsed_pages = pages.select(
        struct_excluding(pages, *added_columns).alias("row"),
        "url",
        _url_key("url"),
        *url_parts,
    )
    pages_with_rules = parsed_pages.withColumn(
        "fit", find_matching_rule(col("host"), col("path"), rules)
    )
    with workspace(pages.sparkSession) as materialize_result:
        model = model or UrlModel.fit(
            pages_with_rules.select(
                "url", (col("fit.verdict") == ALLOW).alias("accepted")
            )
        )
        scores = materialize_result(model.scores(pages.select("url")))
    verdict = coalesce(
        "fit.verdict", when(col("probability") >= threshold, ALLOW).otherwise(BLOCK)
    ).alias("verdict")
    scored_pages = join_lookup(
        pages_with_rules, scores, "url_key", spread_by="string(row)"
    )
    return scored_pages.select(
        "row.*", "host", "path", "fit.rule", verdict, "score", "probability"
    )
