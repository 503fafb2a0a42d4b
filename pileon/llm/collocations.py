"""Find collocations: phrases whose parts occur together far more than apart, such as names, idioms and boilerplate."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, expr, lit

from pileon.errors import SettingsError
from pileon.llm.frames import readable, workspace
from pileon.llm.phrase_counts import count_phrases
from pileon.operators.joins import join_lookup
from pileon.operators.picking import get_top_n_per_group
from pileon.session import materialize

_PHRASE_KEYS = ["lang", "phrase"]


def _multiply_exact(factor: int, count_col: str) -> str:
    """Build a SQL expression that multiplies in decimal arithmetic to avoid 64-bit overflow."""
    return f"({factor} * cast({count_col} AS decimal(20, 0)))"


@dataclass(frozen=True)
class CollocationFinder:
    """Counts and scores phrases per `lang`. Phrases are ASCII-lowercased and never span punctuation or line breaks.

    A phrase of 2 to `max_words` words is a candidate if it occurs at least `min_count` times, including overlaps. It is
    dropped if a longer candidate containing it has at least `absorbed_percent` of its count. `bucket_suffixes` limits
    how many suffixes a task sorts at once and does not affect the results.

    Only `text` and `lang` are read. A null text is treated as empty and a null lang as `und`. Rows are not deduplicated
    and texts are never truncated. Empty input produces no rows.
    """

    max_words: int = 4
    min_count: int = 30
    absorbed_percent: int = 80
    bucket_suffixes: int = 2**18

    def __post_init__(self) -> None:
        if (
            not 2 <= self.max_words <= 16
            or min(self.min_count, self.bucket_suffixes) < 1
        ):
            raise SettingsError(
                "max_words must be from 2 to 16, and min_count and bucket_suffixes 1 or more"
            )

    def counts(self, docs: DataFrame) -> DataFrame:
        """Return lang, phrase and count for each frequent word and phrase. The empty phrase holds the word total."""
        docs = docs.select(
            readable(coalesce("lang", lit("und"))).alias("lang"),
            readable("text").alias("text"),
        )
        with workspace(docs.sparkSession) as persist_result:
            return persist_result(
                count_phrases(
                    docs, self.max_words, self.min_count, self.bucket_suffixes
                )
            )

    def scores(self, counts: DataFrame) -> DataFrame:
        """Score the candidates in `counts` not subsumed by a longer one, returning lang, phrase, a, l, r, n and score.

        `a` is the phrase count, `l` and `r` are the counts of its two parts at the lowest-scoring split, and `n` is the
        language's total word count. The score is the Dice coefficient 2a / (l + r) in integer millionths. Ties go to
        the earliest split.
        """
        candidates = counts.selectExpr(
            *_PHRASE_KEYS, "count AS a", "split(phrase, ' ') AS words"
        ).where("size(words) > 1")
        subphrases = (
            candidates.selectExpr("*", "explode(sequence(2, size(words))) AS length")
            .where("length < size(words)")
            .selectExpr("*", "explode(sequence(1, size(words) - length + 1)) AS start")
            .groupBy(
                "lang", expr("array_join(slice(words, start, length), ' ') AS phrase")
            )
            .agg(F.max("a").alias("around"))
        )
        is_subsumed = f"{_multiply_exact(100, 'around')} >= {_multiply_exact(self.absorbed_percent, 'a')}"
        retained = candidates.join(subphrases, _PHRASE_KEYS, "left").where(
            f"({is_subsumed}) IS NOT TRUE"
        )
        splits = materialize(
            retained.selectExpr(
                "* EXCEPT (around)", "explode(sequence(1, size(words) - 1)) AS k"
            )
        )
        for count_col, n_words in {"l": "k", "r": "k - size(words)", "n": "0"}.items():
            parts = splits.withColumn(
                "part", expr(f"substring_index(phrase, ' ', {n_words})")
            )
            part_counts = counts.where("phrase = ''") if count_col == "n" else counts
            part_counts = part_counts.selectExpr(
                "lang", "phrase AS part", f"count AS {count_col}"
            )
            splits = join_lookup(
                parts, part_counts, ["lang", "part"], spread_by="phrase"
            )
        score = f"{_multiply_exact(2_000_000, 'a')} div ({_multiply_exact(1, 'l')} + r) AS score"
        min_splits = splits.groupBy(*_PHRASE_KEYS, "a", "n").agg(
            expr(f"min(struct({score}, k, l, r)) AS cut")
        )
        return min_splits.selectExpr(
            *_PHRASE_KEYS, "a", "cut.l", "cut.r", "n", "cut.score"
        )

    def strongest(self, docs: DataFrame, top_n: int = 2000) -> DataFrame:
        """Return the `top_n` phrases per language by score, with a 1-based `rank`.

        Ties are broken by descending frequency, then by the phrase's byte order.
        """
        order = [desc("score"), desc("a"), "phrase"]
        ranked = get_top_n_per_group(
            materialize(self.scores(self.counts(docs))), ["lang"], order, top_n, "rank"
        )
        return ranked.selectExpr(
            "lang", "bigint(rank) AS rank", "* EXCEPT (lang, rank)"
        )
