"""Language identification with unigram models marginalised over segmentations.

All languages share one fixed public vocabulary, and each has its own piece probabilities. The likelihood of a text is
summed over all possible segmentations, so no single tokenisation is favoured. The probabilities are learned by
expectation-maximisation (EM).
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    count_distinct,
    expr,
    lit,
    struct,
    xxhash64,
)

from pileon.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    row_indices,
    iter_chunk_slices,
    concat_ranges,
    row_sums,
)
from pileon.llm.frames import (
    cache_per_worker,
    readable,
    read_tokenizer_file,
    uniform,
    workspace,
)
from pileon.llm.lattice import Lattice, Vocabulary, long_word_likelihoods
from pileon.llm.words import WordCache
from pileon.operators.joins import join_lookup
from pileon.session import materialize

logger = logging.getLogger(__name__)

UNDETERMINED = "und"
_LANGUAGES_PER_BATCH = 64
_CELLS_PER_BATCH = 2**21
_LONG_WORD_BYTES = 1024
_CHUNK_BYTES = 2**20
_LATTICE_BYTES = 2**20
_PASSAGE_WORDS = 16


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. `log_probabilities` is a float32 array of shape (pieces, languages)."""

    vocabulary_file: bytes
    languages: list[str]
    log_probabilities: np.ndarray


def _has_letter(words: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(words.cast(pa.string()), r"\pL").to_numpy(
        zero_copy_only=False
    )


def _count_words(
    sample: DataFrame, get_vocabulary: Callable[[], Vocabulary]
) -> DataFrame:
    """Count word occurrences per language, skipping words without letters and splitting very long words into chunks."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in iter_chunk_slices(batch["text"], _CHUNK_BYTES)
        ):
            words, offsets = get_vocabulary().words(rows["text"])
            pairs = pa.table(
                {
                    "lang": rows["lang"].take(row_indices(np.diff(offsets))),
                    "word": words,
                }
            )
            for pair_counts in (
                pairs.group_by(pairs.column_names, False)
                .aggregate([([], "count_all")])
                .to_batches()
            ):
                yield pair_counts.filter(_has_letter(pair_counts["word"]))

    counts = sample.mapInArrow(
        count_partition, "lang string, word binary, count_all long"
    )
    exploded = counts.selectExpr(
        "*", f"explode(sequence(1, length(word), {_LONG_WORD_BYTES})) AS start"
    )
    word_chunk = expr(f"substring(word, start, {_LONG_WORD_BYTES}) AS word")
    return exploded.groupBy("lang", word_chunk).agg(F.sum("count_all").alias("n"))


def _compute_expected_counts(
    word_counts: DataFrame,
    get_vocabulary: Callable[[], Vocabulary],
    log_probabilities: np.ndarray,
) -> np.ndarray:
    """Run the E-step: compute each piece's expected count per language over all segmentations."""
    n_languages = log_probabilities.shape[1]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(log_probabilities.size)
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in iter_chunk_slices(batch["word"], _LATTICE_BYTES)
        ):
            lattice = Lattice(get_vocabulary(), rows["word"].to_pylist())
            flat_indices = (
                lattice.piece * n_languages + rows["language"].to_numpy()[lattice.word]
            )
            posteriors = lattice.edge_shares(log_probabilities.ravel()[flat_indices])
            counts += np.bincount(
                flat_indices,
                posteriors * rows["n"].to_numpy()[lattice.word],
                len(counts),
            )
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    sums = (
        word_counts.mapInArrow(count_partition, "cell long, uses double")
        .groupBy("cell")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    counts = np.bincount(
        sums["cell"].to_numpy(), sums["uses"].to_numpy(), log_probabilities.size
    )
    return counts.reshape(log_probabilities.shape)


def fit_language_model(
    labelled: DataFrame,
    vocabulary: str = "piece_bpe_32k.model",
    *,
    texts_per_language: int = 2000,
    iterations: int = 3,
    smoothing: float = 0.05,
) -> LanguageModel:
    """Fit a model on the `text` and `lang` columns, ignoring duplicates and rows where either is null.

    A language with more than `texts_per_language` distinct texts is downsampled to about that many by text hash; other
    languages use all their texts. A language is omitted if its sampled texts contain no letters.
    `smoothing` is added to every expected count. With no usable rows, the model labels every text as undetermined.
    Languages are trained in batches, so any number is supported.
    """
    spark = labelled.sparkSession
    vocabulary_file = read_tokenizer_file(vocabulary)
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select(
        readable("lang").alias("lang"), "text"
    )
    get_vocabulary = cache_per_worker(spark, Vocabulary, vocabulary_file)
    n_pieces = len(Vocabulary(vocabulary_file).lengths)
    languages = []
    columns = [np.empty((n_pieces, 0), np.float32)]

    def to_log_probabilities(piece_counts: np.ndarray) -> np.ndarray:
        return np.log(
            (piece_counts + smoothing) / (piece_counts + smoothing).sum(axis=0)
        )

    with workspace(spark):
        text_counts = materialize(
            labelled.groupBy("lang").agg(
                count_distinct(xxhash64("text")).alias("n_texts")
            )
        )
        with_counts = join_lookup(labelled, text_counts, "lang", spread_by="text")
        sample = with_counts.where(
            uniform("text") * col("n_texts") < texts_per_language
        )
        word_counts = materialize(
            _count_words(
                sample.select("lang", readable("text").alias("text")).distinct(),
                get_vocabulary,
            )
        )
        for batch in batched(
            sorted(row.lang for row in text_counts.collect()), _LANGUAGES_PER_BATCH
        ):
            indexed = word_counts.withColumn(
                "language", array_position(lit(list(batch)), col("lang")) - 1
            )
            counts = np.zeros((n_pieces, len(batch)))
            for _ in range(iterations):
                counts = _compute_expected_counts(
                    indexed.where("language >= 0"),
                    get_vocabulary,
                    to_log_probabilities(counts),
                )
            learned_indices = np.flatnonzero(counts.any(axis=0))
            languages += [batch[i] for i in learned_indices]
            # Round so the model does not depend on the floating-point summation order across tasks.
            columns.append(
                to_log_probabilities(counts[:, learned_indices])
                .round(6)
                .astype(np.float32)
            )
    return LanguageModel(
        vocabulary_file, languages, np.ascontiguousarray(np.hstack(columns))
    )


def _split_rows(offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Split rows into chunks of at most `size` values. Return value offsets per chunk and chunk offsets per row."""
    n_chunks = -(-np.diff(offsets) // size)
    return np.append(
        np.repeat(offsets[:-1], n_chunks) + size * concat_ranges(0, n_chunks),
        offsets[-1],
    ), lengths_to_offsets(n_chunks)


class _Scorer:
    """Score texts against every language. Word and byte batch sizes shrink as the number of languages grows."""

    def __init__(
        self,
        vocabulary_file: bytes,
        languages: list[str],
        log_probabilities: np.ndarray,
    ) -> None:
        self._vocabulary = Vocabulary(vocabulary_file)
        self._log_probabilities = log_probabilities
        self._names = pa.array([*languages, UNDETERMINED])
        self._at_once = max(_CELLS_PER_BATCH // max(len(languages), 2), _PASSAGE_WORDS)
        self._evidence = WordCache(self._evidence_of_words)

    def _evidence_of_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Compute a row of log-likelihoods for each word containing a letter. Other words carry no language signal."""
        words = pa.array(words, pa.binary())
        log_probs = self._log_probabilities
        has_letter = _has_letter(words)
        scorable_words = words.filter(has_letter)
        rows = np.empty((len(scorable_words), log_probs.shape[1]), np.float32)
        is_long = pc.binary_length(scorable_words).to_numpy() > _LONG_WORD_BYTES
        short_words = scorable_words.filter(~is_long)
        short_indices = np.flatnonzero(~is_long)
        for chunk in iter_chunk_slices(short_words, self._at_once):
            lattice = Lattice(self._vocabulary, short_words[chunk].to_pylist())
            rows[short_indices[chunk]] = lattice.log_likelihoods(
                log_probs[lattice.piece]
            )
        for i in np.flatnonzero(is_long):
            rows[i] = long_word_likelihoods(
                self._vocabulary, scorable_words[i].as_py(), log_probs, _CELLS_PER_BATCH
            )
        return rows, has_letter.astype(np.int64)

    def _sums(self, words: pa.Array, offsets: np.ndarray) -> np.ndarray:
        """Sum passage log-likelihoods and posterior-weighted word counts for each span of words and each language."""
        word_scores, row_offsets = self._evidence(words[offsets[0] : offsets[-1]])
        bounds, passage_offsets = _split_rows(
            row_offsets[offsets - offsets[0]], _PASSAGE_WORDS
        )
        passage_scores = row_sums(word_scores, bounds).astype(np.float64)
        posterior = np.exp(
            passage_scores - np.logaddexp.reduce(passage_scores, axis=1, keepdims=True)
        )
        return row_sums(
            np.stack([passage_scores, posterior * np.diff(bounds)[:, None]], axis=1),
            passage_offsets,
        )

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        words, word_offsets = self._vocabulary.words(texts)
        bounds, span_offsets = _split_rows(word_offsets, self._at_once)
        batches = pairwise(
            [
                *np.flatnonzero(run_start_mask(bounds[:-1] // self._at_once)),
                len(bounds) - 1,
            ]
        )
        sums = [
            np.empty((0, 2, len(self._names) - 1)),
            *(self._sums(words, bounds[a : b + 1]) for a, b in batches),
        ]
        log_likelihoods, votes = row_sums(np.concatenate(sums), span_offsets).transpose(
            1, 0, 2
        )
        best = log_likelihoods.argmax(axis=1)
        n_words = votes.sum(axis=1).round()
        names = self._names.take(np.where(n_words > 0, best, len(self._names) - 1))
        scores = np.minimum(
            votes[np.arange(len(best)), best] / np.maximum(n_words, 1), 1
        )
        return pa.StructArray.from_arrays([names, scores], ["lang", "score"])


def predict_language(
    spark: SparkSession, model: LanguageModel, text: Column | str = "text"
) -> Column:
    """Return a struct of `lang`, the most likely language of the whole text, and `score`.

    The score is the mean probability of that language over the text's passages, so it is near 1 for monolingual prose
    and near the language's proportion for mixed text. Ties are broken by language name. A text that is null or has
    no letters gets `und` with score 0. Only the text is read, and no shuffle is needed.
    """
    if not model.languages:
        return struct(lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score"))
    get_scorer = cache_per_worker(
        spark, _Scorer, model.vocabulary_file, model.languages, model.log_probabilities
    )
    chunk_bytes = _CHUNK_BYTES * 8 // max(len(model.languages), 8)

    @arrow_udf("lang string, score double")
    def language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in iter_chunk_slices(texts, chunk_bytes):
                yield get_scorer()(texts[chunk])

    return language(readable(text))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return, unchanged, the rows whose `text` is in one of the model's languages with a score above `min_score`.

    If the model has no languages, log a warning and return all rows.
    """
    if not model.languages:
        logger.warning(
            "No language was learned, for want of labelled texts. No document is filtered by language."
        )
        return docs
    return docs.where(predict_language(docs.sparkSession, model)["score"] > min_score)
