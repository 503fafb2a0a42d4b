import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from pileon.llm.hypergeometric import (
    sample_hypergeometric,
    sample_multivariate_hypergeometric,
    split_quotas,
)
from pileon.llm.mixing import Mixer, assign_cyclic_weights
from tests.conftest import session_options
from tests.llm.corpora import with_conflicting_columns

SOURCE_DOCUMENTS_SCHEMA = "doc_id long, source string, text string"


def make_skewed_rows():
    rng = random.Random(0)
    sources = rng.choices(
        ["B", "a", "b", "é", "z", None], [1, 40, 10, 2, 30, 10], k=1500
    )
    rows = [
        (doc_id, source, "w\u00a0w\x0b" * rng.randrange(40))
        for doc_id, source in enumerate(sources)
    ]
    return [
        *rows,
        rows[0],
        rows[0],
        (None, "a", "no id"),
        (2000, "a", None),
        (2001, "blank", " "),
    ]


def expected_targets(source_sizes):
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle([5, 2, 1]),
        )
    )
    targets = {}
    while True:
        scale = Fraction(
            sum(source_sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        if not (
            capped_sources := [
                source
                for source in weights
                if scale * weights[source] > 3 * source_sizes[source]
            ]
        ):
            return targets | {
                source: float(scale * weight) for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * source_sizes[source]
            del weights[source]


def test_small_hypergeometric_samples_match_exact_distribution(spark):
    counts = lit([3, 0, 2, 4, 1]).cast("array<long>")
    samples_df = spark.range(6000).select(
        sample_multivariate_hypergeometric(counts, lit(4).cast("long"), col("id"))
    )
    observed = Counter(tuple(row[0]) for row in samples_df.collect())
    exact_pmf = {
        sample: math.prod(map(math.comb, [3, 0, 2, 4, 1], sample)) / math.comb(10, 4)
        for sample in observed
    }
    assert sum(exact_pmf.values()) == pytest.approx(1) and {
        sum(sample) for sample in observed
    } == {4}
    assert {
        sample: count / 6000 for sample, count in observed.items()
    } == pytest.approx(exact_pmf, abs=0.015)


def test_large_hypergeometric_samples_have_expected_mean_and_stddev(spark):
    params = [lit(size).cast("long") for size in (10**7, 3 * 10**6, 5 * 10**6)]
    samples = [
        row[0]
        for row in spark.range(300)
        .select(sample_hypergeometric(*params, col("id")))
        .collect()
    ]
    assert np.mean(samples) == pytest.approx(1.5e6, abs=150) and np.std(
        samples
    ) == pytest.approx(725, rel=0.15)


@pytest.mark.parametrize("shards", [1, 13, 1100])
def test_split_quotas_assigns_each_block_once_and_balances_shards(spark, shards):
    quotas = {"a": 2000, "b": 1, "c": 0, "d": 333, None: 50}
    block_ranges = split_quotas(
        spark.createDataFrame(quotas.items(), "source string, blocks long"), shards
    ).collect()
    assigned_blocks = defaultdict(list)
    shard_sizes = Counter()
    for row in block_ranges:
        assigned_blocks[row.source] += range(row.first, row.first + row.blocks)
        shard_sizes[row.shard] += row.blocks
    assert all(
        sorted(assigned_blocks[source]) == list(range(quota))
        for source, quota in quotas.items()
    )
    assert (
        sorted(shard_sizes) == list(range(shards))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )


def test_split_quotas_handles_many_sources_with_multiple_trees(spark):
    quotas_df = spark.range(3000).selectExpr(
        "string(id) AS source", "1 + id % 5 AS blocks"
    )
    assigned_blocks = defaultdict(list)
    shard_sizes = Counter()
    for row in split_quotas(quotas_df, 12, sources_per_tree=100).collect():
        assigned_blocks[row.source] += range(row.first, row.first + row.blocks)
        shard_sizes[row.shard] += row.blocks
    assert all(
        sorted(assigned_blocks[str(source)]) == list(range(1 + source % 5))
        for source in range(3000)
    )
    assert (
        sorted(shard_sizes) == list(range(12))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 15
    )


def test_mixer_meets_capped_targets_with_whole_documents(spark, as_if_large):
    rows = make_skewed_rows()
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, SOURCE_DOCUMENTS_SCHEMA),
        "size",
        "shard",
        "weight",
        "order",
    )
    plan = Mixer(block_words=64, shard_words=3000).plan(
        docs, assign_cyclic_weights(docs)
    )
    doc_sources = {doc_id: source for doc_id, source, _ in rows}
    doc_sizes = {doc_id: len((text or "").encode().split()) for doc_id, _, text in rows}
    source_sizes = {
        source: sum(doc_sizes[row[0]] for row in rows if row[1] == source)
        for source in doc_sources.values()
    }
    targets = expected_targets(source_sizes)
    summary = plan.summary().collect()
    words_by_source = Counter()
    words_by_doc = Counter()
    assert len(summary) == len(rows)
    for row in summary:
        source = doc_sources[row.doc_id]
        assert (row.size, row.source_size) == (
            doc_sizes[row.doc_id],
            source_sizes[source],
        )
        assert row.target == pytest.approx(targets[source])
        assert row.taken in [n_copies * row.size for n_copies in range(4)]
        words_by_source[source] += row.taken
        words_by_doc[row.doc_id] += row.taken
    assert dict(words_by_source) == pytest.approx(targets, abs=20)

    mixed_df = plan.apply(docs, "dealt_to")
    words_by_shard = Counter()
    assert mixed_df.columns == [*docs.columns, "dealt_to"]
    for row in mixed_df.collect():
        words_by_doc[row.doc_id] -= doc_sizes[row.doc_id]
        words_by_shard[row.dealt_to] += doc_sizes[row.doc_id]
    assert set(words_by_doc.values()) == {0}
    assert len(words_by_shard) == 10 and max(words_by_shard.values()) < 1.15 * min(
        words_by_shard.values()
    )


def test_sampling_is_independent_of_partitioning(spark):
    docs = spark.createDataFrame(make_skewed_rows(), SOURCE_DOCUMENTS_SCHEMA)
    mixer = Mixer(share=0.5, block_words=64, shard_words=4000)
    weights_df = spark.createDataFrame(
        [("a", 0.7), (None, 0.3)], "source string, weight double"
    )
    plan = mixer.plan(docs, weights_df)
    with session_options(spark, {"spark.sql.shuffle.partitions": "9"}):
        assert sorted(
            mixer.plan(docs.repartition(5), weights_df).draws.collect()
        ) == sorted(plan.draws.collect())
    assert {row.source for row in plan.apply(docs).collect()} == {"a", None}


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_corpus_without_words_returns_empty_sample(spark, rows):
    docs = spark.createDataFrame(rows, SOURCE_DOCUMENTS_SCHEMA)
    plan = Mixer().plan(docs, assign_cyclic_weights(docs))
    assert (
        plan.summary().collect() == [(1, 0, 0, 0.0, 0)] * len(rows)
        and plan.apply(docs).collect() == []
    )
