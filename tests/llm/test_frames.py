"""Tests for how the operators affect the caller's Spark session configuration."""

from contextvars import copy_context

from pileon.llm.frames import workspace
from pileon.llm.quality import QualityRules
from tests.llm.corpora import documents

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_overlapping_workspaces_restore_session_conf(spark):
    original_conf = spark.conf.getAll
    first = workspace(spark)
    second = workspace(spark)
    contexts = [copy_context(), copy_context()]
    for context, manager in zip(contexts, (first, second)):
        context.run(manager.__enter__)
    for context, manager in zip(contexts, (first, second)):
        assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == "true"
        context.run(manager.__exit__, None, None, None)
    assert spark.conf.getAll == original_conf


def test_preserves_explicit_conf_and_only_defaults_unset_batch_size(spark):
    session = spark.newSession()
    session.conf.set(SHUFFLE_CLEANUP_KEY, "false")
    session.conf.set(MAX_BATCH_BYTES_KEY, "9m")
    with workspace(session):
        assert (
            session.conf.getAll[SHUFFLE_CLEANUP_KEY],
            session.conf.getAll[MAX_BATCH_BYTES_KEY],
        ) == ("false", "9m")
    session.conf.unset(MAX_BATCH_BYTES_KEY)
    original_conf = session.conf.getAll
    QualityRules().keep(documents(session, ["text"]))
    assert session.conf.getAll == original_conf | {MAX_BATCH_BYTES_KEY: "4m"}
