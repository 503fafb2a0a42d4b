"""Tests for data quality checks that can fail a job, and for table inspection helpers."""

import pytest

from pileon.errors import DataCheckError, MissingColumnsError, SettingsError
from pileon.operators import checks
from pileon.operators.checks import RowCountCheck
from pileon.operators.columns import reorder_columns
from pileon.operators.inspection import get_distinct_values, get_head_and_tail
from tests.comparing import assert_rows
from tests.rows import announced_row, make_df, logged


def test_rule_violations_raise_only_when_stop_is_set(spark):
    assert checks.rule_violations(
        make_df(spark, "score_log", [logged(1), announced_row(2)]), stop=True
    ).isEmpty()
    invalid_df = make_df(
        spark, "score_log", [logged(1, considered=None, text_post=" ")]
    )
    assert_rows(
        checks.rule_violations(invalid_df).select("rule_name"),
        [("considered_not_flag",), ("text_without_post",)],
    )
    with pytest.raises(DataCheckError):
        checks.rule_violations(invalid_df, stop=True)
    with pytest.raises(MissingColumnsError, match="ratio"):
        checks.rule_violations(invalid_df.drop("ratio"))


def test_duplicate_keys_raise_when_stop_is_set(spark):
    log = make_df(spark, "score_log", [logged(1), logged(2)])
    assert checks.find_duplicate_keys({"log": (log, "status_id")}, stop=True).isEmpty()
    with pytest.raises(DataCheckError, match="log.screen_name"):
        checks.find_duplicate_keys({"log": (log, "screen_name")}, stop=True)


def test_failed_row_count_check_logs_warns_or_raises_by_severity(spark, caplog):
    one_row_df = spark.range(1)
    two_row_df = spark.range(2)
    checks.check_row_counts(
        RowCountCheck("fits", one_row_df, "<=", two_row_df),
        RowCountCheck("mild", two_row_df, "<=", one_row_df, "message"),
    )
    assert "'mild' failed: 2 rows against 1" in caplog.text
    with pytest.warns(UserWarning, match="odd"):
        checks.check_row_counts(
            RowCountCheck("odd", one_row_df, "=", two_row_df, "warn")
        )
    with pytest.raises(DataCheckError, match="grave"):
        checks.check_row_counts(RowCountCheck("grave", one_row_df, "=", two_row_df))


def test_row_count_check_rejects_multiple_severities(spark):
    df = spark.range(1)
    with pytest.raises(SettingsError):
        RowCountCheck("both", df, "=", df, ("warn", "stop"))
    with pytest.raises(SettingsError):
        checks.check_row_counts(
            *(
                RowCountCheck("twice", df, "=", df, severity)
                for severity in ("warn", "stop")
            )
        )


def test_detects_swapped_and_extra_rows(spark):
    log = make_df(spark, "score_log", [logged(1), logged(2)])
    swapped_df = make_df(
        spark, "score_log", [logged(1, status_id=2), logged(2, status_id=1)]
    )
    for changed_df, is_invalid in ((log.repartition(2), False), (swapped_df, True)):
        assert [
            row.misfit for row in checks.flag_invalid_changes(changed_df, log).collect()
        ] == [is_invalid] * 2
    checks.check_at_most_one_row(log.where("log_seq = 1"), "the last message")
    with pytest.raises(DataCheckError):
        checks.check_at_most_one_row(log, "the last message")


def test_head_and_tail_omits_tail_for_short_log_and_allows_overlap(spark):
    log = make_df(spark, "score_log", [logged(n) for n in (10, 20, 30)]).select(
        "log_seq"
    )
    assert_rows(
        get_head_and_tail(log, 4), [("head", 1, 10), ("head", 2, 20), ("head", 3, 30)]
    )
    assert_rows(
        get_head_and_tail(log, 2),
        [("head", 1, 10), ("head", 2, 20), ("tail", 2, 20), ("tail", 3, 30)],
    )


def test_distinct_values_and_column_order(spark):
    log = make_df(
        spark,
        "score_log",
        [logged(n, text=text) for n, text in enumerate(["b", None, "a", "b"])],
    )
    assert [row.text for row in get_distinct_values(log, "text").collect()] == [
        "a",
        "b",
        None,
    ]
    reordered_df = reorder_columns(
        log.select("text", "ratio", "log_seq"), ["log_seq", "absent"]
    )
    assert reordered_df.columns == ["log_seq", "text", "ratio"]
