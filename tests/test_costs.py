"""Verify that job I/O scales with the amount of changed data rather than the size of the history."""

import json
import random
import re
from collections.abc import Callable
from dataclasses import replace
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pileon.operators import joins
from pileon.operators.id_ranges import IdRanges
from pileon.plans import counters, posting, repair, scoring
from pileon.plans.stored_log import (
    LAST_SCRAPE,
    LOG,
    LOG_CHANGES,
    change_log_rows,
    read_log,
    restore_log,
    init_from_landed_table,
    get_or_build_view,
)
from pileon.queries.posting import daily_run
from pileon.queries.trial import DEFAULT_SETTINGS
from pileon.session import create_scratch_folder
from pileon.sources.store import Store
from pileon.sources.tables import Tables
from pileon.streaming import maturity, outcomes
from pileon.streaming.scoring import start_scoring_stream
from tests.comparing import data_dir
from tests.conftest import session_options
from tests.rows import (
    account,
    ago,
    make_arrow_table,
    make_df,
    write_landing_tables,
    logged,
    page,
    profile,
    pulled,
    update,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def task_total(spark, tmp_path_factory):
    """Return a function that runs a job and sums a task metric from its Spark event log."""

    def sum_task_metric(
        metric_group: str, metric: str, job: Callable[[], object]
    ) -> int:
        jvm = spark._jvm
        context = spark._jsc.sc()
        folder = tmp_path_factory.mktemp("events")
        conf = (
            context.getConf()
            .set("spark.eventLog.compress", "false")
            .set("spark.eventLog.rolling.enabled", "false")
        )
        listener_args = jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "job", *listener_args, conf
        )
        listener.start()
        context.addSparkListener(listener)
        try:
            job()
            context.listenerBus().waitUntilEmpty()
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, (folder / "job").read_bytes().splitlines())
        return sum(
            event.get("Task Metrics", {}).get(metric_group, {}).get(metric, 0)
            for event in events
        )

    return sum_task_metric


@pytest.fixture
def rows_read(task_total):
    """Return a function that runs a job and counts the input records read by its tasks."""
    return partial(task_total, "Input Metrics", "Records Read")


def setup_log_history(
    spark, tmp_path, n_closed: int, **tables: list[dict]
) -> tuple[Tables, Store]:
    """Create a log of `n_closed` closed rows followed by 23 open rows. All tables use small row groups."""
    log = [
        logged(-n, considered=1, timestamp_post=ago(99)) for n in range(n_closed, 0, -1)
    ]
    tables |= {
        LOG: log + [logged(n) for n in range(23)],
        "accounts": [account(1, "ann")],
        "profiles": [profile("ann")],
    }
    (root := tmp_path / str(n_closed)).mkdir()
    landing_tables = Tables(spark, write_landing_tables(root))
    store = Store(spark, root / "store")
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(table_name, rows),
            landing_tables.path(table_name),
            row_group_size=100,
        )
    init_from_landed_table(store, landing_tables)
    return landing_tables, store


def test_outcome_jobs_write_only_changed_rows(spark, tmp_path, rows_read):
    quote = {"quoted_status_id": 3, "quoted_user_id": 1, "quoted_screen_name": "ann"}
    tables, store = setup_log_history(
        spark,
        tmp_path,
        5000,
        outcome_updates=[update(1, 1, posted=1), update(2, 2, posted=1)],
        own_posts=[pulled(99, "bot", text="Congratulations", **quote)],
    )
    assert (
        rows_read(lambda: posting.post_about_accounts(tables, store, DEFAULT_SETTINGS))
        < 1.1 * 5023
    )
    repair.merge_updates(tables["outcome_updates"], store, DEFAULT_SETTINGS)
    repair.resync_with_own_posts(tables["own_posts"], store, DEFAULT_SETTINGS)
    folders = store.folders(LOG) + store.folders(LOG_CHANGES)
    assert [spark.read.parquet(folder).count() for folder in folders] == [
        5023,
        23,
        2,
        1,
    ]
    assert read_log(store).selectExpr("count(*)", "sum(posted)").first() == (5023, 4)


def test_scoring_skips_pages_of_old_posts(spark, tmp_path, rows_read):
    late_post = pulled(30, fetched_at=ago(900))
    new_post = pulled(10**17)
    pages = [page(n) for n in range(-20_000, 0)] + [
        page(30, fetched_at=ago(900)),
        page(10**17),
    ]
    tables, store = setup_log_history(
        spark,
        tmp_path,
        0,
        timeline_posts=[pulled(-5), late_post, new_post],
        post_pages=pages,
    )
    assert (
        rows_read(lambda: scoring.score_accounts(tables, store, DEFAULT_SETTINGS))
        < 1000
    )
    assert read_log(store).where("status_id > 22").count() == 2


def setup_mixed_accounts(spark, root: Path, n_old: int) -> tuple[Tables, Store]:
    """Create landing tables and a store with active, inactive and never-scored accounts.

    `ann` has `n_old` posts within the logged ID range, one earlier post and ten new posts. Ten accounts become inactive
    at different points in that history, each with one unscored post. `bo` has no watermark and has posts throughout.
    """
    old_ids = [10**17 + n * (8 * 10**17 // n_old) for n in range(n_old)]
    inactive_watermarks = {
        f"silent{n}": status_id + 1
        for n, status_id in enumerate(old_ids[:: n_old // 10])
    }
    posts = [
        pulled(status_id)
        for status_id in (10**16, *old_ids, *range(10**18, 10**18 + 10))
    ]
    posts += [
        pulled(watermark + 1, name) for name, watermark in inactive_watermarks.items()
    ]
    posts += [
        pulled(status_id + 50, "bo")
        for status_id in (*old_ids[::10], *range(10**18, 10**18 + 100))
    ]
    watermarks = [
        ("ann", old_ids[0]),
        ("ann", old_ids[-1]),
        *inactive_watermarks.items(),
    ]
    tables = Tables(spark, root)
    store = Store(spark, root / "store")
    add_file(
        tables,
        "accounts",
        [
            account(n, name)
            for n, name in enumerate(["ann", "bo", *inactive_watermarks])
        ],
    )
    add_file(
        tables,
        LOG,
        [
            logged(n, name, status_id=watermark)
            for n, (name, watermark) in enumerate(watermarks)
        ],
    )
    add_posts(tables, sorted(posts, key=lambda post: post["status_id"]))
    init_from_landed_table(store, tables)
    return tables, store


def add_file(tables: Tables, table_name: str, rows: list[dict]) -> None:
    pq.write_to_dataset(
        make_arrow_table(table_name, rows),
        tables.path(table_name),
        row_group_size=50,
        use_threads=False,
    )


def add_posts(tables: Tables, posts: list[dict]) -> None:
    add_file(tables, "timeline_posts", posts)
    add_file(tables, "post_pages", [page(post["status_id"]) for post in posts])


def test_daily_scoring_reads_do_not_grow_with_history(spark, tmp_path, rows_read):
    def measure_reads(n_old: int) -> tuple[int, int]:
        tables, store = setup_mixed_accounts(spark, tmp_path / str(n_old), n_old)
        assert (
            scoring.score_accounts(tables, store, DEFAULT_SETTINGS).count()
            == 10 + 10 + 100
        )
        scoring.score_accounts(
            tables, store, replace(DEFAULT_SETTINGS, run_time=ago(-1))
        )
        add_posts(tables, [pulled(2 * 10**18), pulled(2 * 10**18 + 1, "silent0")])
        next_day_reads = rows_read(
            lambda: scoring.score_accounts(
                tables, store, replace(DEFAULT_SETTINGS, run_time=ago(-24))
            )
        )
        first_load, second_load = counters.get_load_history(store)
        assert (
            second_load.n_fetches
            == read_log(store).where(f"status_id >= {2 * 10**18}").count()
            == 2
        )
        return first_load.n_fetches, next_day_reads

    assert measure_reads(20_000) == measure_reads(2000)


def test_backfill_reads_only_pages_of_selected_posts(spark, tmp_path):
    tables, store = setup_mixed_accounts(spark, tmp_path, 20_000)
    assert (
        scoring.score_accounts(tables, store, DEFAULT_SETTINGS, "until").count()
        == 2 + 100
    )
    assert counters.get_load_history(store)[0].n_fetches == 2 + 100


def setup_long_logged_history(spark, root: Path, n_old: int) -> tuple[Tables, Store]:
    """Create `n_old` posts in `ann`'s logged ID range, one earlier post, and `n_old` posts for untracked `cy`."""
    old_ids = [10**17 + n * (8 * 10**17 // n_old) for n in range(n_old)]
    tables = Tables(spark, root)
    store = Store(spark, root / "store")
    add_file(tables, "accounts", [account(1, "ann"), account(2, "cy", toscrape=0)])
    add_file(
        tables, LOG, [logged(1, status_id=old_ids[0]), logged(2, status_id=old_ids[-1])]
    )
    history = [post for n in old_ids for post in (pulled(n), pulled(n + 1, "cy"))]
    add_posts(tables, [pulled(10**16, created_at=ago(9000)), *history])
    init_from_landed_table(store, tables)
    return tables, store


@pytest.mark.parametrize(
    ("direction", "arriving", "n_scored"),
    [("since", 2 * 10**18, 1), ("until", 10**15, 2)],
)
def test_incremental_run_skips_logged_and_untracked_history(
    spark, tmp_path, rows_read, direction, arriving, n_scored
):
    def measure_reads(n_old: int) -> int:
        tables, store = setup_long_logged_history(spark, tmp_path / str(n_old), n_old)
        scoring.score_accounts(tables, store, DEFAULT_SETTINGS, direction)
        add_posts(tables, [pulled(arriving)])
        refetched = [
            pulled(10**17 + n * 8 * 10**15, fetched_at=ago(0)) for n in range(1, 100)
        ]
        add_file(tables, "timeline_posts", refetched)
        run_next_day = partial(
            scoring.score_accounts,
            tables,
            store,
            replace(DEFAULT_SETTINGS, run_time=ago(-24)),
            direction,
        )
        n_read = rows_read(run_next_day)
        assert run_next_day().count() == n_scored
        return n_read

    assert measure_reads(10_000) == measure_reads(1000)


def test_backfill_of_only_old_posts_does_not_parse_newer_pages(spark, tmp_path):
    tables, store = setup_long_logged_history(spark, tmp_path, 1000)
    assert (
        scoring.score_accounts(tables, store, DEFAULT_SETTINGS, "until").count()
        == counters.get_load_history(store)[0].n_fetches
        == 2
    )


def test_score_timeline_reads_only_pages_near_its_post_ids(spark, tmp_path, rows_read):
    tables, store = setup_long_logged_history(spark, tmp_path, 1000)
    timeline = make_df(spark, "timeline_posts", [pulled(10**16)])
    assert (
        rows_read(
            lambda: scoring.score_timeline(
                timeline, tables["post_pages"], store, DEFAULT_SETTINGS
            )
        )
        < 100
    )
    assert read_log(store).count() == 3


def test_read_page_counts_prunes_partitions_by_id_bucket(
    spark, tmp_path, store, deliver
):
    deliver("post_pages", *(page(n * 2**55) for n in range(8)))
    counters.update_counters(Tables(spark, tmp_path), store, DEFAULT_SETTINGS)
    [folder] = store.folders(counters.READINGS)
    # Corrupt files in partitions that should be pruned, so reading one fails the test.
    corrupted = [
        file.write_text("spoilt")
        for file in Path(folder.removeprefix("file:")).glob("id_bucket=[02]/part*")
    ]
    page_counts_df = counters.read_page_counts(
        store, IdRanges([(2**56, 2**56), (7 * 2**55, 2**60)])
    )
    assert (
        len(corrupted),
        sorted(row.status_id for row in page_counts_df.collect()),
    ) == (2, [2**56, 7 * 2**55])


def test_daily_run_checks_trigger_no_extra_spark_jobs(spark):
    default_session = spark.newSession()
    get_job_count = spark._jsc.sc().dagScheduler().numTotalJobs
    jobs_before = get_job_count()
    daily_run(default_session, data_dir("sf0.001"))
    assert get_job_count() - jobs_before <= 50


def test_id_filter_is_pushed_down_and_keeps_all_requested_ids(spark, tmp_path):
    ids = [
        -(2**63),
        2**63 - 1,
        *range(-3, 3),
        *(sign * 3**power for power in range(2, 39) for sign in (1, -1)),
    ]
    spark.createDataFrame(zip([*ids, 4, 10**18]), "status_id long").write.parquet(
        f"{tmp_path}/ids"
    )
    requested_ids_df = spark.createDataFrame(zip([*ids, None]), "status_id long")
    filtered_df = joins.build_id_filter(requested_ids_df)(
        spark.read.parquet(f"{tmp_path}/ids")
    )
    assert sorted(row.status_id for row in filtered_df.collect()) == sorted(ids)
    assert (
        "PushedFilters: [Or("
        in filtered_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("job", ["outcomes", "scores"])
def test_micro_batch_reads_do_not_grow_with_log_and_scratch_is_cleaned_up(
    spark, tmp_path, deliver, rows_read, job
):
    updates = deliver("outcome_updates", update(1, 7, posted=1))
    posts = deliver("timeline_posts", pulled(7), pulled(50))
    pages = deliver("post_pages", page(7), page(50))

    def measure_reads(n_closed: int) -> int:
        _, store = setup_log_history(spark, tmp_path, n_closed)
        if job == "outcomes":
            return rows_read(lambda: outcomes.start_outcomes_stream(updates, store))
        return rows_read(
            lambda: start_scoring_stream(
                posts, pages, read_log(store), store, DEFAULT_SETTINGS
            )
        )

    scratch_root = Path(create_scratch_folder(spark).removeprefix("file:")).parent
    entries_before = set(scratch_root.iterdir())
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert measure_reads(10_000) == measure_reads(1000)
    assert set(scratch_root.iterdir()) == entries_before


def test_outcomes_stream_skips_earlier_changes_to_other_posts(
    spark, tmp_path, deliver, rows_read
):
    _, store = setup_log_history(spark, tmp_path, 5000)
    change_log_rows(store, read_log(store).where("log_seq < 0"), read_log(store))
    updates = deliver("outcome_updates", update(1, 7, posted=1))
    assert rows_read(lambda: outcomes.start_outcomes_stream(updates, store)) < 200
    assert read_log(store).selectExpr("count(*)", "sum(posted)").first() == (5023, 1)


def test_maturity_stream_skips_old_released_posts(spark, store, deliver, rows_read):
    old_posts = [
        pulled(n, created_at=ago(200), fetched_at=ago(100)) for n in range(5000)
    ]
    maturity.start_maturity_stream(
        deliver("timeline_posts", *old_posts, pulled(9000)), store, DEFAULT_SETTINGS
    )
    incoming_posts = deliver("timeline_posts", pulled(9001))
    assert store.read(maturity.RELEASED_POSTS).count() == 5000
    assert (
        rows_read(
            lambda: maturity.start_maturity_stream(
                incoming_posts, store, DEFAULT_SETTINGS
            )
        )
        < 20
    )


def test_scoring_reads_after_restore_do_not_grow_with_history(
    spark, tmp_path, rows_read
):
    def measure_reads(n_old: int) -> int:
        tables, store = setup_mixed_accounts(spark, tmp_path / str(n_old), n_old)
        get_or_build_view(store, LAST_SCRAPE)
        scoring.score_accounts(
            tables, store, replace(DEFAULT_SETTINGS, maturity_hours=0)
        )
        restore_log(store, store.backups(LOG)[0])
        n_read = rows_read(
            lambda: scoring.score_accounts(tables, store, DEFAULT_SETTINGS)
        )
        assert read_log(store).count() == 12 + 10 + 10 + 100
        return n_read

    assert measure_reads(5000) == measure_reads(500)


def test_posting_closes_rows_without_shuffling_text_column(
    spark, tmp_path, store, task_total
):
    # Use random text (4 MB total) so compression cannot hide a shuffle.
    log = [logged(n, text=random.Random(n).randbytes(1000).hex()) for n in range(2000)]
    tables = Tables(
        spark,
        write_landing_tables(
            tmp_path,
            score_log=log,
            accounts=[account(1, "ann")],
            profiles=[profile("ann")],
        ),
    )
    init_from_landed_table(store, tables)
    run_posting = partial(posting.post_about_accounts, tables, store, DEFAULT_SETTINGS)
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "100KB"}):
        assert (
            task_total("Shuffle Write Metrics", "Shuffle Bytes Written", run_posting)
            < 400_000
        )
    assert read_log(store).selectExpr(
        "count(*)", "sum(considered)", "sum(posted)"
    ).first() == (2000, 2000, 1)


@pytest.mark.parametrize("n_ranges", [1, 3, 64])
def test_id_range_filter_is_exact_and_within_jit_method_size_limit(
    spark, tmp_path, n_ranges
):
    spark.range(-400, 400).selectExpr("nullif(id, -399) AS status_id").write.parquet(
        f"{tmp_path}/ids"
    )
    ranges = IdRanges((10 * n - 300, 10 * n - 300 + n % 4) for n in range(n_ranges))
    filtered_df = spark.read.parquet(f"{tmp_path}/ids").where(ranges.holds("status_id"))
    expected_ids = [n for low, high in ranges.bounds for n in range(low, high + 1)]
    assert sorted(row.status_id for row in filtered_df.collect()) == expected_ids
    generated_code = spark._jvm.PythonSQLUtils.explainString(
        filtered_df._jdf.queryExecution(), "codegen"
    )
    # The JVM does not JIT-compile methods with more than 8,000 bytes of bytecode.
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8000
