"""Replay missed daily scoring runs as if each had run on schedule.

A run logs every scoreable post above its account's watermark, so the new watermark is the highest scoreable id seen so
far. A single aggregation therefore gives the starting watermarks of every run, and the timelines and pages are read
once regardless of how many runs were missed. Each run is still committed separately.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from pileon.config import Settings
from pileon.functions.engagement import IS_ORIGINAL
from pileon.functions.sql import exprs, literal
from pileon.functions.times import (
    format_file_timestamp,
    add_hours,
    get_scrape_timestamp,
)
from pileon.operators.joins import build_id_filter, join_lookup, materialize_if_large
from pileon.operators.log import build_log_rows
from pileon.operators.timeline import Direction, get_ids_beyond_watermarks
from pileon.plans.counters import discover_new_pages, load_page_counts
from pileon.plans.stored_log import (
    LAST_SCRAPE,
    LOG,
    add_to_views,
    get_max_log_seq,
    read_log,
    get_or_build_view,
)
from pileon.schemas import POST_COLUMNS, SCORE_LOG
from pileon.session import run_in_parallel, materialize
from pileon.sources.store import Store
from pileon.sources.tables import Tables

CAUGHT_UP = "caught_up"
"""Table of the log rows added by catch-up runs, each with its `run_at`."""


def _next_run_index_expr(time_expr: str, run_times: Sequence[datetime]) -> str:
    """Build SQL for the zero-based index of the first run at or after `time_expr`, or the number of runs if none."""
    return f"({' + '.join(f'int({time_expr} > {literal(run_time)})' for run_time in run_times)})"


def _get_scoreable_posts(
    timeline: DataFrame,
    page_counts: DataFrame,
    run_times: Sequence[datetime],
    maturity_hours: float,
) -> DataFrame:
    """Return each scoreable version of a post and its page, with the `run_no` of the first run that could score it."""
    seen_from_expr = f"{_next_run_index_expr('fetched_at', run_times)} AS seen_from"
    fetched_by_last_run = f"fetched_at <= {literal(run_times[-1])}"
    post_fields = ", ".join(name for name in POST_COLUMNS if name != "status_id")
    posts = timeline.where(fetched_by_last_run).selectExpr(
        "status_id",
        seen_from_expr,
        f"struct(fetched_at, {IS_ORIGINAL} AS original, {post_fields}) AS post",
    )
    pages = page_counts.where(fetched_by_last_run).selectExpr(
        "status_id", seen_from_expr, "struct(fetched_at, reply_count) AS page"
    )
    # After the aggregation a post has at most one row per run, which bounds the window partition size.
    window_clause = "OVER (PARTITION BY status_id ORDER BY seen_from)"
    mature_from_expr = _next_run_index_expr(
        add_hours("post.created_at", maturity_hours), run_times
    )
    return (
        posts.unionByName(pages, allowMissingColumns=True)
        .groupBy("status_id", "seen_from")
        .agg(*exprs("max(post) AS post", "max(page) AS page"))
        .selectExpr(
            "status_id",
            "seen_from",
            f"lead(seen_from, 1, {len(run_times)}) {window_clause} AS seen_until",
            f"last(post, true) {window_clause} AS post",
            f"last(page, true) {window_clause} AS page",
        )
        .selectExpr(
            "*",
            "post.*",
            "page.reply_count",
            f"greatest(seen_from, {mature_from_expr}) AS run_no",
        )
        .where("original AND reply_count IS NOT NULL AND run_no < seen_until")
        .selectExpr(*POST_COLUMNS, "reply_count", "run_no")
    )


def _get_watermarks_by_run(
    initial_watermarks: DataFrame, scoreable: DataFrame, n_runs: int
) -> DataFrame:
    """Return a `marks` array for each logged account, holding its watermark before each run."""
    watermark_exprs = ", ".join(
        f"max(if(run_no < {run_no}, status_id, NULL))" for run_no in range(n_runs)
    )
    return (
        initial_watermarks.selectExpr(
            "screen_name", "mark AS status_id", "-1 AS run_no"
        )
        .unionByName(scoreable.selectExpr("screen_name", "status_id", "run_no"))
        .groupBy("screen_name")
        .agg(expr(f"array({watermark_exprs}) AS marks"))
        .where("marks[0] IS NOT NULL")
    )


def catch_up(
    tables: Tables, store: Store, settings: Settings, run_times: Sequence[datetime]
) -> DataFrame:
    """Execute the unfinished runs in `run_times` for every account in the log.

    Each run sees only the data fetched by its run time. Returns all rows added by catch-up runs so far.
    """
    log = read_log(store)
    pending_runs = sorted(
        {
            run_time
            for run_time in run_times
            if not store.finished("catch-up", format_file_timestamp(run_time))
        }
    )
    if not pending_runs:
        return store.read(CAUGHT_UP)
    initial_watermarks = materialize(
        log.groupBy("screen_name").agg(F.max("status_id").alias("mark"))
    )
    ids = materialize_if_large(
        get_ids_beyond_watermarks(
            tables["timeline_posts"],
            initial_watermarks,
            Direction.SINCE,
            unmarked=False,
        )
    )
    timeline = build_id_filter(ids)(tables["timeline_posts"])
    with store.run():
        page_counts = load_page_counts(
            ids, discover_new_pages(tables, store), store, settings, onward=True
        )
    scoreable, max_log_seq = run_in_parallel(
        store.spark,
        lambda: materialize(
            _get_scoreable_posts(
                timeline, page_counts, pending_runs, settings.maturity_hours
            )
        ),
        lambda: get_max_log_seq(store),
    )
    watermarks = _get_watermarks_by_run(
        initial_watermarks, scoreable, len(pending_runs)
    )

    def build_time_lookup_expr(times: Sequence[datetime]) -> str:
        return f"array({', '.join(map(literal, times))})[run_no]"

    scrape_times = [
        get_scrape_timestamp(run_time, settings.stamp_resolution_minutes)
        for run_time in pending_runs
    ]
    pending_posts = join_lookup(
        scoreable, watermarks, "screen_name", spread_by="status_id"
    ).where("status_id > marks[run_no]")
    log_rows = build_log_rows(
        pending_posts, build_time_lookup_expr(scrape_times), max_log_seq, ["run_no"]
    ).selectExpr("*", f"{build_time_lookup_expr(pending_runs)} AS run_at")
    staging_dir = store.stage(LOG, log_rows, "run_no")
    schema = log_rows.drop("run_no").schema
    for run_no, run_time in enumerate(pending_runs):
        with store.run("catch-up", format_file_timestamp(run_time)):
            partition_dirs = store.partition(staging_dir, "run_no", run_no)
            store.attach(LOG, partition_dirs, SCORE_LOG, append=True)
            store.attach(CAUGHT_UP, partition_dirs, schema, append=True)
            if partition_dirs:
                add_to_views(
                    store, store.spark.read.schema(schema).parquet(*partition_dirs)
                )
    get_or_build_view(store, LAST_SCRAPE)
    return store.read(CAUGHT_UP)
