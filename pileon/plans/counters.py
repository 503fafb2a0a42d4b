"""Cache the reply counts of stored pages in a narrow table to avoid parsing a page twice.

The table holds the parsed count of every fetch whose file has been ingested and whose id is *covered*. A load parses
new files for ids that are already covered, and all files for the ids it adds. A scoring run covers only the ids of its
own posts, so unrequested history is never read. The daily run for all accounts also covers every higher id, so the next
day only has to process new files.

Coverage is tracked as a few id ranges. These would match nearly all pages when posts are scattered across the history,
so a run's ids are tracked individually unless the pages table is small. Millions of ids are matched with a Bloom
filter, and its few false positives are parsed again if they are requested later.
"""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pileon.config import FAILED_COUNT, Settings
from pileon.functions.sql import exprs, observe_metrics
from pileon.operators.id_ranges import ALL_IDS, IdRanges, compute_id_ranges
from pileon.operators.joins import (
    can_broadcast,
    build_id_filter,
    prefilter_by_ids,
    exclude_keys,
)
from pileon.operators.pages import parse_reply_counts
from pileon.sources.arrivals import IncrementalBatch, ingest_new_files
from pileon.sources.store import Store
from pileon.sources.tables import Tables

logger = logging.getLogger(__name__)

READINGS = "page_readings"
"""Table with one row per fetch and load, partitioned by `id_bucket`. Failed fetches have a null `reply_count`."""

SINGLE_IDS = "page_single_ids"
"""Table of the ids that are covered individually, in addition to the ranges."""

PAGE_FILES = "page_files"

_LOAD_JOB = "page-load"
_FETCH_KEY = ["status_id", "fetched_at", "screen_name"]
_MAX_RANGES = 64


@dataclass(frozen=True)
class Load:
    """Metadata for one load: its distinct and failed fetch counts, and the resulting table state."""

    number: int
    n_fetches: int
    n_failed: int
    covered: list[tuple[int, int]]
    bucket_bits: int
    n_singles: int = 0


def get_load_history(store: Store) -> list[Load]:
    """Return the metadata of every load, oldest first."""
    return [Load(**metadata) for metadata in store.notes(_LOAD_JOB)][::-1]


def _get_last_load(store: Store) -> Load | None:
    return next((Load(**metadata) for metadata in store.notes(_LOAD_JOB)), None)


def discover_new_pages(tables: Tables, store: Store) -> IncrementalBatch:
    """Ingest the new `post_pages` files. The result must be passed to `load_pages` in the same run."""
    return ingest_new_files(tables, "post_pages", store, PAGE_FILES)


def _add_single_ids(store: Store, posts: DataFrame) -> tuple[DataFrame, int]:
    """Append the ids of `posts` that are not yet in `SINGLE_IDS`, and return them with their count."""
    ids = posts.select("status_id").distinct()
    if store.has(SINGLE_IDS):
        ids = ids.join(store.read(SINGLE_IDS), "status_id", "left_anti")
    ids, metrics = observe_metrics(ids, n="count(*)")
    return store.append(SINGLE_IDS, ids), metrics.get["n"]


def load_pages(
    batch: IncrementalBatch,
    store: Store,
    settings: Settings,
    requested_ranges: IdRanges,
    *,
    onward: bool = False,
    only: DataFrame | None = None,
) -> None:
    """Update the table and extend it to cover `requested_ranges`. No load is recorded if there is nothing to read.

    With `onward`, a load that extends coverage also covers all ids above the highest covered one. If `only` is given,
    just those posts are covered, individually, and the pages between them are not parsed.
    """
    last_load = _get_last_load(store) or Load(0, 0, 0, [], settings.id_bucket_bits)
    prev_covered = covered = IdRanges(last_load.covered)
    single_ids = store.read(SINGLE_IDS) if last_load.n_singles else None
    n_singles = last_load.n_singles
    unparsed_dfs = (
        [batch.new.where(prev_covered.holds("status_id"))]
        if prev_covered and batch.new is not None
        else []
    )
    if n_singles and batch.new is not None:
        unparsed_dfs.append(
            prefilter_by_ids(
                batch.new.where((~prev_covered).holds("status_id")),
                single_ids,
                "status_id",
                n_singles,
            )
        )
    ranges_to_cover = (
        requested_ranges
        if only is None
        else (prev_covered | requested_ranges).highest() if onward else IdRanges()
    )
    if ranges_to_cover - prev_covered or not store.has(READINGS):
        covered = prev_covered | ranges_to_cover
        covered = (covered.and_above() if onward else covered).widened(_MAX_RANGES)
        pages = batch.whole.where((covered - prev_covered).holds("status_id"))
        unparsed_dfs.append(
            exclude_keys(pages, single_ids, ["status_id"], n_singles)
            if n_singles
            else pages
        )
    if requested_ranges - covered:
        added_ids, n_added = _add_single_ids(
            store, only.where((~covered).holds("status_id"))
        )
        unparsed_dfs += [build_id_filter(added_ids)(batch.whole)] if n_added else []
        n_singles += n_added
    if not unparsed_dfs:
        return
    pages = reduce(DataFrame.unionByName, unparsed_dfs).selectExpr(*_FETCH_KEY, "html")
    page_counts = parse_reply_counts(pages).drop("outcome").distinct()
    bucketed = page_counts.selectExpr(
        "*",
        f"{last_load.number + 1} AS load_no",
        f"status_id >> {last_load.bucket_bits} AS id_bucket",
    )
    observed, metrics = observe_metrics(
        bucketed.hint("rebalance", "id_bucket"),
        n="count(*)",
        n_read="count(reply_count)",
    )
    store.append(
        READINGS, observed.sortWithinPartitions("id_bucket", "status_id"), "id_bucket"
    )
    n_fetches = metrics.get["n"]
    n_failed = metrics.get["n"] - metrics.get["n_read"]
    store.note(
        _LOAD_JOB,
        asdict(
            Load(
                last_load.number + 1,
                n_fetches,
                n_failed,
                covered.bounds,
                last_load.bucket_bits,
                n_singles,
            )
        ),
    )
    logger.info(
        "Load %d of pages read %d fetch(es), of which %d failed.",
        last_load.number + 1,
        n_fetches,
        n_failed,
    )


def update_counters(tables: Tables, store: Store, settings: Settings) -> None:
    """Parse all unprocessed pages. Idempotent: rerunning or restarting never counts a fetch twice."""
    with store.run():
        load_pages(discover_new_pages(tables, store), store, settings, ALL_IDS)


def read_page_counts(store: Store, requested_ranges: IdRanges) -> DataFrame:
    """Read the reply counts for `requested_ranges`, possibly including nearby ids. Other partitions are pruned."""
    pruned = store.read(READINGS).where(
        requested_ranges.buckets(_get_last_load(store).bucket_bits).holds("id_bucket")
    )
    return pruned.where(requested_ranges.widened(_MAX_RANGES).holds("status_id"))


def load_page_counts(
    posts: DataFrame,
    batch: IncrementalBatch,
    store: Store,
    settings: Settings,
    *,
    onward: bool,
) -> DataFrame:
    """Load the pages for `posts` and return all their parsed reply counts. The result may include other posts."""
    requested_ranges, n_posts = compute_id_ranges(posts)
    load_pages(
        batch,
        store,
        settings,
        requested_ranges,
        onward=onward,
        only=None if can_broadcast(batch.whole) else posts,
    )
    return prefilter_by_ids(
        read_page_counts(store, requested_ranges), posts, "status_id", n_posts
    )


def read_latest_counters(store: Store) -> DataFrame:
    """Return each post's latest fetch, even if it failed, with the first load that read it and the post's fetch counts."""
    fetches = (
        store.read(READINGS)
        .groupBy(*_FETCH_KEY, "reply_count")
        .agg(F.min("load_no").alias("load_no"))
    )
    return fetches.groupBy("status_id").agg(
        *exprs(
            "max_by(screen_name, fetched_at) AS screen_name",
            "max(fetched_at) AS fetched_at",
            f"coalesce(max_by(reply_count, fetched_at), {FAILED_COUNT}) AS reply_count",
            "max_by(load_no, fetched_at) AS load_no",
            "count(*) AS n_fetches",
            "count_if(reply_count IS NULL) AS n_failed",
        )
    )
