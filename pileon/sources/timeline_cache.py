"""A cache of each account's most recently loaded posts.

Each load writes only its own posts, partitioned by a hash bucket of the account, since partitioning by account would
create millions of small files. An index points to the loads that hold each account's current cache and its backup.
Replacing an account's cache updates those two pointers without touching other accounts' posts.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from pileon.functions.sql import assign, literal
from pileon.operators.joins import join_lookup
from pileon.sources.store import Store

POSTS = "timeline_cache"
INDEX = "timeline_cache_index"
MAX_LOADS = 16

_COLUMNS = [
    "screen_name",
    "status_id",
    "user_id",
    "created_at",
    "favorite_count",
    "retweet_count",
    "text",
]


def _cluster_by_account(posts: DataFrame) -> DataFrame:
    """Sort by bucket and account to limit files per bucket. Range partitioning spreads skewed accounts across tasks."""
    return posts.orderBy("bucket", "screen_name", "status_id")


def replace_caches(
    store: Store, posts: DataFrame, cached_at: datetime, n_buckets: int
) -> None:
    """Overwrite the cache of each account in `posts`, keeping its previous cache as the backup."""
    with store.run():
        load_df = posts.selectExpr(
            *_COLUMNS,
            f"{literal(cached_at)} AS cached_at",
            f"{store.last_run + 1}L AS load_no",
            f"int(pmod(xxhash64(screen_name), {n_buckets})) AS bucket",
        )
        written_df = store.append(POSTS, _cluster_by_account(load_df), "bucket")
        new_entries_df = written_df.selectExpr(
            "screen_name", "struct(load_no, bucket) AS fresh"
        ).distinct()
        if store.has(INDEX):
            index_df = store.read(INDEX).join(new_entries_df, "screen_name", "full")
        else:
            index_df = assign(
                new_entries_df,
                cache="if(false, fresh, NULL)",
                backup="if(false, fresh, NULL)",
            )
        pointer_exprs = [
            "coalesce(fresh, cache) AS cache",
            "if(fresh IS NULL, backup, cache) AS backup",
        ]
        store.replace(INDEX, index_df.selectExpr("screen_name", *pointer_exprs))
        if len(store.folders(POSTS)) > MAX_LOADS:
            referenced_df = _read_indexed_posts(store).where(
                "load_no IN (cache.load_no, backup.load_no)"
            )
            store.replace(
                POSTS,
                _cluster_by_account(referenced_df.selectExpr(*load_df.columns)),
                "bucket",
            )


def _read_indexed_posts(store: Store) -> DataFrame:
    return join_lookup(
        store.read(POSTS), store.read(INDEX), "screen_name", spread_by="status_id"
    )


def read_caches(store: Store) -> DataFrame:
    """Read the cached posts of all accounts."""
    return (
        _read_indexed_posts(store)
        .where("load_no = cache.load_no")
        .selectExpr(*_COLUMNS, "cached_at")
    )


def read_cache(store: Store, screen_name: str, *, backup: bool = False) -> DataFrame:
    """Read one account's current cache or its backup, scanning only that account's bucket."""
    account_filter = f"screen_name = {literal(screen_name)}"
    entry = store.read(INDEX).where(account_filter).first()
    pointer = entry and entry["backup" if backup else "cache"]
    predicate = (
        f"{account_filter} AND bucket = {pointer.bucket} AND load_no = {pointer.load_no}"
        if pointer
        else "false"
    )
    return store.read(POSTS).where(predicate).selectExpr(*_COLUMNS, "cached_at")
