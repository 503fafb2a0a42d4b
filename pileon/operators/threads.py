"""Traversal and metrics for reply threads of any depth."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pileon.functions.sql import assign, exprs
from pileon.operators.joins import can_broadcast, join_lookup, sample_for_skew
from pileon.operators.replies import get_latest_replies
from pileon.session import materialize, materialize_counting


def _advance_ancestors(
    rows: DataFrame, links: DataFrame, *inherited_cols: str
) -> DataFrame:
    """Replace each row's `ancestor` with that post's own ancestor in `links`, accumulating `depth`."""
    next_hops = links.selectExpr(
        "status_id AS ancestor",
        "ancestor AS landing",
        "depth AS distance",
        *inherited_cols,
    )
    joined = join_lookup(
        rows.drop(*inherited_cols), next_hops, "ancestor", spread_by="status_id"
    )
    return assign(joined, ancestor="landing", depth="depth + distance").drop(
        "landing", "distance"
    )


def _get_referenced_replies(home: DataFrame, underway: DataFrame) -> DataFrame:
    """Filter resolved replies (`home`) to those referenced by unresolved ones (`underway`), unless broadcastable.

    Most replies have no replies of their own, so the result is small.
    """
    if can_broadcast(home):
        return home
    return materialize(
        home.join(
            underway.selectExpr("ancestor AS status_id").distinct(),
            "status_id",
            "left_semi",
        )
    )


def _trace_to_roots(search: DataFrame, roots: DataFrame) -> tuple[DataFrame, bool]:
    """Return the replies with their nearest root (`ancestor`) and `depth`, and whether any of them is itself a root.

    Uses pointer jumping: each iteration advances unresolved replies to their ancestor's ancestor, doubling the distance
    covered, so a thread of depth d takes log2(d) iterations. Replies with an unknown ancestor are dropped. If an
    iteration resolves nothing, there are no deeper replies and the remaining ones are stuck in cycles.
    """
    links = (
        get_latest_replies(search)
        .selectExpr(
            "status_id", "user_id", "reply_to_status_id AS ancestor", "1 AS depth"
        )
        .join(roots.selectExpr("status_id", "true AS is_root"), "status_id", "left")
    )
    root_lookup = roots.selectExpr("status_id AS ancestor", "true AS arrived")
    parents = search.selectExpr("reply_to_status_id AS ancestor")
    frontier = join_lookup(
        links,
        root_lookup,
        "ancestor",
        "left",
        spread_by="status_id",
        sample=sample_for_skew(parents),
    )
    resolved_dfs, referenced_dfs, n_nested = [], [], 0
    while True:
        frontier, counts = materialize_counting(
            frontier,
            home="arrived",
            underway="arrived IS NULL",
            nested="arrived AND is_root",
        )
        resolved_dfs.append(frontier.where("arrived"))
        n_nested += counts["nested"]
        if not counts["home"] or not counts["underway"]:
            return reduce(DataFrame.unionByName, resolved_dfs), n_nested > 0
        unresolved = frontier.where("arrived IS NULL")
        referenced_dfs.append(_get_referenced_replies(resolved_dfs[-1], unresolved))
        frontier = _advance_ancestors(
            unresolved,
            reduce(DataFrame.unionByName, referenced_dfs, unresolved),
            "arrived",
        )


def _find_ancestor_roots(nested: DataFrame) -> DataFrame:
    """For each root that is itself a reply, find all of its ancestor roots with their minimum `depth`.

    Each iteration doubles the number of roots per jump. The loop stops when it finds no new ancestor, so it also
    terminates on cycles.
    """
    closure = jump_links = nested
    while True:
        candidates = (
            _advance_ancestors(closure, jump_links)
            .groupBy("status_id", "ancestor")
            .agg(*exprs("min(depth) AS depth"))
        )
        new_links, counts = materialize_counting(
            candidates.join(closure, ["status_id", "ancestor"], "left_anti"),
            rows="true",
        )
        if not counts["rows"]:
            return closure.where("status_id <> ancestor")
        closure = closure.unionByName(new_links)
        jump_links = materialize(_advance_ancestors(jump_links, jump_links))


def compute_thread_sizes(roots: DataFrame, search: DataFrame) -> DataFrame:
    """Compute the size, author count and depth of each root post's thread. All metrics are 0 if it has no replies."""
    roots = materialize(roots.selectExpr("status_id", "screen_name"))
    replies, has_nested_roots = _trace_to_roots(search, roots)
    # Pre-aggregate by author before propagating to ancestor roots. Only replies that are also roots keep their id.
    author_counts = replies.groupBy(
        "ancestor", "user_id", expr("if(is_root, status_id, NULL) AS root_id")
    ).agg(
        *exprs(
            "count(*) AS n",
            "count_if(depth = 1) AS n_direct",
            "max(depth) AS depth",
            "min(status_id) AS status_id",
        )
    )
    if has_nested_roots:
        ancestor_roots = _find_ancestor_roots(
            replies.where("is_root").selectExpr("status_id", "ancestor", "depth")
        )
        author_counts = author_counts.unionByName(
            assign(_advance_ancestors(author_counts, ancestor_roots), n_direct="0L")
        )
    metrics = {
        "n_direct": "sum(n_direct)",
        "n_total": "sum(n)",
        "n_authors": "count(DISTINCT user_id)",
        "max_depth": "max(depth)",
    }
    threads = (
        author_counts.where("root_id IS DISTINCT FROM ancestor")
        .groupBy("ancestor")
        .agg(*exprs(*(f"{agg_expr} AS {name}" for name, agg_expr in metrics.items())))
        .withColumnRenamed("ancestor", "status_id")
    )
    return roots.join(threads, "status_id", "left").selectExpr(
        "status_id",
        "screen_name",
        *(f"coalesce({name}, 0) AS {name}" for name in metrics),
    )
