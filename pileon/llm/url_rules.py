"""Manually defined allow and block rules that match URLs by host (including subdomains) and path prefix."""

from __future__ import annotations

import string
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract, struct, translate, when

from pileon.llm.frames import or_empty

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    verdict: str
    host: str
    path: str


def extract_host(url: Column | str) -> Column:
    """Extract the text after the first `://` up to `/`, `?` or `#`, lowercasing ASCII letters.

    Return an empty string if the URL is null or has no `://`.
    """
    host = regexp_extract(or_empty(url), _HOST_AND_PATH_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column | str) -> Column:
    """Extract the text after the host up to `?` or `#`. Return an empty string if the URL is null or has no `://`."""
    return regexp_extract(or_empty(url), _HOST_AND_PATH_PATTERN, 2)


def find_matching_rule(host: Column, path: Column, rules: Iterable[UrlRule]) -> Column:
    """Return a struct of the matching `rule` (host and path) and its `verdict`, or null if no rule matches.

    The longest match takes precedence, with ties resolved in favour of block rules.
    """
    matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
        )
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))
