"""SQL expressions for screen names, URLs and labels."""

import string

from pileon.functions.sql import literal

# Manually labelled tones, grouped by mood. Unlisted tones have no mood.
TONES_BY_MOOD = {
    "negative": ("debate", "mockery", "negative"),
    "positive": ("fun", "sarcastic", "supportive", "positive"),
    "neutral": ("neutral", "unknown"),
}


def fold_case(text: str) -> str:
    """Lowercase ASCII letters only, so that a homoglyph such as the Kelvin sign never matches a `k` in a name."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def extract_name_tokens(text: str) -> str:
    """Extract distinct lowercase tokens that could be screen names. Return an empty array for null text."""
    non_word_pattern = literal(r"[^\w ]")
    return f"array_except(split(lower(regexp_replace(coalesce({text}, ''), {non_word_pattern}, ' ')), ' '), array(''))"


def extract_text_tokens(text: str) -> str:
    """Extract distinct lowercase words in any script, excluding @mentions."""
    word_or_mention_pattern = literal(r"(\p{L}++)|@\w++")
    return f"array_except(regexp_extract_all(lower(coalesce({text}, '')), {word_or_mention_pattern}, 1), array(''))"


def post_url(site_url: str) -> str:
    """Build the post URL from the row's `screen_name` and `status_id`."""
    return f"concat({literal(site_url.rstrip('/'))}, '/', screen_name, '/status/', status_id)"


def is_one_of(value: str, choices: tuple[str, ...]) -> str:
    """Build a null-safe `IN` predicate that returns false for a null value."""
    return f"coalesce({value} IN ({', '.join(map(literal, choices))}), false)"


def tone_to_mood(tone: str) -> str:
    """Map a tone to its mood. Return null if it has no exact match in `TONES_BY_MOOD`."""
    branches = (
        f"WHEN {is_one_of(tone, tones)} THEN '{mood}'"
        for mood, tones in TONES_BY_MOOD.items()
    )
    return f"CASE {' '.join(branches)} END"


def binarize_category(category: str) -> str:
    """A category reduced to `politics` or `non-politics`. Null stays null."""
    return f"CASE WHEN {category} = 'politics' THEN 'politics' WHEN {category} IS NOT NULL THEN 'non-politics' END"


def fingerprint(text: str) -> str:
    """Compute a 32-byte SHA-256 digest so that long texts can be compared without shuffling them. Nulls stay null."""
    return f"unhex(sha2({text}, 256))"
