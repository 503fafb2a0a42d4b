"""Templates for the bot's messages and the SQL expressions that render them."""

from string import Formatter

from pileon.config import Settings
from pileon.functions.numbers import format_decimal
from pileon.functions.sql import literal
from pileon.functions.times import format_display_time

# The bot's exact message text. Trailing spaces are intentional.
OPENING_WORD = "Congratulations"
GREETING_TEMPLATE = OPENING_WORD + " @{name} on your ratio of {ratio}!"
FIRST_TIME_MESSAGE = "This is the first time I've scored you. Be aware of your ratio with future tweets! "
RECORD_TEMPLATE = (
    "This ratio breaks your previous all-time {side} ({ratio} at {time})! "
)
TREND_TEMPLATE = (
    "This ratio is {side} than the one ({ratio}) I tweeted about last (at {time})! "
)
PRAISE = (
    "You've been doing a good job with keeping your ratio low since the last time I tweeted about you "
    "(at {time}). Keep it up! "
)

HISTORY_TEXT_EXPRS = (
    f"{format_decimal('ratio', 2)} AS as_record",
    f"{format_decimal('ratio', 3)} AS as_previous",
    f"{format_display_time('timestamp_post')} AS time",
)
"""Fields of a past message that later messages quote. Formatted once per account rather than once per message."""


def _render_template(template: str, **values: str) -> str:
    """Substitute an SQL expression for each placeholder in the template."""
    parts = []
    for literal_text, field_name, _, _ in Formatter().parse(template):
        parts += (
            [literal(literal_text), values[field_name]]
            if field_name
            else [literal(literal_text)]
        )
    return f"concat({', '.join(parts)})"


def format_greeting(decimals: int) -> str:
    """Render the greeting from the row's `screen_name` and `ratio`."""
    return _render_template(
        GREETING_TEMPLATE, name="screen_name", ratio=format_decimal("ratio", decimals)
    )


def _record_low_baseline(true_lows: bool) -> str:
    """Return the baseline column for a LOW verdict. Without `true_lows`, this is the account's record high."""
    return "low" if true_lows else "high"


def verdict(praise_threshold: float, true_lows: bool) -> str:
    """Classify `ratio` against the account's past messages in `high`, `low` and `previous`."""
    return f"""CASE WHEN high IS NULL THEN 'FIRST'
                    WHEN ratio < {literal(float(praise_threshold))} THEN 'PRAISE'
                    WHEN ratio < {_record_low_baseline(true_lows)}.ratio THEN 'LOW'
                    WHEN ratio > high.ratio THEN 'HIGH'
                    WHEN ratio < previous.ratio THEN 'LOWER'
                    ELSE 'HIGHER' END"""


def message(settings: Settings) -> str:
    """Render the message for a post from its `verdict` and the past messages it was compared with."""
    record = _render_template(
        RECORD_TEMPLATE,
        side="verdict",
        ratio=f"if(verdict = 'LOW', {_record_low_baseline(settings.true_lows)}.as_record, high.as_record)",
        time="if(verdict = 'LOW', low.time, high.time)",
    )
    trend = _render_template(
        TREND_TEMPLATE,
        side="verdict",
        ratio="previous.as_previous",
        time="previous.time",
    )
    praise = _render_template(PRAISE, time="previous.time")
    comparison = f"""CASE WHEN verdict = 'FIRST' THEN {literal(FIRST_TIME_MESSAGE)}
                          WHEN verdict IN ('LOW', 'HIGH') THEN {record}
                          ELSE {trend} END"""
    return f"if(verdict = 'PRAISE', {praise}, concat({format_greeting(3)}, ' ', {comparison}))"
