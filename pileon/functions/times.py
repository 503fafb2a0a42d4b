"""Date and timestamp arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pileon.errors import SettingsError
from pileon.functions.sql import literal

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
TIME_UNITS = ("year", "month", "day", "hour", "minute", "second")

_UNIT_MICROS = {
    "day": MICROS_PER_DAY,
    "hour": MICROS_PER_HOUR,
    "minute": 60_000_000,
    "second": 1_000_000,
}


def _floor_micros(timestamp: str, unit: str) -> str:
    return f"(unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {_UNIT_MICROS[unit]}))"


def utc_date(timestamp: str) -> str:
    return f"date_from_unix_date(int({_floor_micros(timestamp, 'day')} DIV {MICROS_PER_DAY}))"


def _validate_unit(unit: str) -> None:
    if unit not in TIME_UNITS:
        raise SettingsError(
            f"unknown time unit {unit!r}; choose from {', '.join(TIME_UNITS)}"
        )


def truncate_time(timestamp: str, unit: str) -> str:
    """Truncate `timestamp` to the start of its UTC year, month, day, hour, minute or second."""
    _validate_unit(unit)
    if unit in _UNIT_MICROS:
        return f"timestamp_micros({_floor_micros(timestamp, unit)})"
    return f"timestamp_micros(unix_date(trunc({utc_date(timestamp)}, '{unit}')) * {MICROS_PER_DAY})"


def time_part(timestamp: str, unit: str) -> str:
    """Extract a UTC date or time field as an int."""
    _validate_unit(unit)
    if unit in ("year", "month", "day"):
        return f"{unit}({utc_date(timestamp)})"
    parent_unit = TIME_UNITS[TIME_UNITS.index(unit) - 1]
    return f"int(pmod(unix_micros({timestamp}), {_UNIT_MICROS[parent_unit]}) DIV {_UNIT_MICROS[unit]})"


def _pad_two_digits(number: str) -> str:
    return f"lpad(string({number}), 2, '0')"


def format_iso_time(timestamp: str) -> str:
    """Like `2024-01-05T15:01:00Z`, cut to seconds."""
    hour, minute, second = (
        _pad_two_digits(time_part(timestamp, unit)) for unit in TIME_UNITS[3:]
    )
    return f"concat(string({utc_date(timestamp)}), 'T', {hour}, ':', {minute}, ':', {second}, 'Z')"


def format_display_time(timestamp: str) -> str:
    """Format a timestamp for display, e.g. `05:02 PM, 01/17/2024`. Return `NA` for null."""
    year, month, day, hour, minute = (
        time_part(timestamp, unit) for unit in TIME_UNITS[:5]
    )
    time_of_day = f"{_pad_two_digits(f'({hour} + 11) % 12 + 1')}, ':', {_pad_two_digits(minute)}, if({hour} < 12, ' AM', ' PM')"
    return f"coalesce(concat({time_of_day}, ', ', {_pad_two_digits(month)}, '/', {_pad_two_digits(day)}, '/', {year}), 'NA')"


def micros_between(start: str, end: str) -> str:
    return f"(unix_micros({end}) - unix_micros({start}))"


def hours_between(start: str, end: str) -> str:
    return f"({micros_between(start, end)} / {MICROS_PER_HOUR})"


def add_hours(timestamp: str, hours: float) -> str:
    return (
        f"timestamp_micros(unix_micros({timestamp}) + {round(hours * MICROS_PER_HOUR)})"
    )


def next_daily_run(timestamp: str, reference_run: datetime) -> str:
    """Return the first run at or after `timestamp`, given a daily schedule at the time of day of `reference_run`."""
    delay_micros = (
        f"pmod({micros_between(timestamp, literal(reference_run))}, {MICROS_PER_DAY})"
    )
    return f"timestamp_micros(unix_micros({timestamp}) + {delay_micros})"


def get_scrape_timestamp(run_time: datetime, resolution_minutes: int = 1) -> datetime:
    """Return the timestamp logged with a run's scores: a whole minute just before the run, e.g. 04:59 for 05:01."""
    nearest_minute = (run_time.astimezone(UTC) + timedelta(seconds=30)).replace(
        second=0, microsecond=0
    )
    n_intervals = round((nearest_minute.minute - 1) / resolution_minutes - 1)
    return nearest_minute.replace(minute=0) + timedelta(
        minutes=n_intervals * resolution_minutes
    )


def format_file_timestamp(timestamp: datetime) -> str:
    """Format a timestamp as a filename-safe string that sorts chronologically, e.g. `2024-01-05_15-01-00`."""
    return timestamp.astimezone(UTC).strftime("%Y-%m-%d_%H-%M-%S")
