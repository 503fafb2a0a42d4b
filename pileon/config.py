"""Run configuration: paths, thresholds and feature flags, validated on construction."""

from __future__ import annotations

import math
import tomllib
from dataclasses import dataclass, field, fields
from datetime import UTC, datetime

from pileon.errors import SettingsError

FAILED_COUNT = -42
"""Sentinel for a reply count that could not be read from the post's page."""

NOT_SENT = "-42"
"""Sentinel id for a message that was not sent."""

_ACCEPTED_TYPES = {
    "bool": (bool,),
    "int": (int,),
    "float": (int, float),
    "str": (str,),
    "datetime": (datetime,),
}


def _check_types(settings: object) -> None:
    """Validate that scalar fields match their declared types and that numbers are finite and non-negative."""
    for spec in fields(settings):
        value = getattr(settings, spec.name)
        if (
            spec.type in _ACCEPTED_TYPES
            and type(value) not in _ACCEPTED_TYPES[spec.type]
        ):
            raise SettingsError(
                f"{spec.name} must be of type {spec.type}, not {value!r}"
            )
        if spec.type in ("int", "float") and not 0 <= value < math.inf:
            raise SettingsError(
                f"{spec.name} must be finite and not negative, not {value!r}"
            )


@dataclass(frozen=True)
class ActionFlags:
    """Flags that enable or disable each action the bot can take on a selected post."""

    favorite: bool = True
    retweet: bool = False
    quote: bool = False
    reply: bool = True

    def __post_init__(self) -> None:
        _check_types(self)

    @property
    def actions(self) -> list[str]:
        """Return the enabled actions in send order. A quote already includes the message, so it disables the reply."""
        flags = {
            "favorite": self.favorite,
            "retweet": self.retweet,
            "quote": self.quote,
            "reply": self.reply and not self.quote,
        }
        return [action for action, enabled in flags.items() if enabled]


@dataclass(frozen=True)
class Settings:
    """Everything that steers a run. `pileon.example.toml` explains each value."""

    run_time: datetime = field(
        default_factory=lambda: datetime.now(UTC).replace(microsecond=0)
    )
    data_dir: str = ""
    store_dir: str = ""
    site_url: str = "https://social.example"

    maturity_hours: float = 12
    first_load_posts: int = 100
    stamp_resolution_minutes: int = 1
    skip_logged_posts: bool = False
    report_names: bool = False
    cache_timelines: bool = False
    cache_buckets: int = 8
    id_bucket_bits: int = 56

    min_open_posts: int = 10
    min_dated_posts: int = 23
    min_follower_share: float = 0.0001
    cooldown_hours: float = 23
    enforce_cooldown: bool = False

    praise_below: float = 0.25
    true_lows: bool = False
    max_message_length: int = 280
    send: bool = True
    switches: ActionFlags = ActionFlags()

    backup: bool = True
    keep_daily_backups: int = 1
    keep_repair_backups: int = 10
    stop_on_violations: bool = False
    stop_on_unused_announcements: bool = False

    def __post_init__(self) -> None:
        _check_types(self)
        if self.run_time.utcoffset() is None:
            raise SettingsError("run_time needs a time zone")
        if not isinstance(self.switches, ActionFlags):
            raise SettingsError(
                f"switches must be of type Switches, not {self.switches!r}"
            )
        for name in (
            "stamp_resolution_minutes",
            "cache_buckets",
            "keep_daily_backups",
            "keep_repair_backups",
        ):
            if getattr(self, name) < 1:
                raise SettingsError(f"{name} must be at least 1")
        if self.id_bucket_bits > 63:
            raise SettingsError("id_bucket_bits must be at most 63")

    def require_paths(self) -> None:
        """Raise `SettingsError` unless `data_dir` and `store_dir` are both set and differ."""
        if not self.data_dir or not self.store_dir:
            raise SettingsError("data_dir and store_dir must both be set")
        if self.data_dir.rstrip("/") == self.store_dir.rstrip("/"):
            raise SettingsError("data_dir and store_dir must be different folders")


def load_settings(path: str, **overrides: object) -> Settings:
    """Load settings from a TOML file. Unknown keys raise an error, so a typo cannot silently select a default."""
    try:
        with open(path, "rb") as file:
            values = tomllib.load(file) | overrides
        return Settings(
            **values | {"switches": ActionFlags(**values.get("switches", {}))}
        )
    except (OSError, tomllib.TOMLDecodeError, TypeError) as error:
        raise SettingsError(f"{path}: {error}") from error
