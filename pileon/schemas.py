"""Schemas for all input tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_ID = LongType()
_INT = IntegerType()
_TEXT = StringType()
_TIME = TimestampType()
_FLAG = BooleanType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_POST_FIELDS = {
    "user_id": _ID,
    "screen_name": _TEXT,
    "created_at": _TIME,
    "text": _TEXT,
    "is_retweet": _FLAG,
}
_ENGAGEMENT_FIELDS = {"favorite_count": _INT, "retweet_count": _INT}
_QUOTED_FIELDS = {
    "quoted_status_id": _ID,
    "quoted_user_id": _ID,
    "quoted_screen_name": _TEXT,
}
_LOGGED_POST_FIELDS = {
    "user_id": _ID,
    "screen_name": _TEXT,
    "created_at": _TIME,
    "status_id": _ID,
    **_ENGAGEMENT_FIELDS,
    "text": _TEXT,
}
_SCORE_FIELDS = {"reply_count": _INT, "ratio": DoubleType(), "timestamp_scrape": _TIME}
_OUTCOME_FIELDS = {
    "considered": _INT,
    "posted": _INT,
    "status_id_post": _TEXT,
    "text_post": _TEXT,
    "timestamp_post": _TIME,
}

POST_COLUMNS = list(_LOGGED_POST_FIELDS)
"""Post attributes stored in the log."""

PULL_COLUMNS = [*POST_COLUMNS, "fetched_at", "is_retweet", "reply_to_status_id"]
"""Columns the scoring job requires from a timeline fetch."""

BASE_COLUMNS = [*_LOGGED_POST_FIELDS, *_SCORE_FIELDS]
"""Log columns that are immutable once the post is scored."""

OUTCOME_COLUMNS = list(_OUTCOME_FIELDS)
"""Log columns populated later by the posting job."""

LOG_COLUMNS = ["log_seq", *BASE_COLUMNS, *OUTCOME_COLUMNS]
"""All log columns. Distributed rows have no inherent order, so `log_seq` records the log order."""

SCORE_LOG = _schema(
    log_seq=_ID, **_LOGGED_POST_FIELDS, **_SCORE_FIELDS, **_OUTCOME_FIELDS
)
ACCOUNTS = _schema(
    line_no=_ID,
    screen_name=_TEXT,
    employer=_TEXT,
    category1=_TEXT,
    category2=_TEXT,
    user_tone=_TEXT,
    audience_tone=_TEXT,
    toscrape=_INT,
    topost=_INT,
)
TONES = _schema(tone=_TEXT, mood=_TEXT)
PROFILES = _schema(
    screen_name=_TEXT,
    followers_count=_INT,
    statuses_count=_INT,
    display_name=_TEXT,
    description=_TEXT,
    list_name=_TEXT,
)
USER_LOOKUPS = _schema(
    user_id=_ID,
    looked_up_at=_TIME,
    screen_name=_TEXT,
    display_name=_TEXT,
    home_place=_TEXT,
    description=_TEXT,
    is_protected=_FLAG,
    is_verified=_FLAG,
    followers_count=_INT,
    friends_count=_INT,
    statuses_count=_INT,
    created_at=_TIME,
    lang=_TEXT,
)
TIMELINE_POSTS = _schema(
    status_id=_ID,
    fetched_at=_TIME,
    **_POST_FIELDS,
    reply_to_status_id=_ID,
    **_ENGAGEMENT_FIELDS,
    **_QUOTED_FIELDS
)
POST_PAGES = _schema(
    status_id=_ID, fetched_at=_TIME, screen_name=_TEXT, http_status=_INT, html=_TEXT
)
SEARCH_POSTS = _schema(
    status_id=_ID,
    fetched_at=_TIME,
    **_POST_FIELDS,
    reply_to_status_id=_ID,
    reply_to_screen_name=_TEXT
)
OUTCOME_UPDATES = _schema(
    update_seq=_ID,
    screen_name=_TEXT,
    status_id=_ID,
    timestamp_scrape=_TIME,
    **_OUTCOME_FIELDS
)
OWN_POSTS = _schema(
    status_id=_ID, **_POST_FIELDS, reply_to_status_id=_ID, **_QUOTED_FIELDS
)
OWN_FAVORITES = _schema(
    status_id=_ID, **_POST_FIELDS, **_ENGAGEMENT_FIELDS, favorited_by=_TEXT
)
LOG_FILES = _schema(file_path=_TEXT, modified_at=_TIME, csv_text=_TEXT)

TABLE_SCHEMAS = {
    "accounts": ACCOUNTS,
    "tones": TONES,
    "profiles": PROFILES,
    "user_lookups": USER_LOOKUPS,
    "timeline_posts": TIMELINE_POSTS,
    "post_pages": POST_PAGES,
    "search_posts": SEARCH_POSTS,
    "score_log": SCORE_LOG,
    "outcome_updates": OUTCOME_UPDATES,
    "own_posts": OWN_POSTS,
    "own_favorites": OWN_FAVORITES,
    "log_files": LOG_FILES,
}

OPTIONAL_COLUMNS = {
    "accounts": {"employer"},
    "user_lookups": {
        "home_place",
        "is_protected",
        "is_verified",
        "friends_count",
        "created_at",
        "lang",
    },
    "timeline_posts": set(_QUOTED_FIELDS),
}
"""Columns that no job depends on. They are read as null when missing from a table."""


def get_required_columns(table: str) -> list[str]:
    return [
        name
        for name in TABLE_SCHEMAS[table].names
        if name not in OPTIONAL_COLUMNS.get(table, ())
    ]
