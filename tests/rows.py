"""Builders for test rows and small tables. All names, texts and pages are synthetic."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from pileon.operators.pages import COUNTER_ID_PREFIX
from pileon.queries.trial import DEFAULT_SETTINGS
from pileon.schemas import TABLE_SCHEMAS

RUN_TIME = DEFAULT_SETTINGS.run_time
INF, NAN = float("inf"), float("nan")


def ago(hours: float = 0, **kwargs: float) -> datetime:
    return RUN_TIME - timedelta(hours=hours, **kwargs)


def account(line_no: int, screen_name: str | None, **values) -> dict:
    return {
        "line_no": line_no,
        "screen_name": screen_name,
        "toscrape": 1,
        "topost": 1,
    } | values


def profile(screen_name: str, followers_count: int | None = 1000, **values) -> dict:
    return {"screen_name": screen_name, "followers_count": followers_count} | values


def logged(log_seq: int, screen_name: str = "ann", **values) -> dict:
    post = {
        "user_id": 1,
        "status_id": log_seq,
        "created_at": ago(5000 - log_seq),
        "text": f"post {log_seq}",
    }
    score = {
        "favorite_count": 8,
        "retweet_count": 2,
        "reply_count": 5,
        "ratio": 0.5,
        "timestamp_scrape": ago(100),
    }
    return (
        {"log_seq": log_seq, "screen_name": screen_name, "considered": 0, "posted": 0}
        | post
        | score
        | values
    )


def announced_row(log_seq: int, screen_name: str = "ann", **values) -> dict:
    outcome = {
        "considered": 1,
        "posted": 1,
        "text_post": "sent",
        "timestamp_post": ago(50),
    }
    return logged(log_seq, screen_name, **outcome | values)


def pulled(status_id: int, screen_name: str = "ann", **values) -> dict:
    post = {
        "user_id": 1,
        "created_at": ago(30),
        "fetched_at": ago(1),
        "text": "hello",
        "is_retweet": False,
    }
    return (
        {
            "status_id": status_id,
            "screen_name": screen_name,
            "favorite_count": 3,
            "retweet_count": 1,
        }
        | post
        | values
    )


def found(status_id: int, parent_id: int | None = None, **values) -> dict:
    return pulled(
        status_id,
        "someone",
        **{"user_id": status_id, "reply_to_status_id": parent_id} | values,
    )


def counter(status_id: int, shown: object) -> str:
    return f'<span id="{COUNTER_ID_PREFIX}{status_id}">{shown} replies</span>'


def page(status_id: int, shown: object = 2, **values) -> dict:
    fetch = {
        "status_id": status_id,
        "fetched_at": ago(1),
        "screen_name": "ann",
        "http_status": 200,
    }
    return (
        fetch
        | {"html": f"<html><body>{counter(status_id, shown)}</body></html>"}
        | values
    )


def update(update_seq: int, status_id: int, screen_name: str = "ann", **values) -> dict:
    merge_key = {
        "screen_name": screen_name,
        "status_id": status_id,
        "timestamp_scrape": ago(100),
    }
    return {"update_seq": update_seq} | merge_key | values


def log_file_row(file_path: str, csv_text: str = "") -> dict:
    return {"file_path": file_path, "modified_at": RUN_TIME, "csv_text": csv_text}


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name]))


def make_df(spark, table_name: str, rows: list[dict]):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_landing_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all landing tables as Parquet and return their directory. Omitted tables are written empty."""
    folder = folder / "landed"
    folder.mkdir(exist_ok=True)
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def read_landing_table(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()
