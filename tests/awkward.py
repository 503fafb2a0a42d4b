"""Random tables covering the edge cases of valid input. All data is synthetic.

Values are sampled from small pools, so ties, duplicates and boundary cases are common. A third of the rows belong to
one account, posts change between fetches, replies form cycles, and counts reach the limits of their type.
"""

import csv
import io
import random
from datetime import timedelta

from pileon.sources.log_csv import REQUIRED_HEADERS
from tests.rows import INF, NAN, ago, counter, log_file_row

_NAMES = ["hot"] * 6 + [
    "Hot",
    "ann",
    "ann_",
    "bo",
    "bo ",
    "cy",
    "Kay",
    "Kay",
    "NA",
    "é",
    "😀",
    "￮",
]
_TEXTS = [
    None,
    "",
    " ",
    "same",
    "Same",
    'a,"b"\\',
    "one\r\ntwo\rthree\n",
    "\tpadded ",
    "#1 \\N",
    "null",
    "😀" * 300,
]
_MENTIONS = [
    None,
    "",
    "@HOT and #ann's hot",
    "hot_fan bo",
    "Kay",
    "kay,cy\nann_",
    "éhot",
]
_TONES = [None, "", "fun", "fun ", "debate", "Debate", "neutral", "unknown", "mockery"]
_COUNTS = [None, 0, 0, 1, 1, 2, 5, 16, 100, 2000, -42, 2**31 - 1]
_RATIOS = [
    None,
    NAN,
    INF,
    -INF,
    0.0,
    0.0005,
    -0.0001,
    0.0625,
    0.125,
    0.25,
    0.5,
    0.5,
    0.9995,
    1.0,
    2.675,
    -42.0,
    1e9,
]
_TIMES = [
    ago(hours)
    for hours in (-30, 0, 11, 12, 23, 24, 36, 48, 72, 96, 97, 120, 150, 800, 9000)
] + [ago(hours, microseconds=micros) for hours in (0, 12, 24, 96) for micros in (-1, 1)]
_POST_IDS = [*range(1, 130), *range(10**17 - 20, 10**17 + 20), 2**63 - 1]
_CELLS = ["", " 12 ", *"1 1 0 x7 xx8 NA -3.9 1e3 1e10 1,204 .5 Inf -Inf NaN 1d".split()]
_TIME_CELLS = [
    *("2024-01-05T15:01:00Z", "2024-02-29 23:59:59"),
    *("2023-02-30T00:00:00Z", "2024-01-05", "2024-01-05 24:00:00"),
]


def _generate_csv_log(rng: random.Random) -> str:
    header = rng.sample(
        REQUIRED_HEADERS, rng.choice([15, 15, 15, 15, 14])
    ) + rng.choice([[], ["more"], ["", "ratio"]])
    buffer = io.StringIO()
    writer = csv.writer(
        buffer,
        lineterminator=rng.choice(["\n", "\r\n"]),
        quoting=rng.choice([0, csv.QUOTE_ALL]),
    )
    writer.writerow(header)
    for _ in range(rng.choice([0, 3, 12])):
        num_fields = len(header) + rng.choice([0, 0, 0, 0, 1, -1, -len(header)])
        writer.writerow(rng.choices(_CELLS + _TIME_CELLS + _TEXTS[1:], k=num_fields))
    return rng.choice([buffer.getvalue()] * 6 + [buffer.getvalue().rstrip("\r\n"), ""])


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def generate_rows(n: int, **choices: list) -> list[dict]:
        return [
            {name: rng.choice(values) for name, values in choices.items()}
            for _ in range(n)
        ]

    def deduplicate(rows: list[dict], *key_cols: str) -> list[dict]:
        return list(
            {tuple(row[name] for name in key_cols): row for row in rows}.values()
        )

    def with_exact_duplicates(rows: list[dict], *key_cols: str) -> list[dict]:
        rows = deduplicate(rows, *key_cols)
        rows += rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 2)
        return rng.sample(rows, len(rows))

    def with_unique_ids(rows: list[dict], column: str) -> list[dict]:
        return [
            row | {column: n}
            for row, n in zip(rows, rng.sample(range(-50, 5 * len(rows)), len(rows)))
        ]

    def assign_authors(rows: list[dict]) -> list[dict]:
        return [
            (
                row | {"screen_name": authors[row["status_id"]]}
                if rng.random() < 0.9
                else row
            )
            for row in rows
        ]

    authors = {status_id: rng.choice(_NAMES) for status_id in _POST_IDS}
    flags = [0] * 15 + [1, 1, 2]
    times = [None, *_TIMES]
    mostly_false = [False] * 7 + [True]
    engagement_cols = {"favorite_count": _COUNTS, "retweet_count": _COUNTS}
    post_cols = {
        "user_id": [1, 2, 3],
        "screen_name": _NAMES,
        "created_at": _TIMES,
        "text": _TEXTS,
        "is_retweet": mostly_false,
    }
    outcome_cols = {
        "status_id_post": [None, "", "77"],
        "text_post": [*_TEXTS, "x" * 270],
        "timestamp_post": times,
    }
    scrape_times = [
        None,
        *(
            ago(24 * day, minutes=minutes)
            for day in range(1, 9)
            for minutes in (0, 1, 2)
        ),
    ]

    log = generate_rows(
        800,
        status_id=_POST_IDS[20:100:2],
        reply_count=_COUNTS,
        ratio=_RATIOS,
        timestamp_scrape=scrape_times,
    )
    other_cols = (
        post_cols
        | engagement_cols
        | outcome_cols
        | {"created_at": times, "text": _TEXTS + [str(n) for n in range(200)]}
    )
    log = assign_authors(
        [
            row | extra
            for row, extra in zip(
                log, generate_rows(800, considered=flags, posted=flags, **other_cols)
            )
        ]
    )
    rescraped = [row for row in rng.choices(log, k=150) if row["timestamp_scrape"]]
    log += [
        row
        | {
            "timestamp_scrape": row["timestamp_scrape"]
            + timedelta(minutes=rng.randrange(3))
        }
        for row in rescraped
    ]

    update_keys = [
        {name: row[name] for name in ("screen_name", "status_id", "timestamp_scrape")}
        for row in log[:60]
    ]
    updates = [
        row | rng.choice(update_keys)
        for row in generate_rows(
            200, considered=[None, 0, 1], posted=[None, 0, 1], **outcome_cols
        )
    ]
    updates += [row | {"status_id": 0} for row in updates[:5]]
    updates += [row | {"status_id_post": "-42"} for row in updates[:2]]

    own_posts = generate_rows(
        150,
        status_id=range(1000),
        **post_cols | {"text": ["Congratulations!"] * 4 + ["congratulations", None]},
    )
    for row, quoted in zip(own_posts[:130], rng.choices(log[-250:], k=130)):
        row.update(
            {
                f"quoted_{name}": quoted[name]
                for name in ("status_id", "user_id", "screen_name")
            }
        )

    fetch_cols = {"status_id": _POST_IDS, "fetched_at": _TIMES}
    timeline = assign_authors(
        generate_rows(
            400,
            reply_to_status_id=[None] * 7 + [5],
            **fetch_cols,
            **post_cols,
            **engagement_cols,
        )
    )
    new_account_cols = {"status_id": range(500, 650), "screen_name": ["newcomer"]}
    timeline += generate_rows(
        400, **fetch_cols | post_cols | engagement_cols | new_account_cols
    )
    pages = generate_rows(
        900, screen_name=_NAMES, http_status=[200] * 6 + [404, None], **fetch_cols
    )
    for row in pages:
        status_id = row["status_id"] = rng.choice(timeline)["status_id"]
        snippets = [
            counter(status_id, count)
            for count in (0, 3, 3, "1,204", 2**31 - 1, 2**31, "no")
        ]
        row["html"] = rng.choice(
            [
                *snippets,
                None,
                "",
                counter(status_id * 10, 9),
                f"<!-- {snippets[0]} -->{snippets[3]}",
            ]
        )

    reply_ids = [*range(1000, 1400), *_POST_IDS[:30]]
    parent_ids = [None] * 50 + reply_ids + _POST_IDS + [_POST_IDS[0]] * 200
    search = generate_rows(
        900,
        reply_to_status_id=parent_ids,
        reply_to_screen_name=[None, "HOT", *_NAMES],
        **fetch_cols
        | post_cols
        | {"status_id": reply_ids, "text": _MENTIONS, "user_id": range(40)},
    )

    follower_counts = [None, 0, 1, 10_000, 20_000, 1_000_000, 1_000_001, 2**31 - 1]
    profile_cols = {
        "followers_count": follower_counts,
        "statuses_count": _COUNTS,
        "display_name": _TEXTS,
        "description": _TEXTS,
    }
    label_cols = {
        "category1": [None, "", "politics", "Politics", "sports"],
        "user_tone": _TONES,
        "audience_tone": _TONES,
    }
    flag_cols = {"toscrape": [None, 0, 1, 1], "topost": [None, 0, 1, 1, 1, 1]}
    names = [None, "", "unseen", *_NAMES]
    accounts = generate_rows(
        50,
        screen_name=names,
        employer=_TEXTS,
        category2=_TEXTS,
        **label_cols,
        **flag_cols,
    )
    lookups = generate_rows(
        60,
        user_id=range(20),
        looked_up_at=_TIMES[:4],
        screen_name=_NAMES,
        **profile_cols,
    )
    stems = [
        "a/log",
        "a/Log",
        "../_b c/.l+%20g*",
        "a/log-2024-01-01_00-00-03",
        "é/" + "long" * 80,
    ]
    suffixes = [
        ".csv",
        "-copy.csv",
        ".txt",
        *(f"-2024-01-01_00-00-{second:02d}.csv" for second in range(12)),
    ]
    paths = sorted({stem + suffix for stem in stems for suffix in suffixes})
    return {
        "accounts": with_unique_ids(
            [*accounts, {"screen_name": "newcomer", "toscrape": 1}], "line_no"
        ),
        "tones": generate_rows(10, tone=_TONES, mood=[None, "warm", "cold"]),
        "profiles": deduplicate(
            generate_rows(30, screen_name=_NAMES, **profile_cols), "screen_name"
        ),
        "user_lookups": with_exact_duplicates(lookups, "user_id", "looked_up_at"),
        "timeline_posts": with_exact_duplicates(timeline, *fetch_cols),
        "post_pages": with_exact_duplicates(pages, *fetch_cols),
        "search_posts": with_exact_duplicates(search, *fetch_cols),
        "score_log": with_unique_ids(log, "log_seq"),
        "outcome_updates": with_exact_duplicates(
            with_unique_ids(updates, "update_seq"), "update_seq"
        ),
        "own_posts": with_exact_duplicates(own_posts, "status_id"),
        "own_favorites": generate_rows(
            80,
            status_id=range(30),
            favorited_by=["bot", "bot2"],
            **post_cols,
            **engagement_cols,
        ),
        "log_files": [
            log_file_row(path, _generate_csv_log(rng))
            for path in paths
            if rng.random() < 0.9
        ],
    }
