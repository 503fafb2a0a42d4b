"""Test CSV log and list handling against Python's CSV reader. Inline files are synthetic and deliberately malformed."""

import csv
import io
import re
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from pileon.errors import MissingColumnsError, MissingTableError, SettingsError
from pileon.plans import exchange
from pileon.plans.stored_log import init_from_landed_table
from pileon.queries import files
from pileon.queries.trial import DEFAULT_SETTINGS
from pileon.sources.list_csv import read_list_csv
from pileon.sources.log_csv import REQUIRED_HEADERS, parse_export, parse_csv_files
from pileon.sources.tables import Tables
from pileon.sources.text_files import read_files, round_trip_files, write_files
from tests.comparing import assert_rows, data_dir, to_tuples
from tests.rows import (
    INF,
    NAN,
    make_df,
    write_landing_tables,
    log_file_row,
    logged,
    read_landing_table,
)


@pytest.fixture(params=["shared", "awkward"])
def folder(request, awkward_dir, monkeypatch):
    """Return the shared or edge-case data directory. Edge-case files use tiny chunks to simulate large files."""
    if request.param == "shared":
        return data_dir("sf0.01")
    monkeypatch.setattr("pileon.sources.log_csv.RECORDS_PER_PIECE", 2)
    return awkward_dir


def _parse_log_files(
    folder: str, columns: list[str]
) -> dict[str, list[list[str]] | None]:
    """Map each file path to its well-formed records projected onto `columns`, or None if a column is missing."""
    parsed = {}
    for file in read_landing_table(folder, "log_files"):
        header, *records = list(
            csv.reader(io.StringIO(file["csv_text"], newline=""))
        ) or [[]]
        valid = [record for record in records if len(record) == len(header)]
        has_all = set(columns) <= set(header)
        parsed[file["file_path"]] = (
            [[r[header.index(name)] for name in columns] for r in valid]
            if has_all
            else None
        )
    return parsed


def _cast_cell(heading: str, cell: str):
    if heading in ("user_id", "status_id"):
        return cell.removeprefix("x")
    if heading == "created_at" or heading.startswith("timestamp"):
        try:
            return datetime.strptime(
                cell.removesuffix("Z").replace("T", " ") + "Z", "%Y-%m-%d %H:%M:%S%z"
            )
        except ValueError:
            return None
    if not re.search("count|ratio|considered|posted", heading):
        return cell or None if heading == "text" else cell
    try:
        number = 0.0 if cell == "NaN" else float(cell)
    except ValueError:
        number = 0.0
    return number if heading == "ratio" else int(number) if abs(number) < 2**31 else 0


def _expected_import_rows(folder: str) -> list[tuple]:
    return [
        (path, record_no, *map(_cast_cell, REQUIRED_HEADERS, record))
        for path, records in sorted(_parse_log_files(folder, REQUIRED_HEADERS).items())
        for record_no, record in enumerate(records or [], 1)
    ]


def test_import_matches_python_csv_reader(spark, folder):
    assert_rows(files.import_log_files(spark, folder), _expected_import_rows(folder))


def test_large_file_is_parsed_in_parallel_and_numbered_in_order(
    spark, store, as_if_large
):
    lines = [
        f'x1,ann,,x{n},1,1,"two\r\nlines, ""quoted""",1,0.5,,0,0,,,{"," * (n % 7 == 0)}'
        for n in range(30_000)
    ]
    file_df = make_df(
        spark,
        "log_files",
        [log_file_row("long.csv", "\n".join([",".join(REQUIRED_HEADERS), *lines]))],
    )
    assert (
        parse_csv_files(file_df, REQUIRED_HEADERS)
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        == 4
    )
    expected = list(enumerate((str(n) for n in range(30_000) if n % 7), 1))
    assert_rows(
        exchange.import_logs(file_df, store).select("record_no", "status_id"), expected
    )


def test_migration_preserves_live_records_in_order(spark):
    folder = data_dir("sf0.01")
    expected = [
        (int(user_id), name, created_at, int(status_id), *rest)
        for path, _, user_id, name, created_at, status_id, *rest in _expected_import_rows(
            folder
        )
        if path.endswith("/score-log.csv") and user_id.isdigit() and status_id.isdigit()
    ]
    assert (
        to_tuples(
            files.migrate_csv_logs(spark, folder)
            .toArrow()
            .sort_by("log_seq")
            .drop_columns("log_seq")
        )
        == expected
    )


def test_migration_reports_records_with_invalid_ids(spark, store):
    folder = data_dir("sf0.01")
    exchange.migrate_logs(Tables(spark, folder)["log_files"], store)
    invalid = [
        record
        for record in _expected_import_rows(folder)
        if not (record[2].isdigit() and record[5].isdigit())
    ]
    assert invalid
    assert_rows(store.read(exchange.DAMAGED_RECORDS), invalid)


def test_recovered_records_match_python_reference(spark, folder):
    records_by_key = defaultdict(list)
    latest_records = {}
    for (
        path,
        record_no,
        user_id,
        name,
        created_at,
        status_id,
        *rest,
    ) in _expected_import_rows(folder):
        if all(
            re.fullmatch("[0-9]+", cell) and int(cell) < 2**63
            for cell in (user_id, status_id)
        ):
            records_by_key[path, int(status_id)].append(
                (path, record_no, int(user_id), name, created_at, int(status_id), *rest)
            )
    for path, status_id in sorted(records_by_key):
        live_path = re.sub(r"-\d{4}-\d\d-\d\d_\d\d-\d\d-\d\d\.csv$", ".csv", path)
        if (live_path, status_id) not in records_by_key:
            latest_records[live_path, status_id] = records_by_key[path, status_id]
    expected = [
        (live_path, *record)
        for (live_path, _), records in latest_records.items()
        for record in records
    ]
    assert expected
    assert_rows(files.recover_lost_records(spark, folder), expected)


def test_recovery_reports_live_file_status(spark, store):
    def make_log_csv(*status_ids: int) -> str:
        return "\n".join(
            [
                ",".join(REQUIRED_HEADERS),
                *(f"x1,ann,,x{n}{',' * 11}" for n in status_ids),
            ]
        )

    backups = [
        log_file_row(f"{name}-2024-01-01_00-00-00.csv", make_log_csv(1, 2, 2))
        for name in "abcd"
    ]
    live_files = [
        log_file_row("a.csv", make_log_csv(2)),
        log_file_row("b.csv", "user\nann"),
        log_file_row("d.csv", make_log_csv(2, 1)),
    ]
    exchange.recover_records(make_df(spark, "log_files", backups + live_files), store)
    expected = [("a.csv", 1, "read"), ("b.csv", 3, "skipped"), ("c.csv", 3, "missing")]
    assert_rows(store.read(exchange.RECOVERY_REPORT), expected)


def test_backup_diff_matches_python_reference(spark, folder):
    parsed = _parse_log_files(folder, ["status_id", "posted"])
    expected = []
    for path, live_records in parsed.items():
        backup_pattern = re.escape(path[:-4]) + r"-\d{4}-\d\d-\d\d_\d\d-\d\d-\d\d\.csv"
        backup = max(
            (
                candidate
                for candidate in parsed
                if re.fullmatch(backup_pattern, candidate)
            ),
            default=None,
        )
        if (
            path.endswith(".csv")
            and live_records is not None
            and parsed.get(backup) is not None
        ):
            versions = parsed[backup], live_records
            for status_id in {record[0] for version in versions for record in version}:
                counts = [
                    Counter(record[0] for record in version)[status_id]
                    for version in versions
                ]
                posted_flags = [[status_id, "1"] in version for version in versions]
                change_type = (
                    "added"
                    if not counts[0]
                    else "removed" if not counts[1] else "changed"
                )
                if counts[0] != counts[1] or posted_flags[0] != posted_flags[1]:
                    expected.append(
                        (path, status_id, backup, *counts, *posted_flags, change_type)
                    )
    assert expected
    assert_rows(files.backup_diff(spark, folder), expected)


def test_file_round_trip_preserves_paths_and_content(spark, awkward_dir):
    expected = [
        (file["file_path"], file["csv_text"])
        for file in read_landing_table(awkward_dir, "log_files")
    ]
    assert_rows(
        round_trip_files(Tables(spark, awkward_dir)["log_files"]).drop("n_bytes"),
        expected,
    )


def test_import_reports_skipped_files_and_malformed_records(spark, tmp_path, store):
    root = tmp_path / "old + new"
    (root / "desk 1").mkdir(parents=True)
    (root / "desk 1" / "log.csv").write_text(
        ",".join(REQUIRED_HEADERS) + "\nx1,ann\n" + "," * 14 + "\n" + "," * 15
    )
    (root / "narrow.csv").write_text(",".join(REQUIRED_HEADERS[2:]))
    (root / "empty.csv").write_text("")
    (root / "notes.txt").write_text("not a log")
    records_df = exchange.import_logs(read_files(spark, str(root)), store)
    assert_rows(records_df.select("file_path", "record_no"), [("desk 1/log.csv", 1)])
    all_headers = ",".join(REQUIRED_HEADERS)
    expected_problems = [
        ("desk 1/log.csv", "", 2),
        ("narrow.csv", "user_id,user", 0),
        ("empty.csv", all_headers, 0),
    ]
    assert_rows(store.read(exchange.IMPORT_PROBLEMS), expected_problems)


def test_read_files_includes_hidden_empty_and_glob_named_files(spark, tmp_path):
    contents = {
        "_old/score-log.csv": "a",
        "a/_x.csv": "b",
        "a/b/.c/.d.csv": "",
        "a/[x]{y}*.csv": "e",
    }
    for path, text in contents.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(text)
    (tmp_path / "empty.csv").mkdir()
    assert_rows(
        read_files(spark, str(tmp_path)),
        [(path, len(text), text) for path, text in contents.items()],
    )


def test_missing_folder_raises_only_in_strict_mode(spark, tmp_path):
    assert read_files(spark, str(tmp_path / "nowhere"), strict=False) is None
    with pytest.raises(MissingTableError):
        read_files(spark, str(tmp_path / "nowhere"))


def test_write_files_rejects_existing_folder_and_path_traversal(spark, tmp_path):
    traversal_df = make_df(spark, "log_files", [log_file_row("../escaped.csv", "x")])
    with pytest.raises(FileExistsError):
        write_files(traversal_df, str(tmp_path))
    with pytest.raises(Exception, match="would lie outside"):
        write_files(traversal_df, str(tmp_path / "inside"))
    assert not (tmp_path / "escaped.csv").exists()


def _read_exported_files(folders: list[str]) -> list[list[list[str]]]:
    paths = [
        path
        for folder in folders
        for path in Path(folder.removeprefix("file:")).glob("*.csv")
    ]
    return [
        list(csv.reader(io.StringIO(path.read_bytes().decode(), newline="")))
        for path in paths
    ]


def test_export_is_standard_csv_and_round_trips(spark, store):
    texts = [
        '"',
        '""',
        '"a",b',
        "a\rb",
        "\r",
        "a\r\n",
        " ",
        "\\",
        '\\"',
        "#",
        "\ufeff",
        "a\0b",
        "\0",
        "x" * 100_000,
    ]
    ratios = [INF, -INF, NAN, None, 1e-9, 1 / 3] * 3
    log_rows = [
        logged(n, text=text, text_post=text, ratio=ratio)
        for n, (text, ratio) in enumerate(zip(texts, ratios))
    ]
    folders = exchange.export_log(
        make_df(spark, "score_log", log_rows).coalesce(1), store, DEFAULT_SETTINGS
    )
    [[header, *records]] = _read_exported_files(folders)
    assert header == ["log_seq", *REQUIRED_HEADERS]
    assert [record[7] for record in records] == texts
    assert [record[9] for record in records[:4]] == ["Inf", "-Inf", "NaN", ""]
    expected = [
        (f"x{n}", text, text, ratio)
        for n, (text, ratio) in enumerate(zip(texts, ratios))
    ]
    assert_rows(
        parse_export(store.read(exchange.EXPORT)).select(
            "status_id", "text", "text_post", "ratio"
        ),
        expected,
    )


def test_export_appends_or_overwrites_with_backup(spark, store):
    def export(log_seq: int, mode: str, backup: bool) -> list[str]:
        log_df = make_df(spark, "score_log", [logged(log_seq)])
        return exchange.export_log(
            log_df, store, replace(DEFAULT_SETTINGS, backup=backup), mode
        )

    def read_first_column(folders: list[str]) -> list[list[str]]:
        return [
            [record[0] for record in file] for file in _read_exported_files(folders)
        ]

    export(1, "overwrite", True)
    appended = export(2, "append", False)
    assert read_first_column(appended) == [["log_seq", "1"], ["log_seq", "2"]]
    assert store.backups(exchange.EXPORT) == []
    assert read_first_column(export(3, "overwrite", True)) == [["log_seq", "3"]]
    assert (
        store.at_backup(exchange.EXPORT, *store.backups(exchange.EXPORT)).folders(
            exchange.EXPORT
        )
        == appended
    )
    with pytest.raises(SettingsError):
        export(4, "merge", True)


def test_list_csv_columns_are_resolved_by_header(spark, tmp_path):
    def write_and_read(table: str, text: str):
        (tmp_path / f"{table}.csv").write_bytes(text.encode())
        return read_list_csv(spark, str(tmp_path / f"{table}.csv"), table)

    header = "topost,user,category1,category2,user_tone,audience_tone,toscrape\r\n"
    accounts_df = write_and_read(
        "accounts", header + '1,ann,"a, ""b""",,fun,,1\r\nyes,bo ,,,,,0\r\n'
    )
    assert_rows(
        accounts_df,
        [
            (1, "ann", None, 'a, "b"', None, "fun", None, 1, 1),
            (2, "bo ", None, None, None, None, None, 0, None),
        ],
    )
    assert_rows(write_and_read("tones", "mood,tone,note\n,wry,x\n"), [("wry", None)])
    profiles_df = write_and_read(
        "profiles",
        'user,followers_count,statuses_count,name,description,list\nann,1e+05,2,A,"x\ny",\n',
    )
    assert_rows(profiles_df, [("ann", 100_000, 2, "A", "x\ny", None)])
    with pytest.raises(MissingColumnsError, match="mood"):
        write_and_read("tones", "tone\nwry\n")
    with pytest.raises(MissingTableError):
        read_list_csv(spark, str(tmp_path / "nowhere.csv"), "tones")


def test_pruning_retains_latest_backups_and_unrelated_files(spark, tmp_path, store):
    backups = [f"a/log-2024-01-0{day}_00-00-00.csv" for day in (1, 2, 3)]
    other_files = ["a/log.csv", "a/log-copy.csv", "b/log-2020-01-01_00-00-00.csv"]
    tables = Tables(
        spark,
        write_landing_tables(
            tmp_path, log_files=[log_file_row(path) for path in backups + other_files]
        ),
    )
    init_from_landed_table(store, tables, exchange.LOG_FILES)
    exchange.prune_log_files(store, keep=2)
    assert_rows(
        store.read(exchange.LOG_FILES).select("file_path"),
        [(path,) for path in backups[1:] + other_files],
    )
    assert tables["log_files"].count() == 6
