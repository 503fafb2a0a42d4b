"""Tests for settings, scratch directories, and the scheduled and admin CLIs."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from pileon import admin
from pileon.cli import run_scheduled
from pileon.config import Settings, load_settings
from pileon.errors import SettingsError
from pileon.plans.posting import ACTIONS
from pileon.plans.stored_log import read_log
from pileon.session import create_scratch_folder
from pileon.sources.log_csv import REQUIRED_HEADERS
from pileon.sources.store import Store
from tests.comparing import assert_rows
from tests.rows import RUN_TIME, write_landing_tables, page, profile, pulled


@pytest.mark.parametrize(
    "wrong",
    [
        {"maturity_hours": -1},
        {"min_follower_share": float("nan")},
        {"first_load_posts": 1.5},
        {"send": "no"},
        {"keep_daily_backups": 0},
        {"id_bucket_bits": 64},
        {"run_time": datetime(2024, 3, 1)},
    ],
    ids=lambda overrides: next(iter(overrides)),
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(SettingsError, match=next(iter(wrong))):
        Settings(**wrong)


def test_example_config_matches_defaults():
    example = load_settings(
        Path(__file__).parents[1] / "pileon.example.toml", run_time=RUN_TIME
    )
    assert replace(example, data_dir="", store_dir="") == Settings(run_time=RUN_TIME)


def test_rejects_unknown_config_key(tmp_path):
    (tmp_path / "pileon.toml").write_text("maturity_huors = 3")
    with pytest.raises(SettingsError, match="maturity_huors"):
        load_settings(tmp_path / "pileon.toml")


def test_scratch_folder_is_created_under_checkpoint_dir(spark):
    folder = create_scratch_folder(spark)
    assert folder.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert folder != create_scratch_folder(spark)


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session)


@pytest.fixture
def options(spark, tmp_path, monkeypatch):
    """Return CLI options for a test store with a posting threshold of two open posts."""
    for module in ("pileon.cli", "pileon.admin"):
        monkeypatch.setattr(f"{module}.build_session", lambda: spark)
    folder = write_landing_tables(
        tmp_path,
        profiles=[profile("ann")],
        timeline_posts=[pulled(7), pulled(8)],
        post_pages=[page(8, 12)],
    )
    (tmp_path / "pileon.toml").write_text(
        f"data_dir = '{folder}'\nstore_dir = '{tmp_path}/store'\nmin_open_posts = 2\nmin_dated_posts = 2\n"
    )
    return [
        "--config",
        str(tmp_path / "pileon.toml"),
        "--run-time",
        "2024-03-01T05:01Z",
    ]


def test_unknown_action_is_noop(tmp_path, options, caplog):
    run_scheduled(["dance", *options])
    assert "Doing nothing" in caplog.text
    assert not (tmp_path / "store").exists()


def test_cli_exits_with_readable_message_on_error(options):
    with pytest.raises(SystemExit, match="pileon: .* has no log"):
        run_scheduled(["scrape", *options])
    with pytest.raises(SystemExit, match="nowhere.toml"):
        admin.main(["backups", "--config", "nowhere.toml"])


def test_csv_import_posting_and_restore_end_to_end(spark, tmp_path, options, capsys):
    # Both CSV files contain synthetic data.
    record = "x1,ann,2024-01-01T00:00:00Z,x7,9,1,old,1,0.1,2024-01-02T00:00:00Z,0,0,,,"
    (tmp_path / "old").mkdir()
    (tmp_path / "old" / "score-log.csv").write_text(
        f"{','.join(REQUIRED_HEADERS)}\n{record}\n"
    )
    header = "user,category1,category2,user_tone,audience_tone,toscrape,topost"
    (tmp_path / "list.csv").write_text(f"{header}\nann,,,,,1,1\n")
    admin.main(["migrate-logs", str(tmp_path / "old"), *options])
    admin.main(["import-list", "accounts", str(tmp_path / "list.csv"), *options])
    run_scheduled(["scrape", *options])
    run_scheduled(options)
    actions_df = (
        Store(spark, tmp_path / "store")
        .read(ACTIONS)
        .selectExpr("status_id", "action", "left(message, 44)")
    )
    assert_rows(
        actions_df,
        [
            (8, "favorite", None),
            (8, "reply", "Congratulations @ann on your ratio of 3.000!"),
        ],
    )

    capsys.readouterr()
    admin.main(["backups", *options])
    admin.main(["restore", capsys.readouterr().out.strip(), *options])
    assert_rows(
        read_log(Store(spark, tmp_path / "store")).select("status_id", "posted"),
        [(7, 0), (8, 0)],
    )


def test_initial_load_retry_does_not_reread_pages_or_add_rows(
    spark, tmp_path, options, capsys
):
    admin.main(["create-log", *options])
    for run_time in ("2024-03-01T05:01Z", "2024-03-01T05:02Z"):
        admin.main(["score-timeline", *options, "--run-time", run_time])
    for command in (["resend"], ["consolidate", "score_log"], ["update-counters"]):
        admin.main([*command, *options])
    assert capsys.readouterr().out == "load 1: 1 fetch(es), 0 failed\n"
    assert_rows(
        read_log(Store(spark, tmp_path / "store")).select("status_id", "reply_count"),
        [(8, 12)],
    )


def test_copy_pruned_retains_latest_backups_and_leaves_source_unchanged(
    tmp_path, options
):
    def read_files(folder: Path) -> dict[str, bytes]:
        return {
            str(path.relative_to(folder)): path.read_bytes()
            for path in folder.rglob("*.*")
        }

    source_dir = tmp_path / "old"
    target_dir = tmp_path / "new é"
    (source_dir / "desk 1").mkdir(parents=True)
    for n_lines, name in enumerate(
        ["log", "log-copy", *(f"log-2024-01-0{day}_00-00-00" for day in (1, 2, 3))]
    ):
        (source_dir / "desk 1" / f"{name}.csv").write_bytes(b"made up\r\n" * n_lines)
    (source_dir / "notes.txt").write_bytes(b"not a log, and not UTF-8: \xff")
    (source_dir / "desk 1" / "_x.csv").write_bytes(b"made up")
    files_before = read_files(source_dir)
    admin.main(
        ["copy-pruned", str(source_dir), str(target_dir), "--keep", "2", *options]
    )
    assert read_files(source_dir) == files_before
    assert read_files(target_dir) == {
        path: content for path, content in files_before.items() if "01-01" not in path
    }
