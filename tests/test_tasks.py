import json
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from quayside.cli import main
from quayside.config import open_database, read_config
from quayside.runtime import scratch_folder
from quayside.sinks.zone import LandingZone
from quayside.tasks import run_tasks
from tests.support import assert_rows, stop_before, make_workbook

RUN_DATE = date(2025, 12, 8)


@pytest.fixture
def config(tmp_path):
    """Write sample input files and return a task config that reads them."""
    files = {
        "in/a.json": b'\xef\xbb\xbf{"room": "K", "people": [{"id": 1}, {"id": 2}]}',
        "marks/flat/a.json": b'[{"id": "s1"}]',
        "in/b.xlsx": make_workbook({"S": [["n"], [1], [2], [3]]}),
        "site/static/latest/version.txt": b"2",
        "site/static/1/google_transit.zip": b"one",
        "site/static/2/google_transit.zip": b"two",
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    file_source = {"root": str(tmp_path), "prefix": "in/"}
    feed_source = {
        "servers": {"7": (tmp_path / "site").as_uri()},
        "requests": {"max_attempts": 1},
    }
    json_options = {
        "schema": "room string, people array<struct<id: int>>",
        "record_path": "people",
    }
    tasks = {
        "people": {
            "kind": "json_export",
            "source": file_source,
            **json_options,
            "meta": ["room"],
        },
        "guessed": {"kind": "json_export", "source": file_source},
        "numbers": {
            "kind": "sheet_export",
            "source": file_source,
            "sheet": "S",
            "types": {"n": "int"},
        },
        "marks": {"kind": "students", "source": file_source | {"prefix": "marks/"}},
        "copy": {"kind": "object_dated_load", "source": file_source},
        "mirror": {"kind": "object_sync", "source": file_source},
        "feeds": {"kind": "feed_landing", "source": feed_source, "initial_versions": 1},
        "archives": {"kind": "feed_download", "source": feed_source, "range": [1, 3]},
    }
    return {"tasks": tasks}


def test_retry_reruns_only_the_incomplete_task(spark, config, root):
    with stop_before("finished/numbers"):
        run_tasks(spark, config, root, RUN_DATE)
    exported_files = set(Path(root, "destination/json").rglob("part-*"))
    report_df = run_tasks(spark, config, root, RUN_DATE)
    first_run_counts = dict(
        people=2, guessed=2, marks=1, copy=2, mirror=2, feeds=1, archives=2
    )
    assert_rows(
        report_df,
        [("numbers", 3, 2), *((*task, 1) for task in first_run_counts.items())],
    )
    assert set(Path(root, "destination/json").rglob("part-*")) == exported_files


def test_feed_task_backfills_then_tracks_latest_version(spark, config, tmp_path, root):
    config["tasks"]["feeds"] |= {"initial_versions": 10, "fill_gaps": True, "keep": 3}
    run_tasks(spark, config, root, RUN_DATE, only=["feeds"])
    for version in (3, 4):
        (tmp_path / f"site/static/{version}").mkdir()
        (tmp_path / f"site/static/{version}/google_transit.zip").write_bytes(b"new")
    (tmp_path / "site/static/latest/version.txt").write_text("4")
    run_tasks(spark, config, root, RUN_DATE.replace(day=9), only=["feeds"])
    # Each run creates three batches: load, gap backfill and retention cleanup.
    versions_df = LandingZone(spark, root).versions().select("feed_version", "batch_no")
    assert_rows(versions_df, [(2, 1), (4, 4), (3, 5)])


def test_later_run_repairs_landing_zone_and_copies_its_files(spark, config, root):
    config["tasks"]["feeds"]["repair"] = True
    source = {"root": root, "prefix": "gtfs/feed_id="}
    config["tasks"]["copy"] = {"kind": "object_download", "source": source}
    run_tasks(spark, config, root, RUN_DATE, only=["feeds"])
    (archive_path,) = Path(root).rglob("feed.zip")
    archive_path.unlink()
    for task in ("feeds", "copy"):
        run_tasks(spark, config, root, RUN_DATE.replace(day=9), only=[task])
    restored, copied = (file.read_bytes() for file in Path(root).rglob("feed.zip"))
    assert restored == copied


def test_cli_runs_selected_tasks(spark, config, tmp_path, root, capsys):
    config["tasks"]["numbers"]["sheet"] = "${sheet}"
    path = tmp_path / "tasks.json"
    path.write_text(json.dumps(config))
    main(
        [
            str(path),
            "--root",
            root,
            "--date",
            "2025-12-08",
            "--only",
            "numbers",
            "--set",
            "sheet=S",
        ]
    )
    assert "|numbers|3     |1         |" in capsys.readouterr().out


def test_invalid_config_is_rejected_before_any_task_runs(spark, config, root):
    with pytest.raises(ValueError, match="no task absent"):
        run_tasks(spark, config, root, RUN_DATE, only=["absent"])
    with pytest.raises(ValueError, match="needs a kind"):
        run_tasks(spark, {"tasks": {"odd": {"kind": "fax"}}}, root, RUN_DATE)
    assert not Path(root).exists()


@pytest.mark.parametrize(
    ("text", "problem"),
    [
        ("host: ${never_set}", "never_set"),
        ("a: [", "not valid YAML"),
        ("", "holds no settings"),
    ],
)
def test_invalid_config_file_raises_descriptive_error(tmp_path, text, problem):
    (tmp_path / "faulty.yml").write_text(text)
    with pytest.raises(ValueError, match=problem):
        read_config(tmp_path / "faulty.yml")


def test_secrets_are_read_from_environment_variables(spark, monkeypatch, tmp_path):
    # Dummy password for this test.
    monkeypatch.setenv("DB_PASSWORD", "made-up")
    settings = {
        "db_type": "postgresql",
        "host": "db.invalid",
        "port": 5432,
        "database": "shop",
    }
    (tmp_path / "db.json").write_text(
        json.dumps(settings | {"password": "${DB_PASSWORD}"})
    )
    database = open_database(spark, read_config(tmp_path / "db.json"))
    assert database.options["url"] == "jdbc:postgresql://db.invalid:5432/shop"
    assert database.options["password"] == "made-up"


def test_cluster_requires_shared_scratch_folder():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    mock_spark = SimpleNamespace(
        sparkContext=mock_context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch_folder(mock_spark, "job").startswith("hdfs:///shared/quayside/job-")
    mock_spark.conf.clear()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(mock_spark, "job")
