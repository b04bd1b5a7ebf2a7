"""End-to-end CLI tests, from source exports to a validated mart."""

from __future__ import annotations

import csv
import json
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from moundmart.catalogue import QUERIES
from moundmart.cli import COMMANDS, main, utc_time
from tests import samples
from tests.comparing import collect_sorted_rows
from tests.samples import account, game, hour, pitch, format_save_time, situation


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a CLI runner that expands {} to a temp directory with one recorded pitch in `source`."""
    landing_file = {
        "file_id": 1,
        "table_name": "games",
        "export_hour": hour(24),
        "body": '[{"id": "h"}]',
    }
    samples.write_tables(
        tmp_path / "source",
        games=[game("g")],
        situations=[situation("s", "g")],
        pitches=[pitch("p", "s", updatedAt=format_save_time(hour(0)))],
        app_users=[account("a")],
        landing_files=[landing_file],
    )

    def run_command(command: str, exit_code: int = 0) -> list[dict]:
        arguments = [
            "--database",
            tmp_path.name,
            *command.replace("{}", str(tmp_path)).split(),
        ]
        assert main(arguments, spark) == exit_code
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


def test_backfill_build_repair_and_check(spark, run, tmp_path):
    for name, rows in samples.lookups().items():
        with open(tmp_path / f"{name}.csv", "w", encoding="utf-8", newline="") as file:
            csv.writer(file).writerows(
                [rows[0].keys(), *(row.values() for row in rows)]
            )
    backfill = "backfill --source {}/source --landing {}/landing --warehouse {}/w --hour 2024-08-10"
    assert set(run(backfill)[0].values()) == {"create"}
    checks = run("build-star --warehouse {}/w --hour 2024-08-10T01 --lookups {}")
    assert [check["passed"] for check in checks] == [True] * 9

    corrections = [pitch("p", "s", 2, speed="99"), pitch("unbuilt", "s", 2)]
    samples.append_table_files(tmp_path / "source", {"pitches": corrections})
    assert run(backfill + " --tables pitches") == [{"pitches": "merge"}]
    assert run("repair --warehouse {}/w --corrections") == [
        {"repaired": 0},
        {"corrected": 1},
    ]
    assert collect_sorted_rows(
        spark.table(f"{tmp_path.name}.mart_pitching"), "speed"
    ) == [(99,)]
    assert run("check --warehouse {}/w", exit_code=1)[-1]["ratio"] == 0.5


def test_refresh_mart(run):
    checks = run(
        "refresh-mart --source {}/source --landing {}/landing --warehouse {}/w"
    )
    assert checks[-1] == {"event_rows": 1, "mart_rows": 1, "ratio": 1.0, "passed": True}


def test_export_restore_and_load(spark, run, tmp_path):
    path_args = "--source {}/source --landing {}/landing"
    (exported,) = run(
        f"export-changes {path_args} --hour 2024-08-10T01 --tables games pitches"
    )
    assert exported == {"games": False, "pitches": True}
    (folders,) = run(f"restore {path_args}")
    (batch,) = run("load --warehouse {}/w --table games --path " + folders["games"])
    assert (batch["hour"], batch["items"], batch["action"]) == (
        str(hour(24)),
        1,
        "create",
    )
    assert run("superseded --warehouse {}/w") == []

    run("follow-landing --landing {}/landing --warehouse {}/streamed")
    for table, row in {"games": ("h", hour(24)), "pitches": ("p", hour(1))}.items():
        assert collect_sorted_rows(
            spark.table(f"{tmp_path.name}.raw_{table}"), "id", "export_hour"
        ) == [row]


def test_hourly_loads_streams_and_reports(spark, run, tmp_path):
    (entry,) = run("load-hours --source {}/source --warehouse {}/w --tables games")
    assert (entry["action"], entry["table_rows"]) == ("create", 1)
    run("load-newest --source {}/source --warehouse {}/w --tables situations")
    run("follow --stream pitches --source {}/source --warehouse {}/w")
    tables = [
        f"{tmp_path.name}.raw_{table}" for table in ("games", "situations", "pitches")
    ]
    assert [spark.table(table).first().id for table in tables] == ["g", "s", "p"]
    run("report --query pitch_events --source {}/source --output {}/events")
    assert pq.read_table(tmp_path / "events")["id"].to_pylist() == ["p"]


def test_lists_every_query_with_description(capsys):
    assert main(["queries"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(QUERIES) and "None" not in descriptions.values()


def test_converts_offset_timestamps_to_utc():
    assert (
        utc_time("2024-08-10T09:00+09:00")
        == utc_time("2024-08-10")
        == datetime(2024, 8, 10)
    )


def test_readme_documents_every_command_and_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    commands = [command.__name__.replace("_", "-") for command in COMMANDS]
    assert [name for name in (*commands, *QUERIES) if f"`{name}`" not in readme] == []
