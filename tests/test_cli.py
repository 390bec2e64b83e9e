"""End-to-end tests for the CLI commands."""

import json
from pathlib import Path

import pytest

from farelake.cli import COMMANDS, main
from farelake.schemas import RUNS
from tests.builders import (
    DAY,
    collect_sorted_values,
    make_combo_body,
    make_fare,
    make_response,
    make_route,
    run,
    make_search,
    search_record,
    make_tier,
    write_rows,
    write_tables,
)

EXAMPLES_DIR = Path(__file__).parents[1] / "examples"
SPEC_PATH = EXAMPLES_DIR / "spec.json"


@pytest.fixture
def farelake(spark, capsys):
    def run_cli(*args) -> tuple[int, dict]:
        exit_code = main([str(arg) for arg in args])
        stdout = capsys.readouterr().out
        assert "AAA" not in stdout
        return exit_code, json.loads(stdout or "{}")

    return run_cli


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([name, "--help"])
    assert f"usage: farelake {name}" in capsys.readouterr().out


def test_planning_commands_with_example_configs(farelake, spark, tmp_path):
    assert farelake("check-specs", EXAMPLES_DIR, tmp_path / "specs")[0] == 0
    assert farelake("load-configs", EXAMPLES_DIR, tmp_path / "lists")[0] == 0

    exit_code, plan = farelake(
        "plan",
        tmp_path / "plan",
        "--spec",
        SPEC_PATH,
        "--day",
        "2027-03-01",
        "--shard-size",
        20,
    )
    work_list_df = spark.read.parquet(str(tmp_path / "plan" / "work_list"))
    assert (exit_code, plan["searches"]) == (0, work_list_df.count())
    assert (
        work_list_df.filter("destination = 'BBB'").first().outbound_takeoff
        == "1600,2300"
    )

    exit_code, budget = farelake(
        "budget",
        tmp_path / "budget",
        "--spec",
        SPEC_PATH,
        "--day",
        "2027-03-01",
        "--days",
        1,
        "--limit",
        5,
    )
    assert (exit_code, budget["worst_searches"], budget["cap_hours"]) == (
        1,
        plan["searches"],
        plan["searches"] / 20,
    )


def test_timetable_breakdown_and_coverage_for_small_schedule(farelake, spark, tmp_path):
    tables_dir = write_tables(
        tmp_path / "tables",
        routes=[make_route(1)],
        tiers=[make_tier(1, 21, 1)],
        fares=[make_fare()],
    )
    schedule_args = ("--tables", tables_dir, "--day", DAY)
    exit_code, report = farelake(
        "timetable",
        tmp_path / "shards",
        *schedule_args,
        "--shard-size",
        2,
        "--target-hours",
        0.25,
    )
    assert (exit_code, report["shards"], report["hours"]) == (0, 2, pytest.approx(0.25))
    assert collect_sorted_values(
        spark.read.json(str(tmp_path / "shards")), "pause_seconds"
    ) == pytest.approx([270, 270])

    assert (
        farelake("breakdown", tmp_path / "load", *schedule_args, "--days", 7)[1][
            "all_weekdays"
        ]
        == 2
    )
    assert collect_sorted_values(
        spark.read.parquet(str(tmp_path / "load" / "worst_day")), "label"
    ) == ["<= 21d every 1d", "AAA-BBB"]
    assert (
        farelake(
            "coverage",
            f"{tables_dir}/fares.parquet",
            tmp_path / "missing",
            "--tables",
            tables_dir,
        )[1]["missing"]
        == 3
    )


def test_load_status_uses_spec_limits(farelake, spark, tmp_path):
    runs_path = write_rows(
        tmp_path / "runs.parquet", [run(day) for day in range(6)], RUNS
    )
    assert (
        farelake("load-status", runs_path, tmp_path / "state", "--spec", SPEC_PATH)[0]
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "state")).select(
        "level_name", "clean_days"
    ).collect() == [("full", 1)]


def test_captcha_triggers_cooldown_before_next_run(farelake, tmp_path):
    responses = [make_response(1, 1, "<p>Solve this captcha</p>")]
    tables_dir = write_tables(
        tmp_path / "in",
        searches=[make_search(1)],
        responses=responses,
        routes=[make_route(1)],
    )
    published_dir = tmp_path / "published"
    runs_path = tmp_path / "runs"
    assert farelake("track", tables_dir, tmp_path / "store", published_dir)[0] == 1
    close_args = (
        "close-runs",
        published_dir,
        runs_path,
        tmp_path / "summaries",
        "--connection",
        4,
        "--run",
        "run",
    )
    assert farelake(*close_args, "--day", DAY) == (
        1,
        {"ok": False, "runs": 1, "runs_ok": 0, "refused": 1},
    )

    exit_code, report = farelake(
        "next-runs",
        runs_path,
        tmp_path / "next",
        "--tables",
        tables_dir,
        "--now",
        "2026-03-03T23:59",
    )
    assert (exit_code, report["ok"], report["cooling_down"]) == (3, True, 1)
    assert (
        farelake("plan-configs", EXAMPLES_DIR, tmp_path / "store", tmp_path / "lists")[
            0
        ]
        == 0
    )


def test_plan_respects_connection_level_and_cooldown(farelake, spark, tmp_path):
    ramp_tiers = [
        make_tier(2, 7, 1, level_no=0, level_name="light"),
        make_tier(3, 21, 1, level_no=1, level_name="full"),
    ]
    tables_dir = write_tables(
        tmp_path / "tables",
        routes=[make_route(1)],
        tiers=[make_tier(1, 14, 1), *ramp_tiers],
    )
    runs = [
        *(run(day, connection_id=1) for day in range(7)),
        run(7, connection_id=2, stopped="captcha"),
    ]
    runs_path = write_rows(tmp_path / "runs.parquet", runs, RUNS)
    plan_args = (
        "plan",
        tmp_path / "plan",
        "--tables",
        tables_dir,
        "--runs",
        runs_path,
        "--now",
        "2026-03-10T03:00",
    )

    def run_plan(connection_id: int) -> tuple[int, int, int]:
        exit_code, report = farelake(*plan_args, "--connection", connection_id)
        return exit_code, report["level_no"], report["searches"]

    promoted_id, new_id, blocked_id = 1, 9, 2
    assert [run_plan(promoted_id), run_plan(new_id), run_plan(blocked_id)] == [
        (0, 1, 3),
        (0, 0, 1),
        (3, 0, 0),
    ]
    assert spark.read.parquet(str(tmp_path / "plan" / "work_list")).isEmpty()
    assert (
        farelake(*plan_args)[0]
        == farelake(*plan_args, "--connection", 1, "--level", "full")[0]
        == 2
    )


def test_captured_fares_are_published_replicated_and_queryable(farelake, tmp_path):
    capture_dir = write_tables(
        tmp_path / "capture",
        searches=[make_search(1)],
        responses=[make_response(1, 1, make_combo_body(80, 90))],
    )
    published_dir = tmp_path / "published"
    assert farelake("track", capture_dir, tmp_path / "store", published_dir)[0] == 0
    assert farelake("pull", published_dir, tmp_path / "copy") == (
        0,
        {"ok": True, "rows_added": 2},
    )
    assert (
        farelake(
            "stream",
            "ingest",
            published_dir / "snapshots",
            tmp_path / "live",
            tmp_path / "state",
        )[0]
        == 0
    )
    assert (
        farelake("compact", tmp_path / "live", tmp_path / "compact")[1]["rows_kept"]
        == 2
    )
    assert (
        farelake(
            "run-log",
            published_dir / "summaries",
            tmp_path / "log",
            tmp_path / "rejects",
        )[1]["appended"]
        == 1
    )

    assert farelake("query", "cheapest_daily", tmp_path / "copy")[1]["rows"] == 1
    assert (
        farelake(
            "sql",
            "SELECT price FROM fares JOIN search_records USING (site)",
            published_dir,
        )[1]["rows"]
        == 2
    )

    exit_code, report = farelake("audit", published_dir, tmp_path / "report")
    assert (exit_code, report["rows"], report["verdict"]) == (1, 2, 1)


def test_legacy_log_is_imported_and_used_for_run_and_shard_checks(farelake, tmp_path):
    legacy_path = tmp_path / "old.csv"
    log_dir = tmp_path / "log"
    legacy_path.write_text(
        "run_id,run_date,shard,stopped,failed\n"
        "7-shard0,2026-03-02,0/1,,2\n"
        "8-shard9,2026-03-03,9/11,captcha,1\n"
    )
    (tmp_path / "summaries").mkdir()
    assert (
        farelake(
            "run-log",
            tmp_path / "summaries",
            log_dir,
            tmp_path / "rejects",
            "--seed",
            legacy_path,
        )[0]
        == 0
    )
    assert (
        farelake("run-log", tmp_path / "summaries", log_dir, tmp_path / "rejects")[0]
        == 1
    )

    assert [
        farelake("check-run", log_dir, run_id)[0] for run_id in (7, 8, "unlogged")
    ] == [0, 1, 1]
    assert farelake("check-run", log_dir, 7, "--tolerate-failures", 1)[0] == 1
    assert [
        farelake("admit-shard", log_dir, 8, shard_index)[0] for shard_index in (9, 10)
    ] == [0, 1]


def test_salt_changes_labels_and_does_not_leak_into_output(farelake, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", search_records=[search_record(1, "failed")]
    )
    outputs = set()
    # Both salts are dummy test values.
    for salt in ("first-secret", "other-secret"):
        (tmp_path / "salt").write_text(salt)
        farelake(
            "query",
            "redacted_failure_log",
            data_dir,
            "--salt-file",
            tmp_path / "salt",
            "--output",
            tmp_path / "out",
            "--format",
            "csv",
        )
        outputs.add(
            "".join(path.read_text() for path in (tmp_path / "out").glob("*.csv"))
        )
    assert len(outputs) == 2 and not any(
        "secret" in text or "AAA" in text for text in outputs
    )


def test_invalid_input_exits_with_code_two(farelake, tmp_path):
    invalid_spec_path = tmp_path / "weekly.json"
    invalid_spec_path.write_text(
        SPEC_PATH.read_text().replace('"every_days": 10', '"every_days": 14')
    )
    assert farelake("plan", tmp_path / "out", "--spec", invalid_spec_path)[0] == 2
    assert farelake("plan", tmp_path / "out")[0] == 2
    assert farelake("pull", tmp_path / "nowhere", tmp_path / "out")[0] == 2
    assert farelake("query", "top_cabins", tmp_path, "--day", "2027-03-01")[0] == 2
    assert farelake("query", "top_cabins", tmp_path)[0] == 2
    assert farelake("sql", "SELECT price FROM nowhere", tmp_path)[0] == 2
    assert farelake("sql", "SELECT 1", tmp_path, "--where", "price <")[0] == 2
    assert farelake("follow-ups", tmp_path, tmp_path / "out")[0] == 2
    assert not (tmp_path / "out").exists()
