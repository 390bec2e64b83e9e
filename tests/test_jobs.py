"""Tests for job outputs and reports, including idempotency and crash recovery."""

import csv
import json
import os
from datetime import UTC, date, datetime, timedelta
from unittest.mock import Mock

import pytest

from farelake.errors import InputError
from farelake.jobs import inspection, intake, maintenance, publish
from farelake.jobs.audit import audit
from farelake.jobs.export import export_offers
from farelake.jobs.operations import update_run_log
from farelake.jobs.track import track
from farelake.plans.quality import records_fares_reconcile
from farelake.schemas import (
    EXPORTED_OFFERS,
    FARES,
    FARES_ALL_VERSIONS,
    INPUT_FILES,
    ROUTE_DAY_KEY,
    RUN_LOG,
    RUNS,
    SEARCH_RECORDS,
    table,
)
from farelake.sources.fare_store import FareStore
from farelake.sources.published import (
    archive_snapshots,
    read_all_versions,
    read_fares,
    read_records,
)
from farelake.sources.tables import read_capture
from farelake.sources.text_files import read_text_files
from tests.builders import (
    DAY,
    NEXT_DAY,
    NOON,
    collect_sorted_values,
    make_combo_body,
    make_fare,
    read_files_recursively,
    make_df,
    make_response,
    run,
    make_search,
    search_record,
    write_rows,
    write_tables,
)
from tests.faults import SimulatedCrash, stopping_after

OLD_SCHEMA = table(
    **{
        name: FARES_ALL_VERSIONS[name].dataType
        for name in ("price", "booking_url", "snapshot_datetime", *ROUTE_DAY_KEY)
    }
)
NAME_WITH_SPECIAL_CHARS = ' Fly "Ö", Ltd '


@pytest.fixture
def capture(tmp_path) -> str:
    """Write a capture that includes two searches of one route-day and a blocked, an unknown-site and a skipped search."""
    one_leg_body = {
        "pageNumber": 1,
        "status": "complete",
        "results": [{"type": "core", "bookingOptions": [{"legFarings": [{}]}]}],
    }
    return write_tables(
        tmp_path / "capture",
        fares=[
            make_fare(price=1),
            make_fare(price=2, site="flat"),
            make_fare(price=3, origin="CCC"),
        ],
        searches=[
            make_search(1, finished_at=NOON + timedelta(hours=1)),
            make_search(2),
            make_search(3, origin="CCC"),
            make_search(4, site="gone/../site"),
            make_search(5, origin="DDD"),
            make_search(6, site="polled"),
        ],
        responses=[
            make_response(
                1, 1, make_combo_body(50, 50, 20, airline=NAME_WITH_SPECIAL_CHARS)
            ),
            make_response(2, 2, make_combo_body(30)),
            make_response(3, 3, "go away", http_status=403),
            make_response(4, 4, make_combo_body(40)),
            make_response(5, 99, make_combo_body(60)),
            make_response(6, 6, one_leg_body),
        ],
    )


def read_json_lines(directory) -> list[dict]:
    return [
        json.loads(line)
        for path in sorted(directory.glob("*.json"))
        for line in path.read_text().splitlines()
    ]


def read_csv_rows(directory) -> list[dict]:
    return [
        row
        for path in sorted(directory.glob("*.csv"))
        for row in csv.DictReader(path.read_text().splitlines())
    ]


def test_track_recovers_from_crash_and_is_idempotent(spark, tmp_path, capture):
    store_dir = str(tmp_path / "store")
    published_dir = str(tmp_path / "published")
    with stopping_after(6), pytest.raises(SimulatedCrash):
        track(spark, capture, store_dir, published_dir, seed=f"{capture}/fares.parquet")

    for _ in range(2):
        result = track(
            spark, capture, store_dir, published_dir, seed=f"{capture}/fares.parquet"
        )
        assert collect_sorted_values(spark.read.parquet(store_dir), "price") == [
            2,
            3,
            20,
            50,
            50,
        ]
        assert collect_sorted_values(read_fares(spark, published_dir), "price") == [
            20,
            30,
            50,
            50,
        ]
        assert collect_sorted_values(read_records(spark, published_dir), "outcome") == [
            "failed",
            "failed",
            "ok",
            "ok",
            "ok",
            "skipped",
        ]
        (summary,) = read_json_lines(tmp_path / "published" / "summaries")

    assert sorted(spark.read.parquet(store_dir).columns) == sorted(FARES.names)
    assert (summary["searches"], summary["error_types"]) == (
        6,
        "BotBlockedError ScraperError",
    )
    assert "AAA" not in json.dumps([summary, result.report])
    assert records_fares_reconcile(spark, published_dir).isEmpty()
    assert not result.ok


def test_shard_summary_aggregates_all_captures_and_reports_stop_reason(spark, tmp_path):
    for i, body in enumerate([make_combo_body(50), "<p>Solve this captcha</p>"]):
        tables = {
            "searches": [make_search(i)],
            "responses": [make_response(i, i, body)],
        }
        capture_dir = write_tables(tmp_path / f"capture{i}", **tables)
        result = track(
            spark, capture_dir, str(tmp_path / "store"), str(tmp_path / "published")
        )
        assert result.ok == (i == 0)
    (summary,) = read_json_lines(tmp_path / "published" / "summaries")
    assert [summary[name] for name in ("searches", "succeeded", "rows", "stopped")] == [
        2,
        1,
        1,
        "captcha",
    ]


def test_shard_with_skipped_searches_is_reported_as_interrupted(spark, tmp_path):
    searches = [make_search(1, max_pages=9), make_search(2, max_pages=3)]
    capture_dir = write_tables(
        tmp_path / "in",
        searches=searches,
        responses=[make_response(1, 1, make_combo_body(5))],
    )
    result = track(
        spark, capture_dir, str(tmp_path / "store"), str(tmp_path / "published")
    )
    (summary,) = read_json_lines(tmp_path / "published" / "summaries")
    assert (result.ok, summary["failed"], summary["stopped"], summary["max_pages"]) == (
        False,
        0,
        "interrupted",
        9,
    )


def test_follow_ups_list_missing_requests_except_after_non_retryable_error(
    spark, tmp_path
):
    first_page = {"pageNumber": 1, "status": "complete", "filteredCount": 500}
    capture_dir = write_tables(
        tmp_path / "capture",
        metro_airports=[
            {"airport": airport, "metro": "AAA"} for airport in ("AAX", "AAY")
        ],
        searches=[
            make_search(1, site="polled", max_pages=3),
            make_search(2, site="flat"),
            make_search(3, site="relay1"),
            make_search(4, site="relay1"),
            make_search(5),
        ],
        responses=[
            make_response(1, 1, first_page),
            make_response(2, 1, {"pageNumber": 2, "status": "loading"}),
            make_response(3, 1, {"pageNumber": 3, "status": "complete"}),
            make_response(4, 2, [], request_key="AAX-BBB"),
            make_response(
                5,
                3,
                {
                    "best_flights": [
                        {"price": price, "departure_token": f"t{price}"}
                        for price in (9, 7)
                    ]
                },
            ),
            make_response(6, 4, None, http_status=402),
            make_response(7, 5, make_combo_body(50)),
        ],
    )
    follow_ups_df = inspection.list_follow_ups(
        read_capture(spark, capture_dir), str(tmp_path / "out")
    ).table
    assert sorted(
        follow_ups_df.select("search_id", "request_kind", "request_key").collect()
    ) == [
        (1, "main", "2"),
        (1, "nonstop", "1"),
        (2, "main", "AAY-BBB"),
        (3, "returns", "t7"),
    ]


def test_track_validates_paths_before_writing(spark, tmp_path, capture):
    with pytest.raises(InputError):
        track(
            spark, str(tmp_path), str(tmp_path / "store"), str(tmp_path / "published")
        )
    with pytest.raises(InputError):
        track(
            spark,
            capture,
            str(tmp_path / "store"),
            str(tmp_path / "store" / "published"),
        )
    assert not (tmp_path / "store").exists()


def test_csv_and_json_exports_are_sorted_by_price(spark, tmp_path, capture):
    result = export_offers(spark, capture, str(tmp_path / "out"), ("csv", "json"))
    assert result.report == {"offers": 4, "searches_failed": 2}
    for rows in (
        read_csv_rows(tmp_path / "out" / "csv"),
        read_json_lines(tmp_path / "out" / "json"),
    ):
        assert [float(row["price"]) for row in rows] == [20, 30, 50, 50]
        assert (list(rows[0]), rows[0]["outbound_airline"]) == (
            EXPORTED_OFFERS.names,
            NAME_WITH_SPECIAL_CHARS,
        )


def test_export_writes_nothing_for_no_offers_or_unknown_format(spark, tmp_path):
    capture_dir = write_tables(
        tmp_path / "capture",
        searches=[make_search(1)],
        responses=[make_response(1, 1, [])],
    )
    assert export_offers(spark, capture_dir, str(tmp_path / "out")).report == {
        "offers": 0,
        "searches_failed": 1,
    }
    with pytest.raises(InputError, match="xml"):
        export_offers(spark, capture_dir, str(tmp_path / "out"), ("xml",))
    assert not (tmp_path / "out").exists()


def test_inspection_jobs_quarantine_and_report_invalid_input(spark, tmp_path, capture):
    tables = read_capture(spark, capture)
    assert inspection.triage_responses(
        tables.searches, tables.responses, str(tmp_path)
    ).report == {"unexplained": 2}
    assert collect_sorted_values(
        spark.read.parquet(str(tmp_path / "unexplained")).dropna(subset="body"), "kind"
    ) == ["orphan", "unknown_site"]
    assert inspection.list_booking_options(
        tables.searches, tables.responses
    ).report == {"skipped": 1}
    assert inspection.count_offers(tables, str(tmp_path)).report == {
        "searches_of_unknown_sites": 1
    }


def test_pull_migrates_schema_in_place_and_inserts_only_missing_rows(spark, tmp_path):
    later = NOON + timedelta(hours=1)
    rows = [
        make_fare(price=1, snapshot_datetime=later),
        make_fare(price=2, site="flat"),
        make_fare(price=3, site="flat", snapshot_datetime=later),
    ]
    published_path = write_rows(
        tmp_path / "published.parquet",
        [*rows, make_fare(price=4, site=None, origin="CCC")],
        FARES,
    )
    write_rows(
        tmp_path / "local" / "old.parquet",
        [make_fare(price=9, booking_url="link")],
        OLD_SCHEMA,
    )
    local_dir = str(tmp_path / "local")

    assert [
        maintenance.pull(spark, published_path, local_dir).report["rows_added"]
        for _ in range(2)
    ] == [2, 0]
    assert collect_sorted_values(spark.read.parquet(local_dir), "price") == [3, 4, 9]
    assert sorted(
        spark.read.option("mergeSchema", True).parquet(local_dir).columns
    ) == sorted(FARES.names)
    assert maintenance.pull(spark, published_path, str(tmp_path / "new")).report == {
        "rows_added": 3
    }


@pytest.mark.parametrize("moves", [0, 2])
def test_interrupted_migration_leaves_table_readable(spark, tmp_path, moves):
    write_rows(
        tmp_path / "old.parquet", [make_fare(booking_url="link")] * 2, OLD_SCHEMA
    )
    with stopping_after(moves), pytest.raises(SimulatedCrash):
        maintenance.migrate(spark, str(tmp_path))
    assert read_fares(spark, str(tmp_path)).count() == 2
    assert maintenance.migrate(spark, str(tmp_path)).table.count() == 2


def test_migration_reports_schema_changes_and_skips_up_to_date_table(spark, tmp_path):
    write_rows(tmp_path / "old.parquet", [make_fare()], OLD_SCHEMA)
    report = maintenance.migrate(spark, str(tmp_path)).report
    assert (len(report["columns_added"]), report["columns_dropped"]) == (
        38,
        ["booking_url"],
    )

    migrated_files = read_files_recursively(tmp_path)
    assert maintenance.migrate(spark, str(tmp_path)).report == {
        "columns_added": [],
        "columns_dropped": [],
    }
    assert read_files_recursively(tmp_path) == migrated_files


def test_migration_handles_arbitrary_file_names_and_partition_layouts(spark, tmp_path):
    table_dir = tmp_path / "old table"
    write_rows(table_dir / "cabin_class=First" / "000000_0", [make_fare()], OLD_SCHEMA)
    assert collect_sorted_values(
        maintenance.migrate(spark, str(table_dir)).table, "cabin_class"
    ) == ["First"]


def test_retried_batch_does_not_duplicate_rows_with_null_key(spark, tmp_path):
    batch_path = write_rows(tmp_path / "batch.parquet", [make_fare(site=None)], FARES)
    results = [
        maintenance.replace_snapshots(
            spark, batch_path, str(tmp_path / "store"), "monday/1"
        )
        for _ in range(2)
    ]
    assert [result.report["applied"] for result in results] == [True, False]
    assert results[1].table.count() == 1


def test_compaction_is_idempotent(spark, tmp_path):
    after_midnight = make_fare(price=5, snapshot_datetime=NOON + timedelta(hours=13))
    history_path = write_rows(
        tmp_path / "fares.parquet", [make_fare(), after_midnight, after_midnight], FARES
    )
    maintenance.compact(spark, history_path, str(tmp_path / "once"))
    second_result = maintenance.compact(
        spark, str(tmp_path / "once"), str(tmp_path / "twice")
    )
    assert second_result.table.select(
        "snapshot_date", "rows_kept", "rows_superseded"
    ).collect() == [(DAY, 2, 0)]


def test_backfill_uses_mtime_as_snapshot_time_and_rejects_entire_invalid_file(
    spark, tmp_path
):
    header = "origin,destination,depart_date,return_date,airline,price,outbound_stops\n"
    row_template = 'AAA,BBB,2026-10-02,2026-10-04,"Air, Ltd",{},1.0\n'

    def write_export(name: str, *prices) -> None:
        path = tmp_path / "exports" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(header + "".join(map(row_template.format, prices)))
        os.utime(path, (0, datetime(2026, 9, 13, 1, 30, tzinfo=UTC).timestamp()))

    def run_backfill():
        files_df = read_text_files(spark, str(tmp_path / "exports"), ".csv")
        return maintenance.backfill(
            files_df, str(tmp_path / "store"), str(tmp_path / "rejects")
        ).table

    write_export("good.csv", 80)
    write_export("old/bad.csv", 70, "call us")
    run_backfill()
    (row,) = run_backfill().collect()
    assert (row.snapshot_date, row.snapshot_datetime) == (
        date(2026, 9, 12),
        datetime(2026, 9, 12, 21, 30),
    )
    assert (row.site, row.booking_provider, row.return_airline, row.outbound_stops) == (
        None,
        "Air, Ltd",
        "Air, Ltd",
        1,
    )
    rejects_df = spark.read.parquet(str(tmp_path / "rejects"))
    assert rejects_df.select("path", "error").collect() == [
        ("old/bad.csv", "line 3: unreadable price")
    ]

    write_export("old/bad.csv", 70, 75)
    assert collect_sorted_values(run_backfill(), "price") == [70, 75, 80]


def test_incremental_backfill_matches_full_load_and_is_idempotent(spark, tmp_path):
    trip = "AAA,BBB,2026-10-02,2026-10-04"
    content = (
        "site,origin,destination,depart_date,return_date,price\n"
        + f",{trip},80\nflat,{trip},{{}}\n"
    )
    files = [
        {
            "file_id": n,
            "path": f"{n}.csv",
            "modified_at": NOON,
            "content": content.format(n),
        }
        for n in (1, 2)
    ]

    def run_backfill(batch: list[dict]):
        return maintenance.backfill(
            make_df(spark, batch, INPUT_FILES),
            str(tmp_path / "store"),
            str(tmp_path / "rejects"),
        )

    run_backfill(files[1:])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(FareStore, "save", Mock(side_effect=SimulatedCrash))
        run_backfill(files)
    assert [run_backfill(files).report["files_loaded"] for _ in range(2)] == [1, 0]
    assert collect_sorted_values(
        spark.read.parquet(str(tmp_path / "store")), "price"
    ) == [2, 80, 80]


def test_drain_queue_adds_late_arriving_fares_to_published_part(spark, tmp_path):
    queue_path = write_rows(
        tmp_path / "queue.parquet", [search_record(1)], SEARCH_RECORDS
    )
    prices = [1, 1, 2, 1, 2, 3, 4, 5, 6, 7]
    published_dir = str(tmp_path / "published")
    for fare_count in (3, 10):
        fares_path = write_rows(
            tmp_path / f"{fare_count}.parquet",
            [make_fare(price=price) for price in prices[:fare_count]],
            FARES,
        )
        assert collect_sorted_values(
            publish.drain_queue(spark, fares_path, queue_path, published_dir).table,
            "fare_rows",
        ) == [fare_count]
        assert collect_sorted_values(
            read_fares(spark, published_dir), "price"
        ) == sorted(prices[:fare_count])


def test_republishing_a_day_overwrites_only_that_partition(spark, tmp_path):
    records_path = write_rows(
        tmp_path / "records.parquet", [search_record(1)] * 2, SEARCH_RECORDS
    )
    published_dir = str(tmp_path / "published")

    def run_publish(prices: tuple[int, int], day: date | None):
        rows = [
            make_fare(price=prices[0]),
            make_fare(price=prices[1], snapshot_date=NEXT_DAY),
        ]
        return publish.publish_days(
            spark,
            write_rows(tmp_path / "fares.parquet", rows, FARES),
            records_path,
            published_dir,
            day,
        )

    assert run_publish((1, 2), None).report == {"fares": 2, "records": 1}
    assert run_publish((1, 2), None).report == {"fares": 0, "records": 0}
    assert collect_sorted_values(run_publish((3, 4), DAY).table, "price") == [2, 3]
    assert run_publish((5, 6), DAY - timedelta(1)).report == {"fares": 0, "records": 0}
    assert [
        path.name for path in (tmp_path / "published").glob("diagnostics/snapshot*")
    ] == [f"snapshot_date={DAY}"]
    assert dict(spark.read.parquet(f"{published_dir}/snapshots").dtypes) == dict(
        make_df(spark, [], FARES).dtypes
    )
    assert all(
        file.endswith(".zstd.parquet")
        for file in read_fares(spark, published_dir).inputFiles()
    )


def test_drain_queue_publishes_valid_parts_exactly_once_after_crash(spark, tmp_path):
    queue = [search_record(seq, origin=f"A{seq}") for seq in range(1, 4)] + [
        search_record(9, run_id="../up")
    ]
    fares_path = write_rows(
        tmp_path / "fares.parquet",
        [make_fare(origin=row["origin"]) for row in queue],
        FARES,
    )
    published_dir = str(tmp_path / "published")

    def drain(rows: list[dict]):
        return publish.drain_queue(
            spark,
            fares_path,
            write_rows(tmp_path / "queue.parquet", rows, SEARCH_RECORDS),
            published_dir,
            2,
        )

    with stopping_after(4), pytest.raises(SimulatedCrash):
        drain(queue)
    assert [
        drain(queue).report[name] for name in ("parts", "parts", "parts_refused")
    ] == [2, 0, 1]

    drain([search_record(0, origin="A1"), *queue])
    assert collect_sorted_values(read_fares(spark, published_dir), "origin") == [
        "A1",
        "A2",
        "A3",
    ]
    assert collect_sorted_values(read_records(spark, published_dir), "seq") == [
        0,
        1,
        2,
        3,
    ]
    assert collect_sorted_values(
        spark.read.parquet(f"{published_dir}/parts"), "first_seq"
    ) == [0, 2]


def test_read_all_versions_merges_schemas_by_column_name(spark, tmp_path):
    archive_snapshots(
        make_df(spark, [make_fare(booking_url="link")], OLD_SCHEMA),
        str(tmp_path),
        "old",
    )
    archive_snapshots(
        make_df(spark, [make_fare(), make_fare(snapshot_date=NEXT_DAY)], FARES),
        str(tmp_path),
        "new",
    )
    day_df = read_all_versions(spark, str(tmp_path), DAY)
    assert set(day_df.select("booking_url", "currency").collect()) == {
        ("link", None),
        (None, "USD"),
    }
    assert len(day_df.inputFiles()) == 2


def test_audit_passes_only_valid_fares_and_does_not_modify_input(spark, tmp_path):
    defaults_by_type = {
        "string": "x",
        "int": 0,
        "double": 1.0,
        "boolean": False,
        "timestamp_ntz": NOON,
        "date": DAY,
    }
    valid_fare = {
        field.name: defaults_by_type[field.dataType.simpleString()] for field in FARES
    } | make_fare(price=5)
    for name, rows in {
        "sound": [valid_fare],
        "emptied": [{**valid_fare, "cabin_class": None}],
    }.items():
        write_rows(tmp_path / name / "fares.parquet", rows, FARES)
        files_before = read_files_recursively(tmp_path / name)
        result = audit(spark, str(tmp_path / name), str(tmp_path / "report"))
        assert (result.ok, result.report["anomaly:price_low"]) == (name == "sound", 1)
        assert read_files_recursively(tmp_path / name) == files_before
        assert "AAA" not in json.dumps(read_json_lines(tmp_path / "report"))


def test_late_summary_overwrites_only_placeholder_rows(spark, tmp_path):
    runs_df = make_df(spark, [run(0, shard_count=2, cron="30 11 * * *")], RUNS)

    def write_summary(path: str, shard_index: int, search_count: int) -> None:
        file = tmp_path / "summaries" / path
        file.parent.mkdir(parents=True, exist_ok=True)
        key = {
            "run_date": str(DAY),
            "run_id": f"r0000-shard{shard_index}",
            "shard": f"{shard_index}/2",
        }
        file.write_text(json.dumps({**key, "searches": search_count}, indent=2))

    def merge_summaries() -> tuple[int, int, int]:
        files_df = read_text_files(spark, str(tmp_path / "summaries"), ".json")
        report = update_run_log(
            files_df, runs_df, str(tmp_path / "log"), str(tmp_path / "rejects")
        ).report
        return report["appended"], report["replaced"], report["summaries_unreadable"]

    def read_log() -> dict:
        return {
            row["shard"]: (row["searches"], row["error_types"], row["start_delay_min"])
            for row in read_csv_rows(tmp_path / "log")
        }

    write_summary("b/deep/first.json", 0, 5)
    (tmp_path / "summaries" / "cut.json").write_text('{"run_date": ')
    assert merge_summaries() == (2, 0, 1)

    write_summary("a/first.json", 0, 6)
    write_summary("second.json", 1, 7)
    with stopping_after(0), pytest.raises(SimulatedCrash):
        merge_summaries()
    assert read_log() == {"0/2": ("5", "", "30"), "1/2": ("", "NotRun", "30")}
    assert [merge_summaries(), merge_summaries()] == [(0, 1, 1), (0, 0, 1)]
    assert read_log() == {"0/2": ("5", "", "30"), "1/2": ("7", "", "30")}
    assert list(read_csv_rows(tmp_path / "log")[0]) == RUN_LOG.names


def test_route_configs_are_split_into_searches_and_rejects(spark, tmp_path):
    route_configs = {
        "good.csv": (
            "# weekend\norigin,destination,depart,return_date\n"
            " aaa,BBB,2026-04-03,2026-04-05 # soon\nAAA,BBB,2026-04-03\n"
        ),
        "misspelt.csv": "origin,destination,depart,return_date,non_stop\n",
    }
    (tmp_path / "lists").mkdir()
    for name, content in route_configs.items():
        (tmp_path / "lists" / name).write_text(content)

    assert not intake.load_route_configs(
        read_text_files(spark, str(tmp_path / "lists"), ".csv"), str(tmp_path)
    ).ok
    searches_df, rejects_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("searches", "rejects")
    )
    assert searches_df.select("site", "origin", "nonstop_only").collect() == [
        ("polled", "AAA", True)
    ]
    assert sorted(rejects_df.collect()) == [
        ("good.csv", 3, "date"),
        ("misspelt.csv", 1, "unknown_column"),
    ]
