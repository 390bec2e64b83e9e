"""Tests for fare anomaly and column drift detection on small synthetic datasets."""

from datetime import datetime

from farelake.operators.quality import count_anomalies_by_site, detect_column_drift
from farelake.schemas import FARES
from tests.builders import NEXT_DAY, collect_sorted_values, make_fare, make_df


def test_flags_duration_mismatch_not_explained_by_time_zone_offset(spark):
    def make_leg_fare(site: str, arrival: str, duration_min: int | None) -> dict:
        times = {
            "outbound_depart": datetime(2026, 4, 3, 16, 50, 50),
            "outbound_arrive": datetime.fromisoformat(arrival),
        }
        return make_fare(site=site, outbound_duration_min=duration_min, **times)

    fares = [
        make_leg_fare("over the date line", "2026-04-03T15:40:10", 770),
        make_leg_fare("26 hours apart", "2026-04-04T20:50", 120),
        make_leg_fare("27 hours apart", "2026-04-04T21:50", 120),
        make_leg_fare("off the quarter hour", "2026-04-03T15:47", 770),
        make_leg_fare("unknown duration", "2026-04-03T15:47", None),
    ]
    assert collect_sorted_values(
        count_anomalies_by_site(make_df(spark, fares, FARES)), "site"
    ) == ["27 hours apart", "off the quarter hour"]


def test_flags_column_drift_only_for_sites_that_previously_populated_it(spark):
    baseline_fares = [
        make_fare(site="broken", cabin_class="Economy"),
        make_fare(site="never filled"),
        make_fare(site="retired"),
    ]
    current_fares = [
        make_fare(site=site, snapshot_date=NEXT_DAY)
        for site in ("broken", "never filled", "new")
    ]
    drifted_df = detect_column_drift(
        make_df(spark, baseline_fares + current_fares, FARES)
    ).filter("drifted")
    assert drifted_df.select("site", "column_name").collect() == [
        ("broken", "cabin_class")
    ]
