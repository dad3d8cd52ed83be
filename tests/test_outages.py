"""Tests for outage handling. All artists and requests are synthetic."""

from chartledger.model import ARTISTS, CHART_SCHEMA
from chartledger.operators.outages import Outage
from tests.support import day, make_df, get_executed_plan, collect_sorted_rows


def test_only_chart_exits_are_checked_against_failed_requests(spark):
    failed_requests = [(ARTISTS.method, name, name) for name in "AB"]
    failures_df = make_df(
        spark, "method STRING, lookup_key STRING, name STRING", failed_requests
    )
    outage = Outage(
        failures_df,
        make_df(spark, CHART_SCHEMA, []),
        make_df(spark, ARTISTS.dimension_schema, []),
    )
    rows = [("A", "Doom", day(1)), ("B", "Doom", None), ("C", "Doom", day(1))]
    timeline_df = make_df(
        spark, "artist_name STRING, artist_tag STRING, leaves_on DATE", rows
    )

    result_df = outage.hold(ARTISTS, timeline_df, outage.artist_versions).select(
        "artist_name", "leaves_on", "held_on"
    )
    assert "Join" not in get_executed_plan(result_df)
    assert collect_sorted_rows(result_df) == [
        ("A", None, day(1)),
        ("B", None, None),
        ("C", day(1), None),
    ]
