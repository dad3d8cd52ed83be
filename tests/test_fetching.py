"""Tests for API fetching. No network calls are made; the API key and all responses are fake."""

import io
import json
import re
import time
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit

import pytest

from chartledger.errors import IncompleteDayError
from chartledger.model import FEEDS
from chartledger.plans.daily import read_complete_responses, run_day
from chartledger.plans.fetching import FetchPolicy, fetch_day, fetch_requests
from chartledger.queries.loads import outage_safe_load
from chartledger.sources.landing import Landing
from chartledger.sources.retries import Reply, send_with_retries
from chartledger.sources.tables import DatePartitionedTable
from chartledger.sources.transport import Transport, build_http_transport
from tests.day_by_day import is_listed, load_reference_with_failures
from tests.support import (
    assert_same_rows,
    day,
    make_df,
    get_executed_plan,
    collect_sorted_rows,
)

FAKE_API_KEY = "made-up/key"


@pytest.fixture
def landing(spark, tmp_path):
    return Landing(spark, str(tmp_path / "landing"))


def make_requests_df(spark, keys):
    return make_df(
        spark,
        "stats_date DATE, method STRING, lookup_key STRING",
        [(day(1), "m", key) for key in keys],
    )


@pytest.mark.parametrize(
    "replies, attempts, succeeded",
    [
        ([Reply('{"error": null}')], 1, True),
        (
            [
                Reply(None, "timeout"),
                *map(Reply, ["{", "[]", '{"a": NaN}', '{"error": 0}', "{}"]),
            ],
            6,
            True,
        ),
        ([Reply("{}", "http 503")] * 6 + [Reply("{}")], 6, False),
        ([Reply(""), None], 1, False),
    ],
)
def test_retries_stop_on_success_or_when_attempts_are_exhausted(
    replies, attempts, succeeded
):
    outcome = send_with_retries(
        lambda request, attempt: replies[attempt - 1], {}, retries=5, pause=0
    )
    assert outcome == (replies[attempts - 1], attempts, succeeded)


def test_retries_back_off_exponentially_and_omit_exception_message(monkeypatch):
    def failing_send(request, attempt):
        raise ConnectionError(f"cannot reach ?api_key={FAKE_API_KEY}")

    delays = []
    monkeypatch.setattr(time, "sleep", delays.append)
    assert send_with_retries(failing_send, {}, retries=3, pause=1) == (
        Reply(None, "ConnectionError"),
        4,
        False,
    )
    assert delays == [1, 2, 4]


def test_restart_fetches_only_missing_responses(spark, landing, monkeypatch):
    def make_stub_transport(body):
        return Transport(lambda request, attempt: Reply(body))

    def append_then_fail(table, df):
        assert re.search(r"PartitionFilters: \[.*wave#\w+ = 0", get_executed_plan(df))
        append(table, df)
        raise OSError("stopped")

    append = DatePartitionedTable.append
    requests_df = make_requests_df(spark, "aabcde")
    policy = FetchPolicy(wave_size=2, pause=0)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(DatePartitionedTable, "append", append_then_fail)
        fetch_requests(
            landing, requests_df, [day(1)], make_stub_transport('{"run": 1}'), policy
        )

    assert (
        fetch_requests(
            landing, requests_df, [day(1)], make_stub_transport('{"run": 2}'), policy
        )
        == 3
    )
    assert (
        fetch_requests(
            landing, requests_df, [day(1)], make_stub_transport('{"run": 3}'), policy
        )
        == 0
    )
    responses = collect_sorted_rows(
        landing.responses.read().selectExpr(
            "response_id", "lookup_key", "get_json_object(body, '$.run')"
        )
    )
    assert responses == list(zip(range(1, 6), "abcde", "11222"))


def test_fetch_respects_concurrency_limit(spark, landing):
    def send(request, attempt):
        start_time = time.time()
        time.sleep(0.1)
        return Reply(json.dumps({"span": [start_time, time.time()]}))

    requests_df = make_requests_df(spark, "abcdefghijklmnop")
    fetch_requests(
        landing, requests_df, [day(1)], Transport(send), FetchPolicy(concurrency=2)
    )
    spans = [json.loads(row.body)["span"] for row in landing.responses.read().collect()]
    assert len(spans) == 16
    assert (
        max(
            sum(start <= timestamp < end for start, end in spans)
            for timestamp, _ in spans
        )
        <= 2
    )


def test_fetch_day_fetches_charts_then_artists_without_storing_api_key(spark, landing):
    api_key = FAKE_API_KEY

    def fake_opener(url, timeout):
        params = {
            name: values[0] for name, values in parse_qs(urlsplit(url).query).items()
        }
        if params["api_key"] != api_key or params.get("tag") == "gone":
            raise HTTPError(url, 503, "unavailable", {}, io.BytesIO(url.encode()))
        body = (
            {"topartists": {"artist": [{"name": "A & B"}]}}
            if "tag" in params
            else {"asked": params["artist"]}
        )
        return io.BytesIO(json.dumps(body).encode())

    transport = build_http_transport(
        "https://charts.invalid/", api_key, opener=fake_opener
    )
    tags_df = make_df(spark, "tag STRING", [("nu+metal",), ("folk",), ("gone",)])
    fetch_day(landing, tags_df, day(1), transport, FetchPolicy(retries=1, pause=0))

    outcomes_df = landing.outcomes.read()
    failed_df = outcomes_df.filter("NOT succeeded")
    assert collect_sorted_rows(failed_df.select("lookup_key", "attempts", "error")) == [
        ("gone", 2, "http 503")
    ]
    assert (
        collect_sorted_rows(outcomes_df.filter("lookup_key = 'A++B'").select("body"))
        == [('{"asked": "A & B"}',)] * 3
    )
    assert "made-up" not in str(outcomes_df.collect())
    assert collect_sorted_rows(spark.read.json(f"{landing.root}/complete")) == [
        (str(day(1)),)
    ]


def make_fake_transport(failing_name: str | None = None) -> Transport:
    """Return a transport serving two artists with the same lookup key, one per tag. Requests for ``failing_name`` fail."""

    def send(request, attempt):
        name = request["name"]
        item = {
            "name": f"by {name}",
            "playcount": 1,
            "listeners": 1,
            "@attr": {"rank": 1},
        }
        body = {
            "topartists": {"artist": [{"name": "A & B" if name == "doom" else "A  B"}]},
            "artist": {"name": name, "stats": item},
            "toptracks": {"track": [item]},
            "topalbums": {"album": []},
        }
        return Reply(json.dumps(body), "http 503" if name == failing_name else None)

    return Transport(send)


def test_day_cannot_be_loaded_during_refetch(landing):
    landing.mark_complete(day(1))
    run = landing.mark_started(day(1))
    for incomplete_date in (day(1), day(2)):
        with pytest.raises(IncompleteDayError):
            read_complete_responses(landing, incomplete_date)
    landing.mark_complete(day(1), run)
    assert read_complete_responses(landing, day(1)).isEmpty()


def test_outage_safe_load_carries_forward_entries_with_failed_requests(
    spark, awkward_dir
):
    reference = load_reference_with_failures(awkward_dir)
    expected = []
    for feed in FEEDS:
        assert reference.held[feed]
        expected += [
            (run_date, *reference.summary(feed, latest)[:3], "held", *[None] * 4)
            for run_date, latest in reference.held[feed]
        ]
        for version in reference.gained(feed):
            kind, name, item, rank, _, *plays = reference.summary(feed, version)
            outcome = "listed" if is_listed(version) else "left"
            fact_playcount = reference.fact_playcount(feed, version)
            expected.append(
                (
                    version["effective_date"],
                    kind,
                    name,
                    item,
                    outcome,
                    rank,
                    *plays,
                    fact_playcount,
                )
            )
    assert_same_rows(outage_safe_load(spark, awkward_dir), expected)
