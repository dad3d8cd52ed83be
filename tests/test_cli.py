from chartledger.cli import API_KEY_ENV_VAR, main
from chartledger.model import ARTISTS, FEEDS, RESPONSE_SCHEMA
from chartledger.sources.landing import Landing
from chartledger.sources.warehouse import Warehouse
from chartledger.streaming.responses import overdue_lookups
from tests.support import (
    make_artist_body,
    assert_same_rows,
    make_chart_body,
    day,
    make_df,
    make_response_rows,
    collect_sorted_rows,
    track,
    make_tracks_body,
)


def run(*args) -> int:
    return main([str(arg) for arg in args])


def test_load_backup_restore_and_rebuild(spark, warehouse, tmp_path):
    landing = Landing(spark, str(tmp_path / "landing"))
    backup_dir = tmp_path / "vault"
    restore_dir = tmp_path / "second"
    responses = [
        ("tag.getTopArtists", "doom", make_chart_body("A")),
        ("artist.getinfo", "A", make_artist_body("A")),
        ("artist.gettoptracks", "A", make_tracks_body(track("Song"))),
    ]
    landing.responses.append(
        make_df(
            spark,
            RESPONSE_SCHEMA,
            make_response_rows(responses) + make_response_rows(responses, day(2), 4),
        )
    )
    load_args = [
        "load",
        "--warehouse",
        warehouse.root,
        "--landing",
        landing.root,
        "--date",
    ]

    assert run(*load_args, day(2), "--allow-failures") == 1
    landing.mark_complete(day(1))
    landing.mark_complete(day(2))
    assert run(*load_args, day(2)) == 1 and warehouse.latest().number == 0
    assert (
        run(*load_args, day(2), "--strict", "--allow-failures")
        == run(*load_args, day(2))
        == 0
    )
    assert run(*load_args, day(1), "--allow-failures") == run(*load_args, day(3)) == 1
    assert run("audit", "--warehouse", warehouse.root) == 0

    assert run("backup", "--warehouse", warehouse.root, "--vault", backup_dir) == 0
    assert (
        run("restore", "--warehouse", restore_dir, "--vault", backup_dir)
        == run("rebuild", "--warehouse", restore_dir)
        == 0
    )
    for feed in FEEDS:
        assert_same_rows(
            Warehouse(spark, str(restore_dir)).latest().dimension(feed),
            warehouse.latest().dimension(feed),
        )

    query = "SELECT track_name, f.playcount FROM fact_tracks f JOIN dim_tracks USING (track_id)"
    assert (
        run("sql", "--warehouse", restore_dir, "--output", tmp_path / "result", query)
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "result"))) == [
        ("Song", 20)
    ]


def test_follow_skips_update_on_failed_lookup_and_rollback_reverts_load(
    spark, warehouse, tmp_path
):
    landing = Landing(spark, str(tmp_path / "landing"))
    chart_response = ("tag.getTopArtists", "doom", make_chart_body("A", "B"))
    artist_responses = [
        ("artist.getinfo", name, make_artist_body(name)) for name in "AB"
    ]
    for day_number, responses in enumerate(
        [artist_responses, artist_responses[:1]], start=1
    ):
        rows = make_response_rows(
            [chart_response, *responses], day(day_number), 10 * day_number
        )
        landing.responses.append(make_df(spark, RESPONSE_SCHEMA, rows))
        landing.mark_complete(day(day_number))

    def get_current_versions() -> list[tuple]:
        current_df = warehouse.latest().dimension(ARTISTS).filter("last_known = 'Yes'")
        return collect_sorted_rows(
            current_df.select("artist_name", "current_rank", "effective_date")
        )

    assert run("follow", "--warehouse", warehouse.root, "--landing", landing.root) == 0
    assert get_current_versions() == [("A", 1, day(2)), ("B", 2, day(1))]
    assert run("roll-back", "--warehouse", warehouse.root, "--date", day(1)) == 0
    assert get_current_versions() == [("A", 1, day(1)), ("B", 2, day(1))]


def test_watch_records_overdue_lookups(spark, warehouse, tmp_path):
    landing = Landing(spark, str(tmp_path / "landing"))
    watch_args = ["watch", "--warehouse", warehouse.root, "--landing", landing.root]
    assert run(*watch_args) == 1
    responses = [
        ("tag.getTopArtists", "doom", make_chart_body("A", "B")),
        ("artist.getinfo", "A", make_artist_body("A")),
    ]
    landing.responses.append(
        make_df(spark, RESPONSE_SCHEMA, make_response_rows(responses))
    )
    assert run(*watch_args) == 0
    assert collect_sorted_rows(
        overdue_lookups(warehouse).read().drop("fetched_at")
    ) == [(1, 2, day(1), "doom", "B")]


def test_audit_fails_on_invalid_dimensions(warehouse, awkward_dir, caplog):
    assert run("audit", "--warehouse", warehouse.root, "--inherit", awkward_dir) == 1
    assert "album stale_current" in caplog.text


def test_runs_query_by_name(spark, awkward_dir, capsys):
    assert run("query", "charts.current_chart", awkward_dir) == 0
    assert "days_on_chart" in capsys.readouterr().out
    assert run("query", "charts.unheard_of", awkward_dir) == 1


def test_fetch_requires_api_key(spark, tmp_path, monkeypatch):
    monkeypatch.delenv(API_KEY_ENV_VAR, raising=False)
    assert (
        run(
            "fetch",
            "--landing",
            tmp_path,
            "--date",
            day(1),
            "--endpoint",
            "https://charts.invalid/",
        )
        == 1
    )
