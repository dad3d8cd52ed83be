"""Test each stream with out-of-order input batches, a restart after each, and one failure between write and commit."""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from chartledger.model import ALBUMS, ARTISTS, CHART_METHOD, RESPONSE_SCHEMA, TRACKS
from chartledger.queries import streams_sql
from chartledger.sources.dataset import Dataset
from chartledger.sources.landing import Landing
from chartledger.sources.warehouse import Warehouse
from chartledger.streaming import responses, running, staging
from chartledger.streaming.loading import load_completed_days
from chartledger.streaming.upserts import UpsertTable
from tests.awkward_tables import LANDED_DAYS
from tests.day_by_day import ReferenceWarehouse, build_staging_from_responses
from tests.support import (
    TABLE_SCHEMAS,
    make_arrow_table,
    make_artist_body,
    assert_same_rows,
    make_chart_body,
    make_df,
    read_table,
    make_response_rows,
    collect_sorted_rows,
    run_sql,
)

STREAMS = {
    "flatten": (
        "api_responses",
        lambda warehouse, dataset: responses.flatten_lists(
            warehouse, TRACKS, dataset.response_stream()
        ),
        streams_sql.STREAM_TRACK_FLATTEN,
    ),
    "health": (
        "api_responses",
        lambda warehouse, dataset: responses.monitor_fetch_health(
            warehouse, dataset.response_stream()
        ),
        streams_sql.STREAM_FETCH_HEALTH,
    ),
    "overdue": (
        "api_responses",
        lambda warehouse, dataset: responses.monitor_overdue_lookups(
            warehouse, dataset.response_stream()
        ),
        streams_sql.STREAM_OVERDUE_LOOKUPS,
    ),
    "state": (
        TRACKS.staging_table,
        lambda warehouse, dataset: staging.upsert_track_state(
            warehouse, dataset.staging_stream(TRACKS)
        ),
        streams_sql.STREAM_TRACK_STATE,
    ),
    "dedup": (
        ALBUMS.staging_table,
        lambda warehouse, dataset: staging.deduplicate_staging(
            warehouse, ALBUMS, dataset.staging_stream(ALBUMS)
        ),
        streams_sql.STREAM_STAGING_DEDUP,
    ),
}


def drain_without_committing(warehouse, name, stream, process_batch, **options):
    def process_batch_and_fail(batch_df, batch_id):
        process_batch(batch_df, batch_id)
        raise OSError("lost before the batch was committed")

    running.drain(warehouse, name, stream, process_batch_and_fail, **options)


@pytest.mark.parametrize("name", STREAMS)
def test_output_is_unaffected_by_arrival_order_restarts_and_replays(
    spark, warehouse, awkward_dir, tmp_path, monkeypatch, name
):
    table_name, run_stream, reference_sql = STREAMS[name]
    rows = read_table(awkward_dir, table_name)
    source_dataset = Dataset(spark, str(tmp_path))
    Random(0).shuffle(rows)
    table_dir = tmp_path / f"{table_name}.parquet"
    table_dir.mkdir()

    for part in range(3):
        pq.write_table(
            make_arrow_table(TABLE_SCHEMAS[table_name], rows[part::3]),
            table_dir / f"{part}.parquet",
        )
        if part == 1:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="lost before"
            ):
                patch.setattr(responses, "drain", drain_without_committing)
                patch.setattr(staging, "drain", drain_without_committing)
                run_stream(warehouse, source_dataset)
        else:
            output_table = run_stream(warehouse, source_dataset)
    assert_same_rows(
        output_table.read().drop("fetched_at"), run_sql(awkward_dir, reference_sql)
    )


def test_loads_only_completed_days_exactly_once(
    spark, warehouse, awkward_dir, tmp_path
):
    dataset = Dataset(spark, awkward_dir)
    landing = Landing(spark, str(tmp_path / "landing"))
    seeded_warehouse = Warehouse(spark, warehouse.root, dataset.all_dimensions())
    landing.responses.append(dataset.responses())

    def mark_complete_and_load(days):
        for completed_day in days:
            landing.mark_complete(completed_day)
        return load_completed_days(seeded_warehouse, landing)

    assert mark_complete_and_load([]).number == 0
    assert mark_complete_and_load(LANDED_DAYS[:1]).loaded_days(TRACKS) == (
        LANDED_DAYS[0],
    )
    snapshot = mark_complete_and_load(LANDED_DAYS)
    assert mark_complete_and_load(LANDED_DAYS[:2]).number == snapshot.number == 2

    ReferenceWarehouse(awkward_dir).load(
        build_staging_from_responses(awkward_dir)
    ).assert_equals(snapshot)


def test_incremental_batch_writes_only_changed_overdue_lookups(
    spark, warehouse, tmp_path
):
    landing = Landing(spark, str(tmp_path / "landing"))
    batches = [
        (CHART_METHOD, "doom", make_chart_body(*"ABC")),
        (ARTISTS.method, "B", make_artist_body("B")),
    ]
    for row in make_response_rows(batches):
        landing.responses.append(make_df(spark, RESPONSE_SCHEMA, [row]))
        overdue_table = responses.monitor_overdue_lookups(
            warehouse, landing.response_stream()
        )
    assert collect_sorted_rows(overdue_table.read().select("name")) == [("A",), ("C",)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{overdue_table.path}/batch=1").select("name", "cleared")
    ) == [("B", True)]


def test_upsert_table_reads_from_latest_compaction_and_skips_uncommitted_batch(
    spark, tmp_path
):
    def make_key_value_df(*pairs):
        return make_df(spark, "key STRING, value INT", pairs)

    table = UpsertTable(
        spark, str(tmp_path), make_key_value_df().schema, ["key"], fold_every=2
    )
    assert table.read().isEmpty()
    for batch_id, updates in enumerate(
        [[("a", 0), ("b", 0)], [("a", 1)], [("c", 2)], [("c", None)]]
    ):
        table.upsert(make_key_value_df(*updates), batch_id)
    make_key_value_df(("a", 4)).write.parquet(str(tmp_path / "batch=4"))

    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 0), ("c", None)]
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "batch=2",
        "batch=3",
    }
