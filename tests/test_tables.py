from pathlib import Path

import pytest

from chartledger.errors import UnmanagedFolderError
from chartledger.model import ALBUMS
from chartledger.runtime.scratch import materialize, scratch_scope, get_scratch_root
from chartledger.runtime.session import run_concurrently
from chartledger.sources.tables import DatePartitionedTable
from tests.support import day, make_df, collect_sorted_rows

ALBUM_ROWS = [
    (" a'\"\U0001d11e ", 2**63 - 1, day(1), "X"),
    (None, None, day(1), "X"),
    (None, None, day(1), "X"),
    ("b" * 40_000, 2, day(2), "Y"),
]
BOTH_DAYS = [day(1), day(2)]


@pytest.fixture
def albums(spark):
    return make_df(spark, ALBUMS.staging_schema, ALBUM_ROWS)


def test_missing_table_reads_as_empty(warehouse):
    df = warehouse.staging(ALBUMS).read()
    assert df.isEmpty() and df.schema == ALBUMS.staging_schema


def test_replace_overwrites_only_target_partitions_even_with_empty_input(
    warehouse, albums
):
    table = warehouse.staging(ALBUMS)
    table.replace(albums, BOTH_DAYS)
    table.replace(albums.select(*reversed(albums.columns)), [day(1)])
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(ALBUM_ROWS)
    table.replace(albums.limit(0), [day(1)])
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(table.read([day(2)]))
        == ALBUM_ROWS[3:]
    )


def test_replace_rejects_unmanaged_directory_and_preserves_its_data(
    spark, albums, tmp_path
):
    albums.write.parquet(str(tmp_path / "theirs"), partitionBy="stats_date")
    with pytest.raises(UnmanagedFolderError):
        DatePartitionedTable(spark, str(tmp_path / "theirs")).replace(
            albums.limit(0), BOTH_DAYS
        )
    assert spark.read.parquet(str(tmp_path / "theirs")).count() == len(ALBUM_ROWS)


def test_materialized_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(
    spark, albums
):
    unscoped_df = materialize(albums)
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, [lambda: materialize(albums)])
        assert collect_sorted_rows(scoped_df) == collect_sorted_rows(ALBUM_ROWS)
    unscoped_path, scoped_path = (
        Path(df.inputFiles()[0].removeprefix("file://"))
        for df in (unscoped_df, scoped_df)
    )
    assert get_scratch_root(spark) == spark.conf.get("spark.checkpoint.dir")
    assert unscoped_path.is_relative_to(
        get_scratch_root(spark)
    ) and scoped_path.is_relative_to(get_scratch_root(spark))
    assert unscoped_path.exists() and not scoped_path.exists()
