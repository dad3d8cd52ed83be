"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chartledger.model import CHILD_FEEDS, FEEDS, RESPONSE_SCHEMA, SNAPSHOT_FILE_SCHEMA

TABLE_SCHEMAS = {
    "api_responses": RESPONSE_SCHEMA,
    "snapshot_files": SNAPSHOT_FILE_SCHEMA,
    **{feed.staging_table: feed.staging_schema for feed in FEEDS},
    **{f"prior_{feed.dimension_table}": feed.dimension_schema for feed in FEEDS},
    **{f"prior_{feed.fact_table}": feed.fact_schema for feed in CHILD_FEEDS},
    **{f"corrected_{feed.kind}s_daily": feed.staging_schema for feed in FEEDS},
}


def day(day_number: int) -> date:
    return date(2025, 3, 1) + timedelta(days=day_number - 1)


def make_timestamp(offset_seconds: float, run_date: date = day(1)) -> datetime:
    return datetime(
        run_date.year, run_date.month, run_date.day, 16, tzinfo=timezone.utc
    ) + timedelta(seconds=offset_seconds)


def make_arrow_table(schema: StructType, rows: Iterable[tuple | dict]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple | dict]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(data_dir: Path, tables: Mapping[str, list]) -> str:
    """Write each input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            conn.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(query).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return rows as tuples, sorted by non-float values first and using floats only to break ties."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))

    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            (value is None, 0 if isinstance(value, float) else value) for value in row
        ]
        return non_float_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, result), key=sort_key)


def assert_same_rows(actual, expected) -> None:
    def values_match(left, right) -> bool:
        both_floats = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
            if both_floats
            else left == right
        )

    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def make_chart_body(*names: str | None) -> str:
    return json.dumps(
        {
            "topartists": {
                "artist": [{"name": name, "url": "", "mbid": ""} for name in names]
            }
        }
    )


def make_artist_body(name: str | None, listeners="1", playcount="2") -> str:
    return json.dumps(
        {
            "artist": {
                "name": name,
                "stats": {"listeners": listeners, "playcount": playcount},
            }
        }
    )


def track(name: str | None, rank="1", playcount="20", listeners="10") -> dict:
    return {
        "name": name,
        "playcount": playcount,
        "listeners": listeners,
        "@attr": {"rank": rank},
    }


def make_tracks_body(*tracks) -> str:
    return json.dumps({"toptracks": {"track": tracks}})


def make_albums_body(*albums) -> str:
    return json.dumps({"topalbums": {"album": albums}})


def make_response_rows(
    responses: Iterable[tuple[str, str, str | None]],
    run_date: date = day(1),
    first_id: int = 1,
) -> list[tuple]:
    """Build landing zone rows from (method, lookup key, body) tuples given in arrival order."""
    return [
        (response_id, run_date, method, key, make_timestamp(0, run_date), body, None)
        for response_id, (method, key, body) in enumerate(responses, start=first_id)
    ]
