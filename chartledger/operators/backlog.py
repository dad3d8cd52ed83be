"""SCD Type 2 versioning for one or more days at once, with minimal shuffling.

The rules and ids match :mod:`chartledger.operators.versioning`. Each entry is shuffled as one row holding arrays of
its readings, so its key is not repeated for every day. These rows are range-partitioned by the version key, and each
partition derives and numbers its own versions. One count per partition and date then converts those numbers to global
ids, so the new versions are never shuffled. Stored versions that may need closing are shuffled once to the same
partitions, where they are aggregated and closed.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartledger.functions.dates import RunCalendar
from chartledger.functions.rows import any_null, union_by_name
from chartledger.model import CURRENT, Feed
from chartledger.operators import versioning
from chartledger.operators.ordering import extract_partition_id
from chartledger.operators.snapshots import deduplication_order
from chartledger.runtime.parallelism import (
    combine_within_partitions,
    skew_join,
    estimate_partition_count,
)
from chartledger.runtime.scratch import materialize


def build_positioned_versions(
    feed: Feed,
    stored: DataFrame,
    staging: DataFrame,
    artist_registry: DataFrame,
    reserved_ids: DataFrame,
    calendar: RunCalendar,
    full_history: bool = False,
) -> DataFrame:
    """Build the new versions for the staged runs, plus baseline rows, which have a null ``effective_date``.

    ``place`` numbers the rows of each partition by date and key. A key that needs a new durable id gets ``arrived_on``,
    its first-seen date, and ``arrival``, which numbers those keys in the same way. A baseline row holds its key's
    stored ``versions``. With ``full_history`` it holds only the open ones, as closed versions make up most of the data.
    """
    key = list(feed.version_key)
    versions = stored.filter(_needs_full_row(feed, full_history))
    entries = _group_readings_by_entry(feed, staging)
    if full_history:
        versions = union_by_name([versions, _get_closed_version_ids(feed, stored)])
    if feed.is_child:
        entries = skew_join(
            entries,
            artist_registry.withColumnRenamed("artist_name", "artist"),
            "artist",
        )
        entries = entries.drop("artist").withColumnRenamed("name", feed.item)
        combined = union_by_name(
            [
                versions,
                entries,
                reserved_ids.withColumnRenamed(feed.entity_id, "reserved"),
            ]
        )
    else:
        combined = union_by_name(
            [versions, entries.withColumnsRenamed(dict(zip(feed.natural_key, key)))]
        )
        registered_ids = artist_registry.select(
            *feed.entity_key, F.col(feed.entity_id).alias("registered")
        )
        combined = skew_join(combined, registered_ids, feed.entity_key, "left")
        combined = combined.withColumns(
            {
                "known_from": F.lit(None).cast("date"),
                "reserved": F.lit(None).cast("long"),
            }
        )
    partitioned = _reduce_to_baseline_rows(
        feed,
        combined.repartitionByRange(estimate_partition_count(stored, staging), *key),
        full_history,
    )
    timeline = _with_arrivals(
        feed,
        versioning.with_timeline_columns(
            feed, _deduplicate_readings(feed, partitioned), calendar
        ),
    )
    is_new_version = F.col("effective_date").isNotNull()
    has_id = F.coalesce(feed.entity_id, "arrival").isNotNull()
    candidates = versioning.build_candidate_versions(feed, timeline).filter(
        F.when(is_new_version, has_id).otherwise(F.col("is_active"))
    )
    identity_columns = [*key, feed.entity_id]
    columns = feed.dimension_schema.names[1:]
    values = (
        F.when(is_new_version, F.col(name)).alias(name)
        for name in columns
        if name not in identity_columns
    )
    closes_on = F.when(~is_new_version, versioning.first_new_version_date()).alias(
        "closes_on"
    )
    candidates = candidates.select(
        *identity_columns,
        *values,
        "versions",
        "id_holder",
        closes_on,
        "arrived_on",
        "arrival",
    )
    positioned = candidates.sortWithinPartitions("effective_date", *key).withColumn(
        "place", F.monotonically_increasing_id()
    )
    # Versions of the same key are similar, so sorting by key improves compression.
    return materialize(
        positioned.sortWithinPartitions(*key, "effective_date"), compact=True
    )


def extract_baseline_rows(positioned: DataFrame) -> DataFrame:
    """Return the baseline rows from :func:`build_positioned_versions` in timeline format."""
    return positioned.filter(F.col("effective_date").isNull()).withColumnRenamed(
        "effective_date", "stats_date"
    )


def carried_versions(
    feed: Feed, stored: DataFrame, positioned: DataFrame, full_history: bool = False
) -> DataFrame:
    """Return all stored versions, closing those superseded in the output of :func:`build_positioned_versions`.

    ``is_live`` flags the versions needed by the next merge.
    """
    baselines = extract_baseline_rows(positioned)
    unchanged = stored.filter(~_needs_full_row(feed, full_history))
    baseline_versions = baselines.select(
        *feed.version_key, "id_holder", "closes_on", F.inline("versions")
    )
    if full_history:
        id_holders = baselines.filter(
            F.col("closes_on").isNull()
            & ~F.array_contains("versions.id", F.col("id_holder"))
        )
        unchanged = versioning.mark_live(
            unchanged, id_holders.select(F.col("id_holder").alias("id")).distinct()
        )
    else:
        unchanged = unchanged.withColumn("is_live", F.lit(False))
    return versioning.close_versions(feed, baseline_versions).unionByName(unchanged)


def numbered_gain(
    feed: Feed,
    positioned: DataFrame,
    calendar: RunCalendar,
    last_id: int,
    last_entity_id: int,
) -> versioning.NewVersions:
    """Assign global ids to the new versions from :func:`build_positioned_versions`.

    The resulting rows follow the dimension schema, with open versions flagged ``is_live``.
    """
    new_versions = positioned.filter(F.col("effective_date").isNotNull())
    entity_position = F.when(
        F.col("arrived_on") == F.col("effective_date"), F.col("arrival")
    )
    num_days = len(calendar.days)

    def partition_day_index(date_col: str) -> Column:
        return extract_partition_id("place") * num_days + calendar.number(date_col) - 1

    ranges = new_versions.groupBy(partition_day_index("effective_date")).agg(
        F.min("place"), F.count("*"), F.min(entity_position), F.count(entity_position)
    )
    ranges = sorted(ranges.collect(), key=lambda row: (row[0] % num_days, row[0]))
    id_offsets, entity_id_offsets = (
        [0] * (1 + max((row[0] for row in ranges), default=0)) for _ in range(2)
    )
    for (
        index,
        first_position,
        version_count,
        first_entity_position,
        entity_count,
    ) in ranges:
        id_offsets[index], entity_id_offsets[index] = (
            last_id + 1 - first_position,
            last_entity_id + 1 - (first_entity_position or 0),
        )
        last_id = last_id + version_count
        last_entity_id = last_entity_id + entity_count

    def to_global_id(position_col: str, date_col: str, offsets: list[int]) -> Column:
        return F.col(position_col) + F.get(
            F.from_json(F.lit(json.dumps(offsets)), "ARRAY<BIGINT>"),
            partition_day_index(date_col),
        )

    ids = {
        "id": to_global_id("place", "effective_date", id_offsets),
        feed.entity_id: F.coalesce(
            feed.entity_id, to_global_id("arrival", "arrived_on", entity_id_offsets)
        ),
    }
    dimension_rows = new_versions.withColumns(ids).select(*feed.dimension_schema.names)
    return versioning.NewVersions(
        dimension_rows.withColumn("is_live", F.col("last_known") == CURRENT),
        last_id,
        last_entity_id,
    )


def _needs_full_row(feed: Feed, full_history: bool) -> Column:
    """Return whether a stored version must be shuffled to its key's partition with all its columns."""
    has_key = ~any_null(feed.version_key)
    return (
        has_key & F.col("last_known").eqNullSafe(CURRENT) if full_history else has_key
    )


def _get_closed_version_ids(feed: Feed, stored: DataFrame) -> DataFrame:
    """Return the key and ids of closed versions that may have a smaller durable id than their key's open versions."""
    candidates = stored.withColumn("closed", ~F.col("last_known").eqNullSafe(CURRENT))
    sort_columns = [feed.entity_id, "closed", "id"]
    candidates = combine_within_partitions(
        candidates.select(*feed.version_key, *sort_columns).dropna(), feed.version_key
    )
    min_ids = candidates.select(
        *feed.version_key, F.array_min(F.arrays_zip(*sort_columns)).alias("best")
    )
    return min_ids.select(*feed.version_key, "best.*").filter("closed").drop("closed")


def _group_readings_by_entry(feed: Feed, staging: DataFrame) -> DataFrame:
    """Collect each entry's distinct ``readings`` into one array per field. An entry may have one row per task."""
    fields = ["stats_date", *feed.measures]
    entries = combine_within_partitions(
        staging.dropna().select(*feed.natural_key, *fields), feed.natural_key
    )
    return entries.select(*feed.natural_key, F.struct(fields).alias("readings"))


def _reduce_to_baseline_rows(
    feed: Feed, partitioned: DataFrame, full_history: bool
) -> DataFrame:
    """Aggregate each key's stored versions into one baseline row within its partition.

    Staged entries and reserved ids remain separate rows.
    """
    version = F.struct(
        [name for name in feed.dimension_schema.names if name not in feed.version_key]
    )
    is_stored = F.col("readings").isNull() & F.col("reserved").isNull()
    id_priority = F.struct(feed.entity_id, ~F.col("last_known").eqNullSafe(CURRENT))
    aggregated = partitioned.groupBy(
        *feed.version_key, "known_from", "reserved", "readings"
    ).agg(
        F.min(feed.entity_id if feed.is_child else "registered").alias(feed.entity_id),
        F.min_by("id", F.when(F.col(feed.entity_id).isNotNull(), id_priority)).alias(
            "id_holder"
        ),
        *versioning.latest_open_values(feed, partitioned),
        F.collect_list(
            F.when(is_stored & _needs_full_row(feed, full_history), version)
        ).alias("versions"),
    )
    return aggregated.withColumn("versions", F.when(is_stored, F.col("versions")))


def _deduplicate_readings(feed: Feed, partitioned: DataFrame) -> DataFrame:
    """Keep the baseline rows and the preferred reading per key and day, dropping days before the artist is known."""
    df = partitioned.select(
        "*", F.posexplode_outer("readings.stats_date").alias("reading", "stats_date")
    )
    stats_date, values = F.col("stats_date"), {
        name: F.get(f"readings.{name}", "reading") for name in feed.measures
    }
    values |= {
        counter: F.coalesce(values[counter], counter) for counter in feed.counters
    }
    df = df.withColumns(values).drop("readings", "reading")
    df = df.filter(F.coalesce(stats_date >= F.col("known_from"), F.lit(True))).drop(
        "known_from"
    )
    dedup_window = Window.partitionBy(*feed.version_key).orderBy(
        stats_date, *deduplication_order(feed)
    )
    is_first_of_day = ~stats_date.eqNullSafe(F.lag(stats_date).over(dedup_window))
    dedup_columns = {
        "kept": F.when(stats_date.isNull(), F.col("reserved").isNull()).otherwise(
            is_first_of_day
        ),
        "reserved": F.min("reserved").over(
            dedup_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    }
    return df.withColumns(dedup_columns).filter("kept").drop("kept")


def _with_arrivals(feed: Feed, timeline: DataFrame) -> DataFrame:
    """Fill missing durable ids from reserved ids, or else set ``arrived_on`` and ``arrival`` for later id assignment."""
    if not feed.is_child:
        return timeline.withColumns(
            {
                "arrived_on": F.lit(None).cast("date"),
                "arrival": F.lit(None).cast("long"),
            }
        )
    is_new = (F.col("change") == "new") & F.col(feed.entity_id).isNull()
    timeline = timeline.withColumn(
        "arrived_on", F.when(is_new & F.col("reserved").isNull(), F.col("stats_date"))
    )
    timeline = timeline.sortWithinPartitions("arrived_on", *feed.version_key)
    timeline = timeline.withColumn("turn", F.monotonically_increasing_id())
    key_window = Window.partitionBy(*feed.version_key)
    id_columns = {
        feed.entity_id: F.coalesce(
            feed.entity_id, F.min(F.when(is_new, F.col("reserved"))).over(key_window)
        ),
        "arrived_on": F.min("arrived_on").over(key_window),
        "arrival": F.min(F.when(F.col("arrived_on").isNotNull(), F.col("turn"))).over(
            key_window
        ),
    }
    return timeline.withColumns(id_columns)
