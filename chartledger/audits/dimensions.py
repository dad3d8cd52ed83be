"""Integrity checks for SCD Type 2 dimensions, and reconciliation of facts against them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartledger.functions.dates import RunCalendar
from chartledger.functions.rows import any_null, union_by_name
from chartledger.model import ARTISTS, CURRENT, Feed
from chartledger.operators.keys import get_stored_ids
from chartledger.operators.stored_history import with_adjacent_versions
from chartledger.operators.versioning import is_listed
from chartledger.runtime.parallelism import skew_join


def find_rule_violations(dimensions: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return one row (``kind``, ``id``, ``rule``) per version and violated rule, or no rows if all checks pass."""
    artist_ids = dimensions[ARTISTS].select("artist_id").distinct()
    return union_by_name(
        _find_feed_rule_violations(feed, versions, artist_ids)
        for feed, versions in dimensions.items()
    )


def find_unreconciled_facts(
    feed: Feed, facts: DataFrame, versions: DataFrame
) -> DataFrame:
    """Return each date and id pair where track or album facts do not match the latest version valid on that date.

    ``problem`` is the first match among ``no_version``, ``not_listed`` (the version records an absence), ``no_fact``
    (on a run date of the dimension), ``values_differ`` and ``repeated``. Versions are exploded by date and both sides
    are aggregated to one row per join key, which turns the range join into a one-to-one equi-join.
    """
    dimension_calendar = RunCalendar.of(versions, "effective_date")
    full_calendar = RunCalendar(
        tuple(sorted({*dimension_calendar.days, *RunCalendar.of(facts).days}))
    )
    join_keys = ["stats_date", "artist_id", feed.entity_id]
    measures = F.struct(*feed.measures)
    daily_versions = versions.withColumns(
        {
            "stats_date": F.explode(full_calendar.while_valid()),
            "listed": is_listed(feed),
        }
    )
    latest_versions = (
        daily_versions.withColumnRenamed("current_rank", "rank")
        .groupBy(join_keys)
        .agg(
            F.expr("max(id) AS version_id"),
            *(F.max_by(c, "id").alias(c) for c in ("listed", *feed.measures)),
        )
    )
    min_max_aggs = F.min(measures).alias("low"), F.max(measures).alias("high")
    fact_stats = facts.groupBy(join_keys).agg(F.count("*").alias("rows"), *min_max_aggs)
    problem = (
        F.when(
            F.col("rows").isNull(),
            F.when(
                F.col("listed") & (dimension_calendar.number("stats_date") > 0),
                "no_fact",
            ),
        )
        .when(F.col("version_id").isNull(), "no_version")
        .when(~F.col("listed"), "not_listed")
        .when((F.col("low") != measures) | (F.col("high") != measures), "values_differ")
        .when(F.col("rows") > 1, "repeated")
    )
    compared = fact_stats.join(latest_versions, join_keys, "full").withColumns(
        {"kind": F.lit(feed.kind), "problem": problem}
    )
    return compared.dropna(subset="problem").selectExpr(
        "kind",
        *join_keys[:2],
        f"{feed.entity_id} AS item_id",
        "problem",
        "version_id",
        "zeroifnull(rows) AS fact_rows",
    )


def _find_feed_rule_violations(
    feed: Feed, versions: DataFrame, artist_ids: DataFrame
) -> DataFrame:
    next_effective_date = F.col("next.effective_date")
    expiration_date = F.col("expiration_date")
    is_current = F.col("last_known") == CURRENT
    plays = F.zeroifnull("playcount")
    rules = {
        "overlap": expiration_date > next_effective_date,
        "gap": expiration_date < next_effective_date,
        "stale_current": is_current & next_effective_date.isNotNull(),
        "no_current": ~is_current & next_effective_date.isNull(),
        "empty_interval": expiration_date <= F.col("effective_date"),
        "bad_delta": F.zeroifnull("new_plays")
        != plays - F.zeroifnull("previous.playcount"),
    }
    compared_columns = ["effective_date", "playcount"]
    if feed.ranked:
        compared_columns.append("max_rank")
        rules["best_rank_worse"] = F.col("max_rank") > F.col("previous.max_rank")
    id_rules = {"second_id": F.col(feed.entity_id) != F.col("smallest_id")}
    min_ids = get_stored_ids(feed, versions).withColumnRenamed(
        feed.entity_id, "smallest_id"
    )
    if feed.is_child:
        min_ids = skew_join(
            min_ids,
            artist_ids.withColumn("has_parent", F.lit(True)),
            "artist_id",
            "left",
        )
        id_rules["no_parent"] = F.col("has_parent").isNull()
    violations = (
        with_adjacent_versions(
            versions.dropna(subset=list(feed.version_key)),
            feed.version_key,
            compared_columns,
        )
        .withColumns(rules)
        .transform(skew_join, min_ids, feed.entity_key)
        .withColumns(id_rules)
        .unpivot("id", [*rules, *id_rules], "rule", "is_broken")
        .filter("is_broken")
    )
    null_key_violations = versions.filter(any_null(feed.version_key)).select(
        "id", F.lit("no_name").alias("rule")
    )
    return union_by_name([violations, null_key_violations]).select(
        F.lit(feed.kind).alias("kind"), "id", "rule"
    )
