"""Reports on tag chart changes between runs. ``snapshots`` always refers to cleaned artist snapshots."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartledger.functions.dates import RunCalendar
from chartledger.functions.numbers import gain_since_previous
from chartledger.model import ARTISTS
from chartledger.operators.ordering import top_n
from chartledger.operators.snapshots import history_window, with_presence

_ENTRY_KEY = ARTISTS.natural_key


def get_chart_for_date(snapshots: DataFrame, run_date: date) -> DataFrame:
    """Return the chart entries for a run date, with best rank, days on the chart and gains since last seen."""
    entry_window = history_window(*_ENTRY_KEY)
    entry_stats = snapshots.filter(F.col("stats_date") <= F.lit(run_date)).select(
        "stats_date",
        "tag",
        "name",
        "rank",
        "listeners",
        "playcount",
        F.min("rank").over(entry_window).alias("max_rank"),
        F.min("stats_date").over(entry_window).alias("first_seen"),
        F.count("*").over(entry_window).alias("days_on_chart"),
        gain_since_previous("listeners", entry_window).alias("new_listeners"),
        gain_since_previous("playcount", entry_window).alias("new_plays"),
    )
    return entry_stats.filter(F.col("stats_date") == F.lit(run_date)).drop("stats_date")


def filter_rank_range(
    snapshots: DataFrame, start_rank: int, end_rank: int
) -> DataFrame:
    """Return the entries of every chart ranked between ``start_rank`` and ``end_rank``, inclusive."""
    in_range = snapshots.filter(F.col("rank").between(start_rank, end_rank))
    return in_range.select(
        "stats_date", "tag", "name", "rank", "listeners", "playcount"
    )


def build_change_feed(snapshots: DataFrame, calendar: RunCalendar) -> DataFrame:
    """Classify each run's entries as ``new``, ``repeated``, ``returning`` or ``leaving``, with their previous rank."""
    entries = with_presence(snapshots, _ENTRY_KEY, calendar).withColumn(
        "last_rank", F.lag("rank").over(history_window(*_ENTRY_KEY))
    )
    change_type = (
        F.when(F.col("last_seen").isNull(), "new")
        .when(F.col("stayed"), "repeated")
        .otherwise("returning")
    )
    listing_event = F.struct(
        "stats_date", change_type.alias("change"), "rank", "last_seen", "last_rank"
    )
    exit_event = F.struct(
        F.col("leaves_on").alias("stats_date"),
        F.lit("leaving").alias("change"),
        F.lit(None).cast("int").alias("rank"),
        F.col("stats_date").alias("last_seen"),
        F.col("rank").alias("last_rank"),
    )
    events = entries.select(
        *_ENTRY_KEY, F.inline(F.array(listing_event, exit_event))
    ).filter(F.col("stats_date").isNotNull())
    return events.select(
        "stats_date", "tag", "name", "change", "rank", "last_seen", "last_rank"
    )


def turnover(snapshots: DataFrame, calendar: RunCalendar) -> DataFrame:
    """Compute turnover and the mean absolute rank change of retained artists, per tag and run after the first."""
    change_type = F.col("change")
    abs_rank_change = F.abs(F.col("rank").cast("long") - F.col("last_rank"))
    return (
        build_change_feed(snapshots, calendar)
        .filter(F.col("stats_date") > F.lit(calendar.first))
        .groupBy("stats_date", "tag")
        .agg(
            F.count_if(change_type == "repeated").alias("stayed"),
            F.count_if(change_type.isin("new", "returning")).alias("entered"),
            F.count_if(change_type == "leaving").alias("dropped"),
            (F.count_if(change_type != "repeated") / F.count("*")).alias("turnover"),
            F.avg(F.when(change_type == "repeated", abs_rank_change)).alias(
                "mean_rank_move"
            ),
        )
    )


def get_top_movers(snapshots: DataFrame, calendar: RunCalendar, n: int) -> DataFrame:
    """Return each chart's ``n`` largest rank gains and ``n`` largest rank drops since the previous run."""
    previous_rank = F.lag("rank").over(history_window(*_ENTRY_KEY))
    entries = with_presence(snapshots, _ENTRY_KEY, calendar).withColumn(
        "previous_rank", previous_rank
    )
    rank_change = F.col("previous_rank") - F.col("rank")
    moves = entries.filter(F.col("stayed") & (rank_change != 0)).withColumns(
        {
            "places": rank_change,
            "direction": F.when(rank_change > 0, "up").otherwise("down"),
        }
    )
    top_movers = top_n(
        moves,
        ["tag", "stats_date", "direction"],
        [F.abs("places").desc(), "rank", "name"],
        n,
    )
    return top_movers.select(
        "stats_date",
        "tag",
        "direction",
        "position",
        "name",
        "rank",
        "previous_rank",
        "places",
    )


def find_streaks(snapshots: DataFrame, calendar: RunCalendar) -> DataFrame:
    """Find streaks of consecutive runs per artist and chart. Unlike the appearance counter, they reset after a gap."""
    missed_runs = calendar.number("stats_date") - F.row_number().over(
        history_window(*_ENTRY_KEY)
    )
    return (
        snapshots.withColumn("missed_runs", missed_runs)
        .groupBy("tag", "name", "missed_runs")
        .agg(
            F.min("stats_date").alias("start_date"),
            F.max("stats_date").alias("end_date"),
            F.count("*").alias("runs"),
            F.min("rank").alias("best_rank"),
            (
                F.max_by("playcount", "stats_date")
                - F.min_by("playcount", "stats_date")
            ).alias("plays_gained"),
            (F.max("stats_date") == F.lit(calendar.last)).alias("ongoing"),
        )
        .drop("missed_runs")
    )


def compute_cohort_retention(snapshots: DataFrame, calendar: RunCalendar) -> DataFrame:
    """Count, per first-seen cohort and run, the entries that are ``present`` and those that never missed a run."""
    entry_window = history_window(*_ENTRY_KEY)
    cohort_entries = snapshots.select(
        "stats_date",
        F.min("stats_date").over(entry_window).alias("cohort_date"),
        F.count("*").over(entry_window).alias("seen"),
    ).withColumn("age", calendar.number("stats_date") - calendar.number("cohort_date"))
    counts = cohort_entries.groupBy("cohort_date", "age").agg(
        F.count("*").alias("present"),
        F.count_if(F.col("seen") == F.col("age") + 1).alias("unbroken"),
    )
    # Expand each row up to the next observed age, so runs with no cohort members present are filled with zeros.
    cohort_window = Window.partitionBy("cohort_date").orderBy("age")
    end_age = F.coalesce(
        F.lead("age").over(cohort_window) - 1,
        len(calendar.days) - calendar.number("cohort_date"),
    )
    age_ranges = counts.withColumns(
        {"cohort_size": F.first("present").over(cohort_window), "until": end_age}
    )
    gap_filled = age_ranges.withColumnRenamed("age", "counted").withColumn(
        "age", F.explode(F.sequence("counted", "until"))
    )
    is_observed = F.col("age") == F.col("counted")
    count_columns = (
        F.when(is_observed, F.col(name)).otherwise(0).alias(name)
        for name in ("present", "unbroken")
    )
    return gap_filled.select(
        "cohort_date", "age", "cohort_size", *count_columns
    ).withColumn("retention", F.col("present") / F.col("cohort_size"))
