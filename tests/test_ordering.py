from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from chartledger.operators.ordering import number_rows, with_running_total
from chartledger.runtime.session import overriding
from tests.support import make_df, collect_sorted_rows


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Disable AQE coalescing, which would merge these small tables into one partition and hide cross-partition bugs."""
    with overriding(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield


@pytest.mark.parametrize("partitions", [1, 23])
def test_row_numbers_follow_code_point_order_regardless_of_partitioning(
    spark, partitions
):
    names = [
        f"{prefix}{n}" for prefix in ("a", "B", "Ａ", "\U0001d11e") for n in range(250)
    ]
    Random(partitions).shuffle(names)
    with overriding(spark, "spark.sql.shuffle.partitions", partitions):
        numbered = number_rows(
            make_df(spark, "name STRING", [(name,) for name in names]),
            ["name"],
            "id",
            after=2**40,
        )
    assert collect_sorted_rows(numbered.rows.select("id", "name")) == list(
        enumerate(sorted(names), start=2**40 + 1)
    )
    assert numbered.last == 2**40 + len(names)


def test_numbering_empty_input_does_not_advance_sequence(spark):
    numbered = number_rows(make_df(spark, "name STRING", []), ["name"], "id", after=-1)
    assert numbered.last == -1 and numbered.rows.isEmpty()


def test_running_totals_carry_across_partitions_of_skewed_group(spark):
    rng = Random(0)
    rows = [
        (rng.choice(["huge"] * 20 + list("abxyz")), position, rng.randrange(-5, 100))
        for position in range(2000)
    ]
    totals, prefix_sums = Counter(), {}
    for group, position, amount in reversed(rows):
        prefix_sums[position] = totals[group]
        totals[group] += amount

    amounts_df = make_df(spark, "g STRING, place INT, amount INT", rows)
    result_df = with_running_total(
        amounts_df, ["g"], [F.desc("place")], F.col("amount")
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        (*row, prefix_sums[row[1]], totals[row[0]]) for row in rows
    )
