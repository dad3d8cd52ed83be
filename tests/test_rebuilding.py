import re

from chartledger.queries.loads import dim_tracks_rebuild
from chartledger.runtime.session import overriding
from tests.support import get_executed_plan


def test_rebuild_casts_dates_after_join_and_avoids_range_partitioning_by_date(
    spark, awkward_dir, written_plans
):
    with overriding(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        post_join_plan, _, pre_join_plan = get_executed_plan(
            dim_tracks_rebuild(spark, awkward_dir)
        ).partition("Join")
    assert "as string" in post_join_plan and "as string" not in pre_join_plan
    assert not re.search(
        r"rangepartitioning\((effective|stats)_date", "".join(written_plans)
    )
