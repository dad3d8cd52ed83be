import re

from chartledger.model import TRACKS
from chartledger.operators.extraction import child_snapshots
from chartledger.queries.inputs import Inputs
from chartledger.runtime.session import overriding
from tests.support import get_executed_plan


def test_child_snapshots_reuses_partitioning_to_join_flatten_and_deduplicate(
    spark, awkward_dir
):
    inputs = Inputs(spark, awkward_dir)
    with overriding(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        plan = get_executed_plan(
            child_snapshots(TRACKS, inputs.charts(), inputs.parsed(TRACKS.method))
        )
    operators = re.findall(r"Exchange|Join|(?:partial_)?max_by", plan)
    assert operators[0] == "Join"
    assert operators[-4:] == ["partial_max_by", "max_by", "Exchange", "partial_max_by"]
