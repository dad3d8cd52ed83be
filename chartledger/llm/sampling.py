"""Size-bounded sampling of labelled rows for single-process model training."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(
    df: DataFrame, text_col: str, max_rows: int, max_bytes: int, seed: int
) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows whose untruncated texts total at most ``max_bytes``.

    A seeded hash of each row is added as the ``lot`` column and the rows with the lowest hashes are selected, so the
    sample does not depend on row order or partitioning.
    """
    hashed_df = df.filter(F.octet_length(text_col) <= max_bytes).withColumn(
        "lot", F.xxhash64(F.lit(seed), *df.columns)
    )
    lowest_df = (
        hashed_df.select("lot", F.octet_length(text_col).alias("bytes"))
        .distinct()
        .orderBy("lot")
        .limit(max_rows)
    )
    hashes, sizes = (column.to_numpy() for column in lowest_df.toArrow().columns)
    hashes = hashes[np.cumsum(sizes, dtype=np.int64) <= max_bytes]
    return (
        hashed_df.filter(F.col("lot") <= int(hashes[-1])).distinct()
        if len(hashes)
        else hashed_df.limit(0)
    )
