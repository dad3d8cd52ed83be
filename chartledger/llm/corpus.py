"""Access to a directory of corpus tables, plus the models and configuration shared by the built-in jobs."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import cycle, islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartledger.llm.mixing import MixPlan, plan_mix
from chartledger.llm.quality import QualityModel, train_quality_model
from chartledger.llm.shipping import broadcast_if_small
from chartledger.llm.toxicity import ToxicityModel, train_toxicity_model

TOKENIZER = "word_bpe_49k.json"


class LabelConfig(NamedTuple):
    """A column of the ``labels`` table, its holdout split, and the score threshold for predicting the positive class."""

    column: str
    folds: int
    held_out_fold: int
    threshold: float

    def held_out(self) -> Column:
        return (F.crc32(F.col("doc_id").cast("string")) % self.folds).eqNullSafe(
            self.held_out_fold
        )


QUALITY = LabelConfig("quality", folds=3, held_out_fold=1, threshold=0.5)
TOXIC = LabelConfig("toxic", folds=4, held_out_fold=2, threshold=0.3)


@dataclass(frozen=True)
class Corpus:
    """Reads ``documents``, ``labels``, ``pages`` and ``embeddings``, each stored as ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def examples(self, label_config: LabelConfig) -> DataFrame:
        """Return the training set: the ``text`` and ``label`` of every labelled document outside the holdout fold."""
        labels = self.table("labels").select(
            "doc_id", F.col(label_config.column).alias("label")
        )
        labels = labels.filter(
            F.col("label").isNotNull() & ~label_config.held_out()
        ).distinct()
        return (
            self.table("documents")
            .select("doc_id", "text")
            .join(broadcast_if_small(labels), "doc_id")
            .drop("doc_id")
        )

    def quality_model(self) -> QualityModel:
        return train_quality_model(self.examples(QUALITY))

    def toxicity_model(self) -> ToxicityModel:
        return train_toxicity_model(self.examples(TOXIC))


def plan_standard_mix(documents: DataFrame) -> MixPlan:
    """Plan a mix of 150% of the total word count, weighting sources 5, 2, 1, 5, ... by name and using each at most twice."""
    return plan_mix(
        documents,
        lambda sources: list(islice(cycle((5, 2, 1)), len(sources))),
        share=1.5,
        max_repeats=2,
    )
