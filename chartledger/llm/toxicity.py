"""Detect toxic passages as the maximal-scoring segments of a text.

Each word is scored by its log-odds of occurring in toxic versus clean text, smoothed with a Dirichlet prior (Monroe,
Colaresi and Quinn, "Fightin' Words", 2008). Words and prefixes that are significantly more frequent in toxic texts are
*cues* and score high. All other words share a slightly negative background score. A linear scan then finds every
maximal-scoring segment (Ruzzo and Tompa, 1999), so a short toxic passage is detected even in a long text.

Clean texts contain such segments by chance, about ``K * words * exp(-decay * score)`` above a given score (Karlin and
Altschul, 1990). This null distribution is fitted to the clean examples and gives each passage a p-value. A text's
evidence aggregates its passages' ``-log p``, and a logistic calibration curve maps it to a probability. Both are fitted
on out-of-fold scans, where each example is scanned with a lexicon trained on the other folds.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartledger.functions.rows import union_by_name
from chartledger.llm.batches import (
    WordBatch,
    with_computed_columns,
    texts_to_bytes,
    list_array,
    offsets_to_parent_indices,
    iter_slices,
    temp_column_name,
    text_or_empty,
    bytes_to_texts,
)
from chartledger.llm.minhash import compute_band_keys, compute_signatures
from chartledger.llm.shipping import MAX_BROADCAST_ROWS, broadcast_if_small
from chartledger.runtime.parallelism import skew_join
from chartledger.runtime.scratch import materialize

STEM_LENGTHS = (4, 5, 6, 7, 8)
FOLDS = 5

_SIDES = ("toxic", "clean")
_WORD_END = " "
_ASCII_WORD_BYTES = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
_OTHER_PUNCTUATION = "«»‹›“”„‘’‚…–—¡¿· "
_COPY_KEYS, _COPY_SHINGLE_WORDS = 4, 3
_SCAN_SCHEMA = "words BIGINT, segments ARRAY<STRUCT<start INT, stop INT, score DOUBLE>>"
_SEGMENTS = pa.list_(
    pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("score", pa.float64())])
)


class Lexicon(NamedTuple):
    cues: Mapping[str, float]
    """Log-odds by cue. A cue is a word prefix, or a whole word marked by a trailing space."""
    background: float
    """The negative score assigned to words that match no cue."""

    def word_scores(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's highest cue score, or 0 if no cue matches."""
        cues = pa.array(list(self.cues), pa.string())
        log_odds = np.array([*self.cues.values(), 0.0])
        prefixes = (
            pc.utf8_slice_codeunits(vocabulary, 0, length) for length in STEM_LENGTHS
        )
        forms = [pc.binary_join_element_wise(vocabulary, _WORD_END, ""), *prefixes]
        return np.max(
            [
                log_odds[pc.index_in(form, cues).fill_null(-1).to_numpy()]
                for form in forms
            ],
            axis=0,
        )

    def scan(self, df: DataFrame, text: Column, into: str) -> DataFrame:
        """Add a struct column with each text's word count (``words``) and maximal-scoring ``segments``."""
        lexicon_bc = df.sparkSession.sparkContext.broadcast(self)
        return with_computed_columns(
            df,
            text,
            lambda texts: [_scan(texts, lexicon_bc.value)],
            f"`{into}` STRUCT<{_SCAN_SCHEMA}>",
        )


class StoredLexicon(NamedTuple):
    """A DataFrame-backed lexicon, used when there are too many cues to broadcast."""

    cues: DataFrame
    """Each ``cue`` with its ``log_odds``. Only valid within the scratch scope in which it was trained."""
    background: float

    def scan(self, df: DataFrame, text: Column, into: str) -> DataFrame:
        """Equivalent to :meth:`Lexicon.scan`, but joins each text to its matching cues instead of broadcasting."""
        hash_col = temp_column_name()
        cues_col = temp_column_name()
        background = self.background

        def tokenize(texts: pa.Array) -> list[pa.Array]:
            words = _split_words(texts)
            return [list_array(words.vocabulary.take(words.codes), words.bounds)]

        def scan_batch(batch: pa.StructArray) -> list[pa.Array]:
            texts, matches = batch.flatten()
            cues, log_odds = (
                column.to_pylist() for column in matches.flatten().flatten()
            )
            return [_scan(texts, Lexicon(dict(zip(cues, log_odds)), background))]

        df = df.withColumn(hash_col, F.unhex(F.sha2(text, 256)))
        matched_cues = (
            with_computed_columns(df, text, tokenize, "words ARRAY<STRING>")
            .select(hash_col, F.explode(F.array_distinct("words")).alias("word"))
            .select(hash_col, F.explode(_candidate_cues("word")).alias("cue"))
            .transform(skew_join, self.cues, "cue")
            .groupBy(hash_col)
            .agg(F.collect_set(F.struct("cue", "log_odds")).alias(cues_col))
        )
        scan_input = F.struct(
            text.alias("text"), F.coalesce(cues_col, F.array()).alias("cues")
        )
        joined = skew_join(df, matched_cues, hash_col, "left")
        return with_computed_columns(
            joined, scan_input, scan_batch, f"`{into}` STRUCT<{_SCAN_SCHEMA}>"
        ).drop(hash_col, cues_col)


class NullDistribution(NamedTuple):
    """The expected number of segments above a score per word of clean text: ``exp(log_rate - decay * score)``."""

    log_rate: float
    decay: float

    def surprise(self, score: Column, word_count: Column) -> Column:
        """Return ``-log p``, where p is the probability that a clean text of this length has a segment scoring as high."""
        log_expected = self.log_rate + F.log(word_count) - self.decay * score
        return F.when(log_expected < -30, -log_expected).otherwise(
            -F.log(-F.expm1(-F.exp(log_expected)))
        )

    def evidence(self, segments: Column, word_count: Column) -> Column:
        return F.log1p(
            F.aggregate(
                segments,
                F.lit(0.0),
                lambda acc, s: acc + self.surprise(s["score"], word_count),
            )
        )


class CalibrationCurve(NamedTuple):
    """A logistic curve with lower asymptote ``floor``, the toxic rate among texts with no evidence."""

    floor: float
    slope: float
    intercept: float

    def at(self, evidence: Column) -> Column:
        return self.floor + (1 - self.floor) / (
            1 + F.exp(-self.intercept - self.slope * evidence)
        )


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon | StoredLexicon
    chance: NullDistribution
    curve: CalibrationCurve

    def score(
        self,
        documents: DataFrame,
        text: str = "text",
        into: str = "toxicity",
        significance: float = 0.05,
    ) -> DataFrame:
        """Add or replace a struct column with ``score`` (the probability that the text is toxic) and ``passages``.

        ``passages`` lists every segment with a p-value of at most ``significance``: its ``start`` and ``stop``
        (exclusive) as offsets in alphanumeric tokens, its ``score`` and its ``p_value``. Every row is scored
        independently, with no shuffle unless the lexicon is a :class:`StoredLexicon`. Null and empty texts get the
        same score as texts with no cues.
        """
        scanned = self.lexicon.scan(documents, text_or_empty(text), into)
        null_dist = self.chance
        segments = F.col(into)["segments"]
        word_count = F.col(into)["words"]
        with_p_values = F.transform(
            segments,
            lambda s: s.withField(
                "p_value", F.exp(-null_dist.surprise(s["score"], word_count))
            ),
        )
        probability = self.curve.at(null_dist.evidence(segments, word_count))
        passages = F.filter(
            with_p_values, lambda passage: passage["p_value"] <= significance
        )
        return scanned.withColumn(
            into, F.struct(probability.alias("score"), passages.alias("passages"))
        )


def train_toxicity_model(
    examples: DataFrame, prior_strength: float = 3.0, min_log_odds: float = math.log(3)
) -> ToxicityModel:
    """Train a model on the ``text`` and ``label`` (1 is toxic, 0 is clean) of all examples, without sampling.

    The Dirichlet prior adds ``prior_strength`` pseudocounts to every word, split between the labels in proportion to
    their total word counts. A cue's log-odds must exceed ``min_log_odds`` by two standard errors. Cues are broadcast
    if there are few enough and joined to the texts otherwise; the scores are the same either way.

    Duplicates and near-duplicates share the weight of one example, so that ordinary words in a heavily duplicated text
    do not become cues. Rows with a null or any other label are ignored. Unless both labels are present there are no
    cues, and every text gets the smoothed fraction of toxic examples, which is 0.1 for an empty training set.
    """
    labeled = examples.select(
        text_or_empty("text").alias("text"), F.col("label").cast("int")
    ).filter("label IN (0, 1)")
    weighted = _with_duplicate_weights(labeled)
    lexicon, *fold_lexicons = _learn_lexicons(weighted, prior_strength, min_log_odds)
    scans = materialize(_scan_held_out(weighted, fold_lexicons))
    null_dist = _fit_null_distribution(scans.filter("label = 0"), min_log_odds)
    evidence = F.round(null_dist.evidence(F.col("segments"), F.col("words")), 2).alias(
        "evidence"
    )
    histogram = scans.groupBy(evidence, "label").agg(F.sum("weight")).collect()
    return ToxicityModel(
        lexicon,
        null_dist,
        _fit_calibration_curve(np.array(sorted(histogram), float).reshape(-1, 3)),
    )


def find_maximal_segments(
    places: Sequence[int], scores: Sequence[float], background: float
) -> list[tuple[int, int, float]]:
    """Return all maximal-scoring segments as (start, stop, score), given positive ``scores`` at offsets ``places``.

    All other words score ``background``. Each segment on the stack points to the nearest earlier one that starts at
    a lower cumulative score, which keeps the scan linear.
    """
    stack: list[tuple[int, int, float, float, int]] = []
    cue_total = 0.0
    for i, (start, score) in enumerate(zip(places, scores)):
        low = cue_total + (start - i) * background
        stop, high, prev_index = start + 1, low + score, len(stack) - 1
        cue_total += score
        while True:
            while prev_index >= 0 and stack[prev_index][2] >= low:
                prev_index = stack[prev_index][4]
            if prev_index < 0 or stack[prev_index][3] >= high:
                break
            start, _, low, _, back_pointer = stack[prev_index]
            del stack[prev_index:]
            prev_index = back_pointer
        stack.append((start, stop, low, high, prev_index))
    return [(start, stop, high - low) for start, stop, low, high, _ in stack]


def _split_words(texts: pa.Array) -> WordBatch:
    """Tokenize texts into lowercase runs of letters and digits."""
    data, offsets = texts_to_bytes(texts)
    words = WordBatch.of(
        bytes_to_texts(data.tobytes().translate(_ASCII_WORD_BYTES), offsets)
    )
    lowercased = pc.utf8_lower(words.vocabulary.cast(pa.string()))
    return words._replace(vocabulary=pc.utf8_trim(lowercased, _OTHER_PUNCTUATION))


def _scan(texts: pa.Array, lexicon: Lexicon) -> pa.StructArray:
    words = _split_words(texts)
    scores = lexicon.word_scores(words.vocabulary)[words.codes]
    hits = np.flatnonzero(scores)
    hit_offsets = np.searchsorted(hits, words.bounds)
    positions, scores = (
        hits - np.repeat(words.bounds[:-1], np.diff(hit_offsets))
    ).tolist(), scores[hits].tolist()
    segments = [
        find_maximal_segments(positions[a:b], scores[a:b], lexicon.background)
        for a, b in zip(hit_offsets, hit_offsets[1:])
    ]
    return pa.StructArray.from_arrays(
        [np.diff(words.bounds), pa.array(segments, _SEGMENTS)],
        names=["words", "segments"],
    )


def _split_by_fold(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for fold in range(FOLDS):
            fold_batch = batch.filter(pc.equal(batch["fold"], fold))
            yield from (
                (fold, fold_batch[row_slice])
                for row_slice in iter_slices(fold_batch["text"])
            )


def _scan_held_out(
    examples: DataFrame, lexicons: list[Lexicon] | list[StoredLexicon]
) -> DataFrame:
    if isinstance(lexicons[0], StoredLexicon):
        materialized = materialize(examples, "fold")
        fold_dfs = (materialized.filter(F.col("fold") == fold) for fold in range(FOLDS))
        scans = (
            lexicon.scan(fold_df, F.col("text"), "scan")
            for lexicon, fold_df in zip(lexicons, fold_dfs)
        )
        return union_by_name(scans).select("label", "weight", "scan.*")
    lexicons_bc = examples.sparkSession.sparkContext.broadcast(lexicons)

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fold, batch in _split_by_fold(batches):
            word_counts, segments = _scan(
                batch["text"], lexicons_bc.value[fold]
            ).flatten()
            yield batch.select(["label", "weight"]).append_column(
                "words", word_counts
            ).append_column("segments", segments)

    return examples.mapInArrow(
        scan_batches, f"label INT, weight DOUBLE, {_SCAN_SCHEMA}"
    )


def _with_duplicate_weights(examples: DataFrame) -> DataFrame:
    """Add ``weight``, the inverse size of the example's largest MinHash bucket, and that bucket's ``fold``."""

    def compute_bucket_keys(texts: pa.Array) -> list[pa.Array]:
        keys = compute_band_keys(
            compute_signatures(
                *WordBatch.of(texts).shingles(_COPY_SHINGLE_WORDS), 2 * _COPY_KEYS
            ),
            _COPY_KEYS,
        )
        return [list_array(keys.ravel(), np.arange(len(texts) + 1) * _COPY_KEYS)]

    examples = examples.withColumn("content", F.xxhash64("text"))
    keyed = with_computed_columns(
        examples, F.col("text"), compute_bucket_keys, "keys ARRAY<BIGINT>"
    )
    bucket_members = materialize(
        keyed.select("content", F.explode("keys").alias("key"))
    )
    with_bucket_sizes = skew_join(
        bucket_members, bucket_members.groupBy("key").count(), "key"
    )
    largest_buckets = with_bucket_sizes.groupBy("content").agg(
        F.max(F.struct("count", "key")).alias("bucket")
    )
    # Round weights up to multiples of 2**-24 so that floating-point sums do not depend on summation order.
    weight = F.ceil(2**24 / F.col("bucket.count")) / 2**24
    weights = largest_buckets.select(
        "content", weight.alias("weight"), F.pmod("bucket.key", FOLDS).alias("fold")
    )
    return skew_join(
        examples, broadcast_if_small(materialize(weights)), "content"
    ).drop("content")


def _count_words(examples: DataFrame) -> DataFrame:
    """Return the weighted ``toxic`` and ``clean`` document frequencies for each ``word`` and ``fold``."""

    def count_batch_words(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for fold, batch in _split_by_fold(batches):
            words = _split_words(batch["text"])
            encoded = words.vocabulary.dictionary_encode()
            vocab_size = len(encoded.dictionary)
            doc_word_keys = np.sort(
                offsets_to_parent_indices(words.bounds) * vocab_size
                + encoded.indices.to_numpy()[words.codes]
            )
            doc_indices, codes = np.divmod(
                doc_word_keys[np.diff(doc_word_keys, prepend=-1) > 0], vocab_size
            )
            weight, label = batch["weight"].to_numpy(), batch["label"].to_numpy()
            toxic, clean = (
                np.bincount(
                    codes, (weight * (label == y))[doc_indices], vocab_size
                ).astype(float)
                for y in (1, 0)
            )
            folds = np.full(vocab_size, fold)
            yield pa.record_batch(
                {
                    "word": encoded.dictionary,
                    "fold": folds,
                    "toxic": toxic,
                    "clean": clean,
                }
            )

    counts = examples.mapInArrow(
        count_batch_words, "word STRING, fold BIGINT, toxic DOUBLE, clean DOUBLE"
    )
    return counts.groupBy("word", "fold").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _cue_prefixes(cue: Column) -> Column:
    """Return the cue's proper prefixes whose lengths are in ``STEM_LENGTHS``."""
    return F.array_compact(
        F.array(
            *(
                F.when(F.length(cue) > size, F.substring(cue, 1, size))
                for size in STEM_LENGTHS
            )
        )
    )


def _candidate_cues(word: str) -> Column:
    """Return the cues a word can match: its prefixes and the whole word."""
    whole_word = F.concat(word, F.lit(_WORD_END))
    return F.array_append(_cue_prefixes(whole_word), whole_word)


def _learn_lexicons(
    examples: DataFrame, prior_strength: float, min_log_odds: float
) -> list[Lexicon] | list[StoredLexicon]:
    """Return the lexicon trained on all examples, followed by one lexicon per held-out fold."""
    counts = materialize(_count_words(examples))
    held_out_folds = range(-1, FOLDS)

    def out_of_fold_sums(label: str) -> Column:
        sums = (
            F.coalesce(F.sum(F.when(F.col("fold") != fold, F.col(label))), F.lit(0.0))
            for fold in held_out_folds
        )
        return F.array(*sums).alias(label)

    totals = np.array(
        counts.agg(out_of_fold_sums("toxic"), out_of_fold_sums("clean")).first()
    ).T

    def entry_if_significant(index: int) -> Column:
        total_toxic, total_clean = totals[index].tolist()
        count_cols = (F.col(label)[index].alias(label) for label in _SIDES)
        total_cols = F.lit(total_toxic).alias("all_toxic"), F.lit(total_clean).alias(
            "all_clean"
        )
        entry = F.struct(F.lit(index).alias("lexicon"), *count_cols, *total_cols)
        if not (total_toxic and total_clean):
            return F.when(F.lit(False), entry)
        toxic = F.col("toxic")[index] + prior_strength * total_toxic / (
            total_toxic + total_clean
        )
        clean = F.col("clean")[index] + prior_strength * total_clean / (
            total_toxic + total_clean
        )
        estimate = F.log(toxic / total_toxic) - F.log(clean / total_clean)
        return F.when(
            estimate - 2 * F.sqrt(1 / toxic + 1 / clean) >= min_log_odds, entry
        )

    cue_counts = (
        counts.withColumn("cue", F.explode(_candidate_cues("word")))
        .groupBy("cue")
        .agg(out_of_fold_sums("toxic"), out_of_fold_sums("clean"))
    )
    candidates = materialize(
        cue_counts.select(
            "cue",
            F.inline(
                F.array_compact(
                    F.array(*map(entry_if_significant, range(len(held_out_folds))))
                )
            ),
        )
    )
    scored = materialize(_score_cues(candidates, prior_strength, min_log_odds))

    sizes = np.zeros(len(held_out_folds))
    covered_counts = np.zeros_like(totals)
    for index, size, *label_counts in (
        scored.groupBy("lexicon").agg(F.count("*"), *map(F.sum, _SIDES)).collect()
    ):
        sizes[index], covered_counts[index] = size, label_counts
    toxic, clean = np.log1p(-covered_counts / (totals + prior_strength)).T
    backgrounds = enumerate((toxic - clean).tolist())
    cues = scored.select("lexicon", "cue", "log_odds")
    if sizes.sum() > MAX_BROADCAST_ROWS:
        return [
            StoredLexicon(
                cues.filter(cues.lexicon == index).drop("lexicon"), background
            )
            for index, background in backgrounds
        ]
    cue_maps = [{} for _ in held_out_folds]
    for index, cue, log_odds in cues.collect():
        cue_maps[index][cue] = log_odds
    return [Lexicon(cue_maps[index], background) for index, background in backgrounds]


def _score_cues(
    candidates: DataFrame, prior_strength: float, min_log_odds: float
) -> DataFrame:
    """Score each cue on its ``toxic`` and ``clean`` counts minus those of longer cues, with its full counts as the prior.

    This stops a prefix that is frequent in toxic texts only because of one insult from flagging other words sharing it.
    """
    longer_cue_counts = (
        candidates.withColumn("stem", F.explode(_cue_prefixes(F.col("cue"))))
        .transform(
            skew_join,
            candidates.selectExpr("lexicon", "cue AS stem"),
            ["lexicon", "stem"],
            "left_semi",
        )
        .groupBy("lexicon", "cue", *_SIDES)
        .agg(F.max_by("stem", F.length("stem")).alias("stem"))
        .groupBy("lexicon", F.col("stem").alias("cue"))
        .agg(*(F.sum(label).alias(f"claimed_{label}") for label in _SIDES))
    )
    totals = [F.col(f"all_{label}") for label in _SIDES]
    residuals = [F.col(label) - F.zeroifnull(f"claimed_{label}") for label in _SIDES]
    priors = [
        F.col(label) + prior_strength * total / sum(totals)
        for label, total in zip(_SIDES, totals)
    ]

    def log_odds(toxic: Column, clean: Column) -> Column:
        return F.log(toxic / totals[0] * totals[1] / clean)

    residual_log_odds = log_odds(
        *(
            residual + prior_strength * prior / sum(priors)
            for residual, prior in zip(residuals, priors)
        )
    )
    selected_cues = skew_join(
        candidates, longer_cue_counts, ["lexicon", "cue"], "left"
    ).filter(residual_log_odds >= min_log_odds)
    counts = (residual.alias(label) for label, residual in zip(_SIDES, residuals))
    return selected_cues.select(
        "lexicon",
        "cue",
        F.least(residual_log_odds, log_odds(*priors)).alias("log_odds"),
        *counts,
    )


def _fit_null_distribution(
    clean_scans: DataFrame, threshold: float
) -> NullDistribution:
    """Fit an exponential tail to clean segment scores above ``threshold``, with one pseudo-observation as the prior."""
    excess = F.aggregate(
        "segments", F.lit(0.0), lambda acc, segment: acc + segment["score"] - threshold
    )
    metrics = (F.col("words"), F.size("segments"), excess)
    totals = clean_scans.agg(
        *(F.sum(F.col("weight") * metric) for metric in metrics)
    ).first()
    word_count, segment_count, excess = (round(total or 0, 4) + 1 for total in totals)
    return NullDistribution(
        math.log(segment_count / word_count) + threshold * segment_count / excess,
        segment_count / excess,
    )


def _fit_calibration_curve(histogram: np.ndarray) -> CalibrationCurve:
    """Fit the curve to (evidence, label, weight) rows by expectation-maximisation, with a small L2 penalty on the slope.

    Each iteration apportions the toxic examples between the floor and the logistic component, then takes a Newton step
    on the logistic coefficients.
    """
    # Add one pseudo-observation (zero evidence, 10% toxic) to keep the fit finite.
    evidence, label, weight = np.vstack([histogram, [0, 1, 0.1], [0, 0, 0.9]]).T
    features = np.column_stack([evidence, np.ones(len(evidence))])
    ridge = np.diag([0.02, 1e-9])
    floor, coefficients = 0.05, np.zeros(2)
    for _ in range(300):
        fitted = 0.5 + 0.5 * np.tanh(features @ coefficients / 2)
        responsibility = label * fitted / (floor + (1 - floor) * fitted)
        floor = weight @ (label - responsibility) / (weight @ (1 - responsibility))
        hessian = features.T * (weight * fitted * (1 - fitted)) @ features + ridge
        step = np.linalg.solve(
            hessian,
            features.T @ (weight * (fitted - responsibility)) + ridge @ coefficients,
        )
        coefficients -= step / max(1, np.abs(step).max())
    return CalibrationCurve(float(floor), *coefficients.tolist())
