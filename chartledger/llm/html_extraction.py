"""Extract a page's main text with a linear-chain conditional random field (CRF) over its leaf blocks.

Each block is labelled as main text or boilerplate. The score of a label sequence is the sum of the feature weights of
its main-text blocks plus a transition weight for each pair of adjacent labels, which depends on whether the two blocks
share a container (Lafferty, McCallum and Pereira, 2001). Training maximises the likelihood of labelled pages, and
Viterbi decoding finds the highest-scoring label sequence.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from chartledger.llm.batches import (
    with_computed_columns,
    lengths_to_offsets,
    offsets_to_parent_indices,
    text_or_empty,
)
from chartledger.llm.html_blocks import Block, extract_block_features, parse_leaf_blocks
from chartledger.llm.sampling import bounded_sample
from chartledger.llm.shipping import ship_library

BLOCK_SEPARATOR = "\n\n"


@dataclass(frozen=True)
class MainTextModel:
    weights: Mapping[str, float]
    transitions: Sequence
    """Transition weights for adjacent blocks, indexed as ``[same_container][previous_label][current_label]``."""

    def main_text(self, html: str) -> str:
        blocks = parse_leaf_blocks(html)
        emissions = [
            sum(filter(None, map(self.weights.get, features)))
            for features in extract_block_features(blocks)
        ]
        labels = viterbi(emissions, _same_container_flags(blocks), self.transitions)
        return BLOCK_SEPARATOR.join(
            block.text for block, is_main in zip(blocks, labels) if is_main
        )

    def extract(
        self, pages: DataFrame, html_col: str = "html", into: str = "text"
    ) -> DataFrame:
        """Add or replace column ``into`` with each full page's main-text blocks, in order and separated by blank lines.

        Preserves all rows and requires no shuffle. A null page, or one without main text, yields an empty string.
        Malformed HTML is parsed on a best-effort basis.
        """
        broadcast_model = pages.sparkSession.sparkContext.broadcast(self)

        def extract_batch(batch: pa.Array) -> list[pa.Array]:
            return [
                pa.array(
                    map(
                        broadcast_model.value.main_text,
                        batch.to_numpy(zero_copy_only=False),
                    ),
                    pa.string(),
                )
            ]

        return with_computed_columns(
            pages, text_or_empty(html_col), extract_batch, f"`{into}` STRING"
        )


def train_main_text_model(
    examples: DataFrame,
    max_examples: int = 5_000,
    max_bytes: int = 32 << 20,
    regularization: float = 0.5,
    iterations: int = 120,
    seed: int = 0,
) -> MainTextModel:
    """Train a model on pages (``html``) and their main text (``text``, with a blank line between blocks).

    Training uses a seeded sample of at most ``max_examples`` distinct pages and at most ``max_bytes`` of HTML. A null
    ``text`` means that the page has no main text. Raises ``ValueError`` if no sampled page contains a block.
    """
    training_df = examples.select(
        text_or_empty("html").alias("html"), text_or_empty("text").alias("text")
    )
    ship_library(examples.sparkSession)
    schema = "lot BIGINT, features ARRAY<ARRAY<STRING>>, joints ARRAY<BIGINT>, labels ARRAY<BIGINT>"
    pages = (
        bounded_sample(training_df, "html", max_examples, max_bytes, seed)
        .mapInArrow(_featurize_pages, schema)
        .toArrow()
    )
    if not len(pages):
        raise ValueError("no example has any text")
    return _fit(pages.sort_by("lot"), regularization, iterations)


def _fit(pages: pa.Table, regularization: float, iterations: int) -> MainTextModel:
    features, same_container, labels = (
        pages[name].combine_chunks().flatten()
        for name in ("features", "joints", "labels")
    )
    vocab = features.flatten().unique().sort()
    sequences = LabelledSequences(
        page_bounds=lengths_to_offsets(
            pc.list_value_length(pages["labels"]).to_numpy()
        ),
        feature_blocks=offsets_to_parent_indices(
            lengths_to_offsets(features.value_lengths().to_numpy())
        ),
        feature_ids=pc.index_in(features.flatten(), vocab).to_numpy().astype(np.intp),
        joints=same_container.to_numpy(),
        labels=labels.to_numpy(),
    )

    parameters = np.zeros(len(vocab) + 8)
    # Large transition weights would make a paragraph depend on its neighbours and be dropped when ads separate them.
    penalties = regularization * np.append(np.ones(len(vocab)), np.full(8, len(pages)))
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, iterations + 1):
        gradient = sequences.gradient(parameters) - penalties * parameters
        # Adam update, with a learning rate that decays linearly towards zero.
        first_moment = 0.8 * first_moment + 0.2 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        lr = 0.3 * (1 - step / (iterations + 1))
        parameters += (
            lr
            * first_moment
            / (1 - 0.8**step)
            / (np.sqrt(second_moment / (1 - 0.9**step)) + 1e-6)
        )
    return MainTextModel(
        dict(zip(vocab.to_pylist(), parameters.tolist())),
        parameters[-8:].reshape(2, 2, 2).tolist(),
    )


def viterbi(
    emissions: Sequence[float], same_container: Sequence[int], transitions: Sequence
) -> list[bool]:
    """Return the best label sequence, given each block's main-text emission score and same-container flag."""
    if not emissions:
        return []
    boilerplate_score = 0.0
    main_score = emissions[0]
    backpointers = []
    for emission, flag in zip(emissions[1:], same_container[1:]):
        (stay_boilerplate, to_main), (to_boilerplate, stay_main) = transitions[flag]
        backpointers.append(
            (
                main_score + to_boilerplate > boilerplate_score + stay_boilerplate,
                main_score + stay_main > boilerplate_score + to_main,
            )
        )
        boilerplate_score, main_score = (
            max(boilerplate_score + stay_boilerplate, main_score + to_boilerplate),
            max(boilerplate_score + to_main, main_score + stay_main) + emission,
        )
    labels = [main_score > boilerplate_score]
    for backpointer in reversed(backpointers):
        labels.append(backpointer[labels[-1]])
    return labels[::-1]


@dataclass(frozen=True)
class LabelledSequences:
    """The labelled blocks of multiple pages, concatenated into flat arrays."""

    page_bounds: np.ndarray
    feature_blocks: np.ndarray
    feature_ids: np.ndarray
    joints: np.ndarray
    labels: np.ndarray

    def gradient(self, parameters: np.ndarray) -> np.ndarray:
        """Compute the log-likelihood gradient for the feature weights, followed by the eight transition weights.

        The forward-backward algorithm is vectorised across pages: each step processes the n-th block of every page.
        """
        weights = parameters[:-8]
        transitions = parameters[-8:].reshape(2, 2, 2)
        emissions = np.zeros((len(self.labels), 2))
        emissions[:, 1] = np.bincount(
            self.feature_blocks, weights[self.feature_ids], len(emissions)
        )
        log_potentials = transitions[self.joints] + emissions[:, None, :]
        starts = self.page_bounds[:-1]
        lengths = np.diff(self.page_bounds)
        step_indices = [
            starts[lengths > offset] + offset for offset in range(1, lengths.max())
        ]
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for idx in step_indices:
            forward[idx] = np.logaddexp.reduce(
                forward[idx - 1][:, :, None] + log_potentials[idx], axis=1
            )
        for idx in reversed(step_indices):
            backward[idx - 1] = np.logaddexp.reduce(
                log_potentials[idx] + backward[idx][:, None, :], axis=2
            )
        log_z = np.logaddexp.reduce(forward + backward, axis=1)

        residuals = self.labels - np.exp(forward[:, 1] + backward[:, 1] - log_z)
        idx = np.delete(np.arange(len(emissions)), starts)
        pair_residuals = -np.exp(
            forward[idx - 1][:, :, None]
            + log_potentials[idx]
            + (backward[idx] - log_z[idx, None])[:, None, :]
        )
        pair_residuals[np.arange(len(idx)), self.labels[idx - 1], self.labels[idx]] += 1
        transition_grads = [
            pair_residuals[self.joints[idx] == flag].sum(axis=0).ravel()
            for flag in (0, 1)
        ]
        return np.concatenate(
            [
                np.bincount(
                    self.feature_ids, residuals[self.feature_blocks], len(weights)
                ),
                *transition_grads,
            ]
        )


def _same_container_flags(blocks: list[Block]) -> list[int]:
    """Return 1 for each block that shares a container with the previous block, and 0 otherwise."""
    containers = [None, *(block.element.container() for block in blocks)]
    return [int(previous is current) for previous, current in pairwise(containers)]


def _featurize_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract each page's block features and label the blocks by aligning them with the reference main text."""
    for batch in batches:
        pages = []
        for page in batch.to_pylist():
            if blocks := parse_leaf_blocks(page["html"]):
                reference = [
                    " ".join(text.split())
                    for text in page["text"].split(BLOCK_SEPARATOR)
                ]
                labels = [0] * len(blocks)
                for start, _, size in SequenceMatcher(
                    None, [b.text for b in blocks], reference
                ).get_matching_blocks():
                    labels[start : start + size] = [1] * size
                example = {
                    "features": extract_block_features(blocks),
                    "joints": _same_container_flags(blocks),
                    "labels": labels,
                }
                pages.append({"lot": page["lot"], **example})
        if pages:
            yield pa.RecordBatch.from_pylist(pages)
