"""Toxicity scoring with non-negative positive-unlabelled (nnPU) learning (Kiryo et al., 2017).

No document is assumed to be non-toxic. The negative-class loss is estimated as the loss on all text minus the class
prior times the loss on the positives (confirmed toxic documents), and is clamped at zero during training.

The features, or cues, are words and stems that are far more frequent in the positives than in the corpus.
One classifier is trained per shard of unlabelled documents against the positives, and their parameters are
averaged so that every document contributes.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, desc, lit, pmod, xxhash64

from tallyward.llm.arrays import (
    MEGABYTE,
    mix,
    lengths_to_offsets,
    parent_indices,
    pack,
    concat_ranges,
    runs,
    split_batches,
    unpack,
)
from tallyward.llm.corpus import bounded_sample, select_id_and_text, workspace
from tallyward.llm.logistic import LinearModel, sigmoid
from tallyward.llm.words import WHITESPACE, Words

_SEPARATORS = WHITESPACE + string.punctuation.encode()
_STEM_BYTES = (4, 5, 6)
# Per-document term frequencies are clipped to this value.
_MAX_TERM_FREQUENCY = 3
_MIN_SUPPORT = 2
_MIN_EVIDENCE = 5.0
_MIN_PURITY = 0.4
_ADAM_RATE, _ADAM_DECAYS = 0.1, (0.9, 0.999)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Training uses at most ``max_confirmed`` positives. Their ``max_candidates`` most frequent words and stems are
    counted across the corpus, and the ``max_cues`` most informative become features. Each classifier trains on about
    ``shard_documents`` unlabelled documents for ``steps`` gradient steps. ``sparsity`` is the L1 penalty per unit
    of weight, measured in misclassified positives.
    """

    max_confirmed: int = 20_000
    max_candidates: int = 65_536
    max_cues: int = 4096
    shard_documents: int = 50_000
    steps: int = 300
    sparsity: float = 0.1


class ToxicityModel(NamedTuple):
    """The hashed feature terms and the linear classifier trained on them."""

    cues: np.ndarray
    classifier: LinearModel


class _TermMatrix(NamedTuple):
    """A sparse document-term matrix with one entry per counted occurrence."""

    cues: np.ndarray
    offsets: np.ndarray

    def margins(self, classifier: LinearModel) -> np.ndarray:
        n_docs = len(self.offsets) - 1
        return (
            np.bincount(
                parent_indices(np.diff(self.offsets)),
                classifier.weights[self.cues],
                n_docs,
            )
            + classifier.bias
        )

    def mean_score(self, classifier: LinearModel) -> tuple[float, np.ndarray]:
        """Return the mean document score and its gradient with respect to the weights and bias (last element)."""
        scores = sigmoid(self.margins(classifier))
        margin_grads = scores * (1 - scores) / len(scores)
        weight_grads = np.bincount(
            self.cues,
            np.repeat(margin_grads, np.diff(self.offsets)),
            len(classifier.weights),
        )
        return scores.mean(), np.append(weight_grads, margin_grads.sum())


def train(
    documents: DataFrame,
    positive_ids: DataFrame,
    prior: float,
    settings: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model on ``documents``, given the known toxic ``positive_ids`` and the toxic fraction ``prior``.

    Features come only from the text, and rows are handled as in ``score``. Null, duplicate and unknown positive ids
    are ignored. If there are no positives or no selected features, the model predicts the prior for every text.
    """
    if not 0 < prior < 1:
        raise ValueError("prior must be above 0 and below 1")
    texts = select_id_and_text(documents)
    baseline_model = ToxicityModel(
        np.zeros(0, np.int64), LinearModel(np.zeros(0), math.log(prior / (1 - prior)))
    )
    with workspace(documents.sparkSession, "toxicity") as scratch:
        doc_ids = positive_ids.select(
            col("doc_id").cast("long").alias("doc_id")
        ).distinct()
        doc_ids, n_positives = scratch.save_counted(
            doc_ids.join(texts.select("doc_id"), "doc_id", "left_semi")
        )
        if not n_positives:
            return baseline_model
        sampled_ids = broadcast(
            bounded_sample(doc_ids, n_positives, settings.max_confirmed)
        )
        positives = (
            texts.join(sampled_ids, "doc_id")
            .groupBy("doc_id")
            .agg(F.max("text").alias("text"))
        )
        positives, n_positives = scratch.save_counted(positives)
        n_docs = texts.count()
        vocabulary = _select_toxic_terms(
            positives, n_positives, texts, n_docs, prior, settings
        )
        if not len(vocabulary):
            return baseline_model

        def vectorize(df: DataFrame) -> DataFrame:
            return df.mapInArrow(
                partial(_vectorize_batches, vocabulary), "doc_id long, uses binary"
            )

        fit = partial(
            _fit_shard,
            _unpack_sorted_term_matrix(vectorize(positives).toArrow()),
            prior,
            len(vocabulary),
            settings,
        )
        shard = pmod(
            xxhash64("doc_id"), lit(math.ceil(n_docs / settings.shard_documents))
        )
        shards = vectorize(texts).groupBy(shard.alias("shard"))
        params = shards.applyInArrow(
            lambda table: fit(table), "place long, value double"
        )
        mean = (
            params.groupBy("place")
            .agg(avg("value").alias("value"))
            .toArrow()
            .sort_by("place")["value"]
            .to_numpy()
        )
    return ToxicityModel(
        vocabulary, LinearModel(mean[:-1].round(9), round(float(mean[-1]), 9))
    )


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a toxicity ``score`` from 0 to 1, computed over the full text without a shuffle.

    Every row is scored, including those with null or duplicate ids. Null or empty text scores the same as text with
    no feature terms. Text length is unlimited, other columns are ignored, and empty input produces empty output.
    """
    return select_id_and_text(documents).mapInArrow(
        partial(_score, model), "doc_id long, score double"
    )


def _select_toxic_terms(
    positives: DataFrame,
    n_positives: int,
    texts: DataFrame,
    n_docs: int,
    prior: float,
    settings: TrainingConfig,
) -> np.ndarray:
    """Select terms that are significantly overrepresented in the positives and have high precision given the prior."""

    def count_doc_freqs(df: DataFrame, vocabulary: np.ndarray | None) -> DataFrame:
        partial_counts = df.mapInArrow(
            partial(_count_document_frequencies, vocabulary), "term long, holders long"
        )
        return partial_counts.groupBy("term").agg(F.sum("holders").alias("holders"))

    frequent = count_doc_freqs(positives, None).filter(col("holders") >= _MIN_SUPPORT)
    candidates = (
        frequent.orderBy(desc("holders"), "term")
        .limit(settings.max_candidates)
        .toArrow()
        .sort_by("term")
    )
    terms = candidates["term"].to_numpy()
    positive_freqs = candidates["holders"].to_numpy()
    doc_freqs = (
        count_doc_freqs(texts, terms).toArrow().sort_by("term")["holders"].to_numpy()
    )

    # Rank terms by the log-likelihood ratio (LLR) of their positive label rate against the base rate.
    base_rate = min(n_positives / n_docs, 1 - 1e-9)
    precision = np.minimum(positive_freqs / doc_freqs / base_rate * prior, 1)
    rate = np.minimum(precision * base_rate / prior, 1 - 1e-9)
    llr = positive_freqs * np.log(rate / base_rate) + (
        doc_freqs - positive_freqs
    ) * np.log((1 - rate) / (1 - base_rate))
    eligible = np.flatnonzero(
        (precision >= max(_MIN_PURITY, prior)) & (llr >= _MIN_EVIDENCE)
    )
    return terms[
        eligible[np.argsort(-llr[eligible], kind="stable")[: settings.max_cues]]
    ]


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a row of word and stem hashes per distinct word, plus the word and text index of each occurrence."""
    words = Words(pc.utf8_lower(texts), _SEPARATORS)
    encoded = pa.array(words.hashes).dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    positions = np.empty(len(encoded.dictionary), np.int64)
    positions[word_ids] = np.arange(len(word_ids))
    word_hashes = encoded.dictionary.to_numpy()
    stems = [
        np.where(words.lengths[positions] >= size, mix(words.stems(size)[positions]), 0)
        for size in _STEM_BYTES
    ]
    return (
        np.column_stack([word_hashes, *stems]).view(np.int64),
        word_ids,
        parent_indices(words.counts),
    )


def _count_term_frequencies(
    texts: pa.Array, vocabulary: np.ndarray | None
) -> tuple[np.ndarray, ...]:
    """Return the vocabulary (all terms if None) and sorted ``(text index, term index, frequency)`` arrays."""
    terms, word_ids, rows = _extract_terms(texts)
    if vocabulary is None:
        vocabulary = np.unique(terms[terms != 0])
    term_ids = (
        pc.index_in(pa.array(terms.ravel()), pa.array(vocabulary))
        .fill_null(-1)
        .to_numpy()
        .reshape(terms.shape)
    )
    n_terms = (term_ids >= 0).sum(axis=1)
    matched = np.flatnonzero(n_terms[word_ids])
    word_ids, rows = word_ids[matched], rows[matched]
    pairs = (
        np.repeat(rows << 32, n_terms[word_ids])
        | term_ids[term_ids >= 0][
            concat_ranges(lengths_to_offsets(n_terms)[word_ids], n_terms[word_ids])
        ]
    )
    pairs.sort()
    bounds = runs(pairs)
    return (
        vocabulary,
        pairs[bounds[:-1]] >> 32,
        pairs[bounds[:-1]] & 0xFFFFFFFF,
        np.diff(bounds),
    )


def _count_document_frequencies(
    vocabulary: np.ndarray | None, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies, aggregated per task if a vocabulary is given and per batch otherwise."""
    totals = 0
    for batch in split_batches(batches, "text", 2 * MEGABYTE):
        terms, _, term_ids, _ = _count_term_frequencies(batch["text"], vocabulary)
        doc_freqs = np.bincount(term_ids, minlength=len(terms))
        if vocabulary is None:
            yield pa.record_batch({"term": terms, "holders": doc_freqs})
        else:
            totals += doc_freqs
    if np.any(totals):
        yield pa.record_batch(
            {"term": vocabulary[totals > 0], "holders": totals[totals > 0]}
        )


def _build_term_matrix(texts: pa.Array, vocabulary: np.ndarray) -> _TermMatrix:
    _, rows, term_ids, term_freqs = _count_term_frequencies(texts, vocabulary)
    clipped_freqs = np.minimum(term_freqs, _MAX_TERM_FREQUENCY)
    offsets = np.searchsorted(np.repeat(rows, clipped_freqs), np.arange(len(texts) + 1))
    return _TermMatrix(np.repeat(term_ids, clipped_freqs).astype(np.int32), offsets)


def _vectorize_batches(
    vocabulary: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "uses": pack(*_build_term_matrix(batch["text"], vocabulary)),
            }
        )


def _score(
    model: ToxicityModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        margins = _build_term_matrix(batch["text"], model.cues).margins(
            model.classifier
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "score": sigmoid(margins)})


def _unpack_sorted_term_matrix(table: pa.Table) -> _TermMatrix:
    return _TermMatrix(
        *unpack(
            table.sort_by([("doc_id", "ascending"), ("uses", "ascending")])["uses"],
            np.int32,
        )
    )


def _fit_shard(
    positives: _TermMatrix,
    prior: float,
    width: int,
    settings: TrainingConfig,
    shard: pa.Table,
) -> pa.Table:
    """Minimise the nnPU risk under the sigmoid loss using Adam, constraining the weights to be non-negative.

    The risk is ``prior * (1 - pos_mean) + max(0, unlabelled_mean - prior * pos_mean)``, where ``pos_mean`` and
    ``unlabelled_mean`` are the mean scores of the positive and unlabelled documents.
    """
    unlabelled = _unpack_sorted_term_matrix(shard)
    l1_penalty = np.append(
        np.full(width, settings.sparsity * prior / (len(positives.offsets) - 1)), 0
    )
    params = np.append(np.zeros(width), math.log(prior / (1 - prior)))
    moments = np.zeros((2, width + 1))
    for step in range(1, settings.steps + 1):
        classifier = LinearModel(params[:-1], params[-1])
        pos_mean, pos_grad = positives.mean_score(classifier)
        unlabelled_mean, unlabelled_grad = unlabelled.mean_score(classifier)
        neg_risk = unlabelled_mean - prior * pos_mean
        neg_grad = unlabelled_grad - prior * pos_grad
        # A negative-class risk estimate below zero indicates overfitting, so its gradient is dropped.
        gradient = l1_penalty - prior * pos_grad + (neg_grad if neg_risk >= 0 else 0)
        for i, decay in enumerate(_ADAM_DECAYS):
            moments[i] = decay * moments[i] + (1 - decay) * gradient ** (i + 1)
        m_hat, v_hat = (
            moment / (1 - decay**step) for moment, decay in zip(moments, _ADAM_DECAYS)
        )
        params -= _ADAM_RATE * m_hat / (np.sqrt(v_hat) + 1e-12)
        params[:-1] = np.maximum(params[:-1], 0)
    return pa.table({"place": np.arange(width + 1), "value": params})
