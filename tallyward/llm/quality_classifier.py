"""Document quality classification using co-training (Blum and Mitchell, 1998).

One model uses content features and another uses page metadata. In every round, each model scores all unlabelled
documents and its most confident predictions become pseudo-labels for the other. Finally, each view is calibrated
on out-of-fold predictions against the true labels, and a stacking model combines the calibrated views.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit, struct

from tallyward.llm.arrays import pack, split_batches, unpack
from tallyward.llm.corpus import (
    bounded_sample,
    select_id_and_text,
    get_valid_labels,
    workspace,
)
from tallyward.llm.logistic import LinearModel, fit_logistic, sigmoid
from tallyward.llm.quality_views import (
    CONTENT_WIDTH,
    PAGE_WIDTH,
    extract_content_features,
    extract_page_features,
)
from tallyward.llm.words import Words
from tallyward.sources.scratch import ScratchSpace, materialize

_VIEW_WIDTHS = {"content": CONTENT_WIDTH, "page": PAGE_WIDTH}
_RIDGE_PENALTIES = {"content": 0.02, "page": 1.0}
_TEACHER_BY_STUDENT = {"content": "page", "page": "content"}
_PSEUDO_LABEL_WEIGHT, _FOLDS = 0.5, 3

_VIEW_SCHEMA = "doc_id long, has_words boolean, content binary, page binary"
_CANDIDATE_SCHEMA = (
    "student string, label int, certainty double, doc_id long, features binary"
)
_SCORE_SCHEMA = "doc_id long, score double, content_score double, page_score double"


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters.

    Training uses at most ``max_labelled`` labelled documents. In round r, each view receives up to r * ``growth``
    pseudo-labels, matching the class distribution of the true labels, from documents on which the other view
    reaches ``confidence``. Candidates are drawn from the full corpus.
    """

    max_labelled: int = 20_000
    rounds: int = 3
    growth: int = 500
    confidence: float = 0.9


@dataclass(frozen=True)
class QualityModel:
    """Calibrated per-view models, the stacking model, and each view's pseudo-label count in the final round."""

    views: dict[str, LinearModel]
    combination: LinearModel
    pseudo_labels: dict[str, int]


class _Examples(NamedTuple):
    features: np.ndarray
    labels: np.ndarray


def classify(
    documents: DataFrame,
    labels: DataFrame,
    threshold: float = 0.5,
    settings: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Train on ``labels.quality`` and score all documents, reading the texts once.

    Returns ``doc_id``, a ``score`` from 0 to 1, the per-view scores, and ``kept`` (``score >= threshold``).

    Every row is scored, even with a null or duplicate id. Null or blank text scores 0, and texts may be of any
    length. A null or missing ``source`` or ``lang`` is its own category, and ``n_chars`` defaults to the text's size.
    Null and conflicting labels are ignored; with no valid labels, all non-blank texts score 0.5. Other columns are
    ignored, and empty input produces empty output.
    """
    with workspace(documents.sparkSession, "quality") as scratch:
        views_df = scratch.save(_build_feature_views(documents))
        return materialize(
            _score_views(
                views_df, _co_train(views_df, labels, settings, scratch), threshold
            ),
            "quality-scores",
        )


def train(
    documents: DataFrame,
    labels: DataFrame,
    settings: CoTrainingConfig = CoTrainingConfig(),
) -> QualityModel:
    """Train and return a quality model as in ``classify``, without the final scoring step."""
    with workspace(documents.sparkSession, "quality") as scratch:
        return _co_train(
            scratch.save(_build_feature_views(documents)), labels, settings, scratch
        )


def score(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Score any documents with a trained model as in ``classify``, without a shuffle."""
    return _score_views(_build_feature_views(documents), model, threshold)


def _build_feature_views(documents: DataFrame) -> DataFrame:
    metadata = [
        (col(name) if name in documents.columns else lit(None))
        .try_cast(data_type)
        .alias(name)
        for name, data_type in (
            ("source", "string"),
            ("lang", "string"),
            ("n_chars", "long"),
        )
    ]
    return select_id_and_text(documents, *metadata).mapInArrow(
        _extract_features, _VIEW_SCHEMA
    )


def _score_views(
    views_df: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    return views_df.mapInArrow(partial(_score, model), _SCORE_SCHEMA).withColumn(
        "kept", col("score") >= threshold
    )


def _co_train(
    views_df: DataFrame,
    labels: DataFrame,
    settings: CoTrainingConfig,
    scratch: ScratchSpace,
) -> QualityModel:
    views_df = views_df.filter("has_words")
    valid_labels_df, label_count = scratch.save_counted(
        get_valid_labels(labels, "quality", views_df)
    )
    sampled_labels_df = broadcast(
        bounded_sample(valid_labels_df, label_count, settings.max_labelled)
    )
    # Deduplicate by doc_id so that duplicate ids cannot push the sample over its size limit.
    sample = (
        views_df.join(sampled_labels_df, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max(struct(*_VIEW_WIDTHS)).alias("views"))
    )
    sample = sample.select("doc_id", "label", "views.*").toArrow().sort_by("doc_id")
    y_true = sample["label"].to_numpy()
    labelled = {
        view: _Examples(_to_feature_matrix(sample[view], view), y_true)
        for view in _VIEW_WIDTHS
    }
    pseudo_labelled = {
        view: _Examples(examples.features[:0], y_true[:0])
        for view, examples in labelled.items()
    }

    if settings.rounds and 0 < y_true.sum() < len(y_true):
        unlabelled_df = scratch.save(
            views_df.join(valid_labels_df, "doc_id", "left_anti")
        )
        for round_number in range(1, settings.rounds + 1):
            models = {
                view: _fit_view(view, labelled[view], pseudo_labelled[view])
                for view in _VIEW_WIDTHS
            }
            quotas = [
                math.ceil(round_number * settings.growth * np.mean(y_true == label))
                for label in (0, 1)
            ]
            candidates_df = unlabelled_df.mapInArrow(
                partial(_propose_pseudo_labels, models, quotas, settings.confidence),
                _CANDIDATE_SCHEMA,
            )
            pseudo_labelled = _select_top_candidates(
                scratch.save(candidates_df), quotas
            )
    return _calibrate_and_combine(labelled, pseudo_labelled, y_true)


def _fit_view(
    view: str, labelled: _Examples, pseudo_labelled: _Examples
) -> LinearModel:
    sample_weights = np.repeat(
        [1.0, _PSEUDO_LABEL_WEIGHT], [len(labelled.labels), len(pseudo_labelled.labels)]
    )
    return fit_logistic(
        *map(np.concatenate, zip(labelled, pseudo_labelled)),
        _RIDGE_PENALTIES[view],
        sample_weights,
    )


def _select_top_candidates(
    candidates_df: DataFrame, quotas: list[int]
) -> dict[str, _Examples]:
    """Select the most confident candidates for each view and label, up to the label's quota."""
    sort_order = desc("certainty"), "doc_id"
    top_dfs = [
        candidates_df.filter((col("student") == view) & (col("label") == label))
        .orderBy(*sort_order)
        .limit(quota)
        for view in _VIEW_WIDTHS
        for label, quota in enumerate(quotas)
    ]
    selected = reduce(DataFrame.union, top_dfs).toArrow().sort_by("doc_id")
    selected_by_view = {
        view: selected.filter(selected["student"].to_numpy() == view)
        for view in _VIEW_WIDTHS
    }
    return {
        view: _Examples(
            _to_feature_matrix(rows["features"], view), rows["label"].to_numpy()
        )
        for view, rows in selected_by_view.items()
    }


def _calibrate_and_combine(
    labelled: dict[str, _Examples],
    pseudo_labelled: dict[str, _Examples],
    y_true: np.ndarray,
) -> QualityModel:
    # Platt's smoothed targets keep the calibration weights finite when a view separates the classes perfectly.
    targets = np.where(
        y_true == 1,
        (y_true.sum() + 1) / (y_true.sum() + 2),
        1 / (len(y_true) - y_true.sum() + 2),
    )
    folds = np.empty(len(y_true), np.int64)
    folds[np.argsort(y_true, kind="stable")] = np.arange(len(y_true)) % _FOLDS
    calibrated_models, calibrated_margins = {}, []
    for view, (features, _) in labelled.items():
        oof_margins = np.zeros((len(y_true), 1))
        for held_out in (folds == fold for fold in range(_FOLDS)):
            oof_margins[held_out, 0] = _fit_view(
                view,
                _Examples(features[~held_out], y_true[~held_out]),
                pseudo_labelled[view],
            ).margins(features[held_out])
        model = _fit_view(view, labelled[view], pseudo_labelled[view])
        calibrator = fit_logistic(oof_margins, targets, 0.1)
        calibrated_models[view] = LinearModel(
            model.weights * calibrator.weights[0],
            model.bias * calibrator.weights[0] + calibrator.bias,
        )
        calibrated_margins.append(calibrator.margins(oof_margins))
    stacking_model = fit_logistic(np.column_stack(calibrated_margins), targets, 0.1)
    return QualityModel(
        calibrated_models,
        stacking_model,
        {view: len(examples.labels) for view, examples in pseudo_labelled.items()},
    )


def _to_feature_matrix(column: pa.Array | pa.ChunkedArray, view: str) -> np.ndarray:
    return unpack(column, np.float32)[0].reshape(-1, _VIEW_WIDTHS[view])


def _extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        words = Words(batch["text"])
        views = {
            "content": extract_content_features(batch["text"], words),
            "page": extract_page_features(batch, words),
        }
        packed = {
            view: pack(
                features.ravel(), np.arange(len(features) + 1) * _VIEW_WIDTHS[view]
            )
            for view, features in views.items()
        }
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "has_words": words.counts > 0, **packed}
        )


def _propose_pseudo_labels(
    models: dict[str, LinearModel],
    quotas: list[int],
    min_confidence: float,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's top candidates per student and label, excluding any the student confidently contradicts."""
    top_candidates: dict[tuple[str, int], pa.Table] = {}
    for batch in batches:
        margins = {
            view: model.margins(_to_feature_matrix(batch[view], view)).round(9)
            for view, model in models.items()
        }
        for student, teacher in _TEACHER_BY_STUDENT.items():
            for label, sign in enumerate((-1, 1)):
                teacher_margins = sign * margins[teacher]
                is_candidate = (sigmoid(teacher_margins) >= min_confidence) & (
                    sigmoid(-sign * margins[student]) < min_confidence
                )
                columns = {
                    "student": pa.repeat(student, len(batch)),
                    "label": np.full(len(batch), label, np.int32),
                    "certainty": teacher_margins,
                    "doc_id": batch["doc_id"],
                    "features": batch[student],
                }
                candidates = pa.table(columns).filter(is_candidate)
                candidates = pa.concat_tables(
                    [top_candidates.get((student, label), candidates[:0]), candidates]
                )
                candidates = candidates.sort_by(
                    [("certainty", "descending"), ("doc_id", "ascending")]
                )
                top_candidates[student, label] = candidates[: quotas[label]]
    for candidates in top_candidates.values():
        yield from candidates.to_batches()


def _score(
    model: QualityModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        view_margins = {
            view: view_model.margins(_to_feature_matrix(batch[view], view))
            for view, view_model in model.views.items()
        }
        combined_margins = model.combination.margins(
            np.column_stack(list(view_margins.values()))
        )
        margins = {
            "score": combined_margins,
            **{f"{view}_score": margin for view, margin in view_margins.items()},
        }
        has_words = batch["has_words"].to_numpy(zero_copy_only=False)
        scores = {name: has_words * sigmoid(margin) for name, margin in margins.items()}
        yield pa.record_batch({"doc_id": batch["doc_id"], **scores})
