"""Document quality from two co-trained views: what a text says, and what is known about its page."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.llm.quality_features import VIEWS, feature_matrix, extract_view_features
from gaugeworks.llm.rows import binary_labels, deduplicate_by_id, sample_per_label
from gaugeworks.session import materialize_table

_FOLDS = 3
_L2_PENALTY = 0.05


@dataclass(frozen=True)
class Logistic:
    """A ridge logistic regression."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        importance: np.ndarray,
        ridge: float,
    ) -> "Logistic":
        """Newton's method with step halving. The bias is penalised only enough to stay finite with one label."""
        design = np.column_stack([features, np.ones(len(labels))])
        penalties = np.append(np.full(features.shape[1], ridge), ridge / 100)

        def loss(weights: np.ndarray) -> float:
            return (
                importance @ np.logaddexp(0, (1 - 2 * labels) * (design @ weights))
                + penalties @ weights**2 / 2
            )

        weights = np.zeros(len(penalties))
        for _ in range(30):
            chances = _sigmoid(design @ weights)
            gradient = (
                design.T @ (importance * (chances - labels)) + penalties * weights
            )
            scaled = design * np.sqrt(importance * chances * (1 - chances))[:, None]
            step = np.linalg.solve(scaled.T @ scaled + np.diag(penalties), gradient)
            if step @ gradient < 1e-4:
                break
            while loss(weights - step) > loss(weights):
                step /= 2
            weights -= step
        return cls(weights[:-1], weights[-1])

    def logits(self, features: np.ndarray) -> np.ndarray:
        """The log odds of label 1 for each row, whichever other rows are scored with it."""
        return (features * self.weights).sum(axis=1) + self.bias

    def chances(self, features: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        return _sigmoid(self.logits(features))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_per_label: int = 5_000,
    exchanges: int = 3,
    per_exchange: int = 200,
    confidence: float = 0.9,
    seed: int = 42,
) -> DataFrame:
    """Score every document's chance of being good (label 1), given labels for some of them.

    Returns `doc_id`, `content_score`, `metadata_score`, `score` and `kept` (a score of 0.5 or more).
    `docs` has `doc_id`, `text`, `lang`, `source` and `n_chars`; `view_features` describes the views.

    Each view's classifier starts from at most `max_per_label` labelled documents of each label. In
    each of `exchanges` exchanges, both score all unlabelled documents, and each hands the other up to
    `per_exchange` that it is surest of, in the proportions of the labels, if its probability reaches
    `confidence`. Ties go to the smaller id. Finally each view is calibrated on labelled documents that
    it was not fitted on, and a last regression weighs the calibrated views against each other.

    Null texts count as empty, null metadata is a value of its own, and long texts are read whole.
    Labels follow `binary_labels`; without any, all scores are 0.5 and all documents are kept. Ids are
    made unique by `one_row_per_id`, other columns are ignored, and no documents give no rows.
    """
    features = extract_view_features(
        deduplicate_by_id(docs, "doc_id", "text", "lang", "source", "n_chars")
    )
    features = materialize_table(
        features.join(binary_labels(labels, label_column), "doc_id", "left"), "features"
    )
    sample = sample_per_label(
        features.select("doc_id", "label").dropna(), max_per_label, seed
    )
    labelled = (
        features.drop("label")
        .join(F.broadcast(sample), "doc_id")
        .toArrow()
        .sort_by("doc_id")
    )
    trainer = _CoTrainer(labelled)

    unlabelled = features.filter(F.col("label").isNull()).drop("label")
    for _ in range(exchanges):
        lessons = _select_most_confident(
            unlabelled,
            trainer.fit_views(),
            trainer.quotas(per_exchange),
            confidence,
            trainer.taught(),
        )
        if not len(lessons):
            break
        trainer.lessons.append(lessons)

    schema = "doc_id long, content_score double, metadata_score double, score double"
    scored = features.drop("label").mapInArrow(trainer.combine().scores, schema)
    return scored.withColumn("kept", F.col("score") >= 0.5)


@dataclass(frozen=True)
class _StackedClassifier:
    """Each view's classifier and calibration, and the regression over the calibrated probabilities."""

    classifiers: dict[str, Logistic]
    calibrations: dict[str, Logistic]
    blend: Logistic

    def scores(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = {
                view: self.classifiers[view].logits(feature_matrix(batch, view))
                for view in VIEWS
            }
            calibrated = [
                self.calibrations[view].chances(raw[view][:, None]) for view in VIEWS
            ]
            blended = self.blend.chances(np.column_stack(calibrated) - 0.5)
            names = ["doc_id", *(f"{view}_score" for view in VIEWS), "score"]
            yield pa.record_batch([batch["doc_id"], *calibrated, blended], names)


class _CoTrainer:
    """The bounded sample of labelled documents, and the pseudo-labelled ones exchanged so far."""

    def __init__(self, labelled: pa.Table):
        self.features = {view: feature_matrix(labelled, view) for view in VIEWS}
        self.labels = labelled["label"].to_numpy()
        weights = labelled["weight"].to_numpy()
        self.importance = weights * len(weights) / max(weights.sum(), 1)
        self.lessons: list[pa.Table] = []

    def quotas(self, total: int) -> list[int]:
        """`total` divided between the labels as they are among all labelled documents."""
        shares = np.bincount(self.labels, self.importance, 2) / max(len(self.labels), 1)
        return np.ceil(total * shares).astype(int).tolist()

    def taught(self) -> list[int]:
        """The ids that have a pseudo-label already."""
        return [
            doc_id
            for lessons in self.lessons
            for doc_id in lessons["doc_id"].to_pylist()
        ]

    def fit_views(self, rows: np.ndarray | slice = slice(None)) -> dict[str, Logistic]:
        """Fit each view on labelled `rows` and on what the other view has taught it."""
        classifiers = {}
        for view in VIEWS:
            parts = [
                (self.features[view][rows], self.labels[rows], self.importance[rows])
            ]
            for lessons in self.lessons:
                received = lessons.filter(lessons["teacher"].to_numpy() != view)
                parts.append(
                    (
                        feature_matrix(received, view),
                        received["label"].to_numpy(),
                        np.ones(len(received)),
                    )
                )
            classifiers[view] = Logistic.fit(
                *map(np.concatenate, zip(*parts)), _L2_PENALTY
            )
        return classifiers

    def combine(self) -> _StackedClassifier:
        """Platt-scale the views' out-of-fold log odds and learn how far to trust each."""
        folds = np.argsort(np.argsort(self.labels, kind="stable")) % _FOLDS
        unseen = {view: np.zeros((len(folds), 1)) for view in VIEWS}
        for fold in range(_FOLDS):
            for view, classifier in self.fit_views(folds != fold).items():
                unseen[view][folds == fold, 0] = classifier.logits(
                    self.features[view][folds == fold]
                )
        calibrations = {
            view: Logistic.fit(unseen[view], self.labels, self.importance, 1.0)
            for view in VIEWS
        }
        calibrated = np.column_stack(
            [calibrations[view].chances(unseen[view]) for view in VIEWS]
        )
        blend = Logistic.fit(
            calibrated - 0.5, self.labels, self.importance, _L2_PENALTY
        )
        return _StackedClassifier(self.fit_views(), calibrations, blend)


def _select_most_confident(
    unlabelled: DataFrame,
    classifiers: dict[str, Logistic],
    quotas: list[int],
    confidence: float,
    taught: list[int],
) -> pa.Table:
    """Each view's most confident new documents of each label: first within tasks, then among their picks."""
    pick = partial(
        _select_most_confident_in_partition,
        classifiers,
        quotas,
        np.log(confidence / (1 - confidence)),
        taught,
    )
    schema = f"{unlabelled.schema.toDDL()}, margin double, teacher string, label int"
    picks = materialize_table(unlabelled.mapInArrow(pick, schema), "pseudo-labels")
    best = [
        picks.filter((F.col("teacher") == view) & (F.col("label") == label))
        .sort(-picks.margin, "doc_id")
        .limit(quota)
        for view in VIEWS
        for label, quota in enumerate(quotas)
    ]
    lessons = reduce(DataFrame.unionByName, best).toArrow()
    return lessons.sort_by([("doc_id", "ascending"), ("teacher", "ascending")])


def _select_most_confident_in_partition(
    classifiers: dict[str, Logistic],
    quotas: list[int],
    least_margin: float,
    taught: list[int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    best = {}
    for batch in batches:
        batch = batch.filter(~np.isin(batch["doc_id"], taught))
        for view, classifier in classifiers.items():
            logits = classifier.logits(feature_matrix(batch, view))
            for label, margins in enumerate([-logits, logits]):
                sure = batch.append_column("margin", pa.array(margins)).filter(
                    margins >= least_margin
                )
                sure = pa.concat_batches([best.get((view, label), sure[:0]), sure])
                best[view, label] = sure.sort_by(
                    [("margin", "descending"), ("doc_id", "ascending")]
                )[: quotas[label]]
    for (view, label), sure in best.items():
        sure = sure.append_column("teacher", pa.repeat(view, len(sure)))
        yield sure.append_column("label", pa.repeat(np.int32(label), len(sure)))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
