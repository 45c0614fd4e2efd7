"""A text quality classifier that compares compression under two zstandard dictionaries.

One dictionary is trained on good texts and one on bad ones. A text's *advantage* is its compressed size with the bad
dictionary minus its compressed size with the good one, per byte of text. Platt scaling (Platt, 1999) converts this to
the probability that the text is good. A single byte could flip the result for a very short text, so the advantage is
smoothed towards its mean with a prior. The prior's weight, in bytes, is fitted along with the logistic curve.

The whole text is compressed, but in independent chunks: on long inputs the compressor adapts to the text itself and
the dictionary stops mattering, which would make the score depend on length.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from changemill.llm.frames import (
    limit_arrow_batch_size,
    unpack_row,
    sample_at_most,
    pack_row,
)
from changemill.llm.text import (
    WORD_PATTERN,
    null_to_empty,
    split_into_chunks,
    encode_utf8,
)
from changemill.sources.scratch import materialize

ACCEPT_THRESHOLD = 0.7

_CHUNK_BYTES = 512
_DICTIONARY_BYTES = 110 * 1024
_COMPRESSION_LEVEL = 3
_FOLDS = (0, 1)
_MAX_LOG_ODDS = 40.0
_PRIOR_BYTES_GRID = (0, 16, 32, 64, 128, 256, 512)


@dataclass(frozen=True)
class CompressionDictionaries:
    """The zstandard dictionaries trained on good and bad texts."""

    good: bytes = b""
    bad: bytes = b""

    def saving(self, text: Column | str) -> Column:
        """Return the bytes saved by the good dictionary relative to the bad one, or 0 for null or empty text."""

        def compute_savings(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            good_compressor = _build_compressor(self.good)
            bad_compressor = _build_compressor(self.bad)

            def count_saved_bytes(data: bytes) -> int:
                chunks = (
                    data[start : start + _CHUNK_BYTES]
                    for start in range(0, len(data), _CHUNK_BYTES)
                )
                return sum(
                    len(bad_compressor.compress(chunk))
                    - len(good_compressor.compress(chunk))
                    for chunk in chunks
                )

            for texts in batches:
                yield pa.array(
                    [count_saved_bytes(data.as_py()) for data in texts], pa.int64()
                )

        return F.arrow_udf(compute_savings, "long")(encode_utf8(text))


@dataclass(frozen=True)
class Calibration:
    """Logistic calibration of the advantage, smoothed towards its mean (``usual``) with weight ``prior_bytes``."""

    slope: float = 0.0
    intercept: float = 0.0
    usual: float = 0.0
    prior_bytes: int = 0

    @classmethod
    def fit(
        cls, savings: np.ndarray, sizes: np.ndarray, is_good: np.ndarray
    ) -> Calibration:
        """Fit a maximum-likelihood curve to non-empty texts, selecting the prior with the lowest squared error."""

        def fit_with_prior(prior_bytes: int) -> Calibration:
            unfitted = cls(
                usual=float(np.mean(savings / sizes)), prior_bytes=prior_bytes
            )
            slope, intercept = fit_logistic_curve(
                unfitted.advantage(savings, sizes), is_good
            )
            return replace(unfitted, slope=slope, intercept=intercept)

        def squared_error(candidate: Calibration) -> float:
            return np.square(
                _logistic(candidate.log_odds(savings, sizes)) - is_good
            ).sum()

        return min(map(fit_with_prior, _PRIOR_BYTES_GRID), key=squared_error)

    def advantage[T: (Column, np.ndarray)](self, saving: T, size: T) -> T:
        """Return the saving per byte, smoothed by the prior."""
        return (saving + self.usual * self.prior_bytes) / (size + self.prior_bytes)

    def log_odds[T: (Column, np.ndarray)](self, saving: T, size: T) -> T:
        """Return the log-odds that a text is good."""
        return self.slope * self.advantage(saving, size) + self.intercept


@dataclass(frozen=True)
class CompressionClassifier:
    """A quality classifier made up of two compression dictionaries and a probability calibration."""

    dictionaries: CompressionDictionaries
    calibration: Calibration

    def to_json(self) -> str:
        """Serialize the model for scoring later batches. The dictionaries contain excerpts of the training data."""
        dictionaries = {
            label: base64.b64encode(data).decode()
            for label, data in asdict(self.dictionaries).items()
        }
        return json.dumps(
            {"calibration": asdict(self.calibration), "dictionaries": dictionaries}
        )

    @classmethod
    def from_json(cls, text: str) -> CompressionClassifier:
        """Load a model serialized by ``to_json``."""
        payload = json.loads(text)
        dictionaries = {
            label: base64.b64decode(data)
            for label, data in payload["dictionaries"].items()
        }
        return cls(
            CompressionDictionaries(**dictionaries),
            Calibration(**payload["calibration"]),
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is good, based only on the text; 0 if it is null or has no words."""
        log_odds = self.calibration.log_odds(
            self.dictionaries.saving(text), F.octet_length(text)
        )
        return F.when(
            null_to_empty(text).rlike(WORD_PATTERN), 1 / (1 + F.exp(-log_odds))
        ).otherwise(0.0)

    def classify(
        self, docs: DataFrame, threshold: float = ACCEPT_THRESHOLD
    ) -> DataFrame:
        """Add ``score`` and ``predicted`` (1 or 0) to every row, replacing existing columns with those names.

        Null, empty and blank texts score 0. Duplicate rows are preserved, and no shuffle is needed.
        """
        scored = limit_arrow_batch_size(docs).select(
            pack_row(), self.score("text").alias("score")
        )
        score = F.col("score")
        return unpack_row(
            scored, {"score": score, "predicted": (score >= threshold).cast("int")}
        )

    def accepted(
        self, docs: DataFrame, threshold: float = ACCEPT_THRESHOLD
    ) -> DataFrame:
        """Return the rows that ``classify`` predicts as good, unchanged."""
        return limit_arrow_batch_size(docs).filter(self.score("text") >= threshold)


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_chunks: int = 16_000,
) -> CompressionClassifier:
    """Fit a classifier to the documents that ``labels`` (``doc_id``, ``label``) marks as good (1) or bad (0).

    At most ``max_examples`` labels are used, and each dictionary is trained on at most ``max_chunks`` 512-byte chunks;
    these limits bound the data collected to the driver. Calibration uses two folds, each scored with dictionaries
    trained on the other, since a dictionary overfits its own training texts.

    Other labels, null ids and texts without words are ignored, and duplicate rows count once. With no bad examples
    there is nothing to reject, so every text with a word scores 1. With only bad examples, all texts are rejected.
    """
    texts = (
        limit_arrow_batch_size(docs)
        .select("doc_id", "text")
        .filter(F.col("text").rlike(WORD_PATTERN))
    )
    valid_labels = (
        labels.select("doc_id", "label").filter(F.col("label").isin(0, 1)).distinct()
    )
    valid_labels = valid_labels.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    ).withColumn("draw", F.xxhash64("doc_id"))
    sampled_labels = F.broadcast(
        sample_at_most(valid_labels, max_examples).drop("draw")
    )
    # Assign folds by text hash so that duplicate texts cannot leak across folds.
    fold = F.pmod(F.xxhash64("text"), F.lit(len(_FOLDS)))
    examples = materialize(
        texts.join(sampled_labels, "doc_id").distinct().withColumn("fold", fold),
        "examples",
    )
    if examples.filter("label = 0").isEmpty():
        return CompressionClassifier(
            CompressionDictionaries(), Calibration(intercept=_MAX_LOG_ODDS)
        )

    good_chunks, bad_chunks = (
        sample_at_most(
            split_into_chunks(
                examples.filter(F.col("label") == label), _CHUNK_BYTES, "fold"
            ),
            max_chunks,
        ).collect()
        for label in (1, 0)
    )
    final_dicts, *out_of_fold_dicts = map(
        CompressionDictionaries,
        _train_fold_dictionaries(good_chunks),
        _train_fold_dictionaries(bad_chunks),
    )

    def score_fold(fold: int) -> DataFrame:
        holdout = examples.filter(F.col("fold") == fold)
        return holdout.select(
            out_of_fold_dicts[fold].saving("text"), F.octet_length("text"), "label"
        )

    first_fold, second_fold = map(score_fold, _FOLDS)
    savings, sizes, targets = np.array(
        sorted(first_fold.union(second_fold).take(max_examples))
    ).T
    return CompressionClassifier(
        final_dicts, Calibration.fit(savings, sizes, targets == 1)
    )


def fit_logistic_curve(values: np.ndarray, is_good: np.ndarray) -> tuple[float, float]:
    """Return the maximum-likelihood slope and intercept. Label smoothing keeps them finite on separable data."""
    targets = np.where(
        is_good, (is_good.sum() + 1) / (is_good.sum() + 2), 1 / ((~is_good).sum() + 2)
    )
    design = np.column_stack([values, np.ones(len(values))])

    def log_loss(weights: np.ndarray) -> float:
        return (np.logaddexp(0, design @ weights) - targets * (design @ weights)).sum()

    weights = np.zeros(2)
    for _ in range(100):
        predicted = _logistic(design @ weights)
        hessian = design.T * (predicted * (1 - predicted)) @ design
        step = np.linalg.lstsq(hessian, design.T @ (targets - predicted))[0]
        while log_loss(weights + step) > log_loss(weights):
            step /= 2
        weights = weights + step
        if np.abs(step).max() < 1e-9:
            break
    return float(weights[0]), float(weights[1])


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _train_fold_dictionaries(chunks: Sequence[Row]) -> list[bytes]:
    """Train one dictionary on all chunks of a class, followed by one with each fold held out.

    The trainer selects the most frequent segments, but fails with too few chunks. In that case all dictionaries fall
    back to the raw concatenated chunks, so that calibration and scoring use the same kind of dictionary.
    """
    subsets = [
        [bytes(row.piece) for row in chunks if row.fold != held_out]
        for held_out in (None, *_FOLDS)
    ]
    try:
        return [_train_dictionary(samples) if samples else b"" for samples in subsets]
    except zstandard.ZstdError:
        return [b"".join(samples) for samples in subsets]


def _train_dictionary(samples: list[bytes]) -> bytes:
    # Train on all samples: by default a quarter is held out for parameter tuning, but the parameters are fixed here.
    return zstandard.train_dictionary(
        _DICTIONARY_BYTES,
        samples,
        k=256,
        d=8,
        split_point=1.0,
        level=_COMPRESSION_LEVEL,
    ).as_bytes()


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    dict_data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL,
        dict_data=dict_data,
        write_dict_id=False,
        write_content_size=False,
    )
