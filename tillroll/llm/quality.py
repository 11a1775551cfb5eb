"""Text quality scoring using heuristic rules and a calibrated logistic regression over hashed n-grams."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.frames import apply_text_udf, replicate_rows, with_derived_columns
from tillroll.llm.hashing import (
    RaggedArray,
    counts_to_offsets,
    hash_words,
    concat_ranges,
    mix64,
    hash_windows_per_text,
)
from tillroll.llm.interim import interim_tables
from tillroll.llm.training import (
    SparseRows,
    fit_logistic,
    sample_labelled_docs,
    sigmoid,
)

_FEATURE_BITS = 17
_CHAR_NGRAM_SIZE = 3
_REPEAT_WINDOW = 8
_CALIBRATION_FOLDS = 5

_SYMBOLS = b"#*$%&|<>"
_WHITE_SPACE = b" \t\n\v\f\r"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityThresholds:
    """Inclusive thresholds that a text must meet to pass the quality filter."""

    min_words: int = 20
    max_repeat_percent: int = 30
    min_probability: float = 0.5


DEFAULT_THRESHOLDS = QualityThresholds()


@dataclass(frozen=True)
class QualityModel:
    """Linear model over hashed n-grams that predicts the log odds that a text is high quality."""

    weights: np.ndarray
    intercept: float

    def margins(self, texts: list[bytes], words: RaggedArray) -> np.ndarray:
        return _extract_features(texts, words).dot(self.weights) + self.intercept


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_training_docs: int = 6000
) -> QualityModel:
    """Train on the full text of up to ``max_training_docs`` documents with a ``quality`` label of 0 or 1.

    One fifth of the sample is held out for probability calibration. Unless both classes are present, the model
    predicts the smoothed positive rate for every text, which is 0.5 if there are no labels.
    """
    with interim_tables(docs.sparkSession) as store:
        sample = store(sample_labelled_docs(docs, labels, "quality", max_training_docs))
        is_calibration = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0
        model_params = fit_logistic(
            sample.filter(~is_calibration),
            lambda texts: _extract_features(texts, hash_words(texts)),
            1 << _FEATURE_BITS,
            regParam=1e-4,
            maxIter=30,
        )
        raw_model = QualityModel(*model_params)
        margin = apply_text_udf(
            lambda texts: pa.array(raw_model.margins(texts, hash_words(texts))),
            "double",
        )
        calibration_rows = (
            sample.filter(is_calibration).select(margin, "label").collect()
        )
    slope, bias = _fit_platt_scaling(
        *np.array(sorted(calibration_rows)).reshape(-1, 2).T
    )
    return QualityModel(raw_model.weights * slope, raw_model.intercept * slope + bias)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compute quality metrics and a score over each full ``text``, without a shuffle.

    Adds ``n_words`` (split on ASCII whitespace), ``word_chars`` (code points in words), ``n_symbols`` (occurrences
    of ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an earlier line), ``n_repeat_words`` (words in
    8-grams repeated within the text), ``base_failed`` (too few words or too much repetition), ``quality_score``
    (probability that the text is high quality) and ``kept``. Null text is treated as empty: all counts are 0, so it
    fails. Rows are scored independently, so duplicates get identical results and empty input returns no rows.
    """

    def compute_metrics(texts: list[bytes]) -> pa.StructArray:
        words = hash_words(texts)
        counts = (
            words.counts,
            [
                len(text.translate(None, _WHITE_SPACE + _CONTINUATION_BYTES))
                for text in texts
            ],
            [len(text) - len(text.translate(None, _SYMBOLS)) for text in texts],
            [_count_duplicate_lines(text) for text in texts],
            _count_repeated_words(words),
        )
        columns = [
            *(pa.array(count, pa.int64()) for count in counts),
            sigmoid(model.margins(texts, words)),
        ]
        return pa.StructArray.from_arrays(columns, [*_COUNT_COLUMNS, "score"])

    def build_columns(metrics: Column) -> dict[str, Column]:
        is_repetitive = (
            100 * metrics.n_repeat_words
            > thresholds.max_repeat_percent * metrics.n_words
        )
        fails_rules = (metrics.n_words < thresholds.min_words) | is_repetitive
        passes_filter = ~fails_rules & (metrics.score >= thresholds.min_probability)
        counts = {name: metrics[name] for name in _COUNT_COLUMNS}
        return {
            **counts,
            "base_failed": fails_rules,
            "quality_score": metrics.score,
            "kept": passes_filter,
        }

    return_type = (
        f"struct<{''.join(f'{name}: long, ' for name in _COUNT_COLUMNS)}score: double>"
    )
    return with_derived_columns(
        docs, apply_text_udf(compute_metrics, return_type), build_columns
    )


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the documents that `score_quality` marks as ``kept``, unchanged."""
    return replicate_rows(
        docs, lambda df: score_quality(df, model, thresholds), F.col("kept")
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: RaggedArray) -> np.ndarray:
    windows = hash_windows_per_text(words, _REPEAT_WINDOW)
    salted_hashes = windows.values + mix64(windows.owners.view(np.uint64))
    _, inverse, occurrences = np.unique(
        salted_hashes, return_inverse=True, return_counts=True
    )
    starts = concat_ranges(words.bounds[:-1], windows.counts)[occurrences[inverse] > 1]
    is_repeated = np.zeros(len(words.values), bool)
    for offset in range(_REPEAT_WINDOW):
        is_repeated[starts + offset] = True
    return np.diff(counts_to_offsets(is_repeated)[words.bounds])


def _extract_features(texts: list[bytes], words: RaggedArray) -> SparseRows:
    """Build hashed word unigram, word bigram and character trigram features.

    Values are square roots of relative frequencies, so rows have unit L2 norm. All bigrams of two identical words
    map to one feature, so consecutive repetition is detected regardless of the word.
    """
    decoded = [text.decode(errors="replace") for text in texts]
    code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32)
    trigrams = hash_windows_per_text(
        RaggedArray(code_points, np.array([len(text) for text in decoded], np.int64)),
        _CHAR_NGRAM_SIZE,
    )
    bigrams = hash_windows_per_text(words, 2)
    bigrams.values[
        (np.diff(words.values) == 0)[concat_ranges(words.bounds[:-1], bigrams.counts)]
    ] = 0

    row_offsets = (
        np.arange(
            len(texts) + 1, dtype=np.min_scalar_type(len(texts) + 1 << _FEATURE_BITS)
        )
        << _FEATURE_BITS
    )
    ngrams = words, bigrams, trigrams
    flat_indices = [
        np.repeat(row_offsets[:-1], hashes.counts)
        | (hashes.values >> 64 - _FEATURE_BITS).astype(row_offsets.dtype)
        for hashes in ngrams
    ]
    unique_indices, occurrences = np.unique(
        np.concatenate(flat_indices), return_counts=True
    )
    feature_ids = RaggedArray(
        unique_indices & (1 << _FEATURE_BITS) - 1,
        np.diff(np.searchsorted(unique_indices, row_offsets)),
    )
    return SparseRows(
        feature_ids,
        np.sqrt(
            occurrences
            / np.repeat(sum(hashes.counts for hashes in ngrams), feature_ids.counts)
        ),
    )


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and bias that map margins to calibrated log odds. Platt's label smoothing keeps them finite."""
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    if not n_positive or not n_negative:
        return 1.0, 0.0
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    # The loss has maximum curvature at p = 0.5, so steps sized for that bound cannot overshoot.
    step = 4 * np.linalg.pinv(design)
    coefficients = np.zeros(2)
    for _ in range(2000):
        coefficients += step @ (targets - sigmoid(design @ coefficients))
    return float(coefficients[0]), float(coefficients[1])
