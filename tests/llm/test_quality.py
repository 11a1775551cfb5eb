"""Test quality metrics against a pure Python reference and the quality model on held-out labels."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    LABELS_SCHEMA,
    make_documents_df,
    collect_ordered_by_id,
    generate_text,
    split_words,
)
from tillroll.llm import queries
from tillroll.llm.quality import drop_low_quality, score_quality, train_quality_model
from tillroll.llm.training import sample_labelled_docs
from tillroll.sources.scratch import create_small_df

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_base_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


@pytest.fixture(scope="module")
def indifferent(spark):
    return train_quality_model(
        make_documents_df(spark, []), create_small_df(spark, [], LABELS_SCHEMA)
    )


def test_base_metrics_match_python_reference(spark, indifferent):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "a ",
        "A ",
        "é#",
        "\n",
        "\r\n",
        " \t\v\f",
        "\u00a0",
        "\x1c",
        "\x85",
        "😀<",
        "\0",
        "abcdefgh",
    ]
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments[: 4 + i % 11], k=i)) for i in range(300)),
    ]
    assert collect_ordered_by_id(
        score_quality(make_documents_df(spark, texts), indifferent),
        *BASE_METRIC_COLUMNS,
    ) == list(map(compute_base_metrics, texts))


def test_model_without_labels_applies_only_rules_with_inclusive_thresholds(
    spark, indifferent
):
    phrase = generate_text("refrain", 9)
    texts = [
        generate_text(1, 19),
        generate_text(1, 20),
        f"{phrase} {generate_text(2, 42)} {phrase}",
        f"{phrase} {generate_text(2, 41)} {phrase}",
    ]
    assert (
        collect_ordered_by_id(
            drop_low_quality(make_documents_df(spark, texts), indifferent), "text"
        )
        == texts[1:3]
    )


def test_predicts_held_out_labels_with_calibrated_probabilities(spark, sample_dir):
    docs_df, labels_df = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 3 == 0
    scored_df = score_quality(
        docs_df, train_quality_model(docs_df, labels_df.filter(~is_held_out))
    )
    rows = (
        scored_df.join(labels_df.filter(is_held_out), "doc_id")
        .filter("n_words >= 20")
        .collect()
    )
    scores, true_labels = np.array([(row.quality_score, row.quality) for row in rows]).T
    assert np.mean([row.kept == row.quality for row in rows]) > 0.97
    assert np.mean((scores - true_labels) ** 2) < 0.3 * true_labels.var()
    assert scores.mean() == pytest.approx(true_labels.mean(), abs=0.05)


def test_training_sample_is_bounded_and_deterministic(spark):
    docs_df = make_documents_df(spark, map(str, range(50)))
    labels_df = create_small_df(spark, [(n, 1, 0) for n in range(50)], LABELS_SCHEMA)
    duplicated_labels_df = labels_df.union(labels_df)
    first, second = (
        set(sample_labelled_docs(docs_df, df, "quality", 7).collect())
        for df in (labels_df, duplicated_labels_df)
    )
    assert first == second
    assert len(first) == 7


def test_sample_metrics_match_python_reference(spark, sample_dir):
    texts = collect_ordered_by_id(
        queries.read_table(spark, sample_dir, "documents"), "text"
    )
    rows = collect_ordered_by_id(
        queries.quality_verdicts(spark, sample_dir), *BASE_METRIC_COLUMNS, "kept"
    )
    assert [row[:-1] for row in rows] == list(map(compute_base_metrics, texts))
    assert {row[-2:] for row in rows} == {(True, False), (False, False), (False, True)}
