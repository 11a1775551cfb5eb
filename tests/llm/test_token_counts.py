"""Test the token length histogram against direct tokenization of each text."""

import math
import os

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import make_documents_df, collect_ordered_by_id, generate_text
from tests.support import values
from tillroll.llm import queries
from tillroll.llm.token_counts import (
    count_tokens,
    length_histogram,
    length_quantiles,
    truncation_totals,
)
from tillroll.settings import SettingError

TEXTS = [
    None,
    "",
    "<|endoftext|>",
    "It's 2026,  naïve 😀\n\n",
    "same",
    "same",
    *(generate_text(n, 7 * n) for n in range(14)),
]


def get_vocabulary_path(filename):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module")
def lengths():
    tokenizer = Tokenizer.from_file(get_vocabulary_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        for text in TEXTS
    ]


@pytest.fixture(scope="module")
def histogram(spark):
    return length_histogram(
        make_documents_df(spark, TEXTS), get_vocabulary_path(queries.VOCABULARY)
    )


def test_histogram_reports_truncation_stats_for_each_length(histogram, lengths):
    rows = histogram.collect()
    assert sorted(row.n_tokens for row in rows) == sorted(set(lengths))
    for row in rows:
        longer_lengths = [length for length in lengths if length > row.n_tokens]
        assert (row.n_docs, row.total_docs, row.total_tokens) == (
            lengths.count(row.n_tokens),
            20,
            sum(lengths),
        )
        assert (row.longer_docs, row.longer_tokens) == (
            len(longer_lengths),
            sum(longer_lengths),
        )
        assert row.truncated_tokens == sum(
            min(length, row.n_tokens) for length in lengths
        )
        assert row.quantile == pytest.approx(1 - len(longer_lengths) / 20)


def test_truncation_totals_support_limits_between_and_beyond_observed_lengths(
    histogram, lengths
):
    limits = [0, 1, 50, 128, 10**6]
    expected = [
        (limit, sum(n > limit for n in lengths), sum(min(n, limit) for n in lengths))
        for limit in limits
    ]
    assert values(truncation_totals(histogram, limits)) == expected


def test_quantiles_use_nearest_rank(histogram, lengths):
    percentiles = [0, 35, 50, 99, 100]
    expected = {
        (percentile / 100, sorted(lengths)[max(math.ceil(percentile / 5) - 1, 0)])
        for percentile in percentiles
    }
    assert (
        set(
            values(
                length_quantiles(
                    histogram, [percentile / 100 for percentile in percentiles]
                )
            )
        )
        == expected
    )


def test_supports_hugging_face_and_sentencepiece_vocabularies(spark, lengths):
    docs_df = make_documents_df(spark, TEXTS)
    sentencepiece_path = get_vocabulary_path("piece_bpe_32k.model")
    assert (
        collect_ordered_by_id(
            count_tokens(docs_df, get_vocabulary_path("byte_bpe_50k.json")), "n_tokens"
        )
        == lengths
    )
    encoded = SentencePieceProcessor(model_file=sentencepiece_path).encode(
        [text or "" for text in TEXTS]
    )
    assert collect_ordered_by_id(
        count_tokens(docs_df, sentencepiece_path), "n_tokens"
    ) == list(map(len, encoded))
    with pytest.raises(SettingError):
        count_tokens(docs_df, "words.txt")


def test_counts_all_tokens_in_very_long_character_runs(spark):
    docs_df = make_documents_df(spark, ["a" * 2_000_000, "x" + " " * 2_000_000 + "y"])
    assert collect_ordered_by_id(
        count_tokens(docs_df, get_vocabulary_path(queries.VOCABULARY)), "n_tokens"
    ) == [500_000, 2_000_001]


def test_empty_corpus_has_empty_histogram_and_zero_totals(spark):
    histogram_df = length_histogram(
        make_documents_df(spark, []), get_vocabulary_path(queries.VOCABULARY)
    )
    assert histogram_df.collect() == []
    assert values(truncation_totals(histogram_df, [8])) == [(8, 0, 0)]
    assert values(length_quantiles(histogram_df, [0.5])) == [(0.5, None)]


def test_sample_histogram_counts_every_document(spark, sample_dir):
    rows = queries.token_length_histogram(spark, sample_dir).collect()
    assert (
        sum(row.n_docs for row in rows)
        == queries.read_table(spark, sample_dir, "documents").count()
    )
