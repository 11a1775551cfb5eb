"""Test every operator on nulls, empty and very long texts, duplicate rows, conflicting column names and empty input."""

import os
from collections import Counter
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    generate_text,
    run_concurrently,
)
from tillroll.llm.decontamination import find_contamination
from tillroll.llm.licenses import scan_licenses
from tillroll.llm.mixing import plan_mix, round_robin_weights
from tillroll.llm.near_duplicates import group_near_duplicates
from tillroll.llm.quality import score_quality, train_quality_model
from tillroll.llm.queries import VOCABULARY
from tillroll.llm.repeats import remove_repeats
from tillroll.llm.sharding import balance_shards, pack_shards
from tillroll.llm.token_counts import count_tokens
from tillroll.llm.toxicity import score_toxicity, train_toxicity_model
from tillroll.sources.scratch import create_small_df

ROWS = [
    (1, None, "web"),
    (2, "", None),
    (3, " \t\n", "web"),
    (4, generate_text(4, 80), "news"),
    (4, generate_text(4, 80), "news"),
    (4, generate_text(5, 80), "news"),
    (None, generate_text(6, 80), None),
    (None, None, None),
    (7, generate_text(7, 120_000), "web"),
    (8, "z" * 30_000 + " " * 30_000 + "\0 😀", "web"),
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """key _key _fact _value _original size Count copies target taken shard slot n_tokens score predicted kept
    n_words licenses terms spans n_bytes kept_bytes item_id contaminated component_id label features content a.b
    _serial _crowded_id repeat fact stretch"""


def _make_labels_df(docs):
    return create_small_df(
        docs.sparkSession,
        [(1, 0, 0), (2, None, None), (4, 1, 1), (4, 0, 0), (None, 1, 1)],
        LABELS_SCHEMA,
    )


def _make_benchmark_df(docs):
    return create_small_df(
        docs.sparkSession,
        [(None, generate_text(6, 30)), (1, None), (2, "")],
        "item_id long, text string",
    )


# Each entry is (operator, output column, expected value for document 1, whose text is null).
OPERATORS = {
    "mixing": (lambda docs: plan_mix(docs, round_robin_weights([2, 1])), "taken", 0),
    "tokens": (
        lambda docs: count_tokens(docs, f"{os.environ['TOKENIZER_DIR']}/{VOCABULARY}"),
        "n_tokens",
        0,
    ),
    "toxicity": (
        lambda docs: score_toxicity(
            docs, train_toxicity_model(docs, _make_labels_df(docs))
        ),
        "n_clauses",
        0,
    ),
    "equal shards": (lambda docs: balance_shards(docs, 3), "size", 1),
    "full shards": (lambda docs: pack_shards(docs, 2000), "size", 1),
    "licenses": (scan_licenses, "terms", "none"),
    "repeats": (remove_repeats, "kept_text", ""),
    "contamination": (
        lambda docs: find_contamination(docs, _make_benchmark_df(docs)),
        "contaminated",
        False,
    ),
    "quality": (
        lambda docs: score_quality(
            docs, train_quality_model(docs, _make_labels_df(docs))
        ),
        "kept",
        False,
    ),
    "near duplicates": (group_near_duplicates, "component_id", 1),
}


def apply_operator(operator, rows, spark):
    """Apply the operator to the rows with the conflicting columns added. Return the output column names and rows."""
    docs = create_small_df(spark, rows, DOCUMENTS_SCHEMA)
    result_df = operator(
        docs.select(
            "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS.split())
        )
    )
    return result_df.columns, result_df.collect()


@pytest.fixture(scope="module")
def results(request, spark):
    return run_concurrently(
        spark,
        {
            name: partial(apply_operator, case[0], request.param)
            for name, case in OPERATORS.items()
        },
    )


@pytest.mark.parametrize("name", OPERATORS)
@pytest.mark.parametrize("results", [ROWS], indirect=True, ids=["awkward"])
def test_preserves_input_rows_and_columns(results, name):
    _, output_column, expected_for_null_text = OPERATORS[name]
    columns, rows = results[name].result()
    assert Counter((row.doc_id, row.text, row.source) for row in rows) == Counter(ROWS)
    assert len({column.lower() for column in columns}) == len(columns)
    assert {
        row[column]
        for row in rows
        for column in ("key", "_key", "_fact", "_value", "Count", "a.b")
    } == {"mine"}
    assert [row[output_column] for row in rows if row.doc_id == 1] == [
        expected_for_null_text
    ]


@pytest.mark.parametrize("name", OPERATORS)
@pytest.mark.parametrize("results", [[]], indirect=True, ids=["empty"])
def test_empty_input_returns_no_rows(results, name):
    columns, rows = results[name].result()
    assert OPERATORS[name][1] in columns
    assert rows == []
