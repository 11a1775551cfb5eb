"""Test the corpus pipeline stages individually on edge-case rows and end to end on the sample data."""

from collections import Counter
from functools import partial

import pytest

import corpus_pipeline
from tests.llm.corpus import run_concurrently
from tests.llm.test_awkward_input import CONFLICTING_COLUMNS, ROWS, apply_operator
from tests.llm.test_quality import compute_base_metrics
from tests.llm.test_sharding import validate_and_get_shard_sizes
from tillroll.llm.queries import read_table

STAGES = dict(corpus_pipeline.STAGES)

# Number of null-text rows each stage keeps, out of the two in the edge-case input.
EXPECTED_NULL_TEXT_COUNTS = {
    "quality": 0,
    "near_duplicates": 2,
    "decontamination": 2,
    "mixing": 0,
    "sharding": 2,
}


@pytest.fixture(scope="module")
def results(request, spark, sample_dir):
    def run_stage(stage, session):
        return apply_operator(
            lambda docs_df: stage(session, docs_df, sample_dir), request.param, session
        )

    return run_concurrently(
        spark, {name: partial(run_stage, stage) for name, stage in STAGES.items()}
    )


@pytest.mark.parametrize("name", STAGES)
@pytest.mark.parametrize("results", [ROWS], indirect=True, ids=["awkward"])
def test_stage_does_not_modify_retained_rows(results, name):
    columns, rows = results[name].result()
    assert {row[:3] for row in rows} <= set(ROWS)
    assert sum(row.text is None for row in rows) == EXPECTED_NULL_TEXT_COUNTS[name]
    if name != "sharding":
        assert columns == ["doc_id", "text", "source", *CONFLICTING_COLUMNS.split()]
        assert {value for row in rows for value in row[3:]} == {"mine"}


@pytest.mark.parametrize("name", STAGES)
@pytest.mark.parametrize("results", [[]], indirect=True, ids=["empty"])
def test_stage_returns_no_rows_for_empty_input(results, name):
    assert results[name].result()[1] == []


def test_pipeline_applies_every_stage_to_sample(spark, sample_dir):
    result_df = corpus_pipeline.run(spark, sample_dir)
    rows = result_df.collect()
    benchmark_texts = [
        row.text for row in read_table(spark, sample_dir, "benchmark").collect()
    ]
    low_quality_ids = {
        row.doc_id
        for row in read_table(spark, sample_dir, "labels")
        .filter("quality = 0")
        .collect()
    }
    doc_id_counts = Counter(row.doc_id for row in rows)
    texts = {row.text for row in rows}
    assert len(low_quality_ids & set(doc_id_counts)) <= 0.05 * len(low_quality_ids)
    assert not any(
        compute_base_metrics(text)[-1] or any(item in text for item in benchmark_texts)
        for text in texts
    )
    assert len(texts) == len(doc_id_counts) > 600
    assert set(doc_id_counts.values()) == {1, 2}
    shard_sizes = validate_and_get_shard_sizes(result_df)
    assert len(shard_sizes) == 8
    assert max(shard_sizes) < 1.01 * min(shard_sizes)
