"""Test interrupting and resuming a multi-stage pipeline run."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import make_documents_df
from tests.support import get_file_mtimes, values
from tillroll.llm.stages import build_corpus
from tillroll.settings import SettingError


def drop_short_texts(spark, docs, data_dir):
    return docs.filter(F.length("text") > 1)


def assign_shards_round_robin(spark, docs, data_dir):
    return docs.withColumns(
        {"shard": F.col("doc_id") % 2, "slot": F.floor(F.col("doc_id") / 2)}
    )


def fail_while_writing(spark, docs, data_dir):
    return docs.withColumn("shard", F.raise_error("stopped").cast("int"))


STAGES = [("filter", drop_short_texts), ("sharding", assign_shards_round_robin)]


@pytest.fixture
def folders(spark, tmp_path):
    make_documents_df(spark, ["one", "twö", "3", None]).write.parquet(
        str(tmp_path / "in/documents.parquet")
    )
    return str(tmp_path / "in"), str(tmp_path / "out")


def test_failed_run_resumes_after_last_completed_stage(spark, folders):
    with pytest.raises(Exception, match="stopped"):
        build_corpus(
            spark,
            [("filter", drop_short_texts), ("sharding", fail_while_writing)],
            *folders,
        )
    totals_df = build_corpus(
        spark,
        [("filter", fail_while_writing), ("sharding", assign_shards_round_robin)],
        *folders,
    )
    assert totals_df.collect() == [
        (0, "input", 4, 8),
        (1, "filter", 2, 7),
        (2, "sharding", 2, 7),
    ]
    assert values(spark.read.parquet(f"{folders[1]}/shards"), "shard", "text") == [
        (0, "one"),
        (1, "twö"),
    ]


def test_rerun_leaves_completed_output_unchanged_and_rejects_different_config(
    spark, folders
):
    data_dir, output_dir = folders
    build_corpus(spark, STAGES, data_dir, output_dir)
    mtimes_before = get_file_mtimes(output_dir)
    build_corpus(spark, STAGES, f"file://{data_dir}/", output_dir)
    for stages, input_dir in ((STAGES[1:], data_dir), (STAGES, f"{data_dir}-other")):
        with pytest.raises(SettingError, match="another run"):
            build_corpus(spark, stages, input_dir, output_dir)
    assert get_file_mtimes(output_dir) == mtimes_before


def test_stage_that_drops_all_rows_reports_zero_totals(spark, folders):
    totals_df = build_corpus(
        spark, [("filter", lambda _, docs, __: docs.limit(0)), STAGES[1]], *folders
    )
    assert totals_df.collect()[1:] == [(1, "filter", 0, 0), (2, "sharding", 0, 0)]
