"""Build training shards from raw documents: filter by quality, deduplicate, decontaminate, resample and shard.

Each stage takes the output of the previous one. All but the last preserve the input columns and values.
Every stage returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.decontamination import drop_contaminated
from tillroll.llm.interim import interim_tables, write_and_reload
from tillroll.llm.mixing import mix_sources, round_robin_weights
from tillroll.llm.near_duplicates import drop_near_duplicates
from tillroll.llm.quality import drop_low_quality, train_quality_model
from tillroll.llm.queries import (
    MAX_EPOCHS,
    MIX_VOLUME,
    SHARD_COUNT,
    SOURCE_WEIGHTS,
    read_table,
)
from tillroll.llm.sharding import balance_shards
from tillroll.llm.stages import build_corpus
from tillroll.llm.superminhash import SimilarityConfig
from tillroll.session import build_session
from tillroll.settings import SettingError
from tillroll.sources.scratch import new_scratch_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality rules or by a model trained on ``labels``.

    Null and empty texts are also dropped. Duplicate rows are kept.
    """
    return drop_low_quality(
        docs, train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Of near duplicates and repeated rows keep one, with the smallest id. Texts without words are not alike."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item.

    Null texts, empty texts and uncontaminated duplicates are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def resample_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice according to its source weight, preserving its id.

    A null source is treated as a separate source. Empty texts are dropped.
    """
    return mix_sources(
        docs, round_robin_weights(SOURCE_WEIGHTS), MIX_VOLUME, MAX_EPOCHS
    )


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``size``, a ``shard`` and its own ``slot``.

    Identical texts go to the same shard. Null text is treated as empty.
    """
    return balance_shards(docs, SHARD_COUNT)


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", deduplicate_documents),
    ("decontamination", decontaminate_documents),
    ("mixing", resample_by_source),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written as Parquet to the shared directory and read back. Only the final table is retained.
    """
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with interim_tables(spark) as materialize:
        for stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return write_and_reload(
            final_stage(spark, docs, sf_dir), new_scratch_path(spark, "corpus")
        )


def main() -> None:
    """Write the training shards and show the document count after each stage."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "data_dir",
        help="the folder of the Parquet tables documents, labels and benchmark",
    )
    parser.add_argument(
        "output_dir",
        help="a new folder, or that of a stopped run in order to finish it",
    )
    args = parser.parse_args()
    try:
        build_corpus(
            build_session("tillroll-corpus"), STAGES, args.data_dir, args.output_dir
        ).show()
    except SettingError as error:
        parser.error(str(error))


if __name__ == "__main__":
    main()
