"""Run a corpus pipeline with checkpoints, so an interrupted run resumes after its last completed stage."""

import json
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.interim import write_and_reload
from tillroll.llm.queries import read_table
from tillroll.llm.sharding import write_shards
from tillroll.settings import SettingError
from tillroll.sources.storage import Storage

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def build_corpus(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str, output_dir: str
) -> DataFrame:
    """Run the stages on the ``documents`` table in ``data_dir``. The last stage must add ``shard`` and ``slot``.

    Writes each stage's output to ``stages/NAME`` and the training files to ``shards``, both under ``output_dir``.
    Writes are atomic, and existing outputs are reused. A directory initialised with a different ``data_dir`` or
    different stage names is rejected. Use a new directory after changing the input tables or a stage's logic.

    Returns ``documents`` and ``text_bytes`` totals for the input and after each ``stage``, or 0 if no rows remain.
    """
    storage = Storage(spark, output_dir)

    def write_if_absent(name: str, write: Callable[[str], object]) -> str:
        if not storage.exists(path := f"{output_dir}/{name}"):
            with storage.staging(output_dir) as staging_dir:
                write(f"{staging_dir}/output")
                storage.move(f"{staging_dir}/output", path)
        return path

    manifest = json.dumps(
        {
            "input": Storage(spark, data_dir).qualified(data_dir),
            "stages": [name for name, _ in stages],
        }
    )
    if (
        stored_manifest := storage.read_line(
            write_if_absent("recipe.json", partial(storage.write_line, line=manifest))
        )
    ) != manifest:
        raise SettingError(f"{output_dir} belongs to another run: {stored_manifest}")

    docs = read_table(spark, data_dir, "documents")
    metrics = [_compute_stage_metrics(docs, 0, "input")]
    for step, (name, stage) in enumerate(stages, 1):
        stage_path = write_if_absent(
            f"stages/{name}",
            partial(_write_stage, partial(stage, spark, docs, data_dir)),
        )
        docs = spark.read.parquet(stage_path)
        metrics.append(_compute_stage_metrics(docs, step, name))
    write_if_absent("shards", partial(write_shards, docs))
    return reduce(DataFrame.union, metrics).orderBy("step")


def _write_stage(make: Callable[[], DataFrame], path: str) -> None:
    write_and_reload(make(), path)


def _compute_stage_metrics(docs: DataFrame, step: int, stage_name: str) -> DataFrame:
    return docs.select(
        F.lit(step).alias("step"),
        F.lit(stage_name).alias("stage"),
        F.count("*").alias("documents"),
        F.zeroifnull(F.sum(F.octet_length("text"))).alias("text_bytes"),
    )
