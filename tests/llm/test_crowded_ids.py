"""Test operators that distinguish duplicate rows on skewed input dominated by copies of one row."""

from collections import Counter
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import generate_text, run_concurrently
from tests.llm.test_awkward_input import apply_operator
from tests.llm.test_mixing import NO_COALESCE_CONF
from tests.support import override_conf
from tillroll.llm.frames import REPEATS_PER_TASK
from tillroll.llm.mixing import plan_mix, round_robin_weights
from tillroll.llm.near_duplicates import drop_near_duplicates
from tillroll.llm.sharding import balance_shards

ROWS = [
    *[(None, generate_text("hot", 30), None)] * 600,
    *[(0, generate_text(i % 3, 30), "web") for i in range(60)],
    *[(0, None, "web")] * 20,
    *[(i // 2, generate_text(i // 2, 20), "news") for i in range(10, 50)],
]

OPERATORS = {
    "mixing": lambda docs: plan_mix(docs, round_robin_weights([2, 1]), 1.3),
    "sharding": lambda docs: balance_shards(docs, 3),
    "near duplicates": drop_near_duplicates,
}
LIMITS = GATHERED, SCATTERED = len(ROWS), 10


@pytest.fixture(scope="module")
def results(spark):
    def run_with_limit(operator, limit, session):
        with override_conf(
            session, {**NO_COALESCE_CONF, REPEATS_PER_TASK.key: str(limit)}
        ):
            return apply_operator(
                lambda docs: operator(docs).withColumn("task", F.spark_partition_id()),
                ROWS,
                session,
            )[1]

    jobs = {
        (name, limit): partial(run_with_limit, operator, limit)
        for name, operator in OPERATORS.items()
        for limit in LIMITS
    }
    return run_concurrently(spark, jobs)


@pytest.mark.parametrize("name", OPERATORS)
def test_salting_skewed_id_does_not_change_results(results, name):
    unsalted_rows, salted_rows = (
        Counter(row[:-1] for row in results[name, limit].result()) for limit in LIMITS
    )
    assert salted_rows == unsalted_rows
    assert {row[:3] for row in salted_rows} == set(ROWS)


@pytest.mark.parametrize("name", ["mixing", "sharding"])
def test_spreads_skewed_id_across_partitions(results, name):
    unsalted_max_rows, salted_max_rows = (
        max(
            Counter(
                row.task for row in results[name, limit].result() if row.doc_id is None
            ).values()
        )
        for limit in LIMITS
    )
    assert unsalted_max_rows == 600
    assert salted_max_rows < 150
