"""Operators that number, sample or shard rows must be deterministic across task retries."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

import corpus_pipeline
from patronage.llm import queries
from tests.comparing import assert_same_rows
from tests.test_executor_loss import simulate_executor_loss


@pytest.mark.parametrize(
    "query", [corpus_pipeline.run, queries.archived_pages, queries.nearest_embeddings]
)
def test_repeated_executor_loss_does_not_change_results(spark, samples, query):
    def run_query():
        return query(spark, f"{samples}/sf0.001").collect()

    baseline = run_query()
    with ThreadPoolExecutor(1) as pool:
        future, interval_seconds = pool.submit(run_query), 0.3
        while wait([future], interval_seconds).not_done:
            simulate_executor_loss(spark)
            interval_seconds *= 1.1
    assert_same_rows(future.result(), baseline)
