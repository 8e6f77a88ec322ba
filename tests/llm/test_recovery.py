"""Check that results are unchanged after losing a worker and all its shuffle files."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from claimflow.llm.decontamination import drop_contaminated
from claimflow.llm.lines import drop_repeated_lines
from claimflow.llm.mixing import mix_sources
from claimflow.llm.near_duplicates import near_duplicate_groups
from claimflow.llm.shards import write_training_shards
from claimflow.llm.substrings import remove_repeated_passages
from tests.comparison import assert_rows_equal, to_tuples
from tests.llm.corpus import make_dataframe, text

# Spark aborts a stage after four consecutive failed attempts.
NUM_FAILURES = 3
ROWS = [
    (
        doc_id,
        f"{text(doc_id % 70, 120)}\n{text(-doc_id, doc_id % 30)}",
        "abc"[doc_id % 3],
    )
    for doc_id in range(200)
]


def decontaminate(docs):
    benchmark = make_dataframe(
        docs.sparkSession, [(1, text(5, 20))], "item_id long, text string"
    )
    return drop_contaminated(docs, benchmark)


# Values are (operator, jobs between worker losses). Each interval spreads the failures over the run.
OPERATORS = {
    "passages": (lambda docs: remove_repeated_passages(docs, task_bytes=20_000), 2),
    "lines": (drop_repeated_lines, 2),
    "decontamination": (decontaminate, 3),
    "mixing": (
        lambda docs: mix_sources(docs, (5, 2, 1), block_words=64).texts(docs),
        9,
    ),
    "shards": (
        lambda docs: write_training_shards(docs, shard_sequences=4).drop("path"),
        4,
    ),
    "near_duplicates": (near_duplicate_groups, 15),
}


@contextmanager
def losing_the_worker(spark, jobs_apart: int) -> Iterator[list[int]]:
    """Periodically simulate losing the only worker, yielding a list of the job count at each failure."""
    context = spark._jsc.sc()
    stop_event = threading.Event()
    failures = []
    scheduler = context.dagScheduler()
    host = context.env().blockManager().blockManagerId().host()

    def inject_failures(last_job_count: int) -> None:
        while len(failures) < NUM_FAILURES and not stop_event.wait(0.001):
            if (job_count := scheduler.numTotalJobs()) >= last_job_count + jobs_apart:
                scheduler.workerRemoved("worker", host, "lost on purpose")
                failures.append(last_job_count := job_count)

    injector_thread = threading.Thread(
        target=inject_failures, args=[scheduler.numTotalJobs()]
    )
    injector_thread.start()
    try:
        yield failures
    finally:
        stop_event.set()
        injector_thread.join()


@pytest.mark.parametrize("name", OPERATORS)
def test_results_are_unchanged_after_worker_loss(spark, tmp_path, name):
    operator, jobs_apart = OPERATORS[name]
    make_dataframe(spark, ROWS).write.parquet(f"{tmp_path}/documents")
    # Repartition so every read of the documents depends on shuffle files that are lost with the worker.
    docs = spark.read.parquet(f"{tmp_path}/documents").repartition(6, "doc_id")
    expected = to_tuples(operator(docs))
    with losing_the_worker(spark, jobs_apart) as failures:
        actual = to_tuples(operator(docs))
    assert failures and expected
    assert_rows_equal(actual, expected)
