"""Replay stored tables through a streaming job to see what it would have produced."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession

from pulseband.runtime import configured, new_scratch_folder
from pulseband.sources.deliveries import StagedDeliveries, delivery_by_equal_spans
from pulseband.streaming.inbox import Inbox
from pulseband.streaming.job import StreamJob


def replay(
    spark: SparkSession,
    data_dir: str,
    job_factory: Callable[[Inbox, str], StreamJob],
    num_runs: int = 3,
    delivery: Column | None = None,
    landing_order: Callable[[set[str]], Sequence[str]] = sorted,
    disorder: timedelta = timedelta(0),
    state_partitions: int | None = None,
    archive: bool = False,
    meanwhile: Callable[[set[str]], None] = lambda pending: None,
) -> DataFrame:
    """Run a job over the full contents of its input tables and return its result unchanged.

    The job is run `num_runs` times, as if by a scheduler, with the deliveries split evenly across runs. By default each
    run gets one delivery, covering an equal span of arrival time. Otherwise `delivery` gives each row's delivery name,
    and `landing_order` orders those names. Before each run, `meanwhile` is called with the deliveries still pending.
    Spark never coalesces streaming state partitions, and a replay needs no headroom for growth, so `state_partitions`
    defaults to one per cluster core.
    """
    deliveries = StagedDeliveries(spark)
    inbox = Inbox(spark, deliveries.inbox, disorder, archive=archive)
    job = job_factory(inbox, new_scratch_folder(spark, "replay"))
    if delivery is None:
        delivery = delivery_by_equal_spans(spark, data_dir, job.tables, num_runs)
    deliveries.cut(data_dir, job.tables, delivery)

    names = landing_order(deliveries.waiting)
    settings = {
        "spark.sql.shuffle.partitions": str(
            state_partitions or spark.sparkContext.defaultParallelism
        )
    }
    for run_index in range(num_runs):
        deliveries.land(
            names[
                run_index
                * len(names)
                // num_runs : (run_index + 1)
                * len(names)
                // num_runs
            ]
        )
        meanwhile(deliveries.waiting)
        more_follows = run_index < num_runs - 1
        if not more_follows:
            inbox.close()
        with configured(spark, settings):
            job.run(more_follows=more_follows)
    return job.result()
