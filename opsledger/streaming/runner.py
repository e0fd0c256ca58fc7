"""Starting, supervising and finishing streaming queries.

Every query gets its own checkpoint folder, so a restarted query resumes from
its last committed batch and counts nothing twice. Several queries may share
one source; ``await_all`` watches them together and stops the rest as soon as
one fails, then raises that failure.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


@dataclass(frozen=True)
class Trigger:
    """When micro-batches run: ``available_now`` drains what is there and stops;
    otherwise a batch starts every ``interval`` (e.g. ``"10 seconds"``)."""

    available_now: bool = True
    interval: str | None = None

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        if self.interval:
            return writer.trigger(processingTime=self.interval)
        return writer


AVAILABLE_NOW = Trigger()


@contextmanager
def state_partitions(spark, n: int | None) -> Iterator[None]:
    """Start stateful queries with ``n`` state partitions, then restore the session.

    A query keeps the shuffle-partition count it first started with (it is
    recorded in its checkpoint), so this only matters for a first start;
    aggregates over a few dozen keys need a handful of partitions, not the
    hundreds sized for batch shuffles.
    """
    if not n:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def checkpoint_of(run_dir: str, name: str) -> str:
    return posixpath.join(run_dir, "checkpoints", name)


def start_file_sink(
    df: DataFrame,
    path: str,
    checkpoint: str,
    *,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
    trigger: Trigger = AVAILABLE_NOW,
    name: str | None = None,
) -> StreamingQuery:
    """Append to a file sink; its metadata log makes the output exactly-once."""
    writer = df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return trigger.apply(writer).start(path)


def start_foreach_batch(
    df: DataFrame,
    fn: Callable[[DataFrame, int], None],
    checkpoint: str,
    *,
    output_mode: str = "append",
    trigger: Trigger = AVAILABLE_NOW,
    name: str | None = None,
) -> StreamingQuery:
    """Run ``fn(batch, batch_id)`` per micro-batch; ``fn`` must be idempotent per
    ``batch_id`` because a failed batch is replayed after restart."""
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(fn)
    if name:
        writer = writer.queryName(name)
    return trigger.apply(writer).start()


def await_all(queries: Sequence[StreamingQuery], poll_seconds: float = 0.5) -> None:
    """Wait until every query ends; if one fails, stop the others and raise."""
    pending = list(queries)
    while pending:
        for q in list(pending):
            try:
                done = q.awaitTermination(poll_seconds)
            except Exception:
                pending.remove(q)
                for other in pending:
                    other.stop()
                raise
            if done:
                pending.remove(q)


def run_with_restarts(start: Callable[[], Sequence[StreamingQuery]], attempts: int = 3) -> None:
    """Run the queries ``start()`` returns until they finish.

    When one fails, the others are stopped and all are started again from
    their checkpoints, which replays the failed batch; after ``attempts``
    failed runs the last failure is raised. Sinks must be idempotent per
    batch (file sinks and the batch-folder writers here are).
    """
    for attempt in range(1, attempts + 1):
        try:
            await_all(list(start()))
            return
        except Exception:
            if attempt == attempts:
                raise
