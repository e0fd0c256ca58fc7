"""Streaming outputs kept as tables.

Two shapes, both written with ``foreachBatch`` into ``<path>/batch_id=<n>``.
Each batch folder belongs to its query (below the query's run folder); when
a batch is replayed after a failure, its folder is written again as a whole,
replacing what the failed attempt left, so the result is exactly-once:

* **snapshots** (complete mode): each batch writes the whole current result,
  ordered; the current result is the newest batch.
* **upsert logs** (update mode): each batch writes only the groups it changed;
  the current result is each key's row from its newest batch. The log is also
  what a downstream consumer reads as the topic of updated rows.
* **partials** (stateless): each batch writes mergeable partial aggregates of
  its own rows; the current result merges them, so the stream keeps no state.
* **folded partials**: as before, but every few batches one writes the merged
  partials of all batches so far, and folders that no reader needs go.

But for the last shape, folders keep every batch; reading the current result
touches only the newest snapshot, or merges the log.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from opsledger.operators.latest import latest_per_key
from opsledger.session import complete_folders, remove_own_folder

BATCH_COL = "batch_id"


def _batch_path(path: str, batch_id: int) -> str:
    return posixpath.join(path, f"{BATCH_COL}={batch_id}")


def init_batches(spark: SparkSession, path: str, schema: StructType) -> None:
    """Create the sink folder with an empty, schema-carrying batch ``-1``, so
    it can be read before (or without) any micro-batch. A resumed query finds
    it in place and leaves it as it is."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(_batch_path(path, -1))


def snapshot_writer(path: str, order: Sequence[Column] = ()) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each complete result, sorted, as one file."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch.orderBy(*order) if order else batch
        out.coalesce(1).write.mode("overwrite").parquet(_batch_path(path, batch_id))

    return write


_BATCH_DIR = re.compile(rf"/{BATCH_COL}=(-?\d+)/")


def newest_batch(snapshots: DataFrame) -> int:
    """The highest batch id among the files of a batch-partitioned sink, taken
    from the file listing alone (no data is read)."""
    ids = [int(m.group(1)) for f in snapshots.inputFiles() if (m := _BATCH_DIR.search(f))]
    return max(ids, default=-1)


def read_latest_snapshot(spark: SparkSession, path: str, order: Sequence[Column] = ()) -> DataFrame:
    """The newest snapshot under ``path`` (empty when none was written).

    Only the newest batch folder is scanned: the batch id is a literal
    partition filter, so older snapshots are pruned at listing time.
    """
    snapshots = spark.read.parquet(path)
    current = snapshots.where(F.col(BATCH_COL) == newest_batch(snapshots)).drop(BATCH_COL)
    return current.orderBy(*order) if order else current


def upsert_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending the groups a batch changed."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(path, batch_id))

    return write


def read_upserts(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Each key's row from the newest batch that changed it."""
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in keys and c != BATCH_COL]
    return latest_per_key(log, keys, [BATCH_COL], values).drop(BATCH_COL)


def partials_writer(path: str, partial: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing ``partial(batch)``, the batch's own
    mergeable partial aggregates, to its batch folder.

    The stream then keeps no state at all: however many keys accumulate over
    time, each micro-batch only aggregates its own rows, and readers merge the
    partials (sums add, maxima take the maximum).
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        partial(batch).write.mode("overwrite").parquet(_batch_path(path, batch_id))

    return write


_FOLD, _BATCH = "upto", "batch"


def _current_folders(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    """Batch ids and names of the newest complete fold, if any, and of the complete batches after it."""
    found = [(int(number), kind) for kind, _, number in (name.partition("=") for name in complete_folders(spark, path))]
    fold = max((number for number, kind in found if kind == _FOLD), default=-1)
    return sorted((n, f"{kind}={n}") for n, kind in found if n > fold or (n == fold and kind == _FOLD))


def folding_writer(
    path: str, partial: Callable[[DataFrame], DataFrame], merge: Callable[[DataFrame], DataFrame], every: int = 20
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes ``partial(batch)``, and at each ``every``-th folder a merge of all so far.

    ``merge`` combines partials into partials of the same columns. A folder counts
    from when its job has finished, so readers see whole batches only. A repeated
    batch finds its folder and changes nothing. A fold leaves the folders that it
    replaces for readers that have begun, and for a repetition of its own batch;
    the next fold removes them. Only folders of this very writer are removed: a
    restarted stream leaves at most ``2 * every`` unused ones of the run before.
    """
    written: list[tuple[int, str]] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        current = _current_folders(spark, path)
        if current and current[-1][0] >= batch_id:
            return
        rows, kind = partial(batch), _BATCH
        if len(current) >= every:
            earlier = spark.read.schema(rows.schema).parquet(*(posixpath.join(path, name) for _, name in current))
            rows, kind = merge(rows.unionByName(earlier)), _FOLD
        name = f"{kind}={batch_id}"
        rows.write.mode("overwrite").parquet(posixpath.join(path, name))
        if kind == _FOLD:
            for old in [entry for entry in written if entry < current[0]]:
                remove_own_folder(spark, posixpath.join(path, old[1]))
                written.remove(old)
        written.append((batch_id, name))

    return write


def read_folded(spark: SparkSession, path: str, schema: StructType, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The merged partials of all complete batches that ``folding_writer`` wrote to ``path``."""
    current = [posixpath.join(path, name) for _, name in _current_folders(spark, path)]
    return merge(spark.read.schema(schema).parquet(*current) if current else spark.createDataFrame([], schema))
