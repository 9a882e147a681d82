"""Start and stop streaming queries and commit their micro-batches.

Every stream takes a trigger ``interval`` such as ``"30 seconds"``. Without one, it processes the
available data and terminates (``availableNow``), which suits a scheduled job.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tablewarden.runtime.scratch import scratch_scope
from tablewarden.sources.dataset import Dataset

_POLL_SECONDS = 0.1

_settings_lock = threading.RLock()


def start(
    writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query, resuming from ``checkpoint`` if it exists."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


@contextmanager
def stream_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Streams started in the block keep a copy of them."""
    with _settings_lock:
        previous_settings = {name: spark.conf.get(name, None) for name in settings}
        for name, value in settings.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def commit_each_batch(
    dataset: Dataset,
    name: str,
    stream: DataFrame,
    job: Callable[[Dataset, DataFrame], Dataset],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Apply each micro-batch to ``dataset`` exactly once. ``job`` must make a single commit.

    Spark replays the last micro-batch after a crash. The batch id is committed atomically with
    the data, so a replay is detected and skipped. The checkpoint is stored under the dataset
    root, since neither is meaningful without the other.
    """
    last_batch_key = f"last batch of {name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal dataset
        dataset = dataset.newest()
        if batch_id > dataset.notes.get(last_batch_key, -1):
            with scratch_scope():
                dataset = job(dataset.with_note(last_batch_key, batch_id), batch_df)
        else:
            # Stateful operators commit their state only if the micro-batch is evaluated.
            batch_df.write.format("noop").mode("append").save()

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return start(writer, f"{dataset.root}/_checkpoints/{name}", interval)


def run_until_stopped(
    query: StreamingQuery, stop_event: threading.Event, grace_seconds: float = 60
) -> None:
    """Block until the query terminates or fails, or stop it gracefully once ``stop_event`` is set.

    The in-flight micro-batch gets ``grace_seconds`` to finish. If it is interrupted, no data is
    lost: the batch is reprocessed on restart.
    """
    while not stop_event.is_set():
        if query.awaitTermination(_POLL_SECONDS):
            return
    deadline = time.monotonic() + grace_seconds
    last_progress_ts = _get_last_progress_timestamp(query)
    while (
        query.status["isTriggerActive"]
        and _get_last_progress_timestamp(query) == last_progress_ts
        and time.monotonic() < deadline
    ):
        time.sleep(_POLL_SECONDS)
    query.stop()


def _get_last_progress_timestamp(query: StreamingQuery) -> str | None:
    progress = query.lastProgress
    return progress.timestamp if progress else None
