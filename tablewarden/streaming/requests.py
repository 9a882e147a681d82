"""Streaming jobs that evaluate arithmetic requests and count their outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    first,
    lit,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tablewarden.operators.calculator import (
    ANSWER_COLUMNS,
    evaluate_requests,
    validate_requests,
    with_response,
)
from tablewarden.sources.dataset import Dataset
from tablewarden.streaming.control import commit_each_batch, start, stream_settings

RESPONSES = "responses"
HOURLY_OUTCOMES = "hourly_outcomes"

# Keep state in RocksDB on local disk rather than on the heap, and checkpoint only the changelog.
# Values already set on the session take precedence.
_LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Each shuffle partition has its own state store, so use few partitions for a few rows per hour.
_SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "4"}


def write_responses(
    requests: DataFrame, output_path: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Append a response per delivery to the Parquet table at ``output_path``, exactly once."""
    responses = evaluate_requests(requests.select("request_id", "body"))
    writer = responses.writeStream.format("parquet").option("path", output_path)
    return start(writer, checkpoint, interval)


def write_deduplicated_responses(
    dataset: Dataset, requests: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append one row per request to ``responses``, deduplicating by ``request_id``.

    Duplicates can arrive arbitrarily late, so there is no watermark and every id stays in state.
    """

    def append_batch(dataset: Dataset, batch_df: DataFrame) -> Dataset:
        return dataset.change().append(RESPONSES, batch_df).commit()

    spark = requests.sparkSession
    settings = {
        name: spark.conf.get(name, None) or value
        for name, value in _LARGE_STATE_CONF.items()
    }
    with stream_settings(spark, settings):
        responses = build_deduplicated_responses(requests)
        return commit_each_batch(
            dataset, RESPONSES, responses, append_batch, interval, "update"
        )


def build_deduplicated_responses(requests: DataFrame) -> DataFrame:
    """Return responses for requests not seen in an earlier micro-batch. Requires update mode.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a heavily
    repeated request causes no skew. However, it re-emits a request whenever a duplicate arrives.
    Each micro-batch has one timestamp that is stable across restarts, so a request is new if its
    earliest and latest ``seen_at`` are equal.
    """
    results = evaluate_requests(requests.select("request_id", "body"))
    by_request = results.withColumn("seen_at", current_timestamp()).groupBy(
        "request_id"
    )
    is_new = (F.min("seen_at") == F.max("seen_at")).alias("is_new")
    deduplicated = by_request.agg(
        is_new, *(first(name).alias(name) for name in ANSWER_COLUMNS)
    )
    return with_response(deduplicated.filter("is_new").drop("is_new"))


def count_outcomes(
    dataset: Dataset, requests: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain delivery counts in ``hourly_outcomes`` by hour and outcome (the error or ``ok``).

    There is no watermark, so late rows always count toward their event-time window. Windows are
    never evicted, which costs four state rows per hour.
    """

    def overwrite_counts(dataset: Dataset, batch_df: DataFrame) -> Dataset:
        return dataset.change().replace(HOURLY_OUTCOMES, batch_df).commit()

    outcome = coalesce("error", lit("ok")).alias("outcome")
    counts = (
        validate_requests(requests)
        .groupBy(window("requested_at", "1 hour"), outcome)
        .agg(count("*").alias("deliveries"))
        .select(col("window.start").alias("hour_start"), "outcome", "deliveries")
    )
    with stream_settings(requests.sparkSession, _SMALL_STATE_CONF):
        return commit_each_batch(
            dataset, HOURLY_OUTCOMES, counts, overwrite_counts, interval, "complete"
        )
