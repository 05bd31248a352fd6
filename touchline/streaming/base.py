"""Base class and helpers for checkpointed streaming jobs with idempotent micro-batches."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline.operators.requests import id_table
from touchline.session import get_broadcast_row_limit
from touchline.sources.folders import checkpoint_to_shared_folder
from touchline.sources.store import KeyedTable, StoredTable

# Late rows must not be dropped, so there is no watermark and deduplication state never expires.
# Default to RocksDB to keep that state on disk instead of the heap. Session settings take priority.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
NUM_SALT_BUCKETS = 256


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables in one shared folder.

    Restarting with the same folder resumes the job, and Spark replays any unfinished batch with
    the same batch ID. Jobs use that ID as the write version and read their tables as of before
    that version, which gives exactly-once semantics.
    """

    table: StoredTable

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def set_up(self) -> None:
        """Materialize the static data that the micro-batches need. Called on every start."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply streaming transformations, which may be stateful, ahead of ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch of prepared rows."""

    def result(self) -> DataFrame:
        """Return the job's result as of the last completed batch."""
        return self.table.read()

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` or, by default, with ``availableNow``."""
        self.set_up()
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream_df)
            .writeStream.foreachBatch(self._run_batch)
            .trigger(**trigger)
        )
        with _use_state_defaults(self.spark):
            return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, stop, and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # count() evaluates every partition of the stateful stage, which commits its state.
            if batch_df.count():
                self.apply(batch_df, batch_id)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within the context. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def deduplicate_stream(
    stream_df: DataFrame, keys: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate a stream across all batches on ``keys``, which defaults to all columns.

    Streaming deduplication has no map-side combine before the shuffle. Deduplicating on a salted
    key first keeps a heavily duplicated key from overloading a single task.
    """
    keys = list(keys or stream_df.columns)
    salted_df = stream_df.withColumn("_lane", F.spark_partition_id() % NUM_SALT_BUCKETS)
    return salted_df.dropDuplicates([*keys, "_lane"]).drop("_lane").dropDuplicates(keys)


def add_to_totals(table: KeyedTable, deltas: DataFrame, batch_id: int) -> None:
    """Add a batch's ``deltas`` to the per-key running totals in ``table``."""
    previous_totals = table.read(before=batch_id).withColumn("_touched", F.lit(False))
    sum_exprs = (
        F.sum(name).alias(name) for name in table.schema.names if name not in table.keys
    )
    totals = (
        deltas.withColumn("_touched", F.lit(True))
        .unionByName(previous_totals)
        .groupBy(*table.keys)
        .agg(*sum_exprs, F.bool_or("_touched").alias("_touched"))
    )
    table.upsert(totals.filter("_touched"), batch_id)


def get_batch_player_ids(batch_df: DataFrame) -> DataFrame:
    """Return the batch's distinct ``player_id`` values, with a broadcast hint if small enough.

    A semi join on these IDs selects the batch's stored rows without shuffling unrelated rows.
    """
    # Checkpoint to truncate the lineage. Otherwise, joining a stateful batch to a DataFrame derived
    # from it would bypass the cache and rerun the state update.
    ids = checkpoint_to_shared_folder(id_table(batch_df.sparkSession, batch_df))
    return (
        F.broadcast(ids)
        if ids.count() <= get_broadcast_row_limit(batch_df.sparkSession)
        else ids
    )


@contextmanager
def _use_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the ``STATE_DEFAULTS`` that the session has not set.

    A query copies the session config when it starts, so the defaults are only needed then.
    """
    unset_keys = [key for key in STATE_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
