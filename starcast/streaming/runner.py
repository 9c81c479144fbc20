"""Run a streaming query with a versioned table as its sink."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.settings import poll_interval
from starcast.sources.scratch import materialize, scratch_scope
from starcast.sources.versioned_table import VersionedTable

BatchTransform = Callable[[DataFrame, int], DataFrame]

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def write_stream_to_table(
    table: VersionedTable,
    stream: DataFrame,
    transform: BatchTransform,
    output_mode: str = "append",
) -> DataFrame:
    """Write ``transform(batch, version)`` to a table for each micro-batch, and return the table.

    Batch n becomes version n + 1. Spark replays an interrupted batch with the same batch id, and
    table writes are idempotent per version, so each row takes effect exactly once. The same holds
    for other tables that ``transform`` writes with that version. The checkpoint is stored in the
    table's directory, so rerunning on that directory resumes the stream.
    """
    spark = table.spark

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        with scratch_scope(spark):
            # Even a replayed batch must be read in full, or stateful operators cannot commit.
            materialized_batch = materialize(batch, "batch")
            if not table.has_version(version):
                table.write(transform(materialized_batch, version), version)

    interval = poll_interval(spark)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _use_rocksdb_state_store(spark):
        query = (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{table.path}/_checkpoint")
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()

    if not table.exists():
        table.write(transform(spark.createDataFrame([], stream.schema), 0), 0)
    return table.read()


def add_to_totals(table: VersionedTable, increments: DataFrame) -> DataFrame:
    """Return the updated totals for the keys in ``increments``, summing all non-key columns."""
    if not table.exists():
        return increments
    increments = materialize(increments, "increments")
    current_totals = (
        table.read().select(increments.columns).join(increments, table.key, "left_semi")
    )
    sum_exprs = (
        F.sum(name).alias(name) for name in increments.columns if name not in table.key
    )
    return increments.unionByName(current_totals).groupBy(table.key).agg(*sum_exprs)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for streams started inside the block, unless a state store is already set."""
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is not None:
        yield
        return
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_KEY)
