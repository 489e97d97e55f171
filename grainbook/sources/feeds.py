"""Consume file feeds with Structured Streaming, processing each micro-batch with effectively-once semantics."""

from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from grainbook.sources.folders import as_pattern
from grainbook.sources.schemas import TableSpec
from grainbook.sources.scratch import temporary_results
from grainbook.sources.stored import StoredTable
from grainbook.sources.tables import (
    Inputs,
    SchemaMismatch,
    Source,
    validate_file_schemas,
    conform_to_spec,
    get_schema_groups,
)

# Streaming state grows with the data, so use RocksDB to keep it on executor disk rather than on the heap, unless the
# session overrides this. State is checkpointed to the target in either case.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and batch size options for a file stream.

    If ``every`` is unset, the job processes all available files and returns. With an interval such as "1 minute", it
    polls for new files at that interval until stopped.
    """

    every: str | None = None
    files_per_batch: int = 10_000


def create_stream_reader(
    spark: SparkSession, options: StreamOptions
) -> DataStreamReader:
    """Create a stream reader for an append-only file feed. Files must not change once they have been read."""
    # By default, Spark ignores files more than a week older than the newest one.
    return spark.readStream.options(
        maxFilesPerTrigger=options.files_per_batch, maxFileAge="36500d"
    )


def stream_table(
    spark: SparkSession, source: Source, spec: TableSpec, options: StreamOptions
) -> DataFrame:
    """Read a source table as a file stream with its declared columns. The directory may initially be empty.

    All files must share one schema. This is validated only for files present when the stream starts.
    """
    # Skip unreadable files, as an already processed file may since have been corrupted.
    # A corrupt new file still fails the stream itself.
    inputs = Inputs.of(source)
    schema_groups = get_schema_groups(spark, source, spec, skip_unreadable=True)
    validate_file_schemas(schema_groups, spec)
    if (
        len(
            {
                frozenset(column.simpleString() for column in schema)
                for schema, _ in schema_groups
            }
        )
        > 1
    ):
        raise SchemaMismatch(
            f"The files of the feed {spec.name} differ in the names or types of their columns"
        )
    schema = schema_groups[0].schema if schema_groups else spec.ddl
    # The file source treats a plain path as a directory; a glob pattern can also match a single file.
    pattern = f"{as_pattern(inputs.folder_of(spec))}/{{{spec.name}}}.parquet"
    return inputs.with_units_matched(
        conform_to_spec(
            create_stream_reader(spark, options).schema(schema).parquet(pattern), spec
        ),
        spec,
    )


def _start_query(stream_df: DataFrame, writer: DataStreamWriter) -> StreamingQuery:
    """Start the query with the state store defaults applied.

    A query copies the session config on startup, so the config can be restored immediately afterwards.
    """
    conf = stream_df.sparkSession.conf
    unset_keys = [key for key in _STATE_SETTINGS if conf.get(key, None) is None]
    for key in unset_keys:
        conf.set(key, _STATE_SETTINGS[key])
    try:
        return writer.start()
    finally:
        for key in unset_keys:
            conf.unset(key)


def process_stream(
    stream_df: DataFrame,
    target_table: StoredTable,
    handler: Callable[[DataFrame, str], None],
    options: StreamOptions,
) -> None:
    """Call ``handler(batch_df, label)`` for each new micro-batch, storing the checkpoint under ``target_table``.

    On restart, Spark replays the unfinished batch with the same rows and label. The label acts as an idempotency key,
    so writes already committed under it are not repeated.
    """
    query_id: Future[str] = Future()

    def process_batch(batch_df: DataFrame, batch_id: int | str) -> None:
        with temporary_results(stream_df.sparkSession):
            handler(batch_df, f"{query_id.result()}-{batch_id}")

    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    query = _start_query(
        stream_df,
        writer.option("checkpointLocation", f"{target_table.path}/_checkpoint"),
    )
    query_id.set_result(query.id)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not target_table.exists():
        # A feed with no files triggers no batches, so process an empty one to create the job's tables.
        process_batch(
            stream_df.sparkSession.createDataFrame([], stream_df.schema), "empty"
        )
