"""Helpers to start, catch up and replay streaming jobs.

The jobs do not use Spark's state store. State is kept in tables, partitioned so that a micro-batch reads only
what it needs. A job can therefore change its partition count on any restart, and late rows are never dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from landfall.lake.batches import BatchLog
from landfall.lake.seen import Deduplicator
from landfall.session import using_settings
from landfall.storage import Folder, child_path, scratch_path, short_lived_stages


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that is ready to start, with a reader for its output so far.

    Progress is checkpointed under `<output>/_checkpoints/<name>` after each batch, and the job resumes from there.
    """

    name: str
    writer: DataStreamWriter
    output: str
    result: Callable[[], DataFrame]

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query with the given trigger, defaulting to a one-minute processing-time trigger."""
        writer = self.writer.trigger(**(trigger or {"processingTime": "1 minute"}))
        return writer.option(
            "checkpointLocation", child_path(self.output, f"_checkpoints/{self.name}")
        ).start()

    def catch_up(self) -> None:
        """Process all currently available input and stop, as in a scheduled run."""
        self.start(availableNow=True).awaitTermination()


def watch_folder(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    batch_bytes: int = 64 << 30,
    max_file_age: timedelta = timedelta(days=36_500),
) -> DataFrame:
    """Stream Parquet files from a folder recursively, with a soft limit of `batch_bytes` per micro-batch.

    Spark tracks the names of files up to `max_file_age` older than the newest, and silently skips older files.
    The default skips nothing. If the maximum arrival delay is known, lower it to bound the number of tracked files.
    """
    age = f"{int(max_file_age.total_seconds())}s"
    options = {
        "maxBytesPerTrigger": batch_bytes,
        "recursiveFileLookup": True,
        "maxFileAge": age,
    }
    return spark.readStream.schema(schema).options(**options).parquet(path)


def create_landing_job(
    name: str,
    stream: DataFrame,
    deduplicator: Deduplicator,
    output: str,
    write_batch: Callable[[DataFrame, str], object],
    read_result: Callable[[], DataFrame],
) -> StreamJob:
    """Create a job that calls `write_batch` with each micro-batch's previously unseen rows and a base output path.

    Rows are written exactly once, even if Spark replays a batch after a restart.
    """
    batch_log = BatchLog(stream.sparkSession, output, name)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Streaming sessions disable adaptive query execution, which skewed keys and large date partitions need.
        aqe_context = using_settings(
            batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        )
        with aqe_context, short_lived_stages(stream.sparkSession):
            batch_log.land_once(
                batch_id,
                lambda draft_path: write_batch(
                    deduplicator.first_arrivals(batch, output, draft_path, name),
                    draft_path,
                ),
            )

    return StreamJob(
        name, stream.writeStream.foreachBatch(process_batch), output, read_result
    )


def replay(
    job_factory: Callable[..., StreamJob],
    *tables: DataFrame,
    batches_per_run: Sequence[int] = (2, 1),
) -> DataFrame:
    """Replay stored tables through a streaming job to backfill its output, and return the result.

    Each table becomes one input stream for `job_factory`. All rows arrive unchanged, in no particular order, over
    several runs of the job that each resume from the checkpoint.
    """
    feeds = [_ReplayFeed(table, sum(batches_per_run)) for table in tables]
    for n_batches in batches_per_run:
        job = job_factory(*(feed.stream() for feed in feeds))
        query = job.start(processingTime="0 seconds")
        try:
            for _ in range(n_batches):
                for feed in feeds:
                    feed.deliver()
                query.processAllAvailable()
        finally:
            query.stop()
    return job.result()


class _ReplayFeed:
    """Randomly splits a table into batches and moves them into a streaming source folder one at a time."""

    def __init__(self, table: DataFrame, n_batches: int) -> None:
        self._spark = table.sparkSession
        self._schema = table.schema
        root = Folder(self._spark, scratch_path(self._spark, "feed"))
        self._inbox = root / "inbox"
        self._inbox.make()
        batched = table.withColumn("delivery", F.floor(F.rand(seed=0) * n_batches))
        batched.write.parquet((root / "waiting").path, partitionBy="delivery")
        self._waiting = enumerate(
            root / "waiting" / f"delivery={batch_id}" for batch_id in range(n_batches)
        )

    def stream(self) -> DataFrame:
        return watch_folder(self._spark, self._inbox.path, self._schema)

    def deliver(self) -> None:
        batch_id, batch_folder = next(self._waiting)
        if batch_folder.exists():
            batch_folder.move_to(self._inbox / str(batch_id))
