"""Read landing folders as streams and replay historical data through them."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cellarbook.operators.tally import union_by_name
from cellarbook.sources import filesystem
from cellarbook.workspace import run_concurrently, scratch_folder

# Arguments for ``DataStreamWriter.trigger``, such as ``{"processingTime": "10 minutes"}``.
Trigger = Mapping[str, object]

# Process all available data, then stop.
AVAILABLE_NOW_TRIGGER: Trigger = MappingProxyType({"availableNow": True})

# Maximum number of files per feed in a micro-batch when processing a backlog.
FILES_PER_BATCH = 10_000

NUM_REPLAY_BATCHES = 3

# Larger files would exceed Parquet's dictionary size limit and use more space per row.
_REPLAYED_ROWS_PER_FILE = 100_000


def read_feed(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Stream Parquet files from ``folder`` and its subfolders using the given schema."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFilesPerTrigger=FILES_PER_BATCH
    )
    return reader.schema(schema).parquet(folder)


@contextmanager
def _override_conf(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config. Queries started in the block keep their own copy."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def start_foreach_batch_query(
    stream: DataFrame,
    apply_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    trigger: Trigger,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that runs ``apply_batch`` on the new or updated rows of each micro-batch.

    ``apply_batch`` must be idempotent: after a restart, Spark reprocesses the uncommitted batch
    with the same batch ID.

    An aggregation commits all of its ``state_partitions`` in every batch, so choose their number
    based on the size of the state rather than the session's largest shuffle.
    """
    overrides = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}
    if state_partitions:
        overrides["spark.sql.shuffle.partitions"] = str(state_partitions)
    with _override_conf(stream.sparkSession, overrides):
        return (
            stream.writeStream.outputMode("update")
            .foreachBatch(apply_batch)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )


class _ReplayedFeed:
    """A feed that replays one table into a temporary landing folder in batches.

    Each batch is a filtered copy of the table. A single write partitioned by batch would need fewer
    scans, but would sort full rows and spill to disk once a task's data no longer fits in memory.
    """

    def __init__(self, rows: DataFrame, batch_col: Column):
        self._spark = rows.sparkSession
        self._rows = rows
        self._drop = batch_col
        folder = scratch_folder(self._spark)
        self._waiting = f"{folder}/waiting"
        self._landed = f"{folder}/landed"
        filesystem.make_folder(self._spark, self._landed)
        self.stream = read_feed(self._spark, self._landed, rows.schema)

    def land(self, batch_num: int) -> None:
        batch_df = self._rows.where(self._drop == batch_num)
        staging_path = f"{self._waiting}/{batch_num}"
        batch_df.write.option("maxRecordsPerFile", _REPLAYED_ROWS_PER_FILE).parquet(
            staging_path
        )
        if not self._spark.read.schema(batch_df.schema).parquet(staging_path).isEmpty():
            filesystem.move(self._spark, staging_path, f"{self._landed}/{batch_num}")


def replay(
    start: Callable[..., StreamingQuery],
    *tables: DataFrame,
    num_batches: int = NUM_REPLAY_BATCHES,
) -> None:
    """Replay ``tables`` as streams, split into ``num_batches`` equal ranges of ``landed_at``.

    ``start`` receives one stream per table. It is called after each batch and runs until it has
    caught up, so the job stops and resumes between batches. The tables are read once per batch.
    """
    day = F.unix_date(F.col("landed_at").cast("date"))
    arrivals_df = union_by_name(df.select("landed_at") for df in tables)
    first_day, last_day = arrivals_df.agg(F.min(day), F.max(day)).first()
    if first_day is None:
        return
    batch_col = F.width_bucket(day, F.lit(first_day), F.lit(last_day + 1), num_batches)
    feeds = [_ReplayedFeed(df, batch_col) for df in tables]
    for batch_num in range(1, num_batches + 1):
        run_concurrently(
            arrivals_df.sparkSession, *(partial(feed.land, batch_num) for feed in feeds)
        )
        start(*(feed.stream for feed in feeds)).awaitTermination()
