"""Exactly-once per-minute ERROR totals from an application-log topic.

Each micro-batch is handled by ``foreachBatch``, which is at-least-once on
its own; exactly-once totals come from a commit ledger kept in a state
folder on shared storage:

* ``commits/batch=<n>/counts``  - the n-th commit's per-minute additions,
* ``commits/batch=<n>/ranges`` - the offsets consumed up to it, as disjoint
  ranges per (topic, partition); the end of a partition's first range is its
  next offset, where a restarted consumer goes on.

A batch writes both outputs into a private staging folder, then checks that
the latest committed batch is still the one it read its ranges from
(compare-and-set), and publishes both outputs together with a single
folder rename.  A failed check deletes the staging folder, so neither the
counts nor the ranges of that batch become visible.  Commits are numbered
by the ledger, not by the stream, whose numbers start anew with a new
checkpoint.  Records inside a consumed range were counted before and are
dropped, so a replayed batch adds nothing, and records may arrive in any
order of their offsets; a record delivered twice inside a batch counts once.
The totals are the sum of the committed additions per minute; every few
batches the current totals are published as a snapshot so that reading them
does not grow with the number of batches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkyard.operators import logs as ops

RANGES_SCHEMA = "topic string, partition int, from_offset bigint, until_offset bigint"
COUNTS_SCHEMA = "log_time timestamp, log_count bigint"

# Offsets are compared with the consumed ranges in stretches of this many, so
# that a busy partition is the work of many tasks.
STRETCH = 100_000


class CommitConflict(RuntimeError):
    """Another writer committed first; this batch was rolled back."""


class Ledger:
    """The commit ledger of one job, on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        root = self._path(f"{self.state_dir}/commits")
        self.fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.fs.mkdirs(root)

    def _batch_dir(self, batch_id: int) -> str:
        return f"{self.state_dir}/commits/batch={batch_id}"

    def committed_ids(self) -> list[int]:
        statuses = self.fs.listStatus(self._path(f"{self.state_dir}/commits"))
        ids = []
        for st in statuses:
            name = st.getPath().getName()
            if name.startswith("batch="):
                ids.append(int(name.split("=", 1)[1]))
        return sorted(ids)

    def latest(self) -> int | None:
        ids = self.committed_ids()
        return ids[-1] if ids else None

    def ranges(self, batch_id: int | None) -> DataFrame:
        """The offsets consumed up to a commit."""
        if batch_id is None:
            return self.spark.createDataFrame([], RANGES_SCHEMA)
        return self.spark.read.schema(RANGES_SCHEMA).parquet(f"{self._batch_dir(batch_id)}/ranges")

    def stage(self, counts: DataFrame, ranges: DataFrame) -> str:
        staging = f"{self.state_dir}/staging/{uuid.uuid4().hex}"
        counts.write.parquet(f"{staging}/counts")
        ranges.write.parquet(f"{staging}/ranges")
        return staging

    def commit(self, staging: str, expected_latest: int | None) -> int:
        """Publish a staged batch if the ledger still ends at ``expected_latest``; return its number.

        Raises when it cannot, so that the stream keeps the batch and tries again.
        """
        number = 0 if expected_latest is None else expected_latest + 1
        if (self.latest() != expected_latest
                or not self.fs.rename(self._path(staging), self._path(self._batch_dir(number)))):
            self.fs.delete(self._path(staging), True)
            raise CommitConflict(f"commit {number} was not published: the ledger ends at {self.latest()}")
        return number

    def snapshot_ids(self) -> list[int]:
        root = self._path(f"{self.state_dir}/snapshots")
        if not self.fs.exists(root):
            return []
        return sorted(int(st.getPath().getName().split("=", 1)[1])
                      for st in self.fs.listStatus(root) if st.getPath().getName().startswith("upto="))

    def totals(self) -> DataFrame:
        """Stored totals: the latest snapshot plus the additions of later batches, per minute."""
        snaps = self.snapshot_ids()
        upto = snaps[-1] if snaps else -1
        paths = [f"{self.state_dir}/snapshots/upto={upto}"] if snaps else []
        paths += [f"{self._batch_dir(i)}/counts" for i in self.committed_ids() if i > upto]
        if not paths:
            return self.spark.createDataFrame([], COUNTS_SCHEMA)
        counts = self.spark.read.schema(COUNTS_SCHEMA).parquet(*paths)
        return counts.groupBy("log_time").agg(F.sum("log_count").alias("log_count"))

    def compact(self) -> None:
        """Publish the current totals as a snapshot so reads skip the older batch folders.

        The snapshot is staged and renamed into place like a batch; nothing
        is deleted, so a reader sees either the old or the new snapshot.
        """
        latest = self.latest()
        if latest is None or latest in self.snapshot_ids():
            return
        staging = f"{self.state_dir}/staging/{uuid.uuid4().hex}"
        self.totals().write.parquet(staging)
        self.fs.mkdirs(self._path(f"{self.state_dir}/snapshots"))
        if not self.fs.rename(self._path(staging), self._path(f"{self.state_dir}/snapshots/upto={latest}")):
            self.fs.delete(self._path(staging), True)


def new_records(records: DataFrame, consumed: DataFrame, topic: str) -> DataFrame:
    """The topic's records outside the ``consumed`` ranges, each (partition, offset) once."""
    records = (records.where(F.col("topic") == topic).select("topic", "partition", "offset", "value")
               .withColumn("stretch", F.floor(F.col("offset") / STRETCH)))
    # What is consumed of the few stretches that the batch touches.
    touched = records.select("partition", "stretch").distinct()
    overlaps = ((F.col("from_offset") < (F.col("stretch") + 1) * STRETCH)
                & (F.col("until_offset") > F.col("stretch") * STRETCH))
    known = (touched.join(consumed.where(F.col("topic") == topic).drop("topic"), "partition").where(overlaps)
             .select(F.col("partition").alias("_partition"), F.col("stretch").alias("_stretch"), "from_offset", "until_offset"))
    inside = ((F.col("partition") == F.col("_partition")) & (F.col("stretch") == F.col("_stretch"))
              & (F.col("offset") >= F.col("from_offset")) & (F.col("offset") < F.col("until_offset")))
    return records.join(known, inside, "left_anti").drop("stretch").dropDuplicates(["partition", "offset"])


def _joined_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges that touch or overlap as one."""
    in_order = Window.partitionBy("topic", "partition").orderBy("from_offset", "until_offset")
    before = F.max("until_offset").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    number = F.sum(F.when(F.col("from_offset") <= F.col("_before"), 0).otherwise(1)).over(in_order)
    return (ranges.withColumn("_before", before).withColumn("_number", number)
            .groupBy("topic", "partition", "_number")
            .agg(F.min("from_offset").alias("from_offset"), F.max("until_offset").alias("until_offset"))
            .drop("_number"))


def consumed_ranges(fresh: DataFrame, consumed: DataFrame, in_order: bool = False) -> DataFrame:
    """The ``consumed`` ranges together with the offsets of ``fresh`` records.

    With ``in_order`` a partition's records are known to arrive by offset, as a
    broker sends them.  Offsets between those seen then don't exist (a broker uses
    some for its own marks), and each partition has one range.
    """
    if in_order:
        seen = fresh.groupBy("topic", "partition").agg(F.min("offset").alias("from_offset"),
                                                       (F.max("offset") + 1).alias("until_offset"))
        return (seen.unionByName(consumed).groupBy("topic", "partition")
                .agg(F.min("from_offset").alias("from_offset"), F.max("until_offset").alias("until_offset")))
    # Neighbouring offsets have the same distance to their rank within a stretch.
    stretch = F.floor(F.col("offset") / STRETCH)
    rank = F.row_number().over(Window.partitionBy("topic", "partition", "_stretch").orderBy("offset"))
    runs = (fresh.select("topic", "partition", "offset", stretch.alias("_stretch")).withColumn("_run", F.col("offset") - rank)
            .groupBy("topic", "partition", "_stretch", "_run")
            .agg(F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset"))
            .drop("_stretch", "_run"))
    return _joined_ranges(runs.unionByName(consumed))


def error_additions(fresh: DataFrame) -> DataFrame:
    """ERROR records per minute of their own time among a batch's new records."""
    errors = ops.parse_app_log(fresh).where(F.col("level") == "ERROR")
    return (errors.groupBy(F.date_trunc("minute", "event_time").alias("log_time"))
            .agg(F.count(F.lit(1)).alias("log_count")))


def process_batch(ledger: Ledger, records: DataFrame, topic: str, compact_every: int = 50,
                  in_order: bool = False) -> None:
    """Add one micro-batch to the stored totals exactly once."""
    expected = ledger.latest()
    consumed = ledger.ranges(expected).persist()
    fresh = new_records(records, consumed, topic).persist()
    try:
        number = ledger.commit(ledger.stage(error_additions(fresh), consumed_ranges(fresh, consumed, in_order)), expected)
    finally:
        fresh.unpersist()
        consumed.unpersist()
    if compact_every and (number + 1) % compact_every == 0:
        ledger.compact()


def stored_offsets(spark: SparkSession, state_dir: str) -> DataFrame:
    """The next offset per (topic, partition) after the last committed batch.

    It is the lowest one from which on something may not have been consumed.
    """
    ledger = Ledger(spark, state_dir)
    return (ledger.ranges(ledger.latest()).groupBy("topic", "partition")
            .agg(F.min("until_offset").alias("next_offset")))


def error_counts_job(spark: SparkSession, records: DataFrame, state_dir: str, checkpoint: str,
                     topic: str = "applog", compact_every: int = 50, in_order: bool = False) -> DataFrame:
    """Run the error-count stream over all available records; return the stored totals.

    ``records`` is a streaming frame of topic records, for example
    :func:`sparkyard.sources.topics.kafka_stream` assigned from
    :func:`stored_offsets` (then with ``in_order``), or topic records arriving as
    files, which may come in any order.
    """
    ledger = Ledger(spark, state_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        process_batch(ledger, batch, topic, compact_every, in_order)

    query = (records.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return ledger.totals()


def exactly_once_error_counts(spark: SparkSession, data_dir: str, topic: str = "applog") -> DataFrame:
    """The error-count job over the topic's record table read as a stream."""
    from sparkyard.session import scratch_path
    from sparkyard.streaming.reports import APP_LOG_SCHEMA
    from sparkyard.streaming.runner import table_stream
    base = scratch_path(spark, "error-counts")
    records = table_stream(spark, data_dir, "app_log", APP_LOG_SCHEMA)
    return error_counts_job(spark, records, f"{base}/state", f"{base}/checkpoint", topic)
