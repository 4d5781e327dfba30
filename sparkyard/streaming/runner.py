"""Running streaming aggregations and reading their results.

A running aggregate is written in ``complete`` mode through ``foreachBatch``:
every trigger overwrites the result folder with the full current totals, so
a replayed trigger writes the same content again.  Progress lives in the
query's checkpoint folder, so a restarted query resumes after the last
committed trigger and neither skips nor repeats input files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkyard.session import scratch_path


def table_stream(spark: SparkSession, data_dir: str, table: str, schema: str,
                 max_files: int | None = None) -> DataFrame:
    """One input table, a file or a folder of part files, read as a stream (``schema`` as DDL text)."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # As a pattern, the path may name a single file; a plain path has to be a folder.
    return reader.parquet(f"{data_dir.rstrip('/')}/{table}.parque[t]")


def line_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Lines of text files arriving in a folder, as a stream with column ``line``."""
    reader = spark.readStream
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.text(folder).withColumnRenamed("value", "line")


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP text feed (Spark's socket source; not fault tolerant)."""
    return (spark.readStream.format("socket").option("host", host).option("port", port).load()
            .withColumnRenamed("value", "line"))


def run_complete(aggregate: DataFrame, result_path: str, checkpoint: str,
                 trigger_available_now: bool = True, timeout_s: float | None = None) -> None:
    """Run a streaming aggregation, keeping its full current result at ``result_path``."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    writer = (aggregate.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    if trigger_available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()


def running_result(spark: SparkSession, aggregate: DataFrame, name: str,
                   result_path: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Drive ``aggregate`` over everything available and return its current totals."""
    base = scratch_path(spark, name)
    result_path = result_path or f"{base}/result"
    checkpoint = checkpoint or f"{base}/checkpoint"
    run_complete(aggregate, result_path, checkpoint)
    return spark.read.parquet(result_path)
