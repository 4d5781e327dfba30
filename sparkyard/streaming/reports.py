"""Streaming log reports: running page-view totals and running word counts.

Each function reads its table's files as a stream, applies the same
DataFrame transform the batch report uses, and runs it to the end of the
available input; the returned frame holds the running totals at that point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkyard.operators import logs as ops
from sparkyard.streaming.runner import line_stream, running_result, table_stream

WEB_LOG_SCHEMA = "source_file string, line_no int, line string"
APP_LOG_SCHEMA = ("topic string, partition int, offset bigint, timestamp timestamp_ntz, key string, "
                  "value string")


def _web(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_stream(spark, data_dir, "web_log", WEB_LOG_SCHEMA)


def stream_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of all access-log lines."""
    return running_result(spark, ops.views_total(_web(spark, data_dir)), "page-views")


def stream_views_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running views per client address, most first."""
    out = running_result(spark, ops.views_by_ip(_web(spark, data_dir)), "views-by-ip")
    return out.orderBy(F.desc("views"), F.asc("ip"))


def stream_views_by_engine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running views arriving from each known search engine."""
    return running_result(spark, ops.views_by_engine(_web(spark, data_dir)), "views-by-engine")


def stream_views_by_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running views per non-empty search keyword."""
    return running_result(spark, ops.views_by_keyword(_web(spark, data_dir)), "views-by-keyword")


def stream_views_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running views per device class."""
    return running_result(spark, ops.views_by_device(_web(spark, data_dir)), "views-by-device")


def stream_views_by_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running views per requested path."""
    return running_result(spark, ops.views_by_page(_web(spark, data_dir)), "views-by-page")


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running word counts over the topic's message values."""
    records = table_stream(spark, data_dir, "app_log", APP_LOG_SCHEMA)
    return running_result(spark, ops.word_count(records.select("value"), "value"), "app-word-count")


def access_log_report(spark: SparkSession, log_folder: str, result_path: str, checkpoint: str,
                      max_files: int | None = None) -> DataFrame:
    """The access-log streaming job over a folder of arriving log files.

    Keeps the six breakdowns (total, ip, engine, keyword, device, path) as
    (view, value, views) totals, updated and published on every trigger.
    Restarting with the same checkpoint resumes after the files already
    counted.
    """
    lines = line_stream(spark, log_folder, max_files)
    return running_result(spark, ops.all_views(lines), "access-log-report", result_path, checkpoint)


def socket_word_count(spark: SparkSession, host: str, port: int, result_path: str,
                      checkpoint: str, timeout_s: float) -> DataFrame:
    """Running word counts over a TCP text feed for ``timeout_s`` seconds."""
    from sparkyard.streaming.runner import run_complete, socket_lines
    counts = ops.word_count(socket_lines(spark, host, port), "line")
    run_complete(counts, result_path, checkpoint, trigger_available_now=False, timeout_s=timeout_s)
    return spark.read.parquet(result_path)
