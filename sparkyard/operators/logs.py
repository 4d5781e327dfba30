"""Log analytics operators: DataFrame -> DataFrame transforms.

They work unchanged on batch and streaming frames, so the same code gives a
one-off report over a table and running totals over a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkyard.functions import logs as L


# ---------------------------------------------------------------- app log

def parse_app_log(records: DataFrame, value_col: str = "value") -> DataFrame:
    """Topic records -> (topic, partition, offset, event_time, level).

    Lines that do not start with a strict time, a space and an upper-case
    level are dropped; repeats are kept.
    """
    v = F.col(value_col)
    return (records
            .select("topic", "partition", "offset",
                    L.app_log_time(v).alias("event_time"),
                    L.app_log_level(v).alias("level"),
                    *[c for c in ("key",) if c in records.columns])
            .where(F.col("event_time").isNotNull()))


def distinct_records(records: DataFrame, keys=("topic", "partition", "offset")) -> DataFrame:
    """One row per record identity; repeated deliveries are exact copies."""
    return records.dropDuplicates(list(keys))


def errors_per_minute(parsed: DataFrame, level: str = "ERROR") -> DataFrame:
    """Count of ``level`` records per minute of their own event time.

    The input must already hold each record once.
    """
    return (parsed.where(F.col("level") == level)
            .groupBy(F.date_trunc("minute", "event_time").alias("minute"))
            .agg(F.count(F.lit(1)).alias("errors")))


def offset_ranges(records: DataFrame) -> DataFrame:
    """Consumed ``[from, until)`` offsets and distinct record count per topic partition."""
    return (records.groupBy("topic", "partition")
            .agg(F.min("offset").alias("from_offset"),
                 (F.max("offset") + 1).alias("until_offset"),
                 F.count_distinct("offset").alias("records")))


def word_count(lines: DataFrame, text_col: str) -> DataFrame:
    """Case-sensitive counts of single-space-separated, non-empty tokens."""
    return (lines.select(F.explode(F.split(F.col(text_col), " ")).alias("word"))
            .where(F.col("word") != "")
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


# ---------------------------------------------------------------- access log

def parse_access_log(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Split access-log lines into client, time, request, status, size, referrer, agent."""
    line = F.col(line_col)
    fields = L.quote_fields(line)
    request = L.tokens(F.get(fields, 1))
    reply = L.tokens(F.get(fields, 2))
    ip = L.client_ip(line)
    keep = [c for c in ("source_file", "line_no") if c in lines.columns]
    return lines.select(
        *keep,
        F.when(ip != "", ip).alias("ip"),
        L.log_time(line).alias("time"),
        F.get(request, 0).alias("method"),
        F.get(request, 1).alias("path"),
        F.get(reply, 0).try_cast("int").alias("status"),
        F.get(reply, 1).try_cast("bigint").alias("bytes"),
        F.get(fields, 3).alias("referrer"),
        F.get(fields, 5).alias("agent"))


def search_referrals(lines: DataFrame, engines=None, line_col: str = "line") -> DataFrame:
    """Lines referred by a known search engine, with engine and raw keyword."""
    ref = L.referrer(F.col(line_col))
    keep = [c for c in ("source_file", "line_no") if c in lines.columns]
    return (lines.select(*keep,
                         L.search_engine(ref, engines).alias("engine"),
                         L.search_keyword(ref, engines).alias("keyword"))
            .where(F.col("engine").isNotNull()))


def views_total(lines: DataFrame) -> DataFrame:
    return lines.agg(F.count(F.lit(1)).alias("views"))


def views_by_ip(lines: DataFrame, line_col: str = "line") -> DataFrame:
    ip = L.client_ip(F.col(line_col))
    return (lines.select(ip.alias("ip")).where(F.col("ip") != "")
            .groupBy("ip").agg(F.count(F.lit(1)).alias("views")))


def views_by_engine(lines: DataFrame, engines=None, line_col: str = "line") -> DataFrame:
    ref = L.referrer(F.col(line_col))
    return (lines.select(L.search_engine(ref, engines).alias("engine"))
            .where(F.col("engine").isNotNull())
            .groupBy("engine").agg(F.count(F.lit(1)).alias("views")))


def views_by_keyword(lines: DataFrame, engines=None, line_col: str = "line") -> DataFrame:
    ref = L.referrer(F.col(line_col))
    return (lines.select(L.search_keyword(ref, engines).alias("keyword"))
            .where(F.col("keyword") != "")
            .groupBy("keyword").agg(F.count(F.lit(1)).alias("views")))


def views_by_device(lines: DataFrame, line_col: str = "line") -> DataFrame:
    return (lines.select(L.device_class(L.agent(F.col(line_col))).alias("device"))
            .where(F.col("device").isNotNull())
            .groupBy("device").agg(F.count(F.lit(1)).alias("views")))


def views_by_page(lines: DataFrame, line_col: str = "line") -> DataFrame:
    return (lines.select(L.request_path(F.col(line_col)).alias("path"))
            .where(F.col("path").isNotNull())
            .groupBy("path").agg(F.count(F.lit(1)).alias("views")))


def all_views(lines: DataFrame, engines=None, line_col: str = "line") -> DataFrame:
    """The six page-view breakdowns (total, ip, engine, keyword, device, path) as
    (view, value, views) in one aggregation.

    Each line is expanded into at most six (view, value) keys, which are then
    counted in a single grouped aggregation with map-side combining, so the
    input is scanned and shuffled once for all breakdowns.
    """
    line = F.col(line_col)
    ref = L.referrer(line)
    ip = L.client_ip(line)
    keyword = L.search_keyword(ref, engines)
    def key(view: str, value):
        return F.struct(F.lit(view).alias("view"), value.cast("string").alias("value"))

    keys = F.array(
        key("total", F.lit(None)),
        key("ip", F.when(ip != "", ip)),
        key("engine", L.search_engine(ref, engines)),
        key("keyword", F.when(keyword != "", keyword)),
        key("device", L.device_class(L.agent(line))),
        key("path", L.request_path(line)),
    )
    return (lines.select(F.inline(keys))
            .where((F.col("view") == "total") | F.col("value").isNotNull())
            .groupBy("view", "value").agg(F.count(F.lit(1)).alias("views")))


def hourly_views_by_device(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Views per hour of the logged time and device; late lines go to their own hour."""
    line = F.col(line_col)
    return (lines.select(F.date_trunc("hour", L.log_time(line)).alias("hour"),
                         L.device_class(L.agent(line)).alias("device"))
            .where(F.col("hour").isNotNull() & F.col("device").isNotNull())
            .groupBy("hour", "device").agg(F.count(F.lit(1)).alias("views")))
