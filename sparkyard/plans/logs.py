"""Log reports over the application-log topic table and the web access log.

Each public function takes a session and the folder holding the input tables
and returns the report as a lazy DataFrame.  The ``*_SQL`` constants state the
same results in plain SQL over tables named as the inputs; the test suite runs
them on DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkyard.functions import logs as L
from sparkyard.operators import logs as ops
from sparkyard.operators.ranges import with_position
from sparkyard.session import scratch_path
from sparkyard.sinks.tables import append_new, overwrite_table, text_sink
from sparkyard.sources.files import click_log_scan
from sparkyard.sources.tables import load

APP_TOPIC = "applog"

# Shared SQL fragment: parse an application-log value.
_APP_PARSE_SQL = r"""
  try_strptime(regexp_extract(value, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) ([A-Z]+)', 1),
               '%Y-%m-%d %H:%M:%S') AS event_time,
  regexp_extract(value, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) ([A-Z]+)', 2) AS level"""


# ------------------------------------------------------------------ app log

def parse_app_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic record whose value parses, with its event time and level."""
    return ops.parse_app_log(load(spark, data_dir, "app_log")).drop("key")


PARSE_APP_LOG_SQL = f"""
SELECT topic, partition, "offset", event_time, level FROM (
  SELECT topic, partition, "offset", {_APP_PARSE_SQL} FROM app_log)
WHERE event_time IS NOT NULL
"""


def errors_per_minute(spark: SparkSession, data_dir: str, topic: str = APP_TOPIC) -> DataFrame:
    """ERROR lines per minute of their own time, each (partition, offset) once.

    Filtering to ERROR first keeps the de-duplication shuffle small; both
    aggregations combine map-side, so a hot minute does not land whole on one
    task.
    """
    parsed = ops.parse_app_log(load(spark, data_dir, "app_log").where(F.col("topic") == topic))
    distinct_errors = (parsed.where(F.col("level") == "ERROR")
                       .groupBy(F.date_trunc("minute", "event_time").alias("minute"),
                                "partition", "offset").count())
    return distinct_errors.groupBy("minute").agg(F.count(F.lit(1)).alias("errors"))


ERRORS_PER_MINUTE_SQL = f"""
WITH p AS (SELECT DISTINCT partition, "offset", {_APP_PARSE_SQL}
           FROM app_log WHERE topic = 'applog')
SELECT date_trunc('minute', event_time) AS minute, count(*) AS errors
FROM p WHERE event_time IS NOT NULL AND level = 'ERROR' GROUP BY 1
"""


EXACTLY_ONCE_ERROR_COUNTS_SQL = ERRORS_PER_MINUTE_SQL.replace("AS minute", "AS log_time").replace(
    "AS errors", "AS log_count")


def offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumed offset range and distinct record count of each topic partition."""
    return ops.offset_ranges(load(spark, data_dir, "app_log").select("topic", "partition", "offset"))


OFFSET_RANGES_SQL = """
SELECT topic, partition, min("offset") AS from_offset, max("offset") + 1 AS until_offset,
       count(DISTINCT "offset") AS records
FROM app_log GROUP BY topic, partition
"""


def resume_from_offsets(spark: SparkSession, data_dir: str, topic: str = APP_TOPIC,
                        skip: int = 1000) -> DataFrame:
    """Re-read the topic from stored per-partition offsets, as a restarted consumer.

    The stored offsets are derived from the table (first offset + ``skip``);
    the read itself is :func:`sparkyard.sources.topics.read_from_offsets`.
    """
    from sparkyard.sources.topics import read_from_offsets, stored_offsets_from_start
    records = load(spark, data_dir, "app_log")
    stored = stored_offsets_from_start(records.where(F.col("topic") == topic), skip)
    return read_from_offsets(records, topic, stored)


RESUME_FROM_OFFSETS_SQL = """
WITH s AS (SELECT partition, min("offset") + 1000 AS start FROM app_log
           WHERE topic = 'applog' GROUP BY partition)
SELECT DISTINCT a.topic, a.partition, a."offset", a."timestamp", a.value
FROM app_log a LEFT JOIN s ON a.partition = s.partition
WHERE a.topic = 'applog' AND a."offset" >= coalesce(s.start, a."offset")
"""


def error_rate_by_service_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed records, ERROR records and their share per service and event hour."""
    records = ops.distinct_records(load(spark, data_dir, "app_log"))
    parsed = ops.parse_app_log(records)
    return (parsed.groupBy(F.col("key").alias("service"),
                           F.date_trunc("hour", "event_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(F.col("level") == "ERROR").alias("errors"))
            .withColumn("error_rate", F.col("errors") / F.col("records")))


ERROR_RATE_BY_SERVICE_HOUR_SQL = f"""
WITH d AS (SELECT DISTINCT topic, partition, "offset", key, value FROM app_log),
p AS (SELECT key, {_APP_PARSE_SQL} FROM d)
SELECT key AS service, date_trunc('hour', event_time) AS hour, count(*) AS records,
       count(*) FILTER (WHERE level = 'ERROR') AS errors,
       count(*) FILTER (WHERE level = 'ERROR') / count(*) AS error_rate
FROM p WHERE event_time IS NOT NULL GROUP BY 1, 2
"""


def stream_word_count_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts over all topic values (batch form of the running count)."""
    return ops.word_count(load(spark, data_dir, "app_log").select("value"), "value")


APP_WORD_COUNT_SQL = """
SELECT word, count(*) AS count FROM (
  SELECT unnest(string_split(value, ' ')) AS word FROM app_log WHERE value IS NOT NULL)
WHERE word <> '' GROUP BY word
"""


# ------------------------------------------------------------------ access log

def word_count(spark: SparkSession, data_dir: str,
               table: str = "web_log_word_counts") -> DataFrame:
    """Token counts over all access-log lines, stored as a catalog table."""
    counts = ops.word_count(load(spark, data_dir, "web_log").select("line"), "line")
    return overwrite_table(counts, table)


WORD_COUNT_SQL = """
SELECT word, count(*) AS count FROM (
  SELECT unnest(string_split(line, ' ')) AS word FROM web_log)
WHERE word <> '' GROUP BY word
"""

# Shared SQL fragments over web_log: quote fields, engine and keyword.
_WEB_FIELDS_SQL = """
  SELECT source_file, line_no, line,
         string_split(line, '"') AS f,
         string_split(line, '"')[4] AS referrer,
         string_split(line, '"')[6] AS agent
  FROM web_log"""

_ENGINE_SQL = """
  CASE split_part(referrer, '/', 3)
    WHEN 'www.findwell.example' THEN 'q' WHEN 'search.lookfar.example' THEN 'p'
    WHEN 'www.quickseek.example' THEN 'q' WHEN 'www.deepdig.example' THEN 'wd'
    WHEN 'www.sogood.example' THEN 'query' END"""

_REFERRAL_SQL = f"""
WITH w AS ({_WEB_FIELDS_SQL}),
e AS (SELECT *, {_ENGINE_SQL} AS param FROM w),
k AS (SELECT source_file, line_no, split_part(referrer, '/', 3) AS engine, param,
             CASE WHEN strpos(referrer, '?') > 0
                  THEN substr(referrer, strpos(referrer, '?') + 1) END AS q
      FROM e WHERE param IS NOT NULL)
SELECT source_file, line_no, engine,
       coalesce(split_part(substr(
         list_filter(string_split(q, '&'), lambda x: starts_with(x, param || '='))[1],
         length(param) + 2), '=', 1), '') AS keyword
FROM k
"""


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every access-log line split into client, time, request, status, size, referrer, agent."""
    return ops.parse_access_log(load(spark, data_dir, "web_log"))


def search_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engine and undecoded keyword of each line referred by a known search engine."""
    return ops.search_referrals(load(spark, data_dir, "web_log"))


SEARCH_REFERRALS_SQL = _REFERRAL_SQL


def top_keywords_per_engine(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k most frequent non-empty keywords per engine (ties by keyword)."""
    counts = (ops.search_referrals(load(spark, data_dir, "web_log").select("line"))
              .where(F.col("keyword") != "")
              .groupBy("engine", "keyword").agg(F.count(F.lit(1)).alias("views")))
    w = Window.partitionBy("engine").orderBy(F.desc("views"), F.asc("keyword"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("engine", F.col("rank").cast("int"), "keyword", "views"))


TOP_KEYWORDS_PER_ENGINE_SQL = f"""
WITH r AS ({_REFERRAL_SQL}),
c AS (SELECT engine, keyword, count(*) AS views FROM r WHERE keyword <> '' GROUP BY 1, 2),
o AS (SELECT *, row_number() OVER (PARTITION BY engine ORDER BY views DESC, keyword) AS rank FROM c)
SELECT engine, CAST(rank AS INTEGER) AS rank, keyword, views FROM o WHERE rank <= 3
"""


def hourly_views_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per logged hour and device class."""
    return ops.hourly_views_by_device(load(spark, data_dir, "web_log").select("line"))


def stream_page_views_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.views_total(load(spark, data_dir, "web_log").select("line"))


STREAM_PAGE_VIEWS_SQL = "SELECT count(*) AS views FROM web_log"


def stream_views_by_ip_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.views_by_ip(load(spark, data_dir, "web_log").select("line")).orderBy(
        F.desc("views"), F.asc("ip"))


STREAM_VIEWS_BY_IP_SQL = """
SELECT ip, count(*) AS views FROM (
  SELECT CASE WHEN strpos(line, ' ') > 0 THEN substr(line, 1, strpos(line, ' ') - 1)
              ELSE line END AS ip FROM web_log)
WHERE ip <> '' GROUP BY ip ORDER BY views DESC, ip
"""


def stream_views_by_engine_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.views_by_engine(load(spark, data_dir, "web_log").select("line"))


STREAM_VIEWS_BY_ENGINE_SQL = f"""
SELECT engine, count(*) AS views FROM ({_REFERRAL_SQL}) GROUP BY engine
"""


def stream_views_by_keyword_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.views_by_keyword(load(spark, data_dir, "web_log").select("line"))


STREAM_VIEWS_BY_KEYWORD_SQL = f"""
SELECT keyword, count(*) AS views FROM ({_REFERRAL_SQL}) WHERE keyword <> '' GROUP BY keyword
"""


def stream_views_by_device_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.views_by_device(load(spark, data_dir, "web_log").select("line"))


_DEVICE_SQL = """CASE WHEN agent IS NULL THEN NULL WHEN contains(agent, 'Android') THEN 'Android'
  WHEN contains(agent, 'iPhone') THEN 'iPhone' ELSE 'Default' END"""

STREAM_VIEWS_BY_DEVICE_SQL = f"""
SELECT device, count(*) AS views FROM (
  SELECT {_DEVICE_SQL} AS device FROM ({_WEB_FIELDS_SQL}))
WHERE device IS NOT NULL GROUP BY device
"""

HOURLY_VIEWS_BY_DEVICE_SQL = f"""
SELECT hour, device, count(*) AS views FROM (
  SELECT date_trunc('hour', try_strptime(regexp_extract(line, '\\[([^\\]]*)\\]', 1),
                                         '%Y-%m-%d %H:%M:%S')) AS hour,
         {_DEVICE_SQL} AS device FROM ({_WEB_FIELDS_SQL}))
WHERE hour IS NOT NULL AND device IS NOT NULL GROUP BY 1, 2
"""


def stream_views_by_page_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.views_by_page(load(spark, data_dir, "web_log").select("line"))


STREAM_VIEWS_BY_PAGE_SQL = """
SELECT path, count(*) AS views FROM (
  SELECT list_filter(string_split(string_split(line, '"')[2], ' '), lambda x: x <> '')[2] AS path
  FROM web_log)
WHERE path IS NOT NULL GROUP BY path
"""


def partition_by_host(spark: SparkSession, data_dir: str, n: int = 16) -> DataFrame:
    """Referred lines hash-partitioned by referrer host into ``n`` partitions.

    All lines of one host land in the same partition; the partition number is
    read back with ``spark_partition_id``.
    """
    from sparkyard.operators.relational import partition_by_key
    lines = load(spark, data_dir, "web_log")
    ref = F.get(F.split("line", '"'), 3)
    host = F.get(F.split(ref, "/"), 2)
    referred = (lines.select("source_file", "line_no",
                             F.when(ref.startswith("http://") | ref.startswith("https://"), host)
                             .alias("host"))
                .where(F.col("host").isNotNull() & (F.col("host") != "")))
    return partition_by_key(referred, "host", n)


# ------------------------------------------------------------------ added reports

def file_minute(source_file: Column) -> Column:
    """The minute a log file covers, from its ``access-yyyyMMdd-HHmm.log`` name."""
    stamp = F.regexp_extract(source_file, r"(\d{8}-\d{4})\.log$", 1)
    return F.try_to_timestamp(stamp, F.lit("yyyyMMdd-HHmm"))


def late_line_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late access lines arrive: lines per whole hour of lateness behind their file's minute.

    A line is late when its logged time is before the minute its file
    covers; lateness_hours = floor((file minute - logged time) / 1 hour).
    Lines that are not late, or whose time or file name does not parse, are
    left out.  The distribution sizes the watermark a streaming job would need.
    """
    lines = load(spark, data_dir, "web_log")
    t = ops.parse_access_log(lines.select("source_file", "line")).select(
        file_minute(F.col("source_file")).alias("fm"), F.col("time"))
    late = t.where(F.col("fm").isNotNull() & F.col("time").isNotNull() & (F.col("time") < F.col("fm")))
    hours = F.floor((F.unix_timestamp("fm") - F.unix_timestamp("time")) / 3600).cast("int")
    return late.groupBy(hours.alias("lateness_hours")).agg(F.count(F.lit(1)).alias("lines"))


LATE_LINE_LATENESS_SQL = r"""
WITH t AS (SELECT try_strptime(regexp_extract(source_file, '(\d{8}-\d{4})\.log$', 1), '%Y%m%d-%H%M') AS fm,
                  try_strptime(regexp_extract(line, '\[([^\]]*)\]', 1), '%Y-%m-%d %H:%M:%S') AS tm
           FROM web_log)
SELECT CAST(floor((epoch(fm) - epoch(tm)) / 3600) AS INTEGER) AS lateness_hours, count(*) AS lines
FROM t WHERE fm IS NOT NULL AND tm IS NOT NULL AND tm < fm GROUP BY 1
"""


def status_classes_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per logged hour and HTTP status class (2xx .. 5xx, 'other' when unreadable)."""
    parsed = ops.parse_access_log(load(spark, data_dir, "web_log").select("line"))
    cls = (F.when(F.col("status").between(100, 599),
                  F.concat((F.col("status") / 100).cast("int").cast("string"), F.lit("xx")))
           .otherwise(F.lit("other")))
    return (parsed.where(F.col("time").isNotNull())
            .groupBy(F.date_trunc("hour", "time").alias("hour"), cls.alias("status_class"))
            .agg(F.count(F.lit(1)).alias("lines")))


STATUS_CLASSES_BY_HOUR_SQL = r"""
WITH p AS (SELECT date_trunc('hour', try_strptime(regexp_extract(line, '\[([^\]]*)\]', 1), '%Y-%m-%d %H:%M:%S')) AS hour,
                  TRY_CAST(list_filter(string_split(string_split(line, '"')[3], ' '), lambda x: x <> '')[1] AS INTEGER) AS st
           FROM web_log)
SELECT hour, CASE WHEN st BETWEEN 100 AND 599 THEN CAST(CAST(floor(st / 100) AS INTEGER) AS VARCHAR) || 'xx'
                  ELSE 'other' END AS status_class, count(*) AS lines
FROM p WHERE hour IS NOT NULL GROUP BY 1, 2
"""


PARSE_ACCESS_LOG_SQL = r"""
WITH w AS (SELECT source_file, line_no, line, string_split(line, '"') AS f,
                  CASE WHEN strpos(line, ' ') > 0 THEN substr(line, 1, strpos(line, ' ') - 1) ELSE line END AS ip0
           FROM web_log),
t AS (SELECT *, list_filter(string_split(f[2], ' '), lambda x: x <> '') AS req,
                list_filter(string_split(f[3], ' '), lambda x: x <> '') AS rep FROM w)
SELECT source_file, line_no, CASE WHEN ip0 <> '' THEN ip0 END AS ip,
       try_strptime(regexp_extract(line, '\[([^\]]*)\]', 1), '%Y-%m-%d %H:%M:%S') AS time,
       req[1] AS method, req[2] AS path, TRY_CAST(rep[1] AS INTEGER) AS status,
       TRY_CAST(rep[2] AS BIGINT) AS bytes, f[4] AS referrer, f[6] AS agent
FROM t
"""


# ------------------------------------------------------------------ visits and clicks

def visitor_sessions(spark: SparkSession, data_dir: str, gap: int = 1800) -> DataFrame:
    """Visits per client: lines in a row with at most ``gap`` seconds between neighbours.

    Lines are first gathered by stretches of ``gap`` seconds, within which no visit
    can end, so that a crawler's millions of lines reach the window as few rows.
    """
    lines = ops.parse_access_log(load(spark, data_dir, "web_log")).where("ip IS NOT NULL AND time IS NOT NULL")
    return _visits(lines.withColumn("entry", F.col("time")), gap).drop("entry")


def _visits(lines: DataFrame, gap: int) -> DataFrame:
    """Visits of ``lines (ip, time, path, entry)``; ``entry`` becomes the least one of the visit."""
    hits = (lines.groupBy("ip", F.floor(F.unix_seconds("time") / gap).alias("stretch"), "path")
            .agg(F.count(F.lit(1)).alias("n"), F.min("time").alias("first"), F.max("time").alias("last"), F.min("entry").alias("entry")))
    in_order = Window.partitionBy("ip").orderBy("stretch")
    pause = F.unix_seconds("first") - F.unix_seconds(F.lag("last").over(in_order))
    visits = (hits.groupBy("ip", "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last"))
              .withColumn("begins", F.when(pause <= gap, 0).otherwise(1))
              .select("ip", "stretch", F.sum("begins").over(in_order).alias("visit")))
    pages = hits.join(visits, ["ip", "stretch"]).groupBy("ip", "visit", "path").agg(
        F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last"), F.min("entry").alias("entry"))
    return (pages.groupBy("ip", "visit")
            .agg(F.min("first").alias("started"), F.max("last").alias("ended"), F.sum("n").alias("views"),
                 F.count("path").alias("pages"), F.min("entry").alias("entry")).drop("visit"))


VISITOR_SESSIONS_SQL = f"""
WITH l AS (SELECT ip, time, path FROM ({PARSE_ACCESS_LOG_SQL}) WHERE ip IS NOT NULL AND time IS NOT NULL),
g AS (SELECT *, lag(time) OVER (PARTITION BY ip ORDER BY time) AS before FROM l),
v AS (SELECT *, sum(CASE WHEN time - before <= INTERVAL 1800 SECOND THEN 0 ELSE 1 END)
                OVER (PARTITION BY ip ORDER BY time ROWS UNBOUNDED PRECEDING) AS visit FROM g)
SELECT ip, min(time) AS started, max(time) AS ended, count(*) AS views, count(DISTINCT path) AS pages
FROM v GROUP BY ip, visit"""


def click_log_ids(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Clicks per visitor and page with dense ids for both, exchanged as ``visitor page_id clicks`` text lines."""
    path = path or scratch_path(spark, "click-log")
    line = F.col("line")
    visitor = F.when(F.instr(line, " ") > 0, F.substring_index(line, " ", 1))
    clicks = (load(spark, data_dir, "web_log")
              .select(visitor.alias("visitor"), F.get(F.split(F.get(F.split(line, '"'), 1), " "), 1).alias("page"))
              .where(r"visitor RLIKE '^[^\\x09-\\x0D]+\\z' AND page RLIKE '^[^\\x09-\\x0D]+\\z'")
              .groupBy("visitor", "page").agg(F.count(F.lit(1)).alias("clicks")))
    pages = with_position(clicks.select("page").distinct(), ["page"], "page_id").persist()
    text_sink(clicks.join(pages, "page"), path, ["visitor", "page_id", "clicks"])
    stored = click_log_scan(spark, path).withColumnsRenamed({"user": "visitor", "item": "page_id"})
    visitors = with_position(stored.select("visitor").distinct(), ["visitor"], "visitor_id")
    return (stored.join(visitors, "visitor").join(pages, "page_id")
            .select("visitor", "page", "visitor_id", "page_id", F.col("clicks").cast("bigint").alias("clicks")))


CLICK_LOG_IDS_SQL = r"""
WITH t AS (SELECT CASE WHEN strpos(line, ' ') > 0 THEN split_part(line, ' ', 1) END AS visitor,
                  string_split(string_split(line, '"')[2], ' ')[2] AS page FROM web_log),
c AS (SELECT visitor, page, count(*) AS clicks FROM t
      WHERE visitor <> '' AND page <> '' AND NOT regexp_matches(visitor || page, '[\x09-\x0D]') GROUP BY ALL)
SELECT visitor, page, dense_rank() OVER (ORDER BY visitor) - 1 AS visitor_id,
       dense_rank() OVER (ORDER BY page) - 1 AS page_id, clicks FROM c"""


# ------------------------------------------------------------------ kinds of errors

def error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """ERROR messages that differ only in their numbers, with their records, services and time span."""
    records = ops.distinct_records(load(spark, data_dir, "app_log"))
    message = F.regexp_replace("value", r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} [A-Z]+[: ]*", "")
    signature = F.regexp_replace(message, "[0-9]+", "#")
    value = F.col("value")
    return (records.select("key", signature.alias("signature"), L.app_log_time(value).alias("time"),
                           L.app_log_level(value).alias("level"))
            .where("time is not null and level = 'ERROR'")
            .groupBy("signature", "key").agg(F.count(F.lit(1)).alias("n"), F.min("time").alias("first"), F.max("time").alias("last"))
            .groupBy("signature").agg(F.sum("n").alias("records"), F.count("key").alias("services"),
                                      F.min("first").alias("first_seen"), F.max("last").alias("last_seen")))


ERROR_SIGNATURES_SQL = rf"""
WITH r AS (SELECT DISTINCT ON (topic, partition, "offset") key, value, {_APP_PARSE_SQL} FROM app_log)
SELECT regexp_replace(ltrim(substr(value, 21 + length(level)), ': '), '[0-9]+', '#', 'g') AS signature,
       count(*) AS records, count(DISTINCT key) AS services, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM r WHERE event_time IS NOT NULL AND level = 'ERROR' GROUP BY 1"""


# ------------------------------------------------------------------ the archive

ARCHIVE_SCHEMA = ("day date, source_file string, line_no int, ip string, time timestamp, method string, path string, "
                  "status int, bytes bigint, referrer string, agent string")


def archive_lines(lines: DataFrame, archive: str, quarantine: str) -> None:
    """Add access-log lines to the archive by day; those without a client or a time go to ``quarantine`` as they are.

    A line is stored once, however often its file is loaded, and late lines join their own day.
    """
    line = F.col("line")
    readable = F.coalesce((L.client_ip(line) != "") & L.log_time(line).isNotNull(), F.lit(False))
    columns = [name.split()[0] for name in ARCHIVE_SCHEMA.split(", ")]
    parsed = ops.parse_access_log(lines.where(readable)).withColumn("day", F.to_date("time"))
    append_new(parsed.select(*columns), archive, ["source_file", "line_no"], "day")
    append_new(lines.where(~readable).select("line_no", "line", "source_file"), quarantine, ["source_file", "line_no"])


def access_log_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive after two loads, each of about half of the log files."""
    base = scratch_path(spark, "archive")
    lines = load(spark, data_dir, "web_log")
    for part in (0, 1):
        archive_lines(lines.where(F.pmod(F.xxhash64("source_file"), F.lit(2)) == part), f"{base}/lines", f"{base}/unreadable")
    return stored_lines(spark, f"{base}/lines")


def stored_lines(spark: SparkSession, archive: str) -> DataFrame:
    columns = [name.split()[0] for name in ARCHIVE_SCHEMA.split(", ")]
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(archive).select(*columns)


ACCESS_LOG_ARCHIVE_SQL = f"""
SELECT DISTINCT CAST(time AS DATE) AS day, source_file, line_no, ip, time, method, path, status, bytes, referrer, agent
FROM ({PARSE_ACCESS_LOG_SQL}) WHERE ip IS NOT NULL AND time IS NOT NULL"""


# ------------------------------------------------------------------ visits from searches

def keyword_visits(spark: SparkSession, data_dir: str, gap: int = 1800) -> DataFrame:
    """Per search engine and keyword, the visits that began with it, their pages, and the share that saw one page only."""
    line = F.col("line")
    referrer = L.referrer(line)
    search = [L.search_engine(referrer, None).alias("engine"), L.search_keyword(referrer, None).alias("keyword")]
    lines = (load(spark, data_dir, "web_log")
             .select(L.client_ip(line).alias("ip"), L.log_time(line).alias("time"), F.get(L.tokens(F.get(L.quote_fields(line), 1)), 1).alias("path"),
                     "source_file", "line_no", *search)
             .where("ip <> '' AND time IS NOT NULL"))
    entry = F.struct("time", "source_file", "line_no", "engine", "keyword")
    return (_visits(lines.withColumn("entry", entry), gap).where("entry.engine IS NOT NULL AND entry.keyword <> ''")
            .groupBy("entry.engine", "entry.keyword")
            .agg(F.count(F.lit(1)).alias("visits"), F.avg("pages").alias("mean_pages"),
                 F.avg((F.col("pages") <= 1).cast("int")).alias("single_page_share")))


KEYWORD_VISITS_SQL = f"""
WITH l AS (SELECT p.*, r.engine, r.keyword FROM ({PARSE_ACCESS_LOG_SQL}) p
           LEFT JOIN (SELECT DISTINCT * FROM ({SEARCH_REFERRALS_SQL})) r USING (source_file, line_no)
           WHERE ip IS NOT NULL AND time IS NOT NULL),
g AS (SELECT *, lag(time) OVER (PARTITION BY ip ORDER BY time) AS before FROM l),
v AS (SELECT *, sum(CASE WHEN time - before <= INTERVAL 1800 SECOND THEN 0 ELSE 1 END)
                OVER (PARTITION BY ip ORDER BY time ROWS UNBOUNDED PRECEDING) AS visit FROM g),
s AS (SELECT arg_min({{'engine': engine, 'keyword': keyword}}, (time, source_file, line_no)) AS f, count(DISTINCT path) AS pages
      FROM v GROUP BY ip, visit)
SELECT f.engine AS engine, f.keyword AS keyword, count(*) AS visits, avg(pages) AS mean_pages,
       avg(CAST(pages <= 1 AS INTEGER)) AS single_page_share
FROM s WHERE f.engine IS NOT NULL AND f.keyword <> '' GROUP BY 1, 2"""
