import pytest
from pyspark.sql import functions as F

from sparkyard.operators import logs as ops
from sparkyard.plans import logs as P
from tests.oracle import assert_same, duck

CASES = [
    (P.parse_app_log, P.PARSE_APP_LOG_SQL),
    (P.errors_per_minute, P.ERRORS_PER_MINUTE_SQL),
    (P.offset_ranges, P.OFFSET_RANGES_SQL),
    (P.resume_from_offsets, P.RESUME_FROM_OFFSETS_SQL),
    (P.error_rate_by_service_hour, P.ERROR_RATE_BY_SERVICE_HOUR_SQL),
    (P.stream_word_count_batch, P.APP_WORD_COUNT_SQL),
    (P.word_count, P.WORD_COUNT_SQL),
    (P.search_referrals, P.SEARCH_REFERRALS_SQL),
    (P.top_keywords_per_engine, P.TOP_KEYWORDS_PER_ENGINE_SQL),
    (P.hourly_views_by_device, P.HOURLY_VIEWS_BY_DEVICE_SQL),
    (P.stream_page_views_batch, P.STREAM_PAGE_VIEWS_SQL),
    (P.stream_views_by_ip_batch, P.STREAM_VIEWS_BY_IP_SQL),
    (P.stream_views_by_engine_batch, P.STREAM_VIEWS_BY_ENGINE_SQL),
    (P.stream_views_by_keyword_batch, P.STREAM_VIEWS_BY_KEYWORD_SQL),
    (P.stream_views_by_device_batch, P.STREAM_VIEWS_BY_DEVICE_SQL),
    (P.stream_views_by_page_batch, P.STREAM_VIEWS_BY_PAGE_SQL),
    (P.late_line_lateness, P.LATE_LINE_LATENESS_SQL),
    (P.parse_access_log, P.PARSE_ACCESS_LOG_SQL),
    (P.status_classes_by_hour, P.STATUS_CLASSES_BY_HOUR_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, fn, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(fn(spark, data_dir), duck(data_dir), sql)


def test_app_log_strict_parsing(spark):
    # Made-up log values covering the accepted and rejected shapes.
    values = [
        ("2025-01-05 10:00:01 ERROR disk full", "ERROR"),
        ("2025-01-05 10:00:02 ERROR: disk full", "ERROR"),
        ("2025-01-05 10:00:03 Error disk", "E"),
        ("2025-01-05 10:00:04 error disk", None),
        ("2025-02-30 10:00:05 ERROR bad date", None),
        ("2025-02-29 10:00:05 ERROR not a leap year", None),
        ("2025-01-05T10:00:06 ERROR iso", None),
        ("2025-01-05 10:00:07.123 ERROR fraction", None),
        ("2025-01-05  10:00:08 ERROR two spaces", None),
        (" 2025-01-05 10:00:09 ERROR indented", None),
        ("2025-1-5 10:00:10 ERROR unpadded", None),
        ("2025-01-05 10:00:11  ERROR extra space", None),
        ("    at com.example.Trace(Trace.java:1)", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame(
        [("applog", 0, i, v) for i, (v, _) in enumerate(values)],
        "topic string, partition int, offset long, value string")
    got = {r["offset"]: r["level"] for r in ops.parse_app_log(df).collect()}
    want = {i: lvl for i, (_, lvl) in enumerate(values) if lvl is not None}
    assert got == want


def test_keyword_rules(spark):
    # Made-up referrers exercising the keyword rules.
    rows = [
        ("http://www.findwell.example/s?q=red+shoes&x=1", "www.findwell.example", "red+shoes"),
        ("https://www.findwell.example/s?x=1&q=a%20b", "www.findwell.example", "a%20b"),
        ("http://search.lookfar.example/?pp=1&p=k=v", "search.lookfar.example", "k"),
        ("http://www.deepdig.example/s", "www.deepdig.example", ""),
        ("http://www.sogood.example/s?query=", "www.sogood.example", ""),
        ("http://WWW.FINDWELL.EXAMPLE/s?q=x", None, None),
        ("http://www.quickseek.example/s?q=one&q=two", "www.quickseek.example", "one"),
    ]
    lines = spark.createDataFrame(
        [(f'1.2.3.4 - - [2025-01-01 00:00:00] "GET / HTTP/1.1" 200 1 "{r}" "agent" "-"',)
         for r, _, _ in rows], "line string")
    got = ops.search_referrals(lines).collect()
    want = [(e, k) for _, e, k in rows if e is not None]
    assert sorted((r.engine, r.keyword) for r in got) == sorted(want)


def test_all_views_agrees_with_single_views(spark, sf001):
    from sparkyard.sources.tables import load
    lines = load(spark, sf001, "web_log").select("line")
    combined = {(r.view, r.value): r.views for r in ops.all_views(lines).collect()}
    assert combined[("total", None)] == lines.count()
    for view, frame, col in [("ip", ops.views_by_ip(lines), "ip"),
                             ("engine", ops.views_by_engine(lines), "engine"),
                             ("keyword", ops.views_by_keyword(lines), "keyword"),
                             ("device", ops.views_by_device(lines), "device"),
                             ("path", ops.views_by_page(lines), "path")]:
        single = {r[col]: r.views for r in frame.collect()}
        assert single == {v: n for (k, v), n in combined.items() if k == view}
    assert F is not None


def test_partition_by_host_laws(spark, sf001):
    out = P.partition_by_host(spark, sf001, n=16)
    assert out.where((F.col("partition") < 0) | (F.col("partition") >= 16)).count() == 0
    assert out.groupBy("host").agg(F.count_distinct("partition").alias("p")).where("p > 1").count() == 0
    referred = spark.read.parquet(f"{sf001}/web_log.parquet").select(
        F.get(F.split(F.get(F.split("line", '"'), 3), "/"), 2).alias("h"),
        F.get(F.split("line", '"'), 3).alias("r")).where(
        (F.col("r").startswith("http://") | F.col("r").startswith("https://")) & (F.col("h") != ""))
    assert out.count() == referred.count()
