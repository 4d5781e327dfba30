import os

import pytest
from pyspark.sql import functions as F

from sparkyard.operators import logs as ops
from sparkyard.plans import logs as L
from sparkyard.streaming import exactly_once as X
from sparkyard.streaming import reports as S
from sparkyard.streaming.reports import APP_LOG_SCHEMA
from tests.oracle import assert_same, duck

CASES = [
    (S.stream_page_views, L.STREAM_PAGE_VIEWS_SQL),
    (S.stream_views_by_ip, L.STREAM_VIEWS_BY_IP_SQL),
    (S.stream_views_by_engine, L.STREAM_VIEWS_BY_ENGINE_SQL),
    (S.stream_views_by_keyword, L.STREAM_VIEWS_BY_KEYWORD_SQL),
    (S.stream_views_by_device, L.STREAM_VIEWS_BY_DEVICE_SQL),
    (S.stream_views_by_page, L.STREAM_VIEWS_BY_PAGE_SQL),
    (S.stream_word_count, L.APP_WORD_COUNT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_equals_batch(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), duck(sf001), sql)


def _split_topic(spark, data_dir, folder, parts=3):
    """Write the topic records as files in offset order, as a consumer would receive them."""
    records = spark.read.parquet(f"{data_dir}/app_log.parquet")
    cuts = records.approxQuantile("offset", [i / parts for i in range(1, parts)], 0.0)
    bounds = [None] + cuts + [None]
    for i in range(parts):
        part = records
        if bounds[i] is not None:
            part = part.where(F.col("offset") >= bounds[i])
        if bounds[i + 1] is not None:
            part = part.where(F.col("offset") < bounds[i + 1])
        part.coalesce(1).write.parquet(os.path.join(folder, f"chunk{i}"))
        os.rename(os.path.join(folder, f"chunk{i}"), os.path.join(folder, f"chunk{i}.dir"))


def test_exactly_once_over_batches_replays_and_restarts(spark, sf001, tmp_path):
    feed = str(tmp_path / "feed")
    os.makedirs(feed)
    _split_topic(spark, sf001, feed)
    stream = (spark.readStream.schema(APP_LOG_SCHEMA).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(feed))
    state, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    want = X.error_counts_job(spark, stream, state, ckpt, compact_every=2)
    sql = L.ERRORS_PER_MINUTE_SQL.replace("AS minute", "AS log_time").replace("AS errors", "AS log_count")
    assert_same(want, duck(sf001), sql)
    ledger = X.Ledger(spark, state)
    assert len(ledger.committed_ids()) == 3
    assert ledger.snapshot_ids() == [1]

    # a replayed batch changes nothing
    X.process_batch(ledger, spark.read.parquet(f"{sf001}/app_log.parquet"), "applog")
    assert_same(ledger.totals(), duck(sf001), sql)

    # a restart from the same checkpoint finds nothing new
    again = X.error_counts_job(spark, stream, state, ckpt)
    assert_same(again, duck(sf001), sql)

    # a batch whose compare-and-set fails is rolled back
    staging = ledger.stage(spark.createDataFrame([], X.COUNTS_SCHEMA),
                           spark.createDataFrame([], X.RANGES_SCHEMA))
    with pytest.raises(X.CommitConflict):
        ledger.commit(staging, expected_latest=0)
    assert_same(ledger.totals(), duck(sf001), sql)


def test_a_new_checkpoint_loses_and_repeats_nothing(spark, sf001, tmp_path):
    feed, state = tmp_path / "feed", str(tmp_path / "state")
    feed.mkdir()
    _split_topic(spark, sf001, str(feed))
    later = tmp_path / "later"
    later.mkdir()
    for name in ("chunk1.dir", "chunk2.dir"):
        os.rename(feed / name, later / name)
    stream = (spark.readStream.schema(APP_LOG_SCHEMA).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(str(feed)))
    X.error_counts_job(spark, stream, state, str(tmp_path / "first"))
    for name in ("chunk1.dir", "chunk2.dir"):
        os.rename(later / name, feed / name)
    totals = X.error_counts_job(spark, stream, state, str(tmp_path / "second"))
    sql = L.ERRORS_PER_MINUTE_SQL.replace("AS minute", "AS log_time").replace("AS errors", "AS log_count")
    assert_same(totals, duck(sf001), sql)


def test_offsets_in_any_order_with_a_restart(spark, sf001, tmp_path):
    feed, later, state = tmp_path / "feed", tmp_path / "later", str(tmp_path / "state")
    later.mkdir()
    feed.mkdir()
    _split_topic(spark, sf001, str(later), parts=4)
    stream = (spark.readStream.schema(APP_LOG_SCHEMA).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(str(feed)))
    sql = L.ERRORS_PER_MINUTE_SQL.replace("AS minute", "AS log_time").replace("AS errors", "AS log_count")
    # The last offsets arrive first, and the stream starts anew for every file.
    for i, name in enumerate(("chunk3.dir", "chunk1.dir", "chunk2.dir", "chunk0.dir")):
        os.rename(later / name, feed / name)
        totals = X.error_counts_job(spark, stream, state, str(tmp_path / f"checkpoint{i // 2}"))
    assert_same(totals, duck(sf001), sql)
    ends = {(r.topic, r.partition): r.next_offset for r in X.stored_offsets(spark, state).collect()}
    records = spark.read.parquet(f"{sf001}/app_log.parquet").where("topic = 'applog'")
    assert ends == {("applog", r.partition): r.end for r in records.groupBy("partition").agg((F.max("offset") + 1).alias("end")).collect()}


def test_consumed_ranges(spark, monkeypatch):
    monkeypatch.setattr(X, "STRETCH", 4)
    none = spark.createDataFrame([], X.RANGES_SCHEMA)

    def records(*offsets):
        return spark.createDataFrame([("t", 0, o, "x") for o in offsets], "topic string, partition int, offset long, value string")

    def ranges(df):
        return sorted((r.from_offset, r.until_offset) for r in df.collect())

    seen = X.consumed_ranges(records(2, 3, 4, 5, 9, 11, 12), none)
    assert ranges(seen) == [(2, 6), (9, 10), (11, 13)]
    fresh = X.new_records(records(*range(14), 13), seen, "t")
    assert sorted(r.offset for r in fresh.collect()) == [0, 1, 6, 7, 8, 10, 13]
    assert ranges(X.consumed_ranges(fresh, seen)) == [(0, 14)]
    # A broker delivers in order, so what it leaves out does not exist.
    assert ranges(X.consumed_ranges(records(20, 23), seen, in_order=True)) == [(2, 24)]


def test_streams_read_tables_stored_as_folders(spark, sf001, tmp_path):
    for name in ("web_log", "app_log"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert_same(S.stream_page_views(spark, str(tmp_path)), duck(sf001), L.STREAM_PAGE_VIEWS_SQL)
    assert_same(S.stream_word_count(spark, str(tmp_path)), duck(sf001), L.APP_WORD_COUNT_SQL)


def test_access_log_report_restarts_without_double_counting(spark, sf001, tmp_path):
    src, staged = str(tmp_path / "logs"), str(tmp_path / "staged")
    lines = spark.read.parquet(f"{sf001}/web_log.parquet").select("line")
    a, b = lines.randomSplit([0.5, 0.5], seed=3)
    a.write.text(src)
    result, ckpt = str(tmp_path / "result"), str(tmp_path / "ckpt")
    first = S.access_log_report(spark, src, result, ckpt, max_files=1)
    expected = ops.all_views(spark.read.text(src).withColumnRenamed("value", "line"))
    assert first.exceptAll(expected).count() == 0 and expected.exceptAll(first).count() == 0
    # new files arrive in the watched folder; a restart counts only them
    b.write.text(staged)
    for name in os.listdir(staged):
        if name.startswith("part-"):
            os.rename(os.path.join(staged, name), os.path.join(src, "later-" + name))
    second = S.access_log_report(spark, src, result, ckpt, max_files=1)
    both = ops.all_views(spark.read.text(src).withColumnRenamed("value", "line"))
    assert second.exceptAll(both).count() == 0 and both.exceptAll(second).count() == 0
