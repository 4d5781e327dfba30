import math

import pytest
from pyspark.sql import functions as F

from sparkyard.plans import flights as P
from tests.oracle import assert_same, duck

CASES = [
    (P.typed_flights, P.TYPED_FLIGHTS_SQL),
    (P.clean_flights, P.CLEAN_FLIGHTS_SQL),
    (P.early_departures, P.EARLY_DEPARTURES_SQL),
    (P.january_daily_departures, P.JANUARY_DAILY_DEPARTURES_SQL),
    (P.on_time_destinations, P.ON_TIME_DESTINATIONS_SQL),
    (P.on_time_by_destination, P.ON_TIME_BY_DESTINATION_SQL),
    (P.on_time_state_share, P.ON_TIME_STATE_SHARE_SQL),
    (P.mean_delay_by_flight, P.MEAN_DELAY_BY_FLIGHT_SQL),
    (P.flights_with_state, P.FLIGHTS_WITH_STATE_SQL),
    (P.flight_weekday_names, P.FLIGHT_WEEKDAY_NAMES_SQL),
    (P.delay_confusion, P.DELAY_CONFUSION_SQL),
    (P.delay_regression_metrics, P.DELAY_REGRESSION_METRICS_SQL),
    (P.delay_roc_pr, P.DELAY_ROC_PR_SQL),
    (P.delay_best_threshold, P.DELAY_BEST_THRESHOLD_SQL),
    (P.delay_band_confusion, P.DELAY_BAND_CONFUSION_SQL),
    (P.delay_band_metrics, P.DELAY_BAND_METRICS_SQL),
    (P.standardize_flight_features, P.STANDARDIZE_FLIGHT_FEATURES_SQL),
    (P.longest_arrival_delays, P.LONGEST_ARRIVAL_DELAYS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, fn, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(fn(spark, data_dir), duck(data_dir), sql)


def test_longest_arrival_delays(spark, sf001):
    got = P.longest_arrival_delays(spark, sf001).orderBy("rank").collect()
    want = duck(sf001).execute("""
        SELECT TRY_CAST(ArrDelay AS INTEGER) AS d FROM flights WHERE TRY_CAST(ArrDelay AS INTEGER) IS NOT NULL
        ORDER BY d DESC LIMIT 100""").fetchall()
    assert [r.rank for r in got] == list(range(1, len(want) + 1))
    assert [r.arr_delay for r in got] == [w[0] for w in want]


def test_thin_keeps_flagged_and_about_80_percent(spark, sf001):
    kept = P.thin_on_time_flights(spark, sf001)
    all_rows = P.clean_flights(spark, sf001)
    n0 = all_rows.where("delay_flag = 0").count()
    k0 = kept.where("delay_flag = 0").count()
    assert kept.where("delay_flag = 1").count() == all_rows.where("delay_flag = 1").count()
    assert abs(k0 - 0.8 * n0) <= 4 * math.sqrt(0.16 * n0) + 1


def test_bucketed_round_trip(spark, sf001):
    stored = P.flights_bucketed(spark, sf001, table="flights_bucketed_test")
    assert_same(stored, duck(sf001), "SELECT * FROM flights")
    # One file for each month and bucket.
    files = spark.table("flights_bucketed_test").select("Month", F.input_file_name().alias("f")).distinct()
    buckets = files.select("Month", F.regexp_extract("f", r"_(\d+)\.c\d+", 1).alias("bucket"))
    assert buckets.count() == buckets.distinct().count() > 8


def test_report_job_round_trip(spark, sf001, tmp_path):
    flights_csv, airports_csv = str(tmp_path / "flights"), str(tmp_path / "airports")
    P.flights(spark, sf001).write.option("header", True).csv(flights_csv)
    spark.read.parquet(f"{sf001}/airports.parquet").write.option("header", True).csv(airports_csv)
    got = P.flight_on_time_report_job(spark, flights_csv, airports_csv, str(tmp_path / "report"))
    assert_same(got, duck(sf001), P.ON_TIME_BY_STATE_SQL)


def test_weekday_function_on_real_and_impossible_dates(spark):
    P.register_weekday_function(spark)
    row = spark.sql("SELECT weekday_name('1/5/2025') AS a, weekday_name('2/30/2025') AS b, "
                    "weekday_name('12/31/2024') AS c").first()
    assert (row.a, row.b, row.c) == ("Sun", None, "Tue")
