"""Flight reports: typing and cleaning the all-text export, on-time counts,
lookups against the airport list, and delay metrics.

The export keeps every field as text; numbers are read with ``try_cast`` so
``NA``, empty and malformed values become null instead of failing the job.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkyard.operators import metrics as M
from sparkyard.sinks.tables import bucketed_table, csv_sink
from sparkyard.sources.tables import load

INT_COLUMNS = ("Year", "Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSDepTime", "ArrTime",
               "CRSArrTime", "FlightNum", "ActualElapsedTime", "CRSElapsedTime", "AirTime",
               "ArrDelay", "DepDelay", "Distance", "Cancelled")
FLIGHT_COLUMNS = ("Year", "Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSDepTime", "ArrTime",
                  "CRSArrTime", "UniqueCarrier", "FlightNum", "TailNum", "ActualElapsedTime",
                  "CRSElapsedTime", "AirTime", "ArrDelay", "DepDelay", "Origin", "Dest",
                  "Distance", "Cancelled")


def as_int(name: str):
    """The integer a text field spells, or null."""
    return F.col(name).try_cast("int")


def flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "flights")


def airports_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airport list with repeated rows removed (a bounded dimension table)."""
    return load(spark, data_dir, "airports").distinct()


# ------------------------------------------------------------------ typing and cleaning

def typed(df: DataFrame) -> DataFrame:
    """Numeric columns as integers (null when unreadable); names lower-cased."""
    return df.select(*[(as_int(c) if c in INT_COLUMNS else F.col(c)).alias(c.lower())
                       for c in FLIGHT_COLUMNS])


def typed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retype the all-text flight export; unreadable values become null."""
    return typed(flights(spark, data_dir))


TYPED_FLIGHTS_SQL = "SELECT " + ", ".join(
    (f'TRY_CAST("{c}" AS INTEGER)' if c in INT_COLUMNS else f'"{c}"') + f' AS {c.lower()}'
    for c in FLIGHT_COLUMNS) + " FROM flights"


def clean(df: DataFrame, threshold: int = 30) -> DataFrame:
    """The delay model's ten fields with missing numbers as 0 and the delay flag."""
    def i(c):
        return F.coalesce(as_int(c), F.lit(0))

    def d(c):
        return F.coalesce(F.col(c).try_cast("double"), F.lit(0.0))

    out = df.select(
        i("DayofMonth").alias("day_of_month"), i("DayOfWeek").alias("day_of_week"),
        d("CRSDepTime").alias("crs_dep_time"), d("CRSArrTime").alias("crs_arr_time"),
        F.col("UniqueCarrier").alias("carrier"), d("CRSElapsedTime").alias("crs_elapsed_time"),
        F.col("Origin").alias("origin"), F.col("Dest").alias("dest"),
        i("ArrDelay").alias("arr_delay"), i("DepDelay").alias("dep_delay"))
    flag = ((F.col("arr_delay") > threshold) | (F.col("dep_delay") > threshold)).cast("int")
    return out.withColumn("delay_flag", flag)


def clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's ten flight fields, missing numbers as 0, and a >30 minute delay flag."""
    return clean(flights(spark, data_dir))


CLEAN_FLIGHTS_SQL = """
SELECT coalesce(TRY_CAST(DayofMonth AS INTEGER), 0) AS day_of_month,
       coalesce(TRY_CAST(DayOfWeek AS INTEGER), 0) AS day_of_week,
       coalesce(TRY_CAST(CRSDepTime AS DOUBLE), 0) AS crs_dep_time,
       coalesce(TRY_CAST(CRSArrTime AS DOUBLE), 0) AS crs_arr_time,
       UniqueCarrier AS carrier,
       coalesce(TRY_CAST(CRSElapsedTime AS DOUBLE), 0) AS crs_elapsed_time,
       Origin AS origin, Dest AS dest,
       coalesce(TRY_CAST(ArrDelay AS INTEGER), 0) AS arr_delay,
       coalesce(TRY_CAST(DepDelay AS INTEGER), 0) AS dep_delay,
       CAST(coalesce(TRY_CAST(ArrDelay AS INTEGER), 0) > 30
            OR coalesce(TRY_CAST(DepDelay AS INTEGER), 0) > 30 AS INTEGER) AS delay_flag
FROM flights
"""


def thin_on_time_flights(spark: SparkSession, data_dir: str, keep: float = 0.8,
                         seed: int = 11) -> DataFrame:
    """Keep each unflagged flight with probability ``keep`` and every flagged one."""
    return clean(flights(spark, data_dir)).sampleBy("delay_flag", {0: keep, 1: 1.0}, seed)


# ------------------------------------------------------------------ counts and reports

def early_departures(spark: SparkSession, data_dir: str, lo: int = 0, hi: int = 600) -> DataFrame:
    """Flights that departed between ``lo`` and ``hi`` (hhmm, both included)."""
    dep = as_int("DepTime")
    return (flights(spark, data_dir).where(dep.between(lo, hi))
            .agg(F.count("FlightNum").alias("flights")))


EARLY_DEPARTURES_SQL = """
SELECT count(FlightNum) AS flights FROM flights
WHERE TRY_CAST(DepTime AS INTEGER) BETWEEN 0 AND 600
"""


def january_daily_departures(spark: SparkSession, data_dir: str, month: int = 1,
                             lo: int = 1001, hi: int = 1400) -> DataFrame:
    """Flights departing in the band per distinct day with such a flight."""
    rows = flights(spark, data_dir).where((as_int("Month") == month)
                                          & as_int("DepTime").between(lo, hi)
                                          & as_int("DayofMonth").isNotNull())
    return rows.agg(F.try_divide(F.count("FlightNum").cast("double"),
                                 F.count_distinct(as_int("DayofMonth"))).alias("per_day"))


JANUARY_DAILY_DEPARTURES_SQL = """
SELECT CASE WHEN count(DISTINCT TRY_CAST(DayofMonth AS INTEGER)) = 0 THEN NULL
            ELSE count(FlightNum) / count(DISTINCT TRY_CAST(DayofMonth AS INTEGER)) END AS per_day
FROM flights
WHERE TRY_CAST(Month AS INTEGER) = 1 AND TRY_CAST(DepTime AS INTEGER) BETWEEN 1001 AND 1400
  AND TRY_CAST(DayofMonth AS INTEGER) IS NOT NULL
"""


def _on_time(df: DataFrame) -> DataFrame:
    return df.where(as_int("ArrDelay") == 0)


def on_time_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destinations with at least one exactly on-time arrival."""
    return _on_time(flights(spark, data_dir)).select(F.col("Dest").alias("dest")).distinct()


ON_TIME_DESTINATIONS_SQL = """
SELECT DISTINCT Dest AS dest FROM flights WHERE TRY_CAST(ArrDelay AS INTEGER) = 0
"""


def on_time_counts(df: DataFrame) -> DataFrame:
    return _on_time(df).groupBy(F.col("Dest").alias("dest")).agg(F.count(F.lit(1)).alias("on_time"))


def on_time_by_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time arrivals per destination, most first."""
    return on_time_counts(flights(spark, data_dir)).orderBy(F.desc("on_time"), "dest")


ON_TIME_BY_DESTINATION_SQL = """
SELECT Dest AS dest, count(*) AS on_time FROM flights
WHERE TRY_CAST(ArrDelay AS INTEGER) = 0 GROUP BY Dest
"""


def on_time_by_state(flights_df: DataFrame, airports_df: DataFrame) -> DataFrame:
    """Per-destination on-time counts summed per state of distinct airport rows.

    Destinations are aggregated before the join, so the join sees one row per
    destination.
    """
    per_dest = on_time_counts(flights_df)
    airports = airports_df.select("iata", "state").distinct()
    return (per_dest.join(airports, per_dest["dest"] == airports["iata"])
            .groupBy("state").agg(F.sum("on_time").alias("on_time"))
            .orderBy(F.desc("on_time"), F.asc_nulls_first("state")))


ON_TIME_BY_STATE_SQL = """
WITH d AS (SELECT Dest, count(*) AS n FROM flights WHERE TRY_CAST(ArrDelay AS INTEGER) = 0 GROUP BY Dest),
a AS (SELECT DISTINCT iata, state FROM airports)
SELECT a.state, CAST(sum(d.n) AS BIGINT) AS on_time FROM d JOIN a ON d.Dest = a.iata GROUP BY a.state
"""


def on_time_state_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's share of all exactly on-time arrivals at known airports."""
    per_state = on_time_by_state(flights(spark, data_dir), load(spark, data_dir, "airports"))
    return M.attach_totals(per_state, {"_total": F.sum("on_time")}).select(
        "state", "on_time", (F.col("on_time") / F.col("_total")).alias("share"))


ON_TIME_STATE_SHARE_SQL = f"""
WITH s AS ({ON_TIME_BY_STATE_SQL})
SELECT state, on_time, on_time / sum(on_time) OVER () AS share FROM s
"""


def flight_on_time_report_job(spark: SparkSession, flights_csv: str, airports_csv: str,
                              report_path: str) -> DataFrame:
    """The flight report job over header-CSV exports.

    Reads both exports with every column as text, registers them for SQL,
    computes on-time arrivals per state, overwrites a header-CSV report, and
    returns the report as written.
    """
    reader = spark.read.option("header", True).option("inferSchema", False)
    flights_df, airports_df = reader.csv(flights_csv), reader.csv(airports_csv)
    suffix = uuid.uuid4().hex[:8]
    flights_df.createOrReplaceTempView(f"flights_{suffix}")
    airports_df.createOrReplaceTempView(f"airports_{suffix}")
    report = spark.sql(f"""
        WITH d AS (SELECT Dest, count(*) AS n FROM flights_{suffix}
                   WHERE try_cast(ArrDelay AS INT) = 0 GROUP BY Dest),
             a AS (SELECT DISTINCT iata, state FROM airports_{suffix})
        SELECT a.state, sum(d.n) AS on_time FROM d JOIN a ON d.Dest = a.iata
        GROUP BY a.state ORDER BY on_time DESC, state ASC NULLS FIRST""")
    csv_sink(report, report_path)
    return (spark.read.option("header", True).schema("state string, on_time bigint")
            .csv(report_path).orderBy(F.desc("on_time"), F.asc_nulls_first("state")))


def mean_delay_by_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean arrival and departure delay per flight number."""
    return (flights(spark, data_dir).groupBy(F.col("FlightNum").alias("flight_num"))
            .agg(F.avg(as_int("ArrDelay")).alias("mean_arr_delay"),
                 F.avg(as_int("DepDelay")).alias("mean_dep_delay")))


MEAN_DELAY_BY_FLIGHT_SQL = """
SELECT FlightNum AS flight_num, avg(TRY_CAST(ArrDelay AS INTEGER)) AS mean_arr_delay,
       avg(TRY_CAST(DepDelay AS INTEGER)) AS mean_dep_delay FROM flights GROUP BY FlightNum
"""


def flights_with_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight with its destination's state from the (deduplicated) airport list."""
    airports = airports_distinct(spark, data_dir).select("iata", "state")
    f = flights(spark, data_dir)
    return (f.join(airports, f["Dest"] == airports["iata"], "left")
            .select(F.col("Year").alias("year"), F.col("Month").alias("month"),
                    F.col("DayofMonth").alias("day_of_month"), F.col("FlightNum").alias("flight_num"),
                    F.col("Origin").alias("origin"), F.col("Dest").alias("dest"),
                    F.col("state").alias("dest_state")))


FLIGHTS_WITH_STATE_SQL = """
SELECT Year AS year, Month AS month, DayofMonth AS day_of_month, FlightNum AS flight_num,
       Origin AS origin, Dest AS dest, a.state AS dest_state
FROM flights f LEFT JOIN (SELECT DISTINCT iata, state FROM airports) a ON f.Dest = a.iata
"""


def longest_arrival_delays(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` flights with the largest arrival delays (a top-n, not a full sort)."""
    f = flights(spark, data_dir).withColumn("arr_delay", as_int("ArrDelay")).where(
        F.col("arr_delay").isNotNull())
    order = [F.desc("arr_delay"), as_int("Year"), as_int("Month"), as_int("DayofMonth"),
             F.col("UniqueCarrier"), F.col("FlightNum"), F.col("Origin")]
    top = f.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "arr_delay",
                      F.col("Year").alias("year"), F.col("Month").alias("month"),
                      F.col("DayofMonth").alias("day_of_month"),
                      F.col("UniqueCarrier").alias("carrier"),
                      F.col("FlightNum").alias("flight_num"), F.col("Origin").alias("origin"),
                      F.col("Dest").alias("dest"))


WEEKDAY_FUNCTION = "weekday_name"


def register_weekday_function(spark: SparkSession, name: str = WEEKDAY_FUNCTION) -> None:
    """A SQL function from ``M/d/yyyy`` text to Sun..Sat (null for impossible dates)."""
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION {name}(d STRING) RETURNS STRING
                  RETURN date_format(try_to_date(d, 'M/d/yyyy'), 'E')""")


def flight_weekday_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights per calendar weekday of Month/DayofMonth/Year, via a registered SQL function."""
    register_weekday_function(spark)
    view = f"flights_{uuid.uuid4().hex[:8]}"
    flights(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(f"""SELECT {WEEKDAY_FUNCTION}(concat_ws('/', Month, DayofMonth, Year)) AS weekday,
                                count(*) AS flights
                         FROM {view} GROUP BY 1""")


FLIGHT_WEEKDAY_NAMES_SQL = """
SELECT strftime(try_strptime(Month || '/' || DayofMonth || '/' || Year, '%m/%d/%Y'), '%a') AS weekday,
       count(*) AS flights FROM flights GROUP BY 1
"""


def flights_bucketed(spark: SparkSession, data_dir: str, buckets: int = 8,
                     table: str = "flights_bucketed") -> DataFrame:
    """Flights stored partitioned by month, bucketed and sorted by origin; read back."""
    stored = bucketed_table(flights(spark, data_dir), table, ["Month"], "Origin", buckets, "Origin")
    return stored.select(*FLIGHT_COLUMNS)


# ------------------------------------------------------------------ delay metrics

def _both_delays(df: DataFrame) -> DataFrame:
    return (df.select(as_int("ArrDelay").alias("arr"), as_int("DepDelay").alias("dep"))
            .where(F.col("arr").isNotNull() & F.col("dep").isNotNull()))


def delay_confusion(spark: SparkSession, data_dir: str, late: int = 15) -> DataFrame:
    """'Departed > 15 min late' as a prediction of 'arrived > 15 min late'."""
    d = _both_delays(flights(spark, data_dir))
    scored = d.select((F.col("arr") > late).cast("int").alias("label"),
                      (F.col("dep") > late).cast("int").alias("prediction"))
    return M.binary_confusion(scored)


DELAY_CONFUSION_SQL = """
WITH d AS (SELECT CAST(TRY_CAST(ArrDelay AS INTEGER) > 15 AS INTEGER) AS l,
                  CAST(TRY_CAST(DepDelay AS INTEGER) > 15 AS INTEGER) AS p FROM flights
           WHERE TRY_CAST(ArrDelay AS INTEGER) IS NOT NULL AND TRY_CAST(DepDelay AS INTEGER) IS NOT NULL)
SELECT count(*) AS total, count(*) FILTER (WHERE l = p) AS "right", count(*) FILTER (WHERE l <> p) AS wrong,
       count(*) FILTER (WHERE p = 1 AND l = 1) AS tp, count(*) FILTER (WHERE p = 0 AND l = 0) AS tn,
       count(*) FILTER (WHERE p = 1 AND l = 0) AS fp, count(*) FILTER (WHERE p = 0 AND l = 1) AS fn,
       count(*) FILTER (WHERE l = p) / count(*) AS right_ratio,
       count(*) FILTER (WHERE l <> p) / count(*) AS wrong_ratio
FROM d
"""


def delay_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure delay as a forecast of arrival delay: MSE, MAE, RMSE, R^2, explained variance."""
    d = _both_delays(flights(spark, data_dir))
    return M.regression_metrics(d.select(F.col("arr").alias("label"), F.col("dep").alias("prediction")))


DELAY_REGRESSION_METRICS_SQL = """
WITH d AS (SELECT TRY_CAST(ArrDelay AS DOUBLE) AS l, TRY_CAST(DepDelay AS DOUBLE) AS p FROM flights
           WHERE TRY_CAST(ArrDelay AS INTEGER) IS NOT NULL AND TRY_CAST(DepDelay AS INTEGER) IS NOT NULL),
m AS (SELECT avg(l) AS m FROM d)
SELECT avg((p - l) ^ 2) AS mse, avg(abs(p - l)) AS mae, sqrt(avg((p - l) ^ 2)) AS rmse,
       1 - sum((l - p) ^ 2) / sum((l - m) ^ 2) AS r2, avg((p - m) ^ 2) AS explained_variance
FROM d, m
"""


def _late_scored(spark: SparkSession, data_dir: str, late: int = 15) -> DataFrame:
    d = _both_delays(flights(spark, data_dir))
    return d.select(F.col("dep").cast("double").alias("score"),
                    (F.col("arr") > late).cast("int").alias("label"))


def delay_roc_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points and areas of departure delay as a score for late arrival."""
    return M.roc_pr(_late_scored(spark, data_dir))


_THRESHOLD_SQL = """
WITH d AS (SELECT TRY_CAST(DepDelay AS DOUBLE) AS s, CAST(TRY_CAST(ArrDelay AS INTEGER) > 15 AS INTEGER) AS l
           FROM flights WHERE TRY_CAST(ArrDelay AS INTEGER) IS NOT NULL AND TRY_CAST(DepDelay AS INTEGER) IS NOT NULL),
g AS (SELECT s, count(*) FILTER (WHERE l = 1) AS tp, count(*) FILTER (WHERE l = 0) AS fp FROM d GROUP BY s),
c AS (SELECT s, tp, fp, sum(tp) OVER (ORDER BY s DESC) AS ctp, sum(fp) OVER (ORDER BY s DESC) AS cfp,
             sum(tp) OVER () AS pos, sum(fp) OVER () AS neg FROM g)
"""

DELAY_ROC_PR_SQL = _THRESHOLD_SQL + """,
pt AS (SELECT s, ctp / pos AS tpr, cfp / neg AS fpr, ctp / (ctp + cfp) AS precision, ctp / pos AS recall,
              lag(ctp / pos, 1, 0) OVER (ORDER BY s DESC) AS ptpr, lag(cfp / neg, 1, 0) OVER (ORDER BY s DESC) AS pfpr,
              lag(ctp / (ctp + cfp), 1, ctp / (ctp + cfp)) OVER (ORDER BY s DESC) AS pprec,
              lag(ctp / pos, 1, 0) OVER (ORDER BY s DESC) AS precall FROM c)
SELECT s AS threshold, tpr, fpr, precision, recall,
       sum((fpr - pfpr) * (tpr + ptpr) / 2) OVER () AS area_under_roc,
       sum((recall - precall) * (precision + pprec) / 2) OVER () AS area_under_pr
FROM pt
"""


def delay_best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 at every departure-delay threshold and the one that maximises it."""
    return M.best_threshold(_late_scored(spark, data_dir))


DELAY_BEST_THRESHOLD_SQL = _THRESHOLD_SQL + """,
pt AS (SELECT s, ctp / (ctp + cfp) AS precision, ctp / pos AS recall FROM c),
f AS (SELECT s, precision, recall,
             CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1
      FROM pt)
SELECT s AS threshold, precision, recall, f1,
       s = (SELECT s FROM f ORDER BY f1 DESC, s DESC LIMIT 1) AS is_best FROM f
"""


def _band(c):
    return (F.when(c <= 0, 0).when(c <= 15, 1).when(c <= 60, 2).otherwise(3)).cast("int")


def delay_band_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiclass metrics of departure-delay band predicting arrival-delay band."""
    d = _both_delays(flights(spark, data_dir))
    return M.multiclass_metrics(d.select(_band(F.col("arr")).alias("label"),
                                         _band(F.col("dep")).alias("prediction")))


def delay_band_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of departure-delay band against arrival-delay band."""
    d = _both_delays(flights(spark, data_dir))
    return (d.groupBy(_band(F.col("arr")).alias("label"), _band(F.col("dep")).alias("prediction"))
            .agg(F.count(F.lit(1)).alias("rows")))


_BAND_SQL = """
WITH d AS (SELECT TRY_CAST(ArrDelay AS INTEGER) AS a, TRY_CAST(DepDelay AS INTEGER) AS p FROM flights
           WHERE TRY_CAST(ArrDelay AS INTEGER) IS NOT NULL AND TRY_CAST(DepDelay AS INTEGER) IS NOT NULL),
b AS (SELECT CAST(CASE WHEN a <= 0 THEN 0 WHEN a <= 15 THEN 1 WHEN a <= 60 THEN 2 ELSE 3 END AS INTEGER) AS label,
             CAST(CASE WHEN p <= 0 THEN 0 WHEN p <= 15 THEN 1 WHEN p <= 60 THEN 2 ELSE 3 END AS INTEGER) AS prediction
      FROM d)
"""

DELAY_BAND_CONFUSION_SQL = _BAND_SQL + "SELECT label, prediction, count(*) AS rows FROM b GROUP BY 1, 2"

DELAY_BAND_METRICS_SQL = _BAND_SQL + """,
t AS (SELECT count(*) AS total, count(*) FILTER (WHERE label = prediction) AS right_n FROM b),
l AS (SELECT label, count(*) AS count, count(*) FILTER (WHERE label = prediction) AS tp FROM b GROUP BY label),
p AS (SELECT prediction AS label, count(*) AS predicted FROM b GROUP BY prediction),
m AS (SELECT l.label, l.count, l.tp, coalesce(p.predicted, 0) - l.tp AS fp, l.count - l.tp AS fn,
             t.total, t.right_n FROM l LEFT JOIN p ON l.label = p.label, t),
r AS (SELECT *, CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
                CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall,
                CASE WHEN total - count = 0 THEN 0 ELSE fp / (total - count) END AS fpr FROM m),
f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0
                     ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM r)
SELECT label, count, tp, fp, fn, precision, recall, fpr, f1, right_n / total AS accuracy,
       sum(count / total * precision) OVER () AS weighted_precision,
       sum(count / total * recall) OVER () AS weighted_recall,
       sum(count / total * f1) OVER () AS weighted_f1
FROM f
"""


STANDARDIZE_COLUMNS = ("CRSDepTime", "CRSElapsedTime", "Distance", "DepDelay", "ArrDelay")


def flight_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose five schedule and delay numbers all read as integers."""
    f = flights(spark, data_dir)
    vals = [as_int(c).cast("double").alias(c) for c in STANDARDIZE_COLUMNS]
    out = f.select(F.col("FlightNum").alias("flight_num"), F.col("Origin").alias("origin"), *vals)
    for c in STANDARDIZE_COLUMNS:
        out = out.where(F.col(c).isNotNull())
    return out


def standardize_flight_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five flight numbers scaled to zero mean and unit sample standard deviation."""
    rows = flight_numbers(spark, data_dir)
    aggs = {}
    for c in STANDARDIZE_COLUMNS:
        aggs[f"_m_{c}"] = F.avg(c)
        aggs[f"_s_{c}"] = F.stddev_samp(c)
    s = M.attach_totals(rows, aggs)
    z = [F.when(F.col(f"_s_{c}") > 0, (F.col(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}"))
         .otherwise(F.lit(0.0)) for c in STANDARDIZE_COLUMNS]
    return s.select("flight_num", "origin", F.array(*z).alias("scaled"))


STANDARDIZE_FLIGHT_FEATURES_SQL = """
WITH d AS (SELECT FlightNum AS flight_num, Origin AS origin,
                  TRY_CAST(CRSDepTime AS INTEGER)::DOUBLE AS a, TRY_CAST(CRSElapsedTime AS INTEGER)::DOUBLE AS b,
                  TRY_CAST(Distance AS INTEGER)::DOUBLE AS c, TRY_CAST(DepDelay AS INTEGER)::DOUBLE AS d,
                  TRY_CAST(ArrDelay AS INTEGER)::DOUBLE AS e FROM flights),
k AS (SELECT * FROM d WHERE a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL AND d IS NOT NULL AND e IS NOT NULL),
s AS (SELECT avg(a) ma, stddev_samp(a) sa, avg(b) mb, stddev_samp(b) sb, avg(c) mc, stddev_samp(c) sc,
             avg(d) md, stddev_samp(d) sd, avg(e) me, stddev_samp(e) se FROM k)
SELECT flight_num, origin, [CASE WHEN sa > 0 THEN (a - ma) / sa ELSE 0 END,
                            CASE WHEN sb > 0 THEN (b - mb) / sb ELSE 0 END,
                            CASE WHEN sc > 0 THEN (c - mc) / sc ELSE 0 END,
                            CASE WHEN sd > 0 THEN (d - md) / sd ELSE 0 END,
                            CASE WHEN se > 0 THEN (e - me) / se ELSE 0 END] AS scaled
FROM k, s
"""


LONGEST_ARRIVAL_DELAYS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY d DESC, y, m, dm, UniqueCarrier, FlightNum, Origin) AS INTEGER) AS rank,
       d AS arr_delay, Year AS year, Month AS month, DayofMonth AS day_of_month, UniqueCarrier AS carrier,
       FlightNum AS flight_num, Origin AS origin, Dest AS dest
FROM (SELECT *, TRY_CAST(ArrDelay AS INTEGER) AS d, TRY_CAST(Year AS INTEGER) AS y,
             TRY_CAST(Month AS INTEGER) AS m, TRY_CAST(DayofMonth AS INTEGER) AS dm FROM flights
      WHERE TRY_CAST(ArrDelay AS INTEGER) IS NOT NULL
      ORDER BY d DESC, y, m, dm, UniqueCarrier, FlightNum, Origin LIMIT 100)"""


def carrier_delay_summary(spark: SparkSession, data_dir: str, late: int = 15) -> DataFrame:
    """Per carrier: flights with a readable arrival delay, mean delay, late and on-or-early shares.

    Ranked by mean arrival delay, worst first (ties by carrier).
    """
    arr = as_int("ArrDelay")
    rows = flights(spark, data_dir).select(F.col("UniqueCarrier").alias("carrier"), arr.alias("arr")).where(
        F.col("arr").isNotNull())
    g = rows.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("flights"), F.avg("arr").alias("mean_arr_delay"),
        F.avg((F.col("arr") > late).cast("double")).alias("late_share"),
        F.avg((F.col("arr") <= 0).cast("double")).alias("on_time_share"))
    return g.orderBy(F.desc("mean_arr_delay"), F.asc_nulls_first("carrier"))


CARRIER_DELAY_SUMMARY_SQL = """
SELECT UniqueCarrier AS carrier, count(*) AS flights, avg(d) AS mean_arr_delay,
       avg(CAST(d > 15 AS DOUBLE)) AS late_share, avg(CAST(d <= 0 AS DOUBLE)) AS on_time_share
FROM (SELECT UniqueCarrier, TRY_CAST(ArrDelay AS INTEGER) AS d FROM flights) WHERE d IS NOT NULL
GROUP BY UniqueCarrier"""


# ------------------------------------------------------------------ connections

def missed_connections(spark: SparkSession, data_dir: str, shortest: int = 45, longest: int = 180) -> DataFrame:
    """Per airport, the planned connections between two flights, and how many of them delays broke.

    A connection takes ``shortest`` to ``longest`` minutes from the planned arrival to the
    planned departure. Flights that are alike in airport, minute and delay are counted first,
    and meet by airport and hour, so that no task holds all flights of a busy airport.
    """
    day = F.unix_date(F.expr("cast(try_make_timestamp_ntz(try_cast(Year as int), try_cast(Month as int), "
                             "try_cast(DayofMonth as int), 0, 0, 0) as date)"))
    leave, arrive = (F.when(t.between(0, 2359) & (t % 100 < 60), F.floor(t / 100) * 60 + t % 100)
                     for t in (as_int("CRSDepTime"), as_int("CRSArrTime")))
    planned = (flights(spark, data_dir).distinct()
               .select("Origin", "Dest", as_int("ArrDelay").alias("arr_delay"), as_int("DepDelay").alias("dep_delay"),
                       (day * 1440 + leave).alias("leaves"),
                       (day * 1440 + arrive + F.when(arrive < leave, 1440).otherwise(0)).alias("arrives"))
               .where("leaves is not null and arrives is not null"))
    incoming = (planned.groupBy(F.col("Dest").alias("airport"), "arrives", "arr_delay").agg(F.count(F.lit(1)).alias("n_in"))
                .withColumn("hour", F.explode(F.sequence(F.floor((F.col("arrives") + shortest) / 60),
                                                         F.floor((F.col("arrives") + longest) / 60)))))
    outgoing = (planned.groupBy(F.col("Origin").alias("airport"), "leaves", "dep_delay").agg(F.count(F.lit(1)).alias("n_out"))
                .withColumn("hour", F.floor(F.col("leaves") / 60)))
    gap, pairs = F.col("leaves") - F.col("arrives"), F.col("n_in") * F.col("n_out")
    kept = F.coalesce(gap + F.col("dep_delay") - F.col("arr_delay") >= shortest, F.lit(False))
    return (incoming.join(outgoing, ["airport", "hour"]).where(gap.between(shortest, longest))
            .groupBy("airport").agg(F.sum(pairs).alias("connections"), F.sum(F.when(kept, 0).otherwise(pairs)).alias("missed"))
            .withColumn("missed_share", F.col("missed") / F.col("connections")))


MISSED_CONNECTIONS_SQL = """
WITH f AS (SELECT DISTINCT * FROM flights),
t AS (SELECT Origin, Dest, TRY_CAST(ArrDelay AS INTEGER) AS a, TRY_CAST(DepDelay AS INTEGER) AS d,
             try_strptime(Year || '-' || Month || '-' || DayofMonth, '%Y-%m-%d') AS day,
             TRY_CAST(CRSDepTime AS INTEGER) AS dep, TRY_CAST(CRSArrTime AS INTEGER) AS arr FROM f),
m AS (SELECT *, epoch(day) / 60 + dep // 100 * 60 + dep % 100 AS leaves,
             epoch(day) / 60 + arr // 100 * 60 + arr % 100 + CASE WHEN arr < dep THEN 1440 ELSE 0 END AS arrives
      FROM t WHERE day IS NOT NULL AND dep BETWEEN 0 AND 2359 AND dep % 100 < 60 AND arr BETWEEN 0 AND 2359 AND arr % 100 < 60),
c AS (SELECT i.Dest AS airport, coalesce(o.leaves - i.arrives + o.d - i.a < 45, true) AS missed
      FROM m i JOIN m o ON i.Dest = o.Origin AND o.leaves BETWEEN i.arrives + 45 AND i.arrives + 180)
SELECT airport, count(*) AS connections, count(*) FILTER (WHERE missed) AS missed,
       count(*) FILTER (WHERE missed) / count(*) AS missed_share
FROM c GROUP BY airport"""
