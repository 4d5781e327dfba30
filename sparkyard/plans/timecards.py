"""Timecard and HR jobs: joining cards to projects and employees, on-time
submission by region and ISO week, a week-partitioned card layout with
partition reloads, the weekly on-time report, and the encoded training set
whose fitted dictionaries later serve feature lookups.

Dates arrive as text; the first ten characters are read as ``yyyy-MM-dd``
and anything unreadable becomes null.
"""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkyard.operators.metrics import join_one_row
from sparkyard.session import scratch_path
from sparkyard.sinks.tables import overwrite_table, partition_load, rename_by_position
from sparkyard.sources.tables import load

CARD_COLUMNS = ("card_id", "resource_id", "project_id", "end_date", "created_date", "hours", "status")
CATEGORIES = ("account", "gender", "role", "grade", "region")
YEARS = ("total_years", "tw_years", "other_years")
MISSING = "__NA__"


def day_of(text: Column) -> Column:
    """Date of the first ten characters (yyyy-MM-dd), null when unreadable."""
    return F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")


def iso_week_year(day: Column) -> Column:
    return F.extract(F.lit("YEAROFWEEK"), day).cast("int")


def iso_week(day: Column) -> Column:
    return F.weekofyear(day).cast("int")


def friday_flag(day: Column) -> Column:
    """1 when the date is a Friday, else 0 (also for null)."""
    return F.when(F.dayofweek(day) == 6, 1).otherwise(0).cast("int")


# ------------------------------------------------------------------ simple reports

def timecard_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each timecard with its project's name and client account."""
    cards = load(spark, data_dir, "timecards")
    projects = load(spark, data_dir, "projects").select("project_id", "project_name", "account")
    return cards.join(projects, "project_id").select(
        "card_id", "resource_id", "project_id", "end_date", "created_date", "project_name", "account")


TIMECARD_RECORDS_SQL = """
SELECT card_id, resource_id, t.project_id, end_date, created_date, project_name, account
FROM timecards t JOIN projects p ON t.project_id = p.project_id"""


def leave_on_friday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees flagged when their leave ends on a Friday."""
    emp = load(spark, data_dir, "employees")
    end = F.try_to_date(F.col("leave_end"), "yyyy-MM-dd")
    return emp.select("employee_id", end.alias("leave_end"), friday_flag(end).alias("on_friday"))


LEAVE_ON_FRIDAY_SQL = """
SELECT employee_id, try_strptime(leave_end, '%Y-%m-%d')::DATE AS leave_end,
       CAST(coalesce(dayofweek(try_strptime(leave_end, '%Y-%m-%d')) = 5, false) AS INTEGER) AS on_friday
FROM employees"""


def binary_recode_columns(df: DataFrame, zero_values: dict[str, str], key: str) -> DataFrame:
    """0 where a column equals its zero value exactly, else 1 (null gives 1)."""
    return df.select(key, *[F.when(F.col(c) == v, 0).otherwise(1).cast("int").alias(c)
                            for c, v in zero_values.items()])


def binary_recode(spark: SparkSession, data_dir: str, zero_values=None) -> DataFrame:
    """Gender and region recoded to 0/1 against 'F' and 'China'."""
    zero_values = zero_values or {"gender": "F", "region": "China"}
    return binary_recode_columns(load(spark, data_dir, "employees"), zero_values, "employee_id")


BINARY_RECODE_SQL = """
SELECT employee_id, CASE WHEN gender = 'F' THEN 0 ELSE 1 END AS gender,
       CASE WHEN region = 'China' THEN 0 ELSE 1 END AS region FROM employees"""


def on_time_rate_by_region_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of cards submitted on or before their end date, per region and ISO week."""
    cards = load(spark, data_dir, "timecards").select(
        "resource_id", day_of(F.col("end_date")).alias("end_day"),
        day_of(F.col("created_date")).alias("submit_day"))
    emp = load(spark, data_dir, "employees").select("resource_id", "region")
    rows = (cards.where(F.col("end_day").isNotNull() & F.col("submit_day").isNotNull())
            .join(emp, "resource_id"))
    return (rows.groupBy("region", iso_week_year(F.col("end_day")).alias("week_year"),
                         iso_week(F.col("end_day")).alias("week"))
            .agg(F.count(F.lit(1)).alias("cards"),
                 F.count_if(F.col("submit_day") <= F.col("end_day")).alias("on_time"))
            .withColumn("on_time_rate", F.col("on_time") / F.col("cards")))


ON_TIME_RATE_BY_REGION_WEEK_SQL = """
WITH c AS (SELECT resource_id, try_strptime(substr(end_date, 1, 10), '%Y-%m-%d')::DATE AS e,
                  try_strptime(substr(created_date, 1, 10), '%Y-%m-%d')::DATE AS s FROM timecards)
SELECT region, CAST(isoyear(e) AS INTEGER) AS week_year, CAST(weekofyear(e) AS INTEGER) AS week,
       count(*) AS cards, count(*) FILTER (WHERE s <= e) AS on_time,
       count(*) FILTER (WHERE s <= e) / count(*) AS on_time_rate
FROM c JOIN employees em ON c.resource_id = em.resource_id
WHERE e IS NOT NULL AND s IS NOT NULL GROUP BY 1, 2, 3"""


# ------------------------------------------------------------------ week-partitioned layout

# Header CSV that keeps text exactly: no whitespace trimming, and nulls written
# as the conventional \N marker so that they stay distinct from empty text.
CSV_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "nullValue": "\\N"}
WEEK_SCHEMA = ("card_id string, resource_id string, project_id string, end_date string, "
               "created_date string, hours string, status string, end_day date, "
               "week_year int, week int")


def with_week(cards: DataFrame) -> DataFrame:
    """Cards with end_day and its ISO week-year and week."""
    day = day_of(F.col("end_date"))
    return cards.select(*CARD_COLUMNS, day.alias("end_day"),
                        iso_week_year(day).alias("week_year"), iso_week(day).alias("week"))


def write_week_partitions(cards: DataFrame, path: str) -> None:
    """Header CSV partitioned by (week_year, week), replacing earlier output.

    A busy week is written by several tasks.
    """
    (with_week(cards).hint("rebalance", F.col("week_year"), F.col("week")).write.mode("overwrite")
     .options(**CSV_OPTIONS).partitionBy("week_year", "week").csv(path))


def read_week(spark: SparkSession, path: str, week_year: int, week: int) -> DataFrame:
    """One week of the partitioned layout; the filter prunes the other folders."""
    return (spark.read.schema(WEEK_SCHEMA).options(**CSV_OPTIONS).csv(path)
            .where((F.col("week_year") == week_year) & (F.col("week") == week)))


def timecard_week_partitions(spark: SparkSession, data_dir: str, week_year: int = 2025,
                             week: int = 1, path: str | None = None) -> DataFrame:
    """Write all cards partitioned by ISO week and read the requested week back."""
    path = path or scratch_path(spark, "timecard-weeks")
    write_week_partitions(load(spark, data_dir, "timecards"), path)
    return read_week(spark, path, week_year, week)


_WEEK_SQL = """SELECT card_id, resource_id, project_id, end_date, created_date, hours, status,
       try_strptime(substr(end_date, 1, 10), '%Y-%m-%d')::DATE AS end_day,
       CAST(isoyear(try_strptime(substr(end_date, 1, 10), '%Y-%m-%d')) AS INTEGER) AS week_year,
       CAST(weekofyear(try_strptime(substr(end_date, 1, 10), '%Y-%m-%d')) AS INTEGER) AS week
FROM timecards"""

TIMECARD_WEEK_PARTITIONS_SQL = f"SELECT * FROM ({_WEEK_SQL}) WHERE week_year = 2025 AND week = 1"


def timecard_week_reload(spark: SparkSession, data_dir: str, week_year: int = 2025, week: int = 1,
                         table: str | None = None) -> DataFrame:
    """Reload one week of the week-partitioned card table, leaving other weeks untouched.

    The reload (that week's approved cards) is inserted with dynamic partition
    overwrite, which replaces only the partitions present in the new rows.
    """
    table = table or f"timecard_weeks_{uuid.uuid4().hex[:8]}"
    cards = load(spark, data_dir, "timecards")
    (with_week(cards).hint("rebalance", F.col("week_year"), F.col("week")).write.mode("overwrite").format("parquet")
     .partitionBy("week_year", "week").saveAsTable(table))
    reload = with_week(cards).where((F.col("week_year") == week_year) & (F.col("week") == week)
                                    & (F.col("status") == "Approved"))
    partition_load(reload, table, overwrite=True)
    return spark.table(table).select(*CARD_COLUMNS, "end_day", "week_year", "week")


TIMECARD_WEEK_RELOAD_SQL = f"""
SELECT * FROM ({_WEEK_SQL}) WHERE week_year IS DISTINCT FROM 2025 OR week IS DISTINCT FROM 1 OR status = 'Approved'"""


def on_time_report_rows(employees: DataFrame, week_cards: DataFrame, region: str) -> DataFrame:
    """One row per employee of ``region``: the earliest card of the week and whether it was in time."""
    emp = employees.where((F.col("region") == region) & F.col("resource_id").isNotNull()).select(
        "employee_id", "resource_id")
    cards = week_cards.select("resource_id", "card_id", F.col("end_day").alias("end_date"),
                              day_of(F.col("created_date")).alias("submit_date"))
    matched = emp.join(cards, "resource_id")
    w = Window.partitionBy("employee_id").orderBy(F.asc_nulls_last("submit_date"), F.asc("card_id"))
    first = matched.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    return (emp.join(first.select("employee_id", "end_date", "submit_date"), "employee_id", "left")
            .select("employee_id", "end_date", "submit_date",
                    (F.col("submit_date") <= F.col("end_date")).alias("in_time")))


def on_time_report(spark: SparkSession, data_dir: str, region: str = "China", week_year: int = 2025,
                   week: int = 1, report_table: str = "on_time_reports",
                   layout_path: str | None = None, jdbc_url: str | None = None) -> DataFrame:
    """The weekly on-time report for one region.

    Cards are written to the week-partitioned layout and only the requested
    week is read back.  The report's (employee_id, in_time) rows are appended
    to a relational table: a JDBC table when ``jdbc_url`` is given, else a
    catalog table.
    """
    layout_path = layout_path or scratch_path(spark, "timecard-weeks")
    write_week_partitions(load(spark, data_dir, "timecards"), layout_path)
    rows = on_time_report_rows(load(spark, data_dir, "employees"),
                               read_week(spark, layout_path, week_year, week), region)
    rows = rows.persist()
    appended = rows.select("employee_id", "in_time")
    if jdbc_url:
        from sparkyard.sinks.tables import jdbc_sink
        jdbc_sink(appended, jdbc_url, report_table)
    else:
        appended.write.mode("append").format("parquet").saveAsTable(report_table)
    return rows


ON_TIME_REPORT_SQL = """
WITH emp AS (SELECT employee_id, resource_id FROM employees WHERE region = 'China' AND resource_id IS NOT NULL),
c AS (SELECT resource_id, card_id, try_strptime(substr(end_date, 1, 10), '%Y-%m-%d')::DATE AS e,
             try_strptime(substr(created_date, 1, 10), '%Y-%m-%d')::DATE AS s FROM timecards),
wk AS (SELECT * FROM c WHERE isoyear(e) = 2025 AND weekofyear(e) = 1),
m AS (SELECT emp.employee_id, e, s, row_number() OVER (PARTITION BY emp.employee_id ORDER BY s NULLS LAST, card_id) AS rn
      FROM emp JOIN wk ON emp.resource_id = wk.resource_id)
SELECT emp.employee_id, m.e AS end_date, m.s AS submit_date, m.s <= m.e AS in_time
FROM emp LEFT JOIN m ON emp.employee_id = m.employee_id AND m.rn = 1"""


# ------------------------------------------------------------------ features

def timecard_rows(cards: DataFrame, projects: DataFrame, employees: DataFrame) -> DataFrame:
    """Cards joined to projects and employees, with dates, label, leave flag and filled categories."""
    joined = (cards.join(projects.select("project_id", "account"), "project_id")
              .join(employees, "resource_id"))
    end = day_of(F.col("end_date"))
    submit = day_of(F.col("created_date"))
    leave_end = F.try_to_date(F.col("leave_end"), "yyyy-MM-dd")
    cols = [F.col("card_id"), F.col("employee_id"), end.alias("end_date"), submit.alias("submit_date"),
            (submit < end).alias("is_on_time"), friday_flag(leave_end).alias("leave_on_friday")]
    cols += [F.coalesce(F.col(c), F.lit(MISSING)).alias(c) for c in CATEGORIES]
    cols += [F.coalesce(F.col(c).try_cast("double"), F.lit(0.0)).alias(c) for c in YEARS]
    return joined.select(*cols)


def feature_pipeline() -> Pipeline:
    """Category dictionaries: index by descending count, ties by ascending text.

    Unseen categories map to an extra index one past the dictionary, which
    :func:`encode` turns into an all-zero block.
    """
    idx = [f"{c}_idx" for c in CATEGORIES]
    return Pipeline(stages=[
        StringIndexer(inputCols=list(CATEGORIES), outputCols=idx, stringOrderType="frequencyDesc",
                      handleInvalid="keep"),
    ])


def _indicator(index: Column):
    return lambda i: F.when(i == index, 1.0).otherwise(0.0)


def encode(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """One indicator per dictionary value for each category, then the year columns.

    Only the dictionary sizes reach the driver; the indicator blocks are
    native array expressions evaluated on the executors.
    """
    indexer = model.stages[0]
    blocks = []
    for c, labels in zip(CATEGORIES, indexer.labelsArray):
        size = len(labels)
        idx = F.col(f"{c}_idx")
        blocks.append(F.transform(F.sequence(F.lit(0), F.lit(size - 1)), _indicator(idx))
                      if size else F.array().cast("array<double>"))
    years = F.array(*[F.col(c).cast("double") for c in YEARS])
    return model.transform(rows).withColumn("features", F.concat(*blocks, years))


def training_set(cards: DataFrame, projects: DataFrame, employees: DataFrame,
                 model_path: str) -> DataFrame:
    """Fit the dictionaries on all joined rows, save them, and encode every row.

    The joined rows are kept for later steps; the features, which are far wider, are made anew from them.
    """
    rows = timecard_rows(cards, projects, employees).persist()
    model = feature_pipeline().fit(rows)
    model.write().overwrite().save(model_path)
    return encode(model, rows).select("card_id", "employee_id", "end_date", "submit_date",
                                      "is_on_time", "leave_on_friday", "features")


def export_training_set(encoded: DataFrame, features_path: str, labels_path: str) -> None:
    """Features as comma-joined text and labels, as two outputs sharing card_id."""
    (encoded.select("card_id", F.array_join(F.transform("features", lambda x: x.cast("string")), ",")
                    .alias("features")).write.mode("overwrite").option("header", True).csv(features_path))
    (encoded.select("card_id", F.col("is_on_time").cast("int").alias("label"))
     .write.mode("overwrite").option("header", True).csv(labels_path))


def timecard_training_set(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Encoded training rows; the dictionaries and the feature/label exports go under ``out_dir``."""
    out_dir = out_dir or scratch_path(spark, "timecard-training")
    encoded = training_set(load(spark, data_dir, "timecards"), load(spark, data_dir, "projects"),
                           load(spark, data_dir, "employees"), f"{out_dir}/dictionaries")
    export_training_set(encoded, f"{out_dir}/features", f"{out_dir}/labels")
    return encoded


def feature_lookup(model_path: str, cards: DataFrame, projects: DataFrame, employees: DataFrame,
                   employee_ids: list[str], week_end: str) -> DataFrame:
    """Comma-joined features of the requested employees' cards for one week end date.

    The saved dictionaries are loaded, not refitted.  The request is a small
    list of ids, applied as a semi-join after the date filter.
    """
    spark = cards.sparkSession
    model = PipelineModel.load(model_path)
    ids = spark.createDataFrame([(i,) for i in employee_ids], "employee_id string")
    rows = timecard_rows(cards, projects, employees)
    rows = rows.where(F.col("end_date") == F.to_date(F.lit(week_end))).join(
        F.broadcast(ids), "employee_id", "left_semi")
    return encode(model, rows).select(
        "employee_id", "card_id",
        F.array_join(F.transform("features", lambda x: x.cast("string")), ",").alias("features_text"))


def timecard_feature_lookup(spark: SparkSession, data_dir: str, employee_ids=None,
                            week_end: str = "2025-01-05", model_dir: str | None = None) -> DataFrame:
    """Fit and save the dictionaries (unless given), then answer one lookup request."""
    employee_ids = employee_ids or [f"E{k:09d}" for k in range(10)]
    cards, projects, employees = (load(spark, data_dir, t) for t in ("timecards", "projects", "employees"))
    if model_dir is None:
        model_dir = scratch_path(spark, "timecard-dictionaries")
        training_set(cards, projects, employees, model_dir)
    return feature_lookup(model_dir, cards, projects, employees, employee_ids, week_end)


def employee_ingest_table(spark: SparkSession, data_dir: str,
                          table: str = "employees_by_position") -> DataFrame:
    """Load the HR export into an overwritten catalog table with columns named field_<i>."""
    renamed, _mapping = rename_by_position(load(spark, data_dir, "employees"))
    return overwrite_table(renamed, table)


def ingest_with_mapping(df: DataFrame, table: str) -> tuple[DataFrame, dict[str, str]]:
    """Overwrite ``table`` with ``df`` renamed by position; return the table and the mapping."""
    renamed, mapping = rename_by_position(df)
    return overwrite_table(renamed, table), mapping


EMPLOYEE_INGEST_TABLE_SQL = "SELECT " + ", ".join(
    f"{c} AS field_{i}" for i, c in enumerate(
        ["employee_id", "resource_id", "region", "gender", "role", "grade", "total_years",
         "tw_years", "other_years", "leave_start", "leave_end"])) + " FROM employees"


# ------------------------------------------------------------------ client hours and reminders

def latest_cards(cards: DataFrame) -> DataFrame:
    """The latest version of each card by creation time; ties go to the greatest other fields as text."""
    made = F.try_to_timestamp(F.translate(F.substring("created_date", 1, 19), "T", " "), F.lit("yyyy-MM-dd HH:mm:ss"))
    fields = ("end_date", "hours", "project_id", "status")
    return (cards.groupBy("card_id").agg(F.max(F.struct(made.alias("made"), *fields)).alias("latest"))
            .select("card_id", *[f"latest.{c}" for c in fields]))


# A cast alone would also read 40d and NaN.
_PLAIN_NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*\z"


def client_hours_by_week(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Hours booked and approved per client account and week.

    Cards whose end date or hours cannot be read are written to the folder
    ``quarantine`` (a new one by default) and not counted.
    """
    cards = latest_cards(load(spark, data_dir, "timecards")).withColumns(
        {"day": day_of(F.col("end_date")), "booked": F.when(F.col("hours").rlike(_PLAIN_NUMBER), F.col("hours").try_cast("double"))})
    readable = F.col("day").isNotNull() & F.col("booked").isNotNull()
    cards.where(~readable).drop("day", "booked").write.parquet(quarantine or scratch_path(spark, "unreadable-timecards"))
    account = F.nullif(F.upper(F.trim("account")), F.lit(""))
    accounts = load(spark, data_dir, "projects").select("project_id", account.alias("account")).distinct()
    return (cards.where(readable).join(accounts, "project_id", "left")
            .groupBy("account", F.trunc("day", "week").alias("week_start"))
            .agg(F.count(F.lit(1)).alias("cards"), F.sum("booked").alias("hours"),
                 F.sum(F.when(F.col("status") == "Approved", F.col("booked")).otherwise(0.0)).alias("approved_hours")))


CLIENT_HOURS_BY_WEEK_SQL = """
WITH v AS (SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY
             try_strptime(replace(substr(created_date, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') DESC NULLS LAST,
             end_date DESC NULLS LAST, hours DESC NULLS LAST, project_id DESC NULLS LAST, status DESC NULLS LAST) AS n
           FROM timecards),
c AS (SELECT project_id, status, try_strptime(substr(end_date, 1, 10), '%Y-%m-%d')::DATE AS day,
             TRY_CAST(hours AS DOUBLE) AS booked FROM v WHERE n = 1),
p AS (SELECT DISTINCT project_id, nullif(upper(trim(account)), '') AS account FROM projects)
SELECT account, date_trunc('week', day)::DATE AS week_start, count(*) AS cards, sum(booked) AS hours,
       sum(CASE WHEN status = 'Approved' THEN booked ELSE 0 END) AS approved_hours
FROM c LEFT JOIN p USING (project_id) WHERE day IS NOT NULL AND booked IS NOT NULL GROUP BY 1, 2"""


def missing_timecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees to remind: for every week with timecards, those without a submitted card who were not on leave."""
    cards = load(spark, data_dir, "timecards").select(
        "resource_id", F.trunc(day_of(F.col("end_date")), "week").alias("week_start"),
        day_of(F.col("created_date")).isNotNull().alias("submitted")).where(F.col("week_start").isNotNull())
    # One value per calendar week, whatever the number of cards.
    weeks = cards.agg(F.collect_set("week_start").alias("weeks"))
    people = load(spark, data_dir, "employees").where(F.col("resource_id").isNotNull())
    due = join_one_row(people, weeks).withColumn("week_start", F.explode("weeks"))
    away = ((F.try_to_date("leave_start", "yyyy-MM-dd") <= F.col("week_start"))
            & (F.try_to_date("leave_end", "yyyy-MM-dd") >= F.date_add("week_start", 4)))
    done = cards.where("submitted").select("resource_id", "week_start").distinct()
    return (due.where(~F.coalesce(away, F.lit(False))).join(done, ["resource_id", "week_start"], "left_anti")
            .select("employee_id", "region", "week_start"))


MISSING_TIMECARDS_SQL = """
WITH c AS (SELECT resource_id, date_trunc('week', try_strptime(substr(end_date, 1, 10), '%Y-%m-%d'))::DATE AS week_start,
                  try_strptime(substr(created_date, 1, 10), '%Y-%m-%d') AS submitted FROM timecards),
w AS (SELECT DISTINCT week_start FROM c WHERE week_start IS NOT NULL)
SELECT employee_id, region, w.week_start FROM employees e, w
WHERE resource_id IS NOT NULL
  AND NOT coalesce(try_strptime(leave_start, '%Y-%m-%d') <= w.week_start
                   AND try_strptime(leave_end, '%Y-%m-%d') >= w.week_start + 4, false)
  AND NOT EXISTS (SELECT 1 FROM c WHERE c.resource_id = e.resource_id AND c.week_start = w.week_start
                  AND submitted IS NOT NULL)"""
