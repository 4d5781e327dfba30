import pytest
from pyspark.sql import functions as F

from sparkyard.plans import timecards as P
from tests.oracle import assert_same, duck

CASES = [
    (P.timecard_records, P.TIMECARD_RECORDS_SQL),
    (P.leave_on_friday, P.LEAVE_ON_FRIDAY_SQL),
    (P.binary_recode, P.BINARY_RECODE_SQL),
    (P.on_time_rate_by_region_week, P.ON_TIME_RATE_BY_REGION_WEEK_SQL),
    (P.timecard_week_partitions, P.TIMECARD_WEEK_PARTITIONS_SQL),
    (P.timecard_week_reload, P.TIMECARD_WEEK_RELOAD_SQL),
    (P.on_time_report, P.ON_TIME_REPORT_SQL),
    (P.employee_ingest_table, P.EMPLOYEE_INGEST_TABLE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, fn, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(fn(spark, data_dir), duck(data_dir), sql)


def test_training_set_and_lookup(spark, sf001, tmp_path):
    out = str(tmp_path / "training")
    enc = P.timecard_training_set(spark, sf001, out_dir=out)
    rows = P.timecard_rows(*(spark.read.parquet(f"{sf001}/{t}.parquet")
                             for t in ("timecards", "projects", "employees")))
    sizes = [rows.select(c).distinct().count() for c in P.CATEGORIES]
    first = enc.first()
    assert len(first.features) == sum(sizes) + 3
    pos = 0
    for size in sizes:
        block = first.features[pos:pos + size]
        assert sorted(block)[-1] == 1.0 and sum(block) == 1.0
        pos += size
    assert enc.count() == rows.count()
    # a lookup with the saved dictionaries reproduces the training encoding
    some = enc.where(F.col("end_date").isNotNull()).first()
    got = P.timecard_feature_lookup(spark, sf001, [some.employee_id], str(some.end_date),
                                    model_dir=f"{out}/dictionaries").collect()
    want = ",".join(str(float(x)) for x in some.features)
    assert any(r.card_id == some.card_id and r.features_text == want for r in got)


def test_ingest_returns_the_position_mapping(spark, sf001):
    table, mapping = P.ingest_with_mapping(spark.read.parquet(f"{sf001}/employees.parquet"),
                                           "employees_mapping_test")
    assert mapping["field_0"] == "employee_id" and mapping["field_10"] == "leave_end"
    assert table.columns == [f"field_{i}" for i in range(11)]
    again, _ = P.ingest_with_mapping(spark.read.parquet(f"{sf001}/employees.parquet"), "employees_mapping_test")
    assert again.count() == spark.read.parquet(f"{sf001}/employees.parquet").count()


def test_wide_training_rows_are_not_kept_in_memory(spark, sf001):
    from sparkyard.plans import timecards
    assert not timecards.timecard_training_set(spark, sf001).is_cached
