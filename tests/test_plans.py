"""Physical-plan checks: no Cartesian products, no row-at-a-time Python UDFs,
and filters and column pruning reaching the Parquet scans."""

import contextlib
import io

import pytest

from sparkyard.plans import baskets, flights, follows, logs, ratings, timecards

QUERIES = [
    logs.errors_per_minute, logs.error_rate_by_service_hour, logs.top_keywords_per_engine,
    logs.hourly_views_by_device, logs.late_line_lateness,
    flights.on_time_state_share, flights.flights_with_state, flights.delay_roc_pr,
    flights.delay_best_threshold, flights.delay_band_metrics, flights.standardize_flight_features,
    ratings.similarity_cosine, ratings.similarity_llr, ratings.movie_neighbours,
    ratings.recommend_by_score, ratings.popularity_baseline_precision, ratings.dense_user_ids,
    baskets.item_pair_counts, follows.follow_triplets, follows.most_followed,
    timecards.on_time_rate_by_region_week, timecards.on_time_report,
    follows.follow_triangles, follows.follow_graph_counts, ratings.similarity_jaccard,
    ratings.cooccurrence_pairs, ratings.recommend_by_weighted_sum, ratings.user_histories,
    ratings.popularity_baseline_coverage, logs.parse_access_log,
]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("fn", QUERIES, ids=[f.__name__ for f in QUERIES])
def test_plan_shape(spark, sf0001, fn):
    plan = plan_of(fn(spark, sf0001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


def test_scan_pushdown_and_pruning(spark, sf0001):
    plan = plan_of(logs.errors_per_minute(spark, sf0001))
    assert "PushedFilters: [IsNotNull(topic), IsNotNull(value), EqualTo(topic,applog)]" in plan
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,value:string>" in plan
    plan = plan_of(flights.early_departures(spark, sf0001))
    assert "ReadSchema: struct<DepTime:string,FlightNum:string>" in plan


def test_top_k_is_trimmed_before_the_shuffle(spark, sf0001):
    plan = plan_of(logs.top_keywords_per_engine(spark, sf0001))
    first_limit = plan.index("WindowGroupLimit")
    assert "Exchange" in plan[first_limit:]


def test_week_read_prunes_partitions(spark, sf0001, tmp_path):
    df = timecards.timecard_week_partitions(spark, sf0001, 2025, 1, path=str(tmp_path / "weeks"))
    plan = plan_of(df)
    line = [x for x in plan.splitlines() if "PartitionFilters" in x][0]
    assert "week_year" in line and "week" in line
