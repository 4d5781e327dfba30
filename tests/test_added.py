import heapq

import pytest

from sparkyard.plans import flights, follows, logs, ratings, timecards


def test_weighted_distances_match_dijkstra(spark, sf001):
    edges, vertices = {}, set()
    for src, dst, weight in follows.follows(spark, sf001).select("src", "dst", "weight").collect():
        vertices |= {src, dst}
        if weight is not None and weight >= 0:
            edges.setdefault(dst, []).append((src, weight))
    want = {}
    for landmark in {10000000007, 10000000001} & vertices:
        queue = [(0, landmark)]
        while queue:
            distance, at = heapq.heappop(queue)
            if (at, landmark) not in want:
                want[at, landmark] = distance
                for before, weight in edges.get(at, []):
                    heapq.heappush(queue, (distance + weight, before))
    got = follows.follow_weighted_distances(spark, sf001).collect()
    assert want and len(got) == len(want) and {(r.id, r.landmark): r.distance for r in got} == want


def _with_rows(spark, source, folder, name, rows):
    """A copy of one table with made-up rows added."""
    table = spark.read.parquet(f"{source}/{name}.parquet")
    more = spark.createDataFrame([tuple(r.get(c) for c in table.columns) for r in rows], table.schema)
    table.unionByName(more).write.parquet(f"{folder}/{name}.parquet")


def test_pages_that_end_in_a_line_break_are_no_clicks(spark, sf0001, tmp_path):
    from sparkyard.plans.logs import click_log_ids
    lines = [f'1.2.3.4 - - [2025-01-01 00:00:00] "GET /only-here{end}" 200 1 "-" "-" "-"' for end in ("\r", "\n", "")]
    _with_rows(spark, sf0001, tmp_path, "web_log", [{"source_file": "made-up", "line_no": i, "line": x} for i, x in enumerate(lines)])
    found = click_log_ids(spark, str(tmp_path)).where("page like '/only-here%'").collect()
    assert [(r.page, r.clicks) for r in found] == [("/only-here", 1)]


def test_hours_that_only_look_like_numbers_are_set_aside(spark, sf0001, tmp_path):
    from sparkyard.plans.timecards import client_hours_by_week
    cards = [{"card_id": f"made-up-{h}", "hours": h, "end_date": "2025-01-05", "status": "Approved"} for h in ("40d", "NaN", "Infinity", "1f")]
    _with_rows(spark, sf0001, tmp_path, "timecards", cards)
    _with_rows(spark, sf0001, tmp_path, "projects", [])
    aside = str(tmp_path / "aside")
    got = client_hours_by_week(spark, str(tmp_path), aside)
    assert sorted(map(str, got.collect())) == sorted(map(str, client_hours_by_week(spark, sf0001).collect()))
    assert spark.read.parquet(aside).where("card_id like 'made-up%'").count() == 4


def test_archive_takes_each_line_once_and_sets_unreadable_ones_aside(spark, odd, tmp_path):
    lines = spark.read.parquet(f"{odd}/web_log.parquet")
    # A line made up for the test that no reader can parse.
    lines = lines.union(spark.createDataFrame([("not a log line", 7, "made-up.log")], "line string, line_no int, source_file string")
                        .select(*lines.columns))
    archive, aside = str(tmp_path / "lines"), str(tmp_path / "aside")
    everything = lines.select("source_file", "line_no").distinct().count()
    for part in (lines.where("line_no % 2 = 1"), lines, lines):
        logs.archive_lines(part, archive, aside)
    stored, unreadable = logs.stored_lines(spark, archive), spark.read.parquet(aside)
    assert stored.count() + unreadable.count() == everything
    assert unreadable.where("source_file = 'made-up.log'").first()["line"] == "not a log line"
