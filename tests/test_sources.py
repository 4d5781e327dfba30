import pytest

from sparkyard.sources import files


def _write(tmp_path, name, lines):
    path = tmp_path / name
    path.write_text("\n".join(lines) + "\n")
    return str(path)


def test_edge_list_and_click_log(spark, tmp_path):
    # Made-up edge and click files with comments and malformed lines.
    edges = _write(tmp_path, "edges.txt", ["# a comment", "1 2", "3 4 extra", "5", "7 6"])
    got = sorted(tuple(r) for r in files.edge_list_scan(spark, edges).collect())
    assert got == [(1, 2), (3, 4), (7, 6)]
    canon = sorted(tuple(r) for r in files.edge_list_scan(spark, edges, canonical=True).collect())
    assert canon == [(1, 2), (3, 4), (6, 7)]
    clicks = _write(tmp_path, "clicks.txt", ["alice 10 3", "bad line", "bob x 2", "  carol   11  1.5  "])
    got = sorted(tuple(r) for r in files.click_log_scan(spark, clicks).collect())
    assert got == [("alice", 10, 3.0), ("carol", 11, 1.5)]


def test_delimited_scan_modes(spark, tmp_path):
    # Made-up preference lines: one without a rating, one malformed.
    path = _write(tmp_path, "prefs.txt", ["1,10,4.5", "2,11", "x,12,3"])
    cols = [("user", "long"), ("item", "long"), ("pref", "double")]
    kept = files.delimited_scan(spark, path, ",", cols, min_fields=2, defaults={"pref": 0.0}, on_error="drop")
    assert sorted(tuple(r) for r in kept.collect()) == [(1, 10, 4.5), (2, 11, 0.0)]
    with pytest.raises(Exception):
        files.delimited_scan(spark, path, ",", cols, min_fields=2, defaults={"pref": 0.0}).collect()


def test_vector_readers(spark, tmp_path):
    # Made-up vectors in the three supported text forms.
    plain = _write(tmp_path, "v.txt", ["1.0 2.0 3.0", "", "4 5 6"])
    lab = files.vector_scan(spark, plain, label_first=True, dims=1).collect()
    assert sorted((r.label, tuple(r.features)) for r in lab) == [(1.0, (2.0,)), (4.0, (5.0,))]
    points = _write(tmp_path, "p.txt", ["(1.0,[2.0,3.5])", "(0,[1,2])"])
    got = sorted((r.label, tuple(r.features)) for r in files.labeled_point_scan(spark, points).collect())
    assert got == [(0.0, (1.0, 2.0)), (1.0, (2.0, 3.5))]
    svm = _write(tmp_path, "s.txt", ["1 1:0.5 3:2.0", "0 2:1.0"])
    got = sorted((r.label, tuple(r.features)) for r in files.libsvm_scan(spark, svm, 3).collect())
    assert got == [(0.0, (0.0, 1.0, 0.0)), (1.0, (0.5, 0.0, 2.0))]
    nums = _write(tmp_path, "n.csv", ["9,1,2,3,4,5,6,7", "9,1,2,3,4,5,?,7"])
    assert [r["values"] for r in files.numeric_csv_scan(spark, nums).collect()] == [[1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0]]
