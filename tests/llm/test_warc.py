import base64
import gzip
import hashlib
from pathlib import Path

from sparkyard.llm.warc import read_warc, write_warc

PAGES = [
    (5, "http://a/1", "<p>one</p>"), (3, "http://a/2", "<p>one</p>"), (3, "http://a/2", "<p>one</p>"),
    (7, None, None), (8, "http://a/3", ""), (None, "http://a/4", "<p>one</p>"), (9, "http://x/\r\nWARC/1.1", "\r\n"),
    (10, "u", "line\r\n\r\n0\r\n\r\nWARC/1.1\r\nend\r"), (11, "u", "é" * 50 + "\r\n" * 30 + "\n\r\r\n"), (12, "u", "x" * 1000),
]


def test_round_trip(spark, tmp_path):
    df = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    path = str(tmp_path / "archive")
    write_warc(df.repartition(2), path, chunk_chars=7)
    chunks = read_warc(spark, path).collect()
    whole = [r for r in chunks if r["last"]]
    assert len(whole) == len(PAGES)
    want = sorted((p[0] or 0, len(b := (p[2] or "").encode()), base64.b32encode(hashlib.sha1(b).digest()).decode()) for p in PAGES)
    assert sorted((r["page_id"] or 0, r["payload_bytes"], r["payload_digest"]) for r in whole) == want
    roles = sorted((r["page_id"] or 0, r["record_type"], r["refers_to"]) for r in whole if r["payload_bytes"] == 10)
    assert roles == [(0, "revisit", 3), (3, "response", None), (3, "revisit", 3), (5, "revisit", 3)]
    assert [(r["page_id"], r["refers_to"]) for r in whole if r["payload_bytes"] == 0 and r["record_type"] == "revisit"] == [(8, 7)]
    for page, _, html in PAGES[6:]:
        parts = sorted((r["chunk_no"], r["data"]) for r in chunks if r["page_id"] == page)
        assert b"".join(bytes(d) for _, d in parts).decode() == html
        assert [n for n, _ in parts] == list(range(len(parts)))


def test_declared_lengths_lead_from_record_to_record(spark, tmp_path):
    path = tmp_path / "archive"
    write_warc(spark.createDataFrame(PAGES, "page_id long, url string, html string").coalesce(1), str(path), chunk_chars=7)
    seen = 0
    for file in Path(path).glob("*.gz"):
        data = gzip.decompress(file.read_bytes())
        while data:
            head, _, rest = data.partition(b"\r\n\r\n")
            assert head.startswith(b"WARC/1.1\r\n")
            length = int(next(x for x in head.split(b"\r\n") if x.startswith(b"Content-Length: "))[16:])
            assert rest[:5] == b"HTTP/" and rest[length:length + 4] == b"\r\n\r\n"
            data, seen = rest[length + 4:], seen + 1
    assert seen == len(PAGES)


def test_short_payloads_stay_responses_and_no_pages(spark, tmp_path):
    df = spark.createDataFrame([(1, "u", "same"), (2, "u", "same")], "page_id long, url string, html string")
    write_warc(df, str(tmp_path / "a"), min_revisit_bytes=5)
    assert {r["record_type"] for r in read_warc(spark, str(tmp_path / "a")).collect()} == {"response"}
    write_warc(df.limit(0), str(tmp_path / "b"))
    assert read_warc(spark, str(tmp_path / "b")).count() == 0


def test_pages_of_several_megabytes(spark, tmp_path):
    pages = {n: "".join(f"<p>é\r\n𝄞 {i}</p>" for i in range(n)) for n in (500_000, 1_000_000)}
    path = str(tmp_path / "archive")
    write_warc(spark.createDataFrame([(n, "u", html) for n, html in pages.items()], "page_id long, url string, html string"), path)
    whole = {r["page_id"]: r for r in read_warc(spark, path, with_data=False).where("last").collect()}
    for n, html in pages.items():
        data = html.encode()
        assert whole[n]["payload_bytes"] == len(data) > 8_000_000
        assert whole[n]["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
