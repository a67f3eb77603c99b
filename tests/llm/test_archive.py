"""Archives give back every record and payload exactly."""

from __future__ import annotations

from collections import Counter

from barlytics.llm.archive import read_archive, write_archive


def test_round_trip(spark, sf001, out_dir):
    small, large = "tiny", "é" * 60
    odd = [(-1, None, small), (-2, "http://a/\r\nX: y", small), (-3, "u", large), (-4, "u", large), (-4, "u", large), (-5, "u", None)]
    pages = spark.read.parquet(f"{sf001}/pages.parquet").unionByName(
        spark.createDataFrame(odd, "page_id long, url string, html string"))
    write_archive(pages, f"{out_dir}/a")
    rows = read_archive(spark, f"{out_dir}/a").collect()
    given = [(r.page_id, (r.html or "").encode()) for r in pages.collect()]
    assert Counter((r.page, bytes(r.payload)) for r in rows) == Counter(given)
    first = {}
    for page, payload in sorted(given):
        first.setdefault(payload, page)
    for r in rows:
        payload = bytes(r.payload)
        again = len(payload) >= 100 and first[payload] != r.page
        assert (r.record_type, r.refers_to) == (("revisit", first[payload]) if again else ("response", None))
        head, _, block = bytes(r.record).partition(b"\r\n\r\n")
        size = int(dict(x.split(b": ", 1) for x in head.split(b"\r\n")[1:])[b"Content-Length"])
        assert block[size:] == b"\r\n\r\n" and block[:size].endswith(b"" if again else payload)


def test_empty_table(spark, sf001, out_dir):
    write_archive(spark.read.parquet(f"{sf001}/pages.parquet").limit(0), f"{out_dir}/b")
    assert read_archive(spark, f"{out_dir}/b").count() == 0
