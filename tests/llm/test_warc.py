import base64
import hashlib
import io

import pytest
import zstandard
from pyspark.sql import functions as F

from rillet.llm import warc


def expected(rows, least):
    firsts = {}
    for i, _, html in rows:
        if i is not None:
            firsts[html or ""] = min(i, firsts.get(html or "", i))
    out = []
    for i, _, html in rows:
        data = (html or "").encode()
        first = firsts.get(html or "") if len(data) >= least else i
        revisit = first is not None and first != i
        out.append((i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                    "revisit" if revisit else "response", first if revisit else None))
    return sorted(out, key=str)


@pytest.mark.parametrize("least", [0, 10])
def test_archives_hold_all_pages(spark, least):
    # Made-up pages with equal payloads, odd addresses and no addresses.
    rows = [(i, f"http://example.org/{i}", f"<html>page {i % 40}\r\n\r\nWARC/1.1 é</html>" * (1 + i % 3)) for i in range(200)]
    rows += [(1000, None, None), (1001, "", ""), (1002, "http://a b/\r\nX: 1", "short"), (1003, "http://ü", "short"),
             (-7, "u", "<p>" * 100_000), (None, "v", "<p>" * 100_000), (None, "w", "alone"), (2**62 + 3, "x", "short")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("first", F.lit(1))
    found = warc.round_trip(pages.repartition(3), least).drop("url").collect()
    assert sorted(map(tuple, found), key=str) == expected(rows, least)


def test_few_or_no_pages(spark):
    pages = spark.createDataFrame([(1, "u", "x")], "page_id long, url string, html string")
    assert warc.round_trip(pages).count() == 1
    assert warc.round_trip(pages.limit(0)).collect() == []


def test_every_record_is_a_frame_of_its_own():
    records = [warc.record(i, "http://example.org", b"payload %d" % i, None, "2026-01-01T00:00:00Z") for i in range(50)]
    dictionary, out = warc.train(records), io.BytesIO()
    assert warc.write(out, dictionary, iter(records)) == 50
    data = out.getvalue()[8 + len(dictionary):]
    plain = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
    for record in records:
        one = plain.decompressobj()
        assert one.decompress(data) == record
        data = one.unused_data
    assert data == b""


def test_page_ids_in_record_names():
    for page in (0, 1, -1, 65_535, 65_536, 2**63 - 1, -2**63):
        assert warc.page_of(warc.record_urn(page)) == page
    assert warc.page_of(warc.record_urn(None, "x")) is None
