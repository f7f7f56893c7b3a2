"""WARC archives: an exact round trip and the normaliser's index."""
import gzip
import json

from pyspark.sql import functions as F

from tests.llm import plain
from wingspan.llm import warc

PAGES = [(5, "http://a/5", "<p>same</p>"), (3, "http://a/3\r\nX: y", "<p>same</p>"), (9, None, None), (8, "u", ""),
         (1, "u", "é" * 5000), (2, "u", "WARC/1.1\r\n\r\n"), (7, "u", "<p>same</p>")]
SCHEMA = "page_id long, url string, html string"


def test_round_trip(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, SCHEMA).repartition(3)
    index = warc.archive_pages(pages, str(tmp_path), "page_id", "url", "html")
    rows = warc.read_records(index, str(tmp_path)).collect()
    found = {int(r["record_id"]): (r["payload_bytes"], r["payload_digest"], r["record_type"],
                                   r["refers_to"] and int(r["refers_to"])) for r in rows}
    assert found == plain.archive([(i, html) for i, _, html in PAGES]) and len(rows) == len(PAGES)


def test_every_record_is_a_member_listed_beside_its_archive(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, SCHEMA).coalesce(1)
    index = warc.archive_pages(pages, str(tmp_path), "page_id", "url", "html", min_revisit_bytes=10_000).collect()
    assert {r["record_type"] for r in index} == {"response"}
    archive, = {r["archive"] for r in index}
    with open(archive, "rb") as file, open(archive.replace(".warc.gz", ".idx")) as lines:
        data, listed = file.read(), [json.loads(x) for x in lines]
    assert [r.asDict() for r in index] == listed
    assert sum(r["length"] for r in index) == len(data)
    for r in index:
        assert gzip.decompress(data[r["offset"]:r["offset"] + r["length"]]).startswith(b"WARC/1.1\r\n")


def test_no_pages(spark, tmp_path):
    index = warc.archive_pages(spark.createDataFrame([], SCHEMA), str(tmp_path), "page_id", "url", "html")
    assert warc.read_records(index, str(tmp_path)).where(F.lit(True)).count() == 0
