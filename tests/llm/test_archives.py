"""Web archives: written, read back, and read with conditions."""

import base64
import glob
import gzip
import hashlib
import io

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerscope.llm import jobs, warc
from tests.conftest import scale_folder

SCHEMA = "page_id long, url string, html string, digest string, first_id long, payload int"
PAGES = [(3, "http://a/1", "same"), (1, "http://a/2", "same"), (2, None, "same"), (4, "u\r\nX: y", ""), (5, "http://b", None),
         (6, "http://c", "WARC/1.1\r\n\r\n\r\n\r\nWARC/1.1\r\n"), (7, "http://d", "x" * 3_000_000), (None, "http://e", "odd one"),
         (8, "http://f/é", "né"), (9, "http://g", "twice"), (9, "http://g", "twice"), (None, "http://h", "no id"), (None, "http://h", "no id")]


def pages(spark, folder, rows):
    spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA).write.parquet(f"{folder}/pages.parquet")
    return folder


def expected(rows):
    out = []
    for page_id, html in rows:
        same = [i for i, other in rows if (other or "") == (html or "") and i is not None]
        first = min(same, default=None)
        data = (html or "").encode()
        again = page_id != first and first is not None
        out.append((page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                    "revisit" if again else "response", first if again else None))
    return sorted(out, key=str)


def test_archived_pages_equal_a_plain_calculation(spark, scratch):
    rows = [(i, html) for i, _, html in PAGES]
    found = jobs.archived_pages(spark, pages(spark, scratch, PAGES)).collect()
    assert sorted(map(tuple, found), key=str) == expected(rows)
    table = pq.read_table(f"{scale_folder('odd')}/pages.parquet").to_pylist()
    found = jobs.archived_pages(spark, scale_folder("odd")).collect()
    assert sorted(map(tuple, found), key=str) == expected([(r["page_id"], r["html"]) for r in table])


def test_an_empty_table_gives_no_record(spark, scratch):
    assert jobs.archived_pages(spark, pages(spark, scratch, [])).count() == 0


@pytest.mark.parametrize("few", [0, 100])
def test_short_payloads_are_never_revisits(spark, scratch, few):
    records = warc.page_records(pages_frame(spark), min_bytes=5, few=few)
    kinds = {(r["target_uri"], r["record_type"]) for r in records.collect()}
    assert ("http://a/1", "response") in kinds and ("http://b", "response") in kinds


def pages_frame(spark):
    return spark.createDataFrame([(*r, "x", 1, 2) for r in PAGES], SCHEMA)


def test_conditions_on_the_header_are_checked_by_the_reader(spark, scratch):
    warc.write_archives(warc.page_records(pages_frame(spark)), f"{scratch}/a")
    records = warc.read_archives(spark, f"{scratch}/a")
    assert records.count() == len(PAGES)
    revisits = records.where((F.col("record_type") == "revisit") & F.col("target_uri").startswith("http://a"))
    plan = revisits._jdf.queryExecution().executedPlan().toString()
    assert "Filter (" not in plan and "Filter [" not in plan
    assert [(r["target_uri"], r["payload"], r["payload_bytes"]) for r in revisits.collect()] == [("http://a/1", None, 4)]
    assert records.where(F.col("record_type").isin("request", "metadata")).count() == 0
    assert records.where("payload_bytes > 1000").select("target_uri").collect()[0][0] == "http://d"
    assert records.where("target_uri = 'u X: y'").count() == 1


def test_unwanted_payloads_are_not_read():
    class Watched(io.BytesIO):
        largest = 0

        def read(self, size=-1):
            data = super().read(size)
            self.largest = max(self.largest, len(data))
            return data

    def record(kind, payload):
        return warc.record_bytes(dict.fromkeys(warc.HEADER_FIELDS) | {"record_type": kind, "payload": payload})

    archive = record("response", b"a" * 5000) + record("resource", b"b" * 300) + record("response", b"c" * 7000)
    file = Watched(archive)
    found = list(warc.read_records(file, ["record_type", "payload"], lambda r: r["record_type"] == "resource"))
    assert [r["payload"] for r in found] == [b"b" * 300] and file.largest == 300
    file = Watched(archive)
    assert [r["payload_bytes"] for r in warc.read_records(file, ["payload_bytes"], lambda r: True)] == [5000, 300, 7000]
    assert file.largest == 0
    with pytest.raises(ValueError, match="cut off"):
        list(warc.read_records(io.BytesIO(archive[:2000]), ["payload"], lambda r: True))


def test_each_record_is_compressed_by_itself_and_files_are_shared_out(spark, scratch):
    records = warc.page_records(pages_frame(spark)).repartition(4)
    warc.write_archives(records, f"{scratch}/a")
    files = glob.glob(f"{scratch}/a/*.warc.gz")
    assert 1 < len(files) <= 4
    data = b"".join(gzip.open(f).read() for f in files)
    assert data.count(b"WARC-Record-ID: ") == len(PAGES)
    members = sum(open(f, "rb").read().count(b"\x1f\x8b\x08\x00\x00\x00\x00\x00") for f in files)
    assert members == len(PAGES)
    plan = warc.WarcReader(f"{scratch}/a", warc.SCHEMA, 1).partitions()
    assert sorted(p for part in plan for p in part.paths) == sorted(files) and len(plan) == len(files)
    warc.write_archives(records.limit(1), f"{scratch}/a")
    assert warc.read_archives(spark, f"{scratch}/a", ["record_type"]).count() == len(PAGES) + 1
