import base64
import hashlib
import zipfile
from collections import defaultdict
from io import BytesIO

import pyarrow as pa
import pytest

from slateflow.llm import warc_zip
from slateflow.llm.warc_zip import StoredZip, archive_pages, read_archives
from slateflow.session import new_state_dir

DATE = "2026-01-02T03:04:05Z"


def expected(pages, least):
    payloads = {i: (html or "").encode() for i, html in pages}
    largest = defaultdict(lambda: -1)
    for i, payload in payloads.items():
        largest[payload] = max(largest[payload], i)
    out = {}
    for i, payload in payloads.items():
        first = largest[payload] if len(payload) >= least else i
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        out[i] = (len(payload), digest, *(("response", None) if first == i else ("revisit", first)))
    return out


@pytest.mark.parametrize(("least", "archive_bytes"), [(0, 1 << 28), (20, 3000)])
def test_records_come_back(spark, data_root, rows, least, archive_bytes):
    pages = spark.read.parquet(f"{data_root}/odd/pages.parquet").where("page_id IS NOT NULL")
    pages = pages.select("page_id", "url", "html").dropDuplicates(["page_id"])
    made_up = rows("page_id bigint, url string, html string", {"page_id": 10 ** 9}, {"page_id": 10 ** 9 + 1, "html": ""},
                   {"page_id": 10 ** 9 + 2, "url": "http://a b\r\nX: y", "html": "é\r\n\r\n\r\n"},
                   {"page_id": 10 ** 9 + 3, "html": "é\r\n\r\n\r\n"}, {"page_id": 10 ** 9 + 4, "html": "long " * 50000})
    pages = pages.unionAll(made_up)
    archives = archive_pages(pages, new_state_dir(spark, "test-archives"), DATE, least_revisit_bytes=least,
                             archive_bytes=archive_bytes)
    found = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
             for r in read_archives(archives).collect()}
    assert found == expected([(r.page_id, r.html) for r in pages.collect()], least)


def test_null_ids_and_empty_table(spark, rows):
    df = rows("page_id bigint, url string, html string", {"html": "a"}, {"page_id": 3, "html": "a"}, {"html": "b"})
    folder = new_state_dir(spark, "test-archives")
    found = {(r.page_id, r.record_type, r.refers_to) for r in read_archives(archive_pages(df, folder, DATE)).collect()}
    assert found == {(None, "revisit", 3), (3, "response", None), (None, "response", None)}
    assert read_archives(archive_pages(df.limit(0), folder, DATE)).count() == 0


@pytest.mark.parametrize("zip64", [False, True])
def test_members_of_any_zip_are_read_by_range(monkeypatch, zip64):
    if zip64:  # makes the writer use the wide fields for small archives too
        for name in ("ZIP64_LIMIT", "ZIP_FILECOUNT_LIMIT"):
            monkeypatch.setattr(zipfile, name, 1)
    out = BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        archive.comment = b"PK\5\6 in a comment"
        for i in range(4):
            archive.writestr(f"m{i}", bytes(range(i, i + 100)))
        archive.writestr("packed", b"x" * 1000, zipfile.ZIP_DEFLATED)
    found = StoredZip(pa.BufferReader(out.getvalue()))
    assert [found.read(f"m{i}", 10, 5) for i in range(4)] == [bytes(range(i + 10, i + 15)) for i in range(4)]
    assert found.read("m3") == bytes(range(3, 103))
    with pytest.raises(ValueError):
        found.read("packed")
    with pytest.raises(ValueError):
        StoredZip(pa.BufferReader(b"no archive"))
    assert warc_zip.payload_digest(b"") == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
