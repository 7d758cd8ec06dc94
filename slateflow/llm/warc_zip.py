"""Web archives packed in ZIP files, written in parallel and read by ranges.

An archive holds a WARC member of separately compressed records and an index of
their positions, both stored without further compression. A reader finds the
members through the ZIP directory and then fetches single records; nothing is
extracted.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slateflow.llm.files import create, open_for_reading, read_range
from slateflow.llm.storage import stored

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: A task starts a new archive beyond this size.
ARCHIVE_BYTES = 256 << 20
#: Neighbouring records are fetched together up to this size.
FETCH_BYTES = 4 << 20
ID = "urn:page:"

END = struct.Struct("<4s4H2LH")          # end of central directory
END64_AT = struct.Struct("<4sLQL")       # its ZIP64 locator
END64 = struct.Struct("<4sQ2H2L4Q")      # ZIP64 end of central directory
ENTRY = struct.Struct("<4s6H3L5H2L")     # central directory entry
LOCAL = struct.Struct("<4s5H3L2H")       # header before a member's data
FULL32, FULL16 = 0xFFFFFFFF, 0xFFFF


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


class StoredZip:
    """Finds the members of a ZIP file and reads ranges of the stored ones."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        tail_at = max(0, size - END.size - FULL16)
        tail = read_range(source, tail_at, size - tail_at)
        at = tail.rfind(b"PK\5\6")
        while at >= 0 and at + END.size + int.from_bytes(tail[at + 20:at + 22], "little") != len(tail):
            at = tail.rfind(b"PK\5\6", 0, at)
        if at < 0:
            raise ValueError("no ZIP directory")
        *_, n, length, start, _ = END.unpack_from(tail, at)
        if n == FULL16 or FULL32 in (length, start):
            signature, _, end64_at, _ = END64_AT.unpack(
                read_range(source, tail_at + at - END64_AT.size, END64_AT.size))
            if signature == b"PK\6\7":
                *_, n, length, start = END64.unpack(read_range(source, end64_at, END64.size))
        self.members = dict(self._entries(read_range(source, start, length), n))

    @staticmethod
    def _entries(directory: bytes, n: int) -> Iterator[tuple[str, tuple[int, int, int]]]:
        """``name: (method, size in the file, position of the local header)``."""
        at = 0
        for _ in range(n):
            _, _, _, _, method, _, _, _, packed, full, n_name, n_extra, n_comment, disk, _, _, header = \
                ENTRY.unpack_from(directory, at)
            name = directory[at + ENTRY.size:at + ENTRY.size + n_name].decode("utf-8", "replace")
            extra = directory[at + ENTRY.size + n_name:at + ENTRY.size + n_name + n_extra]
            while len(extra) >= 4:
                kind, size = struct.unpack_from("<2H", extra)
                if kind == 1:  # the 64-bit values of the fields that are full, in this order
                    wide = list(struct.unpack_from(f"<{size // 8}Q", extra, 4))
                    full = wide.pop(0) if full == FULL32 else full
                    packed = wide.pop(0) if packed == FULL32 else packed
                    header = wide.pop(0) if header == FULL32 else header
                extra = extra[4 + size:]
            yield name, (method, packed, header)
            at += ENTRY.size + n_name + n_extra + n_comment

    def locate(self, name: str) -> tuple[int, int]:
        """Position and size of a stored member's data."""
        method, size, header = self.members[name]
        if method != zipfile.ZIP_STORED:
            raise ValueError(f"{name} is compressed and can't be read by ranges")
        *_, n_name, n_extra = LOCAL.unpack(read_range(self.source, header, LOCAL.size))
        return header + LOCAL.size + n_name + n_extra, size

    def read(self, name: str, start: int = 0, length: int | None = None) -> bytes:
        at, size = self.locate(name)
        return read_range(self.source, at + start, size - start if length is None else length)


def warc_record(page: dict, date: str) -> tuple[bytes, str]:
    """One record, and the digest of its payload.

    A revisit keeps the HTTP headers and the digest, and leaves the payload to
    the record it refers to.
    """
    payload = (page["html"] or "").encode("utf-8", "surrogatepass")
    digest, revisit = payload_digest(payload), page["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    url = "".join((page["url"] or "").split())
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <{ID}{'' if page['page_id'] is None else page['page_id']}>",
            f"WARC-Target-URI: {url}", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if revisit:
        head[2:2] = ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                     f"WARC-Refers-To: <{ID}{page['refers_to']}>"]
    return "\r\n".join(head).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n", digest


def write_archive(out, pages: Iterator[dict], date: str, most: int = ARCHIVE_BYTES) -> int:
    """Write pages until the archive is full or they end; returns how many."""
    index, at = [], 0
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
        with archive.open(RECORDS, "w", force_zip64=True) as member:
            for page in pages:
                record, digest = warc_record(page, date)
                packed = gzip.compress(record, 5, mtime=0)
                member.write(packed)
                entry = {"url": page["url"], "digest": f"sha1:{digest}", "offset": at, "length": len(packed)}
                index.append(f"{''.join((page['url'] or '-').split())} {json.dumps(entry)}\n")
                at += len(packed)
                if at >= most:
                    break
        archive.writestr(INDEX, "".join(sorted(index)).encode("utf-8", "surrogatepass"))
    return len(index)


def parse_record(record: bytes) -> dict:
    """Page id, type, target and payload facts of one WARC record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    size = next(int(line[16:]) for line in http.split(b"\r\n") if line.startswith(b"Content-Length: "))
    number = lambda name: int(value) if (value := fields.get(name, "").strip("<>").removeprefix(ID)) else None
    return {"page_id": number("WARC-Record-ID"), "url": fields["WARC-Target-URI"],
            "payload_bytes": size if revisit else len(payload),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit
            else payload_digest(payload),
            "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"),
            "payload": None if revisit else payload}


def read_records(source) -> Iterator[dict]:
    """All records of an archive, found by its index and read by ranges."""
    archive = StoredZip(source)
    entries = [json.loads(line.split(" ", 1)[1]) for line in archive.read(INDEX).decode("utf-8", "surrogatepass").split("\n") if line]
    places = sorted((e["offset"], e["length"]) for e in entries)
    first, _ = archive.locate(RECORDS)
    held, held_at = b"", 0
    for i, (offset, length) in enumerate(places):
        if offset + length > held_at + len(held):
            end = offset + length
            for later, size in places[i + 1:]:
                if later != end or end + size - offset > FETCH_BYTES:
                    break
                end += size
            held, held_at = read_range(source, first + offset, end - offset), offset
        yield parse_record(gzip.decompress(held[offset - held_at:offset - held_at + length]))


def archive_pages(pages: DataFrame, folder: str, date: str, id_col: str = "page_id",
                  url_col: str = "url", html_col: str = "html", least_revisit_bytes: int = 0,
                  archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write a record for every page to archives in ``folder``; returns ``(path, n_records)``.

    Of pages with equal payloads of at least ``least_revisit_bytes``, the one
    with the largest id is stored in full and the others refer to it.

    A null payload counts as empty. A page with a null id refers to the largest
    id with its payload, and is stored in full if there is none. Rows that
    repeat the largest id are each stored in full. An empty table writes no
    record. Other columns are ignored.
    """
    rows = pages.select(F.col(id_col).cast("bigint").alias("page_id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("html")))
    largest = (rows.where(F.octet_length("html") >= least_revisit_bytes)
               .groupBy("digest").agg(F.max("page_id").alias("largest")))
    rows = rows.join(largest, "digest", "left").select(
        "page_id", "url", "html",
        F.when(~F.col("page_id").eqNullSafe(F.col("largest")), F.col("largest")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        todo = (page for batch in batches for page in batch.to_pylist())
        part, written = TaskContext.get().partitionId(), -1
        while written:
            path, out = create(folder, f"pages-{part:06d}", ".wacz")
            with out:
                written = write_archive(out, todo, date, archive_bytes)
            yield pa.RecordBatch.from_pydict({"path": [path], "n_records": [written]})

    return stored(rows.mapInArrow(write, "path string, n_records bigint"), "archives").where("n_records > 0")


SCHEMA = ("page_id bigint, url string, payload_bytes bigint, payload_digest string, "
          "record_type string, refers_to bigint")


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of ``archives(path)``, with its payload checked against its digest."""
    names = [field.split()[0] for field in SCHEMA.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.string() if "string" in field else pa.int64() for field in SCHEMA.split(", ")]
        for batch in batches:
            for path in batch["path"].to_pylist():
                with open_for_reading(path) as source:
                    rows = [[r[name] for name in names] for r in read_records(source)]
                columns = zip(*rows, strict=True) if rows else [[]] * len(names)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(read, SCHEMA)
