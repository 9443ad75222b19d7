"""Writes pages as WARC archives and reads archives back.

Each record is one gzip member. The reader goes through an archive in order,
decompresses it bit by bit, takes each record's end from its Content-Length and
checks its payload digest.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.tables import file_store, numbered, read, written
from marketlens.session import fresh_dir

ARCHIVE_BYTES = 2 ** 30
CHUNK = 2 ** 18
CRAWLED = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("url string, page_id long, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, intact boolean, payload binary")


def with_roles(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """page_id, url, html, ``row`` and ``first``, the page that holds the same
    payload and has the smallest page_id (null last); it is a struct of
    page_id and row, and null where no other page has the payload or it is below
    ``min_revisit_bytes``. ``pages`` must be a stored table, as it is read twice.

    Pages with equal payloads meet by digest, without their html; each page
    then finds its role by its own row."""
    payload = F.coalesce(F.col("html"), F.lit(""))
    rows = numbered(pages.select("page_id", "url", "html"))[0].select("page_id", "url", payload.alias("html"), "row")
    digests = written(rows.select("row", "page_id", F.sha1(F.col("html").cast("binary")).alias("digest"),
                                  F.octet_length("html").alias("size")), "digests")
    firsts = (digests.where(F.col("size") >= min_revisit_bytes).groupBy("digest")
              .agg(F.min(F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "row")).alias("first"),
                   F.count("*").alias("copies")).where("copies > 1"))
    roles = digests.join(firsts, "digest").select("row", "first")
    return rows.join(roles, "row", "left").select("page_id", "url", "html", "row", "first")


def record(page_id: int | None, url: str | None, payload: bytes, row: int, first: dict | None,
           date: str) -> bytes:
    """One WARC record: a response, or a revisit of ``first`` without a body."""
    revisit = first is not None and first["row"] != row
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}:{row}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url is not None:
        fields["WARC-Target-URI"] = quote(url, safe="%/:=&?~#+!$,;'@()*[]")
    if revisit:
        named = "" if first["page_id"] is None else first["page_id"]
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<urn:page:{named}:{first['row']}>"}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0, date: str = CRAWLED,
                   archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Writes a record per page under ``path`` and returns the archives' paths.

    A null html is an empty payload. Each task writes archives of its own under
    new names, and only those of tasks that ended are listed, so a task that
    ran twice leaves no record twice.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = file_store(path)
        store.create_dir(folder)
        out, names = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    out = store.open_output_stream(f"{folder}/{names[-1]}", compression=None)
                member = zlib.compressobj(6, zlib.DEFLATED, 31)
                out.write(member.compress(record(row["page_id"], row["url"], row["html"].encode(), row["row"],
                                                 row["first"], date)) + member.flush())
                if out.tell() >= archive_bytes:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_pydict({"archive": pa.array([f"{path}/{name}" for name in names], pa.string())})

    archives = with_roles(pages, min_revisit_bytes).mapInArrow(write, "archive string")
    listing = f"{path}-listing"
    archives.write.parquet(listing)
    return pages.sparkSession.read.schema("archive string").parquet(listing)


class Member:
    """The plain bytes of the gzip members of a stream, one after another."""

    def __init__(self, stream):
        self.stream, self.packed, self.plain, self.unpack = stream, b"", b"", None

    def begin(self) -> bool:
        """Goes to the next member; False at the end of the archive."""
        self.packed = self.packed or self.stream.read(CHUNK)
        self.plain, self.unpack = b"", zlib.decompressobj(31)
        return bool(self.packed)

    def more(self) -> bool:
        """Decompresses up to ``CHUNK`` further bytes; False at the member's end."""
        while not self.unpack.eof:
            if not self.packed:
                self.packed = self.stream.read(CHUNK)
                if not self.packed:
                    raise EOFError("archive ends inside a record")
            found = self.unpack.decompress(self.packed, CHUNK)
            self.packed = self.unpack.unused_data if self.unpack.eof else self.unpack.unconsumed_tail
            if found:
                self.plain += found
                return True
        return False

    def head(self) -> dict[str, str]:
        """The fields up to an empty line; field names in lower case."""
        while (end := self.plain.find(b"\r\n\r\n")) < 0:
            if not self.more():
                raise ValueError("record without an end of its fields")
        lines, self.plain = self.plain[:end].decode().split("\r\n")[1:], self.plain[end + 4:]
        self.length = end + 4
        return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}

    def body(self, length: int) -> Iterator[bytes]:
        """The next ``length`` bytes, piece by piece."""
        while length:
            if not self.plain and not self.more():
                raise ValueError("record shorter than its Content-Length")
            piece, self.plain = self.plain[:length], self.plain[length:]
            length -= len(piece)
            yield piece


def page_of(urn: str | None) -> int | None:
    """The page_id in a record's name."""
    named = (urn or "").strip("<>").split(":")
    return int(named[2]) if len(named) == 4 and named[2] else None


def records(stream, with_payload: bool) -> Iterator[dict]:
    """The records of one archive in order."""
    member = Member(stream)
    while member.begin():
        fields = member.head()
        http = member.head()
        digest, kept, read_bytes = hashlib.sha1(), [], 0
        for piece in member.body(int(fields["content-length"]) - member.length):
            digest.update(piece)
            read_bytes += len(piece)
            if with_payload:
                kept.append(piece)
        while member.more():
            pass
        revisit = fields["warc-type"] == "revisit"
        stated = fields["warc-payload-digest"].removeprefix("sha1:")
        yield {
            "url": fields.get("warc-target-uri"), "page_id": page_of(fields["warc-record-id"]),
            "record_type": fields["warc-type"], "refers_to": page_of(fields.get("warc-refers-to")),
            "payload_bytes": int(http["content-length"]), "payload_digest": stated,
            "intact": member.plain == b"\r\n\r\n" and (revisit or (
                read_bytes == int(http["content-length"]) and base64.b32encode(digest.digest()).decode() == stated)),
            "payload": b"".join(kept) if with_payload and not revisit else None,
        }


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records of the listed archives, one row each. ``intact`` is false
    where a payload doesn't match its length or digest. Revisits have no
    payload; their length and digest are those of the page they refer to."""
    fields = RECORDS if with_payload else RECORDS.removesuffix(", payload binary")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.strip().split() for part in fields.split(",")]
        kinds = {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}
        schema = pa.schema([(name, kinds[kind]) for name, kind in names])
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = file_store(path)
                with store.open_input_stream(name, compression=None) as stream:
                    rows, held = [], 0
                    for row in records(stream, with_payload):
                        rows.append({name: row[name] for name in schema.names})
                        held += len(row["payload"] or b"") + 500
                        if held > 2 ** 23:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    spread = archives.repartition(max(1, archives.count()), F.xxhash64("archive"))
    return spread.mapInArrow(scan, fields)


def page_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page written to an archive and read back, without the payloads."""
    archives = write_archives(read(spark, source_dir, "pages"), fresh_dir(spark, "archives"))
    found = read_archives(archives, with_payload=False)
    return found.select("page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact")
