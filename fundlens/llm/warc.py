"""Web archives: from one gzip stream per file to one gzip member per record.

An archive compressed as a whole can only be read from its start. The normaliser
inflates each such file once, writes every record as a member of its own, and
puts an index with each record's offset and length beside the new archive, so
that a single record can be fetched without reading the rest.

Files are read and written by Spark itself, so archives may lie in any store that
it reaches. A file is one row in between. Input files should therefore fit a
task's memory in compressed form; new archives are closed at ``ARCHIVE_BYTES``.
"""

from __future__ import annotations

import base64
import hashlib
import json
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from fundlens.llm.texts import map_texts

#: Compressed size at which a new archive is closed.
ARCHIVE_BYTES = 16 * 1024 * 1024

_CHUNK = 1024 * 1024
_PAGE = "urn:page:"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def gzip_member(data: bytes) -> bytes:
    packer = zlib.compressobj(4, wbits=31)
    return packer.compress(data) + packer.flush()


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as web archives name payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_files(files: DataFrame, folder: str) -> None:
    """Write each row's ``data`` as one file in a folder named by the other columns.

    ``data`` is gzip. The text writer is used, as it can name folders and passes the
    bytes of a string on unchanged, whether they are UTF-8 or not: neither the cast
    nor an ISO-8859-1 writer looks at them. Spark ends each text row with a separator;
    an empty gzip member serves as one, which adds nothing to what the file inflates to.
    """
    names = [c for c in files.columns if c != "data"]
    (
        files.withColumn("data", F.col("data").cast("string"))
        .write.partitionBy(*names)
        .option("maxRecordsPerFile", 1)
        .option("encoding", "ISO-8859-1")
        .option("lineSep", gzip_member(b"").decode("latin-1"))
        .text(folder)
    )


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").load(folder)


def page_records(pages: DataFrame, least_revisit_bytes: int = 0) -> DataFrame:
    """``page_id``, ``url``, ``html``, ``payload_digest``, ``record_type`` and ``refers_to``.

    Of pages with equal payloads the one with the smallest id is a response and
    the others are revisits that refer to it. Payloads below
    ``least_revisit_bytes`` are always responses, and so are pages without an id. Where
    rows repeat the smallest id, all of them are responses. A null html is an empty payload.
    """

    def digest():
        return lambda texts: [pa.array([payload_digest((t or "").encode()) for t in texts], pa.string())]

    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"))
    digests = map_texts(pages, digest, [StructField("payload_digest", StringType())], ["page_id", "url", "html"], "html")
    size = F.octet_length("html")
    first = digests.where(size >= least_revisit_bytes).groupBy("payload_digest").agg(F.min("page_id").alias("first"))
    repeats = (F.col("first") != F.col("page_id")) & (size >= least_revisit_bytes)
    return digests.join(first, "payload_digest", "left").select(
        "page_id",
        "url",
        "html",
        "payload_digest",
        F.when(repeats, "revisit").otherwise("response").alias("record_type"),
        F.when(repeats, F.col("first")).alias("refers_to"),
    )


def _page_urn(page_id: int | None) -> str:
    return f"<{_PAGE}{'' if page_id is None else page_id}>"


def _page_of(urn: str | None) -> int | None:
    return int(number) if (number := (urn or "").strip("<>").removeprefix(_PAGE)) else None


def record_bytes(page_id: int | None, url: str | None, html: str, digest: str, kind: str, refers_to: int | None, date: str) -> bytes:
    """One record; a revisit has the HTTP header without the payload."""
    block = _HTTP + (html.encode() if kind == "response" else b"")
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": _page_urn(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:?#[]@!$&'()*+,;=~"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": None if refers_to is None else _page_urn(refers_to),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_page_archives(records: DataFrame, folder: str, date: str, archive_bytes: int = ARCHIVE_BYTES // 2) -> None:
    """Write the records of :func:`page_records` as archives of one gzip stream each.

    ``date`` is when the pages were fetched. An archive ends at ``archive_bytes``.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, parts, size = None, [], 0

        def closed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([b"".join([*parts, packer.flush()])], pa.binary())], names=["data"])

        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                packer = packer or zlib.compressobj(1, wbits=31)
                parts.append(packer.compress(record_bytes(*(value.as_py() for value in row), date)))
                size += len(parts[-1])
                if size >= archive_bytes:
                    yield closed()
                    packer, parts, size = None, [], 0
        if packer:
            yield closed()

    write_files(records.mapInArrow(pack, "data binary"), folder)


def inflated(data: bytes) -> Iterator[bytes]:
    """What a gzip file of any number of members holds, in pieces."""
    unpacker = zlib.decompressobj(wbits=31)
    for start in range(0, len(data), _CHUNK):
        rest = data[start : start + _CHUNK]
        while rest:
            yield unpacker.decompress(rest)
            rest = unpacker.unused_data
            if unpacker.eof:
                unpacker = zlib.decompressobj(wbits=31)


def split_records(pieces: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Each record of an inflated archive as its header fields (names in lower case) and all its bytes."""
    held, end, fields = bytearray(), None, {}
    for piece in pieces:
        held += piece
        while True:
            if end is None:
                head = held.find(b"\r\n\r\n")
                if head < 0:
                    break
                lines = held[:head].decode("utf-8", "replace").split("\r\n")[1:]
                fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
                end = head + 4 + int(fields["content-length"]) + 4
            if len(held) < end:
                break
            yield fields, bytes(held[:end])
            del held[:end]
            end = None
    if held:
        raise ValueError(f"archive ends inside a record, {len(held)} bytes after the last whole one")


def normalise_archives(spark: SparkSession, source: str, target: str, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Rewrite the gzip archives below ``source`` record by record into ``target``.

    ``target`` gets folders ``archive=<name>/kind=warc`` and ``kind=index``. The
    index has one JSON line per record: id, type, target, offset and length.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def closed(name: str, members: list[bytes], index: list[str]) -> pa.RecordBatch:
            data = [b"".join(members), gzip_member("\n".join(index).encode())]
            return pa.RecordBatch.from_arrays(
                [pa.array([name, name]), pa.array(["warc", "index"]), pa.array(data, pa.binary())],
                names=["archive", "kind", "data"],
            )

        for batch in batches:
            for path, content in zip(*batch.columns, strict=True):
                stem = hashlib.sha256(path.as_py().encode()).hexdigest()[:16]
                members, index, size, part = [], [], 0, 0
                for fields, record in split_records(inflated(content.as_buffer())):
                    member = gzip_member(record)
                    entry = {k: fields.get(f"warc-{name}") for k, name in _INDEXED.items()}
                    index.append(json.dumps(entry | {"offset": size, "length": len(member)}))
                    members.append(member)
                    size += len(member)
                    if size >= archive_bytes:
                        yield closed(f"{stem}-{part:05}", members, index)
                        members, index, size, part = [], [], 0, part + 1
                if members:
                    yield closed(f"{stem}-{part:05}", members, index)

    files = read_files(spark, source).select("path", "content")
    write_files(files.mapInArrow(rewrite, "archive string, kind string, data binary"), target)


_INDEXED = {"id": "record-id", "type": "type", "target": "target-uri"}


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index of normalised archives: archive, id, type, target, offset, length."""

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(*batch.columns, strict=True):
                text = b"".join(inflated(content.as_buffer())).decode()
                rows = [json.loads(line) | {"archive": archive.as_py()} for line in text.split("\n")]
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    names = ("archive", "id", "type", "target")
    schema = pa.schema([*((n, pa.string()) for n in names), ("offset", pa.int64()), ("length", pa.int64())])
    files = read_files(spark, folder).where("kind = 'index'").select(F.col("archive").cast("string"), "content")
    return files.mapInArrow(lines, "archive string, id string, type string, target string, offset long, length long")


def fetch_records(spark: SparkSession, folder: str, wanted: DataFrame) -> DataFrame:
    """The bytes of the records that ``wanted``, rows of the index, points to: archive, id, record."""
    places = wanted.groupBy("archive").agg(F.collect_list(F.struct("id", "offset", "length")).alias("places"))
    files = read_files(spark, folder).where("kind = 'warc'").select(F.col("archive").cast("string"), "content")
    member = F.substring("content", (F.col("place.offset") + 1).cast("int"), F.col("place.length").cast("int"))
    members = files.join(places, "archive").select("archive", "content", F.explode("places").alias("place"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = [b"".join(inflated(m.as_buffer())) for m in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(records, pa.binary())], names=["archive", "id", "record"]
            )

    return members.select("archive", "place.id", member.alias("member")).mapInArrow(
        unpack, "archive string, id string, record binary"
    )


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page record of normalised archives with the size and digest of the payload in it.

    Columns: page_id, record_type, refers_to, payload_bytes, payload_digest. A
    revisit holds no payload; its digest is the one that its header names.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for fields, record in split_records(inflated(content.as_buffer())):
                    payload = record.split(b"\r\n\r\n", 2)[2][:-4]
                    kind = fields["warc-type"]
                    named = fields.get("warc-payload-digest", "").removeprefix("sha1:")
                    rows.append(
                        {
                            "page_id": _page_of(fields["warc-record-id"]),
                            "record_type": kind,
                            "refers_to": _page_of(fields.get("warc-refers-to")),
                            "payload_bytes": len(payload),
                            "payload_digest": named if kind == "revisit" else payload_digest(payload),
                        }
                    )
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    numbers = ("page_id", "refers_to", "payload_bytes")
    names = ("page_id", "record_type", "refers_to", "payload_bytes", "payload_digest")
    schema = pa.schema([(n, pa.int64() if n in numbers else pa.string()) for n in names])
    files = read_files(spark, folder).where("kind = 'warc'").select("content")
    fields = ", ".join(f"{n} {'long' if n in numbers else 'string'}" for n in names)
    return files.mapInArrow(parse, fields)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """``records`` of :func:`read_pages` where each revisit has the size of its response's payload.

    A response is found by its id and by the digest of the payload read from it, as
    several may share an id. A revisit without one has no size and no digest.
    """
    found = records.where("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to"), "payload_digest")
    sizes = found.agg(F.max("payload_bytes").alias("size")).withColumn("digest", F.col("payload_digest"))
    revisits = records.where("record_type = 'revisit'").join(sizes, ["refers_to", "payload_digest"], "left")
    order = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    found = revisits.select("page_id", "size", "digest", "record_type", "refers_to").toDF(*order)
    return records.where("record_type <> 'revisit'").select(order).unionByName(found)
