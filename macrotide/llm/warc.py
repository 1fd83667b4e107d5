"""WARC archives compressed with Zstandard: one frame per record, dictionary in front.

An archive may start with a skippable frame that holds the dictionary of all later frames (itself
compressed or not). Each record is a frame of its own, so a reader can start at any record and a
damaged record doesn't hide the others' headers.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrotide.llm.components import written
from macrotide.session import bounded_broadcast, fresh_dir

DICTIONARY_FRAME = 0x184D2A5D
FRAME_MAGIC = (0xFD2FB528).to_bytes(4, "little")
READ_BYTES = 1 << 20
#: Compressed bytes after which a task starts another archive.
ARCHIVE_BYTES = 256 << 20
#: Payload bytes handed to Spark at a time when reading.
BATCH_BYTES = 8 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID = "<urn:page:{}>"

RECORDS = ("archive string, record_id string, record_type string, target_uri string, refers_to string, "
           "payload_digest string, payload_bytes long, payload binary, error string")


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def train_dictionary(samples: list[bytes], size: int = 32_768) -> bytes:
    """A Zstandard dictionary; empty if the samples are too few or too small to train one."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def record(record_id: str, uri: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """The bytes of one response, or of a revisit if ``refers_to`` names the record with the payload."""
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block = head if refers_to else head + payload
    fields = [("WARC-Type", "revisit" if refers_to else "response"), ("WARC-Record-ID", record_id), ("WARC-Date", date),
              ("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http; msgtype=response"),
              ("Content-Length", str(len(block)))]
    if uri is not None:
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), uri)))
    if refers_to:
        fields += [("WARC-Refers-To", refers_to), ("WARC-Profile", SAME_PAYLOAD)]
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _write(root: str, dictionary: bytes, date: str) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(root)
        store.create_dir(folder, recursive=True)
        packed = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        packer = zstandard.ZstdCompressor(level=3, dict_data=packed)
        out, path, records = None, "", 0

        def done() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pydict({"archive": [f"{root}/{path}"], "records": pa.array([records], pa.int64())})

        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    path, records = f"{uuid.uuid4().hex}.warc.zst", 0  # a repeated task writes another file
                    out = store.open_output_stream(f"{folder}/{path}", compression=None)
                    if dictionary:
                        out.write(DICTIONARY_FRAME.to_bytes(4, "little") + len(dictionary).to_bytes(4, "little") + dictionary)
                page, first = row["page_id"], row["first_page"]
                record_id = f"<urn:uuid:{uuid.uuid4()}>" if page is None else PAGE_ID.format(page)
                refers_to = PAGE_ID.format(first) if first is not None else None
                digest = base64.b32encode(bytes.fromhex(row["digest"])).decode()
                out.write(packer.compress(record(record_id, row["url"], (row["html"] or "").encode(), digest, refers_to, date)))
                records += 1
                if out.tell() > ARCHIVE_BYTES:
                    yield done()
                    out = None
        if out is not None:
            yield done()
    return run


def write_archives(pages: DataFrame, root: str, sample_pages: int = 500) -> DataFrame:
    """Write ``pages(page_id, url, html)`` as archives below ``root``; return (archive, records).

    Of pages with equal html, the one with the largest page_id becomes a response and the others
    revisit it; a page without an id is always a response. The dictionary is trained on the first
    ``sample_pages`` pages found. Only the returned archives count: a task that was repeated may
    leave an unlisted file behind.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", "html",
                         F.sha1(F.encode(F.coalesce("html", F.lit("")), "UTF-8")).alias("digest"))
    sample = [r[0].encode() for r in pages.where("html <> ''").select(F.substring("html", 1, 20_000)).limit(sample_pages).collect()]
    shared = pages.groupBy("digest").agg(F.max("page_id").alias("first_page"), F.count("*").alias("n")).where("n > 1").drop("n")
    told = pages.join(bounded_broadcast(written(shared, "payloads")), "digest", "left").withColumn(
        "first_page", F.when(F.col("page_id") < F.col("first_page"), F.col("first_page")))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    done = told.select("page_id", "url", "html", "digest", "first_page").mapInArrow(
        _write(root, train_dictionary(sample), date), "archive string, records long")
    return written(done, "archives")


def _next_frame(data: bytes, source) -> bytes:
    """The archive from the next place on where a frame may start; nothing at its end."""
    while (at := data.find(FRAME_MAGIC)) < 0:
        more = source.read(READ_BYTES)
        if not more:
            return b""
        data = data[-3:] + more
    return data[at:]


def _frames(source) -> Iterator[bytes | str]:
    """The content of every frame of an open archive; a message instead of a frame that can't be read."""
    held, unpacker = source.read(8), zstandard.ZstdDecompressor()
    if len(held) == 8 and int.from_bytes(held[:4], "little") == DICTIONARY_FRAME:
        dictionary = source.read(int.from_bytes(held[4:], "little"))
        if dictionary[:4] == FRAME_MAGIC:
            dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
        unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        held = b""
    while held := held or source.read(READ_BYTES):
        frame, parts = unpacker.decompressobj(), []
        try:
            while not frame.eof and held:
                parts.append(frame.decompress(held))
                held = frame.unused_data if frame.eof else source.read(READ_BYTES)
        except zstandard.ZstdError as error:
            yield f"unreadable frame: {error}"
            held = _next_frame(held[1:], source)
            continue
        if not frame.eof:
            yield "archive ends within a frame"
            return
        yield b"".join(parts)


def parse(data: bytes) -> dict:
    """The fields of a record, with ``error`` telling the first fault of its headers or lengths."""
    head, end, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    row = {"record_id": fields.get("warc-record-id"), "record_type": fields.get("warc-type"),
           "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to")}
    missing = [x for x in ("warc-record-id", "warc-type", "warc-date", "content-length") if x not in fields]
    if not re.fullmatch(r"WARC/\d+\.\d+", version) or not end:
        return row | {"error": "not a WARC header"}
    if missing:
        return row | {"error": f"missing {', '.join(missing)}"}
    length = fields["content-length"]
    if not length.isdigit() or len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
        return row | {"error": f"Content-Length is {length}, the block has {max(0, len(rest) - 4)} bytes"}
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    block = rest[:-4]
    if fields.get("content-type", "").startswith("application/http"):
        block = block.partition(b"\r\n\r\n")[2]
    if row["record_type"] == "revisit":
        return row | {"payload_digest": digest}
    found = base32_sha1(block)
    error = f"payload digest is {found}, not {digest}" if digest and digest != found else None
    return row | {"payload_digest": found, "payload_bytes": len(block), "payload": block, "error": error}


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = pa.schema([(x, pa.string()) for x in ("archive", "record_id", "record_type", "target_uri", "refers_to", "payload_digest")]
                      + [("payload_bytes", pa.int64()), ("payload", pa.binary()), ("error", pa.string())])
    for batch in batches:
        for path in batch.column(0).to_pylist():
            store, name = fs.FileSystem.from_uri(path)
            rows, size = [], 0
            with store.open_input_stream(name, compression=None) as source:
                for frame in _frames(source):
                    row = parse(frame) if isinstance(frame, bytes) else {"error": frame}
                    rows.append({"archive": path} | row)
                    size += len(row.get("payload") or b"")
                    if size > BATCH_BYTES or len(rows) >= 5000:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, kinds)


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of the archives named in column ``archive``.

    The payload is the body of an HTTP response, or the whole block of other records. A revisit has
    its digest but no payload. ``error`` is null for a sound record. A frame that can't be read
    gives a row with an error, and reading goes on at the next one that can.
    """
    # Names are tiny rows; without a stated number, adaptive execution would put them all in one task.
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return archives.select("archive").repartition(tasks, "archive").mapInArrow(_read, RECORDS)


def resolved(records: DataFrame) -> DataFrame:
    """Give every revisit the payload size of the response that it refers to.

    Record ids may repeat; the digest tells which of their payloads is meant.
    """
    sizes = records.where("record_type = 'response'").select(F.col("record_id").alias("refers_to"), "payload_digest", F.col("payload_bytes").alias("n"))
    key = ["refers_to", "payload_digest"]
    return records.join(sizes.dropDuplicates(key), key, "left").withColumn(
        "payload_bytes", F.coalesce("payload_bytes", "n")).drop("n")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as archives in the shared work root, read them back, and tell each page's record."""
    archives = write_archives(spark.read.parquet(f"{root}/pages.parquet"), fresh_dir(spark, "warc"))
    records = written(read_archives(archives).drop("payload"), "records")
    faults = records.where("error is not null").select("archive", "error").head()
    if faults:
        raise ValueError(f"{faults['archive']}: {faults['error']}")
    page = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return resolved(records).select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                                    page("refers_to").alias("refers_to"))
