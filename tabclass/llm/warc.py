"""Web archives (WARC 1.1) with one Zstandard frame a record and the dictionary in front."""

from __future__ import annotations

import base64
import io
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclass.llm.storage import written
from tabclass.session import run_dir

# A frame that decoders skip; the archive's dictionary is inside.
DICTIONARY_FRAME = 0x184D2A5D
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "page_id long, url string, record_type string, refers_to long, length long, digest string, payload binary"


def mark_revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """(page_id, url, payload, digest, refers_to) of every page; a null html is an empty payload.

    Of pages with equal payloads of ``least_bytes`` or more, the largest page_id stands for all and
    the others refer to it.  Only ids and digests are grouped; Spark broadcasts the groups found
    where they are small, and otherwise joins by digest.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    hashed = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    groups = (
        hashed.where(F.octet_length("payload") >= least_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("pages"))
        .where("pages > 1")
        .select("digest", "original")
    )
    refers_to = F.when(F.col("page_id") != F.col("original"), F.col("original"))
    return hashed.join(written(groups, "warc-groups"), "digest", "left").select(
        "page_id", "url", "payload", "digest", refers_to.alias("refers_to")
    )


def record_bytes(page: dict, date: str) -> bytes:
    """One record: a response with its payload, or a revisit that has the response's header only."""
    http = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(page['payload'])}\r\n\r\n"
    ).encode()
    revisit = page["refers_to"] is not None
    block = http if revisit else http + page["payload"]
    digest = base64.b32encode(bytes.fromhex(page["digest"])).decode()
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{page['page_id']}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if page["url"] is not None:
        lines.append("WARC-Target-URI: " + "".join(page["url"].splitlines()))
    if revisit:
        lines += [f"WARC-Profile: {SAME_PAYLOAD}", f"WARC-Refers-To: <urn:page:{page['refers_to']}>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def train_dictionary(samples: list[bytes], size: int) -> zstandard.ZstdCompressionDict | None:
    """A dictionary of at most ``size`` bytes; none where the samples are too few to build one."""
    try:
        return zstandard.train_dictionary(size, samples, level=3)
    except zstandard.ZstdError:
        return None


def write_archives(
    marked: DataFrame, folder: str, sample_bytes: int = 1 << 20, dictionary_bytes: int = 1 << 15
) -> DataFrame:
    """Write one archive per partition into ``folder`` and return (archive, records), committed.

    Each archive's dictionary is built from its own first records, ``sample_bytes`` of them; after
    that, records are compressed and written one at a time.  A task that runs again writes a new
    file, and only files of tasks that succeeded are listed.  ``folder`` is a path or address that
    pyarrow opens on every executor.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record_bytes(page, date) for batch in batches for page in batch.to_pylist())
        samples, taken = [], 0
        for record in records:
            samples.append(record)
            taken += len(record)
            if taken >= sample_bytes:
                break
        if not samples:
            return
        dictionary = train_dictionary(samples, dictionary_bytes)
        compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
        store, path = pyarrow.fs.FileSystem.from_uri(folder)
        store.create_dir(path)
        name = f"{path}/{uuid.uuid4().hex}.warc.zst"
        count = 0
        with store.open_output_stream(name, compression=None) as out:
            if dictionary is not None:
                data = dictionary.as_bytes()
                out.write(struct.pack("<II", DICTIONARY_FRAME, len(data)) + data)
            for part in (samples, records):
                for record in part:
                    out.write(compressor.compress(record))
                    count += 1
        yield pa.RecordBatch.from_pydict({"archive": [name], "records": [count]})

    return written(marked.mapInArrow(write, "archive string, records long"), "warc-archives")


def parse_records(stream: io.BufferedReader) -> Iterator[dict]:
    """Read the records of one archive, one at a time."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a record: {line[:40]!r}")
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        block = stream.read(int(fields["Content-Length"]))
        stream.read(4)
        http, _, payload = block.partition(b"\r\n\r\n")
        number = {k: fields.get(k, "").removeprefix("<urn:page:").rstrip(">") for k in ("WARC-Record-ID", "WARC-Refers-To")}
        revisit = fields["WARC-Type"] == "revisit"
        yield {
            "page_id": int(i) if (i := number["WARC-Record-ID"]) != "None" else None,
            "url": fields.get("WARC-Target-URI"),
            "record_type": fields["WARC-Type"],
            "refers_to": int(number["WARC-Refers-To"]) if revisit else None,
            "length": int(http.rpartition(b"Content-Length: ")[2]),
            "digest": base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex(),
            "payload": None if revisit else payload,
        }


def read_archives(archives: DataFrame, folder: str, bytes_at_once: int = 8 << 20) -> DataFrame:
    """All records of the listed archives; revisits have no payload but its length and digest."""
    schema = pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
        ("length", pa.int64()), ("digest", pa.string()), ("payload", pa.binary()),
    ])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = pyarrow.fs.FileSystem.from_uri(folder)
        for name in (name for batch in batches for name in batch["archive"].to_pylist()):
            with store.open_input_stream(name, compression=None) as file:
                head = file.read(8)
                dictionary = None
                if len(head) == 8 and struct.unpack("<II", head)[0] == DICTIONARY_FRAME:
                    dictionary = zstandard.ZstdCompressionDict(file.read(struct.unpack("<II", head)[1]))
                    head = b""
                source = io.BufferedReader(Rest(head, file))
                frames = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(source, read_across_frames=True)
                rows, size = [], 0
                for record in parse_records(io.BufferedReader(frames, 1 << 20)):
                    rows.append(record)
                    size += len(record["payload"] or b"") + 200
                    if size >= bytes_at_once:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.repartition(max(1, archives.count())).mapInArrow(read, RECORD)


class Rest(io.RawIOBase):
    """A file's remaining bytes, after some that were already read."""

    def __init__(self, head: bytes, file: pa.NativeFile):
        self.head, self.file = head, file

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = self.head[: len(buffer)] or self.file.read(len(buffer))
        self.head = self.head[len(data) :] if self.head else b""
        buffer[: len(data)] = data
        return len(data)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archive all pages in the shared folder, read the archives back, and describe every record.

    Digests and sizes of responses are those of the payloads read.  An empty table gives no archive
    and no records.
    """
    folder = run_dir(pages.sparkSession, "warc")
    records = read_archives(write_archives(mark_revisits(pages), folder), folder)
    return records.select(
        "page_id",
        F.coalesce(F.octet_length("payload"), "length").cast("long").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )
