"""Web archives (WARC) compressed record by record with a shared Zstandard dictionary.

An archive begins with a skippable frame that holds the dictionary, trained on a
sample of the records; every record follows as a frame of its own, so a reader
needs nothing but the file. Of pages with equal payloads one is a response
record and the others are revisit records that refer to it and carry no payload.

Each Spark task writes its own file to the shared folder under a new name, and a
table of the files that finished tasks report lists the archive's parts. A
file that a lost task leaves behind is in no such table.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from functools import partial

import pyarrow as pa
import pyarrow.fs as fs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import hashed_sample, one_task_each, stored
from tessera.session import run_dir

#: First bytes of the skippable frame that holds a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES, SAMPLE, SAMPLE_BYTES = 64 << 10, 600, 16 << 10
READ_BYTES = 1 << 20

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ_SCHEMA = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base 32, without a prefix."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_of(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def make_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None = None, revisit: bool = False) -> bytes:
    """One WARC record with its HTTP header; a revisit has the header alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    clean = " ".join((url or "").split())
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", _urn(page_id)),
        ("WARC-Date", "1970-01-01T00:00:00Z"),
        ("WARC-Target-URI", clean),
        ("WARC-Payload-Digest", "sha1:" + payload_digest(payload)),
        *([("WARC-Refers-To", _urn(refers_to)), ("WARC-Profile", _PROFILE)] if revisit else []),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Fields of a record; the digest of a response is checked against its payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    length = int(http.rpartition(b"Content-Length: ")[2])
    digest, revisit = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != length or payload_digest(payload) != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {
        "page_id": _page_of(fields["WARC-Record-ID"]), "payload_bytes": length, "payload_digest": digest,
        "record_type": fields["WARC-Type"], "refers_to": _page_of(fields.get("WARC-Refers-To")),
        "url": fields["WARC-Target-URI"], "payload": None if revisit else payload,
    }


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for records like ``samples``; with too few to train on, their own bytes."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join([make_record(None, None, b""), *samples])[-DICTIONARY_BYTES:]


def _write(batches, folder: str, dictionary: bytes):
    """Write one archive with all rows of a task; report its path and number of records."""
    store, root = fs.FileSystem.from_uri(folder)
    path, records, out = f"{root}/{uuid.uuid4().hex}.warc.zst", 0, None
    packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary))
    for batch in batches:
        for row in batch.to_pylist():
            if out is None:
                store.create_dir(root, recursive=True)
                out = store.open_output_stream(path)
                out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
            payload = (row["html"] or "").encode("utf-8", "surrogatepass")
            out.write(packer.compress(make_record(row["page_id"], row["url"], payload, row["refers_to"], row["revisit"])))
            records += 1
    if out is not None:
        out.close()
        yield pa.RecordBatch.from_pylist([{"file": path.rpartition("/")[2], "records": records}])


def _records(stream):
    """Records of an open archive, one at a time."""
    magic, size = struct.unpack("<II", stream.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not begin with a dictionary")
    opener = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(stream.read(size)))
    frame, record = opener.decompressobj(), []
    while data := stream.read(READ_BYTES):
        while data:
            record.append(frame.decompress(data))
            data = b""
            if frame.eof:
                yield b"".join(record)
                data, frame, record = frame.unused_data, opener.decompressobj(), []
    if any(record):
        raise ValueError("the archive ends within a record")


def _read(batches, folder: str, with_payload: bool):
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()), ("payload", pa.binary())])
    store, root = fs.FileSystem.from_uri(folder)
    for batch in batches:
        for row in batch.to_pylist():
            with store.open_input_stream(f"{root}/{row['file']}") as stream:
                rows, size, count = [], 0, 0
                for record in _records(stream):
                    rows.append(parse_record(record))
                    size += len(record)
                    count += 1
                    if not with_payload:
                        rows[-1]["payload"] = None
                    if size > 16 * READ_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                if count != row["records"]:
                    raise ValueError(f"{row['file']} has {count} records instead of {row['records']}")
                yield pa.RecordBatch.from_pylist(rows, schema)


def write_archives(pages: DataFrame, least_bytes: int = 0) -> tuple[str, DataFrame]:
    """Write all rows of ``pages`` (page_id, url, html); return the folder and its table of files.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with
    the largest page_id is the response and the others revisit it; every other
    page is a response. A null payload is empty. Rows that repeat the winning
    page_id are responses too, and a row without page_id revisits unless its
    whole group has none.
    """
    payload = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", "url", "html", F.sha2(payload.cast("binary"), 256).alias("sha256"))
    # The winners of repeated payloads, combined within tasks before they move.
    repeated = (
        keyed.where(F.octet_length(payload) >= least_bytes).groupBy("sha256")
        .agg(F.max("page_id").alias("refers_to"), F.count("*").alias("pages")).where("pages > 1 and refers_to is not null").drop("pages")
    )
    revisit = F.col("refers_to").isNotNull() & ~F.col("refers_to").eqNullSafe(F.col("page_id"))
    rows = keyed.join(repeated, "sha256", "left").select(
        "page_id", "url", "html", "refers_to", revisit.alias("revisit")
    )
    sample = hashed_sample(pages, "page_id", SAMPLE).select("page_id", "url", F.substring(payload, 1, SAMPLE_BYTES).alias("html"))
    dictionary = train_dictionary([make_record(r["page_id"], r["url"], r["html"].encode()) for r in sample.collect()])
    folder = run_dir(pages.sparkSession, "archives")
    uri = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    return uri, stored(rows.mapInArrow(partial(_write, folder=uri, dictionary=dictionary), "file string, records long"), "archive_files")


def read_archives(folder: str, files: DataFrame, with_payload: bool = True) -> DataFrame:
    """All records of the listed archives, checked against their digests."""
    return one_task_each(files, "file").mapInArrow(partial(_read, folder=folder, with_payload=with_payload), _READ_SCHEMA)
