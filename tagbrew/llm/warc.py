"""Web archives with a shared compression dictionary.

An archive is a ``.warc.zst`` file: a skippable frame that holds the Zstandard dictionary, then
one frame per record, compressed with it. Any record can be read alone, and a reader needs
nothing but the file. Equal payloads are stored once; later ones are ``revisit`` records.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from itertools import chain, islice
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagbrew.llm.common import parts, stored

#: Skippable frame that carries a dictionary, by the WARC format's Zstandard rules.
DICTIONARY_MAGIC = 0x184D2A5D
#: Payloads shorter than this are stored again each time.
MIN_REVISIT_BYTES = 100
DICTIONARY_BYTES = 64 * 1024
#: Records of an archive that its dictionary is built from.
SAMPLE_BYTES = 4_000_000
READ_BYTES, READ_RECORDS = 1 << 20, 500
#: The pages carry no date of capture.
DATE = "2000-01-01T00:00:00Z"


def record(row: dict) -> bytes:
    """A response or revisit record; a revisit has the HTTP headers but no body."""
    body = row["body"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    revisit = row["refers_to"] is not None
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{row['page_id']}>",
        "WARC-Target-URI": "".join((row["url"] or "urn:none").split()),
        "WARC-Date": DATE,
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
    }
    if revisit:
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        headers["WARC-Refers-To"] = f"<urn:page:{row['refers_to']}>"
    block = http + (b"" if revisit else body)
    headers |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def train(samples: list[bytes]) -> bytes:
    """A dictionary from records; empty if they are too few or too small to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def read_archive(file: BinaryIO) -> Iterator[bytes]:
    """Every record of an archive, decompressed with the dictionary in its first frame."""
    magic, size = struct.unpack("<II", file.read(8))
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive does not begin with a dictionary")
    words = zstandard.ZstdCompressionDict(file.read(size)) if size else None
    reader = zstandard.ZstdDecompressor(dict_data=words)
    frame, parts = reader.decompressobj(), []
    data = file.read(READ_BYTES)
    while data:
        parts.append(frame.decompress(data))
        data = frame.unused_data
        if frame.eof:
            yield b"".join(parts)
            frame, parts = reader.decompressobj(), []
        data = data or file.read(READ_BYTES)
    if any(parts):
        raise ValueError("the archive ends inside a record")


def _page(urn: str | None) -> int | None:
    return None if urn in (None, "<urn:page:None>") else int(urn[len("<urn:page:"):-1])


def parse(data: bytes) -> dict:
    """The fields of a record and its payload; fails if the payload does not match its digest."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, body = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(x.split(b": ")[1]) for x in http.split(b"\r\n") if x.startswith(b"Content-Length: "))
    revisit = fields["WARC-Type"] == "revisit"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if not revisit and (len(body) != size or hashlib.sha256(body).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {
        "page_id": _page(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"], "payload_bytes": size,
        "payload_digest": digest, "record_type": fields["WARC-Type"], "refers_to": _page(fields.get("WARC-Refers-To")),
        "payload": None if revisit else body,
    }


def _filesystem(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system behind a folder, as tasks reach it; a plain path is a mounted shared one."""
    return pyarrow.fs.FileSystem.from_uri(folder if folder.startswith("file:") or "://" in folder else f"file://{folder}")


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Archive every page below ``folder`` and return the archives' ``path`` and ``records``.

    The payload is the whole HTML in UTF-8 (NULL: empty). Of pages with equal payloads of at
    least ``MIN_REVISIT_BYTES``, the one with the smallest id is stored and the others refer to
    it. Each task writes one archive under a temporary name and renames it when it is complete,
    so a task that runs again replaces its own archive and no reader sees half of one.
    """
    rows = pages.select(
        F.col(page_id).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"),
        F.encode(F.coalesce(html, F.lit("")), "UTF-8").alias("body"),
    ).select("*", F.sha2("body", 256).alias("digest"), F.octet_length("body").cast("long").alias("payload_bytes"))
    shared = stored(
        rows.where(F.col("payload_bytes") >= MIN_REVISIT_BYTES).groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "first")
    )
    linked = rows.join(shared, "digest", "left").select(
        "page_id", "url", "digest", "payload_bytes",
        F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to"),
        F.when(F.col("first").isNull() | F.col("first").eqNullSafe(F.col("page_id")), F.col("body")).alias("body"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record(row) for batch in parts(batches) for row in batch.to_pylist())
        sample, held = [], 0
        for item in records:
            sample.append(item)
            held += len(item)
            if held >= SAMPLE_BYTES:
                break
        if not sample:
            return
        words = train(sample)
        files, root = _filesystem(folder)
        files.create_dir(root, recursive=True)
        task = TaskContext.get()
        path = f"{root}/part-{task.partitionId():05d}.warc.zst"
        unfinished = f"{path}.{task.taskAttemptId()}"
        packer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(words) if words else None)
        count = 0
        with files.open_output_stream(unfinished, compression=None) as out:
            out.write(struct.pack("<II", DICTIONARY_MAGIC, len(words)) + words)
            for item in chain(sample, records):
                out.write(packer.compress(item))
                count += 1
        files.move(unfinished, path)
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{path.rpartition('/')[2]}"], "records": [count]})

    return stored(linked.mapInArrow(run, "path string, records long"))


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of the archives in ``path``: ``page_id``, ``url``, ``payload_bytes``,
    ``payload_digest``, ``record_type``, ``refers_to`` and ``payload`` (NULL for revisits)."""
    schema = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string,"
              " refers_to long, payload binary")
    arrow = pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
        ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                files, name = _filesystem(path)
                with files.open_input_stream(name, compression=None) as file:
                    records = map(parse, read_archive(file))
                    while some := list(islice(records, READ_RECORDS)):
                        yield pa.RecordBatch.from_pylist(some, arrow)

    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(run, schema)
