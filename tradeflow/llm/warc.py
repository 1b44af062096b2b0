"""Web archives: writing pages, normalising whole-file gzip streams, and reading records through an index.

Many archives are one gzip stream from end to end, so a record can only be reached by inflating all before it.
``normalise`` inflates such a file once and writes every record as a gzip member of its own, with a sidecar index of
offsets beside it; from then on any record is one seek away. Payloads are copied in pieces, so neither long
files nor long records are held in memory. Files are reached through pyarrow, in a folder that all
executors share.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.storage import materialised, run_folder

PIECE = 1 << 20
#: Bytes of payload after which a new archive is begun.
ARCHIVE = 256 << 20
#: Parts into which the pages of one payload are dealt for the search of their response.
SALTS = 16
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"
INDEX = "path string, offset long, length long, record_id string"


def _opened(folder: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(folder)


def _record(page: dict) -> tuple[bytes, bytes]:
    """Headers and block of the record of one page."""
    payload = (page["html"] or "").encode()
    revisit = page["refers_to"] is not None

    def name(page_id: int | None) -> str:
        return f"<urn:page:{'' if page_id is None else page_id}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": name(page["page_id"]),
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page["url"] or ""),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(page["digest"])).decode(),
        "WARC-Refers-To": name(page["refers_to"]) if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode(), block


def with_responses(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Adds the SHA-1 of each payload and ``refers_to``, the page that holds the same payload (null: itself).

    Among equal payloads of at least ``least_bytes`` bytes the largest page_id holds it. Rows that repeat that page
    hold it too. Pages without an id refer to it like others.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", "html", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("_bytes"))
    shared = (pages.filter(F.col("_bytes") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("_holder"), F.count("*").alias("n"))
              .filter("n > 1 and _holder is not null")
              .select("digest", "_holder", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt")))
    return (pages.withColumn("_salt", F.pmod(F.xxhash64("page_id"), F.lit(SALTS)).cast("int"))
            .join(shared, ["digest", "_salt"], "left")
            .withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("_holder")), F.col("_holder")))
            .select("page_id", "url", "html", "digest", "refers_to"))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes pages (see ``with_responses``) to archives of one gzip stream each; returns their ``path``."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _opened(folder)
        files.create_dir(path)
        out, written = None, 0
        for batch in batches:
            for row in range(batch.num_rows):
                headers, block = _record({c: batch.column(c)[row].as_py() for c in batch.schema.names})
                if out is None:
                    name = f"{path}/{uuid.uuid4().hex}.warc.gz"
                    raw = files.open_output_stream(name, compression=None)
                    out, written = gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=2, mtime=0), 0
                for part in (headers, block, b"\r\n\r\n"):
                    out.write(part)
                written += len(block)
                if written >= ARCHIVE:
                    out.close()
                    raw.close()
                    out = None
                    yield pa.RecordBatch.from_arrays([pa.array([name])], ["path"])
        if out is not None:
            out.close()
            raw.close()
            yield pa.RecordBatch.from_arrays([pa.array([name])], ["path"])
    return pages.mapInArrow(write, "path string")


def _headers(stream: BinaryIO) -> tuple[bytes, dict[str, str]]:
    """The raw header lines of the next record and its fields; nothing at the end of the stream."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    raw, fields = line, {}
    while line and (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        raw += line
        key, _, value = line.decode("utf-8", "replace").partition(":")
        fields[key.strip().lower()] = value.strip()
    return (raw + b"\r\n" if raw else b""), fields


def _pieces(stream: BinaryIO, n: int) -> Iterator[bytes]:
    while n:
        part = stream.read(min(n, PIECE))
        if not part:
            raise EOFError(f"the archive ends {n} bytes before its record does")
        n -= len(part)
        yield part


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrites archives (``path``; one gzip stream or several) with a gzip member per record.

    Each new archive in ``folder`` has a sidecar ``.idx`` with a line of offset, length and record id per record.
    Returns the same as rows. A task that is repeated writes new files, and only those that are returned count.
    """
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, target = _opened(folder)
        files.create_dir(target)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                name, rows = f"{target}/{uuid.uuid4().hex}.warc.gz", []
                with files.open_input_stream(path, compression=None) as raw, files.open_output_stream(name, compression=None) as out:
                    stream = io.BufferedReader(gzip.GzipFile(fileobj=raw), PIECE)
                    while (found := _headers(stream))[0]:
                        head, fields = found
                        start, member = out.tell(), zlib.compressobj(5, zlib.DEFLATED, 31)
                        out.write(member.compress(head))
                        for part in _pieces(stream, int(fields.get("content-length", 0))):
                            out.write(member.compress(part))
                        out.write(member.compress(b"\r\n\r\n") + member.flush())
                        rows.append((start, out.tell() - start, fields.get("warc-record-id", "")))
                with files.open_output_stream(f"{name}.idx", compression=None) as index:
                    index.write("".join(f"{a}\t{n}\t{i}\n" for a, n, i in rows).encode())
                columns = list(zip(*rows, strict=True)) or [[], [], []]
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(rows), pa.string()), pa.array(columns[0], pa.int64()),
                                                  pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string())],
                                                 ["path", "offset", "length", "record_id"])
    # With a number given, adaptive execution does not put the short rows into one task: each stands for a large archive.
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return archives.repartition(tasks, "path").mapInArrow(rewrite, INDEX)


def _page(name: str | None) -> int | None:
    digits = re.search(r"page:(-?\d+)", name or "")
    return int(digits[1]) if digits else None


def _read(member: BinaryIO) -> tuple:
    """What a record says of its page. The payload of a response is measured and hashed, not believed."""
    _, fields = _headers(member)
    _, http = _headers(member)
    length, digest = int(http.get("content-length", 0)), fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if fields["warc-type"] == "response":
        length, sha1 = 0, hashlib.sha1()
        while part := member.read(PIECE):
            length += len(part)
            sha1.update(part)
        digest = base64.b32encode(sha1.digest()).decode()
    return (_page(fields["warc-record-id"]), length, digest, fields["warc-type"], _page(fields.get("warc-refers-to")),
            fields.get("warc-target-uri"))


class _Block(io.RawIOBase):
    """The header and block of one record, without what follows."""

    def __init__(self, stream: BinaryIO):
        head, fields = _headers(stream)
        self._stream, self._head, self._left = stream, io.BytesIO(head), int(fields.get("content-length", 0))

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        part = self._head.read(len(buffer))
        if not part and self._left:
            part = self._stream.read(min(self._left, len(buffer)))
            self._left -= len(part)
        buffer[:len(part)] = part
        return len(part)


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Reads indexed records, each at its own offset, and returns what they hold (see RECORDS)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = _opened(folder)
        path, source = None, None
        for batch in batches:
            rows = []
            for name, offset, length in zip(*(batch.column(c).to_pylist() for c in ("path", "offset", "length")), strict=True):
                if name != path:
                    path, source = name, files.open_input_file(name)
                source.seek(offset)
                member = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(source.read(length))))
                rows.append(_read(io.BufferedReader(_Block(member), PIECE)))
            columns = list(zip(*rows, strict=True)) or [[]] * 6
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"])
    return index.sortWithinPartitions("path", "offset").mapInArrow(read, RECORDS)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all pages of a folder below the shared checkpoint folder, normalises the archives and reads them back.

    The first, unindexed archives are removed once the new ones are complete.
    """
    run = run_folder(spark, "archives")
    whole = materialised(write_archives(with_responses(spark.read.parquet(f"{folder}/pages.parquet")), f"{run}/whole"))
    index = materialised(normalise(whole, f"{run}/records"))
    files, path = _opened(f"{run}/whole")
    if files.get_file_info(path).type == pafs.FileType.Directory:
        files.delete_dir(path)
    return read_records(index, run)
