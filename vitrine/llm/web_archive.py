"""Web pages as WARC archives, written and read in chunks, so no task needs room for a whole record.

Pages become rows of (page, chunk number, bytes) before they reach the writer,
and archives are read back into such rows. Every chunk read carries the number
of payload bytes so far and the SHA-1 of the payload so far; on the last chunk
of a record these are the record's own, and they are compared with its header.

Pages with equal payloads are stored once: the one with the smallest page_id is
a ``response`` record, the others are ``revisit`` records that refer to it.
Payloads under ``min_bytes`` are always stored.

A null html is an empty payload and a null url an empty target. Rows that
repeat a page with the same payload each give a record of the same type. An
archive is one gzip member per record, as WARC tools expect, and belongs to
the result only if the table of archives lists it; files of lost or repeated
attempts are never read.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.corpus import locate
from vitrine.session import join_path, materialize

CHUNK = 1 << 20
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def payload_rows(pages: DataFrame, min_bytes: int = 0, chunk: int = CHUNK) -> DataFrame:
    """(page_id, url, refers_to, sha1, payload_bytes, chunk_no, data): a page's payload chunk by chunk.

    A page whose payload an earlier page has carries ``refers_to`` and one empty chunk.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    sha1 = F.unhex(F.sha1(payload))
    digests = materialize(pages.select(F.col("page_id").alias("_page"), sha1.alias("_sha1"),
                                       F.octet_length(payload).alias("_size")), "payload-digests")
    large = digests.where(F.col("_size") >= min_bytes)
    first = large.groupBy("_sha1").agg(F.min("_page").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = (large.join(first, "_sha1").where("_page <> refers_to")
                .select("_page", "_sha1", "refers_to").distinct())
    rows = pages.select("page_id", "url", payload.alias("payload"), sha1.alias("sha1"))
    rows = rows.join(revisits, (F.col("page_id") == F.col("_page")) & (F.col("sha1") == F.col("_sha1")), "left")
    size = F.octet_length("payload")
    stored = F.when(F.col("refers_to").isNull(), size).otherwise(0)
    last = F.greatest(F.ceil(stored / chunk), F.lit(1)) - 1
    cut = F.when(F.col("refers_to").isNull(), F.substring("payload", (F.col("chunk_no") * chunk + 1).cast("int"),
                                                          F.lit(chunk))).otherwise(F.lit(b""))
    return (rows.select("page_id", "url", "refers_to", "sha1", size.cast("long").alias("payload_bytes"), "payload",
                        F.explode(F.sequence(F.lit(0).cast("long"), last.cast("long"))).alias("chunk_no"))
            .select("page_id", "url", "refers_to", "sha1", "payload_bytes", "chunk_no", cut.alias("data")))


def record_head(page: int, url: str, refers_to: int | None, sha1: bytes, size: int) -> bytes:
    """The WARC header of a page's record, and the HTTP header its content begins with."""
    fields = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
              f"WARC-Record-ID: <urn:page:{page}>", f"WARC-Target-URI: {' '.join(url.split())}",
              "WARC-Date: 1970-01-01T00:00:00Z",  # the pages don't say when they were fetched
              f"WARC-Payload-Digest: sha1:{base64.b32encode(sha1).decode()}",
              "Content-Type: application/http; msgtype=response"]
    if refers_to is not None:
        fields += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                   f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Payload-Length: {size}"]
    stored = size if refers_to is None else 0
    return "\r\n".join([*fields, f"Content-Length: {len(HTTP) + stored}", "", ""]).encode() + HTTP


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, chunk: int = CHUNK, level: int = 3) -> DataFrame:
    """Write one archive per task under ``folder``; returns the table of archives (file, n_records)."""
    data = join_path(folder, "archives")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, out, member, records = f"{uuid.uuid4().hex}.warc.gz", None, None, 0
        for batch in batches:
            for page, url, refers_to, sha1, size, number, part in zip(*(column for column in batch.columns)):
                if out is None:
                    system, path = locate(data)
                    system.create_dir(path, recursive=True)
                    out = system.open_output_stream(f"{path}/{name}")
                if number.as_py() == 0:
                    if member is not None:
                        out.write(member.compress(b"\r\n\r\n") + member.flush())
                    member, records = zlib.compressobj(level, wbits=31), records + 1
                    out.write(member.compress(record_head(page.as_py(), url.as_py() or "", refers_to.as_py(),
                                                          sha1.as_py(), size.as_py())))
                out.write(member.compress(part.as_buffer()))
        if out is not None:
            out.write(member.compress(b"\r\n\r\n") + member.flush())
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([records])], names=["file", "n_records"])

    # a page's chunks leave the join and the explode in order and in one task
    payload_rows(pages, min_bytes, chunk).mapInArrow(write, "file string, n_records long") \
        .write.parquet(join_path(folder, "files"))
    return pages.sparkSession.read.schema("file string, n_records long").parquet(join_path(folder, "files"))


class _Stream:
    """The unpacked bytes of an archive, member after member, a piece at a time."""

    def __init__(self, source, piece: int):
        self.source, self.piece = source, piece
        self.member, self.packed, self.ready = zlib.decompressobj(wbits=31), b"", b""

    def more(self) -> bool:
        while True:
            if not self.packed:
                self.packed = self.source.read(self.piece)
            if self.member.eof:
                self.packed = self.packed or self.source.read(self.piece)
                if not self.packed:
                    return False
                self.member = zlib.decompressobj(wbits=31)
            elif not self.packed:
                raise ValueError("the archive ends within a record")
            new = self.member.decompress(self.packed, self.piece)
            self.packed = self.member.unconsumed_tail or self.member.unused_data
            if new:
                self.ready += new
                return True

    def until(self, mark: bytes) -> bytes | None:
        """Everything up to and without ``mark``, which is passed over; null at the end of the archive."""
        while mark not in self.ready:
            if not self.more():
                if self.ready:
                    raise ValueError("the archive ends within a record")
                return None
        found, _, self.ready = self.ready.partition(mark)
        return found

    def take(self, size: int) -> bytes:
        while len(self.ready) < size:
            if not self.more():
                raise ValueError("the archive ends within a record")
        found, self.ready = self.ready[:size], self.ready[size:]
        return found


def archive_chunks(source, chunk: int = CHUNK) -> Iterator[dict]:
    """Rows of one archive, in the order of its records."""
    stream = _Stream(source, chunk)
    while (head := stream.until(b"\r\n\r\n")) is not None:
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        http = stream.until(b"\r\n\r\n")
        left = int(fields["Content-Length"]) - len(http) - 4
        referred = fields.get("WARC-Refers-To")
        row = {"page_id": int(fields["WARC-Record-ID"][10:-1]), "record_type": fields["WARC-Type"],
               "refers_to": int(referred[10:-1]) if referred else None}
        stated, digest, size, number = fields["WARC-Payload-Digest"].removeprefix("sha1:"), hashlib.sha1(), 0, 0
        while left or not number:
            data = stream.take(min(chunk, left))
            digest.update(data)
            size, left, number = size + len(data), left - len(data), number + 1
            so_far = base64.b32encode(digest.digest()).decode()
            if referred:  # the payload is in the record referred to
                so_far, size = stated, int(fields["WARC-Payload-Length"])
            elif not left and so_far != stated:
                raise ValueError(f"the payload of page {row['page_id']} doesn't match its digest")
            yield row | {"chunk_no": number - 1, "data": data, "payload_bytes": size, "payload_digest": so_far,
                         "is_last": not left}
        if stream.take(4) != b"\r\n\r\n":
            raise ValueError("a record is longer than it says")


CHUNKS = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                    ("chunk_no", pa.int64()), ("data", pa.binary()), ("payload_bytes", pa.int64()),
                    ("payload_digest", pa.string()), ("is_last", pa.bool_())])


def read_archives(archives: DataFrame, folder: str, chunk: int = CHUNK, batch_bytes: int = 8 << 20) -> DataFrame:
    """The chunked record table of the listed archives.

    Columns: page_id, record_type, refers_to, chunk_no, data, and payload_bytes and payload_digest
    (SHA-1 in base32) of the payload up to this chunk; is_last marks a record's last chunk.
    """
    data = join_path(folder, "archives")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = locate(data)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with system.open_input_stream(f"{path}/{name}") as source:
                    rows, size = [], 0
                    for row in archive_chunks(source, chunk):
                        rows.append(row)
                        size += len(row["data"]) + 200
                        if size >= batch_bytes:
                            yield pa.RecordBatch.from_pylist(rows, CHUNKS)
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, CHUNKS)

    parts = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return archives.select("file").repartition(parts).mapInArrow(
        read, "page_id long, record_type string, refers_to long, chunk_no long, data binary, payload_bytes long, "
              "payload_digest string, is_last boolean")
