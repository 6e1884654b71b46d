"""Web archives (WARC): written from pages, and read back record by record."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes after which a task starts its next archive, and bytes read from an archive at once.
ARCHIVE_BYTES, CHUNK = 1 << 30, 1 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class WarcError(ValueError):
    """An archive that breaks the format, or a record whose content does not fit its digest."""


def payload_digest(payload: bytes) -> str:
    """SHA-1 of a payload in upper-case base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def fits(digest: str | None, data: bytes) -> bool:
    """Whether data has the digest that a header states, in base32 or hexadecimal; a missing one or an unknown method always fits."""
    method, _, value = (digest or "").partition(":")
    if method.lower() not in hashlib.algorithms_guaranteed or method.lower().startswith("shake"):
        return True
    found = hashlib.new(method.lower(), data).digest()
    return value.lower() == found.hex() or value.upper().rstrip("=") == base64.b32encode(found).decode().rstrip("=")


def warc_record(page_id: int, url: str | None, payload: bytes, first_id: int | None = None) -> bytes:
    """One record as a gzip member of its own: the page, or a reference to the page with the same payload.

    A reference keeps the HTTP header of the full payload, its length and digest included.
    """
    revisit = first_id is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    target = "".join((url or "about:blank").split())
    header = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>",
              f"WARC-Target-URI: {target}", "WARC-Date: 1970-01-01T00:00:00Z",
              "Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
              f"WARC-Block-Digest: sha1:{payload_digest(block)}", f"Content-Length: {len(block)}"]
    if revisit:
        header[2:2] = [f"WARC-Refers-To: <urn:page:{first_id}>", f"WARC-Profile: {_PROFILE}"]
    compressor = zlib.compressobj(6, zlib.DEFLATED, zlib.MAX_WBITS | 16)
    record = "\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    return compressor.compress(record) + compressor.flush()


def _members(stream: BinaryIO) -> Iterator[bytes]:
    """The content of each gzip member, in chunks; an empty chunk ends a member."""
    pending = b""
    while pending or (pending := stream.read(CHUNK)):
        member = zlib.decompressobj(zlib.MAX_WBITS | 16)
        while not member.eof:
            if not pending and not (pending := stream.read(CHUNK)):
                raise WarcError("an archive ends inside a record")
            try:
                content = member.decompress(pending, CHUNK)
            except zlib.error as error:
                raise WarcError(f"a record is not gzip: {error}") from error
            pending = member.unused_data if member.eof else member.unconsumed_tail
            if content:
                yield content
        yield b""


def _header(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC header, HTTP header and payload of each record, in order.

    Reads the archive once, in chunks, and holds one record at a time. A record must lie in
    one gzip member, be as long as its header says and fit its digests.
    """
    parts: list[bytes] = []
    for chunk in _members(stream):
        if chunk:
            parts.append(chunk)
            continue
        content, parts = b"".join(parts), []
        start = content.find(b"\r\n\r\n") + 4
        if start < 4 or not content.startswith(b"WARC/"):
            raise WarcError("a record has no header")
        header = _header(content[: start - 4])
        end = start + int(header["content-length"])
        if content[end:] != b"\r\n\r\n":
            raise WarcError(f"{header.get('warc-record-id')} is not as long as its header says")
        block = content[start:end]
        if not fits(header.get("warc-block-digest"), block):
            raise WarcError(f"{header.get('warc-record-id')} does not fit its block digest")
        http, _, payload = block.partition(b"\r\n\r\n")
        if header["warc-type"] == "response" and not fits(header.get("warc-payload-digest"), payload):
            raise WarcError(f"{header.get('warc-record-id')} does not fit its payload digest")
        yield header, _header(http), payload


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write `page_id, url, html` as gzipped archives below `folder`; returns the paths of the archives.

    `folder` is a path or URI that all executors reach. Of pages with the same payload (html
    in UTF-8, null as empty) the one with the smallest page_id is written in full; others of
    at least `least_revisit_bytes` refer to it. Repeated rows of that page are each written
    in full. A null page_id is written as -1. Archives of tasks that failed or ran twice
    stay unlisted.
    """
    pages = pages.select(F.coalesce(F.col("page_id").cast("long"), F.lit(-1)).alias("page_id"), F.col("url").cast("string"),
                         F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.unhex(F.sha1(F.encode("html", "utf-8"))))
    firsts = (pages.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
              .filter("n > 1").drop("n"))
    pages = pages.join(firsts, "digest", "left").drop("digest")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        stream, paths = None, []
        try:
            for batch in batches:
                for page in batch.itertuples():
                    if stream is None:
                        paths.append(f"{uuid.uuid4().hex}.warc.gz")
                        stream = system.open_output_stream(f"{root}/{paths[-1]}", compression=None)
                    payload = page.html.encode("utf-8", "surrogatepass")
                    revisit = len(payload) >= least_revisit_bytes and not pd.isna(page.first_id) and page.first_id != page.page_id
                    stream.write(warc_record(page.page_id, page.url, payload, int(page.first_id) if revisit else None))
                    if stream.tell() >= archive_bytes:
                        stream.close()
                        stream = None
        finally:
            if stream is not None:
                stream.close()
        yield pd.DataFrame({"archive": paths}, dtype=str)

    return pages.mapInPandas(write, "archive string")


def read_archives(archives: DataFrame, folder: str, with_payload: bool = False) -> DataFrame:
    """The responses and revisits of the listed archives below `folder`, each archive read by one task from front to back.

    Returns `page_id, url, payload_bytes, payload_digest, record_type, refers_to, record_id` and, on
    request, `payload`. For a reference, length and digest are those of the full payload, and the
    length is null if its header lacks it. Archives may come from elsewhere: other kinds of
    records are checked and left out, records that `write_archives` didn't name have a null `page_id`, and
    a missing digest, or one by another method than SHA-1, is replaced where the payload is there.
    A broken archive raises `WarcError`. Archives are dealt out to as many tasks as the session has shuffle partitions.
    """
    def number(uri: str | None) -> int | None:
        found = re.fullmatch("<?urn:page:(-?[0-9]+)>?", uri or "")
        return int(found[1]) if found else None

    columns = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "record_id"] + ["payload"] * with_payload

    def rows(paths: Iterable[str]) -> Iterator[tuple]:
        system, root = fs.FileSystem.from_uri(folder)
        for path in paths:
            with system.open_input_stream(f"{root}/{path}", compression=None) as stream:
                for header, http, payload in read_records(stream):
                    kind, name = header["warc-type"], header.get("warc-record-id")
                    if kind not in ("response", "revisit"):
                        continue
                    method, _, digest = header.get("warc-payload-digest", "").partition(":")
                    length = http.get("content-length", "")
                    if kind == "response":
                        length, digest = len(payload), digest if method == "sha1" and len(digest) == 32 else payload_digest(payload)
                    yield (number(name), header.get("warc-target-uri"), int(length) if str(length).isdigit() else None, digest or None, kind,
                           number(header.get("warc-refers-to")), name, payload)[: len(columns)]

    whole = {"page_id": "Int64", "payload_bytes": "Int64", "refers_to": "Int64"}

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        batch, size = [], 0
        for row in (row for paths in batches for row in rows(paths["archive"])):
            batch.append(row)
            size += 200 + (len(row[-1]) if with_payload else 0)
            if size >= CHUNK:
                yield pd.DataFrame(batch, columns=columns).astype(whole)
                batch, size = [], 0
        yield pd.DataFrame(batch, columns=columns).astype(whole)

    schema = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, record_id string"
              + ", payload binary" * with_payload)
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return archives.repartition(tasks, "archive").mapInPandas(read, schema)
