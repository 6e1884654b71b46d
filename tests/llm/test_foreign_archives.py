"""Web archives that other programs wrote: record names, digests and kinds of records that this library doesn't write."""

from __future__ import annotations

import gzip
import hashlib

from pyarrow import fs

from keelson.llm.warc import payload_digest, read_archives
from keelson.sources.tables import work_folder


def record(kind: str, name: str, block: bytes, *headers: str) -> bytes:
    lines = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", *headers, f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")


def test_foreign_records_are_read(spark):
    page = b"<p>made up for this test</p>"
    answer = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + page
    sha256 = f"WARC-Payload-Digest: sha256:{hashlib.sha256(page).hexdigest()}"
    archive = [
        record("warcinfo", "urn:uuid:1", b"software: another one\r\n"),
        record("request", "urn:uuid:2", b"GET / HTTP/1.1\r\n\r\n", "WARC-Target-URI: http://a.example/"),
        record("response", "urn:uuid:3", answer, "WARC-Target-URI: http://a.example/"),
        record("response", "urn:uuid:4", answer, sha256),
        record("revisit", "urn:uuid:5", b"HTTP/1.1 200 OK\r\n\r\n", "WARC-Refers-To: <urn:uuid:3>"),
    ]
    folder = work_folder(spark, "foreign")
    names = [f"{i}.warc.gz" for i in range(3)]
    system, root = fs.FileSystem.from_uri(folder)
    system.create_dir(root)
    for name in names:
        with system.open_output_stream(f"{root}/{name}", compression=None) as stream:
            stream.write(b"".join(archive))
    archives = spark.createDataFrame([(x,) for x in names], "archive string")
    found = read_archives(archives, folder)
    rows = [tuple(r) for r in found.orderBy("record_id").collect()]
    digest = payload_digest(page)
    assert rows[::3] == [(None, "http://a.example/", len(page), digest, "response", None, "<urn:uuid:3>"),
                         (None, None, len(page), digest, "response", None, "<urn:uuid:4>"),
                         (None, None, None, None, "revisit", None, "<urn:uuid:5>")]
    assert found.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
