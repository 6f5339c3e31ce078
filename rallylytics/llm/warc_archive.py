"""Write web pages to WARC archives and read them back, one gzip member per record."""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylytics.llm.common import bound_batches, open_folder, stored

READ_BYTES = 1 << 20
RECORDS = "page_id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"


def record(page_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One gzip member: a response with its payload, or a revisit with the HTTP header alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def members(file: BinaryIO) -> Iterator[bytes]:
    """The content of each gzip member of a file, read in small blocks."""
    raw = file.read(READ_BYTES)
    while raw:
        unpacker, content = zlib.decompressobj(31), []
        while not unpacker.eof:
            if not raw:
                raise ValueError("archive ends within a record")
            content.append(unpacker.decompress(raw))
            raw = unpacker.unused_data or file.read(READ_BYTES)
        yield b"".join(content)


def parse_record(content: bytes) -> dict:
    """The fields of one record; raises ValueError when its frame or a digest is wrong."""
    head, found, rest = content.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = {k.lower(): v for k, v in (line.split(": ", 1) for line in lines)}
    size = int(fields.get("content-length", -1))
    block = rest[:size]
    if not found or not version.startswith("WARC/") or len(block) != size or rest[size:] != b"\r\n\r\n":
        raise ValueError("record is not framed by its content length")
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = fields["warc-payload-digest"].removeprefix("sha256:")
    revisit = fields["warc-type"] == "revisit"
    if fields["warc-block-digest"] != f"sha256:{hashlib.sha256(block).hexdigest()}" or (
            not revisit and hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"digest of {fields['warc-record-id']} does not match")
    page = lambda name: fields[name][len("<urn:page:"):-1] if name in fields else None
    return {"page_id": page("warc-record-id") or None, "url": fields["warc-target-uri"], "record_type": fields["warc-type"],
            "refers_to": page("warc-refers-to"), "payload_digest": digest, "payload": None if revisit else payload,
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1])}


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    least_bytes: int = 100, roll_bytes: int = 1 << 30,
) -> DataFrame:
    """Archive every page below ``folder`` (shared storage); returns ``path, records`` of the files.

    Among pages of equal content of ``least_bytes`` or more, the one with the smallest
    id is stored and the others refer to it. A null page is an empty one. A task that
    runs again writes a file of a new name; only files in the returned table count.
    Files are closed once they pass ``roll_bytes``.
    """
    bound_batches(pages.sparkSession)
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), html.alias("html"),
                        F.sha2(html, 256).alias("digest"))
    copies = (rows.where(F.octet_length("html") >= least_bytes).groupBy("digest")
              .agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    rows = rows.join(copies, "digest", "left").select(
        F.coalesce(F.col("id").cast("string"), F.lit("")).alias("id"), "url", "html", "digest",
        F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first")).cast("string").alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = open_folder(folder)
        store.create_dir(path)
        file, name, n = None, "", 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                if file is None:
                    name, n = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    file = store.open_output_stream(f"{path}/{name}", compression=None)
                file.write(record(row.id, row.url, row.html.encode("utf-8", "surrogatepass"), row.digest, row.refers_to, date))
                n += 1
                if file.tell() >= roll_bytes:
                    file.close()
                    file = None
                    yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [n]})
        if file is not None:
            file.close()
            yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [n]})

    return stored(rows.mapInPandas(write, "path string, records long"), "archives")


def read_archives(files: DataFrame, with_payload: bool = True, batch_bytes: int = 16 << 20) -> DataFrame:
    """The records of the archives in ``files.path``: RECORDS, revisits without payload.

    Each file is read once from front to back, a block at a time, by a task of its own; every
    record's frame and digests are checked, and a damaged archive fails the job. An empty id is
    null again. No archives give no records.
    """
    schema = RECORDS if with_payload else RECORDS.rpartition(",")[0]
    names = [part.split()[0] for part in schema.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for batch in batches for p in batch["path"]):
            store, name = open_folder(path)
            with store.open_input_stream(name, compression=None) as file:
                rows, held = [], 0
                for content in members(file):
                    rows.append(parse_record(content))
                    held += len(content) if with_payload else 400
                    if not with_payload:
                        rows[-1]["payload"] = None
                    if held >= batch_bytes:
                        yield pd.DataFrame(rows, columns=names)
                        rows, held = [], 0
                yield pd.DataFrame(rows, columns=names)

    # With a number of partitions, adaptive execution doesn't merge these few small rows into one task.
    return files.select("path").repartition(max(1, files.count())).mapInPandas(read, schema)
