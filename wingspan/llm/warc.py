"""WARC archives: write, normalise and read.

Crawlers often leave an archive as one gzip stream, which can only be read
from its start. The normaliser inflates such a stream once, rewrites every
record as a gzip member of its own and writes an index beside the archive, so
that any record can then be read by its offset.

Every task writes files under names of its own and reports them in its output
rows. A task that is run again writes new files, and only those that the
finished run reports are ever read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wingspan.llm.frames import stored

INDEX = "archive string, offset long, length long, record_id string, record_type string"
RECORD = "record_id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string"
NO_DATE = "1970-01-01T00:00:00Z"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def with_originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``first_id``: the smallest id with the same payload, for payloads of ``min_bytes`` or more."""
    keyed = pages.withColumn("sha", F.sha1("payload"))
    # Counted before the shuffle, so a payload that a third of all pages share stays cheap.
    firsts = keyed.where(F.length("payload") >= min_bytes).groupBy("sha").agg(F.min("id").alias("first_id"))
    return keyed.join(firsts, "sha", "left").drop("sha")


def render(id, url: str | None, payload: bytes, refers_to, date: str) -> bytes:
    """One WARC record; a revisit carries the HTTP header of its payload only."""
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            b"Content-Length: %d\r\n\r\n" % len(payload))
    revisit = refers_to is not None
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{id}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest(payload)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\r\n]+", " ", url))
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def records(stream) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """The records of an inflated stream: header fields, block, and the whole record's bytes."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a WARC record was expected, found {line[:40]!r}")
        raw, fields = [line], {}
        while (line := stream.readline()).strip():
            raw.append(line)
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        size = int(fields["content-length"])
        block = stream.read(size)
        if len(block) != size:
            raise ValueError(f"record {fields.get('warc-record-id')} ends early")
        yield fields, block, b"".join(raw) + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: str = NO_DATE, level: int = 4) -> DataFrame:
    """Write ``pages`` (id, url, payload, first_id) as one gzip stream per partition.

    Returns one row per file written, with its number of records.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        out, n, name = None, 0, f"{root}/crawl-{uuid.uuid4().hex}.warc.gz"
        for batch in batches:
            if out is None:
                store.create_dir(root)
                out, packer = store.open_output_stream(name, compression=None), zlib.compressobj(level, wbits=31)
            for id, url, payload, first in zip(batch["id"], batch["url"], batch["payload"], batch["first_id"]):
                refers_to = first if first is not None and first != id else None
                out.write(packer.compress(render(id, url, payload, refers_to, date)))
                n += 1
        if out is not None:
            out.write(packer.flush())
            out.close()
            yield pd.DataFrame({"archive": [name], "n_records": [n]})

    text = pages.select(F.col("id").cast("string").alias("id"), "url", "payload",
                        F.col("first_id").cast("string").alias("first_id"))
    return text.mapInPandas(write, "archive string, n_records long")


def normalise(archives: DataFrame, folder: str, level: int = 6) -> DataFrame:
    """Rewrite each archive of column ``archive`` with one gzip member per record.

    Writes ``<name>.warc.gz`` and beside it the index ``<name>.idx`` with one
    JSON line per record, and returns the index rows. An archive is read as a
    stream, so memory holds one record at a time.
    """
    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        names = [c.split()[0] for c in INDEX.split(", ")]
        for source in (a for batch in batches for a in batch["archive"]):
            store.create_dir(root)
            base = f"{root}/pages-{uuid.uuid4().hex}"
            offset, rows = 0, []
            with (gzip.open(store.open_input_stream(source, compression=None)) as stream,
                  store.open_output_stream(f"{base}.warc.gz", compression=None) as out,
                  store.open_output_stream(f"{base}.idx", compression=None) as index):
                for fields, _, raw in records(io.BufferedReader(stream, 1 << 20)):
                    member = gzip.compress(raw, level, mtime=0)
                    out.write(member)
                    row = (f"{base}.warc.gz", offset, len(member), fields["warc-record-id"], fields["warc-type"])
                    index.write(json.dumps(dict(zip(names, row))).encode() + b"\n")
                    rows.append(row)
                    offset += len(member)
                    if len(rows) == 10_000:
                        yield pd.DataFrame(rows, columns=names)
                        rows = []
            yield pd.DataFrame(rows, columns=names)

    return archives.repartition(max(1, archives.count())).mapInPandas(rewrite, INDEX)  # each archive is a sequential read


def page_id(urn: str | None) -> str | None:
    return urn.strip("<>").removeprefix("urn:page:") if urn else None


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the indexed records, checking each payload against its digest.

    A revisit reports the size and digest of the payload that it repeats.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = fs.FileSystem.from_uri(folder)
        file, opened = None, None
        for batch in batches:
            rows = []
            for archive, offset, length in zip(batch["archive"], batch["offset"], batch["length"]):
                if archive != opened:
                    if file is not None:
                        file.close()
                    file, opened = store.open_input_file(archive), archive
                file.seek(offset)
                fields, block, _ = next(records(io.BytesIO(gzip.decompress(file.read(length)))))
                http, _, payload = block.partition(b"\r\n\r\n")
                said = fields["warc-payload-digest"].removeprefix("sha1:")
                size = int(re.search(rb"(?i)content-length: *(\d+)", http)[1])
                if fields["warc-type"] == "response" and (digest(payload), len(payload)) != (said, size):
                    raise ValueError(f"{archive} at {offset}: the payload does not match its digest")
                rows.append((page_id(fields["warc-record-id"]), fields.get("warc-target-uri"), fields["warc-type"],
                             page_id(fields.get("warc-refers-to")), size, said))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in RECORD.split(", ")])
        if file is not None:
            file.close()

    archives = max(1, index.select("archive").distinct().count())
    return index.repartition(archives, "archive").sortWithinPartitions("archive", "offset").mapInPandas(read, RECORD)


def archive_pages(pages: DataFrame, folder: str, id: str, url: str, html: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Archive ``pages``, normalise the archives and return their index.

    A null page is an empty payload. Of equal payloads the one with the
    smallest id is stored as a response and the others as revisits of it; rows
    that repeat that id too are responses again.
    """
    payloads = pages.select(F.col(id).alias("id"), F.col(url).cast("string").alias("url"),
                            F.coalesce(F.col(html).cast("binary"), F.lit(b"")).alias("payload"))
    written = stored(write_archives(with_originals(payloads, min_revisit_bytes), f"{folder}/crawl"), "written")
    return stored(normalise(written, f"{folder}/normal"), "index")
