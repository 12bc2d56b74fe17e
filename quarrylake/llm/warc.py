"""WARC archives of web pages: written with an index, read back by byte ranges.

Each task writes one archive of gzip members, a member for each record, and returns where each
record lies. The index is the commit: archives of failed or repeated tasks are never referred to.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote
from uuid import uuid4

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarrylake.llm.storage import scratch_folder, stored

INDEX = "file string, offset long, length long, page_id long, url string, digest string, record_type string"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"
#: Ranges of one archive that a task reads; records at most GAP apart are fetched at once, up to BLOCK.
RANGE, GAP, BLOCK = 64 << 20, 64 << 10, 4 << 20
PRINTABLE = "".join(map(chr, range(33, 127)))


def _record(page_id: str, repeat: int, url: str | None, payload: bytes, digest: str,
            refers_to: str | None, date: str) -> bytes:
    """One record as a gzip member. A revisit holds the response's headers without its payload."""
    name = f"urn:page:{page_id}" + f":{repeat}" * bool(repeat)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{name}>",
             f"WARC-Date: {date}", f"WARC-Target-URI: {quote(url or name, safe=PRINTABLE)}",
             f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(block)}"]
    if refers_to:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def _writer(folder: str, date: str):
    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = fs.FileSystem.from_uri(folder)
        name, offset, last, repeat, archive = f"{uuid4().hex}.warc.gz", 0, None, 0, None
        for frame in frames:
            rows = []
            for page, url, html, first in frame.itertuples(index=False):
                payload = (html or "").encode()
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                repeat = repeat + 1 if last == (page, digest) else 0
                last = (page, digest)
                refers_to = first if first != page or repeat else None
                member = _record(page, repeat, url, payload, digest, refers_to, date)
                archive = archive or store.open_output_stream(f"{path}/{name}", compression=None)
                archive.write(member)
                rows.append((name, offset, len(member), int(page), url, digest,
                             "revisit" if refers_to is not None else "response"))
                offset += len(member)
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in INDEX.split(", ")])
        if archive:
            archive.close()
    return write


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", date: str = "1970-01-01T00:00:00Z",
                   least_bytes: int = 0) -> DataFrame:
    """Write a record for every page under ``folder`` and return the stored index.

    Of pages with equal payloads of at least ``least_bytes`` bytes, that with the smallest id is
    a response and the others are revisits of it. A null payload is an empty one, a null url
    becomes the record's name. An exact repeat of a page is a revisit of itself. Ids are whole
    numbers; pages without an id are left out. ``folder`` must be storage that all executors
    share. An empty table gives an empty index and no archive.
    """
    payload = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("string").alias("page"), F.col(id_col).cast("long").alias("n"),
        F.col(url_col).alias("url"), payload.alias("html"), F.sha1(payload).alias("sha"))
    # the response of each payload is found on digests alone, then joined by page, so that
    # copies of one page, however many, are written by many tasks
    small = rows.select("n", "sha", (F.octet_length("html") >= least_bytes).alias("shared"))
    first = small.where("shared").groupBy("sha").agg(F.min("n").alias("first"))
    roles = small.distinct().join(first, "sha", "left").select("n", "sha", F.coalesce("first", "n").alias("first"))
    index = (rows.join(roles, ["n", "sha"]).repartition("n", "sha").sortWithinPartitions("n", "sha", "url")
             .select("page", "url", "html", F.col("first").cast("string").alias("first"))
             .mapInPandas(_writer(folder, date), INDEX))
    return stored(index, "warc-index")


def _parsed(member: bytes, payload_too: bool) -> tuple:
    """Fields of one record; the digest of a payload that is there must be the one stated."""
    head, _, block = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    field = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(field["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest, refers_to = field["WARC-Payload-Digest"].removeprefix("sha1:"), None
    if field["WARC-Type"] == "revisit":
        refers_to = int(field["WARC-Refers-To"].strip("<>").split(":")[2])
    elif len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged record {field['WARC-Record-ID']}")
    page = int(field["WARC-Record-ID"].strip("<>").split(":")[2])
    row = (page, field["WARC-Target-URI"], field["WARC-Type"], refers_to, size, digest)
    return (*row, payload) if payload_too else row


def _reader(folder: str, payload_too: bool):
    columns = [c.split()[0] for c in RECORD.split(", ")] + ["payload"] * payload_too

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = fs.FileSystem.from_uri(folder)
        for frame in frames:
            near = ((frame.file == frame.file.shift())
                    & (frame.offset - (frame.offset + frame.length).shift() <= GAP))
            block = (frame.offset // BLOCK).ne((frame.offset // BLOCK).shift())
            for _, run in frame.groupby((~near | block).cumsum()):
                start = int(run.offset.iloc[0])
                with store.open_input_file(f"{path}/{run.file.iloc[0]}") as archive:
                    data = archive.read_at(int(run.offset.iloc[-1] + run.length.iloc[-1]) - start, start)
                rows = [_parsed(data[o - start:o - start + n], payload_too) for o, n in zip(run.offset, run.length)]
                out = pd.DataFrame(rows, columns=columns)
                yield out.astype({"refers_to": "Int64"})
    return read


def read_archives(index: DataFrame, folder: str, payload: bool = True) -> DataFrame:
    """The records that rows of the index select, read by sorted and joined byte ranges.

    Returns the record's fields and, if asked for, its ``payload`` as bytes (empty for a
    revisit). A payload that doesn't match its digest fails the read.
    """
    ranges = (index.select("file", "offset", "length")
              .repartition("file", F.expr(f"offset div {RANGE}")).sortWithinPartitions("file", "offset"))
    return ranges.mapInPandas(_reader(folder, payload), RECORD + ", payload binary" * payload)


def archive_folder(spark) -> str:
    """A new folder for archives under the shared checkpoint folder."""
    folder = scratch_folder(spark, "warc")
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    return folder
