"""Web archives with a two-level capture index.

Pages are written as WARC files of separately compressed records. The index
sorts captures by their URL with the host reversed, so that a site's pages lie
together, and packs them into compressed blocks; each index file ends with a
sparse directory of its blocks. A lookup finds the file, then the block by
binary search, and reads only byte ranges.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.llm.scratch import Scratch

#: Captures in an index block, and compression of records and blocks.
BLOCK_LINES, LEVEL = 1000, 4
_END = b"\r\n\r\n"
_DATE = "1970-01-01T00:00:00Z"
PLACE = "key string, page_id long, file string, offset long, length long"


def url_key(url: str | None) -> str:
    """The URL with its host reversed: ``http://www.example.com/a`` gives ``com,example,www)/a``. Empty for null."""
    if not url:
        return ""
    try:
        parts = urlsplit(url.strip())
        host = parts.hostname or ""
    except ValueError:  # such as an unclosed bracket in the host
        return url
    if not host:
        return url
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{'?' + parts.query if parts.query else ''}"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base 32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload, usedforsecurity=False).digest()).decode()


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


class Record(NamedTuple):
    """A record as read back; a revisit has no payload, but its size and digest."""

    page_id: int | None
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def pack_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One compressed record: the page, or a revisit of another record with the same payload."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode() + _END
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": _DATE,
        "WARC-Target-URI": re.sub(r"\s", "", url or ""),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is None:
        block += payload
    else:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = _record_id(refers_to)
    fields["Content-Length"] = str(len(block))
    head = "WARC/1.1\r\n" + "\r\n".join(f"{k}: {v}" for k, v in fields.items())
    return gzip.compress(head.encode() + _END + block + _END, LEVEL, mtime=0)


def unpack_record(data: bytes) -> Record:
    """Read one compressed record and hold a payload against its digest."""
    head, _, rest = gzip.decompress(data).partition(_END)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(_END)
    size = int(re.search(rb"Content-Length: ([0-9]+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    kind = fields["WARC-Type"]
    if kind == "response" and payload_digest(payload) != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")

    def page(name: str) -> int | None:
        number = fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    found = payload if kind == "response" else None
    return Record(page("WARC-Record-ID"), kind, page("WARC-Refers-To"), size, digest, found)


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI or local path; executors write to it themselves."""
    return fs.FileSystem.from_uri(folder if ":/" in folder else f"file://{folder}")


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write pages (page_id, url, html) to WARC files in the folder; returns where each record lies.

    Of pages with equal payloads of at least `least_bytes`, that with the
    smallest page_id is stored and the others refer to it. A null html is an
    empty payload. Materialise the result once: reading it again would write the
    archives again. A task that is repeated writes a file of its own, and only
    the files named in the result count.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"))
    digests = pages.where(F.octet_length("payload") >= least_bytes).select("page_id", F.sha1("payload").alias("digest"))
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
    with Scratch(pages.sparkSession) as scratch:
        repeats = scratch.keep(
            digests.join(first.where("n > 1"), "digest").where("page_id <> refers_to").select("page_id", "refers_to").distinct()
        )

        def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            system, root = _open(folder)
            name, at, out = f"{root}/pages-{uuid.uuid4().hex}.warc.gz", 0, None
            for batch in batches:
                if not batch.num_rows:
                    continue
                if out is None:
                    system.create_dir(root, recursive=True)
                    out = system.open_output_stream(name, compression=None)
                rows = []
                for i in range(batch.num_rows):
                    page_id, url, content, refers_to = (batch.column(k)[i].as_py() for k in range(4))
                    record = pack_record(page_id, url, content, refers_to)
                    out.write(record)
                    rows.append((url_key(url), page_id, name, at, len(record)))
                    at += len(record)
                kinds = (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64())
                columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["key", "page_id", "file", "offset", "length"])
            if out is not None:
                out.close()

        joined = pages.join(repeats, "page_id", "left").select("page_id", "url", "payload", "refers_to")
        places = joined.mapInArrow(write, PLACE).checkpoint()
    return places


class IndexFile(NamedTuple):
    """An index file and its first key: the upper level of the index."""

    first: tuple[str, int]
    file: str


def _sort_key(key: str, page_id: int | None) -> tuple[str, int]:
    return key, -1 if page_id is None else page_id


def build_index(places: DataFrame, folder: str) -> list[IndexFile]:
    """Write the capture index of stored records; returns its files in the order of their keys.

    Each file holds compressed blocks of captures sorted by URL key and page,
    then the directory (first key, offset, length of each block), then the directory's length.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        name, out, at, directory, lines = f"{root}/index-{uuid.uuid4().hex}.cdx.gz", None, 0, [], []

        def flush() -> None:
            nonlocal at, lines
            block = gzip.compress("\n".join(map(json.dumps, lines)).encode(), LEVEL, mtime=0)
            directory.append([*_sort_key(*lines[0][:2]), at, len(block)])
            out.write(block)
            at, lines = at + len(block), []

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None:
                    system.create_dir(root, recursive=True)
                    out = system.open_output_stream(name, compression=None)
                lines.append(row)
                if len(lines) == BLOCK_LINES:
                    flush()
        if out is not None:
            if lines:
                flush()
            content = json.dumps(directory).encode()
            out.write(content + len(content).to_bytes(8, "big"))
            out.close()
            yield pa.RecordBatch.from_pydict({"key": [directory[0][0]], "page_id": [directory[0][1]], "file": [name]})

    ordered = places.repartitionByRange("key", F.coalesce("page_id", F.lit(-1)))
    ordered = ordered.sortWithinPartitions("key", F.coalesce("page_id", F.lit(-1)))
    # One row per index file, not per capture.
    files = ordered.mapInArrow(write, "key string, page_id long, file string").collect()
    return sorted(IndexFile((row["key"], row["page_id"]), row["file"]) for row in files)


class CaptureIndex:
    """Looks up captures by binary search; keeps the last block, which sorted lookups use again."""

    def __init__(self, files: list[IndexFile], system: fs.FileSystem) -> None:
        self._files, self._system = files, system
        self._firsts = [f.first for f in files]
        self._file: str | None = None
        self._block: int | None = None
        self._captures: dict[tuple[str, int], list[tuple]] = {}

    def _load(self, file: str) -> None:
        self._file, self._block = file, None
        self._input = self._system.open_input_file(file)
        size = self._input.size()
        length = int.from_bytes(self._input.read_at(8, size - 8), "big")
        self._directory = json.loads(self._input.read_at(length, size - 8 - length))
        self._starts = [(key, page_id) for key, page_id, _, _ in self._directory]

    def find(self, key: str, page_id: int | None) -> list[tuple]:
        """Captures of a page: (key, page_id, file, offset, length)."""
        wanted = _sort_key(key, page_id)
        found: list[tuple] = []
        # Equal keys may run on from one block or file into the next, so the search begins before the first equal one.
        at = max(0, bisect_right(self._firsts, (key, wanted[1] - 1)) - 1)
        while at < len(self._files) and self._firsts[at] <= wanted:
            if self._file != self._files[at].file:
                self._load(self._files[at].file)
            block = max(0, bisect_right(self._starts, (key, wanted[1] - 1)) - 1)
            while block < len(self._starts) and self._starts[block] <= wanted:
                if self._block != block:
                    _, _, offset, length = self._directory[block]
                    self._captures = {}
                    for line in gzip.decompress(self._input.read_at(length, offset)).split(b"\n"):
                        row = json.loads(line)
                        self._captures.setdefault(_sort_key(*row[:2]), []).append(tuple(row))
                    self._block = block
                found += self._captures.get(wanted, [])
                block += 1
            at += 1
        return found


def find_captures(wanted: DataFrame, index: list[IndexFile], folder: str) -> DataFrame:
    """Where the records of the wanted pages (page_id, url) lie; pages without a capture give no row."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        captures = CaptureIndex(index, _open(folder)[0])
        for batch in batches:
            asked = sorted({_sort_key(url_key(u), p) for p, u in zip(*(c.to_pylist() for c in batch.columns), strict=True)})
            rows = [row for key, page_id in asked for row in captures.find(key, None if page_id == -1 else page_id)]
            kinds = (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64())
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["key", "page_id", "file", "offset", "length"])

    # Sites in order, so that a task reads each block of its part of the index once.
    site = F.array_join(F.reverse(F.split(F.regexp_extract("url", r"^\w+://([^/:?#]*)", 1), r"\.")), ",")
    wanted = wanted.select("page_id", "url").distinct().repartitionByRange(site, "url").sortWithinPartitions(site, "url")
    return wanted.mapInArrow(find, PLACE).distinct()


RECORD = (
    "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
)


def read_records(places: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """Read the records at the given places, each by its byte range, in the order in which they lie in their files."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, name, source = _open(folder)[0], None, None
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = []
                for file, offset, length in zip(*(c.to_pylist() for c in batch[at : at + 500].columns), strict=True):
                    if file != name:
                        name, source = file, system.open_input_file(file)
                    record = unpack_record(source.read_at(length, offset))
                    rows.append(record if with_payload else record._replace(payload=None))
                kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary())
                columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, list(Record._fields))

    mega = F.shiftright("offset", 26)  # a large file is shared out in stretches of 64 MB
    ordered = places.select("file", "offset", "length").repartition("file", mega).sortWithinPartitions("file", "offset")
    return ordered.mapInArrow(read, RECORD)
