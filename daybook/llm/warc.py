"""Web archives (WARC) of crawled pages, and a two-level index to read captures back.

Every task writes its pages to archives of its own, each record compressed by
itself, and reports where each record lies. The capture index holds one line per
record, sorted by the address with its host reversed. Lines are packed into
compressed blocks; a small directory has the first line of each block. To find a
page, the directory is searched for its block, the block for its line, and then
only the record's bytes are read from the archive.
"""

import base64
import hashlib
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from math import ceil
from urllib.parse import urlsplit

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.operators.graph import landed

ARCHIVE_BYTES = 1_000_000_000
READ_BYTES = 8_000_000
DIRECTORY_LINES = 50_000
CAPTURES = "key string, archive string, start bigint, length bigint"


def capture_key(url: str | None, page_id: int | None) -> str:
    """Sort key of a capture: reversed host, path and query, then the page's number."""
    url = "".join((url or "").split())
    try:
        parts = urlsplit(url)
        host = ",".join(reversed((parts.hostname or "").split(".")))
        url = f"{host}){parts.path or '/'}" + f"?{parts.query}" * bool(parts.query)
    except ValueError:  # not an address; it is its own key
        pass
    return f"{url} {'' if page_id is None else page_id + 2 ** 63:0>20}"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record: the whole response, or for a revisit its headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'none' if page_id is None else page_id}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {''.join((url or 'about:blank').split())}",
            f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
            "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> dict:
    """Page number, type, payload size and digest of a record; of a response, recomputed from its payload."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")

    def page(name: str) -> int | None:
        number = fields.get(name, "none>").rpartition(":")[2].rstrip(">")
        return None if number == "none" else int(number)

    if fields["WARC-Type"] == "response":
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    else:
        size = int(http.decode().rpartition("Content-Length: ")[2])
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    return {"page_id": page("WARC-Record-ID"), "payload_bytes": size, "payload_digest": digest,
            "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To")}


def revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``pages`` (page_id, url, html) with ``refers_to``: the smallest page with an equal payload, if another."""
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("sha1", F.sha1("html"))
    marks = pages.where(F.octet_length("html") >= least_bytes).select("page_id", "sha1")
    firsts = marks.groupBy("sha1").agg(F.min("page_id").alias("refers_to"))
    later = marks.join(firsts, "sha1").where("page_id != refers_to").distinct()
    return pages.join(later, ["page_id", "sha1"], "left").select("page_id", "url", "html", "refers_to")


def write_archives(pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Write a record per row of ``pages`` and return where each lies (key, archive, start, length).

    ``folder`` must be one that all executors reach. Archives of failed or
    repeated tasks are left over, but no capture points to them.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        name, out, start = None, None, 0
        for batch in batches:
            rows = []
            for page in batch.to_pylist():
                if out is None or start > ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name, start = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                packer = zlib.compressobj(2, wbits=31)
                data = record(page["page_id"], page["url"], page["html"].encode(), page["refers_to"], date)
                data = packer.compress(data) + packer.flush()
                out.write(data)
                rows.append((capture_key(page["url"], page["page_id"]), name, start, len(data)))
                start += len(data)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], ["key", "archive", "start", "length"])
        if out is not None:
            out.close()

    return landed(pages.mapInArrow(write, CAPTURES), "captures")


def build_index(captures: DataFrame) -> tuple[DataFrame, list[str]]:
    """Blocks (block, lines) of sorted, compressed index lines, and the first key of each.

    Blocks grow with the index, so that the directory has about ``DIRECTORY_LINES`` lines at most.
    """
    size = max(2_000, ceil(captures.count() / DIRECTORY_LINES))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = []

        def block(part: list[str]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([part[0].split("\t")[0]]), pa.array([zlib.compress("\n".join(part).encode())])],
                                              ["first", "lines"])

        for batch in batches:
            lines += ["\t".join(map(str, row)) for row in zip(*(column.to_pylist() for column in batch.columns))]
            while len(lines) >= size:
                yield block(lines[:size])
                lines = lines[size:]
        if lines:
            yield block(lines)

    ordered = captures.repartitionByRange("key").sortWithinPartitions("key")
    blocks = landed(ordered.mapInArrow(pack, "first string, lines binary"), "capture-index")
    directory = [row["first"] for row in blocks.select("first").orderBy("first").collect()]
    return blocks, directory


def find_captures(keys: DataFrame, blocks: DataFrame, directory: list[str]) -> DataFrame:
    """The captures of the distinct ``key`` values that the index has."""
    coded = [key.encode() for key in directory]

    @F.arrow_udf("array<string>")
    def blocks_of(wanted: pa.Array) -> pa.Array:
        found = []
        for key in wanted.to_pylist():
            key = key.encode()
            last = bisect_left(coded, key + b"\0")
            found.append(sorted(set(directory[max(bisect_left(coded, key) - 1, 0):last])))
        return pa.array(found, pa.list_(pa.string()))

    def look_up(wanted: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for lines in block["lines"]:
            lines = zlib.decompress(lines).split(b"\n")
            for key in wanted["key"]:
                mark = key.encode() + b"\t"
                at = bisect_left(lines, mark)
                while at < len(lines) and lines[at].startswith(mark):
                    rows.append(lines[at].decode().split("\t"))
                    at += 1
        found = pd.DataFrame(rows, columns=["key", "archive", "start", "length"])
        return found.astype({"start": "int64", "length": "int64"})

    asked = keys.select("key").distinct().withColumn("first", F.explode(blocks_of("key")))
    return asked.groupBy("first").cogroup(blocks.groupBy("first")).applyInPandas(look_up, CAPTURES)


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """Read just the bytes of the given captures; neighbours are read together."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name, file, held, held_from = None, None, b"", 0
        for batch in batches:
            rows, spans = [], batch.select(["archive", "start", "length"]).to_pylist()
            for i, span in enumerate(spans):
                start, end = span["start"], span["start"] + span["length"]
                if span["archive"] != name:
                    name, file, held = span["archive"], store.open_input_file(f"{root}/{span['archive']}"), b""
                if not held_from <= start <= end <= held_from + len(held):
                    stop = end
                    for after in spans[i + 1:]:
                        if after["archive"] != name or after["start"] != stop or stop - start > READ_BYTES:
                            break
                        stop += after["length"]
                    held, held_from = file.read_at(stop - start, start), start
                rows.append(parse(zlib.decompress(held[start - held_from:end - held_from], wbits=31)))
            yield pa.RecordBatch.from_pylist(rows, schema=RECORD_ARROW)

    ordered = captures.repartitionByRange("archive", "start").sortWithinPartitions("archive", "start")
    return ordered.mapInArrow(read, RECORDS)


RECORDS = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
RECORD_ARROW = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                          ("record_type", pa.string()), ("refers_to", pa.int64())])


def capture_keys(url: Column | str, page_id: Column | str) -> Column:
    @F.arrow_udf("string")
    def keys(urls: pa.Array, page_ids: pa.Array) -> pa.Array:
        return pa.array([capture_key(*pair) for pair in zip(urls.to_pylist(), page_ids.to_pylist())], pa.string())

    return keys(url, page_id)
