"""Web archives with an index that is read first.

Pages are written as WARC 1.1 records, each compressed by itself, so a record
can be read alone. Every record's file, offset, length, URL and digest go to
an index table. A reader selects records in the index, sorts them by place,
joins neighbours to one byte range and reads only those ranges.

Of pages with equal payloads one record holds the payload; the others are
revisit records that point to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.files import new_file, open_folder
from aerolake.plans.materialize import materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Bytes after which a task begins a new archive, and that one task reads.
FILE_BYTES = 256 << 20
TASK_BYTES = 256 << 20
# Bytes of one read, and between two records that are still read at once.
RANGE_BYTES = 8 << 20
GAP_BYTES = 64 << 10

INDEX = ("page_id long, url string, path string, offset long, length long, payload_digest string, "
         "record_type string, refers_to long")
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def record_bytes(page_id: int | None, url: str | None, date: str, payload: bytes, size: int, digest: str,
                 refers_to: int | None) -> bytes:
    """One record, compressed. A revisit has the headers of the reply, but not its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    kind = "response" if refers_to is None else "revisit"
    head = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{_record_id(page_id)}>", f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or 'about:blank', safe=_URL_CHARACTERS)}",
        f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http) + len(payload)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{_record_id(refers_to)}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    packer = zlib.compressobj(1, wbits=31)
    parts = ["\r\n".join(head).encode(), b"\r\n\r\n", http, payload, b"\r\n\r\n"]
    return b"".join([*map(packer.compress, parts), packer.flush()])


_URL_CHARACTERS = "%:/?#[]@!$&'()*+,;=~"


def _record_id(page_id: int | None) -> str:
    return f"urn:page:{page_id}" if page_id is not None else f"urn:uuid:{uuid.uuid4()}"


def parse_record(content: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """``(record headers, reply headers, payload)`` of one compressed record."""
    head, _, block = zlib.decompress(content, wbits=31).partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, _fields(http), payload


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def write_pages(pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Archive every row of ``pages`` (``page_id``, ``url``, ``html``) in ``folder``; returns the index.

    The payload is ``html`` in UTF-8; null counts as empty. Of the pages with
    equal payloads, that with the largest ``page_id`` is the response. Rows
    that repeat this id are responses too. Rows without ``page_id`` revisit
    it, or are responses if no equal page has an id. ``date`` is the capture
    time, such as ``2026-01-31T00:00:00Z``.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("sha1", F.unhex(F.sha1("payload"))).withColumn("size", F.octet_length("payload"))
    holders = pages.groupBy("sha1", "size").agg(F.max("page_id").alias("holder"))
    refers_to = F.when(F.col("page_id").isNull() | (F.col("page_id") < F.col("holder")), F.col("holder"))
    rows = pages.join(holders, ["sha1", "size"]).select(
        "page_id", "url", F.when(refers_to.isNull(), F.col("payload")).alias("payload"), "size", "sha1",
        refers_to.alias("refers_to"))

    def write(batches):
        out, path, at = None, None, 0
        for batch in batches:
            index = []
            for row in _rows(batch):
                if out is None or at >= FILE_BYTES:
                    if out is not None:
                        out.close()
                    system, path = new_file(folder, ".warc.gz")
                    out, at = system.open_output_stream(path, compression=None), 0
                digest = base64.b32encode(row["sha1"]).decode()
                record = record_bytes(row["page_id"], row["url"], date, row["payload"] or b"", row["size"], digest,
                                      row["refers_to"])
                out.write(record)
                kind = "response" if row["refers_to"] is None else "revisit"
                index.append((row["page_id"], row["url"], path, at, len(record), digest, kind, row["refers_to"]))
                at += len(record)
            yield _batch(index, INDEX)
        if out is not None:
            out.close()

    return materialize(rows.mapInArrow(write, INDEX))


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    for i in range(0, batch.num_rows, 64):  # only a few payloads are copied at a time
        yield from batch.slice(i, 64).to_pylist()


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [c.split() for c in schema.split(", ")]
    kinds = {"long": pa.int64(), "string": pa.string()}
    columns = zip(*rows) if rows else [[] for _ in fields]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)],
                                      names=[name for name, _ in fields])


def byte_ranges(entries: list[dict]) -> Iterator[list[dict]]:
    """Entries of an index in order of place, grouped into ranges that are read at once."""
    group: list[dict] = []
    for e in entries:
        if group and (e["path"] != group[-1]["path"] or e["offset"] + e["length"] - group[0]["offset"] > RANGE_BYTES
                      or e["offset"] - group[-1]["offset"] - group[-1]["length"] > GAP_BYTES):
            yield group
            group = []
        group.append(e)
    if group:
        yield group


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that ``index`` (all of :func:`write_pages`'s, or a selection) names.

    One row per record, all from the archive itself: ``page_id``,
    ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``. A
    revisit tells size and digest of the payload it stands for. A response
    whose payload does not have its digest raises an error.
    """

    def read(batches):
        system = open_folder(folder)[0]
        for batch in batches:
            for group in byte_ranges(batch.to_pylist()):
                first = group[0]["offset"]
                with system.open_input_file(group[0]["path"]) as file:
                    content = file.read_at(group[-1]["offset"] + group[-1]["length"] - first, first)
                yield _batch([_read_record(content[e["offset"] - first:e["offset"] - first + e["length"]])
                              for e in group], RECORDS)

    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, size // TASK_BYTES)
    places = index.select("path", "offset", "length").repartitionByRange(tasks, "path", "offset")
    return places.sortWithinPartitions("path", "offset").mapInArrow(read, RECORDS)


def _read_record(content: bytes) -> tuple:
    fields, http, payload = parse_record(content)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response":
        found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if found != digest:
            raise ValueError(f"{fields['WARC-Record-ID']}: payload has digest {found}, not {digest}")
        size = len(payload)
    else:
        size = int(http["Content-Length"])
    return (_page_id(fields["WARC-Record-ID"]), size, digest, fields["WARC-Type"], _page_id(fields.get("WARC-Refers-To")))


def _page_id(record_id: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", record_id or "")
    return int(found[1]) if found else None
