"""WARC archives of page captures, and the merged index of what they hold.

Each archive is sorted by URL key and capture time, so its index is a sorted
run. The runs are dealt out by key range and merged by a loser tree, which
gives every URL's captures in order over all archives. A hot URL spreads over
ranges, as the ranges also follow time and page.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialmetrics.llm.common import saved
from dialmetrics.session import scratch_path

#: Payloads below this many bytes are stored again each time.
LEAST_REVISIT = 1000
#: Captures in an archive, at most. One task reads an archive.
ARCHIVE_RECORDS = 4000
#: Bytes of payload in an archive, about: archives of longer pages hold fewer captures.
ARCHIVE_BYTES = 1 << 28
#: Captures in a range of the merged index, about.
RANGE_RECORDS = 250_000

INDEX = (
    "url_key string, captured_at timestamp, page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, archive string, record_offset long"
)
NAMES = [f.split()[0] for f in INDEX.split(", ")]
#: What is read from an archive's records; the key and the time follow from it.
READ = pa.schema([
    ("written", pa.string()), ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
    ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("archive", pa.string()), ("record_offset", pa.int64()),
])


def url_key(url: Column) -> Column:
    """A sort key that keeps a site together: host labels from the last to the first, then port, path and query."""
    plain = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), r"^[a-z][a-z0-9+.-]*://|#.*$", "")
    host = F.regexp_replace(F.regexp_extract(plain, r"^[^/?:]*", 0), r"^www\.", "")
    rest = F.regexp_replace(plain, r"^[^/?:]*", "")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)


def _record(c) -> Column:
    """One WARC record as text; a revisit has the HTTP head without the payload."""
    line = "\r\n"
    clean = F.regexp_replace(F.coalesce(c["url"], F.lit("")), r"[\r\n]", "%0A")
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{line}Content-Type: text/html; charset=utf-8{line}Content-Length: "),
        c["payload_bytes"], F.lit(line * 2),
    )
    block = F.when(c["record_type"] == "response", F.concat(http, c["payload"])).otherwise(http)
    uuid = F.regexp_replace(F.md5(F.concat_ws("|", c["page_id"], clean, c["payload_digest"])), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
    profile = F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" + line)
    head = F.concat(
        F.lit(f"WARC/1.1{line}WARC-Type: "), c["record_type"],
        F.lit(f"{line}WARC-Record-ID: <urn:uuid:"), uuid, F.lit(f">{line}WARC-Target-URI: "), clean,
        F.lit(f"{line}WARC-Date: "), F.date_format(F.to_utc_timestamp(c["captured_at"], F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"),
        F.lit(f"{line}WARC-Payload-Digest: sha1:"), c["payload_digest"], F.lit(line),
        F.when(c["page_id"].isNotNull(), F.concat(F.lit("X-Page-ID: "), c["page_id"], F.lit(line))).otherwise(""),
        F.when(c["record_type"] == "revisit", F.concat(profile, F.lit("X-Refers-To-Page-ID: "), c["refers_to"], F.lit(line))).otherwise(""),
        F.lit(f"Content-Type: application/http; msgtype=response{line}Content-Length: "), F.octet_length(block), F.lit(line * 2),
    )
    return F.concat(head, block)


def write_archives(pages: DataFrame, path: str, captured_at: Column, page_id: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write a WARC record per row of ``pages`` to archives in the new folder ``path``.

    Of the rows with equal payloads of :data:`LEAST_REVISIT` bytes or more, the
    one with the largest ``page_id`` is stored and the others revisit it; null
    html is an empty payload. A repeated row's first copy is stored too, since
    nothing tells it from the largest.
    """
    rows = pages.select(
        F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), F.coalesce(html, F.lit("")).alias("payload"),
        captured_at.alias("captured_at"),
    ).withColumns({
        "payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": F.sha1("payload"), "url_key": url_key(F.col("url"))
    })
    stored = (
        rows.where(F.col("payload_bytes") >= LEAST_REVISIT).groupBy("payload_digest")
        .agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    rows = rows.join(stored, "payload_digest", "left")
    revisit = F.col("page_id").eqNullSafe(F.col("refers_to")) | F.col("refers_to").isNull()
    rows = rows.withColumn("record_type", F.when(revisit, "response").otherwise("revisit"))
    rows = rows.sortWithinPartitions("url_key", "captured_at", "page_id")
    record = _record({c: F.col(c) for c in rows.columns})
    usual = pages.agg(F.avg(F.octet_length(html))).first()[0] or 0
    most = max(1, min(ARCHIVE_RECORDS, int(ARCHIVE_BYTES / (usual + 1))))
    end = "\r\n\r\n"
    rows.select(record.alias("value")).write.option("lineSep", end).option("maxRecordsPerFile", most).text(
        path, compression="gzip"
    )


def parse_archive(stream: BinaryIO) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """The records of an unpacked archive, one at a time: offset, headers by lower-case name, content block."""
    while True:
        at = stream.tell()
        version = stream.readline()
        if not version:
            return
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        head = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.partition(b":")
            head[name.decode().lower()] = value.strip().decode()
        block = stream.read(int(head["content-length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"the record at byte {at} has no end")
        yield at, head, block


def read_payload(block: bytes) -> tuple[int, bytes]:
    """The full payload's length, as the HTTP head states it, and the stored payload."""
    head, _, payload = block.partition(b"\r\n\r\n")
    length = next(x for x in head.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    return int(length.split(b":")[1]), payload


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The index of all archives in a folder, each archive's rows in its order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*batch.columns):
                rows = []
                for at, head, block in parse_archive(gzip.GzipFile(fileobj=pa.BufferReader(content.as_buffer()))):
                    length, payload = read_payload(block)
                    digest = head["warc-payload-digest"].removeprefix("sha1:")
                    stored = head["warc-type"] == "response"
                    if stored and (len(payload), hashlib.sha1(payload).hexdigest()) != (length, digest):
                        raise ValueError(f"{name}: the payload at byte {at} is damaged")
                    page, refers = (int(v) if (v := head.get(k)) else None for k in ("x-page-id", "x-refers-to-page-id"))
                    rows.append((
                        head["warc-date"], page, head["warc-target-uri"], head["warc-type"], refers, length, digest, name.as_py(), at
                    ))
                columns = zip(*rows) if rows else [[]] * len(READ)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, READ.types)], READ.names)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    read = files.mapInArrow(run, "written string, " + INDEX.split(", ", 2)[2])
    return read.select(url_key(F.col("url")).alias("url_key"), F.to_timestamp("written").alias("captured_at"), *NAMES[2:])


def merged_runs(runs: list[Iterator[tuple]]) -> Iterator[tuple]:
    """All items of sorted runs in order, by a tree in which every inner node keeps the loser of its match.

    An item costs one comparison per level. Equal items come in the order of their runs.
    """
    size = max(len(runs), 1)
    heads = [next(r, None) for r in runs] + [None] * (size - len(runs))

    def beats(a: int, b: int) -> bool:
        if heads[a] is None or heads[b] is None:
            return heads[b] is None and (heads[a] is not None or a < b)
        return (heads[a], a) < (heads[b], b)

    losers, winners = [0] * size, [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    winner = winners[1] if size > 1 else 0
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        node = (winner + size) // 2
        while node:
            if beats(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One key range in order; its rows come in runs, each from one archive."""
    held = list(batches)
    if not held:
        return
    table = pa.Table.from_batches(held)
    keys = zip(*(table.column(c).to_pylist() for c in ("url_key", "captured_at", "page_id")))
    runs: dict[str, list[tuple]] = {}
    for place, (archive, key) in enumerate(zip(table.column("archive").to_pylist(), keys)):
        runs.setdefault(archive, []).append((key[0], key[1], key[2] is not None, key[2] or 0, place))
    for run in runs.values():
        run.sort()  # in linear time if the shuffle kept the order
    order = [item[-1] for item in merged_runs([iter(run) for run in runs.values()])]
    yield from table.take(pa.array(order)).to_batches(max_chunksize=10_000)


def merge_index(index: DataFrame) -> DataFrame:
    """The index rows in one order over all archives: URL key, capture time, page.

    Partitions follow each other in that order, as do the rows in each.
    """
    index = saved(index, "runs")
    parts = max(1, index.count() // RANGE_RECORDS)
    dealt = index.repartitionByRange(parts, "url_key", "captured_at", "page_id", "archive")
    return dealt.mapInArrow(_merge_range, INDEX)


def capture_histories(pages: DataFrame, captured_at: Column | None = None, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write ``pages`` to archives, read these back and return their merged index.

    Without ``captured_at``, pages count as captured one second apart in the
    order of ``page_id``. The archives stay in the checkpoint folder; the
    ``archive`` and ``record_offset`` columns say where each capture lies once
    the archive is unpacked.
    """
    if captured_at is None:
        captured_at = F.timestamp_seconds(F.coalesce(F.col(page_id).cast("long"), F.lit(0)))
    path = scratch_path(pages.sparkSession, "archives")
    write_archives(pages, path, captured_at, page_id, url, html)
    return merge_index(read_archives(pages.sparkSession, path))
