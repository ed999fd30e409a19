"""Web archives: pages written as WARC records, read back, and indexed in global order by URL and capture time.

Archives are gzip-compressed files of WARC/1.1 records in one folder. The capture index follows the classic external
merge: every archive gives one run of captures that is sorted where the archive is read; the key space is cut into
ranges; and each range merges its pieces of all runs with a loser tree, which needs one comparison per tree level for
each capture. Archives and ranges are separate tasks, and only index entries, never page bodies, are exchanged.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Smaller payloads are always stored in full.
MIN_REVISIT_BYTES = 100
#: Records per archive file at most; one task holds one file in memory.
RECORDS_PER_ARCHIVE = 2_000
RECORD_END = "\r\n\r\n"

CAPTURE_SCHEMA = (
    "url_key string, captured_at string, page_id long, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, archive string, record_no long"
)


def write_archives(pages: DataFrame, folder: str) -> None:
    """Writes one WARC record per row of ``(page_id, url, html)`` under ``folder``; other columns are ignored.

    The payload is ``html`` in UTF-8, empty for null. Of the pages with equal payloads of ``MIN_REVISIT_BYTES`` or more,
    the one with the smallest id is stored as a response and the others as revisits that refer to it and have no body.
    Rows with a null url have no target header, and rows that repeat an id each get a record.
    """
    payload = F.coalesce("html", F.lit(""))
    records = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"size": F.octet_length("payload").cast("long"), "digest": F.sha2("payload", 256)}
    )
    repeated = (
        records.filter(F.col("size") >= MIN_REVISIT_BYTES)
        .groupBy("digest").agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1").select("digest", "original")
    )
    http = F.format_string("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n", "size")
    revisit = F.col("page_id") > F.col("original")
    headers = [
        F.lit("WARC/1.1"),
        F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.col("page_id"), F.lit(">")),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", "")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("original"), F.lit(">"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("http") + F.octet_length("body")),
    ]
    (
        records.join(repeated, "digest", "left")
        .withColumn("http", http)
        .withColumn("body", F.when(revisit, "").otherwise(F.col("payload")))
        .select(F.concat(F.concat_ws("\r\n", *headers), F.lit("\r\n\r\n"), F.col("http"), F.col("body")).alias("record"))
        .write.option("lineSep", RECORD_END)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", RECORDS_PER_ARCHIVE)
        .text(folder)
    )


def url_key(url: str) -> str:
    """A sort key that keeps a site's pages together: host labels in reverse, then path and query, in lower case."""
    rest = re.sub(r"^[a-z][a-z0-9+.-]*://", "", url.strip(), flags=re.IGNORECASE).partition("#")[0]
    host, slash, path = rest.partition("/")
    host = re.sub(r"^www\d*\.", "", host.lower())
    return ",".join(reversed(host.split("."))) + ")" + (slash + path).lower()


def parse_archive(data: bytes) -> Iterator[dict]:
    """The captures of one uncompressed archive in stored order; digests and sizes of stored bodies are recomputed."""
    at = number = 0
    while at < len(data):
        head_end = data.index(b"\r\n\r\n", at) + 4
        lines = data[at:head_end].decode("utf-8").split("\r\n")
        if lines[0] != "WARC/1.1":
            raise ValueError(f"no WARC record at byte {at}")
        fields = dict(line.split(": ", 1) for line in lines[1:] if line)
        end = head_end + int(fields["Content-Length"])
        http_end = data.index(b"\r\n\r\n", head_end, end) + 4
        page, refers = (re.search(r"\d+", fields.get(k, "")) for k in ("WARC-Record-ID", "WARC-Refers-To"))
        capture = {
            "url_key": url_key(fields["WARC-Target-URI"]) if "WARC-Target-URI" in fields else None,
            "captured_at": fields["WARC-Date"],
            "page_id": int(page[0]) if page else None,
            "record_type": fields["WARC-Type"],
            "refers_to": int(refers[0]) if refers else None,
            "record_no": number,
        }
        if refers:
            length = re.search(rb"Content-Length: (\d+)", data[head_end:http_end])
            yield capture | {"payload_bytes": int(length[1]), "payload_digest": fields["WARC-Payload-Digest"].split(":")[1]}
        else:
            payload = data[http_end:end]
            yield capture | {"payload_bytes": len(payload), "payload_digest": hashlib.sha256(payload).hexdigest()}
        at, number = end + len(RECORD_END), number + 1


def _key(capture: dict) -> tuple:
    return (capture["url_key"] or "", capture["captured_at"], capture["page_id"] or 0, capture["archive"], capture["record_no"])


def read_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The captures of all archives under ``folder``; each archive's captures form a run in index order."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                captures = (c | {"archive": path} for c in parse_archive(gzip.decompress(content.as_buffer())))
                yield from _batches(sorted(captures, key=_key))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("path", "content").mapInArrow(scan, CAPTURE_SCHEMA)


_ARROW_SCHEMA = pa.schema(
    [(c.split()[0], pa.int64() if c.endswith("long") else pa.string()) for c in CAPTURE_SCHEMA.split(", ")]
)


def _batches(captures: list[dict] | Iterator[dict], size: int = 5_000) -> Iterator[pa.RecordBatch]:
    block: list[dict] = []
    for capture in captures:
        block.append(capture)
        if len(block) == size:
            yield pa.RecordBatch.from_pylist(block, schema=_ARROW_SCHEMA)
            block = []
    if block:
        yield pa.RecordBatch.from_pylist(block, schema=_ARROW_SCHEMA)


def merge_runs(runs: list[list[dict]]) -> Iterator[dict]:
    """Merges sorted runs. Inner nodes of the tree keep the loser of their match, so a new head replays one path."""
    count = len(runs)
    heads = [0] * count
    end = (1,)
    keys = [(0, *_key(run[0])) if run else end for run in runs]
    losers = [-1] * count

    def play(run: int) -> int:
        node = (run + count) // 2
        while node > 0:
            if losers[node] < 0:  # the tree is being filled: wait here for an opponent
                losers[node] = run
                return -1
            if keys[losers[node]] < keys[run]:
                losers[node], run = run, losers[node]
            node //= 2
        return run

    winner = 0 if count == 1 else max(play(run) for run in range(count)) if count else -1
    while winner >= 0 and keys[winner] != end:
        run = runs[winner]
        yield run[heads[winner]]
        heads[winner] += 1
        keys[winner] = (0, *_key(run[heads[winner]])) if heads[winner] < len(run) else end
        winner = play(winner) if count > 1 else winner


def capture_index(runs: DataFrame) -> DataFrame:
    """All captures in global order of URL key, capture time and page id: partitions and their rows are both in order.

    Captures without a URL come first. One URL's history may span partitions, so a site holding most captures is split.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces: dict[str, list[dict]] = {}
        for batch in batches:
            for capture in batch.to_pylist():
                pieces.setdefault(capture["archive"], []).append(capture)
        yield from _batches(merge_runs(list(pieces.values())))

    order = [F.coalesce("url_key", F.lit("")), F.col("captured_at"), F.coalesce("page_id", F.lit(0)), F.col("archive"), F.col("record_no")]
    ranges = runs.repartitionByRange(*order).sortWithinPartitions("archive", *order)
    return ranges.mapInArrow(merge, CAPTURE_SCHEMA)
