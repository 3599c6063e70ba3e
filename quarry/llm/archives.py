"""Web archives with revisit records and one globally ordered capture index.

Every task writes one archive and with it a *run*: index rows sorted by URL key
and capture time.  The runs are then merged.  Spark deals the index into ranges
of keys, and in each range a loser tree merges the pieces of all runs.  The
result lists every URL's captures in order of time.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import stored
from quarry.session import scratch_path
from quarry.sources.versions import file_system

LEAST_REVISIT_BYTES = 100
INDEX = ("url_key string, captured_at string, page_id long, file string, offset long, "
         "length long, run string, place long")


def url_key(url):
    """Sort key of a URL: host parts from the top level down, then the rest, in lower case."""
    url = F.lower(F.coalesce(url, F.lit("")))
    host = F.regexp_extract(url, "^[a-z][a-z0-9+.-]*://([^/?#:]*)", 1)
    rest = F.regexp_replace(url, "^[a-z][a-z0-9+.-]*://[^/?#]*", "")
    return F.concat(F.array_join(F.reverse(F.split(host, "[.]")), ","), F.lit(")"), rest)


def record(page_id: int | None, url: str | None, captured_at: str, payload: bytes, digest: str,
           refers_to: int | None) -> bytes:
    """One archive record.  A revisit holds the HTTP header of the full answer, but no payload."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
             f"WARC-Date: {captured_at}",
             f"WARC-Target-URI: {' '.join((url or '').split())}",
             f"WARC-Payload-Digest: sha256:{digest}"]
    if revisit:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """Page id, type, payload size and digest, and the page that a revisit refers to."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(next(x for x in http.split(b"\r\n") if x.startswith(b"Content-Length: "))[16:])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if fields["WARC-Type"] == "response" and (
            len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")

    def page(urn: str | None) -> int | None:
        number = (urn or "")[len("<urn:page:"):-1]
        return int(number) if number else None
    return {"page_id": page(fields["WARC-Record-ID"]), "payload_bytes": size,
            "payload_digest": digest, "record_type": fields["WARC-Type"],
            "refers_to": page(fields.get("WARC-Refers-To"))}


class LoserTree:
    """Merge sorted runs: each inner node keeps the loser, so a step costs one path upwards."""

    def __init__(self, runs: list[Iterator]) -> None:
        self.runs = [iter(r) for r in runs]
        self.heads = [next(r, None) for r in self.runs]
        self.width = len(runs)
        self.losers = [-1] * max(1, self.width)
        for run in range(self.width):
            self._play(run)

    def _before(self, a: int, b: int) -> bool:
        x, y = self.heads[a], self.heads[b]
        return y is None or (x is not None and (x, a) < (y, b))

    def _play(self, winner: int) -> None:
        node = (winner + self.width) // 2
        while node:
            other = self.losers[node]
            if other < 0:                  # first match here: wait for an opponent
                self.losers[node] = winner
                return
            if self._before(other, winner):
                self.losers[node], winner = winner, other
            node //= 2
        self.losers[0] = winner

    def __iter__(self) -> Iterator:
        while self.width and (item := self.heads[self.losers[0]]) is not None:
            winner = self.losers[0]
            yield item
            self.heads[winner] = next(self.runs[winner], None)
            self._play(winner)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one compressed archive per task; return the index rows of all runs.

    Of the pages with equal payloads of at least 100 bytes, the smallest page_id is
    stored and the others refer to it.  Pages without a capture time (column
    ``captured_at``, a timestamp) get one from their number, in crawl order.
    """
    when = (F.col("captured_at") if "captured_at" in pages.columns else
            F.timestamp_seconds(F.lit(1_600_000_000) + F.coalesce("page_id", F.lit(0))))
    rows = pages.select(
        "page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"),
        F.date_format(F.to_utc_timestamp(when, F.current_timezone()),
                      "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("captured_at"), url_key(F.col("url")).alias("url_key"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    first = (rows.where(F.length("payload") >= LEAST_REVISIT_BYTES).groupBy("digest")
             .agg(F.min("page_id").alias("first")))
    linked = rows.join(first, "digest", "left").withColumn(
        "refers_to", F.when(F.coalesce(F.col("page_id") != F.col("first"), F.col("first").isNotNull()),
                            F.col("first")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sink, at, place = None, 0, 0
        for batch in batches:
            if sink is None and batch.num_rows:
                system, base = file_system(folder)
                system.create_dir(base, recursive=True)
                name = f"{uuid.uuid4().hex}.warc.gz"
                sink = system.open_output_stream(f"{base}/{name}", compression=None)
            out = []
            for r in batch.to_pylist():
                packed = gzip.compress(record(r["page_id"], r["url"], r["captured_at"], r["payload"],
                                              r["digest"], r["refers_to"]), 1, mtime=0)
                sink.write(packed)
                out.append({"url_key": r["url_key"], "captured_at": r["captured_at"],
                            "page_id": r["page_id"], "file": f"{folder}/{name}", "offset": at,
                            "length": len(packed), "run": name, "place": place})
                at, place = at + len(packed), place + 1
            if out:
                yield pa.RecordBatch.from_pylist(out, schema=_INDEX_SCHEMA)
        if sink is not None:
            sink.close()

    ordered = linked.sortWithinPartitions("url_key", "captured_at", "page_id").select(
        "page_id", "url", "payload", "captured_at", "url_key", "digest", "refers_to")
    return stored(ordered.mapInArrow(write, INDEX), "capture-runs")


_INDEX_SCHEMA = pa.schema([("url_key", pa.string()), ("captured_at", pa.string()),
                           ("page_id", pa.int64()), ("file", pa.string()), ("offset", pa.int64()),
                           ("length", pa.int64()), ("run", pa.string()), ("place", pa.int64())])


def merge_runs(runs: DataFrame) -> DataFrame:
    """Merge sorted runs into one index ordered by URL key, capture time and page."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, schema=_INDEX_SCHEMA)
        order = zip(table["url_key"].to_pylist(), table["captured_at"].to_pylist(),
                    [-1 if p is None else p for p in table["page_id"].to_pylist()],
                    range(table.num_rows))
        pieces: dict[str, list] = {}
        for run, item in zip(table["run"].to_pylist(), order):
            pieces.setdefault(run, []).append(item)
        merged = pa.array([item[3] for item in LoserTree([*pieces.values()])], pa.int64())
        yield from table.take(merged).combine_chunks().to_batches(max_chunksize=10_000)

    # The second sort brings each run's rows back into the order in which it was written.
    return (runs.repartitionByRange("url_key", "captured_at", "page_id")
            .sortWithinPartitions("run", "place").mapInArrow(merge, INDEX))


def read_records(index: DataFrame) -> DataFrame:
    """Read every indexed record back; each archive is opened once and read in order."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, source = None, None
        for batch in batches:
            out = []
            for file, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if file != name:
                    system, path = file_system(file)
                    name, source = file, system.open_input_file(path)
                source.seek(offset)
                out.append(parse_record(gzip.decompress(source.read(length))))
            yield pa.RecordBatch.from_pylist(out, schema=pa.schema([
                ("page_id", pa.int64()), ("payload_bytes", pa.int64()),
                ("payload_digest", pa.string()), ("record_type", pa.string()),
                ("refers_to", pa.int64())]))
    by_file = index.select("file", "offset", "length").repartition("file")
    return by_file.sortWithinPartitions("file", "offset").mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, "
              "refers_to long")


def archived_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Archive all pages, merge the capture index and read every page back through it.

    A null html is an empty payload.  Repeated rows with the first page_id of their
    payload are all stored in full.  A page with a null page_id refers to the first
    page with its payload if there is one.
    """
    folder = folder or scratch_path(pages.sparkSession, "archives")
    return read_records(stored(merge_runs(write_archives(pages, folder)), "capture-index"))
