"""Web archives (WARC) written in parallel, with the same bytes in every run.

Pages are cut into ranges of ids.  The bounds depend on the ids alone, so files
do not change with the size of the cluster.  Each range is written in id order
into files that roll over at a compressed size.  Headers and digests are made
anew from the payloads.  A file appears under its name only when complete, and
the manifest, written last, lists the files that count.

Of pages with equal payloads the one with the largest id is stored in full.
The others become revisit records that point to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airfall.llm.files import committed_file, open_storage

#: Payload bytes in one range of ids, and the number of ranges at most.
RANGE_BYTES, MOST_RANGES = 32_000_000, 4096
#: Tasks that read archives back, for each core of the session.
_TASKS_PER_CORE = 32
_RECORD = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def encode_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One gzip member with a response record, or a revisit record if ``refers_to`` is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": " ".join((url or "about:blank").split()),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
    }
    if refers_to is not None:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return gzip.compress(b"WARC/1.1\r\n" + head.encode("utf-8", "surrogatepass") + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def decode_records(stream) -> Iterator[dict]:
    """Records of an archive; raises ValueError where a digest does not match its data."""
    with gzip.GzipFile(fileobj=stream) as data:
        while line := data.readline():
            if line != b"WARC/1.1\r\n":
                raise ValueError(f"no record begins with {line[:40]!r}")
            fields = {}
            while (line := data.readline()) not in (b"\r\n", b""):
                name, _, value = line.decode("utf-8", "surrogatepass").rstrip("\r\n").partition(": ")
                fields[name] = value
            block = data.read(int(fields["Content-Length"]))
            data.read(4)
            http, _, payload = block.partition(b"\r\n\r\n")
            full = fields["WARC-Type"] == "response"
            if fields["WARC-Block-Digest"] != f"sha1:{digest(block)}" or full and fields["WARC-Payload-Digest"] != f"sha1:{digest(payload)}":
                raise ValueError(f"{fields['WARC-Record-ID']}: digest does not match")
            number = lambda urn: int(urn.rpartition(":")[2].rstrip(">"))
            yield {
                "page_id": number(fields["WARC-Record-ID"]),
                "url": fields["WARC-Target-URI"],
                "record_type": fields["WARC-Type"],
                "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
                "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                "refers_to": number(fields["WARC-Refers-To"]) if "WARC-Refers-To" in fields else None,
                "payload": payload if full else None,
            }


def _write(folder: str, file_bytes: int, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, root = open_storage(folder)
        waiting, size, place, files = [], 0, (None, 0), []

        def roll() -> None:
            nonlocal waiting, size, place
            if waiting:
                path = f"{root}/pages-{place[0]:05d}-{place[1]:05d}.warc.gz"
                with committed_file(storage, path) as out:
                    for record in waiting:
                        out.write(record)
                files.append((path, len(waiting), size))
                place = (place[0], place[1] + 1)
            waiting, size = [], 0

        revisited = {}
        for batch in batches:
            for part, page_id, is_page, url, html, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                if not is_page:
                    revisited = {page_id: refers_to}  # comes right before its page
                    continue
                if part != place[0]:
                    roll()
                    place = (part, 0)
                record = encode_record(page_id, url, (html or "").encode("utf-8", "surrogatepass"), revisited.get(page_id), date)
                if size + len(record) > file_bytes:
                    roll()
                waiting.append(record)
                size += len(record)
        roll()
        if files:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*files)], ["file", "records", "bytes"])

    return run


def write_archives(
    pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", html_column: str = "html", *,
    file_bytes: int = 8_000_000, date: str = "2024-01-01T00:00:00Z",
) -> str:
    """Write every page into archives under the new ``folder`` and return the manifest's path.

    Null html is an empty payload, a null url ``about:blank``.  Ids are unique
    bigints; other columns are ignored.  A file holds at most ``file_bytes``
    unless a single record is larger.  No pages give an empty manifest.
    """
    rows = pages.select(
        F.col(id_column).cast("long").alias("id"), F.col(url_column).cast("string").alias("url"), F.col(html_column).alias("html"),
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digests = rows.select("id", F.sha1(payload).alias("digest"), F.octet_length(payload).cast("long").alias("size"))
    copies = digests.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = digests.join(copies, "digest").where("id <> refers_to").select("id", "refers_to")

    n, total = digests.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = min(MOST_RANGES, total // RANGE_BYTES + 1)
    # an even sample of the ids, the same in every run; every 16th of them is a bound
    sampled = rows.where(F.pmod(F.xxhash64("id"), F.lit(max(1, n // (16 * ranges)))) == 0).select("id")
    bounds = sorted({float(r["id"]) for r in sampled.collect()})[16::16] if ranges > 1 else []
    everything = rows.select("id", F.lit(True).alias("is_page"), "url", "html", F.lit(None).cast("long").alias("refers_to")).union(
        revisits.select("id", F.lit(False), F.lit(None), F.lit(None), "refers_to")
    )
    ranged = Bucketizer(splits=[float("-inf"), *bounds, float("inf")] if bounds else [float("-inf"), 0.5, float("inf")], inputCol="place", outputCol="bucket").transform(
        everything.withColumn("place", F.col("id").cast("double") if bounds else F.lit(0.0))
    )
    ordered = ranged.select(F.col("bucket").cast("long").alias("part"), "id", "is_page", "url", "html", "refers_to").repartition("part").sortWithinPartitions("part", "id", "is_page")
    manifest = f"{folder}/manifest.parquet"
    ordered.mapInArrow(_write(folder, file_bytes, date), "file string, records long, bytes long").write.parquet(manifest)
    return manifest


def _read(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, _ = open_storage(folder)
        for batch in batches:
            for path in batch["file"].to_pylist():
                waiting, size = [], 0
                with storage.open_input_stream(path, compression=None) as stream:
                    for record in decode_records(stream):
                        waiting.append(record)
                        size += len(record["payload"] or b"")
                        if size > 4_000_000:
                            yield pa.RecordBatch.from_pylist(waiting, _SCHEMA)
                            waiting, size = [], 0
                if waiting:
                    yield pa.RecordBatch.from_pylist(waiting, _SCHEMA)

    return run


_SCHEMA = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
])


def read_archives(spark: SparkSession, manifest: str) -> DataFrame:
    """Every record of the archives that ``manifest`` lists; ``payload`` is null for revisits.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) describe the full
    payload for either type.  Stored digests are checked against the data.
    """
    files = spark.read.parquet(manifest).select("file")
    # a named number of tasks, as Spark would merge so few rows into one, however large their files
    tasks = max(1, min(files.count(), _TASKS_PER_CORE * spark.sparkContext.defaultParallelism))
    return files.repartition(tasks).mapInArrow(_read(manifest.rpartition("/")[0]), _RECORD)
