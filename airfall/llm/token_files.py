"""Token ids of a corpus in compressed binary files, in ascending document order.

A file holds a range of documents: a header line, the documents' ids and
lengths, and their token ids as independently decodable blocks (``id_coder``).
The manifest, written last, lists the files with the tokens before each.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airfall.llm.files import committed_file, open_storage
from airfall.llm.id_coder import decode_ids, encode_ids
from airfall.llm.tokens import shared_tokenizer

#: A file is closed once it holds this many ids, so a reader needs bounded memory.
FILE_TOKENS = 8_000_000
#: Tasks that read files back, for each core of the session.
_TASKS_PER_CORE = 32


def _write(folder: str, shared: Broadcast, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, root = open_storage(folder)
        tokenizer = shared.value
        number, files = TaskContext.get().partitionId(), []
        docs, texts, size = [], [], 0

        def close() -> None:
            nonlocal docs, texts, size
            if docs:
                path = f"{root}/tokens-{number:05d}-{len(files):05d}.bin"
                index = zlib.compress(np.array([docs, [len(t) // 4 for t in texts]], "<i8").tobytes())
                header = json.dumps({"format": "token ids 2", "documents": len(docs), "index_bytes": len(index)}).encode() + b"\n"
                with committed_file(storage, path) as out:
                    out.write(header + index)
                    out.write(encode_ids(np.frombuffer(b"".join(texts), "<u4")))
                files.append((path, docs[0], number, len(files), size))
            docs, texts, size = [], [], 0

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = tokenizer.encode(text.as_py() or "") + end
                docs.append(doc_id)
                texts.append(ids)
                size += len(ids) // 4
                if size >= FILE_TOKENS:
                    close()
        close()
        if files:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string() if i == 0 else pa.int64()) for i, c in enumerate(zip(*files))], ["file", "first_id", "part", "number", "tokens"])

    return run


def write_token_files(
    documents: DataFrame, folder: str, tokenizer_path: str, end_id: int, id_column: str = "doc_id", text_column: str = "text",
) -> str:
    """Write every text's ids, each followed by ``end_id``, under the new ``folder``; return the manifest's path.

    Null and empty texts have the end id alone.  Ids of documents are unique
    bigints, other columns are ignored.  No documents give an empty manifest.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    ordered = texts.repartitionByRange("id").sortWithinPartitions("id")
    manifest = f"{folder}/manifest.parquet"
    ordered.mapInArrow(
        _write(folder, shared_tokenizer(documents.sparkSession, tokenizer_path), end_id), "file string, first_id long, part long, number long, tokens long"
    ).write.parquet(manifest)
    return manifest


def _read(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, _ = open_storage(folder)
        for batch in batches:
            for path, before in zip(batch["file"].to_pylist(), batch["before"].to_pylist()):
                with storage.open_input_stream(path, compression=None) as stream:
                    data = stream.read()
                head, _, _ = data[:1000].partition(b"\n")
                index = json.loads(head)["index_bytes"]
                docs, lengths = np.frombuffer(zlib.decompress(data[len(head) + 1 : len(head) + 1 + index]), "<i8").reshape(2, -1)
                ids = decode_ids(data[len(head) + 1 + index :])
                begins = np.concatenate([[0], np.cumsum(lengths)])
                for a in range(0, len(docs), 1000):
                    own = begins[a : a + 1001]
                    spans = pa.ListArray.from_arrays(pa.array(own - own[0], pa.int32()), pa.array(ids[own[0] : own[-1]].view(np.int32)))
                    yield pa.RecordBatch.from_arrays([pa.array(docs[a : a + 1000]), pa.array(own[:-1] + before), spans], ["id", "start", "ids"])

    return run


def read_token_files(spark: SparkSession, manifest: str, summary=None, schema: str = "id long, start long, ids array<int>") -> DataFrame:
    """(id, start, ids) of every document; ``start`` counts the ids of all documents before it.

    ``summary`` may map the Arrow batches on, with ``schema`` as its result,
    where the ids themselves need not leave the task.
    """
    files = spark.read.parquet(manifest)
    earlier = Window.orderBy("first_id", "part", "number").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("file", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))
    read = _read(manifest.rpartition("/")[0])
    # a named number of tasks, as Spark would merge so few rows into one, however large their files
    tasks = max(1, min(files.count(), _TASKS_PER_CORE * spark.sparkContext.defaultParallelism))
    return placed.repartition(tasks).mapInArrow((lambda batches: summary(read(batches))) if summary else read, schema)


def id_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, start, n_tokens, ids_crc32): CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    for batch in batches:
        ids = batch["ids"].flatten().to_numpy().astype("<i4")
        lengths = batch["ids"].value_lengths().to_numpy().astype(np.int64)
        ends = np.cumsum(lengths)
        sums = [zlib.crc32(ids[a:b]) for a, b in zip((ends - lengths).tolist(), ends.tolist())]
        yield pa.RecordBatch.from_arrays([batch["id"], batch["start"], pa.array(lengths), pa.array(sums, pa.int64())], ["id", "start", "n_tokens", "ids_crc32"])
