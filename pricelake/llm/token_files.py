"""Write documents as files of token ids for training, and read them back."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricelake.llm.byte_bpe import byte_bpe
from pricelake.llm.packed_ids import PackedFile, pack_file
from pricelake.llm.text_blocks import code_points, ragged_ranges, text_blocks

NO_KEY = np.iinfo(np.int64).min
PIECE = 1 << 22


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_json: str,
    end_id: int = 0,
    most_ids: int = 8_000_000,
    key: str = "doc_id",
) -> None:
    """Write every text of ``docs`` as token ids, in ascending order of ``key``.

    Documents are spread over tasks by ranges of the whole-number ``key`` and
    sorted; each is encoded whole and closed with ``end_id``.  A NULL text
    is written as its end id alone, NULL keys come first, and rows with equal
    keys are kept, ordered by their text.  A task starts a new file after
    ``most_ids`` ids, so it never holds more than that and one text.  A table
    without rows makes no file.  Files appear under their final names only when
    complete, and a repeated task replaces what it wrote before.

    ``folder`` must be new and reachable from all executors.  ``index`` in it
    lists the files in order with their numbers of ids.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_bpe(tokenizer_json)
        store, path = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (
            fs.LocalFileSystem(),
            folder,
        )
        store.create_dir(f"{path}/files", recursive=True)
        part = TaskContext.get().partitionId()
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        number = 0

        def close() -> pa.RecordBatch:
            keys, counts, ids = (np.concatenate(x) for x in zip(*held))
            held.clear()
            name = f"{part:07d}-{number:05d}.ids"
            draft = f"{path}/files/_{name}-{uuid.uuid4().hex}"
            with store.open_output_stream(draft) as out:
                out.write(pack_file(keys, counts, ids))
            store.move(draft, f"{path}/files/{name}")
            return pa.RecordBatch.from_pydict({"file": [name], "ids": [len(ids)], "documents": [len(keys)]})

        total = 0
        for rows, data, bounds in text_blocks(batches):
            ids, counts = encoder.encode_block(*code_points(data, bounds))
            closed = np.full(len(ids) + len(counts), end_id, np.uint32)
            ends = np.cumsum(counts + 1)
            closed[ragged_ranges(ends - counts - 1, counts)] = ids
            keys = rows.column(0).cast(pa.int64()).fill_null(NO_KEY).to_numpy(zero_copy_only=False)
            held.append((keys, counts + 1, closed))
            total += len(closed)
            if total >= most_ids:
                yield close()
                number, total = number + 1, 0
        encoder.forget()
        if held:
            yield close()

    ordered = docs.select(F.col(key).cast("long").alias("key"), F.col("text").cast("string").alias("text"))
    tie = F.xxhash64("text")
    ordered = ordered.repartitionByRange("key", tie).sortWithinPartitions("key", tie)
    files = ordered.mapInArrow(write, "file string, ids long, documents long")
    files.write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """Read files of token ids: one row per document.

    Columns: the key, ``start`` (the number of ids in all documents before
    it) and ``token_ids`` (its ids with the end id, as little-endian unsigned
    32-bit integers).
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                file = PackedFile(data.as_buffer())
                ends = np.cumsum(file.counts)
                first = 0
                while first < len(ends):
                    before = int(ends[first] - file.counts[first])
                    last = max(int(np.searchsorted(ends, before + PIECE, side="right")), first + 1)
                    ids = file.read(before, int(ends[last - 1]))
                    bounds = np.concatenate([[0], ends[first:last] - before]).astype(np.int32) * 4
                    keys = file.keys[first:last]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([name] * len(keys)),
                            pa.array(keys, mask=keys == NO_KEY),
                            pa.array(ends[first:last] - file.counts[first:last]),
                            pa.BinaryArray.from_buffers(
                                pa.binary(), len(keys), [None, pa.py_buffer(bounds), pa.py_buffer(ids)]
                            ),
                        ],
                        names=["file", "key", "within", "token_ids"],
                    )
                    first = last

    index = spark.read.schema("file string, ids long, documents long").parquet(f"{folder}/index")
    if index.isEmpty():  # a table without rows made no file
        return spark.createDataFrame([], StructType().add(key, "long").add("start", "long").add("token_ids", "binary"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    index = index.select("file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before"))
    # One file at a time: a batch of several would hold them all in memory.
    files = (
        spark.read.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .load(f"{folder}/files")
        .select(F.element_at(F.split("path", "/"), -1).alias("file"), "content")
    )
    found = files.mapInArrow(unpack, "file string, key long, within long, token_ids binary")
    return found.join(index, "file").select(
        F.col("key").alias(key), (F.col("before") + F.col("within")).alias("start"), "token_ids"
    )
