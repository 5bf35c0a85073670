"""BPE encoding through a table of distinct words, and decoding.

Texts are cut into words in blocks of a few megabytes.  Every block sends each
of its distinct words once to the task that looks after that word, which encodes
a word once for the whole corpus, and the ids come back to the block and are put
in the places where the word stands.  A very frequent word thus costs one entry
a block, however often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType
from tokenizers import Tokenizer

from pricelake.llm.byte_bpe import WordIds, byte_bpe, byte_letters
from pricelake.llm.hashes import word_hashes
from pricelake.llm.storage import quoted
from pricelake.llm.text_blocks import code_points, give_back_memory, ragged_ranges, small_batches, text_blocks, utf8_arrays

WORDS_AT_ONCE = 1 << 17


def pack_words(words: list[str]) -> bytes:
    """Words as compressed Arrow data, far smaller in a shuffle than a list of strings."""
    sink = pa.BufferOutputStream()
    batch = pa.record_batch([pa.array(words, pa.string())], names=["word"])
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack_words(words: pa.BinaryScalar) -> pa.Array:
    return pa.ipc.open_stream(words.as_buffer()).read_next_batch().column(0)


def first_letters(points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Numbers that bring words with the same beginning together, so that they take less room when compressed."""
    found = np.zeros(len(starts), np.int64)
    for at in (starts + i for i in range(5)):
        found = found << 12 | np.where(at < ends, np.minimum(points[np.minimum(at, len(points) - 1)], 4095), 0)
    return found


def pack_numbers(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """One row of compressed numbers up to each of ``ends``."""
    return pa.array([pa.compress(part.tobytes(), "zstd", asbytes=True) for part in np.split(values, ends[:-1])], pa.binary())


def unpack_numbers(rows: list[bytes], sizes: list[int], kind: np.dtype) -> np.ndarray:
    parts = [pa.decompress(row, n * kind.itemsize, "zstd") for row, n in zip(rows, sizes)]
    return np.concatenate([np.zeros(0, kind), *(np.frombuffer(part, kind) for part in parts)])


def encode(docs: DataFrame, tokenizer_json: str, block_bytes: int = 1 << 21) -> DataFrame:
    """Replace ``text`` by ``token_ids``, the ids of the whole text.

    The ids are those of ``Tokenizer.encode(text, add_special_tokens=False)``
    for a byte-level tokenizer, without truncation or padding, stored as
    little-endian unsigned 32-bit integers; ``decode`` gives the text back.  A
    NULL or empty text has no ids.  Repeated rows, NULLs and all other columns
    are kept; a column ``token_ids`` is replaced.  Texts are cut into words in
    blocks of about ``block_bytes``, or of one longer text.

    ``docs`` is read twice and must give its rows in the same order both times,
    as files do; the job fails if it does not.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    others = [F.col(quoted(c)) for c in docs.columns if c not in ("text", "token_ids")]
    rows = docs.select(F.struct(*others, F.lit(0).alias("_")).alias("row"), "text")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Blocks of texts with the number of every word in the block's distinct words, ordered by bucket and beginning."""
        encoder = byte_bpe(tokenizer_json)
        first_block = TaskContext.get().partitionId() << 32
        for block, (rows, data, bounds) in enumerate(text_blocks(batches, most_bytes=block_bytes), first_block):
            text, points, bounds = code_points(data, bounds)
            special = encoder.holds_added_token(text)
            whole = [special and encoder.holds_added_token(text[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            starts = encoder.splitter.word_starts(points, bounds)
            names = word_hashes(points, starts)
            distinct, at, which = np.unique(names, return_index=True, return_inverse=True)
            ends = np.append(starts, len(points))
            order = np.lexsort((first_letters(points, ends[at], ends[at + 1]), distinct % np.uint64(buckets)))
            rank = np.empty(len(order), np.int32)
            rank[order] = np.arange(len(order))
            slots = rank[which]
            words = [text[ends[i] : ends[i + 1]] for i in at[order]]
            yield block, rows, text, bounds, np.searchsorted(starts, bounds), slots, words, distinct[order], whole

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For every block and bucket, the distinct words."""
        for block, *_, words, names, _ in split(batches):
            bucket, at, n = np.unique(names % np.uint64(buckets), return_index=True, return_counts=True)
            words = [pack_words(words[a : a + k]) for a, k in zip(at, n)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket.astype(np.int32)), pa.array(np.full(len(n), block)), pa.array(n.astype(np.int32)), pa.array(words, pa.binary())],
                names=["bucket", "block", "n", "words"],
            )

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Ids in place of words; all uses of a word are in one bucket, which encodes it once."""
        encoder = byte_bpe(tokenizer_json)
        for rows in small_batches(batches, "n", WORDS_AT_ONCE):
            data, bounds = utf8_arrays(pa.chunked_array([unpack_words(words) for words in rows.column("words")], pa.string()))
            ids, counts = encoder.encode_words_once(*code_points(data, bounds))
            last = np.cumsum(rows.column("n").to_numpy())
            ends = np.append(0, np.cumsum(counts))[last]
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("bucket"),
                    rows.column("block"),
                    rows.column("n"),
                    pa.array(np.diff(ends, prepend=0).astype(np.int32)),
                    pack_numbers(counts.astype(np.int32), last),
                    pack_numbers(ids.astype(encoder.kind_of_ids), ends),
                ],
                names=["bucket", "block", "n", "n_ids", "counts", "ids"],
            )
        encoder.forget()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each block: its documents and the slots of their words, low bytes first, which compresses best."""
        for block, rows, text, bounds, first, slots, words, _, whole in split(batches):
            special = [text[a:b] if w else None for w, a, b in zip(whole, bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([block]),
                    pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows.column("row")),
                    pa.array([np.diff(first).tolist()], pa.list_(pa.int32())),
                    pa.array([pa.compress(slots.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)]),
                    pa.array([len(words)], pa.int32()),
                    pa.array([special], pa.list_(pa.string())),
                ],
                names=["block", "rows", "words", "slots", "distinct", "special"],
            )

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Put the ids of all words in their places."""
        encoder = byte_bpe(tokenizer_json)
        for batch in batches:
            for documents, words, slots, distinct, special, found in zip(*batch.columns):
                first = np.append(0, np.cumsum(words.values.to_numpy(), dtype=np.int64))
                slots = np.frombuffer(pa.decompress(slots.as_buffer(), int(first[-1]) * 4, "zstd"), np.uint8)
                slots = slots.reshape(4, -1).T.copy().view(np.int32)[:, 0]
                found = {c: [f[c] for f in found.as_py() or []] for c in ("n", "n_ids", "counts", "ids")}
                counts = unpack_numbers(found["counts"], found["n"], np.dtype(np.int32))
                if len(counts) != distinct.as_py():
                    raise ValueError("the documents came in another order when they were read again")
                table = WordIds().extended(counts, unpack_numbers(found["ids"], found["n_ids"], encoder.kind_of_ids))
                before = np.append(0, np.cumsum(table.counts[slots]))[first] * 4
                data = table.spell(slots).tobytes()
                ids = [data[a:b] for a, b in zip(before[:-1], before[1:])]
                for i, text in enumerate(special.as_py()):
                    if text is not None:
                        ids[i] = encoder.encode_texts([text])[1].tobytes()
                yield pa.RecordBatch.from_arrays([documents.values, pa.array(ids, pa.binary())], names=["row", "token_ids"])
        give_back_memory()

    placed = (
        rows.mapInArrow(distinct_words, "bucket int, block long, n int, words binary")
        .repartition(buckets, "bucket")
        .mapInArrow(encode_words, "bucket int, block long, n int, n_ids int, counts binary, ids binary")
        .groupBy("block")
        .agg(F.sort_array(F.collect_list(F.struct("bucket", "n", "n_ids", "counts", "ids"))).alias("found"))
    )
    row = rows.schema["row"].dataType
    packed = rows.mapInArrow(
        pack,
        StructType()
        .add("block", "long")
        .add("rows", ArrayType(row))
        .add("words", ArrayType(IntegerType()))
        .add("slots", "binary")
        .add("distinct", "integer")
        .add("special", ArrayType(StringType())),
    )
    joined = packed.join(placed, "block", "left").drop("block")
    encoded = joined.mapInArrow(unpack, StructType().add("row", row).add("token_ids", "binary"))
    return encoded.select(*[F.col(f"row.{quoted(c)}") for c in row.names[:-1]], "token_ids")


def decode(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """Replace ``token_ids`` by the ``text`` they spell.

    Equals ``Tokenizer.decode(ids, skip_special_tokens=False)``: ids outside the
    vocabulary are left out and bytes that form no character become U+FFFD.
    NULL ids give empty text.
    """

    def join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts, lengths, letters = pieces(tokenizer_json)
        counted = (b.append_column("n", pc.divide(pc.binary_length(b.column("token_ids")).fill_null(0), 4)) for b in batches)
        for rows in small_batches(counted, "n", 1 << 18):
            ids = np.frombuffer(b"".join(i.as_py() or b"" for i in rows.column("token_ids")), np.uint32)
            ids = np.minimum(ids, len(starts) - 1)
            data = letters[ragged_ranges(starts[ids], lengths[ids])].tobytes()
            ends = np.concatenate([[0], np.cumsum(lengths[ids])])
            ends = ends[np.concatenate([[0], np.cumsum(rows.column("n").to_numpy())])]
            texts = [data[a:b].decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([rows.column("row"), pa.array(texts, pa.string())], names=["row", "text"])

    others = [F.col(quoted(c)) for c in encoded.columns if c not in ("text", "token_ids")]
    rows = encoded.select(F.struct(*others, F.lit(0).alias("_")).alias("row"), "token_ids")
    row = rows.schema["row"].dataType
    texts = rows.mapInArrow(join_pieces, StructType().add("row", row).add("text", "string"))
    return texts.select(*[F.col(f"row.{quoted(c)}") for c in row.names[:-1]], "text")


@lru_cache(maxsize=2)
def pieces(tokenizer_json: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of every id: where they start, how many there are, and all of them.

    The table is as long as the vocabulary; its last entry is an empty piece.
    """
    byte_of = {letter: byte for byte, letter in byte_letters().items()}
    vocabulary = Tokenizer.from_str(tokenizer_json).get_vocab(with_added_tokens=True)
    table = [b""] * (max(vocabulary.values()) + 2)
    for token, i in vocabulary.items():
        known = all(ord(c) in byte_of for c in token)
        table[i] = bytes(byte_of[ord(c)] for c in token) if known else token.encode()
    lengths = np.array([len(p) for p in table])
    return np.cumsum(lengths) - lengths, lengths, np.frombuffer(b"".join(table), np.uint8)
