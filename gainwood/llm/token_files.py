"""Compact token files: a corpus as token ids in ascending document order.

Ids are replaced by their frequency rank, so that the 256 most frequent take one byte and the next
65,280 two.  Lengths lie apart from the data, two bits each, four to a control byte; a reader looks
the four lengths of a control byte up in a table and gathers the data bytes without a loop.

The files are Parquet with one row per block of documents, so Spark's committer makes them whole even
if an executor is lost, and any store that Spark writes to can hold them:

* ``blocks``: ``part``, ``first_token`` (ids before the block in its part), ``doc_ids``,
  ``doc_tokens``, ``control``, ``data``
* ``ranks``: ``rank``, ``id``, ``n``
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gainwood.llm.text import over_slices
from gainwood.llm.tokens import binaries, read_vocabulary, word_encoder
from gainwood.session import output_dir, remove_written

BLOCK_TOKENS = 1 << 18
#: Data bytes of the four values that each control byte describes.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3) + 1


def pack_values(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit values."""
    values = np.ascontiguousarray(values, dtype="<u4")
    length = 1 + (values > 0xFF) + (values > 0xFFFF) + (values > 0xFFFFFF)
    codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    codes[:len(values)] = length - 1
    codes = codes.reshape(-1, 4)
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    data = values.view(np.uint8).reshape(-1, 4)[np.arange(4) < length[:, None]]
    return control.astype(np.uint8).tobytes(), data.tobytes()


def unpack_values(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` values behind control and data bytes."""
    length = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    start = np.cumsum(length) - length
    raw = np.frombuffer(data + bytes(3), np.uint8)
    values = raw[start].astype(np.uint32)
    for k in (1, 2, 3):
        more = np.flatnonzero(length > k)
        if not len(more):
            break
        values[more] |= raw[start[more] + k].astype(np.uint32) << np.uint32(8 * k)
    return values


def _token_table(docs: DataFrame, vocabulary: str, end_id: int, path: str) -> DataFrame:
    """Write (doc_id, ids) with ids as 16-bit integers where the vocabulary allows it."""

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoder = word_encoder(vocabulary)
        ids, counts = encoder.encode(batch.column("text"), end_id)
        ids = ids.astype("<u2" if encoder.size <= 1 << 16 else "<u4")
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), binaries(ids, counts)], ["doc_id", "ids"])

    table = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    table.mapInArrow(over_slices("text", encode), "doc_id long, ids binary").write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def _all_values(column: pa.Array, kind: str) -> np.ndarray:
    first, last = column.offset, column.offset + len(column)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if pa.types.is_large_binary(column.type) else np.int32)
    return np.frombuffer(memoryview(column.buffers()[2] or b"")[offsets[first]:offsets[last]], kind)


def frequency_ranks(tokens: DataFrame, kind: str) -> DataFrame:
    """Every id that occurs with its count and rank, most frequent first (ties: smaller id first).

    One row per vocabulary entry at most, whatever the size of the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            if batch.num_rows:
                more = np.bincount(_all_values(batch.column("ids"), kind), minlength=len(total))
                more[:len(total)] += total
                total = more
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["id", "n"])

    counted = tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    return counted.orderBy(F.desc("n"), "id")


def write_token_files(docs: DataFrame, path: str, vocabulary_path: str, end_id: int = 2) -> None:
    """Encode every whole text of ``docs`` (``doc_id``, ``text``; other columns are left out) under ``path``.

    A null or empty text gives the end id alone.  Rows with a null ``doc_id`` come first; rows that
    repeat a ``doc_id`` stay separate documents next to each other.  An empty table gives empty files.
    """
    spark = docs.sparkSession
    vocabulary = read_vocabulary(vocabulary_path)
    size = word_encoder(vocabulary).size
    kind = "<u2" if size <= 1 << 16 else "<u4"
    tokens = _token_table(docs, vocabulary, end_id, output_dir(spark, "token-ids"))
    ranked = [(r.id, r.n) for r in frequency_ranks(tokens, kind).collect()]  # bounded by the vocabulary
    rank_of = np.zeros(size, np.uint32)
    rank_of[[i for i, _ in ranked]] = np.arange(len(ranked))
    spark.createDataFrame([(k, i, n) for k, (i, n) in enumerate(ranked)], "rank int, id int, n long").coalesce(1).write.parquet(f"{path}/ranks")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            if not batch.num_rows:
                continue
            values = rank_of[_all_values(batch.column("ids"), kind)]
            counts = np.asarray(pc.binary_length(batch.column("ids"))).astype(np.int64) // np.dtype(kind).itemsize
            ends = np.cumsum(counts)
            at = 0
            while at < len(counts):
                first = int(ends[at - 1]) if at else 0
                to = max(at + 1, int(np.searchsorted(ends, first + BLOCK_TOKENS, "right")))
                control, data = pack_values(values[first:ends[to - 1]])
                yield pa.RecordBatch.from_pylist([{
                    "part": part, "first_token": before, "doc_ids": batch.column("doc_id").slice(at, to - at).to_pylist(),
                    "doc_tokens": counts[at:to].tolist(), "control": control, "data": data}], schema=BLOCK_SCHEMA)
                before += int(ends[to - 1]) - first
                at = to

    ordered = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    ordered.mapInArrow(blocks, BLOCKS).write.parquet(f"{path}/blocks")
    remove_written(spark, tokens)


BLOCKS = "part int, first_token long, doc_ids array<long>, doc_tokens array<long>, control binary, data binary"
BLOCK_SCHEMA = pa.schema([("part", pa.int32()), ("first_token", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())), ("control", pa.binary()), ("data", pa.binary())])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``,
    ``token_ids`` (little-endian unsigned 32-bit integers)."""
    ids = np.array([r.id for r in spark.read.parquet(f"{path}/ranks").orderBy("rank").select("id").collect()], "<u4")
    blocks = spark.read.parquet(f"{path}/blocks")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                counts = np.array(block["doc_tokens"], np.int64)
                values = ids[unpack_values(block["control"], block["data"], int(counts.sum()))]
                start = block["first_token"] + np.cumsum(counts) - counts
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block["part"]] * len(counts), pa.int32()), pa.array(block["doc_ids"], pa.int64()), pa.array(start), pa.array(counts), binaries(values, counts)],
                    ["part", "doc_id", "in_part", "n_tokens", "token_ids"])

    docs = blocks.mapInArrow(decode, "part int, doc_id long, in_part long, n_tokens long, token_ids binary")
    totals = blocks.groupBy("part").agg(F.sum(F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("total"))
    # one row per written part: the running total over parts is short at any size of corpus
    before = totals.selectExpr("part", "coalesce(sum(total) OVER (ORDER BY part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0L) AS before")
    return docs.join(F.broadcast(before), "part").select("doc_id", (F.col("before") + F.col("in_part")).alias("start"), "n_tokens", "token_ids")
