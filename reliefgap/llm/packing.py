"""Packing tokenized documents into sequences of a fixed length.

Concatenate and cut: documents are laid end to end in the order of their
partitions.  A first pass tokenizes each partition and keeps running token
counts; partition totals, added up, give every document its global offset;
a second pass cuts the documents at multiples of the sequence length.  A
document across a boundary gives one record for each side.  All sequences
but the last are full, and the last is padded unless its length is a power
of two, so padding never exceeds one sequence.

NULL and empty texts hold only the closing id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reliefgap.llm.subwords import encode, encoder, read_ranks
from reliefgap.session import ship_package, work_dir


def tokenize(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 0) -> DataFrame:
    """Every document's ids and its place in its partition.

    Columns: the id, ``part`` (partition), ``place`` (ids before it there),
    ``size`` and ``ids`` (little-endian unsigned 32-bit integers, with
    ``end_id`` last).
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    id_type = docs.schema[id_col].dataType
    schema = T.StructType([T.StructField(id_col, id_type), T.StructField("part", T.IntegerType()), T.StructField("place", T.LongType()),
                           T.StructField("size", T.LongType()), T.StructField("ids", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, part, place = encoder(shared.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                some = batch.slice(first, 500)
                ids = [np.append(encode(vocabulary, t.as_py() or ""), end_id).astype("<u4") for t in some.column(1)]
                sizes = np.array([len(i) for i in ids], np.int64)
                places = place + np.cumsum(sizes) - sizes
                place += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.array(np.full(len(ids), part, np.int32)), pa.array(places), pa.array(sizes),
                     pa.array([i.tobytes() for i in ids], pa.binary())], [f.name for f in schema])

    return docs.select(id_col, text_col).mapInArrow(run, schema)


def pack(tokens: DataFrame, id_col: str = "doc_id", length: int = 1024) -> DataFrame:
    """Cuts tokenized documents into sequences of ``length`` ids.

    Returns one row per piece: the id, ``start`` (its document's ids before
    it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the
    sequence and ``ids``.  ``tokens`` must give the same partitions each
    time it is read, as a written table does.
    """
    # one row per partition, so both the window and the broadcast are small
    parts = tokens.groupBy("part").agg(F.sum("size").alias("total"))
    before = F.sum("total").over(Window.orderBy("part")) - F.col("total")
    placed = (tokens.join(F.broadcast(parts.select("part", before.alias("before"))), "part")
              .withColumn("begin", F.col("before") + F.col("place")))
    cut = f"""transform(sequence(begin div {length}, (begin + size - 1) div {length}), s -> named_struct(
        'sequence_id', s,
        'start', greatest(s * {length}, begin) - begin,
        'length', least((s + 1) * {length}, begin + size) - greatest(s * {length}, begin),
        'offset', greatest(s * {length}, begin) - s * {length},
        'ids', substring(ids, int(greatest(s * {length}, begin) - begin) * 4 + 1,
                         int(least((s + 1) * {length}, begin + size) - greatest(s * {length}, begin)) * 4)))"""
    return (placed.select(id_col, F.col("size").alias("doc_tokens"), F.explode(F.expr(cut)).alias("piece"))
            .select(id_col, "piece.start", "piece.length", "doc_tokens", "piece.sequence_id", "piece.offset", "piece.ids"))


def pack_documents(docs: DataFrame, ranks_path: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                   length: int = 1024) -> DataFrame:
    """Tokenizes and packs documents; see ``tokenize`` and ``pack``.

    ``ranks_path`` is a vocabulary file as ``subwords.read_ranks`` takes it.
    Ids are written once, under the session's shared checkpoint folder.
    """
    spark = docs.sparkSession
    table = work_dir(spark, "tokens")
    tokenize(docs, read_ranks(ranks_path), id_col, text_col).write.option("compression", "zstd").parquet(table)
    return pack(spark.read.parquet(table), id_col, length)
