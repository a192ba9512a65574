"""Removal of passages that occur more than once in a corpus.

A byte goes if a string of ``length`` bytes that covers it also starts
anywhere else, in the same text or another.  Every such string contains an
anchor, the byte n-gram with the smallest hash in it, so equal strings have
equal anchors at equal distances.  Neighbouring strings with the same anchor
form a stretch.  Stretches are grouped by anchor: where whole stretches are
equal, all their strings repeat; stretches that merely share their anchor with
another are cut into short ones, which are compared if what all their strings
cover is equal.  Single strings are compared only where short stretches differ.

Passages are also found by words, whatever their size in bytes: a sequence of
words is searched for like a string, with a hash of each word for a byte.

Strings are compared by 128 bits of hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reliefgap.llm.text import whole
from reliefgap.session import ship_package, work_dir

#: Strings of a long text that are handled at once.
CHUNK = 1 << 20
#: Rows that a task hands over at once, at least.
HELD = 1 << 16
_BASE = 0x9E3779B97F4A7C15 | 5  # odd, so it has an inverse
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64)


def bytes_of(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8)


def words_of(data: bytes) -> np.ndarray:
    """A hash of each word."""
    words = data.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


class Hashes:
    """Hashes of all substrings of some bytes or words, from running sums."""

    def __init__(self, data: np.ndarray):
        values = _BYTES[data] if data.dtype == np.uint8 else data
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * _powers(_BASE, len(values)), dtype=np.uint64)])
        self._shift = _powers(_INVERSE, len(values) + 1)

    def of(self, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        x = (self._sums[start + size] - self._sums[start]) * self._shift[start]
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(32))


@cache
def _table(base: int, bits: int) -> np.ndarray:
    out = np.full(1 << bits, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    return _table(base, max(n, 1 << 12).bit_length())[:n]


def stretches(data: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """First and last string start of each stretch, its anchor's place and
    hash, and the hash of the whole stretch with that place in it."""
    hashes, strings, width = Hashes(data), len(data) - length + 1, length - gram + 1
    grams = np.arange(len(data) - gram + 1)
    rank = (hashes.of(grams, gram) & np.uint64(0xFFFFFFFF00000000)) | grams.astype(np.uint64)
    blocks = np.full(-(-len(rank) // width) * width, np.iinfo(np.uint64).max)
    blocks[:len(rank)] = rank
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(back[:strings], ahead[width - 1:width - 1 + strings]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    low = np.flatnonzero(np.diff(anchor, prepend=-1))
    high = np.append(low[1:], strings) - 1
    at = anchor[low]
    whole_hash = hashes.of(low, high - low + length) ^ ((at - low).astype(np.uint64) * np.uint64(_BASE))
    return low, high, at, hashes.of(at, gram), whole_hash


def cut_stretches(data: np.ndarray, found: tuple[np.ndarray, ...], length: int, step: int) -> tuple[np.ndarray, ...]:
    """Stretches (low, high, at, anchor) in parts of at most ``step`` strings,
    cut at fixed distances from the anchor: what ``stretches`` returns, but
    with what all strings of a part cover added to the anchor's hash, and the
    stretch that each part is of."""
    low, high, at, anchor = found
    hashes, strings = Hashes(data), high - low + 1
    of = np.repeat(np.arange(len(low)), strings)
    start = np.arange(len(of)) + np.repeat(low - np.cumsum(strings) + strings, strings)
    part = (at[of] - start) // step
    first = np.flatnonzero((np.diff(part, prepend=-1) != 0) | (np.diff(of, prepend=-1) != 0))
    low, high, of = start[first], start[np.append(first[1:], len(start)) - 1], of[first]
    core = hashes.of(at[of] - part[first] * step, length - step + 1)
    return low, high, at[of], core ^ (anchor[of].view(np.uint64) * np.uint64(_BASE)), hashes.of(low, high - low + length), of


def _columns(rows: pa.ListScalar) -> list[np.ndarray]:
    """The fields of an array of structs."""
    return [c.to_numpy() for c in rows.values.flatten()] if rows.is_valid else []


def _rows(docs: DataFrame, work, schema: str) -> DataFrame:
    """Applies ``work`` to each row's cells; it yields tuples of columns."""
    kinds = T._parse_datatype_string(schema)

    def together(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).view(np.int64)) for c in zip(*held)], kinds.fieldNames())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in zip(*batch.columns):
                for columns in work(*[_columns(c) if isinstance(c, pa.ListScalar) else c.as_py() for c in row]):
                    held.append(columns)
                    size += len(columns[0])
                    if size >= HELD:
                        yield together(held)
                        held, size = [], 0
        if held:
            yield together(held)

    return docs.mapInArrow(run, kinds)


def _written(rows: DataFrame) -> DataFrame:
    """The rows read back from a compressed table in the shared folder."""
    path = work_dir(rows.sparkSession, "passages")
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.parquet(path)


def _settled(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stretches found more than once, and by ``mark`` one of each different
    stretch whose anchor another one shares, if any of them was found once.

    ``copies`` tells how many stretches a row stands for; if more than one,
    they are known to repeat.
    """
    kinds = _written(rows.groupBy("anchor", "stretch").agg(F.sum("copies").alias("found")))
    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("found").alias("fewest")).where("kinds > 1 and fewest = 1")
    mixed = _written(mixed.select(F.col("anchor").alias("of")))
    met = kinds.join(mixed, F.col("anchor") == F.col("of"), "left").where("found > 1 or of is not null")
    met = met.select(F.col("anchor").alias("a"), F.col("stretch").alias("s"), "found", F.col("of").isNotNull().alias("mixed"))
    met = _written(rows.join(met, (F.col("anchor") == F.col("a")) & (F.col("stretch") == F.col("s"))).drop("a", "s"))
    one = met.where("mixed").groupBy("anchor", "stretch").agg(F.min(F.struct("mark", "by_words", "low", "high", "at", "found")).alias("one"))
    parts = F.collect_list(F.struct("one.by_words", "one.low", "one.high", "one.at", "anchor", "one.found")).alias("parts")
    return met.where("found > 1 and copies = 1").select("mark", "by_words", "low", "high"), _written(one.groupBy(F.col("one.mark").alias("in")).agg(parts))


def repeated_starts(texts: DataFrame, length: int, words: int) -> DataFrame:
    """Runs (mark, by_words, low, high) of starts of strings that occur again:
    strings of ``length`` bytes, or sequences of so many ``words`` if by_words
    is 1, whose starts count words.

    ``texts`` has ``mark``, which tells rows apart, and ``data``, the bytes.
    """
    # short anchors lie further apart; those of bytes must not be common by chance
    units = [(bytes_of, length, length // 2), (words_of, words, words // 5 + 1)]
    schema = "mark long, by_words long, low long, high long, at long, anchor long, stretch long"

    def cut(mark: int, data: bytes):
        for by_words, (read, size, gram) in enumerate(units):
            values = read(data)
            for first in range(0, len(values) - size + 1, CHUNK):
                low, high, at, anchor, stretch = stretches(values[first:first + CHUNK + size - 1], size, gram)
                yield np.full(len(low), mark), np.full(len(low), by_words), low + first, high + first, at + first, anchor, stretch

    def cut_again(found: DataFrame, short: bool) -> DataFrame:
        def cut(mark: int, data: bytes, parts: list[np.ndarray]):
            for by_words, (read, size, gram) in enumerate(units):
                low, high, at, anchor, copies = (c[parts[0] == by_words] for c in parts[1:])
                values = read(data) if len(low) else None
                for some in (np.flatnonzero(low // CHUNK == n) for n in np.unique(low // CHUNK)):
                    first = low[some].min()
                    *places, anchors, stretch, of = cut_stretches(
                        values[first:high[some].max() + size], (low[some] - first, high[some] - first, at[some] - first, anchor[some]),
                        size, math.isqrt(size - gram) if short else 1)
                    yield (np.full(len(of), mark), np.full(len(of), by_words), *(p + first for p in places), anchors, stretch, copies[some][of])

        joined = texts.join(found, F.col("mark") == F.col("in")).select("mark", "data", "parts")
        return _written(_rows(joined, cut, f"{schema}, copies long"))

    rows = _written(_rows(texts, cut, schema))
    # most anchors occur once, and their stretches are left out at the start
    shared = _written(rows.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select(F.col("anchor").alias("of")))
    rows = _written(rows.join(shared, F.col("anchor") == F.col("of"), "left_semi")).withColumn("copies", F.lit(1))
    whole_ones, open_ = _settled(rows)
    short_ones, open_ = _settled(cut_again(open_, True))
    single = cut_again(open_, False)
    again = single.groupBy("anchor", "stretch").agg(F.count("*").alias("n"), F.min("copies").alias("fewest")).where("n > 1 and fewest = 1")
    more = single.where("copies = 1").join(again, ["anchor", "stretch"], "left_semi").select("mark", "by_words", "low", "high")
    return whole_ones.unionByName(short_ones).unionByName(more)


def merged(low: np.ndarray, high: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of what the strings of sorted runs of starts cover."""
    end = np.maximum.accumulate(high + length)
    new = np.flatnonzero(low[1:] > end[:-1]) + 1
    return low[np.append(0, new)[:len(low)]], end[np.append(new, len(low))[:len(low)] - 1]


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400, words: int = 51) -> DataFrame:
    """Every document's bytes without repeated passages.

    Columns: the id, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs),
    ``spans`` (their start and end), ``n_repeated_words`` and ``kept`` (the
    bytes left).  NULL counts as empty; texts shorter than ``length`` stay whole.

    ``n_repeated_words`` counts the words in sequences of so many ``words`` or
    more that occur again, however they are spaced.  Such a passage can be too
    short in bytes to be removed.
    """
    ship_package(docs.sparkSession)
    text = whole(text_col)
    texts = docs.select(F.xxhash64(F.col(id_col).cast("string"), text).alias("mark"), F.col(id_col).alias("id"), text.cast("binary").alias("data"))
    starts = repeated_starts(texts.select("mark", "data").where(F.length("data") >= min(length, 2 * words - 1)), length, words)
    runs = _written(starts.groupBy(F.col("mark").alias("in")).agg(F.sort_array(F.collect_set(F.struct("by_words", "low", "high"))).alias("runs")))
    kinds = T.StructType([T.StructField("id", docs.schema[id_col].dataType), *T._parse_datatype_string(
        "n_bytes long, n_removed long, n_spans long, spans array<struct<start: long, end: long>>, n_repeated_words long, kept binary")])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for data, found in zip(batch.column(1), batch.column(2)):
                data, spans, repeated = data.as_py(), [], 0
                if found.is_valid:
                    by_words, low, high = _columns(found)
                    cut_at = np.searchsorted(by_words, 1)
                    spans = [{"start": a, "end": b} for a, b in zip(*(x.tolist() for x in merged(low[:cut_at], high[:cut_at], length)))]
                    starts, ends = merged(low[cut_at:], high[cut_at:], words)
                    repeated = int((ends - starts).sum())
                kept = b"".join(data[a:b] for a, b in zip([0, *(s["end"] for s in spans)], [*(s["start"] for s in spans), len(data)]))
                out.append((len(data), len(data) - len(kept), len(spans), spans, repeated, kept))
            columns = list(zip(*out)) or [[]] * 6
            types = [pa.int64()] * 3 + [pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c, t) for c, t in zip(columns, types)]], kinds.fieldNames())

    joined = texts.join(runs, F.col("mark") == F.col("in"), "left").select("id", "data", "runs")
    return joined.mapInArrow(cut, kinds).withColumnRenamed("id", id_col)
