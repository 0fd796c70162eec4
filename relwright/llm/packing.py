"""Packing of tokenised documents into training sequences of a fixed length, by best-two-fit.

A sequence is filled greedily, each time with the longest piece that still fits. If a gap
is left, the smallest piece is taken out again and the two unpacked pieces are sought that
fill the widened gap best. Both steps need only the number of unpacked pieces of each
length, held as bits of one whole number, so a search costs a few shifts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relwright.llm.byte_tokens import ByteTokens
from relwright.sources.tables import read_table, stage

CAPACITY = 2048
#: Id after the last token of every document.
END = 0
#: Pieces that one task packs at a time. Each such part leaves a sequence or two part empty.
PART = 8192


def best_two(sizes: dict[int, int], capacity: int) -> Iterator[list[int]]:
    """Pack ``sizes`` (length to number of pieces, lengths 1 to ``capacity``): the lengths in each sequence."""
    left = {n: k for n, k in sizes.items() if k}
    here = sum(1 << n for n in left)
    mirrored = sum(1 << (capacity - n) for n in left)

    def take(n: int) -> int:
        nonlocal here, mirrored
        left[n] -= 1
        if not left[n]:
            here ^= 1 << n
            mirrored ^= 1 << (capacity - n)
        return n

    def put_back(n: int) -> None:
        nonlocal here, mirrored
        left[n] += 1
        here |= 1 << n
        mirrored |= 1 << (capacity - n)

    while here:
        packed, gap = [], capacity
        while fits := here & ((2 << gap) - 1):
            packed.append(take(fits.bit_length() - 1))
            gap -= packed[-1]
        if gap and len(packed) > 1:
            smallest = packed[-1]
            for total in range(gap + smallest, smallest, -1):
                pairs = here & (mirrored >> (capacity - total))  # lengths n for which total - n is there too
                if total % 2 == 0 and pairs >> (total // 2) & 1 and left[total // 2] < 2:
                    pairs ^= 1 << (total // 2)
                if pairs:
                    packed.pop()
                    n = pairs.bit_length() - 1
                    packed += [take(n), take(total - n)]
                    put_back(smallest)
                    break
        yield packed


def places(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece, numbered from 0, and its place there; equal lengths are dealt in the order given."""
    if len(lengths) and not (1 <= lengths.min() and lengths.max() <= capacity):
        raise ValueError(f"pieces must hold 1 to {capacity} tokens")
    order = np.argsort(lengths, kind="stable")
    values, first, counts = np.unique(lengths[order], return_index=True, return_counts=True)
    following = dict(zip(values.tolist(), first.tolist(), strict=True))
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i, packed in enumerate(best_two(dict(zip(values.tolist(), counts.tolist(), strict=True)), capacity)):
        at = 0
        for n in packed:
            row = order[following[n]]
            following[n] += 1
            sequence[row], offset[row] = i, at
            at += n
    return sequence, offset


def pack(pieces: DataFrame, length: str = "length", capacity: int = CAPACITY, part: int = PART) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place in the sequence; columns of these names are replaced.

    Rows are dealt evenly into parts of about ``part`` rows, each packed by one task, so
    work and memory of a task stay the same at any number of rows. Every length must be 1
    to ``capacity``, else the job fails. Repeated rows are packed one by one; an empty
    table stays empty.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    # Stored, so that the rows keep their numbers if a task runs again.
    stored = stage(pieces.select(F.struct(*kept).alias("row"), F.col(length).cast("int").alias("size")), "pieces")
    parts = -(-stored.count() // part)
    dealt = stored.withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.pmod("at", F.lit(max(1, parts))))

    def fill(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("at")
        sequence, offset = places(rows["size"].to_numpy(), capacity)
        ids = (rows["part"].to_numpy() << 32) + sequence
        return pa.table({"row": rows["row"], "sequence_id": ids, "offset": offset})

    schema = T.StructType([stored.schema["row"], T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return dealt.groupBy("part").applyInArrow(fill, schema).select("row.*", "sequence_id", "offset")


def token_bytes(spark: SparkSession, path: str | None = None):
    """A function from a text column to its ids and END, as little-endian 32-bit numbers; null counts as empty."""
    sent = spark.sparkContext.broadcast(ByteTokens(path))

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: np.array([*sent.value.encode(t or "", special=True), END], "<u4").tobytes())

    return encode


def cut(docs: DataFrame, path: str | None = None, text: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """The pieces of each document: its other columns, ``piece``, ``start``, ``length`` and ``ids`` (little-endian, 32 bits each).

    A document of more than ``capacity`` tokens is cut from its end, so only its first piece
    can be shorter. Null and empty texts are one piece that holds END alone.
    """
    made = ("piece", "start", "length", "ids", "all", "n")
    kept = [c for c in docs.columns if c not in (text, *made)]
    coded = docs.select(*kept, token_bytes(docs.sparkSession, path)(text).alias("all"))
    counted = coded.withColumn("n", F.expr("octet_length(all) div 4"))
    pieces = counted.select("*", F.explode(F.sequence(F.lit(0), F.expr(f"cast((n - 1) div {capacity} as int)"))).alias("piece"))
    end = F.expr(f"n - ((n - 1) div {capacity} - piece) * {capacity}")
    placed = pieces.withColumn("start", F.greatest(end - capacity, F.lit(0)).cast("long")).withColumn("length", end.cast("long") - F.col("start"))
    return placed.select(*kept, "piece", "start", "length", F.expr("substring(all, cast(start * 4 + 1 as int), cast(length * 4 as int))").alias("ids"))


def sequences(packed: DataFrame) -> DataFrame:
    """One row per sequence with its ``ids``, from packed pieces that still hold theirs."""
    inside = F.array_sort(F.collect_list(F.struct("offset", "ids")))  # at most as many as a sequence has tokens
    joined: Column = F.aggregate(inside, F.lit(b""), lambda all, x: F.concat(all, x["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))


def run_pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    pieces = cut(read_table(spark, folder, "documents").select("doc_id", "text"))
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
