"""Packing tokenised documents into training sequences of a fixed size.

Hierarchical best fit.  Every partition packs its own pieces, largest first,
each into the fullest sequence with room for it.  Nearly full sequences are
done.  The others are dealt anew, as items of the next best-fit round, until one
task holds them all or a round hardly joins any.  A task never holds many more
than ``GROUP`` items.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyrank.llm import words as W
from skyrank.sources.storage import checkpoint

SEQUENCE = 2048
GROUP = 50_000
NEARLY_FULL = 0.995
# rounds go on while they lower the number of open sequences by this share
LEAST_GAIN = 0.05
END = 0

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}


def load_tokenizer(folder: str, name: str = "byte_bpe_50k"):
    """The byte-level BPE whose ranks are in ``<folder>/<name>.tiktoken``; it gives the ids of ``<name>.json``."""
    import tiktoken

    with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None, key: str = "doc_id", text: str = "text",
                 size: int = SEQUENCE) -> DataFrame:
    """Cut every document's token ids, closed by id 0, into pieces of at most ``size``.

    Returns ``key``, ``piece`` (from 0), ``start``, ``length`` and ``ids_crc32``
    (of the ids as little-endian 32-bit numbers).  Only the first piece may be
    shorter than ``size``.  A missing text is empty: one piece with id 0 alone.
    ``tokenizer_dir`` defaults to the variable TOKENIZER_DIR of each executor.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_tokenizer(tokenizer_dir or os.environ["TOKENIZER_DIR"])
        for batch in W.slices(batches, text):
            rows = []
            for row, body in enumerate(batch.column(text).to_pylist()):
                ids = np.append(encoding.encode_to_numpy(body or "", allowed_special="all"), END).astype("<u4")
                ends = range((len(ids) - 1) % size + 1, len(ids) + 1, size)
                start = 0
                for piece, end in enumerate(ends):
                    rows.append((row, piece, start, end - start, zlib.crc32(ids[start:end])))
                    start = end
            row, *rest = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.record_batch([batch.column(key).take(pa.array(row)), pa.array(rest[0].astype(np.int32)), *map(pa.array, rest[1:])],
                                  [key, "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(cut, f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, size: int) -> np.ndarray:
    """Bin of every item: largest first, each into the fullest bin with room."""
    room: list[list[int]] = [[] for _ in range(size + 1)]
    open_rooms = 0  # bit r is set if some bin has exactly r left
    bins = 0
    place = np.zeros(len(lengths), np.int64)
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = open_rooms >> length
        if fitting:
            left = length + (fitting & -fitting).bit_length() - 1
            into = room[left].pop()
            if not room[left]:
                open_rooms ^= 1 << left
        else:
            left, into = size, bins
            bins += 1
        place[item] = into
        left -= length
        if left:
            room[left].append(into)
            open_rooms |= 1 << left
    return place


def pack(items: DataFrame, length: str = "length", size: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to items of at most ``size``, so that they fill few sequences.

    A sequence's offsets have no gaps.  Ids are unique, not consecutive.
    Columns named like an added one are replaced.
    """
    items = checkpoint(items.drop("sequence_id", "offset"))
    member = F.struct(*items.columns)
    bins = items.select(F.col(length).cast("long").alias("used"), F.array(member).alias("members"))
    schema = f"used long, members {bins.schema['members'].dataType.simpleString()}"

    def join(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        used = table.column("used").to_numpy()
        place = best_fit(used, size)
        order = np.argsort(place, kind="stable")
        members = table.column("members").combine_chunks().take(pa.array(order))
        inside = np.r_[0, np.cumsum(members.value_lengths().to_numpy(zero_copy_only=False))]
        first = np.r_[0, np.cumsum(np.bincount(place))]
        return pa.record_batch({"used": np.bincount(place, used).astype(np.int64),
                                "members": pa.ListArray.from_arrays(pa.array(inside[first].astype(np.int32)), members.flatten())})

    def pack_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            while batch.num_rows:
                take = min(batch.num_rows, GROUP - count)
                held.append(batch.slice(0, take))
                count += take
                batch = batch.slice(take)
                if count == GROUP:
                    yield join(held)
                    held, count = [], 0
        if count:
            yield join(held)

    done = []
    open_bins, n = bins, items.count()
    while n:
        before = n
        packed = checkpoint(open_bins.repartition(-(-n // GROUP)).mapInArrow(pack_group, schema))
        done.append(packed.where(F.col("used") >= NEARLY_FULL * size))
        open_bins = packed.where(F.col("used") < NEARLY_FULL * size)
        n = open_bins.count()
        if before <= GROUP or n > (1 - LEAST_GAIN) * before:  # what is left does not fit together
            done.append(open_bins)
            break
    full = done[0] if done else bins
    for more in done[1:]:
        full = full.unionByName(more)
    placed = T.StructType([*items.schema.fields, T.StructField("offset", T.LongType()), T.StructField("sequence_id", T.LongType())])

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = batch.column("members").value_lengths().to_numpy(zero_copy_only=False)
            members = batch.column("members").flatten()
            lengths = members.field(length).to_numpy(zero_copy_only=False).astype(np.int64)
            before = np.r_[0, np.cumsum(lengths)]
            first = np.repeat(before[np.cumsum(counts) - counts], counts)
            yield pa.record_batch([*members.flatten(), pa.array(before[:-1] - first), batch.column("id").take(
                pa.array(np.repeat(np.arange(len(counts)), counts)))], placed.names)

    return full.select(F.monotonically_increasing_id().alias("id"), "members").mapInArrow(lay_out, placed)
