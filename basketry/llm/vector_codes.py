"""Short codes for integer vectors, by one codebook for each part of a vector.

Vectors are cut into equal parts, and every part is replaced by the nearest
entry of its position's codebook.  Parts that start alike are compared with
the entries together: sorted, the distinct parts of a block of vectors form a
trie, and the distances from a prefix to all entries are worked out once and
handed down to everything below it.  The trie is walked depth first, so only
one slab of distance vectors is held for each level.

No part is ever shuffled: tasks send home the weighted sums of their own
vectors, whose number depends on the codebooks alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.tables import saved

#: Larger components count as this large, which keeps all sums exact in 64 bits.
LARGEST = 1 << 24
_BLOCK_VALUES = 1 << 22
#: Sums per label are broadcast up to so many labels and joined by a shuffle beyond.
MOST_BROADCAST_LABELS = 100_000


def nearest_entries(parts: np.ndarray, codebook: np.ndarray, slab: int = 4096) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each part and its squared distance; ties go to the lower index.

    ``parts`` holds distinct rows in lexicographic order.
    """
    count, depth = parts.shape
    nearest, error = np.zeros(count, np.int64), np.zeros(count, np.int64)
    if not count:
        return nearest, error
    differs = np.ones((count, depth + 1), bool)
    differs[1:, :depth] = parts[1:] != parts[:-1]
    differs[0, 1:] = False
    fresh = differs.argmax(1)  # the level at which a row leaves the path of the row before it
    # A slab: nodes of one level by their first rows, the row after the last, and each one's parent.
    waiting = [(0, np.zeros(1, np.int64), count, np.zeros((1, len(codebook)), np.int64), np.zeros(1, np.int64))]
    while waiting:
        level, rows, end, above, parent = waiting.pop()
        shared = above[parent]
        if level:
            shared = shared + (parts[rows, level - 1][:, None] - codebook[:, level - 1]) ** 2
        if level == depth:
            nearest[rows] = shared.argmin(1)
            error[rows] = shared[np.arange(len(rows)), nearest[rows]]
            continue
        below = rows[0] + np.flatnonzero(fresh[rows[0]:end] <= level)
        owner = np.searchsorted(rows, below, side="right") - 1
        for at in reversed(range(0, len(below), slab)):
            last = below[at + slab] if at + slab < len(below) else end
            waiting.append((level + 1, below[at:at + slab], last, shared, owner[at:at + slab]))
    return nearest, error


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; components that a vector lacks count as zero."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    rows = np.repeat(np.arange(len(lengths)), lengths)
    places = np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out = np.zeros((len(lengths), width), np.int64)
    out[rows, places] = np.clip(vectors.flatten().to_numpy(zero_copy_only=False), -LARGEST, LARGEST)
    return out


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Arrow batches joined to blocks of a few million components."""
    held = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) * width >= _BLOCK_VALUES:
            table = pa.Table.from_batches(held)
            yield table, _matrix(table["vector"].combine_chunks(), width)
            held = []
    if held:
        table = pa.Table.from_batches(held)
        yield table, _matrix(table["vector"].combine_chunks(), width)


def _assign(matrix: np.ndarray, codebooks: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """For each part position: its distinct parts, how often each occurs, each row's part, nearest entries and errors."""
    size = codebooks.shape[2]
    for part, codebook in enumerate(codebooks):
        distinct, of_row, times = np.unique(matrix[:, part * size:(part + 1) * size], axis=0, return_inverse=True, return_counts=True)
        yield distinct, times, of_row.reshape(-1), *nearest_entries(distinct, codebook)


def _entry_sums(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Per part, entry and position the sum of the parts nearest to the entry; the last position counts them."""
    parts, entries, size = codebooks.shape

    def sums(batches):
        totals = np.zeros((parts, entries, size + 1), np.int64)
        for _, matrix in _blocks(batches, parts * size):
            for part, (distinct, times, _, nearest, _) in enumerate(_assign(matrix, codebooks)):
                np.add.at(totals[part], nearest, np.column_stack([distinct * times[:, None], times]))
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals.reshape(-1)[used])], ["place", "total"])

    found = vectors.select("vector").mapInArrow(sums, "place long, total long").groupBy("place").agg(F.sum("total")).collect()
    totals = np.zeros(parts * entries * (size + 1), np.int64)
    for place, total in found:
        totals[place] = total
    return totals.reshape(parts, entries, size + 1)


def fit_codebooks(vectors: DataFrame, parts: int, entries: int, rounds: int) -> np.ndarray:
    """Codebooks as an array by part, entry and position.

    They start as the parts of the vectors with the smallest ids.  Each round
    moves every entry to the mean, rounded down, of the parts nearest to it;
    an entry without any stays.
    """
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    size = -(-width // parts)
    first = vectors.select("id", "vector").orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()
    start = _matrix(pa.array([r.vector for r in first], pa.list_(pa.int64())), parts * size)
    codebooks = start.reshape(len(first), parts, size).transpose(1, 0, 2).copy()
    for _ in range(rounds if len(first) else 0):
        totals = _entry_sums(vectors, codebooks)
        used = totals[:, :, -1] > 0
        codebooks[used] = totals[used][:, :-1] // totals[used][:, -1:]
    return codebooks


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as comma-separated decimals."""
    return hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()


def encode(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vectors`` with ``code``, one byte for each part, and ``error``, the squared distance to the coded vector."""
    parts, _, size = codebooks.shape
    kept = [c for c in vectors.columns if c != "vector"]

    def code(batches):
        for table, matrix in _blocks(batches, parts * size):
            codes, errors = np.zeros((len(matrix), parts), np.uint8), np.zeros(len(matrix), np.int64)
            for part, (_, _, of_row, nearest, error) in enumerate(_assign(matrix, codebooks)):
                codes[:, part] = nearest[of_row]
                errors += error[of_row]
            done = table.select(kept).append_column("code", pa.array([c.tobytes() for c in codes], pa.binary()))
            yield from done.append_column("error", pa.array(errors)).to_batches()

    types = dict(vectors.dtypes)
    return vectors.mapInArrow(code, ", ".join(f"`{c}` {types[c]}" for c in kept) + ", code binary, error long")


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Code every vector; returns the coded rows and the codebooks.

    ``vectors`` has ``id``, ``label`` and ``vector``, an array of longs.  Rows
    whose vector is null take no part; repeated rows each count.  Vectors
    shorter than the longest are filled up with zeros.  The result has ``id``,
    ``label``, ``code`` (hexadecimal, two digits for each part), ``error`` and
    ``label_error``, the sum of the errors of all rows with that label; rows
    without a label form one group.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code holds one byte for each part, so a codebook has 1 to 256 entries")
    whole = saved(vectors.select("id", "label", "vector").where(F.col("vector").isNotNull()))
    codebooks = fit_codebooks(whole, parts, entries, rounds)
    coded = saved(encode(whole, codebooks).withColumn("code", F.lower(F.hex("code"))))
    sums = saved(coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")))
    few = sums.count() <= MOST_BROADCAST_LABELS
    joined = coded.join(F.broadcast(sums) if few else sums, F.col("label").eqNullSafe(F.col("of_label")))
    return joined.select("id", "label", "code", "error", "label_error"), codebooks
