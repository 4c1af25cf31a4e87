"""Near-duplicate documents by SimHash fingerprints.

A document's words form overlapping shingles; each bit of its 64-bit
fingerprint is the majority of that bit over the shingles' hashes.  Documents
link when their fingerprints differ in few bits, and linked documents form a
component.

Links come from an inverted index over byte positions.  Two fingerprints
within k bits differ in at most k of their 8 bytes, so they share at least
8 - k bytes at equal positions.  Posting lists of single bytes would each hold
1/256 of the corpus, so a posting's key is five positions (six for k = 1, seven
for k = 0) with their bytes.  The positions are chosen so that every pair within
k bits meets in a list.  Most pairs that meet share no more than the key: the
shared bytes of each pair are tallied, and only those that reach 8 - k are
verified bit by bit.  A long list is first split by one more byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from basketry.llm.components import connected_components
from basketry.llm.exact_dedup import digest
from basketry.llm.tables import saved

HASH_SEED = 42
_PIECE = 1 << 16


def fingerprint_of(text: bytes, shingle_words: int) -> int:
    """Fingerprint of one UTF-8 text; 0 for a text without words."""
    words = text.lower().split()  # on bytes, both concern ASCII only
    if not words:
        return 0
    starts = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*[words[i:] for i in range(shingle_words)])) if starts > 1 else iter([b" ".join(words)])
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    ones = np.zeros(64, np.int64)
    for at in range(0, starts, _PIECE):
        piece = np.fromiter(islice(hashes, _PIECE), np.uint64, min(_PIECE, starts - at)).byteswap()
        ones += np.unpackbits(piece.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > starts).tobytes(), "big", signed=True)


def fingerprint(text: Column | str, shingle_words: int) -> Column:
    """64-bit SimHash of a text as a long; null counts as empty."""
    @F.arrow_udf(LongType())
    def udf(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t.as_py() or b"", shingle_words) for t in texts.cast(pa.binary())],
                        pa.int64())
    return udf(text)


def free_positions(max_bits: int) -> list[tuple[int, ...]]:
    """Sets of byte positions left out of the keys; any ``max_bits`` positions lie together in one of them."""
    size = min(max_bits + 1, 3)
    uncovered, chosen = set(combinations(range(8), max_bits)), []
    while uncovered:
        chosen.append(max(combinations(range(8), size), key=lambda free: len(uncovered.intersection(combinations(free, max_bits)))))
        uncovered.difference_update(combinations(chosen[-1], max_bits))
    return chosen


def enough_shared(differ: np.ndarray, max_bits: int) -> np.ndarray:
    """Whether pairs, given as the XOR of their fingerprints, share the bytes that ``max_bits`` differing bits leave."""
    shared = np.zeros(differ.shape, np.uint8)
    for position in range(8):
        shared += (differ >> np.uint64(8 * position)) & np.uint64(255) == 0
    return shared >= 8 - max_bits


def linked_in_list(values: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint of a posting list the smallest index it is linked to, directly or not."""
    rows, cols = [], []
    step = max(1, (1 << 22) // len(values))
    for at in range(0, len(values), step):
        differ = values[at:at + step, None] ^ values[None, :]
        r, c = np.nonzero(enough_shared(differ, max_bits))
        close = np.bitwise_count(differ[r, c]) <= max_bits
        rows.append(r[close] + at)
        cols.append(c[close])
    r, c = np.concatenate(rows), np.concatenate(cols)
    lowest = np.arange(len(values))
    while True:
        new = lowest.copy()
        np.minimum.at(new, r, lowest[c])
        new = new[new]
        if (new == lowest).all():
            return lowest
        lowest = new


def split_list(values: np.ndarray, free: tuple[int, ...], max_bits: int, longest: int = 4096) -> Iterator[np.ndarray]:
    """A posting list as it is, or one of more than ``longest`` fingerprints as shorter lists that keep every link.

    Fingerprints that differ in fewer bytes than are ``free`` share one of
    those, so they meet again in the list of that byte.
    """
    if len(values) <= longest or len(free) <= max_bits:
        yield values
        return
    for position in free:
        byte = (values >> np.uint64(8 * position)) & np.uint64(255)
        order = np.argsort(byte, kind="stable")
        for part in np.split(values[order], np.flatnonzero(np.diff(byte[order])) + 1):
            if len(part) > 1:
                yield part


def _links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Enough links (a, b) between distinct fingerprints to connect all that are within ``max_bits``."""
    free = free_positions(max_bits)
    masks = [sum(255 << 8 * p for p in range(8) if p not in left_out) for left_out in free]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    postings = fingerprints.select("fingerprint", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])).alias("positions", "bytes"))
    lists = (postings.groupBy("positions", "bytes").agg(F.collect_list("fingerprint").alias("members"))
             .where(F.size("members") > 1).select("positions", "members"))

    def link(batches):
        for batch in batches:
            a, b = [], []
            for positions, members in zip(batch.column(0).to_pylist(), batch.column(1)):
                whole = np.sort(members.values.to_numpy()).view(np.uint64)
                for values in split_list(whole, free[positions], max_bits):
                    lowest = linked_in_list(values, max_bits)
                    hung = np.flatnonzero(lowest != np.arange(len(values)))
                    a.append(values[hung].view(np.int64))
                    b.append(values[lowest[hung]].view(np.int64))
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return lists.mapInArrow(link, "a long, b long")


def _grouped(marked: DataFrame, max_bits: int) -> DataFrame:
    """Add ``first`` to rows of ``fingerprint`` and ``member``: the smallest member of the row's component."""
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be from 0 to 3")
    marked = saved(marked)
    distinct = saved(marked.groupBy("fingerprint").agg(F.min("member").alias("own")))
    hung = connected_components(_links(distinct, max_bits))
    rooted = (distinct.join(hung, distinct.fingerprint == hung.node, "left")
              .select("fingerprint", "own", F.coalesce("component", "fingerprint").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("own").alias("first"))
    return marked.join(rooted.join(smallest, "root").select("fingerprint", "first"), "fingerprint")


def near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``fingerprint`` (long) and ``component_id``.

    Fingerprints link at ``max_bits`` (0 to 3) or fewer differing bits;
    ``component_id`` is the smallest id reachable over links, the document's
    own included.  A null or empty text and one of white space only have
    fingerprint 0 and link like any other; a text shorter than a shingle is
    one shingle.  Repeated rows appear as often as they come; a null id gets
    its component's smallest id, or null if the component has none.  Other
    columns are ignored, whatever their names.
    """
    marked = docs.select(F.col(id_col).alias("member"), fingerprint(F.col(text_col), shingle_words).alias("fingerprint"))
    return _grouped(marked, max_bits).select(F.col("member").alias(id_col), "fingerprint", F.col("first").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the near duplicates: one document of each component stays.

    It is the one with the smallest id; of different texts under that id, or
    where no document of the component has an id, the text with the smallest
    digest.  Rows equal in id and text are one document and stay or go
    together.  All columns stay as they are.
    """
    member = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), digest(F.col(text_col)).alias("digest"))
    grouped = _grouped(docs.select(member.alias("member"), fingerprint(F.col(text_col), shingle_words).alias("fingerprint")), max_bits)
    extra = grouped.where(~F.col("member").eqNullSafe(F.col("first"))).select("member.id", "member.digest").distinct()
    same = docs[id_col].eqNullSafe(extra["id"]) & (digest(docs[text_col]) == extra["digest"])
    return docs.join(extra, same, "left_anti")
