"""Phrases whose words stand together more often than their parts would by chance.

The text is first dealt over a few shards, and every phrase of each shard is
counted by a 64-bit hash.  A phrase that occurs ``least`` times in all occurs at
least ``least / SHARDS`` times in one of them, so the union of what passes that
lowered support leaves out no frequent phrase.  Pairs of words go first; three
words can only be frequent where both their pairs are.  A last pass counts the
phrases of the union over all texts, exactly.  Only hashes are shuffled for the
many rare phrases, and only what may be frequent is ever written out.

Tasks number the words of a block of text and count pairs and triples of
numbers, so a passage that is repeated within a block is one row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.tables import saved

SHARDS = 3
#: The union of the shards' phrases is kept in so many bits; where phrases share a bit, more are counted, never fewer.
FILTER_BITS = 1 << 27
UNKNOWN = "und"
_BLOCK_BYTES = 1 << 22
_BREAKS = b".,;:!?\n\v\f\r"
_KIND = np.zeros(256, np.uint8)  # 0 belongs to a word, 1 parts words, 2 parts pieces
_KIND[[0x20, 0x09]] = 1
_KIND[list(_BREAKS)] = 2


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], list[bytes]]]:
    """Languages and texts in blocks of some megabytes; longer texts are cut where a piece ends."""
    languages, texts, size = [], [], 0
    for batch in batches:
        for language, value in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary())):
            text, at = value.as_py(), 0
            while at < len(text):
                end = len(text)
                if end - at > _BLOCK_BYTES:
                    cuts = [c for c in (text.find(b, at + _BLOCK_BYTES) for b in (b".", b",", b"\n")) if c >= 0]
                    end = min(cuts, default=end)
                languages.append(language)
                texts.append(text[at:end])
                size += end - at
                at = end
                if size >= _BLOCK_BYTES:
                    yield languages, texts
                    languages, texts, size = [], [], 0
    if texts:
        yield languages, texts


class Phrases:
    """The words of a block of texts, and how often each phrase of up to ``longest`` words occurs per language.

    With ``known``, bits that :meth:`among` looks up, phrases of more than two
    words count only where those within them are known.
    """

    def __init__(self, languages: list[str], texts: list[bytes], longest: int = 3, known: np.ndarray | None = None):
        data = np.frombuffer(b"\n".join(texts).lower(), np.uint8)  # lower() changes only A-Z in bytes
        kind = _KIND[data]
        inside = kind == 0
        edge = np.diff(inside.astype(np.int8), prepend=0, append=0)
        first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        offsets = np.concatenate([[0], np.cumsum(last - first)]).astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])]).dictionary_encode()
        self.words = words.dictionary.to_pylist()
        word = words.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        piece = np.cumsum(kind == 2, dtype=np.int32)[first]
        codes, self.languages = pd.factorize(np.array(languages, object))
        starts = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])
        language = codes[np.searchsorted(starts, first, side="right") - 1]
        self.counts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []  # language, words and count of each phrase, by length
        number, at = pd.factorize(language * max(len(self.words), 1) + word)[0], np.arange(len(word))
        stands = np.append(np.ones(len(word), bool), False)  # where a phrase of the length before stands
        for length in range(1, longest + 1):
            if length > 1:
                longer = stands[at + 1]
                at, number = at[longer], number[longer]
                together = piece[at] == piece[at + length - 1]
                at, number = at[together], number[together]
                number = pd.factorize(number * len(self.words) + word[at + length - 1])[0]
            count = np.bincount(number) if len(number) else np.zeros(0, np.int64)
            sample = np.zeros(len(count), np.int64)
            sample[number] = at  # any place at which the phrase stands
            self.counts.append((language[sample], word[sample[:, None] + np.arange(length)], count))
            if 1 < length < longest:
                if known is not None:
                    kept = self.among(known, length)[number]
                    at, number = at[kept], number[kept]
                stands[:] = False
                stands[at] = True

    def hashes(self, length: int) -> np.ndarray:
        """64-bit hashes of the phrases of a length, with their language."""
        own = np.array([xxhash.xxh3_64_intdigest(w) for w in self.words], np.uint64)
        spoken = np.array([xxhash.xxh3_64_intdigest(n.encode("utf-8", "surrogatepass"), 1) for n in self.languages], np.uint64)
        language, words, _ = self.counts[length - 1]
        mixed = spoken[language]
        for k in range(length):
            mixed = (mixed ^ own[words[:, k]]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        return mixed


    def among(self, known: np.ndarray, length: int) -> np.ndarray:
        """Which phrases of a length have their bit set in ``known``."""
        bit = ((self.hashes(length).view(np.int64) >> 2) % (len(known) * 64)).astype(np.uint64)
        return (known[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


def _may_be_frequent(texts: DataFrame, length: int, known: np.ndarray, least: int, shards: int) -> np.ndarray:
    """``known`` with the bits of the phrases of a length that a shard has often enough."""
    held, bits = texts.sparkSession.sparkContext.broadcast(known), len(known) * 64

    def mine(batches):
        shard = TaskContext.get().partitionId() % shards
        for block in _blocks(batches):
            found = Phrases(*block, length, held.value)
            hashes = (found.hashes(length) >> np.uint64(2) << np.uint64(2)) | np.uint64(shard)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(found.counts[length - 1][2])], ["hash", "times"])

    if not 0 < shards <= 4:
        raise ValueError("the shard takes two bits of a hash, so there are 1 to 4")
    # Blocks have counted their own phrases, and few hashes repeat between them: they are dealt out as they are.
    local = texts.mapInArrow(mine, "hash long, times long").repartition("hash").groupBy("hash").agg(F.sum("times").alias("times"))
    bit = F.pmod(F.shiftright("hash", 2), F.lit(bits))
    # A row holds 64 bits, so their number is bounded by the filter alone.
    rows = (local.where(F.col("times") >= -(-least // shards)).groupBy(F.shiftright(bit, 6).alias("at"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(pmod(shiftright(hash, 2), 64) as int))")).alias("set")).toArrow())
    found = known.copy()
    found[rows["at"].to_numpy()] |= rows["set"].to_numpy().view(np.uint64)
    return found


def phrase_counts(texts: DataFrame, least: int, shards: int = SHARDS, bits: int = FILTER_BITS) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``times`` of all single words, and of the phrases of two or three with ``least`` occurrences.

    ``texts`` has ``lang`` and ``text``, neither null.
    """
    known = np.zeros(bits // 64, np.uint64)
    for length in (2, 3):
        known = _may_be_frequent(texts, length, known, least, shards)
    held = texts.sparkSession.sparkContext.broadcast(known)

    def count(batches):
        for block in _blocks(batches):
            found = Phrases(*block, known=held.value)
            words = pa.array(found.words, pa.binary())
            for length, (language, places, times) in enumerate(found.counts, 1):
                if length > 1:
                    kept = found.among(held.value, length)
                    language, places, times = language[kept], places[kept], times[kept]
                columns = [words.take(pa.array(places[:, k])).cast(pa.string()) for k in range(length)]
                phrase = pc.binary_join_element_wise(*columns, " ") if length > 1 else columns[0]
                yield pa.RecordBatch.from_arrays([pa.array(found.languages, pa.string()).take(pa.array(language)), phrase,
                                                  pa.array(np.full(len(times), length, np.int32)), pa.array(times)], ["lang", "phrase", "words", "times"])

    counted = texts.mapInArrow(count, "lang string, phrase string, words int, times long").groupBy("lang", "phrase", "words").agg(F.sum("times").alias("times"))
    return counted.where((F.col("words") == 1) | (F.col("times") >= least))


def _cut(phrase: Column, words: int, start: int, length: int) -> Column:
    """``length`` words of a phrase from word ``start``."""
    return F.array_join(F.slice(F.split(phrase, " "), start + 1, length), " ")


def _cut_scores(phrases: DataFrame, counts: DataFrame, salts: int = 16) -> DataFrame:
    """Each phrase with ``l``, ``r`` and ``score`` of its lowest-scoring cut.

    Very many phrases share a common word, so single words are joined in
    ``salts`` copies, of which each phrase takes one.
    """
    cuts = [F.struct(F.lit(k).alias("k"), F.lit(side).alias("side"), _cut(F.col("phrase"), n, *part).alias("part"), F.lit(part[1]).alias("length"))
            for n in (2, 3) for k in range(1, n) for side, part in (("l", (0, k)), ("r", (k, n - k)))]
    two, three = F.array(*cuts[:2]), F.array(*cuts[2:])
    wanted = phrases.select("lang", "phrase", "times", F.explode(F.when(F.col("words") == 2, two).otherwise(three)).alias("cut")).select(
        "lang", "phrase", "times", "cut.*")
    wanted = wanted.withColumn("salt", F.when(F.col("length") == 1, F.pmod(F.hash("phrase"), F.lit(salts))).otherwise(0))
    copies = F.when(F.col("words") == 1, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    parts = counts.where("words < 3").select("lang", F.col("phrase").alias("part"), F.col("times").alias("part_times"), F.explode(copies).alias("salt"))
    sides = wanted.join(parts, ["lang", "part", "salt"]).groupBy("lang", "phrase", "times", "k").agg(
        *[F.max(F.when(F.col("side") == s, F.col("part_times"))).alias(s) for s in "lr"])
    score = F.expr("(cast(times as decimal(19,0)) * cast(times as decimal(19,0)) * 1000000) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    return (sides.withColumn("score", score).groupBy("lang", "phrase", "times")
            .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "times", "cut.l", "cut.r", "cut.score"))


def _best(rows: DataFrame, most: int, cells: int = 32) -> DataFrame:
    """The first ``most`` rows of each language; parts of a language are cut to that number first."""
    order = [F.col("score").desc(), F.col("times").desc(), F.col("phrase")]
    celled = rows.withColumn("cell", F.pmod(F.xxhash64("phrase"), F.lit(cells)))
    near = celled.withColumn("place", F.row_number().over(Window.partitionBy("lang", "cell").orderBy(*order))).where(F.col("place") <= most)
    return near.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= most)


def collocations(docs: DataFrame, least: int = 10, covered: int = 50, most: int = 2000, text_col: str = "text", lang_col: str = "lang",
                 shards: int = SHARDS, bits: int = FILTER_BITS) -> DataFrame:
    """The ``most`` best phrases of two or three words in each language.

    A phrase occurs at least ``least`` times, as ``a``.  Cut in two, its parts
    occur ``l`` and ``r`` times, and it scores a * a / (l * r) in millionths,
    by its lowest cut.  It is dropped where ``covered`` percent of its
    occurrences, or more, lie within one longer phrase.  ``n`` is the number
    of words in the language.

    Null texts count as empty; rows without a language form the language
    ``und``.  Repeated rows count every time.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit(UNKNOWN)).alias("lang"), F.col(text_col).alias("text")).where("text is not null")
    counts = saved(phrase_counts(texts, least, shards, bits))
    frequent = counts.where(F.col("times") >= least)
    phrases = frequent.where("words > 1")
    within = [_cut(F.col("phrase"), 3, k, 2) for k in (0, 1)]
    longer = (frequent.where("words = 3").select("lang", F.explode(F.array(*within)).alias("phrase"), "times")
              .groupBy("lang", "phrase").agg(F.max("times").alias("longer")))
    alone = phrases.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("times") * covered)).drop("longer")
    totals = counts.where("words = 1").groupBy("lang").agg(F.sum("times").alias("n"))
    return _best(_cut_scores(alone, frequent), most).join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("times").alias("a"), "l", "r", "n", "score")
