"""Secrets in documents, with a random forest that removes false findings.

A finding is a long run of letters, digits and a few signs, a long run that
has other signs as well, or what follows ``=`` or ``:``, however short.  One
finding can be part of another, as a key in a URL is.  The forest judges a
finding by its length, by how its characters follow each other, by how much of
it is dictionary words, by whether it is part of a path, and by the words
around it.  It is trained on labelled findings.
"""

from __future__ import annotations

import json
import math
import re
import zlib
from bisect import bisect_right
from collections import Counter
from functools import lru_cache

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: At most so many labelled findings are used for a fit.
SAMPLE_FINDINGS = 20_000
_RUN = re.compile(r"[A-Za-z0-9+/_\-]{16,}")
_SIGNED_RUN = re.compile(r"[^\s\"'`<>=:\x7f-\U0010ffff]{16,}")
#: What follows = or : (but not the :// of a URL), in quotes or up to white space or the next name with a value.
_VALUE = re.compile(r"""(?<![=:])[=:]+(?![=:])>?\s*(?!(?<=:)//)(?:(?i:basic|bearer)\s+)?(?:[\[{(]+(?=["'`]))?
                        (?:(["'`])((?:\\.|(?!\1)[^\\\n])+)\1 | ["'`]?((?:(?![&,;]["']?[\w.\-]+["']?[=:])\S)+))""", re.VERBOSE)
_URL = re.compile(r"://[^\s\"<>]*")
_LETTERS = re.compile("[a-z]{3,}")
_WORD = re.compile(r"\w+")
_NEAR = 40
_BUCKETS = 16
_DOCUMENTS = 256


@lru_cache(maxsize=2)
def dictionary(vocabulary: str) -> frozenset[str]:
    """Words of three letters or more in a tokenizer file whose tokens mark the ends of words."""
    with open(vocabulary, encoding="utf-8") as file:
        model = json.load(file)["model"]
    end = model["end_of_word_suffix"]
    return frozenset(w for t in model["vocab"] if t.endswith(end) and _LETTERS.fullmatch(w := t.removesuffix(end)))


def _kind(c: str) -> int:
    return 0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3


def _covered(found: str, words: frozenset[str]) -> float:
    """Share of a finding's characters that longest-match dictionary words take."""
    total = 0
    for run in _LETTERS.findall(found.lower()):
        at = 0
        while at < len(run) - 2:
            size = next((n for n in range(min(20, len(run) - at), 2, -1) if run[at:at + n] in words), 0)
            total += size
            at += size or 1
    return total / len(found)


def spans(text: str) -> list[tuple[int, int]]:
    """Start and end of every finding in a text, each once and in order."""
    found = {m.span() for m in _RUN.finditer(text)}
    for m in _SIGNED_RUN.finditer(text):
        bare = m[0].strip(".,;!?()")  # punctuation of the sentence around it
        start = m.start() + m[0].find(bare)
        found.add((start, start + len(bare)) if len(bare) >= 16 else m.span())
    found.update(m.span(2 if m[1] else 3) for m in _VALUE.finditer(text))
    return sorted(found)


def in_urls(text: str, found: list[tuple[int, int]]) -> list[bool]:
    """Whether each finding, in order of their starts, begins behind the scheme of a URL.

    A URL goes on to the next white space, double quote or angle bracket.
    """
    urls = [m.span() for m in _URL.finditer(text)]
    last = (bisect_right(urls, start, key=lambda url: url[0]) - 1 for start, _ in found)
    return [at >= 0 and start < urls[at][1] for at, (start, _) in zip(last, found)]


def features(text: str, start: int, end: int, in_url: bool, words: frozenset[str]) -> list[float]:
    """What the forest sees of the finding ``text[start:end]``, all of which counts."""
    found, before, after = text[start:end], text[max(0, start - _NEAR):start], text[end:end + _NEAR]
    kinds = list(map(_kind, found))
    pairs = Counter(zip(kinds, kinds[1:]))
    steps = max(1, len(kinds) - 1)
    counts = Counter(found)
    entropy = -sum(n / len(kinds) * math.log2(n / len(kinds)) for n in counts.values())
    near = [0.0] * (2 * _BUCKETS)
    for side, around in enumerate((_WORD.findall(before)[-1:], _WORD.findall(after)[:1])):
        for word in around:
            near[side * _BUCKETS + zlib.crc32(word.lower().encode()) % _BUCKETS] = 1.0
    return [float(len(found)), entropy, _covered(found, words),
            *[pairs[a, b] / steps for a in range(4) for b in range(4)],
            found.count("/") / len(found), float(before.endswith((".", "/", "\\"))), float(after.startswith((".", "/", "\\"))),
            float(in_url), float(before.rstrip(" \"'").endswith(("=", ":"))), *near]


def findings(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``start``, ``finding``, ``before`` (text ahead of it) and ``features`` of every finding.

    ``start`` counts characters from 0.  Null and empty texts have none.
    Findings are taken from a few documents at a time, so that few are held at once.
    """
    rows = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def scan(batches):
        words = dictionary(vocabulary)
        for batch in (whole.slice(at, _DOCUMENTS) for whole in batches for at in range(0, whole.num_rows, _DOCUMENTS)):
            found = [(i, start, text[start:end], text[max(0, start - _NEAR):start], features(text, start, end, in_url, words))
                     for i, text in enumerate(batch.column(1).to_pylist()) for places in [spans(text)]
                     for (start, end), in_url in zip(places, in_urls(text, places))]
            if found:
                at, *columns = map(list, zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at)), *[pa.array(c, t) for c, t in zip(
                        columns, (pa.int64(), pa.string(), pa.string(), pa.list_(pa.float64())))]],
                    ["id", "start", "finding", "before", "features"])

    kind = dict(rows.dtypes)["id"]
    return rows.mapInArrow(scan, f"id {kind}, start long, finding string, before string, features array<double>").withColumnRenamed("id", id_col)


def judge_findings(found: DataFrame, labelled: DataFrame, id_col: str = "doc_id", sample: int = SAMPLE_FINDINGS) -> DataFrame:
    """``found`` with ``chance`` of being a secret and ``secret`` (chance of at least one half).

    ``labelled`` has ``features`` and ``secret``; at most ``sample`` rows of
    it, chosen by hash, train the forest.  Where they do not hold both labels,
    every finding gets the one they have, and without any it stays a secret.
    """
    rows = (labelled.where("secret is not null").select(array_to_vector("features").alias("inputs"), F.col("secret").cast("double").alias("label"),
                                                         F.xxhash64("features").alias("order"))
            .orderBy("order", "label").limit(sample).persist())
    known = {r[0] for r in rows.select("label").distinct().collect()}
    if len(known) < 2:
        chance = F.lit(known.pop() if known else 1.0)
        judged = found.withColumn("chance", chance)
    else:
        forest = RandomForestClassifier(featuresCol="inputs", labelCol="label", numTrees=40, maxDepth=8, seed=7).fit(rows.coalesce(1))
        judged = (forest.transform(found.withColumn("inputs", array_to_vector("features")))
                  .withColumn("chance", vector_to_array("probability")[1]).drop("inputs", "rawPrediction", "probability", "prediction"))
    rows.unpersist()
    return judged.withColumn("secret", F.col("chance") >= 0.5)
