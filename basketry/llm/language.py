"""Language of a text by sparse logistic regression on character n-grams.

A text's runs of letters are folded to lower case and counted in n-grams of one
to three characters, which are hashed to a fixed number of features.  Counts
are damped, weighted by how few documents have the feature, and scaled to unit
length.  The regression learns by following the regularised leader with L1 and
L2 penalties, so most weights are zero.  A temperature, fitted on examples kept
out of training, turns its scores into honest probabilities.

Document frequencies cover all labelled documents; the regression is fitted on
a bounded sample of them.
"""

from __future__ import annotations

import functools
import sys
import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: At most so many labelled documents are used for a fit, shared evenly among the languages.
SAMPLE_DOCUMENTS = 2000
FEATURES = 1 << 14
UNKNOWN = "und"
_SPACE, _PIECE = 32, 1 << 20


class LanguageModel(NamedTuple):
    """Languages in code-point order, each feature's rarity, weights by language and feature, and the temperature."""
    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float


@functools.cache
def _folded() -> np.ndarray:
    """Lower case of every letter by code point; marks stay and all else is a space."""
    table = np.full(sys.maxunicode + 1, _SPACE, np.uint32)
    for code in range(sys.maxunicode + 1):
        kind = unicodedata.category(chr(code))[0]
        if kind in "LM":
            lower = chr(code).lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def feature_counts(text: str) -> np.ndarray:
    """How often each feature occurs in the whole text; all zero if it has no letter."""
    counts = np.zeros(FEATURES, np.int64)
    tail = np.array([_SPACE], np.uint64)
    letters = False
    for at in range(0, len(text), _PIECE):
        codes = np.frombuffer(text[at:at + _PIECE].encode("utf-32-le", "surrogatepass"), "<u4")
        folded = _folded()[codes].astype(np.uint64)
        letters = letters or bool((folded != _SPACE).any())
        whole = np.concatenate([tail, folded])
        if at + _PIECE >= len(text):
            whole = np.append(whole, np.uint64(_SPACE))
        gap = whole == _SPACE
        whole = whole[~(gap & np.concatenate([[False], gap[:-1]]))]  # one space between words
        known = min(len(tail), 2)  # n-grams that end in the tail were counted before
        grams = whole
        for size in (1, 2, 3):
            if size > 1:
                grams = grams[:-1] * np.uint64(0x110000) + whole[size - 1:]
            new = grams[max(known - size + 1, 0):]
            mixed = (new + np.uint64(size << 62 & 0xFFFFFFFFFFFFFFFF)) * np.uint64(0x9E3779B97F4A7C15)
            counts += np.bincount((mixed >> np.uint64(50)).astype(np.int64), minlength=FEATURES)
        tail = whole[-2:]
    return counts if letters else np.zeros(FEATURES, np.int64)


def weighted(places: np.ndarray, counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Damped counts times rarity, scaled to unit length."""
    values = (1 + np.log(counts)) * rarity[places]
    return values / (np.sqrt((values ** 2).sum()) or 1.0)


def _softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(-1, keepdims=True))
    return raised / raised.sum(-1, keepdims=True)


def follow_the_leader(examples: list[tuple[np.ndarray, np.ndarray, int]], classes: int, features: int = FEATURES, passes: int = 5,
                      rate: float = 1.0, steadiness: float = 1.0, l1: float = 0.02, l2: float = 0.01) -> tuple[np.ndarray, np.ndarray]:
    """Weights and biases learned from (features, values, class), one example at a time.

    Each weight follows from the sum of its past gradients, and is zero while
    that sum is below ``l1``.  The last feature stands for the bias and is
    not penalised.
    """
    z, squares = np.zeros((classes, features + 1)), np.zeros((classes, features + 1))
    first, second = np.full(features + 1, l1), np.full(features + 1, l2)
    first[-1] = second[-1] = 0

    def current(at):
        slow = (steadiness + np.sqrt(squares[:, at])) / rate + second[at]
        return -np.sign(z[:, at]) * np.maximum(np.abs(z[:, at]) - first[at], 0) / slow

    for _ in range(passes):
        for places, values, label in examples:
            at, x = np.append(places, features), np.append(values, 1.0)
            weights = current(at)
            error = _softmax(weights @ x)
            error[label] -= 1
            slope = error[:, None] * x
            past = squares[:, at]
            squares[:, at] = past + slope ** 2
            z[:, at] += slope - (np.sqrt(squares[:, at]) - np.sqrt(past)) / rate * weights
    final = current(np.arange(features + 1))
    return final[:, :-1], final[:, -1]


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores, from 1/20 to 20, under which the labels are likeliest."""
    if not len(labels):
        return 1.0

    def loss(log_temperature):
        chance = _softmax(scores / np.exp(log_temperature))[np.arange(len(labels)), labels]
        return -np.log(np.maximum(chance, 1e-300)).mean()

    low, high = -np.log(20), np.log(20)
    for _ in range(60):  # the loss has a single valley
        third = (high - low) / 3
        if loss(low + third) <= loss(high - third):
            high -= third
        else:
            low += third
    return float(np.exp((low + high) / 2))


def _document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """Documents with a letter, and for each feature those that have it."""
    def count(batches):
        seen, documents = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                has = feature_counts(text.as_py() or "") > 0
                seen += has
                documents += bool(has.any())
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES + 1)), pa.array(np.append(seen, documents))], ["feature", "documents"])

    rows = texts.select("text").mapInArrow(count, "feature long, documents long").groupBy("feature").agg(F.sum("documents")).collect()
    found = np.zeros(FEATURES + 1, np.int64)
    for feature, documents in rows:
        found[feature] = documents
    return int(found[-1]), found[:-1]


def fit_languages(docs: DataFrame, sample: int = SAMPLE_DOCUMENTS, id_col: str = "doc_id",
                  text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn the languages of ``docs``.

    Rows without a language or a letter are ignored.  The regression sees at
    most ``sample`` documents, the same number for each language, chosen by a
    hash of their texts; equal texts count once.  Every fifth of them is kept
    for the temperature.
    """
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "lang is not null and text is not null")
    languages = [r.lang for r in known.select("lang").distinct().orderBy("lang").collect()]
    documents, seen = _document_frequencies(known)
    rarity = np.log((1 + documents) / (1 + seen)) + 1
    distinct = known.select("lang", F.xxhash64("text").alias("hash"), "id").groupBy("lang", "hash").agg(F.min("id").alias("id"))
    turn = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    chosen = distinct.withColumn("turn", turn).where(F.col("turn") <= max(1, sample // max(1, len(languages)))).select("id", "hash")

    def featurize(batches):
        for batch in batches:
            found = [feature_counts(t.as_py()) for t in batch["text"]]
            places = [np.flatnonzero(c) for c in found]
            yield pa.RecordBatch.from_arrays(
                [batch["lang"], batch["hash"], pa.array([p.astype("<u2").tobytes() for p in places], pa.binary()),
                 pa.array([c[p].astype("<f4").tobytes() for c, p in zip(found, places)], pa.binary())], ["lang", "hash", "places", "counts"])

    picked = known.join(F.broadcast(chosen), "id").where(F.xxhash64("text") == F.col("hash")).select("lang", "hash", "text")
    rows = picked.mapInArrow(featurize, "lang string, hash long, places binary, counts binary").distinct().collect()
    number = {name: i for i, name in enumerate(languages)}
    examples = []
    for row in sorted(rows, key=lambda r: (r.hash, r.lang)):
        places = np.frombuffer(row.places, "<u2").astype(np.int64)
        if len(places):
            examples.append((places, weighted(places, np.frombuffer(row.counts, "<f4").astype(float), rarity), number[row.lang]))
    kept, used = examples[::5], [e for i, e in enumerate(examples) if i % 5]
    weights, bias = follow_the_leader(used, len(languages))
    scores = np.array([weights[:, p] @ v + bias for p, v, _ in kept])
    return LanguageModel(languages, rarity, weights, bias, fit_temperature(scores, np.array([label for _, _, label in kept], int)))


def predict(text: str | None, model: LanguageModel) -> tuple[str, float]:
    """Likeliest language and its probability; ``und`` and 0 without a letter or a learned language."""
    counts = feature_counts(text or "")
    places = np.flatnonzero(counts)
    if not len(places) or not model.languages:
        return UNKNOWN, 0.0
    scores = model.weights[:, places] @ weighted(places, counts[places], model.rarity) + model.bias
    chance = _softmax(scores / model.temperature)
    best = int(chance.argmax())
    return model.languages[best], float(chance[best])


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` in place of its text.

    Null texts, and texts without a letter, get ``und`` and 0.  Repeated rows
    each get their row.
    """
    kept = [c for c in docs.columns if c not in (text_col, "lang_pred", "score")]

    def judge(batches):
        for batch in batches:
            found = [predict(t.as_py(), model) for t in batch[text_col]]
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in kept], pa.array([n for n, _ in found], pa.string()),
                                              pa.array([s for _, s in found], pa.float64())], [*kept, "lang_pred", "score"])

    types = dict(docs.dtypes)
    return docs.select(*kept, text_col).mapInArrow(judge, "".join(f"`{c}` {types[c]}, " for c in kept) + "lang_pred string, score double")
