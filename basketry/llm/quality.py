"""Document quality from a linear-chain conditional random field over lines.

Every line of a text is good or bad.  A line's features describe it and its
neighbours, and a 2 x 2 matrix weighs what follows what.  Forward-backward
gives each line's probability of being good; the mean over lines, weighted by
their length, is the document's score.

The field is fitted on a bounded sample of labelled documents, each line
taking its document's label, by gradient ascent on the likelihood.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

#: At most so many labelled documents are used for a fit, and of each at most so many lines in a row.
SAMPLE_DOCUMENTS, SAMPLE_LINES = 2000, 1000
_CLASSES = [string.ascii_uppercase, string.digits, "!?", "|", "%$&*#@^~=<>_+\\", ".,;:'\"()-"]
_CLASSES = [c.encode() for c in _CLASSES]


class LineModel(NamedTuple):
    """Weights of the features, and of each pair of labels (bad 0, good 1) in a row."""
    weights: np.ndarray
    pairs: np.ndarray


def _own_features(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Features of each line by itself, and its length; equal lines are looked at once."""
    number: dict[bytes, int] = {}
    places = np.fromiter((number.setdefault(line, len(number)) for line in lines), np.int64, len(lines))
    rows = []
    for line in number:
        words, size = line.split(), len(line)
        count = len(words)
        kinds = [(size - len(line.translate(None, c))) / size for c in _CLASSES]
        repeated = sum(map(bytes.__eq__, words, words[1:])) / count
        rows.append([*kinds, repeated, len(set(words)) / count, min(size / count, 50) / 10, np.log1p(count) / 5])
    return np.array(rows)[places], np.array([len(line) for line in number], float)[places]


def feature_blocks(text: bytes, piece: int = 1 << 17) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Features and lengths of the lines that are not blank, in blocks; a blank text is one line of length 1."""
    blank = np.zeros((1, len(_CLASSES) + 4))

    def around(before, own, after):
        return np.concatenate([own, np.concatenate([before, own[:-1]]), np.concatenate([own[1:], after]), np.ones((len(own), 1))], axis=1)

    before, held, at = blank, None, 0
    while at < len(text):
        end = text.find(b"\n", at + piece)
        lines = [line for line in text[at:end if end >= 0 else len(text)].split(b"\n") if line.strip()]
        at = end + 1 if end >= 0 else len(text)
        if lines:
            found = _own_features(lines)
            if held:
                yield around(before, held[0], found[0][:1]), held[1]
                before = held[0][-1:]
            held = found
    own, lengths = held or (blank, np.ones(1))
    yield around(before, own, blank), lengths


def line_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """All of :func:`feature_blocks` together."""
    features, lengths = zip(*feature_blocks(text))
    return np.concatenate(features), np.concatenate(lengths)


def forward_backward(scores: np.ndarray, sizes: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and expected counts of label pairs.

    ``scores`` holds the lines of all documents one after another, ``sizes``
    their number per document.  Documents advance together, line by line.
    """
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = (np.cumsum(sizes) - sizes)[order], sizes[order]
    node = np.stack([np.zeros(len(scores)), scores], axis=1)
    longest = int(sizes[0])
    active = np.searchsorted(-sizes, -np.arange(longest), side="left")  # documents with more than t lines
    ahead, behind = node.copy(), np.zeros_like(node)
    for t in range(1, longest):
        i = starts[:active[t]] + t
        ahead[i] += np.logaddexp(ahead[i - 1, :1] + pairs[0], ahead[i - 1, 1:] + pairs[1])
    for t in range(longest - 2, -1, -1):
        i = starts[:active[t + 1]] + t
        later = behind[i + 1] + node[i + 1]
        behind[i] = np.logaddexp(later[:, :1] + pairs[:, 0], later[:, 1:] + pairs[:, 1])
    both = ahead + behind
    total = np.logaddexp(both[:, 0], both[:, 1])
    last = np.zeros(len(scores), bool)
    last[starts + sizes - 1] = True
    i = np.flatnonzero(~last)
    joint = ahead[i, :, None] + pairs + (behind[i + 1] + node[i + 1])[:, None, :] - total[i, None, None]
    return np.exp(both[:, 1] - total), np.exp(joint).sum(0)


def fit_lines(documents: list[tuple[np.ndarray, int]], rounds: int = 200, rate: float = 0.1, decay: float = 1e-5) -> LineModel:
    """Fit the field on (line features, label) per document; without both labels it scores all documents alike."""
    width = 3 * (len(_CLASSES) + 4) + 1
    model = LineModel(np.zeros(width), np.zeros((2, 2)))
    if len({label for _, label in documents}) < 2:
        return model
    features = np.concatenate([f for f, _ in documents])
    scale = features.std(0) + 0.01
    features = features / scale
    sizes = np.array([len(f) for f, _ in documents])
    labels = np.array([label for _, label in documents])
    # Each document weighs the same, however many lines it has.
    good, weight = np.repeat(labels, sizes), np.repeat(1 / sizes, sizes) / len(sizes)
    seen = np.diag([(sizes[labels == k] - 1).sum() for k in (0, 1)]) / len(good)
    mean, square = [np.zeros(width), np.zeros((2, 2))], [np.zeros(width), np.zeros((2, 2))]
    for step in range(1, rounds + 1):
        chance, expected = forward_backward(features @ model.weights, sizes, model.pairs)
        slopes = [((good - chance) * weight) @ features - decay * model.weights,
                  seen - expected / len(good) - decay * model.pairs]
        for k, slope in enumerate(slopes):  # steps scaled by the gradient's running moments
            mean[k] = 0.9 * mean[k] + 0.1 * slope
            square[k] = 0.999 * square[k] + 0.001 * slope ** 2
            model[k][...] += rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
    return LineModel(model.weights / scale, model.pairs)


def _messages(scores: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """What the lines before each line say about it, as log-odds of good.

    The lines are cut into runs that advance together: first from both labels,
    which tells how each run starts, then from that start.
    """
    width = int(np.ceil(np.sqrt(len(scores))))
    runs = -(-len(scores) // width)
    score = np.append(scores, np.zeros(runs * width - len(scores), scores.dtype)).reshape(runs, width)
    passed = np.tile([[0.0, -np.inf], [-np.inf, 0.0]], (runs, 1, 1))
    for t in range(width):
        good = passed[:, :, 1] + score[:, t, None]
        passed = np.stack([np.logaddexp(passed[:, :, 0] + pairs[0, j], good + pairs[1, j]) for j in (0, 1)], axis=2)
    starts, start = np.zeros(runs), 0.0
    for run in range(runs):
        starts[run] = start
        start = np.subtract(*np.logaddexp(passed[run, 0], start + passed[run, 1])[::-1])
    out = np.empty_like(score)
    for t in range(width):
        out[:, t] = starts
        good = starts + score[:, t]
        starts = np.logaddexp(pairs[0, 1], good + pairs[1, 1]) - np.logaddexp(pairs[0, 0], good + pairs[1, 0])
    return out.reshape(-1)[:len(scores)]


def long_chances(scores: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Probability that each line of one text is good, as :func:`forward_backward` gives it, in less memory."""
    odds = _messages(scores, pairs)
    odds += _messages(scores[::-1], pairs.T)[::-1]
    odds += scores
    return 1 / (1 + np.exp(-odds))


def score_texts(texts: list[bytes], model: LineModel) -> np.ndarray:
    """Length-weighted mean over lines of the probability of being good."""
    result, short = np.zeros(len(texts)), []
    for i, text in enumerate(texts):
        blocks = [((f @ model.weights), lengths) for f, lengths in feature_blocks(text)]
        if len(blocks) > 1:  # a few bytes for each line, however many there are
            scores = np.concatenate([s.astype(np.float32) for s, _ in blocks])
            lengths = np.concatenate([n.astype(np.float32) for _, n in blocks])
            del blocks
            result[i] = np.average(long_chances(scores, model.pairs), weights=lengths)
        else:
            short.append((i, *blocks[0]))
    if short:
        places, scores, lengths = zip(*short)
        sizes = np.array([len(s) for s in scores])
        chance, _ = forward_backward(np.concatenate(scores), sizes, model.pairs)
        lengths, starts = np.concatenate(lengths), np.cumsum(sizes) - sizes
        result[list(places)] = np.add.reduceat(chance * lengths, starts) / np.add.reduceat(lengths, starts)
    return np.clip(result, 0, 1)


def in_fold(id_column: Column | str, folds: int = 3, fold: int = 1) -> Column:
    """Whether a row belongs to one of ``folds`` parts, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % folds == fold, F.lit(False))


def _sampled_lines(text: bytes) -> np.ndarray:
    """Features of the text's lines, or of ``SAMPLE_LINES`` in a row from a place that its CRC-32 picks."""
    count = sum(len(lengths) for _, lengths in feature_blocks(text))
    first = zlib.crc32(text) % (max(count - SAMPLE_LINES, 0) + 1)
    kept, at = [], 0
    for features, _ in feature_blocks(text):
        kept.append(features[max(first - at, 0):max(first + SAMPLE_LINES - at, 0)].astype("<f4"))
        at += len(features)
    return np.concatenate(kept)


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS,
                id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> LineModel:
    """Fit on at most ``sample`` labelled documents, chosen by a hash of their ids.

    Labels that are null or belong to no document are ignored.  However often
    a label or a document is repeated, it counts once.
    """
    chosen = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).distinct()
              .orderBy(F.xxhash64("id"), "label").limit(sample))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def featurize(batches):
        for batch in batches:
            found = [_sampled_lines(t.as_py()) for t in batch["text"].cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], pa.array([f.astype("<f4").tobytes() for f in found], pa.binary())],
                                             ["id", "label", "features"])

    kind = dict(texts.dtypes)["id"]
    rows = texts.join(F.broadcast(chosen), "id").select("id", "label", "text").mapInArrow(featurize, f"id {kind}, label int, features binary")
    rows = rows.groupBy("id", "label").agg(F.min("features").alias("features"))
    found = sorted(((r.id, r.label, bytes(r.features)) for r in rows.collect()))
    width = 3 * (len(_CLASSES) + 4) + 1
    return fit_lines([(np.frombuffer(f, "<f4").reshape(-1, width).astype(float), label) for _, label, f in found])


def quality_score(text: Column | str, model: LineModel) -> Column:
    """Score of a text from 0 to 1; null counts as empty, and an empty text has a score too."""
    @F.arrow_udf(DoubleType())
    def udf(texts: pa.Array) -> pa.Array:
        texts, scores = texts.cast(pa.binary()), []
        for at in range(0, len(texts), 256):
            scores.append(score_texts([t.as_py() or b"" for t in texts[at:at + 256]], model))
        return pa.array(np.concatenate(scores) if scores else [], pa.float64())
    return udf(text)
