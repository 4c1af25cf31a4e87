"""BPE encoding by speculation and verification.

A word's tokens are proposed by greedy longest match.  A sequence of tokens is
the one that merging gives exactly when no two neighbours would have merged
across their border, so all adjacent pairs of a batch are checked at once, and
only words with a failing pair are merged step by step.

A border between tokens a and b is crossed if some symbol x that once stood at
a's right end and some y that once stood at b's left end form a merge (x, y)
that comes before both were merged into something larger.  The symbols at the
ends are found by following each token's merge tree down its right or left
edge, which is done once for the whole vocabulary.
"""

from __future__ import annotations

import heapq
import json
import re
from functools import lru_cache
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

_NEVER = np.iinfo(np.int64).max
#: White space by Unicode, without the four separators of _CONTROL at which ``str.split`` splits too.
_SPACES = re.compile(r"[^\S\x1c-\x1f]+")
_CONTROL = re.compile("[\x1c-\x1f]")
#: Characters of words whose tokens are remembered, some 300,000 words.
_CACHED_CHARS = 3_000_000
_BATCH_CHARS = 1 << 22
#: Below this character NFC leaves single letters alone and categories are settled.
_LATIN_END = "\u0250"
_HEAD = 4
#: Words of up to so many symbols are merged by scanning all pairs.
_SCANNED = 64


def _byte_characters() -> dict[int, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return dict(zip([b for b in range(256) if b not in shown], range(256, 512)))


class WordBpe:
    """Byte-level BPE with word ends, from a tokenizer file in JSON.

    Text is brought to NFC and lower case, and white space only separates
    words.  The strings of special tokens in a text become those tokens.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        vocab = model["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = special
        self.special_split = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")")
        self.strings = [""] * (1 + max([*vocab.values(), *special.values()]))
        for string, i in [*vocab.items(), *special.items()]:
            self.strings[i] = string
        self.rules = Tokenizer.from_file(path)
        self.pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.bytes = _byte_characters()
        self._merges([tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]], vocab)
        # For the first characters of tokens, the length of the longest token that starts so.
        self.reach: dict[str, int] = {}
        for token in self.tokens:
            token = token.removesuffix(self.end)
            self.reach[token[:_HEAD]] = max(self.reach.get(token[:_HEAD], 0), len(token))
        self.words: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = {}
        self.cached = 0

    def _merges(self, merges: list[tuple[str, str]], vocab: dict[str, int]) -> None:
        """Merge ranks, the edges of every token's merge tree, and the tokens that merging can give."""
        size = len(self.strings)
        self.rank = {(vocab[a], vocab[b]): r for r, (a, b) in enumerate(merges)}
        self.merged = [vocab[a + b] for a, b in merges]
        left, right = np.array(list(self.rank), np.int64).reshape(-1, 2).T
        keys = left * size + right
        order = np.argsort(keys)
        self.keys, self.key_rank = keys[order], order
        edges: dict[bool, list[list[tuple[int, int]]]] = {side: [[(i, _NEVER)] for i in range(size)] for side in (False, True)}
        for r, ((a, b), token) in enumerate(zip(self.rank, self.merged)):
            for side, part in ((False, a), (True, b)):
                if len(edges[side][token]) == 1:
                    edges[side][token] += [(part, r), *edges[side][part][1:]]
        self.edges = []
        for side in (False, True):
            table = np.full((2, max(map(len, edges[side])), size), -1, np.int64)
            for i, nodes in enumerate(edges[side]):
                table[:, :len(nodes), i] = np.array(nodes).T
            self.edges.append(table)
        sound = np.ones(size, bool)
        crossed = self._crossed(left, right, np.arange(len(left)))
        for (a, b), token, bad in zip(self.rank, self.merged, crossed.tolist()):
            sound[token] = sound[a] and sound[b] and not bad
        self.tokens = {s: i for s, i in vocab.items() if sound[i]}
        self.vocab = vocab

    def _crossed(self, a: np.ndarray, b: np.ndarray, before: np.ndarray | int = _NEVER) -> np.ndarray:
        """Whether a merge earlier than ``before`` crosses the border between tokens a and b."""
        size, found = len(self.strings), np.zeros(len(a), bool)
        (starts, start_rank), (ends, end_rank) = self.edges
        for i in range(ends.shape[0]):
            for j in range(starts.shape[0]):
                at = np.flatnonzero((ends[i, a] >= 0) & (starts[j, b] >= 0) & ~found)
                if not len(at):
                    break
                key = ends[i, a[at]] * size + starts[j, b[at]]
                place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                rank = np.where(self.keys[place] == key, self.key_rank[place], _NEVER)
                limit = before[at] if isinstance(before, np.ndarray) else before
                # Of equal merges the left one comes first.
                found[at] = (rank < end_rank[i, a[at]]) & (rank <= start_rank[j, b[at]]) & (rank < limit)
        return found

    def _propose(self, word: str) -> list[int]:
        """Tokens of a word by greedy longest match; the last one carries the word's end."""
        tokens, reach, found, at, size = self.tokens, self.reach, [], 0, len(word)
        while at < size:
            to = min(size, at + reach.get(word[at:at + _HEAD], _HEAD - 1))
            while (token := tokens.get(word[at:to] if to < size else word[at:] + self.end)) is None:
                to -= 1
            found.append(token)
            at = to
        return found

    def merge_exactly(self, word: str) -> list[int]:
        """Tokens of a word by applying merges in order of rank, leftmost first."""
        symbols = [self.vocab[c] for c in word[:-1]] + [self.vocab[word[-1] + self.end]]
        if len(symbols) > _SCANNED:
            return self._merge_by_queue(symbols)
        rank = self.rank
        ranks = [rank.get(pair, _NEVER) for pair in zip(symbols, symbols[1:])]
        while ranks and (r := min(ranks)) != _NEVER:
            i = ranks.index(r)
            symbols[i:i + 2] = [self.merged[r]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank.get((symbols[i - 1], symbols[i]), _NEVER)
            if i < len(ranks):
                ranks[i] = rank.get((symbols[i], symbols[i + 1]), _NEVER)
        return symbols

    def _merge_by_queue(self, symbols: list[int]) -> list[int]:
        """The same for long words, without looking at every pair again after each merge."""
        after = [*range(1, len(symbols)), -1]
        before = list(range(-1, len(symbols) - 1))
        queue = [(r, i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if (r := self.rank.get(pair)) is not None]
        heapq.heapify(queue)
        while queue:
            r, i, pair = heapq.heappop(queue)
            j = after[i]
            if j < 0 or (symbols[i], symbols[j]) != pair:
                continue
            symbols[i], symbols[j], after[i] = self.merged[r], -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] >= 0 and (r := self.rank.get(pair := (symbols[k], symbols[after[k]]))) is not None:
                    heapq.heappush(queue, (r, k, pair))
        return [s for s in symbols if s >= 0]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Packed tokens of each word; words are strings of byte characters."""
        proposed = [self._propose(w) for w in words]
        flat = np.array([t for tokens in proposed for t in tokens], np.int64)
        word = np.repeat(np.arange(len(words)), [len(t) for t in proposed])
        same = np.flatnonzero(word[1:] == word[:-1])
        pairs, back = np.unique(flat[same] * len(self.strings) + flat[same + 1], return_inverse=True)
        crossed = self._crossed(pairs // len(self.strings), pairs % len(self.strings))
        for i in np.unique(word[same[crossed[back]]]):
            proposed[i] = self.merge_exactly(words[i])
        ends = list(accumulate(map(len, proposed), initial=0))
        packed = np.fromiter(chain.from_iterable(proposed), "<u4", ends[-1]).tobytes()
        return [packed[4 * a:4 * b] for a, b in pairwise(ends)]

    def _pieces(self, chunk: str) -> list[str | int]:
        """Words of a chunk without white space, and the ids of special tokens in it."""
        if "<" in chunk:
            parts = self.special_split.split(chunk)
            if len(parts) > 1:
                return [p for part in parts for p in ([self.special[part]] if part in self.special else self._pieces(part))]
        if max(chunk, default="") < _LATIN_END:
            chunk = chunk.lower()
            words = [chunk] if chunk.isalpha() else self.pieces.findall(chunk)
            return words if chunk.isascii() and chunk.isprintable() else [w.encode().decode("latin-1").translate(self.bytes) for w in words]
        # Elsewhere letters and cases depend on the version of Unicode, so the file's own rules are applied.
        return [w for w, _ in self.rules.pre_tokenizer.pre_tokenize_str(self.rules.normalizer.normalize_str(chunk))]

    def _learn(self, chunks: set[str]) -> None:
        """Put the tokens of new chunks into the cache, as packed ids."""
        self.cached += sum(map(len, chunks))
        split = {c: self._pieces(c) for c in chunks}
        new = list({p for pieces in split.values() for p in pieces if p not in self.words and isinstance(p, str)})
        self.words.update(zip(new, self.encode_words(new)))
        for chunk, pieces in split.items():
            self.chunks[chunk] = (self.words[pieces[0]] if len(pieces) == 1 and isinstance(pieces[0], str) else
                                  b"".join([self.words[p] if isinstance(p, str) else p.to_bytes(4, "little") for p in pieces]))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        split = [_SPACES.split(t) if _CONTROL.search(t) else t.split() for t in texts]
        if self.cached > _CACHED_CHARS:
            self.words.clear()
            self.chunks.clear()
            self.cached = 0
        if new := set().union(*split).difference(self.chunks):
            self._learn(new)
        return [b"".join(map(self.chunks.__getitem__, chunks)) for chunks in split]

    def decode(self, ids: bytes) -> str:
        """Token strings of packed ids, joined by spaces, special tokens included."""
        return " ".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def load(path: str) -> WordBpe:
    """The tokenizer of a file, read once in each process."""
    return WordBpe(path)


def encode_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_tokens``, ``token_ids`` and ``decoded``.

    ``token_ids`` packs the ids as little-endian unsigned 32-bit integers and
    ``decoded`` is what they decode to.  Null and empty texts have no tokens.
    ``tokenizer`` is the path of the tokenizer file on every executor.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def encode(batches):
        bpe = load(tokenizer)
        for batch in batches:
            ends = np.cumsum(pa.compute.binary_length(batch.column(1)).to_numpy(zero_copy_only=False))
            at = 0
            while at < len(batch):
                to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + _BATCH_CHARS)))
                part = batch.slice(at, to - at)
                ids = bpe.encode(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary()),
                     pa.array([bpe.decode(i) for i in ids], pa.string())], ["id", "n_tokens", "token_ids", "decoded"])
                at = to

    return (rows.mapInArrow(encode, f"id {dict(rows.dtypes)['id']}, n_tokens long, token_ids binary, decoded string")
            .withColumnRenamed("id", id_col))
