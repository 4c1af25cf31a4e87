"""Language identification, collocations and vector codes on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.llm import collocations, language, queries, vector_codes, vector_search

WORDS = {"en": "the of and to in that with from river market house green".split(), "de": "der die und nicht für über haus straße grün mädchen fluss".split(),
         "ελ": "και το της στο για είναι σπίτι δρόμος ποτάμι πράσινο".split()}
SCHEMA = "doc_id long, text string, lang string"


def _texts(draw, per_language=80):
    return [(" ".join(draw.choices(words, k=draw.randint(5, 30))), lang) for lang, words in WORDS.items() for _ in range(per_language)]


# --- languages --------------------------------------------------------------------

def test_held_out_languages_are_recognised(spark):
    draw = random.Random(1)
    rows = [(i, *t) for i, t in enumerate(_texts(draw))]
    odd = [(9000, None, "en"), (9001, "", "de"), (9002, "12 + 7 !!", None), (9003, "THE RIVER AND THE HOUSE " * 60_000, None),
           (9004, "the river and the house", None)] + [(9005, "the market", "en")] * 3
    docs = spark.createDataFrame(rows + odd, SCHEMA).withColumn("score", F.lit("a clashing name"))
    model = language.fit_languages(docs.where("doc_id % 3 > 0"))
    assert model.languages == ["de", "en", "ελ"] and (model.weights == 0).mean() > 0.5
    got = [r for r in language.identify_languages(docs, model).collect()]
    held = [r for r in got if r.doc_id % 3 == 0 and r.doc_id < 9000]
    assert len(got) == len(rows) + len(odd) and np.mean([r.lang == r.lang_pred for r in held]) == 1
    by_id = {r.doc_id: (r.lang_pred, r.score) for r in got}
    assert by_id[9000] == by_id[9001] == by_id[9002] == ("und", 0)
    assert by_id[9003][0] == by_id[9004][0] == "en" and 0.5 < by_id[9004][1] <= 1


def test_without_languages_all_are_unknown(spark):
    docs = spark.createDataFrame([(1, "some text", None)], SCHEMA)
    model = language.fit_languages(docs)
    assert [r.lang_pred for r in language.identify_languages(docs, model).collect()] == ["und"]
    assert language.identify_languages(docs.where("false"), model).count() == 0


def test_counts_do_not_depend_on_pieces(monkeypatch):
    text = "Der Fluß,  über 12 Häuser!  " * 9
    whole = language.feature_counts(text)
    letters = len(" ".join(["", *re.findall(r"[^\W\d]+", text), ""]))
    assert whole.sum() == 3 * letters - 4  # single characters after the first, pairs and triples
    for size in (1, 2, 7, 50):
        monkeypatch.setattr(language, "_PIECE", size)
        assert (language.feature_counts(text) == whole).all()


def test_temperature_is_the_likeliest():
    draw = np.random.default_rng(3)
    scores = draw.normal(size=(4000, 3)) * 2
    chance = language._softmax(scores)
    labels = (draw.random(4000)[:, None] > chance.cumsum(1)).sum(1)
    assert language.fit_temperature(scores * 3, labels) == pytest.approx(3, rel=0.1)


# --- collocations -----------------------------------------------------------------

def _expected_collocations(rows, least, covered, most):
    found = []
    for lang in {l or "und" for _, _, l in rows}:
        counts, n = Counter(), 0
        for _, text, own in rows:
            if (own or "und") != lang:
                continue
            lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
            for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
                words = re.findall("[^\x20\x09]+", piece)
                n += len(words)
                for k in (1, 2, 3):
                    counts.update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
        kept = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        best = []
        for phrase, a in kept.items():
            if any(len(q) > len(phrase) and phrase in (q[:2], q[1:]) and 100 * b >= covered * a for q, b in kept.items()):
                continue
            score, k = min((1_000_000 * a * a // (counts[phrase[:k]] * counts[phrase[k:]]), k) for k in range(1, len(phrase)))
            best.append((-score, -a, " ".join(phrase).encode(), counts[phrase[:k]], counts[phrase[k:]]))
        found += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(best)[:most], 1)]
    return sorted(found)


def test_collocations_equal_brute_force(spark, monkeypatch):
    draw = random.Random(5)
    rows = [(i, ". ".join(" ".join(draw.choices("New york The of é\x1fa bb b city".split(" "), [9, 9, 5, 5, 1, 1, 3], k=9)) for _ in range(6)), draw.choice(["en", "fr", None]))
            for i in range(300)]
    rows += [(900, None, "en"), (901, "", "fr"), (902, " \t.,", "xx"), (903, "one\ttwo  three," * 400, "fr")] + [(904, "again and again", "en")] * 12
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7).withColumn("phrase", F.lit("a clashing name"))
    for most, bits in ((2000, 1 << 27), (5, 64)):
        got = collocations.collocations(docs, most=most, bits=bits)
        assert sorted(map(tuple, got.collect())) == _expected_collocations(rows, 10, 50, most)
    monkeypatch.setattr(collocations, "_BLOCK_BYTES", 50)
    local = collocations.Phrases(["fr"], [b"a b a b. a b"])
    assert sorted(local.counts[1][2].tolist()) == [1, 3]
    texts = [t for block in collocations._blocks(iter(docs.where("text is not null").select("lang", "text").toArrow().to_batches())) for t in block[1]]
    assert sum(map(len, texts)) == sum(len((t or "").encode()) for _, t, _ in rows) and max(map(len, texts)) < 400
    assert collocations.collocations(docs.where("false")).count() == 0


# --- vector codes -----------------------------------------------------------------

def _expected_codes(ids, vectors, parts, entries, rounds):
    size = vectors.shape[1] // parts
    cut = vectors.reshape(len(vectors), parts, size)
    books = cut[np.argsort(ids, kind="stable")[:entries]].transpose(1, 0, 2).copy()

    def nearest(p):
        return ((cut[:, p, None] - books[p]) ** 2).sum(2)

    for _ in range(rounds):
        for p in range(parts):
            near = nearest(p).argmin(1)
            for e in set(near):
                books[p, e] = cut[near == e, p].sum(0) // (near == e).sum()
    codes = np.stack([nearest(p).argmin(1) for p in range(parts)], 1)
    return books, codes, sum(nearest(p).min(1) for p in range(parts))


@pytest.mark.parametrize("slab", [1, 3, 4096])
def test_trie_finds_the_nearest_entries(slab):
    draw = np.random.default_rng(slab)
    parts, book = np.unique(draw.integers(-3, 4, (300, 3)), axis=0), draw.integers(-3, 4, (9, 3))
    near, error = vector_codes.nearest_entries(parts, book, slab)
    distances = ((parts[:, None] - book) ** 2).sum(2)
    assert (near == distances.argmin(1)).all() and (error == distances.min(1)).all()


def test_vector_codes_equal_brute_force(spark, monkeypatch):
    draw = np.random.default_rng(2)
    values = draw.normal(size=(600, 12)).astype(np.float32)
    values[50:300] = values[7]
    labels = [None if i % 5 == 0 else i % 3 for i in range(600)]
    odd = [(700, None, 1), (701, [1.0, None] * 6, 1), (702, [float("inf")] * 12, None)]
    table = spark.createDataFrame([(i, v.tolist(), k) for i, (v, k) in enumerate(zip(values, labels))] + odd, "vec_id long, embedding array<float>, label int")
    vectors = table.select(F.col("vec_id").alias("id"), "label", vector_search.integer_vectors(F.col("embedding"), 256).alias("vector"), F.lit(1).alias("code"))
    books, codes, errors = _expected_codes(np.arange(600), np.floor(values.astype(float) * 256).astype(np.int64), 4, 10, 2)
    for most in (100_000, 0):
        monkeypatch.setattr(vector_codes, "MOST_BROADCAST_LABELS", most)
        coded, found = vector_codes.compress_vectors(vectors, 4, 10)
        assert (found == books).all()
        got = {r.id: r for r in coded.collect()}
        assert len(got) == 600
        for i in range(600):
            same = [j for j in range(600) if labels[j] == labels[i]]
            assert (got[i].code, got[i].error, got[i].label_error) == (bytes(codes[i].tolist()).hex(), errors[i], errors[same].sum())
    assert vector_codes.compress_vectors(vectors.where("false"))[0].count() == 0
    few = spark.createDataFrame([(1, None, []), (2, None, [5]), (2, None, [5])], "id long, label int, vector array<long>")
    assert [r.error for r in vector_codes.compress_vectors(few)[0].collect()] == [0, 0, 0]


# --- the queries over the tables ----------------------------------------------------

def test_queries_cover_the_tables(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    spoken = queries.document_languages(spark, small_dir)
    assert dict(spoken.dtypes) == {"doc_id": "bigint", "held_out": "boolean", "lang_pred": "string", "score": "double"}
    joined = spoken.join(docs, "doc_id").where("held_out and lang_pred != 'und'").toPandas()
    assert spoken.count() == docs.count() and (joined.lang == joined.lang_pred).mean() > 0.95
    found = queries.language_collocations(spark, small_dir).toPandas()
    assert (found.a >= 10).all() and (found.l >= found.a).all() and found.groupby("lang")["rank"].max().max() <= 2000
    codes = queries.compressed_vectors(spark, small_dir).toPandas()
    assert len(codes) == spark.read.parquet(f"{small_dir}/embeddings.parquet").where("embedding is not null").count()
    assert codes.code.str.fullmatch("[0-3][0-9a-f]([0-3][0-9a-f]){15}").all() and codes.codebooks_sha256.nunique() == 1
