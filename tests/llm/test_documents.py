"""Document operators against brute force, on small made-up rows with odd cases."""

from __future__ import annotations

import hashlib
import math
import random
import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from basketry.llm import components, exact_dedup, mixing, quality, sharding, simhash, words

SCHEMA = "doc_id long, text string, source string, id string, digest int, copies int"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts: copies, near copies, odd white space, and a very long one."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(400)]
    base = [" ".join(draw.choices(vocabulary, k=draw.randint(1, 300))) for _ in range(60)]
    near = []
    for text in base[:25]:
        changed = text.split()
        changed[draw.randrange(len(changed))] = "other"
        near.append(" ".join(changed))
    odd = [None, "", "", " \t\n", "One", "one", "ÉTÉ été", "a\x0bb", " ".join(draw.choices(vocabulary, k=90_000))]
    return base + near + odd + base[:5] * 4 + [base[7]] * 60


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i * 3 + 1, t, None if i % 11 == 0 else f"s{i % 4}", "x", 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def brute_fingerprint(text: str | None) -> int:
    found = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not found:
        return 0
    shingles = [b" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("max_bits", [0, 2, 3])
def test_near_duplicates_link_all_close_fingerprints(docs, texts, max_bits):
    prints = {i * 3 + 1: brute_fingerprint(t) for i, t in enumerate(texts)}
    component = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            low = min(component[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= max_bits)
            changed |= low < component[a]
            component[a] = min(low, component[a])
    rows = simhash.near_duplicates(docs, 3, max_bits).collect()
    assert {r.doc_id: (r.fingerprint % 2 ** 64, r.component_id) for r in rows} == {i: (prints[i], component[i]) for i in prints}
    left = simhash.drop_near_duplicates(docs, 3, max_bits)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(component.values()))


def test_long_posting_list_is_one_component():
    values = np.array([(a << 8 | b) for a in range(64) for b in range(64)], np.uint64)
    assert (simhash.linked_in_list(values, 2) == 0).all()
    assert simhash.linked_in_list(np.array([0, 7, 3], np.uint64), 2).tolist() == [0, 0, 0]
    assert simhash.linked_in_list(np.array([0, 7], np.uint64), 2).tolist() == [0, 1]


def test_posting_keys_and_splits_keep_every_close_pair():
    for bits, most in enumerate((1, 4, 12, 56)):
        free = simhash.free_positions(bits)
        assert len(free) <= most and all(any(set(c) <= set(f) for f in free) for c in combinations(range(8), bits))
    draw = random.Random(8)
    values = np.array(sorted({sum(draw.choice((0, 1, 3, 255)) << 8 * p for p in (1, 4, 6)) for _ in range(200)}), np.uint64)
    pairs = {(int(a), int(b)) for a, b in combinations(values, 2) if int(a ^ b).bit_count() <= 2}
    parts = list(simhash.split_list(values, (1, 4, 6), 2, longest=10))
    assert len(parts) > 3 and pairs <= {(int(a), int(b)) for part in parts for a, b in combinations(np.sort(part), 2)}


def test_the_tally_rejects_pairs_that_share_only_their_key():
    differ = np.array([0, 1 << 8, 1 << 8 | 1 << 40, 1 | 1 << 8 | 1 << 40], np.uint64)  # 8, 7, 6 and 5 shared bytes
    assert simhash.enough_shared(differ, 2).tolist() == [True, True, True, False]


def test_components_of_a_long_chain(spark):
    order = random.Random(1).sample(range(200), 200)
    links = spark.createDataFrame([*zip(order, order[1:]), (900, 901), (5, 5)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(1, 200)}, 901: 900}


@pytest.mark.parametrize("share", [exact_dedup.FREQUENT_SHARE, 0.2])  # every text frequent, or only the commonest
def test_exact_duplicates_keep_the_largest_id(docs, texts, share):
    groups: dict[str, list[int]] = {}
    for i, t in enumerate(texts):
        groups.setdefault(t or "", []).append(i * 3 + 1)
    expected = {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    rows = exact_dedup.exact_duplicates(docs, frequent_share=share).collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == expected and len(rows) == len(texts)
    left = exact_dedup.drop_exact_duplicates(docs, frequent_share=share)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(map(max, groups.values()))


def test_exact_duplicates_of_repeated_and_missing_ids(spark):
    rows = spark.createDataFrame([(7, "a"), (7, "a"), (None, "b"), (None, "b"), (None, "a")], "doc_id long, text string")
    found = exact_dedup.exact_duplicates(rows).collect()
    assert Counter((r.keep_id, r.group_size) for r in found if r.kept) == {(7, 3): 1, (None, 2): 1}
    assert sorted(r.text for r in exact_dedup.drop_exact_duplicates(rows).collect()) == ["a", "b"]


def test_word_counts(spark, docs, texts):
    got = {r.doc_id: r.n for r in docs.select("doc_id", words.word_count("text").alias("n")).collect()}
    assert got == {i * 3 + 1: len((t or "").encode().split()) for i, t in enumerate(texts)}
    assert [words.count_in(b" ab  c d ", piece) for piece in (1, 2, 3, 100)] == [3, 3, 3, 3]


def test_mix_reaches_targets_with_whole_copies(docs, texts):
    mixed = mixing.mix_sources(docs, (3, 1, 2), 1.5, 2)
    rows = mixed.collect()
    assert len(rows) == len(texts) and {r.copies for r in rows} <= {0, 1, 2}
    total = sum(r.size for r in rows)
    targets = {r.source: (r.target, r.source_size) for r in rows}
    assert sum(t for t, _ in targets.values()) == pytest.approx(1.5 * total)
    for source, (target, size) in targets.items():
        assert target <= 2 * size + 1e-6
        taken = sum(r.copies * r.size for r in rows if r.source == source)
        longest = max(r.size for r in rows if r.source == source)
        # A document that is most of its source comes whole or not at all.
        assert taken == pytest.approx(target, rel=0.01, abs=longest / 2 if longest > size / 2 else 100)
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mixing.mix_sources(docs.repartition(3), (3, 1, 2), 1.5, 2).collect()), key=str)
    repeated = mixing.repeat_documents(docs, mixed)
    assert repeated.columns == docs.columns
    assert Counter(r.doc_id for r in repeated.collect()) == Counter({r.doc_id: r.copies for r in rows if r.copies})


def plain_rates(sizes: list[int], target: float) -> dict[int, float]:
    """Rate of each document length: exp(tilt x length), at most 2, with the tilt found by halving."""
    low, high = -5.0, 5.0
    for _ in range(200):
        tilt = (low + high) / 2
        rates = {n: min(2.0, math.exp(tilt * n)) for n in sizes}
        low, high = (tilt, high) if sum(rates[n] * n for n in sizes) < target else (low, tilt)
    return rates


def test_copies_follow_the_plain_rates(spark):
    """At every length, the words taken from documents this long or longer are those of the rates, but for half a document."""
    draw = random.Random(8)
    sizes = {source: [draw.randint(5, 60) for _ in range(draw.randint(150, 250))] for source in "abc"}
    rows = [(source, " ".join(["w"] * n)) for source, held in sizes.items() for n in held]
    docs = spark.createDataFrame([(i, t, s) for i, (s, t) in enumerate(rows)], "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs, (3, 2, 2), 1.2, 2).collect()
    for source, held in sizes.items():
        mine = [r for r in mixed if r.source == source]
        assert mine[0].target < 2 * sum(held)
        rates, taken, wanted = plain_rates(held, mine[0].target), 0.0, 0.0
        for n in sorted(set(held), reverse=True):
            taken += n * sum(r.copies for r in mine if r.size == n)
            wanted += n * held.count(n) * rates[n]
            assert abs(taken - wanted) <= n / 2 + 0.1


def test_targets_reshare_what_small_sources_cannot_take(spark):
    sources = spark.createDataFrame([("b", 10), ("a", 1000), (None, 500), ("c", 100)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sources, (3.0, 1.0, 2.0), 1.0, 2.0).collect()}
    left = 1610 - 20 - 200
    assert found == pytest.approx({"b": 20, "c": 200, "a": left / 2, None: left / 2})


def test_shards_are_even_and_slots_gapless(docs, texts):
    rows = sharding.assign_shards(docs, 4).collect()
    assert len(rows) == len(texts)
    for shard in range(4):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    home = {r.doc_id: r.shard for r in rows}
    # One text is on a third of the rows, more than a shard's part, so its group is split.
    assert len({home[i * 3 + 1] for i, t in enumerate(texts) if t == texts[7]}) > 1
    assert len({home[i * 3 + 1] for i, t in enumerate(texts) if t == texts[0]}) == 1


def test_shards_are_even_in_given_tokens(spark):
    rows = [(i, f"{i:03d}" * 20, 1 + 99 * (i % 7 == 0)) for i in range(280)]  # texts of one word and equal length
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens long")
    dealt = sharding.assign_shards(docs, 4, tokens_col="n_tokens").collect()
    loads = np.bincount([r.shard for r in dealt], [rows[r.doc_id][2] for r in dealt], 4)
    assert abs(loads / loads.mean() - 1).max() < 0.05


def test_bundled_texts_fill_shards_evenly(spark):
    draw = random.Random(12)
    rows = [(i, "ab " * draw.randint(1, 90) + str(i)) for i in range(3000)] + [(i, "copy " * 20) for i in range(3000, 4500)]
    dealt = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 4, bundles=128).collect()
    assert {r.doc_id: r.size for r in dealt} == {i: len(t) + 1 for i, t in rows}
    for measure in ([r.size for r in dealt], [1] * len(dealt)):
        loads = np.bincount([r.shard for r in dealt], measure, 4)
        assert abs(loads / loads.mean() - 1).max() < 0.05


def test_packing_balances_all_measures():
    items = np.random.default_rng(3).lognormal(0, 1, (3000, 3))
    placed = sharding.pack(items, 8)
    loads = np.stack([items[placed == k].sum(0) for k in range(8)]) / items.sum(0) * 8
    assert abs(loads - 1).max() < 0.02


def test_line_marginals_match_enumeration():
    scores, pairs = np.array([0.3, -1.0, 0.7, 2.0]), np.array([[0.5, -0.2], [-0.7, 0.1]])
    labels = np.array([[i >> k & 1 for k in range(3)] for i in range(8)])
    weight = np.exp(labels @ scores[:3] + pairs[labels[:, :-1], labels[:, 1:]].sum(1))
    good, _ = quality.forward_backward(scores, np.array([3, 1]), pairs)
    assert good[:3] == pytest.approx(weight @ labels / weight.sum())
    assert good[3] == pytest.approx(1 / (1 + np.exp(-2.0)))


def test_long_texts_score_like_short_ones_in_little_memory():
    draw = np.random.default_rng(7)
    model = quality.LineModel(draw.normal(size=31) / 2, np.array([[0.5, -0.4], [-0.3, 0.6]]))
    for count in (1, 2, 3, 50, 4999):
        scores = draw.normal(size=count) * 3
        assert np.allclose(quality.long_chances(scores, model.pairs), quality.forward_backward(scores, np.array([count]), model.pairs)[0])
    text = b"\n".join(b"%d words  here" % i if i % 7 else b"" for i in draw.integers(0, 10**6, 30_000))
    features, lengths = quality.line_features(text)
    chance, _ = quality.forward_backward(features @ model.weights, np.array([len(features)]), model.pairs)
    assert len(list(quality.feature_blocks(text))) > 1
    assert quality.score_texts([b"a", text], model)[1] == pytest.approx(np.average(chance, weights=lengths), rel=1e-5)
    sampled = quality._sampled_lines(text)
    assert len(sampled) == quality.SAMPLE_LINES and any(np.array_equal(sampled, features[i:i + len(sampled)].astype("<f4")) for i in range(len(features)))
    digits = b"7\n3\n" * 500_000
    tracemalloc.start()
    quality.score_texts([digits], model)
    assert tracemalloc.get_traced_memory()[1] < 80e6
    tracemalloc.stop()


def test_repeated_rows_do_not_change_the_quality_fit(spark):
    docs = spark.createDataFrame([(i, f"{'BUY! 99 $$' if i % 2 else 'plain words stand here'} {i}") for i in range(20)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(20)], "doc_id long, quality int")
    once = quality.fit_quality(docs, labels, sample=10)
    for _ in range(3):
        docs, labels = docs.union(docs), labels.union(labels)
    again = quality.fit_quality(docs, labels, sample=10)
    assert once.weights.any() and np.array_equal(once.weights, again.weights) and np.array_equal(once.pairs, again.pairs)


def test_quality_on_held_out_documents(spark, small_dir):
    docs, labels = (spark.read.parquet(f"{small_dir}/../sf0.01/{t}.parquet") for t in ("documents", "labels"))
    held = quality.in_fold("doc_id")
    model = quality.fit_quality(docs, labels.where(~held))
    rows = docs.join(labels.where(held), "doc_id").select("quality", quality.quality_score("text", model).alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == r.quality for r in rows]) > 0.97
    odd = spark.createDataFrame([(None,), ("",), ("\n\n",)], "text string").select(quality.quality_score("text", model)).collect()
    assert all(0 <= r[0] <= 1 for r in odd)


def test_empty_tables(spark, docs):
    none = docs.where("false")
    assert simhash.near_duplicates(none, 3, 2).count() == 0
    assert exact_dedup.exact_duplicates(none).count() == exact_dedup.drop_exact_duplicates(none).count() == 0
    assert mixing.mix_sources(none, (3, 1, 2), 1.5).count() == 0
    assert sharding.assign_shards(none, 8).count() == 0
    model = quality.fit_quality(none, spark.createDataFrame([], "doc_id long, quality int"))
    assert docs.select(quality.quality_score("text", model).alias("s")).where("s = 0.5").count() == docs.count()
