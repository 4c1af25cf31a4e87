"""The operators with production settings, on a small made-up table of documents."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from basketry.llm import queries

TEXTS = ["One two three", "ONE two\tthree", None, "", "Été, déjà 42", "same", "same"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", f"s{i % 3}") for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(len(TEXTS))], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def test_fingerprints_are_hexadecimal(spark, folder):
    got = {r.doc_id: r for r in queries.near_duplicates(spark, folder).collect()}
    assert got[0].fingerprint == got[1].fingerprint == f"{xxhash.xxh64_intdigest(b'one two three', 42):016x}"
    assert got[2].fingerprint == got[3].fingerprint == "0" * 16
    assert [got[i].component_id for i in range(7)] == [0, 0, 2, 2, 4, 5, 5]


def test_digests_of_tokens_and_texts(spark, folder):
    library = Tokenizer.from_file(os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json")
    for r in queries.encoded_documents(spark, folder).collect():
        ids = library.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert tuple(r)[1:] == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())
    copies = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in queries.exact_duplicates(spark, folder).collect()}
    assert copies[5] == (6, 2, False) and copies[6] == (6, 2, True) and copies[2] == (3, 2, False)


def test_folds_and_shards(spark, folder):
    held = {r.doc_id: r.held_out for r in queries.quality_scores(spark, folder).collect()}
    assert held == {i: zlib.crc32(str(i).encode()) % 3 == 1 for i in range(len(TEXTS))}
    dealt = queries.document_shards(spark, folder).collect()
    assert {r.doc_id: r.text_crc32 for r in dealt} == {i: zlib.crc32((t or "").encode()) for i, t in enumerate(TEXTS)}
