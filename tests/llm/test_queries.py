"""Operators on whole tables, and the stages from documents to token ids, against plain results."""

import hashlib
import os
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from corpus_pipeline import STAGES
from daybook.llm import queries
from daybook.operators.graph import landed


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_token_digests_match_the_tokenizer(spark, odd_dir, tokenizer):
    want = []
    for doc, text in queries.documents(spark, odd_dir).select("doc_id", "text").collect():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        want.append((doc, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()))
    assert sorted(map(str, want)) == sorted(str(tuple(row)) for row in queries.token_round_trip(spark, odd_dir).collect())


@pytest.mark.parametrize("query, folds, left_out", [(queries.toxicity_scores, 5, 0), (queries.quality_scores, 3, 1),
                                                     (queries.document_languages, 4, 2)])
def test_models_score_every_document(spark, odd_dir, query, folds, left_out):
    found = query(spark, odd_dir).collect()
    assert len(found) == queries.documents(spark, odd_dir).count()
    assert all(0 <= row["score"] <= 1 for row in found)
    assert all(row["held_out"] == (crc32(str(row["doc_id"]).encode()) % folds == left_out) for row in found if row["doc_id"] is not None)


def test_stages_from_documents_to_token_ids(spark, small_dir, tokenizer):
    """Each stage is judged on what the one before it kept."""
    docs = queries.documents(spark, small_dir)
    columns, seen = docs.columns, [docs.toPandas()]
    for name, stage in STAGES[:-1]:
        docs = landed(stage(spark, docs, small_dir), "stage")
        assert docs.columns == columns, name
        seen.append(docs.toPandas())
    given, clean, shorter, single, mixed = seen

    toxic = set(queries.labels(spark, small_dir).where("toxic = 1").toPandas()["doc_id"])
    gone = set(given["doc_id"]) - set(clean["doc_id"])
    assert len(gone ^ toxic & set(given["doc_id"])) <= 0.05 * len(given)

    lines = [tuple(line.lower().split()) for text in shorter["text"].dropna() for line in text.split("\n") if line.strip()]
    assert len(set(lines)) == len(lines) and sorted(shorter["doc_id"]) == sorted(clean["doc_id"])
    assert (shorter["n_chars"] == shorter["text"].str.len()).all()

    texts = [tuple((text or "").lower().split()) for text in single["text"]]
    assert len(set(texts)) == len(texts) and set(single["doc_id"]) <= set(shorter["doc_id"])

    assert mixed["doc_id"].value_counts().max() <= 3 and set(mixed["doc_id"]) <= set(single["doc_id"])

    encoded = STAGES[-1][1](spark, docs, small_dir).collect()
    ids = {doc: tokenizer.encode(text or "", add_special_tokens=False).ids for doc, text in zip(mixed["doc_id"], mixed["text"])}
    assert len(encoded) == len(mixed) and all(row["ids"] == ids[row["doc_id"]] and row["n_tokens"] == len(row["ids"]) for row in encoded)
