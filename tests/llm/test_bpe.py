"""Encoding must equal the public tokenizer library's, however a text is cut."""

import os
import random

import pytest
from tokenizers import Tokenizer

from daybook.llm import bpe


@pytest.fixture(scope="module")
def ranks() -> bytes:
    return bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def reference() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def made_up_texts() -> list[str | None]:
    """Odd texts made up for the test: nulls, unsplit runs, white space, specials."""
    pick = random.Random(5)
    letters = "".join(pick.choice("abcdeéßthing") for _ in range(5000))
    mixed = "".join(pick.choice(["the", " ", "\n", "  ", "'s", "42", "!?", "\x1c", "　", "世界", "🙂", "<|endoftext|>"])
                    for _ in range(3000))
    return [None, "", " ", "plain words", letters, letters + " " + letters[:1500] + "<|endoftext|>" + letters, mixed,
            " " * 2500 + "end", "a" * 3000, "世" * 2000, "<|endoftext|>" * 200, "1" * 1500 + "'s" * 700,
            "x\n\n" + "a" * 1200, "x\n\n" + "=" * 1200 + "\n\n\n" + "-" * 1200 + "\n\n", "\n\n" + "b" * 1200,
            "x\n \n" + "a1" * 600 + "\r\n\r\n" + "a" * 1200, "x" * 697 + "\n\n" + "a1" * 600]


@pytest.mark.parametrize("piece_chars", [700, bpe.PIECE_CHARS])
def test_ids_and_text_match_the_library(spark, ranks, reference, piece_chars):
    texts = made_up_texts()
    rows = [(i, text, "x") for i, text in enumerate(texts)] + [(1, "", "repeated"), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, ids STRING")
    encoded = bpe.encode(docs, ranks, piece_chars=piece_chars)
    got = encoded.withColumn("back", bpe.decoded("ids", ranks)).collect()
    assert len(got) == len(rows)
    for row in got:
        text = "no id" if row["doc_id"] is None else texts[row["doc_id"]] or ""
        assert row["ids"] == reference.encode(text, add_special_tokens=False).ids, text[:40]
        assert row["back"] == text


def test_joined_halves_equal_the_whole_run(ranks):
    codec, pick = bpe.codec(ranks), random.Random(3)
    for _ in range(300):
        run = "".join(pick.choice(["th", "e", "in", "g", "ab", "é", "zz"]) for _ in range(pick.randrange(2, 60))).encode()
        cut = pick.randrange(len(run) + 1)
        parts = [codec._encode_single_piece(part) if part else [] for part in (run[:cut], run[cut:])]
        assert bpe.join_unsplit(codec, *parts) == codec._encode_single_piece(run)


def test_no_rows(spark, ranks):
    assert bpe.encode(spark.createDataFrame([], "doc_id BIGINT, text STRING"), ranks).count() == 0
