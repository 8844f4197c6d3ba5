"""Spelling variants, quality scores and fill-in-the-middle texts on small tables made up for the tests."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from daybook.llm import infill, quality, spelling
from daybook.operators.graph import landed


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_variants_match_brute_force(spark):
    pick = np.random.default_rng(3)
    base = ["".join(pick.choice(list("abcdé"), size)) for size in pick.integers(4, 9, 150)]
    base += [word[:i] + letter + word[i + 1:] for word in base[:60] for i, letter in ((0, "a"), (2, "é"), (3, ""))]
    words = {word: int(n) for word, n in zip(base + ["aaaaaaaa", "aaaaaaa", "x" * 5000, "x" * 4999], pick.integers(1, 30, 999))
             if len(word) >= 4}
    near = {a: [b for b in words if abs(len(a) - len(b)) <= 1 and one_edit(a, b)] for a in words}
    form = {a: min(near[a], key=lambda b: (-words[b], b)) for a in words if near[a]}
    form = {a: b for a, b in form.items() if words[b] >= 2 * words[a]}

    def root(word):
        return root(form[word]) if word in form else word

    rows = spark.createDataFrame(list(words.items()), "word STRING, n BIGINT")
    assert {tuple(r) for r in spelling.variants(rows).collect()} == {
        (a, form.get(a), root(a), n, len(near[a]), words.get(form.get(a))) for a, n in words.items()}
    assert form and spelling.variants(rows.limit(0)).count() == 0


def test_word_counts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "HELD_WORDS", 2)
    texts = ["Straße STRASSE straße", "Éclair éclair éclair", None, "", "word2word " * 3, "long " * 90_000, "Straße"]
    docs = spark.createDataFrame([(text, "clash") for text in texts], "text STRING, word STRING")
    found = {r["word"]: r["n"] for r in spelling.common_words(docs, min_chars=4).collect()}
    assert found == {"straße": 3, "word": 6, "long": 90_000}
    assert spelling.common_words(docs.limit(0)).count() == 0


def test_pivots_are_the_cheapest_disjoint_places():
    places = [(0, 5), (1, 1), (2, 5), (4, 9), (5, 2)]
    assert spelling.pivots(places) == (1, 5)
    assert spelling.pivots([(0, 5), (1, 1), (2, 5)]) == (0, 2)


def test_quality_on_held_out_rows(spark):
    pick = np.random.default_rng(8)
    words = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join(word + "!!" * (i % 3 == 0) for word in pick.choice(words, 40)), int(i % 3 != 0), "clash")
            for i in range(240)]
    odd = [(900, None, 1, "x"), (901, "", None, "x"), (902, "é" * 30 + " fine " * 300_000, None, "x"), (903, "a!! b", 7, "x"), (903, "a!! b", 7, "x")]
    table = spark.createDataFrame(rows + odd, "doc_id BIGINT, text STRING, quality INT, score STRING")
    model = quality.fit(table.where("doc_id < 160 OR doc_id >= 900"))
    found = {r["doc_id"]: r for r in table.select("doc_id", "quality", quality.quality("text", model).alias("p")).collect()}
    assert np.mean([(r["p"] >= 0.5) == r["quality"] for i, r in found.items() if 160 <= i < 900]) > 0.95
    assert found[900]["p"] == found[901]["p"] == pytest.approx(quality.probability(model.bias))
    assert all(0 <= r["p"] <= 1 for r in found.values())
    for rows, share in ((table.where("quality = 1"), 0.99), (table.limit(0), 0.5)):
        scores = [r[0] for r in table.select(quality.quality("text", quality.fit(rows))).limit(5).collect()]
        assert len(set(scores)) == 1 and (scores[0] > share or scores[0] == share)


def test_tokens_of_long_texts_do_not_depend_on_slices(monkeypatch):
    text = "Some words, and marks!! é 12\U0001F600 " * 30 + "x" * 200
    whole = quality.token_hashes(text)
    assert len(whole) == 30 * len(re.findall(r"\w+|[^\w\s]+", "Some words, and marks!! é 12x")) + 1
    monkeypatch.setattr(quality, "SLICE_CHARS", 50)
    assert (quality.token_hashes(text.replace("x" * 200, ""))[:-1] == whole[:-2]).all()


@pytest.mark.parametrize("max_error", [0, 3, 100])
def test_rank_index_is_exact(max_error):
    steps = np.random.default_rng(1).choice([1, 5, 6, 7, 4000], 3000, p=[0.1, 0.3, 0.3, 0.29, 0.01])
    for offsets in (np.append(0, np.cumsum(steps)), np.array([0]), np.array([0, 9])):
        index = infill.fit_ranks(offsets, max_error)
        assert np.abs(index.errors.astype(int)).max() <= max_error
        assert [index.offset(rank) for rank in range(len(offsets))] == offsets.tolist()


def test_infill_matches_its_definition(spark):
    texts = ["one two  three\n", " \t ", "", None, "has <S> inside", "é\U0001F600 ü x " * 9, "word " * 100_000, "x" * 50_000, "a < b <P"]
    rows = [(i, texts[i % len(texts)], "clash") for i in range(180)] + [(3, "one two", "x"), (3, "one two", "x"), (None, "a b c", "x")]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, form STRING")
    found = infill.fill_in_middle(docs).withColumn("back", infill.restored("output", "form")).collect()
    assert len(found) == len(rows)
    forms = set()
    for r in found:
        text, key = r["row"]["text"] or "", r["row"]["doc_id"]
        tokens = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
        digest = hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
        a, b = sorted((h1 % (len(tokens) + 1), h2 % (len(tokens) + 1)))
        prefix, middle, suffix = ("".join(part) for part in (tokens[:a], tokens[a:b], tokens[b:]))
        want = ("psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        if h4 % 100 < 80:
            want = ("spm", *want[1:3], f"<S>{suffix}<P>{prefix}<M>{middle}")
        if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
            want = ("plain", None, None, text)
        assert (r["tokens"], r["back"]) == (len(tokens), text)
        assert (r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == want
        forms.add(r["form"])
    assert forms == {"plain", "psm", "spm"}
    assert infill.fill_in_middle(docs.limit(0)).count() == 0


def test_keys_of_words_are_not_broadcast(spark, capsys):
    words = spark.createDataFrame([("house", 9), ("houses", 3)], "word STRING, n BIGINT")
    spelling.near_pairs(landed(words, "few-words")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
