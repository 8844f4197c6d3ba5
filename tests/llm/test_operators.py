"""Small tables with odd rows, all made up for the tests, against plain results."""

import base64
import hashlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from daybook.llm import crossentropy, language, linededup, mixing, neighbours, simhash, toxicity, vector_groups, warc
from daybook.llm.vector_groups import near_vector_groups
from daybook.session import run_folder

DOCS = "doc_id BIGINT, text STRING, source STRING, size INT, row STRING"


def docs_of(spark, texts, source="s"):
    return spark.createDataFrame([(i, text, source, 0, "clash") for i, text in enumerate(texts)], DOCS)


def test_fingerprints_and_groups(spark):
    words = [f"w{i}" for i in range(400)]
    near = [*words[:200], "changed", *words[201:]]
    texts = [" ".join(words), " ".join(near), " ".join(words).upper(), None, "", "one two", "é " * 70_000]

    def plain(text):
        parts = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(parts[i:i + 3]), 42) for i in range(max(len(parts) - 2, 1))] if parts else []
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    rows = {r["doc_id"]: r for r in simhash.near_groups(docs_of(spark, texts)).collect()}
    codes = [plain(text) for text in texts]
    assert [rows[i]["code"] % 2 ** 64 for i in range(len(texts))] == codes
    group = {i: i for i in range(len(texts))}
    for _ in texts:
        for i, a in enumerate(codes):
            group[i] = min(group[j] for j, b in enumerate(codes) if (a ^ b).bit_count() <= 2)
    assert {i: r["component"] for i, r in rows.items()} == group
    assert simhash.near_groups(docs_of(spark, texts).limit(0)).count() == 0


def test_mix_meets_every_target(spark):
    rows = [(i, None, source, size, "clash") for i, (source, size) in enumerate(
        [("a", 100)] * 50 + [("b", 7)] * 30 + [(None, 10)] * 40 + [("c", 0)] * 3)] + [(None, None, "a", 5, "x")]
    docs = spark.createDataFrame(rows, DOCS)
    found = mixing.mix(docs, F.col("size").cast("bigint")).select("row.source", "size", "source_size", "target", "taken").toPandas()
    assert len(found) == len(rows) and (found["taken"] <= 3 * found["size"]).all()
    sources = found.groupby("source", dropna=False).agg(target=("target", "first"), taken=("taken", "sum"))
    assert (sources["target"] - sources["taken"]).abs().max() < 1
    assert sources["target"].sum() == pytest.approx(found["size"].sum())
    assert sources.loc["b", "target"] == 3 * 210
    assert mixing.mix(docs.limit(0), F.col("size")).count() == 0


def test_repeated_lines_match_brute_force(spark):
    pick = np.random.default_rng(4)
    base = [" ".join(f"w{n}" for n in pick.integers(0, 5000, 60)) for _ in range(6)]
    lines = [" ".join([*line.split()[:k], "new", *line.split()[k + 1:]]) for line in base for k in (0, 1, 30, 58)] + base
    texts = ["\n".join(pick.choice(lines, 4)) for _ in range(25)] + [None, "", "a short line\na short line", lines[0].upper(),
                                                                          "Read more\n \n\nread  MORE\nmore read\nread more now", "more"]
    want, seen = set(), []
    for doc, text in enumerate(texts):
        for number, line in enumerate((text or "").split("\n")):
            words = line.lower().split()
            shingles = {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}
            if shingles:
                if any(len(shingles & other) >= 0.8 * len(shingles | other) for other in seen):
                    want.add((doc, number))
                seen.append(shingles)
    docs = docs_of(spark, texts)
    gone = linededup.repeated_lines(docs)
    assert {tuple(r) for r in gone.collect()} == want and want
    kept = {r["doc_id"]: r["text"] for r in linededup.without_lines(docs, gone).collect()}
    assert kept == {i: text and "\n".join(line for n, line in enumerate(text.split("\n")) if (i, n) not in want)
                    for i, text in enumerate(texts)}


def vectors(spark):
    """Vectors of 16 components, some of 5 and of 20, then rows that cannot be compared; two rows occur twice."""
    pick = np.random.default_rng(2)
    rows = []
    for size, count in [(16, 300), (5, 70), (20, 40)]:
        base = pick.standard_normal((count // 5, size))
        rows += [(len(rows) + i, (base[i % len(base)] + 0.1 * pick.standard_normal(size)).tolist(), i % 2) for i in range(count)]
    rows += [(410, rows[0][1], 0), (411, rows[0][1], None)]
    odd = [(412, [0.0] * 16, 0), (413, None, 0), (414, [float("nan")] * 16, 1), (415, [None] * 16, 1), (416, [], 1)]
    table = spark.createDataFrame([(*row, "clash", 1) for row in rows + odd],
                                  "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT, id STRING, length INT")
    return rows, odd, table


def cosines(rows):
    """Cosine of each pair of rows; -2 where their lengths differ."""
    units = [np.array(row[1]) / np.linalg.norm(row[1]) for row in rows]
    return np.array([[a @ b if len(a) == len(b) else -2.0 for b in units] for a in units])


def test_nearest_vectors_recall(spark):
    rows, _, table = vectors(spark)
    cosine = np.round(cosines(rows), 12)
    found = neighbours.nearest(table.union(table.where("vec_id < 20")), F.col("id") % 10 == 0, block_rows=100).toPandas()
    queries = range(0, len(rows), 10)
    hits = 0
    for query in queries:
        best = sorted((i for i in range(len(rows)) if i != query and cosine[query, i] > -2), key=lambda i: (-cosine[query, i], i))[:5]
        hits += len(set(best) & set(found[found["query_id"] == query]["vec_id"]))
    assert hits >= 0.9 * 5 * len(queries) and (found.groupby("query_id").size() == 5).all()
    assert set(found["query_id"]) == set(queries)
    assert neighbours.nearest(table.limit(0), F.col("id") % 10 == 0).count() == 0


@pytest.mark.parametrize("block_rows", [vector_groups.BLOCK_ROWS, 30])
def test_vector_groups_match_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(vector_groups, "BLOCK_ROWS", block_rows)
    rows, odd, table = vectors(spark)
    n = len(rows)
    label = np.array([-1 if r[2] is None else r[2] for r in rows])
    linked = (cosines(rows) >= 0.93) & (label[:, None] == label) & (label >= 0)[:, None] & ~np.eye(n, dtype=bool)
    found = near_vector_groups(table).toPandas().set_index("vec_id").sort_index()
    assert len(found) == n + len(odd) and (found.loc[range(n), "n_links"] == linked.sum(axis=1)).all()
    assert linked[300:370].any() and linked[370:410].any()
    group = np.arange(n)
    for _ in range(20):
        group = np.where(linked, group, 999).min(axis=1, initial=999).clip(max=group)
    assert (found.loc[range(n), "component_id"] == group).all() and found.loc[n:, "kept"].all()
    assert near_vector_groups(table.limit(0)).count() == 0


def test_archives_read_back(spark):
    pages = [(1, "http://a.example/x?q=1", "<p>é</p>\r\n\r\nWARC/1.1"), (2, "http://b.example/", "<p>é</p>\r\n\r\nWARC/1.1"),
             (3, None, None), (4, "http://[bad", ""), (5, "http://a.example/x?q=1", "long " * 50_000)]
    table = spark.createDataFrame(pages, "page_id BIGINT, url STRING, html STRING")
    folder = run_folder(spark, "test-archives")
    index = warc.build_index(warc.write_archives(warc.revisits(table), folder, "2025-01-01T00:00:00Z"))
    keys = table.select(warc.capture_keys("url", "page_id").alias("key"))
    found = {r["page_id"]: tuple(r)[1:] for r in warc.read_records(warc.find_captures(keys, *index), folder).collect()}
    first = {2: 1, 4: 3}
    assert found == {i: (len((html or "").encode()), base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode(),
                         "revisit" if i in first else "response", first.get(i)) for i, _, html in pages}


def test_languages_and_toxicity_on_held_out_rows(spark):
    pick = np.random.default_rng(8)
    sound = {"xx": ["ka", "to", "mi", "ru"], "yy": ["sch", "ein", "gro", "ung"]}
    rows = []
    for i in range(240):
        lang = "xx" if i % 2 else "yy"
        words = ["".join(pick.choice(sound[lang], 3)) for _ in range(40)]
        rows.append((i, " ".join(words + ["blorfug"] * (i % 3 == 0)), lang, int(i % 3 == 0)))
    table = spark.createDataFrame(rows + [(900, None, None, None), (901, "12 !?", "xx", None)],
                                  "doc_id BIGINT, text STRING, lang STRING, toxic INT")
    seen = table.where("doc_id < 160")
    found = table.select("doc_id", "lang", "toxic", language.language("text", language.fit(seen)).alias("found"),
                         toxicity.toxicity("text", toxicity.fit(seen)).alias("score")).where("doc_id >= 160").collect()
    assert all(r["found"]["lang"] == (r["lang"] if r["doc_id"] < 900 else "und") for r in found)
    assert np.mean([(r["score"] >= 0.5) == r["toxic"] for r in found if r["doc_id"] < 900]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in found)


def test_phrases_follow_the_definition():
    sample, text = [3, 4, 3, 5, 3, 4, 4], [3, 4, 4, 3, 5, 5, 3, 9, 4]
    spans = {tuple(sample[i:j]) for i in range(7) for j in range(i + 1, 8)}
    phrases, at = 0, 0
    while at < len(text):
        end = at + 1
        while end < len(text) and tuple(text[at:end + 1]) in spans:
            end += 1
        phrases, at = phrases + 1, end
    table = language.parse_table(language.suffix_automaton(sample), 10)
    assert language.phrase_counts([np.array(text, np.uint16)], [table])[0, 0] == phrases


@pytest.mark.parametrize("full_cells", [0, language.FULL_CELLS])
@pytest.mark.parametrize("chars, lanes", [(512, 8192), (7, 4), (2, 3), (1, 1)])
def test_phrases_run_on_between_pieces(monkeypatch, chars, lanes, full_cells):
    pick = np.random.default_rng(6)
    sample = pick.integers(3, 6, 300)
    texts = [np.concatenate([sample[i:i + 40], pick.integers(1, 7, 30), sample[i:i + 90]]).astype(np.uint16) for i in range(0, 200, 20)]
    steps = language.suffix_automaton(sample.tolist())
    table = language.parse_table(steps, 10, full_cells)

    def counted(text):
        """One symbol at a time."""
        state, phrases = 0, 0
        for symbol in text.tolist():
            goes_on = state and symbol in steps[state]
            phrases, state = phrases + (not goes_on), steps[state if goes_on else 0].get(symbol, 0)
        return phrases

    monkeypatch.setattr(language, "LANE_CHARS", chars)
    monkeypatch.setattr(language, "LANES", lanes)
    assert language.phrase_counts([*texts, texts[0][:0], texts[1]], [table])[:, 0].tolist() == [*map(counted, texts), 0, counted(texts[1])]


def test_large_alphabets_need_no_large_tables():
    pick = np.random.default_rng(3)
    sample = (3 + 3000 * pick.random(16_000) ** 3).astype(int).tolist()
    table = language.parse_table(language.suffix_automaton(sample), 3003)
    assert table.cells.nbytes + table.owners.nbytes < 2_000_000
    assert language.phrase_counts([np.array(sample[50:9_000], np.uint16)], [table])[0, 0] == 1


def test_language_samples_come_from_all_parts_of_long_texts(spark):
    """Made-up letters: each language's long texts change in the middle; repeated rows, ties, an empty table."""
    rows = [(i, " ".join([a] * 4000 + [b] * 4000), lang) for i, (lang, a, b) in enumerate([("xx", "kato", "miru"), ("yy", "gros", "schn")] * 2)]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id BIGINT, text STRING, lang STRING")
    model = language.fit(docs, sample_chars=8_000)
    tests = spark.createDataFrame([("kato kato",), ("miru miru",), ("gros",), ("schn schn",), ("qqq",), ("",), (None,)], "text STRING")
    found = [r[0]["lang"] for r in tests.select(language.language("text", model)).collect()]
    assert found == ["xx", "xx", "yy", "yy", "xx", "und", "und"]
    assert docs.limit(0).select(language.language("text", model)).count() == 0
    nothing = language.fit(docs.limit(0))
    assert tests.select(language.language("text", nothing)["lang"]).distinct().collect()[0][0] == "und"


def plain_losses(texts, is_target):
    """Mean losses of each text under both models, and each context's sum of chances, counted one character at a time."""
    letters = {c for text in texts for c in (text or "").lower()}
    models = []
    for chosen in (is_target, [True] * len(texts)):
        counts, seen = Counter(), Counter()
        for text in (text for text, one in zip(texts, chosen) if one and text):
            padded = [None] * 3 + list(text.lower())
            for i in range(3, len(padded)):
                for n in range(4):
                    counts[tuple(padded[i - n:i + 1])] += 1
                    seen[tuple(padded[i - n:i])] += 1

        def chance(context, last, counts=counts, seen=seen):
            total = (1 - sum(crossentropy.WEIGHTS)) / len(letters)
            for n, weight in zip((3, 2, 1, 0), crossentropy.WEIGHTS):
                before = tuple(context[3 - n:])
                total += weight * (counts[(*before, last)] / seen[before] if seen[before] else 1 / len(letters))
            return total

        models.append(chance)
    means, sums = [], []
    for text in texts:
        padded = [None] * 3 + list((text or "").lower())
        places = range(3, len(padded))
        means.append([-sum(np.log(chance(padded[i - 3:i], padded[i])) for i in places) / max(len(places), 1) for chance in models])
        sums += [sum(chance(padded[i - 3:i], c) for c in letters) for i in places[:5] for chance in models]
    return np.array(means), sums


@pytest.mark.parametrize("chunk_bytes", [crossentropy.CHUNK_BYTES, 300])
def test_losses_are_of_a_distribution(spark, chunk_bytes):
    texts = ["abcabcabc " * 30, "zzyyxx " * 40, None, "", "a", "\0\U0010ffff İΣ", "Abc zyx 0123456789 äöüß"]
    want, sums = plain_losses(texts, [i in (0, 6) for i in range(len(texts))])
    assert np.allclose(sums, 1, atol=1e-3)
    docs = docs_of(spark, texts).unionByName(spark.createDataFrame([(None, texts[0], "s", 0, "clash")], DOCS))
    targets = spark.createDataFrame([(0,), (6,), (6,), (99,), (None,)], "doc_id BIGINT")
    found = crossentropy.likeness(docs.where("doc_id IS NOT NULL"), targets, chunk_bytes=chunk_bytes).collect()
    rows = {r["doc_id"]: r for r in found}
    assert len(found) == len(texts)
    assert np.allclose([[rows[i]["target"], rows[i]["background"]] for i in range(len(texts))], want)
    assert [rows[i]["characters"] for i in range(len(texts))] == [len((text or "").lower()) for text in texts]
    score = {i: r["target"] - r["background"] for i, r in rows.items()}
    assert score[0] < 0 < score[1] and score[2] == score[3] == 0
    assert crossentropy.likeness(docs, targets, chunk_bytes=chunk_bytes).where("doc_id IS NULL").count() == 1
    assert crossentropy.likeness(docs.limit(0), targets).count() == 0


@pytest.mark.parametrize("slice_chars, table_size", [(1_000_000, 1 << 25), (50, 10), (7, 1 << 25)])
def test_sliced_texts_have_the_same_grams(monkeypatch, slice_chars, table_size):
    monkeypatch.setattr(crossentropy, "SLICE_CHARS", slice_chars)
    monkeypatch.setattr(crossentropy, "TABLE_SIZE", table_size)
    texts, bits = ["abcabcabc " * 30, "", "a", "\0\U0010ffff é", "xyz" * 20], crossentropy.SYMBOL_BITS
    found, want = Counter(), Counter()
    for rows, parts in crossentropy._parts(texts):
        context, following, numbers = crossentropy._grams(parts)
        places = np.repeat(rows, [len(part) - 3 for part in parts])
        found.update(zip(places.tolist(), context[numbers].tolist(), following[numbers].tolist()))
    for row, text in enumerate(texts):
        points = [0, 0, 0, *(ord(c) + 1 for c in text)]
        want.update((row, points[i] << 2 * bits | points[i + 1] << bits | points[i + 2], points[i + 3]) for i in range(len(text)))
    assert found == want


def test_rare_scripts_are_told_apart(spark):
    """Characters that are rare among all texts still count one by one."""
    common = "".join(chr(ord("a") + i) for i in range(26)) + "0123456789 .,;:!?"
    texts = [common * 200, "дом лес " * 5, "река поле " * 5, "лес дом " * 5]
    docs = docs_of(spark, texts)
    rows = crossentropy.likeness(docs, docs.where("doc_id = 1").select("doc_id")).collect()
    score = {r["doc_id"]: r["target"] - r["background"] for r in rows}
    assert score[1] < score[3] < score[2]
