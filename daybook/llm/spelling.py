"""Spelling variants: words one letter apart, each led to its most common form.

Two words are near if one inserted, deleted or replaced character turns one into the
other. Such an edit leaves at least one of two bigrams that do not overlap as it was.
So each word picks two of its rarest bigrams, its pivots, by dynamic programming, and
looks them up among the three rarest bigrams of all other words: of two near words,
the one whose third bigram is rarer finds the other.

A pivot that is left in place also fixes where the bigram stands and what surrounds
it: all before the first pivot or all behind the second is the same in both words, and
half of what remains is too. These parts make up the key of the lookup, which keeps
words with a common bigram apart. Pairs found are checked in full.

Null and empty texts have no words. Case A-Z is ignored. An empty table gives an
empty result, and repeated texts count as often as they occur.
"""

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.arrowtext import string_values
from daybook.operators.graph import landed

LETTERS = "A-Za-zÀ-ÿ"
RARITY_BITS = 16
PIVOTS = 2
HELD_WORDS = 200_000


def lower_ascii(word: str) -> str:
    """``word`` with A-Z in lower case and nothing else changed."""
    return word.lower() if word.isascii() else "".join(c.lower() if c.isascii() else c for c in word)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with their counts; a word can come several times."""
    runs, held = re.compile(f"[{LETTERS}]+"), Counter()

    def rows():
        merged = Counter()
        for word, n in held.items():
            merged[lower_ascii(word)] += n
        return pa.RecordBatch.from_arrays([pa.array(merged.keys(), pa.string()), pa.array(merged.values(), pa.int64())],
                                          ["word", "n"])

    for batch in batches:
        for text in string_values(batch.column(0)):
            held.update(match[0] for match in runs.finditer(text))
            if len(held) >= HELD_WORDS:
                yield rows()
                held.clear()
    yield rows()


def common_words(docs: DataFrame, text_col: str = "text", min_chars: int = 5, min_count: int = 3) -> DataFrame:
    """(word, n): runs of letters in all texts with at least ``min_chars`` characters
    and ``min_count`` occurrences. Tasks count their own texts first."""
    counted = docs.select(text_col).mapInArrow(_counted, "word string, n bigint").where(F.length("word") >= min_chars)
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def gram_number(gram: str) -> int:
    return zlib.crc32(gram.encode()) % (1 << RARITY_BITS)


def gram_counts(words: DataFrame) -> np.ndarray:
    """How many bigrams of all words fall on each number; a table of fixed size."""
    gram = F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring(F.col("word"), i, F.lit(2))))
    rows = (words.select(gram.alias("gram")).groupBy((F.crc32("gram") % (1 << RARITY_BITS)).alias("number"))
            .count().toPandas())
    counts = np.zeros(1 << RARITY_BITS, np.int64)
    counts[rows["number"].to_numpy(np.int64)] = rows["count"]
    return counts


def rare_places(word: str, counts: np.ndarray) -> list[tuple[int, int]]:
    """(place, cost) of the word's rarest bigrams, by place: one more than twice the
    edits allowed, and any repeats of the last of them."""
    grams = sorted((int(counts[gram_number(word[i:i + 2])]), word[i:i + 2], i) for i in range(len(word) - 1))
    last = grams[min(2 * (PIVOTS - 1), len(grams) - 1)][:2]
    return sorted((place, cost) for cost, gram, place in grams if (cost, gram) <= last)


def pivots(places: list[tuple[int, int]]) -> tuple[int, ...]:
    """The cheapest ``PIVOTS`` places, each two or more behind the one before it.

    ``best[i][k]`` is the cheapest choice of ``k`` among the first ``i`` places.
    """
    best = [[(0, ())] + [None] * PIVOTS]
    for i, (place, cost) in enumerate(places):
        free = best[sum(other <= place - 2 for other, _ in places[:i])]
        row = list(best[-1])
        for k in range(1, PIVOTS + 1):
            if free[k - 1]:
                choice = (free[k - 1][0] + cost, (*free[k - 1][1], place))
                row[k] = min(row[k], choice) if row[k] else choice
        best.append(row)
    return best[-1][PIVOTS][1]


def before_kept(word: str, place: int, side: str = "") -> Iterator[str]:
    """Keys that ``word`` shares with each near word that equals it up to the end of the
    bigram at ``place``. The shorter word of a pair is as long as this one or one less;
    halves of its rest are compared, from either end."""
    head = word[:place + 2]
    for length in (len(word), len(word) - 1):
        rest = length - len(head)
        if rest >= 0:
            yield f"{side}{length} {place} {word[:len(head) + rest // 2]}"
            yield f"{side}{length} {place} {head} {word[len(word) - (rest - rest // 2):]}"


def pivot_keys(word: str, places: list[tuple[int, int]]) -> Iterator[str]:
    """An edit lies behind the first pivot, or before the second one. A word read
    backwards turns the second case into the first."""
    first, last = pivots(places)
    yield from before_kept(word, first)
    yield from before_kept(word[::-1], len(word) - 2 - last, "back ")


def prefix_keys(word: str, places: list[tuple[int, int]]) -> Iterator[str]:
    for place, _ in places:
        yield from before_kept(word, place)
        yield from before_kept(word[::-1], len(word) - 2 - place, "back ")


def hashed_keys(word: Column | str, counts: np.ndarray, keys: Callable) -> Column:
    """The distinct keys of each word as 63-bit numbers."""
    @F.arrow_udf("array<bigint>")
    def numbers(words: pa.Array) -> pa.Array:
        rows = []
        for value in words.to_pylist():
            texts = set(keys(value, rare_places(value, counts)))
            rows.append([xxhash.xxh64_intdigest(text) >> 1 for text in texts])
        return pa.array(rows, pa.list_(pa.int64()))

    return numbers(word)


def near_pairs(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): every pair of near words in both orders. Words need
    four characters or more, so that two pivots fit."""
    counts = gram_counts(words)
    sides = []
    for keys, name in ((pivot_keys, "a"), (prefix_keys, "b")):
        sides.append(words.select(F.struct("word", "n").alias(name), F.explode(hashed_keys("word", counts, keys)).alias("key")))
    a, b = F.col("a.word"), F.col("b.word")
    # The words' file says nothing of their many keys: too many to broadcast even if the file is small.
    found = sides[0].join(sides[1].hint("merge"), "key").where((F.abs(F.length(a) - F.length(b)) <= 1) & (F.levenshtein(a, b, 1) == 1))
    pairs = found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("pair")
    return pairs.select(both).select("pair.a.word", "pair.a.n", F.col("pair.b.word").alias("near"), F.col("pair.b.n").alias("near_n"))


def with_roots(forms: DataFrame) -> DataFrame:
    """``forms`` with ``root``: the last word reached from form to form.

    Forms grow at least twofold in count at each step, so a chain is short; every
    round doubles the steps taken.
    """
    steps = landed(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further")).hint("merge")
        joined = landed(steps.join(onward, "root", "left").select("word", "root", "further"), "forms")
        steps = joined.select("word", F.coalesce("further", "root").alias("root"))
        if joined.where("further IS NOT NULL").isEmpty():
            return forms.join(steps.hint("merge"), "word", "left").withColumn("root", F.coalesce("root", "word"))


def variants(words: DataFrame, times: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for distinct words with their counts ``n``.

    ``form`` is the near word with the largest count (of equals the smallest in code
    point order) if that is at least ``times`` the word's own, else null. ``times``
    must be above 1.
    """
    words = landed(words.select("word", "n"), "words")
    first = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_pairs(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), first.alias("first"))
    leads = -F.col("first.less") >= times * F.col("n")
    forms = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(leads, F.col("first.near")).alias("form"), F.when(leads, -F.col("first.less")).alias("form_n"))
    return with_roots(landed(forms, "word-forms")).select("word", "form", "root", "n", "n_near", "form_n")
