"""How much a text resembles a target corpus: difference of two cross-entropies.

Two character n-gram models, one of the target texts and one of all texts, share
their vocabulary, order and smoothing, so they differ only in what they have
read. The score of a text is its loss per character under the target model minus
that under the background model: the lower, the closer to the target.

Every character of the texts belongs to the vocabulary. The n-grams are rows of a
table that grows with the texts. Texts are dealt into chunks; a chunk sends each
of its n-grams once and gets back the losses of those n-grams only, so no task
holds a whole model.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.arrowtext import code_points, slices, string_values
from daybook.operators.graph import landed

ORDER = 4
WEIGHTS = (0.6, 0.25, 0.1, 0.045)  # of the estimates by order 4, 3, 2 and 1; the rest is uniform
SYMBOL_BITS = 21  # a symbol is a code point plus 1; 0 stands before the text
SLICE_CHARS = 1_000_000
CHUNK_BYTES = 8_000_000
TABLE_SIZE = 1 << 25


def _numbered(keys: np.ndarray, limit: int) -> tuple[int, np.ndarray]:
    """How many different keys there are, and the number of each one; all keys are below ``limit``."""
    if limit > TABLE_SIZE:
        used, numbers = np.unique(keys, return_inverse=True)
        return len(used), numbers
    seen = np.zeros(limit, bool)
    seen[keys] = True
    numbers = np.cumsum(seen) - 1
    return int(numbers[-1]) + 1, numbers[keys]


def _parts(texts: Iterable[str]) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Row numbers and symbols of the texts, about ``SLICE_CHARS`` at a time.
    Each array starts with the ``ORDER - 1`` symbols before its first character."""
    rows, held, size = [], [], 0
    for row, text in enumerate(texts):
        if not text:
            continue
        symbols = np.append(np.zeros(ORDER - 1, np.int64), code_points(text.lower()).astype(np.int64) + 1)
        for part in slices(symbols, SLICE_CHARS, ORDER - 1):
            if held and size + len(part) > SLICE_CHARS:
                yield rows, held
                rows, held, size = [], [], 0
            rows.append(row)
            held.append(part)
            size += len(part)
    if held:
        yield rows, held


def _grams(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Context and last symbol of each different n-gram, and the n-gram's number for every character."""
    symbols = np.concatenate(parts)
    letters, letter = _numbered(symbols, 0x110001)
    whole = np.ones(len(symbols) - ORDER + 1, bool)  # n-grams that do not reach into the next part
    ends = np.cumsum([len(part) for part in parts])[:-1]
    for back in range(1, ORDER):
        whole[ends - back] = False
    starts = np.flatnonzero(whole)
    count, numbers = letters, letter[starts]
    for place in range(1, ORDER):
        count, numbers = _numbered(numbers * letters + letter[starts + place], count * letters)
    example = np.zeros(count, np.int64)
    example[numbers] = starts
    context = np.zeros(count, np.int64)
    for place in range(ORDER - 1):
        context = context << SYMBOL_BITS | symbols[example + place]
    return context, symbols[example + ORDER - 1], numbers


def _chunk(id_col: Column, text: Column, chunks: int) -> Column:
    return F.pmod(F.xxhash64(F.coalesce(id_col.cast("string"), text)), F.lit(chunks)).alias("chunk")


def count_grams(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """(chunk, context, next, target, every): how often each n-gram stands in the
    target texts and in all texts of a chunk."""
    def count(texts: pa.Table, wanted: pa.Table) -> pa.Table:
        is_target = pc.is_in(texts["id"], value_set=wanted["id"].combine_chunks(), skip_nulls=True).to_numpy()
        found = [pa.table({name: pa.array([], pa.int64()) for name in ("context", "next", "target", "every")})]
        for rows, parts in _parts(string_values(texts["text"])):
            context, following, numbers = _grams(parts)
            target = np.repeat(is_target[rows], [len(part) - ORDER + 1 for part in parts])
            found.append(pa.table({"context": context, "next": following,
                                   "target": np.bincount(numbers[target], minlength=len(context)),
                                   "every": np.bincount(numbers, minlength=len(context))}))
        sums = pa.concat_tables(found).group_by(["context", "next"]).aggregate([("target", "sum"), ("every", "sum")])
        chunk = pa.array(np.full(len(sums), texts["chunk"][0].as_py() if len(texts) else 0))
        return pa.table([chunk, *(sums[name] for name in ("context", "next", "target_sum", "every_sum"))],
                        ["chunk", "context", "next", "target", "every"])

    return (docs.groupBy("chunk").cogroup(targets.groupBy("chunk"))
            .applyInArrow(count, "chunk bigint, context bigint, next bigint, target bigint, every bigint"))


def gram_chances(grams: DataFrame) -> DataFrame:
    """(context, next, target, every): the chance of each n-gram's last symbol
    after the ones before, under either model.

    ``grams`` holds one row per n-gram with its counts. Shorter n-grams are
    counted from longer ones, and their estimates are added from the shortest up.
    """
    orders = [grams]
    for symbols in range(ORDER - 2, -1, -1):
        shorter = F.col("context").bitwiseAND((1 << SYMBOL_BITS * symbols) - 1).alias("context")
        orders.append(orders[-1].groupBy(shorter, "next").agg(F.sum("target").alias("target"), F.sum("every").alias("every")))
    same = Window.partitionBy("context")

    def estimate(name: str, weight: float) -> Column:
        seen = F.sum(name).over(same)
        return weight * F.when(seen > 0, F.col(name) / seen).otherwise(1 / F.col("letters"))

    chances = orders[-1].withColumn("letters", F.count("*").over(same)).select(
        "context", "next", "letters",
        *((estimate(name, WEIGHTS[-1]) + (1 - sum(WEIGHTS)) / F.col("letters")).alias(name) for name in ("target", "every")))
    for symbols, (counts, weight) in enumerate(zip(orders[-2::-1], WEIGHTS[-2::-1])):
        lower = chances.select(F.col("context").alias("shorter"), "next", "letters",
                               F.col("target").alias("lower_target"), F.col("every").alias("lower_every"))
        shorter = F.col("context").bitwiseAND((1 << SYMBOL_BITS * symbols) - 1)
        chances = counts.withColumn("shorter", shorter).join(lower, ["shorter", "next"]).select(
            "context", "next", "letters",
            *((estimate(name, weight) + F.col(f"lower_{name}")).alias(name) for name in ("target", "every")))
    return chances.select("context", "next", "target", "every")


def text_losses(docs: DataFrame, losses: DataFrame) -> DataFrame:
    """(id, characters, target, background): mean losses of each whole text of a
    chunk, from the losses of the chunk's n-grams; 0 for an empty or null text."""
    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        contexts, place = np.unique(known["context"].to_numpy(), return_inverse=True)
        keys = place << SYMBOL_BITS | known["next"].to_numpy()
        order = np.argsort(keys)
        keys, tables = keys[order], [known[name].to_numpy()[order] for name in ("target", "every")]
        characters, sums = np.zeros(len(texts), np.int64), np.zeros((2, len(texts)))
        for rows, parts in _parts(string_values(texts["text"])):
            context, following, numbers = _grams(parts)
            found = np.searchsorted(keys, np.searchsorted(contexts, context) << SYMBOL_BITS | following)
            lengths = np.array([len(part) - ORDER + 1 for part in parts])
            np.add.at(characters, rows, lengths)
            for total, table in zip(sums, tables):
                np.add.at(total, rows, np.add.reduceat(table[found][numbers], np.cumsum(lengths) - lengths))
        means = sums / np.maximum(characters, 1)
        return pa.table([texts["id"], pa.array(characters), pa.array(means[0]), pa.array(means[1])],
                        ["id", "characters", "target", "background"])

    id_type = docs.schema["id"].dataType.simpleString()
    return (docs.groupBy("chunk").cogroup(losses.groupBy("chunk"))
            .applyInArrow(score, f"id {id_type}, characters bigint, target double, background double"))


def likeness(docs: DataFrame, targets: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """(id_col, characters, target, background): mean losses of every text under
    the model of the texts whose ids are in ``targets`` and under that of all texts."""
    size = docs.agg(F.sum(F.octet_length(text_col).cast("bigint"))).first()[0] or 0
    chunks = size // chunk_bytes + 1
    texts = docs.select(_chunk(F.col(id_col), F.col(text_col), chunks), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    wanted = targets.where(F.col(id_col).isNotNull()).select(_chunk(F.col(id_col), F.lit(""), chunks), F.col(id_col).alias("id"))
    by_chunk = landed(count_grams(texts, wanted), "chunk-n-grams")
    grams = landed(by_chunk.groupBy("context", "next").agg(F.sum("target").alias("target"), F.sum("every").alias("every")), "n-grams")
    losses = gram_chances(grams).select("context", "next", *((-F.log(name)).alias(name) for name in ("target", "every")))
    own = by_chunk.select("chunk", "context", "next").join(losses, ["context", "next"])
    return text_losses(texts, own).withColumnRenamed("id", id_col)
