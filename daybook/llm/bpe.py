"""Byte-pair encoding of whole texts, and decoding, with a public vocabulary.

Most texts are encoded as they are, one task per group of rows. A long text is
cut into pieces that are encoded in parallel, on any executor. Cuts fall only
where the vocabulary's split pattern always splits: before white space that
follows something else, or, inside a long word, between two pattern matches.
A match that is itself very long has no such place ("unsplit": thousands of
letters in a row). It is halved anywhere; the encoded halves are joined by
encoding a window around the join again and widening it until its outer tokens
are those of both sides. Every two neighbours then stand as the encoder itself
leaves them, and such a sequence is the encoding of the whole.
"""

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.arrowtext import string_values

# The split pattern published with the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
PIECE_CHARS = 50_000
UNSPLIT_CHARS = 1_000
LEAF_BYTES = 256


def read_vocabulary(path: str) -> bytes:
    """The rank file, read once where the job starts and sent with the tasks (under 1 MB)."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def codec(vocabulary: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


def join_unsplit(bpe: tiktoken.Encoding, left: list[int], right: list[int]) -> list[int]:
    """The encoding of two neighbouring parts of one unsplit run of bytes."""
    width = 1
    while left and right:
        window = bpe._encode_single_piece(bpe.decode_bytes(left[-width:] + right[:width]))
        if ((width >= len(left) or window[0] == left[-width])
                and (width >= len(right) or window[-1] == right[width - 1])):
            return left[:-width] + window + right[width:]
        width *= 2
    return left + right


def join_all(bpe: tiktoken.Encoding, parts: list[list[int]]) -> list[int]:
    """Join neighbours pairwise until one encoding is left."""
    while len(parts) > 1:
        parts = [join_unsplit(bpe, *parts[i:i + 2]) if i + 1 < len(parts) else parts[i]
                 for i in range(0, len(parts), 2)]
    return parts[0] if parts else []


def encode_unsplit(bpe: tiktoken.Encoding, run: bytes) -> list[int]:
    return join_all(bpe, [bpe._encode_single_piece(run[i:i + LEAF_BYTES]) for i in range(0, len(run), LEAF_BYTES)])


def _units(text: str) -> Iterator[tuple[str, bool]]:
    """Parts of ``text`` that are encoded independently; True marks a long unsplit run."""
    specials = re.compile("(" + "|".join(map(re.escape, SPECIAL_TOKENS)) + ")")
    for word in regex.finditer(r"\s*\S+|\s+", text):
        if len(word[0]) <= UNSPLIT_CHARS:
            yield word[0], False
            continue
        for part in specials.split(word[0]):
            if part in SPECIAL_TOKENS:
                yield part, False
            else:
                for match in regex.finditer(PATTERN, part):
                    yield match[0], len(match[0]) > UNSPLIT_CHARS


def pieces(text: str, size: int = PIECE_CHARS) -> list[tuple[int, str]]:
    """(run, piece) in text order. Run 0 is ordinary text; pieces with the same
    other number are neighbouring parts of one unsplit run."""
    found, plain, length, run = [], [], 0, 0
    for unit, unsplit in _units(text):
        if plain and (unsplit or length + len(unit) > size):
            # White space before a word is two matches, but only one where the text ends.
            last = [plain.pop()] if len(plain) > 1 and regex.fullmatch(r"\s+", plain[-1]) else []
            found += [(0, "".join(part)) for part in (plain, last) if part]
            plain, length = [], 0
        if unsplit:
            run += 1
            found += [(run, unit[i:i + size]) for i in range(0, len(unit), size)]
        else:
            plain.append(unit)
            length += len(unit)
    return found + ([(0, "".join(plain))] if plain else [])


def _id_lists(encoded: list[np.ndarray]) -> pa.Array:
    """A list column made of arrays, without a Python object per token."""
    ends = np.cumsum([0] + [len(ids) for ids in encoded])
    flat = np.concatenate([np.zeros(0, np.uint32), *encoded])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.view(np.int32)))


def _encoder(vocabulary: bytes):
    @F.arrow_udf("array<int>")
    def encode_column(texts: pa.Array) -> pa.Array:
        bpe = codec(vocabulary)
        return _id_lists([bpe.encode_to_numpy(text, allowed_special="all") for text in string_values(texts)])

    return encode_column


def encode(docs: DataFrame, vocabulary: bytes, id_col: str = "doc_id", text_col: str = "text",
           piece_chars: int = PIECE_CHARS) -> DataFrame:
    """(id_col, ids): the token ids of each row's whole text, one row per input row.

    A null or empty text has no tokens. Repeated rows, null ids and further
    columns of any name are fine. The text of a special token becomes its id.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    long = (F.length("text") > piece_chars) | F.col("text").rlike(rf"\S{{{UNSPLIT_CHARS}}}|\s{{{UNSPLIT_CHARS}}}")
    short = docs.where(~long).select(F.col("id").alias(id_col), _encoder(vocabulary)("text").alias("ids"))

    @F.arrow_udf("array<struct<run: int, piece: string>>")
    def cut(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("run", pa.int32()), ("piece", pa.string())]))
        return pa.array([[{"run": run, "piece": piece} for run, piece in pieces(text, piece_chars)]
                         for text in string_values(texts)], kind)

    @F.arrow_udf("array<int>")
    def encode_piece(runs: pa.Array, texts: pa.Array) -> pa.Array:
        bpe = codec(vocabulary)
        return _id_lists([np.array(encode_unsplit(bpe, text.encode()), np.uint32) if run else bpe.encode_to_numpy(text, allowed_special="all")
                          for run, text in zip(runs.to_pylist(), string_values(texts))])

    def put_together(rows: pd.DataFrame) -> pd.DataFrame:
        bpe, ids = codec(vocabulary), []
        rows = rows.sort_values("place")
        for run, parts in rows.groupby((rows["run"] != rows["run"].shift()).cumsum()):
            parts_ids = [list(map(int, x)) for x in parts["ids"]]
            ids += join_all(bpe, parts_ids) if parts["run"].iloc[0] else [i for part in parts_ids for i in part]
        return pd.DataFrame({id_col: rows["id"].iloc[:1].tolist(), "ids": [ids]})

    parts = (docs.where(long).withColumn("row", F.monotonically_increasing_id())
             .select("id", "row", F.posexplode(cut("text")).alias("place", "part"))
             .repartition("row", "place")
             .select("id", "row", "place", "part.run", encode_piece("part.run", "part.piece").alias("ids")))
    id_type = docs.schema["id"].dataType.simpleString()
    joined = parts.groupBy("row").applyInPandas(put_together, f"`{id_col}` {id_type}, ids array<int>")
    return short.unionByName(joined)


def decoded(ids: Column | str, vocabulary: bytes) -> Column:
    """The text of a column of token ids; bytes that are not UTF-8 become U+FFFD."""
    @F.arrow_udf("string")
    def decode_column(column: pa.Array) -> pa.Array:
        bpe = codec(vocabulary)
        rows = (ids.values.to_numpy().tolist() if ids.is_valid else [] for ids in column)
        return pa.array([bpe.decode_bytes(ids).decode("utf-8", "replace") for ids in rows], pa.string())

    return decode_column(ids)
