"""Fill-in-the-middle texts: a document's middle moved to its end, behind markers.

A document is cut at two places between its tokens. To turn the number of a token
into a place in the text, each text gets a small learned index: straight lines that
follow the ends of all tokens within a fixed error, and the exact error of each end.
A cut is read off its line and then corrected, so it is always exact.

Texts without a character, with a marker in them, or not chosen stay as they are. A
null text counts as empty, a null id as an id without characters. Rows with one id
and one text get one result; other columns are kept.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.arrowtext import code_points, string_values

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MAX_ERROR = 100  # an error fits a signed byte


@dataclass(frozen=True)
class RankIndex:
    """Increasing offsets by their rank, as lines and errors.

    Line ``i`` holds from rank ``firsts[i]`` on, where it starts at ``starts[i]``.
    """

    firsts: np.ndarray
    starts: np.ndarray
    slopes: np.ndarray
    errors: np.ndarray

    def offset(self, rank: int) -> int:
        line = np.searchsorted(self.firsts, rank, side="right") - 1
        return int(_on_line(self.starts[line], self.slopes[line], rank - self.firsts[line])) + int(self.errors[rank])


def _on_line(start, slope, steps):
    return start + np.rint(slope * steps).astype(np.int64)


def fit_ranks(offsets: np.ndarray, max_error: int = MAX_ERROR) -> RankIndex:
    """Lines from end to end of a run of offsets; a run that strays further than
    ``max_error`` from its line is halved, down to a single offset if need be."""
    ranks = np.arange(len(offsets))
    firsts = np.zeros(1, np.int64)
    while True:
        lasts = np.append(firsts[1:], len(offsets)) - 1
        slopes = (offsets[lasts] - offsets[firsts]) / np.maximum(lasts - firsts, 1)
        line = np.repeat(np.arange(len(firsts)), lasts - firsts + 1)
        errors = offsets - _on_line(offsets[firsts][line], slopes[line], ranks - firsts[line])
        astray = np.maximum.reduceat(np.abs(errors), firsts) > max_error
        if not astray.any():
            return RankIndex(firsts, offsets[firsts], slopes, errors.astype(np.int8))
        firsts = np.sort(np.append(firsts, (firsts + lasts + 1)[astray] // 2))


def token_ends(text: str) -> np.ndarray:
    """0 and the end of every token, in characters: a token is a word with the white
    space before it, or white space at the end of the text."""
    points = code_points(text)
    space = (points == 32) | ((points >= 9) & (points <= 13))
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    return np.concatenate([[0], ends, [len(points)] if len(points) else []]).astype(np.int64)


def cuts(text: Column, first: Column, second: Column) -> Column:
    """(tokens, start, stop) of a text: its number of tokens, and the places of two
    cuts in order. ``first`` and ``second`` are any numbers from 0 on; their rest after
    division by tokens + 1 is the number of tokens before a cut. If they are null, so
    are the places."""
    @F.arrow_udf("tokens BIGINT, start INT, stop INT")
    def find(texts: pa.Array, firsts: pa.Array, seconds: pa.Array) -> pa.Array:
        rows = []
        for value, a, b in zip(string_values(texts), firsts.to_pylist(), seconds.to_pylist()):
            ends = token_ends(value)
            places = (None, None)
            if a is not None and b is not None:
                index = fit_ranks(ends)
                places = [index.offset(rank) for rank in sorted((a % len(ends), b % len(ends)))]
            rows.append((len(ends) - 1, *places))
        tokens, starts, stops = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(tokens, pa.int64()), pa.array(starts, pa.int32()),
                                           pa.array(stops, pa.int32())], ["tokens", "start", "stop"])

    return find(text, first, second)


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 42,
                   share: int = 50, suffix_first: int = 80) -> DataFrame:
    """(row, tokens, form, prefix_chars, middle_chars, output) of each document.

    ``row`` holds all its columns. ``share`` percent of the texts are rearranged, and
    ``suffix_first`` percent of these begin with the suffix ("spm"), the others with the
    prefix ("psm"); the rest are "plain". Choices and cuts hang on seed and id alone.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))).cast("binary"), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)]
    text = F.col("whole")
    plain = (text == "") | text.rlike("<[PSM]>") | (F.col("draws")[2] % 100 >= share)
    form = F.when(plain, "plain").when(F.col("draws")[3] % 100 < suffix_first, "spm").otherwise("psm")
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("whole"),
                       F.array(*draws).alias("draws"))
    rows = rows.withColumn("form", form)
    drawn = [F.when(F.col("form") != "plain", F.col("draws")[i]) for i in range(2)]
    rows = rows.withColumn("cut", cuts(text, *drawn))
    start, stop = F.col("cut.start"), F.col("cut.stop")
    prefix, middle = F.substring(text, F.lit(1), start), F.substring(text, start + 1, stop - start)
    suffix = F.substring(text, stop + 1, F.length(text))
    output = (F.when(F.col("form") == "plain", text)
              .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)))
    return rows.select("row", F.col("cut.tokens").alias("tokens"), "form", start.cast("bigint").alias("prefix_chars"),
                       (stop - start).cast("bigint").alias("middle_chars"), output.alias("output"))


def restored(output: Column | str, form: Column | str) -> Column:
    """The text that ``fill_in_middle`` rearranged into ``output``."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, "<[PSM]>", -1)
    return (F.when(form == "plain", output).when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .otherwise(F.concat(parts[2], parts[3], parts[1])))
