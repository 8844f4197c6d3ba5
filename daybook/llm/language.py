"""Language of whole texts by cross-parsing against labelled text.

For each language a suffix automaton holds every substring of a sample of its
text. A new text is parsed greedily into the longest phrases found there; a
text in the same language needs fewer phrases. The phrase count times the log
of the sample's length, per character, estimates the cross-entropy; the
language with the least wins. Automata are compiled to tables, and many pieces
of text step through them side by side. A phrase that runs on into the next piece
is not cut: the start of that piece is parsed again from where the phrase stood,
until both parses agree.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from daybook.llm.arrowtext import code_points, string_values

LANE_CHARS = 512
LANES = 8192
FULL_CELLS = 4_000_000
STOP, GAP, OTHER = 0, 1, 2  # end of a piece, anything but a letter, a letter that no sample has


@dataclass(frozen=True)
class ParseTable:
    """Steps are twice the next state, plus 1 where a new phrase begins."""
    cells: np.ndarray  # the step at state + symbol
    owners: np.ndarray | None  # the state each cell belongs to; None: every state has all cells
    fresh: np.ndarray  # per symbol: the step of states without a cell for it

    def step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        places = states + symbols
        found = self.cells.take(places)
        if self.owners is None:
            return found
        fresh = self.fresh.take(symbols)
        return fresh + (found - fresh) * (self.owners.take(places) == states)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    codes: np.ndarray  # symbol of each code point
    tables: list[ParseTable]  # per language
    logs: np.ndarray  # per language: log of the sample's length


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions by state; paths from state 0 spell exactly the substrings of ``symbols``."""
    steps, link, length, last = [{}], [-1], [0], 0
    for symbol in symbols:
        new = len(steps)
        steps.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and symbol not in steps[at]:
            steps[at][symbol] = new
            at = link[at]
        if at >= 0:
            target = steps[at][symbol]
            if length[target] != length[at] + 1:
                copy = len(steps)
                steps.append(dict(steps[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                while at >= 0 and steps[at].get(symbol) == target:
                    steps[at][symbol] = copy
                    at = link[at]
                link[target] = copy
                target = copy
            link[new] = target
        last = new
    return steps


def parse_table(steps: list[dict[int, int]], n_symbols: int, full_cells: int = FULL_CELLS) -> ParseTable:
    """All transitions in one array, where a state is the offset of its first cell.

    The cell for a symbol lies that many places further. Up to ``full_cells`` cells, every
    state has one for each symbol. With a large alphabet states have cells only for their
    own transitions and lie over one another, so the array grows with the transitions.
    """
    begins, states = steps[0], [{}, *steps[1:]]  # from the first state every step begins a phrase
    full = len(states) * n_symbols <= full_cells
    offsets = np.arange(len(states)) * n_symbols if full else packed_offsets(states, n_symbols)
    fresh = np.ones(n_symbols, np.int32)
    fresh[list(begins)] += 2 * offsets[list(begins.values())].astype(np.int32)
    size = offsets.max() + n_symbols
    cells, owners = np.resize(fresh, size) if full else np.zeros(size, np.int32), np.full(size, -1, np.int32)
    for offset, found in zip(offsets.tolist(), states):
        places = [offset + symbol for symbol in (STOP, *found)]
        cells[places] = 2 * np.append(offset, offsets[list(found.values())]) if found else 2 * offset
        owners[places] = offset
    return ParseTable(cells, None if full else owners, fresh)


def packed_offsets(states: list[dict[int, int]], n_symbols: int, span: int = 1024) -> np.ndarray:
    """An offset for each state so that no two need the same cell; 0 for the first."""
    free = np.ones(2 * span + n_symbols, bool)
    offsets, at = np.zeros(len(states), np.int64), 0
    for state in sorted(range(len(states)), key=lambda k: (k > 0, -len(states[k]))):
        fits = np.zeros(span, bool)
        while not fits.any():
            if at + 2 * span + n_symbols > len(free):
                free = np.append(free, np.ones(len(free), bool))
            fits = free[at:at + span].copy()
            for symbol in states[state]:
                fits &= free[at + symbol:at + symbol + span]
            at += 0 if fits.any() else span // 4
        offsets[state] = at + fits.argmax()
        free[[offsets[state] + symbol for symbol in (STOP, *states[state])]] = False
    return offsets


def symbols_of(text: str, codes: np.ndarray) -> np.ndarray:
    """Symbols of the lower-cased text; what is no letter becomes one gap."""
    found = codes[code_points(text.lower())]
    return found[(found != GAP) | (np.append(0, found[:-1]) != GAP)]


def _lanes(texts: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pieces of all texts as columns, padded with STOP, with the text each belongs to."""
    lanes, owners = np.zeros((LANES, LANE_CHARS), np.uint16), []
    for owner, symbols in enumerate(texts):
        for start in range(0, len(symbols), LANE_CHARS):
            piece = symbols[start:start + LANE_CHARS]
            lanes[len(owners), :len(piece)] = piece
            lanes[len(owners), len(piece):] = STOP
            owners.append(owner)
            if len(owners) == LANES:
                yield np.ascontiguousarray(lanes.T), np.array(owners)
                owners = []
    if owners:
        yield np.ascontiguousarray(lanes[:len(owners)].T), np.array(owners)


def _walk(table: ParseTable, lanes: np.ndarray, state: np.ndarray, other: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Phrases begun in each column of ``lanes`` from ``state`` on, and the last states.
    With ``other``, how many more than from there; this ends as soon as all states agree."""
    phrases = np.zeros(len(state), np.int32)
    for symbols in lanes:
        step = table.step(state, symbols)
        phrases += step & 1
        state = step >> 1
        if other is not None:
            step = table.step(other, symbols)
            phrases -= step & 1
            other = step >> 1
            if np.array_equal(state, other):
                break
    return phrases, state, other


def phrase_counts(texts: list[np.ndarray], tables: list[ParseTable]) -> np.ndarray:
    """Phrases per text (row) and language (column)."""
    counts = np.zeros((len(texts), len(tables)))
    last_owner, last_states = -1, np.zeros(len(tables), np.int32)
    for lanes, owners in _lanes(texts):
        goes_on = owners == np.append(last_owner, owners[:-1])
        for k, table in enumerate(tables):
            begun = np.zeros(len(owners), np.int32)
            phrases, ends, _ = _walk(table, lanes, begun)
            while True:
                start = np.where(goes_on, np.append(last_states[k], ends[:-1]), 0).astype(np.int32)
                wrong = np.flatnonzero(start != begun)
                if not len(wrong):
                    break
                more, right, before = _walk(table, lanes[:, wrong], start[wrong], begun[wrong])
                phrases[wrong] += more
                # Where the two parses met, the end found earlier holds.
                apart = right != before
                ends[wrong[apart]] = right[apart]
                begun = start
            last_states[k] = ends[-1]
            counts[:, k] += np.bincount(owners, phrases, len(texts))
        last_owner = owners[-1]
    return counts


def fit(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
        sample_chars: int = 16_000, sample_rows: int = 48, piece_chars: int = 1_000) -> LanguageModel:
    """Learn each language from at most ``sample_chars`` characters of its texts.

    Up to ``sample_rows`` texts of a language, in the order of a hash of their id, are
    divided into pieces of ``piece_chars`` characters, and the sample is drawn from all
    of these pieces alike. Rows without a language or without a letter teach nothing.
    """
    known = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    known = known.select(F.xxhash64(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    rows = known.withColumn("place", F.row_number().over(W.partitionBy("lang").orderBy("id", F.xxhash64("text"))))
    piece_chars = min(piece_chars, sample_chars)
    starts = F.sequence(F.lit(1), F.length("text"), F.lit(piece_chars))
    pieces = (rows.where(F.col("place") <= sample_rows).select("lang", "place", "text", F.explode(starts).alias("start"))
              .select("lang", "place", "start", F.substring("text", F.col("start"), F.lit(piece_chars)).alias("text")))
    order = W.partitionBy("lang").orderBy(F.xxhash64("place", "start"), "place", "start")
    sample = (pieces.withColumn("chars", F.sum(F.length("text")).over(order)).where(F.col("chars") <= sample_chars)
              .orderBy("lang", "chars").select("lang", "text").toPandas())
    texts = {}
    for lang, text in sample.itertuples(index=False):
        texts[lang] = texts.get(lang, "") + text.lower() + "\n"
    letters = sorted({char for text in texts.values() for char in text if char.isalpha()})
    codes = np.fromiter((OTHER if chr(point).isalpha() else GAP for point in range(0x110000)), np.uint16, 0x110000)
    codes[[ord(letter) for letter in letters]] = np.arange(len(letters)) + OTHER + 1
    learned = {lang: symbols_of(text, codes) for lang, text in sorted(texts.items())}
    tables = [parse_table(suffix_automaton(symbols.tolist()), len(letters) + OTHER + 1) for symbols in learned.values()]
    return LanguageModel(list(learned), codes, tables, np.log([len(symbols) + 1.0 for symbols in learned.values()]))


def language(text: Column | str, model: LanguageModel) -> Column:
    """struct(lang, score): the language that explains the whole text best.

    The score is the share of phrases saved against the second best language,
    from 0 to 1 (1 if only one language is known). Null, or a text without a
    letter, is ``und`` with score 0. Equal languages: the first by name.
    """
    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        symbols = [symbols_of(value, model.codes) for value in string_values(texts)]
        if not model.languages:
            return pa.array([{"lang": "und", "score": 0.0}] * len(symbols))
        entropy = phrase_counts(symbols, model.tables) * model.logs
        best = entropy.argmin(axis=1)
        least = np.sort(entropy, axis=1)[:, :2]
        score = 1 - least[:, 0] / np.maximum(least[:, 1], 1e-9) if len(model.languages) > 1 else np.ones(len(best))
        lettered = [bool((value > GAP).any()) for value in symbols]
        return pa.StructArray.from_arrays(
            [pa.array([model.languages[k] if ok else "und" for k, ok in zip(best, lettered)], pa.string()),
             pa.array(np.where(lettered, np.clip(score, 0, 1), 0.0), pa.float64())], ["lang", "score"])

    return predict(text)
