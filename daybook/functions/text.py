"""Tokens, token matching and highlighting, all as built-in expressions.

A text's tokens are its maximal runs of Unicode letters and digits after
lower-casing; no accent, width or other folding. Matching needs no token
arrays: a lower-cased text contains a query token as a token exactly when the
token occurs bounded by non-letter, non-digit characters, which a single
regular expression tests (and stops at the first hit, which matters for long
documents).
"""

from __future__ import annotations

import regex

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_PATTERN = r"[\p{L}\p{N}]+"
RUN_PATTERN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"

# Tags wrapped around highlighted terms.
HIGHLIGHT_PRE = "<span color='red'>"
HIGHLIGHT_POST = "</span>"


def tokens(text: Column) -> Column:
    """Array of the lower-cased letter/digit runs of ``text`` (null for null)."""
    return F.transform(F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0), F.lower)


def query_tokens(q: str) -> list[str]:
    """Distinct tokens of a query string, in order of first occurrence."""
    seen: dict[str, None] = {}
    for tok in regex.findall(TOKEN_PATTERN, q):
        seen.setdefault(tok.lower(), None)
    return list(seen)


def has_any_token(text: Column, q: str) -> Column:
    """True when ``text`` shares a token with query ``q``; false for null text."""
    toks = query_tokens(q)
    if not toks:
        return F.lit(False)
    return F.coalesce(F.arrays_overlap(tokens(text), F.array(*map(F.lit, toks))), F.lit(False))


def highlight(text: Column, q: str, pre: str = HIGHLIGHT_PRE, post: str = HIGHLIGHT_POST) -> Column:
    """``text`` with every token equal to a query token wrapped in tags.

    The text is cut into alternating runs of token and non-token characters;
    runs whose lower case is a query token are wrapped, the rest is kept as
    is, so removing the tags gives back the text.
    """
    toks = F.array(*[F.lit(t) for t in query_tokens(q)])
    runs = F.regexp_extract_all(text, F.lit(RUN_PATTERN), 0)
    marked = F.transform(runs, lambda r: F.when(F.array_contains(toks, F.lower(r)),
                                                F.concat(F.lit(pre), r, F.lit(post))).otherwise(r))
    return F.array_join(marked, "")
