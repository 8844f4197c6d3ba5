"""Token search over movie names and long documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.text import highlight, tokens
from daybook.operators.search import match, page, select_fields, sort_keys
from daybook.operators.tables import append_rows
from daybook.session import run_folder
from daybook.sources.tables import read_movies, read_table

DEMO_QUERY = "operation red sea"


def search_match(spark: SparkSession, tables_dir: str, q: str = DEMO_QUERY) -> DataFrame:
    """Movies whose name shares any token with ``q``."""
    return match(read_movies(spark, tables_dir), "name", q)


def _movie_tokens_sql(q_tokens: str) -> str:
    return f"""
WITH m AS (SELECT *, regexp_extract_all(lower(name), '[\\p{{L}}\\p{{N}}]+') AS toks FROM movies)
SELECT id, name, doubanScore FROM m WHERE len(list_intersect(toks, {q_tokens})) > 0
"""


SEARCH_MATCH_SQL = _movie_tokens_sql("['operation', 'red', 'sea']")


def search_top(spark: SparkSession, tables_dir: str, q: str = DEMO_QUERY, k: int = 10) -> DataFrame:
    """The ``k`` best matches by score (descending, nulls last), ties by id."""
    hits = search_match(spark, tables_dir, q)
    return page(hits, sort_keys("doubanScore", "id"), 0, k, "rank").select("rank", "id", "name", "doubanScore")


SEARCH_TOP_SQL = f"""
SELECT CAST(rank AS INTEGER) AS rank, id, name, doubanScore FROM (
  SELECT *, row_number() OVER (ORDER BY doubanScore DESC NULLS LAST, id) AS rank FROM ({SEARCH_MATCH_SQL}))
WHERE rank <= 10
"""


def search_page_asc(spark: SparkSession, tables_dir: str, q: str = DEMO_QUERY, start: int = 10,
                    size: int = 10) -> DataFrame:
    """A later page of matches in ascending score order (nulls last), ties by id."""
    hits = search_match(spark, tables_dir, q)
    rows = page(hits, sort_keys("doubanScore", "id", descending=False), start, size, "position")
    return rows.select("position", "id", "name", "doubanScore")


SEARCH_PAGE_ASC_SQL = f"""
SELECT CAST(position AS INTEGER) AS position, id, name, doubanScore FROM (
  SELECT *, row_number() OVER (ORDER BY doubanScore ASC NULLS LAST, id) AS position FROM ({SEARCH_MATCH_SQL}))
WHERE position > 10 AND position <= 20
"""


def search_highlight(spark: SparkSession, tables_dir: str, q: str = DEMO_QUERY) -> DataFrame:
    """Matching movies with the query terms in their names wrapped in tags."""
    hits = search_match(spark, tables_dir, q)
    return hits.select("id", highlight(F.col("name"), q).alias("highlighted"))


SEARCH_HIGHLIGHT_SQL = f"""
SELECT id, array_to_string(list_transform(regexp_extract_all(name, '[\\p{{L}}\\p{{N}}]+|[^\\p{{L}}\\p{{N}}]+'),
         lambda x: CASE WHEN lower(x) IN ('operation', 'red', 'sea') THEN '<span color=''red''>' || x || '</span>' ELSE x END), '')
       AS highlighted
FROM ({SEARCH_MATCH_SQL})
"""


def search_documents(spark: SparkSession, tables_dir: str, q: str = "are from", k: int = 10) -> DataFrame:
    """Token search over long documents, longest first, ties by doc_id."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "n_chars")
    hits = match(docs, "text", q)
    return page(hits, sort_keys("n_chars", "doc_id"), 0, k, "rank").select("rank", "doc_id", "n_chars")


SEARCH_DOCUMENTS_SQL = """
SELECT CAST(rank AS INTEGER) AS rank, doc_id, n_chars FROM (
  SELECT doc_id, n_chars, row_number() OVER (ORDER BY n_chars DESC NULLS LAST, doc_id) AS rank FROM documents
  WHERE len(list_intersect(regexp_extract_all(lower(text), '[\\p{L}\\p{N}]+'), ['are', 'from'])) > 0)
WHERE rank <= 10
"""


def search_inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term index over movie names: (token, id) with occurrences in that name."""
    movies = read_movies(spark, tables_dir).select("id", F.explode(tokens(F.col("name"))).alias("token"))
    return movies.groupBy("token", "id").agg(F.count(F.lit(1)).alias("tf"))


SEARCH_INVERTED_INDEX_SQL = """
SELECT token, id, count(*) AS tf FROM (
  SELECT id, unnest(regexp_extract_all(lower(name), '[\\p{L}\\p{N}]+')) AS token FROM movies)
GROUP BY token, id
"""


def movie_search_demo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The original demo request: first page of two, name and score only."""
    hits = search_match(spark, tables_dir, DEMO_QUERY)
    return select_fields(page(hits, sort_keys("doubanScore", "id"), 0, 2), ["name", "doubanScore"])


MOVIE_SEARCH_DEMO_SQL = f"""
SELECT name, doubanScore FROM ({SEARCH_MATCH_SQL}) ORDER BY doubanScore DESC NULLS LAST, id LIMIT 2
"""


def append_movie_documents(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Append movies as (id, movie_name) documents without a key."""
    docs = read_movies(spark, tables_dir).select("id", F.col("name").alias("movie_name"))
    append_rows(docs, path)


def movie_doc_append(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Append the movies to an empty collection and read it back."""
    path = path or run_folder(spark, "movie_docs")
    append_movie_documents(spark, tables_dir, path)
    return spark.read.schema("id STRING, movie_name STRING").parquet(path)


MOVIE_DOC_APPEND_SQL = "SELECT id, name AS movie_name FROM movies"
