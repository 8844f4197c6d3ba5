"""Mix sources to target weights, counted in words, with DataFrame functions only.

Each document gets a random key from a hash of its id. Within a source the
documents are sorted by key and taken in this order until the source's budget
is used up; a budget beyond the source's size starts over. The running sum of
words that this needs is distributed: keys are cut into ranges of a few
thousand documents, the sums of whole ranges are added up first, and only then
the documents of each range. A hot source just has more ranges.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

RANGE_ROWS = 10_000


def word_count(text: Column | str) -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, max_epochs: int = 3) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size).

    Sources in code point order, null last, weigh 1, 2, 3 and so on again.
    Together they get as many words as there are. No source gets more than
    ``max_epochs`` times its size; what that leaves is shared by the others'
    weights. Sorted by size per weight, the capped sources come first, so the
    share of the first uncapped one holds for all others.
    """
    named = W.orderBy(F.col("source").asc_nulls_last())
    rows = (sizes.withColumn("weight", (F.row_number().over(named) - 1) % 3 + 1)
            .withColumn("most", F.col("source_size") * F.lit(float(max_epochs)))
            .withColumn("full_at", F.col("most") / F.col("weight")))
    everything = W.orderBy("full_at", F.col("source").asc_nulls_last())
    before, rest = everything.rowsBetween(W.unboundedPreceding, -1), everything.rowsBetween(0, W.unboundedFollowing)
    whole = W.partitionBy()
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    rows = rows.withColumn("share", left / F.sum("weight").over(rest))
    rows = rows.withColumn("share", F.max(F.when(F.col("full_at") > F.col("share"), F.col("share"))).over(whole))
    return rows.select("source", "source_size",
                       F.least("most", F.col("weight") * F.coalesce("share", F.lit(0.0))).alias("target"))


def mix(docs: DataFrame, size: Column, id_col: str = "doc_id", source_col: str = "source",
        max_epochs: int = 3) -> DataFrame:
    """Each row of ``docs`` as struct ``row``, with size, source_size, target and taken.

    ``taken`` is how many of the row's words the mix takes, repeats counted;
    the sum over a source is its target, to the word. Documents without words
    take part with 0. A null source is a source of its own. Equal input gives
    an equal mix, apart from rows that share id and size, which may trade places.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                       size.alias("size"), F.shiftrightunsigned(F.xxhash64(F.col(id_col)), 1).alias("key"))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_rows"))
    targets = source_targets(sizes.select("source", "source_size"), max_epochs)
    ranges = sizes.select(F.col("source").alias("name"), F.ceil(F.col("source_rows") / RANGE_ROWS).alias("ranges"))
    place = F.floor(F.col("key") / F.lit(2.0 ** 63) * F.col("ranges"))
    rows = (rows.join(ranges, F.col("source").eqNullSafe(F.col("name"))).drop("name")
            .withColumn("range", F.least(place, F.col("ranges") - 1)).drop("ranges"))
    earlier = W.partitionBy("source").orderBy("range").rowsBetween(W.unboundedPreceding, -1)
    starts = (rows.groupBy("source", "range").agg(F.sum("size").alias("words"))
              .withColumn("start", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
              .join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
              .select("name", F.col("range").alias("of_range"), "start", "source_size", "target"))
    inside = W.partitionBy("source", "range").orderBy("key", "id", "size").rowsBetween(W.unboundedPreceding, -1)
    found = (rows.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
             .join(starts, F.col("source").eqNullSafe(F.col("name")) & (F.col("range") == F.col("of_range"))))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    left = F.round(F.col("target") - epochs * F.col("source_size")) - F.col("start") - F.col("before")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), left))
    return found.select("row", "size", "source_size", "target", taken.cast("bigint").alias("taken"))
