"""SimHash fingerprints of texts, and groups of texts whose fingerprints are near.

The index sorts distinct fingerprints by their rank in the binary Gray code and
cuts the order into nodes of neighbouring fingerprints. A node keeps the bits
that all its members share. Nodes hang below prefixes; two nodes are compared
only if their prefixes differ in no more bits than allowed, and only if their
shared bits do not already differ in more. What is left is compared member by
member.
"""

from collections.abc import Iterator
from itertools import combinations
from math import ceil, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.arrowtext import stars, string_values
from daybook.operators.graph import connected_components, landed

NODE_SIZE = 512
COUNT_ROWS = 65_536


def fingerprint(text: str, shingle_words: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of word shingles of ``text``, A-Z in lower case, as a signed number."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined, hashed = b" ".join(words), xxhash.xxh64_intdigest
    starts = np.cumsum([0] + [len(word) + 1 for word in words])
    last = max(len(words) - shingle_words, 0)
    begins, ends = starts[:last + 1].tolist(), (starts[min(shingle_words, len(words)):] - 1).tolist()
    ones = np.zeros(64, np.int64)
    for i in range(0, len(begins), COUNT_ROWS):
        hashes = np.array([hashed(joined[a:b], seed) for a, b in zip(begins[i:i + COUNT_ROWS], ends[i:i + COUNT_ROWS])],
                          "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(begins), bitorder="little").view("<i8")[0])


def fingerprints(text: Column | str, shingle_words: int = 3) -> Column:
    """SimHash of a text column; a text without words, or null, has 0."""
    @F.arrow_udf("bigint")
    def column(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(text, shingle_words) for text in string_values(texts)], pa.int64())

    return column(text)


def gray_rank(code: Column) -> Column:
    """Place of a 64-bit Gray code in the Gray order, as a number that sorts in this order."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code.bitwiseXOR(F.lit(-2 ** 63))


def _nodes(bits: int):
    """Cut sorted rows into nodes that share a prefix, with the bits all members share."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, docs, ranks = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            prefixes = codes.view(np.uint64) >> np.uint64(64 - bits) if bits else np.zeros(len(codes), np.uint64)
            rows, start = [], 0
            for end in [*np.flatnonzero(np.diff(prefixes)) + 1, len(codes)]:
                for i in range(start, end, NODE_SIZE):
                    members = codes[i:min(i + NODE_SIZE, end)]
                    rows.append({"prefix": int(prefixes[i]), "first": int(ranks[i]), "codes": members,
                                 "docs": docs[i:i + len(members)], "ones": int(np.bitwise_and.reduce(members)),
                                 "zeros": int(np.bitwise_and.reduce(~members))})
                start = end
            if len(codes):
                yield pa.RecordBatch.from_pylist(rows, NODE_ARROW)

    return build


NODE_SCHEMA = "prefix bigint, first bigint, codes array<bigint>, docs array<bigint>, ones bigint, zeros bigint"
NODE_ARROW = pa.schema([("prefix", pa.int64()), ("first", pa.int64()), ("codes", pa.list_(pa.int64())),
                        ("docs", pa.list_(pa.int64())), ("ones", pa.int64()), ("zeros", pa.int64())])


def _near(max_bits: int):
    """Links between the members of two nodes, as a star for each group found."""
    @F.arrow_udf("array<struct<node: bigint, toward: bigint>>")
    def compare(codes: pa.Array, docs: pa.Array, other_codes: pa.Array, other_docs: pa.Array) -> pa.Array:
        found = []
        for a, a_docs, b, b_docs in zip(codes, docs, other_codes, other_docs):
            a, b = (x.values.to_numpy(zero_copy_only=False) for x in (a, b))
            i, j = np.nonzero(np.bitwise_count((a[:, None] ^ b).view(np.uint64)) <= max_bits)
            ids = np.concatenate([x.values.to_numpy(zero_copy_only=False) for x in (a_docs, b_docs)])
            label = stars(i, j + len(a), len(ids))
            found.append([{"node": x, "toward": y} for x, y in zip(ids.tolist(), ids[label].tolist()) if x != y])
        return pa.array(found, pa.list_(pa.struct([("node", pa.int64()), ("toward", pa.int64())])))

    return compare


def near_links(codes: DataFrame, max_bits: int = 2) -> DataFrame:
    """(node, toward): links that join all of ``codes`` (distinct code, doc) within ``max_bits`` bits."""
    bits = min(max(ceil(log2(max(codes.count(), 1) / NODE_SIZE)), 0), 24)
    ranked = codes.select("code", "doc", gray_rank(F.col("code")).alias("rank"))
    nodes = landed(ranked.repartitionByRange("rank").sortWithinPartitions("rank").mapInArrow(_nodes(bits), NODE_SCHEMA),
                   "gray-nodes")
    flips = [sum(1 << place for place in places) for n in range(max_bits + 1) for places in combinations(range(bits), n)]
    below = 64 - bits
    place = gray_rank(F.shiftleft(F.col("prefix"), below)) if bits else F.lit(0)
    other_place = gray_rank(F.shiftleft(F.col("near"), below)) if bits else F.lit(0)
    asking = (nodes.select("prefix", F.col("first").alias("a_first"), F.col("codes").alias("a_codes"),
                           F.col("docs").alias("a_docs"), F.col("ones").alias("a_ones"), F.col("zeros").alias("a_zeros"),
                           F.explode(F.transform(F.array(*map(F.lit, flips)).cast("array<bigint>"),
                                                 lambda flip: flip.bitwiseXOR(F.col("prefix")))).alias("near"))
              .where(other_place >= place).drop("prefix"))
    differ = (F.col("a_ones").bitwiseAND(F.col("zeros"))).bitwiseOR(F.col("a_zeros").bitwiseAND(F.col("ones")))
    pairs = (asking.join(nodes, on=F.col("near") == F.col("prefix"))
             .where((F.col("a_first") <= F.col("first")) & (F.bit_count(differ) <= max_bits)))
    return pairs.select(F.explode(_near(max_bits)("a_codes", "a_docs", "codes", "docs")).alias("link")).select("link.*")


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                max_bits: int = 2) -> DataFrame:
    """(id_col, code, component): each row's fingerprint and the smallest id it reaches.

    Texts are linked when their fingerprints differ in ``max_bits`` bits or
    fewer. Texts without words share fingerprint 0 and are linked like any
    other. One row per input row; rows with one id count as one document. A row
    without an id links nothing and has the component of its fingerprint.
    """
    rows = landed(docs.select(F.col(id_col).cast("bigint").alias("doc"), fingerprints(text_col, shingle_words).alias("code")),
                  "fingerprints")
    codes = rows.groupBy("code").agg(F.min("doc").alias("doc"))
    links = near_links(codes.where("doc IS NOT NULL"), max_bits)
    reached = connected_components(links)
    groups = (codes.join(reached, codes["doc"] == reached["node"], "left")
              .select("code", F.coalesce("component", "doc").alias("component")))
    return rows.join(groups, "code").select(F.col("doc").alias(id_col), "code", "component")
