"""Near-duplicate documents by MinHash signatures.

A document's signature holds the minima of many universal hash functions over its set of word
shingles; two sets agree in a minimum as often as they are similar. Bands of minima deal the sets
into buckets, and only sets that share a bucket are candidates. A large group of near copies fills
its buckets many times over, so candidates are checked in two steps, each on full sets:

1. Every set against the smallest one it meets. This joins groups of near copies at the cost of
   one comparison a set, and most buckets then hold a single component.
2. In the buckets that still hold several, sets of different components whose signatures agree
   well enough, block by block. No link between two components is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexispark.llm.common import attach, mix64, pieces, stored, text_bytes
from lexispark.llm.similar import overlaps, set_keys, shingle_sets, smallest_reached

# Sets at the threshold of 0.85 share one of 21 bands of 6 minima with probability 0.99995.
BANDS, ROWS = 21, 6
MINIMA = BANDS * ROWS
# Sets compared all against all in one step.
BLOCK = 512
_seeds = mix64(np.arange(1, 2 * MINIMA + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
FACTORS, TERMS = _seeds[:MINIMA] | np.uint64(1), _seeds[MINIMA:]


def small_letters(raw: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return np.where((raw >= 65) & (raw <= 90), raw + np.uint8(32), raw)


def signatures(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The minimum of each hash function over every row's shingles; zeros for rows without any.

    The functions are h(x) = (ax + b mod 2^64) / 2^32 with odd a, a universal family.
    """
    filled = np.flatnonzero(np.diff(at))
    out = np.zeros((len(at) - 1, MINIMA), np.uint32)
    if len(filled):
        values = np.empty_like(hashes)
        for k in range(MINIMA):
            np.multiply(hashes, FACTORS[k], out=values)
            values += TERMS[k]
            out[filled, k] = np.minimum.reduceat(values, at[filled]) >> np.uint64(32)
    return out


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in pieces(batch, "text", 1 << 20):
            raw, at = text_bytes(part["text"])
            hashes, at = shingle_sets(small_letters(raw), at)
            minima = signatures(hashes, at)
            bucket = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(minima), 1))
            for k in range(ROWS):
                bucket = mix64(bucket + minima[:, k::ROWS])
            lines = np.arange(len(minima) + 1, dtype=np.int32)
            low = pa.Array.from_buffers(pa.binary(), len(minima), [
                None, pa.py_buffer(lines * np.int32(MINIMA)), pa.py_buffer(minima.astype(np.uint8).tobytes())])
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], part["text_key"], pa.array(np.diff(at).astype(np.int64)), set_keys(hashes, at),
                 pa.ListArray.from_arrays(pa.array(lines * np.int32(BANDS)), pa.array(bucket.ravel().view(np.int64))), low],
                ["doc_id", "text_key", "n_shingles", "set_key", "buckets", "signature"])


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in pieces(batch, "text"):
            raw, at = text_bytes(part["text"])
            hashes, at = shingle_sets(small_letters(raw), at)
            same = pc.equal(set_keys(hashes, at), part["set_key"])
            yield pa.RecordBatch.from_arrays(
                [part["node"], part["center"], part["signature"],
                 pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(hashes.view(np.int64)))],
                ["node", "center", "signature", "shingles"]).filter(same)


def components(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b): node and root, the smallest node, of every linked node.

    Large-star hangs the larger neighbours of every node on its smallest neighbour, small-star the
    node itself and its smaller ones. They alternate until every node hangs on a root; each round is
    stored, and hubs are spread over salts.
    """
    hi, lo = F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")
    now = stored(links.where("a <> b").select(hi, lo).distinct(), "links")
    while True:
        # A node that hangs on two others, or on one that hangs itself, is not done.
        ends = now.select(F.col("hi").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
            now.select("lo", F.lit(0), F.lit(1)))
        if ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1 AND up > 0").isEmpty():
            return now.select(F.col("hi").alias("node"), F.col("lo").alias("root")).union(now.select("lo", "lo").distinct())
        both = now.select(F.col("lo").alias("u"), F.col("hi").alias("v")).union(now.select("hi", "lo"))
        least = stored(both.groupBy("u").agg(F.min("v").alias("m"), F.count(F.lit(1)).alias("n")), "large-star")
        now = stored(attach(now.withColumnRenamed("lo", "u"), least, "u", "n", "hi").select(
            "hi", F.least("u", "m").alias("lo")).distinct(), "links")
        least = stored(now.groupBy("hi").agg(F.min("lo").alias("m"), F.count(F.lit(1)).alias("n")), "small-star")
        hung = attach(now, least, "hi", "n", "lo").where("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        now = stored(hung.union(least.select("hi", F.col("m").alias("lo"))).distinct(), "links")


def cells(members: DataFrame) -> DataFrame:
    """Deal the members of each large group over cells so that any two of different components meet.

    ``members`` has group, node and root, the component found so far, and keeps its other columns. A
    component with more than BLOCK members is cut into blocks of its own, which never meet each
    other; the smaller ones share blocks. A cell is a pair of blocks, ``side`` tells which of them a
    row belongs to.
    """
    parts = members.groupBy("group", "root").agg(F.count(F.lit(1)).alias("n"))
    pooled = parts.where(F.col("n") <= BLOCK).groupBy("group").agg(F.sum("n").alias("pooled"))
    own = F.concat_ws(":", "root", F.pmod(F.xxhash64("node"), F.ceil(F.col("n") / BLOCK)))
    shared = F.concat(F.lit("*"), F.pmod(F.xxhash64("root"), F.ceil(F.col("pooled") / BLOCK)))
    dealt = members.join(parts.join(pooled, "group", "left"), ["group", "root"]).withColumn(
        "block", F.when(F.col("n") > BLOCK, own).otherwise(shared)).drop("n", "pooled")
    dealt = stored(dealt, "blocks")
    blocks = dealt.groupBy("group", "block").agg(F.min("root").alias("root"))
    a, b = (blocks.select("group", F.col("block").alias(x), F.col("root").alias(f"{x}_root")) for x in "ab")
    # Both blocks belong to one large component: nothing to compare.
    pairs = a.join(b, "group").where("a <= b AND (a LIKE '*%' OR b LIKE '*%' OR a_root <> b_root)")
    cell = F.concat_ws(" ", "group", "a", "b").alias("cell")
    ends = F.when(F.col("a") == F.col("b"), F.array("a")).otherwise(F.array("a", "b"))
    pairs = pairs.select("group", cell, F.posexplode(ends).alias("side", "block"))
    return dealt.join(pairs, ["group", "block"]).drop("group", "block")


def agreeing(table: pa.Table, left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """Marks the pairs of rows whose signatures agree at most six standard deviations less often
    than those of sets at the threshold do."""
    share, column = percent / 100, table["signature"]
    a, b = (np.frombuffer(b"".join(column.take(pa.array(x)).to_pylist()), np.uint8).reshape(-1, MINIMA) for x in (left, right))
    same = np.zeros((len(a), len(b)), np.uint8)
    for k in range(MINIMA):
        same += a[:, k, None] == b[None, :, k]
    return same >= math.floor(MINIMA * share - 6 * math.sqrt(MINIMA * share * (1 - share)))


def links(rows: DataFrame, percent: int) -> DataFrame:
    """Compare within cells: a link (a, b) from every node with a similar one of another component
    to the smallest node it is connected with in the cell.

    Full sets are compared only where signatures agree.
    """
    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cell", "ascending"), ("side", "ascending"), ("node", "ascending")]).combine_chunks()
        key = table["cell"].combine_chunks().dictionary_encode().indices.to_numpy()
        side, root, node = (table[c].to_numpy() for c in ("side", "root", "node"))
        lists = table["shingles"].combine_chunks()
        values, at = lists.values.to_numpy(), lists.offsets.to_numpy()
        size, out = np.diff(at), []
        border = np.flatnonzero(np.diff(key)) + 1
        for start, end in zip([0, *border], [*border, len(key)]):
            middle = start + int(np.searchsorted(side[start:end], 1))
            left = np.arange(start, middle)
            right = np.arange(middle, end) if middle < end else left
            if not len(left):
                continue
            hit = agreeing(table, left, right, percent) & (root[left][:, None] != root[right][None, :])
            left, right, hit = left[hit.any(1)], right[hit.any(0)], hit[np.ix_(hit.any(1), hit.any(0))]
            if not len(left):
                continue
            common = overlaps(*([values[at[i]:at[i + 1]] for i in rows] for rows in (left, right))).astype(np.int64)
            hit &= common * 100 >= (size[left][:, None] + size[right][None, :] - common) * percent
            for rows, some, to in zip((left, right), (hit.any(1), hit.any(0)), smallest_reached(hit, node[left], node[right])):
                out.append(np.stack([node[rows][some], to[some]]))
        a, b = np.concatenate(out, 1) if out else np.zeros((2, 0), np.int64)
        return pa.table({"a": a, "b": b})

    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    return rows.groupBy(F.pmod(F.xxhash64("cell"), F.lit(n)).alias("task")).applyInArrow(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Documents are linked when the intersection of their sets of five-word shingles, letters A-Z in
    lower case, is at least ``percent`` % of the union. component_id is the smallest id that links
    lead to over any number of steps, and kept marks the document that has it. A text of fewer than
    five words has one shingle of all its words. Null, empty and blank texts have none and link
    with nothing. Rows may repeat, share an id or lack one; a row without an id gives way
    to one that has it. Other columns are ignored.
    """
    # Equal rows share a key; rows that share one by chance are told apart by their sets.
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).withColumn(
        "text_key", F.xxhash64("doc_id", "text"))
    signed = stored(rows.mapInArrow(
        _sign, "doc_id long, text_key long, n_shingles long, set_key binary, buckets array<long>, signature binary"), "signatures")
    # Documents with equal sets are one node from here on.
    sets = signed.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("text_key").alias("text_key"), F.min("doc_id").alias("id"),
        F.first("buckets").alias("buckets"), F.first("signature").alias("signature"))
    sets = stored(sets.withColumn("node", F.monotonically_increasing_id()), "different-sets")

    entries = sets.select("node", F.explode("buckets").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("least")).where("n > 1")
    met = stored(entries.join(shared, "bucket").select("node", "bucket", "least"), "meetings")
    centers = met.groupBy("node").agg(F.min("least").alias("center"))
    # The sets to look up grow with the corpus, so their texts come by a shuffle at every size.
    wanted = sets.select("node", "text_key", "set_key", "signature").join(centers, "node")
    shingles = rows.select("text_key", "text").join(wanted.hint("merge"), "text_key").mapInArrow(
        _shingles, "node long, center long, signature binary, shingles array<long>")
    shingles = stored(shingles.dropDuplicates(["node"]), "shingles")

    common = F.size(F.array_intersect("shingles", "others"))
    first = shingles.where("node <> center").join(
        shingles.select(F.col("node").alias("center"), F.col("shingles").alias("others")), "center").where(
        common * 100 >= (F.size("shingles") + F.size("others") - common) * percent)
    roots = stored(components(first.select(F.col("node").alias("a"), F.col("center").alias("b"))), "star-components")

    labelled = met.join(roots, "node", "left").select("node", "bucket", F.coalesce("root", "node").alias("root"))
    mixed = labelled.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("root").alias("low"), F.max("root").alias("high"))
    open_rows = stored(labelled.join(mixed.where("low <> high").select("bucket", "n"), "bucket"), "mixed-buckets")
    small = open_rows.where(F.col("n") <= BLOCK).select(
        "root", "node", F.col("bucket").cast("string").alias("cell"), F.lit(0).alias("side"))
    large = open_rows.where(F.col("n") > BLOCK).select("root", "node", F.col("bucket").alias("group"))
    compared = small if large.isEmpty() else small.unionByName(cells(large))
    second = stored(links(compared.join(shingles.drop("center"), "node"), percent), "block-links")

    # The first links are settled; the second ones join whole components.
    joined = second.join(roots.toDF("a", "a_root"), "a", "left").join(roots.toDF("b", "b_root"), "b", "left").select(
        F.coalesce("a_root", "a").alias("a"), F.coalesce("b_root", "b").alias("b"))
    tops = components(joined).toDF("root", "top")
    sets = sets.join(roots, "node", "left").select("set_key", "id", F.coalesce("root", "node").alias("root"))
    sets = stored(sets.join(tops, "root", "left").select("set_key", "id", F.coalesce("top", "root").alias("root")), "rooted-sets")
    found = sets.join(sets.groupBy("root").agg(F.min("id").alias("component_id")), "root").select("set_key", "component_id")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return signed.select("doc_id", "n_shingles", "set_key").join(found, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
