"""How the word use of every source differs from the other sources and from its language.

A source's share of a term is compared with another's by (p - q)^2 / q in whole numbers, so results
are exact. Most terms are absent from most sources, and absent terms cost nothing: their value is
known from the sources' sizes. What is left to add up are corrections for the terms that occur. A
term's row lists its nonzero counts in the order of the sources; the rows form a frequent-pattern
tree in which terms that begin with the same counts share a path, and each pair of a node and one
of its ancestors is worked out once for all of them.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexispark.llm.common import stored
from lexispark.operators.skew import broadcast_if_small

SCALE = 1_000_000_000
# Different terms that a task counts before it hands its counts on.
TERMS_AT_ONCE = 600_000
# Different pairs of nodes that a task holds before it works them out.
PAIRS_AT_ONCE = 1_000_000
# Letters A-Z become small, all other ASCII characters but a-z become blanks. Bytes above 127
# belong to letters outside ASCII and stay.
LETTERS = bytes(c if c > 127 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every term per language and source; one row without a term for
    every language and source."""
    counts, documents = defaultdict(Counter), defaultdict(Counter)

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in counts.items():
            held = documents[lang, source]
            columns = [pa.array([*terms, None], pa.binary()), pa.array([*terms.values(), 0], pa.int64()),
                       pa.array([*map(held.__getitem__, terms), 0], pa.int64())]
            group = [pa.repeat(pa.scalar(x, pa.string()), len(terms) + 1) for x in (lang, source)]
            yield pa.RecordBatch.from_arrays([*group, *columns], ["lang", "source", "term", "n", "docs"])

    for batch in batches:
        for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text"))):
            terms = text.translate(LETTERS).split()
            counts[lang, source].update(terms)
            documents[lang, source].update(set(terms))
        if sum(map(len, counts.values())) > TERMS_AT_ONCE:
            yield from rows()
            counts.clear()
            documents.clear()
    yield from rows()


def share(count: str, size: str, terms: str) -> str:
    """SQL for a term's smoothed share of ``size`` occurrences of ``terms`` different terms, times SCALE.

    Only counts too large for 64 bits take decimals, which are slow.
    """
    whole = f"({size} + {terms})"
    return (f"(1 + if({count} < {2**63 // SCALE - 1}, {SCALE} * ({count} + 1) div {whole}, "
            f"cast({count} + 1 as decimal(27,0)) * {SCALE} div {whole}))")


def distance(p: str, q: str) -> str:
    """SQL for how far share ``p`` lies from share ``q``."""
    return f"(({p} - {q}) * ({p} - {q}) div {q})"


def _distances(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _walk_tree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the corrections of all pairs of sources that share terms.

    Rows arrive sorted, which is the tree's depth-first order, so only the branch from the root to
    the current row is held. A node is closed when a row leaves it: its multiplicity is then known,
    and it is paired with each of its ancestors once. A tree cut between tasks only splits
    multiplicities. Equal pairs of nodes are worked out together.
    """
    sums: dict[tuple[str, str, str], int] = defaultdict(int)
    numbers: dict[tuple[str, int, int], int] = {}  # of nodes: source, share, share of an absent term
    pairs: dict[tuple[int, int], int] = defaultdict(int)
    branch: list[int] = []
    times: list[int] = []
    lang = None

    def close(depth: int) -> None:
        while len(branch) > depth:
            node, n = branch.pop(), times.pop()
            for above in branch:
                pairs[node, above] += n
            if times:
                times[-1] += n

    def work_out() -> None:
        if pairs:
            nodes = list(numbers)
            share, absent = (np.array([node[i] for node in nodes], np.int64) for i in (1, 2))
            a, b = np.array(list(pairs), np.int64).T
            for s, t in ((a, b), (b, a)):
                p, p0, q, q0 = share[s], absent[s], share[t], absent[t]
                value = _distances(p, q) - _distances(p, q0) - _distances(p0, q) + _distances(p0, q0)
                for i, j, v, n in zip(s.tolist(), t.tolist(), value.tolist(), pairs.values()):
                    sums[lang, nodes[i][0], nodes[j][0]] += v * n
            pairs.clear()

    for batch in batches:
        at, items = batch["path"].offsets.to_pylist(), batch["path"].values
        items = list(zip(*(items.field(c).to_pylist() for c in ("source", "p", "absent"))))
        for row_lang, start, end, n in zip(batch["lang"].to_pylist(), at, at[1:], batch["n"].to_pylist()):
            if row_lang != lang or len(pairs) > PAIRS_AT_ONCE:
                close(0)
                work_out()
                numbers.clear()
                lang = row_lang
            path = [numbers.setdefault(item, len(numbers)) for item in items[start:end]]
            shared = 0
            while shared < min(len(branch), len(path)) and branch[shared] == path[shared]:
                shared += 1
            close(shared)
            branch += path[shared:]
            times += [0] * (len(path) - shared)
            times[-1] += n
    close(0)
    work_out()
    langs, sources, others = zip(*sums) if sums else ([], [], [])
    yield pa.RecordBatch.from_arrays(
        [pa.array(langs, pa.string()), pa.array(sources, pa.string()), pa.array(others, pa.string()),
         pa.array([Decimal(v) for v in sums.values()], pa.decimal128(38, 0))], ["lang", "source", "other", "value"])


def source_divergence(docs: DataFrame, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Compare the sources of each language: lang, source, part, item, value and rank.

    Part ``pair`` compares the source with every other source of its language (item) over all terms
    that at least ``min_docs`` documents of the language hold. Part ``term`` lists the
    ``top_terms`` terms that the source uses most above its language's average. Ranks start at 1
    per source and part, by falling value, ties by item.

    ``docs`` has text, lang and source; nulls count as empty, and other columns are ignored. A
    source without terms is compared as well, and pairs of a language without kept terms have the
    value 0. Repeated rows count each. An empty table gives no rows.
    """
    plain = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")),
                        F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    # Both aggregations keep the partitioning by term: counts are shuffled once.
    tallies = plain.mapInArrow(_tally, "lang string, source string, term binary, n long, docs long").withColumn(
        "term", F.col("term").cast("string")).repartition("lang", "term")
    tallies = tallies.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = stored(tallies.groupBy("lang", "term").agg(
        F.sum("n").alias("total"), F.sum("docs").alias("docs"), F.sort_array(F.collect_list(F.struct("source", "n"))).alias("uses")).where(
        (F.col("docs") >= min_docs) | F.col("term").isNull()), "source-terms")
    kept = terms.where("term IS NOT NULL")

    langs = kept.groupBy("lang").agg(F.sum("total").alias("lang_size"), F.count(F.lit(1)).alias("terms"))
    sizes = kept.select("lang", F.inline("uses")).groupBy("lang", "source").agg(F.sum("n").alias("size"))
    groups = terms.where("term IS NULL").select("lang", F.inline("uses")).drop("n").join(sizes, ["lang", "source"], "left").join(
        langs, "lang", "left").na.fill(0, ["size", "terms"])
    absent = F.when(F.col("terms") > 0, F.expr(share("0", "size", "terms")))
    groups = broadcast_if_small(stored(groups.withColumn("absent", absent), "source-sizes"))
    # One row per language, with the figures of all its sources.
    figures = broadcast_if_small(groups.groupBy("lang").agg(
        F.first("lang_size").alias("lang_size"), F.first("terms").alias("terms"),
        F.map_from_entries(F.collect_list(F.struct("source", F.struct("size", "absent")))).alias("of")))
    path = F.expr(f"""transform(uses, u -> struct(
        u.source, {share("u.n", "of[u.source].size", "terms")} as p, of[u.source].absent as absent))""")
    kept = kept.join(figures, "lang").select("lang", "term", path.alias("path"), F.expr(share("total", "lang_size", "terms")).alias("q"))
    uses = kept.select("lang", "term", "q", F.inline("path"))

    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = uses.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                       F.expr(distance("p", "q")).alias("value"))
    terms = terms.withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top_terms)

    other = groups.select("lang", F.col("source").alias("other"), F.col("absent").alias("other_absent"))
    exact = lambda value: F.expr(f"cast({value} as decimal(38,0))").alias("value")
    base = groups.join(other, "lang").where("source <> other").select(
        "lang", "source", "other", exact(f"coalesce(terms * cast({distance('absent', 'other_absent')} as decimal(20,0)), 0)"))
    # Terms that one of the two sources uses, as if the other never did.
    alone = uses.groupBy("lang", "source", "p", "absent").agg(F.count(F.lit(1)).cast("decimal(18,0)").alias("n")).join(
        other, "lang").where("source <> other")
    there = alone.select("lang", "source", "other", exact(
        f"n * ({distance('p', 'other_absent')} - {distance('absent', 'other_absent')})"))
    back = alone.select("lang", F.col("other").alias("source"), F.col("source").alias("other"), exact(
        f"n * ({distance('other_absent', 'p')} - {distance('other_absent', 'absent')})"))
    # Terms that both use: what is missing from the two sums above.
    rows = kept.groupBy("lang", "path").agg(F.count(F.lit(1)).alias("n"))
    both = rows.repartitionByRange("lang", "path").sortWithinPartitions("lang", "path").mapInArrow(
        _walk_tree, "lang string, source string, other string, value decimal(38,0)")
    pairs = base.unionByName(there).unionByName(back).unionByName(both).groupBy("lang", "source", "other").agg(
        F.sum("value").cast("long").alias("value"))
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value")
    return pairs.withColumn("rank", F.row_number().over(by_value)).unionByName(terms)
