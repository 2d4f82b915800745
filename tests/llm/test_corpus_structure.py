"""Source divergence, conversation tries and MinHash components against brute-force versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from lexispark.llm import divergence, minhash, prefixes

SMALL = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def words(rng: random.Random, n: int) -> list[str]:
    return [rng.choice(["Alpha", "été", "ßeta", "gamma", "x1y", "don't", "ÉTÉ", "漢字"]) + "abcdef"[rng.randrange(6)] for _ in range(n)]


def articles() -> list[tuple]:
    """Made-up documents in two languages and several sources, some without text, source or terms."""
    rng = random.Random(3)
    rows = [(i, " ".join(words(rng, rng.randrange(60))), rng.choice(["en", "en", "de"]), rng.choice("abcd")) for i in range(80)]
    rows += [(90, None, "en", "silent"), (91, "12 34", "en", None), (92, "", None, None), (93, "Solo solo", "fr", "a"),
             (94, None, "fr", "b"), (95, "zeta " * 3000, "en", "a"), (96, "zeta zeta", "en", "b"), (97, "zeta", "en", "b")]
    return rows + rows[:3]


def test_source_divergence(spark):
    docs = spark.createDataFrame([(*r, "x", 1, 2.0) for r in articles()],
                                 "doc_id long, text string, lang string, source string, term string, n int, value double")
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in articles():
        found = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(SMALL))
        counts[lang or "", source or ""].update(found)
        documents[lang or ""].update(set(found))
    want = []
    for lang, seen in documents.items():
        kept = [t for t, n in seen.items() if n >= 3]
        sources = {s: c for (at, s), c in counts.items() if at == lang}
        share = lambda c: {t: 1 + 10**9 * (c[t] + 1) // (sum(c[k] for k in kept) + len(kept)) for t in kept}
        apart = lambda p, q: (p - q) * (p - q) // q
        p = {s: share(c) for s, c in sources.items()}
        q = share(sum(sources.values(), Counter()))
        for s in sources:
            pairs = [(-sum(apart(p[s][t], p[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(-apart(p[s][t], q[t]), t) for t in kept if sources[s][t] and p[s][t] > q[t]]
            for part, items in (("pair", pairs), ("term", terms)):
                items = sorted(items, key=lambda x: (x[0], x[1].encode()))[:5 if part == "term" else None]
                want += [(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(items, 1)]
    got = divergence.source_divergence(docs.repartition(3), top_terms=5)
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert ("fr", "a", "pair", "b", 0, 1) in want
    assert divergence.source_divergence(docs.where("false")).count() == 0


def brute_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    children, leaves, saved = Counter(), Counter(), Counter()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        if node:
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    ends = lambda node: ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
    return [(min(m), len(node), min(members[node[:-1]]) if node else None, len(m), children[node], leaves[node],
             saved[node], hashlib.sha256(ends(node).encode()).hexdigest()) for node, m in members.items()]


@pytest.mark.parametrize("keys_together", [1, 3, 20_000])
def test_conversation_prefixes(spark, keys_together):
    # Made-up turns: shared openings, equal and empty conversations, many different second turns.
    rng = random.Random(5)
    talks = {c: [(rng.choice(["user", ""]), rng.choice(["hi", "é", ""])) for _ in range(rng.randrange(6))] for c in range(-20, 60)}
    talks |= {100 + i: [("user", "hi"), ("user", str(i))] for i in range(300)}
    talks |= {500 + i: [("user", "same"), ("assistant", "again")] for i in range(40)}
    talks[999] = [("user", "on"), ("assistant", "and on")] * 400
    rows = [(c, i if i else None, role or None, text or None, "x") for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    messages = spark.createDataFrame(rows + [(None, 0, "user", "lost", "x")],
                                     "conv_id long, turn int, role string, text string, node string").repartition(4)
    ids = spark.createDataFrame([(c,) for c in talks] + [(None,)], "conv_id long")
    got = prefixes.conversation_prefixes(messages, ids, keys_together=keys_together)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(brute_trie(talks), key=repr)
    assert prefixes.conversation_prefixes(messages.where("false")).count() == 0


def test_radix_tree_layouts():
    """A node keeps all children in order while it grows from a list over a table to 256 slots."""
    root, labels = prefixes.Node(b""), list(range(256))
    random.Random(1).shuffle(labels)
    for n, label in enumerate(labels, 1):
        prefixes.insert(root, bytes([label, 7]), label)
        assert len(root.children()) == n and root.find(label).entry == label
        assert root.labels is None or len(root.labels) == (n if n <= 16 else 256)


def near_copies() -> list[tuple]:
    """Made-up documents: a large group of near copies, a chain of small edits, exact copies, odd texts."""
    rng = random.Random(11)
    prose = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    texts = [None, "", " \n", "one", "One", "a b c d", "a b c d e f", "tick " * 500, " ".join(prose(3000))]
    base = prose(260)
    for _ in range(700):
        copy = list(base)
        for _ in range(rng.randrange(1, 5)):
            copy[rng.randrange(len(copy))] = f"w{rng.randrange(3000)}"
        texts.append(" ".join(copy))
    chain = prose(120)
    for step in range(25):
        chain = chain[3:] + prose(3)
        texts.append("  ".join(chain).upper() if step % 2 else " ".join(chain))
    texts += texts[-5:] + [" ".join(prose(rng.randrange(1, 90))) for _ in range(60)]
    rng.shuffle(texts)
    return list(enumerate(texts, 10))


def test_near_duplicates(spark):
    sets = {}
    for i, text in near_copies():
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(SMALL))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(len(w) - 4, min(len(w), 1)))}
    root = {i: i for i in sets}
    for i in sets:
        for j in sets:
            common = len(sets[i] & sets[j]) if i < j else 0
            if common and 100 * common >= 85 * (len(sets[i]) + len(sets[j]) - common) and root[i] != root[j]:
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = {k: new if r == old else r for k, r in root.items()}
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in near_copies()], "doc_id long, text string, node long, bucket string")
    got = {r.doc_id: tuple(r)[1:] for r in minhash.near_duplicates(docs.repartition(5)).collect()}
    assert got == {i: (len(s), root[i], root[i] == i) for i, s in sets.items()}
    assert minhash.near_duplicates(docs.where("false")).count() == 0


def test_near_duplicates_with_missing_and_repeated_ids(spark):
    rows = [(None, "a b c d e f"), (4, "a b c d e f"), (None, "x y"), (7, "q r s"), (7, "t u v"), (None, None)]
    got = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "component_id", "kept")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(
        [(None, 4, False), (4, 4, True), (None, None, True), (7, 7, True), (7, 7, True), (None, None, True)], key=repr)


def test_components_are_whole_where_blocks_are_many(spark):
    """Members of two large components and single ones meet in cells unless both are of one component."""
    rows = [(1, i, 0 if i < 1200 else 2000 if i < 1800 else i) for i in range(1830)]
    cells = minhash.cells(spark.createDataFrame(rows, "group long, node long, root long")).collect()
    met = defaultdict(lambda: (set(), set()))
    for r in cells:
        met[r.cell][r.side].add(r.node)
    together = set()
    for left, right in met.values():
        together |= {(a, b) for a in left for b in (right or left)} | {(b, a) for a in left for b in right}
    root = {n: c for _, n, c in rows}
    assert all((a, b) in together for a in (0, 5, 1199, 1300, 1799, 1800, 1829) for b in root if root[a] != root[b])
    assert max(len(left | right) for left, right in met.values()) < 3 * minhash.BLOCK
