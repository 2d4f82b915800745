"""Corpus operators against brute-force versions, round trips and held-out labels, on small rows."""

from __future__ import annotations

import hashlib
import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lexispark.llm import chat, exact, language, mixing, packing, quality, repeats, similar, tokens, toxicity
from lexispark.session import work_dir

WORDS = ["alpha", "Beta,", "gamma", "delta.", "é", "eta", "theta", "i|o", "kappa", "λ", "mu!", "nu", "xi#", "pi", "rho"]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


def corpus() -> list[tuple]:
    """Made-up documents: null and empty texts, copies, near copies, shared passages, loops, long ones."""
    rng = random.Random(7)
    base = [prose(rng, rng.randrange(1, 160)) for _ in range(60)]
    shared = prose(rng, 30)
    texts = [None, "", " \n\t ", "one", "one", "a b c d e", "x\x1cy z  w\n\n v ", "\0 nul", prose(rng, 4000), "tick " * 300]
    texts += base + base[:20] + [t.replace(" ", "  \n", 1) for t in base[:5]]
    for t in base[20:40]:
        if len(words := t.split()) > 60:
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    texts += [prose(rng, 20) + " " + shared + " " + prose(rng, 20) for _ in range(12)]
    texts += ["line one here\nline two\nline one here\n\nline two\n" + prose(rng, 30)]
    sources = ["web", "Books", None, "é", "code"]
    return [(i * 3, t, sources[i % 5] if i % 2 else "web") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    """The corpus with columns whose names clash with those the operators use inside."""
    rows = [(i, t, s, i, "x", 1.5) for i, t, s in corpus()]
    schema = "doc_id long, text string, source string, block long, digest string, n double"
    return spark.createDataFrame(rows, schema).repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_copy_groups(docs, empty):
    groups: dict[str, list[int]] = {}
    normal = {i: b" ".join((t or "").encode().split()).decode() for i, t, _ in corpus()}
    for i, t, _ in corpus():
        body = t or ""
        normal[i] = (" " if body[:1] in " \n\t" and body else "") + normal[i] + (" " if body.strip(" \n\t") and body[-1:] in " \n\t" else "")
        groups.setdefault(normal[i], []).append(i)
    got = {r.doc_id: r for r in exact.copy_groups(docs).collect()}
    assert len(got) == len(normal)
    for body, ids in groups.items():
        for i in ids:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (min(ids), len(ids), i == min(ids))
            assert got[i].text_sha256 == hashlib.sha256(body.encode()).hexdigest()
    left = exact.drop_copies(docs)
    assert left.columns == docs.columns and left.count() == len(groups)
    assert exact.copy_groups(empty).count() == 0


def test_drop_copies_with_missing_and_repeated_ids(spark):
    rows = [(1, "a"), (None, "a"), (None, "b"), (None, "c"), (None, "c"), (2, "a"), (2, "d"), (3, "e"), (3, "e")]
    left = exact.drop_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted(map(tuple, left), key=lambda r: r[1]) == [(1, "a"), (None, "b"), (None, "c"), (2, "d"), (3, "e")]


def test_drop_similar_with_missing_and_repeated_ids(spark):
    words = [f"w{k}" for k in range(60)]
    near = [" ".join(words), " ".join([*words[:-1], "changed"]), " ".join(["changed", *words[1:]])]
    rows = [(5, near[0], 1), (None, near[1], 2), (3, near[2], 3), (5, "a text of its own that only shares an id", 4),
            (None, "another text of its own without an id", 5), (None, None, 6), (None, "", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _row int").repartition(3)
    left = similar.drop_similar(docs)
    assert left.columns == docs.columns and sorted(r._row for r in left.collect()) == [3, 4, 5, 6, 7]
    assert exact.drop_copies(docs).columns == docs.columns


def test_mixed_keeps_columns_with_inner_names(spark):
    docs = spark.createDataFrame([(k, "some words here", "web", k) for k in range(9)],
                                 "doc_id long, text string, source string, _copies long")
    assert sorted(r._copies for r in mixing.mixed(docs).collect()) == list(range(9))


@pytest.mark.parametrize("written", ["ｂａｄｗｏｒｄ", "𝐛𝐚𝐝𝐰𝐨𝐫𝐝", "bádwörd", "bad\u200bwo\u00adrd", "B4DW0RD", "bаdwоrd"])
def test_disguised_letters_fold_to_plain_ones(written):
    assert toxicity.fold(written) == " badword "


def test_mix_meets_targets(docs, empty):
    rows = mixing.mix(docs).collect()
    assert len(rows) == len(corpus())
    size = {i: len((t or "").encode().split()) for i, t, _ in corpus()}
    total = Counter()
    for i, _, s in corpus():
        total[s] += size[i]
    order = sorted((s for s in total if s is not None), key=lambda s: s.encode()) + [None]
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    target, free = {}, set(total)
    while True:  # share by weight, fix what exceeds its cap, share the rest again
        left = sum(total.values()) - sum(target.values())
        over = {s for s in free if left * weight[s] / sum(weight[x] for x in free) > 3 * total[s]}
        if not over:
            break
        target |= {s: 3 * total[s] for s in over}
        free -= over
    target |= {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
    taken = Counter()
    for r in rows:
        assert r.size == size[r.doc_id] and r.source_size == total[r.source] and 0 <= r.copies <= 3
        assert r.target == pytest.approx(target[r.source])
        taken[r.source] += r.taken
    assert all(abs(taken[s] - target[s]) <= 0.05 * target[s] + 5 for s in total)
    assert sorted(map(tuple, rows), key=repr) == sorted(map(tuple, mixing.mix(docs.repartition(5)).collect()), key=repr)
    mixed = mixing.mixed(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in rows)
    assert mixing.mix(empty).count() == 0


def test_text_statistics(docs):
    def brute(text):
        text = text or ""
        words = [w.decode() for w in text.encode().split()]
        seen, again = set(), 0
        for line in text.split("\n"):
            if line.encode().split():
                again += line in seen
                seen.add(line)
        found = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        cover = {i + k for i in range(len(words) - 7) if found[tuple(words[i:i + 8])] > 1 for k in range(8)}
        return [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), again, len(cover),
                sum("A" <= c <= "Z" for c in text), len(set(words))]

    got = {r.doc_id: list(r)[1:] for r in quality.text_statistics(docs, ["doc_id"]).collect()}
    assert got == {i: brute(t) for i, t, _ in corpus()}


def test_quality_rules_on_held_out_rows(spark):
    rng = random.Random(3)
    make = lambda good: prose(rng, 60) if good else " ".join(w + "%%" for w in prose(rng, 60).split())
    rows = [(k, make(k % 3 > 0), int(k % 3 > 0)) for k in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    rules = quality.learn_rules(table.where("doc_id < 400"))
    judged = quality.judge_quality(table.where("doc_id >= 400"), rules).collect()
    assert len(judged) == 200 and all(r.kept == (r.doc_id % 3 > 0) for r in judged)
    assert quality.learn_rules(table.where("label = 1")) == []
    assert quality.learn_rules(table.where("false")) == []


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(5)
    # "grum" stands for an insult, "grum tree" for a harmless phrase with the same word.
    insults = ["grumpel", "grumoso", "GRUM", "grуm".replace("у", "u"), "grum5"]
    rows = []
    for k in range(900):
        words = prose(rng, 50).split()
        if k % 3 == 0:
            words.insert(9, rng.choice(insults))
        elif k % 60 == 1:
            words[9:9] = ["grumtree", "park"]
        rows.append((k, " ".join(words), int(k % 3 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    lexicon = toxicity.learn_lexicon(table.where("doc_id < 600"))
    assert " grumtree " in lexicon.exceptions
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(table.where("doc_id >= 600"), lexicon).collect()}
    right = sum((s >= 0.5) == (k % 3 == 0) for k, s in scores.items())
    assert len(scores) == 300 and right >= 285
    assert toxicity.fold("Сl0wn, ID10T!") == " clown idiot "
    none = toxicity.learn_lexicon(table.where("false"))
    assert {r.score for r in toxicity.score_toxicity(table.limit(3), none).collect()} == {0.5}


@pytest.fixture(scope="module")
def token_ids():
    """The tokenizer's own ids of every document, with the end id."""
    whole = Tokenizer.from_str(tokens.default_tokenizer())
    whole.encode_special_tokens = True
    return {i: [*whole.encode(t or "", add_special_tokens=False).ids, 2] for i, t, _ in corpus()}


def crc(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_files(spark, docs, empty, token_ids):
    path = work_dir(spark, "test-tokens")
    tokens.write_token_files(docs, path, tokens.default_tokenizer(), 2)
    got, start = {r.doc_id: r for r in tokens.token_index(spark, path).collect()}, 0
    for i, ids in sorted(token_ids.items()):
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), crc(ids))
        start += len(ids)
    one = tokens.read_token_files(spark, path).where("doc_id = 30").collect()
    assert [r.ids for r in one] == [token_ids[30]]
    path = work_dir(spark, "test-no-tokens")
    tokens.write_token_files(empty, path, tokens.default_tokenizer(), 2)
    assert tokens.token_index(spark, path).count() == 0


def test_packing(docs, empty, token_ids):
    rows = packing.pack(docs, tokens.default_tokenizer(), 2, room=128).collect()
    assert sum(r.length for r in rows) == sum(map(len, token_ids.values()))
    bins: dict[int, list] = {}
    for r in rows:
        assert r.ids_crc32 == crc(token_ids[r.doc_id][r.start:r.start + r.length])
        assert r.length == 128 or r.piece == 0
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for held in bins.values():
        ends = np.cumsum([n for _, n in sorted(held)])
        assert [o for o, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= 128
    assert len(bins) <= 1.05 * sum(r.length for r in rows) / 128 + 1
    assert packing.pack(empty, tokens.default_tokenizer(), 2).count() == 0


def test_two_pieces_replace_the_smallest():
    # Greedy fills 10 with 7 and 2; putting 2 back for 1 and 2 closes the gap of 1.
    number, offset = packing.best_two_fit(np.array([7, 2, 2, 1]), 10)
    assert sorted(Counter(number).values()) == [1, 3]
    assert all(n >= 0 for n in offset)


def test_chat_round_trip(spark):
    # Made-up turns, some of which contain the template's own control strings.
    turns = [(1, 0, "user", "hi <|end|> <\\|x"), (1, 1, "assistant", " \n<|start|>user<|message|>no<|end|>"),
             (1, 2, "assistant", "é\U0001f600 ok\n"), (2, 0, None, None), (2, None, "assistant", ""), (3, 5, "<|end|>", "<"),
             (3, 6, "assistant", "|end|><|endoftext|>")]
    messages = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    tokenizer = tokens.default_tokenizer()
    got = {r.conv_id: r for r in chat.read_conversations(chat.format_conversations(messages, tokenizer), tokenizer).collect()}
    assert set(got) == {1, 2, 3}
    for conv, r in got.items():
        wanted = sorted(((t if t is not None else -1, role or "", text or "") for c, t, role, text in turns if c == conv))
        assert [(t.role, t.text) for t in r.turns] == [w[1:] for w in wanted]
        assert r.loss_text == "".join(text for _, role, text in wanted if role == "assistant")


def test_chat_keeps_odd_rows_and_its_tokenizer(spark):
    # Made-up turns: repeated rows, no conversation id, no role, no text.
    turns = [(None, 0, "assistant", "a b"), (None, 0, "assistant", "a b"), (1, 0, None, "x"), (1, 1, "assistant", None)]
    messages = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    tokenizer = tokens.default_tokenizer()
    read = chat.read_conversations(chat.format_conversations(messages, tokenizer), tokenizer)
    got = {r.conv_id: ([tuple(t) for t in r.turns], r.loss_text) for r in read.collect()}
    assert got == {None: ([("assistant", "a b")] * 2, "a ba b"), 1: ([("", "x"), ("assistant", "")], "")}
    none = chat.format_conversations(messages.where("turn > 9"), tokenizer)
    assert chat.read_conversations(none, tokenizer).count() == 0
    # A worker process loads the tokenizer once, not for every task.
    assert chat._with_controls(tokenizer) is chat._with_controls(tokenizer)
    # The second and third token share a character.
    assert chat.mask([(0, 1), (1, 2), (1, 2), (2, 5)], [(1, 2)]).tolist() == [False, True, True, False]


def test_similar_documents(docs, empty):
    sets = {}
    for i, t, _ in corpus():
        w = (t or "").encode().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    near = {a: {b for b in sets if a != b and sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])} for a in sets}
    got = {r.doc_id: r for r in similar.similar_documents(docs, recall=0.9999).collect()}
    assert {i: r.n_links for i, r in got.items()} == {i: len(x) for i, x in near.items()}
    for i in near:
        group, todo = {i}, [i]
        while todo:
            new = near[todo.pop()] - group
            group |= new
            todo += new
        assert got[i].class_id == min(group)
    assert similar.similar_documents(empty).count() == 0


def test_a_chain_of_edits_is_one_class(spark):
    # Only neighbours in the chain 1-3-4-2 are similar: each text drops five words and gains five.
    words = [f"w{k}" for k in range(80)]
    rows = [(i, " ".join(words[5 * k:5 * k + 64])) for k, i in enumerate([1, 3, 4, 2])]
    got = similar.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), recall=0.9999).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in got} == {1: (1, 1), 3: (1, 2), 4: (1, 2), 2: (1, 1)}


@pytest.mark.parametrize("size", [5, 10])
def test_short_similar_sets_meet(size):
    # Pairs of sets at a similarity of exactly 0.8: the second lacks a fifth of the first's shingles.
    n, depth = 4000, 7
    whole = np.random.default_rng(2).integers(0, 1 << 64, (n, size), np.uint64)
    reached = []
    for part in (whole, whole[:, size // 5:]):
        at = np.arange(n + 1) * part.shape[1]
        leaf, row = similar.leaves(np.sort(part, 1).ravel(), at, 0.8, depth, similar.runs_needed(depth, 0.99))
        reached.append(set(zip(leaf.tolist(), row.tolist())))
    assert len({row for _, row in reached[0] & reached[1]}) >= 0.985 * n


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7)], "a long, b long")
    assert {r.node: r.root for r in similar.components(edges).collect()} == {**{i: 0 for i in range(41)}, 90: 90, 95: 90, 100: 90}


@pytest.mark.parametrize("split_above", [5000, 1])
def test_cut_repeats(docs, empty, monkeypatch, split_above):
    monkeypatch.setattr(repeats, "SPLIT_ABOVE", split_above)
    seen, wanted = set(), {}
    for i, t, _ in corpus():
        raw = (t or "").encode()
        gone = [False] * len(raw)
        for k in range(len(raw) - 99):
            if raw[k:k + 100] in seen:
                gone[k:k + 100] = [True] * 100
            seen.add(raw[k:k + 100])
        wanted[i] = (len(raw), sum(gone), sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone)),
                     hashlib.sha256(bytes(b for b, g in zip(raw, gone) if not g)).hexdigest())
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeats.cut_repeats(docs).collect()}
    assert got == wanted
    assert repeats.cut_repeats(empty).count() == 0


def test_digits_of_texts_longer_than_positions_reach(monkeypatch):
    monkeypatch.setattr(repeats, "PLACE_BITS", 8)
    gram = np.random.default_rng(4).integers(0, 1 << 64, 2000, np.uint64)
    gram[700:1300] = np.tile(gram[700:720], 30)
    wanted = [k + int(gram[k:k + 69].argmin()) for k in range(2000 - 68)]
    assert repeats.smallest_grams(gram, 69).tolist() == wanted


def test_language_scores(spark, docs, empty):
    learn = F.col("doc_id") % 2 == 0
    words = {i: [*(t or "").encode().lower().split(), b""] for i, t, _ in corpus()}
    count = Counter(w for i, ws in words.items() if i % 2 == 0 for w in ws)
    total, distinct = sum(count.values()), len(count)
    for r in language.score_language(docs, learn).collect():
        ws = words[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ws), sum(w in count for w in ws), total)
        assert r.base_score == pytest.approx(sum(math.log10((count[w] + 1) / (total + distinct + 1)) for w in ws))
    assert language.score_language(empty, learn).count() == 0
    # Words that follow each other in a fixed order are predictable from their context alone.
    rng, rows = random.Random(1), []
    for k in range(300):
        at = rng.randrange(15)
        rows.append((k, " ".join(WORDS[(at + j) % 15] for j in range(40))))
    held = language.score_language(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 200).where("NOT learned")
    total = held.agg(F.sum("score"), F.sum("base_score")).first()
    assert total[0] > 0.3 * total[1]


def brute_tree_score(texts: list[tuple[str, bool]]) -> list[float]:
    """Log10 probability of each text by a suffix tree in plain dictionaries; True marks training texts."""
    count = Counter(w for t, learn in texts if learn for w in [*t.split(), None])
    total, distinct, end = sum(count.values()), len(count), int(language.END)

    def symbol(word):
        code = end if word is None else int(language.tokens(np.frombuffer(word.encode(), np.uint8), np.array([0, len(word.encode())]))[0][0])
        return code if count[word] >= language.MIN_WORD else code % language.CLASSES

    rows = [([symbol(None), *map(symbol, [*t.split(), None])], learn) for t, learn in texts]
    seen = Counter(tuple(s[i - k:i + 1]) for s, learn in rows if learn for i in range(1, len(s)) for k in range(min(language.DEPTH, i) + 1))

    def steps(s, i):
        """The frequent contexts before place i, shortest first, with their counts and the next symbol's."""
        for k in range(1, min(language.DEPTH, i) + 1):
            if seen[tuple(s[i - k:i])] < language.MIN_CONTEXT:
                return
            yield tuple(s[i - k:i]), seen[tuple(s[i - k:i])], seen[tuple(s[i - k:i + 1])]

    gain = Counter()
    for s, learn in rows:
        for i in range(1, len(s) if learn else 0):
            p = seen[(s[i],)] / total
            for context, before, n in steps(s, i):
                better = (n - 1 + language.PRIOR * p) / (before - 1 + language.PRIOR)
                gain[context] += math.log(better / p)
                p = better
    scores = []
    for (s, _), (t, _) in zip(rows, texts):
        score = 0.0
        for i, word in enumerate([*t.split(), None], 1):
            root = p = max(seen[(s[i],)], 1) / total
            for context, before, n in steps(s, i):
                if gain[context] > 0:
                    p = (n + language.PRIOR * p) / (before + language.PRIOR)
            score += math.log10((count[word] + 1) / (total + distinct + 1)) + (math.log10(p / root) if count[word] else 0)
        scores.append(score)
    return scores


def test_suffix_tree_equals_brute_force(spark):
    rng, texts = random.Random(5), []
    for k in range(240):
        at, words = rng.randrange(12), []
        for _ in range(rng.randrange(50)):
            at = (at + rng.choice([1, 1, 1, 4])) % 12 if rng.random() < 0.9 else rng.randrange(12)
            words.append(f"w{at}" if rng.random() < 0.97 else f"rare{rng.randrange(60)}")
        texts.append((" ".join(words), k % 4 > 0))
    table = spark.createDataFrame([(k, t, learn) for k, (t, learn) in enumerate(texts)], "doc_id long, text string, learn boolean")
    got = {r.doc_id: r.score for r in language.score_language(table, F.col("learn")).collect()}
    assert [got[k] for k in range(240)] == pytest.approx(brute_tree_score(texts))


def test_scores_read_stored_sums_in_place(spark):
    """The last step shuffles nothing. Null and empty texts, null ids and repeated rows keep their scores."""
    rows = [(None, "a b"), (1, None), (2, ""), (3, "a b"), (3, "a b"), (4, "never seen")]
    scores = language.score_language(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 4)
    assert "Exchange" not in scores._jdf.queryExecution().executedPlan().toString()
    got = Counter((r.doc_id, r.learned, r.n_tokens, r.n_known) for r in scores.collect())
    assert got == {(None, False, 3, 3): 1, (1, True, 1, 1): 1, (2, True, 1, 1): 1, (3, True, 3, 3): 2, (4, False, 3, 1): 1}


def test_tree_has_no_bound(spark):
    """Ten times as many frequent words lead to ten times as many words with a context of their own."""
    better = []
    for kinds in (300, 3000):
        rows = [(k, f"a{k % kinds} b{k % kinds}") for k in range(kinds * 20)]
        scores = language.score_language(spark.createDataFrame(rows, "doc_id long, text string"), F.lit(True))
        better.append(scores.where("score > base_score + 1").count())
    assert better == [6_000, 60_000]
