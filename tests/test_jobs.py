"""Jobs on small tables built by the tests, checked by brute force, round trips and restarts."""

from __future__ import annotations

import datetime as dt
import io
import json
import tarfile
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir, rows_of
from lexispark.operators import bins as bn
from lexispark.operators import ledger as lg
from lexispark.operators import links as lk
from lexispark.operators import lookups as lu
from lexispark.operators import modules as md
from lexispark.operators import outline as ol
from lexispark.operators.pages import clean_lines
from lexispark.operators.records import decode_lines, parse_articles
from lexispark.operators.revisions import latest_revisions, newest_names, newest_per_key
from lexispark.plans import jobs
from lexispark.session import stored
from lexispark.sources import archives


def headings_df(spark, pages):
    rows = [(1, i, p, lvl, f"h{p}", f"t{p}") for i, levels in enumerate(pages) for p, lvl in enumerate(levels)]
    return spark.createDataFrame(rows, "archive_n int, identifier long, pos int, level int, heading_id string, text string") \
        .withColumn("archive", F.lit("a")).drop("archive_n")


def test_numbers_and_listing(spark):
    pages = [[2, 3, 3, 4, 2, 4, 3], [3, 2, 3], [2, 3]]
    got = ol.outline(headings_df(spark, pages)).orderBy("identifier", "pos").collect()
    by_page = {}
    for r in got:
        by_page.setdefault(r.identifier, []).append(r)
    assert [r.number for r in by_page[0]] == ["1", "1.1", "1.2", "1.2.1", "2", "2.0.1", "2.1"]
    assert [r.listed for r in by_page[0]] == [True, True, True, True, True, False, True]
    assert [r.parent_pos for r in by_page[0]] == [None, 0, 0, 2, None, None, 4]
    assert [r.number for r in by_page[1]] == ["0.1", "1", "1.1"]
    assert [r.listed for r in by_page[1]] == [True, False, False]
    toc = ol.build_toc(ol.outline(headings_df(spark, pages)).withColumn("has_toc", F.lit(False))).collect()
    assert sorted(r.identifier for r in toc) == [0, 1]  # the page with two headings gets none
    first = next(r for r in toc if r.identifier == 0)
    assert first.toc[0].label == "1 t0" and first.toc[0].href == "#h0"
    assert len(first.toc) == 6


def listed_parents(levels):
    """The listed headings of a page and the heading each one stands under.

    A heading stands under the nearest earlier listed one of a smaller level, if it is exactly one
    level deeper and nothing between them is as shallow. A heading above the first one's level ends
    the list.
    """
    parents = {0: None}
    for pos, level in enumerate(levels):
        if level < levels[0]:
            break
        above = max((p for p in parents if p < pos and levels[p] < level), default=None)
        if level == levels[0]:
            parents[pos] = None
        elif above is not None and level - levels[above] == 1 and min(levels[above + 1:pos], default=9) > levels[above]:
            parents[pos] = above
    return parents


def test_listing_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    pages = [[int(x) for x in rng.integers(2, 5, size=rng.integers(1, 9))] for _ in range(60)]
    got = ol.nest_headings(headings_df(spark, pages)).collect()
    for i, levels in enumerate(pages):
        expected = listed_parents([int(x) for x in levels])
        rows = sorted((r for r in got if r.identifier == i), key=lambda r: r.pos)
        assert {r.pos: r.parent_pos for r in rows if r.listed} == expected, levels


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "archive string, shard string, line_no long, raw string")


def rec(identifier, name, date, html="<p>x</p>"):
    return json.dumps({"identifier": identifier, "name": name, "date_modified": date,
                       "article_body": {"html": html}})


def test_latest_revision_cases(spark):
    a = "enwiktionary_namespace_0.tar.gz"
    rows = [
        (a, "s_0.ndjson", 0, rec(1, "x", "2024-01-01T12:00:00+02:00")),
        (a, "s_0.ndjson", 1, rec(1, "y", "2024-01-01T11:00:00Z")),
        (a, "s_1.ndjson", 0, rec(2, "same", "2024-01-01T00:00:00Z")),
        (a, "s_1.ndjson", 0, rec(2, "same", "2024-01-01T00:00:00Z")),
        (a, "s_1.ndjson", 1, rec(3, "same", "2024-01-01T00:00:00Z")),
        (a, "s_1.ndjson", 2, rec(-7, "neg", "2024-01-01T00:00:00Z")),
        (a, "s_1.ndjson", 3, ""),
        (a, "s_1.ndjson", 4, "{}"),
        (a, "s_1.ndjson", 5, "{bad"),
        (a, "s_1.ndjson", 6, json.dumps({"identifier": "4", "name": "q", "date_modified": "2024-01-01T00:00:00Z",
                                         "article_body": {"html": ""}})),
    ]
    lines = lines_df(spark, rows)
    latest = {r.identifier: r for r in latest_revisions(parse_articles(lines)).collect()}
    assert latest[1].name == "y"
    assert latest[2].n_revisions == 1 and latest[3].name == "same"
    assert -7 in latest and 4 not in latest
    decoded = decode_lines(lines)
    assert decoded.where("error IS NULL").count() + decoded.where("error IS NOT NULL").count() == len(rows)
    assert decoded.where("error IS NOT NULL").count() == 4


def test_newest_without_section_publishes_older(spark, tmp_path):
    a = "enwiktionary_namespace_0.tar.gz"
    head = ('<html><head><base href="//d/wiki/"><link rel="stylesheet" '
            'href="/w/load.php?lang=en&amp;modules=m&amp;only=styles"></head><body>')
    good = head + '<section data-mw-section-id="1"><h2 id="English">English</h2><p>old</p></section></body></html>'
    bad = head + '<section data-mw-section-id="1"><h2 id="Other">Other</h2><p>new</p></section></body></html>'
    root = str(tmp_path)
    spark.createDataFrame([(a, "s_0.ndjson", 0, rec(5, "cat", "2024-01-01T00:00:00Z", good)),
                           (a, "s_0.ndjson", 1, rec(5, "cat", "2024-02-01T00:00:00Z", bad))],
                          "archive string, shard string, line_no long, raw string").write.parquet(f"{root}/dump_lines.parquet")
    spark.read.parquet(f"{data_dir('sf0.01')}/prune_rules.parquet").write.parquet(f"{root}/prune_rules.parquet")
    blocks = jobs.export_dictionary_text(spark, root).collect()
    assert len(blocks) == 1 and "old" in blocks[0].entry and "new" not in blocks[0].entry


def test_pending_and_batches(spark):
    members = spark.createDataFrame([("a", f"x_{i}.ndjson", i, 10, dt.datetime(2024, 1, 1)) for i in range(5)],
                                    "archive string, member string, ordinal long, size_bytes long, modified_at timestamp")
    ledger = spark.createDataFrame([("a", "x_0.ndjson", True, 1.0, 1), ("a", "x_1.ndjson", True, None, 1),
                                    ("a", "x_2.ndjson", False, None, 1)],
                                   "archive string, shard string, done boolean, run_time double, batch_id long")
    got = [r.shard for r in lg.pending_shards(members, ledger, 2).orderBy("rank").collect()]
    assert got == ["x_2.ndjson", "x_3.ndjson"]
    mods = spark.createDataFrame([("a", i, "//b/", "/w/load.php?lang=en&modules=" + "%7C".join(
        f"m{j:02d}" for j in range(i, 48)) + "&only=styles") for i in range(1)],
        "archive string, identifier long, base_url string, module_url string")
    batches = md.module_requests(mods).orderBy("batch").collect()
    assert [b.n_modules for b in batches] == [20, 20, 8]
    assert batches[0].url.startswith("https://b/w/load.php?lang=en&modules=m00%7Cm01")
    assert batches[2].url.endswith("m47&only=styles")


def test_link_rank_matches_power_iteration(spark):
    rng = np.random.default_rng(3)
    n = 30
    names = [f"w{i}" for i in range(n)]
    nodes = spark.createDataFrame([("a", i, names[i]) for i in range(n)], "archive string, identifier long, name string")
    link_rows, edges = [], set()
    for i in range(n):
        for t in rng.choice(n + 5, size=rng.integers(0, 4)):
            target = names[t] if t < n else f"missing{t}"
            link_rows.append(("a", i, len(link_rows), "entry://" + target))
            if t < n and t != i:
                edges.add((i, int(t)))
    links = spark.createDataFrame(link_rows, "archive string, identifier long, pos int, href string")
    got = {r.identifier: r.score for r in lk.link_rank(spark, nodes, links).collect()}
    out_deg = Counter(s for s, _ in edges)
    p = np.full(n, 1.0 / n)
    for _ in range(500):
        q = np.full(n, 0.15 / n) + 0.85 * sum(p[i] for i in range(n) if out_deg[i] == 0) / n
        for s, d in edges:
            q[d] += 0.85 * p[s] / out_deg[s]
        p = q
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[i] - p[i]) for i in range(n)) < 1e-8


def test_entries_that_share_a_headword(spark, monkeypatch):
    """Ranks and orphans equal those of the entry graph, which is never written out pair by pair."""
    rng = np.random.default_rng(5)
    n = 90
    names = ["set"] * 60 + [f"w{i % 12}" for i in range(n - 62)] + ["alone", "unlinked"]
    node_rows = [("a", i, names[i]) for i in range(n)] + [("a", 70, "second name"), ("b", 1, "set"), ("b", 2, "run")]
    targets = {i: {"set"} | {f"w{t}" for t in rng.choice(12, size=i % 3)} for i in range(n - 2) if i % 7}
    targets[n - 2] = {"alone"}
    targets[3] |= {names[70], "second name", "missing"}
    link_rows = [("a", i, k, "entry://" + t) for i, found in targets.items() for k, t in enumerate(sorted(found))]
    link_rows += [("b", 1, 0, "entry://run"), ("b", 1, 1, "entry://run"), ("b", 1, 2, "https://set")]
    nodes = spark.createDataFrame(node_rows * 2, "archive string, identifier long, name string")
    links = spark.createDataFrame(link_rows, "archive string, identifier long, pos int, href string")
    rows = []

    def counted(df, name):
        kept = stored(df, name)
        rows.append(kept.count())
        return kept

    monkeypatch.setattr(lk, "stored", counted)
    got = {(r.archive, r.identifier): (r.score, r.in_degree) for r in lk.link_rank(spark, nodes, links).collect()}
    under = {}
    for archive, i, name in node_rows:
        under.setdefault((archive, name), set()).add(i)
    edges = {(a, i, j) for a, i, _, href in link_rows for j in under.get((a, href.removeprefix("entry://")), ()) if i != j}
    assert max(rows) <= len(link_rows) + len(node_rows) < len(edges) / 10
    linked = {(a, j) for a, _, j in edges}
    assert len(got) == n + 2
    for archive, ids in (("a", range(n)), ("b", (1, 2))):
        place = {i: k for k, i in enumerate(ids)}
        m = np.zeros((len(ids), len(ids)))
        for a, i, j in edges:
            if a == archive:
                m[place[j], place[i]] = 1
        in_degree, out = m.sum(axis=1), m.sum(axis=0)
        m = np.where(out > 0, m / np.maximum(out, 1), 1 / len(ids))
        p = np.linalg.solve(np.eye(len(ids)) - 0.85 * m, np.full(len(ids), 0.15 / len(ids)))
        assert max(abs(got[archive, i][0] - p[place[i]]) for i in ids) < 1e-9
        assert [got[archive, i][1] for i in ids] == list(in_degree)
    lonely = {(r.archive, r.identifier) for r in lk.orphans(nodes, links).collect()}
    assert lonely == set(got) - linked and ("a", n - 2) in lonely


def test_heavy_hitters(spark):
    words = ["set"] * 300 + ["run"] * 60 + ["odd"] * 11 + [f"w{i}" for i in range(2000)] + [None] * 50
    req = spark.createDataFrame([(i, w) for i, w in enumerate(words)], "request_id long, word string").repartition(4)
    got = {r.word: r.est_count for r in lu.approx_frequent_words(req, counters=50).collect()}
    n = len([w for w in words if w is not None])
    exact = Counter(w for w in words if w is not None)
    for w, c in exact.items():
        if c >= 0.01 * n:
            assert w in got
        if c < 0.005 * n:
            assert w not in got
    for w, c in got.items():
        assert abs(c - exact[w]) <= n / 51


def test_archive_reader_round_trip(spark, tmp_path):
    lines = ['{"identifier": 1}', "", "{}", "déjà vu ✓"]
    path = tmp_path / "enwiki_namespace_0.tar.gz"
    with tarfile.open(path, "w:gz") as tar:
        for name, body in [("enwiki_namespace_0_0.ndjson", "\n".join(lines) + "\n"),
                           ("enwiki_namespace_0_0.sha256", "abc"),
                           ("enwiki_namespace_0_1.ndjson", "x\r\n\n\ny")]:
            data = body.encode("utf-8")
            info = tarfile.TarInfo(name)
            info.size = len(data)
            tar.addfile(info, io.BytesIO(data))
    got = archives.read_archives(spark, [str(path)]).orderBy("shard", "line_no").collect()
    assert [r.raw for r in got if r.shard.endswith("_0.ndjson")] == lines
    assert [r.raw for r in got if r.shard.endswith("_1.ndjson")] == ["x\r", "", "", "y"]
    assert [r.line_no for r in got if r.shard.endswith("_1.ndjson")] == [0, 1, 2, 3]
    assert {r.shard for r in got} == {"enwiki_namespace_0_0.ndjson", "enwiki_namespace_0_1.ndjson"}
    listing = archives.list_archives(spark, [str(path)]).orderBy("ordinal").collect()
    assert [r.member for r in listing] == ["enwiki_namespace_0_0.ndjson", "enwiki_namespace_0_0.sha256",
                                           "enwiki_namespace_0_1.ndjson"]


def split_table(spark, src, dst, n):
    spark.read.parquet(src).repartition(n).write.parquet(dst)


def test_hourly_counts_restart(spark, tmp_path):
    from lexispark.streaming.lookups import lookup_counts_hourly

    root = data_dir("sf0.01")
    src = str(tmp_path / "in")
    split_table(spark, f"{root}/lookup_requests.parquet", src, 4)
    table, ck = str(tmp_path / "t"), str(tmp_path / "ck")
    lookup_counts_hourly(spark, src, table, ck, max_batches=2)
    lookup_counts_hourly(spark, src, table, ck)
    got = rows_of(spark.read.parquet(table))
    expected = rows_of(jobs.lookup_counts_hourly(spark, root))
    assert got == expected


def test_ingest_restart_equals_single_run(spark, tmp_path):
    from lexispark.streaming.ingest import ingest_pending, read_ingested

    b = jobs.Build(spark, data_dir("odd"))
    schema = b.records.schema

    def run(work, stops):
        for limit in stops:
            ingest_pending(spark, b.lines, b.members, b.ledger, f"{work}/l", f"{work}/o", f"{work}/q", 1, limit)
        return rows_of(read_ingested(spark, f"{work}/o", schema))

    once = run(str(tmp_path / "once"), [None])
    stopped = run(str(tmp_path / "stop"), [1, 1, None])
    assert once == stopped and len(once) > 0


def test_failures_keep_their_line(spark):
    """Every stored copy of a failed or invalid line keeps its text; accepted ones need it no more."""
    page = lambda identifier, html: json.dumps({"identifier": identifier, "name": "x", "date_modified": "2024-01-01T00:00:00Z",
                                                "article_body": {"html": html}})
    bad = page(5, "<p>no head</p>")
    good = page(6, '<base href="//e"><link rel="stylesheet" href="load.php?lang=en&amp;modules=a"><p>text</p>')
    rows = [("s0", 0, bad), ("s0", 0, bad), ("s0", 1, good), ("s1", 0, "{}"), ("s1", 1, page(None, ""))]
    lines = spark.createDataFrame([("enwiki_0", *r) for r in rows], "archive string, shard string, line_no long, raw string")
    got = [(r.shard, r.line_no, r.status, r.raw) for r in clean_lines(lines, []).collect()]
    assert sorted(got) == [("s0", 0, "failed", bad), ("s0", 0, "failed", bad), ("s0", 1, "ok", None),
                           ("s1", 0, "invalid", "{}"), ("s1", 1, "invalid", page(None, ""))]


def test_record_outcomes_quarantines_failed(spark, tmp_path):
    root = data_dir("sf0.01")
    outcomes = jobs.record_outcomes(spark, root, output=str(tmp_path / "run"))
    failed = sorted(tuple(r) for r in outcomes.where(F.col("status") == "failed")
                    .select("archive", "shard", "line_no").collect())
    assert failed
    q = spark.read.parquet(str(tmp_path / "run" / "quarantine"))
    assert sorted(tuple(r) for r in q.select("archive", "shard", "line_no").collect()) == failed
    raws = {(r.archive, r.shard, r.line_no): r.raw for r in
            spark.read.parquet(f"{root}/dump_lines.parquet").collect()}
    assert all(raws[(r.archive, r.shard, r.line_no)] == r.raw for r in q.collect())
    assert q.where(F.col("error").isNull()).count() == 0


def test_newest_names_agree_with_full_ranking(spark):
    rng = np.random.default_rng(11)
    times = [dt.datetime(2024, 1, d) for d in (1, 2, 3)]
    rows = []
    for i in range(400):
        ident = int(rng.integers(0, 40))
        rows.append(("a", ident, str(rng.choice(["x", "y", "", "X"])), times[int(rng.integers(0, 3))],
                     str(rng.choice(["<p>1</p>", "<p>2</p>", ""]))))
    rows += rows[:30]  # repeated lines
    recs = spark.createDataFrame(rows, "archive string, identifier long, name string, modified_at timestamp, html string")
    full = {(r.archive, r.identifier): (r.name, r.modified_at) for r in newest_per_key(recs).collect()}
    light = {(r.archive, r.identifier): (r.name, r.modified_at) for r in newest_names(recs).collect()}
    assert light == full
    brute = {}
    for a, i, n, t, h in rows:
        best = brute.get((a, i))
        if best is None or (-t.timestamp(), n, h) < (-best[1].timestamp(), best[0], best[2]):
            brute[(a, i)] = (n, t, h)
    assert {k: (v[0], v[1]) for k, v in brute.items()} == full


def test_staged_bins_read_back_typed(spark, tmp_path):
    from lexispark.operators.bins import read_staged, write_staged

    rows = [("a", 2, -7, "x", dt.datetime(2024, 1, 1, 11), "<p>1</p>"),
            ("a", 0, 3, "y", dt.datetime(2024, 1, 2), "<p>2</p>")]
    binned = spark.createDataFrame(rows, "archive string, bin int, identifier long, name string, "
                                         "modified_at timestamp, html string")
    write_staged(binned, str(tmp_path / "bins"))
    write_staged(binned.limit(1), str(tmp_path / "bins"))
    got = sorted(tuple(r) for r in read_staged(spark, str(tmp_path / "bins")).collect())
    assert got == sorted(rows + rows[:1])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, folder):
    root = data_dir(folder)
    exact = {r.archive: (r.n, r.i) for r in jobs.parse_articles(spark, root).groupBy("archive")
             .agg(F.count_distinct("name").alias("n"), F.count_distinct("identifier").alias("i")).collect()}
    got = {r.archive: (r.names_est, r.ids_est) for r in jobs.approx_distinct_headwords(spark, root).collect()}
    assert set(got) == set(exact)
    for a, (n, i) in exact.items():
        assert abs(got[a][0] - n) <= 0.05 * n
        assert abs(got[a][1] - i) <= 0.05 * i


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_page_size_quantiles_within_one_percent_of_rank(spark, folder):
    root = data_dir(folder)
    sizes = {}
    for r in jobs.latest_revisions(spark, root).select("archive", F.length("html").alias("s")).collect():
        sizes.setdefault(r.archive, []).append(r.s)
    got = {r.archive: r for r in jobs.approx_page_size_quantiles(spark, root).collect()}
    assert set(got) == set(sizes)
    for a, values in sizes.items():
        values.sort()
        n = len(values)
        row = got[a]
        assert row.n_pages == n and row.max_size == values[-1]
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo, hi = max(0, int(q * n - 0.01 * n) - 1), min(n - 1, int(q * n + 0.01 * n) + 1)
            assert v in values[lo:hi + 1]


def test_broken_targets_match_brute_force(spark):
    rng = np.random.default_rng(5)
    names = ["cat", "dog", "Cat", "", "cat "]
    nodes = [("a", i, names[i % len(names)]) for i in range(8)] + [("b", 20, "eel")]
    links = []
    for i in range(8):
        for t in rng.choice(["cat", "dog", "eel", "owl", "", "Cat", "x:y"], size=rng.integers(0, 5)):
            links.append(("a", i, len(links), "entry://" + str(t)))
    links += [("a", 1, 99, "./plain"), ("b", 20, 100, "entry://cat"), ("b", 20, 101, "entry://cat")]
    node_df = spark.createDataFrame(nodes, "archive string, identifier long, name string")
    link_df = spark.createDataFrame(links, "archive string, identifier long, pos int, href string")
    got = {(r.archive, r.target): (r.n_pages, r.n_links) for r in lk.broken_targets(link_df, node_df).collect()}
    heads = {(a, n) for a, _, n in nodes}
    expected = {}
    for a, i, _, href in links:
        if href.startswith("entry://") and (a, href[8:]) not in heads:
            pages, n = expected.get((a, href[8:]), (set(), 0))
            expected[(a, href[8:])] = (pages | {i}, n + 1)
    assert got == {k: (len(p), n) for k, (p, n) in expected.items()}


def test_entry_size_report_operator(spark):
    from lexispark.operators.quality import entry_size_report

    rows = [("a", 100, 50), ("a", 200, 4), ("a", 0, 0), ("a", 10, 12), ("b", 7, 7)]
    df = spark.createDataFrame(rows, "archive string, raw_chars long, clean_chars long")
    got = {r.archive: r for r in entry_size_report(df).collect()}
    a = got["a"]
    assert (a.n_entries, a.raw_chars, a.clean_chars, a.n_nearly_empty) == (4, 310, 66, 1)
    assert abs(a.kept_share - 66 / 310) < 1e-12
    assert a.p50_kept in (0.5, 1.2) and a.p10_kept == 0.02 and a.p90_kept == 1.2
    assert got["b"].kept_share == 1.0 and got["b"].n_nearly_empty == 0


def test_entry_size_report_matches_dictionary_text(spark):
    root = data_dir("sf0.01")
    blocks = jobs.export_dictionary_text(spark, root).collect()
    per = {}
    for r in blocks:
        content = r.entry.rsplit("\n", 2)[-2]
        n, c = per.get(r.archive, (0, 0))
        per[r.archive] = (n + 1, c + len(content))
    got = {r.archive.split("=")[-1]: (r.n_entries, r.clean_chars) for r in jobs.entry_size_report(spark, root).collect()}
    assert {k.split("=")[-1]: v for k, v in per.items()} == got


def test_page_fold_agrees_with_windows(spark):
    rng = np.random.default_rng(17)
    pages = [[int(x) for x in rng.integers(2, 5, size=rng.integers(1, 10))] for _ in range(80)]
    pages += [[2, 3, 3, 4, 2, 4, 3], [3, 2, 3], [4, 3, 2, 4], [2]]
    rows = headings_df(spark, pages)
    windows = {(r.identifier, r.pos): (r.number, r.listed, r.parent_pos) for r in ol.outline(rows).collect()}
    facts = (rows.groupBy("archive", "identifier")
             .agg(F.collect_list(F.struct("pos", "level", "heading_id", "text")).alias("headings"))
             .withColumn("has_toc", F.lit(False)))
    outlined = ol.page_outlines(facts)
    folded = {(r.identifier, r.pos): (r.number, r.listed, r.parent_pos)
              for r in ol.explode_outline(outlined).collect()}
    assert folded == windows
    by_windows = {r.identifier: r for r in ol.build_toc(ol.outline(rows).withColumn("has_toc", F.lit(False))).collect()}
    by_fold = {r.identifier: r for r in ol.toc_of_pages(outlined).collect()}
    assert by_fold == by_windows


def test_skew_join_equals_plain_join(spark):
    from lexispark.operators.skew import skew_join

    rng = np.random.default_rng(23)
    keys = ["hot"] * 300 + [f"k{i}" for i in rng.integers(0, 50, size=200)] + [None] * 20
    big = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "id long, k string")
    small = spark.createDataFrame([("hot", 1), ("hot", 2), ("k1", 3), ("k7", 4), (None, 5), ("zz", 6)],
                                  "k string, v long")
    for how in ("inner", "left", "left_semi", "left_anti"):
        got = sorted(map(tuple, skew_join(big, small, ["k"], how, share=0.1).collect()), key=repr)
        want = sorted(map(tuple, big.join(small, ["k"], how).collect()), key=repr)
        assert got == want, how


def test_hot_keys_are_the_frequent_ones(spark):
    from lexispark.operators.skew import hot_keys

    keys = ["a"] * 500 + ["b"] * 120 + [f"k{i}" for i in range(300)] + [None] * 200
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = sorted(r.k for r in hot_keys(df, ["k"], share=0.1).collect())
    assert got == ["a", "b"]  # 500 and 120 of 1120 rows; NULL (200 rows) is never hot
    assert len(hot_keys(df, ["k"], share=0.01).collect()) <= 100


def test_history_of_a_hot_article_spans_files(spark):
    """One article's revisions lie in several files; ties on the instant go by name, then page."""
    from lexispark.operators.revisions import revision_history

    a = "enwiktionary_namespace_0.tar.gz"
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    times = [start + dt.timedelta(seconds=i) for i in range(400)]
    rows = [(a, 977, t, "set", "page") for t in times]
    rows += [(a, 977, times[5], "set", "later page"), (a, 977, times[5], "set", "later page"),
             (a, 977, times[6], "a set", "z"), (a, 978, times[0], "other", "page")]
    records = spark.createDataFrame(rows, "archive string, identifier long, modified_at timestamp, name string, html string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = revision_history(records.repartition(4)).orderBy("identifier", "valid_from").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    hot = [r for r in found if r.identifier == 977]
    assert len(hot) == 400 and len(found) == 401
    assert [r.valid_to for r in hot] == [r.valid_from for r in hot[1:]] + [None]
    assert [r.is_current for r in hot] == [False] * 399 + [True]
    assert (hot[5].name, hot[5].n_copies) == ("set", 2) and (hot[6].name, hot[6].n_copies) == ("a set", 1)
    assert found[-1].is_current and found[-1].valid_to is None


@pytest.mark.parametrize("job, table, offsets", [("stream_latest_revisions", "dump_lines", "checkpoint/stream"),
                                                 ("lookup_counts_hourly", "lookup_requests", "checkpoint")])
def test_streams_take_a_backlog_in_one_batch(spark, tmp_path, monkeypatch, job, table, offsets):
    split_table(spark, f"{data_dir('sf0.001')}/{table}.parquet", str(tmp_path / f"{table}.parquet"), 3)
    monkeypatch.setattr(jobs.sess, "work_dir", lambda spark, name: str(tmp_path / "work"))
    assert getattr(jobs, job)(spark, str(tmp_path)).count() > 0
    assert [p.name for p in (tmp_path / "work" / offsets / "commits").glob("[0-9]*")] == ["0"]


def test_bin_balance_reads_records_once(spark):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = spark.createDataFrame([("a", i % 5) for i in range(20)], "archive string, identifier long")
    members = spark.createDataFrame([("a", "a_0.ndjson")], "archive string, member string")
    got = bn.bin_balance(bn.assign_bins(rows.mapInArrow(count, rows.schema), members)).collect()
    assert [tuple(r) for r in got] == [("a", 3, 3, 8, 4, 8 / (20 / 3), 0, 4)]
    assert read.value == 20


def test_stored_steps_free_their_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    before = disk.getAllFiles().size()
    stored(spark.range(1000).repartition(7, "id"), "numbers")
    end = time.monotonic() + 20
    while disk.getAllFiles().size() > before and time.monotonic() < end:
        time.sleep(0.1)
    assert disk.getAllFiles().size() <= before
