"""Definitions, search index, suggestions and release notes against small worked cases."""

from __future__ import annotations

import datetime as dt
import random
from unicodedata import normalize

from conftest import data_dir
from lexispark.operators.pages import page_facts
from lexispark.operators.records import parse_articles
from lexispark.operators.releases import release_changes
from lexispark.operators.suggestions import closest_headwords
from lexispark.tables import read_table


def facts(spark, part: str, html: str, project: str = "wiktionary", name: str = "Häuser", rules=()):
    page = spark.createDataFrame([("a", 1, html, "en", project, name)],
                                 "archive string, identifier long, html string, lang string, project string, name string")
    return page_facts(page, [part], rules=rules).first()[part]


def section(body: str) -> str:
    return f'<ol><li>out</li></ol><section data-mw-section-id="1"><h2 id="English">English</h2>{body}</section><h3>After</h3>'


def test_definitions(spark):
    got = facts(spark, "definitions", section("<ol><li>a <b>b</b><ol><li>c</li></ol></li><li>d</li></ol>"))
    assert [tuple(d) for d in got] == [(0, None, "1", "a b"), (1, None, "1.1", "c"), (2, None, "2", "d")]
    nested = section(
        "<h3 id=n>No<span typeof='mw:FallbackId'>x</span>un </h3><ul><li>no</li></ul><ol> <li>one  \n two<ul><li>note<ol><li>deep</li>"
        "</ol></li></ul></li><li></li></ol><h6>Verb</h6><ol><li>run<script>x</script> &amp; go<dl><dd>ex</dd></dl></li></ol>")
    assert [tuple(d) for d in facts(spark, "definitions", nested)] == [
        (0, "Noun", "1", "one two"), (1, "Noun", "1.1", "deep"), (2, "Noun", "2", ""), (3, "Verb", "1", "run & go")]
    assert facts(spark, "definitions", "<ol><li>x</li></ol>") == []


def test_terms(spark):
    rules = [(None, None, None, "drop", "table", None, None, None), (None, None, None, "drop_parent", "h4", "id", "equals", "gone")]
    body = section("<p><b>cat</b>s c<!-- no -->at &Eacute;té x_2²</p><table><tr><td>boiler</table>"
                   "<div><h4 id=gone>Refs</h4>plate</div><style>p</style><p>CAT</p>")
    assert facts(spark, "terms", body, rules=rules) == {"häuser": 1, "cat": 3, "s": 1, "été": 1, "x": 1, "2": 1}
    wiki = "<html><head><title>no</title></head><body>Yes <script>no</script>&lt;b&gt;</body></html>tail"
    assert facts(spark, "terms", wiki, project="wiki") == {"yes": 1, "b": 1, "tail": 1}


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_closest_headwords(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abé𝒳 ") for _ in range(rng.randrange(0, 9)))
    headwords = sorted({word() for _ in range(150)} | {"Set", "set", "été", "long" * 300, "İx"})
    words = sorted({word() for _ in range(60)} | {" Sett", "ÉTÉ ", "long" * 299 + "lon", "", "zzzzzz", "i̇x"})
    fold = lambda t: normalize("NFC", t.strip().lower())
    want = []
    for w in words:
        near = sorted((d, h) for h in headwords if abs(len(fold(w)) - len(fold(h))) < 3 and (d := edits(fold(w), fold(h))) <= 2)
        want += [("en", w, rank, h, d) for rank, (d, h) in enumerate(near[:5], 1)]
    got = closest_headwords(spark.createDataFrame([("en", w) for w in words], "lang string, word string"),
                            spark.createDataFrame([("en", h) for h in headwords] + [("fr", "zzzzzz")], "lang string, headword string"))
    assert sorted(map(tuple, got.collect())) == sorted(want)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_release_changes(spark):
    at = lambda day: dt.datetime(2024, 1, day)
    schema = "lang string, project string, identifier long, name string, modified_at timestamp, html string"
    old = [(1, "same", at(1), "x"), (2, "old", at(1), "x"), (3, "ed", at(1), "x"), (4, "gone", at(1), "x"), (4, "gone", at(2), "y"),
           (6, "tie", at(1), "b"), (6, "tie", at(1), "a"), (7, "tie", at(1), "b"), (7, "tie", at(1), "a")]
    new = [(1, "same", at(5), "x"), (2, "new", at(2), "y"), (3, "ed", at(1), "z"), (3, "ed", at(0 + 1), "zz"), (5, "add", at(3), "x"),
           (6, "tie", at(2), "a"), (7, "tie", at(2), "b")]
    frame = lambda rows, *other: spark.createDataFrame([("en", "wiki", *r) for r in rows] + list(other), schema)
    got = release_changes(frame(old, ("fr", "wiki", 1, "x", at(1), "x")), frame(new, ("en", "wiktionary", 1, "x", at(1), "x")))
    assert sorted(tuple(r)[2:] for r in got.collect()) == [
        (2, "renamed", "old", "new", at(1), at(2)), (3, "edited", "ed", "ed", at(1), at(1)), (4, "removed", "gone", None, at(2), None),
        (5, "added", None, "add", None, at(3)), (7, "edited", "tie", "tie", at(1), at(2))]


def test_a_dump_has_no_changes_against_itself(spark):
    records = parse_articles(read_table(spark, data_dir("odd"), "dump_lines"))
    assert release_changes(records, records.repartition(7)).count() == 0


def test_records_of_any_length(spark):
    """A page beyond the JSON parser's default limit of 20 million characters is a valid record."""
    lines = spark.range(1).selectExpr(
        "'enwiki_0' archive", "'s' shard", "id line_no",
        """concat('{"identifier":1,"name":"n","date_modified":"2024-01-01T00:00:00Z","article_body":{"html":"', repeat('x', 21000000), '"}}') raw""")
    assert parse_articles(lines).selectExpr("length(html)").first()[0] == 21_000_000
