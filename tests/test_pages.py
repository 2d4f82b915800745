"""Page jobs: worked cases, and a brute-force comparison with the standard library parser."""

from __future__ import annotations

import json
from html.parser import HTMLParser

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from lexispark.operators.markup import Document, splice
from lexispark.operators.pages import clean_page, page_facts
from lexispark.plans import jobs
from lexispark.tables import read_table

# Greedy English dictionary rules used by the worked pruning cases (made up for the test).
RULES = [
    (None, None, None, "drop", "script", None, None, None),
    (None, None, None, "drop", "link", None, None, None),
    (None, None, None, "drop", None, "class", "contains", "mw-empty-elt"),
    ("wiktionary", None, None, "drop", None, "class", "contains", "thumb"),
    ("wiktionary", "en", "greedy", "drop_parent", None, "id", "contains", "Translations"),
    ("wiktionary", "en", "greedy", "drop_parent", None, "id", "contains", "Anagrams"),
]

HEAD = ('<html><head><base href="//d.example/wiki/"><link rel="stylesheet" '
        'href="/w/load.php?lang=en&amp;modules=a%7Cb&amp;only=styles"></head><body>')


def page(inner: str) -> str:
    return (HEAD + '<section data-mw-section-id="1"><h2 id="English">English</h2>' + inner
            + "</section></body></html>")


@pytest.mark.parametrize("inner, kept, gone", [
    ('<section><h4 id="Translations_2">T</h4><p>x</p></section>', [], ["Translations_2"]),
    ('<section>text<h4 id="Anagrams">A</h4></section>', [], ["Anagrams"]),
    ('<section><link><h4 id="Anagrams">A</h4></section>', ['id="Anagrams"'], ["<link>"]),
    ('<section><h4 id="Synonyms">S</h4></section>', ["Synonyms"], []),
    ('<section><h4 id="translations">t</h4></section>', ['id="translations"'], []),
    ('<div class="thumbinner"><img src=""></div>tail', ["tail"], ["thumbinner"]),
])
def test_greedy_pruning_cases(inner, kept, gone):
    res = clean_page(page(inner), "cat", "en", "wiktionary", RULES, "greedy")
    assert res["status"] == "ok"
    for text in kept:
        assert text in res["content"]
    for text in gone:
        assert text not in res["content"]
    assert res["content"].startswith('<section data-mw-section-id="1"><h2 id="English">cat</h2>')


def test_outcome_order():
    assert clean_page(page(""), "x", "en", "wiktionary", [], "greedy")["status"] == "ok"
    no_base = page("").replace('<base href="//d.example/wiki/">', "")
    assert clean_page(no_base.replace("English", "Other"), "x", "en", "wiktionary", [], "greedy")["status"] == "failed"
    assert clean_page(page("").replace("English", "Other"), "x", "en", "wiktionary", [], "greedy")["status"] == "no_section"
    blank = clean_page(page('<p><img src=" "></p>'), "x", "en", "wiktionary", [], "greedy")
    assert blank["status"] == "failed"


def test_images_and_links_rewritten():
    html = page('<p><a rel="mw:WikiLink" href="./x" title="wikt:x">x</a>'
                '<img src="//m.example/thumb/a/P.png/200px-P.png"></p>')
    res = clean_page(html, "x &amp; y", "en", "wiktionary", [], "greedy")
    assert '<a rel="mw:WikiLink" href="entry://x" title="wikt:x">x</a>' in res["content"]
    assert 'truesrc="https://m.example/a/P.png"' in res["content"]
    assert '<h2 id="English">x &amp;amp; y</h2>' in res["content"]


def test_scanner_messy_markup():
    html = ('<html><head><script>var s = "</p><b>";</script></head><body><p>a<b>bold<p>next'
            '<ul><li>one<li>two</ul><div>unclosed')
    doc = Document(html)
    tags = doc.tag
    assert tags.count("b") == 1  # the one inside the script is text
    ps = [j for j, t in enumerate(tags) if t == "p"]
    assert doc.parent[ps[1]] != ps[0]  # a <p> closes the open one
    lis = [j for j, t in enumerate(tags) if t == "li"]
    assert doc.parent[lis[1]] == doc.parent[lis[0]]
    assert doc.end[tags.index("div")] == len(html)
    assert splice(html, 0, len(html), [], {}) == html


def test_no_rules_no_change(spark):
    recs = jobs.Build(spark, data_dir("sf0.01")).records.limit(40)
    f = page_facts(recs, ["prune_drop"], rules=[])
    assert f.where("n_pruned <> 0").count() == 0


# -- brute force with html.parser ------------------------------------------------------------
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


class Facts(HTMLParser):
    """Independent reading of a few page facts with the standard library tokenizer."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.base = None
        self.seen_base = False
        self.links = []
        self.images = []
        self.headings = []
        self.stack = []

    def handle_starttag(self, tag, attrs):
        a = {}
        for k, v in attrs:
            a.setdefault(k, v if v is not None else "")
        if tag == "base" and not self.seen_base:
            self.seen_base = True
            self.base = a.get("href")
        if tag == "link" and a.get("rel") == "stylesheet":
            self.links.append(a.get("href"))
        if tag == "img" and "src" in a:
            self.images.append(a["src"])
        if tag in ("h2", "h3", "h4") and a.get("id"):
            self.headings.append((int(tag[1]), a["id"]))
        if tag not in VOID:
            self.stack.append(tag)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.stack and self.stack[-1] == tag:
            self.stack.pop()


def test_facts_match_stdlib_parser(spark):
    b = jobs.Build(spark, data_dir("sf0.01"))
    facts = page_facts(b.records, ["modules", "images", "headings"], keep=("archive", "shard", "line_no"))
    rows = {(r.archive, r.shard, r.line_no): r for r in facts.collect()}
    lines = read_table(spark, data_dir("sf0.01"), "dump_lines").collect()
    checked = 0
    for line in lines:
        key = (line.archive, line.shard, line.line_no)
        if key not in rows:
            continue
        html = json.loads(line.raw)["article_body"]["html"]
        lang = line.archive.split("wik")[0]
        p = Facts()
        p.feed(html)
        p.close()
        r = rows[key]
        mark = f"load.php?lang={lang}&modules="
        module = next((h for h in p.links if h is not None and mark in h), None)
        assert r.base_url == p.base and r.module_url == module, key
        assert [i.src for i in r.images] == p.images, key
        assert [(h.level, h.heading_id) for h in r.headings] == p.headings, key
        checked += 1
    assert checked > 100


def test_rule_yield_counts_each_rule(spark):
    from lexispark.operators.rules import rule_yield

    rules = [r + (100 + k,) for k, r in enumerate(RULES)]
    script = '<script>var a="<link>";</script>'
    thumb = '<div class="thumbinner"><div class="thumb">i</div></div>'
    section = '<section><h4 id="Translations_2">T</h4><p>x</p></section>'
    link = ('<link rel="stylesheet" href="/w/load.php?lang=en&amp;modules=a%7Cb&amp;only=styles">')
    html = page(section + thumb + script)
    pages = spark.createDataFrame(
        [("enwiktionary", 1, html, "en", "wiktionary"), ("enwiki", 2, html, "en", "wiki")],
        "archive string, identifier long, html string, lang string, project string")
    facts = page_facts(pages, ["rule_hits"], rules=rules)
    table = spark.createDataFrame([(100 + k, r[3], r[4], r[5], r[6], r[7]) for k, r in enumerate(RULES)],
                                  "rule_id long, action string, tag string, attr string, op string, value string")
    got = {(r.archive, r.rule_id): (r.n_pages, r.n_elements, r.n_chars)
           for r in rule_yield(facts, table).collect()}
    inner_thumb = '<div class="thumb">i</div>'
    assert got == {
        ("enwiktionary", 100): (1, 1, len(script)), ("enwiki", 100): (1, 1, len(script)),
        ("enwiktionary", 101): (1, 1, len(link)), ("enwiki", 101): (1, 1, len(link)),
        ("enwiktionary", 103): (1, 2, len(thumb) + len(inner_thumb)),
        ("enwiktionary", 104): (1, 1, len(section)),
    }


def test_matcher_agrees_with_each_rule():
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from lexispark.operators.pages import Matcher, rule_matches

    tags = st.sampled_from(["div", "h4", "td", "section", "span"])
    attrs = st.sampled_from(["id", "class", "title"])
    values = st.sampled_from(["a", "ab", "b", "thumb", "thumbinner", "", "a b"])
    rule = st.tuples(st.none(), st.none(), st.none(), st.just("drop"), st.one_of(st.none(), tags),
                     st.one_of(st.none(), attrs), st.sampled_from(["contains", "equals"]), values)

    @settings(max_examples=300, deadline=None)
    @given(st.lists(rule, max_size=6), tags, st.dictionaries(attrs, values, max_size=3))
    def check(rules, tag, element_attrs):
        rules = [r if r[5] is not None else r[:6] + (None, None) for r in rules]
        rules = [r for r in rules if r[4] is not None or r[5] is not None]
        blob = "".join(f' {k}="{v}"' for k, v in element_attrs.items())
        doc = Document(f"<{tag}{blob}></{tag}>")
        expected = any(rule_matches(doc, 0, r) for r in rules)
        assert Matcher(rules)(doc.tag[0], doc.attrs[0]) == expected

    check()


def test_head_scan_finds_the_same_links():
    from lexispark.operators.pages import head_links_found, stylesheet_links

    pages = [page("<p>x</p>"), page("").replace("<base", "<!-- <base --><base"),
             '<script>"<base href=a>"</script><link rel="stylesheet" href="/w/load.php?lang=en&modules=z">'
             '<base href="b"><base href="c">',
             "<p>no head at all", ""]
    for html in pages:
        full = stylesheet_links(Document(html), "en")
        assert stylesheet_links(Document(html, head_links_found("en")), "en") == full
