"""Native column functions against worked examples and their Python twins."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from lexispark.functions.text import PY_WHITESPACE, fold_lines, format_entry
from lexispark.functions.times import parse_instant
from lexispark.functions.urls import entry_href, full_image_url, module_names, template_begin, template_end
from lexispark.operators import pages


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


IMAGES = [
    ("//m.example/w/thumb/a/ab/X.png/200px-X.png", "https://m.example/w/a/ab/X.png"),
    ("//m.example/w/thumb/a/ab/X.svg/20px-X.svg.png", "https://m.example/w/a/ab/X.svg"),
    ("//m.example/w/thumb/a/ab/Long.jpg/200px-thumbnail.jpg",
     "https://m.example/w/thumb/a/ab/Long.jpg/200px-thumbnail.jpg"),
    ("http://m.example/x.png", "https:http://m.example/x.png"),
    ("//m.example/a.png 2x", "https:2x"),
    ("https://m.example/b.png", "https://m.example/b.png"),
    ("", None),
    ("  \t", None),
]


def test_full_image_url_examples(spark):
    got = one_col(spark, [s for s, _ in IMAGES], full_image_url)
    assert got == [u for _, u in IMAGES]
    assert [pages.full_image_url(s) for s, _ in IMAGES] == [u for _, u in IMAGES]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet="ab/thumb .: x", max_size=30), min_size=1, max_size=8))
def test_full_image_url_twin(spark, srcs):
    assert one_col(spark, srcs, full_image_url) == [pages.full_image_url(s) for s in srcs]


LINKS = [
    (("wikt:cat", "", "cat", "./x"), "entry://cat"),
    (("a:b:c", "", "x", None), "entry://b:c"),
    (("Alien: Covenant", "", "x", None), "entry:// Covenant"),
    ((None, "  cat ", "  cat ", "./cat"), "entry://cat"),
    ((None, "", "cat", "./cat"), "entry://"),
    ((None, "", "", "./keep"), "./keep"),
    ((None, "", "", None), None),
    (("", "", "", None), "entry://"),
    (("w:Cat", "", "", None), "entry://Cat"),
]


def test_entry_href_examples(spark):
    df = spark.createDataFrame([a for a, _ in LINKS], "title string, own string, full string, href string")
    got = [r[0] for r in df.select(entry_href("title", "own", "full", "href")).collect()]
    assert got == [e for _, e in LINKS]
    assert [pages.entry_href(*a) for a, _ in LINKS] == [e for _, e in LINKS]


def test_fold_lines(spark):
    assert one_col(spark, [" a  b \r\n\n c\td \n", "  \n\t", "<pre>\n x\n</pre>"], fold_lines) == [
        "a  b c\td", "", "<pre> x </pre>"]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet="ab \n\r\t  <", max_size=25), min_size=1, max_size=6))
def test_fold_lines_matches_python(spark, texts):
    expected = [" ".join(p.strip(PY_WHITESPACE) for p in t.split("\n") if p.strip(PY_WHITESPACE)) for t in texts]
    assert one_col(spark, texts, fold_lines) == expected


def test_format_entry_keeps_name(spark):
    df = spark.createDataFrame([("a b\n", "<p>x</p>", "enwiktionary")], "n string, c string, p string")
    block = df.select(format_entry("n", "c", "p")).first()[0]
    assert block == ('a b\n\n<link href="enwiktionary.css" rel="stylesheet" type="text/css"/> '
                     '<script src="enwiktionary.js" type="text/javascript"></script>\n<p>x</p>\n</>')


def test_module_names_and_template(spark):
    urls = ["/l?lang=en&modules=a%7Cb.c%2Cd&only=styles", "/l?lang=en&modules=&x", "/l?lang=en&modules=z"]
    assert one_col(spark, urls, module_names) == [["a", "b.c%2Cd"], [""], ["z"]]
    assert one_col(spark, urls, template_begin) == ["/l?lang=en&modules="] * 3
    assert one_col(spark, urls, template_end) == ["&only=styles", "&x", ""]


def test_parse_instant(spark):
    texts = ["2024-01-01T12:00:00+02:00", "2024-01-01T11:00:00Z", "2024-01-01T11:00:00.5Z", "",
             "yesterday", "2024-13-40T99:00:00Z", "1700000000", " 2024-01-01T11:00:00Z",
             "2024-01-01T24:00:00Z", "2023-02-29T00:00:00Z"]
    got = one_col(spark, texts, parse_instant)
    assert got[0] is not None and got[1] is not None and got[0] < got[1]
    assert got[2] is not None
    assert got[3:] == [None] * 7
