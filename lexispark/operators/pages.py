"""Page jobs that need the element tree, run as Arrow batch tasks (``mapInArrow``).

Each job scans a page once. ``page_facts`` extracts the requested facts (stylesheet links,
language sections, images, links, headings, ids, pruning counts) as columns that native
Spark expressions then explode, join and aggregate. ``clean_pages`` is the fused cleaning
pass: module links, language section, pruning, image and link rewriting and the new heading.
Both are narrow: no shuffle, and the input is projected to the needed columns first because
column pruning does not reach through a Python stage.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from html import unescape
from unicodedata import normalize

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexispark.functions.headwords import good_headword
from lexispark.operators.markup import Document, escape_text, splice
from lexispark.operators.records import decode_lines
from lexispark.profiles import LANGUAGE_HEADINGS

Rule = tuple  # (project, lang, mode, action, tag, attr, op, value)

IMAGE = T.StructType([T.StructField("pos", T.IntegerType()), T.StructField("src", T.StringType())])
LINK = T.StructType([
    T.StructField("pos", T.IntegerType()), T.StructField("title", T.StringType()),
    T.StructField("own_text", T.StringType()), T.StructField("full_text", T.StringType()),
    T.StructField("href", T.StringType())])
HEADING = T.StructType([
    T.StructField("pos", T.IntegerType()), T.StructField("level", T.IntegerType()),
    T.StructField("heading_id", T.StringType()), T.StructField("text", T.StringType())])
RULE_HIT = T.StructType([
    T.StructField("rule_id", T.LongType()), T.StructField("n_elements", T.IntegerType()),
    T.StructField("n_chars", T.LongType())])
ANCHOR = T.StructType([T.StructField("id", T.StringType()), T.StructField("section_id", T.StringType())])
DEFINITION = T.StructType([
    T.StructField("pos", T.IntegerType()), T.StructField("heading", T.StringType()),
    T.StructField("number", T.StringType()), T.StructField("definition", T.StringType())])

FACT_FIELDS = {
    "modules": [T.StructField("base_url", T.StringType()), T.StructField("module_url", T.StringType())],
    "section": [T.StructField("section_id", T.StringType()),
                T.StructField("n_subsections", T.IntegerType()),
                T.StructField("n_section_headings", T.IntegerType())],
    "languages": [T.StructField("languages", T.ArrayType(T.StringType()))],
    "images": [T.StructField("images", T.ArrayType(IMAGE))],
    "links": [T.StructField("links", T.ArrayType(LINK))],
    "headings": [T.StructField("headings", T.ArrayType(HEADING))],
    "anchors": [T.StructField("anchors", T.ArrayType(ANCHOR))],
    "toc": [T.StructField("has_toc", T.BooleanType())],
    "prune_drop": [T.StructField("n_pruned", T.IntegerType()), T.StructField("pruned_html", T.StringType())],
    "prune_drop_parent": [T.StructField("n_pruned", T.IntegerType()), T.StructField("pruned_html", T.StringType())],
    "retitled": [T.StructField("section_html", T.StringType())],
    "rule_hits": [T.StructField("rule_hits", T.ArrayType(RULE_HIT))],
    "definitions": [T.StructField("definitions", T.ArrayType(DEFINITION))],
    "terms": [T.StructField("terms", T.MapType(T.StringType(), T.LongType()))],
}

CLEAN_FIELDS = [
    T.StructField("status", T.StringType()), T.StructField("error", T.StringType()),
    T.StructField("base_url", T.StringType()), T.StructField("module_url", T.StringType()),
    T.StructField("n_pruned", T.IntegerType()), T.StructField("content", T.StringType()),
]

SUPPORTED_ACTIONS = ("drop", "drop_parent")


# -- per-page helpers (pure Python) -----------------------------------------------------------
def stylesheet_links(doc: Document, lang: str | None) -> tuple[str | None, str | None]:
    """href of the first <base>, and of the first stylesheet link to the language's loader."""
    base = None
    module = None
    mark = f"load.php?lang={lang}&modules="
    seen_base = False
    for j, t in enumerate(doc.tag):
        if t == "base" and not seen_base:
            seen_base = True
            base = doc.attrs[j].get("href")
        elif t == "link" and module is None:
            a = doc.attrs[j]
            href = a.get("href")
            if a.get("rel") == "stylesheet" and href is not None and mark in href:
                module = href
        if seen_base and module is not None:
            break
    return base, module


def head_links_found(lang: str | None):
    """A scan stop for ``stylesheet_links``: true once the first <base> and the first
    stylesheet link to the language's loader have both been opened."""
    mark = f"load.php?lang={lang}&modules="
    seen = [False, False]

    def stop(doc: Document, i: int) -> bool:
        t = doc.tag[i]
        if t == "base":
            seen[0] = True
        elif t == "link" and not seen[1]:
            a = doc.attrs[i]
            href = a.get("href")
            seen[1] = a.get("rel") == "stylesheet" and href is not None and mark in href
        return seen[0] and seen[1]
    return stop


def rule_matches(doc: Document, j: int, rule: Rule) -> bool:
    tag, attr, op, value = rule[4], rule[5], rule[6], rule[7]
    if tag is not None and doc.tag[j] != tag:
        return False
    if attr is None:
        return True
    v = doc.attrs[j].get(attr)
    if v is None:
        return False
    return v == value if op == "equals" else value in v


def rules_for(rules: Sequence[Rule], project: str, lang: str, mode: str) -> tuple[list, list]:
    """Drop rules and drop-parent rules of a profile; NULL in a rule's profile means any."""
    picked = [r for r in rules
              if (r[0] is None or r[0] == project) and (r[1] is None or r[1] == lang)
              and (r[2] is None or r[2] == mode)]
    return ([r for r in picked if r[3] == "drop"], [r for r in picked if r[3] == "drop_parent"])


class Matcher:
    """Whether an element matches any of a list of rules, indexed by tag and attribute name.

    Built once per profile and task, so an element is tested only against the rules that
    name its tag or one of its attributes; several substring tests of one attribute become
    one regular expression.
    """

    __slots__ = ("every", "tags", "tag_tests", "attr_tests", "size")

    def __init__(self, rules: Sequence[Rule]) -> None:
        self.every = False
        self.tags: set[str] = set()
        self.tag_tests: dict[str, list] = {}
        grouped: dict[str, tuple[list[str], list[str]]] = {}
        for r in rules:
            tag, attr, op, value = r[4], r[5], r[6], r[7]
            if attr is None:
                if tag is None:
                    self.every = True
                else:
                    self.tags.add(tag)
            elif tag is None:
                equals, contains = grouped.setdefault(attr, ([], []))
                (equals if op == "equals" else contains).append(value)
            else:
                self.tag_tests.setdefault(tag, []).append((attr, op, value))
        self.attr_tests = [(attr, frozenset(eq), re.compile("|".join(map(re.escape, co))) if co else None)
                           for attr, (eq, co) in grouped.items()]
        self.size = len(rules)

    def __bool__(self) -> bool:
        return self.size > 0

    def __call__(self, tag: str, attrs: dict[str, str]) -> bool:
        if self.every or tag in self.tags:
            return True
        tests = self.tag_tests.get(tag)
        if tests:
            for attr, op, value in tests:
                v = attrs.get(attr)
                if v is not None and (v == value if op == "equals" else value in v):
                    return True
        if attrs:
            for attr, equals, contains in self.attr_tests:
                v = attrs.get(attr)
                if v is not None and (v in equals or (contains is not None and contains.search(v))):
                    return True
        return False


def profile_matchers(rules: Sequence[Rule], project: str, lang: str, mode: str,
                     cache: dict | None = None) -> tuple[Matcher, Matcher]:
    """Drop and drop-parent matchers of a profile, kept in ``cache`` for the next page."""
    key = (project, lang, mode)
    if cache is not None and key in cache:
        return cache[key]
    drops, parents = rules_for(rules, project, lang, mode)
    found = (Matcher(drops), Matcher(parents))
    if cache is not None:
        cache[key] = found
    return found


def pruned_elements(doc: Document, drop: Matcher, parent: Matcher,
                    scope: Iterable[int]) -> tuple[list[int], list[int]]:
    """Elements matching a drop rule, and elements whose first element child matches a
    drop-parent rule, all matched on the unmodified tree."""
    dropped, dropped_parents = [], []
    tags, attrs, first = doc.tag, doc.attrs, doc.first_child
    for j in scope:
        if drop and drop(tags[j], attrs[j]):
            dropped.append(j)
        if parent:
            c = first[j]
            if c >= 0 and parent(tags[c], attrs[c]):
                dropped_parents.append(j)
    return dropped, dropped_parents


def rule_hits(doc: Document, drops: list, parents: list) -> list[dict]:
    """Per rule, the elements it would remove from the whole page and their source length.

    A drop rule removes each element it matches; a drop-parent rule removes each element
    whose first element child it matches. Nested removals count, so the lengths of one rule
    may overlap. Rules are identified by their ninth field (``rule_id``) when present, else
    by their position. Only rules that remove something are listed.
    """
    def rid(k: int, r: tuple) -> int:
        return r[8] if len(r) > 8 else k

    hits: dict[int, list[int]] = {}

    def add(key: int, j: int) -> None:
        h = hits.setdefault(key, [0, 0])
        h[0] += 1
        h[1] += doc.end[j] - doc.start[j]

    for j in range(len(doc)):
        for k, r in enumerate(drops):
            if rule_matches(doc, j, r):
                add(rid(k, r), j)
        c = doc.first_child[j]
        if c >= 0:
            for k, r in enumerate(parents):
                if rule_matches(doc, c, r):
                    add(rid(len(drops) + k, r), j)
    return [{"rule_id": k, "n_elements": v[0], "n_chars": v[1]} for k, v in sorted(hits.items())]


def full_image_url(src: str) -> str | None:
    """Python twin of the native image URL rewrite, used when rewriting pages."""
    if not src.strip():
        return None
    token = src.split()[-1]
    url = token if token.startswith("https:") else "https:" + token
    parts = url.split("/")
    if "/thumb/" in url and len(parts) >= 2 and parts[-2] in parts[-1]:
        url = url.replace("/thumb/", "/").rsplit("/", 1)[0]
    return url


def entry_href(title: str | None, own_text: str, full_text: str, href: str | None) -> str | None:
    """Python twin of the native cross-reference rewrite."""
    if title is not None:
        return "entry://" + title.split(":", 1)[-1]
    if full_text:
        return "entry://" + own_text.strip()
    return href


def _fallback_span(doc: Document):
    return lambda j: doc.tag[j] == "span" and doc.attrs[j].get("typeof") == "mw:FallbackId"


def headings_of(doc: Document) -> list[dict]:
    out = []
    skip = _fallback_span(doc)
    for j, t in enumerate(doc.tag):
        if t in ("h2", "h3", "h4"):
            hid = doc.attrs[j].get("id")
            if hid:
                out.append({"pos": len(out), "level": int(t[1]), "heading_id": hid,
                            "text": doc.text(j, skip=skip).strip()})
    return out


NOT_OWN_TEXT = frozenset(("ol", "ul", "dl", "script", "style"))


def definitions_of(doc: Document, root: int) -> list[dict]:
    """The numbered definitions inside element ``root``: list items directly in an ordered list.

    A definition inside another one carries that one's number in front of its own.
    """
    out: list[dict] = []
    heading, numbers, items = None, {}, {}
    for j in doc.descendants(root):
        if doc.tag[j] in ("h3", "h4", "h5", "h6"):
            heading = doc.text(j, skip=_fallback_span(doc)).strip()
        parent = doc.parent[j]
        if doc.tag[j] != "li" or parent <= root or doc.tag[parent] != "ol":
            continue
        items[parent] = items.get(parent, 0) + 1
        outer = doc.parent[parent]
        while outer > root and outer not in numbers:
            outer = doc.parent[outer]
        numbers[j] = f"{numbers[outer]}.{items[parent]}" if outer in numbers else str(items[parent])
        text = doc.text(j, skip=lambda k: doc.tag[k] in NOT_OWN_TEXT)
        out.append({"pos": len(out), "heading": heading, "number": numbers[j], "definition": " ".join(text.split())})
    return out


_TERM = regex.compile(r"[\p{L}\p{M}\p{Nd}]+")
_COMMENTS = re.compile(r"(?:<!--(?:(?!-->).)*-->|<[!?][^>]*>)*", re.S)


def terms_of(doc: Document, root: int, name: str | None, heading: str | None, drop: Matcher, parent: Matcher) -> dict[str, int]:
    """How often each term occurs in the text that readers see of element ``root``, or of the page.

    The element's language heading counts as ``name``. Pruned elements, scripts, styles and a
    page's head are left out. A tag always ends a term, a comment doesn't.
    """
    scope = doc.descendants(root) if root >= 0 else range(len(doc))
    hidden = {j for gone in pruned_elements(doc, drop, parent, scope) for j in gone}
    hidden.update(j for j in scope if doc.tag[j] in ("script", "style") or root < 0 and doc.tag[j] == "head")
    texts: list[str] = []
    if root >= 0:
        title = next(j for j in scope if doc.parent[j] == root and doc.tag[j] == "h2" and doc.attrs[j].get("id") == heading)
        if title not in hidden:
            texts.append(name or "")
        hidden.add(title)
    seen: dict[int, bool] = {-1: True, root: True}
    for j in scope:  # parents come before their children
        seen[j] = seen[doc.parent[j]] and j not in hidden
    end = -1
    for t in range(len(doc.text_start)):
        if not seen.get(doc.text_parent[t], False) or root >= 0 and doc.text_parent[t] < root:
            continue
        a, b = doc.text_start[t], doc.text_end[t]
        piece = doc.html[a:b] if doc.text_raw[t] else unescape(doc.html[a:b])
        if end >= 0 and _COMMENTS.fullmatch(doc.html, end, a):
            texts[-1] += piece
        else:
            texts.append(piece)
        end = b
    return Counter(term for text in texts for term in _TERM.findall(normalize("NFC", text.lower())))


def links_of(doc: Document) -> list[dict]:
    out = []
    for j, a in enumerate(doc.attrs):
        if "mw:WikiLink" in a.get("rel", ""):
            out.append({"pos": len(out), "title": a.get("title"), "own_text": doc.text(j, own=True),
                        "full_text": doc.text(j), "href": a.get("href")})
    return out


def has_toc(doc: Document) -> bool:
    for a in doc.attrs:
        if a.get("id") == "toc" or "toc" in a.get("class", "").split():
            return True
    return False


def anchors_of(doc: Document) -> list[dict]:
    """First element of each distinct id, with its nearest enclosing numbered section."""
    seen: dict[str, str | None] = {}
    for j, a in enumerate(doc.attrs):
        i = a.get("id")
        if i is not None and i not in seen:
            s = doc.section_of(j)
            seen[i] = doc.attrs[s]["data-mw-section-id"] if s >= 0 else None
    return [{"id": k, "section_id": v} for k, v in seen.items()]


# -- Arrow plumbing -------------------------------------------------------------------------
def _arrow_schema(fields: list[T.StructField]) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    return to_arrow_schema(T.StructType(fields))


def _run_rows(batches, passthrough, fields, row_fn):
    schema = _arrow_schema(fields)
    for batch in batches:
        cols = {n: batch.column(n).to_pylist() for n in ("html", "lang", "project", "name", "_skip")
                if n in batch.schema.names}
        out = {f.name: [] for f in fields}
        for r in range(batch.num_rows):
            for k, v in row_fn({n: c[r] for n, c in cols.items()}).items():
                out[k].append(v)
        arrays = [batch.column(n) for n in passthrough]
        arrays += [pa.array(out[f.name], type=schema.field(f.name).type) for f in fields]
        names = list(passthrough) + [f.name for f in fields]
        yield pa.RecordBatch.from_arrays(arrays, names=names)


def page_facts(pages: DataFrame, parts: Sequence[str], rules: Sequence[Rule] = (),
               mode: str = "greedy", keep: Sequence[str] = ("archive", "identifier")) -> DataFrame:
    """Scan every page once and return the requested facts next to the ``keep`` columns.

    ``pages`` needs ``html`` and, for module links, sections and pruning, ``lang`` and
    ``project``. ``rules`` are (project, lang, mode, action, tag, attr, op, value) tuples.
    """
    parts = tuple(parts)
    unknown = set(parts) - set(FACT_FIELDS)
    if unknown:
        raise ValueError(f"unknown page facts: {sorted(unknown)}")
    fields = [f for p in parts for f in FACT_FIELDS[p]]
    rules = [tuple(r) for r in rules]
    wanted = ("lang", "project", "name") if {"retitled", "terms"} & set(parts) else ("lang", "project")
    inputs = [*keep, "html"] + [c for c in wanted if c in pages.columns and c not in keep]
    passthrough = list(keep)
    headings = dict(LANGUAGE_HEADINGS)
    matchers: dict = {}

    head_only = parts == ("modules",)

    def row(r):
        html = r["html"] or ""
        lang, project = r.get("lang"), r.get("project")
        # Module links sit in the page head, so that fact alone needs no full scan.
        doc = Document(html, head_links_found(lang) if head_only else None)
        out = {}
        if "modules" in parts:
            out["base_url"], out["module_url"] = stylesheet_links(doc, lang)
        if "section" in parts:
            s = doc.language_section(headings[lang]) if lang in headings else -1
            if s >= 0:
                out["section_id"] = doc.attrs[s]["data-mw-section-id"]
                d = doc.descendants(s)
                out["n_subsections"] = sum(1 for j in d if doc.tag[j] == "section"
                                           and "data-mw-section-id" in doc.attrs[j])
                out["n_section_headings"] = sum(1 for j in d if doc.tag[j] in ("h3", "h4"))
            else:
                out["section_id"] = out["n_subsections"] = out["n_section_headings"] = None
        if "languages" in parts:
            out["languages"] = doc.section_languages()
        if "images" in parts:
            imgs = [j for j, t in enumerate(doc.tag) if t == "img" and "src" in doc.attrs[j]]
            out["images"] = [{"pos": p, "src": doc.attrs[j]["src"]} for p, j in enumerate(imgs)]
        if "links" in parts:
            out["links"] = links_of(doc)
        if "headings" in parts:
            out["headings"] = headings_of(doc)
        if "anchors" in parts:
            out["anchors"] = anchors_of(doc)
        if "toc" in parts:
            out["has_toc"] = has_toc(doc)
        if "prune_drop" in parts or "prune_drop_parent" in parts:
            drop, parent = profile_matchers(rules, project, lang, mode, matchers)
            gone = pruned_elements(doc, drop, parent, range(len(doc)))["prune_drop_parent" in parts]
            out["n_pruned"] = len(gone)
            out["pruned_html"] = splice(html, 0, len(html), [(doc.start[j], doc.end[j]) for j in gone], {})
        if "retitled" in parts:
            out["section_html"] = retitled_section(doc, r.get("name"), headings.get(lang))
        if "definitions" in parts:
            section = doc.language_section(headings[lang]) if lang in headings else -1
            out["definitions"] = definitions_of(doc, section) if section >= 0 else []
        if "terms" in parts:
            heading = headings.get(lang) if project == "wiktionary" else None
            section = doc.language_section(heading) if heading is not None else -1
            found = terms_of(doc, section, r.get("name"), heading, *profile_matchers(rules, project, lang, mode, matchers))
            out["terms"] = list(found.items())
        if "rule_hits" in parts:
            drops, parents = rules_for(rules, project, lang, mode)
            out["rule_hits"] = rule_hits(doc, drops, parents)
        return out

    def run(batches):
        return _run_rows(batches, passthrough, fields, row)

    out_schema = T.StructType([pages.schema[c] for c in passthrough] + fields)
    return pages.select(*inputs).mapInArrow(run, out_schema)


def retitled_section(doc: Document, name: str | None, heading: str | None) -> str | None:
    """The language section with its heading replaced by one that shows the headword.

    The new heading keeps only the id; its other attributes and content are dropped.
    """
    if heading is None or name is None:
        return None
    root = doc.language_section(heading)
    if root < 0:
        return None
    h2 = next(j for j in doc.descendants(root)
              if doc.parent[j] == root and doc.tag[j] == "h2" and doc.attrs[j].get("id") == heading)
    edits = {doc.start[h2]: (doc.end[h2], f'<h2 id="{heading}">{escape_text(name)}</h2>')}
    return splice(doc.html, doc.start[root], doc.end[root], [], edits)


def clean_page(html: str, name: str, lang: str, project: str, rules: Sequence[Rule], mode: str,
               with_content: bool = True, matchers: dict | None = None) -> dict:
    """Clean one page for its profile. Status is 'ok', 'failed' or 'no_section'.

    ``matchers`` caches the compiled rules of each profile across the pages of a task.
    """
    doc = Document(html)
    base, module = stylesheet_links(doc, lang)
    res = {"status": "ok", "error": None, "base_url": base, "module_url": module,
           "n_pruned": 0, "content": None}
    if base is None or module is None:
        res.update(status="failed", error="page lacks a <base> or the stylesheet loader link")
        return res
    if project == "wiktionary":
        heading = LANGUAGE_HEADINGS.get(lang)
        root = doc.language_section(heading) if heading is not None else -1
        if root < 0:
            res.update(status="no_section", error=f"no section with heading id {heading!r}")
            return res
        scope = doc.descendants(root)
        lo, hi = doc.start[root], doc.end[root]
    else:
        root = -1
        scope = range(len(doc))
        lo, hi = 0, len(html)
    drop, parent = profile_matchers(rules, project, lang, mode, matchers)
    dropped, dropped_parents = pruned_elements(doc, drop, parent, scope)
    removed_roots = sorted(set(dropped) | set(dropped_parents))
    res["n_pruned"] = len(removed_roots)
    removed = [(doc.start[j], doc.end[j]) for j in removed_roots]

    def is_removed(j: int) -> bool:
        for r in removed_roots:
            if r > j:
                break
            if doc.inside(j, r):
                return True
        return False

    edits: dict[int, tuple[int, str]] = {}
    for j in scope:
        t = doc.tag[j]
        a = doc.attrs[j]
        if t == "img" and "src" in a:
            if is_removed(j):
                continue
            true_src = full_image_url(a["src"])
            if true_src is None:
                res.update(status="failed", error="image with a blank src", content=None)
                return res
            if with_content:
                edits[doc.start[j]] = (doc.open_end[j], doc.start_tag(j, {**a, "truesrc": true_src}))
        elif "mw:WikiLink" in a.get("rel", "") and with_content:
            if is_removed(j):
                continue
            href = entry_href(a.get("title"), doc.text(j, own=True), doc.text(j), a.get("href"))
            if href is not None and href != a.get("href"):
                edits[doc.start[j]] = (doc.open_end[j], doc.start_tag(j, {**a, "href": href}))
    if with_content:
        if root >= 0:
            h2 = next(j for j in doc.descendants(root)
                      if doc.parent[j] == root and doc.tag[j] == "h2"
                      and doc.attrs[j].get("id") == LANGUAGE_HEADINGS[lang])
            edits[doc.start[h2]] = (doc.end[h2], f'<h2 id="{LANGUAGE_HEADINGS[lang]}">{escape_text(name)}</h2>')
        res["content"] = splice(html, lo, hi, removed, edits)
    return res


def clean_pages(records: DataFrame, rules: Sequence[Rule], mode: str = "greedy",
                keep: Sequence[str] = ("archive", "shard", "line_no", "identifier"),
                with_content: bool = True) -> DataFrame:
    """Clean every record for its archive's profile in one pass and report its status.

    Status, first match wins: 'bad_headword' (dictionary projects only, decided natively
    before any parsing), 'failed' (no <base> or stylesheet loader link, or a kept image with a
    blank source), 'no_section' (dictionary page without its language section), else 'ok'.
    """
    rules = [tuple(r) for r in rules]
    skip = (F.col("project") == "wiktionary") & ~good_headword("name")
    if "invalid" in keep:
        skip |= F.col("invalid").isNotNull()
    # Rows the headword filter rejects never need their page, so it is not sent to Python.
    inputs = [c for c in keep if c != "html"] + [c for c in ("name", "lang", "project") if c not in keep]
    inputs += [F.when(skip, F.lit(None)).otherwise(F.col("html")).alias("html"), skip.alias("_skip")]
    passthrough = list(keep)
    matchers: dict = {}

    def row(r):
        if r["_skip"]:
            return {"status": "bad_headword", "error": "headword uses characters outside the alphabet",
                    "base_url": None, "module_url": None, "n_pruned": 0, "content": None}
        return clean_page(r["html"] or "", r["name"], r["lang"], r["project"], rules, mode, with_content,
                          matchers)

    def run(batches):
        return _run_rows(batches, passthrough, CLEAN_FIELDS, row)

    out_schema = T.StructType([records.schema[c] for c in passthrough] + CLEAN_FIELDS)
    return records.select(*inputs).mapInArrow(run, out_schema)


def clean_lines(lines: DataFrame, rules: Sequence[Rule], mode: str = "greedy", keep: Sequence[str] = (),
                with_content: bool = True) -> DataFrame:
    """Decode and clean dump lines in one pass; nothing needs to be read again for the failures.

    Adds to the statuses of :func:`clean_pages` 'invalid' for lines that are not records. ``raw``,
    the line itself, is kept where the status is 'invalid' or 'failed', and NULL elsewhere. ``keep``
    names further columns of :func:`decode_lines`.
    """
    columns = ["archive", "shard", "line_no", "identifier", "name", "modified_at", "lang", "project", *keep]
    decoded = decode_lines(lines).withColumnRenamed("error", "invalid")
    cleaned = clean_pages(decoded, rules, mode, keep=[*columns, "raw", "invalid"], with_content=with_content)
    status = F.when(F.col("invalid").isNotNull(), F.lit("invalid")).otherwise(F.col("status"))
    return (cleaned.withColumn("error", F.coalesce("invalid", "error")).withColumn("status", status)
            .withColumn("raw", F.when(F.col("status").isin("invalid", "failed"), F.col("raw"))).drop("invalid"))
