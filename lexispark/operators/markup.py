"""Element scanner for article HTML, used inside Arrow batch tasks.

No HTML library is assumed on the executors, so pages are scanned with a few regular
expressions into a flat element table: tag, decoded attributes, parent, and source spans.
Elements are numbered in document order, so the descendants of element ``i`` are exactly the
indices ``i + 1 .. last[i]``. Edits are recorded as spans and applied in one splice, which
keeps every untouched byte of the source.

The scanner handles void elements, raw-text elements (script, style, textarea, title),
comments, implied end tags of ``p li dd dt tr td th``, stray end tags and truncated pages. It
does not repair misnested formatting elements.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from html import unescape

VOID = frozenset("area base br col embed hr img input keygen link meta param source track wbr".split())
RAW_TEXT = frozenset(("script", "style", "textarea", "title"))
# Start tags that close an open <p>.
CLOSES_P = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section summary table ul "
    "li dd dt".split())
SCOPE = frozenset("html body table td th caption button object applet marquee template".split())
# Open elements that stop the search for an element an implied end tag would close.
LI_STOPS = SCOPE | {"ul", "ol"}
DD_STOPS = SCOPE | {"dl"}
TR_STOPS = frozenset({"table"})
TD_STOPS = frozenset({"tr", "table"})

_TOKEN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(/)?([A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)|![^>]*>|\?[^>]*>)",
    re.S)
_ATTR = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'=<>`]+)))?""")
_RAW_END = {t: re.compile(r"</" + t + r"(?=[\s/>])[^>]*>?", re.I) for t in RAW_TEXT}


def parse_attrs(blob: str) -> dict[str, str]:
    """Attributes of a start tag, names lower-cased, values with character references decoded.

    The first of repeated attributes wins.
    """
    attrs: dict[str, str] = {}
    if not blob or blob.isspace():
        return attrs
    # A group that did not take part reads as '', and at most one value group takes part.
    for name, dq, sq, bare in _ATTR.findall(blob):
        name = name.lower()
        if name in attrs:
            continue
        raw = dq or sq or bare
        attrs[name] = unescape(raw) if raw else ""
    return attrs


class Document:
    """Flat element table of one HTML page."""

    __slots__ = ("html", "tag", "attrs", "parent", "start", "open_end", "close_start", "end",
                 "last", "first_child", "text_start", "text_end", "text_parent",
                 "text_raw")

    def __init__(self, html: str, stop=None) -> None:
        """Scan ``html``. ``stop(doc, i)``, called after each start tag, may end the scan
        early; the table then holds only the elements opened so far, which suits facts read
        from the head of a page."""
        self.html = html
        self.tag: list[str] = []
        self.attrs: list[dict[str, str]] = []
        self.parent: list[int] = []
        self.start: list[int] = []
        self.open_end: list[int] = []
        self.close_start: list[int] = []
        self.end: list[int] = []
        self.last: list[int] = []
        self.first_child: list[int] = []
        self.text_start: list[int] = []
        self.text_end: list[int] = []
        self.text_parent: list[int] = []
        self.text_raw: list[bool] = []
        self._scan(stop)

    # -- building -------------------------------------------------------------------------
    def _add_text(self, a: int, b: int, parent: int, raw: bool = False) -> None:
        if b > a:
            self.text_start.append(a)
            self.text_end.append(b)
            self.text_parent.append(parent)
            self.text_raw.append(raw)

    def _close(self, stack: list[int], k: int, close_start: int, end: int) -> None:
        """Close stack[k] and everything opened after it."""
        n = len(self.tag) - 1
        while len(stack) > k:
            i = stack.pop()
            self.close_start[i] = close_start
            self.end[i] = end if len(stack) == k else close_start
            self.last[i] = n

    def _find_open(self, stack: list[int], names, stops) -> int:
        for k in range(len(stack) - 1, -1, -1):
            t = self.tag[stack[k]]
            if t in names:
                return k
            if t in stops:
                return -1
        return -1

    def _open(self, stack: list[int], name: str, attrs: dict[str, str], a: int, b: int) -> int:
        i = len(self.tag)
        parent = stack[-1] if stack else -1
        self.tag.append(name)
        self.attrs.append(attrs)
        self.parent.append(parent)
        self.start.append(a)
        self.open_end.append(b)
        self.close_start.append(b)
        self.end.append(b)
        self.last.append(i)
        self.first_child.append(-1)
        if parent >= 0 and self.first_child[parent] < 0:
            self.first_child[parent] = i
        return i

    def _scan(self, stop=None) -> None:
        html = self.html
        n = len(html)
        stack: list[int] = []
        pos = 0
        search = _TOKEN.search
        text_start, text_end = self.text_start.append, self.text_end.append
        text_parent, text_raw = self.text_parent.append, self.text_raw.append
        while pos < n:
            m = search(html, pos)
            if m is None:
                break
            a, b = m.span()
            if a > pos:
                text_start(pos)
                text_end(a)
                text_parent(stack[-1] if stack else -1)
                text_raw(False)
            pos = b
            closing, name, blob = m.groups()
            if name is None:
                continue  # comment, declaration or processing instruction
            name = name.lower()
            if closing:  # end tag
                k = self._find_open(stack, (name,), ())
                if k >= 0:
                    self._close(stack, k, a, b)
                continue
            # implied end tags
            if name in CLOSES_P and stack:
                k = self._find_open(stack, ("p",), SCOPE)
                if k >= 0:
                    self._close(stack, k, a, a)
            if name == "li":
                k = self._find_open(stack, ("li",), LI_STOPS)
                if k >= 0:
                    self._close(stack, k, a, a)
            elif name in ("dd", "dt"):
                k = self._find_open(stack, ("dd", "dt"), DD_STOPS)
                if k >= 0:
                    self._close(stack, k, a, a)
            elif name == "tr":
                k = self._find_open(stack, ("tr",), TR_STOPS)
                if k >= 0:
                    self._close(stack, k, a, a)
            elif name in ("td", "th"):
                k = self._find_open(stack, ("td", "th"), TD_STOPS)
                if k >= 0:
                    self._close(stack, k, a, a)
            i = self._open(stack, name, parse_attrs(blob), a, b)
            if stop is not None and stop(self, i):
                pos = n
                break
            if name in VOID or blob.rstrip().endswith("/"):
                continue
            if name in RAW_TEXT:
                e = _RAW_END[name].search(html, b)
                if e is None:
                    self._add_text(b, n, i, True)
                    self.close_start[i] = self.end[i] = n
                    pos = n
                else:
                    self._add_text(b, e.start(), i, True)
                    self.close_start[i] = e.start()
                    self.end[i] = e.end()
                    pos = e.end()
                continue
            stack.append(i)
        self._add_text(pos, n, stack[-1] if stack else -1)
        if stack:
            self._close(stack, 0, n, n)

    # -- queries --------------------------------------------------------------------------
    def __len__(self) -> int:
        return len(self.tag)

    def descendants(self, i: int) -> range:
        return range(i + 1, self.last[i] + 1)

    def inside(self, j: int, i: int) -> bool:
        """True when element j is i or one of its descendants."""
        return i <= j <= self.last[i]

    def first(self, name: str, within: int = -1) -> int:
        idx = self.descendants(within) if within >= 0 else range(len(self.tag))
        for j in idx:
            if self.tag[j] == name:
                return j
        return -1

    def text(self, i: int, skip=None, own: bool = False) -> str:
        """Decoded text of element i; ``own`` keeps only its direct text nodes.

        ``skip(j)`` may exclude descendant elements j together with their subtrees.
        """
        lo = bisect_left(self.text_start, self.open_end[i])
        out = []
        cs = self.close_start[i]
        for t in range(lo, len(self.text_start)):
            if self.text_start[t] >= cs:
                break
            p = self.text_parent[t]
            if own and p != i:
                continue
            if skip is not None:
                q, hidden = p, False
                while q > i:
                    if skip(q):
                        hidden = True
                        break
                    q = self.parent[q]
                if hidden:
                    continue
            piece = self.html[self.text_start[t]:self.text_end[t]]
            out.append(piece if self.text_raw[t] else unescape(piece))
        return "".join(out)

    def section_of(self, j: int) -> int:
        """Nearest ancestor-or-self section element carrying data-mw-section-id."""
        while j >= 0:
            if self.tag[j] == "section" and "data-mw-section-id" in self.attrs[j]:
                return j
            j = self.parent[j]
        return -1

    def language_section(self, heading_id: str) -> int:
        """First section[data-mw-section-id] with a direct child h2 whose id is heading_id."""
        best = -1
        for j, t in enumerate(self.tag):
            if t == "h2" and self.attrs[j].get("id") == heading_id:
                p = self.parent[j]
                if p >= 0 and self.tag[p] == "section" and "data-mw-section-id" in self.attrs[p]:
                    if best < 0 or p < best:
                        best = p
        return best

    def section_languages(self) -> list[str]:
        """Ids of h2 elements that are direct children of a section[data-mw-section-id]."""
        seen: list[str] = []
        for j, t in enumerate(self.tag):
            if t == "h2":
                lang = self.attrs[j].get("id")
                p = self.parent[j]
                if (lang is not None and p >= 0 and self.tag[p] == "section"
                        and "data-mw-section-id" in self.attrs[p] and lang not in seen):
                    seen.append(lang)
        return seen

    def start_tag(self, i: int, attrs: dict[str, str]) -> str:
        """Serialise a start tag of element i with new attributes, keeping its closing style."""
        parts = [self.tag[i]]
        for k, v in attrs.items():
            parts.append(f'{k}="{escape_attr(v)}"')
        closing = "/>" if self.html[self.start[i]:self.open_end[i]].endswith("/>") else ">"
        return "<" + " ".join(parts) + closing


def escape_attr(value: str) -> str:
    return (value.replace("&", "&amp;").replace('"', "&quot;").replace("<", "&lt;")
            .replace(">", "&gt;"))


def escape_text(value: str) -> str:
    return value.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")


def splice(html: str, lo: int, hi: int, removed: list[tuple[int, int]],
           replaced: dict[int, tuple[int, str]]) -> str:
    """Source text of [lo, hi) without the removed spans, with replacements applied.

    ``replaced`` maps a start offset to (end offset, new text); replacements inside a removed
    span are dropped.
    """
    cuts: list[tuple[int, int, str]] = []
    for a, b in removed:
        cuts.append((a, b, ""))
    for a, (b, text) in replaced.items():
        cuts.append((a, b, text))
    cuts.sort(key=lambda c: (c[0], -c[1]))
    out = []
    pos = lo
    for a, b, text in cuts:
        if a < pos or a >= hi:
            continue  # nested in an earlier cut, or outside the kept range
        out.append(html[pos:a])
        out.append(text)
        pos = min(b, hi)
    out.append(html[pos:hi])
    return "".join(out)
