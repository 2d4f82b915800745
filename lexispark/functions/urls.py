"""Image, link and stylesheet URL rewriting as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexispark.functions.text import WS_CLASS, strip_ws

MODULES_MARK = "&modules="
MODULE_SEPARATOR = "%7C"
ENTRY_SCHEME = "entry://"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ensure_https(url: Column | str) -> Column:
    """Put 'https:' in front unless the text already starts with it."""
    u = _col(url)
    return F.when(u.startswith("https:"), u).otherwise(F.concat(F.lit("https:"), u))


def full_image_url(src: Column | str) -> Column:
    """Full-resolution URL of an image source; NULL for an empty or white-space source.

    Takes the last white-space separated token and ensures an 'https:' prefix. A thumbnail
    URL (one holding '/thumb/' whose last path segment contains the segment before it) loses
    its '/thumb/' parts and its last segment.
    """
    s = _col(src)
    token = F.regexp_extract(s, f"([^{WS_CLASS}]+)[{WS_CLASS}]*\\z", 1)
    url = ensure_https(token)
    parts = F.split(url, "/", -1)
    last = F.element_at(parts, -1)
    before = F.when(F.size(parts) >= 2, F.element_at(parts, -2))
    is_thumb = url.contains("/thumb/") & F.coalesce(F.instr(last, before) > 0, F.lit(False))
    full = F.regexp_replace(F.replace(url, F.lit("/thumb/"), F.lit("/")), "/[^/]*\\z", "")
    return F.when(token == "", F.lit(None).cast("string")).when(is_thumb, full).otherwise(url)


def entry_href(title: Column | str, own_text: Column | str, full_text: Column | str,
               href: Column | str) -> Column:
    """Dictionary cross-reference target of an internal link.

    With a title: 'entry://' plus the title after its first ':' (or all of it). Else, when the
    element holds any text: 'entry://' plus its own direct text, stripped. Else the old href.
    """
    t = _col(title)
    after_colon = F.element_at(F.split(t, ":", 2), -1)
    return (F.when(t.isNotNull(), F.concat(F.lit(ENTRY_SCHEME), after_colon))
            .when(F.coalesce(_col(full_text), F.lit("")) != "",
                  F.concat(F.lit(ENTRY_SCHEME), strip_ws(F.coalesce(_col(own_text), F.lit("")))))
            .otherwise(_col(href)))


def module_list_text(module_url: Column | str) -> Column:
    """Text after the first '&modules=' up to the next '&' or the end; NULL without the mark."""
    rest = F.get(F.split(_col(module_url), "\\Q&modules=\\E", 2), 1)
    return F.substring_index(rest, "&", 1)


def module_names(module_url: Column | str) -> Column:
    """Module names a stylesheet loader URL requests, split on the literal '%7C', undecoded."""
    return F.split(module_list_text(module_url), "\\Q%7C\\E", -1)


def template_begin(module_url: Column | str) -> Column:
    """The loader URL up to and including its first '&modules='."""
    u = _col(module_url)
    return F.when(u.contains(MODULES_MARK),
                  F.concat(F.substring_index(u, MODULES_MARK, 1), F.lit(MODULES_MARK)))


def template_end(module_url: Column | str) -> Column:
    """The loader URL text after the module list, from the next '&'; '' when there is none."""
    rest = F.get(F.split(_col(module_url), "\\Q&modules=\\E", 2), 1)
    pos = F.instr(rest, "&")
    return F.when(rest.isNull(), F.lit(None).cast("string")).when(pos > 0, F.substr(rest, pos)).otherwise(F.lit(""))
