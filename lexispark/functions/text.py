"""Whitespace folding and dictionary entry formatting, as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters Python's str.strip() removes by default: U+0009-U+000D, U+001C-U+0020,
# U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
PY_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a regular-expression character class body.
WS_CLASS = (
    "\\t\\n\\x0B\\f\\r\\x1C-\\x20\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Trim the Python white-space characters from both ends."""
    return F.btrim(_col(c), F.lit(PY_WHITESPACE))


def fold_lines(html: Column | str) -> Column:
    """Split on '\\n', strip each piece, drop empty pieces and join the rest with one space."""
    pieces = F.transform(F.split(_col(html), "\n", -1), lambda p: F.btrim(p, F.lit(PY_WHITESPACE)))
    return F.array_join(F.filter(pieces, lambda p: p != F.lit("")), " ")


def entry_header(prefix: Column | str) -> Column:
    """The stylesheet and script line that follows the headword in an entry block."""
    p = _col(prefix)
    return F.concat(
        F.lit('<link href="'), p, F.lit('.css" rel="stylesheet" type="text/css"/> <script src="'),
        p, F.lit('.js" type="text/javascript"></script>'),
    )


def format_entry(name: Column | str, content: Column | str, prefix: Column | str) -> Column:
    """Four-line dictionary block: headword, asset links, content on one line, '</>'.

    ``concat`` keeps a NULL part visible as a NULL block instead of silently dropping it.
    """
    return F.concat(_col(name), F.lit("\n"), entry_header(prefix), F.lit("\n"), _col(content),
                    F.lit("\n</>"))


ENTRY_SEPARATOR = "\n</>\n"


# -- DuckDB statements of the same results, used as test oracles ------------------------------
def ws_sql() -> str:
    """DuckDB expression of the Python white-space characters."""
    return " || ".join(f"chr({ord(c)})" for c in PY_WHITESPACE)


def fold_sql(col: str) -> str:
    """DuckDB expression folding the lines of ``col`` like ``fold_lines``."""
    return (f"array_to_string(list_filter(list_transform(string_split({col}, chr(10)), "
            f"lambda x: trim(x, {ws_sql()})), lambda x: x <> ''), ' ')")
