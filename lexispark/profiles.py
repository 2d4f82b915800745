"""Cleaning profiles: which project, language and pruning mode a page is cleaned for."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Heading id of the language section in dictionary pages, by dump language code.
LANGUAGE_HEADINGS = {"en": "English", "fr": "Français"}

PROJECTS = ("wiki", "wiktionary")


@dataclass(frozen=True)
class Profile:
    """A cleaning profile. ``mode`` 'greedy' also removes boilerplate sections."""

    project: str = "wiktionary"
    lang: str = "en"
    mode: str = "greedy"

    def __post_init__(self) -> None:
        if self.project not in PROJECTS:
            raise ValueError(f"unknown project {self.project!r}; expected one of {PROJECTS}")
        if self.project == "wiktionary" and self.lang not in LANGUAGE_HEADINGS:
            raise ValueError(f"no language heading is known for wiktionary language {self.lang!r}")

    @property
    def heading_id(self) -> str | None:
        return LANGUAGE_HEADINGS.get(self.lang)

    @property
    def prefix(self) -> str:
        """Output name prefix, such as 'enwiktionary'."""
        return f"{self.lang}{self.project}"


def archive_lang(archive: Column | str) -> Column:
    """Dump language of an archive file: the text of its name before the project name.

    Archive files are named '{lang}{project}_namespace_0.tar.gz'; 'wiktionary' does not
    contain 'wiki', so the text before the first 'wik' is taken.
    """
    col = F.col(archive) if isinstance(archive, str) else archive
    return F.regexp_extract(col, r"\A(.*?)wik", 1)


def archive_project(archive: Column | str) -> Column:
    """'wiktionary' when the archive name says so, else 'wiki'."""
    col = F.col(archive) if isinstance(archive, str) else archive
    return F.when(col.contains("wiktionary"), F.lit("wiktionary")).otherwise(F.lit("wiki"))


def heading_id_col(lang: Column) -> Column:
    """Language heading id for a language column; NULL for unknown languages."""
    expr = None
    for code, heading in LANGUAGE_HEADINGS.items():
        expr = (F.when(lang == code, F.lit(heading)) if expr is None
                else expr.when(lang == code, F.lit(heading)))
    return expr
