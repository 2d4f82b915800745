"""Pruning rules as data: pick the rules of a profile and reject those the engine cannot apply."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexispark.operators.pages import SUPPORTED_ACTIONS

RULE_FIELDS = ["project", "lang", "mode", "action", "tag", "attr", "op", "value"]


def _applies(c: str, value: str | None) -> Column:
    if value is None:
        return F.lit(True)
    return F.col(c).isNull() | (F.col(c) == F.lit(value))


def rule_supported() -> Column:
    """A rule is usable when its action is known and its test is a tag or an attribute test."""
    tag_only = F.col("attr").isNull() & F.col("op").isNull() & F.col("value").isNull() & F.col("tag").isNotNull()
    attr_test = F.col("op").isin("contains", "equals") & F.col("attr").isNotNull() & F.col("value").isNotNull()
    return F.col("action").isin(*SUPPORTED_ACTIONS) & F.coalesce(tag_only | attr_test, F.lit(False))


def select_profile_rules(rules: DataFrame, project: str | None = "wiktionary", lang: str | None = "en",
                         mode: str | None = "greedy") -> DataFrame:
    """Rules whose project, lang and mode are NULL or exactly equal to the profile's.

    Case and spaces count: 'EN' or ' en' is not 'en'. ``supported`` flags rules the cleaner
    can apply. A ``None`` parameter keeps rules of every value.
    """
    return (rules.where(_applies("project", project) & _applies("lang", lang) & _applies("mode", mode))
            .select("rule_id", "action", "tag", "attr", "op", "value",
                    rule_supported().alias("supported")))


def supported_rules(rules: DataFrame) -> list[tuple]:
    """All supported rules as tuples for the page tasks, to which Spark broadcasts them.

    Rules are written by hand, so their number doesn't grow with the dump. Each tuple holds the ``RULE_FIELDS`` in order, then the rule's ``rule_id``.
    """
    usable = rules.where(rule_supported()).select(*RULE_FIELDS, "rule_id")
    return [tuple(r) for r in usable.orderBy(*RULE_FIELDS, "rule_id").collect()]


def rule_yield(hits: DataFrame, rules: DataFrame) -> DataFrame:
    """Per archive and rule: pages it touches, elements it removes and their source length.

    ``hits`` holds a ``rule_hits`` array per page (``page_facts``). Each page lists a rule at
    most once, so counting array items counts pages. Groups are (archive, rule), few and
    folded map-side; the rule descriptions join from the small rule table.
    """
    from lexispark.operators.skew import broadcast_if_small

    per = (hits.select("archive", F.explode("rule_hits").alias("h"))
           .groupBy("archive", F.col("h.rule_id").alias("rule_id"))
           .agg(F.count(F.lit(1)).alias("n_pages"), F.sum("h.n_elements").cast("bigint").alias("n_elements"),
                F.sum("h.n_chars").cast("bigint").alias("n_chars")))
    info = broadcast_if_small(rules.select("rule_id", "action", "tag", "attr", "op", "value"))
    return (per.join(info, "rule_id", "left")
            .select("archive", "rule_id", "action", "tag", "attr", "op", "value",
                    "n_pages", "n_elements", "n_chars"))


# -- DuckDB statement of the same result, used as a test oracle ------------------------------
SELECT_PROFILE_RULES_SQL = """
SELECT rule_id, action, tag, attr, op, value,
       coalesce(action IN ('drop', 'drop_parent')
                AND ((attr IS NULL AND op IS NULL AND value IS NULL AND tag IS NOT NULL)
                     OR (op IN ('contains', 'equals') AND attr IS NOT NULL AND value IS NOT NULL)),
                false) AS supported
FROM prune_rules
WHERE (project IS NULL OR project = 'wiktionary') AND (lang IS NULL OR lang = 'en')
  AND (mode IS NULL OR mode = 'greedy')"""
