"""Stylesheet modules of the newest entries: module table, distinct set, request URLs."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexispark.functions.urls import ensure_https, module_names, template_begin, template_end
from lexispark.operators.skew import broadcast_if_small

KEY = ("archive", "identifier")
BATCH_SIZE = 20


def export_modules(facts: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Entries with both a base URL and a loader URL; equal pairs of different entries repeat."""
    return (facts.where(F.col("base_url").isNotNull() & F.col("module_url").isNotNull())
            .select(*key, "base_url", "module_url"))


def entry_module_names(facts: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """The module list requested by each entry's loader URL."""
    return (facts.where(F.col("module_url").isNotNull())
            .select(*key, module_names("module_url").alias("modules")))


def distinct_modules(module_table: DataFrame) -> DataFrame:
    """Per archive, each module any entry needs and how many entries need it.

    Partial aggregation before the shuffle keeps popular modules from piling up in one task.
    """
    per_entry = module_table.select("archive", "identifier",
                                    F.explode(F.array_distinct(module_names("module_url"))).alias("module"))
    return per_entry.groupBy("archive", "module").agg(F.count(F.lit(1)).alias("n_entries"))


def module_usage_top(modules: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` modules most used per archive, ties by module name."""
    w = Window.partitionBy("archive").orderBy(F.desc("n_entries"), F.asc("module"))
    return (modules.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("archive", F.col("rank").cast("int").alias("rank"), "module", "n_entries"))


def url_template(module_table: DataFrame) -> DataFrame:
    """Per archive, base URL and the loader URL text around the module list.

    Taken from the entry whose (base_url, module_url) is smallest, so the result is stable.
    """
    pick = (module_table.groupBy("archive")
            .agg(F.min(F.struct("base_url", "module_url")).alias("_t")))
    return pick.select("archive", ensure_https("_t.base_url").alias("base"),
                       template_begin("_t.module_url").alias("begin"),
                       template_end("_t.module_url").alias("end"))


@F.pandas_udf(T.StringType())
def resolve_reference(ref: pd.Series, base: pd.Series) -> pd.Series:
    """Resolve URL references against base URLs (RFC 3986)."""
    return pd.Series([None if r is None or b is None else urljoin(b, r) for r, b in zip(ref, base)])


def module_requests(module_table: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Batched stylesheet request URLs: modules sorted by code point, ``size`` per URL.

    The window numbers only the distinct module set of an archive, which is bounded by the
    site's module vocabulary rather than by the number of pages.
    """
    mods = distinct_modules(module_table).select("archive", "module")
    w = Window.partitionBy("archive").orderBy("module")
    numbered = mods.withColumn("batch", F.floor((F.row_number().over(w) - 1) / size).cast("int"))
    batches = (numbered.groupBy("archive", "batch")
               .agg(F.array_sort(F.collect_list("module")).alias("modules"))
               .withColumn("n_modules", F.size("modules").cast("int")))
    template = broadcast_if_small(url_template(module_table))
    joined = batches.join(template, "archive", "inner")
    ref = F.concat(F.col("begin"), F.array_join("modules", "%7C"), F.col("end"))
    return joined.select("archive", "batch", "n_modules", "modules",
                         resolve_reference(ref, F.col("base")).alias("url"))


def write_module_table(module_table: DataFrame, path: str) -> None:
    """Write the two-column module table (base_url, module_url) as Parquet."""
    module_table.select("base_url", "module_url").write.mode("overwrite").parquet(path)


def write_request_urls(requests: DataFrame, path: str) -> None:
    """Write the request URL list, one URL per line, one folder per archive."""
    requests.select("archive", "url").write.mode("overwrite").partitionBy("archive").text(path)
