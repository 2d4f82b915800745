"""Plan shapes the jobs rely on at scale: one page pass, one read of the dump, few exchanges."""

from __future__ import annotations

import re

from conftest import data_dir
from lexispark.plans import jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def hash_exchanges(plan: str) -> list[str]:
    return re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)


def test_newest_revisions_read_the_dump_once(spark):
    plan = plan_of(jobs.Build(spark, data_dir("sf0.01")).latest)
    assert plan.count("FileScan parquet") == 1
    keys = hash_exchanges(plan)
    assert len(keys) == 1 and keys[0].startswith("archive#") and "identifier#" in keys[0]


def test_cleaning_is_one_python_stage(spark):
    plan = plan_of(jobs.clean_articles(spark, data_dir("sf0.01")))
    assert plan.count("MapInArrow") == 1
    assert hash_exchanges(plan) == []


def test_outline_shuffles_no_headings(spark):
    plan = plan_of(jobs.build_toc(spark, data_dir("sf0.01")))
    assert plan.count("MapInArrow") == 1
    # The only hash exchange is the newest-revision one, below the page pass.
    assert len(hash_exchanges(plan)) == 1
    assert plan.index("MapInArrow") < plan.index("Exchange hashpartitioning")
