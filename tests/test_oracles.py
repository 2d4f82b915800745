"""Every query that SQL can state is compared with its DuckDB statement, row for row."""

from __future__ import annotations

import pytest

from conftest import data_dir, duck, duck_rows, rows_of
from lexispark.plans import jobs
from lexispark.plans.oracles import ORACLES

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_oracle(spark, name, folder):
    root = data_dir(folder)
    df = getattr(jobs, name)(spark, root)
    cols, expected = duck_rows(duck(root), ORACLES[name])
    assert df.columns == cols
    got = rows_of(df)
    assert len(got) == len(expected)
    assert got == expected
