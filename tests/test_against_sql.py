"""Each job against SQL for the same result, run by DuckDB over the same tables.

Runs on the sf0.01 tables and on the small "odd" tables, which carry NULLs,
repeated rows and repeated keys in every column.
"""

from __future__ import annotations

from collections import Counter

import pytest

from encore import jobs

from .conftest import sf_dir, spark_bag


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_users_carry_the_level_of_their_newest_event(spark, folder):
    data = sf_dir(folder)
    rows = spark.read.parquet(f"{data}/play_log.parquet").collect()
    newest = {}
    for e in rows:
        rank = (e.ts is None, e.ts or 0, e.level is not None, e.level or "")
        newest[e.user_id] = max(newest.get(e.user_id, rank), rank)
    expected = {(e.user_id, e.first_name, e.last_name, e.gender, newest[e.user_id][3] if newest[e.user_id][2] else None) for e in rows}
    assert spark_bag(jobs.dim_users(spark, data)) == Counter(expected)
