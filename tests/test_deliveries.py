"""Deliveries applied one by one, and rows taken out again, against builds from all rows."""

from __future__ import annotations

import uuid
from datetime import date

import pytest
from encore.plans import deliveries, erasure, pipeline
from encore.plans.warehouse import Warehouse
from encore.schemas import STAGING_TABLES
from encore.sources import json_load
from encore.sources.tables import read_table
from tests.conftest import sf_dir


@pytest.fixture(scope="module")
def nightly(spark):
    """A delivery's lines, path map and song documents, made small."""
    lines, paths, docs = (read_table(spark, sf_dir("sf0.001"), t) for t in ("nightly_lines", "json_paths", "nightly_songs"))
    return lines, paths, docs


def _warehouse(spark):
    return Warehouse(spark, f"{spark.sparkContext.getCheckpointDir()}/deliveries-{uuid.uuid4().hex}", new=True)


def _stored_text(spark, wh, name):
    """All rows in all files below a table's folder, committed or not."""
    return spark.read.option("recursiveFileLookup", "true").parquet(f"{wh.root}/{name}")


@pytest.fixture()
def loaded(spark):
    wh = _warehouse(spark)
    wh.create_tables(list(STAGING_TABLES))
    wh.append("staging_events", read_table(spark, sf_dir("sf0.001"), "listener_log").repartition(5, "session_id"))
    wh.append("staging_songs", json_load.load_songs(read_table(spark, sf_dir("sf0.001"), "nightly_songs")))
    pipeline.build_star(wh)
    return wh


def test_one_listener_leaves_other_files_alone(spark, loaded):
    one = loaded.read("staging_events").where("user_id <> ''").groupBy("user_id").count().orderBy("count", "user_id").limit(1)
    before = set(loaded.read("staging_events").inputFiles())
    erasure.forget_listeners(loaded, one)
    assert before & set(loaded.read("staging_events").inputFiles())
    reopened = Warehouse(spark, loaded.root)
    assert reopened.row_count("staging_events") == reopened.read("staging_events").count()
    other = reopened.read("staging_events").where("user_id <> ''").select("user_id").limit(1)
    erasure.forget_listeners(reopened, other)
    assert reopened.obsolete  # written by another session, so not deleted here


def test_no_task_holds_the_places_of_all_erased_rows(loaded, monkeypatch):
    plans, write = [], Warehouse.write_batch

    def planned(wh, name, df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(wh, name, df, *args, **kwargs)

    monkeypatch.setattr(Warehouse, "write_batch", planned)
    erasure.forget_listeners(loaded)
    joins = [line for plan in plans for line in plan.splitlines() if "LeftAnti" in line]
    assert joins and not [line for line in joins if "Broadcast" in line]
