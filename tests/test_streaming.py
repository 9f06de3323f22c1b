"""Streams fed file by file, stopped and restarted, against their batch counterparts."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from encore import jobs
from encore.plans.warehouse import Warehouse

from .conftest import sf_dir

SOURCE = "odd"


def _land(tmp_path, table, parts, source=SOURCE):
    """Split a table into files named like a feed's arrivals (row order kept)."""
    data = pq.read_table(os.path.join(sf_dir(source), f"{table}.parquet"))
    landing = tmp_path / "landing"
    landing.mkdir(exist_ok=True)
    step = -(-data.num_rows // parts)
    files = []
    for i in range(parts):
        chunk = data.slice(i * step, step)
        path = landing / f"{table}-{i:03d}.parquet"
        files.append((path, chunk))
    return landing, files


def _run_in_two_arrivals(spark, tmp_path, table, run, source=SOURCE):
    landing, files = _land(tmp_path, table, 4, source)
    wh = Warehouse(spark, str(tmp_path / "wh"), new=True)
    ckpt = str(tmp_path / "ckpt")
    for path, chunk in files[:2]:
        pq.write_table(chunk, path)
    run(str(landing), wh, ckpt)
    for path, chunk in files[2:]:
        pq.write_table(chunk, path)
    # A restart on the same checkpoint picks up only the new files.
    return run(str(landing), Warehouse(spark, str(tmp_path / "wh")), ckpt)


def test_reset_voids_the_tags_of_emptied_tables(spark, tmp_path):
    from encore.schemas import STAGING_EVENTS

    wh = Warehouse(spark, str(tmp_path / "wh"), new=True)
    wh.reset([STAGING_EVENTS])
    rows = jobs.play_log(spark, sf_dir(SOURCE)).limit(5)
    wh.append(STAGING_EVENTS.name, rows, tag="n")
    assert wh.committed("n")
    wh.reset([STAGING_EVENTS])
    assert not wh.committed("n")
