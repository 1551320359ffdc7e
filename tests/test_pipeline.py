"""The refresh job end to end: a clean run, a run with nothing to do, a run stopped part way and
restarted, and the streams across restarts."""

from __future__ import annotations

import os
import time
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.compare import rows
from tidewater.plans.parallel import run_concurrently
from tidewater.plans.refresh import LOADED_TABLES

W = datetime(2026, 3, 1)
CLOCK = datetime(2026, 7, 1)


def _contents(warehouse):
    return {t: sorted(rows(warehouse.read(t)), key=str) for t in LOADED_TABLES}


class _Stop(RuntimeError):
    pass


def test_no_task_begins_after_a_failure():
    begun = []

    def fail():
        time.sleep(0.01)  # until the caller waits
        raise _Stop

    for _ in range(50):
        with pytest.raises(_Stop):
            run_concurrently({"fails": fail, "next": lambda: begun.append(1)}, 1)
    assert not begun


def _split_into_files(spark, sf_dir, table, root, parts):
    """Write ``table`` as ``parts`` files, split by id, to be moved one by one into
    ``<root>/incoming`` as if they arrived over time. Returns (written file, arrival name)."""
    df = spark.read.parquet(f"{sf_dir}/{table}.parquet")
    paths = []
    for i in range(parts):
        tmp = f"{root}/made/part{i}"
        df.where(F.pmod(F.col("id"), F.lit(parts)) == i).coalesce(1).write.parquet(tmp)
        name = next(f for f in os.listdir(tmp) if f.endswith(".parquet"))
        paths.append((f"{tmp}/{name}", f"{root}/incoming/{table}-{i}.parquet"))
    return paths
