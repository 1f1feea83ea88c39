"""Shared fixtures: one local Spark session and the test table folders.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1``; it has no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from clickflow.config import local_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_folder(data_root, tmp_path_factory) -> str:
    """The odd-rows tables, minus events whose first copies disagree.

    The odd tables hold a few event ids whose earliest copies share one
    ingested_at but differ in content; which of them is "the first write"
    is not defined, so those ids are left out.  Everything else - NULLs,
    repeats, late rows, odd types - stays.
    """
    import duckdb

    from clickflow.sources.tables import TABLES, table_path

    src = os.path.join(data_root, "odd")
    dst = str(tmp_path_factory.mktemp("odd"))
    con = duckdb.connect()
    for name in TABLES:
        query = f"SELECT * FROM read_parquet('{table_path(src, name)}')"
        if name == "shop_events":
            query = f"""
            WITH e AS ({query}),
            m AS (SELECT event_id, min(ingested_at) AS mi FROM e GROUP BY 1),
            bad AS (SELECT e.event_id FROM e JOIN m ON e.event_id = m.event_id AND e.ingested_at = m.mi
                    GROUP BY 1 HAVING count(DISTINCT e) > 1)
            SELECT * FROM e WHERE event_id NOT IN (SELECT event_id FROM bad)"""
        con.execute(f"COPY ({query}) TO '{table_path(dst, name)}' (FORMAT parquet)")
    return dst


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=4, app="clickflow-tests")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="clickflow-tests-"))
    session.sparkContext.setCheckpointDir(session.conf.get("spark.checkpoint.dir"))
    yield session
    session.stop()
