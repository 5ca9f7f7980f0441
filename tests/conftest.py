"""Shared fixtures: one local Spark session, example data folders, and a writer for hand-built change logs."""

from __future__ import annotations

import json
import os
import tempfile
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cloudtrace.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores="*", shuffle_partitions=8, app_name="cloudtrace-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cloudtrace-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(root)


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture()
def change_log_dir(tmp_path):
    """Write hand-built change logs: ``write(table, rows)`` with rows of (audit_id, type, changed_at, payload)."""

    def write(table: str, rows, text_time: bool = False):
        ids, types, times, datas = [], [], [], []
        for audit_id, kind, changed_at, payload in rows:
            ids.append(audit_id)
            types.append(kind)
            times.append(changed_at)
            datas.append(payload if isinstance(payload, str) else json.dumps(payload))
        time_type = pa.string() if text_time else pa.timestamp("us")
        table_pa = pa.table(
            {
                "audit_id": pa.array(ids, pa.int64()),
                "audit_event_type": pa.array(types, pa.string()),
                "audit_changed_at": pa.array(times, time_type),
                "data": pa.array(datas, pa.string()),
            }
        )
        pq.write_table(table_pa, tmp_path / f"{table}.parquet")
        return str(tmp_path)

    write.dir = str(tmp_path)
    return write
