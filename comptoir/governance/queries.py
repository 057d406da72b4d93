"""Ad hoc SQL on the marts under a role's policies."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from comptoir.governance.policies import POLICIES, resolve_grant
from comptoir.storage.warehouse import Warehouse

# Query timeout in seconds, by role.
QUERY_TIMEOUTS = {"agent_ia": 15.0}

_CANCEL_INTERVAL = 0.2

# Built-in functions that could call into the JVM and read secrets; each is overridden by a UDF that returns null.
_JVM_REFLECTION_FUNCTIONS = ("reflect", "try_reflect", "java_method")


@contextmanager
def query_as(warehouse: Warehouse, role: str, query: str) -> Iterator[DataFrame]:
    """Yield the result of a query in which each mart name resolves to the role's view of that mart.

    Only queries are accepted, not commands. Actions run inside the ``with`` block are subject to the
    role's timeout. This only guards against mistakes; direct access to the underlying files must be
    restricted by file system permissions.
    """
    session = warehouse.spark.newSession()
    session.conf.set("spark.sql.runSQLOnFiles", "false")
    for name in _JVM_REFLECTION_FUNCTIONS:
        session.udf.register(name, lambda *_args: None)
    session_warehouse = Warehouse(session, warehouse.folder)
    for table in POLICIES:
        if (
            resolve_grant(role, table) is not None
            and session_warehouse.table(table).exists
        ):
            session_warehouse.read_as(role, table).createTempView(table)
    session.sql(f"CREATE TEMPORARY VIEW answer AS {query}")

    sc = session.sparkContext
    job_tag = uuid.uuid4().hex
    finished = threading.Event()

    def cancel_on_timeout() -> None:
        wait_seconds = QUERY_TIMEOUTS.get(role)
        while not finished.wait(wait_seconds):
            sc.cancelJobsWithTag(job_tag)
            wait_seconds = _CANCEL_INTERVAL

    sc.addJobTag(job_tag)
    threading.Thread(target=cancel_on_timeout, daemon=True).start()
    try:
        yield session.table("answer")
    finally:
        finished.set()
        sc.removeJobTag(job_tag)
