"""Metadata recorded with every row audit entry: time, user, host, program and job."""

from __future__ import annotations

import socket
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rollbook.functions.dates import timestamp_literal, utc_now

_current_job: ContextVar[str | None] = ContextVar("job", default=None)


@contextmanager
def named_job(name: str) -> Iterator[None]:
    """Set the audit job name for a block or function, unless an enclosing job already set one."""
    token = _current_job.set(_current_job.get() or name)
    try:
        yield
    finally:
        _current_job.reset(token)


@dataclass(frozen=True)
class AuditContext:
    """Audit metadata for a change: timestamp, user, host, application and job."""

    happened_at: datetime
    happened_by: str
    host_name: str
    program_name: str
    job_name: str | None = None

    @classmethod
    def current(cls, spark: SparkSession) -> AuditContext:
        """Return the audit context of the running job."""
        sc = spark.sparkContext
        host = socket.gethostname()
        return cls(utc_now(), sc.sparkUser(), host, sc.appName, _current_job.get())

    def stamp(self, df: DataFrame) -> DataFrame:
        """Add the non-null audit fields as columns, without overwriting existing columns."""
        audit_cols = {
            name: lit(value) for name, value in vars(self).items() if value is not None
        }
        audit_cols["happened_at"] = timestamp_literal(self.happened_at)
        return df.withColumns(
            {name: audit_cols[name] for name in audit_cols if name not in df.columns}
        )
