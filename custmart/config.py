"""Run parameters and the shared work area."""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

# Run date of the bundled sample tables, which centre on it; production runs pass their own.
SAMPLE_RUN_DATE = dt.date(2026, 6, 15)


def as_date(value: dt.date | str) -> dt.date:
    """Accept a date or an ISO ``yyyy-mm-dd`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


@dataclass(frozen=True)
class RunParams:
    """Parameters of one daily run.

    ``source_tag`` and ``loader_tag`` are the constant tags the customer queue
    expects; ``start_key`` is the first queue key of the run.
    """

    as_of: dt.date = SAMPLE_RUN_DATE
    start_key: int = 1
    source_tag: str = "CARD"
    loader_tag: str = "LAKE"
    look_back_days: int = 2

    def __post_init__(self) -> None:
        object.__setattr__(self, "as_of", as_date(self.as_of))

    def with_date(self, as_of: dt.date | str) -> "RunParams":
        return replace(self, as_of=as_date(as_of))


def work_root(spark: SparkSession) -> str:
    """Shared folder for snapshots, zones and checkpoints.

    It is the folder the cluster names in ``spark.checkpoint.dir``. Where that
    is unset, which only happens in local sessions, a folder under the local
    temporary directory is created and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        import tempfile

        configured = tempfile.mkdtemp(prefix="custmart-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the work area for one run."""
    return f"{work_root(spark)}/custmart/{purpose}-{uuid.uuid4().hex[:12]}"
