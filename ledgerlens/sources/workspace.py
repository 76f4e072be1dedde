"""Where jobs write their tables, exports, checkpoints and models.

The workspace root is the cluster's shared folder: ``spark.ledgerlens.workspace`` when
set, else the session's checkpoint folder (``spark.checkpoint.dir``). Only a local-mode
session with neither set gets a fresh temporary folder, as in tests.

Every job run writes below its own new run folder, so a run never overwrites or deletes
what an earlier run left behind.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import SparkSession

WORKSPACE_CONF = "spark.ledgerlens.workspace"


def _checkpoint_dir(spark: SparkSession) -> str | None:
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a temporary one only in local mode."""
    existing = _checkpoint_dir(spark)
    if existing:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(existing)
        return existing
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    folder = tempfile.mkdtemp(prefix="ledgerlens-checkpoints-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def workspace_root(spark: SparkSession) -> str:
    configured = spark.conf.get(WORKSPACE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/") + "/ledgerlens"


def new_run_id() -> str:
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class Workspace:
    """Folders for one run: ``root/runs/<run_id>/{tables,exports,models,state}``."""

    root: str
    run_id: str

    @property
    def run_dir(self) -> str:
        return f"{self.root}/runs/{self.run_id}"

    def table_dir(self, name: str) -> str:
        return f"{self.run_dir}/tables/{name}"

    def export_dir(self, name: str) -> str:
        """A new folder for one CSV export of ``name`` (each call gives a fresh version)."""
        return f"{self.run_dir}/exports/{name}/v-{uuid.uuid4().hex[:12]}"

    def model_dir(self, name: str) -> str:
        return f"{self.run_dir}/models/{name}"

    def state_dir(self, name: str) -> str:
        return f"{self.run_dir}/state/{name}"

    @property
    def database(self) -> str:
        """A catalog database private to this run, for jobs that must not share tables."""
        return "ledgerlens_" + self.run_id.replace("-", "_")


def new_workspace(spark: SparkSession, root: str | None = None) -> Workspace:
    return Workspace(root=(root or workspace_root(spark)).rstrip("/"), run_id=new_run_id())
