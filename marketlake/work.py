"""Where jobs keep intermediate and output folders.

Jobs cut lineage and land intermediate results under the shared folder the
cluster names in ``spark.checkpoint.dir``.  Only a local-mode session with
no such setting gets a private temporary folder; on a cluster the setting is
required, because a machine-local folder would not survive a lost executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

_LOCAL_BASES: dict[str, str] = {}


def shared_base(spark: SparkSession) -> str:
    """The shared folder for checkpoints and run outputs of this session."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if configured:
        base = configured.rstrip("/")
    else:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder: jobs land intermediate "
                "results there"
            )
        key = sc.applicationId
        if key not in _LOCAL_BASES:
            _LOCAL_BASES[key] = tempfile.mkdtemp(prefix="marketlake-")
        base = _LOCAL_BASES[key]
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{base}/checkpoints")
    return base


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path for one run of a job (not created until written)."""
    return f"{shared_base(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def run_folder(out_dir: str, label: str = "run") -> str:
    """A folder of its own below a job's output folder for one run's landed tables.

    Shared tables (the store, the bar table) live directly in ``out_dir``;
    what one run lands for itself goes here, so a second run never rewrites
    files that the first run's results still read.
    """
    return f"{out_dir.rstrip('/')}/runs/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute a frame once into the shared checkpoint folder and cut its lineage.

    Used where one expensive result (decoded archives, a round of an
    iteration) feeds several branches or later rounds, so that it is neither
    computed twice nor recomputed after a lost executor.  The frame is cached
    while the reliable checkpoint is written, because an uncached checkpoint
    computes its plan a second time to save it; the cache is released after.
    """
    shared_base(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
