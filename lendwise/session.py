"""Session helpers: recommended settings and the shared work folder.

Jobs that must write intermediate or published tables put them under the
folder the cluster names in ``spark.checkpoint.dir``, which every executor can
reach.  Only a local session, as in tests, may leave it unset: it then gets a
folder of its own for the process.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs are designed for.  Adaptive execution re-plans joins and
# coalesces shuffle partitions at run time, so no fixed partition counts are
# needed in the code.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "lendwise", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and work tables.

    Read from ``spark.checkpoint.dir`` (or a directory already set on the
    context).  A local session without either gets a temporary folder; on a
    cluster the executors could not share one, so that is an error.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir") or spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current:
        return current
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
    local = tempfile.mkdtemp(prefix="lendwise-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


@contextmanager
def many_columns(spark: SparkSession) -> Iterator[None]:
    """For jobs that compute dozens of columns of a row at once: Spark compiles such a step in small methods.

    As one method of more than 8,000 bytes it would never be compiled by the JVM, only interpreted.
    """
    name = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(name)
    spark.conf.set(name, "8000")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one job run."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
