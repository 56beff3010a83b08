"""Where jobs keep the tables they write.

Jobs that write (ingest, merge, reports, streams) put their output under the
shared folder the cluster names in ``spark.checkpoint.dir``. The same folder
holds streaming checkpoints and lineage-cutting checkpoints, so it must be
visible to every executor. On a local master with no folder set, a fresh
temporary folder is created and registered; a cluster without one is an error.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="marquee-")
    sc.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return sc.getCheckpointDir() or root


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new folder name under the shared root, unique to this run."""
    root = shared_root(spark)
    path = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(_local(path), exist_ok=True)
    return path


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path
