"""Shared folders for checkpoints and job outputs.

Iterative jobs cut their lineage with reliable checkpoints, and jobs that publish tables write them
under a fresh folder. Both live below the session's ``spark.checkpoint.dir``, the folder a cluster
shares between executors. Only when that setting is absent and Spark runs in local mode is a private
temporary folder created and registered, so tests and single-machine runs work unchanged.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, registered with the SparkContext."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="statloom-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of the job ``name``, below the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/statloom-work/{name}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and return a DataFrame reading it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def ship_by_value(module_name: str) -> None:
    """Pickle the UDFs of ``module_name`` by value so Python workers need not import this package.

    Installing the package on every executor works as well; this keeps jobs runnable where the
    package is only on the driver's path, as in notebooks and local runs.
    """
    import sys

    from pyspark import cloudpickle

    module = sys.modules[module_name]
    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        pass
