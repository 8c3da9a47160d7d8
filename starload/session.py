"""Where jobs keep the tables they write.

Every job that writes (staging sinks, dimension versions, the fact, the run
log) places its tables under a shared folder.  On a cluster that folder must be
visible to every executor, so it is taken from the session's
``spark.checkpoint.dir`` setting, which is also where ``DataFrame.checkpoint``
writes.  Nothing falls back to a machine-local folder.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises if the session names none: a machine-local fallback would break on
    a cluster, where executors and the driver do not share ``/tmp``.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        opt = spark.sparkContext._jsc.sc().getCheckpointDir()
        if opt.isDefined():
            root = opt.get()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by the "
            "whole cluster before running warehouse jobs"
        )
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_root(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_root(spark)}/starload/{job}/{stamp}-{uuid.uuid4().hex[:8]}"
