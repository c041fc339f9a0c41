"""Where jobs keep their outputs and streaming checkpoints.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``, read from the running session; nothing falls back to
a machine-local temporary folder.  A job that must resume (a stream) uses a
stable folder derived from its name and inputs; a one-off batch job writes to a
fresh folder per run and never overwrites or removes anything it did not make.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import SparkSession

#: Raise this when a job can no longer resume from what an earlier version stored.
STATE_VERSION = 4


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base:
        try:
            base = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            base = None
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder every executor can reach, "
            "e.g. --conf spark.checkpoint.dir=hdfs:///shared/checkpoints"
        )
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a batch job."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/tidemark/runs/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def stable_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """The folder of a resumable job over ``inputs``; the same on every run."""
    digest = hashlib.sha1("\n".join((job, str(STATE_VERSION), *inputs)).encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/tidemark/jobs/{job}/{digest}"
