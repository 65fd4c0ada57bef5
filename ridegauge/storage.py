"""Where jobs keep the tables, reports and stream progress they write.

Jobs that write (ingest, stored reports, stream state) need a folder every
executor and a restarted driver can reach. The cluster names that folder in
``spark.checkpoint.dir``; ``shared_dir`` reads it from the session and never
falls back to a machine-local path. Sub-folders are named from the job and a
digest of its input path, so a rerun over the same input finds its earlier
output and progress instead of starting over.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder from ``spark.checkpoint.dir``.

    Falls back to the folder set with ``SparkContext.setCheckpointDir``. When
    neither is set, a cluster session raises rather than guess a path; only a
    local-mode session gets a scratch folder of its own.
    """
    conf = spark.sparkContext.getConf()
    d = conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by the driver and executors")
        # A local session has one machine, so a scratch folder is shared by
        # construction; a cluster must name its folder.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ridegauge-"))
        d = spark.sparkContext.getCheckpointDir()
    return d.rstrip("/")


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for ``job`` over ``inputs`` under the shared folder."""
    digest = hashlib.sha1("\x00".join(inputs).encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/ridegauge/{job}/{digest}"
