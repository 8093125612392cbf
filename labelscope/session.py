"""Session-level helpers: where jobs write their side outputs and state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-shared folder named by ``spark.checkpoint.dir``.

    Side outputs (reject tables, text exports, streaming state) go below it so
    that every executor sees them and they survive the loss of any one
    machine. Only a local-mode session without a checkpoint folder gets a fresh
    one, since there the driver's disk is the whole cluster.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        defined = context._jsc.sc().getCheckpointDir()
        path = defined.get() if defined.isDefined() else None
    if not path:
        if not context.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for side outputs")
        path = tempfile.mkdtemp(prefix="labelscope-")
    if not context._jsc.sc().getCheckpointDir().isDefined():
        context.setCheckpointDir(path)
    return path.rstrip("/")


def output_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """Folder for one run's side outputs of ``job``.

    With ``out_dir`` given it is used as is; otherwise each run gets a new
    folder under the shared folder, so reruns never overwrite each other.
    """
    if out_dir:
        return out_dir.rstrip("/")
    return f"{shared_dir(spark)}/labelscope/{job}/{uuid.uuid4().hex}"
