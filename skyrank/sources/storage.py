"""Where jobs write, and how a stage output is committed.

Outputs live under a shared work folder.  By default that is a folder named
``skyrank`` inside the cluster's checkpoint folder (``spark.checkpoint.dir``),
which every executor can reach.  A session without a checkpoint folder gets one
only when it runs in local mode; on a cluster the setting is required.

Stage outputs are *versioned*: each write goes to a fresh ``v<N>`` folder and
counts as finished only once Spark's committer has written ``_SUCCESS`` there.
A crashed write leaves a folder without ``_SUCCESS`` that readers ignore and the
next run never reuses, so nothing ever has to be deleted and a partial output is
never taken for a finished one.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SUCCESS = "_SUCCESS"


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _jvm_fs(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _jvm_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; set a private one only in local mode."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir()
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="skyrank-ckpt-"))
    return spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared work root (``skyrank.work.dir`` or the checkpoint folder)."""
    root = spark.conf.get("skyrank.work.dir", None) or f"{checkpoint_dir(spark).rstrip('/')}/skyrank"
    return "/".join([root.rstrip("/"), *[p.strip("/") for p in parts if p]])


def new_run_dir(spark: SparkSession, *parts: str) -> str:
    """A folder no earlier run has used."""
    return work_dir(spark, *parts, f"run-{uuid.uuid4().hex[:12]}")


def committed_version(spark: SparkSession, stage_dir: str) -> str | None:
    """Path of the newest committed ``v<N>`` output of a stage, or None."""
    versions = sorted(
        (int(name[1:]) for name in list_dirs(spark, stage_dir) if name[:1] == "v" and name[1:].isdigit()),
        reverse=True,
    )
    for n in versions:
        path = f"{stage_dir.rstrip('/')}/v{n}"
        if exists(spark, f"{path}/{SUCCESS}"):
            return path
    return None


def input_tag(spark: SparkSession, paths: list[str]) -> str:
    """A short tag that changes when a file below one of the folders is replaced, added or removed."""
    seen = []
    for path in paths:
        fs, jpath = _jvm_fs(spark, path)
        files = fs.listFiles(jpath, True)
        while files.hasNext():
            f = files.next()
            seen.append(f"{f.getPath().getName()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.md5("\n".join(sorted(seen)).encode()).hexdigest()[:12]


def next_version(spark: SparkSession, stage_dir: str) -> str:
    used = [int(name[1:]) for name in list_dirs(spark, stage_dir) if name[:1] == "v" and name[1:].isdigit()]
    return f"{stage_dir.rstrip('/')}/v{max(used, default=0) + 1}"


def checkpoint(df: DataFrame, eager: bool = True) -> DataFrame:
    """Cut lineage into the shared checkpoint folder (survives executor loss)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=eager)


# largest number of rows a lookup table may have to be broadcast to every task
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> tuple[DataFrame, bool]:
    """A lookup table ready to join: broadcast when its measured size allows, else left to a shuffle join.

    The table (usually a small aggregate of a large one) is checkpointed
    first, so counting it and joining it read the stored result instead of
    aggregating the large table twice.  Returns the table and whether it is
    broadcast.  Beyond the bound the caller's join shuffles, and adaptive
    execution splits skewed partitions.
    """
    stored = checkpoint(df)
    if stored.count() <= max_rows:
        return F.broadcast(stored), True
    return stored, False
