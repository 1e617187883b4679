"""File-system helpers over the Hadoop FileSystem API of the running session.

They work on any store Spark can write to (local disk, HDFS, object stores),
because they go through the same Hadoop ``FileSystem`` the writers use.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly under ``path``."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isFile()]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def delete(spark: SparkSession, path: str) -> None:
    """Delete a folder this library wrote earlier in the same run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            root = None
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/") if root else None


def ensure_checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; in local mode one is created when none is set.

    On a cluster the folder must be configured (``spark.checkpoint.dir``),
    since a machine-local folder is not visible to other executors.
    """
    root = checkpoint_root(spark)
    if root:
        return root
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: the job needs a shared folder for its tables"
        )
    import tempfile

    root = tempfile.mkdtemp(prefix="trialstar-")
    spark.sparkContext.setCheckpointDir(root)
    return checkpoint_root(spark) or root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's tables under the shared checkpoint folder."""
    return f"{ensure_checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def size_bytes(spark: SparkSession, path: str) -> int:
    """Total bytes of the files under ``path`` (0 when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return 0
    return int(fs.getContentSummary(p).getLength())


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move a file this library wrote to ``dst``, creating the parent folder."""
    fs, p = _fs(spark, src)
    _, q = _fs(spark, dst)
    fs.mkdirs(q.getParent())
    if not fs.rename(p, q):
        raise OSError(f"cannot move {src} to {dst}")


def list_files_recursive(spark: SparkSession, path: str) -> list[str]:
    """Full paths of all files under ``path``."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    it = fs.listFiles(p, True)
    out = []
    while it.hasNext():
        out.append(it.next().getPath().toString())
    return out


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def glob_files(spark: SparkSession, pattern: str) -> list[tuple[str, str]]:
    """``(folder name, file name)`` of the files that match ``pattern`` (one listing call)."""
    fs, p = _fs(spark, pattern)
    found = fs.globStatus(p)
    if found is None:
        return []
    return [(st.getPath().getParent().getName(), st.getPath().getName()) for st in found]
