"""Shared folders for intermediate tables, stream checkpoints and sinks.

Jobs never write to a machine-local temporary folder: they use the shared
folder the cluster names in ``spark.checkpoint.dir`` and give every run its
own sub-folder, so concurrent or repeated runs never see each other's files.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session."""
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach before running jobs that persist state"
        )
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the shared checkpoint folder."""
    return posixpath.join(checkpoint_root(spark), "canopy", f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and read it back.

    Cuts the lineage of an iterative or multiply-used plan; if an executor is
    lost afterwards, tasks re-read the written files instead of recomputing
    the whole plan.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


# ---- versioned folders ------------------------------------------------------
# A table that is replaced as a whole (a backfill, a merged history, a stream
# snapshot) is kept as numbered versions ``v=<n>-<unique>`` below one folder.
# A new version becomes visible only once its write job has committed (Spark
# writes ``_SUCCESS`` last), so readers always see one complete version, a
# failed write leaves the previous version in place, and nothing already
# written is ever overwritten. Only a run that wrote a version for itself
# alone removes it again.


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_fs(spark, path)
    return fs.exists(p)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create an empty folder, if it is not there, for a stream that starts before its first file."""
    fs, p = _hadoop_fs(spark, path)
    fs.mkdirs(p)


def committed_versions(spark: SparkSession, base: str) -> list[int]:
    fs, p = _hadoop_fs(spark, base)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            marker = status.getPath().suffix("/_SUCCESS")
            if fs.exists(marker):
                out.append((int(name[2:].split("-")[0]), name))
    return [n for _, n in sorted(out)]


def version_number(name: str) -> int:
    return int(name[2:].split("-")[0])


def write_version(df: DataFrame, base: str, number: int | None = None) -> str:
    """Write ``df`` as a new version folder below ``base``; returns its path.

    The folder is ``v=<number>-<unique>``, so a retried write never touches
    an earlier attempt; by default the number is one above the latest
    committed version.
    """
    if number is None:
        versions = committed_versions(df.sparkSession, base)
        number = version_number(versions[-1]) + 1 if versions else 0
    path = posixpath.join(base, f"v={number}-{uuid.uuid4().hex[:8]}")
    df.write.mode("errorifexists").parquet(path)
    return path


def read_latest(spark: SparkSession, base: str, below: int | None = None) -> DataFrame | None:
    """The committed version with the highest number, or the highest ``below`` one (attempts of one number are equal)."""
    versions = [v for v in committed_versions(spark, base) if below is None or version_number(v) < below]
    if not versions:
        return None
    return spark.read.parquet(posixpath.join(base, versions[-1]))


def all_versions(spark: SparkSession, base: str) -> list[str]:
    """The folders of all committed versions, one for each number."""
    return [posixpath.join(base, v) for v in {version_number(v): v for v in committed_versions(spark, base)}.values()]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder; only for one that the caller has written in the same run."""
    fs, p = _hadoop_fs(spark, path)
    fs.delete(p, True)


# ---- code on executors -------------------------------------------------------

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application.

    Jobs that run Python in tasks (vectorised UDFs, ``mapInPandas``) refer to
    functions of this package. The package is zipped in memory, written to
    the shared checkpoint folder and distributed with ``addPyFile``, Spark's
    own mechanism for shipping Python code to executors.
    """
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    target = posixpath.join(new_run_dir(spark, "package"), "canopy.zip")
    fs, path = _hadoop_fs(spark, target)
    out = fs.create(path)
    try:
        out.write(bytearray(buf.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
