"""File-system helpers on top of the cluster's Hadoop file system.

Outputs are never written with ``mode("overwrite")`` onto a caller's path,
because that deletes whatever was there.  Instead a job writes a fresh
folder and, where a stable name is needed, renames the finished folder into
place.  A folder is complete when Spark's commit protocol has left its
``_SUCCESS`` marker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SUCCESS = "_SUCCESS"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p)) and fs.getFileStatus(p).isDirectory()


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished Spark write."""
    return exists(spark, f"{path.rstrip('/')}/{SUCCESS}")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(
        s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()
    )


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Atomically move a finished folder into place (atomic on HDFS and
    local file systems).  Fails if ``dst`` already exists."""
    fs, s = _fs_path(spark, src)
    _, d = _fs_path(spark, dst)
    if fs.exists(d):
        return False
    fs.mkdirs(d.getParent())
    return bool(fs.rename(s, d))


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this process created in the current run."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def latest_complete(spark: SparkSession, path: str) -> str | None:
    """Newest complete run folder under ``path`` (run ids sort by time)."""
    for name in reversed(list_dirs(spark, path)):
        candidate = f"{path.rstrip('/')}/{name}"
        if is_complete(spark, candidate):
            return candidate
    return None


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder and return the table read back from it.

    Reading back cuts the lineage: later consumers (and the caller's
    ``collect``) scan the written files instead of recomputing the plan.
    """
    spark = df.sparkSession
    if exists(spark, path):
        raise FileExistsError(f"refusing to write into existing {path}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fingerprint(spark: SparkSession, path: str) -> str:
    """Identity of the files under ``path`` (names, sizes, modification
    times): changes whenever the data does."""
    import hashlib

    fs, p = _fs_path(spark, path)
    h = hashlib.sha1(path.encode())
    if fs.exists(p):
        files = fs.listFiles(p, True)
        entries = []
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath()}|{st.getLen()}|{st.getModificationTime()}")
        for e in sorted(entries):
            h.update(e.encode())
    return h.hexdigest()[:16]


def size_of(spark: SparkSession, path: str) -> int:
    """Total bytes of the files under ``path`` (0 if it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return 0
    return int(fs.getContentSummary(p).getLength())
