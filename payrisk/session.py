"""Session-level helpers shared by the jobs."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _session_folder(spark: SparkSession) -> str:
    """Spark's own checkpoint folder of this session, new for every session."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root and not sc.master.startswith("local"):
            raise RuntimeError(
                "no shared folder: set spark.checkpoint.dir (or call "
                "SparkContext.setCheckpointDir) to a folder every executor can reach"
            )
        sc.setCheckpointDir(root or tempfile.mkdtemp(prefix="payrisk-"))
    return sc.getCheckpointDir().rstrip("/")


def shared_root(spark: SparkSession) -> str:
    """Durable folder for job outputs, models and state.

    It is the folder configured in ``spark.checkpoint.dir`` (or given to
    ``SparkContext.setCheckpointDir``), not the folder that Spark adds below
    it for each session, so that a restarted job finds what an earlier
    session left. A cluster session without one is an error; a local-mode
    session, whose executors share the driver's disk, gets a new folder of its
    own under the system temporary folder.
    """
    return _session_folder(spark).rpartition("/")[0]


def written(df: DataFrame) -> DataFrame:
    """``df`` computed once and written as Parquet below the shared folder.

    The result reads those files: later uses neither recompute ``df`` nor
    carry its lineage, read only the columns they need, and survive a lost
    executor. The files go when the session ends.
    """
    spark = df.sparkSession
    path = f"{_session_folder(spark)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)


def fingerprint(*parts: str) -> str:
    """Short stable name for a set of input paths and parameters."""
    h = hashlib.sha1("\x1f".join(parts).encode("utf-8")).hexdigest()
    return h[:16]


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """Folder below the shared root owned by one job over one set of inputs."""
    return f"{shared_root(spark)}/payrisk/{job}/{fingerprint(*inputs)}"


def input_signature(spark: SparkSession, *paths: str) -> list[str]:
    """Path, size and modification time of each input, for naming stored results.

    A stored model or table named from this signature is reused only while
    its inputs are unchanged.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        summary = fs.getContentSummary(path)
        status = fs.getFileStatus(path)
        out.append(f"{p}|{summary.getLength()}|{summary.getFileCount()}|{status.getModificationTime()}")
    return out


def path_exists(spark: SparkSession, p: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(p)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
