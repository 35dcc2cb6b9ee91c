"""Session helpers: table paths and a shared work folder for checkpoints and sinks."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` (one Parquet file or folder) under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def stream_glob(path: str) -> str:
    """Turn a path into a glob that matches only itself.

    The file stream source treats a plain path as the partition base path, which
    must be a folder; a glob path lifts that restriction so one Parquet file can
    be streamed as well as a folder of them.
    """
    path = path.rstrip("/")
    if any(ch in path for ch in "*?[{"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, sinks, saved models and lineage cuts all live under
    it, so they survive the loss of any executor. A folder set with
    ``SparkContext.setCheckpointDir`` is honoured too. When neither is set and
    Spark runs in local mode (tests, a laptop), a folder under the system
    temporary directory is used, the same one for every local session, so a
    model fitted once can be reused; on a cluster a missing setting is an error,
    because a machine-local folder would not be visible to the other executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            root = None
    if root:
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/").rsplit("/", 1)[0]
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = os.path.join(tempfile.gettempdir(), "quarry-checkpoints")
    os.makedirs(root, exist_ok=True)
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    root = checkpoint_root(spark)
    path = f"{root}/{job}-{uuid.uuid4().hex[:12]}"
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(target)
    return path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per application.

    Jobs that run Python on executors (``mapInPandas``, batch inference) pickle
    functions by reference to their module, so the workers need the package.
    In local mode it is zipped under the checkpoint root and added with
    ``addPyFile``.
    """
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    if not (sc.master or "").startswith("local"):
        # On a cluster the package is installed on the executors or passed with
        # --py-files, like any other library.
        _SHIPPED.add(app)
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = work_dir(spark, "pyfiles").removeprefix("file:")
    archive = os.path.join(target, "quarry.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(package_dir):
            if "__pycache__" in folder:
                continue
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any file system that Spark can reach."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def load_saved(spark: SparkSession, loader, path: str):
    """``loader(path)`` when something was saved there, else None; a damaged save is an error."""
    return loader(path) if path_exists(spark, path) else None


def stored(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` written to the new folder ``path`` and read from there, for jobs that pass over them many times."""
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def content_key(rows: DataFrame) -> str:
    """A short key made from the rows themselves, whatever their order, to name what was derived from them."""
    values = F.xxhash64(*(F.col(c) for c in rows.columns)).cast("decimal(38,0)")
    count, total = rows.agg(F.count(F.lit(1)), F.sum(values)).first()
    return f"{count}-{abs(int(total or 0)):x}"
