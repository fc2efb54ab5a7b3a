"""Where jobs put the folders they create: sinks, checkpoints and staging.

On a cluster the shared folder named by ``spark.checkpoint.dir`` is used, so
every executor and a restarted driver see the same files.  Only when the
session names none (a local run) does the library pick a temporary folder and
register it as the session's checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, creating one only if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not (spark.sparkContext.master == "local" or spark.sparkContext.master.startswith("local[")):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="clickflow-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def ensure_context_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: register the session's shared
    checkpoint folder with the Spark context when the context has none."""
    if not spark.sparkContext.getCheckpointDir():
        root = checkpoint_root(spark)
        # Finding the root may itself have registered a local fallback.
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the checkpoint root (not yet created)."""
    return f"{checkpoint_root(spark)}/clickflow/{label}-{uuid.uuid4().hex[:12]}"


def stored(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` written to a fresh folder and read back, so that later steps do not compute them again.

    Unlike a checkpoint the files are compressed, and what the tasks exchanged to make
    them is deleted at once instead of whenever the driver collects its garbage."""
    spark, folder = rows.sparkSession, new_folder(rows.sparkSession, label)
    before = spark.conf.get(_RELEASE_SHUFFLES)
    spark.conf.set(_RELEASE_SHUFFLES, "true")
    try:
        # The setting counts when a DataFrame is made, so the rows are selected anew.
        rows.select("*").write.parquet(folder)
    finally:
        spark.conf.set(_RELEASE_SHUFFLES, before)
    return spark.read.schema(rows.schema).parquet(folder)


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop FileSystem object and Path for ``path``, for metadata calls."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isFile())


def recorded(spark: SparkSession, path: str, make) -> str:
    """The text kept in the file ``path``: on the first call what ``make()``
    returns, on every later one, after a restart too, what was kept then."""
    fs, marker = hadoop_fs(spark, path)
    if fs.exists(marker):
        stream = fs.open(marker)
        try:
            jvm = spark.sparkContext._jvm
            return jvm.java.lang.String(stream.readAllBytes(), "UTF-8")
        finally:
            stream.close()
    text = make()
    out = fs.create(marker, False)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()
    return text


def newest_list(spark: SparkSession, folder: str) -> tuple[int, str | None]:
    """Number and text of the newest of the lists in ``folder``; 0 and None without any."""
    if not path_exists(spark, folder):
        return 0, None
    fs, jpath = hadoop_fs(spark, folder)
    names = [s.getPath().getName().removesuffix(".json") for s in fs.listStatus(jpath)]
    number = max((int(n) for n in names if n.isdigit()), default=0)
    return number, recorded(spark, f"{folder}/{number:08d}.json", str) if number else None


def add_list(spark: SparkSession, folder: str, number: int, text: str) -> None:
    """Add a list that all readers see from one moment on, when its file is renamed."""
    fs, target = hadoop_fs(spark, f"{folder}/{number:08d}.json")
    draft = f"{folder}/.{uuid.uuid4().hex}"
    recorded(spark, draft, lambda: text)
    if fs.exists(target) or not fs.rename(hadoop_fs(spark, draft)[1], target):
        raise RuntimeError(f"{target} exists: two merges ran at once")
