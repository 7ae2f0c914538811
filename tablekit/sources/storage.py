"""Where jobs write, and the file-system steps of staging and publishing.

Jobs write under the shared folder that the cluster names in
``spark.checkpoint.dir``; on a cluster that setting must point at storage
every executor can reach (HDFS, object store).  Only when it is unset and
Spark runs in local mode does :func:`shared_dir` make a private folder and
register it as the checkpoint folder.

Publishing uses Hadoop ``FileSystem`` calls on the driver: they touch
directory entries only, never rows.
"""

from __future__ import annotations

import gc
import hashlib
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"
# Runtime setting that remembers the private folder made in local mode.
_LOCAL = "tablekit.local.dir"


def shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured = spark.conf.get(_CONF, None) or sc.getConf().get(_CONF, None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    local = spark.conf.get(_LOCAL, None)
    if local:
        return local
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="tablekit-")
        sc.setCheckpointDir(f"{folder}/checkpoints")
        spark.conf.set(_LOCAL, folder)
        return folder
    raise RuntimeError(f"set {_CONF} to a folder shared by all executors")


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/tablekit/{job}/{uuid.uuid4().hex[:12]}"


def write_once(df: DataFrame, folder: str) -> DataFrame:
    """``df`` read back from the new ``folder``, for rows that several steps need.

    Spark knows the size of stored rows, so it copies them to the tasks of a
    join only while they are few.
    """
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def drop_old_shuffles(spark: SparkSession) -> None:
    """Lets Spark delete the shuffle files of finished queries.

    Spark does so when the driver collects garbage, which a driver with free
    memory does rarely; jobs of many queries would fill the disks until then.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    shared_dir(spark)


class Files:
    """Thin access to the Hadoop file system of a path."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.fs = self._path_cls(path).getFileSystem(conf)

    def p(self, path: str):
        return self._path_cls(path)

    def exists(self, path: str) -> bool:
        return bool(self.fs.exists(self.p(path)))

    def delete(self, path: str) -> None:
        if self.exists(path):
            self.fs.delete(self.p(path), True)

    def rename(self, src: str, dst: str) -> None:
        parent = self.p(dst).getParent()
        if parent is not None and not self.fs.exists(parent):
            self.fs.mkdirs(parent)
        if not self.fs.rename(self.p(src), self.p(dst)):
            raise OSError(f"rename {src} -> {dst} failed")

    def list_dirs(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return [
            s.getPath().getName()
            for s in self.fs.listStatus(self.p(path))
            if s.isDirectory()
        ]

    def list_files(self, path: str) -> list[tuple[str, int, int]]:
        """(path, length, modification time) of data files below ``path``."""
        out = []
        if not self.exists(path):
            return out
        it = self.fs.listFiles(self.p(path), True)
        while it.hasNext():
            s = it.next()
            name = s.getPath().getName()
            if name.startswith(("_", ".")):
                continue
            out.append((s.getPath().toString(), s.getLen(), s.getModificationTime()))
        return out

    def write_text(self, path: str, text: str) -> None:
        out = self.fs.create(self.p(path), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, path: str) -> str | None:
        if not self.exists(path):
            return None
        stream = self.fs.open(self.p(path))
        try:
            reader = self._jvm.java.io.BufferedReader(
                self._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()


def stored_layout(spark: SparkSession, name: str, source: str, build: Callable[[str], object]) -> str:
    """Folder of a copy of the table at ``source``, made by ``build(folder)``.

    A copy serves all later reads until a file of the source is added, removed
    or changed; then the next read builds a new one.  It takes its place only
    when complete.
    """
    fs = Files(spark, source)
    state = hashlib.sha256(repr(sorted(fs.list_files(source))).encode()).hexdigest()[:24]
    folder = f"{shared_dir(spark)}/tablekit/layouts/{name}/{state}"
    shared = Files(spark, folder)
    if not shared.exists(folder):
        made = job_dir(spark, name)
        build(made)
        if not shared.exists(folder):
            shared.rename(made, folder)
    return folder
