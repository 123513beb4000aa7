"""Where jobs keep their warehouses and scratch state.

Everything that must outlive a task lives under the shared folder the cluster
names in ``spark.checkpoint.dir``. Only a local session without that setting gets
a fresh temporary folder of its own (and records it as its checkpoint folder).
"""

from __future__ import annotations

import hashlib
import json
import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's shared folder for durable job state."""
    conf = spark.sparkContext.getConf()
    configured = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


# Bumped whenever the stored layout or the refresh rules change, so that a job
# never resumes from a warehouse written under other rules.
LAYOUT_VERSION = 7


def landed_files(spark: SparkSession, source_dir: str) -> dict[str, str]:
    """Size and time of every data file below a landing folder, by its path within it."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(source_dir)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return {}
    top, found = fs.makeQualified(fs.resolvePath(root)).toUri().getPath(), {}
    files = fs.listFiles(fs.resolvePath(root), True)
    while files.hasNext():
        status = files.next()
        if not status.getPath().getName().startswith(("_", ".")):  # markers and checksums, as for Spark's readers
            found[status.getPath().toUri().getPath().removeprefix(top)] = f"{status.getLen()}:{status.getModificationTime()}"
    return found


def _known_files(spark: SparkSession, folder: str) -> list[dict[str, str]]:
    """The file lists that earlier jobs left in ``folder``, each a generation of the warehouse."""
    fs, path = _path(spark, folder)
    if not fs.exists(path):
        return []
    io, found = spark.sparkContext._jvm.org.apache.commons.io.IOUtils, {}
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.endswith(".json") and not name.startswith("."):
            stream = fs.open(status.getPath())
            try:
                generation, version = map(int, name.removesuffix(".json").split("-"))
                found.setdefault(generation, {})[version] = json.loads(io.toString(stream, "UTF-8"))
            finally:
                stream.close()
    return [versions[max(versions)] | {"": str(max(versions))} for _, versions in sorted(found.items())]


def _path(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def warehouse_location(spark: SparkSession, source_dir: str, variant: str) -> tuple[str, str]:
    """Where the warehouse of a landing folder and one kind of load is kept, and a digest of the folder's files.

    New files continue the warehouse. If a file that it was loaded from has changed or is gone,
    a new one is started beside it.
    """
    place = source_dir if "://" in source_dir else os.path.abspath(source_dir.removeprefix("file:"))
    key = hashlib.sha1(f"{place.rstrip('/')}|{LAYOUT_VERSION}".encode()).hexdigest()[:16]
    base = f"{shared_folder(spark)}/starspark/{variant}-{key}"
    files = landed_files(spark, source_dir)
    generations = _known_files(spark, f"{base}/sources")
    version, current = -1, len(generations)
    if generations:
        known = dict(generations[-1])
        last = int(known.pop(""))
        if all(files.get(name) == state for name, state in known.items()):
            version, current = last, len(generations) - 1
    if version < 0 or len(known) < len(files):
        fs, final = _path(spark, f"{base}/sources/{current}-{version + 1}.json")
        _, hidden = _path(spark, f"{base}/sources/.{uuid.uuid4().hex}.tmp")
        stream = fs.create(hidden, False)
        try:
            stream.write(bytearray(json.dumps(files).encode()))
        finally:
            stream.close()
        if not fs.rename(hidden, final):  # another job has written the same list
            fs.delete(hidden, False)
    return f"{base}/{current}", hashlib.sha1(json.dumps(files, sort_keys=True).encode()).hexdigest()


def warehouse_root(spark: SparkSession, source_dir: str, variant: str) -> str:
    """The folder of :func:`warehouse_location`."""
    return warehouse_location(spark, source_dir, variant)[0]
