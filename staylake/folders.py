"""Hadoop FileSystem operations that Spark's readers and writers do not expose."""

import re
import uuid
from contextlib import closing

from py4j.java_collections import JavaArray
from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or the local disk, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._new_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._fs.makeQualified(hadoop_path)

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI."""
        return self._location.toUri().toString()

    @property
    def location(self) -> str:
        """The fully qualified path, without percent-encoding."""
        return self._location.toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._location)

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._fs.mkdirs(self._location)

    def names(self) -> list[str]:
        """Return the entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        paths = _get_java_class(
            self._spark, "org.apache.hadoop.fs.FileUtil"
        ).stat2Paths(self._fs.listStatus(self._location))
        return [uri.rpartition("/")[2] for uri in _fetch_uris(self._spark, paths)]

    def remove_child(self, name: str) -> None:
        """Recursively delete a subfolder that the caller has just created."""
        self._fs.delete(self._child(name), True)

    def _child(self, name: str) -> JavaObject:
        return self._new_path(self._location, name)


class VersionLog(Folder):
    """A commit log of write-once text entries, versioned from 1. The highest version is the current one."""

    _last_seen = 0

    def latest(self) -> str | None:
        """Return the latest version's content, listing the folder only if the cached version is unset or stale."""
        version = self._last_seen
        if not version or self._has(version + 1) or not self._has(version):
            version = self._last_seen = max(
                (int(name) for name in self.names() if name[0] != "_"), default=0
            )
        return self._text(version) if version else None

    def claim(self, version: int, content: str) -> bool:
        """Commit `content` as `version`. Return False if that version already holds different content.

        The content is written to a staging folder, which is renamed to the version. Unlike file creation, a rename is
        atomic on both HDFS and local disks. A writer that loses the race has its folder nested in the winner's and ignored.
        """
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        with closing(self._fs.create(self._child(f"{staging_dir}/note"))) as stream:
            stream.write(content.encode())
        self._fs.rename(self._child(staging_dir), self._child(str(version)))
        self._last_seen = version
        if self._text(version) == content:
            return True
        self.remove_child(f"{version}/{staging_dir}")
        return False

    def outdated(self) -> list[str]:
        """Return the names of all entries except the latest version."""
        names = self.names()
        self.latest()
        return [name for name in names if name != str(self._last_seen)]

    def _has(self, version: int) -> bool:
        return self._fs.exists(self._child(f"{version}/note"))

    def _text(self, version: int) -> str:
        with closing(self._fs.open(self._child(f"{version}/note"))) as stream:
            return stream.readAllBytes().decode()


def _get_java_class(spark: SparkSession, class_name: str) -> JavaClass:
    return getattr(spark._jvm, class_name)


def _fetch_uris(spark: SparkSession, paths: JavaArray) -> list[str]:
    """Fetch fully qualified paths as a single `{a,b}` string and split it, to avoid Py4J calls for each path."""
    joined_paths = _get_java_class(
        spark, "org.apache.commons.lang3.ArrayUtils"
    ).toString(paths)[1:-1]
    return re.split(r",(?=[\w+.-]+:/)", joined_paths) if joined_paths else []
