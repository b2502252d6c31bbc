"""Lightweight file operations for any Hadoop file system (local, HDFS or an object store)."""

from __future__ import annotations

import json
import uuid
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Files:
    """Hadoop FileSystem wrapper using the session's config. Intended for metadata, not bulk data."""

    def __init__(self, spark: SparkSession) -> None:
        self._gateway = spark.sparkContext._gateway
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._hadoop.Path(path)
        fs = hadoop_path.getFileSystem(self._conf)
        # Skip checksum sidecar files, which would make an output unreadable after a manual edit.
        if fs.getUri().getScheme() == "file":
            fs = self._hadoop.FileSystem.getLocal(self._conf).getRawFileSystem()
        return fs, hadoop_path

    def exists(self, path: str) -> bool:
        """Check whether a file or directory exists."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def matches(self, pattern: str) -> bool:
        """Check whether any path matches a glob pattern."""
        fs, hadoop_path = self._locate(pattern)
        return bool(fs.globStatus(hadoop_path))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        fs, hadoop_path = self._locate(pattern)
        return sorted(
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
        )

    def make_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a temporary directory under `parent` that is deleted on application exit."""
        path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)
        hadoop_path.getFileSystem(self._conf).deleteOnExit(hadoop_path)
        return path

    def remove(self, path: str) -> None:
        """Recursively delete a directory. Only use this on directories the caller created."""
        fs, hadoop_path = self._locate(path)
        fs.delete(hadoop_path, True)

    def put_in_place(self, temp_path: str, target_path: str) -> None:
        """Rename a file written by the caller to its final path, overwriting any existing file."""
        (fs, source), (_, destination) = self._locate(temp_path), self._locate(
            target_path
        )
        if not fs.rename(source, destination):
            rename_options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
            rename_options[0] = self._hadoop.Options.Rename.OVERWRITE
            file_context = self._hadoop.FileContext.getFileContext(
                fs.getUri(), self._conf
            )
            file_context.rename(source, destination, rename_options)

    def read_json(self, path: str) -> Any:
        """Read and parse a small JSON file."""
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            raise FileNotFoundError(f"{path} is missing")
        stream = fs.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, path: str, content: Any) -> None:
        """Write a small JSON file, overwriting any existing file."""
        self.write_text(path, json.dumps(content, indent=1))

    def write_text(self, path: str, text: str) -> None:
        """Write a small UTF-8 text file, overwriting any existing file."""
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_json(self, path: str, content: Any) -> None:
        """Make a new JSON file appear whole or not at all; fail if it exists already."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        self.write_json(temp_path, content)
        fs, hadoop_path = self._locate(path)
        if fs.exists(hadoop_path) or not fs.rename(
            self._hadoop.Path(temp_path), hadoop_path
        ):
            raise FileExistsError(f"{path} was written by another run in the meantime")
