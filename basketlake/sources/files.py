"""Directory listing and small text file I/O on any file system that Spark supports."""

import json
import uuid
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession


class HadoopFiles:
    """Wrapper around the Hadoop FileSystem API for metadata operations. Never used to read or write table data."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def size(self, uri: str) -> int:
        """Return a file's size in bytes, given a percent-encoded URI as returned by ``DataFrame.inputFiles``."""
        fs, hadoop_path = self._locate(unquote(uri))
        return fs.getFileStatus(hadoop_path).getLen()

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, so that equivalent paths compare equal."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def folders(self, path: str) -> list[str]:
        """Return the sorted names of non-hidden directories directly under ``path``, or ``[]`` if it does not exist."""
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            return []
        names = (
            entry.getPath().getName()
            for entry in fs.listStatus(hadoop_path)
            if entry.isDirectory()
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def partition_values(self, path: str, column: str) -> list[str]:
        """Return the partition values parsed from the ``column=value`` directory names under ``path``."""
        return [
            name.partition("=")[2]
            for name in self.folders(path)
            if name.startswith(f"{column}=")
        ]

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target path must not already exist."""
        fs, target_path = self._locate(target)
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(self._path(source), target_path):
            raise OSError(f"could not move {source} to {target}")

    def write_text(self, path: str, text: str) -> None:
        """Create or overwrite a text file."""
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_json(self, path: str, value: Any) -> None:
        self.write_text(path, json.dumps(value, indent=2, default=str) + "\n")

    def read_json(self, path: str) -> Any:
        return json.loads(self.read_text(path))

    def commit_json(self, path: str, value: Any) -> None:
        """Atomically create a new JSON file, for use as a commit marker."""
        fs, hadoop_path = self._locate(path)
        if fs.exists(hadoop_path):
            raise FileExistsError(path)
        parent_dir, _, file_name = path.rpartition("/")
        temp_path = f"{parent_dir}/.{file_name}.{uuid.uuid4().hex}"
        self.write_json(temp_path, value)
        if not fs.rename(self._path(temp_path), hadoop_path):
            raise OSError(f"could not create {path}")
