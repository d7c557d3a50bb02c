"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

import bisect
import hashlib
import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_exists(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` unless ``path`` exists."""
    if not exists(spark, path):
        raise FileNotFoundError(f"Input not found: {path}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, independent of the working directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


@contextmanager
def scratch_below(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a unique temporary directory under ``parent`` and delete it on exit."""
    fs, hadoop_path = _get_filesystem_and_path(
        spark, f"{parent}/scratch-{uuid.uuid4().hex}"
    )
    fs.mkdirs(hadoop_path)
    try:
        yield hadoop_path.toString()
    finally:
        fs.delete(hadoop_path, True)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_input_version(spark: SparkSession, path: str) -> str:
    """Return a short fingerprint of the input's path, modification time and size."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    metadata = f"{status.getPath().toString()} {status.getModificationTime()} {size(spark, path)}"
    return hashlib.sha256(metadata.encode()).hexdigest()[:16]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, raising ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"Another writer has already created {path}")


class VersionedDocument:
    """A small JSON document stored in ``folder`` as one file per version, numbered from 1."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def latest(self) -> int:
        """Return the latest version number, or 0 if there is none.

        Versions are contiguous, so an exponential search needs only a few existence checks.
        """

        def is_missing(version: int) -> bool:
            return not exists(self._spark, self._path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect.bisect_left(range(1, upper_bound), True, key=is_missing)

    def read(self, version: int) -> dict:
        """Read the given ``version`` of the document."""
        return json.loads(read_text(self._spark, self._path(version)))

    def publish(self, version: int, document: dict) -> None:
        """Write ``document`` as ``version``, raising ``FileExistsError`` if that version exists."""
        publish_text(self._spark, self._path(version), json.dumps(document))

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:06d}.json"
