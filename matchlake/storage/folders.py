"""File lookups, renames and small-file I/O through the same Hadoop file systems that Spark uses."""

import os
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, closing, contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from matchlake.errors import MissingSourceError
from matchlake.session import session_options, task_count


class Folder:
    """A directory on any file system configured for the session. File names are relative to this directory.

    `mount` is the local path if the directory is on a mounted disk. It is used to bypass Hadoop, which would spawn
    a process for every file it creates there.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path_type = self._hadoop.Path
        hadoop_path = self._path_type(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._files.makeQualified(hadoop_path)
        self.uri: str = self._root.toString()
        self.mount = (
            self.uri.removeprefix("file:") if self.uri.startswith("file:") else None
        )

    def exists(self, name: str = ".") -> bool:
        """Return whether the file or directory exists."""
        return (
            Path(self.mount, name).exists()
            if self.mount
            else self._files.exists(self._child(name))
        )

    def is_file(self, name: str = ".") -> bool:
        """Return whether `name` is a file rather than a directory."""
        return self._files.isFile(self._child(name))

    def written_at(self, name: str) -> int:
        """Return a file's modification time in epoch milliseconds."""
        return self._files.getFileStatus(self._child(name)).getModificationTime()

    def create(self, name: str = ".") -> None:
        """Create a directory if it does not exist."""
        self._files.mkdirs(self._child(name))

    def glob(self, pattern: str) -> list[str]:
        """List relative paths matching `pattern`, including the hidden and empty files that Spark skips."""
        statuses = self._files.globStatus(
            self._path_type(f"{_escape_glob(self.uri)}/{pattern}")
        )
        paths = self._hadoop.FileUtil.stat2Paths(statuses)
        # Fetch all paths in a single Py4J call, serialized as "{path,path}".
        serialized_paths = getattr(
            self._spark._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        return f",{serialized_paths[1:-1]}".split(f",{self.uri.rstrip('/')}/")[1:]

    def listing_options(self) -> AbstractContextManager:
        """Temporarily configure partition discovery to use one task per core instead of one per small directory."""
        options = {
            "parallelism": task_count(self._spark),
            "threshold": 10_000 if self.mount else 32,
        }
        prefix = "spark.sql.sources.parallelPartitionDiscovery"
        return session_options(
            self._spark,
            {f"{prefix}.{name}": str(value) for name, value in options.items()},
        )

    def load(self, reader: DataFrameReader, names: Sequence[str]) -> DataFrame:
        """Load only the given files with `reader`. Raises `MissingSourceError` if any file is missing."""
        try:
            with self.listing_options():
                return reader.load(
                    [_escape_glob(f"{self.uri}/{name}") for name in names]
                )
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                raise MissingSourceError(
                    f"No file at {error.getMessageParameters()['path']}"
                ) from error
            raise

    def read_bytes(self, name: str) -> bytes:
        """Read a small file into memory."""
        with closing(self._files.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes())

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a text file. Raises `FileExistsError` if the path already exists."""
        temp_name = self._draft_beside(name, text.encode())
        target = self._child(name)
        if self._files.exists(target) or not self._files.rename(
            self._child(temp_name), target
        ):
            raise FileExistsError(f"{self.uri}/{name}")

    def put(self, name: str, content: bytes) -> None:
        """Atomically write a small file, overwriting any existing file."""
        if self.mount:
            write_file_atomically(Path(self.mount, name), content)
        else:
            self.publish(self._draft_beside(name, content), name)

    def publish(self, temp_name: str, name: str) -> None:
        """Atomically rename a temporary file to its final name, overwriting any existing file."""
        if self.mount:
            Path(self.mount, name).parent.mkdir(parents=True, exist_ok=True)
            os.replace(Path(self.mount, temp_name), Path(self.mount, name))
            return
        source = self._child(temp_name)
        target = self._child(name)
        if self._files.exists(target):
            rename_enum = getattr(self._hadoop, "Options$Rename")
            rename_options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
            rename_options[0] = rename_enum.OVERWRITE
            context = self._hadoop.FileContext.getFileContext(
                self._files.getUri(), self._files.getConf()
            )
            context.rename(source, target, rename_options)
        elif not (
            self._files.mkdirs(target.getParent())
            and self._files.rename(source, target)
        ):
            raise OSError(f"Could not write {self.uri}/{name}")

    @contextmanager
    def drafts(self) -> Iterator[str]:
        """Create a staging subdirectory for unpublished files, yield its name, and delete it on exit."""
        staging_dir = f"_drafts-{uuid.uuid4().hex}"
        self.create(staging_dir)
        try:
            yield staging_dir
        finally:
            self._files.delete(self._child(staging_dir), True)

    def _draft_beside(self, name: str, content: bytes) -> str:
        temp_name = f"{name.rpartition('/')[0] or '.'}/.{uuid.uuid4().hex}.draft"
        with closing(self._files.create(self._child(temp_name), False)) as stream:
            stream.write(content)
        return temp_name

    def _child(self, name: str):
        return self._path_type(f"{self.uri}/{name}")


def write_file_atomically(path: Path, content: bytes) -> None:
    """Atomically write a file on a mounted disk, overwriting any existing file."""
    with replacing(path) as file:
        file.write(content)


@contextmanager
def replacing(path: str | Path) -> Iterator[pa.NativeFile]:
    """Open a temporary file on a mounted disk that atomically replaces `path` if the block succeeds.

    Yields a native Arrow stream, so Parquet writers avoid calling back into Python for every page.
    """
    parent = os.path.dirname(path)
    # Check first: mkdir locks the enclosing directory, which all tasks share, even if the target already exists.
    if not os.path.isdir(parent):
        os.makedirs(parent, exist_ok=True)
    temp_path = f"{parent}/.{uuid.uuid4().hex}.draft"
    with pa.BufferedOutputStream(pa.OSFile(temp_path, "wb"), 1 << 16) as file:
        yield file
    os.replace(temp_path, path)


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"([][{}*?\\])", r"\\\1", path)
