"""Directory listings and small metadata files on any Hadoop-compatible file system. Table data is handled elsewhere."""

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession

# Directories created by this application. The library never deletes any others.
_MADE: set[str] = set()


class UnreadableFileError(ValueError):
    """Raised when a requested file would be silently skipped by Spark's readers."""


@dataclass(frozen=True)
class DataFile:
    """A file's path, its URI as Spark reports it in `_metadata.file_path`, and its size in bytes."""

    path: str
    uri: str
    size: int


@dataclass(frozen=True)
class ManagedDirectory:
    """A directory that this application created and may therefore delete."""

    path: str
    remove: Callable[[], bool]


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip a file or directory with this name."""
    return name.startswith(("_", ".")) or name.endswith("._COPYING_")


class FileStore:
    """A Hadoop FileSystem wrapper that resolves names relative to `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self._jvm = spark._jvm
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._new_path = self._java("org.apache.hadoop.fs.Path")
        self._system = self._path().getFileSystem(self._settings)

    def _java(self, name: str):
        return getattr(self._jvm, name)

    def _path(self, name: str = ""):
        return self._new_path(f"{self.root}/{name}")

    def exists(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._system.exists(self._path(name))

    def names(self, directory: str = "") -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it doesn't exist."""
        path = self._path(directory)
        if not self._system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(path)
        )

    def data_files(self, name: str) -> list[DataFile]:
        """List the given file, or the non-hidden files directly in the given directory, sorted by name."""
        hadoop_path = self._path(name)
        if not self._system.exists(hadoop_path):
            raise FileNotFoundError(f"{self.root}/{name} does not exist")
        if is_hidden(name) and self._system.getFileStatus(hadoop_path).isFile():
            raise UnreadableFileError(
                f"{self.root}/{name} has the name of a hidden file, which Spark can't read"
            )
        files = []
        for status in self._system.listStatus(hadoop_path):
            path = status.getPath().toString()
            if status.isFile() and not is_hidden(path.rpartition("/")[2]):
                files.append(
                    DataFile(
                        path, self._new_path(path).toUri().toString(), status.getLen()
                    )
                )
        return sorted(files, key=lambda file: file.path)

    def total_bytes(self) -> int:
        """Return the total size in bytes of all files under the root."""
        return self._system.getContentSummary(self._path()).getLength()

    @cached_property
    def _line_tools(self) -> tuple:
        codec_factory = self._java(
            "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )(self._settings)
        return (
            codec_factory,
            self._java("org.apache.hadoop.util.LineReader"),
            self._java("org.apache.hadoop.io.Text"),
        )

    def first_line(self, file: DataFile) -> bytes:
        """Read a text file's first line without its terminator, decompressing the file as Spark would."""
        codec_factory, reader_cls, text_cls = self._line_tools
        path = self._new_path(file.path)
        codec = codec_factory.getCodec(path)
        stream = self._system.open(path)
        reader = reader_cls(codec.createInputStream(stream) if codec else stream)
        try:
            line = text_cls()
            reader.readLine(line)
            return bytes(line.copyBytes())
        finally:
            reader.close()

    def read_note(self, name: str) -> str | None:
        """Read a small text file, or return None if it doesn't exist."""
        path = self._path(name)
        if not self._system.exists(path):
            return None
        stream = self._system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_note(self, name: str, text: str) -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        stream = self._system.create(self._path(f"{name}.draft"))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(f"{name}.draft", name)

    def move(self, name: str, target: str) -> None:
        """Move a file or directory to an unused path. Entries moved out of a managed directory remain managed."""
        if not self._system.rename(self._path(name), self._path(target)):
            raise OSError(f"could not write {self.root}/{target}")
        if f"{self.root}/{name}".rpartition("/")[0] in _MADE:
            _MADE.add(f"{self.root}/{target}")

    def make_folder(self, name: str, temporary: bool = False) -> ManagedDirectory:
        """Create a managed directory, failing if it exists. If `temporary`, delete it when the application exits."""
        path = self._path(name)
        if self._system.exists(path):
            raise FileExistsError(f"{self.root}/{name}")
        self._system.mkdirs(path)
        _MADE.add(f"{self.root}/{name}")
        if temporary:
            self._system.deleteOnExit(path)
        return ManagedDirectory(f"{self.root}/{name}", lambda: self.retire(name))

    def retire(self, name: str) -> bool:
        """Delete a directory only if this application created it, and return whether it was deleted."""
        directory = f"{self.root}/{name}"
        if directory not in _MADE:
            return False
        _MADE.difference_update(
            [path for path in _MADE.copy() if f"{path}/".startswith(f"{directory}/")]
        )
        return self._system.delete(self._path(name), True)
