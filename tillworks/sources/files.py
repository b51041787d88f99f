"""File system helpers for publishing output to any storage that Spark supports."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

_COPY_BUFFER_SIZE = 1 << 20


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem for a location, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(location).getFileSystem(self._settings)

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def absolute(self, path: str) -> str:
        """Return the fully qualified form of ``path``."""
        return self._system.makeQualified(self._path(path)).toString()

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a directory, excluding hidden and marker files."""
        if not self.exists(folder):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def empty_files(self, folder: str) -> dict[str, int]:
        """Map the path of each zero-byte file in a directory to its modification time in milliseconds."""
        statuses = self._system.listStatus(self._path(folder))
        empty_statuses = (
            status for status in statuses if not status.getLen() and status.isFile()
        )
        return {
            status.getPath().toString(): status.getModificationTime()
            for status in empty_statuses
        }

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a small file atomically. Raise ``FileExistsError`` if it already exists."""
        with self._replacing(path) as stream:
            stream.write(content)
            if self.exists(path):
                raise FileExistsError(path)

    def join(
        self,
        path: str,
        part_paths: list[str],
        header: str = "",
        footer: str = "",
        skip: int = 0,
    ) -> None:
        """Overwrite ``path`` with ``header``, the concatenated part files and ``footer``.

        The first ``skip`` bytes of the concatenated parts are dropped.
        """
        copy_bytes = getattr(self._jvm, "org.apache.hadoop.io.IOUtils").copyBytes
        with self._replacing(path) as target:
            target.write(header.encode())
            for part_path in part_paths:
                with closing(self._system.open(self._path(part_path))) as source:
                    skip -= len(source.readNBytes(skip))
                    copy_bytes(source, target, _COPY_BUFFER_SIZE)
            target.write(footer.encode())

    def folder_until_exit(self, parent: str) -> str:
        """Create a temporary directory under ``parent`` that is deleted when the application exits."""
        temp_dir = f"{parent}/temporary-{uuid.uuid4().hex}"
        self._system.mkdirs(self._path(temp_dir))
        self._system.deleteOnExit(self._path(temp_dir))
        return temp_dir

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Yield a temporary directory under ``parent`` that is deleted when the context exits."""
        temp_dir = self.folder_until_exit(parent)
        try:
            yield temp_dir
        finally:
            self._system.delete(self._path(temp_dir), True)
            self._system.cancelDeleteOnExit(self._path(temp_dir))

    def parquet_columns(self, path: str) -> set[str]:
        """Return the column names from the footer of the first Parquet file found at or under ``path``."""
        statuses = self._system.listFiles(self._path(path), True)
        while statuses.hasNext():
            file_path = statuses.next().getPath()
            if (
                file_path.getName().endswith(".parquet")
                and "/_temporary/" not in file_path.toString()
            ):
                read_footer = getattr(
                    self._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
                ).readFooter
                schema = (
                    read_footer(self._settings, file_path).getFileMetaData().getSchema()
                )
                return {
                    schema.getFieldName(index)
                    for index in range(schema.getFieldCount())
                }
        return set()

    @contextmanager
    def _replacing(self, path: str) -> Iterator:
        """Yield an output stream to a hidden temporary file that replaces ``path`` on success."""
        target_path = self._path(path)
        temp_path = self._path(target_path.getParent(), f".draft-{uuid.uuid4().hex}")
        with closing(self._system.create(temp_path)) as stream:
            yield stream
        # A plain rename overwrites the target on POSIX systems; HDFS requires the OVERWRITE option.
        if not self._system.rename(temp_path, target_path):
            hadoop = self._jvm.org.apache.hadoop.fs
            options = hadoop.Options.Rename.values()
            options[0] = hadoop.Options.Rename.OVERWRITE
            hadoop.FileContext.getFileContext(
                self._system.getUri(), self._settings
            ).rename(temp_path, target_path, options[:1])
