"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._path_type = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_type(path)
        self._fs = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI of the directory."""
        return self._fs.makeQualified(self._path).toString()

    def size(self) -> int:
        """Return the total size of all files in bytes, including subdirectories."""
        return self._fs.getContentSummary(self._path).getLength()

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory called ``name`` exists."""
        return self._fs.exists(self._child(name))

    def has_folder(self, name: str) -> bool:
        """Return whether ``name`` is a subdirectory."""
        return self._fs.isDirectory(self._child(name))

    def matches(self, pattern: str) -> list[str]:
        """Return the names matching a glob pattern, in lexicographic order."""
        statuses = self._fs.globStatus(self._child(pattern))
        return [status.getPath().getName() for status in statuses or ()]

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, or ``None``."""
        statuses = self._fs.globStatus(self._child(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Atomically create a small text file by writing and renaming a temporary file."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(f"could not create {self._child(name).toString()}")

    def add_folder(self, name: str, staging_dir: str) -> None:
        """Move the fully written ``staging_dir`` to ``name``. Both must be on one filesystem."""
        if self.has(name) or not self._fs.rename(
            self._path_type(staging_dir), self._child(name)
        ):
            raise FileExistsError(f"could not create {self._child(name).toString()}")

    def change_suffixes(self, old_suffix: str, new_suffix: str) -> None:
        """Rename files ending in ``old_suffix`` to end in ``new_suffix``."""
        for status in self._fs.globStatus(self._child(f"*{old_suffix}")):
            name = status.getPath().getName().removesuffix(old_suffix) + new_suffix
            if self.has(name) or not self._fs.rename(
                status.getPath(), self._child(name)
            ):
                raise FileExistsError(
                    f"could not create {self._child(name).toString()}"
                )

    def _child(self, name: str):
        return self._path_type(self._path, name)


class NumberedTextStore:
    """A versioned log of small text entries, sharded by thousands to find the latest quickly."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._folder = Folder(spark, path)

    def add(self, version: int, text: str) -> None:
        """Write an entry atomically, raising ``FileExistsError`` if ``version`` already exists."""
        Folder(self._spark, f"{self._path}/{version // 1000:09}").add_text(
            f"{version:012}", text
        )

    def last(self) -> tuple[int, str]:
        """Return the highest version and its text, or ``(0, "")`` if the log is empty."""
        for shard in reversed(self._folder.matches("[0-9]*")):
            if name := self._folder.last_match(f"{shard}/[0-9]*"):
                return int(name), self._folder.read_text(f"{shard}/{name}")
        return 0, ""


class TemporaryFolder(Folder):
    """A uniquely named directory, deleted on context exit or when the Spark application ends."""

    def __init__(self, spark: SparkSession, parent_dir: str, prefix: str):
        self.path = f"{parent_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *_exc_info) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
