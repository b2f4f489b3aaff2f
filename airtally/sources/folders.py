"""Directory helpers built on the Hadoop FileSystem API."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on a local file system, distributed file system or object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._path)

    def move_files_to(self, target: "Folder") -> None:
        """Recursively move data files to ``target``, preserving their relative paths."""
        pending_dirs = [(self._path, target._path)]
        while pending_dirs:
            source_dir, target_dir = pending_dirs.pop()
            self._system.mkdirs(target_dir)
            for file_status in self._system.listStatus(source_dir):
                source_path = file_status.getPath()
                target_path = target_dir.suffix(f"/{source_path.getName()}")
                if file_status.isDirectory():
                    pending_dirs.append((source_path, target_path))
                elif source_path.getName() != "_SUCCESS" and not self._system.rename(
                    source_path, target_path
                ):
                    raise OSError(f"could not move {source_path} to {target_path}")


class TemporaryFolder(Folder):
    """A context manager that creates a temporary directory on entry and deletes it on exit."""

    def __init__(
        self, spark: SparkSession, parent_dir: str, prefix: str = "run"
    ) -> None:
        super().__init__(spark, f"{parent_dir}/{prefix}-{uuid4().hex}")

    def __enter__(self) -> "TemporaryFolder":
        self._system.mkdirs(self._path)
        return self

    def __exit__(self, *error: object) -> None:
        self._system.delete(self._path, True)
