"""File system operations that Spark's readers and writers do not provide."""

import re

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop file system. Its methods never overwrite or delete files."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._paths_of = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        self._as_text = getattr(
            spark._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._file_system = self._new_path(self.root).getFileSystem(hadoop_conf)

    def _path(self, name: str):
        return self._new_path(f"{self.root}/{name}")

    def names(self, subdir: str) -> list[str]:
        """Return the sorted, non-hidden names in a subdirectory, or [] if it does not exist."""
        path = self._path(subdir)
        if not self._file_system.exists(path):
            return []
        # Fetching "{path,path,...}" as one string saves several JVM calls per entry.
        listing = self._as_text(self._paths_of(self._file_system.listStatus(path)))
        names = re.findall(f"/{re.escape(subdir)}/([^/,]+)[,}}]", listing)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make(self, subdir: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._file_system.mkdirs(self._path(subdir))

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._file_system.open(self._path(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file."""
        stream = self._file_system.create(self._path(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory, raising ``FileExistsError`` if the target exists."""
        source = self._path(name)
        target = self._path(new_name)
        if self._file_system.exists(target) or not self._file_system.rename(
            source, target
        ):
            raise FileExistsError(f"{self.root}/{new_name}")
