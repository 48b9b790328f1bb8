"""Operations on small files and directories in any file system available through the cluster's Hadoop configuration.

Output is written to a hidden staging path and committed by renaming it. Only ``scratch_folder`` deletes data, and
only the directory it created.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from yescast.runtime import unique_shared_path, unique_name


@dataclass(frozen=True)
class SharedPath:
    """A path or URI with file system operations that Spark's readers and writers do not provide."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def parent(self) -> SharedPath:
        return SharedPath(self.spark, self._resolve()[1].getParent().toString())

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def mounted(self) -> str | None:
        """Return the local file system path, or None for HDFS and object store paths."""
        uri = self._resolve()[1].toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def names(self) -> list[str]:
        """Return the directory's non-hidden entries sorted by name, or an empty list if it does not exist."""
        return [name for name in self.all_names() if not name.startswith(("_", "."))]

    def all_names(self) -> list[str]:
        """Like ``names``, but include the hidden entries Spark's readers ignore. Fetches all entries in one call."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        apache = self.spark._jvm.org.apache
        listing = apache.commons.lang3.ArrayUtils.toString(
            apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(path))
        )
        # The format is {dir/name,dir/name}. Names cannot contain slashes, so splitting on the directory is safe.
        return sorted(f",{listing[1:-1]}".split(f",{path.toString().rstrip('/')}/")[1:])

    def size(self) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def modified_at(self) -> float:
        """Return the file's modification time in seconds since the epoch."""
        fs, path = self._resolve()
        return fs.getFileStatus(path).getModificationTime() / 1000

    def touch(self) -> None:
        """Create or overwrite an empty marker file; object stores have no other way to update a modification time."""
        fs, path = self._resolve()
        fs.create(path).close()

    def make_folder(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def read_bytes(self) -> bytes:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Write a new file; raise ``FileExistsError`` if the path already exists."""
        fs, path = self._resolve()
        try:
            stream = fs.create(path, False)
        except Py4JJavaError as error:
            if fs.exists(path):
                raise FileExistsError(self.uri) from error
            raise
        try:
            stream.write(content)
        finally:
            stream.close()

    def update(self, content: bytes) -> None:
        """Atomically replace the file's content so that readers never see a partial write."""
        staging_path = self._draft()
        staging_path.create(content)
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        fs, path = self._resolve()
        options = self.spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
        file_context.rename(hadoop.Path(staging_path.uri), path, options)

    def move_to(self, target: SharedPath) -> None:
        """Rename this path to ``target``, which must not already exist."""
        fs, path = self._resolve()
        if target.exists():
            raise FileExistsError(target.uri)
        if not fs.rename(path, target._resolve()[1]):
            raise OSError(f"Could not rename {self.uri} to {target.uri}")

    @contextmanager
    def written_whole(self) -> Iterator[str]:
        """Yield a hidden staging directory path and rename it to this path only if the block succeeds."""
        if self.exists():
            raise FileExistsError(self.uri)
        staging_path = self._draft()
        yield staging_path.uri
        staging_path.move_to(self)

    def _draft(self) -> SharedPath:
        return self.parent() / unique_name("_draft")

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.uri)
        fs = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return fs, fs.makeQualified(path)


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary directory under the shared directory and delete it on exit."""
    temp_dir = SharedPath(spark, unique_shared_path(spark, purpose))
    temp_dir.make_folder()
    try:
        yield temp_dir.uri
    finally:
        fs, path = temp_dir._resolve()
        fs.delete(path, True)
