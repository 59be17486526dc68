"""Shared cluster storage, durable intermediate results and Hadoop file system helpers."""

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager, suppress
from functools import cache

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from wickline.session import is_local, overridden

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# These write options add a per-process file prefix, so a process knows which files it may delete.
_PROCESS_FILE_PREFIX = f"part-{uuid.uuid4().hex}"
FILE_PREFIX_OPTIONS = {"mapreduce.output.basename": _PROCESS_FILE_PREFIX}

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the application's checkpoint directory on durable storage shared by all executors."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that the cluster shares"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="wickline-"))
    return sc.getCheckpointDir()


def new_workspace_path(spark: SparkSession, label: str) -> str:
    """Return a unique path for a job that has no configured location.

    The path is outside the per-application directories, so it survives cleanup of intermediates.
    """
    return f"{get_shared_folder(spark).rpartition('/')[0]}/results/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage, so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, parent: str | None = None) -> DataFrame:
    """Like `materialize`, but use Parquet for compression, size statistics and column pruning.

    Upstream shuffle files are cleaned up as soon as the table is written. Unless a `parent`
    directory is given, the table is deleted at process exit.
    """
    spark = rows.sparkSession
    path = f"{parent or _get_app_temp_folder(spark)}/table-{uuid.uuid4().hex}"
    with overridden(spark, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a version of `stored` whose tables are deleted when the context exits."""
    folder = ScratchFolder(spark, get_shared_folder(spark))
    try:
        yield lambda rows: stored(rows, folder.path)
    finally:
        folder.remove()


@cache
def _get_app_temp_folder(spark: SparkSession) -> str:
    folder = ScratchFolder(spark, get_shared_folder(spark))

    @atexit.register
    def cleanup() -> None:
        with suppress(Py4JError, ConnectionError):
            folder.remove()

    return folder.path


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse within the context. Lost blocks are recomputed from lineage."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class Folder:
    """A path on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    def uri(self) -> str:
        """Return the fully qualified URI, with the scheme and authority non-Spark tools need."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def children(self) -> list["Folder"]:
        names = sorted(status.getPath().getName() for status in self._statuses())
        return [self / name for name in names]

    def file_sizes(self) -> list[int]:
        return [status.getLen() for status in self._statuses()]

    def any_data_file(self) -> "Folder | None":
        """Return this path if it is a file, otherwise any non-hidden file under it, or None."""
        if not self.exists():
            return None
        if self.is_file():
            return self
        listing = self._files.listStatusIterator(self._path)
        while listing.hasNext():
            name = listing.next().getPath().getName()
            if not name.startswith((".", "_")) and (
                data_file := (self / name).any_data_file()
            ):
                return data_file
        return None

    def parquet_columns(self) -> list[str]:
        """Read the column names from a Parquet file's footer without running a Spark job."""
        parquet = self.spark._jvm.org.apache.parquet.hadoop
        input_file = parquet.util.HadoopInputFile.fromPath(
            self._path, self._files.getConf()
        )
        with closing(parquet.ParquetFileReader.open(input_file)) as reader:
            return [
                field.getName()
                for field in reader.getFileMetaData().getSchema().getFields()
            ]

    def has_child(self, prefix: str) -> bool:
        """Return whether any child's name starts with `prefix`, stopping at the first match."""
        if not self.exists():
            return False
        listing = self._files.listStatusIterator(self._path)
        while listing.hasNext():
            if listing.next().getPath().getName().startswith(prefix):
                return True
        return False

    def mark(self, marker: str) -> None:
        """Create an empty marker file in this directory."""
        self._files.create((self / marker)._path).close()

    def is_marked(self, marker: str) -> bool:
        return (self / marker).exists()

    def move_to(self, target: "Folder") -> None:
        """Rename this directory to `target`, which must not exist."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")
        self.path, self._path = target.path, target._path

    def supersede(self, target: "Folder", archive: str) -> None:
        """Replace `target`, a flat directory with a single writer, with this directory.

        The old files are deleted only if this process wrote all of them using
        `FILE_PREFIX_OPTIONS`. Otherwise they are retained under `archive`.
        """
        if not target.exists():
            self.move_to(target)
            return
        names = [file.name for file in target.children() if file.name != "_SUCCESS"]
        owns_all_files = bool(names) and all(
            name.startswith(_PROCESS_FILE_PREFIX) for name in names
        )
        backup_dir = ScratchFolder(self.spark, archive)
        Folder(self.spark, target.path).move_to(backup_dir / target.name)
        self.move_to(target)
        if owns_all_files:
            backup_dir.remove()

    def _statuses(self) -> list:
        return list(self._files.listStatus(self._path)) if self.exists() else []


class ScratchFolder(Folder):
    """A directory with a unique random name. The only kind of `Folder` that can be deleted."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._files.delete(self._path, True)
