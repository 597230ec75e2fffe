"""Hadoop FileSystem helpers that work on any storage backend Spark can access."""

import logging
import re
import uuid
from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

_MAX_CONCURRENT_FILES = 40
# Matches the entries that a completed or interrupted Spark write leaves in its output directory.
_OUTPUT_NAME_PATTERN = re.compile(
    r"part-[0-9]+-.*|_SUCCESS|_temporary|\.spark-staging-.*|\..*\.crc"
)


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that it resolves the same way on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def read_first_lines(
    spark: SparkSession, paths: Collection[str]
) -> dict[str, tuple[str, str]]:
    """Map paths to (URI, first line), reading concurrently and skipping empty or unreadable files.

    The URI format matches ``_metadata.file_path``. Any byte-order mark is preserved in the line.
    """
    hadoop = spark._jvm.org.apache.hadoop
    hadoop_conf = _get_hadoop_conf(spark)
    path_cls = hadoop.fs.Path
    text_cls = hadoop.io.Text
    reader_cls = hadoop.util.LineReader
    codec_factory = hadoop.io.compress.CompressionCodecFactory(hadoop_conf)

    def read_first_line(path: str) -> tuple[str, str] | None:
        hadoop_path, line = path_cls(path), text_cls()
        fs = hadoop_path.getFileSystem(hadoop_conf)
        codec = codec_factory.getCodec(hadoop_path)
        try:
            with closing(fs.open(hadoop_path)) as stream:
                decompressed_stream = (
                    stream if codec is None else codec.createInputStream(stream)
                )
                with closing(reader_cls(decompressed_stream, b"\n")) as reader:
                    bytes_read = reader.readLine(line)
        except Py4JJavaError as error:
            log.error("Could not read %s: %s", path, error.java_exception.getMessage())
            return None
        uri = path_cls(fs.makeQualified(hadoop_path).toString()).toUri().toString()
        text = line.copyBytes().decode(errors="replace").removesuffix("\r")
        return (uri, text) if bytes_read else None

    with ThreadPoolExecutor(_MAX_CONCURRENT_FILES) as pool:
        return {
            path: result
            for path, result in zip(paths, pool.map(read_first_line, paths))
            if result
        }


def escape_glob_path(uri: str) -> str:
    """Decode a URI and escape glob characters so that Spark reads it as a literal path."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", unquote(uri))


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if the destination contains anything other than previous Spark output.

    An overwrite clears the whole directory, so a mistyped path could otherwise delete unrelated data.
    """
    unexpected_names = [
        name
        for name in list_names(spark, path)
        if not _OUTPUT_NAME_PATTERN.fullmatch(name)
    ]
    if unexpected_names:
        raise FileExistsError(
            f"{path} holds {min(unexpected_names)}, which is no output to be replaced"
        )


def create_marker_file(spark: SparkSession, path: str) -> None:
    """Create a marker file. It is empty, so it cannot be partially written on any file system."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def move(spark: SparkSession, path: str, destination: str) -> None:
    """Move a file or directory within a file system. The destination must not already exist."""
    fs, source_path = _resolve_hadoop_path(spark, path)
    _, target_path = _resolve_hadoop_path(spark, destination)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not move {path} to {destination}")


class ManagedFolder:
    """A randomly named directory that the current run owns and can safely delete."""

    def __init__(self, spark: SparkSession, parent: str, until_exit: bool = False):
        self.path = f"{parent}/temporary_{uuid.uuid4().hex}"
        self._system, self._made = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._made)
        if until_exit:
            self._system.deleteOnExit(self._made)

    def remove(self) -> None:
        self._system.delete(self._made, True)


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a randomly named directory that is deleted when the application exits."""
    return ManagedFolder(spark, parent, until_exit=True).path


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(_get_hadoop_conf(spark)), hadoop_path


def _get_hadoop_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().newHadoopConf()
