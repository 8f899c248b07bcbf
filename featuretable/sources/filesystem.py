"""File utilities built on the Hadoop FileSystem API, so that paths resolve the same way as they do in Spark."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession


def join_path(folder: str, *names: str) -> str:
    """Append path components to a folder path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def decoded_path(uri: str) -> str:
    """Normalize a file URI, in any of the formats Spark produces, to a percent-decoded path."""
    parts = urlsplit(uri)
    return f"{parts.scheme}://{parts.netloc}{unquote(parts.path)}"


def literal_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers match exactly this path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, including the scheme, that Spark resolves ``path`` to."""
    filesystem, hadoop_path = _locate(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    filesystem, hadoop_path = _locate(spark, path)
    return filesystem.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing folder."""
    filesystem, hadoop_path = _locate(spark, path)
    return (
        filesystem.exists(hadoop_path)
        and filesystem.getFileStatus(hadoop_path).isDirectory()
    )


def remove_at_exit(spark: SparkSession, folder: str) -> None:
    """Delete a scratch folder when the application exits. Only use this on a folder the application just created."""
    filesystem, hadoop_path = _locate(spark, folder)
    filesystem.deleteOnExit(hadoop_path)


@contextmanager
def scratch_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a randomly named temporary folder under ``parent``, and delete only that folder on exit."""
    folder = join_path(parent, f"run-{uuid.uuid4().hex}")
    filesystem, hadoop_path = _locate(spark, folder)
    filesystem.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        filesystem.delete(hadoop_path, True)


def move_file(spark: SparkSession, source: str, target: str) -> None:
    """Rename a fully written file to ``target``. On HDFS and POSIX file systems, overwriting is atomic."""
    (filesystem, source_path), (_, target_path) = _locate(spark, source), _locate(
        spark, target
    )
    hadoop_fs = spark._jvm.org.apache.hadoop.fs
    is_local = filesystem.getUri().getScheme() == "file"
    filesystem.mkdirs(target_path.getParent())
    if not is_local and filesystem.exists(target_path):
        options = spark.sparkContext._gateway.new_array(hadoop_fs.Options.Rename, 1)
        options[0] = hadoop_fs.Options.Rename.OVERWRITE
        hadoop_fs.FileContext.getFileContext(
            filesystem.getUri(), filesystem.getConf()
        ).rename(source_path, target_path, options)
        return
    # Spark may ship with Hive's local file system implementation, which unlike Hadoop's cannot overwrite on rename.
    rename_filesystem = (
        hadoop_fs.LocalFileSystem(filesystem.getRawFileSystem())
        if is_local
        else filesystem
    )
    # Hadoop also reports failure when there is just no checksum file to rename, so check whether the source remains.
    if not rename_filesystem.rename(source_path, target_path) and filesystem.exists(
        source_path
    ):
        raise OSError(f"Could not rename {source} to {target}.")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if the folder does not exist."""
    filesystem, hadoop_path = _locate(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, such as a config file."""
    filesystem, hadoop_path = _locate(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def read_first_line(spark: SparkSession, path: str) -> str:
    """Read the first line of a UTF-8 file of any size, without the line ending."""
    filesystem, hadoop_path = _locate(spark, path)
    hadoop = spark._jvm.org.apache.hadoop
    line = hadoop.io.Text()
    with closing(filesystem.open(hadoop_path)) as stream:
        hadoop.util.LineReader(stream).readLine(line)
    return line.toString()


def write_bytes(
    spark: SparkSession, path: str, content: bytes, rewrite: bool = False
) -> None:
    """Write a small file. Fails if the file already exists, unless ``rewrite`` is set."""
    filesystem, hadoop_path = _locate(spark, path)
    stream = filesystem.create(hadoop_path, rewrite)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, such as a report. Fails if the file already exists."""
    write_bytes(spark, path, text.encode("utf-8"))
