"""Small file-system helpers over Hadoop's FileSystem API.

Only metadata and the small files that name a folder's current version pass
here; data always moves through Spark jobs, and the library deletes nothing itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _path(spark: SparkSession, path: str):
    return _jvm(spark).org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return _path(spark, path).getFileSystem(conf)


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified URI string of ``path`` (scheme and authority added)."""
    p = _path(spark, path)
    return str(_fs(spark, path).makeQualified(p).toUri().toString()).rstrip("/")


def raw_path(spark: SparkSession, path: str) -> str:
    """The URL-encoded path component of ``path``'s qualified URI."""
    p = _path(spark, path)
    return str(_fs(spark, path).makeQualified(p).toUri().getRawPath()).rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    return bool(_fs(spark, path).exists(_path(spark, path)))


def is_same_or_inside(spark: SparkSession, path: str, root: str) -> bool:
    """True when ``path`` equals ``root`` or lies inside it."""
    p, r = qualify(spark, path), qualify(spark, root)
    return p == r or p.startswith(r + "/")


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies directly in ``folder``; none if it doesn't exist."""
    if not exists(spark, folder):
        return []
    return [str(s.getPath().getName()) for s in _fs(spark, folder).listStatus(_path(spark, folder))]


def size(spark: SparkSession, folder: str) -> int:
    """Bytes of all files in ``folder`` and below."""
    return int(_fs(spark, folder).getContentSummary(_path(spark, folder)).getLength())


def read_text(spark: SparkSession, path: str) -> str:
    """A small text file."""
    stream = _fs(spark, path).open(_path(spark, path))
    try:
        return str(_jvm(spark).org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def write_text_once(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that appears complete or not at all; fails if ``path`` exists."""
    aside = path.rsplit("/", 1)[0] + f"/.{uuid.uuid4().hex}"
    stream = _fs(spark, path).create(_path(spark, aside), False)
    stream.write(text.encode())
    stream.close()
    jvm = _jvm(spark)
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    place = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        _fs(spark, path).getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    place.rename(_path(spark, aside), _path(spark, path), options)
