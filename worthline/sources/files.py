"""File and folder utilities for any file system that Spark is configured to use."""

import re
import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._new_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, relative_path: str):
        return self._new_path(f"{self.path}/{relative_path}")

    def absolute_path(self) -> str:
        """Return the folder's fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._at("")).toString()

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._fs.mkdirs(self._at(""))

    def has(self, relative_path: str) -> bool:
        """Return whether the file or subfolder exists."""
        return self._fs.exists(self._at(relative_path))

    def names(self, relative_path: str = "") -> list[str]:
        """List the sorted names in a subfolder, excluding hidden and metadata entries."""
        if not self.has(relative_path):
            return []
        entry_names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._at(relative_path))
        )
        return sorted(name for name in entry_names if not name.startswith((".", "_")))

    def size(self, relative_path: str) -> int:
        """Return the total size in bytes of all files in a subfolder."""
        return self._fs.getContentSummary(self._at(relative_path)).getLength()

    def read_text(self, relative_path: str) -> str:
        """Read a small UTF-8 file into a string."""
        with closing(self._fs.open(self._at(relative_path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def claim(self, subfolder: str, file_name: str, text: str) -> bool:
        """Atomically create `subfolder` containing this file. Return False if another writer created it first.

        A rename never replaces a non-empty folder on HDFS or POSIX. It may instead move the temporary folder
        inside the existing one, so success is verified by reading the file back.
        """
        temp_dir = f"_draft-{uuid.uuid4().hex}"
        with closing(
            self._fs.create(self._at(f"{temp_dir}/{file_name}"), False)
        ) as stream:
            stream.write(bytearray(text.encode()))
        renamed = self._fs.rename(self._at(temp_dir), self._at(subfolder))
        return renamed and self.read_text(f"{subfolder}/{file_name}") == text


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def quoted_name(column: str) -> str:
    """Quote a column name so that dots and backticks are treated literally."""
    return f"`{column.replace('`', '``')}`"


def file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its URI as returned by `DataFrame.inputFiles`."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        getattr(spark._jvm, "java.net.URI")(uri)
    )
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .getFileStatus(path)
        .getLen()
    )


def write_and_read(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write the DataFrame as Parquet to a folder that does not exist yet, and read it back."""
    df.write.partitionBy(*partition_by).parquet(path)
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return (
        written_df.select(*map(quoted_name, df.columns)) if partition_by else written_df
    )
