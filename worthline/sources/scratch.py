"""Temporary staging folders under the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from worthline.sources.files import Folder, write_and_read

# Scratch folders created by this process and not yet removed.
_active_scratches: set["Scratch"] = set()


class Scratch(Folder):
    """A new, uniquely named folder accessible to all executors.

    When used as a context manager, it is removed on exit. Otherwise it persists, which is required when a returned
    DataFrame still reads from it; see `scratch_cleanup`. `most_files` caps the write tasks per `stage` call.
    """

    def __init__(self, spark: SparkSession, prefix: str, most_files: int | None = None):
        super().__init__(
            spark, f"{_get_shared_root(spark)}/worthline/{prefix}-{uuid.uuid4().hex}"
        )
        self._most_files = most_files
        _active_scratches.add(self)

    def new_path(self) -> str:
        """Return a unique, unused path inside the folder."""
        return f"{self.path}/stage-{uuid.uuid4().hex}"

    def stage(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Materialize a DataFrame by writing it and reading it back.

        This computes it once, truncates its lineage in a way that survives executor loss, and gives the
        planner accurate size statistics.
        """
        df = df.coalesce(self._most_files) if self._most_files else df
        return write_and_read(df, self.new_path(), *partition_by)

    def remove(self) -> None:
        """Remove the folder. DataFrames that were staged in it can no longer be read."""
        self._fs.delete(self._at(""), True)
        _active_scratches.discard(self)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info) -> None:
        self.remove()


@contextmanager
def scratch_cleanup() -> Iterator[None]:
    """On exit, remove every scratch folder that this process created while the block was running."""
    preexisting = set(_active_scratches)
    try:
        yield
    finally:
        for scratch in _active_scratches - preexisting:
            scratch.remove()


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, prefix: str
) -> str:
    """Return `output_dir` if provided, otherwise the path of a new scratch folder."""
    return output_dir or Scratch(spark, prefix).path


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="worthline-"))
    return sc.getCheckpointDir()
