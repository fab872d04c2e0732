"""A table kept in parts, such as days or months, that are replaced as a whole.

Every run writes the parts that it replaces into a folder of its own, and a marker
at the end makes all of them valid at once.  A run that is stopped leaves no marker,
so readers go on with the parts that were valid before.

    <path>/<run>/rows/part=<key>/...   the rows of each part
    <path>/<run>/keys/<key>            the parts that the run replaces, empty ones too
    <path>/<run>/complete              the marker

Older versions stay where they are; nothing here removes files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablero.session import list_dirs, make_dir, path_exists


class VersionedStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def parts(self) -> dict[str, str | None]:
        """The folder of each part's valid version; None for parts without rows."""
        found: dict[str, str | None] = {}
        for run in sorted(list_dirs(self.spark, self.path)):
            folder = f"{self.path}/{run}"
            if path_exists(self.spark, f"{folder}/complete"):
                written = set(list_dirs(self.spark, f"{folder}/rows"))
                for key in list_dirs(self.spark, f"{folder}/keys"):
                    found[key] = f"{folder}/rows/part={key}" if f"part={key}" in written else None
        return found

    def read(self, schema: StructType | str, keys: Iterable[str] | None = None) -> DataFrame:
        """Rows of the parts ``keys`` (default: all); no other part is opened."""
        parts = self.parts()
        paths = [parts.get(k) for k in (sorted(parts) if keys is None else sorted(set(keys)))]
        paths = [p for p in paths if p]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def replace(self, rows: DataFrame, key: str, keys: Iterable[str], order: Iterable[str] = ()) -> None:
        """Make ``rows`` the whole content of the parts ``keys``, which the column or
        expression ``key`` deals them to.

        A part with many rows is written by several tasks, each file sorted by ``order``."""
        known = sorted(list_dirs(self.spark, self.path))
        number = int(known[-1].split("-")[0]) + 1 if known else 0
        run = f"{self.path}/{number:08d}-{uuid.uuid4().hex[:8]}"
        dealt = rows.withColumn("part", F.expr(key).cast("string")).hint("rebalance", "part")
        dealt.sortWithinPartitions("part", *order).write.partitionBy("part").parquet(f"{run}/rows")
        for k in keys:
            make_dir(self.spark, f"{run}/keys/{k}")
        make_dir(self.spark, f"{run}/complete")
