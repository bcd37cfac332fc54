"""A lasting table kept in periods, where each write replaces only the periods it touches.

Rows lie under ``<folder>/rows/part=<id>/period=<period>``. A version ``<folder>/v<n>`` lists the
part that holds each period; readers follow the newest version whose write was completed, so a
failed write leaves the table as it was. Parts that no version in use lists can be deleted.
"""

from __future__ import annotations

import re
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.storage import child_names, committed_versions, version_path

PERIOD, PART = "period", "part"
WHOLE_TABLE = "all"  # the only period of a table that is not divided
_VERSION = "period string, part string"


def period_of(columns: list[str]) -> Column:
    """One period for each combination of the text columns; without any, one for the whole table."""
    return F.concat_ws("-", F.lit(WHOLE_TABLE), *[F.coalesce(F.col(c), F.lit("")) for c in columns])


class PeriodTable:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def parts(self) -> dict[str, str]:
        """The part that holds each period at present."""
        versions = committed_versions(self.spark, self.folder)
        if not versions:
            return {}
        rows = self.spark.read.schema(_VERSION).parquet(version_path(self.folder, versions[-1])).collect()
        return {r.period: r.part for r in rows}

    def read(self, periods: list[str] | None = None) -> DataFrame | None:
        """All rows, or those of some periods; None when the table has none of these."""
        held: dict[str, list[str]] = {}
        for period, part in self.parts().items():
            if periods is None or period in periods:
                held.setdefault(part, []).append(period)
        if not held:
            return None
        folders = [f"{self.folder}/rows/{PART}={part}" for part in held]
        schema = self.spark.read.parquet(folders[0]).drop(PERIOD).schema.add(PART, "string").add(PERIOD, "string")
        rows = self.spark.read.schema(schema).option("basePath", f"{self.folder}/rows").parquet(*folders)
        wanted = [(F.col(PART) == part) & F.col(PERIOD).isin(own) for part, own in held.items()]
        return rows.where(reduce(Column.__or__, wanted)).drop(PART, PERIOD)

    def replace(self, rows: DataFrame, period: Column, periods: list[str]) -> None:
        """Make ``rows`` the content of ``periods``, which ``period`` gives for each row."""
        part = uuid.uuid4().hex
        rows.withColumn(PERIOD, period).write.partitionBy(PERIOD).parquet(f"{self.folder}/rows/{PART}={part}")
        written = {r[PERIOD] for r in self._periods(part)}
        parts = {p: old for p, old in self.parts().items() if p not in periods} | dict.fromkeys(written, part)
        numbers = [int(n[1:]) for n in child_names(self.spark, self.folder) if re.fullmatch(r"v\d+", n)]
        version = self.spark.createDataFrame(list(parts.items()), _VERSION).coalesce(1)
        version.write.parquet(version_path(self.folder, max(numbers, default=0) + 1))

    def _periods(self, part: str) -> list:
        path = f"{self.folder}/rows/{PART}={part}"
        if not any(n.startswith(f"{PERIOD}=") for n in child_names(self.spark, path)):
            return []
        return self.spark.read.schema(f"{PERIOD} string").parquet(path).distinct().collect()
