"""Readers for the six raw advertising inputs.

Inputs live in one folder as `<name>*.parquet`, files or folders of part files,
for batch jobs and streams alike, or as CSV exports
`<name>.csv` or `<name>` (a file or a folder of part files with a header line each). They are
read with the declared schemas by default, so no inference pass runs and
types do not drift between deliveries; CSV inference is available for
exploring an unfamiliar export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.sources.csv import READ_OPTIONS, read_csv
from adlens.sources.schemas import RAW_SCHEMAS


def raw_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    """Pattern of an input's files or folders; Parquet deliveries may add `<name>_1.parquet` and so on."""
    return f"{source_dir.rstrip('/')}/{name}" + ("*.parquet" if fmt == "parquet" else "{,.csv}")


def read_raw(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One raw input with its declared schema, from Parquet or from a CSV export."""
    if fmt == "csv":
        return read_csv(spark, raw_path(source_dir, name, "csv"), RAW_SCHEMAS[name])
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(raw_path(source_dir, name))


def infer_csv(spark: SparkSession, path: str) -> DataFrame:
    """A CSV export with inferred column types (one extra pass over the data)."""
    return spark.read.options(**READ_OPTIONS).option("inferSchema", "true").csv(path)


class RawInputs:
    """Lazy accessors for the raw inputs of one delivery folder."""

    def __init__(self, spark: SparkSession, source_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.source_dir = source_dir
        self.fmt = fmt

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return read_raw(self.spark, self.source_dir, name, self.fmt)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.source_dir, name, self.fmt)
