"""CSV exchange with downstream tools and upstream exports.

Written files have one header line; fields holding the delimiter, quotes or
line breaks are quoted with quotes doubled; leading and trailing blanks are
kept; NULL is an empty field and an empty string is a quoted empty field.
Reads find declared columns by their header names and accept quoted line breaks.
"""

from __future__ import annotations

import csv
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder at a path that must not exist yet."""
    df.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(path)


def replace_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as the only contents of a CSV folder that this library keeps."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def _header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Column names in the first line of a CSV file, which may be compressed."""
    jvm = spark.sparkContext._jvm
    conf, file = spark.sparkContext._jsc.hadoopConfiguration(), jvm.org.apache.hadoop.fs.Path(path)
    stream = file.getFileSystem(conf).open(file)
    try:
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(file)
        text = codec.createInputStream(stream) if codec else stream
        line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(text, "UTF-8")).readLine()
    finally:
        stream.close()
    return tuple(next(csv.reader([(line or "").removeprefix("\ufeff")]), []))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A CSV file or folder with the columns and types of ``schema``, found by their header names.

    Files of one folder may order their columns differently; columns that ``schema`` doesn't name
    are ignored and a missing one is an error. Spark reads the files of each order together.
    """
    jvm = spark.sparkContext._jvm
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).inputFiles()
    files = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file)).toString() for file in listed]
    with ThreadPoolExecutor(max_workers=16) as pool:
        headers = list(pool.map(lambda file: _header(spark, file), files))
    found = None
    for header in sorted(set(headers) - {()}):
        if missing := set(schema.names) - set(header):
            raise ValueError(f"{files[headers.index(header)]} has no column {', '.join(sorted(missing))}")
        types = {f.name: f.dataType for f in schema.fields}
        own = T.StructType([T.StructField(name, types.get(name, T.StringType())) for name in header])
        same = [file for file, names in zip(files, headers) if names == header]
        rows = spark.read.schema(own).options(**READ_OPTIONS).csv(same).select(*schema.names)
        found = rows if found is None else found.unionByName(rows)
    return found if found is not None else spark.createDataFrame([], schema)
