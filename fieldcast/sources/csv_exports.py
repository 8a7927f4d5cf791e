"""CSV exports whose columns differ from file to file.

Spark's CSV reader applies one header to a whole folder, so these are read as text instead and
each line is paired with the header of its own file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    rtrim,
    split,
)

MAX_WHOLE_FILE_BYTES = 32 << 20


def scan_csv_lines(
    spark: SparkSession, folder: str, max_whole_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """``file``, ``header`` and ``line`` for all lines of the CSV files under ``folder``.

    Small files are split by the task that reads them, without a shuffle. Larger ones are read
    in parallel splits and joined to their header, so no task has to hold a huge file.
    """

    def text(whole: bool) -> DataFrame:
        reader = spark.read.options(pathGlobFilter="*.csv", recursiveFileLookup=True)
        is_small = col("_metadata.file_size") <= max_whole_bytes
        return (
            reader.text(folder, wholetext=whole, lineSep="\n")
            .filter(is_small if whole else ~is_small)
            .select(
                col("_metadata.file_path").alias("file"),
                col("_metadata.file_block_start").alias("split"),
                "value",
            )
        )

    # Both ways cut at line feeds only, so that a file's size has no say in what its lines hold.
    lines = _extract_lines_from_whole_files(text(whole=True)).unionByName(
        _extract_lines_from_splits(text(whole=False))
    )
    return lines.withColumns(
        {name: rtrim(name, lit("\r")) for name in ("header", "line")}
    )


def _extract_lines_from_whole_files(bodies: DataFrame) -> DataFrame:
    lines = split(regexp_replace("value", r"\A\uFEFF|\n\z", ""), "\n")
    return (
        bodies.select("file", lines.alias("lines"))
        .withColumn("header", col("lines")[0])
        .select("file", "header", explode("lines").alias("line"))
    )


def _extract_lines_from_splits(splits: DataFrame) -> DataFrame:
    lines = splits.withColumnRenamed("value", "line")
    headers = (
        lines.filter(col("split") == 0)
        .withColumn("place", monotonically_increasing_id())
        .groupBy("file", "split")
        .agg(min_by("line", "place").alias("header"))
    )
    # The join key is not the grouping key, or adaptive execution could not split a huge file.
    return lines.join(headers, "file").select("file", "header", "line")
