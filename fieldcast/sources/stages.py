"""Read and write the stage tables passed between jobs.

Paths ending in ``.parquet`` are Parquet. Any other path is a CSV file or folder, with headers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, octet_length, replace

from fieldcast.functions.dates import parse_date
from fieldcast.schema import SERVICE_HEADERS, STAGE_TYPES
from fieldcast.sources.storage import COMMIT_MARKER, Folder

# Use standard CSV quoting and preserve whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Preserve quoted empty strings. By default Spark reads them as null, like empty fields.
_CSV_READ_OPTIONS = _CSV_OPTIONS | {"nullValue": "\0"}
# Limits the work per task when a file cannot be split.
MAX_ROWS_PER_FILE = 2_000_000

# Side outputs and metadata in a stage folder. Readers skip names that start with an underscore.
QUARANTINE = "_quarantine"
OVERFLOW = "_overflow"
REPORTS = "_reports"
RECIPE = "_RECIPE"
_MANAGED_FILES = ",".join(["part-[0-9]*", "_SUCCESS", COMMIT_MARKER, RECIPE])
_MANAGED_FOLDERS = ",".join(
    ["_temporary", ".spark-staging-*", QUARANTINE, OVERFLOW, REPORTS]
)
_MANAGED_ENTRIES_GLOB = (
    f"{{{_MANAGED_FILES},.{{{_MANAGED_FILES}}}.crc,{_MANAGED_FOLDERS}}}"
)

# Spark pads task numbers to five digits and file counters to three. Longer ones sort incorrectly.
MAX_ORDERED_TASKS = 100_000
_PART_NUMBER_OVERFLOW_GLOB = f"{{part-{'[0-9]' * 6}*,part-*-c{'[0-9]' * 4}.csv*}}"


def is_parquet(path: str) -> bool:
    """Return whether a stage path refers to Parquet rather than CSV."""
    return path.rstrip("/").endswith(".parquet")


def read_stage(spark: SparkSession, path: str) -> DataFrame:
    """Read a stage table, lowercasing known column names and casting to their declared types.

    Dates may be in ISO or compact format. Unparseable dates and numbers become null. An extra
    pass is needed only for CSVs with unknown columns (to infer the schema) or string columns (to
    detect multiline values). Without multiline values, large files are read in parallel splits.
    """
    if is_parquet(path):
        df = spark.read.parquet(path)
    else:
        # With enforceSchema off, a file with a mismatched header fails instead of being misread.
        reader = spark.read.options(**_CSV_READ_OPTIONS, enforceSchema=False)
        df = reader.csv(path)
        declared_types = {STAGE_TYPES.get(name.lower()) for name in df.columns}
        multiline = "string" in declared_types and _has_unclosed_quote(spark, path)
        if multiline or None in declared_types:
            df = reader.csv(
                path, multiLine=multiline, inferSchema=None in declared_types
            )
    renames = {name: name.lower() for name in df.columns if name.lower() in STAGE_TYPES}
    df = df.withColumnsRenamed(renames)
    mismatched_types = {
        name: dtype
        for name, dtype in df.dtypes
        if dtype != STAGE_TYPES.get(name, dtype)
    }
    if "date" in mismatched_types and not mismatched_types["date"].startswith(
        "timestamp"
    ):
        string_date_df = df.withColumn("date", col("date").cast("string"))
        df = string_date_df.withColumn("date", parse_date("date"))
    return df.withColumns(
        {name: _cast_to_declared_type(name) for name in mismatched_types}
    )


def _has_unclosed_quote(spark: SparkSession, path: str) -> bool:
    """Return whether any line ends inside a quoted field."""
    n_quotes = octet_length("value") - octet_length(replace("value", lit('"')))
    return spark.read.text(path).filter(n_quotes % 2 == 1).count() > 0


def _cast_to_declared_type(name: str) -> Column:
    declared_type = STAGE_TYPES[name]
    # Tools without nullable integers write 1 as 1.0.
    value = f"try_cast({name} AS double)" if declared_type == "int" else name
    return expr(f"try_cast({value} AS {declared_type})")


def write_stage(df: DataFrame, path: str, service_headers: bool = False) -> DataFrame:
    """Overwrite a stage table, preserving row order, and return the stored data.

    CSV part files preserve row order when sorted by name; the write fails if there are too many
    files to guarantee that. Folders with unmanaged files, even hidden ones, are rejected so that a
    mistyped path cannot cause data loss. ``service_headers`` writes column names in the weather
    service's format, such as ``T2M_7d_avg``.
    """
    spark = df.sparkSession
    folder = Folder(df.sparkSession, path)
    if folder.count() != folder.count(_MANAGED_ENTRIES_GLOB):
        raise FileExistsError(
            f"{path} holds files that no job wrote; choose another output path"
        )
    output_df = df.withColumnsRenamed(SERVICE_HEADERS) if service_headers else df
    writer = output_df.write.mode("overwrite")
    reader = spark.read.schema(output_df.schema)
    if is_parquet(path):
        writer.parquet(path)
        stored_df = reader.parquet(path)
    else:
        error_message = (
            f"the CSV files in {path} are too many to keep their order; use Parquet"
        )
        if int(spark.conf.get("spark.sql.shuffle.partitions")) > MAX_ORDERED_TASKS:
            raise ValueError(error_message)
        writer.options(**_CSV_OPTIONS, maxRecordsPerFile=MAX_ROWS_PER_FILE).csv(path)
        if not file_names_preserve_order(folder):
            raise ValueError(error_message)
        # Only text columns can contain newlines. Without them, files are read in parallel splits.
        has_text = any(dtype.startswith(("string", "binary")) for _, dtype in df.dtypes)
        stored_df = reader.options(
            **_CSV_READ_OPTIONS, multiLine=has_text, lineSep="\n"
        ).csv(path)
    return stored_df.toDF(*df.columns) if service_headers else stored_df


def file_names_preserve_order(folder: Folder) -> bool:
    """Return whether sorting the folder's CSV files by name preserves the write order."""
    return folder.count(_PART_NUMBER_OVERFLOW_GLOB) == 0
