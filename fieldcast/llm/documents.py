"""Document join keys, so that results can be shuffled without the text and joined back later."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, to_json, when, xxhash64

from fieldcast.functions.sql_text import quoted
from fieldcast.llm.tasks import unique_column_name

KEY_TYPE = "struct<unnamed: boolean, id: bigint, digest: bigint>"


def document_key(*extra_cols: str) -> Column:
    """Build a join key from ``doc_id`` and a hash of ``text`` and ``extra_cols``.

    Keys sort by ``doc_id``, nulls last.
    """
    doc_id = col("doc_id").cast("bigint")
    return struct(
        doc_id.isNull().alias("unnamed"),
        coalesce(doc_id, lit(0)).alias("id"),
        xxhash64(coalesce(col("text").cast("string"), lit("")), *extra_cols).alias(
            "digest"
        ),
    )


def doc_id_from_key(key: Column) -> Column:
    """Extract the ``doc_id`` from a document key."""
    return when(~key["unnamed"], key["id"])


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    key: Column,
    how: str = "left",
    once: bool = False,
) -> tuple[DataFrame, str]:
    """Join ``results``, which has one row per ``key``, to the documents as a single struct column.

    Returns the joined DataFrame and the struct column's name. If ``once`` is set, documents are
    first deduplicated by key, starting map-side before the shuffle.
    """
    key_col = unique_column_name(docs, "key")
    result_col = unique_column_name(docs, "found")
    keyed_docs = docs.withColumn(key_col, key)
    if once:
        tiebreaker = to_json(struct(*map(quoted, docs.drop("text").columns)))
        row_number = F.row_number().over(
            Window.partitionBy(key_col).orderBy(tiebreaker)
        )
        keyed_docs = (
            keyed_docs.withColumn(result_col, row_number)
            .filter(col(result_col) == 1)
            .drop(result_col)
        )
    result_structs = results.select(
        col("key").alias(key_col),
        struct(*results.drop("key").columns).alias(result_col),
    )
    return keyed_docs.join(result_structs, key_col, how).drop(key_col), result_col
