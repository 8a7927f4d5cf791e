"""Five-stage pipeline that converts raw documents into binary token files for training.

Each stage takes ``(spark, docs, data_dir)``, and its output is materialized. All but the last
return unmodified rows of ``documents``, including any extra columns. Texts are never truncated,
ids may be null or duplicated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldcast.llm.decontamination import drop_contaminated
from fieldcast.llm.language_id import keep_languages, train_language_model
from fieldcast.llm.mixing import mix_documents
from fieldcast.llm.queries import held_out, source_weight, write_and_verify_tokens
from fieldcast.llm.simhash import SimHashSettings, drop_near_duplicates
from fieldcast.llm.tasks import store
from fieldcast.sources.tables import read_table


def filter_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents written mostly in one of the corpus's labelled languages.

    Null texts and texts with no letters are dropped. A null ``lang`` only excludes a row from
    training. Duplicate rows are kept or dropped together.
    """
    return keep_languages(docs, train_language_model(docs.filter(~held_out())))


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, linking SimHashes within Hamming distance 2.

    Keeps a single row with the smallest id, nulls last. Texts with no words form one cluster.
    """
    return drop_near_duplicates(docs, SimHashSettings(shingle_words=3, max_distance=2))


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``data_dir``.

    Null and empty texts are kept, and null items match nothing. Duplicate rows are kept or dropped
    together.
    """
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample and downsample documents so that each source has its target share of words.

    Null is treated as a separate source, texts with no words are dropped, and duplicate rows are
    counted individually.
    """
    return mix_documents(docs, source_weight())


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token files and return each document's position, length and checksum.

    A null or empty text is encoded as just the end-of-document token. Duplicate rows are all
    written, and null ids sort last.
    """
    return write_and_verify_tokens(docs)


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``data_dir``, materializing each output as Parquet."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), name)
    return docs
