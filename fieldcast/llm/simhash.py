"""SimHash near-duplicate detection, using a grid index over per-segment fingerprint bit counts."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    explode,
    expr,
    lit,
    shiftrightunsigned,
)
from xxhash import xxh64_intdigest

from fieldcast.llm.arrays import lengths_to_offsets, list_parent_indices, concat_ranges
from fieldcast.llm.components import connected_components
from fieldcast.llm.documents import document_key, doc_id_from_key, join_document_results
from fieldcast.llm.tasks import Fields, store, text_or_empty, with_computed_columns
from fieldcast.llm.words import get_bytes_and_offsets, extract_words

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for computing and matching SimHash fingerprints.

    ``segment_bits`` affects performance only. Two-bit segments give a grid of 3^32 cells, which
    keeps false-positive candidates rare among billions of fingerprints. Wider segments give each
    fingerprint fewer neighbouring cells, which is faster for distances above 2 or smaller corpora.
    """

    shingle_words: int = 3
    max_distance: int = 2
    segment_bits: int = 2
    seed: int = 42

    def __post_init__(self) -> None:
        if self.segment_bits not in (2, 4, 8, 16):
            raise ValueError("segment_bits must be 2, 4, 8 or 16")


def with_fingerprint(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Add a SimHash ``fingerprint`` column.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles.
    ASCII letters are lowercased first. A text shorter than a shingle counts as one shingle. Null
    texts and texts without words get fingerprint 0.
    """
    return with_computed_columns(
        docs,
        partial(_compute_fingerprints, settings),
        "fingerprint bigint",
        text_or_empty(),
    )


def find_similar_fingerprint_pairs(
    fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return fingerprint pairs ``a`` < ``b`` within Hamming distance ``settings.max_distance``.

    Flipping a bit changes one segment's bit count by one, so the Manhattan distance between count
    vectors is a lower bound on the Hamming distance. Each vector is replicated to the grid cells
    within half the maximum distance, turning the range join into an equi-join on the cell.
    Candidates are then filtered by exact Hamming distance. The result may contain duplicate pairs.
    """
    width = settings.segment_bits
    radix = settings.segment_bits + 1
    strides = [radix**segment for segment in range(64 // width)]
    bit_counts = (
        bit_count(shiftrightunsigned("fingerprint", shift).bitwiseAND((1 << width) - 1))
        for shift in range(0, 64, width)
    )
    base_cell = sum(
        count.cast("bigint") * stride for count, stride in zip(bit_counts, strides)
    )
    cell_offsets = array(
        *(
            lit(offset).cast("bigint")
            for offset in (0, *strides, *(-s for s in strides))
        )
    )
    in_bounds = expr(
        f"move = 0 OR cell DIV abs(move) % {radix} != IF(move > 0, {width}, 0)"
    )

    def expand_cells(radius: int, output_col: str) -> DataFrame:
        cells = fingerprints.select("fingerprint", base_cell.alias("cell"))
        for step in range(radius):
            exploded = cells.withColumn("move", explode(cell_offsets)).filter(in_bounds)
            cells = exploded.select(
                "fingerprint", (col("cell") + col("move")).alias("cell")
            )
            cells = cells.distinct() if step else cells
        return cells.withColumnRenamed("fingerprint", output_col)

    a = col("a")
    b = col("b")
    left_radius = settings.max_distance // 2
    candidates = expand_cells(left_radius, "a").join(
        expand_cells(settings.max_distance - left_radius, "b").hint("merge"), "cell"
    )
    within_distance = bit_count(a.bitwiseXOR(b)) <= settings.max_distance
    return candidates.filter((a < b) & within_distance).drop("cell")


def group_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    ``component_id`` is the smallest id in the row's connected component of near-duplicates, and is
    null only if every id in the component is null. Fingerprints are deduplicated before the join,
    so any number of exact copies costs the same as one document. Texts without words form one
    component. Duplicate input rows are preserved.
    """
    groups = _with_canonical_key(docs, settings)
    return groups.select(
        doc_id_from_key(col("key")).alias("doc_id"),
        "fingerprint",
        doc_id_from_key(col("first")).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, unchanged.

    Exactly one row is returned per group, even if that row is duplicated in the input.
    """
    groups = _with_canonical_key(docs, settings)
    canonical = groups.filter(col("key") == col("first")).select("key", "fingerprint")
    return join_document_results(
        docs, store(canonical, "firsts"), document_key(), "semi", once=True
    )[0]


def _with_canonical_key(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, with its group's smallest key as ``first``."""
    keyed = with_fingerprint(docs.select(document_key().alias("key"), "text"), settings)
    fingerprints = store(keyed.drop("text"), "fingerprints")
    representatives = store(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("key")), "classes"
    )

    # Repartition first: the table is small on disk, but grid expansion makes it 50x larger.
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = representatives.select("fingerprint").repartition(
        num_partitions, "fingerprint"
    )
    labels = connected_components(find_similar_fingerprint_pairs(distinct, settings))
    labelled = representatives.join(
        labels.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    labelled = store(labelled, "labelled")

    connected = labelled.filter(col("component").isNotNull())
    canonical_keys = connected.groupBy("component").agg(F.min("key").alias("first"))
    singletons = labelled.filter(col("component").isNull()).withColumn(
        "first", col("key")
    )
    resolved = (
        connected.join(canonical_keys, "component")
        .unionByName(singletons)
        .select("fingerprint", "first")
    )
    return fingerprints.join(store(resolved, "groups"), "fingerprint")


def _compute_fingerprints(settings: SimHashSettings, texts: pa.Array) -> Fields:
    words, offsets = extract_words(pc.ascii_lower(texts))
    data, word_offsets = get_bytes_and_offsets(words)
    joined_words = np.insert(data, word_offsets[1:], 0x20).tobytes()
    joined_offsets = word_offsets + np.arange(len(word_offsets))

    shingle_sizes = np.minimum(np.diff(offsets), settings.shingle_words)
    shingle_counts = np.where(
        shingle_sizes > 0, np.diff(offsets) - shingle_sizes + 1, 0
    )
    starts = concat_ranges(offsets[:-1], shingle_counts)
    bounds = zip(
        joined_offsets[starts].tolist(),
        (
            joined_offsets[starts + np.repeat(shingle_sizes, shingle_counts)] - 1
        ).tolist(),
    )
    seed = settings.seed
    hashes = np.array(
        [xxh64_intdigest(joined_words[start:end], seed) for start, end in bounds], "<u8"
    )

    # Count set bits using a per-text histogram of the values at each byte position of the hash.
    bin_offsets = list_parent_indices(lengths_to_offsets(shingle_counts)) * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return (np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel(),)
