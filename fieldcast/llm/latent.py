"""Latent semantic analysis (LSA) of passages, using a randomised SVD of their TF-IDF matrix."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, floor, spark_partition_id

from fieldcast.llm.arrays import (
    split_into_padded_rows,
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
    run_offsets,
)
from fieldcast.llm.tasks import (
    Fields,
    chunks,
    map_batches,
    map_chunks,
    stored,
    text_or_empty,
)
from fieldcast.llm.term_pairs import TermPairs
from fieldcast.llm.words import (
    from_bytes,
    split_terms,
    lookup_term_ids,
    get_bytes_and_offsets,
)

# Array elements per slice when aggregating partial sums across tasks.
_ARRAY_SLICE_SIZE = 4096
_OVERSAMPLING = 10
# Bytes of term IDs per chunk. The resulting passage embeddings take about 100x as much memory.
_ID_BYTES = 1 << 19
# Matrix rows gathered and summed per batch, sized to fit in the CPU cache.
_ROW_BATCH_SIZE = 512
_MAX_LIST_LENGTH = 64
# Terms in each task's Gram matrix (105 MB). Passages with a rarer term are left unaggregated.
_PAIRED_TERMS = 5120
# Rows of the triangular Gram matrix emitted per batch.
_TRIANGLE_ROWS = 32
# Term counts that a task buffers before aggregating and emitting them.
_COUNT_BATCH_SIZE = 500_000


@dataclass(frozen=True)
class Passages:
    """Texts split into passages with 50% overlap, with terms encoded as vocabulary indices.

    The index ``len(vocabulary)`` represents both out-of-vocabulary terms and padding.
    """

    ids: np.ndarray
    offsets: np.ndarray
    unknown: int
    halves: np.ndarray
    # Per passage: row indices into ``halves``, source text index, and start offset in ``ids``.
    pairs: np.ndarray
    texts: np.ndarray
    starts: np.ndarray

    @classmethod
    def cut(cls, texts: pa.Array, vocabulary: pa.Array, passage_words: int) -> Passages:
        return cls.of_ids(
            *lookup_term_ids(texts, vocabulary), len(vocabulary), passage_words
        )

    @classmethod
    def of_ids(
        cls, ids: np.ndarray, offsets: np.ndarray, unknown_id: int, passage_words: int
    ) -> Passages:
        stride = passage_words // 2
        halves, half_offsets = split_into_padded_rows(ids, offsets, stride, unknown_id)
        counts = np.diff(half_offsets) - (np.diff(half_offsets) > 1)
        text_idx = np.repeat(np.arange(len(counts)), counts)
        passage_idx = concat_ranges(0, counts)
        first = half_offsets[text_idx] + passage_idx
        second = np.where(
            first + 1 < half_offsets[text_idx + 1], first + 1, len(halves)
        )
        halves = np.vstack([halves, np.full(stride, unknown_id, halves.dtype)])
        starts = offsets[text_idx] + stride * passage_idx
        return cls(
            ids,
            offsets,
            unknown_id,
            halves,
            np.stack([first, second]),
            text_idx,
            starts,
        )

    def terms(self) -> np.ndarray:
        """Return one padded row of term IDs per passage."""
        return self.halves.take(self.pairs.T, axis=0).reshape(
            -1, 2 * self.halves.shape[1]
        )

    def surroundings(self) -> np.ndarray:
        """Return ``halves`` indices for each passage's previous, first, second and next half.

        Halves that fall outside the source text map to the padding row.
        """
        (first, second), padding_idx = self.pairs, len(self.halves) - 1
        before = np.where(np.diff(self.texts, prepend=-1) == 0, first - 1, padding_idx)
        after = np.where(np.diff(self.texts, append=-1) == 0, second + 1, padding_idx)
        return np.stack([before, first, second, after], axis=1)

    def stretches(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the passages selected by ``mask`` into spans and return their term IDs and offsets.

        Splitting the spans again reproduces exactly the selected passages.
        """
        overlaps = mask[:-1] & mask[1:] & (self.texts[:-1] == self.texts[1:])
        is_first = mask & ~np.append(False, overlaps)
        is_last = mask & ~np.append(overlaps, False)
        ends = np.minimum(
            self.starts + 2 * self.halves.shape[1], self.offsets[self.texts + 1]
        )
        lengths = ends[is_last] - self.starts[is_first]
        return self.ids[
            concat_ranges(self.starts[is_first], lengths)
        ], lengths_to_offsets(lengths)

    @cached_property
    def known(self) -> tuple[np.ndarray, np.ndarray]:
        """The in-vocabulary term IDs of all halves in order, and their count per half."""
        indices = np.flatnonzero(self.halves != self.unknown)
        counts = np.bincount(
            indices // self.halves.shape[1], minlength=len(self.halves)
        )
        return self.halves.take(indices), counts

    def sum_rows(self, term_vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the sum of each passage's term vectors, in batches."""
        half_sums = _sum_rows_by_segment(term_vectors, *self.known)
        for start in range(0, len(self.starts), _ROW_BATCH_SIZE):
            first, second = half_sums.take(
                self.pairs[:, start : start + _ROW_BATCH_SIZE], axis=0
            )
            yield np.add(first, second, out=first)


@dataclass(frozen=True)
class LatentSpace:
    """A vocabulary, its inverse document frequencies, and the top right singular vectors."""

    vocabulary: pa.Array
    idf: np.ndarray
    # Pre-scaled by ``idf``, so a passage embedding is the unweighted sum of its term vectors.
    term_vectors: np.ndarray
    passage_words: int

    def cut(self, texts: pa.Array) -> Passages:
        return Passages.cut(texts, self.vocabulary, self.passage_words)

    def directions(self, passages: Passages) -> np.ndarray:
        """Return L2-normalised embeddings, or zeros for passages with no in-vocabulary terms."""
        vectors = np.empty(
            (len(passages.starts), self.term_vectors.shape[1]), np.float32
        )
        blocks = np.split(
            vectors, range(_ROW_BATCH_SIZE, len(vectors), _ROW_BATCH_SIZE)
        )
        for sums, block in zip(passages.sum_rows(self.term_vectors), blocks):
            np.divide(
                sums, np.sqrt(np.vecdot(sums, sums)).clip(min=1e-12)[:, None], out=block
            )
        return vectors


def fit_latent_space(
    docs: DataFrame,
    queries: pa.Array,
    passage_words: int = 32,
    rank: int = 256,
    corpus_terms: int = 4096,
    power_iterations: int = 2,
    seed: int = 42,
) -> LatentSpace:
    """Fit a latent space for comparing passages of ``docs`` with passages of ``queries``.

    The vocabulary is the union of the query terms and the ``corpus_terms`` most frequent corpus
    terms. The decomposed matrix includes all document passages, which stay on the executors, and
    all query passages. Both sets are weighted equally so that the space captures corpus topics as
    well as rare query terms.

    The power iterations read a pre-aggregated corpus that yields the same matrix products: passages
    with only frequent terms are aggregated into term-pair weights, and the rest are kept unchanged.
    """
    texts_df = docs.select(text_or_empty().alias("text"))
    vocabularies = [
        split_terms(queries).vocabulary,
        _get_top_terms(texts_df, corpus_terms),
    ]
    vocabulary = pc.unique(pa.concat_arrays(vocabularies)).sort()
    unknown_id = len(vocabulary)
    id_dtype = np.min_scalar_type(len(vocabulary))
    query_passages = Passages.cut(queries, vocabulary, passage_words)

    def encode(chunk: pa.Array) -> Fields:
        ids, offsets = lookup_term_ids(chunk, vocabulary)
        return (_packed(ids.astype(id_dtype), offsets),)

    def decode_passages(column: pa.Array) -> Iterator[Passages]:
        for rows in chunks(column, _ID_BYTES):
            yield Passages.of_ids(
                *_unpacked(column[rows], id_dtype), unknown_id, passage_words
            )

    with stored(
        map_chunks(texts_df, encode, "ids binary"), "terms"
    ) as encoded_df, ExitStack() as stack:
        counts = sum_over_texts(
            encoded_df,
            lambda column: map(_count_document_frequencies, decode_passages(column)),
            unknown_id + 3,
        )
        idf = _compute_idf(counts, _count_document_frequencies(query_passages))
        n_passages = counts[1]
        pairs = TermPairs(
            np.argsort(-counts[2:-1], kind="stable")[:_PAIRED_TERMS], unknown_id
        )
        # Each task emits a full matrix, so coalesce to one partition per core.
        n_cores = docs.sparkSession.sparkContext.defaultParallelism
        gram_df = _compute_partial_gram_matrices(
            encoded_df.coalesce(n_cores), decode_passages, idf, pairs
        )
        gram_df = stack.enter_context(stored(gram_df, "condensed")).coalesce(n_cores)

        def compute_products(
            scaled: np.ndarray, packed: pa.Array, is_paired: pa.Array
        ) -> Iterator[np.ndarray]:
            for passages in decode_passages(packed.filter(pc.invert(is_paired))):
                yield _gram_times(passages, idf, scaled)
            if is_paired.true_count:
                yield pairs.times(
                    *_unpacked(packed.filter(is_paired), np.dtype(np.float32)), scaled
                )

        def multiply_by_gram(basis: np.ndarray) -> np.ndarray:
            scaled = idf[:, None] * basis
            corpus_sum = sum_over_texts(
                gram_df, partial(compute_products, scaled), basis.size
            )
            query_mean = _gram_times(query_passages, idf, scaled) / max(
                len(query_passages.starts), 1
            )
            return idf[:, None] * (
                corpus_sum.reshape(basis.shape) / max(n_passages, 1) + query_mean
            )

        shape = len(idf), min(rank + _OVERSAMPLING, len(idf))
        basis = np.random.default_rng(seed).standard_normal(shape, np.float32)
        for _ in range(max(power_iterations, 1)):
            sketch = multiply_by_gram(basis)
            core, (basis, r_factor) = basis.T @ sketch, np.linalg.qr(sketch)
            basis = basis.astype(np.float32, order="C")
    # Use the Nystrom approximation to rank the components without another pass over the corpus.
    projected_gram = (
        r_factor @ np.linalg.pinv(core, rcond=1e-6, hermitian=True) @ r_factor.T
    )
    rotation = np.linalg.eigh(projected_gram).eigenvectors[:, ::-1][:, :rank]
    term_vectors = (idf[:, None] * basis @ rotation).astype(np.float32)
    return LatentSpace(vocabulary, idf, term_vectors, passage_words)


def sum_over_texts(
    texts_df: DataFrame, compute_arrays: Callable[..., Iterator[np.ndarray]], size: int
) -> np.ndarray:
    """Apply ``compute_arrays`` to each batch's columns and sum the ``size``-element results.

    Each task computes a partial sum. These are shuffled and tree-aggregated slice by slice, first
    within groups of tasks, so the driver collects only one array regardless of the task count.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Fields]:
        total = np.zeros(size)
        for batch in batches:
            for array in compute_arrays(*batch.columns):
                total += array.ravel()
        if np.any(total):
            slices = np.split(total, range(_ARRAY_SLICE_SIZE, size, _ARRAY_SLICE_SIZE))
            yield np.arange(len(slices)), [
                array_slice.tobytes() for array_slice in slices
            ]

    def merge_sums(group: pa.Table) -> pa.Table:
        partials = (
            get_bytes_and_offsets(group["part"].combine_chunks())[0]
            .view(float)
            .reshape(len(group), -1)
        )
        return pa.table(
            {"piece": group["piece"][:1], "part": [partials.sum(axis=0).tobytes()]}
        )

    schema = "piece bigint, part binary"
    partials_df = map_batches(texts_df, sum_partition, schema).withColumn(
        "tasks", spark_partition_id() / 1024
    )
    partials_df = partials_df.groupBy("piece", floor("tasks")).applyInArrow(
        merge_sums, schema
    )
    sums = (
        partials_df.groupBy("piece")
        .applyInArrow(merge_sums, schema)
        .toArrow()
        .sort_by("piece")
    )
    total = get_bytes_and_offsets(sums["part"].combine_chunks())[0].view(float)
    return total if len(total) else np.zeros(size)


def _packed(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialise each list of numbers as one binary value."""
    return from_bytes(values, offsets * values.itemsize, pa.large_binary()).cast(
        pa.binary()
    )


def _unpacked(packed: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = get_bytes_and_offsets(packed)
    return data.view(kind), offsets // kind.itemsize


def _compute_partial_gram_matrices(
    encoded_df: DataFrame,
    decode_passages: Callable[..., Iterator[Passages]],
    idf: np.ndarray,
    pairs: TermPairs,
) -> DataFrame:
    """Compute a triangular Gram matrix per partition over the terms in ``pairs``.

    Matrix rows have ``paired`` set to true. Passages containing rarer terms are emitted
    unaggregated, with ``paired`` set to false.
    """

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Fields]:
        triangle = np.zeros(pairs.offsets[-1])
        for passages in (
            passages
            for batch in batches
            for passages in decode_passages(batch.column(0))
        ):
            terms = passages.terms()
            weights = _inverse_squared_norms(passages, idf)
            has_rare_term = pairs.outside.take(terms).any(axis=1)
            pairs.add(triangle, terms[~has_rare_term], weights[~has_rare_term])
            rare_spans = _packed(*passages.stretches(has_rare_term))
            yield rare_spans, np.full(len(rare_spans), False)
        for start in range(0, len(pairs.terms), _TRIANGLE_ROWS):
            offsets = pairs.offsets[start : start + _TRIANGLE_ROWS + 1]
            values = triangle[offsets[0] : offsets[-1]].astype(np.float32)
            if np.any(values):
                yield _packed(values, offsets - offsets[0]), np.full(
                    len(offsets) - 1, True
                )

    return map_batches(
        encoded_df, aggregate_partition, "numbers binary, paired boolean"
    )


def _get_top_terms(texts_df: DataFrame, max_terms: int) -> pa.Array:
    def merge_counts(partials: list[pa.Table]) -> Fields:
        sums = (
            pa.concat_tables(partials)
            .group_by("term", use_threads=False)
            .aggregate([("n", "sum")])
        )
        return sums["term"].combine_chunks(), sums["n_sum"].combine_chunks()

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Fields]:
        partials = []
        columns = (batch.column(0) for batch in batches)
        for terms in (
            split_terms(column[rows]) for column in columns for rows in chunks(column)
        ):
            vocabulary = terms.vocabulary.cast(pa.string())
            partials.append(pa.table({"term": vocabulary, "n": np.bincount(terms.ids)}))
            if sum(map(len, partials)) >= _COUNT_BATCH_SIZE:
                yield merge_counts(partials)
                partials = []
        if partials:
            yield merge_counts(partials)

    counts_df = (
        map_batches(texts_df, count_terms, "term string, n bigint")
        .groupBy("term")
        .sum("n")
    )
    top_terms = counts_df.orderBy(desc("sum(n)"), "term").limit(max_terms).toArrow()
    return top_terms["term"].combine_chunks().cast(pa.large_string())


def _count_document_frequencies(passages: Passages) -> np.ndarray:
    """Return the text count, passage count and per-term document frequencies as one array."""
    size = passages.unknown + 1
    doc_term_keys = np.sort(list_parent_indices(passages.offsets) * size + passages.ids)
    doc_freqs = np.bincount(
        doc_term_keys[run_offsets(doc_term_keys)[:-1]] % size, minlength=size
    )
    return np.concatenate(
        [[len(passages.offsets) - 1, len(passages.starts)], doc_freqs]
    )


def _compute_idf(corpus_counts: np.ndarray, query_counts: np.ndarray) -> np.ndarray:
    """Compute IDF weights from the corpus and query results of :func:`_count_document_frequencies`.

    The out-of-vocabulary term has weight 0.
    """
    corpus_freqs = corpus_counts[2:]
    query_freqs = query_counts[2:]
    idf = np.log((2 + corpus_counts[0]) / (1 + corpus_freqs))
    # If a query is duplicated throughout the corpus, its terms have a low corpus IDF even though
    # they are still rare among queries.
    mean_idf = (idf + np.log((1 + query_counts[0]) / query_freqs.clip(min=1))) / 2
    idf = np.where(query_freqs > 0, np.maximum(idf, mean_idf), idf).astype(np.float32)
    idf[-1] = 0
    return idf


def _gram_times(passages: Passages, idf: np.ndarray, scaled: np.ndarray) -> np.ndarray:
    """Compute ``A.T @ A @ basis`` without materialising the row-normalised TF-IDF matrix ``A``.

    ``scaled`` is the basis multiplied by ``idf``. The caller must also scale the result by ``idf``.
    """
    (terms, counts), (first, second) = passages.known, passages.pairs
    weights = _inverse_squared_norms(passages, idf)
    # Each half sums its passages' weighted projections: a linear combination of itself and its two
    # neighbours.
    coeffs = np.zeros((len(counts), 1, 3), np.float32)
    has_second_half = second < len(counts) - 1
    coeffs[first, 0, 1] = weights
    coeffs[first[has_second_half], 0, 2] = weights[has_second_half]
    coeffs[second[has_second_half], 0, :2] += weights[has_second_half, None]
    projections = _sum_rows_by_segment(scaled, terms, np.pad(counts, 1))
    half_sums = (coeffs @ sliding_window_view(projections, 3, axis=0).mT)[:, 0]
    half_indices = np.repeat(np.arange(len(counts)), counts)[
        np.argsort(terms, kind="stable")
    ]
    return _sum_rows_by_segment(
        half_sums, half_indices, np.bincount(terms, minlength=len(idf))
    )


def _inverse_squared_norms(passages: Passages, idf: np.ndarray) -> np.ndarray:
    """Return the inverse squared L2 norm of each passage's TF-IDF vector."""
    idf_squared = idf**2
    base_sums = np.einsum("ij->i", idf_squared.take(passages.halves))[
        passages.pairs
    ].sum(axis=0)
    rows = np.sort(passages.terms().astype(np.int32), axis=1)
    terms, width = rows.ravel(), rows.shape[1]
    is_repeat = (terms[1:] == terms[:-1]) & (terms[1:] != passages.unknown)
    is_repeat[width - 1 :: width] = False
    indices = np.flatnonzero(is_repeat)
    n_previous = concat_ranges(
        1, np.diff(run_offsets(indices - np.arange(len(indices))))
    )
    # A term occurring n times contributes n**2 * idf**2; n**2 is the sum of the first n odd numbers.
    repeat_sums = np.bincount(
        indices // width, idf_squared[terms[indices]] * 2 * n_previous, len(rows)
    )
    return 1 / (base_sums + repeat_sums).clip(min=1e-12)


def _sum_rows_by_segment(
    matrix: np.ndarray, indices: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Sum the rows ``matrix[indices]`` within consecutive segments of the given ``lengths``."""
    if lengths.max(initial=0) > _MAX_LIST_LENGTH:
        n_chunks = -(-lengths // _MAX_LIST_LENGTH)
        remaining = np.repeat(lengths, n_chunks) - _MAX_LIST_LENGTH * concat_ranges(
            0, n_chunks
        )
        partials = _sum_rows_by_segment(
            matrix, indices, remaining.clip(max=_MAX_LIST_LENGTH)
        )
        return _sum_rows_by_segment(partials, np.arange(len(partials)), n_chunks)
    sums = np.empty((len(lengths), matrix.shape[1]), matrix.dtype)
    starts = lengths_to_offsets(lengths)
    sums[lengths == 0] = 0
    for length in np.flatnonzero(np.bincount(lengths)[1:]) + 1:
        segments = np.flatnonzero(lengths == length)
        step = _ROW_BATCH_SIZE // length
        segment_rows = indices[starts[segments] + np.arange(length)[:, None]].astype(
            np.intp
        )
        # A dot product with a vector of ones reads each row once and writes no intermediate sums.
        ones = np.ones(length, matrix.dtype)
        for start in range(0, len(segments), step):
            batch = matrix.take(segment_rows[:, start : start + step], axis=0).reshape(
                length, -1
            )
            sums[segments[start : start + step]] = ones.dot(batch).reshape(
                -1, matrix.shape[1]
            )
    return sums
