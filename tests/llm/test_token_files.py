import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as example_settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from fieldcast.llm import queries
from fieldcast.llm.pfor import pack_blocks
from fieldcast.llm.token_files import read_token_files, write_token_files
from fieldcast.llm.token_shard import ShardBuilder, TokenShard
from fieldcast.llm.tokenizing import TextEncoder
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    generate_text,
    with_conflicting_columns,
)
from tests.sql_comparison import assert_same_rows


def get_vocabulary_path(filename=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def build_single_document(token_ids, percentile=90):
    builder = ShardBuilder(percentile)
    builder.add(pa.array([7]), np.array([len(token_ids)]), token_ids)
    return builder.content(number=0)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(get_vocabulary_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@example_settings(deadline=None)
@given(
    st.integers(1, 700),
    st.integers(0, 32),
    st.sampled_from([0, 50, 90, 100]),
    st.data(),
)
def test_shard_round_trips_arbitrary_token_ranges(
    n_tokens, bit_width, percentile, data
):
    rng = np.random.default_rng(n_tokens)
    widths = np.where(
        rng.random(n_tokens) < 0.05, rng.integers(33, size=n_tokens), bit_width
    )
    values = rng.integers(1 << widths).astype(np.uint32)
    shard = TokenShard(build_single_document(values, percentile))
    start, stop = sorted(data.draw(st.tuples(*[st.integers(0, n_tokens)] * 2)))
    assert shard.tokens(0, n_tokens).tolist() == values.tolist()
    assert shard.tokens(start, stop).tolist() == values[start:stop].tolist()


def test_pfor_stores_outliers_as_exceptions_without_increasing_bit_width():
    values = 1_000_000 + np.arange(128, dtype=np.uint32) % 8
    values[[5, 77]] += 60_000
    header_bytes = 7
    bit_plane_bytes = 3 * 16
    exception_bytes = 2 * (1 + 2)
    assert pack_blocks(values)[1].tolist() == [
        header_bytes + bit_plane_bytes + exception_bytes
    ]
    assert pack_blocks(values, percentile=100)[1].tolist() == [header_bytes + 16 * 16]


def test_rejects_invalid_and_truncated_files():
    content = build_single_document(np.arange(300, dtype=np.uint32))
    for invalid_content in (b"", b"x" * 100, content[:50], content[:-1]):
        with pytest.raises(ValueError, match="token file"):
            TokenShard(invalid_content)


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_batch_encoding_matches_reference_tokenizer(name):
    encoder = TextEncoder(Path(get_vocabulary_path(name)).read_text())
    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    assert encoder.word_by_word == (name == queries.TOKENIZER_FILE)
    characters = "aSJΣİéЙя1'.,-😀 \t\n\x0b\x1c\x00\u00a0\u0301\u030c"
    fragments = st.sampled_from([*characters, "'ll", "<|endoftext|>", "<|ENDOFTEXT|>"])

    @example_settings(deadline=None, max_examples=1000)
    @given(st.lists(st.lists(fragments).map("".join), min_size=1, max_size=4))
    def assert_encodings_match(texts):
        tokens, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [ids.tolist() for ids in np.split(tokens, offsets[1:-1])] == expected

    assert_encodings_match()


def test_edge_case_rows_round_trip_in_order_across_shards(
    spark, table, settings, tmp_path, encode
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    rows = [*EDGE_CASE_DOCS, *((n, generate_text(40, n)) for n in range(50, 0, -1))]
    path = str(tmp_path / "out")
    docs = with_conflicting_columns(table(rows, DOCS_SCHEMA), "input", "start")
    write_token_files(docs, path, get_vocabulary_path(), end_id=2, shard_tokens=100)

    stored_rows = read_token_files(spark, path).orderBy("start").collect()
    assert_same_rows(
        [(r.doc_id, r.ids) for r in stored_rows],
        [(n, encode(text)) for n, text in rows],
    )
    non_null_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in stored_rows] == [*non_null_ids, None, None]
    assert [row.start for row in stored_rows] == [
        0,
        *np.cumsum([len(row.ids) for row in stored_rows])[:-1],
    ]

    files = sorted(tmp_path.glob("*/shards/part-*"))
    shards = [TokenShard(np.memmap(file, mode="r")) for file in files]
    token_stream = np.concatenate([shard.tokens(0, shard.n_tokens) for shard in shards])
    assert len(shards) > 8 and token_stream.tolist() == [
        token for row in stored_rows for token in row.ids
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs, path, get_vocabulary_path(), end_id=2)


def test_empty_input_produces_empty_output(table):
    assert queries.write_and_verify_tokens(table([], DOCS_SCHEMA)).collect() == []


def test_token_files_query_checksums_match_reference_tokenizer(
    spark, dirty_dir, encode
):
    expected, start = [], 0
    for row in (
        spark.read.parquet(f"{dirty_dir}/documents.parquet").orderBy("doc_id").collect()
    ):
        ids = np.array(encode(row.text), "<u4")
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(queries.token_files(spark, dirty_dir), expected)
