import random
from itertools import combinations, pairwise

import pytest
from xxhash import xxh64_intdigest

from fieldcast.llm import queries
from fieldcast.llm.components import connected_components
from fieldcast.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    find_similar_fingerprint_pairs,
    group_near_duplicates,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    generate_text,
    with_conflicting_columns,
)
from tests.sql_comparison import assert_same_rows


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3]
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [f"{xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(bits))) for bits in zip(*hashes)),
        2,
    )


def to_signed_int64(fingerprint):
    return fingerprint - (fingerprint >> 63 << 64)


def cluster_by_brute_force(rows):
    """Yield (doc_id, fingerprint, minimum doc_id in the cluster) for each row."""
    fingerprints = [reference_simhash(text) for _, text in rows]
    clusters = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for a, b in combinations(clusters, 2):
        if (a ^ b).bit_count() <= 2:
            clusters |= dict.fromkeys(
                clusters[a] | clusters[b], clusters[a] | clusters[b]
            )
    for (doc_id, _), fp in zip(rows, fingerprints):
        member_ids = [
            n
            for (n, _), other_fp in zip(rows, fingerprints)
            if other_fp in clusters[fp] and n is not None
        ]
        yield doc_id, fp, min(member_ids, default=None)


def make_near_duplicate_chains():
    """Yield documents that each differ from the last by one word, forming near-duplicate chains."""
    words = generate_text(1500, "base").split()
    rng = random.Random(0)
    for doc_id in rng.sample(range(80), 80):
        words[rng.randrange(1500)] = f"edit{doc_id}"
        yield doc_id, " ".join(words)


@pytest.mark.parametrize(
    ("distance", "segment_bits"), [(0, 2), (1, 4), (2, 2), (3, 8), (4, 16)]
)
def test_finds_exactly_the_pairs_within_hamming_distance(table, distance, segment_bits):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
        for _ in range(80)
    ]
    flip_masks += [1 << 63, 3 << 62, 1, 2]
    fingerprints = sorted(
        {to_signed_int64(centre ^ mask) for centre in centres for mask in flip_masks}
    )
    settings = SimHashSettings(max_distance=distance, segment_bits=segment_bits)
    similar_pairs_df = find_similar_fingerprint_pairs(
        table(zip(fingerprints), "fingerprint bigint"), settings
    ).distinct()
    all_pairs = combinations(fingerprints, 2)
    expected = [
        (a, b) for a, b in all_pairs if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    assert_same_rows(similar_pairs_df, expected)


def test_connected_components_handles_chain_and_star_graphs(table):
    edges = [*pairwise(range(150)), *((-1, -n) for n in range(2, 3000))]
    edges += [(500, 501), (501, 500), (7, 7)]
    by_component = connected_components(table(edges, "a bigint, b bigint")).groupBy(
        "component"
    )
    components = by_component.agg({"node": "collect_list"}).collect()
    assert all(component in nodes for component, nodes in components)
    expected = [list(range(-2999, 0)), list(range(150)), [500, 501]]
    assert sorted(sorted(nodes) for _, nodes in components) == expected


def test_near_duplicate_clusters_match_brute_force(table):
    rows = [
        *EDGE_CASE_DOCS,
        *make_near_duplicate_chains(),
        (100, "ONE"),
        (101, "Two Words"),
        (102, "two\n\twords "),
    ]
    expected = [
        (n, to_signed_int64(fp), cluster_id)
        for n, fp, cluster_id in cluster_by_brute_force(rows)
    ]
    assert (
        len({cluster_id for *_, cluster_id in expected})
        < len({fp for _, fp, _ in expected}) - 20
    )
    docs = with_conflicting_columns(table(rows, DOCS_SCHEMA), "fingerprint")
    assert_same_rows(group_near_duplicates(docs), expected)


def test_deduplication_keeps_one_row_per_cluster(table):
    rows = [*EDGE_CASE_DOCS[:-1], *((n, "a flood of copies") for n in range(500))]
    docs = with_conflicting_columns(table(rows, DOCS_SCHEMA), "fingerprint", "first")
    deduplicated_df = drop_near_duplicates(docs)
    dropped_rows = {(901, ""), (902, EDGE_CASE_DOCS[2][1]), (None, None)}
    assert deduplicated_df.columns == docs.columns
    expected = {*EDGE_CASE_DOCS[:-1], (0, "a flood of copies")} - dropped_rows
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)
    assert drop_near_duplicates(docs.limit(0)).collect() == []


def test_near_duplicates_query_matches_brute_force(spark, dirty_dir):
    rows = (
        spark.read.parquet(f"{dirty_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (n, f"{fp:016x}", cluster_id)
        for n, fp, cluster_id in cluster_by_brute_force(rows)
    ]
    assert_same_rows(queries.near_duplicates(spark, dirty_dir), expected)
