from collections import Counter

import corpus_pipeline
from fieldcast.llm import decontamination
from fieldcast.llm.tasks import store
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    SYLLABLES,
    generate_text,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_SCHEMA = "item_id bigint, text string"


def test_each_stage_processes_previous_stage_output(spark, table, tmp_path):
    item = generate_text(30, "item")
    languages = list(SYLLABLES) * 20
    clean_rows = [
        (n, generate_text(120, n, lang), lang, f"s{n % 4}", 1)
        for n, lang in enumerate(languages)
    ]
    duplicate_row = (100, clean_rows[0][1].upper(), None, "s0", 1)
    contaminated_row = (101, f"{generate_text(99, -1)} {item}", None, None, None)
    edge_case_rows = [
        (*row, None, None, None) for row in EDGE_CASE_DOCS if row[0] not in (904, 905)
    ]
    table([(1, item), (2, None)], BENCHMARK_SCHEMA).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    docs = with_conflicting_columns(
        table(
            [*clean_rows, duplicate_row, contaminated_row, *edge_case_rows],
            DOCUMENTS_SCHEMA,
        ),
        "score",
        "leaks",
    )
    input_dtypes, id_counts_by_stage = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = store(stage(spark, docs, str(tmp_path)), name)
        id_counts_by_stage.append(
            Counter(row.doc_id for row in docs.select("doc_id").collect())
        )

    language_filtered, deduplicated, decontaminated, mixed, tokenized = (
        id_counts_by_stage
    )
    assert set(language_filtered) == {
        *range(60),
        100,
        101,
        906,
        None,
        -(2**63),
        2**63 - 1,
    }
    assert language_filtered - deduplicated == Counter([100, 906])
    assert deduplicated - decontaminated == Counter([101])
    assert decontaminated < mixed < decontaminated + decontaminated
    assert tokenized == mixed


def test_pipeline_handles_empty_input(spark, table, tmp_path):
    for name, schema in [
        ("documents", DOCUMENTS_SCHEMA),
        ("benchmark", BENCHMARK_SCHEMA),
    ]:
        table([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (result.columns, result.count()) == (
        ["doc_id", "start", "n_tokens", "ids_crc32"],
        0,
    )


def test_decontamination_fits_vocabulary_on_all_documents(
    spark, table, tmp_path, monkeypatch
):
    # Synthetic corpus: each document contains a unique word.
    item = generate_text(30, "item")
    fitted_spaces = []
    original_fit = decontamination.fit_latent_space
    rows = [(n, f"word{n}", None, None, None) for n in range(3000)] + [
        (-1, item, None, None, None)
    ]
    table([(1, item)], BENCHMARK_SCHEMA).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    def fit_spy(*args):
        fitted_spaces.append(original_fit(*args))
        return fitted_spaces[-1]

    monkeypatch.setattr(decontamination, "fit_latent_space", fit_spy)
    decontaminated_df = corpus_pipeline.decontaminate(
        spark, table(rows, DOCUMENTS_SCHEMA), str(tmp_path)
    )
    assert sorted(row.doc_id for row in decontaminated_df.collect()) == list(
        range(3000)
    )
    assert set(fitted_spaces[0].vocabulary.to_pylist()) >= {
        f"word{n}" for n in range(3000)
    }
