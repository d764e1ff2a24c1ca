import os

import pytest

import corpus_pipeline
from spinney.llm.corpus import SCHEMAS, read_corpus
from spinney.scratch import materialize
from tests.llm.samples import prose, with_clashing_columns
from tests.support import collect, create_df

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)


def write_corpus(spark, corpus_dir, **tables):
    for name, rows in tables.items():
        create_df(spark, rows, SCHEMAS[name]).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    bodies = [prose(seed, 80, "abcdef") for seed in range(7)]
    footer = prose(10, 8, "abcdef")
    benchmark_item = prose(11, 30, "abcdef")
    texts = [
        None,
        "123",
        f"{bodies[0]}\n{footer}",
        footer,
        f"{footer}\n{bodies[1]}",
        bodies[2],
        f"{bodies[2]} fade",
    ]
    texts += [
        f"{bodies[3]} {benchmark_item} {bodies[4]}",
        prose(12, 6000, "abcdef"),
        bodies[5],
    ]
    rows = [
        (doc_id, text, "en", None, len(text or "")) for doc_id, text in enumerate(texts)
    ]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        documents=[*rows, rows[-1], (None,) * 5],
        benchmark=[(1, benchmark_item)],
    )

    docs = read_corpus(spark, corpus_dir)
    remaining_ids = set(range(len(texts)))
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, ({0, 1}, {3}, {6}, {7})
    ):
        docs = materialize(stage(spark, with_clashing_columns(docs), corpus_dir))
        output_rows, remaining_ids = collect(docs), remaining_ids - dropped_ids
        assert docs.dtypes == read_corpus(spark, corpus_dir).dtypes, name
        assert sorted(row.doc_id for row in output_rows) == sorted(remaining_ids), name
        assert all(row.n_chars == len(row.text) for row in output_rows), name
    assert [row.text for row in sorted(output_rows)[:2]] == [bodies[0], texts[4]]
    pieces = collect(corpus_pipeline.pack_sequences(spark, docs, corpus_dir))
    assert {piece.doc_id for piece in pieces} == remaining_ids and max(
        piece.length for piece in pieces
    ) == 4096
    assert sorted(collect(corpus_pipeline.run(spark, corpus_dir))) == sorted(pieces)


def test_detects_benchmark_contamination_after_line_dedup(spark, tmp_path):
    first_line, middle_line, last_line = (prose(seed, 14) for seed in (10, 11, 12))
    benchmark_item = f"{first_line}\n{middle_line}\n{last_line}"
    texts = [
        f"{prose(seed)} {benchmark_item} {prose(seed + 0.5)}" for seed in range(3)
    ] + [prose(3)]
    rows = [(doc_id, text, "en", None, len(text)) for doc_id, text in enumerate(texts)]
    corpus_dir = write_corpus(
        spark, tmp_path, documents=rows, benchmark=[(1, benchmark_item)]
    )

    deduped_df = materialize(
        corpus_pipeline.remove_shared_lines(
            spark, read_corpus(spark, corpus_dir), corpus_dir
        )
    )
    assert [middle_line in row.text for row in sorted(collect(deduped_df))] == [
        False,
        False,
        True,
        False,
    ]
    decontaminated_df = corpus_pipeline.remove_benchmark_leaks(
        spark, deduped_df, corpus_dir
    )
    assert [row.doc_id for row in collect(decontaminated_df)] == [3]


def test_empty_corpus(spark, tmp_path):
    assert not collect(
        corpus_pipeline.run(
            spark, write_corpus(spark, tmp_path, documents=[], benchmark=[])
        )
    )


def test_language_filter_preserves_unlabelled_corpus(spark, tmp_path, caplog):
    rows = [(doc_id, prose(doc_id), None, None, None) for doc_id in range(3)]
    corpus_dir = write_corpus(spark, tmp_path, documents=rows)
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, read_corpus(spark, corpus_dir), corpus_dir
    )
    assert sorted(collect(filtered_df)) == rows
    assert "has a label" in caplog.text


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[1:])
def test_downstream_stages_handle_dirty_rows(spark, tmp_path, name, stage):
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate([None, "", prose(1), prose(2, 5000)])
    ]
    dirty_rows = [
        *rows,
        rows[2],
        (2, "", "en", "other", 0),
        (None, prose(3), "en", None, 7),
    ]
    corpus_dir = write_corpus(
        spark, tmp_path, documents=dirty_rows, benchmark=[(1, prose(9)), (None, None)]
    )
    output_rows = collect(
        stage(spark, with_clashing_columns(read_corpus(spark, corpus_dir)), corpus_dir)
    )
    if name == "packing":
        assert sorted(row.doc_id for row in output_rows if row.start == 0) == [
            0,
            1,
            2,
            3,
        ]
    else:
        assert sorted(output_rows) == rows
