from collections import Counter

from corpus_pipeline import STAGES, main, run
from tagshelf.llm.corpus import checkpoint_and_clean_shuffle
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    split_words,
)
from tests.support import collect_sorted_rows


def test_each_stage_processes_full_output_of_previous_stage(spark):
    rows = [(n, generate_text(n, 150), "en", "abc"[n % 3]) for n in range(90)]
    low_quality_id = 100
    duplicate_id = 101
    near_duplicate_id = 102
    rows += [
        (low_quality_id, generate_text(low_quality_id, 150).replace(" ", "### ")),
        (duplicate_id, generate_text(1, 150)),
        (near_duplicate_id, generate_text(2, 151)),
    ]
    docs = make_documents_df(
        spark, [*rows, (103, generate_text("long", 50_000)), *EDGE_CASE_DOCUMENTS]
    ).selectExpr("*", "0L AS n_chars")
    columns, ids_by_stage = docs.columns, {}
    for name, stage in STAGES[:-1]:
        previous_docs, docs = docs, checkpoint_and_clean_shuffle(
            stage(spark, docs, "unused")
        )
        assert docs.columns == columns
        ids_by_stage[name] = Counter(
            doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")
        )

    assert ids_by_stage["quality_rules"] >= Counter(
        [*range(90), duplicate_id, near_duplicate_id, 103, 9006, 9006, 9007, 9007, None]
    )
    assert (
        ids_by_stage["quality_rules"]
        .keys()
        .isdisjoint([low_quality_id, 9001, 9002, 9003, 9004])
    )
    assert ids_by_stage["quality_rules"] - ids_by_stage["exact_dedup"] == Counter(
        [duplicate_id, 9006]
    )
    assert ids_by_stage["exact_dedup"] - ids_by_stage["near_dedup"] == Counter(
        [near_duplicate_id]
    )

    mixed_rows = collect_sorted_rows(docs, "text", "n_chars")
    words_before_mixing = sum(
        len(split_words(text)) for (text,) in collect_sorted_rows(previous_docs, "text")
    )
    assert (
        abs(
            sum(len(split_words(text)) for text, _ in mixed_rows)
            - 1.5 * words_before_mixing
        )
        <= 3
    )
    assert all(len(text) == n_chars for text, n_chars in mixed_rows)

    pieces_df = STAGES[-1][1](spark, docs, "unused")
    assert (
        Counter(
            doc_id
            for (doc_id,) in collect_sorted_rows(
                pieces_df.filter("start = 0"), "doc_id"
            )
        )
        == ids_by_stage["source_mixing"]
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert run(spark, str(tmp_path)).isEmpty()


def test_cli_writes_all_pieces_as_sequences(spark, tmp_path):
    make_documents_df(
        spark, [(n, generate_text(n, 150)) for n in range(20)]
    ).write.parquet(str(tmp_path / "documents.parquet"))
    data_dir = str(tmp_path)
    work_dir = str(tmp_path / "work")
    output_dir = str(tmp_path / "sequences")
    main(["--data", data_dir, "--work-dir", work_dir, "--output", output_dir])
    lengths_df = spark.read.parquet(output_dir).selectExpr("explode(piece_lengths)")
    assert lengths_df.count() >= 30
    assert collect_sorted_rows(lengths_df) == collect_sorted_rows(
        run(spark, data_dir, work_dir), "length"
    )
