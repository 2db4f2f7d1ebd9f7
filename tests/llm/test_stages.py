import json

import pytest

from tagshelf.llm.corpus import checkpoint_and_clean_shuffle
from tagshelf.llm.stages import run_stages
from tagshelf.sources.files import exists
from tests.llm.support import make_documents_df
from tests.support import collect_sorted_rows


@pytest.fixture
def corpus(spark, tmp_path):
    make_documents_df(spark, [(n, "text") for n in range(6)]).write.parquet(
        str(tmp_path / "in" / "documents.parquet")
    )
    return str(tmp_path / "in")


def make_filter_stage(condition):
    return lambda spark, docs, folder: docs.filter(condition)


def failing(spark, docs, folder):
    return docs.filter("raise_error('this stage fails') IS NULL")


def test_failed_run_resumes_after_last_completed_stage(spark, corpus, tmp_path):
    work_dir = tmp_path / "work"
    with pytest.raises(Exception, match="this stage fails"):
        run_stages(
            spark,
            [("even", make_filter_stage("doc_id % 2 = 0")), ("late", failing)],
            corpus,
            work_dir,
        )
    resumed_df = run_stages(
        spark,
        [("even", failing), ("late", make_filter_stage("doc_id > 0"))],
        corpus,
        work_dir,
    )
    assert collect_sorted_rows(resumed_df, "doc_id") == [(2,), (4,)]
    assert [
        json.loads(manifest_path.read_text())["rows"]
        for manifest_path in sorted(work_dir.glob("*.json"))
    ] == [3, 2]


def test_rejects_work_dir_from_different_corpus(spark, corpus, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    run_stages(spark, [("all", make_filter_stage("true"))], corpus, tmp_path / "work")
    with pytest.raises(ValueError, match="new work folder"):
        run_stages(
            spark,
            [("all", make_filter_stage("true"))],
            str(tmp_path),
            tmp_path / "work",
        )


def test_completed_stage_deletes_intermediate_checkpoints(spark, corpus):
    checkpoint_files = []

    def checkpoint_stage(spark, docs, folder):
        checkpointed_df = checkpoint_and_clean_shuffle(docs)
        checkpoint_files.extend(checkpointed_df.inputFiles())
        return checkpointed_df

    assert run_stages(spark, [("storing", checkpoint_stage)], corpus).count() == 6
    assert checkpoint_files and not any(
        exists(spark, path) for path in checkpoint_files
    )
