"""Tests for the corpus pipeline, using a synthetic corpus with one injected case per stage."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests import made_up
from tests.llm.corpus import make_text, table
from tests.support import SimulatedCrash, to_sorted_pandas, stop_before_writing
from wickline.llm.byte_bpe import ByteBpe
from wickline.llm.tables import BENCHMARK, DOCUMENTS, LABELS

INSULT = "grobnik, you snarfle wuzzock"
QUESTION = make_text(20, 500)
INJECTED_DOCS = {
    100: f"{make_text(99, 100)} {INSULT}",
    101: make_text(99, 100),
    102: f"{make_text(99, 100)} Then {make_text(20, 102)}",
    103: f"{make_text(99, 103)} {QUESTION.upper()}",
    104: f"{make_text(99, 104)} Ask a.person@example.org now.",
    105: "",
    106: None,
    107: make_text(50_000, 107),
}


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = {
        n: make_text(80, n) if n % 4 else f"{make_text(80, n)} {INSULT}"
        for n in range(100)
    } | INJECTED_DOCS
    made_up.write_source_rows(
        data_dir,
        DOCUMENTS,
        [
            (n, text, None, "made up", len(text or ""))
            for n, text in [*texts.items(), (105, "")]
        ],
    )
    made_up.write_source_rows(
        data_dir, LABELS, [(n, None, int(n % 4 == 0)) for n in range(100)]
    )
    return made_up.write_source_rows(data_dir, BENCHMARK, [(1, QUESTION)])


def test_each_stage_consumes_previous_stage_output(spark, corpus, tmp_path):
    tokens_df = corpus_pipeline.run(spark, corpus, str(tmp_path))
    outputs = [
        to_sorted_pandas(spark.read.parquet(str(tmp_path / name)), "doc_id")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    non_toxic_ids = [n for n in range(100) if n % 4]
    assert [output.doc_id.tolist() for output in outputs] == [
        [*non_toxic_ids, *retained_ids, 105, 106, 107]
        for retained_ids in (
            [101, 102, 103, 104, 105],
            [101, 103, 104],
            [101, 104],
            [101, 104],
        )
    ]
    assert all(list(output) == list(DOCUMENTS.schema) for output in outputs)
    unredacted, redacted = (output.text.fillna("") for output in outputs[2:])
    assert redacted.equals(unredacted.str.replace("a.person@example.org", "<EMAIL>"))
    assert outputs[3].n_chars.tolist() == redacted.str.len().tolist()
    assert (
        to_sorted_pandas(ByteBpe().decode(tokens_df), "doc_id").decoded.tolist()
        == redacted.str.encode("utf-8").tolist()
    )


def test_same_run_id_resumes_and_other_run_ids_restart(
    spark, corpus, tmp_path, monkeypatch
):
    executed_stages = []

    def make_filter_stage(divisor):
        def stage(spark, docs_df, sf_dir):
            executed_stages.append(divisor)
            return docs_df.where(f"doc_id % {divisor} != 0")

        return stage

    def run_pipeline(run_id):
        executed_stages.clear()
        return sorted(
            to_sorted_pandas(
                corpus_pipeline.run(spark, corpus, str(tmp_path), run_id)
            ).doc_id
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", make_filter_stage(2)), ("second", make_filter_stage(3))],
    )
    expected_ids = [n for n in range(108) if n % 2 and n % 3]
    with pytest.raises(SimulatedCrash), stop_before_writing("second"):
        run_pipeline("monday")
    for run_id, expected_stages in [
        ("monday", [3]),
        ("monday", []),
        ("tuesday", [2, 3]),
        (None, [2, 3]),
    ]:
        assert (run_pipeline(run_id), executed_stages) == (
            expected_ids,
            expected_stages,
        )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input_null_rows_and_extra_columns(
    spark, corpus, name, stage
):
    for rows in ([], [(), (1, make_text(60, 1))]):
        docs_df = table(spark, DOCUMENTS, rows).withColumns(
            {col_name: lit(1) for col_name in ("kept", "toxicity", "n_tokens")}
        )
        assert len(to_sorted_pandas(stage(spark, docs_df, corpus))) == len(rows)
