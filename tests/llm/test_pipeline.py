import hashlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from corpus_pipeline import STAGES, main, run
from storescan.llm.queries import SECRET_CONF_KEY, read_table
from storescan.sources.scratch import materialize
from tests.llm.corpus import prose, with_conflicting_columns

# Dummy card number, for testing only.
CARD_NUMBER = "4111111111111111"


def test_each_stage_produces_expected_output(spark, documents):
    clean_docs = [
        {"text": prose(n, 200), "source": f"source {n % 3}"} for n in range(30)
    ]
    edge_cases = [
        {"doc_id": 100, "text": None},
        {"doc_id": 101, "text": ""},
        {"doc_id": 102, "text": "qqq zzz xxx kkk", "lang": None},
        {"doc_id": 103, "text": clean_docs[0]["text"] + " more"},
        *[
            {
                "doc_id": 104,
                "text": f"{prose('card', 20_000)} {CARD_NUMBER}",
                "source": None,
            }
        ]
        * 2,
        {"doc_id": 105, "text": clean_docs[1]["text"]},
        {"doc_id": None, "text": prose("nameless", 200), "lang": None},
    ]
    stage_dfs = [
        with_conflicting_columns(
            documents(*clean_docs, *edge_cases), "score", "kept", "kinds", "size", "ids"
        )
    ]
    for _, stage in STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], "")))
    assert all(df.columns == stage_dfs[0].columns for df in stage_dfs[:-1])
    filtered, deduplicated, redacted, mixed, tokenized = (
        df.collect() for df in stage_dfs[1:]
    )

    assert {row.doc_id for row in filtered} == {*range(30), 103, 104, 105, None}
    assert sorted(str(row.doc_id) for row in deduplicated) == sorted(
        map(str, [*range(30), 104, None])
    )
    assert [row.doc_id for row in set(redacted) - set(deduplicated)] == [104]
    assert not any(CARD_NUMBER in row.text for row in redacted)
    assert set(mixed) <= set(redacted) and len(mixed) > len(redacted)
    digests = [hashlib.sha256(row.text.encode()).hexdigest() for row in mixed]
    assert sorted(row.decoded_sha256 for row in tokenized) == sorted(digests)


def test_runs_end_to_end_on_sample_data(spark, tiny_dir):
    tokens_df = run(spark, tiny_dir)
    num_docs, min_tokens = tokens_df.agg(
        count_distinct("doc_id"), F.min("n_tokens")
    ).first()
    assert 0.5 < num_docs / read_table(spark, tiny_dir).count() < 1
    assert min_tokens > 0


def test_empty_input(spark, documents, tmp_path):
    documents().write.parquet(str(tmp_path / "documents.parquet"))
    assert run(spark, str(tmp_path)).isEmpty()


def test_cli_requires_secret_and_language_labels(
    spark, documents, settings, tmp_path, capsys
):
    settings({"spark.sql.session.timeZone": "UTC"})
    documents({"text": "word", "lang": None}).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    (tmp_path / "secret").write_text("made up for the test")
    path_args = [str(tmp_path), str(tmp_path / "out")]
    secret_arg = f"--secret-file={tmp_path}/secret"
    try:
        for options, expected_error in (
            ([], "give a secret"),
            ([secret_arg], "no document has a lang"),
        ):
            with pytest.raises(SystemExit):
                main(path_args + options)
            assert expected_error in capsys.readouterr().err
    finally:
        spark.conf.unset(SECRET_CONF_KEY)
