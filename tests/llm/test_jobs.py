"""Test the full-table jobs and the corpus pipeline on sample, edge-case and empty inputs."""

import hashlib
import zlib
from collections import Counter
from functools import partial

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    documents,
    create_df,
    make_edge_case_documents,
    prose,
    run_sql,
    with_clashing_columns,
)
from worthline.llm import bpe, jobs
from worthline.session import run_concurrently

PER_DOCUMENT_JOBS = (
    jobs.document_shards,
    jobs.language_model_scores,
    jobs.toxicity_scores,
    jobs.secret_spans,
    jobs.source_mix,
    jobs.token_digests,
    jobs.near_duplicate_classes,
    jobs.quality_verdicts,
    jobs.language_predictions,
)

# Dummy credential for tests.
HEX = "0123456789abcdef"


def run_all(spark, job_fns, input_dir: str) -> dict:
    return dict(
        zip(
            job_fns,
            run_concurrently(
                spark,
                [
                    partial(lambda job: job(spark, input_dir).collect(), job)
                    for job in job_fns
                ],
            ),
        )
    )


@pytest.fixture(scope="module")
def on_odd_rows(spark, odd_corpus):
    return run_all(spark, PER_DOCUMENT_JOBS, odd_corpus)


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_empty_input_returns_no_rows(spark, corpus):
    assert not any(
        run_all(
            spark,
            (*PER_DOCUMENT_JOBS, jobs.nearest_embeddings, corpus_pipeline.run),
            corpus(),
        ).values()
    )


@pytest.mark.parametrize("job", PER_DOCUMENT_JOBS)
def test_returns_one_result_per_edge_case_row(on_odd_rows, job):
    assert Counter(row.doc_id for row in on_odd_rows[job]) == Counter(
        row.get("doc_id") for row in make_edge_case_documents()
    )
    assert all(None not in row for row in on_odd_rows[job] if row.doc_id is not None)


def test_unigram_scores_match_reference_sql(on_odd_rows, odd_corpus):
    actual = sorted(
        (row[:6] for row in on_odd_rows[jobs.language_model_scores]), key=repr
    )
    expected = sorted(run_sql("unigram_scores", odd_corpus), key=repr)
    assert actual == [
        (*counts, pytest.approx(score, rel=1e-9)) for *counts, score in expected
    ]


def test_text_statistics_match_reference_sql(
    spark, on_odd_rows, odd_corpus, sample_dir
):
    results = {
        odd_corpus: on_odd_rows[jobs.quality_verdicts],
        sample_dir: jobs.quality_verdicts(spark, sample_dir).collect(),
    }
    for input_dir, rows in results.items():
        assert Counter(row[:7] for row in rows) == Counter(
            run_sql("text_statistics", input_dir)
        )


def test_digests_are_computed_over_full_text(on_odd_rows):
    tokenizer = bpe.Tokenizer()
    texts = [row.get("text") or "" for row in make_edge_case_documents()]
    expected_records = Counter(
        (len(text.encode()) + 8, zlib.crc32(text.encode()), "key") for text in texts
    )
    assert (
        Counter(row[1:4] for row in on_odd_rows[jobs.document_shards])
        == expected_records
    )
    assert all(
        row.grown_shard in (row.shard, 24) for row in on_odd_rows[jobs.document_shards]
    )
    ids = [
        b"".join(
            int(token_id).to_bytes(4, "little") for token_id in tokenizer.encode(text)
        )
        for text in texts
    ]
    expected_digests = Counter(
        (len(packed) // 4, sha256(packed), sha256(text.encode()))
        for packed, text in zip(ids, texts)
    )
    assert (
        Counter(row[1:] for row in on_odd_rows[jobs.token_digests]) == expected_digests
    )


def test_learned_secret_formats_extend_baseline_spans(spark, corpus):
    fake_keys = [sha256(bytes([i]))[:40].upper() for i in range(60)]
    texts = [
        f"token={HEX} and {fake_keys[0]}",
        *[f"{prose(1, 20)} secret: {key}" for key in fake_keys[1:]],
    ]
    row = min(jobs.secret_spans(spark, corpus(documents=documents(texts))).collect())
    assert row == (
        0,
        1,
        0,
        1,
        sha256(b"assign:0:22,hex:6:22"),
        "assign:0:22,hex:6:22,like_assign:27:67",
    )


def test_model_performance_on_held_out_documents(spark, larger_sample_dir):
    def collect_held_out(job, table: str):
        joined_df = job(spark, larger_sample_dir).join(
            jobs.read_table(spark, larger_sample_dir, table), "doc_id"
        )
        return joined_df.where("held_out").toPandas()

    cases = [
        (jobs.language_model_scores, "labels"),
        (jobs.toxicity_scores, "labels"),
        (jobs.language_predictions, "documents"),
    ]
    scores, toxicity, languages = run_concurrently(
        spark, [partial(collect_held_out, *args) for args in cases]
    )
    assert scores.score.sum() > scores.base_score.sum()
    assert (toxicity.predicted == toxicity.toxic).mean() > 0.93
    assert (languages.lang_pred == languages.lang).mean() > 0.98


def test_pipeline_applies_every_stage(spark, corpus):
    texts = [
        prose(seed, 120) + " grumbol snarfit grumbol" * (seed % 10 == 0)
        for seed in range(200)
    ]
    texts[2], texts[3] = texts[1], texts[1] + " more"
    texts[5] += f" password={HEX}"
    docs = [row | {"source": "ab"[row["doc_id"] >= 100]} for row in documents(texts)]
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id % 10 == 0)} for doc_id in range(100)
    ]
    rows = corpus_pipeline.run(spark, corpus(documents=docs, labels=labels)).collect()
    assert {row.doc_id for row in rows if row.source == "a"} == {
        doc_id for doc_id in range(100) if doc_id % 10
    } - {2, 3}
    assert all(row.doc_id % 10 and row.round_trip for row in rows)
    assert Counter(row.source for row in rows) == {"a": 127, "b": 51}
    redacted = next(
        bpe.Tokenizer().decode(np.array(row.token_ids))
        for row in rows
        if row.doc_id == 5
    )
    assert redacted.decode() == texts[5].replace(HEX, "[SECRET]")


def test_stages_preserve_input_schema(spark, scratch, odd_corpus):
    docs = input_df = with_clashing_columns(
        create_df(spark, make_edge_case_documents()),
        "score",
        "predicted",
        "secrets",
        "shard",
        "token_ids",
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = scratch.stage(stage(spark, docs, odd_corpus))
        assert docs.dtypes == input_df.dtypes
    assert_clashing_columns_preserved(docs.collect())
    assert all(
        row.round_trip
        for row in corpus_pipeline.tokenize(spark, input_df, odd_corpus).collect()
    )
