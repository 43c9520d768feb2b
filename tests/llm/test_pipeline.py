"""Test that each stage removes exactly its target records and that all jobs handle empty tables."""

import random

import pytest

import corpus_pipeline
from tests.compare import to_sorted_rows
from tests.llm.corpus import sha256, write_tables
from tillstream.llm import jobs
from tillstream.llm.tables import read_corpus_table
from tillstream.sources.scratch import materialize

EXPECTED_SCHEMAS = {
    jobs.page_main_text: "page_id:bigint,url:string,text:string,n_chars:bigint",
    jobs.document_tokens: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    jobs.benchmark_overlap: (
        "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint,items_sha256:string,"
        "contaminated:boolean"
    ),
    jobs.deduplicated_lines: "doc_id:bigint,n_lines:bigint,n_dropped:bigint,kept_sha256:string",
    jobs.url_verdicts: (
        "page_id:bigint,host:string,path:string,rule:string,verdict:string,pattern:string"
    ),
    jobs.toxicity_scores: (
        "doc_id:bigint,held_out:boolean,score:double,predicted:int,offending_sentences:string"
    ),
    jobs.simhash_groups: "doc_id:bigint,fingerprint:string,component_id:bigint",
    jobs.secret_spans: (
        "doc_id:bigint,n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,spans:string"
    ),
    jobs.nearest_vectors: "query_id:bigint,rank:int,vec_id:bigint,score:bigint",
    corpus_pipeline.run: (
        "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string,token_ids:array<int>"
    ),
}


@pytest.mark.parametrize("job", EXPECTED_SCHEMAS, ids=lambda job: job.__name__)
def test_empty_input_produces_no_rows(spark, empty_corpus_dir, job):
    result = job(spark, empty_corpus_dir)
    assert result.schema.simpleString() == f"struct<{EXPECTED_SCHEMAS[job]}>"
    assert result.collect() == []


def test_empty_conversations_table_produces_no_examples(spark, empty_corpus_dir):
    turns = read_corpus_table(spark, empty_corpus_dir, "conversations")
    assert jobs.compute_chat_example_digests(turns).collect() == []


def test_each_stage_removes_only_its_target_records(spark, tmp_path):
    rng = random.Random(11)

    # The text and the toxic term are synthetic test data.
    def make_text(n_words):
        return " ".join(f"w{rng.randrange(50)}" for _ in range(n_words))

    clean = {doc_id: make_text(80) for doc_id in range(60)} | {
        60: make_text(3000),
        61: None,
    }
    toxic = {
        doc_id: f"{make_text(30)} snarglewort {make_text(30)}"
        for doc_id in range(100, 120)
    }
    benchmark_text = make_text(25)
    unique_line = make_text(40)
    injected = {
        200: f"{clean[0]}\n{unique_line}",
        201: f"{clean[60]} more",
        202: f"{make_text(9)} {benchmark_text}",
    }
    data_dir = write_tables(
        tmp_path,
        documents=list((clean | toxic | injected).items()),
        labels=[(doc_id, 1, int(doc_id in toxic)) for doc_id in clean | toxic],
        benchmark=[(1, benchmark_text)],
    )

    docs = original = read_corpus_table(spark, data_dir, "documents")
    expected = clean | toxic | injected
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [toxic, [], [201], [202]]
    ):
        docs = materialize(stage(spark, docs, data_dir))
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in dropped_ids
        }
        assert docs.dtypes == original.dtypes
        assert to_sorted_rows(docs.select("doc_id")) == [
            (doc_id,) for doc_id in expected
        ]
    assert docs.filter("n_chars != length(text)").isEmpty()

    tokens = corpus_pipeline.run(spark, data_dir).select("doc_id", "decoded_sha256")
    expected[200] = unique_line
    assert to_sorted_rows(tokens) == [
        (doc_id, sha256(text or "")) for doc_id, text in expected.items()
    ]
