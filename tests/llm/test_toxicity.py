"""A model trained on document labels scores unseen documents and locates their toxic sentences."""

import os
import random
import tracemalloc
import zlib
from pathlib import Path

import pytest

from tests.compare import to_sorted_rows
from tests.llm.corpus import read_rows, write_tables
from tillstream.llm import jobs, toxicity

# The toxic words and all other texts in this file are synthetic test data.
TOXIC_WORDS = ["snarglewort", "flümpet"]
NEUTRAL_WORDS = (
    "the a river town bread walks sees green slowly under window letter".split()
)


def generate_corpus(size):
    rng = random.Random(9)
    for doc_id in range(size):
        sentences = [
            rng.choices(NEUTRAL_WORDS, k=6) for _ in range(rng.randrange(1, 12))
        ]
        if doc_id % 4 == 0:
            rng.choice(sentences)[2] = rng.choice(TOXIC_WORDS)
        yield doc_id, ". ".join(map(" ".join, sentences)), int(doc_id % 4 == 0)


@pytest.fixture(scope="module")
def labelled(spark):
    edge_cases = [
        (None, "no id", 1),
        (900, None, 1),
        (901, "no label", None),
        (902, "", 0),
        (902, "", 0),
    ]
    rows = [*generate_corpus(300), *edge_cases]
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


@pytest.fixture(scope="module")
def model(labelled):
    return toxicity.train(labelled, labelled)


def test_held_out_precision_and_recall(spark):
    data_dir = str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))
    labels = dict(read_rows(data_dir, "labels", "doc_id", "toxic"))
    outcomes = []
    for doc_id, held_out, score, predicted, _ in to_sorted_rows(
        jobs.toxicity_scores(spark, data_dir)
    ):
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= score <= 1 and predicted == (score >= 0.7)
        if held_out and doc_id in labels:
            outcomes.append((labels[doc_id], predicted))
    true_positives, false_negatives, false_positives = map(
        outcomes.count, [(1, 1), (1, 0), (0, 1)]
    )
    assert true_positives / (true_positives + false_negatives) > 0.85
    assert true_positives / (true_positives + false_positives) > 0.9


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    def compute_scores(flip_held_out):
        rows = list(generate_corpus(60))
        labels = [
            (n, 0, y ^ (flip_held_out and zlib.crc32(str(n).encode()) % 3 == 1))
            for n, _, y in rows
        ]
        documents = [row[:2] for row in rows]
        data_dir = write_tables(
            tmp_path_factory.mktemp("labels"), documents=documents, labels=labels
        )
        return to_sorted_rows(jobs.toxicity_scores(spark, data_dir))

    assert compute_scores(flip_held_out=False) == compute_scores(flip_held_out=True)


def test_locates_toxic_sentences_in_long_text(spark, model):
    clean_text = "Été 🙂 under the window. " * 40_000
    texts = [
        f"{clean_text}A FLÜMPET sees bread!\nthe river. you snarglewort",
        clean_text,
        "",
        None,
        "?!",
    ]
    docs_df = spark.createDataFrame(
        [(text, 1) for text in texts], "text string, toxicity int"
    )
    toxic_result, *clean_results = [
        row.toxicity for row in toxicity.score(docs_df, model).collect()
    ]
    flagged_sentences = [
        texts[0][sentence.start : sentence.end] for sentence in toxic_result.sentences
    ]
    assert flagged_sentences == ["A FLÜMPET sees bread!", "you snarglewort"]
    first_clean_prob, second_clean_prob = (
        1 - sentence.score for sentence in toxic_result.sentences
    )
    assert 1 - toxic_result.score == pytest.approx(
        first_clean_prob * second_clean_prob * (1 - clean_results[1].score)
    )
    assert all(result.score < 0.05 and not result.sentences for result in clean_results)


def test_splits_sentences_on_non_ascii_punctuation(spark, model):
    text = "河边的小镇。你是“snarglewort”！窗下的信。«flümpet»"
    [row] = toxicity.score(
        spark.createDataFrame([(text,)], "text string"), model
    ).collect()
    flagged_sentences = [
        text[sentence.start : sentence.end] for sentence in row.toxicity.sentences
    ]
    assert flagged_sentences == ["你是“snarglewort”！", "«flümpet»"]


def test_text_without_spaces_is_fully_scored_within_memory_limit(model):
    def score_text(text):
        return toxicity._score_texts([text], model, 0.25)[0]["score"]

    # Long tokens are hashed in chunks; the toxic word spans a chunk boundary.
    text = b"x" * (64 * toxicity._LETTERS_AT_ONCE - 5) + b"snarglewort" + b"x" * 9
    tracemalloc.start()
    full_score = score_text(text)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert full_score == pytest.approx(
        score_text(text[-30:])
    ) and full_score > 10 * score_text(b"")
    assert peak_bytes < 20 * len(text)


def test_drop_toxic_preserves_clean_rows(spark, model):
    clean_rows = [(None, None, 1), (1, "the town", 2), (1, "the town", 2)]
    rows = [*clean_rows, (1, "a snarglewort", 3)]
    docs_df = spark.createDataFrame(rows, "doc_id int, text string, toxicity int")
    assert to_sorted_rows(toxicity.drop_toxic(docs_df, model)) == clean_rows


def test_sampling_respects_document_and_byte_limits(labelled):
    labels_df = labelled.selectExpr("doc_id", "toxic AS y").filter("doc_id < 300")
    assert (
        len(
            toxicity._sample_per_label(labelled, labels_df, max_docs=5, max_bytes=10**6)
        )
        == 10
    )
    texts = toxicity._sample_per_label(
        labelled, labels_df, max_docs=500, max_bytes=1000
    )["text"].to_pylist()
    assert 0 < sum(map(len, texts)) <= 2000


@pytest.mark.parametrize("rows", ["toxic = 0", "doc_id >= 900"])
def test_model_trained_without_toxic_text_flags_nothing(labelled, rows):
    model = toxicity.train(labelled, labelled.filter(rows))
    scored_df = toxicity.score(labelled, model)
    assert scored_df.filter(
        "toxicity.score >= 0.7 OR size(toxicity.sentences) > 0"
    ).isEmpty()
