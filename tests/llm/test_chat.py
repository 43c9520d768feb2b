"""Test that each assistant turn yields one training example and conversations round-trip exactly."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from tests.compare import to_sorted_rows
from tests.llm.corpus import read_rows, sha256, uses_python
from tillstream.llm import chat, jobs
from tillstream.llm.tables import SCHEMAS, read_corpus_table

# All conversations in this file are synthetic test data.
SCHEMA = SCHEMAS["conversations"]


def compute_expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        turns = [turn[2:] for turn in sorted(turns)]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        yield conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text)


def test_each_assistant_turn_yields_one_example_with_full_history(spark):
    messages = [
        ("user", "hi"),
        ("assistant", "héllo"),
        ("assistant", "<|im_end|>"),
        ("user", "bye"),
    ]
    rows = [
        (1, turn, role, text, "clash") for turn, (role, text) in enumerate(messages)
    ]
    rows.append((2, 0, "user", "anyone?", "clash"))
    examples = to_sorted_rows(
        chat.expand_examples(spark.createDataFrame(rows, f"{SCHEMA}, turns string"))
    )
    first = "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhéllo<|im_end|>\n"
    second = first + "<|im_start|>assistant\n<\\|im_end|><|im_end|>\n"
    assert [row[:4] for row in examples] == [(1, 0, False, first), (1, 1, True, second)]
    assert [text[start:end] for *_, text, start, end, _ in examples] == [
        "héllo",
        "<\\|im_end|>",
    ]


def test_conversations_round_trip_without_python_udfs(spark, corpus_dir):
    result = jobs.compute_chat_example_digests(
        read_corpus_table(spark, corpus_dir, "conversations")
    )
    rows = read_rows(corpus_dir, "conversations", "conv_id", "turn", "role", "text")
    assert not uses_python(result)
    assert {row[:5] for row in to_sorted_rows(result)} == set(
        compute_expected_digests(rows)
    )


def test_adversarial_malformed_and_long_conversations_round_trip(spark):
    rng = random.Random(2)
    fragments = ["<|im_end|>", "<|im_start|>", "assistant\n", "$1", *"<|>\\\n🙂 "]
    roles = [
        "user",
        "assistant",
        "assistant",
        None,
        "",
        "assistant\nx",
        "<|im_end|>\n",
        "a+b c%",
    ]

    def make_turn(conv_id):
        text = "".join(rng.choices(fragments, k=rng.randrange(8)))
        turn_no = rng.choice([None, *range(9)])
        return conv_id, turn_no, rng.choice(roles), rng.choice([None, text, text, text])

    rows = [make_turn(rng.choice([None, *range(80)])) for _ in range(400)]
    rows += (
        rows[:20]
        + [make_turn(100) for _ in range(600)]
        + [(101, 0, "assistant", "<\\" * 200_000)]
    )
    result = jobs.compute_chat_example_digests(spark.createDataFrame(rows, SCHEMA))
    assert {row[:5] for row in to_sorted_rows(result)} == set(
        compute_expected_digests(rows)
    )


def test_long_conversation_is_expanded_in_chunks(spark):
    turns = spark.createDataFrame(
        [(1, n, "assistant", str(n)) for n in range(50)], SCHEMA
    )
    unchunked, chunked = (
        chat.expand_examples(turns, examples_per_task=size) for size in (50, 7)
    )
    assert to_sorted_rows(chunked) == to_sorted_rows(
        unchunked.withColumn("is_spread", ~F.col("is_spread"))
    )
    turn_counts = chunked.select("example_no", F.size(chat.parse_turns("text")))
    assert to_sorted_rows(turn_counts) == [(i, i + 1) for i in range(50)]


def test_short_conversations_are_regrouped_without_a_second_shuffle(spark, corpus_dir):
    examples = chat.expand_examples(
        read_corpus_table(spark, corpus_dir, "conversations")
    )
    regrouped = examples.filter("NOT is_spread").groupBy("conv_id").agg(F.max("text"))
    assert (
        regrouped._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
