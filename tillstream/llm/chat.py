"""Chat formatting by prefix-target expansion, with built-in functions only.

Every assistant turn becomes an example of its own: all earlier turns are its context, and only the
reply is trained on. A turn is written as ``<|im_start|>role\\ntext<|im_end|>\\n``.

No text can forge a marker, because each ``<|`` in it gains a backslash, as does one that has some
already: ``<|`` becomes ``<\\|``, and that becomes ``<\\\\|``. Roles are percent-encoded.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.text import coalesce_to_empty

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_REPLY_START = f"{TURN_START}assistant\n"


def expand_examples(
    turns: DataFrame, keep_unanswered: bool = False, examples_per_task: int = 32
) -> DataFrame:
    """Examples ``(conv_id, example_no, is_last, text, loss_start, loss_end)`` from rows of turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. The loss
    mask covers the reply's text, in code points from 0 with the end excluded.
    With ``keep_unanswered``, a conversation that does not end in a reply gives one more example,
    which holds all its turns under an empty mask.

    Turns go by ``turn`` with nulls last, then by role and text. Repeated rows are turns of their
    own, null roles and texts are empty, and rows without ``conv_id`` form one conversation.

    An example is one value, so a conversation must fit in one, as a document must. Its examples
    together are quadratic in its length, so they are made ``examples_per_task`` at a time. The
    further column ``is_spread`` marks those of a conversation that took several tasks. The other
    examples are still partitioned by ``conv_id``, and can be grouped by it without a shuffle.
    """
    conversations = _render_turns(turns).withColumn(
        "ends", _get_example_turn_counts(keep_unanswered)
    )
    conversations = conversations.withColumn("last", F.size("ends") - 1).filter(
        F.col("last") >= 0
    )
    is_short = F.col("last") < examples_per_task
    firsts = F.sequence(F.lit(0), "last", F.lit(examples_per_task))
    last_of_share = F.least(F.col("first") + examples_per_task - 1, "last")
    spread = (
        conversations.filter(~is_short)
        .withColumn("first", F.explode(firsts))
        .withColumns(
            {"turns": _get_example_turns(last_of_share), "is_spread": F.lit(True)}
        )
        .repartition("conv_id", "first")
    )
    whole = conversations.filter(is_short).selectExpr(
        "*", "0 AS first", "false AS is_spread"
    )

    number = F.col("example_no")
    examples = (
        whole.unionByName(spread)
        .withColumn("example_no", F.explode(F.sequence("first", last_of_share)))
        .withColumn("is_last", number == F.col("last"))
        .withColumn("text", F.array_join(_get_example_turns(number), ""))
        .withColumn("target", F.element_at("turns", F.col("ends")[number]))
    )
    end = F.length("text") - len(TURN_END)
    reply_start = F.length("text") - F.length("target") + len(_REPLY_START)
    start = F.when(F.col("target").startswith(_REPLY_START), reply_start).otherwise(end)
    mask = start.alias("loss_start"), end.alias("loss_end")
    return examples.select(
        "conv_id", "example_no", "is_last", "text", *mask, "is_spread"
    )


def parse_turns(formatted: Column | str) -> Column:
    """The array of ``(role, text)`` that a formatted text was made from."""

    def parse(turn: Column) -> Column:
        head = F.substring_index(turn, "\n", 1)
        role = F.url_decode(F.substr(head, F.lit(len(TURN_START) + 1)))
        text = _unescape(F.substr(turn, F.length(head) + 2))
        return F.struct(role.alias("role"), text.alias("text"))

    return F.transform(
        F.array_remove(F.split(formatted, re.escape(TURN_END)), ""), parse
    )


def extract_loss_text(
    formatted: Column, loss_start: Column, loss_end: Column
) -> Column:
    """The original text that lies under an example's loss mask."""
    return _unescape(F.substr(formatted, loss_start + 1, loss_end - loss_start))


def _render_turns(turns: DataFrame) -> DataFrame:
    """Each conversation's ``turns``, in order and written in the template."""

    def render(turn: Column) -> Column:
        parts = F.url_encode(turn.role), F.lit("\n"), _escape(turn.text)
        return F.concat(F.lit(TURN_START), *parts, F.lit(TURN_END))

    role, text = (coalesce_to_empty(name).alias(name) for name in ("role", "text"))
    in_order = F.sort_array(
        F.collect_list(F.struct(F.isnull("turn"), "turn", role, text))
    )
    return turns.groupBy("conv_id").agg(F.transform(in_order, render).alias("turns"))


def _get_example_turn_counts(keep_unanswered: bool) -> Column:
    """For each example of a conversation, the number of turns that it holds."""

    def end(turn: Column, index: Column) -> Column:
        closes = F.lit(keep_unanswered) & (index == F.size("turns") - 1)
        return F.when(turn.startswith(_REPLY_START) | closes, index + 1)

    return F.array_compact(F.transform("turns", end))


def _get_example_turns(example_no: Column) -> Column:
    return F.slice("turns", 1, F.col("ends")[example_no])


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*\|)", r"<\\$1")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*\|)", r"<$1")
