"""Predefined ``(spark, data_dir) -> DataFrame`` jobs, each applying one operator to a whole table.

When an operator's output is large, its job reports counts and SHA-256 digests so results can be
compared across runs or engines. A ``<JOB>_SQL`` constant holds the equivalent DuckDB query.
"""

import os
from collections.abc import Iterable
from itertools import repeat
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm import bpe, chat, line_dedup, simhash, toxicity, url_filter
from tillstream.llm.decontamination import find_overlaps
from tillstream.llm.html_extraction import extract_main_text
from tillstream.llm.secret_scan import find_secrets
from tillstream.llm.tables import read_corpus_table
from tillstream.llm.text import coalesce_to_empty
from tillstream.llm.top_k import quantize, top_k

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

# Crawl policy rules: host (including subdomains), path prefix and verdict.
SITE_POLICY = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

# Blocked when no policy rule matches: adult, gambling, pharmacy, advertising and non-content URLs.
BLOCKED_PATTERNS = (
    *("||adult^", "^porn^", "^xxx^", "^escort^"),
    *("^casino^", "^poker^", "^bets^", "^betting^"),
    *("^cheap^pills^", "^viagra^", "^spam^farm^"),
    *("||ads^", "||adserver^", "/banner/*.gif^", "/click?*^affiliate^"),
    *("/wp-admin/", "/wp-login.php^", "/cart/add^", "^sessionid=", ".exe|"),
)

_BASE_SECRETS = ("assign", "access", "hex")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing the host's template and other boilerplate."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one training example per reply, with the text span used to compute the loss."""
    return chat.expand_examples(read_corpus_table(spark, data_dir, "conversations"))


def compute_chat_example_digests(turns: DataFrame) -> DataFrame:
    """Expand conversations into examples, then reconstruct and hash each conversation.

    Turns are parsed from the last example, and the loss text is concatenated from all loss masks
    in order.
    """
    examples = chat.expand_examples(turns, keep_unanswered=True)
    # Process separately so that only the few conversations split across tasks are shuffled again.
    unsplit_examples = examples.filter("NOT is_spread")
    split_examples = examples.filter("is_spread")
    return _reconstruct_conversations(unsplit_examples).union(
        _reconstruct_conversations(split_examples)
    )


def tokenize_round_trip(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's ``token_ids``, token count, and digests of the ids and decoded text.

    The vocabulary is read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
    environment variable.
    """
    ranks = bpe.read_ranks(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    return bpe.encode_and_decode(docs, ranks).select(
        "doc_id",
        _array_size("token_ids").alias("n_tokens"),
        _hash_array(F.col("token_ids")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with byte-level BPE and decode it again."""
    return tokenize_round_trip(read_corpus_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT DISTINCT is_item, id, hash(text) AS version, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)),
suffixes AS (
    SELECT is_item, id, start, n_words, list(word) OVER (
        PARTITION BY is_item, id, version ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS ahead
    FROM (SELECT is_item, id, version, len(words) AS n_words, unnest(words) AS word,
                 generate_subscripts(words, 1) AS start FROM texts)),
windows AS (
    SELECT DISTINCT id AS item_id, len(ahead) AS size, ahead AS phrase
    FROM suffixes WHERE is_item AND len(ahead) = least(n_words, 10)),
phrases AS (
    SELECT id, size, start, ahead[1 : size] AS phrase
    FROM suffixes, (SELECT DISTINCT size FROM windows) WHERE NOT is_item),
hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (SELECT id, item_id, unnest(range(start, start + size)) AS word
          FROM phrases JOIN windows USING (size, phrase))
    GROUP BY id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       hits.id IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item
"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark, in matched words and items."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = F.array_distinct(
        F.transform("overlap.matches", lambda m: m.item_id.cast("string"))
    )
    return find_overlaps(docs.select("doc_id", "text"), items).select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        _array_size(item_ids).alias("n_items"),
        _hash_array(F.sort_array(item_ids)).alias("items_sha256"),
        (F.col("overlap.n_hit") > 0).alias("contaminated"),
    )


DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped
    FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents; report line counts and a digest of the remaining text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    deduplicated_docs = line_dedup.apply_bitmaps(
        docs.select(
            "doc_id",
            "text",
            _array_size(F.split(coalesce_to_empty("text"), "\n")).alias("n_lines"),
        ),
        line_dedup.build_keep_bitmaps(docs),
        count_as="n_dropped",
    )
    digest = F.sha2(coalesce_to_empty("text"), 256).alias("kept_sha256")
    return deduplicated_docs.select("doc_id", "n_lines", "n_dropped", digest)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each URL by the longest matching policy ``rule``, falling back to a ``pattern``."""
    policy = _make_literal_dataframe(spark, SITE_POLICY, "host", "path", "verdict")
    blocklist = _make_literal_dataframe(
        spark, zip(BLOCKED_PATTERNS, repeat("block")), "pattern", "verdict"
    )
    rules = url_filter.build_site_rules(policy, priority=1).union(
        url_filter.build_pattern_rules(blocklist)
    )
    urls = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    rule, pattern = (
        F.when(F.col("priority") == priority, F.col("rule")) for priority in (1, 0)
    )
    return url_filter.classify_urls(urls, rules).select(
        "page_id",
        "host",
        "path",
        rule.alias("rule"),
        "verdict",
        pattern.alias("pattern"),
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the held-out third."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return toxicity.train(docs, labels.filter(~_is_held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and report offending sentences as ``start:end`` offsets."""
    docs = read_corpus_table(spark, data_dir, "documents")
    offsets = F.transform(
        "toxicity.sentences", lambda span: F.concat_ws(":", span.start, span.end)
    )
    return toxicity.score(docs, train_toxicity_model(spark, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "toxicity.score",
        (F.col("toxicity.score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        F.array_join(offsets, ",").alias("offending_sentences"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest for the three generic kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )

    return find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            _array_size(filter_by_kind(kind)).alias(f"n_{kind}")
            for kind in _BASE_SECRETS
        ),
        _hash_array(format_spans(filter_by_kind(*_BASE_SECRETS))).alias("base_sha256"),
        F.array_join(format_spans("secrets"), ",").alias("spans"),
    )


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 5
"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five matches, excluding itself, for each embedding with an id divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding").alias("vector"))
    return top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def _reconstruct_conversations(examples: DataFrame) -> DataFrame:
    parsed_turns = F.when(F.col("is_last"), chat.parse_turns("text"))
    loss_text = chat.extract_loss_text(
        F.col("text"), F.col("loss_start"), F.col("loss_end")
    )
    parsed_examples = examples.select(
        "conv_id",
        parsed_turns.alias("turns"),
        F.struct("example_no", loss_text.alias("text")).alias("reply"),
        F.length("text").alias("chars"),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    conversations = parsed_examples.groupBy("conv_id").agg(
        F.max(F.array_size("turns")).cast("long").alias("n_turns"),
        F.max(_hash_array(lines, "")).alias("turns_sha256"),
        F.array_join(F.sort_array(F.collect_list("reply")).text, "").alias("loss"),
        F.sum("chars").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def _array_size(values: Column | str) -> Column:
    return F.size(values).cast("long")


def _hash_array(values: Column, separator: str = ",") -> Column:
    return F.sha2(F.array_join(values.cast("array<string>"), separator), 256)


def _make_literal_dataframe(
    spark: SparkSession, rows: Iterable[tuple], *names: str
) -> DataFrame:
    """Build a DataFrame from literals, avoiding the Python workers a list-backed one would start."""
    structs = (F.struct(*map(F.lit, row)) for row in rows)
    return (
        spark.range(1, numPartitions=1).select(F.inline(F.array(*structs))).toDF(*names)
    )
