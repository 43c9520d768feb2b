"""Deduplicate lines across documents using only built-in Spark functions.

Lines are reduced to 128-bit hashes, which are range-partitioned and sorted by document and
position, so the first occurrence of each hash is read before its duplicates. The result is a
compressed bitmap per document, so finding duplicates never shuffles any text.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.text import lower_ascii
from tillstream.sources.scratch import materialize

MIN_KEY_CHARS = 10

_WHITE_SPACE = " \t\n\v\f\r"
_HASH_COLUMNS = ["hash_high", "hash_low"]
_WORD_BITS = 64

# Maximum number of hot hashes salted across all tasks to reduce skew. They are chosen by sampling,
# which affects only partitioning, never which lines are kept.
_MAX_HOT_HASHES = 10_000
_SKEW_SAMPLE_FRACTION = 0.01


def build_keep_bitmaps(
    docs: DataFrame, min_key_chars: int = MIN_KEY_CHARS
) -> DataFrame:
    """Return ``(doc_id, text_hash, n_dropped, keep)`` for ``docs (doc_id, text)`` with dropped lines.

    Text is split on line feeds. A line's deduplication key is the line with surrounding ASCII
    whitespace trimmed and A-Z lowercased. A key of at least ``min_key_chars`` code points is kept
    only in the smallest ``doc_id`` that contains it, including any repeats within that document.

    ``keep`` maps ``n`` to a 64-bit word whose bit ``b`` is set if line ``64 * n + b`` is kept. Words
    with all bits set are omitted, as are documents with no dropped lines.

    Rows that share an id are parts of one document, distinguished by ``text_hash``, and are not
    deduplicated against each other. Rows with a null id or with null or empty text are ignored.
    """
    lines = materialize(_hash_lines(docs, min_key_chars))
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(num_partitions))
    hash_window = (
        Window.partitionBy(*_HASH_COLUMNS, "slice")
        .orderBy("doc_id", "position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    duplicate_lines = (
        lines.join(
            F.broadcast(_find_first_docs_for_hot_hashes(lines)), _HASH_COLUMNS, "left"
        )
        .withColumn("slice", F.when(F.isnull("owner"), 0).otherwise(salt))
        .repartitionByRange(*_HASH_COLUMNS, "slice")
        .withColumn("owner", F.coalesce("owner", F.first("doc_id").over(hash_window)))
        .filter(F.col("doc_id") != F.col("owner"))
    )
    word_index = F.expr(f"position div {_WORD_BITS}").cast("int").alias("word")
    bit_mask = F.expr(f"shiftleft(1L, position % {_WORD_BITS})")
    entries = F.collect_list(F.struct("word", F.bitwise_not("dropped")))
    # Materialize so Spark knows the bitmaps' size and, if small, can join without shuffling text.
    return materialize(
        duplicate_lines.groupBy("doc_id", "text_hash", word_index)
        .agg(F.bit_or(bit_mask).alias("dropped"))
        .groupBy("doc_id", "text_hash")
        .agg(
            F.sum(F.bit_count("dropped")).alias("n_dropped"),
            F.map_from_entries(F.sort_array(entries)).alias("keep"),
        )
    )


def apply_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, count_as: str | None = None
) -> DataFrame:
    """Filter the lines of each row's ``text`` by its bitmap, leaving other columns unchanged.

    Text becomes empty if all its lines are dropped, and null text stays null. ``count_as`` names a
    column to add or replace with the number of dropped lines.
    """
    keyed_docs = docs.select(
        F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash")
    )
    text = F.col("row.text")
    filtered_text = F.when(F.isnull("keep"), text).otherwise(
        _filter_lines_by_bitmap(text, F.col("keep"))
    )
    row = F.col("row").withField("text", filtered_text)
    if count_as:
        row = row.withField(count_as, F.coalesce("n_dropped", F.lit(0)))
    return keyed_docs.join(bitmaps, ["doc_id", "text_hash"], "left").select(
        F.inline(F.array(row))
    )


def deduplicate_lines(docs: DataFrame, min_key_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """Remove the duplicate lines found by :func:`build_keep_bitmaps` from each row's ``text``."""
    return apply_bitmaps(docs, build_keep_bitmaps(docs, min_key_chars))


def _hash_lines(docs: DataFrame, min_key_chars: int) -> DataFrame:
    doc_lines = docs.dropna(subset="doc_id").select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.split("text", "\n").alias("lines"),
    )
    trimmed = F.btrim("line", F.lit(_WHITE_SPACE))
    hashes = [
        F.xxhash64(F.lit(seed), "key").alias(name)
        for seed, name in enumerate(_HASH_COLUMNS)
    ]
    return (
        doc_lines.select(
            "doc_id", "text_hash", F.posexplode_outer("lines").alias("position", "line")
        )
        .filter(F.length(trimmed) >= min_key_chars)
        .withColumn("key", lower_ascii(trimmed))
        .select(*hashes, "doc_id", "text_hash", "position")
    )


def _find_first_docs_for_hot_hashes(lines: DataFrame) -> DataFrame:
    """Find the exact minimum ``doc_id`` over all lines for up to ``_MAX_HOT_HASHES`` hot hashes."""
    counts = (
        lines.sample(_SKEW_SAMPLE_FRACTION, seed=0)
        .groupBy(*_HASH_COLUMNS)
        .count()
        .filter(F.col("count") > 1)
    )
    hot_hashes = counts.orderBy(F.desc("count"), *_HASH_COLUMNS).limit(_MAX_HOT_HASHES)
    occurrences = lines.join(F.broadcast(hot_hashes), _HASH_COLUMNS, "left_semi")
    return materialize(
        occurrences.groupBy(*_HASH_COLUMNS).agg(F.min("doc_id").alias("owner"))
    )


def _filter_lines_by_bitmap(text: Column, bitmap: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        def filter_chunk(word: Column, word_index: Column) -> Column:
            chunk = F.slice(lines, word_index * _WORD_BITS + 1, _WORD_BITS)
            return F.filter(chunk, lambda _, bit: F.getbit(word, bit) == 1)

        word_indices = F.sequence(F.lit(0), (F.size(lines) / _WORD_BITS).cast("int"))
        words = F.transform(
            word_indices, lambda i: F.coalesce(F.try_element_at(bitmap, i), F.lit(-1))
        )
        return F.flatten(F.transform(words, filter_chunk))

    # Pass the lines as a lambda argument so the text is split once, not once per bitmap word.
    return F.array_join(
        F.transform(F.array(F.split(text, "\n")), filter_lines)[0], "\n"
    )
