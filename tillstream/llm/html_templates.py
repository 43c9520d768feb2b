"""Infer each host's page template from equivalence classes (Arasu and Garcia-Molina, 2003).

A token's occurrence vector holds its count in each page of a host. Tokens generated by the same
part of a template have equal vectors, so they form an equivalence class. A class is valid if its
tokens appear in the same order in all pages and its occurrences nest within those of the other
classes. The nested valid classes form the template, and the text between their tokens fills its
slots.

Vectors are compared by a checksum that is a plain sum over pages. All statistics can therefore be
partially aggregated before the shuffle, and no single task has to collect a large host's pages.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.blocks import map_texts
from tillstream.llm.html_tokens import ROOT, Page
from tillstream.llm.text import coalesce_to_empty
from tillstream.sources.scratch import materialize

_TOKEN_TYPE = pa.struct(
    dict.fromkeys(["token", "element", "count", "chars", "link_chars"], pa.int64())
)
_SKELETON_TYPE = pa.struct(
    {"sequence": pa.list_(pa.int64()), "tokens": pa.list_(_TOKEN_TYPE)}
)
_OCCURRENCE_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "class_id": pa.int64(),
        "order": pa.int64(),
        "parent_id": pa.int64(),
        "repeats": pa.bool_(),
    }
)
_OCCURRENCE_DDL = (
    "host string, class_id long, order long, parent_id long, repeats boolean"
)


def extract_host(url: Column | str) -> Column:
    """Return the URL's lowercase host, or an empty string if it has none."""
    return F.lower(coalesce_to_empty(F.regexp_extract(url, "://([^/?#]*)", 1)))


def infer_templates(
    pages: DataFrame, min_pages: int = 3, min_share: float = 0.1
) -> DataFrame:
    """Return one row per host and template token, inferred from ``pages (url, html)``.

    A class is kept if it occurs in at least ``min_pages`` pages and at least ``min_share`` of its
    host's pages. A template therefore has at most ``1 / min_share`` times as many tokens as the
    host's average page. Pages without a host or HTML are ignored, and pages are not deduplicated.

    ======================  ======================================================================
    ``host, token``         the host and its template token
    ``element``             the start token of its element, which for a tag is the token itself
    ``class_id, parent_id`` its equivalence class and the enclosing class, if any
    ``repeats``             whether the class occurs several times in one occurrence of its parent
    ``chars, link_chars``   the element's direct text and link length, averaged over its pages
    ======================  ======================================================================
    """
    host_pages = pages.select(extract_host("url").alias("host"), "url", "html")
    host_pages = host_pages.filter("host != '' AND html != ''")
    skeleton = map_texts("html", _extract_skeletons, _SKELETON_TYPE).alias("skeleton")
    skeletons = host_pages.select(
        "host", F.xxhash64("url", "html").alias("page"), skeleton
    )
    skeletons = materialize(skeletons.select("host", "page", "skeleton.*"))
    tokens = materialize(_classify_tokens(skeletons, min_pages, min_share))

    # Split an invalid class into one class per element, each of which is ordered and well nested.
    is_valid = F.col("valid")
    return tokens.join(
        _compute_class_nesting(skeletons, tokens), ["host", "class_id"]
    ).select(
        "host",
        "token",
        "element",
        F.when(is_valid, F.col("class_id"))
        .otherwise(F.col("element"))
        .alias("class_id"),
        F.when(is_valid, F.col("parent_id")).alias("parent_id"),
        F.when(is_valid, F.col("repeats"))
        .otherwise(F.col("count") > F.col("pages"))
        .alias("repeats"),
        *(
            (F.col(name) / F.col("pages")).alias(name)
            for name in ("chars", "link_chars")
        ),
    )


def _extract_skeletons(htmls: list[bytes]) -> list[tuple]:
    return [_extract_skeleton(Page(html.decode(errors="replace"))) for html in htmls]


def _extract_skeleton(page: Page) -> tuple[list[int], list[tuple]]:
    """Return the page's token sequence and the counts for each distinct token."""
    role_counts = Counter(element.role for element in page.elements)
    text_counts = Counter((block.token, block.element.role) for block in page.blocks)
    chars, link_chars = Counter(), Counter()
    for block in page.blocks:
        chars[block.element.role] += len(block.text)
        link_chars[block.element.role] += block.link_chars
    tag_stats = [
        (role, role, count, chars[role], link_chars[role])
        for role, count in role_counts.items()
    ]
    return page.sequence, tag_stats + [
        (*key, count, 0, 0) for key, count in text_counts.items()
    ]


def _classify_tokens(
    skeletons: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    """Return the frequent tokens, assigning the same ``class_id`` to equal occurrence vectors."""
    checksums = (F.sum(F.col("count") * F.hash(F.lit(seed), "page")) for seed in (0, 1))
    frequent_tokens = materialize(
        skeletons.select("host", "page", F.inline("tokens"))
        .groupBy("host", "token", "element")
        .agg(
            F.count("*").alias("pages"),
            F.xxhash64(*checksums).alias("class_id"),
            *(F.sum(name).alias(name) for name in ("count", "chars", "link_chars")),
        )
        .filter(F.col("pages") >= min_pages)
    )
    page_counts = frequent_tokens.filter(F.col("token") == ROOT).select(
        "host", F.col("pages").alias("of_host")
    )
    # Text whose occurrence vector differs from its element's is duplicated content, not template.
    element_window = Window.partitionBy("host", "class_id", "element")
    return (
        frequent_tokens.join(page_counts, "host")
        .filter(F.col("pages") >= min_share * F.col("of_host"))
        .withColumn(
            "with_element",
            F.max(F.col("token") == F.col("element")).over(element_window),
        )
        .filter("with_element")
        .drop("with_element", "of_host")
    )


def _compute_class_nesting(skeletons: DataFrame, tokens: DataFrame) -> DataFrame:
    """Compute each class's parent, whether it repeats, and whether it is ``valid`` in all pages."""
    token_to_class = F.map_from_entries(F.collect_list(F.struct("token", "class_id")))
    classes = materialize(tokens.groupBy("host").agg(token_to_class.alias("classes")))
    has_consistent_order = (F.count("order") == F.count("*")) & (
        F.min("order") == F.max("order")
    )
    return (
        skeletons.select("host", "sequence")
        .join(classes, "host")
        .mapInArrow(_iter_class_occurrences, _OCCURRENCE_DDL)
        .groupBy("host", "class_id")
        .agg(
            has_consistent_order.alias("valid"),
            F.min("parent_id").alias("parent_id"),
            F.max("repeats").alias("repeats"),
        )
    )


def _iter_class_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        classes_by_host, seen = {}, set()
        for host, sequence, classes in zip(
            batch["host"].to_pylist(), *batch.columns[1:]
        ):
            if host not in classes_by_host:
                classes_by_host[host] = dict(classes.as_py())
            occurrences = _iter_page_classes(
                sequence.values.to_numpy().tolist(), classes_by_host[host]
            )
            seen.update((host, *occurrence) for occurrence in occurrences)
        yield pa.RecordBatch.from_struct_array(
            pa.array(list(seen), pa.struct(_OCCURRENCE_SCHEMA))
        )


def _iter_page_classes(
    sequence: list[int], token_to_class: dict[int, int]
) -> Iterator[tuple]:
    """Yield ``(class_id, order, parent_id, repeats)``; ``order`` is None if invalid in this page."""
    class_token_pairs = (
        (token_to_class.get(max(token, ~token)), token) for token in sequence
    )
    classified_tokens = [
        (class_id, token)
        for class_id, token in class_token_pairs
        if class_id is not None
    ]
    tokens_by_class = defaultdict(list)
    for class_id, token in classified_tokens:
        tokens_by_class[class_id].append(token)
    token_orders = {}
    for class_id, tokens in tokens_by_class.items():
        order = list(dict.fromkeys(tokens))
        if tokens == order * (len(tokens) // len(order)):
            token_orders[class_id] = tuple(order)

    open_classes = [(None, set())]
    parent_by_class = {}
    repeated_classes = set()
    for class_id, token in classified_tokens:
        if class_id not in token_orders:
            continue
        if token == token_orders[class_id][0]:
            parent_by_class[class_id], siblings = open_classes[-1]
            (repeated_classes if class_id in siblings else siblings).add(class_id)
            open_classes.append((class_id, set()))
        # A class that opened between two tokens of this one and is still open is improperly nested.
        while open_classes[-1][0] != class_id:
            del token_orders[open_classes.pop()[0]]
        if token == token_orders[class_id][-1]:
            open_classes.pop()

    for class_id in tokens_by_class:
        order = hash(token_orders[class_id]) if class_id in token_orders else None
        yield class_id, order, parent_by_class.get(
            class_id
        ), class_id in repeated_classes
