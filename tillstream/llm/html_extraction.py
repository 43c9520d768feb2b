"""Extract the main text of web pages from the content slots of each host's template.

Boilerplate is removed first: static template text, slots that contain links on most pages, and
slots in repeated records with fixed labels. The first body text after the headline is then used to
identify supplementary content: containers that start with a fixed label, and records that follow
the body text, such as comments and teasers. The article is the element whose remaining slots
contain the most non-link text, on this page and across the host.
"""

from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.html_templates import infer_templates, extract_host
from tillstream.llm.html_tokens import FLOW_TAGS, Block, Element, Page
from tillstream.sources.scratch import materialize

# Link density above which a slot is treated as a menu, unless it is a paragraph or heading.
# Lists and tables have a higher threshold than text placed directly in a generic container.
_MENU_LINK_SHARE, _BOX_LINK_SHARE = 0.8, 0.5
_PROSE_TAGS = frozenset("p h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset(["div", "article", "li"])

# Fraction of a repeated element's text score propagated to its parent, and the maximum depth.
_PARENT_SHARE, _PARENT_LEVELS = 0.75, 3

# Smooth and dampen the page-level score so that host-level statistics dominate for short articles.
_PRIOR_CHARS, _OWN_POWER = 50, 0.25

# Body text is a repeated paragraph role that typically has at least this many characters.
# The first run of body text gets double weight.
_RUNNING_CHARS, _FIRST_RUN_WEIGHT = 200, 2


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Extract the article from each row's full ``html``, adding or replacing the ``text`` column.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. ``templates`` is the output of :func:`infer_templates`, which
    runs on ``pages`` by default. A page with no ``url`` or no host template is processed using only
    its own structure. Null or empty HTML produces an empty string, and duplicate rows are
    preserved. If several elements tie for the best score, the first is selected.
    """
    templates = infer_templates(pages) if templates is None else templates
    token_stats = F.struct(
        "token", "element", "class_id", "repeats", "chars", "link_chars"
    )
    # Materialize the templates so Spark knows their size and can broadcast them if small.
    # Otherwise it shuffles the pages and splits the skewed partitions of large hosts.
    host_templates = materialize(
        templates.groupBy("host").agg(F.collect_list(token_stats).alias("template"))
    )
    keyed_pages = pages.drop("text").select(
        F.struct("*").alias("row"), extract_host("url").alias("host")
    )
    extract_udf = F.arrow_udf(_extract_text_batch, "string").asNondeterministic()
    text = extract_udf(F.col("row.html").cast("binary"), "host", "template")
    return keyed_pages.join(host_templates, "host", "left").select(
        "row.*", text.alias("text")
    )


def _extract_text_batch(
    htmls: pa.Array, hosts: pa.Array, templates: pa.Array
) -> pa.Array:
    template_by_host, texts = {}, []
    for html, host, tokens in zip(htmls, hosts.to_pylist(), templates):
        if host not in template_by_host:
            template_by_host[host] = _Template(tokens.as_py() or [])
        page = Page((html.as_py() or b"").decode(errors="replace"))
        texts.append(
            "\n".join(
                block.text for block in _extract_article(page, template_by_host[host])
            ).encode()
        )
    return pa.array(texts, pa.string())


class _Template:
    """Lookup tables for classifying a page's tokens against its host's template."""

    def __init__(self, tokens: list[dict]):
        tag_rows = [row for row in tokens if row["token"] == row["element"]]
        text_rows = [row for row in tokens if row["token"] != row["element"]]
        labeled_class_ids = {row["class_id"] for row in text_rows if row["repeats"]}
        self.texts = {row["token"] for row in text_rows}
        self.repeated = {row["token"] for row in tag_rows if row["repeats"]}
        self.records = {
            row["token"] for row in tag_rows if row["class_id"] in labeled_class_ids
        }
        self.usual = {
            row["token"]: (row["chars"], row["link_chars"]) for row in tag_rows
        }


def _extract_article(page: Page, template: _Template) -> list[Block]:
    role_stats = defaultdict(lambda: (0, 0))
    for block in page.blocks:
        chars, link_chars = role_stats[block.element.role]
        role_stats[block.element.role] = (
            chars + len(block.text),
            link_chars + block.link_chars,
        )
    role_stats.update(template.usual)
    records = (
        e
        for e in page.elements
        if e.role in template.records and e.tag not in FLOW_TAGS
    )
    record_elements = _with_descendants(page, set(records))

    def is_content(block: Block) -> bool:
        tag, (chars, link_chars) = block.element.tag, role_stats[block.element.role]
        max_link_density = (
            _MENU_LINK_SHARE if tag in FLOW_TAGS or tag == "td" else _BOX_LINK_SHARE
        )
        is_menu = link_chars > max_link_density * chars and tag not in _PROSE_TAGS
        return not (
            block.token in template.texts or is_menu or block.element in record_elements
        )

    layout = _Layout(page, template, role_stats)
    slots = list(filter(is_content, page.blocks))
    headline = _find_headline(page, slots)
    body_blocks = (
        layout.first_run(slots[slots.index(headline) + 1 :]) if headline else []
    )
    excluded = (
        _with_descendants(page, layout.additions(headline, body_blocks))
        if body_blocks
        else set()
    )
    slots = [block for block in slots if block.element not in excluded]

    main_elements = _with_descendants(
        page, {e for e in page.elements if e.tag in ("article", "main")}
    )
    main_elements -= excluded
    if not any(block.element in main_elements for block in page.blocks):
        main_elements = set(page.elements)
    if not (candidates := [block for block in slots if block.element in main_elements]):
        # If all pages duplicate one article, the template has no content slots. Retry without it.
        return _extract_article(page, _Template([])) if template.texts else []

    container = layout.container(candidates, body_blocks)
    article_elements = _with_descendants(page, {container}) - excluded
    article = [
        block
        for block in page.blocks
        if block.element in article_elements
        and (block.element.tag == "h1" or is_content(block))
    ]
    if all(block.element.tag != "h1" for block in article):
        article[:0] = _find_lead_blocks(
            slots[: slots.index(article[0])], headline, container
        )
    return article


def _find_headline(page: Page, slots: list[Block]) -> Block | None:
    """Return the first slot that matches the page title or is an ``h1``, ideally both."""

    def score_headline(block: Block) -> tuple[bool, bool]:
        return page.is_titled(block.text), block.element.tag == "h1"

    return max(
        (block for block in slots if any(score_headline(block))),
        key=score_headline,
        default=None,
    )


def _find_lead_blocks(
    preceding: list[Block], headline: Block | None, container: Element
) -> list[Block]:
    """Return the headline if it precedes the container.

    Lead paragraphs are included if the headline and container share a non-root ancestor.
    """
    if headline not in preceding:
        return []
    common_ancestors = _with_ancestors(headline.element) & _with_ancestors(container)
    lead_blocks = (
        preceding[preceding.index(headline) + 1 :] if len(common_ancestors) > 1 else []
    )
    return [headline, *(block for block in lead_blocks if block.element.tag == "p")]


class _Layout:
    """Analyze a page's repeated elements and text containers.

    ``role_stats`` maps each role to its typical total and link character counts.
    """

    def __init__(
        self,
        page: Page,
        template: _Template,
        role_stats: dict[int, tuple[float, float]],
    ):
        self.page = page
        self.template = template
        self.usual = role_stats
        self.siblings = Counter(
            (element.parent, element.role) for element in page.elements
        )
        parents = {element.parent for element in page.elements}
        self.holder_of = {}
        for element in page.elements:
            in_flow = element.tag in FLOW_TAGS or (
                element not in parents and self.repeats(element)
            )
            self.holder_of[element] = (
                self.holder_of[element.parent] if in_flow else element
            )

    def repeats(self, element: Element) -> bool:
        """Return whether the element has same-role siblings on this page or others of the host."""
        repeats_on_host = element.role in self.template.repeated
        return repeats_on_host or self.siblings[element.parent, element.role] > 1

    def first_run(self, slots: list[Block]) -> list[Block]:
        """Return the paragraphs in the first run of body text, or an empty list if there is none."""
        for element in (block.element for block in slots):
            is_long = self.usual[element.role][0] >= _RUNNING_CHARS
            if is_long and element.tag in ("p", "div") and self.repeats(element):
                same_role = (
                    block for block in slots if block.element.role == element.role
                )
                return [
                    block
                    for block in same_role
                    if block.element.parent is element.parent
                ]
        return []

    def additions(self, headline: Block, body_blocks: list[Block]) -> set[Element]:
        """Find containers that start with template text and repeated records after the body text.

        Sections, records under a subheading and siblings of the body text's container are treated
        as part of the article.
        """
        body_path = _with_ancestors(body_blocks[0].element)
        body_roles = {element.role for element in body_path}
        seen = body_path | _with_ancestors(headline.element)

        def is_repeated_non_body(element: Element) -> bool:
            return self.repeats(element) and element.role not in body_roles

        excluded, is_after_body = set(), False
        for block in self.page.blocks:
            element = block.element
            labeled_container = (
                self.holder_of[element] if block.token in self.template.texts else None
            )
            can_start_record = is_after_body and (
                element.tag != "h2" or block.link_chars
            )
            while element not in seen:
                seen.add(element)
                is_container = (
                    element.tag in _CONTAINER_TAGS
                    and self.holder_of[element] not in body_path
                )
                is_record = (
                    can_start_record
                    and is_repeated_non_body(element)
                    and not is_repeated_non_body(element.parent)
                )
                if is_container and (element is labeled_container or is_record):
                    excluded.add(element)
                element = element.parent
            is_after_body |= block is body_blocks[-1]
        return excluded

    def container(self, slots: list[Block], body_blocks: list[Block]) -> Element:
        """Score the candidate elements and return the one that contains the article."""
        page_chars = Counter()
        typical_chars = defaultdict(dict)
        for block in slots:
            candidate = self.holder_of[block.element]
            role = block.element.role
            chars, link_chars = self.usual[role]
            for level in range(_PARENT_LEVELS + 1):
                page_chars[candidate] += _PARENT_SHARE**level * (
                    len(block.text) - block.link_chars
                )
                typical_chars[candidate][role] = _PARENT_SHARE**level * (
                    chars - link_chars
                )
                if not self.repeats(candidate):
                    break
                candidate = candidate.parent
        boosts = {
            self.holder_of[block.element]: _FIRST_RUN_WEIGHT for block in body_blocks
        }

        def score_element(element: Element) -> float:
            page_score = (page_chars[element] + _PRIOR_CHARS) ** _OWN_POWER
            return (
                boosts.get(element, 1)
                * page_score
                * sum(typical_chars[element].values())
            )

        best = ancestor = max(page_chars, key=score_element)
        while ancestor.parent and ancestor.tag != "article":
            ancestor = ancestor.parent
        if ancestor.tag == "article":
            return ancestor
        while self.repeats(best) and (best.is_named or best.tag == "section"):
            best = best.parent
        return best


def _with_ancestors(element: Element | None) -> set[Element]:
    """Return the element and all of its ancestors."""
    ancestors = set()
    while element:
        ancestors.add(element)
        element = element.parent
    return ancestors


def _with_descendants(page: Page, elements: set[Element]) -> set[Element]:
    for element in page.elements:
        if element.parent in elements:
            elements.add(element)
    return elements
