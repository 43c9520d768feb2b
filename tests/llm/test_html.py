"""Test that templates are inferred from pages alone and only article content is extracted."""

import html
import random
import re

import pytest

from tests.compare import to_sorted_rows
from tests.llm.corpus import read_rows
from tillstream.llm import jobs
from tillstream.llm.html_extraction import extract_main_text
from tillstream.llm.html_templates import infer_templates
from tillstream.llm.html_tokens import Page

STANDALONE_PAGE_CASES = [
    (None, ""),
    ("", ""),
    ("just  text, 1 < 2", "just text, 1 < 2"),
    ("<nav>menu</nav><footer>end</footer>", ""),
    (
        "<P>a<B>b</B> &amp;lt; c&nbsp;&#233;&#x1F642;\n d<p>e<br/>f",
        "ab &lt; c é🙂 d\ne\nf",
    ),
    (
        "<title>t</title><script>x='</p><p>'</script><!-- <p>no --><p title='a>b'>yes<style>",
        "yes",
    ),
    (
        "<p>a <span class='ad'>buy</span><button>go</button>b<span hidden>c</span></p>",
        "a b",
    ),
    (
        "<body class=sidebar><div class=has-sidebar><p>kept</div><div id=cookieNotice>no",
        "kept",
    ),
    (
        "<header><h1>Site</h1></header><article><header><h1>Title</h1></header><p>One<ul><li>x<li>y"
        "</ul><table><tr><td>1<td>2<tr><td>3</table><aside>more</aside><form>ask</form>"
        "<p><a>Two</a><section class=comments><article><p>A much longer reader comment"
        "</article></section></article>",
        "Title\nOne\nx\ny\n1\n2\n3\nTwo",
    ),
    (
        "<h1>Title</h1><div class=q><section><p>First part</section><section><p>The second part, "
        "which is by far the longer one</section></div><div class=z>small print</div>",
        "Title\nFirst part\nThe second part, which is by far the longer one",
    ),
    (
        "<form>Search<article><p>Story</p><form>Vote</form></article>Send</form>",
        "Story",
    ),
    ("<div>" * 20_000 + "deep" + "</span>" * 20_000, "deep"),
    ("<article>" + "<p>again</p>" * 30_000, "\n".join(["again"] * 30_000)),
    (f"<p>&#{'9' * 5000};<a href='x", "\ufffd"),
]

# Each layout is (page template, paragraph template, optional template for repeated records).
# The article consists of ``title`` and the paragraphs: ``first`` is the lead paragraph, ``rest``
# holds the others, rendered with the paragraph template, and ``body`` is both combined.
LAYOUTS = {
    "long comment threads": (
        "<div class=a>{menu}</div><div class=b><h1>{title}</h1>{body}</div><div class=c>{records}",
        "<p>{}</p>",
        "<div class=d><p>{}</p></div>",
    ),
    "comments in a list": (
        "<div class=b><h1>{title}</h1>{body}</div><div class=c><ol>{records}</ol></div>",
        "<p>{}</p>",
        "<li><p>{}</p></li>",
    ),
    "comments within the article": (
        "<article><h1>{title}</h1>{body}<div class=c><h3>Voices</h3>{records}</div></article>",
        "<p>{}</p>",
        "<p>{}</p>",
    ),
    "no class names": (
        "<div>{menu}</div><div><h1>{title}</h1>{body}</div><div>{records}</div><div><p>{other}",
        "<p>{}</p>",
        "<div><p>{}</p></div>",
    ),
    "teasers marked as articles": (
        "<div class=b><h1>{title}</h1>{body}</div><div class=c>{records}</div>",
        "<p>{}</p>",
        "<article><p>{}</p></article>",
    ),
    "adverts between paragraphs": (
        "<div class=b><h1>{title}</h1>{first}<div class=c><h4>Paid</h4><p>{other}</p></div>"
        "<div class=d>From one of our partners: <a href=#>{other}</a></div>{rest}</div>",
        "<p>{}</p>",
    ),
    "a wrapper named for its sidebar": (
        "<div class=sidebar-right><div class=b><h1>{title}</h1>{body}</div><div id=sidebar>{other}",
        "<p>{}</p>",
    ),
    "a form around the page": (
        "<form>{menu}<div><h1>{title}</h1>{body}</div></form>",
        "<p>{}</p>",
    ),
    "the headline in a header": (
        "<header><h1>Site</h1></header><div class=entry-header><h1>{title}</h1></div><div>{body}",
        "<p>{}</p>",
    ),
    "a lesser headline": (
        "<h1>Site</h1><div class=b><h2>{title}</h2><div class=c>{body}</div></div><div>{other}",
        "<p>{}</p>",
    ),
    "a lead apart from the body": (
        "<div class=b><div class=c><h1>{title}</h1>{first}</div><div>{rest}</div></div>{other}",
        "<div class=d><p>{}</p></div>",
    ),
    "sections": (
        "<div class=b><h1>{title}</h1>{first}<p></p>{rest}</div><div class=c><p>{other}</p></div>",
        "<section><div class=d><p>{}</p></div></section>",
    ),
    "a list within the article": (
        "<div class=b><h1>{title}</h1>{first}<p></p><ul>{rest}</ul></div><div class=c>{other}",
        "<li><p>{}</p></li>",
    ),
    "a table": (
        "<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td><p>{other}",
        "<p>{}</p>",
    ),
}


def generate_layout_pages(page_template, paragraph_template, record_template=""):
    """Yield 30 synthetic (page HTML, expected article text) pairs for a layout."""
    rng = random.Random(12)

    def make_text(n_words):
        return " ".join(f"w{rng.randrange(999)}" for _ in range(n_words))

    for _ in range(30):
        title = make_text(6)
        texts = [make_text(rng.randrange(20, 120)) for _ in range(rng.randrange(1, 7))]
        first = f"<p>{texts[0]}</p>"
        rest = "".join(map(paragraph_template.format, texts[1:]))
        parts = {"title": title, "first": first, "rest": rest, "body": first + rest}
        parts["menu"] = (
            f"<ul><li><a href=#>{make_text(2)}</a><li><a href=#>{make_text(2)}</a></ul>"
        )
        parts["records"] = "".join(
            record_template.format(make_text(80)) for _ in range(rng.randrange(14))
        )
        page = f"<title>{title} | Site</title>{page_template.format(other=make_text(20), **parts)}"
        yield page, "\n".join([title, *texts])


def generate_unlabelled_site(n_pages):
    """Yield synthetic (page HTML, expected article text) pairs with no semantic section markup."""
    rng = random.Random(10)

    def make_text(n_words):
        return " ".join(f"w{rng.randrange(999)}" for _ in range(n_words))

    def make_elements(template, n_words, limit):
        return "".join(
            template.format(make_text(n_words)) for _ in range(rng.randrange(limit))
        )

    for page_no in range(n_pages):
        title = make_text(4)
        body = [make_text(3 if page_no == 0 else 60) for _ in range(1 + page_no % 5)]
        body += ["Many articles quote this line."] * (page_no % 2)
        paragraphs = "".join(f"<p>{text}</p>" for text in body)
        yield (
            f"<div class=k1><ul>{make_elements('<li><a href=#>{}</a></li>', 2, 9)}</ul></div>"
            + "<div class=k2>We store small files on your device.</div>"
            * (page_no % 3 > 0)
            + f"<div class='k3 post-{page_no}'><h1>{title}</h1><div class=k4>{paragraphs}"
            + "<div class=k5>Tell a friend</div>"
            + f"<ol>{make_elements('<li><a href=#>{}</a>', 5, 4)}</ol></div><div class=k6>"
            + make_elements("<div class=k7><p>{}</p><h5>Answer</h5></div>", 90, 9)
            + f"</div></div><div class=k8><p>{make_text(15)}</p></div><div class=k9>Imprint</div>"
        ), "\n".join([title, *body])


def run_extraction(spark, url, pages):
    rows = [
        (page_no, url, page, "clash", "clash") for page_no, page in enumerate(pages)
    ]
    df = spark.createDataFrame(
        rows, "n int, url string, html string, text string, host string"
    )
    return [
        text for _, text in to_sorted_rows(extract_main_text(df).select("n", "text"))
    ]


def test_job_returns_every_article(spark, corpus_dir):
    expected = []
    for page_id, url, page in read_rows(corpus_dir, "pages", "page_id", "url", "html"):
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert to_sorted_rows(jobs.page_main_text(spark, corpus_dir)) == sorted(expected)


def test_pages_without_a_host_are_extracted_independently(spark):
    pages, texts = zip(*STANDALONE_PAGE_CASES)
    assert run_extraction(spark, None, pages) == list(texts)


def test_removing_unlabelled_boilerplate_requires_a_template(spark):
    pages, texts = zip(*generate_unlabelled_site(30))
    assert run_extraction(spark, "http://site.example/", pages) == list(texts)
    assert not set(run_extraction(spark, None, pages)) & set(texts)


def test_templates_are_inferred_per_host(spark):
    rows = [
        (name, f"http://site{site_no}.example/", *page)
        for site_no, (name, templates) in enumerate(LAYOUTS.items())
        for page in generate_layout_pages(*templates)
    ]
    pages = spark.createDataFrame(
        rows, "layout string, url string, html string, article string"
    )
    mismatches = extract_main_text(pages).filter("text != article")
    assert to_sorted_rows(mismatches.groupBy("layout").count()) == []


@pytest.mark.parametrize("others", [0, 4])
def test_duplicate_articles_are_not_treated_as_boilerplate(spark, others):
    texts = ["same"] * 8 + [f"other {i}" for i in range(others)]
    page_template = "<div>{}</div><article><h1>T</h1><p>{}</p></article>"
    pages = [page_template.format(page_no, text) for page_no, text in enumerate(texts)]
    assert run_extraction(spark, "http://site.example/", pages) == [
        f"T\n{text}" for text in texts
    ]


def test_equivalence_classes_nest_and_unordered_classes_are_split(spark):
    def make_page(page_no):
        optional = ["<h2>a</h2>", "<h3>b</h3>"][:: 1 if page_no % 2 else -1] * (
            page_no > 1
        )
        entries = f"<dt>Name<dd>{page_no}" * (1 + page_no)
        return f"<h1>{page_no}</h1>{''.join(optional)}<dl>{entries}</dl>"

    rows = [("http://site.example/", make_page(page_no)) for page_no in range(8)]
    template = infer_templates(
        spark.createDataFrame(rows, "url string, html string")
    ).collect()
    sample = Page(make_page(3))
    names = {element.role: element.tag for element in sample.elements}
    names |= {block.token: block.text for block in sample.blocks}
    by_name = {names[row.token]: row for row in template}
    classes = {
        frozenset(n for n in by_name if by_name[n].class_id == row.class_id)
        for row in template
    }
    expected = [["Name", "dd", "dt"], ["a", "h2"], ["b", "h3"], ["dl", "h1", "html"]]
    assert sorted(map(sorted, classes)) == expected
    assert (by_name["dt"].parent_id, by_name["dt"].repeats) == (
        by_name["html"].class_id,
        True,
    )
    assert (by_name["dl"].parent_id, by_name["dl"].repeats) == (None, False)
