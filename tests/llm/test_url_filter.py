"""Token-indexed matching returns the same verdicts as checking every rule against every URL."""

import random
import re

from tests.compare import to_sorted_rows
from tests.llm.corpus import read_rows, uses_python, write_tables
from tillstream.llm import jobs, url_filter

PATTERN_SCHEMA = "pattern string, verdict string"
SITE_SCHEMA = "host string, path string, verdict string"

EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.com/en/",
        "://",
        "http://com",
        "http://com/",
        "http://example.com?/en/",
    ),
    *(
        "HTTP://WWW.Example.COM/en/x",
        "http://example.com/EN/",
        "http://notexample.com/en/",
    ),
    *(
        "http://example.com:80/en/",
        "http://a@www.example.com/en/#x",
        "http://example.com.org/en/",
    ),
    *(
        "http://É.net/es/\n",
        "http://a\n.net/fr/",
        "http://x.org/a.net/es/",
        "http://.com/",
    ),
    "x://y://z",
    *(
        "http://x.org/?u=http://example.com/en/",
        "http://exampleXcom/en/",
        "http://net/es",
    ),
    "http://" + "a." * 20_000 + "net/es/" + "b/" * 20_000,
    "http://www.example.com/" + "en/com/www/example/" * 50_000,
]


def compute_expected_verdict(url):
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(site + path_prefix), site + path_prefix, verdict)
        for site, path_prefix, verdict in jobs.SITE_POLICY
        if f".{host}".endswith(f".{site}") and path.startswith(path_prefix)
    ]
    return host, path, *max(matching_rules, default=(0, None, None))[1:]


def matches(pattern, address):
    start_anchor, body, end_anchor = re.fullmatch(
        r"(\|{0,2})(.*?)(\|?)", pattern
    ).groups()
    wildcards = {"*": ".*", "^": r"(?:[^a-z0-9]|^|$)"}
    body_regex = "".join(wildcards.get(char, re.escape(char)) for char in body.lower())
    start_regex = {"": "", "|": "^", "||": r"^(?:[^/?]*\.)?"}[start_anchor]
    return re.search(start_regex + body_regex + "$" * len(end_anchor), address.lower())


def test_longest_matching_site_rule_takes_precedence(spark, corpus_dir, tmp_path):
    urls = [
        url for (url,) in read_rows(corpus_dir, "pages", "url")
    ] + EDGE_CASE_URLS * 2
    result_df = jobs.url_verdicts(
        spark, write_tables(tmp_path, pages=list(enumerate(urls)))
    )
    assert not uses_python(result_df)
    for url, (_, host, path, rule, verdict, pattern) in zip(
        urls, to_sorted_rows(result_df), strict=True
    ):
        *expected, site_verdict = compute_expected_verdict(url)
        assert [host, path, rule] == expected
        assert verdict == (site_verdict or ("block" if pattern else "allow"))


def test_random_patterns_match_brute_force(spark):
    rng = random.Random(4)

    def random_string(alphabet, size):
        return "".join(rng.choices(alphabet, k=size))

    words = ["ad", "ads", "Bad", "x1", ".", "/", "-", "?"]
    addresses = {
        random_string(words[:5], 3) + "/" + random_string(words, 5) for _ in range(400)
    }
    bodies = (random_string([*words, "*", "^", "^"], 4) for _ in range(150))
    patterns = {
        random_string(["", "", "|", "||"], 1) + body + random_string(["", "", "|"], 1)
        for body in bodies
    }
    # Drop overly broad patterns, which would shadow the others.
    patterns = [
        pattern
        for pattern in patterns
        if sum(bool(matches(pattern, a)) for a in addresses) < 40
    ]
    patterns_df = spark.createDataFrame(
        [(pattern, "block") for pattern in patterns], PATTERN_SCHEMA
    )
    urls = [(f"http://{address}", address) for address in addresses]
    pages_df = spark.createDataFrame(urls, "url string, address string")
    classified_df = url_filter.classify_urls(
        pages_df, url_filter.build_pattern_rules(patterns_df)
    )
    verdicts = set()
    for address, rule, verdict in to_sorted_rows(
        classified_df.select("address", "rule", "verdict")
    ):
        matching_rules = [
            (len(pattern), pattern) for pattern in patterns if matches(pattern, address)
        ]
        assert rule == max(matching_rules, default=(0, None))[1]
        verdicts.add(verdict)
    assert verdicts == {"allow", "block"}


def test_rules_are_indexed_by_rarest_complete_token(spark):
    patterns = [
        ("||com/rare/", "block"),
        ("unseen/com/part", "block"),
        ("loose", "block"),
    ]
    rules_df = url_filter.build_pattern_rules(
        spark.createDataFrame(patterns, PATTERN_SCHEMA)
    )
    tokens_df = spark.createDataFrame([("com",), ("com",), ("rare",)], "token string")
    index_df = url_filter._build_rule_index(rules_df, tokens_df).select("rule", "token")
    assert to_sorted_rows(index_df) == [
        ("loose", ""),
        ("unseen/com/part", "com"),
        ("||com/rare/", "rare"),
    ]


def test_preserves_input_columns_with_special_names(spark):
    rules_df = url_filter.build_site_rules(
        spark.createDataFrame([("org", "/", "block")], SITE_SCHEMA)
    )
    pages_df = spark.createDataFrame(
        [("http://a.org/", 1, 2, 3)], ["url", "a.b", "a`b", "row"]
    )
    classified_df = url_filter.classify_urls(pages_df, rules_df)
    assert classified_df.columns[:4] == pages_df.columns
    assert to_sorted_rows(classified_df) == [
        ("http://a.org/", 1, 2, 3, "a.org", "/", "org/", 1, "block")
    ]


def test_handles_null_tied_and_duplicate_rules_and_column_name_collisions(spark):
    sites = [
        ("a.org", None, "allow"),
        *[("A.org", "", "block")] * 2,
        (None, "/", "block"),
    ]
    rules_df = url_filter.build_site_rules(spark.createDataFrame(sites, SITE_SCHEMA))
    rows = [("http://a.org", 1, 2), ("http://a.organ/", 1, 2)]
    pages_df = spark.createDataFrame(rows, "url string, Verdict int, token int")
    assert to_sorted_rows(
        url_filter.classify_urls(pages_df, rules_df).select("token", "rule", "verdict")
    ) == [
        (2, None, "allow"),
        (2, "a.org", "block"),
    ]
    assert (
        url_filter.classify_urls(pages_df, rules_df.limit(0), "block").first().verdict
        == "block"
    )
