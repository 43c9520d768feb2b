"""URL filtering with an inverted token index over the rules, using only built-in functions.

Each rule is a regular expression, indexed by whichever of its literal tokens is least frequent in
the URLs. Joining on a URL's tokens yields its candidate rules, and only those are evaluated. The
cost therefore scales with the number of candidates rather than the number of rules.

Rule tables have the schema ``(rule, verdict, priority, regex, tokens)``. Create one with
:func:`build_site_rules` or :func:`build_pattern_rules`, and combine tables with ``union``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.distributed.joins import lookup_join
from tillstream.llm.text import lower_ascii, coalesce_to_empty
from tillstream.sources.scratch import materialize

# Captures the host, path and query of a URL.
_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"

# Rules run on the concatenated host, path and query. This matches up to the start of a host label.
_HOST_OR_SUBDOMAIN = r"\A(?:[^/?]*\.)?"
_SEPARATOR = r"(?:[^a-z0-9]|\A|\z)"

# Catch-all token present in every URL, used to index rules that have no literal token.
_ANY_URL = ""


def build_site_rules(sites: DataFrame, priority: int = 1) -> DataFrame:
    """Build rules from ``sites (host, path, verdict)``, named by concatenating host and path.

    A rule matches its host and all subdomains when its path is a case-sensitive prefix of the
    URL's path. Null paths are treated as empty, and rows without a host are dropped.
    """
    name = F.concat(lower_ascii(F.col("host")), coalesce_to_empty("path"))
    host = _escape_regex(lower_ascii(F.col("host")))
    path = _escape_regex(coalesce_to_empty("path"))
    regex = F.concat(F.lit(_HOST_OR_SUBDOMAIN), host, F.lit(r"(?![^/?])"), path)
    glob_pattern = F.concat(
        name, F.when(coalesce_to_empty("path") == "", "").otherwise("*")
    )
    return _build_rules(sites, name, priority, regex, glob_pattern)


def build_pattern_rules(patterns: DataFrame, priority: int = 0) -> DataFrame:
    """Build rules from ``patterns (pattern, verdict)`` written in Adblock-style filter syntax.

    Patterns match anywhere in the host, path and query, ignoring ASCII case. ``*`` matches any
    text; ``^`` matches either end of the address or one character that is not an ASCII letter or
    digit. A leading ``||`` anchors to a host label, and a leading or trailing ``|`` to the start or
    end of the address. Patterns without a fully delimited token are evaluated against every URL.
    """
    pattern = lower_ascii(F.nullif(F.col("pattern"), F.lit("")))
    anchor_regex = r"(?s)\A(\|{0,2})(.*?)(\|?)\z"
    prefix, body, suffix = (
        F.regexp_extract(pattern, anchor_regex, n) for n in (1, 2, 3)
    )
    body_regex = F.replace(_escape_regex(body), F.lit(r"\*"), F.lit(".*"))
    regex = F.concat(
        F.lit("(?is)"),
        F.when(prefix == "||", _HOST_OR_SUBDOMAIN)
        .when(prefix == "|", r"\A")
        .otherwise(""),
        F.replace(body_regex, F.lit(r"\^"), F.lit(_SEPARATOR)),
        F.when(suffix == "|", r"\z").otherwise(""),
    )
    before, after = (
        F.when(anchor == "", "*").otherwise("") for anchor in (prefix, suffix)
    )
    return _build_rules(
        patterns, F.col("pattern"), priority, regex, F.concat(before, body, after)
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add or replace ``host``, ``path``, ``rule``, ``priority`` and ``verdict`` for each ``url``.

    Matching rules are ranked by priority, name length, verdict (``block`` before ``allow``) and
    name, all descending. If no rule matches, rule and priority are null and the verdict is
    ``default``. The host is parsed after the first ``://`` and ASCII-lowercased. Null URLs and
    URLs without ``://`` get an empty host and path. Duplicate rows are preserved.
    """
    host, path, query = (
        coalesce_to_empty(F.regexp_extract("url", _URL_PATTERN, n)) for n in (1, 2, 3)
    )
    url_parts = {"host": lower_ascii(host), "path": path}
    passthrough = pages.drop(*url_parts, "rule", "priority", "verdict")
    parsed = passthrough.select(F.struct("*").alias("row"), "url").withColumns(
        url_parts
    )
    parsed = parsed.withColumn("address", F.concat("host", "path", query))

    words = F.split(F.concat("address", F.lit(f"/{_ANY_URL}")), "[^A-Za-z0-9]+")
    tokens = parsed.select("address", F.explode(F.array_distinct(words)).alias("word"))
    tokens = tokens.select("address", F.lower("word").alias("token"))
    precedence = F.struct("priority", F.length("rule"), "verdict", "rule")
    best_matches = (
        tokens.join(_build_rule_index(rules, tokens), "token")
        .filter(F.regexp_like("address", "regex"))
        .groupBy("address")
        .agg(F.max(precedence).alias("winner"))
    )
    verdict = F.coalesce("winner.verdict", F.lit(default)).alias("verdict")
    classified = lookup_join(parsed, best_matches, ["address"], "left")
    return classified.select(
        "row.*", *url_parts, "winner.rule", "winner.priority", verdict
    )


def _build_rule_index(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each rule by its rarest ``token``, materializing so Spark knows the index size."""
    rule_tokens = rules.withColumn("token", F.explode("tokens")).drop("tokens")
    token_counts = url_tokens.groupBy("token").count()
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    return materialize(
        lookup_join(rule_tokens, token_counts, ["token"], "left")
        .groupBy("rule", "verdict", "priority", "regex")
        .agg(F.min(sort_key).token.alias("token"))
    )


def _build_rules(
    source: DataFrame, name: Column, priority: int, regex: Column, glob_pattern: Column
) -> DataFrame:
    """Build a rule table, extracting index tokens from ``glob_pattern``.

    Only words not adjacent to ``*`` are used, since they appear as whole tokens in every match.
    """
    words = F.regexp_extract_all(
        glob_pattern, F.lit("(?<![A-Za-z0-9*])[A-Za-z0-9]++(?!\\*)"), 0
    )
    tokens = F.transform(words, lambda word: F.lower(word))
    return source.select(
        name.alias("rule"),
        "verdict",
        F.lit(priority).alias("priority"),
        regex.alias("regex"),
        F.when(F.size(words) > 0, tokens)
        .otherwise(F.array(F.lit(_ANY_URL)))
        .alias("tokens"),
    ).dropna(subset=["rule", "verdict"])


def _escape_regex(text: Column) -> Column:
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")
