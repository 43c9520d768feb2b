"""Test that scanning only around keywords finds the same secrets as a full-text scan."""

import base64
import hashlib
import random
import re
import string
import zlib

from tests.compare import to_sorted_rows
from tests.llm.corpus import read_rows, sha256, write_tables
from tillstream.llm import jobs
from tillstream.llm.secret_scan import DEFAULT_RULES, SecretRule, find_secrets

# All credentials in this file are synthetic test data.
SECRET_KEYWORD_PATTERN = "password|passwd|secret|token|api_?key"
GENERIC_RULES = [
    (
        "assign",
        rf"""(?ai)(?:{SECRET_KEYWORD_PATTERN})["']? *[:=] *["']?([\w+/.=-]+)""",
        6,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 20),
    ("hex", r"([0-9a-f]+)", 24),
]
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = re.sub("[0OIl]", "", BASE62)


def brute_force(text):
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, min_length) in enumerate(GENERIC_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    )
    serialized_spans = ",".join(span[2] for span in spans)
    counts = (sum(span[1] == rule_index for span in spans) for rule_index in range(3))
    return *counts, sha256(serialized_spans), serialized_spans


def encode_base_n(value, alphabet, width):
    return "".join(
        alphabet[value // len(alphabet) ** n % len(alphabet)] for n in range(width)
    )[::-1]


def test_generic_rules_match_brute_force(spark, corpus_dir, tmp_path):
    rng = random.Random(6)
    fragments = [
        "token",
        "SECRET",
        "secretoken",
        "passwd",
        "Password",
        "API_key",
        "apikey",
        "toKen",
    ]
    fragments += [
        "=",
        "=",
        ":",
        " ",
        '"',
        "'",
        "\n",
        "İ",
        "🙂",
        "\u017fecret",
        "to\u212aen",
        "akia",
    ]
    fragments += ["AKIA", "X" * 8, "X" * 8, "0123456789ab", "cdef01234567", "abc"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)]
    texts += [text for (text,) in read_rows(corpus_dir, "documents", "text")]
    texts += [
        None,
        "",
        "a" * 23,
        "a" * 24,
        "f" * 500_000,
        "token " * 50_000 + "token=abcdef",
    ]
    result = jobs.secret_spans(
        spark, write_tables(tmp_path, documents=list(enumerate(texts)))
    )
    rows = [row[1:] for row in to_sorted_rows(result)]
    assert rows == list(map(brute_force, texts))
    assert all(sum(row[rule_index] for row in rows) > 20 for rule_index in range(3))


def test_checksums_distinguish_keys_from_placeholders(spark):
    body = "MadeUpForTheTest" + "0" * 14
    body_with_checksum = body + encode_base_n(zlib.crc32(body.encode()), BASE62, 6)
    payload = (
        bytes.fromhex("0488ade4") + bytes(9) + b"made up for the test".ljust(65, b".")
    )
    checksum = hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    keys = {
        "github": f"ghp_{body_with_checksum}",
        "npm": f"npm_{body_with_checksum}",
        "wallet": encode_base_n(int.from_bytes(payload + checksum), BASE58, 111),
    }
    rows = [(f"é {key} and {key[:20]}Z{key[21:]}", kind) for kind, key in keys.items()]
    docs = spark.createDataFrame(rows, "text string, secrets string")
    actual = [list(map(tuple, row.secrets)) for row in find_secrets(docs).collect()]
    assert actual == [[(kind, 2, 2 + len(key), 2)] for kind, key in keys.items()]


def test_spans_locate_values_and_key_blocks(spark):
    body = "TWFkZSB1cA==" * 6
    pem_block = f"-----BEGIN EC PRIVATE KEY-----\n{body}\n-----END EC PRIVATE KEY-----"
    text = f'password: "made-up" {pem_block}'
    [row] = find_secrets(spark.createDataFrame([(text,)], "text string")).collect()
    assert [text[span.value_start : span.end] for span in row.secrets] == [
        "made-up",
        pem_block,
    ]


def find_secret_values(spark, text, kinds=DEFAULT_RULES):
    [row] = find_secrets(
        spark.createDataFrame([(text,)], "text string"), kinds
    ).collect()
    return [(span.kind, text[span.value_start : span.end]) for span in row.secrets]


def test_keys_without_checksums_are_distinguished_from_placeholders(spark):
    def make_keys(body, header):
        header = base64.urlsafe_b64encode(header).decode().rstrip("=")
        prefixes = {
            "gitlab": "glpat-",
            "google": "AIza",
            "slack": "xoxb-",
            "stripe": "sk_live_",
        }
        prefixes["jwt"] = f"{header}.e30."
        return [(kind, prefix + body) for kind, prefix in prefixes.items()]

    realistic_keys = make_keys("MadeUpForTheTest".rjust(35, "7"), b'{"alg":"HS256"}')
    text = " ".join(
        key for _, key in realistic_keys + make_keys("x" * 35, b'{"not":"a header"}')
    )
    text += " db://me:made-up@host db://me:<password>@host http://host:808080/a@b"
    assert find_secret_values(spark, text) == [
        *realistic_keys,
        ("url_password", "made-up"),
    ]


def test_long_runs_of_keywords_are_not_flagged(spark):
    assert (
        find_secret_values(
            spark, " ".join(keyword * 200_000 for keyword in ("eyJ", "://a:", "AIza"))
        )
        == []
    )


def test_custom_rules_support_shared_or_empty_keywords(spark):
    text = f"TOKEN=till-0042 {'ab' * 16}"
    custom_rule = SecretRule(
        "till", ("TOKEN",), r"TOKEN=till-(?P<value>\d+)", lambda n: int(n) % 7 == 0
    )
    assert find_secret_values(spark, text, [custom_rule, DEFAULT_RULES[0]]) == [
        ("till", "0042"),
        ("assign", "till-0042"),
    ]
    assert find_secret_values(spark, text, [SecretRule("md5", (), "[0-9a-f]{32}")]) == [
        ("md5", "ab" * 16)
    ]
