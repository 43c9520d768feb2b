"""Detect credentials using a keyword prefilter, anchored regexes and checksum validation.

One Aho-Corasick automaton finds the keywords of all rules in a single pass. A rule's regex is tried
only where one of its keywords begins. Formats that embed a checksum are reported only if it is
valid, which distinguishes real keys from placeholders.
"""

import base64
import hashlib
import re
import string
import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from tillstream.llm.blocks import map_texts

# Alphabets used to encode checksums.
_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"

_MIN_HEX_DIGITS = 24
_IS_HEX = bytes(byte in b"0123456789abcdef" for byte in range(256))

_SPAN = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "value_start": pa.int64(),
    }
)


class SecretRule(NamedTuple):
    """A detection rule for one kind of secret.

    Every match of ``pattern`` begins with one of the ASCII ``keywords``, ignoring case. A rule
    without keywords is tried at every long run of hex digits. A capture group named ``value`` marks
    the secret within a longer match, and only that group is passed to ``is_valid``.
    """

    name: str
    keywords: tuple[str, ...]
    pattern: str
    is_valid: Callable[[str], bool] = bool


def _has_crc32(token: str) -> bool:
    """Check if the last six characters encode the CRC-32 of the payload after the prefix."""
    body = token.partition("_")[2]
    return zlib.crc32(body[:-6].encode()) == _decode_base_n(body[-6:], _BASE62)


def _has_double_sha256(key: str) -> bool:
    """Check if a Base58Check key ends in the first four bytes of its payload's double SHA-256."""
    value = _decode_base_n(key, _BASE58)
    raw = value.to_bytes((value.bit_length() + 7) // 8)
    return hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


def _has_jwt_alg_header(token: str) -> bool:
    """Check if a JWT's first segment decodes to a header containing ``"alg"``."""
    header = token.partition(".")[0]
    return len(header) % 4 != 1 and b'"alg"' in base64.urlsafe_b64decode(header + "==")


def _looks_random(key: str) -> bool:
    """Check if a key without a checksum ends in varied characters, unlike ``xxxx`` or ``0000``."""
    return len(set(key[-20:])) >= 8


def _decode_base_n(digits: str, alphabet: str) -> int:
    return sum(
        alphabet.index(digit) * len(alphabet) ** n
        for n, digit in enumerate(digits[::-1])
    )


# Three generic patterns, followed by the published formats of widely used credentials.
DEFAULT_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"(?P<value>[A-Za-z0-9+/_.=-]+)",
        lambda value: len(value) >= 6,
    ),
    SecretRule("access", ("akia",), r"AKIA[A-Z0-9]+", lambda key: len(key) >= 20),
    SecretRule("hex", (), r"[0-9a-f]+", lambda digits: len(digits) >= _MIN_HEX_DIGITS),
    SecretRule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"gh[pousr]_[A-Za-z0-9]{36,255}",
        _has_crc32,
    ),
    SecretRule("npm", ("npm_",), r"npm_[A-Za-z0-9]{36}", _has_crc32),
    SecretRule(
        "wallet",
        ("xprv", "yprv", "zprv"),
        rf"[xyz]prv[{_BASE58}]{{107}}",
        _has_double_sha256,
    ),
    SecretRule(
        "private_key",
        ("-----begin ",),
        r"-----BEGIN ((?:[A-Z]+ )?PRIVATE KEY)-----[A-Za-z0-9+/=\s]{64,}+-----END \1-----",
    ),
    SecretRule("gitlab", ("glpat-",), r"glpat-[\w-]{20,}", _looks_random),
    SecretRule("google", ("aiza",), r"AIza[\w-]{35}", _looks_random),
    SecretRule("slack", ("xox",), r"xox[abprs]-[A-Za-z0-9-]{20,}", _looks_random),
    SecretRule(
        "stripe",
        ("sk_live_", "rk_live_"),
        r"[sr]k_live_[A-Za-z0-9]{24,}",
        _looks_random,
    ),
    SecretRule(
        "jwt",
        ("eyj",),
        r"(?<![\w-])eyJ[\w-]++\.[\w-]++\.[\w-]{16,}",
        _has_jwt_alg_header,
    ),
    SecretRule(
        "url_password", ("://",), r"://[^\s:/?#@]*+:(?P<value>[^\s/?#@<>{}*]{6,}+)(?=@)"
    ),
)


def find_secrets(
    docs: DataFrame, kinds: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Add or replace ``secrets``, the ``(kind, start, end, value_start)`` spans found in ``text``.

    Offsets are zero-based code point positions, and ``end`` is exclusive. A span covers the whole
    match, such as an assignment; the secret itself begins at ``value_start``. Matches for one rule
    are leftmost and non-overlapping, and a match that fails validation still consumes its text.
    Spans from different rules may overlap. Spans are sorted by start, then in ``kinds`` order.

    Null or empty text has no spans. Each row is scanned in full, independently of other rows.
    """
    spans = map_texts("text", partial(_scan_block, kinds=kinds), pa.list_(_SPAN))
    return docs.withColumn("secrets", spans)


def _scan_block(texts: list[bytes], kinds: Sequence[SecretRule]) -> list[list[tuple]]:
    scanner = _Scanner(kinds)
    return [list(scanner.spans(text.decode(errors="replace"))) for text in texts]


class _Scanner:
    """Compiled rule patterns with a shared Aho-Corasick keyword prefilter."""

    def __init__(self, kinds: Sequence[SecretRule]):
        self.kinds = kinds
        self.patterns = [re.compile(rule.pattern, re.ASCII) for rule in kinds]
        self.without_keyword = [
            rule_index for rule_index, rule in enumerate(kinds) if not rule.keywords
        ]
        self.keywords = ahocorasick.Automaton()
        for rule_index, rule in enumerate(kinds):
            for keyword in map(str.lower, rule.keywords):
                self.keywords.add_word(
                    keyword,
                    [*self.keywords.get(keyword, []), (len(keyword), rule_index)],
                )
        self.keywords.make_automaton()

    def spans(self, text: str) -> Iterator[tuple]:
        """Yield the spans of valid matches in ``text``, ordered by start offset."""
        last_match_end = [0] * len(self.kinds)
        for start, rule_index in sorted(self._hits(text)):
            if start >= last_match_end[rule_index] and (
                match := self.patterns[rule_index].match(text, start)
            ):
                last_match_end[rule_index] = match.end()
                rule = self.kinds[rule_index]
                value_group = match.re.groupindex.get("value", 0)
                if rule.is_valid(match[value_group]):
                    yield rule.name, start, match.end(), match.start(value_group)

    def _hits(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield ``(start, rule_index)`` for each candidate match."""
        # Encode one byte per code point so that offsets match the original text.
        ascii_bytes = text.encode("ascii", "replace")
        if len(self.keywords):
            for end_index, entries in self.keywords.iter(ascii_bytes.lower().decode()):
                yield from (
                    (end_index + 1 - length, rule_index)
                    for length, rule_index in entries
                )
        for start in _find_long_hex_runs(ascii_bytes):
            yield from ((start, rule_index) for rule_index in self.without_keyword)


def _find_long_hex_runs(ascii_bytes: bytes) -> Iterator[int]:
    """Yield the start offsets of long hex runs, as a prefilter for rules without keywords."""
    hex_mask = b"\0" + ascii_bytes.translate(_IS_HEX)
    run_prefix = b"\0" + b"\1" * _MIN_HEX_DIGITS
    start = hex_mask.find(run_prefix)
    while start >= 0:
        yield start
        start = hex_mask.find(run_prefix, start + len(run_prefix))
