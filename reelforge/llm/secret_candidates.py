"""Candidate credential detection, and feature extraction for the forest classifier that filters out false positives."""

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise, product
from typing import NamedTuple

_CONTEXT_CHARACTERS = 80

# Keywords that indicate a credential, a harmless identifier and a placeholder, respectively.
SECRET_WORDS = """
    apikey auth authorization bearer credential credentials key pass passwd password pwd secret token
""".split()
HARMLESS_WORDS = "build checksum commit digest etag hash id integrity md order public request revision sha uuid".split()
EXAMPLE_WORDS = (
    "changeme dummy example fake placeholder redacted replace sample todo your".split()
)

# Path keywords for files that rarely (harmless) or often (risky) contain live credentials.
HARMLESS_PATH_WORDS = "doc docs example examples fixture fixtures lock md mock readme sum test tests vendor".split()
RISKY_PATH_WORDS = "cfg conf config credentials deploy env ini pem prod production secrets settings yaml yml".split()

# Words commonly used in identifiers and placeholders.
COMMON_WORDS = """
    access account admin api application cache change client config connection data database default
    environ error false file from get handler here input insert item list load local manager name none
    null object optional path private process read required response server service session settings
    store string test true type undefined update user value variable version with
""".split()

_DICTIONARY = sorted(
    {*SECRET_WORDS, *HARMLESS_WORDS, *EXAMPLE_WORDS, *COMMON_WORDS},
    key=len,
    reverse=True,
)
_DICTIONARY_WORD = re.compile("|".join(word for word in _DICTIONARY if len(word) > 2))
_NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[^\W\d_A-Z]+")

# Documented key prefixes and formats for selected providers.
_PROVIDER_KEY = re.compile(
    r"(?<![A-Za-z0-9])(?:A[KS]IA[A-Z0-9]{16}|gh[oprsu]_\w{30,}|github_pat_\w{40,}|glpat-[\w-]{20,}"
    r"|xox[abprs]-[\w-]{15,}|[rs]k_live_\w{16,}|sk-[\w-]{32,}|AIza[\w-]{35}|npm_\w{36}|hf_\w{30,})"
)
_PRIVATE_KEY = re.compile(
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
    r"(?:(?:(?!-----).)*+-----END [A-Z ]{0,40}-----|(?:\s+[A-Za-z0-9+/=]{16,})++)",
    re.DOTALL,
)
_WEB_TOKEN = re.compile(r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}", re.ASCII)
_URL_PASSWORD = re.compile(r"://[^\s:/@]*+:([^\s/@]++)@")
_ASSIGNMENT = re.compile(r"""[=:]>?[ \t]*+(?=["'`]?[^\s"'`,;&]{6})""")
_VALUE = re.compile(r"""["'`]([^\s"'`]+)|([^\s"'`,;&]+)""")
_SECRET_NAME = re.compile(
    rf"""(?:{"|".join(SECRET_WORDS)})[\w.-]*["'\]]*[ \t]*:?\Z""", re.IGNORECASE
)
_OPAQUE_STRING = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
_DIGIT = re.compile("[0-9]")

RULES = (
    "private_key",
    "web_token",
    "provider_key",
    "url_password",
    "assignment",
    "opaque_string",
)


class Candidate(NamedTuple):
    """A string matched by ``rule``, with its character offsets and surrounding context."""

    start: int
    stop: int
    rule: str
    candidate: str
    before: str
    after: str


def _iter_rule_spans(text: str) -> Iterator[tuple[str, tuple[int, int]]]:
    """Yield ``(rule, span)`` for every match, starting with the most specific rule."""
    yield from (("private_key", match.span()) for match in _PRIVATE_KEY.finditer(text))
    yield from (("web_token", match.span()) for match in _WEB_TOKEN.finditer(text))
    opaque_spans = [match.span() for match in _OPAQUE_STRING.finditer(text)]
    yield from (
        ("provider_key", match.span())
        for span in opaque_spans
        for match in _PROVIDER_KEY.finditer(text, *span)
    )
    yield from (
        ("url_password", match.span(1)) for match in _URL_PASSWORD.finditer(text)
    )
    last_end = 0
    for operator in _ASSIGNMENT.finditer(text):
        if operator.start() >= last_end and _SECRET_NAME.search(
            text, operator.start() - _CONTEXT_CHARACTERS, operator.start()
        ):
            value = _VALUE.match(text, operator.end())
            last_end = value.end()
            yield "assignment", value.span(value.lastindex)
    yield from (
        ("opaque_string", span) for span in opaque_spans if _DIGIT.search(text, *span)
    )


def find_candidates(text: str) -> list[Candidate]:
    """Return all candidates sorted by offset. The more specific rule takes precedence when matches overlap."""
    candidates = []
    matched_mask = bytearray(len(text))
    for rule, (start, stop) in _iter_rule_spans(text):
        if matched_mask.find(1, start, stop) < 0:
            matched_mask[start:stop] = b"\1" * (stop - start)
            before = text[max(start - _CONTEXT_CHARACTERS, 0) : start]
            after = text[stop : stop + _CONTEXT_CHARACTERS]
            candidates.append(
                Candidate(start, stop, rule, text[start:stop], before, after)
            )
    return sorted(candidates)


def _shape_features(candidate: str) -> list[float]:
    """Compute length, entropy, dictionary coverage and character transition features."""
    size = max(len(candidate), 1)
    n_pairs = max(len(candidate) - 1, 1)
    char_classes = [
        (
            "a"
            if char.islower()
            else "A" if char.isupper() else "0" if char.isdigit() else "-"
        )
        for char in candidate
    ]
    transitions = Counter(pairwise(char_classes))
    codepoint_deltas = Counter(
        ord(right) - ord(left) for left, right in pairwise(candidate)
    )
    return [
        len(candidate),
        -sum(n / size * math.log2(n / size) for n in Counter(candidate).values()),
        sum(map(len, _DICTIONARY_WORD.findall(candidate.lower()))) / size,
        codepoint_deltas[0] / n_pairs,
        codepoint_deltas[1] / n_pairs,
        sum(n for (left, right), n in transitions.items() if left != right) / n_pairs,
        *(transitions[pair] / n_pairs for pair in product("aA0-", repeat=2)),
    ]


def _split_identifiers(text: str) -> list[str]:
    return [word.lower() for word in _NAME_PART.findall(text)]


def _keyword_proximity(words: list[str], keywords: list[str]) -> float:
    return next(
        (1 / distance for distance, word in enumerate(words, 1) if word in keywords),
        0.0,
    )


def features(
    rule: str, candidate: str, before: str, after: str, path: str
) -> list[float]:
    """Build a finding's feature vector from its shape, rule, nearby keywords on its line, and file path."""
    contexts = _split_identifiers(before.rstrip().rpartition("\n")[2])[
        ::-1
    ], _split_identifiers(after.partition("\n")[0])
    return [
        *_shape_features(candidate),
        *(float(rule == known_rule) for known_rule in RULES),
        *(
            _keyword_proximity(words, keywords)
            for words in contexts
            for keywords in (SECRET_WORDS, HARMLESS_WORDS, EXAMPLE_WORDS)
        ),
        *(
            float(not set(keywords).isdisjoint(_split_identifiers(path)))
            for keywords in (HARMLESS_PATH_WORDS, RISKY_PATH_WORDS)
        ),
    ]
