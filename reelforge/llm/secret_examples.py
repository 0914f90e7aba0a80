"""Synthetic labelled findings to bootstrap training until a team has its own labelled data.

Findings are extracted from generated lines with known labels. All credentials are randomly generated.
"""

import string
from collections.abc import Iterator
from random import Random

from pyspark.sql import DataFrame, SparkSession

from reelforge.llm.batches import Batches, map_batches
from reelforge.llm.secret_candidates import (
    COMMON_WORDS,
    EXAMPLE_WORDS,
    HARMLESS_PATH_WORDS,
    HARMLESS_WORDS,
    RISKY_PATH_WORDS,
    SECRET_WORDS,
    find_candidates,
)

_HEX = "0123456789abcdef"
_ALPHANUMERIC = string.ascii_letters + string.digits
_BASE64 = _ALPHANUMERIC + "+/"
_ASSIGNMENT_TEMPLATES = (
    '{} = "{}"',
    "{} = '{}'",
    "{}={}",
    "{}: {}",
    '"{}": "{}",',
    "export {}={}",
    "{} {}",
)

# Provider key formats as (prefix, number of characters after the prefix).
_PROVIDER_KEY_FORMATS = (
    ("AIza", 35),
    ("AKIA", 16),
    ("ghp_", 36),
    ("glpat-", 20),
    ("sk-", 48),
    ("sk_live_", 24),
    ("xoxb-", 44),
)


class _ExampleGenerator(Random):
    """Generates a synthetic line with or without a credential."""

    def noise(self, alphabet: str, length: int) -> str:
        return "".join(self.choices(alphabet, k=length))

    def name(self, *suffixes: str) -> str:
        words = [*self.sample(COMMON_WORDS, self.randint(0, 2)), *suffixes]
        return self.choice(
            [
                "_".join(words),
                "-".join(words),
                "_".join(words).upper(),
                "".join(map(str.title, words)),
            ]
        )

    def random_string(self) -> str:
        alphabet = self.choice(
            [_HEX, _HEX, _HEX.upper(), _ALPHANUMERIC, _BASE64, _ALPHANUMERIC + "-_"]
        )
        return self.noise(alphabet, self.choice([20, 24, 32, 36, 40, 40, 48, 64]))

    def password(self) -> str:
        return self.noise(
            _ALPHANUMERIC + self.choice(["", "!#$%*+_"]), self.randint(8, 20)
        )

    def provider_key(self, alphabet: str = "") -> str:
        prefix, length = self.choice(_PROVIDER_KEY_FORMATS)
        return prefix + self.noise(
            alphabet or (_ALPHANUMERIC.upper() if prefix.isupper() else _ALPHANUMERIC),
            length,
        )

    def private_key(self) -> str:
        key_type = self.choice(["", "RSA ", "EC ", "OPENSSH "]) + "PRIVATE KEY"
        body = [self.noise(_BASE64, 64) for _ in range(self.randint(1, 12))]
        return "\n".join(
            [f"-----BEGIN {key_type}-----", *body, f"-----END {key_type}-----"]
        )

    def placeholder(self) -> str:
        identifier = self.name(
            self.choice(EXAMPLE_WORDS + COMMON_WORDS),
            self.choice(SECRET_WORDS + COMMON_WORDS),
        )
        sequential_chars = (
            self.choice([string.digits, string.ascii_lowercase, _HEX]) * 4
        )[: self.randint(6, 40)]
        templated = self.choice(
            ["<{}>", "${{{}}}", "${}", "settings.{}", "{}()", "{}123"]
        ).format(identifier)
        return self.choice(
            [
                identifier,
                templated,
                templated,
                sequential_chars,
                self.choice("xX*0") * self.randint(6, 40),
            ]
        )

    def assignment(self, keywords: list[str], value: str) -> str:
        return self.choice(_ASSIGNMENT_TEMPLATES).format(
            self.name(self.choice(keywords)), value
        )

    def address(self, password: str) -> str:
        return f"{self.choice(['postgres', 'https', 'redis'])}://{self.choice(COMMON_WORDS)}:{password}@host.invalid/"

    def filler(self) -> str:
        words = (
            self.noise("aeinorstdhlu", self.randint(2, 11))
            for _ in range(self.randint(1, 6))
        )
        return " ".join(words)

    def with_secret(self) -> str:
        web_token = "eyJ" + ".".join(
            self.noise(_ALPHANUMERIC, self.randint(17, 90)) for _ in range(3)
        )
        values = [
            *(self.random_string() for _ in range(3)),
            self.password(),
            self.provider_key(),
        ]
        standalone_values = [
            self.provider_key(),
            self.private_key(),
            web_token,
            self.address(self.password()),
        ]
        return self.choice(
            [
                *(self.assignment(SECRET_WORDS, value) for value in values),
                *standalone_values,
            ]
        )

    def without_secret(self) -> str:
        uuid = "-".join(self.noise(_HEX, length) for length in (8, 4, 4, 4, 12))
        versioned_path = "/".join(
            self.name(self.choice(COMMON_WORDS), str(self.randrange(99)))
            for _ in range(2)
        )
        standalone_values = [
            self.random_string(),
            uuid,
            versioned_path,
            self.noise(string.digits, self.randint(20, 30)),
        ]
        return self.choice(
            [
                self.assignment(SECRET_WORDS, self.placeholder()),
                self.assignment(SECRET_WORDS, self.placeholder()),
                f"{self.choice(SECRET_WORDS)}: {self.filler()}",
                self.assignment(HARMLESS_WORDS, self.random_string()),
                self.assignment(HARMLESS_WORDS, self.choice(standalone_values)),
                self.choice(standalone_values),
                self.random_string(),
                self.provider_key(self.choice("X0")),
                self.address(self.placeholder()),
            ]
        )

    def example(self, is_secret: bool) -> tuple[str, str]:
        """Return ``(text, path)``. The path is only weakly correlated with the label, as keys also leak into tests."""
        line = self.with_secret() if is_secret else self.without_secret()
        text = self.choice(" \n").join([self.filler(), line, self.filler()])
        label_path_words = RISKY_PATH_WORDS if is_secret else HARMLESS_PATH_WORDS
        dir_names = self.choice(
            [
                COMMON_WORDS,
                COMMON_WORDS,
                label_path_words,
                RISKY_PATH_WORDS + HARMLESS_PATH_WORDS,
            ]
        )
        return text, f"{self.choice(dir_names)}/{self.choice(COMMON_WORDS)}"


def generate_synthetic_findings(
    spark: SparkSession, n_lines: int = 8000, seed: int = 0
) -> DataFrame:
    """Return ``(rule, candidate, before, after, path, is_secret)`` for each candidate in ``n_lines`` generated lines."""

    def generate_findings(batches: Batches) -> Iterator[list]:
        for batch in batches:
            findings = []
            for line_id in batch["id"].to_pylist():
                is_secret = line_id % 2 == 0
                text, path = _ExampleGenerator(f"{seed} {line_id}").example(is_secret)
                findings += [
                    (*candidate[2:], path, is_secret)
                    for candidate in find_candidates(text)
                ]
            if findings:
                yield list(zip(*findings))

    output_schema = "rule string, candidate string, before string, after string, path string, is_secret boolean"
    return map_batches(
        spark.range(n_lines, numPartitions=4), generate_findings, output_schema
    )
