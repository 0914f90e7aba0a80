"""Small test corpora; all text is synthetic."""

import random
import re

import pyarrow.parquet as pq

from tests.support import frame

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """key data row node kept score n_tokens topic words spans ranges quality held_out weight probability
              component_id labels findings bucket count _salt""".split()


def prose(seed, n_words, vocabulary=5000):
    """Generate text from uniformly sampled words of two to four syllables."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeiou"]
    word_codes = (45 + 37 * rng.randrange(vocabulary) for _ in range(n_words))
    return " ".join(
        "".join(syllables[code // 45**i % 45] for i in range(4) if code >= 45**i)
        for code in word_codes
    )


def split_words(text):
    return [
        word.decode()
        for word in re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    ]


def make_documents(spark, records):
    """Create a documents DataFrame from records starting with id and text; missing columns are null."""
    return frame(spark, records, DOCUMENTS_SCHEMA)


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*",
        *(f"'theirs' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "dotted.name"]),
    )


def edge_case_records():
    """Return records covering nulls in every column, empty and very long texts, and duplicate rows and ids."""
    return [
        (1, None, None, None, None),
        (2, "", "en", "a", 0),
        (3, " \t\n\r\x0b\x0c ", "en", None, 7),
        (None, prose("no id", 80), "en", "a", None),
        (None, None, None, None, None),
        (4, prose("twice", 70), None, "b", 1),
        (4, prose("twice", 70), None, "b", 1),
        (5, prose("first", 60), "de", "b", 1),
        (5, prose("second", 60), "de", "b", 1),
        (6, prose("long", 150_000), "en", "a", 1),
        (7, "x" * 100_000, "en", "a", 1),
        (
            -8,
            "ÉTÉ İstanbul ß nbsp   \x00 \x1c \x85 漢字 \U0001f600 ▁ MIXED Case",
            "fr",
            "c",
            1,
        ),
        (2**63 - 1, "one", "fr", "c", 3),
    ]


def read_sample_records(data_dir):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    ]


def sort_records(records):
    return sorted(map(tuple, records), key=repr)
