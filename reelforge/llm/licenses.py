"""Shuffle-free fuzzy matching of short licence notices, tolerant of typos and OCR errors.

A notice that allows ``k`` edits is split into ``k + 1`` seeds. By the pigeonhole principle, every match
contains at least one unedited seed. A single Aho-Corasick pass finds the seeds, and only the text
around them is verified with the fuzzy matching of the ``regex`` library.
"""

import re
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from reelforge.llm.batches import Batches, map_batches, cache_per_worker, split_batches
from reelforge.llm.notices import LICENSE_NAMES, SHORT_NOTICES, Notice

# A word is a run of ASCII letters, digits and non-ASCII characters.
_WORD = re.compile("[A-Za-z0-9\x80-\U0010ffff]+")
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALISATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)

MATCH_SCHEMA = "struct<start long, stop long, word long, label string, wording string, edits int, similarity double>"


def _normalise(data: bytes) -> str:
    """Lower-case A-Z and join the text's words with single spaces."""
    return b" ".join(data.translate(_NORMALISATION_TABLE).split()).decode(
        errors="replace"
    )


def _compile_fuzzy_pattern(phrase: str, max_edits: int) -> "regex.Pattern":
    """Compile a pattern matching ``phrase`` on word boundaries in normalised text, with up to ``max_edits`` edits."""
    fuzzy_constraint = f"{{e<={max_edits}}}" if max_edits else ""
    return regex.compile(
        f"(?<![^ ])(?:{regex.escape(phrase)}){fuzzy_constraint}(?![^ ])",
        regex.BESTMATCH,
    )


def _find_word_boundaries(
    text: str, position: int, max_distance: int, side: int
) -> list[int]:
    """Return the word start (``side=-1``) or end (``side=0``) offsets within ``max_distance`` of ``position``."""
    offsets = range(
        max(position - max_distance, 0), min(position + max_distance, len(text)) + 1
    )
    return [
        offset
        for offset in offsets
        if not 0 <= offset + side < len(text) or text[offset + side] == " "
    ]


class _NoticePattern:
    """A notice compiled for seed lookup and fuzzy verification."""

    def __init__(self, notice: Notice):
        self.notice = notice
        self.words = _normalise(notice.wording.encode())
        if not 0 <= notice.max_edits < len(self.words):
            raise ValueError(f"a notice needs more characters than edits: {notice}")
        name = _normalise(notice.name.encode())
        self._whole = _compile_fuzzy_pattern(self.words, notice.max_edits)
        self._name = _compile_fuzzy_pattern(name, len(name) // 6) if name else None

    def seeds(self) -> Iterator[tuple[str, int]]:
        """Yield each seed and its end offset in the normalised notice."""
        n_seeds = self.notice.max_edits + 1
        for start, stop in pairwise(
            len(self.words) * i // n_seeds for i in range(n_seeds + 1)
        ):
            yield self.words[start:stop], stop

    def verify(
        self, text: str, candidate_starts: set[int]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, stop, edits)`` for the best match near each start offset implied by a seed hit."""
        max_edits, min_start = self.notice.max_edits, 0
        for candidate_start in sorted(candidate_starts):
            # Anchor both ends with fullmatch, because a fuzzy search doesn't allow a leading insertion.
            matches = [
                (sum(match.fuzzy_counts), start, stop)
                for start in _find_word_boundaries(
                    text, candidate_start, max_edits, side=-1
                )
                for stop in _find_word_boundaries(
                    text, candidate_start + len(self.words), max_edits, side=0
                )
                if min_start <= start < stop
                and (match := self._whole.fullmatch(text[start:stop]))
            ]
            if matches:
                edits, start, stop = min(matches)
                if self._name is None or self._name.search(f" {text[start:stop]}"):
                    # Allow overlapping matches only for exact notices; a fuzzy one would match the same occurrence again.
                    min_start = stop if max_edits else start + 1
                    yield start, stop, edits


class NoticeFinder:
    """Finds all occurrences of the given notices in a text."""

    def __init__(self, notices: Sequence[tuple]):
        self._patterns = [_NoticePattern(Notice(*notice)) for notice in notices]
        self._seeds = ahocorasick.Automaton()
        for pattern_index, pattern in enumerate(self._patterns):
            for seed, seed_stop in pattern.seeds():
                self._seeds.add_word(
                    seed, [*self._seeds.get(seed, []), (pattern_index, seed_stop)]
                )
        self._seeds.make_automaton()

    def scan(self, data: bytes) -> tuple[int, list[tuple]]:
        """Return the word count of UTF-8 ``data`` and its matches, sorted by position."""
        text = _normalise(data)
        starts_by_pattern = defaultdict(set)
        for end_index, seed_entries in self._seeds.iter(text) if self._patterns else ():
            for pattern_index, seed_stop in seed_entries:
                starts_by_pattern[self._patterns[pattern_index]].add(
                    end_index + 1 - seed_stop
                )
        matches = [
            (*match, pattern)
            for pattern, starts in starts_by_pattern.items()
            for match in pattern.verify(text, starts)
        ]
        n_words = text.count(" ") + bool(text)
        return n_words, (
            sorted(_map_to_source_offsets(matches, text, data)) if matches else []
        )


def _map_to_source_offsets(
    matches: list[tuple], text: str, data: bytes
) -> Iterator[tuple]:
    """Convert matches in the normalised ``text`` to ``MATCH_SCHEMA`` records with offsets into the original text."""
    spans = [
        word_match.span()
        for word_match in _WORD.finditer(data.decode(errors="replace"))
    ]
    first_word, prev_start = 0, 0
    for start, stop, edits, pattern in sorted(matches, key=lambda match: match[0]):
        first_word = first_word + text.count(" ", prev_start, start)
        prev_start = start
        last_word = first_word + text.count(" ", start, stop)
        similarity = 1 - edits / len(pattern.words)
        yield spans[first_word][0], spans[last_word][
            1
        ], first_word, pattern.notice.label, pattern.notice.wording, edits, similarity


def scan_licenses(
    docs: DataFrame, notices: Sequence[Notice] = (*LICENSE_NAMES, *SHORT_NOTICES)
) -> DataFrame:
    """Scan each row's full text for ``notices`` and return its ``doc_id``, ``n_words`` and ``matches``.

    Matching ignores ASCII case, punctuation and whitespace. Each match has the character offsets
    ``start`` and ``stop``, the zero-based index of its first ``word``, the notice's ``label`` and
    ``wording``, the number of ``edits``, and a ``similarity`` of one minus edits per character.

    Null and empty texts have no words and no matches. Overlapping notices are all reported. Null or
    duplicate ids and rows are allowed, other columns are ignored, and empty input returns no rows.
    """
    get_finder = cache_per_worker(
        docs.sparkSession, NoticeFinder, [tuple(notice) for notice in notices]
    )

    def scan_batches(batches: Batches) -> Iterator[list]:
        for batch in split_batches(batches, "text"):
            texts = batch["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()
            yield [batch["doc_id"], *zip(*map(get_finder().scan, texts))]

    return map_batches(
        docs.select("doc_id", "text"),
        scan_batches,
        f"doc_id long, n_words long, matches array<{MATCH_SCHEMA}>",
    )
