"""Versioned outputs stored as immutable, numbered folders.

A version is committed by its marker file, which is written last. An interrupted job therefore
leaves the previous output intact, and an output can be rebuilt from its own current rows. Nothing
is deleted: superseded and uncommitted folders are left to the storage retention policy. Each output
assumes a single writer at a time.
"""

import re
from collections.abc import Callable
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

from reelforge.sources.folders import list_names, read_note, write_text_atomically

_PUBLISHED_MARKER = "_PUBLISHED"
_VERSION_FOLDER_PATTERN = re.compile(
    r"(?P<number>[0-9]{8})-(?P<kind>full|part|since[0-9]+)-[0-9a-f]{8}-?(?P<label>.*)"
)


class Version(NamedTuple):
    """A published version, which supersedes earlier versions numbered ``since`` or higher and appends to the rest."""

    folder: str
    number: int
    since: int
    label: str
    note: str


def _list_write_attempts(spark: SparkSession, path: str) -> list[re.Match]:
    """Return the parsed names of all version folders, committed or not, newest first."""
    return [
        match
        for match in map(
            _VERSION_FOLDER_PATTERN.fullmatch, reversed(list_names(spark, path))
        )
        if match
    ]


def _version(path: str, attempt: re.Match, note: str) -> Version:
    number = int(attempt["number"])
    kind = attempt["kind"]
    since = (
        0
        if kind == "full"
        else number if kind == "part" else int(kind.removeprefix("since"))
    )
    return Version(f"{path}/{attempt[0]}", number, since, attempt["label"], note)


def _get_published_version(
    spark: SparkSession, path: str, attempt: re.Match
) -> Version | None:
    note = read_note(spark, f"{path}/{attempt[0]}/{_PUBLISHED_MARKER}")
    return None if note is None else _version(path, attempt, note)


def get_latest_version(
    spark: SparkSession, path: str, label: str | None = None
) -> Version | None:
    """Return the latest published version, optionally filtered by ``label``, or ``None`` if there is none."""
    matching_attempts = (
        attempt
        for attempt in _list_write_attempts(spark, path)
        if label in (None, attempt["label"])
    )
    return next(
        filter(
            None,
            (
                _get_published_version(spark, path, attempt)
                for attempt in matching_attempts
            ),
        ),
        None,
    )


def list_live_versions(spark: SparkSession, path: str) -> list[Version]:
    """Return the versions in the current snapshot, oldest first, without opening superseded folders."""
    live_versions = []
    for attempt in _list_write_attempts(spark, path):
        if (not live_versions or int(attempt["number"]) < live_versions[-1].since) and (
            version := _get_published_version(spark, path, attempt)
        ):
            live_versions.append(version)
    return live_versions[::-1]


def publish_version(
    spark: SparkSession,
    path: str,
    write: Callable[[str], object],
    since: int | None = 0,
    label: str = "",
    note: str = "",
) -> Version:
    """Call ``write`` on a new folder and commit it, superseding versions from ``since`` onward (``None`` appends)."""
    number = (
        max(
            (int(attempt["number"]) for attempt in _list_write_attempts(spark, path)),
            default=0,
        )
        + 1
    )
    kind = {None: "part", 0: "full"}.get(since, f"since{since}")
    folder_name = "-".join(
        filter(None, [f"{number:08d}", kind, uuid4().hex[:8], label])
    )
    write(f"{path}/{folder_name}")
    write_text_atomically(spark, f"{path}/{folder_name}/{_PUBLISHED_MARKER}", note)
    return _version(path, _VERSION_FOLDER_PATTERN.fullmatch(folder_name), note)
