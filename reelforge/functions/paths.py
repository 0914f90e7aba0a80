"""URL and file path parsing. Uses regexes because ``parse_url`` rejects malformed URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def extract_url_path(url: Column) -> Column:
    """Extract the path without scheme, host, query, fragment or surrounding slashes; it isn't percent-decoded."""
    path = F.regexp_extract(
        url, r"\A(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)", 1
    )
    return F.btrim(path, F.lit("/"))


def last_path_segment(path: Column) -> Column:
    """Return the path segment after the last slash."""
    return F.substring_index(path, "/", -1)


def stem(path: Column, extensions: int = 1) -> Column:
    """Return the base name with up to ``extensions`` extensions removed; a leading dot doesn't start an extension."""
    return F.regexp_replace(
        last_path_segment(path), rf"(?!\A)(\.[^.]+){{1,{extensions}}}\z", ""
    )


def dataset_name(url: Column) -> Column:
    """Extract the dataset name from a dump URL, e.g. ``title.akas`` from ``/delta/title.akas.tsv.gz``."""
    return stem(extract_url_path(url), extensions=2)


def landed_stem(url: Column) -> Column:
    """Return the stem of a request's final URL, or null if the URL has no path."""
    return F.nullif(stem(extract_url_path(url)), F.lit(""))


def url_matches_key(url: Column, key: Column) -> Column:
    """Check whether the final URL's stem matches the request key, to detect redirects. Never returns null."""
    return F.coalesce(
        stem(extract_url_path(url)) == F.nullif(key, F.lit("")), F.lit(False)
    )


def form_encode(text: Column) -> Column:
    """Percent-encode a query value: letters, digits and ``-._~`` are preserved, and a space becomes ``+``."""
    encoded = F.replace(F.url_encode(text), F.lit("*"), F.lit("%2A"))
    return F.replace(encoded, F.lit("%7E"), F.lit("~"))


def media_file_metadata(path: Column) -> dict[str, Column]:
    """Return a media file's remote name and MIME type. Apostrophes are removed because the drive rejects them."""
    file_name = last_path_segment(path)
    extension = F.regexp_extract(file_name, r"(?!\A)\.([^.]*)\z", 1)
    return {
        "item_name": F.translate(file_name, "'", ""),
        "mime_type": F.concat(F.lit("video/"), extension),
    }
