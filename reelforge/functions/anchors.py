"""HTML link extraction. Links don't depend on nesting, so regexes can extract them without leaving the JVM."""

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelforge.functions.markup import ATTRIBUTES

# Also match comments, scripts, styles and other tags, so that nothing inside them is mistaken for an anchor.
_ANCHOR_ATTRIBUTES = rf"(?is)<a([\s/]{ATTRIBUTES})>|<!--.*?(?:-->|\z)|<(script|style)(?=[\s/>]).*?(?:</\2\s*>|\z)|<[a-z]{ATTRIBUTES}"
_OTHER_ATTRIBUTE = (
    r"""(?!href(?![^\s/=]))[^\s/=]++(?:\s*=\s*(?:"[^"]*"|'[^']*'|\S*))?"""
)
_HREF = rf"""(?is)\A(?:[\s/=]|{_OTHER_ATTRIBUTE})*+href(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?.*"""

# A name followed by "=", as in "&copy=1", is a query parameter rather than an entity.
_CHAR_REFERENCE = r"\A&(#[0-9]{1,7};?|#[xX][0-9A-Fa-f]{1,6};?|[0-9A-Za-z]+[;=]?)"


def _decode_numeric_reference(reference: Column) -> Column:
    digits = F.translate(reference, "#xX;", "")
    code_point = (
        F.when(reference.ilike("#x%"), F.conv(digits, 16, 10))
        .otherwise(digits)
        .cast("int")
    )
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    return F.decode(
        F.unhex(F.lpad(F.hex(F.when(is_valid, code_point).otherwise(0xFFFD)), 8, "0")),
        "UTF-32",
    )


def decode_entities(text: Column) -> Column:
    """Decode named and numeric character references in an attribute value."""
    entity_map = F.from_json(F.lit(json.dumps(html5)), "map<string, string>")

    def decode(segment: Column) -> Column:
        reference = F.regexp_extract(segment, _CHAR_REFERENCE, 1)
        numeric_case = F.when(
            reference.startswith("#"), _decode_numeric_reference(reference)
        )
        character = numeric_case.when(reference != "", entity_map[reference])
        return F.coalesce(
            F.concat(character, F.substr(segment, F.length(reference) + 2)), segment
        )

    return F.when(
        text.contains("&"),
        F.array_join(F.transform(F.split(text, "(?=&)"), decode), ""),
    ).otherwise(text)


def raw_hrefs(html: Column | str) -> Column:
    """Extract anchor ``href`` values in document order, without decoding entities."""
    anchors = F.array_remove(
        F.regexp_extract_all(html, F.lit(_ANCHOR_ATTRIBUTES), 1), ""
    )
    anchors_with_href = F.filter(anchors, lambda attributes: attributes.rlike(_HREF))
    return F.transform(
        anchors_with_href,
        lambda attributes: F.regexp_replace(attributes, _HREF, "$1$2$3"),
    )
