"""Extract links from HTML pages and query parameters from their URLs.

Pages are scanned in the JVM. Python is only used to decode character references, as it has the full entity table.
"""

from __future__ import annotations

import html
import re
from collections.abc import Callable
from functools import partial
from html.entities import html5

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from wavetally.session import register_pickle_by_value

register_pickle_by_value(__name__)

# All quantifiers are possessive, or lazy over single characters, so a page is scanned in one pass.
_COMMENT = r"<!--(?:-?>|.*?(?:--!?>|\z))"
_TAG_NAME_END = r"(?=[\s/>])"
_ATTRIBUTE_VALUE = r"""(?:"[^"]*+"?+|'[^']*+'?+|[^\s>]*+)"""
_ATTRIBUTE = rf"[\s/]*+[^\s/>][^\s/>=]*+(?:\s*+=\s*+{_ATTRIBUTE_VALUE})?+"
_ATTRIBUTES = rf"(?:{_ATTRIBUTE})*+[\s/]*+"
_TEXT = rf"(?:[^<]++|(?>{_COMMENT})|<(?![a-z/!?]))*+"
_RAW_TEXT_ELEMENT = rf"<(script|style|textarea|title){_TAG_NAME_END}{_ATTRIBUTES}>.*?(?:</\2{_TAG_NAME_END}|\z)"
_TEXT_ONLY_ANCHOR = rf"<a{_TAG_NAME_END}{_ATTRIBUTES}>{_TEXT}</a{_TAG_NAME_END}"
_OTHER_TAG = rf"</?[a-z][^\s/>]*+{_ATTRIBUTES}>?"
_TOKEN = rf"(?is)({_TEXT_ONLY_ANCHOR})|{_COMMENT}|{_RAW_TEXT_ELEMENT}|{_OTHER_TAG}|<[!?/][^>]*+"

_CHAR_REFERENCE = re.compile(
    r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|([a-zA-Z][a-zA-Z0-9]*[;=]?))"
)
_DECIMAL_CHAR_REFERENCE = re.compile("&#0*([0-9]+)")


def extract_text_only_anchors(page: Column | str) -> Column:
    """Extract the HTML of every ``a`` element without nested tags, in order. Comments and scripts are skipped."""
    return F.array_remove(F.regexp_extract_all(page, F.lit(_TOKEN), 1), "")


def anchor_text(anchor: Column) -> Column:
    """Extract the undecoded text content of an anchor."""
    content = F.regexp_extract(anchor, rf"(?is)\A<a{_ATTRIBUTES}>({_TEXT})", 1)
    return F.regexp_replace(content, f"(?s){_COMMENT}", "")


def extract_attribute(anchor: Column, name: str) -> Column:
    """Extract the undecoded value of an anchor's first attribute called ``name``, or '' if it is absent."""
    name_pattern = rf"[\s/]*+\Q{name}\E(?=[\s/>=])"
    value = F.regexp_extract(
        anchor,
        rf"(?is)\A<a(?:(?!{name_pattern}){_ATTRIBUTE})*+{name_pattern}\s*+=\s*+({_ATTRIBUTE_VALUE})",
        1,
    )
    return F.regexp_replace(value, r"""(?s)\A(["'])(.*)\1\z""", "$2")


def _unescape(text: str) -> str:
    """Call ``html.unescape``, capping decimal references at 8 digits (already past Unicode); thousands make it fail."""
    return html.unescape(
        _DECIMAL_CHAR_REFERENCE.sub(lambda reference: f"&#{reference[1][:8]}", text)
    )


def _decode_attribute_reference(reference: re.Match) -> str:
    """Decode a reference in an attribute. Entity names must match in full, so ``?a=1&copy=2`` is left intact."""
    return (
        reference[0]
        if reference[1] and reference[1] not in html5
        else _unescape(reference[0])
    )


def _decode_array(texts: Column, decode: Callable[[str], str]) -> Column:
    def decode_batch(batch: pd.Series) -> pd.Series:
        return batch.map(
            lambda items: [decode(item) for item in items], na_action="ignore"
        )

    return F.pandas_udf(decode_batch, ArrayType(StringType()))(texts)


def decode_texts(texts: Column) -> Column:
    """Decode the character references in an array of element contents."""
    return _decode_array(texts, _unescape)


def decode_attributes(values: Column) -> Column:
    """Decode the character references in an array of attribute values."""
    return _decode_array(
        values, partial(_CHAR_REFERENCE.sub, _decode_attribute_reference)
    )


def _url_decode(text: Column) -> Column:
    """URL-decode a string, treating ``+`` as a space and any ``%`` outside a valid escape as a literal."""
    return F.url_decode(F.regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25"))


def extract_last_query_value(url: Column, name: str) -> Column:
    """Extract and decode the last non-empty value of the query parameter ``name``; null if there is none."""
    query = F.regexp_extract(F.translate(url, "\t\r\n", ""), r"\A[^?#]*+\?([^#]*+)", 1)
    pairs = F.transform(F.split(query, "&"), lambda pair: F.split(pair, "=", 2))
    matches = F.filter(
        pairs, lambda pair: (F.get(pair, 1) != "") & (_url_decode(pair[0]) == name)
    )
    return _url_decode(F.try_element_at(matches, F.lit(-1))[1])
