"""Extract HTML elements with JVM regular expressions, so page bodies are never serialized to Python.

Each search scans from the start of the page and skips comments, scripts, styles and the attributes of other
tags, so markup embedded in them is not mistaken for an element. Possessive quantifiers keep the scan linear
in the page length. Only the short extracted strings are sent to Python, to decode their character
references.
"""

import html
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    contains,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    when,
)
from pyspark.sql.types import StringType

_QUOTED = r""""[^"]*+"|'[^']*+'"""
_VALUE = rf"(?>{_QUOTED}|[^\s>]*+)"
_ATTRIBUTE = rf"[\s/]*+[^\s/>][^\s/>=]*+(?:\s*+=\s*+{_VALUE})?+"
_TAG_BODY = rf"(?:[^>=]++|=\s*+{_VALUE})*+"
_NAME_END = r"(?=[\s/>])"
_COMMENT = r"<!--(?>-?>|.*?(?:--(?:!|\s*+)>|\z))"
_SCRIPT_OR_STYLE = "|".join(
    rf"<{name}{_NAME_END}{_TAG_BODY}(?<!/)>.*?(?:</\s*+{name}\s*+>|\z)"
    for name in ("script", "style")
)
_OTHER_TAG = rf"<(?:[a-z]{_TAG_BODY}|[!?/][^>]*+)"


def extract_first_element(page: Column | str, tag: str) -> Column:
    """Return '>' followed by the inner HTML of the page's first `tag` element, or '' if there is none.

    An unclosed element extends to the end of the page. Pass the result to `inner_markup`.
    """
    return regexp_extract(page, _next_element_pattern(tag), 1)


def extract_all_elements(page: Column | str, tag_pattern: str) -> Column:
    """Return an array of all elements whose name matches `tag_pattern`, in `extract_first_element` format."""
    return array_remove(
        regexp_extract_all(page, lit(_next_element_pattern(tag_pattern))), ""
    )


def extract_all_tags(page: Column | str, tag: str) -> Column:
    """Return an array of all opening tags named `tag`, including their attributes."""
    open_tag = f"<{re.escape(tag)}{_NAME_END}"
    pattern = rf"(?is)\G{_skip_until_pattern(open_tag)}(?:({open_tag}{_TAG_BODY}>)|.*+)"
    return array_remove(regexp_extract_all(page, lit(pattern)), "")


def footer(page: Column | str) -> Column:
    """Return the page from the first element whose class or id contains the word 'footer' to the end.

    The result has the same format as `extract_first_element`.
    """
    footer_attr = rf"""[\s/]*+(?:class|id)\s*+=\s*+(?:["'][^"'<>]*?\b)?footer\b"""
    open_tag = rf"<(?:div|section|p|td){_NAME_END}(?=(?:(?!{footer_attr}){_ATTRIBUTE})*+{footer_attr})"
    return regexp_extract(
        page, rf"(?is)\A{_skip_until_pattern(open_tag)}{open_tag}{_TAG_BODY}(>.*+)", 1
    )


def inner_markup(element: Column) -> Column:
    """Return an element's inner HTML without comments, or null if the element is missing."""
    return when(element != "", regexp_replace(element, rf"(?s)\A>|{_COMMENT}", ""))


def extract_first_meta(page: Column | str, name: str) -> Column:
    """Return the page's first meta tag whose name attribute is exactly `name`, or '' if there is none."""
    name_pattern = "".join(map(_char_or_entity_pattern, name))
    name_attr = rf"""{_attribute_name_pattern("name")}\s*+=\s*+(?:"{name_pattern}"|'{name_pattern}'|{name_pattern}(?=[\s>]))"""
    tag_suffix = (
        rf"{name_attr}(?:(?!{_attribute_name_pattern('name')}){_ATTRIBUTE})*+[\s/]*+>"
    )
    meta_pattern = rf"<meta{_NAME_END}(?:(?!{tag_suffix}){_ATTRIBUTE})*+{tag_suffix}"
    first_match = regexp_extract(
        page, rf"(?is)\A{_skip_until_pattern(meta_pattern)}({meta_pattern})", 1
    )
    return when(
        contains(page, lit(name)) | contains(page, lit("&#")), first_match
    ).otherwise("")


def extract_attribute_value(tag: Column, name: str) -> Column:
    """Return the undecoded value of an attribute's last occurrence: '' if it has no value, null if it is missing."""
    pattern = rf"(?is)\A<[a-z]++(?:({_attribute_name_pattern(name)}(?:\s*+=\s*+{_VALUE})?+)|{_ATTRIBUTE})*+"
    attribute = regexp_extract(tag, pattern, 1)
    value = regexp_extract(attribute, r"""(?s)=\s*+(["']?)(.*)\1\z""", 2)
    return when(attribute != "", value)


def contains_tags(markup: Column) -> Column:
    """Return whether markup contains a start or end tag. A lone '<', as in 'a < b', is treated as text."""
    return markup.rlike(r"\A(?:[^<]++|<(?!/?[A-Za-z]))*+<[^>]*+>")


def strip_tags(markup: Column | str, separator: str = " ") -> Column:
    """Replace each tag, comment, script and style block with `separator`."""
    return regexp_replace(
        markup, f"(?is){_COMMENT}|{_SCRIPT_OR_STYLE}|{_OTHER_TAG}>?", separator
    )


@arrow_udf(StringType())
def unescaped(texts: pa.Array) -> pa.Array:
    """Decode HTML5 character references."""
    return pa.array(
        [text and _unescape(text) for text in texts.to_pylist()], texts.type
    )


def _unescape(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # Python won't parse integers with thousands of digits. Truncate to eight, which is still out of Unicode range.
        return html.unescape(re.sub("&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))


def _char_or_entity_pattern(character: str) -> str:
    """Build a regex matching a character (case-sensitive) or its decimal or hexadecimal character reference."""
    code_point = ord(character)
    return f"(?:(?-i:{re.escape(character)})|&#(?:0*+{code_point}(?![0-9])|x0*+{code_point:x}(?![0-9a-f]));?+)"


def _attribute_name_pattern(name: str) -> str:
    return rf"[\s/]*+{re.escape(name)}(?=[\s/>=])"


def _next_element_pattern(tag: str) -> str:
    open_tag, close_tag = (f"<{slash}{tag}{_NAME_END}" for slash in ("", "/"))
    return rf"(?is)\G{_skip_until_pattern(open_tag)}(?:{open_tag}{_TAG_BODY}((?<=/)>|>{_skip_until_pattern(close_tag)})|.*+)"


def _skip_until_pattern(target: str) -> str:
    return f"(?:[^<]++|{_COMMENT}|{_SCRIPT_OR_STYLE}|(?!{target})(?:{_OTHER_TAG}|<))*+"
