"""Regular expressions for parsing HTML, evaluated by Spark in the stage that scans the pages.

`PLAIN_ELEMENT` is the fast path and handles nearly every page, skipping comments, scripts and other tags in one linear
pass. It matches only unambiguous elements. Other pages (unclosed or misnested elements, templates, entity-encoded
digits) fall back to tokenisation with `TOKEN` and parsing in `pileon.functions.tags`.
"""

# HTML syntax fragments.
_WHITESPACE = r"[\t\n\f\r ]*+"
_ATTRIBUTE_SEPARATOR = r"[\t\n\f\r /]*+"
_NAME_BOUNDARY = r"(?![^\t\n\f\r />])"
_TAG_NAME = r"[A-Za-z][^\t\n\f\r />]*+"
_ATTRIBUTE_NAME = r"[^\t\n\f\r />][^\t\n\f\r />=]*+"
_VALUE = r"""(?>"[^"]*+"?|'[^']*+'?|[^\t\n\f\r >]*+)"""
_ATTRIBUTE = rf"{_ATTRIBUTE_NAME}(?:{_WHITESPACE}={_WHITESPACE}{_VALUE})?+"
_TAG_REST = rf"(?>>|(?:{_ATTRIBUTE_SEPARATOR}{_ATTRIBUTE})*+{_ATTRIBUTE_SEPARATOR}>)"
_COMMENT_REST = (
    r"!--(?>-?>|(?:[^-]++|-(?!-!?>))*+(?:--!?>)?)|(?:[!?]|/(?![A-Za-z]))[^>]*+>?"
)

# Raw text elements never contain markup. In the verbatim subset, entities are not decoded either.
_VERBATIM_TAGS = "script|style|xmp|iframe|noembed|noframes"
_RAW_TEXT_TAGS = f"{_VERBATIM_TAGS}|title|textarea"
_RAW_CONTENT = rf"(?:[^<]++|<(?!/(?i:\k<raw>){_NAME_BOUNDARY}))*+"
# Elements with special parsing rules, and the elements of a simple SVG icon, which are safe to skip.
_SPECIAL_PARSING_TAGS = "math|plaintext|svg|template"
_SVG_SHAPE_TAGS = "circle|defs|ellipse|g|line|path|polygon|polyline|rect|use"

# Everything before the first tag that has the target id (group 1), or an id with an entity that might decode to it.
_ID_ATTRIBUTE_PREFIX = rf"(?i:id){_WHITESPACE}={_WHITESPACE}"
_TARGET_ID_VALUE = r"""(?:"\1"|'\1'|\1(?![^\t\n\f\r >]))"""
_VALUE_WITH_ENTITY = r"""(?:"[^"&]*+|'[^'&]*+|[^"'\t\n\f\r >&]*+)&"""
_OTHER_TAG_REST = rf"(?:>|(?:{_ATTRIBUTE_SEPARATOR}(?!{_ID_ATTRIBUTE_PREFIX}(?:{_TARGET_ID_VALUE}|{_VALUE_WITH_ENTITY})){_ATTRIBUTE})*+{_ATTRIBUTE_SEPARATOR}>)"
_SVG_SHAPE_MARKUP = rf"</?(?i:{_SVG_SHAPE_TAGS}){_NAME_BOUNDARY}{_OTHER_TAG_REST}"
_OTHER_MARKUP = "|".join(
    [
        rf"/{_TAG_NAME}{_TAG_REST}",
        rf"(?<raw>(?i:{_RAW_TEXT_TAGS})){_NAME_BOUNDARY}{_OTHER_TAG_REST}{_RAW_CONTENT}",
        rf"(?!(?i:{_SPECIAL_PARSING_TAGS}|table){_NAME_BOUNDARY}){_TAG_NAME}{_OTHER_TAG_REST}",
        rf"(?i:table){_NAME_BOUNDARY}{_OTHER_TAG_REST}(?<table>)",
        rf"(?i:svg){_NAME_BOUNDARY}{_OTHER_TAG_REST}(?:[^<]++|{_SVG_SHAPE_MARKUP})*+</(?i:svg)>",
        _COMMENT_REST,
        r"(?![A-Za-z/])",
    ]
)
_SKIPPED_CONTENT = rf"[^<]*+(?:<(?:{_OTHER_MARKUP})[^<]*+)*+"

# A properly closed element containing only text and one level of inline children.
_NON_DIGIT_ENTITY = r"&(?:[A-Za-z]++|#(?!0*+(?:4[89]|5[0-7]);)[0-9]++|#[xX](?!0*+3[0-9];)[0-9A-Fa-f]++);"
_PLAIN_TEXT = rf"[^<&]++|{_NON_DIGIT_ENTITY}"
_INLINE_TAGS = "span|b|i|em|strong|small"
_PLAIN_CHILD = rf"<(?<child>(?i:{_INLINE_TAGS})){_NAME_BOUNDARY}{_TAG_REST}(?:{_PLAIN_TEXT})*+</(?i:\k<child>)>"
_BEFORE_ID = rf"(?:{_ATTRIBUTE_SEPARATOR}(?!(?i:id)[\t\n\f\r />=]){_ATTRIBUTE})*+{_ATTRIBUTE_SEPARATOR}"
_PLAIN_TARGET_ELEMENT = (
    rf"<(?<tag>(?i:{_INLINE_TAGS}|a|div|p|li|button)){_NAME_BOUNDARY}{_BEFORE_ID}{_ID_ATTRIBUTE_PREFIX}{_TARGET_ID_VALUE}{_TAG_REST}"
    rf"(?:{_PLAIN_TEXT}|{_PLAIN_CHILD})*+</(?i:\k<tag>)>"
)
# Foster parenting moves misplaced content before its table, so after a table a later duplicate id might come first.
_FOSTER_PARENTING_GUARD = r"(?!\k<table>(?s:.*?)\1)"

PLAIN_ELEMENT = rf"\A([^ ]++) {_SKIPPED_CONTENT}({_PLAIN_TARGET_ELEMENT}{_FOSTER_PARENTING_GUARD}|<|)"
"""Matches `<target id> <page>`. Group `PLAIN_ELEMENT_GROUP` is the element, `FALLBACK_MARKER`, or empty if not found."""
PLAIN_ELEMENT_GROUP = 4
FALLBACK_MARKER = "<"
NON_DIGIT_CONTENT = rf"</?{_TAG_NAME}{_TAG_REST}|&[^;]*+;|[^0-9<&]++"
"""Matches everything in a plain element except the digits in its text."""

_ANY_MARKUP = rf"<(?:{_COMMENT_REST}|/?{_TAG_NAME}(?:{_TAG_REST}|(?s:.*+)))"
_SELF_CLOSING_REST = (
    rf"(?:{_ATTRIBUTE_SEPARATOR}{_ATTRIBUTE})*+{_ATTRIBUTE_SEPARATOR}(?<=/)>"
)

TOKEN = "|".join(
    [
        rf"<(?!(?i:style|title){_SELF_CLOSING_REST})(?<raw>(?i:{_RAW_TEXT_TAGS})){_NAME_BOUNDARY}{_TAG_REST}{_RAW_CONTENT}",
        rf"<(?i:plaintext){_NAME_BOUNDARY}(?s:.*+)",
        rf"{_ANY_MARKUP}(?:[^<]++|<(?![A-Za-z/!?]))*+",
    ]
)
"""Matches a tag or comment and its trailing text. The patterns below match at the start of such a token."""

MARKUP = rf"\A{_ANY_MARKUP}"
TAG = rf"\A(</?{_TAG_NAME}){_TAG_REST}"
SELF_CLOSING = rf"\A<{_TAG_NAME}{_SELF_CLOSING_REST}"
VERBATIM_START_TAG = rf"\A<(?i:{_VERBATIM_TAGS}|plaintext){_NAME_BOUNDARY}"
ID_VALUE = rf"\A<{_TAG_NAME}{_BEFORE_ID}{_ID_ATTRIBUTE_PREFIX}({_VALUE})"
