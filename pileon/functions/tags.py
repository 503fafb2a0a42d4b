"""Fallback HTML parser that extracts an element using Spark built-ins, in time proportional to the page length.

A page is first reduced to an *outline*: each tag's name followed by the digits in its trailing text, as in
`<html> <p>3 <b/id>12 </b>`, where `/id` marks the target element. A few rewrites of that string emulate how browsers
handle templates, foreign content (SVG and MathML) and tables. Nesting depth then determines where the element ends.
"""

from __future__ import annotations

from html.entities import html5

from pileon.functions import markup
from pileon.functions.sql import literal

# Element categories from the HTML standard. All six heading levels are normalised to h1.
_VOID_TAGS = (
    "area|base|br|col|embed|hr|img|input|keygen|link|meta|param|source|track|wbr"
)
_FORMATTING_TAGS = "a|b|big|code|em|font|i|nobr|s|small|strike|strong|tt|u"
_CONTAINER_TAGS = (
    "address|article|aside|blockquote|center|details|dialog|dir|div|dl|fieldset|figcaption|figure|footer|form|h1|"
    "header|hgroup|hr|listing|main|menu|nav|ol|plaintext|pre|search|section|summary|table|ul|xmp"
)
_TABLE_STRUCTURE_TAGS = "caption|colgroup|tbody|tfoot|thead|tr"
_TABLE_PART_TAGS = f"{_TABLE_STRUCTURE_TAGS}|td|th"
_BLOCK_TAGS = f"{_CONTAINER_TAGS}|{_TABLE_PART_TAGS}|button|dd|dt|li|p"
_FOREIGN_BREAKOUT_TAGS = (
    "b|big|blockquote|body|br|center|code|dd|div|dl|dt|em|embed|h1|head|hr|i|img|li|listing|menu|meta|nobr|ol|p|pre|"
    "ruby|s|small|span|strike|strong|sub|sup|table|tt|u|ul|var"
)
# Each rule pairs an element with the start tags that implicitly close it.
_IMPLIED_END_RULES = (
    f"p ({_CONTAINER_TAGS}|dd|dt|li|p)|li li|d[dt] d[dt]|t[dh] ({_TABLE_PART_TAGS})|tr ({_TABLE_STRUCTURE_TAGS})|"
    "a a|button button|h1 h1|option option"
)

# No named entity decodes to an ASCII digit, but some entity names contain digits that must not be read as text.
_ENTITY_NAMES_WITH_DIGITS = "|".join(
    name for name in html5 if any(map(str.isdigit, name))
)
_TEXT_TOKEN = (
    f"&#[0-9]++;?|&#[xX][0-9A-Fa-f]++;?|&(?:{_ENTITY_NAMES_WITH_DIGITS})|&|[^&]++"
)


def _let(name: str, value: str, body: str) -> str:
    """Bind `value` to `name` within `body` so that it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _matches_any(name: str, alternatives: str) -> str:
    return f"{name} RLIKE '^({alternatives})$'"


def _regexp_extract(text: str, pattern: str) -> str:
    return f"regexp_extract({text}, {literal(pattern)})"


def _regexp_replace(text: str, pattern: str, replacement: str = "") -> str:
    return f"regexp_replace({text}, {literal(pattern)}, '{replacement}')"


def _transform_matches(text: str, pattern: str, name: str, body: str) -> str:
    return f"array_join(transform(regexp_extract_all({text}, {literal(pattern)}, 0), {name} -> {body}), '')"


def _split_before_tags(outline: str, tags: str) -> str:
    return f"split({outline}, '(?= <({tags})[/>])')"


def _decode_entities(text: str) -> str:
    """Decode numeric ASCII entities. Replace other entities that could be mistaken for digits with a question mark."""
    decimal = f"try_cast({_regexp_extract('piece', '^&#0*+([0-9]{1,3});?$')} AS int)"
    hexadecimal = f"int(conv({_regexp_extract('piece', '^&#[xX]0*+([0-9A-Fa-f]{1,2});?$')}, 16, 10))"
    character = _let(
        "code", f"coalesce({decimal}, {hexadecimal})", "if(code < 128, char(code), '?')"
    )
    return _transform_matches(
        text, _TEXT_TOKEN, "piece", f"if(piece RLIKE '^&.', {character}, piece)"
    )


def _build_outline(page: str, target_id: str) -> str:
    id_value = _regexp_replace(
        _regexp_extract("token", markup.ID_VALUE), """(?s)\\A(["'])(.*)\\1\\z""", "$2"
    )
    markers = f"if({_decode_entities(id_value)} = {target_id}, '/id', ''), if(token RLIKE {literal(markup.SELF_CLOSING)}, '/>', '>')"
    tag = f"concat(' ', lower(nullif({_regexp_extract('token', markup.TAG)}, '')), {markers})"
    text = f"if(token RLIKE {literal(markup.VERBATIM_START_TAG)}, content, {_decode_entities('content')})"
    digits = _regexp_replace(
        _let("content", _regexp_replace("token", markup.MARKUP), text), "[^0-9]++"
    )
    outline = _transform_matches(
        f"concat('<html>', {page})",
        markup.TOKEN,
        "token",
        f"concat_ws('', {tag}, {digits})",
    )
    outline = _regexp_replace(
        _regexp_replace(outline, " </(?:body|html)/?>"),
        "( </?h)[2-6](?=[/>])",
        "$1\\\\1",
    )
    return _regexp_replace(outline, f" <({_VOID_TAGS})(?:/[^>]*+)?>", "$0 </$1>")


def _remove_templates(outline: str) -> str:
    """Remove templates. Content after `</template>` is kept if at least half the template tags so far are end tags."""
    parts = f"transform({_split_before_tags(outline, '/?template')}, (content, n_tags) -> struct(content, n_tags))"
    after_end_tags = (
        f"filter({parts}, part -> NOT startswith(part.content, ' <template'))"
    )
    return f"array_join(filter({after_end_tags}, (part, n_ends) -> part.n_tags <= 2 * n_ends).content, '')"


def _close_foreign_elements(outline: str) -> str:
    """Add end tags in SVG and MathML, where tags can self-close and an HTML breakout tag ends the foreign content."""
    expanded = _regexp_replace("part", " <([^ />]++)(?:/id)?/>", "$0 </$1>")
    foreign_element = (
        f"concat({expanded}, ' </', {_regexp_extract('part', '<([a-z]++)')}, '>')"
    )
    parts = _split_before_tags(outline, f"/?svg|/?math|{_FOREIGN_BREAKOUT_TAGS}")
    return f"array_join(transform({parts}, part -> if(part RLIKE '^ <(svg|math)(/id)?>', {foreign_element}, part)), '')"


def _normalize_tables(outline: str) -> str:
    """Move content outside cells before its table (foster parenting). Drop row and cell tags before the first table."""
    table_tag_pattern = f" </?(?:table|{_TABLE_PART_TAGS})(?:/[^>]*+)?>"
    in_table_pattern = f"(?s) <(?:td|th|caption)[/>](?:(?! </?(?:{_TABLE_PART_TAGS})[/>]).)*+|{table_tag_pattern}"
    table = f"concat({_regexp_replace('part', in_table_pattern)}, {_transform_matches('part', in_table_pattern, 'kept', 'kept')})"
    normalized = f"CASE WHEN n = 0 THEN {_regexp_replace('part', table_tag_pattern)} WHEN startswith(part, ' <t') THEN {table} ELSE part END"
    return f"array_join(transform({_split_before_tags(outline, '/?table')}, (part, n) -> {normalized}), '')"


def _parse_tags(outline: str) -> str:
    tag_struct = f"""struct({_regexp_extract("tag", "^</?([^/>]++)")} AS name, place, if(startswith(tag, '</'), -1, 1) AS step,
                     contains(substring(tag, 3), '/id') AS wanted, substring_index(tag, '>', -1) AS digits)"""
    return f"transform(split({outline}, ' '), (tag, place) -> {tag_struct})"


def _closing_tag_index() -> str:
    """Return the index in `tags` of the first end tag that closes the target element (`counter`) or an ancestor.

    Depth is tracked per tag name, and such a tag lowers it below its value at the target. Only block tags close blocks.
    """
    depth = "greatest(if(so_far.name = tag.name, so_far.depth, 0) + tag.step, 0)"
    target_depth = f"if(tag.place <= counter.place, {depth}, if(so_far.name = tag.name, so_far.around, 0))"
    closes_target = f"{depth} < {target_depth} AND ({_matches_any('tag.name', _BLOCK_TAGS)} OR NOT {_matches_any('counter.name', _BLOCK_TAGS)})"
    return f"""aggregate(
        sort_array(tags), struct('' AS name, 0 AS depth, 0 AS around, size(tags) AS place),
        (so_far, tag) -> struct(tag.name AS name, {depth} AS depth, {target_depth} AS around,
                                least(so_far.place, if({closes_target}, tag.place, NULL)) AS place)).place"""


def _element_end_index() -> str:
    """Return the end index of `counter`: `closing`, or an earlier start tag that implicitly closes it or its `block`.

    Start tags in nested containers do not count. A container still open when a formatting element ends is moved out.
    """
    is_implied_end = " OR ".join(
        _matches_any(f"concat({name}, ' ', tag.name)", _IMPLIED_END_RULES)
        for name in ("counter.name", "block")
    )
    scan_state = f"""aggregate(
        slice(tags, counter.place + 2, closing - counter.place - 1), struct(0 AS depth, 0 AS opened, closing AS place),
        (so_far, tag) -> struct(
            greatest(so_far.depth + if({_matches_any("tag.name", _CONTAINER_TAGS)}, tag.step, 0), 0) AS depth,
            if(so_far.depth = 0, tag.place, so_far.opened) AS opened,
            least(so_far.place, if(so_far.depth = 0 AND tag.step = 1 AND ({is_implied_end}), tag.place, NULL)) AS place))"""
    is_formatting = f"{_matches_any('counter.name', _FORMATTING_TAGS)} AND get(tags, closing).name <=> counter.name"
    end_index = _let(
        "inside",
        scan_state,
        f"least(inside.place, if(inside.depth > 0 AND {is_formatting}, inside.opened, NULL))",
    )
    last_block = f"if({_matches_any('tag.name', _BLOCK_TAGS)}, if(tag.step = 1, tag.name, ''), so_far)"
    return _let(
        "block",
        f"aggregate(slice(tags, 1, counter.place + 1), '', (so_far, tag) -> {last_block})",
        end_index,
    )


def extract_element_digits(page: str, target_id: str) -> str:
    """Extract ASCII digits from the text of the first element with `target_id` and its descendants; null if absent."""
    outline = _normalize_tables(
        _close_foreign_elements(_remove_templates(_build_outline(page, target_id)))
    )
    end_index = _let("closing", _closing_tag_index(), _element_end_index())
    digits = f"if(counter IS NULL, NULL, array_join(slice(tags, counter.place + 1, {end_index} - counter.place).digits, ''))"
    return _let(
        "tags",
        _parse_tags(outline),
        _let("counter", "get(filter(tags, tag -> tag.wanted), 0)", digits),
    )
