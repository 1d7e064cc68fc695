"""Lenient HTML parser that splits a page into visible text blocks and the tags between them."""

import html
import re
from collections import Counter

# Block zones inferred from markup: unmarked, article, boilerplate, or conflicting signals. The last
# is usually a comment or teaser, but may be the article itself in a misleadingly named wrapper.
PLAIN, ARTICLE, CHROME, DISPUTED = range(4)

# Matches a comment, an element with non-rendered content, a tag, or a declaration. Each may be truncated.
MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")

# Inline elements do not end a block, void elements have no end tag, auto-closed elements are closed
# by their next sibling, and boilerplate elements are never part of an article.
INLINE_ELEMENTS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
AUTO_CLOSED_ELEMENTS = frozenset("dd dt li option td th tr".split())
BOILERPLATE_ELEMENTS = frozenset(
    "aside button dialog footer form menu nav select svg template".split()
)

# Keywords in a class, id or role attribute that indicate boilerplate.
BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?<![a-z0-9])(?<!has-)(?<!with-)(?<!no-)(?<!tag-)(?<!category-)"
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|footer|menu"
    r"|nav|navbar|navigation|newsletter|notice|popup|promo|related|replies|share|sidebar|sponsor\w*)(?![a-z])"
)
HEADER_NAME_PATTERN = re.compile(r"(?<![a-z])(?:header|masthead)(?![a-z])")


def read_blocks(page: str) -> tuple[list[str], list[int]]:
    """Parse a page into an alternating ``[tags, text, ..., tags]`` list and the zone of each text block.

    Attributes are stripped from tags. In text, character references are decoded and whitespace is
    collapsed to single spaces. Link-only blocks outside an article are treated as navigation.
    """
    parts, zones, tags, text_buffer = [], [], [], []
    stack, open_counts, only_links = [("", PLAIN)], Counter(), True

    def flush_block(zone: int) -> None:
        nonlocal only_links
        if text := " ".join("".join(text_buffer).split()):
            parts.extend([" ".join(tags), text])
            zones.append(CHROME if only_links and zone == PLAIN else zone)
            tags.clear()
        text_buffer.clear()
        only_links = True

    def close_element(name: str) -> None:
        while open_counts[name]:
            closed = stack.pop()[0]
            open_counts[closed] -= 1
            if closed == name:
                break

    fields = [*MARKUP_PATTERN.split(page), None, None, None, None]
    for text, closing, name, attributes in zip(
        fields[::5], fields[2::5], fields[3::5], fields[4::5]
    ):
        if text:
            text_buffer.append(_decode_references(text))
            only_links = only_links and (open_counts["a"] > 0 or text.isspace())
        if not name:
            continue
        name, zone = name.lower(), stack[-1][1]
        if closing:
            close_element(name)
        elif name not in VOID_ELEMENTS and not f" {attributes}".endswith(
            (" /", '"/', "'/")
        ):
            if name in AUTO_CLOSED_ELEMENTS and stack[-1][0] == name:
                close_element(name)
            elif name not in INLINE_ELEMENTS:
                close_element("p")
            stack.append((name, _classify_zone(name, attributes, stack[-1][1])))
            open_counts[name] += 1
        if text_buffer and (name not in INLINE_ELEMENTS or stack[-1][1] != zone):
            flush_block(zone)
        tags.append(f"<{closing}{name}>")
    flush_block(stack[-1][1])
    return [*parts, " ".join(tags)], zones


def _decode_references(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # References with thousands of digits exceed Python's int conversion limit and are invalid anyway.
        return html.unescape(re.sub(r"&#\d{100,};?", "\N{REPLACEMENT CHARACTER}", text))


def _classify_zone(name: str, attributes: str, parent_zone: int) -> int:
    """Return the zone of an element's content based on its tag name, attributes and parent zone."""
    attrs = (
        {
            key: value.strip("\"'")
            for key, value in ATTRIBUTE_PATTERN.findall(attributes.lower())
        }
        if attributes
        else {}
    )
    if name in ("html", "body"):
        return parent_zone
    if (
        name == "main"
        or attrs.get("role") == "main"
        or attrs.get("itemprop") == "articlebody"
    ):
        return ARTICLE
    excluded_zone = DISPUTED if name == "article" else CHROME
    if (
        parent_zone == CHROME
        or name in BOILERPLATE_ELEMENTS
        or (name == "header" and parent_zone == PLAIN)
    ):
        return excluded_zone
    if attrs:
        identifiers = " ".join(attrs.get(key, "") for key in ("class", "id", "role"))
        is_hidden = "hidden" in attrs or "display:none" in attrs.get(
            "style", ""
        ).replace(" ", "")
        if (
            is_hidden
            or BOILERPLATE_NAME_PATTERN.search(identifiers)
            or (parent_zone == PLAIN and HEADER_NAME_PATTERN.search(identifiers))
        ):
            return excluded_zone
    return ARTICLE if name == "article" and parent_zone == PLAIN else parent_zone
