"""Parse possibly malformed HTML into text blocks, each with its DOM path."""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# HTML tags grouped by their role in a page.
FLOW_TAGS = frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre summary th ul".split()
)
CONTAINER_TAGS = frozenset(
    "article center details div fieldset main section table tbody td tfoot thead tr".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = ("iframe", "noscript", "script", "style", "textarea", "title")

# Keywords in a class, id or role attribute that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies share sidebar social sponsor sponsored subscribe""".split()
)

# Limits on path depth and sibling index: deeper elements reuse their ancestor's path, and later unnamed siblings share an index.
_PATH_DEPTH = 48
_NUMBERED_SIBLINGS = 6

_BLOCK_TAGS = (
    FLOW_TAGS
    | CONTAINER_TAGS
    | {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
)
_CLOSED_BY_SIBLING = ("dd", "dt", "li", "td", "th", "tr")
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?|({'|'.join(RAW_TEXT_TAGS)})(?=[\s>]).*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?)",
    re.I | re.S,
)
_NAME_ATTRIBUTES = re.compile(r"""\s(class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""")
_HIDDEN = re.compile(
    r"""^(?:[^"']|"[^"]*"|'[^']*')*?\shidden(?![\w-])|display\s*:\s*none"""
)
_LAYOUT_HINT = re.compile(r"\b(?:has|with|no|category|tag)[-_]\S+")


class Block(NamedTuple):
    path: tuple[str, ...]
    text: str
    link_chars: int


class _Element(NamedTuple):
    tag: str
    path: tuple[str, ...]
    furniture: bool
    unnamed_children: dict[str, int]


def tag_of(step: str) -> str:
    """Return the tag name of a DOM path segment."""
    return step.partition(" ")[0]


def extract_text_blocks(html: str) -> list[Block]:
    """Extract text blocks, skipping scripts, styles and marked boilerplate. Decode entities and collapse whitespace."""
    blocks, text_parts, link_lengths = [], [], []
    stack = [_Element("", (), False, {})]
    open_tags = Counter()

    def flush_block() -> None:
        if text_parts and (text := " ".join("".join(text_parts).split())):
            blocks.append(
                Block(stack[-1].path, text, min(len(text), sum(link_lengths)))
            )
        text_parts.clear()
        link_lengths.clear()

    def close_element(tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            if stack[-1].tag in _BLOCK_TAGS:
                flush_block()
            closed_tag = stack.pop().tag
            open_tags[closed_tag] -= 1

    for text, is_end_tag, tag, attributes in _tokenize_html(html):
        if text and not stack[-1].furniture:
            text_parts.append(_decode_entities(text))
            if open_tags["a"]:
                link_lengths.append(len(text_parts[-1]))
        if tag in ("br", "hr") or (
            is_end_tag and tag in _BLOCK_TAGS and not open_tags[tag]
        ):
            text_parts.append(" ")
        elif is_end_tag:
            if open_tags[tag]:
                close_element(tag)
        elif tag not in VOID_TAGS and tag not in ("", "html", "head", "body"):
            if tag in _BLOCK_TAGS:
                flush_block()
                if open_tags["p"] and not stack[-1].furniture:
                    close_element("p")
                elif stack[-1].tag == "p" or (
                    stack[-1].tag == tag and tag in _CLOSED_BY_SIBLING
                ):
                    close_element(stack[-1].tag)
            elif attributes.endswith("/") and tag != "a":
                continue
            stack.append(
                _open_element(
                    stack[-1],
                    tag,
                    attributes.lower(),
                    in_article=open_tags["article"] > 0,
                )
            )
            open_tags[tag] += 1
    flush_block()
    return blocks


def _tokenize_html(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield (preceding text, is end tag, tag name, attributes) for each markup token, then the trailing text."""
    offset = 0
    for match in _MARKUP.finditer(html):
        yield html[offset : match.start()], bool(match[2]), (
            match[3] or ""
        ).lower(), match[4] or ""
        offset = match.end()
    yield html[offset:], False, "", ""


def _decode_entities(text: str) -> str:
    # Truncate numeric entities: Python rejects integers with thousands of digits, and eight already exceed the Unicode range.
    return unescape(re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text)) if "&" in text else text


def _open_element(
    parent: _Element, tag: str, attributes: str, in_article: bool
) -> _Element:
    is_boilerplate = tag in BOILERPLATE_TAGS and not (tag == "header" and in_article)
    name = ""
    if name_attrs := dict(_NAME_ATTRIBUTES.findall(attributes)):
        words = set(
            re.findall("[a-z]+", _LAYOUT_HINT.sub("", " ".join(name_attrs.values())))
        )
        words &= set(re.findall("[a-z0-9]+", attributes))
        is_boilerplate |= not BOILERPLATE_KEYWORDS.isdisjoint(words) or (
            "header" in words and not in_article
        )
        name = re.sub(
            r"""["']|[-_]\d+|\s.*""",
            "",
            name_attrs.get("class") or name_attrs.get("id", ""),
            flags=re.S,
        )[:40]
    if "hidden" in attributes or "none" in attributes:
        is_boilerplate |= bool(_HIDDEN.search(attributes))
    path = parent.path
    if tag in _BLOCK_TAGS and len(path) < _PATH_DEPTH:
        if not name and tag in ("div", "table", "tr", "td"):
            parent.unnamed_children[tag] = min(
                parent.unnamed_children.get(tag, 0) + 1, _NUMBERED_SIBLINGS
            )
            name = str(parent.unnamed_children[tag])
        path = (*path, f"{tag} {name}".rstrip())
    # <main> is never boilerplate: some sites wrap the whole page in a form or a layout element named after its sidebar.
    return _Element(
        tag, path, (is_boilerplate or parent.furniture) and tag != "main", {}
    )
