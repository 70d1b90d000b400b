"""Parse HTML into a tree of block elements and text nodes. Inline markup is flattened to text."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

TEXT = "#text"

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE = HEADINGS | {TEXT, *"blockquote dd dl dt figure li ol p pre ul".split()}
BLOCKS = PROSE | frozenset(
    """address article aside button caption center details dialog div fieldset figcaption footer
    form header hgroup main menu nav section summary table tbody td tfoot th thead tr""".split()
)
LINE_BREAKS = frozenset("body br hr html".split())
# Maps each element to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "p": BLOCKS - {"button"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
_SKIPPED_TAGS = (
    "script|style|title|textarea|select|noscript|template|svg|iframe|object|video|audio"
)
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | (?P<unseen>{_SKIPPED_TAGS})(?=[\s>]){_ATTRIBUTES}(?<!/)>.*?(?:</(?P=unseen)\s*>|\Z)
            | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
            | [!?/][^>]*+>? )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_NAME_ATTRIBUTE = re.compile(
    r"""(?<![\w-])(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""",
    re.IGNORECASE,
)
_HIDDEN = re.compile(r"""[\s"']hidden(?![\w-])|display\s*:\s*none""", re.IGNORECASE)
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{20,};?")


@dataclass(eq=False, slots=True)
class Node:
    """An element or text node. ``names`` holds an element's class, id and role values."""

    tag: str
    names: str = ""
    children: list["Node"] = field(default_factory=list)
    text: str = ""
    link_chars: int = 0


def parse_page(source: str) -> Node:
    """Parse HTML into a tree. Malformed markup is repaired much as in a browser and never raises."""
    root = Node("")
    stack, open_tags = [root], Counter()
    text_parts, link_chars, in_link, position = [], 0, False, 0

    def flush_text() -> None:
        nonlocal link_chars
        if text := " ".join("".join(text_parts).split()):
            stack[-1].children.append(
                Node(TEXT, text=text, link_chars=min(link_chars, len(text)))
            )
        text_parts.clear()
        link_chars = 0

    def close_innermost() -> str:
        open_tags[stack[-1].tag] -= 1
        return stack.pop().tag

    for match in _MARKUP.finditer(source):
        if match.start() > position:
            text_parts.append(_decode_entities(source[position : match.start()]))
            link_chars += len(text_parts[-1].strip()) if in_link else 0
        position = match.end()
        _, closing, tag, attributes = match.groups("")
        tag = tag.lower()
        if tag == "a":
            in_link = not closing and "href" in attributes.lower()
        if text_parts and (tag in BLOCKS or tag in LINE_BREAKS):
            flush_text()
        if tag not in BLOCKS:
            continue
        if closing:
            in_link = False
            while open_tags[tag] and close_innermost() != tag:
                pass
        else:
            while tag in _IMPLICITLY_CLOSED_BY.get(stack[-1].tag, ()):
                close_innermost()
            stack[-1].children.append(
                Node(tag, _extract_names(attributes) if attributes else "")
            )
            stack.append(stack[-1].children[-1])
            open_tags[tag] += 1
    text_parts.append(_decode_entities(source[position:]))
    flush_text()
    return root


def _decode_entities(text: str) -> str:
    return html.unescape(_OVERLONG_CHAR_REF.sub("�", text)) if "&" in text else text


def _extract_names(attributes: str) -> str:
    names = [value.strip("\"'") for value in _NAME_ATTRIBUTE.findall(attributes)]
    return " ".join(
        [*names, "invisible"] if _HIDDEN.search(attributes) else names
    ).strip()
