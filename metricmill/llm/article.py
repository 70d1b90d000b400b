"""Extract a page's main article using the wrapper learned for its site.

The wrapper identifies template text and link-only slots, and gives the average text length per page
of the other slots. Markup heuristics cover what comparing pages cannot detect, such as a slot whose
text varies between pages but is an advert or a reader comment.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, takewhile

from metricmill.llm.html_tree import HEADINGS, PROSE, TEXT, Node
from metricmill.llm.wrappers import (
    MAX_LINK_SHARE,
    Term,
    strip_names,
    match,
    named_keys,
    build_page_wrapper,
)

# Text counts as template if it is identical on every page that has its position, and those pages
# reach both this count and this share of the site. Fewer could be repeat crawls of one article.
TEMPLATE_PAGES = 3
TEMPLATE_SHARE = 0.05
# An element is the article if at least this share of its prose is in its direct children.
OWN_PROSE_SHARE = 0.2
# Weight multiplier so that long comments or sidebars do not outscore the part with the headline.
HEADLINE_BOOST = 8

ARTICLE_TAGS = frozenset("article main".split())
ARTICLE_WORDS = frozenset("article entry post story".split())
# Tags and class, id or role keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside button dialog footer menu nav".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts breadcrumb breadcrumbs byline comment
    commentlist comments complementary consent contentinfo cookie cookies copyright discussion gdpr
    invisible modal newsletter notice pager pagination popup promo promotion recommended related
    replies reply respond responses share sharing social sponsor sponsored subscribe""".split()
)
# Page layout tags and keywords. These can also appear on article containers, e.g. has-sidebar.
LAYOUT_TAGS = frozenset("form header".split())
LAYOUT_WORDS = frozenset(
    """alert aside banner foot footer head header login masthead menu nav navbar navigation rail
    search side sidebar signup toolbar topbar widget widgets""".split()
)


@dataclass(eq=False, slots=True)
class _Part:
    """A subtree with boilerplate removed; ``weight`` measures its slot text in characters."""

    node: Node
    term: Term
    parts: list["_Part"]
    weight: float
    headline_weight: float = 0
    has_headline: bool = False
    has_article_tag: bool = False
    texts: int = 1


def extract_article_blocks(page: Node, wrapper: Term | None) -> list[str]:
    """Return the text blocks of the page's article in document order."""
    page_wrapper = build_page_wrapper(page)
    if wrapper:
        strip_names(page_wrapper, named_keys(page_wrapper) - named_keys(wrapper))
    content = _remove_boilerplate(
        page, dict(match(wrapper or page_wrapper, page_wrapper))
    )
    if (
        content
        and not content.weight
        and (content.has_headline or content.has_article_tag)
    ):
        # An article with no slots means the site's pages are duplicates; use the page's wrapper.
        content = _remove_boilerplate(page, dict(match(page_wrapper, page_wrapper)))
    return (
        [text for part in _find_article_parts(content) for text in _slot_texts(part)]
        if content
        else []
    )


def _remove_boilerplate(page: Node, terms: dict[Node, Term]) -> _Part | None:
    term_counts = Counter(terms.values())
    min_template_pages = max(TEMPLATE_PAGES, TEMPLATE_SHARE * terms[page].pages)
    part_by_node: dict[Node, _Part | None] = {}

    def build_part(node: Node, in_article: bool, in_heading: bool) -> _Part | None:
        term = terms[node]
        if node.tag == TEXT:
            # Keep text that has no links, and do not drop it for links in the term's other matches.
            max_link_chars = (
                MAX_LINK_SHARE * len(node.text) if term_counts[term] > 1 else 0
            )
            if term.only_links and node.link_chars > max_link_chars and not in_heading:
                return None
            is_template = term.constant is not None and term.pages >= min_template_pages
            avg_length = term.chars / term.pages / term_counts[term]
            return _Part(node, term, [], 0 if is_template else avg_length)

        words = _tokenize_names(node.names) if node.names else frozenset()
        parts = [
            part for child in node.children if (part := part_by_node.pop(child, None))
        ]
        if not parts:
            return None
        has_headline = node.tag == "h1" or any(part.has_headline for part in parts)
        has_article_tag = (
            any(part.has_article_tag for part in parts) or node.tag in ARTICLE_TAGS
        )
        text_count = sum(part.texts for part in parts)
        # A headline and a tagline alone do not count as an article.
        contains_article = has_headline and (has_article_tag or text_count > 3)
        if words & BOILERPLATE_WORDS and not contains_article:
            return None
        if node.tag in LAYOUT_TAGS or words & LAYOUT_WORDS:
            is_article_header = has_headline and (in_article or words & ARTICLE_WORDS)
            if not (has_article_tag or contains_article or is_article_header):
                return None
        weight = sum(part.weight for part in parts)
        h1_weight = (
            weight if node.tag == "h1" else sum(part.headline_weight for part in parts)
        )
        return _Part(
            node,
            term,
            parts,
            weight,
            h1_weight,
            has_headline,
            has_article_tag,
            text_count,
        )

    # Process children before parents, iteratively, because pages can be nested arbitrarily deep.
    queue = [(page, False, False)]
    for node, in_article, in_heading in queue:
        child_in_article = in_article or node.tag in ARTICLE_TAGS
        child_in_heading = in_heading or node.tag in HEADINGS and child_in_article
        queue += [
            (c, child_in_article, child_in_heading)
            for c in node.children
            if c.tag not in BOILERPLATE_TAGS
        ]
    for node, in_article, in_heading in reversed(queue):
        part_by_node[node] = build_part(node, in_article, in_heading)
    return part_by_node[page]


def _tokenize_names(names: str) -> frozenset[str]:
    return frozenset(word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", names))


def _find_article_parts(container: _Part | None) -> list[_Part]:
    """Walk down the tree and return only the parts that make up the article."""
    leading, trailing = [], []
    while container:
        before, container, after = _select_main_child(container)
        leading += before
        trailing += reversed(after)
    return leading + trailing[::-1]


def _select_main_child(
    container: _Part,
) -> tuple[list[_Part], _Part | None, list[_Part]]:
    """Return the leading article parts, the child to descend into (if any) and trailing parts."""
    parts = [part for part in container.parts if part.weight]
    if container.node.tag == "article" or not parts:
        return [container], None, []
    candidates = [part for part in parts if part.has_article_tag] or parts
    if candidates is parts:
        prose_weight = sum(
            part.weight for part in parts if part.node.tag in PROSE - HEADINGS
        )
        if prose_weight >= OWN_PROSE_SHARE * container.weight:
            return [container], None, []
        candidates = [part for part in parts if part.node.tag not in HEADINGS] or parts

    stories = [part for part in parts if _is_story(part)]
    boosted = stories or [
        after for before, after in pairwise(parts) if before.headline_weight
    ]
    best = max(
        candidates, key=lambda p: p.weight * (HEADLINE_BOOST if p in boosted else 1)
    )
    if best in stories:
        return [], best, []
    # The article starts at the preceding headline and spans repeats of the same container.
    indices = [i for i, part in enumerate(parts) if _is_continuation(best, part)]
    headline_indices = [
        i for i, part in enumerate(parts[: indices[0]]) if part.has_headline
    ]
    leading = parts[headline_indices[-1] : indices[0]] if headline_indices else []
    if len(indices) > 1:
        return leading + parts[indices[0] : indices[-1] + 1], None, []
    trailing = (
        takewhile(lambda p: p.node.tag in PROSE, parts[indices[0] + 1 :])
        if leading
        else []
    )
    return leading, best, list(trailing)


def _is_story(part: _Part) -> bool:
    """Return whether a part has a non-template headline and at least as much body text."""
    return 0 < 2 * part.headline_weight <= part.weight


def _is_continuation(best: _Part, part: _Part) -> bool:
    if part is best or part.node.tag == best.node.tag == "section":
        return True
    same_markup = (part.node.tag, part.node.names) == (best.node.tag, best.node.names)
    only_text = all(p.node.tag == TEXT for p in (*best.parts, *part.parts))
    return (
        same_markup
        and not best.has_article_tag
        and (only_text or bool(best.node.names))
    )


def _iter_leaves(part: _Part) -> Iterator[_Part]:
    stack = [part]
    while stack:
        current = stack.pop()
        if current.parts:
            stack += reversed(current.parts)
        else:
            yield current


def _slot_texts(part: _Part) -> Iterator[str]:
    return (leaf.node.text for leaf in _iter_leaves(part) if leaf.weight)
