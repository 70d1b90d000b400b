"""Wrapper induction: union-free regular expressions for a site's pages (Crescenzi et al., 2001).

A wrapper is initialized from one page and generalized by aligning it with each further page. A
text mismatch creates a text slot. On a tag mismatch, the unmatched term is merged into a repeated
group if it resembles its neighbour, and becomes an optional group otherwise.

Unclosed tags can cause arbitrarily deep nesting, so all tree traversals are iterative.
"""

import json
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Generator, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import groupby
from zlib import crc32

from metricmill.llm.html_tree import PROSE, TEXT, Node

GROUP = "()"
# Wildcard used in a key for a class or id that is page-specific rather than site-wide.
ANY_NAME = "*"
MAX_LINK_SHARE = 0.5


@dataclass(eq=False, slots=True)
class Term:
    """An element, text or group in a wrapper, with statistics over the ``pages`` that contain it.

    A text is either a ``constant``, identified by its checksum, or a slot. ``nodes`` are the source
    nodes from the page the term was built from, and are not serialized.

    Three fields summarize the subtree: ``content`` is its hash, ``agreeing`` is the minimum number
    of pages that agree on any of its texts, and ``only_links`` is true if none of them is prose.
    """

    key: str
    children: list["Term"]
    constant: int | None = None
    chars: int = 0
    link_chars: int = 0
    pages: int = 1
    optional: bool = False
    repeated: bool = False
    nodes: list[Node] = field(default_factory=list)
    content: int = field(init=False)
    agreeing: int = field(init=False)
    only_links: bool = field(init=False)

    def __post_init__(self) -> None:
        self.sum_up()

    def sum_up(self) -> None:
        if self.children:
            self.content = hash((self.key, *[child.content for child in self.children]))
            self.agreeing = min([child.agreeing for child in self.children])
            self.only_links = all([child.only_links for child in self.children])
        else:
            self.content = hash((self.key, self.constant))
            self.agreeing = 0 if self.constant is None else self.pages
            self.only_links = (
                self.key != TEXT or self.link_chars > MAX_LINK_SHARE * self.chars
            )

    def __str__(self) -> str:
        rendered: dict[Term, str] = {}
        for term in reversed(_flatten_terms(self)):
            inner = " ".join(map(rendered.pop, term.children))
            text = "SLOT" if term.constant is None else "TEXT"
            body = {TEXT: text, GROUP: f"({inner})"}.get(
                term.key, f"{term.key}[{inner}]"
            )
            rendered[term] = (
                body + ("", "+", "?", "*")[2 * term.optional + term.repeated]
            )
        return rendered[self]


def build_page_wrapper(page: Node) -> Term:
    """Build the wrapper for a single page, collapsing consecutive prose into repeated groups."""
    nodes = [page]
    for node in nodes:
        nodes += node.children
    terms: dict[Node, Term] = {}
    for node in reversed(nodes):
        terms[node] = _node_to_term(node, [*map(terms.pop, node.children)])
    return terms[page]


def _node_to_term(node: Node, children: list[Term]) -> Term:
    if node.tag == TEXT:
        checksum = crc32(node.text.encode())
        return Term(TEXT, [], checksum, len(node.text), node.link_chars, nodes=[node])
    if len(children) != 1 or children[0].key != TEXT:
        runs = [
            (is_prose, list(run))
            for is_prose, run in groupby(children, _is_running_prose)
        ]
        children = [
            t
            for is_prose, run in runs
            for t in (_as_repetition(run) if is_prose else run)
        ]
    # Strip digits from the name, since they only identify an instance (e.g. post-17).
    name = re.sub(r"\d+", "", node.names.split()[0]) if node.names else ""
    return Term(f"{node.tag}.{name}" if name else node.tag, children, nodes=[node])


def generalize(wrapper: Term, other: Term, *, same_pages: bool = False) -> Term:
    """Generalize ``wrapper`` in place to also match ``other``, which must not be reused.

    Set ``same_pages`` if the two are repetitions within the same pages rather than the same
    position on different pages.
    """
    stack = [_generalize_term(wrapper, other, same_pages)]
    while stack:
        if child_args := next(stack[-1], None):
            stack.append(_generalize_term(*child_args))
        else:
            stack.pop()
    return wrapper


def _generalize_term(wrapper: Term, other: Term, same_pages: bool) -> Iterator[tuple]:
    """Generalize one term, yielding the arguments for each child that must be generalized first."""
    if wrapper.constant != other.constant:
        both_constant = None not in (wrapper.constant, other.constant)
        combine = same_pages and both_constant and wrapper.pages == other.pages
        wrapper.constant = (
            crc32(other.constant.to_bytes(4), wrapper.constant) if combine else None
        )
    wrapper.pages = (
        max(wrapper.pages, other.pages) if same_pages else wrapper.pages + other.pages
    )
    wrapper.chars += other.chars
    wrapper.link_chars += other.link_chars
    wrapper.optional |= other.optional
    wrapper.repeated |= other.repeated
    wrapper.nodes += other.nodes
    if wrapper.children or other.children:
        wrapper.children = yield from _merge_children(wrapper, other, same_pages)
    wrapper.sum_up()


def named_keys(wrapper: Term) -> set[str]:
    """Return the keys that include a class or id in addition to the tag."""
    return {term.key for term in _flatten_terms(wrapper) if "." in term.key}


def strip_names(page: Term, keys: Collection[str]) -> Term:
    """Replace the class or id in ``keys`` with a wildcard, in place, so elements align by tag."""
    for term in reversed(_flatten_terms(page)) if keys else ():
        if term.key in keys:
            term.key = f"{term.key.partition('.')[0]}.{ANY_NAME}"
        term.sum_up()
    return page


def match(wrapper: Term, page: Term) -> Iterator[tuple[Node, Term]]:
    """Yield each page node with its matching wrapper term, falling back to the page's own term."""
    stack = [(wrapper, page)]
    while stack:
        wrapper_term, page_term = stack.pop()
        # A text only matches the constant at its position if their checksums are equal.
        term = (
            wrapper_term
            if wrapper_term.constant in (None, page_term.constant)
            else page_term
        )
        yield from ((node, term) for node in page_term.nodes)
        if page_term.children:
            members = _group_members(wrapper_term)
            for wrapper_child, child in _align_children(wrapper_term, page_term):
                if child:
                    stack.append(
                        (wrapper_child or members.get(_kind(child), child), child)
                    )


def dumps(wrapper: Term) -> str:
    def serialize_term(term: Term) -> list:
        counts = (
            term.chars,
            term.link_chars,
            term.pages,
            int(term.optional),
            int(term.repeated),
        )
        return [term.key, len(term.children), term.constant, *counts]

    return json.dumps(
        [*map(serialize_term, _flatten_terms(wrapper))], separators=(",", ":")
    )


def loads(serialized: str) -> Term:
    terms: list[Term] = []
    offset = 0
    for key, num_children, *rest in reversed(json.loads(serialized)):
        terms.append(Term(key, terms[offset : offset + num_children][::-1], *rest))
        offset += num_children
    return terms[-1]


def _flatten_terms(wrapper: Term) -> list[Term]:
    """Return all terms in breadth-first order."""
    terms = [wrapper]
    for term in terms:
        terms += term.children
    return terms


def _group_members(parent: Term) -> dict[tuple, Term]:
    groups = [term for term in reversed(parent.children) if term.key == GROUP]
    return {_kind(term): term for group in groups for term in group.children}


def _is_running_prose(term: Term) -> bool:
    return term.key in PROSE and term.key != "h1"


def _merge_children(
    wrapper: Term, other: Term, same_pages: bool
) -> Generator[tuple, None, list[Term]]:
    """Return the merged children of both terms, yielding as :func:`_generalize_term` does."""
    merged: list[Term] = []
    prev_unmatched = False
    for wrapper_child, other_child in _align_children(wrapper, other):
        unmatched = not (wrapper_child and other_child)
        term = wrapper_child or other_child
        if not unmatched:
            yield wrapper_child, other_child, same_pages
        term.optional |= unmatched
        if (
            merged
            and (unmatched or prev_unmatched)
            and _is_repetition(merged[-1], term)
        ):
            optional = merged[-1].optional and term.optional
            yield merged[-1], term, True
            merged[-1].optional, merged[-1].repeated = optional, True
        else:
            merged.append(term)
        prev_unmatched = unmatched
    return merged


def _is_repetition(term: Term, next_term: Term) -> bool:
    """Check that adjacent terms share a structure and neither is known to be template content."""
    return (
        _outline(term) == _outline(next_term)
        and max(term.agreeing, next_term.agreeing) < 2
    )


def _kind(term: Term) -> tuple:
    return term.key, term.only_links


def _outline(term: Term) -> tuple:
    return _kind(term), *dict.fromkeys(map(_kind, term.children))


def _align_children(
    wrapper: Term, other: Term
) -> Iterator[tuple[Term | None, Term | None]]:
    """Align the children of two terms by content, then by structure, then by kind."""
    left, right = wrapper.children, other.children
    if len(left) == len(right) == 1 and _kind(left[0]) == _kind(right[0]):
        return zip(left, right, strict=True)
    if wrapper.key == GROUP:
        by_kind = {_kind(term): term for term in right}
        pairs = [(term, by_kind.pop(_kind(term), None)) for term in left]
        matched = {term for _, term in pairs}
        return iter(pairs + [(None, term) for term in right if term not in matched])
    keys = [term.key for term in left]
    non_wildcard_keys = {key for key in keys if not key.endswith(ANY_NAME)}
    if keys == [term.key for term in right] and len(non_wildcard_keys) == len(keys):
        return zip(left, right, strict=True)
    counts = Counter(map(_content, left)) | Counter(map(_content, right))

    def anchor_key(term: Term) -> int | Term:
        """Return a key that matches unique constant texts first, so slots cannot displace them."""
        return term.content if term.agreeing and counts[term.content] == 1 else term

    return _align(left, right, [anchor_key, _content, _outline, _kind])


def _content(term: Term) -> int:
    return term.content


def _align(
    left: Sequence[Term], right: Sequence[Term], key_fns: list
) -> Iterator[tuple]:
    if not (left and right and key_fns):
        yield from ((term, None) for term in left)
        yield from ((None, term) for term in right)
        return
    next_left = next_right = 0
    for i, j in _common_subsequence_indices(
        [*map(key_fns[0], left)], [*map(key_fns[0], right)]
    ):
        yield from _align(left[next_left:i], right[next_right:j], key_fns[1:])
        yield left[i], right[j]
        next_left, next_right = i + 1, j + 1
    yield from _align(left[next_left:], right[next_right:], key_fns[1:])


def _common_subsequence_indices(left: list, right: list) -> Iterator[tuple[int, int]]:
    """Yield the index pairs of a common subsequence, in one greedy pass to keep long pages cheap.

    On a mismatch, advance the side with the cheaper skip. Skipping a side's excess length is free.
    """
    left_distance = _make_distance_lookup(left)
    right_distance = _make_distance_lookup(right)
    i = j = 0
    while i < len(left) and j < len(right):
        if left[i] == right[j]:
            yield i, j
            i, j = i + 1, j + 1
            continue
        left_skip = left_distance(right[j], i)
        right_skip = right_distance(left[i], j)
        if left_skip is None or right_skip is None:
            i = i + (right_skip is None)
            j = j + (left_skip is None)
        elif len(left) - i - left_skip >= len(right) - j - right_skip:
            i += left_skip
        else:
            j += right_skip


def _make_distance_lookup(values: list) -> Callable[[object, int], int | None]:
    """Build a lookup for the distance from an index to a value's next occurrence, if any."""
    indices_by_value = defaultdict(list)
    for index, value in enumerate(values):
        indices_by_value[value].append(index)

    def distance_to_next(value: object, start: int) -> int | None:
        hits = indices_by_value.get(value)
        return (
            hits[bisect_left(hits, start)] - start
            if hits and hits[-1] >= start
            else None
        )

    return distance_to_next


def _as_repetition(terms: list[Term]) -> list[Term]:
    """Collapse terms into ``(a? b? ...)+``, which has one member per kind and matches any order."""
    members: dict[tuple, Term] = {}
    for term in terms:
        if (member := members.setdefault(_kind(term), term)) is not term:
            generalize(member, term, same_pages=True)
    if len(members) == 1 and terms[0].key == TEXT:
        terms[0].repeated = len(terms) > 1
        return terms[:1]
    for member in members.values():
        member.optional, member.repeated = len(members) > 1, False
    pages = max(term.pages for term in terms)
    return [Term(GROUP, list(members.values()), pages=pages, repeated=True)]
