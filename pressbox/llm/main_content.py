"""Identify the text slots in a host's wrapper that contain the main article.

Excludes elements marked up as boilerplate, slots with high link density, template literals (text
that is constant across different pages) and comment threads that follow the body text. The article
is the innermost region of the wrapper that contains most of the remaining text, plus its headline
and everything in between. The search stops descending at a landmark element, or at a container
that has its own paragraphs below the headline.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import dropwhile
from string import digits
from typing import NamedTuple

from pressbox.llm.markup import CLOSE, TEXT
from pressbox.llm.wrappers import Node

_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
# Words in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies "
    "copyright disclaimer disqus footer gdpr hidden login masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies reply respond share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_CONTAINER_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)
_BODY_TEXT_TAGS = frozenset("blockquote dl figure ol p pre section tfoot ul".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_LANDMARK_TAGS = frozenset(["article", "main"])

_MAX_LINK_DENSITY = 0.5
_MAIN_SHARE, _MARKED_SHARE = 0.7, 0.25
_MIN_PAGES_FOR_LITERALS = 3
_MAX_SIGNATURE_CHARS = 48

# Minimum nesting levels above and below an element before it can be unwrapped.
_OUTER_LEVELS, _INNER_LEVELS = 48, 16


class TextStats(NamedTuple):
    """Statistics for one text position across same-shape pages, or for one slot across a shard.

    `texts` is the (min, max) hash of the text, and `longest_texts` is the (min, max) hash of each
    page's longest text. A shard's constant slots also have `cohorts`: the (id, size) of each group
    of pages that contain the text in the same slots. This avoids double-counting pages where the
    text appears more than once.
    """

    shape: int
    place: int
    pages: int
    chars: int
    link_chars: int
    texts: tuple[int, int]
    longest_texts: tuple[int, int]
    cohorts: Sequence[tuple[int, int]] = ()


def aggregate_slot_stats(slots: list[Node], shard: int) -> list[TextStats]:
    """Aggregate each slot's evidence into one record without affecting article detection."""

    def merge_ranges(ranges: Sequence[tuple[int, int]]) -> tuple[int, int]:
        return min(low for low, _ in ranges), max(high for _, high in ranges)

    stats, cohorts = [], _merge_cohorts(slots)
    for index, slot in enumerate(slots):
        _, _, *counts, texts, longest_texts, _ = zip(*slot.evidence, strict=True)
        hash_ranges = merge_ranges(texts), merge_ranges(longest_texts)
        stats.append(
            TextStats(shard, index, *map(sum, counts), *hash_ranges, cohorts[index])
        )
    return stats


def find_article_slots(wrapper: list[Node], n_pages: int) -> list[Node]:
    """Return the article's text slots from a wrapper inferred from `n_pages` pages."""
    page = Node("html", wrapper)
    _unwrap_page_form(page)
    _hoist_headline(page)
    root = _remove_boilerplate(
        page, _find_template_literals(page, n_pages), in_article=False
    )
    if root is None:
        return []
    _drop_threads(root)
    region = _find_main_region(root)
    headline = _find_preceding_headline(root, region)
    intro_nodes = dropwhile(
        lambda node: node is not headline, _nodes_before(root, region)
    )
    return [*(node for node in intro_nodes if node.is_text), *_iter_slots(region)]


def limit_nesting_depth(tokens: list[str]) -> list[str]:
    """Unwrap generic elements in the middle levels of very deep nesting, e.g. from unclosed tags.

    Wrapper alignment is recursive, so the depth must be bounded. All text is preserved, as is the
    outermost element marking its content as boilerplate, a landmark or a headline, at any depth.
    """
    if len(tokens) <= 2 * (_OUTER_LEVELS + _INNER_LEVELS):
        return tokens
    roles = _get_unwrappable_roles(tokens)
    result = []
    stack = [(True, frozenset([None]))]
    for index, token in enumerate(tokens):
        should_keep, seen_roles = (
            stack.pop() if token == CLOSE else (True, stack[-1][1])
        )
        if index in roles:
            should_keep = roles[index] not in seen_roles
            seen_roles = seen_roles | {roles[index]}
        if token not in (CLOSE, TEXT):
            stack.append((should_keep, seen_roles))
        if should_keep:
            result.append(token)
    return result


def _get_unwrappable_roles(tokens: list[str]) -> dict[int, str | None]:
    """Map the opening token index of each unwrappable element to its content role."""
    roles = {}
    starts = []
    heights = [0]
    tag_sets = [set()]
    for index, token in enumerate(tokens):
        if token == CLOSE:
            start = starts.pop()
            height = heights.pop()
            subtree_tags = tag_sets.pop()
            subtree_tags.add(tag := _tag(node := Node(tokens[start])))
            if tag in _CONTAINER_TAGS and {"h1", "p"} <= subtree_tags:
                subtree_tags.add("main")
            if len(starts) >= _OUTER_LEVELS and height >= _INNER_LEVELS:
                roles[start] = _role(node, holds_article="main" in subtree_tags)
            heights[-1] = max(heights[-1], height + 1)
            tag_sets[-1] |= subtree_tags
        elif token != TEXT:
            starts.append(index)
            heights.append(0)
            tag_sets.append(set())
    return roles


def _role(node: Node, holds_article: bool) -> str | None:
    if _is_boilerplate(
        Node(node.label, [Node("main")] * holds_article), in_article=True
    ):
        return "form" if _tag(node) == "form" else "furniture"
    if _is_header(node):
        return "header"
    return _tag(node) if _tag(node) in _LANDMARK_TAGS | {"h1"} else None


def _tag(node: Node) -> str:
    return (node.label or "").partition(".")[0]


def _iter_slots(node: Node) -> Iterator[Node]:
    return (inner for inner in node.walk() if inner.is_text)


def _count_non_link_chars(node: Node) -> int:
    return sum(
        stat.chars - stat.link_chars
        for slot in _iter_slots(node)
        for stat in slot.evidence
    )


def _nodes_before(root: Node, node: Node) -> list[Node]:
    nodes = list(root.walk())
    return nodes[: next(index for index, other in enumerate(nodes) if other is node)]


def _find_preceding_headline(root: Node, region: Node) -> Node | None:
    """Return the last `h1` before the region, falling back to a heading immediately before it.

    Returns None if the region contains its own `h1`.
    """
    if any(_tag(node) == "h1" for node in region.walk()):
        return None
    preceding = _nodes_before(root, region)
    headings = [node for node in preceding if _tag(node) in _HEADING_TAGS]
    if h1_nodes := [node for node in headings if _tag(node) == "h1"]:
        return h1_nodes[-1]
    last_slot = next((node for node in reversed(preceding) if node.is_text), None)
    return next(
        (node for node in headings if any(s is last_slot for s in _iter_slots(node))),
        None,
    )


def _unwrap_page_form(page: Node) -> None:
    """Relabel a form as a `div` if it wraps all headings and most of the text.

    Such a form is a page layout container rather than an input form.
    """

    def count_headings(node: Node) -> int:
        return sum(_tag(inner) in _HEADING_TAGS for inner in node.walk())

    for form in (node for node in page.walk() if _tag(node) == "form"):
        has_long_text = not all(map(_is_short, _iter_slots(form)))
        if has_long_text and 0 < count_headings(form) == count_headings(page):
            form.label = (
                "div"
                if _count_non_link_chars(form)
                >= _MAIN_SHARE * _count_non_link_chars(page)
                else form.label
            )


def _hoist_headline(page: Node) -> None:
    """Replace the header around the page's last `h1` with that `h1`, if it is the article title.

    Only applies to headers outside any landmark. The `h1` counts as the title if it varies across
    pages, or if the header is nested and has no link-heavy slots.
    """
    headline = next(
        (node for node in reversed(list(page.walk())) if _tag(node) == "h1"), None
    )
    parent = page
    while headline and parent is not headline and _tag(parent) not in _LANDMARK_TAGS:
        node = next(
            c for c in parent.children if any(inner is headline for inner in c.walk())
        )
        if _is_header(node):
            varies = not all(map(_is_constant, _iter_slots(headline)))
            if varies or (
                parent is not page
                and not any(map(_has_high_link_density, _iter_slots(node)))
            ):
                node.label, node.children = "h1", headline.children
            return
        parent = node


def _is_header(node: Node) -> bool:
    tag, *words = (node.label or "").split(".")
    return tag == "header" or words in (["header"], ["header", "site"])


def _is_boilerplate(node: Node, in_article: bool) -> bool:
    """Return whether the node's tag, class, id or role marks it as boilerplate.

    Keywords are ignored if the node contains the article, e.g. `<div class="with-sidebar">`.
    """
    tag, *words = (node.label or "").split(".")
    if not in_article and _is_header(node):
        return True
    if tag in _BOILERPLATE_TAGS and tag != "form":
        return True
    has_hint = tag == "form" or any(
        word.rstrip(digits) in _BOILERPLATE_WORDS for word in words
    )
    return has_hint and not any(_contains_article(inner) for inner in node.walk())


def _contains_article(node: Node) -> bool:
    tags = (
        {_tag(inner) for inner in node.walk()}
        if _tag(node) in _CONTAINER_TAGS
        else set()
    )
    return _tag(node) == "main" or {"h1", "p"} <= tags


def _has_landmark(node: Node) -> bool:
    return not _LANDMARK_TAGS.isdisjoint(map(_tag, node.walk()))


def _is_constant(slot: Node) -> bool:
    return len({text_hash for stat in slot.evidence for text_hash in stat.texts}) == 1


def _get_cohort_page_counts(stats: list[TextStats]) -> dict[int, int]:
    return dict(
        cohort
        for stat in stats
        for cohort in stat.cohorts or [(stat.shape, stat.pages)]
    )


def _merge_cohorts(slots: list[Node]) -> list[list[tuple[int, int]]]:
    """Return each slot's cohorts, merging those whose text appears in the same constant slots."""
    indices_by_text_cohort = defaultdict(list)
    for index, slot in enumerate(slots):
        if _is_constant(slot):
            for cohort in _get_cohort_page_counts(slot.evidence).items():
                indices_by_text_cohort[slot.evidence[0].texts[0], cohort].append(index)
    cohorts_by_indices = defaultdict(dict)
    for (_, (cohort, n_pages)), indices in indices_by_text_cohort.items():
        cohorts_by_indices[tuple(indices)][cohort] = n_pages
    merged = [[] for _ in slots]
    for indices, cohorts in cohorts_by_indices.items():
        for index in indices:
            merged[index].append((min(cohorts), sum(cohorts.values())))
    return merged


def _find_template_literals(page: Node, n_pages: int) -> set[int]:
    """Return the hashes of static template text, whose position may differ from page to page.

    Text is not a literal if it appears only in duplicates of one article or on too few pages.
    """
    stats_by_hash = defaultdict(list)
    for slot in filter(_is_constant, _iter_slots(page)):
        stats_by_hash[slot.evidence[0].texts[0]] += slot.evidence

    def is_literal(stats: list[TextStats]) -> bool:
        n_matching_pages = sum(_get_cohort_page_counts(stats).values())
        pages_vary = (
            len({text_hash for stat in stats for text_hash in stat.longest_texts}) > 1
        )
        return pages_vary and n_matching_pages >= max(
            _MIN_PAGES_FOR_LITERALS, n_pages / 2
        )

    return {
        text_hash for text_hash, stats in stats_by_hash.items() if is_literal(stats)
    }


def _is_literal(slot: Node, literals: set[int]) -> bool:
    return slot.evidence[0].texts[0] in literals and _is_constant(slot)


def _has_high_link_density(slot: Node) -> bool:
    return _count_non_link_chars(slot) < (1 - _MAX_LINK_DENSITY) * sum(
        stat.chars for stat in slot.evidence
    )


def _remove_boilerplate(
    node: Node, literals: set[int], in_article: bool
) -> Node | None:
    """Return the subtree without boilerplate, or None if nothing remains.

    Inside a landmark, the headline and plain paragraphs are only removed along with an enclosing
    element, such as a `div` that contains nothing but template literals.
    """
    if node.is_text:
        return (
            None
            if _is_literal(node, literals) or _has_high_link_density(node)
            else node
        )
    if _is_boilerplate(node, in_article):
        return None
    if _tag(node) == "div" and all(
        _is_literal(slot, literals) for slot in _iter_slots(node)
    ):
        return None
    if in_article and (_tag(node) == "h1" or node.label == "p"):
        return node
    in_article |= _tag(node) in _LANDMARK_TAGS
    pruned = (
        _remove_boilerplate(child, literals, in_article) for child in node.children
    )
    children = [child for child in pruned if child]
    return (
        Node(node.label, children, is_optional=node.is_optional) if children else None
    )


def _is_short(slot: Node) -> bool:
    return (
        sum(stat.chars - _MAX_SIGNATURE_CHARS * stat.pages for stat in slot.evidence)
        <= 0
    )


def _is_post(node: Node) -> bool:
    """Return whether the node looks like a user post: a container with a byline and a message.

    An article section has a heading instead of a byline, so nodes with headings are excluded.
    """
    slots = list(_iter_slots(node))
    is_container_item = _tag(node) == "li" and _tag(node.children[0]) in (
        "div",
        "article",
    )
    is_container = is_container_item or _tag(node) in ("div", "article")
    has_byline = len(slots) > 1 and _is_short(slots[0])
    return (
        is_container and has_byline and _HEADING_TAGS.isdisjoint(map(_tag, node.walk()))
    )


def _is_thread(node: Node) -> bool:
    """Return whether the node consists solely of multiple posts, optionally under a heading."""
    items = [
        child for child in node.children if _tag(child) not in _HEADING_TAGS - {"h1"}
    ]
    posts = [
        post
        for item in items
        for post in (item.children if item.is_repeated else [item])
    ]
    has_multiple_posts = len(posts) > 1 or any(
        item.is_repeated for item in [node, *items]
    )
    return bool(posts) and has_multiple_posts and all(map(_is_post, posts))


def _drop_threads(node: Node, follows_text: bool = False) -> None:
    """Remove comment threads that follow body text, in place.

    A thread with no long text before it is treated as the page's main content and kept.
    """
    retained_children = []
    for child in node.children:
        if not (follows_text and _is_thread(child)):
            _drop_threads(child, follows_text)
            follows_text = follows_text or not all(map(_is_short, _iter_slots(child)))
            retained_children.append(child)
        elif retained_children and _tag(retained_children[-1]) in _HEADING_TAGS - {
            "h1"
        }:
            retained_children.pop()
    node.children = retained_children


def _find_main_region(root: Node) -> Node:
    region = root
    while (child := _find_main_child(region)) and not _is_whole_article(
        root, region, child
    ):
        region = child
    return region


def _is_whole_article(root: Node, region: Node, child: Node) -> bool:
    """Return whether descending from `region` into `child` would lose article text."""
    tags = set(map(_tag, child.walk()))
    if _tag(region) == "article" or (_tag(region) == "main" and "article" not in tags):
        return True
    blocks = [
        node
        for node in _iter_child_elements(region)
        if node is child or _is_body_text(node)
    ]
    if len(blocks) == 1:
        return False
    if "h1" in tags:
        return not _has_landmark(child) and _count_non_link_chars(
            child
        ) < _MAIN_SHARE * sum(map(_count_non_link_chars, blocks))
    return "main" not in tags and any(
        _find_preceding_headline(root, block) for block in (blocks[0], child)
    )


def _iter_child_elements(node: Node) -> Iterator[Node]:
    """Yield the node's children, flattening repeated groups."""
    for child in node.children:
        yield from _iter_child_elements(child) if child.is_repeated else [child]


def _is_body_text(node: Node) -> bool:
    return _tag(node) in _BODY_TEXT_TAGS or node.is_text


def _find_main_child(region: Node) -> Node | None:
    """Return the non-optional child container that holds most of the text, if any.

    A lower threshold applies to a container whose markup identifies it as the article.
    """
    containers = [
        c for c in region.children if _tag(c) in _CONTAINER_TAGS and not c.is_optional
    ]
    for predicate, min_share in [
        (lambda node: _has_landmark(node) and _contains_article(node), 0),
        (_contains_article, _MARKED_SHARE),
        (_has_landmark, _MARKED_SHARE),
    ]:
        matches = list(filter(predicate, containers))
        is_unique = len(matches) == 1 == sum(map(predicate, region.children))
        if is_unique and _count_non_link_chars(
            matches[0]
        ) >= min_share * _count_non_link_chars(region):
            return matches[0]
    return next(
        (
            c
            for c in containers
            if _count_non_link_chars(c) >= _MAIN_SHARE * _count_non_link_chars(region)
        ),
        None,
    )
