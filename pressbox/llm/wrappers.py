"""Infer a *wrapper*: a union-free regular expression matching the token streams of a set of pages.

Based on Crescenzi, Mecca and Merialdo, "RoadRunner: Towards Automatic Data Extraction from Large
Web Sites", 2001. The first page is the initial wrapper, and each subsequent page is aligned with
it. On a text mismatch, a literal becomes a slot. On a tag mismatch, a segment that repeats on
either side becomes a repeated group, and an unmatched segment becomes optional.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import groupby
from operator import ne

from pressbox.llm.markup import CLOSE, TEXT

# Maximum number of consecutive element types in a repeat pattern.
_MAX_PATTERN_LENGTH = 4
# Sentinel tokens that never occur in a page. The first opens a repeated group, and the second
# follows an optional node.
_REPEATED, _OPTIONAL = "+", "?"


@dataclass
class Node:
    """A text node, an element with children, or a repeated group of children if `label` is None.

    A text node accumulates evidence from every page position that was aligned with it.
    """

    label: str | None
    children: list[Node] = field(default_factory=list)
    evidence: list = field(default_factory=list)
    is_optional: bool = False

    @property
    def is_text(self) -> bool:
        return self.label == TEXT

    @property
    def is_repeated(self) -> bool:
        return self.label is None

    def walk(self) -> Iterator[Node]:
        yield self
        for child in self.children:
            yield from child.walk()


def from_tokens(tokens: Iterable[str], evidence: Iterable) -> list[Node]:
    """Build a wrapper matching exactly this token stream. `evidence` has one item per text node."""
    stack, evidence_iter = [[]], iter(evidence)
    for token in tokens:
        if token == CLOSE:
            stack.pop()
        elif token == TEXT:
            stack[-1].append(Node(TEXT, evidence=[next(evidence_iter)]))
        elif token == _OPTIONAL:
            stack[-1][-1].is_optional = True
        else:
            stack[-1].append(element := Node(None if token == _REPEATED else token))
            stack.append(element.children)
    return stack[0]


def to_tokens(nodes: Iterable[Node]) -> Iterator[str]:
    """Serialize a wrapper to a token stream that `from_tokens` can parse."""
    for node in nodes:
        yield _REPEATED if node.is_repeated else node.label
        if not node.is_text:
            yield from to_tokens(node.children)
            yield CLOSE
        if node.is_optional:
            yield _OPTIONAL


def align(left: list[Node], right: list[Node]) -> list[Node]:
    """Merge two wrappers into one matching whatever either does. Reuses and mutates their nodes."""
    labels = [node.label for node in left]
    is_unambiguous = len(set(labels)) == len(labels) and None not in labels
    if is_unambiguous and labels == [node.label for node in right]:
        return [
            _merge_evidence(target, source)
            for target, source in zip(left, right, strict=True)
        ]

    left_runs = _group_into_runs(left)
    right_runs = _group_into_runs(right)
    patterns = _find_repeat_patterns(left_runs) | _find_repeat_patterns(right_runs)
    left_segments = _group_into_segments(left_runs, patterns)
    right_segments = _group_into_segments(right_runs, patterns)
    return _align_segments(left_segments, right_segments)


def to_expression(nodes: Sequence[Node]) -> str:
    """Render a wrapper as a string, such as `<ul>(<li>#</li>)+</ul>(<p>#</p>)?`."""

    def render_node(node: Node) -> str:
        inner = to_expression(node.children)
        if node.is_repeated:
            return f"({inner}){'*' if node.is_optional else '+'}"
        text = TEXT if node.is_text else f"<{node.label}>{inner}</{node.label}>"
        return f"({text})?" if node.is_optional else text

    return "".join(map(render_node, nodes))


@dataclass
class _Segment:
    """Adjacent nodes that form one or more repetitions of the pattern identified by `key`."""

    key: tuple[Hashable, ...]
    repetitions: list[list[Node]]
    is_repeated: bool

    def nodes(self) -> list[Node]:
        return [node for repetition in self.repetitions for node in repetition]


def _merge_evidence(target: Node, source: Node) -> Node:
    target.children = align(target.children, source.children)
    target.evidence += source.evidence
    target.is_optional |= source.is_optional
    return target


def _repeat_key(node: Node) -> tuple[Hashable, ...]:
    """Return the key used to detect repeats: the node's label, or the labels inside its group."""
    if not node.is_repeated:
        return (node.label,)
    return tuple(
        label for key, _ in groupby(node.children, _repeat_key) for label in key
    )


def _leading_tokens(node: Node) -> tuple[Hashable, ...]:
    """Return the first two tokens of a node."""
    if node.is_repeated:
        return _leading_tokens(node.children[0])
    return (node.label, *(_leading_tokens(child)[0] for child in node.children[:1]))


def _group_into_runs(
    nodes: list[Node], key_fn: Callable[[Node], tuple] = _repeat_key
) -> list[_Segment]:
    runs = [(key, list(members)) for key, members in groupby(nodes, key_fn)]
    return [
        _Segment(
            key, [[node] for node in members], any(node.is_repeated for node in members)
        )
        for key, members in runs
    ]


def _label_sequence(runs: Sequence[_Segment]) -> tuple[Hashable, ...]:
    return tuple(label for run in runs for label in run.key)


def _find_repeat_patterns(runs: list[_Segment]) -> set[tuple[Hashable, ...]]:
    """Find sequences of distinct labels that form a repeated group or occur twice in a row."""
    patterns = {run.key for run in runs if len(run.key) > 1}
    for size in range(2, _MAX_PATTERN_LENGTH + 1):
        for start in range(len(runs) - 2 * size + 1):
            candidate = _label_sequence(runs[start : start + size])
            following = _label_sequence(runs[start + size : start + 2 * size])
            if len(set(candidate)) == size and candidate == following:
                patterns.add(candidate)
    return patterns


def _group_into_segments(
    runs: list[_Segment], patterns: set[tuple[Hashable, ...]]
) -> list[_Segment]:
    """Group runs into segments, merging adjacent repetitions of the same pattern."""
    segments, start = [], 0
    while start < len(runs):
        sizes = (
            range(min(_MAX_PATTERN_LENGTH, len(runs) - start), 1, -1)
            if patterns
            else ()
        )
        size = next(
            (n for n in sizes if _is_repeat_pattern(runs[start : start + n], patterns)),
            1,
        )
        window, start = runs[start : start + size], start + size
        nodes = [node for run in window for node in run.nodes()]
        segment = (
            window[0]
            if size == 1
            else _Segment(_label_sequence(window), [nodes], False)
        )
        if segments and segments[-1].key == segment.key:
            segments[-1].repetitions += segment.repetitions
            segments[-1].is_repeated |= segment.is_repeated
        else:
            segments.append(segment)
    return segments


def _is_repeat_pattern(
    runs: list[_Segment], patterns: set[tuple[Hashable, ...]]
) -> bool:
    return all(len(run.key) == 1 for run in runs) and _label_sequence(runs) in patterns


def _pair_segments(
    left: list[_Segment], right: list[_Segment]
) -> Iterator[tuple[_Segment | None, _Segment | None]]:
    """Pair segments in order. On a mismatch, advance the side with the nearer matching key.

    Two unmatched segments are emitted in key order, so that independently inferred wrappers
    order them consistently.
    """
    left_keys = [segment.key for segment in left]
    right_keys = [segment.key for segment in right]
    i = j = 0
    while i < len(left) and j < len(right):
        left_skip = _distance_to_key(left_keys, i, right_keys[j])
        right_skip = _distance_to_key(right_keys, j, left_keys[i])
        both_unmatched = left_skip == right_skip == float("inf")
        if left_skip == 0:
            yield left[i], right[j]
            i, j = i + 1, j + 1
        elif (
            left_keys[i] < right_keys[j] if both_unmatched else left_skip <= right_skip
        ):
            yield left[i], None
            i += 1
        else:
            yield None, right[j]
            j += 1
    yield from ((segment, None) for segment in left[i:] + right[j:])


def _distance_to_key(keys: list, start: int, key: Hashable) -> float:
    try:
        return keys.index(key, start) - start
    except ValueError:
        return float("inf")


def _align_segments(
    left_segments: list[_Segment], right_segments: list[_Segment]
) -> list[Node]:
    nodes = []
    for left, right in _pair_segments(left_segments, right_segments):
        nodes += (
            _generalise_segments(left, right)
            if left and right
            else _make_optional(left or right)
        )
    return nodes


def _is_label_only_match(left: _Segment, right: _Segment) -> bool:
    """Check whether elements share a label but start differently and do not pair up one-to-one."""
    left_tokens, right_tokens = (
        list(map(_leading_tokens, side.nodes())) for side in (left, right)
    )
    is_one_to_one = (
        len(left_tokens) == len(right_tokens)
        and sum(map(ne, left_tokens, right_tokens)) <= 1
    )
    return (
        len(left.key) == 1
        and len({*left_tokens, *right_tokens}) > 1
        and (left.is_repeated or not is_one_to_one)
    )


def _generalise_segments(left: _Segment, right: _Segment) -> list[Node]:
    if _is_label_only_match(left, right):
        return _align_segments(
            _group_into_runs(left.nodes(), _leading_tokens),
            _group_into_runs(right.nodes(), _leading_tokens),
        )
    if (
        left.is_repeated
        or right.is_repeated
        or len(left.repetitions) != len(right.repetitions)
    ):
        is_optional = any(
            all(node.is_optional for node in side.nodes()) for side in (left, right)
        )
        return [_make_repeated(left.repetitions + right.repetitions, is_optional)]
    pairs = zip(left.repetitions, right.repetitions, strict=True)
    return [
        node
        for left_nodes, right_nodes in pairs
        for node in align(left_nodes, right_nodes)
    ]


def _make_optional(segment: _Segment) -> list[Node]:
    if len(segment.repetitions) > 1:
        return [_make_repeated(segment.repetitions, is_optional=True)]
    for node in segment.nodes():
        node.is_optional = True
    return segment.nodes()


def _make_repeated(repetitions: list[list[Node]], is_optional: bool) -> Node:
    bodies = [
        nodes[0].children if len(nodes) == 1 and nodes[0].is_repeated else nodes
        for nodes in repetitions
    ]
    return Node(None, reduce(align, bodies), is_optional=is_optional)
