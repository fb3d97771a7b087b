"""Wrapper induction: infer a union-free regular expression over a site's tags from its pages.

A wrapper is initialised from one page and generalised against each subsequent page (Crescenzi,
Mecca and Merialdo, "RoadRunner", 2001). Where the two token streams mismatch, differing texts become
a text *slot*, adjacent repeats become a *repeated* group, and anything else becomes *optional*.
Streams are balanced, so they are aligned level by level, as trees. No traversal recurses on page
depth, and the same alignment algorithm is used for sequences of any length.
"""

import json
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache, lru_cache, reduce
from itertools import islice
from operator import or_

import xxhash

from hearthline.llm.html_tree import TextBlock, tokenize_html

SLOT = "#text"
_MAX_REPEAT_LENGTH = 4
_MIN_SIMILARITY = 0.6
_LABEL_BITS = 1024


@dataclass(eq=False, slots=True)
class Node:
    """A wrapper tree node: an element, a text slot, or a group labelled by its members in parentheses.

    A slot tracks the number of ``pages`` that populate it and their character counts. ``constants``
    maps the checksum of each text common to all those pages to its non-link character count. In a
    single-page wrapper, ``blocks`` holds the indices of the slot's texts. ``kinds`` is a bitmask of
    the labels in the node's subtree.
    """

    label: str
    children: list["Node"] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    pages: int = 1
    chars: int = 0
    link_chars: int = 0
    constants: dict[int, int] = field(default_factory=dict)
    blocks: list[int] = field(default_factory=list)
    kinds: int = 0

    @property
    def is_group(self) -> bool:
        return self.label[0] == "("

    def members(self) -> list["Node"]:
        """Return the children, with groups recursively flattened."""
        return [
            m
            for node in self.children
            for m in (node.members() if node.is_group else [node])
        ]

    def walk(self) -> list["Node"]:
        """Return this node and its descendants in breadth-first order."""
        nodes = [self]
        for node in nodes:
            nodes.extend(node.children)
        return nodes

    def closed(self) -> "Node":
        """Compute ``kinds`` and return this node. Call once all children have been added."""
        label_mask = 0 if self.is_group else _label_bitmask(self.label)
        self.kinds = reduce(or_, [child.kinds for child in self.children], label_mask)
        return self

    def shape(self) -> int:
        """Return a structural hash that is equal for wrappers differing only in their counts."""
        structure = [
            (n.label, len(n.children), n.optional, n.repeated) for n in self.walk()
        ]
        return xxhash.xxh64_intdigest(repr(structure)) >> 1

    def expression(self) -> str:
        """Render the wrapper as a regular expression, such as ``<ul>(<li>#text</li>)+</ul>``."""
        parts, stack = [], [self]
        while stack:
            if isinstance(node := stack.pop(), str):
                parts.append(node)
                continue
            start, end = f"<{node.label}>", f"</{node.label}>"
            if node.is_group or node.label == SLOT:
                start, end = "" if node.is_group else SLOT, ""
            if quantifier := ("", "?", "+", "*")[node.optional + 2 * node.repeated]:
                start, end = f"({start}", f"{end}){quantifier}"
            stack += [end, *reversed(node.children), start]
        return "".join(parts)

    def pack(self) -> bytes:
        def serialize_node(node: Node) -> list:
            attrs = [
                node.optional,
                node.repeated,
                node.pages,
                node.chars,
                node.link_chars,
            ]
            return [
                node.label,
                len(node.children),
                *attrs,
                sorted(node.constants.items()),
            ]

        return zlib.compress(
            json.dumps(list(map(serialize_node, self.walk()))).encode(), 1
        )

    @staticmethod
    def unpack(packed: bytes) -> "Node":
        rows = json.loads(zlib.decompress(packed))
        nodes = [
            Node(label, [], *attrs, dict(constants))
            for label, _, *attrs, constants in rows
        ]
        descendants = iter(nodes[1:])
        for node, (_, n_children, *_) in zip(nodes, rows):
            node.children += islice(descendants, n_children)
        return [node.closed() for node in reversed(nodes)][-1]


def checksum(text: str) -> int:
    return zlib.crc32(text.encode())


def build_page_wrapper(html: str) -> tuple[Node, list[str]]:
    """Return a single page's wrapper, with repeats merged, and its texts in document order."""
    stack, texts = [Node("page")], []
    for token in tokenize_html(html):
        if isinstance(token, TextBlock):
            slot = Node(
                SLOT, chars=len(token.text), link_chars=token.link_chars
            ).closed()
            slot.constants[checksum(token.text)] = slot.chars - slot.link_chars
            slot.blocks.append(len(texts))
            _append_and_merge_repeats(stack[-1].children, slot)
            texts.append(token.text)
        elif token is not None:
            stack.append(Node(token))
        elif (element := stack.pop()).children:
            _append_and_merge_repeats(stack[-1].children, element.closed())
    return stack[0].closed(), texts


def generalise(wrapper: Node, other: Node, same_page: bool = False) -> Node:
    """Generalise ``wrapper`` to also match everything ``other`` matches. May mutate both."""
    pairs = [(wrapper, other)]
    for target, source in pairs:
        _merge_counts(target, source, same_page)
        target_nodes = target.children
        source_nodes = source.children
        if _labels(target_nodes) == _labels(source_nodes):
            pairs += zip(target_nodes, source_nodes)
            continue
        target.children = []
        for left, right in _align_nodes(
            _group_matching_repeats(target_nodes, source_nodes),
            _group_matching_repeats(source_nodes, target_nodes),
        ):
            target.children.append(left or right)
            if left and right:
                pairs.append((left, right))
            else:
                target.children[-1].optional = True
    return wrapper


def match_slots(page_wrapper: Node, wrapper: Node) -> Iterator[tuple[Node, Node]]:
    """Yield (page slot, wrapper slot) for each slot of ``page_wrapper`` matched in ``wrapper``."""
    pairs = [(page_wrapper, wrapper)]
    for page_node, wrapper_node in pairs:
        if page_node.label == SLOT:
            yield page_node, wrapper_node
        members = wrapper_node.members()
        most_frequent = {
            node.label: node for node in sorted(members, key=lambda node: node.pages)
        }
        for page_child, wrapper_child in _align_nodes(page_node.members(), members):
            if page_child and (
                wrapper_child := wrapper_child or most_frequent.get(page_child.label)
            ):
                pairs.append((page_child, wrapper_child))


@lru_cache(4096)
def _label_bitmask(label: str) -> int:
    return 1 << checksum(label) % _LABEL_BITS


def _labels(nodes: list[Node]) -> list[str]:
    return [node.label for node in nodes]


def _label_similarity(left_mask: int, right_mask: int) -> float:
    """Return the Jaccard similarity of two subtrees' label bitmasks."""
    return (left_mask & right_mask).bit_count() / (left_mask | right_mask).bit_count()


def _is_similar(left: Node, right: Node) -> bool:
    return (
        left.label == right.label
        and _label_similarity(left.kinds, right.kinds) > _MIN_SIMILARITY
    )


def _merge_counts(target: Node, source: Node, same_page: bool) -> None:
    target_chars = target.constants
    source_chars = source.constants
    if same_page:
        target_chars.update(
            {
                crc: chars + target_chars.get(crc, 0)
                for crc, chars in source_chars.items()
            }
        )
        target.blocks += source.blocks
    else:
        target.constants = {
            crc: target_chars[crc] + source_chars[crc]
            for crc in target_chars.keys() & source_chars.keys()
        }
        target.pages += source.pages
    target.chars += source.chars
    target.link_chars += source.link_chars
    target.optional |= source.optional
    target.repeated |= source.repeated
    target.kinds |= source.kinds


def _make_group_node(members: list[Node]) -> Node:
    return Node(
        f"({' '.join(_labels(members))})", members, pages=members[0].pages
    ).closed()


def _append_and_merge_repeats(siblings: list[Node], node: Node) -> None:
    """Append a node from the same page. If it completes an adjacent repeat, merge the two runs."""
    siblings.append(node)
    for size in range(1, min(_MAX_REPEAT_LENGTH + 1, len(siblings))):
        previous = siblings[-size - 1]
        if previous.label != node.label and not previous.is_group:
            continue
        current_run = siblings[-size:]
        previous_run = (
            previous.children if previous.is_group else siblings[-2 * size : -size]
        )
        if len(previous_run) == size and all(
            map(_is_similar, previous_run, current_run)
        ):
            for target, source in zip(previous_run, current_run):
                generalise(target, source, same_page=True)
            del siblings[-size:]
            if size > 1 and not previous.is_group:
                siblings[-size:] = [_make_group_node(previous_run)]
            siblings[-1].repeated = True
            return


def _group_matching_repeats(nodes: list[Node], other_nodes: list[Node]) -> list[Node]:
    """Wrap each run of ``nodes`` that matches a repeated group of ``other_nodes`` in a group."""
    group_labels = {
        tuple(_labels(node.children)) for node in other_nodes if node.is_group
    }
    labels, grouped, pos = tuple(_labels(nodes)), [], 0
    while pos < len(nodes):
        size = next(
            (
                n
                for n in range(_MAX_REPEAT_LENGTH, 1, -1)
                if labels[pos : pos + n] in group_labels
            ),
            1,
        )
        grouped.append(
            _make_group_node(nodes[pos : pos + size]) if size > 1 else nodes[pos]
        )
        pos += size
    return grouped


def _align_nodes(
    left_nodes: list[Node],
    right_nodes: list[Node],
    min_similarity: float = _MIN_SIMILARITY,
) -> list[tuple[Node | None, Node | None]]:
    """Align two sequences, matching similar nodes first and then equal labels within the gaps."""
    if _labels(left_nodes) == _labels(right_nodes):
        return list(zip(left_nodes, right_nodes))
    pairs, i, j = [], 0, 0
    for next_i, next_j in [
        *_longest_common_subsequence(left_nodes, right_nodes, min_similarity),
        (None, None),
    ]:
        left, right = left_nodes[i:next_i], right_nodes[j:next_j]
        if left and right and min_similarity:
            pairs += _align_nodes(left, right, 0)
        else:
            pairs += [(node, None) for node in left] + [(None, node) for node in right]
        if next_i is not None:
            pairs.append((left_nodes[next_i], right_nodes[next_j]))
            i, j = next_i + 1, next_j + 1
    return pairs


def _longest_common_subsequence(
    left_nodes: list[Node], right_nodes: list[Node], min_similarity: float
) -> Iterator[tuple[int, int]]:
    """Yield the index pairs of an LCS, computed bit-parallel over the reversed sequences."""
    position_masks = defaultdict(lambda: defaultdict(int))
    for bit, node in enumerate(reversed(right_nodes)):
        position_masks[node.label][node.kinds] |= 1 << bit

    @cache
    def get_match_mask(label: str, kinds: int) -> int:
        candidates = position_masks[label].items()
        return sum(
            bits
            for other, bits in candidates
            if _label_similarity(kinds, other) > min_similarity
        )

    full_mask = (1 << len(right_nodes)) - 1
    unmatched = [full_mask]
    for node in reversed(left_nodes):
        matched = unmatched[-1] & get_match_mask(node.label, node.kinds)
        unmatched.append(
            (unmatched[-1] + matched | unmatched[-1] - matched) & full_mask
        )
    i = j = 0
    while i < len(left_nodes) and j < len(right_nodes):
        bit = 1 << len(right_nodes) - 1 - j
        if get_match_mask(left_nodes[i].label, left_nodes[i].kinds) & bit:
            yield i, j
            i, j = i + 1, j + 1
        elif unmatched[-1 - i] & bit:
            j += 1
        else:
            i += 1
