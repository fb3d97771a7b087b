"""Select the wrapper slots that make up a page's main content.

Each slot is weighted by its average variable prose per page of the host: characters outside links,
minus template text that every page has in that slot. The content region is found by following
these weights down the tree, so a three-word article is detected as reliably as a long one.
Everything in the region except boilerplate is content. Links and template text are trimmed only
from the start and end of the region, and never inside an ``<article>``.

Class names and ids act as a prior that the wrapper can override, per element or per host.
"""

import re
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from hearthline.llm.html_tree import FURNITURE, HEADINGS, HINTED, NAMED, get_tag
from hearthline.llm.wrappers import SLOT, Node, checksum, match_slots

# Text counts as template if it is constant in a slot seen on at least this many pages, and on at
# least half of the host's pages.
MIN_TEMPLATE_PAGES = 3

_MIN_VARIABLE_FRACTION = 0.1
_MAIN_TAGS = ("article", "main")
_MAIN_BONUS = 4
_PROSE_TAGS = ("p", "blockquote", "pre")
# Class names and ids that always indicate boilerplate, however much text the element contains.
_DEFINITE_BOILERPLATE_PATTERN = re.compile(r"comment|repl[iy]|cookie|advert|\bads?\b")

_Weights = dict[Node, float]


class ExtractionRule(NamedTuple):
    """Rule for extracting the main text from pages that share a structure.

    Slots are identified by their index in ``Node.walk``. ``fringe`` holds what is trimmed from the
    start and end: link-heavy slots and the ``_slot_text_key`` of each template text. ``headings``
    are kept if they directly precede content.
    """

    slots: Collection[int]
    headings: Collection[int]
    fringe: Collection[int]

    def text(self, texts: Sequence[str], slots: Sequence[int]) -> str:
        """Return a page's main text, given its text blocks and their slot indices."""
        blocks = [
            (slot, text) for slot, text in zip(slots, texts) if slot in self.slots
        ]

        def is_content(i: int) -> bool:
            return (
                blocks[i][0] not in self.fringe
                and _slot_text_key(*blocks[i]) not in self.fringe
            )

        end = 1 + next(filter(is_content, reversed(range(len(blocks)))), -1)
        start = next(filter(is_content, range(end)), 0)
        while start and blocks[start - 1][0] in self.headings:
            start -= 1
        return "\n\n".join(text for _, text in blocks[start:end])


class SiteProfile:
    """Builds extraction rules for a host's pages, using the host's wrapper if available."""

    def __init__(self, wrapper: Node | None):
        self._wrapper = wrapper
        has_enough_pages = wrapper is not None and wrapper.pages >= MIN_TEMPLATE_PAGES
        self._is_marked = (
            _is_definite_boilerplate
            if has_enough_pages and self._names_mislead()
            else _is_marked
        )

    def cut(self, page: Node) -> ExtractionRule:
        """Build the extraction rule for pages whose single-page wrapper is ``page``."""
        nodes = page.walk()
        host_slots = dict(match_slots(page, self._wrapper)) if self._wrapper else {}
        slots = {
            node: host_slots.get(node, node) for node in nodes if node.label == SLOT
        }
        template = {node: self._template(slot) for node, slot in host_slots.items()}
        prose = {
            node: _count_prose_chars(slot) / slot.pages for node, slot in slots.items()
        }
        variable_prose = {
            node: _count_prose_chars(s, template.get(node)) / s.pages
            for node, s in slots.items()
        }
        # If a host's pages are duplicates of each other, the main content also looks like template.
        weights, weights_with_template = self._weights(
            nodes, variable_prose
        ), self._weights(nodes, prose)
        if weights[page] <= _MIN_VARIABLE_FRACTION * weights_with_template[page]:
            weights, template = weights_with_template, {}

        node_index = {node: i for i, node in enumerate(nodes)}
        rule = ExtractionRule([], [], [])
        queue = [(node, False, False) for node in _find_content_region(page, weights)]
        for node, in_article, in_heading in queue:
            if node.label == SLOT:
                rule.slots.append(node_index[node])
                rule.headings.extend([node_index[node]] * in_heading)
                if not in_article:
                    rule.fringe.extend([node_index[node]] * _is_menu(slots[node]))
                    rule.fringe.extend(
                        _slot_checksum_key(node_index[node], text_checksum)
                        for text_checksum in template.get(node, ())
                    )
            elif weights[node] or not node.label.endswith((FURNITURE, NAMED, HINTED)):
                tag = get_tag(node.label)
                child_flags = (
                    in_article or tag == "article",
                    in_heading or tag in HEADINGS,
                )
                queue += [(child, *child_flags) for child in node.children]
        return rule

    def _template(self, slot: Node) -> dict[int, int]:
        has_enough_pages = slot.pages >= max(
            MIN_TEMPLATE_PAGES, self._wrapper.pages / 2
        )
        return slot.constants if has_enough_pages else {}

    def _names_mislead(self) -> bool:
        """Check if there is no main element and nearly all variable text has boilerplate names."""

        def collect_unmarked(is_marked: Callable[[str], bool]) -> list[Node]:
            nodes = [self._wrapper]
            for node in nodes:
                nodes += [
                    child for child in node.children if not is_marked(child.label)
                ]
            return nodes

        def count_variable_chars(nodes: list[Node]) -> float:
            return sum(_count_prose_chars(node, self._template(node)) for node in nodes)

        unmarked = collect_unmarked(_is_marked)
        candidates = collect_unmarked(_is_definite_boilerplate)
        if any(map(_is_main_content, candidates)) or count_variable_chars(
            unmarked
        ) >= _MIN_VARIABLE_FRACTION * count_variable_chars(candidates):
            return False
        return count_variable_chars(candidates) > _MIN_VARIABLE_FRACTION * sum(
            map(_count_prose_chars, candidates)
        )

    def _weights(self, nodes: list[Node], prose: _Weights) -> _Weights:
        """Sum the prose in each subtree, zeroing boilerplate and boosting main elements."""
        totals, has_main_or_h1 = {}, set()
        for node in reversed(nodes):
            totals[node] = prose.get(node, 0.0) + sum(map(totals.get, node.children))
            if get_tag(node.label) in (
                *_MAIN_TAGS,
                "h1",
            ) or not has_main_or_h1.isdisjoint(node.children):
                has_main_or_h1.add(node)

        def is_layout_container(node: Node) -> bool:
            """Detect elements that wrap the whole page, such as a form or ``with-sidebar``."""
            has_most_prose = 2 * totals[node] > totals[nodes[0]]
            return (
                has_most_prose
                and node in has_main_or_h1
                and "comment" not in node.label
            )

        base_weights, weights = {}, {}
        for node in reversed(nodes):
            if self._is_marked(node.label) and not is_layout_container(node):
                base_weights[node] = weights[node] = 0.0
                continue
            base_weights[node] = prose.get(node, 0.0) + sum(
                map(base_weights.get, node.children)
            )
            weights[node] = prose.get(node, 0.0) + sum(map(weights.get, node.children))
            if _is_main_content(node):
                weights[node] = min(
                    _MAIN_BONUS * weights[node], _MAIN_BONUS**2 * base_weights[node]
                )
            elif node.label.endswith(HINTED) and node not in has_main_or_h1:
                weights[node] = min(weights[node], base_weights[node] / _MAIN_BONUS)
        return weights


def get_text_slots(page: Node, n_texts: int) -> list[int]:
    """Return the slot index of each text block in a single-page wrapper."""
    slot_by_block = {
        block: i for i, node in enumerate(page.walk()) for block in node.blocks
    }
    return [slot_by_block[block] for block in range(n_texts)]


def _find_content_region(page: Node, weights: _Weights) -> list[Node]:
    """Descend through the layout elements and return the nodes that contain the main content."""
    queue, region = [page], []
    for node in queue:
        members = [member for member in node.members() if weights[member]]
        if not members or get_tag(node.label) == "article":
            region.append(node)
            continue
        top_member = max(members, key=weights.get)
        # Direct paragraph children indicate an article, but the page root can have stray ones too.
        members_to_check = [top_member] if node is page else members
        is_flat = top_member.label == SLOT or any(
            get_tag(m.label) in _PROSE_TAGS for m in members_to_check
        )
        if is_flat and not _is_main_content(top_member):
            region.append(node)
            continue
        peers = [
            member
            for member in members
            if member.label == top_member.label
            or 2 * weights[member] > weights[top_member]
        ]
        queue += peers
        if not _is_main_content(top_member):
            region += _headlines_before(peers[0], node.members())
    return region


def _headlines_before(body: Node, siblings: list[Node]) -> list[Node]:
    """Return the ``h1`` nodes in the sibling preceding the article body, skipping boilerplate."""
    preceding = siblings[: siblings.index(body)]
    queue = [node for node in preceding if not node.label.endswith(FURNITURE)][-1:]
    headlines = []
    for node in queue:
        if get_tag(node.label) == "h1":
            headlines.append(node)
        elif not node.label.endswith((FURNITURE, NAMED)):
            queue += node.children
    return headlines


def _is_main_content(node: Node) -> bool:
    """Check if the node is an ``article`` or ``main``, or has both ``h1`` and ``p`` members."""
    if get_tag(node.label) in _MAIN_TAGS:
        return True
    return len(node.children) > 1 and {"h1", "p"} <= {
        get_tag(m.label) for m in node.members()
    }


def _is_marked(label: str) -> bool:
    return label.endswith((FURNITURE, NAMED))


def _is_definite_boilerplate(label: str) -> bool:
    return label.endswith(
        (FURNITURE, NAMED) if _DEFINITE_BOILERPLATE_PATTERN.search(label) else FURNITURE
    )


def _is_menu(slot: Node) -> bool:
    return 2 * slot.link_chars > slot.chars


def _count_prose_chars(slot: Node, template: dict[int, int] | None = None) -> int:
    """Count a slot's characters across all pages, excluding links and ``template`` text."""
    return (
        0
        if _is_menu(slot)
        else slot.chars - slot.link_chars - sum((template or {}).values())
    )


def _slot_checksum_key(slot: int, text_checksum: int) -> int:
    return (slot + 1) << 32 | text_checksum


def _slot_text_key(slot: int, text: str) -> int:
    return _slot_checksum_key(slot, checksum(text))
