"""Wrapper induction: infer a site's template from its pages and extract their articles.

Each page is aligned with the template by simple tree matching (Yang, 1991), and unmatched nodes are
added to the template. A slot whose text recurs across different articles is boilerplate. The
article consists of the remaining slots in the container with the most non-link text.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

from wordloom.llm.dom import FLOW_TAGS, is_block, normalize_label, get_tag

# Fraction of recurring blocks that marks a slot as boilerplate, or of link characters as a menu.
# A single text is boilerplate if it is on this fraction of pages, and at least MIN_TEMPLATE_PAGES.
TEMPLATE_SHARE = 0.8
MIN_TEMPLATE_PAGES = 6
# Pages whose body words overlap this much are near-duplicates, so are not evidence of boilerplate.
COPY_SIMILARITY = 0.5
# Container score multiplier, applied once for a headline and again for article or main markup.
MARKUP_WEIGHT = 10
# Maximum number of same-tag siblings to align individually; larger groups are treated as a list.
MAX_SIBLINGS = 16

_SUBHEADINGS = frozenset("h2 h3 h4 h5 h6".split())


class Block(NamedTuple):
    page: int
    place: tuple[int, ...]
    text: str
    link_chars: int


class Slot:
    """A template node and the text blocks that each page has at that node."""

    def __init__(self, label: str, page: int, elements: list[tuple[tuple, list]]):
        """Build a slot from sibling ``elements``, given as ``(DOM path, children)`` pairs."""
        self.label = label
        self.kind = normalize_label(label)
        self.tag = get_tag(label)
        self.parent = None
        self.n_elements = {page: len(elements)}
        self.blocks = []
        groups = defaultdict(list)
        for path, children in elements:
            for index, (node, key) in enumerate(
                zip(children, _iter_slot_keys(children))
            ):
                if is_block(node):
                    self.blocks.append(Block(page, (*path, index), *node))
                else:
                    groups[key].append(((*path, index), node[1]))
        self._adopt(
            [Slot(name, page, members) for (name, _), members in groups.items()]
        )

    def _adopt(self, children: list["Slot"]) -> None:
        self.children = children
        for child in children:
            child.parent = self

    def absorb(self, other: "Slot", cache: dict) -> None:
        """Merge another page's tree into this one using their maximum matching."""
        self.n_elements |= other.n_elements
        self.blocks += other.blocks
        merged, self_start, other_start = [], 0, 0
        for i, j in match_trees(self, other, cache)[1]:
            self.children[i].absorb(other.children[j], cache)
            merged += [
                *other.children[other_start:j],
                *self.children[self_start : i + 1],
            ]
            self_start, other_start = i + 1, j + 1
        self._adopt(merged + self.children[self_start:] + other.children[other_start:])

    def walk(self) -> Iterator["Slot"]:
        yield self
        for child in self.children:
            yield from child.walk()

    def lineage(self) -> list["Slot"]:
        """Return this slot and its ancestors, ending at the root."""
        return [self, *self.parent.lineage()] if self.parent else [self]

    def container(self) -> "Slot":
        """Return the enclosing article element, or else the nearest non-repeating slot."""
        lineage = self.lineage()
        non_repeating = (slot for slot in lineage if not slot._is_part())
        return next((slot for slot in lineage if slot.tag == "article"), None) or next(
            non_repeating
        )

    def _is_part(self) -> bool:
        if self.parent is None:
            return False
        has_similar_sibling = (
            sum(slot._shape() == self._shape() for slot in self.parent.children) > 1
        )
        parent_has_headline = any(slot.tag == "h1" for slot in self.parent.children)
        is_paragraph = has_similar_sibling and (
            parent_has_headline or not self.children
        )
        return (
            self.tag in FLOW_TAGS or is_paragraph or max(self.n_elements.values()) > 1
        )

    def _shape(self) -> tuple:
        return self.kind, {child.kind for child in self.children}


def _iter_slot_keys(siblings: list) -> Iterator[tuple | None]:
    """Yield a ``(label, ordinal)`` key for each element, or None for a text block.

    Elements with the same key merge into one slot. This applies to repeating elements: paragraphs,
    list items and elements that share a name. Unnamed containers and containers with a headline
    stay separate and are distinguished by tree matching.
    """
    elements = [node for node in siblings if not is_block(node)]
    tag_counts = Counter(get_tag(label) for label, _ in elements)
    seen_counts = Counter()
    n_labels = len({label for label, _ in elements})
    for node in siblings:
        if is_block(node):
            yield None
            continue
        label, tag = node[0], get_tag(node[0])
        if tag_counts[tag] > MAX_SIBLINGS:
            yield (tag if n_labels > MAX_SIBLINGS else label), 0
            continue
        has_headline = any(
            not is_block(child) and get_tag(child[0]) == "h1" for child in node[1]
        )
        should_merge = tag in FLOW_TAGS or (label != tag and not has_headline)
        seen_counts[label] += 1
        yield label, 0 if should_merge else seen_counts[label]


def match_trees(a: Slot, b: Slot, cache: dict) -> tuple[int, list[tuple[int, int]]]:
    """Return the score and child index pairs of the maximum order-preserving top-down matching."""
    if a.kind != b.kind:
        return 0, []
    if (a, b) not in cache:
        best = [[0] * (len(b.children) + 1) for _ in range(len(a.children) + 1)]
        for i, child_a in reversed(list(enumerate(a.children))):
            for j, child_b in reversed(list(enumerate(b.children))):
                paired_score = (
                    best[i + 1][j + 1] + match_trees(child_a, child_b, cache)[0]
                )
                best[i][j] = max(paired_score, best[i + 1][j], best[i][j + 1])
        pairs, i, j = [], 0, 0
        while best[i][j]:
            score = match_trees(a.children[i], b.children[j], cache)[0]
            if score and best[i][j] == best[i + 1][j + 1] + score:
                pairs.append((i, j))
                i, j = i + 1, j + 1
            elif best[i][j] == best[i + 1][j]:
                i += 1
            else:
                j += 1
        # A matching name and matching text each score one node, to disambiguate similar siblings.
        same_name = a.label == b.label != a.tag
        same_text = bool(a.blocks and b.blocks) and a.blocks[0].text == b.blocks[0].text
        cache[a, b] = 1 + same_name + same_text + best[0][0], pairs
    return cache[a, b]


def extract_articles(trees: list[list]) -> list[str]:
    """Extract the article text from each page of a single site. Requires at least one page."""
    template, *others = (
        Slot("body", page, [((), tree[1])]) for page, tree in enumerate(trees)
    )
    for other in others:
        template.absorb(other, {})
    content = _find_content_blocks(template, len(trees))

    texts = {}
    for container in _rank_containers(content):
        for page, blocks in _get_article_blocks(container, content).items():
            if page not in texts:
                sorted_blocks = sorted(blocks + _find_headline(content, blocks))
                texts[page] = " ".join(block.text for block in sorted_blocks)
    return [texts.get(page, "") for page in range(len(trees))]


def _find_content_blocks(template: Slot, n_pages: int) -> dict[Slot, list[Block]]:
    """Return the blocks of each slot, excluding boilerplate and navigation menus."""
    blocks_by_slot = {slot: slot.blocks for slot in template.walk() if slot.blocks}
    pages_by_text = defaultdict(set)
    for blocks in blocks_by_slot.values():
        for block in blocks:
            pages_by_text[block.text].add(block.page)

    body = max(
        blocks_by_slot,
        key=lambda slot: _distinct_text_length(slot.blocks),
        default=template,
    )
    words_by_page = defaultdict(set)
    for block in body.blocks:
        words_by_page[block.page].update(block.text.split())

    def pages_differ(a: int, b: int) -> bool:
        n_shared = len(words_by_page[a] & words_by_page[b])
        return n_shared < COPY_SIMILARITY * min(
            len(words_by_page[a]), len(words_by_page[b])
        )

    def has_distinct_articles(pages: set[int]) -> bool:
        ordered = sorted(page for page in pages if words_by_page[page])
        return any(pages_differ(ordered[0], page) for page in ordered[1:])

    recurring = {
        text for text, pages in pages_by_text.items() if has_distinct_articles(pages)
    }
    min_pages = max(TEMPLATE_SHARE * n_pages, MIN_TEMPLATE_PAGES)
    boilerplate = {text for text in recurring if len(pages_by_text[text]) >= min_pages}

    def is_boilerplate_or_menu(slot: Slot) -> bool:
        n_recurring = sum(block.text in recurring for block in slot.blocks)
        n_link_chars = sum(block.link_chars for block in slot.blocks) * (
            slot.tag != "h1"
        )
        n_chars = sum(len(block.text) for block in slot.blocks)
        is_main_content = slot is body or (
            slot.tag == "h1" and slot.container().tag == "article"
        )
        is_boilerplate = not is_main_content and n_recurring >= TEMPLATE_SHARE * len(
            slot.blocks
        )
        return is_boilerplate or n_link_chars >= TEMPLATE_SHARE * n_chars

    return {
        slot: [block for block in blocks if block.text not in boilerplate]
        for slot, blocks in blocks_by_slot.items()
        if not is_boilerplate_or_menu(slot)
    }


def _rank_containers(content: dict[Slot, list[Block]]) -> list[Slot]:
    """Rank containers by non-link text per page. A list (e.g. replies) counts as one item."""
    text_lengths, with_headline = Counter(), set()
    for slot, blocks in content.items():
        container, n_items = slot.container(), (slot.parent or slot).n_elements
        text_lengths[container] += sum(
            (len(b.text) - b.link_chars) / n_items[b.page] for b in blocks
        )
        if slot.tag == "h1" and len(container.children) > 1:
            with_headline.add(container)

    def score_container(container: Slot) -> float:
        has_semantic_tag = any(
            slot.tag in ("article", "main") for slot in container.lineage()
        )
        markup_boost = MARKUP_WEIGHT ** (
            has_semantic_tag + (container in with_headline)
        )
        return markup_boost * text_lengths[container] / len(container.n_elements)

    return sorted(text_lengths, key=score_container, reverse=True)


def _get_article_blocks(
    container: Slot, content: dict[Slot, list[Block]]
) -> dict[int, list[Block]]:
    """Return a container's content blocks, grouped by page.

    A boilerplate heading after the last paragraph ends the article, because it starts another
    section of the page, such as reader comments.
    """
    slots = list(container.walk())
    body = max((content.get(slot, []) for slot in slots), key=_distinct_text_length)
    last_paragraph = {block.page: block for block in sorted(body)}
    cutoffs = {}
    for slot in slots:
        if slot.tag in _SUBHEADINGS:
            for heading in set(slot.blocks) - set(content.get(slot, [])):
                if heading > last_paragraph.get(heading.page, heading):
                    cutoffs[heading.page] = min(
                        heading, cutoffs.get(heading.page, heading)
                    )

    articles = {page: [] for page in container.n_elements}
    for block in (block for slot in slots for block in content.get(slot, [])):
        if block.page not in cutoffs or block < cutoffs[block.page]:
            articles[block.page].append(block)
    return articles


def _distinct_text_length(blocks: list[Block]) -> int:
    return sum(
        {block.text: len(block.text) - block.link_chars for block in blocks}.values()
    )


def _find_headline(
    content: dict[Slot, list[Block]], article: list[Block]
) -> list[Block]:
    """Return the last non-boilerplate h1 before the article, unless the article already has one."""
    if not article:
        return []
    first = min(article)
    h1_groups = (blocks for slot, blocks in content.items() if slot.tag == "h1")
    headlines = sorted(
        block for blocks in h1_groups for block in blocks if block.page == first.page
    )
    if any(block in article for block in headlines):
        return []
    return [block for block in headlines if block < first][-1:]
