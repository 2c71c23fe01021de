"""Find the section of a page that belongs to its headline.

Reader comments, notices and teasers resemble article text and often have no identifying tag or
class. They can be detected by DOM position instead: they fall outside the smallest element that
contains both the headline and the body text.
"""

from collections import Counter
from itertools import accumulate

from tallyfit.llm.page_blocks import TextBlock, Element, Zone

# Minimum fraction of a page's prose that the article body must contain.
MIN_BODY_SHARE = 0.25
PLAIN_WRAPPER = ("div", "")


def mark_headline_scope(blocks: list[TextBlock], body_zone: Zone) -> list[bool]:
    """Return a mask of the blocks in the headline's scope.

    All blocks are in scope unless the page has exactly one headline. Only prose in ``body_zone`` or
    a higher-confidence article zone counts towards the body.
    """
    content = [
        block for block in blocks if block.element.zone <= Zone.ARTICLE and block.prose
    ]
    headlines = {block.element for block in content if block.element.tag == "h1"}
    if len(headlines) != 1:
        return [True] * len(blocks)
    container = _find_body_container(blocks, headlines.pop(), body_zone)
    in_scope = [False] * len(blocks)
    for element in [
        container,
        *_find_continuation_siblings(blocks, content, container),
    ]:
        in_scope[element.first : element.stop] = [True] * (element.stop - element.first)
    return in_scope


def _find_body_container(
    blocks: list[TextBlock], headline: Element, body_zone: Zone
) -> Element:
    """Find the headline's nearest ancestor that has enough prose to be the article body.

    It needs at least ``MIN_BODY_SHARE`` of the eligible prose, and at least as much as any group of
    sibling blocks. The result is never just part of an ``article`` element.
    """
    prose_sizes, prose_by_parent = [], Counter()
    for block in blocks:
        is_body = (
            block.element is not headline
            and body_zone <= block.element.zone <= Zone.ARTICLE
        )
        prose_sizes.append(block.prose if is_body else 0)
        prose_by_parent[block.element.parent] += prose_sizes[-1]
    prefix_sums = [0, *accumulate(prose_sizes)]
    min_prose = max(1, MIN_BODY_SHARE * prefix_sums[-1], *prose_by_parent.values())
    node = headline
    while node.parent and (
        prefix_sums[node.stop] - prefix_sums[node.first] < min_prose
        or node.parent.zone == Zone.ARTICLE
    ):
        node = node.parent
    return node


def _find_continuation_siblings(
    blocks: list[TextBlock], content: list[TextBlock], container: Element
) -> list[Element]:
    """Find following siblings that match the container's signature or start with paragraphs."""
    paragraph_counts = Counter(
        block.element.parent for block in content if block.element.tag == "p"
    )
    signature = container.look
    siblings = []
    index = container.stop
    while container.parent and index < container.parent.stop:
        sibling = blocks[index].element
        while sibling.depth > container.depth:
            sibling = sibling.parent
        if sibling is container.parent:
            index += 1
            continue
        is_continuation = (
            blocks[index].element.tag == "p" and paragraph_counts[sibling] > 1
        )
        if is_continuation or sibling.look == signature != PLAIN_WRAPPER:
            siblings.append(sibling)
        index = sibling.stop
    return siblings
