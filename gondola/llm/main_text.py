"""Extract the main text of web pages with two-pass block classification (based on Pomikálek, 2011).

The first pass classifies each block independently by link density, length and stop-word density. The second assigns
undecided blocks the label of their nearest classified neighbors. Blocks that the markup identifies as boilerplate are
dropped. Blocks inside marked-up articles are classified with more lenient rules than the rest. Unmarked text above
the first article's headline is treated as a banner and dropped.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from enum import Enum, auto
from itertools import accumulate, takewhile

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gondola.llm.page_blocks import (
    TEXT_BLOCK_TAGS,
    Block,
    Element,
    ElementRole,
    parse_blocks,
)
from gondola.llm.tasks import with_derived_columns

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he in is it not of on or she that the their they this to was we
    were which will with you
    als auch auf aus bei das dem den der des die ein eine er es für im ist mit nicht sich sie sind und von wird zu
    au avec ce dans de du elle en est et il la le les ne nous par pas plus pour que qui se sont sur un une
    al como con del el las lo los más no para pero por su una y""".split())


class BlockLabel(Enum):
    """Classification of a block. ``PLAUSIBLE`` and ``AMBIGUOUS`` are undecided until the second pass."""

    GOOD = auto()
    BAD = auto()
    PLAUSIBLE = auto()
    AMBIGUOUS = auto()


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for first-pass classification. Lengths are in code points."""

    short_chars: int = 70
    long_chars: int = 200
    some_stop_words: float = 0.1
    many_stop_words: float = 0.2
    some_links: float = 0.3
    many_links: float = 0.7
    stop_words: frozenset[str] = STOP_WORDS

    def classify(self, block: Block, in_article: bool) -> BlockLabel:
        """Classify a block in isolation. Article blocks may be lists or tables, so they need not contain stop words."""
        is_paragraph = block.element.tag == "p"
        if block.link_density > (
            self.many_links if is_paragraph or in_article else self.some_links
        ):
            return BlockLabel.BAD
        if "©" in block.text and not in_article and len(block.text) < self.long_chars:
            return BlockLabel.BAD
        if len(block.text) < self.short_chars or block.link_density > self.some_links:
            return BlockLabel.AMBIGUOUS
        words = block.text.lower().split()
        stop_word_density = sum(
            word.strip(".,;:!?") in self.stop_words for word in words
        ) / len(words)
        if (
            stop_word_density >= self.many_stop_words
            and len(block.text) >= self.long_chars
        ):
            return BlockLabel.GOOD
        if stop_word_density >= self.some_stop_words:
            return BlockLabel.PLAUSIBLE
        return BlockLabel.AMBIGUOUS if is_paragraph or in_article else BlockLabel.BAD


class _PrefixSums:
    """Prefix sums of a per-block value, for computing its total over any element's blocks."""

    def __init__(self, values: Iterable[int]):
        self._before = [0, *accumulate(values)]

    def __getitem__(self, element: Element) -> int:
        return self._before[element.end] - self._before[element.start]


def _flag_boilerplate_blocks(
    blocks: Sequence[Block], elements: Sequence[Element], labels: Sequence[BlockLabel]
) -> list[bool]:
    """Flag blocks inside boilerplate. An element with a headline and prose counts as a wrapper, regardless of its name."""
    headline_counts = _PrefixSums(block.element.tag == "h1" for block in blocks)
    prose_counts = _PrefixSums(label is BlockLabel.GOOD for label in labels)
    wrappers = set()
    for element in elements:
        if (
            element.role is ElementRole.MAIN
            or headline_counts[element]
            and (element.tag == "article" or prose_counts[element])
        ):
            while element and element not in wrappers:
                wrappers.add(element)
                element = element.parent
    depth_deltas = [0] * (len(blocks) + 1)
    for element in elements:
        if (
            element.role is ElementRole.FURNITURE
            or element.role is ElementRole.LIKELY_FURNITURE
            and element not in wrappers
        ):
            depth_deltas[element.start] += 1
            depth_deltas[element.end] -= 1
    return [depth > 0 for depth in accumulate(depth_deltas[:-1])]


def _find_main_article(
    blocks: Sequence[Block], elements: Sequence[Element], is_usable: Sequence[bool]
) -> Element | None:
    """Return the element that is marked as content and contains either the headline or most of the usable text."""
    char_counts = _PrefixSums(
        len(block.text) * usable for block, usable in zip(blocks, is_usable)
    )
    headline_counts = _PrefixSums(
        block.element.tag == "h1" and usable for block, usable in zip(blocks, is_usable)
    )

    def is_candidate(element: Element) -> bool:
        if element.role is ElementRole.LIKELY_CONTENT:
            return 10 * char_counts[element] > 7 * char_counts[elements[0]]
        return element.role >= ElementRole.MAIN and (
            headline_counts[element] > 0
            or 2 * char_counts[element] > char_counts[elements[0]]
        )

    return max(
        filter(is_candidate, elements),
        key=lambda e: (e.role, headline_counts[e] > 0, char_counts[e]),
        default=None,
    )


def _find_article_spans(
    blocks: Sequence[Block],
    elements: Sequence[Element],
    labels: Sequence[BlockLabel],
    is_boilerplate: Sequence[bool],
) -> list[range]:
    """Return the block ranges of the main article and every other article containing prose, in page order.

    An article without a headline is extended to the preceding headline, unless links or another article intervene.
    """
    is_usable = [
        label is not BlockLabel.BAD and not boilerplate
        for label, boilerplate in zip(labels, is_boilerplate)
    ]
    is_headline = [
        block.element.tag == "h1" and usable for block, usable in zip(blocks, is_usable)
    ]
    prose_counts = _PrefixSums(
        label is BlockLabel.GOOD and usable for label, usable in zip(labels, is_usable)
    )
    main = _find_main_article(blocks, elements, is_usable)
    spans = []
    prev_end = 0
    for element in elements if main else ():
        is_disjoint = element.end <= main.start or element.start >= main.end
        if (
            element is main
            or is_disjoint
            and element.start >= prev_end
            and element.role is ElementRole.ARTICLE
            and prose_counts[element]
        ):
            start = element.start
            if not any(is_headline[start : element.end]):
                preceding = takewhile(
                    lambda i: labels[i] is not BlockLabel.BAD,
                    reversed(range(prev_end, start)),
                )
                start = next((i for i in preceding if is_headline[i]), start)
            spans.append(range(start, element.end))
            prev_end = element.end
    return spans


def _find_nearest_classified(
    labels: dict[int, BlockLabel], positions: Iterable[int]
) -> dict[int, int | None]:
    nearest, last_classified = {}, None
    for position in positions:
        nearest[position] = last_classified
        if labels[position] in (BlockLabel.GOOD, BlockLabel.BAD):
            last_classified = position
    return nearest


def _select_content_blocks(
    blocks: Sequence[Block], labels: dict[int, BlockLabel], boundary_label: BlockLabel
) -> list[int]:
    """Return the positions of good blocks, resolving undecided blocks from their nearest classified neighbors.

    A missing neighbor counts as ``boundary_label``. A block between a good and a bad neighbor is good if it looks
    like running text and is in the same container as the good neighbor.
    """
    before = _find_nearest_classified(labels, labels)
    after = _find_nearest_classified(labels, reversed(labels))

    def is_good(position: int) -> bool:
        if labels[position] in (BlockLabel.GOOD, BlockLabel.BAD):
            return labels[position] is BlockLabel.GOOD
        good_neighbors = [
            i
            for i in (before[position], after[position])
            if labels.get(i, boundary_label) is BlockLabel.GOOD
        ]
        if len(good_neighbors) != 1:
            return bool(good_neighbors)
        block = blocks[position]
        is_running_text = (
            labels[position] is BlockLabel.PLAUSIBLE
            or block.element.tag in TEXT_BLOCK_TAGS
        )
        if boundary_label is BlockLabel.GOOD:
            return (
                is_running_text
                or block.element.role >= ElementRole.LIKELY_CONTENT
                or block.text.endswith(tuple(".!?"))
            )
        container = blocks[good_neighbors[0]].element.parent
        return is_running_text and (
            container is None or container.start <= position < container.end
        )

    return list(filter(is_good, labels))


def extract_page_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Return the text of a page's content blocks in page order, one block per line."""
    blocks, elements = parse_blocks(html)
    lenient_labels = [rules.classify(block, in_article=True) for block in blocks]
    is_boilerplate = _flag_boilerplate_blocks(blocks, elements, lenient_labels)
    spans = _find_article_spans(blocks, elements, lenient_labels, is_boilerplate)
    articles = [
        _select_content_blocks(
            blocks,
            {i: lenient_labels[i] for i in span if not is_boilerplate[i]},
            BlockLabel.GOOD,
        )
        for span in spans
    ]
    labels = {
        i: BlockLabel.BAD if is_boilerplate[i] else rules.classify(block, False)
        for i, block in enumerate(blocks)
    }
    for span, good_positions in zip(spans, articles):
        labels |= dict.fromkeys(span, BlockLabel.BAD) | dict.fromkeys(
            good_positions, BlockLabel.GOOD
        )
    if spans and any(blocks[i].element.tag == "h1" for i in articles[0]):
        content_starts = (
            e.start
            for e in elements
            if (e.role >= ElementRole.LIKELY_CONTENT or e.tag == "h1")
            and e.start < e.end
        )
        labels |= dict.fromkeys(
            range(
                min(
                    [
                        spans[0].start,
                        *(i for i in content_starts if not is_boilerplate[i]),
                    ]
                )
            ),
            BlockLabel.BAD,
        )
    plausible_positions = [
        i for i, label in labels.items() if label is BlockLabel.PLAUSIBLE
    ]
    if plausible_positions and BlockLabel.GOOD not in labels.values():
        labels[max(plausible_positions, key=lambda i: len(blocks[i].text))] = (
            BlockLabel.GOOD
        )
    return "\n".join(
        blocks[i].text for i in _select_content_blocks(blocks, labels, BlockLabel.BAD)
    )


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from ``html`` for each page. Does not shuffle.

    Character references are decoded, and whitespace within a block is collapsed to a single space. Null or malformed
    markup does not raise: the result is whatever text can be parsed, or an empty string if there is none.
    """
    html_df = pages.select("page_id", "url", col("html").alias("text"))
    extracted_df = with_derived_columns(
        html_df,
        lambda texts: [[extract_page_text(html.decode(), rules) for html in texts]],
        "main string",
    )
    return extracted_df.select("page_id", "url", col("main").alias("text"))
