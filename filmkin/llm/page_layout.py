"""Build a page's text density profile by assigning each line a row and a weight.

Blank rows are inserted at container boundaries. A line's weight is its length, boosted inside an
article element and reduced inside suspected boilerplate, which is detected by tag, by name or by
resemblance to a user comment. A container that holds the start of the article is not treated as
boilerplate, regardless of its name.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np

from filmkin.llm.markup import ARTICLE, DECLARED, HINTED, MAIN, PAGE, Container, Line

_BLANK_ROWS_PER_STEP = 2
_ZONE_BONUS = {PAGE: 1, MAIN: 4, ARTICLE: 8}
_BOILERPLATE_WEIGHTS = {HINTED: 0.1, DECLARED: 0.0}
_PARAGRAPH_LENGTH, _SIGNATURE_LENGTH = 80, 40
_HEADING_TAGS = ("h1", "h2", "h3")
_INSET_TAGS = ("blockquote", "caption", "figcaption", "pre", "td", "th")


class PageLayout:
    """The `rows` and `weights` of a page's lines.

    `doubt` maps each container to its nearest ancestor (or itself) that is suspected boilerplate.
    """

    def __init__(self, lines: list[Line]):
        self._lines = lines
        self._n_own_lines = Counter(line.container for line in lines)
        self._spans = _spans(lines)
        self._text_before = np.cumsum([0, *(line.length for line in lines)]).tolist()
        self.doubt: dict[Container | None, Container | None] = {None: None}
        multipliers = {None: 1.0}
        marks = self._marks()
        for container in self._spans:
            parent = None if container.tag == "main" else container.parent
            self.doubt[container] = (
                container if container in marks else self.doubt[parent]
            )
            multipliers[container] = multipliers[parent] * _BOILERPLATE_WEIGHTS.get(
                marks.get(container), 1
            )

        gaps = [0, *(self._gap(*line_pair) for line_pair in pairwise(lines))]
        self.rows = np.cumsum(1 + _BLANK_ROWS_PER_STEP * np.array(gaps))
        self.weights = [
            line.length * _ZONE_BONUS[line.container.zone] * multipliers[line.container]
            for line in lines
        ]

    def are_one(self, a: Container, b: Container) -> bool:
        """Return whether two containers hold continuous text: same kind or same article."""
        if self.doubt[a] is not self.doubt[b]:
            return False
        if a.article or b.article:
            return a.article is b.article
        return (
            a is b or a.kind is b.kind and bool(a.label or a.tag not in ("div", "td"))
        )

    def _gap(self, prev_line: Line, line: Line) -> int:
        """Count the container and zone boundaries between two lines.

        The count is at least 2 when entering or leaving suspected boilerplate.
        """
        a, b = prev_line.container, line.container
        crosses_boilerplate = self.doubt[a] is not self.doubt[b]
        are_sibling_divs = (
            prev_line.block == line.block == "div" and a.parent is b.parent
        )
        if self.are_one(a, b) or (
            are_sibling_divs
            and not crosses_boilerplate
            and self._n_own_lines[a] == self._n_own_lines[b] == 1
        ):
            return 0
        steps = int(crosses_boilerplate or a.zone != b.zone)
        while a is not b:
            a, b = (a.parent, b) if a.depth > b.depth else (a, b.parent)
            steps += 1
        return steps

    def _marks(self) -> dict[Container, int]:
        """Return the suspected boilerplate containers, each mapped to its mark."""
        lines, marks = self._lines, {}
        # Prefix sums of headlines, lead paragraphs (the first after a headline) and all paragraphs.
        counts, after_headline = [(0, 0, 0)], False
        for line in lines:
            is_headline = line.block == "h1"
            is_paragraph = line.length >= _PARAGRAPH_LENGTH and not is_headline
            counts.append((is_headline, after_headline and is_paragraph, is_paragraph))
            after_headline = is_headline or after_headline and not is_paragraph
        headlines, leads, paragraphs = np.cumsum(counts, axis=0).T.tolist()

        for container, (start, stop) in self._spans.items():
            has_most_text = 2 * self._text_in(container) > self._text_before[-1]
            n_content_signals = (
                has_most_text
                + (headlines[stop] > headlines[start])
                + (leads[stop] > leads[start])
            )
            if container.mark and n_content_signals < 2 + (container.mark == DECLARED):
                marks[container] = container.mark
        for thread in self._threads(paragraphs):
            marks.setdefault(thread, HINTED)
        return marks

    def _threads(self, paragraphs_before: list[int]) -> list[Container]:
        """Find likely comment threads: similar siblings that end an article, after its body.

        If their parent is only a wrapper around them, it is returned instead.
        """
        sibling_groups, threads = defaultdict(list), []
        for container in self._spans:
            if container.article not in (None, container) and container.tag in (
                "article",
                "div",
            ):
                sibling_groups[
                    container.parent,
                    container.tag,
                    container.label.rstrip("0123456789"),
                ].append(container)
        for (parent, tag, _), siblings in sibling_groups.items():
            (article_start, article_stop), (group_start, _) = (
                self._spans[parent.article],
                self._spans[siblings[0]],
            )
            n_paragraphs_before = (
                paragraphs_before[group_start] - paragraphs_before[article_start]
            )
            n_paragraphs_after = (
                paragraphs_before[article_stop]
                - paragraphs_before[self._spans[siblings[-1]][1]]
            )
            are_adjacent = all(
                self._spans[a][1] == self._spans[b][0] for a, b in pairwise(siblings)
            )
            if not (n_paragraphs_before and are_adjacent) or n_paragraphs_after:
                continue
            is_wrapped = (
                self._text_in(parent) - sum(map(self._text_in, siblings))
                < _PARAGRAPH_LENGTH
            )
            first_lines = [
                self._lines[self._spans[container][0]] for container in siblings
            ]
            have_bylines = all(map(self._is_signed, siblings))
            are_untitled = len(siblings) > 1 and all(
                line.block not in _HEADING_TAGS for line in first_lines
            )
            is_separate_from_body = n_paragraphs_before > 1 and (
                tag == "article" or are_untitled and is_wrapped
            )
            if is_separate_from_body or are_untitled and have_bylines:
                threads += [parent] if is_wrapped else siblings
        return threads

    def _is_signed(self, container: Container) -> bool:
        start, stop = self._spans[container]
        return stop - start > 1 and len(self._lines[start].text) <= _SIGNATURE_LENGTH

    def _text_in(self, container: Container) -> int:
        start, stop = self._spans[container]
        return self._text_before[stop] - self._text_before[start]


def unwrapped(lines: list[Line]) -> list[Line]:
    """Flatten containers that only subdivide ongoing text, moving their lines to an ancestor.

    This covers sections with paragraphs, tables, code and quotation wrappers, and single-paragraph
    wrappers under a headline that has no other paragraphs. None of these should cause a drop in the
    summed text density. Article elements are left as is, since their parts already count as
    continuous text.
    """
    first_headline = {}
    first_paragraph = {}
    prose_sections = set()
    merge_targets = {}
    for index, (_, length, block, container) in enumerate(lines):
        if block == "h1":
            first_headline.setdefault(container, index)
        elif length >= _PARAGRAPH_LENGTH:
            first_paragraph.setdefault(container, index)
            while _is_section(container) and container not in prose_sections:
                prose_sections.add(container)
                container = container.parent
    headline_only = {
        container
        for container in first_headline.keys() - first_paragraph.keys()
        if container.parent
    }
    inset_flags = (
        line.block in _INSET_TAGS or line.container.tag == "td" for line in lines
    )
    insets_before = list(accumulate(inset_flags, initial=0))

    for container, (start, stop) in _spans(lines).items():
        target = merge_targets.get(container.parent, container.parent)
        if (
            not target
            or container.mark
            or container.article
            or container.zone != target.zone
        ):
            continue
        follows_headline, follows_prose = (
            indices.get(target, start) < start
            for indices in (first_headline, first_paragraph)
        )
        is_section = container in prose_sections and (follows_headline or follows_prose)
        is_inset = (
            follows_prose and insets_before[stop] - insets_before[start] == stop - start
        )
        is_paragraph = stop - start == 1 and lines[start].block == "p"
        if (
            is_section
            or is_inset
            or is_paragraph
            and follows_headline
            and target in headline_only
        ):
            merge_targets[container] = target
            if container in first_paragraph and not follows_prose:
                first_paragraph[target] = first_paragraph[container]
    return [
        line._replace(container=merge_targets.get(line.container, line.container))
        for line in lines
    ]


def _is_section(container: Container) -> bool:
    """Return whether the container is a <section> or has the same label as its parent."""
    parent, label = container.parent, container.label
    return container.tag == "section" or bool(label and label == parent.label)


def _spans(lines: list[Line]) -> dict[Container, list[int]]:
    """Map each container with text to its [start, stop) line range, parents before children."""
    spans = {}
    for index, line in enumerate(lines):
        container, new_containers = line.container, []
        while container and container not in spans:
            new_containers.append(container)
            container = container.parent
        spans.update(
            (container, [index, index]) for container in reversed(new_containers)
        )
        spans[line.container][1] = index + 1
    for container, (_, stop) in reversed(spans.items()):
        if container.parent:
            spans[container.parent][1] = max(spans[container.parent][1], stop)
    return spans
