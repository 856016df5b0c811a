"""Main-text extraction from web pages, based on text density over blocks of lines.

Stripping the markup leaves one line per text block, including menus and footers, with blank lines
between containers. Line lengths are summed over a sliding window to measure text density. The
article runs from where the density rises sharply to where it drops back to zero.
"""

from __future__ import annotations

from collections import Counter
from itertools import pairwise
from math import sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from filmkin.llm.markup import Container, Line, strip_markup
from filmkin.llm.page_layout import PageLayout, unwrapped

# Score multipliers that favour the likelier article position when several regions are dense.
_HEADLINE_BONUS, _AFTER_HEADLINE_BONUS = 8, 3


class TextRegion(NamedTuple):
    """The line indices of a run of positive density, and whether it reaches the threshold."""

    places: range
    surges: bool


def extract_main_text(
    page: Column | str, window: int = 3, density_threshold: int = 80
) -> Column:
    """Extract the article from an HTML column as newline-separated text blocks in page order.

    Character references are decoded and whitespace within a block is collapsed. A region is dense
    if it has `density_threshold` characters within `window` lines, or reaches the page's peak
    density. Ties between regions go to the first.

    Returns an empty string for a null or empty page, or one without an article. Pages of any length
    or nesting depth are processed in full, including malformed markup. Rows are processed
    independently, so duplicates are preserved and empty input gives an empty result. Other columns
    are ignored.
    """

    @arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        texts = (
            extract_article(page.as_py() or "", window, density_threshold)
            for page in pages
        )
        return pa.array(texts, pa.string())

    return extract(page)


def extract_article(page: str, window: int = 3, density_threshold: int = 80) -> str:
    """Extract the article from a single page. See `extract_main_text`."""
    lines = unwrapped(strip_markup(page))
    if not lines:
        return ""
    layout = PageLayout(lines)
    regions = find_text_regions(layout, window, density_threshold)
    return "\n".join(
        lines[index].text for index in _select_article_lines(lines, layout, regions)
    )


def find_text_regions(
    layout: PageLayout, window: int, density_threshold: int
) -> list[TextRegion]:
    """Sum line weights over a sliding window and split the page wherever the sum is zero."""
    row_weights = np.zeros(layout.rows[-1] + 2)
    row_weights[layout.rows] = layout.weights
    density = np.convolve(row_weights, np.ones(window))
    cutoff = min(density_threshold, density.max())
    regions = []
    for run_start, run_end in np.flatnonzero(np.diff(density > 0)).reshape(-1, 2) + 1:
        start, stop = np.searchsorted(layout.rows, [run_start, run_end - window + 1])
        regions.append(
            TextRegion(range(start, stop), density[run_start:run_end].max() >= cutoff)
        )
    return regions


def _select_article_lines(
    lines: list[Line], layout: PageLayout, regions: list[TextRegion]
) -> list[int]:
    """Return the line indices of the top-scoring region and of regions continuing its container."""

    def sum_container_weights(region: TextRegion) -> Counter:
        by_container = Counter()
        for index in region.places:
            by_container[lines[index].container] += layout.weights[index]
        return by_container

    def get_h1_containers(region: TextRegion) -> set[Container]:
        return {
            lines[index].container
            for index in region.places
            if lines[index].block == "h1"
        }

    def score_region(previous: TextRegion, region: TextRegion) -> float:
        """Score a region, penalizing text spread over many containers, like teasers and comments.

        A region marked up as an article qualifies even if it is too short to be dense. Otherwise,
        a single line of suspected boilerplate never qualifies.
        """
        first_container = lines[region.places[0]].container
        is_notice = layout.doubt[first_container] and len(region.places) == 1
        if not first_container.article and (is_notice or not region.surges):
            return 0
        bonus = (
            _AFTER_HEADLINE_BONUS
            if get_h1_containers(previous) and not previous.surges
            else 1
        )
        bonus = _HEADLINE_BONUS if get_h1_containers(region) else bonus
        weights = sum_container_weights(region)
        return bonus * weights.total() / sqrt(len(weights))

    if not regions:
        return []
    adjacent_pairs = pairwise([TextRegion(range(0), False), *regions])
    previous, main_region = max(adjacent_pairs, key=lambda pair: score_region(*pair))
    if not score_region(previous, main_region):
        return []
    ((main_container, _),) = sum_container_weights(main_region).most_common(1)
    follows_headline = any(
        layout.doubt[container] is layout.doubt[main_container]
        for container in get_h1_containers(previous)
    )
    headline_region = (
        previous
        if follows_headline and not get_h1_containers(main_region)
        else main_region
    )
    headline_containers = get_h1_containers(headline_region)

    def is_in_main_container(index: int) -> bool:
        container = lines[index].container
        is_sibling = (
            container.kind is main_container.kind
            and container.parent in headline_containers
        )
        return is_sibling or layout.are_one(main_container, container)

    selected = []
    for region in regions:
        indices = region.places
        main_indices = list(filter(is_in_main_container, region.places))
        if main_indices and (region.surges or main_container.parent):
            # After more than a short lead, treat trailing nested containers as a comment thread.
            tail = lines[main_indices[-1] + 1 : indices.stop]
            is_nested = any(
                line.container.depth > main_container.depth + 1 for line in tail
            )
            has_comments = is_nested and len(main_indices) > 2
            selected += (
                range(indices.start, main_indices[-1] + 1) if has_comments else indices
            )
        elif region is headline_region:
            selected += indices
    # Links have zero weight, so link lists in the main container fall between regions. Add them back.
    interior_indices = (
        filter(is_in_main_container, range(selected[0], selected[-1]))
        if main_container.parent
        else ()
    )
    return sorted({*selected, *interior_indices})
