"""Main content extraction from web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Articles have a high text-to-tag ratio; menus and adverts have a low one. Each line's ratio is
Gaussian-smoothed over tag positions, so adjacent text boosts a short paragraph but not a tag-heavy
element. The ratios are then weighted by layout and split into two clusters to identify dense
lines. The output includes every region with a dense line. A region groups all lines with the same
container signature and layout weight, so short lines within the article are preserved.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from truestars.llm.batches import make_text_udf
from truestars.llm.html_hints import FULL, SET_APART
from truestars.llm.html_layout import Layout
from truestars.llm.html_lines import CONTAINERS, Line, parse_page

SMOOTHING_TAGS = 2.0


def main_text(html: Column | str, smoothing: float = SMOOTHING_TAGS) -> Column:
    """Extract article text from HTML, dropping menus, notices, adverts, forms and comments.

    Decodes character references, collapses whitespace, and joins blocks with a single space in
    document order. Returns an empty string for null pages and pages with no article. Malformed
    markup is parsed on a best-effort basis, and plain text is treated as an article.
    """

    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article(page, smoothing) for page in pages.to_pylist()], "string"
        )

    return make_text_udf(extract, "string")(html)


def extract_article(html: str, smoothing: float = SMOOTHING_TAGS) -> str:
    """Extract the main text from a single page."""
    page = parse_page(html)
    lines = page.lines
    if not any(line.own_chars for line in lines):
        return ""
    raw, smoothed = log_text_to_tag_ratios(lines, smoothing)
    layout = Layout(page, raw >= cluster_threshold(raw))
    levels = _apply_markup_weights(raw, smoothed, layout.credit)
    if not levels.any():
        return ""
    dense_mask = (levels >= cluster_threshold(levels)) & (levels > 0)
    regions = list(zip((line.container.form for line in lines), layout.credit))
    selected = {region for region, is_dense in zip(regions, dense_mask) if is_dense}
    keep_mask = [
        region in selected and not _is_menu(lines, i)
        for i, region in enumerate(regions)
    ]
    _resolve_headings(lines, keep_mask, layout)
    return " ".join(line.text for line, keep in zip(lines, keep_mask) if keep)


def log_text_to_tag_ratios(
    lines: list[Line], smoothing: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the raw and smoothed log text-to-tag ratio of each line.

    Lines with no tag between them, such as list items, share one ratio. The log scale prevents
    a single very long paragraph from forming its own cluster.
    """
    chars, tags = np.array([(line.own_chars, line.tags) for line in lines]).T
    tags[0] = max(tags[0], 1)
    group_ids = np.cumsum(tags > 0) - 1
    widths = tags[tags > 0]
    log_ratios = np.log1p(np.bincount(group_ids, chars) / widths)
    smoothed_per_tag = gaussian_smooth(np.repeat(log_ratios, widths), smoothing)
    smoothed = smoothed_per_tag[np.cumsum(widths) - (widths + 1) // 2]
    return log_ratios[group_ids] * (chars > 0), smoothed[group_ids] * (chars > 0)


def gaussian_smooth(values: np.ndarray, deviation: float) -> np.ndarray:
    """Return the Gaussian-weighted moving average of `values`."""
    radius = int(np.ceil(3 * deviation))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / max(deviation, 1e-9)) ** 2)
    crop = slice(radius, radius + len(values))
    return (
        np.convolve(values, kernel)[crop]
        / np.convolve(np.ones(len(values)), kernel)[crop]
    )


def cluster_threshold(levels: np.ndarray) -> float:
    """Return the threshold that splits `levels` into two clusters, with one centroid fixed at zero.

    Fixing the centroid avoids splitting a page that contains only article text.
    """
    threshold = levels.max() / 2
    while (new_threshold := levels[levels >= threshold].mean() / 2) < threshold:
        threshold = new_threshold
    return float(threshold)


def _apply_markup_weights(
    raw: np.ndarray, smoothed: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return weighted densities for clustering. Smoothing applies only to full-weight lines.

    Densities are capped at the article's maximum so that long comments cannot outweigh it.
    """
    levels = np.where(weights == FULL, np.maximum(raw, smoothed), raw)
    return (
        np.minimum(levels, levels[weights > SET_APART].max(initial=0) or np.inf)
        * weights
    )


def _is_menu(lines: list[Line], index: int) -> bool:
    """Return whether a line is link-only, excluding headings and isolated paragraphs or items."""

    def is_link_only(line: Line) -> bool:
        return line.link_chars > 0 and not (
            line.has_own_words or line.own_chars or line.is_heading
        )

    line = lines[index]
    if not is_link_only(line):
        return False
    neighbours = [
        other for other in lines[max(index - 1, 0) : index + 2] if other is not line
    ]
    is_container = line.block in CONTAINERS and line.block != "td"
    return is_container or any(
        other.block == line.block and is_link_only(other) for other in neighbours
    )


def _resolve_headings(lines: list[Line], keep_mask: list[bool], layout: Layout) -> None:
    """Update `keep_mask` in place so that headings are kept or dropped with their content.

    Headings are too short to classify by density.
    """
    has_later_content = False
    for i in reversed(range(len(lines))):
        line = lines[i]
        if line.is_heading and layout.credit[i] > SET_APART:
            precedes_content = i + 1 < len(lines) and keep_mask[i + 1]
            remains_selected = keep_mask[i] and (
                has_later_content or i + 1 == line.container.stop
            )
            keep_mask[i] = i == layout.headline or precedes_content or remains_selected
        has_later_content |= keep_mask[i]
