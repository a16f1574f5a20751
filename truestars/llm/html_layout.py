"""Locate a page's main article and weight each line by its position.

Text density alone cannot distinguish an article from a long comment or a text-heavy sidebar. Lines
around the headline therefore keep their full weight, while lines elsewhere or marked as boilerplate
are down-weighted. Elements that contain the article are never down-weighted, whatever their names.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np

from truestars.llm.batches import offsets
from truestars.llm.html_hints import ADVERT_LABEL, COMMENTS_LABEL, FULL, SET_APART
from truestars.llm.html_lines import PROSE, Element, Line, Page

# An element with fewer dense lines may hold only the headline and lead, with the body in a sibling.
_BODY_LINES = 3

# Weights used when locating the article: for text under a heading that matches the page title,
# and, on pages without a headline, for text inside a SET_APART element.
_TITLE_WEIGHT, _WRAPPER_WEIGHT = 4, 0.5

_ROOT_TAGS = ("", "html", "body")
_SENTENCE_ENDS = tuple('.!?…。！？"”')


class Layout:
    """A page's `headline` line index, if any, and its per-line weights (`credit`).

    `is_dense` flags the lines classified as body text by text density alone.
    """

    def __init__(self, page: Page, is_dense: np.ndarray):
        self._page, self._lines = page, page.lines
        self._dense = is_dense & [not line.is_heading for line in page.lines]
        self._chars = np.array([line.own_chars for line in page.lines])
        self._labelled = _span_mask(
            len(is_dense), _find_comment_and_ad_spans(page.lines)
        )
        self._threads = list(self._signed_siblings())

        anchors = _article_heading(page)
        self.headline = self._find_headline(anchors)
        anchors += [] if self.headline is None else [self.headline]
        self.credit = np.zeros(len(is_dense))
        if (start := self._find_start(self._marked_credit(anchors))) is not None:
            content_root, body_idx = self._find_holder(
                start, self._marked_credit([*anchors, start])
            )
            in_article = _span_mask(
                len(is_dense), self._expected_spans(content_root, body_idx)
            )
            weights = self._marked_credit([*anchors, body_idx])
            self.credit = np.where(in_article, weights, np.minimum(weights, SET_APART))

    def _marked_credit(self, anchors: list[int]) -> np.ndarray:
        """Weight lines by markup, labels and comment threads, exempting anchor lines' wrappers."""
        element_weights = {None: FULL}
        for element in self._page.marked:
            wraps_anchor = 0 < element.credit <= SET_APART and any(
                map(element.holds, anchors)
            )
            element_weights[element] = min(
                FULL if wraps_anchor else element.credit,
                element_weights[element.marked],
            )
        weights = np.array([element_weights[line.marked] for line in self._lines])
        return np.where(
            self._in_posts(anchors), np.minimum(weights, SET_APART), weights
        )

    def _in_posts(self, anchors: list[int]) -> np.ndarray:
        """Flag lines labelled as comments or ads, or in a thread with no anchor line."""
        post_spans = [
            (post.start, post.stop)
            for thread in self._threads
            if not any(post.holds(anchor) for post in thread for anchor in anchors)
            for post in thread
        ]
        return self._labelled | _span_mask(len(self._lines), post_spans)

    def _signed_siblings(self) -> Iterator[list[Element]]:
        """Yield comment threads: similar siblings that each start with a byline.

        Siblings followed by more body text in their parent are not treated as a thread.
        """
        sibling_groups = defaultdict(list)
        for container in self._page.containers:
            if container.start < container.stop and container.tag not in (
                "section",
                "td",
            ):
                sibling_groups[container.container, container.form].append(container)
        char_offsets = offsets(self._chars)
        last_dense_idx = {}
        heading_offsets = offsets([line.is_heading for line in self._lines])
        for i in np.flatnonzero(self._dense):
            last_dense_idx[self._lines[i].container] = i

        def has_byline(container: Element) -> bool:
            first = self._lines[container.start]
            is_byline = first.block != "figcaption" and not first.text.endswith(
                _SENTENCE_ENDS
            )
            is_byline &= (
                heading_offsets[container.stop] == heading_offsets[container.start]
            )
            return (
                is_byline
                and first.own_chars
                < char_offsets[container.stop] - char_offsets[container.start + 1]
            )

        for (parent, _), siblings in sibling_groups.items():
            if len(siblings) > 1 and last_dense_idx.get(parent, 0) < siblings[-1].stop:
                if all(map(has_byline, siblings)):
                    yield siblings

    def _find_headline(self, article_heading: list[int]) -> int | None:
        """Return the index of the <h1> or title-matching heading with the most text under it."""
        lines = self._lines
        title = self._page.title
        weights = self._marked_credit(article_heading)
        headings = [i for i, line in enumerate(lines) if line.is_heading and weights[i]]
        in_title = (
            i for i in headings if weights[i] > SET_APART and lines[i].text in title
        )
        title_matches = [i for i in in_title if 3 * len(lines[i].text) >= len(title)]
        top_level = [i for i in headings if lines[i].block == "h1"] or article_heading
        if not (candidates := sorted({*title_matches, *top_level})):
            return None
        scores = np.add.reduceat(self._chars * weights, candidates)
        return candidates[
            np.argmax(
                scores * np.where(np.isin(candidates, title_matches), _TITLE_WEIGHT, 1)
            )
        ]

    def _text_lines(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (dense, prose) masks of the non-boilerplate lines after the headline."""
        eligible = (weights > SET_APART) & (self._chars > 0)
        eligible[: self.headline or 0] = False
        is_prose = [line.block in PROSE and not line.is_heading for line in self._lines]
        return eligible & self._dense, eligible & is_prose

    def _find_start(self, weights: np.ndarray) -> int | None:
        """Return the headline index if text follows, else a line in the top-scoring container."""
        if self.headline is not None and np.any(self._text_lines(weights)):
            return self.headline
        scores = (
            self._chars * np.maximum(weights, _WRAPPER_WEIGHT) * (weights >= SET_APART)
        )
        for preferred in (~self._in_posts([]), self._in_landmark(), self._dense):
            scores = scores * preferred if (scores * preferred).any() else scores
        return self._weightiest(scores, self.headline)

    def _find_holder(self, anchor: int, weights: np.ndarray) -> tuple[Element, int]:
        """Find the element enclosing an anchor line and its body text.

        Returns the element and the index of a line in its highest-scoring container.
        """
        is_body, is_prose = self._text_lines(weights)
        is_text = is_body | is_prose
        metrics = (is_body, is_body * self._chars, is_body & is_prose, is_text)
        prefix_sums = np.column_stack(list(map(offsets, metrics)))

        def sum_metrics(container: Element) -> np.ndarray:
            return prefix_sums[container.stop] - prefix_sums[container.start]

        content_root = self._lines[anchor].container
        for ancestor in _iter_enclosing_containers(content_root):
            num_lines, num_chars, _, has_text = sum_metrics(content_root)
            extra_lines, extra_chars, extra_prose, _ = sum_metrics(
                ancestor
            ) - sum_metrics(content_root)
            if num_lines >= _BODY_LINES or (
                has_text and content_root.article and not ancestor.article
            ):
                break
            if not has_text or (
                extra_chars > num_chars and (extra_lines > 1 or extra_prose)
            ):
                content_root = ancestor
        in_root = _span_mask(len(weights), [(content_root.start, content_root.stop)])
        return content_root, self._weightiest(
            self._chars * weights * (is_text & in_root), anchor
        )

    def _in_landmark(self) -> list[bool]:
        """Flag lines inside <main> or the page's only <article>."""
        containers = [line.container for line in self._lines]
        has_single_article = len({c.article for c in containers} - {None}) == 1
        return [bool(c.main or (has_single_article and c.article)) for c in containers]

    def _weightiest(self, scores: np.ndarray, default: int | None) -> int | None:
        """Return the index of the first nonzero-score line in the highest-scoring container."""
        totals, first_indices = defaultdict(float), {}
        for i in np.flatnonzero(scores).tolist():
            totals[self._lines[i].container] += scores[i]
            first_indices.setdefault(self._lines[i].container, i)
        return first_indices[max(totals, key=totals.get)] if totals else default

    def _expected_spans(
        self, content_root: Element, body_idx: int
    ) -> Iterator[tuple[int, int]]:
        """Yield the line spans expected to contain the article.

        Uses the <article> enclosing line `body_idx` if there is one. Otherwise falls back to its
        <main> or `content_root`, plus similarly structured sections and rows.
        """
        lines = self._lines
        container = self._lines[body_idx].container
        headline = self.headline
        if article := container.article:
            yield article.start, article.stop
            if headline is not None:
                shares_container = lines[headline].container.holds(body_idx)
                yield headline, headline + (
                    shares_container or not lines[article.start].is_heading
                )
            return
        scope = container.main or content_root
        ancestors = list(_iter_enclosing_containers(container))
        start = min(scope.start if headline is None else headline, body_idx)
        while (
            start > (0 if headline is None else scope.start)
            and lines[start - 1].is_heading
        ):
            start -= 1
        # If two parts share only the page root, do not assume the rest of the page is content.
        inner_ancestors = [
            ancestor for ancestor in ancestors if ancestor.tag not in _ROOT_TAGS
        ]
        shares_only_root = (
            scope.tag in _ROOT_TAGS and lines[start].container is not scope
        )
        yield start, (
            inner_ancestors[-1].stop
            if inner_ancestors and shares_only_root
            else scope.stop
        )

        sibling_keys = {
            (a.container, a.form) for a in ancestors if a.classes or a.tag == "section"
        }
        match_offsets = offsets(
            [line.container.form == container.form for line in self._lines]
        )
        for other in set(self._page.containers).difference(ancestors):
            if (other.container, other.form) in sibling_keys and other.tag != "td":
                if (
                    other.tag == "section"
                    or match_offsets[other.stop] > match_offsets[other.start]
                ):
                    yield other.start, other.stop


def _iter_enclosing_containers(container: Element | None) -> Iterator[Element]:
    while container:
        yield container
        container = container.container


def _span_mask(size: int, spans: Iterable[tuple[int, int]]) -> np.ndarray:
    depth_change = np.zeros(size + 1, int)
    for start, stop in spans:
        depth_change[start] += 1
        depth_change[stop] -= 1
    return depth_change.cumsum()[:-1] > 0


def _article_heading(page: Page) -> list[int]:
    """Return [heading index] if exactly one <article> starts with a heading, otherwise []."""
    articles = [c for c in page.containers if c.tag == "article" and c.start < c.stop]
    headings = [
        article.start for article in articles if page.lines[article.start].is_heading
    ]
    return headings if len(headings) == 1 else []


def _find_comment_and_ad_spans(lines: list[Line]) -> Iterator[tuple[int, int]]:
    """Yield the line spans of labelled comment sections and ad slots, including their labels."""
    heading_offsets = offsets([line.is_heading for line in lines])
    for i, line in enumerate(lines):
        container = line.container
        if line.block == "h1":
            continue
        if ADVERT_LABEL.fullmatch(line.text):
            is_ad_slot = container.start == i and container.stop - i <= 1 + _BODY_LINES
            yield i, (
                container.stop
                if is_ad_slot
                and heading_offsets[container.stop] == heading_offsets[i + 1]
                else i + 1
            )
        elif (
            line.is_heading
            and COMMENTS_LABEL.fullmatch(line.text)
            and i + 1 < container.stop
        ):
            # Skip article sections that merely discuss comments; they continue in plain paragraphs.
            if lines[i + 1].container is not container or lines[i + 1].block == "li":
                yield i, container.stop
