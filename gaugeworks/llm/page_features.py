"""Compute named features for each DOM node of a page, for use by the content extraction model.

Most features are prefixed with the node's *zone*, because the meaning of a structure depends on where it appears:

- ``cued``: inside an element whose tag or name suggests boilerplate, such as a menu or an advert;
- ``marked`` and ``beside``: inside and outside the element that the page marks up as its article;
- ``core`` and ``around``: on a page without such markup, inside and outside the element with most of the prose;
- ``flat``: anywhere on a page whose prose is directly in the body.
"""

from collections.abc import Sequence

from gaugeworks.llm.dom import BLOCK_TAGS, HEADING_TAGS, TEXT_TAG, WIDGET_TAGS, Node

# Tags, and tokens in class names, ids and roles, that indicate boilerplate.
_BOILERPLATE_TAGS = WIDGET_TAGS | {
    "aside",
    "dialog",
    "footer",
    "form",
    "header",
    "menu",
    "nav",
    "search",
}
_BOILERPLATE_NAMES = frozenset(
    """ad ads adsense advert advertisement advertising adverts alertdialog banner breadcrumb breadcrumbs comment
    commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion disqus
    foot footer gdpr header login masthead menu menubar modal nav navbar navigation newsletter notice overlay pager
    pagination popup promo recommended related replies reply respond share sharing sidebar signup social sponsor
    sponsored subscribe toolbar topbar topnav widget""".split()
)
_ARTICLE_NAMES = frozenset("article content entry main post story".split())
# Tokens that mark a name such as "has-sidebar" or "category-social" as a modifier rather than the element's purpose.
_MODIFIER_NAMES = frozenset("category has layout no tag with without".split())
_STRUCTURAL_TAGS = _BOILERPLATE_TAGS | {"article", "main", "section"}
_CONTAINER_TAGS = _STRUCTURAL_TAGS - WIDGET_TAGS | {"body", "center", "div", "td"}

# Phrases that identify a short text as a notice.
NOTICE_PHRASES = (
    "©",
    "advertisement",
    "all rights reserved",
    "cookies",
    "privacy policy",
    "sign up",
    "subscribe",
)
_MAX_NOTICE_CHARS = 200

# A node's role relative to its parent: an ordinary child, flagged boilerplate, or the start of the article.
PLAIN, CUED, OPENING = ROLES = range(3)


class PageOutline:
    """A page's nodes and their zones. ``ignore_hints`` treats the page as having no names or semantic tags."""

    def __init__(self, nodes: Sequence[Node], ignore_hints: bool = False):
        self.nodes = nodes
        self._parents = [node.parent for node in nodes]
        self._tags = [
            "div" if ignore_hints and node.tag in _STRUCTURAL_TAGS else node.tag
            for node in nodes
        ]
        self._names = [frozenset() if ignore_hints else node.names for node in nodes]
        self._own_chars = [len(node.text.strip()) for node in nodes]
        own_prose_chars = [
            max(chars - node.link_chars, 0)
            for chars, node in zip(self._own_chars, nodes)
        ]

        self._cues = self._find_cues(own_prose_chars)
        in_boilerplate = self._inherited(self._cues)
        self._prose = self._summed(
            [
                0 if is_boilerplate else chars
                for is_boilerplate, chars in zip(in_boilerplate, own_prose_chars)
            ]
        )
        titles = [
            idx
            for idx, tag in enumerate(self._tags)
            if tag == "h1" and self._prose[idx]
        ]
        landmarks = self._find_landmarks(in_boilerplate, titles)
        self._regions = landmarks or {self._find_core(titles)}
        self._headline = self._find_headline(titles)

        in_content = self._inherited(
            [idx in self._regions or idx == self._headline for idx in range(len(nodes))]
        )
        inner_zone, outer_zone = (
            ("marked", "beside")
            if landmarks
            else ("flat" if 0 in self._regions else "core", "around")
        )
        self.zones = [
            "cued" if is_boilerplate else inner_zone if is_content else outer_zone
            for is_boilerplate, is_content in zip(in_boilerplate, in_content)
        ]

    def roles(self) -> list[int]:
        """Return the role of each node."""
        content_roots = self._regions | {self._headline}
        return [
            CUED if cue else OPENING if idx in content_roots else PLAIN
            for idx, cue in enumerate(self._cues)
        ]

    def features(self) -> list[list[str]]:
        """Return the feature names for each node."""
        chars = self._summed(self._own_chars)
        link_chars = self._summed([node.link_chars for node in self.nodes])
        features_by_node = []
        for idx, (node, tag, zone) in enumerate(
            zip(self.nodes, self._tags, self.zones)
        ):
            link_density = ("few", "some", "many", "many")[
                min(3 * link_chars[idx] // max(chars[idx], 1), 3)
            ]
            if tag == TEXT_TAG:
                length_bucket = min(chars[idx].bit_length() // 2, 5)
                features = [
                    f"{zone} text",
                    f"{zone} text length {length_bucket}",
                    f"{zone} text with {link_density} links",
                ]
                if node.text.rstrip().endswith((".", "!", "?", "。")):
                    features.append(f"{zone} sentence")
                if zone not in ("marked", "cued") and chars[idx] < _MAX_NOTICE_CHARS:
                    features += (
                        f"notice {phrase}"
                        for phrase in NOTICE_PHRASES
                        if phrase in node.text.lower()
                    )
            else:
                features = [
                    f"{zone} {tag}",
                    *(f"name {name}" for name in sorted(self._names[idx])),
                ]
                if tag in BLOCK_TAGS:
                    features.append(f"{zone} block with {link_density} links")
            features_by_node.append(features)
        return features_by_node

    def _find_cues(self, own_prose_chars: list[int]) -> list[bool]:
        """Flag boilerplate elements. One that wraps the whole article is not flagged for its tag or name."""
        tags, parents = self._tags, self._parents
        prose_chars = self._summed(
            [
                0 if tags[parent] in HEADING_TAGS else chars
                for parent, chars in zip(parents, own_prose_chars)
            ]
        )
        title_counts = self._summed([tag == "h1" for tag in tags])
        landmark_counts = self._summed(
            [
                tag == "main" or tag == "article" and count > 0
                for tag, count in zip(tags, title_counts)
            ]
        )
        in_article = self._inherited([tag == "article" for tag in tags])
        in_main = self._inherited([tag == "main" for tag in tags])
        cues = [False]
        for idx in range(1, len(tags)):
            tag, names, parent = tags[idx], self._names[idx], parents[idx]
            boilerplate_hints = names & _BOILERPLATE_NAMES | (
                {tag} if tag in _BOILERPLATE_TAGS else set()
            )
            if (
                in_article[idx]
                or names & _ARTICLE_NAMES - {"main"}
                or in_main[idx]
                and title_counts[idx]
            ):
                boilerplate_hints -= {"header"}
            has_most_prose = 2 * prose_chars[idx] > prose_chars[
                0
            ] and tag not in _BOILERPLATE_TAGS - {"form"}
            wraps_article = (
                landmark_counts[idx]
                or has_most_prose
                and (title_counts[idx] or names & _MODIFIER_NAMES)
            )
            # The HTML standard uses nested <article> elements for user comments.
            is_reply = (
                tag == "article"
                and in_article[parent]
                and prose_chars[idx] < prose_chars[parent]
            )
            cues.append(
                self.nodes[idx].hidden
                or bool(boilerplate_hints or is_reply)
                and not wraps_article
            )
        return cues

    def _find_landmarks(
        self, in_boilerplate: list[bool], titles: list[int]
    ) -> set[int]:
        """Return the indices of ``<article>`` elements other than teasers, falling back to ``<main>`` elements."""
        articles = [
            idx
            for idx, tag in enumerate(self._tags)
            if tag == "article" and not in_boilerplate[idx]
        ]
        title_counts = self._summed(
            [
                tag == "h1" and not is_boilerplate
                for tag, is_boilerplate in zip(self._tags, in_boilerplate)
            ]
        )
        max_prose_chars = max((self._prose[idx] for idx in articles), default=0)
        primary_articles = {idx for idx in articles if title_counts[idx]}
        if not primary_articles and (
            not titles or 2 * max_prose_chars >= self._prose[0]
        ):
            primary_articles = {
                idx for idx in articles if 4 * self._prose[idx] >= max_prose_chars
            }
        return primary_articles or {
            idx
            for idx, tag in enumerate(self._tags)
            if tag == "main" and not in_boilerplate[idx]
        }

    def _find_core(self, titles: list[int]) -> int:
        """Return the index of the innermost container with more than two thirds of the prose.

        A container with a title or an article-like name takes priority and only needs more than half.
        """
        title_counts = self._summed(
            [tag == "h1" and chars > 0 for tag, chars in zip(self._tags, self._prose)]
        )
        candidates = [
            idx
            for idx, tag in enumerate(self._tags)
            if idx and tag in _CONTAINER_TAGS and 2 * self._prose[idx] > self._prose[0]
        ]
        preferred = [idx for idx in candidates if title_counts[idx]] if titles else []
        preferred = preferred or [
            idx for idx in candidates if self._names[idx] & _ARTICLE_NAMES
        ]
        return max(
            preferred
            or [idx for idx in candidates if 3 * self._prose[idx] > 2 * self._prose[0]],
            default=0,
        )

    def _find_headline(self, titles: list[int]) -> int | None:
        """Return the index of the title just before the article, unless the article starts with its own heading."""
        start = min(self._regions)
        first_text = next(
            (idx for idx in range(start, len(self.nodes)) if self._own_chars[idx]), 0
        )
        if self._tags[self._parents[first_text]] in HEADING_TAGS:
            return None
        contains_article = self._summed(
            [idx == start for idx in range(len(self.nodes))]
        )
        return max(
            (
                idx
                for idx in titles
                if idx < start and contains_article[self._parents[idx]]
            ),
            default=None,
        )

    def _summed(self, values: Sequence[int]) -> list[int]:
        """Return each node's subtree sum: its own value plus those of all its descendants."""
        totals = list(values)
        for idx in range(len(totals) - 1, 0, -1):
            totals[self._parents[idx]] += totals[idx]
        return totals

    def _inherited(self, flags: Sequence[bool]) -> list[bool]:
        """Return whether each node or any of its ancestors is flagged."""
        flags = list(flags)
        for idx in range(1, len(flags)):
            flags[idx] = flags[idx] or flags[self._parents[idx]]
        return flags
