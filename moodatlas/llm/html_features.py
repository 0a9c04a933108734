"""Extract hashed text, markup and position features for each block of a page.

This module does not classify blocks. Feature weights are learnt from labelled pages.
"""

import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

from moodatlas.llm.html_tokens import HEADINGS, Block, Element, Page

NUM_BUCKETS = 1 << 18

# Words that page templates commonly use in a class, id or role, grouped by what they usually identify.
NAME_CATEGORIES = {
    "advert": "ad ads adsbygoogle advert advertisement advertising adverts banner promo sponsor sponsored".split(),
    "comments": "comment commentlist comments disqus replies respond".split(),
    "footer": "colophon contentinfo copyright foot footer legal".split(),
    "header": "branding header logo masthead topbar".split(),
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination tags toolbar".split(),
    "notice": "consent cookie cookies gdpr modal newsletter popup share sharing signup subscribe".split(),
    "sidebar": "aside complementary rail sidebar teaser trending widget".split(),
    "story": "article content entry main post story".split(),
    "vague": "alert dialog discussion notice popular related reply responses search side social".split(),
}
# Words in those attributes that only describe layout, and prefixes that describe an element's content or state.
LAYOUT_WORDS = "area block body bottom box col container inner left list page right row site top wrap wrapper".split()
MODIFIER_WORDS = "category has is js no tag with without".split()
# Phrases that are typical of the boilerplate around an article.
BOILERPLATE_PHRASES = (
    "©",
    "advertisement",
    "all rights reserved",
    "cookie",
    "copyright",
    "newsletter",
    "powered by",
    "privacy policy",
    "sign up",
    "subscribe",
    "terms of use",
)

_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_CATEGORY_BY_WORD = {
    word: category for category, words in NAME_CATEGORIES.items() for word in words
}
_SEMANTIC_TAGS = frozenset(
    "address article aside blockquote code dialog figure footer form header label menu nav ol pre table ul".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Hints for containers that are not expected to hold the article body.
_PERIPHERAL_HINTS = frozenset(
    f"{relation} {hint}"
    for relation in ("own", "most")
    for hint in (
        "<aside>",
        "<dialog>",
        "<footer>",
        "<nav>",
        "advert 2",
        "comments 2",
        "footer 2",
        "notice 2",
    )
)
_MAX_NAME_FEATURES = 8
_AMOUNT_BINS = (1, 25, 60)
_SIZE_BINS = (2, 4, 8, 16, 40, 100)
_RATIO_BINS = (0.01, 0.3, 0.6, 0.95)
_MAX_TAGLINE_LENGTH = 40


class _ElementContext(NamedTuple):
    """An element's inherited context. ``branch`` is its outermost ancestor that does not contain the headline.

    ``flag`` is the strength of the boilerplate signal in its markup: none (0), ambiguous (1) or strong (2).
    """

    hints: frozenset[str] = frozenset()
    names: tuple[str, ...] = ()
    flag: int = 0
    article: Element | None = None
    in_main: bool = False
    in_code: bool = False
    branch: Element | None = None


def block_features(page: Page) -> Iterator[list[int]]:
    """Yield the features of each block, hashed into ``NUM_BUCKETS`` buckets.

    Most are crossed with the block's zone and boilerplate flag, since a long paragraph is a
    different signal in an article than in a container marked as a sidebar.
    """
    layout = _PageLayout(page)
    contexts = [layout.contexts[block.element] for block in page.blocks]
    zones = list(map(layout.zone, contexts))
    signatures = ["edge", *map(_block_signature, page.blocks), "edge"]
    prose_counts = list(map(layout.prose, page.blocks))
    words_before = Counter()
    words_left = Counter()
    sibling_words = Counter()
    for block, zone, word_count in zip(page.blocks, zones, prose_counts):
        words_left[zone] += word_count
        sibling_words[block.element.box.parent, block.element.box.name] += word_count
    side = "before" if layout.headline else "no headline"
    for i, (block, context, zone) in enumerate(zip(page.blocks, contexts, zones)):
        box, signature, lower_text = (
            block.element.box,
            signatures[i + 1],
            block.text.lower(),
        )
        container = box.parent or box
        phrase_count = min(
            2, sum(phrase in lower_text for phrase in BOILERPLATE_PHRASES)
        )
        if block is layout.headline or side == "headline":
            side = "headline" if block is layout.headline else "after"
        features = [
            "any",
            side,
            f"box {box.name} links {_link_density_bin(block)}",
            f"look {signature}",
            f"links {_link_density_bin(block)}",
            f"amount {bisect(_AMOUNT_BINS, prose_counts[i])} {side} small print {phrase_count > 0}",
            f"after {signatures[i]}",
            f"before {signatures[i + 2]}",
            f"container {_link_density_bin(container)} of {min(container.blocks, 3)}",
            f"small print {phrase_count} size {bisect(_SIZE_BINS, block.words) // 2}",
            f"small print {phrase_count} {side} last {words_left[zone] - prose_counts[i] < _AMOUNT_BINS[1]}",
            f"prose behind {bisect(_AMOUNT_BINS, words_before[zone])} ahead {bisect(_AMOUNT_BINS, words_left[zone])} {side}",
            f"prose ahead {bisect(_AMOUNT_BINS, words_left[zone])} {side}",
            f"prose in like boxes {bisect(_AMOUNT_BINS, sibling_words[box.parent, box.name])} small print {phrase_count > 0}",
            *context.hints,
            *layout.placement(context.branch, side),
        ]
        words_before[zone] += prose_counts[i]
        words_left[zone] -= prose_counts[i]
        context_hash = crc32(f"{zone} {context.flag}".encode())
        crossed_hashes = [
            crc32(feature.encode(), context_hash) % NUM_BUCKETS for feature in features
        ]
        base_features = (
            zone,
            f"flag {context.flag} links {_link_density_bin(block) // 2}",
            *context.hints,
            *context.names,
        )
        yield crossed_hashes + [
            crc32(feature.encode()) % NUM_BUCKETS for feature in base_features
        ]


class _PageLayout:
    """A page's headline and main content elements, used as reference points for position features."""

    def __init__(self, page: Page):
        self._page, *visible = (
            element for element in page.elements if element.blocks or not element.parent
        )
        self.contexts = {self._page: _ElementContext()}
        for element in visible:
            self.contexts[element] = _derive_context(
                element, self.contexts[element.parent]
            )
        self.headline = self._likeliest_headline(page)
        main = next(
            (element for element in visible if self.contexts[element].in_main), None
        )
        # Map each ancestor of the headline to its child on the path to the headline.
        ancestors = (
            list(self.headline.element.lineage()) if self.headline else [self._page]
        )
        self._spine = dict(zip(ancestors, [None, *ancestors]))
        self._shown = visible
        self._has_main = bool(main)
        self._relations = {}
        self._placements = {}
        self._chapters = _chapters(page)
        self._relate({"shared": ancestors[0], "around main": main})

        following_blocks = page.blocks[
            page.blocks.index(self.headline) if self.headline else 0 :
        ]
        self._article = self._principal_article(following_blocks)
        self._relate({"around article": self._article})
        self._relate({"around body": self._wrapped_body(following_blocks)})

    def prose(self, block: Block) -> int:
        """Return the block's non-link word count, or 0 if it is strongly flagged as boilerplate."""
        return (
            0
            if self.contexts[block.element].flag == 2
            else block.words - block.link_words
        )

    def zone(self, context: _ElementContext) -> str:
        """Return a block's location relative to the page's article and main elements."""
        if self._article and context.article is not self._article:
            return f"{'other' if context.article else 'beside'} {self._relations[self._article]}"
        if context.article:
            return "article" if self._article else "minor article"
        return (
            "main"
            if context.in_main
            else "beside main" if self._has_main else "unmarked"
        )

    def placement(self, branch: Element | None, side: str) -> list[str]:
        """Return features for a block's branch and the amount of text around the headline outside that branch."""
        if not branch:
            return ["on the headline's path"]
        if (branch, side) not in self._placements:
            sibling = self._spine[branch.parent]
            prose_count = (
                sibling.words - sibling.link_words - self.headline.words
                if sibling
                else 0
            )
            prefix = f"{side} told {bisect((1, 25), prose_count)}"
            signature = f"links {_link_density_bin(branch)} heading {branch.headings > 0} size {bisect((16, 100), branch.words)}"
            has_same_markup = sibling and (sibling.name, sibling.attributes) == (
                branch.name,
                branch.attributes,
            )
            self._placements[branch, side] = [
                prefix,
                f"{prefix} share {bisect(_RATIO_BINS, branch.words / self._page.words)}",
                f"{prefix} {branch.name}",
                f"{prefix} {signature}",
                f"{prefix} twin {has_same_markup and len(branch.attributes) + 1}",
                f"branch {signature}",
            ]
        return self._placements[branch, side]

    def _likeliest_headline(self, page: Page) -> Block | None:
        def score_heading(block: Block) -> tuple:
            context = self.contexts[block.element]
            is_h1 = block.element.box.name == "h1"
            in_title = block.text in page.title
            return (
                in_title or is_h1,
                in_title + context.in_main + bool(context.article),
                is_h1,
            )

        headings = (
            block for block in page.blocks if block.element.box.name in ("h1", "h2")
        )
        candidates = [block for block in headings if score_heading(block)[0]]
        word_counts = (
            _count_words_under_headings(page) if len(candidates) > 1 else Counter()
        )

        def is_site_name(block: Block) -> bool:
            return block.words <= 3 and word_counts[block] <= _MAX_TAGLINE_LENGTH

        return max(
            candidates,
            key=lambda block: (score_heading(block), not is_site_name(block)),
            default=None,
        )

    def _principal_article(self, blocks: list[Block]) -> Element | None:
        """Return the first <article> from the headline on, unless it starts with a link or follows the body text."""
        prose_count, seen = 0, {None}
        for block in blocks:
            context = self.contexts[block.element]
            can_start_article = (
                block is self.headline
                or block.link_words < block.words
                and not _is_peripheral(context)
            )
            if can_start_article and context.article not in seen:
                return (
                    context.article
                    if prose_count < _AMOUNT_BINS[1]
                    or 3 * prose_count < context.article.words
                    else None
                )
            seen.add(context.article)
            prose_count += self.prose(block) * bool(self.headline)
        return None

    def _wrapped_body(self, blocks: list[Block]) -> Element | None:
        """Return the element of the content zone's longest block if all prose there is flagged as boilerplate."""
        zone = "article" if self._article else "main" if self._has_main else "unmarked"
        blocks = [
            block for block in blocks if self.zone(self.contexts[block.element]) == zone
        ]
        if any(self.prose(block) >= _AMOUNT_BINS[1] for block in blocks):
            return None
        long_blocks = (
            block
            for block in blocks
            if block.words - block.link_words >= _AMOUNT_BINS[1]
        )
        candidates = (
            block.element
            for block in long_blocks
            if not _is_peripheral(self.contexts[block.element])
        )
        return max(candidates, key=lambda element: element.words, default=None)

    def _relate(self, anchors: dict[str, Element | None]) -> None:
        """Record each anchor's ancestors. Their names describe the whole page, so they set no boilerplate flag."""
        previous_count = len(self._relations)
        for relation, anchor in anchors.items():
            for element in anchor.lineage() if anchor else ():
                self._relations.setdefault(element, relation)
        for element in self._shown if len(self._relations) > previous_count else ():
            self.contexts[element] = self._described(element)

    def _described(self, element: Element) -> _ElementContext:
        """Return the element's inherited context merged with the signals from its own markup."""
        inherited = self.contexts[element.parent]
        context = self.contexts[element]
        branch = inherited.branch or (None if element in self._spine else element)
        if not element.attributes and element.name not in _SEMANTIC_TAGS:
            return context._replace(
                hints=inherited.hints,
                flag=inherited.flag,
                names=inherited.names,
                branch=branch,
            )
        has_most_text = 3 * (element.words - element.link_words) > 2 * (
            self._page.words - self._page.link_words
        )
        relation = self._relations.get(element, "most" if has_most_text else "own")
        hints = [f"{relation} <{element.name}>"] * (element.name in _SEMANTIC_TAGS)
        names = []
        is_content_header = element.name == "header" and (
            inherited.article or inherited.in_main
        )
        flag = 1 if is_content_header else 2 * (element.name in _BOILERPLATE_TAGS)
        # Classes inside code are for syntax highlighting, and heading or section ids are slugs of the heading text.
        is_anchor = element.name in HEADINGS or element in self._chapters
        for attribute in (
            ()
            if context.in_code
            else ("class", "role") if is_anchor else ("class", "id", "role")
        ):
            for word, category, strength in _classify_name_words(
                element.attributes.get(attribute, ""), attribute
            ):
                names.append(f"{relation} {attribute} {word}")
                hints += [
                    f"{relation} {category} {strength}",
                    f"{relation} {category} {attribute}",
                ] * bool(category)
                flag = max(flag, strength)
        return context._replace(
            hints=inherited.hints.union(hints) if hints else inherited.hints,
            flag=0 if element in self._relations else max(inherited.flag, flag),
            names=tuple(names[:_MAX_NAME_FEATURES]) or inherited.names,
            branch=branch,
        )


def _count_words_under_headings(page: Page) -> Counter[Block]:
    """Count the non-link words that follow each heading in its container, up to the next heading."""
    word_counts, heading = Counter(), None
    for block in page.blocks:
        box = block.element.box
        if box.name in HEADINGS:
            heading = block
        elif heading and heading.element.box.parent in (box, box.parent):
            word_counts[heading] += block.words - block.link_words
    return word_counts


def _chapters(page: Page) -> set[Element]:
    """Return generated outline sections: siblings with heading slugs as ids, at least one free of template words.

    Comment sections are excluded, because reader comments are often appended with the same markup.
    """
    section_categories = {}
    for block in page.blocks:
        box = block.element.box
        if box.name in HEADINGS and (
            words := _split_name(box.parent.attributes.get("id", ""))
        ):
            if words == _split_name(block.text):
                section_categories[box.parent] = set(map(_CATEGORY_BY_WORD.get, words))
    outlines = {
        (section.parent, section.name)
        for section, categories in section_categories.items()
        if categories == {None}
    }
    outline_sections = (
        section
        for section in section_categories
        if (section.parent, section.name) in outlines
    )
    return {
        section
        for section in outline_sections
        if "comments" not in section_categories[section]
    }


def _split_name(name: str) -> list[str]:
    return [word.lower() for word in _NAME_WORD.findall(name)]


def _derive_context(element: Element, inherited: _ElementContext) -> _ElementContext:
    is_article = (
        element.name == "article" or element.attributes.get("itemprop") == "articleBody"
    )
    return _ElementContext(
        article=inherited.article or (element if is_article else None),
        in_main=inherited.in_main
        or "main" in (element.name, element.attributes.get("role")),
        in_code=inherited.in_code or element.name in ("code", "pre"),
    )


def _classify_name_words(
    value: str, attribute: str
) -> Iterator[tuple[str, str | None, int]]:
    """Yield each word of a class, id or role with its category and boilerplate flag."""
    is_content = any(name in NAME_CATEGORIES["story"] for name in value.split())
    for name in value.split():
        words = _split_name(name)
        is_topic = attribute == "id" and not all(
            word in _CATEGORY_BY_WORD or word in LAYOUT_WORDS for word in words
        )
        for word in words:
            category = _CATEGORY_BY_WORD.get(word)
            is_ambiguous = (
                is_topic
                or is_content
                and len(words) > 1
                or category == "vague"
                or words[0] in MODIFIER_WORDS
            )
            yield word, category, (
                0 if category in (None, "story") else 1 if is_ambiguous else 2
            )


def _is_peripheral(context: _ElementContext) -> bool:
    return not context.hints.isdisjoint(_PERIPHERAL_HINTS)


def _link_density_bin(node: Block | Element) -> int:
    return bisect(_RATIO_BINS, node.link_words / node.words)


def _block_signature(block: Block) -> str:
    kind = "heading" if block.element.box.name in HEADINGS else "text"
    return f"{kind} size {bisect(_SIZE_BINS, block.words)} links {_link_density_bin(block)}"
