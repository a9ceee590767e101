"""Extract binary markup and layout features (cues) for each token of an HTML page.

Layout features are relative to the page's anchor: the container with the most body text under the
most prominent heading. Cues are not filter rules; the extractor learns their weights.
"""

import re
from collections import Counter, defaultdict
from functools import lru_cache

from churnledger.llm.html_tokens import CONTAINER_TAGS, Element, Page, Token

CUES = (
    "always",
    # Token type, if not plain text, and whether the token precedes the headline or the anchor.
    *"linked tag box_tag early".split(),
    # Properties of the anchor.
    *"no_headline top_headline brief_anchor anchor_in_furniture".split(),
    # Lowest common ancestor of the token and the anchor: its distance from the anchor and context.
    *"up up_twice beyond_headline beyond_article beyond_main beyond_section".split(),
    *"at_body in_article in_main".split(),
    # Elements on the path from that ancestor down to the token.
    *"twin headline down down_twice repeated link_list named id_partly_named".split(),
    *"sequel furniture header form article section table address".split(),
)
BIT = {cue: 1 << index for index, cue in enumerate(CUES)}

_TAG_CUES = dict.fromkeys("aside dialog footer menu nav".split(), BIT["furniture"]) | {
    name: BIT[name] for name in "header form article section table address".split()
}
# Words in a class, id or role that usually indicate boilerplate rather than article content.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer foot footer "
    "gdpr header legal login masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo recommended related replies reply search share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Prefixes of class names that describe the layout or topic, as in "has-sidebar".
_MODIFIER_PREFIXES = ("has-", "no-", "with-", "category-", "tag-")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MENU_LINKS, _MENU_LINKED_SHARE = 3, 0.8

# Word count multipliers for anchor selection, by preceding heading and by enclosing element.
_HEADING_FACTORS = {"h1": 20, "h2": 3, "h3": 1.5, "h4": 1.2}
_TITLE_FACTOR = 3
_CONTEXT_FACTORS = dict(
    furniture=0.02, named=0.15, repeated=0.4, in_article=2, in_main=2
)
# A heading is assigned to the first following text with this many words, which skips bylines.
_LEAD_WORDS = 8
_BRIEF_LINES = 2


def extract_cues(page: Page) -> list[int]:
    """Return a cue bitmask for each token in the page."""
    layout = _Layout(page)
    anchor, headline = layout.find_anchor()
    block_cues = layout.describe(anchor, headline)
    early_bit = BIT["early"]
    cues = []
    for token in page.tokens:
        if token.words and (headline or anchor) in (
            token.element.block,
            token.element.box,
        ):
            early_bit = 0
        if token.tag:
            type_cues = BIT["tag"] | BIT["box_tag"] * (token.tag in CONTAINER_TAGS)
        else:
            type_cues = BIT["linked"] * token.element.in_link
        cues.append(block_cues[token.element.block] | type_cues | early_bit)
    return cues


class _Layout:
    """The blocks of a page, with each block's own cues and those inherited from its ancestors."""

    def __init__(self, page: Page):
        self._page = page
        self._root, *self._blocks = (
            e for e in page.elements if e.block is e and not e.is_unread
        )
        plain_words = Counter()
        link_words = Counter()
        self._lines = defaultdict(set)
        link_counts = Counter(
            element.block for element in page.elements if element.is_link
        )
        for token in page.tokens:
            if token.words:
                (link_words if token.element.in_link else plain_words)[
                    token.element.block
                ] += token.words
                if token.element.block.name not in _HEADING_FACTORS:
                    self._lines[token.element.box].add(token.line)

        self._own, group_sizes = {self._root: 0}, Counter(
            map(_sibling_group_key, self._blocks)
        )
        for block in reversed(self._blocks):
            cues = _TAG_CUES.get(block.name, 0)
            cues |= _attribute_cues(
                *(block.values.get(key, "") for key in ("class", "id", "role"))
            )
            cues |= BIT["repeated"] * (
                block.box is block and group_sizes[_sibling_group_key(block)] > 2
            )
            is_link_dense = link_words[block] >= _MENU_LINKED_SHARE * (
                plain_words[block] + link_words[block]
            )
            has_links = link_counts[block] >= (
                1 if block.name == "div" else _MENU_LINKS
            )
            if block.name in CONTAINER_TAGS and has_links and is_link_dense:
                cues |= BIT["link_list"]
            else:
                for counts in (plain_words, link_words, link_counts):
                    counts[block.parent.block] += counts[block]
            self._own[block] = 0 if block.name == "body" else cues

        self._ambient = {self._root: 0}
        for block in self._blocks:
            inherited_cues = self._ambient[block.parent.block]
            self._ambient[block] = inherited_cues | self._own[block] | _role_cues(block)

    def find_anchor(self) -> tuple[Element, Element | None]:
        """Return the top container by weighted non-link word count, and its heading, if any."""
        word_counts = Counter()
        headings = {}
        heading = None
        for token in filter(lambda token: token.words, self._page.tokens):
            block, box = token.element.block, token.element.box
            if block.name in _HEADING_FACTORS:
                factor = self._prominence(token)
                if not (heading and heading[1].box is box and heading[0] > factor):
                    heading = factor, block
            elif not token.element.in_link:
                word_counts[box] += token.words
                if heading and self._may_head(heading[1], box, word_counts[box]):
                    headings[box] = max(
                        headings.get(box, heading), heading, key=lambda h: h[0]
                    )
                    heading = None if word_counts[box] >= _LEAD_WORDS else heading

        group_word_counts = Counter()
        for box, count in word_counts.items():
            group_word_counts[_sibling_group_key(box)] += count

        def score_candidate(box: Element) -> float:
            score = (
                headings[box][0] * group_word_counts[_sibling_group_key(box)]
                if box in headings
                else word_counts[box]
            )
            for cue, factor in _CONTEXT_FACTORS.items():
                score *= factor if self._ambient[box] & BIT[cue] else 1
            return score

        anchor = max(word_counts, key=score_candidate, default=self._root)
        factor, headline = headings.get(anchor, (1, None))
        return anchor, headline if factor > 1 else None

    def describe(self, anchor: Element, headline: Element | None) -> dict[Element, int]:
        """Return the cue bitmask of every block, relative to the anchor and headline."""
        ancestors = _ancestor_blocks(anchor)
        headline_ancestors = set(_ancestor_blocks(headline))
        page_cues = BIT["always"] | BIT["no_headline"] * (headline is None)
        page_cues |= BIT["top_headline"] * (
            headline is not None and headline.name == "h1"
        )
        page_cues |= BIT["anchor_in_furniture"] * bool(
            self._ambient[anchor] & BIT["furniture"]
        )
        page_cues |= BIT["brief_anchor"] * (len(self._lines[anchor]) <= _BRIEF_LINES)
        cues, boundary_cues = {}, 0
        for distance, block in enumerate(ancestors):
            ancestor_cues = (
                BIT["up"] * (distance > 0)
                | BIT["up_twice"] * (distance > 1)
                | boundary_cues
            )
            ancestor_cues |= self._ambient[block] & (BIT["in_article"] | BIT["in_main"])
            ancestor_cues |= BIT["at_body"] * (
                distance > 0 and block.name in ("html", "body")
            )
            ancestor_cues |= BIT["beyond_section"] * (
                distance > 0 and ancestors[distance - 1].name == "section"
            )
            cues[block] = page_cues | ancestor_cues
            boundary_cues |= BIT["beyond_headline"] * (block in headline_ancestors)
            boundary_cues |= BIT["beyond_article"] * (
                _role_cues(block) == BIT["in_article"]
            )
            boundary_cues |= BIT["beyond_main"] * (_role_cues(block) == BIT["in_main"])

        ancestor_keys = set(map(_sibling_group_key, ancestors))
        continuation_path = set(_ancestor_blocks(self._sequel(anchor)))
        for block in self._blocks:
            if block not in cues:
                branch_cues = cues[block.parent.block]
                if block.box is block:
                    branch_cues |= (
                        BIT["down_twice"] if branch_cues & BIT["down"] else BIT["down"]
                    )
                branch_cues |= BIT["twin"] * (
                    _sibling_group_key(block) in ancestor_keys
                )
                branch_cues |= BIT["sequel"] * (block in continuation_path)
                branch_cues |= (
                    BIT["headline"] if block in headline_ancestors else self._own[block]
                )
                cues[block] = branch_cues
        return cues

    def _sequel(self, anchor: Element) -> Element | None:
        """Find the next container of several lines after a short anchor, which may be an intro."""
        anchor_lines = self._lines[anchor]
        boilerplate_mask = BIT["furniture"] | BIT["named"] | BIT["link_list"]
        candidates = [
            box
            for box, lines in self._lines.items()
            if len(anchor_lines) <= _BRIEF_LINES < len(lines)
            and min(lines) > max(anchor_lines, default=0)
            and not self._ambient[box] & ~self._ambient[anchor] & boilerplate_mask
        ]
        return candidates[0] if candidates else None

    def _prominence(self, token: Token) -> float:
        """Return a heading's weight, boosting title matches and discounting linked site names."""
        heading = token.element.block
        text = " ".join(token.text.split())
        title = self._page.title
        if token.element.in_link and not self._ambient[heading] & BIT["in_article"]:
            return 1
        is_title = 3 * len(text) > len(title) and text in title
        return _HEADING_FACTORS[heading.name] * (_TITLE_FACTOR if is_title else 1)

    def _may_head(self, heading: Element, box: Element, word_count: int) -> bool:
        """Check whether `box` is the heading's container or has enough text in a similar context."""
        added_cues = self._ambient[box] & ~self._ambient[heading]
        removed_cues = self._ambient[heading] & ~self._ambient[box]
        enters_boilerplate = added_cues & (
            BIT["furniture"] | BIT["named"] | BIT["form"]
        )
        exits_context = removed_cues & (
            BIT["in_article"] | BIT["in_main"] | BIT["furniture"]
        )
        return box is heading.box or (
            word_count >= _LEAD_WORDS and not enters_boilerplate and not exits_context
        )


def _ancestor_blocks(block: Element | None) -> list[Element]:
    blocks = []
    while block:
        blocks.append(block)
        block = block.parent and block.parent.block
    return blocks


def _sibling_group_key(block: Element) -> object:
    """Return a key that groups siblings by tag and class. Only sections group without a class."""
    css_class = block.values.get("class")
    return (
        (block.parent, block.name, css_class)
        if css_class or block.name == "section"
        else block
    )


def _role_cues(block: Element) -> int:
    if block.name == "article" or block.values.get("itemprop") == "articleBody":
        return BIT["in_article"]
    return BIT["in_main"] * (block.name == "main" or block.values.get("role") == "main")


@lru_cache(maxsize=4096)
def _attribute_cues(classes: str, identifier: str, role: str) -> int:
    """Return the cues for boilerplate words in an element's class, id or role.

    A partial id match such as "related-work" gets a separate cue, as it may be a heading slug.
    """
    filtered_classes = " ".join(
        name for name in classes.split() if not name.startswith(_MODIFIER_PREFIXES)
    )
    class_role_words = set(
        map(str.lower, _NAME_PART_PATTERN.findall(f"{filtered_classes} {role}"))
    )
    id_words = set(map(str.lower, _NAME_PART_PATTERN.findall(identifier)))
    if class_role_words & _BOILERPLATE_WORDS or (
        id_words and id_words <= _BOILERPLATE_WORDS
    ):
        return BIT["named"]
    return BIT["id_partly_named"] * bool(id_words & _BOILERPLATE_WORDS)
