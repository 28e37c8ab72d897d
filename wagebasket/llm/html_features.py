"""Block features for the extraction model, derived from ancestors, text and page position."""

import re
from collections import defaultdict
from dataclasses import dataclass

from wagebasket.llm.html_blocks import HEADINGS, Block, Element, Page
from wagebasket.llm.html_names import ROLE_BY_WORD

# Short captions that introduce a boilerplate section, in four languages.
CAPTION_PATTERN = re.compile(
    r"[\W\d]*(?:(?:reader |user )?comments?|responses?|replies|leave a (?:comment|reply)"
    r"|related(?: articles| posts| stories| links)?|most (?:read|popular)|you m\w+ also like"
    r"|advertisement|sponsored|newsletter|kommentare?|anzeige|werbung|commentaires?|publicité"
    r"|comentarios?|publicidad)[\W\d]*"
)

# Phrases that are common in notices and rare in articles.
BOILERPLATE_PHRASES = (
    *(
        "©",
        "all rights reserved",
        "privacy policy",
        "terms of",
        "powered by",
        "use cookies",
    ),
    *(
        "uses cookies",
        "subscribe",
        "sign up",
        "log in",
        "share this",
        "read more",
        "sponsored",
    ),
)
BOILERPLATE_TEXT_CHARS = 300

# Elements that structure text within a container and aren't containers themselves.
_TEXT_TAGS = HEADINGS | set(
    "p pre blockquote li ul ol dl dt dd figure figcaption".split()
)

# A block's relation to the previous block. The model has one transition matrix per relation.
FIRST, SAME_LINE, SAME_CONTAINER, OTHER_CONTAINER = RELATIONS = range(4)


@dataclass(slots=True)
class _TextStats:
    """Character counts for an element's subtree: non-link, link and proximity-weighted."""

    plain: float = 0.0
    linked: float = 0.0
    near: float = 0.0
    caption: bool | None = None
    opening: Block | None = None


def extract_block_features(page: Page) -> tuple[list[list[str]], list[int]]:
    """Return each block's feature names and its relation to the previous block."""
    if not page.blocks:
        return [], []
    containers = {}
    for element in page.elements:
        containers[element] = (
            containers[element.parent] if element.tag in _TEXT_TAGS else element
        )
    text_stats = _compute_text_stats(page, containers)
    headline = _find_headline(page)
    inherited = _extract_ancestor_features(page, text_stats, headline)

    features, relations, prev_container = [], [], None
    position = "before" if headline else "without"
    for i, block in enumerate(page.blocks):
        element = block.element
        container = containers[block.element]
        stats, (ancestor_features, role) = text_stats[container], inherited[element]
        block_features = [
            f"tag={element.tag}",
            f"role={role}&core={'core' in ancestor_features}&story={'story' in ancestor_features}",
            f"role={role}&heading={element.tag in HEADINGS}",
            f"headline={'is' if block is headline else position}",
            f"container_links={int(4 * stats.linked / (stats.plain + stats.linked))}",
            f"container_share={int(5 * stats.plain / (text_stats[page.elements[0]].plain + 1))}",
            f"edge={i == 0}&{i == len(page.blocks) - 1}",
        ]
        features.append(
            [
                *ancestor_features,
                *block_features,
                *_extract_text_features(block, page.title),
            ]
        )
        relation = SAME_CONTAINER if container is prev_container else OTHER_CONTAINER
        relations.append(
            FIRST if not i else relation if block.glue == "\n" else SAME_LINE
        )
        prev_container = container
        position = "after" if block is headline else position
    return features, relations


def _extract_text_features(block: Block, title: str) -> list[str]:
    text = block.text
    features = [
        f"length={min(len(text).bit_length(), 9)}",
        f"links={int(3 * block.link_share + 0.99)}",
        f"sentence={text[-1] in '.!?。'}",
    ]
    if block.element.is_inline:
        features.append(f"inline&in_sentence={block.is_in_sentence}")
    if len(text) <= BOILERPLATE_TEXT_CHARS:
        text_lower = text.lower()
        if any(phrase in text_lower for phrase in BOILERPLATE_PHRASES):
            features.append("stock_phrase")
        if _is_caption(text):
            features.append("caption")
        if title.startswith(text) and 3 * len(text) > len(title):
            features.append("opens_title")
    return features


def _extract_hint_features(
    element: Element, stats: _TextStats, in_story: bool
) -> list[str]:
    """Return features that indicate whether an element is named for its topic or for its role."""
    first_block = stats.opening
    signals = element.naming
    has_heading = first_block.element.tag in HEADINGS and not _is_caption(
        first_block.text
    )
    name_in_heading = has_heading and any(
        word in first_block.text.lower() for word in signals.other_words
    )
    is_prose = stats.plain > 60 + 4 * stats.linked
    return [
        f"hinted&story={in_story}&headed={has_heading}&echoed={name_in_heading}",
        f"hinted&story={in_story}&prose={is_prose}&inline={element.is_inline}",
        f"hinted&story={in_story}&tag={element.tag}&links={stats.linked > stats.plain}",
        *(
            f"hint={ROLE_BY_WORD[hint.rstrip('*')]}&embedded={'*' in hint}"
            for hint in signals.hints
        ),
    ]


def _is_caption(text: str) -> bool:
    return len(text) < 40 and CAPTION_PATTERN.fullmatch(text.lower()) is not None


def _compute_text_stats(
    page: Page, containers: dict[Element, Element]
) -> dict[Element, _TextStats]:
    text_stats = defaultdict(_TextStats)
    for block in page.blocks:
        link_chars = len(block.text) * block.link_share
        plain_chars = len(block.text) - link_chars
        container = containers[block.element]
        text_stats[block.element].plain += plain_chars
        text_stats[block.element].linked += link_chars
        text_stats[container].near += plain_chars
        if text_stats[container].caption is None:
            text_stats[container].caption = _is_caption(block.text)
        element = block.element
        while element and not text_stats[element].opening:
            text_stats[element].opening, element = block, element.parent
    for element in reversed(page.elements[1:]):
        text_stats[element.parent].plain += text_stats[element].plain
        text_stats[element.parent].linked += text_stats[element].linked
    # Propagate half of a container's count to its nearest ancestor that isn't just a wrapper.
    non_wrapper_ancestors = {page.elements[0]: None}
    for element in page.elements[1:]:
        is_wrapped = text_stats[element.parent].plain == text_stats[element].plain
        non_wrapper_ancestors[element] = (
            non_wrapper_ancestors[element.parent] if is_wrapped else element.parent
        )
        text_stats[non_wrapper_ancestors[element]].near += text_stats[element].near / 2
    return text_stats


def _find_headline(page: Page) -> Block | None:
    """Find the likely headline, preferring a title prefix, then an ``h1``, then non-link text."""

    def rank_heading(block: Block) -> tuple:
        is_title_prefix = page.title.startswith(block.text)
        return (
            is_title_prefix,
            block.element.tag == "h1",
            block.link_share < 0.5,
            len(block.text),
        )

    best = max(
        (b for b in page.blocks if b.element.tag in HEADINGS),
        key=rank_heading,
        default=None,
    )
    return best if best and any(rank_heading(best)[:2]) else None


def _get_ancestor_chain(element: Element | None) -> set[Element]:
    ancestors = set()
    while element:
        ancestors.add(element)
        element = element.parent
    return ancestors


def _extract_ancestor_features(
    page: Page, text_stats: dict[Element, _TextStats], headline: Block | None
) -> dict[Element, tuple[frozenset[str], str]]:
    """Map each element to the features its descendants inherit and to its innermost role.

    The *core* is the container with the most direct text, down-weighting text under a boilerplate
    role and up-weighting text near the headline. The *story* is the lowest common ancestor of the
    core and the headline. Roles on the core's ancestors get separate features, since a name such as
    ``with-sidebar`` doesn't make a wrapper a sidebar.
    """
    roles = {element: element.naming.stated for element in page.elements}
    headline_ancestors = _get_ancestor_chain(headline and headline.element)
    page_stats = text_stats[page.elements[0]]
    weights = {None: 1.0}
    for element in page.elements:
        stats = text_stats[element]
        is_wrapper = (
            element in headline_ancestors or stats.plain >= 0.98 * page_stats.plain
        )
        is_boilerplate = (
            roles[element] - {"content"} or stats.caption
        ) and not is_wrapper
        hint_penalty = 0.1 if element.naming.hints and not is_wrapper else 1
        weights[element] = (
            0.001 if is_boilerplate else hint_penalty * weights[element.parent]
        )

    def score_core_candidate(element: Element) -> float:
        is_content = "content" in roles[element]
        has_headline = element in headline_ancestors and element.tag not in (
            "html",
            "body",
        )
        is_headline_parent = headline is not None and element is headline.element.parent
        return (
            text_stats[element].near
            * weights[element]
            * 3 ** (is_content + has_headline + is_headline_parent)
        )

    core = max(page.elements, key=score_core_candidate)
    core_ancestors = _get_ancestor_chain(core)
    common_ancestors = core_ancestors & headline_ancestors
    story = next(
        (element for element in reversed(page.elements) if element in common_ancestors),
        core,
    )

    inherited = {None: (frozenset(), "none")}
    for element in page.elements:
        features, role = inherited[element.parent]
        if element in core_ancestors:
            new_features = {f"around={name}" for name in roles[element]}
            new_features.update(
                name
                for name, target in (("core", core), ("story", story))
                if target is element
            )
            role = "content" if "content" in roles[element] else role
        else:
            new_features = {
                f"under={element.tag}",
                *(f"within={name}" for name in roles[element]),
            }
            if element.naming.hints and text_stats[element].opening:
                new_features.update(
                    _extract_hint_features(
                        element, text_stats[element], "story" in features
                    )
                )
            if element.is_inline:
                new_features.update(f"inline={name}" for name in roles[element])
            if roles[element] - {"content"}:
                new_features.add("set_aside")
            if text_stats[element].caption:
                new_features.add("under_caption")
            role = (
                "hinted" if element.naming.hints else min(roles[element], default=role)
            )
        inherited[element] = (
            features if new_features <= features else features | new_features
        ), role
    return inherited
