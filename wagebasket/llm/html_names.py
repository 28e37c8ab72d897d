"""Infer an element's role on the page from its tag and its class, id and role attributes.

A name made up only of role and layout words, such as ``cookie-bar``, *states* its role. A name that
also has other words is only a *hint*: ``acme-sidebar`` is a sidebar, but ``social-impact`` is a
topic.
"""

import re
from typing import NamedTuple

# Keywords in tags, classes, ids and role attributes that identify the role of a page section.
ROLE_WORDS = {
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pagination pager toc",
    "header": "header hdr masthead topbar logo brand branding",
    "footer": "footer foot ftr contentinfo copyright legal colophon imprint",
    "sidebar": "aside sidebar side rail widget complementary related recommended popular teaser",
    "notice": "dialog cookie cookies consent gdpr notice alert popup modal overlay disclaimer",
    "advert": "ad ads adbox adslot advert advertisement advertising banner promo sponsor sponsored",
    "form": "form button label select textarea search login signup subscribe newsletter",
    "comment": "comment comments cmt reply replies respond responses discussion disqus",
    "tools": "share sharing social tags byline meta toolbar",
    "content": "article main content entry post story prose",
}

# Keywords that describe a section's position or structure but not its role.
LAYOUT_WORDS = (
    """area bar block body bottom box buttons column container global group inner item
    left link links list outer page panel primary right row section secondary site slot text title
    top unit wrap wrapper""".split()
)

ROLE_BY_WORD = {
    word: role for role, words in ROLE_WORDS.items() for word in words.split()
}
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_KNOWN_WORD_PATTERN = "|".join([*ROLE_BY_WORD, *LAYOUT_WORDS])
_KNOWN_COMPOUND_PATTERN = re.compile(
    f"({_KNOWN_WORD_PATTERN})({_KNOWN_WORD_PATTERN})?s?"
)

# Role words that are distinctive enough to match as substrings, as in ``adsbygoogle``.
_EMBEDDED_HINT_PATTERN = re.compile(
    "|".join(
        [
            "nav$",
            "menu",
            "^ads",
            "^adbox",
            "^promo",
            *(w for w in ROLE_BY_WORD if len(w) > 5),
        ]
    )
)


class RoleSignals(NamedTuple):
    """An element's ``stated`` roles, its role ``hints``, and the ``other_words`` next to the hints.

    Hints matched as a substring of another word have a trailing asterisk.
    """

    stated: frozenset[str]
    hints: frozenset[str]
    other_words: frozenset[str]

    @property
    def is_suspect(self) -> bool:
        """Whether any signal suggests that the element is boilerplate."""
        return bool(self.stated - {"content"} or self.hints)


def parse_role_signals(tag: str, names: str) -> RoleSignals:
    """Parse an element's role signals. A stated boilerplate role overrides content and hints."""
    stated_roles = set()
    hints = set()
    other_words = set()
    for name in (tag, *names.split()):
        words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
        matches = {word: _KNOWN_COMPOUND_PATTERN.fullmatch(word) for word in words}
        unknown_words = {word for word in words if not matches[word]}
        role_words = {
            part
            for match in matches.values()
            if match
            for part in match.groups()
            if part in ROLE_BY_WORD
        }
        role_words |= {
            f"{part}*"
            for word in unknown_words
            for part in _EMBEDDED_HINT_PATTERN.findall(word)
        }
        boilerplate_words = {
            word for word in role_words if ROLE_BY_WORD[word.rstrip("*")] != "content"
        }
        if boilerplate_words and unknown_words:
            hints = hints | boilerplate_words
            other_words = other_words | unknown_words
        else:
            stated_roles |= {ROLE_BY_WORD[word.rstrip("*")] for word in role_words}
    if boilerplate_roles := stated_roles - {"content"}:
        return RoleSignals(frozenset(boilerplate_roles), frozenset(), frozenset())
    return RoleSignals(*map(frozenset, (stated_roles, hints, other_words)))
