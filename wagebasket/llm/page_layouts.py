"""Generate labelled training pages by rendering synthetic articles in common site layouts.

Pages with explicit article markup provide their own labels, but don't represent pages without it.
Synthetic pages fill that gap by rendering the same components with semantic tags, descriptive
class names, or neither. Names are deliberately noisy in both directions: boilerplate names include
vendor-specific words, and article sections have topic names that resemble boilerplate.
"""

from collections.abc import Callable
from functools import partial
from random import Random
from string import ascii_lowercase

from wagebasket.llm.html_blocks import BLOCK_TAGS
from wagebasket.llm.html_features import BOILERPLATE_PHRASES
from wagebasket.llm.html_names import LAYOUT_WORDS, ROLE_WORDS

_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
    "content": "article",
}

# Roles whose keywords are also common words and can therefore appear in article topics.
_TOPICAL_ROLES = (
    "header",
    "footer",
    "sidebar",
    "notice",
    "form",
    "comment",
    "tools",
    "menu",
)


def compose_page(seed: int) -> tuple[str, str]:
    """Return the HTML and main text of a synthetic page. Deterministic for a given seed."""
    return _Composer(Random(seed)).page()


class _Composer:
    def __init__(self, rng: Random):
        self._random = rng
        self._style = rng.choice(["tags", "tags", "names", "names", "bare"])
        self._vocabulary = [
            "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9)))
            for _ in range(40)
        ]
        self._main_text: list[str] = []

    def page(self) -> tuple[str, str]:
        headline = self._words(2, 10)
        site_name = self._words(1, 3)
        top = self._some((self._notice, 0.3), (self._header, 0.7), (self._menu, 0.7))
        top += self._some((self._advert, 0.4))
        article = self._article(headline) if self._chance(0.96) else ""
        main_column = article + self._some(
            (self._tools, 0.2), (self._comments, 0.4), (self._form, 0.2)
        )
        main_column += self._some((self._teasers, 0.15))
        columns = [
            self._wrapped(main_column),
            self._some((self._sidebar, 0.6), (self._teasers, 0.1)),
        ]
        if self._chance(0.1):
            cells = self._random.sample([main_column, self._links(), self._prose()], 3)
            columns = [
                f"<table><tr>{''.join(f'<td>{cell}</td>' for cell in cells)}</tr></table>"
            ]
        self._random.shuffle(columns)
        bottom = self._some(
            (self._advert, 0.2), (self._footer, 0.85), (self._notice, 0.2)
        )
        body = self._wrapped(top + self._wrapped("".join(columns)) + bottom)
        title = self._random.choice(
            [headline, f"{headline} | {site_name}", site_name, ""]
        )
        body = article if article and self._chance(0.06) else body
        return f"<html><title>{title}</title><body>{body}</body></html>", "\n".join(
            self._main_text
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _some(self, *builders: tuple[Callable[[], str], float]) -> str:
        return "".join(
            builder() for builder, probability in builders if self._chance(probability)
        )

    def _several(
        self, builder: Callable[[], str], min_count: int, max_count: int
    ) -> str:
        return "".join(
            builder() for _ in range(self._random.randint(min_count, max_count))
        )

    def _words(self, min_words: int, max_words: int) -> str:
        count = self._random.randint(min_words, max_words)
        return " ".join(self._random.choices(self._vocabulary, k=count)).capitalize()

    def _prose(self, boilerplate_probability: float = 0.02) -> str:
        text = self._words(1, self._random.choice([8, 30, 60, 120]))
        if self._chance(boilerplate_probability):
            text = f"{self._words(1, 20)} {self._random.choice(BOILERPLATE_PHRASES)}"
        return text + "." * self._chance(0.8)

    def _link(self, max_words: int = 2) -> str:
        return f'<a href="/">{self._words(1, max_words)}</a> '

    def _links(self, max_words: int = 2) -> str:
        if self._chance(0.3):
            return self._several(lambda: self._link(max_words), 2, 6)
        return f"<ul>{self._several(lambda: f'<li>{self._link(max_words)}</li>', 2, 6)}</ul>"

    def _text(self, text: str) -> str:
        return f"<p>{text}</p>" if self._chance(0.6) else text

    def _part(self, role: str, inner_html: str, marked: bool = False) -> str:
        """Render a page component. If ``marked``, the markup shows its role even in a bare layout."""
        if (
            role == "form"
            or self._style == "tags"
            and role in _SEMANTIC_TAGS
            and self._chance(0.9)
        ):
            return f"<{_SEMANTIC_TAGS[role]}>{inner_html}</{_SEMANTIC_TAGS[role]}>"
        has_role_class = marked or self._style != "bare" and self._chance(0.85)
        class_name = self._role_name(role) if has_role_class else "box"
        tag = "section" if self._chance(0.15) else "div"
        if (
            has_role_class
            and role in ("advert", "notice", "tools")
            and self._chance(0.25)
        ):
            tag = self._random.choice(["span", "ins", "site-part"])
            return f'<br><{tag} class="{class_name}">{inner_html}</{tag}><br>'
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _role_word(self, role: str) -> str:
        return self._random.choice(
            [w for w in ROLE_WORDS[role].split() if w not in BLOCK_TAGS]
        )

    def _role_name(self, role: str) -> str:
        """Generate a class name for ``role``. Ads are more likely to get vendor-specific names."""
        templates = ["{role}", "{role}-{layout}", "{other}-{role}", "{role}{other}"]
        [template] = self._random.choices(
            templates, [4, 2, 3, 4] if role == "advert" else [14, 4, 2, 0.2]
        )
        layout_word, vendor_word = map(
            self._random.choice, (LAYOUT_WORDS, self._vocabulary)
        )
        return template.format(
            role=self._role_word(role), layout=layout_word, other=vendor_word
        )

    def _topic_name(self) -> str:
        """Generate a name for article content that incidentally contains a role keyword."""
        role_word = self._role_word(self._random.choice(_TOPICAL_ROLES))
        template = self._random.choice(["{0}-{1}", "{1}-{0}", "{0}{1}"])
        return template.format(role_word, self._random.choice(self._vocabulary))

    def _wrapped(self, inner_html: str) -> str:
        wrappers = (
            ["{}"] * 6 + ["<div>{}</div>"] * 3 + ["<table><tr><td>{}</td></tr></table>"]
        )
        if self._style != "bare":
            wrappers += ["<main>{}</main>", '<div id="content">{}</div>'] * 2
            wrappers += [
                f'<div class="with-{self._random.choice(list(ROLE_WORDS))}">{{}}</div>'
            ]
        return self._random.choice(wrappers).format(inner_html)

    def _menu(self) -> str:
        return self._part("menu", self._links())

    def _header(self) -> str:
        tag = self._random.choice(["h1", "h2", "div", "div"])
        site_name = self._link(3) if self._chance(0.6) else self._words(1, 3)
        extra_html = self._some(
            (lambda: self._text(self._words(3, 14)), 0.5), (self._menu, 0.4)
        )
        return self._part("header", f"<{tag}>{site_name}</{tag}>{extra_html}")

    def _notice(self) -> str:
        button = f"<button>{self._words(1, 2)}</button>" * self._chance(0.5)
        return self._part("notice", self._text(self._prose(0.6)) + button)

    def _advert(self, marked: bool = False) -> str:
        caption = "<p>Advertisement</p>" * self._chance(0.2)
        text = self._text(self._link(10) if self._chance(0.4) else self._prose(0.2))
        return self._part("advert", caption + text, marked)

    def _tools(self, marked: bool = False) -> str:
        inner_html = (
            self._text(self._words(2, 8))
            if marked and self._chance(0.5)
            else self._links(1)
        )
        return self._part("tools", inner_html, marked)

    def _form(self) -> str:
        fields = f"<label>{self._words(1, 4)}</label><input><button>{self._words(1, 2)}</button>"
        return self._part(
            "form", self._some((lambda: self._text(self._prose(0.4)), 0.6)) + fields
        )

    def _teasers(self) -> str:
        def build_teaser() -> str:
            role = self._random.choice(["content", "sidebar"])
            inner_html = f"<h3>{self._link(8)}</h3><p>{self._words(3, 30)}.</p>"
            return self._part(
                role,
                f"<article>{inner_html}</article>" if self._chance(0.3) else inner_html,
            )

        return self._wrapped(self._several(build_teaser, 1, 4))

    def _sidebar(self, marked: bool = False) -> str:
        if self._chance(0.3):
            return self._part("sidebar", self._text(self._prose()), marked)
        heading = f"<h3>{'Related' if self._chance(0.4) else self._words(1, 3)}</h3>"
        inner_html = heading * self._chance(0.7) + self._some(
            (lambda: self._links(8), 0.6),
            (lambda: self._text(self._prose()), 0.5),
            (self._teasers, 0.25),
        )
        return self._part("sidebar", inner_html, marked)

    def _comments(self, marked: bool = False) -> str:
        def build_comment() -> str:
            author = self._link() if self._chance(0.5) else self._words(1, 4)
            text = self._several(lambda: f"<p>{self._prose()}</p>", 1, 2)
            inner_html = f"<div>{author}</div>" * self._chance(0.7) + text
            return self._part("content" if self._chance(0.2) else "comment", inner_html)

        heading = f"<h3>{'Comments' if self._chance(0.7) else self._words(1, 3)}</h3>"
        inner_html = heading * self._chance(0.8) + self._several(build_comment, 1, 5)
        return self._part("comment", inner_html, marked)

    def _footer(self) -> str:
        inner_html = self._some((self._links, 0.5)) + self._text(self._prose(0.6))
        return self._part(
            "footer", inner_html + self._some((lambda: f"<p>{self._prose()}</p>", 0.3))
        )

    def _kept(self, tag: str, text: str) -> str:
        """Record and render main text, sometimes adding a link, class-tagged phrase or inline ad."""
        self._main_text.append(text)
        if tag in ("p", "li", "div", "br") and self._chance(0.2):
            link_start = self._random.randint(len(text) // 5, len(text) - 1)
            text = f'{text[:link_start]}<a href="/">{text[link_start:]}</a>'
        elif tag in ("p", "li") and text.count(" ") > 3 and self._chance(0.1):
            text = self._with_named_phrase(text.split(" "))
        elif tag == "p" and self._chance(0.06):
            text = self._with_inline_advert(text.split(" "))
        return f"{text}<br>" if tag == "br" else f"<{tag}>{text}</{tag}>"

    def _with_named_phrase(self, words: list[str]) -> str:
        role = self._random.choice(_TOPICAL_ROLES)
        tag = self._random.choice(["span", "a"])
        class_name = self._topic_name() if self._chance(0.5) else self._role_word(role)
        start = self._random.randrange(1, len(words) - 1)
        words[start] = f'<{tag} class="{class_name}">{words[start]}'
        words[min(start + self._random.randint(0, 4), len(words) - 2)] += f"</{tag}>"
        return " ".join(words)

    def _with_inline_advert(self, words: list[str]) -> str:
        class_name = self._role_name("advert" if self._chance(0.75) else "tools")
        index = self._random.choice(
            [0, len(words), self._random.randint(0, len(words))]
        )
        ad_text = self._words(1, 9) + "!" * self._chance(0.5)
        words.insert(index, f'<span class="{class_name}">{ad_text}</span>')
        return " ".join(words)

    def _article(self, headline: str) -> str:
        [paragraph_tag] = self._random.choices(["p", "div", "br"], [80, 12, 8])
        [depth] = self._random.choices([0, 1, 2], [90, 5, 5])

        def build_paragraph() -> str:
            return (
                "<div>" * depth
                + self._kept(paragraph_tag, self._prose())
                + "</div>" * depth
            )

        def build_group(parent_tag: str, child_tag: str, max_words: int) -> str:
            items = self._several(
                lambda: self._kept(child_tag, self._words(1, max_words)), 1, 4
            )
            return f"<{parent_tag}>{items}</{parent_tag}>"

        extra_builders = [
            lambda: self._kept(
                self._random.choice(["h2", "h2", "h3", "h4"]), self._words(1, 8)
            ),
            lambda: self._kept(
                self._random.choice(["pre", "blockquote"]), self._prose()
            ),
            lambda: build_group(self._random.choice(["ul", "ol"]), "li", 15),
            lambda: build_group("blockquote", "p", 20),
            lambda: build_group("figure", "figcaption", 20),
            lambda: build_group("dl", self._random.choice(["dt", "dd"]), 10),
            lambda: f"<table><tbody>{build_group('tr', 'th', 2)}{build_group('tr', 'td', 5)}</tbody></table>",
            lambda: build_topic_section(),
            *(
                partial(builder, marked=True)
                for builder in (self._advert, self._sidebar, self._tools)
            ),
        ]

        def build_passage() -> str:
            return build_paragraph() + (
                self._random.choice(extra_builders)() if self._chance(0.3) else ""
            )

        def build_topic_section() -> str:
            section_id = self._topic_name()
            tag = self._random.choice(["section", "section", "div"])
            title = (
                section_id.replace("-", " ").capitalize()
                if self._chance(0.5)
                else self._words(1, 6)
            )
            heading = (
                self._kept("h2", title)
                if self._chance(0.8 if "-" in section_id else 0.3)
                else ""
            )
            return f'<{tag} id="{section_id}">{heading}{self._several(build_paragraph, 1, 3)}</{tag}>'

        def build_section() -> str:
            if self._chance(0.4):
                return build_topic_section()
            heading = self._some((extra_builders[0], 0.7))
            tag = self._random.choice(["section", "div"])
            return f"<{tag}>{heading}{self._several(build_passage, 1, 3)}</{tag}>"

        headline_tag = "h1" if self._chance(0.85) else "h2"
        header = self._some((lambda: self._kept(headline_tag, headline), 0.88))
        header += self._some((lambda: self._tools(marked=True), 0.15))
        if header and self._chance(0.2):
            header = self._part("header", header)
        if self._chance(0.15):
            body = self._several(build_section, 2, 4)
        else:
            body = self._several(build_passage, 1, self._random.choice([1, 4, 10]))
            body = self._part("content", body) if self._chance(0.2) else body
        body += self._some(
            (lambda: self._comments(marked=True), 0.1), (self._form, 0.05)
        )
        body += self._some(
            (lambda: self._part("footer", self._prose(), marked=True), 0.1)
        )
        return (
            header + body
            if self._chance(0.06)
            else self._part("content", header + body)
        )
