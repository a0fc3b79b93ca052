"""Generate synthetic training pages with known main text by placing paragraphs in random layouts.

Articles and boilerplate share the same source text, so a labeller cannot rely on topic or language.
"""

from html import escape
from random import Random

# Maps each boilerplate type to its typical tags and its typical class, id or role tokens.
BOILERPLATE_TYPES = {
    "menu": (
        "nav menu",
        "nav navbar navigation menu breadcrumb breadcrumbs pagination toolbar skip",
    ),
    "links": (
        "",
        "share sharing social tags links related recommended popular trending more",
    ),
    "header": ("header", "header masthead banner topbar logo brand branding hdr"),
    "footer": ("footer", "footer foot ftr copyright legal colophon contentinfo"),
    "sidebar": (
        "aside",
        "sidebar side aside widget rail complementary teaser related bio",
    ),
    "notice": (
        "dialog",
        "cookie cookies consent gdpr notice notification alert announcement popup modal overlay "
        "dialog newsletter subscribe paywall disclaimer hidden",
    ),
    "advert": (
        "",
        "ad ads adsbygoogle adv advert adverts advertisement advertising sponsor sponsored promo",
    ),
    "form": ("form", "form search login signup"),
    "comments": (
        "",
        "comment comments commentlist replies reply respond responses discussion",
    ),
}
# Common phrases that identify some boilerplate types when there is no semantic markup.
BOILERPLATE_PHRASES = {
    "footer": (
        "©",
        "© 2021",
        "Copyright",
        "Copyright ©",
        "All rights reserved.",
        "Powered by",
    ),
    "notice": (
        "This site uses cookies.",
        "We use cookies, and by continuing you agree.",
        "Please accept our privacy policy and terms.",
        "Subscribe to our newsletter.",
    ),
    "advert": ("Advertisement", "Sponsored", "Sponsored content"),
    "comments": (
        "Comments",
        "3 comments",
        "Reader comments",
        "Leave a reply",
        "Replies",
    ),
}
ARTICLE_TAGS = ("article", "main")
ARTICLE_WORDS = "article content entry main post story text body prose".split()
NEUTRAL_WORDS = (
    "wrapper wrap container layout row col inner box block bar page site user item list unit slot "
    "left right top bottom area section"
).split()
_PASSAGE_PATHS = (
    "h2 h3 h4 pre blockquote blockquote/p section/p ul/li ol/li dl/dd table/tr/td figure/figcaption"
).split()
_BOILERPLATE_ABOVE = ("header", "menu", "menu", "notice", "advert", "form", "sidebar")
_BOILERPLATE_WITHIN = ("advert", "links", "sidebar", "notice", "form", "menu")
_BOILERPLATE_BELOW = (
    "comments",
    "links",
    "sidebar",
    "advert",
    "form",
    "notice",
    "menu",
    "footer",
    "footer",
)


class SyntheticPageGenerator:
    """Generates random HTML pages from a pool of paragraphs."""

    def __init__(self, paragraphs: list[str], seed: int):
        self._prose = [text.split()[:120] for text in paragraphs]
        self._random, self._main = Random(seed), []

    def page(self) -> tuple[str, str]:
        """Generate a page and return its HTML and main text."""
        self._main = []
        is_semantic = self._chance(0.65)
        above, below = (
            self._surroundings(kinds, is_semantic) * self._chance(0.8)
            for kinds in (_BOILERPLATE_ABOVE, _BOILERPLATE_BELOW)
        )
        article = (
            self._article(is_semantic) if is_semantic or self._chance(0.85) else ""
        )
        if is_semantic and self._chance(0.3):
            boilerplate = self._clutter(self._random.choice(_BOILERPLATE_BELOW))
            article = self._marked(
                ARTICLE_TAGS[1:], ARTICLE_WORDS, article + boilerplate
            )
        return self._neutral(above + self._neutral(article) + below), "\n".join(
            self._main
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _several(self, generate, max_count: int) -> str:
        return "".join(generate() for _ in range(self._random.randint(1, max_count)))

    def _text(self, max_words: int = 120, is_main: bool = False) -> str:
        """Sample text, prefix a random number to make it unique, and occasionally add a link."""
        words = self._random.choice(self._prose)
        words = (
            words
            if len(words) <= max_words
            else words[: self._random.randint(1, max_words)]
        )
        words = [f"{self._random.getrandbits(24)}{words[0]}", *words[1:]]
        if is_main:
            self._main.append(" ".join(words))
        words = [escape(word) for word in words]
        if len(words) > 3 and self._chance(0.2):
            words[1] = f'<a href="/">{words[1]}'
            words[len(words) // 2] += "</a>"
        return " ".join(words)

    def _neutral(self, content: str) -> str:
        while self._chance(0.3):
            tag = self._random.choice(["div", "div", "div", "section", "td", "center"])
            content = (
                f'<{tag} class="{self._random.choice(NEUTRAL_WORDS)}">{content}</{tag}>'
            )
            content = f"<table><tr>{content}</tr></table>" if tag == "td" else content
        return content

    def _marked(self, tags: list[str], class_names: list[str], content: str) -> str:
        if tags and self._chance(0.4):
            tag = self._random.choice(tags)
            class_attr = (
                f' class="{self._random.choice(class_names)}"'
                if self._chance(0.3)
                else ""
            )
            return f"<{tag}{class_attr}>{content}</{tag}>"
        prefix = (
            self._random.choice(NEUTRAL_WORDS + ARTICLE_WORDS)
            if self._chance(0.3)
            else ""
        )
        tag = self._random.choice(["div", "div", "div", "section"])
        return f'<{tag} class="{prefix}-{self._random.choice(class_names)}">{content}</{tag}>'

    def _links(self, max_words: int) -> str:
        def generate_link() -> str:
            return f'<a href="/">{self._text(max_words).replace("</a>", "")}</a> '

        if self._chance(0.4):
            return f"<div>{self._several(generate_link, 6)}</div>"
        return f"<ul>{self._several(lambda: f'<li>{generate_link()}</li>', 6)}</ul>"

    def _remark(self, max_words: int = 120) -> str:
        tag = self._random.choice(
            ["p", "p", "p", "div", "div", "h3", "h2", "blockquote"]
        )
        return f"<{tag}>{self._text(max_words)}</{tag}>"

    def _comment(self) -> str:
        tag = self._random.choice(["div", "li", "article"])
        author = self._remark(3) * self._chance(0.6)
        return f"<{tag}>{author}{self._several(self._remark, 2)}</{tag}>"

    def _clutter(self, kind: str) -> str:
        if kind in ("menu", "links"):
            content = self._remark(4) * self._chance(0.3) + self._links(
                2 if kind == "menu" else 12
            )
        elif kind == "comments":
            content = self._remark(3) * self._chance(0.6) + self._several(
                self._comment, 3
            )
        elif kind == "form":
            content = f"{self._remark()}<label>{self._text(3)}</label>"
            content += f"<button>{self._text(2)}</button>"
        elif kind == "header" and self._chance(0.5):
            content = f"<h1>{self._text(5)}</h1>" + self._remark(12) * self._chance(0.5)
        else:
            content = (
                self._text() if self._chance(0.4) else self._several(self._remark, 3)
            )
            content += self._links(6) if self._chance(0.3) else ""
        return self._marked(
            *map(str.split, BOILERPLATE_TYPES[kind]), self._neutral(content)
        )

    def _unnamed(self, kind: str) -> str:
        heading = self._random.choice(["h2", "h3", "h4"])
        if kind not in BOILERPLATE_PHRASES:
            title = f"<{heading}>{self._text(6)}</{heading}>" * self._chance(0.4)
            return f"<div>{title}{self._links(self._random.choice([2, 12]))}</div>"
        phrase = self._random.choice(BOILERPLATE_PHRASES[kind])
        if kind == "comments":
            return f"<div><{heading}>{phrase}</{heading}>{self._several(self._comment, 3)}</div>"
        content = f"{phrase} {self._text(8)}"
        content = f"<p>{content}</p>" if self._chance(0.4) else content
        if self._chance(0.2):
            return f"<table><tr><td>{content}</td></tr></table>"
        return f"<div>{content}</div>"

    def _surroundings(self, kinds: tuple[str, ...], article_is_semantic: bool) -> str:
        """Generate the boilerplate above or below an article.

        Links and common phrases may lack semantic markup. Plain text may too, if the article has it.
        """
        generate = (
            self._unnamed
            if self._chance(0.15 if article_is_semantic else 0.5)
            else self._clutter
        )
        parts = [generate(kind) for kind in kinds if self._chance(0.3)]
        if self._chance(0.3):
            parts.insert(0, self._unnamed("links"))
        if article_is_semantic and self._chance(0.3):
            parts.append(f"<div>{self._several(self._remark, 2)}</div>")
        if self._chance(0.5):
            self._random.shuffle(parts)
        return "".join(map(self._neutral, parts))

    def _article(self, is_semantic: bool) -> str:
        title = f"<h1>{self._text(14, True)}</h1>" if self._chance(0.7) else ""
        if is_semantic and self._chance(0.25):
            tag = self._random.choice(["header", "header", "div"])
            prefix = self._random.choice(ARTICLE_WORDS)
            class_attr = (
                f' class="{prefix}-header"' if tag == "div" or self._chance(0.5) else ""
            )
            title = f"<{tag}{class_attr}>{title}</{tag}>"
        paragraph_tag = "p" if self._chance(0.85) else "div"
        body = self._several(
            lambda: self._passage(paragraph_tag), self._random.choice([2, 6, 16])
        )
        if self._chance(0.2):
            body += self._clutter(self._random.choice(["footer", "comments", "links"]))
        if not is_semantic:
            return f"<div>{title}{body}</div>" if self._chance(0.7) else title + body
        if title.startswith("<h1>") and self._chance(0.1):
            return title + self._marked([], ARTICLE_WORDS, body)
        body = self._marked([], ARTICLE_WORDS, body) if self._chance(0.2) else body
        return self._marked(ARTICLE_TAGS, ARTICLE_WORDS, title + self._neutral(body))

    def _passage(self, paragraph_tag: str) -> str:
        if self._chance(0.1):
            return self._clutter(self._random.choice(_BOILERPLATE_WITHIN))
        if self._chance(0.75):
            return f"<{paragraph_tag}>{self._text(is_main=True)}</{paragraph_tag}>"
        *outer_tags, tag = self._random.choice(_PASSAGE_PATHS).split("/")
        max_words = self._random.choice([8, 120])
        content = self._several(
            lambda: f"<{tag}>{self._text(max_words, True)}</{tag}>",
            1 + 2 * len(outer_tags),
        )
        for wrapper in reversed(outer_tags):
            content = f"<{wrapper}>{content}</{wrapper}>"
        return content
