"""Generate training examples for the block labeller from an unlabelled corpus.

Pages with semantic article markup are weakly labelled from that markup. Their texts are also
rendered into synthetic pages with common layouts, some with non-semantic markup, where the labels
are known by construction. This trains the labeller to rely on position, length and neighbouring
blocks when tag and class names are uninformative.
"""

import html
import random
from collections.abc import Sequence

from footfall.llm.html_blocks import Page, read_page

# Page section -> (semantic HTML tags, commonly used class names).
PAGE_SECTIONS = {
    "article": (
        "article main",
        "article article-body content entry-content main post story text",
    ),
    "frame": (
        "div section",
        "col container content inner layout main page row site wrap wrapper",
    ),
    "header": ("header", "banner branding header logo masthead site-header topbar"),
    "menu": (
        "nav",
        "breadcrumb breadcrumbs menu nav navbar navigation pager pagination tags",
    ),
    "share": ("aside nav", "share share-bar sharing social social-links"),
    "sidebar": (
        "aside",
        "complementary popular rail recommended related side sidebar widget",
    ),
    "notice": (
        "aside dialog",
        "alert consent cookie cookies gdpr hidden modal notice popup",
    ),
    "advert": ("aside", "ad ad-slot ads advert advertisement promo sponsor sponsored"),
    "form": ("form", "login newsletter search signup subscribe"),
    "comments": ("", "comment-list comments discussion disqus replies responses"),
    "comment": ("", "comment comment-body reply"),
    "footer": (
        "footer",
        "colophon contentinfo copyright foot footer legal site-footer",
    ),
}

# Common boilerplate phrases for each page section.
BOILERPLATE_PHRASES = {
    "menu": "Home|News|About us|Contact|Privacy policy|Terms of use|Log in|Next|Skip to content",
    "share": "Share|Share this article|Tweet|Email|Print|Follow us",
    "sidebar": "Related articles|Most read|You may also like|Categories|Archive|Recent posts",
    "notice": "We use cookies to improve your experience.|Accept all|Please enable JavaScript.",
    "advert": "Advertisement|Sponsored|Buy now and save 20%!|Click here for a special offer",
    "form": "Subscribe to our newsletter|Your email address|Search|Sign up|Submit|Leave a reply",
    "comments": "Comments|3 comments|Join the discussion|Reader comments",
    "comment": "Reply|Like|Report|2 hours ago|Anonymous says:|wrote on 12 May",
    "footer": "© 2024 All rights reserved.|Copyright|Powered by|Back to top|Imprint",
}


def _section_selectors(*sections: str) -> frozenset[str]:
    tags, class_names = (
        " ".join(PAGE_SECTIONS[section][i] for section in sections).split()
        for i in (0, 1)
    )
    return frozenset([*tags, *(f".{name}" for name in class_names)])


_BOILERPLATE_SELECTORS = _section_selectors(
    *PAGE_SECTIONS.keys() - {"article", "frame", "header"}
) | {"button"}

# Tag path selectors with similar meanings, grouped so that the model generalizes across them.
SELECTOR_GROUPS = {
    "boilerplate": _BOILERPLATE_SELECTORS - {"form"},
    "article": _section_selectors("article"),
    "header": _section_selectors("header"),
}
_HEADINGS = frozenset(("h1", "h2", "h3"))

_PLAIN_BLOCKS = ("<p>{}</p>", "<p>{}</p>", "<div>{}</div>", "{}<br>")
_RICH_BLOCKS = (
    "<p><b>{}</b></p>",
    "<p><em>{}</em></p>",
    "<p><strong>{}</strong></p>",
    "<blockquote><p>{}</p></blockquote>",
    "<ul><li>{}</li></ul>",
    "<ol><li>{}</li></ol>",
    "<dl><dd>{}</dd></dl>",
    "<pre><code>{}</code></pre>",
    "<figure><figcaption>{}</figcaption></figure>",
)

# Unicode noncharacter that prefixes each synthetic article block. Stripped after labelling.
_ARTICLE_MARKER = "\ufdd0"

Example = tuple[Page, list[bool]]


def telling_paths(page: Page) -> list[frozenset[str]]:
    """Return each leaf's tag path, ignoring names like "sidebar-left" on a page-wide wrapper."""
    paths = [leaf.element.path for leaf in page.leaves]
    shared_selectors = _BOILERPLATE_SELECTORS.intersection(*set(paths))
    has_other_boilerplate = any(
        path & _BOILERPLATE_SELECTORS != shared_selectors for path in set(paths)
    )
    return (
        [path - shared_selectors for path in paths]
        if shared_selectors and has_other_boilerplate
        else paths
    )


def labelled_by_markup(page: Page) -> Example | None:
    """Label a page from its markup, or return None if it has no ``article`` element with text."""
    labels = [
        "article" in path
        and path.isdisjoint(_BOILERPLATE_SELECTORS)
        and ("header" not in path or leaf.block.tag in _HEADINGS)
        for leaf, path in zip(page.leaves, telling_paths(page), strict=True)
    ]
    return (page, labels) if any(labels) else None


class _PageGenerator:
    """Generates one synthetic page. The rates of semantic tags and class names vary per page."""

    def __init__(self, texts: Sequence[str], rng: random.Random):
        self._texts, self._rng = texts, rng
        self._semantic, self._named = rng.choice(
            [(1, 0), (0.6, 0.7), (0, 1), (0.3, 0.4), (0, 0)]
        )
        self._in_english = rng.random() < 0.4
        self._has_classes = rng.random() < 0.6
        self._is_stub = max(self._semantic, self._named) == 1 and rng.random() < 0.2
        self._is_table = rng.random() < (0.03 if self._semantic else 0.2)

    def _maybe(self, probability: float) -> bool:
        return self._rng.random() < probability

    def _words(self, min_words: int, max_words: int) -> str:
        n_words = self._rng.randint(min_words, max_words)
        words = []
        while len(words) < min_words:
            words += self._rng.choice(self._texts).split(" ", n_words)[:n_words]
        return html.escape(" ".join(words[:n_words]))

    def _phrase(self, section: str, max_words: int = 3) -> str:
        use_boilerplate = self._in_english and self._maybe(0.8)
        return (
            self._rng.choice(BOILERPLATE_PHRASES[section].split("|"))
            if use_boilerplate
            else self._words(1, max_words)
        )

    def _some(self, min_count: int, max_count: int, generate) -> str:
        return "".join(
            generate() for _ in range(self._rng.randint(min_count, max_count))
        )

    def _box(self, section: str, content: str, telling: bool = False) -> str:
        tags, class_names = map(str.split, PAGE_SECTIONS[section])
        is_semantic = self._maybe(self._semantic)
        tag = self._rng.choice(tags or ["section", "article"]) if is_semantic else "div"
        if (
            self._maybe(self._named)
            or (telling or is_semantic)
            and not (is_semantic and tags)
        ):
            class_name = self._rng.choice(class_names)
        else:
            class_name = (
                "".join(self._rng.choices("bcdfgjkqvwxz", k=5))
                if self._has_classes
                else ""
            )
        if (
            self._is_table
            and tag == "div"
            and section not in ("frame", "comment")
            and not telling
        ):
            return f'{"<tr>" * self._maybe(0.5)}<td class="{class_name}">{content}</td>'
        return f'<{tag} class="{class_name}">{content}</{tag}>'

    def _framed(self, content: str) -> str:
        while self._maybe(0.3) and not self._is_table:
            content = self._box("frame", content)
        return content

    def _prose(self, min_words: int, max_words: int) -> str:
        """Generate boilerplate text, sometimes in article-style markup to avoid label leakage."""
        templates = _RICH_BLOCKS if self._maybe(0.25) else _PLAIN_BLOCKS
        return self._rng.choice(templates).format(self._words(min_words, max_words))

    def _links(self, section: str, max_words: int = 2) -> str:
        wrapper, item = self._rng.choice(
            [("<ul>{}</ul>", "<li>{}</li>")] * 2 + [("{}", "{} | ")]
        )
        link = '<a href="/">{}</a>'
        return wrapper.format(
            self._some(
                2, 6, lambda: item.format(link.format(self._phrase(section, max_words)))
            )
        )

    def _comment(self) -> str:
        byline = self._rng.choice(
            ["<div><b>{}</b></div>", "<span>{}</span>", "<h4>{}</h4>", ""]
        )
        reply = f'<a href="#">{self._phrase("comment", 1)}</a>' * self._maybe(0.5)
        body = self._some(1, 2, lambda: self._prose(4, 50))
        return self._box(
            "comment", byline.format(self._phrase("comment")) + body + reply
        )

    def _part(self, section: str, telling: bool = False) -> str:
        heading_tag = self._rng.choice(["h2", "h2", "h3", "h3", "h4", "p"])
        title = self._phrase(section if section in BOILERPLATE_PHRASES else "menu", 5)
        heading = f"<{heading_tag}>{title}</{heading_tag}>" * self._maybe(0.7)
        match section:
            case "header":
                name_template = self._rng.choice(
                    ["<h1>{}</h1>", '<a href="/">{}</a>', "<div>{}</div>"]
                )
                content = name_template.format(self._words(1, 3)) + self._prose(
                    3, 12
                ) * self._maybe(0.4)
                content += self._part("menu") * self._maybe(0.6)
            case "sidebar":
                description = self._some(0, 2, lambda: self._prose(8, 50))
                content = (
                    heading
                    + description
                    + self._links(section, 8) * (not description or self._maybe(0.6))
                )
            case "notice":
                content = f"<p>{self._phrase(section, 30)}</p>"
                content += f"<button>{self._phrase(section, 2)}</button>" * self._maybe(
                    0.6
                )
            case "advert":
                wrapper = self._rng.choice(["{}", "<p>{}</p>", '<a href="/">{}</a>'])
                content = wrapper.format(self._phrase(section, 25))
            case "form":
                content = heading + self._prose(4, 20) * self._maybe(0.4)
                content += f"<label>{self._phrase(section)}</label><input>"
                content += f"<button>{self._phrase(section, 2)}</button>"
            case "comments":
                content = heading + self._some(1, 5, self._comment)
            case "footer":
                content = self._links("menu") * self._maybe(0.5) + self._rng.choice(
                    ["<p>", "<br>"]
                )
                content += "© " * self._maybe(0.5) + self._phrase(section, 25)
            case _:
                content = self._links(section)
        return self._box(section, self._framed(content), telling)

    def _article_block(self, paragraph: str) -> str:
        def article_text(min_words: int, max_words: int) -> str:
            return _ARTICLE_MARKER + self._words(
                *((1, 2) if self._is_stub else (min_words, max_words))
            )

        def table_cell() -> str:
            return f"<td>{article_text(1, 5)}</td>"

        inline_tag = self._rng.choice(
            ["a", "a", "b", "b", "em", "i", "span", "strong", "code"]
        )
        heading_tag = self._rng.choice(["h2", "h2", "h3", "h4"])
        list_tag = self._rng.choice(["ul", "ol"])
        boilerplate_phrase = self._rng.choice(
            self._rng.choice(list(BOILERPLATE_PHRASES.values())).split("|")
        )
        generator_weights = {
            lambda: paragraph.format(article_text(15, 120)): 9,
            lambda: paragraph.format(article_text(1, 15)): 3,
            lambda: paragraph.format(_ARTICLE_MARKER + boilerplate_phrase): 0.3,
            lambda: paragraph.format(
                f"{article_text(1, 40)} <{inline_tag}>{self._words(1, 20)}</{inline_tag}>"
            ): 4,
            lambda: f"<{heading_tag}>{article_text(1, 8)}</{heading_tag}>{paragraph.format(article_text(10, 80))}": 2,
            lambda: f"<{list_tag}>{self._some(2, 4, lambda: f'<li>{article_text(1, 20)}</li>')}</{list_tag}>": 1,
            lambda: f"<blockquote>{paragraph.format(article_text(5, 40))}</blockquote>": 0.7,
            lambda: f"<pre><code>{article_text(3, 30)}</code></pre>": 0.4,
            lambda: f"<figure><img><figcaption>{article_text(3, 15)}</figcaption></figure>": 0.4,
            lambda: f"<dl><dt>{article_text(1, 3)}</dt><dd>{article_text(3, 20)}</dd></dl>": 0.2,
            lambda: f"<table><tr><th>{article_text(1, 2)}<tr>{self._some(2, 5, table_cell)}</table>": 0.5,
        }
        return self._rng.choices(
            list(generator_weights), list(generator_weights.values())
        )[0]()

    def _parts(self, probabilities: dict[str, float], telling: bool = False) -> str:
        sections = [
            self._part(section, telling)
            for section in probabilities
            if self._maybe(probabilities[section])
        ]
        return "".join(
            self._rng.sample(sections, len(sections)) if self._maybe(0.3) else sections
        )

    def page(self) -> str:
        title = self._words(1, 2 if self._is_stub else 12)
        paragraph = self._rng.choice(
            ["<p>{}</p>"] * 5 + ["<div>{}</div>", "{}<br><br>"]
        )
        boilerplate_rates = dict.fromkeys(
            ("advert", "share", "sidebar", "form", "notice"), 0.025
        )
        wrappers = [
            "<section><div>{}</div></section>",
            "<section>{}</section>",
            "<div>{}</div>",
        ]
        wrapper = self._rng.choice(wrappers) if self._maybe(0.15) else "{}"
        body = self._some(
            1,
            self._rng.choice([1, 3] if self._is_stub else [3, 8, 16]),
            lambda: wrapper.format(self._article_block(paragraph))
            + self._parts(boilerplate_rates, True),
        )
        heading_tag = self._rng.choice(["h1", "h1", "h1", "h2"])
        heading = (
            f"<{heading_tag}>{_ARTICLE_MARKER}{title}</{heading_tag}>"
            * self._maybe(0.85)
        )
        if self._semantic == 1 and self._maybe(0.45):
            heading = (
                f"<header>{heading}{self._prose(2, 6) * self._maybe(0.5)}</header>"
            )
        article_footer = self._parts(
            {"share": 0.15, "footer": 0.1, "comments": 0.15}, telling=True
        )
        article = heading + self._framed(body) + article_footer
        if self._is_stub or self._is_table or "<header>" in heading or self._maybe(0.9):
            article = self._box("article", article)

        main_column = self._parts({"menu": 0.2, "advert": 0.2}) + article * self._maybe(
            0.96
        )
        main_column += self._parts(
            {"share": 0.2, "advert": 0.2, "comments": 0.5, "form": 0.15}
        )
        left = self._parts({"sidebar": 0.2})
        right = self._parts({"sidebar": 0.5})
        columns = [left, self._framed(main_column), right]
        if self._maybe(0.4 * self._semantic):
            middle = f"<main>{''.join(columns)}</main>"
        else:
            middle = self._framed("".join(columns))
        top = self._parts(
            {"notice": 0.25, "header": 0.6, "menu": 0.6, "form": 0.1, "advert": 0.2}
        )
        bottom = self._parts({"form": 0.15, "footer": 0.85, "notice": 0.15})
        # Some sites wrap the whole page in a form.
        opening_tags = "<form>" * self._maybe(0.06) + "<table><tr>" * self._is_table
        page_html = opening_tags + self._framed(top + middle + bottom)
        return f"<title>{title * self._maybe(0.6)}</title>{page_html}"


def generate_example(texts: Sequence[str], seed: int) -> Example:
    """Generate a labelled synthetic page by rendering sampled texts into a random layout."""
    page = read_page(_PageGenerator(texts, random.Random(seed)).page())
    labels = [leaf.text.startswith(_ARTICLE_MARKER) for leaf in page.leaves]
    page.leaves = [
        leaf._replace(text=leaf.text.lstrip(_ARTICLE_MARKER)) for leaf in page.leaves
    ]
    return page, labels
