"""Page layouts with known main text, to learn extraction from.

The layouts are generated: the usual parts of a web page (menus, banners,
articles, related links, comment threads, forms, footers) in varied order,
nesting and naming, filled with random words. Each element is labelled by
whether it holds main text.
"""

from __future__ import annotations

from random import Random

LETTERS = "abcdefghijklmnopqrstuvwxyz"
NAMES = {
    "menu": "nav menu navbar navigation topnav links tabs breadcrumb breadcrumbs toc pagination",
    "header": "header masthead topbar site-header brand logo",
    "footer": "footer site-footer copyright legal colophon bottom",
    "aside": "sidebar aside rail widget related recommended popular trending more-stories secondary",
    "notice": "cookie consent notice banner alert gdpr popup modal subscribe newsletter paywall",
    "advert": "ad ads advert sponsor sponsored promo banner-ad advertisement",
    "comments": "comments comment thread replies discussion responses disqus",
    "share": "share social sharing follow tools",
    "article": "article content post entry main story article-body post-content entry-content text body-text",
    "plain": "wrapper container page row col inner box layout grid section block",
}


class Layout:
    """Builds one page; ``labels`` follows the page's elements in order."""

    def __init__(self, seed: int):
        self.random = Random(seed)
        self.html: list[str] = []
        self.labels: list[bool] = []
        self.open: list[str] = []

    def words(self, least: int, most: int, marks: bool = True) -> str:
        pick = self.random
        words = ["".join(pick.choices(LETTERS, k=pick.randint(1, 10))) for _ in range(pick.randint(least, most))]
        if marks:
            words = [w + pick.choice(".,") if pick.random() < 0.12 else w for w in words]
            if pick.random() < 0.1:
                words = [w.upper() + "!" for w in words]
        return " ".join(words).capitalize()

    def start(self, tag: str, main: bool, names: str = "", named: float = 0.7) -> None:
        attribute = ""
        if names and self.random.random() < named:
            attribute = f' {self.random.choice(["class", "class", "id"])}="{self.random.choice(NAMES[names].split())}"'
        self.html.append(f"<{tag}{attribute}>")
        self.labels.append(main)
        self.open.append(tag)

    def end(self) -> None:
        self.html.append(f"</{self.open.pop()}>")

    def leaf(self, tag: str, main: bool, text: str) -> None:
        self.start(tag, main)
        self.html.append(text)
        self.end()

    def link_list(self, tag: str, names: str) -> None:
        self.start(tag, False, names)
        if self.random.random() < 0.3:
            self.leaf("h3", False, self.words(1, 4, False))
        self.start("ul", False)
        for _ in range(self.random.randint(2, 9)):
            self.start("li", False)
            self.html.append(f'<a href="/{self.random.random()}">{self.words(1, 8, False)}</a>')
            self.labels.append(False)
            self.end()
        self.end()
        self.end()

    def short_text(self, tag: str, names: str, most: int = 40) -> None:
        self.start(tag, False, names, 1.0 if tag == "div" else 0.5)
        if self.random.random() < 0.5:
            self.html.append(self.words(2, most))
        else:
            for _ in range(self.random.randint(1, 3)):
                self.leaf("p", False, self.words(2, most))
        if names == "notice" and self.random.random() < 0.6:
            self.leaf("button", False, self.words(1, 2, False))
        self.end()

    def form(self) -> None:
        self.start("form", False)
        for _ in range(self.random.randint(1, 4)):
            self.html.append(f"<label>{self.words(1, 3, False)}</label>")
            self.labels.append(False)
            self.start("input", False)
            self.open.pop()
        self.leaf("button", False, self.words(1, 2, False))
        self.end()

    def comments(self) -> None:
        tag = self.random.choice(["section", "div", "ol", "ul"])
        self.start(tag, False, "comments", 1.0)
        for _ in range(self.random.randint(1, 6)):
            self.start("li" if tag in ("ol", "ul") else "div", False, "comments", 0.6)
            for _ in range(self.random.randint(1, 3)):
                self.leaf("p", False, self.words(2, 90))
            self.end()
        self.end()

    def article(self) -> None:
        pick = self.random
        self.start(pick.choice(["article", "article", "main", "div", "section"]), True, "article", 0.8 if pick.random() < 0.7 else 0.0)
        wrapped = pick.random() < 0.3
        if pick.random() < 0.8:
            titled = pick.random() < 0.15
            if titled:
                self.start("header", True)
            self.leaf(pick.choice(["h1", "h1", "h2"]), True, self.words(1, 14))
            if titled:
                self.end()
        if wrapped:
            self.start("div", True, pick.choice(["article", "plain"]))
        for _ in range(pick.choice([1, 1, 2, 3, 5, 8, 14])):
            kind = pick.random()
            if kind < 0.78:
                self.leaf("p", True, self.words(*pick.choice([(1, 6), (5, 40), (30, 200)])))
            elif kind < 0.84:
                self.leaf(pick.choice(["h2", "h3"]), True, self.words(1, 8))
            elif kind < 0.88:
                self.leaf(pick.choice(["blockquote", "pre"]), True, self.words(4, 60))
            elif kind < 0.92:
                self.start(pick.choice(["ul", "ol"]), True)
                for _ in range(pick.randint(2, 6)):
                    self.leaf("li", True, self.words(2, 25))
                self.end()
            elif kind < 0.94:
                self.start("table", True)
                for _ in range(pick.randint(1, 4)):
                    self.start("tr", True)
                    for _ in range(3):
                        self.leaf("td", True, self.words(1, 5))
                    self.end()
                self.end()
            elif kind < 0.97:
                self.short_text("div", pick.choice(["advert", "share", "notice"]), 20)
            else:
                self.link_list(pick.choice(["div", "aside"]), "aside")
        if wrapped:
            self.end()
        self.end()

    def around(self) -> None:
        """One part of the page that is not main text."""
        kind = self.random.randrange(9)
        if kind < 2:
            self.link_list(self.random.choice(["nav", "div"]), "menu")
        elif kind == 2:
            self.short_text("header", "header", 10)
        elif kind == 3:
            self.link_list("aside", "aside")
        elif kind == 4:
            self.short_text(self.random.choice(["aside", "div"]), "aside", 60)
        elif kind == 5:
            self.short_text("div", "notice")
        elif kind == 6:
            self.short_text("div", "advert")
        elif kind == 7:
            self.form()
        else:
            self.short_text("div", "share", 6)

    def page(self) -> tuple[str, list[bool]]:
        """The HTML and its labels."""
        pick = self.random
        self.start("body", True)
        wrapped = pick.random() < 0.4
        if wrapped:
            self.start("div", True, "plain")
        for _ in range(pick.randint(0, 4)):
            self.around()
        self.article()
        if pick.random() < 0.35:
            self.comments()
        for _ in range(pick.randint(0, 2)):
            self.around()
        if wrapped:
            self.end()
        if pick.random() < 0.8:
            self.short_text("footer" if pick.random() < 0.7 else "div", "footer", 25)
        self.end()
        return "".join(self.html), self.labels
