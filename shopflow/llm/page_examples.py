"""Made-up pages with known main text, from which the block labeller learns.

Pages vary in their order, nesting, element and class names, and words, so
that a model has to weigh path, words and neighbours against one another.
"""

from __future__ import annotations

import numpy as np

#: Set before main text, so that blocks can be told apart after parsing.
MARK = "\ue000"

#: Elements and class names that pages use for each kind of region.
REGIONS = {
    "main": (["article", "main", "section", "div", "div", "td"], "article content main post entry story text body page single prose blog news"),
    "menu": (["nav", "nav", "div", "ul"], "nav navbar menu navigation breadcrumb topbar links toc tabs pagination"),
    "header": (["header", "header", "div"], "header masthead site top logo branding hero"),
    "footer": (["footer", "footer", "div"], "footer bottom colophon copyright legal foot"),
    "side": (["aside", "aside", "div", "section"], "sidebar aside widget related recommended popular trending more side rail"),
    "notice": (["div", "section", "dialog"], "cookie notice alert consent gdpr popup modal warning message privacy banner"),
    "advert": (["div", "aside", "section", "ins"], "ad ads advert advertisement sponsor sponsored promo promotion banner adsense"),
    "form": (["form", "form", "div"], "form search login newsletter subscribe signup contact register"),
    "share": (["div", "ul"], "share social sharing buttons follow tags meta byline author"),
    "comments": (["section", "div", "ol"], "comments comment reply replies discussion respond thread disqus feedback reviews"),
}
#: Words that such regions often hold.
PHRASES = {
    "menu": "home about contact products services news blog login help faq english deutsch français español next previous menu categories archive",
    "header": "welcome official site online magazine daily logo skip to content search open",
    "footer": "© copyright all rights reserved privacy policy terms of use imprint impressum contact sitemap powered by mentions légales aviso legal",
    "side": "related articles popular posts read more latest trending you may also like recommended for you archives tags",
    "notice": "we use cookies accept reject settings consent this site uses cookies to improve your experience javascript is disabled please update your browser",
    "advert": "advertisement sponsored buy now free shipping sale discount offer click here order today best price anzeige publicité",
    "form": "name email password submit search subscribe sign up your message send enter your email address remember me",
    "share": "share tweet facebook email print by author posted on minutes read like follow us",
    "comments": "reply says commented ago great post thanks likes report comment leave a reply guest user wrote",
}
_SYLLABLES = "an ar ba be bo ci co da de di do el en er es fa ga ge he hi in ja ka ke la le li lo ma me mi mo na ne ni no on or pa pe po ra re ri ro sa se si so ta te ti to un ur va ve vi vo wa we za zu th sh ch ing tion ed ly ß é ü ñ ó".split()


class PageWriter:
    """Writes one made-up page after another from a seeded generator."""

    def __init__(self, rng: np.random.Generator):
        self.rng = rng

    def chance(self, p: float) -> bool:
        return self.rng.random() < p

    def one(self, items):
        return items[int(self.rng.integers(len(items)))]

    def sentence(self, words: int) -> str:
        text = " ".join("".join(self.one(_SYLLABLES) for _ in range(int(self.rng.integers(1, 5)))) for _ in range(words))
        return text[:1].upper() + text[1:] + self.one([".", ".", ".", ".", "?", "!", ""])

    def prose(self) -> str:
        sentences = int(self.rng.integers(1, 9)) if self.chance(0.75) else 1
        return " ".join(self.sentence(int(self.rng.integers(1, 18))) for _ in range(sentences))

    def element(self, tag: str, inner: str) -> str:
        return f"<{tag}>{inner}" + ("" if tag in ("p", "li") and self.chance(0.1) else f"</{tag}>")

    def region(self, kind: str, inner: str) -> str:
        tags, names = REGIONS[kind]
        tag, known = self.one(tags), names.split()
        bare = tag not in ("div", "section", "td", "ul", "ol", "ins") and self.chance(0.6) or self.chance(0.06)
        name = "" if bare else f' {self.one(["class", "class", "id"])}="{self.one(["", "", "site-", "page-", "c-", "js-"])}{"-".join(self.one(known) for _ in range(int(self.rng.integers(1, 3))))}"'
        if tag == "td":
            return f"<table><tr><td{name}>{inner}</td></tr></table>"
        return f"<{tag}{name}>{inner}</{tag}>"

    def main_part(self) -> str:
        kind = self.rng.random()
        text = lambda: MARK + (self.short_line() if self.chance(0.15) else self.prose())
        if kind < 0.72:
            return self.element("p", self.one(["", "", "", "<b>", "<br>"]) + text() + self.one(["", "", "<br>"]))
        if kind < 0.8:
            return self.element(self.one(["h2", "h3", "h4"]), MARK + self.sentence(int(self.rng.integers(1, 7))))
        if kind < 0.88:
            return self.element(self.one(["ul", "ol"]), "".join(self.element("li", text()) for _ in range(int(self.rng.integers(2, 6)))))
        return self.element(self.one(["blockquote", "pre", "div", "figcaption", "dd"]), text())

    def long_article(self) -> list[str]:
        """Many short paragraphs, in some articles mostly the same few."""
        lines, repeats = [self.short_line() for _ in range(int(self.rng.integers(1, 5)))], self.one([0.0, 0.5, 0.95])
        text = lambda: MARK + (self.one(lines) if self.chance(repeats) else self.short_line())
        return [self.element("p", self.one(["", "", "", "<b>"]) + text() + self.one(["", "", "<br>"])) for _ in range(int(self.rng.integers(16, 250)))]

    def short_line(self) -> str:
        line = self.sentence(int(self.rng.integers(1, 3 if self.chance(0.4) else 9)))
        return line.rstrip(".?!") if self.chance(0.3) else line

    def other_text(self, kind: str) -> str:
        cues = PHRASES[kind].split()
        if self.chance(0.4):
            return self.prose() if kind in ("advert", "comments", "side", "notice", "footer") else self.sentence(int(self.rng.integers(1, 5)))
        start = int(self.rng.integers(len(cues)))
        return " ".join(cues[start : start + int(self.rng.integers(1, 8))]) + (" " + self.sentence(3) if self.chance(0.3) else "")

    def other(self, kind: str) -> str:
        count = int(self.rng.integers(1, 4)) if kind in ("notice", "advert", "footer", "header") else int(self.rng.integers(2, 8))
        if kind == "menu" or kind in ("share", "side", "footer") and self.chance(0.5):
            item = lambda: self.element("li", f'<a href="/x">{self.other_text(kind)}</a>' if self.chance(0.85) else self.other_text(kind))
            return self.region(kind, self.element("ul", "".join(item() for _ in range(count))))
        wrap = self.one(["p", "div", "span", "p", "h3", "label", "button", "li"][: 8 if kind == "form" else 5])
        single = count == 1 or self.chance(0.3)
        return self.region(kind, self.other_text(kind) if single else "".join(self.element(wrap, self.other_text(kind)) for _ in range(count)))

    def page(self) -> str:
        parts = self.long_article() if self.chance(0.08) else [self.main_part() for _ in range(int(self.rng.integers(1, 16)))]
        if self.chance(0.8):
            parts.insert(0, f"<h1>{MARK}{self.sentence(int(self.rng.integers(1, 12)))}</h1>")
        for kind, p in (("advert", 0.3), ("share", 0.3), ("side", 0.15), ("form", 0.1), ("comments", 0.12), ("menu", 0.08)):
            if self.chance(p):
                parts.insert(len(parts) if kind == "comments" else int(self.rng.integers(1, len(parts) + 1)), self.other(kind))
        main = "".join(parts)
        if self.chance(0.95):
            main = self.region("main", main)
        before = [self.other(k) for k, p in (("notice", 0.25), ("header", 0.4), ("menu", 0.8), ("form", 0.2), ("advert", 0.4), ("side", 0.15)) if self.chance(p)]
        after = [self.other(k) for k, p in (("share", 0.2), ("comments", 0.4), ("side", 0.4), ("advert", 0.2), ("form", 0.2), ("footer", 0.85), ("notice", 0.15)) if self.chance(p)]
        self.rng.shuffle(before)
        body = "".join([*before, main, *after])
        for _ in range(int(self.rng.integers(0, 3))):
            body = f'<div class="{self.one(["wrapper", "container", "page", "row", "site", "layout"])}">{body}</div>'
        return f"<html><head><title>{self.sentence(4)}</title></head><body>{body}</body></html>"
