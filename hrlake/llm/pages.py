"""Extract the main text of web pages with a linear-chain conditional random field over their text blocks.

A page is read into blocks, each with the elements around it. The field scores a block by its ancestors' tags and class
names and by its text, and neighbours by their labels; Viterbi finds the best labelling of the whole page.
"""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Set
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A comment, a declaration, or a tag with its slash, name and attributes; the last may break off with the page.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+>|[^>]*(?:>|\Z))""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
BLANK = re.compile(r"[ \t-\r]+")
#: Elements whose content is no text, that have no content, and that stand within a line.
RAW = {"script", "style", "noscript", "template", "svg", "textarea", "iframe"}
VOID = {"br", "hr", "img", "input", "link", "meta", "source", "wbr", "area", "base", "col", "embed", "track", "param"}
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that an element of the same kind ends, unless one of the lists or tables stands between them.
NESTS = ("ul", "ol", "table", "dl")
CLOSED = {"p": {"p"}, "li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}


@dataclass
class Block:
    """Text between two block elements, the features of what is around it, and its characters within links."""

    text: str
    around: frozenset[str]
    linked: int


def element_features(tag: str, attributes: str) -> frozenset[str]:
    names = {p.lower() for value in NAMES.findall(attributes) for p in PART.findall(value)} if "=" in attributes else set()
    return frozenset({f"in {tag}"} | {f"named {n}" for n in names})


class Open:
    """The elements open at a place, with where each name stands among them, so that none is searched for."""

    def __init__(self, known: Set[str] | None):
        self.known = known
        self.names: list[str] = []
        self.features: list[frozenset[str]] = []
        self.places: dict[str, list[int]] = defaultdict(list)

    def last(self, names: Iterable[str]) -> int:
        """Depth of the innermost element with one of the names; -1 without any."""
        return max((self.places[n][-1] for n in names if self.places.get(n)), default=-1)

    def around(self) -> frozenset[str]:
        return self.features[-1] if self.features else frozenset()

    def add(self, name: str, attributes: str) -> None:
        found, outer = element_features(name, attributes), self.around()
        if self.known is not None:
            found &= self.known
        self.places[name].append(len(self.names))
        self.names.append(name)
        self.features.append(outer if found <= outer else outer | found)

    def end(self, depth: int) -> None:
        """Close the element at ``depth`` and all within it."""
        while len(self.names) > depth >= 0:
            self.places[self.names.pop()].pop()
            self.features.pop()


def blocks(page: str, known: Set[str] | None = None) -> Iterator[Block]:
    """Text blocks of a page in order, with character references decoded and each run of white space as one space.

    Of the features around a block only the ``known`` ones are kept, if given.
    """
    open_ = Open(known)
    texts: list[str] = []
    at = linked = links = 0

    def ended() -> Iterator[Block]:
        nonlocal linked
        text = BLANK.sub(" ", "".join(texts)).strip(" ")
        if text:
            yield Block(text, open_.around(), linked)
        texts.clear()
        linked = 0

    while at < len(page):
        tag = TAG.search(page, at)
        text = unescape(page[at : tag.start() if tag else len(page)])
        texts.append(text)
        linked += len(text) if links else 0
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name not in INLINE:
            yield from ended()
        elif name == "br":
            texts.append(" ")
        if name == "a":
            links = 0 if tag[1] else 1
        if tag[1]:
            open_.end(open_.last([name]))
        elif name == "svg" and tag[3].endswith("/>"):
            continue  # the only one of these elements that can end in its own tag
        elif name in RAW:
            end = re.compile(rf"</{re.escape(name)}[^>]*(?:>|\Z)", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID and name not in INLINE:
            depth = open_.last(CLOSED.get(name, {"p"}))
            if name in ("p", "option") or name not in CLOSED or depth >= open_.last(NESTS):
                open_.end(depth)
            open_.add(name, tag[3])
    yield from ended()


def features(block: Block) -> list[str]:
    """Names of the features that a block has."""
    size = len(block.text)
    return [
        "any",
        *block.around,
        f"length {min(int(math.log2(size)), 9)}",
        f"linked {min(4 * block.linked // size, 4)}",
        f"ends {'.' if block.text[-1] in '.!?:' else '-'}",
        *(["owner"] if "©" in block.text else []),
    ]


@dataclass
class Field:
    """Weights for main text against the rest: of features, of the first label and of each pair of neighbours."""

    weights: dict[str, float] = field(default_factory=lambda: defaultdict(float))
    moves: list[list[float]] = field(default_factory=lambda: [[0.0, 0.0], [0.0, 0.0]])

    def scores(self, found: list[list[str]]) -> list[float]:
        get = self.weights.get
        return [sum(get(name, 0.0) for name in names) for names in found]

    def label(self, found: list[list[str]]) -> list[bool]:
        """Best labels of a page's blocks, by Viterbi."""
        m, back, rest, main = self.moves, [], 0.0, 0.0
        for k, score in enumerate(self.scores(found)):
            if k:
                to_rest, to_main = (rest + m[0][0], main + m[1][0]), (rest + m[0][1], main + m[1][1])
                back.append((to_rest[1] > to_rest[0], to_main[1] > to_main[0]))
                rest, main = max(to_rest), max(to_main)
            main += score
        labels = [main > rest]
        for of in reversed(back):
            labels.append(of[labels[-1]])
        return labels[::-1] if found else []

    def learn(self, found: list[list[str]], gold: list[bool], rate: float) -> None:
        """One step up the likelihood of a page's labels."""
        m, s, n = self.moves, self.scores(found), len(found)
        add = lambda a, b: max(a, b) + math.log1p(math.exp(-abs(a - b)))
        ahead, after = [(0.0, s[0])], [(0.0, 0.0)]
        for k in range(1, n):
            r, t = ahead[-1]
            ahead.append((add(r + m[0][0], t + m[1][0]), add(r + m[0][1], t + m[1][1]) + s[k]))
        for k in range(n - 1, 0, -1):
            r, t = after[-1][0], after[-1][1] + s[k]
            after.append((add(m[0][0] + r, m[0][1] + t), add(m[1][0] + r, m[1][1] + t)))
        after.reverse()
        total = add(*ahead[-1])
        moved = [[0.0, 0.0], [0.0, 0.0]]
        for k in range(1, n):
            for a in (0, 1):
                for b in (0, 1):
                    moved[a][b] += (gold[k - 1] == a and gold[k] == b) - math.exp(ahead[k - 1][a] + m[a][b] + b * s[k] + after[k][b] - total)
        for k, names in enumerate(found):
            step = rate * (gold[k] - math.exp(ahead[k][1] + after[k][1] - total))
            for name in names:
                self.weights[name] += step - rate * 0.002 * self.weights[name]
        for a in (0, 1):
            for b in (0, 1):
                m[a][b] += rate * (moved[a][b] - 0.002 * m[a][b])


def labelled_pages(n: int = 160, seed: int = 3) -> Iterator[tuple[str, list[bool]]]:
    """Made-up pages in common layouts, with a label for each text block: whether it belongs to the article."""
    rng = random.Random(seed)
    pick = rng.choice
    words = lambda a, b: " ".join("".join(rng.choices("etaoinshrdlucm", k=rng.randint(2, 9))) for _ in range(rng.randint(a, b)))
    sentence = lambda: words(5, 40).capitalize() + pick("...!?")
    short = lambda: words(1, 4)
    links = lambda k: "".join(f'<li><a href="/{short()}">{short()}</a></li>' for _ in range(k))
    # Each part is its HTML and the number of its text blocks.
    part = lambda tag, name, body, count: (f'<{tag}{f" class={chr(34)}{name}{chr(34)}" if name else ""}>{body}</{tag}>', count)
    menu = lambda: (k := rng.randint(2, 8)) and pick([part("nav", "", f"<ul>{links(k)}</ul>", k), part("div", pick(["menu", "main-nav", "navbar", "breadcrumbs"]), f"<ul>{links(k)}</ul>", k)])
    head = lambda: pick([part("header", "", f"<a href='/'>{short()}</a><p>{short()}</p>", 2), part("div", pick(["header", "site-header", "masthead", "topbar"]), f"<p>{short()}</p>", 1)])
    advert = lambda: part(pick(["div", "div", "aside"]), pick(["ad", "ads", "advert", "advertisement", "banner", "sponsored", "promo"]), pick([sentence(), f"<p>{sentence()}</p>"]), 1)
    notice = lambda: part("div", pick(["cookie-notice", "notice", "consent", "alert", "popup", "newsletter", "subscribe"]), f"<p>{sentence()}</p>", 1)
    side = lambda: pick([part("aside", pick(["", "sidebar"]), f"<h3>{short()}</h3><p>{sentence()}</p>", 2), part("div", pick(["sidebar", "related", "widget", "share", "social", "recommended"]), f"<h4>{short()}</h4><ul>{links(3)}</ul>", 4)])
    form = lambda: part("form", "", f"<label>{short()}</label><input><button>{short()}</button>", 2)
    remarks = lambda: part(pick(["div", "section", "ol"]), pick(["comments", "comment-list", "user-comments", "replies", "discussion"]), f"<h3>{short()}</h3>" + "".join(f"<div class='{pick(['comment', 'reply'])}'><p>{sentence()}</p></div>" for _ in range(3)), 4)
    foot = lambda: pick([part("footer", "", f"&copy; {short()} &middot; {sentence()}", 1), part("div", pick(["footer", "site-footer", "copyright", "legal"]), f"<p>{pick(['&copy; ', ''])}{sentence()}</p>", 1)])
    text = lambda: pick([("<p>" + " ".join(sentence() for _ in range(rng.randint(1, 6))) + "</p>", 1)] * 6 + [
        (f"<h2>{short()}</h2>", 1), (f"<ul><li>{sentence()}</li><li>{short()}</li></ul>", 2), (f"<blockquote><p>{sentence()}</p></blockquote>", 1), (f"<p>{short()}</p>", 1), (f"<pre>{words(2, 9)}</pre>", 1),
        (f"<table><tr><td>{short()}</td><td>{words(1, 9)}</td></tr></table>", 2), (f"<figure><img><figcaption>{words(3, 9)}</figcaption></figure>", 1), (f"<p>{sentence()} <a href='/'>{short()}</a> {sentence()}</p>", 1), (f"<div>{sentence()}</div>", 1)])
    around = [menu, head, advert, notice, side, form]
    for _ in range(n):
        before = [(f"<title>{short()}</title>", 1), *(pick(around)() for _ in range(rng.randint(1, 4)))]
        within = [(f"<h1>{words(2, 12)}</h1>", 1, True)]
        for _ in range(rng.randint(1, 9)):
            within.append((*text(), True))
            if rng.random() < 0.15:
                within.append((*pick([advert, side, form, notice])(), False))
        if rng.random() < 0.3:
            within.append((*remarks(), False))
        behind = [pick([remarks, side, form, advert, menu])() for _ in range(rng.randint(0, 2))] + [foot()]
        tag, name = pick([("article", "")] * 4 + [("main", ""), ("div", "content"), ("div", "article-body"), ("div", "post"), ("section", "entry"), ("div", "story text"), ("div", ""), ("article", "post")])
        opened = f'<{tag} class="{name}">' if name else f"<{tag}>"
        html = "<html><head>" + before[0][0] + "</head><body>" + "".join(h for h, _ in before[1:]) + opened + "".join(h for h, _, _ in within) + f"</{tag}>" + "".join(h for h, _ in behind) + "</body></html>"
        yield html, [False] * sum(c for _, c in before) + [g for _, c, g in within for _ in range(c)] + [False] * sum(c for _, c in behind)


def train(labelled: list[tuple[str, list[bool]]], rounds: int = 12, seed: int = 3) -> Field:
    """Field from pages with a label for each of their text blocks."""
    known, model, rng = [([features(b) for b in blocks(page)], gold) for page, gold in labelled], Field(), random.Random(seed)
    for found, gold in known:
        if len(found) != len(gold):
            raise ValueError(f"a page has {len(found)} text blocks and {len(gold)} labels")
    for done in range(rounds):
        rng.shuffle(known)
        for found, gold in known:
            if found:
                model.learn(found, gold, 0.2 / (1 + done))
    model.weights = dict(model.weights)
    return model


def main_text(model: Field, page: str | None) -> str:
    """The article of a page, one line for each text block; empty for a page without one."""
    found = list(blocks(page or "", model.weights.keys()))
    return "\n".join(b.text for b, main in zip(found, model.label([features(b) for b in found]), strict=True) if main)


def extract_text(pages: DataFrame, model: Field) -> DataFrame:
    """Per row of ``pages`` (page_id, url, html): text and its length in characters; no text and 0 for NULL.

    Repeated rows give a row each; an empty table gives none.
    """
    sent = pages.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def extract(found: pd.Series) -> pd.Series:
        return pd.Series([main_text(sent.value, p) for p in found], dtype=object)

    return pages.select("page_id", "url", extract("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))
