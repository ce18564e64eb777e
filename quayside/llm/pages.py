"""Main text of web pages from a tree-structured graphical model.

A page's block elements form a tree.  Every element is content or not; its
own features speak for one of them, and each parent passes its state on to
its children with a learned strength.  Messages upward and downward give the
exact marginal of every element, and the text of those more likely content
is the page's text.  The weights are fitted on labelled pages.

Character references are decoded, white space inside a block becomes one
space, and blocks are joined in page order by an empty line.  A NULL or empty
page has no text.  Broken markup is read as far as it goes.
"""

from __future__ import annotations

import html
import math
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*+"|'[^']*+'|[^'">]++)*+)>|<[/!?a-zA-Z][^>]*(?:>|\Z)""", re.S
)
_SILENT = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg", "select", "button"}
#: Without an end tag, the rest of the page is their code.
_CODE = {"script", "style"}
_VOID = {"br", "img", "hr", "input", "meta", "link", "wbr", "source", "area", "base", "col", "embed", "track"}
_INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Opening one of these ends an open element of the same family.
_FAMILY = {"li": "li", "dt": "dt", "dd": "dt", "td": "td", "th": "td", "tr": "tr", "option": "option"}
_HOLDERS = {"ul", "ol", "dl", "table", "tbody", "thead", "tfoot"}

_TAGS = (
    {"nav", "menu"}, {"header"}, {"footer"}, {"aside"}, {"form", "fieldset", "dialog"}, {"head"}, {"article"},
    {"main"}, {"p", "blockquote", "pre"}, {"h1"}, {"h2", "h3", "h4", "h5", "h6"}, {"li", "ul", "ol"}, {"div", "section"},
)
#: What parts of class names, ids and roles say about an element.
_NAMES = (
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar",
    "sidebar side widget widgets related recommended recommendations trending share sharing social tags",
    "ad ads advert adverts advertisement sponsor sponsored promo promotion banner",
    "comment comments reply replies discussion discussions disqus",
    "footer copyright legal complementary",
    "cookie cookies notice notices consent popup modal alert newsletter subscribe signup login search",
    "header masthead topbar",
    "content article post entry story text",
)
_MEANING = {word: k for k, words in enumerate(_NAMES) for word in words.split()}
#: Parts that only say where or how; with any other part a name tells nothing ("comment-free").
_PLAIN_PARTS = set(
    "main site page top bottom left right primary secondary list section area box wrap wrapper container inner outer "
    "bar block item items links body posts form thread title global bottom info contentinfo".split()
)
_NAMED = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")


def named_meanings(attributes: str) -> set[int]:
    """Numbers of the groups that an element's class names, id and role belong to."""
    found = set()
    for quoted in _NAMED.findall(attributes):
        for name in "".join(quoted).split():
            parts = [part.rstrip("0123456789") for part in re.split(r"[-_]+", name)]
            if all(not part or part in _MEANING or part in _PLAIN_PARTS for part in parts):
                found |= {_MEANING[part] for part in parts if part in _MEANING}
    return found


_BIASES = 7  # root, any element, link-heavy, long text, sentence, no text, whole page as the main part


class PageTree:
    """Block elements, parents first, and the text blocks they own in page order."""

    def __init__(self, page: str):
        self.parent, self.tag, self.attributes = [-1], ["html"], [""]
        self.blocks: list[tuple[int, str]] = []
        self.linked, self.length = [0], [0]
        open_, pieces, links, at = [0], [], 0, 0
        depth_of, endless = Counter(), set()  # open elements by tag; tags without a further end tag

        def close(upto: int) -> None:
            for k in open_[upto:]:
                depth_of[self.tag[k]] -= 1
            del open_[upto:]

        def flush() -> None:
            if pieces:
                text = " ".join(html.unescape("".join(pieces)).split())
                pieces.clear()
                if text:
                    self.blocks.append((open_[-1], text))
                    self.length[open_[-1]] += len(text)

        while at < len(page):
            found = _MARKUP.search(page, at)
            text = page[at : found.start() if found else len(page)]
            if text:
                pieces.append(text)
                if links:
                    self.linked[open_[-1]] += len(text)
            if not found:
                break
            at = found.end()
            if not found[2]:
                continue
            closing, tag = bool(found[1]), found[2].lower()
            if tag in _SILENT:
                if closing or found[3].endswith("/") or tag in endless:
                    continue
                end = re.compile(f"</{re.escape(tag)}[^>]*>", re.I).search(page, at)
                if end:
                    at = end.end()
                elif tag in _CODE:
                    break
                else:  # an element that never ends hides nothing but its tag
                    endless.add(tag)
                continue
            if tag == "a":
                links = 0 if closing else 1
            if tag in _INLINE:
                continue
            if tag == "br":
                pieces.append(" ")
                continue
            flush()
            links = 0
            if tag in _VOID or tag == "html":
                continue
            if closing:
                if depth_of[tag]:
                    upto = len(open_) - 1
                    while self.tag[open_[upto]] != tag:
                        upto -= 1
                    close(upto)
                continue
            if self.tag[open_[-1]] == "p" or tag == "body" and self.tag[open_[-1]] == "head":
                close(len(open_) - 1)
            family = _FAMILY.get(tag)
            if family and any(depth_of[t] for t, f in _FAMILY.items() if f == family):
                for depth in range(len(open_) - 1, 0, -1):
                    if self.tag[open_[depth]] in _HOLDERS and family != "tr":
                        break
                    if _FAMILY.get(self.tag[open_[depth]]) == family:
                        close(depth)
                        break
            self.parent.append(open_[-1])
            self.tag.append(tag)
            self.attributes.append(found[3].lower())
            self.linked.append(0)
            self.length.append(0)
            open_.append(len(self.tag) - 1)
            depth_of[tag] += 1
        flush()

    def features(self) -> list[list[int]]:
        """The numbers of the features that each element has."""
        rows = []
        meanings = [named_meanings(a) if a else set() for a in self.attributes]
        main = len(_NAMES) - 1
        # Without an element that names itself the main part, the page or its plain containers may be it.
        unmarked = not any(tag in ("article", "main") or main in m for tag, m in zip(self.tag, meanings))
        for k, tag in enumerate(self.tag):
            row = [0 if k == 0 else 1]
            if unmarked and (tag in ("html", "body") or tag in ("div", "section") and not meanings[k]):
                row.append(6)
            n = self.length[k]
            if not n:
                row.append(5)
            elif self.linked[k] * 2 > n:
                row.append(2)
            elif n > 80:
                row.append(3)
            row += [_BIASES + i for i, group in enumerate(_TAGS) if tag in group]
            row += [_BIASES + len(_TAGS) + i for i in sorted(meanings[k])]
            rows.append(row)
        return rows


_SIZE = _BIASES + len(_TAGS) + len(_NAMES)


class ContentModel:
    """Element weights and the pull of a parent's state, fitted by exact gradients."""

    def __init__(self, labelled: list[tuple[PageTree, list[int]]], rounds: int = 200):
        self.weights, self.pull = np.zeros(_SIZE).tolist(), [0.5, 0.5]
        prepared = [(tree.parent, tree.features(), labels) for tree, labels in labelled]
        seen = np.bincount([f for _, rows, _ in prepared for row in rows for f in row], minlength=_SIZE + 2)
        seen[_SIZE:] = sum(len(parent) for parent, _, _ in prepared)  # rare features learn as fast as common ones
        speed = np.zeros(_SIZE + 2)
        for _ in range(rounds):
            slope = np.zeros(_SIZE + 2)
            for parent, features, labels in prepared:
                marginal, joint = self._marginals(parent, features)
                for k, row in enumerate(features):
                    miss = labels[k] - marginal[k]
                    for f in row:
                        slope[f] += miss
                    if k:
                        up = labels[parent[k]]
                        slope[_SIZE] += (up == labels[k] == 0) - joint[k][0]
                        slope[_SIZE + 1] += (up == labels[k] == 1) - joint[k][1]
            slope = (slope - 0.02 * np.array([*self.weights, *self.pull])) / (seen + 10)
            speed = 0.9 * speed + slope
            moved = np.array([*self.weights, *self.pull]) + 0.3 * speed
            self.weights, self.pull = moved[:_SIZE].tolist(), moved[_SIZE:].tolist()

    def _marginals(self, parent: list[int], features: list[list[int]]) -> tuple[list[float], list[tuple]]:
        """Probability of content per element, and of sharing each state with the parent."""
        weights, stay = self.weights, [math.exp(min(max(p, -20.0), 20.0)) for p in self.pull]
        n = len(parent)
        # Ratio of content to not content below each element, its own features included.
        own = [min(max(sum(weights[f] for f in row), -30.0), 30.0) for row in features]
        below, message = own[:], [0.0] * n
        for k in range(n - 1, 0, -1):
            r = math.exp(min(max(below[k], -60.0), 60.0))
            message[k] = math.log((1 + stay[1] * r) / (stay[0] + r))
            below[parent[k]] += message[k]
        whole, shared = below[:], [(0.0, 0.0)] * n
        for k in range(1, n):
            above = math.exp(min(max(whole[parent[k]] - message[k], -60.0), 60.0))
            r = math.exp(min(max(below[k], -60.0), 60.0))
            whole[k] = below[k] + math.log((1 + stay[1] * above) / (stay[0] + above))
            total = stay[0] + r + above + stay[1] * above * r
            shared[k] = (stay[0] / total, stay[1] * above * r / total)
        return [1 / (1 + math.exp(-min(max(w, -60.0), 60.0))) for w in whole], shared

    def extract(self, page: str | None) -> str:
        """The main text of a page."""
        if not page:
            return ""
        tree = PageTree(page)
        content, _ = self._marginals(tree.parent, tree.features())
        return "\n\n".join(text for owner, text in tree.blocks if content[owner] > 0.5)


def labelled_pages(count: int = 120, seed: int = 3) -> list[tuple[PageTree, list[int]]]:
    """Made-up pages of common layouts; elements marked ``data-keep`` are content."""
    r = random.Random(seed)

    def prose(n: int) -> str:
        return " ".join("".join(r.choices("aeinorst", k=r.randrange(2, 9))) for _ in range(n)).capitalize() + "."

    def named(*names: str) -> str:
        return f' {r.choice(["class", "id"])}="{r.choice(names)}"'

    def paragraphs(keep: str, most: int = 6) -> str:
        return "".join(f"<p{keep}>{prose(r.choice([1, 3, 12, 60]))}</p>" for _ in range(r.randrange(1, most)))

    def links() -> str:
        return "<ul>" + "".join(f'<li><a href="/x">{prose(1)}</a></li>' for _ in range(r.randrange(2, 8))) + "</ul>"

    def clutter() -> str:
        return r.choice([
            lambda: f"<nav>{links()}</nav>", lambda: f"<div{named('menu', 'navbar', 'breadcrumbs')}>{links()}</div>",
            lambda: f"<aside>{paragraphs('')}{links()}</aside>", lambda: f"<div{named('sidebar', 'widget', 'related-posts')}>{paragraphs('')}</div>",
            lambda: f"<div{named('ad', 'ads', 'advert', 'sponsored', 'promo-banner')}>{prose(r.choice([5, 40]))}</div>",
            lambda: f"<div{named('cookie-notice', 'newsletter-signup', 'popup', 'notice')}><p>{prose(12)}</p></div>",
            lambda: f"<section{named('comments', 'comment-list', 'discussion')}><h3>{prose(2)}</h3>{paragraphs('')}</section>",
            lambda: f"<form><p>{prose(4)}</p><input name=q></form>",
        ])()

    def page() -> str:
        keep = " data-keep"
        body = f"<h1{keep}>{prose(6)}</h1>" + paragraphs(keep)
        for _ in range(r.randrange(3)):
            body += r.choice([
                lambda: f"<h2{keep}>{prose(3)}</h2>{paragraphs(keep)}", lambda: f"<ul{keep}><li{keep}>{prose(9)}</li></ul>",
                lambda: f"<blockquote{keep}><p{keep}>{prose(20)}</p></blockquote>", clutter,
                lambda: f"<div{keep}>{paragraphs(keep)}</div>",
            ])()
        # The page itself counts as the main part unless an element names itself so.
        whole = r.random() < 0.4
        frame = r.choice(["{b}", "{b}", "<div{k}>{b}</div>", "<div{k}><div{k}><section{k}>{b}</section></div></div>"]) if whole else r.choice([
            "<article{k}>{b}</article>", "<main{k}><article{k}>{b}</article></main>", "<main{k}>{b}</main>",
            "<div{k} class='content'>{b}</div>", "<div{k} id='article-body'>{b}</div>",
        ])
        before, after = ("".join(clutter() for _ in range(r.randrange(4))) for _ in range(2))
        top = r.choice(["", f"<header><h1>{prose(2)}</h1>{links()}</header>", f"<div{named('header', 'masthead')}>{prose(3)}</div>"])
        foot = r.choice(["", f"<footer>{prose(6)}</footer>", f"<footer><p>{prose(6)}</p></footer>", f"<div{named('footer')}>{prose(8)}</div>"])
        return f"<html><head><meta></head><body{keep if whole else ''}>{top}{before}{frame.format(k=keep, b=body)}{after}{foot}</body></html>"

    trees = [PageTree(page()) for _ in range(count)]
    labels = [[int("data-keep" in a) for a in t.attributes] for t in trees]
    for tree, kept in zip(trees, labels):
        kept[0] = kept[tree.tag.index("body")]
    return list(zip(trees, labels))


def main_text(page: Column, model: ContentModel) -> Column:
    """The main text of a column of HTML pages."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([model.extract(p) for p in pages], dtype=object)

    return extract(page)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    text = main_text(F.col("html"), ContentModel(labelled_pages()))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
