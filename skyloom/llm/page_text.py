"""Main text of web pages by wrapper induction.

Pages of one host are made from the same template.  Some pages of each host are
parsed into trees of block elements.  Texts that all of them have are candidates
for template.  Simple tree matching, which finds the largest common tree that
keeps order and nesting, aligns the elements with these texts and the elements
around them; those aligned in all pages are the host's wrapper.  The wrapper is
then aligned with every page of the host: aligned texts go, all others stay.
This holds inside an article as well, if enough pages with different articles
agree, as articles may share passages.  Elements that say by tag, role, class or
id that they are a menu, footer, sidebar, advert, form or the like are no content
on any page.
"""

from __future__ import annotations

import html as entities
import json
import re
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain

from pyspark.sql import DataFrame, functions as F

from skyloom.llm.storage import Scratch

#: Pages of a host from which its wrapper is induced.
SAMPLE_PAGES = 16
#: Fewest pages that make a text outside of articles template.
LEAST_PAGES = 3
#: Fewest pages with different articles that make a text inside of them template.  A passage that a third of all articles share is in 8 of 8 once in 6,561 hosts.
LEAST_ARTICLES = 8
#: Longer lists of children are aligned in successive portions of this length.
PORTION = 500
#: Wrappers are broadcast to the pages if there are no more hosts than this, and joined by a shuffle otherwise.
BROADCAST_HOSTS = 20_000

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|iframe|svg|object|title)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[!?/][^>]*+(?:>|\Z)|<[a-z][^<>]*+\Z", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD = re.compile(r"[a-z]+")

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
           "mark", "nobr", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that an opening tag of the same group ends.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_MAIN = {"article", "main"}
_CHROME = {"nav", "footer", "aside", "form", "menu", "head", "dialog", "button", "audio", "video", "canvas"}
#: Elements that are the page or its main text, whatever their class, id or role.
_NEVER_CHROME = {"html", "body"} | _MAIN
#: Classes, ids and roles that mark an element as something other than the main text.
_CHROME_NAMES = {
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary", "consent",
    "contentinfo", "cookie", "cookies", "disqus", "footer", "form", "header", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
    "pagination", "pager", "popup", "promo", "promotion", "related", "replies", "search", "share", "sharing", "sidebar", "signup", "social",
    "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
#: Words that turn the meaning of a compound name, as in has-sidebar or tag-cookies.
_TURNING = {"has", "with", "without", "no", "not", "is", "tag", "category", "topic"}
#: A header of one of these holds a title of the main text.
_TITLED = {"entry", "article", "post", "story", "content", "section", "page"}


@lru_cache(maxsize=65536)
def names_chrome(name: str) -> bool:
    """Whether a class, id or role marks an element as something other than the main text, such as ``ad``, ``site-header`` or ``comment_list``."""
    words = set(re.split("[-_]+", name))
    if name in _CHROME_NAMES or not words.isdisjoint(_TURNING):
        return name in _CHROME_NAMES
    return not _CHROME_NAMES.isdisjoint(words - {"header"} if words & _TITLED else words)


class Node:
    """A block element: its tag, the words of its class, id and role, whether one of these marks it as no main text, and its texts and child blocks in order."""

    __slots__ = ("tag", "names", "marked", "parts")

    def __init__(self, tag: str, names: str = "", marked: bool = False):
        self.tag, self.names, self.marked, self.parts = tag, names, marked, []

    def children(self) -> list[Node]:
        return [p for p in self.parts if isinstance(p, Node)]

    def text(self) -> str:
        """The element's own text, without that of child blocks."""
        return clean("".join(p if isinstance(p, str) else " " for p in self.parts))


def clean(text: str) -> str:
    """Character references decoded, white space runs turned into one space, ends trimmed."""
    return " ".join(entities.unescape(text).split())


def parse(page: str) -> Node:
    """The page as a tree of block elements; unclosed, misnested and cut-off markup is read as browsers do, roughly."""
    root = Node("")
    open_nodes, at = [root], 0
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            open_nodes[-1].parts.append(page[at : token.start()])
        at = token.end()
        tag = token.group(3)
        if not tag:
            continue
        tag, closing = tag.lower(), token.group(2)
        if tag in _INLINE:
            continue
        if tag in _VOID:
            open_nodes[-1].parts.append(" ")
            continue
        ends = {tag} if closing else _ENDS.get(tag, set()) | {"p"}
        limit = 0 if closing else next((k for k in range(len(open_nodes) - 1, 0, -1) if open_nodes[k].tag not in ends), 0)
        for k in range(len(open_nodes) - 1, limit, -1):
            if open_nodes[k].tag in ends:
                del open_nodes[k:]
                if closing:
                    break
        if not closing:
            given = " ".join(chain.from_iterable(_NAMES.findall(token.group(4)))).lower() if "=" in token.group(4) else ""
            node = Node(tag, " ".join(sorted(set(_WORD.findall(given)))), tag not in _NEVER_CHROME and any(map(names_chrome, given.split())))
            open_nodes[-1].parts.append(node)
            open_nodes.append(node)
    if at < len(page):
        open_nodes[-1].parts.append(page[at:])
    _spare_main(root)
    return root


def _spare_main(root: Node) -> None:
    """Take the mark off elements around the main text.

    These are all elements around a main element.  Articles may also be teasers
    or comments, so elements around them count only if there is no main element
    and no article outside of marked elements.
    """
    around, outside = [], False
    waiting: list[tuple[Node, tuple]] = [(root, ())]
    while waiting:
        node, marked = waiting.pop()
        if node.tag in _MAIN:
            around.append((node.tag, marked))
            outside = outside or node.tag == "main" or not marked
        marked = (node, marked) if node.marked else marked
        waiting.extend((child, marked) for child in node.children())
    for tag, marked in around:
        while marked and (tag == "main" or not outside):
            marked[0].marked = False
            marked = marked[1]


def is_chrome(node: Node, in_main: bool) -> bool:
    """Whether the element is no part of the main text; the header of an article belongs to it."""
    return node.tag in _CHROME or node.tag == "header" and not in_main or node.marked


@dataclass
class Tree:
    """Elements in page order: what each is, the number of the one around it, and whether it is in the main text."""

    labels: list[tuple] = field(default_factory=list)
    parents: list[int] = field(default_factory=list)
    nodes: list[Node] = field(default_factory=list)

    def children(self) -> list[list[int]]:
        found = [[] for _ in self.labels]
        for number, parent in enumerate(self.parents):
            if parent >= 0:
                found[parent].append(number)
        return found

    def only(self, kept: set[int]) -> Tree:
        """The elements ``kept`` and all around them."""
        for number in range(len(self.labels) - 1, 0, -1):
            if number in kept:
                kept.add(self.parents[number])
        order = sorted(kept)
        place = {number: k for k, number in enumerate(order)} | {-1: -1}
        return Tree([self.labels[n] for n in order], [place[self.parents[n]] for n in order], [self.nodes[n] for n in order] if self.nodes else [])

    def with_texts(self, texts: set[tuple[bool, str]]) -> Tree:
        """The elements with one of ``texts`` and all around them; other texts are left out."""
        found = self.only({0} | {n for n, label in enumerate(self.labels) if label[2:] in texts})
        found.labels = [label if label[2:] in texts else (*label[:3], "") for label in found.labels]
        return found


def content_tree(root: Node) -> Tree:
    """A page's elements without those that are no content.  A label is tag, names, whether in the main text, and own text."""
    tree, waiting = Tree(), [(root, -1, False)]
    while waiting:
        node, parent, in_main = waiting.pop()
        in_main = in_main or node.tag in _MAIN
        number = len(tree.labels)
        tree.labels.append((node.tag, "" if node.tag in _NEVER_CHROME else node.names, in_main, node.text()))
        tree.parents.append(parent)
        tree.nodes.append(node)
        waiting.extend((child, number, in_main) for child in reversed(node.children()) if not is_chrome(child, in_main))
    return tree


class Matching:
    """Simple tree matching of two trees.  Equal subtrees share a shape, and each pair of shapes is matched once."""

    def __init__(self, left: Tree, right: Tree):
        self.numbers, self.shapes, self.sizes, self.common = {}, [], [], {}
        self.left, self.right = left.children(), right.children()
        self.left_shapes, self.right_shapes = self._shaped(left, self.left), self._shaped(right, self.right)

    def _shaped(self, tree: Tree, children: list[list[int]]) -> list[int]:
        found = [0] * len(children)
        for number in range(len(children) - 1, -1, -1):
            shape = tree.labels[number], tuple(found[c] for c in children[number])
            if shape not in self.numbers:
                self.numbers[shape] = len(self.shapes)
                self.shapes.append(shape)
                self.sizes.append(1 + sum(self.sizes[c] for c in shape[1]))
            found[number] = self.numbers[shape]
        return found

    def _size(self, a: int, b: int) -> int:
        """Size of the largest common tree of two shapes, 0 if their roots differ; pairs of their children must be known."""
        return self.sizes[a] if a == b else self.common.get((a, b), 0)

    def _measure(self, a: int, b: int) -> None:
        waiting = [(a, b)]
        while waiting:
            a, b = waiting[-1]
            (label, below), (other, under) = self.shapes[a], self.shapes[b]
            if a != b and label == other and (a, b) not in self.common:
                inner = [(x, y) for x in set(below) for y in set(under) if x != y and (x, y) not in self.common and self.shapes[x][0] == self.shapes[y][0]]
                if inner:
                    waiting.extend(inner)
                    continue
                self.common[a, b] = 1 + sum(self._size(below[i], under[j]) for i, j in self._align(below, under))
            waiting.pop()

    def _align(self, left: tuple, right: tuple) -> list[tuple[int, int]]:
        """The places of two lists of shapes that are matched, in order, for the largest sum of sizes."""
        pairs, i, j, ends = [], 0, 0, 0
        while i < min(len(left), len(right)) and left[i] == right[i]:
            i += 1
        pairs, j = [(k, k) for k in range(i)], i
        while ends < min(len(left), len(right)) - i and left[-1 - ends] == right[-1 - ends]:
            ends += 1
        stop, halt = len(left) - ends, len(right) - ends
        while i < stop and j < halt:
            rows, columns = left[i : min(stop, i + PORTION)], right[j : min(halt, j + PORTION)]
            best = [[0] * (len(columns) + 1)]
            for a in rows:
                above, row = best[-1], [0]
                for k, b in enumerate(columns):
                    size = self._size(a, b)
                    row.append(max(above[k + 1], row[k], above[k] + size if size else 0))
                best.append(row)
            found, x, y = [], len(rows), len(columns)
            while x and y:
                if best[x][y] == best[x - 1][y]:
                    x -= 1
                elif best[x][y] == best[x][y - 1]:
                    y -= 1
                else:
                    x, y = x - 1, y - 1
                    found.append((i + x, j + y))
            pairs.extend(reversed(found))
            last = i + len(rows) == stop and j + len(columns) == halt
            i, j = (found[0][0] + 1, found[0][1] + 1) if found and not last else (i + len(rows), j + len(columns))
        return pairs + [(len(left) - k, len(right) - k) for k in range(ends, 0, -1)]

    def pairs(self) -> list[tuple[int, int]]:
        """The numbers of the matched elements of both trees."""
        roots = self.left_shapes[0], self.right_shapes[0]
        if self.shapes[roots[0]][0] != self.shapes[roots[1]][0]:
            return []
        self._measure(*roots)
        found, at = [(0, 0)], 0
        while at < len(found):
            ours, theirs = self.left[found[at][0]], self.right[found[at][1]]
            matched = self._align(tuple(self.left_shapes[c] for c in ours), tuple(self.right_shapes[c] for c in theirs))
            found.extend((ours[i], theirs[j]) for i, j in matched)
            at += 1
        return found


def induce(pages: list[str]) -> str:
    """The wrapper of some pages of one host: the texts that all of them have at the same place and the elements around these; empty if there are none.

    Of pages whose articles have over half of their text in common, only the first counts.
    """
    trees, articles = [], []
    for page in sorted(set(pages), key=lambda page: (len(page), page)):
        tree = content_tree(parse(page))
        article = {text: len(text) for _, _, in_main, text in tree.labels if in_main and text}
        if all(2 * sum(article[t] for t in article.keys() & other.keys()) <= min(sum(article.values()), sum(other.values())) for other in articles if article and other):
            trees.append(tree)
            articles.append(article)
    if len(trees) < LEAST_PAGES:
        return ""
    shared = set.intersection(*({label[2:] for label in tree.labels if label[3]} for tree in trees))
    if len(trees) < LEAST_ARTICLES:
        shared = {text for text in shared if not text[0]}
    wrapper = trees[0].with_texts(shared)
    for tree in trees[1:]:
        if not shared:
            return ""
        wrapper = wrapper.only({ours for ours, _ in Matching(wrapper, tree.with_texts(shared)).pairs()} | {0})
        shared = {label[2:] for label in wrapper.labels if label[3]}
    return json.dumps([wrapper.labels, wrapper.parents], ensure_ascii=False) if shared else ""


@lru_cache(maxsize=256)
def _read_wrapper(wrapper: str) -> tuple[Tree, set]:
    labels, parents = json.loads(wrapper)
    labels = [tuple(label) for label in labels]
    return Tree(labels, parents), {label[2:] for label in labels if label[3]}


def extract(page: str | None, wrapper: str | None = None) -> str:
    """The main text of a page: its blocks that are no template, in page order, joined by one space."""
    root, template = parse(page or ""), set()
    content = content_tree(root)
    if wrapper:
        known, texts = _read_wrapper(wrapper)
        tree = content.with_texts(texts)
        template = {id(tree.nodes[theirs]) for _, theirs in Matching(known, tree).pairs() if tree.labels[theirs][3]}
    only_main = any(label[2] for label in content.labels)
    blocks, run, inside = [], [], [(iter(root.parts), not only_main and id(root) not in template, False)]
    while inside:
        parts, keep, in_main = inside[-1]
        part = next(parts, None)
        if isinstance(part, str):
            run.append(part)
            continue
        if keep and run:
            blocks.append(clean("".join(run)))
        run = []
        if part is None:
            inside.pop()
        elif not is_chrome(part, in_main):
            in_main = in_main or part.tag in _MAIN
            inside.append((iter(part.parts), (in_main or not only_main) and id(part) not in template, in_main))
    return " ".join(b for b in blocks if b)


def main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text, to ``pages`` (``url`` and ``html``).

    A null or empty page, or one without main text, gives an empty text.  Pages
    without a host share one wrapper that holds no template.  Other columns
    are kept; an earlier column ``text`` is replaced.
    """
    scratch = Scratch(pages.sparkSession, "page-text")
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]+)", 1))
    hosted = pages.drop("text").withColumn("_host", host)

    @F.pandas_udf("string")
    def wrapper(samples):
        return samples.map(lambda pages: induce(list(pages)))

    @F.pandas_udf("string")
    def text(html, wrappers):
        return html.combine(wrappers, lambda page, found: extract(page, found or None))

    order = F.xxhash64("html")
    sample = (hosted.where("_host != '' AND html != ''").groupBy("_host", F.pmod(order, F.lit(SAMPLE_PAGES)).alias("slot"))
              .agg(F.min_by("html", order).alias("html")).groupBy("_host").agg(F.collect_list("html").alias("pages")))
    wrappers = scratch.keep(sample.select("_host", wrapper("pages").alias("_wrapper")), "wrappers")
    few = wrappers.count() <= BROADCAST_HOSTS
    joined = hosted.join(F.broadcast(wrappers) if few else wrappers, "_host", "left")
    return joined.withColumn("text", text("html", F.coalesce("_wrapper", F.lit("")))).drop("_host", "_wrapper")
