"""Main text of web pages by wrapper induction.

Pages of one host share a template. Each page's element tree, with like siblings folded into one, is aligned
with those of the host's other pages by simple tree matching. Aligned nodes whose text never changes belong to
the template; the region that holds most of the changing text is the article. A page that marks its article or
main element names its region itself. Elements that HTML marks as menus, forms and the like are left out, unless
the article stands in them.
"""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from functools import lru_cache
from html import unescape

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.session import new_output_dir

#: Elements whose text flows on in the surrounding block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold article text.
ASIDE = frozenset("nav footer button select option textarea input label iframe svg noscript template dialog menu head title object canvas".split())
#: Elements that hold no article text unless the article as a whole stands in them.
AROUND = frozenset("aside form header".split())
#: Class names, ids and roles of readers' comments.
COMMENTS = frozenset("comment comments commentlist comment-list comment-body comments-area comments-section disqus disqus-thread replies reply respond".split())
#: Class names, ids and roles of menus, notices and adverts; like AROUND, they can also be those of a page's frame.
MARKS = frozenset(
    "ad ads advert adverts advertisement advertising ad-banner ad-container ad-slot ad-unit ad-wrapper banner breadcrumb breadcrumbs complementary contentinfo "
    "cookie cookies cookie-banner cookie-consent cookie-notice consent disclaimer footer page-footer site-footer header page-header site-header login menu main-menu nav-menu "
    "modal nav navbar navigation main-nav main-navigation site-nav site-navigation newsletter newsletter-signup notice notices notification pagination popup promo promotion "
    "related related-articles related-posts search search-form share share-buttons sharing sidebar signup skip skip-link social social-links social-share "
    "sponsor sponsored subscribe toolbar widget widgets widget-area".split()
)
#: Class names, ids and roles of adverts within a line of text.
ADVERTS = frozenset("ad ads advert adverts advertisement advertising ad-banner ad-container ad-slot ad-unit ad-wrapper promo promotion sponsor sponsored".split())
#: An open element of the first kind ends where one of the second begins.
ENDS_BEFORE = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|title)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>",
    re.I | re.S,
)
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Siblings of these kinds are one node of the tree: a page has more or fewer of them as its text is long.
FOLDED = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th blockquote pre figure figcaption hr".split())
#: Elements deeper than this, or after so many siblings, are no nodes of their own: their text counts as their parent's.
DEEPEST, MOST_SIBLINGS = 100, 100
CONSTANT_PAGES = 3  # a text counts as constant if at least so many different pages have it and none has another
REGION_SHARE = 0.7  # of the changing text; the region that holds it is the article
FRAME_SHARE = 0.7  # of a page's text; an element with more can be a frame around the article
WHOLE = 10_000  # a node's part of its page's text is counted in units of one in so many


class Page:
    """A page's element tree in document order, and its text blocks with the node that each belongs to."""

    def __init__(self, html: str):
        self.labels, self.parents, self.blocks = ["html"], [-1], []
        folded: dict[tuple[int, str], int] = {}
        doubtful: set[int] = set()  # nodes that hold no article text unless they are a frame around the article
        open_tags, open_nodes, outside = ["html"], [0], 0  # outside: depth of the open element that holds no article text
        text: list[str] = []
        children: dict[int, int] = defaultdict(int)
        opened: Counter[str] = Counter()
        advert, advert_depth = "", 0  # an open inline advert, and how many elements of its kind are open in it

        def new_node(tag: str, parent: int) -> int:
            if len(open_nodes) > DEEPEST or children[parent] >= MOST_SIBLINGS:
                return parent
            children[parent] += 1
            self.labels.append(tag)
            self.parents.append(parent)
            return len(self.labels) - 1

        def end_block():
            if text and not outside:
                joined = " ".join(unescape("".join(text)).split())
                if joined:
                    self.blocks.append((open_nodes[-1], joined))
            text.clear()

        def close(depth: int):
            nonlocal outside
            opened.subtract(open_tags[depth:])
            del open_tags[depth:], open_nodes[depth:]
            outside = 0 if depth <= outside else outside

        done = 0
        for found in MARKUP.finditer(html):
            if found.start() > done and not advert:
                text.append(html[done : found.start()])
            done = found.end()
            if not found[3]:
                continue
            tag = found[3].lower()
            if tag in INLINE and tag not in ASIDE:
                if tag == "br":
                    text.append(" ")
                elif tag == advert:
                    advert_depth += -1 if found[2] else 1
                    advert = advert if advert_depth else ""
                elif not advert and not found[2] and tag not in VOID and not ADVERTS.isdisjoint(names_of(found[4])):
                    advert, advert_depth = tag, 1
                continue
            end_block()
            advert = ""
            if found[2]:
                if opened[tag]:
                    close(next(depth for depth in range(len(open_tags) - 1, 0, -1) if open_tags[depth] == tag))
                continue
            if open_tags[-1] == "p" or tag in ENDS_BEFORE.get(open_tags[-1], ()):
                close(len(open_tags) - 1)
            if tag in VOID or tag in ("html", "body"):
                continue
            parent = open_nodes[-1]
            if not outside:
                names = names_of(found[4])
                if tag in ASIDE or not COMMENTS.isdisjoint(names):
                    outside = len(open_tags)
                elif not MARKS.isdisjoint(names) or tag in AROUND and not (tag == "header" and {"article", "main"}.intersection(open_tags)):
                    parent = new_node(tag, parent)
                    if parent != open_nodes[-1]:
                        doubtful.add(parent)
                    else:
                        outside = len(open_tags)
                else:
                    node = folded.get((parent, tag))
                    if node is None:
                        node = new_node(tag, parent)
                        if tag in FOLDED:
                            folded[parent, tag] = node
                    parent = node
            open_tags.append(tag)
            opened[tag] += 1
            open_nodes.append(parent)
        if not advert:
            text.append(html[done:])
        end_block()
        if doubtful:
            self.drop(doubtful)

    def drop(self, doubtful: set[int]) -> None:
        """Leave out these elements, but for those that the article stands in.

        That is one with the page's only article or main element, or with most of its text, unless the page has
        its heading elsewhere.
        """
        size = len(self.labels)
        chars, articles, headings = [0] * size, [0] * size, [0] * size
        for node, text in self.blocks:
            chars[node] += len(text)
        in_article, in_doubt, heading_elsewhere = [False] * size, [False] * size, False
        for node, (label, parent) in enumerate(zip(self.labels, self.parents)):
            article = label in ("article", "main")
            in_article[node] = article or parent >= 0 and in_article[parent]
            in_doubt[node] = node in doubtful or parent >= 0 and in_doubt[parent]
            articles[node] = int(article and not in_article[parent])
            headings[node] = int(article or label == "h1")
            heading_elsewhere |= headings[node] > 0 and not in_doubt[node]
        own = articles.copy()
        for node in range(size - 1, 0, -1):
            for sums in (chars, articles, headings):
                sums[self.parents[node]] += sums[node]

        kept = {0: 0}
        for node in range(1, size):
            around = articles[node] - own[node] == articles[0] == 1 or chars[node] > FRAME_SHARE * chars[0] and (headings[node] or not heading_elsewhere)
            if self.parents[node] in kept and (node not in doubtful or around):
                kept[node] = len(kept)
        self.labels = [self.labels[node] for node in kept]
        self.parents = [-1, *(kept[self.parents[node]] for node in kept if node)]
        self.blocks = [(kept[node], text) for node, text in self.blocks if node in kept]

    def shape(self) -> tuple:
        return (*self.labels, *self.parents)


def names_of(attributes: str) -> set[str]:
    """An element's class names, id and role, in lower case and with hyphens between words."""
    if not attributes.strip():
        return set()
    return {name for _, *value in ATTRIBUTE.findall(attributes) for name in "".join(value).lower().replace("_", "-").split()}


class Node:
    """A node of a host's template: what its text was like on the pages that have it.

    ``pages`` counts those with text in it, ``parts`` adds up its part of each one's text. ``different`` has the
    smallest hashes of whole pages, as many as it takes to tell different pages from copies of one.
    """

    def __init__(self, name: str, pages: int = 0, parts: int = 0, low: int = 2**63, high: int = -1, different=(), children=()):
        self.name, self.pages, self.parts, self.low, self.high, self.different = name, pages, parts, low, high, different
        self.children = [Node(*c) for c in children]

    def packed(self) -> list:
        return [self.name, self.pages, self.parts, self.low, self.high, self.different, [c.packed() for c in self.children]]

    def add(self, pages: int, parts: int, low: int, high: int, different) -> None:
        self.pages += pages
        self.parts += parts
        self.low, self.high = min(self.low, low), max(self.high, high)
        self.different = sorted({*self.different, *different})[:CONSTANT_PAGES]

    def changes(self) -> bool:
        """Whether its text is not known to be the same on all pages."""
        return self.low != self.high or len(self.different) < CONSTANT_PAGES

    def absorb(self, other: Node) -> None:
        """Add another tree of the same host: paired nodes become one, the others are put in at their place."""
        self.add(other.pages, other.parts, other.low, other.high, other.different)
        merged = []
        for mine, theirs in match_children(self, other):
            if mine is None:
                merged.append(other.children[theirs])
                continue
            if theirs is not None:
                self.children[mine].absorb(other.children[theirs])
            merged.append(self.children[mine])
        self.children = merged


def tree_match(one: Node, two: Node) -> int:
    """Simple tree matching: the most nodes that can be paired with order and ancestry kept."""
    return 0 if one.name != two.name else 1 + match_table(one, two)[-1][-1]


def match_table(one: Node, two: Node) -> list[list[int]]:
    best = [[0] * (len(two.children) + 1) for _ in range(len(one.children) + 1)]
    for i, a in enumerate(one.children):
        for j, b in enumerate(two.children):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + tree_match(a, b))
    return best


def match_children(one: Node, two: Node) -> list[tuple[int | None, int | None]]:
    """Positions of both nodes' children in one common order; paired children stand together."""
    best, i, j, order = match_table(one, two), len(one.children), len(two.children), []
    while i or j:
        if i and best[i][j] == best[i - 1][j]:
            i -= 1
            order.append((i, None))
        elif j and best[i][j] == best[i][j - 1]:
            j -= 1
            order.append((None, j))
        else:
            i, j = i - 1, j - 1
            order.append((i, j))
    return order[::-1]


def page_tree(page: Page) -> tuple[Node, list[Node]]:
    """The page's tree, and its nodes in the order of their numbers."""
    return shape_tree(page.shape())


def shape_tree(shape: tuple) -> tuple[Node, list[Node]]:
    half = len(shape) // 2
    nodes = [Node(name) for name in shape[:half]]
    for node, parent in zip(nodes[1:], shape[half + 1 :]):
        nodes[parent].children.append(node)
    return nodes[0], nodes


def below(node: Node) -> list[Node]:
    return [node, *(x for c in node.children for x in below(c))]


def article_region(root: Node, weights: dict[int, float]) -> Node:
    """The outermost element inside a page that holds most of the changing text, else the whole page.

    ``weights`` has the usual part of a page's text for each changing node.
    """
    total = sum(weights.values())
    for node in below(root)[1:]:
        if node.children and sum(weights.get(id(n), 0) for n in below(node)) > REGION_SHARE * total:
            return node
    return root


def host_of(url: Column) -> Column:
    return F.lower(F.coalesce(F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))


def batch_templates(batches):
    """One template per host and batch of pages."""
    for batch in batches:
        shapes: dict[tuple, tuple[Node, list[Node]]] = {}
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            page = Page(html)
            key = (host, page.shape())
            if key not in shapes:
                shapes[key] = page_tree(page)
            texts = defaultdict(list)
            for node, text in page.blocks:
                texts[node].append(text)
            joined = {node: "\n".join(found) for node, found in texts.items()}
            marks = {node: xxhash.xxh64_intdigest(text.encode("utf-8", "replace")) >> 1 for node, text in joined.items()}
            whole = xxhash.xxh64_intdigest(repr(sorted(marks.values()))) >> 1
            size = sum(map(len, joined.values()))
            for node, text in joined.items():
                shapes[key][1][node].add(1, len(text) * WHOLE // size, marks[node], marks[node], [whole])
        templates: dict[str, Node] = {}
        for (host, _), (tree, _) in shapes.items():
            if host in templates:
                templates[host].absorb(tree)
            else:
                templates[host] = tree
        packed = [json.dumps(t.packed()) for t in templates.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(templates), pa.string()), pa.array(packed, pa.string())], names=["host", "template"])


def host_template(parts: pd.DataFrame) -> pd.DataFrame:
    """Join a host's templates of all batches, in an order that does not depend on the run."""
    first, *others = (Node(*json.loads(t)) for t in sorted(parts["template"], key=lambda t: (-len(t), t)))
    for other in others:
        first.absorb(other)
    return pd.DataFrame({"template_host": [parts["host"].iloc[0]], "template": [json.dumps(first.packed())]})


@lru_cache(maxsize=256)
def read_template(packed: str) -> Node:
    return Node(*json.loads(packed))


@lru_cache(maxsize=4096)
def page_nodes(packed: str, shape: tuple) -> tuple[frozenset[int], frozenset[int], frozenset[int]]:
    """Numbers of the nodes of a page of this shape: those that change, those in the article region of such pages,
    and those in their own article or main elements."""
    root, nodes = shape_tree(shape)
    number = {id(n): k for k, n in enumerate(nodes)}
    weights, pairs = {}, [(read_template(packed), root)]
    while pairs:
        one, two = pairs.pop()
        if one.changes():
            weights[id(two)] = one.parts / max(one.pages, 1)
        pairs += [(one.children[a], two.children[b]) for a, b in match_children(one, two) if a is not None and b is not None]
    changes = frozenset(number[n] for n in weights)
    region = frozenset(number[id(n)] for n in below(article_region(root, weights)))
    marked = frozenset(number[id(x)] for n in nodes if n.name in ("article", "main") for x in below(n))
    return changes, region, marked


def main_blocks(page: Page, packed: str) -> list[str]:
    """The page's text blocks that belong to its article."""
    changes, region, marked = page_nodes(packed, page.shape())
    own = [text for node, text in page.blocks if node in marked]
    if own:
        return own
    changing = [(node, text) for node, text in page.blocks if node in changes]
    inside = sum(len(text) for node, text in changing if node in region)
    if 0 in region or 2 * inside < sum(len(text) for _, text in changing):  # no part of the page is the article as a whole
        return [text for _, text in changing]
    return [text for node, text in page.blocks if node in region]  # headings that all articles share belong to them


def article_texts(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of each page in ``html``: its blocks in page order with an empty line between.

    Templates are learned from all pages of a host, the host taken from ``url``; pages without one count as one
    host. A page without article text, or with NULL ``html``, gets the empty text. A column ``text`` is replaced.
    """
    found = pages.select(host_of(F.col("url")).alias("host"), "html").where("html IS NOT NULL").mapInArrow(batch_templates, "host string, template string")
    folder = new_output_dir(pages.sparkSession, "page-templates")
    found.groupBy("host").applyInPandas(host_template, "template_host string, template string").write.parquet(folder)
    templates = pages.sparkSession.read.schema("template_host string, template string").parquet(folder)

    @F.arrow_udf("string")
    def article(html: pa.Array, template: pa.Array) -> pa.Array:
        texts = []
        for source, packed in zip(html.to_pylist(), template.to_pylist()):
            page = Page(source or "")
            texts.append("\n\n".join(main_blocks(page, packed)) if packed and page.blocks else "")
        return pa.array(texts, pa.string())

    joined = pages.join(templates, host_of(pages["url"]) == templates["template_host"], "left")
    return joined.select(*[pages[c] for c in pages.columns if c != "text"], article(pages["html"], templates["template"]).alias("text"))
