"""Main text of web pages by boosted trees over the nodes of their element trees.

Two models judge each node: is all of it main text, is none of it. A page is then cut at the
nodes where these judgements are surest as a whole, so no node is kept below one that was
dropped, nor the reverse. The models learn from made-up layouts around texts of the pages.
"""

from __future__ import annotations

import html
import random
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.components import stored

#: Pages whose texts fill the training layouts, about, and layouts made from each.
TRAINING_PAGES, LAYOUTS = 150, 3
#: Loss of certainty that each further cut must make good.
CUT_COST = 0.5

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>=]+|=)*+)(?:>|\Z)|[^<]+|<", re.S)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements whose content is no text of the page.
HIDDEN = {"script", "style", "template", "noscript", "iframe", "svg", "head", "title", "textarea", "select", "button", "object"}
RAW = {"script", "style", "textarea", "title", "iframe"}
#: Elements that close an open one of the same group.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Tag names and attribute words by what they hold.
GROUPS = {
    "main": ["article", "main", "content", "post", "entry", "story", "body", "text", "prose"],
    "menu": ["nav", "navigation", "menu", "navbar", "breadcrumb", "breadcrumbs", "toc", "pagination", "skip"],
    "frame": ["header", "footer", "masthead", "banner", "topbar", "copyright", "legal"],
    "side": ["aside", "sidebar", "widget", "related", "recommended", "promo", "share", "social", "newsletter", "subscribe"],
    "advert": ["ad", "ads", "advert", "advertisement", "sponsored", "sponsor"],
    "notice": ["cookie", "cookies", "consent", "notice", "alert", "popup", "modal", "gdpr", "dialog"],
    "comment": ["comment", "comments", "reply", "replies", "discussion", "disqus"],
    "form": ["form", "login", "signup", "search", "fieldset"],
}
_GROUP = {word: i for i, words in enumerate(GROUPS.values()) for word in words}


class Node:
    __slots__ = ("tag", "words", "parent", "items", "chars", "linked", "nodes", "truth")

    def __init__(self, tag: str, words: str, parent: Node | None) -> None:
        self.tag, self.words, self.parent = tag, words, parent
        self.items: list[Node | str] = []
        self.chars = self.linked = self.nodes = 0
        self.truth = None


def parse(page: str) -> Node:
    """Element tree of a page; missing and stray end tags are put up with."""
    root = at = Node("html", "", None)
    place, end = 0, len(page)
    while place < end:
        found = TOKEN.match(page, place)
        place, tag = found.end(), (found[2] or "").lower()
        if not tag:
            if found[0][0] != "<" or found[0] == "<":
                at.items.append(found[0])
            continue
        if found[1]:
            node = at
            while node is not None and node.tag != tag:
                node = node.parent
            if node is not None and node.parent is not None:
                at = node.parent
            continue
        closed = CLOSES.get(tag, () if tag in INLINE else ("p",))
        node = at
        while node is not None and node.tag not in closed and (node.tag in INLINE or node.tag in ("td", "th", "p") and tag in CLOSES):
            node = node.parent
        if node is not None and node.tag in closed and node.parent is not None:
            at = node.parent
        words = " ".join(v for pair in re.findall(r"(?:class|id|role|data-truth)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))",
                                                  found[3], re.I) for v in pair) if "=" in found[3] else ""
        node = Node(tag, words, at)
        at.items.append(node)
        if tag in RAW:
            close = re.compile(f"</{tag}", re.I).search(page, place)
            place = close.start() if close else end
        if tag not in VOID and not found[3].endswith("/"):
            at = node
    return root


def describe(root: Node) -> tuple[list[Node], np.ndarray]:
    """The page's block nodes with text, parents first, and the features of each."""
    nodes: list[Node] = []
    stack = [(root, False)]
    order: list[Node] = []
    while stack:
        node, _ = stack.pop()
        order.append(node)
        stack += [(x, False) for x in reversed(node.items) if isinstance(x, Node) and x.tag not in HIDDEN]
    for node in reversed(order):
        node.chars += sum(len(x.strip()) for x in node.items if isinstance(x, str))
        node.nodes += 1
        if node.tag == "a":
            node.linked = node.chars
        if node.parent is not None:
            for name in ("chars", "linked", "nodes"):
                setattr(node.parent, name, getattr(node.parent, name) + getattr(node, name))
    rows, depth, flags = [], {None: 0}, {None: (0,) * len(GROUPS)}
    siblings: dict[Node | None, Counter] = {}
    whole = max(1, root.chars)
    for node in order:
        depth[node] = depth[node.parent] + 1
        own = [0] * len(GROUPS)
        for word in [node.tag, *re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", node.words).lower())]:
            if word in _GROUP and word != "body":
                own[_GROUP[word]] = 1
        flags[node] = tuple(max(a, b) for a, b in zip(own, flags[node.parent]))
        if node.tag in INLINE or not node.chars:
            continue
        if node.parent not in siblings:
            siblings[node.parent] = Counter(x.tag for x in node.parent.items if isinstance(x, Node)) if node.parent else Counter([node.tag])
        tags = siblings[node.parent]
        nodes.append(node)
        rows.append((np.log1p(node.chars), node.chars / node.nodes, node.linked / node.chars, node.chars / whole, depth[node],
                     np.log1p(tags.total()), tags[node.tag] / tags.total(),
                     node.tag in ("p", "h1", "h2", "h3", "pre", "blockquote"), *own, *flags[node]))
    return nodes, np.array(rows, float).reshape(len(rows), 8 + 2 * len(GROUPS))


def blocks(node: Node, dropped: set[Node]) -> list[str]:
    """Texts of the blocks in page order without the dropped nodes, white space as single spaces."""
    out, parts = [], []
    stack: list = [node]
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            parts.append(item)
        elif item is None:
            out.append(parts)
            parts = []
        elif item.tag == "br":
            parts.append(" ")
        elif item.tag not in HIDDEN and item not in dropped:
            edge = [] if item.tag in INLINE else [None]
            stack += [*edge, *reversed(item.items), *edge]
    texts = (" ".join(html.unescape("".join(part)).split()) for part in [*out, parts])
    return [text for text in texts if text]


def decode(nodes: list[Node], all_main: np.ndarray, none_main: np.ndarray) -> set[Node]:
    """Nodes to drop: the cut through the tree with the greatest joint log-probability."""
    keep, drop = np.log(np.clip(all_main, 1e-6, 1)), np.log(np.clip(none_main, 1e-6, 1))
    at = {node: i for i, node in enumerate(nodes)}
    children: list[list[int]] = [[] for _ in nodes]
    for i, node in enumerate(nodes):
        above = node.parent
        while above is not None and above not in at:
            above = above.parent
        if above is not None:
            children[at[above]].append(i)
    best = np.maximum(keep, drop)
    cut = [False] * len(nodes)
    for i in range(len(nodes) - 1, -1, -1):
        if children[i]:
            split = sum(best[j] for j in children[i]) / len(children[i]) ** 0.5 - CUT_COST
            if split > best[i]:
                best[i], cut[i] = split, True
    dropped, todo = set(), [0] if nodes else []
    while todo:
        i = todo.pop()
        if cut[i]:
            todo += children[i]
        elif drop[i] > keep[i]:
            dropped.add(nodes[i])
    return dropped


def layout(texts: list[str], rng: random.Random) -> str:
    """A made-up page round some texts; the attribute data-truth marks main text (1) and the rest (0)."""
    text = lambda least, most: html.escape(" ".join(rng.choice(texts).split()[:rng.randint(least, most)]) or "x")

    def part(kinds: list[str], group: str, body: str) -> str:
        tag = rng.choice([*kinds, "div", "div", "section"])
        name = rng.choice(GROUPS[group]) + rng.choice(["", "-box", " wrap", "_inner"]) if tag in ("div", "section") or rng.random() < .3 else ""
        return f'<{tag} class="{name}" data-truth="0">{body}</{tag}>'

    links = lambda: "<ul>" + "".join(f'<li><a href="/">{text(1, 3)}</a></li>' for _ in range(rng.randint(2, 12))) + "</ul>"
    lines = lambda least, most: "".join(f"<p>{text(3, 60)}</p>" for _ in range(rng.randint(least, most)))
    rest = {"menu": lambda: part(["nav"], "menu", links()), "frame": lambda: part(["header", "footer"], "frame", text(2, 25)),
            "side": lambda: part(["aside"], "side", rng.choice([links(), lines(1, 3)])), "advert": lambda: part([], "advert", text(3, 30)),
            "notice": lambda: part([], "notice", text(5, 40)), "form": lambda: part(["form"], "form", f"<label>{text(1, 4)}</label>"),
            "comment": lambda: part([], "comment", "".join(f"<div class=comment>{lines(1, 2)}</div>" for _ in range(rng.randint(1, 5))))}
    some = lambda kinds, most: "".join(rest[rng.choice(kinds)]() for _ in range(rng.randint(0, most)))
    inside = [f"<h1>{text(2, 10)}</h1>", *(rng.choice([f"<p>{text(1, 200)}</p>", f"<p>{text(20, 200)}</p>", f"<h2>{text(1, 6)}</h2>",
              f"<ul><li>{text(3, 20)}</li><li>{text(3, 20)}</li></ul>", f"<blockquote>{text(5, 50)}</blockquote>"])
              for _ in range(rng.randint(1, 12)))]
    inside = [re.sub(r"^<(\w+)", r'<\1 data-truth="1"', x) for x in inside]
    if rng.random() < 0.3:
        inside.insert(rng.randrange(1, len(inside) + 1), rest[rng.choice(["advert", "side", "form"])]())
    tag = rng.choice(["article", "main", "div", "div"])
    name = f' class="{rng.choice(GROUPS["main"])}"' if tag == "div" else ""
    page = some(["menu", "frame", "notice", "advert"], 4) + f"<{tag}{name}>{''.join(inside)}</{tag}>" + some(
        ["comment", "side", "frame", "advert", "form", "menu"], 5)
    return f"<html><body>{f'<div id=page>{page}</div>' if rng.random() < 0.4 else page}</body></html>"


def _examples(page: str) -> list[tuple[list[float], int, int]]:
    """Features of each node of a made-up page, and whether all or none of its text is main."""
    root = parse(page)
    nodes, features = describe(root)
    truth = {}
    for node in nodes:
        own = re.search(r"(?:^| )([01])(?: |$)", node.words)
        truth[node] = int(own[1]) if own else truth.get(node.parent)
    mixed: dict[Node, set] = {}
    for node in reversed(nodes):
        if truth[node] is not None:
            mixed.setdefault(node, set()).add(truth[node])
        if node.parent is not None:
            mixed.setdefault(node.parent, set()).update(mixed.get(node, ()))
    return [(row.tolist(), int(mixed.get(n) == {1}), int(mixed.get(n) == {0})) for n, row in zip(nodes, features) if mixed.get(n)]


def fit(pages: DataFrame) -> list[list[tuple]]:
    """Train both models on layouts round the texts of a sample of pages (page_id, html).

    Returns each as a list of trees with their weights, as arrays that tasks can apply.
    """
    share = min(1.0, TRAINING_PAGES / max(1, pages.count()))
    sample = pages.where("html is not null").where(F.pmod(F.xxhash64("page_id"), F.lit(1_000_000)) < int(share * 1_000_000) + 1)

    def make(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for page_id, page in zip(batch.page_id, batch.html):
                rng = random.Random(str(page_id))
                texts = blocks(parse(page), set()) or ["text"]
                rows += [x for _ in range(LAYOUTS) for x in _examples(layout(texts, rng))]
            yield pd.DataFrame(rows, columns=["x", "all_main", "none_main"])

    examples = stored(sample.select(F.col("page_id").cast("string"), "html").mapInPandas(make, "x array<double>, all_main int, none_main int")
                      .coalesce(4)).withColumn("features", array_to_vector("x"))
    models = []
    for label in ("all_main", "none_main"):
        if examples.select(label).distinct().count() < 2:
            return []
        model = GBTClassifier(labelCol=label, maxIter=12, maxDepth=4, stepSize=0.3, seed=1).fit(examples)
        models.append([(weight, _arrays(tree._java_obj.rootNode())) for weight, tree in zip(model.treeWeights, model.trees)])
    return models


def _arrays(root) -> tuple[list[int], list[float], list[int], list[float]]:
    """A fitted tree as arrays: feature (-1 at a leaf), threshold, left child (the right one follows it), prediction."""
    todo, feature, threshold, left, value = [root], [], [], [], []
    for node in todo:
        leaf = node.subtreeDepth() == 0
        feature.append(-1 if leaf else node.split().featureIndex())
        threshold.append(0.0 if leaf else node.split().threshold())
        left.append(0 if leaf else len(todo))
        value.append(node.prediction())
        todo += [] if leaf else [node.leftChild(), node.rightChild()]
    return feature, threshold, left, value


def chance(model: list[tuple], features: np.ndarray) -> np.ndarray:
    """Probability that a fitted model gives each row of features."""
    margin = np.zeros(len(features))
    for weight, tree in model:
        feature, threshold, left, value = map(np.array, tree)
        at = np.zeros(len(features), int)
        while (inner := feature[at] >= 0).any():
            right = features[np.arange(len(at)), np.maximum(feature[at], 0)] > threshold[at]
            at = np.where(inner, left[at] + right, at)
        margin += weight * value[at]
    return 1 / (1 + np.exp(-2 * margin))


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of each page (page_id, url, html): the blocks of the article, joined by two line feeds.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, markup and comments
    of readers go. Returns ``page_id``, ``url``, ``text`` (empty if none) and ``n_chars``. A null
    page is an empty one; rows that repeat an id are each read. Without any page with text to
    learn from, texts are kept whole.
    """
    models = fit(pages)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 200):
                rows = batch.slice(first, 200)
                roots = [parse(page or "") for page in rows.column(2).to_pylist()]
                described = [describe(root) for root in roots]
                features = np.concatenate([x for _, x in described])
                scores = [chance(m, features) for m in models] or [np.ones(len(features)), np.zeros(len(features))]
                texts, at = [], 0
                for root, (nodes, own) in zip(roots, described):
                    part = slice(at, at := at + len(own))
                    texts.append("\n\n".join(blocks(root, decode(nodes, scores[0][part], scores[1][part]))))
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), pa.array(texts, pa.string()),
                                                  pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(work, "page_id long, url string, text string, n_chars long")
