"""Main text of web pages by wrapper induction.

Every page becomes a small tree: block elements with their tag and class,
where siblings of one kind (paragraphs, list items) share a node. Pages of a
host that keep their text in the same kind of place have one layout. The most
frequent tree of a layout is its wrapper, and simple tree matching aligns every
other tree of the layout with it. A text that most articles repeat in one place
of the wrapper is template; what varies is content, unless markup says that it
is a menu, an advert, a comment and the like.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerops.llm.common import join_groups, stored
from ledgerops.llm.urls import url_host

#: A text is template if this share of a layout's different articles, and one more, have it in one place.
TEMPLATE_SHARE = 0.75
#: Marked articles with a smaller share of a page's text are teasers beside an article without a mark.
TEASER_SHARE = 0.1

#: Elements that start a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements that hold the other blocks of an article.
_CONTAINERS = frozenset("article body center div form main section table tbody td tr".split())
#: Elements whose text is never part of an article, and words in class or id that say the same.
NOISE_TAGS = frozenset("aside button dialog fieldset footer menu nav select".split())
NOISE_WORDS = frozenset(
    "ad ads advert advertisement advertising comment comments consent cookie cookies disqus newsletter popup promo replies "
    "respond sponsor sponsored subscribe".split())
#: Words that also name the frame around a whole page; what they name is noise unless it holds the article. So are forms.
FRAME_WORDS = frozenset(
    "banner breadcrumb breadcrumbs card footer form header login masthead menu modal nav navbar navigation notice related "
    "search share sharing sidebar signup social teaser widget".split())
#: A name that begins with one of these tells what a page has or lacks, as in has-sidebar, or is an article's own header.
_ABOUT = frozenset("article entry has hide is no post show story with without".split())

#: Elements that are left out as a whole.
_SKIPPED = {name: re.compile(rf"</{name}\b[^>]*>", re.IGNORECASE) for name in "script style title noscript template textarea svg iframe".split()}
_MARKUP = re.compile(r"<(?:(/?)([a-z][a-z0-9]*)|!--|[!?/])", re.IGNORECASE)
#: The rest of a tag; a > within quotes does not end it.
_ATTRIBUTES = re.compile(r"""((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
#: A tag that the end of the page cuts off.
_CUT_TAG = re.compile(r"<[a-z/!?][^<]*\Z", re.IGNORECASE)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: An element of the first kind ends when one of the second begins.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}}


def _tags(html: str) -> Iterator[tuple[int, int, str, str, str]]:
    """Start, end, slash, name and attributes of each piece of markup; the name is empty for comments and what is skipped.

    Linear in the page's length: what was once searched for in vain is not searched for again.
    """
    at, quotes, unclosed = 0, True, set()
    while found := _MARKUP.search(html, at):
        start, at = found.span()
        slash, name = found[1] or "", (found[2] or "").lower()
        if found[0] == "<!--":
            end = html.find("-->", start + 2)
            at = end + 3 if end >= 0 else len(html)
            yield start, at, "", "", ""
            continue
        rest = _ATTRIBUTES.match(html, at) if quotes and name else None
        if rest:
            attributes, at = rest[1], rest.end()
        else:
            quotes = quotes and not name  # a quote stays open: from here on quotes mean nothing
            end = html.find(">", at)
            if end < 0:
                return
            attributes, at = html[at:end], end + 1
        if name in _SKIPPED and not slash and name not in unclosed and not attributes.endswith("/"):
            if end := _SKIPPED[name].search(html, at):
                at = end.end()
            elif name in ("script", "style"):
                at = len(html)
            else:
                unclosed.add(name)
        yield start, at, slash, "" if name in _SKIPPED else name, attributes


def _mark(tag: str, names: str) -> str:
    """- noise, ~ noise unless it holds the article, ^ noise unless it is in or holds the article, + article, . neither."""
    if tag in NOISE_TAGS:
        return "-"
    words = [] if tag == "body" else [word for name in names.split() if (parts := re.split(r"[^a-z]+", name))[0] not in _ABOUT for word in parts]
    if not NOISE_WORDS.isdisjoint(words):
        return "-"
    if tag == "header":
        return "^"
    if tag == "form" or not FRAME_WORDS.isdisjoint(words):
        return "~"
    return "+" if tag in ("article", "main") or "main" in words else "."


def parse_page(html: str) -> tuple[str, list[int], list[bool], list[str]]:
    """The page's tree and its blocks of text in order: node, whether all of it is link text, text.

    The tree is written as one line per node with the parent's number, a mark
    (see :func:`_mark`) and the element's tag and classes without their numbers.
    """
    lines, children = ["-1 . page"], [{}]
    open_: list[tuple[str, int]] = [("page", 0)]
    depth: Counter[str] = Counter()
    nodes, linked, texts = [], [], []
    parts: list[str] = []
    in_link, plain, at = False, False, 0

    def finish() -> None:
        nonlocal plain, in_link
        if parts and (text := " ".join(unescape("".join(parts)).split())):
            nodes.append(open_[-1][1])
            linked.append(not plain)
            texts.append(text)
        parts.clear()
        plain = in_link = False

    for start, end, slash, tag, attributes in _tags(html):
        if start > at:
            parts.append(piece := html[at:start])
            plain = plain or not in_link and not piece.isspace()
        at = end
        if tag == "a":
            in_link = not slash
        elif tag == "br":
            parts.append(" ")
        elif tag not in BLOCKS and tag not in NOISE_TAGS:
            continue
        elif slash:
            if depth[tag]:
                finish()
                while (closed := open_.pop()[0]) != tag:
                    depth[closed] -= 1
                depth[tag] -= 1
        else:
            finish()
            if open_[-1][0] == "p" or tag in _ENDS.get(open_[-1][0], ()):
                depth[open_.pop()[0]] -= 1
            if tag == "hr":
                continue
            names = re.sub(r"\d+", "", " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)).lower()) if attributes else ""
            label = f"{_mark(tag, names)} {tag}{'.' + '.'.join(names.split()) if names else ''}"
            parent = open_[-1][1]
            if label not in children[parent]:
                children[parent][label] = len(lines)
                lines.append(f"{parent} {label}")
                children.append({})
            open_.append((tag, children[parent][label]))
            depth[tag] += 1
    parts.append(_CUT_TAG.sub("", html[at:]))
    plain = plain or not in_link and bool(parts[-1].strip())
    finish()
    return "\n".join(lines), nodes, linked, texts


def _tree(shape: str) -> tuple[list[str], list[int]]:
    """Labels and parents; a parent comes before its children."""
    rows = [line.split(" ", 1) for line in shape.split("\n")]
    return [label for _, label in rows], [int(parent) for parent, _ in rows]


def align(shape: str, wrapper: str) -> list[int]:
    """Simple tree matching: for each node of ``shape`` its partner in ``wrapper``, or -1.

    Partners have equal labels and partnered parents, keep the order of
    siblings, and are as many as possible. Siblings differ in their labels, so
    that a node has one possible partner and the best choice among siblings is
    the heaviest rising sequence of partners.
    """
    (labels, parents), (others, others_parents) = _tree(shape), _tree(wrapper)
    places = {(parent, label): place for place, (parent, label) in enumerate(zip(others_parents, others))}
    possible = [0] + [-1] * (len(labels) - 1)
    below: list[list[int]] = [[] for _ in labels]
    for node in range(1, len(labels)):
        if (above := possible[parents[node]]) >= 0 and (place := places.get((above, labels[node]), -1)) >= 0:
            possible[node] = place
            below[parents[node]].append(node)

    weight, chosen = [1] * len(labels), [[] for _ in labels]
    for node in range(len(labels) - 1, -1, -1):  # children first
        ends, totals, last, before = [], [], [], {}  # rising sequences by the place they end in; later ends weigh more
        for child in below[node]:
            at = bisect_left(ends, possible[child])
            total = weight[child] + (totals[at - 1] if at else 0)
            before[child] = last[at - 1] if at else None
            stop = at
            while stop < len(ends) and totals[stop] <= total:
                stop += 1
            ends[at:stop], totals[at:stop], last[at:stop] = [possible[child]], [total], [child]
        child = last[-1] if last else None
        weight[node] += totals[-1] if totals else 0
        while child is not None:
            chosen[node].append(child)
            child = before[child]

    partner, waiting = [-1] * len(labels), [0]
    while waiting:
        node = waiting.pop()
        partner[node] = possible[node]
        waiting += chosen[node]
    return partner


def _summed(parents: list[int], own: list[int]) -> list[int]:
    """What each node and all below it hold together."""
    total = own.copy()
    for node in range(len(own) - 1, 0, -1):
        total[parents[node]] += total[node]
    return total


def article_blocks(shape: str, nodes: list[int], linked: list[bool], texts: list[str]) -> tuple[list[int], str]:
    """Which blocks may be article text, and the layout: the path to the element that holds most of them.

    They lie inside an article if the page marks one, and in no noise. Without
    a marked article, neighbouring blocks that are only links are menus.
    """
    labels, parents = _tree(shape)
    size, noise, main = [0] * len(labels), [False] * len(labels), [False] * len(labels)
    for node, text in zip(nodes, texts):
        size[node] += len(text)
    for node in range(1, len(labels)):
        noise[node] = noise[parents[node]] or labels[node][0] == "-"
        main[node] = not noise[node] and (main[parents[node]] or labels[node][0] == "+")
    held = _summed(parents, [0 if n else s for s, n in zip(size, noise)])
    marked = _summed(parents, [s if m else 0 for s, m in zip(size, main)])
    for node in range(1, len(labels)):
        parent, mark = parents[node], labels[node][0]
        frame = mark == "~" or mark == "^" and not main[parent]
        noise[node] = noise[node] or noise[parent] or frame and not (2 * held[node] > held[0] and marked[node] == marked[0])
        main[node] = main[node] and not noise[node]

    inside = sum(s for s, m in zip(size, main) if m)
    if inside and inside >= TEASER_SHARE * sum(s for s, n in zip(size, noise) if not n):
        kept = [i for i, node in enumerate(nodes) if main[node]]
    else:
        kept = [i for i, node in enumerate(nodes) if not noise[node]]
        menu = [linked[i] and not re.match(r". h\d", labels[nodes[i]]) for i in kept]
        kept = [i for k, i in enumerate(kept) if not (menu[k] and (k and menu[k - 1] or menu[k + 1 : k + 2] == [True]))]

    own = [0] * len(labels)
    for i in kept:
        own[nodes[i]] += len(texts[i])
    total, path, at = _summed(parents, own), [], 0
    for node in range(1, len(labels)):
        if parents[node] == at and 2 * total[node] > total[0] and re.split(r"[ .]+", labels[node][2:])[0] in _CONTAINERS:
            path.append(labels[node])
            at = node
    return kept, "/".join(path)


def _parsed(pages: DataFrame) -> DataFrame:
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for html in batch.pop("html"):
                shape, nodes, linked, texts = parse_page(html or "")
                kept, layout = article_blocks(shape, nodes, linked, texts)
                rows.append((layout, shape, [nodes[i] for i in kept], [texts[i] for i in kept]))
            made = zip(*rows) if rows else [[]] * 4
            yield batch.assign(**dict(zip(("layout", "shape", "nodes", "blocks"), made)))

    plain = pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host"))
    schema = plain.drop("html").schema.add("layout", "string").add("shape", "string")
    schema = schema.add("nodes", T.ArrayType(T.IntegerType())).add("blocks", T.ArrayType(T.StringType()))
    return plain.mapInPandas(parse, schema).withColumn("hashes", F.transform("blocks", lambda block: F.xxhash64(block))).withColumn(
        "article", F.array_max(F.transform("blocks", lambda block: F.struct(F.length(block), F.xxhash64(block).alias("hash"))))["hash"])


def _aligned(shapes: DataFrame) -> DataFrame:
    def aligned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["host", "layout", "shape"]].assign(places=[align(s, w) for s, w in zip(batch["shape"], batch["wrapper"])])

    return shapes.select("host", "layout", "shape", "wrapper").mapInPandas(aligned, "host string, layout string, shape string, places array<int>")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages``.

    ``text`` holds the article's blocks in page order, one per line, with
    character references decoded and white space inside a block made one space.
    It is empty for a NULL or empty page and where nothing is content; broken
    markup is read as browsers do for the common cases. Pages without a host
    are compared with each other. Pages with the same longest block count as
    one article, so that copies of an article do not make it template. Repeated
    rows give repeated results.
    """
    parsed = stored(_parsed(pages), "parsed_pages")
    shapes = parsed.groupBy("host", "layout", "shape").agg(F.count("*").alias("n"))
    wrappers = shapes.groupBy("host", "layout").agg(F.max(F.struct("n", "shape"))["shape"].alias("wrapper"))
    places = stored(_aligned(join_groups(shapes, wrappers, ["host", "layout"])), "page_places")

    # How many different articles have a text in a place, and how many have any?
    located = join_groups(parsed.select("host", "layout", "shape", "article", "nodes", "hashes"), places, ["host", "layout", "shape"])
    blocks = located.select("host", "layout", "article", F.explode(F.expr(
        "array_distinct(transform(hashes, (text, i) -> struct(places[nodes[i]] as place, text)))")).alias("block"))
    blocks = blocks.where("block.place >= 0").select("host", "layout", "article", "block.*").distinct()
    texts = blocks.groupBy("host", "layout", "place", "text").agg(F.count("*").alias("n")).where("n > 2")
    articles = blocks.select("host", "layout", "place", "article").distinct().groupBy("host", "layout", "place").agg(F.count("*").alias("articles"))
    template = (join_groups(texts, articles, ["host", "layout", "place"]).where(F.col("n") >= TEMPLATE_SHARE * (F.col("articles") + 1))
                .groupBy("host", "layout").agg(F.collect_set(F.struct("place", "text")).alias("template")))  # a page's blocks at most, or little more

    places = stored(join_groups(places, template, ["host", "layout"], "left"), "page_templates")
    found = join_groups(parsed.drop("article"), places, ["host", "layout", "shape"])
    text = F.expr("array_join(filter(blocks, (block, i) -> template is null or "
                  "not array_contains(template, struct(places[nodes[i]] as place, hashes[i] as text))), '\n')")
    return found.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
