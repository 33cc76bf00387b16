"""Extract the main text of web pages with wrappers induced from pages of the same host."""

from __future__ import annotations

import re
import sys
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import stage, table

#: A text belongs to a host's template if it is on this many pages at least, and on this share of those with its node.
LEAST_PAGES, CONSTANT = 3, 0.8

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that run inside a line; any other element begins and ends a block of text.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
          "var", "wbr"}
#: Elements that end when one of the named others begins.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
            "th": {"td", "th", "tr"}, "option": {"option"}}
#: Elements, roles and words in class names or ids of what surrounds an article.
ASIDE_TAGS = {"head", "script", "style", "noscript", "template", "nav", "footer", "aside", "form", "button", "select",
              "textarea", "iframe", "object", "svg", "canvas", "dialog", "menu"}
ASIDE_ROLES = {"navigation", "banner", "complementary", "contentinfo", "search", "form", "dialog", "alert", "menu"}
ASIDE_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "promo", "promotion", "banner",
               "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "sidebar", "footer", "header", "masthead",
               "comment", "comments", "disqus", "replies", "reply", "cookie", "cookies", "consent", "notice", "popup", "modal",
               "newsletter", "subscribe", "related", "share", "sharing", "social", "widget"}
#: Words that say nothing of their own beside the former; inside an article a name must consist of these and those.
PLAIN_WORDS = {"area", "bar", "block", "box", "button", "buttons", "container", "form", "inner", "item", "items", "link", "links",
               "list", "outer", "panel", "posts", "section", "site", "slot", "top", "bottom", "wrap", "wrapper"}
#: Elements that only hold an article.  A form, a role or a name may also belong to a wrapper around it.
HOLDERS = {"article", "main", "h1"}


@lru_cache(maxsize=1 << 14)
def surrounds(name: str, inside: bool) -> bool:
    """Whether an element of this class or id surrounds an article; ``inside`` one, a single word does not tell."""
    words = set(re.findall("[a-z]+", name))
    return bool(words & ASIDE_WORDS) and (not inside or words <= ASIDE_WORDS | PLAIN_WORDS)


class Node:
    """An element: its label (tag and class), its pieces of text and elements in order, and whether it is aside.

    ``sure``: it is aside whatever it holds.  ``size`` counts its text, and ``holds`` tells whether an article may be in it.
    """

    __slots__ = ("tag", "label", "parts", "aside", "sure", "above", "size", "holds")

    def __init__(self, tag: str, label: str = "", aside: bool = False, sure: bool = False, above: Node | None = None):
        self.tag, self.label, self.parts, self.aside, self.sure = tag, label or tag, [], aside or sure, sure
        self.above, self.size, self.holds = above, 0, tag in HOLDERS


class Tree(HTMLParser):
    """Builds the element tree of a page, forgiving missing and stray end tags."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = Node("html")
        self.open = [self.root]
        self.nodes: list[Node] = []
        self.feed(html)
        self.close()
        self.marks = self._judge()

    def _judge(self) -> set[str]:
        """Keep what is aside by name only but holds an article or most of the text.

        Returns the elements in which the page's article is: none if the page marks
        none.  A heading beside an article is part of it if the article has none.
        """
        for node in reversed(self.nodes):
            if not node.sure:
                node.above.size += node.size
                node.above.holds |= node.holds
        out, inside, article, titled = set(), set(), False, False
        for node in self.nodes:
            node.aside = node.sure or node.aside and not node.holds and 2 * node.size <= self.root.size
            if node.aside or node.above in out:
                out.add(node)
            elif node.tag in ("article", "main") or node.above in inside:
                inside.add(node)
                article, titled = True, titled or node.tag == "h1"
        for node in self.nodes:
            node.above = None
        return {"article", "main"} | (set() if titled else {"h1"}) if article else set()

    def handle_starttag(self, tag, attrs):
        if tag == "html" or tag == "body":
            return
        if tag in VOID:
            if tag in ("br", "hr"):
                self.open[-1].parts.append(" ")
            return
        if tag not in INLINE:
            self._end({"p"}, {"article", "body", "div", "section", "td", "li", "blockquote"})
        for name in [n.tag for n in self.open[:0:-1]]:
            if tag in ENDED_BY.get(name, ()):
                self._end({name}, {"ul", "ol", "dl", "table", "select"})
                break
        named = dict(attrs)
        names = f"{named.get('class') or ''} {named.get('id') or ''}".lower().split()
        inside = bool(names or tag == "header") and any(n.tag == "article" for n in self.open)
        aside = (tag == "form" or (named.get("role") or "") in ASIDE_ROLES or any(surrounds(name, inside) for name in names)
                 or tag == "header" and not inside)
        node = Node(tag, " ".join(f"{tag}.{named['class']}".split()) if named.get("class") else tag, aside,
                    tag != "form" and tag in ASIDE_TAGS or "hidden" in named, self.open[-1])
        self.nodes.append(node)
        self.open[-1].parts.append(node)
        self.open.append(node)

    def _end(self, tags: set[str], within: set[str]) -> None:
        for place in range(len(self.open) - 1, 0, -1):
            if self.open[place].tag in tags:
                del self.open[place:]
                return
            if self.open[place].tag in within:
                return

    def handle_endtag(self, tag):
        self._end({tag}, set())

    def handle_data(self, data):
        self.open[-1].parts.append(data)
        self.open[-1].size += len(data.strip())


class Block:
    """A tree of blocks: label, text of its own, and blocks inside, in page order; all of an article's surroundings left out."""

    __slots__ = ("label", "text", "inside")

    def __init__(self, label: str, text: str = "", inside: list[Block] | None = None):
        self.label, self.text, self.inside = label, text, inside or []


def blocks(html: str | None) -> Block:
    """The page's blocks.  If it marks an article or main part, only blocks in one count."""
    root = Block("html")
    if not html:
        return root
    tree = Tree(html)
    # Each step enters a node, adds text, or leaves a block; a stack, as pages may nest without end.
    steps: list = [(tree.root, root, not tree.marks)]
    line: list[str] = []

    def finish(block: Block) -> None:
        if text := " ".join("".join(line).split()):
            block.inside.append(Block("#text", text))
        line.clear()

    while steps:
        part, block, counts = steps.pop()
        if part is None:
            finish(block)
        elif isinstance(part, str):
            if counts:
                line.append(part)
        elif not part.aside:
            counts = counts or part.tag in tree.marks
            inner = block
            if part.tag not in INLINE:
                finish(block)
                inner = Block(part.label)
                block.inside.append(inner)
                steps.append((None, inner, counts))
            steps.extend((p, inner, counts) for p in reversed(part.parts))
    return root


def digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def outline(page: Block) -> str:
    """A tree as lines in page order: the depth, then the label, or ``#text`` and the text."""
    lines, waiting = [], [(page, 0)]
    while waiting:
        block, depth = waiting.pop()
        lines.append(f"{depth} {block.label} {block.text}" if block.text else f"{depth} {block.label}")
        waiting.extend((inner, depth + 1) for inner in reversed(block.inside))
    return "\n".join(lines)


class Shapes:
    """Trees of labels, numbered so that equal trees share a number, and their alignment.

    Siblings of one shape, such as the paragraphs of an article, are one node.
    """

    def __init__(self):
        self.numbers: dict[tuple, int] = {}
        self.trees: list[tuple[str, tuple[int, ...], int]] = []
        self.matches: dict[tuple[int, int], tuple[int, dict[int, int]]] = {}

    def read(self, lines: str) -> list[tuple[int, str, int]]:
        """Depth, label and shape of each line of an outline; a text's label is the whole line after the depth."""
        nodes, inside = [], defaultdict(list)
        for line in reversed(lines.split("\n")):
            depth, label = line.split(" ", 1)
            depth = int(depth)
            tree = ("#text" if label.startswith("#text") else label, tuple(dict.fromkeys(reversed(inside.pop(depth + 1, ())))))
            number = self.numbers.get(tree)
            if number is None:
                number = self.numbers[tree] = len(self.trees)
                self.trees.append((*tree, 1 + sum(self.trees[kid][2] for kid in tree[1])))
            inside[depth].append(number)
            nodes.append((depth, label, number))
        nodes.reverse()
        return nodes

    def outline(self, shape: int) -> str:
        """The outline of a shape, without texts."""
        lines, waiting = [], [(shape, 0)]
        while waiting:
            number, depth = waiting.pop()
            label, inside, _ = self.trees[number]
            lines.append(f"{depth} {label}")
            waiting.extend((kid, depth + 1) for kid in reversed(inside))
        return "\n".join(lines)

    def match(self, a: int, b: int) -> tuple[int, dict[int, int]]:
        """Simple tree matching: the most nodes that ``a`` and ``b`` can share, in order and level by level.

        Also tells which child of ``b``, by its place, each shape inside ``a`` meets.
        """
        (label, left, size), (other, right, _) = self.trees[a], self.trees[b]
        if a == b:
            return size, {kid: place for place, kid in enumerate(left)}
        if label != other:
            return 0, {}
        if (a, b) in self.matches:
            return self.matches[a, b]
        best = [[0] * (len(right) + 1)]
        shared = []
        for kid in left:
            above, row, gains = best[-1], [0], []
            for place, partner in enumerate(right):
                gain = self.match(kid, partner)[0] if self.trees[kid][0] == self.trees[partner][0] else 0
                gains.append(gain)
                row.append(max(above[place + 1], row[place], above[place] + gain))
            best.append(row)
            shared.append(gains)
        met, i, j = {}, len(left), len(right)
        while i and j:
            if shared[i - 1][j - 1] and best[i][j] == best[i - 1][j - 1] + shared[i - 1][j - 1]:
                i, j = i - 1, j - 1
                met[left[i]] = j
            elif best[i][j] == best[i - 1][j]:
                i -= 1
            else:
                j -= 1
        self.matches[a, b] = found = 1 + best[-1][-1], met
        return found


@lru_cache(maxsize=1 << 14)
def below(place: int, label: str) -> int:
    """The name of the node with this label inside the one named ``place``."""
    return digest(f"{place} {label}")


class Aligner:
    """Says which node of its host's tree each text of a page belongs to."""

    def __init__(self):
        self.shapes = Shapes()
        sys.setrecursionlimit(1_000_000)  # matching goes as deep as pages nest

    def texts(self, page: str, host_tree: str | None) -> list[tuple[int, int, str]]:
        """The texts of an outline in order: a name of their node, their hash and the text.

        What has no partner in the host's tree is named by the labels around it.
        """
        if len(self.shapes.trees) + len(self.shapes.matches) > 1 << 18:
            self.shapes = Shapes()
        shapes, found, around = self.shapes, [], []
        whole = shapes.read(host_tree)[0][2] if host_tree else None
        for depth, label, shape in shapes.read(page):
            if depth == 0:
                name, partner = 0, whole
            else:
                name, partner, met = around[depth - 1]
                if label.startswith("#text"):
                    found.append((name, digest(label[6:]), label[6:]))
                    continue
                place = met.get(shape)
                name = below(name, label if place is None else f"{place} {label}")
                partner = None if place is None else shapes.trees[partner][1][place]
            around[depth:] = [(name, partner, {} if partner is None else shapes.match(shape, partner)[1])]
        return found


def main_text(html: str | None) -> str:
    """The main text of a page by itself, without a host's template."""
    return "\n\n".join(text for _, _, text in Aligner().texts(outline(blocks(html)), None))


def page_outlines(hosted: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``host``, the page's ``outline``, and its ``shape``: the outline without texts and repetitions."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outlines = [outline(blocks(html)) for html in batch.column("html").to_pylist()]
            shapes = Shapes()
            yield pa.record_batch([*batch.columns[:3], pa.array(outlines, pa.string()),
                                   pa.array([shapes.outline(shapes.read(lines)[0][2]) for lines in outlines], pa.string())],
                                  [*batch.schema.names[:3], "outline", "shape"])

    schema = hosted.select("page_id", "url", "host").schema.add("outline", "string").add("shape", "string")
    return hosted.select("page_id", "url", "host", "html").mapInArrow(parse, schema)


def host_templates(aligned: DataFrame) -> DataFrame:
    """The constant nodes of each ``host``: ``template``, names of nodes and hashes of their texts.

    ``aligned`` has ``host``, ``outline`` and ``host_tree``.  All different pages of
    a host count, each once, so copies of an article are no template.
    """
    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, aligner = pa.list_(pa.struct([("place", pa.int64()), ("value", pa.int64())])), Aligner()
        for batch in batches:
            pages, found = [], []
            for lines, tree in zip(batch.column("outline").to_pylist(), batch.column("host_tree").to_pylist(), strict=True):
                page = [(place, value) for place, value, _ in aligner.texts(lines, tree)]
                pages.append(digest(repr(page)))
                found.append([{"place": p, "value": v} for p, v in {*page, *((place, None) for place, _ in page)}])
            yield pa.record_batch([batch.column("host"), pa.array(pages, pa.int64()), pa.array(found, kind)], ["host", "page", "texts"])

    pages = (aligned.select("host", "outline", "host_tree")
             .mapInArrow(texts, "host string, page long, texts array<struct<place: long, value: long>>").dropDuplicates(["host", "page"]))
    counts = stage(pages.select("host", F.inline("texts")).groupBy("host", "place", "value").count()
                   .where(F.col("count") >= LEAST_PAGES), "page-texts")
    places = counts.where("value is null").select("host", "place", F.col("count").alias("pages"))
    return (counts.where("value is not null").join(places, ["host", "place"]).where(F.col("count") >= CONSTANT * F.col("pages"))
            .groupBy("host").agg(F.collect_list(F.struct("place", "value")).alias("template")))


def extract_pages(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text``, ``n_chars``.

    The pages of a host are aligned with its tree, the most common shape among
    them.  Nodes whose text stays the same are the host's template and left out;
    the others are slots for content.  Elements that by name surround an article
    (menus, footers, adverts, forms, comments) are left out first, for their texts
    may change from page to page.

    NULL and empty pages have an empty text; pages without a host, and hosts with
    fewer than three different pages, are read without a template.  Repeated rows
    each have their text; an empty table gives no rows; pages of any length are
    read whole.
    """
    host = F.lower(F.try_parse_url("url", F.lit("HOST")))
    outlines = stage(page_outlines(pages.select("page_id", "url", host.alias("host"), "html")), "page-outlines")
    trees = stage(outlines.where("host is not null").groupBy("host", "shape").count()
                  .groupBy("host").agg(F.max_by("shape", F.struct("count", "shape")).alias("host_tree")), "host-trees")
    templates = stage(host_templates(outlines.join(trees, "host")), "wrappers")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner()
        for batch in batches:
            columns = [batch.column(name).to_pylist() for name in ("outline", "host_tree", "template")]
            texts = []
            for lines, tree, template in zip(*columns, strict=True):
                constant = {(x["place"], x["value"]) for x in template or ()}
                texts.append("\n\n".join(text for place, value, text in aligner.texts(lines, tree) if (place, value) not in constant))
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                  ["page_id", "url", "text"])

    # Joined one by one, each small table can go to the pages; joined first, the pages would go to them.
    return (outlines.join(trees, "host", "left").join(templates, "host", "left")
            .select("page_id", "url", "outline", "host_tree", "template")
            .mapInArrow(extract, pages.select("page_id", "url").schema.add("text", "string"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all web pages."""
    return extract_pages(table(spark, folder, "pages"))
