"""Main text of web pages, by comparing pages of the same host.

A few pages of each host are its references. Each page's tree of elements is aligned with them by simple tree matching.
Aligned nodes that mostly have the same text belong to the template; text that differs fills a slot. The element that holds
most of the differing text is the page's content element. Its text blocks and those of all other slots, page furniture aside,
are the page's main text. References depend on the pages alone, so any partitioning gives the same texts.
"""

from __future__ import annotations

import pickle
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterable
from functools import lru_cache
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^\"'>]++|\"[^\"]*\"|'[^']*'|[\"'])*+)>|<[!?/][^>]*>", re.S
)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg", "math", "object", "select", "button"}
CONTAINERS = {"html", "body", "main", "article", "section", "div", "td", "center", "#root"}
BLOCKS = CONTAINERS | set(
    "address aside blockquote dd details dialog dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li menu "
    "nav ol p pre summary table tbody tfoot th thead tr ul".split()
)
#: An element that may leave out its end tag, and the elements beyond which no such end is looked for.
ENDS_ITSELF = {
    "li": {"ul", "ol", "menu"},
    "dt": {"dl"},
    "dd": {"dl"},
    "tr": {"table"},
    "td": {"tr", "table"},
    "th": {"tr", "table"},
}
ASIDE_TAGS = {"nav", "footer", "aside", "menu", "dialog"}
#: Names of blocks that hold readers' comments.
COMMENT_NAMES = re.compile(
    r"(?:(?:user|reader|page|post|article)[_-])?comments?(?:[_-]?(?:area|box|container|form|list|section|thread|wrapper))?|respond|disqus[\w-]*", re.I
)
#: Elements of these tags and names are page furniture, unless they hold most of the page's text.
FURNITURE_TAGS = {"header", "form"}
FURNITURE_NAMES = re.compile(
    r"(?:(?:site|page|post|main|top|bottom|left|right|global)[_-])?"
    r"(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|side-?bar|widget|nav\w*|menu|breadcrumbs?|masthead|header|footer|"
    r"cookies?|consent|notice|alert|pop-?up|modal|newsletter|subscribe|share|social|related|login|"
    r"search|complementary|contentinfo)"
    r"(?:[_-](?:area|bar|box|buttons?|container|form|icons?|links?|list|menu|notice|posts?|section|wrapper))?",
    re.I,
)
#: Furniture that may be part of an article, such as its headline: left out only where other pages have the same text.
MAYBE_CONTENT = re.compile(r"(?:(?:page|post|main)[_-])?(?:header|notice|alert|widget)(?:[_-]\w+)?", re.I)
#: An element with so much of the differing text holds the content, whatever its name.
MOST = 0.8
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


#: References of this many bytes together are sent to every executor, so that no page has to move.
BROADCAST_BYTES = 32 << 20
DIGITS = re.compile(r"\d+")
#: Elements whose names say nothing about furniture; those of headings often repeat their text.
UNNAMED = {"html", "body", "main", "article", "h1", "h2", "h3", "h4", "h5", "h6"}
#: Ends the names of elements that may be page furniture.
FURNITURE = " (furniture)"


class Element:
    """An element of a page. Those aside are never read; furniture is left out, if firm whatever its text."""

    __slots__ = ("tag", "name", "aside", "furniture", "firm", "text", "children")

    def __init__(self, tag: str, attributes: str = ""):
        names = [next(filter(None, m.groups()), "") for m in NAMES.finditer(attributes)] if attributes else []
        words = [n for v in names for n in v.split()] if tag not in UNNAMED else []
        telling = [n for n in words if FURNITURE_NAMES.fullmatch(n)]
        self.tag = tag
        self.name = f"{tag}.{DIGITS.sub('0', names[0].split(' ')[0])}" if names else tag
        self.aside = tag in ASIDE_TAGS or tag in BLOCKS and any(map(COMMENT_NAMES.fullmatch, words))
        self.furniture = tag in FURNITURE_TAGS or bool(telling)
        self.firm = tag == "form" or tag in BLOCKS and any(not MAYBE_CONTENT.fullmatch(n) for n in telling)
        if self.furniture:
            self.name += FURNITURE
        self.text = None  # hash of a piece of furniture's text
        self.children: list[Element | str] = []


def parse(html: str) -> Element:
    """The page's elements and texts, without scripts, styles and comments."""
    root = Element("#root")
    stack, at = [root], 0
    while m := TOKEN.search(html, at):
        if m.start() > at:
            stack[-1].children.append(html[at : m.start()])
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if m[1]:
            if any(e.tag == tag for e in stack[1:]):
                while stack.pop().tag != tag:
                    pass
            continue
        if tag in BLOCKS:  # an open paragraph ends here
            depth = len(stack) - 1
            while stack[depth].tag not in BLOCKS:
                depth -= 1
            if stack[depth].tag == "p":
                del stack[depth:]
        if tag in ENDS_ITSELF:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag in ENDS_ITSELF[tag]:
                    break
                if stack[depth].tag == tag or {stack[depth].tag, tag} <= {"dt", "dd"} or {stack[depth].tag, tag} <= {"td", "th"}:
                    del stack[depth:]
                    break
        if tag in RAW and not m[3].endswith("/"):
            end = re.compile(f"</{re.escape(tag)}\\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        element = Element(tag, m[3])
        stack[-1].children.append(element)
        if tag not in VOID and len(stack) < 400:
            stack.append(element)
    if at < len(html):
        stack[-1].children.append(html[at:])
    return root


def blocks(element: Element, left_out: Callable[[Element], bool] = lambda e: False) -> list[str]:
    """Texts of the element's blocks in page order, without the elements below it that are left out."""
    found, line = [], []

    def walk(e):
        for child in e.children:
            if isinstance(child, str):
                line.append(unescape(child) if "&" in child else child)
            elif child.tag == "br":
                line.append(" ")
            elif not left_out(child):
                if child.tag in BLOCKS:
                    end_block()
                    walk(child)
                    end_block()
                else:
                    walk(child)

    def end_block():
        if text := " ".join("".join(line).split()):
            found.append(text)
        line.clear()

    walk(element)
    end_block()
    return found


def stands_aside(element: Element) -> bool:
    return element.aside


def is_node(element: Element) -> bool:
    """Whether the element is a node of its own in the page's outline."""
    return element.tag in CONTAINERS or element.furniture


def text_hash(text: str) -> int:
    """The same number in every process."""
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little")


def outline(element: Element, path: tuple = ()) -> tuple[tuple, list]:
    """The containers' names as nested tuples, and for each in the same order its path, own text's hash and length.

    Neighbours of one name count as one node, as their number differs from page to page.
    """
    path += (element.name,)
    own, shapes, below, texts = [], [], [], []
    for child in element.children:
        if isinstance(child, str):
            texts.append(child)
        elif is_node(child) and not child.aside:
            if child.furniture:
                child.text = text_hash(" ".join(blocks(child, stands_aside)))
            shape, nodes = outline(child, path)
            if not (shapes and shapes[-1] == shape):
                shapes.append(shape)
                below.append(nodes)
            else:
                below[-1] = [(p, hash((h, i)), n + k) for (p, h, n), (_, i, k) in zip(below[-1], nodes)]
        elif not child.aside:
            texts += blocks(child, stands_aside)
    text = " ".join(" ".join(texts).split())
    own.append((path, text_hash(text), len(text)))
    return (element.name, *shapes), own + [n for nodes in below for n in nodes]


def size(shape: tuple) -> int:
    return 1 + sum(map(size, shape[1:]))


@lru_cache(maxsize=20_000)
def match_trees(a: tuple, b: tuple) -> tuple[tuple[int, int], ...]:
    """Simple tree matching: the most pairs of nodes that keep names, parents and order, by position in each tree."""
    if a[0] != b[0]:
        return ()
    best = [[()] * len(b) for _ in a]
    start_a = 1
    for i in range(1, len(a)):
        start_b = 1
        for j in range(1, len(b)):
            pairs = match_trees(a[i], b[j])
            with_pair = best[i - 1][j - 1] + tuple((x + start_a, y + start_b) for x, y in pairs)
            best[i][j] = max(best[i - 1][j], best[i][j - 1], with_pair, key=len)
            start_b += size(b[j])
        start_a += size(a[i])
    return ((0, 0), *best[-1][-1])


def differing_text(page: tuple, others: Iterable[tuple]) -> Counter:
    """Length of the page's text by container path, without nodes whose text is the same in most aligned nodes of the others."""
    aligned, same = Counter(), Counter()
    for other in others:
        for i, j in match_trees(page[0], other[0]):
            aligned[i] += 1
            same[i] += page[1][i][1] == other[1][j][1]
    lengths = Counter()
    for i, (path, _, n) in enumerate(page[1]):
        if n and 2 * same[i] <= aligned[i]:
            lengths[path] += n
    return lengths


def with_containers(lengths: Counter) -> Counter:
    """The lengths of each path and all paths below it."""
    sums = Counter()
    for path, n in lengths.items():
        for depth in range(1, len(path) + 1):
            sums[path[:depth]] += n
    return sums


def content_paths(lengths: Counter) -> tuple[tuple, set[tuple], set[tuple]]:
    """The path of the content element, those of the other slots that aren't page furniture, and those of furniture that holds the content.

    The content element is the deepest container with most of the differing text, or the article or main part around it,
    which then holds all of the content.
    """
    sums = with_containers(lengths)
    least = MOST * sums[("#root",)]
    holders = {p for p, n in sums.items() if p[-1].endswith(FURNITURE) and n >= least}

    def is_content(path):
        return all(not name.endswith(FURNITURE) or path[:depth] in holders for depth, name in enumerate(path, 1))

    slots = Counter({p: n for p, n in lengths.items() if is_content(p)})
    sums = with_containers(slots)
    path = max((p for p, n in sums.items() if n >= MOST * sums[("#root",)]), key=len, default=("#root",))
    for depth, name in enumerate(path):
        if name.split(".")[0] in ("article", "main"):
            return path[: depth + 1], set(), holders
    return path, set(slots), holders


def content_blocks(tree: Element, content: tuple, slots: set[tuple], holders: set[tuple], is_template: Callable[[Element], bool]) -> list[str]:
    """Text blocks of the content element and the slots in page order, without furniture that is firm or part of the template."""
    leading = {p[:depth] for p in (content, *slots) for depth in range(1, len(p) + 1)}
    kept = set()

    def keep_holders(element, path):
        for child in element.children:
            if isinstance(child, Element) and any(h[: len(path) + 1] == (*path, child.name) for h in holders):
                if (*path, child.name) in holders:
                    kept.add(id(child))
                keep_holders(child, (*path, child.name))

    def left_out(element):
        return element.aside or element.furniture and id(element) not in kept and (element.firm or is_template(element))

    def below(element, path):
        if path == content:
            return blocks(element, left_out)
        found, own = [], Element(element.tag)

        def end_own():
            if path in slots:
                found.extend(blocks(own, left_out))
            own.children = []

        for child in element.children:
            if isinstance(child, str) or not is_node(child):
                own.children.append(child)
            elif not child.aside and path + (child.name,) in leading:
                end_own()
                found.extend(below(child, path + (child.name,)))
        end_own()
        return found

    keep_holders(tree, (tree.name,))
    return below(tree, (tree.name,))


def furniture_texts(tree: Element) -> set[int]:
    found, to_do = set(), [tree]
    while to_do:
        element = to_do.pop()
        if element.text is not None:
            found.add(element.text)
        to_do += [c for c in element.children if isinstance(c, Element)]
    return found


def reference(html: str) -> bytes:
    """What other pages are compared with: the page's outline and the hashes of its furniture's texts."""
    tree = parse(html)
    return zlib.compress(pickle.dumps((*outline(tree), furniture_texts(tree))), 1)


@lru_cache(maxsize=2000)
def read_reference(data: bytes) -> tuple:
    return pickle.loads(zlib.decompress(data))


def main_text(html: str, references: Iterable[bytes]) -> str:
    """The page's main text, given references of its host; those with the page's own text don't count."""
    tree = parse(html)
    page = outline(tree)
    others = [r for r in map(read_reference, references) if r[1] != page[1]]
    repeated = set().union(*(r[2] for r in others))
    for compared in (others, ()) if others else ((),):
        content, slots, holders = content_paths(differing_text(page, compared))
        in_article = any(name.split(".")[0] in ("article", "main") for name in content)

        def is_template(element):
            return element.text in repeated or not others and not in_article

        if found := content_blocks(tree, content, slots, holders, is_template):
            return "\n".join(found)
    return ""


def host_references(pages: DataFrame, per_host: int) -> DataFrame:
    """__host and its references: of the pages in each of per_host hash ranges, the one of least hash.

    Tasks send on only the least of each batch, so a host of any size costs few rows.
    """
    keyed = pages.select("__host", "__html", F.xxhash64("__html").alias("key"))

    def run(batches):
        for batch in batches:
            least: dict[tuple[str, int], tuple[int, int]] = {}
            for i, (host, key) in enumerate(zip(batch.column(0).to_pylist(), batch.column(2).to_pylist())):
                place = host, key % per_host
                least[place] = min(least.get(place, (key, i)), (key, i))
            rows = [(host, part, key, reference(batch.column(1)[i].as_py())) for (host, part), (key, i) in least.items()]
            columns = zip(*rows) if rows else [[]] * 4
            types = (pa.string(), pa.int32(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["__host", "part", "key", "page"])

    found = keyed.mapInArrow(run, "__host string, part int, key bigint, page binary")
    return found.groupBy("__host", "part").agg(F.min_by("page", "key").alias("page")).groupBy("__host").agg(F.collect_list("page").alias("__references"))


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", per_host: int = 8) -> DataFrame:
    """id, url and text: each page's main text, its blocks joined by line feeds; empty if there is none.

    White space inside a block becomes one space. Every page is compared with at most per_host references of its host. They
    are joined by a broadcast up to BROADCAST_BYTES; beyond it by host, where adaptive execution splits the pages of a hot
    one. Null html gives the empty text; pages without a host are compared with each other. Repeated rows give the same
    text again. Other columns aren't returned.
    """
    host = F.coalesce(F.regexp_extract(F.lower(url_col), r"^\w+://([^/?#]+)", 1), F.lit(""))
    rows = pages.select(F.col(id_col), F.col(url_col), F.coalesce(html_col, F.lit("")).alias("__html"), host.alias("__host"))
    references = host_references(rows, per_host).checkpoint()
    size = references.agg(F.sum(F.expr("aggregate(__references, 0L, (n, page) -> n + length(page))"))).first()[0] or 0
    joined = rows.join(F.broadcast(references) if size <= BROADCAST_BYTES else references, "__host").select(id_col, url_col, "__html", "__references")
    schema = f"`{id_col}` {rows.schema[id_col].dataType.simpleString()}, `{url_col}` string, text string"

    def run(batches):
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                texts = list(map(main_text, part.column(2).to_pylist(), part.column(3).to_pylist()))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())], names=[id_col, url_col, "text"])

    return joined.mapInArrow(run, schema)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))
