"""The main text of web pages, by composite text density.

Each node of the page's tree gets a density: its characters for each tag,
lowered where much of its text is links.  A node's score is the sum of its
children's densities.  The node with the highest score marks the main text;
going up from it to the body, the lowest density on that path is the threshold
that a node needs to belong to the text.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Drawings and formulas, whose elements follow rules of their own.
FOREIGN = frozenset(["svg", "math"])
# Elements whose content is raw text up to their own end tag.
RAW = frozenset("script style textarea title noscript iframe noembed noframes xmp".split())
# Elements that never hold the main text.
ASIDE = frozenset(
    "head nav header footer aside button select option input label dialog menu template canvas object audio video"
    " map".split()
) | RAW | FOREIGN
# Elements that stand in a line of text or show nothing; every other one begins and ends a block.
INLINE = frozenset(
    "a abbr acronym audio b bdi bdo big br button canvas cite code data del dfn em embed font i iframe img input ins"
    " kbd label link map mark math meta meter noscript object output picture progress q rp rt ruby s samp script"
    " select small source span strike strong style sub sup svg template textarea time tt u var video wbr".split()
)
# An open element of the key is closed by the start of any of these.
CLOSED_BY = {
    "p": frozenset(
        "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
        " header hr main nav ol p pre section table ul".split()
    ),
    "li": frozenset(["li"]),
    "dt": frozenset(["dt", "dd"]),
    "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr", "tbody", "tfoot", "thead"]),
    "td": frozenset(["td", "th", "tr", "tbody", "tfoot"]),
    "th": frozenset(["td", "th", "tr", "tbody", "tfoot"]),
    "option": frozenset(["option", "optgroup"]),
}
# Words in class, id or role that name page furniture and adverts.
FURNITURE = re.compile(
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|popup|modal|overlay|nav\w*|menu"
    r"|breadcrumbs?|pager|pagination|sidebar|complementary|header|masthead|footer|social|share|sharing|related"
    r"|recommend\w*|newsletter|subscri\w*|login|signup|search|widget|toolbar|copyright|contentinfo|hidden",
    re.I,
)
# Those that name what readers wrote.
COMMENTS = re.compile(r"comments?|commentlist|disqus|repl(?:y|ies)|respond", re.I)
# Words that say where such a part stands or what it is made of, not what it is about.
LAYOUT = re.compile(
    r"site|page|main|post|article|entry|top|bottom|left|right|side|primary|secondary|global|user|reader|list|area|box"
    r"|bar|block|section|container|wrap(?:per)?|inner|outer|slot|unit|label|inline|form|links?|buttons?|posts|articles"
    r"|stories|items?|thread|\d+(?:x\d+)?",
    re.I,
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# A quote that is never closed belongs to the value, so that it does not swallow the rest of the page.
_ATTRIBUTE = r"""[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?>"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    rf"|<(/?)([a-zA-Z][^\s/>]*+)((?:[\s/]++|{_ATTRIBUTE})*+)(?:>|\Z)",
    re.S,
)
_ATTRIBUTES = re.compile(_ATTRIBUTE)
_NO_DISPLAY = re.compile(r"display\s*:\s*none", re.I)
_SPACE = re.compile(r"\s+")


class Node:
    __slots__ = (
        "tag", "parent", "parts", "aside", "named", "own", "chars", "tags", "link_chars", "link_tags", "density",
        "score",
    )

    def __init__(self, tag: str, parent: Node | None, aside: bool):
        self.tag, self.parent, self.aside = tag, parent, aside
        self.named = ""
        self.parts: list[str | Node] = []
        self.own = self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.score = 0.0


def attributes_of(written: str) -> dict[str, str]:
    """Names (lower case) and values of a tag's attributes; of repeated ones the first counts."""
    found: dict[str, str] = {}
    for attribute in _ATTRIBUTES.findall(written):
        name, _, value = attribute.partition("=")
        value = value.strip()
        if len(value) > 1 and value[0] in "\"'" and value[-1] == value[0]:
            value = value[1:-1]
        found.setdefault(name.strip().lower(), html.unescape(value))
    return found


def is_hidden(attributes: dict[str, str]) -> bool:
    return (
        attributes.get("hidden", "until-found").lower() != "until-found"
        or attributes.get("aria-hidden", "").lower() == "true"
        or bool(_NO_DISPLAY.search(attributes.get("style", "")))
    )


def named_as(names: str) -> str:
    """What class, id and role say of an element: ``comments``, ``furniture``,
    ``perhaps`` (a listed word among others, as in "has-sidebar") or nothing."""
    found = ""
    for name in names.lower().split():
        words = [w for w in re.split("[_-]+", name) if w]
        listed = [w for w in words if FURNITURE.fullmatch(w) or COMMENTS.fullmatch(w)]
        if not listed:
            continue
        # The header of an article holds its title.
        own = "header" in words and not {"article", "post", "entry"}.isdisjoint(words)
        if own or not all(w in listed or LAYOUT.fullmatch(w) for w in words):
            found = found or "perhaps"
        elif any(COMMENTS.fullmatch(w) for w in listed):
            return "comments"
        else:
            found = "furniture"
    return found


# What names say of an element, the weakest first.
_STANDING = ["", "perhaps", "furniture", "comments"]


def within(node: Node | None, tags: tuple[str, ...]) -> bool:
    while node and node.tag not in tags:
        node = node.parent
    return node is not None


def parse(page: str) -> list[Node]:
    """The page's nodes, parents before children; the first is the root.

    Only start and end tags that change the tree matter here: unclosed
    elements end with their parent, stray end tags are ignored, and a slash at
    the end of a start tag closes nothing but drawings and formulas.
    """
    root = here = Node("html", None, False)
    nodes, at, end = [root], 0, len(page)
    while at < end:
        found = _MARKUP.search(page, at)
        text = page[at : found.start() if found else end]
        if text and not here.aside:
            here.parts.append(text)
            here.own += len(_SPACE.sub("", text))
        if not found:
            break
        at = found.end()
        closing, tag, written = found.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            node = here
            while node and node.tag != tag:
                node = node.parent
            if node and node.parent:
                here = node.parent
            continue
        while here.parent and tag in CLOSED_BY.get(here.tag, ()):
            here = here.parent
        aside = here.aside or tag in ASIDE
        # A form may be a search box or, with some web frameworks, hold the whole page.
        named = "furniture" if tag == "form" else ""
        if tag == "header" and not here.aside and within(here, ("article",)):
            aside, named = False, "perhaps"  # it holds the article's title
        # The body's own class often names the layout, and a heading's id repeats its words.
        if written.strip() and not aside and tag not in ("html", "body"):
            attributes = attributes_of(written)
            aside = is_hidden(attributes)
            if tag not in HEADINGS:
                names = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
                named = max(named, named_as(names), key=_STANDING.index)
        node = Node(tag, here, aside)
        node.named = named
        nodes.append(node)
        here.parts.append(node)
        if tag in RAW or tag in FOREIGN:
            if tag in FOREIGN and written.endswith("/"):
                continue
            close = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            at = close.end() if close else at if tag in FOREIGN else end
        elif tag not in VOID:
            here = node
    return nodes


def count(nodes: list[Node]) -> None:
    """Characters and tags of all nodes, children first."""
    for node in nodes:
        node.chars = node.tags = node.link_chars = node.link_tags = 0
    for node in reversed(nodes):
        if node.aside:
            continue
        node.chars += node.own
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        if node.parent:
            up = node.parent
            up.chars += node.chars
            up.tags += node.tags + 1
            up.link_chars += node.link_chars
            up.link_tags += node.link_tags


def set_aside(nodes: list[Node]) -> None:
    """Sets aside what its name and its text mark as furniture.

    A name that only contains a listed word counts if most of the text is
    links.  Whatever holds most of the page's plain text stays, reader comments
    excepted; a page that has nothing else keeps all.
    """
    count(nodes)
    for names in (("comments",), ("furniture", "perhaps")):
        if not any(n.named in names for n in nodes):
            continue
        before = [n.aside for n in nodes]
        plain = nodes[0].chars - nodes[0].link_chars
        for node in nodes:
            if node.parent and node.parent.aside:
                node.aside = True
            elif node.named in names and not node.aside:
                most = (node.chars - node.link_chars) * 2 > plain
                linked = node.link_chars * 2 > node.chars
                node.aside = node.named == "comments" or not most and (node.named == "furniture" or linked)
        count(nodes)
        if not nodes[0].chars:
            for node, aside in zip(nodes, before):
                node.aside = aside
            count(nodes)


def weigh(nodes: list[Node]) -> None:
    """Densities and scores of all nodes, children first."""
    set_aside(nodes)
    body = next((n for n in nodes if n.tag == "body"), nodes[0])
    usual = body.link_chars / max(1, body.chars)
    for node in reversed(nodes):
        if node.aside or not node.chars:
            continue
        plain = node.chars / max(1, node.tags)
        text = max(1, node.chars - node.link_chars)
        links = max(1, node.link_chars)
        # Links cost the more, the more of the node's text they make up
        # compared with the page as a whole.
        base = math.log(node.chars / text * node.link_chars + usual * node.chars + math.e)
        ratio = node.chars / links * max(1, node.tags) / max(1, node.link_tags)
        node.density = plain * math.log(max(ratio, 1.0 + 1e-9)) / math.log(max(base, 1.0 + 1e-9) + 1)
        if node.parent:
            node.parent.score += node.density


def main_blocks(page: str) -> list[str]:
    nodes = parse(page)
    weigh(nodes)
    readable = [n for n in nodes if not n.aside and n.chars]
    if not readable:
        return []
    # A node without children that hold text scores by its own density.
    best = max(readable, key=lambda n: max(n.score, n.density if not n.score else 0.0))
    path = [best]
    while path[-1].parent and path[-1].tag != "body":
        path.append(path[-1].parent)
    threshold = min(n.density for n in path)
    # The text is the highest subtree on the path that is dense throughout, or
    # that adds a title or more text: an article whose parts are spread over
    # sections stays whole.  Lists of links beside the path are left out.
    top, clean, within = best, True, best.tag not in ("article", "main")
    links: set[Node] = set()
    beside: set[Node] = set()
    for below, node in zip(path, path[1:]):
        if node.tag == "html":
            break
        others = [p for p in node.parts if isinstance(p, Node) and p is not below and not p.aside and p.chars]
        listed = {c for c in others if c.density < threshold and c.link_chars * 2 > c.chars and c.tag not in HEADINGS}
        clean = clean and not listed and not (below.density < threshold and below.link_chars * 2 > below.chars)
        more = any(c.tag in ("h1", "h2") or c.density >= threshold and c.link_chars * 2 <= c.chars for c in others)
        # A link amid the node's own words belongs to their sentence.
        worded = any(isinstance(p, str) and p.strip() for p in node.parts)
        beside |= {c for c in listed if not (worded and c.tag in INLINE)}
        if clean or within and (more or worded or node.tag in ("article", "main")):
            top, links = node, set(beside)
        within = within and node.tag not in ("article", "main")
    blocks: list[str] = []
    line: list[str] = []

    def end_block() -> None:
        if text := _SPACE.sub(" ", html.unescape("".join(line))).strip():
            blocks.append(text)
        line.clear()

    # Walk without recursion: pages may nest deeper than Python's stack.
    todo: list[str | Node | None] = [top]
    while todo:
        part = todo.pop()
        if part is None:
            end_block()
        elif isinstance(part, str):
            line.append(part)
        elif part.tag == "br":
            line.append(" ")
        elif part.aside or part in links:
            if part.tag not in INLINE:
                end_block()
        elif part.tag in INLINE:
            todo.extend(reversed(part.parts))
        else:
            end_block()
            todo.append(None)
            todo.extend(reversed(part.parts))
    end_block()
    return blocks


def main_text(page: str | None) -> str:
    """Blocks of the main text in page order, one to a line."""
    return "\n".join(main_blocks(page)) if page else ""


def extract(pages: DataFrame, html_column: str = "html", out: str = "text") -> DataFrame:
    """Replaces the HTML of every page by its main text, as column ``out``.

    Null and empty pages, and pages without text, give an empty text.  All
    rows and other columns are kept; a column already called ``out`` is replaced.
    """
    pages = pages.drop(out) if out != html_column else pages
    at = pages.columns.index(html_column)
    kept = [i for i in range(len(pages.columns)) if i != at]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(v.as_py()) for v in batch.column(at)], pa.string())
            names = [batch.schema.names[i] for i in kept]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), texts], [*names, out])

    fields = [pages.schema.fields[i] for i in kept]
    return pages.mapInArrow(run, StructType([*fields, StructField(out, StringType())]))
