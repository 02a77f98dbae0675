"""Parse HTML pages into text blocks and presentation styles, each with its node path in the style tree.

A node's id is a hash of its host and of the elements on its path, so the same position in two pages of a site has
the same id. Inline elements are merged into their block, and plain paragraphs and headings into their container.
Lists and tables are merged only inside a declared article; elsewhere they may define the page layout.
"""

import re
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from scoregap.llm.batches import chunk_texts, sanitize_text

# HTML element categories.
_NON_RENDERED_TAGS_PATTERN = (
    "script|style|title|textarea|noscript|template|iframe|select|noframes"
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote address caption figcaption summary legend".split()
)
_LIST_AND_TABLE_TAGS = frozenset(
    "dl figure ol table tbody td tfoot th thead tr ul".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header hgroup main menu nav section".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _LIST_AND_TABLE_TAGS | _CONTAINER_TAGS
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav object svg".split()
)

# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}}

# Words in a class, id or role that indicate boilerplate, and words that only describe a layout.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog disqus footer header masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo related replies share sharing sidebar social sponsor sponsored subscribe "
    "toolbar widget".split()
)
_LAYOUT_WORDS = frozenset("category has layout no tag with without".split())

_MARKUP_PATTERN = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | ({_NON_RENDERED_TAGS_PATTERN})(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements nested deeper than this share their ancestor's node. Their text is kept.
_MAX_PATH_DEPTH = 48

_PATH_FIELD = ("path", pa.list_(pa.int64()))
_BLOCK_TYPE = pa.struct([_PATH_FIELD, ("text", pa.string()), ("furniture", pa.bool_())])
_OUTLINE_TYPE = pa.struct(
    [
        ("blocks", pa.list_(_BLOCK_TYPE)),
        ("styles", pa.list_(pa.struct([_PATH_FIELD, ("style", pa.int64())]))),
    ]
)


def _hash_node(text: str, parent_hash: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), parent_hash) >> 1


@dataclass(frozen=True, slots=True)
class _Tag:
    """A parsed start tag: its name, a `label` that includes class and id without digits, and its content flags."""

    name: str
    label: str
    main: bool
    furniture: bool
    heading: bool

    @classmethod
    def read(cls, name: str, raw_attributes: str) -> "_Tag":
        attributes = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        names = " ".join(
            attributes.get(key, "") for key in ("class", "id", "role")
        ).split()
        phrases = [
            [word.lower() for word in _WORD_PATTERN.findall(phrase)] for phrase in names
        ]
        hints = {
            word
            for words in phrases
            if _LAYOUT_WORDS.isdisjoint(words)
            for word in words
        } & _BOILERPLATE_WORDS
        hints |= {name} & _BOILERPLATE_TAGS
        if "hidden" in attributes or "display:none" in attributes.get(
            "style", ""
        ).replace(" ", ""):
            hints.add("hidden")
        is_main = (
            name in ("article", "main")
            or "main" == attributes.get("role")
            or "articleBody" in attributes.values()
        )
        label = ".".join([name, *sorted(map("-".join, phrases))])
        return cls(
            name, label, is_main, bool(hints) and name != "main", hints == {"header"}
        )


@dataclass(slots=True)
class _Node:
    """An element in the style tree, with the labels of the children parsed so far."""

    path: tuple[int, ...]
    in_main: bool = False
    furniture: int = 0
    is_main: bool = False
    labels: list[str] = field(default_factory=list)
    seen: dict[str, int] = field(default_factory=dict)

    def child(self, tag: _Tag) -> "_Node":
        occurrence = self.seen[tag.label] = self.seen.get(tag.label, 0) + 1
        path = (*self.path, _hash_node(f"{tag.label} {occurrence}", self.path[-1]))[
            :_MAX_PATH_DEPTH
        ]
        is_boilerplate = tag.furniture and not (tag.heading and self.in_main)
        return _Node(
            path,
            self.in_main or tag.main and not is_boilerplate,
            self.furniture + is_boilerplate,
            tag.main,
        )


class _PageParser:
    """Builds the nodes and text blocks of one page. Tolerates unclosed and unmatched tags, much as browsers do."""

    def __init__(self, host: str):
        self.nodes = [_Node((_hash_node(host),))]
        self.open = [("", self.nodes[0], "")]
        self.open_counts: dict[str, int] = {}
        self.blocks: list[tuple[_Node, str, bool]] = []
        self.pieces: list[str] = []
        self.owner = self.nodes[0]
        self.only_links = True

    def text(self, fragment: str) -> None:
        node = self.open[-1][1]
        if node is not self.owner:
            self.end_block()
            self.owner = node
        self.pieces.append(unescape(fragment))
        self.only_links = self.only_links and (
            self.open_counts.get("a", 0) > 0 or not any(map(str.isalnum, fragment))
        )

    def end_block(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                self.blocks.append((self.owner, text, self.only_links))
            self.pieces, self.only_links = [], True

    def start(self, tag: _Tag) -> None:
        is_block = tag.name in _BLOCK_TAGS
        if is_block:
            self.end_block()
            while (
                open_block := self.open[-1][2]
            ) == "p" or open_block in _IMPLIED_END_TAGS.get(tag.name, ()):
                self.end(open_block)
        _, node, enclosing_block = self.open[-1]
        if is_block and node.labels[-1:] != [tag.label]:
            node.labels.append(tag.label)
        is_layout = (
            not node.in_main
            if tag.name in _LIST_AND_TABLE_TAGS
            else is_block and tag.label != tag.name
        )
        if is_layout or tag.furniture or tag.name in _CONTAINER_TAGS:
            node = node.child(tag)
            self.nodes.append(node)
        self.open.append((tag.name, node, tag.name if is_block else enclosing_block))
        self.open_counts[tag.name] = self.open_counts.get(tag.name, 0) + 1

    def end(self, name: str) -> None:
        if name in _BLOCK_TAGS:
            self.end_block()
        open_count = self.open_counts.get(name, 0)
        while open_count and self.open_counts[name] == open_count:
            if name not in _BLOCK_TAGS and self.open[-1][0] in _BLOCK_TAGS:
                return
            self.open_counts[self.open.pop()[0]] -= 1

    def marked_blocks(self) -> list[tuple[tuple[int, ...], str, bool | None]]:
        """Return the blocks, each with a boilerplate flag (`furniture`) that is null if the markup is inconclusive.

        If a declared article holds over a quarter of the prose, everything outside it is also boilerplate. Otherwise,
        link-only containers outside it are. A boilerplate marker that wraps the whole page is ignored. Paragraphs
        directly inside a declared article are not boilerplate.
        """
        base_depth = min((node.furniture for node, _, _ in self.blocks), default=0)
        if not any(
            node.in_main and node.furniture == base_depth for node, _, _ in self.blocks
        ):
            base_depth = 0
        prose = [
            (node, len(text))
            for node, text, only_links in self.blocks
            if node.furniture == base_depth and not only_links
        ]
        main_length = sum(length for node, length in prose if node.in_main)
        only_main = 4 * main_length > sum(length for _, length in prose)
        prose_paths = set() if only_main else {node.path for node, _ in prose}

        def is_boilerplate(node: _Node) -> bool | None:
            if node.furniture > base_depth or not (
                node.in_main or node.path in prose_paths
            ):
                return True
            return False if node.is_main else None

        return [
            (node.path, text, is_boilerplate(node)) for node, text, _ in self.blocks
        ]


def outline_page(
    host: str, html: str, tag_cache: dict[tuple[str, str], _Tag]
) -> tuple[list, list]:
    """Parse a page into its blocks and styles. `tag_cache` caches parsed start tags across pages."""
    parser, position = _PageParser(host), 0
    for match in _MARKUP_PATTERN.finditer(html):
        if match.start() > position:
            parser.text(html[position : match.start()])
        position = match.end()
        _, closing, name, attributes = match.groups("")
        name = name.lower()
        if name in ("br", "hr"):
            parser.text(" ")
        elif name in _VOID_TAGS or name in ("", "html", "head", "body"):
            continue
        elif closing:
            parser.end(name)
        elif name in _BLOCK_TAGS or name == "a" or not attributes.endswith("/"):
            if (name, attributes) not in tag_cache:
                tag_cache[name, attributes] = _Tag.read(name, attributes)
            parser.start(tag_cache[name, attributes])
    parser.text(html[position:])
    parser.end_block()
    return parser.marked_blocks(), [
        (node.path, _hash_node(" ".join(node.labels))) for node in parser.nodes
    ]


def outline(host: Column | str, html: Column | str) -> Column:
    """Parse HTML into a struct of `blocks` (path, text, furniture) in page order and node `styles` (path, style)."""
    block_schema = "struct<path array<long>, text string, furniture boolean>"
    style_schema = "struct<path array<long>, style long>"

    @F.arrow_udf(f"struct<blocks array<{block_schema}>, styles array<{style_schema}>>")
    def outline_pages(hosts: pa.Array, pages: pa.Array) -> pa.Array:
        outlines = []
        for chunk in chunk_texts(pages):
            tag_cache, host_html_pairs = {}, zip(
                hosts[chunk].to_pylist(), pages[chunk].to_pylist(), strict=True
            )
            outlines.append(
                pa.array(
                    [outline_page(*page, tag_cache) for page in host_html_pairs],
                    _OUTLINE_TYPE,
                )
            )
        return pa.concat_arrays(outlines)

    return outline_pages(sanitize_text(host), sanitize_text(html))
