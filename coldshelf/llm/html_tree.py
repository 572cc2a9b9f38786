"""A forgiving, linear-time reading of HTML into a tree of blocks. For use inside tasks."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# Elements that break the flow of text. Paragraphs hold text, containers hold other blocks, and all else is inline.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = HEADINGS | frozenset(
    "address caption dd dt figcaption legend li p pre summary th".split()
)
_CONTAINERS = frozenset(
    "article aside blockquote center details dialog div dl fieldset figure footer form header hgroup main menu nav ol"
    " section table tbody td tfoot thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Start tags that end an open element whose end tag may be left out.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr"},
    "p": PARAGRAPHS | _CONTAINERS,
}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(
    ("td", "th"), {"td", "th", "tr"}
) | dict.fromkeys(HEADINGS, HEADINGS | {"p"})

# Tags that are no part of an article, and words in a class, id or role that suggest the same.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg video".split()
)
_COMMENT_WORDS = frozenset("comment comments disqus replies reply respond".split())
_CHAPTER_OR_COMMENT_WORDS = frozenset(["discussion", "responses"])
_BOILERPLATE_WORDS = (
    _COMMENT_WORDS
    | _CHAPTER_OR_COMMENT_WORDS
    | frozenset(
        "ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs complementary consent"
        " contentinfo cookie cookies copyright foot footer gdpr masthead menu modal nav navbar navigation newsletter notice"
        " pager pagination popup promo related share sharing side sidebar signup social sponsor sponsored subscribe toolbar"
        " topbar widget".split()
    )
)

# Words by which an element calls itself the article, unless others say that it is only its top or a pointer to it.
_ARTICLE_WORDS = frozenset("article entry post story".split())
_HEADER_WORDS = frozenset(
    "head header heading hero intro lead meta preview teaser title".split()
)

_MARKUP = re.compile(
    r"""<(?:
        (script|style|title|textarea|noscript|template|iframe)(?=[\s/>])(?![^<>]*+(?<=/)>).*?(?:</\1[^>]*+>?|\Z)
      | !(?=--).*?(?:-->|\Z)
      | [!?][^>]*+>?
      | (/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Python refuses to read numbers of thousands of digits, and eight already lie beyond Unicode.
_OVERLONG_NUMBER = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*+")
_NAME_WORD = re.compile("[A-Z]?[a-z0-9]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Node:
    """A block, or a run of ``text`` in one, which has no ``tag``. The counts are its own until they are added up.

    ``classes`` has the words of its class and role, and ``names`` those of its id too. ``furniture`` is hidden or lies
    in a tag that is never article text. A ``suspect`` is a form, or merely named like furniture.
    """

    parent: Node | None
    tag: str = ""
    classes: frozenset[str] = frozenset()
    names: frozenset[str] = frozenset()
    text: str = ""
    furniture: bool = False
    suspect: bool = False
    chars: int = 0
    link_chars: int = 0
    tags: int = 1
    link_tags: int = 0

    @property
    def is_comments(self) -> bool:
        return self.suspect and not self.names.isdisjoint(_COMMENT_WORDS)

    @property
    def is_article(self) -> bool:
        return self.tag == "article" or (
            bool(self.names & _ARTICLE_WORDS) and self.names.isdisjoint(_HEADER_WORDS)
        )

    @property
    def may_be_chapter(self) -> bool:
        """Whether only its id is suspect, and could have been made from a title, as ``side-effects`` could."""
        is_title = not self.names <= _BOILERPLATE_WORDS - _CHAPTER_OR_COMMENT_WORDS
        return (
            is_title
            and self.tag != "form"
            and self.classes.isdisjoint(_BOILERPLATE_WORDS)
            and not self.is_comments
        )


def _tokenize_attributes(*values: str) -> frozenset[str]:
    return frozenset(
        word.lower() for value in values for word in _NAME_WORD.findall(value)
    )


class _TreeBuilder:
    def __init__(self) -> None:
        self.nodes = [Node(None, "body")]
        self._current = self.nodes[0]
        self._open = Counter()
        self._run: list[str] = []
        self._link_chars = self._links = self._inline_tags = 0
        # The block in which the open link began. A link that is never closed ends with it.
        self._link_block: Node | None = None

    def text(self, raw: str) -> None:
        text = unescape(_OVERLONG_NUMBER.sub(r"&#\1", raw)) if "&" in raw else raw
        self._run.append(text)
        if self._link_block:
            self._link_chars += len(" ".join(text.split()))

    def end_run(self) -> None:
        if text := " ".join("".join(self._run).split()):
            block = self._current
            tags = self._inline_tags + (self._current.tag not in PARAGRAPHS)
            counts = {
                "link_chars": min(self._link_chars, len(text)),
                "tags": tags,
                "link_tags": min(self._links, tags),
            }
            self.nodes.append(
                Node(
                    block,
                    text=text,
                    furniture=block.furniture,
                    chars=len(text),
                    **counts,
                )
            )
        self._run, self._link_chars, self._links, self._inline_tags = [], 0, 0, 0

    def _describe(self, node: Node, raw_attributes: str) -> None:
        """Give an element the words that name it, and tell whether it is furniture or a suspect."""
        tag = node.tag
        attributes = {
            name.lower(): value for name, value in _ATTRIBUTE.findall(raw_attributes)
        }
        node.names = node.classes = _tokenize_attributes(
            attributes.get("class", ""), attributes.get("role", "")
        )
        # The id of a heading or anchor is mostly made from its title, and says nothing about its kind.
        if tag not in HEADINGS and tag != "span":
            node.names |= _tokenize_attributes(attributes.get("id", ""))
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        in_post = (
            self._open["article"]
            or self._open["main"]
            or (node.names | self._current.names) & _ARTICLE_WORDS
        )
        node.furniture = (
            is_hidden or tag in _BOILERPLATE_TAGS or (tag == "header" and not in_post)
        )
        # Posts list their topics as classes, and highlighted code has a class for its comments.
        is_content = (
            tag in ("main", "a")
            or (tag == "article" and node.names & _ARTICLE_WORDS)
            or self._open["pre"]
        )
        is_page_top = "header" in node.names and tag not in PARAGRAPHS and not in_post
        node.suspect = (
            tag == "form"
            or is_page_top
            or not (is_content or node.names.isdisjoint(_BOILERPLATE_WORDS))
        )

    def start(self, tag: str, attributes: str) -> None:
        if (
            tag in _VOID_TAGS
            or tag in ("html", "head", "body")
            or (tag == "svg" and attributes.endswith("/"))
        ):
            self._run.append(" " * (tag in ("br", "hr")))
            return
        if tag == "a":
            self._link_block = self._current if "href" in attributes.lower() else None
            self._links += 1
        node = Node(None, tag)
        if attributes or tag in _BOILERPLATE_TAGS or tag in ("form", "header"):
            self._describe(node, attributes)
        if (
            node.furniture
            or node.suspect
            or tag in PARAGRAPHS
            or tag in _CONTAINERS
            or self._open[tag]
        ):
            self._open_block(node)
        else:
            self._inline_tags += 1

    def _open_block(self, node: Node) -> None:
        self.end_run()
        while node.tag in _IMPLICITLY_CLOSED_BY.get(self._current.tag, ()):
            self._close()
        node.parent = parent = self._current
        node.furniture |= parent.furniture
        if (
            node.tag == "p"
            and parent.suspect
            and (parent.tag == "section" or self._open["article"])
        ):
            parent.suspect = not parent.may_be_chapter
        self._current = node
        self.nodes.append(node)
        self._open[node.tag] += 1

    def end(self, tag: str) -> None:
        if tag == "a":
            self._link_block = None
        if self._open[tag] or tag in PARAGRAPHS or tag in _CONTAINERS:
            self.end_run()
        still_open = max(self._open[tag] - 1, 0)
        while self._open[tag] > still_open:
            self._close()

    def _close(self) -> None:
        closed, self._current = self._current, self._current.parent
        self._open[closed.tag] -= 1
        if closed is self._link_block:
            self._link_block = None


def parse_blocks(html: str) -> list[Node]:
    """The body and all its nodes in page order, so parents come before their children.

    Scripts, styles and comments are left out, character references are decoded, and white space is collapsed.
    """
    builder, position = _TreeBuilder(), 0
    for markup in _MARKUP.finditer(html):
        if position < markup.start():
            builder.text(html[position : markup.start()])
        position, (_, closing, tag, attributes) = markup.end(), markup.groups()
        if closing:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.text(html[position:])
    builder.end_run()
    return builder.nodes
