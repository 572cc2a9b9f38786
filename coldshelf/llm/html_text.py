"""Extract the main content of web pages using composite text density (Sun, Song and Liao, 2011).

A node's density is its characters per tag, with a penalty for links. The core of the article is the node with the
highest sum of child densities, with ties broken by document order. The threshold is the minimum density on the path from
the core to the body. Siblings along that path are included, regardless of length, if they meet the threshold and
continue the article. Link-heavy containers inside the article are removed unless they exceed it.

Markup only adjusts the scores. Boilerplate (``furniture``), such as menus and footers, counts as link text. Suspected
boilerplate, such as an element named ``sidebar``, counts as link text for its ancestors but remains a candidate itself,
with a penalty. Elements that are marked up as the article, or contain its headline, get a boost.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from functools import partial
from itertools import dropwhile, pairwise, takewhile
from operator import is_not

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length, make_valid_utf8

from coldshelf.llm.html_tree import HEADINGS, PARAGRAPHS, Node, parse_blocks

# Score multiplier for nodes with article markup or a headline, and divisor for suspected boilerplate.
_MARKUP_WEIGHT = 4

# Maximum length of the byline (author and date) above a user comment.
_BYLINE_CHARS = 60

# Containers that only structure prose, and so are never an article on their own.
_PROSE_CONTAINER_TAGS = frozenset("blockquote dl figure li ol ul".split())


def accumulate_subtree_counts(nodes: Sequence[Node]) -> None:
    """Roll up node counts into subtree totals in place, counting known and suspected boilerplate as links."""
    for node in reversed(nodes[1:]):
        parent = node.parent
        is_boilerplate = node.furniture or node.suspect
        parent.chars += node.chars
        parent.tags += node.tags
        parent.link_chars += node.chars if is_boilerplate else node.link_chars
        parent.link_tags += node.tags if is_boilerplate else node.link_tags


def density(node: Node, body: Node) -> float:
    if node.furniture or node.chars == node.link_chars:
        return 0.0
    chars = node.chars
    tags = max(node.tags, 1)
    body_link_ratio = max(body.link_chars, 1) / body.chars
    inverse_link_ratio = chars / max(node.link_chars, 1) * tags / max(node.link_tags, 1)
    log_base = math.log(
        chars / (chars - node.link_chars) * node.link_chars
        + body_link_ratio * chars
        + math.e
    )
    return chars / tags * math.log(inverse_link_ratio) / math.log(log_base)


def _is_container(node: Node) -> bool:
    return bool(node.tag) and node.tag not in PARAGRAPHS


def _has_plain_text(node: Node) -> bool:
    return node.chars > node.link_chars and not node.furniture


class _Page:
    """A page's text-bearing nodes and their text densities."""

    def __init__(self, nodes: Sequence[Node]):
        self._body = nodes[0]
        self._children = defaultdict(list)
        self._nodes = [node for node in nodes if node.chars and not node.furniture]
        for node in self._nodes[1:]:
            if not node.suspect:
                self._children[node.parent].append(node)
        self._density = {node: density(node, self._body) for node in self._nodes}
        containers = (
            node
            for node in self._nodes
            if _is_container(node) and _has_plain_text(node)
        )
        self._sums = {
            node: sum(map(self._density.get, self._children[node]))
            for node in containers
        }
        self._headlines = {
            node for node in self._nodes if node.tag == "h1" and _has_plain_text(node)
        }
        self._headed = {node for node in self._sums if self._is_headed(node)}
        self._in_article = self._within(lambda node: node.tag == "article")
        self._comments = self._find_comments()

    def _within(self, is_subtree_root: Callable[[Node], bool]) -> set[Node]:
        subtree_nodes = set()
        for node in self._nodes:
            if node.parent in subtree_nodes or is_subtree_root(node):
                subtree_nodes.add(node)
        return subtree_nodes

    def _is_headed(self, node: Node) -> bool:
        """Return whether a node contains both a heading and other text."""
        children = filter(_has_plain_text, self._children[node])
        return {
            child.tag in HEADINGS or child.tag == "header" for child in children
        } == {True, False}

    def _is_thread(self, node: Node) -> bool:
        """Detect a comment thread: similar child blocks that have bylines or are not in a section with a heading."""
        blocks = [child for child in self._children[node] if child.tag not in HEADINGS]
        are_similar = all(
            block.tag == blocks[0].tag and block not in self._headed for block in blocks
        )
        if len(blocks) < 2 or node in self._in_article or not are_similar:
            return False
        block_children = [self._children[block] for block in blocks]
        has_byline = (
            len(children) > 1 and children[0].chars <= _BYLINE_CHARS
            for children in block_children
        )
        is_standalone = (
            blocks[0].tag != "li"
            and node not in self._headed
            and node.parent not in self._headed
        )
        return blocks[0].tag in ("article", "div", "li") and (
            is_standalone or all(has_byline)
        )

    def _find_comments(self) -> set[Node]:
        """Return nodes in marked comment sections or in threads after a post, skipping sections with a headline."""
        has_headline = set(self._headlines)
        post_parents = set()
        comment_roots = set()
        for node in reversed(self._nodes):
            if node in has_headline:
                has_headline.add(node.parent)
        for node in self._nodes:
            if node.is_comments or (
                node.parent in post_parents and self._is_thread(node)
            ):
                comment_roots.add(node)
            elif not node.suspect and (
                node in self._headed
                or (node.tag == "p" and node.parent in self._headed)
            ):
                post_parents.add(node.parent)
        return self._within((comment_roots - has_headline).__contains__)

    def _announced(self) -> set[Node]:
        """Return nodes that are marked up as the article, contain its headline or directly follow the headline."""
        hinted = {node for node in self._sums if node.is_article}
        h1_parents = {headline.parent for headline in self._headlines}
        for parent in h1_parents:
            hinted.update(
                [parent],
                (
                    sibling
                    for node, sibling in pairwise(self._children[parent])
                    if node.tag == "h1"
                ),
            )
        # Teasers and comments appear as repeated <article> siblings, whereas the main article appears alone.
        article_counts = Counter(
            node.parent for node in self._sums if node.tag == "article"
        )
        repeated = {
            node
            for node in hinted - h1_parents
            if node.tag == "article" and article_counts[node.parent] > 1
        }
        return hinted - repeated - {self._body}

    def _core(self) -> Node | None:
        suspected = self._within(lambda node: node.suspect)
        hinted = self._announced() - self._comments
        explicit = {
            n
            for n in hinted - suspected
            if n.is_article and (n in self._headed or self._holds_headline(n))
        }
        in_explicit_article = self._within(explicit.__contains__)

        def is_candidate(node: Node) -> bool:
            if explicit or node in self._comments:
                return (
                    node in in_explicit_article
                    and node not in self._comments
                    and node not in suspected
                )
            # Suspected boilerplate with a single text block is treated as a notice or ad.
            return node not in suspected or len(self._children[node]) > 1

        def score(node: Node) -> float:
            return self._sums[node] * _MARKUP_WEIGHT ** (
                (node in hinted) - (node in suspected)
            )

        return max(filter(is_candidate, self._sums), key=score, default=None)

    def _holds_headline(self, node: Node) -> bool:
        return not self._headlines.isdisjoint(self._children[node])

    def _is_title(self, node: Node, needs_title: bool) -> bool:
        if node in self._headlines or node.parent is self._body:
            return node in self._headlines
        return self._holds_headline(node) or (needs_title and node.tag in HEADINGS)

    def _continues(self, node: Node, path_node: Node, has_title: bool) -> bool:
        """Return whether ``node`` continues its sibling ``path_node``. A titled section is considered complete."""
        if not _is_container(node):
            return node.parent is not self._body and not has_title
        if (node.tag, node.classes) == (path_node.tag, path_node.classes) and (
            node.classes or node.tag == "section"
        ):
            return True
        parts = [node] if node.tag in _PROSE_CONTAINER_TAGS else self._children[node]
        is_prose = all(
            not _is_container(part)
            or part.tag in _PROSE_CONTAINER_TAGS
            and not part.link_tags
            for part in parts
        )
        return (
            is_prose
            and any(part.tag for part in parts)
            and node.parent is not self._body
            and not has_title
        )

    def _parts(self, path: Sequence[Node], threshold: float) -> set[Node]:
        """Return the core node and the siblings along its ancestor path that belong to the article."""
        core, parts = path[0], {path[0]}
        has_headline = self._holds_headline(core)
        has_title = has_headline or any(
            child.tag in HEADINGS for child in self._children[core][:1]
        )
        for level, (path_node, parent) in enumerate(pairwise(path)):
            in_article, siblings = parent in self._in_article, self._children[parent]
            if not in_article and (path_node.tag == "article" or level > 1):
                break
            preceding_siblings = takewhile(partial(is_not, path_node), siblings)
            titles = (
                []
                if has_headline
                else [
                    node
                    for node in preceding_siblings
                    if self._is_title(node, not has_title)
                ]
            )
            # Nodes without links are exempt from the threshold: their low density only reflects short lines.
            dense_siblings = (
                node
                for node in siblings
                if self._density[node] >= threshold or not node.link_tags
            )
            if in_article:
                included = [
                    *dense_siblings,
                    *(node for node in siblings if not _is_container(node)),
                ]
            else:
                included = [
                    node
                    for node in dense_siblings
                    if self._continues(node, path_node, has_title and not titles)
                ]
            parts.update(titles, (node for node in included if node is not path_node))
            has_headline, has_title = (
                has_headline or bool(titles),
                has_title or bool(titles) or level == 0,
            )
        return parts - self._comments

    def _stays(self, node: Node, core: Node, threshold: float) -> bool:
        """Return whether to keep a node whose parent is part of the article."""
        if node in self._comments:
            return False
        if node.suspect:
            return (
                len(self._children[node]) > 1
                and self._density[node] >= _MARKUP_WEIGHT * self._density[core]
            )
        is_prunable = _is_container(node) and node.tag not in ("td", "tr")
        is_mostly_links = node.link_tags > 1 and 2 * node.link_chars > node.chars
        return not (
            is_prunable and is_mostly_links and self._density[node] <= threshold
        )

    def article(self) -> list[Node]:
        """Return the article's nodes in document order."""
        path = [self._core()]
        if path[0] is None:
            return []
        # If the article is inside suspected boilerplate, use that element as the root instead of the body.
        while path[-1] is not self._body and not path[-1].suspect:
            path.append(path[-1].parent)
        path = (
            list(dropwhile(lambda node: node.tag in _PROSE_CONTAINER_TAGS, path[:-1]))
            + path[-1:]
        )
        threshold = min(map(self._density.get, path))
        article_nodes = self._parts(path, threshold)
        for node in self._nodes:
            if node.parent in article_nodes and self._stays(node, path[0], threshold):
                article_nodes.add(node)
        return [node for node in self._nodes if node in article_nodes]


def main_text(html: str | None) -> str:
    """Return the article's text blocks in document order, joined by single spaces."""
    nodes = parse_blocks(html or "")
    accumulate_subtree_counts(nodes)
    return " ".join(node.text for node in _Page(nodes).article() if node.text)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text`` (the main content of the full ``html``) and ``n_chars`` (its length in code points).

    Each input row yields one output row, without a shuffle. Null and empty pages, and pages with only links and
    boilerplate, yield an empty string. Ties between blocks are broken by document order. Malformed HTML is parsed on a
    best-effort basis, and there is no limit on length or nesting depth.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array([main_text(html.as_py()) for html in html_batch], pa.string())

    text_col = arrow_udf(extract_batch, "string")(make_valid_utf8("html"))
    return pages.withColumn("text", text_col).withColumn(
        "n_chars", length("text").cast("long")
    )
