"""Main text of web pages by minimum-cut labelling.

A page is read as text blocks.  A classifier gives each block the cost of
calling it boilerplate and the cost of calling it content; these are the
capacities to the two terminals.  Neighbouring blocks and blocks of one
container are joined by smoothness edges.  The minimum cut, found by maximum
flow, labels all blocks at the least total cost.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot "
    "th thead tr ul".split()
)
# Elements whose whole content is never shown as running text.
HIDDEN = "script|style|title|template|noscript|iframe|svg|select|textarea|button|object"
TOKEN = re.compile(
    rf"(?is)<!--.*?(?:-->|\Z)|<({HIDDEN})\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][a-z0-9:-]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[!?][^>]*+>"""
)
CONTENT_TAGS = frozenset(["article", "main"])
SIDE_TAGS = frozenset(["nav", "footer", "aside", "menu", "dialog"])
ATTRIBUTE = re.compile(r"""([^\s"'>/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++)))?+""")
# Class names, ids and roles of side parts, made of words in this order: whose
# part it is, what it is, and its form.  Names with any other word, such as
# has-sidebar, describe the page round a side part, not the part.
OWNER = "(?:(?:site|page|main|top|bottom|side|post|article|reader|user|blog|global|sticky)[-_]?)*"
FORM = (
    "(?:[-_]?(?:s|container|wrapper|wrap|box|banner|bar|block|widget|panel|popup|modal|overlay|notice|message|buttons?|"
    "icons?|links?|menu|list|items?|form|signup|area|section|thread|slot|unit))*"
)
SIDE_NAME = re.compile(
    rf"{OWNER}(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav|navbar|navigation|menu|side-?bar|footer|breadcrumb|"
    rf"cookies?|consent|notice|alert|popup|newsletter|subscribe|share|sharing|social){FORM}"
)
HEADER_NAME = re.compile(r"(?:site[-_])?header")
# Parts that hold articles of their own, such as one for each comment.
LIST_NAME = re.compile(rf"{OWNER}(?:related(?:[-_]?(?:posts|articles))?|comments?|repl(?:y|ies)|disqus){FORM}")
CONTENT, UNKNOWN, GUESSED_SIDE, SIDE = 1, 0, -1, -2

# Elements often left open: never containers of their own unless their name
# makes them side parts.
ITEMS = frozenset("p li td th dd dt".split())
TABLE_PARTS = ["table", "caption", "td", "th"]
# The elements that the start of another one ends, and those it does not reach beyond.
CELLS, ROWS = ["td", "th"], ["td", "th", "tr"]
SECTIONS = [*ROWS, "tbody", "thead", "tfoot"]
ENDS = {"li": ["li"], "dd": ["dd", "dt"], "dt": ["dd", "dt"], "td": CELLS, "th": CELLS, "tr": ROWS}
ENDS |= dict.fromkeys(["tbody", "thead", "tfoot"], SECTIONS)
IN_LIST = BLOCK_TAGS - {"li", "dd", "dt", "address", "div", "p"}
CERTAIN = 1_000  # capacity of a block whose container names its role
ADJACENT, SAME_CONTAINER = 8, 6  # smoothness of next blocks, and more within one container


@dataclass
class Block:
    text: str
    container: int
    role: int  # CONTENT, UNKNOWN, GUESSED_SIDE or SIDE
    linked: int  # characters inside links


def part_role(tag: str, attributes: str, outer: int) -> int:
    """The role of an element inside one with the role ``outer``.

    Tags are certain.  Names are guesses: they say nothing on elements that
    hold the page or its article, and an article inside overrules them.
    """
    if tag in CONTENT_TAGS:
        return outer if outer == SIDE else CONTENT
    if outer == SIDE or tag in SIDE_TAGS or (tag == "header" and outer == UNKNOWN):
        return SIDE
    if outer == GUESSED_SIDE or tag in ("html", "body"):
        return outer
    if "=" in attributes:
        for name, *values in ATTRIBUTE.findall(attributes):
            if name.lower() in ("class", "id", "role"):
                for word in "".join(values).lower().split():
                    if LIST_NAME.fullmatch(word):
                        return SIDE
                    if SIDE_NAME.fullmatch(word) or (outer == UNKNOWN and HEADER_NAME.fullmatch(word)):
                        return GUESSED_SIDE
    # A form may hold the whole page; in an article it is a side part.
    return GUESSED_SIDE if tag == "form" and outer == CONTENT else outer


def end_elements(open_tags: list[tuple[str, int, int]], names: list[str], limits: Collection[str]) -> None:
    """Close the outermost open element of these names that no element of ``limits`` holds apart."""
    end = len(open_tags)
    for at in range(len(open_tags) - 1, 0, -1):
        if open_tags[at][0] in names:
            end = at
        elif open_tags[at][0] in limits:
            break
    del open_tags[end:]


def end_element(open_tags: list[tuple[str, int, int]], tag: str) -> None:
    """Close the innermost open ``tag`` and all inside it; a stray closing tag changes nothing."""
    limits = ["table"] if tag in SECTIONS else [*TABLE_PARTS, "ul", "ol"] if tag == "li" else TABLE_PARTS
    for at in range(len(open_tags) - 1, 0, -1):
        if open_tags[at][0] == tag:
            del open_tags[at:]
            break
        if open_tags[at][0] in limits:
            break


def read_blocks(page: str) -> list[Block]:
    """The page's non-empty text blocks in order, white space collapsed."""
    blocks: list[Block] = []
    parts: list[str] = []
    open_tags: list[tuple[str, int, int]] = [("", 0, 0)]  # tag, container number, role
    containers = linked = in_link = 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, open_tags[-1][1], open_tags[-1][2], linked))
        parts.clear()
        linked = 0

    at = 0
    for token in TOKEN.finditer(page):
        parts.append(page[at : token.start()])
        linked += in_link * (token.start() - at)
        at = token.end()
        tag = (token[3] or "").lower()
        if tag == "a":
            in_link = int(not token[2])
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCK_TAGS:
            close_block()
            if token[2]:
                end_element(open_tags, tag)
                continue
            if open_tags[-1][0] == "p":
                open_tags.pop()
            if tag in ENDS:
                end_elements(open_tags, ENDS[tag], IN_LIST if ENDS[tag][0] in ("li", "dd") else ["table"])
            if tag == "hr":
                continue
            _, container, outer = open_tags[-1]
            role = part_role(tag, token[4], outer)
            if tag not in ITEMS or role != outer:
                containers += 1
                container = containers
            open_tags.append((tag, container, role))
    parts.append(page[at:])
    close_block()
    return blocks


def content_score(block: Block) -> int:
    """Cost of calling the block boilerplate less the cost of calling it content."""
    if block.role:
        return CERTAIN if block.role == CONTENT else -CERTAIN
    words = block.text.count(" ") + 1
    link_share = min(1.0, block.linked / len(block.text))
    sentences = len(re.findall(r"[.!?;:,](?:\s|$)", block.text))
    return round(min(words, 40) + 4 * min(sentences, 5) - 12 - 60 * link_share)


def minimum_cut(scores: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """Label each node: True on the content side of the minimum cut.

    A positive score is flow a node can take from the content terminal, a
    negative one flow it can pass to the other; edges carry flow both ways.
    Flow is sent from each node along the shortest open path until none is left.
    """
    room: list[dict[int, int]] = [{} for _ in scores]
    for a, b, capacity in edges:
        room[a][b] = room[a].get(b, 0) + capacity
        room[b][a] = room[b].get(a, 0) + capacity
    left = list(scores)
    content = [False] * len(scores)

    def search(start: int) -> tuple[dict[int, int], int]:
        came, queue = {start: start}, deque([start])
        while queue:
            node = queue.popleft()
            if left[node] < 0:
                return came, node
            for other, capacity in room[node].items():
                if capacity > 0 and other not in came and not content[other]:
                    came[other] = node
                    queue.append(other)
        return came, -1

    for start in range(len(scores)):
        while left[start] > 0 and not content[start]:
            came, end = search(start)
            if end < 0:
                # Nothing reached from here can pass flow on, now or later: these nodes are settled.
                for node in came:
                    content[node] = True
                break
            path, node = [], end
            while node != start:
                path.append((came[node], node))
                node = came[node]
            flow = min(left[start], -left[end], *(room[a][b] for a, b in path))
            for a, b in path:
                room[a][b] -= flow
                room[b][a] += flow
            left[start] -= flow
            left[end] += flow
    return content


def main_text(page: str | None) -> str:
    """The page's content blocks, one per line; empty for a NULL or blank page."""
    blocks = read_blocks(page or "")
    edges, last = [], {}
    for i, block in enumerate(blocks):
        before = last.get(block.container)
        if i and before != i - 1:
            edges.append((i - 1, i, ADJACENT // 4))
        if before is not None:
            edges.append((before, i, ADJACENT * (before == i - 1) + SAME_CONTAINER))
        last[block.container] = i
    labels = minimum_cut([content_score(block) for block in blocks], edges)
    return "\n".join(block.text for block, keep in zip(blocks, labels) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars``, one row per row of ``pages``; a NULL page has empty text."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text, na_action=None).astype(object)

    return pages.select("page_id", "url", extract("html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )
