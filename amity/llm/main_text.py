"""The main text of a web page, found by scoring the page's element tree.

Every block of text passes points for its length and its commas on to the elements around it. An
element's points are then discounted by the share of its text that stands in links. The element with the most points
holds the article; together with the siblings that read like it, it gives the page's text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = frozenset("p li dt dd td th pre blockquote figcaption summary caption".split()) | HEADINGS
BLOCKS = PARAGRAPHS | frozenset(
    "html head body main article section div nav header footer aside form fieldset address details figure ul ol dl "
    "table thead tbody tfoot tr title center dialog menu hgroup search".split())
CLOSED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
             "th": ("td", "th"), "option": ("option",), "body": ("head",)}
"""Elements that end where the given one starts, if they are still open."""
LISTS = frozenset("ul ol dl table menu".split())
NEVER_TEXT = frozenset("head script style noscript template nav footer aside form menu dialog button select textarea "
                       "iframe object svg math canvas audio video search".split())
NEVER_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alertdialog alert menu "
                        "menubar toolbar".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads adbox adslot adsense advert adverts advertisement advertising sponsor sponsored promo promotion banner "
    "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager sidebar rail footer masthead topbar "
    "toolbar cookie cookies consent gdpr notice disclaimer alert popup modal overlay newsletter subscribe signup "
    "login share sharing social related recommended widget search skip hidden".split())
COMMENT_WORDS = frozenset("comment comments commentlist disqus respond reply replies".split())
"""Words in an element's class or id that mark it as something other than the article."""
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_ABOUT_LAYOUT = ("has-", "with-", "no-", "without-", "is-", "js-")
_COMMAS = re.compile("[,،、，]")

KEEP, HEADER, BOILERPLATE, COMMENTS = range(4)


def _purpose(tag: str, attributes: list[tuple[str, str | None]]) -> int:
    """What an element is for, by its tag, role, class and id."""
    if tag in NEVER_TEXT:
        return BOILERPLATE
    given = {name: value or "" for name, value in attributes}
    if "hidden" in given or given.get("aria-hidden") == "true" or given.get("role") in NEVER_ROLES:
        return BOILERPLATE
    words = set()
    if tag not in ("html", "body", "main") and tag not in HEADINGS:
        for name in f"{given.get('class', '')} {given.get('id', '')}".split():
            if not name.startswith(_ABOUT_LAYOUT):
                words.update(w.lower() for w in _WORD.findall(name))
    if words & COMMENT_WORDS:
        return COMMENTS
    if tag != "article" and words & BOILERPLATE_WORDS:
        return BOILERPLATE
    return HEADER if tag == "header" or "header" in words else KEEP


class _Tree(HTMLParser):
    """The elements of a page in page order, each after its parent, and the blocks of text between them."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.purposes = ["html"], [0], [KEEP]
        self.open = [0]
        self.blocks: list[list[tuple[int, str, bool]]] = []  # pieces of text: element, text, whether in a link
        self.new_block, self.links = True, 0
        self.feed(html)
        self.close()

    def _leave(self, depth: int) -> None:
        for node in self.open[depth:]:
            self.links -= self.tags[node] == "a"
            self.new_block |= self.tags[node] in BLOCKS
        del self.open[depth:]

    def _close(self, tags: tuple[str, ...], within: frozenset[str]) -> None:
        """End the innermost open element of these, unless one of ``within`` is nearer."""
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag in tags:
                return self._leave(depth)
            if tag in within:
                return None
        return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self.handle_data(" ")
            self.new_block |= tag == "hr"
            return
        if tag in BLOCKS:
            self._close(("p", *(["head"] if tag not in ("title", "head") else [])), BLOCKS - {"p", "head"})
            self.new_block = True
        if tag in CLOSED_BY:
            self._close(CLOSED_BY[tag], LISTS)
        self.links += tag == "a"
        self.parents.append(self.open[-1])
        self.purposes.append(_purpose(tag, attrs))
        self.open.append(len(self.tags))
        self.tags.append(tag)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._close((tag,), frozenset() if tag in BLOCKS else BLOCKS)

    def handle_data(self, data: str) -> None:
        if self.new_block:
            if not data.strip():
                return
            self.blocks.append([])
            self.new_block = False
        self.blocks[-1].append((self.open[-1], data, self.links > 0))


def _is_text(tree: _Tree) -> list[bool]:
    """Which elements can hold article text.

    A wrapper around an article isn't boilerplate whatever it's called, nor is a form around most of the page. Of
    an article's own header only headings count.
    """
    n = len(tree.tags)
    sizes, has_article = [0] * n, [tag in ("article", "main") for tag in tree.tags]
    for pieces in tree.blocks:
        for node, data, _ in pieces:
            sizes[node] += len(data)
    for node in range(n - 1, 0, -1):
        parent = tree.parents[node]
        sizes[parent] += sizes[node]
        has_article[parent] |= has_article[node]
    kept, in_article, in_header = [True] * n, [False] * n, [False] * n
    for node in range(1, n):
        tag, parent, purpose = tree.tags[node], tree.parents[node], tree.purposes[node]
        in_article[node] = in_article[parent] or tag in ("article", "main")
        in_header[node] = (in_header[parent] or purpose == HEADER and in_article[node]) and tag not in HEADINGS
        wrapper = has_article[node] or tag == "form" and 2 * sizes[node] > sizes[0]
        dropped = (purpose == COMMENTS or purpose == BOILERPLATE and not wrapper
                   or purpose == HEADER and not wrapper and not in_article[node])
        kept[node] = kept[parent] and not dropped
    return [k and not h for k, h in zip(kept, in_header, strict=True)]


def main_text(html: str) -> str:
    """The article of a page: one line per block of text, with white space reduced to single spaces."""
    tree = _Tree(html)
    n, is_text = len(tree.tags), _is_text(tree)
    found = []
    for block in tree.blocks:
        pieces = [piece for piece in block if is_text[piece[0]]]
        if pieces:
            found.append((pieces[0][0], " ".join("".join(p[1] for p in pieces).split()),
                          len("".join(p[1] for p in pieces if p[2]).strip())))
    scores, sizes, linked, n_links = [0.0] * n, [0] * n, [0] * n, [0] * n
    for node, text, in_links in found:
        points = min(len(text) / 100, 3) + len(_COMMAS.findall(text)) + (len(text) >= 25)
        sizes[node] += len(text)
        linked[node] += in_links
        n_links[node] += in_links > 0
        while node and (tree.tags[node] in PARAGRAPHS or tree.tags[node] not in BLOCKS):
            node = tree.parents[node]
        for part in (1, 2, 6):
            scores[node] += points / part
            node = tree.parents[node]
            if not node:
                break
    for node in range(n - 1, 0, -1):
        for totals in (sizes, linked, n_links):
            totals[tree.parents[node]] += totals[node]
    density = [a / b if b else 0.0 for a, b in zip(linked, sizes, strict=True)]
    scores = [s * (1 - min(d, 1)) for s, d in zip(scores, density, strict=True)]
    best = max(range(n), key=scores.__getitem__)

    around = best
    while around and tree.tags[around] not in ("article", "main"):
        around = tree.parents[around]
    best = around or best
    kept = [False] * n
    for node in range(n):
        parent = tree.parents[node]
        menu = tree.tags[node] not in PARAGRAPHS and n_links[node] > 2 and density[node] > 0.5
        sibling = not around and best and parent == tree.parents[best] and node and (
            tree.tags[node] == "h1" or tree.tags[node] == "p" and density[node] < 0.25
            or scores[node] >= scores[best] / 5 > 0)
        kept[node] = node == best or not menu and (bool(node) and kept[parent] or bool(sibling))
    return "\n".join(text for node, text, _ in found if kept[node] and text)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``, from its whole ``html``.

    ``text`` is the article without menus, headers, footers, sidebars, notices, adverts, forms and comments. A null or
    empty page, or one without text, gives an empty text. Repeated rows each give their own. Other columns are ignored.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "") for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    types = dict(pages.dtypes)
    return pages.select("page_id", "url", "html").mapInArrow(
        extract, f"page_id {types['page_id']}, url {types['url']}, text string, n_chars long")
