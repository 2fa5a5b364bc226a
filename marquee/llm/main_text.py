"""Main text of web pages by two passes of block rules.

A page is cut into blocks at its block-level tags. The first pass keeps or drops a
block by its stop-word density, length and link density, and drops what stands in
menus, footers, forms and similar places. Short blocks say too little about
themselves; in the second pass they take the label of the nearest decided block.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be by for from has he in is it of on or that the this to was were which with
    als auch auf aus das dem den der des die ein eine für im in ist mit nicht sich und von zu
    au aux avec ce dans de des du elle en est et il la le les ne par pas pour que qui sur un une
    al como con de del el en es la las lo los no para por que se su un una y""".split()
)

SHORT_CHARS = 70
LINK_DENSITY = 0.33
STOP_DENSITY = 0.10

# Tags that end a block of text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre
    section summary table tbody td tfoot th thead title tr ul""".split()
)
HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Places that hold no article text, by tag and by class, id or role. Such a name is made of these words
# and of PLAIN_WORDS only: "site-footer" is one, "has-sidebar" and "no-comments" are not.
ASIDE_TAGS = frozenset("aside button dialog footer head menu nav select option textarea title".split())
ASIDE_WORDS = frozenset(
    """ad ads advert advertisement advertisements adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation
    newsletter notice notices notification popup promo promoted promotion related replies search share sharing
    sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
PLAIN_WORDS = frozenset(
    """area article bar block bottom box button buttons container entry form global group icons inner item items
    links list main media message page post posts primary secondary section signup site slot stories top unit
    widgets wrap wrapper""".split()
)
ARTICLE_TAGS = frozenset({"article", "main"})
# End tags may be left out: these start tags end an open element, if none of SCOPES lies between. Others end a paragraph.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}
SCOPES = frozenset("article aside button dl main ol table ul".split())
NAMED, FIRM = 1, 2  # a place without article text by its name only, or by its tag or because it is hidden

# A comment, an empty drawing, an element whose content is no text, a tag, or a declaration.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b[^>]*/>"
    r"|<(?P<raw>script|style|noscript|template|iframe|svg|object)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?>[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|</?[a-z!?][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
UNSEEN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
NOSCRIPT = re.compile(r"</?noscript\b[^>]*>", re.IGNORECASE)


@dataclass
class Block:
    """A run of text between block-level tags, and where it stands."""

    text: str
    link_chars: int
    aside: bool
    article: int  # which article it is part of, 0 for none
    heading: bool
    doubtful: bool  # part of an article that stands in a place whose name speaks against it


def _aside_name(name: str) -> bool:
    words = set(re.split(r"[^a-z]+", name)) - {""}
    return not words.isdisjoint(ASIDE_WORDS) and words <= ASIDE_WORDS | PLAIN_WORDS


def _aside(tag: str, attributes: str, in_article: bool) -> int:
    """NAMED or FIRM for an element without article text, 0 for others."""
    if tag == "form":
        return NAMED  # some pages are one form, article included
    if tag in ASIDE_TAGS or tag == "header" and not in_article:
        return FIRM
    if not attributes or tag in {"html", "body"} | ARTICLE_TAGS:
        return 0
    values = {name.lower(): "".join(value) for name, *value in ATTRIBUTE.findall(attributes)}
    if "hidden" in values or values.get("aria-hidden", "").lower() == "true" or UNSEEN.search(values.get("style", "")):
        return FIRM
    names = " ".join(values.get(name, "") for name in ("class", "id", "role")).lower().split()
    return NAMED if any(map(_aside_name, names)) else 0


def _ended(stack: list[tuple[str, int, int, bool]], ends: set[str]) -> int | None:
    """Place of the innermost open element of ``ends`` that is in scope."""
    for place in range(len(stack) - 1, -1, -1):
        if stack[place][0] in ends:
            return place
        if stack[place][0] in SCOPES:
            return None
    return None


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, character references decoded and white space joined."""
    found: list[Block] = []
    stack: list[tuple[str, int, int, bool]] = []  # tag, kind of place without article text, article, doubtful
    opened: Counter[str] = Counter()  # tags on the stack
    parts: list[str] = []
    links: list[str] = []
    aside, article, doubtful = 0, 0, False
    articles, in_link, heading = 0, False, False

    def close_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            linked = len(" ".join(html.unescape("".join(links)).split()))
            found.append(Block(text, linked, aside > 0, article, heading, doubtful))
        parts.clear()
        links.clear()

    def add(text: str) -> None:
        parts.append(text)
        if in_link:
            links.append(text)

    def leave(place: int) -> tuple[int, int, bool]:
        """Close all elements from a place of the stack on; where the text after them stands."""
        opened.subtract(entry[0] for entry in stack[place:])
        del stack[place:]
        return stack[-1][1:] if stack else (0, 0, False)

    last = 0
    for match in MARKUP.finditer(page):
        if match.start() > last:
            add(page[last : match.start()])
        last = match.end()
        tag = (match["tag"] or "").lower()
        if not tag:
            continue
        if tag in BLOCK_TAGS:
            close_block()
        if tag == "a":
            in_link = not match["end"]
        if match["end"]:
            if opened[tag] > 0:
                depth = next(i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag)
                if any(entry[0] in BLOCK_TAGS for entry in stack[depth:]):
                    close_block()
                aside, article, doubtful = leave(depth)
        elif tag not in VOID_TAGS and not match["attributes"].endswith("/"):
            ends = ENDS.get(tag, {"p"}) if tag in BLOCK_TAGS else set()
            if any(opened[name] > 0 for name in ends) and (place := _ended(stack, ends)) is not None:
                aside, article, doubtful = leave(place)
            inner = max(aside, _aside(tag, match["attributes"], article > 0))
            if inner != aside:
                close_block()
            if tag in ARTICLE_TAGS and not article:
                articles += 1
                article = articles
                if inner == NAMED:
                    inner, doubtful = 0, tag == "article"
            aside = inner
            stack.append((tag, aside, article, doubtful))
            opened[tag] += 1
        if tag in HEADINGS:
            heading = not match["end"]
        elif tag in BLOCK_TAGS:
            heading = False
    add(page[last:])
    close_block()
    # Beside the article of a page, those in such places are comments or teasers; alone, they are its article.
    if any(block.article and not block.aside and not block.doubtful for block in found):
        for block in found:
            block.aside |= block.doubtful
    return found


def _stop_words(text: str) -> tuple[int, int]:
    """Number of stop words, and of words."""
    words = text.lower().split()
    return sum(word.strip(".,;:!?()\"'") in STOP_WORDS for word in words), len(words)


def listed_language(page_blocks: list[Block]) -> bool:
    """Whether the long blocks of a page, taken together, are in a language of the stop words."""
    texts = [b.text for b in page_blocks if not b.aside and len(b.text) >= SHORT_CHARS and b.link_chars <= LINK_DENSITY * len(b.text)]
    stops, words = _stop_words(" ".join(texts))
    return stops >= STOP_DENSITY * words


def first_pass(block: Block, listed: bool = True) -> bool | None:
    """True for article text, False for anything else, None if the block is too short to say.

    Stop words say nothing about a page that is not in a ``listed`` language: there,
    every long block with few links is article text.
    """
    if block.aside:
        return False
    if block.link_chars > LINK_DENSITY * len(block.text):
        # A link list stands out by its many short links; a linked sentence of an article does not.
        return None if block.article else False
    if len(block.text) < SHORT_CHARS:
        return None
    stops, words = _stop_words(block.text)
    return True if not listed or stops >= STOP_DENSITY * words else None if block.article else False


def labels(page_blocks: list[Block]) -> list[bool]:
    """Both passes: whether each block is article text.

    An undecided block looks for the nearest decided block on either side, inside
    its own article if it stands in one. Of two that are equally near, a heading
    follows the block after it, other text the block before it. Without any decided
    neighbour, the text of an article is kept and other text is not.
    """
    listed = listed_language(page_blocks)
    decided = [first_pass(block, listed) for block in page_blocks]
    n = len(decided)
    before: list[int | None] = [None] * n
    after: list[int | None] = [None] * n
    for order, nearest in ((range(n), before), (range(n - 1, -1, -1), after)):
        seen: dict[int, int] = {}
        for i in order:
            nearest[i] = seen.get(page_blocks[i].article)
            # Menus and adverts within an article say nothing about the text beside them.
            if decided[i] is not None and not (page_blocks[i].article and page_blocks[i].aside):
                seen[page_blocks[i].article] = i
    result = []
    for i, block in enumerate(page_blocks):
        label = decided[i]
        if label is None:
            left = i - before[i] if before[i] is not None else n
            right = after[i] - i if after[i] is not None else n
            if left == right == n:
                label = block.article > 0
            else:
                follow = right < left or right == left and block.heading
                label = decided[after[i] if follow else before[i]]
        result.append(bool(label))
    return result


def page_text(page: str | None) -> str:
    """Article text of one page: its blocks in page order, joined by one space."""
    found = blocks(page or "")
    text = " ".join(block.text for block, keep in zip(found, labels(found), strict=True) if keep)
    if text or not page or not NOSCRIPT.search(page):
        return text
    # Without its scripts, the page shows what it has for readers who run none.
    return page_text(NOSCRIPT.sub(" ", page))


@F.pandas_udf(StringType())
def main_text(pages: pd.Series) -> pd.Series:
    """Article text of each page; empty for a null or empty page."""
    return pages.map(page_text, na_action=None).astype(object)


def extract(pages: DataFrame, html_column: str = "html", text_column: str = "text") -> DataFrame:
    """``pages`` with the article text of ``html_column`` in ``text_column``, which is replaced if it exists."""
    source: Column = pages[f"`{html_column}`"]
    return pages.withColumn(text_column, main_text(source))


def page_texts(pages: DataFrame) -> DataFrame:
    """page_id, url, text and its length in code points, for every page."""
    texts = extract(pages.select("page_id", "url", "html")).select("page_id", "url", "text")
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
