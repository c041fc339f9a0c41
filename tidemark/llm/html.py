"""Cut an HTML page into its text blocks and say which part of the page each is from."""

from __future__ import annotations

import collections
import html
import re
from typing import NamedTuple

#: Elements that start and end a text block.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre section summary table tbody td tfoot "
    "th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never text of the page.
UNSEEN = "script|style|title|noscript|template|iframe|object|svg|math|textarea|select|button|canvas|audio|video"
#: Elements and roles around the article, and words that name such parts in a class or id.
AROUND = frozenset("nav footer aside form menu dialog".split())
ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog form menu menubar".split())
NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer menu modal nav navbar navigation newsletter notice notices notification pagination popup promo promoted "
    "promotion related replies share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split()
)
#: Elements that open the article, and those that a class or id never sets apart.
ARTICLE = frozenset(("article", "main"))
WHOLE = ARTICLE | {"html", "body"}

_TOKEN = re.compile(
    # A tag ends before the next one begins, so that unclosed tags don't each search the rest of the page.
    rf"<!--.*?(?:-->|$)|<({UNSEEN})\b(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^<>]*+>",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?", re.I)
_WORD = re.compile(r"[A-Za-z][a-z]*")
#: Words that only say that something holds the part named before them, as in share-bar.
HOLDERS = frozenset("area bar block body box btn button buttons container content inner item items link links list outer panel section slot top unit wrap wrapper".split())

IN_ARTICLE, ELSEWHERE, AROUND_IT = range(3)


class Block(NamedTuple):
    text: str
    part: int
    #: The elements it is in, for blocks around the article; these fill the same
    #: place on every page of a site with changing words.
    place: str


def _names_part(value: str, in_article: bool) -> bool:
    """Whether a class or id names a part around the article.

    Inside the article, where authors name parts of their text too, a name must mean such a part as a
    whole: comment-list and ad-slot do, notice-of-death and social-history don't.
    """
    if not in_article:
        return any(w.lower() in NAMES for w in _WORD.findall(value))
    for name in value.split():
        words = [w.lower() for w in _WORD.findall(name)]
        while len(words) > 1 and words[-1] in HOLDERS:
            words.pop()
        if words and words[-1] in NAMES:
            return True
    return False


def _is_around(tag: str, attributes: str, in_article: bool, by_name: bool = True) -> bool:
    if tag in AROUND or tag == "header" and not in_article:
        return True
    if not attributes or tag in WHOLE:
        return False
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "role" and value.lower() in ROLES:
            return True
        if by_name and name in ("class", "id") and _names_part(value, in_article):
            return True
    return False


def blocks(page: str | None) -> list[Block]:
    """The text blocks of a page in order, with character references decoded, white space
    within a block as one space, and empty blocks left out.

    Works on any text: unclosed elements end with what encloses them, and end tags
    without a start are passed over.

    A class such as has-sidebar may also stand on an element around the article.  So no
    class or id sets apart what holds the main element or, on a page without an article
    elsewhere, an article element with at least as much text as the rest of the page.
    """
    free: set[int] = set()
    plain: list[Block] | None = None
    while True:
        out, mains, articles = _blocks(page, free)
        inside = sum(len(b.text) for b in out if b.part == IN_ARTICLE)
        if not mains and (inside or not articles):
            return plain if plain and inside < sum(len(b.text) for b in plain if b.part == ELSEWHERE) else out
        if not mains and plain is None:
            plain = out
        free |= mains or articles


def _blocks(page: str | None, free: set[int]) -> tuple[list[Block], set[int], set[int]]:
    """The blocks, where the class or id of elements that start at ``free`` has no say; and where the
    elements start that are set apart by class or id and hold a main element, or an article element."""
    out: list[Block] = []
    pieces: list[str] = []
    # Open elements, each with the part of the page that it puts its text in.
    opened: list[tuple[str, int]] = []
    n_open: collections.Counter[str] = collections.Counter()
    part = ELSEWHERE
    # Where the element starts that last set a place apart, if only its class or id did.
    named = -1
    holding: dict[str, set[int]] = {tag: set() for tag in ARTICLE}

    def leave(k: int) -> None:
        n_open.subtract(t for t, _ in opened[k:])
        del opened[k:]

    def close() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            out.append(Block(text, part, "/".join(t for t, _ in opened if t in BLOCKS) if part == AROUND_IT else ""))

    at, page = 0, page or ""
    for token in _TOKEN.finditer(page):
        pieces.append(page[at : token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            pieces.append(" ")
        if tag in BLOCKS:
            close()
        if token[2]:
            k = next((k for k in range(len(opened) - 1, -1, -1) if opened[k][0] == tag), None) if n_open[tag] else None
            if k is not None and tag not in BLOCKS and any(t in BLOCKS for t, _ in opened[k:]):
                k = None
            if k is not None:
                leave(k)
        elif tag not in VOID and not token[4].endswith("/"):
            if tag in BLOCKS:
                # A new block ends an open paragraph.
                k = next((k for k in range(len(opened) - 1, -1, -1) if opened[k][0] in BLOCKS), None)
                if k is not None and opened[k][0] == "p":
                    leave(k)
            above = opened[-1][1] if opened else ELSEWHERE
            inner = above
            if above == AROUND_IT:
                if tag in ARTICLE and named >= 0:
                    holding[tag].add(named)
            else:
                if _is_around(tag, token[4], above == IN_ARTICLE, token.start() not in free):
                    inner = AROUND_IT
                    named = -1 if _is_around(tag, token[4], above == IN_ARTICLE, False) else token.start()
                elif tag in ARTICLE:
                    inner = IN_ARTICLE
            if inner != above and tag not in BLOCKS:
                close()
            opened.append((tag, inner))
            n_open[tag] += 1
        new = opened[-1][1] if opened else ELSEWHERE
        if new != part:
            close()
            part = new
    pieces.append(page[at:])
    close()
    return out, holding["main"], holding["article"]
