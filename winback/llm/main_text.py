"""The main text of web pages, found by the paths of their tags.

Text blocks with the same root-to-leaf path of tags and classes are built alike, so they are judged
together: how much text a path holds for each of its blocks, and how much punctuation.  Both are
smoothed over neighbouring paths and fused; where a path stands out, its surroundings are the content.
Regions that say what they are (menus, footers, adverts, forms, comments) do not count, unless they
hold most of the page: "has-sidebar" can be the name of what stands beside a sidebar.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A path stands out if its fused ratio reaches this share of the page's best one.
MIN_SHARE = 0.2
# What it needs of the best one before smoothing.
MIN_ALONE = 0.01
# Paths with more of their text in links than this are lists of links.
MAX_LINKED = 0.6

_TAG = re.compile(r"""<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*'|["'])*?)>|<[!?][^>]*>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_ID = re.compile(r"""\bid\s*=\s*(?:"[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_SPACE = re.compile(r"\s+")
_PUNCTUATION = re.compile(r"[.,;:!?…。，、！？]")
# Elements whose content is not markup, elements without an end tag, and elements within a block.
_RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that end an open one of the same group.
_ENDS = {t: {t} for t in ("p", "li", "tr", "option")} | {t: {"dt", "dd"} for t in ("dt", "dd")} | {t: {"td", "th"} for t in ("td", "th")}
_CONTAINERS = set("ul ol dl table div section article main aside nav header footer body".split())
# Elements, and words in classes, ids and roles, that mark what is not the article.
_OTHER_TAGS = set("head nav footer aside button select template dialog menu svg canvas object audio video".split())
_OTHER_NAMES = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus footer "
    "menu modal nav navbar navigation newsletter notice notices popup promo promotion related reply replies respond search share sharing sidebar "
    "skip social sponsor sponsored subscribe toolbar widget".split()
)
# Names that begin with these words are never those of an article, however much text they hold.
_READERS = set("comment comments disqus replies reply respond".split())
_HEADING = re.compile(r"h[1-6]\.")
_HOLDS_BLOCKS = re.compile(r"<(?:p|div|section|article|main|h[1-6])\b", re.I)


@dataclass
class Block:
    path: tuple[str, ...]
    alike: tuple[str, ...]  # the path without what tells apart regions that are built alike
    text: str
    linked: int
    others: frozenset[str]  # names around it that mark what is not the article
    around_article: frozenset[str]  # those of them outside its article or main element


def text_blocks(page: str) -> list[Block]:
    """The blocks of a page outside elements that are never content, in order."""
    blocks: list[Block] = []
    # Tag, its parts of path and alike, whether left out, and the last two fields of a block.
    stack: list[tuple[str, str, str, bool, frozenset[str], frozenset[str]]] = []
    pieces: list[str] = []
    linked = links = 0

    def end_block() -> None:
        nonlocal linked
        text = _SPACE.sub(" ", html.unescape("".join(pieces))).strip()
        if text and not (stack and stack[-1][3]):
            around = stack[-1][4:] if stack else (frozenset(), frozenset())
            blocks.append(Block(tuple(s[1] for s in stack), tuple(s[2] for s in stack), text, linked, *around))
        pieces.clear()
        linked = 0

    at = 0
    while at < len(page):
        tag = _TAG.search(page, at)
        text = page[at : tag.start()] if tag else page[at:]
        pieces.append(text)
        linked += len(text) if links else 0
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name, closes = tag[2].lower(), bool(tag[1])
        if name in _RAW and not closes:
            end = re.compile(rf"</{name}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name in _INLINE:
            links = max(0, links + (-1 if closes else 1)) if name == "a" else links
            if name == "br":
                pieces.append(" ")
            elif not closes and _other_names(name, tag[3]) and not tag[3].endswith("/"):
                end = _end_of(page, at, name)
                at = at if _HOLDS_BLOCKS.search(page, at, end) else end
        else:
            end_block()
            links = 0
            if closes:
                open_tags = [s[0] for s in stack]
                if name in open_tags:
                    del stack[len(open_tags) - 1 - open_tags[::-1].index(name) :]
            elif name not in _VOID and not tag[3].endswith("/"):
                _end_implied(stack, name)
                names = _names(tag[3])
                # Of a div without a class, only the id says what it is.
                shared = _names(_ID.sub("", tag[3])) or (re.sub(r"\d+", "", names) if name == "div" else "")
                out = bool(stack and stack[-1][3]) or name in _OTHER_TAGS or name == "header" and not any(s[0] in ("article", "main") for s in stack)
                others, around = stack[-1][4:] if stack else (frozenset(), frozenset())
                around = others if name in ("article", "main") and not around else around
                stack.append((name, f"{name}.{names}", f"{name}.{shared}", out, others | _other_names(name, tag[3]), around))
    end_block()
    return blocks


def _names(attributes: str) -> str:
    return " ".join(filter(None, (a or b or c for a, b, c in _NAMES.findall(attributes)))).lower() if "=" in attributes else ""


def _is_other(name: str) -> bool:
    return not _OTHER_NAMES.isdisjoint(name.split("-"))


def _other_names(tag: str, attributes: str) -> frozenset[str]:
    """The names of an element that mark what is not the article, as words joined by hyphens."""
    if tag in ("html", "body", "article", "main"):
        return frozenset()
    names = {"in-form"} if tag == "form" else set()
    if "=" in attributes:
        for name in " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)).split():
            words = re.sub(r"[^a-z]+", "-", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower()).strip("-")
            names.update({words} if _is_other(words) else ())
    return frozenset(names)


def _outside_others(blocks: list[Block]) -> list[Block]:
    """The blocks outside regions named as something else; names that hold most of the page say nothing."""

    def prose(some: Iterable[Block]) -> int:
        return sum(len(b.text) - b.linked for b in some)

    first = {n: n.split("-")[0] for b in blocks for n in b.others}
    readers = {n for n, word in first.items() if word in _READERS}
    own = [b for b in blocks if readers.isdisjoint(b.others)]
    # A name that begins with a listed word is likely to mean what it says.
    unsure = [b for b in own if not any(first[n] in _OTHER_NAMES for n in b.others)]
    wrappers = {n for n in first if n not in readers and 2 * prose(b for b in unsure if n in b.others) > prose(unsure)}
    wrappers |= {n for n in first if n not in readers and 5 * prose(b for b in own if n in b.others) > 4 * prose(own)}
    for around in {b.around_article for b in own if b.around_article}:
        if 2 * prose(b for b in own if b.around_article == around) > prose(own):
            wrappers |= around

    def still_other(name: str) -> bool:
        # Of "elementor-widget-menu" within "elementor-widget", only "menu" counts.
        known = max((w for w in wrappers if f"{name}-".startswith(f"{w}-")), key=len, default="")
        return name not in wrappers and (not known or _is_other(name[len(known) + 1 :]))

    others = {n for n in first if still_other(n)}
    return [b for b in blocks if others.isdisjoint(b.others)]


def _end_of(page: str, at: int, name: str) -> int:
    """Where an element ends whose start tag ends at ``at``."""
    depth = 1
    for tag in re.compile(rf"<(/?){name}\b[^>]*>", re.I).finditer(page, at):
        depth += -1 if tag[1] else 1
        if not depth:
            return tag.end()
    return at


def _end_implied(stack: list[tuple], name: str) -> None:
    """Close the element that ``name`` ends, if no container stands between them."""
    ends = _ENDS.get(name, set()) | ({"p"} if name not in _VOID else set())
    for k in range(len(stack) - 1, -1, -1):
        if stack[k][0] in ends:
            del stack[k:]
            return
        if stack[k][0] in _CONTAINERS:
            return


def main_text(page: str | None) -> str:
    """The content blocks of a page, joined by newlines; empty for null, and for pages without any."""
    blocks = _outside_others(text_blocks(page or ""))
    if not blocks:
        return ""
    kinds = {a: k for k, a in enumerate(dict.fromkeys(b.alike for b in blocks))}
    kind_of = {b.path: kinds[b.alike] for b in blocks}
    count, chars, marks = np.zeros((3, len(kinds)))
    length, linked = Counter(), Counter()
    for b in blocks:
        k = kinds[b.alike]
        count[k] += 1
        chars[k] += len(b.text)
        marks[k] += len(_PUNCTUATION.findall(b.text))
        length[b.path] += len(b.text)
        linked[b.path] += b.linked
    fused = _smooth(chars / count) * (1 + _smooth(marks / count))
    alone = chars / count * (1 + marks / count)
    plain = {p for p in kind_of if linked[p] <= MAX_LINKED * length[p]}
    best, best_alone = (max((ratio[kind_of[p]] for p in plain), default=0) for ratio in (fused, alone))
    # A few words do not stand out by their neighbours alone.
    standing = {p for p in plain if fused[kind_of[p]] >= MIN_SHARE * best and alone[kind_of[p]] >= MIN_ALONE * best_alone}
    # Headings, lists and short paragraphs beside a path that stands out belong to the same article.
    roots = {p[:-1] for p in standing}
    # So do the title, the introduction and other sections beside a section that stands out.
    split = {r[:k] for r in roots for k in range(len(r)) if all(e.startswith("section.") for e in r[k:])}
    alike = Counter((p[:-2], kind_of[p]) for p in standing if len(p) > 2 and not p[-3].startswith("body."))
    split |= {parent for (parent, _), n in alike.items() if n > 1}

    def belongs(path: tuple[str, ...]) -> bool:
        if any(path[:k] in roots for k in range(len(path) + 1)):
            return True
        return any(path[:k] in split and (k >= len(path) - 1 or path[k].startswith(("section.", "header."))) for k in range(len(path)))

    content = {p for p in plain if p in standing or belongs(p)}
    # A heading may be a link as a whole; it counts with what stands beside or below it.
    around = {_without_header(p) for p in content}
    content |= {p for p in kind_of if _HEADING.match(p[-1] if p else "") and _without_header(p) in around}
    first = next((k for k, b in enumerate(blocks) if b.path in standing), 0)
    # An introduction stands between the title and the text, whatever element it has of its own.
    title = next((k for k in range(first, -1, -1) if blocks[k].path and blocks[k].path[-1].startswith("h1.")), first)
    return "\n".join(b.text for k, b in enumerate(blocks) if b.path in content or title <= k < first and b.path in plain)


def _without_header(path: tuple[str, ...]) -> tuple[str, ...]:
    """The element around a block, or around the header that the block stands in."""
    path = path[:-1]
    while path and path[-1].startswith(("header.", "hgroup.")):
        path = path[:-1]
    return path


def _smooth(ratios: np.ndarray) -> np.ndarray:
    """Each path's ratio with a quarter of either neighbour's share."""
    padded = np.pad(ratios, 1, mode="edge")
    return (padded[:-2] + 2 * padded[1:-1] + padded[2:]) / 4


def extracted(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html, any others)."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py()) for h in batch.column("html")]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    types = [pages.schema[c].dataType.simpleString() for c in ("page_id", "url")]
    source = pages.select("page_id", "url", F.col("html").cast("string").alias("html"))
    return source.mapInArrow(extract, f"page_id {types[0]}, url {types[1]}, text string, n_chars long")
