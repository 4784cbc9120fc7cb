"""Extract the main text of web pages with the help of the other pages of their host.

Pages of a host share a template. Every page scores its containers by the text they hold; a
container is named by its path of tags and classes, without digits. The paths with the highest
sum of scores on a host win, and each page is read again below the winning path of its host. A
page without that path is read below its own best one.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetfold.session import Scratch
from sheetfold.sources.tables import read_table

UNSEEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|title|noscript|template|textarea|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|$)", re.S | re.I)
# The bounds keep tags that are never closed from costing more than their own length.
TAG = re.compile(r"""<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:[^<>"']++|"[^"]*"|'[^']*'){0,1000}+)>|<[!?][^>]*>""")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
CLASS = re.compile(r"""\bclass\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
HIDDEN = re.compile(r"""\shidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)

CONTAINERS = set("html head body main article section div aside nav header footer form table td th dialog menu details select button fieldset".split())
BLOCKS = CONTAINERS | set("p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd pre blockquote tr caption figure figcaption hr address legend".split()) - {"td", "th"}
APART = set("head nav footer aside dialog menu select button".split())
# Words in a class, id or role that mark what isn't part of the article.
ASIDE_WORDS = set("""ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice pagination popup promo
    promotion recommended related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe
    subscription toolbar widget""".split())
# Those of them that mark what readers wrote, however much of it there is.
READER_WORDS = set("comment comments disqus replies reply respond".split())
# Words that turn a name into a remark on the page, as in "with-sidebar" or "share-enabled".
REMARKS = set("disabled enabled has have hide no off on show with without".split())
# Elements that end where the next block begins, even without a closing tag.
CLOSED_BY_NEXT = set("p h1 h2 h3 h4 h5 h6 li dt dd".split())
DEEPEST = 64  # containers further down go by the path of this one
# Tags and class words that speak for a container, and how much.
WEIGHTS = {"article": 4.0, "main": 3.0}
CONTENT_WORDS = {"article", "content", "entry", "post", "story", "text"}

Block = tuple[str, int, str, bool]  # text, characters in links, path of its container, whether it is apart


class Container:
    """An open element: its path, whether it is surely apart from the article, and the doubtful ones around it."""

    __slots__ = ("apart", "depth", "doubts", "held", "leads", "main", "path", "tag")

    def __init__(self, tag: str, path: str, apart: bool, doubts: tuple[Container, ...], depth: int) -> None:
        self.tag, self.path, self.apart, self.doubts, self.depth = tag, path, apart, doubts, depth
        self.held, self.leads, self.main = 0, tag == "form", False


def read_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, with the path of the container that each is in.

    Forms and elements with names like "promo" are apart from the article, unless the article lies in them:
    a ``main`` element does, or more than half of the text with a main heading.
    """
    page, blocks = UNSEEN.sub(" ", page), []
    stack = [Container("", "", False, (), 0)]
    opened: Counter = Counter()
    parts: list[str] = []
    linked, in_link, at, whole = 0, False, 0, 0

    def close_block() -> None:
        nonlocal linked, whole
        if parts and (text := " ".join(html.unescape("".join(parts)).split())):
            top, linked = stack[-1], min(linked, len(text))
            blocks.append((text, linked, top))
            if not top.apart:
                whole += len(text) - linked
                for x in top.doubts:
                    x.held += len(text) - linked
        parts.clear()
        linked = 0

    def close(name: str) -> None:
        if opened[name]:
            while (last := stack.pop().tag) != name:
                opened[last] -= 1
            opened[name] -= 1

    for tag in TAG.finditer(page):
        if tag.start() > at:
            parts.append(page[at:tag.start()])
            linked += in_link * (tag.start() - at)
        at = tag.end()
        name = (tag[2] or "").lower()
        if name in BLOCKS:
            close_block()
        elif name in ("br", "td", "th"):
            parts.append(" ")
        elif name == "a":
            in_link = not tag[1]
        if tag[1]:
            close(name)
            continue
        if name in BLOCKS and stack[-1].tag in CLOSED_BY_NEXT and (stack[-1].tag != "li" or name == "li"):
            close(stack[-1].tag)
        if name in ("main", "article", "h1"):
            for x in stack[-1].doubts:
                x.leads, x.main = True, x.main or name == "main"
        if name not in CONTAINERS and not (name in BLOCKS and tag[3]):
            continue
        if name == "body":
            while len(stack) > 1 and stack[-1].tag != "html":
                opened[stack.pop().tag] -= 1
        new = describe(name, tag[3], stack[-1], bool(opened["article"] or opened["main"]))
        if name in CONTAINERS or new.apart > stack[-1].apart or len(new.doubts) > len(stack[-1].doubts):
            stack.append(new)
            opened[name] += 1
    parts.append(page[at:])
    close_block()

    def is_apart(x: Container) -> bool:
        return x.apart or any(not (d.main or d.leads and 2 * d.held > whole) for d in x.doubts)

    return [(text, n, x.path, is_apart(x)) for text, n, x in blocks]


def describe(name: str, attributes: str, above: Container, within: bool) -> Container:
    """A new element, judged by its tag and names; ``within`` says that it lies in the article's own element."""
    path = above.path
    if name in CONTAINERS and above.depth < DEEPEST:
        classes = CLASS.search(attributes)
        names = sorted(classes[1].strip("\"'").lower().split()) if classes else []
        path += f">{name}" + "".join("." + re.sub(r"[\d.>]+", "", c) for c in names[:3])
    words: set[str] = set()
    for listed in NAMES.findall(attributes):
        for one in listed.strip("\"'").lower().split():
            said = set(re.split(r"[^a-z]+", one))
            if not said & REMARKS:
                words |= said
    apart = doubtful = False
    if name == "header":
        apart = not within
    elif name not in ("html", "body", "main"):
        apart = name in APART or bool(words & READER_WORDS) or bool(HIDDEN.search(attributes))
        doubtful = name == "form" or bool(words & ASIDE_WORDS) or "header" in words and not within
    new = Container(name, path, above.apart or apart, above.doubts, above.depth + 1)
    if doubtful and not new.apart:
        if len(above.doubts) < DEEPEST:
            new.doubts = (*above.doubts, new)
        else:
            new.apart = True
    return new


def score_paths(blocks: list[Block]) -> dict[str, float]:
    """How much of a page's unlinked text each container path holds, by its kind and depth."""
    held: dict[str, int] = defaultdict(int)
    for text, linked, path, apart in blocks:
        if not apart:
            held[path] += len(text) - linked
    sums: dict[str, int] = defaultdict(int)
    for path, n in held.items():
        while path:
            sums[path] += n
            path = path.rpartition(">")[0]
    whole, scores = max(sums.values(), default=0), {}
    for path, n in sums.items():
        last = path.rpartition(">")[2]
        tag, *classes = last.split(".")
        kind = WEIGHTS.get(tag, 2.0 if CONTENT_WORDS & set(re.split(r"[^a-z]+", " ".join(classes))) else 1.0)
        if n:
            scores[path] = n / whole * kind * (1 + 0.05 * path.count(">"))
    return scores


def inside(path: str, top: str) -> bool:
    return path == top or path.startswith(top + ">")


def main_text(page: str | None, path: str | None) -> str:
    """Blocks below ``path``, or below the page's own best container if it has none there."""
    blocks = read_blocks(page or "")
    if not path or not any(inside(b[2], path) for b in blocks):
        scores = score_paths(blocks)
        path = max(scores, key=lambda p: (scores[p], p), default="")
    return "\n\n".join(text for text, _, p, apart in blocks if not apart and (not path or inside(p, path)))


def extract_texts(pages: DataFrame) -> DataFrame:
    """page_id, url and main text of each page; needs ``page_id, url, html``.

    A null or empty page has an empty text; one without any tags is all text. Pages with a null url count as one
    host. Character references are decoded, white space within a block is one space, and
    blocks are parted by an empty line. Repeated pages each get their row.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes: dict[tuple[str, str], float] = defaultdict(float)
            for name, page in zip(batch.column(0).to_pylist(), batch.column(1)):
                for path, score in score_paths(read_blocks(page.as_py() or "")).items():
                    votes[name, path] += score
            yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in votes], pa.string()), pa.array([k[1] for k in votes], pa.string()),
                                              pa.array(list(votes.values()), pa.float64())], ["host", "path", "score"])

    votes = pages.select("host", "html").mapInArrow(vote, "host string, path string, score double").groupBy("host", "path").agg(
        F.round(F.sum("score"), 6).alias("score"))
    winners = Scratch(pages.sparkSession, "page_text").store(
        votes.groupBy("host").agg(F.max(F.struct("score", "path")).alias("best")).select("host", "best.path"), "paths")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), path) for page, path in zip(batch.column(2), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.join(winners, "host", "left").select("page_id", "url", "html", "path").mapInArrow(
        read, f"page_id {kind}, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text and its length in characters for all ``pages``."""
    return extract_texts(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
