"""Main text of web pages, found by a consensus of the pages of a host.

Every page proposes the container that holds most of its text, as a path of tags and classes with numbers left out.
The pages of a host vote, and the winning path is what all of them are extracted with, so a page that would be
misjudged on its own (a short article under a long notice) follows its siblings. Headlines and leads often stand
outside the container of most text, so the proposal is widened to the article around it.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.llm.tables import unused, written
from forkline.llm.url_filter import url_host
from forkline.sources.tables import read_table

TOKEN = re.compile(
    r"""<!--.*?(?:-->|$) | <(script|style|noscript|template|svg|iframe|textarea|select|title)\b[^>]*>.*?(?:</\1\s*>|$)
      | <(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)> | <[!?][^>]*>""",
    re.S | re.I | re.X,
)
LABEL = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
CONTAINERS = frozenset("article body div html main section table tbody td tr".split())
#: Elements that never hold article text.
BOILERPLATE_TAGS = frozenset("aside button dialog footer head header menu nav".split())
#: Words of a class, id or role that mark boilerplate, as a form does, unless the element holds most of the article.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer header masthead menu modal nav navbar navigation newsletter notice overlay popup promo related "
    "replies respond share sharing sidebar social sponsor sponsored subscribe widget".split()
)
#: Those of them that mark what may be longer than the article: what readers wrote, notices and adverts.
READER_WORDS = frozenset("comment comments disqus replies respond".split())
LONG_WORDS = READER_WORDS | frozenset(
    "ad ads advert adverts advertisement banner consent cookie cookies modal newsletter notice overlay popup promo subscribe".split()
)
#: Elements that an article begins with.
BEGINNINGS = frozenset("article h1 main".split())
#: Share of a page's text that an element marked by such a word must hold to be taken for a wrapper of the page.
WRAPPER_SHARE = 0.9
#: Hosts with more than one in so many of all pages are dealt to several tasks.
HOST_SHARE = 1000
#: Share of a page's text that its container must hold.
MIN_SHARE = 0.7


def _opened(tag: str, attributes: str) -> tuple[str, str]:
    """An element's step in a path, and its mark: "shut", "long", "marked", "begins" or none."""
    labels = [(name.lower(), a or b or c) for name, a, b, c in LABEL.findall(attributes)] if "=" in attributes else []
    words = {w for _, value in labels for w in re.split(r"[^a-z]+", value.lower())}
    classes = sorted({re.sub(r"\d+", "", c) for name, value in labels if name == "class" for c in value.split()})
    mark = ""
    if tag in BOILERPLATE_TAGS:
        mark = "shut"
    elif tag in BEGINNINGS and words.isdisjoint(READER_WORDS):
        mark = "begins"
    elif tag not in ("body", "html", *BEGINNINGS):
        if not words.isdisjoint(LONG_WORDS):
            mark = "long"
        elif tag == "form" or not words.isdisjoint(BOILERPLATE_WORDS):
            mark = "marked"
    return ".".join([tag, *filter(None, classes)]), mark


def _unwrapped(blocks: list[tuple], marks: list[str]) -> list[tuple[tuple[str, ...], str, int]]:
    """The blocks outside marked elements, where those that hold most of the article's text do not count as marked.

    The last item of a block has the numbers of the marked elements around it. What is in an ``article`` or ``main``
    is the article, else the whole page; links count against a block, and comments, notices and adverts only for their
    own elements. Those wrap the article only if it begins inside them.
    """
    if any(b[3] for b in blocks):
        weights = [max(0, len(text) - 2 * linked) for _, text, linked, _ in blocks]
        inside = [w * any(s.split(".")[0] in ("article", "main") for s in b[0]) for w, b in zip(weights, blocks, strict=True)]
        weights = inside if any(inside) else weights
        held, own, written = [0] * len(marks), [0] * len(marks), 0
        for (*_, around), weight in zip(blocks, weights, strict=True):
            apart = any(marks[k] in ("long", "wraps") for k in around)
            written += 0 if apart else weight
            for k in around:
                held[k] += weight
                own[k] += 0 if apart else weight
        total = sum(weights)
        wrappers = {k for k, m in enumerate(marks) if m == "wraps" and held[k] > WRAPPER_SHARE * total}
        if wrappers:
            return _unwrapped([(*b[:3], tuple(k for k in b[3] if k not in wrappers)) for b in blocks], marks)
        wrappers = {k for k, m in enumerate(marks) if m == "marked" and 2 * own[k] > written}
        blocks = [b for b in blocks if wrappers.issuperset(b[3])]
    return [b[:3] for b in blocks]


def _headline_place(stack: list[tuple]) -> tuple[int, ...] | None:
    """The marked elements around a headline that stands in the header of an article; None for other headers."""
    shut = next(k for k, (*_, around) in enumerate(stack) if around is None)
    in_article = any(tag in ("article", "main") for tag, *_ in stack[:shut])
    return stack[shut - 1][2] if in_article and stack[shut][0] == "header" else None


def text_blocks(page: str) -> list[tuple[tuple[str, ...], str, int]]:
    """Blocks of a page outside boilerplate: path of open containers, text, and characters of it inside links.

    Character references are decoded and white space becomes single spaces. Unclosed and misnested tags are
    treated as browsers do in the common cases: a new block ends an open paragraph, a stray end tag is ignored.
    """
    blocks, stack, text, linked = [], [], [], 0
    marks: list[str] = []
    at = 0

    def flush() -> None:
        nonlocal linked
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            path = tuple(step for tag, step, _ in stack if tag in CONTAINERS)
            blocks.append((path, joined, min(linked, len(joined)), stack[-1][2] if stack else ()))
        text.clear()
        linked = 0

    def add(piece: str) -> None:
        nonlocal linked
        if piece and not (stack and stack[-1][2] is None):
            text.append(piece)
            if any(tag == "a" for tag, _, _ in stack):
                linked += len(piece)

    for token in TOKEN.finditer(page):
        add(page[at : token.start()])
        at = token.end()
        closing, tag = token[2], (token[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            flush()
        elif tag == "br":
            add(" ")
        if closing:
            depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag), None)
            if depth is not None:
                del stack[depth:]
        elif tag not in VOID and not token[4].endswith("/"):
            if tag not in INLINE:
                for k in range(len(stack) - 1, -1, -1):
                    if stack[k][0] == "p" or stack[k][0] == tag == "li":
                        del stack[k:]
                        break
                    if stack[k][0] not in INLINE:
                        break
            step, mark = _opened(tag, token[4])
            around = stack[-1][2] if stack else ()
            if mark == "begins":
                if tag == "h1" and around is None:
                    around = _headline_place(stack)
                for k in around or ():
                    marks[k] = "wraps" if marks[k] == "long" else marks[k]
                mark = ""
            # A marked inline element is part of a block, so it is judged at once.
            if mark == "shut" or (mark and tag in INLINE):
                around = None
            elif mark and around is not None:
                around = (*around, len(marks))
                marks.append(mark)
            stack.append((tag, step, around))
    add(page[at:])
    flush()
    return _unwrapped(blocks, marks)


def best_container(blocks: list[tuple[tuple[str, ...], str, int]]) -> tuple[str, ...]:
    """The deepest path that holds most of the text; links count against it."""
    held: dict[tuple[str, ...], int] = defaultdict(int)
    for path, text, linked in blocks:
        for k in range(len(path) + 1):
            held[path[:k]] += max(0, len(text) - 2 * linked)
    return max((p for p in held if held[p] >= MIN_SHARE * held[()]), key=lambda p: (len(p), held[p], p), default=())


def _mostly_links(text: str, linked: int) -> bool:
    return 2 * linked > len(text)


def article_container(blocks: list[tuple[tuple[str, ...], str, int]]) -> tuple[str, ...]:
    """The best container, widened to the whole article around it.

    That is the outermost ``article`` or ``main``. Without one it is the outermost container below the body that adds
    no block of links.
    """
    path = best_container(blocks)
    for k, step in enumerate(path):
        if step.split(".")[0] in ("article", "main"):
            return path[: k + 1]
    while len(path) > 1 and path[-2].split(".")[0] not in ("html", "body"):
        wider = path[:-1]
        if any(own[: len(wider)] == wider and own[: len(path)] != path and _mostly_links(t, n) for own, t, n in blocks):
            break
        path = wider
    return path


def _article(blocks: list[tuple[tuple[str, ...], str, int]], path: tuple[str, ...]) -> list[str]:
    """Texts inside the container, and those that stand directly in one around it; none if the page lacks it."""
    if not any(own[: len(path)] == path for own, _, _ in blocks):
        return []
    return [t for own, t, n in blocks if own[: len(path)] == path or (own == path[: len(own)] and not _mostly_links(t, n))]


def extract_pages(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of ``html``, its blocks joined by an empty line, and ``container``.

    ``container`` is the path that won its host's vote (ties go to the path first in order), or the page's own best
    one where the page lacks the winner. A null page has an empty text; a null ``url`` counts as the host "".
    Columns of these names in the input are replaced.
    """

    @F.pandas_udf("string")
    def propose(page: pd.Series) -> pd.Series:
        return pd.Series([">".join(article_container(text_blocks(p))) if p else None for p in page], dtype=object)

    @F.pandas_udf("container string, text string")
    def extract(page: pd.Series, winner: pd.Series) -> pd.DataFrame:
        rows = []
        for p, won in zip(page, winner, strict=True):
            blocks = text_blocks(p or "")
            path = tuple(filter(None, (won or "").split(">")))
            inside = _article(blocks, path)
            if not inside:
                path = article_container(blocks)
                inside = _article(blocks, path)
            rows.append((">".join(path), "\n\n".join(inside)))
        return pd.DataFrame(rows, columns=["container", "text"])

    own_host, split, salt, winner, result = (unused(pages, c) for c in ("_host", "_split", "_salt", "_winner", "_found"))
    host = F.coalesce(url_host(F.col("url")), F.lit(""))
    votes = pages.select(host.alias(own_host), propose("html").alias("path"))
    votes = written(votes.groupBy(own_host, "path").agg(F.count("*").alias("n")), "page-votes")
    best = F.min_by("path", F.when(F.col("path").isNotNull(), F.struct(-F.col("n"), "path")))
    winners = votes.groupBy(own_host).agg(best.alias(winner))
    # At most ``HOST_SHARE`` hosts are large, and each of their parts is about as small as the largest other host.
    total = votes.agg(F.sum("n")).first()[0] or 0
    parts = votes.groupBy(own_host).agg(F.ceil(F.sum("n") * HOST_SHARE / F.lit(total)).cast("int").alias(split)).where(F.col(split) > 1)
    rows = pages.withColumn(own_host, host).join(F.broadcast(parts), own_host, "left")
    rows = rows.withColumn(salt, F.when(F.col(split).isNotNull(), F.floor(F.rand(7) * F.col(split)).cast("int")).otherwise(0))
    copies = F.explode(F.sequence(F.lit(0), F.coalesce(split, F.lit(1)) - 1))
    winners = winners.join(F.broadcast(parts), own_host, "left").select(own_host, winner, copies.alias(salt))
    found = rows.join(winners, [own_host, salt], "left").withColumn(result, extract("html", winner))
    replaced = {"text", "container"}
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in replaced]
    return found.select(*kept, F.col(f"{result}.text").alias("text"), F.col(f"{result}.container").alias("container"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = extract_pages(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "container")
