"""Main text of web pages by templates deduced from pages of the same host.

Text that stands equally often in its element on nearly every page of a host, and in the same
order, comes from the host's template.  Elements with nothing else in them, such as a menu,
belong to the template; the others are its slots, and their text is returned whole, with the
sentences that all pages share.  Adverts, comments and other surroundings are also known by the
names of their elements, as is the article, which is never taken apart.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfeatures.llm.files import new_folder, stored
from eventfeatures.llm.url_filter import with_parts

PAGES = 200
#: Different pages that must agree before anything counts as a host's template.
SUPPORT = 3
#: Share of the pages with an element that must hold a token equally often.
MOST = 0.9

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']+|\"[^\"]*\"|'[^']*')*+)>|<[/!?a-zA-Z][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.IGNORECASE)

#: Numbers in names differ from page to page, as in id="post-17".
NUMBER = re.compile(r"\d+")

#: Elements inside a block of text; every other tag ends the block.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp "
             "small span strong sub sup time tt u var wbr".split())
#: Elements whose place in a page is part of its template.
CONTAINERS = set("html head body nav header footer aside main article section div ul ol dl table "
                 "form figure dialog menu fieldset".split())
#: Elements that never hold the page's own text.
SURROUNDINGS = set("head title nav footer aside form menu dialog button select option".split())
#: Elements without content, and those that may end without a closing tag where the next begins.
VOID = set("area base br col embed hr img input link meta source track wbr".split())
UNCLOSED = set("p li dt dd tr td th option".split())
#: Words in class names and ids of elements beside the text; the second list only tells of containers.
WORDS = (r"ad|ads|advert\w*|sponsor\w*|promo\w*|nav\w*|menu\w*|cookie\w*|consent|notice\w*|newsletter|subscribe|"
         r"comment\w*|reply|replies|disqus|share\w*|sharing|social|related|recommended|breadcrumb\w*|pagination|pager")
MORE = r"banner|header|masthead|footer|sidebar\w*|side|aside|widget\w*|popup|modal|respond|login|signup|search"
BESIDE = re.compile(rf"(?:^|[\s_-])(?:{WORDS}|{MORE})(?:$|[\s_-])", re.IGNORECASE)
HIDDEN = re.compile(rf"(?:^|[\s_-])(?:{WORDS})(?:$|[\s_-])", re.IGNORECASE)


def _names(attributes: str) -> str:
    return " ".join("".join(x) for x in NAMES.findall(attributes))


def slots(html: str) -> tuple[list[tuple[str, ...]], list[tuple[tuple[str, ...], str]]]:
    """The template tokens of a page and its text blocks, each with the containers around it.

    Unclosed elements end with the container around them.  References are decoded, white
    space within a block becomes one space, and empty blocks are left out, as are elements
    inside a container whose names tell of adverts, comments and the like.
    """
    tokens, blocks, stack, text, at = [], [], [], [], 0
    hidden, depth = "", 0

    def end_block():
        if words := " ".join(unescape("".join(text)).split()):
            blocks.append((tuple(stack), words))
        text.clear()

    for m in TOKEN.finditer(html):
        if not hidden:
            text.append(html[at:m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if hidden:
            around = m[2] and name != hidden and any(c.partition(" ")[0] == name for c in stack)
            following = not m[2] and (name == hidden in UNCLOSED or hidden == "p" and name not in INLINE)
            if not around and not following:
                depth += (name == hidden) * (-1 if m[2] else 1)
                hidden = hidden if depth else ""
                continue
            hidden = ""
        if m[4] and not m[2] and name not in CONTAINERS and name not in VOID and not m[4].endswith("/") \
                and HIDDEN.search(_names(m[4])):
            if name not in INLINE:
                end_block()
            hidden, depth = name, 1
            continue
        if name in INLINE:
            if name == "br":
                text.append(" ")
            continue
        if not name:
            continue
        end_block()
        if name not in CONTAINERS and name not in SURROUNDINGS:
            continue
        if m[2]:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k].partition(" ")[0] == name:
                    tokens.append((*stack[:k + 1], "/"))
                    del stack[k:]
                    break
        elif not m[4].endswith("/"):
            stack.append(f"{name} {NUMBER.sub('0', _names(m[4]))}".rstrip())
            tokens.append(tuple(stack))
    if not hidden:
        text.append(html[at:])
    end_block()
    return tokens, blocks


def template(pages: list[list[tuple[str, ...]]], least: int = 1,
             elements: list[Counter] | None = None) -> set[tuple[str, ...]]:
    """Tokens of the pages' template.  A token is the path of an element and what stands in it.

    Tokens of one element belong to the template if they stand equally often in it on nearly all
    pages that have the element (``elements`` counts them by page), on ``least`` pages or more,
    and in one order on most pages.  Without ``elements`` the pages that have a token count.
    """
    seen = Counter(token for tokens in pages for token in set(tokens))
    having = Counter(path for page in elements or () for path in page)
    enough = {t for t, n in seen.items() if n >= max(least, MOST * having[t[:-1]])}
    vectors: dict[tuple, Counter] = defaultdict(Counter)
    for i, tokens in enumerate(pages):
        for token, n in Counter(t for t in tokens if t in enough).items():
            vectors[token][n / (elements[i][token[:-1]] if elements else 1)] += 1
    even = {t for t, v in vectors.items()
            if max(v.values()) >= max(least, MOST * (having[t[:-1]] if elements else 1))}
    orders = defaultdict(Counter)
    for tokens in pages:
        own = defaultdict(dict)
        for token in tokens:
            if token in even:
                own[token[:-1]][token] = None
        for path, members in own.items():
            orders[path][tuple(members)] += 1
    found = set()
    for path, counts in orders.items():
        rank = {t: k for k, t in enumerate(counts.most_common(1)[0][0])}
        places = {order: [rank[t] for t in order if t in rank] for order in counts}
        if 2 * sum(n for order, n in counts.items() if places[order] == sorted(places[order])) > counts.total():
            found |= {t for order in counts for t in order}
    return found


def _beside(container: str) -> bool:
    name, _, names = container.partition(" ")
    return name in SURROUNDINGS or name not in ("html", "body", "main", "article") and bool(BESIDE.search(names))


def _part(path: tuple[str, ...]) -> tuple[str, ...]:
    """The outermost article around a block, or else main element, or else its own container."""
    names = [c.partition(" ")[0] for c in path]
    for name in ("article", "main"):
        if name in names:
            return path[:names.index(name) + 1]
    return path


def own_parts(pages: list[tuple[Counter, list[tuple]]]) -> set[tuple[str, ...]]:
    """The parts of a host's pages that hold more than its template does.

    ``pages`` are the elements and blocks of different pages.  A part counts if more than a few of
    the pages that have it show text there that the template does not explain.
    """
    known = template([[(*p, text) for p, text in blocks] for _, blocks in pages], SUPPORT, [e for e, _ in pages])
    having = Counter(part for _, blocks in pages for part in {_part(p) for p, _ in blocks})
    own = Counter(part for _, blocks in pages for part in {_part(p) for p, text in blocks if (*p, text) not in known})
    return {part for part, n in own.items() if n > (1 - MOST) * having[part]}


def _inside(part: tuple[str, ...], parts: set[tuple[str, ...]]) -> bool:
    """Whether ``part`` is one of ``parts`` or lies in one other than the page's body."""
    return part in parts or any(part[:k] in parts for k in range(1, len(part))
                                if part[k - 1].partition(" ")[0] not in ("html", "body"))


def main_texts(pages: list[str | None]) -> list[str]:
    """The main text of each page of one host: blocks in page order, joined by blank lines.

    An article is returned whole if the template has room for it, or if it is longer than all
    other text of the page, so that equal articles stay too.
    """
    read = []
    for page in pages:
        tokens, blocks = slots(page or "")
        read.append((Counter([(), *tokens]), [b for b in blocks if not any(map(_beside, b[0]))]))
    # Copies of one text say nothing about the template around it.
    parts = own_parts(list({tuple(blocks): (elements, blocks) for elements, blocks in read if blocks}.values()))
    size = lambda blocks: sum(len(text) for _, text in blocks)
    out = []
    for _, blocks in read:
        kept = [b for b in blocks if _inside(_part(b[0]), parts)]
        chosen = [b for b in kept if not any(c.startswith("header") for c in b[0])]
        for name in ("main", "article"):
            within = lambda rows: [b for b in rows if any(c.partition(" ")[0] == name for c in b[0])]
            if inside := within(kept) or within(blocks):
                if within(kept) or size(inside) >= size(chosen):
                    chosen = inside
        out.append("\n\n".join(text for _, text in chosen))
    return out


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for each row of ``pages(page_id, url, html)``.

    Pages of a host are taken together; a host with more than 200 pages is split into blocks of
    about 200 over many tasks.  Null html gives an empty text, and urls without a host form a
    group.  Repeated pages and ids each get their row; other columns are ignored.
    """
    spark = pages.sparkSession
    hosts = with_parts(pages.select("url")).groupBy("host").agg(F.count(F.lit(1)).alias("n"))
    # Stored, so that Spark knows the list's size and broadcasts it only if it is small.
    large = stored(hosts.where(F.col("n") > PAGES).select(
        F.col("host").alias("large"), F.expr(f"1 + (n - 1) div {PAGES}").alias("parts")),
        f"{new_folder(spark, 'page-texts')}/hosts")
    rows = with_parts(pages.select("page_id", "url", "html")).drop("path")
    rows = rows.join(large, F.col("host") == F.col("large"), "left").withColumn(
        "part", F.pmod(F.xxhash64("page_id", "url"), F.coalesce("parts", F.lit(1)))).drop("large", "parts")

    def read(table: pa.Table) -> pa.Table:
        texts = main_texts(table["html"].to_pylist())
        return table.select(["page_id", "url"]).append_column("text", pa.array(texts, pa.string())).append_column(
            "n_chars", pa.array(map(len, texts), pa.int64()))

    kind = pages.schema["page_id"].dataType.simpleString()
    return rows.groupBy("host", "part").applyInArrow(
        read, f"page_id {kind}, url string, text string, n_chars long")
