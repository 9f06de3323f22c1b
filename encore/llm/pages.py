"""Main text of web pages: markup says what is article, a suffix order per host the rest.

Elements made for something other than the article (menus, footers, adverts, forms, ...) go. Every
place of a text stands for the suffix that begins there. Suffixes of a host that begin with the same
words meet, on whatever pages they are. On pages that don't mark their article, a run of words that
several pages share is boilerplate, and what such runs cover goes, while the runs of a single page
stay. Articles may share quotes and leads with other pages, so a marked article only loses the runs
that pages show beside their article, too, and that most articles of the host hold: a notice or a
menu that the site's template puts into every article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import words as w
from encore.llm.tables import new_name, read, stored, text_id, text_udf

#: Fewest words of a shared run, and fewest pages that share it.
RUN_WORDS = 8
RUN_PAGES = 3
#: Fewest different articles that hold a run of the site's template.
TEMPLATE_ARTICLES = 10
#: Size of the filter for runs that are shown beside articles: 8 MB.
SLOTS = 1 << 26

_RAW = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|iframe|svg|title)\b[^>]*>.*?(?:</\1\s*>|\Z)", re.I | re.S
)
#: Of these nothing is shown, not even a gap.
_UNSEEN = frozenset([None, "script", "style", "noscript", "template"])
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""")
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_MAIN = frozenset(["article", "main"])
_OTHER = frozenset("aside button dialog footer form head header menu nav select".split())
_LISTS = frozenset(["ul", "ol", "menu"])
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Whole names of a class, id or role that mean something beside the article, such as "site-footer".
_OTHER_NAME = re.compile(
    r"(?:(?:site|page|global|top|bottom|left|right|blog|user|social|cookie|email|post|google)[-_]?)?"
    r"(?:ads?|adverts?|advertisements?|sponsored|sponsors?|promos?|banner|sidebar|comments?|replies|respond|cookies?|consent"
    r"|notice|menu|nav|navbar|navigation|breadcrumbs?|footer|header|share|sharing|social|related|newsletter|subscribe|popup"
    r"|modal|widget|complementary|contentinfo|search)"
    r"(?:[-_](?:area|banner|bar|block|body|box|buttons?|container|content|form|items?|links?|list|menu|notice|posts?|section"
    r"|slot|text|unit|widget|wrapper|[0-9]+))*",
    re.I,
)
_MAIN_NAMES = re.compile(r"""\b(?:role\s*=\s*["']?main\b|itemprop\s*=\s*["']?articleBody\b)""", re.I)
#: Finds pages that mark their article.
MARKS_ARTICLE = r"""(?i)<(article|main)\b|<[^<>]*\b(role\s*=\s*["']?main|itemprop\s*=\s*["']?articleBody)\b"""


def _is_other(attributes: str) -> bool:
    names = (name for found in _NAMES.finditer(attributes) for name in "".join(filter(None, found.groups())).split())
    return any(_OTHER_NAME.fullmatch(name) for name in names)


def text_blocks(html: str | None) -> list[str]:
    """Blocks of text of the article, or of all that isn't made for something beside it where
    the page has no article. White space in a block is one blank."""
    return _parts(html)[0]


def text_beside(html: str | None) -> str:
    """What a page shows beside the blocks of text_blocks, with one blank between words."""
    return " ".join(_parts(html)[1])


def _parts(html: str | None) -> tuple[list[str], list[str]]:
    main: list[str] = []
    rest: list[str] = []
    block: list[str] = []
    beside: list[str] = []
    skipped, depth = "", 0  # element that is left out, and how many of its name (or lists in it) are open
    mains: list[str] = []
    marked = False

    def end_block() -> None:
        if block and (words := unescape("".join(block)).split()):
            (main if mains else rest).append(" ".join(words))
        block.clear()

    html = _RAW.sub(lambda m: "" if (m[1] and m[1].lower()) in _UNSEEN else " ", html or "")
    at = 0
    for tag in _TAG.finditer(html):
        if tag.start() > at:
            (beside if skipped else block).append(html[at : tag.start()])
        at = tag.end()
        if tag[2] is None:
            continue
        name, closes = tag[2].lower(), tag[1] == "/"
        if name not in _INLINE:
            beside.append(" ")
        if skipped and not closes and (
            name == "main" or (name == "article" and skipped == "form") or _MAIN_NAMES.search(tag[3])
        ):
            skipped = ""  # what holds the article isn't beside it
        if skipped == "li":  # ends with the next item, or with its list
            if name in _LISTS:
                depth += -1 if closes else 1
            if depth > 0 or (name != "li" and depth == 0):
                continue
            skipped = ""
            if closes and name == "li":
                continue
        elif skipped == "p":  # ends with the next block
            if name in _INLINE or name == "br":
                continue
            skipped = ""
            if closes and name == "p":
                continue
        elif skipped:
            if name == skipped:
                depth += -1 if closes else 1
            if not depth:
                skipped = ""
            continue
        if name == "br":
            block.append(" ")
        elif name not in _INLINE:
            end_block()
        if closes:
            if mains and name == mains[-1]:
                mains.pop()
        elif name not in _VOID:
            if name in _OTHER or (tag[3] and name not in ("html", "body") and _is_other(tag[3])):
                skipped, depth = name, int(name != "li")
            elif name in _MAIN or (tag[3] and _MAIN_NAMES.search(tag[3])):
                mains.append(name)
                marked = True
            elif mains and name == mains[-1]:
                mains.append(name)
    (beside if skipped else block).append(html[at:])
    if not skipped:
        end_block()
    others = unescape("".join(beside)).split()
    return (main, others + rest) if marked else (rest, others)


def suffixes(texts: list[str]) -> list[np.ndarray]:
    """For each place of each text from which RUN_WORDS words follow, a code of these words."""
    out = []
    for part in w.chunks(texts):
        found = w.split(part, w.SPACED, fold=False)
        at = w.inner_windows(found, RUN_WORDS)
        codes = w.window_codes(found.codes, RUN_WORDS)[at].view(np.int64)
        out += np.split(codes, np.searchsorted(at, found.first[1:-1]))
    return out


def without_runs(text: str, shared: np.ndarray) -> str:
    """A text without the words that its shared suffixes begin with."""
    words = text.split(" ")
    starts = np.flatnonzero(np.isin(suffixes([text])[0], shared))
    edges = np.zeros(len(words) + 1, np.int64)
    edges[starts] += 1
    np.add.at(edges, starts + RUN_WORDS, -1)
    return " ".join(x for x, covered in zip(words, np.cumsum(edges)[:-1] > 0, strict=True) if not covered)


def _host(url: str) -> Column:
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][^:/?#]*:/*([^/?#]*)", 1), F.lit("")))


def _runs_beside(pages: DataFrame, html: str, url: str) -> DataFrame:
    """host and code of the runs that several pages of a host show beside their article."""

    @text_udf("array<long>")
    def places(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([np.unique(c) for c in suffixes([text_beside(x) for x in batch])], dtype=object)

    begins = pages.select(_host(url).alias("host"), F.explode(places(html)).alias("code"))
    return stored(begins.groupBy("host", "code").count().filter(F.col("count") >= RUN_PAGES).select("host", "code"))


def _filter(runs: DataFrame) -> np.ndarray:
    """Bits of the slots that codes of the runs have; its size doesn't depend on their number."""
    slot = F.col("code").bitwiseAND(F.lit(SLOTS - 1))
    parts = runs.groupBy(F.shiftright(slot, 15).alias("part")).agg(
        F.bitmap_construct_agg(slot.bitwiseAND(F.lit((1 << 15) - 1))).alias("bits")
    )
    bits = np.zeros((SLOTS >> 15, 1 << 12), np.uint8)
    for part in parts.toLocalIterator():
        bits[part["part"]] = np.frombuffer(part["bits"], np.uint8)
    return bits.ravel()


def _template_runs(articles: DataFrame, url: str, beside: DataFrame) -> DataFrame:
    """For each host the runs of its template that its articles hold. Each is in most articles, so
    they are at most twice as many as the places of a middling article.

    Articles that begin alike, apart from runs shown beside articles, are versions of one article.
    """
    bits = articles.sparkSession.sparkContext.broadcast(_filter(beside))

    @text_udf("struct<opening:long,codes:array<long>>")
    def places(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for codes in suffixes(texts.tolist()):
                slots = codes & (SLOTS - 1)
                seen = (bits.value[slots >> 3] >> (slots & 7) & 1).astype(bool)
                own = codes[~seen]
                rows.append((int(own[0]) if len(own) else None, np.unique(codes[seen])))
            yield pd.DataFrame({"opening": pd.array([r[0] for r in rows], "Int64"), "codes": [r[1] for r in rows]})

    found = stored(articles.select(_host(url).alias("host"), places("text").alias("at")).select("host", "at.*"))
    holders = F.count_distinct("opening")
    held = found.select("host", "opening", F.explode("codes").alias("code")).join(beside, ["host", "code"])
    return stored(
        held.groupBy("host", "code")
        .agg(holders.alias("holders"))
        .filter(F.col("holders") >= TEMPLATE_ARTICLES)
        .join(found.groupBy("host").agg(holders.alias("articles")), "host")
        .filter(2 * F.col("holders") > F.col("articles"))
        .groupBy("host")
        .agg(F.collect_list("code").alias("runs"))
    )


def _without_template(articles: DataFrame, url: str, runs: DataFrame) -> DataFrame:
    """articles, which have a text, without runs of the template; an article of nothing else stays."""

    @text_udf("string")
    def own_words(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, shared in batches:
            yield pd.Series(
                [t if s is None else without_runs(t, s) or t for t, s in zip(texts, shared, strict=True)], dtype=object
            )

    host, codes = new_name(articles, "_host"), new_name(articles, "_runs")
    found = articles.withColumn(host, _host(url)).join(runs.toDF(host, codes), host, "left")
    return found.withColumn("text", own_words("text", codes)).select(*articles.columns)


def _without_shared_runs(pages: DataFrame, url: str) -> DataFrame:
    """pages, which have a text, without the runs of words that pages of other text share on a host."""

    @text_udf("array<long>")
    def places(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([np.unique(c) for c in suffixes(texts.tolist())], dtype=object)

    @text_udf("string")
    def unique(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, shared in batches:
            yield pd.Series([t if s is None else without_runs(t, s) for t, s in zip(texts, shared, strict=True)], dtype=object)

    host, content, runs = (new_name(pages, c) for c in ("_host", "_content", "_runs"))
    own = stored(pages.withColumns({host: _host(url), content: text_id("text")}))
    texts = own.groupBy(host, content).agg(F.first("text").alias("text"))  # copies of a page count once
    begins = stored(texts.select(host, content, F.explode(places("text")).alias("code")))
    shared = begins.groupBy(host, "code").count().filter(F.col("count") >= RUN_PAGES).select(host, "code")
    found = stored(begins.join(shared, [host, "code"]).groupBy(host, content).agg(F.collect_list("code").alias(runs)))
    return own.join(found, [host, content], "left").withColumn("text", unique("text", runs)).select(*pages.columns)


def extract_text(pages: DataFrame, html: str = "html", url: str = "url") -> DataFrame:
    """pages with text, the main text, and n_chars, its code points.

    Character references are decoded; blocks follow each other after one blank. A null or empty
    page has an empty text. Pages are compared within their host by the runs of words on them, so a
    host that holds most pages is spread over tasks; null urls count as one host, and copies of a
    page as one page. Of pages with a marked article, only runs that may be shown beside an article
    are shuffled. Columns of pages named text and n_chars are replaced.
    """

    @text_udf("string")
    def article(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([" ".join(text_blocks(x)) for x in batch], dtype=object)

    own = pages.drop("text", "n_chars")
    marks = F.coalesce(F.col(html).rlike(MARKS_ARTICLE), F.lit(True))
    marked, others = (own.filter(x).withColumn("text", article(F.col(html))) for x in (marks, ~marks))
    template = _template_runs(marked, url, _runs_beside(own, html, url))
    found = _without_template(marked, url, template).unionByName(_without_shared_runs(others, url))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", "n_chars")
