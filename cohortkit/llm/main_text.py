"""Main text of web pages, as the contiguous region with the greatest score.

A page becomes a sequence of text blocks and tags. Words score by where they stand, tags cost a
little, and one linear scan finds the stretch with the greatest sum. What a place is worth comes
from labelled pages: those that mark their article show which enclosing tags, classes and ids
hold article words and which hold the rest. Those weights also serve pages without the mark.
Places that never belong to an article (menus, forms, notices, comments) are left out even
where they stand inside the region.
"""

from __future__ import annotations

import html
import math
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.storage import read_corpus

LABELLED_PAGES = 2_000
TAG_COST = 0.1

# Elements whose content is never text of the page. One that closes itself has no content.
_SKIPPED = "script|style|noscript|template|svg|title|iframe|select|textarea|button"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?:{_SKIPPED})(?:\s(?:[^<>\"']|\"[^\"]*\"|'[^']*')*?(?<=[\s\"']))?/>|<({_SKIPPED})(?=[\s/>]).*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>|<[!?/][^>]*>",
    re.S | re.I,
)
_NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Inline elements: they do not begin a new block.
_INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# A head's end tag is optional and what it holds is skipped anyway, so its tags enclose nothing.
_VOID = set("area base col embed head hr link meta param source track".split())
_CLOSED_BY_BLOCK = {"p", "h1", "h2", "h3", "h4", "h5", "h6"}

# Elements and class or id names that hold something other than an article.
_OTHER_TAGS = {"nav", "footer", "aside", "form", "menu", "dialog"}
_OTHER_NAMES = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent disqus footer "
    "menu nav navbar navigation newsletter notice notices popup promo promoted related share sharing sidebar social "
    "sponsor sponsored subscribe toolbar widget".split()
)

# Words that such names are joined with: "related-posts" is one, "no-sidebar" is not.
_PLACE_WORDS = set(
    "area bar block bottom box button buttons container content footer header inner item items left links list main page posts "
    "primary right secondary section site top wrap wrapper".split()
)
_WHOLE_PAGE = {"html", "body", "main"}


def names_other(named: str) -> bool:
    """Whether one of the class, id or role names says that the element holds no article."""
    parts = (set(re.findall(r"[a-z]+", name)) for name in named.split())
    return any(p & _OTHER_NAMES and p <= _OTHER_NAMES | _PLACE_WORDS for p in parts)


class Place:
    """An element of a page, with the names of all elements around it and its own."""

    __slots__ = ("parent", "name", "around", "named_other", "other", "words")

    def __init__(self, parent: Place | None, name: str, named: str):
        self.parent, self.name, self.words = parent, name, 0
        own = {name, *(f".{part}" for part in re.findall(r"[a-z]+", named))} if name else ()
        self.around: frozenset[str] = parent.around.union(own) if parent else frozenset(own)
        self.named_other = bool(named) and name not in _WHOLE_PAGE and names_other(named)
        self.other: bool | None = None

    def holders(self) -> Iterator[Place]:
        """The element itself and those around it, from the inside out."""
        place: Place | None = self
        while place:
            yield place
            place = place.parent


def find_others(places: list[Place]) -> None:
    """Mark the places, parents first, that are known to hold something other than an article.

    Class names do not count on elements that hold the page's article: the article or main
    element with the most words, unless it is itself a comment or the like.
    """

    def is_article(place: Place) -> bool:
        around = [p for p in place.holders() if p is not place]
        aside = any(p.name in _OTHER_TAGS - {"form"} for p in around)
        return not aside and not (place.named_other and any(p.named_other for p in around))

    marked = [p for p in places if p.name in ("article", "main") and p.words and is_article(p)]
    article = max(marked, key=lambda p: (p.name == "article", p.words), default=None)
    holding = set(article.holders()) if article else set()
    for place in places:
        own = place not in holding and (place.named_other or place.name in _OTHER_TAGS)
        header = place.name == "header" and "article" not in place.around
        place.other = own or header or bool(place.parent and place.parent.other)


def page_items(page: str) -> list[tuple[int, str, Place]]:
    """Blocks in page order: how many tags stand before each, its text, and its place. Tags of and
    in places that hold something other than an article do not count."""
    here = Place(None, "", "")
    places, found = [here], []
    tags: list[Place] = []
    text: list[str] = []
    at = 0

    def end_block() -> None:
        nonlocal tags
        # Character references are decoded before white space is joined.
        words = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if words:
            found.append((tags, words, here))
            tags = []
            for place in here.holders():
                place.words += words.count(" ") + 1

    for token in _TOKEN.finditer(page):
        text.append(page[at : token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if name in _INLINE or not name:
            if name == "br":
                text.append(" ")
            if name:
                tags.append(here)
            continue
        end_block()
        if token[2]:
            closed = next((p for p in here.holders() if p.name == name), None)
            tags.append(closed or here)
            here = closed.parent if closed else here
        elif name not in _VOID and not token[4].endswith("/"):
            if here.name in _CLOSED_BY_BLOCK:
                here = here.parent
            # Ids of headings and paragraphs are made from their text: "comments" may be what an article is about.
            own_id = name in _CLOSED_BY_BLOCK
            named = " ".join("".join(m[1:]) for m in _NAMED.findall(token[4]) if not (own_id and m[0].lower() == "id")).lower()
            here = Place(here, name, named)
            places.append(here)
            tags.append(here)
        else:
            tags.append(here)
    text.append(page[at:])
    end_block()
    find_others(places)
    return [(sum(not p.other for p in before), words, place) for before, words, place in found]


def place_weights(pages: DataFrame, most: int = LABELLED_PAGES) -> dict[str, float]:
    """What each element name says of a word inside it, as log odds of article and other words.

    Fitted on the ``most`` labelled pages whose ids hash lowest; a page is labelled if it marks
    its article. Places known to hold something else say nothing of the names around them.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, list[int]] = defaultdict(lambda: [0, 0])
        for batch in batches:
            for page in batch.column(0).to_pylist():
                for _, words, place in page_items(page):
                    if not place.other:
                        for name in {*place.around, ""}:
                            found[name]["article" in place.around] += words.count(" ") + 1
        columns = [list(found), [n for n, _ in found.values()], [n for _, n in found.values()]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64())],
            ["name", "others", "articles"],
        )

    # Only ids are sorted; at most ``most`` of them are then looked up.
    chosen = pages.where(F.lower("html").contains("<article")).select("page_id").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(most)
    labelled = pages.join(F.broadcast(chosen), "page_id", "left_semi")
    # As many rows as the labelled pages have different element names.
    rows = labelled.select("html").mapInArrow(count, "name string, others long, articles long").groupBy("name").agg(
        F.sum("others").alias("others"), F.sum("articles").alias("articles")
    ).collect()
    # A name seen rarely stays near the odds of all words.
    total = next(((r.articles + 1) / (r.articles + r.others + 2) for r in rows if r.name == ""), 0.5)
    logit = lambda p: math.log(p / (1 - p))
    odds = {r.name: logit((r.articles + 100 * total) / (r.articles + r.others + 100)) - logit(total) for r in rows if r.name}
    return {name: max(-4.0, min(4.0, value)) for name, value in odds.items()}


def best_region(page: str, weights: dict[str, float]) -> str:
    """The blocks of the region with the greatest score, joined by line feeds."""
    blocks, sums = [], []
    best, here, first = (0.0, 0, 0), 0.0, 0
    for tags, words, place in page_items(page):
        other, around = place.other, place.around
        known = sum(weights.get(name, 0.0) for name in around)
        # What is left out anyway must not part the article around it.
        worth = 0.0 if other else 1.0 if known >= 0 or "article" in around else -1.0
        if here <= 0:
            here, first = 0.0, len(blocks)
        else:
            here -= TAG_COST * tags
        here += worth * (words.count(" ") + 1)
        blocks.append("" if other else words)
        sums.append(here)
        if here > best[0]:
            best = (here, first, len(blocks))
    return "\n".join(filter(None, blocks[best[1] : best[2]]))


def extract_main_text(pages: DataFrame, most: int = LABELLED_PAGES) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages(page_id, url, html)``.

    Each block's white space is joined to single spaces and blocks are joined by line feeds. A
    null or empty page, or one without article words, has an empty text. Of regions with equal
    scores the first is taken. Repeated rows are extracted each.
    """
    weights = place_weights(pages, most)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                texts = [best_region(page.as_py() or "", weights) for page in some.column(2)]
                yield pa.RecordBatch.from_arrays([some.column(0), some.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its number of code points."""
    return extract_main_text(read_corpus(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
