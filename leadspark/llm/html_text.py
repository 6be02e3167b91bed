"""Main text of web pages through a wrapper for each host.

A wrapper tells what the pages of a host have in common. Their texts are
matched by their place, that is the elements around them, and split into fixed
texts, which most pages repeat at the same place, and slots, whose texts
differ. Slots that only some pages fill are optional, those filled several
times in a page repeated. Matching is a sum over pages, so that tasks build
partial wrappers and Spark merges them, however many pages a host has. Pages
with and without an ``article`` or ``main`` element count as two templates.

A page's main text is what its ``article`` or ``main`` element holds, if such
elements hold a fair part of the template's text. Otherwise it stands in the
deepest element whose slots hold most of the text outside menus and the like.
Fixed texts are left out in both cases.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import as_text, kept, read_corpus, slices

#: Hosts up to which the places of their texts are sent to every task.
BROADCAST_HOSTS = 200_000
#: The share of a host's text that the place of its main text holds at least.
MAIN_SHARE = 0.6
#: The share of a template's text from which on its elements for the main text are believed.
BELIEVED_SHARE = 0.2
#: Characters of a place from which on elements further inside add nothing to it.
LONGEST_PLACE = 2000
#: Pages of a template that repeat a fixed text at least; more than half of all must.
FIXED_PAGES = 3

#: Quotation marks hold a value together only right after an equals sign. What is
#: never closed ends with the page, so that a page is read once.
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|iframe)(?=[\s/>])[^>]*+(?:>.*?(?:</\1\s*>|\Z)|\Z)"
                    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^>=]++|=(?:\s*+(?:\"[^\"]*+\"|'[^']*+'))?+)*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)|([^<]++|<)", re.S | re.I)
_ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_BLOCKS = frozenset("""address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section summary table tbody tfoot thead tr ul""".split())
#: What an opening tag ends, if it is open.
_ENDS = {**{x: frozenset({"p"}) for x in _BLOCKS}, "li": frozenset({"p", "li"}), "dt": frozenset({"p", "dt", "dd"}),
         "dd": frozenset({"p", "dt", "dd"}), "tr": frozenset({"tr", "td", "th"}), "td": frozenset({"td", "th"}),
         "th": frozenset({"td", "th"}), "option": frozenset({"option"})}
#: Tags beyond which such an end does not reach.
_HOLDERS = frozenset("article aside body div footer form header main nav ol section table td th ul".split())
#: Tags beyond which no open drawing is looked for; the first holds HTML inside one.
_DRAWING_ENDS = frozenset({"foreignobject"}) | _HOLDERS
_BESIDE_TAGS = frozenset("nav footer aside form button select head dialog menu svg".split())
_BESIDE_WORDS = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog disqus footer menu modal nav navbar navigation newsletter notice popup promo promoted related
    search share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
#: Those that also name what a text is about: they tell only beside words for parts of a page.
_TOPIC_WORDS = frozenset("comment comments notice related search share sharing social sponsor".split())
_PART_WORDS = frozenset("""area articles bar block bottom box btn button buttons card container content form icon icons inner item items
    left link links list panel post posts right section site thread title top wrap wrapper""".split())
_NAME_PART = re.compile(r"[a-z]+")
#: Names that tell how a page is laid out, such as has-sidebar.
_LAYOUT = frozenset("has have hide is layout no page show single with without".split())
#: Names of elements whose articles are not the page's: comments, teasers.
_LIST = re.compile(r"(?:comments?|disqus|related|sidebar)(?:[-_]?(?:area|articles|items|list|posts|section|thread))?")
_FORM_END = re.compile(r"</form\b", re.I)

#: How far a text stands beside the main text: not at all; in an element that
#: an article inside it overrules; in one that it does not; and in such a one
#: within an article.
TEXT, MARKED, SIDE, INNER_SIDE = range(4)


def _label(name: str, attributes: str) -> tuple[str, int, bool]:
    """A tag with the letters of its class, id and role; how far it stands
    beside the text; whether it says that it holds the main text."""
    names = "".join(f"{''.join(x)} " for x in _ATTRIBUTE.findall(attributes)).lower().split() if attributes else []
    parts = [_NAME_PART.findall(x) for x in names]
    main = name in ("article", "main") or "main" in names and bool(re.search(r"role\s*=\s*[\"']?main\b", attributes, re.I))
    beside = TEXT
    if name in _BESIDE_TAGS:
        beside = MARKED if name == "form" else SIDE
    elif name not in ("html", "body"):
        for whole, words in zip(names, parts):
            telling = _BESIDE_WORDS.intersection(words)
            if telling <= _TOPIC_WORDS and not (_BESIDE_WORDS | _PART_WORDS).issuperset(words):
                telling = ()
            if telling and words[0] not in _LAYOUT or _LIST.fullmatch(whole):
                beside = max(beside, SIDE if _LIST.fullmatch(whole) else MARKED)
    return ".".join([name, *(w for x in parts for w in x)]), beside, main


def texts(page: str) -> Iterator[tuple[str, int, bool, str]]:
    """Place, how far beside the text, whether in an element for the main text,
    and text, for each text of a page. A block's end is an empty text."""
    stack = [("", "", TEXT, False)]  # tag, place, beside, main
    open_, body, form_end = Counter(), 0, -1

    def end(depth: int) -> None:
        open_.subtract(x[0] for x in stack[depth:])
        del stack[depth:]

    for match in _TOKEN.finditer(page):
        _, closing, name, attributes, text = match.groups()
        _, place, beside, main = stack[-1]
        if text:
            yield place, beside, main, html.unescape(text)
        elif name:
            name = name.lower()
            if name == "br":
                yield place, beside, main, " "
                continue
            if name in _BLOCKS:
                yield place, beside, main, ""
            elif name in ("td", "th"):
                yield place, beside, main, " "
            if closing:
                for depth in range(len(stack) - 1, 0, -1) if open_[name] else ():
                    if stack[depth][0] == name:
                        end(depth)
                        break
            elif name not in _VOID and not (name == "svg" and attributes.endswith("/")):
                if name in _BLOCKS and open_["svg"]:  # ends a drawing that was never closed
                    for depth in range(len(stack) - 1, 0, -1):
                        if stack[depth][0] == "svg":
                            end(depth)
                        elif stack[depth][0] in _DRAWING_ENDS:
                            break
                ends = _ENDS.get(name, ())
                for depth in range(len(stack) - 1, 0, -1) if any(open_[x] for x in ends) else ():
                    if stack[depth][0] in ends:
                        end(depth)
                    elif stack[depth][0] in _HOLDERS:
                        break
                label, own_beside, own_main = _label(name, attributes)
                _, place, beside, main = stack[-1]
                if name == "body":
                    body = match.end()
                elif name == "form":  # one around most of the page is no form to fill in
                    if form_end < match.end():
                        found = _FORM_END.search(page, match.end())
                        form_end = found.start() if found else len(page)
                    if 2 * (form_end - match.end()) > len(page) - body:
                        own_beside = TEXT
                if own_main:
                    beside = beside if beside >= SIDE else TEXT
                elif own_beside and main and (own_beside == SIDE or beside == SIDE):
                    beside = INNER_SIDE
                else:
                    beside = max(beside, own_beside, MARKED if name == "header" and not main else TEXT)
                stack.append((name, f"{place}/{label}" if len(place) < LONGEST_PLACE else place, beside, main or own_main))
                open_[name] += 1


def _has_main(found: list[tuple[str, int, bool, str]]) -> bool:
    return any(main and beside != SIDE for _, beside, main, _ in found)


def _lines(chosen: Iterable[tuple[str, str, bool]]) -> list[tuple[str, str]]:
    """Place and text of each block, from places, texts and whether they count."""
    lines, place, parts = [], "", []
    for own_place, text, inside in [*chosen, ("", "", False)]:
        if not text:
            line = " ".join("".join(parts).split())
            if line:
                lines.append((place, line))
            parts = []
        elif inside:
            if not parts or parts[-1].isspace():
                place = own_place
            parts.append(text)
    return lines


def _line_key(has_main: bool, place: str, line: str) -> int:
    return int.from_bytes(blake2b(f"{has_main:d}{place}\n{line}".encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


_WRAPPER = "host string, has_main boolean, place string, beside boolean, main boolean, line long, pages long, most long, chars long"


def _partial_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each host and template: its pages (neither place nor line); for each
    place, the pages that have it, the most texts that a page has there,
    characters, and whether it stands beside the text; the pages of each line."""
    found: dict[tuple, list[int]] = defaultdict(lambda: [0, 0, 0])

    def rows() -> pa.RecordBatch:
        columns = [*zip(*found)] if found else [()] * 6
        counts = [*zip(*found.values())] if found else [()] * 3
        kinds = [pa.string(), pa.bool_(), pa.string(), pa.bool_(), pa.bool_(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds)] + [pa.array(x, pa.int64()) for x in counts],
                                          [x.split()[0] for x in _WRAPPER.split(", ")])

    for batch in slices(batches):
        for host, page in zip(batch.column(0).to_pylist(), as_text(batch.column(1))):
            own: dict[tuple, list[int]] = defaultdict(lambda: [0, 0])
            parsed = list(texts(page))
            has_main = _has_main(parsed)
            for place, beside, main, text in parsed:
                if text and not text.isspace():
                    slot = own[host, has_main, place, beside > TEXT, main and beside != SIDE, None]
                    slot[0] += 1
                    slot[1] += len(text)
            if own:
                own[host, has_main, None, None, None, None] = [1, 0]
            for place, line in _lines((place, text, beside == TEXT) for place, beside, _, text in parsed):
                own[host, has_main, None, None, None, _line_key(has_main, place, line)] = [1, 0]
            for key, (times, chars) in own.items():
                slot = found[key]
                slot[0], slot[1], slot[2] = slot[0] + 1, max(slot[1], times), slot[2] + chars
            if len(found) > 100_000:
                yield rows()
                found.clear()
    yield rows()


def wrappers(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> tuple[DataFrame, DataFrame]:
    """The slots and the fixed texts of every host's wrapper.

    Slots: ``host``, ``has_main`` (the template), ``place`` (the elements around
    it), ``beside``, ``main``, ``pages``, ``most`` and ``chars``. A slot is
    repeated if ``most`` exceeds 1 and optional if its template has more pages.
    Fixed texts: ``host`` and ``fixed``, an array of their keys.
    """
    counted = kept(pages.select(host_of(url_column), html_column).mapInArrow(_partial_wrappers, _WRAPPER)
                   .groupBy("host", "has_main", "place", "beside", "main", "line")
                   .agg(F.sum("pages").alias("pages"), F.max("most").alias("most"), F.sum("chars").alias("chars"))
                   .where(f"line is null or pages >= {FIXED_PAGES}"))
    templates = counted.where("place is null and line is null").select("host", "has_main", F.col("pages").alias("all_pages"))
    fixed = (counted.where("line is not null").join(templates, ["host", "has_main"]).where("2 * pages > all_pages")
             .groupBy("host").agg(F.collect_list("line").alias("fixed")))
    return counted.where("place is not null").drop("line"), fixed


def host_of(url_column: str):
    """The host of a web address, in lower case; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(F.col(url_column), F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/@]*@)?([^/:?#]*)", 1)).alias("host")


def main_places(slots: DataFrame) -> DataFrame:
    """``host``, ``has_main`` and ``main_place``, the deepest element with most
    of the text, for templates without believable elements for the main text."""
    text = slots.where("not beside")
    whole = (text.groupBy("host", "has_main").agg(F.sum("chars").alias("all_chars"), F.sum(F.when(F.col("main"), F.col("chars")).otherwise(0)).alias("main_chars"))
             .where(f"not has_main or main_chars < {BELIEVED_SHARE} * all_chars").drop("main_chars"))
    text = text.join(whole.select("host", "has_main"), ["host", "has_main"])
    parents = F.expr("transform(sequence(2, size(split(place, '/'))), n -> concat_ws('/', slice(split(place, '/'), 1, n)))")
    inside = (text.where("place != ''").select("host", "has_main", "chars", F.explode(parents).alias("main_place"))
              .groupBy("host", "has_main", "main_place").agg(F.sum("chars").alias("chars")))
    # A repeated element such as a paragraph is a slot of the text, not its place.
    single = text.where(F.col("most") > 1).select("host", "has_main", F.col("place").alias("main_place")).distinct()
    inside = inside.join(single, ["host", "has_main", "main_place"], "left_anti")
    return (inside.join(whole, ["host", "has_main"]).where(F.col("chars") >= MAIN_SHARE * F.col("all_chars")).groupBy("host", "has_main")
            .agg(F.max_by("main_place", F.struct(F.length("main_place"), "main_place")).alias("main_place")))


def main_text(page: str, main_place: str | None = None, marked_place: str | None = None, fixed: Iterable[int] = ()) -> str:
    """The main text of a page, its blocks joined by line feeds.

    ``main_place`` is where it stands in pages without an element for the main
    text, ``marked_place`` in those with one, if that is not to be believed.
    Blocks in ``fixed`` are left out, unless the page has no others: then it is
    a copy of other pages.
    """
    found = list(texts(page))
    has_main = _has_main(found)
    wanted = marked_place if has_main else main_place
    if wanted and any(place.startswith(wanted) and beside == TEXT and text.strip() for place, beside, _, text in found):
        chosen = ((place, text, place.startswith(wanted) and beside == TEXT) for place, beside, _, text in found)
    elif has_main:
        chosen = ((place, text, main and beside == TEXT) for place, beside, main, text in found)
    else:  # articles in side elements are the text of pages that have less outside them
        chars = [sum(len(text.strip()) for _, beside, main, text in found if beside == x and main == (x == SIDE)) for x in (TEXT, SIDE)]
        level = SIDE if chars[1] > chars[0] else TEXT
        chosen = ((place, text, beside == level and main == (level == SIDE)) for place, beside, main, text in found)
    lines = _lines(chosen)
    own = [x for x in lines if _line_key(has_main, *x) not in fixed] if fixed else lines
    return "\n".join(line for _, line in own or lines)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = [main_text(page, place, marked_place, frozenset(fixed or ())) for page, place, marked_place, fixed
                 in zip(as_text(batch.column(2)), *(batch.column(i).to_pylist() for i in (3, 4, 5)))]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.string()),
                                          pa.array(map(len, found), pa.int64())], ["page_id", "url", "text", "n_chars"])


def extract_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages``.

    Null, empty and text-free pages have an empty text. Pages without a host
    count as one host. Repeated rows stay, other columns are ignored.
    """
    slots, fixed = wrappers(pages, url_column, html_column)
    places = main_places(slots).groupBy("host").agg(F.max(F.expr("if(has_main, null, main_place)")).alias("main_place"),
                                                    F.max(F.expr("if(has_main, main_place, null)")).alias("marked_place"))
    found = kept(places.join(fixed, "host", "full"))
    found = F.broadcast(found) if found.count() <= BROADCAST_HOSTS else found
    rows = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"), host_of(url_column))
    id_type = rows.schema["page_id"].dataType.simpleString()
    return (rows.join(found, "host", "left").select("page_id", "url", "html", "main_place", "marked_place", "fixed")
            .mapInArrow(_extract, f"page_id {id_type}, url string, text string, n_chars long"))


def extract_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_corpus(spark, folder, "pages"))
