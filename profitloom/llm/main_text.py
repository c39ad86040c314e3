"""The main text of web pages, by deducing each site's template from its pages.

Pages of one host are filled-in copies of a few templates. A token of a page is
a text at its place in the markup. Tokens that occur in exactly the same pages
of a host form an equivalence class; several tokens that always come together
are a piece of the template, such as all entries of a menu. What the template
doesn't hold fills its slots, and is the page's own text.

Markup that names its purpose (articles, menus, footers, adverts, ...) narrows
the slots further, and decides alone for hosts with too few pages. An article
that would lose all its text to the template, or most of a long text, was copied
to several addresses and stays whole.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import stored

#: A class needs this many pages and tokens, and this share of its host's pages. The share also bounds
#: a host's template: it has at most 20 times the texts of an average page.
LEAST_PAGES, LEAST_TOKENS, LEAST_SHARE = 3, 2, 0.05
#: A place belongs to the template if this share of its texts is in classes; elsewhere, equal texts are copies.
PLACE_SHARE = 0.5
#: An article that shares more characters than this, and more than it has of its own, is a copy.
COPIED_CHARS = 200

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|template|noscript|textarea|select|button|iframe|svg|object|canvas)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?/][^>]*>"
    r"|([^<]+|<)", re.I | re.S)
NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
QUOTED = re.compile("\"[^\"]*\"|'[^']*'")
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)", re.I)
HIDDEN_VALUE = re.compile(r"\baria-hidden\s*=\s*[\"']?true|\bstyle\s*=\s*(?:\"[^\"]*|'[^']*)\bdisplay\s*:\s*none", re.I)
UNFINISHED = re.compile(r"<[a-z/!?]", re.I)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup td th time tt u var wbr".split())
CONTAINERS = {"div", "section", "table", "ul", "ol"}
MAIN = {"article", "main"}
#: Elements, and words in a class, id or role, that mark what isn't the page's own text.
OTHER_TAGS = set("head nav footer aside form dialog menu".split())
OTHER_WORDS = set("""
    ad ads advert adverts advertisement advertising sponsored sponsor promo promotion banner
    nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar sidebar
    footer comment comments disqus reply replies respond
    cookie cookies consent gdpr notice popup modal overlay newsletter subscribe signup login search
    share sharing social related recommended recommendations widget
""".split())
#: With these, a class name tells the state of a page and not the purpose of an element, as in "no-sidebar".
STATE_BEGINS, STATE_ENDS = {"no", "has", "have", "with", "without", "is", "not", "hide"}, {"open", "closed", "enabled", "disabled", "on", "off", "active"}
#: These mark a page's head, but may hold the title inside an article.
HEAD_WORDS = {"header", "masthead"}


def blocks(page: str) -> list[tuple[str, bool, bool, str]]:
    """The page's texts as (place in the markup, in an article, not the page's own, text) in page order."""
    out: list[tuple[str, bool, bool, str]] = []
    stack: list[tuple[str, str, bool, bool]] = [("", "", False, False)]
    parts: list[str] = []
    seen: dict[str, int] = {}

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            out.append((*stack[-1][1:], text))
        parts.clear()

    # No tag ends after the last ">", so what begins there would be looked through again and again.
    last = page.rfind(">") + 1
    unfinished = UNFINISHED.search(page, last)
    for m in TOKEN.finditer(page, 0, unfinished.start() if unfinished else len(page)):
        raw, end, tag, attributes, text = m.groups()
        if text is not None:
            parts.append(text)
        elif tag is None:
            if raw:
                parts.append(" ")
        elif (tag := tag.lower()) in INLINE:
            if tag in ("br", "td", "th", "img", "wbr"):
                parts.append("" if tag == "wbr" else " ")
            elif _hidden(attributes) or _words(attributes) & OTHER_WORDS:
                close()
                stack.append((tag, f"{stack[-1][1]}/{tag}", stack[-1][2], True))
            elif end and stack[-1][0] == tag:
                close()
                stack.pop()
        elif end:
            close()
            at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            del stack[at or len(stack) :]
        else:
            close()
            if tag in VOID:
                continue
            while (tag == "li" or stack[-1][0] != "li") and stack[-1][0] in {"p", "li", "dt", "dd"} | INLINE:
                stack.pop()
            _, place, main, other = stack[-1]
            words = _words(attributes)
            main = main or tag in MAIN or "main" in words
            if tag not in ("html", "body"):
                named = tag != "main" and bool(words & OTHER_WORDS)
                other = other or tag in OTHER_TAGS or named or _hidden(attributes) or not main and (tag == "header" or bool(words & HEAD_WORDS))
            place = f"{place}/{tag}{''.join('.' + w for w in sorted(words))}"
            if tag in CONTAINERS:  # otherwise unnamed boxes have their role by their position
                seen[place] = seen.get(place, 0) + 1
                place += str(seen[place])
            stack.append((tag, place, main, other))
    close()
    return out


def _words(attributes: str) -> set[str]:
    """Words of the element's class names, id and role, except for names that tell a state."""
    found: set[str] = set()
    for m in NAMES.finditer(attributes):
        for name in (m[2] or m[3] or m[4] or "").split():
            words = re.findall("[a-z]+", name.lower())
            if words and words[0] not in STATE_BEGINS and words[-1] not in STATE_ENDS:
                found.update(words)
    return found


def _hidden(attributes: str) -> bool:
    return bool(attributes) and (HIDDEN_VALUE.search(attributes) is not None or HIDDEN.search(QUOTED.sub('""', attributes)) is not None)


#: Bits of a token that tell its text; the higher ones tell its place.
TEXT_BITS = 40


def token_of(place: str, text: str) -> int:
    place_hash, text_hash = (int.from_bytes(hashlib.blake2b(x.encode("utf-8", "replace"), digest_size=n).digest()) for x, n in ((place, 3), (text, 5)))
    return (place_hash << TEXT_BITS | text_hash) - (1 << 63)


PARSED = "page_id long, url string, host string, page long, in_article boolean, texts array<string>, tokens array<long>, others array<long>"


def parsed_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per page the texts that may be its own with their tokens, and the tokens of all other texts."""
    names = ["in_article", "texts", "tokens", "others"]
    types = [pa.bool_(), pa.list_(pa.string()), pa.list_(pa.int64()), pa.list_(pa.int64())]
    for batch in batches:
        rows = []
        for page in batch.column("html"):
            found = [(main and not other, other, text, token_of(place, text)) for place, main, other, text in blocks(page.as_py() or "")]
            article = any(b[0] for b in found)
            own = [b[0] if article else not b[1] for b in found]
            mine = [b for b, mine in zip(found, own, strict=True) if mine]
            rows.append((article, [b[2] for b in mine], [b[3] for b in mine], list({b[3] for b, mine in zip(found, own, strict=True) if not mine})))
        columns = zip(*rows, strict=True) if rows else [()] * len(names)
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("page_id", "url", "host", "page")), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
            ["page_id", "url", "host", "page", *names])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Per page: page_id, url, text (blocks joined by an empty line; empty if none) and n_chars.

    Reads ``page_id``, ``url`` and ``html``. A NULL or empty html gives an empty
    text. Pages without a host share one template. Repeated rows and copies of a
    page stay and count as one page of the template.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", host.alias("host"), F.xxhash64("html").alias("page"), "html")
    parsed = stored(rows.mapInArrow(parsed_pages, PARSED), "parsed-pages", compression="zstd")
    site = F.xxhash64("host").alias("site")
    tokens = parsed.select(site, "page", F.explode(F.array_distinct(F.concat("tokens", "others"))).alias("token")).distinct()
    # Equal sums of page hashes stand for equal occurrence vectors, which no task then has to hold.
    vectors = tokens.groupBy("site", "token").agg(F.sum(F.col("page").cast("decimal(38,0)")).alias("vector"), F.count("*").alias("pages"))
    classes = vectors.where(F.col("pages") >= LEAST_PAGES).groupBy("site", "vector", "pages").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_TOKENS)
    sites = parsed.groupBy(site).agg(F.count_distinct("page").alias("site_pages"))
    common = classes.join(sites, "site").where(F.col("pages") >= LEAST_SHARE * F.col("site_pages")).select("site", "vector", "pages", F.lit(True).alias("common"))
    placed = vectors.join(common, ["site", "vector", "pages"], "left").withColumn("place", F.shiftright("token", TEXT_BITS))
    fixed = F.collect_list(F.when(F.col("common"), F.col("token")))
    template = placed.groupBy("site", "place").agg(
        F.sum("pages").alias("all"), F.sum(F.when(F.col("common"), F.col("pages"))).alias("fixed"), fixed.alias("tokens"))
    template = template.where(F.col("fixed") >= PLACE_SHARE * F.col("all")).groupBy("site").agg(F.flatten(F.collect_list("tokens")).alias("template"))
    # Written first, so that Spark knows its size and shuffles the pages' texts only if it is large.
    template = stored(template, "site-templates")
    found = parsed.select("page_id", "url", site, "in_article", "texts", "tokens").join(template, "site", "left")
    kept = F.when(F.col("template").isNull(), F.col("texts")).otherwise(
        F.filter("texts", lambda _, i: ~F.array_contains("template", F.get("tokens", i))))
    whole, own = F.array_join("texts", "\n\n"), F.array_join("kept", "\n\n")
    lost = F.length(whole) - F.length(own)
    copied = F.col("in_article") & ((F.size("kept") == 0) | ((lost > COPIED_CHARS) & (lost > F.length(own))))
    return found.withColumn("kept", kept).select("page_id", "url", F.when(copied, whole).otherwise(own).alias("text")).withColumn("n_chars", F.length("text").cast("long"))
