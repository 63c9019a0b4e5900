"""Main text of web pages, found by comparing the pages of a host.

Pages of one host come from a template.  Its parts are told from the content by how
they occur: containers (``div``, ``article``, ...), named by their path of tags and
classes, and blocks of text that occur on the same pages of the host share an occurrence
vector and so form one class.  Classes with a container that are present on most pages
are the template, such as a notice that stands in every article; what they leave are
slots whose text differs from page to page.  All of these slots are extracted, less the parts that name themselves as menus, adverts, comments and so on.
The deepest container with nearly all of the host's own text is its main slot: nothing
around it is such a part.  Text outside an article element, such as a headline above it, stays.

Occurrence vectors are compared by a hash that Spark aggregates before any shuffle, so
a host of any size takes part with all its pages and is never gathered in one task.

A page with no text but the template's keeps that text, and text is compared only where a
host has at least three different pages.

Defined results: null, empty or text-free html gives an empty text; a page without a
readable host is compared with the other such pages; repeated rows give equal texts;
other columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from hashlib import blake2b
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from treeline.plans.sizing import broadcast_if_small

# A container is the main slot only if at least this share of the host's own text is in it.
MAIN_SHARE = 0.8
# Text is told from content only if it stands on this many different pages.
MIN_PAGES = 3
# What the digest of a text starts with, unlike any path.
TEXT = "#"

CONTAINERS = frozenset("body div section article main nav header footer aside form table".split())
MAIN = frozenset(["article", "main"])
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong"
    " sub sup time tt u var wbr".split()
)
DROPPED = "script|style|noscript|template|title|textarea|select|button|iframe|svg|object|canvas"
ASIDE_TAGS = frozenset("nav header footer aside form".split())
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|masthead"
    r"|menu|modal|nav|navbar|navigation|newsletter|notices?|popup|promo\w*|related|share|sharing|sidebar|signup|social"
    r"|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({DROPPED})\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*)>|<[!?][^>]*>|([^<]+|<)""",
    re.I | re.S,
)
# Names that say what a container has or lacks, not what it is.
STATES = re.compile(r"(?<![^\s_-])(?:has|no|with|without)[_-]\S+", re.I)
NUMBERS = re.compile(r"\d+")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


def _is_aside(names: str) -> bool:
    return bool(ASIDE_NAMES.search(STATES.sub(" ", names)))


def page_blocks(html: str) -> list[tuple[str, str]]:
    """The page's text blocks in order, each with the path of its container.

    A path starts with ``-`` where the container or one around it is no main text by its
    tag.  A step starts with ``-`` where the container is none by its name; one that holds
    an article or main element is never marked.
    """
    blocks: list[tuple[list[list[str]], str]] = []
    # Each open container: its tag, its step of the path, and "-" where its tag is an aside.
    stack: list[list[str]] = []
    held: list[str] = []

    def close_block() -> None:
        text = " ".join(unescape("".join(held)).split())
        held.clear()
        if text:
            blocks.append((stack[:], text))

    for token in TOKEN.finditer(html):
        _, closing, tag, attributes, text = token.groups()
        if text:
            held.append(text)
        elif tag:
            tag = tag.lower()
            if tag == "br":
                held.append(" ")
            elif tag not in INLINE:
                close_block()
                if tag not in CONTAINERS:
                    continue
                if closing:
                    at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
                    if at is not None:
                        del stack[at:]
                    continue
                names = " ".join(a or b or c for a, b, c in NAMES.findall(attributes))
                # Numbers in names tell pages apart, not parts of the template.
                step = tag + (f".{NUMBERS.sub('0', names)}" if names else "").replace("/", "_")
                inside_main = any(t in MAIN for t, _, _ in stack)
                aside = tag in ASIDE_TAGS and not (tag == "header" and inside_main)
                if tag in MAIN and not _is_aside(names):
                    for around in stack:
                        around[1] = around[1].removeprefix("-")
                elif tag not in MAIN and tag != "body" and _is_aside(names):
                    step = "-" + step
                stack.append([tag, step, "-" if aside else ""])
    close_block()
    return [("".join(a for _, _, a in at)[:1] + "".join(f"/{step}" for _, step, _ in at), text) for at, text in blocks]


def _is_own(path: str, slot: str | None) -> bool:
    """Whether no container on the path is an aside, but for those around the host's main slot."""
    if path.startswith("-"):
        return False
    steps, around = path.split("/"), (slot or "").split("/")
    same = next((i for i, (a, b) in enumerate(zip(steps, around)) if a != b), min(len(steps), len(around)))
    return not any(step.startswith("-") for step in steps[same:])


def _digest(text: str) -> str:
    return TEXT + blake2b(text.encode(errors="replace"), digest_size=8).hexdigest()


def main_text(html: str | None, slot: str | None, template: Collection[str] = ()) -> str:
    """The page's own text: all blocks but those in asides and those of the host's ``template``."""
    own = [(path, text) for path, text in page_blocks(html or "") if _is_own(path, slot)]
    own = [(path, text) for path, text in own if _digest(text) not in template] or own
    return "\n".join(text for _, text in own)


def _host(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1))


def deduce_templates(pages: DataFrame) -> DataFrame:
    """For each host of ``pages`` (host, html) the path of its main slot and the digests of its template's texts."""

    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for host, html in zip(batch["host"], batch["html"], strict=True):
                chars: dict[str, int] = {}
                blocks = [(path, text) for path, text in page_blocks(html or "") if not path.startswith("-")]
                page = _digest("\n".join(text for _, text in blocks))
                for path, text in blocks:
                    chars[_digest(text)] = 0
                    steps, counts = path.split("/"), True
                    for depth in range(len(steps), 0, -1):
                        # Text in an aside counts for the containers inside that aside only.
                        counts = counts and not steps[depth - 1].startswith("-")
                        around = "/".join(steps[:depth])
                        chars[around] = chars.get(around, 0) + len(text) * counts
                found += [(host, page, token, n) for token, n in chars.items()]
            yield pd.DataFrame(found, columns=["host", "page", "token", "chars"])

    seen = pages.mapInPandas(tokens, "host string, page string, token string, chars long")
    # Sums of 36-bit hashes: pages with equal text do not cancel out, and no host is large enough to overflow.
    seen = seen.withColumn("hash", F.xxhash64("page"))
    is_text = F.col("token").startswith(TEXT)
    vectors = (
        seen.groupBy("host", "token")
        .agg(
            F.sum(F.shiftright("hash", 28)).alias("vector"),
            F.count(F.lit(1)).alias("pages"),
            F.sum("chars").alias("chars"),
            F.bit_count(F.expr("bit_or(shiftleft(1L, CAST(pmod(hash, 63) AS INT)))")).alias("different"),
        )
        .filter(~is_text | (F.col("different") >= MIN_PAGES))
    )
    of_host = Window.partitionBy("host")
    of_class = Window.partitionBy("host", "vector", "pages")
    template = (
        vectors.withColumn("most", F.max("pages").over(of_host))
        .withColumn("all_chars", F.max("chars").over(of_host))
        .filter(2 * F.col("pages") > F.col("most"))
        .withColumn("with_container", F.max(~is_text).over(of_class))
    )
    holds_main = ~is_text & (F.col("chars") >= MAIN_SHARE * F.col("all_chars"))
    deepest = F.max(F.when(holds_main, F.struct(F.size(F.split("token", "/")).alias("depth"), "token")))
    return template.groupBy("host").agg(
        deepest["token"].alias("slot"),
        F.collect_list(F.when(is_text & F.col("with_container"), F.col("token"))).alias("template"),
    )


def extract(
    pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """One row per page: id, url, main text and its length in characters."""
    source = pages.select(
        F.col(id_column).alias("page_id"),
        F.col(url_column).alias("url"),
        F.col(html_column).alias("html"),
        _host(F.col(url_column)).alias("host"),
    )
    slots = broadcast_if_small(deduce_templates(source.select("host", "html")), derived=True)

    @F.pandas_udf("string")
    def text_of(html: pd.Series, slot: pd.Series, template: pd.Series) -> pd.Series:
        rows = zip(html, slot, template, strict=True)
        return pd.Series([main_text(h, s, frozenset(() if t is None else t)) for h, s, t in rows], dtype=object)

    texts = source.join(slots, "host", "left").select("page_id", "url", text_of("html", "slot", "template").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
