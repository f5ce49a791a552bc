"""Main text of web pages by wrapper inference.

Pages of one host come from a few templates; those of one template have their text in the
same containers.  A page is read as a stream of text blocks, each known by the elements around
it.  Aligning the streams of all pages of a template gives a union-free expression (a wrapper):
fields in order, some optional, some in repeated groups, whose texts are constant or vary.  The
element that holds the varying text is the template's content region, and the text of its pages
is read from there.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass, replace
from difflib import SequenceMatcher
from hashlib import blake2b
from html import unescape

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.plans._io import materialize
from agora.session import fresh_output_dir

TOKEN = re.compile(
    r"<!--(?:(?!-->).)*+(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|select|title)\b[^>]*+>(?:(?!</(?P=raw)\b).)*+"
    r"(?:</(?P=raw)\s*+>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attrs>(?:[^<>\"']|\"[^\"<]*\"|'[^'<]*')*+)>"
    r"|<[/!?a-zA-Z][^<>]*+(?:>|\Z)"
    r"|(?P<text>[^<]++|<)", re.S | re.I)
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
             "span strike strong sub sup time tt u var wbr".split())
VOID = set("area base col embed hr input link meta param source track".split())
# Elements that end an open one of the same kind.
SELF_CLOSING = set("p li dt dd tr td th option h1 h2 h3 h4 h5 h6".split())
NOISE_TAGS = set("nav header footer aside form button menu dialog head".split())
NOISE_NAMES = set("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies "
                  "disqus footer header masthead menu modal nav navbar navigation newsletter notice popup promo "
                  "related share sharing sidebar social sponsor sponsored subscribe widget".split())
# Words that may follow such a name ("comment-list", "related-posts"), and those that only say what
# else a page has ("has-sidebar").
PARTS = set("area articles bar block box buttons container content form inner items links list panel posts row "
            "section slot stories thread top unit wrap wrapper".split())
MENTIONS = set("has with without no hide show".split())
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
CONTENT_TAGS = ("article", "main")
# Elements that hold the text whatever their names say.
WHOLE_TAGS = ("html", "body", *CONTENT_TAGS)
CONTAINERS = set("article main section div body td center".split())
# Elements nested deeper than this add nothing to a block's path; their text stays.
DEPTH = 200
LONGEST_GROUP = 6
# Wrappers that a task holds before it hands them on.
HELD_WRAPPERS = 2000


def blocks(page: str) -> Iterator[tuple[tuple[str, ...], str]]:
    """The text blocks of a page in order, each with the elements around it.

    Menus, headers, footers, sidebars, adverts, notices, forms and comment sections are
    left out, by their element or by a name in their class, id or role.  The header of an
    article holds its headline and stays.
    """
    path: list[str] = []
    hidden = 0  # depth of the outermost open element that is left out, or 0
    beyond = 0
    text: list[str] = []
    for token in TOKEN.finditer(page):
        if token["text"] is not None:
            if not hidden:
                text.append(token["text"])
            continue
        tag = (token["tag"] or "").lower()
        if not tag or tag in VOID and tag != "hr":
            continue
        if tag in INLINE:
            if tag == "br":
                text.append(" ")
            if token["end"] or not token["attrs"] or not _is_noise(tag, token["attrs"]):
                continue
            tag = f"{tag}!"  # an inline advert or notice: left out up to the end of its block
        if text:
            if block := " ".join(unescape("".join(text)).split()):
                yield tuple(path), block
            text = []
        if token["end"]:
            if beyond:
                hidden = 0 if hidden == len(path) + beyond else hidden
                beyond -= 1
            elif tag in (names := [p.partition(".")[0] for p in path]):
                del path[len(names) - 1 - names[::-1].index(tag):]
                hidden = hidden if len(path) >= hidden else 0
        elif tag != "hr":
            if tag in SELF_CLOSING and path and path[-1].partition(".")[0] == tag:
                path.pop()
                hidden = hidden if len(path) >= hidden else 0
            noise = not hidden and _is_noise(tag, token["attrs"]) and not (
                tag == "header" and any(p.partition(".")[0] == "article" for p in path))
            if len(path) >= DEPTH:
                beyond += 1
                hidden = len(path) + beyond if noise else hidden
                continue
            name = NAMES.search(token["attrs"]) if token["attrs"] else None
            path.append(f"{tag}.{next(filter(None, name.groups()), '')}" if name else tag)
            if noise:
                hidden = len(path)
    if block := " ".join(unescape("".join(text)).split()):
        yield tuple(path), block


def _is_noise(tag: str, attrs: str) -> bool:
    if tag in NOISE_TAGS:
        return True
    return bool(attrs) and tag not in WHOLE_TAGS and any(
        _names_noise(name) for value in NAMES.findall(attrs) for name in "".join(value).lower().split())


def _names_noise(name: str) -> bool:
    """Whether a class, id or role names a part of the page that isn't its text."""
    words = [word for word in re.split(r"[^a-z]+", name) if word]
    if not words or not MENTIONS.isdisjoint(words):
        return False
    return words[-1] in NOISE_NAMES or words[0] in NOISE_NAMES and PARTS.issuperset(words[1:])


@dataclass(frozen=True)
class Field:
    """A place for text in a wrapper; ``text`` is a digest of it, or None where it varies."""

    path: tuple[str, ...]
    text: str | None
    chars: int
    optional: bool = False
    repeated: bool = False


def fold_repeats(fields: list[Field]) -> list[Field]:
    """Groups of up to ``LONGEST_GROUP`` fields that follow themselves become one repeated group."""
    for size in range(1, LONGEST_GROUP + 1):
        folded: list[Field] = []
        for field in fields:
            folded.append(field)
            last, before = folded[-size:], folded[-2 * size:-size]
            if len(before) == size and all(a.path == b.path for a, b in zip(before, last)):
                folded[-2 * size:] = [replace(_joined(a, b), repeated=True) for a, b in zip(before, last)]
        fields = folded
    return fields


def _joined(one: Field, other: Field) -> Field:
    return replace(one, text=one.text if one.text == other.text else None, chars=one.chars + other.chars,
                   optional=one.optional or other.optional, repeated=one.repeated or other.repeated)


def align(wrapper: list[Field], page: list[Field]) -> list[Field]:
    """The wrapper widened to cover a page: unmatched fields become optional."""
    out: list[Field] = []
    same = SequenceMatcher(None, [f.path for f in wrapper], [f.path for f in page], autojunk=False)
    for kind, a, b, c, d in same.get_opcodes():
        if kind == "equal":
            out += map(_joined, wrapper[a:b], page[c:d])
        else:
            out += [replace(f, optional=True) for f in wrapper[a:b] + page[c:d]]
    return fold_repeats(out)


def _digest(text: str) -> str:
    return blake2b(text.encode("utf-8", "surrogatepass"), digest_size=12).hexdigest()


def page_fields(found: list[tuple[tuple[str, ...], str]]) -> list[Field]:
    """The wrapper of a single page, given its blocks."""
    return fold_repeats([Field(path, _digest(text), len(text)) for path, text in found])


def template(found: list[tuple[tuple[str, ...], str]]) -> str:
    """Digest of the containers that hold the text of a page, given its blocks."""
    frames = set()
    for path in {path for path, _ in found}:
        depth = len(path)
        while depth and path[depth - 1].partition(".")[0] not in CONTAINERS:
            depth -= 1
        frames.add(path[:depth])
    return _digest(json.dumps(sorted(frames)))


def merge_wrappers(wrappers: Iterable[list[Field]]) -> list[Field]:
    """One wrapper that covers the pages of all."""
    merged: list[Field] | None = None
    for wrapper in wrappers:
        merged = wrapper if merged is None else align(merged, wrapper)
    return merged or []


def content_region(wrapper: list[Field]) -> tuple[str, ...]:
    """Path of the element that holds the varying text (all text, if none varies).

    That is the outermost article or main element with most of it, or else the innermost
    container with all of it; empty if there is no such element.
    """
    varying = [f for f in wrapper if f.text is None] or wrapper
    held: Counter[tuple[str, ...]] = Counter()
    for field in varying:
        for depth in range(1, len(field.path) + 1):
            held[field.path[:depth]] += field.chars
    total = sum(f.chars for f in varying)
    named = [p for p, n in held.items() if p[-1].partition(".")[0] in CONTENT_TAGS and 2 * n > total]
    if named:
        return min(named, key=len)
    whole = [p for p, n in held.items() if p[-1].partition(".")[0] in CONTAINERS and n == total]
    return max(whole, key=len, default=())


def main_text(page: str, region: tuple[str, ...] | None) -> str:
    """Blocks of a page inside the region, joined by blank lines.

    A page without a region, or without text there, is read from a region of its own.
    """
    found = list(blocks(page))
    inside = [text for path, text in found if path[:len(region)] == region] if region is not None else []
    if not inside and found:
        region = content_region([Field(path, None, len(text)) for path, text in found])
        inside = [text for path, text in found if path[:len(region)] == region]
    return "\n\n".join(inside)


def _partial_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Wrappers of the pages that a task reads, one for each host and template."""
    held: dict[tuple[str, str], list[Field]] = {}
    pages: Counter[tuple[str, str]] = Counter()

    def hand_on() -> pa.RecordBatch:
        rows = [(*key, pages[key], json.dumps([astuple(f) for f in wrapper])) for key, wrapper in held.items()]
        held.clear()
        pages.clear()
        kinds = (pa.string(), pa.string(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)],
                                          ["of", "made", "pages", "wrapper"])

    for batch in batches:
        for host, page in zip(batch.column(0).to_pylist(), batch.column(1)):
            found = list(blocks(page.as_py()))
            key = host, template(found)
            held[key] = align(held[key], page_fields(found)) if key in held else page_fields(found)
            pages[key] += 1
            if len(held) >= HELD_WRAPPERS:
                yield hand_on()
    yield hand_on()


def _region(group: pd.DataFrame) -> pd.DataFrame:
    """The content region of a template from its partial wrappers."""
    wrappers = [[Field(tuple(path), *rest) for path, *rest in json.loads(w)] for w in sorted(group["wrapper"])]
    return pd.DataFrame({"of": [group["of"].iloc[0]], "made": [group["made"].iloc[0]],
                         "region": [list(content_region(merge_wrappers(wrappers)))]})


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` with their main ``text`` (a column of this name is replaced).

    Wrappers are inferred from all pages of each host and template: each task aligns the
    pages it reads, and these partial wrappers are merged.  Null and empty pages have an
    empty text; pages without a host in their url count as one host.
    """
    spark = pages.sparkSession
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    partial = (pages.select(host.alias("host"), F.col(html_col).alias("html")).where("html != ''")
               .mapInArrow(_partial_wrappers, "of string, made string, pages bigint, wrapper string"))
    # Written out, so that pages are aligned once and the join knows its size before it starts.
    partial = materialize(spark, partial, fresh_output_dir(spark, "page-wrappers"))
    # A page alone in its template is read from a region of its own.
    shared = partial.groupBy("of", "made").agg(F.sum("pages").alias("n")).where("n > 1").select("of", "made")
    regions = materialize(spark, partial.join(shared, ["of", "made"], "left_semi").groupBy("of", "made")
                          .applyInPandas(_region, "of string, made string, region array<string>"),
                          fresh_output_dir(spark, "page-regions"))

    def name(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for html in batches:
            yield pa.array([template(list(blocks(page.as_py() or ""))) for page in html], pa.string())

    def read(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for html, region in batches:
            yield pa.array([main_text(page.as_py() or "", None if path is None else tuple(path)) for page, path in
                            zip(html, region.to_pylist())], pa.string())

    made = F.arrow_udf(name, "string").asNondeterministic()(F.col(f"row.{html_col}"))
    text = F.arrow_udf(read, "string").asNondeterministic()(F.col(f"row.{html_col}"), F.col("region"))
    kept = [F.col(f"row.{c}") for c in pages.columns if c.lower() != "text"]
    return (pages.select(F.struct("*").alias("row"), host.alias("host")).withColumn("template", made)
            .join(regions, (F.col("host") == F.col("of")) & (F.col("template") == F.col("made")), "left")
            .select(*kept, text.alias("text")))
