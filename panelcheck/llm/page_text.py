"""Main text of web pages: menus, notices and other site templates are found by how often they recur on a host."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcheck.llm import files
from panelcheck.llm.hashing import SpanHasher, text_bytes
from panelcheck.llm.url_filter import host_and_path

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*)>""", re.S)
_CLASS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is markup or code, not text.
RAW = frozenset("script style noscript template textarea title svg".split())
INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i kbd mark q s samp small span strong sub sup time tt u var wbr".split())
#: Elements, and first words of class, id or role names ("cookie-banner"), that never hold the article.
ASIDE = frozenset("nav header footer aside form button select iframe dialog menu head".split())
ASIDE_NAMES = frozenset("ad ads advert advertisement banner sidebar menu navigation nav header footer cookie cookies notice comment comments social share related promo newsletter breadcrumb breadcrumbs popup".split())
#: Elements that can be a part of a site template.
CONTAINERS = ASIDE | frozenset("div section ul ol dl table figure".split())


@dataclass
class Element:
    tag: str
    skip: bool
    main: bool
    container: bool
    start: int
    number: int
    parents: list[int] = field(default_factory=list)


@dataclass
class Page:
    """Text blocks as (text, numbers of the containers around it, inside the article?), and each container's text."""

    blocks: list[tuple[str, list[int], bool]]
    containers: dict[int, str]


def parse(source: str) -> Page:
    """One pass over the markup; missing, extra and crossed end tags are accepted as browsers do."""
    stack = [Element("", False, False, False, 0, 0)]
    blocks: list[tuple[str, list[int], bool]] = []
    seen: list[str] = []  # visible text so far, for the containers' own content
    containers: dict[int, str] = {}
    parts: list[str] = []
    at = count = 0

    def flush() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            seen.append(text)
            if not stack[-1].skip:
                blocks.append((text, stack[-1].parents, stack[-1].main))

    def close() -> None:
        e = stack.pop()
        if e.container:
            containers[e.number] = f"{e.tag} {' '.join(seen[e.start :])}"

    while m := _TOKEN.search(source, at):
        parts.append(source[at : m.start()])
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if tag not in INLINE:
            flush()
        if m[1]:
            if any(e.tag == tag for e in stack[1:]):
                while stack[-1].tag != tag:
                    close()
                close()
        elif tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(source, at)
            at = end.end() if end else len(source)
        elif tag not in VOID and tag not in INLINE and not m[3].endswith("/"):
            names = {re.split("[-_]", w.lower())[0] for x in _CLASS.findall(m[3]) for w in "".join(x).split()}
            top, count = stack[-1], count + 1
            container = tag in CONTAINERS
            skip = top.skip or tag in ASIDE or (tag not in ("html", "body") and bool(names & ASIDE_NAMES))
            e = Element(tag, skip, top.main or tag in ("article", "main"), container, len(seen), count, top.parents)
            if container:
                e.parents = [*top.parents, count]
            stack.append(e)
    parts.append(source[at:])
    flush()
    while len(stack) > 1:
        close()
    return Page(blocks, containers)


def _hash(text: str) -> int:
    data = text_bytes(text)
    return int(SpanHasher(data)(np.array([0]), np.array([len(data)])).view(np.int64)[0])


def _main_blocks(page: Page) -> list[tuple[str, list[int]]]:
    """The article's blocks where the page marks an article, else every block outside asides."""
    marked = any(main for _, _, main in page.blocks)
    return [(text, parents) for text, parents, main in page.blocks if main or not marked]


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hosts, subtrees, bodies = [], [], []
        for host, source in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            page = parse(source or "")
            body = _hash(" ".join(text for text, _ in _main_blocks(page)))
            own = {_hash(text) for text in page.containers.values()}
            hosts += [host] * len(own)
            subtrees += own
            bodies += [body] * len(own)
        yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(subtrees, pa.int64()), pa.array(bodies, pa.int64())], ["host", "subtree", "body"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = pa.struct([("text", pa.string()), ("within", pa.list_(pa.int64()))])
    for batch in batches:
        out = []
        for source in batch.column(3).to_pylist():
            page = parse(source or "")
            hashes: dict[int, int] = {}
            found = _main_blocks(page)
            for n in {n for _, parents in found for n in parents}:
                hashes[n] = _hash(page.containers[n])
            out.append([{"text": text, "within": [hashes[n] for n in parents]} for text, parents in found])
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(out, pa.list_(block))], ["page_id", "url", "host", "blocks"])


def site_templates(pages: DataFrame, min_pages: int = 5, min_share: float = 0.1) -> DataFrame:
    """Per host, the hashes of subtrees on many of its pages: at least ``min_pages`` and ``min_share`` of them.

    Pages with the same main text count once, so copies of one page do not turn its text into a template. The
    share bounds each host's list by the containers of ``1 / min_share`` pages.
    """
    found = pages.select("host", "html").mapInArrow(_subtrees, "host string, subtree long, body long").distinct()
    sizes = found.select("host", "body").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    counts = found.groupBy("host", "subtree").agg(F.count("*").alias("n")).filter(F.col("n") >= min_pages)
    many = counts.join(sizes, "host").filter(F.col("n") >= min_share * F.col("pages"))
    return many.groupBy("host").agg(F.collect_set("subtree").alias("templates"))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of each row of a table with these keys and ``html``.

    Blocks of text follow each other in page order, separated by one blank. NULL and empty pages have an empty
    text; repeated rows stay repeated; other columns are ignored.
    """
    pages = pages.select("page_id", "url", host_and_path(F.col("url"))[0].alias("host"), "html")
    folder = files.run_folder(pages.sparkSession, "templates")
    site_templates(pages).write.parquet(folder)  # stored, so that its size decides how it is joined
    templates = pages.sparkSession.read.parquet(folder)
    kind = "page_id long, url string, host string, blocks array<struct<text:string,within:array<long>>>"
    texts = pages.mapInArrow(_texts, kind).join(templates, "host", "left")
    repeated = F.coalesce("templates", F.array().cast("array<long>"))
    kept = F.filter("blocks", lambda b: ~F.arrays_overlap(b["within"], repeated))
    return texts.select("page_id", "url", F.array_join(F.transform(kept, lambda b: b["text"]), " ").alias("text"))
