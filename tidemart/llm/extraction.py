"""Extract the main text of web pages using per-host wrapper induction.

A host's most common outline is used as its layout. Pages are aligned to the layout in parallel by
simple tree matching, and Spark aggregates text statistics per host and layout node. A host's pages
are never collected into a single task, however many there are.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    get,
    greatest,
    inline,
    length,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from tidemart.llm.batches import slice_batches
from tidemart.llm.dom import Outline, parse
from tidemart.llm.text import let, sanitize_text
from tidemart.llm.urls import url_host
from tidemart.llm.wrappers import (
    SlotStats,
    Wrapper,
    digest,
    flag_page_boilerplate,
    align_to_layout,
)
from tidemart.operators.joins import lookup_join
from tidemart.storage.scratch import materialize

MIN_PAGES = 3
CONSTANT_SHARE = 0.8

_OUTLINE_SCHEMA = (
    "host string, shape string, body long, "
    "blocks array<struct<node: long, digest: long, chars: long, linked: long>>"
)
_BLOCKS_TYPE = pa.list_(
    pa.struct(dict.fromkeys(("node", "digest", "chars", "linked"), pa.int64()))
)
_TASK_CACHE_SIZE = 256


def _host() -> Column:
    return url_host(sanitize_text("url")).alias("host")


def _parse_outlines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce pages to hashes and lengths. ``body`` is the hash of the text without boilerplate."""
    get_outline = lru_cache(_TASK_CACHE_SIZE)(Outline)
    for batch in slice_batches(batches, "html"):
        shapes, body_hashes, block_stats = [], [], []
        for shape, blocks in map(parse, batch["html"].to_pylist()):
            is_boilerplate = flag_page_boilerplate(get_outline(shape), blocks)
            shapes.append(shape)
            body_hashes.append(
                digest(" ".join(b.text for b in blocks if not is_boilerplate[b.node]))
            )
            block_stats.append(
                [(b.node, digest(b.text), len(b.text), b.link_chars) for b in blocks]
            )
        columns = [
            batch["host"],
            pa.array(shapes),
            pa.array(body_hashes),
            pa.array(block_stats, _BLOCKS_TYPE),
        ]
        yield pa.record_batch(columns, ["host", "shape", "body", "blocks"])


def _align_to_layouts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "layout"):
        pairs = zip(batch["layout"].to_pylist(), batch["shape"].to_pylist())
        slots = [
            align_to_layout(Outline(layout), Outline(shape)) for layout, shape in pairs
        ]
        yield batch.drop_columns("layout").append_column(
            "slots", pa.array(slots, pa.list_(pa.int32()))
        )


def induce_wrappers(
    pages: DataFrame, min_pages: int = MIN_PAGES, constant_share: float = CONSTANT_SHARE
) -> DataFrame:
    """Induce one JSON ``wrapper`` per ``host`` from rows with ``url`` and ``html``.

    A text is constant if it appears in the same node on at least ``constant_share`` of the host's
    pages, and on at least ``min_pages``. Duplicates of an article count as one page.
    """
    pages_with_host = pages.select(_host(), sanitize_text("html").alias("html"))
    outlines = materialize(
        pages_with_host.filter("host <> '' AND html <> ''")
        .mapInArrow(_parse_outlines, _OUTLINE_SCHEMA)
        .groupBy("host", "body")
        .agg(F.min(struct("shape", "blocks")).alias("page"))
        .select("host", "page.*"),
        "outlines",
    )
    shape_counts = materialize(outlines.groupBy("host", "shape").count(), "shapes")
    top_shape = F.max(struct("count", length("shape"), "shape"))["shape"]
    layouts = materialize(
        shape_counts.groupBy("host").agg(top_shape.alias("layout")), "layouts"
    )
    alignments = materialize(
        lookup_join(shape_counts, layouts, ["host"])
        .mapInArrow(
            _align_to_layouts, "host string, shape string, count long, slots array<int>"
        )
        .filter("slots IS NOT NULL"),
        "alignments",
    )

    def map_to_layout(block: Column) -> Column:
        return block.withField("node", col("slots")[block["node"]])

    text_stats = (
        lookup_join(outlines, alignments, ["host", "shape"], "inner")
        .select(
            "host", inline(_deduplicate_structs(transform("blocks", map_to_layout)))
        )
        .groupBy("host", "node", "digest")
        .agg(
            count("*").alias("seen"), *(F.sum(n).alias(n) for n in ("chars", "linked"))
        )
    )
    page_counts = alignments.groupBy("host").agg(F.sum("count").alias("pages"))
    is_constant = col("seen") >= greatest(lit(min_pages), constant_share * col("pages"))

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)).otherwise(0))

    # Both lists are bounded by page size: constants appear on most pages, and nodes come from one.
    slot_stats = (
        lookup_join(text_stats, page_counts, ["host"])
        .groupBy("host", "node")
        .agg(
            sum_if("chars", ~is_constant).alias("varying"),
            sum_if("linked", ~is_constant).alias("linked"),
            sum_if("chars", is_constant).alias("constant"),
            collect_list(when(is_constant, col("digest"))).alias("constants"),
        )
        .groupBy("host")
        .agg(collect_list(struct(*SlotStats._fields)).alias("slots"))
    )
    wrapper = to_json(struct("layout", "slots")).alias("wrapper")
    return materialize(
        slot_stats.join(layouts, "host").select("host", wrapper), "wrappers"
    )


def _deduplicate_structs(structs: Column) -> Column:
    """Sort and deduplicate an array, avoiding ``array_distinct``, which is quadratic on structs."""

    def drop_adjacent_duplicates(ordered: Column) -> Column:
        return F.filter(ordered, lambda item, i: ~item.eqNullSafe(get(ordered, i - 1)))

    return let(sort_array(structs), drop_adjacent_duplicates)


def _load_wrapper(wrapper: str) -> Wrapper:
    parsed = json.loads(wrapper)
    return Wrapper(
        Outline(parsed["layout"]), [SlotStats(**slot) for slot in parsed["slots"]]
    )


def _extract_text_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    get_outline = lru_cache(_TASK_CACHE_SIZE)(Outline)
    get_wrapper = lru_cache(_TASK_CACHE_SIZE)(_load_wrapper)

    def extract_text(html: str, wrapper_json: str | None) -> str:
        shape, blocks = parse(html)
        outline = get_outline(shape)
        wrapper = (
            get_wrapper(wrapper_json)
            if wrapper_json
            else Wrapper.of_page(outline, blocks)
        )
        return wrapper.main_text(outline, blocks)

    for batch in slice_batches(batches, "html"):
        texts = list(
            map(extract_text, batch["html"].to_pylist(), batch["wrapper"].to_pylist())
        )
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url`` and article ``text`` (space-joined blocks) for each input row.

    ``wrappers`` defaults to those induced from ``pages``; pass precomputed ones to skip that step.
    A page that has no host or wrapper, or does not match its host's layout, falls back to
    extraction from its own markup.

    Null or empty HTML yields empty text. Pages are parsed in full regardless of length, depth or
    malformed markup. Ids may be null or duplicated. Ties for the most common outline are broken in
    favour of the larger one. Other columns are ignored.
    """
    wrappers = induce_wrappers(pages) if wrappers is None else wrappers
    pages_with_host = pages.select(
        col("page_id").cast("long").alias("page_id"),
        "url",
        _host(),
        sanitize_text("html").alias("html"),
    )
    joined = lookup_join(pages_with_host, wrappers.select("host", "wrapper"), ["host"])
    return joined.mapInArrow(
        _extract_text_batches, "page_id long, url string, text string"
    )
