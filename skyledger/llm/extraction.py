"""Extract the main text of web pages using wrappers (page templates) inferred per host.

Alignment applies to wrappers as well as pages. After deduplication, each task aligns its own pages into partial
wrappers, which are shuffled and merged in two stages. Even a skewed host with a third of all pages shuffles only
one wrapper per task.
"""

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import split_batches_by_bytes
from skyledger.llm.frames import map_batches, pack_row, unpack_row
from skyledger.llm.html_tokens import tokenize
from skyledger.llm.main_text import ArticleReader
from skyledger.llm.wrappers import Alignment, Wrapper
from skyledger.operators.folds import process_sorted_groups
from skyledger.operators.joins import Lookup, union_by_name
from skyledger.session import materialize, materialize_and_measure

_HOST_SQL = r"lower(coalesce(regexp_extract({}, r'^(?:[^/?#]*//)?(?:[^/?#]*@)?([^/?#:]*)'), '')) AS host"
_HTML_BATCH_BYTES = 2**22
_MAX_BUFFERED_HOSTS = 256
_FAN_IN = 1024
_WRAPPER_SCHEMA = "wrapper string, pattern string, n_groups int"


def infer_wrappers(pages: DataFrame, max_parts: int = 1024) -> DataFrame:
    """Align the pages (``url``, ``html``) of each ``host`` into a JSON ``wrapper`` and a readable ``pattern``.

    A wrapper retains all its parts and their counts. ``max_parts`` only selects the join strategy and does not affect
    the extracted text. A wrapper up to that size is joined to each page, and ``n_groups`` is 0. For a larger one, the
    host's pages are salted into ``n_groups`` groups and the wrapper is replicated once per group.

    Duplicates count as one page, even if they differ in markup, menus or labeled boilerplate such as adverts.
    """

    def align_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        alignments = defaultdict(Alignment)
        for batch in split_batches_by_bytes(batches, _HTML_BATCH_BYTES, "html"):
            for host, html, is_copy in zip(
                *(batch[name].to_pylist() for name in ("host", "html", "is_copy"))
            ):
                alignments[host].add(
                    Wrapper.of(
                        tokenize(html.decode(errors="replace")),
                        pages=0 if is_copy else 1,
                    )
                )
                if len(alignments) == _MAX_BUFFERED_HOSTS:
                    yield _flush_alignments(alignments)
        yield _flush_alignments(alignments)

    def align_wrappers(rows: Iterator) -> Iterator[dict]:
        alignment = Alignment()
        for row in rows:
            alignment.add(Wrapper.from_json(row.wrapper))
        wrapper = alignment.finish()
        parts = wrapper.parts()
        wrapper_json = wrapper.to_json()
        # Limit replication so the extra wrapper copies never exceed the size of the text they are applied to.
        n_groups = 1 + sum(part.characters for part in parts) // max(
            len(wrapper_json), _HTML_BATCH_BYTES
        )
        yield {
            "wrapper": wrapper_json,
            "pattern": str(wrapper),
            "n_groups": n_groups if len(parts) > max_parts else 0,
        }

    partial_wrappers = map_batches(
        _deduplicate_pages(pages), align_pages, "host string, wrapper string"
    )
    aligned = partial_wrappers.withColumn(
        "bundle", F.expr(f"spark_partition_id() DIV {_FAN_IN}")
    )
    for keys in (["host", "bundle"], ["host"]):
        rows = aligned.select(*keys, "wrapper")
        aligned = process_sorted_groups(
            rows, keys, ["wrapper"], align_wrappers, _WRAPPER_SCHEMA
        )
    return aligned


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Add each page's article as ``text`` and its length as ``n_chars``, replacing existing columns of those names.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines.
    ``wrappers`` are inferred from the pages unless provided. A page not covered by its host's wrapper was not used
    to infer it, and is aligned with it first. A page from an unknown host uses a wrapper built from that page alone.

    Null or empty HTML yields empty text; long or malformed HTML is parsed in full. Pages without a URL or host are
    grouped under one host. If elements tie on score, the first is selected as the article. Duplicate rows get the
    same text. Empty input returns an empty DataFrame.
    """
    host_wrappers = (infer_wrappers(pages) if wrappers is None else wrappers).select(
        "host", "wrapper", "n_groups"
    )
    host_wrappers, has_large_wrappers = materialize_and_measure(
        host_wrappers, "bool_or(n_groups > 0)"
    )

    @F.arrow_udf("string")
    def extract_text(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        get_reader = lru_cache(_MAX_BUFFERED_HOSTS)(_build_reader)
        for columns in batches:
            texts = (
                _extract_page_text(html.as_py(), get_reader(wrapper.as_py()))
                for html, wrapper in zip(*columns)
            )
            yield pa.array(texts, pa.string())

    pages_with_host = pack_row(pages).selectExpr("row", _HOST_SQL.format("row.url"))
    inline_wrappers = host_wrappers.withColumn(
        "wrapper", F.expr("IF(n_groups = 0, wrapper, '')")
    )
    joined = Lookup(
        inline_wrappers, "host", extra_bytes="octet_length(host || wrapper)"
    ).attach(pages_with_host, "row.url")
    inline_pages = joined.where("coalesce(n_groups, 0) = 0")
    extracted = inline_pages.select(
        "row", extract_text(F.expr("binary(row.html)"), "wrapper").alias("text")
    )
    if has_large_wrappers:
        extracted = union_by_name(
            [
                extracted,
                _extract_text_by_group(
                    joined.where("n_groups > 0"), host_wrappers.where("n_groups > 0")
                ),
            ]
        )
    return unpack_row(extracted, "text", n_chars=F.length("text").cast("long"))


def _deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate pages on ``host`` and ``html``. Among pages with the same content, flag all but one as ``is_copy``.

    Pages are compared by digest, so only exact duplicates need their HTML shuffled for deduplication.
    """

    @F.arrow_udf("binary")
    def hash_content(column: pa.Array) -> pa.Array:
        return pa.array((_content_digest(html.as_py()) for html in column), pa.binary())

    columns = [
        "url",
        _HOST_SQL.format("url"),
        "binary(html) AS html",
        "unhex(sha2(html, 256)) AS digest",
    ]
    pages_with_host = pages.where("html != ''").selectExpr(*columns)
    digests = pages_with_host.select(
        "host", "digest", hash_content("html").alias("content")
    )
    versions = materialize(
        digests.groupBy(digests.columns).agg(F.expr("count(*) > 1 AS is_repeated"))
    )
    content_groups = versions.groupBy("host", "content").agg(
        F.min("digest").alias("original"), F.count("*").alias("size")
    )
    with_canonical = Lookup(
        content_groups.where("size > 1"), "host", "content", extra_bytes="64"
    ).attach(versions, "digest")
    duplicate_flags = with_canonical.selectExpr(
        "host", "digest", "is_repeated", "digest != original AS is_copy"
    )
    flagged = Lookup(
        duplicate_flags.where("is_repeated OR is_copy"),
        "host",
        "digest",
        extra_bytes="32",
    ).attach(pages_with_host, "url")
    output_columns = ["host", "html", "is_copy"]
    deduplicated = flagged.where("is_repeated").select(output_columns).distinct()
    return union_by_name(
        [flagged.where("is_repeated IS NOT TRUE").select(output_columns), deduplicated]
    )


def _content_digest(html: bytes) -> bytes:
    page = tokenize(html.decode(errors="replace"))
    content = "\n".join(ArticleReader(Wrapper.of(page)).content(page))
    return hashlib.sha256(content.encode() or html).digest()


def _extract_text_by_group(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Return each page's ``row`` and ``text``. Each salted group gets one wrapper row, sorted ahead of its pages."""

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        reader = None
        for batch in split_batches_by_bytes(batches, _HTML_BATCH_BYTES, "html"):
            texts = []
            for html, wrapper in zip(batch["html"], batch["wrapper"]):
                if wrapper.is_valid:
                    reader = _build_reader(wrapper.as_py())
                else:
                    texts.append(_extract_page_text(html.as_py(), reader))
            rows = batch["row"].filter(batch["wrapper"].is_null())
            yield pa.record_batch({"row": rows, "text": pa.array(texts, pa.string())})

    salted_pages = pages.selectExpr(
        "host", "pmod(hash(row.url, row.html), n_groups) AS lot", "row"
    )
    replicated_wrappers = wrappers.selectExpr(
        "host", "explode(sequence(0, n_groups - 1)) AS lot", "wrapper"
    )
    ordered = (
        union_by_name([salted_pages, replicated_wrappers])
        .repartition("host", "lot")
        .sortWithinPartitions("host", "lot", F.isnull("wrapper"))
    )
    schema = ordered.selectExpr("row", "wrapper AS text").schema
    return ordered.selectExpr("row", "binary(row.html) AS html", "wrapper").mapInArrow(
        extract_partition, schema
    )


def _build_reader(wrapper: str | None) -> ArticleReader | None:
    return ArticleReader(Wrapper.from_json(wrapper)) if wrapper else None


def _extract_page_text(html: bytes | None, reader: ArticleReader | None) -> str:
    page = tokenize((html or b"").decode(errors="replace"))
    if reader is None:
        reader = ArticleReader(Wrapper.of(page))
    elif not reader.wrapper.covers(page):
        reader = ArticleReader(
            reader.wrapper.excerpt([page]).align(Wrapper.of(page, pages=0))
        )
    return reader.read(page)


def _flush_alignments(alignments: dict[str, Alignment]) -> dict:
    hosts = list(alignments)
    return {
        "host": hosts,
        "wrapper": [alignments.pop(host).finish().to_json() for host in hosts],
    }
