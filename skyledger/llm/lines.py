"""Deduplicate runs of consecutive lines across a corpus, using only built-in Spark functions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.frames import pack_row, unpack_row
from skyledger.operators.joins import Lookup
from skyledger.session import materialize

# Join and sort key for a document: ordered by id, nulls last. The hash distinguishes texts that share an id.
_DOCUMENT_KEY_SQL = "struct(row.doc_id IS NULL AS unnamed, row.doc_id AS doc_id, xxhash64(row.text) AS content) AS document"
_LINES_SQL = r"split(row.text, '\n') AS lines"


def remove_repeated_lines(documents: DataFrame, window_size: int = 3) -> DataFrame:
    """Remove every run of ``window_size`` consecutive lines that occurred earlier in the same or another document.

    Occurrences are ordered by ``doc_id``, then line number. Lines are trimmed before comparison. Blank lines are
    excluded from windows and removed only when they fall inside a removed window. Every line of a duplicate
    occurrence is removed, even if it overlaps a first occurrence.

    Returns each row with its ``text`` cleaned, plus ``n_lines``, ``n_removed`` and ``removed``: the merged, zero-based
    ranges (``first``, ``last``) of removed lines. Existing columns with these names are replaced.

    A null text stays null and has no lines. Texts shorter than a window, including empty ones, are unchanged, and
    long texts are processed in full. Null ids sort last. Rows with the same id and text count as one document and
    get the same result; different texts with the same id are ordered by hash. Empty input produces empty output.
    """
    if window_size < 1:
        raise ValueError("A window has at least one line.")
    keyed_docs = pack_row(documents).selectExpr("row", _DOCUMENT_KEY_SQL)
    ranges = _merge_line_ranges(
        _find_duplicate_windows(
            materialize(_hash_line_windows(keyed_docs, window_size))
        )
    )
    docs_with_ranges = Lookup(
        ranges, "document", extra_bytes="32 * size(removed)"
    ).attach(keyed_docs, "document")
    removal_mask_sql = """flatten(transform(removed, (span, i) -> concat(
        array_repeat(false, span.first - coalesce(get(removed, i - 1).last + 1, 0)),
        array_repeat(true, span.last - span.first + 1))))"""
    cleaned_text_sql = rf"array_join(zip_with(lines, {removal_mask_sql}, (line, goes) -> IF(goes, NULL, line)), '\n')"
    return unpack_row(
        docs_with_ranges.selectExpr(
            "row", _LINES_SQL, "coalesce(removed, array()) AS removed"
        ),
        text=F.expr(f"IF(size(removed) = 0, row.text, {cleaned_text_sql})"),
        n_lines=F.expr("bigint(coalesce(array_size(lines), 0))"),
        n_removed=F.expr(
            "aggregate(removed, 0L, (total, span) -> total + span.last - span.first + 1)"
        ),
        removed=F.col("removed"),
    )


def _hash_line_windows(keyed_docs: DataFrame, window_size: int) -> DataFrame:
    """Return one narrow row per sliding window: its 128-bit hash in two halves, document key and line range."""
    numbered_lines_sql = r"transform(lines, (line, i) -> struct(i AS number, btrim(line, ' \t\r') AS content))"
    slice_exprs = (
        f"slice(filled, {i + 1}, greatest(size(filled) - {window_size - 1}, 0))"
        for i in range(window_size)
    )
    line_cols = [f"line{i}" for i in range(window_size)]
    contents_sql = ", ".join(f"{line_col}.content" for line_col in line_cols)
    return (
        keyed_docs.selectExpr("document", _LINES_SQL)
        .selectExpr(
            "document",
            f"filter({numbered_lines_sql}, line -> line.content != '') AS filled",
        )
        .selectExpr(
            "document",
            f"inline(arrays_zip({', '.join(slice_exprs)})) AS ({', '.join(line_cols)})",
        )
        .selectExpr(
            f"xxhash64(1, {contents_sql}) AS high",
            f"xxhash64(2, {contents_sql}) AS low",
            "document",
            f"struct({line_cols[0]}.number AS first, {line_cols[-1]}.number AS last) AS cover",
        )
    )


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    """Return all but the first occurrence of each window. Partial aggregation reduces hot keys before the shuffle."""
    duplicate_hashes = (
        windows.groupBy("high", "low")
        .agg(
            F.min(F.struct("document", "cover")).alias("earliest"),
            F.count("*").alias("times"),
        )
        .where("times > 1")
    )
    matched = Lookup(duplicate_hashes, "high", "low", extra_bytes="64").attach(
        windows, "document, cover", "inner"
    )
    return matched.where("struct(document, cover) != earliest")


def _merge_line_ranges(occurrences: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent line ranges within each document."""
    starts = "filter(covers, (cover, i) -> coalesce(cover.first > get(covers, i - 1).last + 1, true)).first"
    ends = "filter(covers, (cover, i) -> coalesce(get(covers, i + 1).first > cover.last + 1, true)).last"
    return (
        occurrences.groupBy("document")
        .agg(F.sort_array(F.collect_set("cover")).alias("covers"))
        .selectExpr(
            "document",
            f"zip_with({starts}, {ends}, (a, b) -> struct(a AS first, b AS last)) AS removed",
        )
    )
