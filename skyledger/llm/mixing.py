"""Mix sources to target weights by Sainte-Laguë apportionment, using only built-in Spark functions.

The mix is a sequence of shards with a fixed number of blocks per shard and words per block. Blocks (seats) are
allocated to sources (parties) by the highest quotients ``target / (2 * seat - 1)``. This gives every shard integer
quotas and keeps every prefix of the shard sequence close to the weights.

Each source's documents are concatenated in a seeded order and split into blocks, and each shard takes the next
blocks up to its quota. An exhausted source starts its next *epoch*. Blocks are only counted, never materialized.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.frames import pack_row, unpack_row
from skyledger.operators.joins import Lookup
from skyledger.operators.ordered import (
    SLICE,
    explode_range,
    with_consecutive_ids,
    with_running_aggregates,
)
from skyledger.session import materialize

# Wrap the source in a struct to make the join key null-safe.
_SOURCE_KEY_SQL = "struct({} AS source) AS party"


class Mix(NamedTuple):
    """``quotas``: source, shard, first_block, blocks. ``pieces``: see ``mix_sources``."""

    quotas: DataFrame
    pieces: DataFrame


def word_count(text_col: str = "text") -> Column:
    """Count the words separated by ASCII whitespace. Null text counts as 0."""
    return F.coalesce(F.regexp_count(text_col, F.lit(r"\S+")), F.lit(0)).cast("long")


def extract_piece_text(text_col: str = "text") -> Column:
    """Extract a piece's word range from the text, preserving the whitespace between words."""
    words_sql = rf"slice(regexp_extract_all({text_col}, r'\S+\s*', 0), int(first_word) + 1, int(n_words))"
    return F.expr(f"IF(n_words = size, {text_col}, array_join({words_sql}, ''))")


def assign_cyclic_weights(documents: DataFrame, cycle: int = 3) -> DataFrame:
    """Assign weights 1, 2, ... ``cycle``, 1, 2, ... to sources in code point order, with the null source last."""
    sources = (
        documents.select("source").distinct().withColumn("unnamed", F.isnull("source"))
    )
    indexed_sources = with_consecutive_ids(
        sources, ["unnamed", "source"], place=(0, "1")
    )
    return indexed_sources.selectExpr("source", f"place % {cycle} + 1 AS weight")


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_epochs: int = 3,
    words_per_block: int = 32,
    blocks_per_shard: int = 2**19,
    seed: int = 0,
    tie_break: str = "size",
) -> Mix:
    """Mix documents (``doc_id``, ``source``, ``size``) according to weights (``source``, ``weight``).

    A budget of ``fraction`` times the total size is split among sources by weight. Each target is capped at
    ``max_epochs`` times the source's size, and the excess is redistributed. Only the block that exhausts a
    source's last epoch can be partial.

    ``pieces`` has one row per document span assigned to a shard, with the document's columns plus ``source_size``,
    ``target``, ``place`` (its position within the source), ``shard``, ``epoch``, ``first_word`` and ``n_words``.
    Existing columns with these names are replaced. An unselected document has one piece with 0 words and a null shard.

    Null is treated as a regular source. Sources without a positive weight get no quota, and duplicate weight rows
    are summed. A null size counts as 0, and a long document may span shards. Every row is a separate document,
    including duplicates and rows with a null id; the ``tie_break`` column orders rows with the same id. Tied
    quotients go to the source that sorts first. Empty input produces empty output.
    """
    sliced_docs = _assign_random_slices(documents, seed)
    agg_exprs = [F.sum("end").alias("end"), F.sum("place").alias("place")]
    slice_totals = materialize(sliced_docs.groupBy("party", SLICE).agg(*agg_exprs))
    targets = _compute_source_targets(slice_totals, weights, fraction, max_epochs)
    quotas = materialize(
        _allocate_shard_quotas(targets, words_per_block, blocks_per_shard)
    )

    order_cols = ["draw", "row.doc_id", f"row.{tie_break}"]
    ordered_docs = with_running_aggregates(
        sliced_docs, ["party"], order_cols, slice_totals, end=F.sum, place=F.sum
    )
    pieces = _select_blocks(ordered_docs, targets, quotas, words_per_block)
    return Mix(
        quotas.select("party.source", "shard", "first_block", "blocks"),
        unpack_row(
            pieces,
            "size",
            "source_size",
            "target",
            "place",
            "shard",
            "epoch",
            "first_word",
            "n_words",
        ),
    )


def _assign_random_slices(documents: DataFrame, seed: int) -> DataFrame:
    """Add a seeded hash as a sort key. Its leading bits split even the largest source into a few slices per task."""
    slice_bits = (
        int(
            documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
        ).bit_length()
        + 1
    )
    hashed_docs = pack_row(documents).selectExpr(
        "row",
        _SOURCE_KEY_SQL.format("row.source"),
        "greatest(row.size, 0L) AS size",
        f"xxhash64({seed}, row.doc_id) AS draw",
    )
    return hashed_docs.selectExpr(
        "*",
        f"shiftright(draw, {64 - slice_bits}) AS {SLICE}",
        "size AS end",
        "1L AS place",
    )


def _compute_source_targets(
    slice_totals: DataFrame, weights: DataFrame, fraction: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target word count by water-filling.

    Raise the level (words per unit of weight) until uncapped sources absorb the excess from capped ones.
    """
    valid_weights = weights.where("weight > 0").selectExpr(
        _SOURCE_KEY_SQL.format("source"), "double(weight) AS weight"
    )
    sources = materialize(
        slice_totals.unionByName(valid_weights, allowMissingColumns=True)
        .groupBy("party")
        .agg(F.sum("end").alias("source_size"), F.sum("weight").alias("weight"))
        .fillna(0)
        .withColumn("most", F.col("source_size") * max_epochs)
    )
    level = 0.0
    while True:
        is_capped_sql = f"weight > 0 AND most <= weight * {level!r}D"
        remaining_sql = (
            f"{fraction!r}D * sum(source_size) - sum(IF({is_capped_sql}, most, 0))"
        )
        next_level = sources.selectExpr(
            f"try_divide({remaining_sql}, sum(IF({is_capped_sql}, 0, weight)))"
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn(
                "target", F.least(F.col("weight") * level, F.col("most"))
            )
        level = next_level


def _allocate_shard_quotas(
    targets: DataFrame, words_per_block: int, blocks_per_shard: int
) -> DataFrame:
    """Compute each source's blocks per shard as the difference between consecutive cumulative allocations.

    ``house`` is the total number of blocks (seats) up to and including a shard. Rounding shifts each of n sources
    by less than one seat, so its rounded share of ``house - n`` is guaranteed. Only the few seats between that
    and its share of ``house + n`` need to be ranked by quotient.
    """
    active_sources = targets.where("target > 0")
    n, total_words = active_sources.selectExpr(
        "count(*)", "coalesce(sum(target), 0D)"
    ).first()
    total_blocks = round(total_words / words_per_block)

    def seats_sql(house_sql: str, extra: int) -> str:
        return f"least(greatest(floor(target / {total_words!r}D * ({house_sql}) + 0.5), 0) + {extra}, ceil(most / {words_per_block}))"

    candidate_seats = (
        explode_range(
            active_sources,
            "shard",
            "0",
            str(max(total_blocks - 1, 0) // blocks_per_shard),
        )
        .selectExpr(
            "*", f"least((shard + 1L) * {blocks_per_shard}, {total_blocks}) AS house"
        )
        .selectExpr(
            "*",
            f"{seats_sql(f'house - {n}', 0)} AS safe",
            f"{seats_sql(f'house + {n}', 1)} AS best",
        )
        .selectExpr("*", "explode(sequence(safe, best)) AS seat")
    )
    shard_window = Window.partitionBy("shard")
    quotient_window = shard_window.orderBy(
        F.expr("IF(seat > safe, target / (2 * seat - 1), NULL)").desc(), "party"
    )
    remaining_seats = F.col("house") - F.expr("sum(IF(seat = safe, safe, 0))").over(
        shard_window
    )
    return (
        candidate_seats.withColumn(
            "won", F.row_number().over(quotient_window) <= remaining_seats
        )
        .where("won OR seat = safe")
        .groupBy("party", "shard")
        .agg(F.max("seat").alias("seats"))
        .withColumn(
            "first_block",
            F.lag("seats", 1, 0).over(Window.partitionBy("party").orderBy("shard")),
        )
        .selectExpr("party", "shard", "first_block", "seats - first_block AS blocks")
        .where("blocks > 0")
    )


def _select_blocks(
    ordered_docs: DataFrame, targets: DataFrame, quotas: DataFrame, words_per_block: int
) -> DataFrame:
    """Range-join documents to shard quotas on word offsets within each source.

    Offsets are binned by the size of the source's largest quota, so each document joins only to nearby quotas.
    """
    quota_ranges = quotas.selectExpr(
        "party",
        "shard",
        f"first_block * {words_per_block} AS opens",
        f"(first_block + blocks) * {words_per_block} AS closes",
    )
    extents = quota_ranges.groupBy("party").agg(
        F.expr("max(closes) AS granted"), F.expr("max(closes - opens) AS stride")
    )
    source_stats = targets.join(extents, "party", "left").selectExpr(
        "party",
        "source_size",
        "target",
        "stride",
        "least(coalesce(granted, 0), most) AS granted",
    )
    name_bytes_sql = "coalesce(octet_length(party.source), 0)"
    source_lookup = Lookup(source_stats, "party", extra_bytes=name_bytes_sql)
    binned_quotas = quota_ranges.join(extents, "party").selectExpr(
        *quota_ranges.columns,
        "explode(sequence(opens DIV stride, (closes - 1) DIV stride)) AS stretch",
    )
    epochs_sql = "sequence(0L, (granted - 1 - start) DIV source_size)"
    binned_docs = (
        source_lookup.attach(ordered_docs, "place")
        .withColumn("start", F.expr("end - size"))
        .selectExpr(
            "*",
            f"explode_outer(IF(size > 0 AND start < granted, {epochs_sql}, NULL)) AS epoch",
        )
        .withColumn("start", F.expr("start + epoch * source_size"))
        .withColumn("end", F.expr("least(start + size, granted)"))
        .selectExpr(
            "*",
            "explode_outer(sequence(start DIV stride, (end - 1) DIV stride)) AS stretch",
        )
    )
    return (
        Lookup(binned_quotas, "party", "stretch", extra_bytes=name_bytes_sql)
        .attach(binned_docs, "place")
        .withColumns(
            {"opens": F.greatest("start", "opens"), "closes": F.least("end", "closes")}
        )
        .where("epoch IS NULL OR (opens < closes AND opens DIV stride = stretch)")
        .selectExpr(
            "*", "opens - start AS first_word", "coalesce(closes - opens, 0) AS n_words"
        )
    )
