"""Language identification by compression: a text is in the language whose dictionary shrinks it most."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.batches import release_memory
from skyledger.llm.frames import pack_row, unpack_row
from skyledger.llm.words import WHITESPACE
from skyledger.operators.joins import Lookup

UNDETERMINED = "und"

# Texts are compressed a frame at a time, so that a long text leans on the dictionary and not on its own beginning.
_FRAME_BYTES = 4096
_PASSAGE_CHARACTERS = 200
_MODEL_BYTES = 64 * 2**20

_TO_SPACES = bytes.maketrans(WHITESPACE, b" " * len(WHITESPACE))
_DIGITS_AND_PUNCTUATION = (string.digits + string.punctuation).encode()


def train_dictionaries(
    labelled: DataFrame,
    sample_texts: int = 1000,
    dictionary_bytes: int = 2**17,
    seed: int = 0,
) -> dict[str, bytes]:
    """A raw-content dictionary per ``lang``, the commonest first: passages of at most ``sample_texts`` of its texts.

    The draws are hashes of the text, so they depend on no other column and on no partitioning, and copies weigh
    nothing. Rows with a null ``lang`` or a ``text`` without letters teach nothing. The dictionaries are broadcast
    later, so this fails if they could exceed 64 MB together; lower ``dictionary_bytes`` then.
    """
    texts = labelled.where(
        F.isnotnull("lang") & F.expr(_has_letter_sql("text"))
    ).selectExpr("lang", "text", f"xxhash64({seed}, text) AS draw")
    sizes = texts.groupBy("lang").agg(F.approx_count_distinct("draw").alias("texts"))
    sizes = Lookup(sizes, "lang", extra_bytes="octet_length(lang)")
    if sizes.table.count() * dictionary_bytes > _MODEL_BYTES:
        raise ValueError(
            "Too many languages for dictionaries of this size; lower dictionary_bytes."
        )
    by_draw = Window.partitionBy("lang").orderBy("draw")
    passages = f"regexp_extract_all(text, '(?s).{{1,{_PASSAGE_CHARACTERS}}}', 0)"
    drawn = f"transform({passages}, passage -> struct(xxhash64({seed}, passage) AS draw, passage))"
    # Every sampled text offers equally many passages, three times as many as needed, so long ones do not dominate.
    per_text = f"int(ceil({3 * dictionary_bytes / _PASSAGE_CHARACTERS} / least(texts, {sample_texts})))"
    # Draws are uniform, so the lowest lie under a cut that about twice as many pass, however large the language.
    dictionaries = (
        sizes.attach(texts, "draw", "inner")
        .where(f"(draw / pow(2, 64) + 0.5) * texts <= {2 * sample_texts + 20}")
        .distinct()
        .withColumn("place", F.row_number().over(by_draw))
        .where(f"place <= {sample_texts}")
        .selectExpr(
            "lang", "texts", f"inline(slice(sort_array({drawn}), 1, {per_text}))"
        )
        .distinct()
        .withColumn(
            "before",
            F.sum(F.octet_length("passage")).over(by_draw) - F.octet_length("passage"),
        )
        .where(f"before < {dictionary_bytes}")
        .groupBy("lang", "texts")
        .agg(
            F.expr(
                "binary(array_join(sort_array(collect_list(struct(draw, passage))).passage, ''))"
            )
        )
    )
    commonest_first = sorted(
        dictionaries.collect(), key=lambda row: (-row.texts, row.lang)
    )
    return {
        lang: bytes(content[:dictionary_bytes]) for lang, _, content in commonest_first
    }


def identify_languages(
    documents: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Compress each whole ``text`` with every dictionary, and choose the smallest result. Nothing is shuffled.

    Returns each row with ``lang_pred``, ``score`` (the margin: the share of bytes saved against the runner-up, from
    0 to 1) and ``rejected`` (the margin is under ``min_margin``). Columns of these names are replaced.

    A text that is null, empty or without a letter is ``und`` with score 0 and rejected, as is every text when there
    is no dictionary. A lone dictionary has no rival and scores 1. A tie goes to the first dictionary, with score 0.
    No other column is read, so repeated rows get the same answer. No rows give no rows.
    """
    languages = list(dictionaries)
    contents = documents.sparkSession.sparkContext.broadcast(
        [dictionaries[lang] for lang in languages]
    )

    @F.arrow_udf("struct<lang: string, margin: double>")
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = [
            _build_compressor(_normalize_text(content)) for content in contents.value
        ]
        for texts in batches:
            sizes = np.full((len(texts), len(languages) + 2), np.inf)
            for row, text in zip(sizes, texts.cast(pa.large_binary())):
                row[: len(languages)] = _compressed_sizes(
                    _normalize_text(text.as_py() or b""), compressors
                )
            best, second = np.nan_to_num(np.sort(sizes)[:, :2]).T
            winners = pa.array([*languages, UNDETERMINED]).take(sizes.argmin(axis=1))
            yield pa.StructArray.from_arrays(
                [winners, pa.array(1 - best / second)], ["lang", "margin"]
            )
        release_memory()

    readable = _has_letter_sql("row.text") if languages else "false"
    # Otherwise a filter on the result gets a copy of the call, and every text is compressed twice by two workers.
    verdict = classify.asNondeterministic()("row.text")
    return unpack_row(
        pack_row(documents).select(
            "row", verdict.alias("verdict"), F.expr(readable).alias("readable")
        ),
        lang_pred=F.expr(f"IF(readable, verdict.lang, '{UNDETERMINED}')"),
        score=F.expr("IF(readable, verdict.margin, 0D)"),
        rejected=~F.col("readable") | (F.col("verdict.margin") < min_margin),
    )


def _has_letter_sql(text: str) -> str:
    return rf"coalesce({text} RLIKE r'\p{{L}}', false)"


def _normalize_text(text: bytes) -> bytes:
    """Case, digits and ASCII punctuation would match a dictionary's style and not its language, so they go."""
    return b" %b " % text.decode(errors="ignore").lower().encode().translate(
        _TO_SPACES, _DIGITS_AND_PUNCTUATION
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Level 5 with four-byte matches finds the short words and syllables that tell languages apart."""
    parameters = zstandard.ZstdCompressionParameters.from_level(
        5,
        source_size=_FRAME_BYTES,
        dict_size=len(content),
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _compressed_sizes(
    text: bytes, compressors: list[zstandard.ZstdCompressor]
) -> list[int]:
    frames = [
        text[start : start + _FRAME_BYTES]
        for start in range(0, len(text), _FRAME_BYTES)
    ]
    return [
        sum(len(compressor.compress(frame)) for frame in frames)
        for compressor in compressors
    ]
