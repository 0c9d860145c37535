"""Rules on text statistics whose limits follow each language and source.

Fixed limits suit one kind of text. Here each measure's usual range is read off
quantile sketches of every language and source; a document is dropped when it
lies far outside. The range of a source is blended with that of its whole language,
which counts less the more documents the source has.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.llm.store import written
from worklens.llm.words import PRINTED_BYTES, SAME, Texts, find_words, mix, windows, with_text_columns

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
UPPER = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
MARKS = np.isin(np.arange(256), list(b"!\"'()+,-./:;=?@[\\]^_`{}~0123456789"))
STATISTICS = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
              "n_repeat_words bigint, n_upper bigint, n_marks bigint")
MIN_WORDS = 50
#: The documents of a source that count as much as its whole language: for the median, which
#: few documents tell well, and for the distance from there to the upper quartile.
MEDIAN_DOCS, DISTANCE_DOCS = 10, 200
#: Per measure: how many times the distance from median to upper quartile a value
#: may lie above the median, and what that distance counts as at least.
LIMITS = {"symbol_share": (8.0, 0.005), "upper_share": (8.0, 0.02), "mark_share": (8.0, 0.01),
          "repeat_share": (8.0, 0.03), "word_length": (8.0, 0.25)}


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _repeated_lines(data: np.ndarray, offsets: np.ndarray, with_word: np.ndarray) -> np.ndarray:
    """Per text: lines that hold a word and equal an earlier line."""
    out = np.zeros(len(offsets) - 1, np.int64)
    for row in range(len(out)):
        text = data[offsets[row]:offsets[row + 1]].tobytes()
        if b"\n" in text:
            lines = text.split(b"\n")
            if len(set(lines)) < len(lines):
                lines = [x for x in lines if with_word[np.frombuffer(x, np.uint8)].any()]
                out[row] = len(lines) - len(set(lines))
    return out


def text_statistics(texts: Texts) -> list[pa.Array]:
    """The columns of ``STATISTICS`` for each text; words are what white space separates."""
    _, data, offsets = texts
    words = find_words(texts, PRINTED_BYTES, SAME)
    at, hashes = windows(words, 3)
    of_word = words.text_of_word()
    key = mix(hashes + mix(of_word[at].astype(np.uint64)))
    order = np.argsort(key)
    same = key[order[1:]] == key[order[:-1]]
    repeated = np.zeros(len(at), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    inside = np.zeros(len(words.hashes), bool)
    for k in range(3):
        inside[at[repeated] + k] = True
    code_points = PRINTED_BYTES[data] & ((data & 0xC0) != 0x80)
    columns = [np.diff(words.first), _per_text(code_points, offsets), _per_text(SYMBOLS[data], offsets),
               _repeated_lines(data, offsets, PRINTED_BYTES), _per_text(inside, words.first),
               _per_text(UPPER[data], offsets), _per_text(MARKS[data], offsets)]
    return [pa.array(c, pa.int64()) for c in columns]


def _measures() -> dict[str, Column]:
    share = lambda n, of: F.coalesce(F.try_divide(F.col(n).cast("double"), F.col(of)), F.lit(0.0))
    return {"symbol_share": share("n_symbols", "word_chars"), "upper_share": share("n_upper", "word_chars"),
            "mark_share": share("n_marks", "word_chars"), "repeat_share": share("n_repeat_words", "n_words"),
            "word_length": share("word_chars", "n_words")}


def learned_limits(measured: DataFrame, groups: tuple[str, str]) -> DataFrame:
    """Per (language, source) the highest accepted value of each measure, as ``max_<measure>``.

    Sketches cover all rows. Those of a language are merged from its sources'.
    """
    language, source = groups
    sketches = measured.groupBy(language, source).agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in LIMITS])
    merged = sketches.groupBy(language).agg(*[F.kll_merge_agg_double(m).alias(f"all_{m}") for m in LIMITS])
    both = sketches.join(merged, sketches[language].eqNullSafe(merged[language])).drop(merged[language])

    def limit(name: str) -> Column:
        reach, least = LIMITS[name]
        own, general = ([F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.5, 0.75)]
                        for sketch in (name, f"all_{name}"))
        blend = lambda a, b, docs: (F.col("n") * a + docs * b) / (F.col("n") + docs)
        distance = blend(own[1] - own[0], general[1] - general[0], DISTANCE_DOCS)
        return blend(own[0], general[0], MEDIAN_DOCS) + reach * F.greatest(distance, F.lit(least))

    return both.select(F.col(language).alias("_language"), F.col(source).alias("_source"),
                       *[limit(m).alias(f"max_{m}") for m in LIMITS])


def judge_quality(docs: DataFrame, *, text: str = "text", language: str = "lang",
                  source: str = "source") -> DataFrame:
    """``docs`` without their text, with statistics and the verdict ``kept``.

    Adds the columns of ``STATISTICS``, ``base_failed`` (fewer than 50 words, or
    over half of the words in three-word runs that occur again in the text) and
    ``kept``: not ``base_failed``, and no measure beyond the limit learned for
    the row's language and source. Columns of these names are replaced. Null
    languages and sources form groups of their own. Null and empty texts have no
    words and fail. Every row is judged, repeated ones too.
    """
    measured = with_text_columns(docs, text, STATISTICS, text_statistics)
    measured = written(measured.drop(*([text] if text not in (language, source) else [])), "quality")
    measures = _measures()
    limits = learned_limits(
        measured.where(F.col("n_words") >= MIN_WORDS).select(
            F.col(language).alias("_l"), F.col(source).alias("_s"), *[c.alias(m) for m, c in measures.items()]),
        ("_l", "_s"))
    joined = measured.join(limits, F.col(language).eqNullSafe(F.col("_language"))
                           & F.col(source).eqNullSafe(F.col("_source")), "left")
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    usual = reduce(Column.__and__, [c <= F.col(f"max_{m}") for m, c in measures.items()])
    columns = [c for c in measured.columns if c not in ("base_failed", "kept")]
    return joined.select(*columns, base_failed.alias("base_failed"),
                         F.coalesce(~base_failed & usual, F.lit(False)).alias("kept"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is good enough to keep."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    return judge_quality(docs).drop("lang", "source", "n_upper", "n_marks")
