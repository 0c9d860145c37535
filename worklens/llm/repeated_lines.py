"""Remove lines that repeat an earlier line, exactly or but for one word.

Near repeats are found through deletion neighbourhoods: a line's variants are the
line with one gap, in which one word or none may have stood. Two lines have a
variant in common exactly if one edit of one word turns one into the other. Variants
are hashed and grouped, and each line of a group goes but the earliest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from worklens.llm.store import written

#: Shorter lines are compared exactly only: one word is too large a part of them.
NEAR_WORDS = 8


def _plain(text: Column) -> Column:
    """The text in lower case, with single spaces where a line has other white space."""
    odd = reduce(Column.__or__, [F.contains(text, F.lit(space)) for space in ("\t", "\r", "\f", "\v", "  ")])
    spaced = F.when(odd, F.regexp_replace(text, "[ \t\r\f\v]+", " ")).otherwise(text)
    return F.lower(spaced)


def _ends(lines: DataFrame) -> DataFrame:
    """``lines`` with ``ends``: hashes of their beginnings and ends, of which lines within one edit share one.

    Both are 2^k words long and at most half of the line, so an edit leaves one of
    them as it was. A line of 2^k words also has the ends of lines with a word less.
    """
    half = F.expr("shiftleft(1, length(bin(n)) - 2)")
    cut = lambda words: F.array(*[F.xxhash64(F.lit(side), words, F.call_function("substring_index", F.col("line_text"), F.lit(" "), words * sign))
                                  for side, sign in (("head", 1), ("tail", -1))])
    both = F.when(F.col("n") == 2 * F.col("half"), F.concat(cut(F.col("half")), cut(F.shiftright("half", 1)))).otherwise(cut(F.col("half")))
    return lines.withColumn("half", half).withColumn("ends", F.when(F.col("n") >= NEAR_WORDS, both)).drop("half")


def _variants(lines: DataFrame) -> DataFrame:
    """(place, variant) of every variant of the lines (place, words)."""
    line = Window.partitionBy("place")
    words = lines.select("place", F.size("words").alias("n"), F.posexplode("words").alias("i", "word"))
    hashes = words.select("place", "n", "i", F.xxhash64("i", "word").alias("head"), F.xxhash64(F.col("n") - F.col("i"), "word").alias("tail"))
    upto = line.orderBy("i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = hashes.select("place", "n", "i", "head", "tail", F.bit_xor("head").over(upto).alias("heads"),
                         F.bit_xor("tail").over(upto).alias("tails"), F.bit_xor("tail").over(line).alias("all"))
    before = F.col("heads").bitwiseXOR(F.col("head"))
    after = F.col("all").bitwiseXOR(F.col("tails"))
    gap = F.xxhash64("i", F.col("n") - 1 - F.col("i"), before, after)
    none = F.xxhash64("i", F.col("n") - F.col("i"), before, after.bitwiseXOR(F.col("tail")))
    at_end = F.when(F.col("i") == F.col("n") - 1, F.xxhash64("n", F.lit(0), "heads", F.lit(0).cast("bigint")))
    return sums.select("place", F.explode(F.array_compact(F.array(gap, none, at_end))).alias("variant"))


def _one_edit(a: str, b: str) -> Column:
    """Whether one word inserted, left out or replaced makes the word lists equal."""
    at = F.coalesce(F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False), F.lit(0)).cast("int")
    rest = lambda words, skip: F.slice(words, F.greatest(at, F.lit(1)) + skip, F.size(words))
    return (rest(a, 1) == rest(b, 1)) | (rest(a, 0) == rest(b, 1)) | (rest(a, 1) == rest(b, 0))


def repeated_lines(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(``doc_id``, n_lines, repeated) for every row of ``docs``.

    ``repeated`` lists the numbers, from 0, of the lines that say what an earlier
    one said: in a document with a smaller id, or further up. Letters' case and
    spacing don't count, and in lines of 8 words or more one word may be inserted,
    left out or replaced. Lines without words are never repeats. Rows that share an
    id are one document. Null texts have no lines. Rows without an id have no
    repeats and are none.
    """
    texts = docs.where(F.col(doc_id).isNotNull()).select(
        F.col(doc_id).alias("id"), F.posexplode(F.split(_plain(F.col(text)), "\n")).alias("line", "line_text"))
    rows = texts.withColumn("line_text", F.trim("line_text")).where("line_text != ''")
    counted = rows.withColumn("n", F.expr("octet_length(line_text) - octet_length(replace(line_text, ' ', '')) + 1"))
    lines = written(_ends(counted).select("id", "line", F.xxhash64("line_text").alias("h1"),
                                          F.xxhash64(F.lit(1), "line_text").alias("h2"), "ends"), "lines")
    firsts = written(lines.groupBy("h1", "h2").agg(
        F.min(F.struct("id", "line", "ends")).alias("first")).select("h1", "h2", "first.*"), "firsts")
    # Only lines that share an end with another can be within one edit of it.
    ends = firsts.select("id", "line", F.explode("ends").alias("end"))
    shared = ends.groupBy("end").agg(F.count("*").alias("n")).where("n > 1").select("end")
    partners = ends.join(shared, "end").select("id", "line").distinct()
    # Lines are shuffled as they are; lists of their words would take more than twice the room.
    chosen = rows.join(partners, ["id", "line"]).groupBy("id", "line").agg(F.max("line_text").alias("line_text")).orderBy("id", "line")
    chosen = written(chosen.select("id", "line", F.split("line_text", " ").alias("words"), F.monotonically_increasing_id().alias("place")), "chosen")
    variants = _variants(chosen.select("place", "words"))
    groups = variants.groupBy("variant").agg(F.min("place").alias("earliest"), F.max("place").alias("last")).where("earliest < last")
    pairs = variants.join(groups, "variant").where("place > earliest").select("place", "earliest").distinct()
    earlier = chosen.select(F.col("place").alias("earliest"), F.col("words").alias("earlier"))
    near_repeats = (pairs.join(chosen, "place").join(earlier, "earliest").where(_one_edit("words", "earlier"))
                    .select("id", "line").distinct().withColumn("near", F.lit(True)))
    known = firsts.select("h1", "h2", F.col("id").alias("first_id"), F.col("line").alias("first_line")).join(
        near_repeats.select(F.col("id").alias("first_id"), F.col("line").alias("first_line"), "near"), ["first_id", "first_line"], "left")
    repeats = (lines.join(known, ["h1", "h2"])
               .where("near or id != first_id or line != first_line")
               .groupBy("id").agg(F.array_sort(F.collect_set("line")).alias("repeated")))
    return docs.select(F.col(doc_id), F.coalesce(F.size(F.split(text, "\n")), F.lit(0)).alias("n_lines")).join(
        repeats, F.col(doc_id) == F.col("id"), "left").select(
        doc_id, "n_lines", F.coalesce("repeated", F.expr("cast(array() as array<int>)")).alias("repeated"))


def drop_lines(docs: DataFrame, repeats: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the lines that ``repeats`` lists; ids have to be unique there."""
    listed = repeats.where(F.size("repeated") > 0).select(F.col(doc_id).alias("_id"), "repeated")
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains("repeated", i)), "\n")
    return docs.join(listed, F.col(doc_id) == F.col("_id"), "left").withColumn(
        text, F.when(F.col("repeated").isNull(), F.col(text)).otherwise(kept)).drop("_id", "repeated")


def document_line_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which lines of each document of ``documents`` repeat an earlier line."""
    return repeated_lines(spark.read.parquet(f"{sf_dir}/documents.parquet"))
