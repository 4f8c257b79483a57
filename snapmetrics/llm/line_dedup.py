"""Remove lines that stood in an earlier document or line, as exact copies or with one word changed.

Lines within one word of each other are found by their deletion neighbourhood: of every
line, all variants with one word left out are hashed, and lines with an equal variant meet.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from .stored import only_marked, stored

#: How two lines may share a variant: both lack one word at the same place, or one lacks a word that the other never had.
_CHANGED, _SHORTER, _WHOLE = range(3)


def _ends(line: Column, words: Column, least: int) -> Column:
    """Hashes of a line's first and last words, half of it at most.

    One changed word leaves one of the two whole, so only lines that share one can be near.
    The number of words taken is a power of two; a line at the border of two lengths has both.
    """

    def pair(size: Column) -> list[Column]:
        return [F.xxhash64(F.call_function("substring_index", line, F.lit(" "), n), n) for n in (size, -size)]

    level = F.floor(F.log2(words)).cast("int")
    size = F.pow(2, level - 1).cast("int")
    border = 2 * size == words
    both = F.array(*pair(size), *pair((size / 2).cast("int")))
    return F.when(words < least, F.array().cast("array<bigint>")).when(border & (words > least), both).otherwise(F.array(*pair(size)))


def _lines(docs: DataFrame, key: str, text: str, least_chars: int) -> DataFrame:
    lines = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("body"), F.posexplode(F.split(text, "\n")).alias("no", "line"))
    words = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" "), F.lit(""))) + 1
    lines = lines.withColumn("words", words).where(F.char_length(F.btrim("line", F.lit(" \t\r"))) >= max(1, least_chars))
    return lines.select(F.xxhash64("line", F.lit(1)).alias("line_id"), F.struct("key", "body", "no").alias("place"), "line", "words")


def _same_words(a: Column, b: Column) -> Column:
    """Number of words that two lists share from their start on."""
    found = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
    return F.when(found == 0, F.size(a)).otherwise(found - 1)


def _nearest(slots: DataFrame, among: Column) -> DataFrame:
    """``id`` of every undecided line that has earlier lines near it ``among`` the given ones, and the first of them as ``other``."""
    first = slots.where(among).groupBy("variant").agg(*(F.min(F.when(F.col("kind") == kind, F.col("id"))).alias(f"first_{kind}") for kind in (_CHANGED, _SHORTER, _WHOLE)))
    partner = {_CHANGED: _CHANGED, _SHORTER: _WHOLE, _WHOLE: _SHORTER}
    other = F.coalesce(*(F.when(F.col("kind") == kind, F.col(f"first_{fits}")) for kind, fits in partner.items()))
    return slots.where("not kept").join(first, "variant").select("id", other.alias("other")).where("other < id").groupBy("id").agg(F.min("other").alias("other"))


def _near_kept(slots: DataFrame) -> DataFrame:
    """Lines (``id``) to remove, each with a line near it that stays (``other``).

    In each round, lines without earlier ones near them stay, and those near them go. What
    is left is near removed lines only and is looked at again.
    """
    slots, gone = slots.withColumn("kept", F.lit(False)), []
    while True:
        waiting = _nearest(slots, F.lit(True)).select("id", F.lit(True).alias("waits"))
        slots = stored(slots.join(waiting, "id", "left").select("variant", "id", "kind", (F.col("kept") | F.col("waits").isNull()).alias("kept")), "line-variants")
        gone.append(stored(_nearest(slots, F.col("kept")), "gone-lines"))
        if gone[-1].isEmpty():
            return reduce(DataFrame.unionByName, gone)
        slots = slots.join(gone[-1].select("id"), "id", "left_anti")


def _near_lines(first: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines (``line_id``) that have an earlier line, which stays, within one inserted, removed or changed word."""
    ends = first.select("line_id", F.explode("ends").alias("end")).repartition("end")
    shared = ends.groupBy("end").agg(F.count("line_id").alias("n")).where("n > 1").select("end")
    wanted = stored(ends.join(shared, "end").select("line_id").distinct(), "wanted-lines")
    found = only_marked(lines.select("line_id", "place", "line"), wanted, "line_id").join(wanted, "line_id")
    found = stored(found.groupBy("line_id").agg(F.min("place").alias("place"), F.any_value("line").alias("line")), "near-lines")
    # From here on a line's number says where it stands: earlier lines have smaller ones.
    lines = stored(found.orderBy("place").select(F.monotonically_increasing_id().alias("id"), "line_id", F.split("line", " ").alias("words")), "near-lines")

    words = lines.select("id", "words").repartition("id").select("id", F.size("words").alias("n"), F.posexplode("words").alias("i", "word"))
    line = Window.partitionBy("id")
    here, moved = F.xxhash64("word", "i"), F.xxhash64("word", F.col("i") - 1)
    before = F.coalesce(F.bit_xor(here).over(line.orderBy("i").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    after = F.coalesce(F.bit_xor(moved).over(line.orderBy(F.desc("i")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = words.select("id", "n", "i", before.bitwiseXOR(after).alias("left_out"), before.bitwiseXOR(here).alias("upto"))
    # A changed word: both lines lack the same place. A removed word: a variant equals a whole line.
    hashes = {
        _CHANGED: F.xxhash64("left_out", "n", "i"),
        _SHORTER: F.xxhash64("left_out", F.col("n") - 1),
        _WHOLE: F.when(F.col("i") == F.col("n") - 1, F.xxhash64("upto", "n")),
    }
    tagged = F.array(*(F.struct(value.alias("variant"), (F.col("id") * 3 + kind).alias("member")) for kind, value in hashes.items()))
    variants = left.select(F.explode(F.filter(tagged, lambda x: x["variant"].isNotNull())).alias("v")).select("v.*").repartition("variant")
    kind = F.col("member") % 3
    changed, shorter, whole = (F.count_if(kind == k) for k in (_CHANGED, _SHORTER, _WHOLE))
    shared = variants.groupBy("variant").agg(((changed > 1) | ((shorter > 0) & (whole > 0))).alias("shared")).where("shared").select("variant")
    slots = stored(variants.join(shared, "variant").select("variant", F.expr("member div 3").alias("id"), kind.alias("kind")), "line-variants")
    pairs = _near_kept(slots)
    mine, theirs = lines.select("id", "line_id", F.col("words").alias("a")), lines.select(F.col("id").alias("other"), F.col("words").alias("b"))
    checked = pairs.join(mine, "id").join(theirs, "other")
    same = _same_words(F.col("a"), F.col("b")) + _same_words(F.reverse("a"), F.reverse("b"))
    return checked.where(same >= F.greatest(F.size("a"), F.size("b")) - 1).select("line_id")


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", least_chars: int = 1, least_words: int = 8) -> DataFrame:
    """Numbers (from 0) of the lines to remove, as ``repeated`` per ``key`` and hash of the text (``body``).

    A line goes if an equal line stands earlier, or if both have at least ``least_words`` words (2 or more) and one
    inserted, removed or changed word separates it from an earlier line that stays. Earlier means a smaller key
    (NULL first) or, within a text, a smaller number. Blank lines and those of fewer than ``least_chars``
    characters always stay; raise it to keep short headings, brackets of program code and the like.
    """
    lines = _lines(docs, key, text, least_chars)
    first = lines.select("line_id", "place", _ends(F.col("line"), F.col("words"), least_words).alias("ends"))
    first = stored(first.groupBy("line_id").agg(F.min("place").alias("place"), F.any_value("ends").alias("ends"), F.count("*").alias("n")).where("n > 1 or size(ends) > 0"), "first-lines")
    near = _near_lines(first, lines).withColumn("near", F.lit(True))
    gone = first.select("line_id", F.col("place").alias("first_place"), "n").join(near, "line_id", "left").where("n > 1 or near")
    places = lines.select("line_id", "place").join(gone, "line_id")
    places = places.where(F.col("near").isNotNull() | (F.col("place") != F.col("first_place")))
    return places.groupBy("place.key", "place.body").agg(F.collect_set("place.no").alias("repeated"))


def without_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", least_chars: int = 1, least_words: int = 8) -> DataFrame:
    """``docs`` with each text's repeated lines removed, and the number of them as ``lines_removed``.

    See :func:`repeated_lines`. NULL and empty texts stay as they are, a text made of
    repeated lines only becomes empty. Rows with the same key and text are one document
    and keep the same lines. A column named ``lines_removed`` is replaced.
    """
    gone = repeated_lines(docs, key, text, least_chars, least_words).select(F.col("key").alias("gone_key"), F.col("body").alias("gone_body"), "repeated")
    columns = [F.col(f"own.{c}").alias(c) for c in docs.columns if c not in (text, "lines_removed")]
    rows = docs.select(F.struct("*").alias("own"), F.col(key).alias("own_key"), F.xxhash64(text).alias("own_body"))
    joined = rows.join(gone, rows["own_key"].eqNullSafe(gone["gone_key"]) & (rows["own_body"] == gone["gone_body"]), "left")
    kept = F.array_join(F.filter(F.split(f"own.{text}", "\n"), lambda _, i: ~F.array_contains("repeated", i)), "\n")
    result = joined.select(*columns, F.when(F.col("repeated").isNull(), F.col(f"own.{text}")).otherwise(kept).alias(text), F.coalesce(F.size("repeated"), F.lit(0)).alias("lines_removed"))
    return result.select(*(c for c in docs.columns if c != "lines_removed"), "lines_removed")
