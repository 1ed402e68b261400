"""Spellings of one name: those that differ by case or by one typing slip, and the main one among them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlake.operators.components import connected_components, join_counted

#: Shorter names are too alike for a slip to say anything.
LEAST_CHARACTERS = 6


def _print(text: Column) -> Column:
    return F.struct(F.xxhash64(F.lit(1), text).alias("a"), F.xxhash64(F.lit(2), text).alias("b"))


def _is_digit(character: Column) -> Column:
    return character.between("0", "9")


def slip_links(names: DataFrame) -> DataFrame:
    """Links (`a`, `b`) that join all distinct names (`node`, `low`) that are one slip apart.

    A slip is one character added, missing or replaced, or two neighbours swapped;
    it never changes the digits read in order, so `promo_2024` and `promo_2025` stay apart.

    No two names are compared. Each one lists what it becomes with a character left
    out. Names that become the same at the same place differ by a replacement, and
    one that becomes another name has a character more. A swap is looked up in the
    same way. Names that share an entry are linked with one of them, not with each
    other. The entries grow with a name's length, and the time to list them with its square.
    """
    low, length = F.col("low"), F.char_length("low")

    def at(i: Column) -> Column:
        return low.substr(i, F.lit(1))

    def swapped(i: Column) -> Column:
        return F.concat(low.substr(F.lit(1), i - 1), at(i + 1), at(i), low.substr(i + 2, length))

    def entry(place: Column, text: Column, is_name: bool) -> Column:
        return F.struct(place.alias("place"), text.alias("text"), F.lit(is_name).alias("is_name"))

    whole = F.lit(0)
    shorter = F.transform(
        F.filter(F.sequence(F.lit(1), length), lambda i: ~_is_digit(at(i))),
        lambda i: F.struct(i.alias("place"), _print(F.concat(low.substr(F.lit(1), i - 1), low.substr(i + 1, length))).alias("text")),
    )
    # Of two names that differ by a swap, only the one with the larger character first looks for the other.
    swaps = F.filter(F.sequence(F.lit(1), length - 1), lambda i: (at(i) > at(i + 1)) & ~(_is_digit(at(i)) & _is_digit(at(i + 1))))
    entries = F.concat(
        F.array(entry(whole, _print(low), True)),
        F.transform("shorter", lambda s: entry(whole, s["text"], False)),
        F.transform("shorter", lambda s: entry(s["place"], s["text"], False)),
        F.transform(swaps, lambda i: entry(whole, _print(swapped(i)), False)),
    )
    listed = names.filter(length >= LEAST_CHARACTERS).withColumn("shorter", shorter).select("node", F.inline(entries))
    centre = F.min(F.when(F.col("is_name") | (F.col("place") > 0), F.col("node"))).over(Window.partitionBy("place", "text"))
    return listed.select(F.col("node").alias("a"), centre.alias("b")).filter("a <> b").distinct()


def main_names(rows: DataFrame, name: str) -> DataFrame:
    """Each distinct text of the column ``name`` with the main spelling of its group.

    Names are linked if they are equal in lower case, or if both have six characters or
    more and are one slip apart (see ``slip_links``); links through other names count.
    The main name is the one with the most rows, and of equal ones the smallest by
    code point. Returns ``name``, ``main_name`` and ``rows``; NULL names are left out.
    """
    counted = rows.filter(F.col(name).isNotNull()).groupBy(F.col(name).alias("name")).agg(F.count(F.lit(1)).alias("rows"))
    counted = counted.withColumn("low", F.lower("name")).checkpoint()
    lowered = counted.select("low").distinct().withColumn("node", F.monotonically_increasing_id()).checkpoint()
    rooted = lowered.join(connected_components(slip_links(lowered)).select("node", "root"), "node", "left")
    spelled = counted.join(rooted.select("low", F.coalesce("root", "node").alias("root")), "low")
    best = F.min(F.struct((-F.col("rows")).alias("order"), "name"))
    groups = spelled.groupBy("root").agg(best.alias("best"), F.count(F.lit(1)).alias("n")).select("root", F.col("best.name").alias("main_name"), "n")
    return join_counted(spelled, groups.checkpoint(), "root").select(F.col("name").alias(name), "main_name", "rows")
