"""Mixing the sources of a corpus to target weights.

Every document gets a random key from its id. Within a source, the documents
stand in the order of their keys, and the running total of their words says
where the source's budget ends. The source is taken in whole epochs as often as
it fits; of one more epoch, the documents up to the budget are taken, the last
of them in part. The order never changes, so every run takes the same words.

No source is ever ordered in one task. Keys are uniform, so their leading bits
cut each source into ranges of near equal size. The ranges' totals give what
stands before each, and only the documents of one range are ordered together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.plans.materialize import materialize

# Leading bits of a key that name its range: 4,096 ranges in a source.
RANGE_BITS = 12
# What stands between words: the blank, and tab to carriage return.
SPACE = r"\x20\x09-\x0D"


def word_count(text: str = "text") -> F.Column:
    """Number of words in a text; 0 if it is null. Each word is replaced by one
    letter, so the count needs no list of words, however long the text is."""
    bare = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), f"^[{SPACE}]+", "")
    return F.length(F.regexp_replace(bare, f"[^{SPACE}]++[{SPACE}]*+", "x")).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``(source, source_size, target)`` for the sources and sizes of ``sizes``.

    The sources in order, null last, have ``weights``, repeated as needed. The
    targets add up to ``share`` times all sizes, as far as no target may be above
    ``most`` times its source's size. What a source can't take goes to the others
    by weight.

    Sources that are full come first if ordered by the share at which they fill
    up. So one pass over running totals finds them all, without repeated rounds.
    ``sizes`` has one row per source; only that table is ordered as a whole.
    """
    everything = Window.partitionBy()
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (number % len(weights) + 1).cast("int"))
    before = Window.orderBy("fills_at", "number").rowsBetween(Window.unboundedPreceding, -1)
    limit = F.col("source_size") * float(most)

    def left(total: F.Column, column: F.Column) -> F.Column:
        """What is left of a total after the sources that fill up earlier."""
        return total - F.coalesce(F.sum(column).over(before), F.lit(0.0))

    level = (left(F.sum("source_size").over(everything) * float(share), limit)
             / left(F.sum("weight").over(everything), F.col("weight")))
    # The first source that does not fill up sets the share of all behind it.
    first_open = F.min(F.when(F.col("fills_at") > F.col("level"), F.struct("fills_at", "number", "level")))
    return (sizes.withColumn("number", number).withColumn("weight", weight)
            .withColumn("fills_at", limit / F.col("weight"))
            .withColumn("level", level)
            .withColumn("shared", first_open.over(everything)["level"])
            .select("source", "source_size",
                    F.when(F.col("fills_at") > F.col("level"), F.col("shared") * F.col("weight"))
                    .otherwise(limit).alias("target")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2,
                seed: int = 0, range_bits: int = RANGE_BITS) -> DataFrame:
    """How many words of each row of ``docs`` (``doc_id``, ``source``, ``text``) the mix takes.

    Words are what stands between blanks, tabs and line ends. See
    :func:`source_targets` for ``weights``, ``share`` and ``most``.

    Returns one row per row of ``docs``: ``doc_id``, ``source``, ``size`` (its
    words), ``source_size``, ``target`` (its source's), ``taken`` (words taken,
    repeats counted), ``epochs`` (times it is taken whole) and ``part`` (words
    taken once more from its beginning). A source's ``taken`` add up to its target,
    rounded down. A null text has no words, and nothing of it is taken. Null is a source
    of its own. Rows that repeat a ``doc_id`` count each; rows without one are
    placed by their text. Other columns are ignored.
    """
    key = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text")), F.lit(seed))
    sized = materialize(docs.select("doc_id", "source", word_count().alias("size"), key.alias("key"))
                        .withColumn("range", F.shiftright("key", 64 - range_bits)))
    parts = sized.groupBy("source", "range").agg(F.sum("size").alias("held"))
    targets = source_targets(parts.groupBy("source").agg(F.sum("held").alias("source_size")), weights, share, most)
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    begins = (parts.withColumn("begin", F.coalesce(F.sum("held").over(earlier), F.lit(0)))
              .join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
              .select(F.col("source").alias("s"), F.col("range").alias("r"), "begin", "source_size", "target",
                      F.floor("target").alias("budget")))
    inside = (Window.partitionBy("source", "range").orderBy("key", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, 0))
    placed = (sized.withColumn("ends", F.sum("size").over(inside))
              .join(begins, F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r"))))
    epochs = F.when(F.col("source_size") > 0, F.expr("budget div source_size")).otherwise(F.lit(0))
    left = F.col("budget") - F.col("epochs") * F.col("source_size")
    part = F.greatest(F.lit(0), F.least("size", left - (F.col("begin") + F.col("ends") - F.col("size"))))
    return (placed.withColumn("epochs", epochs).withColumn("part", part)
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("epochs") * F.col("size") + F.col("part")).alias("taken"), "epochs", "part"))


def mixed_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as ``mix`` (of :func:`mix_sources`) takes them.

    ``docs`` needs unique ids. Column ``epoch`` counts from 0. A document taken in part comes with
    its first words only, as they stand in the text. Documents of which nothing is
    taken are left out.
    """
    plan = mix.where("taken > 0").select(F.col("doc_id").alias("_id"), F.col("epochs").alias("_epochs"),
                                         F.col("part").alias("_part"), F.col("size").alias("_size"))
    epochs = F.sequence(F.lit(0), F.col("_epochs") - F.when(F.col("_part") > 0, 0).otherwise(1))
    taken = docs.join(plan, F.col("doc_id") == F.col("_id")).withColumn("epoch", F.explode(epochs))
    # Each piece is a word and the space behind it; space before the first word goes.
    pieces = F.split(F.regexp_replace("text", f"^[{SPACE}]+", ""), f"(?<=[{SPACE}])(?=[^{SPACE}])")
    first_words = F.array_join(F.slice(pieces, F.lit(1), F.col("_part").cast("int")), "")
    cut = (F.col("epoch") == F.col("_epochs")) & (F.col("_part") < F.col("_size"))
    return taken.withColumn("text", F.when(cut, first_words).otherwise(F.col("text"))).select(*docs.columns, "epoch")
