"""Mixing the documents of several sources to target weights.

Each source's documents are shuffled and laid end to end, counted in words, and
cut into blocks of equal length; where a source is to be used more than once,
its line is repeated. The mixture is a schedule of slots, one per block. Slot
``k`` takes the ``k``-th van der Corput point (the binary digits of ``k``
mirrored), and the source in whose share of the cumulative weights that point
falls. These points are spread evenly at every moment, so each stretch of the mixture
has the sources in their proportions. The n-th slot of a source gets its n-th block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.running import sum_before
from tickwise.session import checkpoint_root

BLOCK_WORDS = 4096
SEED = 17
_BUCKETS = 1024


def word_count(text: Column) -> Column:
    """Words between white space (space and the control characters 9 to 13); null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Words to take from each source: ``source, source_no, source_size, target``.

    The sources of ``sizes(source, size)``, in the order of their names with null last, have
    the given weights in turn. Together they give ``share`` times all words, but none more than ``most``
    times its own; what it can't give is shared among the others by weight. There is
    one row per source, so the windows below stay small.
    """
    ordered = Window.orderBy(F.asc_nulls_last("source"))
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("source_no", F.row_number().over(ordered))
               .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                  (F.col("source_no") - 1) % len(weights) + 1).cast("double"))
               .withColumn("cap", F.lit(float(most)) * F.col("source_size")))
    # With sources in the order in which a growing level (target = weight * level) reaches their caps, each row's
    # level is the one that holds if just the sources before it are at their caps. The true level is the largest.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    before, onwards, every = (filling.rowsBetween(Window.unboundedPreceding, -1),
                              filling.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy())
    left = F.lit(float(share)) * F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    return (sources.withColumn("_level", left / F.sum("weight").over(onwards))
            .withColumn("target", F.least("cap", F.col("weight") * F.max("_level").over(every)))
            .select("source", "source_no", "source_size", "target"))


def _slots(sources: DataFrame) -> DataFrame:
    """The schedule: ``slot, source_no, block`` for every block of every source."""
    spark = sources.sparkSession
    count = sources.agg(F.sum("blocks")).first()[0] or 0
    bits = max(1, int(count - 1).bit_length())
    width = max(1, count // _BUCKETS)
    shares = sources.filter("blocks > 0").select(
        "source_no", "first_cell", (F.col("first_cell") + F.col("blocks")).alias("end_cell"),
        F.explode(F.sequence(F.floor(F.col("first_cell") / width),
                             F.floor((F.col("first_cell") + F.col("blocks") - 1) / width))).alias("range"))
    mirrored = F.conv(F.reverse(F.lpad(F.bin("id"), bits, "0")), 2, 10).cast("long")
    slots = (spark.range(1 << bits).select(F.col("id").alias("slot"), mirrored.alias("cell"))
             .filter(F.col("cell") < count).withColumn("range", F.floor(F.col("cell") / width))
             .join(shares, "range")
             .filter((F.col("cell") >= F.col("first_cell")) & (F.col("cell") < F.col("end_cell")))
             .select("slot", "source_no"))
    return sum_before(slots, "source_no", F.shiftright("slot", 14), ["slot"], F.lit(1), "block")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5,
                most: int = 2, number: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The mixture of ``docs(doc_id, text, source)`` and its documents.

    Mixture: ``slot, row, doc_id, first_word, words``, the stretches of documents in each slot.
    Documents: ``row, doc_id, size, source, source_size, target, taken, first_slot``, a row for every input row.
    ``first_slot`` is where the schedule first uses it; null if it never does.
    Null and blank texts have no words and are never taken; a null source is a source of its own. Repeated rows
    count as documents of their own. Equal input gives an equal mixture. ``row`` is the column ``number`` of ``docs``,
    which differs in every row, or else a new number.
    """
    checkpoint_root(docs.sparkSession)
    own = [] if number is None else [F.col(number).alias("row")]
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), *own).checkpoint()
    ended = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    sources = (source_targets(sized, weights, share, most)
               .withColumn("words_due", F.round("target").cast("long"))
               .withColumn("blocks", F.ceil(F.col("words_due") / BLOCK_WORDS))
               .withColumn("first_cell", F.coalesce(F.sum("blocks").over(ended), F.lit(0))).checkpoint())
    known = sources.withColumnRenamed("source", "_source")
    rows = ((sized if own else sized.withColumn("row", F.monotonically_increasing_id()))
            .join(known, F.col("source").eqNullSafe(F.col("_source"))).drop("_source").checkpoint())
    shuffled = F.xxhash64(F.lit(SEED), "doc_id")
    lined = sum_before(rows.filter("size > 0").withColumn("_order", shuffled), "source_no",
                       F.pmod(F.col("_order"), F.lit(_BUCKETS)), ["_order", "doc_id", "size", "row"],
                       F.col("size"), "start")
    block = F.lit(BLOCK_WORDS)
    pieces = (lined.withColumn("_turn", F.explode(F.sequence(F.lit(0), F.lit(most - 1))))
              .withColumn("_from", F.col("start") + F.col("_turn") * F.col("source_size"))
              .withColumn("_to", F.least(F.col("_from") + F.col("size"), F.col("words_due")))
              .filter(F.col("_to") > F.col("_from"))
              .withColumn("block", F.explode(F.sequence(F.floor(F.col("_from") / block),
                                                        F.floor((F.col("_to") - 1) / block))))
              .withColumn("_begin", F.greatest("_from", F.col("block") * block))
              .select("source_no", "block", "row", "doc_id", (F.col("_begin") - F.col("_from")).alias("first_word"),
                      (F.least("_to", (F.col("block") + 1) * block) - F.col("_begin")).alias("words")))
    mixture = _slots(sources).join(pieces, ["source_no", "block"]).select("slot", "row", "doc_id", "first_word", "words")
    taken = mixture.groupBy("row").agg(F.sum("words").alias("taken"), F.min("slot").alias("first_slot"))
    documents = rows.join(taken, "row", "left").select(
        "row", "doc_id", "size", "source", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"),
        "first_slot")
    return mixture, documents
