"""Exact duplicates by sorting the corpus on its content.

A row's place in the sort order is its text's opening characters, then the
text's SHA-256, then a hash of the row's identifier. Borders drawn from a sample
of these places cut the order into ranges, one a task, which sorts its rows with
spilling. Equal texts become neighbours; comparing neighbours in full finds each
group and the row that stays.

As the identifier is part of the place, borders also cut through a text with very
many copies, so no task gets all of them. Such a text is the border's own, so the
borders name every text that lies in several ranges, and the pieces of these texts
are put together from one row a piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Characters of the text that lead the sort order.
OPENING = 32
#: Sampled rows per range; places take about 150 bytes each on Spark's driver.
SAMPLED = 40

#: Columns that ``mark_copies`` adds.
KEEP_ID, GROUP_SIZE, KEPT, DIGEST = "__keep_id", "__group_size", "__kept", "__sha256"


def _borders(placed: DataFrame, ranges: int, seed: int = 7) -> tuple[list[str], list[str]]:
    """Up to ``ranges`` - 1 places that cut the rows into about equal ranges, and the digests of their texts."""
    share = min(1.0, SAMPLED * ranges / max(placed.count(), 1))
    sample = placed.select("__at", DIGEST).sample(share, seed).orderBy("__at").collect()
    chosen = {r["__at"]: r[DIGEST] for r in (sample[len(sample) * i // ranges] for i in range(1, ranges) if sample)}
    return list(chosen), sorted(set(chosen.values()))


def _range(borders: list[str]) -> Column:
    """Number of borders at or below the row's place, by binary search."""
    steps = [1 << k for k in reversed(range(len(borders).bit_length()))]
    if not steps:
        return F.lit(0)
    return F.aggregate(
        F.lit(steps), F.lit(0), lambda n, step: F.when(F.get(F.lit(borders), n + step - 1) <= F.col("__at"), n + step).otherwise(n)
    )


def mark_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest", normalise=None, ranges: int | None = None
) -> DataFrame:
    """Add to every row of ``docs`` its group of equal texts and whether it stays.

    ``keep`` is ``smallest`` or ``largest``: the identifier that stays.
    ``normalise`` maps the text column to the text that is compared; by default
    texts are compared as they are. ``ranges`` is the number of sorting tasks, by
    default the session's number of shuffle partitions.

    A null text counts as empty, and all empty texts are equal. Rows without an
    identifier stay only in a group that has no identifier at all. Of repeated
    rows with the winning identifier exactly one stays. An empty table gives an
    empty result. All columns of ``docs`` are returned unchanged. Equal texts
    with one and the same identifier are always sorted by one task.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    text: Column = F.coalesce(F.col(text_col), F.lit(""))
    text = normalise(text) if normalise else text
    identifier = F.col(id_col)
    placed = docs.withColumn(DIGEST, F.sha2(text.cast("binary"), 256)).withColumn(
        "__at", F.concat(F.substring(text, 1, OPENING), DIGEST, F.lpad(F.hex(F.xxhash64(id_col)), 16, "0"))
    )
    borders, cut = _borders(placed, ranges or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    equal = Window.partitionBy("__range", F.substring(text, 1, OPENING), DIGEST, text).orderBy(
        identifier.desc_nulls_last() if keep == "largest" else identifier.asc_nulls_last()
    )
    whole = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def in_pieces(rows: DataFrame) -> DataFrame:
        """``rows`` in content order, with winner and size of the equal texts in the same range."""
        ranged = rows.withColumn("__range", _range(borders)).repartitionById(len(borders) + 1, "__range")
        return ranged.withColumns({
            "__first": F.first(id_col).over(whole), "__equal": F.count("*").over(whole), "__place": F.row_number().over(equal),
        })

    best = F.max if keep == "largest" else F.min
    joined = (
        in_pieces(placed.where(F.col(DIGEST).isin(cut))).where("__place = 1")
        .groupBy(DIGEST).agg(best("__first").alias("__best"), F.sum("__equal").alias("__rows"))
    )
    return (
        in_pieces(placed)
        .join(F.broadcast(joined), DIGEST, "left")  # at most one row a border
        .withColumn(KEEP_ID, F.when(F.col("__rows").isNull(), F.col("__first")).otherwise(F.col("__best")))
        .withColumn(GROUP_SIZE, F.coalesce("__rows", "__equal"))
        .withColumn(KEPT, (F.col("__place") == 1) & identifier.eqNullSafe(F.col(KEEP_ID)))
        .select(*docs.columns, KEEP_ID, GROUP_SIZE, KEPT, DIGEST)
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """One whole row of each group of equal texts."""
    return mark_copies(docs, id_col, text_col, keep).where(KEPT).select(*docs.columns)
