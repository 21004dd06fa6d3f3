"""Mix sources to target weights by Sainte-Laguë apportionment of equal-token blocks.

Each source's words form one line in a seeded order of its documents, cut into
blocks of equal length. Seats of the mix go to the sources with the highest
quotients target / (2k - 1), one block a seat, so any run of seats holds the
sources in proportion; equal runs are the shards. A seeded order of a source's
blocks says which of them its seats take: all of them once before any twice.
Sources too small for these blocks are apportioned among themselves, in smaller
ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Blocks that the sources apportioned together are cut into, unless that leaves all of them too few.
BLOCKS = 65_536
#: Blocks that a source has and is due at least, if they are longer than a word.
LEAST = 256
#: Blocks whose plan, of some 50 bytes each, may be sent to every task.
SENT_BLOCKS = 400_000
#: Ranges of the seeded order in which a source's words are numbered apart.
RANGES = 1024

SIZE, SOURCE_SIZE, TARGET, TAKEN = "__size", "__source_size", "__target", "__taken"
#: Words of the source before the row, and words the mix takes of the whole source.
START, SOURCE_TAKEN = "__start", "__source_taken"
#: Words in a block of the source.
_LENGTH = "__length"
#: The source with a mark in front; empty for a null source, which sorts last.
_KEY = "__source"
_EVERYTHING = (Window.unboundedPreceding, Window.unboundedFollowing)


def word_count(text: str) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: int) -> DataFrame:
    """Words each source should give: its target beside its size.

    ``sizes`` has one row a source. By code point, null last, the sources take
    ``weights`` in turn and share ``share`` times all words. No target is above
    ``most`` times its source's size; the excess goes to the others by weight.
    So target = min(cap, level * weight), and running sums over the sources in
    the order in which they reach their caps give the level.
    """
    by_name = Window.orderBy(F.col(_KEY) == "", _KEY)
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    filling = Window.orderBy(F.col("__cap") / F.col("__weight"), _KEY)
    capped = F.sum("__cap").over(filling.rowsBetween(Window.unboundedPreceding, -1))
    open_weight = F.sum("__weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    over_all = Window.orderBy(F.lit(0)).rowsBetween(*_EVERYTHING)
    is_open = F.col("__cap") / F.col("__weight") > F.col("__level")
    return (
        sizes.withColumns({
            "__weight": F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn),
            "__cap": F.col(SOURCE_SIZE) * float(most),
            "__budget": F.sum(SOURCE_SIZE).over(over_all) * float(share),
        })
        .withColumn("__level", (F.col("__budget") - F.coalesce(capped, F.lit(0.0))) / open_weight)
        .withColumn("__level", F.max(F.when(is_open, F.col("__level"))).over(over_all))
        .withColumn(TARGET, F.least("__cap", F.col("__level") * F.col("__weight")))
        .select(_KEY, SOURCE_SIZE, TARGET)
    )


def with_block_lengths(targets: DataFrame) -> DataFrame:
    """``targets`` with the length of each source's blocks.

    Going down from the largest sources, a length serves as long as the sources
    have and are due ``LEAST`` such blocks; the rest share a shorter one. So a
    source's blocks are short beside its target however large the others are.
    """
    reach = F.when(F.col(TARGET) > 0, F.least(SOURCE_SIZE, TARGET)).otherwise(F.col(SOURCE_SIZE))
    bits = F.length(F.bin(F.ceil(reach)))
    words = dict(targets.groupBy(bits).agg(F.sum(SOURCE_SIZE)).collect())  # 64 rows at most
    left, length, lengths = sum(words.values()), 0, {}
    for n in sorted(words, reverse=True):
        smallest = 2 ** (n - 1)
        if not length or smallest < LEAST * length:
            length = max(1, min(-(-left // BLOCKS), smallest // LEAST))
        lengths[n] = length
        left -= words[n]
    return targets.withColumn(_LENGTH, F.element_at(F.array(*[F.lit(lengths.get(n, 1)).cast("long") for n in range(1, 65)]), bits))


def allocate_seats(targets: DataFrame, shards: int, most: int) -> DataFrame:
    """The seats of the mix by falling quotient: source, number in its source, shard.

    Sources with blocks of one length are apportioned together. A source has at
    most ``most`` seats a block. The rows of a source and shard are that shard's
    integer quota.
    """
    blocks = F.ceil(F.col(SOURCE_SIZE) / F.col(_LENGTH)).cast("int")
    together = Window.partitionBy(_LENGTH)
    place = F.row_number().over(together.orderBy((F.col(TARGET) / (2 * F.col("__seat") - 1)).desc(), _KEY))
    seats = F.col("__seats")
    return (
        targets.where(F.col(SOURCE_SIZE) > 0)
        .withColumn("__seats", F.round(F.sum(TARGET).over(together) / F.col(_LENGTH)))
        .select(_KEY, _LENGTH, "__seats", TARGET, F.explode(F.sequence(F.lit(1), blocks * most)).alias("__seat"))
        .withColumn("__place", place)
        .where(F.col("__place") <= seats)
        .select(_KEY, "__seat", F.floor((F.col("__place") - 1) * shards / seats).alias("__shard"))
    )


def fill_shards(targets: DataFrame, seats: DataFrame, seed: int) -> DataFrame:
    """The block that each seat takes: source, shard and block.

    The seats of a source go through its blocks in a seeded order, and through all of them before any comes again.
    """
    blocks = F.ceil(F.col(SOURCE_SIZE) / F.col(_LENGTH)).cast("int")
    shuffled = Window.partitionBy(_KEY).orderBy(F.xxhash64(F.lit(seed), _KEY, "__block"), "__block")
    order = targets.where(F.col(SOURCE_SIZE) > 0).select(_KEY, F.explode(F.sequence(F.lit(0), blocks - 1)).alias("__block"))
    order = order.select(_KEY, "__block", (F.row_number().over(shuffled) - 1).alias("__turn"))
    turns = seats.join(targets.select(_KEY, blocks.alias("__blocks")), _KEY).withColumn("__turn", (F.col("__seat") - 1) % F.col("__blocks"))
    return turns.join(order, [_KEY, "__turn"]).select(_KEY, "__shard", "__block")


def choose_blocks(targets: DataFrame, filled: DataFrame) -> DataFrame:
    """How often the shards take each block, and the words they take before that block and of the source."""
    blocks = F.ceil(F.col(SOURCE_SIZE) / F.col(_LENGTH)).cast("int")
    taken = filled.groupBy(_KEY, "__block").agg(F.count("*").alias("__turns"))
    words = F.least(F.col(_LENGTH), F.col(SOURCE_SIZE) - F.col("__block") * F.col(_LENGTH))
    earlier = Window.partitionBy(_KEY).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    return (
        targets.where(F.col(SOURCE_SIZE) > 0)
        .select(_KEY, _LENGTH, SOURCE_SIZE, F.explode(F.sequence(F.lit(0), blocks - 1)).alias("__block"))
        .join(taken, [_KEY, "__block"], "left")
        .withColumn("__turns", F.coalesce("__turns", F.lit(0)))
        .withColumn("__before", F.coalesce(F.sum("__turns").over(earlier), F.lit(0)) * F.col(_LENGTH))
        .withColumn(SOURCE_TAKEN, F.sum(F.col("__turns") * words).over(Window.partitionBy(_KEY)))
        .select(_KEY, "__block", "__turns", "__before", SOURCE_TAKEN)
    )


def mix_sources(
    sized: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: int = 2,
    shards: int = 64,
    seed: int = 20,
) -> DataFrame:
    """Add to every row its source's size and target and the words the mix takes of it.

    ``START`` and ``SOURCE_TAKEN`` say where the row stands in its source's
    seeded order and how many words the mix takes of that source.
    ``sized`` has the column ``SIZE``, the words of each row. A block may begin
    or end inside a document, so a document can be taken in part; its words are
    taken at most ``most`` times each. A null source is a source like any other
    and comes last. Rows without words give none. Repeated rows are separate
    documents, and runs over the same rows agree. A source's taken words differ
    from its target by about two of its blocks: under one hundredth, or two words.

    A source may hold any share of the rows: its words are numbered in 1,024
    ranges of the seeded order, joined by the ranges' sums.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit(""))
    place = F.xxhash64(F.lit(seed), F.col(id_col))
    keyed = sized.withColumns({_KEY: key, "__place": place, "__range": F.pmod(F.shiftright(place, 40), F.lit(RANGES))})
    sums = keyed.groupBy(_KEY, "__range").agg(F.sum(SIZE).alias("__words"))
    offset = F.sum("__words").over(Window.partitionBy(_KEY).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1))
    sums = sums.select(_KEY, "__range", F.coalesce(offset, F.lit(0)).alias("__offset"), "__words")

    targets = source_targets(sums.groupBy(_KEY).agg(F.sum("__words").alias(SOURCE_SIZE)), weights, share, most)
    targets = with_block_lengths(targets)
    plan = choose_blocks(targets, fill_shards(targets, allocate_seats(targets, shards, most), seed))
    blocks = targets.agg(F.sum(F.ceil(F.col(SOURCE_SIZE) / F.col(_LENGTH)))).first()[0] or 0

    in_range = Window.partitionBy(_KEY, "__range").orderBy("__place", id_col, SIZE).rowsBetween(Window.unboundedPreceding, 0)
    start, end = F.col("__end") - F.col(SIZE), F.col("__end")
    placed = (
        keyed.withColumn("__end", F.sum(SIZE).over(in_range))
        .join(sums.drop("__words").join(targets, _KEY), [_KEY, "__range"])
        .withColumn("__end", F.col("__end") + F.col("__offset"))
        .withColumns({"__first": F.floor(start / F.col(_LENGTH)), "__last": F.floor((end - 1) / F.col(_LENGTH))})
    )

    def taken_before(at: Column, side: str) -> Column:
        return F.col(f"__before{side}") + F.col(f"__turns{side}") * (at - F.col(f"__block{side}") * F.col(_LENGTH))

    def side(name: str, *more: str) -> DataFrame:
        rows = plan.select(_KEY, *more, *[F.col(c).alias(c + name) for c in ("__block", "__turns", "__before")])
        return F.broadcast(rows) if blocks <= SENT_BLOCKS else rows  # very many sources have more blocks: join them by key

    taken = taken_before(end, "_b") - taken_before(start, "_a")
    return (
        placed.withColumn("__block_a", F.col("__first")).join(side("_a", SOURCE_TAKEN), [_KEY, "__block_a"], "left")
        .withColumn("__block_b", F.col("__last")).join(side("_b"), [_KEY, "__block_b"], "left")
        .withColumn(TAKEN, F.when(F.col(SIZE) > 0, taken).otherwise(0).cast("long"))
        .select(*sized.columns, SOURCE_SIZE, TARGET, TAKEN, start.alias(START), SOURCE_TAKEN)
    )


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The mix as whole documents.

    Every document of a source comes as often as the words taken of the source
    hold it in full; the first in its seeded order come once more, up to the
    words that remain. So a source differs from its taken words by half a
    document at most. Documents without words are left out.
    """
    mixed = mix_sources(docs.withColumn(SIZE, word_count(text_col)), id_col, source_col, **options)
    rest = F.col(SOURCE_TAKEN) % F.col(SOURCE_SIZE)
    times = F.floor(F.col(SOURCE_TAKEN) / F.col(SOURCE_SIZE)) + (F.col(START) + F.col(SIZE) / 2 < rest).cast("int")
    mixed = mixed.where(F.col(SIZE) > 0).withColumn("__copy", F.explode(F.array_repeat(F.lit(0), times.cast("int"))))
    return mixed.select(*docs.columns)
