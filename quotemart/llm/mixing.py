"""Interleaving sources so that every prefix of the stream holds them in their target proportions.

This is proportionate-fair scheduling (Baruah et al., 1996) on one processor. Each source is cut into blocks. With
a share w, its block i is released at slot floor(i / w) and due before slot ceil((i + 1) / w). Every slot goes to
the released block with the earliest deadline, which keeps each source less than one block from w times the slots.

With whole weights the schedule repeats after as many slots as they sum to. Only that cycle is scheduled; a row then
finds its slot from its place within its source. In an even mixture a weight is the source's whole quota of blocks,
so the cycle is the whole stream, however many sources and documents there are. Only built-in functions are used.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemart.llm.expressions import quotient, quotient_up, unwrap, wrapped
from quotemart.llm.pfair import build_cycle_schedule
from quotemart.operators.joins import join_lookup
from quotemart.operators.ordering import preceding_sum
from quotemart.operators.slices import row_number_in_slices
from quotemart.storage.scratch import materialize

# Bounds on weights that are written out by hand. ``Quotas`` have none.
MAX_SOURCES = 4096
MAX_CYCLE_SLOTS = 4 * MAX_SOURCES


@dataclass(eq=False)
class Quotas(Mapping):
    """Weights in a stored ``table`` of ``(source, quota, weight)``, with their ``total``.

    No source gives more than its ``quota``. Scheduling joins the table; only reading it as a mapping collects it.
    """

    table: DataFrame
    total: int

    @cached_property
    def _weights(self) -> dict[str | None, int]:
        return dict(
            self.table.orderBy(F.desc("weight"), "source")
            .select("source", "weight")
            .collect()
        )

    def __getitem__(self, source: str | None) -> int:
        return self._weights[source]

    def __iter__(self) -> Iterator[str | None]:
        return iter(self._weights)

    def __len__(self) -> int:
        return self.table.count()


@dataclass(frozen=True)
class Mixture:
    """Whole ``weights`` by source (None for the null source), the size of a block, and the length in ``slots``.

    Without a length, the stream ends at the first slot that its source cannot fill. All sources that are not named
    are drawn from as if they were one, with the weight ``others``.
    """

    weights: Mapping[str | None, int]
    block_size: int = 1
    slots: int | None = None
    others: int = 0

    def __post_init__(self):
        if self.block_size < 1:
            raise ValueError("the block size must be a whole number from 1")
        if isinstance(self.weights, Quotas):
            if self.others:
                raise ValueError("quotas leave no weight for other sources")
        elif any(weight < 1 or weight % 1 for weight in self.queue_weights):
            raise ValueError("the weights must be whole numbers from 1")
        elif len(self.weights) > MAX_SOURCES or self.cycle_slots > MAX_CYCLE_SLOTS:
            raise ValueError(
                f"at most {MAX_SOURCES} sources can be named, with weights that sum to {MAX_CYCLE_SLOTS}"
            )

    @property
    def queue_weights(self) -> list[int]:
        """The weights of the named sources, and then that of the others if they have one."""
        return [*self.weights.values(), *([self.others] if self.others else [])]

    @property
    def cycle_slots(self) -> int:
        return (
            self.weights.total
            if isinstance(self.weights, Quotas)
            else sum(self.queue_weights)
        )


def build_balanced_mixture(
    docs: DataFrame,
    budget: float = 0.8,
    block_size: int = 4,
    size: Column | None = None,
) -> Mixture:
    """The mixture that draws at least a share ``budget`` of the corpus as evenly from its sources as they allow.

    Small sources are used up and large ones are cut to one common level, as in UniMax (Chung et al., 2023) with a
    single epoch. Every source has its own quota, and the blocks that hold it are its weight; the last of them may
    be short. ``size`` is as for ``schedule``.

    The budget only sets the proportions. The stream is the longest that they allow: it goes on until a source is
    used up, so a single source, or sources that are already even, lose nothing.
    """
    if not 0 < budget <= 1:
        raise ValueError(f"budget must be above 0 and at most 1, not {budget}")
    if block_size < 1:
        raise ValueError("the block size must be a whole number from 1")
    supplies = materialize(
        docs.groupBy("source").agg(F.sum(_clamp_size(size)).alias("supply"))
    )
    # A corpus of size n has under sqrt(2 n) different supplies.
    histogram = sorted(supplies.groupBy("supply").count().collect())
    total = sum(supply * sources for supply, sources in histogram)
    level = _compute_quota_cap(
        [(sources, supply * sources) for supply, sources in histogram], budget * total
    )
    # Up to the smallest supply, every level gives the same equal shares.
    level = max(level, histogram[0].supply if histogram else 0)

    quota = F.least("supply", F.lit(level))
    quotas = supplies.select(
        "source", quota.alias("quota"), quotient_up(quota, block_size).alias("weight")
    )
    slots = sum(
        sources * math.ceil(min(supply, level) / block_size)
        for supply, sources in histogram
    )
    return Mixture(Quotas(quotas, slots), block_size, slots)


def schedule_documents(
    docs: DataFrame, mixture: Mixture, size: Column | None = None, seed: int = 0
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``source``, and its place in the mixed stream.

    A source's documents are taken in a seeded random order. Each counts as ``size`` (its tokens, say; at least 1,
    and 1 if none is given) and belongs to the ``block`` in which it starts. ``release``, ``deadline`` and ``slot``
    are those of the block, ``target_share`` that of the source, and ``position`` orders all documents.

    A document is ``selected`` if its slot lies within the mixture's length and it starts within its source's quota,
    if there is one. Should a source run out before that, its slots stay empty and the others keep their
    proportions. A null source is a source like any other. Sources that are not named share their blocks and their
    ``target_share``; if they have no weight, they are not selected and have no slot. Null and repeated ids are
    scheduled like others, equal deadlines go to the source named first, no rows give no rows, and other columns are
    ignored.
    """
    rows, queues = _assign_source_queues(
        docs.select("doc_id", "source", _clamp_size(size).alias("size")), mixture
    )
    block = F.col("block")
    weight = F.col("weight")
    cycle_slots = mixture.cycle_slots
    cohorts = materialize(queues.select("cohort", "weight", "members").distinct())
    cycle = materialize(build_cycle_schedule(cohorts, int(cycle_slots)))
    order = [F.xxhash64("doc_id", F.lit(seed)), "doc_id", "source"]
    queued = preceding_sum(rows, ["queue"], order, F.col("size"), "start")

    def with_slot(blocks: DataFrame) -> DataFrame:
        turns = blocks.withColumn(
            "turn", block % weight * F.col("members") + F.col("member")
        )
        slot = quotient(block, weight) * cycle_slots + F.col("slot_in_cycle")
        return join_lookup(turns, cycle, ["cohort", "turn"], "left").withColumn(
            "slot", slot
        )

    slots = mixture.slots
    if slots is None:
        supplies = queues.join(
            rows.groupBy("queue").agg(F.sum("size").alias("supply")), "queue", "left"
        )
        first_missing = quotient_up(
            F.least(F.zeroifnull("supply"), "quota"), mixture.block_size
        )
        slots = (
            with_slot(supplies.withColumn("block", first_missing))
            .agg(F.min("slot"))
            .first()[0]
            or 0
        )

    blocks = queued.withColumn("block", quotient(F.col("start"), mixture.block_size))
    within_quota = F.col("quota").isNull() | (F.col("start") < F.col("quota"))
    return with_slot(join_lookup(blocks, queues, ["queue"], "left")).select(
        "doc_id",
        "source",
        F.try_divide(weight, F.lit(cycle_slots)).alias("target_share"),
        "block",
        quotient(block * cycle_slots, weight).alias("release"),
        quotient_up((block + 1) * cycle_slots, weight).alias("deadline"),
        "slot",
        (
            F.col("slot") * mixture.block_size + F.col("start") % mixture.block_size
        ).alias("position"),
        F.coalesce((F.col("slot") < slots) & within_quota, F.lit(False)).alias(
            "selected"
        ),
    )


def build_mixed_corpus(
    docs: DataFrame, mixture: Mixture, size: Column | None = None, seed: int = 0
) -> DataFrame:
    """The selected documents with all their columns, in the order of the stream.

    Rows that agree in ``doc_id`` and ``source``, null or not, are scheduled as one and stay or go together.
    """
    key = F.struct("doc_id", "source").alias("key")
    units = docs.groupBy("doc_id", "source").agg(F.sum(_clamp_size(size)).alias("size"))
    places = (
        schedule_documents(units, mixture, F.col("size"), seed)
        .filter("selected")
        .select(key, "position")
    )
    placed = docs.select(key, wrapped()).join(materialize(places), "key")
    return unwrap(placed.orderBy("position"))


def _clamp_size(size: Column | None) -> Column:
    return F.greatest(F.lit(size), F.lit(1)).cast("bigint")


def _compute_quota_cap(smallest_first: Sequence[tuple[int, int]], wanted: float) -> int:
    """The least level at which sources yield what is wanted. Each entry is a number of sources and their supply."""
    sources_left = sum(sources for sources, _ in smallest_first)
    for sources, supply in smallest_first:
        if sources and supply * sources_left >= wanted * sources:
            return math.ceil(wanted / sources_left)
        sources_left = sources_left - sources
        wanted = wanted - supply
    return 0


def _assign_source_queues(
    rows: DataFrame, mixture: Mixture
) -> tuple[DataFrame, DataFrame]:
    """The rows with the ``queue`` of their source, and the queues that have a weight, both stored.

    A queue has its ``weight`` and ``quota``, and is a ``member``, counted from 0, of a ``cohort`` of ``members``.
    """
    if isinstance(mixture.weights, Quotas):
        numbered = row_number_in_slices(mixture.weights.table, ["weight"], ["source"])
        named = queues = materialize(
            numbered.withColumn("queue", F.monotonically_increasing_id())
        )
        other_queue = -1
        place = [
            F.col("quota"),
            -F.col("weight"),
            F.col("position") - 1,
            F.col("group_size"),
        ]
    else:
        one_row = rows.sparkSession.range(0, 1, numPartitions=1)
        names = F.lit(list(mixture.weights))
        weights = F.lit(mixture.queue_weights)
        named = one_row.select(
            F.posexplode(names.cast("array<string>")).alias("queue", "source")
        )
        queues = materialize(
            one_row.select(
                F.posexplode(weights.cast("array<bigint>")).alias("queue", "weight")
            )
        )
        other_queue = len(mixture.weights)
        place = [F.lit(None), F.col("queue"), F.lit(0), F.lit(1)]
    queues = queues.select(
        "queue", "weight", *(column.cast("bigint") for column in place)
    )

    # The prefix leaves the empty name to the null source, which thus equals itself.
    name = F.coalesce(F.concat(F.lit("+"), "source"), F.lit("")).alias("name")
    joined = join_lookup(
        rows.select("*", name), named.select(name, "queue"), ["name"], "left"
    )
    return (
        materialize(joined.drop("name").fillna({"queue": other_queue})),
        queues.toDF("queue", "weight", "quota", "cohort", "member", "members"),
    )
