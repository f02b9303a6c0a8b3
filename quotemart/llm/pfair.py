"""Earliest-deadline-first scheduling for one cycle of arbitrary length, computed in independent segments.

A cohort is a group of queues with the same weight. Their blocks share release times and deadlines and are served
round-robin, so the scheduler state is one counter per cohort. A cycle of n slots has fewer than sqrt(2 n) distinct
weights.

No slot is idle, so the backlog before a slot (released blocks minus elapsed slots) depends only on the weights. The
pending blocks are those with the latest deadlines that fit within every backlog since their release. Each segment
therefore starts from exactly the state that a sequential pass over the cycle would reach.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemart.llm.expressions import let, quotient, quotient_up
from quotemart.operators.joins import salted_join
from quotemart.operators.skew import shuffle_partitions
from quotemart.storage.scratch import materialize

_SEGMENT_SLOTS = 1024


def build_cycle_schedule(cohorts: DataFrame, cycle_slots: int) -> DataFrame:
    """Return one row per ``slot_in_cycle`` with its assigned ``cohort`` and that cohort's zero-based ``turn``.

    ``cohorts`` must be materialized ``(cohort, weight, members)`` rows whose ``weight * members`` sum to
    ``cycle_slots``. Deadline ties go to the smallest ``cohort``.
    """

    def assign_slot(state: Column, slot: Column) -> Column:
        def build_candidate(cohort: Column, index: Column) -> Column:
            block = quotient(state.served[index], cohort.members)
            deadline = quotient_up((block + 1) * cycle_slots, cohort.weight)
            next_block = F.struct(
                deadline.alias("deadline"),
                index.alias("index"),
                state.served[index].alias("turn"),
            )
            return F.when(
                quotient(block * cycle_slots, cohort.weight) <= slot, next_block
            )

        def update_state(winner: Column) -> Column:
            served = F.transform(
                state.served,
                lambda count, index: count + (index == winner["index"]).cast("int"),
            )
            return F.struct(
                served.alias("served"),
                F.array_append(state.winners, winner).alias("winners"),
            )

        return let(F.array_min(F.transform("cohorts", build_candidate)), update_state)

    initial_state = F.struct(
        F.transform("cohorts", lambda cohort: cohort.served).alias("served"),
        F.array()
        .cast("array<struct<deadline: bigint, index: int, turn: bigint>>")
        .alias("winners"),
    )
    assignments = F.transform(
        F.aggregate(
            _get_segment_slots(cycle_slots), initial_state, assign_slot
        ).winners,
        lambda winner, offset: F.struct(
            F.col("cohorts")[winner["index"]].cohort.alias("cohort"),
            winner.turn.alias("turn"),
            (F.col("segment") * _SEGMENT_SLOTS + offset).alias("slot_in_cycle"),
        ),
    )
    states = materialize(
        _compute_initial_states(_get_latest_blocks(cohorts, cycle_slots))
    )
    return states.repartition(shuffle_partitions(cohorts), "segment").select(
        F.inline(assignments)
    )


def _get_segment_slots(cycle_slots: int) -> Column:
    first_slot = F.col("segment") * _SEGMENT_SLOTS
    return F.sequence(
        first_slot, F.least(first_slot + _SEGMENT_SLOTS, F.lit(cycle_slots)) - 1
    )


def _get_latest_blocks(cohorts: DataFrame, cycle_slots: int) -> DataFrame:
    """For each ``segment`` and cohort, return the number of blocks per member ``released`` before the segment.

    ``release`` and ``deadline`` describe the latest such block, and ``room`` is the minimum backlog since its release.
    """
    num_segments = -(-cycle_slots // _SEGMENT_SLOTS)
    num_partitions = max(min(num_segments, shuffle_partitions(cohorts)), 1)
    segments = cohorts.sparkSession.range(
        0, num_segments, numPartitions=num_partitions
    ).toDF("segment")
    segment, released, release, release_segment = map(
        F.col, ("segment", "released", "release", "home")
    )

    def compute_backlog_after(slot: Column) -> Column:
        def add_released_blocks(acc: Column, cohort: Column) -> Column:
            return acc + cohort.members * quotient_up(
                (slot + 1) * cohort.weight, cycle_slots
            )

        return F.aggregate("cohorts", -(slot + 1), add_released_blocks)

    all_cohorts = cohorts.agg(
        F.collect_list(F.struct("weight", "members")).alias("cohorts")
    )
    backlogs = materialize(
        segments.crossJoin(F.broadcast(all_cohorts)).select(
            segment.alias("home"),
            F.transform(_get_segment_slots(cycle_slots), compute_backlog_after).alias(
                "backlogs"
            ),
        )
    )
    min_backlogs = F.sort_array(
        F.collect_list(F.struct(release_segment, F.array_min("backlogs").alias("low")))
    ).low.alias("lows")
    latest = (
        segments.crossJoin(F.broadcast(cohorts))
        .withColumn(
            "released",
            quotient_up(segment * _SEGMENT_SLOTS * F.col("weight"), cycle_slots),
        )
        .withColumn(
            "release",
            quotient(F.greatest(released - 1, F.lit(0)) * cycle_slots, F.col("weight")),
        )
        .withColumn("deadline", quotient_up(released * cycle_slots, F.col("weight")))
        .withColumn("home", quotient(release, _SEGMENT_SLOTS))
    )
    release_segment_min = F.array_min(
        F.slice("backlogs", (release % _SEGMENT_SLOTS + 1).cast("int"), _SEGMENT_SLOTS)
    )
    later_segments_min = F.array_min(
        F.slice(
            "lows",
            (release_segment + 2).cast("int"),
            (segment - release_segment - 1).cast("int"),
        )
    )
    return (
        salted_join(latest, backlogs, ["home"])
        .crossJoin(F.broadcast(backlogs.agg(min_backlogs)))
        .withColumn(
            "room",
            F.when(
                segment > 0, F.least(release_segment_min, later_segments_min)
            ).otherwise(0),
        )
        .drop("home", "backlogs", "lows")
    )


def _compute_initial_states(latest: DataFrame) -> DataFrame:
    """Return the sorted ``cohorts`` per ``segment``, each with the number of slots ``served`` before that segment."""

    def allocate_backlog(state: Column, block: Column) -> Column:
        def shares_backlog(other: Column) -> Column:
            return other.release >= block.release

        def update_state(pending: Column) -> Column:
            capacities = F.zip_with(
                "blocks",
                state.rooms,
                lambda other, capacity: capacity
                - pending * shares_backlog(other).cast("int"),
            )
            served = (block.released * block.members - pending).alias("served")
            cohort = F.struct(
                *(block[name].alias(name) for name in ("cohort", "weight", "members")),
                served
            )
            return F.struct(
                capacities.alias("rooms"),
                F.array_append(state.cohorts, cohort).alias("cohorts"),
            )

        capacity_limits = F.zip_with(
            "blocks",
            state.rooms,
            lambda other, capacity: F.when(shares_backlog(other), capacity),
        )
        return let(F.least(block.members, F.array_min(capacity_limits)), update_state)

    blocks = F.collect_list(
        F.struct(
            "deadline", "cohort", "weight", "members", "released", "release", "room"
        )
    )
    by_segment = latest.repartition(shuffle_partitions(latest), "segment").groupBy(
        "segment"
    )
    initial_state = F.struct(
        F.transform("blocks", lambda block: block.room).alias("rooms"),
        F.array()
        .cast("array<struct<cohort: long, weight: long, members: long, served: long>>")
        .alias("cohorts"),
    )
    return by_segment.agg(F.sort_array(blocks, asc=False).alias("blocks")).select(
        "segment",
        F.sort_array(
            F.aggregate("blocks", initial_state, allocate_backlog).cohorts
        ).alias("cohorts"),
    )
