"""Pfair (proportionate-fair) scheduling of finite lanes, using only DataFrame operations.

In the ideal fluid schedule, lanes with blocks remaining advance in proportion to their shares. A
block's release is the slot where that schedule starts it, and its deadline is the slot where it
finishes. Each slot is assigned to the released block with the earliest deadline. No slot is left
idle, and each lane's lag is always less than one block (Baruah, Cohen, Plaxton and Varvel, 1996).

Lanes with equal share and length have the same releases and deadlines, and are scheduled as one
cohort. A cohort block (``turns`` in the schema) represents the same block of every lane in a cohort.
The schedule is partitioned into spans. The blocks pending at the start of a span can be derived
from release counts, so all spans are scheduled in parallel with the same result as a sequential pass.
"""

import json
import math
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.operators.copies import repeat_rows
from fleetledger.session import get_shuffle_partitions

# The span length only controls how the work is partitioned; it does not affect the result.
MIN_SPAN_SLOTS = 256

_EXACT = "decimal(38, 0)"
_PHASES = f"array<struct<share: {_EXACT}, blocks: long, done: long, active: {_EXACT}, end: long>>"

Phases = Sequence[dict[str, int]]


def assign_slots(lanes_df: DataFrame) -> DataFrame:
    """Return ``target_weight``, ``release``, ``deadline`` and ``slot`` per ``lane`` and ``block_no``.

    Each lane has a ``name``, a positive integer ``share`` and a number of ``blocks``. Lanes with the
    same share and block count must be numbered consecutively, and are scheduled in that order.
    Deadline ties between cohorts go to the cohort whose name sorts first.
    """
    num_partitions = get_shuffle_partitions(lanes_df.sparkSession)
    cohorts_df = lanes_df.groupBy("share", "blocks").agg(
        F.count("*").alias("members"),
        F.min("lane").alias("cohort"),
        F.min("name").alias("name"),
    )
    # When shares are derived from sizes, n documents yield fewer than sqrt(2 * n) cohorts.
    phases = _compute_phases(cohorts_df.select("share", "blocks", "members").collect())
    span_length = max(MIN_SPAN_SLOTS, len(phases))
    blocks_df = _expand_cohort_blocks(cohorts_df.repartition(num_partitions), phases)
    span_ids = F.sequence(
        F.expr(f"release div {span_length}"),
        F.expr(f"(deadline - 1) div {span_length}"),
    )
    exploded_df = blocks_df.withColumn("span", F.explode(span_ids))
    exploded_df = exploded_df.withColumn("start", F.col("span") * span_length)
    backlog_df = _with_backlog(exploded_df, phases, span_length)
    return _assign_slots_by_deadline(
        backlog_df.repartition(num_partitions, "start"), span_length
    )


def _compute_phases(cohorts: Sequence[tuple[int, int, int]]) -> Phases:
    """Return one phase per cohort in completion order; each cohort finishes before slot ``end``.

    ``done`` is the block count of earlier cohorts, and ``active`` the total share of the rest.
    """
    phases = []
    done = 0
    active = sum(share * members for share, _, members in cohorts)
    for share, blocks, members in sorted(
        cohorts, key=lambda row: Fraction(row[1], row[0])
    ):
        end = done + math.ceil(Fraction(active * blocks, share))
        phases.append(
            dict(share=share, blocks=blocks, done=done, active=active, end=end)
        )
        done = done + blocks * members
        active = active - share * members
    return phases


def _current_phase(phases: Phases, is_finished: Callable[[Column], Column]) -> Column:
    """Find the first unfinished phase by binary search."""
    phase_array = F.from_json(F.lit(json.dumps(phases)), _PHASES)
    steps = F.lit([1 << bit for bit in range(len(phases).bit_length(), -1, -1)])

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            is_finished(F.get(phase_array, index + step - 1)), index + step
        ).otherwise(index)

    return F.get(phase_array, F.aggregate(steps, F.lit(0), advance))


def _expand_cohort_blocks(cohorts_df: DataFrame, phases: Phases) -> DataFrame:
    """Return one row per cohort and ``block_no``, representing that block of every member lane."""
    share = F.col("share").cast(_EXACT)
    block_no = F.col("copy_no") - 1

    def compute_ideal_slot(num_blocks: Column, rounding_offset: Column | int) -> Column:
        phase = _current_phase(
            phases, lambda p: p["blocks"] * share < p["share"] * num_blocks
        )
        return phase["done"] + F.call_function(
            "div", phase["active"] * num_blocks + rounding_offset, share
        )

    return repeat_rows(cohorts_df, "blocks").select(
        "cohort",
        "name",
        "members",
        (F.col("share") / float(phases[0]["active"] if phases else 1)).alias(
            "target_weight"
        ),
        block_no.alias("block_no"),
        compute_ideal_slot(block_no, 0).alias("release"),
        compute_ideal_slot(block_no + 1, share - 1).alias("deadline"),
    )


def _with_backlog(blocks_df: DataFrame, phases: Phases, span_length: int) -> DataFrame:
    """Add ``backlog``, the minimum queue length from a cohort block's release to the span's ``start``.

    This is an upper bound on how many blocks, from this cohort block and those released before it,
    can still be pending. ``backlog`` is null in the span that contains the release.
    """
    start, release = F.col("start"), F.col("release")
    span_window = Window.partitionBy("start")
    preceding = (Window.unboundedPreceding, -1)
    is_first_block = F.col("block_no") == F.min("block_no").over(
        Window.partitionBy("start", "cohort")
    )
    served = F.when(is_first_block, F.col("block_no") * F.col("members"))
    done = _current_phase(phases, lambda phase: phase["end"] <= start)["done"]
    counts_df = blocks_df.withColumn("served", served).withColumn(
        "due", F.sum("served").over(span_window)
    )
    counts_df = counts_df.withColumn("due", F.col("due") + done)

    # Every slot serves a block, so the queue length does not depend on the scheduling order.
    released_before = F.sum("members").over(
        span_window.orderBy("release").rangeBetween(*preceding)
    )
    queue_lengths = {
        "at_release": F.when(
            release >= start, F.col("due") + F.zeroifnull(released_before) - release
        ),
        "at_end": F.col("due")
        + F.sum("members").over(span_window)
        - (start + span_length),
    }
    min_after_release = F.min("at_release").over(
        span_window.orderBy(F.desc("release")).rangeBetween(*preceding)
    )
    min_queue_df = counts_df.withColumns(queue_lengths).withColumn(
        "lowest", F.least(min_after_release, "at_end")
    )
    prior_spans_window = (
        Window.partitionBy("cohort", "block_no")
        .orderBy("start")
        .rowsBetween(*preceding)
    )
    return min_queue_df.withColumn("backlog", F.min("lowest").over(prior_spans_window))


def _assign_slots_by_deadline(blocks_df: DataFrame, span_length: int) -> DataFrame:
    """Assign each block the first free slot at or after its release, in deadline order."""
    sort_keys = ("deadline", F.isnull("name").alias("nameless"), "name")
    cohort_block = F.struct(
        *sort_keys,
        "cohort",
        "members",
        "target_weight",
        "block_no",
        "release",
        "backlog",
    )
    spans_df = blocks_df.groupBy("start").agg(
        F.sort_array(F.collect_list(cohort_block)).alias("turns")
    )
    spans_df = spans_df.withColumn("unserved", _pending_block_count(F.col("turns")))

    def make_state(free_slots: Column, slots: Column) -> Column:
        return F.struct(free_slots.alias("free"), slots.alias("slots"))

    def schedule_entry(acc: Column, entry: Column) -> Column:
        def allocate(slots: Column) -> Column:
            remaining_slots = F.array_except(acc["free"], slots)
            return make_state(remaining_slots, F.concat(acc["slots"], F.array(slots)))

        eligible_slots = F.filter(
            acc["free"], lambda slot: slot >= entry["turns"]["release"]
        )
        num_slots = F.least(entry["unserved"], F.lit(span_length)).cast("int")
        return _evaluate_once(F.slice(eligible_slots, 1, num_slots), allocate)

    free_slots = F.sequence("start", F.col("start") + (span_length - 1))
    initial_state = make_state(free_slots, F.array().cast("array<array<long>>"))
    slots = F.aggregate(
        F.arrays_zip("turns", "unserved"), initial_state, schedule_entry
    )["slots"]
    return (
        spans_df.withColumn("slots", slots)
        .select(F.inline(F.arrays_zip("turns", "unserved", "slots")))
        .select("turns.*", "unserved", F.posexplode("slots").alias("nth", "slot"))
        .withColumn("lane", F.expr("cohort + members - unserved + nth"))
        .select("lane", "block_no", "target_weight", "release", "deadline", "slot")
    )


def _pending_block_count(cohort_blocks: Column) -> Column:
    """For each cohort block in a span, count the blocks that earlier spans have not scheduled.

    Earliest-deadline-first leaves the latest deadlines pending, up to the backlog limits.
    """

    def make_state(limits: Column, counts: Column) -> Column:
        return F.struct(limits.alias("limits"), counts.alias("counts"))

    def make_limit(backlog: Column, capacity: Column) -> Column:
        return F.struct(backlog.alias("backlog"), capacity.alias("room"))

    def accumulate_pending(acc: Column, cohort_block: Column) -> Column:
        def when_applicable(limit: Column, value: Column) -> Column:
            return F.when(limit["backlog"] >= cohort_block["backlog"], value)

        def record_pending(count: Column) -> Column:
            def consume_capacity(limit: Column) -> Column:
                return make_limit(
                    limit["backlog"],
                    limit["room"] - when_applicable(limit, count).otherwise(0),
                )

            counts = F.concat(F.array(count), acc["counts"])
            return make_state(F.transform(acc["limits"], consume_capacity), counts)

        capacity = F.array_min(
            F.transform(
                acc["limits"], lambda limit: when_applicable(limit, limit["room"])
            )
        )
        return _evaluate_once(
            F.least(cohort_block["members"], capacity), record_pending
        )

    backlogs = F.array_distinct(F.array_compact(cohort_blocks["backlog"]))
    initial_state = make_state(
        F.transform(backlogs, lambda n: make_limit(n, n)), F.array().cast("array<long>")
    )
    return F.aggregate(F.reverse(cohort_blocks), initial_state, accumulate_pending)[
        "counts"
    ]


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` through a single-element array so that ``value`` is evaluated only once."""
    return F.transform(F.array(value), func)[0]
