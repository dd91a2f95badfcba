"""Repairing the roles of conversations at least cost, and writing them as training text.

A legal conversation may begin with a system turn; then user and assistant take turns, the user
first. Where the given turns break that, dynamic programming finds the cheapest repair: a turn
can be joined to the one before it, be given another role, or have an empty turn put before it.

Long conversations are cut into parts. What a part costs from each state to each other is a
small matrix, and matrices of neighbouring parts combine, so no task needs a whole conversation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.storage import read_corpus, stage

#: Roles that may follow each role; "" is the start.
NEXT_ROLES = {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
STATES = tuple(NEXT_ROLES)
END = "<|end|>\n"
# What marks turns in the written text has no such meaning inside a turn.
_MARKER = re.compile(rf"<(?=\|(?:end|{'|'.join(STATES[1:])})\|>)")
JOIN_COST, EMPTY_COST, RELABEL_COST, UNKNOWN_COST = 2, 3, 5, 1
PART_TURNS = 1_000
NEVER = 1 << 40

# How a turn is written: joined to the last one, or with this role after these empty turns.
Step = tuple[int, str, tuple[str, ...]]


@cache
def steps(role: str) -> dict[tuple[str, str], Step]:
    """The cheapest way to place a turn of ``role`` between each two states that allow it."""
    found: dict[tuple[str, str], Step] = {}
    for state in STATES:
        reached: dict[str, tuple[str, ...]] = {state: ()}
        for before in (state, *STATES):
            for after in NEXT_ROLES[before] if before in reached else ():
                reached.setdefault(after, (*reached[before], after))
        for last, empty in reached.items():
            for new in NEXT_ROLES[last]:
                change = 0 if new == role else RELABEL_COST if role in STATES[1:] else UNKNOWN_COST
                step = (EMPTY_COST * len(empty) + change, new, empty)
                if (state, new) not in found or step < found[state, new]:
                    found[state, new] = step
        if state and role == state and found.get((state, state), (NEVER,))[0] > JOIN_COST:
            found[state, state] = (JOIN_COST, "", ())
    return found


def best_ends(roles: list[str], start: str) -> tuple[dict[str, int], list[dict[str, tuple[str, Step]]]]:
    """The least cost of reaching each state after all turns, and how each was reached."""
    costs, ways = {start: 0}, []
    for role in roles:
        reached: dict[str, int] = {}
        way: dict[str, tuple[str, Step]] = {}
        for (before, after), step in steps(role).items():
            cost = costs.get(before, NEVER) + step[0]
            if cost < reached.get(after, NEVER):
                reached[after], way[after] = cost, (before, step)
        costs = reached
        ways.append(way)
    return costs, ways


def written(turns: list[dict], start: str, end: str, last: bool) -> tuple[str, int]:
    """The repaired turns between two states as text, and what the repair cost.

    Every turn is closed: by the one after it, or by itself if these are the ``last`` ones.
    """
    costs, ways = best_ends([t["role"] for t in turns], start)
    path, state = [], end
    for way in reversed(ways):
        state, step = way[state]
        path.append(step)
    out, open_turn = [], bool(start)
    for turn, (_, role, empty) in zip(turns, reversed(path), strict=True):
        text = _MARKER.sub("< ", turn["text"])
        if not role:
            out.append(f"\n{text}")
            continue
        for name in (*empty, role):
            out.append(END * open_turn + f"<|{name}|>\n")
            open_turn = True
        out.append(text)
    return "".join(out) + END * last, costs[end]


def repair_conversations(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """``conv_id, part, n_turns, cost, text`` for every conversation of ``turns(conv_id, turn, role, text)``.

    Turns stand in the order of ``turn``; rows with equal numbers follow role and text, and rows
    without a number come first. Roles are trimmed and read in lower case; null and unknown ones
    take whatever role is cheapest. A null text is empty. Each row without a conv_id is a
    conversation of its own. Only conversations with turn numbers of ``part_turns`` or more have several
    parts; their texts follow each other without a gap. A marker such as ``<|end|>`` inside a turn gets a space after its ``<``. Of repairs that cost the same, one is
    chosen by a fixed order.
    """
    lone = F.concat(F.lit("row "), F.monotonically_increasing_id())
    rows = turns.select(
        "conv_id",
        F.coalesce(F.col("conv_id").cast("string"), lone).alias("chat"),
        F.floor(F.coalesce(F.col("turn"), F.lit(0)) / part_turns).cast("long").alias("part"),
        F.struct(
            F.col("turn").cast("long").alias("turn"),
            F.lower(F.trim(F.coalesce("role", F.lit("")))).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
        ).alias("row"),
    )
    parts = stage(rows.groupBy("conv_id", "chat", "part").agg(F.sort_array(F.collect_list("row")).alias("turns")), "conversation-parts")

    def cost(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrices = []
            for roles in batch.column(2).to_pylist():
                ends = [best_ends(roles, start)[0] for start in STATES]
                matrices.append([float(costs.get(end, NEVER)) for costs in ends for end in STATES])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(matrices, pa.list_(pa.float64()))], ["chat", "part", "costs"]
            )

    narrow = parts.select("chat", "part", F.transform("turns", lambda t: t["role"]).alias("roles"))
    costs = narrow.mapInArrow(cost, "chat string, part long, costs array<double>")
    # One small matrix for each part stands for all of its turns.
    chains = costs.groupBy("chat").agg(F.sort_array(F.collect_list(F.struct("part", "costs"))).alias("chain"))

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for chat, chain in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                states = part_states([link["costs"] for link in chain])
                out += [(chat, link["part"], *ends, link is chain[-1]) for link, ends in zip(chain, zip(states, states[1:]), strict=True)]
            columns = list(zip(*out, strict=True)) or [[]] * 5
            kinds = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.bool_()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["chat", "part", "start", "end", "last"]
            )

    ends = chains.mapInArrow(connect, "chat string, part long, start string, end string, last boolean")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [written(*row) for row in zip(*(c.to_pylist() for c in batch.columns[2:]), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array([len(t) for t in batch.column(2).to_pylist()], pa.int64()),
                    pa.array([cost for _, cost in texts], pa.int64()),
                    pa.array([text for text, _ in texts], pa.string()),
                ],
                ["conv_id", "part", "n_turns", "cost", "text"],
            )

    placed = parts.join(ends, ["chat", "part"]).select("conv_id", "part", "turns", "start", "end", "last")
    kind = parts.schema["conv_id"].dataType.simpleString()
    return placed.mapInArrow(write, f"conv_id {kind}, part long, n_turns long, cost long, text string")


def part_states(chain: list[list[float]]) -> list[str]:
    """The states before, between and after a conversation's parts on its cheapest path."""
    costs, ways = [0 if s == "" else NEVER for s in STATES], []
    size = range(len(STATES))
    for matrix in chain:
        options = [[(costs[i] + matrix[i * len(STATES) + j], i) for i in size] for j in size]
        ways.append([min(o)[1] for o in options])
        costs = [min(o)[0] for o in options]
    states = [min(size, key=lambda j: (costs[j], j))]
    for way in reversed(ways):
        states.append(way[states[-1]])
    return [STATES[i] for i in reversed(states)]


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as training text, its roles repaired."""
    return repair_conversations(read_corpus(spark, data_dir, "conversations"))
