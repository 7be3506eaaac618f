"""Repair of conversations whose turns are missing, empty, repeated, cut off or given to the wrong role.

Every turn shrinks to one character, its role and fault, and conversations to short strings; ``edit_trails`` finds the
cheapest edits for these. A conversation may hold any share of all turns: turns are dealt out in order, so a long one spans
several tasks, in parts of at most ``PART_TURNS`` turns. The parts are solved side by side for every state in which they may
start and end, and then only these small tables are joined. Texts travel apart from all that.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cvelens.llm import edit_trails
from cvelens.llm.edit_trails import Arc
from cvelens.llm.storage import stored
from cvelens.session import ship_package_code

PART_TURNS = 1 << 13

_SPACES = " \t\n\x0b\x0c\r"
_ORDER = {"su", "ua", "au"}


class Repaired(NamedTuple):
    """``report``: one row per conversation; ``turns``: the repaired conversations' turns, ordered by place and step."""

    report: DataFrame
    turns: DataFrame


def _in_order(turns: DataFrame) -> DataFrame:
    """All turns by conversation and turn, with consecutive places; equal ones are the same whichever comes first."""
    rows = turns.select("conv_id", "turn", F.coalesce(F.col("role").cast("string"), F.lit(" ")).alias("role"),
                        F.coalesce(F.col("text").cast("string"), F.lit(" ")).alias("text"))
    # Bounds between partitions need no whole texts. The row's number spreads many equal turns.
    rows = rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 40), F.monotonically_increasing_id())
    return rows.sortWithinPartitions("conv_id", "turn", "role", "text").withColumn("place", F.monotonically_increasing_id())


def _marked(spark: SparkSession, ordered: DataFrame) -> DataFrame:
    """Each turn's role and fault, without its text: conv_id, turn, place, initial, blank, duplicate, truncated."""
    bare = F.rtrim(F.col("text"), F.lit(_SPACES))
    initial = F.substring("role", 1, 1)
    named = F.sha2(F.concat_ws(":", F.coalesce(F.col("conv_id").cast("string"), F.lit("")), F.length("role"), "role", "text"), 256)
    marks = stored(spark, ordered.select(
        "conv_id", "turn", "place", F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"),
        (bare == "").alias("blank"), (~F.right(bare, F.lit(1)).isin(".", "!", "?")).alias("open"), named.alias("content")), "turns")
    first = marks.groupBy("content").agg(F.min("place").alias("first"), F.count("*").alias("n")).filter("n > 1")
    marks = marks.join(first, "content", "left")
    duplicate = ~F.col("blank") & F.coalesce(F.col("place") > F.col("first"), F.lit(False))
    return marks.select("conv_id", "turn", "place", "initial", "blank", duplicate.alias("duplicate"),
                        (F.col("open") & ~F.col("blank") & ~duplicate).alias("truncated"))


def _parts(marks: DataFrame, part_turns: int) -> DataFrame:
    """Conversations as strings of turns, in parts of bounded length; ``initials`` begins with the turn before the part."""
    gone = F.col("blank") | F.col("duplicate")
    turn = F.when(gone, "-").when(F.col("truncated"), F.upper("initial")).otherwise(F.col("initial"))
    in_row = F.array_sort(F.collect_list(F.struct("place", turn.alias("turn"), "initial")))
    joined = lambda name: F.array_join(F.transform("list", lambda t: t[name]), "")
    count = lambda name: F.sum(F.col(name).cast("long")).alias(name)
    parts = marks.groupBy("conv_id", F.floor(F.col("place") / part_turns).alias("part")).agg(
        in_row.alias("list"), F.min("place").alias("first"), count("blank"), count("duplicate"), count("truncated"))
    parts = parts.select("conv_id", "part", "first", "blank", "duplicate", "truncated",
                         joined("turn").alias("turns"), joined("initial").alias("initials"))
    whole = Window.partitionBy("conv_id")
    before = F.lag(F.right("initials", F.lit(1)), 1, "").over(whole.orderBy("part"))
    return parts.withColumns({"initials": F.concat(before, "initials"), "alone": F.count("*").over(whole) == 1})


def _illegal(initials: str) -> int:
    return sum(initials[k:k + 2] not in _ORDER for k in range(len(initials) - 1))


_WAYS = pa.list_(pa.struct([("source", pa.int32()), ("target", pa.int32()), ("cost", pa.int64()), ("rank", pa.int32()),
                            ("plan", pa.string())]))


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For a whole conversation cost and plan, for a part of one the best ways between all states."""
    # Most conversations look alike once their turns are single characters.
    repair_turns, count_illegal = (lru_cache(maxsize=1 << 14)(f) for f in (edit_trails.repair_turns, _illegal))
    for batch in batches:
        illegal = [count_illegal(text) for text in batch.column("initials").to_pylist()]
        costs, plans, ways = [], [], []
        for turns, alone in zip(batch.column("turns").to_pylist(), batch.column("alone").to_pylist(), strict=True):
            cost, plan = repair_turns(turns) if alone else (None, None)
            costs.append(cost)
            plans.append(plan)
            ways.append(None if alone else [dict(zip(("source", "target", "cost", "rank", "plan"), way, strict=True))
                                            for way in edit_trails.repair_part(turns)])
        kept = ["conv_id", "part", "first", "blank", "duplicate", "truncated"]
        yield pa.RecordBatch.from_arrays(
            [*map(batch.column, kept), pa.array(illegal, pa.int64()), pa.array(costs, pa.int64()), pa.array(plans, pa.string()),
             pa.array(ways, _WAYS)], names=[*kept, "illegal", "cost", "plan", "ways"])


def _choose(table: pa.Table) -> pa.Table:
    """Which way each part of one conversation takes, from the parts' costs and ranks."""
    table = table.sort_by("part")
    parts = [[Arc(w["source"], w["target"], w["cost"], chr(w["rank"])) for w in ways] for ways in table["ways"].to_pylist()]
    end, cost, trail = edit_trails.finish(edit_trails.cheapest(edit_trails.NOTHING, parts))
    state, sources, targets = edit_trails.NOTHING, [], []
    for ways, rank in zip(parts, trail.letters(), strict=False):
        # Equal letters from one state lead to one state.
        sources.append(state)
        state = next(w.target for w in ways if w.source == state and w.letters == rank)
        targets.append(state)
    tail = {edit_trails.SYSTEM: "UA", edit_trails.ASKED: "A"}.get(end, "")
    return pa.table({"conv_id": table["conv_id"], "part": table["part"], "source": pa.array(sources, pa.int32()),
                     "target": pa.array(targets, pa.int32()), "tail": [""] * (len(parts) - 1) + [tail],
                     "total": pa.array([0] * (len(parts) - 1) + [cost], pa.int64())})


def _plans(spark: SparkSession, parts: DataFrame) -> DataFrame:
    """Every part with its plan and its share of the conversation's cost."""
    kind = parts.schema["conv_id"].dataType.simpleString()
    solved = stored(spark, parts.mapInArrow(
        _solve, f"conv_id {kind}, part long, first long, blank long, duplicate long, truncated long, illegal long, cost long, "
                "plan string, ways array<struct<source:int,target:int,cost:long,rank:int,plan:string>>"), "edit-plans")
    ranked = F.transform("ways", lambda w: w.dropFields("plan")).alias("ways")
    chosen = solved.filter("ways is not null").select("conv_id", "part", ranked).groupBy("conv_id").applyInArrow(
        _choose, f"conv_id {kind}, part long, source int, target int, tail string, total long")
    chosen = chosen.withColumnRenamed("conv_id", "chosen_id").withColumnRenamed("part", "chosen_part")
    same = solved.conv_id.eqNullSafe(chosen.chosen_id) & (solved.part == chosen.chosen_part)
    way = F.filter("ways", lambda w: (w["source"] == F.col("source")) & (w["target"] == F.col("target")))[0]
    joined = solved.join(chosen, same, "left")
    return joined.select("conv_id", "part", "first", "blank", "duplicate", "truncated", "illegal",
                         F.coalesce("cost", "total").alias("cost"),
                         F.coalesce("plan", F.concat(way["plan"], F.col("tail"))).alias("plan"))


def _edited(ordered: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns that the plans leave or add, with conv_id, place and step to order them by."""
    each = F.regexp_extract_all("plan", F.lit(r"[UA]*[KDua](?:[UA]+\z)?"), F.lit(0))  # a turn with what is inserted around it
    edits = plans.select("first", F.posexplode(each).alias("k", "edit")).select((F.col("first") + F.col("k")).alias("place"), "edit")
    steps = ordered.join(edits.filter("edit != 'D'"), "place").select(
        "conv_id", "place", "role", "text", F.posexplode(F.split("edit", "")).alias("step", "letter")).filter("letter not in ('D', '')")
    due = F.when(F.lower("letter") == "u", "user").when(F.lower("letter") == "a", "assistant").otherwise(F.col("role"))
    text = F.when(F.col("letter").isin("U", "A"), "").otherwise(F.col("text"))
    return steps.select("conv_id", "place", "step", due.alias("role"), text.alias("text"))


def repair(spark: SparkSession, turns: DataFrame, part_turns: int = PART_TURNS) -> Repaired:
    """Conversations of an optional system turn and pairs of user and assistant, at the least cost of edits.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored. Turns go by ``turn``, nulls first, then by role
    and text. Null roles and texts count as one space; turns without a conv_id form one conversation. Blank turns
    and repeats of an earlier role and text are always deleted. The report has conv_id; gaps (missing numbers between the
    first and last turn, nulls left out); blank, duplicate and truncated (turns by their first fault; truncated ones end
    without ``. ! ?``); illegal (neighbours whose roles can't follow each other); cost; and audit, the edits' letters in
    order. An empty table gives an empty report.
    """
    ship_package_code()
    ordered = stored(spark, _in_order(turns), "ordered-turns")
    marks = stored(spark, _marked(spark, ordered), "marked-turns")
    plans = stored(spark, _plans(spark, _parts(marks, part_turns)), "edit-plans")
    numbers = marks.groupBy("conv_id", "turn").agg(F.lit(1).alias("one")).groupBy(F.col("conv_id").alias("gap_id")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"))
    audit = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("part", "plan"))), lambda p: p["plan"]), "")
    counts = [F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated", "illegal", "cost")]
    report = plans.groupBy("conv_id").agg(*counts, F.translate(audit, "UAua", "IIRR").alias("audit"))
    report = report.join(numbers, report.conv_id.eqNullSafe(numbers.gap_id)).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    return Repaired(report, _edited(ordered, plans))


def _digests(kind: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        result = lambda key, digest: pa.RecordBatch.from_arrays(
            [pa.array([key], kind), pa.array([digest.hexdigest()])], names=["conv_id", "sha256"])
        open_key, digest = None, None
        for batch in batches:
            done = []
            for key, role, text in zip(*(batch.column(n).to_pylist() for n in ("conv_id", "role", "text")), strict=True):
                if digest is None or key != open_key:
                    if digest is not None:
                        done.append((open_key, digest.hexdigest()))
                    open_key, digest = key, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            if done:
                keys, values = zip(*done, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys, kind), pa.array(values)], names=["conv_id", "sha256"])
        if digest is not None:
            yield result(open_key, digest)
    return run


def digests(turns: DataFrame) -> DataFrame:
    """conv_id and sha256 of each repaired conversation, written as ``role:text`` lines.

    One digest takes a conversation's turns in a row; they stream through it, so memory stays small at any length.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    ship_package_code()
    kind = turns.schema["conv_id"].dataType
    rows = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    return rows.select("conv_id", "role", "text").mapInArrow(
        _digests(to_arrow_type(kind)), f"conv_id {kind.simpleString()}, sha256 string")


def with_digests(repaired: Repaired, conversations: DataFrame) -> DataFrame:
    """The report for every distinct conv_id of ``conversations``, with repaired_sha256; one without turns has zeros."""
    named = digests(repaired.turns).withColumnRenamed("conv_id", "digest_id")
    asked = conversations.select(F.col("conv_id").alias("asked_id")).distinct()
    report = asked.join(repaired.report, F.col("asked_id").eqNullSafe(F.col("conv_id")), "left").join(
        named, F.col("asked_id").eqNullSafe(F.col("digest_id")), "left")
    or_else = lambda name, value: F.coalesce(F.col(name), value).alias(name)
    numbers: list[Column] = [or_else(n, F.lit(0).cast("long")) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return report.select(F.col("asked_id").alias("conv_id"), *numbers, or_else("audit", F.lit("")),
                         F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
