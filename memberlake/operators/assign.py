"""Instructors for members who have none, so that no single instructor is overloaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memberlake.operators.ranking import count_by, with_row_number, with_running_sum
from memberlake.schema import NO_INSTRUCTOR
from memberlake.tables import freeze


def balance_instructors(archive: DataFrame, nobody: str = NO_INSTRUCTOR) -> DataFrame:
    """Propose an instructor for every row whose instructor is ``nobody``: ``index, member_id, instructor``.

    Rows are taken by ``index``, and each goes to the instructor with the fewest rows at that moment,
    ties to the smallest name. That fills the loads level by level: all instructors at the lowest
    level get one row each in order of name, then all at the next level, those who started there
    included. So a row's number tells its instructor without looking at the rows before it.

    Between two starting loads the same instructors take turns. Where such a stage begins follows
    from sums over the starting loads (one row for each distinct load); markers sorted in among the
    rows then tell each row its stage. Rows with a null instructor are neither counted nor assigned.
    """
    loads = freeze(count_by(archive.where(F.col("instructor") != nobody), "instructor", "load"), "loads")
    by_load = Window.orderBy("load")
    steps = loads.groupBy("load").agg(F.count("*").alias("joining"))
    steps = steps.select("load", F.sum("joining").over(by_load).alias("turns"), F.lead("load").over(by_load).alias("next"))
    steps = steps.select(
        F.row_number().over(by_load).cast("bigint").alias("stage"), "load", "turns",
        F.coalesce(F.sum(F.col("turns") * (F.col("next") - F.col("load"))).over(by_load.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("begins"),
    )
    steps = freeze(steps, "stages")

    waiting = archive.where(F.col("instructor") == nobody).select("index", "member_id")
    rows = with_row_number(waiting, [F.col("index")], "row", "bigint").select("index", "member_id", (F.col("row") - 1).alias("row"), F.lit(0).alias("mark"))
    none = F.lit(None).cast("bigint")
    marks = steps.select(none.alias("index"), none.alias("member_id"), F.col("begins").alias("row"), F.lit(1).alias("mark"))
    placed = with_running_sum(rows.unionByName(marks), [F.col("row"), F.desc("mark")], "mark", "stage").where("mark = 0")
    placed = placed.join(steps.select("stage", "turns", "begins"), "stage")
    placed = placed.select("index", "member_id", "stage", ((F.col("row") - F.col("begins")) % F.col("turns") + 1).alias("turn"))

    # Who takes part in each stage that is reached, in order of name. A stage has at least as many
    # rows as instructors, but for the last one, so this is no larger than the rows and instructors.
    reached = steps.join(placed.select("stage").distinct(), "stage", "left_semi").select("stage", F.col("load").alias("level"))
    turn = F.row_number().over(Window.partitionBy("stage").orderBy("instructor"))
    taking_part = reached.join(loads, F.col("load") <= F.col("level")).select("stage", turn.alias("turn"), "instructor")
    return placed.join(taking_part, ["stage", "turn"]).select("index", "member_id", "instructor")
