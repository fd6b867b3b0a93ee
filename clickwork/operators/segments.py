"""Caller-defined segments of sessions and users, and how they compare."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwork.operators.sessions import DEFAULT_CONVERSIONS, session_rollup


class Segment(NamedTuple):
    """One definition.

    ``condition`` is an aggregate over the events of a session or, with scope ``user``, of a
    user, whose sessions then all belong; NULL counts as no. ``within`` names session or user
    segments that a session must be in as well.
    """

    name: str
    condition: Column | None = None
    scope: str = "session"
    within: tuple[str, ...] = ()


def segmented_sessions(events: DataFrame, segments: Sequence[Segment],
                       conversions: Sequence[str] = DEFAULT_CONVERSIONS) -> DataFrame:
    """Sessions with their engagement and one flag per segment, ``in_0`` for the first.

    All session conditions are part of one aggregation of the events, and all user
    conditions of another, however many definitions there are.
    """
    names = [s.name for s in segments]
    if len(set(names)) < len(names) or any(s.scope not in ("session", "user") for s in segments):
        raise ValueError("segments need different names, and the scope session or user")
    own = {scope: {f"own_{i}": s.condition for i, s in enumerate(segments) if s.scope == scope and s.condition is not None}
           for scope in ("session", "user")}
    rows = session_rollup(events, conversions, own["session"], parts=("engagement",))
    if own["user"]:
        of_users = events.groupBy("primary_user_id").agg(*(c.alias(n) for n, c in own["user"].items()))
        rows = rows.join(of_users, "primary_user_id")

    def flag(i: int, above: tuple[int, ...] = ()) -> Column:
        if i in above:
            raise ValueError(f"segment {names[i]} lies within itself")
        held = F.coalesce(f"own_{i}", F.lit(False)) if segments[i].condition is not None else F.lit(True)
        for name in segments[i].within:
            held = held & flag(names.index(name), (*above, i))
        return held

    return rows.select("full_session_id", "primary_user_id", "session_engaged", "total_conversions",
                       *(flag(i).alias(f"in_{i}") for i in range(len(segments))))


def compare_segments(sessions: DataFrame, names: Sequence[str]) -> DataFrame:
    """Sessions, users, engaged sessions and conversions per segment; empty segments have zeros.

    Sessions are counted per user first, so distinct users need no second pass.
    """
    measures = ("sessions", "engaged_sessions", "conversions")
    per_user, total = [], []
    for i in range(len(names)):
        held = F.col(f"in_{i}")
        values = F.count_if(held), F.count_if(held & (F.col("session_engaged") == "1")), F.sum(F.when(held, F.col("total_conversions")))
        per_user += [v.alias(f"{m}_{i}") for m, v in zip(measures, values)]
        total += [F.coalesce(F.sum(f"{m}_{i}"), F.lit(0)).cast("long").alias(f"{m}_{i}") for m in measures]
        total.append(F.count_if(F.col(f"sessions_{i}") > 0).alias(f"users_{i}"))
    one = sessions.groupBy("primary_user_id").agg(*per_user).agg(*total)
    order = ("sessions", "users", "engaged_sessions", "conversions")
    return one.select(F.inline(F.array(*(
        F.struct(F.lit(name).alias("segment"), *(F.col(f"{m}_{i}").alias(m) for m in order)) for i, name in enumerate(names)))))
