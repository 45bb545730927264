"""Keyed merges that replay an ordered change batch onto a stored table.

The service applies uploads one statement at a time, so a key may repeat
within a batch and the outcome depends on arrival order.  That sequential
fold has a closed form needing one keyed aggregation:

1. ``base`` is the earliest row of the key (the stored row, else the first
   inserting change).  It supplies insert-only columns.
2. If ``base`` has a NULL guard it wins outright: a comparison with NULL is
   never true, so nothing can replace it.  Other NULL-guard rows never win.
3. Otherwise the highest guard wins.  Under an ``>=`` guard ties go to the
   latest row; under a strict ``>`` guard ties go to the earliest row.  With
   no guard the latest row wins.

The aggregation is ``min``/``max`` over structs, which Spark computes with a
map-side partial aggregate, so a hot key that holds a large share of the
rows is reduced before the shuffle instead of landing whole on one task.
That aggregate sorts all rows that a task reads.  For large tables whose keys
rarely repeat, ``gather`` shuffles the plain rows first, which is smaller than
shuffling partial results, and leaves only frequent keys to the map side.

Arrival order is explicit: stored rows come first, then changes ordered by
``(upload_id, seq)``.  Identical copies of a change row share its order and
values, so they collapse in the aggregate without a separate de-duplication.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.scan import frequent_keys
from rollbook.sources.tables import named

LAST = "last"  # no guard: latest row wins
GE = "ge"      # update when stored guard <= incoming guard
GT = "gt"      # update when stored guard < incoming guard

ORDER_COLS = ("_tier", "_upload", "_seq")


def with_order(df: DataFrame, tier: int, upload: str | Column | None = None, seq: str | Column | None = None) -> DataFrame:
    """Attach the arrival-order columns used by ``fold_merge``."""
    u = F.lit(0).cast("long") if upload is None else (F.col(upload) if isinstance(upload, str) else upload)
    s = F.lit(0).cast("long") if seq is None else (F.col(seq) if isinstance(seq, str) else seq)
    return df.withColumns({"_tier": F.lit(tier), "_upload": u.cast("long"), "_seq": s.cast("long")})


def fold_merge(
    stored: DataFrame | None,
    changes: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    rule: str = LAST,
    guard: Sequence[Column] = (),
    insert_only: Sequence[str] = (),
    extra_base: Sequence[str] = (),
    gather: bool = False,
) -> DataFrame:
    """Replay ``changes`` (with order columns) onto ``stored`` and return one row per key.

    ``columns`` are the non-key columns carried by both inputs.  ``guard``
    expressions are evaluated on each row; a row's guard is NULL when its
    first expression is NULL.  The result has the key, ``columns`` and
    ``_base_tier`` (0 when the key was stored, else 1), ``_win_tier``,
    ``_win_upload``, ``_win_seq`` of the winning row, and ``_base_<c>`` for
    each name in ``extra_base`` (values of the earliest row).

    Other columns of ``stored``, such as those that clients have added, keep
    their stored values and are NULL in new rows; they follow ``columns``.
    """
    others = []
    if stored is not None:
        others = [c for c in stored.columns if c not in {*key, *columns}]
        shared = [c for c in stored.columns if c not in others]
        rows = with_order(stored, 0).unionByName(changes.select(*shared, *ORDER_COLS), allowMissingColumns=True)
    else:
        rows = changes
    order = F.struct(*[F.col(c) for c in ORDER_COLS])
    neg_order = F.struct(*[(-F.col(c)).alias(c) for c in ORDER_COLS])
    row = F.struct(*[F.col(c) for c in columns])
    gnull = guard[0].isNull() if guard else F.lit(False)
    base_only = list(dict.fromkeys([*insert_only, *extra_base, *others]))

    base = F.min(F.struct(
        order.alias("o"),
        gnull.alias("gnull"),
        F.struct(*[named(c) for c in base_only]).alias("ins") if base_only else F.lit(None).alias("ins"),
        F.when(gnull, row).alias("row"),
    )).alias("_base")
    if rule == LAST:
        win = F.max(F.struct(order.alias("o"), row.alias("row")))
    elif rule == GE:
        g = F.struct(*[e.alias(f"g{i}") for i, e in enumerate(guard)])
        win = F.max(F.when(~gnull, F.struct(g.alias("g"), order.alias("o"), row.alias("row"))))
    elif rule == GT:
        g = F.struct(*[e.alias(f"g{i}") for i, e in enumerate(guard)])
        win = F.max(F.when(~gnull, F.struct(g.alias("g"), neg_order.alias("o"), row.alias("row"))))
    else:
        raise ValueError(f"unknown merge rule {rule!r}")

    frequent = frequent_keys(changes, key) if gather else None
    if frequent is not None:
        many = rows.join(F.broadcast(frequent), list(key), "left_semi").groupBy(*key).agg(base, win.alias("_win"))
        rows = rows.join(F.broadcast(frequent), list(key), "left_anti")
    agg = (rows.repartition(*key) if gather else rows).groupBy(*key).agg(base, win.alias("_win"))
    if frequent is not None:
        agg = agg.unionByName(many)
    base_wins = F.col("_base.gnull")
    sign = -1 if rule == GT else 1
    out = []
    for c in columns:
        v = F.when(base_wins, F.col(f"_base.row.{c}")).otherwise(F.col(f"_win.row.{c}"))
        if c in insert_only:
            v = F.col(f"_base.ins.{c}")
        out.append(v.alias(c))
    out += [F.col("_base.ins").getField(c).alias(c) for c in others]
    meta = [
        F.col("_base.o._tier").alias("_base_tier"),
        F.when(base_wins, F.col("_base.o._tier")).otherwise(F.col("_win.o._tier") * sign).alias("_win_tier"),
        F.when(base_wins, F.col("_base.o._upload")).otherwise(F.col("_win.o._upload") * sign).alias("_win_upload"),
        F.when(base_wins, F.col("_base.o._seq")).otherwise(F.col("_win.o._seq") * sign).alias("_win_seq"),
    ]
    meta += [F.col(f"_base.ins.{c}").alias(f"_base_{c}") for c in extra_base]
    return agg.select(*[F.col(k) for k in key], *out, *meta)


def insert_if_absent(stored: DataFrame, candidates: DataFrame, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Rows of ``candidates`` (with order columns) whose key is in neither ``stored`` nor an earlier candidate.

    Returns only the new rows, one per key, the first candidate winning.
    """
    first = candidates.groupBy(*key).agg(
        F.min(F.struct(*[F.col(c) for c in ORDER_COLS], F.struct(*[F.col(c) for c in columns]).alias("row"))).alias("f")
    ).select(*key, *[F.col(f"f.row.{c}").alias(c) for c in columns if c not in key], F.col("f._upload").alias("_upload"),
             F.col("f._seq").alias("_seq"))
    return first.join(stored.select(*key), list(key), "left_anti")


def rejected_uploads(rows: DataFrame, bad: Column, reason: Column, upload_col: str = "upload_id") -> DataFrame:
    """Uploads holding at least one bad row, with the first reason (by seq).

    The per-upload aggregate is partial on the map side, so one large upload
    does not gather on one task.
    """
    return (rows.where(bad)
            .groupBy(upload_col)
            .agg(F.min(F.struct(F.col("seq"), reason.alias("reason"))).alias("r"))
            .select(upload_col, F.col("r.reason").alias("reason")))


def drop_rejected(rows: DataFrame, rejected: DataFrame, upload_col: str = "upload_id") -> DataFrame:
    """Keep rows whose upload is not rejected.

    The rejected set is not broadcast by hint: Spark broadcasts it only when
    its size is under the broadcast threshold and otherwise shuffles.  A set
    that was written before has a known size, which spares ``rows`` the shuffle.
    """
    return rows.join(rejected.select(upload_col), upload_col, "left_anti")
