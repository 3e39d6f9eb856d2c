"""Reassembling request chains from stored pages, with pointer doubling.

Every page requested with a token is a node; its successor is the page requested
with its own next token (the latest fetch when several were). Following chains one
page at a time would take one Spark job per page of the longest chain. Instead each
node keeps a jump pointer, a page count and, once known, the chain's end: every
round joins the node table with itself and doubles the distance covered, so a chain
of n pages resolves in about log2(n) rounds. Nodes still unresolved once the jumps
exceed the largest group lead into a cycle ('loop'); their cycle length and the
distance to it come from two more doubling passes. Each round is checkpointed, so
lineage stays short and a lost executor only repeats one round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtide.session import shared_dir

_SEP, _NULL = "\u001f", "\u001e"


def _key(token: Column) -> Column:
    """Node key: the chain's (account, stream, entity) and a token; nulls compare equal."""
    return F.concat_ws(_SEP, F.col("account_id"), F.col("stream"),
                       F.coalesce(F.col("entity_id"), F.lit(_NULL)), token)


def _jump(nodes: DataFrame, pending_limit: int | None) -> DataFrame:
    """Pointer doubling over (nk, j, d, e, m) until all end or jumps pass ``pending_limit``.

    ``j`` is the node reached after the ``d`` nodes counted so far (null once ended),
    ``e`` the end state when reached, ``m`` the least key seen on the way.
    """
    cur = nodes.checkpoint(eager=True)
    reach = 1
    while True:
        pending = cur.where(F.col("e").isNull())
        if pending.isEmpty() or (pending_limit is not None and reach >= pending_limit):
            return cur
        ahead = cur.select(F.col("nk").alias("j"), F.col("j").alias("j2"), F.col("d").alias("d2"),
                           F.col("e").alias("e2"), F.col("m").alias("m2"))
        stepped = pending.join(ahead, "j", "left").select(
            "nk", F.when(F.col("e2").isNull(), F.col("j2")).alias("j"),
            (F.col("d") + F.coalesce(F.col("d2"), F.lit(0))).alias("d"), F.col("e2").alias("e"),
            F.least(F.col("m"), F.col("m2")).alias("m"))
        cur = cur.where(F.col("e").isNotNull()).unionByName(stepped).checkpoint(eager=True)
        reach *= 2


def dangling(pages: DataFrame) -> DataFrame:
    """The pages with whether their ``next_token`` leads to no page that was requested with it."""
    requested = pages.where(F.col("request_token").isNotNull()).select(
        F.col("account_id").alias("_a"), F.col("stream").alias("_s"),
        F.col("entity_id").alias("_e"), F.col("request_token").alias("_t")).distinct()
    cond = ((pages["account_id"] == requested["_a"]) & (pages["stream"] == requested["_s"])
            & pages["entity_id"].eqNullSafe(requested["_e"]) & (pages["next_token"] == requested["_t"]))
    # ``requested`` is distinct per chain and token, so the left join never repeats a page.
    return pages.join(requested, cond, "left").select(
        *[pages[c] for c in pages.columns],
        (F.col("next_token").isNotNull() & F.col("_t").isNull()).alias("dangling"))


def chain_ends(pages_with_tokens: DataFrame) -> DataFrame:
    """One row per chain start: pages reached (each token once) and how the chain ends.

    Input: pages with ``body_ok`` and ``next_token`` (see ``adtide.sources.pages``). End states:
    'complete', 'unreadable', 'truncated' (a token with no fetched page) and 'loop'.
    """
    spark = pages_with_tokens.sparkSession
    shared_dir(spark)
    toks = pages_with_tokens
    group = ["account_id", "stream", "entity_id"]
    resolved = toks.where(F.col("request_token").isNotNull()).groupBy(*group, "request_token") \
        .agg(F.max_by(F.struct("body_ok", "next_token"), F.col("fetched_at")).alias("_p"))
    nodes = resolved.select(
        _key(F.col("request_token")).alias("nk"), F.col("_p.body_ok").alias("ok"),
        F.when(F.col("_p.next_token").isNotNull(), _key(F.col("_p.next_token"))).alias("sk"))
    known = nodes.select(F.col("nk").alias("sk"), F.lit(True).alias("_known"))
    nodes = nodes.join(known, "sk", "left").withColumn("state", _end_state())
    nodes = nodes.checkpoint(eager=True)
    largest = resolved.groupBy(*group).count().agg(F.max("count")).first()[0] or 0

    done = _jump(nodes.select(
        "nk", F.when(F.col("state").isNull(), F.col("sk")).alias("j"), F.lit(1).alias("d"),
        F.col("state").alias("e"), F.col("nk").alias("m")), max(largest, 1))
    ended = done.where(F.col("e").isNotNull()).select("nk", F.col("d").alias("pages"),
                                                      F.col("e").alias("end_state"))
    looping = done.where(F.col("e").isNull())
    per_node = ended.unionByName(_loop_pages(nodes, looping))

    starts = toks.where((F.col("page_no") == 0) & F.col("request_token").isNull())
    first = starts.select(*group, "fetched_at", F.col("body_ok").alias("ok"),
                          F.when(F.col("next_token").isNotNull(), _key(F.col("next_token")))
                          .alias("sk"))
    first = first.join(known, "sk", "left").withColumn("state", _end_state())
    joined = first.join(per_node.withColumnRenamed("nk", "sk"), "sk", "left")
    return joined.select(
        *group, "fetched_at",
        F.when(F.col("state").isNotNull(), F.lit(1)).otherwise(F.col("pages") + 1)
         .cast("long").alias("pages"),
        F.coalesce(F.col("state"), F.col("end_state")).alias("end_state"))


def _end_state() -> Column:
    """How a chain ends at this page, or null when it continues."""
    return (F.when(~F.col("ok"), F.lit("unreadable"))
            .when(F.col("sk").isNull(), F.lit("complete"))
            .when(F.col("_known").isNull(), F.lit("truncated")))


def _loop_pages(nodes: DataFrame, looping: DataFrame) -> DataFrame:
    """Pages reached from nodes that lead into a cycle: distance to it plus its length."""
    if looping.isEmpty():
        return looping.select("nk", F.lit(0).cast("long").alias("pages"),
                              F.lit("loop").alias("end_state"))
    # After the doubling passed every group's size, each jump pointer sits on the cycle,
    # and every cycle node is some node's jump target; ``m`` is then the cycle's least key.
    on_cycle = looping.select(F.col("j").alias("nk")).distinct()
    cycle_id = on_cycle.join(looping.select("nk", F.col("m").alias("cid")), "nk")
    length = cycle_id.groupBy("cid").agg(F.count(F.lit(1)).alias("cycle"))
    tail_nodes = nodes.join(looping.select("nk"), "nk", "left_semi")
    marked = tail_nodes.join(on_cycle.withColumn("_c", F.lit(True)), "nk", "left")
    to_cycle = _jump(marked.select(
        "nk", F.when(F.col("_c").isNull(), F.col("sk")).alias("j"),
        F.when(F.col("_c").isNull(), F.lit(1)).otherwise(F.lit(0)).alias("d"),
        F.when(F.col("_c").isNotNull(), F.lit("loop")).alias("e"),
        F.col("nk").alias("m")), None)
    target = looping.select("nk", "j").join(
        cycle_id.select(F.col("nk").alias("j"), "cid"), "j").join(length, "cid")
    return to_cycle.join(target, "nk").select(
        "nk", (F.col("d") + F.col("cycle")).cast("long").alias("pages"),
        F.lit("loop").alias("end_state"))
