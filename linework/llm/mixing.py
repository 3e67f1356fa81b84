"""Mixing sources in chosen proportions, in DataFrame expressions throughout.

Each source gets a target of words by its weight. Its rows stand in a random
order, repeated as often as the target asks, and are cut there into blocks. How
many blocks of each source an output shard gets is drawn as if all blocks were
dealt at random: a tree of shards halves the quotas again and again by
multivariate hypergeometric draws, so every block goes out exactly once. The
blocks of a shard are then shuffled among each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linework.operators.running import running_total
from linework.session import checkpoint


def source_targets(rows: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3) -> DataFrame:
    """``source, source_size, target`` from rows of ``source`` and ``size``.

    Sources by code point, null last, take the weights in turn and share the sum
    of all sizes. None gets over ``most`` times its own size; what it can't take
    goes to the others by weight. So all targets are a common level times the
    weight, or the limit: with sources ordered by limit per weight, those below
    the level come first. The windows run over one row for each source.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), turn % len(weights))
    limited = sizes.withColumn("_w", weight).withColumn("_limit", F.col("source_size") * float(most))
    order = Window.orderBy(F.col("_limit") / F.col("_w"), F.asc_nulls_last("source"))
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everywhere = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everywhere) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    levels = limited.withColumn("_level", left / F.sum("_w").over(onward))
    above = F.when(F.col("_limit") > F.col("_level") * F.col("_w"), F.col("_level"))
    level = F.first(above, ignorenulls=True).over(everywhere)
    return levels.select("source", "source_size", F.least("_limit", F.coalesce(level * F.col("_w"), "_limit")).alias("target"))


def hypergeometric(good: Column, total: Column, drawn: Column, uniform: Column) -> Column:
    """How many of ``good`` items are among ``drawn`` out of ``total``, for a ``uniform`` number from 0 to 1.

    Inverts the distribution by adding up the weights of all counts within twelve
    standard deviations of the likeliest; what lies beyond is below 1e-30.
    """
    share = good / F.greatest(total, F.lit(1))
    spread = F.sqrt(drawn * share * (1 - share) * (total - drawn) / F.greatest(total - 1, F.lit(1))) * 12 + 12
    likeliest = (good + 1.0) * (drawn + 1.0) / (total + 2.0)
    least = F.greatest(F.lit(0), drawn - total + good, F.floor(likeliest - spread)).cast("bigint")
    most = F.greatest(least, F.least(good, drawn, F.ceil(likeliest + spread))).cast("bigint")
    counts = F.sequence(least, most)

    def next_weight(w: Column, k: Column) -> Column:
        return w * (good - k) * (drawn - k) / ((k + 1.0) * (total - good - drawn + k + 1))

    one, zero = F.lit(1.0), F.lit(0.0)
    whole = F.aggregate(counts, F.struct(one.alias("w"), zero.alias("sum")), lambda a, k: F.struct(next_weight(a["w"], k).alias("w"), (a["sum"] + a["w"]).alias("sum")))
    # the weight still to pass is part of the state, so it is worked out once
    start = F.struct(one.alias("w"), (uniform * whole["sum"]).alias("rest"), F.lit(0).cast("bigint").alias("n"))
    passed = F.aggregate(counts, start, lambda a, k: F.struct(
        next_weight(a["w"], k).alias("w"), (a["rest"] - a["w"]).alias("rest"), (a["n"] + F.when(a["rest"] >= a["w"], 1).otherwise(0)).alias("n")))
    return F.least(least + passed["n"], most)


def shard_quotas(blocks: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``shard, source_no, n``: blocks of each source for each shard, from ``source_no, n``.

    Shards get equally many blocks, give or take one. A node of the tree is a
    range of shards with its quotas, one number for each source.
    """
    quota = F.struct(F.col("source_no").alias("s"), F.col("n").cast("bigint").alias("n"))
    nodes = blocks.agg(F.sort_array(F.collect_list(quota)).alias("quotas"), F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("all"))
    nodes = nodes.withColumns({"lo": F.lit(0), "hi": F.lit(shards)})
    up_to = lambda shard: F.floor(shard * F.col("all") / F.lit(shards)).cast("bigint")

    def draw(state: Column, quota: Column) -> Column:
        """Draw one source's share of the left half from what the sources before it left."""
        uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("lo"), F.col("hi"), quota["s"]), 11) / F.lit(float(2**53))
        n = hypergeometric(quota["n"], state["total"], state["drawn"], uniform)
        taken = F.concat(state["left"], F.array(F.struct(quota["s"].alias("s"), n.alias("n"))))
        return F.struct((state["total"] - quota["n"]).alias("total"), (state["drawn"] - n).alias("drawn"), taken.alias("left"))

    for _ in range((shards - 1).bit_length()):
        middle = F.floor((F.col("lo") + F.col("hi")) / 2).cast("int")
        start = F.struct(
            (up_to(F.col("hi")) - up_to(F.col("lo"))).alias("total"), (up_to(middle) - up_to(F.col("lo"))).alias("drawn"),
            F.array().cast("array<struct<s:int,n:bigint>>").alias("left"),
        )
        halved = nodes.withColumn("_left", F.aggregate("quotas", start, draw)["left"]).withColumn("_middle", middle)
        rest = F.zip_with("quotas", "_left", lambda q, l: F.struct(q["s"].alias("s"), (q["n"] - l["n"]).alias("n")))
        half = lambda lo, hi, quotas: F.struct(F.col(lo).alias("lo"), F.col(hi).alias("hi"), quotas.alias("quotas"))
        halves = F.array(half("lo", "_middle", F.col("_left")), half("_middle", "hi", rest))
        nodes = halved.select("all", F.explode(F.filter(halves, lambda x: x["lo"] < x["hi"])).alias("_x")).select("all", "_x.*")
    return nodes.select(F.col("lo").alias("shard"), F.explode("quotas").alias("_q")).select("shard", F.col("_q.s").alias("source_no"), "_q.n")


def mix_sources(
    rows: DataFrame, key: str = "doc_id", weights: tuple[float, ...] = (5, 2, 1), most: float = 3,
    shards: int = 64, block_size: int = 20_000, seed: int = 0,
) -> DataFrame:
    """Place rows of ``key, source, size`` in the shards of a mix that meets each source's target.

    Adds ``row`` (a number for each row given), ``source_size``, ``target``,
    ``copy``, ``shard`` and ``place``. A row that the mix takes several times comes
    out once for each; one that it leaves out comes out once, without a shard. The
    rows of a shard, in the order of ``place``, are shuffled. Give ids instead of
    long texts and join these afterwards.

    A source's words differ from its target by half of one row at most, and by much
    less where it has rows of many sizes. The null
    source is one of its own; a null size is 0; equal rows count each; a source
    without words has target 0 and isn't taken. The same rows, weights and seed
    give the same mix. An empty table gives an empty mix.
    """
    sized = rows.select(F.col(key).alias("id"), "source", F.coalesce("size", F.lit(0)).cast("bigint").alias("size"))
    targets = source_targets(sized, weights, most)
    blocks = F.ceil(F.col("target") / block_size)
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    targets = checkpoint(targets.withColumns({"n": blocks, "source_no": number}))
    named = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    order = F.struct(F.xxhash64(F.lit(seed), "id", "size").alias("h"), "id", "size")
    ordered = running_total(named.withColumn("_order", order), "source_no", "_order", "size", "_end")
    # as many copies as end within the target; what is missing then is made up for by the row that fits best
    whole = F.when(F.col("source_size") > 0, F.greatest(F.floor((F.col("target") - F.col("_end")) / F.col("source_size")) + 1, F.lit(0))).otherwise(0)
    numbered = checkpoint(ordered.withColumns({"_copies": whole.cast("int"), "row": F.monotonically_increasing_id()}))
    missing = numbered.groupBy("source_no").agg((F.first("target") - F.sum(F.col("size") * F.col("_copies"))).alias("_missing"))
    off = F.abs(F.col("size") - F.col("_missing"))  # one number for each source goes to every task
    spare = numbered.join(F.broadcast(missing), "source_no").where((F.col("_copies") < F.ceil(F.col("target") / F.nullif("source_size", F.lit(0)))) & (off < F.col("_missing")))
    added = spare.groupBy("source_no").agg(F.min(F.struct(off.alias("off"), "_order", "row")).alias("_a")).select(F.col("_a.row").alias("row"), F.lit(1).alias("_one"))
    copies = F.col("_copies") + F.coalesce("_one", F.lit(0))
    middle = F.col("_end") - F.col("size") / 2
    each = numbered.join(added, "row", "left").withColumn("copy", F.explode_outer(F.when(copies > 0, F.sequence(F.lit(0), copies - 1))))
    at = (middle + F.col("copy") * F.col("source_size")) / F.col("target")
    each = each.withColumn("block", F.when(F.col("copy").isNotNull(), F.least(F.floor(at * F.col("n")), F.col("n") - 1).cast("bigint")))

    quotas = checkpoint(shard_quotas(targets.where("n > 0").select("source_no", "n"), shards, seed).where("n > 0"))
    through = F.sum("n").over(Window.partitionBy("source_no").orderBy("shard"))
    dealt = quotas.withColumn("_to", through).select("source_no", "shard", F.explode(F.sequence(F.col("_to") - F.col("n"), F.col("_to") - 1)).alias("block"))
    place = F.when(F.col("shard").isNotNull(), F.xxhash64(F.lit(seed), "shard", "id", "copy"))
    placed = each.join(dealt, ["source_no", "block"], "left")
    return placed.select("row", F.col("id").alias(key), "source", "size", "source_size", "target", "copy", "shard", place.alias("place"))
