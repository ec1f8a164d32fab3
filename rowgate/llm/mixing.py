"""Mixing overlapping sources to token targets as a min-cost flow.

Documents are summed up by membership pattern (the set of sources they count for). Each
pattern offers its tokens several times over, each repetition dearer than the one before, so
the flow that meets the sources' targets at least cost repeats as little as it can. What the
flow takes from a pattern is then drawn from its documents in a seeded random order.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgate.llm.columns import stored

#: Slices of the random order of a pattern's documents, so that no task orders a whole one.
SLICES = 16_384


def shared_targets(sizes: dict, weights: dict, total: float, most: float = 2.0) -> dict[object, float]:
    """Split ``total`` over sources by weight; none gets over ``most`` times its size, and
    what that cuts off is shared again among the others by weight."""
    targets, open_ = {s: 0.0 for s in sizes}, set(sizes)
    while open_:
        unit = total / sum(weights[s] for s in open_)
        full = {s for s in open_ if unit * weights[s] > most * sizes[s]}
        for s in full or open_:
            targets[s] = most * sizes[s] if full else unit * weights[s]
        total -= sum(targets[s] for s in full)
        open_ = open_ - full if full else set()
    return targets


def route(capacity: dict[tuple, int], targets: dict[object, float], repeats: int = 2) -> dict[tuple, dict[object, float]]:
    """Tokens each pattern gives each of its sources: the cheapest flow that fills the
    targets as far as the patterns' repeated tokens allow.

    The k-th repetition of a pattern costs k a token, whatever source it goes to. Every round
    finds the cheapest way to an unfilled source, which may hand tokens on from one source to
    another that shares the pattern, and sends all it can.
    """
    given: dict[tuple, dict[object, float]] = {p: defaultdict(float) for p in capacity}
    used = dict.fromkeys(capacity, 0.0)
    by_source = defaultdict(list)
    for pattern in sorted(capacity, key=repr):
        for source in pattern:
            by_source[source].append(pattern)
    for level in range(1, repeats + 1):
        for source in sorted(by_source, key=repr):
            while (lacking := targets.get(source, 0.0) - sum(given[p][source] for p in by_source[source])) > 1e-6:
                way = _cheapest_way(source, by_source, given, used, capacity, level)
                if way is None:
                    break
                pattern = way[-1][1]
                amount = min(lacking, capacity[pattern] * level - used[pattern])
                for (_, shared), (giver, _) in zip(way, way[1:]):
                    amount = min(amount, given[shared][giver])
                for k, (taker, shared) in enumerate(way):
                    given[shared][taker] += amount
                    if k + 1 < len(way):
                        given[shared][way[k + 1][0]] -= amount
                used[pattern] += amount
    return given


def _cheapest_way(source, by_source, given, used, capacity, level) -> list[tuple] | None:
    """Shortest chain of (taking source, pattern) that ends at a pattern with tokens left at
    this repetition; each step before the end takes over tokens another source holds."""
    ways, seen = [[(source, p)] for p in by_source[source]], {source}
    while ways:
        for way in ways:
            if capacity[way[-1][1]] * level - used[way[-1][1]] > 1e-6:
                return way
        longer = []
        for way in ways:
            for giver, held in given[way[-1][1]].items():
                if held > 1e-6 and giver not in seen:
                    seen.add(giver)
                    longer += [[*way, (giver, p)] for p in by_source[giver]]
        ways = longer
    return None


def pattern_sizes(docs: DataFrame) -> dict[tuple, int]:
    """Tokens by membership pattern, from columns ``sources`` (array) and ``size``.

    One row for each distinct pattern reaches the driver, whatever the number of documents.
    """
    pattern = F.array_sort(F.array_distinct("sources"))
    rows = docs.groupBy(pattern.alias("pattern")).agg(F.sum("size").alias("size")).collect()
    return {tuple(r["pattern"]): int(r["size"]) for r in rows}


def draw(docs: DataFrame, take: dict[tuple, float], sizes: dict[tuple, int], seed: int = 0) -> DataFrame:
    """``docs`` with ``copies``: how often each document is taken, so that every pattern
    gives about ``take`` tokens (off by at most half of one document).

    Needs columns ``doc_id``, ``tie`` (a digest of the row), ``sources`` and ``size``. All
    copies but the last are whole passes; the last takes documents in the order of a seeded
    hash. Reruns and other partitionings draw the same documents; equal rows may differ in
    their copies only where the draw ends between them.
    """
    spark = docs.sparkSession
    # What the flow leaves of a token by rounding is none.
    shares = {p: divmod(round(take[p], 3), n) if n else (0, 0.0) for p, n in sizes.items()}
    plan = [(list(p), int(passes), float(rest)) for p, (passes, rest) in shares.items()]
    plan_df = spark.createDataFrame(plan, "pattern array<string>, passes int, rest double")
    order = F.xxhash64(F.lit(seed), "doc_id", "tie")
    placed = docs.withColumns(
        {"pattern": F.array_sort(F.array_distinct("sources")), "place": order, "slice": F.pmod(order, F.lit(SLICES))}
    )
    totals = placed.groupBy("pattern", "slice").agg(F.sum("size").alias("n"))
    before = totals.selectExpr("pattern", "slice", "n", "sum(n) over (partition by pattern order by slice) - n as before")
    plans = before.join(F.broadcast(plan_df), "pattern").withColumn(
        "state", F.expr("case when rest = 0 then 0 when before + n <= rest then 1 when before >= rest then 0 else -1 end")
    )
    # Only the one slice of a pattern in which its draw ends needs its documents in order.
    edge = plans.filter("state = -1").select("pattern", "slice", "before", "rest", "passes")
    whole = plans.filter("state >= 0").groupBy("pattern", "passes").agg(
        F.max(F.when(F.col("state") == 1, F.col("slice"))).alias("last")
    )
    ended = placed.join(F.broadcast(edge), ["pattern", "slice"]).selectExpr(
        *docs.columns, "passes",
        "before + sum(size) over (partition by pattern, slice order by place, doc_id, tie rows unbounded preceding) - size / 2 <= rest as drawn",
    )
    others = placed.join(F.broadcast(edge.select("pattern", "slice")), ["pattern", "slice"], "left_anti")
    others = others.join(F.broadcast(whole), "pattern").selectExpr(*docs.columns, "passes", "coalesce(slice <= last, false) as drawn")
    both = others.unionByName(ended)
    return both.withColumn("copies", F.col("passes") + F.col("drawn").cast("int")).drop("passes", "drawn")


def _mixed(docs: DataFrame, cycle: tuple[float, ...], share: float, repeats: int) -> tuple[DataFrame, DataFrame]:
    """``docs`` (doc_id, tie, size, sources and more) with copies, and its patterns' sources
    with their sizes and targets."""
    sizes = pattern_sizes(docs)
    by_source: dict[str, int] = defaultdict(int)
    for pattern, size in sizes.items():
        for source in pattern:
            by_source[source] += size
    order = sorted(by_source, key=lambda s: (s == "", s))
    weights = {s: cycle[k % len(cycle)] for k, s in enumerate(order)}
    targets = shared_targets(by_source, weights, share * sum(sizes.values()), repeats)
    taken = {p: sum(g.values()) for p, g in route(sizes, targets, repeats).items()}
    rows = [(list(p), [by_source[s] for s in p], [float(targets[s]) for s in p]) for p in sizes]
    known = docs.sparkSession.createDataFrame(rows, "sources array<string>, source_sizes array<long>, targets array<double>")
    return draw(docs, taken, sizes), known


def _sized(docs: DataFrame, *columns) -> DataFrame:
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    several = docs.schema["source"].dataType.typeName() == "array"
    sources = F.coalesce(F.col("source") if several else F.array("source"), F.array())
    # A prefix keeps the NULL source apart from every named one.
    named = F.transform(sources, lambda s: F.coalesce(F.concat(F.lit("="), s), F.lit("")))
    named = F.when(F.size(named) > 0, F.array_sort(F.array_distinct(named))).otherwise(F.array(F.lit("")))
    return docs.select("doc_id", *columns, F.xxhash64("text").alias("tie"), words.alias("size"), named.alias("sources"))


def mix_sources(docs: DataFrame, cycle: tuple[float, ...] = (5, 2, 1), share: float = 1.5, repeats: int = 2) -> DataFrame:
    """Every document with its part in a mix of ``share`` times all words.

    ``docs`` has ``doc_id``, ``text`` and ``source``, which is a name or an array of names: a
    document may count for several sources, but each copy of it fills the target of one.
    Without any name it belongs to the NULL source. Sources by code point, NULL last, weigh
    as ``cycle`` says over and over; no source's target exceeds ``repeats`` times its words
    (``shared_targets``). Returns doc_id, source, size (words), source_sizes and targets
    (arrays, by code point of the document's different sources, NULL first), copies and taken
    (size times copies). NULL and empty texts have size 0 and are taken at most ``repeats``
    times too; sources without any word give nothing. The sums by set of sources are all that
    reaches the driver.
    """
    drawn, known = _mixed(stored(_sized(docs, "source"), "sizes"), cycle, share, repeats)
    return drawn.join(F.broadcast(known), "sources").select(
        "doc_id", "source", "size", "source_sizes", "targets", "copies", (F.col("size") * F.col("copies")).alias("taken")
    )


def mixed_documents(docs: DataFrame, cycle: tuple[float, ...] = (5, 2, 1), share: float = 1.5, repeats: int = 2) -> DataFrame:
    """The mix itself: the rows of ``docs``, with all their columns, each as often as it is
    taken by ``mix_sources``."""
    drawn, _ = _mixed(_sized(docs, F.struct(*docs.columns).alias("row")), cycle, share, repeats)
    return drawn.filter("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).select("row.*")
