"""How text filters interact: what each one removes, in every order in which they can run.

Documents are first counted by the set of filters they fail, so the orders are worked out on
at most 32 sums a part (for five filters), whatever the number of documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
#: What a step counts, in the order of the result's columns.
MEASURES = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def text_conditions(text: Column) -> dict[str, Column]:
    """Failure conditions of the filters that look at one text alone.

    A: under 50 words. B: less than 65 % of the words are distinct. C: more than 5 % of the
    characters are capitals A-Z. D: holds one of ``#$%&*|``.
    """
    words = F.array_remove(F.split(text, SPACE), "")
    return {
        "A": F.size(words) < 50,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 65,
        "C": F.regexp_count(text, F.lit("[A-Z]")) * 100 > F.length(text) * 5,
        "D": text.rlike(r"[#$%&*|]"),
    }


def failure_counts(docs: DataFrame, copies: int) -> DataFrame:
    """(part, mask, docs, good, toxic): documents by the set of filters they fail.

    ``docs`` has ``doc_id``, ``digest`` (of the text), ``mask`` (the bits of the failed
    filters that look at one text alone), ``part``, ``good`` and ``toxic`` (0 or 1). The bit
    ``copies`` is added for texts equal to one of a smaller ``doc_id``. Of rows that share
    text and ``doc_id`` one counts as the first; a missing ``doc_id`` comes after all others.

    A text's copies are only counted, never joined or gathered: all its documents count as
    copies, then the first of them, which ``min_by`` finds, is moved back. So a text that
    fills a third of the table costs each task one row.
    """
    order = F.coalesce("doc_id", F.lit((1 << 63) - 1))
    kinds = docs.groupBy("digest", "mask", "part", "good", "toxic").agg(F.count("*").alias("n"), F.min(order).alias("first"))
    owner = F.struct("part", "good", "toxic")
    firsts = kinds.groupBy("digest", "mask").agg(F.min_by(owner, F.struct("first", owner)).alias("owner"))
    moves = [
        F.struct((F.col("mask") + bit).alias("mask"), F.lit(n).cast("long").alias("n")) for bit, n in ((copies, -1), (0, 1))
    ]
    moved = firsts.select("owner.*", F.inline(F.array(*moves)))
    every = kinds.withColumn("mask", F.col("mask") + copies).select(moved.columns).unionByName(moved)
    sums = [F.sum(F.col("n") * F.col(c)).alias(c) for c in ("good", "toxic")]
    return every.groupBy("part", "mask").agg(F.sum("n").alias("docs"), *sums)


def _steps(order: Column) -> Column:
    """The steps of one order (an array of filter bits) over the cell of the current row."""
    mask = F.col("mask")

    def step(done: Column, bit: Column) -> Column:
        fails, gone = mask.bitwiseAND(bit) != 0, mask.bitwiseAND(done["earlier"]) != 0
        cases = [~fails & ~gone, fails & ~gone, fails & gone, mask == bit, fails & ~gone, fails & ~gone]
        weights = ["docs", "docs", "docs", "docs", "good", "toxic"]
        counts = [F.when(case, F.col(w)).otherwise(F.lit(0)).cast("long").alias(m) for case, w, m in zip(cases, weights, MEASURES)]
        return F.struct(done["earlier"].bitwiseOR(bit).alias("earlier"), F.array_append(done["steps"], F.struct(*counts)).alias("steps"))

    nothing = F.array().cast("array<struct<" + ",".join(f"{m}:bigint" for m in MEASURES) + ">>")
    return F.aggregate(order, F.struct(F.lit(0).alias("earlier"), nothing.alias("steps")), step, lambda done: done["steps"])


def audit_orders(cells: DataFrame, names: Sequence[str]) -> DataFrame:
    """One row per part, order of the filters and step, with what the step did.

    ``cells`` is the result of ``failure_counts``; ``names`` holds a letter for each bit of
    ``mask``. ``kept`` documents remain after the step and ``removed`` ones go in it;
    ``redundant`` ones fail its filter but went earlier; ``unique_fails`` fail no other
    filter; ``good_lost`` and ``toxic_lost`` are those among the removed. ``shapley`` sums
    what the filter removes over all orders. A part without documents has no rows.
    """
    orders = ["".join(order) for order in permutations(names)]
    bits = ",".join("array({})".format(",".join(str(1 << names.index(name)) for name in order)) for order in orders)
    folded = cells.select("part", F.flatten(F.transform(F.expr(f"array({bits})"), _steps)).alias("steps"))
    # A part has at most one cell for each set of filters, so this list is short.
    listed = folded.groupBy("part").agg(F.collect_list("steps").alias("cells"))

    def add(a: Column, b: Column) -> Column:
        return F.struct(*[(a[m] + b[m]).alias(m) for m in MEASURES])

    rest = F.slice("cells", F.lit(2), F.size("cells"))
    merged = F.aggregate(rest, F.col("cells")[0], lambda a, b: F.zip_with(a, b, add))
    rows = listed.select("part", F.posexplode(merged).alias("place", "counts"))
    order = F.split(F.lit(",".join(orders)), ",")[F.expr(f"place div {len(names)}").cast("int")]
    step = (F.col("place") % len(names) + 1).cast("int")
    steps = rows.select("part", order.alias("filter_order"), step.alias("step"), "counts.*")
    own = Window.partitionBy("part", F.substring("filter_order", F.col("step"), F.lit(1)))
    return steps.withColumn("shapley", F.sum("removed").over(own))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The five filters A to E over whole texts, in all 120 orders, for each source.

    A to D are those of ``text_conditions``; E fails copies of a text with a smaller
    ``doc_id``. ``labels`` (doc_id, quality, toxic) marks the documents that count as good or
    toxic; if it has several rows for one document, any of them marks it. NULL texts are
    empty and a NULL source is the part ''. An empty table gives no rows.
    """
    flags = [F.max((F.col(c) == 1).cast("int")).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))]
    marks = labels.groupBy("doc_id").agg(*flags)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("source", F.lit("")).alias("part"))
    conditions = text_conditions(F.col("text"))
    mask = sum((F.when(c, 1 << k).otherwise(0) for k, c in enumerate(conditions.values())), F.lit(0))
    # Texts are reduced to a digest and a mask before anything is shuffled.
    judged = texts.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"), mask.alias("mask"), "part")
    marked = judged.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    return audit_orders(failure_counts(marked, 1 << len(conditions)), [*conditions, "E"])


#: What ``audit_filters`` returns, in DuckDB's SQL over the tables ``documents`` and ``labels``.
FILTER_AUDIT_SQL = r"""
WITH letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS f),
orders AS (
  SELECT a.f || b.f || c.f || d.f || e.f AS filter_order
  FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.f, b.f, c.f, d.f, e.f])) = 5),
texts AS (
  SELECT doc_id, coalesce(text, '') AS text, coalesce(source, '') AS part,
    regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
fails AS (
  SELECT part, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic,
    concat(CASE WHEN len(words) < 50 THEN 'A' END,
      CASE WHEN 100 * len(list_distinct(words)) < 65 * len(words) THEN 'B' END,
      CASE WHEN 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 5 * length(text) THEN 'C' END,
      CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' END,
      CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY text) THEN 'E' END) AS failed
  FROM texts LEFT JOIN labels USING (doc_id)),
steps AS (
  SELECT part, filter_order, step, filter_order[step] AS f, good, toxic, failed,
    contains(failed, filter_order[step]) AS fail,
    translate(failed, filter_order[:step - 1], '') <> failed AS gone
  FROM (SELECT part, good, toxic, failed FROM fails) x, orders, (SELECT unnest([1, 2, 3, 4, 5]) AS step) s),
counts AS (
  SELECT part, filter_order, step, f, count_if(NOT fail AND NOT gone) AS kept, count_if(fail AND NOT gone) AS removed,
    count_if(fail AND gone) AS redundant, count_if(failed = f) AS unique_fails,
    count_if(fail AND NOT gone AND good) AS good_lost, count_if(fail AND NOT gone AND toxic) AS toxic_lost
  FROM steps GROUP BY ALL)
SELECT part, filter_order, CAST(step AS INT) AS step, CAST(kept AS BIGINT) AS kept, CAST(removed AS BIGINT) AS removed,
  CAST(redundant AS BIGINT) AS redundant, CAST(unique_fails AS BIGINT) AS unique_fails, CAST(good_lost AS BIGINT) AS good_lost,
  CAST(toxic_lost AS BIGINT) AS toxic_lost, CAST(sum(removed) OVER (PARTITION BY part, f) AS BIGINT) AS shapley
FROM counts
"""
