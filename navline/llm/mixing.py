"""A mix of sources at target weights, by copying or leaving out whole documents.

A source's target over its size is the number of copies each of its documents should get.  The whole
part is given to all; the fraction is settled by pivotal rounding.  Two documents at a time pass words
between them at random until one is taken in full or left out, such that the words taken together stay the
same and every document keeps its chance.  The other document meets the next one.

Documents are settled in blocks of about ``BLOCK`` rows, each of which leaves one undecided document; these
form the next level's blocks, down to one document per source, which goes to the nearer side.  That one may be
large, so the gap it leaves to the target is closed with smaller documents, drawn by chance and largest first: more of them
are taken, or some left out.  A source of any size is thus spread over all tasks, and its words end within a small
document of the target.  All chances derive from hashes of the rows, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navline.llm.common import words

BLOCK = 100
FILLERS = 256  # documents of each power of two in size that may close a source's gap
KEY = ("source", "doc_id", "size", "nth")

# ``r`` is the undecided document and ``x`` the next one; ``w`` are a document's words and ``m`` those it holds.
# Either r or x gives words to the other until one of them is full or empty; ``done`` gets that one.
_PAIR = """
transform(array(named_struct('a', least(s.r.w - s.r.m, x.m), 'b', least(s.r.m, x.w - x.m))), d ->
  CASE WHEN x.u * (d.a + d.b) < d.b THEN
    CASE WHEN s.r.w - s.r.m <= x.m
      THEN named_struct('r', named_struct('doc_id', x.doc_id, 'nth', x.nth, 'w', x.w, 'm', x.m - d.a, 'u', x.u),
                        'done', array_append(s.done, named_struct('doc_id', s.r.doc_id, 'nth', s.r.nth, 'size', s.r.w, 'taken', 1)))
      ELSE named_struct('r', named_struct('doc_id', s.r.doc_id, 'nth', s.r.nth, 'w', s.r.w, 'm', s.r.m + d.a, 'u', s.r.u),
                        'done', array_append(s.done, named_struct('doc_id', x.doc_id, 'nth', x.nth, 'size', x.w, 'taken', 0))) END
  ELSE
    CASE WHEN s.r.m <= x.w - x.m
      THEN named_struct('r', named_struct('doc_id', x.doc_id, 'nth', x.nth, 'w', x.w, 'm', x.m + d.b, 'u', x.u),
                        'done', array_append(s.done, named_struct('doc_id', s.r.doc_id, 'nth', s.r.nth, 'size', s.r.w, 'taken', 0)))
      ELSE named_struct('r', named_struct('doc_id', s.r.doc_id, 'nth', s.r.nth, 'w', s.r.w, 'm', s.r.m - d.b, 'u', s.r.u),
                        'done', array_append(s.done, named_struct('doc_id', x.doc_id, 'nth', x.nth, 'size', x.w, 'taken', 1))) END
  END)[0]
"""


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """(source, source_size, documents, target) from rows of (source, size).

    Sources in the order of their code points, NULL last, get ``weights`` in turn and share the sum of all
    sizes by weight.  No target exceeds ``most`` times its source's size; what is above that is shared
    again by weight among the others.
    """
    found = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    order = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    turn = F.array(*[F.lit(w) for w in weights])
    found = found.withColumn("weight", turn[(F.row_number().over(order) - 1) % len(weights)])
    # A source is capped if its limit per weight is below what is left per weight for it and all larger ones.
    ratio = F.col("source_size") * most / F.col("weight")
    rising = Window.orderBy(ratio, F.col("source").asc_nulls_last())
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    from_here = rising.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(F.col("source_size") * most).over(before), F.lit(0))
    found = found.withColumn("share", left / F.sum("weight").over(from_here)).withColumn("ratio", ratio)
    share = F.min(F.when(F.col("share") <= F.col("ratio"), F.col("share"))).over(everything)
    first_free = F.min(F.when(F.col("share") <= F.col("ratio"), F.col("ratio"))).over(everything)
    free = F.col("ratio") >= first_free
    target = F.when(free, F.col("least_share") * F.col("weight")).otherwise(F.col("source_size") * most).cast("double")
    share = F.max(F.when(F.col("ratio") == F.col("first_free"), F.col("share"))).over(everything)
    return (
        found.withColumn("first_free", first_free).withColumn("least_share", share)
        .select("source", "source_size", "documents", target.alias("target"))
    )


def _settle(open_: DataFrame, blocks: Column) -> DataFrame:
    """Per block: ``done`` documents and the one left undecided, ``r``."""
    uniform = F.shiftrightunsigned(F.xxhash64("source", "doc_id", "w", "nth", "blocks"), 11) / F.lit(float(1 << 53))
    rows = open_.withColumn("blocks", blocks).withColumns({
        "block": F.pmod(F.xxhash64("doc_id", "w", "nth"), F.col("blocks")), "u": uniform,
    })
    gathered = rows.groupBy("source", "block").agg(F.sort_array(F.collect_list(F.struct("doc_id", "nth", "w", "m", "u"))).alias("xs"))
    none = "cast(array() AS array<struct<doc_id: {}, nth: int, size: bigint, taken: int>>)".format(
        open_.schema["doc_id"].dataType.simpleString()
    )
    fold = f"aggregate(slice(xs, 2, size(xs)), named_struct('r', xs[0], 'done', {none}), (s, x) -> {_PAIR})"
    return gathered.select("source", F.expr(fold).alias("s")).select("source", "s.r", "s.done")


def _close_gaps(settled: DataFrame, rates: DataFrame, most: int) -> DataFrame:
    """``settled`` with some documents more or fewer taken, such that each source comes as near to its target as small ones allow."""
    known = settled.join(rates, F.col("source").eqNullSafe(F.col("_source")))
    gaps = known.groupBy(F.col("source").alias("_of")).agg(
        (F.max("target") - F.sum(F.coalesce("size", F.lit(0)) * (F.col("whole") + F.col("taken")))).alias("gap")
    )
    fits = f"size > 0 AND size <= abs(gap) AND CASE WHEN gap > 0 THEN taken = 0 AND whole < {most} ELSE taken = 1 END"
    order = F.struct((-F.floor(F.log2("size"))).alias("class"), F.xxhash64("source", "doc_id", "size", "nth").alias("u"), "doc_id", "nth", "size")
    fillers = known.join(gaps, F.col("source").eqNullSafe(F.col("_of"))).where(fits).select("source", "gap", order.alias("x"))
    drawn = F.row_number().over(Window.partitionBy("source", "x.class").orderBy("x.u", "x.doc_id", "x.nth"))
    drawn = fillers.withColumn("_rank", drawn).where(F.col("_rank") <= FILLERS)
    fill = """aggregate(xs, named_struct('left', abs(gap), 'used', slice(xs, 1, 0)), (s, x) -> CASE WHEN x.size <= s.left
        THEN named_struct('left', s.left - x.size, 'used', array_append(s.used, x)) ELSE s END).used"""
    used = drawn.groupBy("source", "gap").agg(F.sort_array(F.collect_list("x")).alias("xs")).selectExpr("source", "gap", f"explode({fill}) AS x")
    more = used.selectExpr("source", "x.doc_id", "x.nth", "x.size", "CAST(sign(gap) AS INT) AS taken")
    changed = settled.select("source", "doc_id", "nth", "size", "taken").union(more)
    return changed.groupBy("source", "doc_id", "nth", "size").agg(F.sum("taken").cast("int").alias("taken"))


def mix_copies(sizes: DataFrame, most: int = 3, **options) -> DataFrame:
    """(source, doc_id, size, nth, source_size, target, copies) for every row of (source, doc_id, size).

    ``nth`` numbers rows that are equal in all three.  ``copies`` is 0 to ``most``.
    """
    sizes = sizes.groupBy("source", "doc_id", "size").agg(F.count(F.lit(1)).cast("int").alias("n"))
    sizes = sizes.select("source", "doc_id", "size", F.explode(F.sequence(F.lit(1), "n")).alias("nth")).checkpoint()
    targets = source_targets(sizes, most=most, **options).checkpoint()
    rate = F.least(F.lit(float(most)), F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
    rates = targets.select(
        F.col("source").alias("_source"), "source_size", "target", "documents", F.floor(rate).cast("int").alias("whole"),
        (rate - F.floor(rate)).alias("part"),
    )
    same = F.col("source").eqNullSafe(F.col("_source"))
    open_ = sizes.where("size > 0").join(rates, same).select(
        "source", "doc_id", "nth", F.col("size").alias("w"), (F.col("size") * F.col("part")).alias("m"), "documents"
    )
    largest = targets.agg(F.max("documents")).first()[0] or 0
    settled = sizes.where("size = 0 OR size IS NULL").select("source", "doc_id", "nth", "size", F.lit(0).alias("taken"))
    per_block = BLOCK
    while largest > 0:
        level = _settle(open_, F.ceil(F.col("documents") / per_block)).checkpoint()
        done = level.select("source", F.explode("done").alias("d")).select("source", "d.doc_id", "d.nth", "d.size", "d.taken")
        settled = settled.union(done)
        rest = level.select("source", "r.doc_id", "r.nth", "r.w", "r.m", "r.u")
        if per_block >= largest:  # one block, so one undecided document, per source
            last = F.when(2 * F.col("m") > F.col("w"), 1).otherwise(0)
            settled = settled.union(rest.select("source", "doc_id", "nth", F.col("w"), last))
            break
        counts = targets.select(F.col("source").alias("_source"), "documents")
        open_ = rest.drop("u").join(counts, same).drop("_source")
        per_block *= BLOCK
    return _close_gaps(settled, rates, most).join(rates, same).select(
        "source", "doc_id", "size", "nth", "source_size", "target", (F.col("whole") + F.col("taken")).alias("copies")
    )


def _sized(docs: DataFrame, doc_id: str, text: str, source: str) -> DataFrame:
    """(source, doc_id, size), with a hash of the text beside each id: ids can be NULL or repeat for other texts."""
    return docs.select(
        F.col(source).alias("source"), _identity(doc_id, text).alias("doc_id"), F.size(words(F.col(text))).cast("long").alias("size")
    )


def _identity(doc_id: str, text: str) -> Column:
    return F.struct(F.col(doc_id).alias("id"), F.xxhash64(F.col(text)).alias("print"))


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies, taken) for every row of ``docs``.

    ``size`` is a text's number of words, ``taken`` how many of them the mix has, copies counted.  NULL and
    wordless texts have size 0 and add nothing; NULL is a source of its own.  Repeated rows are settled
    each by itself.  An empty table gives no rows.
    """
    copies = mix_copies(_sized(docs, doc_id, text, source), **options)
    return copies.select(
        F.col("doc_id.id").alias("doc_id"), "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")
    )


def mixed_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """The rows of the mix, each as often as it was taken, with the columns of ``docs``.

    Where rows agree in id, source and text, one of them stands for all.
    """
    rows = docs.select(F.struct("*").alias("_row"), _identity(doc_id, text).alias("_id"), F.col(source).alias("_from"),
                       F.size(words(F.col(text))).cast("long").alias("_size"))
    copies = mix_copies(_sized(docs, doc_id, text, source), **options)
    copies = copies.where("copies > 0").groupBy("source", "doc_id", "size").agg(F.sum("copies").cast("int").alias("copies"))
    taken = rows.dropDuplicates(["_id", "_from", "_size"]).join(
        copies,
        F.col("_id").eqNullSafe(F.col("doc_id")) & F.col("_from").eqNullSafe(F.col("source")) & (F.col("_size") == F.col("size")),
    )
    return taken.select("_row", F.explode(F.sequence(F.lit(1), "copies"))).select("_row.*")
