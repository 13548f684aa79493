"""A tamper-evident manifest of a dataset: one Merkle tree a source, and one over their tops.

Every row is hashed to a leaf. Neighbouring nodes, 16 at a time, are hashed to a node of the next
level, until one is left. Each such run of nodes is stored as a row that links to its parent. To check
a row, a recursive query climbs from its leaf to the root: at each level it hashes the leaf's own
branch together with the stored siblings, and appends which siblings they were.

Near the top, all leaves pass the same few runs. These are stored once for each `PART_LEAVES` leaves
beneath them, so no row of the table is ever joined to more leaves than that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatt.llm.tables import corpus_table, lower_ascii, saved

FANOUT = 16
PART_LEAVES = 1 << 16
TOP = -1  # the tree over all sources' tops; a source's tree has the place of its first leaf as its number
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

CLIMB = """
WITH RECURSIVE climb AS (
    SELECT place, part, tree, level, number, folded, CAST(array() AS ARRAY<STRUCT<run: BIGINT, branch: INT>>) AS trail
    FROM {leaves}
    UNION ALL
    SELECT c.place, c.part, r.up_tree, r.up_level, r.up_number,
        sha2(array_join(transform(r.digests, (digest, i) -> IF(i = c.number % {fanout}, c.folded, digest)), ''), 256),
        array_append(c.trail, named_struct('run', r.id, 'branch', CAST(c.number % {fanout} AS INT)))
    FROM climb c JOIN {runs} r
    ON c.tree = r.tree AND c.level = r.level AND c.number DIV {fanout} = r.run AND c.part = r.part
)
SELECT place, folded, trail FROM climb WHERE tree IS NULL
"""


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values, each with its length in bytes before it, so that none runs into the next."""
    fields = (F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")) for v in values)
    return F.sha2(F.concat(*(F.coalesce(field, F.lit("-")) for field in fields)).cast("binary"), 256)


def placed(rows: DataFrame, *order: Column | str) -> DataFrame:
    """The rows with `place`, which counts them from 0 in the given order, without gathering them."""
    rows = saved(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("nth", F.monotonically_increasing_id()),
        "manifest-order",
    )
    file = F.shiftright("nth", 33)
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(file.alias("file")).agg(F.count("*").alias("rows"))  # a row for each task that sorted
    offsets = counts.select("file", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("offset"))
    within = F.col("nth") - F.shiftleft(file, 33)
    return rows.join(F.broadcast(offsets), file == F.col("file")).withColumn("place", F.col("offset") + within).drop("nth", "offset")


def build_runs(nodes: DataFrame, fanout: int) -> tuple[DataFrame, DataFrame]:
    """All runs of the trees whose lowest nodes are given, and each tree's top node.

    Nodes have tree, number (from 0 in their tree), size (nodes of the tree at their level), first and
    last (places of the leaves beneath them) and digest.
    """
    most = nodes.agg(F.max("size")).first()[0] or 0
    nodes = nodes.select("tree", "number", "size", "first", "last", "digest")
    tops, levels, level = [nodes.filter("size = 1")], [], 0
    while most > 1:
        run = F.floor(F.col("number") / fanout).alias("run")
        inner = F.transform(F.array_sort(F.collect_list(F.struct("number", "digest"))), lambda node: node["digest"])
        runs = nodes.filter("size > 1").groupBy("tree", run, F.ceil(F.col("size") / fanout).alias("size")).agg(
            F.min("first").alias("first"), F.max("last").alias("last"), inner.alias("digests")
        )
        runs = saved(runs.withColumn("level", F.lit(level)), "manifest-level")
        digest = F.sha2(F.array_join("digests", "").cast("binary"), 256)
        nodes = runs.select("tree", F.col("run").alias("number"), "size", "first", "last", digest.alias("digest"))
        tops.append(nodes.filter("size = 1"))
        levels.append(runs)
        most, level = -(-most // fanout), level + 1
    if not levels:
        levels = [nodes.limit(0).select("tree", F.col("number").alias("run"), "size", "first", "last",
                                        F.array("digest").alias("digests"), F.lit(0).alias("level"))]
    every = levels[0]
    for runs in levels[1:]:
        every = every.unionByName(runs)
    top = tops[0]
    for nodes in tops[1:]:
        top = top.unionByName(nodes)
    return every, top


def by_part(nodes: DataFrame) -> DataFrame:
    """The nodes, repeated for each part of the leaves that lies beneath them."""
    first, last = (F.floor(F.col(c) / PART_LEAVES) for c in ("first", "last"))
    return nodes.withColumn("part", F.explode(F.sequence(first, last)))


def _linked_runs(leaves: DataFrame, fanout: int) -> tuple[DataFrame, DataFrame, str]:
    """The runs of all trees with their links upward, each source's top by part, and the root."""
    own = leaves.select("tree", "number", "size", F.col("place").alias("first"), F.col("place").alias("last"), F.col("leaf").alias("digest"))
    runs, tops = build_runs(own, fanout)
    tops = placed(tops.select("tree", "first", "last", "digest"), "tree")
    count = tops.count()
    tops = saved(tops.withColumn("size", F.lit(count).cast("long")), "manifest-tops")
    upper, roots = build_runs(tops.withColumns({"tree": F.lit(TOP).cast("long"), "number": F.col("place")}), fanout)
    root = roots.first()

    onward = F.lit(TOP if count > 1 else None).cast("long")
    tops = by_part(tops).select("tree", "part", F.col("digest").alias("subroot"), onward.alias("top_tree"), F.col("place").alias("top_number"))
    is_top = F.col("size") == 1
    lower = by_part(runs).join(tops, ["tree", "part"]).select(
        "tree", "level", "run", "part", "digests", "subroot",
        F.when(is_top, F.col("top_tree")).otherwise(F.col("tree")).alias("up_tree"),
        F.when(is_top, 0).otherwise(F.col("level") + 1).alias("up_level"),
        F.when(is_top, F.col("top_number")).otherwise(F.col("run")).alias("up_number"),
    )
    upper = by_part(upper).select(
        "tree", "level", "run", "part", "digests", F.lit(None).cast("string").alias("subroot"),
        F.when(~is_top, F.col("tree")).alias("up_tree"), (F.col("level") + 1).alias("up_level"), F.col("run").alias("up_number"),
    )
    linked = lower.unionByName(upper).withColumn("id", F.monotonically_increasing_id())
    return saved(linked, "manifest-runs"), tops, root["digest"] if root else ""


def _climb(spark: SparkSession, leaves: DataFrame, runs: DataFrame, fanout: int) -> DataFrame:
    """Each leaf's place, the root folded from `folded`, and the runs it passed with its branch in each."""
    limit = spark.conf.get(ROW_LIMIT, None)
    spark.conf.set(ROW_LIMIT, "-1")
    try:
        return saved(spark.sql(CLIMB.replace("{fanout}", str(fanout)), leaves=leaves, runs=runs), "manifest-climb")
    finally:
        if limit is None:
            spark.conf.unset(ROW_LIMIT)
        else:
            spark.conf.set(ROW_LIMIT, limit)


def _proofs(climbed: DataFrame, runs: DataFrame) -> DataFrame:
    """Each climb's `proof`: the hash of all siblings that it passed, left to right, level by level.

    Leaves of one run share their way from there on, so its siblings are put together once a run.
    """
    siblings = F.array_join(F.filter("digests", lambda digest, i: i != F.col("branch")), "")
    onward = climbed.filter("size(trail) > 1").groupBy(F.col("trail")[0]["run"].alias("entry")).agg(F.first("trail").alias("trail"))
    steps = onward.select("entry", F.posexplode(F.slice("trail", 2, 1 << 30)).alias("step", "at")).select("entry", "step", "at.*")
    above = (
        steps.join(runs.select("id", "digests"), F.col("run") == F.col("id"))
        .groupBy("entry").agg(F.array_sort(F.collect_list(F.struct("step", siblings.alias("text")))).alias("texts"))
        .select("entry", F.array_join(F.col("texts")["text"], "").alias("above"))
    )
    entries = runs.select("id", "digests", "subroot").join(above, F.col("id") == F.col("entry"), "left").drop("entry")
    entered = climbed.select("place", "folded", F.col("trail")[0]["run"].alias("entry"), F.col("trail")[0]["branch"].alias("branch"))
    passed = F.concat(F.coalesce(siblings, F.lit("")), F.coalesce("above", F.lit("")))
    return entered.join(entries, F.col("entry") == F.col("id"), "left").select(
        "place", "folded", "subroot", F.sha2(passed.cast("binary"), 256).alias("proof")
    )


def verify_rows(rows: DataFrame, fanout: int = FANOUT) -> DataFrame:
    """Build the manifest over `leaf` and check `seen`, the same rows' hashes as found later.

    `rows` has doc_id, source, leaf and seen. Returns doc_id, source, leaf, subroot (top of the source's
    tree), root, proof_sha256 (of all siblings between leaf and root), folded_root (what `seen` leads
    to) and verified (whether that is the root). Leaves stand in order of source, null first, and in it
    of doc_id, null first; repeated ids in order of their hash. An empty table gives an empty result.
    """
    rows = placed(saved(rows.select("doc_id", "source", "leaf", "seen"), "manifest-leaves"), "source", "doc_id", "leaf")
    # A source may hold most rows: its number of leaves joins them by source and file, not by source alone.
    own = Window.partitionBy("source")
    pieces = rows.groupBy("source", "file").agg(F.min("place").alias("start"), F.count("*").alias("rows"))
    trees = pieces.select(
        F.col("source").alias("of"), F.col("file").alias("in"), F.min("start").over(own).alias("tree"), F.sum("rows").over(own).alias("size")
    )
    leaves = saved(
        rows.join(trees, F.col("source").eqNullSafe(F.col("of")) & (F.col("file") == F.col("in")))
        .withColumns({"number": F.col("place") - F.col("tree"), "part": F.floor(F.col("place") / PART_LEAVES)})
        .drop("of", "in", "file"),
        "manifest-numbered",
    )
    runs, tops, root = _linked_runs(leaves, fanout)
    alone = F.col("size") == 1
    start = leaves.join(tops, ["tree", "part"]).select(
        "place", "part", F.when(alone, F.col("top_tree")).otherwise(F.col("tree")).alias("tree"), F.lit(0).alias("level"),
        F.when(alone, F.col("top_number")).otherwise(F.col("number")).alias("number"), F.col("seen").alias("folded"),
    )
    checked = _proofs(_climb(rows.sparkSession, start, runs, fanout), runs)
    return leaves.join(checked, "place").select(
        "doc_id", "source", "leaf", F.coalesce("subroot", "leaf").alias("subroot"), F.lit(root).alias("root"),
        F.col("proof").alias("proof_sha256"), F.col("folded").alias("folded_root"), (F.col("folded") == root).alias("verified"),
    )


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of all documents, checked against a copy in which a fifth of them lost their capitals."""
    documents = corpus_table(spark, folder, "documents")
    about = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    leaf = row_digest(*about, F.col("text"))
    seen = F.when(altered, row_digest(*about, lower_ascii(F.col("text")))).otherwise(leaf)
    return verify_rows(documents.select("doc_id", "source", leaf.alias("leaf"), seen.alias("seen"))).drop("source")
