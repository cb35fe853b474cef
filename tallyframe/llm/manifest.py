"""A Merkle manifest of a dataset, with a proof for every row.

Each row is a leaf, the hash of its chosen columns. Per group (such as the
source) the leaves stand in order of their id; runs of 16 nodes are hashed
together until one is left, and the groups' hashes are joined in the same way
to the root. Whoever knows the root can check a single row with its proof.

The proofs come from pointer jumping over the inner nodes. A node holds the
siblings on its way to an ancestor and a pointer to that ancestor. A self-join
appends the ancestor's own siblings and takes over its pointer, which doubles
the distance, until every node has reached the root.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.tables import stored

RUN = 16
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
#: The tree that joins the groups; those of the groups are numbered from 0.
TOP = -1


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def leaf_hash(values: Sequence[Column]) -> Column:
    """The hash of a row: for each value ``-`` if NULL, else its length in bytes, a colon and the value as text."""
    texts = [v.cast("string") for v in values]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def placed(rows: DataFrame, group: str, order: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``rows`` with ``at``, their place in their group, counted from 0, and a table ``of``, ``group_no``, ``n`` of the groups.

    The rows are sorted by ranges over all tasks, so a group of any size is
    numbered by many of them; what is added up are the rows of each group in
    each range.
    """
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(ranges, group, *order).sortWithinPartitions(group, *order)
    ordered = stored(ordered.withColumn("_row", F.monotonically_increasing_id()), "ordered-leaves")
    part = F.shiftright("_row", 33)
    pieces = ordered.groupBy(F.col(group).alias("of"), part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    of = F.struct(F.col("of").isNotNull().alias("named"), "of")  # NULL first, and a key that is never NULL
    before = Window.partitionBy(of).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = pieces.select(of.alias("_of"), "_part", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    key = F.struct(F.col(group).isNotNull().alias("named"), F.col(group).alias("of"))
    numbered = ordered.withColumn("_key", key).join(shifts, (F.col("_key") == F.col("_of")) & (part == F.col("_part")))
    groups = pieces.groupBy("of").agg(F.sum("_n").alias("n"))
    return numbered.withColumn("at", F.col("_row") + F.col("_shift")).drop("_row", "_key", "_of", "_part", "_shift"), groups


def runs_of(nodes: DataFrame, level: int, carried: Sequence[str] = ()) -> DataFrame:
    """The runs of one level: ``tree``, ``level``, ``at``, ``n`` (leaves of the tree), ``members`` and their joint ``hash``.

    A tree of a single leaf is that leaf, without a hash of its own.
    """
    member = F.struct((F.col("at") % RUN).cast("int").alias("slot"), "hash", *carried)
    joint = F.when(F.col("n") == 1, F.col("members")[0]["hash"]).otherwise(digest(F.array_join("members.hash", "")))
    return (
        nodes.groupBy("tree", F.floor(F.col("at") / RUN).alias("at"))
        .agg(F.first("n").alias("n"), F.array_sort(F.collect_list(member)).alias("members"))
        .select("tree", F.lit(level).alias("level"), "at", "n", "members", joint.alias("hash"))
    )


def siblings(members: Column, slot: Column) -> Column:
    """The hashes to the left and right of a member of a run."""
    left, right = F.slice(members, F.lit(1), slot), F.slice(members, slot + 2, F.lit(RUN))
    return F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right"))


def levels(nodes: DataFrame, carried: Sequence[str] = ()) -> list[DataFrame]:
    """All runs of the trees whose leaves are ``nodes`` (``tree``, ``at``, ``n``, ``hash``), level by level, each stored."""
    found = [stored(runs_of(nodes, 0, carried), "manifest-runs")]
    most = found[0].agg(F.max("n")).first()[0] or 0
    while RUN ** len(found) < most:
        below = found[-1].where(F.col("n") > RUN ** len(found))
        found.append(stored(runs_of(below.select("tree", "at", "n", "hash"), len(found)), "manifest-runs"))
    return found


def jumped(nodes: DataFrame, depth: int) -> DataFrame:
    """The inner nodes with all siblings up to the root, which is less than ``depth`` steps away.

    ``nodes`` has ``node``, ``up`` (the parent, NULL at the root), ``height``,
    ``path`` (the siblings on the way to ``up``), ``subroot`` and ``root``.
    Many nodes share an ancestor at distance d, but only about one in 16**d
    nodes is that high: the side with the ancestors shrinks as they grow hot.
    """
    distance = 1
    while distance < depth:
        ancestors = nodes.where(F.col("height") >= distance).select(
            F.col("node").alias("_n"), F.col("up").alias("_up"), F.col("path").alias("_path"), F.col("subroot").alias("_s"), F.col("root").alias("_r")
        )
        nodes = stored(
            nodes.join(ancestors, F.col("up") == F.col("_n"), "left").select(
                "node",
                F.col("_up").alias("up"),
                "height",
                F.concat("path", F.coalesce("_path", F.array().cast("array<struct<left: string, right: string>>"))).alias("path"),
                F.coalesce("subroot", "_s").alias("subroot"),
                F.coalesce("root", "_r").alias("root"),
            ),
            "manifest-paths",
        )
        distance *= 2
    return nodes


def merkle_proofs(
    docs: DataFrame,
    columns: Sequence[str] = COLUMNS,
    group_col: str = "source",
    id_col: str = "doc_id",
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """One row per input row: ``id_col``, ``leaf``, ``subroot``, ``root``, ``proof`` and the ``extra`` columns.

    ``leaf`` is the hash of the ``columns``, ``subroot`` that of the row's
    group and ``root`` that of the dataset. ``proof`` lists the hashes to the
    left and right of the row's own, level by level up to the root, for
    :func:`folded`. Groups come in byte order, NULL first; a group's rows by
    id, NULL first, then by their hash, so repeated ids have a fixed order and
    rows that are repeated whole are told apart by their place alone. ``extra``
    holds expressions over the input that are carried into the result.
    """
    carried = {f"x{i}": e for i, e in enumerate((extra or {}).values())}
    leaves = stored(
        docs.select(
            F.col(group_col).alias("of_group"), F.col(id_col).alias("id"), leaf_hash([F.col(c) for c in columns]).alias("hash"), *[e.alias(n) for n, e in carried.items()]
        ),
        "manifest-leaves",
    )
    rows, sizes = placed(leaves, "of_group", ["id", "hash"])
    groups, _ = placed(sizes.withColumn("all", F.lit(0)).withColumn("named", F.col("of").isNotNull()), "all", ["named", "of"])
    groups = stored(groups.select("of", "n", F.col("at").alias("tree")), "manifest-groups")
    within = levels(
        rows.join(groups, F.col("of_group").eqNullSafe(F.col("of"))).select("tree", "at", "n", "hash", "id", *carried), ["id", *carried]
    )
    subroots = reduce(DataFrame.unionByName, [r.where(F.col("n") <= RUN ** (i + 1)).select("tree", "hash") for i, r in enumerate(within)])
    top = levels(subroots.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("at"), F.lit(groups.count()).cast("long").alias("n"), "hash"))
    paths = jumped(stored(inner_nodes(within, top), "manifest-paths"), len(within) + len(top))
    found = within[0].join(paths.select("node", "path", "subroot", "root"), node(F.col("tree"), 0, F.col("at")) == F.col("node"))
    own = F.when(F.col("n") > 1, F.array(siblings(F.col("members.hash"), F.col("_m.slot")))).otherwise(F.array().cast("array<struct<left: string, right: string>>"))
    return found.select("*", F.explode("members").alias("_m")).select(
        F.col("_m.id").alias(id_col),
        F.col("_m.hash").alias("leaf"),
        "subroot",
        "root",
        F.concat(own, "path").alias("proof"),
        *[F.col(f"_m.{n}").alias(name) for n, name in zip(carried, extra or {})],
    )


def node(tree: Column, level: int | Column, at: Column) -> Column:
    """The name of a run."""
    return F.struct(tree.alias("tree"), (F.lit(level) if isinstance(level, int) else level).alias("level"), at.alias("at"))


def inner_nodes(within: list[DataFrame], top: list[DataFrame]) -> DataFrame:
    """Every run as a node with the siblings on the way to its parent, read from the runs one level up."""
    none = F.array().cast("array<struct<left: string, right: string>>")
    nodes = []
    for runs, of_top in ((within, False), (top, True)):
        for i, level in enumerate(runs):
            height = len(within) + i if of_top else i
            last = F.col("n") <= RUN ** (i + 1)
            if i:  # what the members of this level's runs are one level down
                below = level.select("tree", "at", "n", F.size("members").alias("_k"), "members", F.explode("members").alias("_m"))
                place = F.col("at") * RUN + F.col("_m.slot")
                nodes.append(
                    below.select(
                        node(F.col("tree"), i - 1, place).alias("node"),
                        node(F.col("tree"), i, F.col("at")).alias("up"),
                        F.lit(height - 1).alias("height"),
                        F.array(siblings(F.col("members.hash"), F.col("_m.slot"))).alias("path"),
                        F.lit(None).cast("string").alias("subroot"),
                        F.lit(None).cast("string").alias("root"),
                    )
                )
            if of_top:
                nodes.append(
                    level.where(last).select(
                        node(F.col("tree"), i, F.col("at")).alias("node"),
                        F.lit(None).cast("struct<tree: long, level: int, at: long>").alias("up"),
                        F.lit(height).alias("height"),
                        none.alias("path"),
                        F.lit(None).cast("string").alias("subroot"),
                        F.col("hash").alias("root"),
                    )
                )
    # The last run of each group stands below a run of the top tree, or is the root's only member.
    member = top[0].select("at", "n", "members", F.explode("members").alias("_m")).select(
        (F.col("at") * RUN + F.col("_m.slot")).alias("_tree"),
        node(F.lit(TOP).cast("long"), 0, F.col("at")).alias("up"),
        F.when(F.col("n") > 1, F.array(siblings(F.col("members.hash"), F.col("_m.slot")))).otherwise(none).alias("path"),
    )
    for i, level in enumerate(within):
        last = level.where(F.col("n") <= RUN ** (i + 1))
        nodes.append(
            last.join(member, F.col("tree") == F.col("_tree")).select(
                node(F.col("tree"), i, F.col("at")).alias("node"),
                "up",
                F.lit(i).alias("height"),
                "path",
                F.col("hash").alias("subroot"),
                F.lit(None).cast("string").alias("root"),
            )
        )
    return reduce(DataFrame.unionByName, nodes)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's hash and its proof; the row is unchanged if it is the dataset's."""
    return F.aggregate(proof, leaf, lambda h, p: digest(F.concat(p["left"], h, p["right"])))
