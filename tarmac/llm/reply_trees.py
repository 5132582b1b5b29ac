"""Select the best root-to-leaf paths in reply trees using pointer-doubling self-joins.

A tree of depth d needs about log2(d) joins to score all its branches, and as many again to expand
the selected ones. Each row always holds one message, so no task collects a whole tree or path.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    lit,
    nanvl,
    nullif,
    row_number,
    struct,
)

from tarmac.runtime import materialize

_NODE_KEY_COLUMNS = ["tree", "message_id"]


def turns_to_reply_trees(turns_df: DataFrame) -> DataFrame:
    """Convert linear conversations to trees: each row's parent is the previous in its ``conv_id``.

    Only ``conv_id``, ``turn``, ``role`` and ``text`` are read. Rows are ordered by turn, nulls
    last, with ties broken by role and text. Duplicate rows are kept, and every score is 0.
    """
    sort_keys = asc_nulls_last("turn"), "role", "text"
    position = (
        row_number()
        .over(Window.partitionBy("conv_id").orderBy(*sort_keys))
        .cast("long")
    )
    return turns_df.select(
        "conv_id", "role", "text", position.alias("message_id")
    ).withColumns(
        {"parent_id": nullif(col("message_id") - 1, lit(0)), "score": lit(0.0)}
    )


def select_best_paths(
    messages_df: DataFrame, paths_per_tree: int | None = 1
) -> DataFrame:
    """Return one row per message on each of a conversation's top-ranked root-to-leaf paths.

    ``messages_df`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and
    ``score``; other columns are ignored. The result has ``conv_id``, ``branch`` (1 is best),
    ``branch_score``, ``depth`` (0 at the root), ``message_id``, ``role`` and ``text``. Branches are
    ranked by mean message score, then by length (longest first), then by leaf id. Pass
    ``paths_per_tree=None`` to return all paths.

    A message with a null or missing parent is a root. A null or NaN score counts as 0. Messages
    with a null ``conv_id`` form one conversation, and those with a null id are dropped. Rows that
    share an id are deduplicated to the minimum by parent, score, role and text. Replies whose
    ancestors form a cycle have no root and produce no path. Empty input returns no rows.
    """
    score = coalesce(nanvl(col("score").cast("double"), lit(0.0)), lit(0.0))
    content = struct("parent_id", score.alias("score"), "role", "text")
    nodes_df = materialize(
        messages_df.filter(col("message_id").isNotNull())
        .groupBy(struct("conv_id").alias("tree"), "message_id")
        .agg(F.min(content).alias("content"))
        .select(*_NODE_KEY_COLUMNS, "content.*")
    )
    ancestor_tables = _build_ancestor_tables(nodes_df)

    parents_df = nodes_df.select(
        "tree", col("parent_id").alias("message_id")
    ).distinct()
    leaves_df = (
        ancestor_tables[-1]
        .filter(col("above").isNull())
        .join(parents_df, _NODE_KEY_COLUMNS, "left_anti")
    )
    rank_window = Window.partitionBy("tree").orderBy(
        desc("mean"), desc("length"), "message_id"
    )
    branches_df = leaves_df.withColumn("mean", col("total") / col("length")).select(
        *_NODE_KEY_COLUMNS,
        row_number().over(rank_window).alias("branch"),
        col("mean").alias("branch_score"),
        (col("length") - 1).alias("depth"),
    )
    if paths_per_tree is not None:
        branches_df = branches_df.filter(col("branch") <= paths_per_tree)

    path_nodes_df = _expand_paths(materialize(branches_df), ancestor_tables[:-1])
    return path_nodes_df.join(nodes_df.hint("merge"), _NODE_KEY_COLUMNS).select(
        "tree.conv_id", "branch", "branch_score", "depth", "message_id", "role", "text"
    )


def _build_ancestor_tables(nodes_df: DataFrame) -> list[DataFrame]:
    """Build the binary lifting tables, where table k covers up to 2**k messages toward the root.

    ``total`` and ``length`` are the score sum and count of those messages, starting with the row's
    own. ``above`` is the next ancestor, or null once the root is included. Iteration stops when
    every message has reached its root, or when all that remain lead into cycles.
    """
    ancestors_df = nodes_df.select(
        *_NODE_KEY_COLUMNS,
        col("parent_id").alias("above"),
        col("score").alias("total"),
        lit(1).cast("long").alias("length"),
    )
    tables = [materialize(ancestors_df)]
    prev_n_pending = None
    while (n_pending := tables[-1].filter(col("above").isNotNull()).count()) not in (
        0,
        prev_n_pending,
    ):
        ancestors_df = tables[-1]
        prev_n_pending = n_pending
        next_hop_df = ancestors_df.toDF(
            "tree", "above", "next_above", "next_total", "next_length"
        )
        doubled_df = (
            ancestors_df.filter(col("above").isNotNull())
            .join(next_hop_df.hint("merge"), ["tree", "above"], "left")
            .select(
                *_NODE_KEY_COLUMNS,
                "next_above",
                col("total") + coalesce("next_total", lit(0.0)),
                col("length") + coalesce("next_length", lit(0)),
            )
        )
        tables.append(
            _rebalance_and_materialize(
                ancestors_df.filter(col("above").isNull()).union(doubled_df)
            )
        )
    return tables


def _expand_paths(leaves_df: DataFrame, ancestor_tables: list[DataFrame]) -> DataFrame:
    """Expand each leaf into its path. Round k adds the ancestor 2**k levels above each message."""
    path_nodes_df = leaves_df
    for level, ancestors_df in enumerate(ancestor_tables):
        new_nodes_df = (
            path_nodes_df.filter(col("depth") >= 2**level)
            .join(
                ancestors_df.select(*_NODE_KEY_COLUMNS, "above").hint("merge"),
                _NODE_KEY_COLUMNS,
            )
            .withColumns({"message_id": col("above"), "depth": col("depth") - 2**level})
        )
        path_nodes_df = _rebalance_and_materialize(
            path_nodes_df.union(new_nodes_df.select(path_nodes_df.columns))
        )
    return path_nodes_df


def _rebalance_and_materialize(df: DataFrame) -> DataFrame:
    """Rebalance and materialize ``df`` so the partition count does not grow with every union."""
    return materialize(df.hint("rebalance"))
