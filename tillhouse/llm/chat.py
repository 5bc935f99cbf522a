"""Convert reply trees into training conversations using only DataFrame operations.

A turn is rendered as `<|im_start|>role`, a newline, the text, `<|im_end|>` and a newline.
Every control token starts with `<|`. Roles and texts are escaped by inserting a backslash wherever
`<` and `|` are separated by zero or more backslashes. This prevents text from injecting a turn,
and removing that backslash restores the original.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    concat,
    count,
    decode,
    desc,
    encode,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    nanvl,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    spark_partition_id,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.functions.columns import ColumnOrName, column
from tillhouse.llm.frames import materialise, text_or_empty
from tillhouse.operators.joins import lookup
from tillhouse.operators.rows import deduplicate_by_key
from tillhouse.operators.running import group_and_order, sum_before

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_TURN_PATTERN = r"(?s)<\|im_start\|>([^\n]*+)\n(.*?)<\|im_end\|>\n"
# Escape sequence for a newline within a role, where a literal newline would terminate the role.
_ROLE_NEWLINE_ESCAPE = "<|n|>"


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert `conv_id`, `turn`, `role` and `text` rows into linear chains of reply messages.

    Every row becomes a message, and gaps in turn numbers are ignored. Null turns sort last. Ties
    are broken by role and text.

    Message ids form one global sequence, assigned by a range-partitioned sort so that a long
    conversation is spread across tasks. The `parent_id` of a conversation's first message does not
    exist in that conversation.
    """
    turn_order = col("turn").asc_nulls_last()
    ordered = (
        turns.select("conv_id", "turn", "role", "text")
        .repartitionByRange("conv_id", turn_order)
        .sortWithinPartitions(
            "conv_id", turn_order, text_or_empty("role"), text_or_empty("text")
        )
    )
    # Materialise to keep partitions and row ids stable. Ids are consecutive within a partition.
    id_cols = {"slice": spark_partition_id(), "id": monotonically_increasing_id()}
    indexed = materialise(ordered.withColumns(id_cols))
    partition_stats = indexed.groupBy("slice").agg(
        F.min("id").alias("first"), count("*").alias("size")
    )
    partition_stats = (
        group_and_order(partition_stats, [], ["slice"])
        .add(earlier=sum_before("size"))
        .rows
    )
    # The broadcast side has only one row per partition.
    return indexed.join(broadcast(materialise(partition_stats)), "slice").selectExpr(
        "conv_id",
        "earlier + id - first AS message_id",
        "earlier + id - first - 1 AS parent_id",
        "role",
        "text",
        "0D AS score",
    )


def format_reply_trees(
    messages: DataFrame,
    max_branches: int | None = 1,
    loss_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Format the top `max_branches` root-to-leaf paths of each conversation, or all if None.

    `messages` has `conv_id`, `message_id`, `parent_id`, `role`, `text` and `score`. Paths are
    ranked by mean message score, with ties broken by longest path, then lowest leaf id. Each output
    row has `conv_id`, the 1-based `branch` rank, `leaf_id`, `score`, the `formatted` text and
    `loss_spans`: the 0-based `start` and `length`, in code points, of each text from `loss_roles`.

    Null roles and texts are treated as empty, and null scores are excluded from the mean. A null
    `conv_id` is a valid conversation key. Messages with a null id are dropped, and those sharing an
    id are deduplicated deterministically. A message with a null or missing parent is a root.
    Messages in a cycle and their descendants are excluded. Other columns are ignored. Empty input
    returns an empty DataFrame.

    Paths, ranks and offsets are computed from ids and lengths alone, using joins and partitioned
    sorts, so skewed input where one tree holds most rows is supported. Only selected paths are
    aggregated, each into a single row.
    """
    rendered = _render_turns(messages, loss_roles)
    nodes = materialise(deduplicate_by_key(rendered.drop("turn"), ["node"]))
    ancestor_tables = _build_ancestor_tables(nodes)
    leaves = ancestor_tables[-1].filter("above IS NULL")
    leaves = leaves.join(
        nodes.selectExpr("parent AS node").distinct(), "node", "left_anti"
    )
    leaves = leaves.selectExpr(
        "node.conv", "node", "steps", "try_divide(total, scored) AS score"
    )
    ranked = group_and_order(leaves, ["conv"], [desc("score"), desc("steps"), "node"])
    selected = ranked.add(better=sum_before(lit(1))).rows
    selected = selected.withColumn("branch", expr("int(better + 1)"))
    selected = (
        selected
        if max_branches is None
        else selected.filter(col("branch") <= max_branches)
    )

    path = struct("node", "branch", "score").alias("path")
    path_nodes = selected.select(path, "node", lit(0).cast("long").alias("height"))
    for level, ancestors in reversed(list(enumerate(ancestor_tables[:-1]))):
        stack_expr = (
            f"stack(2, node, height, above, height + {1 << level}) AS (node, height)"
        )
        path_nodes = lookup(
            path_nodes, ancestors.select("node", "above"), "node", "inner"
        )
        path_nodes = path_nodes.selectExpr("path", stack_expr).filter(
            "node IS NOT NULL"
        )
    path_messages = lookup(path_nodes, nodes.drop("parent", "score"), "node", "inner")
    return _format_paths(path_messages, rendered.select("node", "check", "turn"))


def parse_turns(formatted: ColumnOrName) -> Column:
    """Parse a formatted conversation into the `role` and `text` of each turn."""

    def parse_turn(role: Column, text: Column) -> Column:
        role = replace(role, lit(_ROLE_NEWLINE_ESCAPE), lit("\n"))
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    roles, texts = (
        regexp_extract_all(formatted, lit(_TURN_PATTERN), group) for group in (1, 2)
    )
    return zip_with(roles, texts, parse_turn)


def extract_loss_texts(formatted: ColumnOrName, spans: ColumnOrName) -> Column:
    """Extract the original text of each loss mask span, in time linear in conversation length.

    Spans are sliced from UTF-32 because locating a code point in UTF-8 needs a scan from the start.
    """

    def extract_span(utf32: Column, span: Column) -> Column:
        # Include the preceding newline, or decoding would drop a leading byte-order mark.
        span_bytes = utf32.substr(4 * span["start"] - 3, 4 * span["length"] + 4)
        return unescape(substr(decode(span_bytes, "UTF-32"), lit(2)))

    # Wrap the encoded text in an array so that it is evaluated once instead of once per span.
    encoded = array(encode(column(formatted), "UTF-32"))
    return transform(
        encoded, lambda utf32: transform(spans, lambda s: extract_span(utf32, s))
    )[0]


def escape(text: Column) -> Column:
    """Escape all control tokens in the text."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Restore the original text. Inverse of `escape`."""
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def _render_turns(messages: DataFrame, loss_roles: Sequence[str]) -> DataFrame:
    """Render each message as a chat template `turn`, with join keys, a hash (`check`) and lengths.

    The keys are structs, which makes joins null-safe on the conversation id.
    """

    def build_join_key(id_col: str) -> Column:
        node_id = col(id_col).cast(messages.schema["message_id"].dataType)
        return when(
            node_id.isNotNull(),
            struct(col("conv_id").alias("conv"), node_id.alias("id")),
        )

    role = replace(escape(text_or_empty("role")), lit("\n"), lit(_ROLE_NEWLINE_ESCAPE))
    body = escape(text_or_empty("text"))
    turn = concat(lit(TURN_START), role, lit("\n"), body, lit(TURN_END))
    return messages.filter("message_id IS NOT NULL").select(
        build_join_key("message_id").alias("node"),
        build_join_key("parent_id").alias("parent"),
        xxhash64(text_or_empty("role"), text_or_empty("text")).alias("check"),
        nanvl(col("score").cast("double"), lit(None).cast("double")).alias("score"),
        text_or_empty("role").isin(*loss_roles).alias("counts"),
        length(body).alias("body_length"),
        length(turn).alias("turn_length"),
        turn.alias("turn"),
    )


def _build_ancestor_tables(nodes: DataFrame) -> list[DataFrame]:
    """Build ancestor tables by pointer jumping (binary lifting).

    Table n holds each node's ancestor 2 ** n steps `above`, and sums over the nodes up to it. Each
    self-join doubles the distance. Iteration stops when no more nodes pass their root. Those that
    did have sums over their full paths, and the rest are in a cycle or descend from one.
    """
    parents = nodes.selectExpr("node AS parent", "node AS above")
    base_table = nodes.join(parents, "parent", "left").selectExpr(
        "node",
        "above",
        "1L steps",
        "zeroifnull(score) total",
        "bigint(score IS NOT NULL) scored",
    )
    tables = [materialise(base_table)]
    unresolved_count = None
    while True:
        previous_count = unresolved_count
        unresolved_count = tables[-1].filter("above IS NOT NULL").count()
        if unresolved_count in (0, previous_count):
            return tables
        descendants = tables[-1].alias("own")
        ancestors = tables[-1].alias("upper")
        sum_exprs = (
            f"own.{name} + upper.{name} AS {name}"
            for name in ("steps", "total", "scored")
        )
        next_table = descendants.join(ancestors, expr("own.above = upper.node"))
        next_table = next_table.selectExpr("own.node", "upper.above", *sum_exprs)
        tables.append(materialise(next_table.union(tables[-1].filter("above IS NULL"))))


def _format_paths(path_messages: DataFrame, turns: DataFrame) -> DataFrame:
    """Compute text spans and concatenate each path's turns, deduplicating with `collect_set`."""
    end_offset = F.sum("turn_length").over(
        Window.partitionBy("path").orderBy(desc("height"))
    )
    start = (end_offset - len(TURN_END) - col("body_length")).cast("int")
    span = struct(start.alias("start"), col("body_length").alias("length"))
    spans_df = path_messages.select(
        "path", "node", "check", "counts", span.alias("span")
    )
    paths = spans_df.join(turns, ["node", "check"]).groupBy("path")
    paths = paths.agg(
        sort_array(collect_set(struct("span", "turn"))).alias("turns"),
        sort_array(collect_set(when(col("counts"), col("span")))).alias("loss_spans"),
    )
    return paths.selectExpr(
        "path.node.conv AS conv_id",
        "path.branch",
        "path.node.id AS leaf_id",
        "path.score",
        "array_join(turns.turn, '') AS formatted",
        "loss_spans",
    )
