"""Reconstruct conversation threads by matching quoted text to earlier messages.

Input rows have ``message_id``, ``sent``, ``role`` and ``text`` columns. ``message_id`` and ``sent``
may be of any orderable type.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbflow.llm.quote_parsing import parse_quotes
from curbflow.operators.lineage import Checkpoint, checkpoint, write_intermediate
from curbflow.operators.ranking import top_k_per_group
from curbflow.operators.skew import join_lookup

# Format string for one message in the training text; the placeholders are role and content.
CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"
UNKNOWN_ROLE = "unknown"


def _parse_messages(messages: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Parse messages with a non-null id into ``body`` and ``passages``, and add a ``row`` id."""
    parsed = messages.filter(F.col("message_id").isNotNull()).select(
        "message_id",
        "sent",
        F.col("role").cast("string"),
        F.xxhash64("role", "text").alias("version"),
        F.xxhash64(F.lit(0), *scope).alias("scope"),
        parse_quotes().alias("parsed"),
    )
    flattened = parsed.select(
        "*", "parsed.*", F.monotonically_increasing_id().alias("row")
    )
    return write_intermediate(flattened.drop("parsed"), "messages")


def _assign_sequence_numbers(parsed: DataFrame) -> Checkpoint:
    """Keep the latest ``row`` per ``message_id`` and assign a chronological sequence ``number``."""
    latest_first = [F.desc("sent"), F.desc("version"), F.desc("row")]
    versions = parsed.select("message_id", "sent", "version", "row")
    return checkpoint(
        top_k_per_group(versions, ["message_id"], latest_first, 1, F.row_number)
        .orderBy("sent", "message_id")
        .select("row", "message_id", F.monotonically_increasing_id().alias("number"))
    )


def _find_quote_sources(messages: DataFrame, message_count: int) -> DataFrame:
    """Match each quote to its ``source``, the latest earlier message containing it unquoted.

    Messages are bucketed chronologically into spans of about sqrt(message_count) messages. Each
    quote is matched within its own span first, then against the latest source in each earlier span.
    This limits skew: even a passage that every message contains and quotes is distributed across
    many tasks and yields one row per quote.
    """
    occurrences = messages.select("number", "scope", F.inline("passages")).select(
        F.xxhash64("digest", "scope").alias("passage"),
        F.shiftright("number", message_count.bit_length() // 2).alias("span"),
        "number",
        "level",
        "words",
        F.when(F.col("level") == 0, F.col("number")).alias("writer"),
    )

    def add_latest_source(
        df: DataFrame, partition_cols: list[str], order_col: str
    ) -> DataFrame:
        window = Window.partitionBy(partition_cols).orderBy(order_col)
        preceding_window = window.rangeBetween(Window.unboundedPreceding, -1)
        return df.withColumn("source", F.max("writer").over(preceding_window)).drop(
            "writer"
        )

    span_keys = ["passage", "span"]
    quotes = add_latest_source(occurrences, span_keys, "number").filter(
        F.col("level") > 0
    )
    quotes = write_intermediate(quotes, "quotes")
    unmatched = quotes.filter(F.col("source").isNull()).drop("source")
    spans = (
        occurrences.filter(F.col("level") == 0)
        .unionByName(unmatched, allowMissingColumns=True)
        .groupBy(span_keys)
        .agg(F.max("writer").alias("writer"), F.max("level").alias("level"))
    )
    sources = (
        add_latest_source(spans, ["passage"], "span")
        .filter(F.col("level") > 0)
        .drop("level")
    )
    return quotes.unionByName(unmatched.join(sources, span_keys)).filter(
        F.col("source").isNotNull()
    )


def _select_parents(quotes: DataFrame) -> Checkpoint:
    """Select one parent per reply, returning ``number``, ``parent`` and ``quote_level``."""
    candidates = quotes.groupBy("number", "level", "source").agg(
        F.sum("words").alias("words")
    )
    best_match = F.max(F.struct((-F.col("level")).alias("nearness"), "words", "source"))
    return checkpoint(
        candidates.groupBy("number").agg(
            best_match["source"].alias("parent"),
            (-best_match["nearness"]).alias("quote_level"),
        )
    )


def _resolve_thread_roots(parents: Checkpoint) -> Checkpoint:
    """Resolve each reply's thread root (``top``), ``depth`` and ``branch``, if any.

    Uses pointer jumping: each iteration doubles the distance covered by replies that have not yet
    reached their root. Parents always precede their replies, so there are no cycles.
    """
    first_replies = parents.rows.groupBy("parent").agg(
        F.min("number").alias("first_reply")
    )
    replies = join_lookup(
        parents.rows, first_replies, ["parent"], ["number"], "inner", parents.byte_count
    )
    initial_cols = {
        "top": F.col("parent"),
        "depth": F.lit(1).cast("long"),
        "branch": F.nullif("number", "first_reply"),
        "climbing": F.lit(True),
    }
    paths = checkpoint(replies.withColumns(initial_cols).drop("first_reply"))
    unresolved_count = paths.row_count
    while unresolved_count:
        ancestors = paths.rows.select(
            F.col("number").alias("top"),
            F.struct("top", "depth", "branch", "climbing").alias("above"),
        )
        unresolved = paths.rows.filter("climbing")
        advanced = join_lookup(
            unresolved, ancestors, ["top"], ["number"], "left", paths.byte_count
        )
        advanced = advanced.withColumns(
            {
                "top": F.coalesce("above.top", "top"),
                "depth": F.col("depth") + F.zeroifnull("above.depth"),
                "branch": F.coalesce("branch", "above.branch"),
                "climbing": F.coalesce("above.climbing", F.lit(False)),
            }
        )
        all_paths = advanced.drop("above").union(paths.rows.filter(~F.col("climbing")))
        paths = checkpoint(
            all_paths.hint("rebalance", "number"), climbing=F.count_if("climbing")
        )
        unresolved_count = paths.metrics["climbing"]
    return paths


def link_quotations(messages: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Link each message to its parent, thread and conversation, and strip its quoted text.

    ``parent_id`` is the earlier message quoted at the lowest ``quote_level``, with ties broken by
    most quoted words and then by recency. Messages are linked only if they match on the ``scope``
    columns, such as forum or subject. ``thread_id`` is the thread's root message and ``turn`` is
    the reply depth from that root. The first reply to a message continues its conversation; each
    later reply starts a new one, using its own id as the ``conversation_id``.

    A message with no matching quotes starts a new thread, and its quotes are still stripped. Null
    text is treated as empty, a null ``sent`` sorts first, and ties on ``sent`` are ordered by id.
    Rows are deduplicated by id, keeping the latest, and rows with a null id are dropped. Empty
    input produces empty output.
    """
    parsed = _parse_messages(messages, scope)
    sequence = _assign_sequence_numbers(parsed)
    messages = parsed.join(sequence.sized().drop("message_id"), "row")
    paths = _resolve_thread_roots(
        _select_parents(_find_quote_sources(messages, sequence.row_count))
    )
    linked = messages.join(paths.sized(), "number", "left").withColumns(
        {
            "thread": F.coalesce("top", "number"),
            "conversation": F.coalesce("branch", "top", "number"),
        }
    )
    for join_key in ("parent", "thread", "conversation"):
        id_lookup = sequence.rows.select("number", "message_id").toDF(
            join_key, f"{join_key}_id"
        )
        linked = join_lookup(
            linked, id_lookup, [join_key], ["number"], "left", sequence.byte_count
        )
    return linked.select(
        "message_id",
        "parent_id",
        "quote_level",
        "thread_id",
        "conversation_id",
        F.zeroifnull("depth").alias("turn"),
        "sent",
        "role",
        F.col("body").alias("text"),
    )


def format_conversations(
    linked: DataFrame, template: str = CHAT_TEMPLATE, part_turns: int = 256
) -> DataFrame:
    """Aggregate ``link_quotations`` output into one row per conversation, with messages in order.

    The output columns are ``thread_id``, ``conversation_id``, ``first_turn``, ``replies_to`` (the
    parent of the row's first message), ``messages`` (``message_id``, ``role``, ``content``) and
    ``text`` (the messages rendered with ``template``). Conversations are split into a new row every
    ``part_turns`` turns to bound row size. A null role defaults to ``unknown``.
    """
    message = F.struct(
        "message_id",
        F.coalesce("role", F.lit(UNKNOWN_ROLE)).alias("role"),
        F.col("text").alias("content"),
    )
    ordered = F.array_sort(F.collect_list(F.struct("turn", message.alias("message"))))[
        "message"
    ]
    part = F.floor(F.col("turn") / part_turns).alias("part")
    rendered = F.transform(
        "messages", lambda m: F.format_string(template, m["role"], m["content"])
    )
    return (
        linked.groupBy("thread_id", "conversation_id", part)
        .agg(
            F.min("turn").alias("first_turn"),
            F.min_by("parent_id", "turn").alias("replies_to"),
            ordered.alias("messages"),
        )
        .drop("part")
        .withColumn("text", F.array_join(rendered, ""))
    )
