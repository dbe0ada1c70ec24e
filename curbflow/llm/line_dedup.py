"""Exact and fuzzy line deduplication across a corpus, using only Spark built-in functions."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from math import ceil, isqrt
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbflow.llm.buckets import SharedBuckets
from curbflow.llm.line_keys import SHORT_LINE, band_keys, line_keys
from curbflow.llm.simhash import SimHash
from curbflow.operators.lineage import (
    BROADCAST_BYTES,
    Checkpoint,
    checkpoint,
    delete_intermediates,
    write_intermediate,
)
from curbflow.operators.partitioning import estimate_task_count
from curbflow.operators.skew import join_lookup, join_salted
from curbflow.session import using_settings

# a-z is redundant with \p{L}; it is listed first as a fast path.
_WORD_CHARS = r"a-z\p{L}\p{M}\p{N}"
# Skip the common case of a single space before a-z, which needs no replacement.
_SEPARATOR_PATTERN = f"[^{_WORD_CHARS}](?<! (?=[a-z]))[^{_WORD_CHARS}]*"
_LINES_PER_PART, _MOST_LINES_PER_PART = 1024, 4096
_MIN_GRID_SIDE = 4
_TASKS_PER_CORE = 4
_PAIRS_PER_TASK = _MOST_LINES_PER_PART**2
_LOOKAHEAD_WORDS = 8
_COMMON_SEGMENT_LENGTHS = range(2, 8)
# Shorter segments are better at rejecting pairs that only share a phrase, but produce too many
# chance matches in long lines.
_SHORT_PIECE, _LONG_PIECE, _LONG_LINE = 3, 4, 256
# For longer lines, the linear-time bounds are cheaper than any exact distance.
_MAX_AFFIX_EDITS = 400
_LEADING_BYTES = r"[\xC0-\xFF][\x80-\xBF]*(?=[\x80-\xBF])"
_MAX_SLICES = 8
_CHARS_PER_SLICE = 2**28
_LOW_DISK_SETTINGS = {
    # Every step materialises its result, so shuffle files can be deleted without waiting for GC.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
_GRID_SETTINGS = {
    # Rows already partitioned by cell can be joined on cell and line without another shuffle.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Joins reuse an exchange only if none pushes its own projections or filters below it.
    "spark.sql.optimizer.nestedSchemaPruning.enabled": "false",
    "spark.sql.constraintPropagation.enabled": "false",
    # Positions in a line cannot overflow, and ANSI overflow checks are slow.
    "spark.sql.ansi.enabled": "false",
}
_CELL_KEYS = ["anchor", "row", "column"]


def _word_substitution_bound(left: Column, right: Column) -> Column:
    """Return a linear-time upper bound on edit distance from position-wise word substitutions."""

    def substitution_cost(left_word: Column, right_word: Column) -> Column:
        unpaired = (left_word.isNull() | right_word.isNull()).cast("int")
        max_length = F.greatest(F.length(left_word), F.length(right_word))
        return F.when(left_word == right_word, 0).otherwise(max_length + unpaired)

    return F.aggregate(
        F.zip_with(F.split(left, " "), F.split(right, " "), substitution_cost),
        F.lit(0),
        add,
    )


def _word_indel_bound(left: Column, right: Column) -> Column:
    """Return a linear-time upper bound on edit distance from word insertions and deletions.

    Each word of ``left`` is greedily matched to its next occurrence in ``right``, within a small
    lookahead window.
    """

    def matched_length(right_words: Column) -> Column:
        def step(state: Column, word: Column) -> Column:
            offset = F.array_position(
                F.slice(right_words, state["next"], _LOOKAHEAD_WORDS), word
            ).cast("int")
            length = F.when(offset > 0, F.length(word) + 1).otherwise(0)
            position = state["next"] + offset
            total = state["sum"] + length
            return F.struct(position.alias("next"), total.alias("sum"))

        initial_state = F.struct(F.lit(1).alias("next"), F.lit(0).alias("sum"))
        return F.aggregate(F.split(left, " "), initial_state, step)["sum"]

    # Bind the words to a lambda variable so the right line is split once instead of once per word.
    matched = F.transform(F.array(F.split(right, " ")), matched_length)[0]
    return F.length(left) + F.length(right) + 2 - 2 * matched


def _binary_search_max(
    predicate: Callable[[Column], Column], max_size: Column
) -> Column:
    """Binary search for the largest size up to ``max_size`` that satisfies ``predicate``.

    The predicate must be monotonic: if true for one size, it is true for all smaller sizes.
    """

    def step(size: Column, bit: Column) -> Column:
        candidate = size + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(
            (candidate <= max_size) & predicate(candidate), candidate
        ).otherwise(size)

    return F.aggregate(
        F.sequence(F.length(F.bin(max_size)) - 1, F.lit(0)), F.lit(0), step
    )


def _within_edit_distance(left: Column, right: Column, max_edits: Column) -> Column:
    """Check that the exact edit distance is at most ``max_edits``, trimming common affixes first."""

    def make_trimmer(
        take_affix: Callable[..., Column], take_rest: Callable[..., Column]
    ) -> Callable[..., Column]:
        def trim(pair: Column) -> Column:
            texts = pair[0], pair[1]
            min_length = F.least(*map(F.length, texts))
            affix_length = _binary_search_max(
                lambda size: take_affix(texts[0], size) == take_affix(texts[1], size),
                min_length,
            )
            return F.transform(
                F.array(affix_length),
                lambda size: F.array(
                    *(take_rest(t, F.length(t) - size) for t in texts)
                ),
            )[0]

        return trim

    def is_within_limit(pair: Column) -> Column:
        is_trivial_match = F.greatest(F.length(pair[0]), F.length(pair[1])) <= max_edits
        return is_trivial_match | (
            F.call_function("levenshtein", pair[0], pair[1], max_edits) >= 0
        )

    steps = (
        make_trimmer(F.left, F.right),
        make_trimmer(F.right, F.left),
        is_within_limit,
    )
    return reduce(F.transform, steps, F.array(F.array(left, right)))[0]


def _fails_affix_filter(left: Column, right: Column, max_edits: Column) -> Column:
    """Check whether lines share a prefix or suffix but exceed ``max_edits`` at the opposite end.

    The segment count filter cannot reject such pairs. Removing the same number of characters from
    one end of both lines never increases their distance, so the remainders give a lower bound.
    """
    trim_length = F.greatest(left["length"], right["length"]) - 2 * max_edits

    def affix_matches(position: Column | int) -> Column:
        affixes = [
            F.substring(content["line"].cast("binary"), position, max_edits)
            for content in (left, right)
        ]
        return affixes[0] == affixes[1]

    def exceeds_max_edits(take_rest: Callable[..., Column]) -> Column:
        remainders = (
            take_rest(content["line"], content["length"] - trim_length)
            for content in (left, right)
        )
        return ~_within_edit_distance(*remainders, max_edits)

    return (
        F.when(max_edits > _MAX_AFFIX_EDITS, False)
        .when(affix_matches(-max_edits), exceeds_max_edits(F.left))
        .otherwise(affix_matches(1) & exceeds_max_edits(F.right))
    )


def _to_single_byte_chars(content: Column) -> Column:
    """Reduce each character of ``line`` to its last UTF-8 byte, so slicing needs no scan.

    Collisions can only reduce the edit distance, so lower bounds remain valid.
    """
    utf8_bytes = content["line"].cast("binary")
    last_bytes = F.regexp_replace(
        F.decode(utf8_bytes, "ISO-8859-1"), _LEADING_BYTES, ""
    )
    return F.when(F.length(utf8_bytes) == content["length"], utf8_bytes).otherwise(
        F.encode(last_bytes, "ISO-8859-1")
    )


def _filter_by_shared_segments(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Return the ``keys`` of pairs whose single-byte lines, ``longer`` and ``shorter``, may match.

    The longer line is split into segments. In a matching pair, all but at most ``edits`` segments
    are unchanged and have no more edits than segments on either side, which bounds their shift
    (Li et al., "Pass-Join", 2011). Segments are exploded so that the check benefits from codegen,
    which higher-order function lambdas do not.
    """
    length = F.length("longer")
    max_edits = F.col("edits")
    index = F.col("number")
    size = F.col("size")
    length_diff = F.col("excess")
    last_index = F.col("last")
    lookbehind = F.least(
        index,
        last_index - index + length_diff,
        F.shiftright(max_edits + length_diff, 1),
    )
    lookahead = F.least(
        index,
        last_index - index - length_diff,
        F.shiftright(max_edits - length_diff, 1),
    )
    start = index * size + 1
    search_window = F.substring(
        "shorter", start - lookbehind, lookbehind + lookahead + size
    ).cast("string")
    is_found = search_window.contains(F.substring("longer", start, size).cast("string"))
    return (
        pairs.withColumn(
            "size", F.when(length < _LONG_LINE, _SHORT_PIECE).otherwise(_LONG_PIECE)
        )
        .withColumn("excess", length - F.length("shorter"))
        .withColumn("last", (length / size).cast("int") - 1)
        .withColumn("needed", last_index + 1 - max_edits)
        .withColumn("number", F.explode(F.sequence(F.lit(0), last_index)))
        .filter((F.col("needed") <= 0) | is_found)
        .groupBy(*keys, "needed")
        .count()
        .filter(F.col("count") >= F.col("needed"))
        .select(*keys)
    )


def _edit_distance_lower_bound(
    left: Column, right: Column, max_edits: Column
) -> Column:
    """Return ``max_edits + 1`` if ``left`` has that many segments that each need an edit, else 0.

    After ``edits_used`` edits, matching lines are shifted by at most that many positions, and by no
    more than the remaining edits can undo. Each segment is extended until it is missing from
    ``right`` at all those shifts, so every alignment needs one more edit to cover it. The next
    segment starts immediately after it.
    """

    def scan_segments(pair: Column) -> Column:
        def next_segment_start(position: Column, edits_used: Column) -> Column:
            window_start = position - F.least(edits_used, pair["back"] - edits_used)
            shifts = F.least(
                F.shiftleft(F.least(edits_used, pair["edits"] - edits_used), 1),
                pair["band"],
            )

            def is_missing(size: Column | int) -> Column:
                search_window = F.substring(
                    pair["other"], window_start, shifts + size
                ).cast("string")
                return ~search_window.contains(
                    F.substring(pair["one"], position, size).cast("string")
                )

            size = F.when(position > pair["length"], 1)
            for common_size in _COMMON_SEGMENT_LENGTHS:
                size = size.when(is_missing(common_size), common_size)
            longest_match = _binary_search_max(
                lambda size: ~is_missing(size), pair["length"] - position + 1
            )
            return position + size.otherwise(longest_match + 1)

        return F.aggregate(
            F.sequence(F.lit(0), pair["edits"]), F.lit(1), next_segment_start
        )

    length_diff = left["length"] - right["length"]
    pair = F.struct(
        _to_single_byte_chars(left).alias("one"),
        _to_single_byte_chars(right).alias("other"),
        left["length"].alias("length"),
        max_edits.alias("edits"),
        (max_edits + length_diff).alias("back"),
        (max_edits - F.abs(length_diff)).alias("band"),
    )
    segments_fit = F.transform(F.array(pair), scan_segments)[0] <= left["length"] + 1
    return F.when(segments_fit, max_edits + 1).otherwise(0)


@dataclass(frozen=True)
class LineSimilarity:
    """Lines match if ``1 - edit distance / longer length`` is at least ``threshold``."""

    threshold: float = 0.8
    simhash: SimHash = SimHash()

    def _edits_within(self, length: Column) -> Column:
        edit_rate_ppm = round((1 - self.threshold) * 10**6)
        return F.floor(length.cast("long") * edit_rate_ppm / 10**6).cast("int")

    def allowed_edits(self, left: Column, right: Column) -> Column:
        """Return the maximum edit distance at which two lines match, given their ``length``."""
        return self._edits_within(F.greatest(left["length"], right["length"]))

    def near_in_length(self, left: Column, right: Column) -> Column:
        """Check whether two lines are close enough in ``length`` to match."""
        return F.abs(left["length"] - right["length"]) <= self.allowed_edits(
            left, right
        )

    def keys(self, line: Column) -> Column:
        """Return the blocking keys used in addition to a line's SimHash blocks and band keys."""
        return line_keys(line, self._edits_within(F.length(line)))

    def holds(self, left: Column, right: Column) -> Column:
        """Check whether two lines match, computing the quadratic exact distance as a last resort.

        Upper bounds are tried first when the fingerprints are close, followed by a lower bound.
        The bounds only short-circuit the check and never change its result.
        """
        max_edits = self.allowed_edits(left, right)
        texts = (left["line"], right["line"])
        is_definite_match = self.simhash.are_close(left["blocks"], right["blocks"]) & (
            (_word_substitution_bound(*texts) <= max_edits)
            | (_word_indel_bound(*texts) <= max_edits)
            | (_word_indel_bound(*reversed(texts)) <= max_edits)
        )
        return (
            F.when(~self.near_in_length(left, right), False)
            .when(is_definite_match, True)
            .when(_edit_distance_lower_bound(left, right, max_edits) > max_edits, False)
            .otherwise(_within_edit_distance(*texts, max_edits))
        )


def has_words(text: Column) -> Column:
    """Check whether the text contains a letter, mark or digit."""
    return text.rlike(f"[{_WORD_CHARS}]")


def _normalise_line(line: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(line), _SEPARATOR_PATTERN, " "))


def _split_lines(docs: DataFrame) -> DataFrame:
    """Return each ``row`` with its ``lines`` and a ``doc`` key distinguishing texts with one id."""
    return docs.select(
        F.struct("*").alias("row"),
        F.struct("doc_id", F.xxhash64("text").alias("version")).alias("doc"),
        F.split("text", "\n").alias("lines"),
    )


def _compute_fingerprints(docs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return two rows per distinct line: one with its ``blocks`` and one with its ``keys``.

    Both include the line's ``length`` and identify it by ``place``, its first occurrence. For
    short lines, the keys row also includes the ``line`` text.
    """
    lines = (
        _split_lines(docs)
        .select("doc.*", F.posexplode_outer("lines").alias("number", "line"))
        .filter(has_words(F.col("line")))
        .withColumn("line", _normalise_line(F.col("line")))
    )
    digest = [F.xxhash64(F.lit(half), "line").alias(half) for half in ("high", "low")]
    first_occurrences = (
        lines.groupBy(*digest)
        .agg(F.min(F.struct("doc_id", "version", "number", "line")).alias("first"))
        .select("high", "low", "first.*", F.length("first.line").alias("length"))
    )
    line_columns = ["doc_id", "version", "number", "length"]
    hashed = similarity.simhash.fingerprints(
        first_occurrences, ["high", "low", *line_columns]
    )
    short_line = F.when(F.col("length") <= SHORT_LINE, F.col("line")).alias("line")
    keyed = first_occurrences.select(
        *line_columns, similarity.keys(F.col("line")).alias("keys"), short_line
    )
    # Write both as one table so they reuse a single shuffle of the lines.
    combined = hashed.drop("high", "low").unionByName(keyed, allowMissingColumns=True)
    location = F.struct(F.struct("doc_id", "version").alias("doc"), "number").alias(
        "place"
    )
    fingerprints = combined.select(location, "length", "blocks", "keys", "line")
    return write_intermediate(fingerprints, "line-fingerprints")


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.union(df), dfs)


def _collect_line_numbers(lines: DataFrame) -> Checkpoint:
    line_numbers = F.collect_list("place.number").alias("numbers")
    return checkpoint(lines.groupBy(F.col("place.doc").alias("doc")).agg(line_numbers))


def _find_shared_bucket_members(fingerprints: DataFrame) -> list[DataFrame]:
    """Return DataFrames with the ``place`` and ``length`` of every line in a shared ``bucket``.

    With their locations attached, the keys are several times larger than the text. They are joined
    in slices, so either a slice's shared buckets can be broadcast or only one slice is shuffled at
    a time.
    """
    buckets = F.explode(F.coalesce("blocks", "keys")).alias("bucket")
    members = fingerprints.select(buckets, "place", "length").filter(
        F.col("bucket") >= 0
    )
    shared_buckets = checkpoint(
        members.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    num_slices = min(ceil(shared_buckets.byte_count / BROADCAST_BYTES), _MAX_SLICES)

    def join_slice(slice_id: int) -> DataFrame:
        in_slice = F.pmod(F.xxhash64("bucket"), num_slices) == slice_id
        slice_members = members.filter(in_slice)
        lookup = shared_buckets.rows.filter(in_slice)
        joined = join_lookup(
            slice_members,
            lookup,
            ["bucket"],
            byte_count=shared_buckets.byte_count / num_slices,
        )
        return write_intermediate(joined, "shared-buckets")

    return [join_slice(slice_id) for slice_id in range(num_slices)]


def _with_buckets(
    lines: DataFrame, members: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Add the ``buckets`` each line shares with a line of compatible length, or null if none.

    It is enough to check the adjacent lengths in sorted order, as they are the closest.
    """
    length_struct = F.struct("length")
    by_length = Window.partitionBy("bucket").orderBy("length")
    has_candidate = (
        (F.col("count") > 1)
        | similarity.near_in_length(length_struct, F.col("shorter"))
        | similarity.near_in_length(length_struct, F.col("longer"))
    )
    lengths = (
        members.groupBy("bucket", "length")
        .count()
        .withColumns(
            {
                "shorter": F.lag(length_struct).over(by_length),
                "longer": F.lead(length_struct).over(by_length),
            }
        )
        .filter(has_candidate)
        .select("bucket", "length")
    )
    buckets = (
        join_salted(members, lengths, ["bucket", "length"], ["place"])
        .groupBy("place")
        .agg(F.collect_list("bucket").alias("buckets"))
    )
    blocks = F.when(F.col("buckets").isNotNull(), F.col("blocks")).alias("blocks")
    joined = lines.join(buckets, "place", "left").select("place", "buckets", blocks)
    return write_intermediate(joined, "line-buckets")


def _build_candidates(docs: DataFrame, candidate_lines: DataFrame) -> DataFrame:
    """Add a numeric ``id`` and a ``content`` struct (length, blocks, text) to each candidate line.

    A single aggregation attaches the text and deduplicates repeated rows, so the text is shuffled
    only once.
    """
    selected_lines = F.transform(
        "numbers",
        lambda index: F.struct(
            index.alias("number"), F.get("lines", index).alias("line")
        ),
    )
    aggregations = (
        F.first(name, ignorenulls=True).alias(name)
        for name in ("line", "buckets", "blocks")
    )
    content = F.struct(F.length("line").alias("length"), "blocks", "line")
    texts = (
        _split_lines(docs)
        .join(_collect_line_numbers(candidate_lines).sized(), "doc")
        .select("doc", F.inline(selected_lines))
        .select(
            F.struct("doc", "number").alias("place"),
            _normalise_line(F.col("line")).alias("line"),
        )
        .unionByName(candidate_lines, allowMissingColumns=True)
        .groupBy("place")
        .agg(*aggregations)
        .select("place", "buckets", content.alias("content"))
    )
    candidates = texts.withColumn("id", F.monotonically_increasing_id())
    return write_intermediate(candidates, "candidate-lines")


def _find_hub_links(
    buckets: SharedBuckets, candidates: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return links ``(id, other)`` for lines that match their hub or a neighbour.

    Many lines may share a hub, which skews the joins. Text is shuffled only for pairs that pass
    the length filter.
    """

    def get_contents(id_column: str) -> DataFrame:
        ids = pairs.sized(pairs.rows.select(F.col(id_column).alias("id")))
        return candidates.select("id", "content").join(ids, "id", "left_semi")

    lengths = candidates.select("id", F.struct("content.length").alias("content"))
    hub_pairs = (
        buckets.hubs().rows.toDF("id", "other").filter(F.col("id") != F.col("other"))
    )
    candidate_pairs = checkpoint(hub_pairs.union(buckets.neighbours())).rows
    pairs = checkpoint(
        join_salted(
            candidate_pairs, lengths.toDF("other", "other_content"), ["other"], ["id"]
        )
        .join(lengths, "id")
        .filter(similarity.near_in_length(F.col("content"), F.col("other_content")))
        .select("id", "other")
    )
    return (
        join_salted(
            pairs.rows,
            get_contents("other").toDF("other", "other_content"),
            ["other"],
            ["id"],
        )
        .join(get_contents("id"), "id")
        .filter(similarity.holds(F.col("content"), F.col("other_content")))
        .select("id", "other")
    )


def _build_bucket_groups(unresolved: Checkpoint, candidates: DataFrame) -> DataFrame:
    """Return members of unresolved buckets with the ``height`` and ``width`` of their group's grid.

    Buckets with the same ``anchor`` form one group, to avoid shuffling a text once per bucket.
    ``buckets`` lists all of a line's unresolved buckets and ``here`` those in this group. To limit
    text replication, a grid exceeds about one cell per core only as needed to bound cell size.
    """
    memberships = checkpoint(
        unresolved.rows.groupBy("id", "label", "anchor")
        .agg(F.collect_list("bucket").alias("here"))
        .withColumn(
            "buckets", F.flatten(F.collect_list("here").over(Window.partitionBy("id")))
        )
    )
    grid_side = max(
        _MIN_GRID_SIDE, isqrt(candidates.sparkSession.sparkContext.defaultParallelism)
    )
    member_count = F.count("*")
    outsider_count = F.count_if(F.col("label") != F.col("anchor"))

    def count_partitions(line_count: Column) -> Column:
        preferred_count = F.least(
            line_count / _LINES_PER_PART, grid_side * line_count / outsider_count
        )
        return F.ceil(F.greatest(preferred_count, line_count / _MOST_LINES_PER_PART))

    grids = memberships.rows.groupBy("anchor").agg(
        count_partitions(member_count).alias("height"),
        count_partitions(outsider_count).alias("width"),
        outsider_count.alias("outsiders"),
    )
    grid_members = join_lookup(
        memberships.rows, grids, ["anchor"], ["id"], "inner", memberships.byte_count
    )
    return write_intermediate(
        grid_members.join(candidates.select("id", "content"), "id"), "line-crowds"
    )


def _assign_grid_cells(bucket_groups: DataFrame) -> DataFrame:
    """Replicate each line, as a ``seat`` struct, to every cell in its grid row.

    Outsiders (``label != anchor``) are also replicated to the other cells in their grid column.
    """
    row, column = (
        F.pmod(F.xxhash64("id"), dimension) for dimension in ("height", "width")
    )
    is_outsider = F.col("label") != F.col("anchor")
    step = F.col("step")
    steps = F.sequence(
        -F.col("width"), F.when(is_outsider, F.col("height")).otherwise(0) - 1
    )
    member = F.struct(
        *("id", "label", "here", "buckets", "content"),
        (step < 0).alias("in_row"),
        (is_outsider & (F.col("column") == column)).alias("in_column"),
    )
    return (
        bucket_groups.withColumn("step", F.explode(steps))
        .filter(step != row)
        .withColumn("row", F.when(step < 0, row).otherwise(step))
        .withColumn("column", F.when(step < 0, -step - 1).otherwise(column))
        .select(*_CELL_KEYS, member.alias("seat"))
    )


def _generate_candidate_pairs(
    cells: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Generate each cell's candidate pairs ``(id, other)`` for ``_filter_by_shared_segments``.

    A member spans a grid row and an outsider a grid column, so they intersect in one cell. Each
    pair is compared once, in the group of its first shared bucket. Lines that share only a prefix
    or suffix are rejected here, as they would pass every later bound.
    """

    def select_join_side(name: str, role: str) -> DataFrame:
        # Lines without the role get a null join key, since a filter would prevent exchange reuse.
        return cells.select(
            *_CELL_KEYS,
            F.when(F.col("seat")[role], 1).alias("takes_part"),
            F.col("seat").alias(name),
            F.when(
                F.col("seat")[role], _to_single_byte_chars(F.col("seat.content"))
            ).alias(f"{name}_line"),
        )

    left, right = F.col("one"), F.col("other")
    contents = left["content"], right["content"]
    is_unresolved_pair = (left["label"] == F.col("anchor")) | (
        left["label"] < right["label"]
    )
    first_shared_bucket = F.array_min(
        F.array_intersect(left["buckets"], right["buckets"])
    )
    should_compare = F.when(
        is_unresolved_pair & similarity.near_in_length(*contents),
        F.array_contains(left["here"], first_shared_bucket),
    )
    max_edits = similarity.allowed_edits(*contents)
    lines = F.col("one_line"), F.col("other_line")
    is_left_longer = F.length(lines[0]) >= F.length(lines[1])
    return (
        select_join_side("one", "in_row")
        .join(
            select_join_side("other", "in_column").hint("shuffle_hash"),
            [*_CELL_KEYS, "takes_part"],
        )
        .filter(F.when(should_compare, ~_fails_affix_filter(*contents, max_edits)))
        .select(
            *_CELL_KEYS,
            left["id"].alias("id"),
            right["id"].alias("other"),
            F.when(is_left_longer, lines[0]).otherwise(lines[1]).alias("longer"),
            F.when(is_left_longer, lines[1]).otherwise(lines[0]).alias("shorter"),
            max_edits.alias("edits"),
        )
    )


def _find_grid_links(
    bucket_groups: DataFrame,
    similarity: LineSimilarity,
    slice_id: int,
    num_slices: int,
    num_tasks: int,
) -> DataFrame:
    """Return the label pairs ``(id, other)`` of matching lines in one slice of the grid cells.

    The few pairs that pass the segment filter are joined back to their text within the cell, so
    pairs are never shuffled. Two components get one link regardless of how many lines match.
    """

    def get_cell_members(id_column: str) -> DataFrame:
        member_columns = F.col("seat.id").alias(id_column), F.col("seat").alias(
            f"{id_column}_seat"
        )
        return cells.select(*_CELL_KEYS, *member_columns).hint("shuffle_hash")

    in_slice = F.pmod(F.xxhash64(*_CELL_KEYS), num_slices) == slice_id
    cells = (
        _assign_grid_cells(bucket_groups)
        .filter(in_slice)
        .repartition(num_tasks, *_CELL_KEYS)
    )
    left = F.col("id_seat")
    right = F.col("other_seat")
    return (
        _filter_by_shared_segments(
            _generate_candidate_pairs(cells, similarity), [*_CELL_KEYS, "id", "other"]
        )
        .join(get_cell_members("id"), [*_CELL_KEYS, "id"])
        .join(get_cell_members("other"), [*_CELL_KEYS, "other"])
        .filter(similarity.holds(left["content"], right["content"]))
        .select(left["label"].alias("id"), right["label"].alias("other"))
        .distinct()
    )


def _find_outsider_links(
    unresolved: Checkpoint, candidates: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return links ``(id, other)`` connecting all matching lines that share an unresolved bucket.

    A grid replicates each text several times, so only one slice of its cells is on disk at a time.
    The task count scales with both text size and pair count to bound the data held by each task.
    """
    spark = candidates.sparkSession
    bucket_groups = _build_bucket_groups(unresolved, candidates)
    length = F.col("content.length")
    is_outsider = F.col("label") != F.col("anchor")
    replicas = F.col("width") + (F.col("height") - 1) * is_outsider.cast("int")
    input_chars, replicated_chars, num_pairs = bucket_groups.agg(
        *map(F.sum, (length, length * replicas, "outsiders"))
    ).first()
    num_slices = min(
        ceil(replicated_chars / _CHARS_PER_SLICE),
        max(_MAX_SLICES, ceil(replicated_chars / input_chars)),
    )
    num_tasks = max(
        _TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        estimate_task_count(bucket_groups),
        ceil(num_pairs / num_slices / _PAIRS_PER_TASK),
    )
    with using_settings(spark, _GRID_SETTINGS):
        slice_links = (
            _find_grid_links(bucket_groups, similarity, i, num_slices, num_tasks)
            for i in range(num_slices)
        )
        links = [checkpoint(df).rows for df in slice_links]
    delete_intermediates(bucket_groups)
    return _union_all(links)


def _select_retained_lines(docs: DataFrame, similarity: LineSimilarity) -> Checkpoint:
    """Return, per ``doc``, the ``numbers`` of lines that are first in their connected component."""
    fingerprints = _compute_fingerprints(docs, similarity)
    lines = fingerprints.filter(F.col("blocks").isNotNull()).select("place", "blocks")
    bands = write_intermediate(
        band_keys(fingerprints, ["place", "length"]), "line-bands"
    )
    members = _find_shared_bucket_members(
        fingerprints.unionByName(bands, allowMissingColumns=True)
    )
    delete_intermediates(bands)
    if not members:
        retained = _collect_line_numbers(lines)
        delete_intermediates(fingerprints)
        return retained
    lines = _with_buckets(lines, _union_all(members), similarity)
    delete_intermediates(fingerprints, *members)
    candidates = _build_candidates(docs, lines.filter(F.col("buckets").isNotNull()))
    buckets = SharedBuckets.of(
        candidates.select(F.explode("buckets").alias("bucket"), "id")
    )
    components = buckets.groups(
        _find_hub_links(buckets, candidates, similarity),
        lambda unresolved: _find_outsider_links(unresolved, candidates, similarity),
    )
    first_occurrences = (
        candidates.join(components.sized(), "id", "left")
        .groupBy(F.coalesce("component", "id"))
        .agg(F.min("place").alias("place"))
    )
    singletons = lines.filter(F.col("buckets").isNull())
    retained = _collect_line_numbers(
        singletons.select("place").union(first_occurrences.select("place"))
    )
    delete_intermediates(lines, candidates)
    return retained


def _rewrite_documents(docs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return each ``row`` with its new ``text``, original ``n_lines`` and ``n_removed_lines``."""
    with using_settings(docs.sparkSession, _LOW_DISK_SETTINGS):
        retained = _select_retained_lines(docs, similarity)
    wordless_indices = F.array_compact(
        F.transform("lines", lambda line, index: F.when(~has_words(line), index))
    )
    retained_indices = F.sort_array(
        F.concat(F.coalesce("numbers", F.array()), wordless_indices)
    )
    joined = (
        _split_lines(docs)
        .join(retained.sized(), "doc", "left")
        .withColumn("kept", retained_indices)
    )
    return joined.select(
        "row",
        F.array_join(F.transform("kept", lambda n: F.get("lines", n)), "\n").alias(
            "text"
        ),
        F.zeroifnull(F.array_size("lines")).alias("n_lines"),
        F.zeroifnull(F.array_size("lines") - F.array_size("kept")).alias(
            "n_removed_lines"
        ),
    )


def deduplicate_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Deduplicate lines, returning ``doc_id``, ``text``, ``n_lines`` and ``n_removed_lines``.

    For comparison, lines are lowercased and each run of non-alphanumeric characters is collapsed
    to one space. Exact duplicates are always grouped. Other lines are linked if they share a
    SimHash block or one of their ``line_keys`` or ``band_keys``, and meet the edit similarity
    threshold. Each group keeps its first occurrence, by ``doc_id`` and then line number, unchanged.
    Above 14 characters the keys are sampled and can miss a match, especially if most words differ.
    Links are decided pairwise, so runtime is quadratic in the number of dissimilar lines that
    share a key, such as lines with a common boilerplate phrase.

    Lines without a letter or digit are always kept, and null text stays null. A null ``doc_id``
    sorts first. Rows with the same ``doc_id`` and ``text`` count as one document and each get the
    same result. Empty input returns an empty result.
    """
    return _rewrite_documents(docs, similarity).select(
        "row.doc_id", "text", "n_lines", "n_removed_lines"
    )


def drop_duplicate_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Rewrite ``text`` as in ``deduplicate_lines``, preserving all input columns.

    A document is dropped if deduplication removes every line containing a letter or digit.
    """
    rewritten = _rewrite_documents(docs, similarity)
    remaining = rewritten.filter(
        (F.col("n_removed_lines") == 0) | has_words(F.col("text"))
    )
    row = F.col("row").withField("text", F.col("text"))
    return remaining.select(row.alias("row")).select("row.*")
