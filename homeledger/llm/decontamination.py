"""Detect benchmark passages in training documents, allowing for a few token substitutions.

A spaced seed hashes only the tokens at the positions where a mask is 1 (Ma, Tromp and Li,
"PatternHunter", 2002). The masks are chosen so that at least one placement avoids all substituted
tokens, wherever they fall in a window. Only windows around a seed shared by both sides become
candidates. Candidates are verified without pairwise comparison: each is hashed once per combination
of omitted positions, and two windows overlap if and only if they share one of these *patterns*.
Repetitive text, such as a table of zeros or a prompt common to all items, therefore costs no more
than other text. The implementation uses only native Spark expressions.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homeledger.operators.bloom import BloomFilter, bloom_anti_join
from homeledger.operators.joins import lookup_join
from homeledger.session import get_shuffle_partitions
from homeledger.sources.scratch import materialize, materialize_with_metrics, stage

_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_ALIGNMENT_KEYS = ["doc_id", "item_id", "shift"]
_LONGEST_OVERLAP_SQL = """aggregate(
    spans,
    struct(0 AS start, 0 AS end, 0 AS longest),
    (run, span) -> struct(
        if(span.start > run.end, span.start, run.start) AS start,
        greatest(run.end, span.end) AS end,
        greatest(run.longest, run.end - run.start) AS longest),
    run -> greatest(run.longest, run.end - run.start))"""


def _get_mask_positions(mask: str) -> list[int]:
    return [pos for pos, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` aligned tokens with at most ``substitutions`` mismatches.

    An item shorter than the window must match exactly and in full. There is no minimum length, so
    exclude items such as "yes" from the benchmark. Masks that could miss an overlap are rejected.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110101")

    def __post_init__(self):
        if not all(
            mask[0] == mask[-1] == "1" and len(mask) <= self.window
            for mask in self.masks
        ):
            raise ValueError("A mask must start and end with 1 and fit into the window")
        placements = [
            {start + pos for pos in _get_mask_positions(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for substituted in self.choices():
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(f"No mask fits between substitutions at {substituted}")

    def choices(self) -> list[tuple[int, ...]]:
        """Return all combinations of substitution positions within a window."""
        return list(combinations(range(self.window), self.substitutions))

    @property
    def lead(self) -> int:
        """Maximum offset of a seed from the start of its window, in tokens."""
        return self.window - min(map(len, self.masks))


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return every maximal passage that a document shares with a benchmark item.

    ``docs`` requires ``doc_id`` and ``text``, and ``benchmark`` requires ``item_id`` and ``text``;
    other columns are ignored. The full text is tokenized into lowercase alphanumeric runs, and null
    or empty text yields no tokens. The result contains both ids, the zero-based token offsets
    ``doc_start`` and ``item_start``, ``n_tokens``, and the ``fewest_substitutions`` of any window in
    the passage. Duplicate rows count once, null is treated as a regular id, and empty input
    produces empty output.

    Every alignment is enumerated, so repetitive text can produce many rows.
    ``compute_contamination`` and ``decontaminate`` avoid this cost.
    """
    doc_windows, item_windows = _get_candidate_windows(docs, benchmark, rule)
    item_patterns = _generate_match_patterns(item_windows, rule).toDF(
        "item_window", "item_tokens", "pattern"
    )
    substitutions_sql = "size(array_except(tokens, item_tokens)) AS changes"
    matches = lookup_join(
        _generate_match_patterns(doc_windows, rule),
        item_patterns,
        ["pattern"],
        row_id=["window"],
    )
    pairs = matches.selectExpr("window", "item_window", substitutions_sql).distinct()
    item_positions = item_windows.selectExpr(
        "window AS item_window", "item_id", "start AS item_start"
    ).distinct()
    doc_positions = doc_windows.select("doc_id", "start", "width", "window").distinct()
    aligned = lookup_join(
        doc_positions,
        pairs.join(item_positions, "item_window"),
        ["window"],
        row_id=["doc_id", "start"],
    ).withColumn("shift", F.expr("start - item_start"))
    return _merge_adjacent_windows(
        aligned.select(*_ALIGNMENT_KEYS, "width", "start", "changes")
    )


def compute_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and ``longest_overlap`` per ``docs`` row.

    ``longest_overlap`` is the length of the longest token span covered by matching windows. Rows
    with the same id get the same result. An empty benchmark marks every document as uncontaminated,
    and empty ``docs`` produce empty output.
    """
    doc_windows, item_windows = _get_candidate_windows(docs, benchmark, rule)
    # Items that share a pattern form a *group*. Documents reference groups instead of single items.
    item_patterns = _generate_match_patterns(item_windows, rule, "item_id")
    inverted_index = materialize(item_patterns.select("pattern", "item_id").distinct())
    group = F.struct(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("item_id")).alias("name")
    )
    groups, is_small = stage(
        inverted_index.groupBy("pattern").agg(group.alias("group"))
    )
    doc_patterns = _generate_match_patterns(doc_windows, rule)
    matches = lookup_join(
        doc_patterns, groups, ["pattern"], small=is_small, row_id=["window"]
    )
    matched_windows = matches.groupBy("window").agg(
        F.collect_set("group").alias("groups")
    )

    distinct_groups = F.sort_array(
        F.array_distinct(F.flatten(F.collect_set("groups"))), asc=False
    )
    spans = F.sort_array(F.collect_set(F.expr("struct(start, start + width AS end)")))
    doc_overlaps, is_small = stage(
        lookup_join(
            doc_windows.drop("tokens"),
            matched_windows,
            ["window"],
            row_id=["doc_id", "start"],
        )
        .groupBy("doc_id", "text_hash")
        .agg(spans.alias("spans"), distinct_groups.alias("groups"))
        .groupBy("doc_id")
        .agg(
            F.max(F.expr(_LONGEST_OVERLAP_SQL)).alias("longest"),
            distinct_groups.alias("groups"),
        )
    )
    counts = _count_additional_items(
        doc_overlaps.select("groups").distinct(), groups, inverted_index
    )
    doc_stats = lookup_join(
        doc_overlaps, counts, ["groups"], "left", is_small, row_id=["doc_id"]
    )
    result = lookup_join(
        docs.select("doc_id"), doc_stats, ["doc_id"], "left", is_small, row_id=[]
    )
    return result.selectExpr(
        "doc_id",
        "groups IS NOT NULL AS contaminated",
        "coalesce(groups[0].size, 0) + coalesce(further, 0) AS n_items",
        "coalesce(longest, 0) AS longest_overlap",
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return the ``docs`` rows with a non-null id and no benchmark overlap, keeping all columns."""
    doc_windows, item_windows = _get_candidate_windows(docs, benchmark, rule)
    item_patterns = (
        _generate_match_patterns(item_windows, rule).select("pattern").distinct()
    )
    matches = lookup_join(
        _generate_match_patterns(doc_windows, rule),
        item_patterns,
        ["pattern"],
        row_id=["window"],
    )
    occurrences = doc_windows.select("doc_id", "window")
    matched_windows = matches.select("window").distinct()
    contaminated_ids = lookup_join(
        occurrences, matched_windows, ["window"], row_id=["doc_id"]
    ).select("doc_id")
    return bloom_anti_join(
        docs.filter("doc_id IS NOT NULL"), materialize(contaminated_ids.distinct())
    )


def _get_candidate_windows(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> tuple[DataFrame, DataFrame]:
    """Return the document and item windows whose seeds pass the other side's Bloom filter."""
    short_lengths = F.collect_set(
        F.expr(f"if(size(tokens) < {rule.window}, size(tokens), NULL)")
    )
    items, metrics = materialize_with_metrics(
        _tokenize(benchmark, "item_id"),
        short=short_lengths,
        tokens=F.sum(F.size("tokens")),
    )
    widths = sorted({*metrics["short"], rule.window} - {0})
    # An item shorter than every mask is hashed in full as a single seed.
    short_widths = [width for width in widths if width < min(map(len, rule.masks))]
    item_seeds = _generate_seeds(items, rule, short_widths, whole_texts=True)
    seed_filter = BloomFilter(
        item_seeds.select("seed"), (metrics["tokens"] or 0) * len(rule.masks)
    )
    # The Bloom filter drops nearly all corpus seeds map-side, before any shuffle.
    doc_hits = _with_context(
        seed_filter.passed(
            _generate_seeds(_tokenize(docs, "doc_id"), rule, short_widths)
        ),
        rule,
    )
    item_hits = _with_context(
        BloomFilter(doc_hits.select("seed")).passed(item_seeds), rule
    )
    item_windows = _expand_seed_windows(item_hits, widths, rule).filter(
        f"width = least(length, {rule.window})"
    )
    return _expand_seed_windows(doc_hits, widths, rule), item_windows


def _tokenize(texts: DataFrame, id_col: str) -> DataFrame:
    words = F.regexp_extract_all(F.lower("text"), F.lit(_TOKEN_PATTERN), 0)
    tokens = F.transform(words, lambda word: F.xxhash64(word)).alias("tokens")
    return texts.select(id_col, F.xxhash64("text").alias("text_hash"), tokens)


def _generate_seeds(
    texts: DataFrame,
    rule: OverlapRule,
    short_widths: list[int],
    whole_texts: bool = False,
) -> DataFrame:
    """Generate a ``seed`` per token position ``at`` for each mask and ``short_widths`` n-gram."""
    seed_exprs = []
    for mask_idx, mask in enumerate(
        [*rule.masks, *("1" * width for width in short_widths)]
    ):
        tokens_sql = ", ".join(
            f"get(tokens, at + {pos})" for pos in _get_mask_positions(mask)
        )
        condition = f"at + {len(mask)} <= size(tokens)"
        if whole_texts and mask_idx >= len(rule.masks):
            condition += f" AND size(tokens) = {len(mask)}"
        seed_exprs.append(f"if({condition}, xxhash64({mask_idx}, {tokens_sql}), NULL)")
    return (
        texts.selectExpr("*", "posexplode(tokens) AS (at, token)")
        .selectExpr(
            *texts.columns, "at", f"explode(array({', '.join(seed_exprs)})) AS seed"
        )
        .filter("seed IS NOT NULL")
    )


def _with_context(seeds: DataFrame, rule: OverlapRule) -> DataFrame:
    """Materialize each seed with its surrounding tokens to avoid rereading the source text."""
    context_sql = ", ".join(
        f"get(tokens, at + {offset})" for offset in range(-rule.lead, rule.window)
    )
    enriched = seeds.selectExpr(
        "*", "size(tokens) AS length", f"array({context_sql}) AS context"
    )
    return materialize(enriched.drop("tokens"))


def _expand_seed_windows(
    seeds: DataFrame, widths: list[int], rule: OverlapRule
) -> DataFrame:
    """Expand seeds to candidate windows with ``start``, ``width``, ``tokens`` and ``window`` hash."""
    return (
        seeds.withColumn("width", F.explode(F.lit(widths)))
        .withColumn("skipped", F.explode(F.lit(list(range(rule.lead + 1)))))
        .filter(
            "context[skipped] IS NOT NULL AND context[skipped + width - 1] IS NOT NULL"
        )
        .withColumn("tokens", F.expr("slice(context, skipped + 1, width)"))
        .selectExpr(
            "*", f"at - {rule.lead} + skipped AS start", "xxhash64(tokens) AS window"
        )
        .drop("seed", "at", "context", "skipped")
    )


def _generate_match_patterns(
    windows: DataFrame, rule: OverlapRule, *keep: str
) -> DataFrame:
    """Return a row per distinct window and ``pattern``, with ``tokens`` hashed by position and value.

    A pattern is the XOR of the token hashes, excluding one combination of positions. A window
    shorter than ``rule.window`` has a single pattern.
    """
    position_arrays = [
        f"array({', '.join(map(str, omitted))})" for omitted in rule.choices()
    ]
    pattern_sql = " ^ ".join(
        ["whole", *(f"tokens[out[{n}]]" for n in range(rule.substitutions))]
    )
    is_full_width = f"size(tokens) = {rule.window}"
    distinct_windows = windows.select("window", "tokens", *keep).distinct()
    return (
        distinct_windows.repartition(
            get_shuffle_partitions(windows.sparkSession), "window", *keep
        )
        .withColumn(
            "tokens",
            F.expr("transform(tokens, (token, place) -> xxhash64(place, token))"),
        )
        .withColumn(
            "whole", F.expr("aggregate(tokens, 0L, (so_far, token) -> so_far ^ token)")
        )
        .selectExpr(
            "*", f"posexplode(array({', '.join(position_arrays)})) AS (choice, out)"
        )
        .filter(f"{is_full_width} OR choice = 0")
        .selectExpr(
            "window",
            "tokens",
            f"if({is_full_width}, {pattern_sql}, window) AS pattern",
            *keep,
        )
    )


def _count_additional_items(
    group_lists: DataFrame, groups: DataFrame, inverted_index: DataFrame
) -> DataFrame:
    """Count the distinct items outside the first (largest) group of each ``groups`` array.

    The count is returned as ``further``, and arrays with no such items are omitted. The largest
    group is never expanded into its members because it may contain the entire benchmark.
    """
    representatives = groups.groupBy("group").agg(F.min("pattern").alias("pattern"))
    members = inverted_index.join(representatives, "pattern").select(
        "group", F.struct("item_id").alias("item")
    )
    other_groups_sql = "explode(slice(groups, 2, size(groups))) AS group"
    return (
        group_lists.selectExpr("groups", "groups[0] AS largest", other_groups_sql)
        .join(members, "group")
        .join(members.toDF("largest", "item"), ["largest", "item"], "left_anti")
        .groupBy("groups")
        .agg(F.count_distinct("item").alias("further"))
    )


def _merge_adjacent_windows(windows: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent windows into passages.

    Partition size is bounded because an alignment has at most one window per item token.
    """
    window_spec = Window.partitionBy(*_ALIGNMENT_KEYS).orderBy("start")
    after_gap = F.col("start") > F.lag("start").over(window_spec) + F.col("width")
    return (
        windows.distinct()
        .withColumn("after_gap", after_gap)
        .withColumn("passage", F.count_if("after_gap").over(window_spec))
        .groupBy(*_ALIGNMENT_KEYS, "passage")
        .agg(
            F.min("start").alias("doc_start"),
            F.expr("min(start) - shift AS item_start"),
            F.expr("max(start + width) - min(start) AS n_tokens"),
            F.min("changes").alias("fewest_substitutions"),
        )
        .drop("shift", "passage")
    )
