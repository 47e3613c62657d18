"""Detects benchmark passages in training documents with spaced seeds, using only built-in Spark functions.

A *mask* such as 1111101 selects which tokens in a consecutive run are hashed into a *seed*; a substitution
at a 0 position leaves the seed unchanged. The masks are chosen so that every window within the substitution
limit keeps at least one seed intact (Burkhardt and Kärkkäinen, 2003). Document seeds are joined with
benchmark seeds, and each hit is then verified by comparing the surrounding tokens one by one.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame

from dosegrid.functions.sql import (
    aggregate,
    with_columns,
    with_columns_once,
    literal,
    project,
    quote,
)
from dosegrid.llm.rows import DOCUMENT_KEY, fold, restore_columns
from dosegrid.plans.joins import lookup_join
from dosegrid.plans.sized import Sized, materialize


def _get_mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """A document overlaps an item if they share `window` consecutive tokens with at most `max_substitutions`.

    Tokens are the matches of `token_pattern` in the lower-cased text, so case and punctuation are
    ignored. An item shorter than the window must match exactly and in full. Items with fewer than
    `min_item_tokens` are ignored, as they are too short to distinguish leakage from a chance match.
    """

    window: int = 13
    max_substitutions: int = 2
    masks: Sequence[str] = ("1111101", "1011000111")
    min_item_tokens: int = 8
    token_pattern: str = r"[\p{L}\p{M}\p{N}]+"

    def __post_init__(self) -> None:
        if not self.masks or any(
            set(mask) - set("01") or "1" not in mask for mask in self.masks
        ):
            raise ValueError("masks are strings of 0 and 1, each with a 1")
        if not min(map(len, self.masks)) <= self.min_item_tokens <= self.window:
            raise ValueError(
                "min_item_tokens must lie between the length of the shortest mask and the window"
            )
        placements = [
            {start + offset for offset in _get_mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for substituted_positions in combinations(
            range(self.window), self.max_substitutions
        ):
            if not any(
                hashed_positions.isdisjoint(substituted_positions)
                for hashed_positions in placements
            ):
                raise ValueError(
                    f"these masks would miss a window with substitutions at {substituted_positions}"
                )


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Add a `contaminated` flag for documents that overlap the benchmark, along with the match details.

    `item_ids` lists the items a document overlaps. `n_overlap_tokens` counts its tokens in overlapping
    windows. `overlaps` holds, for each item and alignment, the `item_id` and the token range from the
    `start` of the first overlapping window to the exclusive `end` of the last.

    Null or empty texts on either side never match, and an empty benchmark flags no documents.
    Ids do not affect matching, so they may be null or duplicated on both sides.
    """
    folded_df = fold(docs, id_column, text_column)
    items = _prepare_benchmark_items(benchmark, rule, item_id_column, item_text_column)
    candidates = materialize(_find_candidates(folded_df, items, rule))

    # Only documents with a seed hit are tokenized a second time.
    joined_df = lookup_join(folded_df, candidates, DOCUMENT_KEY)
    tokenized_df = with_columns_once(
        joined_df, tokens=f"IF(candidates IS NULL, NULL, {_tokenize('text', rule)})"
    )
    verified_df = with_columns_once(
        tokenized_df, found=f"coalesce({_verify_candidates(rule)}, array())"
    )
    covered_positions_expr = "flatten(transform(found, f -> flatten(transform(f.starts, s -> sequence(s, s + f.width - 1)))))"
    span_expr = "named_struct('item_id', f.item_id, 'start', array_min(f.starts), 'end', array_max(f.starts) + f.width)"
    output_columns = {
        text_column: "text",
        "contaminated": "size(found) > 0",
        "item_ids": "array_sort(array_distinct(found.item_id))",
        "n_overlap_tokens": f"bigint(size(array_distinct({covered_positions_expr})))",
        "overlaps": f"array_sort(array_distinct(transform(found, f -> {span_expr})))",
    }
    return restore_columns(verified_df, docs.columns, output_columns)


def _tokenize(text_expr: str, rule: OverlapRule) -> str:
    return f"regexp_extract_all(lower({text_expr}), {literal(rule.token_pattern)}, 0)"


def _prepare_benchmark_items(
    benchmark: DataFrame, rule: OverlapRule, id_column: str, text_column: str
) -> Sized:
    """Tokenize and deduplicate items, drop short ones, and add a surrogate key, as ids may be null or duplicated."""
    tokenized_df = project(
        benchmark,
        item_id=quote(id_column),
        tokens=_tokenize(f"string({quote(text_column)})", rule),
    )
    valid_df = tokenized_df.filter(f"size(tokens) >= {rule.min_item_tokens}").distinct()
    return materialize(with_columns(valid_df, item="xxhash64(item_id, tokens)"))


def _generate_seeds(
    tokenized_df: DataFrame,
    key_columns: Sequence[str],
    rule: OverlapRule,
    position_column: str,
) -> DataFrame:
    """Return one seed row per mask for each position in `tokens` where the mask fits."""
    slice_exprs = (
        f"slice(tokens, {offset + 1}, size(tokens))"
        for offset in range(max(map(len, rule.masks)))
    )
    windows_df = tokenized_df.selectExpr(
        *key_columns,
        f"posexplode(arrays_zip({', '.join(slice_exprs)})) AS ({position_column}, ahead)",
    )
    seed_exprs = []
    for mask_index, mask in enumerate(rule.masks):
        hash_args = ", ".join(f"ahead.`{offset}`" for offset in _get_mask_offsets(mask))
        seed_exprs.append(
            f"IF(ahead.`{len(mask) - 1}` IS NULL, NULL, xxhash64({mask_index}, {hash_args}))"
        )
    return project(
        windows_df,
        *key_columns,
        position_column,
        seed=f"explode(array({', '.join(seed_exprs)}))",
    ).filter("seed IS NOT NULL")


def _find_candidates(
    folded_df: DataFrame, items: Sized, rule: OverlapRule
) -> DataFrame:
    """For each document with a seed hit, collect the item passages around its hits and their document offsets.

    Hits with the same item and alignment share one passage, which extends one window beyond the outermost hits.
    """
    item_seeds = materialize(
        _generate_seeds(items.frame, ["item"], rule, "item_position")
    )
    doc_seeds_df = _generate_seeds(
        project(folded_df, *DOCUMENT_KEY, tokens=_tokenize("text", rule)),
        DOCUMENT_KEY,
        rule,
        "doc_position",
    )
    hits_df = with_columns(
        lookup_join(doc_seeds_df, item_seeds, ["seed"], "inner"),
        shift="doc_position - item_position",
    )
    alignments_df = aggregate(
        hits_df,
        [*DOCUMENT_KEY, "item", "shift"],
        low=f"greatest(min(item_position) - {rule.window}, 0)",
        high=f"max(item_position) + {rule.window}",
    )
    passage_expr = "array_join(slice(tokens, low + 1, high - low), chr(0))"
    candidate_expr = f"named_struct('item_id', item_id, 'start', low + shift, 'passage', {passage_expr})"
    joined_df = lookup_join(materialize(alignments_df).frame, items, ["item"], "inner")
    return aggregate(
        joined_df, DOCUMENT_KEY, candidates=f"collect_list({candidate_expr})"
    )


def _verify_candidates(rule: OverlapRule) -> str:
    """Build SQL that keeps the `candidates` overlapping the document's `tokens`, with window `starts` and `width`."""
    comparison_expr = """transform(candidates, c -> named_struct(
        'item_id', c.item_id,
        'start', c.start,
        'agrees', transform(split(c.passage, chr(0)), (token, step) -> token <=> get(tokens, c.start + step))))"""
    width_expr = f"least({rule.window}, size(c.agrees))"
    max_substitutions_expr = (
        f"IF(size(c.agrees) < {rule.window}, 0, {rule.max_substitutions})"
    )
    substitutions_expr = (
        f"size(array_remove(slice(c.agrees, s - c.start + 1, {width_expr}), true))"
    )
    starts_expr = f"""filter(
        sequence(c.start, c.start + size(c.agrees) - {width_expr}),
        s -> s >= 0 AND s + {width_expr} <= size(tokens) AND {substitutions_expr} <= {max_substitutions_expr})"""
    windows_expr = f"transform({comparison_expr}, c -> named_struct('item_id', c.item_id, 'width', {width_expr}, 'starts', {starts_expr}))"
    return f"filter({windows_expr}, f -> size(f.starts) > 0)"
