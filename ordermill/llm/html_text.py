"""Extract the main text of web pages with a two-pass block classifier (after Pomikálek, 2011).

The first pass labels each block independently by length, link density and stop-word density. The
second resolves ambiguous blocks from their nearest classified neighbours. Python only splits pages
into blocks; both passes are row-level Spark SQL expressions, so there is no shuffle.

Both passes process every block and treat markup only as a signal. Boilerplate such as menus, ads
and comments is always bad. Blocks in a marked article or main region are biased towards good: they
are promoted by one label, allowed a higher link density, and treat the region's boundaries as good
neighbours. Such a block with no stop words is therefore resolved from its neighbours, since it may
be a table, code or another language. A marked element overrides the good blocks outside it only if
it contains most of the page's prose, so a teaser cannot displace the main article.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ordermill.functions.steps import projection_barrier
from ordermill.llm.html_blocks import (
    ARTICLE,
    BLOCK_SCHEMA,
    FURNITURE,
    MAIN,
    UNMARKED,
    extract_blocks,
)
from ordermill.llm.rows import let, pack_columns, unpack_columns
from ordermill.sources.shipping import ship_package

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he her his i in is it its not of on or she
    that the their there they this to was we were which will with would you
    aber als am auch auf aus bei das dem den der des die ein eine einer er es für hat ich im ist
    mit nach nicht oder sich sie sind und von war wie wir wird zu zum
    au aux avec ce dans de des du elle en est et il je la le les mais ne nous ou par pas plus pour
    que qui se son sont sur un une vous à
    al como con del el es esta las lo los más no o para pero por su sus una y
    """.split())

_GOOD = "G"
_BAD = "B"
_NEAR_GOOD = "N"
_SHORT = "S"


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for block classification.

    Lengths are in characters. Densities are fractions of a block's characters or words.
    """

    short_length: int = 70
    long_length: int = 200
    most_link_density: float = 0.2
    most_link_density_in_article: float = 0.7
    low_stop_density: float = 0.1
    high_stop_density: float = 0.2
    stop_words: Collection[str] = STOP_WORDS


def with_main_text(pages_df: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add a ``text`` column with the good blocks of ``html``, in order, separated by blank lines.

    Character references are decoded and whitespace within a block is collapsed. The text is empty
    if the page is null, empty or has no good blocks. Malformed markup is parsed leniently and pages
    are never truncated. Rows are processed independently; an existing ``text`` column is replaced.
    """
    ship_package(pages_df.sparkSession)
    df = pack_columns(pages_df, html=F.col("html"))
    blocks = F.col("blocks")
    for columns in (
        {"blocks": _extract_blocks_column(F.col("html"))},
        {
            "alone": F.transform(
                blocks, lambda block: _classify_context_free(block, rules)
            )
        },
        {"leading_region": _dominant_region(blocks, F.col("alone"))},
        {"labels": _initial_labels(blocks, F.col("alone"))},
        {"long_settled": _resolve_ambiguous_labels(F.col("labels"), _NEAR_GOOD)},
        {"settled": _resolve_ambiguous_labels(F.col("long_settled"), _SHORT)},
    ):
        df = df.select("*", projection_barrier(columns))
    good_blocks = F.filter(blocks, lambda _, idx: F.col("settled")[idx] == _GOOD)
    text = F.concat_ws("\n\n", good_blocks["text"])
    return unpack_columns(df.select("*", projection_barrier({"text": text})), "text")


def _extract_blocks_column(html: Column) -> Column:
    return_type = DataType.fromDDL(f"array<{BLOCK_SCHEMA}>")
    arrow_type = to_arrow_type(return_type)

    def parse_pages(pages: pa.Array) -> pa.Array:
        return pa.array((extract_blocks(page.as_py()) for page in pages), arrow_type)

    return F.arrow_udf(parse_pages, return_type)(html)


def _link_density(block: Column) -> Column:
    return block["link_chars"] / F.length(block["text"])


def _dominant_region(blocks: Column, context_free_labels: Column) -> Column:
    """Return the region of the most specific element with over half the prose not labelled bad.

    Each article is measured separately, since many teasers combined may exceed the main article.
    """

    def compute_block_stats(block: Column, label: Column) -> Column:
        chars = F.when(label == _BAD, 0).otherwise(
            F.length(block["text"]) - block["link_chars"]
        )
        region_fields = (block[name].alias(name) for name in ("article", "in_main"))
        return F.struct(chars.alias("chars"), *region_fields)

    def select_region(block_stats: Column) -> Column:
        def has_majority(predicate: Callable[[Column], Column]) -> Column:
            def update_margin(margin: Column, block: Column) -> Column:
                return margin + F.when(predicate(block), block["chars"]).otherwise(
                    -block["chars"]
                )

            return F.aggregate(block_stats, F.lit(0), update_margin) > 0

        def is_majority_article(article_id: Column) -> Column:
            return (article_id != 0) & has_majority(
                lambda block: block["article"] == article_id
            )

        return (
            F.when(let(_majority_candidate(block_stats), is_majority_article), ARTICLE)
            .when(has_majority(lambda block: block["in_main"]), MAIN)
            .otherwise(UNMARKED)
        )

    return let(
        F.zip_with(blocks, context_free_labels, compute_block_stats), select_region
    )


def _majority_candidate(block_stats: Column) -> Column:
    """Return the candidate ``article`` from a Boyer-Moore majority vote weighted by ``chars``."""

    def make_state(article_id: Column, margin: Column) -> Column:
        return F.struct(article_id.alias("article"), margin.alias("lead"))

    def vote(acc: Column, block: Column) -> Column:
        is_candidate = block["article"] == acc["article"]
        margin = acc["lead"] + F.when(is_candidate, block["chars"]).otherwise(
            -block["chars"]
        )
        return make_state(
            F.when(margin < 0, block["article"]).otherwise(acc["article"]),
            F.abs(margin),
        )

    return F.aggregate(block_stats, make_state(F.lit(0), F.lit(0)), vote)["article"]


def _initial_labels(blocks: Column, context_free_labels: Column) -> Column:
    """Adjust the context-free labels by region.

    Prose in a region less specific than the dominant one becomes bad. Remaining near-good blocks
    are promoted to good if their region type has no good blocks.
    """

    def adjust_labels(good_regions: Column) -> Column:
        def adjust_label(block: Column, label: Column) -> Column:
            return (
                F.when(label.isin(_BAD, _SHORT), label)
                .when(block["region"] < F.col("leading_region"), _BAD)
                .when(F.array_contains(good_regions, block["region"]), label)
                .otherwise(_GOOD)
            )

        return F.zip_with(blocks, context_free_labels, adjust_label)

    regions = F.filter(
        blocks["region"], lambda _, idx: context_free_labels[idx] == _GOOD
    )
    return let(F.array_distinct(regions), adjust_labels)


def _classify_context_free(block: Column, rules: BlockRules) -> Column:
    def stop_word_density(words: Column) -> Column:
        stop_words = F.filter(words, lambda word: word.isin(sorted(rules.stop_words)))
        return F.size(stop_words) / F.greatest(F.size(words), F.lit(1))

    def classify_by_density(density: Column) -> Column:
        return (
            F.when(
                (density >= rules.high_stop_density) & (length > rules.long_length),
                _GOOD,
            )
            .when((density >= rules.low_stop_density) & in_content_region, _GOOD)
            .when((density >= rules.low_stop_density) | in_content_region, _NEAR_GOOD)
            .otherwise(_BAD)
        )

    length = F.length(block["text"])
    in_content_region = block["region"] >= MAIN
    max_link_density = F.when(in_content_region, rules.most_link_density_in_article)
    is_content_heading = in_content_region & block["heading"]
    is_link_heavy = (
        _link_density(block) > max_link_density.otherwise(rules.most_link_density)
    ) & ~is_content_heading
    words = F.regexp_extract_all(F.lower(block["text"]), F.lit(r"[\p{L}\p{N}]+"), 0)
    return (
        F.when((block["region"] == FURNITURE) | is_link_heavy, _BAD)
        .when(length < rules.short_length, _SHORT)
        .otherwise(let(let(words, stop_word_density), classify_by_density))
    )


def _resolve_ambiguous_labels(labels: Column, ambiguous_label: str) -> Column:
    """Relabel blocks with ``ambiguous_label`` using the nearest classified block on each side.

    A block between a good and a bad neighbour becomes good if it is in the good neighbour's section
    or is a heading that precedes it.
    """

    def infer_label(idx: Column, prev_idx: Column, next_idx: Column) -> Column:
        block = F.col("blocks")[idx]
        in_preferred_region = block["region"] >= F.greatest(
            "leading_region", F.lit(MAIN)
        )

        def is_good(neighbour_idx: Column) -> Column:
            outside_region = ~F.get("blocks", neighbour_idx)["region"].eqNullSafe(
                block["region"]
            )
            return F.get(labels, neighbour_idx).eqNullSafe(_GOOD) | (
                in_preferred_region & outside_region
            )

        def can_inherit_from(neighbour_idx: Column) -> Column:
            return in_preferred_region | (
                F.get("blocks", neighbour_idx)["section"] == block["section"]
            )

        good_from_prev = is_good(prev_idx) & (
            is_good(next_idx) | can_inherit_from(prev_idx)
        )
        good_from_next = is_good(next_idx) & (
            block["heading"] | can_inherit_from(next_idx)
        )
        return F.when(good_from_prev | good_from_next, _GOOD).otherwise(_BAD)

    def resolve_label(distances: Column, idx: Column) -> Column:
        label = infer_label(idx, idx - distances["back"], idx + distances["ahead"])
        return F.when(labels[idx] == ambiguous_label, label).otherwise(labels[idx])

    return F.transform(_distances_to_classified(labels), resolve_label)


def _distances_to_classified(labels: Column) -> Column:
    """Return the distances ``back`` and ``ahead`` to the nearest classified blocks.

    There is one entry per block, but only the entries for ambiguous blocks are meaningful.
    """

    def expand_run(run_length: Column) -> Column:
        def compute_distances(position: Column) -> Column:
            return F.struct(
                position.alias("back"), (run_length + 1 - position).alias("ahead")
            )

        return F.transform(F.sequence(F.lit(1), run_length), compute_distances)

    runs = F.regexp_extract_all(
        F.concat_ws("", labels), F.lit(f"[{_SHORT}{_NEAR_GOOD}]+|."), 0
    )
    return F.flatten(F.transform(runs, lambda run: let(F.length(run), expand_run)))
