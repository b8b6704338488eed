"""Main text extraction from web pages by two-pass block classification (after Pomikálek, 2011).

Python is only used to segment a page into blocks. Both passes are Spark expressions over each
page's block array, so no shuffle is needed.

1. Classify each block independently. Boilerplate and blocks with high link density are bad. Long
   blocks with high stop word density are good. Long blocks with almost no stop words, such as
   keyword lists, are bad unless marked up as body text. All other blocks are ambiguous.
2. Each run of ambiguous blocks inherits the label of the labeled blocks on either side. If those
   labels differ, each block takes the label of the one that is closer in the DOM tree.

If a page has article markup, the article boundaries count as good neighbors and content outside
the article counts as bad.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    array_max,
    array_min,
    array_position,
    array_remove,
    col,
    concat,
    flatten,
    length,
    lit,
    lower,
    octet_length,
    replace,
    reverse,
    split,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from gangway.llm.html_blocks import ARTICLE, FURNITURE, page_blocks
from gangway.llm.stop_words import STOP_WORDS
from gangway.llm.workers import sliced_udf, sanitize_text

_BLOCKS_SCHEMA = "array<struct<text: string, tag: string, link_share: double, bond: int, zone: string>>"
_BODY_TEXT_TAGS = ("p", "pre", "blockquote", "li")


@dataclass(frozen=True)
class BlockRules:
    """First-pass thresholds. Lengths are in characters and shares are ratios from 0 to 1."""

    long_block: int = 140
    good_stop_word_share: float = 0.15
    bad_stop_word_share: float = 0.03
    bad_link_share: float = 0.5
    stop_words: frozenset[str] = STOP_WORDS


def _classify_block(block: Column, rules: BlockRules) -> Column:
    """Return true for a good block, false for a bad block and null for an ambiguous block."""
    words = split(lower(block.text), " ")
    n_words = octet_length(block.text) - octet_length(replace(block.text, lit(" "))) + 1
    stop_word_ratio = (
        F.size(F.filter(words, lambda w: w.isin(*sorted(rules.stop_words)))) / n_words
    )
    is_body_text = (block.zone == ARTICLE) | block.tag.isin(*_BODY_TEXT_TAGS)
    return (
        when(
            (block.zone == FURNITURE) | (block.link_share > rules.bad_link_share), False
        )
        .when(block.text == "", True)
        .when(length(block.text) < rules.long_block, None)
        .when(stop_word_ratio >= rules.good_stop_word_share, True)
        .when(~is_body_text & (stop_word_ratio < rules.bad_stop_word_share), False)
    )


def _ensure_anchor_block(blocks: Column, labels: Column) -> Column:
    """Label the longest ambiguous paragraph as good if the page has no good block."""
    lengths = zip_with(
        blocks,
        labels,
        lambda block, label: when(
            label.isNull() & (block.tag == "p"), length(block.text)
        ),
    )
    position = array_position(lengths, array_max(lengths)).cast("int")
    before = F.slice(labels, 1, position - 1)
    after = F.slice(labels, position + 1, F.size(labels))
    keep_labels = array_contains(labels, True).eqNullSafe(True) | position.isNull()
    return when(keep_labels, labels).otherwise(concat(before, lit([True]), after))


def _select_content_blocks(blocks: Column, labels: Column) -> Column:
    """Return the text of good blocks and of ambiguous blocks that inherit a good label."""
    labeled_indices = array_compact(
        transform(labels, lambda label, i: when(label.isNotNull(), i))
    )

    def select_from_run(left: Column, right: Column) -> Column:
        """Return the texts to keep in ``[left, right)``.

        If the labels at the two ends differ, split the run at the lowest ``bond`` value.
        """
        size = right - left
        texts = F.slice(blocks, left + 1, size).text
        bonds = F.slice(blocks, left + 2, size).bond
        first_min = array_position(bonds, array_min(bonds)).cast("int")
        last_min = (
            size + 1 - array_position(reverse(bonds), array_min(bonds)).cast("int")
        )
        # Tie-break: keep blocks between equal minima inside an article, and drop them outside.
        split_pos = when(
            labels[left] == (blocks[left].zone == ARTICLE), last_min
        ).otherwise(first_min)
        return (
            when(labels[left] & labels[right], texts)
            .when(labels[left], F.slice(texts, 1, split_pos))
            .when(labels[right], F.slice(texts, split_pos + 1, size - split_pos))
            .otherwise(array())
        )

    n_runs = F.size(labeled_indices) - 1
    run_starts = F.slice(labeled_indices, 1, n_runs)
    run_ends = F.slice(labeled_indices, 2, n_runs)
    return array_remove(flatten(zip_with(run_starts, run_ends, select_from_run)), "")


def with_main_text(
    pages_df: DataFrame, rules: BlockRules = BlockRules(), html_col: str = "html"
) -> DataFrame:
    """Add a ``text`` column with all content blocks in page order, separated by blank lines.

    Character references are decoded, and whitespace within a block is collapsed to single spaces.
    Malformed HTML is parsed much as a browser would parse it. Null, empty and boilerplate-only
    pages yield an empty string.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(_BLOCKS_SCHEMA))

    def segment_pages(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            map(page_blocks, html_batch.to_pylist()), arrow_type, size=len(html_batch)
        )

    blocks, labels = col("blocks"), col("labels")
    content_texts = _select_content_blocks(blocks, labels)
    return (
        pages_df.select(
            struct("*").alias("row"),
            sliced_udf(pages_df.sparkSession, segment_pages, _BLOCKS_SCHEMA)(
                sanitize_text(html_col)
            ).alias("blocks"),
        )
        .withColumn(
            "labels", transform(blocks, lambda block: _classify_block(block, rules))
        )
        .withColumn("labels", _ensure_anchor_block(blocks, labels))
        .select(
            col("row").withField("text", array_join(content_texts, "\n\n")).alias("row")
        )
        .select("row.*")
    )
