"""Round-trip validation of formatted conversations by parsing their turns and loss mask."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tastemesh.llm.chat import ChatTemplate
from tastemesh.llm.common.joins import prefilter_by_keys, materialize_and_cleanup


def audit_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per ``conv_id``: ``n_turns``, a hash of the turns, the length and hash of the text
    in the loss spans, and ``formatted_chars``.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. The hash cannot
    be computed from partial results, so each conversation must fit in a single row here. Only
    conversations that extend past their first block are shuffled to reassemble them.
    """
    blocks = formatted.withColumn("conv_hash", xxhash64("conv_id"))
    multi_block_keys = materialize_and_cleanup(
        blocks.where("block > 0 OR part > 0").select("conv_hash").distinct()
    )
    multi_block_df = (
        _parse_formatted_blocks(prefilter_by_keys(blocks, multi_block_keys), template)
        .groupBy("conv_id")
        .agg(
            *(F.sum(column).alias(column) for column in ("n_turns", "formatted_chars")),
            *(
                _across_blocks(column).alias(column)
                for column in ("transcript", "learned")
            ),
        )
    )
    single_block_df = _parse_formatted_blocks(
        prefilter_by_keys(blocks, multi_block_keys, "left_anti"), template
    ).drop("place")
    return single_block_df.unionByName(multi_block_df).select(
        "conv_id",
        "n_turns",
        sha2("transcript", 256).alias("turns_sha256"),
        length("learned").cast("long").alias("loss_chars"),
        sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _parse_formatted_blocks(blocks: DataFrame, template: ChatTemplate) -> DataFrame:
    formatted = col("formatted")
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return blocks.withColumn("turns", template.read_turns(formatted)).select(
        "conv_id",
        struct("block", "part").alias("place"),
        size("turns").cast("long").alias("n_turns"),
        length(formatted).cast("long").alias("formatted_chars"),
        array_join(lines, "").alias("transcript"),
        array_join(template.read_spans(formatted, col("loss_spans")), "").alias(
            "learned"
        ),
    )


def _across_blocks(column: str) -> Column:
    """Build an aggregate that concatenates a string column in block order."""
    return array_join(sort_array(collect_list(struct("place", column)))[column], "")
