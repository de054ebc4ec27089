"""Chat formatting, after collapsing cumulative snapshots.

A service that logs the whole history with every request stores each conversation many times, one
turn longer each time. A rolling hash names every prefix of every conversation; an anti-join then
keeps the conversations whose whole hash is no other's proper prefix, and only those are rendered.
Everything here is a built-in expression.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    isnull,
    length,
    lit,
    md5,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from sluice.llm.frames import hash_columns, text_or_empty
from sluice.plans.joins import join_matching
from sluice.plans.ordered import order_within_groups
from sluice.plans.scans import ScanAggregator, Scan, following, position
from sluice.plans.scratch import materialize

_PREFIX_COLUMNS = ["position", "prefix_high", "prefix_low"]

_XOR = ScanAggregator(
    others=lambda name, window: bit_xor(name).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ),
    summary=lambda value, order: bit_xor(value),
    combine=lambda near, far: coalesce(near, lit(0)).bitwiseXOR(coalesce(far, lit(0))),
    counts_copies=True,
)


@dataclass(frozen=True)
class ChatTemplate:
    """What stands around a turn's role and text. The default is ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), turns_per_row: int = 1024
) -> DataFrame:
    """Render the conversations that are not the beginning of a longer one.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Conversations are compared by their roles and texts in order, whatever the turns' numbers. Of
    equal ones the least id stays, and ``n_copies`` counts them. A row holds ``conv_id``, ``part``,
    ``n_turns``, ``n_copies``, ``text`` and ``trained_spans``: the code points, from 0 and with an
    exclusive end, of what the trained role says with its closing mark. A conversation of more than
    ``turns_per_row`` turns goes on in further parts, numbered from 0, so that no row is unbounded.

    A null role or text is empty. Repeated rows count once. Null turn numbers come first, and turns
    that tie are ordered by a hash of their content. Turns without an id form one conversation.
    """
    hashed = materialize(_with_prefix_hashes(turns))
    wholes = hashed.where("is_last").groupBy(*_PREFIX_COLUMNS)
    wholes = wholes.agg(F.min("conv_id").alias("conv_id"), count("*").alias("n_copies"))
    beginnings = hashed.where("NOT is_last").select(*_PREFIX_COLUMNS).distinct()
    maximal = wholes.join(beginnings, _PREFIX_COLUMNS, "anti")

    part = floor((col("position") - 1) / turns_per_row)
    parts = maximal.withColumn("part", explode(sequence(lit(0), part))).drop(
        *_PREFIX_COLUMNS
    )
    kept = join_matching(
        hashed.withColumn("part", part), parts, ["conv_id"], "inner", ["part"]
    )
    return _render_turns(kept, template)


def _with_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Each distinct turn with its ``position`` and a 128-bit hash of its conversation up to it."""
    role = coalesce("role", lit("")).alias("role")
    plain = turns.select("conv_id", "turn", role, text_or_empty().alias("text"))
    plain = plain.withColumn("content", md5(concat(md5("role"), "text")))
    steps = {
        name: Scan(hash_columns("position", "content", seed=seed), _XOR)
        for seed, name in enumerate(_PREFIX_COLUMNS[1:])
    }
    numbered = order_within_groups(plain, ["conv_id"], ["turn", "content"]).distinct()
    rolled = (
        numbered.scan(position=position(), later=following(lit(True)))
        .scan(**steps)
        .rows
    )
    return rolled.select(
        "conv_id", "role", "text", *_PREFIX_COLUMNS, isnull("later").alias("is_last")
    )


def _render_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    opening = concat(lit(template.before_role), "role", lit(template.after_role))
    body = concat("text", lit(template.after_text))
    so_far = Window.partitionBy("conv_id", "part").orderBy("position")
    end = F.sum(length(opening) + length(body)).over(so_far)
    span = struct((end - length(body)).alias("start"), end.alias("end"))
    turn = struct(
        "position",
        concat(opening, body).alias("text"),
        when(col("role") == template.trained_role, span).alias("span"),
    )
    return (
        turns.withColumn("turn", turn)
        .groupBy("conv_id", "part", "n_copies")
        .agg(sort_array(collect_list("turn")).alias("turns"))
        .select(
            "conv_id",
            "part",
            size("turns").cast("bigint").alias("n_turns"),
            "n_copies",
            concat_ws("", "turns.text").alias("text"),
            array_compact("turns.span").alias("trained_spans"),
        )
    )
