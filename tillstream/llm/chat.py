"""Format conversation logs as training text, dropping conversations that are a prefix of a longer one.

A service that logs the full history on every request stores one snapshot of a conversation per turn. Rendering
every snapshot would overrepresent the opening turns in training, so only maximal conversations are rendered.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.corpus import broadcast_if_small
from tillstream.operators.timeline import Timeline, running_count, running_sum
from tillstream.storage import materialize, release_materialized

_UNKNOWN_ROLE = "unknown"
# The two 64-bit halves of a rolling hash.
_HASH_COLUMNS = ("high", "low")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, newline, text, ``closing``, newline. Defaults to ChatML.

    Markers inside a role or text are escaped with a space after their first character to prevent turn injection.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def head(self, role: Column) -> Column:
        return F.concat(F.lit(self.opening), self._defused(role), F.lit("\n"))

    def body(self, text: Column) -> Column:
        return F.concat(self._defused(text), F.lit(self.closing))

    def _defused(self, text: Column) -> Column:
        for marker in (self.opening, self.closing):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[:1]} {marker[1:]}"))
        return text


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 4096,
) -> DataFrame:
    """Render the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), except prefixes of others.

    Conversations are compared by their ordered roles and texts, regardless of turn numbers. Duplicates collapse to
    the smallest id and are counted in ``n_copies``. Each output row has the ``text`` of ``n_turns`` turns and the
    ``loss_spans`` (``start``, ``end``, in code points) of the trained roles' messages. A conversation is one row,
    ``part`` 0, unless it exceeds ``turns_per_part`` turns; it is then split so that no task has to hold all of it.

    Duplicate rows count once. Distinct rows with the same turn number are all kept, ordered by digest, and null
    turn numbers sort first. A null role becomes "unknown" and a null text becomes empty. Rows with a null
    ``conv_id`` are dropped. Other columns are ignored, and empty input produces empty output.
    """
    turns = turns.where("conv_id IS NOT NULL").select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit(_UNKNOWN_ROLE)).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    turns = turns.withColumn(
        "digest", F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
    )
    hashed_turns = materialize(_rolling_hashes(turns))
    part = F.expr(f"(position - 1) div {turns_per_part}").alias("part")

    later_parts = hashed_turns.where(part > 0).select(
        "conv_id", F.struct("turn", "digest").alias("place"), part
    )
    keyed_turns = turns.withColumn("place", F.struct("turn", "digest"))
    keyed_turns = keyed_turns.join(
        broadcast_if_small(later_parts), ["conv_id", "place"], "left"
    ).fillna({"part": 0})
    parts = _find_maximal_conversations(hashed_turns).select(
        "conv_id", "n_copies", F.explode(F.sequence(F.lit(0), part)).alias("part")
    )
    retained_turns = keyed_turns.join(broadcast_if_small(parts), ["conv_id", "part"])
    release_materialized(hashed_turns)
    return _render(retained_turns, template)


def _rolling_hashes(turns: DataFrame) -> DataFrame:
    """Compute each distinct turn's ``position``, positional hash and running hash sum, with hashes in two halves."""
    digests = turns.select("conv_id", "turn", "digest").distinct()
    turn_hashes = {
        half: F.xxhash64(F.lit(half), "position", "digest").cast("decimal(28,0)")
        for half in _HASH_COLUMNS
    }
    return (
        Timeline.of(digests, ["conv_id"], ["turn", "digest"])
        .scan(position=running_count())
        .derive(**{f"own_{half}": turn_hashes[half] for half in _HASH_COLUMNS})
        .scan(**{half: running_sum(f"own_{half}") for half in _HASH_COLUMNS})
        .rows
    )


def _find_maximal_conversations(hashed_turns: DataFrame) -> DataFrame:
    """Return one ``conv_id`` and its last ``position`` for each turn sequence that is not a prefix of a longer one."""
    prefixes = hashed_turns.select(
        *[(F.col(half) - F.col(f"own_{half}")).alias(half) for half in _HASH_COLUMNS]
    ).distinct()
    hash_sums = [F.sum(f"own_{half}").alias(half) for half in _HASH_COLUMNS]
    conversations = hashed_turns.groupBy("conv_id").agg(
        F.max("position").alias("position"), *hash_sums
    )
    deduplicated = conversations.groupBy(*_HASH_COLUMNS).agg(
        F.min("conv_id").alias("conv_id"),
        F.max("position").alias("position"),
        F.count("*").alias("n_copies"),
    )
    return deduplicated.join(prefixes, list(_HASH_COLUMNS), "left_anti")


def _render(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    rendered_turn = F.struct(
        "place",
        template.head(F.col("role")).alias("head"),
        template.body(F.col("text")).alias("body"),
        F.col("role").isin(*template.trained_roles).alias("trained"),
    )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + F.length(turn["head"])
        end = start + F.length(turn["body"])
        with_span = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["trained"], with_span).otherwise(acc["spans"])
        return F.struct((end + 1).alias("length"), spans.alias("spans"))

    initial_acc = F.struct(
        F.lit(0).alias("length"),
        F.array().cast("array<struct<start:int,end:int>>").alias("spans"),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat(turn["head"], turn["body"], F.lit("\n"))
    )
    return (
        turns.groupBy("conv_id", "part", "n_copies")
        .agg(F.sort_array(F.collect_set(rendered_turn)).alias("turns"))
        .select(
            "conv_id",
            "part",
            "n_copies",
            F.size("turns").alias("n_turns"),
            F.concat_ws("", lines).alias("text"),
            F.aggregate("turns", initial_acc, accumulate_spans)["spans"].alias(
                "loss_spans"
            ),
        )
    )
