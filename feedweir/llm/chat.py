"""Format conversations for training with a declarative chat template, using only Spark SQL.

The template defines a finite-state machine whose state is the role of the previous turn. Each turn
transitions to its own role, even if that is invalid, and each state emits segments with loss flags.

The input has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are
ignored. A null text or role is treated as empty, and rows with a null ``conv_id`` form one
conversation. Turns are ordered by number (nulls last), then by role and text. Duplicate rows are
preserved.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    element_at,
    expr,
    flatten,
    floor,
    get,
    isnull,
    lag,
    length,
    lit,
    max_by,
    min_by,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

_TURNS_PER_BLOCK = 4096


def _default_transitions() -> dict[str, tuple[str, ...]]:
    return {
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant", "tool"),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``opening``, role, ``separator``, text, ``closing``.

    A conversation starts with one of ``first_roles``, follows ``transitions`` and is complete if it
    ends with one of ``last_roles``. The loss mask includes the text of ``trained_roles`` and, if
    ``train_closing`` is set, the closing delimiter of their turns.

    Within a text, ``escape`` and each of the ``controls`` are replaced with ``escape`` and a digit,
    so no text can open or close a turn. ``opening`` and ``closing`` start with a control string.
    """

    opening: str = "### "
    separator: str = ":\n"
    closing: str = "</turn>\n"
    escape: str = "\\"
    controls: tuple[str, ...] = ("###", "</turn>")
    first_roles: tuple[str, ...] = ("system", "user")
    transitions: Mapping[str, tuple[str, ...]] = field(
        default_factory=_default_transitions
    )
    last_roles: tuple[str, ...] = ("assistant",)
    trained_roles: tuple[str, ...] = ("assistant",)
    train_closing: bool = False

    def __post_init__(self) -> None:
        markers = (*self.controls, self.separator)
        if len(self.escape) != 1 or self.escape.isdigit() or len(markers) > 9:
            raise ValueError(
                "Use one escape character that is no digit, and at most 8 controls"
            )
        if any(
            not marker or self.escape in marker or marker[0].isdigit()
            for marker in markers
        ):
            raise ValueError(
                "No mark may be empty, hold the escape character or start with a digit"
            )
        if not (
            self.opening.startswith(self.controls)
            and self.closing.startswith(self.controls)
        ):
            raise ValueError(
                "The opening and the closing must begin with a control string"
            )
        terminators = (self.closing, self.separator)
        if any(
            marker.startswith(marker[i:])
            for marker in terminators
            for i in range(1, len(marker))
        ):
            raise ValueError(
                "The closing and the separator must not overlap themselves"
            )

    def escaped(self, text: Column, is_role: bool = False) -> Column:
        """Escape the control strings in ``text``, and also the separator if ``is_role`` is set."""
        for digit, marker in enumerate(self._reserved()[: None if is_role else -1]):
            text = replace(text, lit(marker), lit(f"{self.escape}{digit}"))
        return text

    def unescaped(self, text: Column) -> Column:
        """Reverse :meth:`escaped`."""
        for digit, marker in reversed(list(enumerate(self._reserved()))):
            text = replace(text, lit(f"{self.escape}{digit}"), lit(marker))
        return text

    def allows(self, state: Column, role: Column) -> Column:
        """Check whether ``role`` may follow ``state``, which is null before the first turn."""
        cases = [
            when(state == source, role.isin(*targets))
            for source, targets in self.transitions.items()
        ]
        return coalesce(
            when(state.isNull(), role.isin(*self.first_roles)), *cases, lit(False)
        )

    def faults(self, turns: Column) -> Column:
        """Count the sorted turns that have a null or duplicate number or an invalid transition."""

        def is_fault(turn: Column, index: Column) -> Column:
            prev_turn = get(turns, index - 1)
            is_misnumbered = turn["turn"].isNull() | turn["turn"].eqNullSafe(
                prev_turn["turn"]
            )
            return is_misnumbered | ~self.allows(prev_turn["role"], turn["role"])

        return size(F.filter(turns, is_fault)).cast("bigint")

    def segments(self, role: Column, text: Column) -> Column:
        """Return the header, text and closing segments of a turn, each with a ``loss`` flag."""
        is_trained = role.isin(*self.trained_roles)
        header = concat(
            lit(self.opening), self.escaped(role, True), lit(self.separator)
        )
        parts = [
            (header, lit(False)),
            (self.escaped(text), is_trained),
            (lit(self.closing), is_trained & lit(self.train_closing)),
        ]
        return array(
            *[struct(part.alias("text"), loss.alias("loss")) for part, loss in parts]
        )

    def read_back(self, formatted: Column) -> Column:
        """Parse a formatted conversation into the ``role`` and ``text`` of each turn."""

        def parse_turn(turn: Column) -> Column:
            header = substring_index(turn, self.separator, 1)
            role = substr(header, lit(len(self.opening) + 1))
            text = substr(turn, length(header) + len(self.separator) + 1)
            return struct(
                self.unescaped(role).alias("role"), self.unescaped(text).alias("text")
            )

        closing_pattern = "".join(
            f"\\x{{{ord(character):x}}}" for character in self.closing
        )
        return transform(
            array_remove(split(formatted, closing_pattern), ""), parse_turn
        )

    def _reserved(self) -> tuple[str, ...]:
        return (self.escape, *self.controls, self.separator)


def emit_segments(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return ``conv_id``, ``turn``, ``role`` and ``segments`` for each turn, without a shuffle."""
    filled_df = _fill_null_turn_fields(turns_df)
    segments = template.segments(col("role"), col("text"))
    return filled_df.select("conv_id", "turn", "role", segments.alias("segments"))


def validate(turns_df: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Validate each conversation, returning ``conv_id``, ``valid``, ``complete`` and ``n_faults``.

    A fault is a turn with an invalid role transition or a null or duplicate number. ``valid`` means
    there are no faults; ``complete`` means the final role is one of ``last_roles``. Turns are
    validated in blocks and then combined, so a very large conversation stays distributed.
    """
    counts_df = (
        _fill_null_turn_fields(turns_df).groupBy("conv_id", "turn", "role").count()
    )
    counts_df = counts_df.withColumn("block", floor(col("turn") / _TURNS_PER_BLOCK))
    block_window = Window.partitionBy("conv_id", "block").orderBy("turn", "role")
    transitions_df = counts_df.withColumns(
        {
            "state": lag("role").over(block_window),
            "previous": lag("turn").over(block_window),
        }
    )
    is_misnumbered = expr("turn IS NULL OR turn <=> previous")
    is_invalid_transition = col("state").isNotNull() & ~template.allows(
        col("state"), col("role")
    )
    blocks_df = transitions_df.groupBy("conv_id", "block").agg(
        (
            count_if(is_misnumbered | is_invalid_transition) + F.sum(col("count") - 1)
        ).alias("faults"),
        min_by("role", struct("turn", "role")).alias("first"),
        max_by("role", struct("turn", "role")).alias("last"),
    )
    entry_state = lag("last").over(
        Window.partitionBy("conv_id").orderBy(asc_nulls_last("block"))
    )
    is_invalid_entry = col("block").isNotNull() & ~template.allows(
        col("state"), col("first")
    )
    n_faults = F.sum("faults") + count_if(is_invalid_entry)
    final_role = max_by("last", struct(isnull("block"), "block"))
    return (
        blocks_df.withColumn("state", entry_state)
        .groupBy("conv_id")
        .agg(
            (n_faults == 0).alias("valid"),
            final_role.isin(*template.last_roles).alias("complete"),
            n_faults.alias("n_faults"),
        )
    )


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return each conversation's ordered ``segments``, concatenated ``text`` and validation result.

    Invalid conversations are also formatted; see :func:`validate` for the validation columns. This
    takes one shuffle and collects each conversation into one value, which must fit in task memory.
    For larger conversations, use :func:`emit_segments` and :func:`validate`, which avoid this.
    """
    turn_struct = struct(isnull("turn").alias("unnumbered"), "turn", "role", "text")
    grouped_df = (
        _fill_null_turn_fields(turns_df)
        .groupBy("conv_id")
        .agg(collect_list(turn_struct).alias("turns"))
    )
    segments = flatten(
        transform("turns", lambda t: template.segments(t["role"], t["text"]))
    )
    return (
        grouped_df.withColumn("turns", sort_array("turns"))
        .withColumns({"segments": segments, "n_faults": template.faults(col("turns"))})
        .select(
            "conv_id",
            concat_ws("", "segments.text").alias("text"),
            "segments",
            (col("n_faults") == 0).alias("valid"),
            element_at("turns.role", -1).isin(*template.last_roles).alias("complete"),
            "n_faults",
        )
    )


def audit_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and return digests for reconciliation with the source.

    ``turns_sha256`` covers the role and text of each turn, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text included in the loss mask.
    """
    parsed_cols = {
        "turns": template.read_back(col("text")),
        "masked": _loss_masked_text(template),
    }
    return formatted_df.withColumns(parsed_cols).select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        _digest(transform("turns", _serialize_turn)).alias("turns_sha256"),
        length("masked").cast("bigint").alias("loss_chars"),
        sha2("masked", 256).alias("loss_sha256"),
        length("text").cast("bigint").alias("formatted_chars"),
        "valid",
        "complete",
        "n_faults",
    )


def audit_turns(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute the result of :func:`audit_conversations` without formatting whole conversations.

    Each turn is formatted, parsed and counted before the shuffle, and :func:`validate` provides the
    validation columns. SHA-256 cannot be partially aggregated, so the parsed texts are collected
    once for both digests. The texts of one conversation must fit in task memory.
    """
    # Wrap the id in a struct to make the join null-safe.
    join_key = struct("conv_id").alias("key")
    parsed_df = (
        emit_segments(turns_df, template)
        .withColumns(
            {
                "formatted": concat_ws("", "segments.text"),
                "masked": _loss_masked_text(template),
            }
        )
        .withColumn("read", template.read_back(col("formatted")))
    )
    role, text = (get("read", 0)[name].alias(name) for name in ("role", "text"))
    # The suffix that the loss mask includes after the text, or null if it excludes the text.
    loss_suffix = when(col("segments")[1]["loss"], substr("masked", length(text) + 1))
    turn_struct = struct(
        isnull("turn").alias("unnumbered"),
        "turn",
        role,
        text,
        loss_suffix.alias("tail"),
    )
    grouped_df = parsed_df.groupBy(join_key).agg(
        sort_array(collect_list(turn_struct)).alias("turns"),
        F.sum(size("read")).alias("n_turns"),
        F.sum(length("masked")).alias("loss_chars"),
        F.sum(length("formatted")).alias("formatted_chars"),
    )
    loss_texts = transform("turns", lambda turn: concat(turn["text"], turn["tail"]))
    digests_df = grouped_df.select(
        "key",
        "n_turns",
        _digest(transform("turns", _serialize_turn)).alias("turns_sha256"),
        "loss_chars",
        _digest(loss_texts).alias("loss_sha256"),
        "formatted_chars",
    )
    validation_df = validate(turns_df, template)
    joined_df = digests_df.join(validation_df.select(join_key, "*"), "key")
    return joined_df.select(
        "conv_id", *digests_df.columns[1:], *validation_df.columns[1:]
    )


def _loss_masked_text(template: ChatTemplate) -> Column:
    """Return the unescaped text of the ``segments`` included in the loss mask."""
    loss_segments = F.filter("segments", lambda segment: segment["loss"])
    return template.unescaped(concat_ws("", loss_segments["text"]))


def _serialize_turn(turn: Column) -> Column:
    return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))


def _digest(texts: Column) -> Column:
    return sha2(concat_ws("", texts), 256)


def _fill_null_turn_fields(turns_df: DataFrame) -> DataFrame:
    return turns_df.select("conv_id", "turn", "role", "text").fillna(
        {"role": "", "text": ""}
    )
