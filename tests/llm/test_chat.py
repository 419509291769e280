import hashlib
import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, lit

from feedweir.llm.chat import (
    ChatTemplate,
    audit_conversations,
    audit_turns,
    emit_segments,
    format_conversations,
    validate,
)
from tests.llm.support import make_df, with_conflicting_columns
from tests.support import get_physical_plan, collect_sorted_rows

# All turns in this file are synthetic test data.
TURN_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
CHATML_TEMPLATE = ChatTemplate("<|im_start|>", "\n", "<|im_end|>\n", "~", ("<|",))


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_loss_mask_covers_only_assistant_text(spark):
    turns_df = make_df(
        spark,
        TURN_SCHEMA,
        [(1, 1, "assistant", "### a\\"), (1, 0, "user", "hi</turn>")],
    )
    [row] = format_conversations(turns_df).collect()
    assert row.text == "### user:\nhi\\2</turn>\n### assistant:\n\\1 a\\0</turn>\n"
    assert [segment.text for segment in row.segments if segment.loss] == ["\\1 a\\0"]
    assert (row.valid, row.complete) == (True, True)
    loss_mask_df = emit_segments(turns_df, ChatTemplate(train_closing=True)).select(
        "turn", "segments.loss"
    )
    assert collect_sorted_rows(loss_mask_df) == [
        (0, [False, False, False]),
        (1, [False, True, True]),
    ]


@pytest.mark.parametrize("template", [ChatTemplate(), CHATML_TEMPLATE])
def test_arbitrary_text_and_roles_round_trip(spark, template):
    markers = [
        template.opening,
        template.separator,
        template.closing,
        *template.controls,
    ]
    fragments = [*markers, *"".join(markers), template.escape, *"0123é🙂"]
    rng = random.Random(3)

    def make_random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    turns = [
        (
            n // 4,
            n % 4,
            "assistant" if n % 2 else make_random_text(),
            make_random_text(),
        )
        for n in range(2000)
    ]
    expected = []
    for start in range(0, len(turns), 4):
        conversation = turns[start : start + 4]
        transcript = "".join(f"{t[2]}\n{t[3]}\n" for t in conversation)
        loss_text = conversation[1][3] + conversation[3][3]
        expected.append(
            (
                start // 4,
                4,
                sha256_hex(transcript),
                len(loss_text),
                sha256_hex(loss_text),
            )
        )
    audit_df = audit_conversations(
        format_conversations(make_df(spark, TURN_SCHEMA, turns), template), template
    )
    assert collect_sorted_rows(audit_df, *audit_df.columns[:5]) == expected


def test_validate_detects_invalid_role_transitions(spark):
    sequences = ["sua", "uatta", "u", "aua", "uua", "uas", "uxa"]
    roles = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "x": "narrator"}
    turns = [
        (conv_id, turn, roles[code], "")
        for conv_id, sequence in enumerate(sequences)
        for turn, code in enumerate(sequence)
    ]
    results = [
        row[1:]
        for row in collect_sorted_rows(validate(make_df(spark, TURN_SCHEMA, turns)))
    ]
    assert results == [
        *[(True, True, 0), (True, True, 0), (True, False, 0)],
        *[(False, True, 1), (False, True, 1), (False, False, 1), (False, True, 2)],
    ]


def test_format_conversations_and_validate_return_same_validation_results(spark):
    rng = random.Random(4)
    turn_numbers = [None, *range(6), 4095, 4096, 4097, 9000, -1]
    roles = [None, "system", "tool", *["user", "assistant"] * 3]
    rows = [
        (rng.randrange(600), rng.choice(turn_numbers), rng.choice(roles))
        for _ in range(1800)
    ]
    turns_df = make_df(spark, TURN_SCHEMA, rows)
    validation_df = validate(turns_df)
    assert collect_sorted_rows(
        format_conversations(turns_df), *validation_df.columns
    ) == collect_sorted_rows(validation_df)


def test_validates_large_conversation_across_block_boundaries(spark):
    role = expr("IF(id % 2 = 0, 'user', 'assistant')")
    turns_df = spark.range(20_000).withColumns(
        {"conv_id": lit(1), "turn": col("id"), "role": role, "text": lit("x")}
    )
    assert collect_sorted_rows(validate(turns_df)) == [(1, True, True, 0)]
    assert collect_sorted_rows(
        validate(turns_df.filter("turn NOT IN (4096, 9001)"))
    ) == [(1, False, True, 2)]
    assert collect_sorted_rows(
        audit_conversations(format_conversations(turns_df)), "n_turns", "loss_chars"
    ) == [(20_000, 10_000)]


def test_preserves_nulls_ties_and_duplicates_in_deterministic_order(spark):
    turns = [(None, None, "user", "z"), (None, 0, "user", "b"), (None, 0, "user", None)]
    turns += [(None, 1, None, "q"), (2, 0, "user", "x" * 1_000_000)]
    turns += [(2, 1, "assistant", "y")] * 2
    turns_df = with_conflicting_columns(
        make_df(spark, TURN_SCHEMA, turns), "segments", "count", "block", "valid"
    )
    null_id_audit, duplicate_turn_audit = collect_sorted_rows(
        audit_conversations(format_conversations(turns_df))
    )
    assert null_id_audit[:4] == (
        None,
        4,
        sha256_hex("user\n\nuser\nb\n\nq\nuser\nz\n"),
        0,
    )
    assert (
        duplicate_turn_audit[1],
        duplicate_turn_audit[4],
        duplicate_turn_audit[-1],
    ) == (3, sha256_hex("yy"), 1)
    assert audit_conversations(format_conversations(turns_df.limit(0))).collect() == []


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark):
    turns_df = spark.range(9).selectExpr(
        "id % 2 conv_id", "id turn", "'user' role", "'hi' text"
    )
    plan = get_physical_plan(audit_conversations(format_conversations(turns_df)))
    assert "Python" not in plan and "Arrow" not in plan
    assert plan.count("hashpartitioning") == 1 and "Join" not in plan


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate(train_closing=True), CHATML_TEMPLATE]
)
def test_audit_turns_matches_audit_conversations(spark, template):
    rng = random.Random(5)
    conv_ids = [*[None] * 100, *range(200)]
    turn_numbers = [None, *range(6), 4095, 4096, 9000]
    roles = [None, "tool", f"a{template.separator}", *["user", "assistant"] * 3]
    texts = [
        None,
        "",
        "é🙂",
        template.opening,
        template.closing,
        f"{template.escape}1",
        "Z",
    ]
    rows = [
        [*map(rng.choice, (conv_ids, turn_numbers, roles, texts))] for _ in range(900)
    ]
    turns_df = make_df(spark, TURN_SCHEMA, rows)
    expected_df = audit_conversations(
        format_conversations(turns_df, template), template
    )
    actual_df = audit_turns(
        with_conflicting_columns(turns_df, "key", "read", "masked"), template
    )
    assert actual_df.dtypes == expected_df.dtypes and collect_sorted_rows(
        actual_df
    ) == collect_sorted_rows(expected_df)
    assert audit_turns(turns_df.limit(0), template).collect() == []


def test_audit_turns_aggregates_text_once_and_only_for_hashing(spark):
    turns_df = spark.range(9).selectExpr(
        "id % 2 conv_id", "id turn", "'user' role", "string(id) text"
    )
    audit_df = audit_turns(turns_df)
    assert "Python" not in get_physical_plan(
        audit_df
    ) and "Arrow" not in get_physical_plan(audit_df)
    post_agg_plan, pre_agg_plan = (
        audit_df._jdf.queryExecution().optimizedPlan().toString().split("collect_list")
    )
    assert "sha2(" in post_agg_plan
    for operation in ("replace(", "split("):
        assert operation in pre_agg_plan and operation not in post_agg_plan


@pytest.mark.parametrize(
    "change", [{"closing": "\n"}, {"escape": "#"}, {"separator": "::"}]
)
def test_rejects_template_that_cannot_round_trip(change):
    with pytest.raises(ValueError):
        ChatTemplate(**change)
