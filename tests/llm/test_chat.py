"""All conversations in these tests are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from lastro.llm.chat import (
    PART_SCHEMA,
    format_conversations,
    extract_loss_text,
    parse_turns,
    compute_export_digests,
    compute_round_trip_digests,
    with_text_parts,
)
from lastro.llm.tables import SCHEMAS, read_table
from tests.llm.corpus import stored

TYPED_TURNS_SCHEMA = (
    f"conv_id bigint, turn bigint, role string, parts array<{PART_SCHEMA}>"
)


def part(kind, text=None, uri=None, width=None, height=None, seconds=None, pages=None):
    return kind, text, uri, width, height, seconds, pages


def plain(spark, rows):
    return with_text_parts(spark.createDataFrame(rows, SCHEMAS["conversations"]))


def test_parts_become_ordered_placeholders_with_references_and_token_counts(spark):
    question = [
        part("text", "Look"),
        part("image", uri="a.png", width=1024, height=513),
        part("audio", uri="b.wav", seconds=2.01),
    ]
    answer = [
        part("text", "Sí🙂"),
        part("text", "<|image|>"),
        part("document", uri="c.pdf", pages=3),
    ]
    (row,) = format_conversations(
        spark.createDataFrame(
            [(1, 9, "assistant", answer), (1, 4, "user", question)], TYPED_TURNS_SCHEMA
        )
    ).collect()
    assert row.formatted == (
        "<|turn|>user<|says|>Look<|image|><|audio|><|end|><|turn|>assistant<|says|>Sí🙂\n<\\|image|><|document|><|end|>"
    )
    assert row.attachments == [
        (24, 0, "image", "a.png", 1024),
        (33, 0, "audio", "b.wav", 51),
        (88, 1, "document", "c.pdf", 2400),
    ]
    assert row.loss_spans == [(74, 3), (78, 10)]
    assert (row.n_turns, row.expanded_tokens) == (2, 6 + 1 + 1024 + 51 + 2 + 3 + 2400)


def test_missing_and_unknown_parts(spark):
    malformed_parts = [
        None,
        part(None, "a"),
        part("video", uri="v"),
        part("IMAGE", width=-1),
        part("audio", seconds=float("nan")),
    ]
    rows = [
        (None, None, None, None),
        (None, 1, "user", []),
        (None, 0, "user", malformed_parts),
    ]
    (row,) = format_conversations(
        spark.createDataFrame(rows, TYPED_TURNS_SCHEMA).selectExpr(
            "*", "1 AS place", "2 AS segment"
        )
    ).collect()
    assert row.formatted == (
        "<|turn|>user<|says|>\na<|document|><|image|><|audio|><|end|><|turn|>user<|says|><|end|><|turn|><|says|><|end|>"
    )
    assert [(attachment.uri, attachment.tokens) for attachment in row.attachments] == [
        ("v", 800),
        (None, 256),
        (None, 25),
    ]


def test_arbitrary_roles_and_text_round_trip_without_control_token_injection(spark):
    rng = random.Random(0)
    fragments = [
        "<|end|>",
        "<|turn|>",
        "<|says|>",
        "</s>",
        "<s>",
        "[INST]",
        "[/INST]",
        "<",
        "[",
        "|",
        "\\",
        "s>",
        "$1",
        "\n",
        "🙂",
        "\ufeff",
        "\0",
    ]
    turns = [
        (
            rng.choice(["assistant", rng.choice(fragments)]),
            "".join(rng.choices(fragments, k=rng.randrange(7))),
        )
        for _ in range(1_500)
    ]
    turns += [("assistant", "<" + "\\" * 200_000 + "|")] * 3
    formatted_df = format_conversations(
        plain(spark, [(i // 3, i, *turn) for i, turn in enumerate(turns)])
    )
    text = F.col("formatted")
    rows = sorted(
        formatted_df.select(
            "conv_id",
            text,
            parse_turns(text),
            extract_loss_text(text, F.col("loss_spans")),
        ).collect()
    )
    assert [tuple(turn) for row in rows for turn in row[2]] == turns
    assert "".join(row[3] for row in rows) == "".join(
        content for role, content in turns if role == "assistant"
    )
    assert all(
        row.formatted.count("<|") == 9
        and "</s>" not in row.formatted
        and "[INST]" not in row.formatted
        for row in rows
    )


def test_tie_breaking_duplicate_turns_and_segmentation(spark):
    messages_df = plain(
        spark,
        [
            (1, 0, "user", "b"),
            (1, 0, "user", "a"),
            (1, 0, "user", "a"),
            (1, 2, "user", None),
        ],
    )
    (unsegmented,) = (
        format_conversations(messages_df)
        .select("formatted", parse_turns(F.col("formatted"))["text"])
        .collect()
    )
    assert unsegmented[1] == ["a", "a", "b", ""]
    segments = sorted(format_conversations(messages_df, turns_per_row=2).collect())
    assert [row.n_turns for row in segments] == [3, 1] and "".join(
        row.formatted for row in segments
    ) == unsegmented.formatted
    assert format_conversations(plain(spark, [])).collect() == []


def test_conversations_round_trip_with_one_shuffle_and_no_python_udfs(
    spark, medium_dir
):
    report_df = compute_export_digests(
        format_conversations(
            with_text_parts(read_table(spark, medium_dir, "conversations"))
        )
    )
    plan = report_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    transcripts = defaultdict(str)
    loss_texts = defaultdict(str)
    for row in sorted(stored(medium_dir, "conversations"), key=lambda row: row["turn"]):
        transcripts[row["conv_id"]] += f"{row['role']}\n{row['text']}\n"
        loss_texts[row["conv_id"]] += row["text"] * (row["role"] == "assistant")
    assert {
        row.conv_id: (row.loss_chars, row.turns_sha256, row.loss_sha256)
        for row in report_df.collect()
    } == {
        conv_id: (
            len(loss_texts[conv_id]),
            *(
                hashlib.sha256(texts[conv_id].encode()).hexdigest()
                for texts in (transcripts, loss_texts)
            ),
        )
        for conv_id in transcripts
    }


def test_segmenting_long_conversations_preserves_digests(spark):
    turns = [None, -3, 0, 1, 1, 2, 5, 11, 40]
    rows = [
        (conv_id, turn, "assistant", f"<s>{turn}é")
        for conv_id in (None, 1)
        for turn in turns
    ] + [(2, 0, "user", None)]
    messages_df = plain(spark, rows).selectExpr("*", "0 AS key", "0 AS count")
    expected = compute_export_digests(format_conversations(messages_df)).collect()
    assert sorted(
        compute_round_trip_digests(messages_df, turns_per_row=2).collect(), key=str
    ) == sorted(expected, key=str)
    assert compute_round_trip_digests(plain(spark, [])).collect() == []


def test_round_trip_handles_skewed_conversation(spark):
    messages_df = spark.range(90_000).selectExpr(
        "IF(id % 3 = 0, -1, id DIV 9) AS conv_id",
        "id AS turn",
        "'assistant' AS role",
        "repeat('é', 50) || id AS text",
    )
    report = {
        row.conv_id: row
        for row in compute_round_trip_digests(with_text_parts(messages_df)).collect()
    }
    loss_text = "".join("é" * 50 + str(turn) for turn in range(0, 90_000, 3))
    assert (report[-1].n_turns, report[-1].loss_sha256) == (
        30_000,
        hashlib.sha256(loss_text.encode()).hexdigest(),
    )
    assert len(report) == 10_001
