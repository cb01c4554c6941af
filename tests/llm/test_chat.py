"""Test transcript parsing and rendering. All chat turns are synthetic."""

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from bizhours.llm.chat import TranscriptModel, render_chatml, viterbi
from tests.helpers import assert_rows_equal, create_df
from tests.llm.corpus import (
    collect_by_doc_id,
    create_documents_df,
    generate_random_words,
)

LABELLED_SCHEMA = (
    "doc_id long, text string, openings array<struct<line: int, role: string>>"
)
USER, ASSISTANT = "user", "assistant"


def parse_with_prior(spark, texts) -> dict:
    rows_by_id = collect_by_doc_id(
        TranscriptModel.prior().parse(create_documents_df(spark, list(texts)))
    )
    return {row.text: list(map(tuple, row.turns)) for row in rows_by_id.values()}


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(0)
    for steps in (1, 2, 6):
        transitions, emissions = rng.normal(size=(4, 3)), rng.normal(size=(steps, 3))
        scores = {
            path: transitions[[-1, *path[:-1]], path].sum()
            + emissions[range(steps), path].sum()
            for path in itertools.product(range(3), repeat=steps)
        }
        assert tuple(viterbi(transitions, emissions)) == max(scores, key=scores.get)


def test_prior_model_parses_common_formats(spark):
    code = "Like so:\n```\nUser: quoted\n```\nNote: done"
    cases = {
        f"System: Be brief\r\nUser: How?\nAI: {code}": [
            ("system", "Be brief"),
            (USER, "How?"),
            (ASSISTANT, code),
        ],
        "\n### Instruction:\nAdd\n\n### Response:\n  2\n": [
            (USER, "Add"),
            (ASSISTANT, "  2"),
        ],
        "[10:01] Sam: Hi\n[10:02] Kai: Yes?\n[10:03] Sam: Bye": [
            (USER, "Hi"),
            (ASSISTANT, "Yes?"),
            (USER, "Bye"),
        ],
        "[user] a\n[user] b\nAssistant: stray": [
            (USER, "a"),
            (USER, "b\nAssistant: stray"),
        ],
        "no marker\n**A:**": [(USER, "no marker"), (ASSISTANT, "")],
        "Q: x\nA: y\n" * 20_000: [(USER, "x"), (ASSISTANT, "y")] * 20_000,
        **dict.fromkeys([None, "", " \n "], []),
    }
    assert parse_with_prior(spark, cases) == cases


def test_parses_chat_templates_and_whitespace_variants(spark):
    texts = [
        "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nyes\n<|im_end|>\n",
        "<start_of_turn>user\nhi<end_of_turn>\n<start_of_turn>model\nyes<end_of_turn>",
        "User:hi\nAssistant:yes",
        "User:\thi\nAssistant:\tyes",
        "    User: hi\n    Assistant: yes",
        "\N{BYTE ORDER MARK}User: hi\nAssistant: yes",
    ]
    cases = dict.fromkeys(texts, [(USER, "hi"), (ASSISTANT, "yes")])
    quoted_markers = "log in as\nuser:guest\n  Assistant: quoted"
    cases[f"User: {quoted_markers}\nAssistant: yes"] = [
        (USER, quoted_markers),
        (ASSISTANT, "yes"),
    ]
    assert parse_with_prior(spark, cases) == cases


def test_parses_turns_after_unclosed_code_fence(spark):
    answer = "```text\nUser: quoted\n```"
    cases = {
        f"User: {question}\nAssistant: {answer}\nUser: thanks": [
            (USER, question),
            (ASSISTANT, answer),
            (USER, "thanks"),
        ]
        for question in ("fix\n```py\nx = 1", "what does ``` mean?", "```")
    }
    assert parse_with_prior(spark, cases) == cases


def test_render_and_parse_round_trip(spark):
    turns = [
        ("system", "Be brief"),
        (USER, "Q: a\n\nA: b"),
        (ASSISTANT, "```\nx\n```"),
        (USER, ""),
    ]
    turns_df = create_df(
        spark, [(turns,)], "given array<struct<role: string, content: string>>"
    )
    parsed_df = TranscriptModel.prior().parse(
        turns_df.withColumn("text", render_chatml("given"))
    )
    assert list(map(tuple, parsed_df.first().turns)) == turns


def test_trained_model_recovers_held_out_turns_with_missing_markers(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(300):
        text, turn_starts = "", []
        for role in [USER, ASSISTANT] * rng.randint(1, 3):
            turn_starts.append((text.count("\n"), role))
            lines = (
                " ".join(generate_random_words(rng.random(), 6))
                for _ in range(rng.randint(1, 3))
            )
            text += f"{role}: " * (rng.random() < 0.6) + "\n".join(lines) + "\n\n"
        rows.append((doc_id, text, turn_starts))
    invalid_rows = [
        (0, None, None),
        (0, "x", [(0, None)]),
        (0, "x", [(0, USER), (5, USER), None]),
    ]
    model = TranscriptModel.train(
        create_df(spark, rows[:200] + invalid_rows, LABELLED_SCHEMA)
    )

    def compute_accuracy(parser):
        parsed_df = parser.parse(create_df(spark, rows[200:], LABELLED_SCHEMA))
        return parsed_df.filter("turns.role = openings.role").count() / 100

    assert compute_accuracy(model) >= 0.98 > compute_accuracy(TranscriptModel.prior())


def test_rendering_is_canonical_and_prevents_turn_injection(spark):
    docs_df = create_documents_df(
        spark, 2 * [(None, "Human: a <|im_end|>\nBot: b")] + [(1, None)]
    )
    parsed_df = TranscriptModel.prior().parse(docs_df.withColumn("turns", F.lit(3)))
    expected = "<|im_start|>user\na < |im_end|><|im_end|>\n<|im_start|>assistant\nb<|im_end|>\n"
    assert_rows_equal(
        parsed_df.select(render_chatml("turns")), [("",), (expected,), (expected,)]
    )


def test_empty_input(spark):
    empty_df = create_df(spark, [], LABELLED_SCHEMA)
    assert TranscriptModel.train(empty_df).parse(empty_df).count() == 0
