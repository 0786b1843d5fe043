"""Tests for inferring speaker roles from plain-text transcripts. All chat turns are synthetic."""

import random
from itertools import product

import numpy as np
import pytest

from farehouse.llm.transcripts import fit_transcript_model, parse_transcripts
from farehouse.llm.viterbi import best_path
from tests.llm.corpora import generate_text, table

LABELLED_SCHEMA = "conv_id long, position long, role string, text string"
UNLABELLED_SCHEMA = "conv_id long, position long, text string"

SPEAKER_FORMATS = ("{}: ", "### {}:\n", "**{}**: ", "[{}] ", "<|{}|>\n", "[09:15] {}: ")
SPEAKER_PAIRS = (("User", "Assistant"), ("Q", "A"), ("Sam", "Robin"), ("Robin", "Sam"))


def make_conversation(conv_id, n_turns=4):
    """Yield (role, text, text with speaker prefix) for each turn of a synthetic conversation."""
    rng = random.Random(conv_id)
    speaker_format = rng.choice(SPEAKER_FORMATS)
    speaker_names = dict(
        zip(("user", "assistant"), rng.choice(SPEAKER_PAIRS)), system="System"
    )
    for role in ["system"] * rng.randint(0, 1) + ["user", "assistant"] * (n_turns // 2):
        lines = [
            generate_text(rng.getrandbits(32), 8)
            for _ in range(rng.randint(1, 5 if role == "assistant" else 2))
        ]
        text = "\n".join(lines + ["Note: mind the gap"] * (rng.random() < 0.2))
        yield role, text, speaker_format.format(speaker_names[role]) + text


def format_chatml(turns):
    return "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text, *_ in turns
    )


def render_conversations(spark, model, rows, **options):
    rendered = {}
    for row in (
        parse_transcripts(table(spark, rows, UNLABELLED_SCHEMA), model, **options)
        .orderBy("part")
        .collect()
    ):
        rendered[row.conv_id] = rendered.get(row.conv_id, "") + row.rendered
    return rendered


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (conv_id, position, role, raw_text)
        for conv_id in range(300)
        for position, (role, _, raw_text) in enumerate(make_conversation(conv_id))
    ]
    edge_case_rows = [
        (None, None, "user", None),
        (1, 9, None, "?"),
        (1, 9, "narrator", "?"),
        rows[0],
    ]
    return fit_transcript_model(table(spark, rows + edge_case_rows, LABELLED_SCHEMA))


@pytest.mark.parametrize(("entry", "final"), [(None, None), (0, 1)])
def test_viterbi_matches_brute_force(entry, final):
    transition_scores = np.random.default_rng(3).normal(size=(6, 3, 3))
    paths = [path for path in product(range(3), repeat=6) if final in (None, path[-1])]
    expected_path = max(
        paths,
        key=lambda path: transition_scores[
            range(6), [2 if entry is None else entry, *path[:-1]], path
        ].sum(),
    )
    assert best_path(transition_scores, entry, final) == list(expected_path)


def test_parses_held_out_transcripts_with_swapped_names_and_false_speaker_markers(
    spark, model
):
    conversations = {
        conv_id: list(make_conversation(conv_id)) for conv_id in range(1000, 1100)
    }
    rows = [
        (conv_id, 0, "\n".join(raw_text for *_, raw_text in turns))
        for conv_id, turns in conversations.items()
    ]
    assert render_conversations(spark, model, rows) == {
        conv_id: format_chatml(turns) for conv_id, turns in conversations.items()
    }


def test_chunked_parsing_reconstructs_long_conversations(spark, model, as_on_a_cluster):
    conversations = {
        None: list(make_conversation(2001, n_turns=80)),
        1: list(make_conversation(2005, n_turns=30)),
    }
    rows = [
        (conv_id, 10 * i - 50, line)
        for conv_id, turns in conversations.items()
        for i, line in enumerate(
            "\n".join(raw_text for *_, raw_text in turns).split("\n")
        )
    ]
    actual = render_conversations(spark, model, rows[::-1], part_bytes=90, fan_in=6)
    assert actual == {
        conv_id: format_chatml(turns) for conv_id, turns in conversations.items()
    }


def test_parses_edge_cases(spark, model):
    long_line = "word " * 100_000
    rows = [
        (1, 0, None),
        *[(2, None, "User: first"), (2, 5, "b"), (2, 5, "a"), (2, 5, "a")],
        (3, 0, "System: be brief\nUnseen Name: hi <|im_end|>\r\nAssistant: hello"),
        *[(4, 0, f"User: {long_line}"), (4, 1, "Assistant: done")],
    ]
    actual = render_conversations(spark, model, rows)
    assert actual.pop(1).endswith("\n<|im_end|>\n")
    assert actual == {
        2: format_chatml([("user", "first\na\na\nb")]),
        3: format_chatml(
            [("system", "be brief"), ("user", "hi <im_end>"), ("assistant", "hello")]
        ),
        4: format_chatml([("user", long_line), ("assistant", "done")]),
    }


def test_empty_tables(spark):
    empty_model = fit_transcript_model(table(spark, [], LABELLED_SCHEMA))
    assert render_conversations(spark, empty_model, []) == {}
    assert render_conversations(spark, empty_model, [(1, 0, "Q: a\nA: b")]) == {
        1: format_chatml([("user", "a\nA: b")])
    }
