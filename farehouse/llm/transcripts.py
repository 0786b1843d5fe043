"""Parse plain-text chat transcripts into canonical turns with a hidden Markov model.

A line's hidden state is its speaker's role and whether it starts a turn. The observations are its apparent speaker
marker, if any, and its shape features. The turn sequence resolves cases where the marker alone is ambiguous, such as
a name that could refer to either role, or a line like `Note: ...` that only looks like a new speaker.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.columns import aliased_exprs
from farehouse.llm.corpus import alias_unused_columns, valid_utf8_text
from farehouse.llm.skew import attach, running_total
from farehouse.llm.tasks import Columns, map_partitions, map_rows
from farehouse.llm.viterbi import FAN_IN, best_path, boundary_states, combine_steps
from farehouse.sources.scratch import Materializer, materialize, temporary_tables

# State 2r continues a turn of role r, state 2r + 1 starts one, and START_STATE precedes the first line.
ROLES = ("user", "assistant", "system", "tool")
START_STATE = 2 * len(ROLES)
N_STATES = START_STATE + 1

SPEAKER_NAME_PATTERN = r"[^\W\d_][\w.'-]{0,23}(?: [\w.'-]{1,23})?"
MARKER = re.compile(
    r"[ \t]{0,8}(?:[\[(]?\d\d?:\d\d(?::\d\d)?[\])]? )?"
    rf"(?:#{{1,4}} ?(?P<heading>{SPEAKER_NAME_PATTERN})(?::|$)"
    rf"|\*\*(?P<bold>{SPEAKER_NAME_PATTERN})(?::\*\*|\*\*:)"
    rf"|\[(?P<square>{SPEAKER_NAME_PATTERN})\]:?"
    rf"|<\|?(?P<angle>{SPEAKER_NAME_PATTERN})\|?>:?"
    rf"|(?P<colon>{SPEAKER_NAME_PATTERN}):(?!\S)) ?"
)
LINE_BREAK = re.compile(r"\r?\n")

# Each feature's values are hashed into N_SYMBOLS buckets to bound the model size.
N_FEATURES, N_SYMBOLS = 5, 4096
SMOOTHING = 0.1

# Per-feature interpolation weight of the distribution pooled over all states. Stops shape features outweighing markers.
POOLED_SHARES = (0.001, 0.001, 0.5, 0.5, 0.5)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
CONTROL_TOKENS = re.compile(r"<\|(im_start|im_end)\|>")

# Conversations larger than this are parsed in parts of roughly this size.
PART_BYTES = 128 * 1024


@dataclass(frozen=True)
class TranscriptModel:
    """HMM log probabilities, indexed as `transitions[state, next_state]` and `emissions[feature, symbol, state]`."""

    transitions: np.ndarray
    emissions: np.ndarray

    def steps(self, lines: Sequence[str]) -> Iterator[np.ndarray]:
        observations = np.array([line_symbols(line) for line in lines])
        likelihoods = sum(
            table[symbols] for table, symbols in zip(self.emissions, observations.T)
        )
        return (self.transitions + likelihood for likelihood in likelihoods)


def line_symbols(line: str) -> list[int]:
    """Encode a line's marker style, speaker, body length, and first and last character. Symbol 0 means no speaker."""
    marker = MARKER.match(line)
    body = line[marker.end() :] if marker else line
    first, last = (
        unicodedata.category(char) if char.isalnum() else char
        for char in (body[:1], body[-1:])
    )
    style, speaker = (
        (marker.lastgroup, _hash_symbol(marker[marker.lastgroup].lower()))
        if marker
        else ("", 0)
    )
    return [
        _hash_symbol(style),
        speaker,
        len(body).bit_length() + 1,
        _hash_symbol(first),
        _hash_symbol(last),
    ]


def fit_transcript_model(
    labelled_turns: DataFrame, part_bytes: int = PART_BYTES
) -> TranscriptModel:
    """Fit the HMM from counts over all labelled turns: `conv_id`, `position`, `role` and the raw transcript `text`.

    Turns whose role is null or not in `ROLES` are skipped. Unseen roles other than `user` are never predicted, so
    a model fitted on empty input parses every transcript as a single user turn. When a conversation is split into
    parts, transitions across part boundaries are not counted.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        # Count transitions by treating the previous line's state as an extra feature.
        counts = np.zeros((N_FEATURES + 1, N_SYMBOLS, N_STATES), np.int64)
        for batch in batches:
            for part, turns in zip(
                batch["part"].to_pylist(), batch["chunks"].to_pylist()
            ):
                states, symbols = zip(*_labelled_lines(turns))
                np.add.at(
                    counts,
                    (
                        np.arange(N_FEATURES),
                        np.array(symbols),
                        np.array(states)[:, None],
                    ),
                    1,
                )
                state_path = np.array(states if part else [START_STATE, *states])
                np.add.at(counts[-1], (state_path[:-1], state_path[1:]), 1)
        yield np.flatnonzero(counts), counts[counts > 0]

    turns = _select_chunks(labelled_turns, "role").where(
        F.col("role").cast("string").isin(*ROLES)
    )
    with temporary_tables(labelled_turns.sparkSession, "transcript-counts") as store:
        single_part, multi_part = _split_conversations(turns, part_bytes, store)
        totals = (
            map_partitions(
                single_part.union(multi_part), count_features, "cell long, count long"
            )
            .groupBy("cell")
            .sum("count")
            .toArrow()
        )
    counts = np.zeros((N_FEATURES + 1, N_SYMBOLS, N_STATES))
    counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    return TranscriptModel(
        _transition_log_probs(counts[-1, :N_STATES]), _emission_log_probs(counts[:-1])
    )


def parse_transcripts(
    transcripts: DataFrame,
    model: TranscriptModel,
    part_bytes: int = PART_BYTES,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Parse rows of `conv_id`, `position` and `text`, each containing one or more complete lines of a conversation.

    Returns `conv_id`, `part`, `turns` (`role`, `text`, `continued`) and the `rendered` ChatML. Speaker markers are
    stripped, and ChatML control tokens in the text are escaped by removing their pipes. Most conversations have
    only part 0. For longer ones, concatenating the parts gives the full rendering, `continued` flags a turn that
    started in an earlier part, and the roles match those of a single-pass parse.

    The parse does not depend on how lines are divided into rows. Null positions sort first and ties are broken by
    text. Duplicate rows produce duplicate lines, a null text is an empty line, and rows with a null id form one
    conversation.

    Texts are never truncated, other columns are ignored, and empty input returns an empty result.
    """
    spark = transcripts.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)

    def compute_part_step(
        conv_id: int, part: int, chunks: list[dict]
    ) -> Iterator[tuple]:
        yield conv_id, part, combine_steps(
            broadcast_model.value.steps(_split_lines(chunks))
        )

    def parse_part(
        conv_id: int,
        part: int,
        chunks: list[dict],
        entry: int | None,
        final: int | None,
    ) -> Iterator[tuple]:
        lines = _split_lines(chunks)
        turns = _build_turns(
            lines, best_path(broadcast_model.value.steps(lines), entry, final)
        )
        yield conv_id, part, turns, render_chatml(
            turns, opens=entry is None, closes=final is None
        )

    single_part, multi_part = _split_conversations(
        _select_chunks(transcripts),
        part_bytes,
        partial(materialize, purpose="long-transcripts"),
    )
    with temporary_tables(spark, "transcript-steps") as store:
        steps = map_rows(
            multi_part,
            compute_part_step,
            "sequence long, part long, step array<double>",
        )
        boundaries = materialize(
            boundary_states(steps, store, fan_in), "transcript-borders"
        )
    with_boundaries = attach(
        single_part.union(multi_part),
        boundaries.withColumnRenamed("sequence", "conv_id"),
        ["conv_id", "part"],
    )
    turn_schema = "struct<role: string, text: string, continued: boolean>"
    return map_rows(
        with_boundaries,
        parse_part,
        f"conv_id long, part long, turns array<{turn_schema}>, rendered string",
    )


def render_chatml(
    turns: Sequence[tuple[str, str | None, bool]],
    opens: bool = True,
    closes: bool = True,
) -> str:
    """Render a part's turns as ChatML. `opens` and `closes` mark the first and last part of a conversation."""
    rendered = "".join(
        ("" if continued else f"{TURN_END}\n{TURN_START}{role}")
        + ("" if text is None else f"\n{text}")
        for role, text, continued in turns
    )
    return rendered.removeprefix(f"{TURN_END}\n" if opens else "") + (
        f"{TURN_END}\n" if closes else ""
    )


def _hash_symbol(value: str) -> int:
    return 1 + crc32(value.encode()) % (N_SYMBOLS - 1)


def _select_chunks(df: DataFrame, *extra_cols: str) -> DataFrame:
    numeric_cols = aliased_exprs(conv_id="bigint(conv_id)", position="bigint(position)")
    return alias_unused_columns(df, "conv_id", "position", "text", *extra_cols).select(
        *numeric_cols, valid_utf8_text().alias("text"), *extra_cols
    )


def _split_conversations(
    chunks: DataFrame, part_bytes: int, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the single-part and multi-part conversations, each as `conv_id`, `part` and its sorted `chunks`."""
    size_expr = "octet_length(text) + 1"
    sizes = chunks.groupBy("conv_id").agg(*aliased_exprs(n_bytes=f"sum({size_expr})"))
    oversized = store(sizes.where(F.col("n_bytes") > part_bytes))
    join_oversized = partial(
        attach,
        chunks,
        oversized,
        ["conv_id"],
        weight="n_bytes",
        spread=["position", "text"],
    )
    single_part = join_oversized("left_anti").withColumn("before", F.lit(0))
    multi_part = running_total(
        join_oversized("left_semi"), ["conv_id"], ["position", "text"], size_expr, store
    )
    sorted_chunks = F.sort_array(F.collect_list(F.struct(*chunks.columns[1:]))).alias(
        "chunks"
    )
    part = aliased_exprs(part=f"before div {part_bytes:d}")
    return single_part.groupBy("conv_id", *part).agg(sorted_chunks), multi_part.groupBy(
        "conv_id", *part
    ).agg(sorted_chunks)


def _split_lines(chunks: list[dict]) -> list[str]:
    return [line for chunk in chunks for line in LINE_BREAK.split(chunk["text"])]


def _labelled_lines(turns: list[dict]) -> Iterator[tuple[int, list[int]]]:
    for turn in turns:
        for line_index, line in enumerate(_split_lines([turn])):
            yield 2 * ROLES.index(turn["role"]) + (line_index == 0), line_symbols(line)


def _build_turns(
    lines: list[str], states: list[int]
) -> list[tuple[str, str | None, bool]]:
    """Group lines into turns. A marker-only opening line adds no text, so a turn with no other lines has text None."""
    turns = []
    for line, state in zip(lines, states):
        role, starts_turn = divmod(state, 2)
        if starts_turn or not turns:
            turns.append((ROLES[role], [], not starts_turn))
        marker = MARKER.match(line) if starts_turn else None
        if not marker or marker.end() < len(line):
            turns[-1][1].append(
                CONTROL_TOKENS.sub(r"<\1>", line[marker.end() if marker else 0 :])
            )
    return [
        (role, "\n".join(body) if body else None, continued)
        for role, body, continued in turns
    ]


def _transition_log_probs(counts: np.ndarray) -> np.ndarray:
    """Compute smoothed transition log probabilities.

    Any known role can start a turn, but only the same role can continue it.
    """
    role, starts_turn = np.divmod(np.arange(N_STATES), 2)
    is_known_role = (np.bincount(role, counts.sum(axis=0)) > 0)[role] | (role == 0)
    smoothed = (counts + SMOOTHING) * (
        is_known_role & ((starts_turn == 1) | (role[:, None] == role))
    )
    with np.errstate(divide="ignore"):
        return np.log(smoothed / smoothed.sum(axis=1, keepdims=True))


def _emission_log_probs(counts: np.ndarray) -> np.ndarray:
    """Compute smoothed emission log probabilities.

    Unseen symbols do not affect the score. Neither does symbol 0, as the style feature already encodes a missing marker.
    """
    counts[:, 0] = 0
    pooled = counts.sum(axis=2, keepdims=True)
    pooled /= np.maximum(pooled.sum(axis=1, keepdims=True), 1)
    per_state = (counts + SMOOTHING * pooled) / (
        counts.sum(axis=1, keepdims=True) + SMOOTHING
    )
    interpolated = per_state + np.reshape(POOLED_SHARES, (-1, 1, 1)) * (
        pooled - per_state
    )
    return np.log(np.where(pooled > 0, interpolated, 1))
