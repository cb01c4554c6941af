"""Parse plain-text chat transcripts into canonical turns with a line-level hidden Markov model.

A line's hidden state is the speaker's role and whether the line starts a turn. Speaker markers
are probabilistic features rather than hard delimiters: a quoted `User:` in a code block does not
start a turn, and a turn with no marker, or with a personal name, gets its role from context.
"""

import re
from collections import Counter
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizhours.llm.arrays import lengths_to_offsets
from bizhours.llm.frames import add_columns, map_batches, slice_batches, valid_utf8_text

# Common speaker labels for each role.
ROLE_LABELS = {
    "system": ("system", "developer", "context"),
    "user": ("user", "human", "customer", "question", "q", "instruction", "prompt"),
    "assistant": (
        "assistant",
        "ai",
        "bot",
        "agent",
        "model",
        "answer",
        "a",
        "response",
    ),
    "tool": ("tool", "function", "observation"),
}
ROLES = tuple(ROLE_LABELS)

_NAME = r"([^\W\d]\w{0,19}(?: \w{1,20})?)"
_ROLE_BY_LABEL = {
    label: role for role, labels in enumerate(ROLE_LABELS.values()) for label in labels
}
# Start-of-turn and end-of-turn tokens used by common chat templates.
_TURN_TOKENS = {"<|im_start|>": "<|im_end|>", "<start_of_turn>": "<end_of_turn>"}
_MARKER_STYLES = (
    *(
        r"{}:",
        r"\*\*{}(?::\*\*|\*\*:)",
        r"#+ {}(?::|$)",
        r"\[{}\]:?",
        r"<\|{}\|>",
        r"<{}>",
    ),
    *(re.escape(start_token) + "{}$" for start_token in _TURN_TOKENS),
)
_SPACED_MARKER = rf"(?:{'|'.join(style.replace('{}', _NAME) for style in _MARKER_STYLES)})(?:[ \t]|$)"
_UNSPACED_MARKER = rf"((?i:{'|'.join(_ROLE_BY_LABEL)})):"
_MARKER = re.compile(rf"(?:\[[\d:. /-]+\] )?(?:{_SPACED_MARKER}|{_UNSPACED_MARKER})")
_FENCE = re.compile(r"```([\w+#.-]*)\s*$")
_FIRST_NAME, _SECOND_NAME, _OTHER_NAME, _STRAY, _UNMARKED, _BLANK, _CODE = range(4, 11)
# Feature cardinalities: line type crossed with previous-line context, length bucket, last character.
_OFFSETS = lengths_to_offsets([11 * 3, 5, 3])
_STATES = 2 * len(ROLES)
_OPENS = slice(0, _STATES, 2)
_CONTINUES = slice(1, _STATES, 2)


@dataclass(frozen=True)
class TranscriptModel:
    """HMM transition (`moves`) and emission counts. The last row of `moves` is the start state."""

    moves: np.ndarray
    emissions: np.ndarray

    @classmethod
    def prior(cls) -> "TranscriptModel":
        """Return a weak untrained prior that assumes labels are accurate and speakers alternate."""
        moves = np.zeros((_STATES + 1, _STATES))
        emissions = np.full((_STATES, _OFFSETS[-1]), 0.001)
        moves[:, _OPENS] = 0.1
        emissions[:, _OFFSETS[1] :] = 1
        emissions[_CONTINUES, 3 * _OTHER_NAME : _OFFSETS[1]] = 1
        for role in range(len(ROLES)):
            next_role = ROLES.index(
                "assistant" if ROLES[role] in ("user", "tool") else "user"
            )
            moves[2 * role : 2 * role + 2, [2 * role + 1, 2 * next_role]] = 2
            emissions[2 * role, 3 * role : 3 * role + 3] = 2
        for role, name_type in (("user", _FIRST_NAME), ("assistant", _SECOND_NAME)):
            emissions[2 * ROLES.index(role), 3 * name_type : 3 * name_type + 3] = 1
        moves[-1, 2 * ROLES.index("user")] = 2
        return cls(moves, emissions)

    @classmethod
    def train(cls, transcripts: DataFrame) -> "TranscriptModel":
        """Train a model by adding the counts from rows of `text` and `openings` to the prior.

        `openings` lists the zero-based start `line` and the `role` of each turn. A row is skipped
        if it has no turn at line 0, an out-of-range line number, or a role outside `ROLES`.
        """
        labelled = transcripts.select(valid_utf8_text(), "openings")
        events = map_batches(labelled, _count_events, "cell long, n double")
        prior = cls.prior()
        counts = np.append(prior.moves, prior.emissions)
        for index, n in events.groupBy("cell").sum("n").collect():
            counts[index] += n
        moves, emissions = np.split(counts, [prior.moves.size])
        return cls(
            moves.reshape(prior.moves.shape), emissions.reshape(prior.emissions.shape)
        )

    def parse(self, transcripts: DataFrame) -> DataFrame:
        """Add a `turns` array of `role` and `content` by Viterbi decoding the lines of `text`.

        Content is the turn's lines with markers, transcript-level indentation and surrounding empty
        lines removed; all other text is preserved. An unclosed code fence does not suppress
        markers. Null and blank texts have no turns. Rows, including duplicates, are processed
        independently without a shuffle.
        """
        with np.errstate(divide="ignore"):
            log_transitions = np.log(self.moves / self.moves.sum(axis=1, keepdims=True))
        totals = np.add.reduceat(self.emissions, _OFFSETS[:-1], axis=1)
        log_emissions = np.log(
            self.emissions / np.repeat(totals, np.diff(_OFFSETS), axis=1)
        )
        parse_text = partial(_parse_turns, log_transitions, log_emissions)

        def parse_texts(texts: pa.Array):
            return [list(map(parse_text, texts.to_pylist()))]

        turns_schema = "turns array<struct<role: string, content: string>>"
        return add_columns(
            transcripts, [valid_utf8_text()], turns_schema, lambda: parse_texts
        )


def render_chatml(turns: Column | str) -> Column:
    """Render turns as ChatML, escaping `<|` in their content to prevent special-token injection."""

    def render_turn(turn: Column) -> Column:
        content = F.replace(turn["content"], F.lit("<|"), F.lit("< |"))
        parts = (
            F.lit("<|im_start|>"),
            turn["role"],
            F.lit("\n"),
            content,
            F.lit("<|im_end|>\n"),
        )
        return F.concat_ws("", *parts)

    return F.array_join(F.transform(turns, render_turn), "")


def viterbi(moves: np.ndarray, log_likelihoods: np.ndarray) -> list[int]:
    """Return the most likely state sequence.

    `moves` holds the transition log probabilities, with the start state in the last row.
    `log_likelihoods` holds the emission log probability for each step and state.
    """
    scores = moves[-1] + log_likelihoods[0]
    backpointers = []
    for emission_scores in log_likelihoods[1:]:
        candidates = scores[:, None] + moves[:-1]
        backpointers.append(candidates.argmax(axis=0))
        scores = candidates.max(axis=0) + emission_scores
    path = [int(scores.argmax())]
    for backpointer in reversed(backpointers):
        path.append(int(backpointer[path[-1]]))
    return path[::-1]


def _split_lines(text: str) -> list[str]:
    """Split into lines, stripping the indent and end-of-turn token implied by a first-line marker."""
    lines = re.split(r"\r?\n", text)
    first_line = lines[0].lstrip(" \t")
    if not _MARKER.match(first_line):
        return lines
    indent = lines[0].removesuffix(first_line)
    end_token = next(
        (end for start, end in _TURN_TOKENS.items() if first_line.startswith(start)), ""
    )
    return [line.removeprefix(indent).removesuffix(end_token) for line in lines]


def _in_code_blocks(lines: list[str]) -> list[bool]:
    """Flag lines inside closed code blocks. A fence with a language tag can only open a block."""
    code_mask = [False] * len(lines)
    block_start = None
    for index, line in enumerate(lines):
        fence = line.count("```") % 2 and _FENCE.search(line)
        if fence and (block_start is None or fence[1]):
            block_start = index
        elif fence:
            code_mask[block_start + 1 : index + 1] = [True] * (index - block_start)
            block_start = None
    return code_mask


def _extract_features(text: str) -> tuple[list[str], list[str], np.ndarray]:
    """Return the lines, the lines with markers stripped, and each line's feature indices."""
    lines = _split_lines(text)
    code_mask = _in_code_blocks(lines)
    markers = [
        None if is_code else _MARKER.match(line)
        for line, is_code in zip(lines, code_mask)
    ]
    marker_types = _classify_markers([marker for marker in markers if marker])

    features, prev_context = [], 0
    for line, marker, is_code in zip(lines, markers, code_mask):
        if marker:
            line_type = marker_types[marker.lastindex, marker[marker.lastindex].lower()]
        else:
            line_type = _CODE if is_code else _UNMARKED if line.strip() else _BLANK
        ending = 1 if line.endswith("?") else 2 if line.endswith(":") else 0
        features.append(
            (3 * line_type + prev_context, min(len(line).bit_length() // 2, 4), ending)
        )
        prev_context = 1 if line_type == _BLANK else 2
    stripped_lines = [
        line[marker.end() :] if marker else line for line, marker in zip(lines, markers)
    ]
    return lines, stripped_lines, np.array(features) + _OFFSETS[:-1]


def _classify_markers(markers: list[re.Match]) -> dict[tuple[int, str], int]:
    """Classify each (style, label) in a transcript as a role, a personal name or a spurious match."""
    keys = [(marker.lastindex, marker[marker.lastindex].lower()) for marker in markers]
    style_counts = Counter(style for style, label in keys if label in _ROLE_BY_LABEL)
    style_counts = style_counts or Counter(style for style, _ in keys)
    dominant_style = max(style_counts, key=style_counts.get, default=None)
    labelled_roles = {
        _ROLE_BY_LABEL.get(label) for style, label in keys if style == dominant_style
    }
    unassigned = [
        name_type
        for name_type, role in ((_FIRST_NAME, "user"), (_SECOND_NAME, "assistant"))
        if ROLES.index(role) not in labelled_roles
    ]
    marker_types = {}
    for style, label in dict.fromkeys(keys):
        if style != dominant_style:
            marker_types[style, label] = _STRAY
        elif label in _ROLE_BY_LABEL:
            marker_types[style, label] = _ROLE_BY_LABEL[label]
        else:
            marker_types[style, label] = (
                unassigned.pop(0) if unassigned else _OTHER_NAME
            )
    return marker_types


def _parse_turns(moves: np.ndarray, emissions: np.ndarray, text: str) -> list[dict]:
    text = text.removeprefix("\N{BYTE ORDER MARK}")
    if not text.strip():
        return []
    lines, stripped_lines, features = _extract_features(re.sub(r"\A\s*\n", "", text))
    turns = []
    states = viterbi(moves, emissions.T[features].sum(axis=1))
    for line, stripped_line, state in zip(lines, stripped_lines, states):
        if state % 2:
            turns[-1][1].append(line)
        else:
            turns.append((ROLES[state // 2], [stripped_line]))
    return [
        {"role": role, "content": "\n".join(turn_lines).strip("\n")}
        for role, turn_lines in turns
    ]


def _count_events(batches):
    moves = np.zeros((_STATES + 1, _STATES))
    emissions = np.zeros((_STATES, _OFFSETS[-1]))
    for batch in slice_batches(batches):
        for row in batch.to_pylist():
            features = _extract_features(row["text"])[2]
            roles = {
                turn["line"]: turn["role"] for turn in row["openings"] or () if turn
            }
            line_indices = range(len(features))
            if 0 not in roles or not all(
                n in line_indices and role in ROLES for n, role in roles.items()
            ):
                continue
            states = [_STATES]
            for index in line_indices:
                states.append(
                    2 * ROLES.index(roles[index]) if index in roles else states[-1] | 1
                )
            np.add.at(moves, (states[:-1], states[1:]), 1)
            np.add.at(emissions, (np.array(states[1:])[:, None], features), 1)
    counts = np.append(moves, emissions)
    yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})
