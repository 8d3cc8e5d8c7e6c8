"""Detect and redact credentials using a single deterministic finite automaton (DFA) for all rules.

The DFA scans the text once in reverse and marks the start position of every rule match, so the scan
cost is independent of the number of rules. Only matched bytes are rescanned forwards to find the
end position.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct

from farelake.llm.automaton import Automaton, compile_patterns
from farelake.llm.batches import measure_texts, texts_to_buffer
from farelake.llm.columns import add_result_columns

REDACTED = "[REDACTED]"


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that matches the ``value`` regex immediately after the ``context`` regex.

    Matches for a rule are leftmost-longest and non-overlapping. A match whose value is shorter than
    ``min_length`` bytes is discarded but still consumes its input.
    """

    kind: str
    value: str
    context: str = ""
    min_length: int = 1


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        context=r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The published formats of widely used keys and tokens.
FORMAT_RULES = (
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]+", min_length=40),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", min_length=20),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]+", min_length=24),
    SecretRule("google", r"AIza[\w-]+", min_length=39),
    SecretRule("jwt", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", min_length=30),
    SecretRule(
        "bearer", r"[\w.+/=-]+", context=r"(?i:authorization: *bearer) +", min_length=16
    ),
    SecretRule("url_login", r"[\w.%-]+:[\w.%!$&*+=~-]+@", context=r"://"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([\w+/=\s]*-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
)

RULES = GENERIC_RULES + FORMAT_RULES


def find_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = RULES, text_column: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column with each match's ``kind``, ``start``, ``value_start`` and ``end``.

    Offsets are zero-based code point positions with exclusive ends. Matches are sorted by start,
    then by rule order, and matches from different rules may overlap. Null or empty text has no
    matches, and long text is not truncated. Rows are scanned independently without a shuffle, so
    duplicate rows get identical results and empty input gives empty output. An existing ``secrets``
    column is overwritten.
    """
    result_schema = (
        "secrets array<struct<kind: string, start: long, value_start: long, end: long>>"
    )
    return add_result_columns(
        documents,
        measure_texts(col(text_column), result_schema, _build_scanner(rules).spans),
    )


def redact_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = RULES, text_column: str = "text"
) -> DataFrame:
    """Replace each secret value with ``REDACTED``, preserving all rows and columns.

    Overlapping values are merged into one placeholder. Nulls and text without secrets are unchanged.
    """
    redacted = measure_texts(
        col(text_column), "redacted binary", _build_scanner(rules).redactions
    )
    text = coalesce(col("redacted").cast("string"), col("document")[text_column])
    return (
        documents.select(struct("*").alias("document"), redacted)
        .select(col("document").withField(f"`{text_column}`", text).alias("document"))
        .select("document.*")
    )


class _Matcher:
    """A single-pattern DFA stored as lists, which are faster to index from Python than arrays."""

    def __init__(self, automaton: Automaton):
        self.rows = automaton.transitions[:, automaton.classes].tolist()
        self.accepts = automaton.accepts[:, 0].tolist()
        self.is_dead = [
            set(row) == {state} and not self.accepts[state]
            for state, row in enumerate(self.rows)
        ]

    def ends(self, data: memoryview, start: int) -> Iterator[int]:
        """Yield the end offset of each match beginning at ``start``, in ascending order."""
        state, position = 0, start
        while not self.is_dead[state]:
            if self.accepts[state]:
                yield position
            if position == len(data):
                break
            state = self.rows[state][data[position]]
            position = position + 1


@dataclass(frozen=True)
class _Scanner:
    rules: Sequence[SecretRule]
    combined: Automaton
    contexts: Sequence[_Matcher]
    values: Sequence[_Matcher]

    def spans(self, texts: pa.Array) -> dict:
        data, offsets = texts_to_buffer(texts)
        text_indices, starts, rule_indices, value_starts, ends = self._matches(
            data, offsets
        ).T
        continuation_bytes = np.flatnonzero(data >> 6 == 2)

        def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)

        text_starts = to_code_point_offsets(offsets[text_indices])
        kinds = pa.array([rule.kind for rule in self.rules]).take(rule_indices)
        span_offsets = [
            to_code_point_offsets(column) - text_starts
            for column in (starts, value_starts, ends)
        ]
        field_names = ["kind", "start", "value_start", "end"]
        spans = pa.StructArray.from_arrays([kinds, *span_offsets], field_names)
        list_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        return {"secrets": pa.ListArray.from_arrays(list_offsets, spans)}

    def redactions(self, texts: pa.Array) -> dict:
        data, offsets = texts_to_buffer(texts)
        spans_by_text = defaultdict(list)
        for text_idx, *_, value_start, end in self._matches(data, offsets).tolist():
            spans_by_text[text_idx].append((value_start, end))
        redacted = [None] * len(texts)
        for text_idx, spans in spans_by_text.items():
            parts, position = [], offsets[text_idx]
            for start, end in sorted(spans):
                if start >= position:
                    parts.append(data[position:start])
                position = max(position, end)
            redacted[text_idx] = REDACTED.encode().join(
                [*parts, data[position : offsets[text_idx + 1]]]
            )
        return {"redacted": redacted}

    def _matches(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return sorted (text index, start, rule index, value start, end) rows with byte offsets."""
        states = self.combined.run(data[::-1], len(data) - offsets[offsets > 0])[::-1]
        candidate_starts = np.flatnonzero(
            self.combined.accepts.any(axis=1).take(states)
        )
        candidate_indices, rule_indices = np.nonzero(
            self.combined.accepts[states[candidate_starts]]
        )
        starts = candidate_starts[candidate_indices]
        text_indices = np.searchsorted(offsets, starts, side="right") - 1
        matches = []
        last_end_by_rule = [0] * len(self.rules)
        for text_idx, start, rule_idx in zip(
            text_indices.tolist(), starts.tolist(), rule_indices.tolist()
        ):
            if start < last_end_by_rule[rule_idx]:
                continue
            if span := self._value_span(
                rule_idx, data.data[: offsets[text_idx + 1]], start
            ):
                last_end_by_rule[rule_idx] = span[1]
                if span[1] - span[0] >= self.rules[rule_idx].min_length:
                    matches.append((text_idx, start, rule_idx, *span))
        return np.array(sorted(matches), np.int64).reshape(-1, 5)

    def _value_span(
        self, rule_idx: int, data: memoryview, start: int
    ) -> tuple[int, int] | None:
        for value_start in sorted(
            self.contexts[rule_idx].ends(data, start), reverse=True
        ):
            if end := max(self.values[rule_idx].ends(data, value_start), default=None):
                return value_start, end
        return None


def _build_scanner(rules: Sequence[SecretRule]) -> _Scanner:
    full_patterns = [f"(?:{rule.context})(?:{rule.value})" for rule in rules]
    context_matchers = [_Matcher(compile_patterns([rule.context])) for rule in rules]
    value_matchers = [_Matcher(compile_patterns([rule.value])) for rule in rules]
    return _Scanner(
        rules,
        compile_patterns(full_patterns, find_starts=True),
        context_matchers,
        value_matchers,
    )
