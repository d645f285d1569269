"""Parsing and validation of random messy lines against a plain Python reading of the rules."""

from __future__ import annotations

import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from msgstats.operators.parse import parse_lines, validate_lines

_INTEGER = re.compile(r"-?[0-9]+", re.ASCII)
_ALPHABET = list("0123456789-+. \t\tab中　\xa0\x85\r\n１")


def _number(text, bits):
    if not _INTEGER.fullmatch(text):
        return None
    value = int(text)
    return value if -(1 << (bits - 1)) <= value < (1 << (bits - 1)) else None


def python_validate(values, stored_ids):
    parsed = []
    for v in values:
        line = v.strip()
        fields = line.split("\t")
        if len(fields) != 3:
            parsed.append((len(line), len(fields), None, None, None, "field_count"))
            continue
        ident, label = _number(fields[0], 64), _number(fields[1], 32)
        reason = "null_id" if ident is None else "bad_label" if label is None else None
        parsed.append((len(line), 3, ident, label, fields[2], reason))
    valid = Counter(p[2] for p in parsed if p[5] is None)
    out = []
    for length, count, ident, label, content, reason in parsed:
        if reason is None:
            if ident in stored_ids:
                reason = "existing_id"
            elif valid[ident] >= 2:
                reason = "duplicate_id"
        out.append((length, count, ident, label, content, reason))
    return out


_lines = st.lists(
    st.one_of(
        st.text(alphabet=_ALPHABET, max_size=14),
        st.builds(lambda i, l, c: f"{i}\t{l}\t{c}", st.sampled_from(["1", "2", "01", "-3", "x", "", " 4"]),
                  st.sampled_from(["0", "1", "2", "-1", "spam", ""]), st.text(alphabet=_ALPHABET, max_size=6)),
    ),
    min_size=1,
    max_size=40,
)


@settings(max_examples=20, deadline=None)
@given(_lines)
def test_validation_matches_python(spark, values):
    lines = spark.createDataFrame(
        [("f", i + 1, v) for i, v in enumerate(values)], "file_name string, line_no bigint, value string"
    )
    stored = spark.createDataFrame([(2,)], "id bigint")
    got = validate_lines(parse_lines(lines), stored).orderBy("line_no").collect()
    want = python_validate(values, {2})
    assert [
        (r.message_length, r.field_count, r.id, r.label, r.content, r.reject_reason) for r in got
    ] == want
