"""Fields of JSON log lines against Python's own JSON parser."""

from __future__ import annotations

import json
import re
from decimal import Decimal

import pytest

from conftest import tables_dir
from wordloom.jobs import logs
from wordloom.operators.json_fields import starts_json, with_members

KINDS = {str: "string", Decimal: "number", bool: "boolean", type(None): "null", dict: "object", list: "array"}

# Made up for the test: valid and broken JSON lines.
LINES = [
    r'{}', r' { "a" : 1 } ', r'{"a":"x\"5|","b":"|","c|":"5|","5|":"","":null}', r'{"a":12345678901234567890123456789012345678901234567890.10}',
    r'{"a":[1,-0.5e-400,{"b":"\\"}],"c":{"d":"5","e":"\"5|"},"t":true,"f":false}', r'{"a":"\\\"","b\\":"\u00e9\n\\n"}', r'{"a":"C:\\new\\","b":"\\u0041"}',
    r'{"caf\u00e9":"x","A":1,"a":2}', r'{"a":1e5}', '{"a":"5|,6|"}', '\t{"a":{}}\n',
    r'{"a":1,"a":2}', r'{"a":1,"\u0061":2}', r'{"a":{"b":1,"b":2}}', r'{1:2}', r'{"a":01}', r'{"a":1.}', r'{"a":-}', r'{"a":NaN}', r"{'a':1}", r'{"a":1,}',
    r'{"a":1} x', r'{"a":1}]', r'{"a":1},"end"] ', r'{"a":1},{"b":2}', r'{"a":"b', r'{"a":\"b\"}', r'{"a":"\x"}', '{"a":"\t"}', r'{"a" 1}', r'{', r'{a:1}', r'{"a":1"b":2}',
    '{"a":"' + r'\"x\n' * 50000 + '"}', '{"a":[' + '"x",1,' * 50000 + '0]}',
]


def _object(pairs):
    if len({name for name, _ in pairs}) < len(pairs):
        raise ValueError("a name twice")
    return dict(pairs)


def _constant(name):
    raise ValueError(name)


def _parse(text):
    return json.loads(text, object_pairs_hook=_object, parse_int=Decimal, parse_float=Decimal, parse_constant=_constant)


def _expected(line):
    try:
        members = _parse(line)
    except ValueError:
        return None
    return {name: (KINDS[type(v)], v if isinstance(v, str) else None, v) for name, v in members.items()}


def _found(members):
    return None if members is None else {m.field: (m.kind, m.text, _parse(m.json)) for m in members}


def test_members_equal_the_parsed_object(spark):
    rows = with_members(spark.createDataFrame([(line,) for line in LINES], "line string")).collect()
    assert len(rows) == len(LINES)
    for row in rows:
        assert _found(row.members) == _expected(row.line), row.line[:100]


def test_only_lines_that_begin_an_object_are_json(spark):
    lines = spark.createDataFrame([("",), (None,), ("[{}]",), ("INFO {}",), (" \t{",), ("\u00a0{}",)], "line string")
    assert [row.line for row in lines.where(starts_json()).collect()] == [" \t{"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_json_line_is_valid_or_set_aside(spark, scratch_dir, scale):
    folder = tables_dir(scale)
    lines = {(r.path, r.line_offset): r.line for r in logs.app_log(spark, folder).collect() if re.match(r"[ \t\n\r]*\{", r.line)}
    logs.write_json_lines(spark, folder, f"{scratch_dir}/out")
    written = spark.read.parquet(f"{scratch_dir}/out").collect()
    assert sorted((r.path, r.line_offset) for r in written) == sorted(lines)
    assert {(r.path, r.line_offset): r.line for r in written if r.line is not None} == {k: v for k, v in lines.items() if _expected(v) is None}
    fields = {(r.path, r.line_offset, r.field): (r.kind, r.text) for r in logs.json_log_fields(spark, folder).collect()}
    assert fields == {(*key, name): m[:2] for key, line in lines.items() for name, m in (_expected(line) or {}).items()}
