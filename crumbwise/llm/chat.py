"""Chat formatting: compile a template once, then render conversations with a loss mask.

Templates hold text, ``{{ expression }}``, ``{% for m in messages %}``,
``{% if %}`` / ``{% elif %}`` / ``{% else %}`` and ``{% generation %}``, which
marks what the model learns to write. Expressions know string and number
literals, names, fields of mappings, ``==``, ``!=``, ``+``, ``and``, ``or``,
``not`` and filters (``x | escape``); nothing else parses, so a template cannot
reach Python. The syntax tree is folded where values are constant and turned
into Python closures, which render message by message.

``escape`` keeps control strings out of message texts: it puts a backslash
after the first character of each, and one more where there are some already.
``unescape`` takes it out again, so every text can be read back exactly.
"""

from __future__ import annotations

import ast
import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

TAGS = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.S)
# Control strings of common chat formats, after their first character.
_OPENING = r"(?:(?<=<)%s(?:\||/?s>)|(?<=\[)%s/?INST\])"
_PLAIN, _ESCAPED = re.compile(_OPENING % (r"\\*", r"\\*")), re.compile(_OPENING % (r"\\+", r"\\+"))

TURNS = ("{% for message in messages %}<|turn|>{{ message.role | escape }}<|text|>"
         "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
         "{% else %}{{ message.text | escape }}{% endif %}<|end|>{% endfor %}")
TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.S)
# Formatted text per output row; a longer conversation takes several rows.
PART_CHARS = 1 << 20

Emit = Callable[[str, bool], None]


def escape(text: str) -> str:
    return _PLAIN.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[0][1:], text)


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "trim": str.strip, "upper": str.upper, "lower": str.lower}


class TemplateError(ValueError):
    """The template does not follow the language."""


def _expression(node: ast.expr):
    """A constant as ("const", value), anything else as ("call", function of the scope)."""
    match node:
        case ast.Constant(value=str() | int() | float() | bool() | None as value):
            return "const", value
        case ast.Name(id=name):
            return "call", lambda scope: scope[name]
        case ast.Attribute(value=of, attr=field):
            _, of = _expression(of)
            return "call", lambda scope: of(scope).get(field)
        case ast.BinOp(left=left, op=ast.BitOr(), right=ast.Name(id=name)) if name in FILTERS:
            parts, apply = [left], lambda x: FILTERS[name]("" if x is None else str(x))
        case ast.BinOp(left=left, op=ast.Add(), right=right):
            parts, apply = [left, right], lambda a, b: a + b
        case ast.Compare(left=left, ops=[ast.Eq()], comparators=[right]):
            parts, apply = [left, right], lambda a, b: a == b
        case ast.Compare(left=left, ops=[ast.NotEq()], comparators=[right]):
            parts, apply = [left, right], lambda a, b: a != b
        case ast.UnaryOp(op=ast.Not(), operand=of):
            parts, apply = [of], lambda x: not x
        case ast.BoolOp(op=ast.And(), values=parts):
            apply = lambda *xs: all(xs)
        case ast.BoolOp(op=ast.Or(), values=parts):
            apply = lambda *xs: any(xs)
        case _:
            raise TemplateError(f"not allowed in a template: {ast.unparse(node)}")
    parts = [_expression(p) for p in parts]
    if all(kind == "const" for kind, _ in parts):
        return "const", apply(*(value for _, value in parts))
    calls = [value if kind == "call" else (lambda scope, v=value: v) for kind, value in parts]
    return "call", lambda scope: apply(*(c(scope) for c in calls))


def _parse(source: str):
    try:
        return _expression(ast.parse(source.strip(), mode="eval").body)
    except SyntaxError as e:
        raise TemplateError(f"cannot parse {source!r}") from e


def _tree(tokens: list[str], ends: tuple[str, ...] = ()) -> tuple[list, str]:
    """Nodes up to a tag that starts with one of ``ends``, and that tag."""
    nodes: list = []
    while tokens:
        token = tokens.pop(0)
        if token.startswith("{{"):
            kind, value = _parse(token[2:-2])
            nodes.append(("text", str(value)) if kind == "const" else ("value", value))
        elif not token.startswith("{%"):
            nodes.append(("text", token))
        else:
            tag = token[2:-2].strip()
            word = tag.split(None, 1)[0] if tag else ""
            if word in ends:
                return nodes, tag
            if word == "for" and (m := re.fullmatch(r"for\s+(\w+)\s+in\s+(.+)", tag, re.S)):
                nodes.append(("for", m[1], _parse(m[2])[1], _tree(tokens, ("endfor",))[0]))
            elif word == "generation":
                nodes.append(("generation", _tree(tokens, ("endgeneration",))[0]))
            elif word == "if":
                nodes += _branches(tag[2:], tokens)
            else:
                raise TemplateError(f"unexpected tag {tag!r}")
    if ends:
        raise TemplateError(f"missing {' or '.join(ends)}")
    return nodes, ""


def _branches(condition: str, tokens: list[str]) -> list:
    kind, test = _parse(condition)
    yes, tag = _tree(tokens, ("elif", "else", "endif"))
    no = (_branches(tag[4:], tokens) if tag.startswith("elif")
          else _tree(tokens, ("endif",))[0] if tag == "else" else [])
    return (yes if test else no) if kind == "const" else [("if", test, yes, no)]


def _closures(nodes: list, generated: bool = False) -> Callable[[dict, Emit], None]:
    """One function that renders all nodes; neighbouring constant texts become one."""
    steps: list[Callable[[dict, Emit], None]] = []
    for is_text, run in groupby(nodes, key=lambda n: n[0] == "text"):
        if is_text:
            whole = "".join(n[1] for n in run)
            steps.append(lambda scope, emit, t=whole: emit(t, generated))
            continue
        for node in run:
            match node:
                case "value", value:
                    steps.append(lambda scope, emit, v=value: emit("" if (x := v(scope)) is None else str(x), generated))
                case "generation", body:
                    steps.append(_closures(body, True))
                case "if", test, yes, no:
                    steps.append(lambda scope, emit, t=test, y=_closures(yes, generated), n=_closures(no, generated):
                                 (y if t(scope) else n)(scope, emit))
                case "for", name, items, body:
                    def loop(scope, emit, name=name, items=items, body=_closures(body, generated)):
                        for item in items(scope):
                            body({**scope, name: item}, emit)
                    steps.append(loop)

    def render(scope: dict, emit: Emit) -> None:
        for step in steps:
            step(scope, emit)
    return render


def compile_template(source: str) -> Callable[[dict, Emit], None]:
    """A renderer: called with the variables and a function that takes each text and whether it is generated."""
    return _closures(_tree([t for t in TAGS.split(source) if t])[0])


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def format_conversations(turns: DataFrame, template: str = TURNS) -> DataFrame:
    """Format every conversation: conv_id, part, text and the [start, end) spans the model learns.

    ``turns`` has conv_id, turn, role and text. Turns are read in order of
    turn, ties by role and text, repeated rows included; null roles and texts
    are empty. Conversations are formatted as their turns stream past, so even
    one of any length takes little memory: its text continues over rows
    numbered by ``part``, spans counting from the start of each.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    columns = ["conv_id", "part", "text", "spans"]
    schema = f"conv_id {kind}, part long, text string, spans array<struct<start: long, end: long>>"

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render, out = compile_template(template), []
        for conv, rows in groupby(_rows(batches), key=lambda r: r[0]):
            texts: list[str] = []
            spans: list[dict] = []
            size = part = 0

            def emit(text: str, generated: bool) -> None:
                nonlocal size
                if text and generated:
                    spans.append({"start": size, "end": size + len(text)})
                texts.append(text)
                size += len(text)

            def messages():
                nonlocal texts, spans, size, part
                for _, _, role, text in rows:
                    if size >= PART_CHARS:
                        out.append((conv, part, "".join(texts), spans))
                        texts, spans, size, part = [], [], 0, part + 1
                    yield {"role": role or "", "text": text or ""}

            render({"messages": messages()}, emit)
            out.append((conv, part, "".join(texts), spans))
            if sum(len(r[2]) for r in out[-64:]) >= PART_CHARS or len(out) >= 1000:
                yield _batch(out, arrow)
                out = []
        if out:
            yield _batch(out, arrow)

    arrow = to_arrow_schema(_parse_datatype_string(schema))
    return (turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(formatted, schema).select(*columns))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def read_back(formatted: DataFrame) -> DataFrame:
    """Digest each conversation as read back from its formatted text and spans.

    Takes the rows of ``format_conversations`` with the ``TURNS`` template as
    they come. ``turns_sha256`` covers role, newline, text, newline per turn;
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text under the
    spans; ``formatted_chars`` is the length of the formatted text.
    """
    kind = formatted.schema["conv_id"].dataType.simpleString()
    schema = (f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long")
    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for conv, parts in groupby(_rows(batches), key=lambda r: r[0]):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            n = lost = chars = 0
            for _, _, text, spans in parts:
                chars += len(text)
                for role, said in TURN.findall(text):
                    turns.update(f"{unescape(role)}\n{unescape(said)}\n".encode())
                    n += 1
                for span in spans:
                    learnt = unescape(text[span["start"]:span["end"]])
                    loss.update(learnt.encode())
                    lost += len(learnt)
            out.append((conv, n, turns.hexdigest(), lost, loss.hexdigest(), chars))
            if len(out) >= 10_000:
                yield _batch(out, arrow)
                out = []
        if out:
            yield _batch(out, arrow)

    return formatted.select("conv_id", "part", "text", "spans").mapInArrow(digests, schema)
