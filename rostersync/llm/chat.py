"""Chat formatting with compiled templates.

A template is text with three kinds of tags::

    {{ turn.text | escape }}                        a value, with filters
    {% if turn.role == 'assistant' %} ... {% elif %} ... {% else %} ... {% endif %}
    {% for turn in turns %} ... {% endfor %}
    {% generation %} ... {% endgeneration %}        text that the model should learn

The language reaches nothing but the values handed in: names, dictionary
keys, strings, whole numbers, ``== != and or not +`` and the filters below.
:func:`compile_template` parses it into a syntax tree, folds what is constant
and returns nested Python closures, which render a conversation and note the
generated spans.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import Rows, map_batches

DEFAULT_TEMPLATE = (
    "{% for turn in turns %}### {{ turn.role | label }}: "
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}</turn>\n{% endfor %}")

_CONTROL = re.compile(r"\\|###|</turn>")
_LABEL_CONTROL = re.compile(r"\\|###|</turn>|:")
_ESCAPED = re.compile(r"\\(.)", re.S)
_TURN = re.compile(r"### ((?:[^\\:]|\\.)*): ((?:[^\\<]+|\\.|<(?!/turn>))*+)</turn>\n", re.S)


def escape(text: str) -> str:
    """``text`` with a backslash before every control string and backslash; :func:`unescape` undoes it."""
    return _CONTROL.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


FILTERS: dict[str, Callable[[str], str]] = {
    "escape": escape,
    "label": lambda s: _LABEL_CONTROL.sub(lambda m: "\\" + m[0], s),
    "trim": str.strip,
    "upper": str.upper,
    "lower": str.lower,
}

_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_WORD = re.compile(r"\s*(?:('(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\")|(\d+)|([A-Za-z_]\w*)|(==|!=|[|+().]))")


class TemplateError(ValueError):
    """The template text is not in the language."""


class _Expression:
    """Parses one expression into ("const", value), ("name", n), ("key", tree, k), ("filter", tree, f), ("not", tree) or (operator, left, right)."""

    def __init__(self, source: str) -> None:
        self.words: list[tuple[str, str]] = []
        at, source = 0, source.rstrip()
        while at < len(source):
            if not (m := _WORD.match(source, at)):
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.words.append((("text", "number", "name", "sign")[m.lastindex - 1], m[m.lastindex]))
            at = m.end()
        self.at = 0

    def take(self, *values: str) -> str | None:
        if self.at < len(self.words) and self.words[self.at][0] != "text" and self.words[self.at][1] in values:
            self.at += 1
            return self.words[self.at - 1][1]
        return None

    def whole(self) -> tuple:
        tree = self.either()
        if self.at < len(self.words):
            raise TemplateError(f"unexpected {self.words[self.at][1]!r}")
        return tree

    def _chain(self, signs: tuple[str, ...], below: Callable[[], tuple]) -> tuple:
        tree = below()
        while sign := self.take(*signs):
            tree = (sign, tree, below())
        return tree

    def either(self) -> tuple:
        return self._chain(("or",), lambda: self._chain(("and",), self.negated))

    def negated(self) -> tuple:
        return ("not", self.negated()) if self.take("not") else self._chain(("==", "!="), lambda: self._chain(("+",), self.value))

    def value(self) -> tuple:
        if self.take("("):
            tree = self.either()
            if not self.take(")"):
                raise TemplateError("a parenthesis is not closed")
        elif self.at < len(self.words) and self.words[self.at][0] != "sign":
            kind, word = self.words[self.at]
            self.at += 1
            tree = {"text": lambda: ("const", unescape(word[1:-1])), "number": lambda: ("const", int(word)),
                    "name": lambda: ("name", word)}[kind]()
        else:
            raise TemplateError("a value is missing")
        while sign := self.take(".", "|"):
            if self.at >= len(self.words) or self.words[self.at][0] != "name":
                raise TemplateError(f"a name must follow {sign}")
            word = self.words[self.at][1]
            self.at += 1
            if sign == "|" and word not in FILTERS:
                raise TemplateError(f"no filter {word!r}")
            tree = ("key" if sign == "." else "filter", tree, word)
        return tree


_OPERATIONS = {
    "==": lambda a, b: a == b, "!=": lambda a, b: a != b, "+": lambda a, b: a + b,
    "and": lambda a, b: a and b, "or": lambda a, b: a or b,
}


def _fold(tree: tuple) -> tuple:
    """The expression with every part that needs no input replaced by its value."""
    if tree[0] in ("const", "name"):
        return tree
    parts = [_fold(x) if isinstance(x, tuple) else x for x in tree[1:]]
    if tree[0] != "key" and all(x[0] == "const" for x in parts if isinstance(x, tuple)):
        return ("const", _value((tree[0], *parts))({}))
    return (tree[0], *parts)


def _value(tree: tuple) -> Callable[[dict], object]:
    kind = tree[0]
    if kind == "const":
        return lambda scope, v=tree[1]: v
    if kind == "name":
        return lambda scope, n=tree[1]: scope.get(n, "")
    inner = _value(tree[1])
    if kind == "key":
        return lambda scope, k=tree[2]: inner(scope).get(k, "")
    if kind == "filter":
        return lambda scope, f=FILTERS[tree[2]]: f(str(inner(scope)))
    if kind == "not":
        return lambda scope: not inner(scope)
    return lambda scope, f=_OPERATIONS[kind], right=_value(tree[2]): f(inner(scope), right(scope))


def _parse(source: str) -> list[tuple]:
    """The template as nested nodes: text, value, if, for, generation."""
    root: list[tuple] = []
    stack: list[tuple[str, list[tuple], list]] = [("", root, [])]
    at = 0
    for m in _TAG.finditer(source):
        stack[-1][1].append(("text", source[at:m.start()]))
        at = m.end()
        if m[1] is not None:
            stack[-1][1].append(("value", _fold(_Expression(m[1]).whole())))
            continue
        word, _, rest = m[2].strip().partition(" ")
        kind, body, branches = stack[-1]
        if word == "if":
            stack.append(("if", [], [_fold(_Expression(rest).whole())]))
        elif word in ("elif", "else") and kind == "if":
            stack[-1] = ("if", [], [*branches, body, _fold(_Expression(rest).whole()) if word == "elif" else ("const", True)])
        elif word == "for" and (loop := re.fullmatch(r"\s*([A-Za-z_]\w*)\s+in\s+(.+)", rest, re.S)):
            stack.append(("for", [], [loop[1], _fold(_Expression(loop[2]).whole())]))
        elif word == "generation":
            stack.append(("generation", [], []))
        elif word == f"end{kind}" and kind:
            stack.pop()
            stack[-1][1].append((kind, [*branches, body]))
        else:
            raise TemplateError(f"unexpected tag {m[2].strip()!r}")
    if len(stack) > 1:
        raise TemplateError(f"{stack[-1][0]} is not closed")
    root.append(("text", source[at:]))
    return root


def _settled(nodes: list[tuple]) -> list[tuple]:
    """Nodes with constant values and decided branches turned into text, and neighbouring texts joined."""
    out: list[tuple] = []
    for kind, what in nodes:
        if kind == "value" and what[0] == "const":
            kind, what = "text", str(what[1])
        elif kind == "if":
            pairs = [(c, b) for c, b in zip(what[::2], what[1::2]) if c[0] != "const" or c[1]]
            if not pairs or pairs[0][0][0] == "const":
                out += _settled(pairs[0][1]) if pairs else []
                continue
            what = [x for pair in pairs for x in pair]
        if kind == "text" and out and out[-1][0] == "text":
            out[-1] = ("text", out[-1][1] + what)
        elif kind != "text" or what:
            out.append((kind, what))
    return out


class _Output:
    """Rendered pieces, their length in code points and the generated spans."""

    def __init__(self) -> None:
        self.pieces: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []

    def add(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


def _program(nodes: list[tuple]) -> Callable[[dict, _Output], None]:
    steps = [_step(kind, what) for kind, what in _settled(nodes)]

    def run(scope: dict, out: _Output) -> None:
        for step in steps:
            step(scope, out)
    return run


def _step(kind: str, what) -> Callable[[dict, _Output], None]:
    if kind == "text":
        return lambda scope, out: out.add(what)
    if kind == "value":
        value = _value(what)
        return lambda scope, out: out.add(str(value(scope)))
    body = _program(what[-1])
    if kind == "generation":
        def generated(scope: dict, out: _Output) -> None:
            start = out.length
            body(scope, out)
            out.spans.append((start, out.length))
        return generated
    if kind == "for":
        name, items = what[0], _value(what[1])

        def loop(scope: dict, out: _Output) -> None:
            for item in items(scope):
                body({**scope, name: item}, out)
        return loop
    branches = [(_value(c), _program(b)) for c, b in zip(what[::2], what[1::2])]

    def choose(scope: dict, out: _Output) -> None:
        for holds, then in branches:
            if holds(scope):
                then(scope, out)
                return
    return choose


def compile_template(source: str) -> Callable[[dict], tuple[str, list[tuple[int, int]]]]:
    """A function from values to the rendered text and its generated spans (start, end in code points)."""
    program = _program(_parse(source))

    def render(values: dict) -> tuple[str, list[tuple[int, int]]]:
        out = _Output()
        program(values, out)
        return "".join(out.pieces), out.spans
    return render


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a conversation formatted with :data:`DEFAULT_TEMPLATE`."""
    turns, at = [], 0
    while m := _TURN.match(formatted, at):
        turns.append((unescape(m[1]), unescape(m[2])))
        at = m.end()
    if at != len(formatted):
        raise ValueError("not a formatted conversation")
    return turns


def format_conversations(rows: DataFrame, template: str = DEFAULT_TEMPLATE) -> DataFrame:
    """One formatted text per conversation of ``rows`` (conv_id, turn, role, text).

    Returns conv_id, formatted and loss_spans (start and end, in code points,
    of what the model should learn).  Turns follow ``turn``, then role and
    text where turns tie; repeated rows are turns of their own; a null turn
    comes first; a null role or text is empty; rows with a null conv_id form
    one conversation.  Other columns are ignored.  A conversation's text is one
    value, so one conversation must fit into a task's memory.
    """
    compile_template(template)  # a faulty template fails here, before any task runs
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))

    def prepare() -> Rows:
        run = compile_template(template)

        def render(batch: pa.RecordBatch) -> dict:
            done = [run({"turns": t}) for t in batch["turns"].to_pylist()]
            return {"conv_id": batch["conv_id"], "formatted": [d[0] for d in done],
                    "loss_spans": [[{"start": a, "end": b} for a, b in d[1]] for d in done]}
        return render
    return map_batches(turns, "conv_id bigint, formatted string, loss_spans array<struct<start:bigint,end:bigint>>", prepare)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Lengths and SHA-256 digests read back from formatted conversations, to check that nothing was lost.

    Returns conv_id, n_turns, turns_sha256 (role, newline, text, newline of
    each turn), loss_chars and loss_sha256 (the learnt text, unescaped) and
    formatted_chars.
    """
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode("utf-8")).hexdigest()

    def read(batch: pa.RecordBatch) -> dict:
        out: dict = {"conv_id": batch["conv_id"], "n_turns": [], "turns_sha256": [], "loss_chars": [], "loss_sha256": [],
                     "formatted_chars": []}
        for text, spans in zip(batch["formatted"].to_pylist(), batch["loss_spans"].to_pylist()):
            turns = read_turns(text)
            loss = "".join(unescape(text[s["start"]:s["end"]]) for s in spans)
            out["n_turns"].append(len(turns))
            out["turns_sha256"].append(digest("".join(f"{role}\n{said}\n" for role, said in turns)))
            out["loss_chars"].append(len(loss))
            out["loss_sha256"].append(digest(loss))
            out["formatted_chars"].append(len(text))
        return out
    return map_batches(formatted, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                                  "loss_sha256 string, formatted_chars bigint", lambda: read)
