"""A small, sandboxed template language for chat formats, compiled to closures.

`{{ expression }}` prints a value; `{% for x in y %}`, `{% if %}`, `{% elif %}`,
`{% else %}` and `{% set x = y %}` control the flow, and `{% generation %}` marks
what a model is trained to write. Expressions have strings, whole numbers, names,
`x.y`, `==`, `!=`, `not`, `and`, `or`, `+` and filters, as in `x | escape`. There
are no calls, and a name only reaches the values handed in.

A template is parsed into a syntax tree, its constant parts are worked out once,
and each remaining node becomes a Python closure.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

Scope = dict[str, object]
Piece = tuple[str, bool]
Node = tuple
FILTERS: dict[str, Callable[[str], str]] = {"trim": str.strip, "upper": str.upper, "lower": str.lower}
_MARKS = re.compile(r"\{%-?\s*(.*?)\s*-?%\}|\{\{\s*(.*?)\s*\}\}", re.DOTALL)
_TOKENS = re.compile(r"""\s*(?:('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|(\d+)|([A-Za-z]\w*)|(==|!=|[|+.()]))""", re.DOTALL)
_ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}


class TemplateError(ValueError):
    """The template does not follow the language."""


class _Expression:
    """Recursive descent over the tokens of one expression."""

    def __init__(self, source: str):
        self.tokens: list[tuple[str, str]] = []
        at = 0
        while source[at:].strip():
            found = _TOKENS.match(source, at)
            if not found:
                raise TemplateError(f"unexpected text in {source!r}")
            self.tokens.append((("string", "number", "name", "sign")[found.lastindex - 1], found[found.lastindex]))
            at = found.end()
        self.source = source

    def take(self, *values: str) -> str | None:
        if self.tokens and self.tokens[0][0] in ("name", "sign") and self.tokens[0][1] in values:
            return self.tokens.pop(0)[1]
        return None

    def parsed(self) -> Node:
        tree = self.either()
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0][1]!r} in {self.source!r}")
        return tree

    def either(self) -> Node:
        tree = self.both()
        while self.take("or"):
            tree = ("or", tree, self.both())
        return tree

    def both(self) -> Node:
        tree = self.negated()
        while self.take("and"):
            tree = ("and", tree, self.negated())
        return tree

    def negated(self) -> Node:
        return ("not", self.negated()) if self.take("not") else self.compared()

    def compared(self) -> Node:
        tree = self.joined()
        while sign := self.take("==", "!="):
            tree = (sign, tree, self.joined())
        return tree

    def joined(self) -> Node:
        tree = self.filtered()
        while self.take("+"):
            tree = ("+", tree, self.filtered())
        return tree

    def filtered(self) -> Node:
        tree = self.value()
        while sign := self.take(".", "|"):
            kind, name = self.tokens.pop(0) if self.tokens else ("", "")
            if kind != "name":
                raise TemplateError(f"a name must follow {sign!r} in {self.source!r}")
            tree = ("field" if sign == "." else "filter", tree, name)
        return tree

    def value(self) -> Node:
        if self.take("("):
            tree = self.either()
            if not self.take(")"):
                raise TemplateError(f"a bracket stays open in {self.source!r}")
            return tree
        kind, text = self.tokens.pop(0) if self.tokens else ("", "")
        if kind == "string":
            return ("constant", re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), text[1:-1], flags=re.DOTALL))
        if kind == "number":
            return ("constant", int(text))
        if kind == "name":
            return ("name", text)
        raise TemplateError(f"a value is missing in {self.source!r}")


def parse(template: str) -> list[Node]:
    """The syntax tree of a template."""
    body: list[Node] = []
    # Blocks still open: their keyword, the list that they stand in, and their branches.
    opened: list[tuple[str, list[Node], list[tuple[Node, list[Node]]]]] = []
    at = 0
    for mark in _MARKS.finditer(template):
        if mark.start() > at:
            body.append(("print", ("constant", template[at : mark.start()])))
        at = mark.end()
        if mark[1] is None:
            body.append(("print", _Expression(mark[2]).parsed()))
            continue
        word, _, rest = mark[1].partition(" ")
        if word == "set":
            name, _, value = rest.partition("=")
            if not name.strip().isidentifier():
                raise TemplateError(f"no name to set in {mark[1]!r}")
            body.append(("set", name.strip(), _Expression(value).parsed()))
        elif word in ("if", "for", "generation"):
            inner: list[Node] = []
            if word == "for":
                name, _, source = rest.partition(" in ")
                head = ("loop", name.strip(), _Expression(source).parsed())
            else:
                head = _Expression(rest).parsed() if word == "if" else ("constant", True)
            opened.append((word, body, [(head, inner)]))
            body = inner
        elif word in ("elif", "else") and opened and opened[-1][0] == "if":
            inner = []
            opened[-1][2].append((_Expression(rest).parsed() if word == "elif" else ("constant", True), inner))
            body = inner
        elif opened and word == f"end{opened[-1][0]}":
            kind, body, branches = opened.pop()
            body.append((kind, branches))
        else:
            raise TemplateError(f"unexpected {mark[1]!r}")
    if opened:
        raise TemplateError(f"{opened[-1][0]!r} stays open")
    if at < len(template):
        body.append(("print", ("constant", template[at:])))
    return body


def _folded_value(tree: Node, filters: dict[str, Callable[[str], str]]) -> Node:
    if tree[0] in ("constant", "name"):
        return tree
    parts = [_folded_value(x, filters) if isinstance(x, tuple) else x for x in tree[1:]]
    folded = (tree[0], *parts)
    if all(x[0] == "constant" for x in parts if isinstance(x, tuple)):
        return ("constant", _value(folded, filters)({}))
    return folded


def fold(body: list[Node], filters: dict[str, Callable[[str], str]]) -> list[Node]:
    """Work out constant expressions, drop branches that can't be taken and join neighbouring text."""
    done: list[Node] = []
    for kind, *rest in body:
        if kind == "print":
            value = _folded_value(rest[0], filters)
            if value[0] == "constant":
                text = _text(value[1])
                if done and done[-1][0] == "print" and done[-1][1][0] == "constant":
                    text = done.pop()[1][1] + text
                value = ("constant", text)
            done.append(("print", value))
        elif kind == "set":
            done.append(("set", rest[0], _folded_value(rest[1], filters)))
        elif kind == "if":
            branches = []
            for test, inner in rest[0]:
                test = _folded_value(test, filters)
                if test[0] != "constant" or test[1]:
                    branches.append((test, fold(inner, filters)))
                if test[0] == "constant" and test[1]:
                    break
            if branches and branches[0][0][0] == "constant":
                done += branches[0][1]
            elif branches:
                done.append(("if", branches))
        else:
            done.append((kind, [(head, fold(inner, filters)) for head, inner in rest[0]]))
    return done


def _text(value: object) -> str:
    return "" if value is None else str(value)


def _value(tree: Node, filters: dict[str, Callable[[str], str]]) -> Callable[[Scope], object]:
    """A closure that works out an expression."""
    kind = tree[0]
    if kind == "constant":
        return lambda scope, value=tree[1]: value
    if kind == "name":
        return lambda scope, name=tree[1]: scope.get(name)
    first = _value(tree[1], filters)
    if kind == "field":
        return lambda scope, name=tree[2]: found.get(name) if isinstance(found := first(scope), dict) else None
    if kind == "filter":
        if tree[2] not in filters:
            raise TemplateError(f"there is no filter {tree[2]!r}")
        return lambda scope, change=filters[tree[2]]: change(_text(first(scope)))
    if kind == "not":
        return lambda scope: not first(scope)
    second = _value(tree[2], filters)
    return {
        "or": lambda scope: first(scope) or second(scope),
        "and": lambda scope: first(scope) and second(scope),
        "==": lambda scope: first(scope) == second(scope),
        "!=": lambda scope: first(scope) != second(scope),
        "+": lambda scope: _text(first(scope)) + _text(second(scope)),
    }[kind]


def _body(body: list[Node], filters: dict[str, Callable[[str], str]], trained: bool) -> Callable[[Scope], Iterator[Piece]]:
    """A closure that writes the pieces of a block, each with whether it is trained on."""
    steps = [_step(node, filters, trained) for node in body]

    def write(scope: Scope) -> Iterator[Piece]:
        for step in steps:
            yield from step(scope)

    return write


def _step(node: Node, filters: dict[str, Callable[[str], str]], trained: bool) -> Callable[[Scope], Iterable[Piece]]:
    kind, *rest = node
    if kind == "print":
        value = _value(rest[0], filters)
        return lambda scope: ((_text(value(scope)), trained),)
    if kind == "set":
        value = _value(rest[1], filters)
        return lambda scope, name=rest[0]: scope.update({name: value(scope)}) or ()
    if kind == "generation":
        return _body(rest[0][0][1], filters, True)
    if kind == "if":
        branches = [(_value(test, filters), _body(inner, filters, trained)) for test, inner in rest[0]]
        return lambda scope: next((inner(scope) for test, inner in branches if test(scope)), ())
    (_, name, source), inner = rest[0][0]
    items, inner = _value(source, filters), _body(inner, filters, trained)

    def loop(scope: Scope) -> Iterator[Piece]:
        for item in items(scope) or ():
            yield from inner({**scope, name: item})

    return loop


def compile_template(template: str, filters: dict[str, Callable[[str], str]] | None = None) -> Callable[[Scope], Iterator[Piece]]:
    """Compile a template into a function from named values to (text, trained) pieces.

    Pieces come one by one while a `for` loop draws its items, so a conversation
    need not fit in memory. Neighbouring pieces of the same kind are joined by the
    caller if needed. Raises `TemplateError` if the template is wrong.
    """
    known = FILTERS | (filters or {})
    return _body(fold(parse(template), known), known, False)


def rendered(pieces: Iterable[Piece]) -> list[Piece]:
    """All pieces, with neighbours of the same kind joined."""
    return [("".join(text for text, _ in run), trained) for trained, run in groupby(pieces, key=lambda piece: piece[1])]
