"""Chat formatting with compiled templates.

A template is text with ``{{ value }}`` and ``{% tag %}``.  The tags are ``for name
in name``, ``if``, ``elif``, ``else`` and ``generation``, which marks what a model is
trained to say; each closes with its ``end`` tag.  Values are names, fields
(``message.role``), strings, ``+``, ``==``, ``!=``, ``not``, ``and``, ``or`` and
parentheses.  Nothing else can be named or called, so a template cannot reach Python.

The template becomes a syntax tree, constants in it are folded, and the tree becomes
nested Python closures that yield ``(text, is_generation)`` pieces.  Messages are read
one at a time, so a conversation may have any length.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
TOKEN = re.compile(r"""\s*(?:("[^"]*"|'[^']*')|([A-Za-z_]\w*)|(==|!=|[+().]))""")
Render = Callable[[dict], Iterator[tuple[str, bool]]]


class TemplateError(ValueError):
    """The template is not well formed."""


class _Values:
    """Reads one expression into a tree of tuples: ``(kind, parts...)``."""

    LEVELS = (("or",), ("and",), ("==", "!="), ("+",))

    def __init__(self, source: str):
        self.tokens: list[tuple[str, str]] = []
        at = 0
        source = source.rstrip()
        while at < len(source):
            found = TOKEN.match(source, at)
            if not found:
                raise TemplateError(f"cannot read {source[at:]!r}")
            text, name, sign = found.groups()
            self.tokens.append(("text", text[1:-1]) if text else ("name", name) if name else ("sign", sign))
            at = found.end()

    def whole(self) -> tuple:
        tree = self._level(0)
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0][1]!r}")
        return tree

    def _next_is(self, *words: str) -> bool:
        return bool(self.tokens) and self.tokens[0][0] != "text" and self.tokens[0][1] in words

    def _level(self, n: int) -> tuple:
        if n == len(self.LEVELS):
            return self._single()
        tree = self._level(n + 1)
        while self._next_is(*self.LEVELS[n]):
            sign = self.tokens.pop(0)[1]
            tree = _folded((sign, tree, self._level(n + 1)))
        return tree

    def _single(self) -> tuple:
        if not self.tokens:
            raise TemplateError("a value is missing")
        kind, word = self.tokens.pop(0)
        if kind == "text":
            return ("constant", word)
        if word == "not":
            return _folded(("not", self._level(2)))
        if word == "(":
            tree = self._level(0)
            if not self._next_is(")"):
                raise TemplateError("a parenthesis is not closed")
            self.tokens.pop(0)
            return tree
        if kind != "name":
            raise TemplateError(f"unexpected {word!r}")
        tree = ("name", word)
        while self._next_is("."):
            self.tokens.pop(0)
            if not self.tokens or self.tokens[0][0] != "name":
                raise TemplateError("a field name is missing")
            tree = ("field", tree, self.tokens.pop(0)[1])
        return tree


OPERATIONS = {
    "==": lambda a, b: a == b, "!=": lambda a, b: a != b, "+": lambda a, b: str(a) + str(b),
    "and": lambda a, b: a and b, "or": lambda a, b: a or b, "not": lambda a: not a,
}


def _folded(tree: tuple) -> tuple:
    """An operation on constants becomes its result."""
    if all(part[0] == "constant" for part in tree[1:]):
        return ("constant", OPERATIONS[tree[0]](*(part[1] for part in tree[1:])))
    return tree


def _value(tree: tuple) -> Callable[[dict], object]:
    kind, *parts = tree
    if kind == "constant":
        return lambda names: parts[0]
    if kind == "name":
        return lambda names: names.get(parts[0], "")
    if kind == "field":
        owner = _value(parts[0])
        return lambda names: owner(names).get(parts[1], "")
    operation, operands = OPERATIONS[kind], [_value(part) for part in parts]
    return lambda names: operation(*(operand(names) for operand in operands))


def parse(source: str) -> list[tuple]:
    """The template's syntax tree: a list of ``text``, ``value``, ``for``, ``if`` and ``generation`` nodes."""
    parts: list[tuple[str, str]] = []
    at = 0
    for tag in TAG.finditer(source):
        parts += [("text", source[at : tag.start()]), ("value", tag[1]) if tag[1] is not None else ("tag", tag[2].strip())]
        at = tag.end()
    parts.append(("text", source[at:]))

    def block(*ends: str) -> tuple[list[tuple], str]:
        nodes: list[tuple] = []

        def add(node: tuple) -> None:
            if node[0] == "value" and node[1][0] == "constant":
                node = ("text", str(node[1][1]))
            if node[0] == "text" and nodes and nodes[-1][0] == "text":
                nodes[-1] = ("text", nodes[-1][1] + node[1])
            elif node != ("text", ""):
                nodes.append(node)

        while parts:
            kind, body = parts.pop(0)
            word, _, rest = body.partition(" ") if kind == "tag" else ("", "", "")
            if kind == "text":
                add(("text", body))
            elif kind == "value":
                add(("value", _Values(body).whole()))
            elif word in ends:
                return nodes, body
            elif word == "for" and (loop := re.fullmatch(r"(\w+)\s+in\s+(\w+)", rest.strip())):
                add(("for", loop[1], loop[2], block("endfor")[0]))
            elif word == "generation":
                add(("generation", block("endgeneration")[0]))
            elif word == "if":
                branches, end = [], body
                while end != "endif":
                    test = ("constant", True) if end == "else" else _Values(end.partition(" ")[2]).whole()
                    inner, end = block("endif") if end == "else" else block("elif", "else", "endif")
                    if test[0] != "constant" or test[1]:
                        branches.append((test, inner))
                if branches and branches[0][0][0] == "constant":
                    for node in branches[0][1]:
                        add(node)
                elif branches:
                    add(("if", branches))
            else:
                raise TemplateError(f"unexpected tag {body!r}")
        if ends:
            raise TemplateError(f"{ends[-1]} is missing")
        return nodes, ""

    return block()[0]


def _closure(nodes: list[tuple], trained: bool) -> Render:
    steps = [_step(node, trained) for node in nodes]

    def render(names: dict) -> Iterator[tuple[str, bool]]:
        for step in steps:
            yield from step(names)

    return render


def _step(node: tuple, trained: bool) -> Render:
    kind, *parts = node
    if kind == "text":
        piece = ((parts[0], trained),)
        return lambda names: iter(piece)
    if kind == "value":
        value = _value(parts[0])
        return lambda names: iter(((str(value(names)), trained),))
    if kind == "generation":
        return _closure(parts[0], True)
    if kind == "for":
        item, items, inner = parts[0], parts[1], _closure(parts[2], trained)

        def loop(names: dict) -> Iterator[tuple[str, bool]]:
            for each in names.get(items, ()):
                yield from inner({**names, item: each})

        return loop
    branches = [(_value(test), _closure(inner, trained)) for test, inner in parts[0]]

    def choose(names: dict) -> Iterator[tuple[str, bool]]:
        for test, inner in branches:
            if test(names):
                yield from inner(names)
                return

    return choose


def compile_template(source: str) -> Render:
    """A function from names (such as ``messages``) to the rendered pieces."""
    return _closure(parse(source), False)
