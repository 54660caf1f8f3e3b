"""Chat template compiler: parses source into an AST, applies constant folding, and builds Python closures.

Anything outside a tag is literal text. The supported tags are::

    {{ expression }}                                  {# comment #}
    {% for name in expression %} ... {% endfor %}     with loop.index0, loop.first and loop.last
    {% if ... %} ... {% elif ... %} ... {% else %} ... {% endif %}
    {% set name = expression %}                       scoped to the current loop iteration, or to the template
    {% generation %} ... {% endgeneration %}          marks text to include in the training loss

A ``-`` just inside a tag strips the whitespace on that side. Expressions support literals, lists, names, ``a.b``,
``a[b]``, ``+ - %``, comparisons, ``in``, ``and or not``, ``a if b else c`` and the :data:`FUNCTIONS`. Undefined
values evaluate to ``none``, which renders as an empty string.

Templates ship with untrusted models, so they are sandboxed: source is never passed to ``eval``, dot access reads
only dictionary keys and never Python attributes, and only allowlisted functions can be called.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from typing import Any


class TemplateError(ValueError):
    """Raised when a template is malformed or uses a construct that the sandbox does not allow."""


def _to_text(value: Any) -> str:
    return "" if value is None else str(value)


def _get_member(owner: Any, key: Any) -> Any:
    if isinstance(owner, dict):
        return owner.get(key)
    is_valid_index = (
        isinstance(owner, (list, str))
        and isinstance(key, int)
        and -len(owner) <= key < len(owner)
    )
    return owner[key] if is_valid_index else None


FUNCTIONS = {
    "trim": lambda value: _to_text(value).strip(),
    "upper": lambda value: _to_text(value).upper(),
    "lower": lambda value: _to_text(value).lower(),
    "capitalize": lambda value: _to_text(value).capitalize(),
    "length": lambda value: len(value or ""),
}
_KEYWORDS = {"true": True, "false": False, "none": None}
_OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mod: lambda left, right: operator.index(left) % right,
    ast.USub: operator.neg,
    ast.Not: operator.not_,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda item, items: item in items,
    ast.NotIn: lambda item, items: item not in items,
}
_QUOTED = r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*\""""
_TAG = re.compile(
    rf"""(\{{\{{(?:{_QUOTED}|[^'"])*?\}}\}}|\{{%(?:{_QUOTED}|[^'"])*?%\}}|\{{#.*?#\}})""",
    re.DOTALL,
)


@dataclass(frozen=True)
class Node:
    """A node in the template AST.

    Expression kinds: ``constant`` and ``name`` (stored in ``value``), ``apply`` (calls a function on its children)
    and ``choose`` (condition, then, else). Statement kinds: ``block``, ``print``, ``for`` and ``set`` (variable name
    in ``value``), ``generation`` and ``choose``.
    """

    kind: str
    value: Any = None
    children: tuple[Node, ...] = ()


@dataclass
class _RenderBuffer:
    pieces: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)


Renderer = Callable[[Mapping[str, Any]], tuple[str, list[tuple[int, int]]]]


def compile_template(
    source: str, constants: Mapping[str, Any] | None = None
) -> Renderer:
    """Compile a template into a render function that takes the template variables.

    The function returns the text and the ``(start, end)`` character spans of its generation blocks.
    ``constants``, such as a model's special tokens, are folded in once at compile time.
    """
    compiled = _compile_node(fold(parse(source), constants or {}))

    def render(variables: Mapping[str, Any]) -> tuple[str, list[tuple[int, int]]]:
        output = _RenderBuffer()
        compiled(dict(variables), output)
        return "".join(output.pieces), output.spans

    return render


def parse(source: str) -> Node:
    return _block(_tokenize(source), "")[0]


def fold(node: Node, constants: Mapping[str, Any]) -> Node:
    """Fold constant expressions, eliminate dead branches, and merge adjacent literals."""
    if node.kind == "name" and node.value in constants:
        return Node("constant", constants[node.value])
    if node.kind in ("for", "set") and node.value in constants:
        raise TemplateError(f"{node.value} is a constant")
    if (
        node.kind == "choose"
        and (condition := fold(node.children[0], constants)).kind == "constant"
    ):
        return fold(node.children[1 if condition.value else 2], constants)
    children = [fold(child, constants) for child in node.children]
    if node.kind == "apply" and all(child.kind == "constant" for child in children):
        return Node("constant", node.value(*(child.value for child in children)))
    return replace(
        node,
        children=tuple(
            _merge_adjacent_literals(children) if node.kind == "block" else children
        ),
    )


def _merge_adjacent_literals(statements: list[Node]) -> list[Node]:
    def get_literal(node: Node) -> str | None:
        return (
            _to_text(node.children[0].value)
            if node.kind == "print" and node.children[0].kind == "constant"
            else None
        )

    merged: list[Node] = []
    for node in (
        inner
        for outer in statements
        for inner in (outer.children if outer.kind == "block" else [outer])
    ):
        if (
            merged
            and get_literal(merged[-1]) is not None
            and get_literal(node) is not None
        ):
            node = _make_print_node(
                Node("constant", get_literal(merged.pop()) + get_literal(node))
            )
        merged.append(node)
    return merged


def _make_print_node(expression: Node) -> Node:
    return Node("print", children=(expression,))


def _tokenize(source: str) -> Iterator[tuple[str, str]]:
    """Yield ``(keyword, content)`` tokens. An empty keyword marks the end of the template."""
    segments = ["", *_TAG.split(source), ""]
    for prev_tag, text, tag in zip(segments[::2], segments[1::2], segments[2::2]):
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"a tag is not closed in {text[:60]!r}")
        text = text.lstrip() if prev_tag[-3:-2] == "-" else text
        if text := text.rstrip() if tag[2:3] == "-" else text:
            yield "{{", repr(text)
        content = tag[2:-2].removeprefix("-").removesuffix("-").strip()
        if tag.startswith("{{"):
            yield "{{", content
        elif tag.startswith("{%"):
            keyword, *rest = content.split(maxsplit=1) or [tag]
            yield keyword, "".join(rest)
    yield "", ""


def _block(
    tokens: Iterator[tuple[str, str]], *end_keywords: str
) -> tuple[Node, str, str]:
    """Parse statements up to one of ``end_keywords``; return the block, that keyword, and the rest of its tag."""
    statements = []
    while (token := next(tokens))[0] not in end_keywords:
        keyword, rest = token
        if keyword == "{{":
            statements.append(_make_print_node(_parse_expression(rest)))
        elif keyword == "if":
            statements.append(_parse_conditional(rest, tokens))
        elif keyword == "generation":
            statements.append(
                Node("generation", children=(_block(tokens, "endgeneration")[0],))
            )
        elif keyword == "for" and (
            match := re.fullmatch(r"(\w+)\s+in\s(.+)", rest, re.DOTALL)
        ):
            statements.append(
                Node(
                    "for",
                    match[1],
                    (_parse_expression(match[2]), _block(tokens, "endfor")[0]),
                )
            )
        elif keyword == "set" and (
            match := re.fullmatch(r"(\w+)\s*=(.+)", rest, re.DOTALL)
        ):
            statements.append(Node("set", match[1], (_parse_expression(match[2]),)))
        else:
            raise TemplateError(
                f"unexpected tag: {keyword} {rest}"
                if keyword
                else f"{end_keywords[-1]} is missing"
            )
    return Node("block", children=tuple(statements)), *token


def _parse_conditional(condition: str, tokens: Iterator[tuple[str, str]]) -> Node:
    body, end_keyword, rest = _block(tokens, "elif", "else", "endif")
    if end_keyword == "elif":
        else_branch = _parse_conditional(rest, tokens)
    else:
        else_branch = (
            _block(tokens, "endif")[0] if end_keyword == "else" else Node("block")
        )
    return Node("choose", children=(_parse_expression(condition), body, else_branch))


def _parse_expression(source: str) -> Node:
    try:
        return _convert_python_ast(ast.parse(f"({source})", mode="eval").body)
    except SyntaxError as error:
        raise TemplateError(f"cannot read the expression {source!r}") from error


def _convert_python_ast(syntax: ast.expr) -> Node:
    """Convert a Python expression AST to a template AST, rejecting any construct not listed here."""

    def make_apply_node(func: Callable, *operands: ast.expr) -> Node:
        return Node("apply", func, tuple(map(_convert_python_ast, operands)))

    def make_choose_node(*operands: ast.expr) -> Node:
        return Node("choose", children=tuple(map(_convert_python_ast, operands)))

    match syntax:
        case ast.Constant(str() | int() | None as value):
            return Node("constant", value)
        case ast.Name(name):
            return (
                Node("constant", _KEYWORDS[name])
                if name in _KEYWORDS
                else Node("name", name)
            )
        case ast.Attribute(owner, name):
            return make_apply_node(_get_member, owner, ast.Constant(name))
        case ast.Subscript(owner, key):
            return make_apply_node(_get_member, owner, key)
        case ast.List(items):
            return make_apply_node(lambda *values: list(values), *items)
        case ast.Call(ast.Name(name), [argument], []) if name in FUNCTIONS:
            return make_apply_node(FUNCTIONS[name], argument)
        case ast.UnaryOp(op, operand) if type(op) in _OPERATORS:
            return make_apply_node(_OPERATORS[type(op)], operand)
        case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]) if (
            type(op) in _OPERATORS
        ):
            return make_apply_node(_OPERATORS[type(op)], left, right)
        case ast.IfExp(condition, then_branch, else_branch):
            return make_choose_node(condition, then_branch, else_branch)
        case ast.BoolOp(op, [first, *others]):
            rest = ast.BoolOp(op, others) if len(others) > 1 else others[0]
            return (
                make_choose_node(first, rest, first)
                if isinstance(op, ast.And)
                else make_choose_node(first, first, rest)
            )
    raise TemplateError(f"not allowed in a template: {ast.unparse(syntax)}")


def _compile_node(node: Node) -> Callable[[dict, _RenderBuffer], Any]:
    """Compile a node into a closure that takes ``(scope, output)``, so rendering never traverses the AST."""
    value = node.value
    child_fns = [_compile_node(child) for child in node.children]

    def emit(scope: dict, output: _RenderBuffer) -> None:
        output.pieces.append(text := _to_text(child_fns[0](scope, output)))
        output.length += len(text)

    def assign(scope: dict, output: _RenderBuffer) -> None:
        scope[value] = child_fns[0](scope, output)

    def render_loop(scope: dict, output: _RenderBuffer) -> None:
        items = child_fns[0](scope, output) or []
        for index, item in enumerate(items):
            loop_context = {
                "index0": index,
                "first": index == 0,
                "last": index == len(items) - 1,
            }
            child_fns[1]({**scope, value: item, "loop": loop_context}, output)

    def render_generation(scope: dict, output: _RenderBuffer) -> None:
        start = output.length
        prev_span_count = len(output.spans)
        child_fns[0](scope, output)
        output.spans[prev_span_count:] = [(start, output.length)]

    return {
        "constant": lambda scope, output: value,
        "name": lambda scope, output: scope.get(value),
        "apply": lambda scope, output: value(
            *[child_fn(scope, output) for child_fn in child_fns]
        ),
        "choose": lambda scope, output: child_fns[
            1 if child_fns[0](scope, output) else 2
        ](scope, output),
        "block": lambda scope, output: [
            child_fn(scope, output) for child_fn in child_fns
        ],
        "print": emit,
        "set": assign,
        "for": render_loop,
        "generation": render_generation,
    }[node.kind]
