"""Compile a template by constant-folding its AST and converting the result to nested closures.

Templates are sandboxed by construction: they see only strings, integers, lists and dictionaries; dot access reads a
dictionary key, never an attribute; and only the operations listed here can be called. The sandbox restricts what a
template can access, but does not limit its run time or memory use.
"""

import json
import operator
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, is_dataclass
from typing import Any, NamedTuple

from foldspar.llm.chat.syntax import (
    Apply,
    Assign,
    Body,
    Branch,
    Constant,
    Expression,
    Generation,
    Loop,
    Name,
    Print,
    Statement,
    TemplateError,
    parse,
)

type Variables = dict[str, Any]
type Operations = Mapping[str, Callable[..., Any]]

_MESSAGES = Name("messages")
_VALUE_ERRORS = (TypeError, ValueError, ArithmeticError)


def as_text(value: Any) -> str:
    """Convert a value to a string, rendering None as the empty string."""
    return "" if value is None else str(value)


class _MessageSlice(list):
    """A conversation slice with its start index, the total message count, and extra messages (``others``) by index."""

    def __init__(
        self,
        messages: Sequence[dict],
        first: int,
        total: int,
        others: Mapping[int, dict],
    ) -> None:
        super().__init__(messages)
        self.first = first
        self.total = total
        self.others = others

    def of_whole(self, index: int) -> dict | None:
        position = index + self.total if index < 0 else index
        return (
            self[position - self.first]
            if 0 <= position - self.first < len(self)
            else self.others.get(position)
        )


def _get_item(container: Any, key: Any) -> Any:
    if isinstance(container, _MessageSlice) and isinstance(key, int):
        return container.of_whole(key)
    if isinstance(container, dict):
        return container.get(key)
    is_valid_index = (
        isinstance(container, list | str)
        and isinstance(key, int)
        and -len(container) <= key < len(container)
    )
    return container[key] if is_valid_index else None


OPERATIONS: Operations = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda value, container: value in container,
    "not in": lambda value, container: value not in container,
    "not": operator.not_,
    "+": operator.add,
    "-": operator.sub,
    "%": lambda number, divisor: operator.index(number) % divisor,
    "~": lambda left, right: as_text(left) + as_text(right),
    "list": lambda *items: list(items),
    "item": _get_item,
    "slice": lambda items, first, end: (
        items if isinstance(items, list) else as_text(items)
    )[first:end],
    "|default": lambda value, fallback="": fallback if value is None else value,
    "|join": lambda items, separator="": as_text(separator).join(map(as_text, items)),
    "|length": lambda items: (
        items.total if isinstance(items, _MessageSlice) else len(items)
    ),
    "|lower": lambda value: as_text(value).lower(),
    "|replace": lambda value, old, new: as_text(value).replace(old, new),
    "|title": lambda value: as_text(value).title(),
    "|tojson": lambda value: json.dumps(value, ensure_ascii=False),
    "|trim": lambda value: as_text(value).strip(),
    "|upper": lambda value: as_text(value).upper(),
}


def _walk(node: Any) -> Iterator[Any]:
    """Yield a node and all its descendants in pre-order."""
    yield node
    for child in (
        node
        if isinstance(node, tuple)
        else vars(node).values() if is_dataclass(node) else ()
    ):
        yield from _walk(child)


class _ConstantFolder(NamedTuple):
    """Evaluates expressions at compile time when they do not depend on the conversation."""

    constants: Variables
    operations: Operations

    def expression(self, node: Expression) -> Expression:
        if isinstance(node, Apply):
            node = Apply(node.operation, tuple(map(self.expression, node.operands)))
        match node:
            case Name(name) if name in self.constants:
                return Constant(self.constants[name])
            case Apply("if", (Constant(condition), then, otherwise)):
                return then if condition else otherwise
            case Apply("and" | "or" as operation, (Constant(condition) as left, right)):
                return right if bool(condition) == (operation == "and") else left
            case Apply(operation, operands) if all(
                isinstance(operand, Constant) for operand in operands
            ):
                try:
                    return Constant(
                        self.operations[operation](
                            *[operand.value for operand in operands]
                        )
                    )
                except _VALUE_ERRORS:
                    # Defer the error to render time, as the expression may be in a branch that is never taken.
                    return node
        return node

    def body(self, statements: Body) -> Body:
        folded: list[Statement] = []
        for statement in (
            result for original in statements for result in self._statement(original)
        ):
            match folded[-1:], statement:
                case _, Print(Constant("" | None)):
                    pass
                case [Print(Constant(previous))], Print(Constant(current)):
                    folded[-1] = Print(Constant(as_text(previous) + as_text(current)))
                case _:
                    folded.append(statement)
        return tuple(folded)

    def _statement(self, node: Statement) -> Body:
        match node:
            case Print(value):
                return (Print(self.expression(value)),)
            case Assign(name, value):
                return (Assign(name, self.expression(value)),)
            case Loop(name, items, body):
                return (Loop(name, self.expression(items), self.body(body)),)
            case Generation(body):
                return (Generation(self.body(body)),)
        condition = self.expression(node.condition)
        if isinstance(condition, Constant):
            return self.body(node.then if condition.value else node.otherwise)
        return (Branch(condition, self.body(node.then), self.body(node.otherwise)),)


class RenderedText(NamedTuple):
    """Rendered text and the ``[start, end)`` code point offsets of each generation block."""

    text: str
    loss_spans: list[tuple[int, int]]


@dataclass
class _OutputBuffer:
    pieces: list[str] = field(default_factory=list)
    spans: list[tuple[int, int]] = field(default_factory=list)
    length: int = 0


type _Value = Callable[[Variables], Any]
type _Step = Callable[[Variables, _OutputBuffer], None]


def _compile_expression(node: Expression, operations: Operations) -> _Value:
    match node:
        case Constant(value):
            return lambda _: value
        case Name(name):
            return lambda variables: variables.get(name)
    operands = [_compile_expression(operand, operations) for operand in node.operands]
    match node.operation, operands:
        case "if", (condition, then, otherwise):
            return lambda variables: (
                then(variables) if condition(variables) else otherwise(variables)
            )
        case "and", (left, right):
            return lambda variables: left(variables) and right(variables)
        case "or", (left, right):
            return lambda variables: left(variables) or right(variables)
    operation = operations[node.operation]
    return lambda variables: operation(*[operand(variables) for operand in operands])


def _compile_body(statements: Body, operations: Operations) -> _Step:
    steps = [_compile_statement(statement, operations) for statement in statements]

    def run(variables: Variables, output: _OutputBuffer) -> None:
        for step in steps:
            step(variables, output)

    return run


def _compile_statement(node: Statement, operations: Operations) -> _Step:
    match node:
        case Print(value):
            return _compile_print(_compile_expression(value, operations))
        case Assign(name, value):
            evaluate = _compile_expression(value, operations)
            return lambda variables, _: variables.update({name: evaluate(variables)})
        case Loop(name, items, body):
            return _compile_loop(
                name,
                _compile_expression(items, operations),
                _compile_body(body, operations),
            )
        case Generation(body):
            return _compile_generation(_compile_body(body, operations))
    condition = _compile_expression(node.condition, operations)
    then = _compile_body(node.then, operations)
    otherwise = _compile_body(node.otherwise, operations)
    return lambda variables, output: (then if condition(variables) else otherwise)(
        variables, output
    )


def _compile_print(value: _Value) -> _Step:
    def run(variables: Variables, output: _OutputBuffer) -> None:
        output.pieces.append(as_text(value(variables)))
        output.length += len(output.pieces[-1])

    return run


def _compile_loop(name: str, get_items: _Value, body: _Step) -> _Step:
    def run(variables: Variables, output: _OutputBuffer) -> None:
        items = get_items(variables) or []
        start, total = (
            (items.first, items.total)
            if isinstance(items, _MessageSlice)
            else (0, len(items))
        )
        for index, item in enumerate(items, start):
            loop = {
                "index0": index,
                "index": index + 1,
                "first": index == 0,
                "last": index == total - 1,
                "length": total,
            }
            body({**variables, name: item, "loop": loop}, output)

    return run


def _compile_generation(body: _Step) -> _Step:
    def run(variables: Variables, output: _OutputBuffer) -> None:
        start = output.length
        n_prior_spans = len(output.spans)
        body(variables, output)
        output.spans[n_prior_spans:] = [(start, output.length)]

    return run


def _find_static_message_refs(tree: Body) -> Iterator[int | None]:
    """Yield the ``messages`` references that any part can resolve: a constant index, or None for the length."""
    for node in _walk(tree):
        match node:
            case Apply("item", (Name(_MESSAGES.name), Constant(int(index)))):
                yield index
            case Apply("|length", (Name(_MESSAGES.name),)):
                yield None


class Template:
    """A compiled template. It reads ``messages``, each with ``role`` and ``content``, and the given constants.

    A variable set inside a loop is scoped to that iteration. Undefined variables and missing keys are ``none``.
    """

    def __init__(
        self,
        source: str,
        constants: Mapping[str, Any] | None = None,
        filters: Operations | None = None,
    ):
        self._constants = json.loads(json.dumps(dict(constants or {})))
        operations = {
            **OPERATIONS,
            **{f"|{name}": function for name, function in (filters or {}).items()},
        }
        parsed = parse(source)
        used_ops = {node.operation for node in _walk(parsed) if isinstance(node, Apply)}
        if unknown_ops := used_ops - {*operations, "if", "and", "or"}:
            raise TemplateError(f"unknown filters: {sorted(unknown_ops)}")
        bound_names = {
            "loop",
            "messages",
            *(node.name for node in _walk(parsed) if isinstance(node, Assign | Loop)),
        }
        foldable_constants = {
            name: value
            for name, value in self._constants.items()
            if name not in bound_names
        }
        self.tree = _ConstantFolder(foldable_constants, operations).body(parsed)

        loop_indices = [
            i
            for i, node in enumerate(self.tree)
            if isinstance(node, Loop) and node.items == _MESSAGES
        ]
        message_refs = [
            node
            for node in _walk(self.tree)
            if getattr(node, "name", None) == _MESSAGES.name
        ]
        static_refs = list(_find_static_message_refs(self.tree))
        self.fixed_places = sorted(
            {index for index in static_refs if index is not None}
        )
        self.is_divisible = (
            len(loop_indices) == len(message_refs) - len(static_refs) == 1
        )
        start, end = (
            (loop_indices[0], loop_indices[0] + 1)
            if self.is_divisible
            else (0, len(self.tree))
        )
        sections = self.tree[:start], self.tree[start:end], self.tree[end:]
        self._opening, self._middle, self._closing = (
            _compile_body(section, operations) for section in sections
        )

    def render(
        self,
        messages: Sequence[dict],
        first: int = 0,
        total: int | None = None,
        others: dict[int, dict] | None = None,
    ) -> RenderedText:
        """Render a full conversation, or the part starting at index ``first`` out of ``total`` messages.

        Concatenating the rendered parts gives the full rendering. This requires ``is_divisible``: the template must
        iterate over ``messages`` in a single top-level loop, and otherwise access only their count or the constant
        indices in ``fixed_places``. ``others`` supplies the messages at those indices, keyed by zero-based position.
        """
        total = len(messages) if total is None else total
        if total != len(messages) and not self.is_divisible:
            raise TemplateError(
                f"this template needs all {total} messages of a conversation at once"
            )
        variables = {
            **self._constants,
            "messages": _MessageSlice(messages, first, total, others or {}),
        }
        output = _OutputBuffer()
        try:
            self._opening(variables, output if first == 0 else _OutputBuffer())
            self._middle(variables, output)
            if first + len(messages) == total:
                self._closing(variables, output)
        except _VALUE_ERRORS as error:
            raise TemplateError(f"the template failed: {error}") from error
        return RenderedText("".join(output.pieces), output.spans)
