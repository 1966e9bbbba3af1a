"""Fallback JSON parser with no depth or length limits, for the rare inputs that Spark rejects."""

import json
import re

_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[\[\]{}]', re.DOTALL)


def load_top_levels(text: str, max_depth: int) -> object:
    """Parse JSON; arrays and objects deeper than ``max_depth`` are validated but become None.

    All numbers are parsed as floats. Raises ``ValueError`` unless the input is exactly one value.
    """
    stack, position = [[]], 0
    for token in _STRING_OR_BRACKET.finditer(text):
        if token[0] in ("[", "{"):
            stack[-1].append(text[position : token.start()])
            stack.append([])
            position = token.start()
        elif token[0] in ("]", "}") and len(stack) > 1:
            container_json = "".join([*stack.pop(), text[position : token.end()]])
            position = token.end()
            if len(stack) > max_depth:
                _load(container_json)
                container_json = " null "
            stack[-1].append(container_json)
    if len(stack) > 1:
        raise ValueError("An array or object is not closed")
    return _load("".join([*stack[0], text[position:]]))


def _load(text: str) -> object:
    return json.loads(text, parse_int=float, parse_constant=_reject_constant)


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")
