"""Parse and score license expressions such as "(MIT OR GPL-2.0+) AND Apache-2.0 WITH LLVM-exception"."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

# Restrictiveness of each license family, from 0 to 1. Labels are matched to a family by longest prefix.
RESTRICTION_SCORES = {
    **dict.fromkeys(["cc0", "public-domain", "unlicense", "0bsd"], 0.0),
    **dict.fromkeys(["mit", "bsd", "isc", "zlib"], 0.1),
    **dict.fromkeys(["apache", "cc-by"], 0.2),
    **dict.fromkeys(["mpl", "epl", "lgpl"], 0.4),
    **dict.fromkeys(["gpl", "gfdl", "cc-by-sa"], 0.6),
    "agpl": 0.7,
    **dict.fromkeys(["cc-by-nc", "cc-by-nd"], 0.9),
    "all-rights-reserved": 1.0,
}
UNKNOWN_RESTRICTION = 0.8
_EXCEPTION_DISCOUNT = 0.75

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[ \t]*([()]|[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?)")
_VERSION_DETAIL = re.compile(r"(\.0)?(\+|-only|-or-later)?$")


@dataclass(frozen=True)
class LicenseTerms:
    """A normalized license `expression`, its license `labels`, and the lowest `restriction` score it allows."""

    expression: str
    labels: frozenset[str]
    restriction: float


def restriction_of(label: str) -> float:
    families = [
        family for family in RESTRICTION_SCORES if f"{label}-".startswith(f"{family}-")
    ]
    return (
        RESTRICTION_SCORES[max(families, key=len)] if families else UNKNOWN_RESTRICTION
    )


def evaluate(text: str, start: int = 0) -> LicenseTerms | None:
    """Evaluate the expression at offset `start` of lowercase `text`. Return None if it is missing or malformed.

    OR takes the less restrictive score, AND takes the more restrictive one, and WITH applies an exception discount.
    """
    postfix = _to_postfix(_tokenize(text, start))
    if postfix is None:
        return None
    stack: list[LicenseTerms] = []
    for token in postfix:
        if token not in _PRECEDENCE:
            label = _VERSION_DETAIL.sub("", token, count=1)
            stack.append(LicenseTerms(token, frozenset([label]), restriction_of(label)))
            continue
        right, left = stack.pop(), stack.pop()
        expression = f"({left.expression} {token.upper()} {right.expression})"
        if token != "with":
            combine = min if token == "or" else max
            stack.append(
                LicenseTerms(
                    expression,
                    left.labels | right.labels,
                    combine(left.restriction, right.restriction),
                )
            )
        elif left.expression.startswith("(") or right.expression.startswith("("):
            return None
        else:
            stack.append(
                LicenseTerms(
                    expression, left.labels, left.restriction * _EXCEPTION_DISCOUNT
                )
            )
    return stack[0]


def _tokenize(text: str, position: int) -> Iterator[str]:
    while match := _TOKEN.match(text, position):
        yield match[1]
        position = match.end()


def _to_postfix(tokens: Iterator[str]) -> list[str] | None:
    """Convert tokens to postfix order with the shunting-yard algorithm.

    Parsing stops at the first token that cannot continue the expression, such as trailing prose.
    """
    output: list[str] = []
    operator_stack: list[str] = []
    expects_operand, paren_depth = True, 0
    for token in tokens:
        if expects_operand:
            if token in _PRECEDENCE or token == ")":
                return None
            expects_operand = token == "("
            paren_depth += expects_operand
            (operator_stack if expects_operand else output).append(token)
        elif token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expects_operand = True
        elif token == ")" and paren_depth:
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
            paren_depth -= 1
        else:
            break
    return None if expects_operand or paren_depth else output + operator_stack[::-1]
