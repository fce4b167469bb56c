"""Parse SPDX license expressions, such as ``(MIT OR ISC) AND GPL-2.0 WITH Classpath-exception``."""

from __future__ import annotations

import re
from collections.abc import Iterable
from enum import IntEnum
from typing import NamedTuple

PRECEDENCE = {"or": 1, "and": 2, "with": 3}


class LicenseCategory(IntEnum):
    """License categories, ordered from least to most restrictive."""

    PUBLIC_DOMAIN = 0
    PERMISSIVE = 1
    WEAK_COPYLEFT = 2
    COPYLEFT = 3
    RESTRICTED = 4
    UNKNOWN = 5
    PROPRIETARY = 6


# License families, named by their identifier prefix.
FAMILIES_BY_CATEGORY = {
    LicenseCategory.PUBLIC_DOMAIN: ("cc0", "unlicense", "public-domain"),
    LicenseCategory.PERMISSIVE: (
        "mit",
        "apache",
        "bsd",
        "0bsd",
        "isc",
        "zlib",
        "bsl",
        "artistic",
        "cc-by",
    ),
    LicenseCategory.WEAK_COPYLEFT: ("lgpl", "mpl", "epl", "cddl"),
    LicenseCategory.COPYLEFT: ("gpl", "agpl", "gfdl", "eupl", "odbl", "cc-by-sa"),
    LicenseCategory.RESTRICTED: ("cc-by-nc", "cc-by-nd", "cc-by-nc-sa", "cc-by-nc-nd"),
    LicenseCategory.PROPRIETARY: ("proprietary",),
}
# Exceptions that let other code link to a copyleft work.
LINKING_EXCEPTIONS = ("classpath-exception", "gcc-exception", "linux-syscall-note")

_CATEGORY_BY_FAMILY = {
    family: category
    for category, families in FAMILIES_BY_CATEGORY.items()
    for family in families
}
_FAMILY_RE = re.compile(
    f"(?:{'|'.join(sorted(_CATEGORY_BY_FAMILY, key=len, reverse=True))})(?=v?[0-9]|[-+]|$)"
)


class EvaluatedExpression(NamedTuple):
    """A canonical expression, its license families and its least restrictive applicable category."""

    expression: str
    families: frozenset[str]
    terms: LicenseCategory
    operator: str | None = None


def evaluate_expression(tokens: Iterable[str]) -> EvaluatedExpression:
    """Evaluate lowercase identifiers, operators and parentheses. Raises ValueError if malformed.

    OR allows either license, so the less restrictive category applies. AND requires both, so the
    more restrictive one applies. WITH a linking exception, copyleft becomes weak copyleft.
    """
    stack: list[EvaluatedExpression] = []
    for token in to_postfix(tokens):
        if token in PRECEDENCE:
            right = stack.pop()
            stack.append(_apply_operator(token, stack.pop(), right))
        else:
            family = match[0] if (match := _FAMILY_RE.match(token)) else "other"
            stack.append(
                EvaluatedExpression(
                    token,
                    frozenset([family]),
                    _CATEGORY_BY_FAMILY.get(family, LicenseCategory.UNKNOWN),
                )
            )
    return stack.pop()


def to_postfix(tokens: Iterable[str]) -> list[str]:
    """Convert infix to postfix (shunting-yard), validating that operands and operators alternate."""
    output = []
    operator_stack = []
    expects_operand = True
    for token in tokens:
        if expects_operand == (token in PRECEDENCE or token == ")"):
            raise ValueError(f"Unexpected {token!r} in a licence expression")
        if token == "(":
            operator_stack.append(token)
        elif expects_operand:
            output.append(token)
        else:
            while operator_stack and PRECEDENCE.get(
                operator_stack[-1], 0
            ) >= PRECEDENCE.get(token, 1):
                output.append(operator_stack.pop())
            if token != ")":
                operator_stack.append(token)
            elif operator_stack:
                operator_stack.pop()
            else:
                raise ValueError(
                    "A licence expression closes a parenthesis that is not open"
                )
        expects_operand = token in PRECEDENCE or token == "("
    if expects_operand or "(" in operator_stack:
        raise ValueError("A licence expression is unfinished")
    return output + operator_stack[::-1]


def _apply_operator(
    operator: str, left: EvaluatedExpression, right: EvaluatedExpression
) -> EvaluatedExpression:
    def format_operand(operand: EvaluatedExpression) -> str:
        needs_parentheses = (
            PRECEDENCE.get(operand.operator, PRECEDENCE[operator])
            < PRECEDENCE[operator]
        )
        return f"({operand.expression})" if needs_parentheses else operand.expression

    expression = f"{format_operand(left)} {operator.upper()} {format_operand(right)}"
    if operator != "with":
        category = (min if operator == "or" else max)(left.terms, right.terms)
        return EvaluatedExpression(
            expression, left.families | right.families, category, operator
        )
    if left.operator or right.operator:
        raise ValueError("WITH must join one licence and one exception")
    linking_exception_applies = (
        left.terms is LicenseCategory.COPYLEFT
        and right.expression.startswith(LINKING_EXCEPTIONS)
    )
    category = (
        LicenseCategory.WEAK_COPYLEFT if linking_exception_applies else left.terms
    )
    return EvaluatedExpression(expression, left.families, category, operator)
