"""Parse SPDX license expressions with the shunting-yard algorithm and evaluate their terms."""

import re
from dataclasses import dataclass

# Categories of license terms, ordered from least to most restrictive.
TERMS = (
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "unknown",
    "restricted",
    "proprietary",
)

# Maps each license family (an SPDX identifier prefix) to its terms.
TERMS_BY_FAMILY = {
    "0bsd": "public-domain",
    "cc0": "public-domain",
    "unlicense": "public-domain",
    "apache": "permissive",
    "bsd": "permissive",
    "bsl": "permissive",
    "cc-by": "permissive",
    "isc": "permissive",
    "mit": "permissive",
    "zlib": "permissive",
    "cddl": "weak-copyleft",
    "epl": "weak-copyleft",
    "lgpl": "weak-copyleft",
    "mpl": "weak-copyleft",
    "agpl": "copyleft",
    "cc-by-sa": "copyleft",
    "eupl": "copyleft",
    "gfdl": "copyleft",
    "gpl": "copyleft",
    "busl": "restricted",
    "cc-by-nc": "restricted",
    "cc-by-nd": "restricted",
    "proprietary": "proprietary",
}

# Prefixes of the SPDX exceptions that allow linking without triggering copyleft.
_LINKING_EXCEPTIONS = (
    "classpath-",
    "font-",
    "gcc-",
    "linux-syscall-",
    "llvm-",
    "universal-foss-",
)

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN_PATTERN = re.compile(r"[ \t]*([()]|[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?)")


@dataclass(frozen=True)
class LicenseEvaluation:
    """The license families in an expression and the least restrictive terms that satisfy it."""

    labels: tuple[str, ...]
    terms: str


def to_postfix(expression: str) -> list[str]:
    """Return lowercase tokens in postfix order, or raise ValueError if the expression is invalid.

    Trailing text after a complete expression, such as a comment terminator, is ignored.
    """
    output = []
    stack = []
    expects_operand = True
    position = 0
    expression = expression.lower()
    while match := _TOKEN_PATTERN.match(expression, position):
        token, position = match[1], match.end()
        if expects_operand:
            if token == ")" or token in _PRECEDENCE:
                raise ValueError(f"a licence is missing before {token!r}")
            (stack if token == "(" else output).append(token)
            expects_operand = token == "("
        elif token in _PRECEDENCE:
            while stack and _PRECEDENCE.get(stack[-1], 0) >= _PRECEDENCE[token]:
                output.append(stack.pop())
            stack.append(token)
            expects_operand = True
        else:
            while stack and stack[-1] != "(":
                output.append(stack.pop())
            if token != ")" or not stack:
                break
            stack.pop()
    if expects_operand or "(" in stack:
        raise ValueError("the expression is incomplete")
    return output + stack[::-1]


def evaluate_expression(expression: str) -> LicenseEvaluation:
    """Return the license families and effective terms of an SPDX expression.

    OR takes the less restrictive terms and AND the more restrictive. WITH relaxes copyleft to
    weak copyleft if it names a linking exception.
    """
    labels, stack = set(), []

    def resolve_rank(operand: str | int) -> int:
        if isinstance(operand, int):
            return operand
        labels.add(family := get_license_family(operand))
        return TERMS.index(TERMS_BY_FAMILY.get(family, "unknown"))

    for token in to_postfix(expression):
        if token not in _PRECEDENCE:
            stack.append(token)
            continue
        right, left = stack.pop(), stack.pop()
        if token != "with":
            stack.append(
                (min if token == "or" else max)(resolve_rank(left), resolve_rank(right))
            )
        elif isinstance(left, int) or isinstance(right, int):
            raise ValueError("WITH joins one licence and one exception")
        elif TERMS[resolve_rank(left)] == "copyleft" and right.startswith(
            _LINKING_EXCEPTIONS
        ):
            stack.append(TERMS.index("weak-copyleft"))
        else:
            stack.append(resolve_rank(left))
    terms = TERMS[resolve_rank(stack.pop())]
    return LicenseEvaluation(tuple(sorted(labels)), terms)


def get_license_family(identifier: str) -> str:
    """Return the family of a lowercase identifier by longest prefix match, or "other"."""
    padded = f"{identifier.rstrip('+')}-"
    matches = (name for name in TERMS_BY_FAMILY if padded.startswith(f"{name}-"))
    return max(matches, key=len, default="other")
