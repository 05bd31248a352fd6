"""Resolve the subset of a page's embedded CSS that controls text visibility and layout.

Only unconditional rules with a single tag, class or id selector are applied. If another rule, such
as a media query or descendant selector, might override one of them, both are ignored, so text is
kept when its visibility is ambiguous.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace

# The CSS properties used for text layout.
PROPERTIES = ("display", "visibility", "white-space")
# Specificity by selector prefix. Tag selectors have 0, and inline styles rank highest.
SPECIFICITY = {".": 1, "#": 2}
INLINE_SPECIFICITY = 3

COMMENT_OR_STRING_PATTERN = re.compile(
    r"""/\*.*?(?:\*/|\Z)|"[^"\n]*+"?|'[^'\n]*+'?""", re.DOTALL
)
UP_TO_BRACE_PATTERN = re.compile(r"([^{}]*+)([{}]|\Z)")
SIMPLE_SELECTOR_PATTERN = re.compile(r"[.#]?[\w-]++")
COMBINATOR_PATTERN = re.compile(r"[\s>+~]++")


@dataclass(frozen=True, order=True)
class Declaration:
    """A CSS property value, ranked in the cascade by importance, specificity, then source order."""

    important: bool
    specificity: int
    place: int
    value: str = field(compare=False)


class StyleSheet:
    """The combined rules of all ``<style>`` elements added so far."""

    def __init__(self) -> None:
        self._rules: dict[str, dict[str, Declaration]] = defaultdict(dict)
        self._possible_values: dict[tuple[str, str], set[str]] = defaultdict(set)
        self._place = 0

    def __bool__(self) -> bool:
        return bool(self._rules)

    def add(self, css: str, conditional: bool = False) -> None:
        """Parse and add a style sheet. Set ``conditional`` if it applies only to some media."""
        if not any(name in css.lower() for name in PROPERTIES):
            return
        for selectors, body, is_nested in _rules(css):
            self._place += 1
            declarations = _parse_declarations(body, 0, self._place)
            for selector in map(str.strip, selectors.split(",")):
                if (
                    conditional
                    or is_nested
                    or not SIMPLE_SELECTOR_PATTERN.fullmatch(selector)
                ):
                    self._add_possible(selector, declarations)
                else:
                    self._add_certain(_normalise_selector(selector), declarations)

    def style_of(self, tag: str, attributes: Mapping[str, str]) -> dict[str, str]:
        """Return an element's cascaded property values from the rules and its inline style."""
        if not self._rules and "style" not in attributes:
            return {}
        cascaded = _parse_declarations(
            attributes.get("style", ""), INLINE_SPECIFICITY, 0
        )
        classes = (f".{name}" for name in attributes.get("class", "").split())
        selectors = {tag, f"#{attributes.get('id', '')}", *classes}
        for selector in selectors & self._rules.keys():
            for name, declaration in self._rules[selector].items():
                _apply_cascade(cascaded, name, declaration)

        def is_unambiguous(name: str, decl: Declaration) -> bool:
            possible_values = (
                self._possible_values.get((sel, name), set())
                for sel in (*selectors, "*")
            )
            is_inline = decl.specificity == INLINE_SPECIFICITY
            return is_inline or all(
                values <= {decl.value} for values in possible_values
            )

        return {
            name: decl.value
            for name, decl in cascaded.items()
            if is_unambiguous(name, decl)
        }

    def _add_certain(
        self, selector: str, declarations: Mapping[str, Declaration]
    ) -> None:
        specificity = SPECIFICITY.get(selector[0], 0)
        for name, declaration in declarations.items():
            _apply_cascade(
                self._rules[selector],
                name,
                replace(declaration, specificity=specificity),
            )

    def _add_possible(
        self, selector: str, declarations: Mapping[str, Declaration]
    ) -> None:
        for subject in SIMPLE_SELECTOR_PATTERN.findall(
            COMBINATOR_PATTERN.split(selector)[-1]
        ) or ["*"]:
            for name, declaration in declarations.items():
                self._possible_values[_normalise_selector(subject), name].add(
                    declaration.value
                )


def _rules(css: str) -> Iterator[tuple[str, str, bool]]:
    """Yield each rule's selectors, its body, and whether it is nested in another rule."""
    selector_stack = []
    for text, brace in UP_TO_BRACE_PATTERN.findall(
        COMMENT_OR_STRING_PATTERN.sub("", css)
    ):
        if brace == "{":
            selector_stack.append(text.rpartition(";")[2])
        elif selector_stack:
            yield selector_stack.pop(), text, bool(selector_stack)


def _parse_declarations(
    body: str, specificity: int, source_order: int
) -> dict[str, Declaration]:
    cascaded = {}
    for raw_declaration in body.lower().split(";"):
        name, _, raw_value = map(str.strip, raw_declaration.partition(":"))
        if name in PROPERTIES:
            value, important, _ = map(str.strip, raw_value.partition("!"))
            _apply_cascade(
                cascaded,
                name,
                Declaration(bool(important), specificity, source_order, value),
            )
    return cascaded


def _apply_cascade(
    cascaded: dict[str, Declaration], name: str, declaration: Declaration
) -> None:
    cascaded[name] = max(declaration, cascaded.get(name, declaration))


def _normalise_selector(selector: str) -> str:
    """Lowercase tag selectors, which are case-insensitive, unlike class and id selectors."""
    return selector if selector[0] in SPECIFICITY else selector.lower()
