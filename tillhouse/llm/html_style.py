"""Support for the subset of CSS that controls text visibility and line breaks."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

from tillhouse.llm.html_tree import Element

# The simple selectors that match an element: its tag, each ``.class`` and its ``#id``.
SelectorNames = frozenset[str]

# The selector names of each element from the document root down to a given element.
Path = tuple[SelectorNames, ...]

_DECLARATION_PATTERN = re.compile(
    r"(?:^|;)\s*(display|visibility|white-space)\s*:\s*([\w-]+)(\s*!\s*important)?"
)
_COMPOUND_SELECTOR_PATTERN = re.compile(r"(?:\*|([a-zA-Z][\w-]*))?((?:[.#][\w-]+)*)")

# Commas in brackets, as in ``:not(a, b, c)``, do not separate selectors.
_BRACKETED_PATTERN = re.compile(r"\([^()]*\)|\[[^\[\]]*\]")


class _Rule(NamedTuple):
    """A CSS rule whose selector ``steps`` run from the styled element up through its ancestors.

    Each step holds the required names and whether they must match at the very next level.
    """

    precedence: tuple[int, ...]
    steps: list[tuple[SelectorNames, bool]]
    declarations: list[tuple[str, str, str]]

    def matches(self, path: Path) -> bool:
        levels = [len(path)]
        for names, is_direct in self.steps:
            candidate_levels = (
                [level - 1 for level in levels if level]
                if is_direct
                else range(max(levels))
            )
            if not (
                levels := [level for level in candidate_levels if names <= path[level]]
            ):
                return False
        return True


class StyleSheet:
    """A stylesheet supporting tag, class and ID selectors with descendant and child combinators.

    Other selectors, and rules inside at-rules, depend on user state or the device and are ignored.
    """

    def __init__(self, source: str):
        self._rules_by_name: defaultdict[str, list[_Rule]] = defaultdict(list)
        for source_order, (selector, declarations) in enumerate(
            _parse_layout_rules(source)
        ):
            if steps := _parse_selector(selector):
                prefixes = [name[0] for names, _ in steps for name in names]
                rule = _Rule(
                    (
                        prefixes.count("#"),
                        prefixes.count("."),
                        len(prefixes),
                        source_order,
                    ),
                    steps,
                    declarations,
                )
                # IDs sort before classes and classes before tags, so each rule is indexed by its most selective name.
                self._rules_by_name[min(steps[0][0], default="*")].append(rule)

    def style(self, element: Element, parent_path: Path) -> tuple[dict[str, str], Path]:
        """Return the cascaded value of each layout property and the path to pass to the element's children."""
        path, declarations = parent_path, []
        if self._rules_by_name:
            path = (*parent_path, _names(element))
            rules = (
                rule
                for name in ("*", *path[-1])
                for rule in self._rules_by_name.get(name, ())
            )
            declarations = [
                decl
                for rule in sorted(rules)
                if rule.matches(path)
                for decl in rule.declarations
            ]
        if inline_style := element.attributes.get("style"):
            declarations += _DECLARATION_PATTERN.findall(inline_style.lower())
        important = {
            name: value for name, value, is_important in declarations if is_important
        }
        return {name: value for name, value, _ in declarations} | important, path


def build_element_path(*elements: Element) -> Path:
    """Build a path from nested elements, outermost first."""
    return tuple(map(_names, elements))


def _names(element: Element) -> SelectorNames:
    classes = (element.attributes.get("class") or "").split()
    return frozenset(
        [
            element.tag,
            f"#{element.attributes.get('id') or ''}",
            *(f".{name}" for name in classes),
        ]
    )


def _parse_layout_rules(
    source: str,
) -> Iterator[tuple[str, list[tuple[str, str, str]]]]:
    """Yield each top-level selector that sets a layout property, along with its layout declarations."""
    tokens = re.split(r"([{}])", re.sub(r"(?s)/\*.*?(?:\*/|$)|<!--|-->", "", source))
    depth = 0
    for i in range(1, len(tokens), 2):
        if (
            tokens[i] == "{"
            and depth == 0
            and (declarations := _DECLARATION_PATTERN.findall(tokens[i + 1].lower()))
        ):
            selectors = _BRACKETED_PATTERN.sub("()", tokens[i - 1].rpartition(";")[2])
            for selector in selectors.split(","):
                yield selector, declarations
        depth = max(0, depth + (1 if tokens[i] == "{" else -1))


def _parse_selector(selector: str) -> list[tuple[SelectorNames, bool]]:
    """Parse a selector into right-to-left matching steps, or return an empty list if it is unsupported."""
    steps, is_direct = [], True
    for part in reversed(selector.replace(">", " > ").split()):
        if compound_match := _COMPOUND_SELECTOR_PATTERN.fullmatch(part):
            tag, qualifiers = compound_match.groups("")
            steps.append(
                (
                    frozenset(
                        [*tag.lower().split(), *re.findall(r"[.#][\w-]+", qualifiers)]
                    ),
                    is_direct,
                )
            )
        elif part != ">" or not steps:
            return []
        is_direct = part == ">"
    return steps
