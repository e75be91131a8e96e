"""Evaluate the subset of CSS that controls text visibility and line breaks.

Rules with a simple selector (one tag, class or id, or a tag with one class or id) cascade as in a browser.
Other rules depend on the element's context or the display and are not evaluated. They never hide text, and if
one might make an element visible, the page's other rules can't hide it either. Resolving an element's style
takes a few lookups regardless of stylesheet size.
"""

import re
from collections.abc import Mapping

# Values that hide text, by CSS property.
HIDDEN_STYLES = {"display": {"none"}, "visibility": {"hidden", "collapse"}}

COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)|<!--|-->", re.DOTALL)
UP_TO_BRACE = re.compile(r"([^{}]*+)([{}]|\Z)")
DECLARATION = re.compile(
    r"""(?:^|;)\s*+(display|visibility|white-space)\s*+:\s*+
    (?!inherit|initial|revert|unset|var)([a-z-]++)\s*+(!\s*+important)?""",
    re.VERBOSE,
)
SIMPLE_SELECTOR = re.compile(r"([a-zA-Z][\w-]*+)?([.#][\w-]++)?")
NAME = re.compile(r"[.#:]?[\w-]++")
ARGUMENTS = re.compile(r"\([^()]*+\)|\[[^\[\]]*+\]")

# Specificity weights. A selector's specificity is the sum of the weights of its parts.
TAG, CLASS, ID, INLINE = 1, 2, 4, 8


class StyleSheet:
    """The CSS rules from all of a page's `style` elements, indexed by selector."""

    def __init__(self):
        self.rules: dict[str, dict[str, tuple[bool, int, int, str]]] = {}
        self.maybe_shown: set[tuple[str, str]] = set()
        self.count = 0

    def add(self, css: str, conditional: bool = False) -> None:
        """Parse a stylesheet and add its rules. Set `conditional` if it applies only to certain media."""
        open_blocks = []
        for text, brace in UP_TO_BRACE.findall(COMMENT.sub(" ", css)):
            if brace == "{":
                open_blocks.append(text.rpartition(";")[2])
            elif open_blocks:
                selectors = open_blocks.pop()
                declarations = _parse_declarations(text)
                is_context_dependent = (
                    conditional or bool(open_blocks) or "(" in selectors
                )
                for selector in selectors.split(",") if declarations else ():
                    self._add_rule(selector.strip(), declarations, is_context_dependent)

    def style_of(self, tag: str, attributes: Mapping[str, str]) -> dict[str, str]:
        """Return the cascaded value of each property from the stylesheet rules and the element's inline `style`."""
        if not self.rules and "style" not in attributes:
            return {}
        inline_style = _parse_declarations(attributes.get("style", ""))
        candidates = [
            ((important, INLINE, 0, value), name)
            for name, (important, value) in inline_style.items()
        ]
        qualifiers = [
            *(f".{name}" for name in attributes.get("class", "").split()),
            f"#{attributes.get('id', '')}",
        ]
        maybe_visible = {
            name
            for name in HIDDEN_STYLES
            for subject in (tag, *qualifiers)
            if (subject, name) in self.maybe_shown
        }
        for selector in (
            tag,
            *qualifiers,
            *(tag + qualifier for qualifier in qualifiers),
        ):
            for name, candidate in self.rules.get(selector, {}).items():
                if not (name in maybe_visible and candidate[-1] in HIDDEN_STYLES[name]):
                    candidates.append((candidate, name))
        return {name: candidate[-1] for candidate, name in sorted(candidates)}

    def _add_rule(
        self,
        selector: str,
        declarations: Mapping[str, tuple[bool, str]],
        is_context_dependent: bool,
    ) -> None:
        if not is_context_dependent and (match := SIMPLE_SELECTOR.fullmatch(selector)):
            tag, qualifier = match.groups("")
            specificity = (
                TAG * bool(tag)
                + CLASS * qualifier.startswith(".")
                + ID * qualifier.startswith("#")
            )
            rule, self.count = (
                self.rules.setdefault(tag.lower() + qualifier, {}),
                self.count + 1,
            )
            for name, (important, value) in declarations.items():
                rule[name] = max(
                    rule.get(name, ()), (important, specificity, self.count, value)
                )
        elif names := [
            name for name in NAME.findall(ARGUMENTS.sub("", selector)) if name[0] != ":"
        ]:
            subject = names[-1] if names[-1][0] in ".#" else names[-1].lower()
            visible_properties = (
                name
                for name in HIDDEN_STYLES
                if name in declarations
                and declarations[name][1] not in HIDDEN_STYLES[name]
            )
            self.maybe_shown.update((subject, name) for name in visible_properties)


def _parse_declarations(block: str) -> dict[str, tuple[bool, str]]:
    """Map each property to `(important, value)`. `!important` takes precedence, then the last declaration."""
    declarations = sorted(
        DECLARATION.findall(block.lower()), key=lambda declaration: bool(declaration[2])
    )
    return {name: (bool(important), value) for name, value, important in declarations}
