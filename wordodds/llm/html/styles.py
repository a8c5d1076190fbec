"""Resolve the CSS cascade of a page's embedded style sheets and inline styles for properties that affect its text.

A rule is *unconditional* if its selector consists only of a tag, classes and an id, and no media query restricts it.
Other rules depend on context that is not available here, so they are handled conservatively in favor of keeping text:
they never hide an element, but can prevent one that matches their rightmost compound selector from being hidden.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

PROPERTIES = ("display", "text-align", "visibility", "white-space")
HIDING_VALUES = {"display": ("none",), "visibility": ("collapse", "hidden")}

_DECLARATION = re.compile(
    rf"(?:^|;)\s*+({'|'.join(PROPERTIES)})\s*+:\s*+([a-z-]++)([^;!]*+!\s*+important)?"
)
# Comments and non-style elements are matched only so that style sheets nested inside them are skipped.
_RAW_CONTENT = re.compile(
    r"<!--.*?(?:-->|\Z)|<(noscript|script|style|template|textarea)(\s[^<>]*+)?>(.*?)(?:</\1|\Z)",
    re.I | re.S,
)
_MEDIA_ATTRIBUTE = re.compile(r"""\smedia\s*+=\s*+("[^"]*|'[^']*|\S*)""", re.I)
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.S)
_SELECTOR_ARGUMENTS = re.compile(r"\([^()]*+\)|\[[^\[\]]*+\]")
_COMBINATOR = re.compile(r"[\s>+~]+")
_COMPOUND_SELECTOR = re.compile(r"[\w-]*+(?:[.#][\w-]++)*+")
_SIMPLE_SELECTOR = re.compile(r"[.#]?[\w-]+")

_SCREEN_MEDIA_QUERY = re.compile(r"@media\s*+(?:all|(?:only\s++)?screen)?", re.I)
_NON_SCREEN_MEDIA_QUERY = re.compile(r"@media\s*+(?:only\s++)?(?:print|speech)", re.I)
_INLINE_SPECIFICITY = (1, 0, 0, 0)


@dataclass(slots=True)
class _SelectorRules:
    """Merged CSS declarations for the elements that match one set of simple selectors."""

    # Highest-priority unconditional declaration per property: (importance, specificity, source order, value).
    strongest: dict[str, tuple] = field(default_factory=dict)
    may_show: set[str] = field(default_factory=set)


def _parse_screen_rules(stylesheet: str, media: str) -> Iterator[tuple[bool, str, str]]:
    """Yield ``(always_applies, selectors, declarations)`` for each rule that may apply to screen media."""
    # For each open block: its prelude (selectors or condition), and whether its enclosing blocks always or never apply.
    stack = [(f"@media {media}".strip(), True, False)]
    tokens = re.split("([{}])", _COMMENT.sub(" ", stylesheet))
    for text, brace in zip(tokens[::2], tokens[1::2]):
        prelude, always_applies, never_applies = stack[-1]
        if brace == "{":
            inherited_flags = always_applies and bool(
                _SCREEN_MEDIA_QUERY.fullmatch(prelude)
            ), never_applies or bool(_NON_SCREEN_MEDIA_QUERY.fullmatch(prelude))
            stack.append((text.rpartition(";")[2].strip(), *inherited_flags))
        elif len(stack) > 1:
            stack.pop()
            if not never_applies:
                yield always_applies, prelude, text


def _keep_highest_priority(
    declarations: dict[str, tuple], name: str, declaration: tuple
) -> None:
    declarations[name] = max(declarations.get(name, ()), declaration)


class StyleCascade:
    """Resolves styles from all ``style`` elements anywhere in a page. External style sheets are not fetched."""

    def __init__(self, html: str):
        # Index rules by their last simple selector, so each element is only checked against rules that might match.
        self._rules: dict[str, dict[frozenset[str], _SelectorRules]] = defaultdict(
            lambda: defaultdict(_SelectorRules)
        )
        self._n_declarations = 0
        for tag, attributes, content in _RAW_CONTENT.findall(html):
            if tag.lower() == "style":
                media = _MEDIA_ATTRIBUTE.search(attributes)
                for always_applies, selectors, body in _parse_screen_rules(
                    content, media[1].lstrip("\"'") if media else ""
                ):
                    self._add(selectors, body, always_applies)

    def _add(self, selectors: str, body: str, always_applies: bool) -> None:
        declarations = {
            (name, bool(important)): value
            for name, value, important in _DECLARATION.findall(body.lower())
        }
        for selector in (
            _SELECTOR_ARGUMENTS.sub(":", selectors).split(",") if declarations else ()
        ):
            compound = _COMPOUND_SELECTOR.match(
                _COMBINATOR.split(selector.strip())[-1]
            )[0]
            simple_selectors = _SIMPLE_SELECTOR.findall(compound) or ["*"]
            rules = self._rules[simple_selectors[-1]][frozenset(simple_selectors)]
            specificity = (
                0,
                compound.count("#"),
                compound.count("."),
                len(simple_selectors),
            )
            for (name, important), value in declarations.items():
                self._n_declarations += 1
                if always_applies and compound and compound == selector.strip():
                    _keep_highest_priority(
                        rules.strongest,
                        name,
                        (important, specificity, self._n_declarations, value),
                    )
                elif name in HIDING_VALUES and value not in HIDING_VALUES[name]:
                    rules.may_show.add(name)

    def _fitting(
        self, tag: str, attributes: Mapping[str, str | None]
    ) -> Iterator[_SelectorRules]:
        classes = (f".{name}" for name in (attributes.get("class") or "").split())
        simple_selectors = {"*", tag, f"#{attributes.get('id') or ''}", *classes}
        for selector in simple_selectors & self._rules.keys():
            yield from (
                rules
                for required, rules in self._rules[selector].items()
                if required <= simple_selectors
            )

    def style_of(
        self, tag: str, attributes: Mapping[str, str | None]
    ) -> dict[str, str]:
        """Return the cascaded value of each property in `PROPERTIES` that is set on the element."""
        cascaded, may_show = {}, set()
        for rules in self._fitting(tag, attributes) if self._rules else ():
            may_show |= rules.may_show
            for name, declaration in rules.strongest.items():
                _keep_highest_priority(cascaded, name, declaration)
        for name in may_show & cascaded.keys():
            if cascaded[name][-1] in HIDING_VALUES[name]:
                del cascaded[name]
        if inline_style := attributes.get("style"):
            for source_order, (name, value, important) in enumerate(
                _DECLARATION.findall(inline_style.lower())
            ):
                _keep_highest_priority(
                    cascaded,
                    name,
                    (bool(important), _INLINE_SPECIFICITY, source_order, value),
                )
        return {name: declaration[-1] for name, declaration in cascaded.items()}
