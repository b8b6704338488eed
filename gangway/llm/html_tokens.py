"""Linear-time HTML tokenizer that tolerates malformed markup.

The standard library's parser raises on some malformed pages and takes quadratic time on others.
"""

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

# Matches a comment, tag or declaration, any of which may be truncated at the end of the input.
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
# Inside raw text elements, only the element's own end tag is parsed as markup.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"(?=</{tag}[\s/>])|\Z", re.IGNORECASE)
    for tag in ("iframe", "noembed", "noframes", "script", "style", "textarea", "title")
}
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#\d{100,}+;?")


class Tag(NamedTuple):
    """A start tag, or an end tag if ``attributes`` is ``None``. Names are lowercase."""

    name: str
    attributes: dict[str, str] | None


def tokenize_html(page: str) -> Iterator[Tag | str]:
    """Yield tags and the unescaped text between them, skipping comments and raw text content."""
    page = _OVERSIZED_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", page)
    position = 0
    while match := _MARKUP_PATTERN.search(page, position):
        if match.start() > position:
            yield html.unescape(page[position : match.start()])
        (is_end_tag, name, raw_attrs), position = match.groups(), match.end()
        if not name:
            continue
        name = name.lower()
        if not is_end_tag:
            yield Tag(
                name,
                {
                    k.lower(): v.strip("\"'")
                    for k, v in _ATTRIBUTE_PATTERN.findall(raw_attrs)
                },
            )
        if is_end_tag or raw_attrs == "/" or raw_attrs.endswith((" /", '"/', "'/")):
            yield Tag(name, None)
        elif name in _RAW_TEXT_END_PATTERNS:
            position = _RAW_TEXT_END_PATTERNS[name].search(page, position).start()
    yield html.unescape(page[position:])
