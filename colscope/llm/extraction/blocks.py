"""Parse HTML into leaf blocks: text spans with no nested block elements, each with its tag path."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

from colscope.llm.extraction import markup

# A tag path is the set of steps (element categories) between the root and a block. Boilerplate inside a content
# container gets a separate "inner" step, to distinguish an article header from the page header, for example.
CONTAINERS = ("main", "article", "content")
STEPS = (
    *CONTAINERS,
    *markup.BOILERPLATE,
    *(f"inner {kind}" for kind in markup.BOILERPLATE),
    *markup.PLAIN_TAGS,
)

TagPath = frozenset[str]

_TAG_STEPS = {"main": "main", "article": "article"} | {
    tag: step
    for step, tags in (markup.BOILERPLATE_TAGS | markup.PLAIN_TAGS).items()
    for tag in tags.split()
}
_WORD_STEPS = dict.fromkeys(markup.CONTENT_WORDS, "content") | {
    word: step
    for step, words in markup.BOILERPLATE_WORDS.items()
    for word in words.split()
}
_BOILERPLATE = frozenset(markup.BOILERPLATE)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    rf"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
        | (?P<raw>{"|".join(markup.RAW_TAGS)})(?=[\s/>]).*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z)
        | (?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
        | [!?/][^>]*+>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Block(NamedTuple):
    """A leaf block's whitespace-normalised text, tag path and link density (fraction of characters in links)."""

    text: str
    path: TagPath
    link_share: float


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return the non-empty blocks in document order, recovering from malformed HTML roughly as a browser would."""
    parser, position = _BlockParser(), 0
    for match in _MARKUP.finditer(html):
        if match.start() > position:
            parser.add_text(html[position : match.start()])
        position = match.end()
        _, slash, tag, attributes = match.groups()
        if slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
    parser.add_text(html[position:])
    parser.finish_block()
    return parser.blocks


def _attribute_steps(attributes: str) -> set[str]:
    """Infer tag path steps from an element's class, id, role, itemprop and visibility."""
    steps = set()
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop"):
            for token in value.split():
                words = [word.lower() for word in _NAME_WORD.findall(token)]
                if markup.MODIFIER_WORDS.isdisjoint(words):
                    steps.update(
                        _WORD_STEPS[word] for word in words if word in _WORD_STEPS
                    )
        elif name == "hidden" or name == "style" and _INVISIBLE_STYLE.search(value):
            steps.add("hidden")
    return steps


def _element_steps(tag: str, attributes: str) -> set[str]:
    """Return an element's tag path steps. Boilerplate takes precedence, so "comment-content" counts as a comment."""
    steps = (
        _attribute_steps(attributes)
        if attributes and tag not in ("html", "body", "main")
        else set()
    )
    if tag in _TAG_STEPS:
        steps.add(_TAG_STEPS[tag])
    return steps if steps.isdisjoint(_BOILERPLATE) else steps.difference(CONTAINERS)


class _Element(NamedTuple):
    tag: str
    path: TagPath
    is_block: bool
    is_shown: bool


class _BlockParser:
    """Tracks the stack of open elements and buffers the text of the current block."""

    def __init__(self):
        self.blocks: list[Block] = []
        self._stack = [_Element("", frozenset(), True, True)]
        self._open = Counter()
        self._texts: list[str] = []
        self._linked_chars = 0

    def add_text(self, text: str) -> None:
        if self._stack[-1].is_shown:
            self._texts.append(unescape(text))
            if self._open["a"]:
                self._linked_chars += len(self._texts[-1])

    def finish_block(self) -> None:
        if self._texts:
            raw = "".join(self._texts)
            if text := " ".join(raw.split()):
                self.blocks.append(
                    Block(text, self._stack[-1].path, self._linked_chars / len(raw))
                )
            self._texts, self._linked_chars = [], 0

    def start(self, tag: str, attributes: str) -> None:
        is_self_closing = (
            attributes.endswith("/") and tag not in markup.BLOCK_TAGS and tag != "a"
        )
        if tag in markup.VOID_TAGS or is_self_closing:
            self._mark_gap(tag)
            return
        self._end_implied(tag)
        parent = self._stack[-1]
        steps = _element_steps(tag, attributes)
        is_block = (
            tag in markup.BLOCK_TAGS
            or not steps.isdisjoint(_BOILERPLATE)
            and not self._is_in_code()
        )
        path = parent.path
        if is_block:
            self.finish_block()
            in_container = not path.isdisjoint(CONTAINERS)
            path = path.union(
                f"inner {step}" if in_container and step in _BOILERPLATE else step
                for step in steps
            )
        self._stack.append(
            _Element(
                tag,
                path,
                is_block,
                parent.is_shown and tag not in markup.NON_RENDERED_TAGS,
            )
        )
        self._open[tag] += 1

    def end(self, tag: str) -> None:
        if not self._open[tag]:
            self._mark_gap(tag)
            return
        can_close_blocks = tag in markup.BLOCK_TAGS or tag in markup.NON_RENDERED_TAGS
        while can_close_blocks or self._stack[-1].tag not in markup.BLOCK_TAGS:
            if self._stack[-1].is_block:
                self.finish_block()
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                return

    def _is_in_code(self) -> bool:
        """Return whether the parser is inside code, where classes such as "comment" are only syntax highlighting."""
        return bool(self._open["pre"] or self._open["code"])

    def _mark_gap(self, tag: str) -> None:
        """Add a space for ``br`` and block tags, which separate words even when they open or close no element."""
        if tag == "br" or tag in markup.BLOCK_TAGS:
            self.add_text(" ")

    def _end_implied(self, tag: str) -> None:
        if self._open["p"] and tag in markup.PARAGRAPH_CLOSING_TAGS:
            self.end("p")
        if tag in markup.IMPLIED_END_TAGS:
            closable, scope_tags = markup.IMPLIED_END_TAGS[tag]
            if any(self._open[name] for name in closable):
                open_tags = (element.tag for element in reversed(self._stack))
                if (
                    nearest := next(
                        name
                        for name in open_tags
                        if name in closable or name in scope_tags
                    )
                ) in closable:
                    self.end(nearest)
