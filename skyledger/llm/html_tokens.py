"""Tokenize an HTML page into a tree of block elements and text tokens. Inline elements are merged into the text."""

import html
import re
from typing import NamedTuple

TEXT_LABEL = "#text"

# HTML phrasing elements, which do not end a text block.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark nobr picture q rp rt "
    "ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_INLINE_TAGS = frozenset("img input source wbr".split())
# Void elements and elements with optional tags. They end a text block but create no token.
_BREAK_TAGS = frozenset(
    "area base body br col embed head hr html link meta param track".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_CONTAINER_TAGS = frozenset("div section table td tr".split())
# Elements whose content is never rendered as prose.
_SKIPPED_TAGS_PATTERN = (
    "button|iframe|noscript|script|select|style|svg|template|textarea|title"
)
_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP_RE = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|({_SKIPPED_TAGS_PATTERN})(?![\w-]){_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?|[!?][^>]*+>?)",
    re.DOTALL | re.IGNORECASE,
)
_LABEL_ATTRIBUTE_RE = re.compile(
    r"""\s(?:class|id|role)\s*=\s*(?:"([^"]*)|'([^']*)|(\S+))"""
)
_LABEL_WORD_RE = re.compile("(?<![a-z0-9])([a-z]+)[0-9]*(?![a-z0-9])")
_HIDDEN_RE = re.compile(
    r"""(?:^|["'])\s+hidden(?![\w-])|display:\s*none|aria-hidden=.?true"""
)
_ADVERT_RE = re.compile(
    r"""\sclass\s*=\s*(?:["'][^"']*?)?\b(?:ads?|adsbygoogle|advert\w*|sponsored)\b"""
)
# Modifier classes such as "has-sidebar" or "tag-cookies", which describe an element's state or topic, not its role.
_MODIFIER_RE = re.compile(
    r"(?<![a-z0-9])(?:category|has|no|tag|topic|with|without)[-_]\S+"
)
_OVERLONG_CHAR_REF_RE = re.compile(r"&#[0-9]{20,};?")
_MAX_DEPTH = 100


class Token(NamedTuple):
    """An element with its child tokens, or a ``TEXT_LABEL`` block with ``linked`` characters of link text.

    An element's label is its tag plus the words in its class, id and role, with numbers stripped: ``div.post``.
    Containers often lack a descriptive name, so their label ends with the tag of their first text: ``div.post:h1``.
    """

    label: str
    children: list["Token"]
    text: str = ""
    linked: int = 0


def tokenize(page: str) -> Token:
    """Parse HTML, however malformed, into a token tree.

    Elements beyond the maximum depth are treated as breaks and keep their text. Text in hidden or advert inline
    elements is dropped up to their end tag, or to the end of the block if they are not closed.
    """
    root = Token("html", [])
    open_elements, open_tags = [root], [""]
    text_runs, link_chars, in_link = [], 0, False
    skip_tag, skip_depth = "", 0
    segments = _MARKUP_RE.split(page) + [None, "/", "html", ""]
    for run, closing, tag, attributes in zip(
        segments[0::5], segments[2::5], segments[3::5], segments[4::5]
    ):
        if run and not skip_depth:
            text_runs.append(
                html.unescape(_OVERLONG_CHAR_REF_RE.sub("�", run))
                if "&" in run
                else run
            )
            link_chars += in_link * len(text_runs[-1].strip())
        tag = tag and tag.lower()
        if tag == "a":
            in_link = not closing and "href" in attributes.lower()
        if skip_depth and tag == skip_tag:
            skip_depth += -1 if closing else 1
        elif attributes and not skip_depth and _is_hidden_or_advert(tag, attributes):
            skip_tag, skip_depth = tag, 1
        if not tag or tag in _INLINE_TAGS:
            continue
        if text := " ".join("".join(text_runs).split()):
            open_elements[-1].children.append(
                Token(TEXT_LABEL, [], text, min(link_chars, len(text)))
            )
            in_link = False
        text_runs, link_chars, skip_depth = [], 0, 0
        if closing and tag in open_tags:
            depth = len(open_tags) - 1 - open_tags[::-1].index(tag)
            del open_elements[depth:], open_tags[depth:]
        elif not closing and tag not in _BREAK_TAGS and not attributes.endswith("/"):
            while open_tags[-1] == "p" or open_tags[-1] in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                del open_elements[-1], open_tags[-1]
            if len(open_tags) < _MAX_DEPTH:
                open_elements[-1].children.append(
                    Token(_build_label(tag, attributes) if attributes else tag, [])
                )
                open_elements.append(open_elements[-1].children[-1])
                open_tags.append(tag)
    return _label_with_leading_tags(root)[0]


def _is_hidden_or_advert(tag: str, attributes: str) -> bool:
    can_contain_text = (
        tag in _INLINE_TAGS
        and tag not in _VOID_INLINE_TAGS
        and not attributes.endswith("/")
    )
    return can_contain_text and bool(
        _HIDDEN_RE.search(attributes) or _ADVERT_RE.search(attributes)
    )


def _label_with_leading_tags(token: Token) -> tuple[Token, str]:
    """Suffix each container's label with the tag of its first text. Return the element and its own leading tag."""
    tag = token.label.partition(".")[0]
    leading_tag = ""
    for i, child in enumerate(token.children):
        token.children[i], text_tag = (
            (child, tag)
            if child.label == TEXT_LABEL
            else _label_with_leading_tags(child)
        )
        leading_tag = leading_tag or text_tag
    return (
        Token(f"{token.label}:{leading_tag}", token.children)
        if tag in _CONTAINER_TAGS
        else token
    ), leading_tag


def _build_label(tag: str, attributes: str) -> str:
    """Build an element's label. Headings omit class, id and role because their ids tend to repeat their text."""
    attributes = re.sub("(?<=[a-z])(?=[A-Z][a-z])", "-", attributes).lower()
    names = (
        ""
        if re.fullmatch("h[1-6]", tag)
        else " ".join(map("".join, _LABEL_ATTRIBUTE_RE.findall(attributes)))
    )
    words = {
        *_LABEL_WORD_RE.findall(_MODIFIER_RE.sub("", names)),
        *(["hidden"] if _HIDDEN_RE.search(attributes) else []),
    }
    return ".".join([tag, *sorted(words)])
