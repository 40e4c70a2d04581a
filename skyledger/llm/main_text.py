"""Identify the slots of a host's wrapper that contain the article, and extract their text from a page.

Classification relies on wrapper statistics: text that is identical on enough distinct pages is template text, a slot
with high link density is a menu, and the article is the element whose own slots contain the most prose. Element
labels only confirm or rule out candidates.
"""

import re
from collections import Counter
from collections.abc import Iterator

from skyledger.llm.html_tokens import TEXT_LABEL, Token
from skyledger.llm.wrappers import Wrapper

# Tags and class, id and role keywords that indicate boilerplate around an article.
_BOILERPLATE_WORDS = (
    "ad ads advert advertisement advertising alert alertdialog aside banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog discussion disqus footer form gdpr header "
    "hidden masthead menu modal nav navigation newsletter notice pager pagination popup promo related replies reply "
    "respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget"
)
# A keyword may have a position prefix or a container suffix: "topnav", "commentlist".
_BOILERPLATE_RE = re.compile(
    f"(?:bottom|left|main|page|right|site|top)?(?:{_BOILERPLATE_WORDS.replace(' ', '|')})"
    "(?:area|bar|block|box|container|links|list|section|slot|unit|wrap|wrapper)?"
)
# Tags and keywords that indicate the article itself.
_ARTICLE_WORDS = frozenset("article content entry main post story".split())
# Tags that divide an article rather than contain one.
_TEXT_BLOCK_TAGS = frozenset(
    "blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)

# Minimum number and fraction of a host's distinct pages on which template text must appear.
_MIN_TEMPLATE_PAGES = 3
_MIN_TEMPLATE_FRACTION = 1 / 3
_TEMPLATE_WEIGHT = 0.1
_NESTED_WEIGHT = 0.4
# Penalty for containers with a static heading, which is typical of comment and teaser sections.
_CAPTIONED_WEIGHT = 0.25
# Boost for each of three article hints: an article keyword, its own headline, and several paragraphs next to it.
_ARTICLE_HINT_WEIGHT = 2.0

# The (wrapper part, matching token) pairs from a page's root down to a given token.
Path = tuple[tuple[Wrapper, Token], ...]


class ArticleReader:
    """Extracts article text from a host's pages by scoring the parts of its wrapper."""

    def __init__(self, wrapper: Wrapper):
        self.wrapper = wrapper
        self._all_prose = _count_non_link_chars(wrapper)
        # If h1 is missing or only contains the site name, headlines use h2.
        has_variable_h1 = any(
            part.label == "h1" and not self._is_fixed(part) for part in wrapper.parts()
        )
        self._headlines = {"h1"} if has_variable_h1 else {"h1", "h2"}
        self._merits: dict[int, float] = {}
        self._left_out: set[int] = set()
        self._copies: dict[int, bool] = {}
        self._namesakes: dict[int, Counter] = {}
        self._weigh(wrapper, in_article=False)

    def read(self, page: Token) -> str:
        """Extract the article from a page matching the wrapper, including any headline and lead that precede it."""
        paths = list(self._paths(self.wrapper, page, ()))
        *ancestors, (article_part, article_token) = self._article_path(paths)
        is_duplicate = self._is_copy(article_part)
        blocks = []
        headline_container = None
        article_started = _words(article_part)[0] == "article"
        for path in paths:
            part, token = path[-1]
            if token.label != TEXT_LABEL:
                continue
            parent_tag, container = _words(path[-2][0])[0], path[-3:][0][1]
            is_headline = parent_tag in self._headlines
            is_variable = not self._is_template(part)
            if len(path) > len(ancestors) and path[len(ancestors)][1] is article_token:
                include = is_variable or parent_tag == "h1" or is_duplicate
                article_started = True
            elif article_started or not is_variable:
                include = False
            elif (
                is_headline
                and not blocks
                and (
                    parent_tag == "h1"
                    or any(container is node for _, node in ancestors)
                )
            ):
                include, headline_container = True, container
            else:
                include = (
                    parent_tag == "p"
                    and container is headline_container
                    and container is not page
                )
            if include:
                blocks.append(token.text)
        return "\n".join(blocks)

    def content(self, page: Token) -> list[str]:
        """Return all text blocks of a page matching the wrapper, except menus, comments and labelled boilerplate."""
        tokens = (path[-1][1] for path in self._paths(self.wrapper, page, ()))
        return [token.text for token in tokens if token.label == TEXT_LABEL]

    def _article_path(self, paths: list[Path]) -> Path:
        """Return the path to the article's root element.

        Start at the highest-scoring element, move up to its ``article`` tag if any, then up past repeated sections.
        """
        best_path = max(paths, key=lambda path: self._merits.get(id(path[-1][0]), -1))
        article_depths = (
            depth
            for depth, (part, _) in enumerate(best_path)
            if _words(part)[0] == "article"
        )
        depth = max(article_depths, default=len(best_path) - 1)
        while depth and self._is_instalment(
            best_path[depth][0], best_path[depth - 1][0]
        ):
            depth -= 1
        return best_path[: depth + 1]

    def _paths(self, part: Wrapper, token: Token, ancestors: Path) -> Iterator[Path]:
        """Yield the path to each token in document order, skipping excluded subtrees."""
        path = (*ancestors, (part, token))
        yield path
        for child_part, child_token in part.match(token):
            if id(child_part) not in self._left_out:
                yield from self._paths(child_part, child_token, path)

    def _weigh(self, part: Wrapper, in_article: bool) -> float:
        """Record scores for an element and its descendants, and return its contribution to its parent's score."""
        words = _words(part)
        in_article |= words[0] in ("article", "main")
        may_be_link = words[0] == "h1" or (
            in_article and words[0] in _TEXT_BLOCK_TAGS - {"li"}
        )
        # If an article has no paragraphs outside its threads, as in a live blog, the threads are its content.
        thread_ids = {
            id(child)
            for child in part.children
            if words[0] == "article" and _is_comment_thread(child)
        }
        non_thread_parts = (
            node
            for child in part.children
            if id(child) not in thread_ids
            for node in child.parts()
        )
        comment_ids = (
            thread_ids
            if thread_ids and any(_words(node)[0] == "p" for node in non_thread_parts)
            else ()
        )
        text_score = 0.0
        for child in part.children:
            is_menu = 2 * child.linked > child.characters and not may_be_link
            if (
                is_menu
                or id(child) in comment_ids
                or self._is_furniture(child, in_article)
            ):
                self._left_out.add(id(child))
            elif child.label == TEXT_LABEL:
                text_score += _count_non_link_chars(child) * (
                    _TEMPLATE_WEIGHT if self._is_template(child) else 1
                )
            else:
                text_score += self._weigh(child, in_article)
        if words[0] == "li" and len(part.children) > 1:
            return text_score * _NESTED_WEIGHT
        if words[0] in _TEXT_BLOCK_TAGS or (
            part.repeated and all(child.label == TEXT_LABEL for child in part.children)
        ):
            return text_score
        if (
            part.children
            and re.fullmatch("h[2-6]", part.children[0].label)
            and self._is_fixed(part.children[0])
        ):
            text_score *= _CAPTIONED_WEIGHT
        has_headline = any(child.label in self._headlines for child in part.children)
        avg_paragraphs = (
            sum(child.seen for child in part.children if _words(child)[0] == "p")
            / part.seen
        )
        hint_count = (
            (not _ARTICLE_WORDS.isdisjoint(words))
            + has_headline
            + (has_headline and avg_paragraphs > 2)
        )
        self._merits[id(part)] = (
            text_score / part.seen * _ARTICLE_HINT_WEIGHT**hint_count
        )
        return text_score * _NESTED_WEIGHT

    def _is_copy(self, article: Wrapper) -> bool:
        """Return whether the article itself is mostly static, which indicates duplicate pages, not template text."""
        if id(article) not in self._copies:
            static_chars = sum(
                part.characters for part in article.parts() if self._is_template(part)
            )
            self._copies[id(article)] = 2 * static_chars > _count_non_link_chars(
                article
            )
        return self._copies[id(article)]

    def _is_instalment(self, part: Wrapper, parent: Wrapper) -> bool:
        """Return whether an element occurs more often than its parent or is one of several same-named sections."""
        if id(parent) not in self._namesakes:
            self._namesakes[id(parent)] = Counter(
                tuple(_words(sibling)) for sibling in parent.children
            )
        same_name_count = self._namesakes[id(parent)][tuple(_words(part))]
        return part.seen > parent.seen or (
            _words(part)[0] == "section" and same_name_count > 1
        )

    def _is_template(self, part: Wrapper) -> bool:
        return (
            _is_repeated_text(part)
            and part.pages >= _MIN_TEMPLATE_FRACTION * self.wrapper.pages
        )

    def _is_fixed(self, element: Wrapper) -> bool:
        return all(
            _is_repeated_text(part)
            for part in element.parts()
            if part.label == TEXT_LABEL
        )

    def _is_furniture(self, part: Wrapper, in_article: bool) -> bool:
        """Return whether a part has a boilerplate label and is neither the article header nor a page-wide container."""
        keywords = set(filter(_BOILERPLATE_RE.fullmatch, _words(part)))
        if not keywords:
            return False
        tags = {_words(node)[0] for node in part.parts()}
        is_article_header = (
            in_article and keywords == {"header"} and not tags.isdisjoint(["h1", "h2"])
        )
        has_headline = "h1" in tags or (
            keywords == {"form"} and not tags.isdisjoint(self._headlines)
        )
        has_main_content = (
            has_headline
            and "p" in tags
            and 2 * _count_non_link_chars(part) > self._all_prose
        )
        is_page_container = (
            has_main_content or "main" in tags or {"article", "h1"} <= tags
        )
        return not (is_article_header or is_page_container)


def _is_repeated_text(part: Wrapper) -> bool:
    """Return whether a text is identical on several distinct pages.

    This identifies a static heading even if its container appears on only a small fraction of pages.
    """
    return part.literal is not None and part.pages >= _MIN_TEMPLATE_PAGES


def _is_comment_thread(part: Wrapper) -> bool:
    """Return whether a part of an article is mostly a list of nested articles, the HTML convention for comments."""
    nested_articles = list(_iter_outermost_articles(part))
    has_multiple = len(nested_articles) > 1 or any(
        article.repeated for article in nested_articles
    )
    return has_multiple and 2 * sum(
        map(_count_non_link_chars, nested_articles)
    ) > _count_non_link_chars(part)


def _iter_outermost_articles(part: Wrapper) -> Iterator[Wrapper]:
    if _words(part)[0] == "article":
        yield part
    else:
        for child in part.children:
            yield from _iter_outermost_articles(child)


def _words(part: Wrapper) -> list[str]:
    return part.label.partition(":")[0].split(".")


def _count_non_link_chars(part: Wrapper) -> int:
    return sum(node.characters - node.linked for node in part.parts())
