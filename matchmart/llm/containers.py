"""Score the containers of an HTML page and extract text by tag-class path."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterable, Sequence
from functools import cached_property
from hashlib import md5

from matchmart.llm.html_tree import CONTAINER_TAGS, HEADINGS, Element, Role, parse_html

PATH_SEPARATOR = " > "
ARTICLE_TAGS = ("article", "main")
# Tag and class names that indicate an article container.
ARTICLE_NAMES = frozenset({"article", "content", "entry", "post", "story"})
SUSPECT_ROLES = (Role.SUSPECT, Role.FRAME)
# Fraction of a container's text score propagated to its parent when the parent has other text.
INHERITED_SHARE = 0.5
ARTICLE_BONUS, TITLE_BONUS = 0.5, 2.5
# Link density above which a list or container is classified as a menu.
MENU_LINK_SHARE = 0.8
MIN_WRAPPED_CHARS = 100


class Page:
    """A parsed HTML page with its boilerplate, such as menus, ads and comments, identified."""

    def __init__(self, html: str):
        tree = parse_html(html)
        self._elements = tree.elements
        self._blocks = tree.blocks
        self._body = tree.elements[0]
        self._furniture = self._find_furniture()

    def _find_furniture(self) -> set[Element]:
        """Return the boilerplate elements, whose direct text is not part of any article."""
        chars = Counter()
        link_chars = Counter()
        has_h1_or_main = set()
        for element, text, n_link_chars in self._blocks:
            chars[element] += len(text)
            link_chars[element] += 0 if element.tag == "h1" else n_link_chars

        def is_menu(element: Element) -> bool:
            has_menu_tag = element.tag in ("ul", "ol", "div", "section")
            return (
                has_menu_tag and link_chars[element] > MENU_LINK_SHARE * chars[element]
            )

        for element in reversed(self._elements):
            if element.tag in ("h1", "main") or element in has_h1_or_main:
                has_h1_or_main.update((element, element.parent))
            if element.role is Role.CONTENT and not is_menu(element):
                chars[element.parent] += chars[element]
                link_chars[element.parent] += link_chars[element]

        frames = () if chars[self._body] else self._frames_around_articles()
        wrappers = {
            ancestor
            for element in has_h1_or_main.union(frames) - {None}
            if element.role in SUSPECT_ROLES
            and chars[element] >= max(MIN_WRAPPED_CHARS, chars[self._body])
            for ancestor in _iter_ancestors(element)
        }
        boilerplate = set()
        in_header = set()
        in_article = set()
        for element in self._elements:
            role, parent = element.role, element.parent
            if element.tag in ARTICLE_TAGS or parent in in_article:
                in_article.add(element)
            if (
                parent in boilerplate
                or role is Role.FURNITURE
                or (role is Role.HEADER and element not in in_article)
                or (
                    (role in SUSPECT_ROLES or is_menu(element))
                    and element not in wrappers
                )
            ):
                boilerplate.add(element)
            elif role is Role.HEADER or parent in in_header:
                in_header.add(element)
        # Keep only the headings of an article's header, dropping the byline and date.
        return boilerplate | {
            element for element in in_header if element.tag not in HEADINGS
        }

    def _frames_around_articles(self) -> set[Element]:
        """Find frames that may wrap an article, as a fallback when all text is in boilerplate."""
        ancestors = set()
        for element in reversed(self._elements[1:]):
            is_article = element.role is Role.CONTENT and ARTICLE_NAMES & {
                *element.step.split(".")
            }
            if is_article or element in ancestors:
                ancestors.add(element.parent)
        return {element for element in ancestors if element.role is Role.FRAME}

    @cached_property
    def _scores(self) -> dict[Element, float]:
        """Container scores: non-link text length, weighted by proximity to that text and the title.

        Inner containers are ordered first so that they win ties against their wrappers.
        """
        chars = Counter()
        text_scores = Counter()
        title_weights = Counter()
        for element, text, n_link_chars in self._blocks:
            if element not in self._furniture:
                chars[element] += len(text)
                text_scores[element] += len(text) - n_link_chars
                title_weights[element] = element.tag == "h1"
        content = [
            node for node in reversed(self._elements) if node not in self._furniture
        ]
        for element in content:
            chars[element.parent] += chars[element]

        scores = {}
        for element in content:
            parent, decay = element.parent, 1
            if element.tag in CONTAINER_TAGS:
                decay = 1 if chars[element] == chars[parent] else INHERITED_SHARE
                bonus = 1 + ARTICLE_BONUS * (element.tag in ARTICLE_TAGS)
                bonus *= 1 + TITLE_BONUS * title_weights[element] * (parent is not None)
                scores[element] = text_scores[element] * bonus
            text_scores[parent] += decay * text_scores[element]
            title_weights[parent] = max(
                title_weights[parent], decay * title_weights[element]
            )
        return scores

    def _best(self, containers: Iterable[Element]) -> Element:
        return max(containers, key=self._scores.get)

    def best_path(self) -> str | None:
        """Return the highest-scoring container's path, or None if there is no non-link content."""
        best = self._best(self._scores)
        steps = [element.step for element in _iter_ancestors(best)]
        return PATH_SEPARATOR.join(reversed(steps)) if self._scores[best] else None

    @cached_property
    def _keys(self) -> dict[Element, str]:
        """Path hashes by element, chained from the parent's hash to stay short at any depth."""
        keys = {}
        for element in self._elements:
            if element not in self._furniture:
                keys[element] = _hash_text(keys.get(element.parent, "") + element.step)
        return keys

    def path_keys(self) -> list[str]:
        """Return the distinct path keys of all containers, including empty ones."""
        return sorted({self._keys[container] for container in self._scores})

    def layout(self) -> str:
        """Return a layout fingerprint shared by pages with the same container paths."""
        return _hash_text("".join(self.path_keys()))

    def choices(self) -> list[str]:
        """Return the best path's key, followed by the keys of paths that yield different text."""
        best = self._best(self._scores)
        if not self._scores[best]:
            return []
        best_key, subtree = self._keys[best], set()
        for element, key in self._keys.items():
            if key == best_key or element.parent in subtree:
                subtree.add(element)
        has_text = {block.element for block in self._blocks}
        for element, key in reversed(self._keys.items()):
            if element in has_text and key != best_key:
                has_text.add(element.parent)
        return [
            best_key,
            *sorted(
                {self._keys[c] for c in self._scores if c in has_text} - {best_key}
            ),
        ]

    def _containers_at(self, path: str) -> list[Element]:
        steps = path.split(PATH_SEPARATOR)
        depths = {None: 0}
        for element in self._elements:
            depth = depths.get(element.parent, len(steps))
            if (
                steps[depth : depth + 1] == [element.step]
                and element not in self._furniture
            ):
                depths[element] = depth + 1
        matches = [element for element, depth in depths.items() if depth == len(steps)]
        # Containers sharing a class are parts of one text. A bare tag is ambiguous, so pick the best.
        return (
            matches if len(matches) < 2 or "." in steps[-1] else [self._best(matches)]
        )

    def _text_in(self, containers: Collection[Element]) -> str:
        subtree = set(containers)
        for element in self._elements:
            if element.parent in subtree:
                subtree.add(element)
        subtree -= self._furniture
        return "\n\n".join(
            block.text for block in self._blocks if block.element in subtree
        )

    def main_text(
        self, paths: Sequence[str], overridden: Collection[str] = ()
    ) -> tuple[str, str | None]:
        """Return ``(text, path)`` for the first of ``paths`` that contains text.

        If the page's best path is listed and not ``overridden``, only it and its ancestors are
        considered. If all matching paths are empty, the page has no article. If no path matches,
        fall back to the text of the highest-scoring container, with None as the path.
        """
        if (
            len(paths) > 1
            and (top_path := self.best_path()) in paths
            and top_path not in overridden
        ):
            paths = [
                p
                for p in paths
                if p == top_path or top_path.startswith(p + PATH_SEPARATOR)
            ]
        empty_paths = []
        for path in paths:
            if containers := self._containers_at(path):
                if text := self._text_in(containers):
                    return text, path
                empty_paths.append(path)
        if empty_paths:
            return "", empty_paths[0]
        best = self._best(self._scores)
        return self._text_in([best] if self._scores[best] else []), None


def _hash_text(text: str) -> str:
    return md5(text.encode(), usedforsecurity=False).hexdigest()


def _iter_ancestors(element: Element | None) -> Iterable[Element]:
    while element:
        yield element
        element = element.parent
