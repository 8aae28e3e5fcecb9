"""Lenient, linear-time HTML parser that extracts a page's text blocks and their enclosing elements."""

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from html import unescape

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_RE = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>]){_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})(?:>|\Z)"
    r"|<[!?/][^>]*+>?",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset("article center div form main section td".split())
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav object select video".split()
)
_BLOCK_TAGS = (
    _HEADING_TAGS
    | _CONTAINER_TAGS
    | frozenset("aside dialog footer header menu nav".split())
    | frozenset(
        "address blockquote caption dd details dl dt fieldset figcaption figure hgroup li ol p pre".split()
    )
    | frozenset("summary table th tr ul".split())
)
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)

# Tags with optional end tags, mapped to (open tags they implicitly close, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ()),
}

# Words in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset("""
    ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion disqus footer gdpr header
    login masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo related
    replies reply respond share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget
    """.split())
# Classes that describe the page or its topic, such as "has-sidebar" and "tag-cookies".
_DESCRIPTIVE_CLASS_PREFIXES = ("category-", "has-", "no-", "tag-", "with-", "without-")


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    parent: "_Element | None"
    path: int
    is_furniture: bool = False
    in_link: bool = False
    in_article: bool = False
    has_title: bool = False
    has_main: bool = False
    n_unnamed: int = 0
    n_links: int = 0
    chars: int = 0
    link_chars: int = 0
    score: float = 0.0


class Page:
    """A parsed HTML page. Paths identify elements by the tags and classes from the root, such as `body/div.post`.

    Classes and IDs containing a digit are omitted from paths, since they tend to be page-specific.
    """

    def __init__(self, html: str):
        self._paths: dict[tuple[int, str], int] = {}
        self._elements = [_Element("body", None, 0)]
        self._blocks: list[tuple[_Element, str]] = []
        self._stack, self._depths = self._elements[:], {}
        self._open_blocks = self._elements[:]
        self._muted = []
        self._parts, self._link_chars = [], 0
        self._read(html)
        self._weigh()

    def best_path(self) -> str | None:
        """Return the path of the top-scoring container or its enclosing article, or None if there is no main text."""
        boilerplate = self._inside(lambda element: element.is_furniture)
        candidates = [
            element
            for element in self._elements
            if element.tag in _CONTAINER_TAGS and element not in boilerplate
        ]
        best = max(
            [*candidates, self._elements[0]],
            key=lambda element: element.score * (3 if element.in_article else 1),
        )
        if best.score <= 0:
            return None
        return self._name(_find_enclosing_article(best).path)

    def text_at(self, path: str) -> str | None:
        """Return the text under the elements at `path`, excluding boilerplate, or None if no element matches."""
        path_id = 0
        for segment in path.split("/")[1:]:
            if (path_id := self._paths.get((path_id, segment))) is None:
                return None
        selected = self._inside(lambda element: element.path == path_id)
        selected -= self._inside(
            lambda element: element.is_furniture
            and element.path != path_id
            and element in selected
        )
        return "\n\n".join(
            text for element, text in self._blocks if element in selected
        )

    def _inside(self, is_root: Callable[[_Element], bool]) -> set[_Element]:
        subtree_elements = set()
        for element in self._elements:
            if element.parent in subtree_elements or is_root(element):
                subtree_elements.add(element)
        return subtree_elements

    def _name(self, path_id: int) -> str:
        path_keys, segments = list(self._paths), []
        while path_id:
            path_id, segment = path_keys[path_id - 1]
            segments.append(segment)
        return "/".join(["body", *reversed(segments)])

    def _read(self, html: str) -> None:
        position = 0
        for markup in _MARKUP_RE.finditer(html):
            if markup.start() > position:
                self._add_text(html[position : markup.start()])
            position = markup.end()
            _, closing_slash, tag, attributes = markup.groups()
            if not tag or (tag := tag.lower()) in _IGNORED_TAGS:
                continue
            if tag == "br":
                self._parts.append(" ")
            elif tag == "hr":
                self._end_block()
            elif closing_slash:
                self._close(
                    self._depth_of(_HEADING_TAGS if tag in _HEADING_TAGS else (tag,))
                )
            elif tag in _BLOCK_TAGS or not attributes.endswith(('"/', "'/", " /")):
                self._open(tag, attributes)
        self._add_text(html[position:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if not self._muted:
            self._parts.append(unescape(text))
            self._link_chars += (
                len(self._parts[-1].strip()) if self._stack[-1].in_link else 0
            )

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            element = self._open_blocks[-1]
            self._blocks.append((element, text))
            element.chars += len(text)
            element.link_chars += min(self._link_chars, len(text))
            element.score += max(len(text) - self._link_chars, 0)
        self._parts, self._link_chars = [], 0

    def _depth_of(self, tags: Iterable[str]) -> int:
        """Return the stack depth of the innermost open element matching any of `tags`, or 0 if there is none."""
        return max(
            [depths[-1] for tag in tags if (depths := self._depths.get(tag))], default=0
        )

    def _open(self, tag: str, attributes: str) -> None:
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = map(self._depth_of, _IMPLIED_END_TAGS[tag])
            self._close(close_depth if close_depth > scope_depth else 0)
        if tag in _BLOCK_TAGS:
            self._close(self._depth_of(("p",)))
            self._end_block()
        parent = self._stack[-1]
        selector_suffix, is_boilerplate = (
            _parse_attributes(attributes) if attributes else ("", False)
        )
        if not selector_suffix and tag in ("div", "td"):
            parent.n_unnamed += 1
            selector_suffix = f"[{parent.n_unnamed}]"
        path_id = parent.path
        if tag in _BLOCK_TAGS:
            path_id = self._paths.setdefault(
                (path_id, tag + selector_suffix), len(self._paths) + 1
            )
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS or is_boilerplate and tag not in ("main", "h1")
        )
        in_link = parent.in_link or tag == "a"
        in_article = parent.in_article or tag in ("article", "main")
        element = _Element(
            tag,
            parent,
            path_id,
            is_boilerplate,
            in_link,
            in_article,
            tag == "h1",
            tag == "main",
        )
        self._depths.setdefault(tag, []).append(len(self._stack))
        self._stack.append(element)
        self._elements.append(element)
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(element)
        elif is_boilerplate:
            self._muted.append(element)

    def _close(self, depth: int) -> None:
        """Close the element at `depth` and its open descendants. A depth of 0 means no match and is a no-op."""
        while 0 < depth < len(self._stack):
            element = self._stack.pop()
            self._depths[element.tag].pop()
            if element.tag in _BLOCK_TAGS:
                self._end_block()
                self._open_blocks.pop()
            elif element.is_furniture:
                self._muted.pop()

    def _weigh(self) -> None:
        """Classify boilerplate and propagate scores to parent elements, applying a decay factor at each container."""
        total_chars = sum(len(text) for _, text in self._blocks)
        for element in reversed(self._elements[1:]):
            parent = element.parent
            has_content_title = element.has_title and (
                element.in_article or 2 * element.chars > total_chars
            )
            if (
                element.has_main
                or has_content_title
                and (element.in_article or element.tag in _CONTAINER_TAGS)
            ):
                element.is_furniture = False
            elif (
                element.tag != "p"
                and element.n_links > 2
                and element.link_chars > 0.7 * element.chars
            ):
                element.is_furniture = True
            parent.has_main |= element.has_main
            if not element.is_furniture:
                parent.has_title |= element.has_title
                parent.n_links += element.n_links + (element.tag == "a")
                parent.chars += element.chars
                parent.link_chars += element.link_chars
                parent.score += element.score * (
                    0.7 if element.tag in _CONTAINER_TAGS else 1
                )


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's class or ID selector suffix, and whether its attributes mark it as boilerplate or hidden."""
    attributes = re.sub("(?<=[a-z])(?=[A-Z][a-z])", "-", attributes).lower()
    values = {
        name: "".join(value) for name, *value in _ATTRIBUTE_RE.findall(attributes)
    }
    classes = [
        name
        for name in values.get("class", "").split()
        if not name.startswith(_DESCRIPTIVE_CLASS_PREFIXES)
    ]
    words = re.findall(
        "[a-z]+", " ".join([*classes, values.get("id", ""), values.get("role", "")])
    )
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    selectors = [f".{name}" for name in sorted(set(classes))] or [
        f"#{name}" for name in values.get("id", "").split()
    ]
    selector_suffix = "".join(
        selector for selector in selectors if not re.search(r"[\d/]", selector)
    )
    return selector_suffix, is_hidden or not _BOILERPLATE_WORDS.isdisjoint(words)


def _find_enclosing_article(container: _Element) -> _Element:
    """Return the nearest enclosing article, else the parent if it adds a title and little other text, else `container`."""
    ancestor = container
    while ancestor.in_article and ancestor.tag != "article":
        ancestor = ancestor.parent
    if ancestor.tag == "article":
        return ancestor
    parent = container.parent
    adds_title = (
        parent
        and parent.tag in _CONTAINER_TAGS
        and parent.has_title
        and not container.has_title
    )
    return parent if adds_title and parent.chars - container.chars < 200 else container
