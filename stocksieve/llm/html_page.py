"""Parse an HTML page into scored containers of text blocks: the per-page step of extraction."""

import re
from collections import Counter
from enum import IntEnum
from html import unescape


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Tag groups: candidate article containers, block-level elements and void elements.
_CONTAINER_TAGS = _word_set("article main section div td center form")
_HEADING_TAGS = _word_set("h1 h2 h3 h4 h5 h6")
_BLOCK_TAGS = _CONTAINER_TAGS | _HEADING_TAGS
_BLOCK_TAGS |= _word_set(
    "p ul ol li dl dt dd pre blockquote figure figcaption table caption tr th"
)
_BLOCK_TAGS |= _word_set(
    "address details summary fieldset hgroup header footer nav aside dialog menu"
)
_VOID_TAGS = _word_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_IGNORED_TAGS = _VOID_TAGS | _word_set("html head body")
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "p": _HEADING_TAGS,
    "li": _word_set("li"),
    "tr": _word_set("td th tr"),
    **dict.fromkeys(["dt", "dd"], _word_set("dt dd")),
    **dict.fromkeys(["td", "th"], _word_set("td th")),
}

# Boilerplate is detected by tag, by ARIA role and by keywords in the class or id.
_BOILERPLATE_TAGS = _word_set(
    "nav aside footer dialog menu title script style noscript template iframe object svg canvas "
    "audio video button select textarea label"
)
_BOILERPLATE_ROLES = _word_set(
    "navigation menu menubar banner contentinfo complementary search form dialog alertdialog alert"
)
_BOILERPLATE_KEYWORDS = _word_set(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar masthead "
    "footer sidebar aside widget related recommended share sharing social notice alert cookie "
    "cookies consent gdpr popup modal newsletter subscribe signup login ad ads advert adverts "
    "advertisement advertising adsbygoogle banner sponsor sponsored promo comment comments "
    "commentlist reply replies respond disqus"
)
# Classes that describe page state or topic rather than the element's role.
_STATE_CLASS = re.compile(
    r"(has|is|no|with|without|tag|category|author|lang)[-_]", re.IGNORECASE
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Separator characters between menu links.
_LINK_SEPARATORS = " \t\r\n\xa0|/>»·•-"
# Character references with thousands of digits exceed Python's integer conversion limit.
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")

# Matches comments, scripts, tags and declarations, even if a truncated page leaves them unclosed.
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style)[\s>].*?(?:</\1[^>]*>?|\Z)
           | (/?)([a-z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+) >?
           | [!?/][^>]*>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")

_MAX_PATH_SEGMENTS = 8
_MAX_SEGMENT_CHARS = 80
_HEADLINE_BONUS = 4
_ARTICLE_BONUS = 2
_SUSPECT_SHARE = 0.1
_MENU_LINKS, _MENU_DENSITY = 3, 0.7
_FORM_TEXT_THRESHOLD = 300


class BoilerplateLikelihood(IntEnum):
    """Confidence that an element is boilerplate. FORM and NAMED elements may wrap a whole page."""

    NONE = 0
    FORM = 1
    NAMED = 2
    CERTAIN = 3


class Element:
    """An HTML element with text statistics that exclude its boilerplate descendants."""

    own = chars = prose = n_links = all_links = 0
    below = score = 0.0
    has_headline = is_titled = False
    in_link = in_code = in_heading = in_header = in_content = is_silent = False
    doubt = buried = BoilerplateLikelihood.NONE
    names = ()

    def __init__(self, tag: str, attributes: dict[str, str], parent: "Element | None"):
        self.tag, self.parent = tag, parent
        self.is_main = tag == "main"
        self.is_article = tag == "article"
        self.is_header = tag == "header"
        if parent is None:
            self.block, self.container, self.steps = self, self, (tag,)
            return
        if tag in _BOILERPLATE_TAGS or tag == "form":
            self.doubt = (
                BoilerplateLikelihood.FORM
                if tag == "form"
                else BoilerplateLikelihood.CERTAIN
            )
        if len(attributes) > ("href" in attributes):
            self._read_attributes(attributes)
        self.block = self if tag in _BLOCK_TAGS else parent.block
        self.container = parent.container
        self.steps = parent.steps
        if tag in _CONTAINER_TAGS:
            segment = re.sub(r"\d+", "#", ".".join([tag, *sorted(self.names)]))[
                :_MAX_SEGMENT_CHARS
            ]
            self.container = self
            self.steps = (*parent.steps[1 - _MAX_PATH_SEGMENTS :], segment)
        if tag == "a" and "href" in attributes:
            self.n_links = self.all_links = 1
        self.buried = self.doubt if self.is_main else max(self.doubt, parent.buried)
        self.in_link = parent.in_link or self.n_links > 0
        self.in_code = parent.in_code or tag in ("pre", "code")
        self.in_heading = parent.in_heading or tag in _HEADING_TAGS
        self.in_content = parent.in_content or self.is_main or self.is_article
        self.in_header = self.is_header or (
            parent.in_header and tag not in ("main", "article")
        )
        self.is_silent = parent.is_silent or (
            self.doubt > BoilerplateLikelihood.NONE and tag not in _BLOCK_TAGS
        )

    def _read_attributes(self, attributes: dict[str, str]) -> None:
        self.names = [
            c for c in attributes.get("class", "").split() if not _STATE_CLASS.match(c)
        ]
        self.is_main |= attributes.get("role") == "main"
        self.is_article |= attributes.get("itemprop") == "articleBody"
        words = _NAME_WORD.findall(" ".join(self.names))
        id_words = _NAME_WORD.findall(attributes.get("id", ""))
        # Longer ids and heading ids are slugs of the text and do not indicate the element's role.
        if len(id_words) <= 2 and self.tag not in _HEADING_TAGS:
            words += id_words
        words = set() if self.parent.in_code else {word.lower() for word in words}
        self.is_header |= "header" in words and self.tag in ("div", "section")
        if (
            attributes.get("role") in _BOILERPLATE_ROLES
            or "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or _HIDDEN_STYLE.search(attributes.get("style", ""))
        ):
            self.doubt = BoilerplateLikelihood.CERTAIN
        elif words & _BOILERPLATE_KEYWORDS and not self.is_main:
            self.doubt = max(self.doubt, BoilerplateLikelihood.NAMED)

    @property
    def path(self) -> str:
        """The path of container tags and classes to this element, without numbers or positions."""
        return ">".join(self.steps)

    def finish(self) -> None:
        """Score the fully parsed element and propagate its text statistics to its parent.

        A container with direct text gets the full scores of its nested containers. A wrapper
        without direct text gets half, so it ranks highest only if it combines several.
        """
        is_root = self.parent is None
        use_full_weight = (
            self.container is not self or self.is_article or (self.own and not is_root)
        )
        raw_score = self.own + self.below * (1 if use_full_weight else 0.5)
        if self.container is self and not is_root:
            if self.has_headline and self.prose and not self.is_titled:
                raw_score, self.is_titled = raw_score * _HEADLINE_BONUS, True
            raw_score *= _ARTICLE_BONUS if self.is_article else 1
        wraps_page = self.is_titled or (
            self.buried == BoilerplateLikelihood.FORM
            and self.prose >= _FORM_TEXT_THRESHOLD
        )
        if not self.buried:
            self.score = raw_score
        elif self.buried < BoilerplateLikelihood.CERTAIN and wraps_page:
            self.score = raw_score * _SUSPECT_SHARE
        if is_root:
            return
        self.parent.all_links += self.all_links
        if self._is_menu() or self._is_page_header():
            self.doubt, self.score = BoilerplateLikelihood.CERTAIN, 0
        if not self.doubt:
            self._hand_up(raw_score)

    def _is_menu(self) -> bool:
        if (
            self.n_links < _MENU_LINKS
            or self.has_headline
            or self.is_article
            or self.is_main
        ):
            return False
        return self.prose < (1 if self.tag == "p" else (1 - _MENU_DENSITY) * self.chars)

    def _is_page_header(self) -> bool:
        if not self.is_header or self.in_content:
            return False
        return self.parent.container.parent is None or self.all_links > 0

    def _hand_up(self, raw_score: float) -> None:
        parent = self.parent
        if self.container is self:
            parent.below += raw_score
        else:
            parent.own += self.own
            parent.below += self.below
        parent.chars += self.chars
        parent.prose += self.prose
        parent.n_links += self.n_links
        parent.has_headline |= self.has_headline
        parent.is_titled |= self.is_titled


class Page:
    """An HTML page parsed into ``containers``. Handles malformed markup and any nesting depth."""

    def __init__(self, html: str):
        self._current = Element("body", {}, None)
        self._elements = [self._current]
        self._open = Counter()
        self._blocks = []
        self._pieces = []
        self._unlinked = 0
        html = _OVERSIZED_CHAR_REFERENCE.sub(
            "\N{REPLACEMENT CHARACTER}", html.removeprefix("\N{BOM}")
        )
        offset = 0
        for markup in _MARKUP.finditer(html):
            if markup.start() > offset:
                self._add_text(html[offset : markup.start()])
            offset, (_, closing_slash, tag, attributes) = markup.end(), markup.groups()
            if tag and not closing_slash:
                self._start(tag.lower(), attributes)
            if tag and (
                closing_slash
                or attributes.endswith(('"/', "'/", " /"))
                or attributes == "/"
            ):
                self._end(tag.lower())
        self._add_text(html[offset:])
        while self._current is not None:
            self._pop()
        self.containers = [
            element for element in self._elements if element.container is element
        ]

    def best(self) -> Element | None:
        """Return the highest-scoring container (innermost on ties), or None if all score zero."""
        best = max(reversed(self.containers), key=lambda container: container.score)
        return best if best.score else None

    def text_of(self, container: Element) -> str:
        """Return the container's text blocks, one per line, excluding boilerplate.

        A container without a headline may hold only part of the article, so siblings with the
        same tag and classes are included.
        """
        included = {container}
        if (container.names or container.tag == "section") and not container.is_titled:
            sibling_key = (
                container.parent,
                container.tag,
                container.names,
                BoilerplateLikelihood.NONE,
            )
            included.update(
                c
                for c in self.containers
                if (c.parent, c.tag, c.names, c.doubt) == sibling_key
            )
        for element in self._elements:
            if element.parent in included and not element.doubt:
                included.add(element)
        return "\n".join(text for element, text in self._blocks if element in included)

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            self._end_block()
        if tag in _IGNORED_TAGS:
            return
        if tag in _BLOCK_TAGS:
            tags_to_close = ("p", *_IMPLIED_END_TAGS.get(tag, ()))
            while (
                self._current.block.tag in tags_to_close and not self._current.is_silent
            ):
                self._pop()
        elif not (
            attributes or self._open[tag] or tag in _BOILERPLATE_TAGS or tag == "code"
        ):
            return
        parsed_attrs = {
            name.lower(): a or b or c
            for name, a, b, c in _ATTRIBUTE.findall(attributes)
        }
        self._current = Element(tag, parsed_attrs, self._current)
        self._elements.append(self._current)
        self._open[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        while self._open[tag] and self._pop() != tag:
            pass

    def _add_text(self, escaped_text: str) -> None:
        element = self._current
        if element.is_silent or (element.in_header and not element.in_heading):
            return
        self._pieces.append(text := unescape(escaped_text))
        if not element.in_link:
            self._unlinked += len(
                text.strip(_LINK_SEPARATORS if element.n_links else None)
            )

    def _pop(self) -> str:
        element = self._current
        if element.block is element:
            self._end_block()
        element.finish()
        self._open[element.tag] -= 1
        self._current = element.parent
        return element.tag

    def _end_block(self) -> None:
        if not self._pieces or self._current.is_silent:
            return
        block = self._current.block
        text = " ".join("".join(self._pieces).split())
        non_link_chars = min(self._unlinked, len(text))
        self._pieces, self._unlinked = [], 0
        if text:
            self._blocks.append((block, text))
            block.chars += len(text)
            block.own += non_link_chars
            block.prose += 0 if block.in_heading else non_link_chars
            block.has_headline |= block.tag == "h1" and non_link_chars > 0
