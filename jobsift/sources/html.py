"""Per-page helpers that read captured HTML on the executors.

A page is parsed once with the standard library's ``html.parser`` into a
light element tree; selectors are plain tag / class / attribute tests.  These
helpers run inside ``mapInArrow`` tasks only and hold one page at a time.
"""

from __future__ import annotations

from html.parser import HTMLParser
from urllib.parse import urljoin, urlsplit

VOID_TAGS = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input",
                       "link", "meta", "param", "source", "track", "wbr"})
# Elements that start a new line of rendered text.
BLOCK_TAGS = frozenset({"div", "li", "ul", "p", "section", "fieldset",
                        "h1", "h2", "h3", "h4", "h5", "h6"})
SILENT_TAGS = frozenset({"script", "style"})
HIDDEN_CLASS = "visually-hidden"
BADGE_CLASS = "badge"


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.parent = parent

    def classes(self):
        return (self.attrs.get("class") or "").split()

    def has_class(self, name):
        return name in self.classes()

    def iter(self):
        """This element and its descendant elements, in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            for child in reversed(node.children):
                if isinstance(child, Element):
                    stack.append(child)

    def descendants(self):
        it = self.iter()
        next(it)
        return it


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.cur = self.root

    def handle_starttag(self, tag, attrs):
        node = Element(tag, {k: ("" if v is None else v) for k, v in attrs}, self.cur)
        self.cur.children.append(node)
        if tag not in VOID_TAGS:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        node = Element(tag, {k: ("" if v is None else v) for k, v in attrs}, self.cur)
        self.cur.children.append(node)

    def handle_endtag(self, tag):
        node = self.cur
        while node is not None and node.tag != tag:
            node = node.parent
        if node is not None and node.parent is not None:
            self.cur = node.parent

    def handle_data(self, data):
        self.cur.children.append(data)


def parse(html: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def render_lines(node: Element) -> list[str]:
    """Rendered text lines of an element.

    Script, style and visually-hidden elements give nothing; block elements
    and ``br`` start a new line; badges have lines of their own; other inline
    text is concatenated as it is.
    """
    lines: list[str] = []
    cur: list[str] = []

    def flush():
        if cur:
            text = "".join(cur)
            cur.clear()
            if text:
                lines.append(text)

    # Elements may be nested without limit, so what is left to do is kept in a list; None ends a block.
    left = list(reversed(node.children))
    while left:
        child = left.pop()
        if child is None:
            flush()
        elif isinstance(child, str):
            cur.append(child)
        elif child.tag in SILENT_TAGS or child.has_class(HIDDEN_CLASS):
            continue
        elif child.tag == "br":
            flush()
        else:
            if child.tag in BLOCK_TAGS or child.has_class(BADGE_CLASS):
                flush()
                left.append(None)
            left.extend(reversed(child.children))
    flush()
    return lines


def render_text(node: Element) -> str:
    return "\n".join(render_lines(node))


def first_line(node: Element | None):
    if node is None:
        return None
    lines = render_lines(node)
    return lines[0] if lines else ""


def _is_card(el: Element) -> bool:
    if el.tag != "div":
        return False
    if "data-job-id" in el.attrs:
        return True
    return el.has_class("job-card") or el.has_class("result-tile")


def _first_with_class(el: Element, name: str):
    for d in el.descendants():
        if d.has_class(name):
            return d
    return None


def cards_of_page(html: str):
    """Yield (position, data_job_id, hrefs, text, company_text, location_text)."""
    root = parse(html)
    position = 0
    for el in root.descendants():
        if not _is_card(el):
            continue
        hrefs = []
        own = el.attrs.get("href")
        if own is not None:
            hrefs.append(own)
        for d in el.descendants():
            if d.tag == "a" and "href" in d.attrs:
                hrefs.append(d.attrs["href"])
        yield (position, el.attrs.get("data-job-id"), hrefs, render_text(el),
               first_line(_first_with_class(el, "job-card__company")),
               first_line(_first_with_class(el, "job-card__location")))
        position += 1


def apply_control(html: str, page_url: str):
    """(status, apply_href, control_text) of a detail page's apply control."""
    root = parse(html)
    control = None
    for el in root.descendants():
        if el.tag == "section" and el.has_class("job-details"):
            control = _first_with_class(el, "apply-button")
            break
    if control is None:
        control = _first_with_class(root, "apply-button")
    if control is None:
        return "no_control", None, None
    text = "".join(_all_text(control))
    href = control.attrs.get("href")
    if not href:
        return "no_href", None, text
    return "found", resolve_link(page_url, href), text


def _all_text(el: Element):
    left = list(reversed(el.children))
    while left:
        child = left.pop()
        if isinstance(child, str):
            yield child
        elif child.tag not in SILENT_TAGS:
            left.extend(reversed(child.children))


def resolve_link(page_url: str | None, href: str) -> str:
    """A relative link on its page; absolute links and those that can't be parsed stay as written."""
    try:
        return href if urlsplit(href).scheme else urljoin(page_url or "", href)
    except ValueError:
        return href


def facet_options(html: str, sections=("Title", "Job type")):
    """Yield (section, position, label) for options of the wanted facets."""
    root = parse(html)
    position = 0
    for el in root.descendants():
        if not (el.tag == "fieldset" and el.has_class("facet")):
            continue
        section = el.attrs.get("data-section")
        if section not in sections:
            continue
        for opt in el.descendants():
            if not opt.has_class("facet__option"):
                continue
            label = None
            for line in render_lines(opt):
                line = line.strip()
                if line:
                    label = line
                    break
            yield section, position, label
            position += 1
