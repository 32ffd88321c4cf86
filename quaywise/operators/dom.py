"""Per-page HTML tree building, used inside the Arrow parse step.

This is the only place where HTML is tokenised. It follows the tree-building
rules of a forgiving HTML parser: an end tag closes back to its nearest open
match, a stray end tag is ignored, void elements never open, and an unclosed
``td`` or ``p`` simply nests whatever follows. ``script`` and ``style`` content,
comments and the doctype are not text.

The output is deliberately generic (text nodes, headings, tables, badge
candidates) so that every extraction rule runs afterwards as a Spark Column
expression over these arrays.
"""

from __future__ import annotations

import gc
import re
from contextlib import contextmanager
from html import unescape
from html.parser import HTMLParser

VOID_TAGS = frozenset(
    "area base basefont bgsound br col command embed frame hr image img input isindex "
    "keygen link menuitem meta nextid param source spacer track wbr".split()
)
RAW_TEXT_TAGS = frozenset(("script", "style"))
HEADING_TAGS = frozenset(("h1", "h2", "h3", "h4", "title"))
ROW_MARKER = "Layanan"
CAPTAIN_LABELS = ("nakhoda", "captain")

TEXT, RAW, COMMENT = 0, 1, 2
NO_ATTRS = {}


def _names_captain(text):
    text = text.lower()
    return CAPTAIN_LABELS[0] in text or CAPTAIN_LABELS[1] in text


class Element:
    """An element with its place in document order and the range of text nodes that lie in it.

    ``order`` counts start tags, ``end`` is the order of the first element after this one's descendants, and ``parent`` is
    the order of its parent: elements never point upwards, so that a tree is freed as soon as its page is done. ``cells``
    is what a table row that was read whole has in place of descendants.
    """

    __slots__ = ("tag", "attrs", "parent", "children", "order", "end", "t0", "t1", "marker", "badge", "cells")

    def __init__(self, tag, attrs, parent, order, t0, marker, badge):
        self.tag = tag
        self.attrs = attrs
        self.parent = parent
        self.children = []
        self.order = order
        self.end = order + 1
        self.t0 = self.t1 = t0
        self.marker = marker
        self.badge = badge
        self.cells = None


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("[document]", {}, None, -1, 0, False, False)
        self.stack = [self.root]
        self.open_count = {}
        self.string = None
        self.elements = []
        self.texts = []
        self.labels = []

    def handle_starttag(self, tag, attrs):
        self.start(*_start_args(tag, attrs))

    def handle_startendtag(self, tag, attrs):
        self.start(*_start_args(tag, attrs, True))

    def start(self, tag, attrs, marker, badge, opens):
        if self.string is not None:
            self.end_string()
        stack, elements = self.stack, self.elements
        parent = stack[-1]
        el = Element(tag, attrs, parent.order, len(elements), len(self.texts), marker, badge)
        elements.append(el)
        parent.children.append(el)
        if opens:
            stack.append(el)
            self.open_count[tag] = self.open_count.get(tag, 0) + 1
        elif marker:
            parent.marker = True

    def leaf(self, tag, attrs, marker, badge, _, text):
        """An element that holds nothing but ``text``, from its start tag to its end tag."""
        if self.string is not None:
            self.end_string()
        parent, elements, texts = self.stack[-1], self.elements, self.texts
        el = Element(tag, attrs, parent.order, len(elements), len(texts), marker, badge)
        elements.append(el)
        parent.children.append(el)
        if text:
            el.children.append([TEXT, text])
            if ROW_MARKER in text:
                marker = el.marker = True
            if _names_captain(text):
                self.labels.append(el)
            text = text.strip()
            if text:
                texts.append(text)
                el.t1 += 1
        if marker:
            parent.marker = True

    def rows(self, source):
        """Table rows that match ``_PLAIN_ROWS``."""
        if self.string is not None:
            self.end_string()
        parent, elements, texts = self.stack[-1], self.elements, self.texts
        for row in source.split("</tr>")[:-1]:
            el = Element("tr", NO_ATTRS, parent.order, len(elements), len(texts), ROW_MARKER in row, False)
            elements.append(el)
            el.cells = [{"th": kind == "h", "text": text.strip()} for kind, text in _PLAIN_CELL.findall(row)]
            texts += [text for cell in el.cells if (text := cell["text"])]
            el.t1 = len(texts)
            if el.marker:
                parent.marker = True

    def handle_endtag(self, tag):
        # Every tag event ends the current string, even an ignored end tag.
        if self.string is not None:
            self.end_string()
        if self.open_count.get(tag):
            while self.leave() != tag:
                pass

    def leave(self):
        el = self.stack.pop()
        self.open_count[el.tag] -= 1
        el.end = len(self.elements)
        el.t1 = len(self.texts)
        if el.marker:
            self.stack[-1].marker = True
        return el.tag

    def handle_data(self, data):
        if self.string is not None:
            self.string[1] += data
        else:
            el = self.stack[-1]
            self.string = [RAW if el.tag in RAW_TEXT_TAGS else TEXT, data]
            el.children.append(self.string)

    def end_string(self):
        kind, data = self.string
        self.string = None
        el = self.stack[-1]
        if ROW_MARKER in data:
            el.marker = True
        if _names_captain(data):
            self.labels.append(el)
        if kind == TEXT:
            data = data.strip()
            if data:
                self.texts.append(data)

    def handle_comment(self, data):
        if self.string is not None:
            self.end_string()
        el = self.stack[-1]
        el.children.append([COMMENT, data])
        if ROW_MARKER in data:
            el.marker = True

    def handle_decl(self, decl):
        if self.string is not None:
            self.end_string()

    handle_pi = unknown_decl = handle_decl

    def finish(self):
        """Leave the elements that no end tag closed."""
        if self.string is not None:
            self.end_string()
        while len(self.stack) > 1:
            self.leave()
        self.root.end = len(self.elements)
        self.root.t1 = len(self.texts)
        return self


# One-pass tokenizer for the common, well-formed subset of markup. Any construct
# it does not recognise exactly (processing instructions, bogus comments or
# declarations, unusual tag or attribute syntax, unterminated raw text) makes
# the page go through the standard library parser instead, so both paths
# build the same tree.
_TOKEN = re.compile(
    r"""(?P<text>[^<]+)"""
    r"""|<!--(?P<comment>.*?)--\s*>"""
    r"""|<!(?P<decl>[dD][oO][cC][tT][yY][pP][eE][^>]*)>"""
    r"""|</\s*(?P<end>[a-zA-Z][-.a-zA-Z0-9:_]*)\s*>"""
    r"""|<(?P<start>[a-zA-Z][-.a-zA-Z0-9:_]*)"""
    r"""(?P<attrs>(?:\s+[a-zA-Z_:][-.a-zA-Z0-9_:]*(?:\s*=\s*(?:"[^"]*"|'[^']*'|[^\s"'=<>`]+))?)*)"""
    r"""\s*(?P<close>/?)>"""
    r"""|(?P<lt><)(?=[^a-zA-Z/!?])""",
    re.S,
)
_ATTR = re.compile(r"""([a-zA-Z_:][-.a-zA-Z0-9_:]*)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'=<>`]+))?""")
_RAW_END = {t: re.compile(r"</\s*%s\s*>" % t, re.I) for t in RAW_TEXT_TAGS}


class _Unsupported(Exception):
    pass


def _attrs(raw):
    out = []
    for m in _ATTR.finditer(raw):
        name, value = m.group(1).lower(), m.group(2)
        if value is not None:
            if value[:1] in ("'", '"'):
                value = value[1:-1]
            if value:
                value = unescape(value)
        out.append((name, value))
    return out


# A tag, the text after it, and the end tag after that if there is one: most elements of a page are a single such part.
_PART = re.compile(r"(<[^<>]*>)([^<]*)(?:</([a-z][a-z0-9]*)>)?")

# A table row whose cells hold only text without character references. Most elements of a page are such cells, and reading
# their row at once takes a fraction of the time.
_PLAIN_ATTRS = r"""(?: [a-z][-a-z]*="[^"<>&]*")*+"""
_PLAIN_ROW = rf"<tr{_PLAIN_ATTRS}>\s*+(?:(?:<td{_PLAIN_ATTRS}>[^<&]*+</td>|<th{_PLAIN_ATTRS}>[^<&]*+</th>)\s*+)*+</tr>"
_PLAIN_ROWS = re.compile(rf"{_PLAIN_ROW}(?:\s*+{_PLAIN_ROW})*+")
_PLAIN_CELL = re.compile(r"<t([dh])[^>]*>([^<]*)")

# Start and end tags as they stand in markup, with what they mean: most pages of a site are made of the same ones.
_seen_tags = {}
MOST_SEEN_TAGS = 10_000


def _start_args(tag, attrs, closed=False):
    """What ``_Builder.start`` takes."""
    attrs = dict(attrs)
    return tag, attrs, _markup_has(tag, attrs, ROW_MARKER), _is_badge(attrs), not closed and tag not in VOID_TAGS


def _feed_token(builder, html, pos):
    """Hand on the one token at ``pos``, whatever it is, and return where it ends."""
    m = _TOKEN.match(html, pos)
    if m is None:
        raise _Unsupported
    text, comment, decl, end, tag, attrs, close, _ = m.groups()
    if text is not None:
        builder.handle_data(unescape(text) if "&" in text else text)
    elif tag is not None or end is not None:
        start = _start_args(tag.lower(), _attrs(attrs), close) if tag is not None else None
        if len(m[0]) < 200 and len(_seen_tags) < MOST_SEEN_TAGS:
            _seen_tags[m[0]] = (start, end and end.lower())
        if start is None:
            builder.handle_endtag(end.lower())
        else:
            builder.start(*start)
            if start[4] and start[0] in RAW_TEXT_TAGS:
                return _feed_raw(builder, html, m.end(), start[0])
    elif comment is not None:
        builder.handle_comment(comment)
    elif decl is not None:
        builder.handle_decl(decl)
    else:
        builder.handle_data("<")
    return m.end()


def _feed_raw(builder, html, pos, tag):
    stop = _RAW_END[tag].search(html, pos)
    if stop is None:
        raise _Unsupported
    if stop.start() > pos:
        builder.handle_data(html[pos:stop.start()])
    builder.handle_endtag(tag)
    return stop.end()


def _fast_feed(builder, html, whole_rows):
    pos, n = 0, len(html)
    while pos < n:
        if whole_rows and html.startswith("<tr", pos):
            rows = _PLAIN_ROWS.match(html, pos)
            # Badges and the labels beside them are looked for among elements.
            if rows and "badge" not in rows[0] and not _names_captain(rows[0]):
                builder.rows(rows[0])
                pos = rows.end()
                continue
        part = _PART.match(html, pos)
        seen = _seen_tags.get(part[1]) if part else None
        if seen is None:
            pos = _feed_token(builder, html, pos)
            continue
        _, text, closing = part.groups()
        start, end = seen
        if "&" in text:
            text = unescape(text)
        if start is None:
            builder.handle_endtag(end)
        elif start[4] and start[0] in RAW_TEXT_TAGS:
            builder.start(*start)
            pos = _feed_raw(builder, html, part.end(1), start[0])
            continue
        elif start[4] and start[0] == closing:
            builder.leaf(*start, text)
            pos = part.end()
            continue
        else:
            builder.start(*start)
        if text:
            builder.handle_data(text)
        if closing is not None:
            builder.handle_endtag(closing)
        pos = part.end()


def _build(html, whole_rows=False):
    """A finished builder: fast path first, standard parser otherwise. With ``whole_rows``, plain table rows are not made into trees."""
    builder = _Builder()
    try:
        _fast_feed(builder, html, whole_rows)
    except _Unsupported:
        builder = _Builder()
        builder.feed(html)
        builder.close()
    return builder.finish()


def build_tree(html):
    """The element tree of a page."""
    return _build(html).root


def _is_badge(attrs):
    cls = attrs.get("class")
    return bool(cls) and "badge" in cls


def _markup_has(tag, attrs, needle):
    if needle in tag:
        return True
    for name, value in attrs.items():
        if needle in name or (value and needle in value):
            return True
    return False


def key_values(rows):
    """The ``key : value`` entries of a table's rows, each key once: as k, v and pos.

    A row of two cells is an entry; in longer rows a key is followed by a cell with a colon or nothing, then its value. A
    repeated key keeps the position of its first occurrence and its last value.
    """
    found, pos = {}, 0
    for row in rows:
        texts = [c["text"] for c in row["cells"]]
        if len(texts) == 2:
            pairs = [(texts[0].strip(": "), texts[1])]
        else:
            pairs, i = [], 0
            while i < len(texts) - 2:
                if texts[i + 1] not in (":", ""):
                    i += 1
                    continue
                key = texts[i].strip(": ")
                if key:
                    pairs.append((key, texts[i + 2]))
                i += 3
        for key, value in pairs:
            found.setdefault(key, {"k": key, "pos": pos})["v"] = value
            pos += 1
    return list(found.values())


def parse_page(html):
    """Parse one page into (texts, headings, tables, badge_hit, badge_first).

    texts: stripped, non-empty text nodes in document order.
    headings: (tag, text) for h1-h4 and title, text nodes concatenated.
    tables: per table in start-tag order, its tr descendants with a flag for
      whether the row markup mentions the service-table marker, and the row's
      th/td descendants as (is_th, text) with text nodes joined by one space;
      and its ``key_values``.
    badge_hit: text of the badge found next to a captain label, or None.
    badge_first: text of the page's first badge, or None.
    """
    return _content(_build(html, whole_rows=True))


def _content(page):
    """What ``parse_page`` gives, from a finished builder."""
    texts, elements = page.texts, page.elements

    def text_of(el, sep):
        return sep.join(texts[el.t0:el.t1])

    headings = [
        {"tag": el.tag, "text": text_of(el, "")} for el in elements if el.tag in HEADING_TAGS
    ]

    tables = []
    for el in elements:
        if el.tag != "table":
            continue
        rows = []
        for tr in elements[el.order + 1:el.end]:
            if tr.tag != "tr":
                continue
            if tr.cells is not None:
                rows.append({"marker": tr.marker, "cells": tr.cells})
                continue
            cells = []
            for c in elements[tr.order:tr.end]:
                if c.cells is not None:  # a row of a table inside this one
                    cells += c.cells
                elif c.tag in ("th", "td"):
                    cells.append({"th": c.tag == "th", "text": text_of(c, " ")})
            rows.append({"marker": tr.marker, "cells": cells})
        tables.append({"rows": rows, "pairs": key_values(rows)})

    def first_badge_below(el):
        return next((e for e in elements[el.order + 1:el.end] if e.badge), None)

    badge_hit = None
    for parent in page.labels:
        found = first_badge_below(parent)
        # The next element after its descendants is its sibling if it has the same parent.
        if found is None and parent.end < len(elements) and elements[parent.end].parent == parent.parent:
            found = first_badge_below(elements[parent.end])
        if found is not None:
            badge_hit = text_of(found, " ")
            break

    first = next((el for el in elements if el.badge), None)
    badge_first = text_of(first, " ") if first is not None else None
    return texts, headings, tables, badge_hit, badge_first


@contextmanager
def no_collecting():
    """Parsed pages and their trees hold no cycles: nothing is gained by looking for garbage among them."""
    collects = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if collects:
            gc.enable()


def parse_all(pages):
    """Parse several pages; None is an empty one."""
    with no_collecting():
        return [parse_page(html or "") for html in pages]
