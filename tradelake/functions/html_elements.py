"""Per-page HTML tokenizing into element rows (the only per-row Python in the page jobs).

Tokens follow the rules of Python's standard ``html.parser`` (a regex tokenizer does
the work, faster; the standard one stays available to compare against). On
top of the tokens this module applies the tree-building rules the pages need so that malformed pages come out as
browsers show them: an open ``p`` closes when the next ``p`` opens or when its
container closes, ``td``/``th``/``tr``/``li`` close their open siblings, void
elements never nest, and script/style content is raw text that never counts as
page text. Everything after tokenizing is Spark expressions over the element rows.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from html import escape, unescape
from html.parser import HTMLParser

VOID_TAGS = frozenset({
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
    "source", "track", "wbr",
})
RAW_TEXT_TAGS = frozenset({"script", "style"})
# Elements that stop the search for an open p (the HTML "button scope").
P_SCOPE_STOP = frozenset({
    "applet", "button", "caption", "html", "marquee", "object", "table", "td", "th", "template",
})
# An end tag closes nothing beyond these: one without a start tag in a cell leaves the cell and its table open.
SCOPE_STOP = P_SCOPE_STOP - {"button"}
# Parts of a table end within their own table; the end of a table also ends its open cell.
TABLE_PARTS = frozenset({"table", "caption", "colgroup", "thead", "tbody", "tfoot", "tr", "td", "th"})
TABLE_STOP = frozenset({"table"})

ELEMENT_FIELDS = (
    "pos", "end_pos", "parent_pos", "depth", "path", "path_tags", "tag", "attrs", "text_nodes", "inner_html",
    "own_text",
)


# What a start tag closes first: open elements with these tags, searched up to the nearest element with one of those.
_CELL_CLOSES = (frozenset({"td", "th"}), frozenset({"table", "tr"}))
CLOSED_BY = {
    "p": (frozenset({"p"}), P_SCOPE_STOP),
    "td": _CELL_CLOSES,
    "th": _CELL_CLOSES,
    "tr": (frozenset({"tr"}), frozenset({"table"})),
    "li": (frozenset({"li"}), frozenset({"ul", "ol"})),
}


def _start_markup(tag, attrs, void):
    parts = "".join(f' {k}="{escape(v, quote=True)}"' for k, v in attrs)
    return f"<{tag}{parts}{'/' if void else ''}>"


def _nearest(open_tags, wanted, stop):
    """Index of the innermost open element with a tag in ``wanted``; -1 if there is none or one in ``stop`` comes first."""
    for i in range(len(open_tags) - 1, -1, -1):
        if open_tags[i] in wanted:
            return i
        if open_tags[i] in stop:
            return -1
    return -1


class _Tree:
    """The elements of a page, built from its tokens.

    A token is ``(text, end tag, start tag, attributes)``: some text and the markup behind it, which is a comment if there is
    neither tag. An element is one place in parallel lists, in document order. Its text is a range of the page's text nodes
    and its inner HTML a range of the page's markup, so nothing is copied for the elements around it.
    """

    def __init__(self, tokens, with_markup=False):
        self.tags, self.attrs, self.parents, self.ends = tags, all_attrs, parents, ends = [], [], [], []
        self.text_from, self.text_to = text_from, text_to = [], []
        self.nodes, self.owners = nodes, owners = [], []  # text nodes and the element that each stands in
        self.raw = {}  # text of scripts and styles, which no other element has
        self.markup, self.markup_from, self.markup_to = [], {}, {}
        open_pos, open_tags, data = [], [], ""

        for text, end, start, attrs in tokens:
            # A stray "<" or an end tag that closes nothing doesn't end a text node.
            data = data + text if data else text
            index = -1
            if start is not None:
                if start in CLOSED_BY:
                    index = _nearest(open_tags, *CLOSED_BY[start])
            elif end is not None:
                if end in VOID_TAGS:
                    continue
                if open_tags and open_tags[-1] == end:
                    index = len(open_tags) - 1
                else:
                    index = _nearest(open_tags, (end,), P_SCOPE_STOP if end == "p" else TABLE_STOP if end in TABLE_PARTS else SCOPE_STOP)
                    if index < 0:
                        continue
            if data:
                if open_pos:
                    if not data.isascii():
                        data = unicodedata.normalize("NFC", data)
                    is_raw = open_tags[-1] in RAW_TEXT_TAGS
                    if is_raw:
                        self.raw.setdefault(open_pos[-1], []).append(data)
                    else:
                        nodes.append(data)
                        owners.append(open_pos[-1])
                    if with_markup:
                        self.markup.append(data if is_raw else escape(data, quote=False))
                data = ""
            if index >= 0:
                self._close(open_pos, open_tags, index, with_markup)
            if start is not None:
                pos, void = len(tags), start in VOID_TAGS
                tags.append(start)
                all_attrs.append(attrs)
                parents.append(open_pos[-1] if open_pos else None)
                ends.append(pos)
                text_from.append(len(nodes))
                text_to.append(len(nodes))
                if with_markup:
                    self.markup.append(_start_markup(start, attrs, void))
                    self.markup_from[pos] = self.markup_to[pos] = len(self.markup)
                if not void:
                    open_pos.append(pos)
                    open_tags.append(start)
        self._close(open_pos, open_tags, 0, with_markup)

    def _close(self, open_pos, open_tags, index, with_markup):
        """Close the open elements from ``index`` on, the innermost first."""
        last, n_nodes = len(self.tags) - 1, len(self.nodes)
        while len(open_pos) > index:
            pos, tag = open_pos.pop(), open_tags.pop()
            self.ends[pos], self.text_to[pos] = last, n_nodes
            if with_markup:
                self.markup_to[pos] = len(self.markup)
                self.markup.append(f"</{tag}>")


class _StdlibTokens(HTMLParser):
    """The tokens of the standard library's tokenizer (the behavior the regex tokenizer matches)."""

    def __init__(self, html):
        super().__init__(convert_charrefs=True)
        self.tokens, self.text = [], ""
        self.feed(html)
        self.close()
        self._token()

    def _token(self, end=None, start=None, attrs=None):
        self.tokens.append((self.text, end, start, attrs))
        self.text = ""

    def handle_starttag(self, tag, attrs):
        self._token(start=tag, attrs=[(name, value or "") for name, value in attrs])

    handle_startendtag = handle_starttag

    def handle_endtag(self, tag):
        self._token(end=tag)

    def handle_data(self, data):
        self.text += data

    def _comment(self, _):
        self._token()

    handle_comment = handle_decl = handle_pi = unknown_decl = _comment


_NAME_END = r"[\t\n\r\f />]"
_ATTRS = r"""((?:[^>"']|"[^"]*"|'[^']*')*+)"""
# One markup token at a '<': comment, declaration, processing instruction, end tag, script or style with its content, start tag.
_MARKUP = re.compile(
    r"<!--.*?(?:--!?>|\Z)"
    r"|<![^>]*(?:>|\Z)"
    r"|<\?[^>]*(?:>|\Z)"
    r"|</([a-zA-Z][^\t\n\r\f />\x00]*)[^>]*>"
    rf"|<((?i:{'|'.join(sorted(RAW_TEXT_TAGS))}))(?={_NAME_END}){_ATTRS}>(.*?)(?:(?i:</\2)(?={_NAME_END})[^>]*(?:>|\Z)|\Z)"
    rf"|<([a-zA-Z][^\t\n\r\f />\x00]*){_ATTRS}>",
    re.S,
)
_ATTR = re.compile(r"""([^\s/>][^\s/=>]*)(?:\s*=+\s*('[^']*'|"[^"]*"|(?!['"])[^>\s]*))?""")


def _attrs(raw: str) -> list:
    out = []
    for name, value in _ATTR.findall(raw):
        if value[:1] in ("'", '"') and value[-1:] == value[:1] and len(value) >= 2:
            value = value[1:-1]
        out.append((name.lower(), unescape(value) if "&" in value else value))
    return out


def _tokens(html: str) -> Iterator[tuple]:
    """Regex tokenizer: the standard library's token rules (tags and attribute names lower-cased,
    character references decoded in text and attribute values, script and style content
    raw, a stray ``<`` kept as text). One call of a compiled regex splits the page into texts and markup."""
    parts = _MARKUP.split(html)
    parts += [None] * _MARKUP.groups  # behind the last text
    for text, end, raw, raw_attrs, raw_text, start, attrs in zip(*[iter(parts)] * (_MARKUP.groups + 1)):
        if "&" in text:
            text = unescape(text)
        if start is not None:
            yield text, None, start.lower(), _attrs(attrs) if attrs else ()
        elif raw is not None:
            yield text, None, raw.lower(), _attrs(raw_attrs)
            yield raw_text, raw.lower(), None, None
        else:
            yield text, end and end.lower(), None, None


def _composed(nodes: list[str] | None) -> list[str] | None:
    """Text nodes whose joined text is NFC-normalized: an accent in a tag of its own moves to the letter before it."""
    if not nodes or len(nodes) < 2 or unicodedata.is_normalized("NFC", "".join(nodes)):
        return nodes
    out = nodes[:1]
    for node in nodes[1:]:
        at = next((i for i in reversed(range(len(out))) if out[i]), 0)
        while node and (unicodedata.combining(node[0]) or len(unicodedata.normalize("NFC", out[at][-1:] + node[0])) == 1) and out[at]:
            out[at], node = unicodedata.normalize("NFC", out[at] + node[0]), node[1:]
        out.append(node)
    return out


def element_columns(html: str | None, tags=None, text_tags=None, html_tags=None, stdlib: bool = False,
                    own_text: bool = False, fields=ELEMENT_FIELDS) -> dict[str, list]:
    """The elements of one page as a list for each of ``fields``; see ``page_elements``."""
    if html is None:
        return {name: [] for name in fields}
    tree = _Tree(_StdlibTokens(html).tokens if stdlib else _tokens(html), bool(html_tags))
    found = range(len(tree.tags)) if tags is None else [pos for pos, tag in enumerate(tree.tags) if tag in tags]
    nodes, raw = tree.nodes, tree.raw
    # Part of a normalized text is normalized, so most pages need one look for all their elements.
    text = "".join(nodes)
    composed = (lambda part: part) if text.isascii() or unicodedata.is_normalized("NFC", text) else _composed

    def per_parent(of_parent):
        """For each element the list of its parent, followed by what ``of_parent`` gives for that parent."""
        lists, below = [], {None: []}
        for pos, parent in enumerate(tree.parents):
            if parent not in below:
                below[parent] = [*lists[parent], of_parent(parent)]
            lists.append(below[parent])
        return lists

    def at_found(values):
        return values if tags is None else [values[pos] for pos in found]

    def text_nodes():
        return [
            None if text_tags is not None and tree.tags[pos] not in text_tags
            else raw.get(pos, []) if tree.tags[pos] in RAW_TEXT_TAGS
            else composed(nodes[tree.text_from[pos]:tree.text_to[pos]])
            for pos in found
        ]

    def own_texts():
        if not own_text:
            return [None] * len(found)
        own = {pos: list(texts) for pos, texts in raw.items()}
        for owner, node in zip(tree.owners, nodes):
            own.setdefault(owner, []).append(node)
        return [_composed(own.get(pos, [])) for pos in found]

    def inner_html():
        wanted = html_tags or ()
        return ["".join(tree.markup[tree.markup_from[pos]:tree.markup_to[pos]]) if tree.tags[pos] in wanted else None for pos in found]

    columns = {
        "pos": lambda: list(found),
        "end_pos": lambda: at_found(tree.ends),
        "parent_pos": lambda: at_found(tree.parents),
        "depth": lambda: [len(path) for path in at_found(per_parent(lambda pos: pos))],
        "path": lambda: at_found(per_parent(lambda pos: pos)),
        "path_tags": lambda: at_found(per_parent(lambda pos: tree.tags[pos])),
        "tag": lambda: at_found(tree.tags),
        "attrs": lambda: [dict(attrs) for attrs in at_found(tree.attrs)],
        "text_nodes": text_nodes,
        "inner_html": inner_html,
        "own_text": own_texts,
    }
    return {name: columns[name]() for name in fields}


def page_elements(html: str | None, tags=None, text_tags=None, html_tags=None, stdlib: bool = False,
                  own_text: bool = False) -> list[dict]:
    """Element rows of one page in document order of their start tags.

    ``pos`` numbers start tags from 0; ``end_pos`` is the last descendant's ``pos``;
    ``path`` lists the ancestors' positions from the root and ``path_tags`` their tags. ``text_nodes`` holds the
    decoded, NFC-normalized descendant text nodes (a script's or style's own content
    for those elements), for tags in ``text_tags`` only. ``inner_html`` is the element's
    content re-serialized from the parsed tree (text escaped, void elements as ``<br/>``,
    implied end tags written out), for tags in ``html_tags`` only. With ``own_text`` every
    element also carries its direct text children (``own_text``), whose total size is the
    page's text however deep the nesting. Only ``tags`` are
    returned; ``None`` means all. ``stdlib`` tokenizes with ``html.parser`` instead of the
    faster regex tokenizer that follows its rules.
    """
    columns = element_columns(html, tags, text_tags, html_tags, stdlib, own_text)
    return [dict(zip(columns, values)) for values in zip(*columns.values())]
