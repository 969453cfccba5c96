"""Per-page HTML reading: the only Python step of the extraction.

A page is tokenized once, in time linear in its length, into a small tree that keeps what the extraction rules depend on: every text node
(blank ones included), comments as separate nodes, no inserted ``tbody``,
void ``br``/``img`` elements, and forgiving recovery from unclosed tags.

Pages of a site repeat the same blocks with other numbers.  What the rules find in such a
block is worked out once and then read from its texts by position.  Where few labels are
looked for, the parts of a page that can't hold them stay unread.

Rules are plain data (see :mod:`geoprofile.plans.rules`).  For one page,
:class:`PageReader` returns ``{key: [raw strings in document order]}``.  All
choosing, cleaning, typing and nesting happens afterwards in Spark
expressions; this module only finds raw text.
"""

from __future__ import annotations

import re
from html import unescape

# Elements that never hold children.
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Opening the key tag closes the innermost open element while it is one of
# the listed tags (forgiving recovery for unclosed paragraphs, items, cells).
_FONTSTYLE = ("b", "i", "u", "s", "tt", "big", "small", "strike", "font", "em", "strong")
START_CLOSES = {
    "p": ("p",) + _FONTSTYLE,
    "div": ("p",),
    "ul": ("p",),
    "ol": ("p",),
    "table": ("p", "a"),
    "blockquote": ("p",),
    "section": ("p",),
    "h1": ("p",), "h2": ("p",), "h3": ("p",), "h4": ("p",), "h5": ("p",), "h6": ("p",),
    "li": ("li", "p"),
    "tr": ("tr", "td", "th", "p"),
    "td": ("td", "th", "p"),
    "th": ("td", "th", "p"),
    "a": ("a",),
}

# A stray end tag may only close elements of lower or equal priority.
END_PRIORITY = {"div": 150, "td": 160, "th": 160, "tr": 170, "thead": 180, "tbody": 180,
                "tfoot": 180, "table": 190, "head": 200, "body": 200, "html": 220}

XPATH_SPACE = " \t\n\r"


class Text:
    __slots__ = ("data", "parent", "pos", "idx")

    def __init__(self, data, parent, pos, idx):
        self.data, self.parent, self.pos, self.idx = data, parent, pos, idx


class Comment:
    __slots__ = ("parent", "pos", "idx")

    def __init__(self, parent, pos, idx):
        self.parent, self.pos, self.idx = parent, pos, idx


class Element:
    """An element; one made by :meth:`_TreeBuilder.read_blocks` holds its markup in
    ``inner`` until its ``kids`` are first asked for."""

    __slots__ = ("tag", "attrs", "parent", "kids", "pos", "idx", "inner")

    def __init__(self, tag, attrs, parent, pos, idx):
        self.tag, self.attrs, self.parent, self.pos, self.idx = tag, attrs, parent, pos, idx

    def __getattr__(self, name):
        if name != "kids":
            raise AttributeError(name)
        markup, tree = self.inner
        self.kids = []
        tree.lists.append(self.kids)
        _TreeBuilder(tree.tags, self, tree.lists).read(markup)
        return self.kids

    def cls(self):
        return self.attrs.get("class") or ""


class _TreeBuilder:
    """Builds the tree below ``root``.  ``tags`` are the :class:`_Tags` of the task.

    ``texts`` lists the text nodes and ``elements`` the elements with attributes,
    in page order.
    """

    def __init__(self, tags, root=None, lists=None):
        self.lists = [] if lists is None else lists
        if root is None:
            root = Element("#document", {}, None, 0, 0)
            root.kids = []
            self.lists.append(root.kids)
        self.tags, self.root, self.stack, self.n = tags, root, [root], root.pos + 1
        self.elements, self.texts = [], []

    def start(self, tag, attrs, opens=True):
        stack = self.stack
        closes = START_CLOSES.get(tag)
        if closes:
            while len(stack) > 1 and stack[-1].tag in closes:
                stack.pop()
        parent = stack[-1]
        el = Element(tag, attrs, parent, self.n, len(parent.kids))
        self.n += 1
        parent.kids.append(el)
        if attrs:
            self.elements.append(el)
        el.kids = []
        self.lists.append(el.kids)
        if opens:
            stack.append(el)

    def end(self, tag):
        stack, prio = self.stack, END_PRIORITY.get(tag, 100)
        for i in range(len(stack) - 1, 0, -1):
            name = stack[i].tag
            if name == tag:
                del stack[i:]
                return
            if END_PRIORITY.get(name, 100) > prio:
                return

    def text(self, data):
        parent = self.stack[-1]
        kids = parent.kids
        if kids and type(kids[-1]) is Text:
            kids[-1].data += data
            return
        node = Text(data, parent, self.n, len(kids))
        kids.append(node)
        self.texts.append(node)
        self.n += 1

    def comment(self):
        parent = self.stack[-1]
        parent.kids.append(Comment(parent, self.n, len(parent.kids)))
        self.n += 1

    def read(self, html):
        """Add all of ``html``."""
        self.add(_TOKENS.findall(html))

    def add(self, tokens):
        """Add tokens: texts, tags, comments, scripts with their bodies, and an unfinished rest."""
        stack, tags, texts, elements, lists, n = self.stack, self.tags, self.texts, self.elements, self.lists, self.n
        parent = stack[-1]
        kids = parent.kids
        for token in tokens:
            if token[0] != "<":
                if "&" in token:
                    token = unescape(token)
                if kids and type(kids[-1]) is Text:
                    kids[-1].data += token
                else:
                    node = Text(token, parent, n, len(kids))
                    kids.append(node)
                    texts.append(node)
                    n += 1
                continue
            kind, tag, attrs, closes = tags[token]
            if kind == END:
                if parent.tag == tag:
                    stack.pop()
                else:
                    self.end(tag)
                parent = stack[-1]
                kids = parent.kids
            elif kind <= EMPTY:
                if closes and parent.tag in closes:
                    while len(stack) > 1 and stack[-1].tag in closes:
                        stack.pop()
                    parent = stack[-1]
                    kids = parent.kids
                el = Element(tag, attrs, parent, n, len(kids))
                n += 1
                kids.append(el)
                if attrs:
                    elements.append(el)
                if kind == START:
                    stack.append(el)
                    parent, kids = el, []
                    el.kids = kids
                    lists.append(kids)
                else:
                    el.kids = ()
            else:
                self.n = n
                if kind == COMMENT:
                    self.comment()
                elif kind == OTHER:
                    _tokenize(token, self)
                n, parent = self.n, stack[-1]
                kids = parent.kids
        self.n = n

    def read_blocks(self, html, wanted):
        """Add all of ``html``, but leave each ``div`` that ``wanted`` is false for unread
        until its kids are asked for.

        Only divs are left whose markup acts on nothing outside them, so the tree is
        the same as after :meth:`read`.
        """
        stack, start_of, tokens = self.stack, _BLOCK_START.match, []
        for token in _BLOCKS.findall(html):
            start = start_of(token) if token[-6:] == "</div>" else None
            if start is None:
                tokens.append(token)
                continue
            if tokens:
                self.add(tokens)
                tokens = []
            stop = start.end()
            inner = token[stop:-6]
            if wanted(token):
                self.add((token[:stop],))
                depth = len(stack) - 1
                self.read_blocks(inner, wanted)
                del stack[depth:]
                continue
            while stack[-1].tag == "p":
                stack.pop()
            parent = stack[-1]
            el = Element("div", self.tags[token[:stop]][2], parent, self.n, len(parent.kids))
            el.inner = inner, self
            parent.kids.append(el)
            self.n += len(token)
        self.add(tokens)

    def forget(self):
        """Take the tree apart, so that its memory is free at once."""
        for kids in self.lists:
            kids.clear()


# One pass over the page: comments, tags (with their attribute text),
# declarations and processing instructions, and text.  Tag and attribute
# names are lower-cased and character references in text and attribute
# values are decoded, as the standard library's parser does; script and
# style bodies are raw text up to their end tag.
#
# A tag that never ends (a page cut off inside it) is no text: the page ends
# before it.  Quotes may hide a ``>``.  Where they don't pair up, the first tag
# without an end shows it, and quotes count for nothing from there on, so no
# part of a page is searched for the same end twice.
_TAG = r"<(/?)([a-zA-Z][^\t\n\r\f />\x00]*+)(%s)>"
_REST = r"|<[!?][^>]*+>|((?:[^<]++|<(?![a-zA-Z!?]|/[a-zA-Z]))++)"
_TOKEN, _TOKEN_NO_QUOTES = (
    re.compile(r"<!--(.*?)(?:--!?>|\Z)|" + _TAG % attributes + _REST, re.S)
    for attributes in (r"(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+", r"[^>]*+"))
_ATTR = re.compile(r"""([^\s/>=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
_RAW_TEXT = {"script", "style"}


def _attrs(text):
    out = {}
    for m in _ATTR.finditer(text):
        name, value = m.group(1).lower(), m.group(2)
        if value is not None:
            if value[:1] in ("'", '"'):
                value = value[1:-1]
            value = unescape(value)
        out.setdefault(name, value or "")
    return out


_RAW_END = {t: re.compile(r"</%s(?=[\t\n\r\f />])" % t, re.I) for t in _RAW_TEXT}


def _tokenize(html: str, tb: "_TreeBuilder") -> None:
    """Add ``html`` token by token: the way for markup that :data:`_TOKENS` can't split."""
    match = _TOKEN.match
    pos, n = 0, len(html)
    while pos < n:
        m = match(html, pos)
        if m is None:
            if match == _TOKEN_NO_QUOTES.match:
                return
            match = _TOKEN_NO_QUOTES.match
            continue
        pos = m.end()
        group = m.lastindex
        if group == 5:
            tb.text(unescape(m.group(5)))
        elif group == 4:
            slash, tag, attr_text = m.group(2, 3, 4)
            tag = tag.lower()
            if slash:
                tb.end(tag)
                continue
            attr_text = attr_text.rstrip()
            closed = attr_text.endswith("/")
            tb.start(tag, _attrs(attr_text.rstrip("/")), not closed and tag not in VOID)
            if tag in _RAW_TEXT and not closed:
                found = _RAW_END[tag].search(html, pos)
                stop = found.start() if found else n
                if stop > pos:
                    tb.text(html[pos:stop])
                pos = stop
        elif group == 1:
            tb.comment()


# The same tokens as plain strings, found in one call.  A script or style comes with its
# body.  What follows a tag without an end, or a script whose tag may close itself, is one
# last token for _tokenize.
_SPACE = r"[\t\n\r\f >]"
_QUOTED = r"\"[^\"]*+\"|'[^']*+'"
_RAW = "|".join(rf"<(?i:{t})(?={_SPACE})(?:[^>\"'/]++|{_QUOTED})*+>(?:[^<]++|<(?!/(?i:{t})[\t\n\r\f />]))*+"
                for t in sorted(_RAW_TEXT))
_ANY_TOKEN = (r"[^<]++(?:<(?![a-zA-Z!?]|/[a-zA-Z])[^<]*+)*+|" + _RAW
              + r"|<(?!(?i:script|style)[\t\n\r\f />\x00])/?[a-zA-Z][^\t\n\r\f />\x00]*+(?:[^>\"']++|" + _QUOTED + ")*+>"
              + r"|<!--(?s:.*?)(?:--!?>|\Z)|<[!?][^>]*+>|(?:<(?![a-zA-Z!?]|/[a-zA-Z])[^<]*+)++|(?s:<.*)")
_TOKENS = re.compile(_ANY_TOKEN)

# A div that can be left unread: its start tags close nothing outside it, and every end tag
# that could reach beyond a div has its start inside.  Text after an end tag is only taken where
# that tag surely closed something; else it could continue the text before, and hold a label in parts.
_PLAIN = r"(?:[^<>\"'/]++|\"[^\"<>]*+\"|'[^'<>]*+')*+>"
_INLINE = "a|b|blockquote|br|em|font|h[1-6]|i|img|li|ol|p|small|span|strong|u|ul"
_PAIRS = "|".join(rf"{t}(?={_SPACE}){_PLAIN}[^<]*+</{t}>" for t in ("a", "b", "font", "i", "li", "p", "small", "span"))
_CONTENT = (rf"[^<]++|<(?:{_PAIRS})|<(?:{_INLINE})(?=[\t\n\r\f />])(?:[^<>\"']++|\"[^\"<>]*+\"|'[^'<>]*+')*+>"
            rf"|</(?:{_INLINE})>\s*+(?=<)|<!--(?:[^-]++|-(?!-))*+-->")
_TABLE = "<table(?=%s)%s" % (_SPACE, _PLAIN) + r"\s*+(?:<tr(?=%s)%s\s*+(?:<td(?=%s)%s[^<]*+</td>\s*+)*+</tr>\s*+)*+</table>" % (
    (_SPACE, _PLAIN) * 2)
_BLOCK_START = re.compile(rf"<div(?={_SPACE}){_PLAIN}")
_BLOCK = rf"{_BLOCK_START.pattern}(?:{_CONTENT}|{_TABLE})*+</div>"
for _ in range(2):
    _BLOCK = rf"{_BLOCK_START.pattern}(?:{_CONTENT}|{_TABLE}|{_BLOCK})*+</div>"
_BLOCKS = re.compile(_BLOCK + "|" + _ANY_TOKEN)

START, EMPTY, END, COMMENT, NOTHING, OTHER = range(6)


class _Tags(dict):
    """What each tag means: (kind, name, attributes, names that it closes).

    Pages repeat their tags, so the latest ones are kept.
    """

    LIMIT, LONGEST = 20_000, 200

    def __missing__(self, token):
        found = self.parsed(token)
        if len(token) <= self.LONGEST:
            if len(self) >= self.LIMIT:
                self.clear()
            self[token] = found
        return found

    @staticmethod
    def parsed(token):
        if token.startswith("<!--"):
            return COMMENT, None, None, None
        m = _TOKEN.fullmatch(token)
        if m is None or m.lastindex == 5 or m.lastindex == 4 and m.group(3).lower() in _RAW_TEXT and not m.group(2):
            return OTHER, None, None, None
        if m.lastindex is None:
            return NOTHING, None, None, None
        slash, tag, attr_text = m.group(2, 3, 4)
        tag, attr_text = tag.lower(), attr_text.rstrip()
        if slash:
            return END, tag, None, None
        kind = EMPTY if tag in VOID or attr_text.endswith("/") else START
        return kind, tag, _attrs(attr_text.rstrip("/")), START_CLOSES.get(tag)


# --- navigation helpers --------------------------------------------------

def _texts(el):
    return [k for k in el.kids if type(k) is Text]


def _first_text(el):
    for k in el.kids:
        if type(k) is Text:
            return k.data
    return None


def _joined_text(el):
    parts = [k.data for k in el.kids if type(k) is Text]
    return "".join(parts) if parts else None


def _children(el, tag):
    return [k for k in el.kids if type(k) is Element and k.tag == tag]


def _nth_child(el, tag, n):
    """XPath ``tag[n]`` (1-based among same-tag children)."""
    i = 0
    for k in el.kids:
        if type(k) is Element and k.tag == tag:
            i += 1
            if i == n:
                return k
    return None


def _later_siblings(node):
    p = node.parent
    return p.kids[node.idx + 1:] if p is not None else []


def _later_sibling_elems(node, tag=None):
    return [k for k in _later_siblings(node)
            if type(k) is Element and (tag is None or k.tag == tag)]


def _has_class(el, token):
    """XPath ``contains(@class, token)``: a substring test."""
    return token in el.cls()


def _cell_texts(container, row, col=2):
    """``container/tr[row]/td[col]/text()``."""
    tr = _nth_child(container, "tr", row)
    if tr is None:
        return []
    td = _nth_child(tr, "td", col)
    return _texts(td) if td is not None else []


def _table_cells(containers, row, col=2):
    """``containers/table/tr[row]/td[col]/text()``."""
    out = []
    for c in containers:
        for t in _children(c, "table"):
            out.extend(_cell_texts(t, row, col))
    return out


def _descendants(el, tag=None):
    out = []
    todo = list(reversed(el.kids))
    while todo:
        k = todo.pop()
        if type(k) is Element:
            if tag is None or k.tag == tag:
                out.append(k)
            todo.extend(reversed(k.kids))
    return out


def _descendant_texts(el):
    out = []
    todo = list(reversed(el.kids))
    while todo:
        k = todo.pop()
        if type(k) is Text:
            out.append(k)
        elif type(k) is Element:
            todo.extend(reversed(k.kids))
    return out


def _ordered(nodes):
    seen = {}
    for n in nodes:
        seen[id(n)] = n
    return sorted(seen.values(), key=lambda n: n.pos)


def _data(nodes):
    return [n.data for n in _ordered(nodes)]


# --- shapes: each maps the anchors of one label to {suffix: [text nodes]} --

def _shape_next(anchors, p):
    out = []
    for a in anchors:
        sib = _later_siblings(a)
        if sib and type(sib[0]) is Text and sib[0].data.strip(XPATH_SPACE):
            out.append(sib[0])
    return {"": out}


def _pair(containers_of):
    def shape(anchors, p):
        local, state = [], []
        for a in anchors:
            cs = containers_of(a)
            local += _table_cells(cs, 1)
            state += _table_cells(cs, 2)
        return {"local": local, "state": state}
    return shape


def _chart_containers(a):
    return [e for e in _later_sibling_elems(a, "div") if _has_class(e, "hgraph")]


def _wrap_containers(a):
    out, e = [], a.parent
    while e is not None:
        if e.tag == "div" and _has_class(e, "hgraph"):
            out.append(e)
        e = e.parent
    return out


def _shape_table(anchors, p):
    local, state = [], []
    for a in anchors:
        for t in _later_sibling_elems(a, "table"):
            local += _cell_texts(t, 1)
            state += _cell_texts(t, 2)
    return {"local": local, "state": state}


def _shape_any(anchors, p):
    local, state = [], []
    for a in anchors:
        for e in _later_sibling_elems(a):
            local += _cell_texts(e, 1)
            state += _cell_texts(e, 2)
    return {"local": local, "state": state}


def _shape_up(anchors, p):
    # The table follows the anchor's parent, or its grandparent where the label
    # is a link inside a bold title; wider ancestors hold other topics' tables.
    local, state = [], []
    for a in anchors:
        above = [e for e in (a.parent, a.parent and a.parent.parent) if e is not None]
        tables = next(filter(None, (_later_sibling_elems(e, "table") for e in above)), [])
        for t in tables:
            local += _cell_texts(t, 1)
            state += _cell_texts(t, 2)
    return {"local": local, "state": state}


def _list_items(a):
    par = a.parent
    if par is None:
        return []
    return [e for e in _later_sibling_elems(par, "li") if not _has_class(e, "text-center")]


def _shape_li(anchors, p):
    labels, values = [], []
    for a in anchors:
        for li in _list_items(a):
            labels += _texts(li)
            for sp in _children(li, "span"):
                values += _texts(sp)
    return {"label": labels, "value": values}


def _shape_li_nested(anchors, p):
    labels, values = [], []
    for a in anchors:
        for li in _list_items(a):
            for ul in _children(li, "ul"):
                for sub in _children(ul, "li"):
                    labels += _texts(sub)
                    for sp in _children(sub, "span"):
                        values += _texts(sp)
    return {"label": labels, "value": values}


def _shape_li_badge(anchors, p):
    labels, values = [], []
    for a in anchors:
        for li in _list_items(a):
            labels += _texts(li)
            for sp in _children(li, "span"):
                if _has_class(sp, "badge"):
                    values += _texts(sp)
    return {"label": labels, "value": values}


def _shape_li_dual(anchors, p):
    labels, values, percents = [], [], []
    for a in anchors:
        for li in _list_items(a):
            labels += _texts(li)
            for sp in _children(li, "span"):
                if _has_class(sp, "alert-info"):
                    percents += _texts(sp)
                else:
                    values += _texts(sp)
    return {"label": labels, "value": values, "percent": percents}


def _shape_group(anchors, p):
    labels, values = [], []
    for a in anchors:
        par = a.parent
        if par is None:
            continue
        for ul in _later_sibling_elems(par, "ul"):
            if not _has_class(ul, "list-group"):
                continue
            for li in _children(ul, "li"):
                if not _has_class(li, "list-group-item"):
                    continue
                for b in _children(li, "b"):
                    labels += _texts(b)
                for sp in _children(li, "span"):
                    values += _texts(sp)
    return {"label": labels, "value": values}


def _shape_ul(anchors, p):
    labels, values = [], []
    for a in anchors:
        for ul in _later_sibling_elems(a, "ul"):
            for li in _children(ul, "li"):
                for b in _children(li, "b"):
                    labels += _texts(b)
                values += _texts(li)
    return {"label": labels, "value": values}


def _shape_titled(anchors, p):
    labels, local, state = [], [], []
    for a in anchors:
        for e in _later_sibling_elems(a):
            for b in _children(e, "b"):
                labels += _texts(b)
            charts = [d for d in _children(e, "div") if _has_class(d, "hgraph")]
            local += _table_cells(charts, 1)
            state += _table_cells(charts, 2)
    return {"label": labels, "local": local, "state": state}


def _link_rows(links):
    links = _ordered(links)
    return [(_joined_text(a), a.attrs.get("href")) for a in links]


def _shape_links(anchors, p):
    needle = p.get("href_contains", "zips")
    links = []
    for a in anchors:
        links += [e for e in _later_sibling_elems(a, "a") if needle in (e.attrs.get("href") or "")]
    rows = _link_rows(links)
    return {"text": [r[0] for r in rows], "href": [r[1] for r in rows]}


SHAPES = {
    "NEXT": _shape_next,
    "CHART": _pair(_chart_containers),
    "WRAP": _pair(_wrap_containers),
    "TABLE": _shape_table,
    "ANY": _shape_any,
    "UP": _shape_up,
    "LI": _shape_li,
    "LI_NESTED": _shape_li_nested,
    "LI_BADGE": _shape_li_badge,
    "LI_DUAL": _shape_li_dual,
    "GROUP": _shape_group,
    "UL": _shape_ul,
    "TITLED": _shape_titled,
    "LINKS": _shape_links,
}


#: How far above a label's element each shape looks for siblings.  Shapes that aren't listed
#: may read any part of the page.
REACH = {"NEXT": 0, "CHART": 0, "TABLE": 0, "ANY": 0, "UL": 0, "TITLED": 0,
         "LI": 1, "LI_NESTED": 1, "LI_BADGE": 1, "LI_DUAL": 1, "GROUP": 1, "UP": 2}


def _header(tb, p):
    """Links of the first ``div`` with class token ``alert`` that is the first
    element child of its parent, with the ``small`` right after each link."""
    token = p.get("class_token", "alert")
    box = None
    for e in tb.elements:
        if e.tag == "div" and token in e.cls().split():
            first = next((k for k in e.parent.kids if type(k) is Element), None)
            if first is e:
                box = e
                break
    if box is None:
        return {}
    texts, hrefs, smalls = [], [], []
    for a in _descendants(box, "a"):
        texts.append(_joined_text(a))
        hrefs.append(a.attrs.get("href"))
        small = None
        for k in _later_siblings(a):
            if type(k) is Text and not k.data.strip(XPATH_SPACE):
                continue
            if type(k) is Element and k.tag == "small":
                small = _joined_text(k) or ""
            break
        smalls.append(small)
    return {"text": texts, "href": hrefs, "small": smalls}


def _notable(anchors, p):
    direct, paras = [], []
    for a in anchors:
        gp = a.parent.parent if a.parent is not None else None
        if gp is None:
            continue
        direct += _texts(gp)
        paras += _later_sibling_elems(gp, "p")
    out = {"locations": _data(direct)}
    titles = []
    for i, para in enumerate(_ordered(paras)):
        title = None
        for b in _descendants(para, "b"):
            for f in _children(b, "font"):
                t = _texts(f)
                if t and (title is None or t[0].pos < title.pos):
                    title = t[0]
        titles.append(title.data if title is not None else None)
        out["p%d" % i] = [t.data for t in _descendant_texts(para)]
    out["titles"] = titles
    return out


def _section(tb, section_id):
    sec = None
    for e in tb.elements:
        if e.tag == "section" and e.attrs.get("id") == section_id:
            sec = e
            break
    if sec is None:
        return {}
    out = {"text": [t.data for t in _texts(sec)]}
    out["b"] = [t.data for b in _children(sec, "b") for t in _texts(b)]
    ps = _children(sec, "p")
    out["p"] = [t.data for x in ps for t in _texts(x)]
    out["p/b"] = [t.data for x in ps for b in _children(x, "b") for t in _texts(b)]
    divs = _children(sec, "div")
    lis = [li for d in divs for ul in _children(d, "ul") for li in _children(ul, "li")]
    out["div/ul/li"] = [t.data for li in lis for t in _texts(li)]
    out["div/ul/li/b"] = [t.data for li in lis for b in _children(li, "b") for t in _texts(b)]
    for k, d in enumerate(divs, start=1):
        for t in _children(d, "table"):
            for r, tr in enumerate(_children(t, "tr"), start=1):
                for c, td in enumerate(_children(tr, "td"), start=1):
                    vals = [x.data for x in _texts(td)]
                    out.setdefault("div/table/tr[%d]/td[%d]" % (r, c), []).extend(vals)
                    out.setdefault("div[%d]/table/tr[%d]/td[%d]" % (k, r, c), []).extend(vals)
    bq_divs = [d for bq in _children(sec, "blockquote") for d in _children(bq, "div")]
    if bq_divs:
        out["blockquote/div#n"] = [str(len(bq_divs))]
    for k, d in enumerate(bq_divs, start=1):
        out["blockquote/div[%d]/b" % k] = [t.data for b in _children(d, "b") for t in _texts(b)]
        tables = _descendants(d, "table")
        for r in (1, 2):
            cells = []
            for t in tables:
                cells += _cell_texts(t, r)
            out["blockquote/div[%d]/tr[%d]" % (k, r)] = _data(cells)[:1]
    return out


class _Labels(dict):
    """The labels that each text contains.  Pages repeat their short texts, so the latest are kept."""

    LIMIT, LONGEST = 50_000, 100

    def __init__(self, labels):
        self.labels = labels
        self.find = _finder(labels)

    def __missing__(self, text):
        found = tuple(self.find(text))
        if len(text) <= self.LONGEST:
            if len(self) >= self.LIMIT:
                self.clear()
            self[text] = found
        return found


def _finder(labels):
    """A function that gives the labels contained in a text (by an Aho-Corasick
    automaton when ``pyahocorasick`` is installed)."""
    try:
        import ahocorasick
    except ImportError:
        return lambda text: [lab for lab in labels if lab in text]
    auto = ahocorasick.Automaton()
    for lab in labels:
        auto.add_word(lab, lab)
    auto.make_automaton()
    return (lambda text: {lab for _, lab in auto.iter(text)}) if labels else (lambda text: ())


# A text's leading number, which tells nothing about the block around it.
_NUMBER = re.compile(r">[ \t\n\r$(+-]*+[0-9](?:[0-9,. \t\n\r$()+-]|%(?=[)<]| \())*+")
_NUMBER_START = re.compile(r"[0-9,. \t\n\r$()+-]|%(?:[)<]| \(|\Z)|\Z")
_MARKUP = re.compile(r"<[^>]*+>")


class _Blocks(dict):
    """What the rules find in a block, by its markup without leading numbers: the labels, and
    for each key the positions of its texts.  None: only the whole page tells.
    """

    LIMIT, LONGEST = 5_000, 3_000

    def __init__(self, reader):
        self.reader = reader
        # A label that starts like a number could begin in what is left out.
        self.usable = not any(map(_NUMBER_START.match, reader.labels.labels))
        self.whole_page = reader.header_marks | {
            label for _, shape, label, _ in reader.rules if shape not in REACH and label}

    def find(self, block):
        if len(block) > self.LONGEST or not self.usable:
            return None
        for mark in self.whole_page:
            if mark in block:
                return None
        form = _NUMBER.sub(">0", block)
        if form in self:
            return self[form]
        if len(self) >= self.LIMIT:
            self.clear()
        found = self[form] = self.worked_out(block)
        return found

    def worked_out(self, block):
        reader = self.reader
        tb = _TreeBuilder(reader.tags)
        tb.read(block)
        anchors = reader.anchors(tb)
        if not anchors:
            return (), ()
        pieces = [(i, unescape(t)) for i, t in enumerate(_MARKUP.split(block)) if t]
        if [t for _, t in pieces] != [t.data for t in tb.texts]:
            return None
        place = {id(text): i for text, (i, _) in zip(tb.texts, pieces)}
        box, found = tb.root.kids[0], []
        for rule_id, shape, label, params in reader.rules:
            if shape in ("HEADER", "SECTION") or label not in anchors:
                continue
            if shape not in REACH or not all(_inside(a, box, REACH[shape]) for a in anchors[label]):
                return None
            for suffix, texts in SHAPES[shape](anchors[label], params).items():
                if texts:
                    found.append((_key(rule_id, suffix), [place[id(t)] for t in _ordered(texts)]))
        return tuple(anchors), found


def _inside(el, box, levels):
    """Whether ``el`` and its ancestors up to ``levels`` above lie below ``box``."""
    for _ in range(levels + 1):
        if el is box or el is None:
            return False
        el = el.parent
    return True


def _key(rule_id, suffix):
    return rule_id + ("." + suffix if suffix else "")


def keys_of(rules):
    """Every key that ZIP page rules can give.  Texts of notable paragraphs, whose number
    varies, have one key together (see :func:`fields_of`)."""
    parts = {"HEADER": ("text", "href", "small"), "NOTABLE": ("locations", "titles")}
    return [_key(rule_id, part) for rule_id, shape, _, params in rules
            for part in (parts.get(shape) or SHAPES[shape]([], params))]


def fields_of(found, keys, lists):
    """The values of what :meth:`PageReader.read` found on some pages, key by key, and for each
    rule of ``lists`` the texts of its paragraphs."""
    columns = [[page.get(key) for page in found] for key in keys]
    for rule_id in lists:
        columns.append([[page.get(f"{rule_id}.p{i}") for i in range(len(page.get(rule_id + ".titles", ())))]
                        for page in found])
    return columns


class PageReader:
    """Applies extraction rules to pages.  Build one per task: it keeps what pages share.

    ``rules`` is a sequence of ``(rule_id, shape, label, params)`` tuples.
    """

    #: With more labels than this, nearly every block of a page holds one.
    FEW_LABELS = 25

    def __init__(self, rules):
        self.rules = rules
        self.tags = _Tags()
        names = sorted({r[2] for r in rules if r[1] not in ("HEADER", "SECTION")})
        self.labels = _Labels(names)
        self.header_marks = {r[3].get("class_token", "alert") for r in rules if r[1] == "HEADER"}
        marks = {n.strip() for n in names} | self.header_marks
        self.few = len(marks) <= self.FEW_LABELS
        self.has_mark = re.compile("|".join(map(re.escape, sorted(marks)))).search if marks else lambda text: None
        self.blocks = _Blocks(self)

    def _holds_mark(self, block):
        return self.has_mark(block) or "&" in block and self.has_mark(unescape(block))

    def tree(self, html, labels=None, out=None):
        """The tree of one page, however broken its markup.

        With ``labels`` and ``out``, blocks of a known form add theirs there and stay unread.
        """
        def wanted(block):
            if self.few and not self._holds_mark(block):
                return False
            known = None if out is None else self.blocks.find(block)
            if known is None:
                return True
            if known[0]:
                labels.update(known[0])
                texts = _MARKUP.split(block)
                for key, places in known[1]:
                    found = [unescape(texts[i]) if "&" in texts[i] else texts[i] for i in places]
                    if key in out:
                        out[key] += found
                    else:
                        out[key] = found
            return False

        tb = _TreeBuilder(self.tags)
        tb.read_blocks(html, wanted)
        return tb

    def anchors(self, tb):
        """The elements whose first text holds a label, by label."""
        anchors, labels = {}, self.labels
        if labels.labels:
            for text in tb.texts:
                for lab in labels[text.data]:
                    e = text.parent
                    if e is not tb.root and next(k for k in e.kids if type(k) is Text) is text:
                        anchors.setdefault(lab, []).append(e)
        return anchors

    def read(self, html):
        """``{key: [raw, ...]}`` of one page, where key is the rule id, or
        ``rule_id.part`` for shapes with several parts.  Missing parts are
        absent from the dict.
        """
        if not html:
            return {}
        known, out = set(), {}
        tb = self.tree(html, known, out)
        anchors = self.anchors(tb)
        if not known.isdisjoint(anchors):
            # A label both in a known block and elsewhere: their texts may overlap.
            tb.forget()
            out = {}
            tb = self.tree(html)
            anchors = self.anchors(tb)
        for rule_id, shape, label, params in self.rules:
            if shape == "HEADER":
                parts = _header(tb, params)
            elif shape == "SECTION":
                parts = _section(tb, label)
            elif label not in anchors:
                continue
            elif shape == "NOTABLE":
                parts = _notable(anchors[label], params)
            elif shape == "LINKS":
                parts = _shape_links(anchors[label], params)
            else:
                parts = {k: _data(v) for k, v in SHAPES[shape](anchors[label], params).items()}
            for suffix, vals in parts.items():
                if vals:
                    out[_key(rule_id, suffix)] = vals
        tb.forget()
        return out


def read_page(html, rules):
    """Apply extraction rules to a single page (see :class:`PageReader`)."""
    return PageReader(rules).read(html)
