"""Reading page markup: the one Python stage of the page jobs.

``extract(html_col, fields)`` returns a struct column with one field per requested value.
Each page is parsed once per task, whatever the number of fields, by the standard library's
``html.parser``; everything after extraction (stripping, matching labels, typing, aligning
lists) is done by native Spark expressions on the returned texts.

Pages are read as written, not repaired the way a browser would:

- an end tag closes everything up to its nearest open match; an unmatched end tag is ignored;
- an opening tag never closes another (a new ``p`` nests inside an open ``p``);
- void tags (``br``, ``img``, ``meta`` ...) take no children;
- script and style content is text, never elements; comments hold no elements;
- an element's text joins its descendants' text, entities decoded, skipping comments and
  the content of ``script``, ``style`` and ``template``;
- a text node made only of ASCII white space becomes one newline if it holds one, else one
  space (except inside ``pre`` and ``textarea``);
- tag and attribute names are case-insensitive; a repeated attribute keeps its last value
  and an attribute written without a value is the empty string.

The class test used by selectors passes when one class token, or the whole class attribute
(its tokens joined by single spaces), equals the wanted name.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

# Tags that never have children.
VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link menuitem meta param source track wbr "
    "basefont bgsound command frame image isindex nextid spacer".split()
)
# Tags whose text is not part of an enclosing element's text.
HIDDEN_TEXT_TAGS = frozenset({"script", "style"})
# Tags inside which white-space-only text is kept as written.
WHITESPACE_TAGS = frozenset({"pre", "textarea"})
ASCII_WHITESPACE = " \n\t\f\r"

# Text without entities up to a plain tag: an end tag, or a start tag whose attributes are all written
# name="value". Left out are elements whose content html.parser may take as text.
PLAIN_MARKUP = re.compile(
    r"""([^<&]*)<(?:/([a-z][a-z0-9]*)
    |(?!(?:script|style|title|textarea|xmp|iframe|noembed|noframes|plaintext)\b)
     ([a-z][a-z0-9]*)((?:[ ][a-z][-a-z0-9]*="[^"&]*")*))>""",
    re.VERBOSE | re.IGNORECASE | re.ASCII,
)
PLAIN_ATTRIBUTE = re.compile(r' ([^=]+)="([^"]*)"')

_TEXT, _OTHER = -1, -2

PAGES_AT_ONCE = 100


class Page:
    """A parsed page held as flat lists in document order.

    Every node (element, text, comment, declaration) gets a sequence number in creation
    order. An element's descendants are exactly the nodes numbered between its own number
    and ``end``, because they are created while it is open.
    """

    __slots__ = ("tag", "attrs", "seq", "end", "elem_end", "by_tag", "node_parent", "node_elem",
                 "text_seq", "text_val", "_cache")

    def __init__(self):
        self.tag: list[str] = []
        self.attrs: list[dict] = []
        self.seq: list[int] = []
        self.end: list[int] = []
        self.elem_end: list[int] = []
        self.by_tag: dict[str, list[int]] = {}
        self.node_parent: list[int] = []
        self.node_elem: list[int] = []
        self.text_seq: list[int] = []
        self.text_val: list[str] = []
        self._cache: dict = {}

    def text(self, i: int) -> str:
        a = bisect_right(self.text_seq, self.seq[i])
        b = bisect_left(self.text_seq, self.end[i])
        return "".join(self.text_val[a:b])

    def elements(self, tag: str, within: int | None = None) -> list[int]:
        """Elements with ``tag`` in document order, optionally only descendants of ``within``."""
        idx = self.by_tag.get(tag, [])
        if within is None:
            return idx
        return idx[bisect_right(idx, within): bisect_left(idx, self.elem_end[within])]

    def next_sibling(self, node: int) -> int | None:
        """Sequence number of the node after ``node`` under the same parent, if any."""
        elem = self.node_elem[node]
        after = self.end[elem] if elem >= 0 else node + 1
        if after < len(self.node_parent) and self.node_parent[after] == self.node_parent[node]:
            return after
        return None


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.page = Page()
        self.stack: list[int] = []
        self.pending: list[str] = []
        self.hidden = 0
        self.keep_ws = 0

    def _node(self, elem: int) -> int:
        p = self.page
        p.node_parent.append(self.stack[-1] if self.stack else -1)
        p.node_elem.append(elem)
        return len(p.node_parent) - 1

    def _flush(self):
        if not self.pending:
            return
        data = "".join(self.pending)
        self.pending = []
        if not data:
            return
        if not self.keep_ws and not data.strip(ASCII_WHITESPACE):
            data = "\n" if "\n" in data else " "
        seq = self._node(_TEXT)
        if not self.hidden:
            self.page.text_seq.append(seq)
            self.page.text_val.append(data)

    def handle_starttag(self, tag, attrs):
        self._flush()
        p = self.page
        i = len(p.tag)
        seq = self._node(i)
        p.tag.append(tag)
        p.attrs.append({k: ("" if v is None else v) for k, v in attrs} if attrs else {})
        p.seq.append(seq)
        p.end.append(-1)
        p.elem_end.append(-1)
        p.by_tag.setdefault(tag, []).append(i)
        if tag in VOID_TAGS:
            p.end[i] = seq + 1
            p.elem_end[i] = i + 1
            return
        self.stack.append(i)
        self.hidden += tag in HIDDEN_TEXT_TAGS
        self.keep_ws += tag in WHITESPACE_TAGS

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self._flush()
        p, stack = self.page, self.stack
        if stack and p.tag[stack[-1]] == tag:
            self._close(stack.pop())
            return
        for k in range(len(stack) - 1, -1, -1):
            if p.tag[stack[k]] == tag:
                break
        else:
            return
        while len(stack) > k:
            self._close(stack.pop())

    def _close(self, i: int):
        p = self.page
        p.end[i] = len(p.node_parent)
        p.elem_end[i] = len(p.tag)
        self.hidden -= p.tag[i] in HIDDEN_TEXT_TAGS
        self.keep_ws -= p.tag[i] in WHITESPACE_TAGS

    def handle_data(self, data):
        self.pending.append(data)

    def _other(self, *_):
        self._flush()
        self._node(_OTHER)

    handle_comment = handle_decl = handle_pi = unknown_decl = _other

    def parse_starttag(self, i):
        return self._plain_markup(super().parse_starttag(i))

    def parse_endtag(self, i):
        return self._plain_markup(super().parse_endtag(i))

    def _plain_markup(self, at: int) -> int:
        """Reads on from ``at`` while the markup is plain, and returns where ``html.parser`` has to go on.

        That parser tries several patterns on every tag, which takes most of the time of a page. Plain
        markup needs one, and means the same.
        """
        if at < 0 or self.cdata_elem:
            return at
        while plain := PLAIN_MARKUP.match(self.rawdata, at):
            text, closed, opened, attrs = plain.groups()
            self.handle_data(text)
            if closed:
                self.handle_endtag(closed.lower())
            else:
                self.handle_starttag(opened.lower(), [(name.lower(), value) for name, value in PLAIN_ATTRIBUTE.findall(attrs)])
            at = plain.end()
        return at

    def parse_marked_section(self, i, report=1):
        """Reads an unknown ``<![...>`` section as a comment, as browsers do, and goes on after it."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            end = self.rawdata.find(">", i)
            if end >= 0:
                self.handle_comment(self.rawdata[i + 3 : end])
            return end + 1 if end >= 0 else -1

    def finish(self) -> Page:
        self.close()
        self._flush()
        while self.stack:
            self._close(self.stack.pop())
        return self.page


def parse_page(html: str) -> Page:
    b = _Builder()
    b.feed(html)
    return b.finish()


def class_tokens(attrs: dict) -> list[str]:
    value = attrs.get("class")
    return value.split() if value else []


@dataclass(frozen=True)
class Sel:
    """Elements with ``tag``; optionally passing the class test for ``cls`` or having
    ``cls_contains`` inside their space-joined class attribute."""

    tag: str
    cls: str | None = None
    cls_contains: str | None = None

    def matches(self, page: Page, i: int) -> bool:
        if self.cls is None and self.cls_contains is None:
            return True
        tokens = class_tokens(page.attrs[i])
        joined = " ".join(tokens)
        if self.cls is not None and not (self.cls in tokens or (tokens and joined == self.cls)):
            return False
        return self.cls_contains is None or self.cls_contains in joined

    def find_all(self, page: Page, within: int | None = None) -> list[int]:
        return [i for i in page.elements(self.tag, within) if self.matches(page, i)]

    def find(self, page: Page, within: int | None = None) -> int | None:
        for i in page.elements(self.tag, within):
            if self.matches(page, i):
                return i
        return None


@dataclass(frozen=True)
class Scope:
    """The node ``hops`` siblings after the first ``anchor`` element (text and comment nodes
    count as siblings). No scope when the anchor is missing or the target is not an element."""

    anchor: Sel
    hops: int = 2

    def resolve(self, page: Page) -> int | None:
        key = ("scope", self)
        if key not in page._cache:
            page._cache[key] = self._resolve(page)
        return page._cache[key]

    def _resolve(self, page: Page) -> int | None:
        a = self.anchor.find(page)
        if a is None:
            return None
        node = page.seq[a]
        for _ in range(self.hops):
            node = page.next_sibling(node)
            if node is None:
                return None
        elem = page.node_elem[node]
        return elem if elem >= 0 else None


class _Field:
    spark_type: DataType = StringType()
    empty = None
    scope: Scope | None = None

    def value(self, page: Page | None):
        if page is None:
            return self.empty
        within = None
        if self.scope is not None:
            within = self.scope.resolve(page)
            if within is None:
                return self.empty
        return self.compute(page, within)

    def compute(self, page: Page, within: int | None):
        raise NotImplementedError


@dataclass(frozen=True)
class FirstText(_Field):
    """Text of the first matching element, NULL if there is none."""

    sel: Sel
    scope: Scope | None = None

    def compute(self, page, within):
        i = self.sel.find(page, within)
        return None if i is None else page.text(i)


@dataclass(frozen=True)
class FirstAttr(_Field):
    """An attribute of the first matching element; NULL if no match or no such attribute."""

    sel: Sel
    attr: str
    scope: Scope | None = None

    def compute(self, page, within):
        i = self.sel.find(page, within)
        return None if i is None else page.attrs[i].get(self.attr)


@dataclass(frozen=True)
class AllText(_Field):
    """Texts of every matching element, in document order."""

    sel: Sel
    scope: Scope | None = None
    spark_type = ArrayType(StringType())
    empty = ()

    def compute(self, page, within):
        return [page.text(i) for i in self.sel.find_all(page, within)]


@dataclass(frozen=True)
class AllAttr(_Field):
    """An attribute of every matching element that has it, in document order."""

    sel: Sel
    attr: str
    scope: Scope | None = None
    spark_type = ArrayType(StringType())
    empty = ()

    def compute(self, page, within):
        attrs = (page.attrs[i] for i in self.sel.find_all(page, within))
        return [a[self.attr] for a in attrs if self.attr in a]


@dataclass(frozen=True)
class AllChildAttr(_Field):
    """For every matching element, ``attr`` of its first ``child`` descendant (NULL if the
    descendant or the attribute is missing), in document order."""

    sel: Sel
    child: str
    attr: str
    scope: Scope | None = None
    spark_type = ArrayType(StringType())
    empty = ()

    def compute(self, page, within):
        out = []
        for i in self.sel.find_all(page, within):
            kids = page.elements(self.child, i)
            out.append(page.attrs[kids[0]].get(self.attr) if kids else None)
        return out


@dataclass(frozen=True)
class AllLastClassToken(_Field):
    """The last class token of every matching element, in document order."""

    sel: Sel
    scope: Scope | None = None
    spark_type = ArrayType(StringType())
    empty = ()

    def compute(self, page, within):
        out = []
        for i in self.sel.find_all(page, within):
            tokens = class_tokens(page.attrs[i])
            out.append(tokens[-1] if tokens else None)
        return out


@dataclass(frozen=True)
class TableRows(_Field):
    """Label or first-cell text of every ``tr`` holding at least ``min_cells`` ``td``
    descendants, in document order. ``part="label"`` gives the text of the row's first ``th``
    (NULL when it has none); ``part="value"`` the text of its first ``td``."""

    part: str = "value"
    min_cells: int = 2
    scope: Scope | None = None
    spark_type = ArrayType(StringType())
    empty = ()

    def compute(self, page, within):
        key = ("rows", self.min_cells, within)
        if key not in page._cache:
            rows = []
            for tr in page.elements("tr", within):
                cells = page.elements("td", tr)
                if len(cells) >= self.min_cells:
                    heads = page.elements("th", tr)
                    rows.append((page.text(heads[0]) if heads else None, page.text(cells[0])))
            page._cache[key] = rows
        pick = 0 if self.part == "label" else 1
        return [r[pick] for r in page._cache[key]]


def extract(html: Column | str, fields: dict[str, _Field]) -> Column:
    """A struct column holding every requested field of each page.

    NULL or empty markup gives NULL texts and empty lists, and so does markup the parser
    cannot read, so one bad page never ends a job. The UDF is marked non-deterministic so
    the optimiser never duplicates it when several fields of the struct are used: each page
    is parsed exactly once.

    Pages come in Arrow batches, but only one page at a time becomes a Python text, and the values
    of every ``PAGES_AT_ONCE`` pages go back into Arrow. So a task holds little more than the batch.
    """
    items = list(fields.items())
    schema = StructType([StructField(name, f.spark_type) for name, f in items])
    texts, lists = pa.string(), pa.list_(pa.string())
    types = pa.struct([(name, texts if isinstance(f.spark_type, StringType) else lists) for name, f in items])

    def values(markup: str | None) -> dict:
        try:
            page = parse_page(markup) if markup else None
            return {name: f.value(page) for name, f in items}
        except Exception:  # unreadable markup: the page yields no fields
            return {name: f.value(None) for name, f in items}

    def run(pages: pa.Array) -> pa.Array:
        parts = [pages.slice(at, PAGES_AT_ONCE) for at in range(0, len(pages), PAGES_AT_ONCE)]
        return pa.concat_arrays([pa.array((values(markup.as_py()) for markup in part), types) for part in parts] or [pa.array([], types)])

    udf = F.arrow_udf(run, schema).asNondeterministic()
    return udf(F.col(html) if isinstance(html, str) else html)
