"""A deliberately simple tree-based reading of pages, used as an independent reference for
the extraction stage: real node objects, recursive text, explicit sibling lists."""

from html.parser import HTMLParser

VOID = set(
    "area base br col embed hr img input keygen link menuitem meta param source track wbr "
    "basefont bgsound command frame image isindex nextid spacer".split()
)
HIDDEN = {"script", "style"}


class Node:
    def __init__(self, tag, attrs, parent):
        self.tag, self.attrs, self.parent, self.children = tag, attrs, parent, []


class Text:
    def __init__(self, value, parent, hidden):
        self.value, self.parent, self.hidden = value, parent, hidden


class Other:
    def __init__(self, parent):
        self.parent = parent


class Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {}, None)
        self.cur = self.root
        self.buf = []

    def flush(self):
        data = "".join(self.buf)
        self.buf = []
        if not data:
            return
        opened = []
        n = self.cur
        while n is not None:
            opened.append(n.tag)
            n = n.parent
        if not set(opened) & {"pre", "textarea"} and data.strip(" \n\t\f\r") == "":
            data = "\n" if "\n" in data else " "
        self.cur.children.append(Text(data, self.cur, bool(set(opened) & HIDDEN)))

    def handle_starttag(self, tag, attrs):
        self.flush()
        n = Node(tag, {k: ("" if v is None else v) for k, v in attrs}, self.cur)
        self.cur.children.append(n)
        if tag not in VOID:
            self.cur = n

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self.flush()
        n = self.cur
        while n is not None and n.tag != tag:
            n = n.parent
        if n is not None and n is not self.root:
            self.cur = n.parent

    def handle_data(self, data):
        self.buf.append(data)

    def other(self, *_):
        self.flush()
        self.cur.children.append(Other(self.cur))

    handle_comment = handle_decl = handle_pi = unknown_decl = other


def parse(html):
    b = Builder()
    b.feed(html)
    b.close()
    b.flush()
    return b.root


def walk(node):
    for c in node.children:
        if isinstance(c, Node):
            yield c
            yield from walk(c)


def text(node):
    out = []
    for c in node.children:
        if isinstance(c, Text):
            if not c.hidden:
                out.append(c.value)
        elif isinstance(c, Node):
            out.append(text(c))
    return "".join(out)


def has_class(node, name):
    toks = (node.attrs.get("class") or "").split()
    return name in toks or (bool(toks) and " ".join(toks) == name)


def find_all(node, tag, cls=None, contains=None):
    out = []
    for n in walk(node):
        if n.tag != tag:
            continue
        if cls is not None and not has_class(n, cls):
            continue
        if contains is not None and contains not in " ".join((n.attrs.get("class") or "").split()):
            continue
        out.append(n)
    return out


def first(node, tag, cls=None):
    found = find_all(node, tag, cls)
    return found[0] if found else None


def next_sibling(node):
    sibs = node.parent.children
    i = next(k for k, c in enumerate(sibs) if c is node)
    return sibs[i + 1] if i + 1 < len(sibs) else None


def pystrip(s):
    return None if s is None else s.strip()


def weather(html):
    root = parse(html or "")
    t = first(root, "div", "h2")
    p = first(root, "p")
    wind = hum = "N/A"
    for tr in find_all(root, "tr"):
        tds = find_all(tr, "td")
        if len(tds) > 1:
            th = first(tr, "th")
            value = text(tds[0]).strip()
            if th is not None and "Wind Speed" in text(th):
                wind = value
            if th is not None and "Humidity" in text(th):
                hum = value
    return {
        "temperature": None if t is None else text(t).strip(),
        "condition": None if p is None else text(p).strip(),
        "wind_speed": wind,
        "humidity": hum,
    }


def catalog(html):
    root = parse(html or "")
    anchor = first(root, "div", "alert alert-warning")
    if anchor is None:
        return [], [], [], []
    scope = anchor
    for _ in range(2):
        scope = next_sibling(scope)
        if scope is None:
            return [], [], [], []
    if not isinstance(scope, Node):
        return [], [], [], []
    titles = []
    for h3 in find_all(scope, "h3"):
        a = first(h3, "a")
        titles.append(None if a is None else a.attrs.get("title"))
    ratings = [(p.attrs.get("class") or "").split()[-1] for p in find_all(scope, "p", contains="star-rating ")]
    prices = [text(p) for p in find_all(scope, "p", "price_color")]
    avail = [text(p) for p in find_all(scope, "p", "instock availability")]
    return titles, ratings, prices, avail


def summary(html):
    if not html:
        return None, None, None, None
    root = parse(html)
    t, h, p, a = first(root, "title"), first(root, "h1"), first(root, "p"), first(root, "a")
    return (
        None if t is None else text(t),
        None if h is None else text(h),
        None if p is None else text(p),
        None if a is None else a.attrs.get("href"),
    )
