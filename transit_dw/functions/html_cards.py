"""Reading event cards out of one calendar page, with the standard ``html.parser``.

A card is a ``div`` whose class attribute is exactly the card class string. Inside a card, each
field is the text of the first element matching a simple selector (tag plus classes, with an
optional ancestor): entities decoded, tags dropped, every text piece stripped of white space
and the pieces joined with no separator. A missing element gives ``None``.

The page is turned into a light element tree first, because cards nest ``div`` elements and
may leave tags unclosed; an end tag closes the most recent open element of its name, and an
end tag with no open element of that name is ignored. Text inside ``script`` and ``style`` is
raw text, so card-like markup in a script is never a card.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link menuitem meta param source track wbr "
    "basefont bgsound command frame image isindex nextid spacer".split())
RAW_TEXT_TAGS = frozenset(["script", "style"])


class Element:
    __slots__ = ("tag", "classes", "class_attr", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str | None], parent: "Element | None"):
        self.tag = tag
        cls = attrs.get("class")
        self.class_attr = cls
        self.classes = frozenset(cls.split()) if cls else frozenset()
        self.children: list = []
        self.parent = parent

    def iter(self):
        """Descendant elements in document order (self excluded)."""
        stack = list(reversed([c for c in self.children if isinstance(c, Element)]))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Element)]))

    def text_pieces(self):
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, Element):
                if node.tag not in RAW_TEXT_TAGS:
                    stack.extend(reversed(node.children))
            else:
                yield node

    def stripped_text(self) -> str:
        return "".join(p.strip() for p in self.text_pieces() if p.strip())


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.open: list[Element] = [self.root]
        self.in_text = False  # the parser may deliver one text node in several parts

    def handle_comment(self, data):
        self.in_text = False

    def handle_starttag(self, tag, attrs):
        self.in_text = False
        node = Element(tag, dict(attrs), self.open[-1])
        self.open[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.in_text = False
        node = Element(tag, dict(attrs), self.open[-1])
        self.open[-1].children.append(node)

    def handle_endtag(self, tag):
        self.in_text = False
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return

    def handle_data(self, data):
        children = self.open[-1].children
        if self.in_text:
            children[-1] += data
        else:
            children.append(data)
        self.in_text = True


def parse(html: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def _matches(node: Element, tag: str, classes: frozenset[str]) -> bool:
    return node.tag == tag and classes <= node.classes


def _has_ancestor(node: Element, tag: str, classes: frozenset[str]) -> bool:
    p = node.parent
    while p is not None:
        if _matches(p, tag, classes):
            return True
        p = p.parent
    return False


# Field selectors inside a card: (field, tag, classes, ancestor tag, ancestor classes).
FIELD_SELECTORS = (
    ("date_text", "span", frozenset(["final"]), None, None),
    ("name", "span", frozenset(["nome"]), "div", frozenset(["evento"])),
    ("place", "span", frozenset(["localizacao", "mt"]), None, None),
    ("category", "div", frozenset(["categoria"]), None, None),
)


def card_fields(card: Element) -> dict[str, str | None]:
    found: dict[str, str | None] = {f: None for f, *_ in FIELD_SELECTORS}
    pending = list(FIELD_SELECTORS)
    for node in card.iter():
        for sel in list(pending):
            field, tag, classes, a_tag, a_classes = sel
            if _matches(node, tag, classes) and (a_tag is None or _has_ancestor(node, a_tag, a_classes)):
                found[field] = node.stripped_text()
                pending.remove(sel)
        if not pending:
            break
    return found


def extract_cards(html: str, card_class: str) -> list[dict[str, str | None]]:
    """The fields of every card of one page, in document order."""
    root = parse(html)
    return [card_fields(n) for n in root.iter() if n.tag == "div" and n.class_attr == card_class]


def cards_of_pages(batches, card_class: str):
    """The cards of Arrow batches of pages (``page_id``, ``html``), as one batch per page with cards.

    Pages are large, so only one at a time is turned into Python objects.
    """
    import pyarrow as pa

    schema = pa.schema([("page_id", pa.int64()), ("card_no", pa.int32()), *((field, pa.string()) for field, *_ in FIELD_SELECTORS)])
    for batch in batches:
        for page_id, html in zip(batch.column("page_id"), batch.column("html")):
            cards = [{"page_id": page_id.as_py(), "card_no": no, **fields}
                     for no, fields in enumerate(extract_cards(html.as_py(), card_class), start=1)]
            if cards:
                yield pa.RecordBatch.from_pylist(cards, schema=schema)
