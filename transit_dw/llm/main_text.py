"""Main text of web pages, by classifying flat text blocks.

A page is cut into blocks of text at its block-level tags. Each block is described by its word count
and link density, those of its neighbours, and what the page's markup says about its place. Class names
may mislead or be missing, so markup is one hint among others: a small decision tree, trained on labelled
example pages, tells main text from the rest.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transit_dw.llm.tables import whole_table
from transit_dw.llm.text_arrays import slices

#: What a head can hold. One without an end tag ends before the first other element.
_IN_HEAD = (r"(?:[^<]++|<!--.*?(?:-->|\Z)|" + "|".join(rf"<{name}\b(?:[^>]*/>|[^>]*>.*?(?:</{name}\s*>|\Z))" for name in ("title", "script", "style", "noscript", "template"))
            + r"|<(?!/head\b|(?!(?:base|basefont|bgsound|link|meta|noframes)\b)[a-z]))*+")
#: A comment, an element whose content is no text (none if it closes itself), a tag, or text up to the next "<".
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|head|textarea|select|iframe)\b"
    rf"(?:[^>]*/>|(?<=<head)[^>]*>{_IN_HEAD}(?:</head\s*>)?|(?<!<head)[^>]*>.*?(?:</\1\s*>|\Z))"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>|[^<]+|<", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORDS = re.compile(r"[A-Za-z][a-z]+|[A-Z]+")
#: Elements inside a line of text; all others end a block.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = {"article", "main"}
FURNITURE = set("nav header footer aside form button menu dialog".split())
#: Words in class names, ids and roles that mark furniture.
FURNITURE_WORDS = set("""ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies
    disclaimer footer login modal nav navbar navigation newsletter pagination popup promo promotion
    sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
#: Words that mark it if they are a whole name, and only hint at it as part of one, as in "form-group".
HINT_WORDS = set("alert form header menu notice related reply share sharing".split())
#: Lines that say who owns a page, in the languages of the corpus.
_RIGHTS = re.compile("©|\\(c\\) *[0-9]{4}|^copyright\\b|all rights reserved|alle rechte vorbehalten|tous droits réservés"
                     "|todos los derechos reservados|todos os direitos reservados", re.I)

#: Labelled examples, invented for this table: blocks of elements marked "data-main" are main text.
EXAMPLES = [
    "<nav><ul><li><a>Home</a><li><a>News</a><li><a>About us</a></ul></nav><article><h1 data-main>A quiet day at the harbour</h1>"
    "<p data-main>Boats lay still while the fog lifted slowly over the old town and its long stone pier.</p><p data-main>Nobody spoke.</p></article>"
    "<footer>Harbour News, all rights reserved</footer>",
    "<header><p>Daily Letter</p><a>Sign in</a></header><div class='ad'>Buy two lamps and get one free this week only</div><main>"
    "<h2 data-main>Lamps</h2><p data-main>See <a>our notes</a> on how early lamps were made and why they were seldom safe to use.</p>"
    "<ul><li data-main>Oil</li><li data-main>Gas</li></ul></main><aside><p>Readers also liked the story of candles and of mirrors</p></aside>",
    "<div><a>Start</a> <a>Products</a> <a>Contact</a></div><div><p data-main>This page tells how the mill was built, who paid for it, and what"
    " became of the family that ran it for ninety years.</p><p data-main>The wheel was sold in the spring after the flood, and the house stood empty for long.</p></div>"
    "<div><a>Terms</a> <a>Privacy</a></div>",
    "<article><h1 data-main>Soup</h1><p data-main>Cut the leeks.</p><p data-main>Boil them.</p><div class='share'>Tell your friends about this recipe</div>"
    "<section class='comments'><p>I made this soup last night and my children asked for more of it at once.</p><p>Too much salt!</p></section></article>",
    "<div id='cookie-notice'>We use cookies to make this site work and to learn how it is used by our visitors.</div><form><label>Your name</label>"
    "<p>Leave your address and we will write to you every month with news.</p></form><article><p data-main>Short note.</p></article>",
    "<ul><li><a>One</a><li><a>Two</a><li><a>Three</a></ul><p data-main>Snow fell for three days, and on the fourth the road to the pass was closed to all but the post.</p><p data-main>The men who clear it came back at dusk and said that it would take them until the end of the week.</p>"
    "<div>Copyright</div><div>Page 3 of 9</div><article><p data-main><a>The full list of closed roads</a></p><p data-main>Stay home.</p></article>",
    "<div>Welcome, guest</div><div>Friday edition</div><article><h1 data-main>Letters from the coast, told by those who wrote them and by those who waited for them at home in the hills</h1>"
    "<p data-main>Dear Ann.</p><p data-main>It rains.</p><p data-main>We ate the last of the bread this morning, and the boat from the north, which should have come on Monday, is not in sight.</p>"
    "<p data-main>Write soon.</p><p data-main>Your brother, who thinks of you often.</p><p data-main><a>Second letter</a></p><p data-main>Dear Tom, the roof is mended.</p></article>"
    "<div>Back to top</div>",
    "<div class='advert'>New boots for long walks, made by hand and sold at half the price to all who order today.</div>"
    "<div class='promo'>Win a week by the sea: tell us in ten words why you like our butter, and send it in.</div>"
    "<p data-main>The council met on Tuesday to hear why the bridge, which was to open in May, is still without a road.</p>"
    "<aside>In other towns bridges were built in half the time, as a study of the last forty years has shown.</aside>"
    "<footer>The Bridge Post is printed by Hill and Daughters, who answer for what it says but not for what it leaves out.</footer>",
    "<div><p data-main>The owl is a bird of the night.</p><p data-main>It hears a mouse under the snow and finds it without a sound.</p>"
    "<p data-main>Most owls live alone, and they keep to one wood for years.</p><p data-main>Few people have seen one hunt.</p>"
    "<p data-main>Their nests are old ones, left by crows, or holes in trees that a storm has opened.</p></div>"
    "<div class='newsletter'>Get our letter on birds.</div><div id='comments'><p>Lovely bird, I saw one near our barn last year.</p><p>We have two of them.</p></div>"
    "<footer>Birds of the North, a page by friends of the wood.</footer>",
    # Names that mislead: main text in elements named like furniture.
    "<article><h1 data-main>How we moved</h1><div class='form-group'><p data-main>We packed the piano first, as it was the one thing that nobody wanted to carry.</p></div>"
    "<div id='related-work'><p data-main>Others have moved farther, with less, and wrote about it in letters that we still keep.</p></div>"
    "<div class='share-bar'>Share this page</div><div class='related-posts'><a>How we cleaned</a> <a>How we slept</a></div></article>",
    "<div class='menu-page'><p data-main>The inn serves trout from the lake, bread from its own oven and a wine that the landlord will not name.</p>"
    "<p data-main>Come early.</p></div><div class='menu-item'><a>Rooms</a></div><div class='menu-item'>Log in</div>",
    # No names at all: what stands near long text without links belongs to it.
    "<div><a>Home</a></div><div><a>Archive</a></div><div><a>Help</a></div><div data-main>The long way round</div>"
    "<div data-main>It takes two hours to walk around the lake, and three if you stop to look at the herons on the island.</div>"
    "<div data-main>Take water.</div><div data-main>Take a hat.</div><div data-main>Take the map.</div>"
    "<div data-main>After the second bridge the path turns away from the shore and climbs through a wood of old beeches.</div>"
    "<div data-main>Then rest.</div><div>© 2019 Lake Walks. All rights reserved.</div>",
    "<table><tr><td><a>News</a> <a>Sport</a> <a>Weather</a> <a>Letters</a> <a>Maps</a> <a>Shop</a> <a>Jobs</a> <a>Cars</a> <a>Homes</a> <a>Travel</a> <a>Books</a> <a>Games</a></td></tr></table>"
    "<p data-main>Rain.</p><p data-main>The rain that began on Sunday has filled the lower fields, and the farmers have brought their sheep up to the church.</p>"
    "<p data-main>It goes on.</p><div>Copyright The Valley Paper, a company of three printers and a clerk in the old town hall</div>"
    "<div><a>About</a> <a>Terms of use</a> <a>How we use what you tell us about yourself</a> <a>Write to the editor of this paper</a></div>",
    "<ul><li><a>First page</a></li><li><a>Second page</a></li></ul><h2 data-main>Bees</h2><p data-main>A hive holds some forty thousand bees, of which all but a few hundred are sisters.</p>"
    "<ul><li data-main>Queen</li><li data-main>Worker</li><li data-main>Drone</li></ul><p data-main>In winter they sit close together and take turns at the outside, where it is cold.</p>"
    "<ul><li><a>Wasps</a></li><li><a>Hornets</a></li><li><a>Ants</a></li></ul><div>(c) 2020 Bee Friends</div>",
    # Lists of links at the end of an article aren't part of it; a single link between its paragraphs is.
    "<main><p data-main>The tower was measured again this year and found to lean no more than it did when it was built.</p><p data-main><a>The report of the engineers</a></p>"
    "<p data-main>Visitors may climb it again from May.</p><ul><li><a>More towers</a></li><li><a>More bridges</a></li><li><a>More walls</a></li><li><a>More gates</a></li></ul></main>"
    "<div>Monday</div><div>Seven degrees</div>",
    "<div><p data-main>The mill race froze in the night, so the miller sent everyone home and read a book.</p><p data-main>By noon the ice was gone and the wheel turned as if nothing had happened.</p></div>"
    "<div><a>Imprint</a> <a>Contact</a> <a>Help</a></div><div>Copyright 2021 Mill News</div>",
    "<nav><a>Start</a></nav><article><p data-main>A letter took nine days to cross the island, which is two days more than a man on foot.</p><p><a>Stamps</a> <a>Parcels</a> <a>Prices</a></p></article>"
    "<div>© 2018 Island Post</div>",
    "<article><h1 data-main>Salt</h1><p data-main>Salt was carried over the pass on mules until the railway came.</p><section id='related-trades'><p data-main>Ice and "
    "wool took the same road, though in other months and by other hands.</p></section></article>",
    "<article><p data-main>The clock has had one hand since it was built.</p><div id='share-row'>Send to a friend</div></article><div class='header-links'><a>Clocks</a> <a>Bells</a></div>",
    "<div class='page-header'><h1 data-main>Wool</h1></div><div class='page-text'><p data-main>Each spring the shearers came over the hill, and each spring they were one fewer.</p>"
    "<p data-main>Now a machine does it.</p></div><div class='share-links'>Tell others</div>",
    # A line about rights can be part of an article.
    "<article><p data-main>The song was printed on a single sheet and sold at the fair for a penny.</p><p data-main>All rights reserved.</p><p data-main>Nobody knows who wrote it.</p></article>"
    "<div>© 2017 Song Sheets</div>",
    "<article><h2 data-main>A list of sheets</h2><p data-main>Copyright 1890 by the printer.</p></article><div>All rights reserved.</div>",
    # Texts can be short, and end with a short line.
    "<p data-main>Good morning.</p>", "<article><p data-main>Nobody came to the door.</p></article>", "<article><h1 data-main>Out of ink</h1></article>",
    "<article><p data-main>They waited at the gate until the last of the guests had gone home.</p><p data-main>It rained all night.</p></article>",
    "<div><p data-main>The kettle was put on and the chairs were moved back to the wall.</p><p data-main>So it ended well.</p></div>",
    # Furniture can be long, too.
    "<div class='cookie-bar'>We and the people we work with keep small files on your machine, which tell us when you were here last, what you read, and what you might like to buy next time.</div>"
    "<article><p data-main>The lighthouse was lit by hand until the spring of last year.</p><p data-main>Its keeper now sells honey at the gate and tells the story of each storm.</p><p><a>Lamps</a> <a>Ships</a> <a>Rocks</a></p></article>"
    "<div id='comments'><p>My father kept that light for eleven winters, and he would have told you that no machine can hear a ship that has lost its way in fog.</p>"
    "<p>I bought the honey, and it is as good as they say, though the walk up to the house is longer than it looks from the beach.</p></div>"
    "<aside>People who read about lighthouses also read about islands, storms, the price of oil, and a man who rowed to the next country to buy a newspaper.</aside>"
    "<footer>The Coast Paper is made by nine people in two rooms above the fish market, and it has been late only once, in the winter of the long strike.</footer><div>© 2016 The Coast Paper and its writers</div>",
]
#: Words from which a block of an example counts as long.
LONG_WORDS = 8
#: Neighbours are the blocks next to a block; what is near are the three on that side.
FEATURES = ("words", "link density", "words before", "link density before", "words after", "link density after",
            "longest plain text near before", "longest plain text near after", "in article", "in furniture", "names an owner")


def furniture_hint(names: str) -> int:
    """What class names, ids and roles say: 2 for furniture, 1 for perhaps, 0 for nothing."""
    level = 0
    for name in names.split():
        words = {w.lower() for w in _WORDS.findall(name)}
        if not words.isdisjoint(FURNITURE_WORDS) or words and words <= HINT_WORDS:
            return 2
        level = level or int(not words.isdisjoint(HINT_WORDS))
    return level


def text_blocks(page: str) -> list[tuple[str, int, float, bool, int, bool]]:
    """A page's blocks in order: text, words, link density, in article, furniture (0 to 2), labelled as main.

    Character references are decoded, and white space within a block, line breaks included, is one space.
    """
    blocks, pieces, linked = [], [], 0
    stack: list[tuple[str, bool, int]] = []  # open elements that change the two places
    article = link = marked = False
    furniture = 0

    def end_block() -> None:
        nonlocal linked
        words = html.unescape("".join(pieces)).split()
        if words:
            blocks.append((" ".join(words), len(words), min(1.0, linked / len(words)), article, furniture, marked))
        pieces.clear()
        linked = 0

    for token in _TOKEN.finditer(page):
        name = token[3]
        if name is None:
            text = token[0]
            if text[0] != "<" or text == "<":
                pieces.append(text)
                linked += link and len(text.split())
            elif token[1]:
                end_block()
            continue
        name, closing = name.lower(), token[2] == "/"
        if name == "a":
            link = not closing
        if name in INLINE:
            if name == "br":
                pieces.append(" ")
            continue
        end_block()
        link = False
        if closing:
            if any(name == open_name for open_name, _, _ in stack):
                while True:
                    open_name, article, furniture = stack.pop()
                    if open_name == name:
                        break
            marked = False
            continue
        marked = "data-main" in token[4]
        if name in VOID or name in ("p", "li", "td", "th", "tr", "dt", "dd", "option") and "=" not in token[4]:
            continue
        said = " ".join(a or b or c for a, b, c in _NAMES.findall(token[4]))
        stack.append((name, article, furniture))
        if name in FURNITURE and not (name == "header" and article):
            furniture = 2
        elif said and name not in ("body", "html", *ARTICLE):
            furniture = max(furniture, furniture_hint(said))
        article = article or name in ARTICLE
    end_block()
    return blocks


def block_features(blocks: list[tuple]) -> np.ndarray:
    """A row of ``FEATURES`` for each block of a page; there are no words beyond its ends.

    "In article" is 1 in an article, 0 beside one, and 0.5 on a page without any.
    """
    size = len(blocks)
    own = np.zeros((size + 6, 2))
    own[3:-3] = np.array([b[1:3] for b in blocks], float).reshape(-1, 2)
    plain = own[:, 0] * (own[:, 1] < 0.5)
    near = [np.max([plain[k : k + size] for k in steps], axis=0) for steps in ((0, 1, 2), (4, 5, 6))]
    article = np.array([b[3] for b in blocks], float)
    if not article.any():
        article += 0.5
    return np.column_stack([own[3:-3], own[2:-4], own[4:-2], *near, article, [b[4] for b in blocks],
                            [_RIGHTS.search(b[0]) is not None for b in blocks]])


def grow_tree(rows: np.ndarray, main: np.ndarray, depth: int = 8) -> tuple | bool:
    """A decision tree: ``(feature, limit, tree up to the limit, tree above)`` or a decision."""
    share = main.mean()
    if depth == 0 or share in (0, 1):
        return bool(share >= 0.5)
    best = (share * (1 - share) * len(main) - 1e-9, None, None)
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= limit
            impurity = sum(part.mean() * (1 - part.mean()) * len(part) for part in (main[low], main[~low]))
            if impurity < best[0] - 1e-9:
                best = (impurity, feature, limit)
    if best[1] is None:
        return bool(share >= 0.5)
    low = rows[:, best[1]] <= best[2]
    return best[1], best[2], grow_tree(rows[low], main[low], depth - 1), grow_tree(rows[~low], main[~low], depth - 1)


def train_tree(examples: list[str]) -> tuple | bool:
    """Grows the tree from pages whose main blocks are marked.

    Long texts could be longer, so each page also counts with some of its long blocks two and four times as long.
    """
    pages = [[(b[0], b[1] * (1, 2, 4)[(i + shift) % 3] if b[1] >= LONG_WORDS else b[1], *b[2:]) for i, b in enumerate(blocks)]
             for blocks in map(text_blocks, examples) for shift in range(3)]
    return grow_tree(np.vstack([block_features(p) for p in pages]), np.array([b[5] for p in pages for b in p], float))


def decide(tree: tuple | bool, rows: np.ndarray) -> np.ndarray:
    """The tree's decision for each row."""
    if isinstance(tree, bool):
        return np.full(len(rows), tree)
    feature, limit, low, high = tree
    return np.where(rows[:, feature] <= limit, decide(low, rows), decide(high, rows))


def extract_main_text(pages: DataFrame, examples: list[str] = EXAMPLES) -> DataFrame:
    """``(page_id, url, text, n_chars)``: each page's main blocks, joined by an empty line.

    A null or empty page, or one without main text, has an empty text.
    """
    tree = train_tree(examples)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            found = [text_blocks(page or "") for page in batch.column("html").to_pylist()]
            rows = [block_features(blocks) for blocks in found if blocks]
            main = iter(decide(tree, np.vstack(rows)) if rows else ())
            texts = ["\n\n".join([b[0] for b in blocks if next(main)]) for blocks in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")


def extract_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of the ``pages`` table."""
    return extract_main_text(whole_table(spark, source_dir, "pages"))
