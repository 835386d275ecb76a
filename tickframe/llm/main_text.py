"""The main text of web pages.

A page becomes a flat list of text blocks. A decision tree judges each block by
its number of words and its link density, by those of the blocks before and
after it, and by whether an enclosing element names itself an article or page
furniture. The tree is trained on the small labelled table below.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Elements that only mark up text inside a block.
INLINE = frozenset("a abbr b bdi bdo big br cite code del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("button head noscript option script select style svg template textarea title".split())
FURNITURE = frozenset("aside dialog footer form header menu nav".split())
ARTICLE = frozenset("article main".split())

# Elements whose end tag may be left out: a start tag ends the outermost open one of these, unless one of the others lies within.
ENDED_BY = {
    "option": ("option", "select datalist optgroup"),
    "optgroup": ("option optgroup", "select"),
    "td": ("td th", "table"),
    "th": ("td th", "table"),
    "tr": ("td th tr", "table"),
    "tbody": ("td th tr thead tbody tfoot", "table"),
    "tfoot": ("td th tr thead tbody tfoot", "table"),
    "body": ("head", "body"),
}
ENDED_BY = {tag: (ended.split(), around.split()) for tag, (ended, around) in ENDED_BY.items()}
# These end the one before them even from within a paragraph or plain division of it.
ITEMS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd")}
PLAIN = frozenset("address div p".split())

# Words in a class, id or role that mark page furniture.
FURNITURE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|masthead|menu|modal"
    r"|nav\w*|newsletter|notice|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)

# words, link share, words before, link share before, words after, link share after, in an article, in furniture; main text?
LABELLED_BLOCKS = """
60 0.0 40 0.0 55 0.0 1 0 1|80 0.1 9 0.0 70 0.0 1 0 1|1 0.0 50 0.0 60 0.0 1 0 1|2 0.0 3 0.0 2 0.0 1 0 1
7 0.0 4 0.0 90 0.0 1 0 1|35 0.2 20 0.0 0 0.0 1 0 1|12 0.0 1 1.0 30 0.0 1 0 1|5 0.0 60 0.0 8 0.0 1 0 1
4 1.0 3 1.0 5 1.0 1 0 0|6 1.0 40 0.0 4 1.0 1 0 0|3 1.0 2 1.0 70 0.0 1 0 0|9 0.9 5 1.0 6 1.0 1 0 0
1 1.0 0 0.0 1 1.0 0 1 0|2 1.0 1 1.0 1 1.0 0 1 0|8 0.0 1 1.0 12 0.0 0 1 0|25 0.0 70 0.0 0 0.0 0 1 0
60 0.0 30 0.0 40 0.0 0 1 0|90 0.1 50 0.0 3 0.0 0 1 0|14 0.0 80 0.0 20 0.0 1 1 0|45 0.0 60 0.0 30 0.0 1 1 0
3 0.0 2 1.0 90 0.0 0 1 0|5 0.0 60 0.0 0 0.0 1 1 0|120 0.0 90 0.0 80 0.0 1 1 0|1 0.0 1 0.0 1 0.0 1 1 0
70 0.0 50 0.0 65 0.0 0 0 1|45 0.1 60 0.0 3 1.0 0 0 1|30 0.0 8 0.0 45 0.0 0 0 1|110 0.0 2 1.0 40 0.0 0 0 1
9 0.0 50 0.0 60 0.0 0 0 1|6 0.0 70 0.0 45 0.0 0 0 1|12 0.0 40 0.0 30 0.0 0 0 1|22 0.0 35 0.0 25 0.0 0 0 1
2 1.0 1 1.0 2 1.0 0 0 0|3 1.0 60 0.0 4 1.0 0 0 0|8 0.8 3 1.0 50 0.0 0 0 0|30 0.9 4 1.0 6 1.0 0 0 0
4 0.0 2 1.0 3 1.0 0 0 0|5 0.0 0 0.0 1 1.0 0 0 0|6 0.0 3 1.0 0 0.0 0 0 0|7 0.0 2 0.0 3 0.0 0 0 0
1 0.0 1 0.0 1 0.0 1 0 1|3 0.0 1 0.0 2 0.0 1 0 1|2 0.0 2 0.0 90 0.0 1 0 1|1 0.0 2 0.0 1 0.0 1 0 1
1 0.0 1 0.0 1 0.0 0 0 0|3 0.0 1 0.0 2 0.0 0 0 0|2 0.0 2 0.0 9 0.0 0 0 0|1 0.0 2 0.0 1 0.0 0 0 0
1 0.0 6 0.0 8 0.0 1 0 1|2 0.0 1 0.0 0 0.0 1 0 1|4 0.0 1 0.0 3 0.0 1 0 1|6 0.0 2 0.0 1 0.0 1 0 1
"""

# An element that says what it has or lacks, such as "no-sidebar", is not that thing.
ABOUT_OTHERS = re.compile(r"(?<!\S)(?:has|no|with|without)[_-]\S+", re.IGNORECASE)
# Sections whose own articles are comments or teasers.
OTHER_ARTICLES = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|related|replies)(?:$|[\s_-])|(?<!\S)sidebar(?!\S)", re.IGNORECASE)

# How surely a block is furniture: by the name of a wrapper, which an article inside refutes, or in any case.
NAMED, CERTAIN = 1, 2


class _Blocks(HTMLParser):
    """Collects ``[text, words, words in links, in an article, in furniture]`` per block."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str, int, int, int, int]] = []
        self._open: list[tuple[str, bool, int, bool]] = [("", False, 0, False)]
        # Where the open elements of each tag stand in the list above, and those that are not plain.
        self._at: defaultdict[str, list[int]] = defaultdict(list)
        self._firm = [0]
        self._text: list[str] = []
        self._links = self._linked = 0

    def end_block(self) -> None:
        words = "".join(self._text).split()
        _, article, furniture, hidden = self._open[-1]
        if words and not hidden:
            self.found.append((" ".join(words), len(words), min(self._linked, len(words)), int(article), int(furniture > 0)))
        self._text, self._linked = [], 0

    def _close(self, size: int) -> None:
        """Close the innermost elements until ``size`` are open."""
        while len(self._open) > size:
            self._at[self._open.pop()[0]].pop()
            if self._firm[-1] == len(self._open):
                self._firm.pop()
        if self._links > len(self._open):  # a link without an end tag ends with the element around it
            self._links = 0

    def _end_omitted(self, tag: str) -> None:
        """Close the elements that end where ``tag`` starts."""
        if tag == "p" and self._open[-1][0] == "p":
            self._close(len(self._open) - 1)
        elif tag in ITEMS and self._open[self._firm[-1]][0] in ITEMS[tag]:
            self._close(self._firm[-1])
        elif tag in ENDED_BY:
            ended, around = ENDED_BY[tag]
            border = max((self._at[t][-1] for t in around if self._at[t]), default=0)
            inside = [self._at[t][-1] for t in ended if self._at[t] and self._at[t][-1] > border]
            if inside:
                self._close(min(inside))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            # The depth of the link; anchors without an address only mark a place.
            self._links = len(self._open) if any(k == "href" for k, _ in attrs) else 0
        if tag == "br":
            self._text.append("\n")
        if tag in INLINE:
            return
        self.end_block()
        if tag in VOID:
            return
        self._end_omitted(tag)
        _, article, furniture, hidden = self._open[-1]
        if tag in ARTICLE and not self._at[tag] and furniture < CERTAIN:
            furniture = 0
        elif tag == "form":
            # Some sites wrap the whole page into one form. An article or main element within any form still counts.
            if self.found or self._open[-1][0] != "body":
                furniture = max(furniture, NAMED)
        elif tag in FURNITURE:
            furniture = CERTAIN
        elif tag not in ("html", "body"):
            names = ABOUT_OTHERS.sub("", " ".join(v for k, v in attrs if v and k in ("class", "id", "role")))
            if names and FURNITURE_NAME.search(names):
                furniture = max(furniture, CERTAIN if OTHER_ARTICLES.search(names) else NAMED)
        hidden = hidden or tag in HIDDEN or any(k == "hidden" for k, _ in attrs)
        self._at[tag].append(len(self._open))
        if tag not in PLAIN:
            self._firm.append(len(self._open))
        self._open.append((tag, article or tag in ARTICLE, furniture, hidden))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._links = 0
        if tag in INLINE:
            return
        self.end_block()
        if self._at[tag]:
            self._close(self._at[tag][-1])

    def handle_data(self, data: str) -> None:
        if not self._open[-1][3]:
            self._text.append(data)
            if self._links:
                self._linked += len(data.split())


def text_blocks(html: str) -> list[tuple[str, int, int, int, int]]:
    """The text blocks of a page in order, without scripts, styles and other hidden text."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.found


def features(blocks: list[tuple[str, int, int, int, int]]) -> list[tuple[float, ...]]:
    """What the tree sees of each block, in the order of the labelled table."""
    own = [(float(n), linked / n, article, furniture) for _, n, linked, article, furniture in blocks]
    none = (0.0, 0.0, 0, 0)
    return [(*b[:2], *a[:2], *c[:2], *b[2:]) for a, b, c in zip([none, *own], own, [*own[1:], none], strict=False)]


def train_tree(spark: SparkSession, table: str = LABELLED_BLOCKS) -> tuple | float:
    """A decision tree as nested ``(feature, threshold, left, right)``, its leaves 1.0 for main text."""
    rows = [[float(x) for x in row.split()] for row in re.split(r"[|\n]", table) if row.strip()]
    data = spark.createDataFrame([(Vectors.dense(r[:-1]), r[-1]) for r in rows], ["features", "label"]).coalesce(1)
    model = DecisionTreeClassifier(maxDepth=6, seed=1).fit(data)

    def nested(node) -> tuple | float:
        if node.subtreeDepth() == 0:
            return node.prediction()
        split = node.split()
        return split.featureIndex(), split.threshold(), nested(node.leftChild()), nested(node.rightChild())

    return nested(model._java_obj.rootNode())


def is_main(tree: tuple | float, block: tuple[float, ...]) -> bool:
    """Follow the tree for one block."""
    while isinstance(tree, tuple):
        feature, threshold, left, right = tree
        tree = left if block[feature] <= threshold else right
    return tree == 1.0


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    ``text`` joins the main blocks in page order by a blank line; white space
    inside a block is one space, character references are decoded. It is empty
    for a null page or one without main text. ``n_chars`` counts code points.
    """
    tree = train_tree(pages.sparkSession)

    @F.pandas_udf("string")
    def extract(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in parts:
            texts = []
            for html in series:
                blocks = text_blocks(html or "")
                texts.append("\n\n".join(b[0] for b, f in zip(blocks, features(blocks), strict=True) if is_main(tree, f)))
            yield pd.Series(texts, dtype=object)

    texts = pages.select("page_id", "url", extract("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
