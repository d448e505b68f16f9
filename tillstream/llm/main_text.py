"""Main text of web pages: flat blocks classified by a small decision tree.

A page is cut into blocks of text between block-level tags.  Each block is
described by its own and its neighbours' word count and link density and by where it
stands: in an article, or in a part that is named as navigation, notice, advert,
form or reader comments.  A decision tree fitted on the labelled blocks below keeps or
drops it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable
from html import unescape

import pandas as pd
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.storage import table

FEATURES = (
    "words", "links", "words_before", "links_before", "words_after", "links_after", "in_article", "in_side_part", "is_heading",
)
# Labelled blocks: the features in the order above, link densities in percent, and
# whether the block is main text.  Made up after common page layouts.
LABELLED_BLOCKS = (
    # Articles: paragraphs, short lines, headings, lists of links inside the text.
    (60, 0, 8, 0, 45, 0, 1, 0, 0, 1), (1, 0, 50, 0, 60, 0, 1, 0, 0, 1), (8, 0, 6, 100, 60, 0, 1, 0, 1, 1),
    (2, 0, 0, 0, 3, 0, 1, 0, 0, 1), (25, 20, 40, 0, 3, 0, 1, 0, 0, 1), (4, 100, 30, 0, 30, 0, 1, 0, 0, 1),
    (200, 2, 1, 100, 2, 100, 1, 0, 0, 1), (12, 0, 12, 0, 0, 0, 1, 0, 0, 1), (3, 0, 2, 100, 4, 0, 1, 0, 1, 1),
    (1, 0, 1, 0, 1, 0, 1, 0, 0, 1), (90, 0, 9, 0, 12, 0, 1, 0, 0, 1), (6, 50, 20, 0, 0, 0, 1, 0, 0, 1),
    # Parts beside the text: menus, footers, notices, adverts, forms, comments.
    (1, 100, 0, 0, 1, 100, 0, 1, 0, 0), (1, 100, 1, 100, 1, 100, 0, 1, 0, 0), (8, 0, 1, 100, 9, 0, 0, 1, 0, 0),
    (14, 0, 70, 0, 0, 0, 0, 1, 0, 0), (40, 0, 30, 0, 40, 0, 0, 1, 0, 0), (25, 10, 30, 0, 0, 0, 0, 1, 0, 0),
    (60, 0, 60, 0, 50, 0, 1, 1, 0, 0), (3, 0, 40, 0, 20, 0, 1, 1, 1, 0), (18, 0, 50, 0, 18, 0, 1, 1, 0, 0),
    (5, 0, 5, 0, 5, 0, 0, 1, 1, 0), (120, 0, 10, 0, 90, 0, 0, 1, 0, 0), (2, 0, 45, 0, 2, 0, 1, 1, 0, 0),
    # Pages that name no article: long plain blocks and short ones among them.
    (60, 0, 40, 0, 55, 0, 0, 0, 0, 1), (35, 5, 3, 100, 60, 0, 0, 0, 0, 1), (22, 0, 70, 0, 4, 100, 0, 0, 0, 1),
    (16, 12, 50, 0, 50, 0, 0, 0, 0, 1), (6, 0, 50, 0, 40, 0, 0, 0, 0, 1), (4, 0, 35, 0, 60, 0, 0, 0, 0, 1),
    (7, 0, 2, 100, 50, 0, 0, 0, 1, 1), (5, 0, 30, 0, 45, 0, 0, 0, 1, 1), (9, 0, 0, 0, 30, 0, 0, 0, 1, 1),
    (60, 0, 0, 0, 0, 0, 0, 0, 0, 1), (25, 0, 50, 0, 0, 0, 0, 0, 0, 1), (40, 0, 2, 100, 0, 0, 0, 0, 0, 1),
    (2, 100, 2, 100, 2, 100, 0, 0, 0, 0), (12, 90, 3, 100, 3, 100, 0, 0, 0, 0), (30, 80, 5, 100, 60, 0, 0, 0, 0, 0),
    (3, 0, 2, 100, 2, 100, 0, 0, 0, 0), (5, 60, 60, 0, 3, 100, 0, 0, 0, 0), (4, 0, 3, 100, 1, 100, 0, 0, 0, 0),
    (2, 100, 60, 0, 50, 0, 0, 0, 0, 0), (3, 0, 4, 100, 0, 0, 0, 0, 0, 0), (20, 70, 2, 100, 2, 100, 0, 0, 0, 0),
)

# Tags that do not end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
CONTAINERS = frozenset("div section article main nav header footer aside form ul ol table td dialog menu fieldset".split())
SIDE_TAGS = frozenset("nav footer aside dialog menu".split())
# Words in a class, id or role that name a part beside the text.
SIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer gdpr login menu modal nav navbar navigation newsletter notice pagination "
    "popup promo promoted related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar "
    "widget".split()
)
# Words that may stand beside them in one name ("site-footer", "comment-list").  Other words, as in
# "has-sidebar" or "comments-open", describe a container that is no such part itself.
PART_WORDS = frozenset(
    "area bar block bottom box button buttons container entry form group holder icons inner item items link links list "
    "panel post posts section site slot top unit wrap wrapper".split()
)
# Elements whose content is no text of the page.
SKIPPED = frozenset("noscript template svg iframe select button object".split())
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?!(?:style|title)[^<>]*/>)(script|style|title|textarea)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>|<[/!?a-zA-Z][^<>]*>",
    re.S | re.I,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def names_side_part(attributes: str) -> bool:
    """Whether a class, id or role as a whole names a part beside the text."""
    for found in NAMES.finditer(attributes):
        for name in (found[1] or found[2] or found[3] or "").lower().split():
            words = {w for w in re.split(r"[\W\d_]+", name) if w}
            if words & SIDE_WORDS and words <= SIDE_WORDS | PART_WORDS:
                return True
    return False


class OpenElements:
    """A stack of open elements, each a tuple that starts with the tag; a stray end tag costs no search."""

    def __init__(self, *first: tuple):
        self.stack = list(first)
        self.tags = Counter(element[0] for element in first)

    def open(self, *element) -> None:
        self.stack.append(element)
        self.tags[element[0]] += 1

    def close(self, tag: str) -> bool:
        """End the innermost element of this tag and all within it; false if none is open."""
        if not self.tags[tag]:
            return False
        closed = None
        while closed != tag:
            closed = self.stack.pop()[0]
            self.tags[closed] -= 1
        return True


def text_blocks(html: str) -> list[tuple[str, list[float]]]:
    """The page's blocks in order: text with single spaces, and features."""
    blocks: list[tuple[str, int, int, bool, bool, int, bool]] = []
    parts: list[str] = []
    linked = 0
    in_link = heading = False
    # Open containers: tag, whether within an article, whether in a side part, number of the form around or 0.
    open_parts = OpenElements(("", False, False, 0))
    form_words = [0]
    # The skipped element that is open, and the elements open in it.
    skipped = OpenElements()

    def take(raw: str) -> None:
        nonlocal linked
        if raw and not skipped.stack:
            text = unescape(raw) if "&" in raw else raw
            parts.append(text)
            if in_link:
                linked += len(text.split())

    def close() -> None:
        nonlocal linked
        words = "".join(parts).split()
        if words:
            blocks.append((" ".join(words), len(words), min(linked, len(words)), *open_parts.stack[-1][1:], heading))
            form_words[open_parts.stack[-1][3]] += len(words)
        parts.clear()
        linked = 0

    at = 0
    for found in MARKUP.finditer(html):
        take(html[at : found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if skipped.stack and tag:
            if not found[2]:
                if tag in ("button", "select"):  # they do not nest
                    skipped.close(tag)
                skipped.open(tag)
                continue
            if skipped.close(tag) or tag in INLINE or tag in SKIPPED:
                continue
            # The block around ends, and with it an element that was never closed.
            skipped = OpenElements()
        if tag in SKIPPED:
            parts.append(" ")
            if not found[2] and not (tag == "svg" and found[4].endswith("/")):
                skipped.open(tag)
            continue
        if tag == "a":
            in_link = not found[2]
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            continue
        if not tag:
            if found[1]:
                parts.append(" ")
            continue
        close()
        if tag[0] == "h" and tag[1:].isdigit():
            heading = not found[2]
        if tag not in CONTAINERS:
            continue
        if found[2]:
            open_parts.close(tag)
        else:
            _, in_article, side, form = open_parts.stack[-1]
            article = tag in ("article", "main")
            # An article inside a part that merely wraps the page is no side part.
            if article and not in_article:
                side, form = False, 0
            if tag == "form" and not form:
                form = len(form_words)
                form_words.append(0)
            side = side or tag in SIDE_TAGS or names_side_part(found[4]) or (tag == "header" and not in_article)
            open_parts.open(tag, in_article or article, side, form)
    take(html[at:])
    close()
    # A form with at least half of the page's words wraps the page; a smaller one is a side part.
    wraps = [2 * n >= sum(form_words) for n in form_words]
    density = [round(100 * n_linked / n) for _, n, n_linked, *_ in blocks]
    words = [0, *(b[1] for b in blocks), 0]
    links = [0, *density, 0]
    return [
        (b[0], [words[i + 1], links[i + 1], words[i], links[i], words[i + 2], links[i + 2], *map(float, (b[3], b[4] or (b[5] > 0 and not wraps[b[5]]), b[6]))])
        for i, b in enumerate(blocks)
    ]


def fit_tree(spark: SparkSession, labelled: Iterable[tuple] = LABELLED_BLOCKS) -> list[tuple]:
    """Fit the decision tree; it comes back as nested ``(feature, threshold, below, above)`` with 0 or 1 as leaves."""
    rows = spark.createDataFrame([([float(x) for x in row[:-1]], float(row[-1])) for row in labelled], "f array<double>, label double")
    model = DecisionTreeClassifier(maxDepth=6, seed=1).fit(rows.select(array_to_vector("f").alias("features"), "label"))
    lines = [line.strip() for line in model.toDebugString.splitlines()[1:] if line.strip()]

    def node() -> tuple | int:
        line = lines.pop(0)
        if line.startswith("Predict"):
            return int(float(line.split()[1]))
        feature, threshold = re.match(r"If \(feature (\d+) <= ([-\d.E]+)\)", line).groups()
        below = node()
        lines.pop(0)  # the matching "Else"
        return int(feature), float(threshold), below, node()

    return node()


def keeps(tree: tuple | int) -> Callable[[list[float]], bool]:
    """A function that follows the tree for a block's features."""

    def decide(features: list[float]) -> bool:
        at = tree
        while isinstance(at, tuple):
            at = at[2] if features[at[0]] <= at[1] else at[3]
        return bool(at)

    return decide


def extract_text(pages: DataFrame, html_col: str = "html", out_col: str = "text") -> DataFrame:
    """Adds the main text: kept blocks in page order, joined by an empty line; empty for null or no text."""
    keep = keeps(fit_tree(pages.sparkSession))

    @F.pandas_udf("string")
    def main_text(html: pd.Series) -> pd.Series:
        return html.map(lambda page: "\n\n".join(text for text, features in text_blocks(page or "") if keep(features)))

    return pages.withColumn(out_col, main_text(html_col))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    found = extract_text(table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
